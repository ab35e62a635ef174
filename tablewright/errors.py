"""Custom exceptions raised by the library."""


class InputError(ValueError):
    """Raised when the input data or an argument is invalid for the requested job."""


class LimitError(RuntimeError):
    """Raised when data that must fit in a single process's memory exceeds its size limit."""
