"""Spark runtime utilities: sessions, a shared workspace, size checks and concurrent model fitting."""
