"""Column expressions for parsing URLs."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
)

HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
# Matches the last two labels of a hostname, or three under second-level domains such as co.uk and com.br.
REGISTERED_DOMAIN_PATTERN = (
    r"(?:^|\.)([^.]++\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[^.]++))\z"
)


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(
        coalesce(url.cast("string"), lit("")), HOST_AND_PATH_PATTERN, group
    )


def extract_host(url: Column) -> Column:
    """Extract the host (first `://` up to `/`, `?` or `#`) with A-Z lowercased. Empty if null or missing `://`."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Extract the path: everything after the host up to `?` or `#`."""
    return _extract_url_part(url, 2)


def _normalize_host(host: Column) -> Column:
    return regexp_replace(substring_index(host, "@", -1), r"\.?:\d*+\z|\.\z", "")


def extract_tld(host: Column) -> Column:
    """Extract the top-level domain without the port. Empty unless the host has multiple labels."""
    return regexp_extract(_normalize_host(host), r"\.([^.]++)\z", 1)


def extract_registered_domain(host: Column) -> Column:
    """Extract the registered domain. Empty unless the host has multiple labels."""
    return regexp_extract(_normalize_host(host), REGISTERED_DOMAIN_PATTERN, 1)
