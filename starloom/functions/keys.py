"""Deterministic surrogate keys.

Keys are derived from business values rather than random numbers or sequences, so every row keeps
the same key across task retries after an executor loss and across full reruns.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat_ws, md5, sha2, substring, unhex

from starloom.functions.dates import date_to_int


def surrogate_key(natural_key: Column | str, *qualifiers: Column | str) -> Column:
    """Return a 128-bit hash of a natural key and any numeric or date qualifiers."""
    return md5(concat_ws("|", natural_key, *qualifiers))


def later_version_key(natural_key: Column | str, valid_from: Column | str) -> Column:
    """Build the key for a later SCD Type 2 version. Version 1 uses the plain surrogate key."""
    return concat_ws("-", surrogate_key(natural_key), valid_from)


def date_key(date_col: Column | str) -> Column:
    """Return the date dimension key. Fact tables compute it to avoid a join per date role."""
    return date_to_int(date_col).cast("string")


def digest(text: Column | str) -> Column:
    """Return the first 128 bits of the text's SHA-256, a compact shuffle key for equality tests."""
    return unhex(substring(sha2(text, 256), 1, 32))
