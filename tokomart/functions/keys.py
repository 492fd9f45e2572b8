"""Hashed surrogate keys for versioned dimensions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that stands in for a NULL part of a hashed key.
NULL_PLACEHOLDER = "_dbt_utils_surrogate_key_null_"

# Text form of timestamps inside a hashed key.
KEY_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"


def _as_key_text(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit(NULL_PLACEHOLDER))


def hashed_key(*parts: Column) -> Column:
    """Lower-case hex MD5 of the parts as text, joined by '-'."""
    return F.md5(F.concat_ws("-", *[_as_key_text(p) for p in parts]))


def version_key(key: Column | str, valid_from: Column | str) -> Column:
    """Key of one version: hash of the natural key and its validity start."""
    k = F.col(key) if isinstance(key, str) else key
    v = F.col(valid_from) if isinstance(valid_from, str) else valid_from
    return hashed_key(k, F.date_format(v, KEY_TIME_FORMAT))
