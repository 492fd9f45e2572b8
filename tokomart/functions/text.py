"""Text cleaning expressions used by the cleaning layer."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Space characters stripped from both ends of text fields: U+0020, U+00A0,
# U+1680, U+2000 to U+200A, U+202F, U+205F and U+3000. Tabs and newlines are
# not spaces here and stay in place.
SPACES = (
    "\u0020\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u202f\u205f\u3000"
)

# Member that stands for "no promo code" once a blank code is cleaned.
NO_CODE = "NO CODE"


def trim_spaces(c: Column | str) -> Column:
    """Strip the SPACES characters from both ends; NULL stays NULL."""
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(SPACES))


def is_blank(c: Column | str) -> Column:
    """True when the text is NULL or holds nothing but SPACES."""
    t = trim_spaces(c)
    return t.isNull() | (F.length(t) == 0)


def default_if_blank(c: Column | str, default: str = NO_CODE) -> Column:
    """Trimmed text, with NULL or blank replaced by ``default``."""
    return F.coalesce(F.nullif(trim_spaces(c), F.lit("")), F.lit(default))


def status_flag(c: Column | str, success: str = "SUCCESS") -> Column:
    """True exactly when the trimmed, upper-cased status equals ``success``.

    NULL and every other status give false, never NULL.
    """
    return F.coalesce(F.upper(trim_spaces(c)) == F.lit(success), F.lit(False))
