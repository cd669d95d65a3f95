"""Key builders: hashed surrogate keys and stable integer keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text written for a NULL part of a surrogate key, and the separator between
# parts; both must match the warehouse's existing key values.
NULL_KEY_TEXT = "_dbt_utils_surrogate_key_null_"
KEY_SEPARATOR = "-"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def surrogate_key(*cols) -> Column:
    """Lowercase hex MD5 of the parts as text joined by ``-``, NULL parts spelled out.

    For one non-NULL part this is simply ``md5(cast(part as string))``, e.g.
    ``surrogate_key(1) == 'c4ca4238a0b923820dcc509a6f75849b'``.
    """
    parts = [F.coalesce(_col(c).cast("string"), F.lit(NULL_KEY_TEXT)) for c in cols]
    text = parts[0] if len(parts) == 1 else F.concat_ws(KEY_SEPARATOR, *parts)
    return F.md5(text)


def fingerprint_key(col) -> Column:
    """Stable non-negative 60-bit integer key of a value's text (first 15 hex digits of MD5)."""
    text = _col(col).cast("string")
    return F.conv(F.substring(F.md5(text), 1, 15), 16, 10).cast("long")
