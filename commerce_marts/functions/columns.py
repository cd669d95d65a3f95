"""Column helpers shared by the jobs: liveness, flags, defaults, labels and text keys."""

from __future__ import annotations

import datetime as dt
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_live(deleted_col: str = "deleted_at") -> Column:
    """A soft-deleted row has ``deleted_at`` set; live rows have it NULL."""
    return F.col(deleted_col).isNull()


def flag(predicate: Column) -> Column:
    """A boolean that is never NULL: an unknown predicate counts as false."""
    return F.coalesce(predicate, F.lit(False))


def both_true(a, b) -> Column:
    return flag(_col(a) & _col(b))


def fill_defaults(df: DataFrame, defaults: dict[str, object]) -> DataFrame:
    """Replace NULLs per column, keeping each column's type (Decimal defaults stay exact)."""
    types = {f.name: f.dataType for f in df.schema.fields}
    out = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if f.name in defaults:
            c = F.coalesce(c, F.lit(defaults[f.name]).cast(types[f.name])).alias(f.name)
        out.append(c)
    return df.select(*out)


def concat_label(*parts) -> Column:
    """Concatenation where any NULL part makes the whole label NULL."""
    return F.concat(*[_col(p) for p in parts])


def audit_columns(df: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Stamp ``dw_created_at`` and ``dw_updated_at`` with the run's time."""
    stamp = F.lit(as_of).cast("timestamp_ntz")
    return df.withColumn("dw_created_at", stamp).withColumn("dw_updated_at", stamp)


def month_start(ts) -> Column:
    """First day of the month of a timestamp, as a date."""
    return F.trunc(_col(ts), "month")


def strip_space(c) -> Column:
    """Without white space of any kind at either end: tabs and no-break spaces too."""
    return F.regexp_replace(_col(c), r"(?U)^[\s\u00A0\u2007\u202F]+|[\s\u00A0\u2007\u202F]+$", "")


def trim_upper(c) -> Column:
    """Case- and surrounding-space-insensitive text key (inner spaces kept)."""
    return F.upper(strip_space(c))


def trim_lower(c) -> Column:
    return F.lower(strip_space(c))


def whole_seconds_between(start, end) -> Column:
    """Whole seconds from ``start`` to ``end``, rounded down (may be negative)."""
    micros = F.unix_micros(_col(end).cast("timestamp")) - F.unix_micros(
        _col(start).cast("timestamp"))
    return F.floor(micros / F.lit(1_000_000)).cast("long")


def name_key(col) -> Column:
    """Unicode NFKC, trimmed, inner white space collapsed, full case folding.

    Full case folding (e.g. German sharp s to ``ss``) has no JVM built-in, so
    this small helper runs vectorised over Arrow batches. The function is
    nested so it ships to executors by value, without the package installed.
    """
    def fold(names: pd.Series) -> pd.Series:
        import unicodedata as ud

        def one(text):
            if text is None:
                return None
            return " ".join(ud.normalize("NFKC", text).split()).casefold()

        return names.map(one)

    return F.pandas_udf(fold, T.StringType())(_col(col))
