"""Picking row versions: latest per key, best version, top-k per group, SCD2 history.

Version picking is written as an aggregate (``max_by`` over an ordering struct)
rather than a window, so that Spark combines rows map-side before the shuffle.
A key holding a large share of all rows (a hot listing, a busy store) is then
reduced to one row per input partition before it reaches a single reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def latest_per_key(df: DataFrame, keys: list[str], order: list, count_col: str | None = None
                   ) -> DataFrame:
    """One row per ``keys``: the row whose ``order`` values are greatest.

    ``order`` lists columns or Columns compared left to right, greater wins,
    NULL ranking lowest. Rows tied on every ordering value are interchangeable
    for the caller (equal copies). ``count_col`` adds the number of input rows
    of each key, repeats included.
    """
    others = [c for c in df.columns if c not in keys]
    ordering = F.struct(*[_as_col(o).alias(f"_o{i}") for i, o in enumerate(order)])
    aggs = [F.max_by(F.struct(*[F.col(f"`{c}`") for c in others]), ordering).alias("_row")]
    if count_col:
        aggs.append(F.count(F.lit(1)).alias(count_col))
    out = df.groupBy(*keys).agg(*aggs)
    cols = [F.col(f"`{k}`") for k in keys] + [F.col(f"_row.`{c}`").alias(c) for c in others]
    if count_col:
        cols.append(F.col(count_col))
    return out.select(*cols).select(*[F.col(f"`{c}`") for c in df.columns]
                                    + ([F.col(count_col)] if count_col else []))


def best_version(df: DataFrame, key: str = "id", live_col: str = "deleted_at",
                 updated_col: str = "updated_at",
                 extracted_col: str = "_airbyte_extracted_at") -> DataFrame:
    """One row per id: a live row before a deleted one, then newest update, then newest extraction."""
    return latest_per_key(df, [key], [F.col(live_col).isNull(), updated_col, extracted_col])


def current_rows(df: DataFrame, key: str = "id",
                 extracted_col: str = "_airbyte_extracted_at") -> DataFrame:
    """The current state of a replicated table: each id's most recently extracted row."""
    return latest_per_key(df, [key], [extracted_col])


def top_per_group(df: DataFrame, keys: list[str], order: list[Column], k: int,
                  rank_col: str = "rank") -> DataFrame:
    """Rows ranked 1..k within each group by ``order`` (sort Columns, e.g. ``F.desc``).

    ``row_number() <= k`` is planned with a partial group limit before the
    shuffle, so each map task forwards at most k rows per group.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def scd2_history(df: DataFrame, key: str, tracked: list[str], order: list[str],
                 valid_from: str) -> DataFrame:
    """Type 2 validity intervals over successive distinct states of each key.

    Rows are ordered by ``order`` within a key; a row whose tracked values all
    equal those of the row before it (NULL equal to NULL) is dropped. Each kept
    row is a version valid from its ``valid_from`` value until the next kept
    version's, the last one open-ended (``valid_to`` NULL, ``is_current``).

    The ordered comparisons run in two levels so one key with a very long
    history never lands in a single task: windows within (key, day of
    ``valid_from``) groups compare neighbours inside a day, and one summary
    row per (key, day) carries the first and last state and the first change
    across day boundaries. Rows with a NULL ``valid_from`` order first,
    in a day bucket of their own. Key and day are one column, so that windows, summary
    and join share one partitioning also for NULLs, and the rows are moved once.
    """
    group = F.struct(F.col(key).alias("key"), F.to_date(F.col(valid_from)).alias("day")).alias("_group")
    rows = df.select(group, F.struct(*[F.col(f"`{c}`") for c in tracked]).alias("_state"), *order)
    in_day = Window.partitionBy("_group").orderBy(*order, "_state")
    # What repeats its neighbour goes at once; a day's first row also depends on the day before.
    changes = rows.withColumn("_at", F.row_number().over(in_day)).withColumn("_prev", F.lag("_state").over(in_day)) \
        .where((F.col("_at") == 1) | ~F.col("_prev").eqNullSafe(F.col("_state"))).drop("_prev")
    days = changes.groupBy("_group").agg(
        F.min_by("_state", "_at").alias("_first"), F.max_by("_state", "_at").alias("_last"),
        F.min_by(valid_from, "_at").alias("_begin"),
        F.min_by(valid_from, F.when(F.col("_at") > 1, F.col("_at"))).alias("_change")) \
        .select("*", F.col("_group.key").alias("_key"), F.col("_group.day").alias("_day"))
    across = Window.partitionBy("_key").orderBy("_day")
    later = Window.partitionBy("_key").orderBy(F.col("_day").desc()).rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("_goes_on", F.lag("_last").over(across).eqNullSafe(F.col("_first"))) \
        .withColumn("_start", F.when(F.col("_goes_on"), F.col("_change")).otherwise(F.col("_begin"))) \
        .select("_group", "_goes_on", F.last("_start", ignorenulls=True).over(later).alias("_next_day_start"))
    # valid_to: the next kept version, in the same day or the next day that keeps one.
    valid_to = F.when(F.col("_next").isNull(), F.col("_next_day_start")).otherwise(F.col("_next.at"))
    return changes.withColumn("_next", F.lead(F.struct(F.col(valid_from).alias("at"))).over(in_day)) \
        .join(days, "_group").withColumn("valid_to", valid_to) \
        .where((F.col("_at") > 1) | ~F.col("_goes_on")) \
        .select(F.col("_group.key").alias(key), *[F.col(f"_state.`{c}`") for c in tracked],
                F.col(valid_from).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))


def as_of(rows: DataFrame, versions: DataFrame, key: str, ts: str, start: str) -> DataFrame:
    """Add ``version``, a struct of the ``versions`` row that was valid for each row's ``key`` at its time ``ts``.

    That is the one with the latest ``start`` up to then; before the first, and for rows without a key or time, it is NULL.
    Both tables are put in one order per key, in two levels so that a key with a large share of the rows is spread
    over its days: within a day the last version carries on, and one summary per day carries it to the next.
    """
    version = F.struct(*[F.col(f"`{c}`") for c in versions.columns])
    row = F.struct(*[F.col(f"`{c}`") for c in rows.columns])
    told = versions.select(F.col(key).alias("_key"), F.col(start).alias("_at"), version.alias("_version"))
    asked = rows.select(F.col(key).alias("_key"), F.col(ts).alias("_at"), row.alias("_row"))
    line = told.unionByName(asked, allowMissingColumns=True).withColumn("_day", F.to_date("_at"))
    so_far = Window.partitionBy("_key", "_day").orderBy("_at", F.col("_row").isNotNull()) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("_key").orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    days = line.groupBy("_key", "_day").agg(F.max_by("_version", F.when(F.col("_version").isNotNull(), F.col("_at"))).alias("_last")) \
        .select(F.col("_key").alias("_of"), F.col("_day").alias("_on"), F.last("_last", ignorenulls=True).over(before).alias("_carried"))
    placed = line.withColumn("_version", F.last("_version", ignorenulls=True).over(so_far)).where("_row IS NOT NULL") \
        .join(days, (F.col("_key") == F.col("_of")) & (F.col("_day") == F.col("_on")), "left")
    return placed.select("_row.*", F.coalesce("_version", "_carried").alias("version"))
