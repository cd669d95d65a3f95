"""Change classification and incremental load cycles for audit facts.

An audit fact stores one row per source version. Each new version is
classified against the latest stored row of the same entity. A load cycle
takes only versions strictly newer than the stored high-water mark. Several
cycles (for example one per extraction day) can be applied in one vectorised
pass: the mark before cycle ``k`` is the greatest timestamp stored before it,
and each cycle's rows compare with the entity's latest row from earlier
cycles. A first load is the same cycle against an empty history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Event vocabulary of the listing fact: six event types and six actions.
EVENT_TYPES = ["listing", "order", "price", "price-sales", "stock", "erp_stock"]
EVENT_ACTIONS = ["create", "update-inc", "update-dec", "delete", "published", "unpublished"]


def classify_change(stock: Column, price: Column, approved: Column, published: Column,
                    prev_stock: Column, prev_price: Column, has_previous: Column) -> Column:
    """``struct(event_type, event_action)`` of a version against the previous state.

    First match wins: stock rose / fell, price rose / fell, approved and
    published both true, no previous row (create), otherwise unpublished.
    Missing current or previous stock and price count as 0.
    """
    zero_dec = F.lit(0).cast("decimal(38,9)")
    s, ps = F.coalesce(stock, F.lit(0)), F.coalesce(prev_stock, F.lit(0))
    p, pp = F.coalesce(price, zero_dec), F.coalesce(prev_price, zero_dec)

    def ev(t: str, a: str) -> Column:
        return F.struct(F.lit(t).alias("event_type"), F.lit(a).alias("event_action"))

    return (F.when(s > ps, ev("stock", "update-inc"))
            .when(s < ps, ev("stock", "update-dec"))
            .when(p > pp, ev("price", "update-inc"))
            .when(p < pp, ev("price", "update-dec"))
            .when(F.coalesce(approved & published, F.lit(False)), ev("listing", "published"))
            .when(~has_previous, ev("listing", "create"))
            .otherwise(ev("listing", "unpublished")))


def cycle_marks(rows: DataFrame, stored: DataFrame | None, ts: str, cycle: str) -> DataFrame:
    """High-water mark before each cycle: the greatest timestamp of all earlier cycles.

    ``stored`` are rows of former loads with the ``cycle`` that brought them; rows without one count as the
    earliest. A cycle that was loaded in part before, such as a day whose rows arrive several times, so keeps the mark it
    began with. One row per cycle (bounded by the cycles loaded, e.g. days).
    """
    peaks = rows.select(F.col(cycle).cast("long").alias(cycle), ts)
    if stored is not None:
        peaks = peaks.unionByName(stored.select(cycle, ts))
    running = Window.orderBy(F.col(cycle).asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    return peaks.groupBy(cycle).agg(F.max(ts).alias("_peak")) \
        .select(cycle, F.max("_peak").over(running).alias("_mark")).where(F.col(cycle).isNotNull())


def newer_than_mark(rows: DataFrame, marks: DataFrame, ts: str, cycle: str) -> DataFrame:
    """Rows strictly newer than their cycle's mark; with no mark, every row loads.

    Rows with a NULL, tied or older timestamp are skipped once a mark exists:
    that is the late-data policy of a strict high-water mark.
    """
    joined = rows.join(F.broadcast(marks), cycle, "inner")
    keep = F.col("_mark").isNull() | (F.col(ts) > F.col("_mark"))
    return joined.where(keep).drop("_mark")


def previous_states(loaded: DataFrame, stored: DataFrame | None, key: str, ts: str,
                    cycle: str, state_cols: list[str], multi_cycle: bool
                    ) -> tuple[DataFrame | None, list[str]]:
    """The latest row stored before each cycle, per key: ``(frame, join_keys)``.

    ``stored`` holds the fact's existing rows of the loaded keys, with the ``cycle`` that brought them if there
    are several. Within one call, rows loaded by earlier cycles count as stored for later cycles, and every
    loaded row is newer than all rows of earlier cycles, so the latest earlier state is the
    last row of the most recent earlier cycle that touched the key. States are
    reduced to one row per (key, cycle) with a partial aggregate (a hot key
    collapses map-side), and a window over those few rows per key finds the
    previous one. The returned frame has ``_prev`` (NULL when nothing was stored).
    """
    state = F.struct(*[F.col(c) for c in state_cols])
    order = F.struct(F.col(ts).alias("t"))
    if not multi_cycle:
        if stored is None:
            return None, [key]
        return stored.groupBy(key).agg(F.max_by(state, order).alias("_prev")), [key]
    columns = [key, ts, *state_cols]
    rows = loaded.select(*columns, F.col(cycle).cast("long").alias(cycle))
    if stored is not None:
        rows = rows.unionByName(stored.select(*columns, cycle))
    frames = rows.groupBy(key, cycle).agg(F.max_by(state, order).alias("_state"))
    w = (Window.partitionBy(key).orderBy(F.col(cycle).asc_nulls_first())
         .rowsBetween(Window.unboundedPreceding, -1))
    prev = F.last("_state", ignorenulls=True).over(w)
    return (frames.withColumn("_prev", prev).where(F.col(cycle).isNotNull())
            .select(key, cycle, "_prev"), [key, cycle])
