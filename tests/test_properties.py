"""Properties on random small inputs: version picking and SCD2 equal brute force; order does not matter."""

import datetime as dt
from collections import Counter, defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from commerce_marts.operators.versions import latest_per_key, scd2_history

T0 = dt.datetime(2024, 1, 1)

# Random version rows: (id, updated hour or NULL, extracted hour, state value or NULL).
rows_strategy = st.lists(
    st.tuples(st.integers(1, 4), st.one_of(st.none(), st.integers(0, 60)),
              st.integers(0, 60), st.one_of(st.none(), st.integers(0, 2))),
    min_size=1, max_size=40)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _frame(spark, rows):
    data = [(i, None if u is None else T0 + dt.timedelta(hours=u),
             T0 + dt.timedelta(hours=e, minutes=u or 0), v) for i, u, e, v in rows]
    # Rows equal in (id, extraction) are copies, as the replicated tables promise.
    seen = {}
    for r in data:
        seen.setdefault((r[0], r[2]), r)
    data = [seen[(r[0], r[2])] for r in data]
    return spark.createDataFrame(
        data, "id long, updated_at timestamp_ntz, extracted_at timestamp_ntz, v long"), data


@SETTINGS
@given(rows=rows_strategy)
def test_latest_per_key_matches_brute_force(spark, rows):
    df, data = _frame(spark, rows)
    got = {r.id: (r.updated_at, r.extracted_at, r.v, r.n) for r in latest_per_key(
        df, ["id"], ["updated_at", "extracted_at"], count_col="n").collect()}
    want = {}
    by_id = defaultdict(list)
    for r in data:
        by_id[r[0]].append(r)
    for i, rs in by_id.items():
        best = max(rs, key=lambda r: (r[1] is not None, r[1] or T0, r[2]))
        want[i] = (best[1], best[2], best[3], len(rs))
    assert got == want


@SETTINGS
@given(rows=rows_strategy)
def test_scd2_matches_brute_force(spark, rows):
    rows = [(i, u if u is not None else 0, e, v) for i, u, e, v in rows]
    df, data = _frame(spark, rows)
    got = Counter((r.id, r.v, r.valid_from, r.valid_to, r.is_current) for r in scd2_history(
        df, "id", ["v"], ["updated_at", "extracted_at"], "updated_at").collect())
    want = Counter()
    by_id = defaultdict(list)
    for r in data:
        by_id[r[0]].append(r)
    for i, rs in by_id.items():
        rs.sort(key=lambda r: (r[1], r[2]))
        kept = [r for k, r in enumerate(rs) if k == 0 or rs[k - 1][3] != r[3]]
        for k, r in enumerate(kept):
            nxt = kept[k + 1][1] if k + 1 < len(kept) else None
            want[(i, r[3], r[1], nxt, nxt is None)] += 1
    assert got == want


def test_history_moves_its_rows_once(spark):
    versions = spark.range(100).selectExpr("id % 9 as id", "id % 4 as v", "cast(date_add(date'2024-01-01', int(id)) as timestamp_ntz) as ts")
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = scd2_history(versions, "id", ["v"], ["ts"], "ts")._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    # The rows by key and day, and one summary per key and day by its key; so small, it comes back by broadcast.
    moves = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line and "ReusedExchange" not in line]
    assert len(moves) == 2


def test_history_with_null_keys_and_times(spark):
    rows = [(None, 1, None), (None, 2, T0), (None, 2, T0 + dt.timedelta(days=2)), (None, 3, T0 + dt.timedelta(days=3)), (5, 1, T0)]
    got = {(r.id, r.v, r.valid_from, r.valid_to) for r in scd2_history(
        spark.createDataFrame(rows, "id long, v long, ts timestamp_ntz"), "id", ["v"], ["ts"], "ts").collect()}
    assert got == {(None, 1, None, T0), (None, 2, T0, T0 + dt.timedelta(days=3)), (None, 3, T0 + dt.timedelta(days=3), None),
                   (5, 1, T0, None)}


def test_input_order_does_not_change_the_fact(spark, sf001):
    from commerce_marts.plans.common import open_sources
    from commerce_marts.plans.listing_fact import first_load_rows
    src = open_sources(spark, sf001)
    a = Counter(tuple(r) for r in first_load_rows(src).collect())
    shuffled = src.with_tables(
        listings=src["listings"].repartition(7).orderBy(F.rand(3)),
        variants=src["variants"].repartition(5).orderBy(F.rand(4)),
        stock_items=src["stock_items"].repartition(3).orderBy(F.rand(5)))
    b = Counter(tuple(r) for r in first_load_rows(shuffled).collect())
    assert a == b
