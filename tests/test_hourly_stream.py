"""Hourly update counts: late rows go to the side output, closed windows are emitted once."""

import datetime as dt
import tempfile

from commerce_marts.sources import schemas as S
from commerce_marts.sources.readers import read_table
from commerce_marts.streaming.hourly_updates import apply_listing_batch, read_hourly_updates


def _t(day, hour, minute=0):
    return dt.datetime(2024, 1, day, hour, minute)


def _rows(spark, rows):
    return spark.createDataFrame(
        [(i, 1, w, True, True, _t(1, 0), u, e) for i, w, u, e in rows], S.LISTINGS)


def test_windows_late_rows_and_replays(spark):
    wh = tempfile.mkdtemp(prefix="hourly-")
    first = _rows(spark, [(1, 7, _t(1, 10, 5), _t(1, 10, 6)),
                          (1, 7, _t(1, 10, 5), _t(1, 10, 6)),     # repeated row counts twice
                          (2, 7, _t(1, 10, 30), _t(1, 11)),
                          (3, None, _t(1, 11), _t(1, 12)),
                          (4, 7, None, _t(1, 12)),                 # no update time: dropped
                          (5, 7, _t(1, 9), _t(2, 10))])            # 25 hours late: dropped
    second = _rows(spark, [(6, 7, _t(3, 8), _t(3, 9))])
    apply_listing_batch(spark, first, wh, 0)
    apply_listing_batch(spark, second, wh, 1)
    apply_listing_batch(spark, second, wh, 1)                      # replayed batch
    got = {(r.website_id, r.window_start): (r.updates, r.listings)
           for r in read_hourly_updates(spark, wh).collect()}
    assert got == {(7, _t(1, 10)): (3, 2), (None, _t(1, 11)): (1, 1), (7, _t(3, 8)): (1, 1)}
    late = sum(r.late_rows for r in read_table(spark, f"{wh}/hourly_late").collect())
    assert late == 2
    closed = [(r.website_id, r.window_start) for r in
              read_table(spark, f"{wh}/hourly_closed").collect()]
    # Day-1 windows closed once the newest extraction passed them by more than a day;
    # the day-3 window is still open.
    assert sorted(closed, key=str) == sorted([(7, _t(1, 10)), (None, _t(1, 11))], key=str)
