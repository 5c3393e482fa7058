"""Silent quotes from a stream that brings milestones late, twice and in any order.  All rows are made up."""

from __future__ import annotations

import datetime as dt

from dealscope.streaming.quote_watch import SIGNED, read_stalled_quotes, watch_quotes
from tests.test_edge_cases import milestones, ts


def _report(spark, out):
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    return sorted((r.quote_id, utc(r.silent_since), r.opp_id, r.last_code, utc(r.resumed_ts), r.silent_days) for r in read_stalled_quotes(spark, out).collect())


def _arrive(spark, source, out, rows):
    milestones(spark, rows).coalesce(1).write.mode("append").parquet(source)
    watch_quotes(spark, source, out, files_per_batch=1)


def test_late_milestones_correct_the_report(spark, tmp_path):
    source, out = str(tmp_path / "milestones"), str(tmp_path / "out")
    first = [
        (7, ts(2019, 1, 1), "10,001", None, None, 1), (5, ts(2019, 1, 1), "9", None, None, 1), (7, ts(2019, 2, 1), "20", None, None, 1),
        (8, ts(2019, 1, 1), "30", None, None, 2), (8, ts(2019, 1, 15), "31", None, None, 2),  # exactly 14 days
        (9, ts(2019, 1, 1), "10,601,020", None, None, 3), (9, ts(2019, 2, 1), None, None, None, 3), (9, None, "40", None, None, 3),
    ]
    _arrive(spark, source, out, first)
    assert _report(spark, out) == [(1, ts(2019, 1, 1), 5, "9", ts(2019, 2, 1), 31), (2, ts(2019, 1, 15), 8, "31", None, 17)]

    # A late milestone splits the first silence, a signature ends the second one's quote, rows repeat, and time goes on.
    late = [(7, ts(2019, 1, 10), "15", None, None, 1), (8, ts(2019, 1, 15), SIGNED, None, None, 2), (7, ts(2019, 3, 1, 12), "1", None, None, 4), *first[:4]]
    _arrive(spark, source, out, late)
    expected = [(1, ts(2019, 1, 10), 5, "15", ts(2019, 2, 1), 22), (1, ts(2019, 2, 1), 5, "20", None, 28)]
    assert _report(spark, out) == expected
    watch_quotes(spark, source, out)  # nothing new
    assert _report(spark, out) == expected

    # All at once, in one batch, gives the same.
    watch_quotes(spark, source, str(tmp_path / "again"))
    assert _report(spark, str(tmp_path / "again")) == expected
