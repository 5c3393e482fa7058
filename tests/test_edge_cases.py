"""Hand-made edge cases of the reporting rules, on small rows built here.

All rows below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from dealscope.functions.arithmetic import ratio2
from dealscope.operators.merge import upsert_non_null
from dealscope.operators.sequence import with_neighbour
from dealscope.plans import cycle_times as ct
from dealscope.plans import funnel, logs, models, status, volumes

UTC = dt.timezone.utc
MILESTONE_COLS = (
    "quote_id bigint, quote_version int, quote_created_ts timestamp, quote_type string, linked_ts timestamp, "
    "base_quote_id bigint, opp_created_ts timestamp, opp_long_id string, opp_id bigint, opp_name string, "
    "account_name string, milestone_ts timestamp, milestone_id string, milestone_desc string"
)
HISTORY_COLS = "history_id bigint, opp_long_id string, changed_ts timestamp, stage string, modified_ts timestamp, opp_id bigint"


def ts(*args):
    return dt.datetime(*args, tzinfo=UTC)


def milestones(spark, rows):
    """rows: (opp_id, milestone_ts, code[, quote_type, base_quote_id, quote_id])."""
    full = []
    for r in rows:
        opp, when, code = r[0], r[1], r[2]
        qtype = r[3] if len(r) > 3 else None
        base = r[4] if len(r) > 4 else None
        quote = r[5] if len(r) > 5 else 1
        full.append((quote, 0, when, qtype, None, base, when, "L", opp, "n", "a", when, code, "d"))
    return spark.createDataFrame(full, MILESTONE_COLS)


def history(spark, rows):
    """rows: (opp_id, changed_ts, stage, history_id)."""
    return spark.createDataFrame(
        [(hid, "L", when, stage, when, opp) for opp, when, stage, hid in rows], HISTORY_COLS
    )


def values(df, col="value"):
    return [r[col] for r in df.orderBy("opp_id").collect()]


def test_date_grain_days(spark):
    rows = []
    for opp, end_day in [(1, 1), (2, 2), (3, 4)]:
        rows += [(opp, ts(2017, 6, 1, 9), "10301130"), (opp, ts(2017, 6, end_day, 8), "10601010")]
    rows += [(4, ts(2017, 6, 4), "10301130"), (4, ts(2017, 6, 1), "10601010")]
    rows += [(5, ts(2017, 6, 4), "10301130"), (5, None, "10601010")]  # blank end date: no row
    out = ct.approval_time(milestones(spark, rows))
    assert values(out) == [1, 1, 3, -3]
    assert [r.opp_id for r in out.orderBy("opp_id").collect()] == [1, 2, 3, 4]


def test_codes_with_thousands_commas(spark):
    rows = [(1, ts(2017, 6, 1), "10,001,010"), (1, ts(2017, 6, 3), "10,301,010")]
    assert values(ct.config_time(milestones(spark, rows))) == [2]


def test_timestamp_grain_days(spark):
    start = ts(2017, 6, 10, 12)
    rows = []
    for opp, gap in [(1, dt.timedelta(0)), (2, dt.timedelta(hours=5)), (3, dt.timedelta(hours=-36))]:
        rows += [(opp, start, "10001010"), (opp, start + gap, "10601012")]
    assert values(ct.initial_draft_time(milestones(spark, rows))) == [1, 0, -1]


def contract_rows(spark, rows):
    return spark.createDataFrame(
        rows, "quote_id bigint, quote_version int, doc_id string, event string, modified_ts timestamp, modification string"
    )


def test_contract_dates_compared_as_dates(spark):
    log = contract_rows(
        spark,
        [
            (7, 1, "d", "Status Update", ts(2016, 12, 30), "Amendment Status updated to CD-Approved"),
            (7, 1, "d", "Status Update", ts(2017, 1, 2), "Amendment Status updated to Downloaded"),
        ],
    )
    ms = milestones(spark, [(1, ts(2017, 1, 1), "x", None, None, 7)])
    assert values(ct.contract_execution_time(log, ms)) == [3]


def test_download_before_association_is_zero(spark):
    log = contract_rows(
        spark,
        [
            (7, 0, "d", "Quote-Association", ts(2017, 3, 5), "Quote Associated to Contract"),
            (7, 1, "d", "Status Update", ts(2017, 3, 1), "Amendment Status updated to Downloaded"),
        ],
    )
    ms = milestones(spark, [(1, ts(2017, 1, 1), "x", None, None, 7)])
    assert values(ct.final_contract_time(log, ms)) == [0]


def test_week_bounds_and_labels(spark):
    ms = milestones(spark, [(1, ts(2016, 12, 31), "x"), (1, ts(2017, 1, 1), "x"), (1, ts(2017, 12, 31), "x"), (1, ts(2017, 4, 16), "x")])
    out = {r.d: r for r in logs.milestone_week_labels(ms).collect()}
    assert out[dt.date(2016, 12, 31)].label_u == "53_2016"
    assert out[dt.date(2017, 1, 1)].label_u == "1_2017"
    assert out[dt.date(2017, 12, 31)].label_h == "1-2017"
    sunday = out[dt.date(2017, 4, 16)]
    assert (sunday.sunday_before, sunday.sunday_on_after, sunday.sunday_after) == (
        dt.date(2017, 4, 16),
        dt.date(2017, 4, 16),
        dt.date(2017, 4, 23),
    )


def test_ratio2_rounds_half_up_in_doubles(spark):
    df = spark.createDataFrame([(1, 3), (29, 200), (5, 0)], "n int, d int")
    assert [r.r for r in df.select(ratio2("n", "d").alias("r")).collect()] == [0.33, 0.14, 0.0]


def test_set_desk_share_sums_over_desk_sets(spark):
    rows = [(1, ts(2017, 1, 1), "10251109", "Linked Quote", 100)]
    rows += [(1, ts(2017, 1, 1), "x", "Linked Quote", 100)] * 3
    rows += [(1, ts(2017, 1, 1), "x", "Linked Quote", 200)] * 6
    hist = history(spark, [(1, ts(2017, 1, 1), "2 Solve", 1)])
    assert values(volumes.set_desk_share(milestones(spark, rows), hist)) == [0.25]


def test_current_status_keeps_first_of_repeated_stage(spark):
    hist = history(
        spark,
        [(1, ts(2017, 6, 1), "2 Solve", 1), (1, ts(2017, 6, 5), "5 Closed Won", 2), (1, ts(2017, 6, 9), "5 Closed Won", 3)],
    )
    row = status.current_status(hist).collect()[0]
    assert (row.event_name, row.end_date) == ("CLOSED_WON", dt.date(2017, 6, 5))


def test_first_row_with_null_stage_is_kept(spark):
    hist = history(spark, [(1, ts(2017, 6, 1), None, 1), (1, ts(2017, 6, 2), None, 2), (1, ts(2017, 6, 3), "2 Solve", 3)])
    log = status.stage_change_log(hist).orderBy("changed_ts").collect()
    assert [(r.history_id, r.previous_stage) for r in log] == [(1, None), (3, None)]


def test_unit_costs_split_campaign_cost(spark):
    entries = spark.createDataFrame(
        [(i, ts(2017, 1, i), None, None) for i in (1, 2, 3)], "lead_id bigint, mql_ts timestamp, sal_ts timestamp, sql_ts timestamp"
    )
    touches = spark.createDataFrame(
        [(10 + i, i, None, 100 + i, ts(2017, 1, 1), "web", 5, "Webinar", ts(2016, 1, 1), Decimal("900"), "f", "l", "e", "o", "g") for i in (1, 2, 3)],
        "person_id bigint, lead_id bigint, opp_id bigint, activity_id bigint, activity_ts timestamp, activity_type string, "
        "campaign_id bigint, campaign_type string, campaign_created_ts timestamp, cost decimal(18,2), first_name string, "
        "last_name string, email string, organization string, account_group string",
    )
    out = funnel.funnel_marketing_qualified(entries, touches)
    assert [r.unit_cost for r in out.collect()] == [300.0, 300.0, 300.0]


def test_upsert_non_null(spark):
    base = spark.createDataFrame([(1, "a", "b")], "k int, x string, y string")
    updates = spark.createDataFrame([(1, None, "c", 5), (2, "n", None, 1)], "k int, x string, y string, t int")
    out = {r.k: (r.x, r.y) for r in upsert_non_null(base, updates, "k", ["x", "y"], ["t"]).collect()}
    assert out == {1: ("a", "c"), 2: ("n", None)}


def test_neighbour_lookup_matches_plain_window(spark):
    rng = random.Random(7)
    rows = []
    for i in range(600):
        key = 0 if i % 3 else rng.randint(1, 20)  # key 0 holds two thirds of the rows
        rows.append((key, i, dt.datetime(2017, 1, 1) + dt.timedelta(hours=rng.randint(0, 24 * 40)), f"v{i}"))
    df = spark.createDataFrame(rows, "k int, id int, t timestamp, v string")
    got = with_neighbour(df, ["k"], ["t", "id"], ["v"], "p", "previous").select("id", F.col("p.v").alias("pv"))
    want = df.select("id", F.lag("v").over(Window.partitionBy("k").orderBy("t", "id")).alias("pv"))
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
    got_n = with_neighbour(df, ["k"], ["t", "id"], ["v"], "p", "next").select("id", F.col("p.v").alias("nv"))
    want_n = df.select("id", F.lead("v").over(Window.partitionBy("k").orderBy("t", "id")).alias("nv"))
    assert sorted(map(tuple, got_n.collect())) == sorted(map(tuple, want_n.collect()))


def test_labeled_points(spark):
    from dealscope.sources.readers import labeled_points

    # Made-up lines: two good rows, one with a non-number and one with a label only.
    lines = spark.createDataFrame([("1,0.5,2",), ("0, 3 ,4",), ("1,x,2",), ("7",)], "value string")
    rows = [(r.label, list(r.features)) for r in labeled_points(lines).collect()]
    assert rows == [(1.0, [0.5, 2.0]), (0.0, [3.0, 4.0])]


def test_document_id_falls_back_to_content_hash(spark):
    hist = spark.createDataFrame(
        [(None, "L", ts(2017, 1, 1), "2 Solve", ts(2017, 1, 2), 5), (9, "L", ts(2017, 1, 1), None, None, 5)], HISTORY_COLS
    )
    docs = {r.id: r.doc for r in status.opportunity_status_documents(hist).collect()}
    assert "9" in docs and '"stage"' not in docs["9"]
    other = [k for k in docs if k != "9"]
    assert len(other) == 1 and len(other[0]) == 64


def test_state_changes_with_hourly_buckets(spark):
    from dealscope.operators.changes import state_changes

    hist = history(
        spark,
        [(1, ts(2017, 6, 1, h), stage, h) for h, stage in [(1, "2 Solve"), (2, "2 Solve"), (3, "3 Propose"), (4, "3 Propose"), (5, "2 Solve")]],
    )
    hourly = state_changes(hist, "opp_id", ["changed_ts", "history_id"], "stage", bucket=F.date_trunc("hour", "changed_ts"))
    daily = state_changes(hist, "opp_id", ["changed_ts", "history_id"], "stage")
    assert sorted(r.history_id for r in hourly.collect()) == sorted(r.history_id for r in daily.collect()) == [1, 3, 5]


def test_a_later_save_at_the_same_instant_decides_conversion(spark):
    at = dt.datetime(2018, 1, 1)
    rows = [(1, at, "3 Propose", 1), (1, at, "2 Solve", 2), (2, at, "2 Solve", 3), (2, at, "3 Propose", 4)]
    history = spark.createDataFrame(rows, "opp_id long, changed_ts timestamp, stage string, history_id long")
    found = {r.stage: (r.reached, r.advanced) for r in status.stage_conversion(history).collect()}
    assert found == {"2 Solve": (2, 1), "3 Propose": (2, 0)}


def test_closed_opportunities_keep_empty_bookings(spark):
    rows = [(1, "5 Closed Won", 0.0, None, "EMEA"), (2, "5 Closed Lost", -5.0, "Large", None), (3, "5 Closed Won", None, "Large", "EMEA")]
    deals = spark.createDataFrame(rows, "opp_id long, stage string, booking double, segment string, region string")
    assert {r.opp_id for r in models.closed_opportunities(deals).collect()} == {1, 2}
