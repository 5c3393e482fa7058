"""Report and prediction jobs on hand-worked rows, all made up for the tests, and on the small export."""

from __future__ import annotations

import csv
import datetime as dt
import glob
import math
import os
from collections import defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dealscope.jobs import models as model_jobs
from dealscope.jobs import reports as report_jobs
from dealscope.plans import models, reports
from dealscope.sources.readers import read_csv
from dealscope.sources.sinks import write_csv
from tests.test_edge_cases import history, milestones, ts


def money(text):
    return Decimal(text).quantize(Decimal("0.01"))


AWKWARD = ['a|b', 'say "hi"', '"', '""|', "back\\slash\\", '\\"', "two\nlines", "a\r\nb", "c\rd", "  outer  ", "\ttab\t", "#5", "null", "é|ß", "x\n"]


def test_awkward_text_survives_the_export(spark, tmp_path):
    rows = [(i, text, dt.date(2017, 6, 1)) for i, text in enumerate(AWKWARD)] + [(90, None, None), (91, "", None)]
    path = str(tmp_path / "report")
    write_csv(spark.createDataFrame(rows, "id long, name string, day date").repartition(3), path, sep="|", date_format="MM/dd/yyyy")
    back = {r.id: (r.name, r.day) for r in read_csv(spark, path, "id long, name string, day string", sep="|").collect()}
    assert back == {**{i: (text, "06/01/2017") for i, text in enumerate(AWKWARD)}, 90: (None, None), 91: (None, None)}
    for part in glob.glob(os.path.join(path, "part-*")):
        with open(part) as lines:
            assert lines.readline() == "id|name|day\n"


def test_opportunity_report_is_what_the_text_says(spark, sf001, out_dir):
    returned = {r.opp_id: tuple(r) for r in report_jobs.opportunity_report_run(spark, sf001, out_dir).collect()}
    n = 0
    for part in glob.glob(os.path.join(out_dir, "report", "part-*")):
        with open(part, newline="") as lines:
            for row in csv.DictReader(lines, delimiter="|"):
                assert tuple(row.values()) == tuple("" if v is None else str(v) for v in returned[int(row["opp_id"])])
                n += 1
    assert n == len(returned) > 0


def test_steps_and_waits(spark):
    rows = [(1, ts(2017, 1, 1), "10,001,010"), (1, ts(2017, 1, 1), "10001010"), (1, ts(2017, 1, 1), "10001009")]
    rows += [(1, ts(2017, 1, 3), "20"), (1, ts(2017, 1, 3, 0, 0, 0, 500_000), "20"), (1, None, "20"), (1, ts(2017, 1, 9), None)]
    rows += [(1, ts(2017, 1, 1), "10001010", None, None, 2), (1, ts(2017, 1, 2), "20", None, None, 2)]
    found = {(r.from_code, r.to_code): tuple(r)[2:] for r in reports.milestone_bottlenecks(reports.milestone_steps(milestones(spark, rows))).collect()}
    day = 86_400.0
    assert found == {
        ("10001009", "10001010"): (1, 1, 0.0, 0.0, 0.0),
        ("10001010", "20"): (2, 2, 1.5 * day, day, 2 * day),
        ("20", "20"): (1, 1, 0.5, 0.5, 0.5),
    }


def test_quantile_ranks_stay_within_their_error(spark, sf001, out_dir):
    result = report_jobs.milestone_bottlenecks_run(spark, sf001, out_dir).collect()
    waits = defaultdict(list)
    for r in spark.read.parquet(f"{out_dir}/steps").collect():
        waits[r.from_code, r.to_code].append(r.seconds)
    assert len(waits) == len(result) and max(map(len, waits.values())) > 100
    for r in result:
        ordered = sorted(waits[r.from_code, r.to_code])
        assert (r.n, r.mean_seconds) == (len(ordered), pytest.approx(sum(ordered) / len(ordered)))
        for q, value in ((0.5, r.median_seconds), (0.9, r.p90_seconds)):
            low, high = max(math.floor((q - 0.01) * r.n), 1), min(math.ceil((q + 0.01) * r.n) + 1, r.n)
            assert ordered[low - 1] <= value <= ordered[high - 1]


def test_every_manager_counts_an_opportunity_once(spark):
    opps = [(1, 10, "2 Solve", money("5")), (2, 10, "5 Closed Won", money("7")), (3, 11, "4 Negotiate", None), (4, 12, "2 Solve", money("9")), (5, 99, "2 Solve", money("9"))]
    opps = spark.createDataFrame(opps, "opp_id long, owner_id long, stage string, booking decimal(18,2)")
    # Owner 10 has a gap in the chain and names the head twice; owner 12 has no manager.
    chains = [(10, 110, "Ann", {0: 111, 2: 500, 3: 500}), (11, 111, "Bo", {0: 500}), (12, 500, "Head", {}), (13, 500, "Copy", {})]
    columns = ", ".join(f"level_{n} long" for n in range(16))
    users = spark.createDataFrame([(u, e, name, *[c.get(n) for n in range(16)]) for u, e, name, c in chains], f"user_id long, employee_id long, user_name string, {columns}")
    found = sorted(map(tuple, reports.manager_rollup(opps, users).collect()))
    assert found == [(111, "Bo", 1, 2, money("5"), money("7")), (500, "Head", 2, 3, money("5"), money("7"))]


def test_a_campaign_earns_each_won_booking_once(spark):
    campaigns = spark.createDataFrame([(1, "Mail", money("10")), (2, None, None), (3, "Web", money("0"))], "campaign_id long, campaign_type string, cost decimal(18,2)")
    rows = [(1, None, "Inquiry")] * 3 + [(1, 7, "SQL"), (1, 7, "SQL"), (1, 7, "WIN"), (1, 7, "WIN"), (1, 8, "WIN"), (1, 99, "WIN"), (3, 7, "WIN")]
    funnel = spark.createDataFrame(rows, "campaign_id long, opp_id long, event_name string")
    opps = spark.createDataFrame([(7, money("30")), (8, None)], "opp_id long, booking decimal(18,2)")
    found = {r.campaign_id: tuple(r)[3:] for r in reports.campaign_report(campaigns, funnel, opps).collect()}
    assert found == {1: (3, 0, 0, 2, 4, money("30"), 2.5, 3.0), 2: (0, 0, 0, 0, 0, money("0"), None, None), 3: (0, 0, 0, 0, 1, money("30"), 0.0, None)}


def test_forecast_learns_from_earlier_closes_only(spark):
    day = ts(2018, 1, 1)
    rows = [(1, day, "2 Solve", 1), (1, day, "5 Closed Won", 2), (2, day, "2 Solve", 3), (2, day, "5 Closed Lost", 4), (2, day, "5 Closed Lost", 4)]
    rows += [(3, day, "2 Solve", 5), (3, ts(2019, 1, 1), "5 Closed Won", 6), (4, day, "3 Propose", 7), (5, day, "?", 8), (6, None, "2 Solve", 9)]
    opps = spark.createDataFrame([(3, "East", money("80")), (5, "East", money("1"))], "opp_id long, region string, booking decimal(18,2)")
    found = sorted(map(tuple, reports.booking_forecast(reports.stages_as_of(history(spark, rows)), opps).collect()))
    assert found == [(3, "2 Solve", "East", money("80"), 0.5, 40.0), (4, "3 Propose", None, None, None, None)]


def test_scorecard_groups(spark):
    june, may = dt.date(2017, 6, 9), dt.date(2017, 5, 2)
    rows = [(1, "T", None, june, 1.0), (1, "T", may, june, 4.0), (2, "T", None, june, 10.0), (3, "T", may, None, 2.0), (None, "T", None, None, 3.0), (None, "T", None, None, 3.0)]
    facts = spark.createDataFrame(rows, "opp_id long, event_name string, start_date date, end_date date, value double")
    opps = spark.createDataFrame([(1, "East"), (2, "East")], "opp_id long, region string")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in reports.metric_scorecard(facts, opps).collect()}
    assert found == {("T", "East", dt.date(2017, 6, 1)): (3, 2, 5.0, 1.0, 10.0), ("T", None, dt.date(2017, 5, 1)): (1, 1, 2.0, 2.0, 2.0), ("T", None, None): (2, 0, 3.0, 3.0, 3.0)}


def test_signing_lines(spark):
    rows = [(1, ts(2017, 1, 1), "10,601,020", "Linked Quote", None, 5), (1, ts(2017, 1, 2), None, None, None, 5), (1, ts(2017, 1, 2), "x", None, None, 6)]
    rows += [(2, None, "x", "Base Quote"), (None, ts(2017, 1, 1), "10601020")]
    data = milestones(spark, rows)
    data = data.union(data.where("quote_id = 6").withColumn("quote_version", F.lit(1)))
    assert sorted(map(tuple, models.signing_lines(data).collect())) == [(1, "1,2,3,1"), (2, "0,1,1,0")]


def test_signing_model_learns_from_the_written_lines(spark, sf001, out_dir):
    rows = model_jobs.signing_prediction_run(spark, sf001, out_dir).collect()
    for side in (True, False):
        written = sorted(r.value for r in spark.read.text(f"{out_dir}/lines/held_out={str(side).lower()}").collect())
        assert written == sorted(r.line for r in rows if r.held_out == side)
    assert all(r.label == int(r.line[0]) and r.predicted == (r.probability > 0.5) for r in rows)
    assert len({(r.line[2:], r.probability) for r in rows}) == len({r.line[2:] for r in rows})
    yes = [r.probability for r in rows if r.held_out and r.label]
    no = [r.probability for r in rows if r.held_out and not r.label]
    assert sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no)) > 0.6


def test_every_rated_item_gets_a_price(spark, sf001, out_dir, tmp_path):
    source = spark.read.parquet(f"{sf001}/rated_items.parquet")
    unseen = source.limit(1).select(F.lit(-1).cast("long").alias("item_id"), F.lit("Atlantis").alias("country"), F.lit(90).alias("points"), F.lit(None).cast("decimal(18,2)").alias("price"), "province", "region_1", "region_2")
    source.union(unseen).write.parquet(str(tmp_path / "rated_items.parquet"))
    rows = model_jobs.item_price_run(spark, str(tmp_path), out_dir).collect()
    assert len(rows) == len({r.item_id for r in rows}) == source.where("country is not null and points is not null").select("item_id").distinct().count() + 1
    assert all(r.predicted is not None and (r.held_out is None) == (r.price is None) for r in rows)
    assert len({(r.country, r.points, r.predicted) for r in rows}) == len({(r.country, r.points) for r in rows})
    errors = spark.read.csv(f"{out_dir}/errors", header=True, inferSchema=True).first()
    assert errors.n_test == sum(bool(r.held_out) for r in rows) and errors.rmse < 0.9 * errors.baseline_rmse


def test_prediction_jobs_on_odd_rows(spark, odd, out_dir):
    assert model_jobs.signing_prediction_run(spark, odd, f"{out_dir}/signing").count() == spark.read.parquet(f"{odd}/milestones.parquet").where("opp_id is not null").select("opp_id").distinct().count()
    assert model_jobs.item_price_run(spark, odd, f"{out_dir}/items").where("predicted is null").isEmpty()


def test_a_small_training_set_is_kept_in_few_partitions(spark):
    rows = spark.range(2000).withColumn("x", F.rand(1)).repartition(64)
    train, test = models.split(rows, 0.3, ["id"])
    assert train.rdd.getNumPartitions() <= 2
    assert train.count() + test.count() == 2000


def test_touches_share_a_booking(spark):
    hist = history(spark, [(1, ts(2018, 1, 9), "5 Closed Won", 1), (2, ts(2018, 1, 9), "5 Closed Lost", 2), (3, ts(2018, 1, 9), "5 Closed Won", 3)])
    opps = spark.createDataFrame([(1, money("90")), (2, money("5"))], "opp_id long, booking decimal(18,2)")
    people = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 3), (5, None)], "person_id long, opp_id long")
    acts = [(1, 10, 1, 5), (2, 10, 2, 9), (2, 10, 2, 9), (3, 20, 1, 1), (4, 20, 1, 10), (5, 30, 1, 1), (6, 10, 3, 1), (7, 20, 4, 1), (8, 10, 5, 1), (9, None, 1, 1)]
    acts = spark.createDataFrame([(a, c, p, ts(2018, 1, day)) for a, c, p, day in acts], "activity_id long, campaign_id long, person_id long, activity_ts timestamp")
    campaigns = spark.createDataFrame([(10, "Mail"), (20, "Web"), (30, None)], "campaign_id long, campaign_type string")
    found = sorted(map(tuple, reports.touch_attribution(hist, opps, people, acts, campaigns).collect()))
    assert found == [(10, "Mail", 2, 1, pytest.approx(60.0)), (20, "Web", 2, 2, pytest.approx(30.0))]


def test_contacts_match_by_company_name(spark):
    opps = [(1, " Acme \t Ltd", "2 Solve", money("5")), (1, "ACME LTD", "5 Closed Won", money("7")), (1, "Acme Group", "3 Propose", None), (2, "acme ltd", None, None), (3, " ", "2 Solve", None)]
    opps = spark.createDataFrame(opps, "account_id long, account_name string, stage string, booking decimal(18,2)")
    people = spark.createDataFrame([(1, "Acme Ltd\n"), (2, "acme group"), (3, ""), (4, None)], "person_id long, organization string")
    acts = spark.createDataFrame([(1, 1, ts(2018, 1, 1)), (1, 1, ts(2018, 1, 1)), (2, 2, ts(2018, 1, 3)), (3, 3, ts(2018, 1, 4)), (4, None, ts(2018, 1, 5))], "activity_id long, person_id long, activity_ts timestamp")
    found = [(*r[:5], r.last_touch_ts and r.last_touch_ts.day) for r in reports.account_engagement(opps, people, acts).orderBy("account_id").collect()]
    assert found == [(1, 2, money("5"), 2, 2, 3), (2, 0, money("0"), 1, 1, 1), (3, 1, money("0"), 0, 0, None)]


def test_open_opportunities_count_as_long_as_watched(spark):
    start = ts(2018, 1, 1)
    rows = [(1, start, "2 Solve", 1), (1, ts(2018, 1, 3, 5), "5 Closed Won", 2), (1, ts(2018, 1, 4), "5 Closed Won", 3), (2, ts(2018, 1, 2), "2 Solve", 4)]
    rows += [(3, start, "2 Solve", 5), (3, ts(2018, 1, 5), "5 Closed Lost", 6)]
    opps = spark.createDataFrame([(1, "A"), (2, "A"), (3, "A")], "opp_id long, segment string")
    found = sorted(map(tuple, reports.closing_curve(history(spark, rows), opps).collect()))
    assert found == [("A", 2, 3, 1, pytest.approx(2 / 3)), ("A", 4, 1, 1, 0.0)]


def test_weekly_flow_between_stages(spark):
    sunday = ts(2018, 1, 7)
    rows = [(1, ts(2018, 1, 2), "2 Solve", 1), (1, ts(2018, 1, 4), "3 Propose", 2), (1, ts(2018, 1, 5), "2 Solve", 3), (2, sunday, "2 Solve", 4)]
    rows += [(1, ts(2018, 1, 17), "3 Propose", 5), (1, ts(2018, 1, 17), "3 Propose", 5), (2, ts(2018, 1, 20), None, 6), (3, None, "2 Solve", 7)]
    opps = spark.createDataFrame([(1, money("30")), (2, None)], "opp_id long, booking decimal(18,2)")
    found = {(r.week.day, r.stage): tuple(r)[2:] for r in reports.pipeline_flow(history(spark, rows), opps).collect()}
    assert found == {
        (7, "2 Solve"): (2, money("30"), 2, 0),
        (14, "2 Solve"): (2, money("30"), 0, 0),
        (21, "2 Solve"): (0, money("0"), 0, 2),
        (21, "3 Propose"): (1, money("30"), 1, 0),
        (21, None): (1, money("0"), 1, 0),
    }


def test_lost_links_are_listed(spark, sf0001, out_dir):
    found = {r.link: r for r in report_jobs.link_audit_run(spark, sf0001, out_dir).collect()}
    assert len(found) == 13
    lost = spark.read.parquet(f"{out_dir}/unmatched").groupBy("link").agg(F.sum("rows").alias("rows"), F.count("*").alias("keys")).collect()
    assert {r.link: (r.rows, r.keys) for r in lost} == {link: (r.unmatched_rows, r.unmatched_keys) for link, r in found.items() if r.unmatched_rows}
