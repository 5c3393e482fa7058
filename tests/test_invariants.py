"""Properties that must hold whatever the data: monotone counts, cost splits, partition independence."""

from __future__ import annotations

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from dealscope.jobs import analysis, metrics
from tests.compare import spark_rows


def test_cumulative_quotes_never_fall(spark, sf001):
    df = analysis.cumulative_quotes(spark, sf001)
    previous = F.lag("n").over(Window.partitionBy("opp_id").orderBy("week"))
    gaps = F.datediff("week", F.lag("week").over(Window.partitionBy("opp_id").orderBy("week")))
    checked = df.select("n", previous.alias("p"), gaps.alias("gap"))
    assert checked.where("p IS NOT NULL AND n < p").count() == 0
    # Once an opportunity has a quote it appears every week after.
    assert checked.where("gap IS NOT NULL AND gap <> 7").count() == 0


@pytest.mark.parametrize("stage", ["funnel_marketing_qualified", "funnel_sales_accepted", "funnel_sales_qualified"])
def test_unit_costs_sum_to_campaign_cost(spark, sf001, stage):
    rows = getattr(analysis, stage)(spark, sf001)
    sums = rows.where(F.col("unit_cost").isNotNull()).groupBy("campaign_id").agg(F.sum("unit_cost").alias("s"))
    costs = spark.read.parquet(f"{sf001}/campaigns.parquet").select("campaign_id", "cost")
    for r in sums.join(costs, "campaign_id").collect():
        assert abs(r.s - float(r.cost)) < 1e-6 * max(1.0, float(r.cost))
    assert rows.where(F.col("unit_cost").isNull()).join(costs.where("cost IS NOT NULL"), "campaign_id").count() == 0


def test_adoption_percent_is_a_percentage(spark, sf001):
    assert analysis.adoption_percent(spark, sf001).where("pct < 0 OR pct > 100").count() == 0


@pytest.mark.parametrize(
    "fn",
    [metrics.stage_change_log, metrics.current_status, metrics.support_flags, analysis.price_stats, analysis.last_touch, metrics.stage_dwell],
)
def test_results_do_not_depend_on_partitioning(spark, sf001, fn):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for n in ("3", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", n)
            results.append(spark_rows(fn(spark, sf001).repartition(int(n))))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def test_money_stays_decimal(spark, sf001):
    row = analysis.price_stats(spark, sf001).where("min_total IS NOT NULL").first()
    assert isinstance(row.min_total, Decimal) and isinstance(row.avg_total, float)


def _facts(df):
    return df.select("opp_id", "event_name", "event_type", "start_date", "end_date", F.col("value").cast("double"))


def test_shared_suite_groups_equal_the_single_metrics(spark, sf001):
    from dealscope.plans import cycle_times as ct
    from dealscope.plans import volumes
    from dealscope.tables import Tables

    t = Tables(spark, sf001)
    combined = ct.milestone_opportunity_facts(t.milestones, t.opportunities)
    single = (
        _facts(ct.milestone_cycle_times(t.milestones))
        .unionByName(_facts(volumes.quotes_per_opportunity(t.milestones)))
        .unionByName(_facts(volumes.draft_priced_volume(t.opportunities, t.milestones)))
        .unionByName(_facts(volumes.draft_unpriced_volume(t.opportunities, t.milestones)))
    )
    assert spark_rows(_facts(combined)) == spark_rows(single)

    contracts = ct.contract_cycle_times(t.contract_log, t.milestones)
    both = ct.contract_execution_time(t.contract_log, t.milestones).unionByName(ct.final_contract_time(t.contract_log, t.milestones))
    assert spark_rows(contracts) == spark_rows(both)

    sets = volumes.quote_set_facts(t.milestones, t.stage_history)
    apart = _facts(volumes.quotes_per_set(t.milestones)).unionByName(_facts(volumes.set_desk_share(t.milestones, t.stage_history)))
    assert spark_rows(_facts(sets)) == spark_rows(apart)
