"""Report jobs: each reads the exported tables, writes its report and returns it read back from there."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from dealscope.jobs import job_output, load
from dealscope.jobs.runs import funnel_rows, metric_suite_run
from dealscope.plans import cross_sell, funnel, reports
from dealscope.session import checkpoint_root
from dealscope.sources.readers import read_csv
from dealscope.sources.sinks import write_csv, write_table

REPORT_DATES = "MM/dd/yyyy"


def _written(spark: SparkSession, report: DataFrame, path: str) -> DataFrame:
    write_table(report, path)
    return spark.read.schema(report.schema).parquet(path)


def opportunity_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the opportunity report as '|'-delimited text with report-style dates; return it read back from the text."""
    t = load(spark, base_dir)
    out = job_output(spark, "opportunity_report_run", base_dir, out_dir)
    report = reports.opportunity_report(t.opportunities, t.stage_history, t.milestones, t.price_lines)
    write_csv(report, f"{out}/report", sep="|", date_format=REPORT_DATES)
    as_text = ", ".join(f"`{name}` {'string' if kind == 'date' else kind}" for name, kind in report.dtypes)
    return read_csv(spark, f"{out}/report", as_text, sep="|")


def milestone_bottlenecks_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every wait between successive milestones, and per kind of step how long it usually takes."""
    t = load(spark, base_dir)
    out = job_output(spark, "milestone_bottlenecks_run", base_dir, out_dir)
    steps = _written(spark, reports.milestone_steps(t.milestones), f"{out}/steps")
    return _written(spark, reports.milestone_bottlenecks(steps), f"{out}/report")


def manager_rollup_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write opportunities and bookings rolled up to every manager."""
    t = load(spark, base_dir)
    out = job_output(spark, "manager_rollup_run", base_dir, out_dir)
    return _written(spark, reports.manager_rollup(t.opportunities, t.users), f"{out}/report")


def campaign_report_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every campaign's funnel counts, won bookings and return."""
    t = load(spark, base_dir)
    out = job_output(spark, "campaign_report_run", base_dir, out_dir)
    checkpoint_root(spark)
    # Four of the five funnel stages read these.
    entries = funnel.lead_stage_entries(t.lead_history).checkpoint()
    touches = funnel.last_touch(t.activities, t.people, t.campaigns).checkpoint()
    report = reports.campaign_report(t.campaigns, funnel_rows(t, entries, touches), t.opportunities)
    return _written(spark, report, f"{out}/report")


def booking_forecast_run(
    spark: SparkSession, base_dir: str, as_of: dt.datetime = reports.DEFAULT_AS_OF, out_dir: str | None = None
) -> DataFrame:
    """Write the expected booking of every opportunity that was open at ``as_of``."""
    t = load(spark, base_dir)
    out = job_output(spark, "booking_forecast_run", base_dir, out_dir)
    stages = _written(spark, reports.stages_as_of(t.stage_history, as_of), f"{out}/stages")
    return _written(spark, reports.booking_forecast(stages, t.opportunities), f"{out}/forecast")


def metric_scorecard_run(
    spark: SparkSession, base_dir: str, run_date: dt.date | None = None, out_dir: str | None = None
) -> DataFrame:
    """Run the nightly suite and write its facts summed up per metric, region and month."""
    out = job_output(spark, "metric_scorecard_run", base_dir, out_dir)
    facts = metric_suite_run(spark, base_dir, run_date, f"{out}/suite")
    return _written(spark, reports.metric_scorecard(facts, load(spark, base_dir).opportunities), f"{out}/scorecard")


def touch_attribution_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the won bookings shared among all campaigns that touched their people before the win."""
    t = load(spark, base_dir)
    out = job_output(spark, "touch_attribution_run", base_dir, out_dir)
    report = reports.touch_attribution(t.stage_history, t.opportunities, t.people, t.activities, t.campaigns)
    return _written(spark, report, f"{out}/report")


def account_engagement_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write every sales account's contacts and campaign touches beside its open bookings."""
    t = load(spark, base_dir)
    out = job_output(spark, "account_engagement_run", base_dir, out_dir)
    return _written(spark, reports.account_engagement(t.opportunities, t.people, t.activities), f"{out}/report")


def closing_curve_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the share of opportunities still open after each number of days, per segment."""
    t = load(spark, base_dir)
    out = job_output(spark, "closing_curve_run", base_dir, out_dir)
    return _written(spark, reports.closing_curve(t.stage_history, t.opportunities), f"{out}/report")


def pipeline_flow_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the weekly standing of every pipeline stage, and what entered and left it."""
    t = load(spark, base_dir)
    out = job_output(spark, "pipeline_flow_run", base_dir, out_dir)
    return _written(spark, reports.pipeline_flow(t.stage_history, t.opportunities), f"{out}/report")


def link_audit_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the keys that each link between tables would lose, with their rows, and a summary per link."""
    out = job_output(spark, "link_audit_run", base_dir, out_dir)
    checkpoint_root(spark)
    keys = reports.link_keys(load(spark, base_dir)).checkpoint()
    write_table(keys.where("key is not null and not known").select("link", "key", "rows"), f"{out}/unmatched")
    return _written(spark, reports.link_audit(keys), f"{out}/report")


def cross_sell_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write which products are quoted together, and suggest to every customer products it has not been quoted yet."""
    t = load(spark, base_dir)
    out = job_output(spark, "cross_sell_run", base_dir, out_dir)
    rules = _written(spark, cross_sell.product_rules(t.price_lines), f"{out}/rules")
    return _written(spark, cross_sell.cross_sell(t.price_lines, rules), f"{out}/suggestions")
