"""Jobs that write outputs: feed ingestion, the nightly suites, extracts and exports.

Each job writes with overwrite semantics to a folder of its own, then
returns its main result read back from what it wrote, which also cuts the
lineage for any later use.  A rerun replaces its own output; dated outputs
replace only the dates being run.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dealscope.jobs import job_output, load
from dealscope.session import checkpoint_root
from dealscope.plans import cycle_times as ct
from dealscope.plans import extracts, funnel, logs, pricing, status, trends, volumes
from dealscope.sources.feeds import (
    ParsedFeed,
    parse_design_feed,
    parse_director_feed,
    parse_milestone_feed,
    parse_site_feed,
)
from dealscope.sources.sinks import write_dated, write_json_lines, write_report, write_table, write_text
from dealscope.tables import Tables

FACT_SCHEMA = T.StructType(
    [
        T.StructField("opp_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("start_date", T.DateType()),
        T.StructField("end_date", T.DateType()),
        T.StructField("value", T.DoubleType()),
    ]
)


def _ingest(spark: SparkSession, base_dir: str, out_dir: str | None, job: str, parse) -> DataFrame:
    t = load(spark, base_dir)
    out = job_output(spark, job, base_dir, out_dir)
    parsed: ParsedFeed = parse(t.landing_lines)
    write_table(parsed.accepted, f"{out}/typed")
    write_table(parsed.rejected, f"{out}/quarantine")
    write_table(parsed.report, f"{out}/report")
    return spark.read.parquet(f"{out}/typed")


def ingest_milestone_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed milestone table from the raw pipe export; rejects and per-file counts written beside it."""
    return _ingest(spark, base_dir, out_dir, "ingest_milestone_feed", parse_milestone_feed)


def ingest_site_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed site table (six of 18 fields); lines with the wrong field count quarantined."""
    return _ingest(spark, base_dir, out_dir, "ingest_site_feed", parse_site_feed)


def ingest_design_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed design history from the quoted comma export; rejects quarantined."""
    return _ingest(spark, base_dir, out_dir, "ingest_design_feed", parse_design_feed)


def ingest_director_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed director table with the split zone VP user repaired; rejects quarantined."""
    return _ingest(spark, base_dir, out_dir, "ingest_director_feed", parse_director_feed)


def _facts(df: DataFrame) -> DataFrame:
    return df.select(
        "opp_id", "event_name", "event_type", "start_date", "end_date", F.col("value").cast("double").alias("value")
    )


# The nightly suite, in groups that share a scan.  Each group is written on its
# own so that one failing group is reported while the others are still written.
SUITE_GROUPS: list[tuple[str, Callable[[Tables], DataFrame]]] = [
    ("milestone_opportunity_facts", lambda t: ct.milestone_opportunity_facts(t.milestones, t.opportunities)),
    ("stage_cycle_times", lambda t: ct.stage_history_spans(t.stage_history)),
    ("quote_to_design_time", lambda t: ct.quote_to_design_time(t.milestones, t.stage_history)),
    ("design_start_lag", lambda t: ct.design_start_lag(t.stage_history, parse_design_feed(t.landing_lines).accepted)),
    ("design_team_time", lambda t: ct.design_team_time(t.team_forms)),
    ("contract_cycle_times", lambda t: ct.contract_cycle_times(t.contract_log, t.milestones)),
    ("vp_approval_volume", lambda t: volumes.vp_approval_volume(t.milestones)),
    ("quote_set_facts", lambda t: volumes.quote_set_facts(t.milestones, t.stage_history)),
    (
        "sites_per_linked_quote",
        lambda t: volumes.sites_per_linked_quote(t.milestones, parse_site_feed(t.landing_lines).accepted),
    ),
    ("current_status", lambda t: status.current_status(t.stage_history)),
    ("sla_outcome", lambda t: status.sla_outcome(t.support_requests)),
]


# If a group fails, its metrics are computed one by one, so only those that cannot be are missing.
SINGLE_METRICS: dict[str, dict[str, Callable[[Tables], DataFrame]]] = {
    "milestone_opportunity_facts": {
        **{name: lambda t, name=name: ct.milestone_cycle_times(t.milestones, [name]) for name in ct.MILESTONE_SPANS},
        "quotes_per_opportunity": lambda t: volumes.quotes_per_opportunity(t.milestones),
        "draft_priced_volume": lambda t: volumes.draft_priced_volume(t.opportunities, t.milestones),
        "draft_unpriced_volume": lambda t: volumes.draft_unpriced_volume(t.opportunities, t.milestones),
    },
    "contract_cycle_times": {
        "contract_execution_time": lambda t: ct.contract_execution_time(t.contract_log, t.milestones),
        "final_contract_time": lambda t: ct.final_contract_time(t.contract_log, t.milestones),
    },
    "quote_set_facts": {
        "quotes_per_set": lambda t: volumes.quotes_per_set(t.milestones),
        "set_desk_share": lambda t: volumes.set_desk_share(t.milestones, t.stage_history),
    },
}


def metric_suite_run(
    spark: SparkSession,
    base_dir: str,
    run_date: dt.date | None = None,
    out_dir: str | None = None,
    max_parallel: int = 8,
) -> DataFrame:
    """Compute every per-opportunity metric and write them as one fact table for the run date.

    Groups are staged as concurrent jobs; the metrics of a failing group are then
    tried one by one, and each outcome is recorded in the run's status table.  The
    fact table has one folder per run date, which the run replaces as a whole.
    A single-file CSV report beside it sums up each metric by month.
    """
    t = load(spark, base_dir)
    out = job_output(spark, "metric_suite_run", base_dir, out_dir)
    run_date = run_date or dt.datetime.now(dt.timezone.utc).date()
    day = run_date.isoformat()

    def stage(group: tuple[str, Callable[[Tables], DataFrame]]) -> tuple[str, str, str | None]:
        name, build = group
        try:
            write_table(_facts(build(t)), f"{out}/_staging/run_date={day}/{name}")
            return name, "ok", None
        except Exception as exc:  # a failing metric group is reported, the others still run
            return name, "failed", f"{type(exc).__name__}: {exc}"[:4000]

    # The groups are independent jobs; submitting them together lets small
    # ones share the cluster instead of queueing behind each other.
    with ThreadPoolExecutor(max_workers=max_parallel) as pool:
        outcomes = list(pool.map(stage, SUITE_GROUPS))
        singles = [one for name, state, _ in outcomes if state == "failed" for one in SINGLE_METRICS.get(name, {}).items()]
        outcomes += pool.map(stage, singles)
    done = [name for name, state, _ in outcomes if state == "ok"]
    staged_facts = spark.createDataFrame([], FACT_SCHEMA)
    for name in done:
        staged_facts = staged_facts.unionByName(spark.read.schema(FACT_SCHEMA).parquet(f"{out}/_staging/run_date={day}/{name}"))
    write_table(staged_facts, f"{out}/facts/run_date={day}")
    run_log = spark.createDataFrame(outcomes, "metric_group string, state string, error string")
    write_table(run_log, f"{out}/status/run_date={day}")
    facts = spark.read.schema(FACT_SCHEMA).parquet(f"{out}/facts/run_date={day}")
    write_report(monthly_summary(facts, "event_name", "end_date", "value"), f"{out}/report/run_date={day}")
    return facts


def monthly_summary(rows: DataFrame, name: str, date: str, value: str | None = None) -> DataFrame:
    """Rows, and smallest, mean and largest value if one is named, per name and month: small enough for a one-file report."""
    month = F.date_format(date, "yyyy-MM").alias("month")
    stats = [F.count("*").alias("rows")]
    if value:
        stats += [F.min(value).alias("least"), F.avg(value).alias("mean"), F.max(value).alias("most")]
    return rows.groupBy(name, month).agg(*stats).orderBy(name, "month")


def funnel_rows(t: Tables, entries: DataFrame | None = None, touches: DataFrame | None = None) -> DataFrame:
    """All funnel stages in the column set of the qualified stages."""
    entries = entries if entries is not None else funnel.lead_stage_entries(t.lead_history)
    touches = touches if touches is not None else funnel.last_touch(t.activities, t.people, t.campaigns)
    sql = funnel.funnel_sales_qualified(entries, touches)
    parts = [
        funnel.funnel_inquiries(t.activities, t.people, t.campaigns),
        funnel.funnel_marketing_qualified(entries, touches),
        funnel.funnel_sales_accepted(entries, touches),
        sql,
        funnel.funnel_wins(sql, t.stage_history),
    ]
    rows = parts[0].select(*funnel.FUNNEL_COLUMNS)
    for part in parts[1:]:
        rows = rows.unionByName(part.select(*funnel.FUNNEL_COLUMNS))
    return rows


def marketing_funnel_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the marketing funnel table (inquiries, MQL, SAL, SQL, wins) and a one-file report of monthly counts."""
    t = load(spark, base_dir)
    out = job_output(spark, "marketing_funnel_run", base_dir, out_dir)
    # Stage entries and last touches feed four of the five stages; materialise
    # them once in the shared checkpoint folder instead of recomputing per stage.
    checkpoint_root(spark)
    entries = funnel.lead_stage_entries(t.lead_history).checkpoint()
    touches = funnel.last_touch(t.activities, t.people, t.campaigns).checkpoint()
    write_table(funnel_rows(t, entries, touches), f"{out}/funnel")
    rows = spark.read.parquet(f"{out}/funnel")
    write_report(monthly_summary(rows, "event_name", "start_ts"), f"{out}/report")
    return rows


SNAPSHOT_SCHEMA = T.StructType(
    [
        T.StructField("opp_id", T.LongType()),
        T.StructField("event_name", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("value", T.LongType()),
        T.StructField("end_date", T.DateType()),
    ]
)


def weekly_adoption_run(
    spark: SparkSession,
    base_dir: str,
    anchor: dt.date = trends.DEFAULT_ANCHOR,
    until: dt.date = trends.DEFAULT_UNTIL,
    first: dt.date = dt.date(2017, 4, 16),
    last: dt.date = dt.date(2018, 12, 30),
    out_dir: str | None = None,
) -> DataFrame:
    """Write adoption snapshots one partition per snapshot date, then consolidate a date range.

    Dynamic partition overwrite replaces only the snapshot dates being run,
    so a rerun (or a restart after a stop) leaves exactly one copy of each
    snapshot.  Consolidation reads the written partitions back, and the date
    filter prunes partitions at listing time.
    """
    t = load(spark, base_dir)
    out = job_output(spark, "weekly_adoption_run", base_dir, out_dir)
    checkpoint_root(spark)
    snapshots = trends.adoption_snapshots(t.stage_history, t.milestones, anchor, until).checkpoint()
    write_dated(snapshots, f"{out}/snapshots", "end_date")
    # A date of this run that has no rows now must not keep those of an earlier run.
    written = spark.read.schema(SNAPSHOT_SCHEMA).parquet(f"{out}/snapshots").where(F.col("end_date").between(F.lit(anchor), F.lit(until)))
    stale = written.select("end_date").distinct().join(snapshots.select("end_date").distinct(), "end_date", "left_anti")
    for row in stale.collect():  # one row per date
        write_table(snapshots.drop("end_date").limit(0), f"{out}/snapshots/end_date={row['end_date']}")
    return consolidate_snapshots(spark, f"{out}/snapshots", first, last)


def consolidate_snapshots(spark: SparkSession, path: str, first: dt.date, last: dt.date) -> DataFrame:
    """All written snapshot rows with ``first <= end_date <= last``."""
    rows = spark.read.schema(SNAPSHOT_SCHEMA).parquet(path)
    return rows.where(F.col("end_date").between(F.lit(first), F.lit(last))).select(
        "opp_id", "event_name", "event_type", "end_date", "value"
    )


def price_consistency_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the price summary with its uniform flag, and the uniform and varying groups apart."""
    t = load(spark, base_dir)
    out = job_output(spark, "price_consistency_run", base_dir, out_dir)
    write_table(pricing.price_consistency(pricing.price_stats(t.price_lines)), f"{out}/summary")
    summary = spark.read.parquet(f"{out}/summary")
    write_table(summary.where(F.col("uniform")), f"{out}/uniform")
    write_table(summary.where(~F.col("uniform")), f"{out}/varying")
    return summary


def _write_extracts(parts: dict[str, DataFrame], out: str) -> None:
    for name, df in parts.items():
        write_table(df, f"{out}/{name}")


def cohort_extract_run(
    spark: SparkSession,
    base_dir: str,
    lo: dt.datetime = extracts.DEFAULT_COHORT_PERIOD[0],
    hi: dt.datetime = extracts.DEFAULT_COHORT_PERIOD[1],
    out_dir: str | None = None,
) -> DataFrame:
    """Write the enriched closed cohort and every related row of its opportunities."""
    t = load(spark, base_dir)
    out = job_output(spark, "cohort_extract_run", base_dir, out_dir)
    write_table(extracts.extract_closed_cohort(t.stage_history, lo, hi), f"{out}/cohort")
    cohort = spark.read.parquet(f"{out}/cohort")
    write_table(extracts.enrich_cohort(cohort, t.opportunities), f"{out}/enriched")
    related = extracts.related_rows(cohort, t.stage_history, t.milestones, t.support_requests, t.contract_log)
    _write_extracts(related, out)
    return spark.read.parquet(f"{out}/enriched")


def extract_period(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each event log's rows in the default window; return the milestone extract."""
    t = load(spark, base_dir)
    out = job_output(spark, "extract_period", base_dir, out_dir)
    _write_extracts(extracts.extract_period(t.milestones, t.stage_history, t.support_requests, t.contract_log), out)
    return spark.read.parquet(f"{out}/milestones")


def extract_account(
    spark: SparkSession, base_dir: str, account_id: int = extracts.DEFAULT_ACCOUNT, out_dir: str | None = None
) -> DataFrame:
    """Write one account's related rows; return its stage history."""
    t = load(spark, base_dir)
    out = job_output(spark, "extract_account", base_dir, out_dir)
    ids = extracts.account_opportunities(t.opportunities, account_id)
    _write_extracts(extracts.related_rows(ids, t.stage_history, t.milestones, t.support_requests, t.contract_log), out)
    return spark.read.parquet(f"{out}/stage_history")


def opportunity_status_feed(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write stage status records as JSON lines for a search index; return (id, doc)."""
    t = load(spark, base_dir)
    out = job_output(spark, "opportunity_status_feed", base_dir, out_dir)
    docs = status.opportunity_status_documents(t.stage_history)
    write_table(docs, f"{out}/documents")
    docs = spark.read.parquet(f"{out}/documents")
    write_json_lines(docs, f"{out}/json")
    return docs


def contract_log_text_export(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the contract log as pipe-delimited text lines; return the lines."""
    t = load(spark, base_dir)
    out = job_output(spark, "contract_log_text_export", base_dir, out_dir)
    write_text(logs.contract_log_lines(t.contract_log), f"{out}/lines")
    return spark.read.text(f"{out}/lines").withColumnRenamed("value", "line")
