"""Weekly trends, the marketing funnel, pricing statistics and cohort cuts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dealscope.jobs import load
from dealscope.session import checkpoint_root
from dealscope.plans import extracts, funnel, pricing, trends


def adoption_snapshots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly eligible opportunities flagged by base-quote adoption."""
    t = load(spark, base_dir)
    return trends.adoption_snapshots(t.stage_history, t.milestones)


def adoption_cohorts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly cohorts of newly quoted eligible opportunities."""
    t = load(spark, base_dir)
    return trends.adoption_cohorts(t.stage_history, t.milestones)


def adoption_percent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly percentage of eligible opportunities that adopted base quotes."""
    t = load(spark, base_dir)
    return trends.adoption_percent(trends.adoption_snapshots(t.stage_history, t.milestones))


def cumulative_quotes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count of created quotes per opportunity at every Sunday."""
    return trends.cumulative_quotes(load(spark, base_dir).milestones)


def lead_stage_entries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lead's first MQL, SAL and SQL times."""
    return funnel.lead_stage_entries(load(spark, base_dir).lead_history)


def last_touch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each lead person's latest campaign activity."""
    t = load(spark, base_dir)
    return funnel.last_touch(t.activities, t.people, t.campaigns)


def funnel_inquiries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every distinct campaign activity as an inquiry."""
    t = load(spark, base_dir)
    return funnel.funnel_inquiries(t.activities, t.people, t.campaigns)


def _entries_and_touches(spark: SparkSession, base_dir: str):
    """Stage entries and last touches, materialised once in the shared checkpoint folder.

    Each attributed stage reads them twice (per-campaign row counts, then the
    rows themselves); checkpointing computes the two aggregations once and
    cuts their lineage.
    """
    t = load(spark, base_dir)
    checkpoint_root(spark)
    entries = funnel.lead_stage_entries(t.lead_history).checkpoint()
    touches = funnel.last_touch(t.activities, t.people, t.campaigns).checkpoint()
    return entries, touches, t


def funnel_marketing_qualified(spark: SparkSession, base_dir: str) -> DataFrame:
    """MQL rows with last-touch attribution and cost per lead."""
    entries, touches, _ = _entries_and_touches(spark, base_dir)
    return funnel.funnel_marketing_qualified(entries, touches)


def funnel_sales_accepted(spark: SparkSession, base_dir: str) -> DataFrame:
    """SAL rows with last-touch attribution and cost per lead."""
    entries, touches, _ = _entries_and_touches(spark, base_dir)
    return funnel.funnel_sales_accepted(entries, touches)


def funnel_sales_qualified(spark: SparkSession, base_dir: str) -> DataFrame:
    """SQL rows with last-touch attribution and cost per lead."""
    entries, touches, _ = _entries_and_touches(spark, base_dir)
    return funnel.funnel_sales_qualified(entries, touches)


def funnel_wins(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales-qualified rows whose opportunity was won."""
    entries, touches, t = _entries_and_touches(spark, base_dir)
    return funnel.funnel_wins(funnel.funnel_sales_qualified(entries, touches), t.stage_history)


def monthly_cost_per_lead(spark: SparkSession, base_dir: str) -> DataFrame:
    """Campaign spend per MQL and per SQL, by campaign month."""
    entries, touches, t = _entries_and_touches(spark, base_dir)
    return funnel.monthly_cost_per_lead(
        funnel.funnel_marketing_qualified(entries, touches),
        funnel.funnel_sales_qualified(entries, touches),
        t.campaigns,
    )


def lead_status_dwell(spark: SparkSession, base_dir: str) -> DataFrame:
    """Entry time and time spent per lead and status."""
    return funnel.lead_status_dwell(load(spark, base_dir).lead_history)


def price_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site total statistics per country, offer and account group."""
    return pricing.price_stats(load(spark, base_dir).price_lines)


def price_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """The price summary of one offer, sorted."""
    return pricing.price_lookup(pricing.price_stats(load(spark, base_dir).price_lines))


def product_price_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products whose two charges both vary by more than the threshold."""
    return pricing.product_price_spread(load(spark, base_dir).price_lines)


def quote_version_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last milestone of each quote version."""
    return pricing.quote_version_bounds(load(spark, base_dir).milestones)


def quote_basket(spark: SparkSession, base_dir: str) -> DataFrame:
    """Products, countries, sites and charges per quote version, with milestone bounds."""
    t = load(spark, base_dir)
    return pricing.quote_basket(t.price_lines, t.milestones)


def site_price_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total charge per quote, site, product, address and country."""
    return pricing.site_price_totals(load(spark, base_dir).price_lines)


def price_category_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Frequency index of country and offer categories."""
    return pricing.category_index(load(spark, base_dir).price_lines)


def extract_closed_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """Opportunities closed inside the default period, with the closing change."""
    return extracts.extract_closed_cohort(load(spark, base_dir).stage_history)


def enrich_cohort(spark: SparkSession, base_dir: str) -> DataFrame:
    """The closed cohort with reporting attributes."""
    t = load(spark, base_dir)
    return extracts.enrich_cohort(extracts.extract_closed_cohort(t.stage_history), t.opportunities)
