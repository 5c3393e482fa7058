"""Volume and ratio metrics per opportunity.

Several of these count milestone *rows*, not distinct quotes, and repeated
rows count: that is the reporting rule, kept on purpose.  Ratios over quote
sets are two-level aggregations (per set, then per opportunity), so a hot
opportunity is pre-aggregated map-side at both levels.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.arithmetic import ratio2
from dealscope.plans.cycle_times import OPEN_STAGES, PRICING_DESK, milestone_code

VP_APPROVED = ("10251070", "10301070")
CUSTOM_VP_APPROVED = "10301070"
DRAFT_PRICED = "10601013"
DRAFT_UNPRICED = "10601012"
ACTIVE_STAGES = (*OPEN_STAGES, "5 Closed Won")
LINKED_QUOTE = "Linked Quote"


def _fact(df: DataFrame, name: str, value, start=None, end=None, event_type: str = "ROLLING", keys=("opp_id",)):
    null_date = F.lit(None).cast("date")
    return df.select(
        *keys,
        F.lit(name).alias("event_name"),
        F.lit(event_type).alias("event_type"),
        (start if start is not None else null_date).alias("start_date"),
        (end if end is not None else null_date).alias("end_date"),
        value.alias("value"),
    )


def _count_per_opp(rows: DataFrame) -> DataFrame:
    return rows.where(F.col("opp_id").isNotNull()).groupBy("opp_id").agg(F.count(F.lit(1)).alias("n"))


def product_count(price_lines: DataFrame) -> DataFrame:
    """Priced line items per opportunity (repeated rows counted)."""
    return _count_per_opp(price_lines)


def quote_activity_count(milestones: DataFrame) -> DataFrame:
    """Milestone rows per opportunity, whatever their code or time."""
    return _count_per_opp(milestones)


def quotes_per_opportunity(milestones: DataFrame) -> DataFrame:
    """Distinct quotes per opportunity, dated at its first milestone."""
    agg = (
        milestones.where(F.col("opp_id").isNotNull())
        .groupBy("opp_id")
        .agg(F.count_distinct("quote_id").alias("n"), F.min("milestone_ts").alias("first_ts"))
    )
    return _fact(agg, "NO_OF_QUOTES", F.col("n").cast("bigint"), start=F.to_date("first_ts"))


def vp_approval_volume(milestones: DataFrame) -> DataFrame:
    """VP approval milestone rows per opportunity and UTC day."""
    rows = milestones.where(
        F.col("opp_id").isNotNull() & F.col("milestone_ts").isNotNull() & milestone_code().isin(*VP_APPROVED)
    )
    agg = rows.groupBy("opp_id", F.to_date("milestone_ts").alias("day")).agg(F.count(F.lit(1)).alias("n"))
    return _fact(agg, "VPAPPROVAL_VOL", F.col("n"), end=F.col("day"))


def vp_approval_count(milestones: DataFrame) -> DataFrame:
    """Custom VP approval milestone rows per opportunity."""
    return _count_per_opp(milestones.where(milestone_code() == CUSTOM_VP_APPROVED))


def active_opportunities(opportunities: DataFrame) -> DataFrame:
    """Distinct opportunity ids in an open stage or won."""
    return opportunities.where(F.col("stage").isin(*ACTIVE_STAGES)).select("opp_id").distinct()


def _draft_volume(opportunities: DataFrame, milestones: DataFrame, code: str, name: str) -> DataFrame:
    rows = milestones.where(F.col("opp_id").isNotNull() & (milestone_code() == code))
    counts = rows.groupBy("opp_id").agg(F.count(F.lit(1)).alias("n"))
    active = counts.join(active_opportunities(opportunities), "opp_id", "left_semi")
    return _fact(active, name, F.col("n"))


def draft_priced_volume(opportunities: DataFrame, milestones: DataFrame) -> DataFrame:
    """Priced draft-contract milestone rows per active opportunity."""
    return _draft_volume(opportunities, milestones, DRAFT_PRICED, "DRAFT_WITH_PRICING_VOL")


def draft_unpriced_volume(opportunities: DataFrame, milestones: DataFrame) -> DataFrame:
    """Unpriced draft-contract milestone rows per active opportunity."""
    return _draft_volume(opportunities, milestones, DRAFT_UNPRICED, "DRAFT_WITHOUT_PRICING_VOL")


def _linked_sets(milestones: DataFrame) -> DataFrame:
    """Per quote set (opp_id, base_quote_id; a NULL base is a set of its own): linked and desk rows."""
    linked = milestones.where(F.col("opp_id").isNotNull() & (F.col("quote_type") == LINKED_QUOTE))
    return linked.groupBy("opp_id", "base_quote_id").agg(
        F.count(F.lit(1)).alias("linked"),
        F.count_if(milestone_code().isin(*PRICING_DESK)).alias("desk"),
    )


def quotes_per_set(milestones: DataFrame) -> DataFrame:
    """Linked-quote milestone rows per quote set, per opportunity (``ratio2``)."""
    per_opp = _linked_sets(milestones).groupBy("opp_id").agg(
        F.sum("linked").alias("n"), F.count(F.lit(1)).alias("d")
    )
    return _fact(per_opp, "QUOTES_PER_MULTI_QUOTE", ratio2("n", "d"), event_type="STATIC")


def ever_open(stage_history: DataFrame) -> DataFrame:
    """Distinct opportunities with some history row in an open stage."""
    return stage_history.where(F.col("stage").isin(*OPEN_STAGES)).select("opp_id").distinct()


def set_desk_share(milestones: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Summed per-set share of pricing-desk rows, over sets the desk touched, for ever-open opportunities."""
    sets = _linked_sets(milestones).where(F.col("desk") >= 1)
    per_opp = sets.groupBy("opp_id").agg(F.sum(ratio2("desk", "linked")).alias("share"))
    kept = per_opp.join(ever_open(stage_history), "opp_id", "left_semi")
    return _fact(kept, "MULTI_QUOTE_SET", F.col("share"))


def quote_set_facts(milestones: DataFrame, stage_history: DataFrame) -> DataFrame:
    """``quotes_per_set`` and ``set_desk_share`` rows from one per-set aggregation of the log."""
    sets = _linked_sets(milestones)
    per_opp = sets.groupBy("opp_id").agg(
        F.sum("linked").alias("n"),
        F.count(F.lit(1)).alias("d"),
        F.sum(F.when(F.col("desk") >= 1, ratio2("desk", "linked"))).alias("share"),
    )
    flagged = per_opp.join(ever_open(stage_history).withColumn("_open", F.lit(True)), "opp_id", "left")
    null_date = F.lit(None).cast("date")

    def fact(name: str, event_type: str, value):
        return F.struct(
            F.lit(name).alias("event_name"),
            F.lit(event_type).alias("event_type"),
            null_date.alias("start_date"),
            null_date.alias("end_date"),
            value.cast("double").alias("value"),
        )

    facts = F.array(
        fact("QUOTES_PER_MULTI_QUOTE", "STATIC", ratio2("n", "d")),
        F.when(F.col("_open") & F.col("share").isNotNull(), fact("MULTI_QUOTE_SET", "ROLLING", F.col("share"))),
    )
    return flagged.select("opp_id", F.inline(F.filter(facts, lambda x: x.isNotNull())))


def sites_per_linked_quote(milestones: DataFrame, sites: DataFrame) -> DataFrame:
    """Site rows per linked quote, dated at the link; joined on the quote id only."""
    site_counts = sites.groupBy(F.col("opp_id").alias("site_opp_id"), "quote_id").agg(
        F.count(F.lit(1)).alias("site_count")
    )
    linked = (
        milestones.where(F.col("quote_type") == LINKED_QUOTE)
        .groupBy("opp_id", "quote_id")
        .agg(F.min("linked_ts").alias("linked_ts"))
    )
    joined = linked.join(site_counts, "quote_id")
    return _fact(
        joined,
        "SITE_PER_MULTI_QUOTE",
        F.col("site_count"),
        start=F.to_date("linked_ts"),
        keys=("opp_id", "quote_id", "site_opp_id"),
    )


def stage_visit_counts(stage_history: DataFrame) -> DataFrame:
    """History rows per opportunity and stage, with the opportunity's total."""
    per_stage = (
        stage_history.where(F.col("opp_id").isNotNull())
        .groupBy("opp_id", "stage")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    # The window runs over the aggregate: a handful of rows per opportunity.
    total = F.sum("n").over(Window.partitionBy("opp_id"))
    return per_stage.select("opp_id", "stage", "n", total.alias("total"))
