"""Cycle-time metrics: days from a start event to an end event per opportunity.

Every metric here returns the metric fact shape
``(opp_id, event_name, event_type, start_date, end_date, value)`` (the two
per-quote contract metrics add ``quote_id``).  The start is the earliest
start event and the end the latest end event unless stated otherwise; an
opportunity missing either side has no row, and a negative gap is kept.

The milestone metrics are declared as spans over one log, so the nightly
suite computes all of them in a single aggregation of ``milestones``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.arithmetic import clamped_days, elapsed_days, elapsed_days_exact, truncated_div
from dealscope.functions.text import clean_code
from dealscope.operators.latest import latest_per_key
from dealscope.operators.span import Span, merge_span_bounds, span_fact_structs, span_facts

# Milestone codes that mark a quote's creation (created, created from template, copied).
QUOTE_CREATED = ("10001010", "10001088", "10001410")
# Milestone codes of pricing-desk engagement.
PRICING_DESK = ("10251109", "10251110", "10301109", "10301110")
CONTRACT_SIGNED = "10601020"

# Milestone cycle times: query name -> (event name, start codes, end codes, day rule).
MILESTONE_SPANS = {
    "approval_time": ("APPROVAL_TIME", ("10301130",), ("10601010",), "date"),
    "credit_check_time": ("EVAL_TIME", ("10501010",), ("10501070", "10501080", "10501090"), "date"),
    "pricing_desk_time": ("PCM_ENGAGED_QUOTE", PRICING_DESK, ("10251112", "10301112"), "date"),
    "price_to_sign_time": ("PRICE_CONTRACT_SIGN", ("10301050",), (CONTRACT_SIGNED,), "date"),
    "negotiation_time": ("PRICE_NEG_TIME", QUOTE_CREATED, ("10301130",), "date"),
    "vp_approval_time": ("VP_APPROVAL", ("10251060", "10301060"), ("10251070", "10301070"), "date"),
    "config_time": ("CONFIG_TIME", QUOTE_CREATED, ("10301010",), "date"),
    "contracting_time": ("CONTRACTING_TIME", ("10601013", "10601015"), (CONTRACT_SIGNED,), "date"),
    "export_check_time": (
        "ECS_TIME",
        ("10401005",),
        ("10401030", "10401035", "10401040", "10401050", "10401060", "10401070"),
        "date",
    ),
    "initial_draft_time": ("INITIAL_DRAFT_CONTRACT", QUOTE_CREATED, ("10601012",), "exact"),
    "quote_priced_time": ("QUOTE_PRICED", QUOTE_CREATED, ("10301050",), "date"),
}

OPEN_STAGES = ("2 Solve", "3 Propose", "4 Negotiate")
SOLVE = "2 Solve"
QUALIFY = "1 Qualify"
CLOSED_WON = "5 Closed Won"


def milestone_code() -> Column:
    return clean_code(F.col("milestone_id"))


def _when_code(codes: tuple[str, ...], ts: str = "milestone_ts") -> Column:
    return F.when(milestone_code().isin(*codes), F.col(ts))


def milestone_span(name: str) -> Span:
    """The span declaration of one milestone metric, or of ``create_to_sign_time``."""
    if name == "create_to_sign_time":
        return Span("OPP_CONTRACT_SIGN", F.col("opp_created_ts"), _when_code((CONTRACT_SIGNED,)), "date")
    label, starts, ends, rule = MILESTONE_SPANS[name]
    return Span(label, _when_code(starts), _when_code(ends), rule)


def milestone_cycle_times(milestones: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Several milestone metrics at once: one scan and one aggregation of the log."""
    names = names or [*MILESTONE_SPANS, "create_to_sign_time"]
    rows = milestones.where(F.col("opp_id").isNotNull())
    if "create_to_sign_time" not in names:
        # Only start and end rows can matter; drop the rest before the shuffle.
        codes = sorted({c for n in names for c in (*MILESTONE_SPANS[n][1], *MILESTONE_SPANS[n][2])})
        rows = rows.where(F.col("milestone_ts").isNotNull() & milestone_code().isin(*codes))
    return span_facts(rows, "opp_id", [milestone_span(n) for n in names])


DRAFT_PRICED = "10601013"
DRAFT_UNPRICED = "10601012"
ACTIVE_STAGES = (*OPEN_STAGES, CLOSED_WON)


def milestone_opportunity_facts(milestones: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Every per-opportunity milestone metric of the nightly suite from one scan of the log.

    All milestone cycle times, distinct quotes per opportunity and the two
    draft-contract volumes come from a two-level aggregation: per
    (opportunity, quote) first, which also spreads a hot opportunity over its
    quotes, then per opportunity, where the distinct quotes are the number
    of quote groups.  Draft volumes are kept for active opportunities only.
    """
    names = [*MILESTONE_SPANS, "create_to_sign_time"]
    spans = [milestone_span(n) for n in names]
    rows = milestones.where(F.col("opp_id").isNotNull())
    code = milestone_code()
    pick = {"min": F.min, "max": F.max}
    level1 = rows.groupBy("opp_id", "quote_id").agg(
        *[pick[sp.start_pick](sp.start).alias(f"s{i}") for i, sp in enumerate(spans)],
        *[pick[sp.end_pick](sp.end).alias(f"e{i}") for i, sp in enumerate(spans)],
        F.count_if(code == DRAFT_PRICED).alias("dp"),
        F.count_if(code == DRAFT_UNPRICED).alias("du"),
        F.min("milestone_ts").alias("first_ts"),
    )
    per_opp = merge_span_bounds(
        level1,
        ["opp_id"],
        spans,
        [
            F.sum("dp").alias("dp"),
            F.sum("du").alias("du"),
            F.min("first_ts").alias("first_ts"),
            F.count_if(F.col("quote_id").isNotNull()).alias("n_quotes"),
        ],
    )
    active = opportunities.where(F.col("stage").isin(*ACTIVE_STAGES)).select("opp_id").distinct()
    per_opp = per_opp.join(active.withColumn("_active", F.lit(True)), "opp_id", "left")
    null_date = F.lit(None).cast("date")

    def volume(name: str, count: str):
        return F.when(
            F.col("_active") & (F.col(count) >= 1),
            F.struct(
                F.lit(name).alias("event_name"),
                F.lit("ROLLING").alias("event_type"),
                null_date.alias("start_date"),
                null_date.alias("end_date"),
                F.col(count).cast("bigint").alias("value"),
            ),
        )

    quotes = F.struct(
        F.lit("NO_OF_QUOTES").alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.to_date("first_ts").alias("start_date"),
        null_date.alias("end_date"),
        F.col("n_quotes").cast("bigint").alias("value"),
    )
    facts = [
        *span_fact_structs(spans),
        quotes,
        volume("DRAFT_WITH_PRICING_VOL", "dp"),
        volume("DRAFT_WITHOUT_PRICING_VOL", "du"),
    ]
    return per_opp.select("opp_id", F.inline(F.filter(F.array(*facts), lambda x: x.isNotNull())))


def approval_time(milestones: DataFrame) -> DataFrame:
    """Days from price finalized to contracting begun."""
    return milestone_cycle_times(milestones, ["approval_time"])


def credit_check_time(milestones: DataFrame) -> DataFrame:
    """Days from credit check start to its last outcome."""
    return milestone_cycle_times(milestones, ["credit_check_time"])


def pricing_desk_time(milestones: DataFrame) -> DataFrame:
    """Days from pricing-desk engagement to desk completion."""
    return milestone_cycle_times(milestones, ["pricing_desk_time"])


def price_to_sign_time(milestones: DataFrame) -> DataFrame:
    """Days from price validated to contract signed."""
    return milestone_cycle_times(milestones, ["price_to_sign_time"])


def negotiation_time(milestones: DataFrame) -> DataFrame:
    """Days from quote creation to price finalized."""
    return milestone_cycle_times(milestones, ["negotiation_time"])


def vp_approval_time(milestones: DataFrame) -> DataFrame:
    """Days from VP approval request to VP approval."""
    return milestone_cycle_times(milestones, ["vp_approval_time"])


def config_time(milestones: DataFrame) -> DataFrame:
    """Days from quote creation to price requested."""
    return milestone_cycle_times(milestones, ["config_time"])


def contracting_time(milestones: DataFrame) -> DataFrame:
    """Days from draft contract to contract signed."""
    return milestone_cycle_times(milestones, ["contracting_time"])


def export_check_time(milestones: DataFrame) -> DataFrame:
    """Days from export compliance check start to its last outcome."""
    return milestone_cycle_times(milestones, ["export_check_time"])


def initial_draft_time(milestones: DataFrame) -> DataFrame:
    """Whole elapsed days (timestamp grain) from quote creation to the unpriced draft contract."""
    return milestone_cycle_times(milestones, ["initial_draft_time"])


def quote_priced_time(milestones: DataFrame) -> DataFrame:
    """Days from quote creation to price validated."""
    return milestone_cycle_times(milestones, ["quote_priced_time"])


def create_to_sign_time(milestones: DataFrame) -> DataFrame:
    """Days from the opportunity's creation to contract signed."""
    return milestone_cycle_times(milestones, ["create_to_sign_time"])


def _history_rows(stage_history: DataFrame) -> DataFrame:
    return stage_history.where(F.col("opp_id").isNotNull() & F.col("changed_ts").isNotNull())


def _stage_ts(stage: str) -> Column:
    return F.when(F.col("stage") == stage, F.col("changed_ts"))


def stage_history_spans(stage_history: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Stage-history cycle times in one aggregation (whole elapsed days)."""
    spans = {
        "create_to_design_time": Span("OPP_DESIGN", F.col("changed_ts"), _stage_ts(SOLVE), "exact"),
        "stage0_time": Span("OPP_STAGE0", F.col("changed_ts"), _stage_ts(QUALIFY), "exact"),
        "stage1_time": Span("OPP_STAGE1", _stage_ts(QUALIFY), _stage_ts(SOLVE), "exact"),
    }
    names = names or list(spans)
    return span_facts(_history_rows(stage_history), "opp_id", [spans[n] for n in names])


def create_to_design_time(stage_history: DataFrame) -> DataFrame:
    """Whole days from the first stage change to the latest entry into Solve."""
    return stage_history_spans(stage_history, ["create_to_design_time"])


def stage0_time(stage_history: DataFrame) -> DataFrame:
    """Whole days from the first stage change to the latest Qualify row."""
    return stage_history_spans(stage_history, ["stage0_time"])


def stage1_time(stage_history: DataFrame) -> DataFrame:
    """Whole days from the first Qualify row to the latest Solve row."""
    return stage_history_spans(stage_history, ["stage1_time"])


def create_to_won_time(stage_history: DataFrame) -> DataFrame:
    """Whole days from the first stage change to the last, when the last is Closed Won.

    Among rows tied at the latest time the largest history id decides.
    """
    rows = _history_rows(stage_history)
    bounds = rows.groupBy("opp_id").agg(
        F.min("changed_ts").alias("s"),
        F.max(F.struct("changed_ts", "history_id", "stage")).alias("last"),
    )
    won = bounds.where(F.col("last.stage") == CLOSED_WON)
    return won.select(
        "opp_id",
        F.lit("OPP_CONTRACT_SIGN").alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.to_date("s").alias("start_date"),
        F.to_date("last.changed_ts").alias("end_date"),
        elapsed_days_exact(F.col("s"), F.col("last.changed_ts")).alias("value"),
    )


def quote_to_design_time(milestones: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Whole days from midnight of the first quote creation date to the latest Solve time.

    Both logs are projected to (opp_id, start, end) and unioned, so one
    aggregation computes the metric without joining two aggregates.
    """
    starts = milestones.where(F.col("opp_id").isNotNull()).select(
        "opp_id",
        F.to_date(_when_code(QUOTE_CREATED)).cast("timestamp").alias("s"),
        F.lit(None).cast("timestamp").alias("e"),
    )
    ends = stage_history.where(F.col("opp_id").isNotNull()).select(
        "opp_id", F.lit(None).cast("timestamp").alias("s"), _stage_ts(SOLVE).alias("e")
    )
    both = starts.unionByName(ends)
    return span_facts(both, "opp_id", [Span("DESIGN_QUOTE", F.col("s"), F.col("e"), "exact")])


def design_start_lag(stage_history: DataFrame, designs: DataFrame) -> DataFrame:
    """Whole days from the latest Solve stage to the creation of the first design record."""
    starts = stage_history.where(F.col("opp_id").isNotNull()).select(
        "opp_id", _stage_ts(SOLVE).alias("s"), F.lit(None).cast("timestamp").alias("e")
    )
    ends = designs.where(F.col("opp_id").isNotNull()).select(
        "opp_id", F.lit(None).cast("timestamp").alias("s"), F.col("design_created_ts").alias("e")
    )
    span = Span("DESIGN_VISESTART", F.col("s"), F.col("e"), "exact", start_pick="max", end_pick="min")
    return span_facts(starts.unionByName(ends), "opp_id", [span])


def design_team_time(team_forms: DataFrame, team: str = "DA", release: str = "Release to Sales/Pricing") -> DataFrame:
    """Days from form creation to release, for the latest design-architect release on an open opportunity."""
    rows = team_forms.where(
        F.col("opp_id").isNotNull()
        & F.col("changed_ts").isNotNull()
        & (F.col("team") == team)
        & (F.col("new_value") == release)
        & F.col("stage").isin(*OPEN_STAGES)
    )
    latest = latest_per_key(rows, ["opp_id"], ["changed_ts", "change_id"], ["form_ts", "changed_ts"])
    return latest.where(F.col("form_ts").isNotNull()).select(
        "opp_id",
        F.lit("DA_ENGAGED_TIME").alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.to_date("form_ts").alias("start_date"),
        F.to_date("changed_ts").alias("end_date"),
        elapsed_days(F.col("form_ts"), F.col("changed_ts")).alias("value"),
    )


def quote_opportunities(milestones: DataFrame) -> DataFrame:
    """Distinct (opp_id, quote_id) pairs of the milestone log."""
    return (
        milestones.where(F.col("opp_id").isNotNull() & F.col("quote_id").isNotNull())
        .select("opp_id", "quote_id")
        .distinct()
    )


def _per_quote_facts(bounds: DataFrame, milestones: DataFrame, label: str) -> DataFrame:
    facts = bounds.where(F.col("s").isNotNull() & F.col("e").isNotNull()).select(
        "quote_id",
        F.to_date("s").alias("start_date"),
        F.to_date("e").alias("end_date"),
        clamped_days(F.col("s"), F.col("e")).alias("value"),
    )
    return facts.join(quote_opportunities(milestones), "quote_id").select(
        "opp_id",
        "quote_id",
        F.lit(label).alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        "start_date",
        "end_date",
        "value",
    )


AMENDMENT_APPROVED = "Amendment Status updated to CD-Approved"
AMENDMENT_DOWNLOADED = "Amendment Status updated to Downloaded"


def _contract_rows(contract_log: DataFrame) -> DataFrame:
    return contract_log.where(F.col("quote_id").isNotNull() & F.col("modified_ts").isNotNull())


def contract_execution_time(contract_log: DataFrame, milestones: DataFrame) -> DataFrame:
    """Days per quote from its first to its last approval or download event (never below 0)."""
    rows = _contract_rows(contract_log).where(F.col("modification").isin(AMENDMENT_APPROVED, AMENDMENT_DOWNLOADED))
    bounds = rows.groupBy("quote_id").agg(F.min("modified_ts").alias("s"), F.max("modified_ts").alias("e"))
    return _per_quote_facts(bounds, milestones, "CONTRACT_EXECUTION")


def final_contract_time(contract_log: DataFrame, milestones: DataFrame) -> DataFrame:
    """Days per quote from association (version 0) to the final download (never below 0)."""
    rows = _contract_rows(contract_log)
    bounds = rows.groupBy("quote_id").agg(
        F.min(
            F.when((F.col("event") == "Quote-Association") & (F.col("quote_version") == 0), F.col("modified_ts"))
        ).alias("s"),
        F.max(
            F.when(
                (F.col("event") == "Status Update") & (F.col("modification") == AMENDMENT_DOWNLOADED),
                F.col("modified_ts"),
            )
        ).alias("e"),
    )
    return _per_quote_facts(bounds, milestones, "FINAL_CONTRACT_GENERATION")


def contract_cycle_times(contract_log: DataFrame, milestones: DataFrame) -> DataFrame:
    """Both per-quote contract times from one aggregation of the contract log.

    Same rows as ``contract_execution_time`` and ``final_contract_time``
    together: one pass over the log, one set of (opportunity, quote) pairs.
    """
    rows = _contract_rows(contract_log)
    ts, mod, event = F.col("modified_ts"), F.col("modification"), F.col("event")
    bounds = rows.groupBy("quote_id").agg(
        F.min(F.when(mod.isin(AMENDMENT_APPROVED, AMENDMENT_DOWNLOADED), ts)).alias("s0"),
        F.max(F.when(mod.isin(AMENDMENT_APPROVED, AMENDMENT_DOWNLOADED), ts)).alias("e0"),
        F.min(F.when((event == "Quote-Association") & (F.col("quote_version") == 0), ts)).alias("s1"),
        F.max(F.when((event == "Status Update") & (mod == AMENDMENT_DOWNLOADED), ts)).alias("e1"),
    )

    def fact(i: int, label: str):
        s, e = F.col(f"s{i}"), F.col(f"e{i}")
        return F.when(
            s.isNotNull() & e.isNotNull(),
            F.struct(
                F.lit(label).alias("event_name"),
                F.lit("ROLLING").alias("event_type"),
                F.to_date(s).alias("start_date"),
                F.to_date(e).alias("end_date"),
                clamped_days(s, e).alias("value"),
            ),
        )

    facts = F.filter(F.array(fact(0, "CONTRACT_EXECUTION"), fact(1, "FINAL_CONTRACT_GENERATION")), lambda x: x.isNotNull())
    per_quote = bounds.select("quote_id", F.inline(facts))
    return per_quote.join(quote_opportunities(milestones), "quote_id").select(
        "opp_id", "quote_id", "event_name", "event_type", "start_date", "end_date", "value"
    )


def last_quote_lag(milestones: DataFrame) -> DataFrame:
    """Milliseconds from an opportunity's creation to the creation of its latest quote."""
    bounds = (
        milestones.where(F.col("opp_id").isNotNull())
        .groupBy("opp_id")
        .agg(F.max("quote_created_ts").alias("latest"), F.min("opp_created_ts").alias("created"))
        .where(F.col("latest").isNotNull() & F.col("created").isNotNull())
    )
    micros = F.unix_micros("latest") - F.unix_micros("created")
    return bounds.select("opp_id", truncated_div(micros, 1000).alias("millis"))
