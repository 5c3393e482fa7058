"""Status, flags and enrichment per opportunity or quote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.arithmetic import truncated_div
from dealscope.functions.text import contract_status, stage_label
from dealscope.operators.changes import state_changes
from dealscope.operators.latest import latest_per_key
from dealscope.operators.sequence import with_neighbour
from dealscope.plans.cycle_times import CONTRACT_SIGNED, milestone_code

DEFAULT_SINCE = dt.datetime(2016, 1, 1, tzinfo=dt.timezone.utc)
HISTORY_ORDER = ["changed_ts", "history_id"]


def stage_change_log(stage_history: DataFrame) -> DataFrame:
    """Stage history without saves that repeat the previous stage, with the previous stage."""
    changes = state_changes(stage_history, "opp_id", HISTORY_ORDER, "stage", previous_name="previous_stage")
    return changes.select("opp_id", "history_id", "changed_ts", "stage", "previous_stage")


def last_stage_change(stage_history: DataFrame) -> DataFrame:
    """Per opportunity, the last real stage change (opp_id, history_id, opp_long_id, changed_ts, stage, previous_stage)."""
    changes = state_changes(stage_history, "opp_id", HISTORY_ORDER, "stage", previous_name="previous_stage")
    return latest_per_key(
        changes, ["opp_id"], HISTORY_ORDER, ["history_id", "opp_long_id", "changed_ts", "stage", "previous_stage"]
    )


def current_status(stage_history: DataFrame, since: dt.datetime = DEFAULT_SINCE) -> DataFrame:
    """Each opportunity's last real stage change after ``since``, labelled by stage."""
    last = last_stage_change(stage_history).where(F.col("changed_ts") > F.lit(since))
    return last.select(
        "opp_id",
        stage_label("stage").alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.lit(None).cast("date").alias("start_date"),
        F.to_date("changed_ts").alias("end_date"),
        F.lit(1).cast("bigint").alias("value"),
    )


def sla_outcome(support_requests: DataFrame) -> DataFrame:
    """Completed support requests classed as finished before, after or on their due date."""
    rows = support_requests.where(F.col("due_ts").isNotNull() & F.col("completed_ts").isNotNull())
    due, done = F.to_date("due_ts"), F.to_date("completed_ts")
    name = F.when(due > done, "GSAT_BEFORE").when(due < done, "GSAT_AFTER").otherwise("GSAT_ON_TIME")
    outcomes = rows.select("opp_id", name.alias("event_name"), "completed_ts").distinct()
    return outcomes.select(
        "opp_id",
        "event_name",
        F.lit("STATIC").alias("event_type"),
        F.lit(None).cast("date").alias("start_date"),
        F.to_date("completed_ts").alias("end_date"),
        F.lit(1).cast("bigint").alias("value"),
    )


def contract_completed(milestones: DataFrame) -> DataFrame:
    """Opportunities with a contract-signed milestone."""
    rows = milestones.where(F.col("opp_id").isNotNull() & (milestone_code() == CONTRACT_SIGNED))
    return rows.select("opp_id").distinct().select("opp_id", F.lit(True).alias("flag"))


def _presence_flags(universe: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """One row per opp_id of ``universe`` with a boolean per source.

    All id lists are unioned and reduced in one aggregation instead of one
    join per flag; partial aggregation keeps hot ids cheap.
    """
    tagged = universe.where(F.col("opp_id").isNotNull()).select("opp_id", F.lit("_universe").alias("_src"))
    for name, df in sources.items():
        tagged = tagged.unionByName(df.where(F.col("opp_id").isNotNull()).select("opp_id", F.lit(name).alias("_src")))
    flags = tagged.groupBy("opp_id").agg(
        F.max(F.col("_src") == "_universe").alias("_in"),
        *[F.max(F.col("_src") == name).alias(name) for name in sources],
    )
    return flags.where("_in").select("opp_id", *sources)


def desk_engaged(stage_history: DataFrame, team_forms: DataFrame, teams: tuple[str, ...] = ("PCM",)) -> DataFrame:
    """Every opportunity of the stage history, flagged if a listed team filed a form for it."""
    forms = team_forms.where(F.col("team").isin(*teams))
    return _presence_flags(stage_history, {"flag": forms})


def support_flags(
    stage_history: DataFrame, support_requests: DataFrame, team_forms: DataFrame, designs: DataFrame
) -> DataFrame:
    """Every opportunity of the stage history with presence flags for requests, forms and designs."""
    return _presence_flags(
        stage_history, {"has_support": support_requests, "has_form": team_forms, "has_design": designs}
    )


def sales_hierarchy(opportunities: DataFrame, directors: DataFrame) -> DataFrame:
    """Each opportunity's sales director and zone VP, through the owner's staff id."""
    opps = opportunities.where(F.col("owner_staff_id").isNotNull()).select("opp_id", "owner_id", "owner_staff_id")
    dirs = directors.where(F.col("staff_id").isNotNull()).select("staff_id", "director_name", "zone_vp_user")
    joined = opps.join(dirs, opps["owner_staff_id"] == dirs["staff_id"])
    return joined.select("opp_id", "owner_id", "director_name", "zone_vp_user")


def management_chain(opportunities: DataFrame, users: DataFrame, directors: DataFrame, levels: int = 9) -> DataFrame:
    """Sales director, zone VP and management path of each opportunity's owner.

    The path lists the owner's managers from the highest level down to level 0, joined
    by ``_``; a missing level stays as empty text, so positions can be compared.
    Opportunities whose owner or director is unknown are left out.
    """
    path = F.concat_ws("_", *[F.coalesce(F.col(f"level_{k}").cast("string"), F.lit("")) for k in reversed(range(levels))])
    owners = users.select(F.col("user_id").alias("owner_id"), "staff_id", path.alias("chain_path"))
    known = owners.join(directors.select("staff_id", "director_name", "zone_vp_user"), "staff_id")
    rows = opportunities.select("opp_id", "owner_id").join(known, "owner_id")
    return rows.select("opp_id", "owner_id", "director_name", "zone_vp_user", "chain_path")


def product_rollup(price_lines: DataFrame) -> DataFrame:
    """Per opportunity, the sorted distinct products at each hierarchy level, joined by ``;``."""
    levels = ["level1", "level2", "level3", "level4"]
    rows = price_lines.where(F.col("opp_id").isNotNull())
    return rows.groupBy("opp_id").agg(
        *[F.array_join(F.array_sort(F.collect_set(c)), ";").alias(c) for c in levels]
    )


def parallel_adoption(milestones: DataFrame) -> DataFrame:
    """Base-quote milestone rows per opportunity long id, flagged as adopting parallel quoting."""
    rows = milestones.where((F.col("quote_type") == "Base Quote") & F.col("opp_long_id").isNotNull())
    return rows.groupBy("opp_long_id").agg(F.count(F.lit(1)).alias("n")).withColumn("flag", F.lit(True))


def contract_timeline(contract_log: DataFrame) -> DataFrame:
    """Per contracted quote: association date and first and last approval and download dates."""
    rows = contract_log.where(
        F.col("quote_id").isNotNull()
        & F.col("modified_ts").isNotNull()
        & F.col("event").isin("Status Update", "Quote-Association")
    ).withColumn("status", contract_status("modification"))

    def at(status: str):
        return F.when(F.col("status") == status, F.to_date("modified_ts"))

    agg = rows.groupBy("quote_id").agg(
        F.min(at("Creation")).alias("created_date"),
        F.min(at("CD-Approved")).alias("fa"),
        F.max(at("CD-Approved")).alias("la"),
        F.min(at("Downloaded")).alias("fd"),
        F.max(at("Downloaded")).alias("ld"),
    )
    both = F.col("fa").isNotNull() & F.col("fd").isNotNull()
    return agg.where(F.col("created_date").isNotNull()).select(
        "quote_id",
        "created_date",
        F.when(both, F.col("fa")).alias("first_approved"),
        F.when(both, F.col("la")).alias("last_approved"),
        F.when(both, F.col("fd")).alias("first_downloaded"),
        F.when(both, F.col("ld")).alias("last_downloaded"),
    )


# Contract statuses that get their own column, with the column name.
CONTRACT_STATUS_COLUMNS = {
    "Creation": "creation",
    "Draft": "draft",
    "Review": "in_review",
    "CD-Approved": "cd_approved",
    "Downloaded": "downloaded",
    "Executed": "executed",
    "Cancelled": "cancelled",
}


def contract_status_pivot(contract_log: DataFrame) -> DataFrame:
    """One row per contract document with the latest time of each status as a column.

    The status list is fixed, so the pivot is a set of conditional maxima in
    one aggregation (no extra pass to discover pivot values).
    """
    rows = contract_log.where(
        F.col("quote_id").isNotNull() & F.col("doc_id").isNotNull() & F.col("modification").isNotNull()
    ).withColumn("status", contract_status("modification"))
    return rows.groupBy("quote_id", "doc_id").agg(
        *[
            F.max(F.when(F.col("status") == status, F.col("modified_ts"))).alias(column)
            for status, column in CONTRACT_STATUS_COLUMNS.items()
        ]
    )


def opportunity_status_documents(stage_history: DataFrame) -> DataFrame:
    """Stage status records as JSON documents ``(id, doc)`` for a search index; NULL keys are omitted."""
    rows = stage_history.distinct()
    # A record without a history id gets a stable id from its content.
    content = F.to_json(F.struct(*[F.col(c) for c in stage_history.columns]))
    doc_id = F.coalesce(F.col("history_id").cast("string"), F.sha2(content, 256))
    doc = F.struct(
        doc_id.alias("id"),
        F.col("opp_id"),
        F.col("stage"),
        F.col("changed_ts").alias("created_ts"),
        F.col("modified_ts"),
    )
    options = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}
    return rows.select(doc_id.alias("id"), F.to_json(doc, options).alias("doc"))


CLOSED_STAGES = ("5 Closed Lost", "5 Closed Won", "5 Closed Disqualified")


def win_rate(stage_history: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Per calendar quarter of the closing change and segment: closed and won opportunities and the win rate.

    An opportunity is closed when its last real stage change is a close; it
    counts in the quarter of that change.  Segment comes from the current
    opportunity extract (NULL when unknown).
    """
    closed = last_stage_change(stage_history).where(F.col("stage").isin(*CLOSED_STAGES))
    segments = opportunities.select("opp_id", "segment")
    rows = closed.join(segments, "opp_id", "left")
    per_quarter = rows.groupBy(F.trunc(F.to_date("changed_ts"), "quarter").alias("quarter"), "segment").agg(
        F.count(F.lit(1)).alias("closed"), F.count_if(F.col("stage") == "5 Closed Won").alias("won")
    )
    return per_quarter.withColumn("win_rate", F.col("won") / F.col("closed"))


def stage_dwell(stage_history: DataFrame) -> DataFrame:
    """Per opportunity and stage: first entry, number of visits and whole seconds spent in the stage.

    A visit starts at a real stage change and ends at the next one of the
    same opportunity; the current stage's visit is still open and adds no
    time.  Saves that repeat the stage do not start a new visit.
    """
    changes = state_changes(stage_history, "opp_id", HISTORY_ORDER, "stage")
    visits = with_neighbour(changes, ["opp_id"], HISTORY_ORDER, ["changed_ts"], "_next", "next")
    micros = F.unix_micros("_next.changed_ts") - F.unix_micros("changed_ts")
    seconds = truncated_div(micros, 1_000_000)
    return visits.groupBy("opp_id", "stage").agg(
        F.min("changed_ts").alias("entered_ts"),
        F.count(F.lit(1)).alias("visits"),
        F.sum(seconds).alias("dwell_seconds"),
    )


# Pipeline stages in order; Closed Won is the top, lost or disqualified closes advance nowhere.
PIPELINE_RANKS = {"0 Identify": 0, "1 Qualify": 1, "2 Solve": 2, "3 Propose": 3, "4 Negotiate": 4, "5 Closed Won": 5}


def stage_conversion(stage_history: DataFrame) -> DataFrame:
    """Per pipeline stage: opportunities that reached it, and how many later reached a higher stage.

    An opportunity reached a stage if it has a history row in it; it
    advanced if some row in a higher-ranked stage (Closed Won highest) follows
    its first entry into the stage, by time and then history id.  One aggregation per
    opportunity computes every stage's first entry and latest higher-stage
    time, so a hot opportunity is combined map-side.
    """
    rows = stage_history.where(F.col("opp_id").isNotNull() & F.col("changed_ts").isNotNull())
    rank = F.lit(None).cast("int")
    for stage, r in reversed(list(PIPELINE_RANKS.items())):
        rank = F.when(F.col("stage") == stage, F.lit(r)).otherwise(rank)
    rows = rows.withColumn("_rank", rank).where(F.col("_rank").isNotNull())
    top = max(PIPELINE_RANKS.values())
    saved = F.struct("changed_ts", "history_id")
    per_opp = rows.groupBy("opp_id").agg(
        *[F.min(F.when(F.col("_rank") == r, saved)).alias(f"in{r}") for r in range(top)],
        *[F.max(F.when(F.col("_rank") > r, saved)).alias(f"up{r}") for r in range(top)],
    )
    names = {r: s for s, r in PIPELINE_RANKS.items()}
    per_stage = F.array(
        *[
            F.struct(
                F.lit(names[r]).alias("stage"),
                F.col(f"in{r}").isNotNull().alias("reached"),
                (F.col(f"up{r}") > F.col(f"in{r}")).alias("advanced"),
            )
            for r in range(top)
        ]
    )
    stages = per_opp.select(F.inline(per_stage)).where("reached")
    counts = stages.groupBy("stage").agg(
        F.count(F.lit(1)).alias("reached"), F.count_if(F.col("advanced")).alias("advanced")
    )
    return counts.withColumn("conversion", F.col("advanced") / F.col("reached"))
