"""Marketing funnel with last-touch campaign attribution.

Stages: every campaign activity is an inquiry; a lead becomes
marketing-qualified (MQL), sales-accepted (SAL) and sales-qualified (SQL)
from its status changes; a qualified lead whose opportunity is finally won
is a win.  Each lead is attributed to its person's latest campaign
activity (last touch), and a campaign's cost is split evenly over the
funnel rows attributed to it.

Campaigns are a small dimension; joins to them are left to Spark, which
broadcasts them when their measured size is below the broadcast threshold
and falls back to a shuffle join otherwise.  Latest-row picks are
aggregates, so a person with hundreds of activities is combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.operators.latest import latest_per_key
from dealscope.operators.sequence import with_neighbour

# Statuses that make a lead marketing-qualified.
MQL_STATUSES = (
    "Marketing Qualified Lead",
    "Connected-Still Qualifying",
    "Outreach Made-Pending Response",
    "Qualified",
    "Disqualified",
)
SQL_STATUS = "Qualified"
MARKETING_USERS = (700000, 700039)
CLOSED_WON = "5 Closed Won"

FUNNEL_COLUMNS = (
    "lead_id",
    "campaign_id",
    "person_id",
    "opp_id",
    "campaign_type",
    "activity_type",
    "activity_id",
    "activity_ts",
    "first_name",
    "last_name",
    "email",
    "organization",
    "account_group",
    "event_name",
    "event_type",
    "start_ts",
    "value",
    "campaign_created_ts",
    "unit_cost",
)
PERSON_COLUMNS = ("first_name", "last_name", "email", "organization", "account_group")


def lead_stage_entries(lead_history: DataFrame, marketing_users: tuple[int, int] = MARKETING_USERS) -> DataFrame:
    """Each lead's first times as marketing-qualified, sales-accepted and sales-qualified.

    Sales-accepted is the first status change made by a user outside the
    marketing id range.  The three are independent.
    """
    lo, hi = marketing_users
    rows = lead_history.where(
        (F.col("field") == "Status") & F.col("lead_id").isNotNull() & F.col("changed_ts").isNotNull()
    )
    ts = F.col("changed_ts")
    by_sales = F.col("changed_by").isNotNull() & ~F.col("changed_by").between(lo, hi)
    entries = rows.groupBy("lead_id").agg(
        F.min(F.when(F.col("new_value").isin(*MQL_STATUSES), ts)).alias("mql_ts"),
        F.min(F.when(by_sales, ts)).alias("sal_ts"),
        F.min(F.when(F.col("new_value") == SQL_STATUS, ts)).alias("sql_ts"),
    )
    return entries.where(F.col("mql_ts").isNotNull() | F.col("sal_ts").isNotNull() | F.col("sql_ts").isNotNull())


def typed_campaigns(campaigns: DataFrame) -> DataFrame:
    """Campaigns that have a type, with the attributes the funnel reports."""
    return campaigns.where(F.col("campaign_type").isNotNull()).select(
        "campaign_id", "campaign_type", F.col("created_ts").alias("campaign_created_ts"), "cost"
    )


def last_touch(activities: DataFrame, people: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Each lead person's latest activity in a typed campaign, with campaign and person details.

    The campaign filter applies per activity before the latest one is
    picked; the lead filter applies per person, so it is joined after the
    aggregation, on one row per person.
    """
    camps = typed_campaigns(campaigns)
    acts = activities.where(F.col("person_id").isNotNull() & F.col("activity_ts").isNotNull()).join(
        camps.select("campaign_id"), "campaign_id", "left_semi"
    )
    latest = latest_per_key(
        acts,
        ["person_id"],
        ["activity_ts", "activity_id"],
        ["activity_id", "activity_ts", "activity_type", "campaign_id"],
    )
    leads = people.where(F.col("lead_id").isNotNull()).select("person_id", "lead_id", "opp_id", *PERSON_COLUMNS)
    touched = latest.join(leads, "person_id").join(camps, "campaign_id")
    return touched.select(
        "person_id",
        "lead_id",
        "opp_id",
        "activity_id",
        "activity_ts",
        "activity_type",
        "campaign_id",
        "campaign_type",
        "campaign_created_ts",
        "cost",
        *PERSON_COLUMNS,
    )


def funnel_inquiries(activities: DataFrame, people: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Every distinct activity in a typed campaign as an inquiry row; no lead is needed."""
    acts = activities.distinct().join(typed_campaigns(campaigns).select("campaign_id", "campaign_type"), "campaign_id")
    persons = people.select("person_id", *PERSON_COLUMNS)
    rows = acts.join(persons, "person_id", "left")
    return rows.select(
        F.lit(None).cast("bigint").alias("lead_id"),
        "campaign_id",
        "person_id",
        F.lit(None).cast("bigint").alias("opp_id"),
        "campaign_type",
        "activity_type",
        "activity_id",
        "activity_ts",
        *PERSON_COLUMNS,
        F.lit("Inquiry").alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.col("activity_ts").alias("start_ts"),
        F.lit(1).cast("bigint").alias("value"),
        F.lit(None).cast("timestamp").alias("campaign_created_ts"),
        F.lit(None).cast("double").alias("unit_cost"),
    )


def _attributed(entries: DataFrame, touches: DataFrame, entry_col: str, name: str) -> DataFrame:
    """Stage entries joined to their last touch, with the campaign cost split over the stage's rows."""
    rows = entries.where(F.col(entry_col).isNotNull()).select("lead_id", entry_col).join(touches, "lead_id")
    # Rows per campaign: at most one row per campaign, so the join back is broadcast-sized.
    per_campaign = rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("_rows"))
    rows = rows.join(per_campaign, "campaign_id")
    return rows.select(
        "lead_id",
        "campaign_id",
        "person_id",
        "opp_id",
        "campaign_type",
        F.lit(None).cast("string").alias("activity_type"),
        "activity_id",
        "activity_ts",
        *PERSON_COLUMNS,
        F.lit(name).alias("event_name"),
        F.lit("ROLLING").alias("event_type"),
        F.col(entry_col).alias("start_ts"),
        F.lit(1).cast("bigint").alias("value"),
        "campaign_created_ts",
        (F.col("cost").cast("double") / F.col("_rows")).alias("unit_cost"),
    )


def funnel_marketing_qualified(entries: DataFrame, touches: DataFrame) -> DataFrame:
    """MQL rows attributed to the last touch, with cost per lead."""
    return _attributed(entries, touches, "mql_ts", "MQL")


def funnel_sales_accepted(entries: DataFrame, touches: DataFrame) -> DataFrame:
    """SAL rows attributed to the last touch, with cost per lead."""
    return _attributed(entries, touches, "sal_ts", "SAL")


def funnel_sales_qualified(entries: DataFrame, touches: DataFrame) -> DataFrame:
    """SQL rows attributed to the last touch, with cost per lead."""
    return _attributed(entries, touches, "sql_ts", "SQL")


def latest_stage(stage_history: DataFrame) -> DataFrame:
    """Each opportunity's stage at its latest change (ties by the largest history id)."""
    rows = stage_history.where(F.col("opp_id").isNotNull() & F.col("changed_ts").isNotNull())
    return latest_per_key(rows, ["opp_id"], ["changed_ts", "history_id"], ["stage"])


def funnel_wins(qualified: DataFrame, stage_history: DataFrame) -> DataFrame:
    """Sales-qualified rows whose opportunity was finally won, still dated at qualification."""
    won = latest_stage(stage_history).where(F.col("stage") == CLOSED_WON).select("opp_id")
    rows = qualified.where(F.col("opp_id").isNotNull()).join(won, "opp_id", "left_semi")
    return rows.withColumn("event_name", F.lit("WIN")).select(*FUNNEL_COLUMNS)


def monthly_cost_per_lead(marketing_qualified: DataFrame, sales_qualified: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Per campaign month: spend, MQL and SQL rows, and cost per MQL and per SQL (appointment).

    Rows are first reduced to one row per campaign, so each campaign's cost
    counts once in its month however many funnel rows it has.
    """
    tagged = marketing_qualified.select("campaign_id", F.lit(1).alias("m"), F.lit(0).alias("s")).unionByName(
        sales_qualified.select("campaign_id", F.lit(0).alias("m"), F.lit(1).alias("s"))
    )
    per_campaign = tagged.groupBy("campaign_id").agg(F.sum("m").alias("mql"), F.sum("s").alias("sql"))
    rows = per_campaign.join(campaigns.select("campaign_id", "created_ts", "cost"), "campaign_id")
    month = F.trunc(F.to_date("created_ts"), "month")
    per_month = rows.groupBy(month.alias("month")).agg(
        F.sum("cost").cast("decimal(18,2)").alias("total_cost"),
        F.sum("mql").cast("bigint").alias("mql"),
        F.sum("sql").cast("bigint").alias("sql"),
    )
    total = F.col("total_cost").cast("double")
    return per_month.select(
        "month",
        "total_cost",
        "mql",
        "sql",
        F.when(F.col("mql") > 0, total / F.col("mql")).alias("cost_per_mql"),
        F.when(F.col("sql") > 0, total / F.col("sql")).alias("cost_per_sql"),
    )


def lead_status_dwell(lead_history: DataFrame) -> DataFrame:
    """Per lead and status: first entry time and total whole seconds spent in it.

    A row enters its new status at its change time and leaves at the next
    change of the same lead; the last row has no leave time.
    """
    rows = lead_history.where(
        (F.col("field") == "Status")
        & F.col("lead_id").isNotNull()
        & F.col("changed_ts").isNotNull()
        & F.col("new_value").isNotNull()
    )
    linked = with_neighbour(rows, ["lead_id"], ["changed_ts", "change_id"], ["changed_ts"], "_next", "next")
    micros = F.unix_micros("_next.changed_ts") - F.unix_micros("changed_ts")
    seconds = ((micros - micros % F.lit(1_000_000)) / F.lit(1_000_000)).cast("bigint")
    return linked.groupBy("lead_id", F.col("new_value").alias("status")).agg(
        F.min("changed_ts").alias("entered_ts"), F.sum(seconds).alias("dwell_seconds")
    )
