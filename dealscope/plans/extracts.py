"""Cohort extracts: rows of every related log for a set of opportunities.

Each cascade is a chain of semi-joins (opportunities -> their logs ->
quotes of their milestones -> contract log), so rows are copied unchanged,
repeated rows kept, and no row is multiplied by a repeated key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.plans.status import last_stage_change

CLOSED_STAGES = ("5 Closed Lost", "5 Closed Won", "5 Closed Disqualified")
UTC = dt.timezone.utc
DEFAULT_PERIOD = (dt.datetime(2017, 10, 1, tzinfo=UTC), dt.datetime(2017, 12, 31, 23, 59, 59, tzinfo=UTC))
DEFAULT_COHORT_PERIOD = (dt.datetime(2017, 7, 1, tzinfo=UTC), dt.datetime(2017, 12, 31, 23, 59, 59, tzinfo=UTC))
DEFAULT_ACCOUNT = 2000007


def in_period(df: DataFrame, ts: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows whose ``ts`` lies in [lo, hi]; NULL times are outside.  The range filter reaches the scan."""
    return df.where(F.col(ts).between(F.lit(lo), F.lit(hi)))


def extract_period(
    milestones: DataFrame,
    stage_history: DataFrame,
    support_requests: DataFrame,
    contract_log: DataFrame,
    lo: dt.datetime = DEFAULT_PERIOD[0],
    hi: dt.datetime = DEFAULT_PERIOD[1],
) -> dict[str, DataFrame]:
    """Rows of each event log in an inclusive time window, by its own time column."""
    return {
        "milestones": in_period(milestones, "milestone_ts", lo, hi),
        "stage_history": in_period(stage_history, "changed_ts", lo, hi),
        "support_requests": in_period(support_requests, "created_ts", lo, hi),
        "contract_log": in_period(contract_log, "modified_ts", lo, hi),
    }


def extract_closed_cohort(
    stage_history: DataFrame,
    lo: dt.datetime = DEFAULT_COHORT_PERIOD[0],
    hi: dt.datetime = DEFAULT_COHORT_PERIOD[1],
) -> DataFrame:
    """Opportunities whose last real stage change is a close inside [lo, hi], with that change."""
    last = last_stage_change(stage_history)
    closed = last.where(F.col("stage").isin(*CLOSED_STAGES) & F.col("changed_ts").between(F.lit(lo), F.lit(hi)))
    return closed.select("opp_id", "history_id", "opp_long_id", "changed_ts", "previous_stage", "stage")


COHORT_ATTRIBUTES = ("opp_name", "account_name", "account_group", "region", "segment", "booking", "owner_name")


def enrich_cohort(cohort: DataFrame, opportunities: DataFrame) -> DataFrame:
    """Add reporting attributes of each opportunity to a cohort (NULL where the opportunity is unknown)."""
    attrs = opportunities.select("opp_id", *COHORT_ATTRIBUTES)
    return cohort.drop("opp_long_id").join(attrs, "opp_id", "left")


def related_rows(
    opp_ids: DataFrame,
    stage_history: DataFrame,
    milestones: DataFrame,
    support_requests: DataFrame,
    contract_log: DataFrame,
) -> dict[str, DataFrame]:
    """Every row of each log that belongs to the given opportunities (contract log through quotes)."""
    ids = opp_ids.select("opp_id").distinct()

    def members(df: DataFrame, keys: DataFrame, key: str) -> DataFrame:
        # A semi-join keeps each row once whatever the key multiplicity; columns keep their order.
        return df.join(keys, key, "left_semi").select(*df.columns)

    ms = members(milestones, ids, "opp_id")
    quotes = ms.where(F.col("quote_id").isNotNull()).select("quote_id").distinct()
    return {
        "stage_history": members(stage_history, ids, "opp_id"),
        "milestones": ms,
        "support_requests": members(support_requests, ids, "opp_id"),
        "contract_log": members(contract_log, quotes, "quote_id"),
    }


def account_opportunities(opportunities: DataFrame, account_id: int = DEFAULT_ACCOUNT) -> DataFrame:
    """Opportunity ids of one account."""
    return opportunities.where(F.col("account_id") == account_id).select("opp_id")
