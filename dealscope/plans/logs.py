"""Views of the raw logs: as-of state, calendar labels, word counts and text exports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealscope.functions.calendar import sunday_after, sunday_on_or_after, sunday_on_or_before, us_week_number
from dealscope.operators.latest import state_as_of

DEFAULT_CUTOFF = dt.datetime(2017, 12, 31, 23, 59, 59, tzinfo=dt.timezone.utc)


def stage_as_of(stage_history: DataFrame, cutoff: dt.datetime = DEFAULT_CUTOFF) -> DataFrame:
    """Each opportunity's stage row as of ``cutoff`` (latest change, ties by the largest history id)."""
    return state_as_of(stage_history, "opp_id", "changed_ts", cutoff, "history_id", ["history_id", "changed_ts", "stage"])


def milestone_week_labels(milestones: DataFrame) -> DataFrame:
    """Week bounds and US-style week labels for every distinct milestone date."""
    days = milestones.where(F.col("milestone_ts").isNotNull()).select(F.to_date("milestone_ts").alias("d")).distinct()
    week, year = us_week_number("d"), F.year("d")
    return days.select(
        "d",
        sunday_on_or_before("d").alias("sunday_before"),
        sunday_on_or_after("d").alias("sunday_on_after"),
        sunday_after("d").alias("sunday_after"),
        week.alias("week_no"),
        F.concat_ws("_", week.cast("string"), year.cast("string")).alias("label_u"),
        F.concat_ws("-", week.cast("string"), year.cast("string")).alias("label_h"),
    )


def word_counts(texts: DataFrame, column: str) -> DataFrame:
    """Occurrences of each word (maximal run of non-white-space characters) over a text column.

    Case and punctuation are kept.  Counting is a ``groupBy`` with map-side
    combine, so frequent words do not gather in one task before reduction.
    """
    words = texts.where(F.col(column).isNotNull()).select(F.explode(F.split(F.col(column), r"\s+")).alias("word"))
    return words.where(F.col("word") != "").groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def milestone_word_counts(milestones: DataFrame) -> DataFrame:
    """Word frequencies over all milestone descriptions."""
    return word_counts(milestones, "milestone_desc")


CONTRACT_LOG_FIELDS = ("quote_id", "quote_version", "doc_id", "event", "modified_ts", "modification")


def delimited_lines(df: DataFrame, columns: tuple[str, ...], sep: str = "|", ts_format: str = "yyyy-MM-dd HH:mm:ss") -> DataFrame:
    """Rows as text lines; NULL becomes empty text so every line keeps all its fields."""
    types = dict(df.dtypes)
    parts = []
    for c in columns:
        text = F.date_format(c, ts_format) if types[c] == "timestamp" else F.col(c).cast("string")
        parts.append(F.coalesce(text, F.lit("")))
    return df.select(F.concat_ws(sep, *parts).alias("line"))


def contract_log_lines(contract_log: DataFrame) -> DataFrame:
    """The contract log as pipe-delimited lines for a downstream system."""
    return delimited_lines(contract_log, CONTRACT_LOG_FIELDS)
