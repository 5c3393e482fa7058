"""Cycle times from event logs: earliest start event to latest end event per key.

A span is declared by two timestamp expressions that are non-NULL only on
start rows and on end rows.  All spans over one log are computed in a single
``groupBy`` (one scan, one shuffle with map-side partial aggregation, which
also absorbs a key that holds a large share of the rows), then unpacked into
one fact row per key and span with ``inline``.  A key lacking either side of
a span gets no row for it; nothing requires the end to follow the start.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.functions.arithmetic import clamped_days, elapsed_days, elapsed_days_exact

FACT_COLUMNS = ("event_name", "event_type", "start_date", "end_date", "value")


@dataclass(frozen=True)
class Span:
    """One cycle-time metric.

    ``start`` / ``end``: timestamp expressions, NULL on rows that are not a
    start / end event.  ``rule`` picks the day count: ``date`` (calendar
    days, 0 counts as 1), ``exact`` (whole elapsed days truncated toward
    zero, an exact 0 counts as 1) or ``clamped`` (calendar days, never below
    0).  ``start_pick`` / ``end_pick`` choose ``min`` or ``max`` for metrics
    measured from the latest start or to the earliest end.
    """

    name: str
    start: Column
    end: Column
    rule: str = "date"
    event_type: str = "ROLLING"
    start_pick: str = "min"
    end_pick: str = "max"


def _days(rule: str, start: Column, end: Column) -> Column:
    if rule == "date":
        return elapsed_days(start, end)
    if rule == "exact":
        return elapsed_days_exact(start, end)
    if rule == "clamped":
        return clamped_days(start, end)
    raise ValueError(f"unknown day rule {rule!r}")


def span_bounds(df: DataFrame, keys: list[str], spans: list[Span]) -> DataFrame:
    """One row per key with ``s{i}`` = earliest start and ``e{i}`` = latest end of span i."""
    pick = {"min": F.min, "max": F.max}
    aggs = []
    for i, sp in enumerate(spans):
        aggs.append(pick[sp.start_pick](sp.start).alias(f"s{i}"))
        aggs.append(pick[sp.end_pick](sp.end).alias(f"e{i}"))
    return df.groupBy(*keys).agg(*aggs)


def span_fact_structs(spans: list[Span]) -> list[Column]:
    """Per span i, a fact struct built from bound columns ``s{i}`` / ``e{i}``, NULL when a side is missing."""
    facts = []
    for i, sp in enumerate(spans):
        s, e = F.col(f"s{i}"), F.col(f"e{i}")
        facts.append(
            F.when(
                s.isNotNull() & e.isNotNull(),
                F.struct(
                    F.lit(sp.name).alias("event_name"),
                    F.lit(sp.event_type).alias("event_type"),
                    F.to_date(s).alias("start_date"),
                    F.to_date(e).alias("end_date"),
                    _days(sp.rule, s, e).alias("value"),
                ),
            )
        )
    return facts


def merge_span_bounds(partial: DataFrame, keys: list[str], spans: list[Span], extra: list[Column] = ()) -> DataFrame:
    """Combine span bounds computed per finer key (e.g. per quote) into bounds per ``keys``."""
    pick = {"min": F.min, "max": F.max}
    aggs = []
    for i, sp in enumerate(spans):
        aggs.append(pick[sp.start_pick](f"s{i}").alias(f"s{i}"))
        aggs.append(pick[sp.end_pick](f"e{i}").alias(f"e{i}"))
    return partial.groupBy(*keys).agg(*aggs, *extra)


def span_facts(df: DataFrame, keys: str | list[str], spans: list[Span]) -> DataFrame:
    """Fact rows ``keys + (event_name, event_type, start_date, end_date, value)``."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    bounds = span_bounds(df, keys, spans)
    if len(spans) == 1:
        sp = spans[0]
        return bounds.where(F.col("s0").isNotNull() & F.col("e0").isNotNull()).select(
            *keys,
            F.lit(sp.name).alias("event_name"),
            F.lit(sp.event_type).alias("event_type"),
            F.to_date("s0").alias("start_date"),
            F.to_date("e0").alias("end_date"),
            _days(sp.rule, F.col("s0"), F.col("e0")).alias("value"),
        )
    packed = F.filter(F.array(*span_fact_structs(spans)), lambda x: x.isNotNull())
    return bounds.select(*keys, F.inline(packed))
