"""State-change logs: drop saves that repeat the previous state."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealscope.operators.sequence import with_neighbour


def state_changes(
    log: DataFrame,
    key: str,
    order: Sequence[str],
    state: str,
    previous_name: str = "previous_state",
    bucket: Column | None = None,
) -> DataFrame:
    """Rows whose ``state`` differs (NULL-safe) from the row before them in the key's order.

    The first row of each key is always kept.  ``previous_name`` holds the
    state of the row before, which is the state of the previous kept row.
    Rows with a NULL key or NULL first order column do not take part.
    ``bucket`` sets how finely a key's timeline is cut for the neighbour
    lookup (default: the UTC hour of the first order column); a key whose
    saves crowd into single hours can use e.g. ``date_trunc("minute", ts)``.
    """
    rows = log.where(F.col(key).isNotNull() & F.col(order[0]).isNotNull())
    linked = with_neighbour(rows, [key], order, [state], "_prev", direction="previous", bucket=bucket)
    kept = linked.where(F.col("_prev").isNull() | ~F.col(state).eqNullSafe(F.col(f"_prev.{state}")))
    return kept.withColumn(previous_name, F.col(f"_prev.{state}")).drop("_prev")
