"""Previous / next row within a key's ordered sequence, safe for hot keys.

A plain ``lag().over(Window.partitionBy(key))`` sorts every row of a key in
one task; a key that holds a third of the log would then run alone.  Here
each key's timeline is cut into buckets by a monotone function of the first
order column (by default the UTC hour).  The window runs per
``(key, bucket)``, so a hot key spreads over as many tasks as it has
buckets.  The first (last) row of each bucket then takes its neighbour from
a per-bucket summary: the last (first) row of the nearest earlier (later)
bucket of the same key.  That summary holds one row per key and bucket and
is computed with map-side partial aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def with_neighbour(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    carry: Sequence[str],
    name: str,
    direction: str = "previous",
    bucket: Column | None = None,
) -> DataFrame:
    """Add struct column ``name`` holding ``carry`` of the previous or next row.

    The struct is NULL for the first (``previous``) or last (``next``) row of
    each key.  ``order`` must make rows of a key distinct or rows that tie
    must be interchangeable; ``bucket`` must not decrease along ``order``.
    Rows with a NULL key or bucket only see neighbours inside their own
    bucket, so callers drop them first.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction is 'previous' or 'next'")
    keys = list(keys)
    order_cols = _cols(order)
    bucket = F.date_trunc("hour", order_cols[0]) if bucket is None else bucket

    d = df.withColumn("_bucket", bucket)
    payload = F.struct(*[F.col(c) for c in carry])
    w = Window.partitionBy(*keys, "_bucket").orderBy(*order_cols)
    step = F.lag if direction == "previous" else F.lead
    # The payload struct itself is never NULL, so a NULL neighbour marks a bucket edge.
    d = d.withColumn("_near", step(payload).over(w))

    edge = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)], payload.alias("p"))
    summary = df.withColumn("_bucket", bucket).groupBy(*keys, "_bucket").agg(
        (F.max(edge) if direction == "previous" else F.min(edge)).alias("_edge")
    )
    wb = Window.partitionBy(*keys).orderBy("_bucket")
    summary = summary.select(*keys, "_bucket", step(F.col("_edge.p")).over(wb).alias("_across"))

    joined = d.join(summary, on=[*keys, "_bucket"], how="left")
    return joined.withColumn(name, F.coalesce(F.col("_near"), F.col("_across"))).drop("_bucket", "_near", "_across")
