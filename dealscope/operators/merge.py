"""Field-wise upserts where non-NULL incoming values replace stored ones.

Each field keeps the value of the latest update (by an order key) in which
it was non-NULL.  Expressed as ``max(struct(order, value))`` over non-NULL
values, the merge is associative, commutative and idempotent: merging the
same update twice, or updates in any arrival order, gives the same table.
That is what lets the streaming status table replay micro-batches safely.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def field_candidates(updates: DataFrame, key: str, order: Sequence[str | Column], fields: Sequence[str]) -> DataFrame:
    """Per update row: the key and, per field, ``struct(order, value)`` or NULL when the value is NULL."""
    order_struct = F.struct(*[(F.col(c) if isinstance(c, str) else c).alias(f"_o{i}") for i, c in enumerate(order)])
    return updates.select(
        F.col(key),
        *[F.when(F.col(f).isNotNull(), F.struct(order_struct.alias("at"), F.col(f).alias("v"))).alias(f) for f in fields],
    )


def merge_candidates(candidates: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Reduce candidate rows to one row per key, keeping each field's latest candidate."""
    return candidates.groupBy(key).agg(*[F.max(f).alias(f) for f in fields])


def resolve(merged: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Plain values from merged candidates."""
    return merged.select(key, *[F.col(f"{f}.v").alias(f) for f in fields])


def upsert_non_null(
    base: DataFrame,
    updates: DataFrame,
    key: str,
    fields: Sequence[str],
    order: Sequence[str | Column],
) -> DataFrame:
    """Apply ``updates`` (in ``order``) on top of ``base``; new keys are inserted.

    Stored rows rank below every update.  Stored (a, b) with incoming
    (NULL, c) gives (a, c).
    """
    order_cols = [(F.col(c) if isinstance(c, str) else c).alias(f"_ord{i}") for i, c in enumerate(order)]
    names = [f"_ord{i}" for i in range(len(order))]
    upd = updates.where(F.col(key).isNotNull()).select("*", F.lit(1).alias("_rank"), *order_cols)
    # Stored rows carry typed NULL order values and rank 0, below any update.
    typed = {f.name: f.dataType for f in upd.schema.fields}
    stored = base.where(F.col(key).isNotNull()).select(
        "*", F.lit(0).alias("_rank"), *[F.lit(None).cast(typed[n]).alias(n) for n in names]
    )
    base_c = field_candidates(stored, key, ["_rank", *names], fields)
    upd_c = field_candidates(upd, key, ["_rank", *names], fields)
    return resolve(merge_candidates(base_c.unionByName(upd_c), key, fields), key, fields)
