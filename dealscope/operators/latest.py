"""Whole rows at the extreme of an ordering, per key, as aggregates.

``max(struct(order..., payload...))`` picks the latest row per key in one
``groupBy``.  Unlike a window or an aggregate-plus-self-join it is combined
map-side, so a key holding a third of all rows costs no more than any other,
and ties are broken deterministically by the trailing order columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def extreme_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str | Column],
    carry: Sequence[str],
    latest: bool = True,
) -> DataFrame:
    """One row per key: ``keys`` plus ``carry`` taken from the latest (or earliest) row by ``order``.

    ``order`` entries may be expressions; they are compared left to right
    with NULL lowest.  Callers drop rows whose order values must not compete.
    """
    names = [f"_o{i}" for i in range(len(order))]
    packed = F.struct(*[c.alias(n) for c, n in zip(_cols(order), names)], *[F.col(c) for c in carry])
    pick = F.max(packed) if latest else F.min(packed)
    return df.groupBy(*keys).agg(pick.alias("_row")).select(*keys, *[F.col(f"_row.{c}").alias(c) for c in carry])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], carry: Sequence[str]) -> DataFrame:
    """Latest row per key by ``order``."""
    return extreme_per_key(df, keys, order, carry, latest=True)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column], carry: Sequence[str]) -> DataFrame:
    """Earliest row per key by ``order``."""
    return extreme_per_key(df, keys, order, carry, latest=False)


def state_as_of(
    log: DataFrame,
    key: str,
    ts: str,
    cutoff,
    tie: str,
    carry: Sequence[str],
) -> DataFrame:
    """Latest log row per key at or before ``cutoff`` (ties by the largest ``tie``)."""
    rows = log.where(F.col(key).isNotNull() & F.col(ts).isNotNull() & (F.col(ts) <= F.lit(cutoff)))
    return latest_per_key(rows, [key], [ts, tie], carry)
