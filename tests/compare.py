"""Comparing result sets as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def norm(v, places: int = 6):
    if v is None:
        return None
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return round(float(v), places)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    return v


class Approx(float):
    """A float that equals another float within a relative 1e-9 (or 1e-9 absolute)."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-9)

    def __ne__(self, other):
        return not self.__eq__(other)

    __hash__ = float.__hash__


def _approx(v):
    if isinstance(v, float) and not isinstance(v, bool):
        return Approx(v)
    if isinstance(v, tuple):
        return tuple(_approx(x) for x in v)
    return v


def _key(row):
    # Sort on everything but floats first, then on coarsely rounded floats.
    exact = tuple(repr(v) for v in row if not isinstance(v, float))
    coarse = tuple(round(v, 3) for v in row if isinstance(v, float))
    return exact, coarse


def rows_of(values, places: int = 6):
    rows = [tuple(_approx(norm(v, 12)) for v in row) for row in values]
    return sorted(rows, key=_key)


def spark_rows(df, places: int = 6):
    return rows_of([tuple(r) for r in df.collect()], places)


def duck_rows(con, sql: str, places: int = 6):
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, rows_of(cur.fetchall(), places)


def first_difference(a, b):
    """A short description of how two sorted row lists differ."""
    pairs = [(x, y) for x, y in zip(a, b) if x != y][:3]
    return f"{len(a)} vs {len(b)} rows; first differing pairs: {pairs}"


def shuffled_columns(df) -> list[str]:
    """Columns and types that each shuffle of a query carries, as one string per shuffle."""
    found, nodes = [], [df._jdf.queryExecution().executedPlan().initialPlan()]
    while nodes:
        node = nodes.pop()
        if node.nodeName() == "Exchange":
            found.append(node.schema().catalogString())
        nodes += [node.children().apply(i) for i in range(node.children().size())]
    return found
