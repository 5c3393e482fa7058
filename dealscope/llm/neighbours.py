"""Approximate nearest neighbours with a hierarchical k-means tree.

A tree of cluster centres is fitted on a bounded sample and every vector is
filed under a leaf.  A query walks the tree best bin first: a priority queue holds
the branches not taken yet, nearest centre first, and leaves are visited in
that order.  How many leaves to visit is calibrated against an exact search.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.staging import staged

BRANCHES = 12
LEAF_SAMPLE = 500  # sampled vectors below which a node is not split
SAMPLE_ROWS = 20_000
CALIBRATION_QUERIES = 400
RECALL = 0.95  # aimed at on the sample
BLOCK_ROWS = 2_000  # vectors of one leaf that are compared in one group


@dataclass
class Tree:
    """Node ``i`` has ``centres[i]`` (one per child) and ``children[i]``: a node, or leaf ``-1 - number``."""

    centres: list[np.ndarray]
    children: list[list[int]]
    n_leaves: int

    def file(self, units: np.ndarray) -> np.ndarray:
        """Leaf of each unit vector."""
        leaves = np.zeros(len(units), dtype=np.int64)
        todo = [(0, np.arange(len(units)))] if self.centres else []
        while todo:
            node, rows = todo.pop()
            nearest = (units[rows] @ self.centres[node].T).argmax(axis=1)
            for k, child in enumerate(self.children[node]):
                mine = rows[nearest == k]
                if child < 0:
                    leaves[mine] = -1 - child
                elif len(mine):
                    todo.append((child, mine))
        return leaves

    def visits(self, unit: np.ndarray) -> Iterator[int]:
        """Leaves for one query, best bin first."""
        if not self.centres:
            yield 0
            return
        queue = [(0.0, 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if node < 0:
                yield -1 - node
                continue
            for near, child in zip((self.centres[node] @ unit).tolist(), self.children[node], strict=True):
                heapq.heappush(queue, (-near, child))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_tree(units: np.ndarray, seed: int = 5) -> Tree:
    """Split the sample by spherical k-means until nodes are small or cannot be split."""
    tree, rng = Tree([], [], 0), np.random.default_rng(seed)

    def grow(rows: np.ndarray) -> int:
        own = units[rows]
        distinct = np.unique(own, axis=0) if len(rows) > LEAF_SAMPLE else own[:1]
        if len(rows) <= LEAF_SAMPLE or len(distinct) <= BRANCHES:
            tree.n_leaves += 1
            return -tree.n_leaves
        centres = distinct[rng.choice(len(distinct), BRANCHES, replace=False)]
        for _ in range(12):
            nearest = (own @ centres.T).argmax(axis=1)
            sums = np.stack([own[nearest == k].sum(axis=0) if (nearest == k).any() else centres[k] for k in range(BRANCHES)])
            centres = sums / np.maximum(np.linalg.norm(sums, axis=1, keepdims=True), 1e-12)
        nearest = (own @ centres.T).argmax(axis=1)
        filled = [k for k in range(BRANCHES) if (nearest == k).any()]
        if len(filled) < 2:
            tree.n_leaves += 1
            return -tree.n_leaves
        node = len(tree.centres)
        tree.centres.append(centres[filled])
        tree.children.append([])
        tree.children[node] = [grow(rows[nearest == k]) for k in filled]
        return node

    if grow(np.arange(len(units))) < 0:
        tree.centres, tree.children = [], []
    return tree


def calibrate(tree: Tree, units: np.ndarray, k: int, recall: float = RECALL) -> int:
    """Leaves to visit so that this share of the sample's true neighbours is reached."""
    leaves = tree.file(units)
    needed: list[int] = []
    for row in np.linspace(0, len(units) - 1, min(CALIBRATION_QUERIES, len(units))).astype(int):
        near = units @ units[row]
        near[row] = -np.inf
        place = {leaf: n for n, leaf in enumerate(tree.visits(units[row]), 1)}
        needed += [place[leaves[i]] for i in np.argpartition(-near, min(k, len(near) - 1))[:k] if i != row]
    return int(np.quantile(needed, recall, method="higher")) if needed else 1


def _clean_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop vectors that have no direction."""
    for batch in batches:
        keep = [v is not None and len(v) > 0 and None not in v and bool(np.isfinite(v).all()) and any(v) for v in batch.column("vector").to_pylist()]
        yield batch.filter(pa.array(keep, pa.bool_()))


def _file_batches(tree: Tree):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = tree.file(_unit(np.array(batch.column("vector").to_pylist())))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaf)], names=["vec_id", "vector", "leaf"])

    return run


def _visit_batches(tree: Tree, leaves: int, blocks: dict[int, int], sizes: dict[int, int], least: int):
    """Each query once for every block of the leaves that it visits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            source, leaf_of, block_of = [], [], []
            for row, vector in enumerate(batch.column("vector").to_pylist()):
                unit, seen = np.array(vector) / np.linalg.norm(vector), 0
                for visited, leaf in enumerate(tree.visits(unit), 1):
                    n = blocks.get(leaf, 0)
                    source += [row] * n
                    leaf_of += [leaf] * n
                    block_of += range(n)
                    seen += sizes.get(leaf, 0)
                    if visited >= leaves and seen >= least:
                        break
            taken = batch.take(pa.array(source, pa.int64()))
            yield pa.RecordBatch.from_arrays([taken.column("vec_id"), taken.column("vector"), pa.array(leaf_of, pa.int64()), pa.array(block_of, pa.int64())], names=["query_id", "query", "leaf", "block"])

    return run


def _best_in_block(k: int):
    def run(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        found = {"query_id": [], "vec_id": [], "score": []}
        if len(queries) and len(vectors):
            ids, rows = vectors["vec_id"].to_numpy(), np.stack(vectors["vector"].to_list()).astype(np.float64)
            lengths = np.sqrt((rows * rows).sum(axis=1))
            for start in range(0, len(queries), 256):
                part = queries.iloc[start : start + 256]
                asked = np.stack(part["query"].to_list()).astype(np.float64)
                near = (asked @ rows.T) / lengths
                for own, query, score in zip(part["query_id"], asked, near, strict=True):
                    score[ids == own] = -np.inf
                    kth = np.partition(score, -k)[-k] if len(score) > k else -np.inf
                    # Score near ties again one by one: equal vectors must score exactly the same.
                    close = np.flatnonzero((score >= kth - 1e-9 * np.sqrt(query @ query)) & (score > -np.inf))
                    exact = (rows[close] * query).sum(axis=1) / (lengths[close] * np.sqrt((query * query).sum()))
                    best = np.lexsort((ids[close], -exact))[:k]
                    found["query_id"] += [own] * len(best)
                    found["vec_id"] += ids[close][best].tolist()
                    found["score"] += exact[best].tolist()
        return pd.DataFrame(found).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest cosine to each query, nearest first.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` marks the queries, whose
    candidates are all other ids.  Returns ``query_id``, ``rank`` from 1,
    ``vec_id`` and ``score`` (the cosine in double precision); ties go to the smaller id.

    Left out: null ids, and vectors that are null, empty, zero, hold null or non-finite numbers
    or differ in length from most.  Rows that repeat an id and its vector count
    once.  The tree is fitted on at most ``SAMPLE_ROWS`` vectors; every vector is
    filed.  A query visits at least the calibrated number of leaves, and more until
    it has seen ``k`` others.  Crowded leaves are compared in blocks, so one very
    common vector does not end up in one task.
    """
    clean = vectors.where("vec_id is not null").select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    clean = clean.mapInArrow(_clean_batches, clean.schema).distinct()
    common = clean.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return clean.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    clean = clean.where(F.size("vector") == common["n"])
    sample = clean.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).select("vector").toArrow()
    units = _unit(np.array(sample.column("vector").to_pylist()))
    tree = fit_tree(units)
    leaves = calibrate(tree, units, k, recall)

    filed = staged(clean.mapInArrow(_file_batches(tree), "vec_id long, vector array<double>, leaf long"), "filed")
    sizes = {r["leaf"]: r["count"] for r in filed.groupBy("leaf").count().collect()}  # one row per leaf; the sample bounds them
    blocks = {leaf: -(-n // BLOCK_ROWS) for leaf, n in sizes.items()}
    parts = F.create_map(*[F.lit(x) for pair in blocks.items() for x in pair])
    stored = filed.withColumn("block", F.pmod(F.xxhash64("vec_id"), parts[F.col("leaf")]))
    queries = filed.where(is_query).select("vec_id", "vector").mapInArrow(_visit_batches(tree, leaves, blocks, sizes, k + 1), "query_id long, query array<double>, leaf long, block long")
    found = queries.groupBy("leaf", "block").cogroup(stored.groupBy("leaf", "block")).applyInPandas(_best_in_block(k), "query_id long, vec_id long, score double")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
