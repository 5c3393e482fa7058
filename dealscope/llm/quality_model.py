"""A byte-level convolutional network that scores text quality.

The whole text is read as bytes in overlapping chunks.  Learned filters slide
over every byte of a chunk, and the strongest response of each filter
(max-pooling) describes the chunk.  A hidden layer turns each chunk into
features; their mean and maximum over all chunks give one probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from dealscope.llm.bytespans import text_blocks

CHUNK = 256  # bytes
STRIDE = 240  # chunks overlap by more than a filter sees
REACH = 6  # bytes that a filter sees
FILTERS = 16
HIDDEN = 12
TRAIN_ROWS = 3000  # labelled texts of each class that the fit reads at most
TRAIN_CHUNKS = 8  # chunks of a text in one training step
HELD_CHUNKS = 64  # chunks of a text that the fit holds, drawn from all over it
EPOCHS = 12
FOLDS = 5  # one fold of the labelled ids is never learned from
THRESHOLD = 0.3


@dataclass
class ByteNetwork:
    """Weights: ``table[k, byte, filter]`` is what a byte at offset ``k`` adds to a filter."""

    table: np.ndarray
    bias: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    out: np.ndarray
    out_bias: np.ndarray

    @staticmethod
    def fresh(seed: int) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: rng.normal(0, scale, shape).astype(np.float32)
        return ByteNetwork(draw(REACH, 256, FILTERS, scale=0.3), np.zeros(FILTERS, np.float32), draw(FILTERS, HIDDEN, scale=0.3), np.zeros(HIDDEN, np.float32), draw(2 * HIDDEN, scale=0.3), np.zeros(1, np.float32))

    def pooled(self, chunks: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Strongest response of each filter in each chunk, and where it was."""
        places = chunks.shape[1] - REACH + 1
        response = np.take(self.table[0], chunks[:, :places], axis=0)
        for k in range(1, REACH):
            response += np.take(self.table[k], chunks[:, k : k + places], axis=0)
        where = response.argmax(axis=1)
        return np.take_along_axis(response, where[:, None], axis=1)[:, 0] + self.bias, where

    def scores(self, features: np.ndarray, first: np.ndarray) -> np.ndarray:
        """Probability of each text from its chunks' hidden features; ``first`` is its first chunk."""
        counts = np.diff(np.append(first, len(features)))
        summary = np.concatenate([np.add.reduceat(features, first) / counts[:, None], np.maximum.reduceat(features, first)], axis=1)
        return 1 / (1 + np.exp(-(summary @ self.out + self.out_bias[0])))


def chunked(text: np.ndarray) -> np.ndarray:
    """All overlapping chunks of one text, the last filled up with zero bytes."""
    count = max(1, -(-(len(text) - CHUNK) // STRIDE) + 1)
    padded = np.zeros((count - 1) * STRIDE + CHUNK, dtype=np.uint8)
    padded[: len(text)] = text
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::STRIDE]


def drawn(chunks: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """``count`` of a text's chunks from all over it, in their order; all of them if there are no more."""
    return chunks if len(chunks) <= count else chunks[np.sort(rng.choice(len(chunks), count, replace=False))]


def fit(parts: list[np.ndarray], labels: np.ndarray, seed: int = 11, epochs: int = EPOCHS) -> ByteNetwork:
    """Train on the chunks of each text: every step draws anew from them.  Both classes weigh the same."""
    net, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    names = ("table", "bias", "hidden", "hidden_bias", "out", "out_bias")
    mean = {n: np.zeros_like(getattr(net, n)) for n in names}
    square = {n: np.zeros_like(getattr(net, n)) for n in names}
    share = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-6), 0.5 / max(1 - labels.mean(), 1e-6)).astype(np.float32)
    step, size = 0, 64
    for epoch in range(epochs):
        rate = 0.01 * (1 - epoch / epochs) + 0.0005
        order = rng.permutation(len(parts))
        for begin in range(0, len(order), size):
            batch = order[begin : begin + size]
            some = [drawn(parts[i], TRAIN_CHUNKS, rng) for i in batch]
            counts = np.array([len(chunks) for chunks in some])
            first = np.cumsum(counts) - counts
            owner = np.repeat(np.arange(len(batch)), counts)
            chunks = np.concatenate(some)
            pool, where = net.pooled(chunks)
            active = np.maximum(pool, 0)
            features = np.tanh(active @ net.hidden + net.hidden_bias)
            average, top = np.add.reduceat(features, first) / counts[:, None], np.maximum.reduceat(features, first)
            summary = np.concatenate([average, top], axis=1)
            score = 1 / (1 + np.exp(-(summary @ net.out + net.out_bias[0])))

            error = ((score - labels[batch]) * share[batch] / len(batch)).astype(np.float32)
            back = error[:, None] * net.out
            to_features = (back[:, :HIDDEN] / counts[:, None])[owner] + back[:, HIDDEN:][owner] * (features == top[owner])
            to_features *= 1 - features**2
            to_pool = (to_features @ net.hidden.T) * (pool > 0)
            table = np.zeros_like(net.table)
            filters = np.broadcast_to(np.arange(FILTERS), where.shape)
            for k in range(REACH):
                np.add.at(table[k], (np.take_along_axis(chunks, where + k, axis=1), filters), to_pool)
            slopes = {"table": table, "bias": to_pool.sum(0), "hidden": active.T @ to_features, "hidden_bias": to_features.sum(0), "out": summary.T @ error, "out_bias": error.sum(keepdims=True)}
            step += 1
            for name, slope in slopes.items():
                mean[name] = 0.9 * mean[name] + 0.1 * slope
                square[name] = 0.99 * square[name] + 0.01 * slope**2
                move = rate * (mean[name] / (1 - 0.9**step)) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-6)
                setattr(net, name, (getattr(net, name) - move).astype(np.float32))
    return net


def _score_texts(net: ByteNetwork, column: pa.Array) -> np.ndarray:
    scores: list[np.ndarray] = []
    for _, data, offsets in text_blocks(column, 1 << 18):
        parts = [chunked(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
        counts = np.array([len(p) for p in parts])
        features = []
        for part in (np.concatenate(parts) if len(parts) > 1 else parts[0],):
            for at in range(0, len(part), 256):
                pool, _ = net.pooled(part[at : at + 256])
                features.append(np.tanh(np.maximum(pool, 0) @ net.hidden + net.hidden_bias))
        scores.append(net.scores(np.concatenate(features), np.cumsum(counts) - counts))
    return np.concatenate(scores).astype(np.float64) if scores else np.empty(0)


def held_out(doc_id: str = "doc_id") -> Column:
    """The fold that training never sees, by the checksum of the id as text."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def _draw_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        chunks = []
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
            whole = chunked(np.frombuffer((text.as_py() or "").encode(), dtype=np.uint8))
            chunks.append(drawn(whole, HELD_CHUNKS, np.random.default_rng(abs(doc))).tobytes())
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("quality").cast(pa.int32()), pa.array(chunks, pa.binary())], names=["doc_id", "quality", "chunks"])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAIN_ROWS) -> ByteNetwork:
    """Fit on labelled documents outside the held-out fold.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Of each class, the ``rows`` ids with the
    smallest hashes are used, each with one text of any length.  A long text gives 64 chunks from
    all over it, so the sample that the caller holds stays below about 100 MB.
    Contradicting labels of one id are left out.  Without both classes, the network stays untrained.
    """
    known = labels.where(~held_out() & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
    known = known.where("quality = other").select("doc_id", "quality")
    picked = [known.where(F.col("quality") == q).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows) for q in (0, 1)]
    texts = docs.select("doc_id", "text").where("text IS NOT NULL").join(F.broadcast(picked[0].union(picked[1])), "doc_id")
    single = texts.groupBy("doc_id", "quality").agg(F.min_by("text", F.xxhash64("text")).alias("text"))
    held = single.mapInArrow(_draw_batches, "doc_id long, quality int, chunks binary").toArrow().sort_by("doc_id")
    marks = np.asarray(held.column("quality"))
    if len(set(marks.tolist())) < 2:
        return ByteNetwork.fresh(11)
    return fit([np.frombuffer(c.as_py(), dtype=np.uint8).reshape(-1, CHUNK) for c in held.column("chunks")], marks.astype(np.float32))


def score(docs: DataFrame, net: ByteNetwork) -> DataFrame:
    """``row`` (the input row as a struct, so no column name can clash) and ``score``, the
    probability that its quality label is 1.  Null and empty texts get the score of an empty chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = batch.column("row")
            yield pa.RecordBatch.from_arrays([row, pa.array(_score_texts(net, row.field("text")), pa.float64())], names=["row", "score"])

    rows = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    return rows.mapInArrow(run, StructType([StructField("row", rows.schema["row"].dataType), StructField("score", DoubleType())]))
