"""Draw documents that look like a target collection.

Texts are compared by hashed counts of their words and word pairs.  A feature that is more
frequent in the target than in the documents makes a text likelier to be drawn; random noise
of the Gumbel distribution turns the highest scores into a draw without replacement.
"""

from __future__ import annotations

import hashlib
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.staging import staged

BUCKETS = 10_000
LONGEST = 2  # words in a feature
SEED = 7
LEAST_WORDS = 20
PERCENT = 25

# A-Z become small; every other ASCII character that is no letter or digit becomes a space.
_TABLE = bytes(
    byte + 32 if 0x41 <= byte <= 0x5A else byte if byte >= 0x80 or chr(byte).isalnum() else 0x20
    for byte in range(256)
)


def _features(text: bytes, longest: int) -> tuple[int, list[int]]:
    """Number of words, and the CRC-32 of every run of 1 to ``longest`` words joined by a space."""
    words = text.translate(_TABLE).split()
    spaced = [b" " + word for word in words]
    hashes = runs = list(map(zlib.crc32, words))
    for length in range(2, longest + 1):
        # The checksum of a run is the seed for the run that is one word longer.
        runs = list(map(zlib.crc32, spaced[length - 1 :], runs))
        hashes = hashes + runs
    return len(words), hashes


def _texts(batch: pa.RecordBatch) -> Iterator[bytes]:
    for text in batch.column("text").cast(pa.large_binary()):
        yield text.as_py() or b""


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS, longest: int = LONGEST) -> list[int]:
    """Features of all ``texts`` per hash bucket; only these ``buckets`` numbers reach the driver."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter[int] = Counter()
        for batch in batches:
            for text in _texts(batch):
                total.update((np.array(_features(text, longest)[1], np.int64) % buckets).tolist())
        yield pa.RecordBatch.from_pydict({"bucket": pa.array(total.keys(), pa.int64()), "n": pa.array(total.values(), pa.int64())})

    counts = [0] * buckets
    for row in texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(docs: list[int], target: list[int]) -> list[int]:
    """Thousand times the log ratio of each bucket's share in the target and in the documents, each count raised by one."""
    n_docs, n_target = float(sum(docs) + len(docs)), float(sum(target) + len(target))
    return [math.floor(1000 * math.log((t + 1) * n_docs / ((s + 1) * n_target))) for s, t in zip(docs, target, strict=True)]


def _noise(doc_id: int | str | None, seed: int) -> int:
    name = f"{seed}:{'' if doc_id is None else doc_id}"
    share = (int(hashlib.sha256(name.encode()).hexdigest()[:8], 16) + 0.5) / 4294967296
    return math.floor(-1000 * math.log(-math.log(share)))


def resample(
    docs: DataFrame,
    target: DataFrame,
    percent: int = PERCENT,
    least_words: int = LEAST_WORDS,
    buckets: int = BUCKETS,
    longest: int = LONGEST,
    seed: int = SEED,
) -> DataFrame:
    """Score every document by its likeness to ``target`` and draw ``percent`` of those with ``least_words`` words or more.

    Needs ``doc_id`` and ``text`` in ``docs`` and ``text`` in ``target``; other columns are not read.
    Returns one row per input row: ``doc_id``, ``n_features``, ``weight`` (mean gain of its features, rounded down;
    0 without any), ``score`` (weight and noise) and ``rank``: 1, 2, 3, ... from the highest score down, null if
    not drawn.  Equal scores go to the smaller id, null ids last.

    Null and empty texts have no features.  The noise depends on the seed and the id only, so
    reruns agree, and rows that repeat an id share it.  With an empty target, texts whose
    features are rare among the documents gain most.
    """
    gains = np.array(bucket_gains(bucket_counts(docs, buckets, longest), bucket_counts(target, buckets, longest)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch.column("doc_id"), []
            for doc_id, text in zip(ids.to_pylist(), _texts(batch), strict=True):
                n_words, hashes = _features(text, longest)
                weight = int(gains[np.array(hashes, np.int64) % buckets].sum()) // max(len(hashes), 1)
                rows.append((n_words, len(hashes), weight, weight + _noise(doc_id, seed)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows, strict=True)] or [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_words long, n_features long, weight long, score long"
    scored = staged(docs.select("doc_id", "text").mapInArrow(weigh, schema), "scores")
    return _ranked(scored, percent, least_words)


def _ranked(scored: DataFrame, percent: int, least_words: int) -> DataFrame:
    """Number the drawn rows.

    Scores are whole numbers in a narrow range, so a table of documents per score stays small: it tells how many
    documents stand above each score.  Only documents of one score are sorted together, and
    the noise keeps their share of all documents under a thousandth.
    """
    able = F.col("n_words") >= least_words
    levels = scored.where(able).groupBy("score").agg(F.count("*").alias("n"))
    down = Window.orderBy(F.desc("score"))
    above = F.coalesce(F.sum("n").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    levels = levels.select("score", above.alias("above"), F.sum("n").over(Window.partitionBy()).alias("total"))
    levels = levels.withColumn("drawn", F.call_function("div", F.col("total") * percent, F.lit(100))).where("above < drawn")
    place = F.row_number().over(Window.partitionBy("able", "score").orderBy(F.asc_nulls_last("doc_id")))
    rows = scored.withColumn("able", able).join(levels.withColumn("able", F.lit(True)), ["able", "score"], "left")
    # Rows that cannot be drawn need no place.
    drawn = rows.where("drawn is not null").withColumn("rank", (F.col("above") + place).cast("long"))
    drawn = drawn.withColumn("rank", F.when(F.col("rank") <= F.col("drawn"), F.col("rank")))
    rest = rows.where("drawn is null").withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return drawn.select(*columns).union(rest.select(*columns))
