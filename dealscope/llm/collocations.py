"""Phrases whose words stand together far more often than each of them alone would suggest.

Phrases grow by one word at a time, as relations:

1. Texts become a sorted relation of occurrences (piece, position, word), written to storage in
   blocks.  A piece is text without punctuation or line breaks; no phrase crosses its end.
2. Each block merge-joins its relation with itself at the next position: two frequent phrases
   of ``k`` words that start at neighbouring positions make one of ``k + 1`` words.
3. Each block adds up its own groups, and Spark those of all blocks.
4. A semi-join with the frequent groups leaves only their occurrences for the next length, because a
   phrase cannot be more frequent than any part of it.

A block counts each of its phrases once, so even the most common word sends one row per block
through the shuffles.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.staging import partitions, staged

LONGEST = 3  # words in a phrase
LEAST = 10  # occurrences of a phrase
COVERED = 50  # percent of a phrase's occurrences inside one longer phrase that make it redundant
NO_LANG = "und"
BLOCK_BYTES = 8 << 20
_CODE_BITS = 24  # of an entry's number; the bits above name its block

_CAPITALS = b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_ENDS = b".,;:!?\n\x0b\x0c\r"
_END = b"\xff"  # marks the end of a piece; no UTF-8 text holds this byte
_TABLE = bytes.maketrans(_CAPITALS + _ENDS, _CAPITALS.lower() + _END * len(_ENDS))
_FIRST = "block long, lang string, places binary, words array<string>, counts array<long>"
_NEXT = "block long, places binary, head array<long>, tail array<long>, counts array<long>"


def _parts(text: bytes) -> Iterator[bytes]:
    """A long text cut between pieces, so that a block stays small."""
    start = 0
    while len(text) - start > BLOCK_BYTES:
        end = text.find(_END, start + BLOCK_BYTES)
        if end < 0:
            break
        yield text[start:end]
        start = end + 1
    yield text[start:]


def _block(number: int, lang: str, parts: list[bytes]) -> pa.RecordBatch:
    """One block of the first relation: a code per position, -1 between pieces, and each code's word and count."""
    words = _END.join([*parts, b""]).replace(_END, b" \xff ").split()
    coded = pa.array(words, pa.large_binary()).dictionary_encode()
    places = np.asarray(coded.indices).astype(np.int32)
    counts = np.bincount(places, minlength=len(coded.dictionary))
    end = coded.dictionary.index(pa.scalar(_END, pa.large_binary())).as_py()
    places[places == end] = -1
    counts[end] = 0
    names = coded.dictionary.to_pylist()
    names[end] = b""
    columns = {
        "block": pa.array([number], pa.int64()),
        "lang": pa.array([lang], pa.string()),
        "places": pa.array([places.tobytes()], pa.binary()),
        "words": pa.array([[name.decode() for name in names]], pa.list_(pa.string())),
        "counts": pa.array([counts], pa.list_(pa.int64())),
    }
    return pa.RecordBatch.from_pydict(columns)


def _occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of one language each; the fullest is written once all together hold ``BLOCK_BYTES``."""
    number = TaskContext.get().partitionId() << 20
    held: dict[str, list[bytes]] = defaultdict(list)
    sizes: Counter[str] = Counter()
    for batch in batches:
        for text, lang in zip(batch.column("text").cast(pa.large_binary()), batch.column("lang").to_pylist(), strict=True):
            for part in _parts((text.as_py() or b"").translate(_TABLE)):
                held[lang].append(part)
                sizes[lang] += len(part) + 1
                if sizes.total() >= BLOCK_BYTES:
                    fullest = max(sizes, key=sizes.__getitem__)
                    yield _block(number, fullest, held.pop(fullest))
                    del sizes[fullest]
                    number += 1
    for lang, parts in held.items():
        yield _block(number, lang, parts)
        number += 1


def _grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge-join each block's frequent phrases with themselves at the next position."""
    for batch in batches:
        for block, packed, known in zip(*(batch.column(c) for c in ("block", "places", "known")), strict=True):
            places = np.frombuffer(packed.as_py(), np.int32)
            codes, ids = np.asarray(known.values.field("code")), np.asarray(known.values.field("id"))
            width = int(max(places.max(initial=0), codes.max(initial=0))) + 1
            frequent = np.full(width + 1, -1, np.int64)  # the last entry answers for code -1
            frequent[codes] = ids
            here = frequent[places] >= 0
            first = np.flatnonzero(here[:-1] & here[1:])
            pairs = places[first].astype(np.int64) * width + places[first + 1]
            groups, group, counts = np.unique(pairs, return_inverse=True, return_counts=True)
            grown = np.full(len(places), -1, np.int32)
            grown[first] = group
            columns = {
                "block": pa.array([block.as_py()], pa.int64()),
                "places": pa.array([grown.tobytes()], pa.binary()),
                "head": pa.array([frequent[groups // width]], pa.list_(pa.int64())),
                "tail": pa.array([frequent[groups % width]], pa.list_(pa.int64())),
                "counts": pa.array([counts], pa.list_(pa.int64())),
            }
            yield pa.RecordBatch.from_pydict(columns)


def _frequent(occurrences: DataFrame, keys: list[str], least: int) -> DataFrame:
    """Count the groups of all blocks and keep the entries of frequent ones: one shuffle for both.

    ``keys`` tell a phrase.  An entry is a phrase of one block: ``block``, ``code``, ``keys``, ``f`` (occurrences
    in all blocks) and ``id``, which all entries of the phrase share; ``own`` marks one of them.
    """
    listed = [c for c in keys if c != "lang"]
    spot = (F.shiftleft("block", _CODE_BITS) + F.col("code")).alias("spot")
    entries = occurrences.select("*", F.posexplode(F.arrays_zip(*listed, "counts")).alias("code", "entry"))
    entries = entries.select(spot, *["lang" for c in keys if c == "lang"], "entry.*")
    group = Window.partitionBy(*keys)
    counted = entries.select("spot", *keys, F.sum("counts").over(group).alias("f"), F.min("spot").over(group).alias("id"))
    block, code = F.shiftright("spot", _CODE_BITS).alias("block"), F.col("spot").bitwiseAND((1 << _CODE_BITS) - 1).alias("code")
    return staged(counted.where(F.col("f") >= least).select(block, code, *keys, "f", "id", (F.col("spot") == F.col("id")).alias("own")), "frequent")


def _semi_joined(occurrences: DataFrame, frequent: DataFrame) -> DataFrame:
    """Blocks that hold frequent phrases, with the codes and ids of these."""
    known = frequent.groupBy("block").agg(F.collect_list(F.struct("code", "id")).alias("known"))
    return occurrences.select("block", "places").join(known, "block")


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language, and one table of phrases that occur ``least`` times or more for each length from 1.

    A phrase has ``id``, ``lang``, ``words``, ``f`` (its occurrences), ``starts`` and ``ends``: the
    occurrences of its first 1, 2, ... words and of its last 1, 2, ... words.  From
    two words on, ``head`` and ``tail`` are the ids of the phrase without its last and its first word.
    """
    rows = docs.select("text", F.coalesce("lang", F.lit(NO_LANG)).alias("lang"))
    occurrences = staged(rows.mapInArrow(_occurrences, _FIRST), "occurrences", "zstd")
    total = F.aggregate("counts", F.lit(0).cast("long"), lambda a, n: a + n)
    sizes = occurrences.groupBy("lang").agg(F.sum(total).alias("n"))
    entries = _frequent(occurrences, ["lang", "words"], least)
    own = F.array("f")
    levels = [entries.where("own").select("id", "lang", F.array("words").alias("words"), "f", own.alias("starts"), own.alias("ends"))]
    for _ in range(1, longest):
        grown = _semi_joined(occurrences, entries).mapInArrow(_grow, _NEXT)
        occurrences = staged(grown, "occurrences", "zstd")
        entries = _frequent(occurrences, ["head", "tail"], least)
        head = levels[-1].select(F.col("id").alias("head"), "lang", "words", "starts")
        tail = levels[-1].select(F.col("id").alias("tail"), F.element_at("words", -1).alias("last"), "ends")
        phrases = entries.where("own").join(head, "head").join(tail, "tail").select(
            "id",
            "head",
            "tail",
            "lang",
            F.array_append("words", F.col("last")).alias("words"),
            "f",
            F.array_append("starts", F.col("f")).alias("starts"),
            F.array_append("ends", F.col("f")).alias("ends"),
        )
        levels.append(staged(phrases, "phrases"))
    return sizes, levels


def _weakest_cut(length: int) -> Column:
    """The cut of a phrase with the lowest score: struct of ``score``, ``cut``, ``l`` and ``r``; exact beyond 64 bits."""

    def exact(column: Column) -> Column:
        return column.cast("decimal(15,0)")

    cuts = []
    for cut in range(1, length):
        left, right = F.col("starts")[cut - 1], F.col("ends")[length - cut - 1]
        score = F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * (exact(F.col("f")) * exact(F.col("f"))), exact(left) * exact(right))
        cuts.append(F.struct(score.alias("score"), F.lit(cut).alias("cut"), left.alias("l"), right.alias("r")))
    return F.array_min(F.array(*cuts))


def collocations(docs: DataFrame, longest: int = LONGEST, least: int = LEAST, covered: int = COVERED, top: int | None = None) -> DataFrame:
    """Phrases of 2 to ``longest`` words, scored by how firmly their parts belong together.

    Needs ``text`` and ``lang``; other columns are not read.  Each language (null: ``und``)
    is counted on its own.  Letters A-Z compare without case.  Returns ``lang``, ``rank`` (from 1),
    ``phrase``, ``a`` (its occurrences, overlapping ones included), ``l`` and ``r`` (those of the two parts it is
    cut into), ``n`` (words of the language) and ``score``: a million times ``a * a / (l * r)``,
    rounded down, at the cut where it is lowest.

    Phrases that occur fewer than ``least`` times are left out, and those of which at least
    ``covered`` percent lie in one longer phrase.  ``top`` keeps that many per language.  Null
    and empty texts hold no words; repeated rows count each time; an empty table gives no rows.
    """
    sizes, levels = frequent_phrases(docs, longest, least)
    scored = []
    for length, phrases in enumerate(levels[1:], 2):
        if length < longest:
            longer = levels[length]
            inside = longer.select(F.col("head").alias("id"), F.col("f").alias("most")).union(longer.select("tail", "f"))
            inside = inside.groupBy("id").agg(F.max("most").alias("most"))
            phrases = phrases.join(inside, "id", "left").where(F.coalesce(100 * F.col("most") < covered * F.col("f"), F.lit(True)))
        cut = phrases.select("lang", F.array_join("words", " ").alias("phrase"), F.col("f").alias("a"), _weakest_cut(length).alias("cut"))
        scored.append(cut.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))
    rows = scored[0]
    for more in scored[1:]:
        rows = rows.union(more)
    order = [F.desc("score"), F.desc("a"), "phrase"]
    if top is not None:
        # The best of each share of a language first, so that no task sorts a whole language.
        share = F.pmod(F.xxhash64("phrase"), F.lit(partitions(docs.sparkSession)))
        place = F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
        rows = rows.withColumn("share", share).withColumn("place", place).where(F.col("place") <= top)
    ranked = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long"))
    if top is not None:
        ranked = ranked.where(F.col("rank") <= top)
    return ranked.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
