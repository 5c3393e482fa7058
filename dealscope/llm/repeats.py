"""Exact removal of long repeated passages with a sparse suffix array.

A full suffix array holds an entry per byte.  Here only suffixes at *anchors*
are kept: every window of ``length`` bytes picks the position with the smallest
hash among the positions in its first five eighths (its *spread*), so equal windows pick the same
place inside them, and of 400-byte windows about one byte in 130 becomes an anchor.  All windows of
an anchor share the last three eighths after it, its core.  A window can
only repeat if its core does, which leaves few suffixes to sort and compare.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from dealscope.llm.bytespans import SpanHasher, mix, text_blocks
from dealscope.llm.staging import staged

PASSAGE_BYTES = 400
GRAM = 16  # bytes that decide a position's hash
CROWD = 20_000  # different surroundings of one core that one task compares at once


def _spread(length: int) -> int:
    return length * 5 // 8


_RUNS = "row_tag long, text_tag long, first long, n_windows long, lead long, core long, surround long"
_SPANS = "row_tag long, text_tag long, first long, last long"


def _anchored_runs(data: np.ndarray, offsets: np.ndarray, length: int) -> dict[str, np.ndarray]:
    """Windows of a block grouped by anchor: row, first window, number of windows, anchor."""
    hasher = SpanHasher(data)
    grams = hasher.windows(GRAM)
    count = len(data) - length + 1
    width = _spread(length) + 1
    low = np.uint64((1 << 20) - 1)
    place = np.arange(len(grams), dtype=np.uint64)
    # Hash in the high bits, position in the low bits: the leftmost of equal hashes wins.
    ranked = (grams & ~low) | (place & low)
    padded = np.full(-(-len(ranked) // width) * width + width, np.iinfo(np.uint64).max, dtype=np.uint64)
    padded[: len(ranked)] = ranked
    blocks = padded.reshape(-1, width)
    forward = np.minimum.accumulate(blocks, axis=1).ravel()
    backward = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    anchor = (np.minimum(backward[:count], forward[width - 1 : width - 1 + count]) & low).astype(np.int64)
    sizes = np.diff(offsets)
    row = np.repeat(np.arange(len(sizes)), np.maximum(sizes, 0))[:count]
    inside = np.arange(count) + length <= offsets[row + 1]
    fresh = np.ones(count, dtype=bool)
    fresh[1:] = (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | (inside[1:] != inside[:-1])
    begin = np.flatnonzero(fresh)
    windows = np.diff(np.append(begin, count))
    kept = inside[begin]
    begin, windows = begin[kept], windows[kept]
    anchor, row = anchor[begin], row[begin]
    surround = mix(hasher(begin, begin + windows - 1 + length) + mix((anchor - begin).astype(np.uint64)))
    return {"row": row, "first": begin, "n_windows": windows, "lead": anchor - begin, "core": hasher(anchor, anchor + length - _spread(length)), "surround": surround}


def _pieces(data: np.ndarray, offsets: np.ndarray, length: int) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """A block as is, or one long text in overlapping pieces that split its windows: row shift, byte shift, piece."""
    step = (1 << 20) - length
    if len(data) <= step:
        yield 0, 0, data, offsets
        return
    for row in range(len(offsets) - 1):
        text = data[offsets[row] : offsets[row + 1]]
        for start in range(0, max(len(text) - length + 1, 1), step):
            piece = text[start : start + step + length - 1]
            yield row, start, piece, np.array([0, len(piece)])


def _run_batches(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_tags, text_tags = np.asarray(batch.column("row_tag")), np.asarray(batch.column("text_tag"))
            for first_row, block, block_offsets in text_blocks(batch.column("text"), 1 << 19):
                for row_shift, shift, data, offsets in _pieces(block, block_offsets, length):
                    if len(data) < length:
                        continue
                    found = _anchored_runs(data, offsets, length)
                    row = found["row"]
                    source = first_row + row_shift + row
                    columns = [row_tags[source], text_tags[source], found["first"] - offsets[row] + shift, found["n_windows"], found["lead"], found["core"].view(np.int64), found["surround"].view(np.int64)]
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names=["row_tag", "text_tag", "first", "n_windows", "lead", "core", "surround"])

    return run


def _window_keys(around: bytes, lead: int, core: int, length: int) -> np.ndarray:
    """Hashes of all windows around an anchor, each with its distance to the anchor and the core."""
    windows = SpanHasher(np.frombuffer(around, np.uint8)).windows(length)
    gap = (lead - np.arange(len(windows))).astype(np.uint64)
    return mix(windows + mix(gap ^ np.array([core]).view(np.uint64))).view(np.int64)


def _cut_batches(length: int):
    """The bytes around each requested anchor, with the suffix's leading bytes; for a crowded core the windows' hashes instead."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            row_tags, text_tags = batch.column("row_tag").to_pylist(), batch.column("text_tag").to_pylist()
            out: list[tuple] = []
            for i, wanted in enumerate(batch.column("wanted").to_pylist()):
                text = (texts[i].as_py() or "").encode()
                for w in wanted:
                    around = text[w["first"] : w["first"] + w["n_windows"] - 1 + length]
                    keys = _window_keys(around, w["lead"], w["core"], length) if w["crowded"] else None
                    out.append((w["core"], around[w["lead"] : w["lead"] + GRAM], row_tags[i], text_tags[i], w["first"], w["n_windows"], w["lead"], None if w["crowded"] else around, keys))
            columns = list(zip(*out, strict=True)) if out else [[]] * len(_CUT)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, _CUT.values(), strict=True)], names=list(_CUT))

    return run


_CUT = {"core": pa.int64(), "leading": pa.binary(), "row_tag": pa.int64(), "text_tag": pa.int64(), "first": pa.int64(), "n_windows": pa.int64(), "lead": pa.int64(), "around": pa.binary(), "keys": pa.list_(pa.int64())}


def _repeated_windows(table: pa.Table, length: int) -> pa.RecordBatch:
    """Spans covered by windows that occur twice or more among suffixes with equal cores."""
    column = {name: np.asarray(table.column(name)) for name in ("core", "row_tag", "text_tag", "first", "n_windows", "lead")}
    spans: list[np.ndarray] = []
    keys: list[np.ndarray] = []
    for first_row, data, offsets in text_blocks(table.column("around"), 1 << 20):
        rows = slice(first_row, first_row + len(offsets) - 1)
        windows = column["n_windows"][rows]
        owner = np.repeat(np.arange(len(windows)), windows)
        step = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
        gap = column["lead"][rows][owner] - step  # distance from the window's start to its anchor
        start = offsets[owner] + step
        value = SpanHasher(data)(start, start + length)
        keys.append(mix(value + mix(gap.astype(np.uint64) ^ column["core"][rows][owner].view(np.uint64))))
        spans.append(np.stack([owner + first_row, step]))
    if not keys:
        return pa.RecordBatch.from_pylist([], schema=pa.schema([(n, pa.int64()) for n in ("row_tag", "text_tag", "first", "last")]))
    _, inverse, counts = np.unique(np.concatenate(keys), return_inverse=True, return_counts=True)
    owner, step = np.concatenate(spans, axis=1)[:, counts[inverse] > 1]
    fresh = np.ones(len(owner), dtype=bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (step[1:] - step[:-1] > length)
    begin = np.flatnonzero(fresh)
    end = np.append(begin[1:], len(owner))[: len(begin)] - 1
    who = owner[begin]
    first = column["first"][who] + step[begin]
    last = column["first"][who] + step[end] + length
    return pa.RecordBatch.from_arrays([pa.array(c) for c in (column["row_tag"][who], column["text_tag"][who], first, last)], names=["row_tag", "text_tag", "first", "last"])


def _bucket_batches(length: int):
    """Walk a sorted bucket and compare the suffixes of each core, several whole cores at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < 8 << 20:
                continue
            table = pa.Table.from_batches(held).combine_chunks()
            core = np.asarray(table.column("core"))
            changes = np.flatnonzero(core[1:] != core[:-1])
            if len(changes):
                whole = int(changes[-1]) + 1
                yield _repeated_windows(table.slice(0, whole), length)
                held = table.slice(whole).to_batches()
                size = sum(b.nbytes for b in held)
        if held:
            yield _repeated_windows(pa.Table.from_batches(held).combine_chunks(), length)

    return run


def _crowded_spans(cut: DataFrame, length: int) -> DataFrame:
    """Spans of windows that occur twice or more, counted by hash, so that no task needs all surroundings of a core.

    All windows around one anchor overlap, so the first and the last repeated one bound the span.
    """
    counts = cut.select(F.explode("keys").alias("key")).groupBy("key").agg(F.count("*").alias("n"))
    # Written first: a join with a plain table can split a key that very many texts share.
    repeated = staged(counts.where("n > 1").select("key"), "windows")
    steps = cut.select("row_tag", "text_tag", "first", F.posexplode("keys").alias("step", "key")).join(repeated, "key")
    ends = steps.groupBy("row_tag", "text_tag", "first").agg(F.min("step").alias("low"), F.max("step").alias("high"))
    return ends.select("row_tag", "text_tag", (F.col("first") + F.col("low")).alias("first"), (F.col("first") + F.col("high") + length).alias("last"))


def _tagged(docs: DataFrame) -> DataFrame:
    """Names a row by its id and its text; rows that repeat both are alike and may share the name."""
    tags = [F.xxhash64(F.coalesce(docs[c].cast("string"), F.lit(""))) for c in ("doc_id", "text")]
    return docs.select(tags[0].alias("row_tag"), tags[1].alias("text_tag"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))


def repeated_spans(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Byte spans of ``docs.text`` covered by strings of ``length`` bytes that start in two or more places.

    Returns ``row_tag``, ``text_tag`` (which name the row) and ``spans``, an
    array of (``first``, ``last``) byte offsets that may touch or overlap.

    Anchors whose whole surroundings occur again need no comparison: all their
    windows repeat.  Only surroundings that differ around an equal core are cut
    from the texts, range-partitioned by the suffix's leading bytes at sampled
    splitters, sorted and compared; equal cores never straddle a boundary.  The
    windows of a core with very many different surroundings are counted by hash
    instead, spread over all tasks.
    """
    tagged = _tagged(docs).select("row_tag", "text_tag", "row.text")
    runs = staged(tagged.mapInArrow(_run_batches(length), _RUNS), "anchors")
    cores = runs.groupBy("core").agg(F.count("*").alias("n"), F.min("surround").alias("low"), F.max("surround").alias("high"))
    cores = cores.where("n > 1").select("core", (F.col("low") != F.col("high")).alias("mixed"))
    shared = staged(runs.join(cores, "core"), "shared")
    place = F.struct("row_tag", "text_tag", "first", "n_windows", "lead")
    around = shared.groupBy("core", "surround", "mixed").agg(F.count("*").alias("n"), F.min(place).alias("place"))
    again = shared.join(around.where("n > 1").select("core", "surround"), ["core", "surround"])
    whole = again.select("row_tag", "text_tag", "first", (F.col("first") + F.col("n_windows") - 1 + length).alias("last"))

    differing = around.where("mixed")
    crowd = differing.groupBy("core").agg(F.count("*").alias("crowd"))
    wanted = differing.join(crowd, "core").withColumn("crowded", F.col("crowd") > CROWD)
    wanted = wanted.groupBy("place.row_tag", "place.text_tag").agg(F.collect_list(F.struct("core", "crowded", "place.first", "place.n_windows", "place.lead")).alias("wanted"))
    texts = tagged.join(wanted, ["row_tag", "text_tag"])
    schema = "core long, leading binary, row_tag long, text_tag long, first long, n_windows long, lead long, around binary, keys array<long>"
    cut = staged(texts.mapInArrow(_cut_batches(length), schema), "cut")
    bucket = cut.where("keys is null").drop("keys").repartitionByRange("leading", "core").sortWithinPartitions("leading", "core")
    compared = staged(bucket.mapInArrow(_bucket_batches(length), _SPANS), "compared")
    spans = whole.union(compared).union(_crowded_spans(cut.where("keys is not null"), length)).distinct()
    return spans.groupBy("row_tag", "text_tag").agg(F.collect_list(F.struct("first", "last")).alias("spans"))


def _keep_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without their spans, which may touch, overlap and come in any order."""
    for batch in batches:
        texts = batch.column("row").field("text")
        kept, removed, islands = [], [], []
        for i, spans in enumerate(batch.column("spans").to_pylist()):
            text = (texts[i].as_py() or "").encode()
            pieces, at, cut, n = [], 0, 0, 0
            for first, last in sorted((s["first"], s["last"]) for s in spans or ()):
                if first > at or n == 0:
                    pieces.append(text[at:first])
                    n += 1
                    at = first
                cut += max(last - at, 0)
                at = max(at, last)
            kept.append(b"".join([*pieces, text[at:]]))
            removed.append(cut)
            islands.append(n)
        yield pa.RecordBatch.from_arrays([batch.column("row"), pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(islands, pa.int64())], names=["row", "kept", "n_removed", "n_spans"])


def without_repeats(docs: DataFrame, length: int = PASSAGE_BYTES) -> DataFrame:
    """Every document without the bytes that a repeated string of ``length`` bytes covers.

    Needs ``doc_id`` and ``text``.  Strings are compared as UTF-8 bytes on the
    texts as given, inside one text and between texts; all places of a repeated
    string are removed, the first included.  Returns one row per input row:
    ``row`` (the input row as a struct, so no column name can clash), ``kept``
    (the remaining bytes), ``n_removed`` and ``n_spans`` (maximal removed runs).
    Null and empty texts, and texts shorter than ``length``, stay as they are.
    """
    rows = _tagged(docs).join(repeated_spans(docs, length), ["row_tag", "text_tag"], "left").select("row", "spans")
    extra = [StructField("kept", BinaryType()), StructField("n_removed", LongType()), StructField("n_spans", LongType())]
    return rows.mapInArrow(_keep_batches, StructType([StructField("row", rows.schema["row"].dataType), *extra]))
