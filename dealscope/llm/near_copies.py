"""Near-duplicate documents by order min-hash and banded alignment.

A text is the sequence of its five-word windows, repeats told apart by their
occurrence number.  A sketch keeps the few windows with the smallest hashes
*in text order*, so equal sketches need the same windows in the same order:
the chance follows edit similarity rather than set overlap.  Texts that share a
sketch are candidates; an alignment of their windows inside a diagonal band
decides.

Every text is first aligned with the hub of each of its groups, which settles
groups of copies with one comparison per copy.  Texts that a hub leaves open are
looked up by their rarest windows: two texts that are alike enough must share one
of these, so no pair is missed however large the group is.  Short texts have too
few windows for sketches to meet reliably; they are all looked up this way.
"""

from __future__ import annotations

import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.bytespans import SpanHasher, mix, occurrence, text_blocks, word_spans, word_windows
from dealscope.llm.components import connected_components
from dealscope.llm.staging import staged

WINDOW_WORDS = 5
SIMILARITY = 0.8
TABLES = 20  # sketches per text
MINIMA = 5  # windows per sketch
SHORT = 5  # texts of up to this many times the windows of a sketch are compared without sketches
SLOTS = 1 << 21  # counters that window frequencies are hashed to; bounds the table that tasks receive


def text_windows(column: pa.Array) -> Iterator[np.ndarray]:
    """Per text, the hashes of its word windows in order, made distinct by occurrence number.

    A text of one to four words is a single window; one without words has none.
    """
    for _, data, offsets in text_blocks(column):
        starts, ends, rows = word_spans(data, offsets)
        words = SpanHasher(data)(starts, ends)
        hashes, first = word_windows(words, rows, WINDOW_WORDS)
        owner = rows[first]
        counts = np.bincount(rows, minlength=len(offsets) - 1)
        short = np.flatnonzero((counts > 0) & (counts < WINDOW_WORDS))
        if len(short):
            begin = np.searchsorted(rows, short)
            whole = np.array([mix(np.add.accumulate(mix(words[b : b + counts[r]] + np.arange(counts[r], dtype=np.uint64))))[-1] for b, r in zip(begin, short, strict=True)], dtype=np.uint64)
            hashes, owner = np.concatenate([hashes, whole]), np.concatenate([owner, short])
            order = np.argsort(owner, kind="stable")
            hashes, owner = hashes[order], owner[order]
        labelled = mix(hashes + occurrence(hashes ^ mix(owner.astype(np.uint64))).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        bounds = np.searchsorted(owner, np.arange(len(offsets)))
        for a, b in zip(bounds[:-1], bounds[1:], strict=True):
            yield labelled[a:b]


def order_sketches(windows: np.ndarray, tables: int, minima: int) -> np.ndarray:
    """One hash per table of the ``minima`` smallest windows, taken in text order."""
    sketches = np.empty(tables, dtype=np.uint64)
    step = max(1, (1 << 18) // max(len(windows), 1))
    for first in range(0, tables, step):
        seeds = mix(np.arange(first + 1, min(first + step, tables) + 1, dtype=np.uint64))
        ranks = (windows ^ seeds[:, None]) * np.uint64(0xBF58476D1CE4E5B9)
        ranks ^= ranks >> np.uint64(32)
        ranks *= np.uint64(0x94D049BB133111EB)
        if len(windows) > minima:
            chosen = np.sort(np.argpartition(ranks, minima - 1, axis=1)[:, :minima], axis=1)
            ranks = np.take_along_axis(ranks, chosen, axis=1)
        value = seeds
        for column in range(ranks.shape[1]):
            value = mix(value + ranks[:, column])
        sketches[first : first + step] = value
    return sketches


def aligned_similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Windows aligned in order, over all windows of both texts.

    Only matches inside the diagonal band that ``least`` allows count: a pair at
    least that similar can drop or add no more windows than the band is wide.
    """
    if not len(a) or not len(b) or min(len(a), len(b)) < least * max(len(a), len(b)):
        return 0.0
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    band = int((1 - least) / (1 + least) * (len(a) + len(b))) + 1
    near = np.abs(i - j) <= band
    i, j = i[near], j[near]
    j = j[np.argsort(i)]
    chain = len(j)
    if chain and not (np.diff(j) > 0).all():
        tails: list[int] = []
        for x in j.tolist():
            at = bisect.bisect_left(tails, x)
            tails[at : at + 1] = [x]
        chain = len(tails)
    return chain / (len(a) + len(b) - chain)


def text_key(text: str = "text") -> Column:
    """Digest that stands for one whole text; a null text counts as empty."""
    return F.unhex(F.md5(F.coalesce(F.col(text), F.lit("")).cast("binary")))


def id_key(doc_id: str = "doc_id") -> Column:
    """A join key for ids that may be null."""
    return F.coalesce(F.col(doc_id).cast("string"), F.lit(""))


def _sketch_batches(tables: int, minima: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, values = [], [np.empty(0, np.int64)]
            for windows in text_windows(batch.column("text")):
                sizes.append(len(windows))
                values.append(order_sketches(windows, tables, minima).view(np.int64) if len(windows) else values[0])
            bounds = np.cumsum([len(v) for v in values]).astype(np.int32)
            sketches = pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(values)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("text_key"), pa.array(sizes, pa.int64()), sketches], names=["doc_id", "text_key", "n_windows", "sketches"])

    return run


def _align_batches(least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [aligned_similarity(a, b, least) for a, b in zip(text_windows(batch.column("text_a")), text_windows(batch.column("text_b")), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b"), pa.array(scores, pa.float64())], names=["a", "b", "similarity"])

    return run


def _aligned(pairs: DataFrame, texts: DataFrame, least: float) -> DataFrame:
    """Similarity of each pair (``a``, ``b``) of text keys, written to the shared folder."""
    a = texts.select(F.col("text_key").alias("a"), F.col("text").alias("text_a"))
    b = texts.select(F.col("text_key").alias("b"), F.col("text").alias("text_b"))
    rows = pairs.join(a, "a").join(b, "b").select("a", "b", "text_a", "text_b")
    return staged(rows.mapInArrow(_align_batches(least), "a binary, b binary, similarity double"), "aligned")


def _hub_links(members: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links of every text to the hubs of its groups, and the texts these leave open.

    ``members`` has each group's texts (``sketch``, ``text_key``, ``n_windows``,
    ``weight``); the hub is the one of largest weight.  The second result has
    ``text_key`` and ``open``: true for texts that some hub did not match, false for
    texts that only serve as partners.  One minus the similarity is a distance, so a text
    further than twice the allowed distance from the hub cannot match a text that
    the hub matches.
    """
    loose = max(2 * similarity - 1, 0.0)
    hubs = members.groupBy("sketch").agg(F.max(F.struct("weight", "text_key", "n_windows")).alias("hub"))
    met = members.join(hubs, "sketch").where("text_key <> hub.text_key").withColumn("other", F.col("hub.text_key"))
    ratio = F.least("n_windows", "hub.n_windows") / F.greatest("n_windows", "hub.n_windows")
    pair = [F.least("text_key", "other").alias("a"), F.greatest("text_key", "other").alias("b")]
    tested = _aligned(met.where(ratio >= loose).select(*pair).distinct(), texts, loose)

    both_ways = tested.select(F.col("a").alias("text_key"), F.col("b").alias("other"), "similarity").union(tested.select("b", "a", "similarity"))
    score = F.coalesce("similarity", F.lit(0.0))
    judged = met.join(both_ways, ["text_key", "other"], "left")
    judged = staged(judged.select("sketch", "text_key", (score >= similarity).alias("linked"), (score >= loose).alias("near")), "judged")
    groups = judged.groupBy("sketch").agg(F.count("*").alias("size"), F.count_if(~F.col("linked")).alias("n_open"), F.count_if(F.col("near") & ~F.col("linked")).alias("n_near"))
    unsettled = judged.join(groups.where("size > 1 and n_open > 0"), "sketch").where("not linked or n_near > 0")
    return tested.where(F.col("similarity") >= similarity), unsettled.groupBy("text_key").agg(F.max(~F.col("linked")).alias("open"))


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for windows in text_windows(batch.column("text")):
            slots, counts = np.unique(windows % np.uint64(SLOTS), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(slots.astype(np.int64)), pa.array(counts)], names=["slot", "n"])


def rare_prefix(windows: np.ndarray, frequency: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """The rarest windows of a text, one of which every text at least ``least`` alike shares.

    Also returns how many windows, itself included, come no earlier in the common
    order: a bound on what two texts that first meet in this window can share.  Windows
    that no other text has are left out.
    """
    counts = frequency[windows % np.uint64(len(frequency))]
    order = np.lexsort((windows, counts))[: len(windows) - int(np.ceil(least * len(windows) - 1e-9)) + 1]
    shared = counts[order] > 1
    return windows[order][shared], (len(windows) - np.arange(len(order)))[shared]


def _prefix_batches(frequency: np.ndarray, least: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, windows in enumerate(text_windows(batch.column("text"))):
                rare, remaining = rare_prefix(windows, frequency, least)
                if len(rare):
                    repeat = np.full(len(rare), row)
                    columns = [batch.column(c).take(pa.array(repeat)) for c in ("text_key", "component", "open")]
                    sizes = pa.array(np.full(len(rare), len(windows)))
                    yield pa.RecordBatch.from_arrays([pa.array(rare.view(np.int64)), *columns, sizes, pa.array(remaining)], names=["window", "text_key", "component", "open", "n_windows", "remaining"])

    return run


def _rare_window_links(unsettled: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """All links between an open text and texts of other components.

    ``unsettled`` has ``text_key``, ``component`` and ``open``.  Windows are ordered by
    frequency, counted in ``SLOTS`` hashed counters: a collision only makes a window
    look more common than it is, which costs time but loses no pair.
    """
    rows = texts.join(unsettled, "text_key").select("text_key", "component", "open", "text")
    counted = rows.select("text").mapInArrow(_slot_counts, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    frequency = np.zeros(SLOTS, dtype=np.int64)
    frequency[counted["slot"].to_numpy()] = counted["n"].to_numpy()
    schema = "window long, text_key binary, component binary, open boolean, n_windows long, remaining long"
    postings = staged(rows.mapInArrow(_prefix_batches(frequency, similarity), schema), "postings")
    # Windows inside one component have nothing left to connect.
    useful = postings.groupBy("window").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.max("open").alias("any_open")).where("low <> high and any_open")
    postings = postings.join(useful.select("window"), "window")
    a, b = postings.alias("a"), postings.alias("b")
    needed = (F.col("a.n_windows") + F.col("b.n_windows")) * (similarity / (1 + similarity)) - 1e-6
    alike = (F.col("a.text_key") < F.col("b.text_key")) & (F.col("a.component") != F.col("b.component")) & (F.col("a.open") | F.col("b.open"))
    pairs = a.join(b, (F.col("a.window") == F.col("b.window")) & alike & (F.least("a.remaining", "b.remaining") >= needed))
    found = _aligned(pairs.select(F.col("a.text_key").alias("a"), F.col("b.text_key").alias("b")).distinct(), texts, similarity)
    return found.where(F.col("similarity") >= similarity)


def _linked_components(members: DataFrame, short: DataFrame, texts: DataFrame, similarity: float) -> tuple[DataFrame, DataFrame]:
    """Links (``a``, ``b``) that connect every group of texts, and each linked text's component.

    The texts of ``short`` (``text_key``) are looked up by their rarest windows in any case.
    """
    links, unsettled = _hub_links(members, texts, similarity)
    unsettled = unsettled.union(short.select("text_key", F.lit(True))).groupBy("text_key").agg(F.max("open").alias("open"))
    first = connected_components(links.select("a", "b")).select(F.col("node").alias("text_key"), "component")
    unsettled = unsettled.join(first, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    unsettled = staged(unsettled.select("text_key", "component", "open"), "unsettled")
    more = _rare_window_links(unsettled, texts, similarity)
    # The later links join whole components.
    ends = unsettled.select("text_key", "component")
    bridges = more.join(ends.toDF("a", "from"), "a").join(ends.toDF("b", "to"), "b").select(F.col("from").alias("a"), F.col("to").alias("b"))
    merged = connected_components(bridges).toDF("component", "root")
    nodes = first.union(ends).distinct().join(merged, "component", "left")
    return links.union(more), nodes.select("text_key", F.coalesce("root", "component").alias("component"))


def near_copy_classes(docs: DataFrame, similarity: float = SIMILARITY, tables: int = TABLES, minima: int = MINIMA) -> DataFrame:
    """Class of near-duplicates for every document.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns
    one row per input row: ``doc_id``, ``text_key`` (digest of the text),
    ``class_id`` (the smallest ``doc_id`` among the texts linked to it, directly
    or through others), ``n_links`` (links found to other texts) and ``component``
    (a text key that names the class even where unrelated texts carry the same id).

    Exact copies, repeated rows included, share a text key and so a class;
    they are joined before any comparison.  Null and empty texts count as the
    same empty text: copies of each other, linked to nothing else.  A class
    whose ids are all null has a null ``class_id``.
    """
    keyed = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    rows = staged(keyed.mapInArrow(_sketch_batches(tables, minima), "doc_id long, text_key binary, n_windows long, sketches array<long>"), "sketches")
    distinct = rows.groupBy("text_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_windows").alias("n_windows"), F.any_value("sketches").alias("sketches"))
    spread = distinct.select("text_key", "n_windows", F.explode("sketches").alias("sketch"))
    shared = staged(spread.join(spread.groupBy("sketch").agg(F.count("*").alias("size")).where("size > 1"), "sketch"), "shared")
    weight = staged(shared.groupBy("text_key").agg(F.sum("size").alias("weight")), "weight")
    members = shared.join(weight, "text_key").select("sketch", "text_key", "n_windows", "weight")
    # With so few windows, texts that are alike enough can fail to share any sketch.
    short = distinct.where(F.col("n_windows").between(1, SHORT * minima)).select("text_key")
    # One copy of every text that is short or shares a sketch: the only ones to be read again.
    compared = weight.select("text_key").union(short).distinct()
    carriers = distinct.join(compared, "text_key").select(id_key().alias("carrier"), "text_key")
    texts = keyed.select(id_key().alias("carrier"), "text_key", "text").join(carriers, ["carrier", "text_key"])
    texts = staged(texts.dropDuplicates(["carrier", "text_key"]), "texts")

    links, component = _linked_components(members, short, texts, similarity)
    degree = links.select(F.explode(F.array("a", "b")).alias("text_key")).groupBy("text_key").agg(F.count("*").alias("n_links"))
    classes = distinct.select("text_key", "doc_id").join(component, "text_key", "left").withColumn("component", F.coalesce("component", "text_key"))
    named = classes.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = classes.join(named, "component").join(degree, "text_key", "left").select("text_key", "class_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), "component")
    return rows.select("doc_id", "text_key").join(known, "text_key").select("doc_id", "text_key", "class_id", "n_links", "component")


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """Keep one document of every class, with all columns of ``docs``.

    The document with the smallest id stays (a null id only if the class has no
    other); of rows that repeat its id and text exactly, one stays.
    """
    marks = near_copy_classes(docs)
    keeper = marks.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id").alias("last"), "doc_id", "text_key")).alias("keeper"))
    keeper = keeper.select(id_key("keeper.doc_id").alias("id_key"), F.col("keeper.text_key").alias("text_key"))
    rows = docs.select(id_key().alias("id_key"), text_key().alias("text_key"), F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"))
    copy = F.row_number().over(Window.partitionBy("id_key", "text_key").orderBy("id_key"))
    return rows.join(keeper, ["id_key", "text_key"]).withColumn("copy", copy).where("copy = 1").select("row.*")
