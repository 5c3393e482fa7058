"""Mix document sources to target weights along a training curriculum.

Every source has a weight schedule over training progress, from 0 to 1.  Its
integral says how many of the source's words training has asked for by any
moment; inverting it turns a document's place in its source into the moment at
which it is needed.  Sorting by that moment gives the training order.

Only DataFrame functions run here: no Python on the executors.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_EPOCHS = 3.0
BUCKETS = 1024  # parts of one source whose sizes are summed separately
# Start and end of each source's linear schedule, relative to its mean weight, in the order of WEIGHTS:
# heavy sources lead, light ones come in later.
RAMPS = ((1.25, 0.75), (1.0, 1.0), (0.5, 1.5))


def n_words(text: str = "text") -> Column:
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Words to take from each source.

    ``sizes`` has one row per source: ``source`` and ``source_size``.  Sources in
    code-point order, null last, take the weights in turn.  Together they share
    the size of everything; a source stops at ``max_epochs`` times its size and
    its excess goes to the others by weight.  Adds ``rank`` and ``target``.

    The result is the level ``share`` with ``sum(min(cap, weight * share))``
    equal to the total.  With the sources in order of ``cap / weight`` the capped ones come first,
    so running sums find the level.  One row per source passes the window.
    """
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (F.col("rank") % len(weights) + 1).cast("int"))
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rows = sizes.withColumn("rank", rank).withColumn("weight", weight).withColumn("cap", cap)
    everything = Window.partitionBy()
    filled = Window.orderBy(F.col("cap") / F.col("weight"), "rank").rowsBetween(Window.unboundedPreceding, 0)
    rows = rows.withColumn("total", F.sum("source_size").over(everything).cast("double"))
    rows = rows.withColumn("caps", F.sum("cap").over(filled)).withColumn("rest", F.sum("weight").over(everything) - F.sum("weight").over(filled))
    full = F.col("caps") + F.col("cap") / F.col("weight") * F.col("rest") <= F.col("total")
    rows = rows.withColumn("full", full)
    free_words = F.col("total") - F.coalesce(F.sum(F.when(F.col("full"), F.col("cap"))).over(everything), F.lit(0.0))
    free_weight = F.sum(F.when(~F.col("full"), F.col("weight"))).over(everything)
    share = F.least("cap", free_words * F.col("weight") / free_weight)
    return rows.withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(share)).select("source", "source_size", "rank", "target")


def _moment(asked: Column, start: Column, end: Column) -> Column:
    """When a linear schedule from ``start`` to ``end`` (mean 1) has asked for this share of its words."""
    slope = end - start
    # start * t + slope / 2 * t**2 = asked, in the form that also holds for slope 0.
    return 2 * asked / (start + F.sqrt(F.greatest(start * start + 2 * slope * asked, F.lit(0.0))))


def curriculum(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    max_epochs: float = MAX_EPOCHS,
    ramps: Sequence[tuple[float, float]] = RAMPS,
) -> DataFrame:
    """How much of every document the mix takes, and when.

    Needs ``doc_id``, ``text`` and ``source``.  Returns one row per input row:
    ``row`` (the input row as a struct, so no column name can clash), ``size`` in
    words, ``source_size``, ``target``, ``taken`` (words the mix takes, repeats
    counted) and ``uses``, an array of (``moment``, ``words``), one for each time the document is used.

    A source is one long line of its documents in hash order, walked as often
    as its target needs; the last walk ends inside a document, which is used
    in part.  Documents without words are used once, at the source's start.
    Sizes are summed per part of a source first, so a source may hold
    most rows.  Null sources form one source of their own.
    """
    shuffled = F.xxhash64(F.coalesce(docs["doc_id"].cast("string"), F.lit("")), F.length("text"))
    # The input's columns become a struct only at the end, so that those nobody reads are not shuffled.
    carried = [docs[f"`{c}`"].alias(f"row_{c}") for c in docs.columns]
    rows = docs.select(*carried, F.col("source"), n_words().alias("size"), shuffled.alias("spot")).withColumn("bucket", F.pmod("spot", F.lit(BUCKETS)))
    parts = rows.groupBy("source", "bucket").agg(F.sum("size").alias("part_size"))
    before = F.sum("part_size").over(Window.partitionBy("source").orderBy("bucket")) - F.col("part_size")
    parts = parts.withColumn("part_start", before)
    targets = source_targets(parts.groupBy("source").agg(F.sum("part_size").alias("source_size")), weights, max_epochs)
    known = parts.select(F.col("source").alias("its_source"), "bucket", "part_start")
    known = known.join(targets, known["its_source"].eqNullSafe(targets["source"]))

    # Window and join use the same keys without nulls: one shuffle serves both.
    part = ["source_name", "unnamed", "bucket"]
    names = {"source_name": F.coalesce(F.col("source").cast("string"), F.lit("")), "unnamed": F.isnull("source")}
    known = known.withColumns(names).select(*part, "part_start", "source_size", "rank", "target")
    line = Window.partitionBy(*part).orderBy("spot", "size", "row_doc_id")
    placed = rows.withColumns(names).drop("source")
    placed = placed.withColumn("ahead", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")).join(known, part)
    start = F.col("part_start") + F.col("ahead")
    wanted = F.round("target").cast("long")
    # Walk k of the source takes the words from k * source_size on, up to the target.
    walks = F.sequence(F.lit(0), F.lit(int(max_epochs)))
    pair = F.element_at(F.array(*[F.struct(F.lit(float(a)).alias("start"), F.lit(float(b)).alias("end")) for a, b in ramps]), (F.col("rank") % len(ramps) + 1).cast("int"))
    placed = placed.withColumn("start", start).withColumn("wanted", wanted).withColumn("ramp", pair)

    def use(k: Column) -> Column:
        begin = k * F.col("source_size") + F.col("start")
        words = F.greatest(F.least(F.col("size"), F.col("wanted") - begin), F.lit(0))
        asked = F.least(begin / F.greatest(F.col("wanted"), F.lit(1)), F.lit(1.0))
        return F.struct(_moment(asked, F.col("ramp.start"), F.col("ramp.end")).alias("moment"), words.alias("words"), k.alias("walk"))

    uses = F.filter(F.transform(walks, use), lambda u: (u["words"] > 0) | ((F.col("size") == 0) & (u["walk"] == 0)))
    taken = F.aggregate(uses, F.lit(0).cast("long"), lambda total, u: total + u["words"])
    row = F.struct(*[F.col(f"`row_{c}`").alias(c) for c in docs.columns]).alias("row")
    return placed.withColumn("uses", uses).select(row, "size", "source_size", "target", taken.alias("taken"), "uses")


def in_training_order(plan: DataFrame) -> DataFrame:
    """The rows of a ``curriculum``, repeated as often as used and range-sorted by moment.

    A document used in part ends after the last word taken.
    """
    used = plan.select("row", "size", F.explode("uses").alias("use")).sort("use.moment", "row.doc_id")
    head = F.array_join(F.slice(F.regexp_extract_all(F.col("row.text"), F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0)), 1, F.col("use.words").cast("int")), "")
    text = F.when(F.col("use.words") < F.col("size"), head).otherwise(F.col("row.text"))
    return used.select(F.col("row").withField("text", text).alias("row")).select("row.*")
