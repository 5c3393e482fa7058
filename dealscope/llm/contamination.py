"""Find passages of a benchmark in training texts with a positional inverted index.

Items are cut into overlapping stretches, so that every window of ``window`` words lies whole in one.
Of each window only the rarest words are looked up: the index stores their places (*postings*)
in all texts.  A posting minus the word's offset in the stretch gives the place where the stretch
would begin.  Where enough rare words agree on it, all words of the stretch are compared.

Only DataFrame functions run here: no Python on the executors.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dealscope.llm.staging import staged

WINDOW = 10  # consecutive words that make a match
RARE = 3  # words of each window that are looked up
STEP = 32  # words from one stretch of an item to the next
SLACK = 5  # words that an edited passage may have gained or lost

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# ASCII characters other than letters and digits separate words.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_TEXT = ["row_tag", "text_tag"]


def _tokens(text: Column) -> Column:
    """Words as written; an empty word at either end keeps its place, so that positions agree everywhere."""
    return F.split(F.coalesce(text, F.lit("")), _GAP)


def _small(word: Column) -> Column:
    return F.translate(word, _CAPITALS, _CAPITALS.lower())


def _tags(docs: DataFrame) -> list[Column]:
    """Name a row by its id and its text; rows that repeat both are alike and may share the name."""
    return [F.xxhash64(F.coalesce(docs[c].cast("string"), F.lit(""))).alias(tag) for c, tag in zip(("doc_id", "text"), _TEXT, strict=True)]


def _places(docs: DataFrame) -> DataFrame:
    return docs.select(*_tags(docs), F.posexplode(_tokens(docs["text"])).alias("position", "form"))


class PassageIndex(NamedTuple):
    """Stretches of the items, and where their rare words stand in the texts."""

    stretches: DataFrame  # stretch, words
    items: DataFrame  # stretch, item_id: equal stretches of several items are one
    hits: DataFrame  # row_tag, text_tag, stretch, begin (where the stretch would begin), bit (of the word's offset), needed


def index_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, rare: int = RARE, step: int = STEP) -> PassageIndex:
    """Store the postings of every window's ``rare`` rarest words."""
    if step + window > 63:
        raise ValueError("step and window together are at most 63 words: a stretch has one bit per word")
    words = items.select("item_id", F.array_remove(_tokens(_small(items["text"])), "").alias("all")).where(F.size("all") > 0)
    begins = F.explode(F.sequence(F.lit(0), F.greatest(F.size("all") - window, F.lit(0)), F.lit(step))).alias("begin")
    cut = words.select("item_id", "all", begins).select("item_id", F.slice("all", F.col("begin") + 1, step + window - 1).alias("words"))
    stretches = staged(cut.select("words").distinct().select(F.monotonically_increasing_id().alias("stretch"), "words"), "stretches")
    owners = staged(cut.join(stretches, "words").select("stretch", "item_id").distinct(), "items")

    terms = stretches.select("stretch", F.posexplode("words").alias("offset", "term"))
    # Other words are left out before counting: the items have far fewer different words than the texts.
    asked = staged(terms.select("term").distinct(), "terms")
    forms = _places(docs).select("form", _small(F.col("form")).alias("term")).join(asked, "term")
    forms = staged(forms.groupBy("form", "term").agg(F.count("*").alias("n")), "forms")
    counts = forms.groupBy("term").agg(F.sum("n").alias("n"))

    # Per stretch, its words with their frequencies in order; a window with an unknown word cannot match.
    known = terms.join(counts, "term", "left").groupBy("stretch").agg(F.array_sort(F.collect_list(F.struct("offset", "n", "term"))).alias("terms"))
    width = F.least(F.lit(window), F.size("terms"))

    def rarest(begin: Column) -> Column:
        inside = F.slice("terms", begin + 1, width)
        ranked = F.array_sort(F.transform(inside, lambda t: F.struct(t["n"].alias("n"), t["offset"].alias("offset"), t["term"].alias("term"))))
        return F.when(F.forall(inside, lambda t: t["n"].isNotNull()), F.slice(ranked, 1, rare))

    picks = F.array_distinct(F.flatten(F.array_compact(F.transform(F.sequence(F.lit(0), F.size("terms") - width), rarest))))
    needed = F.least(F.lit(rare), F.size("terms")).alias("needed")
    pivots = staged(known.select("stretch", needed, F.inline(picks)).select("stretch", "needed", "offset", "term"), "pivots")

    looked_up = forms.join(pivots.select("term").distinct(), "term").select("form", "term")
    postings = staged(_places(docs).join(looked_up, "form").select(*_TEXT, "position", "term"), "postings")
    bit = F.pow(F.lit(2), F.col("offset")).cast("long").alias("bit")
    hits = postings.join(pivots, "term").select(*_TEXT, "stretch", (F.col("position") - F.col("offset")).alias("begin"), bit, "needed")
    return PassageIndex(stretches, owners, hits)


def agreeing_places(index: PassageIndex, slack: int = SLACK) -> DataFrame:
    """Where enough different rare words agree on the beginning of a stretch, give or take ``slack`` words.

    Returns ``row_tag``, ``text_tag``, ``stretch``, ``begin`` and ``exact`` (they agree on this very beginning).
    Both answers come from one pass over the hits, which are many more than the places left.
    """
    line = Window.partitionBy(*_TEXT, "stretch").orderBy("begin")

    def enough(reach: int) -> Column:
        return F.bit_count(F.bit_or("bit").over(line.rangeBetween(0, reach))) >= F.col("needed")

    places = index.hits.select(*_TEXT, "stretch", "begin", enough(0).alias("exact"), enough(slack).alias("near"))
    return staged(places.where("near").drop("near").distinct(), "places")


def exact_matches(docs: DataFrame, index: PassageIndex, agreeing: DataFrame, window: int = WINDOW) -> DataFrame:
    """Words of the texts inside a passage: ``row_tag``, ``text_tag``, ``stretch`` and ``position``.

    Compares the remaining words at the ``agreeing`` places whose rare words agree exactly.
    """
    places = agreeing.where("exact").select(*_TEXT, "stretch", "begin")
    texts = docs.withColumns(dict(zip(_TEXT, _tags(docs), strict=True))).join(places.select(*_TEXT).distinct(), _TEXT, "left_semi")
    tokens = texts.select(*_TEXT, F.posexplode(_tokens(F.col("text"))).alias("position", "form"))
    # Made distinct by the very columns of the join below, so that one shuffle serves both.
    tokens = tokens.select(*_TEXT, "position", _small(F.col("form")).alias("term")).distinct()
    wanted = places.join(index.stretches, "stretch")
    length = F.least(F.lit(window), F.size("words")).alias("length")
    wanted = wanted.select(*_TEXT, "stretch", "begin", length, F.posexplode("words").alias("offset", "term"))
    equal = wanted.withColumn("position", F.col("begin") + F.col("offset")).join(tokens, [*_TEXT, "position", "term"])
    # Offsets that follow each other keep the same distance to their rank: one run of equal words.
    place = [*_TEXT, "stretch", "begin"]
    runs = equal.withColumn("run", F.col("offset") - F.row_number().over(Window.partitionBy(*place).orderBy("offset")))
    runs = runs.withColumn("size", F.count("*").over(Window.partitionBy(*place, "run")))
    return runs.where(F.col("size") >= F.col("length")).select(*_TEXT, "stretch", "position")


def near_matches(agreeing: DataFrame) -> DataFrame:
    """Stretches whose rare words stand in a text close to their order: ``row_tag``, ``text_tag``, ``stretch``.

    At least as many different rare words as an exact match needs must place the beginning of the stretch at
    one of the ``agreeing`` places, so edited and exact passages are both found.
    """
    return agreeing.select(*_TEXT, "stretch").distinct()


def find_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, slack: int = SLACK) -> DataFrame:
    """Which documents hold passages of ``items``.

    Needs ``doc_id`` and ``text`` in ``docs``, ``item_id`` and ``text`` in ``items``.  A passage is ``window``
    consecutive words of an item, or a whole item of fewer.  Letters A-Z compare without case; characters
    between words do not count.  Returns one row per document: ``row`` (the input row as a struct, so no column name can
    clash), ``n_words``, ``n_hit`` (words inside a passage), ``items`` (ids as sorted strings, of items with a
    passage in the text) and ``near_items`` (of those with rare words close together, whether or not a passage is there).

    Null and empty texts have no words, and match nothing.  An item without an id is listed as an
    empty string.  Rows that repeat id and text get the same result.
    """
    index = index_passages(docs, items, window)
    agreeing = agreeing_places(index, slack)
    matches = staged(exact_matches(docs, index, agreeing, window).distinct(), "matches")
    n_hit = matches.select(*_TEXT, "position").distinct().groupBy(*_TEXT).agg(F.count("*").alias("n_hit"))
    name = F.coalesce(F.col("item_id").cast("string"), F.lit(""))

    def listed(found: DataFrame, column: str) -> DataFrame:
        named = found.select(*_TEXT, "stretch").distinct().join(index.items, "stretch")
        return named.groupBy(*_TEXT).agg(F.array_sort(F.collect_set(name)).alias(column))

    row = F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row")
    rows = docs.select(*_tags(docs), row, F.size(F.array_remove(_tokens(docs["text"]), "")).cast("long").alias("n_words"))
    found = n_hit.join(listed(matches, "items"), _TEXT).join(listed(near_matches(agreeing), "near_items"), _TEXT, "full")
    none = F.array().cast("array<string>")
    return rows.join(found, _TEXT, "left").select(
        "row",
        "n_words",
        F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("items", none).alias("items"),
        F.coalesce("near_items", none).alias("near_items"),
    )
