"""The operators applied to the tables of one folder; each function takes ``(spark, base_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import (
    collocations,
    contamination,
    licences,
    main_text,
    mixture,
    near_copies,
    neighbours,
    packing,
    quality_model,
    repeats,
    resampling,
    rule_cascade,
    url_rules,
)


def _read(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{table}.parquet")


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mix takes from each document, in the order of first use.

    One row per document; ``first_use`` is the moment in training (0 to 1), null if the mix leaves it out.
    """
    plan = mixture.curriculum(_read(spark, base_dir, "documents"))
    first = F.array_min("uses.moment").alias("first_use")
    return plan.select("row.doc_id", "size", "source_size", "target", "taken", first).sort(F.col("first_use").asc_nulls_last(), "doc_id")


def url_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by its url."""
    return url_rules.judge_urls(_read(spark, base_dir, "pages")).select("row.page_id", "host", "path", "rule", "verdict")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every page and its length in code points."""
    texts = main_text.extract_main_text(_read(spark, base_dir, "pages"))
    return texts.select("row.page_id", "row.url", "text", F.char_length("text").cast("long").alias("n_chars"))


def rule_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures of every document and whether the rules keep it."""
    return rule_cascade.judge(_read(spark, base_dir, "documents")).select("row.doc_id", *rule_cascade.MEASURES, "base_failed", "kept", "rejected_by")


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a checksum of its tokens."""
    pieces = packing.pack(_read(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def quality_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document from a network trained on the labelled ones."""
    docs = _read(spark, base_dir, "documents")
    scored = quality_model.score(docs, quality_model.train(docs, _read(spark, base_dir, "labels")))
    predicted = (F.col("score") >= quality_model.THRESHOLD).cast("int")
    return scored.select("row.doc_id", quality_model.held_out("row.doc_id").alias("held_out"), "score", predicted.alias("predicted"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest other vectors of every fiftieth vector."""
    return neighbours.nearest(_read(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def passage_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes that repeated passages cover in every document, with the remaining text and its digest.

    Half a character left over at a cut becomes U+FFFD in the text; the digest is of the bytes.
    """
    kept = repeats.without_repeats(_read(spark, base_dir, "documents"))
    n_bytes = F.octet_length(F.coalesce("row.text", F.lit(""))).cast("long")
    text = F.make_valid_utf8(F.col("kept").cast("string")).alias("text")
    return kept.select("row.doc_id", n_bytes.alias("n_bytes"), "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"), text)


def licence_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Licence notices found in every document."""
    found = licences.scan_licences(_read(spark, base_dir, "documents"))
    joined = [F.array_join(c, ",").alias(c) for c in ("base_labels", "labels")]
    return found.select("row.doc_id", "n_words", "n_base", "first_word", "last_word", *joined, "score")


def near_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Class of near-duplicates of every document, and its links to other texts."""
    return near_copies.near_copy_classes(_read(spark, base_dir, "documents")).select("doc_id", "class_id", "n_links")


def top_phrases(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2,000 firmest phrases of every language."""
    return collocations.collocations(_read(spark, base_dir, "documents"), top=2000)


def benchmark_like_draw(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark, and the place of those that are drawn."""
    return resampling.resample(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of every document that stand in a benchmark passage, with a digest of the items found."""
    found = contamination.find_passages(_read(spark, base_dir, "documents"), _read(spark, base_dir, "benchmark"))
    # The id is taken out of the row first, on its own: Spark then leaves the texts out of the joins.
    found = found.select("row.doc_id", "n_words", "n_hit", "items", "near_items")
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"),
    )
