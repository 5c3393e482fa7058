"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, base_dir)`` and
works on everything that the step before it kept; all but the last return the columns of
``documents``.  ``run`` writes each result as Parquet and reads it back for the next step, so
a lost executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.llm import mixture, near_copies, packing, quality_model, repeats
from dealscope.llm.staging import staged

# 50 words of four letters each, with the spaces between them.
PASSAGE_BYTES = 250


def keep_good_texts(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality network, trained on the labelled ones, scores below its threshold."""
    net = quality_model.train(docs, spark.read.parquet(f"{base_dir}/labels.parquet"))
    return quality_model.score(docs, net).where(F.col("score") >= quality_model.THRESHOLD).select("row.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates."""
    return near_copies.drop_near_copies(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Remove long passages that still occur in several places; half a character left over becomes U+FFFD."""
    kept = repeats.without_repeats(docs, PASSAGE_BYTES)
    text = F.when(F.col("n_removed") > 0, F.make_valid_utf8(F.col("kept").cast("string"))).otherwise(F.col("row.text"))
    row = F.col("row").withField("text", text)
    return kept.select(row.withField("n_chars", F.char_length(text).cast("long")).alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in training order."""
    return mixture.in_training_order(mixture.curriculum(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise and pack into training sequences, numbered in training order."""
    return packing.pack(docs, in_order=True)


STAGES = [
    ("quality", keep_good_texts),
    ("near_copies", keep_one_of_each),
    ("passages", cut_repeated_passages),
    ("mix", mix_sources),
    ("pack", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the packed pieces."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, base_dir), name)
    return docs
