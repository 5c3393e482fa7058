"""Readers for tables and model inputs kept as text."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.sources.sinks import EXACT_CSV


def read_csv(spark: SparkSession, path: str, schema: str, sep: str = ",") -> DataFrame:
    """Delimited text with a header row, as ``sinks.write_csv`` writes it."""
    return spark.read.schema(schema).options(**EXACT_CSV, header=True, sep=sep, multiLine=True, enforceSchema=False).csv(path)


def labeled_points(lines: DataFrame, column: str = "value", sep: str = ",", keep: Sequence[str] = ()) -> DataFrame:
    """``label, f1, f2, ...`` text lines as ``label`` (double) and ``features`` (dense vector), beside the columns ``keep``.

    Lines whose fields do not all parse as numbers are dropped; the
    conversion is one projection, so it runs in parallel over the lines.
    """
    parts = F.transform(F.split(F.trim(F.col(column)), sep), lambda t: F.trim(t).try_cast("double"))
    rows = lines.select(*keep, parts.alias("_v")).where(
        (F.size("_v") >= 2) & F.forall("_v", lambda x: x.isNotNull())
    )
    return rows.select(
        *keep,
        F.col("_v")[0].alias("label"),
        array_to_vector(F.slice("_v", 2, F.size("_v") - 1)).alias("features"),
    )
