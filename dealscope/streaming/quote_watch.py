"""Unsigned quotes that went silent, watched with Structured Streaming.

Milestones are read as a stream.  Every micro-batch adds its points in time to a
table and works out anew the silences of the quotes that it touches, from all their
points so far.  The latest version of a quote replaces the earlier ones, so a late
milestone corrects what was reported before.  Both tables are written under the
batch's id: a batch that is replayed after a restart overwrites its own rows, and
repeated rows or another order of arrival end in the same report.

Files of the source must not change once written; corrections come as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.jobs import job_output
from dealscope.operators.sequence import with_neighbour
from dealscope.session import apply_runtime_settings
from dealscope.streaming.status_table import table_stream

SIGNED = "10601020"
SILENT_DAYS = 14
DAY_MICROS = 86_400_000_000
POINTS = "quote_id bigint, milestone_ts timestamp, code string, signed boolean, opp_id bigint, batch_id bigint"
SILENCES = "quote_id bigint, silent_since timestamp, opp_id bigint, last_code string, resumed_ts timestamp, unsigned boolean, batch_id bigint"


def _merged_points(points: DataFrame) -> DataFrame:
    return points.groupBy("quote_id", "milestone_ts").agg(F.max("code").alias("code"), F.max("signed").alias("signed"), F.min("opp_id").alias("opp_id"))


def quote_points(milestones: DataFrame) -> DataFrame:
    """One row per quote and time with a milestone; rows without quote, time or milestone id do not count."""
    code = F.replace("milestone_id", F.lit(","), F.lit(""))
    rows = milestones.where("quote_id IS NOT NULL AND milestone_ts IS NOT NULL AND milestone_id IS NOT NULL")
    return _merged_points(rows.select("quote_id", "milestone_ts", code.alias("code"), (code == SIGNED).alias("signed"), "opp_id"))


def quote_silences(points: DataFrame, days: int = SILENT_DAYS) -> DataFrame:
    """Gaps of more than ``days`` days between a quote's successive points, and always its last point.

    ``resumed_ts`` is NULL at the last point, which may become a silence as time goes on.
    ``unsigned`` tells whether the quote was still unsigned when the silence began.
    """
    points = _merged_points(points)
    quotes = points.groupBy("quote_id").agg(F.min("opp_id").alias("opp_id"), F.min(F.when(F.col("signed"), F.col("milestone_ts"))).alias("signed_ts"))
    linked = with_neighbour(points.drop("opp_id"), ["quote_id"], ["milestone_ts"], ["milestone_ts"], "next", direction="next")
    resumed = F.col("next.milestone_ts")
    kept = linked.where(resumed.isNull() | (F.unix_micros(resumed) - F.unix_micros("milestone_ts") > days * DAY_MICROS))
    return kept.join(quotes, "quote_id").select(
        "quote_id",
        F.col("milestone_ts").alias("silent_since"),
        "opp_id",
        F.col("code").alias("last_code"),
        resumed.alias("resumed_ts"),
        (F.col("signed_ts").isNull() | (F.col("milestone_ts") < F.col("signed_ts"))).alias("unsigned"),
    )


def watch_quotes(spark: SparkSession, source_path: str, out: str, files_per_batch: int = 1000) -> None:
    """Take in every milestone file that is new since the last call, then stop."""

    def update(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        quote_points(batch).write.mode("overwrite").parquet(f"{out}/points/batch_id={batch_id}")
        points = session.read.schema(POINTS).parquet(f"{out}/points").where(F.col("batch_id") <= batch_id)
        touched = points.where(F.col("batch_id") == batch_id).select("quote_id").distinct()
        silences = quote_silences(points.join(touched, "quote_id", "left_semi"))
        silences.write.mode("overwrite").parquet(f"{out}/silences/batch_id={batch_id}")

    _, stream = table_stream(spark, source_path, files_per_batch)
    query = stream.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(update).trigger(availableNow=True).start()
    query.awaitTermination()


def read_stalled_quotes(spark: SparkSession, out: str, days: int = SILENT_DAYS) -> DataFrame:
    """Current report: every silence of an unsigned quote, those that last until the latest milestone of all included."""
    silences = spark.read.schema(SILENCES).parquet(f"{out}/silences")
    latest = silences.groupBy("quote_id").agg(F.max("batch_id").alias("batch_id"))
    # Every version holds its quote's last point, so the latest of these is the latest milestone.
    now = silences.agg(F.max("silent_since")).scalar()
    length = F.unix_micros(F.coalesce("resumed_ts", now)) - F.unix_micros("silent_since")
    current = silences.join(latest, ["quote_id", "batch_id"]).where(F.col("unsigned") & (length > days * DAY_MICROS))
    return current.select("quote_id", "silent_since", "opp_id", "last_code", "resumed_ts", F.floor(length / DAY_MICROS).alias("silent_days"))


def stalled_quotes_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Watch the milestone stream and report every time an unsigned quote went silent for more than 14 days."""
    apply_runtime_settings(spark)
    out = job_output(spark, "stalled_quotes_run", base_dir, out_dir)
    watch_quotes(spark, f"{base_dir.rstrip('/')}/milestones.parquet", out)
    return read_stalled_quotes(spark, out)
