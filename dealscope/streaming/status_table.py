"""Current status per opportunity, maintained incrementally with Structured Streaming.

Stage-history saves are read as a stream of updates keyed by opportunity.
For every field the status table keeps the value of the latest update (by
modified time, then history id, NULL times first) in which that field was
non-NULL.  The per-key state is a streaming aggregation of
``max(struct(order, value))`` per field, held in the state store and
checkpointed with the query, so a restart resumes from the last committed
micro-batch.  Each micro-batch's updated keys are appended to the table
under their batch id, overwriting that batch's folder if the batch is
replayed; the merge is idempotent and order-free, so reading the table
folds all batches with the same ``max`` and replaying an update never
changes the result.

Once many batches have piled up, they are folded into one table beside them
(``<table>-folds``).  Readers then start from the latest fold and skip the
batches it covers.  Covered batches stay on disk until the storage's own
retention removes them.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.jobs import job_output
from dealscope.operators.merge import field_candidates, merge_candidates, resolve
from dealscope.session import apply_runtime_settings, path_exists

STATUS_FIELDS = ("history_id", "stage", "changed_ts", "modified_ts")
UPDATE_ORDER = ("modified_ts", "history_id")


def status_updates(updates: DataFrame) -> DataFrame:
    """Per-field candidates of stage-history updates (works on batch and streaming frames)."""
    rows = updates.where(F.col("opp_id").isNotNull())
    return field_candidates(rows, "opp_id", list(UPDATE_ORDER), list(STATUS_FIELDS))


# Batches that may pile up before they are folded.
FOLD_AFTER = 50


def _write_name() -> Column:
    """The part of their names that all files of one write share; a batch written again under its old id gets a new one."""
    return F.regexp_extract(F.col("_metadata.file_name"), r"^part-\d+-(.{36})", 1)


def _latest_fold(spark: SparkSession, path: str) -> tuple[int, list[str]]:
    """Number of the latest complete fold (0: none) and the writes it covers, one per batch."""
    covers = f"{path}-folds/covers"
    if not path_exists(spark, covers):
        return 0, []
    rows = spark.read.schema("fold int, written string").parquet(covers)
    last = rows.agg(F.max("fold")).first()[0]
    return (last, [r.written for r in rows.where(F.col("fold") == last).collect()]) if last else (0, [])


def _open_batches(spark: SparkSession, path: str, covered: list[str]) -> DataFrame:
    batches = spark.read.parquet(path)
    return batches.where(~_write_name().isin(covered)) if covered else batches


def _merged(spark: SparkSession, path: str, fold: int, covered: list[str]) -> DataFrame:
    rows = _open_batches(spark, path, covered).drop("batch_id")
    if fold:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{path}-folds/fold-{fold}"))
    return merge_candidates(rows, "opp_id", STATUS_FIELDS)


def read_status_table(spark: SparkSession, path: str) -> DataFrame:
    """The status table: the latest fold and all batches after it, merged into one row per opportunity."""
    return resolve(_merged(spark, path, *_latest_fold(spark, path)), "opp_id", STATUS_FIELDS)


def fold_batches(spark: SparkSession, path: str, after: int = FOLD_AFTER) -> bool:
    """Fold the table's batches into one if more than ``after`` have piled up since the last fold.

    The list of covered batches is written last, as a single file, and makes the fold valid.  A
    call that stops before leaves the table as it was, and the next one writes the same fold anew.
    Call it between runs of the stream, not beside one.
    """
    fold, covered = _latest_fold(spark, path)
    fresh = [r.written for r in _open_batches(spark, path, covered).select(_write_name().alias("written")).distinct().collect()]
    if len(fresh) <= after:
        return False
    _merged(spark, path, fold, covered).write.mode("overwrite").parquet(f"{path}-folds/fold-{fold + 1}")
    names = spark.createDataFrame([(fold + 1, name) for name in [*covered, *fresh]], "fold int, written string")
    names.coalesce(1).write.mode("append").parquet(f"{path}-folds/covers")
    return True


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


# The file source skips files much older than the newest one unless told otherwise.
ANY_AGE = "36500d"


def merge_rewritten_files(source: DataFrame, table_path: str, seen_path: str) -> None:
    """Merge files that were written again under their old name, which a file stream never reads twice.

    ``seen_path`` keeps one row per file and modification time.  Merging the same
    update again changes nothing, so an interrupted call can simply be repeated.
    """
    spark = source.sparkSession
    files = source.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_modification_time").alias("written")).distinct()
    try:
        seen = spark.read.parquet(seen_path)
    except AnalysisException:  # first run
        files.write.parquet(seen_path)
        return
    fresh = files.join(seen, ["path", "written"], "left_anti").persist()
    again = fresh.join(seen.select("path").distinct(), "path", "left_semi")
    if not again.isEmpty():
        rows = source.withColumn("path", F.col("_metadata.file_path")).join(again.select("path"), "path", "left_semi").drop("path")
        merged = merge_candidates(status_updates(rows), "opp_id", list(STATUS_FIELDS))
        merged.write.parquet(f"{table_path}/batch_id=again-{uuid.uuid4().hex}")
    fresh.write.mode("append").parquet(seen_path)
    fresh.unpersist()


def table_stream(spark: SparkSession, source_path: str, files_per_batch: int) -> tuple[DataFrame, DataFrame]:
    """An exported table as a batch frame and as a stream of its files."""
    batch_view = spark.read.parquet(source_path)
    reader = spark.readStream.schema(batch_view.schema).option("maxFilesPerTrigger", files_per_batch)
    reader = reader.option("maxFileAge", ANY_AGE)
    files = batch_view.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + source_path.rstrip("/").rsplit("/", 1)[-1]):
        # A table stored as one file: stream its folder, keeping only that file name.
        folder, name = source_path.rstrip("/").rsplit("/", 1)
        return batch_view, reader.option("pathGlobFilter", name).parquet(folder)
    return batch_view, reader.parquet(source_path)


def run_status_stream(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    files_per_batch: int = 1000,
) -> None:
    """Process every available stage-history update into the status table, then stop.

    Uses the available-now trigger: rerunning it later picks up only files
    that arrived since the last committed batch, and a large backlog is cut
    into micro-batches of ``files_per_batch`` files.  Per-key state lives in
    the RocksDB state store (unless the session names another provider), so
    the number of opportunities is bounded by executor disk, not memory.
    """
    provider = spark.conf.get("spark.sql.streaming.stateStore.providerClass", None)
    if not provider or provider.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB_PROVIDER)
    batch_view, stream = table_stream(spark, source_path, files_per_batch)
    state = merge_candidates(status_updates(stream), "opp_id", list(STATUS_FIELDS))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table_path}/batch_id={batch_id}")

    query = (
        state.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    merge_rewritten_files(batch_view, table_path, f"{checkpoint_path}-files")
    fold_batches(spark, table_path)


def opportunity_status_upsert(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Maintain the per-opportunity status table from the stage history stream; return the current table."""
    apply_runtime_settings(spark)
    out = job_output(spark, "opportunity_status_upsert", base_dir, out_dir)
    source = f"{base_dir.rstrip('/')}/stage_history.parquet"
    run_status_stream(spark, source, f"{out}/table", f"{out}/checkpoint")
    return read_status_table(spark, f"{out}/table").select("opp_id", *STATUS_FIELDS)
