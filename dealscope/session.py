"""Spark session settings the jobs rely on.

All day arithmetic is defined in UTC, so every job pins the session time
zone.  Adaptive query execution stays on so that Spark picks broadcast joins
from measured sizes, coalesces small shuffles and splits skewed join
partitions at run time.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Runtime SQL settings every job needs; all of them can be changed on a live session.
RUNTIME_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(
    master: str | None = None,
    app_name: str = "dealscope",
    shuffle_partitions: int | None = None,
    extra: dict[str, str] | None = None,
) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    ``master`` is left to the cluster launcher when ``None``.  The web UI is
    off: batch jobs here are observed through ``explain()`` and event logs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    builder = builder.config("spark.ui.enabled", "false")
    builder = builder.config("spark.ui.showConsoleProgress", "false")
    builder = builder.config("spark.sql.execution.arrow.pyspark.enabled", "true")
    # Checkpointed intermediates are removed once nothing references them.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in {**RUNTIME_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_runtime_settings(spark)
    return spark


def apply_runtime_settings(spark: SparkSession) -> SparkSession:
    """Pin UTC and adaptive execution on an existing session."""
    for key, value in RUNTIME_SETTINGS.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Job outputs that have no explicit path and lineage cuts go there, so
    they live on storage every executor can reach.  When the setting is
    missing, a local-mode session (one machine, e.g. a test run) gets a
    fresh temporary folder; on a cluster a machine-local folder would break,
    so the call fails instead.
    """
    try:
        sc = spark.sparkContext
    except Exception:  # Spark Connect sessions have no SparkContext; only the setting counts there
        root = spark.conf.get("spark.checkpoint.dir", None)
        if not root:
            raise RuntimeError("spark.checkpoint.dir is not set on this session") from None
        return root
    root = sc.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            sc.setCheckpointDir(root)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; give the session a shared folder "
                "(SparkContext.setCheckpointDir) or pass an explicit output path"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealscope-"))
        root = sc.getCheckpointDir()
    return root


def output_dir(spark: SparkSession, job: str, out_dir: str | None = None) -> str:
    """Where a job writes when the caller gives no path.

    The default is stable per job name so that reruns replace earlier
    output instead of piling up next to it.
    """
    if out_dir:
        return out_dir
    # Not the session's own checkpoint folder, whose name changes at every start.
    root = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark)
    return f"{root.rstrip('/')}/dealscope-output/{job}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark can read."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).exists(place)
