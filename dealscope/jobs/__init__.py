"""Entry points taking ``(spark, base_dir)``.

Each function reads the exported tables it needs from ``base_dir`` (one
``<table>.parquet`` per table), runs one plan and returns the result as a
DataFrame.  Jobs that also write outputs take an ``out_dir``; without one
they write under the session's ``spark.checkpoint.dir``, in a folder named
after the job and the input folder, so reruns replace their own output.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import SparkSession

from dealscope.session import apply_runtime_settings, output_dir
from dealscope.tables import Tables


def load(spark: SparkSession, base_dir: str) -> Tables:
    """Tables of ``base_dir`` on a session pinned to UTC with adaptive execution."""
    apply_runtime_settings(spark)
    return Tables(spark, base_dir)


def job_output(spark: SparkSession, job: str, base_dir: str, out_dir: str | None) -> str:
    """Output folder of a job: ``out_dir`` or a stable folder per job and input."""
    if out_dir:
        return out_dir
    place = base_dir.rstrip("/") if ":/" in base_dir else os.path.abspath(base_dir)
    return f"{output_dir(spark, job)}/{hashlib.sha1(place.encode()).hexdigest()[:12]}"
