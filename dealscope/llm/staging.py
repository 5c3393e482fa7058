"""Intermediate tables in the shared folder that the session names.

A written table cuts lineage: when an executor is lost, later steps read the
files again instead of repeating everything before them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from dealscope.session import checkpoint_root


def staged(frame: DataFrame, name: str, codec: str = "snappy") -> DataFrame:
    """Write ``frame`` as Parquet under the checkpoint folder and read it back.

    The files stay, because the DataFrame returned to the caller may be read
    long after; clear the folder between runs with the cluster's own retention.
    """
    spark: SparkSession = frame.sparkSession
    path = f"{checkpoint_root(spark)}/dealscope-llm/{name}-{uuid.uuid4().hex}"
    frame.write.option("compression", codec).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)


def partitions(spark: SparkSession) -> int:
    """The session's shuffle width, for keyless repartitioning."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
