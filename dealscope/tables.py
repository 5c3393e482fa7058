"""Loading the exported tables from a folder of Parquet files.

Each table is one Parquet file or folder named ``<table>.parquet`` under a
base folder.  Reads are lazy: Catalyst prunes columns and pushes filters
into the scan, so loaders never select columns themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# The exports this package reads, by table name.
TABLES = (
    "milestones",
    "stage_history",
    "opportunities",
    "contract_log",
    "team_forms",
    "support_requests",
    "price_lines",
    "people",
    "lead_history",
    "activities",
    "campaigns",
    "landing_lines",
    "users",
    "rated_items",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one exported table from ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


class Tables:
    """Lazy accessor: ``Tables(spark, base_dir).milestones`` reads on first use."""

    def __init__(self, spark: SparkSession, base_dir: str):
        self.spark = spark
        self.base_dir = base_dir
        self._cache: dict[str, DataFrame] = {}

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base_dir, name)
        return self._cache[name]
