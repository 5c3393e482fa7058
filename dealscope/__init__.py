"""dealscope: sales-pipeline and marketing analytics on Spark DataFrames.

The package turns the exports of a quoting and contracting process (milestone
logs, stage history, contract logs, price lines, marketing activity) into
metric facts, weekly trends, a marketing funnel, price statistics, cohort
extracts and MLlib models.

Layout:

* ``functions``  - column expressions (time parsing, day arithmetic, calendar).
* ``operators``  - table operators that know nothing about sales (spans,
  latest row per key, neighbour lookups, non-null merges).
* ``sources``    - raw delimited feeds in, report files out.
* ``plans``      - the jobs, as functions from DataFrames to DataFrames.
* ``streaming``  - incremental status table maintained by Structured Streaming.
* ``jobs``       - entry points taking ``(spark, base_dir)`` that load the
  tables from a folder of Parquet files and run one plan.
"""

__version__ = "0.1.0"
