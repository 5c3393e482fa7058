"""Writing job outputs.

Tables are Parquet folders written by executors in parallel.  Dated outputs
are partitioned by their date column and written with dynamic partition
overwrite, so a rerun replaces exactly the dates it produces and nothing
else; an interrupted write leaves no partial partition behind because the
file committer only publishes completed jobs.  Single-file reports are the
one place data is funnelled through one task, and are meant for
report-sized results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    """Replace the Parquet table at ``path`` (only the touched partitions when partitioned)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    writer.parquet(path)


def write_dated(df: DataFrame, path: str, date_col: str) -> None:
    """One output partition per date; rerunning a date replaces just that date.

    The rows are rebalanced on the date first, so each date is written by a
    few tasks of about the advisory partition size (adaptive execution
    splits a large date and merges small ones) instead of every task
    writing a small file for every date it happens to hold.
    """
    write_table(df.hint("rebalance", date_col), path, partition_by=[date_col])


# Quotes inside a value are doubled, so backslashes, separators and line breaks are kept; so are outer spaces.
EXACT_CSV = {"escape": '"', "lineSep": "\n", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}
# A file whose values may hold line breaks is read by one task.
CSV_FILE_ROWS = 1_000_000


def write_csv(df: DataFrame, path: str, sep: str = ",", header: bool = True, date_format: str | None = None) -> None:
    """A folder of delimited text parts that ``readers.read_csv`` reads back unchanged.

    Null is an empty field; empty text comes back as null.  ``date_format`` renders date
    columns (e.g. ``MM/dd/yyyy``).
    """
    writer = df.write.mode("overwrite").options(**EXACT_CSV, header=header, sep=sep, emptyValue="", maxRecordsPerFile=CSV_FILE_ROWS)
    if date_format:
        writer = writer.option("dateFormat", date_format)
    writer.csv(path)


def write_report(df: DataFrame, path: str, sep: str = ",", date_format: str | None = None) -> None:
    """One CSV file with a single header row, for business users.

    Everything goes through one task; use it for report-sized results.
    ``date_format`` renders date columns (e.g. ``MM/dd/yyyy``) at the sink
    only; the data keeps typed dates.
    """
    writer = df.coalesce(1).write.mode("overwrite").option("header", True).option("sep", sep)
    if date_format:
        writer = writer.option("dateFormat", date_format)
    writer.csv(path)


def write_text(df: DataFrame, path: str, column: str = "line") -> None:
    """One text line per row."""
    df.select(column).write.mode("overwrite").text(path)


def write_json_lines(df: DataFrame, path: str, column: str = "doc") -> None:
    """Pre-rendered JSON documents, one per line."""
    write_text(df, path, column)
