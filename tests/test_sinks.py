"""Round trips through the sinks, in fresh temporary folders, on small rows made up for the test."""

from __future__ import annotations

import datetime as dt
import glob
import os

from dealscope.sources.sinks import write_csv, write_dated, write_report, write_text

SCHEMA = "id bigint, name string, day date"
ROWS = [(1, "a|b", dt.date(2017, 1, 1)), (2, None, dt.date(2017, 1, 8)), (3, "c", None)]


def test_pipe_csv_round_trip(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA)
    path = str(tmp_path / "csv")
    write_csv(df, path, sep="|")
    back = spark.read.schema(SCHEMA).option("header", True).option("sep", "|").csv(path)
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(ROWS, key=repr)


def test_report_is_one_file_with_one_header(spark, tmp_path):
    df = spark.createDataFrame(ROWS, SCHEMA).repartition(3)
    path = str(tmp_path / "report")
    write_report(df, path, date_format="MM/dd/yyyy")
    parts = glob.glob(os.path.join(path, "part-*"))
    assert len(parts) == 1
    lines = open(parts[0]).read().splitlines()
    assert lines[0] == "id,name,day" and len(lines) == 4
    assert any(line.endswith("01/08/2017") for line in lines)


def test_text_lines(spark, tmp_path):
    df = spark.createDataFrame([("x|y",), ("",)], "line string")
    path = str(tmp_path / "text")
    write_text(df, path)
    assert sorted(r.value for r in spark.read.text(path).collect()) == ["", "x|y"]


def test_dated_rerun_replaces_only_its_dates(spark, tmp_path):
    path = str(tmp_path / "dated")
    first = spark.createDataFrame([(1, dt.date(2017, 1, 1)), (2, dt.date(2017, 1, 8))], "v bigint, d date")
    write_dated(first, path, "d")
    again = spark.createDataFrame([(5, dt.date(2017, 1, 8)), (6, dt.date(2017, 1, 8))], "v bigint, d date")
    write_dated(again, path, "d")
    rows = sorted((r.v, r.d) for r in spark.read.schema("v bigint, d date").parquet(path).collect())
    assert rows == [(1, dt.date(2017, 1, 1)), (5, dt.date(2017, 1, 8)), (6, dt.date(2017, 1, 8))]
