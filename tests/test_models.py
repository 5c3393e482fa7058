"""Features and models: exact checks where the result is fixed, held-out quality where it is not."""

from __future__ import annotations

import math

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from dealscope.jobs import models
from dealscope.plans import models as model_plans
from dealscope.plans.pricing import site_price_totals


def murmur3_x86_32(data: bytes, seed: int = 42) -> int:
    """MurmurHash3 (x86, 32-bit), written out plainly for the test."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & 0xFFFFFFFF
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i : 4 * i + 4], "little")
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
        h = ((h << 13) | (h >> 19)) & 0xFFFFFFFF
        h = (h * 5 + 0xE6546B64) & 0xFFFFFFFF
    tail = data[4 * n :]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & 0xFFFFFFFF
        k = ((k << 15) | (k >> 17)) & 0xFFFFFFFF
        k = (k * c2) & 0xFFFFFFFF
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & 0xFFFFFFFF
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & 0xFFFFFFFF
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def test_product_name_terms_match_brute_force(spark, sf001):
    got = {(r.product_name, r.slot): r.n for r in models.product_name_terms(spark, sf001).collect()}
    names = {n for n in pq.read_table(f"{sf001}/price_lines.parquet", columns=["product_name"]).column(0).to_pylist() if n is not None}
    want = {}
    for name in names:
        for term in name.lower().split():
            slot = murmur3_x86_32(term.encode("utf-8")) % 1000
            want[(name, slot)] = want.get((name, slot), 0.0) + 1.0
    assert got == want


def test_price_buckets_split_in_thirds(spark, sf001):
    buckets = models.price_buckets(spark, sf001)
    totals = site_price_totals(spark.read.parquet(f"{sf001}/price_lines.parquet")).where("total IS NOT NULL")
    assert buckets.count() == totals.count()
    rows = [(float(r.total), r.bucket) for r in buckets.collect()]
    n = len(rows)
    s1 = min(t for t, b in rows if b >= 1)
    s2 = min(t for t, b in rows if b == 2)
    below1 = sum(1 for t, _ in rows if t < s1) / n
    below2 = sum(1 for t, _ in rows if t < s2) / n
    assert abs(below1 - 1 / 3) <= 0.01 and abs(below2 - 2 / 3) <= 0.01
    assert all((b == 0) == (t < s1) and (b == 2) == (t >= s2) for t, b in rows)


def test_category_index_order(spark, sf001, duck):
    got = {(r.column, r.value): (r.idx, r.n) for r in models_category(spark, sf001).collect()}
    counts = duck.execute("SELECT country, count(*) FROM price_lines WHERE country IS NOT NULL GROUP BY 1").fetchall()
    ordered = sorted(counts, key=lambda kv: (-kv[1], kv[0]))
    assert [got[("country", v)][0] for v, _ in ordered] == list(range(len(ordered)))


def models_category(spark, folder):
    from dealscope.jobs import analysis

    return analysis.price_category_index(spark, folder)


def _split_ok(row, rows_total, lo, hi):
    assert row.n_train + row.n_test == rows_total
    assert lo <= row.n_test / rows_total <= hi


def _count(spark, folder, table, where):
    return spark.read.parquet(f"{folder}/{table}.parquet").where(where).count()


def test_price_model_run(spark, sf001, out_dir):
    row = models.price_model_run(spark, sf001, out_dir=out_dir).collect()[0]
    _split_ok(row, _count(spark, sf001, "price_lines", "recurring IS NOT NULL AND country IS NOT NULL AND level4 IS NOT NULL"), 0.15, 0.25)
    assert row.rmse < 0.9 * row.baseline_rmse


def test_charge_linear_regression(spark, sf001):
    row = models.charge_linear_regression(spark, sf001).collect()[0]
    assert 0 <= row.r2 <= 1
    labels = [float(r.recurring) for r in spark.read.parquet(f"{sf001}/price_lines.parquet")
              .where("recurring IS NOT NULL AND one_time IS NOT NULL AND level1 IS NOT NULL").select("recurring").collect()]
    mean = sum(labels) / len(labels)
    std = math.sqrt(sum((x - mean) ** 2 for x in labels) / len(labels))
    assert row.rmse <= std
    assert 1 <= len(row.objective_history) <= 11 and row.objective_history[-1] <= row.objective_history[0]


def test_product_text_regression(spark, sf001):
    row = models.product_text_regression(spark, sf001).collect()[0]
    _split_ok(row, _count(spark, sf001, "price_lines", "recurring IS NOT NULL AND product_name IS NOT NULL"), 0.15, 0.25)
    assert row.rmse < 0.9 * row.baseline_rmse


CLOSED = "stage IN ('5 Closed Won', '5 Closed Lost', '5 Closed Disqualified') AND booking IS NOT NULL"


def test_won_svm(spark, sf001, out_dir):
    row = models.won_svm(spark, sf001, out_dir=out_dir).collect()[0]
    _split_ok(row, _count(spark, sf001, "opportunities", CLOSED), 0.35, 0.45)
    assert row.auc >= 0.6


def test_won_svm_l1(spark, sf001):
    row = models.won_svm_l1(spark, sf001).collect()[0]
    _split_ok(row, _count(spark, sf001, "opportunities", CLOSED), 0.35, 0.45)
    assert row.auc >= 0.55


def test_product_family_classifier(spark, sf001, out_dir):
    row = models.product_family_classifier(spark, sf001, out_dir=out_dir).collect()[0]
    where = "recurring IS NOT NULL AND one_time IS NOT NULL AND country IS NOT NULL AND level1 IS NOT NULL"
    _split_ok(row, _count(spark, sf001, "price_lines", where), 0.25, 0.35)
    assert row.accuracy >= row.majority + 0.1


def test_won_gbt_classifier(spark, sf001):
    row = models.won_gbt_classifier(spark, sf001).collect()[0]
    _split_ok(row, _count(spark, sf001, "opportunities", CLOSED), 0.25, 0.35)
    assert row.auc >= 0.6


def test_charge_gbt_regression(spark, sf001):
    row = models.charge_gbt_regression(spark, sf001).collect()[0]
    where = "recurring IS NOT NULL AND one_time IS NOT NULL AND level1 IS NOT NULL AND level2 IS NOT NULL AND country IS NOT NULL"
    _split_ok(row, _count(spark, sf001, "price_lines", where), 0.25, 0.35)
    assert row.rmse < 0.9 * row.baseline_rmse


def test_price_bucket_forest(spark, sf001):
    row = models.price_bucket_forest(spark, sf001).collect()[0]
    assert 0.25 <= row.n_test / (row.n_train + row.n_test) <= 0.35
    assert row.n_train + row.n_test == models.price_buckets(spark, sf001).count()
    assert row.accuracy > row.majority


def test_price_forest_regression(spark, sf001):
    row = models.price_forest_regression(spark, sf001).collect()[0]
    where = "recurring IS NOT NULL AND one_time IS NOT NULL AND country IS NOT NULL AND level4 IS NOT NULL"
    _split_ok(row, _count(spark, sf001, "price_lines", where), 0.25, 0.35)
    assert row.rmse < 0.9 * row.baseline_rmse


def test_majority_share_uses_training_class(spark):
    # Class labels made up for the test.
    train = spark.createDataFrame([("a",), ("a",), ("b",)], "c string")
    test = spark.createDataFrame([("b",), ("a",), ("b",), ("b",)], "c string")
    assert model_plans._majority_share(train, test, "c") == 0.25


def test_price_predictions_use_the_saved_model(spark, sf001, out_dir):
    scores = models.price_model_run(spark, sf001, out_dir=out_dir).first()
    rows = models.price_line_predictions(spark, sf001, out_dir=out_dir)
    lines = spark.read.parquet(f"{sf001}/price_lines.parquet")
    assert rows.count() == lines.select("product_instance").distinct().count()
    assert rows.where("(level4 IS NULL) <> (predicted IS NULL)").count() == 0
    assert rows.groupBy("country", "level4").agg(F.count_distinct("predicted").alias("n")).where("n > 1").count() == 0
    error, spread = rows.where("difference IS NOT NULL").agg(F.sqrt(F.avg(F.col("difference") ** 2)), F.stddev_pop("total")).first()
    assert error < 0.9 * spread
    assert error == pytest.approx(scores["rmse"], rel=0.25)
