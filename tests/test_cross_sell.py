"""Cross-selling against hand-worked rows and a plain count of all product sets.  All rows are made up."""

from __future__ import annotations

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from dealscope.jobs.reports import cross_sell_run
from dealscope.plans.cross_sell import cross_sell, product_rules

LINES = "quote_id long, customer_id string, product_code string"


def _suggested(lines):
    return {(r.customer_id, r.product_code): (r.confidence, r.lift) for r in cross_sell(lines, product_rules(lines)).collect()}


def test_a_customer_of_one_product_gets_the_other(spark):
    baskets = ["AB", "AB", "AB", "A", "B", "B", "C", "D", "E", "F"]
    rows = [(i, None, p) for i, products in enumerate(baskets) for p in products]
    rows += [(None, "c1", "A"), (3, "c1", "A"), (None, "c2", "A"), (None, "c2", "B"), (None, "c3", "a"), (None, "c3", None)]
    assert _suggested(spark.createDataFrame(rows, LINES)) == {("c1", "B"): (0.75, 1.5)}


def test_rules_of_any_size_match_a_plain_count(spark):
    rng = random.Random(5)
    baskets = [set(rng.choices("ABCDEFGHIJ", weights=range(1, 11), k=rng.randint(1, 7))) for _ in range(150)]
    lines = [(i, f"c{i % 40}", p) for i, products in enumerate(baskets) for p in products]
    owned = {f"c{k}": set().union(*baskets[k::40]) if k < 5 else baskets[k] for k in range(40)}
    lines = [(q, None, p) for q, _, p in lines] + [(None, c, p) for c, products in owned.items() for p in products]
    counts = Counter(frozenset(s) for b in baskets for n in range(1, len(b) + 1) for s in combinations(sorted(b), n))
    expected = {}
    for both, n in counts.items():
        for y in both if len(both) > 1 and n * 100 >= 2 * len(baskets) else ():
            share = Fraction(n, counts[both - {y}])
            for customer, products in owned.items():
                if share >= Fraction(3, 10) and both - {y} <= products and y not in products:
                    expected[customer, y] = max(expected.get((customer, y), 0), share)
    found = _suggested(spark.createDataFrame(lines + lines[:50], LINES))
    assert found.keys() == expected.keys() and max(map(len, counts)) > 4
    for (customer, y), share in expected.items():
        assert found[customer, y] == pytest.approx((float(share), float(share * len(baskets) / counts[frozenset(y)])))


def test_no_lines_no_suggestions(spark):
    assert _suggested(spark.createDataFrame([], LINES)) == {}


def test_rules_are_written(spark, sf0001, out_dir):
    suggested = cross_sell_run(spark, sf0001, out_dir)
    rules = spark.read.parquet(f"{out_dir}/rules")
    assert suggested.columns == ["customer_id", "product_code", "confidence", "lift"]
    assert rules.where("confidence < 0.3 OR support < 0.02").isEmpty()
