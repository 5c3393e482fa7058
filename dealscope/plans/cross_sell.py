"""Products that are quoted together, and what to suggest to customers from that."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SUPPORT = 0.02
CONFIDENCE = 0.3


def product_rules(price_lines: DataFrame, support: float = SUPPORT, confidence: float = CONFIDENCE) -> DataFrame:
    """Rules from a set of products to one more product that quotes with the set often hold too.

    A basket is the set of products of one quote; rows without a quote or product do not count.
    ``support`` is the least share of all baskets with set and product together, ``confidence``
    the least share among the baskets with the set.
    """
    baskets = price_lines.where("quote_id IS NOT NULL AND product_code IS NOT NULL").groupBy("quote_id").agg(F.collect_set("product_code").alias("items"))
    # The miner rounds support times baskets up, where a rounding error could cost a set that just reaches it.
    model = FPGrowth(minSupport=support * (1 - 1e-9), minConfidence=confidence).fit(baskets)
    rules = model.associationRules.where(F.col("support") >= support)
    return rules.select("antecedent", F.col("consequent")[0].alias("product_code"), "confidence", "lift", "support")


def cross_sell(price_lines: DataFrame, rules: DataFrame) -> DataFrame:
    """Per customer, the products it was never quoted to which a rule leads from those it was, with the best rule's figures."""
    owned = price_lines.where("customer_id IS NOT NULL AND product_code IS NOT NULL").select("customer_id", "product_code").distinct()
    # Customers with the same products get the same suggestions, so rules are matched once per set.
    sets = owned.groupBy("customer_id").agg(F.array_sort(F.collect_set("product_code")).alias("products"))
    needs = rules.select("antecedent", F.col("product_code").alias("suggested"), "confidence", "lift", F.explode("antecedent").alias("product"))
    held = sets.select("products").distinct().select("products", F.explode("products").alias("product"))
    met = held.join(needs, "product").groupBy("products", "antecedent", "suggested", "confidence", "lift").count()
    met = met.where((F.col("count") == F.size("antecedent")) & ~F.array_contains("products", F.col("suggested")))
    best = met.groupBy("products", F.col("suggested").alias("product_code")).agg(F.max("confidence").alias("confidence"), F.max("lift").alias("lift"))
    return sets.join(best, "products").select("customer_id", "product_code", "confidence", "lift")
