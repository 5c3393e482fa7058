"""Price-consistency statistics and quote baskets over priced product lines.

A line's total is its recurring plus one-time charge (NULL when either is
NULL).  All statistics are single ``groupBy`` aggregations; the "first"
total of a group is an arg-min over an explicit order, not whatever row
happens to come first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealscope.functions.text import clean_code

MONEY = "decimal(18,2)"
PRICE_GROUP = ["country", "level4", "account_group"]
SITE_GROUP = ["quote_id", "site_id", "product_code", "address_id", "country"]


def line_total(price_lines: DataFrame) -> DataFrame:
    """Price lines with ``total`` = recurring + one-time."""
    return price_lines.withColumn("total", (F.col("recurring") + F.col("one_time")).cast(MONEY))


def price_stats(price_lines: DataFrame) -> DataFrame:
    """Per (country, offer, account group): rows, distinct quotes, min / avg / max / first total.

    The first total is that of the first row by quote id, site id, then
    total with NULLs last.
    """
    rows = line_total(price_lines)
    first = F.min(F.struct("quote_id", "site_id", F.col("total").isNull().alias("_null"), "total"))
    return rows.groupBy(*PRICE_GROUP).agg(
        F.count(F.lit(1)).alias("site_count"),
        F.count_distinct("quote_id").alias("quote_count"),
        F.min("total").cast(MONEY).alias("min_total"),
        # The exact decimal sum over the count, in double: a decimal average would round at scale 6.
        (F.sum("total").cast("double") / F.count("total")).alias("avg_total"),
        F.max("total").cast(MONEY).alias("max_total"),
        first.getField("total").cast(MONEY).alias("first_total"),
    )


def price_consistency(summary: DataFrame) -> DataFrame:
    """The summary with ``uniform``: min equals max; NULL when the group has no totals."""
    uniform = F.when(F.col("min_total").isNull() & F.col("max_total").isNull(), F.lit(None).cast("boolean")).otherwise(
        F.col("min_total") == F.col("max_total")
    )
    return summary.withColumn("uniform", uniform)


def price_lookup(summary: DataFrame, offer: str = "Offer 07") -> DataFrame:
    """Summary rows of one offer, sorted by offer, then country (NULLs first), then account group."""
    return summary.where(F.col("level4") == offer).orderBy(
        F.col("level4").asc_nulls_first(), F.col("country").asc_nulls_first(), F.col("account_group").asc_nulls_first()
    )


def product_price_spread(price_lines: DataFrame, threshold: float = 3) -> DataFrame:
    """Products whose recurring and one-time charges both range by more than ``threshold``."""
    agg = price_lines.groupBy("product_code").agg(
        F.sum("recurring").cast(MONEY).alias("recurring_sum"),
        F.min("recurring").cast(MONEY).alias("recurring_min"),
        F.max("recurring").cast(MONEY).alias("recurring_max"),
        F.sum("one_time").cast(MONEY).alias("one_time_sum"),
        F.min("one_time").cast(MONEY).alias("one_time_min"),
        F.max("one_time").cast(MONEY).alias("one_time_max"),
    )
    limit = F.lit(threshold).cast("decimal(18,2)")
    return agg.where(
        ((F.col("recurring_max") - F.col("recurring_min")) > limit)
        & ((F.col("one_time_max") - F.col("one_time_min")) > limit)
    )


def quote_version_bounds(milestones: DataFrame) -> DataFrame:
    """Time and code of the first and last milestone of each quote version (ties by code, NULL first)."""
    rows = milestones.where(
        F.col("quote_id").isNotNull() & F.col("quote_version").isNotNull() & F.col("milestone_ts").isNotNull()
    ).withColumn("code", clean_code("milestone_id"))
    pair = F.struct("milestone_ts", "code")
    agg = rows.groupBy("quote_id", "quote_version").agg(F.min(pair).alias("f"), F.max(pair).alias("l"))
    return agg.select(
        "quote_id",
        "quote_version",
        F.col("f.milestone_ts").alias("first_ts"),
        F.col("f.code").alias("first_code"),
        F.col("l.milestone_ts").alias("last_ts"),
        F.col("l.code").alias("last_code"),
    )


def quote_basket(price_lines: DataFrame, milestones: DataFrame) -> DataFrame:
    """Per quote version: sorted products and countries, site count and charges, with milestone bounds."""
    rows = price_lines.where(F.col("quote_id").isNotNull() & F.col("quote_version").isNotNull())
    basket = rows.groupBy("quote_id", "quote_version").agg(
        F.array_sort(F.collect_set("product_code")).alias("products"),
        F.array_sort(F.collect_set("country")).alias("countries"),
        F.count_distinct("site_id").alias("site_count"),
        F.sum("recurring").cast(MONEY).alias("recurring"),
        F.sum("one_time").cast(MONEY).alias("one_time"),
    )
    return basket.join(quote_version_bounds(milestones), ["quote_id", "quote_version"])


def site_price_totals(price_lines: DataFrame) -> DataFrame:
    """Summed total per (quote, site, product, address, country): the training table of price models."""
    return line_total(price_lines).groupBy(*SITE_GROUP).agg(F.sum("total").cast(MONEY).alias("total"))


def category_index(price_lines: DataFrame, columns: tuple[str, ...] = ("country", "level4")) -> DataFrame:
    """Frequency rank of each category value: 0 for the most frequent, ties by value.

    This is the order a frequency-descending ``StringIndexer`` assigns, kept
    as a table.  The ranking window runs over the aggregated counts, one
    partition per column, whose size is the number of distinct values.
    """
    stacked = None
    for c in columns:
        part = price_lines.where(F.col(c).isNotNull()).select(F.lit(c).alias("column"), F.col(c).cast("string").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    counts = stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("n"))
    rank = F.row_number().over(Window.partitionBy("column").orderBy(F.col("n").desc(), F.col("value").asc()))
    return counts.select("column", "value", (rank - 1).cast("int").alias("idx"), "n")
