"""Model training and feature jobs over price lines and opportunities."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.jobs import job_output, load
from dealscope.plans import models
from dealscope.session import path_exists
from dealscope.sources.readers import labeled_points
from dealscope.sources.sinks import write_report, write_table


def price_model_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train, evaluate, save and reload the boosted-tree price model; one row of held-out scores."""
    t = load(spark, base_dir)
    out = job_output(spark, "price_model_run", base_dir, out_dir)
    return models.price_model(spark, t.price_lines, f"{out}/model")


def price_line_predictions(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Actual and predicted total of every price line, by the model that ``price_model_run`` saved.

    Trains and saves the model first if there is none yet.
    """
    model_dir = f"{job_output(spark, 'price_model_run', base_dir, out_dir)}/model"
    if not path_exists(spark, f"{model_dir}/metadata/_SUCCESS"):
        price_model_run(spark, base_dir, out_dir)
    return models.price_line_predictions(load(spark, base_dir).price_lines, PipelineModel.load(model_dir))


def price_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Site totals in three price buckets of about equal size."""
    return models.price_buckets(load(spark, base_dir).price_lines)


def product_name_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashed term counts of product names."""
    return models.product_name_terms(load(spark, base_dir).price_lines)


def charge_linear_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Elastic-net regression of recurring charge on product family and one-time charge."""
    return models.charge_linear_regression(spark, load(spark, base_dir).price_lines)


def product_text_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Recurring charge predicted from product-name terms."""
    return models.product_text_regression(spark, load(spark, base_dir).price_lines)


def won_svm(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Linear SVM of winning a closed opportunity."""
    t = load(spark, base_dir)
    out = job_output(spark, "won_svm", base_dir, out_dir)
    return models.won_svm(spark, t.opportunities, f"{out}/model")


def won_svm_l1(spark: SparkSession, base_dir: str) -> DataFrame:
    """L1-regularised linear SVM of winning, trained by gradient descent."""
    return models.won_svm_l1(spark, load(spark, base_dir).opportunities)


def product_family_classifier(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression of product family."""
    t = load(spark, base_dir)
    out = job_output(spark, "product_family_classifier", base_dir, out_dir)
    return models.product_family_classifier(spark, t.price_lines, f"{out}/model")


def won_gbt_classifier(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree classifier of winning."""
    return models.won_gbt_classifier(spark, load(spark, base_dir).opportunities)


def charge_gbt_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Boosted-tree regression of recurring charge."""
    return models.charge_gbt_regression(spark, load(spark, base_dir).price_lines)


def price_bucket_forest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest classifier of price buckets."""
    return models.price_bucket_forest(spark, load(spark, base_dir).price_lines)


def price_forest_regression(spark: SparkSession, base_dir: str) -> DataFrame:
    """Random-forest regression of a line's total."""
    return models.price_forest_regression(spark, load(spark, base_dir).price_lines)


SIGNING_SCHEMA = "opp_id bigint, line string, label int, held_out boolean, probability double, predicted int"


def signing_prediction_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write opportunities' quoting activity as labelled text lines, learn from them which reach a signed contract, and score all.

    The lines lie in one folder per side of the split; the model learns from those read back.
    """
    out = job_output(spark, "signing_prediction_run", base_dir, out_dir)
    lines = models.signing_lines(load(spark, base_dir).milestones)
    write_table(lines.withColumn("held_out", models.in_test(["opp_id"], 0.3)), f"{out}/opportunities")
    rows = spark.read.parquet(f"{out}/opportunities")
    rows.select("held_out", "line").write.mode("overwrite").partitionBy("held_out").text(f"{out}/lines")
    if rows.where("not held_out").isEmpty():  # nothing to learn from
        return spark.createDataFrame([], SIGNING_SCHEMA)
    model = models.signing_model(labeled_points(spark.read.text(f"{out}/lines/held_out=false")))
    model.write().overwrite().save(f"{out}/model")
    points = labeled_points(rows, "line", keep=["opp_id", "line", "held_out"])
    write_table(models.signing_predictions(points, model), f"{out}/predictions")
    return spark.read.schema(SIGNING_SCHEMA).parquet(f"{out}/predictions")


def item_price_run(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Predict the price of every rated item; model and held-out errors are written beside the predictions.

    Without any priced item to learn from, prices stay null.
    """
    out = job_output(spark, "item_price_run", base_dir, out_dir)
    write_table(models.rated(load(spark, base_dir).rated_items), f"{out}/items")
    items = spark.read.parquet(f"{out}/items")
    if items.where("not held_out").isEmpty():
        return items.withColumn("predicted", F.lit(None).cast("double"))
    model = models.item_price_model(items)
    model.write().overwrite().save(f"{out}/model")
    write_table(models.item_price_predictions(items, model), f"{out}/predictions")
    predictions = spark.read.parquet(f"{out}/predictions")
    write_report(models.item_price_errors(predictions), f"{out}/errors")
    return predictions
