"""Features and models over price lines and closed opportunities, with Spark MLlib.

Every model is trained on a seeded random split and scored on the held-out
rows; the scores come back as one small row of metrics.  Training sets are
written to the session's checkpoint folder for the iterative solvers; tree
ensembles checkpoint their state there every few iterations, so a lost
executor costs a few iterations, not the fit.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LinearSVC,
    LinearSVCModel,
    LogisticRegression,
    LogisticRegressionModel,
    RandomForestClassifier,
)
from pyspark.ml.evaluation import BinaryClassificationEvaluator, MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.ml.feature import (
    HashingTF,
    OneHotEncoder,
    QuantileDiscretizer,
    RFormula,
    RegexTokenizer,
    StandardScaler,
    StringIndexer,
    VectorAssembler,
    VectorIndexer,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, LinearRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealscope.operators.latest import earliest_per_key
from dealscope.plans.cycle_times import CONTRACT_SIGNED, milestone_code
from dealscope.plans.pricing import site_price_totals
from dealscope.session import checkpoint_root

SEED = 42
CLOSED_STAGES = ("5 Closed Won", "5 Closed Lost", "5 Closed Disqualified")
# Category value standing in for NULL, so a missing segment or region is a category of its own.
NULL_CATEGORY = "(none)"
# Hashed term slots of product names.
HASHED_SLOTS = 1000
# Resolution of the key-hash train/test split.
SPLIT_BUCKETS = 1_000_000

REGRESSION_SCHEMA = "n_train bigint, n_test bigint, rmse double, r2 double, baseline_rmse double"


def _ensure_checkpoints(spark: SparkSession) -> None:
    """Tree ensembles checkpoint their state; make sure the session has a checkpoint folder."""
    checkpoint_root(spark)


def in_test(keys: list[str], test_share: float, seed: int = SEED) -> Column:
    """Whether a row belongs to the held-out side: decided by a seeded hash of its key."""
    bucket = F.pmod(F.xxhash64(*keys, F.lit(seed)), F.lit(SPLIT_BUCKETS))
    return bucket < F.lit(int(test_share * SPLIT_BUCKETS))


def split(rows: DataFrame, test_share: float, keys: list[str], seed: int = SEED) -> tuple[DataFrame, DataFrame]:
    """Seeded train / test split decided by a hash of each row's key columns.

    Unlike ``randomSplit``, the side of a row does not depend on partition
    layout or row order, so recomputing the input (after a lost executor or
    a different adaptive plan) gives the same split and every row lands on
    exactly one side.  The key columns are dropped from both sides.
    """
    flagged = rows.withColumn("_test", in_test(keys, test_share, seed))
    train = flagged.where(~F.col("_test")).drop("_test", *keys)
    test = flagged.where(F.col("_test")).drop("_test", *keys)
    # Written partitions are sized by bytes (a cached set would keep the shuffle's width), and
    # solvers start one task for each at every iteration.
    checkpoint_root(rows.sparkSession)
    return train.hint("rebalance").checkpoint(), test


def regression_scores(scored: DataFrame, train: DataFrame, label: str = "label") -> dict:
    """Held-out RMSE and R2, and the RMSE of predicting the training mean."""
    mean = train.agg(F.avg(label)).first()[0]
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"),
        F.sqrt(F.avg((F.col(label) - F.col("prediction")) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col(label) - F.lit(mean)) ** 2)).alias("baseline"),
    ).first()
    r2 = RegressionEvaluator(labelCol=label, metricName="r2").evaluate(scored)
    return {"n_test": agg["n"], "rmse": agg["rmse"], "r2": r2, "baseline_rmse": agg["baseline"]}


def _regression_row(spark: SparkSession, n_train: int, s: dict) -> DataFrame:
    return spark.createDataFrame(
        [(n_train, s["n_test"], float(s["rmse"]), float(s["r2"]), float(s["baseline_rmse"]))], REGRESSION_SCHEMA
    )


def _max_bins(rows: DataFrame, columns: list[str]) -> int:
    """Bins enough for every category of ``columns`` (trees need maxBins >= categories)."""
    counts = rows.agg(*[F.count_distinct(c).alias(c) for c in columns]).first()
    return max(32, *[int(counts[c]) + 1 for c in columns])


def price_model(spark: SparkSession, price_lines: DataFrame, model_dir: str) -> DataFrame:
    """Boosted trees (50) of a line's total from country and offer; held-out scores; model saved and reloaded.

    Both features are categories, so training rows with the same (country,
    offer) are collapsed to their mean total weighted by their count before
    the iterative fit.  With squared loss and no subsampling every tree sees
    the same split gains and leaf means as on the raw rows, so the model is
    the same, but each boosting pass reads at most (countries x offers) rows
    instead of the whole table.  The saved pipeline is reloaded and must
    reproduce the held-out predictions exactly.
    """
    _ensure_checkpoints(spark)
    rows = price_lines.where(
        F.col("recurring").isNotNull() & F.col("country").isNotNull() & F.col("level4").isNotNull()
    ).select(
        "product_instance",
        "country",
        "level4",
        (F.col("recurring") + F.coalesce(F.col("one_time"), F.lit(0))).cast("double").alias("label"),
    )
    train, test = split(rows, 0.2, ["product_instance"])
    grouped = (
        train.groupBy("country", "level4")
        .agg(F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("weight"))
        .persist(StorageLevel.MEMORY_AND_DISK)
    )
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["country", "level4"], outputCols=["country_idx", "level4_idx"], handleInvalid="keep"),
            VectorAssembler(inputCols=["country_idx", "level4_idx"], outputCol="features"),
            GBTRegressor(
                maxIter=50,
                maxBins=_max_bins(grouped, ["country", "level4"]),
                weightCol="weight",
                seed=SEED,
                checkpointInterval=10,
            ),
        ]
    )
    model = pipeline.fit(grouped.hint("rebalance"))
    model.write().overwrite().save(model_dir)
    reloaded = PipelineModel.load(model_dir)
    first = model.transform(test).select("label", F.col("prediction").alias("p1"), "country", "level4")
    both = reloaded.transform(first).select("label", "p1", F.col("prediction").alias("p2"))
    train_stats = train.agg(F.count(F.lit(1)).alias("n"), F.avg("label").alias("mean")).first()
    mean = train_stats["mean"]
    agg = both.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum((F.col("label") - F.col("p1")) ** 2).alias("sse"),
        (F.var_pop("label") * F.count(F.lit(1))).alias("sst"),
        F.sqrt(F.avg((F.col("label") - F.lit(mean)) ** 2)).alias("baseline"),
        F.count_if(F.col("p1") != F.col("p2")).alias("changed"),
    ).first()
    if agg["changed"]:
        raise RuntimeError("reloaded price model does not reproduce the held-out predictions")
    grouped.unpersist()
    scores = {
        "n_test": agg["n"],
        "rmse": (agg["sse"] / agg["n"]) ** 0.5,
        "r2": 1.0 - agg["sse"] / agg["sst"] if agg["sst"] else 0.0,
        "baseline_rmse": agg["baseline"],
    }
    return _regression_row(spark, train_stats["n"], scores)


def price_line_predictions(price_lines: DataFrame, model: PipelineModel) -> DataFrame:
    """Each price line's actual total beside the price model's.

    Copies of a line count once.  Lines without an offer (``level4``) have no prediction, those
    without a recurring charge no total; a missing one-time charge counts as 0.
    """
    total = (F.col("recurring") + F.coalesce(F.col("one_time"), F.lit(0))).cast("decimal(18,2)")
    lines = price_lines.dropDuplicates(["product_instance"])
    lines = lines.select("product_instance", "quote_id", "site_id", "country", "level4", total.alias("total"))
    predicted = F.when(F.col("level4").isNotNull(), F.col("prediction"))
    rows = model.transform(lines).withColumn("predicted", predicted)
    return rows.select(*lines.columns, "predicted", (F.col("total").cast("double") - F.col("predicted")).alias("difference"))


def charge_linear_regression(spark: SparkSession, price_lines: DataFrame) -> DataFrame:
    """Elastic net (reg 0.3, mix 0.8, 10 iterations) of recurring charge on product family and one-time charge."""
    rows = price_lines.where(
        F.col("recurring").isNotNull() & F.col("one_time").isNotNull() & F.col("level1").isNotNull()
    ).select("level1", F.col("one_time").cast("double").alias("one_time"), F.col("recurring").cast("double").alias("label"))
    features = Pipeline(
        stages=[
            StringIndexer(inputCol="level1", outputCol="level1_idx"),
            OneHotEncoder(inputCols=["level1_idx"], outputCols=["level1_vec"]),
            VectorAssembler(inputCols=["level1_vec", "one_time"], outputCol="features"),
        ]
    ).fit(rows)
    data = features.transform(rows).select("features", "label").persist(StorageLevel.MEMORY_AND_DISK)
    model = LinearRegression(maxIter=10, regParam=0.3, elasticNetParam=0.8).fit(data.hint("rebalance"))
    summary = model.summary
    out = spark.createDataFrame(
        [
            (
                float(model.intercept),
                [float(c) for c in model.coefficients.toArray()],
                [float(v) for v in summary.objectiveHistory],
                float(summary.rootMeanSquaredError),
                float(summary.r2),
            )
        ],
        "intercept double, coefficients array<double>, objective_history array<double>, rmse double, r2 double",
    )
    data.unpersist()
    return out


def name_terms(rows: DataFrame, column: str, slots: int = HASHED_SLOTS) -> DataFrame:
    """Lower-cased white-space terms of a text column hashed into ``slots`` counts (MurmurHash3, seed 42)."""
    tokens = RegexTokenizer(inputCol=column, outputCol="_terms", pattern=r"\s+", gaps=True, toLowercase=True, minTokenLength=1)
    tf = HashingTF(inputCol="_terms", outputCol="terms", numFeatures=slots)
    return tf.transform(tokens.transform(rows)).drop("_terms")


def product_name_terms(price_lines: DataFrame) -> DataFrame:
    """Per distinct product name, the non-zero hashed term slots and their counts."""
    names = price_lines.where(F.col("product_name").isNotNull()).select("product_name").distinct()
    hashed = name_terms(names, "product_name").select("product_name", vector_to_array("terms").alias("v"))
    slots = F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(HASHED_SLOTS - 1)), lambda i: F.struct(i.alias("slot"), F.col("v")[i].alias("n"))),
        lambda s: s["n"] > 0,
    )
    return hashed.select("product_name", F.inline(slots)).select("product_name", F.col("slot").cast("int"), "n")


def product_text_regression(spark: SparkSession, price_lines: DataFrame) -> DataFrame:
    """Linear regression of recurring charge on hashed product-name terms; 80/20 held-out scores."""
    rows = price_lines.where(F.col("recurring").isNotNull() & F.col("product_name").isNotNull()).select(
        "product_instance", "product_name", F.col("recurring").cast("double").alias("label")
    )
    data = name_terms(rows, "product_name").withColumnRenamed("terms", "features")
    train, test = split(data, 0.2, ["product_instance"])
    n_train = train.count()
    model = LinearRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0).fit(train)
    scores = regression_scores(model.transform(test), train)
    return _regression_row(spark, n_train, scores)


LEAST_BOOKING = 0.01


def closed_opportunities(opportunities: DataFrame) -> DataFrame:
    """Closed opportunities with a booking: label 1 if won, log booking, segment and region (NULL a category).

    Credits and empty bookings (0 or less) count as the smallest amount of money.
    """
    rows = opportunities.where(F.col("stage").isin(*CLOSED_STAGES) & F.col("booking").isNotNull())
    return rows.select(
        "opp_id",
        F.when(F.col("stage") == "5 Closed Won", 1.0).otherwise(0.0).alias("label"),
        F.coalesce(F.log(F.greatest(F.col("booking").cast("double"), F.lit(LEAST_BOOKING))), F.lit(0.0)).alias("log_booking"),
        F.coalesce(F.col("segment"), F.lit(NULL_CATEGORY)).alias("segment"),
        F.coalesce(F.col("region"), F.lit(NULL_CATEGORY)).alias("region"),
    )


def _one_hot_features(rows: DataFrame, categories: list[str], numeric: list[str]) -> PipelineModel:
    idx = [f"{c}_idx" for c in categories]
    vec = [f"{c}_vec" for c in categories]
    return Pipeline(
        stages=[
            StringIndexer(inputCols=categories, outputCols=idx, handleInvalid="keep"),
            OneHotEncoder(inputCols=idx, outputCols=vec, handleInvalid="keep"),
            VectorAssembler(inputCols=[*numeric, *vec], outputCol="features"),
        ]
    ).fit(rows)


def won_svm(spark: SparkSession, opportunities: DataFrame, model_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, 100 iterations) of winning; 60/40 held-out AUC of raw scores; saved and reloaded."""
    rows = closed_opportunities(opportunities)
    train, test = split(rows, 0.4, ["opp_id"])
    n_train = train.count()
    features = _one_hot_features(train, ["segment", "region"], ["log_booking"])
    model = LinearSVC(maxIter=100).fit(features.transform(train))
    model.write().overwrite().save(model_dir)
    reloaded = LinearSVCModel.load(model_dir)
    scored = reloaded.transform(features.transform(test))
    auc = BinaryClassificationEvaluator(rawPredictionCol="rawPrediction", metricName="areaUnderROC").evaluate(scored)
    n_test = test.count()
    return spark.createDataFrame([(n_train, n_test, float(auc))], "n_train bigint, n_test bigint, auc double")


def won_svm_l1(spark: SparkSession, opportunities: DataFrame) -> DataFrame:
    """L1-regularised linear SVM (penalty 0.1, 200 SGD iterations); 60/40 held-out AUC of raw scores.

    ``LinearSVC`` has no L1 penalty, so the fit uses the RDD-based
    ``SVMWithSGD``; features are standardised first, and held-out scores
    are computed as a JVM-side dot product with the fitted weights.
    """
    from pyspark.mllib.classification import SVMWithSGD
    from pyspark.mllib.linalg import Vectors as MLlibVectors
    from pyspark.mllib.regression import LabeledPoint

    rows = closed_opportunities(opportunities)
    train, test = split(rows, 0.4, ["opp_id"])
    features = _one_hot_features(train, ["segment", "region"], ["log_booking"])
    scaler = StandardScaler(inputCol="features", outputCol="scaled", withMean=True, withStd=True).fit(
        features.transform(train)
    )

    def prepare(df: DataFrame) -> DataFrame:
        return scaler.transform(features.transform(df)).select("label", "scaled")

    n_train = train.count()
    points = prepare(train).rdd.map(lambda r: LabeledPoint(r["label"], MLlibVectors.fromML(r["scaled"])))
    points.persist(StorageLevel.MEMORY_AND_DISK)
    model = SVMWithSGD.train(points, iterations=200, step=1.0, regParam=0.1, regType="l1", intercept=True)
    weights = [float(w) for w in model.weights.toArray()]
    x = vector_to_array("scaled")
    margin = F.aggregate(
        F.zip_with(x, F.array(*[F.lit(w) for w in weights]), lambda a, b: a * b), F.lit(float(model.intercept)), lambda acc, v: acc + v
    )
    scored = prepare(test).select(F.col("label"), margin.alias("raw"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="raw", metricName="areaUnderROC").evaluate(scored)
    n_test = test.count()
    points.unpersist()
    return spark.createDataFrame([(n_train, n_test, float(auc))], "n_train bigint, n_test bigint, auc double")


def product_family_classifier(spark: SparkSession, price_lines: DataFrame, model_dir: str) -> DataFrame:
    """Multinomial logistic regression of product family from charges and country; 70/30 held-out accuracy."""
    rows = price_lines.where(
        F.col("recurring").isNotNull()
        & F.col("one_time").isNotNull()
        & F.col("country").isNotNull()
        & F.col("level1").isNotNull()
    ).select(
        "product_instance",
        "level1",
        "country",
        F.log1p(F.greatest(F.col("recurring").cast("double"), F.lit(0.0))).alias("log_recurring"),
        F.log1p(F.greatest(F.col("one_time").cast("double"), F.lit(0.0))).alias("log_one_time"),
    )
    train, test = split(rows, 0.3, ["product_instance"])
    label = StringIndexer(inputCol="level1", outputCol="label").fit(rows)
    features = _one_hot_features(train, ["country"], ["log_recurring", "log_one_time"])

    def prepare(df: DataFrame) -> DataFrame:
        return features.transform(label.transform(df))

    n_train = train.count()
    model = LogisticRegression(family="multinomial", maxIter=100).fit(prepare(train))
    model.write().overwrite().save(model_dir)
    scored = LogisticRegressionModel.load(model_dir).transform(prepare(test))
    accuracy = MulticlassClassificationEvaluator(metricName="accuracy").evaluate(scored)
    majority = _majority_share(train, test, "level1")
    n_test = test.count()
    return spark.createDataFrame(
        [(n_train, n_test, float(accuracy), float(majority))], "n_train bigint, n_test bigint, accuracy double, majority double"
    )


def _majority_share(train: DataFrame, test: DataFrame, column: str) -> float:
    """Held-out share of the most frequent training class (ties by value)."""
    top = train.groupBy(column).count().orderBy(F.col("count").desc(), F.col(column).asc()).first()[column]
    share = test.agg(F.avg(F.when(F.col(column) == top, 1.0).otherwise(0.0))).first()[0]
    return float(share or 0.0)


def won_gbt_classifier(spark: SparkSession, opportunities: DataFrame) -> DataFrame:
    """Boosted trees (50, depth at most 6) of winning; probability = sigmoid of the weighted tree sum; 70/30 held-out."""
    _ensure_checkpoints(spark)
    rows = closed_opportunities(opportunities)
    train, test = split(rows, 0.3, ["opp_id"])
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCols=["segment", "region"], outputCols=["segment_idx", "region_idx"], handleInvalid="keep"),
            VectorAssembler(inputCols=["log_booking", "segment_idx", "region_idx"], outputCol="features"),
            # Shallow, subsampled trees: closed opportunities are few per segment and region,
            # and depth-6 trees overfit them.
            GBTClassifier(
                maxIter=50,
                maxDepth=2,
                stepSize=0.05,
                subsamplingRate=0.8,
                minInstancesPerNode=10,
                seed=SEED,
                checkpointInterval=10,
            ),
        ]
    )
    n_train = train.count()
    model = pipeline.fit(train)
    margin = vector_to_array("rawPrediction")[1]
    scored = model.transform(test).select("label", (1.0 / (1.0 + F.exp(-margin))).alias("probability_won"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability_won", metricName="areaUnderROC").evaluate(scored)
    accuracy = scored.agg(
        F.avg(F.when((F.col("probability_won") > 0.5).cast("double") == F.col("label"), 1.0).otherwise(0.0))
    ).first()[0]
    n_test = test.count()
    return spark.createDataFrame(
        [(n_train, n_test, float(auc), float(accuracy))], "n_train bigint, n_test bigint, auc double, accuracy double"
    )


def charge_gbt_regression(spark: SparkSession, price_lines: DataFrame) -> DataFrame:
    """Boosted trees (10) of recurring charge; vector slots with at most 4 values are categorical; 70/30."""
    _ensure_checkpoints(spark)
    rows = price_lines.where(
        F.col("recurring").isNotNull()
        & F.col("one_time").isNotNull()
        & F.col("level1").isNotNull()
        & F.col("level2").isNotNull()
        & F.col("country").isNotNull()
    ).select(
        "product_instance",
        "level1",
        "level2",
        "country",
        F.col("one_time").cast("double").alias("one_time"),
        F.col("recurring").cast("double").alias("label"),
    )
    train, test = split(rows, 0.3, ["product_instance"])
    indexer = StringIndexer(
        inputCols=["level1", "level2", "country"], outputCols=["l1", "l2", "c"], handleInvalid="keep"
    ).fit(train)

    def prepare(df: DataFrame) -> DataFrame:
        # Arithmetic drops the indexer's nominal metadata, so the vector indexer alone decides what is categorical.
        idx = indexer.transform(df)
        return idx.select("label", *[(F.col(c) + 0.0).alias(c) for c in ("l1", "l2", "c")], "one_time")

    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=["l1", "l2", "c", "one_time"], outputCol="raw_features"),
            VectorIndexer(inputCol="raw_features", outputCol="features", maxCategories=4, handleInvalid="keep"),
            GBTRegressor(maxIter=10, seed=SEED, checkpointInterval=10),
        ]
    )
    n_train = train.count()
    model = pipeline.fit(prepare(train))
    scores = regression_scores(model.transform(prepare(test)), train)
    return _regression_row(spark, n_train, scores)


BUCKET_COLUMNS = ["quote_id", "site_id", "product_code", "address_id", "country"]


def price_buckets(price_lines: DataFrame, buckets: int = 3, relative_error: float = 1e-4) -> DataFrame:
    """Site totals split into ``buckets`` buckets of about equal size at approximate quantiles."""
    totals = site_price_totals(price_lines).where(F.col("total").isNotNull())
    disc = QuantileDiscretizer(
        numBuckets=buckets, inputCol="total_value", outputCol="bucket_value", relativeError=relative_error
    )
    data = totals.withColumn("total_value", F.col("total").cast("double"))
    bucketed = disc.fit(data).transform(data)
    return bucketed.select(*BUCKET_COLUMNS, "total", F.col("bucket_value").cast("int").alias("bucket"))


def product_offer(price_lines: DataFrame) -> DataFrame:
    """Each product code's most frequent offer (level4), ties by value."""
    counts = price_lines.where(F.col("level4").isNotNull()).groupBy("product_code", "level4").agg(F.count(F.lit(1)).alias("n"))
    return earliest_per_key(counts, ["product_code"], [-F.col("n"), F.col("level4")], ["level4"])


def price_bucket_forest(spark: SparkSession, price_lines: DataFrame) -> DataFrame:
    """Random forest of a site total's price bucket from country and offer; 70/30 held-out accuracy."""
    buckets = price_buckets(price_lines)
    rows = buckets.join(product_offer(price_lines), "product_code", "left").select(
        *[F.col(c).alias(f"_key_{c}") for c in BUCKET_COLUMNS],
        F.col("bucket").cast("double").alias("bucket"),
        F.col("total").cast("double").alias("total"),
        F.coalesce(F.col("country"), F.lit(NULL_CATEGORY)).alias("country"),
        F.coalesce(F.col("level4"), F.lit(NULL_CATEGORY)).alias("level4"),
    )
    train, test = split(rows, 0.3, [f"_key_{c}" for c in BUCKET_COLUMNS])
    formula = RFormula(formula="total ~ country + level4", featuresCol="features", labelCol="formula_label", handleInvalid="keep")
    pipeline = Pipeline(stages=[formula, RandomForestClassifier(labelCol="bucket", numTrees=20, maxDepth=10, seed=SEED)])
    n_train = train.count()
    model = pipeline.fit(train)
    scored = model.transform(test)
    accuracy = MulticlassClassificationEvaluator(labelCol="bucket", metricName="accuracy").evaluate(scored)
    majority = _majority_share(train, test, "bucket")
    n_test = test.count()
    return spark.createDataFrame(
        [(n_train, n_test, float(accuracy), float(majority))], "n_train bigint, n_test bigint, accuracy double, majority double"
    )


def price_forest_regression(spark: SparkSession, price_lines: DataFrame) -> DataFrame:
    """Random forest of a line's total from country and offer (formula ``total ~ country + level4``); 70/30."""
    rows = price_lines.where(
        F.col("recurring").isNotNull() & F.col("one_time").isNotNull() & F.col("country").isNotNull() & F.col("level4").isNotNull()
    ).select("product_instance", "country", "level4", (F.col("recurring") + F.col("one_time")).cast("double").alias("total"))
    train, test = split(rows, 0.3, ["product_instance"])
    formula = RFormula(formula="total ~ country + level4", handleInvalid="keep")
    pipeline = Pipeline(stages=[formula, RandomForestRegressor(numTrees=20, maxDepth=10, seed=SEED)])
    n_train = train.count()
    model = pipeline.fit(train)
    scores = regression_scores(model.transform(test), train, label="total")
    return _regression_row(spark, n_train, scores)


def signing_lines(milestones: DataFrame) -> DataFrame:
    """Each opportunity's quoting activity as a text line ``label,quotes,versions,linked``.

    The label is 1 if the opportunity has a signed contract.  Rows are counted per quote version,
    then per quote, then per opportunity, so an opportunity with a large share of
    all rows is spread over its quotes first.
    """
    rows = milestones.where(F.col("opp_id").isNotNull())
    signed = F.coalesce(milestone_code() == CONTRACT_SIGNED, F.lit(False)).cast("int")
    linked = F.coalesce(F.col("quote_type") == "Linked Quote", F.lit(False)).cast("int")
    versions = rows.groupBy("opp_id", "quote_id", "quote_version").agg(F.max(signed).alias("signed"), F.max(linked).alias("linked"))
    quotes = versions.groupBy("opp_id", "quote_id").agg(F.count("*").alias("versions"), F.max("signed").alias("signed"), F.max("linked").alias("linked"))
    label = F.max("signed").alias("label")
    activity = quotes.groupBy("opp_id").agg(label, F.count("*").alias("quotes"), F.sum("versions").alias("versions"), F.sum("linked").alias("linked"))
    return activity.select("opp_id", F.concat_ws(",", "label", "quotes", "versions", "linked").alias("line"))


def _grouped_points(points: DataFrame) -> DataFrame:
    """Equal training points as one weighted row: the same trees, and each boosting pass reads far fewer rows."""
    return points.groupBy("label", "features").agg(F.count("*").cast("double").alias("weight"))


def signing_model(points: DataFrame) -> GBTClassificationModel:
    """Boosted trees (50) that tell from ``features`` whether ``label`` is 1."""
    _ensure_checkpoints(points.sparkSession)
    trees = GBTClassifier(maxIter=50, maxDepth=4, stepSize=0.1, weightCol="weight", seed=SEED, checkpointInterval=10)
    return trees.fit(_grouped_points(points).hint("rebalance"))


def signing_predictions(points: DataFrame, model: GBTClassificationModel) -> DataFrame:
    """Probability of a signed contract (sigmoid of the weighted tree sum) and the class it stands for."""
    margin = vector_to_array("rawPrediction")[1]
    rows = model.transform(points).withColumn("probability", 1.0 / (1.0 + F.exp(-margin)))
    return rows.select("opp_id", "line", F.col("label").cast("int"), "held_out", "probability", (F.col("probability") > 0.5).cast("int").alias("predicted"))


def rated(rated_items: DataFrame) -> DataFrame:
    """Items with a country and a rating, copies once; ``held_out`` is null for unpriced ones."""
    rows = rated_items.dropDuplicates(["item_id"]).where(F.col("country").isNotNull() & F.col("points").isNotNull())
    held_out = F.when(F.col("price").isNotNull(), in_test(["item_id"], 0.2))
    return rows.select("item_id", "country", "points", "price", held_out.alias("held_out"))


def item_price_model(items: DataFrame) -> PipelineModel:
    """Boosted trees (50) of an item's price from its rating and country, trained on the priced items not held out.

    Items of one country and rating are one training row, weighted by their number.  A country
    without a price gets the category kept for unseen values.
    """
    _ensure_checkpoints(items.sparkSession)
    priced = items.where(~F.col("held_out"))
    means = priced.groupBy("country", "points").agg(F.avg(F.col("price").cast("double")).alias("label"), F.count("*").cast("double").alias("weight"))
    means = means.hint("rebalance").checkpoint()
    bins = _max_bins(means, ["country"]) + 1
    stages = [
        StringIndexer(inputCol="country", outputCol="country_idx", handleInvalid="keep"),
        VectorAssembler(inputCols=["points", "country_idx"], outputCol="features"),
        GBTRegressor(maxIter=50, maxBins=bins, weightCol="weight", seed=SEED, checkpointInterval=10),
    ]
    return Pipeline(stages=stages).fit(means)


def item_price_predictions(items: DataFrame, model: PipelineModel) -> DataFrame:
    """Every item with its predicted price."""
    return model.transform(items).select(*items.columns, F.col("prediction").alias("predicted"))


def item_price_errors(predictions: DataFrame) -> DataFrame:
    """One row: priced items on each side, and the root mean square error on held-out ones, of the model and of the training mean."""
    price = F.col("price").cast("double")
    mean = predictions.where(~F.col("held_out")).agg(F.count("*").alias("n_train"), F.avg(price).alias("mean"))
    held = predictions.where("held_out").crossJoin(F.broadcast(mean))  # one row
    return held.groupBy("n_train").agg(
        F.count("*").alias("n_test"),
        F.sqrt(F.avg((F.col("predicted") - price) ** 2)).alias("rmse"),
        F.sqrt(F.avg((F.col("mean") - price) ** 2)).alias("baseline_rmse"),
    )
