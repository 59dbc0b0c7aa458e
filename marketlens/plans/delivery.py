"""Late-delivery prediction with Spark ML.

Labels come from clean orders with both a delivery and an estimated date.
Features per order: customer state (indexed by frequency), total freight,
total weight, approval delay in days and purchase weekday.  Classes are
balanced and split with per-order MD5 draws rather than seeded random
sampling, so the kept rows and the split do not depend on partition layout.
The forest itself is trained by Spark ML across the cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StringIndexer, StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.columns import unit_hash
from marketlens.plans.cleaning import CleanTables, clean_tables
from marketlens.session import written

FEATURES = ("customer_state_index", "total_freight", "total_weight_g", "approval_delay_days", "purchase_day_of_week")
SEED = 42
TRAIN_FRACTION = 0.8


@dataclass(frozen=True)
class ForestParams:
    trees: int = 150
    depth: int = 10
    seed: int = SEED


def labelled_orders(orders: DataFrame) -> DataFrame:
    """Orders with a delivery and an estimate, and ``is_late`` = 1 when delivered strictly after it, any status."""
    late = F.col("order_delivered_customer_date") > F.col("order_estimated_delivery_date")
    return orders.withColumn("is_late", late.cast("int")).filter(F.col("is_late").isNotNull())


def late_label(orders: DataFrame) -> DataFrame:
    return labelled_orders(orders).select("order_id", "is_late")


def order_totals(items: DataFrame, products: DataFrame) -> DataFrame:
    """Freight and product weight summed per order, nulls and unknown products skipped."""
    weights = products.select("product_id", "product_weight_g")
    return (
        items.select("order_id", "product_id", "freight_value")
        .join(weights, "product_id", "left")
        .groupBy("order_id")
        .agg(F.sum("freight_value").alias("total_freight"), F.sum("product_weight_g").alias("total_weight_g"))
    )


def order_features(orders: DataFrame, clean: CleanTables, *also: str) -> DataFrame:
    """Feature columns for the given clean orders (one row each), and the columns named ``also``."""
    states = clean.customers.select("customer_id", "customer_state")
    return (
        orders.join(states, "customer_id", "left")
        .join(order_totals(clean.items, clean.products), "order_id", "left")
        .select(
            "order_id",
            "customer_state",
            F.coalesce("total_freight", F.lit(0).cast("decimal(20,2)")).alias("total_freight"),
            F.coalesce("total_weight_g", F.lit(0).cast("long")).alias("total_weight_g"),
            F.coalesce(
                F.datediff(F.to_date("order_approved_at"), F.to_date("order_purchase_timestamp")), F.lit(0)
            ).cast("int").alias("approval_delay_days"),
            F.dayofweek("order_purchase_timestamp").cast("int").alias("purchase_day_of_week"),
            *also,
        )
    )


def delivery_features(clean: CleanTables) -> DataFrame:
    return order_features(labelled_orders(clean.orders), clean, "is_late")


def fit_state_indexer(features: DataFrame) -> StringIndexerModel:
    """States numbered by frequency (ties alphabetical); null and unseen states take one extra index."""
    return StringIndexer(
        inputCol="customer_state",
        outputCol="customer_state_index",
        stringOrderType="frequencyDesc",
        handleInvalid="keep",
    ).fit(features)


def state_index(features: DataFrame, indexer: StringIndexerModel) -> DataFrame:
    counts = features.groupBy("customer_state").agg(F.count(F.lit(1)).alias("rows"))
    return indexer.transform(counts).select(
        "customer_state", F.col("customer_state_index").alias("state_index"), "rows"
    )


def class_balance(features: DataFrame) -> DataFrame:
    """Rows per class and the fraction of each kept for balanced training.

    Fails at run time when the input holds fewer than two classes.
    """
    counts = features.groupBy("is_late").agg(F.count(F.lit(1)).alias("rows"))
    summary = counts.agg(F.min("rows").alias("__min"), F.count(F.lit(1)).alias("__classes"))
    # ``summary`` is one row.
    return counts.crossJoin(F.broadcast(summary)).select(
        "is_late",
        "rows",
        F.when(F.col("__classes") != 2, F.raise_error(F.lit("class balance needs exactly two classes")))
        .otherwise(F.col("__min") / F.col("rows"))
        .cast("double")
        .alias("keep_fraction"),
    )


def balanced_split(features: DataFrame, seed: int = SEED, train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Keep the smaller class and an MD5-drawn share of the larger, then mark 80% as training."""
    fractions = class_balance(features).select("is_late", "keep_fraction")
    draw = unit_hash(F.concat(F.lit(f"sample:{seed}:"), F.col("order_id")))
    split = unit_hash(F.concat(F.lit(f"split:{seed}:"), F.col("order_id")))
    # ``fractions`` has one row per class: two rows.
    return (
        features.join(F.broadcast(fractions), "is_late")
        .filter(draw < F.col("keep_fraction"))
        .withColumn("in_train", split < F.lit(train_fraction))
        .drop("keep_fraction")
    )


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="features")


def _as_model_input(df: DataFrame) -> DataFrame:
    return df.withColumn("total_freight", F.col("total_freight").cast("double")).withColumn(
        "total_weight_g", F.col("total_weight_g").cast("double")
    )


@dataclass
class LateModel:
    indexer: StringIndexerModel
    forest: RandomForestClassificationModel
    split: DataFrame

    def score(self, features: DataFrame) -> DataFrame:
        """Add ``probability_late`` and ``prediction`` to feature rows."""
        vectors = _assembler().transform(self.indexer.transform(_as_model_input(features)))
        scored = self.forest.transform(vectors)
        return scored.withColumn("probability_late", vector_to_array("probability")[1])


def training_rows(split: DataFrame) -> DataFrame:
    """The training orders, an even share for each core and in a fixed order.

    The rows are small and take few files, but growing the trees takes far
    longer than moving them, and would keep only a few cores busy.
    """
    cores = split.sparkSession.sparkContext.defaultParallelism
    return split.filter("in_train").repartition(cores, "order_id").sortWithinPartitions("order_id")


def train_late_model(clean: CleanTables, params: ForestParams = ForestParams()) -> LateModel:
    """Fit the indexer on all labelled orders and the forest on balanced training orders.

    Features and split are written, as fitting passes over them many times.
    """
    features = written(delivery_features(clean), "features")
    indexer = fit_state_indexer(features)
    split = written(balanced_split(features), "split")
    train = _assembler().transform(indexer.transform(_as_model_input(training_rows(split))))
    forest = RandomForestClassifier(
        featuresCol="features",
        labelCol="is_late",
        numTrees=params.trees,
        maxDepth=params.depth,
        seed=params.seed,
        # Categorical state feature: one bin per label plus the extra index.
        maxBins=max(32, len(indexer.labelsArray[0]) + 1),
    ).fit(train.withColumn("is_late", F.col("is_late").cast("double")))
    return LateModel(indexer, forest, split)


def test_predictions(model: LateModel) -> DataFrame:
    held_out = model.split.filter(~F.col("in_train"))
    return model.score(held_out).select(
        "order_id",
        "is_late",
        "probability_late",
        F.when(F.col("probability_late") > 0.5, 1.0).otherwise(0.0).alias("prediction"),
    )


def area_under_roc(predictions: DataFrame) -> float:
    """Exact area under the ROC curve (no down-sampling; equal scores count half)."""
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol="probability_late", labelCol="label", metricName="areaUnderROC", numBins=0
    )
    return evaluator.evaluate(predictions.select("probability_late", F.col("is_late").cast("double").alias("label")))


def feature_importance(spark: SparkSession, model: LateModel) -> DataFrame:
    weights = model.forest.featureImportances.toArray().tolist()
    total = sum(weights) or 1.0
    rows = [(name, float(w) / total, i) for i, (name, w) in enumerate(zip(FEATURES, weights))]
    ranked = sorted(rows, key=lambda r: (-r[1], r[2]))
    out = [(name, w, rank + 1) for rank, (name, w, _) in enumerate(ranked)]
    return spark.createDataFrame(out, "feature string, importance double, rank int")


def late_rate_by_state(features: DataFrame) -> DataFrame:
    return features.groupBy("customer_state").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("is_late").cast("long").alias("late_orders"),
    ).withColumn("late_rate", F.col("late_orders") / F.col("orders"))


def open_orders(orders: DataFrame) -> DataFrame:
    """Orders not yet delivered, with an estimate, neither canceled nor unavailable (exact status)."""
    return orders.filter(
        F.col("order_delivered_customer_date").isNull()
        & F.col("order_estimated_delivery_date").isNotNull()
        & ~F.coalesce(F.col("order_status").isin("canceled", "unavailable"), F.lit(False))
    )


# ---- jobs ----------------------------------------------------------------------------

def late_label_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_label(clean_tables(spark, source_dir).orders)


def delivery_features_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return delivery_features(clean_tables(spark, source_dir))


def state_index_job(spark: SparkSession, source_dir: str) -> DataFrame:
    features = delivery_features(clean_tables(spark, source_dir))
    return state_index(features, fit_state_indexer(features))


def class_balance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return class_balance(delivery_features(clean_tables(spark, source_dir)))


def balanced_split_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return balanced_split(delivery_features(clean_tables(spark, source_dir))).select("order_id", "is_late", "in_train")


def late_delivery_model_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return test_predictions(train_late_model(clean_tables(spark, source_dir)))


def late_auc_job(spark: SparkSession, source_dir: str) -> DataFrame:
    predictions = test_predictions(train_late_model(clean_tables(spark, source_dir))).checkpoint(eager=True)
    auc = area_under_roc(predictions)
    return predictions.agg(F.count(F.lit(1)).alias("test_rows")).select(F.lit(auc).cast("double").alias("auc"), "test_rows")


def feature_importance_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return feature_importance(spark, train_late_model(clean_tables(spark, source_dir)))


def late_rate_by_state_job(spark: SparkSession, source_dir: str) -> DataFrame:
    return late_rate_by_state(delivery_features(clean_tables(spark, source_dir)))


def open_order_late_risk_job(spark: SparkSession, source_dir: str) -> DataFrame:
    clean = clean_tables(spark, source_dir)
    model = train_late_model(clean)
    pending = order_features(open_orders(clean.orders), clean)
    return model.score(pending).select("order_id", "probability_late")
