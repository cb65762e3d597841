"""Pooled boosted-tree models: an up-move classifier and a return regressor.

One pair of models serves every security. Both are MLlib gradient-boosted
trees inside a ``PipelineModel`` with the feature assembler, so scoring is a
distributed ``transform`` and a saved model carries its ordered feature list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class TreeSettings:
    """Boosting settings shared by both models."""
    trees: int = 300
    depth: int = 6
    learning_rate: float = 0.05
    row_sampling: float = 0.8
    feature_sampling: float = 0.8
    seed: int = 42
    # Next-day returns are mostly noise, which small leaves learn by heart. Of
    # 100, 400 and 1200 rows, 1200 gave the least error on the last fifth of
    # the training rows (1.07, 1.03 and 1.00 times that of predicting no change).
    min_leaf_rows: int = 1200
    checkpoint_interval: int = 10


def _assembler(features: list[str]) -> VectorAssembler:
    return VectorAssembler(inputCols=list(features), outputCol="features", handleInvalid="error")


def fit_classifier(train: DataFrame, features: list[str],
                   settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit the classifier of ``target`` (log loss)."""
    gbt = GBTClassifier(labelCol="target", featuresCol="features", maxIter=settings.trees,
                        maxDepth=settings.depth, stepSize=settings.learning_rate,
                        subsamplingRate=settings.row_sampling,
                        featureSubsetStrategy=str(settings.feature_sampling),
                        seed=settings.seed, lossType="logistic",
                        minInstancesPerNode=settings.min_leaf_rows,
                        checkpointInterval=settings.checkpoint_interval)
    data = train.select(*features, F.col("target").cast("double").alias("target"))
    return Pipeline(stages=[_assembler(features), gbt]).fit(data)


def fit_regressor(train: DataFrame, features: list[str],
                  settings: TreeSettings = TreeSettings()) -> PipelineModel:
    """Fit the regressor of ``target_return`` (squared error)."""
    gbt = GBTRegressor(labelCol="target_return", featuresCol="features", maxIter=settings.trees,
                       maxDepth=settings.depth, stepSize=settings.learning_rate,
                       subsamplingRate=settings.row_sampling,
                       featureSubsetStrategy=str(settings.feature_sampling),
                       seed=settings.seed, lossType="squared",
                       minInstancesPerNode=settings.min_leaf_rows,
                       checkpointInterval=settings.checkpoint_interval)
    data = train.select(*features, "target_return")
    return Pipeline(stages=[_assembler(features), gbt]).fit(data)


def class_probability(classifier: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus prob_up, the class-1 probability."""
    out = classifier.transform(rows)
    return out.withColumn("prob_up", vector_to_array("probability")[1]).drop(
        "features", "rawPrediction", "probability", "prediction")


def predicted_return(regressor: PipelineModel, rows: DataFrame) -> DataFrame:
    """``rows`` plus raw_pred_return, the unbounded predicted return."""
    out = regressor.transform(rows)
    return out.withColumnRenamed("prediction", "raw_pred_return").drop("features")


def score(classifier: PipelineModel, regressor: PipelineModel, rows: DataFrame) -> DataFrame:
    """Both scores on every row (each row is scored on its own)."""
    return predicted_return(regressor, class_probability(classifier, rows))


def feature_importance(classifier: PipelineModel, rows: DataFrame, features: list[str], seed: int = 42) -> DataFrame:
    """How much accuracy is lost when one feature's values change places within each date.

    Values are dealt anew among all rows of a date by a hash of the code, so reruns
    agree. Rows and values are numbered within each date and joined by number: no
    date has more rows than there are securities. ``rows`` has one row per code and
    date with the features and ``target``, and is read twice, so it should be
    stored. Columns: feature, rank, importance, baseline_accuracy.
    """
    right = F.avg((F.when(F.col("prob_up") > 0.5, 1).otherwise(0) == F.col("target")).cast("double"))
    named = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
                                for f in features])).alias("x")
    group = Window.partitionBy("feature", "date")
    dealt = (rows.select("code", "date", named).select("code", "date", "x.*")
             .select("feature", "date", "value", F.row_number().over(
                 group.orderBy(F.xxhash64(F.lit(seed), "feature", "date", "code"), "code")).alias("place")))
    taken = (rows.select("*", F.explode(F.array(*map(F.lit, features))).alias("feature"))
             .withColumn("place", F.row_number().over(group.orderBy("code")))
             .join(dealt, ["feature", "date", "place"]))
    mixed = taken.select("feature", "target", *[
        F.when(F.col("feature") == f, F.col("value")).otherwise(F.col(f)).alias(f) for f in features])
    after = class_probability(classifier, mixed).groupBy("feature").agg(right.alias("after"))
    before = class_probability(classifier, rows.select("target", *features)).agg(right).first()[0]
    lost = after.select("feature", (F.lit(before) - F.col("after")).alias("importance"))
    order = Window.orderBy(F.desc("importance"), "feature")  # one row per feature
    return lost.select("feature", F.row_number().over(order).alias("rank"), "importance",
                       F.lit(before).alias("baseline_accuracy"))


def learning_curve(regressor: PipelineModel, train: DataFrame, test: DataFrame) -> list[tuple[int, float, float]]:
    """Root mean squared error on both tables of the model cut off after each tree.

    The first row, without trees, predicts the training rows' mean return.
    """
    assembler, trees = regressor.stages
    mean = train.agg(F.avg("target_return")).first()[0]

    def errors(rows: DataFrame) -> list[float]:
        constant = rows.agg(F.avg((F.col("target_return") - F.lit(mean)) ** 2)).first()[0]
        return [math.sqrt(x) for x in [constant, *trees.evaluateEachIteration(assembler.transform(rows), "squared")]]

    return [(n, *pair) for n, pair in enumerate(zip(errors(train), errors(test)))]


@dataclass
class ModelSet:
    classifier: PipelineModel
    regressor: PipelineModel
    features: list[str]


def save_models(spark: SparkSession, models: ModelSet, path: str) -> None:
    """Save both models and the ordered feature list below ``path``."""
    models.regressor.write().overwrite().save(f"{path}/regressor")
    save_classifier(spark, models.classifier, models.features, path)


def save_classifier(spark: SparkSession, classifier: PipelineModel, features: list[str], path: str) -> None:
    """Save a classifier and its ordered feature list below ``path``."""
    classifier.write().overwrite().save(f"{path}/classifier")
    schema = T.StructType([T.StructField("position", T.IntegerType()),
                           T.StructField("feature", T.StringType())])
    (spark.createDataFrame(list(enumerate(features)), schema).coalesce(1)
     .write.mode("overwrite").json(f"{path}/features"))


class MissingModelError(FileNotFoundError):
    """A saved model or its feature list is missing."""


def load_models(spark: SparkSession, path: str) -> ModelSet:
    """Load a saved model pair; fail when a model or the list is missing."""
    try:
        clf = PipelineModel.load(f"{path}/classifier")
        reg = PipelineModel.load(f"{path}/regressor")
        feats = [r["feature"] for r in spark.read.json(f"{path}/features")
                 .orderBy("position").collect()]
    except Exception as exc:
        raise MissingModelError(f"no complete model set at {path}: {exc}") from exc
    if not feats:
        raise MissingModelError(f"empty feature list at {path}")
    return ModelSet(clf, reg, feats)
