"""Regression and classification with ``pyspark.ml``, plus their evaluations.

Feature arrays are turned into ML vectors at the boundary.  Solvers are set
to the objectives the jobs define: least squares with intercept solved by the
normal equations; logistic regression without intercept and on unscaled
features, with or without an L2 penalty.  Training passes are distributed
aggregates over the rows; only model weights come back to the driver.
"""

from __future__ import annotations

import logging
import time

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.aggregates import safe_corr

log = logging.getLogger(__name__)


def labeled_features(df: DataFrame, label: str = "label", features: str = "features") -> DataFrame:
    """``df`` with ``features`` as an ML vector and ``label`` as a double."""
    return df.withColumn(features, array_to_vector(F.col(features))).withColumn(label, F.col(label).cast("double"))


def fit_linear(df: DataFrame) -> tuple[LinearRegressionModel, float]:
    """Least squares with intercept and no penalty; returns the model and training seconds."""
    start = time.perf_counter()
    model = LinearRegression(solver="normal", fitIntercept=True, regParam=0.0, standardization=False).fit(labeled_features(df))
    seconds = time.perf_counter() - start
    log.info("linear regression trained in %.3f s", seconds)
    return model, seconds


def fit_ridge(df: DataFrame, label: str, numbers: list[str], category: str, reg: float) -> PipelineModel:
    """Least squares on ``numbers`` and one indicator for each value of ``category``, as a pipeline that adds ``prediction``.

    The objective is half the mean squared error plus ``reg / 2`` times the
    squared weights, features unscaled and the intercept free of penalty.  The
    indicators are sparse; a value unseen in training has none and adds nothing.
    """
    # The solver divides the penalty by the label's standard deviation.
    spread = df.agg(F.stddev_pop(label)).first()[0] or 0.0
    stages = [
        StringIndexer(inputCol=category, outputCol="_index", handleInvalid="keep"),
        OneHotEncoder(inputCol="_index", outputCol="_indicators", dropLast=True),
        VectorAssembler(inputCols=[*numbers, "_indicators"], outputCol="_features"),
        LinearRegression(featuresCol="_features", labelCol=label, regParam=reg * spread, standardization=False, fitIntercept=True, tol=1e-12),
    ]
    return Pipeline(stages=stages).fit(df)


def check_binary_labels(df: DataFrame) -> None:
    labels = {r[0] for r in df.select("label").distinct().limit(3).collect()}
    if not labels <= {0.0, 1.0}:
        raise ValueError(f"labels must be 0 or 1, found {sorted(labels)}")


def fit_logistic(df: DataFrame, reg: float = 0.0, max_iter: int = 1000) -> LogisticRegressionModel:
    """Binary logistic regression without intercept on unscaled features.

    The objective is the mean log-loss plus ``reg / 2`` times the squared
    weights.  Without a penalty the scale of the features changes nothing but
    the speed, so equal rows are merged into one with a weight and features are
    standardised while fitting.
    """
    check_binary_labels(df)
    settings = dict(family="binomial", fitIntercept=False, regParam=reg, elasticNetParam=0.0, maxIter=max_iter, tol=1e-9)
    if reg:
        return LogisticRegression(standardization=False, **settings).fit(labeled_features(df))
    merged = df.groupBy("features", "label").agg(F.count("*").cast("double").alias("times"))
    return LogisticRegression(standardization=True, weightCol="times", **settings).fit(labeled_features(merged))


def cross_validated_losses(df: DataFrame, penalties: list[float], folds: int) -> list[tuple[float, float | None]]:
    """(penalty, mean log-loss) of the penalised model, every row scored by the weights fitted without its ``fold``.

    ``df`` has columns label, features and fold (from 0).  Where a fold holds
    all rows, the weights are 0; without rows the loss is None.
    """
    df = df.select("label", "features", "fold").persist()
    width = df.select(F.max(F.size("features"))).first()[0] or 0

    def weights(penalty: float, fold: int) -> list[float]:
        others = df.where(F.col("fold") != fold)
        return [0.0] * width if others.isEmpty() else fit_logistic(others, penalty).coefficients.toArray().tolist()

    def loss(penalty: float) -> Column:
        by_fold = F.array(*(F.array(*map(F.lit, weights(penalty, fold))) for fold in range(folds)))
        products = F.zip_with("features", F.get(by_fold, F.col("fold")), lambda x, w: x * w)
        margin = F.aggregate(products, F.lit(0.0), lambda a, b: a + b) * F.when(F.col("label") == 1, -1.0).otherwise(1.0)
        return F.avg(F.greatest(margin, F.lit(0.0)) + F.log1p(F.exp(-F.abs(margin))))

    found = df.agg(*(loss(p).alias(f"p{k}") for k, p in enumerate(penalties))).first() if width else [None] * len(penalties)
    df.unpersist()
    return list(zip(penalties, found))


def predict(model, df: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """``keep`` columns, ``label``, ``prediction`` and, for classifiers, ``probability`` of class 1."""
    scored = model.transform(labeled_features(df))
    cols = [*keep, "label", "prediction"]
    if "probability" in scored.columns:
        scored = scored.withColumn("probability", vector_to_array("probability").getItem(1))
        cols.append("probability")
    return scored.select(*cols)


def coefficients(spark: SparkSession, model, names: list[str], intercept: bool = False) -> DataFrame:
    """``(term, weight)`` rows of a fitted linear model."""
    rows = [("intercept", float(model.intercept))] if intercept else []
    rows += [(n, float(w)) for n, w in zip(names, model.coefficients.toArray())]
    return spark.createDataFrame(rows, "term string, weight double")


def r_squared(scored: DataFrame) -> DataFrame:
    """Squared Pearson correlation of ``prediction`` and ``label``; null if either is constant."""
    return scored.agg(F.pow(safe_corr("prediction", "label"), 2).alias("r_squared"))


def error_rate(scored: DataFrame) -> DataFrame:
    """Share of rows whose prediction differs from the label; null without rows."""
    return scored.agg(
        F.try_divide(F.count_if(F.col("prediction") != F.col("label")).cast("double"), F.count(F.lit(1)).cast("double")).alias("error")
    )


def area_under_pr(scored: DataFrame, score: str = "probability") -> float:
    """Area under the precision-recall curve of ``score`` against ``label`` (no binning)."""
    evaluator = BinaryClassificationEvaluator(rawPredictionCol=score, labelCol="label", metricName="areaUnderPR", numBins=0)
    return float(evaluator.evaluate(scored.select(F.col(score).cast("double"), F.col("label").cast("double"))))
