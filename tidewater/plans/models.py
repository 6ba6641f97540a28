"""Model jobs: bankruptcy ratings classifier, linear regression, L2 logistic regression,
their evaluations, and keyed resampling of training points."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.hashing import keyed_uniform
from tidewater.operators import ml
from tidewater.operators.aggregates import safe_corr
from tidewater.operators.ranks import rank_correlations
from tidewater.operators.rules import short_rules
from tidewater.operators.sampling import resample, train_test_split
from tidewater.session import job_database
from tidewater.sources.lines import literal, save_parsed
from tidewater.sources.points import parse_labeled_points, parse_regression_points
from tidewater.sources.ratings import CLASS_CODES, RATING_CODES, RATING_NAMES, encode_ratings, known_class, rating_lines
from tidewater.sources.tables import read_table, save_table

SEED = 11
WEIGHTS = (0.8, 0.2)
LOGIT_TERMS = ["certification", "wage_plan", "fatigue_hours", "fatigue_miles", "foggy", "rainy", "windy"]
REGRESSION_TERMS = ["x1", "x2", "x3"]


# --- bankruptcy ratings -------------------------------------------------------


def ratings_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comma-separated rating lines as coded feature vectors and labels; short lines go to table ``ratings.rejects``."""
    db = job_database(spark, "ratings")
    save_parsed(encode_ratings(rating_lines(read_table(spark, data_dir, "risk_ratings"))), f"{db}.encoded", f"{db}.rejects")
    return spark.table(f"{db}.encoded")


def ratings_train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """80/20 keyed split (seed 11) of the rating lines with a B or NB class."""
    lines = known_class(rating_lines(read_table(spark, data_dir, "risk_ratings")))
    return train_test_split(lines.select("path", "line_no"), ["path", "line_no"], SEED, WEIGHTS)


def _split_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = known_class(rating_lines(read_table(spark, data_dir, "risk_ratings")))
    return train_test_split(encode_ratings(lines)[0], ["path", "line_no"], SEED, WEIGHTS)


def bankruptcy_risk_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode, split 80/20, fit unpenalised logistic regression, report the test error."""
    data = _split_ratings(spark, data_dir).cache()
    train = data.where(F.col("split") == "train")
    test = data.where(F.col("split") == "test")
    model = ml.fit_logistic(train, reg=0.0)
    err = ml.error_rate(ml.predict(model, test)).collect()[0].error
    counts = {r.split: r.n for r in data.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    data.unpersist()
    return spark.createDataFrame(
        [(counts.get("train", 0), counts.get("test", 0), err)], "n_train bigint, n_test bigint, test_error double"
    )


def risk_model_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the unpenalised logistic model fitted on the training split of the ratings."""
    train = _split_ratings(spark, data_dir).where(F.col("split") == "train")
    return ml.coefficients(spark, ml.fit_logistic(train, reg=0.0), list(RATING_NAMES))


def bankruptcy_rating_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shortest rules over the six ratings that tell bankrupt from sound companies, from all rating files.

    A rule covers at least 5 % of the companies and is right for 90 % of them.
    """
    lines = read_table(spark, data_dir, "risk_ratings")
    tabbed = F.col("path").startswith("bankruptcy/tsv/")
    known = [known_class(lines.where(only), sep).select(F.split("line", literal(sep), -1).alias("f")) for sep, only in (("\t", tabbed), (",", ~tabbed))]
    cases = known[0].union(known[1]).select(*(F.get("f", i).alias(name) for i, name in enumerate((*RATING_NAMES, "class"))))
    rules = short_rules(cases, RATING_NAMES, list(RATING_CODES), "class", list(CLASS_CODES))
    return rules.select(F.array_join("conditions", " and ").alias("rule"), "class", "covered", "correct")


# --- linear regression --------------------------------------------------------


def regression_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_regression_points(read_table(spark, data_dir, "regression_points"))[0]


def linear_regression_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares weights (intercept, x1, x2, x3) over the valid points.

    Database ``linear_regression`` keeps the points, the rejected lines
    (``rejects``) and the training time in seconds (``training``).
    """
    db = job_database(spark, "linear_regression")
    save_parsed(parse_regression_points(read_table(spark, data_dir, "regression_points")), f"{db}.points", f"{db}.rejects")
    model, seconds = ml.fit_linear(spark.table(f"{db}.points"))
    save_table(spark.createDataFrame([(seconds,)], "seconds double"), f"{db}.training")
    return ml.coefficients(spark, model, REGRESSION_TERMS, intercept=True)


def linear_regression_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every valid point's label next to its fitted value."""
    points = regression_points(spark, data_dir)
    model, _ = ml.fit_linear(points)
    return ml.predict(model, points, keep=("path", "line_no")).select("path", "line_no", "label", "prediction")


def linear_regression_r_squared(spark: SparkSession, data_dir: str) -> DataFrame:
    """Squared correlation of fitted values and labels on the training points; null with fewer than two."""
    points = regression_points(spark, data_dir)
    if points.limit(2).count() < 2:
        return spark.createDataFrame([(None,)], "r_squared double")
    model, _ = ml.fit_linear(points)
    return ml.r_squared(ml.predict(model, points))


def column_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of each feature with the label, in one pass."""
    points = regression_points(spark, data_dir)
    corr = points.agg(*[safe_corr(F.col("features").getItem(i), F.col("label")).alias(n) for i, n in enumerate(REGRESSION_TERMS)])
    stacked = F.stack(F.lit(len(REGRESSION_TERMS)), *[x for n in REGRESSION_TERMS for x in (F.lit(n), F.col(n))])
    return corr.select(stacked.alias("feature", "corr"))


def column_rank_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank correlation of every two columns of the regression points, label included."""
    points = regression_points(spark, data_dir)
    features = [F.get("features", i).alias(n) for i, n in enumerate(REGRESSION_TERMS)]
    return rank_correlations(points.select(F.col("label").alias("y"), *features), ["y", *REGRESSION_TERMS])


def resample_with_replacement(spark: SparkSession, data_dir: str, fraction: float = 4.0, seed: int = SEED) -> DataFrame:
    """Regression point rows resampled with replacement at ``fraction`` times, keyed and seeded."""
    rows = read_table(spark, data_dir, "regression_points").select("path", "line_no", "line")
    return resample(rows, fraction, seed, ["path", "line_no"])


# --- L2 logistic regression ----------------------------------------------------


def _split_labeled(spark: SparkSession, data_dir: str) -> DataFrame:
    points = parse_labeled_points(read_table(spark, data_dir, "labeled_points"))[0]
    return train_test_split(points, ["path", "line_no"], SEED, WEIGHTS)


def logistic_l2_fit(spark: SparkSession, data_dir: str, penalty: float = 0.05) -> DataFrame:
    """Weights minimising mean log-loss + ``penalty`` x squared weights, no intercept.

    Rejected lines go to table ``logistic_regression.rejects``.
    """
    db = job_database(spark, "logistic_regression")
    save_parsed(parse_labeled_points(read_table(spark, data_dir, "labeled_points")), f"{db}.points", f"{db}.rejects")
    train = train_test_split(spark.table(f"{db}.points"), ["path", "line_no"], SEED, WEIGHTS).where(F.col("split") == "train")
    return ml.coefficients(spark, ml.fit_logistic(train, reg=2 * penalty), LOGIT_TERMS)


def logistic_l2_area_under_pr(spark: SparkSession, data_dir: str, penalty: float = 0.05) -> DataFrame:
    """Area under the precision-recall curve of the L2 model on the held-out split."""
    data = _split_labeled(spark, data_dir).cache()
    model = ml.fit_logistic(data.where(F.col("split") == "train"), reg=2 * penalty)
    test = ml.predict(model, data.where(F.col("split") == "test"))
    n_test = test.count()
    area = ml.area_under_pr(test) if n_test else None
    data.unpersist()
    return spark.createDataFrame([(n_test, area)], "n_test bigint, area_under_pr double")


def fold_of(folds: int) -> Column:
    """A line's fold, from 0, by its keyed uniform number."""
    return F.floor(keyed_uniform(SEED, "path", "line_no") * folds).cast("int")


def logistic_penalty_choice(spark: SparkSession, data_dir: str, penalties: tuple[float, ...] = (0.01, 0.1, 1.0), folds: int = 5) -> DataFrame:
    """Log-loss of the L2 model under each penalty by cross-validation; ``best`` marks the least one, of equal ones the larger penalty."""
    points = parse_labeled_points(read_table(spark, data_dir, "labeled_points"))[0]
    losses = ml.cross_validated_losses(points.withColumn("fold", fold_of(folds)), list(penalties), folds)
    best = min((loss, -penalty) for penalty, loss in losses)[1] if losses[0][1] is not None else None
    return spark.createDataFrame([(p, loss, p == (best and -best)) for p, loss in losses], "penalty double, log_loss double, best boolean")


# Reference SQL (DuckDB) for the deterministic parts of the model jobs.
RATINGS_ENCODE_SQL = """
WITH f AS (SELECT path, line_no, string_split(line, ',') AS f FROM risk_ratings WHERE starts_with(path, 'bankruptcy/csv/'))
SELECT path, line_no,
       list_transform(f[1:6], lambda x: CASE x WHEN 'P' THEN 3.0 WHEN 'A' THEN 2.0 WHEN 'N' THEN 1.0 ELSE 999999.0 END::DOUBLE) AS features,
       (CASE f[7] WHEN 'NB' THEN 0.0 WHEN 'B' THEN 1.0 ELSE 999999.0 END)::DOUBLE AS label
FROM f WHERE len(f) >= 7
"""

RATINGS_TRAIN_TEST_SPLIT_SQL = """
WITH f AS (SELECT path, line_no, string_split(line, ',') AS f FROM risk_ratings WHERE starts_with(path, 'bankruptcy/csv/'))
SELECT path, line_no,
       CASE WHEN CAST(('0x' || substr(md5('11:' || path || ':' || CAST(line_no AS VARCHAR)), 1, 8)) AS UBIGINT) / 4294967296.0 < 0.8
            THEN 'train' ELSE 'test' END AS split
FROM f WHERE len(f) >= 7 AND f[7] IN ('B', 'NB')
"""
