"""Model jobs against NumPy solutions, brute-force metrics and reference SQL."""

from __future__ import annotations

import numpy as np
import pytest
from conftest import duck, rows_of, same_rows
from pyspark.sql import functions as F

from tidewater.operators import ml
from tidewater.operators.sampling import poisson_repeats, range_table, resample
from tidewater.plans import models as md
from tidewater.sources.points import parse_labeled_points, parse_regression_points
from tidewater.sources.ratings import encode_ratings


def test_ratings_codes_and_short_lines(spark):
    lines = spark.createDataFrame(
        [("c", 0, "P,A,N,p,?,N,B"), ("c", 1, "P,P,P,P,P,P,NB "), ("c", 2, "P,P,P,P,P,NB")],
        "path string, line_no long, line string",
    )
    rows, bad = encode_ratings(lines)
    got = {r.line_no: (r.features, r.label) for r in rows.collect()}
    assert got[0] == ([3.0, 2.0, 1.0, 999999.0, 999999.0, 1.0], 1.0)
    assert got[1][1] == 999999.0
    assert [r.line_no for r in bad.collect()] == [2]


@pytest.mark.parametrize(
    "job,sql", [(md.ratings_encode, md.RATINGS_ENCODE_SQL), (md.ratings_train_test_split, md.RATINGS_TRAIN_TEST_SPLIT_SQL)], ids=["encode", "split"]
)
def test_rating_jobs_match_sql(spark, sf_dir, job, sql):
    assert same_rows(rows_of(job(spark, sf_dir)), duck(sql, sf_dir, ["risk_ratings"]))


def test_point_parsing_rules(spark):
    lines = spark.createDataFrame(
        [
            ("r", 0, "1 2 3 4"),
            ("r", 1, "1 2 3 4 "),
            ("r", 2, "1  2 3 4"),
            ("r", 3, "NA 2 3 4"),
            ("r", 4, "1 2 3"),
            ("r", 5, ""),
            ("r", 6, "1 2 3e-05 4"),
        ],
        "path string, line_no long, line string",
    )
    rows, bad = parse_regression_points(lines)
    assert sorted(r.line_no for r in rows.collect()) == [0, 1, 6]
    assert bad.count() == 4
    labeled = spark.createDataFrame(
        [("l", 0, "1,0 1 5.1 0.44 0 1 0"), ("l", 1, "1.0,0 1 5 1 0 1 0"), ("l", 2, "2,0 1 5 1 0 1 0"), ("l", 3, "1 0 1 5 1 0 1 0"), ("l", 4, "0,1 1 1 1 1")],
        "path string, line_no long, line string",
    )
    rows, bad = parse_labeled_points(labeled)
    assert sorted(r.line_no for r in rows.collect()) == [0, 1]


def _regression_arrays(spark, sf_dir):
    pts = md.regression_points(spark, sf_dir).orderBy("path", "line_no").collect()
    x = np.array([p.features for p in pts])
    y = np.array([p.label for p in pts])
    return x, y


def test_linear_fit_is_least_squares(spark, sf_dir):
    x, y = _regression_arrays(spark, sf_dir)
    a = np.column_stack([np.ones(len(y)), x])
    coef = np.linalg.lstsq(a, y, rcond=None)[0]
    got = {r.term: r.weight for r in md.linear_regression_fit(spark, sf_dir).collect()}
    assert np.allclose([got["intercept"], got["x1"], got["x2"], got["x3"]], coef, rtol=1e-6, atol=1e-8)
    r2 = md.linear_regression_r_squared(spark, sf_dir).collect()[0].r_squared
    assert r2 == pytest.approx(np.corrcoef(a @ coef, y)[0, 1] ** 2, rel=1e-6)
    corr = {r.feature: r.corr for r in md.column_correlation(spark, sf_dir).collect()}
    for i, n in enumerate(["x1", "x2", "x3"]):
        assert corr[n] == pytest.approx(np.corrcoef(x[:, i], y)[0, 1], rel=1e-9)
    preds = md.linear_regression_predictions(spark, sf_dir).orderBy("path", "line_no").collect()
    assert np.allclose([p.prediction for p in preds], a @ coef, rtol=1e-6)


def test_r_squared_null_for_constant(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "prediction double, label double")
    assert ml.r_squared(df).collect()[0].r_squared is None


def _newton_logistic(x, y, lam):
    """Minimise mean log-loss + lam * |w|^2 by Newton's method."""
    w = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        g = x.T @ (p - y) / len(y) + 2 * lam * w
        h = (x.T * (p * (1 - p))) @ x / len(y) + 2 * lam * np.eye(len(w))
        step = np.linalg.solve(h, g)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_logistic_l2_weights_are_optimal(spark, sf_dir):
    data = md._split_labeled(spark, sf_dir).where("split = 'train'").collect()
    x = np.array([r.features for r in data])
    y = np.array([r.label for r in data])
    want = _newton_logistic(x, y, 0.05)
    got = {r.term: r.weight for r in md.logistic_l2_fit(spark, sf_dir).collect()}
    assert np.allclose([got[t] for t in md.LOGIT_TERMS], want, atol=1e-5)


def _brute_aupr(scores, labels):
    order = sorted(set(scores), reverse=True)
    pos = sum(labels)
    pts = []
    for t in order:
        sel = [lab for s, lab in zip(scores, labels) if s >= t]
        pts.append((sum(sel) / pos, sum(sel) / len(sel)))
    pts = [(0.0, pts[0][1])] + pts
    return sum((r2 - r1) * (p1 + p2) / 2 for (r1, p1), (r2, p2) in zip(pts, pts[1:]))


def test_area_under_pr_brute_force(spark):
    rows = [(0.9, 1.0), (0.8, 0.0), (0.8, 1.0), (0.5, 1.0), (0.3, 0.0), (0.3, 0.0), (0.1, 1.0)]
    df = spark.createDataFrame(rows, "probability double, label double")
    assert ml.area_under_pr(df) == pytest.approx(_brute_aupr([r[0] for r in rows], [r[1] for r in rows]))


def test_logistic_l2_area_matches_its_scores(spark, sf_dir):
    data = md._split_labeled(spark, sf_dir)
    model = ml.fit_logistic(data.where("split = 'train'"), reg=0.1)
    test = ml.predict(model, data.where("split = 'test'")).collect()
    want = _brute_aupr([r.probability for r in test], [r.label for r in test])
    got = md.logistic_l2_area_under_pr(spark, sf_dir).collect()[0]
    assert got.n_test == len(test)
    assert got.area_under_pr == pytest.approx(want, rel=1e-9)


def test_classifier_counts_and_error(spark, sf_dir):
    split = duck(md.RATINGS_TRAIN_TEST_SPLIT_SQL, sf_dir, ["risk_ratings"])
    got = md.bankruptcy_risk_classifier(spark, sf_dir).collect()[0]
    assert got.n_train == sum(1 for r in split if r[2] == "train")
    assert got.n_test == sum(1 for r in split if r[2] == "test")
    assert 0.0 <= got.test_error <= 1.0


def test_logistic_rejects_other_labels(spark):
    df = spark.createDataFrame([([1.0], 2.0), ([0.0], 0.0)], "features array<double>, label double")
    with pytest.raises(ValueError):
        ml.fit_logistic(df)


def test_resample_is_seeded_and_partition_free(spark, sf_dir):
    rows = spark.read.parquet(f"{sf_dir}/regression_points.parquet")
    n = rows.count()
    a = resample(rows.repartition(3), 4.0, 7, ["path", "line_no"])
    b = resample(rows.repartition(11), 4.0, 7, ["path", "line_no"])
    assert same_rows(rows_of(a), rows_of(b))
    total = md.resample_with_replacement(spark, sf_dir).count()
    assert abs(total - 4 * n) <= 5 * (4 * n) ** 0.5


def test_poisson_repeats_mean(spark):
    df = range_table(spark, 0, 100, 5)
    assert df.count() == 21
    u = spark.range(20000).selectExpr("(id + 0.5) / 20000 AS u")
    mean = u.select(poisson_repeats(u.u, 4.0).alias("k")).groupBy().avg("k").collect()[0][0]
    assert mean == pytest.approx(4.0, abs=0.01)
    assert resample(df, 4.0, 1, ["id"]).count() >= 0


def test_poisson_repeats_with_a_large_mean(spark):
    u = spark.range(2000).select(((F.col("id") + 0.5) / 2000).alias("u"))
    found = u.select(poisson_repeats(F.col("u"), 800.0).alias("k")).agg(F.avg("k"), F.var_pop("k")).first()
    assert found[0] == pytest.approx(800, rel=0.01) and found[1] == pytest.approx(800, rel=0.05)


def test_rejected_lines_are_kept(spark, sf_dir):
    for job, database, table, input_name, where in (
        (md.ratings_encode, "ratings", "encoded", "risk_ratings", "path LIKE 'bankruptcy/csv/%'"),
        (md.linear_regression_fit, "linear_regression", "points", "regression_points", "true"),
        (md.logistic_l2_fit, "logistic_regression", "points", "labeled_points", "true"),
    ):
        job(spark, sf_dir)
        rejects = spark.table(f"{database}.rejects").count()
        assert rejects + spark.table(f"{database}.{table}").count() == spark.read.parquet(f"{sf_dir}/{input_name}.parquet").where(where).count()
    assert spark.table("linear_regression.rejects").count() and spark.table("logistic_regression.rejects").count()
    assert spark.table("linear_regression.training").first().seconds > 0


def test_r_squared_is_null_without_two_valid_lines(spark, tmp_path):
    lines = spark.createDataFrame([("a", 0, "NA 1 2 3"), ("a", 1, "1 2 3 4")], "path string, line_no long, line string")
    lines.write.parquet(str(tmp_path / "regression_points.parquet"))
    assert md.linear_regression_r_squared(spark, str(tmp_path)).collect() == [(None,)]


def test_unpenalised_fit_has_no_gradient_left(spark, sf_dir):
    """The weights of the ratings model are a stationary point of the log-loss, computed here with numpy."""
    weights = np.array([r.weight for r in md.risk_model_coefficients(spark, sf_dir).collect()])
    rows = md._split_ratings(spark, sf_dir).where("split = 'train'").select("features", "label").toPandas()
    x, y = np.array(rows["features"].tolist()), rows["label"].to_numpy()
    gradient = x.T @ (1 / (1 + np.exp(-np.clip(x @ weights, -700, 700))) - y) / len(y)
    assert np.abs(gradient / np.abs(x).max(axis=0)).max() < 1e-6
