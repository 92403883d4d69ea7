"""Cleaning and category-code jobs against SQL, and the fit against NumPy."""

import numpy as np
import pytest
from touchline.plans import valuation as V


def _design(pdf):
    return np.column_stack([np.ones(len(pdf))] + [pdf[c].astype(float).to_numpy() for c in V.MODEL_INPUTS])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_predictions_equal_a_least_squares_solution(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    features = V.run_features(spark, tables)
    codes = V.category_index(features)
    train = V.encode(V.training_rows(features), codes).toPandas()
    beta, *_ = np.linalg.lstsq(_design(train), train[V.LABEL].to_numpy(), rcond=None)
    scoring = V.encode(V.scoring_rows(features), codes).toPandas().set_index("player_id")
    expected = _design(scoring) @ beta
    got = V.run_batch_score(spark, tables).toPandas().set_index("player_id").loc[scoring.index, "prediction"]
    np.testing.assert_allclose(got.to_numpy(), expected, rtol=1e-6, atol=1e-3)


def _metrics(label, prediction):
    error = label - prediction
    return 1 - (error**2).sum() / ((label - label.mean()) ** 2).sum(), np.sqrt((error**2).mean())


def test_reports_of_the_fit_equal_numpy(spark, sf, tmp_path):
    """Metrics, gaps, the held-out evaluation and a stored model's scores, each from its own least-squares solution."""
    features = V.run_features(spark, sf).persist()
    codes = V.category_index(features)
    train = V.encode(V.with_split(V.training_rows(features)), codes).toPandas()
    scoring = V.encode(V.scoring_rows(features), codes).toPandas().set_index("player_id")
    label = train[V.LABEL].to_numpy()
    beta, *_ = np.linalg.lstsq(_design(train), label, rcond=None)
    fitted = _design(train) @ beta

    got = V.train_metrics(features).first()
    assert got["rows"] == len(train)
    np.testing.assert_allclose([got["r2"], got["rmse"]], _metrics(label, fitted), rtol=1e-6)

    gaps = train.assign(gap=fitted - label).sort_values(["gap", "player_id"], ascending=[False, True]).head(20)
    found = V.value_gaps(features, 20).toPandas().sort_values("rank")
    assert found["player_id"].tolist() == gaps["player_id"].tolist()
    np.testing.assert_allclose(found["gap"], gaps["gap"], rtol=1e-6, atol=1e-3)

    V.fit_valuation(features).store(str(tmp_path))
    again = V.valuation_rescore(features, str(tmp_path)).toPandas().set_index("player_id").loc[scoring.index, "prediction"]
    np.testing.assert_allclose(again, _design(scoring) @ beta, rtol=1e-6, atol=1e-3)

    held_out = (train["split"] == "test").to_numpy()
    beta, *_ = np.linalg.lstsq(_design(train[~held_out]), label[~held_out], rcond=None)
    run = V.test_metrics(features).first()
    assert (run["train_rows"], run["test_rows"]) == ((~held_out).sum(), held_out.sum())
    np.testing.assert_allclose([run["r2"], run["rmse"]], _metrics(label[held_out], _design(train[held_out]) @ beta), rtol=1e-6)
    scored = V.player_valuation(features).scored.toPandas().set_index("player_id").loc[scoring.index, "prediction"]
    np.testing.assert_allclose(scored, _design(scoring) @ beta, rtol=1e-6, atol=1e-3)


def test_least_squares_worked_example(spark):
    from pyspark.sql import functions as F

    from touchline.operators.regression import approx_quantiles, error_summary, fit_least_squares, fit_metrics

    rows = spark.createDataFrame([(1.0, 2.0), (2.0, 4.0), (3.0, 5.0), (4.0, 4.0), (5.0, 5.0)], "x double, y double")
    model = fit_least_squares(rows, ["x"], "y")
    assert model.coefficients[0] == pytest.approx(0.6) and model.intercept == pytest.approx(2.2)
    scored = rows.withColumn("prediction", model.prediction())
    m = fit_metrics(scored, "y").collect()[0]
    assert m["rows"] == 5 and m["rmse"] == pytest.approx(0.692820, abs=1e-6) and m["r2"] == pytest.approx(0.6)
    errors = scored.select(F.abs(F.col("y") - F.col("prediction")).alias("difference"))
    s = error_summary(errors).collect()[0]
    assert (s["count"], s["min"], s["max"]) == (5, pytest.approx(0.2), pytest.approx(1.0))
    assert s["mean"] == pytest.approx(0.64) and s["stddev"] == pytest.approx(0.296648, abs=1e-6)
    q = approx_quantiles(errors, "difference", [0.25, 0.5, 0.75], 0.0).collect()[0]
    assert (q["q25"], q["q50"], q["q75"]) == (pytest.approx(0.6), pytest.approx(0.6), pytest.approx(0.8))


def test_one_feature_fit_matches_sql_regression(spark, sf, duck):
    from touchline.operators.regression import fit_least_squares, fit_metrics
    from touchline.sources.tables import read_table

    shots = read_table(spark, sf, "fd_shots").where("positionX IS NOT NULL AND NOT isnan(positionX)")
    model = fit_least_squares(shots, ["positionX"], "xGoal")
    r2 = fit_metrics(shots.withColumn("prediction", model.prediction()), "xGoal").collect()[0]["r2"]
    slope, intercept, want_r2 = duck.execute(
        "SELECT regr_slope(xGoal, positionX), regr_intercept(xGoal, positionX), regr_r2(xGoal, positionX) "
        "FROM fd_shots WHERE positionX IS NOT NULL AND NOT isnan(positionX)"
    ).fetchall()[0]
    assert model.coefficients[0] == pytest.approx(slope, rel=1e-6)
    assert model.intercept == pytest.approx(intercept, rel=1e-6)
    assert r2 == pytest.approx(want_r2, rel=1e-6)
