"""Rolling refits, risk against observed stock, and the live dispatch list from a saved model."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import forecast as M
from tripflow.operators import risk as R
from tripflow.operators.backtest import rolling_ridge
from tripflow.plans import accuracy_job, live_dispatch, model_job


def test_each_fold_equals_a_separate_ridge_fit(spark):
    rng = np.random.default_rng(0)
    x = rng.normal(size=(300, 3)) * [1, 50, 1e-3] + [5, 9000, 0]
    x[:120, 2] = 0.25  # constant in the first months
    y = x @ [1.0, 0.02, 300.0] + rng.normal(size=300)
    months = np.repeat(["2025-01", "2025-02", "2025-04"], [60, 60, 180])
    rows = spark.createDataFrame([(m, *map(float, r), float(t)) for m, r, t in zip(months, x, y)], "month_of_target string, a double, b double, c double, y double")
    folds = rolling_ridge(rows, ["a", "b", "c"], "y")
    assert list(folds) == ["2025-02", "2025-04"]
    for month, (n, model) in folds.items():
        train = rows.where(F.col("month_of_target") < month)
        stats = M.train_stats(train, ["a", "b", "c"], F.lit(True))
        want, scaled = M.fit_ridge(M.standardize_columns(train, stats), ["a", "b", "c"], "y", 1.0), M.standardize_columns(rows, stats)
        np.testing.assert_allclose(rows.select(model.predict(rows)).toPandas(), scaled.select(want.predict(scaled)).toPandas(), rtol=1e-8)
        assert n == train.count()


def test_backtest_scores_each_later_month(spark, small_dir):
    got = {(r.month, r.model): r for r in accuracy_job.rolling_backtest(spark, small_dir, {**model_job.BOOSTED, "rounds": 3}).collect()}
    months = sorted({m for m, _ in got})
    assert {m for _, m in got} == {"last_hour", "ridge", "boosted_trees"} and len(got) == 3 * len(months)
    rows = model_job.ModelJob(spark, small_dir).dataset.withColumn("m", F.date_format(F.expr("datetime + interval 1 hour"), "yyyy-MM"))
    for month in months:
        error = rows.where(F.col("m") == month).agg(F.avg(F.abs(F.col("net_flow") - F.col("net_flow_next_hour"))), F.count("*")).first()
        r = got[month, "last_hour"]
        assert (r.MAE, r.test_rows) == (pytest.approx(error[0]), error[1])
        assert {got[month, m].train_rows for m in ("ridge", "last_hour")} == {rows.where(F.col("m") < month).count()}


def test_risk_is_confirmed_by_docks_that_ran_empty_or_full(spark):
    hour = dt.datetime(2025, 1, 1, 8)
    classified = spark.createDataFrame([(hour, "40.70_-74.00", -3.0, "shortage_risk"), (hour, "40.71_-74.00", 3.0, "overflow_risk"), (hour, "40.72_-74.00", 0.0, "balanced"),
                                        (hour, "40.73_-74.00", 0.0, "balanced")], "datetime timestamp_ntz, grid_id string, predicted_net_flow double, risk_type string")
    docks = spark.createDataFrame([("a", 40.7, -74.0), ("b", 40.701, -74.0), ("c", 40.71, -74.0), ("d", 40.72, -74.0), ("e", 40.73, -74.0), ("f", None, None)], "station_id string, lat double, lng double")
    seen = [("a", 2, 5, 0, 4), ("b", 1, 0, 1, 0), ("c", 4, 4, 1, 1), ("d", 3, 3, 3, 3), ("e", 0, 0, 0, 0), ("f", 1, 1, 0, 0), ("unknown", 1, 1, 0, 0)]
    stock = spark.createDataFrame([(s, hour, *n, 1) for s, *n in seen], "station_id string, datetime timestamp_ntz, bikes long, empty_docks long, min_bikes long, min_empty_docks long, reports long")
    got = {r.grid_id[:5]: tuple(r)[4:] for r in R.risk_against_stock(classified, stock, docks).collect()}
    assert got == {"40.70": (2, 3, 5, 1, 1, True), "40.71": (1, 4, 4, 0, 0, False), "40.72": (1, 3, 3, 0, 0, True)}


def test_no_threshold_classifies_nothing(spark):
    rows = spark.createDataFrame([(dt.datetime(2025, 1, 1), "a", 1.0)], "datetime timestamp_ntz, grid_id string, y_pred_net_flow double")
    assert R.classify_risk(rows, None).count() == 0


def test_live_dispatch_scores_with_a_saved_model(spark, small_dir, monkeypatch):
    monkeypatch.setitem(model_job.GRAPH_BOOSTING, "rounds", 3)
    first = live_dispatch.next_hour_dispatch(spark, small_dir).collect()
    job = model_job.ModelJob(spark, small_dir)

    def refuse(*_, **__):
        raise AssertionError("nothing may be fitted")

    monkeypatch.setattr(M, "fit_boosted", refuse)
    monkeypatch.setattr(M, "fitted", refuse)
    again = live_dispatch.next_hour_dispatch(spark, small_dir, job.ws.path("models")).collect()
    assert sorted(first) == sorted(again) and len(first) == job.cells.count()
    after = job.panel.agg(F.max("datetime")).first()[0] + dt.timedelta(hours=1)
    assert {r.datetime for r in first} == {after} and all(r.predicted_net_flow is not None for r in first)
