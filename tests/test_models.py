"""Forecasts on whole small tables: linear models against NumPy closed forms, trees against their laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.plans import model_job
from tripflow.plans.model_job import LABEL, ModelJob


@pytest.fixture(scope="module")
def job(spark, small_dir):
    return ModelJob(spark, small_dir)


def matrix(df, cols):
    pdf = df.select(*cols).toPandas()
    return pdf.to_numpy(dtype=float)


def test_least_squares_matches_numpy(job):
    feats = job.features
    train = job.train.orderBy("datetime", "grid_id")
    x = matrix(train, feats)
    y = matrix(train, [LABEL])[:, 0]
    design = np.column_stack([np.ones(len(x)), x])
    beta = np.linalg.lstsq(design, y, rcond=None)[0]
    rows = job.scored_rows.orderBy("datetime", "grid_id")
    want = np.column_stack([np.ones(rows.count()), matrix(rows, feats)]) @ beta
    got = job.linear_predictions().orderBy("datetime", "grid_id").select("y_pred_net_flow").toPandas().to_numpy()[:, 0]
    np.testing.assert_allclose(got, want, rtol=1e-6, atol=1e-6)
    fitted = job.linear_model
    resid = y - (fitted.intercept + x @ np.array(fitted.coefficients))
    assert abs(resid.sum()) < 1e-6 * len(y)


def test_ridge_matches_numpy(job):
    feats = job.features
    z = job.standardized
    train = z.filter(F.col("split") == "train")
    x = matrix(train, feats)
    y = matrix(train, [LABEL])[:, 0]
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.solve(xc.T @ xc + np.eye(len(feats)), xc.T @ yc)
    b0 = y.mean() - x.mean(axis=0) @ beta
    np.testing.assert_allclose(job.ridge_model.coefficients, beta, rtol=1e-6, atol=1e-9)
    assert job.ridge_model.intercept == pytest.approx(b0, abs=1e-9)


def test_standardised_training_features_have_zero_mean(job):
    z = job.standardized.filter(F.col("split") == "train")
    means = z.agg(*[F.avg(f) for f in job.features]).first()
    assert max(abs(v) for v in means) < 1e-9


def test_model_comparison_ranks_by_rmse(job):
    ranked = job.comparison().orderBy("rank").collect()
    assert {r.model for r in ranked} == {"ridge", "random_forest", "boosted_trees", "last_hour",
                                         "same_hour_yesterday"}
    rmse = [r.RMSE for r in ranked]
    assert rmse == sorted(rmse)
    assert [r.best for r in ranked] == [True] + [False] * (len(ranked) - 1)
    preds = job.test_predictions.groupBy("model").count().collect()
    assert len({r["count"] for r in preds if r.model in ("ridge", "random_forest", "boosted_trees")}) == 1


@pytest.fixture(scope="module")
def mid_job(spark, mid_dir):
    return ModelJob(spark, mid_dir)


@pytest.mark.parametrize("kind", ["random_forest", "boosted_trees"])
def test_trees_are_bounded_and_beat_the_mean(mid_job, kind):
    """On sf0.01, where cells see several rides a day; the smallest tables are almost all zero hours."""
    job = mid_job
    model = job.forest_model if kind == "random_forest" else job.boosted_model
    assert model.stages[-1].getNumTrees == (120 if kind == "random_forest" else 180)
    pred = job.tree_predictions(model, kind)
    assert pred.count() == job.scored_rows.count()
    lo, hi, mean = job.train.agg(F.min(LABEL), F.max(LABEL), F.avg(LABEL)).first()
    p = pred.agg(F.min("y_pred_net_flow"), F.max("y_pred_net_flow")).first()
    if kind == "random_forest":
        assert lo <= p[0] and p[1] <= hi
    test = pred.join(job.test.select(F.expr("datetime + INTERVAL 1 HOUR").alias("datetime"), "grid_id"),
                     ["datetime", "grid_id"], "left_semi")
    rmse = test.agg(F.sqrt(F.avg((F.col("y_pred_net_flow") - F.col("y_true_net_flow")) ** 2))).first()[0]
    base = test.agg(F.sqrt(F.avg((F.lit(mean) - F.col("y_true_net_flow")) ** 2))).first()[0]
    assert rmse <= base + 1e-9


def test_ablation_sets_have_fixed_sizes(job):
    sets = model_job.ablation_sets(job.features)
    assert len(sets["full"]) == len(job.features)
    assert len(sets["no_subway"]) == len(job.features) - 4
    assert len(sets["map_only"]) == 6
    assert not set(sets["temporal_only"]) & {"grid_center_lat", "grid_center_lng", "nearest_subway_distance"}


def test_graph_forecast_beats_last_hour_and_reports_losses(mid_job):
    gf = model_job.GraphForecast(mid_job)
    pred = gf.predictions
    last = mid_job.persistence.filter(F.col("model") == "last_hour")
    assert pred.count() == last.count()
    rmse = {name: df.agg(F.sqrt(F.avg(F.col("error") ** 2))).first()[0] for name, df in (("graph", pred), ("last", last))}
    assert rmse["graph"] < rmse["last"]
    losses = gf.losses.orderBy("round").collect()
    assert losses and all(r.train_loss >= 0 and r.validation_loss >= 0 for r in losses)


def test_ablation_verdict_measures_the_gap_to_the_full_set(spark):
    from tripflow.operators.evaluate import ablation_verdict
    rows = [("forest", "full", 5.0), ("boosted", "full", 4.0), ("forest", "map_only", 4.5), ("boosted", "map_only", 4.2),
            ("forest", "no_subway", 4.1)]
    df = spark.createDataFrame(rows, "model string, feature_set string, RMSE double")
    got = {r.feature_set: (r.best_rmse, r.gap, r.keep) for r in ablation_verdict(df).collect()}
    assert got["full"] == (4.0, 0.0, False)
    assert got["map_only"][0] == 4.2 and got["map_only"][1] == pytest.approx(0.2) and got["map_only"][2] is False
    assert got["no_subway"][1] == pytest.approx(0.1)


def test_city_forest_bounds_what_a_task_holds(spark):
    from tripflow.operators.forecast import fit_forest
    from tripflow.plans.city_job import CITY_FOREST
    rows = spark.createDataFrame([(float(i), float(i % 7)) for i in range(50)], "x double, y double")
    forest = fit_forest(rows, ["x"], "y", **CITY_FOREST | {"num_trees": 2}).stages[-1]
    assert forest.getOrDefault("maxMemoryInMB") <= 256
