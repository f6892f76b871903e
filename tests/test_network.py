"""The dense network, permuted features, stored metrics and the spatial dispatch list on small hand-made rows."""

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tripflow.operators import evaluate as E
from tripflow.operators import forecast as M
from tripflow.operators import network as N
from tripflow.plans.spatial_forecast import dispatch_list


def test_network_output_matches_a_hand_calculation(spark):
    layers = [(np.array([[1.0, -1.0], [2.0, 1.0]]), np.array([0.5, 0.0])), (np.array([[2.0], [3.0]]), np.array([-1.0]))]
    table = N.weights_table(spark, layers)
    assert [tuple(r) for r in table.orderBy("layer", "unit").collect()] == [
        (1, 0, 0.5, [1.0, 2.0]), (1, 1, 0.0, [-1.0, 1.0]), (2, 0, -1.0, [2.0, 3.0])]
    rows = spark.createDataFrame([(1, 1.0, 1.0), (2, 3.0, 1.0), (3, -4.0, 1.0)], "k int, a double, b double")
    got = N.predict(rows, ["a", "b"], N.read_layers(table), "k").orderBy("k").collect()
    # hidden units (3.5, 0), (5.5, 0 after the floor) and (0 after the floor, 5)
    assert [r.prediction for r in got] == [6.0, 10.0, 14.0]


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    x, y, layers = rng.normal(size=(7, 3)), rng.normal(size=7), N.start_layers(3, (4, 1), 2)

    def loss(values):
        return ((N.outputs(N.shaped(values, layers), x)[-1][:, 0] - y) ** 2).mean() / 2

    at, step = N.flat(layers), 1e-6
    slopes = [(loss(at + d) - loss(at - d)) / (2 * step) for d in np.eye(len(at)) * step]
    np.testing.assert_allclose(N.flat(N.gradients(layers, x, y)), slopes, atol=1e-6)


def test_training_finds_a_bent_signal_over_several_tasks(spark):
    x = F.rand(3) * 4 - 2
    rows = spark.range(4000).select("id", x.alias("x"), (F.col("id") % 5 == 0).alias("held")).withColumn("y", 100 + 10 * F.abs("x"))
    layers, losses = N.fit_network(rows, ["x"], "y", "held", "id", (16, 8, 1), rounds=15, rows_per_task=1500)
    error = N.predict(rows, ["x"], layers, "y").agg(F.avg((F.col("prediction") - F.col("y")) ** 2)).first()[0]
    assert error < 3  # the label's variance is 33
    assert losses[-1][2] < losses[0][2]


def test_training_without_rows_gives_the_start(spark):
    empty = spark.createDataFrame([], "id long, x double, held boolean, y double")
    layers, losses = N.fit_network(empty, ["x"], "y", "held", "id", (2, 1))
    assert losses == [] and np.allclose(layers[0][0], N.start_layers(1, (2, 1), 42)[0][0])


@pytest.mark.parametrize("size", [1_000_000, 40])
def test_every_row_gives_its_features_once_per_repeat(spark, size):
    rows = spark.range(300).select("id", F.col("id").alias("a"), (F.col("id") * 2).alias("b"))
    got = E.shuffled_features(rows, ["id"], ["a", "b"], 2, 42, size).select("rep", "id", "donor.*").collect()
    for rep in (0, 1):
        mine = [r for r in got if r.rep == rep]
        assert sorted(r.a for r in mine) == list(range(300))
        assert all(r.b == 2 * r.a and r.a != r.id for r in mine)
    first = {(r.rep, r.id): r.a for r in got}
    assert first == {(r.rep, r.id): r.a for r in E.shuffled_features(rows, ["id"], ["a", "b"], 2, 42).select("rep", "id", "donor.a").collect()}


def test_permuting_an_unused_feature_costs_nothing(spark):
    rows = spark.range(400).select("id", F.rand(1).alias("used"), F.lit(1.0).alias("constant")).withColumn("y", F.col("used") * 10)
    model = M.fit_forest(rows, ["used", "constant"], "y", num_trees=5, subset="all", max_depth=4)
    got = {r.feature: r.importance for r in E.permutation_increase(model, rows, ["used", "constant"], "y", 3, keys=("id",)).collect()}
    assert got["constant"] == pytest.approx(0, abs=1e-12) and got["used"] > 2


def test_stored_metrics_are_replaced_by_model(spark, tmp_path):
    path = f"{tmp_path}/metrics"

    def scores(*rows):
        return spark.createDataFrame([(m, 1.0, e, 0.0, 0.0, 0.0) for m, e in rows], "model string, " + ", ".join(f"{m} double" for m in E.METRICS))

    E.store_metrics(scores(("a", 5.0), ("b", 3.0)), path)
    ranked = E.rank_models(E.store_metrics(scores(("a", 2.0), ("c", 4.0)), path)).orderBy("rank").collect()
    assert [(r.model, r.RMSE, r.best) for r in ranked] == [("a", 2.0, True), ("b", 3.0, False), ("c", 4.0, False)]
    assert E.read_metrics(spark, path).count() == 3


def test_dispatch_list_ranks_each_side_and_leaves_out_calm_cells(spark):
    hour = dt.datetime(2025, 1, 1, 8)
    flows = [("a", -3.0, 2.0), ("b", -2.0, 5.0), ("c", -2.0, 5.0), ("d", 1.0, 99.0), ("e", 4.0, 1.0)]
    latest = spark.createDataFrame([(hour, g, 0.0, p) for g, p, _ in flows], "datetime timestamp_ntz, grid_id string, y_true_net_flow double, y_pred_net_flow double")
    cells = spark.createDataFrame([(hour, g, 40.0, -74.0, d) for g, _, d in flows],
                                  "datetime timestamp_ntz, grid_id string, grid_center_lat double, grid_center_lng double, historical_avg_demand double")
    got = dispatch_list(latest, cells, 1.0, top=2).orderBy("risk_type", "position").collect()
    assert [(r.risk_type, r.position, r.grid_id, r.dispatch_priority) for r in got] == [
        ("overflow_risk", 1, "e", 4.0), ("shortage_risk", 1, "b", 10.0), ("shortage_risk", 2, "c", 10.0)]
