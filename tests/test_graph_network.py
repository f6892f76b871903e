"""The graph network: gradients, learning a planted signal, saved networks and the hour to come."""

import datetime as dt

import numpy as np
import pytest

from tripflow.operators import graph_network as N

START = dt.datetime(2025, 1, 1)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights, links = N.start_weights(3, 5), rng.random((4, 4))
    x, y = rng.normal(size=(2, N.REACH, 4, 3)), rng.normal(size=(2, 4))
    values, slope = N.flat(weights), N.flat(N.gradients(weights, links, x, y))

    def loss(v):
        return ((N.forward(N.shaped(v, weights), links, x)[0] - y) ** 2).mean() / 2

    for i in rng.integers(0, len(values), 80):
        step = np.zeros_like(values)
        step[i] = 1e-6
        assert (loss(values + step) - loss(values - step)) / 2e-6 == pytest.approx(slope[i], abs=1e-8)


@pytest.fixture(scope="module")
def series(spark):
    """Made-up flows of three cells: each follows its neighbour's signal of the hour before."""
    rng = np.random.default_rng(1)
    signal = rng.normal(size=(700, 3))
    flow = np.vstack([np.zeros(3), 2 * signal[:-1, [1, 2, 0]]]) + 0.1 * rng.normal(size=(700, 3))
    rows = [(START + dt.timedelta(hours=t), "abc"[c], float(flow[t, c]), float(signal[t, c])) for t in range(700) for c in range(3)]
    nodes = spark.createDataFrame(rows, "datetime timestamp_ntz, grid_id string, net_flow double, signal double").repartition(4).cache()
    links = spark.createDataFrame([(a, b, 0.6 if a == b else 0.4) for a, b in ("aa", "bb", "cc", "ab", "bc", "ca")], "source_grid_id string, target_grid_id string, norm_weight double")
    cuts = START + dt.timedelta(hours=490), START + dt.timedelta(hours=595)
    return nodes, N.fit_graph_network(nodes, links, ["net_flow", "signal"], "net_flow", cuts, rounds=15), cuts


def test_network_learns_from_neighbours(series):
    nodes, (network, losses), cuts = series
    assert [r for r, _, _ in losses] == list(range(1, len(losses) + 1))
    assert min(v for _, _, v in losses) < 0.1 * losses[0][2]
    test = N.graph_network_forecasts(network, nodes).where("label is not null").toPandas()
    assert len(test) == 3 * (700 - N.REACH)
    test = test[test.datetime >= cuts[1]]
    assert len(test) == 3 * 105
    assert ((test.forecast - test.label) ** 2).mean() < 0.1 * ((test.baseline - test.label) ** 2).mean()


def test_saved_network_forecasts_the_hour_to_come(spark, series, tmp_path):
    nodes, (network, _), _ = series
    network.save(spark, f"{tmp_path}/network")
    loaded = N.GraphNetwork.load(spark, f"{tmp_path}/network")
    coming = [N.graph_network_forecasts(n, nodes).where("label is null").orderBy("grid_id").collect() for n in (network, loaded)]
    assert coming[0] == coming[1]
    assert [(r.grid_id, r.datetime) for r in coming[0]] == [(c, START + dt.timedelta(hours=700)) for c in "abc"]
    assert np.isfinite([r.forecast for r in coming[0]]).all()
