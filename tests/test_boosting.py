"""Boosted trees against a brute-force fit, and their handling of odd rows."""

import threading

import numpy as np
import pytest

from tripflow.operators.boosting import BoostedTrees, fit_boosted
from tripflow.operators.forecast import LinearModel, fitted_together
from tripflow.plans.workspace import Workspace


def brute_force(x, y, rounds, rate, depth, l2, min_leaf):
    """Trains on every possible cut of every feature and returns the fitted values."""
    guess = np.full(len(y), y.mean())

    def grow(rows, level, residual, out):
        best = (1e-9, None)
        total = residual[rows].sum() ** 2 / (len(rows) + l2)
        for f in range(x.shape[1]) if level < depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                low, high = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(len(low), len(high)) >= min_leaf:
                    gain = sum(residual[part].sum() ** 2 / (len(part) + l2) for part in (low, high)) - total
                    if gain > best[0] * (1 + 1e-9):
                        best = (gain, (low, high))
        if best[1] is None:
            out[rows] = rate * residual[rows].sum() / (len(rows) + l2)
        else:
            for part in best[1]:
                grow(part, level + 1, residual, out)

    for _ in range(rounds):
        step = np.zeros(len(y))
        grow(np.arange(len(y)), 0, y - guess, step)
        guess = guess + step
    return guess


@pytest.fixture(scope="module")
def points():
    rng = np.random.default_rng(7)
    x = np.column_stack([rng.integers(0, 30, 400), rng.integers(0, 2, 400), rng.integers(-5, 6, 400)]).astype(float)
    return x, np.sin(x[:, 0] / 4) * (1 + x[:, 1]) + 0.1 * x[:, 2] + rng.normal(0, 0.2, 400)


def frame(spark, x, y):
    return spark.createDataFrame([(i, *map(float, row), float(v)) for i, (row, v) in enumerate(zip(x, y))], "id int, a double, b double, c double, y double")


@pytest.mark.parametrize("l2", [0.0, 5.0])
def test_fit_equals_every_cut_tried(spark, points, l2):
    x, y = points
    rows = frame(spark, x, y).repartition(3)
    model = fit_boosted(rows, ["a", "b", "c"], "y", rounds=25, rate=0.3, max_depth=3, min_leaf=5, l2=l2, rows_per_task=150)
    got = model.transform(rows).orderBy("id").toPandas().prediction
    want = brute_force(x, y, 25, 0.3, 3, l2, 5)
    np.testing.assert_allclose(got, want, atol=1e-9)
    assert model.train_loss[-1] == pytest.approx(np.mean((y - want) ** 2))
    again = BoostedTrees.from_json(model.to_json())
    assert again == model


def test_held_out_rows_only_end_the_fit(spark, points):
    x, y = points
    noise = np.random.default_rng(1).normal(0, 1, len(y))
    rows = frame(spark, x, noise).selectExpr("*", "id % 2 = 0 held")
    model = fit_boosted(rows, ["a", "b", "c"], "y", rounds=60, rate=0.3, min_leaf=2, validation="held")
    assert len(model.trees) < 50 and len(model.held_out_loss) == len(model.trees) == len(model.train_loss)
    assert model.held_out_loss[-1] == min(model.held_out_loss)
    assert model.start == pytest.approx(noise[1::2].mean())


def test_missing_values_empty_tables_and_constant_features(spark):
    schema = "a double, flat int, y double"
    rows = spark.createDataFrame([(1.0, 3, 0.0), (2.0, 3, 0.0), (None, 3, 10.0), (float("nan"), 3, 10.0), (5.0, 3, None)], schema)
    model = fit_boosted(rows, ["a", "flat"], "y", rounds=1, rate=1.0, min_leaf=1, l2=0.0)
    assert [r.prediction for r in model.transform(rows).collect()] == [0.0, 0.0, 10.0, 10.0, 0.0]
    nothing = fit_boosted(spark.createDataFrame([], schema), ["a", "flat"], "y")
    assert [r.prediction for r in nothing.transform(rows).collect()] == [0.0] * 5


def test_models_are_fitted_side_by_side(spark):
    """Each fit waits until the other one runs too."""
    both = threading.Barrier(2, timeout=20)

    def fit(intercept):
        both.wait()
        return LinearModel([], intercept, [])

    models = fitted_together(Workspace(spark, "side-by-side"), {"a": lambda: fit(1.0), "b": lambda: fit(2.0)})
    assert {name: m.intercept for name, m in models.items()} == {"a": 1.0, "b": 2.0}

