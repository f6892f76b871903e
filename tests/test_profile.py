"""Descriptive statistics against brute-force NumPy on small frames with nulls and constant columns."""

import math

import numpy as np
import pytest

from tripflow.operators import profile as P
from tripflow.operators.quantiles import exact_quantiles


def frame(spark, values, groups=None):
    groups = groups or ["g"] * len(values)
    return spark.createDataFrame([(g, v) for g, v in zip(groups, values)], "grp string, x double")


def test_histogram_counts_every_bin_and_folds_the_maximum(spark):
    vals = [0.0, 1.0, 2.5, 4.0, 10.0, None]
    got = P.histogram(frame(spark, vals), "x", 4, "s").orderBy("bin").collect()
    assert [r["count"] for r in got] == [2, 2, 0, 1]
    assert got[0].lower == 0.0 and got[3].upper == pytest.approx(10.0)


def test_histogram_of_a_constant_series(spark):
    got = P.histogram(frame(spark, [3.0, 3.0]), "x", 5, "s").orderBy("bin").collect()
    assert [r["count"] for r in got] == [2, 0, 0, 0, 0]


def test_box_stats_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.normal(0, 1, 200)) + [8.0, -9.0]
    got = P.box_stats(frame(spark, [float(v) for v in vals]), "x", "grp", "all").first()
    a = np.array(vals)
    q1, med, q3 = np.percentile(a, [25, 50, 75])
    iqr = q3 - q1
    low = a[a >= q1 - 1.5 * iqr].min()
    high = a[a <= q3 + 1.5 * iqr].max()
    assert (got.q1, got.median, got.q3) == pytest.approx((q1, med, q3))
    assert (got.whisker_low, got.whisker_high) == pytest.approx((low, high))
    assert got.outliers == int(((a < low) | (a > high)).sum())


def test_density_matches_brute_force(spark):
    vals = [0.0, 1.0, 1.0, 3.0, -2.0]
    got = P.density_curve(frame(spark, vals), "x", "grp", points=7).orderBy("point").collect()
    a = np.array(vals)
    h = 1.06 * a.std(ddof=1) * len(a) ** -0.2
    xs = np.linspace(a.min(), a.max(), 7)
    want = [np.mean(np.exp(-((x - a) / h) ** 2 / 2) / (h * math.sqrt(2 * math.pi))) for x in xs]
    assert [r.x for r in got] == pytest.approx(list(xs))
    assert [r.density for r in got] == pytest.approx(want)


def test_clip_per_group(spark):
    df = frame(spark, [1.0, 2.0, 3.0, 100.0, 5.0, 5.0], ["a", "a", "a", "a", "b", "b"])
    got = {(r.grp, r.x): r.clipped for r in P.clip_quantiles(df, "x", None, 0.5, by=["grp"]).collect()}
    assert got[("a", 100.0)] == pytest.approx(2.5) and got[("a", 1.0)] == 1.0 and got[("b", 5.0)] == 5.0


def test_describe_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(0.125,), (0.375,), (None,)], "v double")
    got = P.describe(df, ["v"]).first()
    assert got["count"] == 2 and got["mean"] == 0.25 and got["min"] == 0.13 and got["max"] == 0.38


def test_cross_cell_correlation_ranks_by_magnitude(spark):
    rows = [("a", 1.0, 5.0, 7.0, 1.0), ("b", 2.0, 3.0, 7.0, 2.0), ("c", 3.0, 1.0, 7.0, 3.5)]
    df = spark.createDataFrame(rows, "grid_id string, up double, down double, flat double, t double")
    from pyspark.sql import functions as F
    got = P.cross_cell_correlation(df, ["up", "down", "flat"], F.col("t")).orderBy("rank").collect()
    assert [r.feature for r in got] == ["down", "up", "flat"] or [r.feature for r in got] == ["up", "down", "flat"]
    assert got[-1].correlation is None
    assert abs(got[0].correlation) == pytest.approx(abs(np.corrcoef([1, 2, 3], [1, 2, 3.5])[0, 1]))


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(3)
    wide = np.concatenate([rng.normal(size=400) * 10.0 ** rng.integers(-200, 200, 400), [-0.0, 0.0, 5e-324]])
    ties = rng.integers(-3, 4, len(wide)).astype(float)
    rows = [(float(a), None if i % 7 == 0 else float(b), None, int(b)) for i, (a, b) in enumerate(zip(wide, ties))]
    df = spark.createDataFrame(rows, "wide double, ties double, none double, whole long").repartition(5)
    columns = {"wide": wide, "ties": np.array([r[1] for r in rows if r[1] is not None]), "none": [], "whole": ties}
    shares = (0.0, 0.25, 0.5, 0.9, 1.0)
    got = exact_quantiles(df, {c: len(v) for c, v in columns.items()}, shares)
    assert got.pop("none") == [None] * 5
    for c, found in got.items():
        np.testing.assert_allclose(found, np.quantile(columns[c], shares), rtol=1e-12)
