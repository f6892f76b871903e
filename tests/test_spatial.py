"""Bucketed spatial joins equal brute force, with ties, duplicates, far-away points and high latitudes."""

import math

import numpy as np
import pytest

from tripflow.functions.geo import haversine_py
from tripflow.operators import spatial
from tripflow.operators.spatial import k_nearest, radius_counts


def points(rng, n, lat0, lng0, spread):
    lat = lat0 + rng.uniform(-spread, spread, n)
    lng = lng0 + rng.uniform(-spread, spread, n)
    return [(float(a), float(b)) for a, b in zip(np.round(lat, 4), np.round(lng, 4))]


@pytest.mark.parametrize("lat0, indexed", [(40.7, 100), (63.5, 100), (40.7, 10), (63.5, 10)])
def test_radius_counts_and_nearest_match_brute_force(spark, monkeypatch, lat0, indexed):
    monkeypatch.setattr(spatial, "INDEX_POINTS", indexed)
    rng = np.random.default_rng(11)
    left = points(rng, 25, lat0, -73.9, 0.05)
    right = points(rng, 60, lat0, -73.9, 0.05) + [left[0], left[0]] + [(lat0 + 1.5, -73.9)]
    lf = spark.createDataFrame([(f"c{i}", a, b) for i, (a, b) in enumerate(left)], "key string, lat double, lng double")
    rf = spark.createDataFrame([(f"p{j:03d}", a, b) for j, (a, b) in enumerate(right)],
                               "pkey string, plat double, plng double")
    got = {r.key: (r.n_500, r.n_1000) for r in radius_counts(lf, rf, (500.0, 1000.0)).collect()}
    nn = {(r.key, r.nn_rank): (r.pkey, r.distance_m) for r in k_nearest(lf, rf, 3).collect()}
    for i, (a, b) in enumerate(left):
        d = [(round(haversine_py(a, b, c, e), 6), f"p{j:03d}") for j, (c, e) in enumerate(right)]
        assert got[f"c{i}"] == (sum(x <= 500 for x, _ in d), sum(x <= 1000 for x, _ in d))
        best = sorted(d)[:3]
        for rank, (dist, key) in enumerate(best, start=1):
            assert nn[(f"c{i}", rank)][0] == key
            assert nn[(f"c{i}", rank)][1] == pytest.approx(dist, abs=1e-5)


def test_nearest_without_radius_finds_a_lone_far_point(spark):
    lf = spark.createDataFrame([("c", 40.7, -73.9)], "key string, lat double, lng double")
    rf = spark.createDataFrame([("far", 45.0, -60.0)], "pkey string, plat double, plng double")
    got = k_nearest(lf, rf, 1).collect()
    assert got[0].pkey == "far"
    assert got[0].distance_m == pytest.approx(haversine_py(40.7, -73.9, 45.0, -60.0), rel=1e-9)
    assert not math.isnan(got[0].distance_m)
