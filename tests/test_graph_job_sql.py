"""Deterministic queries of the jobs against independent SQL statements, on whole small tables."""

import pytest

from tests.frames import assert_same_rows, duck, spark_rows
from tripflow.plans import graph_job
from tripflow.plans.city_sql import QUERIES as CITY_QUERIES
from tripflow.plans.feeds_sql import QUERIES as FEED_QUERIES
from tripflow.plans.graph_sql import QUERIES as GRAPH_QUERIES
from tripflow.plans import city_job, report_job, spatial_job
from tripflow.streaming import ingest

QUERIES = {**GRAPH_QUERIES, **CITY_QUERIES, **FEED_QUERIES}
MODULES = (graph_job, spatial_job, city_job, report_job, ingest)
RUNNERS = {name: next(getattr(m, name) for m in MODULES if hasattr(m, name)) for name in QUERIES}


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_matches_sql_statement(spark, small_dir, name):
    actual = spark_rows(RUNNERS[name](spark, small_dir))
    expected = duck(small_dir, QUERIES[name])
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_odd_rows_match_sql_statement(spark, odd_dir, name):
    actual = spark_rows(RUNNERS[name](spark, odd_dir))
    expected = duck(odd_dir, QUERIES[name])
    assert_same_rows(actual, expected)
