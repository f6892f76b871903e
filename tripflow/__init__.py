"""tripflow: spatio-temporal bike-share flow analytics on Apache Spark.

The library turns raw trip records and city feeds (weather, transit stops,
dock status, points of interest) into hourly demand tables, dense
hour-by-cell flow panels, region graphs, next-hour forecasts and dispatch
risk rankings.  Every operator is a plain function over Spark DataFrames or
Columns, so Catalyst can prune, push down and plan the whole job.

Modules
-------
functions   scalar Column expressions (grid cells, distances, calendar)
sources     table readers, JSON feed parsers, archive landing, sinks
operators   cleaning, aggregation, spatial joins, windows, graph, models,
            evaluation, dispatch risk and descriptive statistics
plans       the composed jobs (graph, spatial and city) with stage outputs
streaming   continuous and restartable incremental trip processing
"""

from tripflow.session import build_session, scratch_root

__all__ = ["build_session", "scratch_root"]
