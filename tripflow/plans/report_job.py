"""Tables behind the charts and reports of the city and graph jobs.

Each query reuses the stage tables of :mod:`tripflow.plans.city_job` and
:mod:`tripflow.plans.graph_job` and adds one descriptive statistic from
:mod:`tripflow.operators.profile`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import forecast as M
from tripflow.operators import profile as P
from tripflow.plans.city_job import CityJob
from tripflow.plans.graph_job import GraphJob


def _jobs(spark: SparkSession, data_dir: str) -> tuple[CityJob, GraphJob]:
    return CityJob(spark, data_dir), GraphJob(spark, data_dir)


def heatmap_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekday x hour mean rentals, date x hour total rentals and weekday x hour mean |net flow|."""
    city, graph = _jobs(spark, data_dir)
    d = city.dataset
    weekday_mean = P.hour_grid(d, F.weekday("datetime"), F.col("rental_count"), "mean", "weekday_mean")
    date_sum = P.hour_grid(d, F.date_format("datetime", "yyyy-MM-dd"), F.col("rental_count"), "sum", "date_sum")
    abs_net = P.hour_grid(graph.panel, F.weekday("datetime"), F.abs("net_flow"), "mean", "weekday_abs_net")
    return weekday_mean.unionByName(date_sum).unionByName(abs_net)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """40 equal-width bins of hourly rentals and 60 of panel net flow."""
    city, graph = _jobs(spark, data_dir)
    return (P.histogram(city.dataset, "rental_count", 40, "rentals")
             .unionByName(P.histogram(graph.panel, "net_flow", 60, "net_flow")))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of rentals by hour and of persistence absolute errors by model."""
    city, graph = _jobs(spark, data_dir)
    return (P.box_stats(city.dataset, "rental_count", "hour", "hour")
             .unionByName(P.box_stats(graph.persistence, "abs_error", "model", "model")))


def density_curve(spark: SparkSession, data_dir: str, points: int = 200) -> DataFrame:
    """Kernel density of persistence forecast errors per model on a 200-point grid."""
    return P.density_curve(GraphJob(spark, data_dir).persistence, "error", "model", points)


def winsorize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel net flow clipped to [q01, q99]; absolute errors clipped per model at q98."""
    graph = GraphJob(spark, data_dir)
    net = P.clip_quantiles(graph.panel.select("datetime", "grid_id", "net_flow"), "net_flow", 0.01, 0.99)
    net = net.select(F.lit("net_flow").alias("series"), F.lit(None).cast("string").alias("model"), "datetime",
                     "grid_id", F.col("net_flow").cast("double").alias("value"), "clipped")
    err = P.clip_quantiles(graph.persistence.select("model", "datetime", "grid_id", "abs_error"), "abs_error",
                           None, 0.98, by=["model"])
    err = err.select(F.lit("abs_error").alias("series"), "model", "datetime", "grid_id",
                     F.col("abs_error").alias("value"), "clipped")
    return net.unionByName(err)


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """count, mean, std, min, quartiles and max of every numeric model-table column, to 2 decimals."""
    d = GraphJob(spark, data_dir).dataset
    cols = M.numeric_features(d, exclude=("datetime", "grid_id"))
    return P.describe(d, cols)


def spatial_correlation(spark: SparkSession, data_dir: str, top: int = 13) -> DataFrame:
    """Across cells: correlation of each feature's cell mean with the cell's mean |net flow|."""
    d = GraphJob(spark, data_dir).dataset
    return P.cross_cell_correlation(d, M.numeric_features(d), F.abs(F.col("net_flow")).cast("double"), top=top)
