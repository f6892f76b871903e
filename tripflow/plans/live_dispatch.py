"""The live run: forecast the coming hour with a saved model and list where to add or remove bikes."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import risk as R
from tripflow.plans.model_job import SCALE, GraphForecast, ModelJob, graph_predictions, with_scale


def next_hour_dispatch(spark: SparkSession, data_dir: str, model_dir: str | None = None) -> DataFrame:
    """Forecast, risk and action of every chosen cell in the hour after the last observed one (written).

    ``model_dir`` is the folder ``models`` that an earlier graph forecast wrote: its trees and scaling values are loaded and
    nothing is fitted.  Without it the model saved in this application's run folder is used, and trained first if there is none.
    """
    job = ModelJob(spark, data_dir)
    graph = GraphForecast(job)
    if model_dir:
        model, scale = PipelineModel.load(f"{model_dir}/graph"), spark.read.parquet(f"{model_dir}/{SCALE}")
    else:
        model, scale = graph.model, graph.scale
    forecast = graph_predictions(model, with_scale(graph.rows.where(F.col("label").isNull()), scale))
    scored = R.risk_scores(R.classify_risk(forecast, job.threshold), job.demand, job.cell_features)
    return job.ws.write(scored.select("datetime", "grid_id", "grid_center_lat", "grid_center_lng", "predicted_net_flow", "risk_type",
                                      "dispatch_priority", "congestion_score", "suggested_action"), "next_hour_dispatch")
