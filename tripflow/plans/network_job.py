"""The graph job's spatio-temporal network: training, test forecasts and stored scores."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import evaluate as E
from tripflow.operators import features as X
from tripflow.operators import forecast as M
from tripflow.operators.graph_network import GraphNetwork, fit_graph_network, graph_network_forecasts
from tripflow.plans.graph_job import GraphJob

LOOKBACK = 24
MODEL = "graph_network"


class NetworkJob(GraphJob):
    """The graph job with a graph network over all chosen cells."""

    @cached_property
    def nodes(self) -> DataFrame:
        return self.ws.write(X.node_features(self.panel, self.cell_features), "node_features")

    @cached_property
    def network_cuts(self) -> list:
        """First validation and test hour, over the hours that a full lookback window precedes."""
        first = self.panel.agg(F.min("datetime") + F.expr(f"INTERVAL {LOOKBACK} HOURS")).first()[0]
        hours = self.panel.select("datetime").distinct()
        return M.split_cutoffs(hours.where(F.col("datetime") >= F.lit(first).cast("timestamp_ntz"))) if first else [None, None]

    @cached_property
    def network(self) -> GraphNetwork:
        """The trained network, saved with its loss per round."""
        path = self.ws.path("models/graph_network")
        if not self.ws.marked("models/graph_network"):
            network, losses = fit_graph_network(self.nodes, self.norm, X.NODE_FEATURES, "net_flow", self.network_cuts)
            self.ws.write(self.spark.createDataFrame(losses, "round int, train_loss double, validation_loss double"), "graph_network_loss")
            network.save(self.spark, path)
            self.ws.mark("models/graph_network")
        return GraphNetwork.load(self.spark, path)

    @cached_property
    def network_predictions(self) -> DataFrame:
        """Forecasts of all test hours (written); their scores replace the model's row in the metrics table."""
        if self.network_cuts[1] is None:
            rows = self.spark.createDataFrame([], "datetime timestamp_ntz, grid_id string, label double, forecast double")
        else:
            rows = graph_network_forecasts(self.network, self.nodes).where(
                (F.col("datetime") >= F.lit(self.network_cuts[1]).cast("timestamp_ntz")) & F.col("label").isNotNull())
        error = F.col("forecast") - F.col("label")
        out = self.ws.write(rows.select(F.lit(MODEL).alias("model"), "datetime", "grid_id", F.col("label").alias("y_true_net_flow"),
                                        F.col("forecast").alias("y_pred_net_flow"), error.alias("error"), F.abs(error).alias("abs_error")), "graph_network_predictions")
        E.store_metrics(E.regression_metrics(out), self.ws.path("metrics"))
        return out


def graph_network_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour net flow of every test hour and chosen cell, by the trained graph network."""
    return NetworkJob(spark, data_dir).network_predictions
