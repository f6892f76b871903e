"""Next-hour forecasts for every active cell of the spatial job, and the dispatch list that follows from them."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tripflow.operators import evaluate as E
from tripflow.operators import features as X
from tripflow.operators import forecast as M
from tripflow.operators import risk as R
from tripflow.operators.boosting import fit_boosted
from tripflow.plans.model_job import FOREST, LABEL
from tripflow.plans.spatial_job import SpatialJob

BOOSTED = {"rounds": 180, "rate": 0.06, "max_depth": 3, "min_leaf": 20, "l2": 0.01}


class SpatialForecast:
    """Models fitted on the first 80% of hours of the spatial model table, and their predictions for the rest."""

    def __init__(self, job: SpatialJob, forest: dict = FOREST, boosted: dict = BOOSTED):
        self.job = job
        self.forest, self.boosted = forest, boosted

    @cached_property
    def rows(self) -> DataFrame:
        return M.time_split(self.job.dataset, (0.8,)).persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def train(self) -> DataFrame:
        return self.rows.filter(F.col("split") == "train")

    @cached_property
    def predictions(self) -> DataFrame:
        """A row per model and test row, stamped with the hour whose features are used (written, as are the metrics)."""
        ws, train, features = self.job.ws, self.train, M.numeric_features(self.job.dataset, exclude=("datetime", *X.TARGETS))
        if not ws.done("forecasts"):
            test = self.rows.filter(F.col("split") == "test")
            train.count()  # caches the rows before the fits share them
            trees = M.fitted_together(ws, {"linear": lambda: M.fit_least_squares(train, features, LABEL),
                                           "random_forest": lambda: M.fit_forest(train, features, LABEL, **self.forest),
                                           "boosted_trees": lambda: fit_boosted(train, features, LABEL, **self.boosted)})
            linear = trees.pop("linear")
            out = test.withColumns({"model": F.lit("linear"), "prediction": linear.predict(test)})
            for name, model in trees.items():
                out = out.unionByName(model.transform(test).withColumn("model", F.lit(name)), allowMissingColumns=True)
            ws.write(out.select("model", "datetime", "grid_id", F.col(LABEL).cast("double").alias("y_true_net_flow"),
                                F.col("prediction").cast("double").alias("y_pred_net_flow")), "forecasts")
        out = ws.spark.read.parquet(ws.path("forecasts"))
        ws.write(E.regression_metrics(out).orderBy("RMSE", "model"), "forecast_metrics")
        return out

    def dispatch(self, model: str = "boosted_trees", top: int = 10) -> DataFrame:
        """The latest hour's cells that most need bikes or room, by predicted change times past demand (written)."""
        threshold = R.risk_threshold(self.train).first()[0]
        latest = R.latest_rows(self.predictions.filter(F.col("model") == model))
        cells = self.job.dataset.select("datetime", "grid_id", "grid_center_lat", "grid_center_lng", "historical_avg_demand")
        return self.job.ws.write(dispatch_list(latest, cells, threshold, top), "dispatch")


def dispatch_list(latest: DataFrame, cells: DataFrame, threshold: float | None, top: int = 10) -> DataFrame:
    """Of each risk type the ``top`` cells by |predicted net flow| x past demand; a side with fewer stays short."""
    p = F.col("y_pred_net_flow")
    risk = F.when(p < -F.lit(threshold), "shortage_risk").when(p > F.lit(threshold), "overflow_risk")
    ranked = (latest.withColumn("risk_type", risk).filter("risk_type is not null").join(cells, ["datetime", "grid_id"])
              .withColumn("dispatch_priority", F.abs(p) * F.col("historical_avg_demand"))
              .withColumn("position", F.row_number().over(Window.partitionBy("risk_type").orderBy(F.desc("dispatch_priority"), "grid_id"))))
    return ranked.filter(F.col("position") <= top).select(
        "risk_type", "position", "datetime", "grid_id", "grid_center_lat", "grid_center_lng", p.alias("predicted_net_flow"),
        F.col("y_true_net_flow").alias("actual_net_flow"), "historical_avg_demand", "dispatch_priority")


def spatial_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour net flow of every active cell over the last 20% of hours, by least squares, a forest and boosted trees."""
    return SpatialForecast(SpatialJob(spark, data_dir)).predictions


def spatial_dispatch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The spatial job from raw trips, stops, docks and places to the dispatch list of the latest hour."""
    return SpatialForecast(SpatialJob(spark, data_dir)).dispatch()
