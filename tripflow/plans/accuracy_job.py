"""Accuracy over time and against observed stock."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators import evaluate as E
from tripflow.operators import forecast as M
from tripflow.operators import risk as R
from tripflow.operators.backtest import rolling_ridge
from tripflow.plans.graph_job import GraphJob
from tripflow.plans.model_job import BOOSTED, LABEL, ModelJob
from tripflow.plans.spatial_job import station_hourly_availability

MONTH = "month_of_target"


def rolling_backtest(spark: SparkSession, data_dir: str, boosting: dict = BOOSTED, workers: int = 3) -> DataFrame:
    """Test metrics of every month but the first, for models fitted to all earlier months (written).

    A row belongs to the month of the hour that it predicts.  All ridge folds are solved from one pass over the rows; boosted
    trees are fitted for each fold, a few folds at a time.
    """
    job = ModelJob(spark, data_dir)
    rows = job.dataset.withColumn(MONTH, F.date_format(F.col("datetime") + F.expr("INTERVAL 1 HOUR"), "yyyy-MM")).persist()
    folds = rolling_ridge(rows, job.features, LABEL)

    def predictions(month: str, model: str, guess, test: DataFrame) -> DataFrame:
        return test.select(F.lit(month).alias("month"), F.lit(model).alias("model"), F.col(LABEL).cast("double").alias("y_true_net_flow"), guess.cast("double").alias("y_pred_net_flow"))

    def fold(month: str) -> DataFrame:
        test = rows.where(F.col(MONTH) == month)
        trees = M.fitted(job.ws, f"models/backtest/{month}", lambda: M.fit_boosted(rows.where(F.col(MONTH) < month), job.features, LABEL, **boosting))
        return (predictions(month, "last_hour", F.col("net_flow"), test)
                .unionAll(predictions(month, "ridge", folds[month][1].predict(test), test))
                .unionAll(predictions(month, "boosted_trees", F.col("prediction"), trees.transform(test))))

    with ThreadPoolExecutor(max_workers=workers) as pool:
        parts = list(pool.map(fold, folds))
    empty = spark.createDataFrame([], "month string, model string, y_true_net_flow double, y_pred_net_flow double")
    scored = reduce(DataFrame.unionAll, parts, empty)
    sizes = spark.createDataFrame([(month, n) for month, (n, _) in folds.items()], "month string, train_rows long")
    tested = scored.groupBy("month", "model").agg(F.count("*").alias("test_rows"))
    out = E.regression_metrics(scored, by=("month", "model")).join(tested, ["month", "model"]).join(sizes, "month")
    out = job.ws.write(out.select("month", "model", "train_rows", "test_rows", *E.METRICS), "rolling_backtest")
    rows.unpersist()
    return out


def risk_against_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every classified test prediction whose cell has dock reports in that hour, and whether stock bore it out."""
    job = GraphJob(spark, data_dir)
    return R.risk_against_stock(R.classify_risk(job.last_hour, job.threshold), station_hourly_availability(spark, data_dir), job.docks, job.grid_size)
