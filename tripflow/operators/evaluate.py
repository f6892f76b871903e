"""Forecast scoring: metrics, breakdowns, gains, density grids, importance and ablation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.sources.tables import versions, write_table

METRICS = ["MAE", "RMSE", "R2", "MAPE", "sMAPE"]


def regression_metrics(pred: DataFrame, by=("model",), truth: str = "y_true_net_flow",
                       guess: str = "y_pred_net_flow") -> DataFrame:
    """MAE, RMSE, R2, MAPE and sMAPE per group, wide.

    R2 of a constant truth is 1 when every error is 0, else 0.  MAPE and
    sMAPE floor their denominators at 1.
    """
    e = F.col(guess) - F.col(truth)
    agg = pred.groupBy(*by).agg(
        F.avg(F.abs(e)).alias("MAE"),
        F.sqrt(F.avg(e * e)).alias("RMSE"),
        F.sum(e * e).alias("_sse"),
        (F.var_pop(truth) * F.count(F.lit(1))).alias("_sst"),
        (100 * F.avg(F.abs(e) / F.greatest(F.abs(F.col(truth)), F.lit(1.0)))).alias("MAPE"),
        (100 * F.avg(2 * F.abs(e) / F.greatest(F.abs(F.col(truth)) + F.abs(F.col(guess)), F.lit(1.0)))).alias("sMAPE"))
    r2 = (F.when(F.col("_sst") > 0, 1 - F.col("_sse") / F.col("_sst"))
           .when(F.col("_sse") == 0, F.lit(1.0)).otherwise(F.lit(0.0)))
    return agg.select(*by, "MAE", "RMSE", r2.alias("R2"), "MAPE", "sMAPE")


def metrics_long(metrics: DataFrame, by=("model",)) -> DataFrame:
    """Wide metrics to ``(model, metric, value)`` rows."""
    return metrics.unpivot(list(by), METRICS, "metric", "value").select(
        *by, "metric", F.col("value").cast("double").alias("value"))


def error_breakdown(pred: DataFrame) -> DataFrame:
    """Per model, weekday (Monday 0) and hour of the target time; weekday null rows cover all weekdays."""
    d = pred.withColumn("hour", F.hour("datetime")).withColumn("weekday", F.weekday("datetime"))
    stats = [F.count(F.lit(1)).alias("n"), F.avg("abs_error").alias("mae"), F.sqrt(F.avg(F.col("error") ** 2)).alias("rmse")]
    by_day = d.groupBy("model", "weekday", "hour").agg(*stats)
    all_days = d.groupBy("model", "hour").agg(*stats).withColumn("weekday", F.lit(None).cast("int"))
    return by_day.unionByName(all_days).select("model", "weekday", "hour", "n", "mae", "rmse")


def model_gain(metrics: DataFrame, model: str) -> DataFrame:
    """Percentage RMSE reduction of ``model`` over each other model, and whether it is best or tied."""
    r = {row["model"]: row["RMSE"] for row in metrics.select("model", "RMSE").collect()}
    mine = r.get(model)
    best = min(v for v in r.values() if v is not None) if r else None
    tied = mine is not None and best is not None and mine <= best + 1e-9
    others = metrics.filter(F.col("model") != model).select("model", "RMSE")
    gain = F.when(F.col("RMSE") == 0, F.lit(None)).otherwise(100 * (F.col("RMSE") - F.lit(mine)) / F.col("RMSE"))
    return others.select(F.col("model").alias("other_model"), gain.cast("double").alias("gain_pct"),
                         F.lit(tied).alias("best_or_tied"))


def prediction_density(pred: DataFrame, bins: int = 55, lo_q: float = 0.01, hi_q: float = 0.99,
                       truth: str = "y_true_net_flow", guess: str = "y_pred_net_flow") -> DataFrame:
    """Counts of (actual bin, predicted bin) inside the joint central range."""
    q = pred.agg(F.percentile(truth, lo_q), F.percentile(guess, lo_q),
                 F.percentile(truth, hi_q), F.percentile(guess, hi_q)).first()
    if q[0] is None:
        return pred.sparkSession.createDataFrame([], "true_bin int, pred_bin int, count bigint")
    lo, hi = min(q[0], q[1]), max(q[2], q[3])
    inside = pred.filter(F.col(truth).between(lo, hi) & F.col(guess).between(lo, hi))
    span = hi - lo
    def b(c):
        if span == 0:
            return F.lit(0)
        return F.least(F.floor((F.col(c) - F.lit(lo)) / F.lit(span) * bins), F.lit(bins - 1)).cast("int")
    return inside.groupBy(b(truth).alias("true_bin"), b(guess).alias("pred_bin")).agg(F.count(F.lit(1)).alias("count"))


def rank_importance(imp: DataFrame, top: int = 20, by: str = "source") -> DataFrame:
    """Floor at 0, min-rank per source descending, keep the top, scale by the source's maximum (0 counts as 1)."""
    d = imp.withColumn("importance", F.greatest(F.col("importance"), F.lit(0.0)))
    d = d.withColumn("rank", F.rank().over(Window.partitionBy(by).orderBy(F.desc("importance"))).cast("int"))
    d = d.filter(F.col("rank") <= top)
    mx = F.max("importance").over(Window.partitionBy(by))
    d = d.withColumn("importance", F.col("importance") / F.when(mx == 0, F.lit(1.0)).otherwise(mx))
    return d.select("feature", "importance", by, "rank")


def ablation_verdict(ablation: DataFrame, margin: float = 0.25) -> DataFrame:
    """Best RMSE per feature set, its gap to the full set, and whether the gap exceeds ``margin``."""
    best = ablation.groupBy("feature_set").agg(F.min("RMSE").alias("best_rmse"))
    full = best.filter(F.col("feature_set") == "full").select(F.col("best_rmse").alias("_full"))
    full_v = full.first()
    full_rmse = full_v[0] if full_v else None
    gap = F.col("best_rmse") - F.lit(full_rmse)
    return best.select("feature_set", "best_rmse", gap.cast("double").alias("gap"),
                       F.coalesce(gap > margin, F.lit(False)).alias("keep"))


def store_metrics(metrics: DataFrame, path: str) -> DataFrame:
    """Replace the rows of the same models in the metrics table at ``path`` and return the whole table.

    Each call writes a new version beside the earlier ones, which stay as they are, so that a job cut short loses nothing
    and readers never see half a table.
    """
    spark = metrics.sparkSession
    _, newest = versions(spark, path)
    merged = metrics.select("model", *METRICS)
    if newest:
        merged = merged.unionByName(read_metrics(spark, path).join(merged.select("model"), "model", "left_anti"))
    write_table(merged.coalesce(1), f"{path}/version={versions(spark, path)[0] + 1}")
    return read_metrics(spark, path)


def read_metrics(spark: SparkSession, path: str) -> DataFrame:
    """The newest complete version of the metrics table at ``path``: one row per model."""
    return spark.read.parquet(f"{path}/version={versions(spark, path)[1]}").select("model", *METRICS)


def upsert_metrics(existing: DataFrame, new: DataFrame) -> DataFrame:
    """Replace stored rows of the models in ``new``, keep the others, order by RMSE then model."""
    if "notes" not in new.columns:
        new = new.withColumn("notes", F.lit(None).cast("string"))
    if "notes" not in existing.columns:
        existing = existing.withColumn("notes", F.lit(None).cast("string"))
    cols = ["model", *METRICS, "notes"]
    kept = existing.select(*cols).join(new.select("model"), "model", "left_anti")
    return kept.unionByName(new.select(*cols)).orderBy(F.asc_nulls_last("RMSE"), F.asc("model"))


def rank_models(metrics: DataFrame) -> DataFrame:
    """rank by RMSE ascending, ties by model name; best is rank 1 only (one row per model)."""
    w = Window.orderBy(F.asc_nulls_last("RMSE"), F.asc("model"))
    ranked = metrics.withColumn("rank", F.row_number().over(w).cast("int"))
    return ranked.select("model", *METRICS, "rank", (F.col("rank") == 1).alias("best"))


def shuffled_features(rows: DataFrame, keys: list[str], features: list[str], repeats: int, seed: int,
                      rows_per_bucket: int = 1_000_000) -> DataFrame:
    """Each row ``repeats`` times, with the features of another row as the struct ``donor``.

    The donor is the next row in a random order of all rows, the first after the last, so every row gives its features
    once per repeat.  The order is cut into ranges of about ``rows_per_bucket`` rows, which only spreads the work.
    """
    bits = max(0, (rows.count() // rows_per_bucket).bit_length())
    copies = rows.withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    copies = copies.withColumn("_order", F.shiftrightunsigned(F.xxhash64(*keys, "rep", F.lit(seed)), 1))
    copies = copies.withColumn("_range", F.shiftright("_order", 63 - bits)).withColumn("_own", F.struct(*features))
    order = ["_order", *keys]
    firsts = copies.groupBy("rep", "_range").agg(F.min_by("_own", F.struct(*order)).alias("_first"))
    along = Window.partitionBy("rep").orderBy("_range")  # a row for each range
    every = along.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("rep", "_range", F.coalesce(F.lead("_first").over(along), F.first("_first").over(every)).alias("_after"))
    following = F.lead("_own").over(Window.partitionBy("rep", "_range").orderBy(*order))
    return (copies.withColumn("_next", following).join(after, ["rep", "_range"])
            .withColumn("donor", F.coalesce("_next", "_after")).drop("_order", "_range", "_own", "_next", "_after"))


def permutation_increase(model, test: DataFrame, features: list[str], label: str, repeats: int = 5,
                         seed: int = 42, keys: tuple[str, ...] = ("datetime", "grid_id")) -> DataFrame:
    """Mean test RMSE increase when each feature is permuted across all test rows, ``repeats`` times.

    The features of one repeat share a permutation, so only ``repeats`` copies of the test rows are shuffled; the copy
    for each feature is made just before the model scores it.
    """
    base = test.select(*keys, *[F.col(f).cast("double").alias(f) for f in features], F.col(label).cast("double"))
    copies = shuffled_features(base, list(keys), features, repeats, seed).withColumn(
        "feature", F.explode(F.array(*map(F.lit, features))))
    permuted = copies.select("feature", "rep", label, *[
        F.when(F.col("feature") == f, F.col("donor")[f]).otherwise(F.col(f)).alias(f) for f in features])
    rmse = F.sqrt(F.avg((F.col("prediction") - F.col(label)) ** 2))
    before = model.transform(base).agg(rmse).first()[0]
    return (model.transform(permuted).groupBy("feature", "rep").agg(rmse.alias("rmse"))
            .groupBy("feature").agg(F.avg(F.col("rmse") - F.lit(before)).alias("importance")))
