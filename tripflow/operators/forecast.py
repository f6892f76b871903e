"""Chronological splits, scaling, targets and next-hour forecasts.

Linear models are solved exactly from the normal equations: each partition
forms its partial X'X and X'y with NumPy over Arrow batches, Spark sums the
partials, and only the p x p total (p = feature count) reaches the driver,
where the small system is solved.  Tree models use Spark MLlib; boosted trees
for large tables have a module of their own.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from tripflow.operators.boosting import BoostedTrees
from tripflow.operators.features import TARGETS

KEYS = ("datetime", "grid_id")
STD_FLOOR = 1e-6


def numeric_features(df: DataFrame, exclude=KEYS + tuple(TARGETS)) -> list[str]:
    """Every numeric column except keys and targets, in column order."""
    kinds = ("double", "float", "long", "integer", "short", "byte")
    return [f.name for f in df.schema.fields if f.name not in exclude and f.dataType.typeName() in kinds]


# ---------------------------------------------------------------- splits

def split_cutoffs(df: DataFrame, ratios=(0.70, 0.85), col: str = "datetime"):
    """Times at positions floor(n * r) of the n sorted distinct times (double arithmetic), or None."""
    hours = df.select(col).distinct()
    n = hours.count()
    cuts = [int(n * r) for r in ratios]
    ranked = hours.withColumn("_p", F.row_number().over(Window.orderBy(col)) - 1)
    wanted = ranked.filter(F.col("_p").isin(*cuts)).collect()
    at = {r["_p"]: r[col] for r in wanted}
    return [at.get(c) for c in cuts]


def split_label(cutoffs, col: str = "datetime", names=("train", "validation", "test")) -> Column:
    """Label rows by time: before the first cut is train, then validation, then test."""
    from tripflow.operators.flows import ntz_literal
    expr = None
    for cut, name in zip(cutoffs, names):
        if cut is None:
            continue
        cond = F.col(col) < ntz_literal(cut)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    last = names[len(cutoffs)]
    return F.lit(last) if expr is None else expr.otherwise(F.lit(last))


def time_split(df: DataFrame, ratios=(0.70, 0.85), col: str = "datetime") -> DataFrame:
    """Add ``split``: train / validation / test over the sorted distinct times."""
    names = ("train", "validation", "test") if len(ratios) == 2 else ("train", "test")
    cutoffs = split_cutoffs(df, ratios, col)
    # With fewer cuts than parts, positions past n are empty parts.
    return df.withColumn("split", split_label(cutoffs, col, names))


# ---------------------------------------------------------------- scaling

def train_stats(df: DataFrame, features: list[str], train: Column) -> dict[str, tuple[float, float]]:
    """Mean and population deviation of each feature over training rows; a deviation below 1e-6 counts as 1."""
    rows = df.filter(train)
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"m__{f}"), F.stddev_pop(f).alias(f"s__{f}")]
    r = rows.agg(*aggs).first().asDict()
    stats = {}
    for f in features:
        m, s = r[f"m__{f}"], r[f"s__{f}"]
        m = 0.0 if m is None else float(m)
        s = 1.0 if s is None or s < STD_FLOOR or math.isnan(s) else float(s)
        stats[f] = (m, s)
    return stats


def standardize_columns(df: DataFrame, stats: dict[str, tuple[float, float]]) -> DataFrame:
    """Replace each feature by its z-score under ``stats``."""
    return df.select(*[((F.col(c) - F.lit(stats[c][0])) / F.lit(stats[c][1])).alias(c) if c in stats else F.col(c)
                       for c in df.columns])


def standardize_long(df: DataFrame, stats: dict[str, tuple[float, float]], keys=KEYS) -> DataFrame:
    """One row per input row and feature with its z-score."""
    wide = standardize_columns(df.select(*keys, *stats.keys()), stats)
    return wide.unpivot(list(keys), list(stats.keys()), "feature", "value").select(
        *keys, "feature", F.col("value").cast("double").alias("value"))


def residual_target(df: DataFrame, train: Column) -> DataFrame:
    """delta = next-hour net flow - net flow, z-scored per cell on training rows."""
    d = df.withColumn("delta", F.col("net_flow_next_hour") - F.col("net_flow").cast("double"))
    stats = (d.filter(train).groupBy("grid_id")
              .agg(F.avg("delta").alias("cell_mean"), F.stddev_pop("delta").alias("cell_std")))
    stats = stats.select("grid_id", "cell_mean",
                         F.when(F.col("cell_std").isNull() | (F.col("cell_std") < STD_FLOOR), F.lit(1.0))
                          .otherwise(F.col("cell_std")).alias("cell_std"))
    out = d.join(stats, "grid_id", "left").fillna({"cell_mean": 0.0, "cell_std": 1.0})
    return out.withColumn("target_z", (F.col("delta") - F.col("cell_mean")) / F.col("cell_std"))


# ---------------------------------------------------------------- prediction tables

def prediction_rows(df: DataFrame, model: str, pred: Column, truth: str = "net_flow_next_hour",
                    with_errors: bool = True) -> DataFrame:
    """Long prediction rows stamped at the target hour (feature hour + 1)."""
    out = df.select(F.lit(model).alias("model"),
                    (F.col("datetime") + F.expr("INTERVAL 1 HOUR")).alias("datetime"), "grid_id",
                    F.col(truth).cast("double").alias("y_true_net_flow"),
                    pred.cast("double").alias("y_pred_net_flow"))
    if with_errors:
        out = (out.withColumn("error", F.col("y_pred_net_flow") - F.col("y_true_net_flow"))
                  .withColumn("abs_error", F.abs(F.col("error"))))
    return out


def persistence_forecast(test_rows: DataFrame, lag23: DataFrame) -> DataFrame:
    """'last_hour' predicts the current net flow; 'same_hour_yesterday' the value 23 rows earlier."""
    last = prediction_rows(test_rows, "last_hour", F.col("net_flow"))
    yday = test_rows.join(lag23, ["datetime", "grid_id"], "inner").filter(F.col("net_flow_lag_23").isNotNull())
    return last.unionByName(prediction_rows(yday, "same_hour_yesterday", F.col("net_flow_lag_23")))


# ---------------------------------------------------------------- linear models

@dataclass
class LinearModel:
    """Intercept and coefficients of a fitted linear model over named features."""

    features: list[str]
    intercept: float
    coefficients: list[float]
    kind: str = "linear"
    extra: dict = field(default_factory=dict)

    def predict(self, df: DataFrame, floor: float | None = None) -> Column:
        expr = F.lit(self.intercept)
        for f, b in zip(self.features, self.coefficients):
            if b != 0.0:
                expr = expr + F.lit(b) * F.col(f).cast("double")
        return F.greatest(expr, F.lit(floor)) if floor is not None else expr

    def to_json(self) -> str:
        return json.dumps({"kind": self.kind, "features": self.features, "intercept": self.intercept,
                           "coefficients": self.coefficients, "extra": self.extra})

    @staticmethod
    def from_json(text: str) -> "LinearModel":
        d = json.loads(text)
        return LinearModel(d["features"], d["intercept"], d["coefficients"], d["kind"], d["extra"])


_GRAM_SCHEMA = StructType([StructField("n", LongType()), StructField("xtx", ArrayType(DoubleType())),
                           StructField("xty", ArrayType(DoubleType())), StructField("yy", DoubleType())])


def column_means(df: DataFrame, cols: list[str]) -> np.ndarray:
    """Means of ``cols`` in one aggregate (0 for an empty input)."""
    r = df.agg(*[F.avg(F.col(c).cast("double")).alias(f"m{i}") for i, c in enumerate(cols)]).first()
    return np.array([0.0 if r[f"m{i}"] is None else float(r[f"m{i}"]) for i in range(len(cols))])


def gram(df: DataFrame, features: list[str], label: str):
    """Centred cross products of the features and the label.

    A first aggregate finds the means; each partition then sums
    ``(x - mean)(x - mean)'`` and ``(x - mean)(y - mean_y)`` with NumPy over
    Arrow batches; the partials are summed by Spark, and only the p x p total
    reaches the driver.  Centring before summing keeps the small variances of features
    with large means (latitudes, distances) exact to double precision.
    Returns ``(n, mean_x, mean_y, sxx, sxy)``.
    """
    p = len(features)
    means = column_means(df, [*features, label])
    mx, my = means[:p], float(means[p])

    def partials(batches):
        import pandas as pd
        xtx = np.zeros((p, p))
        xty = np.zeros(p)
        yy = 0.0
        n = 0
        for b in batches:
            if len(b) == 0:
                continue
            x = np.column_stack([b[f].to_numpy(dtype=float) for f in features]) - mx
            y = b[label].to_numpy(dtype=float) - my
            xtx += x.T @ x
            xty += x.T @ y
            yy += float(y @ y)
            n += len(b)
        yield pd.DataFrame({"n": [n], "xtx": [xtx.ravel().tolist()], "xty": [xty.tolist()], "yy": [yy]})

    cols = [F.col(f).cast("double").alias(f) for f in features] + [F.col(label).cast("double").alias(label)]
    parts = df.select(*cols).mapInPandas(partials, _GRAM_SCHEMA)
    # Partials are summed entry by entry in Spark, so the driver receives p^2 + p + 1 numbers
    # however many partitions the table has.
    entries = parts.select(F.posexplode(F.concat(F.array(F.col("n").cast("double")), "xty", "xtx")).alias("k", "v"))
    sums = {r["k"]: r["s"] for r in entries.groupBy("k").agg(F.sum("v").alias("s")).collect()}
    flat = np.array([sums.get(k, 0.0) for k in range(1 + p + p * p)])
    n = int(round(flat[0]))
    sxy = flat[1:1 + p]
    sxx = flat[1 + p:].reshape(p, p)
    return n, mx, my, sxx, sxy


def fit_least_squares(df: DataFrame, features: list[str], label: str) -> LinearModel:
    """Ordinary least squares with intercept; the minimum-norm solution when features are collinear."""
    n, mx, my, sxx, sxy = gram(df, features, label)
    if n == 0:
        return LinearModel(features, 0.0, [0.0] * len(features), "linear")
    scale = np.sqrt(np.clip(np.diag(sxx), 0, None))
    scale[scale < 1e-12] = 1.0
    beta_s = np.linalg.lstsq(sxx / np.outer(scale, scale), sxy / scale, rcond=1e-12)[0]
    beta = beta_s / scale
    b0 = my - float(mx @ beta)
    return LinearModel(features, float(b0), [float(b) for b in beta], "linear")


def fit_ridge(df: DataFrame, features: list[str], label: str, alpha: float = 1.0) -> LinearModel:
    """Minimise sum (y - b0 - b.x)^2 + alpha * |b|^2 with an unpenalised intercept."""
    n, mx, my, sxx, sxy = gram(df, features, label)
    if n == 0:
        return LinearModel(features, 0.0, [0.0] * len(features), "ridge")
    beta = np.linalg.solve(sxx + alpha * np.eye(len(features)), sxy)
    b0 = my - float(mx @ beta)
    return LinearModel(features, float(b0), [float(b) for b in beta], "ridge", {"alpha": alpha})


# ---------------------------------------------------------------- forests and saved models

def assemble(features: list[str], output: str = "features"):
    from pyspark.ml.feature import VectorAssembler
    return VectorAssembler(inputCols=features, outputCol=output, handleInvalid="keep")


def fit_forest(train: DataFrame, features: list[str], label: str, num_trees: int = 120, min_leaf: int = 3,
               subset: str = "sqrt", max_depth: int = 10, seed: int = 42, memory_mb: int = 1024):
    """Random forest regression pipeline (assembler + forest).

    A task holds up to ``memory_mb`` of split statistics at once; with less, the nodes of a level take more passes.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import RandomForestRegressor
    rf = RandomForestRegressor(featuresCol="features", labelCol=label, numTrees=num_trees,
                               minInstancesPerNode=min_leaf, featureSubsetStrategy=subset, maxDepth=max_depth,
                               seed=seed, subsamplingRate=1.0, bootstrap=True, maxMemoryInMB=memory_mb,
                               cacheNodeIds=True)
    return Pipeline(stages=[assemble(features), rf]).fit(train.select(*features, F.col(label).cast("double")))


def fit_boosted(train: DataFrame, features: list[str], label: str, rounds: int = 180, rate: float = 0.06,
                max_depth: int = 5, seed: int = 42, validation: str | None = None, tol: float = 1e-4,
                min_leaf: int = 1, rows_per_task: int = 100_000):
    """Gradient-boosted regression trees on squared error.

    MLlib's boosting has no L2 leaf penalty.  ``validation`` names a boolean
    column of rows that only measure the loss, which switches on early
    stopping; without it every row is fitted and every round runs.  Each
    round is a few small jobs, so the rows are gathered into few partitions.
    """
    from pyspark.ml import Pipeline
    from pyspark.ml.regression import GBTRegressor
    kw = {}
    cols = [*features, F.col(label).cast("double")]
    if validation:
        kw = {"validationIndicatorCol": validation, "validationTol": tol}
        cols.append(validation)
    gbt = GBTRegressor(featuresCol="features", labelCol=label, maxIter=rounds, stepSize=rate, maxDepth=max_depth,
                       seed=seed, lossType="squared", minInstancesPerNode=min_leaf,
                       cacheNodeIds=True, checkpointInterval=20, maxMemoryInMB=1024, **kw)
    tasks = max(1, -(-train.count() // rows_per_task))
    return Pipeline(stages=[assemble(features), gbt]).fit(train.select(*cols).coalesce(tasks))


def save_model(spark, model, path: str) -> None:
    """Linear models and boosted trees become one line of JSON, MLlib pipelines use their own writer."""
    if hasattr(model, "to_json"):
        spark.createDataFrame([(model.to_json(),)], "model string").coalesce(1).write.mode("overwrite").text(path)
    else:
        model.write().overwrite().save(path)


def load_json_model(spark, path: str) -> LinearModel | BoostedTrees:
    text = spark.read.text(path).first()[0]
    return (BoostedTrees if json.loads(text)["kind"] == "boosted" else LinearModel).from_json(text)


def fitted(ws, name: str, fit):
    """The model saved as ``name`` in the workspace, else ``fit()``, saved there first.

    A job restarted in the same run reuses a finished fit.
    """
    from pyspark.ml import PipelineModel
    path = ws.path(name)
    if ws.marked(name):
        return PipelineModel.load(path) if ws.has(f"{name}/metadata") else load_json_model(ws.spark, path)
    model = fit()
    save_model(ws.spark, model, path)
    ws.mark(name)
    return model


def fitted_together(ws, fits: dict[str, Callable]) -> dict:
    """The models of ``fits`` by name, fitted side by side.

    Boosting is a long row of small jobs that leave most cores idle; the other fits use them meanwhile.
    """
    with ThreadPoolExecutor(max(1, len(fits))) as pool:
        return dict(zip(fits, pool.map(lambda name: fitted(ws, f"models/{name}", fits[name]), fits)))
