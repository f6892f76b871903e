"""Next-hour forecasts of the graph job and their comparison, importance and ablation.

``ModelJob`` extends the graph job's stages with fitted models.  Linear
models are solved exactly from distributed cross products; tree models are
Spark MLlib pipelines trained on the cached training rows.  Every fitted
model is saved below the run folder, every prediction table is written in
long form, and the metrics table is merged by model name.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from tripflow.operators import evaluate as E
from tripflow.operators import features as X
from tripflow.operators import forecast as M
from tripflow.operators import graph as G
from tripflow.operators.windows import next_value, series_window
from tripflow.plans.graph_job import GraphJob

LABEL = "net_flow_next_hour"
PRED_COLUMNS = ["model", "datetime", "grid_id", "y_true_net_flow", "y_pred_net_flow"]

# Feature groups of the ablation study.
TEMPORAL = X.CALENDAR + X.CYCLIC
GEO = ["grid_center_lat", "grid_center_lng"]
SUBWAY = list(X.TRANSIT_FEATURES)

# Tree settings: forest of 120 trees, leaf >= 3, sqrt features; boosting of 180 rounds at rate 0.06
# over all training rows, with shallow trees and leaves of >= 20 rows.
FOREST = {"num_trees": 120, "min_leaf": 3, "subset": "sqrt", "max_depth": 10, "seed": 42}
BOOSTED = {"rounds": 180, "rate": 0.06, "max_depth": 3, "min_leaf": 20, "seed": 42}


def history_features(features: list[str]) -> list[str]:
    """Lags and trailing statistics; the counts of the current hour belong to no group but the full set."""
    return [f for f in features if "_lag_" in f or "_rolling_" in f]


class ModelJob(GraphJob):
    """The graph job with fitted next-hour forecasts."""

    @cached_property
    def fit_rows(self) -> DataFrame:
        """Model table with its split, cached once for every fit."""
        return self.split.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def train(self) -> DataFrame:
        return self.fit_rows.filter(F.col("split") == "train")

    @cached_property
    def scored_rows(self) -> DataFrame:
        """Validation and test rows, the rows every model predicts."""
        return self.fit_rows.filter(F.col("split") != "train")

    @cached_property
    def test(self) -> DataFrame:
        return self.fit_rows.filter(F.col("split") == "test")

    # ------------------------------------------------------------ linear models
    @cached_property
    def linear_model(self) -> M.LinearModel:
        return M.fitted(self.ws, "models/linear", lambda: M.fit_least_squares(self.train, self.features, LABEL))

    @cached_property
    def standardized(self) -> DataFrame:
        """Model rows with every feature replaced by its training z-score."""
        return M.standardize_columns(self.fit_rows, self.stats)

    @cached_property
    def ridge_model(self) -> M.LinearModel:
        train = self.standardized.filter(F.col("split") == "train")
        return M.fitted(self.ws, "models/ridge", lambda: M.fit_ridge(train, self.features, LABEL, alpha=1.0))

    def linear_predictions(self) -> DataFrame:
        rows = self.scored_rows
        return M.prediction_rows(rows, "linear", self.linear_model.predict(rows), with_errors=False)

    def ridge_predictions(self, rows: DataFrame | None = None) -> DataFrame:
        rows = rows if rows is not None else self.standardized.filter(F.col("split") != "train")
        return M.prediction_rows(rows, "ridge", self.ridge_model.predict(rows), with_errors=False)

    # ------------------------------------------------------------ tree models
    def fit_forest(self, features: list[str], name: str):
        return M.fitted(self.ws, f"models/{name}", lambda: M.fit_forest(self.train, features, LABEL, **FOREST))

    def fit_boosted(self, features: list[str], name: str):
        return M.fitted(self.ws, f"models/{name}", lambda: M.fit_boosted(self.train, features, LABEL, **BOOSTED))

    @cached_property
    def forest_model(self):
        return self.fit_forest(self.features, "random_forest")

    @cached_property
    def boosted_model(self):
        return self.fit_boosted(self.features, "boosted_trees")

    def tree_predictions(self, model, name: str, rows: DataFrame | None = None) -> DataFrame:
        rows = rows if rows is not None else self.scored_rows
        out = model.transform(rows.select("datetime", "grid_id", *self.features, LABEL))
        return M.prediction_rows(out, name, F.col("prediction"), with_errors=False)

    # ------------------------------------------------------------ comparison
    @cached_property
    def test_predictions(self) -> DataFrame:
        """Test predictions of every baseline, long form (written)."""
        test_z = self.standardized.filter(F.col("split") == "test")
        parts = [self.ridge_predictions(test_z),
                 self.tree_predictions(self.forest_model, "random_forest", self.test),
                 self.tree_predictions(self.boosted_model, "boosted_trees", self.test),
                 self.persistence.select(*PRED_COLUMNS)]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return self.ws.write(out, "test_predictions")

    def comparison(self, metrics_path: str | None = None) -> DataFrame:
        """This job's baselines ranked, after their scores replaced earlier ones in the metrics table.

        With ``metrics_path`` all models of that table are ranked.
        """
        scores = E.regression_metrics(self.test_predictions)
        stored = E.store_metrics(scores, metrics_path or self.ws.path("metrics"))
        return E.rank_models(stored if metrics_path else stored.join(scores.select("model"), "model", "left_semi"))


def predictions_of(job: ModelJob, which: str) -> DataFrame:
    """Validation and test predictions of one baseline, written in long form."""
    if which == "linear":
        pred = job.linear_predictions()
    elif which == "ridge":
        pred = job.ridge_predictions()
    elif which == "random_forest":
        pred = job.tree_predictions(job.forest_model, which)
    else:
        pred = job.tree_predictions(job.boosted_model, which)
    return job.ws.write(pred.select(*PRED_COLUMNS), f"predictions_{which}")


# ---------------------------------------------------------------------- queries

def linear_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares next-hour net flow of every validation and test row."""
    return predictions_of(ModelJob(spark, data_dir), "linear")


def ridge_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1) on standardised features, validation and test rows."""
    return predictions_of(ModelJob(spark, data_dir), "ridge")


def forest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 120 trees, validation and test rows; the model is saved."""
    return predictions_of(ModelJob(spark, data_dir), "random_forest")


def boosted_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees of 180 rounds at rate 0.06, validation and test rows; the model is saved."""
    return predictions_of(ModelJob(spark, data_dir), "boosted_trees")


def compare_models(spark: SparkSession, data_dir: str, metrics_path: str | None = None) -> DataFrame:
    """Test metrics of ridge, forest, boosted trees and both persistence forecasts, ranked by RMSE.

    With ``metrics_path``, a table that outlives the run, models stored there earlier are ranked too.
    """
    return ModelJob(spark, data_dir).comparison(metrics_path)


def upsert_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the persistence metrics, then merge the linear and ridge scores into them.

    A second batch that scores a model already stored replaces its row; the
    merged table is ordered by RMSE.
    """
    job = ModelJob(spark, data_dir)
    stored = job.ws.write(E.regression_metrics(job.persistence).withColumn("notes", F.lit("persistence")),
                          "metrics_v1")
    test_z = job.standardized.filter(F.col("split") == "test")
    linear_test = M.prediction_rows(job.test, "linear", job.linear_model.predict(job.test), with_errors=False)
    batch = E.regression_metrics(linear_test.unionByName(job.ridge_predictions(test_z))).withColumn(
        "notes", F.lit("least squares family"))
    return E.upsert_metrics(stored, batch)


def model_importance(spark: SparkSession, data_dir: str, top: int = 20) -> DataFrame:
    """Top features by forest impurity importance and by |standardised ridge coefficient|."""
    job = ModelJob(spark, data_dir)
    forest = job.forest_model.stages[-1].featureImportances.toArray().tolist()
    ridge = [abs(b) for b in job.ridge_model.coefficients]
    rows = ([(f, float(v), "random_forest") for f, v in zip(job.features, forest)]
            + [(f, float(v), "ridge") for f, v in zip(job.features, ridge)])
    raw = spark.createDataFrame(rows, "feature string, importance double, source string")
    return E.rank_importance(raw, top)


def permutation_importance(spark: SparkSession, data_dir: str, repeats: int = 5, seed: int = 42,
                           top: int = 20) -> DataFrame:
    """Mean rise of forest test RMSE when one feature is shuffled across test rows, ranked and scaled."""
    job = ModelJob(spark, data_dir)
    inc = E.permutation_increase(job.forest_model, job.test, job.features, LABEL, repeats, seed)
    return E.rank_importance(inc.withColumn("source", F.lit("permutation")), top)


def ablation_sets(features: list[str]) -> dict[str, list[str]]:
    """The six feature sets of the ablation study, in model-table column order."""
    temporal = [f for f in features if f in TEMPORAL] + history_features(features)
    order = {f: i for i, f in enumerate(features)}

    def ordered(cols):
        return sorted(dict.fromkeys(c for c in cols if c in order), key=order.get)

    return {
        "full": list(features),
        "no_subway": [f for f in features if f not in SUBWAY],
        "temporal_only": ordered(temporal),
        "temporal_plus_geo": ordered(temporal + GEO),
        "temporal_plus_subway": ordered(temporal + SUBWAY),
        "map_only": ordered(SUBWAY + GEO),
    }


def run_ablation(job: ModelJob, workers: int = 4) -> DataFrame:
    """Test metrics of forest and boosted trees on each feature set (fits run concurrently)."""
    sets = ablation_sets(job.features)
    tasks = [(kind, name, cols) for name, cols in sets.items() for kind in ("random_forest", "boosted_trees")]

    def fit_and_score(task):
        kind, name, cols = task
        fit = M.fit_forest if kind == "random_forest" else M.fit_boosted
        params = FOREST if kind == "random_forest" else BOOSTED
        model = M.fitted(job.ws, f"models/ablation/{kind}/{name}", lambda: fit(job.train, cols, LABEL, **params))
        pred = model.transform(job.test.select("datetime", "grid_id", *cols, LABEL))
        pred = M.prediction_rows(pred, kind, F.col("prediction"), with_errors=False)
        m = E.regression_metrics(pred).first()
        return (kind, name, len(cols), *[float(m[k]) if m and m[k] is not None else None for k in E.METRICS])

    _ = job.train.count()
    with ThreadPoolExecutor(max_workers=workers) as pool:
        rows = list(pool.map(fit_and_score, tasks))
    schema = "model string, feature_set string, num_features int, " + ", ".join(f"{m} double" for m in E.METRICS)
    return job.ws.write(job.spark.createDataFrame(rows, schema), "ablation")


def feature_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forest and boosted-tree test metrics on six feature sets; the verdict table is written beside it."""
    job = ModelJob(spark, data_dir)
    ablation = run_ablation(job)
    job.ws.write(E.ablation_verdict(ablation), "ablation_verdict")
    return ablation


def ablation_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature set: best RMSE, gap to the full set, and whether the gap exceeds 0.25."""
    return E.ablation_verdict(run_ablation(ModelJob(spark, data_dir)))


# ---------------------------------------------------------------------- graph forecast

LOOKBACK = 24
#: Name of the saved scaling values of the graph forecast.
SCALE = "graph_scale"
GRAPH_BOOSTING = {"rounds": 120, "rate": 0.1, "max_depth": 4, "min_leaf": 50, "seed": 42}


def with_scale(rows: DataFrame, scale: DataFrame) -> DataFrame:
    return rows.join(scale, "grid_id", "left").fillna({"cell_mean": 0.0, "cell_std": 1.0})


def graph_predictions(model, rows: DataFrame) -> DataFrame:
    """Forecasts of scaled rows, the scaling undone, stamped at the target hour."""
    change = F.col("prediction") * F.col("cell_std") + F.col("cell_mean")
    return model.transform(rows).select(F.lit("graph").alias("model"), (F.col("feature_hour") + F.expr("INTERVAL 1 HOUR")).alias("datetime"), "grid_id",
                                        F.col("label").alias("y_true_net_flow"), (F.col("baseline") + change).alias("y_pred_net_flow"))


class GraphForecast:
    """Next-hour net flow from a cell's own and its neighbours' recent history.

    The learning table is built with joins and windows only: lags give
    the cell's last 24 hours, graph propagation of
    each hour's net flow over the normalised adjacency gives the one- and
    two-hop neighbourhood signal (now, one hour and a day ago), and the
    per-cell residual target is the label.  Boosted trees learn the
    z-scored next-hour change on training rows and stop adding rounds once
    the validation loss no longer improves.
    """

    def __init__(self, job: ModelJob):
        self.job = job

    @cached_property
    def rows(self) -> DataFrame:
        """Features of every hour with a full lookback, also of the last one, whose label isn't known yet (written)."""
        job, w = self.job, series_window(["grid_id"])
        flow = F.col("net_flow").cast("double")
        own = [F.lag(flow, k).over(w).alias(f"own_net_flow_{k}") for k in range(LOOKBACK)]
        now = [F.col(f).cast("double").alias(f"node_{f}") for f in X.NODE_FEATURES if f != "net_flow"]
        rows = X.node_features(job.panel, job.cell_features).select(
            F.col("datetime").alias("feature_hour"), "grid_id", next_value("net_flow", w).alias("label"), flow.alias("baseline"), *own, *now)
        hops = G.graph_propagate(job.panel, job.norm, "net_flow", 2, job.top_n)
        hop_cols = []
        for h in ("net_flow_hop1", "net_flow_hop2"):
            hop_cols += [F.col(h), F.lag(h, 1).over(w).alias(f"{h}_lag_1"), F.lag(h, 23).over(w).alias(f"{h}_lag_23")]
        hops = hops.select(F.col("datetime").alias("feature_hour"), "grid_id", *hop_cols).fillna(0.0)
        full = F.col(f"own_net_flow_{LOOKBACK - 1}").isNotNull()
        return job.ws.write(rows.where(full).join(hops, ["feature_hour", "grid_id"], "left"), "graph_learning_rows")

    @cached_property
    def scale(self) -> DataFrame:
        """Mean and deviation of each cell's hourly change over training rows, saved beside the model."""
        stats = M.residual_target(self.job.split, F.col("split") == "train")
        return self.job.ws.write(stats.select("grid_id", "cell_mean", "cell_std").distinct(), f"models/{SCALE}")

    @cached_property
    def table(self) -> DataFrame:
        """Rows with their label, scaled per cell, and their split."""
        t = with_scale(self.rows.where(F.col("label").isNotNull()), self.scale)
        t = t.withColumn("split", M.split_label(self.job.cutoffs, "feature_hour"))
        t = t.withColumn("target_z", (F.col("label") - F.col("baseline") - F.col("cell_mean")) / F.col("cell_std"))
        return t.persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def inputs(self) -> list[str]:
        return [c for c in self.rows.columns if c not in ("feature_hour", "grid_id", "label", "baseline")]

    @cached_property
    def model(self):
        fit_rows = (self.table.filter(F.col("split") != "test")
                        .withColumn("is_validation", F.col("split") == "validation"))
        return M.fitted(self.job.ws, "models/graph",
                        lambda: M.fit_boosted(fit_rows, self.inputs, "target_z", validation="is_validation",
                                              **GRAPH_BOOSTING))

    @cached_property
    def losses(self) -> DataFrame:
        """Training and validation mean squared loss after each boosting round (written)."""
        gbt = self.model.stages[-1]
        assembled = self.model.stages[0]
        per_split = {}
        for name in ("train", "validation"):
            rows = assembled.transform(self.table.filter(F.col("split") == name)
                                       .select(*self.inputs, "target_z"))
            per_split[name] = gbt.evaluateEachIteration(rows, "squared")
        rounds = len(per_split["train"])
        data = [(i + 1, float(per_split["train"][i]), float(per_split["validation"][i])) for i in range(rounds)]
        frame = self.job.spark.createDataFrame(data, "round int, train_loss double, validation_loss double")
        return self.job.ws.write(frame, "graph_training_loss")

    @cached_property
    def predictions(self) -> DataFrame:
        """Test predictions, the inverse of the residual target, stamped at the target hour (written)."""
        _ = self.losses
        rows = graph_predictions(self.model, self.table.filter(F.col("split") == "test"))
        rows = (rows.withColumn("error", F.col("y_pred_net_flow") - F.col("y_true_net_flow"))
                    .withColumn("abs_error", F.abs(F.col("error"))))
        return self.job.ws.write(rows, "graph_predictions")


def graph_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted-tree forecast over the region graph with early stopping; loss per round is written."""
    return GraphForecast(ModelJob(spark, data_dir)).predictions


def graph_dispatch_run(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """The whole graph job: raw trips and stops to dispatch and congestion lists from the graph forecast."""
    from tripflow.operators import risk as R
    job = ModelJob(spark, data_dir)
    pred = GraphForecast(job).predictions
    scored = R.risk_scores(R.classify_risk(pred, job.threshold), job.demand, job.cell_features)
    scored = job.ws.write(scored, "graph_risk_scores")
    dispatch = job.ws.write(R.dispatch_top(scored, k), "graph_dispatch_top")
    congestion = job.ws.write(R.congestion_top(scored, k), "graph_congestion_top")
    cols = ["table", "side", "position", "datetime", "grid_id", "predicted_net_flow", "risk_type", "score",
            "suggested_action"]
    d = dispatch.select(F.lit("dispatch").alias("table"), "side", "position", "datetime", "grid_id",
                        "predicted_net_flow", "risk_type", F.col("dispatch_priority").alias("score"),
                        "suggested_action")
    c = congestion.select(F.lit("congestion").alias("table"), F.lit("overflow").alias("side"), "position",
                          "datetime", "grid_id", "predicted_net_flow", "risk_type",
                          F.col("congestion_score").alias("score"), "suggested_action")
    return d.select(*cols).unionByName(c.select(*cols))
