"""The graph job: raw trips and transit stops to panel, region graph, forecasts and dispatch risk.

``GraphJob`` holds the stages as lazily built, written-once tables of one
run.  The module-level functions are the job's queries: each takes
``(spark, data_dir)``, reads the landed tables of ``data_dir`` and returns
the stage it names.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import SERVICE_BOX, BoundingBox
from tripflow.operators import clean as C
from tripflow.operators import evaluate as E
from tripflow.operators import features as X
from tripflow.operators import flows as FL
from tripflow.operators import forecast as M
from tripflow.operators import graph as G
from tripflow.operators import risk as R
from tripflow.operators import spatial as S
from tripflow.operators.windows import expanding_mean, series_window
from tripflow.plans.workspace import Inputs, Workspace
from tripflow.sources import feeds


class GraphJob:
    """Stages of the graph job over the landed tables of ``data_dir``."""

    def __init__(self, spark: SparkSession, data_dir: str, top_n: int = 40, grid_size: float = 0.01,
                 box: BoundingBox = SERVICE_BOX, workspace: Workspace | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.top_n = top_n
        self.grid_size = grid_size
        self.box = box
        self.ws = workspace or Workspace.for_inputs(spark, "graph", data_dir, top_n, grid_size, box)

    # ------------------------------------------------------------ trips and flows
    @cached_property
    def trips(self) -> DataFrame:
        """Cleaned trips, written partitioned by start month."""
        cleaned = C.clean_trips(self.inputs.trips.select(*C.RIDE_COLUMNS, *C.COORDINATES), self.box, "both", grid_size=self.grid_size)
        cleaned = cleaned.select(*C.CLEAN_COLUMNS).withColumn("start_month", F.date_format("started_at", "yyyy-MM"))
        return self.ws.write(cleaned, "clean_trips", partition_by=["start_month"]).select(*C.CLEAN_COLUMNS)

    @cached_property
    def flows(self) -> DataFrame:
        return self.ws.write(FL.cell_flows(self.trips), "cell_flows")

    @cached_property
    def activity(self) -> DataFrame:
        return FL.cell_activity(self.flows)

    @cached_property
    def top(self) -> DataFrame:
        return FL.top_regions(self.activity, self.top_n)

    @cached_property
    def cells(self) -> DataFrame:
        """Chosen cells with centres, activity and rank (written)."""
        chosen = self.top.join(self.activity.select("grid_id", "grid_center_lat", "grid_center_lng"), "grid_id")
        return self.ws.write(chosen.select("grid_id", "grid_center_lat", "grid_center_lng", "total_events", "rank"),
                             "cells")

    @cached_property
    def panel(self) -> DataFrame:
        return self.ws.write(FL.flow_panel(self.flows, self.cells, self.top_n), "panel")

    @cached_property
    def od(self) -> DataFrame:
        return self.ws.write(FL.od_counts(self.trips, self.cells, self.top_n), "od_counts")

    # ------------------------------------------------------------ cell features
    @cached_property
    def stations(self) -> DataFrame:
        return self.ws.write(S.normalize_stations(self.inputs.transit_stops, self.box), "stations")

    @cached_property
    def cell_features(self) -> DataFrame:
        return self.ws.write(S.transit_cell_features(self.cells, self.stations), "cell_features")

    @cached_property
    def docks(self) -> DataFrame:
        return feeds.parse_station_feed(self.inputs.dock_feed)

    @cached_property
    def pois(self) -> DataFrame:
        return feeds.parse_pois(self.inputs.poi_feed)

    @cached_property
    def dock_supply(self) -> DataFrame:
        return S.dock_supply(self.docks, self.cells, self.grid_size)

    @cached_property
    def poi_counts(self) -> DataFrame:
        return S.poi_counts(self.cells, self.pois)

    # ------------------------------------------------------------ model table
    @cached_property
    def dataset(self) -> DataFrame:
        return self.ws.write(X.regional_dataset(self.panel, self.cell_features), "model_dataset")

    @cached_property
    def cutoffs(self):
        return M.split_cutoffs(self.dataset)

    @cached_property
    def split(self) -> DataFrame:
        return self.dataset.withColumn("split", M.split_label(self.cutoffs))

    def rows(self, name: str) -> DataFrame:
        return self.split.filter(F.col("split") == name)

    @cached_property
    def features(self) -> list[str]:
        return M.numeric_features(self.dataset)

    @cached_property
    def stats(self):
        return M.train_stats(self.split, self.features, F.col("split") == "train")

    @cached_property
    def lag23(self) -> DataFrame:
        w = series_window(["grid_id"])
        return self.panel.select("datetime", "grid_id", F.lag(F.col("net_flow").cast("double"), 23).over(w)
                                 .alias("net_flow_lag_23"))

    @cached_property
    def persistence(self) -> DataFrame:
        """Naive forecasts on the test split (written, long form)."""
        return self.ws.write(M.persistence_forecast(self.rows("test"), self.lag23), "predictions")

    @cached_property
    def last_hour(self) -> DataFrame:
        return self.persistence.filter(F.col("model") == "last_hour")

    @cached_property
    def metrics(self) -> DataFrame:
        return E.regression_metrics(self.persistence)

    # ------------------------------------------------------------ graph
    @cached_property
    def knn(self) -> DataFrame:
        return self.ws.write(G.knn_edges(self.cells), "knn_edges")

    @cached_property
    def od_edges(self) -> DataFrame:
        return G.od_edges(self.od)

    @cached_property
    def hybrid(self) -> DataFrame:
        return G.hybrid_adjacency(self.knn, self.od_edges, self.cells)

    @cached_property
    def norm(self) -> DataFrame:
        return self.ws.write(G.normalize_adjacency(self.hybrid), "normalized_adjacency")

    # ------------------------------------------------------------ risk
    @cached_property
    def threshold(self) -> float:
        return R.risk_threshold(self.rows("train")).first()[0]

    @cached_property
    def demand(self) -> DataFrame:
        return self.dataset.groupBy("grid_id").agg(
            (F.avg("pickup_count") + F.avg("dropoff_count")).alias("historical_avg_demand"))

    @cached_property
    def scored(self) -> DataFrame:
        """Scores of all classified test hours (written, since each side of the dispatch list reads them again)."""
        classified = R.classify_risk(self.last_hour, self.threshold)
        return self.ws.write(R.risk_scores(classified, self.demand, self.cell_features), "risk_scores")

    @cached_property
    def dispatch(self) -> DataFrame:
        return self.ws.write(R.dispatch_top(self.scored), "dispatch_top")

    @cached_property
    def congestion(self) -> DataFrame:
        return self.ws.write(R.congestion_top(self.scored), "congestion_top")


# ---------------------------------------------------------------------- queries

def clean_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One valid, parsed, flagged trip per ride with cells and hours."""
    return GraphJob(spark, data_dir).trips


def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickups per (start hour, start cell) and dropoffs per (end hour, end cell)."""
    return GraphJob(spark, data_dir).flows


def cell_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Starts plus ends per cell: the activity that ranks cells."""
    return GraphJob(spark, data_dir).activity


def top_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 40 busiest cells."""
    return GraphJob(spark, data_dir).cells.select("grid_id", "total_events", "rank")


def regional_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense hour x cell panel of the chosen cells; also writes the cells and OD tables."""
    job = GraphJob(spark, data_dir)
    _ = job.od
    return job.panel


def od_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).od


def system_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour: pickups, dropoffs and summed absolute imbalance over the chosen cells."""
    p = GraphJob(spark, data_dir).panel
    return p.groupBy("datetime").agg(F.sum("pickup_count").alias("pickup_count"),
                                     F.sum("dropoff_count").alias("dropoff_count"),
                                     F.sum(F.abs("net_flow")).alias("abs_net_flow"))


def peak_hour_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows of the hour with the most pickups plus dropoffs; earliest on ties."""
    p = GraphJob(spark, data_dir).panel
    peak = (p.groupBy("datetime").agg(F.sum(F.col("pickup_count") + F.col("dropoff_count")).alias("_t"))
             .orderBy(F.desc("_t"), F.asc("datetime")).limit(1).select("datetime"))
    return p.join(F.broadcast(peak), "datetime", "left_semi").select(
        "datetime", "grid_id", "pickup_count", "dropoff_count", "net_flow", "grid_center_lat", "grid_center_lng")


def normalize_transit_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).stations


def transit_cell_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).cell_features


def dock_supply(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).dock_supply


def poi_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).poi_counts


def regional_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).dataset


def node_sequence_tensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per cell and target hour: the last 24 hours of the 30 node features, label and baseline."""
    from tripflow.operators.windows import lookback_sequences
    job = GraphJob(spark, data_dir)
    nodes = X.node_features(job.panel, job.cell_features)
    return lookback_sequences(nodes, X.NODE_FEATURES, 24)


def historical_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).demand


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).split.select("datetime", "grid_id", "split")


def persistence_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).persistence


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return M.standardize_long(job.dataset, job.stats)


def residual_target(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    r = M.residual_target(job.split, F.col("split") == "train")
    return r.select("datetime", "grid_id", "delta", "cell_mean", "cell_std", "target_z")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.metrics_long(GraphJob(spark, data_dir).metrics)


def error_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.error_breakdown(GraphJob(spark, data_dir).persistence)


def model_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.model_gain(GraphJob(spark, data_dir).metrics, "last_hour")


def prediction_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.prediction_density(GraphJob(spark, data_dir).last_hour)


def knn_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).knn


def od_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).od_edges


def hybrid_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).hybrid


def normalized_adjacency(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).norm


def region_graph_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Directed distance and trip edges; writes the edge list and the dense matrices."""
    job = GraphJob(spark, data_dir)
    edges = job.ws.write(G.merge_edges(job.knn, job.od_edges, job.cells), "edges")
    job.ws.write(G.adjacency_matrix(job.norm, job.od, job.cells), "adjacency_matrix")
    return edges


def adjacency_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return G.adjacency_matrix(job.norm, job.od, job.cells)


def graph_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return G.graph_propagate(job.panel, job.norm, "net_flow", 2, job.top_n)


def risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_threshold(GraphJob(spark, data_dir).rows("train"))


def approx_risk_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.risk_threshold(GraphJob(spark, data_dir).rows("train"), exact=False)


def classify_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return R.classify_risk(job.last_hour, job.threshold)


def risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).scored


def dispatch_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).dispatch


def congestion_top(spark: SparkSession, data_dir: str) -> DataFrame:
    return GraphJob(spark, data_dir).congestion


def risk_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return R.risk_highlights(job.dispatch, job.congestion)


def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of every model at the latest predicted hour, with cell centres."""
    job = GraphJob(spark, data_dir)
    latest = R.latest_rows(job.persistence)
    return latest.join(job.activity.select("grid_id", "grid_center_lat", "grid_center_lng"), "grid_id", "left").select(
        "model", "datetime", "grid_id", "grid_center_lat", "grid_center_lng", "y_true_net_flow", "y_pred_net_flow")


def latest_dispatch(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    w = series_window(["grid_id"])
    past = job.panel.select("datetime", "grid_id", (expanding_mean("pickup_count", w)
                                                    + expanding_mean("dropoff_count", w)).alias("historical_avg_demand"))
    return R.latest_dispatch(R.latest_rows(job.last_hour), past, job.threshold)


def latest_congestion(spark: SparkSession, data_dir: str) -> DataFrame:
    job = GraphJob(spark, data_dir)
    return R.latest_congestion(R.latest_rows(job.last_hour), job.activity, job.cell_features, job.cells)


def top_region_series(spark: SparkSession, data_dir: str, cells: int = 5, hours: int = 120) -> DataFrame:
    """The last ``hours`` predicted hours of the ``cells`` cells with most pickups."""
    job = GraphJob(spark, data_dir)
    busiest = (job.panel.groupBy("grid_id").agg(F.sum("pickup_count").alias("_p"))
                  .orderBy(F.desc("_p"), F.asc("grid_id")).limit(cells).select("grid_id"))
    pred = job.last_hour
    last_hours = pred.select("datetime").distinct().orderBy(F.desc("datetime")).limit(hours)
    return (pred.join(F.broadcast(busiest), "grid_id", "left_semi").join(F.broadcast(last_hours), "datetime", "left_semi")
                .select("grid_id", "datetime", "y_true_net_flow", "y_pred_net_flow"))


def cap_rows(spark: SparkSession, data_dir: str, m: int = 5000) -> DataFrame:
    """Thin the training rows to at most m evenly spaced positions in (datetime, grid_id) order."""
    from tripflow.operators.sampling import cap_rows as cap
    train = GraphJob(spark, data_dir).rows("train").select("datetime", "grid_id")
    return cap(train, m).select("datetime", "grid_id", "position")


def sample_rows(spark: SparkSession, data_dir: str, n: int = 5000, seed: int = 7) -> DataFrame:
    """A reproducible sample of min(n, rows) panel rows: the n smallest keyed hashes under ``seed``."""
    from tripflow.operators.sampling import sample_rows as sample
    p = GraphJob(spark, data_dir).panel.select("datetime", "grid_id", "net_flow")
    return sample(p, n, seed, ["datetime", "grid_id"])


def points_in_extent(spark: SparkSession, data_dir: str, pad: float = 0.035, poi_pad: float = 0.02) -> DataFrame:
    """Stations, docks and POIs inside the chosen cells' padded bounding box."""
    job = GraphJob(spark, data_dir)
    ext = S.cells_extent(job.cells)
    if ext is None:
        return spark.createDataFrame([], "layer string, point_key string, lat double, lng double")
    box = ext.padded(pad)
    poi_box = ext.padded(poi_pad).clamped(job.box)
    transit = S.points_in_box(job.stations, box).select(F.lit("transit").alias("layer"),
                                                        F.col("station_key").alias("point_key"), "lat", "lng")
    docks = S.points_in_box(job.docks, box).select(F.lit("dock").alias("layer"), F.col("station_id").alias("point_key"),
                                                   "lat", "lng")
    pois = S.points_in_box(job.pois, poi_box).select(F.lit("poi").alias("layer"), F.col("poi_type").alias("point_key"),
                                                     "lat", "lng")
    return transit.unionByName(docks).unionByName(pois)


def cell_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen cell: totals, mean absolute imbalance, dock count and POI total (incl. stations within 500 m)."""
    job = GraphJob(spark, data_dir)
    totals = job.panel.groupBy("grid_id").agg(F.sum("pickup_count").alias("total_pickups"),
                                              F.sum("dropoff_count").alias("total_dropoffs"),
                                              F.avg(F.abs("net_flow")).alias("mean_abs_net_flow"))
    poi = job.poi_counts
    sub = job.cell_features.select("grid_id", "subway_count_500m")
    d = (job.cells.select("grid_id").join(totals, "grid_id", "left")
            .join(job.dock_supply.select("grid_id", "station_count"), "grid_id", "left")
            .join(poi, "grid_id", "left").join(sub, "grid_id", "left"))
    count_cols = [c for c in d.columns if c.endswith("_count_500m")]
    poi_total = sum((F.coalesce(F.col(c), F.lit(0)) for c in count_cols), F.lit(0))
    return d.select("grid_id", F.coalesce("total_pickups", F.lit(0)).cast("long").alias("total_pickups"),
                    F.coalesce("total_dropoffs", F.lit(0)).cast("long").alias("total_dropoffs"),
                    (F.coalesce("total_pickups", F.lit(0)) + F.coalesce("total_dropoffs", F.lit(0))).cast("long")
                    .alias("total_demand"),
                    F.coalesce("mean_abs_net_flow", F.lit(0.0)).alias("mean_abs_net_flow"),
                    F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
                    poi_total.cast("long").alias("poi_total"))


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many raw trip rows each cleaning rule removes, in rule order, over the whole trips table."""
    job = GraphJob(spark, data_dir)
    return C.cleaning_report(job.inputs.trips, job.box)


def dock_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per chosen cell: mean daily pickups and dropoffs, dock capacity, and trips per dock of capacity a day.

    Days are the panel's calendar days (every day of its hour span counts,
    also days without rides); turnover is null where the cell has no
    capacity.  A cell with high turnover runs its docks hard: the place to
    add docks or rebalance more often.
    """
    job = GraphJob(spark, data_dir)
    days = job.panel.select(F.to_date("datetime").alias("d")).distinct().count()
    per_cell = job.panel.groupBy("grid_id").agg(F.sum("pickup_count").alias("p"), F.sum("dropoff_count").alias("q"))
    supply = job.dock_supply.select("grid_id", "station_count", "total_capacity")
    out = job.cells.select("grid_id").join(per_cell, "grid_id", "left").join(supply, "grid_id", "left")
    daily_p = F.coalesce("p", F.lit(0)) / F.lit(float(max(days, 1)))
    daily_q = F.coalesce("q", F.lit(0)) / F.lit(float(max(days, 1)))
    cap = F.coalesce("total_capacity", F.lit(0))
    return out.select("grid_id", F.coalesce("station_count", F.lit(0)).cast("long").alias("station_count"),
                      cap.cast("long").alias("total_capacity"), daily_p.alias("mean_daily_pickups"),
                      daily_q.alias("mean_daily_dropoffs"),
                      F.when(cap > 0, (daily_p + daily_q) / cap).alias("daily_turnover"))
