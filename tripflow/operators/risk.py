"""Dispatch risk: thresholds, labels, scores and the top-k dispatch lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_id

# Risk classes and the action suggested for each.
ACTIONS = {"shortage_risk": "add_bikes", "overflow_risk": "remove_bikes", "balanced": "no_action"}
CONGESTION_LABEL = "overflow_congestion_risk"
CONGESTION_ACTION = "remove_bikes_near_transit"


def tie_order() -> list[Column]:
    """Ties go by datetime, then grid_id, ascending."""
    return [F.asc("datetime"), F.asc("grid_id")]


def risk_threshold(train: DataFrame, q: float = 0.75, col: str = "net_flow_next_hour", exact: bool = True,
                   accuracy: int = 100_000) -> DataFrame:
    """Quantile of |col| over training rows: exact linear interpolation, or a sketch for huge inputs."""
    v = F.abs(F.col(col)).cast("double")
    agg = F.percentile(v, q) if exact else F.percentile_approx(v, q, accuracy)
    return train.agg(agg.cast("double").alias("threshold"))


def action_for(risk_type: Column) -> Column:
    expr = None
    for k, v in ACTIONS.items():
        expr = F.when(risk_type == k, F.lit(v)) if expr is None else expr.when(risk_type == k, F.lit(v))
    return expr


def classify_risk(pred: DataFrame, threshold: float, neutral: str = "balanced") -> DataFrame:
    """Strictly below -t is shortage, strictly above t overflow, else ``neutral``; without a threshold no row is classified."""
    if threshold is None:
        pred, threshold = pred.where("false"), 0.0
    p = F.col("y_pred_net_flow")
    rt = F.when(p < -threshold, "shortage_risk").when(p > threshold, "overflow_risk").otherwise(neutral)
    return pred.select("datetime", "grid_id", p.alias("predicted_net_flow"), rt.alias("risk_type")).withColumn(
        "suggested_action", action_for(F.when(F.col("risk_type") == neutral, "balanced").otherwise(F.col("risk_type"))))


def risk_scores(classified: DataFrame, demand: DataFrame, cell_features: DataFrame) -> DataFrame:
    """dispatch_priority = |p| * D; congestion_score = max(p, 0) * D * (1 + index / 10)."""
    feats = cell_features.select("grid_id", "grid_center_lat", "grid_center_lng", "nearest_subway_distance",
                                 "subway_count_500m", "subway_count_1000m", "transit_congestion_index")
    d = (classified.join(demand.select("grid_id", "historical_avg_demand"), "grid_id", "left")
                   .join(feats, "grid_id", "left"))
    dem = F.coalesce(F.col("historical_avg_demand"), F.lit(0.0))
    idx = F.coalesce(F.col("transit_congestion_index"), F.lit(0.0))
    p = F.col("predicted_net_flow")
    return d.select("datetime", "grid_id", "grid_center_lat", "grid_center_lng", "predicted_net_flow", "risk_type",
                    (F.abs(p) * dem).alias("dispatch_priority"),
                    (F.greatest(p, F.lit(0.0)) * dem * (1 + idx / 10)).alias("congestion_score"),
                    F.coalesce("nearest_subway_distance", F.lit(9999.0)).alias("nearest_subway_distance"),
                    F.coalesce("subway_count_500m", F.lit(0)).cast("long").alias("subway_count_500m"),
                    F.coalesce("subway_count_1000m", F.lit(0)).cast("long").alias("subway_count_1000m"),
                    "suggested_action")


def _numbered(df: DataFrame, order: list[Column], k: int, name: str = "position") -> DataFrame:
    top = df.orderBy(*order).limit(k)
    return top.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def _side(scored: DataFrame, label: str, extreme: Column, k: int) -> DataFrame:
    primary = _numbered(scored.filter(F.col("risk_type") == label),
                        [F.desc("dispatch_priority"), *tie_order()], k, "_p").withColumn("_part", F.lit(0))
    n = primary.count()
    if n >= k:
        return primary.withColumnRenamed("_p", "position").drop("_part")
    fill = _numbered(scored, [extreme, *tie_order()], k, "_p").withColumn("_part", F.lit(1))
    both = primary.unionByName(fill)
    first = Window.partitionBy("datetime", "grid_id").orderBy("_part", "_p")
    both = both.withColumn("_dup", F.row_number().over(first)).filter(F.col("_dup") == 1)
    out = _numbered(both, [F.asc("_part"), F.asc("_p")], k)
    out = out.withColumn("risk_type", F.lit(label)).withColumn("suggested_action", F.lit(ACTIONS[label]))
    return out.drop("_p", "_part", "_dup")


def dispatch_top(scored: DataFrame, k: int = 10) -> DataFrame:
    """Top k shortage and top k overflow windows by priority, topped up from the most extreme predictions."""
    cols = ["side", "position", "datetime", "grid_id", "predicted_net_flow", "risk_type", "dispatch_priority",
            "congestion_score", "suggested_action"]
    short = _side(scored, "shortage_risk", F.asc("predicted_net_flow"), k).withColumn("side", F.lit("shortage"))
    over = _side(scored, "overflow_risk", F.desc("predicted_net_flow"), k).withColumn("side", F.lit("overflow"))
    return short.select(*cols).unionByName(over.select(*cols))


def congestion_top(scored: DataFrame, k: int = 10) -> DataFrame:
    """Windows most likely to overflow docks near busy transit."""
    order = [F.desc("congestion_score"), F.desc("predicted_net_flow"), *tie_order()]
    top = _numbered(scored.filter(F.col("predicted_net_flow") > 0), order, k)
    return top.select("position", "datetime", "grid_id", "predicted_net_flow", "congestion_score",
                      F.lit(CONGESTION_LABEL).alias("risk_type"), F.lit(CONGESTION_ACTION).alias("suggested_action"))


def latest_rows(pred: DataFrame) -> DataFrame:
    """Rows at the greatest datetime present."""
    latest = pred.agg(F.max("datetime").alias("datetime"))
    return pred.join(F.broadcast(latest), "datetime", "left_semi")


def latest_dispatch(latest: DataFrame, expanding_demand: DataFrame, threshold: float, k: int = 10) -> DataFrame:
    """Latest-hour dispatch list with past-only demand, 'normal' as the neutral class and no top-up."""
    feat_hour = latest.withColumn("_fh", F.col("datetime") - F.expr("INTERVAL 1 HOUR"))
    dem = expanding_demand.select(F.col("datetime").alias("_fh"), "grid_id", "historical_avg_demand")
    d = classify_risk(feat_hour.select("datetime", "grid_id", "y_pred_net_flow", "_fh"), threshold, neutral="normal")
    d = d.join(feat_hour.select("datetime", "grid_id", "_fh"), ["datetime", "grid_id"]).join(dem, ["_fh", "grid_id"], "left")
    d = d.withColumn("dispatch_priority", F.abs("predicted_net_flow") * F.coalesce("historical_avg_demand", F.lit(0.0)))
    d = d.filter(F.col("risk_type") != "normal")
    w = Window.partitionBy("risk_type").orderBy(F.desc("dispatch_priority"), F.asc("grid_id"))
    d = d.withColumn("position", F.row_number().over(w).cast("int")).filter(F.col("position") <= k)
    return d.select("datetime", "grid_id", "predicted_net_flow", "historical_avg_demand", "risk_type",
                    "dispatch_priority", "position")


def latest_congestion(latest: DataFrame, activity: DataFrame, cell_features: DataFrame, cells: DataFrame) -> DataFrame:
    """max(p, 0) * (events / max(max events, 1)) * (1 + index / 10) per cell at the latest hour."""
    chosen = activity.join(cells.select("grid_id"), "grid_id", "left_semi")
    e_max = chosen.agg(F.max("total_events")).first()[0] or 0
    d = (latest.join(chosen.select("grid_id", "grid_center_lat", "grid_center_lng", "total_events"), "grid_id", "left")
               .join(cell_features.select("grid_id", "transit_congestion_index"), "grid_id", "left"))
    p = F.col("y_pred_net_flow")
    score = (F.greatest(p, F.lit(0.0)) * (F.coalesce("total_events", F.lit(0)) / F.lit(float(max(e_max, 1))))
             * (1 + F.coalesce("transit_congestion_index", F.lit(0.0)) / 10))
    return d.select("datetime", "grid_id", "grid_center_lat", "grid_center_lng", p.alias("predicted_net_flow"),
                    score.alias("congestion"))


def risk_highlights(dispatch: DataFrame, congestion: DataFrame, n: int = 8) -> DataFrame:
    """The n most severe shortage windows and the first n congestion windows."""
    short = _numbered(dispatch.filter(F.col("side") == "shortage"),
                      [F.asc("predicted_net_flow"), *tie_order()], n, "rank")
    short = short.select(F.lit("shortage").alias("kind"), "rank", "datetime", "grid_id", "predicted_net_flow",
                         F.col("dispatch_priority").alias("score"))
    cong = _numbered(congestion, [F.asc("position"), *tie_order()], n, "rank")
    cong = cong.select(F.lit("congestion").alias("kind"), "rank", "datetime", "grid_id", "predicted_net_flow",
                       F.col("congestion_score").alias("score"))
    return short.unionByName(cong)


def risk_against_stock(classified: DataFrame, availability: DataFrame, docks: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """Hold each predicted risk against the docks of its cell that ran empty or full in that hour.

    ``availability`` has the stock of each dock and hour, ``docks`` station_id, lat and lng.  Docks out of service (no bikes
    and no empty docks) and unknown ones are left out, and so are predictions without any observed dock.  A shortage is
    confirmed by an empty dock, an overflow by a full one, and a balanced hour by neither.
    """
    placed = docks.select("station_id", grid_id("lat", "lng", grid_size).alias("grid_id")).where("grid_id is not null").distinct()
    working = availability.where("not (bikes = 0 and empty_docks = 0)")
    stock = working.join(placed, "station_id").groupBy("datetime", "grid_id").agg(
        F.count("*").alias("docks"), F.sum("bikes").alias("bikes"), F.sum("empty_docks").alias("empty_docks"),
        F.count_if(F.col("min_bikes") == 0).alias("docks_run_empty"), F.count_if(F.col("min_empty_docks") == 0).alias("docks_run_full"))
    empty, full, risk = F.col("docks_run_empty") > 0, F.col("docks_run_full") > 0, F.col("risk_type")
    confirmed = F.when(risk == "shortage_risk", empty).when(risk == "overflow_risk", full).otherwise(~empty & ~full)
    return classified.join(stock, ["datetime", "grid_id"]).select(
        "datetime", "grid_id", "predicted_net_flow", "risk_type", "docks", "bikes", "empty_docks", "docks_run_empty", "docks_run_full", confirmed.alias("confirmed"))
