"""Model tables: the graph, spatial and node presets over the panel, and the city table.

Each preset is one composition over a single series window (per cell,
ordered by hour), so Spark sorts the panel once for all lags, trailing
statistics and targets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions.calendar import calendar_features, cyclic_features
from tripflow.operators.spatial import NO_STATION_DISTANCE
from tripflow.operators.windows import (expanding_mean, interpolate_gaps, lag_features, next_value,
                                        rolling_mean, rolling_std, series_window)

PANEL_COLUMNS = ["datetime", "grid_id", "pickup_count", "dropoff_count", "net_flow", "pickup_member_count",
                 "pickup_casual_count", "pickup_electric_count", "pickup_classic_count",
                 "grid_center_lat", "grid_center_lng"]
TRANSIT_FEATURES = ["nearest_subway_distance", "subway_count_500m", "subway_count_1000m", "transit_congestion_index"]
CALENDAR = ["hour", "weekday", "month", "is_weekend", "is_rush_hour"]
CYCLIC = ["hour_sin", "hour_cos", "weekday_sin", "weekday_cos"]
TARGETS = ["pickup_count_next_hour", "dropoff_count_next_hour", "net_flow_next_hour"]
POI_FEATURES = [f"{t}_count_500m" for t in ("shop", "restaurant", "cafe", "school", "park", "residential", "commercial")]
DOCK_FEATURES = ["station_count", "total_capacity", "current_bikes", "current_empty_docks", "current_ebikes"]

GRAPH_LAGS = {"pickup_count": (1, 2, 3, 24, 168), "dropoff_count": (1, 24, 168), "net_flow": (1, 24, 168)}
GRAPH_ROLLING = {"pickup_count": (3, 24, 168), "dropoff_count": (24,), "net_flow": (24,)}
SPATIAL_LAGS = {"pickup_count": (1, 2, 3, 24, 168), "dropoff_count": (1, 2, 3, 24, 168), "net_flow": (1, 2, 3, 24, 168)}
SPATIAL_ROLLING = {"net_flow": (3, 6, 24)}

FLOWS = ("pickup", "dropoff", "net_flow")
# The 30 node features of the graph model, in tensor order: counts, calendar, history, transit.
NODE_FEATURES = [
    *(c for c in PANEL_COLUMNS if c.endswith("_count") or c == "net_flow"), *CALENDAR[-2:], *CYCLIC,
    *(f"{flow}_lag_{k}" for flow in FLOWS for k in (1, 24, 168)), *(f"{flow}_rolling_mean_24" for flow in FLOWS),
    "net_flow_rolling_std_24", *TRANSIT_FEATURES,
]

REGIONAL_COLUMNS = (PANEL_COLUMNS + TRANSIT_FEATURES + CALENDAR + CYCLIC
                    + ["pickup_lag_1", "pickup_lag_2", "pickup_lag_3", "pickup_lag_24", "pickup_lag_168",
                       "dropoff_lag_1", "dropoff_lag_24", "dropoff_lag_168", "net_flow_lag_1", "net_flow_lag_24",
                       "net_flow_lag_168", "pickup_rolling_mean_3", "pickup_rolling_mean_24",
                       "pickup_rolling_mean_168", "dropoff_rolling_mean_24", "net_flow_rolling_mean_24",
                       "net_flow_rolling_std_24"] + TARGETS)

SPATIAL_COLUMNS = (PANEL_COLUMNS + TRANSIT_FEATURES + CALENDAR + CYCLIC
                   + ["pickup_lag_1", "pickup_lag_2", "pickup_lag_3", "pickup_lag_24", "pickup_lag_168",
                      "dropoff_lag_1", "dropoff_lag_24", "dropoff_lag_168", "net_flow_lag_1", "net_flow_lag_24",
                      "net_flow_lag_168", "net_flow_rolling_mean_24", "dropoff_lag_2", "dropoff_lag_3",
                      "net_flow_lag_2", "net_flow_lag_3", "net_flow_rolling_mean_3", "net_flow_rolling_mean_6",
                      "historical_avg_demand"] + POI_FEATURES + DOCK_FEATURES + TARGETS)


def attach_cell_features(panel: DataFrame, *features: DataFrame) -> DataFrame:
    """Left-join static per-cell features; missing distance is 9999, every other feature 0."""
    out = panel
    for f in features:
        cols = [c for c in f.columns if c != "grid_id" and c not in panel.columns and c not in out.columns]
        out = out.join(f.select("grid_id", *cols), "grid_id", "left")
        fills = {c: (NO_STATION_DISTANCE if c == "nearest_subway_distance" else 0) for c in cols}
        out = out.fillna(fills)
    return out


def handle_incomplete(df: DataFrame, cols: list[str], mode: str = "drop") -> DataFrame:
    """Infinite values become missing; then drop the row or fill 0."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("double", "float")}
    out = df
    for c in cols:
        if c in numeric:
            out = out.withColumn(c, F.when(F.abs(F.col(c)) != float("inf"), F.col(c)))
    if mode == "drop":
        return out.dropna(subset=cols)
    return out.fillna(0, subset=cols)


def _series_features(df: DataFrame, lags: dict, rolling: dict, std24: bool, expanding: bool) -> DataFrame:
    df = cyclic_features(calendar_features(df, "datetime", with_day=False))
    df = lag_features(df, lags)
    w = series_window(["grid_id"])
    extra = []
    for col, ns in rolling.items():
        prefix = col.removesuffix("_count")
        extra += [rolling_mean(col, n, w).alias(f"{prefix}_rolling_mean_{n}") for n in ns]
    if std24:
        extra.append(rolling_std("net_flow", 24, w).alias("net_flow_rolling_std_24"))
    if expanding:
        extra.append((expanding_mean("pickup_count", w) + expanding_mean("dropoff_count", w)).alias("historical_avg_demand"))
    extra += [next_value("pickup_count", w).alias("pickup_count_next_hour"),
              next_value("dropoff_count", w).alias("dropoff_count_next_hour"),
              next_value("net_flow", w).alias("net_flow_next_hour")]
    return df.select("*", *extra)


def regional_dataset(panel: DataFrame, cell_features: DataFrame) -> DataFrame:
    """Graph preset: transit features, calendar, lags, trailing statistics, next-hour targets; complete rows."""
    df = attach_cell_features(panel.select(*PANEL_COLUMNS), cell_features.select("grid_id", *TRANSIT_FEATURES))
    df = _series_features(df, GRAPH_LAGS, GRAPH_ROLLING, std24=True, expanding=False)
    return handle_incomplete(df.select(*REGIONAL_COLUMNS), REGIONAL_COLUMNS)


def spatial_dataset(panel: DataFrame, transit: DataFrame, pois: DataFrame, docks: DataFrame) -> DataFrame:
    """Spatial preset over every active cell: transit, POI and dock features, lags, means, past demand."""
    df = attach_cell_features(panel.select(*PANEL_COLUMNS), transit.select("grid_id", *TRANSIT_FEATURES),
                              pois, docks)
    df = _series_features(df, SPATIAL_LAGS, SPATIAL_ROLLING, std24=False, expanding=True)
    return handle_incomplete(df.select(*SPATIAL_COLUMNS), SPATIAL_COLUMNS)


def node_features(panel: DataFrame, cell_features: DataFrame) -> DataFrame:
    """Node preset: the 30 node features with nulls as 0 and no rows dropped."""
    df = attach_cell_features(panel.select(*PANEL_COLUMNS), cell_features.select("grid_id", *TRANSIT_FEATURES))
    df = _series_features(df, {"pickup_count": (1, 24, 168), "dropoff_count": (1, 24, 168), "net_flow": (1, 24, 168)},
                          {"pickup_count": (24,), "dropoff_count": (24,), "net_flow": (24,)}, std24=True, expanding=False)
    return handle_incomplete(df.select("datetime", "grid_id", *NODE_FEATURES), NODE_FEATURES, mode="fill")


CITY_COUNTS = ["rental_count", "casual_count", "member_count", "electric_count", "classic_count"]
CITY_LAGS = (1, 2, 3, 24, 168)
CITY_ROLLING = (3, 6, 24)


def align_weather(demand: DataFrame, weather: DataFrame, span) -> DataFrame:
    """Hourly spine over the overlap of the demand and weather ranges; counts fill 0."""
    from tripflow.operators.flows import ntz_literal
    lo, hi = span
    spine = demand.sparkSession.range(1).select(
        F.explode(F.sequence(ntz_literal(lo), ntz_literal(hi), F.expr("INTERVAL 1 HOUR"))).alias("datetime"))
    out = spine.join(demand, "datetime", "left").join(weather, "datetime", "left")
    return out.fillna(0, subset=CITY_COUNTS)


def city_aligned(demand: DataFrame, weather: DataFrame, weather_vars: list[str], span) -> DataFrame:
    """Spine with counts and position-interpolated weather, rain flags and calendar (before dropping nulls)."""
    aligned = align_weather(demand, weather.select("datetime", *weather_vars), span)
    aligned = interpolate_gaps(aligned, weather_vars, by="position")
    aligned = (aligned.withColumn("is_rain", (F.col("precipitation") > 0).cast("int"))
                      .withColumn("is_heavy_rain", (F.col("precipitation") >= 2).cast("int")))
    aligned = cyclic_features(calendar_features(aligned, "datetime", with_day=True))
    return aligned.select("datetime", *[F.col(c).cast("double").alias(c) for c in CITY_COUNTS], *weather_vars,
                          "is_rain", "is_heavy_rain", "hour", "weekday", "month", "day", "is_weekend",
                          "is_rush_hour", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos")
