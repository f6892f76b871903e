"""Independent SQL (DuckDB dialect) for the deterministic queries of the graph job.

Each constant is a complete query over the landed tables registered as
views under their own names (``trips``, ``transit_stops``, ...).  They state
the same rules as the Spark code in plain set-based SQL, brute force where
the Spark code uses bucketed joins, and serve as independent checks.
"""

from __future__ import annotations

_NUM = "(x IS NOT NULL AND NOT isnan(x))"


def _clean_ctes(coordinates: bool = True, box: str = "both") -> str:
    """CTEs ending in ``clean``: one valid parsed trip per ride."""
    need = ["ride_id IS NOT NULL", "started_at IS NOT NULL", "ended_at IS NOT NULL"]
    if coordinates:
        need += [_NUM.replace("x", c) for c in ("start_lat", "start_lng", "end_lat", "end_lng")]
    inbox_s = "coalesce(start_lat BETWEEN 40.45 AND 41.05 AND start_lng BETWEEN -74.35 AND -73.55, false)"
    inbox_e = "coalesce(end_lat BETWEEN 40.45 AND 41.05 AND end_lng BETWEEN -74.35 AND -73.55, false)"
    if box == "both":
        box_filter = f"AND {inbox_s} AND {inbox_e}"
        box_cols = ""
    elif box == "each":
        box_filter = f"AND ({inbox_s} OR {inbox_e})"
        box_cols = f", {inbox_s} AS start_in_box, {inbox_e} AS end_in_box"
    else:
        box_filter, box_cols = "", ""
    pat = r"'^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$'"
    return f"""
raw_ok AS (
  SELECT * FROM trips WHERE {' AND '.join(need)}
),
firsts AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY source_file, ended_at, started_at,
      rideable_type NULLS FIRST, start_station_name NULLS FIRST, start_station_id NULLS FIRST,
      end_station_name NULLS FIRST, end_station_id NULLS FIRST, start_lat NULLS FIRST, start_lng NULLS FIRST,
      end_lat NULLS FIRST, end_lng NULLS FIRST, member_casual NULLS FIRST) AS rn
    FROM raw_ok) WHERE rn = 1
),
parsed AS (
  SELECT * REPLACE (
      CASE WHEN regexp_matches(started_at, {pat}) THEN try_cast(started_at AS TIMESTAMP) END AS started_at,
      CASE WHEN regexp_matches(ended_at, {pat}) THEN try_cast(ended_at AS TIMESTAMP) END AS ended_at)
  FROM firsts
),
timed AS (
  SELECT *, (epoch_us(ended_at) - epoch_us(started_at)) / 60000000.0 AS duration_min
  FROM parsed WHERE started_at IS NOT NULL AND ended_at IS NOT NULL
),
clean AS (
  SELECT ride_id, rideable_type, started_at, ended_at, start_lat, start_lng, end_lat, end_lng, member_casual,
         source_file, duration_min,
         coalesce((member_casual = 'member')::INT, 0) AS is_member,
         coalesce((member_casual = 'casual')::INT, 0) AS is_casual,
         coalesce(contains(lower(rideable_type), 'electric')::INT, 0) AS is_electric,
         coalesce(contains(lower(rideable_type), 'classic')::INT, 0) AS is_classic,
         printf('%.2f_%.2f', round_even(start_lat / 0.01, 0) * 0.01, round_even(start_lng / 0.01, 0) * 0.01) AS start_grid_id,
         printf('%.2f_%.2f', round_even(end_lat / 0.01, 0) * 0.01, round_even(end_lng / 0.01, 0) * 0.01) AS end_grid_id,
         date_trunc('hour', started_at) AS start_hour,
         date_trunc('hour', ended_at) AS end_hour {box_cols}
  FROM timed WHERE duration_min BETWEEN 1 AND 1440 {box_filter}
)"""


def _flows_ctes(each: bool = False) -> str:
    s_ok = "WHERE start_in_box" if each else ""
    e_ok = "WHERE end_in_box" if each else ""
    return f"""
ends AS (
  SELECT start_hour AS datetime, start_grid_id AS grid_id, 1 AS pickup, is_member AS member, is_casual AS casual,
         is_electric AS electric, is_classic AS classic, 0 AS dropoff FROM clean {s_ok}
  UNION ALL
  SELECT end_hour, end_grid_id, 0, 0, 0, 0, 0, 1 FROM clean {e_ok}
),
flows AS (
  SELECT datetime, grid_id, sum(pickup)::BIGINT AS pickup_count, sum(member)::BIGINT AS pickup_member_count,
         sum(casual)::BIGINT AS pickup_casual_count, sum(electric)::BIGINT AS pickup_electric_count,
         sum(classic)::BIGINT AS pickup_classic_count, sum(dropoff)::BIGINT AS dropoff_count
  FROM ends GROUP BY datetime, grid_id
)"""


_ACTIVITY = """
activity AS (
  SELECT grid_id, split_part(grid_id, '_', 1)::DOUBLE AS grid_center_lat,
         split_part(grid_id, '_', 2)::DOUBLE AS grid_center_lng,
         (sum(pickup_count) + sum(dropoff_count))::BIGINT AS total_events
  FROM flows GROUP BY grid_id
),
cells AS (
  SELECT *, row_number() OVER (ORDER BY total_events DESC, grid_id)::INT AS rank
  FROM activity QUALIFY rank <= 40
)"""

_PANEL = """
hours AS (
  SELECT unnest(generate_series(min(datetime), max(datetime), INTERVAL 1 HOUR)) AS datetime FROM flows
),
panel AS (
  SELECT h.datetime, c.grid_id,
         coalesce(f.pickup_count, 0)::BIGINT AS pickup_count,
         coalesce(f.pickup_member_count, 0)::BIGINT AS pickup_member_count,
         coalesce(f.pickup_casual_count, 0)::BIGINT AS pickup_casual_count,
         coalesce(f.pickup_electric_count, 0)::BIGINT AS pickup_electric_count,
         coalesce(f.pickup_classic_count, 0)::BIGINT AS pickup_classic_count,
         coalesce(f.dropoff_count, 0)::BIGINT AS dropoff_count,
         (coalesce(f.dropoff_count, 0) - coalesce(f.pickup_count, 0))::BIGINT AS net_flow,
         c.grid_center_lat, c.grid_center_lng
  FROM hours h CROSS JOIN cells c
  LEFT JOIN flows f ON f.datetime = h.datetime AND f.grid_id = c.grid_id
)"""

_STATIONS = """
stations AS (
  SELECT stop_id AS station_key, min(stop_name) AS station_name, avg(stop_lat) AS lat, avg(stop_lon) AS lng
  FROM transit_stops
  WHERE stop_lat IS NOT NULL AND stop_lon IS NOT NULL AND NOT isnan(stop_lat) AND NOT isnan(stop_lon)
    AND stop_lat BETWEEN 40.45 AND 41.05 AND stop_lon BETWEEN -74.35 AND -73.55
  GROUP BY stop_id
)"""


def _hav(a_lat: str, a_lng: str, b_lat: str, b_lng: str) -> str:
    return (f"(2 * 6371000.0 * asin(sqrt(pow(sin(radians({b_lat} - {a_lat}) / 2), 2) + cos(radians({a_lat})) * "
            f"cos(radians({b_lat})) * pow(sin(radians({b_lng} - {a_lng}) / 2), 2))))")


_CELL_FEATURES = f"""
pairs AS (
  SELECT c.grid_id, {_hav('c.grid_center_lat', 'c.grid_center_lng', 's.lat', 's.lng')} AS d
  FROM cells c CROSS JOIN stations s
),
cell_features AS (
  SELECT c.grid_id, c.grid_center_lat, c.grid_center_lng,
         coalesce(min(p.d), 9999.0) AS nearest_subway_distance,
         count(*) FILTER (WHERE p.d <= 500)::BIGINT AS subway_count_500m,
         count(*) FILTER (WHERE p.d <= 1000)::BIGINT AS subway_count_1000m,
         1.5 * count(*) FILTER (WHERE p.d <= 500) + 0.5 * count(*) FILTER (WHERE p.d <= 1000)
           + 1000.0 / greatest(coalesce(min(p.d), 9999.0), 100.0) AS transit_congestion_index
  FROM cells c LEFT JOIN pairs p USING (grid_id)
  GROUP BY c.grid_id, c.grid_center_lat, c.grid_center_lng
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


CLEAN_TRIPS_SQL = _with(_clean_ctes()) + "\nSELECT * FROM clean"

CELL_FLOWS_SQL = _with(_clean_ctes(), _flows_ctes()) + "\nSELECT * FROM flows"

CELL_FLOWS_EACH_END_SQL = _with(_clean_ctes(box="each"), _flows_ctes(each=True)) + "\nSELECT * FROM flows"

CELL_ACTIVITY_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY) + "\nSELECT * FROM activity"

TOP_REGIONS_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY) + "\nSELECT grid_id, total_events, rank FROM cells"

REGIONAL_PANEL_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY, _PANEL) + "\nSELECT * FROM panel"

OD_COUNTS_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY) + """
SELECT start_grid_id AS source_grid_id, end_grid_id AS target_grid_id, count(*)::BIGINT AS trip_count
FROM clean WHERE start_grid_id IN (SELECT grid_id FROM cells) AND end_grid_id IN (SELECT grid_id FROM cells)
GROUP BY 1, 2"""

HOURLY_DEMAND_SQL = _with(_clean_ctes(coordinates=False, box="none")) + """
SELECT start_hour AS datetime, count(*)::BIGINT AS rental_count, sum(is_casual)::BIGINT AS casual_count,
       sum(is_member)::BIGINT AS member_count, sum(is_electric)::BIGINT AS electric_count,
       sum(is_classic)::BIGINT AS classic_count
FROM clean GROUP BY start_hour"""

SYSTEM_TREND_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY, _PANEL) + """
SELECT datetime, sum(pickup_count)::BIGINT AS pickup_count, sum(dropoff_count)::BIGINT AS dropoff_count,
       sum(abs(net_flow))::BIGINT AS abs_net_flow
FROM panel GROUP BY datetime"""

PEAK_HOUR_SNAPSHOT_SQL = _with(_clean_ctes(), _flows_ctes(), _ACTIVITY, _PANEL) + """,
peak AS (
  SELECT datetime FROM panel GROUP BY datetime ORDER BY sum(pickup_count + dropoff_count) DESC, datetime LIMIT 1
)
SELECT datetime, grid_id, pickup_count, dropoff_count, net_flow, grid_center_lat, grid_center_lng
FROM panel WHERE datetime = (SELECT datetime FROM peak)"""

NORMALIZE_TRANSIT_STOPS_SQL = _with(_STATIONS) + "\nSELECT * FROM stations"

TRANSIT_CELL_FEATURES_SQL = (_with(_clean_ctes(), _flows_ctes(), _ACTIVITY, _STATIONS, _CELL_FEATURES)
                             + "\nSELECT * FROM cell_features")

_KNN = f"""
cell_pairs AS (
  SELECT a.grid_id AS source_grid_id, b.grid_id AS target_grid_id,
         {_hav('a.grid_center_lat', 'a.grid_center_lng', 'b.grid_center_lat', 'b.grid_center_lng')} AS distance_m
  FROM cells a JOIN cells b ON a.grid_id <> b.grid_id
),
knn AS (
  SELECT source_grid_id, target_grid_id, distance_m, exp(-distance_m / 1500.0) AS distance_weight
  FROM cell_pairs
  QUALIFY row_number() OVER (PARTITION BY source_grid_id ORDER BY round(distance_m, 6), target_grid_id) <= 5
)"""

_OD = """
od AS (
  SELECT start_grid_id AS source_grid_id, end_grid_id AS target_grid_id, count(*)::BIGINT AS trip_count
  FROM clean WHERE start_grid_id IN (SELECT grid_id FROM cells) AND end_grid_id IN (SELECT grid_id FROM cells)
  GROUP BY 1, 2
),
od_edges AS (
  SELECT source_grid_id, target_grid_id, trip_count,
         ln(1 + trip_count) / ln(1 + (SELECT max(trip_count) FROM od)) AS od_weight
  FROM od WHERE source_grid_id <> target_grid_id
  QUALIFY row_number() OVER (PARTITION BY source_grid_id ORDER BY od_weight DESC, target_grid_id) <= 5
)"""

_HYBRID = """
dsym AS (
  SELECT s, t, max(w) AS w FROM (
    SELECT source_grid_id AS s, target_grid_id AS t, distance_weight AS w FROM knn
    UNION ALL SELECT target_grid_id, source_grid_id, distance_weight FROM knn) GROUP BY s, t
),
osym AS (
  SELECT s, t, max(w) AS w FROM (
    SELECT source_grid_id AS s, target_grid_id AS t, od_weight AS w FROM od_edges
    UNION ALL SELECT target_grid_id, source_grid_id, od_weight FROM od_edges) GROUP BY s, t
),
hybrid AS (
  SELECT coalesce(d.s, o.s) AS source_grid_id, coalesce(d.t, o.t) AS target_grid_id,
         0.75 * coalesce(d.w, 0) + 0.25 * coalesce(o.w, 0) AS weight
  FROM dsym d FULL JOIN osym o ON d.s = o.s AND d.t = o.t
  WHERE coalesce(d.s, o.s) <> coalesce(d.t, o.t) AND 0.75 * coalesce(d.w, 0) + 0.25 * coalesce(o.w, 0) <> 0
  UNION ALL
  SELECT grid_id, grid_id, 1.0 FROM cells
),
deg AS (
  SELECT source_grid_id AS g, CASE WHEN sum(weight) <= 0 THEN 1.0 ELSE sum(weight) END AS deg
  FROM hybrid GROUP BY 1
),
norm AS (
  SELECT h.source_grid_id, h.target_grid_id, h.weight / sqrt(di.deg * dj.deg) AS norm_weight
  FROM hybrid h JOIN deg di ON di.g = h.source_grid_id JOIN deg dj ON dj.g = h.target_grid_id
)"""

_GRAPH = (_clean_ctes(), _flows_ctes(), _ACTIVITY, _KNN, _OD)

KNN_EDGES_SQL = _with(*_GRAPH) + "\nSELECT * FROM knn"

OD_EDGES_SQL = _with(*_GRAPH) + "\nSELECT * FROM od_edges"

HYBRID_ADJACENCY_SQL = _with(*_GRAPH, _HYBRID) + "\nSELECT * FROM hybrid"

NORMALIZED_ADJACENCY_SQL = _with(*_GRAPH, _HYBRID) + "\nSELECT * FROM norm"

REGION_GRAPH_EDGES_SQL = _with(*_GRAPH) + f""",
od_rows AS (
  SELECT e.source_grid_id, e.target_grid_id,
         {_hav('a.grid_center_lat', 'a.grid_center_lng', 'b.grid_center_lat', 'b.grid_center_lng')} AS distance_m,
         0.0 AS distance_weight, e.od_weight, 'od' AS edge_type
  FROM od_edges e JOIN cells a ON a.grid_id = e.source_grid_id JOIN cells b ON b.grid_id = e.target_grid_id
),
both_rows AS (
  SELECT source_grid_id, target_grid_id, distance_m, distance_weight, 0.0 AS od_weight, 'distance' AS edge_type FROM knn
  UNION ALL SELECT * FROM od_rows
)
SELECT source_grid_id, target_grid_id, min(distance_m) AS distance_m, max(distance_weight) AS distance_weight,
       max(od_weight) AS od_weight, greatest(max(distance_weight), max(od_weight)) AS combined_weight,
       array_to_string(list_sort(list_distinct(list(edge_type))), '+') AS edge_type
FROM both_rows GROUP BY 1, 2"""

GRAPH_PROPAGATE_SQL = _with(*_GRAPH, _HYBRID, _PANEL) + """,
hop1 AS (
  SELECT p.datetime, n.source_grid_id AS grid_id, sum(n.norm_weight * p.net_flow) AS x1
  FROM panel p JOIN norm n ON n.target_grid_id = p.grid_id GROUP BY 1, 2
),
hop2 AS (
  SELECT h.datetime, n.source_grid_id AS grid_id, sum(n.norm_weight * h.x1) AS x2
  FROM hop1 h JOIN norm n ON n.target_grid_id = h.grid_id GROUP BY 1, 2
)
SELECT p.datetime, p.grid_id, p.net_flow, coalesce(h1.x1, 0.0) AS net_flow_hop1, coalesce(h2.x2, 0.0) AS net_flow_hop2
FROM panel p LEFT JOIN hop1 h1 USING (datetime, grid_id) LEFT JOIN hop2 h2 USING (datetime, grid_id)"""

_DATASET = f"""
feat AS (
  SELECT p.*, f.nearest_subway_distance, f.subway_count_500m, f.subway_count_1000m, f.transit_congestion_index,
         hour(p.datetime) AS hour, isodow(p.datetime) - 1 AS weekday, month(p.datetime) AS month
  FROM panel p LEFT JOIN cell_features f USING (grid_id)
),
win AS (
  SELECT *,
    lag(pickup_count, 1) OVER w AS pickup_lag_1, lag(pickup_count, 2) OVER w AS pickup_lag_2,
    lag(pickup_count, 3) OVER w AS pickup_lag_3, lag(pickup_count, 24) OVER w AS pickup_lag_24,
    lag(pickup_count, 168) OVER w AS pickup_lag_168,
    lag(dropoff_count, 1) OVER w AS dropoff_lag_1, lag(dropoff_count, 24) OVER w AS dropoff_lag_24,
    lag(dropoff_count, 168) OVER w AS dropoff_lag_168,
    lag(net_flow, 1) OVER w AS net_flow_lag_1, lag(net_flow, 23) OVER w AS net_flow_lag_23,
    lag(net_flow, 24) OVER w AS net_flow_lag_24, lag(net_flow, 168) OVER w AS net_flow_lag_168,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) = 3
         THEN avg(pickup_count) OVER (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) END AS pickup_rolling_mean_3,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN avg(pickup_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS pickup_rolling_mean_24,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) = 168
         THEN avg(pickup_count) OVER (w ROWS BETWEEN 168 PRECEDING AND 1 PRECEDING) END AS pickup_rolling_mean_168,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN avg(dropoff_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS dropoff_rolling_mean_24,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN avg(net_flow) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS net_flow_rolling_mean_24,
    CASE WHEN count(*) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
         THEN stddev_samp(net_flow) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS net_flow_rolling_std_24,
    lead(pickup_count, 1) OVER w AS pickup_count_next_hour, lead(dropoff_count, 1) OVER w AS dropoff_count_next_hour,
    lead(net_flow, 1) OVER w AS net_flow_next_hour
  FROM feat WINDOW w AS (PARTITION BY grid_id ORDER BY datetime)
),
dataset AS (
  SELECT * FROM win
  WHERE pickup_lag_168 IS NOT NULL AND pickup_rolling_mean_168 IS NOT NULL AND net_flow_next_hour IS NOT NULL
    AND net_flow_rolling_std_24 IS NOT NULL
),
hours_ranked AS (
  SELECT datetime, row_number() OVER (ORDER BY datetime) - 1 AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT datetime FROM dataset)
),
split AS (
  SELECT d.*, CASE WHEN h.pos < floor(h.n * 0.7) THEN 'train' WHEN h.pos < floor(h.n * 0.85) THEN 'validation'
                   ELSE 'test' END AS split
  FROM dataset d JOIN hours_ranked h USING (datetime)
),
persistence AS (
  SELECT 'last_hour' AS model, datetime + INTERVAL 1 HOUR AS datetime, grid_id,
         net_flow_next_hour::DOUBLE AS y_true_net_flow, net_flow::DOUBLE AS y_pred_net_flow
  FROM split WHERE split = 'test'
  UNION ALL
  SELECT 'same_hour_yesterday', datetime + INTERVAL 1 HOUR, grid_id, net_flow_next_hour::DOUBLE,
         net_flow_lag_23::DOUBLE
  FROM split WHERE split = 'test' AND net_flow_lag_23 IS NOT NULL
),
pred AS (
  SELECT *, y_pred_net_flow - y_true_net_flow AS error, abs(y_pred_net_flow - y_true_net_flow) AS abs_error
  FROM persistence
)"""

_PRED = (_clean_ctes(), _flows_ctes(), _ACTIVITY, _PANEL, _STATIONS, _CELL_FEATURES, _DATASET)

TIME_SPLIT_SQL = _with(*_PRED) + "\nSELECT datetime, grid_id, split FROM split"

HISTORICAL_DEMAND_SQL = _with(*_PRED) + """
SELECT grid_id, avg(pickup_count) + avg(dropoff_count) AS historical_avg_demand FROM dataset GROUP BY grid_id"""

PERSISTENCE_FORECAST_SQL = _with(*_PRED) + "\nSELECT * FROM pred"

REGRESSION_METRICS_SQL = _with(*_PRED) + """,
m AS (
  SELECT model, avg(abs(error)) AS MAE, sqrt(avg(error * error)) AS RMSE, sum(error * error) AS sse,
         var_pop(y_true_net_flow) * count(*) AS sst,
         100 * avg(abs(error) / greatest(abs(y_true_net_flow), 1)) AS MAPE,
         100 * avg(2 * abs(error) / greatest(abs(y_true_net_flow) + abs(y_pred_net_flow), 1)) AS sMAPE
  FROM pred GROUP BY model
)
SELECT model, metric, value FROM (
  SELECT model, 'MAE' AS metric, MAE AS value FROM m UNION ALL
  SELECT model, 'RMSE', RMSE FROM m UNION ALL
  SELECT model, 'R2', CASE WHEN sst > 0 THEN 1 - sse / sst WHEN sse = 0 THEN 1.0 ELSE 0.0 END FROM m UNION ALL
  SELECT model, 'MAPE', MAPE FROM m UNION ALL
  SELECT model, 'sMAPE', sMAPE FROM m)"""

RISK_THRESHOLD_SQL = _with(*_PRED) + """
SELECT quantile_cont(abs(net_flow_next_hour), 0.75)::DOUBLE AS threshold FROM split WHERE split = 'train'"""

_RISK = """
thr AS (SELECT quantile_cont(abs(net_flow_next_hour), 0.75) AS t FROM split WHERE split = 'train'),
classified AS (
  SELECT datetime, grid_id, y_pred_net_flow AS predicted_net_flow,
         CASE WHEN y_pred_net_flow < -(SELECT t FROM thr) THEN 'shortage_risk'
              WHEN y_pred_net_flow > (SELECT t FROM thr) THEN 'overflow_risk' ELSE 'balanced' END AS risk_type
  FROM pred WHERE model = 'last_hour'
),
demand AS (SELECT grid_id, avg(pickup_count) + avg(dropoff_count) AS d FROM dataset GROUP BY grid_id),
scored AS (
  SELECT c.datetime, c.grid_id, f.grid_center_lat, f.grid_center_lng, c.predicted_net_flow, c.risk_type,
         abs(c.predicted_net_flow) * coalesce(dm.d, 0) AS dispatch_priority,
         greatest(c.predicted_net_flow, 0) * coalesce(dm.d, 0) * (1 + coalesce(f.transit_congestion_index, 0) / 10)
           AS congestion_score,
         coalesce(f.nearest_subway_distance, 9999.0) AS nearest_subway_distance,
         coalesce(f.subway_count_500m, 0)::BIGINT AS subway_count_500m,
         coalesce(f.subway_count_1000m, 0)::BIGINT AS subway_count_1000m,
         CASE c.risk_type WHEN 'shortage_risk' THEN 'add_bikes' WHEN 'overflow_risk' THEN 'remove_bikes'
              ELSE 'no_action' END AS suggested_action
  FROM classified c LEFT JOIN demand dm USING (grid_id) LEFT JOIN cell_features f USING (grid_id)
)"""

CLASSIFY_RISK_SQL = _with(*_PRED, _RISK) + """
SELECT datetime, grid_id, predicted_net_flow, risk_type,
       CASE risk_type WHEN 'shortage_risk' THEN 'add_bikes' WHEN 'overflow_risk' THEN 'remove_bikes'
            ELSE 'no_action' END AS suggested_action
FROM classified"""

RISK_SCORES_SQL = _with(*_PRED, _RISK) + "\nSELECT * FROM scored"

CONGESTION_TOP_SQL = _with(*_PRED, _RISK) + """
SELECT row_number() OVER (ORDER BY congestion_score DESC, predicted_net_flow DESC, datetime, grid_id)::INT AS position,
       datetime, grid_id, predicted_net_flow, congestion_score, 'overflow_congestion_risk' AS risk_type,
       'remove_bikes_near_transit' AS suggested_action
FROM scored WHERE predicted_net_flow > 0
ORDER BY position LIMIT 10"""

SELECT_MONTHS_SQL = """
WITH tagged AS (SELECT *, substr(source_file, 1, 6) AS month FROM trips),
latest AS (SELECT DISTINCT month FROM tagged ORDER BY month DESC LIMIT 12)
SELECT * FROM tagged WHERE month IN (SELECT month FROM latest)"""

LATEST_SNAPSHOT_SQL = _with(*_PRED) + """
SELECT p.model, p.datetime, p.grid_id, a.grid_center_lat, a.grid_center_lng, p.y_true_net_flow, p.y_pred_net_flow
FROM pred p LEFT JOIN activity a USING (grid_id) WHERE p.datetime = (SELECT max(datetime) FROM pred)"""

TOP_REGION_SERIES_SQL = _with(*_PRED) + """,
busiest AS (SELECT grid_id FROM panel GROUP BY grid_id ORDER BY sum(pickup_count) DESC, grid_id LIMIT 5),
last_hours AS (SELECT DISTINCT datetime FROM pred WHERE model = 'last_hour' ORDER BY datetime DESC LIMIT 120)
SELECT grid_id, datetime, y_true_net_flow, y_pred_net_flow FROM pred
WHERE model = 'last_hour' AND grid_id IN (SELECT grid_id FROM busiest) AND datetime IN (SELECT datetime FROM last_hours)"""

RESIDUAL_TARGET_SQL = _with(*_PRED) + """,
d AS (SELECT datetime, grid_id, split, (net_flow_next_hour - net_flow)::DOUBLE AS delta FROM split),
s AS (SELECT grid_id, avg(delta) AS m, stddev_pop(delta) AS sd FROM d WHERE split = 'train' GROUP BY grid_id),
z AS (SELECT d.datetime, d.grid_id, d.delta, coalesce(s.m, 0.0) AS cell_mean,
             CASE WHEN s.sd IS NULL OR s.sd < 1e-6 THEN 1.0 ELSE s.sd END AS cell_std
      FROM d LEFT JOIN s USING (grid_id))
SELECT datetime, grid_id, delta, cell_mean, cell_std, (delta - cell_mean) / cell_std AS target_z FROM z"""

CAP_ROWS_SQL = _with(*_PRED) + """,
t AS (SELECT datetime, grid_id, (row_number() OVER (ORDER BY datetime, grid_id) - 1)::BIGINT AS position
      FROM split WHERE split = 'train'),
n AS (SELECT count(*) AS n FROM t),
keep AS (SELECT (r.i * (n.n - 1)) // 4999 AS position FROM n, range(5000) r(i))
SELECT datetime, grid_id, position FROM t
WHERE (SELECT n FROM n) <= 5000 OR position IN (SELECT position FROM keep)"""

ERROR_BREAKDOWN_SQL = _with(*_PRED) + """
SELECT model, (isodow(datetime) - 1)::INT AS weekday, hour(datetime)::INT AS hour, count(*)::BIGINT AS n,
       avg(abs_error) AS mae, sqrt(avg(error * error)) AS rmse
FROM pred GROUP BY model, isodow(datetime), hour(datetime)
UNION ALL
SELECT model, NULL::INT, hour(datetime)::INT, count(*)::BIGINT, avg(abs_error), sqrt(avg(error * error))
FROM pred GROUP BY model, hour(datetime)"""

MODEL_GAIN_SQL = _with(*_PRED) + """,
m AS (SELECT model, sqrt(avg(error * error)) AS rmse FROM pred GROUP BY model),
mine AS (SELECT rmse FROM m WHERE model = 'last_hour')
SELECT model AS other_model,
       CASE WHEN rmse = 0 THEN NULL ELSE 100 * (rmse - (SELECT rmse FROM mine)) / rmse END AS gain_pct,
       (SELECT rmse FROM mine) <= (SELECT min(rmse) FROM m) + 1e-9 AS best_or_tied
FROM m WHERE model <> 'last_hour'"""

PREDICTION_DENSITY_SQL = _with(*_PRED) + """,
lh AS (SELECT * FROM pred WHERE model = 'last_hour'),
q AS (SELECT least(quantile_cont(y_true_net_flow, 0.01), quantile_cont(y_pred_net_flow, 0.01)) AS lo,
             greatest(quantile_cont(y_true_net_flow, 0.99), quantile_cont(y_pred_net_flow, 0.99)) AS hi FROM lh),
inside AS (SELECT lh.y_true_net_flow AS t, lh.y_pred_net_flow AS p, q.lo, q.hi FROM lh, q
           WHERE lh.y_true_net_flow BETWEEN q.lo AND q.hi AND lh.y_pred_net_flow BETWEEN q.lo AND q.hi)
SELECT CASE WHEN hi = lo THEN 0 ELSE least(floor((t - lo) / (hi - lo) * 55), 54) END::INT AS true_bin,
       CASE WHEN hi = lo THEN 0 ELSE least(floor((p - lo) / (hi - lo) * 55), 54) END::INT AS pred_bin,
       count(*)::BIGINT AS count
FROM inside GROUP BY 1, 2"""

WINSORIZE_SQL = _with(*_PRED) + """,
q AS (SELECT quantile_cont(net_flow, [0.01, 0.99]) AS q FROM panel),
e AS (SELECT model, quantile_cont(abs_error, 0.98) AS q98 FROM pred GROUP BY model)
SELECT 'net_flow' AS series, NULL::VARCHAR AS model, datetime, grid_id, net_flow::DOUBLE AS value,
       least(greatest(net_flow, q.q[1]), q.q[2])::DOUBLE AS clipped
FROM panel, q
UNION ALL
SELECT 'abs_error', p.model, p.datetime, p.grid_id, p.abs_error, least(p.abs_error, e.q98)
FROM pred p JOIN e USING (model)"""

DENSITY_CURVE_SQL = _with(*_PRED) + """,
r AS (SELECT min(error) AS lo, max(error) AS hi FROM pred),
st AS (SELECT model, 1.06 * stddev_samp(error) * pow(count(*)::DOUBLE, -0.2) AS h FROM pred GROUP BY model),
g AS (SELECT range AS point, r.lo + range * ((r.hi - r.lo) / 199) AS x FROM range(200), r)
SELECT p.model, g.point::INT AS point, g.x,
       avg(exp(-pow((g.x - p.error) / st.h, 2) / 2) / (st.h * sqrt(2 * pi()))) AS density
FROM pred p JOIN st USING (model), g GROUP BY p.model, g.point, g.x"""

LATEST_CONGESTION_SQL = _with(*_PRED) + """,
lt AS (SELECT * FROM pred WHERE model = 'last_hour'
       AND datetime = (SELECT max(datetime) FROM pred WHERE model = 'last_hour')),
emax AS (SELECT max(total_events) AS e FROM cells)
SELECT l.datetime, l.grid_id, a.grid_center_lat, a.grid_center_lng, l.y_pred_net_flow AS predicted_net_flow,
       greatest(l.y_pred_net_flow, 0) * (coalesce(a.total_events, 0) / greatest((SELECT e FROM emax), 1))
         * (1 + coalesce(f.transit_congestion_index, 0) / 10) AS congestion
FROM lt l LEFT JOIN cells a USING (grid_id) LEFT JOIN cell_features f USING (grid_id)"""

LATEST_DISPATCH_SQL = _with(*_PRED) + """,
thr AS (SELECT quantile_cont(abs(net_flow_next_hour), 0.75) AS t FROM split WHERE split = 'train'),
past AS (
  SELECT datetime, grid_id,
         avg(pickup_count) OVER w + avg(dropoff_count) OVER w AS d
  FROM panel WINDOW w AS (PARTITION BY grid_id ORDER BY datetime ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
),
lt AS (SELECT * FROM pred WHERE model = 'last_hour'
       AND datetime = (SELECT max(datetime) FROM pred WHERE model = 'last_hour')),
c AS (
  SELECT l.datetime, l.grid_id, l.y_pred_net_flow AS predicted_net_flow, p.d AS historical_avg_demand,
         CASE WHEN l.y_pred_net_flow < -(SELECT t FROM thr) THEN 'shortage_risk'
              WHEN l.y_pred_net_flow > (SELECT t FROM thr) THEN 'overflow_risk' ELSE 'normal' END AS risk_type
  FROM lt l LEFT JOIN past p ON p.grid_id = l.grid_id AND p.datetime = l.datetime - INTERVAL 1 HOUR
)
SELECT datetime, grid_id, predicted_net_flow, historical_avg_demand, risk_type,
       abs(predicted_net_flow) * coalesce(historical_avg_demand, 0) AS dispatch_priority,
       row_number() OVER (PARTITION BY risk_type ORDER BY abs(predicted_net_flow) * coalesce(historical_avg_demand, 0)
                          DESC, grid_id)::INT AS position
FROM c WHERE risk_type <> 'normal'
QUALIFY position <= 10"""

def _dispatch_side(side: str, label: str, action: str, extreme: str) -> str:
    return f"""
{side}_primary AS (
  SELECT *, 0 AS part, row_number() OVER (ORDER BY dispatch_priority DESC, datetime, grid_id) AS p
  FROM scored WHERE risk_type = '{label}' QUALIFY p <= 10
),
{side}_fill AS (
  SELECT *, 1 AS part, row_number() OVER (ORDER BY predicted_net_flow {extreme}, datetime, grid_id) AS p
  FROM scored WHERE (SELECT count(*) FROM {side}_primary) < 10 QUALIFY p <= 10
),
{side}_rows AS (
  SELECT * FROM (SELECT * FROM {side}_primary UNION ALL SELECT * FROM {side}_fill)
  QUALIFY row_number() OVER (PARTITION BY datetime, grid_id ORDER BY part, p) = 1
),
{side} AS (
  SELECT '{side}' AS side, row_number() OVER (ORDER BY part, p)::INT AS position, datetime, grid_id,
         predicted_net_flow, '{label}' AS risk_type, dispatch_priority, congestion_score,
         '{action}' AS suggested_action
  FROM {side}_rows QUALIFY position <= 10
)"""


DISPATCH_TOP_SQL = _with(*_PRED, _RISK, _dispatch_side("shortage", "shortage_risk", "add_bikes", "ASC"),
                         _dispatch_side("overflow", "overflow_risk", "remove_bikes", "DESC")) + """
SELECT * FROM shortage UNION ALL SELECT * FROM overflow"""

REGIONAL_MODEL_DATASET_SQL = _with(*_PRED) + """
SELECT datetime, grid_id, pickup_count, dropoff_count, net_flow, pickup_member_count, pickup_casual_count,
       pickup_electric_count, pickup_classic_count, grid_center_lat, grid_center_lng, nearest_subway_distance,
       subway_count_500m, subway_count_1000m, transit_congestion_index, hour::INT AS hour, weekday::INT AS weekday,
       month::INT AS month, (weekday >= 5)::INT AS is_weekend, (hour IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
       sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
       sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
       pickup_lag_1::DOUBLE AS pickup_lag_1, pickup_lag_2::DOUBLE AS pickup_lag_2,
       pickup_lag_3::DOUBLE AS pickup_lag_3, pickup_lag_24::DOUBLE AS pickup_lag_24,
       pickup_lag_168::DOUBLE AS pickup_lag_168, dropoff_lag_1::DOUBLE AS dropoff_lag_1,
       dropoff_lag_24::DOUBLE AS dropoff_lag_24, dropoff_lag_168::DOUBLE AS dropoff_lag_168,
       net_flow_lag_1::DOUBLE AS net_flow_lag_1, net_flow_lag_24::DOUBLE AS net_flow_lag_24,
       net_flow_lag_168::DOUBLE AS net_flow_lag_168, pickup_rolling_mean_3, pickup_rolling_mean_24,
       pickup_rolling_mean_168, dropoff_rolling_mean_24, net_flow_rolling_mean_24, net_flow_rolling_std_24,
       pickup_count_next_hour::DOUBLE AS pickup_count_next_hour,
       dropoff_count_next_hour::DOUBLE AS dropoff_count_next_hour, net_flow_next_hour::DOUBLE AS net_flow_next_hour
FROM dataset"""

RISK_HIGHLIGHTS_SQL = _with(*_PRED, _RISK, _dispatch_side("shortage", "shortage_risk", "add_bikes", "ASC")) + """,
congestion AS (
  SELECT row_number() OVER (ORDER BY congestion_score DESC, predicted_net_flow DESC, datetime, grid_id) AS position,
         datetime, grid_id, predicted_net_flow, congestion_score
  FROM scored WHERE predicted_net_flow > 0 QUALIFY position <= 10
)
SELECT 'shortage' AS kind, row_number() OVER (ORDER BY predicted_net_flow, datetime, grid_id)::INT AS rank,
       datetime, grid_id, predicted_net_flow, dispatch_priority AS score
FROM shortage QUALIFY rank <= 8
UNION ALL
SELECT 'congestion', row_number() OVER (ORDER BY position, datetime, grid_id)::INT AS rank, datetime, grid_id,
       predicted_net_flow, congestion_score
FROM congestion QUALIFY rank <= 8"""

INCREMENTAL_TRIP_INGEST_SQL = _with(_clean_ctes()) + """
SELECT ride_id, started_at, ended_at, duration_min, start_grid_id, end_grid_id, start_hour, end_hour, is_member,
       is_casual, is_electric, is_classic, source_file
FROM clean"""

STREAMING_CELL_FLOWS_SQL = (_with(_clean_ctes(), _flows_ctes())
                            + "\nSELECT datetime, grid_id, pickup_count, dropoff_count FROM flows")

ADJACENCY_MATRIX_SQL = _with(*_GRAPH, _HYBRID) + """,
pos AS (SELECT grid_id, (row_number() OVER (ORDER BY grid_id) - 1)::INT AS position FROM cells),
sym AS (
  SELECT p.grid_id AS i, q.grid_id AS j,
         CASE WHEN p.grid_id = q.grid_id THEN coalesce(a.trip_count, 0)
              ELSE coalesce(a.trip_count, 0) + coalesce(b.trip_count, 0) END AS trips
  FROM pos p CROSS JOIN pos q
  LEFT JOIN od a ON a.source_grid_id = p.grid_id AND a.target_grid_id = q.grid_id
  LEFT JOIN od b ON b.source_grid_id = q.grid_id AND b.target_grid_id = p.grid_id
)
SELECT p.position, p.grid_id,
       list(coalesce(n.norm_weight, 0.0) ORDER BY q.position) AS adjacency,
       list(s.trips::DOUBLE ORDER BY q.position) AS od_matrix
FROM pos p CROSS JOIN pos q
LEFT JOIN norm n ON n.source_grid_id = p.grid_id AND n.target_grid_id = q.grid_id
JOIN sym s ON s.i = p.grid_id AND s.j = q.grid_id
GROUP BY p.position, p.grid_id"""

_DATASET_NUMERIC = ("pickup_count", "dropoff_count", "net_flow", "pickup_member_count", "pickup_casual_count",
                    "pickup_electric_count", "pickup_classic_count", "grid_center_lat", "grid_center_lng",
                    "nearest_subway_distance", "subway_count_500m", "subway_count_1000m", "transit_congestion_index",
                    "hour", "weekday", "month", "is_weekend", "is_rush_hour", "hour_sin", "hour_cos", "weekday_sin",
                    "weekday_cos", "pickup_lag_1", "pickup_lag_2", "pickup_lag_3", "pickup_lag_24", "pickup_lag_168",
                    "dropoff_lag_1", "dropoff_lag_24", "dropoff_lag_168", "net_flow_lag_1", "net_flow_lag_24",
                    "net_flow_lag_168", "pickup_rolling_mean_3", "pickup_rolling_mean_24", "pickup_rolling_mean_168",
                    "dropoff_rolling_mean_24", "net_flow_rolling_mean_24", "net_flow_rolling_std_24",
                    "pickup_count_next_hour", "dropoff_count_next_hour", "net_flow_next_hour")

DESCRIBE_FEATURES_SQL = "WITH model_table AS (" + REGIONAL_MODEL_DATASET_SQL + """),
longs AS (
  SELECT unnest(map_keys(m)) AS "column", unnest(map_values(m)) AS v
  FROM (SELECT MAP([""" + ", ".join(f"'{c}'" for c in _DATASET_NUMERIC) + """],
                   [""" + ", ".join(f"{c}::DOUBLE" for c in _DATASET_NUMERIC) + """]) AS m FROM model_table)
)
SELECT "column", count(v)::BIGINT AS count, round(avg(v), 2) AS mean, round(stddev_samp(v), 2) AS std,
       round(min(v), 2) AS min, round(quantile_cont(v, 0.25), 2) AS p25, round(quantile_cont(v, 0.5), 2) AS p50,
       round(quantile_cont(v, 0.75), 2) AS p75, round(max(v), 2) AS max
FROM longs GROUP BY 1"""

CLEANING_REPORT_SQL = _with(_clean_ctes()) + """,
counts AS (
  SELECT (SELECT count(*) FROM trips) AS n0, (SELECT count(*) FROM raw_ok) AS n1, (SELECT count(*) FROM firsts) AS n2,
         (SELECT count(*) FROM timed) AS n3, (SELECT count(*) FROM timed WHERE duration_min BETWEEN 1 AND 1440) AS n4,
         (SELECT count(*) FROM clean) AS n5
)
SELECT * FROM (VALUES (1, 'incomplete_row'), (2, 'repeated_ride'), (3, 'unreadable_time'),
                      (4, 'duration_out_of_range'), (5, 'outside_box')) r(step, rule),
LATERAL (SELECT CASE r.step WHEN 1 THEN n0 - n1 WHEN 2 THEN n1 - n2 WHEN 3 THEN n2 - n3 WHEN 4 THEN n3 - n4
                            ELSE n4 - n5 END::BIGINT AS rows_removed,
                CASE r.step WHEN 1 THEN n1 WHEN 2 THEN n2 WHEN 3 THEN n3 WHEN 4 THEN n4 ELSE n5 END::BIGINT
                  AS rows_remaining
         FROM counts)"""

_FEATURES = [c for c in _DATASET_NUMERIC if not c.endswith("_next_hour")]

STANDARDIZE_SQL = "WITH model_table AS (" + REGIONAL_MODEL_DATASET_SQL + """),
hour_pos AS (
  SELECT datetime, row_number() OVER (ORDER BY datetime) - 1 AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT datetime FROM model_table)
),
longs AS (
  SELECT datetime, grid_id, is_train, unnest(map_keys(m)) AS feature, unnest(map_values(m)) AS x
  FROM (SELECT t.datetime, t.grid_id, h.pos < floor(h.n * 0.7) AS is_train,
               MAP([""" + ", ".join(f"'{c}'" for c in _FEATURES) + """],
                   [""" + ", ".join(f"t.{c}::DOUBLE" for c in _FEATURES) + """]) AS m
        FROM model_table t JOIN hour_pos h USING (datetime))
),
stats AS (SELECT feature, avg(x) AS mu, stddev_pop(x) AS sd FROM longs WHERE is_train GROUP BY feature)
SELECT datetime, grid_id, feature,
       (x - coalesce(mu, 0.0)) / CASE WHEN sd IS NULL OR isnan(sd) OR sd < 1e-6 THEN 1.0 ELSE sd END AS value
FROM longs LEFT JOIN stats USING (feature)"""

SPATIAL_CORRELATION_SQL = "WITH model_table AS (" + REGIONAL_MODEL_DATASET_SQL + """),
per_cell AS (
  SELECT grid_id, """ + ", ".join(f"round(avg({c}::DOUBLE), 12) AS {c}" for c in _FEATURES) + """,
         round(avg(abs(net_flow)::DOUBLE), 12) AS t
  FROM model_table GROUP BY grid_id
),
longs AS (
  SELECT grid_id, t, unnest(map_keys(m)) AS feature, unnest(map_values(m)) AS x
  FROM (SELECT grid_id, t, MAP([""" + ", ".join(f"'{c}'" for c in _FEATURES) + """],
                               [""" + ", ".join(_FEATURES) + """]) AS m FROM per_cell)
),
corr AS (
  SELECT feature, CASE WHEN stddev_samp(x) * stddev_samp(t) > 0
                       THEN covar_samp(x, t) / (stddev_samp(x) * stddev_samp(t)) END AS correlation
  FROM longs GROUP BY feature
)
SELECT feature, correlation, row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INT AS rank
FROM corr QUALIFY rank <= 13"""

QUERIES = {
    "clean_trips": CLEAN_TRIPS_SQL,
    "cell_flows": CELL_FLOWS_SQL,
    "cell_flows_each_end": CELL_FLOWS_EACH_END_SQL,
    "cell_activity": CELL_ACTIVITY_SQL,
    "top_regions": TOP_REGIONS_SQL,
    "regional_panel": REGIONAL_PANEL_SQL,
    "od_counts": OD_COUNTS_SQL,
    "hourly_demand": HOURLY_DEMAND_SQL,
    "system_trend": SYSTEM_TREND_SQL,
    "peak_hour_snapshot": PEAK_HOUR_SNAPSHOT_SQL,
    "normalize_transit_stops": NORMALIZE_TRANSIT_STOPS_SQL,
    "transit_cell_features": TRANSIT_CELL_FEATURES_SQL,
    "knn_edges": KNN_EDGES_SQL,
    "od_edges": OD_EDGES_SQL,
    "hybrid_adjacency": HYBRID_ADJACENCY_SQL,
    "normalized_adjacency": NORMALIZED_ADJACENCY_SQL,
    "region_graph_edges": REGION_GRAPH_EDGES_SQL,
    "graph_propagate": GRAPH_PROPAGATE_SQL,
    "time_split": TIME_SPLIT_SQL,
    "historical_demand": HISTORICAL_DEMAND_SQL,
    "persistence_forecast": PERSISTENCE_FORECAST_SQL,
    "regression_metrics": REGRESSION_METRICS_SQL,
    "risk_threshold": RISK_THRESHOLD_SQL,
    "classify_risk": CLASSIFY_RISK_SQL,
    "risk_scores": RISK_SCORES_SQL,
    "congestion_top": CONGESTION_TOP_SQL,
    "dispatch_top": DISPATCH_TOP_SQL,
    "regional_model_dataset": REGIONAL_MODEL_DATASET_SQL,
    "incremental_trip_ingest": INCREMENTAL_TRIP_INGEST_SQL,
    "cleaning_report": CLEANING_REPORT_SQL,
    "adjacency_matrix": ADJACENCY_MATRIX_SQL,
    "describe_features": DESCRIBE_FEATURES_SQL,
    "standardize": STANDARDIZE_SQL,
    "spatial_correlation": SPATIAL_CORRELATION_SQL,
    "risk_highlights": RISK_HIGHLIGHTS_SQL,
    "select_months": SELECT_MONTHS_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "top_region_series": TOP_REGION_SERIES_SQL,
    "residual_target": RESIDUAL_TARGET_SQL,
    "cap_rows": CAP_ROWS_SQL,
    "error_breakdown": ERROR_BREAKDOWN_SQL,
    "model_gain": MODEL_GAIN_SQL,
    "prediction_density": PREDICTION_DENSITY_SQL,
    "winsorize": WINSORIZE_SQL,
    "density_curve": DENSITY_CURVE_SQL,
    "latest_congestion": LATEST_CONGESTION_SQL,
    "latest_dispatch": LATEST_DISPATCH_SQL,
}
