"""Independent SQL (DuckDB dialect) for the queries built on the dock and point-of-interest feeds.

The stored replies are unpacked with DuckDB's JSON functions and joined to
the chosen cells by brute force (every cell against every point), so these
statements check the Spark parsers and the bucketed spatial joins by a
different route.
"""

from __future__ import annotations

from tripflow.plans.graph_sql import (_ACTIVITY, _CELL_FEATURES, _PANEL, _STATIONS, _clean_ctes, _flows_ctes, _hav,
                                      _with)

_NUM = "CASE WHEN isnan(TRY_CAST({x} AS DOUBLE)) THEN NULL ELSE TRY_CAST({x} AS DOUBLE) END"


def _num(x: str) -> str:
    return _NUM.format(x=x)


def _latest_list(feed: str, name: str) -> str:
    return f"""
{name}_reply AS (
  SELECT payload FROM dock_feed WHERE feed = '{feed}' ORDER BY last_updated DESC, snapshot_id DESC LIMIT 1
),
{name}_items AS (
  SELECT unnest(l) AS e, generate_subscripts(l, 1) AS pos
  FROM (SELECT json_extract(coalesce(json_extract(payload, '$.data.stations'), json_extract(payload, '$.stations')),
                            '$[*]') AS l FROM {name}_reply)
),
{name}_first AS (
  SELECT * FROM (SELECT json_extract_string(e, '$.station_id') AS station_id, pos, e FROM {name}_items)
  WHERE station_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY pos) = 1
)"""


_DOCKS = _latest_list("station_information", "info") + "," + _latest_list("station_status", "status") + f""",
info AS (
  SELECT station_id, json_extract_string(e, '$.name') AS name, {_num("json_extract_string(e, '$.lat')")} AS lat,
         {_num("json_extract_string(e, '$.lon')")} AS lng,
         coalesce(trunc(TRY_CAST(json_extract_string(e, '$.capacity') AS DOUBLE))::BIGINT, 0) AS capacity
  FROM info_first
),
status AS (
  SELECT station_id,
         {", ".join(f"trunc(TRY_CAST(json_extract_string(e, '$.{c}') AS DOUBLE))::BIGINT AS {c}"
                    for c in ("num_bikes_available", "num_docks_available", "num_ebikes_available"))}
  FROM status_first
),
docks AS (
  SELECT i.station_id, i.name, i.lat, i.lng, i.capacity,
         coalesce(s.num_bikes_available, 0) AS num_bikes_available,
         coalesce(s.num_docks_available, 0) AS num_docks_available,
         coalesce(s.num_ebikes_available, 0) AS num_ebikes_available
  FROM info i LEFT JOIN status s USING (station_id)
  WHERE i.lat IS NOT NULL AND i.lng IS NOT NULL
)"""

_POIS = f"""
poi_items AS (
  SELECT unnest(json_extract(payload, '$.elements[*]')) AS e FROM poi_feed
),
poi_fields AS (
  SELECT {_num("json_extract_string(e, '$.lat')")} AS lat, {_num("json_extract_string(e, '$.lon')")} AS lon,
         {_num("json_extract_string(e, '$.center.lat')")} AS clat,
         {_num("json_extract_string(e, '$.center.lon')")} AS clon,
         json_extract_string(e, '$.tags.shop') AS shop, json_extract_string(e, '$.tags.amenity') AS amenity,
         json_extract_string(e, '$.tags.leisure') AS leisure, json_extract_string(e, '$.tags.landuse') AS landuse
  FROM poi_items
),
pois AS (
  SELECT DISTINCT * FROM (
    SELECT CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lat ELSE clat END AS lat,
           CASE WHEN lat IS NOT NULL AND lon IS NOT NULL AND lat <> 0 AND lon <> 0 THEN lon ELSE clon END AS lng,
           CASE WHEN shop IS NOT NULL AND shop <> '' THEN 'shop'
                WHEN amenity IN ('restaurant', 'cafe', 'school') THEN amenity
                WHEN leisure = 'park' THEN 'park'
                WHEN landuse IN ('residential', 'commercial') THEN landuse END AS poi_type
    FROM poi_fields)
  WHERE lat IS NOT NULL AND lng IS NOT NULL AND poi_type IS NOT NULL
)"""

_POI_TYPES = ("shop", "restaurant", "cafe", "school", "park", "residential", "commercial")

_GRID = "printf('%.2f_%.2f', round_even(lat / 0.01, 0) * 0.01, round_even(lng / 0.01, 0) * 0.01)"

_SUPPLY = """
supply AS (
  SELECT c.grid_id, coalesce(a.station_count, 0)::BIGINT AS station_count,
         coalesce(a.total_capacity, 0)::BIGINT AS total_capacity, coalesce(a.current_bikes, 0)::BIGINT AS current_bikes,
         coalesce(a.current_empty_docks, 0)::BIGINT AS current_empty_docks,
         coalesce(a.current_ebikes, 0)::BIGINT AS current_ebikes
  FROM cells c LEFT JOIN (
    SELECT """ + _GRID + """ AS grid_id, count(DISTINCT station_id) AS station_count, sum(capacity) AS total_capacity,
           sum(num_bikes_available) AS current_bikes, sum(num_docks_available) AS current_empty_docks,
           sum(num_ebikes_available) AS current_ebikes
    FROM docks GROUP BY 1) a USING (grid_id)
)"""

_POI_COUNTS = f"""
poi_pairs AS (
  SELECT c.grid_id, p.poi_type
  FROM cells c JOIN pois p ON {_hav('c.grid_center_lat', 'c.grid_center_lng', 'p.lat', 'p.lng')} <= 500
),
poi_cell AS (
  SELECT c.grid_id, {", ".join(f"count(p.poi_type) FILTER (WHERE p.poi_type = '{t}')::BIGINT AS {t}_count_500m"
                               for t in _POI_TYPES)}
  FROM cells c LEFT JOIN poi_pairs p USING (grid_id) GROUP BY c.grid_id
)"""

_BASE = (_clean_ctes(), _flows_ctes(), _ACTIVITY)

PARSE_STATION_FEED_SQL = "WITH " + _DOCKS + "\nSELECT * FROM docks"

PARSE_POIS_SQL = "WITH " + _POIS + "\nSELECT * FROM pois"

DOCK_SUPPLY_SQL = _with(*_BASE, _DOCKS, _SUPPLY) + "\nSELECT * FROM supply"

POI_COUNTS_SQL = _with(*_BASE, _POIS, _POI_COUNTS) + "\nSELECT * FROM poi_cell"

CELL_SUMMARY_SQL = _with(*_BASE, _PANEL, _STATIONS, _CELL_FEATURES, _DOCKS, _SUPPLY, _POIS, _POI_COUNTS) + f"""
SELECT c.grid_id, coalesce(t.p, 0)::BIGINT AS total_pickups, coalesce(t.d, 0)::BIGINT AS total_dropoffs,
       (coalesce(t.p, 0) + coalesce(t.d, 0))::BIGINT AS total_demand, coalesce(t.m, 0.0) AS mean_abs_net_flow,
       s.station_count,
       ({" + ".join(f"p.{t}_count_500m" for t in _POI_TYPES)} + coalesce(f.subway_count_500m, 0))::BIGINT AS poi_total
FROM cells c
LEFT JOIN (SELECT grid_id, sum(pickup_count) AS p, sum(dropoff_count) AS d, avg(abs(net_flow)) AS m
           FROM panel GROUP BY grid_id) t USING (grid_id)
LEFT JOIN supply s USING (grid_id) LEFT JOIN poi_cell p USING (grid_id) LEFT JOIN cell_features f USING (grid_id)"""

POINTS_IN_EXTENT_SQL = _with(*_BASE, _STATIONS, _DOCKS, _POIS) + """,
ext AS (SELECT min(grid_center_lat) AS a, max(grid_center_lat) AS b, min(grid_center_lng) AS c,
               max(grid_center_lng) AS d FROM cells)
SELECT 'transit' AS layer, station_key AS point_key, lat, lng FROM stations, ext
WHERE lat BETWEEN a - 0.035 AND b + 0.035 AND lng BETWEEN c - 0.035 AND d + 0.035
UNION ALL
SELECT 'dock', station_id, lat, lng FROM docks, ext
WHERE lat BETWEEN a - 0.035 AND b + 0.035 AND lng BETWEEN c - 0.035 AND d + 0.035
UNION ALL
SELECT 'poi', poi_type, lat, lng FROM pois, ext
WHERE lat BETWEEN greatest(a - 0.02, 40.45) AND least(b + 0.02, 41.05)
  AND lng BETWEEN greatest(c - 0.02, -74.35) AND least(d + 0.02, -73.55)"""

DOCK_TURNOVER_SQL = _with(*_BASE, _PANEL, _DOCKS, _SUPPLY) + """,
days AS (SELECT greatest(count(DISTINCT datetime::DATE), 1)::DOUBLE AS n FROM panel),
per_cell AS (SELECT grid_id, sum(pickup_count) AS p, sum(dropoff_count) AS q FROM panel GROUP BY grid_id)
SELECT c.grid_id, s.station_count, s.total_capacity, coalesce(t.p, 0) / d.n AS mean_daily_pickups,
       coalesce(t.q, 0) / d.n AS mean_daily_dropoffs,
       CASE WHEN s.total_capacity > 0 THEN (coalesce(t.p, 0) / d.n + coalesce(t.q, 0) / d.n) / s.total_capacity END
         AS daily_turnover
FROM cells c LEFT JOIN per_cell t USING (grid_id) LEFT JOIN supply s USING (grid_id), days d"""

_ALL_CELLS = """
cells AS (
  SELECT grid_id, split_part(grid_id, '_', 1)::DOUBLE AS grid_center_lat,
         split_part(grid_id, '_', 2)::DOUBLE AS grid_center_lng,
         (sum(pickup_count) + sum(dropoff_count))::BIGINT AS total_events
  FROM flows GROUP BY grid_id
)"""


def _lag(col: str, name: str, k: int) -> str:
    return f"lag({col}, {k}) OVER w::DOUBLE AS {name}_lag_{k}"


def _trailing_mean(col: str, name: str, n: int) -> str:
    frame = f"(w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING)"
    return f"CASE WHEN count({col}) OVER {frame} = {n} THEN avg({col}) OVER {frame} END AS {name}_rolling_mean_{n}"


_SPATIAL_WINDOWS = ",\n         ".join(
    [_lag("pickup_count", "pickup", k) for k in (1, 2, 3, 24, 168)]
    + [_lag("dropoff_count", "dropoff", k) for k in (1, 24, 168)]
    + [_lag("net_flow", "net_flow", k) for k in (1, 24, 168)]
    + [_trailing_mean("net_flow", "net_flow", 24)]
    + [_lag("dropoff_count", "dropoff", k) for k in (2, 3)]
    + [_lag("net_flow", "net_flow", k) for k in (2, 3)]
    + [_trailing_mean("net_flow", "net_flow", n) for n in (3, 6)]
    + ["avg(pickup_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) + "
       "avg(dropoff_count) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS historical_avg_demand"])

SPATIAL_MODEL_DATASET_SQL = _with(_clean_ctes(box="each"), _flows_ctes(each=True), _ALL_CELLS, _PANEL, _STATIONS,
                                  _CELL_FEATURES, _DOCKS, _SUPPLY, _POIS, _POI_COUNTS) + f""",
feat AS (
  SELECT p.*, f.nearest_subway_distance, f.subway_count_500m, f.subway_count_1000m, f.transit_congestion_index,
         hour(p.datetime)::INT AS hour, (isodow(p.datetime) - 1)::INT AS weekday, month(p.datetime)::INT AS month,
         {", ".join(f"q.{t}_count_500m" for t in _POI_TYPES)},
         s.station_count, s.total_capacity, s.current_bikes, s.current_empty_docks, s.current_ebikes
  FROM panel p LEFT JOIN cell_features f USING (grid_id) LEFT JOIN poi_cell q USING (grid_id)
  LEFT JOIN supply s USING (grid_id)
),
win AS (
  SELECT datetime, grid_id, pickup_count, dropoff_count, net_flow, pickup_member_count, pickup_casual_count,
         pickup_electric_count, pickup_classic_count, grid_center_lat, grid_center_lng, nearest_subway_distance,
         subway_count_500m, subway_count_1000m, transit_congestion_index, hour, weekday, month,
         (weekday >= 5)::INT AS is_weekend, (hour IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
         sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
         sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
         {_SPATIAL_WINDOWS},
         {", ".join(f"{t}_count_500m" for t in _POI_TYPES)},
         station_count, total_capacity, current_bikes, current_empty_docks, current_ebikes,
         lead(pickup_count, 1) OVER w::DOUBLE AS pickup_count_next_hour,
         lead(dropoff_count, 1) OVER w::DOUBLE AS dropoff_count_next_hour,
         lead(net_flow, 1) OVER w::DOUBLE AS net_flow_next_hour
  FROM feat WINDOW w AS (PARTITION BY grid_id ORDER BY datetime)
)
SELECT * FROM win WHERE COLUMNS(*) IS NOT NULL"""

QUERIES = {
    "parse_station_feed": PARSE_STATION_FEED_SQL,
    "parse_pois": PARSE_POIS_SQL,
    "dock_supply": DOCK_SUPPLY_SQL,
    "poi_counts": POI_COUNTS_SQL,
    "cell_summary": CELL_SUMMARY_SQL,
    "points_in_extent": POINTS_IN_EXTENT_SQL,
    "dock_turnover": DOCK_TURNOVER_SQL,
    "spatial_model_dataset": SPATIAL_MODEL_DATASET_SQL,
}
