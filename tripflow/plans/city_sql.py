"""Independent SQL (DuckDB dialect) for the deterministic queries of the city job.

Each constant is a complete query over the landed tables registered as views
under their own names.  The weather replies are parsed with DuckDB's JSON
functions, gaps are filled with window functions, and the descriptive tables
are plain aggregates, so these statements check the Spark code by a
different route.
"""

from __future__ import annotations

from tripflow.plans.graph_sql import HOURLY_DEMAND_SQL, PERSISTENCE_FORECAST_SQL, REGIONAL_PANEL_SQL

WEATHER_VARS = ("temperature_2m", "relative_humidity_2m", "precipitation", "rain", "wind_speed_10m", "cloud_cover")


def _fill(v: str, x: str, order: str = "datetime") -> str:
    """Linear fill of ``v`` along numeric position ``x``; edges take the nearest known value."""
    prev = f"ORDER BY {order} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    nxt = f"ORDER BY {order} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING"
    px = f"last_value(CASE WHEN {v} IS NOT NULL THEN {x} END IGNORE NULLS) OVER ({prev})"
    pv = f"last_value({v} IGNORE NULLS) OVER ({prev})"
    nx = f"first_value(CASE WHEN {v} IS NOT NULL THEN {x} END IGNORE NULLS) OVER ({nxt})"
    nv = f"first_value({v} IGNORE NULLS) OVER ({nxt})"
    return (f"CASE WHEN {v} IS NOT NULL THEN {v} WHEN {pv} IS NULL THEN {nv} WHEN {nv} IS NULL THEN {pv} "
            f"WHEN {nx} = {px} THEN {pv} ELSE {pv} + ({nv} - {pv}) * ({x} - {px}) / ({nx} - {px}) END")


_VALUES = ",\n         ".join(
    f"TRY_CAST(json_extract_string(h, '$.{v}[' || i || ']') AS DOUBLE) AS {v}" for v in WEATHER_VARS)

_PARSED = f"""
replies AS (
  SELECT fetch_id, json_extract(payload, '$.hourly') AS h FROM weather_feed
),
positions AS (
  SELECT fetch_id, h, unnest(range(json_array_length(h, '$.time')::BIGINT)) AS i FROM replies WHERE h IS NOT NULL
),
values_at AS (
  SELECT fetch_id, i, json_extract_string(h, '$.time[' || i || ']') AS t,
         {_VALUES}
  FROM positions
),
timed AS (
  SELECT *, CASE WHEN regexp_full_match(t, '\\d{{4}}-\\d{{2}}-\\d{{2}}T\\d{{2}}:\\d{{2}}')
                 THEN try_strptime(t, '%Y-%m-%dT%H:%M') END AS datetime
  FROM values_at
),
weather_rows AS (
  SELECT datetime::TIMESTAMP AS datetime, {", ".join(f"CASE WHEN isnan({v}) THEN NULL ELSE {v} END AS {v}"
                                                     for v in WEATHER_VARS)}
  FROM timed WHERE datetime IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY datetime ORDER BY fetch_id, i) = 1
),
weather AS (
  SELECT datetime, {", ".join(f"{_fill(v, 'epoch_us(datetime)::DOUBLE')} AS {v}" for v in WEATHER_VARS)}
  FROM weather_rows
)"""

PARSE_WEATHER_SQL = "WITH " + _PARSED + "\nSELECT * FROM weather_rows"

HOURLY_WEATHER_SQL = "WITH " + _PARSED + """
SELECT *, (precipitation > 0)::INT AS is_rain, (precipitation >= 2)::INT AS is_heavy_rain FROM weather"""

_COUNTS = ("rental_count", "casual_count", "member_count", "electric_count", "classic_count")

_CITY = "WITH " + _PARSED + f""",
demand AS ({HOURLY_DEMAND_SQL}),
span AS (
  SELECT greatest((SELECT min(datetime) FROM demand), (SELECT min(datetime) FROM weather)) AS lo,
         least((SELECT max(datetime) FROM demand), (SELECT max(datetime) FROM weather)) AS hi
),
spine AS (
  SELECT unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS datetime FROM span WHERE lo <= hi
),
joined AS (
  SELECT s.datetime, row_number() OVER (ORDER BY s.datetime)::DOUBLE AS pos,
         {", ".join(f"coalesce(d.{c}, 0)::DOUBLE AS {c}" for c in _COUNTS)},
         {", ".join(f"w.{v}" for v in WEATHER_VARS)}
  FROM spine s LEFT JOIN demand d USING (datetime) LEFT JOIN weather w USING (datetime)
),
aligned AS (
  SELECT datetime, {", ".join(_COUNTS)}, {", ".join(f"{_fill(v, 'pos')} AS {v}" for v in WEATHER_VARS)}
  FROM joined
),
calendar AS (
  SELECT *, (precipitation > 0)::INT AS is_rain, (precipitation >= 2)::INT AS is_heavy_rain,
         hour(datetime)::INT AS hour, (isodow(datetime) - 1)::INT AS weekday, month(datetime)::INT AS month,
         day(datetime)::INT AS day
  FROM aligned
),
full_table AS (
  SELECT datetime, {", ".join(_COUNTS)}, {", ".join(WEATHER_VARS)}, is_rain, is_heavy_rain, hour, weekday, month,
         day, (weekday >= 5)::INT AS is_weekend, (hour IN (7, 8, 9, 17, 18, 19))::INT AS is_rush_hour,
         sin(2 * pi() * hour / 24) AS hour_sin, cos(2 * pi() * hour / 24) AS hour_cos,
         sin(2 * pi() * weekday / 7) AS weekday_sin, cos(2 * pi() * weekday / 7) AS weekday_cos,
         {", ".join(f"lag(rental_count, {k}) OVER w AS lag_{k}" for k in (1, 2, 3, 24, 168))},
         {", ".join(f"CASE WHEN count(rental_count) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) = {n} "
                    f"THEN avg(rental_count) OVER (w ROWS BETWEEN {n} PRECEDING AND 1 PRECEDING) END AS rolling_mean_{n}"
                    for n in (3, 6, 24))},
         CASE WHEN count(rental_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) = 24
              THEN stddev_samp(rental_count) OVER (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING) END AS rolling_std_24,
         lead(rental_count, 1) OVER w AS target_next_hour
  FROM calendar WINDOW w AS (ORDER BY datetime)
),
city AS (
  SELECT * FROM full_table WHERE COLUMNS(*) IS NOT NULL
)"""

CITY_HOURLY_DATASET_SQL = _CITY + "\nSELECT * FROM city"

_CLASSES = """,
lims AS (
  SELECT min(temperature_2m) AS t_lo, max(temperature_2m) AS t_hi, min(wind_speed_10m) AS w_lo,
         max(wind_speed_10m) AS w_hi, min(relative_humidity_2m) AS h_lo, max(relative_humidity_2m) AS h_hi
  FROM city
),
classes AS (
  SELECT c.datetime, c.is_rain, c.is_heavy_rain,
         CASE WHEN precipitation <= 0 THEN 0 WHEN precipitation <= 0.5 THEN 1 WHEN precipitation <= 2 THEN 2
              ELSE 3 END::INT AS precipitation_level,
         CASE WHEN is_rush_hour = 1 AND is_rain = 1 THEN 'rush_rain' WHEN is_rush_hour = 1 THEN 'rush_dry'
              WHEN is_rain = 1 THEN 'offpeak_rain' ELSE 'offpeak_dry' END AS scene,
         CASE WHEN t_hi = t_lo THEN 0 ELSE
           (SELECT count(*) FROM range(1, 7) r(b) WHERE temperature_2m > t_lo + b * ((t_hi - t_lo) / 7)) END::INT
           AS temperature_bin,
         CASE WHEN w_hi = w_lo THEN 0 ELSE
           (SELECT count(*) FROM range(1, 5) r(b) WHERE wind_speed_10m > w_lo + b * ((w_hi - w_lo) / 5)) END::INT
           AS wind_bin,
         CASE WHEN h_hi = h_lo THEN 0 ELSE
           (SELECT count(*) FROM range(1, 5) r(b) WHERE relative_humidity_2m > h_lo + b * ((h_hi - h_lo) / 5)) END::INT
           AS humidity_bin
  FROM city c, lims
)"""

WEATHER_CLASSES_SQL = _CITY + _CLASSES + "\nSELECT * FROM classes"

_FULL_COLUMNS = ["datetime", *_COUNTS, *WEATHER_VARS, "is_rain", "is_heavy_rain", "hour", "weekday", "month", "day",
                 "is_weekend", "is_rush_hour", "hour_sin", "hour_cos", "weekday_sin", "weekday_cos", "lag_1", "lag_2",
                 "lag_3", "lag_24", "lag_168", "rolling_mean_3", "rolling_mean_6", "rolling_mean_24", "rolling_std_24",
                 "target_next_hour"]

DATASET_SUMMARY_SQL = _CITY + f"""
SELECT min(datetime) AS start, max(datetime) AS "end", count(*)::BIGINT AS hours,
       sum(rental_count) AS total_rentals, avg(rental_count) AS mean_rentals, max(rental_count) AS max_rentals,
       ({" + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in _FULL_COLUMNS)})::BIGINT AS missing_values,
       avg(is_rain) AS rain_share, avg(is_weekend) AS weekend_share
FROM full_table"""

DAILY_TREND_SQL = _CITY + """,
daily AS (
  SELECT datetime::DATE AS date, sum(rental_count) AS rentals, avg(temperature_2m) AS mean_temperature,
         sum(precipitation) AS total_precipitation
  FROM city GROUP BY 1
)
SELECT *, CASE WHEN count(*) OVER w = 7 THEN avg(rentals) OVER w END AS rentals_7d_mean
FROM daily WINDOW w AS (ORDER BY date ROWS BETWEEN 6 PRECEDING AND CURRENT ROW)"""

_DIMS = {"hour": [str(h) for h in range(24)], "weekday": [str(i) for i in range(7)], "is_weekend": ["0", "1"],
         "precipitation_level": [str(i) for i in range(4)],
         "scene": ["rush_rain", "rush_dry", "offpeak_rain", "offpeak_dry"],
         "temperature_bin": [str(i) for i in range(7)], "wind_bin": [str(i) for i in range(5)],
         "humidity_bin": [str(i) for i in range(5)]}

_BUCKETS = ", ".join(f"('{d}', '{b}')" for d, bs in _DIMS.items() for b in bs)

DEMAND_PROFILE_SQL = _CITY + _CLASSES + f""",
profiled AS (
  SELECT c.*, k.precipitation_level, k.scene, k.temperature_bin, k.wind_bin, k.humidity_bin
  FROM city c JOIN classes k USING (datetime)
),
stacked AS (
  {" UNION ALL ".join(f"SELECT '{d}' AS dimension, {d}::VARCHAR AS bucket, rental_count, member_count, "
                      f"casual_count, electric_count, classic_count FROM profiled" for d in _DIMS)}
),
agg AS (
  SELECT dimension, bucket, count(*) AS hours, avg(rental_count) AS mean_rentals, avg(member_count) AS mean_member,
         avg(casual_count) AS mean_casual, avg(electric_count) AS mean_electric, avg(classic_count) AS mean_classic
  FROM stacked GROUP BY 1, 2
),
buckets AS (SELECT * FROM (VALUES {_BUCKETS}) v(dimension, bucket))
SELECT dimension, bucket, coalesce(hours, 0)::BIGINT AS hours, mean_rentals, mean_member, mean_casual,
       mean_electric, mean_classic
FROM buckets LEFT JOIN agg USING (dimension, bucket)"""

_CORR_COLUMNS = ("rental_count", "casual_count", "member_count", "electric_count", "classic_count", "temperature_2m",
                 "relative_humidity_2m", "precipitation", "rain", "wind_speed_10m", "cloud_cover", "hour",
                 "is_weekend")


def _pearson(x: str, y: str) -> str:
    return (f"CASE WHEN stddev_samp({x}) * stddev_samp({y}) > 0 "
            f"THEN covar_samp({x}, {y}) / (stddev_samp({x}) * stddev_samp({y})) END")


CORRELATION_MATRIX_SQL = _CITY + """,
longs AS (
  SELECT datetime, unnest(map_keys(m)) AS col, unnest(map_values(m)) AS v
  FROM (SELECT datetime, MAP([""" + ", ".join(f"'{c}'" for c in _CORR_COLUMNS) + """],
                             [""" + ", ".join(f"{c}::DOUBLE" for c in _CORR_COLUMNS) + """]) AS m FROM city)
)
SELECT a.col AS column_a, b.col AS column_b, """ + _pearson("a.v", "b.v") + """ AS correlation
FROM longs a JOIN longs b USING (datetime) GROUP BY a.col, b.col"""

AUTOCORRELATION_SQL = _CITY + """,
series AS (SELECT row_number() OVER (ORDER BY datetime) AS i, rental_count AS x FROM city),
pairs AS (
  SELECT l.lag, a.x AS x, b.x AS y FROM range(1, 49) l(lag) JOIN series a ON true JOIN series b ON b.i = a.i - l.lag
)
SELECT lag::INT AS lag, """ + _pearson("x", "y") + """ AS autocorrelation FROM pairs GROUP BY lag"""


def _hour_cells(value: str, agg: str) -> str:
    return ", ".join(f"{agg}({value}) FILTER (WHERE hour(datetime) = {h})::DOUBLE AS h{h:02d}" for h in range(24))


HEATMAP_TABLE_SQL = _CITY + f""",
gpanel AS ({REGIONAL_PANEL_SQL})
SELECT 'weekday_mean' AS grid, (isodow(datetime) - 1)::VARCHAR AS row_label, {_hour_cells("rental_count", "avg")}
FROM city GROUP BY 2
UNION ALL
SELECT 'date_sum', strftime(datetime, '%Y-%m-%d'), {_hour_cells("rental_count", "sum")} FROM city GROUP BY 2
UNION ALL
SELECT 'weekday_abs_net', (isodow(datetime) - 1)::VARCHAR, {_hour_cells("abs(net_flow)", "avg")}
FROM gpanel GROUP BY 2"""


def _histogram(series: str, source: str, col: str, bins: int) -> str:
    return f"""
SELECT '{series}' AS series, b.bin::INT AS bin, r.lo + b.bin * r.w AS lower, r.lo + b.bin * r.w + r.w AS upper,
       coalesce(c.n, 0)::BIGINT AS count
FROM (SELECT min({col}) AS lo, (max({col}) - min({col})) / {bins} AS w FROM {source}) r
CROSS JOIN range({bins}) b(bin)
LEFT JOIN (
  SELECT CASE WHEN r2.w > 0 THEN least(floor(({col} - r2.lo) / r2.w), {bins - 1}) ELSE 0 END AS bin, count(*) AS n
  FROM {source}, (SELECT min({col}) AS lo, (max({col}) - min({col})) / {bins} AS w FROM {source}) r2
  WHERE {col} IS NOT NULL GROUP BY 1
) c ON c.bin = b.bin"""


HISTOGRAM_SQL = (_CITY + f""",
gpanel AS ({REGIONAL_PANEL_SQL})""" + _histogram("rentals", "city", "rental_count", 40) + "\nUNION ALL"
                 + _histogram("net_flow", "gpanel", "net_flow::DOUBLE", 60))


def _box(grouping: str, source: str, by: str, col: str) -> str:
    return f"""
SELECT * FROM (
  WITH d AS (SELECT {by}::VARCHAR AS g, {col}::DOUBLE AS x FROM {source} WHERE {col} IS NOT NULL),
  s AS (SELECT g, quantile_cont(x, [0.25, 0.5, 0.75]) AS q FROM d GROUP BY g),
  w AS (
    SELECT g, min(x) FILTER (WHERE x >= q[1] - 1.5 * (q[3] - q[1])) AS wl,
           max(x) FILTER (WHERE x <= q[3] + 1.5 * (q[3] - q[1])) AS wh
    FROM d JOIN s USING (g) GROUP BY g
  )
  SELECT '{grouping}' AS grouping, g AS "group", any_value(q)[1] AS q1, any_value(q)[2] AS median,
         any_value(q)[3] AS q3, any_value(wl) AS whisker_low, any_value(wh) AS whisker_high,
         count(*) FILTER (WHERE x < wl OR x > wh)::BIGINT AS outliers
  FROM d JOIN s USING (g) JOIN w USING (g) GROUP BY g
)"""


BOX_STATS_SQL = (_CITY + f""",
pred AS ({PERSISTENCE_FORECAST_SQL})""" + _box("hour", "city", "hour", "rental_count") + "\nUNION ALL"
                 + _box("model", "pred", "model", "abs_error"))

QUERIES = {
    "parse_weather": PARSE_WEATHER_SQL,
    "hourly_weather": HOURLY_WEATHER_SQL,
    "city_hourly_dataset": CITY_HOURLY_DATASET_SQL,
    "weather_classes": WEATHER_CLASSES_SQL,
    "dataset_summary": DATASET_SUMMARY_SQL,
    "daily_trend": DAILY_TREND_SQL,
    "demand_profile": DEMAND_PROFILE_SQL,
    "correlation_matrix": CORRELATION_MATRIX_SQL,
    "autocorrelation": AUTOCORRELATION_SQL,
    "heatmap_table": HEATMAP_TABLE_SQL,
    "histogram": HISTOGRAM_SQL,
    "box_stats": BOX_STATS_SQL,
}
