"""Boundary cases of the operators on small frames built here, including odd rows."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_id, haversine_m, snap, transit_index
from tripflow.operators import clean as C
from tripflow.operators import evaluate as E
from tripflow.operators import flows as FL
from tripflow.operators import forecast as M
from tripflow.operators import graph as G
from tripflow.operators import risk as R
from tripflow.operators.windows import interpolate_gaps, rolling_mean, series_window


def ts(text):
    return dt.datetime.fromisoformat(text)


def test_grid_rounds_half_to_even(spark):
    df = spark.createDataFrame([(0.005, 0.015), (0.025, -0.005)], "a double, b double")
    got = df.select((snap("a") / 0.01).alias("x"), (snap("b") / 0.01).alias("y")).collect()
    assert [round(r.x) for r in got] == [0, 2]
    assert [round(r.y) for r in got] == [2, 0]
    cells = spark.createDataFrame([(40.755, -73.985)], "lat double, lng double").select(grid_id("lat", "lng")).first()[0]
    assert cells.count("_") == 1 and len(cells.split("_")[0].split(".")[1]) == 2


def test_cell_keys_of_odd_places_print_like_ordinary_ones(spark):
    places = [(40.755, -73.985), (-33.4449, 151.2051), (0.0, 1.0), (-0.001, 5.0), (float("nan"), 2.0), (float("inf"), 1.0), (2e7, -0.004)]
    rows = spark.createDataFrame(places, "lat double, lng double").select(grid_id("lat", "lng", 0.01)).collect()
    assert [r[0] for r in rows] == ["40.76_-73.98", "-33.44_151.21", "0.00_1.00", "-0.00_5.00", "NaN_2.00", "Infinity_1.00", "20000000.00_-0.00"]


def test_a_duration_reads_each_time_once(spark):
    times = spark.createDataFrame([("2025-05-01 08:00:00.25", "2025-05-02 07:59:59")], "s string, e string").selectExpr("cast(s as timestamp_ntz) s_time", "cast(e as timestamp_ntz) e_time")
    got = times.select(C.duration_minutes(F.col("s_time"), F.col("e_time")).alias("m"))
    assert got.first().m == 86_398_750_000 / 60_000_000
    plan = got._jdf.queryExecution().analyzed().toString().splitlines()[0]
    assert plan.count("s_time") == plan.count("e_time") == 1


def test_haversine_one_degree_of_latitude(spark):
    d = spark.range(1).select(haversine_m(F.lit(0.0), F.lit(0.0), F.lit(1.0), F.lit(0.0))).first()[0]
    assert d == pytest.approx(111194.93, abs=0.01)


def test_transit_index_without_stations(spark):
    v = spark.range(1).select(transit_index(F.lit(9999.0), F.lit(0), F.lit(0))).first()[0]
    assert v == pytest.approx(1000 / 9999)


def raw_trip(ride, start, end, slat=40.75, slng=-73.98, elat=40.76, elng=-73.97, member="member",
             bike="classic_bike", source="202504-tripdata_1.csv"):
    return (ride, bike, start, end, None, None, None, None, slat, slng, elat, elng, member, source)


RAW = ("ride_id string, rideable_type string, started_at string, ended_at string, start_station_name string, "
       "start_station_id string, end_station_name string, end_station_id string, start_lat double, "
       "start_lng double, end_lat double, end_lng double, member_casual string, source_file string")


def test_duration_bounds_and_parsing(spark):
    rows = [
        raw_trip("A", "2025-04-01 08:00:00.000", "2025-04-01 08:00:59.999"),   # 59.999 s: dropped
        raw_trip("B", "2025-04-01 08:00:00", "2025-04-01 08:01:00"),           # 60 s: kept
        raw_trip("C", "2025-04-01 08:00:00", "2025-04-02 08:00:00"),           # 86,400 s: kept
        raw_trip("D", "2025-04-01 08:00:00", "2025-04-02 08:00:01"),           # 86,401 s: dropped
        raw_trip("E", "2025-06-31 08:00:00", "2025-07-01 08:10:00"),           # impossible date: dropped
        raw_trip("F", "31/05/2025 17:40", "2025-05-31 17:50:00"),              # other layout: dropped
        raw_trip("G", "2025-04-01 08:55:00", "2025-04-01 09:05:00", elat=None),  # null coordinate: dropped
    ]
    got = C.clean_trips(spark.createDataFrame(rows, RAW)).select("ride_id").orderBy("ride_id").collect()
    assert [r[0] for r in got] == ["B", "C"]


def test_cleaning_parses_each_time_only_a_few_times(spark):
    rides = C.clean_trips(spark.createDataFrame([], RAW))
    plan = rides._jdf.queryExecution().optimizedPlan().toString()
    assert 2 <= plan.count("RLIKE") <= 8


def test_filters_on_times_do_not_parse_them_again(spark):
    rides = C.clean_trips(spark.createDataFrame([raw_trip("A", "2025-04-01 08:00:00", "2025-04-01 08:10:00")], RAW)).where("start_hour < end_hour or started_at < ended_at")
    assert rides._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2
    assert rides.count() == 1


def test_rides_of_just_the_shortest_and_longest_duration_stay(spark):
    ends = ["2025-04-01 08:00:59.999999", "2025-04-01 08:01:00", "2025-04-02 08:00:00", "2025-04-02 08:00:00.000001"]
    times = spark.createDataFrame([("2025-04-01 08:00:00", end) for end in ends], "started_at string, ended_at string")
    assert [r.duration_min for r in C.filter_duration(C.parse_trip_times(times)).orderBy("ended_at").collect()] == [1.0, 1440.0]


def test_first_copy_wins_even_when_broken(spark):
    rows = [raw_trip("A", "not recorded", "2025-04-01 08:10:00", source="202504-tripdata_1.csv"),
            raw_trip("A", "2025-04-01 08:00:00", "2025-04-01 08:10:00", source="202504-tripdata_2.csv"),
            raw_trip("B", "2025-04-01 08:00:00", "2025-04-01 08:20:00", source="202505-tripdata_1.csv"),
            raw_trip("B", "2025-04-01 08:00:00", "2025-04-01 08:10:00", source="202504-tripdata_3.csv")]
    got = C.clean_trips(spark.createDataFrame(rows, RAW)).collect()
    assert [(r.ride_id, r.source_file) for r in got] == [("B", "202504-tripdata_3.csv")]


def test_box_rule_each_end(spark):
    rows = [raw_trip("A", "2025-04-01 08:55:00", "2025-04-01 09:05:00", elat=40.30)]
    df = spark.createDataFrame(rows, RAW)
    assert C.clean_trips(df, ends="both").count() == 0
    flows = FL.cell_flows(C.clean_trips(df, ends="each")).collect()
    assert [(r.datetime, r.pickup_count, r.dropoff_count) for r in flows] == [(ts("2025-04-01 08:00:00"), 1, 0)]


def test_flags_exact_rider_and_case_free_bike(spark):
    rows = [raw_trip("A", "2025-04-01 08:00:00", "2025-04-01 08:10:00", member="Member", bike="Electric_Bike"),
            raw_trip("B", "2025-04-01 08:00:00", "2025-04-01 08:10:00", member=None, bike=None)]
    got = {r.ride_id: r for r in C.clean_trips(spark.createDataFrame(rows, RAW)).collect()}
    assert (got["A"].is_member, got["A"].is_casual, got["A"].is_electric) == (0, 0, 1)
    assert (got["B"].is_member, got["B"].is_electric, got["B"].is_classic) == (0, 0, 0)


def test_pickup_and_dropoff_hours_differ(spark):
    rows = [raw_trip("A", "2025-04-01 08:55:00", "2025-04-01 09:05:00")]
    flows = FL.cell_flows(C.clean_trips(spark.createDataFrame(rows, RAW)))
    got = sorted((r.datetime.hour, r.pickup_count, r.dropoff_count) for r in flows.collect())
    assert got == [(8, 1, 0), (9, 0, 1)]


def test_rolling_mean_needs_full_window(spark):
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate([1, 2, 3, 4])], "datetime int, v double")
    w = series_window([])
    got = [r[0] for r in df.select("datetime", rolling_mean("v", 3, w).alias("m")).orderBy("datetime")
           .select("m").collect()]
    assert got == [None, None, None, 2.0]


def test_interpolation_fills_inside_and_edges(spark):
    base = ts("2025-04-01 00:00:00")
    vals = [None, 1.0, None, 3.0, None]
    df = spark.createDataFrame([(base + dt.timedelta(hours=i), v) for i, v in enumerate(vals)],
                               "datetime timestamp_ntz, v double")
    got = [r.v for r in interpolate_gaps(df, ["v"]).orderBy("datetime").collect()]
    assert got == [1.0, 1.0, 2.0, 3.0, 3.0]


def test_split_of_ninety_hours(spark):
    base = ts("2025-04-01 00:00:00")
    df = spark.createDataFrame([(base + dt.timedelta(hours=i), "c") for i in range(90)],
                               "datetime timestamp_ntz, grid_id string")
    got = {r.split: r["count"] for r in M.time_split(df).groupBy("split").count().collect()}
    assert got == {"train": 62, "validation": 14, "test": 14}


def test_od_edges_drop_self_loop_but_count_it_in_the_maximum(spark):
    od = spark.createDataFrame([("a", "a", 100), ("a", "b", 10)],
                               "source_grid_id string, target_grid_id string, trip_count bigint")
    got = G.od_edges(od).collect()
    assert len(got) == 1 and got[0].target_grid_id == "b"
    assert got[0].od_weight == pytest.approx(math.log(11) / math.log(101))


def test_mape_and_smape_floor(spark):
    pred = spark.createDataFrame([("m", 0.0, 0.5)], "model string, y_true_net_flow double, y_pred_net_flow double")
    got = E.regression_metrics(pred).first()
    assert got.MAPE == pytest.approx(50.0) and got.sMAPE == pytest.approx(100.0)
    const = spark.createDataFrame([("m", 2.0, 2.0), ("m", 2.0, 2.0)],
                                  "model string, y_true_net_flow double, y_pred_net_flow double")
    assert E.regression_metrics(const).first().R2 == 1.0


def test_threshold_and_balanced_at_equality(spark):
    train = spark.createDataFrame([(float(v),) for v in (1, -2, 3, -4)], "net_flow_next_hour double")
    t = R.risk_threshold(train).first()[0]
    assert t == pytest.approx(3.25)
    pred = spark.createDataFrame([(ts("2025-04-01 00:00:00"), "c", 3.25), (ts("2025-04-01 00:00:00"), "d", -3.5)],
                                 "datetime timestamp_ntz, grid_id string, y_pred_net_flow double")
    got = {r.grid_id: (r.risk_type, r.suggested_action) for r in R.classify_risk(pred, t).collect()}
    assert got == {"c": ("balanced", "no_action"), "d": ("shortage_risk", "add_bikes")}


def test_dispatch_side_is_topped_up_and_relabelled(spark):
    base = ts("2025-04-01 00:00:00")
    rows = [(base, "a", -5.0, "shortage_risk", 10.0), (base, "b", 4.0, "balanced", 1.0),
            (base, "c", 2.0, "balanced", 3.0), (base, "d", -1.0, "balanced", 0.5)]
    scored = spark.createDataFrame(rows, "datetime timestamp_ntz, grid_id string, predicted_net_flow double, "
                                         "risk_type string, dispatch_priority double").withColumns(
        {"congestion_score": F.lit(0.0), "suggested_action": F.lit("x")})
    top = R.dispatch_top(scored, k=3)
    short = [(r.position, r.grid_id, r.risk_type) for r in top.filter("side = 'shortage'").orderBy("position").collect()]
    assert short == [(1, "a", "shortage_risk"), (2, "d", "shortage_risk"), (3, "c", "shortage_risk")]
    over = [(r.position, r.grid_id) for r in top.filter("side = 'overflow'").orderBy("position").collect()]
    assert over == [(1, "b"), (2, "c"), (3, "d")]


def test_hybrid_adjacency_is_symmetric_with_unit_diagonal(spark):
    cells = spark.createDataFrame([("40.70_-74.00", 40.70, -74.00), ("40.71_-74.00", 40.71, -74.00),
                                   ("40.73_-73.98", 40.73, -73.98)],
                                  "grid_id string, grid_center_lat double, grid_center_lng double")
    knn = G.knn_edges(cells, k=1)
    od = spark.createDataFrame([("40.70_-74.00", "40.73_-73.98", 3)],
                               "source_grid_id string, target_grid_id string, trip_count bigint")
    adj = {(r.source_grid_id, r.target_grid_id): r.weight for r in
           G.hybrid_adjacency(knn, G.od_edges(od), cells).collect()}
    for (i, j), w in adj.items():
        assert adj[(j, i)] == pytest.approx(w)
        if i == j:
            assert w == 1.0
    norm = {(r.source_grid_id, r.target_grid_id): r.norm_weight for r in
            G.normalize_adjacency(G.hybrid_adjacency(knn, G.od_edges(od), cells)).collect()}
    assert set(norm) == set(adj)


def test_lookback_windows_are_stamped_at_the_target_hour(spark):
    from tripflow.operators.windows import lookback_sequences
    base = ts("2025-04-01 00:00:00")
    rows = [(base + dt.timedelta(hours=i), "c", float(i), float(10 * i)) for i in range(6)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, grid_id string, a double, net_flow double")
    got = lookback_sequences(df, ["a", "net_flow"], n=3).orderBy("datetime").collect()
    assert [r.datetime for r in got] == [base + dt.timedelta(hours=h) for h in (3, 4, 5)]
    first = got[0]
    assert first.features == [[0.0, 0.0], [1.0, 10.0], [2.0, 20.0]]
    assert (first.label, first.baseline) == (30.0, 20.0)


def test_sample_is_the_same_on_any_partitioning(spark):
    from tripflow.operators.sampling import sample_rows
    base = ts("2025-04-01 00:00:00")
    rows = [(base + dt.timedelta(hours=i % 50), f"c{i % 7}", i) for i in range(350)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, grid_id string, v int").dropDuplicates(["datetime", "grid_id"])
    a = {tuple(r) for r in sample_rows(df.repartition(1), 20, 5, ["datetime", "grid_id"]).collect()}
    b = {tuple(r) for r in sample_rows(df.repartition(13), 20, 5, ["datetime", "grid_id"]).collect()}
    c = {tuple(r) for r in sample_rows(df, 20, 6, ["datetime", "grid_id"]).collect()}
    assert a == b and len(a) == 20 and a != c


def test_row_cap_keeps_evenly_spaced_positions(spark):
    from tripflow.operators.sampling import cap_rows
    base = ts("2025-04-01 00:00:00")
    rows = [(base + dt.timedelta(hours=h), f"c{k}") for h in range(13) for k in range(3)]
    df = spark.createDataFrame(rows, "datetime timestamp_ntz, grid_id string")
    n, m = len(rows), 7
    got = sorted(r.position for r in cap_rows(df, m).collect())
    assert got == [i * (n - 1) // (m - 1) for i in range(m)]
    assert cap_rows(df, 100).count() == n


def test_sketch_threshold_is_close_in_rank(spark):
    vals = [float(v % 97) for v in range(5000)]
    df = spark.createDataFrame([(v,) for v in vals], "net_flow_next_hour double")
    got = R.risk_threshold(df, exact=False).first()[0]
    ordered = sorted(abs(v) for v in vals)
    m = len(ordered)
    target = 0.75 * (m - 1)
    ranks = [i for i, v in enumerate(ordered) if v == got]
    assert ranks and min(abs(i - target) for i in ranks) <= 0.001 * m + 1


def test_durations_do_not_depend_on_the_session_zone(spark):
    rows = [raw_trip("A", "2025-03-09 01:30:00", "2025-03-09 03:30:00.5"),
            raw_trip("B", "2025-11-02 00:30:00", "2025-11-02 02:30:00")]
    df = spark.createDataFrame(rows, RAW)
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = {r.ride_id: r.duration_min for r in C.clean_trips(df).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got["A"] == pytest.approx(120.0 + 0.5 / 60) and got["B"] == pytest.approx(120.0)


def test_weather_reply_without_one_variable_keeps_its_hours(spark):
    from tripflow.sources.feeds import parse_weather
    payload = '{"hourly": {"time": ["2025-04-01T00:00", "2025-04-01T01:00"], "temperature_2m": [5.5, null], "rain": [0, 1]}}'
    got = parse_weather(spark.createDataFrame([(1, payload), (2, '{"error": true}')], "fetch_id long, payload string")).orderBy("datetime").collect()
    assert [(r.datetime.hour, r.temperature_2m, r.rain, r.cloud_cover) for r in got] == [(0, 5.5, 0.0, None), (1, None, 1.0, None)]


def test_csv_columns_are_found_by_name(spark, tmp_path):
    from pyspark.sql.types import DoubleType, StringType, StructField, StructType
    from tripflow.sources.tables import scan_csv
    (tmp_path / "stops.csv").write_text("lat,name\n1.5,North\nnone,South\n")
    schema = StructType([StructField("name", StringType()), StructField("lat", DoubleType()), StructField("lng", DoubleType())])
    assert sorted(map(tuple, scan_csv(spark, str(tmp_path / "stops.csv"), schema).collect())) == [("North", 1.5, None), ("South", None, None)]


def test_density_of_equal_errors_is_null(spark):
    from tripflow.operators.profile import density_curve
    df = spark.createDataFrame([("a", 1.0), ("a", 1.0), ("b", 0.0), ("b", 2.0)], "model string, e double")
    got = density_curve(df, "e", "model", 3).collect()
    assert {r.model: r.density is None for r in got} == {"a": True, "b": False} and len(got) == 6


def test_gaps_are_filled_between_and_beyond_known_values(spark):
    from tripflow.operators.windows import interpolate_gaps
    df = spark.createDataFrame([(1, None), (2, 2.0), (3, None), (4, None), (5, 8.0), (6, None)], "datetime int, v double")
    got = interpolate_gaps(df, ["v"], by="position").orderBy("datetime").collect()
    assert [r.v for r in got] == [2.0, 2.0, 4.0, 6.0, 8.0, 8.0]


def test_newly_landed_trips_are_counted_in_the_same_session(spark, small_dir, tmp_path):
    from tripflow.plans import graph_job
    from tripflow.sources.tables import read_trips
    trips = read_trips(spark, small_dir)

    def total():
        return graph_job.cell_activity(spark, str(tmp_path)).groupBy().sum("total_events").first()[0]

    trips.where("source_file like '202504%'").write.parquet(str(tmp_path / "trips.parquet"))
    before = total()
    trips.where("source_file like '202505%'").write.mode("append").parquet(str(tmp_path / "trips.parquet"))
    assert total() > 1.5 * before


def test_rental_counts_read_only_the_columns_they_need(spark, small_dir):
    from tripflow.operators import flows
    from tripflow.plans.city_job import CityJob
    plan = flows.hourly_demand(CityJob(spark, small_dir).trips)._jdf.queryExecution().executedPlan().toString()
    assert "ride_id" in plan and "station" not in plan and "start_lat" not in plan


def test_hourly_stock_is_the_latest_report_of_the_hour(spark):
    from tripflow.operators.spatial import hourly_availability
    rows = [("a", "2025-07-01 10:05:00", 3, 7), ("a", "2025-07-01 10:50:00", 5, 5), ("a", "2025-07-01 10:50:00", 4, 9), ("a", "2025-07-01 10:50:00", 4, 9),
            ("a", "2025-07-01 10:59:00", None, 1), ("a", "2025-07-01 11:00:00", 0, 10), ("b", "2025-07-01 10:00:00", 1, None)]
    df = spark.createDataFrame(rows, "station_id string, t string, num_bikes_available int, num_docks_available int").withColumn("reported_at", F.to_timestamp_ntz("t"))
    got = sorted(map(tuple, hourly_availability(df).collect()))
    assert [(r[0], r[1].hour, *r[2:]) for r in got] == [("a", 10, 4, 9, 3, 5, 2), ("a", 11, 0, 10, 0, 10, 1)]


def test_scene_errors_name_the_best_model(spark):
    from tripflow.plans.city_job import scene_errors
    guesses = spark.createDataFrame([("a", 1, 10.0, 12.0), ("a", 2, 10.0, 10.0), ("b", 1, 10.0, 11.0), ("b", 2, 10.0, 7.0)], "model string, datetime int, y_true double, y_pred double")
    got = scene_errors(guesses, spark.createDataFrame([(1, "rush_rain"), (2, "offpeak_dry"), (3, "rush_dry")], "datetime int, scene string"))
    assert sorted(map(tuple, got.collect())) == [("a", "offpeak_dry", 1, 0.0, 0.0, True), ("a", "rush_rain", 1, 2.0, 2.0, True), ("b", "offpeak_dry", 1, 3.0, 3.0, False), ("b", "rush_rain", 1, 1.0, 1.0, False)]
