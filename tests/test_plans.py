"""Physical plans: filters reach the scan, no Python on the hot path, bounded sides broadcast, windows partitioned."""

from tripflow.operators import clean as C
from tripflow.operators import features as X
from tripflow.operators import flows as FL
from tripflow.sources.tables import read_trips


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_cleaning_pushes_null_filters_into_the_scan_and_stays_in_the_jvm(spark, small_dir):
    flows = FL.cell_flows(C.clean_trips(read_trips(spark, small_dir)))
    plan = plan_of(flows)
    assert "PushedFilters: [IsNotNull(ride_id)" in plan
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert plan.count("Exchange hashpartitioning") == 2


def test_flow_aggregation_combines_before_the_shuffle(spark, small_dir):
    flows = FL.cell_flows(C.clean_trips(read_trips(spark, small_dir)))
    text = flows._jdf.queryExecution().executedPlan().toString()
    assert "partial_sum" in text


def test_od_counts_broadcast_the_bounded_cell_list(spark, small_dir):
    trips = C.clean_trips(read_trips(spark, small_dir))
    cells = FL.top_regions(FL.cell_activity(FL.cell_flows(trips)), 40)
    plan = plan_of(FL.od_counts(trips, cells, n_bound=40))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_feature_windows_are_partitioned_by_cell(spark, small_dir):
    trips = C.clean_trips(read_trips(spark, small_dir))
    flows = FL.cell_flows(trips)
    cells = FL.top_regions(FL.cell_activity(flows), 40).join(FL.cell_activity(flows), ["grid_id", "total_events"])
    panel = FL.flow_panel(flows, cells, 40)
    feats = spark.createDataFrame([], "grid_id string, nearest_subway_distance double, subway_count_500m bigint, "
                                      "subway_count_1000m bigint, transit_congestion_index double")
    plan = plan_of(X.regional_dataset(panel, feats))
    assert "Window [" in plan
    assert "SinglePartition" not in plan.split("Window [", 1)[1].split("\n")[0]
    assert "hashpartitioning(grid_id" in plan
