"""Zip archive scan: every CSV member by header name, other members skipped, empty archives refused."""

import tempfile
import zipfile

import pytest

from tripflow.sources.archives import land_trips, scan_trip_archives, select_months


def test_reads_every_csv_member_by_header(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    path = f"{folder}/202504-tripdata.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("202504-tripdata_1.csv", "ride_id,extra,started_at\nA,x,2025-04-01 08:00:00\nB,y,\n")
        z.writestr("sub/202504-tripdata_2.CSV", "started_at,ride_id\n2025-04-02 09:00:00,C\n")
        z.writestr("notes.txt", "made-up text member that must be skipped\n")
    got = scan_trip_archives(spark, [path], ["ride_id", "started_at", "member_casual"]).orderBy("ride_id").collect()
    assert [(r.ride_id, r.started_at, r.member_casual, r.source_file) for r in got] == [
        ("A", "2025-04-01 08:00:00", None, "202504-tripdata_1.csv"),
        ("B", None, None, "202504-tripdata_1.csv"),
        ("C", "2025-04-02 09:00:00", None, "202504-tripdata_2.CSV"),
    ]


def test_archive_without_csv_is_an_error(spark):
    folder = tempfile.mkdtemp(prefix="zips-")
    path = f"{folder}/empty.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("readme.txt", "no table here\n")
    with pytest.raises(Exception, match="no CSV member"):
        scan_trip_archives(spark, [path]).collect()


def test_month_selection_uses_the_member_name(spark):
    rows = [(f"r{i}", f"2025{m:02d}-tripdata_1.csv") for i, m in enumerate([1, 2, 3, 3, 4])]
    df = spark.createDataFrame(rows, "ride_id string, source_file string")
    assert sorted(r.month for r in select_months(df, last_n=2).collect()) == ["202503", "202503", "202504"]
    assert [r.ride_id for r in select_months(df, ["202501"]).collect()] == ["r0"]
    assert select_months(df).count() == 5


def test_months_of_a_landed_table_prune_its_partitions(spark, tmp_path):
    rows = spark.createDataFrame([(f"r{m}", f"20250{m}-tripdata_1.csv") for m in range(1, 6)], "ride_id string, source_file string")
    landed = land_trips(rows, f"{tmp_path}/trips")
    picked = select_months(landed, last_n=2)
    assert sorted(r.ride_id for r in picked.collect()) == ["r4", "r5"]
    scan = next(line for line in picked._jdf.queryExecution().executedPlan().toString().splitlines() if "PartitionFilters" in line)
    assert "month" in scan.split("PartitionFilters: [")[1].split("]")[0]
