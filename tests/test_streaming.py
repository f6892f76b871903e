"""Member-by-member ingest and streaming cell flows equal a full batch clean, across stops and replays."""

import os
import tempfile

import pandas as pd

from tests.frames import assert_same_rows
from tripflow.operators import clean as C
from tripflow.sources.tables import TRIP_RAW_SCHEMA
from tripflow.streaming.ingest import INGEST_COLUMNS, TripIngest


def rows():
    """Made-up trips: a repeat in a later member, a re-issue with another end, a late row, a broken first copy."""
    def t(ride, start, end, src, lat=40.75, elat=40.76):
        return (ride, "classic_bike", start, end, None, None, None, None, lat, -73.98, elat, -73.97, "member", src)
    return [
        t("R1", "2025-04-01 08:00:00", "2025-04-01 08:10:00", "202504-tripdata_1.csv"),
        t("R1", "2025-04-01 08:00:00", "2025-04-01 08:10:00", "202504-tripdata_2.csv"),
        t("R2", "2025-04-30 23:50:00", "2025-05-01 00:20:00", "202504-tripdata_2.csv"),
        t("R2", "2025-04-30 23:50:00", "2025-05-01 00:30:00", "202505-tripdata_1.csv"),
        t("R3", "2025-04-30 22:00:00", "2025-04-30 22:30:00", "202505-tripdata_1.csv"),
        t("R4", "NaT", "2025-05-02 10:00:00", "202505-tripdata_1.csv"),
        t("R4", "2025-05-02 09:40:00", "2025-05-02 10:00:00", "202505-tripdata_2.csv"),
        t("R5", "2025-05-02 09:40:00", "2025-05-02 10:00:00", "202505-tripdata_2.csv", elat=None),
        t("R5", "2025-05-02 09:40:00", "2025-05-02 10:05:00", "202505-tripdata_3.csv"),
    ]


def test_ingest_survives_stops_and_replays(spark):
    landed = spark.createDataFrame(rows(), TRIP_RAW_SCHEMA)
    state = tempfile.mkdtemp(prefix="ingest-")
    first = TripIngest(spark, state)
    assert first.run(landed, max_members=2) == ["202504-tripdata_1.csv", "202504-tripdata_2.csv"]
    again = TripIngest(spark, state)
    again.process(landed, "202504-tripdata_2.csv")
    again.run(landed)
    want = C.clean_trips(landed).select(*INGEST_COLUMNS)
    assert_same_rows(again.cleaned().toPandas(), want.toPandas())
    got = {r.ride_id: r.source_file for r in again.cleaned().collect()}
    assert got == {"R1": "202504-tripdata_1.csv", "R2": "202504-tripdata_2.csv", "R3": "202505-tripdata_1.csv",
                   "R5": "202505-tripdata_3.csv"}


def land(spark, data, folder, members, start=0):
    for i, m in enumerate(members, start=start):
        pdf = pd.DataFrame([r for r in data if r[-1] == m], columns=TRIP_RAW_SCHEMA.fieldNames())
        spark.createDataFrame(pdf, TRIP_RAW_SCHEMA).coalesce(1).write.parquet(f"{folder}/m{i:03d}")
