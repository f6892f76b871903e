"""Explicit schemas and readers of the raw input tables.

Schemas are declared, never inferred: a landed file with a drifting type
fails loudly instead of silently changing downstream arithmetic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

TRIP_RAW_SCHEMA = StructType([
    StructField("ride_id", StringType()),
    StructField("rideable_type", StringType()),
    StructField("started_at", StringType()),
    StructField("ended_at", StringType()),
    StructField("start_station_name", StringType()),
    StructField("start_station_id", StringType()),
    StructField("end_station_name", StringType()),
    StructField("end_station_id", StringType()),
    StructField("start_lat", DoubleType()),
    StructField("start_lng", DoubleType()),
    StructField("end_lat", DoubleType()),
    StructField("end_lng", DoubleType()),
    StructField("member_casual", StringType()),
    StructField("source_file", StringType()),
])

WEATHER_FEED_SCHEMA = StructType([
    StructField("fetch_id", LongType()),
    StructField("requested_at", TimestampType()),
    StructField("start_date", StringType()),
    StructField("end_date", StringType()),
    StructField("payload", StringType()),
])

TRANSIT_STOPS_SCHEMA = StructType([
    StructField("stop_id", StringType()),
    StructField("stop_name", StringType()),
    StructField("stop_lat", DoubleType()),
    StructField("stop_lon", DoubleType()),
    StructField("location_type", IntegerType()),
    StructField("parent_station", StringType()),
])

DOCK_FEED_SCHEMA = StructType([
    StructField("snapshot_id", LongType()),
    StructField("feed", StringType()),
    StructField("last_updated", TimestampType()),
    StructField("payload", StringType()),
])

POI_FEED_SCHEMA = StructType([
    StructField("response_id", LongType()),
    StructField("bbox", StringType()),
    StructField("fetched_at", TimestampType()),
    StructField("payload", StringType()),
])

SCHEMAS = {
    "trips": TRIP_RAW_SCHEMA,
    "weather_feed": WEATHER_FEED_SCHEMA,
    "transit_stops": TRANSIT_STOPS_SCHEMA,
    "dock_feed": DOCK_FEED_SCHEMA,
    "poi_feed": POI_FEED_SCHEMA,
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed Parquet table ``<base_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def read_trips(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "trips")


def scan_csv(spark: SparkSession, path: str, schema: StructType, columns: list[str] | None = None) -> DataFrame:
    """Headered CSV table with the schema's columns, found by their names in the header, or those in ``columns``.

    A column missing from the header and a value of another type are null.
    """
    df = spark.read.option("header", "true").csv(path)
    there = {c.strip().lower(): c for c in df.columns}
    fields = [f for f in schema.fields if not columns or f.name in columns]
    return df.select(*[(F.col(f"`{there[f.name.lower()]}`") if f.name.lower() in there else F.lit(None)).try_cast(f.dataType).alias(f.name) for f in fields])


def write_table(df: DataFrame, path: str, fmt: str = "parquet", partition_by: list[str] | None = None) -> DataFrame:
    """Write a new stage table at ``path`` (Parquet or CSV with a header) and return it read back.

    An existing table at ``path`` is an error: stage tables are written once
    per run folder and never replaced.
    """
    w = df.write.mode("errorifexists").format(fmt)
    if fmt == "csv":
        w = w.option("header", "true")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.save(path)
    reader = df.sparkSession.read.format(fmt)
    if fmt == "csv":
        reader = reader.option("header", "true").schema(df.schema)
    return reader.load(path)


def versions(spark: SparkSession, path: str) -> tuple[int, int]:
    """The highest number among the folders ``version=N`` below ``path``, and the highest completely written one; 0 if none."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return 0, 0
    names = [f.getPath().getName() for f in files.listStatus(folder)]
    numbers = [int(name.removeprefix("version=")) for name in names if name.startswith("version=")]
    done = [n for n in numbers if files.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/version={n}/_SUCCESS"))]
    return max(numbers, default=0), max(done, default=0)
