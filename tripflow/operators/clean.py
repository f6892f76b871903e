"""Trip cleaning: completeness, one row per ride, parsing, duration, box and flags.

The rules apply in a fixed order because the order changes results: a ride
whose first copy carries a broken time is dropped even when a later copy is
fine, so deduplication comes before parsing.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripflow.functions.calendar import floor_hour, parse_ntz
from tripflow.functions.geo import SERVICE_BOX, BoundingBox, grid_id, in_box

# What cleaning reads; dock names and codes of a trip play no part in it.
RIDE_COLUMNS = ("ride_id", "rideable_type", "started_at", "ended_at", "member_casual", "source_file")
COORDINATES = ("start_lat", "start_lng", "end_lat", "end_lng")
DEDUPE_ORDER = ("source_file", "ended_at", "started_at")


def drop_incomplete(df: DataFrame, required: tuple[str, ...]) -> DataFrame:
    """Drop rows with a null in any required column; NaN counts as missing."""
    cond = F.lit(True)
    for c in required:
        field = df.schema[c].dataType.typeName()
        ok = F.col(c).isNotNull()
        if field in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return df.filter(cond)


def dedupe_rides(df: DataFrame, key: str = "ride_id", order: tuple[str, ...] = DEDUPE_ORDER) -> DataFrame:
    """First row per ``key`` in ``order`` (then by every other column, for determinism).

    Written as a grouped ``min`` of a struct so that the map side already
    reduces copies of a key: a key holding a large share of all rows is
    combined within each input partition before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order]
    packed = F.struct(*[F.col(c) for c in (*order, *rest)])
    return (df.groupBy(key).agg(F.min(packed).alias("_first"))
              .select(key, *[F.col(f"_first.{c}").alias(c) for c in (*order, *rest)])
              .select(*df.columns))


def parse_trip_times(df: DataFrame) -> DataFrame:
    """Parse both times as zone-less values; drop the ride when either fails.

    ``explode`` keeps Spark from moving later filters before the parsing, where each would parse the texts again.
    """
    times = F.struct(parse_ntz("started_at").alias("started_at"), parse_ntz("ended_at").alias("ended_at"))
    return (df.withColumn("_times", F.explode(F.array(times)))
              .withColumns({c: F.col(f"_times.{c}") for c in ("started_at", "ended_at")}).drop("_times")
              .filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()))


def duration_minutes(start: Column, end: Column) -> Column:
    """Exact elapsed wall-clock minutes between zone-less times, fractional seconds included."""
    seconds = (end - start).cast("interval second").cast("decimal(18,6)")
    return (seconds * 1_000_000).cast("long") / F.lit(60_000_000.0)


def filter_duration(df: DataFrame, lo: float = 1.0, hi: float = 1440.0) -> DataFrame:
    """Add ``duration_min`` and keep lo <= minutes <= hi.

    The filter compares the plain difference of the times: Spark moves it before the parsing of the texts and then
    parses them again wherever it names a time.
    """
    lasted = F.col("ended_at") - F.col("started_at")
    return (df.filter(lasted.between(F.lit(dt.timedelta(minutes=lo)), F.lit(dt.timedelta(minutes=hi))))
              .withColumn("duration_min", duration_minutes(F.col("started_at"), F.col("ended_at"))))


def trip_flags(df: DataFrame) -> DataFrame:
    """Rider and bike indicators: exact rider text, case-insensitive bike substring; null gives 0."""
    def flag(cond: Column) -> Column:
        return F.coalesce(cond.cast("int"), F.lit(0))
    bike = F.lower(F.col("rideable_type"))
    return (df.withColumn("is_member", flag(F.col("member_casual") == "member"))
              .withColumn("is_casual", flag(F.col("member_casual") == "casual"))
              .withColumn("is_electric", flag(bike.contains("electric")))
              .withColumn("is_classic", flag(bike.contains("classic"))))


def assign_cells(df: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """The start and end hours, and the grid cell of both ends where the rides have positions."""
    if set(COORDINATES) <= set(df.columns):
        df = (df.withColumn("start_grid_id", grid_id("start_lat", "start_lng", grid_size))
                .withColumn("end_grid_id", grid_id("end_lat", "end_lng", grid_size)))
    return df.withColumn("start_hour", floor_hour("started_at")).withColumn("end_hour", floor_hour("ended_at"))


REQUIRED_BASE = ("ride_id", "started_at", "ended_at")


def first_rows(raw: DataFrame, require_coordinates: bool = True) -> DataFrame:
    """Complete raw rows reduced to the first row of each ride (still unparsed).

    This is the part of cleaning that decides which copy of a ride counts;
    incremental and streaming ingestion apply it per batch and remember the
    rides it kept.
    """
    required = REQUIRED_BASE + (COORDINATES if require_coordinates else ())
    return dedupe_rides(drop_incomplete(raw, required))


def clean_rides(firsts: DataFrame, box: BoundingBox | None = SERVICE_BOX, ends: str = "both",
                grid_size: float = 0.01, min_minutes: float = 1.0, max_minutes: float = 1440.0) -> DataFrame:
    """Parse, duration, box, flags and cells of rides already reduced to one row each."""
    df = parse_trip_times(firsts)
    df = filter_duration(df, min_minutes, max_minutes)
    if ends == "both" and box is not None:
        df = df.filter(in_box("start_lat", "start_lng", box) & in_box("end_lat", "end_lng", box))
    elif ends == "each" and box is not None:
        df = (df.withColumn("start_in_box", in_box("start_lat", "start_lng", box))
                .withColumn("end_in_box", in_box("end_lat", "end_lng", box))
                .filter(F.col("start_in_box") | F.col("end_in_box")))
    df = trip_flags(df)
    return assign_cells(df, grid_size)


def clean_trips(raw: DataFrame, box: BoundingBox | None = SERVICE_BOX, ends: str = "both",
                require_coordinates: bool = True, grid_size: float = 0.01,
                min_minutes: float = 1.0, max_minutes: float = 1440.0) -> DataFrame:
    """One valid, parsed, flagged trip per ride.

    ``ends`` chooses the box rule: ``"both"`` keeps rides with both ends in the
    box; ``"each"`` keeps every ride and adds ``start_in_box`` and
    ``end_in_box`` so that each end counts on its own; ``"none"`` ignores
    positions (the city job reads no coordinates).
    """
    return clean_rides(first_rows(raw, require_coordinates), box, ends, grid_size, min_minutes, max_minutes)


CLEAN_COLUMNS = ["ride_id", "rideable_type", "started_at", "ended_at", "start_lat", "start_lng",
                 "end_lat", "end_lng", "member_casual", "source_file", "duration_min", "is_member",
                 "is_casual", "is_electric", "is_classic", "start_grid_id", "end_grid_id",
                 "start_hour", "end_hour"]


def cleaning_report(raw: DataFrame, box: BoundingBox | None = SERVICE_BOX, min_minutes: float = 1.0,
                    max_minutes: float = 1440.0) -> DataFrame:
    """Rows removed by each cleaning rule, in rule order, and the rows left after it.

    Two aggregates: one over the raw rows (incomplete rows), one over the
    first rows of each ride (repeated copies, unreadable times, durations
    out of range, positions outside the box), so the report costs one scan
    and the deduplication shuffle.
    """
    required = REQUIRED_BASE + COORDINATES
    complete = F.lit(True)
    for c in required:
        ok = F.col(c).isNotNull()
        if raw.schema[c].dataType.typeName() in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        complete = complete & ok
    r = raw.agg(F.count(F.lit(1)).alias("n"), F.count_if(complete).alias("complete")).first()
    firsts = dedupe_rides(raw.filter(complete))
    start, end = parse_ntz("started_at"), parse_ntz("ended_at")
    timed = start.isNotNull() & end.isNotNull()
    minutes = duration_minutes(start, end)
    lasting = timed & minutes.between(min_minutes, max_minutes)
    inside = in_box("start_lat", "start_lng", box) & in_box("end_lat", "end_lng", box) if box else F.lit(True)
    f = firsts.agg(F.count(F.lit(1)).alias("rides"), F.count_if(timed).alias("timed"),
                   F.count_if(lasting).alias("lasting"), F.count_if(lasting & inside).alias("inside")).first()
    left = [r["n"], r["complete"], f["rides"], f["timed"], f["lasting"], f["inside"]]
    rules = ["incomplete_row", "repeated_ride", "unreadable_time", "duration_out_of_range", "outside_box"]
    rows = [(i + 1, rule, int(left[i] - left[i + 1]), int(left[i + 1])) for i, rule in enumerate(rules)]
    return raw.sparkSession.createDataFrame(
        rows, "step int, rule string, rows_removed bigint, rows_remaining bigint")
