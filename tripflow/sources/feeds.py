"""Parsers of JSON feed replies: hourly weather, dock network, points of interest.

Numbers are read as JSON text and converted with ``try_cast`` so that a
stray non-numeric value becomes null instead of voiding its whole reply.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

from tripflow.functions.calendar import parse_feed_hour

# The six hourly weather variables, in output order.
WEATHER_VARIABLES = ("temperature_2m", "relative_humidity_2m", "precipitation", "rain",
                     "wind_speed_10m", "cloud_cover")

_WEATHER_JSON = StructType([StructField("hourly", StructType(
    [StructField("time", ArrayType(StringType()))]
    + [StructField(v, ArrayType(StringType())) for v in WEATHER_VARIABLES]))])

_INFO_ENTRY = StructType([StructField(c, StringType()) for c in
                          ("station_id", "short_name", "name", "lat", "lon", "capacity")])
_STATUS_ENTRY = StructType([StructField(c, StringType()) for c in
                            ("station_id", "num_bikes_available", "num_docks_available",
                             "num_ebikes_available", "is_renting", "is_returning", "last_reported")])


def _station_list_schema(entry: StructType) -> StructType:
    return StructType([StructField("data", StructType([StructField("stations", ArrayType(entry))])),
                       StructField("stations", ArrayType(entry))])


_POI_JSON = StructType([StructField("elements", ArrayType(StructType([
    StructField("type", StringType()), StructField("id", StringType()),
    StructField("lat", StringType()), StructField("lon", StringType()),
    StructField("center", StructType([StructField("lat", StringType()), StructField("lon", StringType())])),
    StructField("tags", MapType(StringType(), StringType())),
])))])


def number(c) -> F.Column:
    """JSON text to double; non-numbers and NaN become null."""
    v = (F.col(c) if isinstance(c, str) else c).try_cast("double")
    return F.when(~F.isnan(v), v)


def parse_weather(feed: DataFrame) -> DataFrame:
    """One row per valid hour with the six variables; the least fetch_id, then position, wins."""
    parsed = feed.select("fetch_id", F.from_json("payload", _WEATHER_JSON).alias("j"))
    h = F.col("j.hourly")
    zipped = F.arrays_zip(h.getField("time").alias("time"), *[F.coalesce(h.getField(v), F.array().cast("array<string>")).alias(v) for v in WEATHER_VARIABLES])
    rows = parsed.select("fetch_id", F.posexplode(zipped).alias("pos", "r"))
    rows = rows.select("fetch_id", "pos", parse_feed_hour(F.col("r.time")).alias("datetime"),
                       *[number(F.col(f"r.{v}")).alias(v) for v in WEATHER_VARIABLES])
    rows = rows.filter(F.col("datetime").isNotNull())
    first = F.min(F.struct("fetch_id", "pos", *WEATHER_VARIABLES)).alias("w")
    return (rows.groupBy("datetime").agg(first)
                .select("datetime", *[F.col(f"w.{v}").alias(v) for v in WEATHER_VARIABLES]))


def _latest(feed: DataFrame, name: str) -> DataFrame:
    return (feed.filter(F.col("feed") == name)
                .orderBy(F.desc("last_updated"), F.desc("snapshot_id")).limit(1))


def _stations(snapshot: DataFrame, entry: StructType) -> DataFrame:
    j = F.from_json("payload", _station_list_schema(entry))
    lst = F.coalesce(j.getField("data").getField("stations"), j.getField("stations"))
    rows = snapshot.select(F.posexplode(lst).alias("pos", "s")).select("pos", "s.*")
    rows = rows.filter(F.col("station_id").isNotNull())
    first = F.min(F.struct("pos", *[c for c in entry.fieldNames() if c != "station_id"])).alias("f")
    return rows.groupBy("station_id").agg(first).select("station_id", "f.*").drop("pos")


def parse_station_feed(dock_feed: DataFrame) -> DataFrame:
    """Latest dock information left-joined with the latest status, one row per dock."""
    info = _stations(_latest(dock_feed, "station_information"), _INFO_ENTRY)
    info = info.select("station_id", "name", number("lat").alias("lat"), number("lon").alias("lng"),
                       F.coalesce(F.col("capacity").try_cast("double").cast("long"), F.lit(0)).alias("capacity"))
    info = info.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    status = _stations(_latest(dock_feed, "station_status"), _STATUS_ENTRY)
    counts = ["num_bikes_available", "num_docks_available", "num_ebikes_available"]
    status = status.select("station_id", *[F.col(c).try_cast("double").cast("long").alias(c) for c in counts])
    out = info.join(status, "station_id", "left")
    return out.select("station_id", "name", "lat", "lng", "capacity",
                      *[F.coalesce(F.col(c), F.lit(0)).alias(c) for c in counts])


def poi_type(tags) -> F.Column:
    """First matching class: any non-empty shop; amenity restaurant, cafe or school; leisure park;
    landuse residential or commercial.  Matching is case-sensitive."""
    tags = F.col(tags) if isinstance(tags, str) else tags
    shop = tags.getItem("shop")
    amenity = tags.getItem("amenity")
    leisure = tags.getItem("leisure")
    landuse = tags.getItem("landuse")
    return (F.when(shop.isNotNull() & (shop != ""), F.lit("shop"))
             .when(amenity.isin("restaurant", "cafe", "school"), amenity)
             .when(leisure == "park", F.lit("park"))
             .when(landuse.isin("residential", "commercial"), landuse))


def parse_pois(poi_feed: DataFrame) -> DataFrame:
    """Distinct typed points of interest from map replies."""
    el = poi_feed.select(F.explode(F.from_json("payload", _POI_JSON).getField("elements")).alias("e"))
    lat, lon = number(F.col("e.lat")), number(F.col("e.lon"))
    own = lat.isNotNull() & lon.isNotNull() & (lat != 0) & (lon != 0)
    pts = el.select(F.when(own, lat).otherwise(number(F.col("e.center.lat"))).alias("lat"),
                    F.when(own, lon).otherwise(number(F.col("e.center.lon"))).alias("lng"),
                    poi_type(F.col("e.tags")).alias("poi_type"))
    return pts.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull() & F.col("poi_type").isNotNull()).distinct()
