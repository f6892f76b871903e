"""Point-to-cell spatial joins: radius counts, k nearest neighbours, extents.

Distances are exact haversine metres, but candidate pairs come from an
equi-join on grid buckets: every left point is matched only with right
points in its own and the eight neighbouring buckets.  Bucket widths are
chosen so that any point outside that 3 x 3 block is provably farther than
the search radius; longitude buckets widen with latitude.

Nearest-neighbour search has no radius limit.  Up to ``INDEX_POINTS`` right
points are sent to all tasks as an index ordered by latitude.  With more, it runs in rings: a left
point whose k-th candidate lies within the proven coverage of the block is
final; the others are retried with buckets four times wider, until the
block spans the whole extent of the data.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.calendar import floor_hour
from tripflow.functions.geo import EARTH_RADIUS_M, SERVICE_BOX, BoundingBox, grid_id, haversine_m

DEG_M = EARTH_RADIUS_M * math.pi / 180.0
NO_STATION_DISTANCE = 9999.0
# The seven point-of-interest classes, in output column order.
POI_TYPES = ("shop", "restaurant", "cafe", "school", "park", "residential", "commercial")


#: Most points that are sent to all tasks.
INDEX_POINTS = 100_000


class PointIndex:
    """Points in order of latitude: only those in a band around a place can be near it."""

    def __init__(self, points: pd.DataFrame):
        points = points.dropna(subset=["plat", "plng"]).sort_values("plat")
        self.key, self.lat, self.lng = points["pkey"].to_numpy(), points["plat"].to_numpy(float), points["plng"].to_numpy(float)

    def distances(self, lat: float, lng: float, low: int, high: int) -> np.ndarray:
        """Haversine metres to the points at positions low to high."""
        other = np.radians(self.lat[low:high])
        h = np.sin((other - math.radians(lat)) / 2) ** 2 + math.cos(math.radians(lat)) * np.cos(other) * np.sin(np.radians(self.lng[low:high] - lng) / 2) ** 2
        return 2 * EARTH_RADIUS_M * np.arcsin(np.minimum(1, np.sqrt(h)))

    def nearest(self, lat: float, lng: float, k: int, without: object = None) -> list[tuple[object, float]]:
        """The k nearest points and their distances, ties (to the micrometre) by key; ``without`` is left out."""
        at = int(np.searchsorted(self.lat, lat))
        low, high = max(0, at - k - 1), min(len(self.lat), at + k + 1)
        if high - low > k:  # the points next in latitude bound the distance, and so the band
            others = self.distances(lat, lng, low, high)[self.key[low:high] != without]
            band = np.partition(others, k - 1)[k - 1] / DEG_M * (1 + 1e-9) + 1e-9 if len(others) >= k else math.inf
            low, high = np.searchsorted(self.lat, lat - band), np.searchsorted(self.lat, lat + band, "right")
        else:
            low, high = 0, len(self.lat)
        found = zip(self.distances(lat, lng, low, high).tolist(), self.key[low:high])
        return [(key, d) for _, key, d in sorted((round(d, 6), key, d) for d, key in found if key != without)[:k]]


def _extent(*frames: tuple[DataFrame, str, str]) -> tuple[float, float, float, float, float]:
    """Greatest |lat| and the lat / lng extent over several point sets, in one aggregate."""
    points = None
    for df, lat, lng in frames:
        part = df.select(F.col(lat).cast("double").alias("_lat"), F.col(lng).cast("double").alias("_lng"))
        points = part if points is None else points.unionByName(part)
    r = points.agg(F.min("_lat"), F.max("_lat"), F.min("_lng"), F.max("_lng"), F.max(F.abs(F.col("_lat")))).first()
    if r[0] is None:
        return math.inf, -math.inf, math.inf, -math.inf, 0.0
    return r[0], r[1], r[2], r[3], r[4]


class BucketGrid:
    """Bucket sizes whose 3 x 3 block covers at least ``radius_m`` around any member."""

    def __init__(self, radius_m: float, max_abs_lat: float):
        cos_hi = max(math.cos(math.radians(min(max_abs_lat, 89.0))), 1e-3)
        self.lat_deg = radius_m / DEG_M * 1.000001
        self.lng_deg = min(self.lat_deg / cos_hi, 360.0)
        lat_cover = EARTH_RADIUS_M * math.radians(self.lat_deg)
        lng_cover = 2 * EARTH_RADIUS_M * math.asin(min(1.0, cos_hi * math.sin(math.radians(self.lng_deg) / 2)))
        self.coverage_m = min(lat_cover, lng_cover) * (1 - 1e-9)

    def own(self, df: DataFrame, lat: str, lng: str) -> DataFrame:
        return (df.withColumn("_bx", F.floor(F.col(lat) / self.lat_deg))
                  .withColumn("_by", F.floor(F.col(lng) / self.lng_deg)))

    def block(self, df: DataFrame, lat: str, lng: str) -> DataFrame:
        offsets = F.array(*[F.struct(F.lit(dx).alias("dx"), F.lit(dy).alias("dy"))
                            for dx in (-1, 0, 1) for dy in (-1, 0, 1)])
        return (self.own(df, lat, lng).withColumn("_o", F.explode(offsets))
                    .withColumn("_bx", F.col("_bx") + F.col("_o.dx"))
                    .withColumn("_by", F.col("_by") + F.col("_o.dy")).drop("_o"))


def candidate_pairs(left: DataFrame, right: DataFrame, grid: BucketGrid) -> DataFrame:
    """Left rows ``(key, lat, lng)`` paired with right rows ``(pkey, plat, plng, ...)`` in the block, with ``distance_m``."""
    pairs = grid.block(left, "lat", "lng").join(grid.own(right, "plat", "plng"), ["_bx", "_by"])
    return pairs.drop("_bx", "_by").withColumn("distance_m", haversine_m("lat", "lng", "plat", "plng"))


def radius_counts(cells: DataFrame, points: DataFrame, radii=(500.0, 1000.0),
                  max_abs_lat: float | None = None) -> DataFrame:
    """Per left key, number of points within each radius (inclusive); 0 where none.

    ``cells``: ``key, lat, lng``; ``points``: ``pkey, plat, plng``.
    """
    if max_abs_lat is None:
        max_abs_lat = _extent((cells, "lat", "lng"), (points, "plat", "plng"))[4]
    grid = BucketGrid(max(radii), max_abs_lat)
    pairs = candidate_pairs(cells, points, grid)
    counts = pairs.groupBy("key").agg(*[F.count_if(F.col("distance_m") <= r).alias(f"n_{int(r)}") for r in radii])
    out = cells.select("key").join(counts, "key", "left")
    return out.fillna(0, subset=[f"n_{int(r)}" for r in radii])


def k_nearest(left: DataFrame, right: DataFrame, k: int, exclude_same_key: bool = False,
              base_radius_m: float = 1000.0, round_to: float | None = 1e-6) -> DataFrame:
    """The ``k`` nearest right points of every left point, without a radius limit.

    ``left``: ``key, lat, lng``; ``right``: ``pkey, plat, plng``.  Returns
    ``key, pkey, distance_m, nn_rank``; ties by ``pkey``.  With
    ``exclude_same_key`` a point is not its own neighbour (``key = pkey``).
    """
    few = right.select("pkey", "plat", "plng").limit(INDEX_POINTS + 1).toPandas()
    if len(few) <= INDEX_POINTS:
        index = PointIndex(few)

        def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                places = batch.dropna(subset=["lat", "lng"])
                rows = [(key, pkey, d, rank) for key, lat, lng in places.itertuples(index=False, name=None)
                        for rank, (pkey, d) in enumerate(index.nearest(lat, lng, k, key if exclude_same_key else None), 1)]
                yield pd.DataFrame(rows, columns=["key", "pkey", "distance_m", "nn_rank"])

        kinds = left.schema["key"].dataType.simpleString(), right.schema["pkey"].dataType.simpleString()
        return left.select("key", "lat", "lng").mapInPandas(search, "key {}, pkey {}, distance_m double, nn_rank int".format(*kinds))
    lat_lo, lat_hi, lng_lo, lng_hi, abs_hi = _extent((left, "lat", "lng"), (right, "plat", "plng"))
    if lat_lo == math.inf:
        return (left.select("key").withColumn("pkey", F.lit(None).cast("string"))
                .withColumn("distance_m", F.lit(None).cast("double"))
                .withColumn("nn_rank", F.lit(None).cast("int")).limit(0))
    n_right = right.count()
    k_eff = min(k, n_right - 1 if exclude_same_key else n_right)
    if k_eff <= 0:
        return (left.select("key").withColumn("pkey", F.lit(None).cast("string"))
                .withColumn("distance_m", F.lit(None).cast("double"))
                .withColumn("nn_rank", F.lit(None).cast("int")).limit(0))
    span_m = max((lat_hi - lat_lo) * DEG_M, (lng_hi - lng_lo) * DEG_M, 1.0)
    radius = base_radius_m
    found: list[DataFrame] = []
    pending = left.select("key", "lat", "lng")
    while True:
        grid = BucketGrid(radius, abs_hi)
        last = grid.lat_deg >= (lat_hi - lat_lo) and grid.lng_deg >= (lng_hi - lng_lo) or radius > 4 * span_m
        pairs = candidate_pairs(pending, right, grid)
        if exclude_same_key:
            pairs = pairs.filter(F.col("key") != F.col("pkey"))
        order_d = F.round("distance_m", 6) if round_to else F.col("distance_m")
        w = Window.partitionBy("key").orderBy(order_d, F.col("pkey"))
        ranked = (pairs.withColumn("nn_rank", F.row_number().over(w))
                       .filter(F.col("nn_rank") <= k_eff)
                       .withColumn("_kth", F.max("distance_m").over(Window.partitionBy("key")))
                       .withColumn("_n", F.count(F.lit(1)).over(Window.partitionBy("key"))))
        if not last:
            ranked = ranked.filter((F.col("_n") >= k_eff) & (F.col("_kth") <= grid.coverage_m))
        done = ranked.select("key", "pkey", "distance_m", "nn_rank").persist()
        found.append(done)
        if last:
            break
        pending = pending.join(done.select("key").distinct(), "key", "left_anti")
        if pending.isEmpty():
            break
        radius *= 4
    out = found[0]
    for extra in found[1:]:
        out = out.unionByName(extra)
    return out


def normalize_stations(raw: DataFrame, box: BoundingBox | None = SERVICE_BOX, dedupe_points: bool = False) -> DataFrame:
    """One located station per key, inside the box, with mean position.

    Publishers name the columns differently; the first of these names that a
    list has counts, whatever its case.
    """
    aliases = {
        "key": ("gtfs_stop_id", "station_id", "complex_id", "stop_id", "name"),
        "name": ("stop_name", "station_name", "name", "line"),
        "lat": ("gtfs_latitude", "latitude", "entrance_latitude", "stop_lat", "lat", "station_latitude"),
        "lng": ("gtfs_longitude", "longitude", "entrance_longitude", "stop_lon", "lon", "lng", "station_longitude"),
    }
    lower = {c.lower(): c for c in raw.columns}
    picked = {}
    for role, names in aliases.items():
        hit = next((lower[n] for n in names if n in lower), None)
        if hit is None:
            raise ValueError(f"no {role} column among {raw.columns}")
        picked[role] = hit
    df = raw.select(F.col(picked["key"]).cast("string").alias("station_key"),
                    F.col(picked["name"]).cast("string").alias("station_name"),
                    F.col(picked["lat"]).cast("double").alias("lat"),
                    F.col(picked["lng"]).cast("double").alias("lng"))
    df = df.filter(F.col("lat").isNotNull() & F.col("lng").isNotNull() & ~F.isnan("lat") & ~F.isnan("lng"))
    if box is not None:
        df = df.filter(F.col("lat").between(box.lat_min, box.lat_max) & F.col("lng").between(box.lng_min, box.lng_max))
    if dedupe_points:
        df = df.dropDuplicates(["station_name", "lat", "lng"])
    return df.groupBy("station_key").agg(F.min("station_name").alias("station_name"),
                                         F.avg("lat").alias("lat"), F.avg("lng").alias("lng"))


def transit_cell_features(cells: DataFrame, stations: DataFrame) -> DataFrame:
    """Nearest station distance, stations within 500 m and 1 km, and the transit index per cell.

    ``cells``: ``grid_id, grid_center_lat, grid_center_lng``; ``stations``:
    ``station_key, lat, lng``.
    """
    from tripflow.functions.geo import transit_index
    left = cells.select(F.col("grid_id").alias("key"), F.col("grid_center_lat").alias("lat"),
                        F.col("grid_center_lng").alias("lng"))
    right = stations.select(F.col("station_key").alias("pkey"), F.col("lat").alias("plat"), F.col("lng").alias("plng"))
    nearest = (k_nearest(left, right, 1, round_to=None)
               .groupBy("key").agg(F.min("distance_m").alias("nearest_subway_distance")))
    counts = radius_counts(left, right, (500.0, 1000.0))
    out = (cells.select("grid_id", "grid_center_lat", "grid_center_lng")
                .join(nearest.withColumnRenamed("key", "grid_id"), "grid_id", "left")
                .join(counts.withColumnRenamed("key", "grid_id"), "grid_id", "left")
                .fillna(NO_STATION_DISTANCE, subset=["nearest_subway_distance"])
                .fillna(0, subset=["n_500", "n_1000"])
                .withColumnRenamed("n_500", "subway_count_500m")
                .withColumnRenamed("n_1000", "subway_count_1000m"))
    return out.withColumn("transit_congestion_index",
                          transit_index("nearest_subway_distance", "subway_count_500m", "subway_count_1000m"))


def poi_counts(cells: DataFrame, pois: DataFrame, radius_m: float = 500.0) -> DataFrame:
    """Points of each of the seven types within ``radius_m`` of each cell centre; 0 where none."""
    left = cells.select(F.col("grid_id").alias("key"), F.col("grid_center_lat").alias("lat"),
                        F.col("grid_center_lng").alias("lng"))
    right = pois.select(F.col("poi_type").alias("pkey"), F.col("lat").alias("plat"), F.col("lng").alias("plng"))
    abs_hi = _extent((left, "lat", "lng"), (right, "plat", "plng"))[4]
    pairs = candidate_pairs(left, right, BucketGrid(radius_m, abs_hi)).filter(F.col("distance_m") <= radius_m)
    tag = f"_count_{int(radius_m)}m"
    counted = pairs.groupBy("key").pivot("pkey", list(POI_TYPES)).count()
    out = cells.select("grid_id").join(counted.withColumnRenamed("key", "grid_id"), "grid_id", "left")
    cols = [F.coalesce(F.col(t), F.lit(0)).cast("long").alias(f"{t}{tag}") for t in POI_TYPES]
    return out.select("grid_id", *cols)


def dock_supply(stations: DataFrame, cells: DataFrame, grid_size: float = 0.01) -> DataFrame:
    """Docks per chosen cell with summed capacity and current availability; 0 where none."""
    docked = stations.withColumn("grid_id", grid_id("lat", "lng", grid_size))
    agg = (docked.join(cells.select("grid_id"), "grid_id", "left_semi")
                 .groupBy("grid_id")
                 .agg(F.countDistinct("station_id").alias("station_count"),
                      F.sum("capacity").alias("total_capacity"),
                      F.sum("num_bikes_available").alias("current_bikes"),
                      F.sum("num_docks_available").alias("current_empty_docks"),
                      F.sum("num_ebikes_available").alias("current_ebikes")))
    cols = ["station_count", "total_capacity", "current_bikes", "current_empty_docks", "current_ebikes"]
    out = cells.select("grid_id").join(agg, "grid_id", "left")
    return out.select("grid_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in cols])


def cells_extent(cells: DataFrame) -> BoundingBox | None:
    r = cells.agg(F.min("grid_center_lat"), F.max("grid_center_lat"),
                  F.min("grid_center_lng"), F.max("grid_center_lng")).first()
    if r[0] is None:
        return None
    return BoundingBox(r[0], r[1], r[2], r[3])


def points_in_box(points: DataFrame, box: BoundingBox, lat: str = "lat", lng: str = "lng") -> DataFrame:
    return points.filter(F.col(lat).between(box.lat_min, box.lat_max) & F.col(lng).between(box.lng_min, box.lng_max))


def hourly_availability(reports: DataFrame) -> DataFrame:
    """Stock of each dock and hour from its status reports; a report without both counts is left out.

    ``bikes`` and ``empty_docks`` come from the hour's latest report, of several at that time the one with fewest
    bikes, then fewest empty docks.  Hours without a report are absent.
    """
    usable = reports.where("num_bikes_available is not null and num_docks_available is not null").select(
        "station_id", F.col("reported_at").cast("timestamp_ntz").alias("at"), F.col("num_bikes_available").cast("long").alias("b"), F.col("num_docks_available").cast("long").alias("d"))
    times = usable.groupBy("station_id", "at").agg(F.min(F.struct("b", "d")).alias("stock"), F.min("b").alias("b"), F.min("d").alias("d"))
    hours = times.groupBy("station_id", floor_hour("at").alias("datetime")).agg(
        F.max_by("stock", "at").alias("stock"), F.min("b").alias("min_bikes"), F.min("d").alias("min_empty_docks"), F.count("*").alias("reports"))
    return hours.select("station_id", "datetime", F.col("stock.b").alias("bikes"), F.col("stock.d").alias("empty_docks"), "min_bikes", "min_empty_docks", "reports")
