"""Hourly demand, cell flows, cell activity, top cells, OD counts and the dense panel.

All counting is a single grouped aggregation with map-side partial
aggregation, so a hot cell or hour (a terminal dock that starts a large
share of all rides) is combined inside each input partition before any row
is shuffled.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import grid_center_lat, grid_center_lng

PICKUP_PARTS = ("member", "casual", "electric", "classic")
FLOW_COUNTS = ["pickup_count", "pickup_member_count", "pickup_casual_count", "pickup_electric_count",
               "pickup_classic_count", "dropoff_count"]

# Largest number of chosen cells that is shipped to every task as a broadcast.
BROADCAST_CELL_LIMIT = 200_000


def cells_side(cells: DataFrame, n_bound: int | None) -> DataFrame:
    """Broadcast a chosen-cell list only when its size is bounded by a parameter."""
    if n_bound is not None and n_bound <= BROADCAST_CELL_LIMIT:
        return F.broadcast(cells)
    return cells


def hourly_demand(trips: DataFrame) -> DataFrame:
    """City-wide rentals per start hour with rider and bike splits."""
    return (trips.groupBy(F.col("start_hour").alias("datetime"))
                 .agg(F.count(F.lit(1)).alias("rental_count"),
                      F.sum("is_casual").cast("long").alias("casual_count"),
                      F.sum("is_member").cast("long").alias("member_count"),
                      F.sum("is_electric").cast("long").alias("electric_count"),
                      F.sum("is_classic").cast("long").alias("classic_count")))


def cell_flows(trips: DataFrame) -> DataFrame:
    """Pickups by (start hour, start cell) and dropoffs by (end hour, end cell).

    Each ride is exploded into its two ends and counted in one aggregation.
    When the trips carry ``start_in_box`` / ``end_in_box`` (the each-end box
    rule) an end counts only when it lies in the box.
    """
    has_flags = "start_in_box" in trips.columns
    start_ok = F.col("start_in_box") if has_flags else F.lit(True)
    end_ok = F.col("end_in_box") if has_flags else F.lit(True)
    ends = F.array(
        F.struct(F.col("start_hour").alias("datetime"), F.col("start_grid_id").alias("grid_id"),
                 F.lit(1).alias("pickup"), F.col("is_member").alias("member"),
                 F.col("is_casual").alias("casual"), F.col("is_electric").alias("electric"),
                 F.col("is_classic").alias("classic"), F.lit(0).alias("dropoff"),
                 start_ok.alias("ok")),
        F.struct(F.col("end_hour").alias("datetime"), F.col("end_grid_id").alias("grid_id"),
                 F.lit(0).alias("pickup"), F.lit(0).alias("member"), F.lit(0).alias("casual"),
                 F.lit(0).alias("electric"), F.lit(0).alias("classic"), F.lit(1).alias("dropoff"),
                 end_ok.alias("ok")),
    )
    exploded = trips.select(F.explode(ends).alias("e")).select("e.*").filter(F.col("ok"))
    return (exploded.groupBy("datetime", "grid_id")
                    .agg(F.sum("pickup").cast("long").alias("pickup_count"),
                         *[F.sum(p).cast("long").alias(f"pickup_{p}_count") for p in PICKUP_PARTS],
                         F.sum("dropoff").cast("long").alias("dropoff_count")))


def with_centres(df: DataFrame, key: str = "grid_id") -> DataFrame:
    return (df.withColumn("grid_center_lat", grid_center_lat(key))
              .withColumn("grid_center_lng", grid_center_lng(key)))


def cell_activity(flows: DataFrame) -> DataFrame:
    """Trip starts plus trip ends per cell, with the cell centre."""
    act = flows.groupBy("grid_id").agg(
        (F.sum("pickup_count") + F.sum("dropoff_count")).cast("long").alias("total_events"))
    return with_centres(act).select("grid_id", "grid_center_lat", "grid_center_lng", "total_events")


def top_regions(activity: DataFrame, n: int = 40) -> DataFrame:
    """The ``n`` busiest cells, ties by ``grid_id``; ``rank`` 1..n.

    ``orderBy().limit()`` plans as a distributed top-k (each partition keeps
    its n best); the rank is then numbered over at most n rows.
    """
    top = activity.orderBy(F.desc("total_events"), F.asc("grid_id")).limit(n)
    w = Window.orderBy(F.desc("total_events"), F.asc("grid_id"))
    return top.select("grid_id", "total_events", F.row_number().over(w).alias("rank"))


def od_counts(trips: DataFrame, cells: DataFrame, n_bound: int | None = None) -> DataFrame:
    """Directed ride counts between chosen cells; self-loops kept."""
    c = cells_side(cells.select("grid_id"), n_bound)
    src = c.withColumnRenamed("grid_id", "start_grid_id")
    dst = c.withColumnRenamed("grid_id", "end_grid_id")
    within = (trips.select("start_grid_id", "end_grid_id")
                   .join(src, "start_grid_id", "left_semi")
                   .join(dst, "end_grid_id", "left_semi"))
    return (within.groupBy(F.col("start_grid_id").alias("source_grid_id"),
                           F.col("end_grid_id").alias("target_grid_id"))
                  .agg(F.count(F.lit(1)).alias("trip_count")))


def ntz_literal(value: dt.datetime):
    """Zone-less timestamp literal, independent of driver and session zones."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def hour_range(flows: DataFrame, col: str = "datetime") -> tuple[dt.datetime, dt.datetime] | None:
    """Least and greatest hour of a flow table (one tiny aggregate)."""
    row = flows.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return row["lo"], row["hi"]


def flow_panel(flows: DataFrame, cells: DataFrame, n_bound: int | None = None,
               span: tuple[dt.datetime, dt.datetime] | None = None) -> DataFrame:
    """Dense hour x cell panel of the chosen cells with ``net_flow`` and centres.

    The hour span runs from the first to the last flow hour over all cells.
    Each chosen cell row generates its own hours, so the spine is built in
    parallel per cell without a cross join; the sparse flows are then
    left-joined and missing counts become 0.
    """
    span = span or hour_range(flows)
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    chosen = cells.select("grid_id").repartition(tasks, "grid_id")  # so that the hours are generated in parallel
    if span is None:
        return with_centres(chosen.withColumn("datetime", F.lit(None).cast("timestamp_ntz")).limit(0)
                            .select("datetime", "grid_id", *[F.lit(0).cast("long").alias(c) for c in FLOW_COUNTS],
                                    F.lit(0).cast("long").alias("net_flow")))
    lo, hi = (ntz_literal(v) for v in span)
    spine = chosen.select(
        F.explode(F.sequence(lo, hi, F.expr("INTERVAL 1 HOUR"))).alias("datetime"), "grid_id")
    chosen_flows = flows.join(cells_side(chosen, n_bound), "grid_id", "left_semi")
    panel = (spine.join(chosen_flows, ["datetime", "grid_id"], "left")
                  .fillna(0, subset=FLOW_COUNTS)
                  .withColumn("net_flow", F.col("dropoff_count") - F.col("pickup_count")))
    return with_centres(panel).select("datetime", "grid_id", *FLOW_COUNTS, "net_flow",
                                      "grid_center_lat", "grid_center_lng")
