"""Region graph over the chosen cells: distance and trip edges, blended and
normalised adjacency, dense export, and the propagation step of graph convolution.

Edges are sparse ``(source, target, weight)`` rows; an N x N matrix is only
materialised by :func:`adjacency_matrix`, one array per row.  Every
per-source group is bounded by the number of chosen cells, never by trips.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions.geo import haversine_m
from tripflow.operators.spatial import k_nearest


def knn_edges(cells: DataFrame, k: int = 5, sigma: float = 1500.0) -> DataFrame:
    """Each cell's min(k, N-1) nearest other cells with weight exp(-d / sigma); ties by target id."""
    pts = cells.select(F.col("grid_id").alias("key"), F.col("grid_center_lat").alias("lat"),
                       F.col("grid_center_lng").alias("lng"))
    right = pts.select(F.col("key").alias("pkey"), F.col("lat").alias("plat"), F.col("lng").alias("plng"))
    nn = k_nearest(pts, right, k, exclude_same_key=True, round_to=1e-6)
    return nn.select(F.col("key").alias("source_grid_id"), F.col("pkey").alias("target_grid_id"),
                     "distance_m", F.exp(-F.col("distance_m") / F.lit(sigma)).alias("distance_weight"))


def od_edges(od: DataFrame, k: int = 5) -> DataFrame:
    """Top k outgoing trip links per source by log1p(count) / log1p(max count).

    The maximum includes self-loops; self-loops are then dropped.
    """
    m = od.agg(F.max("trip_count")).first()[0] or 0
    weighted = (od.withColumn("od_weight", F.log1p("trip_count") / F.log1p(F.lit(float(m))))
                  .filter(F.col("source_grid_id") != F.col("target_grid_id")))
    w = Window.partitionBy("source_grid_id").orderBy(F.desc("od_weight"), F.asc("target_grid_id"))
    return (weighted.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= k)
                    .select("source_grid_id", "target_grid_id", "trip_count", "od_weight"))


def symmetric_max(edges: DataFrame, weight: str) -> DataFrame:
    """w(i, j) = max of the directed weights i->j and j->i."""
    both = edges.select("source_grid_id", "target_grid_id", F.col(weight).alias("w")).unionByName(
        edges.select(F.col("target_grid_id").alias("source_grid_id"), F.col("source_grid_id").alias("target_grid_id"),
                     F.col(weight).alias("w")))
    return both.groupBy("source_grid_id", "target_grid_id").agg(F.max("w").alias(weight))


def hybrid_adjacency(knn: DataFrame, od: DataFrame, cells: DataFrame, alpha: float = 0.75, beta: float = 0.25) -> DataFrame:
    """alpha * symmetric distance weight + beta * symmetric trip weight off the diagonal, 1 on it."""
    d = symmetric_max(knn, "distance_weight")
    o = symmetric_max(od, "od_weight")
    off = (d.join(o, ["source_grid_id", "target_grid_id"], "full")
            .filter(F.col("source_grid_id") != F.col("target_grid_id"))
            .select("source_grid_id", "target_grid_id",
                    (F.lit(alpha) * F.coalesce("distance_weight", F.lit(0.0))
                     + F.lit(beta) * F.coalesce("od_weight", F.lit(0.0))).alias("weight"))
            .filter(F.col("weight") != 0))
    diag = cells.select(F.col("grid_id").alias("source_grid_id"), F.col("grid_id").alias("target_grid_id"),
                        F.lit(1.0).alias("weight"))
    return off.unionByName(diag)


def normalize_adjacency(adj: DataFrame) -> DataFrame:
    """weight / sqrt(deg_i * deg_j); a degree <= 0 counts as 1."""
    deg = adj.groupBy("source_grid_id").agg(F.sum("weight").alias("deg"))
    deg = deg.select("source_grid_id", F.when(F.col("deg") <= 0, F.lit(1.0)).otherwise(F.col("deg")).alias("deg"))
    di = deg.withColumnRenamed("deg", "deg_i")
    dj = deg.select(F.col("source_grid_id").alias("target_grid_id"), F.col("deg").alias("deg_j"))
    out = adj.join(di, "source_grid_id").join(dj, "target_grid_id")
    return out.select("source_grid_id", "target_grid_id",
                      (F.col("weight") / F.sqrt(F.col("deg_i") * F.col("deg_j"))).alias("norm_weight"))


def merge_edges(knn: DataFrame, od: DataFrame, cells: DataFrame) -> DataFrame:
    """Directed union of distance and trip edges with least distance, greatest weights and sorted types."""
    centre = cells.select("grid_id", "grid_center_lat", "grid_center_lng")
    src = centre.select(F.col("grid_id").alias("source_grid_id"), F.col("grid_center_lat").alias("slat"),
                        F.col("grid_center_lng").alias("slng"))
    dst = centre.select(F.col("grid_id").alias("target_grid_id"), F.col("grid_center_lat").alias("tlat"),
                        F.col("grid_center_lng").alias("tlng"))
    od_rows = (od.join(src, "source_grid_id").join(dst, "target_grid_id")
                 .select("source_grid_id", "target_grid_id",
                         haversine_m("slat", "slng", "tlat", "tlng").alias("distance_m"),
                         F.lit(0.0).alias("distance_weight"), "od_weight", F.lit("od").alias("edge_type")))
    d_rows = knn.select("source_grid_id", "target_grid_id", "distance_m", "distance_weight",
                        F.lit(0.0).alias("od_weight"), F.lit("distance").alias("edge_type"))
    both = d_rows.unionByName(od_rows)
    return (both.groupBy("source_grid_id", "target_grid_id")
                .agg(F.min("distance_m").alias("distance_m"), F.max("distance_weight").alias("distance_weight"),
                     F.max("od_weight").alias("od_weight"),
                     F.array_join(F.array_sort(F.collect_set("edge_type")), "+").alias("edge_type"))
                .withColumn("combined_weight", F.greatest("distance_weight", "od_weight"))
                .select("source_grid_id", "target_grid_id", "distance_m", "distance_weight", "od_weight",
                        "combined_weight", "edge_type"))


def adjacency_matrix(norm: DataFrame, od: DataFrame, cells: DataFrame) -> DataFrame:
    """One row per cell in grid_id order: the dense normalised adjacency row and symmetric trip-count row."""
    n = cells.count()
    pos = cells.select("grid_id").withColumn("position", F.row_number().over(Window.orderBy("grid_id")) - 1)
    tpos = pos.select(F.col("grid_id").alias("target_grid_id"), F.col("position").alias("j"))

    def dense(edges: DataFrame, value: str, name: str) -> DataFrame:
        rows = (edges.join(tpos, "target_grid_id")
                     .groupBy(F.col("source_grid_id").alias("grid_id"))
                     .agg(F.map_from_entries(F.collect_list(F.struct("j", F.col(value).cast("double")))).alias("m")))
        arr = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda j: F.coalesce(F.col("m")[j], F.lit(0.0)))
        return rows.select("grid_id", arr.alias(name))

    sym = od.select("source_grid_id", "target_grid_id", "trip_count").unionByName(
        od.filter(F.col("source_grid_id") != F.col("target_grid_id"))
          .select(F.col("target_grid_id").alias("source_grid_id"), F.col("source_grid_id").alias("target_grid_id"),
                  "trip_count"))
    sym = sym.groupBy("source_grid_id", "target_grid_id").agg(F.sum("trip_count").alias("trip_count"))
    zeros = F.array_repeat(F.lit(0.0), n)
    out = (pos.join(dense(norm, "norm_weight", "adjacency"), "grid_id", "left")
              .join(dense(sym, "trip_count", "od_matrix"), "grid_id", "left"))
    return out.select(F.col("position").cast("int"), "grid_id", F.coalesce("adjacency", zeros).alias("adjacency"),
                      F.coalesce("od_matrix", zeros).alias("od_matrix"))


def propagate_once(values: DataFrame, norm: DataFrame, col: str, out: str, n_bound: int | None) -> DataFrame:
    """x'(t, i) = sum_j A_ij x(t, j); the adjacency is broadcast when its cell count is bounded."""
    a = norm.select(F.col("source_grid_id"), F.col("target_grid_id").alias("grid_id"), "norm_weight")
    a = F.broadcast(a) if n_bound is not None and n_bound <= 5_000 else a
    spread = (values.select("datetime", "grid_id", col).join(a, "grid_id")
                    .groupBy("datetime", F.col("source_grid_id").alias("grid_id"))
                    .agg(F.sum(F.col("norm_weight") * F.col(col)).alias(out)))
    return spread


def graph_propagate(panel: DataFrame, norm: DataFrame, col: str = "net_flow", hops: int = 2,
                    n_bound: int | None = None) -> DataFrame:
    """Per hour and cell, the 1..hops hop propagation of ``col``; absent pairs contribute 0."""
    out = panel.select("datetime", "grid_id", col)
    prev = col
    for h in range(1, hops + 1):
        name = f"{col}_hop{h}"
        step = propagate_once(out.select("datetime", "grid_id", F.col(prev).cast("double").alias(prev)), norm, prev,
                              name, n_bound)
        out = out.join(step, ["datetime", "grid_id"], "left").fillna(0.0, subset=[name])
        prev = name
    return out
