"""Row caps and reproducible samples of keyed tables.

Both keep whole rows chosen by position or by hash; neither orders the
whole table in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def positions(df: DataFrame, time: str = "datetime", key: str = "grid_id") -> DataFrame:
    """``position`` 0..n-1 of each row in (time, key) order.

    The position is the number of rows in earlier times (a running sum over
    per-time counts, one row per time) plus the row's rank inside its time,
    so only the small per-time table is ordered globally.
    """
    per_time = df.groupBy(time).agg(F.count(F.lit(1)).alias("_c"))
    offsets = per_time.select(time, (F.sum("_c").over(Window.orderBy(time)) - F.col("_c")).alias("_off"))
    ranked = df.withColumn("_r", F.row_number().over(Window.partitionBy(time).orderBy(key)) - 1)
    return (ranked.join(offsets, time)
                  .withColumn("position", (F.col("_off") + F.col("_r")).cast("long")).drop("_off", "_r"))


def cap_rows(df: DataFrame, m: int, time: str = "datetime", key: str = "grid_id") -> DataFrame:
    """At most ``m`` rows at evenly spaced positions floor(i (n - 1) / (m - 1)), i = 0..m-1, with ``position``.

    The filter is exact integer arithmetic: a position p is kept when the
    least i whose spaced position reaches p lands exactly on p.
    """
    pos = positions(df, time, key)
    n = df.count()
    if n <= m:
        return pos
    if m <= 1:
        return pos.filter(F.col("position") == 0)
    first_i = f"((position * {m - 1} + {n - 2}) DIV {n - 1})"
    return pos.filter(F.expr(f"({first_i} * {n - 1}) DIV {m - 1} = position"))


def sample_rows(df: DataFrame, n: int, seed: int, keys: list[str]) -> DataFrame:
    """The ``n`` rows with the least seeded hash of their keys: the same rows on any partitioning.

    Planned as a distributed top-n (each partition keeps its n best), so the
    sample never gathers more than n rows per task.
    """
    h: Column = F.xxhash64(F.lit(seed), *[F.col(k).cast("string") for k in keys])
    return df.orderBy(h, *keys).limit(n)
