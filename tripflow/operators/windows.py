"""Per-series window features: lags, trailing statistics, targets, gap filling, lookbacks.

Every window is partitioned by the series key (a grid cell), so the panel
is shuffled and sorted once and each series is processed in parallel.  A
keyless series (the city-wide table) has one row per hour, a size fixed by
the time span rather than by trip volume.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def series_window(keys: list[str] | tuple[str, ...], order: str = "datetime"):
    w = Window.partitionBy(*keys) if keys else Window
    return w.orderBy(order)


def lag_features(df: DataFrame, spec: dict[str, tuple[int, ...]], keys=("grid_id",), order="datetime",
                 name="{col}_lag_{k}") -> DataFrame:
    """``name`` = value k rows earlier in the series; these are hours only on a dense panel."""
    w = series_window(list(keys), order)
    cols = []
    for col, ks in spec.items():
        prefix = col.removesuffix("_count")
        for k in ks:
            cols.append(F.lag(F.col(col).cast("double"), k).over(w).alias(name.format(col=prefix, k=k)))
    return df.select("*", *cols)


def trailing(col: str, n: int, w, fn) -> Column:
    """``fn`` over the n rows before this one; null until all n exist."""
    frame = w.rowsBetween(-n, -1)
    return F.when(F.count(F.col(col)).over(frame) == n, fn(F.col(col).cast("double")).over(frame))


def rolling_mean(col: str, n: int, w) -> Column:
    return trailing(col, n, w, F.avg)


def rolling_std(col: str, n: int, w) -> Column:
    return trailing(col, n, w, F.stddev_samp)


def expanding_mean(col: str, w) -> Column:
    """Mean of every earlier row of the series; null for the first row."""
    return F.avg(F.col(col).cast("double")).over(w.rowsBetween(Window.unboundedPreceding, -1))


def next_value(col: str, w) -> Column:
    return F.lead(F.col(col).cast("double"), 1).over(w)


def interpolate_gaps(df: DataFrame, cols: list[str], order: str = "datetime", keys=(),
                     by: str = "time") -> DataFrame:
    """Fill nulls linearly between the nearest known values; edges take the nearest known value.

    ``by="time"`` interpolates in the order column's time; ``by="position"``
    in row position.  Known neighbours are found with ``last(ignorenulls)``
    over running frames of the series in rising and in falling order.
    """
    w = series_window(list(keys), order)
    prev_frame = w.rowsBetween(Window.unboundedPreceding, 0)
    falling = Window.partitionBy(*keys) if keys else Window.partitionBy()
    next_frame = falling.orderBy(F.desc(order)).rowsBetween(Window.unboundedPreceding, 0)
    if by == "time":
        from tripflow.functions.calendar import ntz_micros
        x = ntz_micros(order).cast("double")
    else:
        x = F.row_number().over(w).cast("double")
    out = df.withColumn("_x", x)
    for c in cols:
        known_x = F.when(F.col(c).isNotNull(), F.col("_x"))
        px = F.last(known_x, ignorenulls=True).over(prev_frame)
        pv = F.last(F.col(c), ignorenulls=True).over(prev_frame)
        nx = F.last(known_x, ignorenulls=True).over(next_frame)
        nv = F.last(F.col(c), ignorenulls=True).over(next_frame)
        filled = (F.when(F.col(c).isNotNull(), F.col(c))
                   .when(pv.isNull(), nv)
                   .when(nv.isNull(), pv)
                   .when(nx == px, pv)
                   .otherwise(pv + (nv - pv) * (F.col("_x") - px) / (nx - px)))
        out = out.withColumn(c, filled)
    return out.drop("_x")


def lookback_sequences(df: DataFrame, features: list[str], n: int = 24, keys=("grid_id",),
                       order: str = "datetime", label: str = "net_flow") -> DataFrame:
    """For each hour t with n rows up to t and a row at t+1: the n feature vectors t-n+1..t,
    the label at t+1, the value at t as baseline, stamped at t+1."""
    w = series_window(list(keys), order)
    vec = F.array(*[F.col(f).cast("double") for f in features])
    frame = w.rowsBetween(-(n - 1), 0)
    out = df.select(*keys, order, F.col(label).cast("double").alias("_now"),
                    F.collect_list(vec).over(frame).alias("features"),
                    F.lead(F.col(label).cast("double"), 1).over(w).alias("label"),
                    F.lead(F.col(order), 1).over(w).alias("_next"))
    out = out.filter((F.size("features") == n) & F.col("_next").isNotNull())
    return out.select(F.col("_next").alias(order), *keys, "features", "label", F.col("_now").alias("baseline"))
