"""Descriptive statistics behind the charts and reports: histograms, box plots,
kernel densities, clipping, feature summaries and cross-cell correlation.

Each statistic is a grouped aggregate: per-group scalars (ranges, quantiles)
come from one small aggregate and are joined back, so no value list of a
group is ever brought to the driver.  The per-group tables carry no
broadcast hint: their size depends on the grouping, so the adaptive planner
broadcasts them only when their measured size is under the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tripflow.operators.quantiles import exact_quantiles


def _num(c) -> Column:
    return (F.col(c) if isinstance(c, str) else c).cast("double")


def histogram(df: DataFrame, col: str, bins: int, series: str) -> DataFrame:
    """Equal-width counts over [min, max]; the maximum folds into the last bin; empty bins kept.

    A constant series has width 0 and puts every row in bin 0.
    """
    x = _num(col)
    vals = df.select(x.alias("x")).filter(F.col("x").isNotNull())
    r = vals.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark = df.sparkSession
    lo, hi = (r["lo"], r["hi"]) if r and r["lo"] is not None else (0.0, 0.0)
    width = (hi - lo) / bins
    if width > 0:
        b = F.least(F.floor((F.col("x") - F.lit(lo)) / F.lit(width)), F.lit(bins - 1)).cast("int")
    else:
        b = F.lit(0)
    counts = vals.groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    out = all_bins.join(counts, "bin", "left")
    lower = F.lit(lo) + F.col("bin") * F.lit(width)
    return out.select(F.lit(series).alias("series"), "bin", lower.alias("lower"), (lower + F.lit(width)).alias("upper"),
                      F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def equal_width_bins(df: DataFrame, col: str, n: int, name: str | None = None) -> DataFrame:
    """Add bin 0..n-1 of ``col`` over n right-closed equal-width bins of [min, max]; the minimum is in bin 0.

    A value x lands in the b with lo + b w < x <= lo + (b + 1) w (w = (max - min) / n), counted as the
    number of inner edges below x; a constant column puts every row in bin 0.
    """
    name = name or f"{col}_bin"
    r = df.agg(F.min(_num(col)), F.max(_num(col))).first()
    lo, hi = (r[0], r[1]) if r else (None, None)
    if lo is None or hi == lo:
        return df.withColumn(name, F.lit(0))
    w = (hi - lo) / n
    edges = sum((F.when(_num(col) > F.lit(lo + b * w), 1).otherwise(0) for b in range(1, n)), F.lit(0))
    return df.withColumn(name, F.when(F.col(col).isNotNull(), edges.cast("int")))


def box_stats(df: DataFrame, col: str, by: str, grouping: str) -> DataFrame:
    """Quartiles, 1.5 IQR whiskers and outlier count per group (exact interpolated quantiles)."""
    d = df.select(F.col(by).cast("string").alias("group"), _num(col).alias("x")).filter(F.col("x").isNotNull())
    q = d.groupBy("group").agg(F.percentile("x", [0.25, 0.5, 0.75]).alias("q"))
    q = q.select("group", F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"))
    q = q.withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1")))
    j = d.join(q, "group")
    w = j.groupBy("group").agg(F.min(F.when(F.col("x") >= F.col("_lo"), F.col("x"))).alias("whisker_low"),
                               F.max(F.when(F.col("x") <= F.col("_hi"), F.col("x"))).alias("whisker_high"))
    out = j.join(w, "group").groupBy("group", "q1", "median", "q3", "whisker_low", "whisker_high").agg(
        F.count_if((F.col("x") < F.col("whisker_low")) | (F.col("x") > F.col("whisker_high"))).alias("outliers"))
    return out.select(F.lit(grouping).alias("grouping"), "group", "q1", "median", "q3", "whisker_low", "whisker_high",
                      F.col("outliers").cast("long"))


def density_curve(df: DataFrame, col: str, by: str, points: int = 200) -> DataFrame:
    """Gaussian kernel density per group on ``points`` grid points spanning all values.

    Bandwidth per group is Silverman's rule 1.06 * sd * n^(-1/5).  Equal
    values are counted first, so the grid is evaluated once per distinct
    value rather than once per row.  A group whose values are all equal has
    no bandwidth and a null density.
    """
    d = df.select(F.col(by).alias("model"), _num(col).alias("e")).filter(F.col("e").isNotNull())
    r = d.agg(F.min("e"), F.max("e")).first()
    if r is None or r[0] is None:
        return df.sparkSession.createDataFrame([], "model string, point int, x double, density double")
    lo, hi = float(r[0]), float(r[1])
    step = (hi - lo) / (points - 1) if points > 1 else 0.0
    stats = d.groupBy("model").agg(F.count(F.lit(1)).alias("n"), F.stddev_samp("e").alias("sd"))
    stats = stats.withColumn("h", F.lit(1.06) * F.nullif("sd", F.lit(0.0)) * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    distinct = d.groupBy("model", "e").agg(F.count(F.lit(1)).alias("w"))
    grid = F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point")
    pairs = distinct.join(stats, "model").select("model", "e", "w", "n", "h", grid)
    x = F.lit(lo) + F.col("point") * F.lit(step)
    kernel = F.exp(-F.pow((x - F.col("e")) / F.col("h"), 2) / 2) / (F.col("h") * F.lit(math.sqrt(2 * math.pi)))
    out = pairs.groupBy("model", "point", "n").agg(F.sum(F.col("w") * kernel).alias("_s"))
    return out.select("model", F.col("point").cast("int"), (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
                      (F.col("_s") / F.col("n")).alias("density"))


def clip_quantiles(df: DataFrame, col: str, lo_q: float | None, hi_q: float | None,
                   by: list[str] | None = None) -> DataFrame:
    """Add ``clipped``: ``col`` limited to its interpolated quantiles, over all rows or per ``by`` group.

    The quantiles are one small aggregate (one row per group) joined back
    to the rows.
    """
    by = by or []
    qs = [q for q in (lo_q, hi_q) if q is not None]
    if by:
        stats = df.groupBy(*by).agg(F.percentile(_num(col), qs).alias("_q"))
        joined = df.join(stats, by)
        q = F.col("_q")
    else:
        row = df.agg(F.percentile(_num(col), qs)).first()
        joined = df.withColumn("_q", F.lit(None).cast("array<double>") if row[0] is None
                               else F.array(*[F.lit(float(v)) for v in row[0]]))
        q = F.col("_q")
    v = _num(col)
    if lo_q is not None:
        v = F.greatest(v, q[0])
    if hi_q is not None:
        v = F.least(v, q[len(qs) - 1])
    return joined.withColumn("clipped", v).drop("_q")


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per column, rounded half away from zero to 2 places."""
    parts = {"count": F.count, "mean": F.avg, "std": F.stddev_samp, "min": F.min, "max": F.max}
    row = df.agg(*[f(_num(c)).alias(f"{name} {c}") for c in cols for name, f in parts.items()]).first()
    quartiles = exact_quantiles(df, {c: row[f"count {c}"] for c in cols}, (0.25, 0.5, 0.75))
    names = ["mean", "std", "min", "p25", "p50", "p75", "max"]
    data = [(c, row[f"count {c}"], *[row[f"{name} {c}"] for name in names[:3]], *quartiles[c], row[f"max {c}"]) for c in cols]
    table = df.sparkSession.createDataFrame(data, "column string, count long, " + ", ".join(f"{n} double" for n in names))
    return table.select("column", "count", *[F.round(n, 2).alias(n) for n in names])


def pearson(x: Column, y: Column) -> Column:
    """Pearson correlation over rows where both are non-null; null when either side is constant."""
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    sd = F.stddev_samp(xs) * F.stddev_samp(ys)
    return F.when(sd > 0, F.covar_samp(xs, ys) / sd)


def cross_cell_correlation(df: DataFrame, features: list[str], target: Column, key: str = "grid_id",
                           top: int = 13) -> DataFrame:
    """Correlate per-cell feature means with the per-cell mean of ``target``; the ``top`` strongest, ranked.

    Per-cell means are rounded to 12 decimals, so a feature equal in every
    cell (calendar terms over a dense panel) is exactly constant whatever
    order its sums were taken in, and gets a null correlation.
    """
    per_cell = df.groupBy(key).agg(*[F.round(F.avg(_num(f)), 12).alias(f) for f in features],
                                   F.round(F.avg(target), 12).alias("_t"))
    r = per_cell.agg(*[pearson(F.col(f), F.col("_t")).alias(f) for f in features])
    long = r.unpivot([], features, "feature", "correlation")
    w = Window.orderBy(F.desc_nulls_last(F.abs("correlation")), F.asc("feature"))
    ranked = long.withColumn("rank", F.row_number().over(w).cast("int")).filter(F.col("rank") <= top)
    return ranked.select("feature", F.col("correlation").cast("double"), "rank")


def hour_grid(df: DataFrame, row: Column, value: Column, agg: str, grid: str) -> DataFrame:
    """One row per ``row`` label with 24 columns h00..h23 of ``agg`` over the hour of ``datetime``."""
    d = df.select(row.cast("string").alias("row_label"), F.hour("datetime").alias("hour"), value.alias("v"))
    fn = {"mean": F.avg, "sum": F.sum}[agg]
    p = d.groupBy("row_label").pivot("hour", list(range(24))).agg(fn(F.col("v").cast("double")))
    return p.select(F.lit(grid).alias("grid"), "row_label",
                    *[F.col(str(h)).cast("double").alias(f"h{h:02d}") for h in range(24)])
