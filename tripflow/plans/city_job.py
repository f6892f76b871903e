"""The city job: city-wide hourly rentals with weather, calendar and history,
its descriptive tables and its next-hour rental forecasts."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators import clean as C
from tripflow.operators import features as X
from tripflow.operators import flows as FL
from tripflow.operators.windows import interpolate_gaps
from tripflow.plans.workspace import Inputs, Workspace
from tripflow.sources import feeds
from tripflow.sources.feeds import WEATHER_VARIABLES

# Equal-width bin counts of the weather classes.
WEATHER_BINS = {"temperature_2m": ("temperature_bin", 7), "wind_speed_10m": ("wind_bin", 5),
                "relative_humidity_2m": ("humidity_bin", 5)}
SCENES = ("rush_rain", "rush_dry", "offpeak_rain", "offpeak_dry")


class CityJob:
    def __init__(self, spark: SparkSession, data_dir: str, workspace: Workspace | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.ws = workspace or Workspace.for_inputs(spark, "city", data_dir)

    @cached_property
    def trips(self) -> DataFrame:
        """Cleaned rides without the position rules (the city job reads no coordinates)."""
        t = C.clean_trips(self.inputs.trips.select(*C.RIDE_COLUMNS), box=None, ends="none", require_coordinates=False)
        return t.select("ride_id", "start_hour", "is_member", "is_casual", "is_electric", "is_classic")

    @cached_property
    def demand(self) -> DataFrame:
        return self.ws.write(FL.hourly_demand(self.trips), "hourly_demand")

    @cached_property
    def weather_rows(self) -> DataFrame:
        return feeds.parse_weather(self.inputs.weather_feed)

    @cached_property
    def weather(self) -> DataFrame:
        """Hourly weather, gaps filled linearly in time, with rain flags (written)."""
        w = interpolate_gaps(self.weather_rows, list(WEATHER_VARIABLES), by="time")
        w = (w.withColumn("is_rain", (F.col("precipitation") > 0).cast("int"))
              .withColumn("is_heavy_rain", (F.col("precipitation") >= 2).cast("int")))
        return self.ws.write(w.select("datetime", *WEATHER_VARIABLES, "is_rain", "is_heavy_rain"), "hourly_weather")

    @cached_property
    def span(self):
        d = self.demand.agg(F.min("datetime"), F.max("datetime")).first()
        w = self.weather.agg(F.min("datetime"), F.max("datetime")).first()
        if d[0] is None or w[0] is None:
            return None
        lo, hi = max(d[0], w[0]), min(d[1], w[1])
        return (lo, hi) if lo <= hi else None

    @cached_property
    def aligned(self) -> DataFrame:
        if self.span is None:  # no common hour: an empty table of the usual columns
            hour = dt.datetime(2000, 1, 1)
            return X.city_aligned(self.demand, self.weather, list(WEATHER_VARIABLES), (hour, hour)).where(F.lit(False))
        return X.city_aligned(self.demand, self.weather, list(WEATHER_VARIABLES), self.span)

    @cached_property
    def full(self) -> DataFrame:
        """The city table before incomplete rows are dropped."""
        from tripflow.operators.windows import next_value, rolling_mean, rolling_std, series_window
        w = series_window([])
        return self.aligned.select(
            "*", *[F.lag("rental_count", k).over(w).alias(f"lag_{k}") for k in X.CITY_LAGS],
            *[rolling_mean("rental_count", n, w).alias(f"rolling_mean_{n}") for n in X.CITY_ROLLING],
            rolling_std("rental_count", 24, w).alias("rolling_std_24"),
            next_value("rental_count", w).alias("target_next_hour"))

    @cached_property
    def dataset(self) -> DataFrame:
        return self.ws.write(self.full.dropna(), "city_model_dataset")

    @cached_property
    def classes(self) -> DataFrame:
        return weather_classes_of(self.dataset)


def weather_classes_of(df: DataFrame) -> DataFrame:
    """Rain flags, precipitation level, rush-rain scene and equal-width bins (right-closed, min in bin 0)."""
    p = F.col("precipitation")
    level = F.when(p <= 0, 0).when(p <= 0.5, 1).when(p <= 2, 2).otherwise(3)
    rush = F.col("is_rush_hour") == 1
    rain = F.col("is_rain") == 1
    scene = (F.when(rush & rain, "rush_rain").when(rush, "rush_dry").when(rain, "offpeak_rain").otherwise("offpeak_dry"))
    from tripflow.operators.profile import equal_width_bins
    for col, (name, n) in WEATHER_BINS.items():
        df = equal_width_bins(df, col, n, name)
    bins = [F.col(name) for name, _ in WEATHER_BINS.values()]
    return df.select("datetime", "is_rain", "is_heavy_rain", level.cast("int").alias("precipitation_level"),
                     scene.alias("scene"), *bins)


# ---------------------------------------------------------------------- queries

def hourly_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """City-wide rentals per start hour, split by rider and bike type."""
    return CityJob(spark, data_dir).demand


def parse_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per valid weather hour with six numeric variables."""
    return CityJob(spark, data_dir).weather_rows


def hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityJob(spark, data_dir).weather


def city_hourly_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityJob(spark, data_dir).dataset


def weather_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return CityJob(spark, data_dir).classes


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the city table before incomplete rows are dropped."""
    full = CityJob(spark, data_dir).full
    nulls = sum((F.sum(F.col(c).isNull().cast("long")) for c in full.columns), F.lit(0))
    return full.agg(F.min("datetime").alias("start"), F.max("datetime").alias("end"),
                    F.count(F.lit(1)).alias("hours"), F.sum("rental_count").cast("double").alias("total_rentals"),
                    F.avg("rental_count").alias("mean_rentals"), F.max("rental_count").cast("double").alias("max_rentals"),
                    nulls.cast("long").alias("missing_values"), F.avg("is_rain").alias("rain_share"),
                    F.avg("is_weekend").alias("weekend_share"))


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean rentals and mix by hour, weekday, weekend, weather level, scene and bins; empty buckets kept."""
    job = CityJob(spark, data_dir)
    d = job.dataset.join(job.classes.drop("is_rain", "is_heavy_rain"), "datetime")
    dims = {"hour": [str(h) for h in range(24)], "weekday": [str(i) for i in range(7)], "is_weekend": ["0", "1"],
            "precipitation_level": [str(i) for i in range(4)], "scene": list(SCENES),
            "temperature_bin": [str(i) for i in range(7)], "wind_bin": [str(i) for i in range(5)],
            "humidity_bin": [str(i) for i in range(5)]}
    stacked = d.select(F.explode(F.array(*[F.struct(F.lit(k).alias("dimension"), F.col(k).cast("string").alias("bucket"))
                                           for k in dims])).alias("b"),
                       "rental_count", "member_count", "casual_count", "electric_count", "classic_count").select(
        "b.*", "rental_count", "member_count", "casual_count", "electric_count", "classic_count")
    agg = stacked.groupBy("dimension", "bucket").agg(
        F.count(F.lit(1)).alias("hours"), F.avg("rental_count").alias("mean_rentals"),
        F.avg("member_count").alias("mean_member"), F.avg("casual_count").alias("mean_casual"),
        F.avg("electric_count").alias("mean_electric"), F.avg("classic_count").alias("mean_classic"))
    buckets = spark.createDataFrame([(k, v) for k, vs in dims.items() for v in vs], "dimension string, bucket string")
    out = buckets.join(agg, ["dimension", "bucket"], "left").fillna(0, subset=["hours"])
    return out.select("dimension", "bucket", F.col("hours").cast("long"), "mean_rentals", "mean_member",
                      "mean_casual", "mean_electric", "mean_classic")


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    d = CityJob(spark, data_dir).dataset
    daily = d.groupBy(F.to_date("datetime").alias("date")).agg(
        F.sum("rental_count").alias("rentals"), F.avg("temperature_2m").alias("mean_temperature"),
        F.sum("precipitation").alias("total_precipitation"))
    w = Window.orderBy("date").rowsBetween(-6, 0)
    return daily.withColumn("rentals_7d_mean", F.when(F.count(F.lit(1)).over(w) == 7, F.avg("rentals").over(w)))


CORRELATION_COLUMNS = ["rental_count", "casual_count", "member_count", "electric_count", "classic_count",
                       "temperature_2m", "relative_humidity_2m", "precipitation", "rain", "wind_speed_10m",
                       "cloud_cover", "hour", "is_weekend"]


def pearson(a: str, b: str):
    """Pearson correlation over rows where both are non-null; null when either side is constant."""
    both = F.col(a).isNotNull() & F.col(b).isNotNull()
    x = F.when(both, F.col(a).cast("double"))
    y = F.when(both, F.col(b).cast("double"))
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every ordered pair of the 13 demand, weather and calendar columns.

    One aggregate computes each unordered pair once and emits it for both
    orders, so the matrix is exactly symmetric; the rows are exploded in
    Spark, nothing passes through the driver.
    """
    d = CityJob(spark, data_dir).dataset
    cols = CORRELATION_COLUMNS
    cells = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            r = pearson(cols[min(i, j)], cols[max(i, j)])
            cells.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), r.alias("correlation")))
    return d.agg(F.array(*cells).alias("m")).select(F.explode("m").alias("c")).select("c.*")


def autocorrelation(spark: SparkSession, data_dir: str, max_lag: int = 48) -> DataFrame:
    """Pearson correlation of rental_count with its own shift, lags 1..max_lag (one aggregate, exploded in Spark).

    The city series has one row per hour, so its keyless window is bounded by the time span.
    """
    d = CityJob(spark, data_dir).dataset.select("datetime", "rental_count")
    w = Window.orderBy("datetime")
    lagged = d.select("rental_count", *[F.lag("rental_count", k).over(w).alias(f"l{k}") for k in range(1, max_lag + 1)])
    per_lag = [F.struct(F.lit(k).alias("lag"), pearson("rental_count", f"l{k}").alias("autocorrelation"))
               for k in range(1, max_lag + 1)]
    return lagged.agg(F.array(*per_lag).alias("m")).select(F.explode("m").alias("c")).select("c.*")


# ---------------------------------------------------------------------- city forecasts

CITY_LABEL = "target_next_hour"
# Trees of the city job: forest of 220 trees, leaf >= 2, every feature per split; boosting 260 rounds at 0.06.
CITY_FOREST = {"num_trees": 220, "min_leaf": 2, "subset": "all", "max_depth": 12, "seed": 42, "memory_mb": 256}
CITY_BOOSTED = {"rounds": 260, "rate": 0.06, "max_depth": 3, "min_leaf": 20, "seed": 42}


def city_features(df: DataFrame) -> list[str]:
    """Every numeric column of the city table except the label."""
    from tripflow.operators.forecast import numeric_features
    return numeric_features(df, exclude=("datetime", CITY_LABEL))


def city_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-hour rentals of the last 20% of hours from least squares, a forest and boosted trees.

    Every prediction is floored at 0.  Rows are stamped with the hour whose
    features they use, the test hour of the split.  Models, predictions and
    metrics are written below the run folder.
    """
    from tripflow.operators import evaluate as E
    from tripflow.operators import forecast as M
    job = CityJob(spark, data_dir)
    d = M.time_split(job.dataset, (0.8,)).persist()
    feats = city_features(job.dataset)
    train, test = d.filter(F.col("split") == "train"), d.filter(F.col("split") == "test")
    linear = M.fitted(job.ws, "models/linear", lambda: M.fit_least_squares(train, feats, CITY_LABEL))
    forest = M.fitted(job.ws, "models/random_forest", lambda: M.fit_forest(train, feats, CITY_LABEL, **CITY_FOREST))
    boosted = M.fitted(job.ws, "models/boosted_trees",
                       lambda: M.fit_boosted(train, feats, CITY_LABEL, **CITY_BOOSTED))

    def rows(name: str, pred) -> DataFrame:
        return test_rows.select(F.lit(name).alias("model"), "datetime",
                                F.col(CITY_LABEL).cast("double").alias("y_true"),
                                F.greatest(pred.cast("double"), F.lit(0.0)).alias("y_pred"))

    test_rows = test
    out = rows("linear", linear.predict(test))
    for name, model in (("random_forest", forest), ("boosted_trees", boosted)):
        test_rows = model.transform(test.select("datetime", CITY_LABEL, *feats))
        out = out.unionByName(rows(name, F.col("prediction")))
    out = job.ws.write(out, "city_predictions")
    job.ws.write(E.regression_metrics(out, truth="y_true", guess="y_pred"), "city_metrics")
    return out


def scene_errors(predictions: DataFrame, classes: DataFrame) -> DataFrame:
    """Error of each model's predictions by weather and rush scene, and whether it is the best model over all hours.

    ``predictions``: model, datetime, y_true, y_pred; ``classes``: datetime, scene.  Ties go to the first name.
    """
    errors = predictions.join(classes.select("datetime", "scene"), "datetime").withColumn("e", F.col("y_pred") - F.col("y_true"))
    by_scene = errors.groupBy("model", "scene").agg(F.count("*").alias("hours"), F.avg(F.abs("e")).alias("mae"), F.avg(F.col("e") ** 2).alias("square"))
    overall = errors.groupBy("model").agg(F.avg(F.col("e") ** 2).alias("all_square"))
    best = overall.agg(F.min(F.struct("all_square", "model")).alias("b")).select(F.col("b.model").alias("best_model"))
    return by_scene.join(best).select("model", "scene", "hours", "mae", F.sqrt("square").alias("rmse"), (F.col("model") == F.col("best_model")).alias("best"))


def city_scene_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the city forecasts can be trusted in rush hour and off-peak, with and without rain."""
    return scene_errors(city_forecast(spark, data_dir), CityJob(spark, data_dir).classes)


NETWORK_LAYERS = (96, 48, 1)


def network_rows(job: CityJob) -> tuple[DataFrame, list[str]]:
    """The city table with its split, features replaced by their z-scores over training hours, and the features."""
    from tripflow.operators import forecast as M
    d, feats = M.time_split(job.dataset, (0.8,)), city_features(job.dataset)
    return M.standardize_columns(d, M.train_stats(d, feats, F.col("split") == "train")), feats


def network_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the dense network (96, 48, 1) trained on the first 80% of hours, a row per layer and unit.

    The last 15% of those hours decide when training stops.  The losses of each round are written beside the weights.
    """
    from tripflow.operators import forecast as M
    from tripflow.operators import network as N
    job = CityJob(spark, data_dir)
    if not job.ws.done("network_weights"):
        rows, feats = network_rows(job)
        train = rows.filter(F.col("split") == "train")
        part = M.split_label(M.split_cutoffs(train, (0.85,)), names=("fit", "validation"))
        layers, losses = N.fit_network(train.withColumn("held_out", part == "validation"), feats, CITY_LABEL, "held_out",
                                       "datetime", NETWORK_LAYERS)
        job.ws.write(spark.createDataFrame(losses, "round int, train_loss double, validation_loss double"), "network_losses")
        return job.ws.write(N.weights_table(spark, layers), "network_weights")
    return spark.read.parquet(job.ws.path("network_weights"))


def score_network(spark: SparkSession, data_dir: str, weights: DataFrame | None = None) -> DataFrame:
    """Next-hour rentals of every hour by the dense network whose weights table is given, else a newly trained one.

    Forecasts are floored at 0.
    """
    from tripflow.operators import network as N
    rows, feats = network_rows(CityJob(spark, data_dir))
    layers = N.read_layers(weights if weights is not None else network_weights(spark, data_dir))
    return N.predict(rows, feats, layers, "datetime", CITY_LABEL).select(
        "datetime", F.col(CITY_LABEL).cast("double").alias("y_true"), F.greatest("prediction", F.lit(0.0)).alias("y_pred"))
