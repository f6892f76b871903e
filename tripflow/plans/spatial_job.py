"""The spatial job: every active cell, each trip end counted on its own, with transit,
point-of-interest and dock features and past-only demand."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import SERVICE_BOX, BoundingBox
from tripflow.operators import clean as C
from tripflow.operators import features as X
from tripflow.operators import flows as FL
from tripflow.operators import spatial as S
from tripflow.plans.workspace import Inputs, Workspace
from tripflow.sources import feeds


class SpatialJob:
    def __init__(self, spark: SparkSession, data_dir: str, grid_size: float = 0.01, box: BoundingBox = SERVICE_BOX,
                 workspace: Workspace | None = None):
        self.spark = spark
        self.inputs = Inputs(spark, data_dir)
        self.grid_size = grid_size
        self.box = box
        self.ws = workspace or Workspace.for_inputs(spark, "spatial", data_dir, grid_size, box)

    @cached_property
    def trips(self) -> DataFrame:
        t = C.clean_trips(self.inputs.trips.select(*C.RIDE_COLUMNS, *C.COORDINATES), self.box, "each", grid_size=self.grid_size)
        return self.ws.write(t.select(*C.CLEAN_COLUMNS, "start_in_box", "end_in_box"), "clean_trips_each_end")

    @cached_property
    def flows(self) -> DataFrame:
        return self.ws.write(FL.cell_flows(self.trips), "cell_flows_each_end")

    @cached_property
    def cells(self) -> DataFrame:
        """Every cell with a counted trip end, with centres and activity."""
        return self.ws.write(FL.cell_activity(self.flows), "active_cells")

    @cached_property
    def panel(self) -> DataFrame:
        return self.ws.write(FL.flow_panel(self.flows, self.cells), "panel")

    @cached_property
    def stations(self) -> DataFrame:
        return S.normalize_stations(self.inputs.transit_stops, self.box)

    @cached_property
    def transit(self) -> DataFrame:
        return S.transit_cell_features(self.cells, self.stations)

    @cached_property
    def pois(self) -> DataFrame:
        return S.poi_counts(self.cells, feeds.parse_pois(self.inputs.poi_feed))

    @cached_property
    def docks(self) -> DataFrame:
        return S.dock_supply(feeds.parse_station_feed(self.inputs.dock_feed), self.cells, self.grid_size)

    @cached_property
    def dataset(self) -> DataFrame:
        feats = self.ws.write(self.transit.join(self.pois, "grid_id", "left").join(self.docks, "grid_id", "left"),
                              "cell_features")
        return self.ws.write(X.spatial_dataset(self.panel, feats.select("grid_id", *X.TRANSIT_FEATURES),
                                               feats.select("grid_id", *X.POI_FEATURES),
                                               feats.select("grid_id", *X.DOCK_FEATURES)), "model_dataset")


def cell_flows_each_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cell flows keeping each trip end that lies in the box, even when the other does not."""
    return SpatialJob(spark, data_dir).flows


def spatial_model_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model table over every active cell with transit, POI and dock features and past demand."""
    return SpatialJob(spark, data_dir).dataset


def parse_station_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest dock information joined with the latest status, one row per dock."""
    return feeds.parse_station_feed(Inputs(spark, data_dir).dock_feed)


def station_hourly_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bikes and empty docks observed at every dock in every hour, to hold dispatch risk against real stock."""
    return S.hourly_availability(spark.read.parquet(f"{data_dir}/dock_status_history.parquet"))


def parse_pois(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed points of interest from the map replies."""
    return feeds.parse_pois(Inputs(spark, data_dir).poi_feed)


def select_months(spark: SparkSession, data_dir: str, months: list[str] | None = None, last_n: int = 12) -> DataFrame:
    """Trip rows of the configured months, else of the latest twelve months present."""
    from tripflow.sources.archives import select_months as pick
    return pick(Inputs(spark, data_dir).trips, months, last_n)
