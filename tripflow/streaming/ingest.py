"""Restartable member-by-member cleaning of landed trip archives.

Landed trips arrive one archive member (``source_file``) at a time, in
ascending member order.  Each member is cleaned on its own and merged into
the cleaned table by ride: a ride already kept from an earlier member keeps
that row, so after every member the table equals a full clean of everything
landed so far.

State lives in one folder, and every attempt at a member writes its own
sub-folders, so nothing is ever overwritten or deleted:

``rides/member=<m>/attempt=<a>``   ride ids whose first row came from member ``m``
``clean/member=<m>/attempt=<a>``   the cleaned rows of those rides
``done/member=<m>/attempt=<a>``    written last; the attempt counts only once it exists

A stop at any point leaves an attempt either marked done with both tables
complete, or unmarked and never read; a member without a done attempt is
simply processed again under a new attempt.  Processing a member that is
already done changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.functions.geo import SERVICE_BOX, BoundingBox
from tripflow.operators.clean import clean_rides, first_rows
from tripflow.plans.workspace import path_exists

INGEST_COLUMNS = ["ride_id", "started_at", "ended_at", "duration_min", "start_grid_id", "end_grid_id",
                  "start_hour", "end_hour", "is_member", "is_casual", "is_electric", "is_classic", "source_file"]


def member_folder(name: str) -> str:
    """Partition-style folder name of a member (path separators and '=' are escaped)."""
    safe = "".join(c if c.isalnum() or c in "._-" else f"%{ord(c):02X}" for c in name)
    return f"member={safe}"


class TripIngest:
    """Clean landed members incrementally into ``state_dir``."""

    def __init__(self, spark: SparkSession, state_dir: str, box: BoundingBox | None = SERVICE_BOX,
                 grid_size: float = 0.01):
        self.spark = spark
        self.state = state_dir.rstrip("/")
        self.box = box
        self.grid_size = grid_size

    def _path(self, table: str, member: str | None = None, attempt: str | None = None) -> str:
        path = f"{self.state}/{table}"
        if member is not None:
            path += f"/{member_folder(member)}"
        if attempt is not None:
            path += f"/attempt={attempt}"
        return path

    def committed(self) -> dict[str, str]:
        """Done members and the attempt that committed each (the least, if a member was committed twice)."""
        root = self._path("done")
        if not path_exists(self.spark, root):
            return {}
        rows = self.spark.read.parquet(root).select("source_file", "attempt_id").collect()
        out: dict[str, str] = {}
        for member, attempt in rows:
            if member not in out or attempt < out[member]:
                out[member] = attempt
        return out

    def done_members(self) -> list[str]:
        """Members whose rows are committed, in ascending order."""
        return sorted(self.committed())

    def pending(self, landed: DataFrame) -> list[str]:
        """Landed members not yet done, ascending; a new member sorting before a done one is an error."""
        done = set(self.done_members())
        present = [r[0] for r in landed.select("source_file").distinct().collect()]
        todo = sorted(m for m in present if m not in done)
        if todo and done and todo[0] < max(done):
            raise ValueError(f"member {todo[0]} arrived after later member {max(done)} was processed")
        return todo

    def _tables(self, table: str) -> list[str]:
        return [self._path(table, m, a) for m, a in sorted(self.committed().items())]

    def process(self, landed: DataFrame, member: str) -> None:
        """Clean one member and commit it; a no-op when the member is already done."""
        if member in self.committed():
            return
        attempt = uuid.uuid4().hex
        firsts = first_rows(landed.filter(F.col("source_file") == member))
        earlier = self._tables("rides")
        if earlier:
            firsts = firsts.join(self.spark.read.parquet(*earlier).select("ride_id"), "ride_id", "left_anti")
        firsts.select("ride_id").write.parquet(self._path("rides", member, attempt))
        clean = clean_rides(firsts, self.box, "both", self.grid_size)
        clean.select(*INGEST_COLUMNS).write.parquet(self._path("clean", member, attempt))
        marker = self.spark.createDataFrame([(member, attempt)], "source_file string, attempt_id string")
        marker.coalesce(1).write.parquet(self._path("done", member, attempt))

    def run(self, landed: DataFrame, max_members: int | None = None) -> list[str]:
        """Process pending members in order, at most ``max_members`` of them; returns those processed."""
        todo = self.pending(landed)
        if max_members is not None:
            todo = todo[:max_members]
        for member in todo:
            self.process(landed, member)
        return todo

    def cleaned(self) -> DataFrame:
        """The cleaned table over every done member."""
        tables = self._tables("clean")
        if not tables:
            return self.spark.createDataFrame([], CLEAN_SCHEMA)
        return self.spark.read.parquet(*tables).select(*INGEST_COLUMNS)


CLEAN_SCHEMA = ("ride_id string, started_at timestamp_ntz, ended_at timestamp_ntz, duration_min double, "
                "start_grid_id string, end_grid_id string, start_hour timestamp_ntz, end_hour timestamp_ntz, "
                "is_member int, is_casual int, is_electric int, is_classic int, source_file string")


def incremental_trip_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    """Clean the landed trips member by member into a fresh (or given) state folder; the cleaned table."""
    from tripflow.session import new_run_dir
    from tripflow.sources.tables import read_trips
    ingest = TripIngest(spark, state_dir or new_run_dir(spark, "ingest"))
    ingest.run(read_trips(spark, data_dir))
    return ingest.cleaned()
