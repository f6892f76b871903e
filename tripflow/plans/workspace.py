"""Stage outputs of one job run.

Every run writes below a fresh folder of the shared scratch root, so a
stage table is never overwritten or deleted; reading it back cuts the
lineage, and a lost executor recomputes from the written table instead of
from the raw scan.

Within one Spark application, jobs over the same inputs and parameters share
their run folder: a stage that is already written (its ``_SUCCESS`` marker
exists) is read back instead of recomputed.  A job run again in the same application after a failure
therefore resumes from its last finished stage.  Setting
``spark.tripflow.reuseStages`` to ``false`` gives every job a fresh folder.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tripflow.session import new_run_dir
from tripflow.sources.tables import read_table

REUSE_CONF = "spark.tripflow.reuseStages"
_SHARED_ROOTS: dict[tuple, str] = {}


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def input_state(spark: SparkSession, folder: str) -> tuple[int, int, int]:
    """Number, total size and latest change of the files below ``folder``: newly landed data changes it."""
    root = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(root, True)
    count = size = latest = 0
    while files.hasNext():
        f = files.next()
        count, size, latest = count + 1, size + f.getLen(), max(latest, f.getModificationTime())
    return count, size, latest


class Workspace:
    def __init__(self, spark: SparkSession, job: str, root: str | None = None, reuse: bool = False):
        self.spark = spark
        self.job = job
        self._root = root
        self.reuse = reuse

    @classmethod
    def for_inputs(cls, spark: SparkSession, job: str, data_dir: str, *parameters) -> "Workspace":
        """The run folder shared by jobs of this application over the same files and parameters."""
        if spark.conf.get(REUSE_CONF, "true").lower() != "true":
            return cls(spark, job)
        slot = (spark.sparkContext.applicationId, job, data_dir, input_state(spark, data_dir), parameters)
        if slot not in _SHARED_ROOTS:
            _SHARED_ROOTS[slot] = new_run_dir(spark, job)
        return cls(spark, job, _SHARED_ROOTS[slot], reuse=True)

    @cached_property
    def root(self) -> str:
        return self._root or new_run_dir(self.spark, self.job)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def done(self, name: str) -> bool:
        """True when table ``name`` of this run is completely written."""
        return self.reuse and path_exists(self.spark, f"{self.path(name)}/_SUCCESS")

    def has(self, name: str) -> bool:
        return self.reuse and path_exists(self.spark, self.path(name))

    def marked(self, name: str) -> bool:
        """True when ``mark`` said that everything of ``name`` is saved."""
        return self.has(f"{name}.complete")

    def mark(self, name: str) -> None:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(f"{name}.complete"))
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()

    def write(self, df: DataFrame, name: str, partition_by: list[str] | None = None, fmt: str = "parquet") -> DataFrame:
        """Write ``df`` as table ``name`` of this run and return the table read back."""
        if not self.done(name):
            w = df.write.mode("overwrite" if self.reuse else "errorifexists").format(fmt)
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.save(self.path(name))
        return self.spark.read.format(fmt).load(self.path(name))


class Inputs:
    """Lazily read landed input tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        df = read_table(self.spark, self.data_dir, name)
        setattr(self, name, df)
        return df
