"""Landing of monthly trip archives and the month selection of a run.

Archives are zip files holding one or more CSV members.  A member cannot be
split, so the scan first lists ``(archive, member)`` pairs on the
executors, spreads the pairs over tasks, and then streams each member in
chunks with pandas; only the wanted columns, found by header name, leave the
task.  Every value lands as text, to be parsed by the cleaning rules.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tripflow.sources.tables import TRIP_RAW_SCHEMA

TRIP_COLUMNS = [f.name for f in TRIP_RAW_SCHEMA.fields if f.name != "source_file"]
CHUNK_ROWS = 200_000


def _opener():
    """A function opening a local or remote (HDFS, object store) path for reading bytes.

    Built inside each task so that the executors need nothing but pyarrow.
    """
    def open_path(path: str):
        if "://" in path and not path.startswith("file:"):
            from pyarrow import fs
            filesystem, inner = fs.FileSystem.from_uri(path)
            return filesystem.open_input_file(inner)
        return open(path.removeprefix("file:"), "rb")
    return open_path


def list_members(spark: SparkSession, archives: list[str]) -> DataFrame:
    """``(archive, member)`` for every CSV member (any case of ``.csv``) of each archive.

    An archive without a CSV member is an error, raised by the task that opens it.
    """
    schema = StructType([StructField("archive", StringType()), StructField("member", StringType())])

    opener = _opener()

    def members(batches):
        import zipfile
        import pandas as pd
        for b in batches:
            for path in b["archive"]:
                with opener(path) as fh, zipfile.ZipFile(fh) as z:
                    names = [n for n in z.namelist() if n.lower().endswith(".csv") and not n.endswith("/")]
                if not names:
                    raise ValueError(f"archive {path} holds no CSV member")
                yield pd.DataFrame({"archive": [path] * len(names), "member": names})

    paths = spark.createDataFrame([(a,) for a in archives], "archive string")
    return paths.repartition(max(1, len(archives))).mapInPandas(members, schema)


def scan_trip_archives(spark: SparkSession, archives: list[str], columns: list[str] | None = None) -> DataFrame:
    """Rows of every CSV member of the archives, wanted columns by header name, plus ``source_file``.

    A wanted column missing from a member's header lands as null.  Header
    names are matched exactly after trimming blanks.
    """
    wanted = list(columns or TRIP_COLUMNS)
    fields = [StructField(c, StringType()) for c in wanted] + [StructField("source_file", StringType())]
    schema = StructType(fields)
    pairs = list_members(spark, archives)

    opener = _opener()
    chunk_rows = CHUNK_ROWS

    def read(batches):
        import io
        import zipfile
        import pandas as pd
        for b in batches:
            for path, member in zip(b["archive"], b["member"]):
                with opener(path) as fh, zipfile.ZipFile(fh) as z, z.open(member) as raw:
                    text = io.TextIOWrapper(raw, encoding="utf-8", newline="")
                    for chunk in pd.read_csv(text, dtype=str, keep_default_na=False, na_values=[""],
                                             chunksize=chunk_rows):
                        chunk.columns = [c.strip() for c in chunk.columns]
                        out = pd.DataFrame({c: (chunk[c] if c in chunk.columns else None) for c in wanted},
                                           index=chunk.index)
                        out = out.astype(object).where(out.notna(), None)
                        out["source_file"] = member.rsplit("/", 1)[-1]
                        yield out

    pairs = pairs.persist()
    spread = pairs.repartition(max(1, pairs.count()))  # a task per member; a number given is kept as it is
    return spread.mapInPandas(read, schema)


def land_trips(df: DataFrame, path: str) -> DataFrame:
    """Write scanned trip rows as Parquet partitioned by month of the member name, typed as the raw schema."""
    typed = df.select(*[F.col(f.name).try_cast(f.dataType).alias(f.name) if f.name in df.columns
                        else F.lit(None).cast(f.dataType).alias(f.name) for f in TRIP_RAW_SCHEMA.fields])
    typed = typed.withColumn("month", F.substring("source_file", 1, 6))
    typed.write.mode("errorifexists").partitionBy("month").parquet(path)
    landed = StructType([*TRIP_RAW_SCHEMA.fields, StructField("month", StringType())])
    return df.sparkSession.read.schema(landed).parquet(path)


def select_months(trips: DataFrame, months: list[str] | None = None, last_n: int = 12) -> DataFrame:
    """Rows of the configured ``YYYYMM`` months, else of the ``last_n`` latest months present.

    The month is the first six characters of ``source_file``: a late row
    landed in a later month's member belongs to that later month.  Rows are
    kept as they are, repeats included.  A table landed by month has that column already, and only the files of
    the chosen months are read.
    """
    tagged = trips if "month" in trips.columns else trips.withColumn("month", F.substring("source_file", 1, 6))
    if not months:
        months = [r.month for r in tagged.select("month").distinct().orderBy(F.desc("month")).limit(last_n).collect()]
    return tagged.where(F.col("month").isin(*months))
