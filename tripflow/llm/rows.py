"""Helpers shared by the text operators: reading tables, tokens, cutting lineage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.session import scratch_root

#: Characters of text that a task holds as Python objects at a time.
CHUNK_CHARS = 4_000_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def keyed_texts(docs: DataFrame, *more: str) -> DataFrame:
    """The key and text of each document, a null text read as empty; other columns of the input don't matter."""
    return docs.select(docs["doc_id"].cast("long").alias("doc_id"), F.coalesce(docs["text"], F.lit("")).alias("text"), *more)


def kept(df: DataFrame) -> DataFrame:
    """The rows written to the checkpoint folder that all executors share, so that a lost executor costs no recomputation."""
    scratch_root(df.sparkSession)
    return df.checkpoint()


def split_words(text: str) -> list[bytes]:
    """Runs of anything but ASCII white space, with A-Z in lower case; other letters keep their case."""
    return text.encode("utf-8", "surrogatepass").lower().split()


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_CHARS) -> Iterator[tuple[list, list[str]]]:
    """Keys and texts of the first two columns, in pieces of whole rows with about so many characters."""
    for batch in batches:
        keys, texts, size, start = batch.column(0).to_pylist(), batch.column(1), 0, 0
        lengths = np.diff(np.frombuffer(texts.buffers()[1], np.int32)[texts.offset: texts.offset + len(texts) + 1]) if len(texts) else []
        for i, n in enumerate(lengths):
            size += int(n)
            if size >= limit or i == len(lengths) - 1:
                yield keys[start: i + 1], texts.slice(start, i + 1 - start).to_pylist()
                size, start = 0, i + 1
