"""Prepare a text corpus for training: drop toxic, repeated and benchmark documents, then encode the rest.

Each stage takes what the one before kept and returns it without the documents that it rejects.  The last one returns
token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.benchmark_overlap import benchmark_overlaps
from tripflow.llm.bpe import encode_documents, load_spec
from tripflow.llm.exact_copies import exact_copies
from tripflow.llm.rows import table
from tripflow.llm.simhash import near_copies
from tripflow.llm.toxicity import toxicity_scorer
from tripflow.session import new_run_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return docs.where(toxicity_scorer(docs, table(spark, data_dir, "labels"))(F.col("text")) < 0.5)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of equal texts the document with the largest doc_id stays."""
    return without(docs, exact_copies(docs).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of texts with nearly the same fingerprint the document with the smallest doc_id stays."""
    return without(docs, near_copies(docs).where("doc_id <> component_id"))


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return without(docs, benchmark_overlaps(docs, table(spark, data_dir, "benchmark")))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return encode_documents(docs, load_spec())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_copies", drop_exact_copies),
    ("near_copies", drop_near_copies),
    ("benchmark_overlap", drop_benchmark_documents),
    ("encode", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the documents, each result written as Parquet and read again by the next."""
    docs, folder = table(spark, data_dir, "documents"), new_run_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
