"""What each text filter removes, and what it costs, in every order of the filters.

Each filter is stored as a table of the ids that fail it.  Semi and anti joins with these tables split the documents, filter
by filter, into those removed and those that survive.  What a filter removes after some others depends only on
which ones came before, so the figures of all orders are sums over the same parts.
"""

from __future__ import annotations

from itertools import combinations, permutations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.rows import kept, table
from tripflow.session import new_run_dir

WORDS = r"[\x20\x09-\x0D]+"


def text_filters(text: Column) -> dict[str, Column]:
    """Failure conditions that need one text only: few words, repetitive, many capitals, markup characters."""
    words = F.filter(F.split(text, WORDS), lambda w: w != "")
    return {
        "A": F.size(words) < 200,
        "B": 100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        "C": 100 * F.length(F.regexp_replace(text, "[^A-Z]+", "")) > 2 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failing_ids(docs: DataFrame) -> dict[str, DataFrame]:
    """A stored table of doc_id for each filter; E fails texts that a smaller doc_id has too."""
    checks = text_filters(F.col("text"))
    rows = kept(docs.select("doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), *[c.alias(name) for name, c in checks.items()]))
    first = rows.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
    folder = new_run_dir(docs.sparkSession, "failing")
    for name in checks:
        rows.where(name).select("doc_id").write.parquet(f"{folder}/{name}")
    rows.select("doc_id").join(first, "doc_id", "left_anti").write.parquet(f"{folder}/E")
    return {name: docs.sparkSession.read.parquet(f"{folder}/{name}") for name in (*checks, "E")}


def failure_counts(ids: DataFrame, failing: dict[str, DataFrame]) -> DataFrame:
    """Documents of each part by the set of filters that they fail, with the good and toxic ones among them."""
    ids = ids.withColumn("failed", F.lit(""))
    for name, relation in failing.items():
        removed = ids.join(relation, "doc_id", "left_semi").withColumn("failed", F.concat("failed", F.lit(name)))
        ids = kept(removed.unionAll(ids.join(relation, "doc_id", "left_anti")))  # else both joins would repeat all earlier ones
    return ids.groupBy("part", "failed").agg(F.count("*").alias("docs"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))


def order_figures(counts: DataFrame, names: str) -> DataFrame:
    """A row for each part, order of the filters and step."""
    spark = counts.sparkSession
    steps = [("".join(order), i + 1, f, "".join(sorted(order[:i]))) for order in permutations(names) for i, f in enumerate(order)]
    states = [(f, "".join(before)) for f in names for size in range(len(names)) for before in combinations([g for g in names if g != f], size)]
    state = F.explode(F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(b).alias("before")) for f, b in states])).alias("s")
    fails = F.col("failed").contains(F.col("filter"))
    removed_before = F.expr("translate(failed, before, '') <> failed")
    now, only = fails & ~removed_before, F.col("failed") == F.col("filter")
    sums = {"kept": (~fails & ~removed_before, "docs"), "removed": (now, "docs"), "redundant": (fails & removed_before, "docs"),
            "unique_fails": (only, "docs"), "good_lost": (now, "good"), "toxic_lost": (now, "toxic")}
    figures = counts.select("*", state).select("*", "s.*").groupBy("part", "filter", "before").agg(
        *[F.sum(F.when(where, F.col(what)).otherwise(0)).alias(name) for name, (where, what) in sums.items()])
    orders = spark.createDataFrame(steps, "filter_order string, step int, filter string, before string")
    return figures.join(F.broadcast(orders), ["filter", "before"]).select(
        "part", "filter_order", "step", *sums, F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))


def filter_audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Effects of five text filters in all 120 orders, for each source of documents.

    ``docs`` has doc_id, text and source; ``labels`` has doc_id, quality and toxic; other columns are ignored.  Filters, by
    what fails: A under 200 words, B fewer than half of the words distinct, C more than 2% of the characters A-Z, D any of
    #$%&*|, E a text that a smaller doc_id has too.  Gives part (the source; null reads as empty), filter_order, step (from
    1; its filter is that letter of the order) and counts of documents: kept after the step, removed by it, redundant
    (they fail it but were removed earlier), unique_fails (they fail no other filter), good_lost and toxic_lost (removed
    ones labelled quality 1 and toxic 1), shapley (removed by the same filter, summed over all orders).

    Null texts read as empty.  Rows without doc_id can't be listed in an id table and are left out.  Rows that share a doc_id
    count each, and all fail what one of them fails.  An empty table gives an empty one.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"), F.coalesce("source", F.lit("")).alias("part")).where("doc_id is not null")
    marks = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(*[
        F.coalesce(F.max((F.col(c) == 1).cast("int")), F.lit(0)).alias(name) for c, name in (("quality", "good"), ("toxic", "toxic"))])
    ids = kept(rows.select("doc_id", "part").join(marks, "doc_id", "left").fillna(0, ["good", "toxic"]))
    failing = failing_ids(rows.select("doc_id", "text"))
    return order_figures(kept(failure_counts(ids, failing)), "".join(failing))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_audit(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
