"""Nearest vectors by inner product: a vantage-point tree for each shard of the table, searched by blocks of queries.

Vectors x of a shard gain one more coordinate, sqrt(m^2 - |x|^2) with m their greatest length, and queries gain a 0.  The
distance of query and vector is then sqrt(|q|^2 + m^2 - 2 q.x): the nearest vector has the largest inner product, and the
triangle inequality holds.  A branch whose distances to its vantage point lie in a ring can be skipped if the query is too
far from that ring.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.llm.rows import table
from tripflow.llm.vectors import matrices
from tripflow.session import new_run_dir

#: Vectors that a tree holds, and those of a branch that are compared without further division.
SHARD_ROWS, LEAF_ROWS = 50_000, 1_000
#: Queries that are sent to all tasks at a time, about.
QUERY_ROWS = 16_000
#: Candidates tried as a node's vantage point.
VANTAGES = 4
FOUND = "query_id long, vec_id long, score double"


def grow(points: np.ndarray, rows: np.ndarray) -> tuple:
    """A tree over some rows: (rows,) is a leaf, else (vantage point, border, near ring, near branch, far ring, far branch)."""
    if len(rows) <= LEAF_ROWS:
        return (rows,)
    tried = [(v, np.linalg.norm(points[rows] - v, axis=1)) for v in points[rows[np.linspace(0, len(rows) - 1, VANTAGES).astype(int)]]]
    v, d = max(tried, key=lambda t: t[1].std())
    border = np.median(d)
    near = d <= border
    if near.all():  # at least half of the rows are equally far, none farther
        near = d < border
        if not near.any():
            return (rows,)
        border = d[near].max()
    return v, border, (d[near].min(), d[near].max()), grow(points, rows[near]), (d[~near].min(), d[~near].max()), grow(points, rows[~near])


class Search:
    """The best ``k`` rows of one shard for each query, found leaf by leaf."""

    def __init__(self, vectors: np.ndarray, queries: np.ndarray, k: int, relax: float, floor: np.ndarray):
        lengths = (vectors ** 2).sum(1)
        self.vectors, self.queries, self.relax, self.floor = vectors, queries, relax, floor
        self.reach = (queries ** 2).sum(1) + lengths.max()
        self.lifted = np.column_stack([queries, np.zeros(len(queries))])
        self.score, self.row = np.full((len(queries), k), -np.inf), np.full((len(queries), k), -1)
        tree = grow(np.column_stack([vectors, np.sqrt(lengths.max() - lengths)]), np.arange(len(vectors)))
        everyone = np.arange(len(queries))
        self.home = np.zeros(len(queries), int)
        self.enter(tree, everyone, 1)
        self.walk(tree, everyone, 1)

    def compare(self, leaf: np.ndarray, who: np.ndarray) -> None:
        """Keep the best of what the queries had and of all rows of a leaf; of equal scores, the smaller rows."""
        if not len(who):
            return
        k = self.score.shape[1]
        score = np.concatenate([self.score[who], self.queries[who] @ self.vectors[leaf].T], 1)
        least = np.partition(score, -k, axis=1)[:, -k]
        i, j = np.nonzero(score >= least[:, None])
        row, found = np.where(j < k, self.row[who[i], np.minimum(j, k - 1)], leaf[np.maximum(j - k, 0)]), score[i, j]
        order = np.lexsort((row, -found, i))
        best = order[np.arange(len(i)) - np.searchsorted(i, i) < k]
        self.score[who], self.row[who] = found[best].reshape(-1, k), row[best].reshape(-1, k)
        self.floor[who] = np.maximum(self.floor[who], least)

    def enter(self, tree: tuple, who: np.ndarray, name: int) -> None:
        """First compare each query with the leaf on its own side of all borders, which sets a good bound."""
        if len(tree) == 1:
            self.home[who] = name
            self.compare(tree[0], who)
        elif len(who):
            near = np.linalg.norm(self.lifted[who] - tree[0], axis=1) <= tree[1]
            self.enter(tree[3], who[near], 2 * name)
            self.enter(tree[5], who[~near], 2 * name + 1)

    def walk(self, tree: tuple, who: np.ndarray, name: int) -> None:
        """Then visit all leaves that may hold something better."""
        if len(tree) == 1:
            self.compare(tree[0], who[self.home[who] != name])
        elif len(who):
            d = np.linalg.norm(self.lifted[who] - tree[0], axis=1)
            for ring, branch, child in ((tree[2], tree[3], 2 * name), (tree[4], tree[5], 2 * name + 1)):
                with np.errstate(invalid="ignore"):
                    bound = np.sqrt(np.maximum(self.reach[who] - 2 * self.floor[who], 0))
                apart = np.maximum(ring[0] - d, d - ring[1])
                self.walk(branch, who[self.relax * apart <= bound * (1 + 1e-9) + 1e-9], child)


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int, relax: float, floor: np.ndarray) -> pa.RecordBatch:
    """The ``k`` best rows of a shard for each query, but for the query's own.

    Equal vectors are compared once, under their smallest key; of each, k + 1 keys at most can be among the best.
    ``floor`` holds each query's bound from earlier shards and is raised.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    _, first, group = np.unique(vectors.view(f"V{vectors.itemsize * vectors.shape[1]}").ravel(), return_index=True, return_inverse=True)
    rank = np.argsort(np.argsort(first))  # number the distinct vectors by their smallest key
    group, first = rank[group], np.sort(first)
    copies = np.argsort(group, kind="stable")
    starts = np.searchsorted(group[copies], np.arange(len(first) + 1))
    found = Search(vectors[first], queries, k + 1, relax, floor)
    who, slot = np.nonzero((found.row >= 0) & (found.score >= floor[:, None] - 1e-9 * (1 + np.abs(floor[:, None]))))
    which = found.row[who, slot]
    score = (queries[who] * vectors[first[which]]).sum(1)  # summed alike for equal vectors, wherever they lie
    times = np.minimum(np.diff(starts)[which], k + 1)
    nth = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
    who, score, key = np.repeat(who, times), np.repeat(score, times), ids[copies[np.repeat(starts[which], times) + nth]]
    other = key != query_ids[who]
    return pa.record_batch([pa.array(query_ids[who][other]), pa.array(key[other]), pa.array(score[other])], ["query_id", "vec_id", "score"])


def keyed_matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Keys and vectors of the rows that take part; a key and a direction are needed."""
    for batch in batches:
        batch = batch.filter(batch.column(0).is_valid())
        for rows, x in matrices(batch.column(1)):
            some = x.any(1)
            if some.any():
                yield batch.column(0).to_numpy(zero_copy_only=False)[rows[some]], x[some]


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """A task's vectors of equal length in pieces of about SHARD_ROWS."""
    waiting: dict[int, list] = {}
    for ids, x in keyed_matrices(batches):
        parts = waiting.setdefault(x.shape[1], [])
        parts.append((ids, x))
        if sum(len(i) for i, _ in parts) >= SHARD_ROWS:
            yield tuple(map(np.concatenate, zip(*waiting.pop(x.shape[1]))))
    for parts in waiting.values():
        yield tuple(map(np.concatenate, zip(*parts)))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, relax: float = 1.0) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding; other columns are ignored.  A row with the query's own vec_id is no candidate;
    equal scores are ranked by vec_id.  A branch is skipped when ``relax`` times its least possible distance exceeds
    that of the k-th row found: 1 gives the exact result, more is faster and may miss rows.

    Rows without vec_id, and vectors that are null, empty, all zero or hold a null or non-finite entry, take no part.  Vectors
    are compared with queries of the same length only.  A repeated row is a candidate each time; of several queries with one
    vec_id, one is used.  Without queries or candidates the result is empty.
    """
    spark = vectors.sparkSession
    asked = queries.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").where("vec_id is not null").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    folder = new_run_dir(spark, "nearest")
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    asked.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")).write.partitionBy("block").parquet(f"{folder}/queries")
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    spark.createDataFrame([], f"{FOUND}, rank int").write.parquet(f"{folder}/found/block=none")
    for block in range(blocks):
        part = spark.read.schema("vec_id long, embedding " + vectors.schema["embedding"].dataType.simpleString() + ", block int").parquet(f"{folder}/queries").where(F.col("block") == block)
        by_size: dict[int, list] = {}
        for ids, x in keyed_matrices(part.select("vec_id", "embedding").toArrow().to_batches()):
            by_size.setdefault(x.shape[1], []).append((ids, x))
        if not by_size:
            continue
        shared = spark.sparkContext.broadcast({size: tuple(map(np.concatenate, zip(*parts))) for size, parts in by_size.items()})

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            floors = {size: np.full(len(ids), -np.inf) for size, (ids, _) in shared.value.items()}
            for ids, x in shards(batches):
                if x.shape[1] in floors:
                    yield search_shard(ids, x, *shared.value[x.shape[1]], k, relax, floors[x.shape[1]])

        found = rows.mapInArrow(search, FOUND).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        found.write.parquet(f"{folder}/found/block={block}")
        shared.destroy()
    return spark.read.schema(f"{FOUND}, rank int").parquet(f"{folder}/found").select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth vector, among all."""
    vectors = table(spark, data_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
