"""SimHash fingerprints, and all pairs of them within a few bits, by vantage-point trees.

A tree node holds a fingerprint and a radius.  By the triangle inequality, two fingerprints at most r bits apart have
distances to it that differ by at most r, so they meet in the near or in the far branch if the branches share r rings
at the border.  The upper tree, built from a sample, deals all fingerprints to shards; each shard grows its own tree.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tripflow.llm.components import components
from tripflow.llm.rows import chunks, kept, keyed_texts, split_words, table

#: Fingerprints from which the upper tree is grown, about.
TREE_SAMPLE = 100_000
#: Fingerprints that a shard is meant to hold, and below which all pairs of a branch are compared.
SHARD_ROWS, LEAF_ROWS = 20_000, 600
#: Candidates tried as a node's vantage point.
VANTAGES = 6
BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(np.int64)


def fingerprint(words: list[bytes], shingle: int) -> int:
    """The bits set in more than half of the shingles' hashes; 0 without words."""
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle)), strict=False) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), repeat(42)), np.uint64)
    octets = hashes.astype(">u8").view(np.uint8).reshape(-1, 8)
    counts = np.stack([np.bincount(octets[:, i], minlength=256) @ BYTE_BITS for i in range(8)])
    return int.from_bytes(np.packbits(counts.ravel() * 2 > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int) -> DataFrame:
    """doc_id and the fingerprint of its whole text, as a signed whole number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            bits = np.fromiter((fingerprint(split_words(t), shingle) for t in texts), np.uint64, len(texts))
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(bits.view(np.int64))], ["doc_id", "bits"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, bits long")


def best_split(points: np.ndarray, radius: int) -> tuple[np.uint64, int] | None:
    """The vantage point and ring that divide points best, or None where branches would hardly be smaller."""
    best, chosen = 0.9 * len(points) ** 2, None
    for v in points[np.linspace(0, len(points) - 1, VANTAGES).astype(int)]:
        upto = np.cumsum(np.bincount(np.bitwise_count(points ^ v), minlength=65))
        near, far = upto.astype(float), len(points) - np.concatenate([np.zeros(radius), upto[:-radius]]) if radius else len(points) - upto
        cost = near ** 2 + far ** 2
        if cost.min() < best:
            best, chosen = cost.min(), (v, int(cost.argmin()))
    return chosen


def grow(points: np.ndarray, radius: int, leaf: float) -> tuple | None:
    """A tree of (vantage point, ring, near branch, far branch); None is a leaf."""
    if len(points) <= leaf or not (split := best_split(points, radius)):
        return None
    d = np.bitwise_count(points ^ split[0]).astype(int)
    return *split, grow(points[d <= split[1]], radius, leaf), grow(points[d > split[1] - radius], radius, leaf)


def descend(tree: tuple | None, points: np.ndarray, rows: np.ndarray, radius: int, name: int = 1) -> Iterator[tuple[int, np.ndarray]]:
    """The leaves that points fall in; those in the rings at a border go down both branches."""
    if not len(rows):
        return
    if tree is None:
        yield name, rows
        return
    v, ring, near, far = tree
    d = np.bitwise_count(points[rows] ^ v).astype(int)
    yield from descend(near, points, rows[d <= ring], radius, 2 * name)
    yield from descend(far, points, rows[d > ring - radius], radius, 2 * name + 1)


def block_links(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Compare all pairs; link each point to the least one of its component here."""
    near = np.bitwise_count(points[:, None] ^ points) <= radius
    rows = np.flatnonzero(near.sum(1) > 1)
    if len(rows):
        near, label = near[np.ix_(rows, rows)], np.arange(len(rows))
        while True:
            least = np.where(near, label, len(rows)).min(1)
            least = least[least]
            if (least == label).all():
                break
            label = least
        yield np.stack([points[rows], points[rows[label]]], 1)[label != np.arange(len(rows))]


def near_links(points: np.ndarray, radius: int) -> Iterator[np.ndarray]:
    """Links that join all distinct points within the radius of each other, directly or through others."""
    if len(points) <= LEAF_ROWS:
        yield from block_links(points, radius)
    elif split := best_split(points, radius):
        d = np.bitwise_count(points ^ split[0]).astype(int)
        yield from near_links(points[d <= split[1]], radius)
        yield from near_links(points[d > split[1] - radius], radius)
    else:
        parts = np.array_split(points, 2 * len(points) // LEAF_ROWS + 1)
        for i, x in enumerate(parts):
            for y in parts[i + 1:]:
                yield from block_links(np.concatenate([x, y]), radius)


def link_fingerprints(bits: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints (column bits) that leave the components of all pairs within the radius."""
    n = bits.count()
    sample = bits.where(F.pmod(F.xxhash64("bits"), F.lit(1 << 40)) < int(min(1.0, TREE_SAMPLE / max(n, 1)) * (1 << 40)))
    points = np.sort(np.array([r[0] for r in sample.collect()], np.int64)).view(np.uint64)
    points = np.random.default_rng(7).permutation(points)
    tree = grow(points, radius, max(8, SHARD_ROWS * len(points) / max(n, 1)))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for name, rows in descend(tree, own, np.arange(len(own)), radius):
                yield pa.record_batch([pa.array([str(name)] * len(rows)), pa.array(own[rows].view(np.int64))], ["shard", "bits"])

    def search(shard: pa.Table) -> pa.Table:
        own = shard["bits"].to_numpy().view(np.uint64)
        found = [np.empty((0, 2), np.uint64), *near_links(np.random.default_rng(7).permutation(np.sort(own)), radius)]
        links = np.unique(np.concatenate(found).view(np.int64), axis=0)
        return pa.table({"a": links[:, 0], "b": links[:, 1]})

    return bits.mapInArrow(deal, "shard string, bits long").groupBy("shard").applyInArrow(search, "a long, b long")


def near_copies(docs: DataFrame, shingle: int = 3, max_bits: int = 2) -> DataFrame:
    """Documents joined by chains of fingerprints at most ``max_bits`` bits apart.

    Gives a row per input row: doc_id, fingerprint (16 hexadecimal digits) and component_id, the smallest doc_id of
    the component.  Shingles count as often as they occur.  A text of fewer words is one shingle; null, empty and
    blank texts have fingerprint 0, which links like any other.  A null doc_id never names a component unless all
    its members lack one.  An empty table gives an empty one; other columns are ignored.
    """
    rows = kept(fingerprints(docs, shingle))
    firsts = kept(rows.groupBy("bits").agg(F.min("doc_id").alias("first_id")))
    roots = components(link_fingerprints(firsts.select("bits"), max_bits))
    named = firsts.join(roots.withColumnRenamed("node", "bits"), "bits", "left").withColumn("root", F.coalesce("root", "bits"))
    least = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return rows.join(named.join(least, "root").select("bits", "component_id"), "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def document_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and near-duplicate component."""
    return near_copies(table(spark, data_dir, "documents"))
