"""Benchmark passages in documents, found by spaced seeds.

A mask says which words of a window are hashed; the others may have been exchanged.  Hashes of the benchmark meet
those of the documents, and around each hit the two texts are compared word by word.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.rows import chunks, keyed_texts, table
from tripflow.llm.spans import alike_spans

#: Words of a window that count (1) and that may differ (0).
MASKS = ("111111", "1101100101", "1110010011", "10110011001")
#: Least equal words of an overlap, or all of a shorter passage's words, and their least share.
MIN_WORDS, MIN_SHARE = 10, 0.8
#: What a word that differs costs an overlap, in equal words.
MISMATCH = 2
#: Benchmark words that executors hold at a time; a larger benchmark is searched for in several blocks.
BLOCK_WORDS = 2_000_000
PUNCTUATION = bytes(b for b in range(0x21, 0x7F) if not chr(b).isalnum())
FILTER_BITS = 24


def word_hashes(text: str) -> list[int]:
    """A hash for each word, without case or ASCII punctuation."""
    return list(map(xxh3_64_intdigest, text.lower().encode("utf-8", "surrogatepass").translate(None, PUNCTUATION).split()))


def seed_hashes(words: np.ndarray, mask: str) -> np.ndarray:
    """For each position, the hash of those words after it that the mask counts."""
    n = max(0, len(words) - len(mask) + 1)
    seeds = np.zeros(n, np.uint64)
    for i, bit in enumerate(mask):
        if bit == "1":
            seeds = (seeds ^ words[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
            seeds ^= seeds >> np.uint64(29)
    return seeds


class Passages:
    """The seeds of benchmark passages, to look documents up in."""

    def __init__(self, items: list[tuple[int, list[int]]]) -> None:
        self.ids = [i for i, _ in items]
        self.start = np.array([0, *accumulate(len(w) for _, w in items)])
        self.words = np.array([x for _, w in items for x in w], np.uint64)
        self.seeds = []
        for mask in MASKS:
            seeds = seed_hashes(self.words, mask)
            at = np.arange(len(seeds))
            inside = at + len(mask) <= self.start[np.searchsorted(self.start, at, "right")]
            order = np.argsort(seeds[inside], kind="stable")
            found = seeds[inside][order]
            seen = np.zeros(1 << FILTER_BITS, bool)
            seen[found >> np.uint64(64 - FILTER_BITS)] = True
            self.seeds.append((mask, found, at[inside][order], seen))

    def overlaps(self, words: np.ndarray) -> Iterator[tuple[int, int, int, int]]:
        """Index of the passage, first and last position in the document, and equal words of each overlap."""
        found = [np.empty((0, 2), np.int64)]
        for mask, known, places, seen in self.seeds:
            seeds = seed_hashes(words, mask)
            at = np.flatnonzero(seen[seeds >> np.uint64(64 - FILTER_BITS)])
            first, last = (np.searchsorted(known, seeds[at], side) for side in ("left", "right"))
            n = last - first
            place = places[np.repeat(first - np.cumsum(n) + n, n) + np.arange(n.sum())]
            item = np.searchsorted(self.start, place, "right") - 1
            found.append(np.stack([item, np.repeat(at, n) - (place - self.start[item])], 1))
        for item, shift in np.unique(np.concatenate(found), axis=0).tolist():
            passage = self.words[self.start[item]: self.start[item + 1]]
            low, high = max(0, shift), min(len(words), shift + len(passage))
            same = words[low:high] == passage[low - shift: high - shift]
            for begin, end in alike_spans(same, 1, min(MIN_WORDS, len(passage)), MIN_SHARE, MISMATCH):
                yield item, low + begin, low + end, int(same[begin:end].sum())


def benchmark_overlaps(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Passages of ``benchmark`` (item_id, text) that documents contain, also with some words exchanged.

    Gives doc_id, item_id, first_word, last_word (exclusive, counted in words of the document) and equal_words, a row
    for each overlap.  Case, punctuation and spacing don't matter.  An overlap has MIN_WORDS equal words and a share of
    MIN_SHARE; a passage shorter than that must occur whole, and one shorter than the shortest mask, such as an
    empty or null text, is never found.  Repeated rows give repeated overlaps; empty tables and null texts give none.
    """
    items = benchmark.select("item_id", F.coalesce("text", F.lit("")).alias("text"))
    words = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    blocks = max(1, math.ceil(words / BLOCK_WORDS))
    context, found = docs.sparkSession.sparkContext, None
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        shared = context.broadcast([(r.item_id, word_hashes(r.text)) for r in rows])

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            passages = Passages(shared.value)
            for keys, texts in chunks(batches):
                hits = [(k, passages.ids[i], *at) for k, t in zip(keys, texts, strict=True) for i, *at in passages.overlaps(np.array(word_hashes(t), np.uint64))]
                if hits:
                    yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*hits, strict=True)], ["doc_id", "item_id", "first_word", "last_word", "equal_words"])

        part = keyed_texts(docs).mapInArrow(run, "doc_id long, item_id long, first_word long, last_word long, equal_words long")
        found = part if found is None else found.union(part)
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in the documents."""
    return benchmark_overlaps(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
