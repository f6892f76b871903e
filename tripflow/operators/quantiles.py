"""Exact quantiles of many columns by distributed selection.

A double's bits, as an unsigned number with the sign handled, sort like the values themselves.  Each round counts the next
eight bits of the values that still agree with a wanted one, and keeps the range that holds its rank: after eight rounds
the value is known.  Tasks and driver hold 256 counts for each wanted rank, however many values there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOP = np.uint64(1 << 63)


def ordered_bits(values: np.ndarray) -> np.ndarray:
    bits = (values + 0.0).view(np.uint64)  # adding 0 makes one value of both zeros
    return np.where(bits >= TOP, ~bits, bits | TOP)


def from_ordered_bits(bits: int) -> float:
    return float(np.array(bits ^ (1 << 63) if bits >> 63 else bits ^ (1 << 64) - 1, np.uint64).view(np.float64))


def values_at(df: DataFrame, ranks: dict[str, set[int]]) -> dict[tuple[str, int], float]:
    """For each column the values at some ranks (from 0) of its non-null values in ascending order; NaN comes last."""
    numbers = df.select(*[F.col(c).cast("double").alias(c) for c in ranks])
    wanted = {(c, r): (0, r) for c, own in ranks.items() for r in own}  # the bits known so far, and the rank among values with them
    for shift in range(56, -1, -8):
        known = {c: np.unique(np.array([wanted[c, r][0] for r in own], np.uint64)) for c, own in ranks.items() if own}

        def count(batches: Iterator[pa.RecordBatch], known=known, shift=shift) -> Iterator[pa.RecordBatch]:
            counts = {(c, int(p)): np.zeros(256, np.int64) for c, prefixes in known.items() for p in prefixes}
            for batch in batches:
                for c, prefixes in known.items():
                    bits = ordered_bits(batch.column(c).drop_null().to_numpy(zero_copy_only=False)) >> np.uint64(shift)
                    for p in prefixes:
                        own = bits[bits >> np.uint64(8) == p] if shift < 56 else bits
                        counts[c, int(p)] += np.bincount((own & np.uint64(255)).astype(np.int64), minlength=256)
            rows = [(c, str(p), digit, int(n)) for (c, p), own in counts.items() for digit, n in enumerate(own) if n]
            yield pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.string(), pa.int32(), pa.int64()))], ["name", "prefix", "digit", "n"])

        total: dict[tuple[str, int], np.ndarray] = {}
        for r in numbers.mapInArrow(count, "name string, prefix string, digit int, n long").groupBy("name", "prefix", "digit").agg(F.sum("n").alias("n")).collect():
            total.setdefault((r.name, int(r.prefix)), np.zeros(256, np.int64))[r.digit] = r.n
        for (c, rank), (prefix, left) in wanted.items():
            upto = np.cumsum(total[c, prefix])
            digit = int(np.searchsorted(upto, left, "right"))
            wanted[c, rank] = prefix << 8 | digit, left - (int(upto[digit - 1]) if digit else 0)
    return {key: from_ordered_bits(bits) for key, (bits, _) in wanted.items()}


def exact_quantiles(df: DataFrame, counts: dict[str, int], shares: tuple[float, ...]) -> dict[str, list[float | None]]:
    """Linearly interpolated quantiles of each column, given its number of non-null values; None for a column without any."""
    places = {c: [(n - 1) * q for q in shares] for c, n in counts.items() if n}
    found = values_at(df, {c: {f(x) for x in own for f in (math.floor, math.ceil)} for c, own in places.items()}) if places else {}

    def between(c: str, x: float) -> float:
        low, high = found[c, math.floor(x)], found[c, math.ceil(x)]
        return low if low == high else (math.ceil(x) - x) * low + (x - math.floor(x)) * high

    return {c: [between(c, x) for x in places[c]] if c in places else [None] * len(shares) for c in counts}
