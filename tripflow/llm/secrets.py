"""Credentials in text: known forms, and strings that a battery of tests can't tell from random ones.

For each long string the alphabet it was written in is inferred.  Three tests ask whether its symbols are uniform,
switch between halves of the alphabet as chance would, and don't follow from the symbol before.  A string is
dismissed as ordinary when the tests reject chance; the Benjamini-Hochberg rule, applied to each length class over the
whole corpus, bounds the share of real keys among those dismissed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import chunks, kept, keyed_texts, table

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{16,}")
NAMES = ("password", "passwd", "secret", "token", "apikey", "api_key")
KINDS = ("assign", "access", "hex", "random")

#: Strings that are tested: of 20 characters or more, with letters and digits.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[0-9+/_-]*[A-Za-z])[A-Za-z0-9+/_-]{20,}={0,2}")
ALPHABETS = ("0123456789abcdef", "0123456789ABCDEF", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "0123456789abcdefghijklmnopqrstuvwxyz", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
             "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_")
#: Share of real keys among dismissed strings, at most.
FALSE_DISMISSALS = 0.01
#: Steps of log10(p) in which p-values are counted.
STEPS, LEAST_LOG = 20, -16


def normal_tail(z: float) -> float:
    return math.erfc(z / math.sqrt(2)) / 2


def chance(text: str) -> float:
    """A p-value for the text being random symbols of the smallest alphabet that has them all; 0 if none has."""
    text = text.rstrip("=")
    alphabet = next((a for a in ALPHABETS if not set(text) - set(a)), None)
    if alphabet is None:
        return 0.0
    n, size = len(text), len(alphabet)
    at = np.array([alphabet.index(c) for c in text])
    counts = np.bincount(at, minlength=size)
    chi = float(((counts - n / size) ** 2).sum() * size / n)
    uniform = normal_tail(((chi / (size - 1)) ** (1 / 3) - 1 + 2 / (9 * (size - 1))) / math.sqrt(2 / (9 * (size - 1))))
    high = at >= size // 2
    a, b = int(high.sum()), int((~high).sum())
    if not a or not b:
        return min(1.0, 3 * min(uniform, 2.0 ** (1 - n)))
    mean = 2 * a * b / n + 1
    runs = 2 * normal_tail(abs(1 + int((high[1:] != high[:-1]).sum()) - mean) / math.sqrt(max(1e-9, (mean - 1) * (mean - 2) / (n - 1))))
    centred = at - at.mean()
    serial = 2 * normal_tail(abs(float(centred[1:] @ centred[:-1]) / max(1e-9, float(centred @ centred)) + 1 / n) * math.sqrt(n))
    return min(1.0, 3 * min(uniform, runs, serial))


def known_forms(text: str) -> list[tuple[int, int, int]]:
    """Start, kind and end of each credential of a known form."""
    found = [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 18]
    lower = text.lower()
    if any(name in lower for name in NAMES):
        found += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end(2) - m.start(2) >= 12]
    return sorted(found)


def length_class(n: int) -> int:
    return n.bit_length()


def log_step(p: float) -> int:
    return math.ceil(STEPS * max(LEAST_LOG, math.log10(max(p, 1e-300))))


def spans_of(found: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in found)


def dismissal_steps(tested: DataFrame) -> dict[int, int]:
    """For each length class, the largest step of log10(p) that the Benjamini-Hochberg rule rejects."""
    counts: dict[int, dict[int, int]] = {}
    for size, step, n in tested.groupBy("size", "step").count().collect():  # as many rows as classes x steps
        counts.setdefault(size, {})[step] = n
    cuts = {}
    for size, by_step in counts.items():
        total, below = sum(by_step.values()), 0
        for step, n in sorted(by_step.items()):
            below += n
            if 10 ** (step / STEPS) <= FALSE_DISMISSALS * below / total:
                cuts[size] = step
    return cuts


def find_secrets(docs: DataFrame) -> DataFrame:
    """Credentials in every whole text.

    Gives a row per input row: doc_id; n_assign, n_access and n_hex, the credentials of each known form; base_sha256,
    a digest of their spans; and spans, which also has random strings outside them.  A span is kind:start:end in code
    points, the end exclusive, ordered by start and kind.  A null or empty text has none.  Repeated rows
    are searched each by itself, an empty table gives an empty one, and other columns are ignored.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            rows = []
            for key, text in zip(keys, texts, strict=True):
                base = known_forms(text)
                free = [m for m in CANDIDATE.finditer(text) if not any(a < m.end() and m.start() < b for a, _, b in base)]
                tested = [{"start": m.start(), "end": m.end(), "size": length_class(m.end() - m.start()), "step": log_step(chance(m[0]))} for m in free]
                kinds = [k for _, k, _ in base]
                rows.append((key, *(kinds.count(k) for k in range(3)), spans_of(base), tested))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], ["doc_id", "n_assign", "n_access", "n_hex", "base", "tested"])

    part = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("size", pa.int32()), ("step", pa.int32())])
    types = [pa.int64()] * 4 + [pa.string(), pa.list_(part)]
    found = kept(keyed_texts(docs).mapInArrow(scan, "doc_id long, n_assign long, n_access long, n_hex long, base string, tested array<struct<start:long,end:long,size:int,step:int>>"))
    cuts = dismissal_steps(found.select(F.explode("tested").alias("t")).select("t.size", "t.step"))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            base, spans = batch.column(4).to_pylist(), []
            for own, tested in zip(base, batch.column(5).to_pylist(), strict=True):
                known = [(int(a), KINDS.index(k), int(b)) for k, a, b in (s.split(":") for s in own.split(",") if s)]
                random = [(t["start"], 3, t["end"]) for t in tested if t["step"] > cuts.get(t["size"], LEAST_LOG * STEPS - 1)]
                spans.append(spans_of(sorted(known + random)))
            yield pa.record_batch([*batch.columns[:4], pa.array([sha256(s.encode()).hexdigest() for s in base], pa.string()), pa.array(spans, pa.string())], ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return found.mapInArrow(finish, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credentials in every document."""
    return find_secrets(table(spark, data_dir, "documents"))
