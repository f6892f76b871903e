"""Exact duplicates by an exchange of compressed fingerprints.

Each partition sorts the fingerprints of its texts and sends every owner of a fingerprint range the gaps between
them, Golomb-Rice coded.  The owner answers with a bitmap of the slots that hold a repeated fingerprint.  Only texts
that fall in such a slot are shuffled, and whole texts decide which are equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import kept, keyed_texts, table

#: Leading bits of the 64-bit text hash that are exchanged; a chance hit only costs a needless comparison of texts.
FINGERPRINT_BITS = 44
#: Bits of all bitmaps together, which is what every executor receives: 8 MB.
SLOT_BITS = 26
#: Fingerprints that a message takes at most, and that an owner is meant to hold.
MESSAGE_ROWS, OWNER_ROWS = 200_000, 1_000_000
MESSAGE = "owner long, n long, width int, quotients binary, remainders binary"


def rice_encode(values: np.ndarray, span: int) -> tuple[int, bytes, bytes]:
    """Sorted values below ``span`` as the width of the remainders, unary quotients and remainders of their gaps."""
    gaps = np.diff(values, prepend=values.dtype.type(0))
    width = max(0, int(math.log2(span / len(values))))
    ones = np.cumsum((gaps >> width) + 1).astype(np.int64) - 1
    unary = np.zeros(ones[-1] + 1, np.uint8)
    unary[ones] = 1
    rest = (gaps[:, None] >> np.arange(width)[::-1].astype(gaps.dtype)) & 1
    return width, np.packbits(unary).tobytes(), np.packbits(rest.astype(np.uint8)).tobytes()


def rice_decode(n: int, width: int, quotients: bytes, remainders: bytes) -> np.ndarray:
    ones = np.flatnonzero(np.unpackbits(np.frombuffer(quotients, np.uint8)))[:n]
    gaps = (np.diff(ones, prepend=-1) - 1) << width
    if width:
        bits = np.unpackbits(np.frombuffer(remainders, np.uint8), count=n * width).reshape(n, width)
        gaps += bits @ (1 << np.arange(width, dtype=np.int64)[::-1])
    return np.cumsum(gaps)


def announce(batches: Iterator[pa.RecordBatch], owner_bits: int) -> Iterator[pa.RecordBatch]:
    """The messages of one partition to the owners; the first column holds text hashes."""
    shift = np.uint64(64 - FINGERPRINT_BITS)
    span = 1 << (FINGERPRINT_BITS - owner_bits)
    for batch in batches:
        for start in range(0, len(batch), MESSAGE_ROWS):
            part = batch.column(0).slice(start, MESSAGE_ROWS).to_numpy(zero_copy_only=False)
            prints = np.sort(part.view(np.uint64) >> shift).astype(np.int64)
            owners, first = np.unique(prints // span, return_index=True)
            sent = [(int(o), len(x), *rice_encode(x % span, span)) for o, x in zip(owners, np.split(prints, first[1:]), strict=True)]
            yield pa.RecordBatch.from_pylist([dict(zip(("owner", "n", "width", "quotients", "remainders"), m, strict=True)) for m in sent],
                                             pa.schema([("owner", pa.int64()), ("n", pa.int64()), ("width", pa.int32()), ("quotients", pa.binary()), ("remainders", pa.binary())]))


def repeated_slots(messages: pa.Table, owner_bits: int) -> pa.Table:
    """One owner's answer: its slots as 64-bit words, with a bit for each slot that holds a repeated fingerprint."""
    columns = [messages[c].to_pylist() for c in ("n", "width", "quotients", "remainders")]
    prints = np.sort(np.concatenate([rice_decode(*m) for m in zip(*columns, strict=True)]))
    repeated = prints[1:][prints[1:] == prints[:-1]] >> (FINGERPRINT_BITS - SLOT_BITS)
    slots = np.zeros(1 << (SLOT_BITS - owner_bits), np.uint8)
    slots[repeated] = 1
    words = np.packbits(slots, bitorder="little").view(np.int64)
    return pa.table({"owner": messages["owner"][:1], "words": pa.array([words], pa.list_(pa.int64()))})


def exact_copies(docs: DataFrame) -> DataFrame:
    """Group documents of equal text; of each group the one with the largest doc_id stays.

    Gives a row per input row: doc_id, keep_id, group_size, kept, text_sha256.  A null text counts as empty, so
    null and empty texts are one group.  Rows that repeat a doc_id count each and share its fate; a null doc_id stays
    only if its whole group has none.  An empty table gives an empty one; other columns are ignored.
    """
    texts = keyed_texts(docs)
    digests = kept(texts.select("doc_id", F.xxhash64("text").alias("hash"), F.sha2("text", 256).alias("text_sha256")))
    owner_bits = min(SLOT_BITS - 6, max(6, math.ceil(math.log2(max(1, digests.count()) / OWNER_ROWS))))
    messages = digests.select("hash").mapInArrow(lambda b: announce(b, owner_bits), MESSAGE)
    answers = messages.groupBy("owner").applyInArrow(lambda t: repeated_slots(t, owner_bits), "owner long, words array<long>")

    slot = F.shiftrightunsigned("hash", 64 - SLOT_BITS)
    inside = (1 << (SLOT_BITS - owner_bits)) - 1
    marked = texts.withColumn("hash", F.xxhash64("text")).withColumns({
        "range": F.shiftrightunsigned("hash", 64 - owner_bits), "slot": slot.bitwiseAND(F.lit(inside))})
    hit = F.getbit(F.element_at("words", (F.shiftright("slot", 6) + 1).cast("int")), F.col("slot").bitwiseAND(F.lit(63)).cast("int")) == 1
    suspects = marked.join(F.broadcast(answers), (F.col("range") == F.col("owner")) & hit, "left_semi")
    groups = (suspects.groupBy("text").agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
              .where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return digests.join(groups, "text_sha256", "left").select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).alias("group_size"),
        keep_id.eqNullSafe(F.col("doc_id")).alias("kept"), "text_sha256")


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of its text that stays."""
    return exact_copies(table(spark, data_dir, "documents"))
