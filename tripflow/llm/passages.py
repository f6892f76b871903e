"""Passages that documents share, also with some words changed, by chaining seeds.

A seed is a window of words, one of which doesn't count, and its own hash decides whether it is used, so that a changed
word costs only the seeds that hold it.  Documents that share several are compared: their common seeds are chained in
the order of both texts, at a cost for gaps, with a Fenwick tree, and the words along each chain are aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from tripflow.llm.rows import chunks, kept, keyed_texts, split_words, table
from tripflow.llm.spans import alike_spans

#: Words of a seed that count (1) and that may differ (0): some window fits between changes of every fifth word.
MASK = "1111011"
SEED_WORDS = len(MASK)
#: Of so many seeds one is used to find documents to compare.
SAMPLING = 2
#: Seeds that two documents must share to be compared.
SHARED_SEEDS = 2
#: Documents with one seed of which all pairs are listed; seeds of more are joined to keys.
LISTED = 8
#: Words of a passage, and the least share of them that are equal.
MIN_WORDS, MIN_SHARE = 50, 0.8
#: Words between the starts of two common seeds that make a key, and how many such keys start at a seed.
REACH, PARTNERS = (14, MIN_WORDS - SEED_WORDS), 3
#: Cost of a word between two chained seeds, and words after which a chain ends.
GAP_COST, MAX_GAP = 0.01, 40
#: What a changed word costs a passage, in equal words.
MISMATCH = 3
#: Fall of the score after which a passage isn't followed further: all words that a shortest one may have changed.
MAX_FALL = MISMATCH * round(MIN_WORDS * (1 - MIN_SHARE))
#: Of seeds on one diagonal, one in so many words is chained.
CHAIN_STEP = 8
#: Ranges of seeds that are grouped apart, at least, and seeds that one is meant to hold.
RANGES, RANGE_SEEDS = 512, 200_000
#: The part of a seed that is compared.
SEED_BITS = np.uint64(0xFFFFFFFFFFFF0000)
#: Most keys that are sent to all tasks.
BROADCAST_KEYS = 1_000_000


def seeds_of(words: np.ndarray) -> np.ndarray:
    """The hash of the seed at each position of a text, from its word hashes."""
    n = max(0, len(words) - SEED_WORDS + 1)
    seeds = np.zeros(n, np.uint64)
    for i, bit in enumerate(MASK):
        if bit == "1":
            seeds = (seeds ^ words[i: i + n]) * np.uint64(0x9E3779B97F4A7C15)
            seeds ^= seeds >> np.uint64(31)
    return seeds


def chained(x: np.ndarray, y: np.ndarray) -> list[list[int]]:
    """Chains of matches that rise in both texts; x must not fall.  The best chain comes first."""
    n, rank = len(x), np.unique(y, return_inverse=True)[1] + 1
    tree: list[tuple[float, int]] = [(-np.inf, -1)] * (int(rank.max()) + 1)
    score, before = [0.0] * n, [-1] * n
    xs, ys, ranks = x.tolist(), y.tolist(), rank.tolist()
    waiting = 0
    for i in range(n):
        while xs[waiting] < xs[i]:  # only matches further left may come before this one
            own = score[waiting] + GAP_COST * (xs[waiting] + ys[waiting]), waiting
            r = ranks[waiting]
            while r < len(tree):
                tree[r] = max(tree[r], own)
                r += r & -r
            waiting += 1
        best, r = (-np.inf, -1), ranks[i] - 1
        while r:
            best = max(best, tree[r])
            r -= r & -r
        gain = best[0] - GAP_COST * (xs[i] + ys[i])
        j = best[1]
        if gain > 0 and xs[i] - xs[j] <= MAX_GAP and ys[i] - ys[j] <= MAX_GAP:
            score[i], before[i] = 1 + gain, j
        else:
            score[i] = 1.0
    chains, used = [], [False] * n
    for i in sorted(range(n), key=lambda i: -score[i]):
        chain = []
        while i >= 0 and not used[i]:
            used[i] = True
            chain.append(i)
            i = before[i]
        if chain:
            chains.append(chain[::-1])
    return chains


def equal_run(same: np.ndarray) -> int:
    """How many leading values are true."""
    return len(same) if same.all() else int(same.argmin())


def reach(same: np.ndarray) -> int:
    """How many words on a passage may go, until its score has fallen too far."""
    gain = np.cumsum(np.where(same, 1, -MISMATCH))
    fallen = np.maximum.accumulate(np.maximum(gain, 0)) - gain > MAX_FALL
    return int(fallen.argmax()) if fallen.any() else len(same)


def aligned(a: np.ndarray, b: np.ndarray, x: list[int], y: list[int]) -> np.ndarray:
    """The words along a chain and around its ends: positions in a, without a gap, and in b, and whether they are equal."""
    parts: list[np.ndarray] = []

    def along(low: int, high: int, shift: int) -> None:
        if low < high:
            span = np.arange(low, high)
            parts.append(np.stack([span, span + shift, a[low:high] == b[low + shift:high + shift]]))

    def apart(low: int, high: int, at: int) -> None:
        parts.append(np.stack([np.arange(low, high), np.full(high - low, at), np.zeros(high - low, int)]))

    shift = y[0] - x[0]
    room = min(x[0], y[0])
    done = x[0] - reach((a[x[0] - room:x[0]] == b[y[0] - room:y[0]])[::-1])  # words of a before this are aligned or left out
    for i in range(1, len(x)):
        if y[i] - x[i] == shift:
            continue
        along(done, high := x[i - 1] + SEED_WORDS, shift)
        high = max(high, done)
        room = min(x[i] - high, y[i] - high - shift)
        if room < 0:  # the seeds overlap
            done = x[i] - room
            apart(high, done, high + shift)
        else:  # words of the shorter gap go to the side on which they are equal
            right = equal_run(a[high:high + room] == b[high + shift:high + shift + room])
            left = min(room - right, equal_run((a[x[i] - room:x[i]] == b[y[i] - room:y[i]])[::-1]))
            along(high, high + right, shift)
            done = x[i] - left
            apart(high + right, done, high + right + shift)
        shift = y[i] - x[i]
    last = max(done, x[-1] + SEED_WORDS)
    room = max(0, min(len(a) - last, len(b) - last - shift))
    along(done, min(last + reach(a[last:last + room] == b[last + shift:last + shift + room]), len(a), len(b) - shift), shift)
    return np.concatenate(parts, 1)


def numbered(seeds: np.ndarray) -> np.ndarray:
    """For sorted values, how many equal ones came before each."""
    return np.arange(len(seeds)) - np.searchsorted(seeds, seeds)


def shared_by(a: np.ndarray, b: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
    """Passages of two texts, given as word hashes: first and last word in both, and equal words.

    A seed that a text repeats is matched with the other's in order, so that repeats don't multiply.
    """
    sides = []
    for words in (a, b):
        seeds = seeds_of(words.astype(np.uint64))
        order = np.argsort(seeds, kind="stable")
        sides.append((seeds[order] + numbered(seeds[order]).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93), order))
    _, i, j = np.intersect1d(sides[0][0], sides[1][0], return_indices=True)
    x, y = sides[0][1][i], sides[1][1][j]
    order = np.argsort(x, kind="stable")
    x, y = x[order], y[order]
    turns = np.diff(y - x, prepend=-len(a) - 1, append=len(b) + 1) != 0
    used = turns[:-1] | turns[1:] | (np.diff(x // CHAIN_STEP, prepend=-1) != 0)
    x, y = x[used], y[used]
    found: list[tuple[int, int]] = []
    for chain in chained(x, y) if len(x) else []:
        if all(any(low <= at < high for low, high in found) for at in x[chain].tolist()):
            continue
        every = aligned(a, b, x[chain].tolist(), y[chain].tolist())
        for begin, end in alike_spans(every[2].astype(bool), MIN_WORDS, 1, MIN_SHARE, MISMATCH):
            first, last = int(every[0, begin]), int(every[0, end - 1]) + 1
            if not any(low <= first and last <= high for low, high in found):
                found.append((first, last))
                yield first, last, int(every[1, begin]), int(every[1, end - 1]) + 1, int(every[2, begin:end].sum())


def sizes(texts: DataFrame) -> DataFrame:
    """For each text a digest and its number of words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, own in chunks(batches):
            digests = [xxh3_128_digest(t.encode("utf-8", "surrogatepass")) for t in own]
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(digests, pa.binary()), pa.array([len(split_words(t)) for t in own], pa.int64())], ["doc_id", "digest", "n_words"])

    return texts.mapInArrow(run, "doc_id long, digest binary, n_words long")


def sketches(texts: DataFrame) -> DataFrame:
    """Two bytes for each word of the texts that are long enough for a passage."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, own in chunks(batches):
            words = [np.fromiter(map(xxh3_64_intdigest, split_words(t)), np.uint64) for t in own]
            rows = [(k, (w >> np.uint64(48)).astype(np.uint16).tobytes()) for k, w in zip(keys, words, strict=True) if len(w) >= MIN_WORDS]
            yield pa.record_batch([pa.array([k for k, _ in rows], pa.int64()), pa.array([w for _, w in rows], pa.binary())], ["doc_id", "words"])

    return texts.mapInArrow(run, "doc_id long, words binary")


def few(rows: DataFrame) -> DataFrame:
    """Rows of a key, to be broadcast if there are few enough, so that the other side of a join isn't shuffled."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_KEYS else rows


#: A seed of a document and the word it starts at; also a key made of two seeds.
SEED = np.dtype([("seed", np.uint64), ("at", np.uint32), ("doc_id", np.int64)])
LINK = "doc_id long, source_id long, n long, seed long, at long"
KEY = "seed long, at long, doc_id long"


def dealt_seeds(batches: Iterator[pa.RecordBatch], ranges: int) -> Iterator[pa.RecordBatch]:
    """The sampled seeds of doc_id and words, packed by range."""
    for batch in batches:
        rows = []
        for key, words in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
            seeds = seeds_of(np.frombuffer(words, np.uint16).astype(np.uint64))
            at = np.flatnonzero(seeds % np.uint64(SAMPLING) == 0)
            row = np.empty(len(at), SEED)
            row["seed"], row["at"], row["doc_id"] = seeds[at] & SEED_BITS, at, key
            rows.append(row)
        every = np.concatenate(rows) if rows else np.empty(0, SEED)
        every = every[np.argsort(every["seed"], kind="stable")]
        owners, first = np.unique((every["seed"] >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), return_index=True)
        if len(owners):
            yield pa.record_batch([pa.array(owners.astype(np.int64)), pa.array([as_bytes(x) for x in np.split(every, first[1:])], pa.binary())], ["part", "seeds"])


def as_bytes(rows: np.ndarray) -> bytes:
    """Sorted seeds as differences, all first bytes first: high bytes are then runs of zeros, which a shuffle compresses away."""
    rows = rows.copy()
    rows["seed"][1:] = np.diff(rows["seed"])
    return rows.view(np.uint8).reshape(-1, SEED.itemsize).T.tobytes()


def from_bytes(packed: bytes) -> np.ndarray:
    rows = np.frombuffer(packed, np.uint8).reshape(SEED.itemsize, -1).T.copy().view(SEED).ravel()
    rows["seed"] = np.cumsum(rows["seed"])
    return rows


def once(rows: np.ndarray) -> np.ndarray:
    """The first row of each seed and document, in their order."""
    rows = rows[np.lexsort((rows["at"], rows["doc_id"], rows["seed"]))]
    return rows[np.concatenate([[True], (rows["seed"][1:] != rows["seed"][:-1]) | (rows["doc_id"][1:] != rows["doc_id"][:-1])])] if len(rows) else rows


def runs(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each of the sorted seeds where the run of equal ones starts and ends."""
    return np.searchsorted(seeds, seeds), np.searchsorted(seeds, seeds, "right")


def all_pairs(first: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The later and the earlier position of all pairs within runs of up to LISTED."""
    at = np.arange(len(first))
    earlier = [np.flatnonzero((at + step < end) & (end - first <= LISTED)) for step in range(1, LISTED)]
    return np.concatenate([i + step for step, i in enumerate(earlier, 1)]), np.concatenate(earlier)


def linked(rows: np.ndarray) -> pa.Table:
    """All pairs of the up to LISTED documents with a seed, and as rows without a source the places of seeds that more have."""
    single = once(rows)
    first, end = runs(single["seed"])
    later, earlier = all_pairs(first, end)
    common = rows[np.isin(rows["seed"], single["seed"][end - first > LISTED])]
    n, rest = len(later), np.zeros(len(later), np.int64)
    return pa.table([np.concatenate([single["doc_id"][later], common["doc_id"]]),
                     pa.array(np.concatenate([single["doc_id"][earlier], common["doc_id"]]), mask=np.arange(n + len(common)) >= n),
                     np.concatenate([rest + 1, np.zeros(len(common), np.int64)]), np.concatenate([rest, common["seed"].view(np.int64)]),
                     np.concatenate([rest, common["at"].astype(np.int64)])], ["doc_id", "source_id", "n", "seed", "at"])


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the documents of all ranges of a partition."""
    packed = [x for batch in batches for x in batch.column(1).to_pylist()]
    if packed:
        yield from linked(np.concatenate([from_bytes(x) for x in packed])).to_batches(100_000)


def seed_rows(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """The columns seed, at and doc_id of a partition."""
    parts = [np.empty(0, SEED)]
    for batch in batches:
        parts.append(rows := np.empty(len(batch), SEED))
        rows["seed"], rows["at"], rows["doc_id"] = batch.column(0).to_numpy().view(np.uint64), batch.column(1).to_numpy(), batch.column(2).to_numpy()
    return np.concatenate(parts)


def two_seed_keys(rows: np.ndarray) -> np.ndarray:
    """Keys made of two common seeds of a text and their distance, which is more than a common line has and less than a passage.

    Each seed is joined with those PARTNERS in its reach that have the least hashes.  Two texts that share a passage choose
    the same ones, however many seeds only one of them has.
    """
    rows = rows[np.lexsort((rows["at"], rows["doc_id"]))]
    seed, at, doc, found = rows["seed"], rows["at"].astype(np.int64), rows["doc_id"], [np.empty(0, SEED)]
    steps = np.arange(1, REACH[1] + 1)
    for low in range(0, len(rows), 20_000):
        i = np.arange(low, min(low + 20_000, len(rows)))
        j = np.minimum(i[:, None] + steps, len(rows) - 1)
        far = at[j] - at[i, None]
        fits = (doc[j] == doc[i, None]) & (far >= REACH[0]) & (far <= REACH[1])
        best = np.argsort(np.where(fits, seed[j], np.uint64(2**64 - 1)), axis=1, kind="stable")[:, :PARTNERS]
        a, k = np.nonzero(np.take_along_axis(fits, best, 1))
        b = j[a, best[a, k]]
        a = i[a]
        found.append(keys := np.empty(len(a), SEED))
        mixed = (seed[a] * np.uint64(0x9E3779B97F4A7C15) ^ seed[b]) * np.uint64(0xD6E8FEB86659FD93) + (at[b] - at[a]).astype(np.uint64)
        keys["seed"], keys["at"], keys["doc_id"] = mixed ^ mixed >> np.uint64(32), at[a], doc[a]
    return once(np.concatenate(found))


def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The two-seed keys of all texts of a partition."""
    keys = two_seed_keys(seed_rows(batches))
    yield from pa.table([keys["seed"].view(np.int64), keys["at"].astype(np.int64), keys["doc_id"]], ["seed", "at", "doc_id"]).to_batches(100_000)


def relinked(batches: Iterator[pa.RecordBatch], before: int, firsts: int) -> Iterator[pa.RecordBatch]:
    """Links of the documents that are still apart with others that have the same key.

    Of up to LISTED documents all pairs are linked.  In larger groups each is linked with the first ones, but for those
    ``before``, and the link names the key and its place as long as others are left.
    """
    batches = list(batches)
    rows, apart = seed_rows(batches), np.concatenate([np.empty(0, bool), *(b.column(3).to_numpy(zero_copy_only=False) for b in batches)])
    order = np.lexsort((rows["doc_id"], rows["seed"]))
    rows, apart = rows[order], apart[order]
    first, end = runs(rows["seed"])
    doc = rows["doc_id"]

    def links(i: np.ndarray, j: np.ndarray, named: np.ndarray) -> pa.Table:
        return pa.table([doc[i], doc[j], np.full(len(i), SHARED_SEEDS), np.where(named, rows["seed"][i].view(np.int64), 0), np.where(named, rows["at"][i], 0).astype(np.int64)],
                        ["doc_id", "source_id", "n", "seed", "at"])

    if not before:
        later, earlier = all_pairs(first, end)
        yield from links(later, earlier, np.zeros(len(later), bool)).to_batches(100_000)
    many = np.flatnonzero(apart & (end - first > LISTED))
    for step in range(before, firsts):
        i = many[(first[many] + step < end[many]) & (first[many] + step != many)]
        if len(i):
            yield from links(i, first[i] + step, end[i] - first[i] > firsts).to_batches(100_000)


def compared(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Passages that the texts of each pair share."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, source, *sides in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                rows += [(key, a, b, source, c, d, n) for a, b, c, d, n in shared_by(*(np.frombuffer(s, np.uint16) for s in sides))]
            if rows:
                yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*rows, strict=True)], NAMES)

    paired = few(pairs.select("doc_id").union(pairs.select("source_id")).distinct())
    own = texts.select("doc_id", F.col("words").alias("own")).join(paired, "doc_id", "left_semi")
    both = pairs.join(own, "doc_id").join(own.toDF("source_id", "source"), "source_id").select("doc_id", "source_id", "own", "source")
    return both.mapInArrow(run, ", ".join(f"{n} long" for n in NAMES))


NAMES = ["doc_id", "first_word", "last_word", "source_id", "source_first", "source_last", "equal_words"]


def shared_passages(docs: DataFrame) -> DataFrame:
    """Passages of MIN_WORDS words or more that occur in two documents, up to a fifth of the words changed.

    Gives doc_id, first_word, last_word (exclusive), source_id, source_first, source_last and equal_words.  Where up
    to LISTED documents share a seed, all their pairs are compared.  Where more do, pairs of such seeds are looked at:
    again all pairs of up to LISTED documents are compared, and of more each with the first one.  Those that share no
    passage with it at that place are compared with further ones, until they share one or none is left, so that a
    passage in many documents joins them without listing every pair.  Equal texts are
    compared once: a copy has one row, for its whole text, with the smallest doc_id of its group as source.  Null, empty
    and short texts, and rows without a doc_id, have none; of rows that repeat a doc_id one counts.  An empty table
    gives an empty one; other columns are ignored.
    """
    texts = keyed_texts(docs).where("doc_id is not null")
    if texts.select("doc_id").distinct().count() < texts.count():
        texts = texts.groupBy("doc_id").agg(F.min("text").alias("text"))
    sized = kept(sizes(texts))
    groups = sized.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.count("*").alias("n")).where("n > 1")
    copies = kept(sized.join(groups, "digest").where("doc_id <> source_id").select("doc_id", "source_id", "n_words"))
    single = kept(sketches(texts.join(few(copies.select("doc_id")), "doc_id", "left_anti")))
    ranges = max(RANGES, (sized.agg(F.sum("n_words")).first()[0] or 0) // (SAMPLING * RANGE_SEEDS))
    links = kept(single.mapInArrow(lambda b: dealt_seeds(b, ranges), "part long, seeds binary").repartition("part").mapInArrow(unpacked, LINK)
                 .groupBy("doc_id", "source_id", "seed", "at").agg(F.sum("n").alias("n")))
    zero = F.lit(0).cast("long")
    found = copies.where(F.col("n_words") >= MIN_WORDS).select("doc_id", zero, "n_words", "source_id", zero, "n_words", "n_words").toDF(*NAMES)
    keys = kept(links.where("source_id is null").select("seed", "at", "doc_id").repartition("doc_id").mapInArrow(keyed, KEY))
    groups, before, firsts = keys.withColumn("apart", F.lit(True)), 0, 1
    links, done = links.where("source_id is not null"), None
    while True:
        named = kept(groups.repartition("seed").mapInArrow(lambda b, low=before, high=firsts: relinked(b, low, high), LINK))
        both = F.greatest("doc_id", "source_id").alias("doc_id"), F.least("doc_id", "source_id").alias("source_id")
        pairs = links.unionByName(named).groupBy(*both).agg(F.sum("n").alias("n")).where(F.col("n") >= SHARED_SEEDS).select("doc_id", "source_id")
        pairs = kept(pairs if done is None else pairs.join(done, ["doc_id", "source_id"], "left_anti"))
        found = found.union(passages := kept(compared(pairs, single)))
        crowds = named.where("seed <> 0")
        if crowds.isEmpty():
            return found
        done = pairs if done is None else done.union(pairs)
        new = passages.select("doc_id", "source_id", "first_word", "last_word").union(passages.select("source_id", "doc_id", "source_first", "source_last"))
        places = new if not before else places.union(new)
        joined = crowds.join(places, ["doc_id", "source_id"]).where("at between first_word and last_word").select("seed", "doc_id").distinct()
        left = kept(crowds.select("seed", "doc_id").distinct().join(joined, ["seed", "doc_id"], "left_anti").withColumn("is_left", F.lit(True)))
        groups = keys.join(left.select("seed").distinct(), "seed", "left_semi").join(left, ["seed", "doc_id"], "left").select("seed", "at", "doc_id", F.col("is_left").isNotNull().alias("apart"))
        links, before, firsts = links.limit(0), firsts, firsts * 8


def document_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages that documents share."""
    return shared_passages(table(spark, data_dir, "documents"))
