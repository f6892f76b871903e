"""Log probability of documents under a subword lattice fitted to word counts.

Every way to cut a word into pieces of a published vocabulary adds to its probability; a forward recursion in log
space sums them.  A word seen in training is one more piece, weighted by its count.  Within a document the
probability of a word also rises each time it occurs (a Polya urn), so the order of words doesn't matter and a
document's score is a sum over its distinct words.  The most frequent words are scored where the text is read; the
rest meet their counts in a join.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tripflow.llm.rows import chunks, kept, keyed_texts, split_words, table

#: Words whose counts every executor receives, at most.
HEAD_WORDS = 100_000
#: Draws from the general distribution that weigh as much as a document's own words so far.
URN = 1_500.0
#: Times that the pieces' weights are fitted to the training words, and the uses that each piece has beforehand.
FITTING_ROUNDS, UNUSED = 2, 0.01
#: Bytes of a word beyond which the lattice is walked by itself instead of with others of its length.
LONG_WORD = 48
#: The token that ends each text; no word is empty.
END = b""
BASE = np.uint64(0x100000001B3)


class Lattice:
    """Pieces with their log probabilities, and the total probability of words over all their segmentations."""

    def __init__(self, pieces: list[tuple[bytes, float]]) -> None:
        self.scores = dict(pieces)
        self.longest = max(map(len, self.scores))
        pieces = list(self.scores)
        hashes = np.array([self.hash_of(p) for p in pieces], np.uint64)
        order = np.argsort(hashes)
        self.hashes, self.values = hashes[order], np.array(list(self.scores.values()))[order]
        self.pieces = [pieces[i] for i in order.tolist()]
        self.seen = np.zeros(1 << 20, bool)
        self.seen[hashes >> np.uint64(44)] = True

    @staticmethod
    def hash_of(piece: bytes) -> int:
        h = 0
        for b in piece:
            h = (h * int(BASE) + b + 1) % 2 ** 64
        return h * 0x9E3779B97F4A7C15 % 2 ** 64

    def alone(self, word: bytes) -> float:
        total = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            ways = [total[start] + self.scores[word[start:end]] for start in range(max(0, end - self.longest), end) if word[start:end] in self.scores]
            total[end] = float(np.logaddexp.reduce(ways)) if ways else -np.inf
        return total[-1]

    def log_probabilities(self, words: list[bytes], uses: np.ndarray | None = None) -> np.ndarray:
        """Natural log of each word's probability; a space before the word marks its start.

        ``uses`` gets how often each piece is expected to occur in the words of at most LONG_WORD bytes.
        """
        out, lengths = np.empty(len(words)), np.fromiter(map(len, words), int, len(words)) + 1
        for n in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == n)
            if n > LONG_WORD:
                out[rows] = [self.alone(b" " + words[i]) for i in rows]
                continue
            codes = np.frombuffer(b"".join(b" " + words[i] for i in rows), np.uint8).reshape(-1, n).T.astype(np.uint64)
            total = np.full((n + 1, len(rows)), -np.inf)
            total[0] = 0
            open_hashes = np.empty((0, len(rows)), np.uint64)  # of the runs that end here, the longest first
            arcs = []
            for end in range(1, n + 1):
                open_hashes = np.concatenate([open_hashes, np.zeros((1, len(rows)), np.uint64)])[-self.longest:] * BASE + codes[end - 1] + np.uint64(1)
                mixed = open_hashes * np.uint64(0x9E3779B97F4A7C15)
                run, row = np.nonzero(self.seen[mixed >> np.uint64(44)])
                found = mixed[run, row]
                at = np.minimum(np.searchsorted(self.hashes, found), len(self.hashes) - 1)
                real = self.hashes[at] == found
                run, row, at = run[real], row[real], at[real]
                ways = np.full(open_hashes.shape, -np.inf)
                ways[run, row] = total[end - len(open_hashes) + run, row] + self.values[at]
                total[end] = np.logaddexp.reduce(ways, 0)
                arcs.append((end - len(open_hashes) + run, row, at))
            out[rows] = total[n]
            if uses is not None:
                cut = np.zeros_like(total)  # chance that the word is cut here
                cut[n] = 1
                used = []
                for end in range(n, 0, -1):
                    start, row, at = arcs[end - 1]
                    part = cut[end, row] * np.exp(total[start, row] + self.values[at] - total[end, row])
                    cut[start, row] += part
                    used.append((at, part))
                uses += np.bincount(*map(np.concatenate, zip(*used, strict=True)), len(uses))
        return out


def load_pieces(tokenizer_dir: str | None = None, name: str = "piece_bpe_32k.model") -> list[tuple[bytes, float]]:
    """Lower-case pieces of a published vocabulary and their log probabilities.

    The file's scores rank the pieces by frequency; a piece of rank r has weight 1 / (r + 2.7), as words do.  Bytes,
    which spell what no piece covers, have the last rank.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name))
    ids = [i for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = [model.id_to_piece(i).replace("▁", " ").encode() for i in sorted(ids, key=lambda i: -model.get_score(i))]
    usable = [p for p in ranked if p == p.lower() and b" " not in p[1:]]
    weights = {bytes([b]): 1 / (len(usable) + 2.7) for b in range(256)} | {p: 1 / (r + 2.7) for r, p in enumerate(usable)}
    total = sum(weights.values())
    return [(p, float(np.log(w / total))) for p, w in weights.items()]


def is_held_out(doc_id: Column) -> Column:
    """Every fifth document, by a checksum of its key; one without a key is not held out."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 1, F.lit(False))


def word_counts(docs: DataFrame) -> DataFrame:
    """word, n over all texts (doc_id, text), each text ending in END."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in chunks(batches, 16_000_000):
            counts = Counter()
            for text in texts:
                counts.update(split_words(text))
            counts[END] = len(texts)
            yield pa.record_batch([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())], ["word", "n"])

    return docs.mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame) -> DataFrame:
    """The most frequent words, HEAD_WORDS at most, cut where counts fall by a sixteenth of a doubling."""
    step, total, least = F.floor(F.log2("n") * 16), 0, None
    for r in sorted(counts.groupBy(step.alias("step")).count().collect(), reverse=True):  # a thousand rows at most
        total += r["count"]
        if total > HEAD_WORDS:
            break
        least = r.step
    return counts.where(F.lit(False) if least is None else step >= least)


def fitted_pieces(counts: DataFrame, pieces: list[tuple[bytes, float]]) -> list[tuple[bytes, float]]:
    """The pieces weighted by their expected uses in all words seen once, which are most like words not seen yet."""
    for _ in range(FITTING_ROUNDS):
        shared = counts.sparkSession.sparkContext.broadcast(pieces)

        def expect(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            lattice = Lattice(shared.value)
            uses = np.zeros(len(lattice.pieces))
            words: list[bytes] = []
            for batch in batches:
                words += batch.column(0).to_pylist()
                if len(words) >= 100_000:
                    lattice.log_probabilities(words, uses)
                    words = []
            lattice.log_probabilities(words, uses)
            yield pa.record_batch([pa.array(lattice.pieces, pa.binary()), pa.array(uses)], ["piece", "uses"])

        uses = counts.where((F.col("n") == 1) & (F.col("word") != END)).select("word").mapInArrow(expect, "piece binary, uses double").groupBy("piece").agg(F.sum("uses").alias("uses"))
        weights = {bytes(r.piece): r.uses + UNUSED for r in uses.collect()}  # a row for each piece
        total = sum(weights.values())
        if total > (UNUSED + 1e-6) * len(weights):  # else there was no such word
            pieces = [(p, float(np.log(w / total))) for p, w in sorted(weights.items())]
    return pieces


def score_documents(docs: DataFrame, pieces: list[tuple[bytes, float]]) -> DataFrame:
    """Score every whole text with a model of those that aren't held out.

    Gives a row per input row: doc_id, held_out, n_tokens, n_known (tokens seen in training), train_tokens,
    base_score (log10 probability under smoothed word counts) and score (under the lattice).  A null or empty text
    is its end token.  Repeated rows are trained on and scored each.  An empty table gives an empty one; without any
    training text all words are new.  Other columns are ignored.
    """
    texts = keyed_texts(docs)
    counts = kept(word_counts(texts.where(~is_held_out(F.col("doc_id")))))
    total, distinct, once = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), F.count_if(F.col("n") == 1)).first()
    new = max(1, once)  # tokens that stand for words not yet seen
    head = [(bytes(r.word), r.n) for r in frequent_words(counts).collect()]
    shared = docs.sparkSession.sparkContext.broadcast((head, fitted_pieces(counts, pieces)))
    spread = np.log10(total + 0.5 * (distinct + 1))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, pieces = shared.value
        lattice, place = Lattice(pieces), {w: i for i, (w, _) in enumerate(head)}
        n = np.array([n for _, n in head], float)
        own = np.exp(lattice.log_probabilities([w for w, _ in head])) if head else n
        urn, base = URN * (n + new * own) / (total + new), np.log10(n + 0.5) - spread
        for keys, texts in chunks(batches, 16_000_000):
            rest: list[tuple[int, bytes, int]] = []
            sums = []
            for i, text in enumerate(texts):
                tokens = Counter(split_words(text))
                tokens[END] = 1
                at = np.fromiter((place.get(w, -1) for w in tokens), int, len(tokens))
                times = np.fromiter(tokens.values(), int, len(tokens))
                rest += [(i, w, k) for (w, k), a in zip(tokens.items(), at.tolist(), strict=True) if a < 0]
                length, at, times = int(times.sum()), at[at >= 0], times[at >= 0]
                before = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
                score = np.log10(np.repeat(urn[at], times) + before).sum() - np.log10(URN + np.arange(length)).sum()
                sums.append((length, int(times.sum()), float(times @ base[at]), float(score)))
            prints = [xxh3_64_intdigest(t.encode("utf-8", "surrogatepass")) >> 1 for t in texts]
            words = list({w for _, w, _ in rest})
            chances = dict(zip(words, np.exp(lattice.log_probabilities(words)).tolist(), strict=True))
            rows = [(k, p, b" %d" % p, 0, 0.0, *s) for k, p, s in zip(keys, prints, sums, strict=True)]
            rows += [(keys[i], prints[i], w, k, chances[w], 0, 0, 0.0, 0.0) for i, w, k in rest]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

    names = ["doc_id", "print", "word", "times", "chance", "n_tokens", "n_known", "base", "score"]
    types = [pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.float64(), pa.int64(), pa.int64(), pa.float64(), pa.float64()]
    parts = texts.mapInArrow(read, "doc_id long, print long, word binary, times long, chance double, n_tokens long, n_known long, base double, score double")
    # A text's sums have a word of their own, with a space, which no word has.
    seen = F.coalesce("n", F.lit(0))
    urn = F.lit(URN) * (seen + F.lit(float(new)) * F.col("chance")) / F.lit(float(total + new))
    drawn = F.when(F.col("times") == 1, F.log10(urn)).when(F.col("times") > 1, F.aggregate(F.sequence(F.lit(0), F.col("times") - 1), F.lit(0.0), lambda s, k: s + F.log10(urn + k))).otherwise(0.0)
    sums = parts.join(counts, "word", "left").groupBy("doc_id", "print").agg(
        F.count_if(F.col("times") == 0).alias("copies"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(seen > 0, F.col("times")).otherwise(0)).alias("n_known"),
        F.sum(F.col("base") + F.col("times") * (F.log10(seen + 0.5) - F.lit(float(spread)))).alias("base_score"),
        F.sum(F.col("score") + drawn).alias("score"))
    each = sums.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    share = {c: (F.col(c) / F.col("copies")).cast(kind).alias(c) for c, kind in (("n_tokens", "long"), ("n_known", "long"), ("base_score", "double"), ("score", "double"))}
    return each.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), share["n_tokens"], share["n_known"], F.lit(total).cast("long").alias("train_tokens"), share["base_score"], share["score"])


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_documents(table(spark, data_dir, "documents"), load_pieces())
