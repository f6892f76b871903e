"""Toxicity scores by weak supervision.

Many voters, words and word beginnings, each call a text toxic when it has them.  A label model estimates from
how they agree how often each is right and how far they repeat each other, and turns their votes into posterior
labels.  A logistic regression learns from those and scores all texts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import chunks, kept, keyed_texts, table

#: Labelled documents that the models are fitted on, at most.
SAMPLE_DOCS = 20_000
#: Insults that vote whether or not the labelled documents have them.
LEXICON = ("bastard", "clown", "coward", "crap", "creep", "cretin", "degenerate", "disgusting", "dumb", "dumbass", "fool", "freak", "garbage", "idiot", "idiotic", "imbecile", "jerk", "loser", "lunatic",
           "moron", "moronic", "parasite", "pathetic", "psycho", "scum", "scumbag", "shit", "slut", "sucker", "stupid", "trash", "traitor", "vermin", "whore", "worthless")
#: Lengths in bytes of the word beginnings that can vote.
STARTS = (4, 5, 6, 7)
#: Voters found in labelled documents, at most, and how unlikely a chance finding must be for each.
FOUND_VOTERS, CHANCE = 400, 1e-7
ROUNDS, RIDGE = 15, 0.3
#: Share of given labels taken to be right.
LABEL_RIGHT = 0.95
#: All ASCII signs but letters count as space.
LETTERS = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def words_of(text: str) -> set[bytes]:
    return set(text.encode("utf-8", "surrogatepass").lower().translate(LETTERS).split())


def terms_of(text: str) -> set[bytes]:
    """Words, each with an end mark, and their beginnings."""
    words = words_of(text)
    return {w + b"$" for w in words}.union(*({w[:n] for w in words if len(w) >= n} for n in STARTS))


class Voters:
    """Finds which terms a text has."""

    def __init__(self, terms: list[bytes]) -> None:
        self.place = {t: i for i, t in enumerate(terms)}
        self.short = {t[:-1] for t in terms if t.endswith(b"$")}
        self.starts = {t[:STARTS[0]] for t in terms if not t.endswith(b"$")}

    def votes(self, text: str) -> list[int]:
        words = words_of(text)
        few = {w + b"$" for w in words & self.short}
        if self.starts:
            few.update(w[:n] for w in words if w[:STARTS[0]] in self.starts for n in STARTS if len(w) >= n)
        return sorted(self.place[t] for t in few if t in self.place)


def term_counts(sample: DataFrame) -> DataFrame:
    """term, toxic, clean: labelled documents of each kind that have it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for labels, texts in chunks(batches):
            counts = Counter(), Counter()
            for toxic, text in zip(labels, texts, strict=True):
                counts[toxic].update(terms_of(text))
            terms = list(counts[0].keys() | counts[1].keys())
            yield pa.record_batch([pa.array(terms, pa.binary()), *(pa.array([counts[k][t] for t in terms], pa.int64()) for k in (1, 0))], ["term", "toxic", "clean"])

    return sample.select("toxic", "text").mapInArrow(run, "term binary, toxic long, clean long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def label_model(votes: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Posterior labels from votes (texts x voters); a text's own noisy label is one more vote on it."""
    share, silent = labels.copy(), ~votes.any(1)
    for _ in range(ROUNDS):
        prior = np.clip(share.mean(), 1e-3, 0.5)
        right = (votes.T @ share + 8 * prior) / (votes.sum(0) + 8)
        toxic = votes * np.sqrt(share)[:, None]  # correlations among texts held for toxic
        together = toxic.T @ toxic
        alone = np.sqrt(np.maximum(np.diag(together), 1e-9))
        repeats = 1 + np.triu(together / alone / alone[:, None], 1).max(0)
        odds = votes @ (np.log(right / (1 - right)) / repeats) + np.where(labels > 0, 1, -1) * math.log(LABEL_RIGHT / (1 - LABEL_RIGHT))
        share = np.where(silent, labels[silent].mean() if silent.any() else 0, 1 / (1 + np.exp(-odds)))
    return share


def logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a ridge logistic regression, the constant last."""
    x = np.column_stack([x, np.ones(len(x))]).astype(float)
    w, ridge = np.zeros(x.shape[1]), np.diag([RIDGE] * (x.shape[1] - 1) + [1e-3])
    for _ in range(12):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ w)
    return w


def fit(docs: DataFrame, labels: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """Voters and their weights, the constant last, from labelled documents that aren't held out."""
    chosen = (labels.where("toxic in (0, 1)").where(~is_held_out()).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCS))
    sample = kept(keyed_texts(docs).join(F.broadcast(chosen), "doc_id").dropDuplicates(["text"]).select("doc_id", "toxic", "text"))
    n, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    prior = (toxic + 1) / (n + 2)
    # The chance that so many of a term's texts are toxic if it has nothing to do with it (Chernoff's bound).
    size, share = F.col("toxic") + F.col("clean"), F.col("toxic") / (F.col("toxic") + F.col("clean"))
    surprise = size * (share * F.log(share / prior) + F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - prior))).otherwise(0.0))
    found = (term_counts(sample).where("toxic > 0").withColumns({"share": share, "surprise": surprise})
             .where((F.col("share") > 0.8) & (F.col("surprise") > -math.log(CHANCE))).orderBy(F.desc("surprise"), "term").limit(FOUND_VOTERS).collect())
    terms = sorted({bytes(r.term) for r in found} | {w.encode() + b"$" for w in LEXICON})

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        voters = Voters(terms)
        for labels, texts in chunks(batches):
            yield pa.record_batch([pa.array(labels, pa.int32()), pa.array(list(map(voters.votes, texts)), pa.list_(pa.int32()))], ["toxic", "votes"])

    rows = sample.select("toxic", "text").mapInArrow(vote, "toxic int, votes array<int>").collect()  # SAMPLE_DOCS at most
    votes = np.zeros((len(rows), len(terms)))
    for i, r in enumerate(rows):
        votes[i, r.votes] = 1
    if not rows:
        return terms, np.append(np.full(len(terms), 4.0), -3.0)
    used = votes.any(0)
    learned = logistic(votes[:, used], label_model(votes[:, used], np.array([float(r.toxic) for r in rows])))
    weights = np.full(len(terms) + 1, 1 - learned[-1])  # a lexicon word that no labelled text has decides by itself
    weights[np.append(used, True)] = learned
    return terms, weights


def is_held_out() -> Column:
    """Every fifth document, by a checksum of its key."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scorer(docs: DataFrame, labels: DataFrame) -> Callable[[Column], Column]:
    """A function of a text column that gives its toxicity, 0 to 1, fitted on the labelled ones of ``docs``."""
    shared = docs.sparkSession.sparkContext.broadcast(fit(docs, labels))

    @F.pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        terms, weights = shared.value
        voters = Voters(terms)
        for texts in batches:
            yield pd.Series([1 / (1 + math.exp(-weights[voters.votes(t)].sum() - weights[-1])) for t in texts], dtype=float)

    return lambda text: scores(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text; ``labels`` has doc_id and toxic (0 or 1).

    Gives a row per input row: doc_id, held_out, score (0 to 1) and predicted (1 from 0.5 on).  Only labels of
    documents that aren't held out are learned from, the larger one of a doc_id that has two; null labels are left
    out.  A null or empty text gets the score of a text without votes.  Without labels, the lexicon alone decides.  An
    empty table gives an empty one; other columns are ignored.
    """
    score = toxicity_scorer(docs, labels)
    scored = docs.select(docs["doc_id"].cast("long").alias("doc_id"), score(docs["text"]).alias("score"))
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity scores of every document."""
    return score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
