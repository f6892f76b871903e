"""Byte-pair encoding with a published vocabulary, and decoding.

A word's parts lie in one row of a contiguous array, the ranks of neighbouring parts in another.  Each step scans
the ranks for the least, deletes the boundary there and looks up the two neighbouring ranks anew.  Words of one
length are rows of the same matrix and take each step together.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from tripflow.llm.rows import chunks, keyed_texts, table

#: Runs of text between white space whose ids a task remembers; when they are more, it starts afresh.
CACHED_RUNS = 300_000
#: Bytes of a word beyond which a heap finds the next merge instead of a scan.
LONG_WORD = 256
NO_RANK = np.iinfo(np.int32).max
#: Contractions, runs of letters, single digits, runs of other signs.
WORD = r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+"

#: Controls that str.split() takes for white space and the vocabulary doesn't.
CONTROLS = regex.compile(r"[\x1c-\x1f]")
SPACE = regex.compile(r"\p{White_Space}+")


def byte_letters() -> list[str]:
    """The printable character that stands for each byte in byte-level vocabularies."""
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    other = iter(range(0x100, 0x200))
    return [chr(b if b in plain else next(other)) for b in range(256)]


class WordBpe:
    """Encoder and decoder of a word-end BPE vocabulary in the JSON form of the tokenizers library."""

    def __init__(self, spec: dict) -> None:
        vocab, end = spec["model"]["vocab"], spec["model"]["end_of_word_suffix"]
        added = {x["content"]: x["id"] for x in spec["added_tokens"]}
        self.tokens = {i: t for t, i in (vocab | added).items()}
        self.added = added
        self.added_re = regex.compile("(" + "|".join(map(regex.escape, sorted(added, key=len, reverse=True))) + ")") if added else None
        self.inner, self.last = (np.array([vocab[c + e] for c in byte_letters()], np.int64) for e in ("", end))
        pairs = [x if isinstance(x, list) else x.split(" ") for x in spec["model"]["merges"]]
        keys = np.array([vocab[a] << 32 | vocab[b] for a, b in pairs], np.int64)
        order = np.argsort(keys, kind="stable")
        self.keys, self.ranks = keys[order], order.astype(np.int32)
        self.merged = np.array([vocab[a + b] for a, b in pairs], np.int64)
        self.find_words = regex.compile(WORD).findall
        self.ids: dict[str, tuple[int, ...]] = {}

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each merge of two neighbours, NO_RANK where the vocabulary has none."""
        key = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
        return np.where(self.keys[at] == key, self.ranks[at], NO_RANK)

    def merge_rows(self, parts: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge words of one length; yields row numbers and their final parts as they come to rest."""
        rows, ranks = np.arange(len(parts)), self.rank(parts[:, :-1], parts[:, 1:])
        while parts.shape[1] > 1:
            best = ranks.argmin(1)
            least = ranks[np.arange(len(rows)), best]
            if (rest := least == NO_RANK).any():
                yield rows[rest], parts[rest]
                go = ~rest
                rows, parts, ranks, best, least = rows[go], parts[go], ranks[go], best[go], least[go]
                if not len(rows):
                    return
            line, width = np.arange(len(rows)), parts.shape[1] - 1
            parts[line, best] = self.merged[least]
            keep = np.arange(parts.shape[1]) != best[:, None] + 1
            parts = parts[keep].reshape(len(rows), width)
            ranks = ranks[keep[:, 1:]].reshape(len(rows), width - 1)
            for x, side in ((best - 1, best > 0), (best, best < width - 1)):
                r, c = line[side], x[side]
                ranks[r, c] = self.rank(parts[r, c], parts[r, c + 1])
        yield rows, parts

    def merge_long(self, parts: list[int]) -> tuple[int, ...]:
        """The same merges for one long word, in time n log n."""
        after, before = [*range(1, len(parts)), -1], [-1, *range(len(parts) - 1)]
        first = self.rank(np.array(parts[:-1]), np.array(parts[1:])).tolist()
        heap = [(r, i, parts[i], parts[i + 1]) for i, r in enumerate(first) if r != NO_RANK]
        heapq.heapify(heap)
        while heap:
            r, i, a, b = heapq.heappop(heap)
            j = after[i]
            if j < 0 or parts[i] != a or parts[j] != b:
                continue
            parts[i], parts[j], after[i] = int(self.merged[r]), -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            for x, y in ((before[i], i), (i, after[i])):
                if x >= 0 and y >= 0 and (k := int(self.rank(np.array([parts[x]]), np.array([parts[y]]))[0])) != NO_RANK:
                    heapq.heappush(heap, (k, x, parts[x], parts[y]))
        return tuple(p for p in parts if p >= 0)

    def learn(self, runs: Iterable[str]) -> None:
        """Remember the ids of runs between white space, each of one word or more."""
        words = {r: [r] if r.isalpha() else self.find_words(r) for r in runs}
        by_length: dict[int, list[tuple[str, bytes]]] = {}
        for w in set(chain.from_iterable(words.values())):
            b = w.encode()
            by_length.setdefault(len(b), []).append((w, b))
        ids: dict[str, tuple[int, ...]] = {}
        for n, group in by_length.items():
            codes = np.frombuffer(b"".join(b for _, b in group), np.uint8).reshape(-1, n)
            parts = self.inner[codes]
            parts[:, -1] = self.last[codes[:, -1]]
            if n > LONG_WORD:
                ids.update((w, self.merge_long(p)) for (w, _), p in zip(group, parts.tolist(), strict=True))
                continue
            for rows, ends in self.merge_rows(parts):
                ids.update((group[r][0], tuple(p)) for r, p in zip(rows.tolist(), ends.tolist(), strict=True))
        self.ids.update((r, ids[w[0]] if len(w) == 1 else tuple(chain.from_iterable(map(ids.__getitem__, w)))) for r, w in words.items())

    def runs(self, text: str) -> list[str]:
        """The normalised text cut at white space."""
        if not text.isascii():
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")  # lower() alone would turn a last Σ into ς
        return SPACE.split(text.lower()) if CONTROLS.search(text) else text.lower().split()

    def encode(self, texts: list[str]) -> Iterator[list[int]]:
        """Token ids of each text; the strings of added tokens give those tokens."""
        pieces = [self.added_re.split(t) if self.added and "<" in t else [t] for t in texts]
        found = [[self.runs(p) if i % 2 == 0 else p for i, p in enumerate(x)] for x in pieces]
        every = set()
        for x in found:
            every.update(*x[::2])
        new = every.difference(self.ids)
        if len(self.ids) + len(new) > CACHED_RUNS:
            self.ids, new = {}, every
        self.learn(new)
        get = self.ids.__getitem__
        for x in found:
            ids = list(chain.from_iterable(map(get, x[0])))
            for i in range(1, len(x), 2):
                ids.append(self.added[x[i]])
                ids.extend(chain.from_iterable(map(get, x[i + 1])))
            yield ids

    def decode(self, ids: Iterable[int]) -> str:
        """Token strings joined by one space, as a vocabulary without a decoder gives them back."""
        return " ".join(map(self.tokens.__getitem__, ids))


def load_spec(tokenizer_dir: str | None = None, name: str = "word_bpe_49k.json") -> dict:
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return json.load(f)


def encode_documents(docs: DataFrame, spec: dict) -> DataFrame:
    """Token ids of every whole text: doc_id, n_tokens, ids.

    A null text counts as empty and gives no ids.  Repeated rows are encoded each by itself, an empty table gives
    an empty one, and other columns of ``docs`` are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        for keys, texts in chunks(batches):
            ids = list(bpe.encode(texts))
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(map(len, ids), pa.int64()), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "n_tokens", "ids"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids array<int>")


def token_digests(docs: DataFrame, spec: dict) -> DataFrame:
    """Encode every text and decode the ids again, keeping digests of both instead of the tokens.

    Gives doc_id, n_tokens, ids_sha256 (of the decimal ids joined by one space) and decoded_sha256 (of the decoded
    text in UTF-8), a row per input row.  A null text counts as empty.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = WordBpe(shared.value)
        decimal = {i: str(i) for i in bpe.tokens}
        for keys, texts in chunks(batches):
            rows = [(len(ids), sha256(" ".join(map(decimal.__getitem__, ids)).encode()).hexdigest(), sha256(bpe.decode(ids).encode()).hexdigest()) for ids in bpe.encode(texts)]
            n, ids, text = zip(*rows, strict=True)
            yield pa.record_batch([pa.array(keys, pa.int64()), pa.array(n, pa.int64()), pa.array(ids), pa.array(text)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return keyed_texts(docs).mapInArrow(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")


def document_token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, to compare two runs or two encoders without storing tokens."""
    return token_digests(table(spark, data_dir, "documents"), load_spec())
