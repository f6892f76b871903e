"""The main text of web pages, by a linear-chain conditional random field over their blocks.

A block is a run of text between block-level tags.  Its features are the tags and names around it and the look
of its text; neighbouring blocks tend to share a label.  The field is trained on labelled pages and decoded by Viterbi.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.page_samples import labelled_page
from tripflow.llm.rows import chunks, table

#: Labelled pages that the model is trained on, and steps of training.
TRAINING_PAGES, STEPS = 500, 200
PENALTY = 1e-4
#: Comments, declarations and tags.  A quote opens an attribute's value only after an equals sign.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?>[^>=]+|=\s*(?:"[^"]*"|'[^']*')|=)*+)>""", re.S)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr "
                   "math mfrac mi mn mo mover mroot mrow ms mspace msqrt mstyle msub msubsup msup mtable mtd mtext mtr munder munderover semantics".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose contents are no text of the page.
HIDDEN = frozenset("annotation iframe noscript object option script select style svg template textarea title".split())
ENDS = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>|\Z", re.I) for t in HIDDEN}
#: Elements that end when another of the same set begins beside them.
SIBLINGS = {t: group for group in (("p",), ("li",), ("td", "th"), ("tr",), ("dt", "dd")) for t in group}


class Around(NamedTuple):
    """The open elements at a place: all their tags and names, the outermost telling one, and the innermost block-level tag."""
    every: frozenset[str] = frozenset()
    first: str = ""
    inside: str = ""

    def within(self, tag: str, names: list[str]) -> Around:
        own = ["<" + tag, *names]
        every = self.every if self.every.issuperset(own) else self.every.union(own)  # shared by nested elements that add nothing
        first = self.first or next((x for x in own if x not in ("<html", "<body", "<div")), "")
        return Around(every, first, self.inside if tag in INLINE else own[0])


class Block(NamedTuple):
    text: str
    around: Around
    linked: int


def blocks_of(page: str) -> list[Block]:
    """Blocks of text in page order, each with the open elements around it and its characters inside links.

    Takes time in proportion to the page, also for tags that never end and for deep nesting.
    """
    blocks, run, linked, at = [], [], 0, 0
    stack, opened, last = [("", Around())], Counter(), page.rfind(">") + 1

    def flush() -> None:
        nonlocal linked
        text = " ".join(html.unescape("".join(run)).split())
        if text:
            blocks.append(Block(text, stack[-1][1], linked))
        run.clear()
        linked = 0

    def close(tags: tuple[str, ...]) -> None:
        while True:
            tag = stack.pop()[0]
            opened[tag] -= 1
            if tag in tags:
                return

    while m := MARKUP.search(page, at, last):
        tag = m[2].lower() if m[2] else None
        if at < m.start():
            run.append(page[at:m.start()])
            if opened["a"]:
                linked += m.start() - at
        at = m.end()
        if tag is None:
            if m[0].startswith("<!--") and not m[0].endswith("-->"):
                at = len(page)
            continue
        if tag not in INLINE:
            flush()
        if m[1]:
            if opened[tag]:
                close((tag,))
        elif tag in HIDDEN and not m[3].endswith("/"):
            at = ENDS[tag].search(page, at).end()
        elif tag not in EMPTY and not m[3].endswith("/"):
            if tag in SIBLINGS and any(t in SIBLINGS[tag] for t, _ in stack[-3:]):
                close(SIBLINGS[tag])
            names = {x for n in NAMES.findall(m[3]) for x in re.split(r"[^a-z]+", n.lower()) if x} if m[3] else ()
            stack.append((tag, stack[-1][1].within(tag, sorted(names))))
            opened[tag] += 1
    run.append(page[at:].partition("<!--")[0])
    flush()
    return blocks


def features(block: Block) -> set[str]:
    words = block.text.count(" ") + 1
    share = block.linked / len(block.text)
    return {"any", *block.around.every, f"first {block.around.first}", f"in {block.around.inside}", f"words {words.bit_length()}", f"linked {min(4, int(share * 4))}",
            f"ends {block.text[-1] in '.!?:'}", f"signs {'©' in block.text}"}


class PageModel:
    """Weights of each feature for article text, and of a label following the one before."""

    def __init__(self, pages: list[tuple[str, set[str]]]) -> None:
        read = [[(features(b), b.text in main) for b in blocks_of(page)] for page, main in pages]
        read = [page for page in read if page]
        self.place = {f: i for i, f in enumerate(sorted({f for page in read for fs, _ in page for f in fs}))}
        longest = max(map(len, read))
        x = np.zeros((len(read), longest, len(self.place)), np.float32)
        y, there = np.zeros((len(read), longest), int), np.zeros((len(read), longest), bool)
        for i, page in enumerate(read):
            for j, (fs, main) in enumerate(page):
                x[i, j, [self.place[f] for f in fs]], y[i, j], there[i, j] = 1, main, True
        self.weights, self.follow = np.zeros(len(self.place)), np.zeros((2, 2))
        self.train(x, y, there)
        self.scores = dict(zip(self.place, self.weights.tolist(), strict=True))

    def train(self, x: np.ndarray, y: np.ndarray, there: np.ndarray) -> None:
        """Raise the labels' conditional likelihood by steps along its gradient, scaled as Adam does."""
        flat, length = x[there], there.sum(1)
        pairs = there[:, 1:]
        wanted = np.zeros((2, 2))
        np.add.at(wanted, (y[:, :-1][pairs], y[:, 1:][pairs]), 1)
        mean, square = np.zeros(len(self.weights) + 4), np.zeros(len(self.weights) + 4)
        for step in range(1, STEPS + 1):
            score = np.zeros((*there.shape, 2))
            score[there, 1] = flat @ self.weights
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, there.shape[1]):
                ahead[:, t] += np.logaddexp(ahead[:, t - 1, :1] + self.follow[0], ahead[:, t - 1, 1:] + self.follow[1])
            for t in range(there.shape[1] - 2, -1, -1):
                onward = back[:, t + 1] + score[:, t + 1]
                back[:, t] = np.where(there[:, t + 1, None], np.logaddexp(onward[:, :1] + self.follow[:, 0], onward[:, 1:] + self.follow[:, 1]), 0)
            total = np.logaddexp.reduce(ahead[np.arange(len(x)), length - 1], 1)
            article = np.exp(ahead[..., 1] + back[..., 1] - total[:, None])
            steps = np.exp(ahead[:, :-1, :, None] + self.follow + (score + back)[:, 1:, None, :] - total[:, None, None, None])
            gradient = np.concatenate([flat.T @ (y[there] - article[there]), (wanted - steps[pairs].sum(0)).ravel()]) / len(x)
            gradient -= PENALTY * np.concatenate([self.weights, self.follow.ravel()])
            mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient ** 2
            change = 0.1 * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
            self.weights += change[:-4]
            self.follow += change[-4:].reshape(2, 2)

    def labels(self, blocks: list[Block]) -> list[bool]:
        """The likeliest labels of all blocks together."""
        (aa, ab), (ba, bb) = self.follow.tolist()
        a = b = 0.0
        came = []
        for i, block in enumerate(blocks):
            score = sum(self.scores.get(f, 0.0) for f in features(block))
            if i:
                came.append((b + ba > a + aa, b + bb > a + ab))
                a, b = max(a + aa, b + ba), max(a + ab, b + bb)
            b += score
        out = [b > a] if blocks else []
        for step in reversed(came):
            out.append(step[out[-1]])
        return out[::-1]

    def text(self, page: str) -> str:
        blocks = blocks_of(page)
        return " ".join(b.text for b, main in zip(blocks, self.labels(blocks), strict=True) if main)


def extract_text(pages: DataFrame, labelled: list[tuple[str, set[str]]] | None = None) -> DataFrame:
    """Main text of each page (page_id, url, html), by a model trained on ``labelled`` pages.

    Gives page_id, url, text and n_chars, a row per input row.  White space within a block becomes one space, as do
    block borders.  A page without an article, such as a null or empty one, has an empty text.  Repeated rows are read
    each by itself, an empty table gives an empty one, and other columns are ignored.
    """
    model = PageModel(labelled or [labelled_page(i) for i in range(TRAINING_PAGES)])
    shared = pages.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, texts in chunks(batches):
            found = list(map(shared.value.text, texts))
            yield pa.record_batch([pa.array([k["page_id"] for k in keys], pa.int64()), pa.array([k["url"] for k in keys], pa.string()), pa.array(found, pa.string()), pa.array(map(len, found), pa.int64())], ["page_id", "url", "text", "n_chars"])

    rows = pages.select(F.struct(pages["page_id"].cast("long").alias("page_id"), "url").alias("key"), F.coalesce("html", F.lit("")).alias("html"))
    return rows.mapInArrow(run, "page_id long, url string, text string, n_chars long")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_text(table(spark, data_dir, "pages"))
