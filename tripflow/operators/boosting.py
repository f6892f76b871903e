"""Gradient-boosted regression trees from histograms.

Every feature is cut into at most 255 bins once, and the rows are kept as blocks of one byte a value.  A level of a tree costs
one pass: each task sums the residuals of its rows by (node, feature, bin), Spark adds the sums up, and the driver chooses the
splits.  What reaches the driver is bounded by nodes x features x bins, whatever the number of rows.  The model is all the state
there is between passes, so a lost executor costs only the blocks it was reading.
"""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.session import scratch_root

NO_SPLIT = 255
#: Rounds after which the blocks are written anew with the residuals that the trees so far leave.
REWRITE = 10
#: Rounds without a better validation loss that end the fit.
PATIENCE = 10
BLOCKS = "bins binary, residual binary, held_out binary"
TRAIN_LOSS, HELD_OUT_LOSS = -1, -2


@dataclass
class Tree:
    """A full binary tree: inner node i leads to 2i + 1, or to 2i + 2 where the feature's bin is above the cut."""

    feature: list[int] = field(default_factory=list)
    cut: list[int] = field(default_factory=list)
    value: list[float] = field(default_factory=list)


def descend(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """Each row's position among the nodes below the levels that the tree has so far."""
    feature, cut = np.array(tree.feature, dtype=np.int64), np.array(tree.cut, dtype=np.int64)
    flat, start = bins.ravel(), np.arange(len(bins)) * bins.shape[1]
    node = np.zeros(len(bins), dtype=np.int64)
    for _ in range(len(feature).bit_length()):
        node = 2 * node + 1 + (flat[start + feature[node]] > cut[node])
    return node - len(feature)


def tree_sum(bins: np.ndarray, trees: list[Tree]) -> np.ndarray:
    total = np.zeros(len(bins))
    for tree in trees:
        total += np.array(tree.value)[descend(bins, tree)]
    return total


def to_bins(columns: list[np.ndarray], edges: list[list[float]]) -> np.ndarray:
    """The number of edges below each value; missing values lie above all edges."""
    return np.column_stack([np.searchsorted(e, c, side="left").astype(np.uint8) for c, e in zip(columns, edges)])


@dataclass
class BoostedTrees:
    """A fitted sum of trees, with the mean squared loss of training and held-out rows after each round."""

    features: list[str]
    edges: list[list[float]]
    start: float
    trees: list[Tree] = field(default_factory=list)
    train_loss: list[float] = field(default_factory=list)
    held_out_loss: list[float | None] = field(default_factory=list)
    kind: str = "boosted"

    def transform(self, df: DataFrame) -> DataFrame:
        """The rows with their ``prediction``."""
        edges, trees, start = self.edges, self.trees, self.start

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            return pd.Series(start + tree_sum(to_bins([c.to_numpy(dtype=float) for c in columns], edges), trees))

        return df.withColumn("prediction", predict(*[F.col(f).cast("double") for f in self.features]))

    def to_json(self) -> str:
        return json.dumps(asdict(self))

    @staticmethod
    def from_json(text: str) -> "BoostedTrees":
        fields = json.loads(text)
        return BoostedTrees(**fields | {"trees": [Tree(**t) for t in fields["trees"]]})


def bin_edges(df: DataFrame, features: list[str], bins: int) -> list[list[float]]:
    """Distinct quantiles of each feature over all rows, from the smallest value; infinity replaces the largest, so that only
    missing values lie above it."""
    steps = F.array(*[F.lit(i / (bins - 2)) for i in range(bins - 1)])
    known = [F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")) for f in features]
    found = df.agg(*[F.percentile_approx(c, steps, 20 * bins).alias(f"q{i}") for i, c in enumerate(known)]).first()
    return [[*sorted(set(q or []))[:-1], math.inf] for q in found]


def best_splits(sums: np.ndarray, counts: np.ndarray, l2: float, min_leaf: int):
    """Feature, cut and the two sides' (sum, count) with the largest fall in squared loss, for every node.

    ``sums`` and ``counts`` are indexed by node, feature and bin.  Of equally good splits the first feature and lowest cut win.
    A node that no split improves keeps all its rows on the left.
    """
    left, left_n = sums.cumsum(axis=2), counts.cumsum(axis=2)
    total, total_n = left[:, :1, -1:], left_n[:, :1, -1:]
    right, right_n = total - left, total_n - left_n

    def fall(s, n):
        return s * s / np.maximum(n + l2, 1e-300)

    gain = fall(left, left_n) + fall(right, right_n) - fall(total, total_n)
    gain[(left_n < max(min_leaf, 1)) | (right_n < max(min_leaf, 1))] = 0.0
    nodes, _, bins = gain.shape
    flat = gain.reshape(nodes, -1)
    top = flat.max(axis=1)
    pick = (flat >= top[:, None] * (1 - 1e-9)).argmax(axis=1)
    splits = top > 1e-12 * (1 + fall(total, total_n)[:, 0, 0])
    feature, cut = np.where(splits, pick // bins, 0), np.where(splits, pick % bins, NO_SPLIT)
    at = np.arange(nodes), feature, np.where(splits, cut, bins - 1)
    sides = np.stack([left[at], right[at]], axis=1), np.stack([left_n[at], right_n[at]], axis=1)
    return feature, cut, *sides


def block_arrays(batches, width: int):
    """Bins, residuals and the held-out marks of every block."""
    for batch in batches:
        for bins, residual, held_out in zip(*(batch.column(i) for i in range(3))):
            yield (np.frombuffer(bins.as_buffer(), np.uint8).reshape(-1, width), np.frombuffer(residual.as_buffer(), np.float64),
                   np.frombuffer(held_out.as_buffer(), np.bool_))


def block_batch(bins: np.ndarray, residual: np.ndarray, held_out: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.binary()) for a in (bins, residual, held_out)],
                                      ["bins", "residual", "held_out"])


def make_blocks(rows: DataFrame, edges: list[list[float]], start: float) -> DataFrame:
    """Blocks of the rows, whose columns are the features, the label and the held-out mark."""
    def pack(batches):
        for batch in batches:
            if batch.num_rows:
                *columns, label, held_out = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
                yield block_batch(to_bins(columns, edges), label - start, held_out.astype(np.bool_))

    return rows.mapInArrow(pack, BLOCKS).checkpoint()


def rewrite_blocks(blocks: DataFrame, trees: list[Tree], width: int) -> DataFrame:
    """The blocks with what the trees leave of the residuals."""
    def subtract(batches):
        for bins, residual, held_out in block_arrays(batches, width):
            yield block_batch(bins, residual - tree_sum(bins, trees), held_out)

    return blocks.mapInArrow(subtract, BLOCKS).checkpoint()


def level_sums(blocks: DataFrame, trees: list[Tree], tree: Tree, width: int, bins: int):
    """Residual sums and row counts by node, feature and bin below the tree's last level, and (sum, count) of both losses."""
    nodes = len(tree.feature) + 1
    size = nodes * width * bins

    def add_up(batches):
        sums, counts, losses = np.zeros(size), np.zeros(size), np.zeros((2, 2))
        offsets = np.arange(width) * bins
        for values, residual, held_out in block_arrays(batches, width):
            residual = residual - tree_sum(values, trees)
            for i, part in enumerate((~held_out, held_out)):
                losses[i] += residual[part] @ residual[part], part.sum()
            values, residual = values[~held_out], residual[~held_out]
            slots = (descend(values, tree)[:, None] * (width * bins) + offsets + values).ravel()
            sums += np.bincount(slots, np.repeat(residual, width), size)
            counts += np.bincount(slots, minlength=size)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([used, [TRAIN_LOSS, HELD_OUT_LOSS]])),
                                          pa.array(np.concatenate([sums[used], losses[:, 0]])),
                                          pa.array(np.concatenate([counts[used], losses[:, 1]]))], ["slot", "total", "n"])

    found = (blocks.mapInArrow(add_up, "slot long, total double, n double").groupBy("slot")
             .agg(F.sum("total").alias("total"), F.sum("n").alias("n")).toArrow())
    slot, total, n = (c.to_numpy() for c in found.columns)
    sums, counts = np.zeros(size + 2), np.zeros(size + 2)
    sums[slot], counts[slot] = total, n  # the losses take the last two places
    shape = nodes, width, bins
    return sums[:size].reshape(shape), counts[:size].reshape(shape), [(sums[i], counts[i]) for i in (TRAIN_LOSS, HELD_OUT_LOSS)]


def fit_boosted(train: DataFrame, features: list[str], label: str, rounds: int = 180, rate: float = 0.06, max_depth: int = 3,
                min_leaf: int = 20, l2: float = 0.01, bins: int = 64, validation: str | None = None,
                rows_per_task: int = 50_000) -> BoostedTrees:
    """Boosted trees on squared error; a leaf's value is rate x sum of residuals / (rows + ``l2``).

    ``validation`` names a boolean column of rows that only measure the loss.  With it the fit ends once ten rounds brought no
    better loss there, and keeps the rounds up to the best.  Rows without a label are left out; missing feature values (null or
    NaN) count as larger than all others.  Without any row or feature the model predicts the mean label, or 0.
    """
    scratch_root(train.sparkSession)
    held_out = F.coalesce(F.col(validation), F.lit(False)) if validation else F.lit(False)
    rows = train.select(*[F.col(f).cast("double").alias(f"x{i}") for i, f in enumerate(features)],
                        F.col(label).cast("double").alias("label"), held_out.alias("held_out")).where("label is not null and not isnan(label)")
    fitted = rows.where("not held_out")
    n, start = fitted.agg(F.count("*"), F.avg("label")).first()
    model = BoostedTrees(list(features), [[] for _ in features], start or 0.0)
    if not n or not features:
        return model
    model.edges = bin_edges(fitted, [f"x{i}" for i in range(len(features))], bins)
    blocks, width, recent = make_blocks(rows.coalesce(-(-n // rows_per_task)), model.edges, start), len(features), []
    while True:
        tree = Tree()
        sums, counts, (trained, tested) = level_sums(blocks, recent, tree, width, bins)
        if model.trees:
            model.train_loss.append(float(trained[0] / trained[1]))
            model.held_out_loss.append(float(tested[0] / tested[1]) if tested[1] else None)
        if len(model.trees) == rounds or (tested[1] and stalled(model.held_out_loss)):
            break
        for depth in range(max_depth):
            if depth:
                sums, counts, _ = level_sums(blocks, recent, tree, width, bins)
            feature, cut, side, side_n = best_splits(sums, counts, l2, min_leaf)
            tree.feature += feature.tolist()
            tree.cut += cut.tolist()
        tree.value = (rate * side / np.maximum(side_n + l2, 1e-300)).ravel().tolist()
        model.trees.append(tree)
        recent.append(tree)
        if len(recent) == REWRITE:
            blocks, recent = rewrite_blocks(blocks, recent, width), []
    if validation and tested[1] and model.trees:
        best = int(np.argmin(model.held_out_loss)) + 1
        model.trees, model.train_loss, model.held_out_loss = model.trees[:best], model.train_loss[:best], model.held_out_loss[:best]
    return model


def stalled(losses: list[float]) -> bool:
    return len(losses) > PATIENCE and min(losses[-PATIENCE:]) >= min(losses[:-PATIENCE])
