"""Dense ReLU networks over numeric columns: data-parallel training, weights as a table, batch scoring."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Weights (inputs x units) and biases of each layer.
Layers = list[tuple[np.ndarray, np.ndarray]]
WEIGHTS_SCHEMA = "layer int, unit int, bias double, weights array<double>"


def start_layers(inputs: int, widths: tuple[int, ...], seed: int) -> Layers:
    """Zero biases, and random weights whose spread keeps the signal's size from layer to layer."""
    rng, sizes = np.random.default_rng(seed), (inputs, *widths)
    return [(rng.normal(0.0, (2.0 / a) ** 0.5, (a, b)), np.zeros(b)) for a, b in zip(sizes, widths)]


def outputs(layers: Layers, x: np.ndarray) -> list[np.ndarray]:
    """The input and every layer's output; all layers but the last are floored at 0."""
    out = [x]
    for i, (weights, bias) in enumerate(layers):
        x = x @ weights + bias
        out.append(x if i == len(layers) - 1 else np.maximum(x, 0.0))
        x = out[-1]
    return out


def gradients(layers: Layers, x: np.ndarray, y: np.ndarray) -> Layers:
    """Gradient of half the mean squared error."""
    out, found = outputs(layers, x), []
    delta = (out[-1] - y[:, None]) / len(x)
    for i in reversed(range(len(layers))):
        found.append((out[i].T @ delta, delta.sum(0)))
        delta = (delta @ layers[i][0].T) * (out[i] > 0)
    return found[::-1]


def flat(layers: Layers) -> np.ndarray:
    return np.concatenate([part.ravel() for layer in layers for part in layer])


def shaped(values: np.ndarray, like: Layers) -> Layers:
    parts = iter(np.split(values, np.cumsum([part.size for layer in like for part in layer])[:-1]))
    return [(next(parts).reshape(w.shape), next(parts)) for w, _ in like]


def improve(layers: Layers, x: np.ndarray, y: np.ndarray, rng: np.random.Generator, passes: int, rate: float, batch: int) -> Layers:
    """The layers after some passes over the rows in small batches, by Adam steps."""
    values = flat(layers)
    mean, square, step = np.zeros_like(values), np.zeros_like(values), 0
    for _ in range(passes):
        for rows in np.array_split(rng.permutation(len(x)), -(-len(x) // batch)):
            step += 1
            g = flat(gradients(shaped(values, layers), x[rows], y[rows]))
            mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
            values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return shaped(values, layers)


def fit_network(rows: DataFrame, features: list[str], label: str, held_out: str, key: str, widths: tuple[int, ...] = (96, 48, 1),
                rounds: int = 40, patience: int = 8, passes: int = 3, rate: float = 1e-3, batch: int = 128,
                rows_per_task: int = 100_000, seed: int = 42) -> tuple[Layers, list[tuple[int, float, float]]]:
    """Train on the rows where ``held_out`` is false; the others say when to stop and which weights are best.

    In each round every task starts from the common weights and improves them on its own rows; the mean of the
    results, weighted by rows, is the next round's start.  Returns the layers and each round's number, training
    loss and validation loss (mean squared errors).  Without rows the starting weights come back.
    """
    columns = [F.col(c).cast("double").alias(c) for c in (*features, label)]
    tasks = max(1, -(-rows.count() // rows_per_task))
    data = rows.select(key, F.col(held_out).alias("_held"), *columns).repartition(tasks, key).sortWithinPartitions(key).persist()
    scale = data.where("not _held").agg(F.avg(label), F.stddev_pop(label)).first()
    centre, spread = scale[0] or 0.0, scale[1] or 1.0
    layers = best = start_layers(len(features), widths, seed)
    least, since, losses = float("inf"), 0, []
    for number in range(rounds):
        def work(batches: Iterator[pd.DataFrame], layers: Layers = layers, number: int = number) -> Iterator[pd.DataFrame]:
            parts = list(batches)
            if not parts:
                return
            own = pd.concat(parts)
            x, y, held = own[features].to_numpy(float), (own[label].to_numpy(float) - centre) / spread, own["_held"].to_numpy(bool)
            errors = (outputs(layers, x)[-1][:, 0] - y) ** 2
            after = improve(layers, x[~held], y[~held], np.random.default_rng([seed, number]), passes, rate, batch) if (~held).any() else layers
            yield pd.DataFrame({"n": [int((~held).sum())], "loss": [errors[~held].sum()], "n_held": [int(held.sum())], "loss_held": [errors[held].sum()], "weights": [flat(after)]})

        done = data.mapInPandas(work, "n long, loss double, n_held long, loss_held double, weights array<double>").collect()  # a row per task
        n, n_held = sum(r.n for r in done), sum(r.n_held for r in done)
        if not n:
            break
        loss = sum(r.loss for r in done) / n
        held_loss = sum(r.loss_held for r in done) / n_held if n_held else loss
        losses.append((number, loss * spread ** 2, held_loss * spread ** 2))
        if held_loss < least:
            least, best, since = held_loss, layers, 0
        elif (since := since + 1) >= patience:
            break
        layers = shaped(sum(r.n * np.array(r.weights) for r in done) / n, layers)
    data.unpersist()
    weights, bias = best[-1]
    return [*best[:-1], (weights * spread, bias * spread + centre)], losses


def weights_table(spark: SparkSession, layers: Layers) -> DataFrame:
    """A row per layer (from 1) and unit (from 0) with its bias and its weight for each input."""
    rows = [(i, unit, float(bias[unit]), weights[:, unit].tolist()) for i, (weights, bias) in enumerate(layers, 1) for unit in range(len(bias))]
    return spark.createDataFrame(rows, WEIGHTS_SCHEMA)


def read_layers(table: DataFrame) -> Layers:
    """The layers that ``weights_table`` wrote."""
    units = sorted(table.collect(), key=lambda r: (r.layer, r.unit))  # as many rows as the network has units
    return [(np.array([r.weights for r in units if r.layer == i]).T, np.array([r.bias for r in units if r.layer == i])) for i in sorted({r.layer for r in units})]


def predict(rows: DataFrame, features: list[str], layers: Layers, *keep: str) -> DataFrame:
    """The columns ``keep`` of every row and the network's output as ``prediction``."""
    shared = rows.sparkSession.sparkContext.broadcast(layers)

    @F.pandas_udf("double")
    def forward(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for x in batches:
            yield pd.Series(outputs(shared.value, x.to_numpy(float))[-1][:, 0])

    return rows.select(*keep, forward(F.struct(*[F.col(f).cast("double").alias(f) for f in features])).alias("prediction"))
