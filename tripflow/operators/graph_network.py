"""A spatio-temporal graph network over hourly cell features: layers, data-parallel training, forecasts.

Two blocks, each a gated convolution over three hours, a graph convolution and another gated convolution, are followed by one
more gated convolution and a linear readout.  A linear map of a block's input is added to its output.  Convolutions don't pad,
so the output depends on the last ``REACH`` hours only.
Tasks hold whole hours: a row has the features of all cells in one hour, and a block of hours also carries the hours before
and after it that its windows need, so that no window is stored twice.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.operators.forecast import STD_FLOOR
from tripflow.operators.windows import next_value, series_window
from tripflow.session import one_thread_per_task

WIDTH, KERNEL = 64, 3
#: Kinds of layers from input to output.
LAYERS = ("time", "graph", "time", "skip", "time", "graph", "time", "skip", "time", "linear")
#: How many layers before a skip its block starts.
BLOCK = 3
#: Hours that reach the output.
REACH = 1 + (KERNEL - 1) * LAYERS.count("time")
#: Hours whose forecasts a task learns from or makes.
BLOCK_HOURS = 168
WEIGHT_KIND = np.float32


# ---------------------------------------------------------------- layers

def start_weights(features: int, width: int = WIDTH, seed: int = 42) -> list[np.ndarray]:
    """For each layer a matrix whose last row is the bias, with a spread that keeps the signal's size through gates and neighbours' means."""
    rng, weights, sizes = np.random.default_rng(seed), [], [features]
    for i, kind in enumerate(LAYERS):
        rows, columns, gain = {"time": (KERNEL * sizes[-1], 2 * width, 1.4), "graph": (sizes[-1], width, 2.0),
                               "skip": (sizes[max(i - BLOCK, 0)], width, 1.0), "linear": (sizes[-1], 1, 0.1)}[kind]
        weights.append(np.vstack([rng.normal(0.0, gain / rows ** 0.5, (rows, columns)), np.zeros(columns)]))
        sizes.append(width)
    return weights


def forward(weights: list[np.ndarray], links: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
    """Outputs (windows x cells) for x (windows x hours x cells x features), and what the backward pass needs."""
    seen, inputs = [], []
    for i, (kind, w) in enumerate(zip(LAYERS, weights)):
        inputs.append(x)
        if kind == "time":
            hours = x.shape[1] - KERNEL + 1
            x = np.concatenate([x[:, k:k + hours] for k in range(KERNEL)], -1)
            value, gate = np.split(x @ w[:-1] + w[-1], 2, -1)
            gate = 0.5 + 0.5 * np.tanh(0.5 * gate)
            seen.append((x, value, gate))
            x = value * gate
        elif kind == "graph":
            x = links @ x
            seen.append((x, x @ w[:-1] + w[-1]))
            x = np.maximum(seen[-1][1], 0)
        elif kind == "skip":
            seen.append((inputs[i - BLOCK][:, -x.shape[1]:],))
            x = x + seen[-1][0] @ w[:-1] + w[-1]
        else:
            seen.append((x,))
            x = x @ w[:-1] + w[-1]
    return x[:, -1, :, 0], seen


def gradients(weights: list[np.ndarray], links: np.ndarray, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
    """Gradient of half the mean squared error over windows and cells."""
    out, seen = forward(weights, links, x)
    delta, found, skipped = ((out - y) / y.size)[:, None, :, None], [], {}
    for i in reversed(range(len(LAYERS))):
        kind, w, (x, *more) = LAYERS[i], weights[i], seen[i]
        after = delta
        if kind == "time":
            value, gate = more
            delta = np.concatenate([delta * gate, delta * value * gate * (1 - gate)], -1)
        elif kind == "graph":
            delta = delta * (more[0] > 0)
        rows = delta.reshape(-1, delta.shape[-1])
        found.append(np.vstack([x.reshape(-1, x.shape[-1]).T @ rows, rows.sum(0)]))
        delta = delta @ w[:-1].T
        if kind == "skip":
            skipped[i - BLOCK], delta = delta, after
        elif kind == "graph":
            delta = links.T @ delta
        elif kind == "time":
            parts, hours = np.split(delta, KERNEL, -1), delta.shape[1]
            delta = np.zeros((len(delta), hours + KERNEL - 1, *parts[0].shape[2:]), delta.dtype)
            for k, part in enumerate(parts):
                delta[:, k:k + hours] += part
        if i in skipped:
            delta[:, -skipped[i].shape[1]:] += skipped[i]
    return found[::-1]


def flat(weights: list[np.ndarray]) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights])


def shaped(values: np.ndarray, like: list[np.ndarray]) -> list[np.ndarray]:
    return [part.reshape(w.shape) for part, w in zip(np.split(values, np.cumsum([w.size for w in like])[:-1]), like)]


# ---------------------------------------------------------------- the trained network

@dataclass
class GraphNetwork:
    """Weights with all that turns features into forecasts: names in order, scaling values, links between cells."""

    cells: list[str]
    features: list[str]
    flow: str
    centre: np.ndarray
    spread: np.ndarray
    change_mean: np.ndarray
    change_std: np.ndarray
    links: np.ndarray
    weights: list[np.ndarray]

    def save(self, spark: SparkSession, path: str) -> None:
        arrays = {"centre": self.centre, "spread": self.spread, "change_mean": self.change_mean, "change_std": self.change_std, "links": self.links,
                  **{f"weights_{i}": w for i, w in enumerate(self.weights)}}
        rows = [(name, None, list(a.shape), a.ravel().astype(float).tolist()) for name, a in arrays.items()]
        rows += [("cells", self.cells, None, None), ("features", self.features, None, None), ("flow", [self.flow], None, None)]
        spark.createDataFrame(rows, "part string, names array<string>, shape array<int>, values array<double>").coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> GraphNetwork:
        parts = {r.part: r.names if r.names is not None else np.array(r["values"]).reshape(r.shape) for r in spark.read.parquet(path).collect()}
        weights = [parts.pop(f"weights_{i}").astype(WEIGHT_KIND) for i in range(len(LAYERS))]
        return GraphNetwork(**{**parts, "flow": parts["flow"][0]}, weights=weights)


def hour_blocks(nodes: DataFrame, features: list[str]) -> DataFrame:
    """A row per hour with the features of all cells, in order of grid_id, in each block that needs it: block, hour, x.

    ``nodes`` has a row for every hour and cell.  Hours are counted from 1970.  Forecasts made in hour h belong to block
    h / BLOCK_HOURS; the hours that reach them and the one they predict are copied to it.
    """
    number = F.expr("timestampdiff(HOUR, TIMESTAMP_NTZ'1970-01-01 00:00:00', datetime)")
    cell = F.struct("grid_id", F.array(*[F.col(f).cast("double") for f in features]).alias("x"))
    hours = nodes.groupBy(number.alias("hour")).agg(F.flatten(F.transform(F.array_sort(F.collect_list(cell)), lambda c: c["x"])).alias("x"))
    first, last = F.floor((F.col("hour") - 1) / BLOCK_HOURS), F.floor((F.col("hour") + REACH - 1) / BLOCK_HOURS)
    return hours.select(F.explode(F.sequence(first, last)).alias("block"), "hour", "x")


def windows(network: GraphNetwork, batches: Iterator[pd.DataFrame]) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: hours that forecasts are made in, scaled features by position, positions of those hours, and net flows.

    The window of position p is x[p - REACH + 1 : p + 1]; the flow that follows the last hour of all is NaN.
    """
    parts = [b for b in batches if len(b)]
    for block, own in pd.concat(parts).groupby("block") if parts else ():
        own = own.sort_values("hour")
        hours, x = own["hour"].to_numpy(), np.stack(own["x"].to_numpy()).reshape(len(own), len(network.cells), -1)
        flows = np.vstack([x[:, :, network.features.index(network.flow)], np.full(len(network.cells), np.nan)])
        at = np.flatnonzero((hours // BLOCK_HOURS == block) & (np.arange(len(hours)) >= REACH - 1))
        if len(at):
            yield hours[at], ((x - network.centre) / network.spread).astype(WEIGHT_KIND), at, flows


def outputs(network: GraphNetwork, x: np.ndarray, at: np.ndarray, batch: int = 32) -> np.ndarray:
    links, back = network.links.astype(WEIGHT_KIND), np.arange(1 - REACH, 1)
    return np.concatenate([forward(network.weights, links, x[at[i:i + batch, None] + back])[0] for i in range(0, len(at), batch)])


def improve(network: GraphNetwork, x: np.ndarray, at: np.ndarray, y: np.ndarray, rng: np.random.Generator, rate: float, batch: int) -> np.ndarray:
    """All weights after one pass over the windows in small batches, by Adam steps."""
    values, links, back = flat(network.weights), network.links.astype(WEIGHT_KIND), np.arange(1 - REACH, 1)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step, rows in enumerate(np.array_split(rng.permutation(len(at)), -(-len(at) // batch)), 1):
        g = flat(gradients(shaped(values, network.weights), links, x[at[rows, None] + back], y[rows]))
        mean, square = 0.9 * mean + 0.1 * g, 0.999 * square + 0.001 * g * g
        values = values - rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return values


def untrained(nodes: DataFrame, links: DataFrame, features: list[str], flow: str, until, seed: int) -> GraphNetwork:
    """A network with random weights, and scaling values from the hours whose target is before ``until``."""
    change = (next_value(flow, series_window(["grid_id"])) - F.col(flow)).cast("double").alias("_change")
    train = nodes.select("*", change).where(F.col("datetime") + F.expr("INTERVAL 1 HOUR") < F.lit(until).cast("timestamp_ntz"))
    scale = train.agg(*[F.avg(f) for f in features], *[F.stddev_pop(f) for f in features]).first()
    cells = sorted(r.grid_id for r in nodes.select("grid_id").distinct().collect())  # as many as the graph has cells
    changes = {r.grid_id: r for r in train.groupBy("grid_id").agg(F.avg("_change").alias("mean"), F.stddev_pop("_change").alias("std")).collect()}
    position = {c: i for i, c in enumerate(cells)}
    matrix = np.zeros((len(cells), len(cells)))
    for r in links.collect():
        matrix[position[r.source_grid_id], position[r.target_grid_id]] = r.norm_weight

    def floored(values) -> np.ndarray:
        return np.array([1.0 if v is None or v < STD_FLOOR else v for v in values], float)

    k = len(features)
    return GraphNetwork(cells, features, flow, np.array([v or 0.0 for v in scale[:k]]), floored(scale[k:]),
                        np.array([changes[c].mean if c in changes else 0.0 for c in cells]), floored([changes[c].std if c in changes else None for c in cells]),
                        matrix, [w.astype(WEIGHT_KIND) for w in start_weights(k, seed=seed)])


def fit_graph_network(nodes: DataFrame, links: DataFrame, features: list[str], flow: str, cuts: tuple, rounds: int = 80, patience: int = 8,
                      rate: float = 2e-3, batch: int = 8, seed: int = 42) -> tuple[GraphNetwork, list[tuple[int, float, float]]]:
    """Learn each cell's change of ``flow`` in the next hour from the cells' features and their ``links``.

    ``cuts`` are the first validation and the first test hour (as target hours).  In every round each task starts from the
    common weights and improves them on its own hours; the mean, weighted by hours, is the next start.  The step size shrinks
    after a round without a lower validation loss, and training ends after ``patience`` of them.  Returns the network
    of the best round and the training and validation loss of all rounds (mean squared errors of the scaled change).
    """
    spark = nodes.sparkSession
    one_thread_per_task(spark)
    network = best = untrained(nodes, links, features, flow, cuts[0], seed)
    first, second = ((pd.Timestamp(c) - pd.Timestamp(0)) // pd.Timedelta(hours=1) - 1 for c in cuts)  # hours that forecasts are made in
    blocks = hour_blocks(nodes, features).where(F.col("hour") <= second)
    count = max(1, blocks.agg(F.count_distinct("block")).first()[0])
    data = blocks.repartitionByRange(count, "block").persist()
    least, since, losses = float("inf"), 0, []
    for number in range(1, rounds + 1):
        def work(batches: Iterator[pd.DataFrame], network=network, number=number, rate=rate) -> Iterator[pd.DataFrame]:
            for hours, x, at, flows in windows(network, batches):
                known = hours < second
                hours, at = hours[known], at[known]
                if not len(at):
                    continue
                y = ((flows[at + 1] - flows[at] - network.change_mean) / network.change_std).astype(WEIGHT_KIND)
                errors, train = ((outputs(network, x, at) - y) ** 2).mean(1), hours < first
                after = improve(network, x, at[train], y[train], np.random.default_rng([seed, number, int(hours[0])]), rate, batch) if train.any() else np.empty(0)
                yield pd.DataFrame({"n": [int(train.sum())], "loss": [float(errors[train].sum())], "n_held": [int((~train).sum())],
                                    "loss_held": [float(errors[~train].sum())], "weights": [after]})

        done = data.mapInPandas(work, "n long, loss double, n_held long, loss_held double, weights array<float>").collect()  # a row per block
        n, n_held = sum(r.n for r in done), sum(r.n_held for r in done)
        if not n:
            break
        loss = sum(r.loss for r in done) / n
        held_loss = sum(r.loss_held for r in done) / n_held if n_held else loss
        losses.append((number, loss, held_loss))
        if held_loss < least:
            least, best, since = held_loss, network, 0
        else:
            since, rate = since + 1, 0.7 * rate
            if since >= patience:
                break
        mean = sum(r.n * np.array(r.weights, float) for r in done if r.n) / n
        network = replace(network, weights=shaped(mean.astype(WEIGHT_KIND), network.weights))
    data.unpersist()
    return best, losses


def graph_network_forecasts(network: GraphNetwork, nodes: DataFrame) -> DataFrame:
    """Forecasts of every hour with enough hours before it, and of the hour after the last: datetime, grid_id, label, baseline, forecast.

    ``label`` is the flow in the predicted hour ``datetime`` (null where it isn't known yet), ``baseline`` that of the hour before.
    """
    spark = nodes.sparkSession
    one_thread_per_task(spark)
    shared = spark.sparkContext.broadcast(network)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        network = shared.value
        for hours, x, at, flows in windows(network, batches):
            change = outputs(network, x, at) * network.change_std + network.change_mean
            yield pd.DataFrame({"datetime": np.repeat(pd.to_datetime((hours + 1) * 3600, unit="s"), len(network.cells)), "grid_id": network.cells * len(hours),
                                "label": flows[at + 1].ravel(), "baseline": flows[at].ravel(), "forecast": (flows[at] + change).ravel()})

    blocks = hour_blocks(nodes, network.features)
    scored = blocks.repartition("block").mapInPandas(score, "datetime timestamp_ntz, grid_id string, label double, baseline double, forecast double")
    return scored.withColumn("label", F.nanvl("label", F.lit(None).cast("double")))
