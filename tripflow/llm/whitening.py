"""Principal components and whitened embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The centred rows X (one for each vector) are reduced to X V = U B with B upper bidiagonal: each step takes the next right
vector v, forms u from Xv and the next v from X'u, and makes both orthogonal to all earlier ones.  The singular
values of the small B are those of X.  A left vector has an entry for each row of the table.  It is never stored: each is
X t for a short vector t, so that one pass over the rows gives both products of a step.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripflow.llm.rows import kept, table
from tripflow.llm.vectors import matrices

#: Steps of the fixed-point grid that entries are rounded down to, for each unit.
STEPS = 1024
#: Entries beyond this size don't fit the grid and count as infinite.
LARGEST = 2.0 ** 40
#: A component is found when its error, relative to the greatest singular value, is below this.
TOLERANCE = 1e-14
BLOCKS = "size int, ids array<long>, width int, entries binary"
WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Entries on the grid, in the fewest bytes that hold a whole block of rows."""
    for batch in batches:
        for rows, x in matrices(batch.column(1)):
            fits = (np.abs(x) <= LARGEST).all(1)
            if fits.any():
                y = np.floor(STEPS * x[fits])
                width = next(w for w in (2, 4, 8) if np.abs(y).max() < 2.0 ** (8 * w - 1))
                ids = batch.column(0).take(pa.array(rows[fits])).to_pylist()
                yield pa.record_batch([pa.array([x.shape[1]], pa.int32()), pa.array([ids], pa.list_(pa.int64())), pa.array([width], pa.int32()),
                                       pa.array([y.astype(f"i{width}").tobytes()])], ["size", "ids", "width", "entries"])


def unpacked(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[list, np.ndarray]]:
    for batch in batches:
        for i in range(len(batch)):  # one block at a time in memory as numbers
            yield batch["ids"][i].as_py(), np.frombuffer(batch["entries"][i].as_buffer(), f"i{batch['width'][i].as_py()}").reshape(-1, size)


def total(blocks: DataFrame, size: int, part: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum over all blocks of what ``part`` gives for each; tasks and Spark add up, the driver gets one vector."""
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = [part(y) for _, y in unpacked(batches, size)]
        if own:
            yield pa.record_batch([pa.array([np.sum(own, 0).tolist()], pa.list_(pa.int64() if kind == "long" else pa.float64()))], ["v"])

    sums = blocks.mapInArrow(work, f"v array<{kind}>").select(F.posexplode("v")).groupBy("pos").agg(F.sum("col").alias("v")).collect()
    return np.array([r.v for r in sorted(sums)])


def orthogonal(x: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """x without its part along orthonormal rows; done twice, for full precision."""
    for _ in range(2):
        x = x - rows.T @ (rows @ x)
    return x


def bidiagonalise(product: Callable[[np.ndarray], np.ndarray], size: int, count: int, seed: int = 1) -> tuple[np.ndarray, np.ndarray]:
    """The greatest ``count`` singular values of X and their right vectors (rows), from products v -> X'(Xv).

    Where a step leaves nothing, as with repeated or zero singular values, a new direction is started, so that none
    is missed.  Steps end when all wanted vectors are found, after ``size`` of them at the latest.
    """
    rng, none = np.random.default_rng(seed), np.empty((0, size))
    right, left, back = none, none, none  # v; t with u = Xt; X'u
    diagonal, above = [], []
    v = orthogonal(rng.normal(size=size), none)
    v /= np.linalg.norm(v)
    while True:
        right = np.vstack([right, v])
        t, g = v, product(v)
        scale = max([np.sqrt(max(v @ g, 0)), *diagonal])
        for _ in range(2):  # u = Xt must be orthogonal to all earlier u, whose products with it are left @ X'Xt
            along = left @ g
            t, g = t - left.T @ along, g - back.T @ along
        alpha = np.sqrt(max(t @ g, 0))
        if alpha > 1e-9 * scale:
            t, g = t / alpha, g / alpha
        else:
            alpha, t, g = 0.0, np.zeros(size), np.zeros(size)
        left, back, diagonal = np.vstack([left, t]), np.vstack([back, g]), [*diagonal, alpha]
        small = np.diag(diagonal) + np.diag(above, 1)
        p, values, q = np.linalg.svd(small)
        rest = orthogonal(g, right)
        beta = np.linalg.norm(rest)
        if len(right) == size:
            break
        if beta <= 1e-12 * max(values[0], 1e-300):
            beta, rest = 0.0, orthogonal(rng.normal(size=size), right)
        elif len(values) > count and (beta * np.abs(p[-1, :count]) <= TOLERANCE * values[0]).all():
            break
        above, v = [*above, beta], rest / np.linalg.norm(rest)
    return values[:count], (q @ right)[:count]


def whitened(vectors: DataFrame, count: int = 8) -> DataFrame:
    """Every vector along the ``count`` strongest principal components, scaled to unit variance.

    ``vectors`` has vec_id and embedding; other columns are ignored.  Entries are first rounded down to 1/1024.  Gives a row
    for each vector and component, numbered from 1 by falling variance: vec_id, component, n (vectors), deviation (sum over
    dimensions of (n x - S)^2 in grid steps, S being the column sums), whitened, explained (share of the total variance) and
    identity_error (greatest entry of the whitened columns' covariance minus the identity, the same in all rows).

    Vectors that are null, empty, or hold a null, non-finite or huge (above 2^40) entry are left out, and so are those of
    another length than most (of equally frequent lengths the greatest counts).  Repeated rows count each time; a null
    vec_id stays null.  Components without variance are left out, so that vectors that are all equal give no rows.
    ``deviation`` is null where a long can't hold it.
    """
    spark = vectors.sparkSession
    blocks = kept(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").mapInArrow(packed, BLOCKS))
    usual = blocks.groupBy("size").agg(F.sum(F.size("ids")).alias("n")).orderBy(F.desc("n"), F.desc("size")).first()
    if not usual:
        return spark.createDataFrame([], WHITENED)
    size, n = usual
    blocks = blocks.where(F.col("size") == size)
    # Only differences from the mean matter, so grid values need no offset.  Sums are split to stay exact.
    sums = [int(s) for s in total(blocks, size, lambda y: y.sum(0, dtype=np.int64), "long")]
    whole, rest = np.array([s // n for s in sums]), np.array([s % n for s in sums])
    spread = sum(r * r for r in rest.tolist())

    def centred(y: np.ndarray) -> np.ndarray:
        return (y - whole) - rest / n

    variance = float(total(blocks, size, lambda y: np.array([(centred(y) ** 2).sum()]))[0]) / n

    def product(v: np.ndarray) -> np.ndarray:
        def part(y: np.ndarray) -> np.ndarray:
            x = centred(y)
            return (x @ v) @ x
        return total(blocks, size, part)

    values, directions = bidiagonalise(product, size, min(count, size)) if variance else (np.empty(0), np.empty((0, size)))
    some = values > 1e-9 * max(values, default=0)
    deviations = values[some] / np.sqrt(n)
    if not len(deviations):
        return spark.createDataFrame([], WHITENED)
    axes = (directions[some] / deviations[:, None]).T
    found = len(deviations)

    def moments(y: np.ndarray) -> np.ndarray:
        z = centred(y) @ axes
        return np.concatenate([z.sum(0), (z.T @ z).ravel()])

    sums_z = total(blocks, size, moments) / n
    covariance = sums_z[found:].reshape(found, found) - np.outer(sums_z[:found], sums_z[:found])
    error = float(np.abs(covariance - np.eye(found)).max())
    explained = deviations ** 2 / variance

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, y in unpacked(batches, size):
            z, off = centred(y) @ axes, y - whole
            squares, products = (off ** 2).sum(1).tolist(), (off @ rest).tolist()
            far = [d if d < 2 ** 63 else None for d in (n * n * a - 2 * n * b + spread for a, b in zip(squares, products))]
            at = np.repeat(np.arange(len(y)), found)
            columns = [pa.array(ids, pa.int64()).take(pa.array(at)), pa.array(np.tile(np.arange(1, found + 1, dtype=np.int32), len(y))), pa.array(np.full(len(at), n)),
                       pa.array(far, pa.int64()).take(pa.array(at)), pa.array(z.ravel()), pa.array(np.tile(explained, len(y))), pa.array(np.full(len(at), error))]
            yield pa.record_batch(columns, [c.split()[0] for c in WHITENED.split(", ")])

    return blocks.mapInArrow(project, WHITENED)


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings along their eight strongest components."""
    return whitened(table(spark, data_dir, "embeddings"))
