"""Ridge forecasts refitted month by month from one pass over the rows.

Cross products of features and label are summed per month.  The normal equations of a fold need those of all
earlier months together, which are running sums of small matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.operators.forecast import STD_FLOOR, LinearModel, column_means


def monthly_products(rows: DataFrame, features: list[str], label: str, month: str = "month_of_target") -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Means of features and label over all rows, and for each month the sum of z z' with z = (1, values - means)."""
    columns = [*features, label]
    centre, size = column_means(rows, columns), len(columns) + 1

    def partials(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            z = np.column_stack([np.ones(len(batch)), batch[columns].to_numpy(float) - centre])
            for name, at in batch.groupby(month).indices.items():
                sums[name] = sums.get(name, 0) + z[at].T @ z[at]
        yield pd.DataFrame({"month": list(sums), "v": [m.ravel() for m in sums.values()]})

    parts = rows.select(month, *[F.col(c).cast("double").alias(c) for c in columns]).mapInPandas(partials, "month string, v array<double>")
    total = parts.select("month", F.posexplode("v").alias("k", "v")).groupBy("month", "k").agg(F.sum("v").alias("v"))
    found: dict[str, np.ndarray] = {}
    for r in total.collect():  # a small matrix for each month
        found.setdefault(r.month, np.zeros(size * size))[r.k] = r.v
    return centre, {name: found[name].reshape(size, size) for name in sorted(found)}


def ridge_from_products(total: np.ndarray, centre: np.ndarray, features: list[str], alpha: float) -> LinearModel:
    """Ridge on standardised features from summed products, with coefficients for the raw features."""
    n, sums = total[0, 0], total[0, 1:]
    spread = total[1:, 1:] - np.outer(sums, sums) / n
    xx, xy = spread[:-1, :-1], spread[:-1, -1]
    deviation = np.sqrt(np.clip(np.diag(xx), 0, None) / n)
    deviation[deviation < STD_FLOOR] = 1.0
    beta = np.linalg.solve(xx / np.outer(deviation, deviation) + alpha * np.eye(len(features)), xy / deviation) / deviation
    mean = centre + sums / n
    return LinearModel(features, float(mean[-1] - beta @ mean[:-1]), beta.tolist(), "ridge", {"alpha": alpha})


def rolling_ridge(rows: DataFrame, features: list[str], label: str, alpha: float = 1.0, month: str = "month_of_target") -> dict[str, tuple[int, LinearModel]]:
    """For each month but the first, the number of rows in all earlier months and the ridge model fitted to them."""
    centre, products = monthly_products(rows, features, label, month)
    folds, total = {}, 0
    for name, own in products.items():
        if not np.isscalar(total):
            folds[name] = int(round(total[0, 0])), ridge_from_products(total, centre, features, alpha)
        total = total + own
    return folds
