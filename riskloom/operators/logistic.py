"""Logistic regressions for many penalties and folds, fitted together.

Each fit minimises 0.5 * |w|^2 + C * sum(log-loss), the intercept
unpenalised, by Newton's method. One pass over the rows gives the sums for a
step of every fit, and a fit takes some ten steps, so the number of Spark jobs
depends neither on the penalties nor on the folds. Only the sums, whose size
is set by the number of features, reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.names import column

# Passes over the rows after which a search that has not settled fails.
MAX_PASSES = 200


def _row_sums(batches: Iterable[pa.RecordBatch], fits: list[tuple[int, np.ndarray]]) -> Iterator[pa.RecordBatch]:
    """Log-loss, gradient and Hessian of each (left-out fold, coefficients) over the rows of one task."""
    size = len(fits[0][1])
    total = np.zeros((len(fits), 1 + size + size * size))
    for batch in batches:
        label, fold, *features = (values.to_numpy(zero_copy_only=False) for values in batch.columns)
        rows = np.column_stack([*features, np.ones(len(label))])
        for left_out in {k for k, _ in fits}:
            used = fold != left_out
            x, y = rows[used], label[used]
            for number, (k, coefficients) in enumerate(fits):
                if k != left_out:
                    continue
                margin = x @ coefficients
                loss = np.logaddexp(0.0, -margin)
                p = np.exp(-loss)
                total[number, 0] += (loss + (1.0 - y) * margin).sum()
                total[number, 1:size + 1] += x.T @ (p - y)
                total[number, size + 1:] += (x.T @ (x * (p * (1.0 - p))[:, None])).ravel()
    yield pa.RecordBatch.from_pydict({"sums": pa.array([total.tobytes()], pa.binary())})


def fit_folds(
    folded: DataFrame, features: list[str], label: str, fits: list[tuple[float, int]], tol: float
) -> list[np.ndarray]:
    """Coefficients and, last, the intercept for each (C, left-out fold).

    ``folded`` should be persisted, since every pass scans it; absent features
    count as 0. The training rows of each fit must hold both classes.
    """
    numbers = [F.coalesce(column(c).cast("double"), F.lit(0.0)).alias(f"f{i}") for i, c in enumerate(features)]
    rows = folded.select(F.col(label).cast("double").alias("label"), "fold", *numbers)
    size = len(features) + 1
    penalised = np.append(np.ones(size - 1), 0.0)
    points = [np.zeros(size) for _ in fits]
    reached = [(np.inf, point) for point in points]
    searching = list(range(len(fits)))
    for _ in range(MAX_PASSES):
        if not searching:
            return points
        tried = [(fits[i][1], points[i]) for i in searching]
        parts = rows.mapInArrow(lambda batches, tried=tried: _row_sums(batches, tried), "sums binary")
        sums = parts.rdd.map(lambda row: np.frombuffer(row[0])).treeReduce(np.add).reshape(len(tried), -1)
        unsettled = []
        for i, found in zip(searching, sums):
            C, point = fits[i][0], points[i]
            value = C * found[0] + 0.5 * (penalised * point) @ point
            if not np.isfinite(value):
                raise ValueError("features must be finite numbers")
            if value > reached[i][0] * (1.0 + 1e-12):
                # The step went too far; try half of it.
                points[i] = (point + reached[i][1]) / 2.0
                unsettled.append(i)
                continue
            reached[i] = (value, point)
            gradient = C * found[1:size + 1] + penalised * point
            step = np.linalg.solve(C * found[size + 1:].reshape(size, size) + np.diag(penalised), gradient)
            points[i] = point - step
            # Half of this product is what the objective can still fall by.
            if gradient @ step > tol * value:
                unsettled.append(i)
        searching = unsettled
    raise RuntimeError(f"logistic regression did not settle in {MAX_PASSES} passes")
