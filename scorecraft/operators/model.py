"""The penalised logistic regression behind the scorecard."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft import TARGET
from scorecraft.functions import sqltext as sq


def block_sums(rows: DataFrame, columns: Sequence[str], size: int, of_block: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all rows of ``size`` figures that ``of_block`` finds for a block of them at once.

    A block is a matrix with one column of doubles for each of ``columns``. Tasks add up their blocks and Spark
    adds up the tasks, so only the ``size`` sums reach the driver.
    """
    def added(batches):
        total = np.zeros(size)
        for batch in batches:
            total += of_block(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
        yield pa.RecordBatch.from_arrays([pa.array([v]) for v in total], [f"s{i}" for i in range(size)])

    parts = rows.select(*(F.col(sq.ident(c)).cast("double") for c in columns)).mapInArrow(
        added, ", ".join(f"s{i} double" for i in range(size)))
    return np.array(parts.agg(*(F.sum(f"s{i}") for i in range(size))).first(), dtype=float)


def _moments(encoded: DataFrame, features: Sequence[str], label: str, beta: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
    """Gradient and Hessian of the summed log loss at ``beta`` (intercept first), and the loss,
    from one aggregation over the rows: 1 + k + k(k + 1) / 2 sums for k coefficients."""
    k = len(beta)
    upper = np.triu_indices(k)

    def of_block(block):
        x, y = np.column_stack([np.ones(len(block)), block[:, :-1]]), block[:, -1]
        z = x @ beta
        small = np.exp(-np.abs(z))
        p = np.where(z >= 0, 1.0, small) / (1.0 + small)
        hessian = (x * (p * (1.0 - p))[:, None]).T @ x
        # log(1 + exp(z)) - y z, written to stay finite for large |z|.
        loss = np.sum(np.maximum(z, 0.0) + np.log1p(small) - y * z)
        return np.concatenate([x.T @ (p - y), hessian[upper], [loss]])

    sums = block_sums(encoded, [*features, label], k + len(upper[0]) + 1, of_block)
    h = np.zeros((k, k))
    h[upper] = sums[k:-1]
    return sums[:k], np.triu(h) + np.triu(h, 1).T, float(sums[-1])


def correlations(encoded: DataFrame, features: Sequence[str], means: Sequence[float]) -> np.ndarray:
    """Pearson correlation of every two columns, given their means, from one pass over the rows."""
    k, centre = len(features), np.array(means, dtype=float)

    def of_block(block):
        x = block - centre
        return np.concatenate([(x.T @ x).ravel(), x.sum(axis=0), [len(x)]])

    sums = block_sums(encoded, features, k * k + k + 1, of_block)
    rest = sums[k * k:-1]  # What rounding has left of the means.
    cov = sums[:k * k].reshape(k, k) - np.outer(rest, rest) / sums[-1]
    spread = np.sqrt(np.diag(cov))
    return np.clip(cov / np.outer(spread, spread), -1.0, 1.0)


def fit_logistic(encoded: DataFrame, features: Sequence[str], label: str = TARGET,
                 max_iter: int = 100, tol: float = 1e-9,
                 start: tuple[float, dict[str, float]] | None = None) -> tuple[float, list[float], int]:
    """Minimise ``sum(log loss) + |w|^2 / 2`` with an unpenalised intercept on unscaled columns.

    Newton's method: each step is one distributed aggregation of the gradient and Hessian (the
    rows never leave the executors; only k + 1 + (k + 1)(k + 2) / 2 numbers reach the driver) and a
    (k + 1)-sized solve. The objective is strictly convex, so steps are damped only when they fail
    to decrease it; iteration stops when every gradient component is below ``tol * n``. A fit on similar rows can
    lend its intercept and coefficients as ``start``, which saves steps.
    Returns (intercept, coefficients in ``features`` order, training rows).
    """
    stats = encoded.agg(F.count(F.lit(1)).alias("n"), F.sum(F.col(label).cast("double")).alias("bad")).first()
    n, bad = int(stats["n"]), float(stats["bad"] or 0.0)
    if n == 0:
        raise ValueError("no training rows")
    if bad == 0 or bad == n:
        raise ValueError("the target needs both classes to train")
    k = len(features)
    beta = np.zeros(k + 1)
    beta[0] = math.log(bad / (n - bad))
    if start:
        beta[:] = [start[0], *(start[1].get(f, 0.0) for f in features)]
    penalty = np.ones(k + 1)
    penalty[0] = 0.0

    def objective(moments, b):
        return moments[2] + 0.5 * float(np.sum(penalty * b * b))

    cur = _moments(encoded, features, label, beta)
    for _ in range(max_iter):
        g = cur[0] + penalty * beta
        if np.max(np.abs(g)) < tol * n:
            break
        step = np.linalg.solve(cur[1] + np.diag(penalty), g)
        f0, t = objective(cur, beta), 1.0
        cand = beta - step
        nxt = _moments(encoded, features, label, cand)
        # A full step is taken unless it clearly raises the objective; then it is halved.
        while objective(nxt, cand) > f0 + 1e-12 * abs(f0) and t > 1e-6:
            t *= 0.5
            cand = beta - t * step
            nxt = _moments(encoded, features, label, cand)
        moved = float(np.max(np.abs(cand - beta)))
        beta, cur = cand, nxt
        if moved < 1e-14 * max(1.0, float(np.max(np.abs(beta)))):
            break
    return float(beta[0]), [float(c) for c in beta[1:]], n


def log_odds(intercept: float, terms: Sequence[tuple[float, Column]]) -> Column:
    """``intercept + sum(coefficient * value)``, summed in the given order."""
    z = F.lit(float(intercept))
    for coef, col in terms:
        z = z + F.lit(float(coef)) * col
    return z


def probability(z: Column) -> Column:
    """Logistic function ``1 / (1 + exp(-z))``."""
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-z))


def objective_gradient(encoded: DataFrame, features: Sequence[str], intercept: float,
                       coefs: Sequence[float], label: str = TARGET) -> list[float]:
    """Gradient of the penalised objective at (intercept, coefs), in one distributed aggregation."""
    p = probability(log_odds(intercept, list(zip(coefs, [F.col(f) for f in features]))))
    r = p - F.col(label)
    row = encoded.agg(F.sum(r).alias("b"), *[F.sum(r * F.col(f)).alias(f"g{i}") for i, f in enumerate(features)]).first()
    return [float(row["b"])] + [float(row[f"g{i}"]) + c for i, c in enumerate(coefs)]
