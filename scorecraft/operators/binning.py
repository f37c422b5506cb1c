"""Fitting and applying numeric bins.

Fitting works on the long table of distinct ``(feature, value)`` pairs with their counts, so one
aggregation serves every numeric feature and the cost of the order statistics grows with the number
of distinct values rather than rows. The fitted edges are a handful of doubles per feature; they go
to the driver and come back as literal ``CASE WHEN`` chains, which stay inside whole-stage codegen.

Bins are right-closed ``(lower, upper]``; in training the first bin also holds its lower edge.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.functions.columns import nan_to_null
from scorecraft.operators.ordered import exact_quantiles
from scorecraft.operators.prepare import long_form
from scorecraft.session import stored

DEFAULT_Q = 10


@dataclass
class BinSpec:
    """Fitted bins of one numeric feature."""

    feature: str
    method: str  # quantile, equal_width or skip
    edges: list[float] = field(default_factory=list)  # exact, ascending
    median: float | None = None
    distinct: int = 0

    @property
    def n_bins(self) -> int:
        return max(len(self.edges) - 1, 0)


def value_counts(df: DataFrame, features: Sequence[str], label: str | None = None, by: Sequence[str] = ()) -> DataFrame:
    """Distinct ``(feature, value)`` pairs with their row counts ``n``; null values kept as one group each.
    With a ``label``, ``bad`` is its sum over the rows. Columns ``by`` are counted apart."""
    bad = [F.sum(label).cast("long").alias("bad")] if label else []
    return long_form(df, features, [*by, *([label] if label else [])]).groupBy(*by, "feature", "value").agg(F.count(F.lit(1)).alias("n"), *bad)


def medians(counts: DataFrame) -> DataFrame:
    """Exact median of the non-null values (mean of the middle two for an even count) and null count per feature."""
    nonnull = counts.filter(F.col("value").isNotNull())
    med = exact_quantiles(nonnull, ["feature"], "value", "n", [(1, 2)], "_m", midpoint_mean=True)
    nulls = counts.groupBy("feature").agg(
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("long").alias("filled")
    )
    return nulls.join(med, "feature", "left").select("feature", F.col("_m")[0].alias("median"), "filled")


def filled_counts(counts: DataFrame, med: DataFrame) -> DataFrame:
    """Value counts after nulls take the feature's median; an all-null feature keeps no values."""
    fills = med.filter(F.col("median").isNotNull() & (F.col("filled") > 0)).select(
        "feature", F.col("median").alias("value"), F.col("filled").alias("n")
    )
    return (
        counts.filter(F.col("value").isNotNull())
        .unionByName(fills)
        .groupBy("feature", "value")
        .agg(F.sum("n").alias("n"))
    )


def quantile_edges(filled: DataFrame, q: int = DEFAULT_Q) -> DataFrame:
    """Exact ``q``-quantile edges per feature with repeated edges removed: ``(feature, edges)``."""
    qs = exact_quantiles(filled, ["feature"], "value", "n", [(i, q) for i in range(q + 1)], "_e")
    return qs.select("feature", F.array_distinct("_e").alias("edges"))


def approx_quantile_edges(filled_long: DataFrame, q: int = DEFAULT_Q, rel_error: float = 0.001) -> DataFrame:
    """Quantile edges from a mergeable sketch over the (median-filled) rows ``(feature, value)``.

    Each inner edge is a value present in the column whose rank is within ``rel_error * n`` of the
    exact position; the ends are the exact minimum and maximum. The sketch is built map-side and
    merged, so no task holds more than its bounded summary.
    """
    probs = [i / q for i in range(1, q)]
    accuracy = int(np.ceil(10.0 / rel_error))
    agg = filled_long.groupBy("feature").agg(
        F.min("value").alias("_lo"),
        F.max("value").alias("_hi"),
        F.percentile_approx("value", probs, accuracy).alias("_mid"),
    )
    return agg.select(
        "feature", F.array_distinct(F.concat(F.array("_lo"), "_mid", F.array("_hi"))).alias("edges")
    )


def equal_width_edges(lo: float, hi: float, k: int) -> list[float]:
    """``k`` equal-width bins over [lo, hi]; the first edge is lowered by 0.1% of the range and the
    last edge is the maximum itself."""
    if k <= 0 or lo is None or hi is None or lo == hi:
        return []
    span = hi - lo
    edges = [lo + i * span / k for i in range(k + 1)]
    edges[0] = lo - 0.001 * span
    edges[-1] = hi
    return edges


def profile_filled(filled: DataFrame) -> DataFrame:
    """Distinct count, minimum and maximum per feature after filling."""
    return filled.groupBy("feature").agg(
        F.count("value").alias("distinct"), F.min("value").alias("lo"), F.max("value").alias("hi")
    )


def fit_bins(df: DataFrame, features: Sequence[str], q: int = DEFAULT_Q,
             counts: DataFrame | None = None) -> dict[str, BinSpec]:
    """Choose and fit bins per numeric feature.

    Nulls are filled with the exact median. A feature with at most one distinct value after
    filling is skipped; fewer than ``q`` distinct values give that many equal-width bins; otherwise
    up to ``q`` quantile bins with repeated edges dropped. Only per-feature summaries reach the
    driver.
    """
    counts = counts if counts is not None else value_counts(df, features).transform(stored)
    med = medians(counts)
    filled = filled_counts(counts, med).transform(stored)
    prof = profile_filled(filled)
    qe = quantile_edges(filled, q)
    summary = {
        r["feature"]: r
        for r in med.join(prof, "feature", "left").join(qe, "feature", "left").collect()
    }
    specs: dict[str, BinSpec] = {}
    for f in features:
        r = summary.get(f)
        d = int(r["distinct"] or 0) if r is not None else 0
        median = r["median"] if r is not None else None
        if d <= 1:
            specs[f] = BinSpec(f, "skip", [], median, d)
        elif d < q:
            specs[f] = BinSpec(f, "equal_width", equal_width_edges(r["lo"], r["hi"], d), median, d)
        else:
            edges = list(r["edges"] or [])
            if len(edges) < 2:
                # Repeated edges can collapse the quantiles; fall back to q equal-width bins.
                specs[f] = BinSpec(f, "equal_width", equal_width_edges(r["lo"], r["hi"], q), median, d)
            else:
                specs[f] = BinSpec(f, "quantile", edges, median, d)
    return specs


def round_edge(x: float, precision: int) -> float:
    """Round to ``precision`` decimals, or to ``precision`` significant digits when 0 < |x| < 1,
    rounding half to even on the scaled value."""
    if x == 0 or not np.isfinite(x):
        return x
    frac, whole = np.modf(x)
    if whole == 0:
        digits = -int(np.floor(np.log10(abs(frac)))) - 1 + precision
    else:
        digits = precision
    scale = 10.0 ** digits
    return float(np.rint(x * scale) / scale)


def edge_precision(edges: Sequence[float], base: int = 3) -> int:
    """Smallest precision from ``base`` to 19 at which the rounded edges are all different."""
    for p in range(base, 20):
        if len({round_edge(e, p) for e in edges}) == len(edges):
            return p
    return base


def published_edges(spec: BinSpec) -> tuple[list[float], int]:
    """The rounded edges that test and scored rows are binned on, and their precision."""
    if spec.n_bins == 0:
        return [], 0
    p = edge_precision(spec.edges)
    pub = [round_edge(e, p) for e in spec.edges]
    if spec.method == "quantile":
        pub[0] = pub[0] - 10 ** (-p)
    return pub, p


def bin_rows(specs: dict[str, BinSpec]) -> list[tuple]:
    """One tuple per (feature, bin): bin, published and exact edges, method, precision, median."""
    rows = []
    for f, s in specs.items():
        pub, p = published_edges(s)
        for i in range(s.n_bins):
            rows.append((f, i, pub[i], pub[i + 1], s.edges[i], s.edges[i + 1], s.method, p, s.median))
    return rows


def published_bin(value: Column, lowers: Sequence[float], uppers: Sequence[float]) -> Column:
    """Bin number of the level with ``lower < value <= upper``; null for null, NaN or no match."""
    v = nan_to_null(value.cast("double"))
    expr = F.when(v.isNull(), F.lit(None).cast("int"))
    for i, (lo, hi) in enumerate(zip(lowers, uppers)):
        expr = expr.when((v > lo) & (v <= hi), F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))
