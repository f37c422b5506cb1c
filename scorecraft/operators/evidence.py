"""Weight of Evidence: level counts, WOE, Information Value, monotonicity and re-binning.

Every statistic here comes from one count table ``(feature, level, total, bad, good)``: texts are counted
in a pass over the rows, and bins add up the counts of the distinct values that they were fitted on. WOE, IV, bad rates, monotonicity and the constant-feature
check are small computations over that table, so the number of scans does not grow with the
number of features.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft import TARGET
from scorecraft.functions import isotonic
from scorecraft.functions import sqltext as sq
from scorecraft.operators.binning import BinSpec

IV_EPS = 1e-6


def bin_counts(values: DataFrame, specs: dict[str, BinSpec]) -> DataFrame:
    """Total, bad and good rows per numeric feature and training bin, from the counts of its distinct values.

    Missing values take the median; bins lie on exact edges and are written as text.
    """
    fitted = {f: s for f, s in specs.items() if s.method != "skip"}
    of = lambda kind, by: F.try_element_at(F.create_map(*(c for f, v in by.items() for c in (F.lit(f), v.cast(kind)))), F.col("feature"))
    if not fitted:
        return values.select("feature", F.lit("").alias("level"), *(F.lit(0).cast("long").alias(c) for c in ("total", "bad", "good"))).limit(0)
    edges = of("array<double>", {f: F.array(*map(F.lit, s.edges)) for f, s in fitted.items()})
    rows = values.filter(F.col("feature").isin(*fitted)).select(
        "feature", F.coalesce("value", of("double", {f: F.lit(s.median) for f, s in fitted.items()})).alias("_v"), edges.alias("_edges"), "n", "bad")
    inner = F.slice("_edges", F.lit(2), F.size("_edges") - 2)
    level = F.when(F.col("_v").between(F.get("_edges", F.lit(0)), F.element_at("_edges", -1)), F.size(F.filter(inner, lambda e: e < F.col("_v"))))
    return rows.groupBy("feature", level.cast("string").alias("level")).agg(
        F.sum("n").alias("total"), F.sum("bad").alias("bad")).withColumn("good", F.col("total") - F.col("bad"))


def good_bad_counts(df: DataFrame, levels: list[tuple[str, Column]], label: str = TARGET, by: Sequence[str] = ()) -> DataFrame:
    """Total, bad and good rows per ``(feature, level)`` and columns ``by``, in one aggregation over all features."""
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), c.alias("level")) for f, c in levels]))
    return (
        df.select(*by, F.col(label).alias("_y"), pairs.alias("_p"))
        .groupBy(*by, F.col("_p.feature").alias("feature"), F.col("_p.level").alias("level"))
        .agg(F.count(F.lit(1)).alias("total"), F.sum("_y").cast("long").alias("bad"))
        .withColumn("good", F.col("total") - F.col("bad"))
    )


def woe_table(counts: DataFrame) -> DataFrame:
    """Smoothed WOE per non-null level: zero cells become 0.5, totals are taken after smoothing."""
    per_feature = Window.partitionBy("feature")
    g = F.when(F.col("good") == 0, F.lit(0.5)).otherwise(F.col("good").cast("double"))
    b = F.when(F.col("bad") == 0, F.lit(0.5)).otherwise(F.col("bad").cast("double"))
    return (
        counts.filter(F.col("level").isNotNull())
        .select("feature", "level", "good", "bad", g.alias("_g"), b.alias("_b"))
        .withColumn("_g_total", F.sum("_g").over(per_feature))
        .withColumn("_b_total", F.sum("_b").over(per_feature))
        .select("feature", "level", "good", "bad",
                F.log((F.col("_g") / F.col("_g_total")) / (F.col("_b") / F.col("_b_total"))).alias("woe"))
    )


def encoded_levels(counts: DataFrame, woe: DataFrame) -> DataFrame:
    """Each observed level with the value the training encoding gives it (0 for a null level)."""
    return counts.join(woe.select("feature", "level", "woe"), ["feature", "level"], "left").select(
        "feature", "level", "total", "bad", "good", F.coalesce("woe", F.lit(0.0)).alias("enc")
    )


def information_value(enc_levels: DataFrame) -> DataFrame:
    """IV per feature from rows grouped by encoded value, with raw (unsmoothed) shares."""
    grouped = enc_levels.groupBy("feature", "enc").agg(F.sum("good").alias("g"), F.sum("bad").alias("b"))
    per_feature = Window.partitionBy("feature")
    share_g = F.try_divide(F.col("g").cast("double"), F.sum("g").over(per_feature))
    share_b = F.try_divide(F.col("b").cast("double"), F.sum("b").over(per_feature))
    terms = grouped.select("feature", share_g.alias("G"), share_b.alias("B")).select(
        "feature",
        ((F.col("G") - F.col("B")) * F.log((F.col("G") + IV_EPS) / (F.col("B") + IV_EPS))).alias("t"),
    )
    return terms.groupBy("feature").agg(F.sum("t").alias("iv"))


def constant_check(enc_levels: DataFrame, features: Sequence[str]) -> DataFrame:
    """Minimum and maximum encoded value per feature; a feature is kept when they differ.
    A feature with no levels (skipped by binning) encodes as 0 everywhere."""
    mm = enc_levels.groupBy("feature").agg(F.min("enc").alias("min_woe"), F.max("enc").alias("max_woe"))
    spark = enc_levels.sparkSession
    order = spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    return (
        order.join(mm, "feature", "left")
        .select(
            "_pos", "feature",
            F.coalesce("min_woe", F.lit(0.0)).alias("min_woe"),
            F.coalesce("max_woe", F.lit(0.0)).alias("max_woe"),
        )
        .withColumn("kept", F.col("min_woe") < F.col("max_woe"))
        .orderBy("_pos")
        .drop("_pos")
    )


def bad_rates(counts: DataFrame, numeric: Sequence[str]) -> DataFrame:
    """Rows and default rate per observed training bin of each numeric feature."""
    return counts.filter(F.col("feature").isin(*numeric) & F.col("level").isNotNull()).select(
        "feature", F.col("level").cast("int").alias("bin"), F.col("total").alias("rows"),
        (F.col("bad") / F.col("total")).alias("bad_rate"), "bad",
    )


def monotonicity(rates: DataFrame) -> DataFrame:
    """Whether bad rates move one way across observed bins in bin order (non-strict, either way)."""
    w = Window.partitionBy("feature").orderBy("bin")
    diffs = rates.withColumn("_d", F.col("bad_rate") - F.lag("bad_rate").over(w))
    agg = diffs.groupBy("feature").agg(
        F.count(F.lit(1)).cast("int").alias("n_bins"),
        F.coalesce(F.bool_and(F.coalesce(F.col("_d") >= 0, F.lit(True))), F.lit(True)).alias("_up"),
        F.coalesce(F.bool_and(F.coalesce(F.col("_d") <= 0, F.lit(True))), F.lit(True)).alias("_down"),
        F.coalesce(F.bool_or(F.col("_d") > 0), F.lit(False)).alias("_some_up"),
        F.coalesce(F.bool_or(F.col("_d") < 0), F.lit(False)).alias("_some_down"),
    )
    direction = (
        F.when(F.col("_up") & F.col("_some_up"), "rising")
        .when(F.col("_down") & F.col("_some_down"), "falling")
        .when(F.col("_up") & F.col("_down"), "flat")
        .otherwise("none")
    )
    return agg.select("feature", "n_bins", (F.col("_up") | F.col("_down")).alias("monotonic"), direction.alias("direction"))


REBIN_SCHEMA = "feature string, new_bin int, first_bin int, last_bin int, rows long, bad_rate double, direction string"


def monotonic_rebin(rates: DataFrame) -> DataFrame:
    """Merge neighbouring observed bins so that bad rates become monotonic (weighted isotonic fit).

    Both directions are fitted with pool-adjacent-violators, the one with the lower weighted squared
    error is kept (rising on a tie) and neighbours with equal fitted rate merge. Each group is one
    feature's observed bins, at most the number of bins asked for, so the grouped Pandas step holds
    a bounded handful of rows whatever the data size. The helper module is shipped with the task,
    so executors need no copy of the package for this step.
    """
    cloudpickle.register_pickle_by_value(isotonic)
    return rates.select("feature", "bin", "rows", "bad").groupBy("feature").applyInPandas(
        isotonic.rebin_group, REBIN_SCHEMA)


def merged_specs(specs: dict[str, BinSpec], merged_rows: list) -> dict[str, BinSpec]:
    """New bin specs whose edges follow the merged groups; an unobserved bin joins the next group."""
    groups: dict[str, list] = {}
    for r in merged_rows:
        groups.setdefault(r["feature"], []).append(r)
    out = {}
    for f, s in specs.items():
        if s.method == "skip" or f not in groups:
            out[f] = s
            continue
        g = sorted(groups[f], key=lambda r: r["new_bin"])
        edges = [s.edges[0]] + [s.edges[r["first_bin"]] for r in g[1:]] + [s.edges[-1]]
        out[f] = BinSpec(f, s.method, edges, s.median, s.distinct)
    return out


@dataclass
class BinWoe:
    """WOE and (good, bad) counts per numeric training bin."""

    woe: dict[str, dict[int, float]] = field(default_factory=dict)
    counts: dict[tuple[str, int], tuple[int, int]] = field(default_factory=dict)

    @classmethod
    def from_table(cls, woe: DataFrame, specs: dict[str, BinSpec]) -> "BinWoe":
        """Read the bins of the WOE table; there are no more of them than the edges in ``specs``."""
        out = cls()
        for r in woe.filter(F.col("feature").isin(*specs)).collect() if specs else ():
            f, level = r["feature"], int(r["level"])
            out.counts[f, level] = (int(r["good"]), int(r["bad"]))
            out.woe.setdefault(f, {})[level] = float(r["woe"])
        return out


def training_bin_woe_sql(feature: str, spec: BinSpec, bins: BinWoe) -> str:
    """Encoded training value of a numeric feature as Spark SQL: the median-filled value on exact
    edges; anything outside, and every row of a skipped feature, is 0."""
    if spec.method == "skip":
        return "0.0D"
    woe = bins.woe.get(feature, {})
    levels = [(lo, hi, sq.double(woe.get(i, 0.0))) for i, (lo, hi) in enumerate(zip(spec.edges, spec.edges[1:]))]
    return sq.step(feature, levels, "0.0D", True, spec.median)
