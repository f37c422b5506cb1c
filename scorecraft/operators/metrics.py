"""Validation metrics on scored rows: ROC AUC, score deciles, decile KS, gains table and PSI.

Every metric first reduces the rows to one row per distinct score (per group) with its good and bad
counts, so the ordered steps work on distinct scores. Optional group keys (sample side, model,
month) give one result per group from a single job. Cut points (deciles, percentile edges) are a
handful of doubles per group; they are computed exactly, kept on the driver under a checked bound
and applied back as literal arrays, so the scored rows are never joined to them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scorecraft.operators.ordered import exact_quantiles_dict, quantile_table, running_totals
from scorecraft.session import stored

PSI_EPS = 1e-6
SCORE_DECIMALS = 9
MAX_EDGE_GROUPS = 10_000


def with_row(df: DataFrame, small: DataFrame, how: str = "inner") -> DataFrame:
    """Attach every row of a one-row table to every row of ``df`` through a constant equi-join key;
    the one-row side is broadcast."""
    return df.withColumn("_k", F.lit(0)).join(F.broadcast(small.withColumn("_k", F.lit(0))), "_k", how).drop("_k")


def rounded_score(c: Column) -> Column:
    """Scores are compared after rounding to 9 decimals, so that equal scores tie everywhere."""
    return F.round(c, SCORE_DECIMALS)


def score_counts(scored: DataFrame, keys: Sequence[str], score: str, label: str) -> DataFrame:
    """One row per (keys, distinct score): total, bad and good rows."""
    return scored.groupBy(*keys, F.col(score).alias("score")).agg(
        F.count(F.lit(1)).alias("total"), F.sum(label).cast("long").alias("bad")
    ).withColumn("good", F.col("total") - F.col("bad"))


def _lit_array(values: Sequence[float]) -> Column:
    return F.array(*[F.lit(float(x)) for x in values])


def group_edges(keys: Sequence[str], edges: dict[tuple, list[float]]) -> Column:
    """The edge array of the row's group, as literals; null for a group without edges."""
    if not keys:
        e = edges.get(())
        return _lit_array(e) if e is not None else F.lit(None).cast("array<double>")
    expr = None
    for key, e in edges.items():
        cond = None
        for k, v in zip(keys, key):
            c = F.col(k) == F.lit(v)
            cond = c if cond is None else cond & c
        expr = F.when(cond, _lit_array(e)) if expr is None else expr.when(cond, _lit_array(e))
    return F.lit(None).cast("array<double>") if expr is None else expr


def roc_auc(scored: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "loan_status") -> DataFrame:
    """Exact AUC with ties counting one half: sum over distinct scores s of
    ``bad_s * (good below s + good_s / 2)`` over ``bad * good``. Returns keys, auc, bad, good."""
    return auc_from_counts(score_counts(scored, keys, score, label), keys)


def auc_from_counts(counts: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``roc_auc`` from the distinct-score table of ``score_counts``."""
    rows, _ = running_totals(counts, keys, ["score"], ["good"])
    gkeys = list(keys)
    terms = rows.select(
        *gkeys,
        (F.col("bad").cast("double") * ((F.col("cum_good") - F.col("good")) + F.col("good") / 2.0)).alias("_t"),
        "bad", "good",
    )
    agg = terms.groupBy(*gkeys).agg(F.sum("_t").alias("_t"), F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    auc = F.when((F.col("bad") > 0) & (F.col("good") > 0), F.col("_t") / (F.col("bad").cast("double") * F.col("good")))
    return agg.select(*gkeys, auc.alias("auc"), F.coalesce("bad", F.lit(0)).cast("long").alias("bad"),
                      F.coalesce("good", F.lit(0)).cast("long").alias("good"))


def approx_roc_auc(scored: DataFrame, score: str = "score", label: str = "loan_status", bins: int = 10000) -> DataFrame:
    """AUC through at most ``bins`` thresholds: approximate quantile cut points from a bounded
    sketch, each row placed by binary search among them, and pairs in one interval counted one
    half. bad and good are exact."""
    from pyspark.ml.feature import Bucketizer

    r = scored.agg(F.percentile_approx(score, [i / bins for i in range(1, bins)], 10 * bins).alias("_c")).first()
    cuts = sorted({float(c) for c in (r["_c"] or [0.0])})  # an empty sample still needs one cut
    splits = [float("-inf")] + cuts + [float("inf")]
    tagged = Bucketizer(splits=splits, inputCol=score, outputCol="_score", handleInvalid="keep").transform(
        scored.select(F.col(score).cast("double").alias(score), label))
    return roc_auc(tagged, (), "_score", label)


def decile_edges(counts: DataFrame, keys: Sequence[str], q: int = 10) -> dict[tuple, list[float]]:
    """Distinct interpolated score quantiles at i / q per group (one group per key tuple)."""
    qs = exact_quantiles_dict(counts, keys, "score", "total", [(i, q) for i in range(q + 1)])
    if len(qs) > MAX_EDGE_GROUPS:
        raise ValueError(f"{len(qs)} groups of decile edges are too many to keep as literals")
    return {g: sorted(set(v)) for g, v in qs.items()}


def decile_of(score: Column, edges: Column) -> Column:
    """Right-closed bin of the score among ascending edges, bin 0 also holding the minimum."""
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.when(F.size(edges) < 2, F.lit(0)).otherwise(F.size(F.filter(inner, lambda e: e < score)))


def deciles_from_counts(counts: DataFrame, keys: Sequence[str], edges: dict[tuple, list[float]]) -> DataFrame:
    e = group_edges(keys, edges)
    tagged = counts.withColumn("_edges", e).withColumn("decile", decile_of(F.col("score"), F.col("_edges")))
    out = tagged.groupBy(*keys, "decile").agg(
        F.first("_edges").alias("_edges"),
        F.sum("total").alias("total"), F.sum("bad").alias("bad"), F.sum("good").alias("good"),
    )
    return out.select(
        *keys, F.col("decile").cast("int").alias("decile"),
        F.col("_edges")[F.col("decile")].alias("lower"),
        F.coalesce(F.try_element_at("_edges", F.col("decile") + 2), F.col("_edges")[F.col("decile")]).alias("upper"),
        F.col("total").cast("long").alias("total"), F.col("bad").cast("long").alias("bad"),
        F.col("good").cast("long").alias("good"),
        (F.size("_edges") >= 2).alias("_cut"),
    )


def score_deciles(scored: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "loan_status",
                  q: int = 10) -> DataFrame:
    """Total, bad and good rows per score decile (cut at the group's own quantiles, repeated cuts dropped)."""
    counts = score_counts(scored, keys, score, label).transform(stored)
    return deciles_from_counts(counts, keys, decile_edges(counts, keys, q))


def gains_table(deciles: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Cumulative bad and good shares per decile, lowest score first, and their gap (one small
    window per group over at most ten rows)."""
    part = Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))
    w_cum = part.orderBy("decile").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cb = F.try_divide(F.sum("bad").over(w_cum).cast("double"), F.sum("bad").over(part))
    cg = F.try_divide(F.sum("good").over(w_cum).cast("double"), F.sum("good").over(part))
    return deciles.select(
        *keys, "decile", "total", "bad", "good",
        (F.col("bad") / F.col("total")).alias("bad_rate"),
        cb.alias("cum_bad_share"), cg.alias("cum_good_share"), "_cut",
    ).withColumn("gap", F.abs(F.col("cum_bad_share") - F.col("cum_good_share")))


def ks_from_gains(gains: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    agg = gains.groupBy(*keys).agg(
        F.max("gap").alias("_ks"), F.bool_and("_cut").alias("_cut"),
        F.sum("bad").alias("_b"), F.sum("good").alias("_g"),
        F.min_by("decile", F.struct(-F.col("gap"), F.col("decile"))).alias("_at"),
    )
    ok = F.col("_cut") & (F.col("_b") > 0) & (F.col("_g") > 0)
    return agg.select(*keys, F.when(ok, F.col("_ks")).alias("ks"), F.when(ok, F.col("_at")).cast("int").alias("at_decile"))


def ks_statistic(scored: DataFrame, keys: Sequence[str] = (), score: str = "score", label: str = "loan_status") -> DataFrame:
    """Decile KS per group: the largest gap between cumulative bad and good shares, and the lowest
    decile reaching it; null for a constant score or a one-class group."""
    return ks_from_gains(gains_table(score_deciles(scored, keys, score, label), keys), keys)


def approx_ks(scored: DataFrame, score: str = "score", label: str = "loan_status",
              accuracy: int = 100_000) -> DataFrame:
    """Decile KS with decile edges from a bounded quantile sketch; ends are the exact min and max."""
    probs = [i / 10 for i in range(1, 10)]
    r = scored.agg(F.min(score).alias("lo"), F.max(score).alias("hi"),
                   F.percentile_approx(score, probs, accuracy).alias("mid")).first()
    edges = {} if r["lo"] is None else {(): sorted({float(r["lo"]), *map(float, r["mid"]), float(r["hi"])})}
    counts = score_counts(scored, (), score, label)
    return ks_from_gains(gains_table(deciles_from_counts(counts, (), edges)))


def split_metrics(counts: DataFrame, keys: Sequence[str] = (), q: int = 10) -> DataFrame:
    """Per ``keys`` group: AUC and decile KS on each ``sample`` side, and PSI of test against train.

    ``counts`` are the ``score_counts`` by ``keys`` and ``sample``, stored, as they are read several times. One
    ordered pass finds the quantiles that serve both as decile cuts (repeats dropped) and as PSI edges (repeats
    kept), and the rows themselves are not read again.
    """
    keys, sk = list(keys), [*keys, "sample"]
    qs = exact_quantiles_dict(counts, sk, "score", "total", [(i, q) for i in range(q + 1)])
    if len(qs) > MAX_EDGE_GROUPS:
        raise ValueError(f"{len(qs)} groups of percentile edges are too many to keep as literals")
    deciles = deciles_from_counts(counts, sk, {g: sorted(set(v)) for g, v in qs.items()})
    per_side = auc_from_counts(counts, sk).join(ks_from_gains(gains_table(deciles, sk), sk), sk, "full")
    wide = per_side.groupBy(*keys).agg(*(
        F.max(F.when(F.col("sample") == side, F.col(c))).alias(f"{c}_{side}") for c in ("auc", "ks") for side in ("train", "test")))
    train, test = (counts.filter(F.col("sample") == side) for side in ("train", "test"))
    edges = {g[:-1]: v for g, v in qs.items() if g[-1] == "train"}
    psis = psi_by_group(psi_shares(train, test, keys, keys, edges, "score", q, "total"), keys).select(*keys, "psi")
    return wide.join(psis, keys, "left") if keys else with_row(wide, psis, how="left")


def edges_by_group(expected: DataFrame, keys: Sequence[str], score: str = "score",
                   buckets: int = 10) -> dict[tuple, list[float]]:
    """Interpolated percentiles at k / buckets (repeats kept) of the expected sample per group.

    Each group yields ``buckets + 1`` doubles; the number of groups is checked, so what reaches the
    driver has a proven bound.
    """
    counts = expected.groupBy(*keys, F.col(score).alias("score")).agg(F.count(F.lit(1)).alias("total"))
    qs = exact_quantiles_dict(counts, keys, "score", "total", [(k, buckets) for k in range(buckets + 1)])
    if len(qs) > MAX_EDGE_GROUPS:
        raise ValueError(f"{len(qs)} groups of percentile edges are too many to keep as literals")
    return qs


def approx_edges_by_group(expected: DataFrame, keys: Sequence[str], score: str = "score", buckets: int = 10,
                          accuracy: int = 100_000) -> dict[tuple, list[float]]:
    """Percentile edges from a mergeable sketch (rank error about 1 / accuracy); ends are exact."""
    probs = [k / buckets for k in range(1, buckets)]
    qs = expected.groupBy(*keys).agg(
        F.min(score).alias("_lo"), F.max(score).alias("_hi"),
        F.percentile_approx(score, probs, accuracy).alias("_mid"),
    )
    n = qs.count()
    if n > MAX_EDGE_GROUPS:
        raise ValueError(f"{n} groups of percentile edges are too many to keep as literals")
    return {
        tuple(r[k] for k in keys): [float(r["_lo"])] + [float(x) for x in r["_mid"]] + [float(r["_hi"])]
        for r in qs.collect()
    }


def bucket_in(score: Column, edges: Column, buckets: int = 10) -> Column:
    """Bucket k is [e_k, e_k+1); the last bucket is closed at both ends; outside the range is null."""
    upper = F.slice(edges, 2, buckets)
    k = F.least(F.size(F.filter(upper, lambda e: e <= score)), F.lit(buckets - 1))
    return F.when((score >= edges[0]) & (score <= edges[buckets]), k)


def psi_shares(expected: DataFrame, actual: DataFrame, expected_keys: Sequence[str], actual_keys: Sequence[str],
               edges: dict[tuple, list[float]], score: str = "score", buckets: int = 10,
               total: str | None = None) -> DataFrame:
    """Expected and actual shares per bucket of each group's expected percentiles.

    ``actual_keys`` must contain ``expected_keys``. Every bucket of every actual group appears, so an
    empty actual bucket still contributes its term. Values outside the expected range fall in no
    bucket but stay in the denominator. Both samples are reduced to counts per (group, bucket)
    before anything is joined. Where a row stands for several, ``total`` names the column that says how many.
    """
    n = F.sum(total) if total else F.count(F.lit(1))
    ek, ak = list(expected_keys), list(actual_keys)
    e_col = group_edges(ek, edges)
    exp_counts = expected.groupBy(*ek, bucket_in(F.col(score), e_col, buckets).alias("bucket")).agg(
        n.alias("_ne"))
    n_exp = exp_counts.groupBy(*ek).agg(F.sum("_ne").alias("n_expected"))
    act_counts = actual.groupBy(*ak, bucket_in(F.col(score), e_col, buckets).alias("bucket")).agg(
        n.alias("_na"))
    n_act = act_counts.groupBy(*ak).agg(F.sum("_na").alias("n_actual"))
    grid = n_act.select(*ak, "n_actual", F.explode(F.sequence(F.lit(0), F.lit(buckets - 1))).alias("bucket"))
    out = grid.join(act_counts.filter(F.col("bucket").isNotNull()), [*ak, "bucket"], "left")
    out = out.join(exp_counts.filter(F.col("bucket").isNotNull()), [*ek, "bucket"], "left")
    out = out.join(n_exp, ek, "inner") if ek else with_row(out, n_exp)
    return out.select(
        *ak, "bucket",
        e_col[F.col("bucket")].alias("lower"), e_col[F.col("bucket") + 1].alias("upper"),
        (F.coalesce("_ne", F.lit(0)) / F.col("n_expected")).alias("expected_share"),
        (F.coalesce("_na", F.lit(0)) / F.col("n_actual")).alias("actual_share"),
        F.col("n_expected").cast("long").alias("n_expected"), F.col("n_actual").cast("long").alias("n_actual"),
    )


def psi_by_group(shares: DataFrame, keys: Sequence[str]) -> DataFrame:
    """PSI per group from its bucket shares, with both sample sizes."""
    a, e = F.col("actual_share"), F.col("expected_share")
    term = (a - e) * F.log((a + PSI_EPS) / (e + PSI_EPS))
    return shares.groupBy(*keys).agg(
        F.sum(term).alias("psi"), F.first("n_expected").alias("n_expected"), F.first("n_actual").alias("n_actual"))


def psi_of_groups(expected: DataFrame, actual: DataFrame, keys: Sequence[str], period: str,
                  score: str = "score", buckets: int = 10) -> DataFrame:
    """PSI of every group and period of ``actual`` against the group's own rows of ``expected``.

    Works for any number of groups: their percentile edges are a table that is joined. Returns keys,
    period, n, n_expected and psi, which is null for a group without expected rows.
    """
    keys = list(keys)
    reduced = lambda df, by: df.groupBy(*by, F.col(score).alias("score")).agg(F.count("*").alias("total"))
    before = reduced(expected, keys).transform(stored)
    edges = quantile_table(before, keys, "score", "total", buckets).transform(stored)

    def shares(counts: DataFrame, by: list[str], n: str, out: str) -> DataFrame:
        placed = counts.join(edges, keys, "left").withColumn("_bucket", bucket_in(F.col("score"), F.col("edges"), buckets))
        held = [F.sum(F.when(F.col("_bucket") == k, F.col("total")).otherwise(0)) for k in range(buckets)]
        return placed.groupBy(*by).agg(F.sum("total").alias(n), F.array(*(h / F.sum("total") for h in held)).alias(out))

    now = shares(reduced(actual, [*keys, period]), [*keys, period], "n", "_a")
    both = now.join(shares(before, keys, "n_expected", "_e"), keys, "left")
    terms = F.zip_with("_a", "_e", lambda a, e: (a - e) * F.log((a + PSI_EPS) / (e + PSI_EPS)))
    return both.select(*keys, period, "n", F.coalesce("n_expected", F.lit(0)).cast("long").alias("n_expected"),
                       F.aggregate(terms, F.lit(0.0), lambda x, y: x + y).alias("psi"))
