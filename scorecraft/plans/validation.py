"""Validation and monitoring jobs: discrimination, stability and the acceptance rules.

Scores are rounded to 9 decimals before any metric, so that equal scores tie everywhere. Metrics
for several groups (train and test, models, months) run as one keyed job each rather than one job
per group.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from scorecraft.functions.bands import auc_band, iv_band, ks_band, psi_band
from scorecraft.functions.columns import utc_date
from scorecraft.operators import metrics as m
from scorecraft.operators import scoring as sc
from scorecraft.operators.evidence import IV_EPS
from scorecraft.operators.prepare import development_sample
from scorecraft.operators.sampling import hash_start, stratified_split
from scorecraft.plans.sql_fragments import DEV_CHAMPION_SCORES_SQL, REQUEST_CHAMPION_SCORES_SQL, psi_sql
from scorecraft.plans.scoring import (
    applications, champion_card, dev_scores, distinct_requests, published_cards, published_tables,
)
from scorecraft.session import stored

LABEL = "loan_status"


def _one_row(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Exactly one row: ``df``'s single row, or nulls when it has none."""
    return m.with_row(spark.range(1).select(), df, how="left")


def score_deciles(spark: SparkSession, base: str) -> DataFrame:
    s = dev_scores(spark, base, champion_card(spark, base))
    return m.score_deciles(s, (), "score", LABEL).select("decile", "lower", "upper", "total", "bad", "good")


def gains_table(spark: SparkSession, base: str) -> DataFrame:
    s = dev_scores(spark, base, champion_card(spark, base))
    return m.gains_table(m.score_deciles(s, (), "score", LABEL)).select(
        "decile", "total", "bad", "good", "bad_rate", "cum_bad_share", "cum_good_share", "gap")


def ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    s = dev_scores(spark, base, champion_card(spark, base))
    return _one_row(spark, m.ks_statistic(s, (), "score", LABEL)).select("ks", "at_decile")


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    s = dev_scores(spark, base, champion_card(spark, base))
    out = _one_row(spark, m.roc_auc(s, (), "score", LABEL))
    return out.select("auc", F.coalesce("bad", F.lit(0)).cast("long").alias("bad"),
                      F.coalesce("good", F.lit(0)).cast("long").alias("good"))


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    s = dev_scores(spark, base, champion_card(spark, base))
    out = _one_row(spark, m.approx_roc_auc(s, "score", LABEL))
    return out.select("auc", F.coalesce("bad", F.lit(0)).cast("long").alias("bad"),
                      F.coalesce("good", F.lit(0)).cast("long").alias("good"))


def approx_ks_statistic(spark: SparkSession, base: str) -> DataFrame:
    """Decile KS with decile edges from a bounded quantile sketch instead of an exact sort."""
    s = dev_scores(spark, base, champion_card(spark, base))
    return _one_row(spark, m.approx_ks(s, "score", LABEL)).select("ks", "at_decile")


def _request_scores(spark: SparkSession, base: str, card: sc.Scorecard) -> DataFrame:
    reqs = distinct_requests(spark, base)
    return reqs.select(
        "request_id", "request_ts", m.rounded_score(sc.pd_expr(card, reqs.columns)).alias("score")).transform(stored)


def psi_buckets(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    exp, act = dev_scores(spark, base, card), _request_scores(spark, base, card)
    edges = m.edges_by_group(exp, (), "score", 10)
    return m.psi_shares(exp, act, (), (), edges, "score", 10).select(
        "bucket", "lower", "upper", "expected_share", "actual_share")


def psi(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    exp, act = dev_scores(spark, base, card), _request_scores(spark, base, card)
    edges = m.edges_by_group(exp, (), "score", 10)
    out = _one_row(spark, m.psi_by_group(m.psi_shares(exp, act, (), (), edges, "score", 10), ()))
    return out.select("psi", F.coalesce("n_expected", F.lit(0)).cast("long").alias("n_expected"),
                      F.coalesce("n_actual", F.lit(0)).cast("long").alias("n_actual"))


def approx_score_psi(spark: SparkSession, base: str) -> DataFrame:
    """Score PSI of requests against development with sketch-based percentile edges."""
    card = champion_card(spark, base)
    exp, act = dev_scores(spark, base, card), _request_scores(spark, base, card)
    edges = m.approx_edges_by_group(exp, (), "score", 10)
    out = _one_row(spark, m.psi_by_group(m.psi_shares(exp, act, (), (), edges, "score", 10), ()))
    return out.select("psi", F.coalesce("n_expected", F.lit(0)).cast("long").alias("n_expected"),
                      F.coalesce("n_actual", F.lit(0)).cast("long").alias("n_actual"))


def split_sample(spark: SparkSession, base: str) -> DataFrame:
    """Development sample with ``sample`` = train or test (seeded stratified 70/30 split)."""
    d = development_sample(applications(spark, base)).select("*", hash_start("application_id", 42)).transform(stored)
    return stratified_split(d, "application_id", LABEL, 0.3, 42)


def model_scores(rows: DataFrame, cards: dict[int, sc.Scorecard], keep: list[str]) -> DataFrame:
    """Each row scored by every model: ``keep`` columns, model_id and rounded ``score``."""
    # Code for all models at once is too long for the JVM to compile, so each has a pass of its own.
    return reduce(DataFrame.unionByName, (
        rows.select(*keep, F.lit(mid).cast("long").alias("model_id"), m.rounded_score(sc.pd_expr(card)).alias("score"))
        for mid, card in sorted(cards.items())))


def split_metrics(scored: DataFrame, keys: list[str]) -> DataFrame:
    """Per ``keys`` group: auc and ks on each sample side, and psi of test against train. Reads ``scored`` once."""
    return m.split_metrics(m.score_counts(scored, [*keys, "sample"], "score", LABEL).transform(stored), keys)


def validate_model(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    rows = split_sample(spark, base)
    scored = rows.select("sample", LABEL, m.rounded_score(sc.pd_expr(card)).alias("score"))
    out = _one_row(spark, split_metrics(scored, []))
    return out.select("auc_train", "auc_test", "ks_train", "ks_test", "psi")


def validation_report(spark: SparkSession, base: str) -> DataFrame:
    v = validate_model(spark, base)
    rows = F.explode(F.array(*[
        F.struct(F.lit(name).alias("metric"), F.col(name).alias("value"), band(F.col(name)).alias("band"))
        for name, band in (("auc_train", auc_band), ("auc_test", auc_band), ("ks_train", ks_band),
                           ("ks_test", ks_band), ("psi", psi_band))
    ]))
    return v.select(rows.alias("r")).select("r.metric", "r.value", "r.band")


def overfit_gap(spark: SparkSession, base: str) -> DataFrame:
    v = validate_model(spark, base)
    rows = F.explode(F.array(
        F.struct(F.lit("auc").alias("metric"), F.col("auc_train").alias("train"), F.col("auc_test").alias("test")),
        F.struct(F.lit("ks").alias("metric"), F.col("ks_train").alias("train"), F.col("ks_test").alias("test")),
    ))
    gap_pp = F.lit(100.0) * (F.col("train") - F.col("test"))
    return v.select(rows.alias("r")).select("r.metric", "r.train", "r.test").select(
        "metric", "train", "test", gap_pp.alias("gap_pp"),
        F.when(F.col("train") != 0, F.lit(100.0) * (F.col("train") - F.col("test")) / F.col("train")).alias("gap_pct"),
        F.coalesce(F.abs(gap_pp) <= 5, F.lit(False)).alias("healthy"),
    )


def _per_model_split(spark: SparkSession, base: str) -> DataFrame:
    return model_scores(split_sample(spark, base), published_cards(spark, base), ["sample", LABEL])


def _model_ids(spark: SparkSession, base: str) -> DataFrame:
    return published_tables(spark, base)[0].select(F.col("model_id").cast("long"))


def auc_rating(spark: SparkSession, base: str) -> DataFrame:
    test = _per_model_split(spark, base).filter(F.col("sample") == "test")
    auc = m.auc_from_counts(m.score_counts(test, ["model_id"], "score", LABEL).transform(stored), ["model_id"])
    return _model_ids(spark, base).join(auc, "model_id", "left").select(
        "model_id", "auc", auc_band(F.col("auc")).alias("band"))


def ks_rating(spark: SparkSession, base: str) -> DataFrame:
    test = _per_model_split(spark, base).filter(F.col("sample") == "test")
    ks = m.ks_statistic(test, ["model_id"], "score", LABEL)
    return _model_ids(spark, base).join(ks, "model_id", "left").select(
        "model_id", "ks", ks_band(F.col("ks")).alias("band"))


def psi_rating(spark: SparkSession, base: str) -> DataFrame:
    p = split_metrics(_per_model_split(spark, base), ["model_id"])
    return _model_ids(spark, base).join(p, "model_id", "left").select(
        "model_id", "psi", psi_band(F.col("psi")).alias("band"))


def stored_iv(levels: DataFrame) -> DataFrame:
    """IV per (model, feature) from the stored training counts of its levels."""
    lv = levels.filter(F.col("good").isNotNull() & F.col("bad").isNotNull())
    w = Window.partitionBy("model_id", "feature")
    g = F.try_divide(F.col("good").cast("double"), F.sum("good").over(w))
    b = F.try_divide(F.col("bad").cast("double"), F.sum("bad").over(w))
    terms = lv.select("model_id", "feature", g.alias("G"), b.alias("B")).select(
        "model_id", "feature", ((F.col("G") - F.col("B")) * F.log((F.col("G") + IV_EPS) / (F.col("B") + IV_EPS))).alias("t"))
    iv = terms.groupBy("model_id", "feature").agg(F.sum("t").alias("iv"))
    keys = levels.select("model_id", "feature").distinct()
    return keys.join(iv, ["model_id", "feature"], "left").select(
        F.col("model_id").cast("long"), "feature", "iv", iv_band(F.col("iv")).alias("band"))


def iv_rating(spark: SparkSession, base: str) -> DataFrame:
    return stored_iv(published_tables(spark, base)[1])


def stored_monotonic(levels: DataFrame) -> DataFrame:
    """Per (model, numeric feature): whether stored bad rates of bins with counts move one way."""
    lv = levels.filter((F.col("kind") == "numeric") & F.col("good").isNotNull() & F.col("bad").isNotNull())
    w = Window.partitionBy("model_id", "feature").orderBy("bin")
    rate = F.col("bad") / (F.col("good") + F.col("bad"))
    d = lv.select("model_id", "feature", (rate - F.lag(rate).over(w)).alias("_d"))
    return d.groupBy("model_id", "feature").agg(
        (F.coalesce(F.bool_and(F.coalesce(F.col("_d") >= 0, F.lit(True))), F.lit(True))
         | F.coalesce(F.bool_and(F.coalesce(F.col("_d") <= 0, F.lit(True))), F.lit(True))).alias("monotonic"))


def acceptance_gate(spark: SparkSession, base: str) -> DataFrame:
    models, levels = published_tables(spark, base)
    measured = split_metrics(_per_model_split(spark, base), ["model_id"]).select(
        "model_id", F.col("auc_test").alias("auc"), F.col("ks_test").alias("ks"), "psi")
    feats = models.select(F.col("model_id").cast("long"), F.explode("features").alias("f")).select(
        "model_id", F.col("f.feature").alias("feature"), F.col("f.kind").alias("kind"))
    iv = stored_iv(levels)
    iv_ok = feats.join(iv, ["model_id", "feature"], "left").groupBy("model_id").agg(
        F.bool_and(F.coalesce(F.col("iv") >= 0.02, F.lit(False))).alias("iv_ok"))
    mono = feats.filter(F.col("kind") == "numeric").join(
        stored_monotonic(levels).withColumn("model_id", F.col("model_id").cast("long")), ["model_id", "feature"], "left"
    ).groupBy("model_id").agg(F.bool_and(F.coalesce("monotonic", F.lit(False))).alias("monotonic_ok"))
    out = (
        models.select(F.col("model_id").cast("long"))
        .join(measured, "model_id", "left")
        .join(iv_ok, "model_id", "left").join(mono, "model_id", "left")
    )
    checks = {
        "auc_ok": F.coalesce(F.col("auc") >= 0.80, F.lit(False)),
        "ks_ok": F.coalesce(F.col("ks") >= 0.40, F.lit(False)),
        "psi_ok": F.coalesce(F.col("psi") < 0.10, F.lit(False)),
        "iv_ok": F.coalesce(F.col("iv_ok"), F.lit(True)),
        "monotonic_ok": F.coalesce(F.col("monotonic_ok"), F.lit(True)),
    }
    accepted = checks["auc_ok"] & checks["ks_ok"] & checks["psi_ok"] & checks["iv_ok"] & checks["monotonic_ok"]
    return out.select("model_id", *[c.alias(k) for k, c in checks.items()], accepted.alias("accepted"))


def model_acceptance_review(spark: SparkSession, base: str) -> DataFrame:
    """Champion against the acceptance rules: one row per criterion with its value and verdict."""
    from scorecraft.operators.evidence import information_value, monotonicity

    card = champion_card(spark, base)
    rows = split_sample(spark, base)
    scored = rows.select("sample", LABEL, m.rounded_score(sc.pd_expr(card)).alias("score"))
    v = split_metrics(scored, []).first()
    train = rows.filter(F.col("sample") == "train")
    feats = [f for _, f, _, _ in card.ordered]
    numeric = [f for _, f, k, _ in card.ordered if k == "numeric"]
    # IV of the training encoding: rows grouped per (feature, encoded value).
    enc = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"),
                 (sc.training_path_woe(card, f) if f in numeric else sc.scoring_woe(card, f)).alias("enc"))
        for f in feats
    ]))
    enc_levels = train.select(F.col(LABEL).alias("_y"), enc.alias("e")).groupBy(
        F.col("e.feature").alias("feature"), F.col("e.enc").alias("enc")
    ).agg(F.count(F.lit(1)).alias("total"), F.sum("_y").alias("bad")).withColumn("good", F.col("total") - F.col("bad"))
    ivs = {r["feature"]: r["iv"] for r in information_value(enc_levels).collect()}
    # Monotonicity of training bad rates per published bin.
    bins = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), sc.numeric_bin(card, f).alias("bin")) for f in numeric
    ]))
    rates = (
        train.select(F.col(LABEL).alias("_y"), bins.alias("b"))
        .filter(F.col("b.bin").isNotNull())
        .groupBy(F.col("b.feature").alias("feature"), F.col("b.bin").alias("bin"))
        .agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("bad_rate"))
    )
    mono = {r["feature"]: r["monotonic"] for r in monotonicity(rates).collect()}
    crit = [
        ("auc", v["auc_test"], v["auc_test"] is not None and v["auc_test"] >= 0.80),
        ("ks", v["ks_test"], v["ks_test"] is not None and v["ks_test"] >= 0.40),
        ("psi", v["psi"], v["psi"] is not None and v["psi"] < 0.10),
    ]
    for f in feats:
        iv = ivs.get(f)
        crit.append((f"iv:{f}", iv, iv is not None and iv >= 0.02))
    for f in numeric:
        ok = bool(mono.get(f, True))
        crit.append((f"monotonic:{f}", 1.0 if ok else 0.0, ok))
    crit.append(("overall", None, all(c[2] for c in crit)))
    return spark.createDataFrame(
        [(c, None if x is None else float(x), bool(p)) for c, x, p in crit],
        "criterion string, value double, passed boolean")


def monitor_score_drift(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    exp = dev_scores(spark, base, card)
    act = distinct_requests_scored(spark, base, card)
    edges = m.edges_by_group(exp, (), "score", 10)
    p = m.psi_by_group(m.psi_shares(exp, act, (), ["month"], edges, "score", 10), ["month"])
    return p.select("month", F.col("n_actual").alias("n"), "psi", psi_band(F.col("psi")).alias("band"))


def distinct_requests_scored(spark: SparkSession, base: str, card: sc.Scorecard) -> DataFrame:
    reqs = distinct_requests(spark, base)
    return reqs.select(
        "request_id", F.trunc(utc_date("request_ts"), "month").alias("month"),
        m.rounded_score(sc.pd_expr(card, reqs.columns)).alias("score")).transform(stored)


def _level_of(card: sc.Scorecard, feature: str, kind: str):
    """The level a request value falls in, as text: bin number or exact category; null for none."""
    if kind == "numeric":
        return sc.numeric_bin(card, feature).cast("string")
    cats = [c for c in card.categorical.get(feature, {}) if c is not None]
    if not cats:
        return F.lit(None).cast("string")
    value = F.col(feature).cast("string")
    return F.when(value.isin(*cats), value)


def characteristic_stability(spark: SparkSession, base: str) -> DataFrame:
    """Monthly CSI of each champion feature: request level shares against stored training shares."""
    card = champion_card(spark, base)
    levels = published_tables(spark, base)[1].filter(F.col("model_id") == card.model_id)
    reqs = distinct_requests(spark, base)
    feats = [(f, k) for _, f, k, _ in card.ordered]
    per_row = reqs.select(
        F.trunc(utc_date("request_ts"), "month").alias("month"),
        F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), _level_of(card, f, k).alias("level")) for f, k in feats])).alias("r"),
    ).select("month", "r.feature", "r.level")
    counts = per_row.groupBy("feature", "month", "level").agg(F.count(F.lit(1)).alias("_n"))
    totals = counts.groupBy("feature", "month").agg(
        F.sum("_n").alias("_tot"), F.sum(F.when(F.col("level").isNull(), F.col("_n")).otherwise(0)).alias("_unm"))
    exp_levels = levels.select(
        "feature",
        F.when(F.col("kind") == "numeric", F.col("bin").cast("string")).otherwise(F.col("category")).alias("level"),
        F.coalesce(F.col("good") + F.col("bad"), F.lit(0)).alias("_cnt"),
    )
    exp_share = exp_levels.select(
        "feature", "level",
        F.try_divide(F.col("_cnt").cast("double"), F.sum("_cnt").over(Window.partitionBy("feature"))).alias("e"))
    # Every expected level appears in every (feature, month): the grid is levels x months per feature.
    grid = totals.join(exp_share, "feature")
    joined = grid.join(counts.filter(F.col("level").isNotNull()), ["feature", "month", "level"], "left")
    a = F.coalesce(F.col("_n"), F.lit(0)) / F.col("_tot")
    e = F.coalesce(F.col("e"), F.lit(0.0))
    term = (a - e) * F.log((a + IV_EPS) / (e + IV_EPS))
    return joined.groupBy("feature", "month").agg(
        F.sum(term).alias("csi"), F.first(F.col("_unm") / F.col("_tot")).alias("unmatched"))


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

ROC_AUC_SQL = f"""
WITH c AS (SELECT score, sum(loan_status) AS bad, count(*) - sum(loan_status) AS good
           FROM ({DEV_CHAMPION_SCORES_SQL}) GROUP BY score),
r AS (SELECT *, sum(good) OVER (ORDER BY score ROWS UNBOUNDED PRECEDING) - good AS below FROM c)
SELECT CASE WHEN sum(bad) > 0 AND sum(good) > 0
            THEN sum(bad * (below + good / 2.0)) / (sum(bad) * sum(good)) END AS auc,
       sum(bad) AS bad, sum(good) AS good
FROM r
"""

SCORE_DECILES_SQL = f"""
WITH s AS ({DEV_CHAMPION_SCORES_SQL}),
e AS (SELECT list_sort(list_distinct(quantile_cont(score, [{", ".join(str(i / 10) for i in range(11))}]))) AS edges
      FROM s),
t AS (SELECT s.*, e.edges,
             CASE WHEN len(e.edges) < 2 THEN 0
                  ELSE len(list_filter(e.edges[2:len(e.edges) - 1], lambda x: x < s.score)) END AS decile
      FROM s, e)
SELECT decile, any_value(edges)[decile + 1] AS lower,
       coalesce(any_value(edges)[decile + 2], any_value(edges)[decile + 1]) AS upper,
       count(*) AS total, sum(loan_status) AS bad, count(*) - sum(loan_status) AS good
FROM t GROUP BY decile
"""

GAINS_TABLE_SQL = f"""
SELECT decile, total, bad, good, bad / total AS bad_rate,
       sum(bad) OVER w / sum(bad) OVER () AS cum_bad_share,
       sum(good) OVER w / sum(good) OVER () AS cum_good_share,
       abs(sum(bad) OVER w / sum(bad) OVER () - sum(good) OVER w / sum(good) OVER ()) AS gap
FROM ({SCORE_DECILES_SQL})
WINDOW w AS (ORDER BY decile ROWS UNBOUNDED PRECEDING)
"""

KS_STATISTIC_SQL = f"""
WITH g AS ({GAINS_TABLE_SQL})
SELECT max(gap) AS ks, min(decile) FILTER (WHERE gap = (SELECT max(gap) FROM g)) AS at_decile FROM g
"""

PSI_BUCKETS_SQL = f"""
SELECT bucket, lower, upper, expected_share, actual_share
FROM ({psi_sql(f"SELECT score FROM ({DEV_CHAMPION_SCORES_SQL})", f"SELECT score FROM ({REQUEST_CHAMPION_SCORES_SQL})")})
"""

PSI_SQL = f"""
SELECT sum((actual_share - expected_share) * ln((actual_share + 1e-6) / (expected_share + 1e-6))) AS psi,
       any_value(n_expected) AS n_expected, any_value(n_actual) AS n_actual
FROM ({psi_sql(f"SELECT score FROM ({DEV_CHAMPION_SCORES_SQL})", f"SELECT score FROM ({REQUEST_CHAMPION_SCORES_SQL})")})
"""

IV_RATING_SQL = """
WITH l AS (SELECT model_id, feature, good, bad,
                  good / sum(good) OVER (PARTITION BY model_id, feature) AS g,
                  bad / sum(bad) OVER (PARTITION BY model_id, feature) AS b
           FROM scorecard_levels WHERE good IS NOT NULL AND bad IS NOT NULL),
iv AS (SELECT model_id, feature, sum((g - b) * ln((g + 1e-6) / (b + 1e-6))) AS iv FROM l GROUP BY ALL)
SELECT k.model_id, k.feature, iv.iv,
       CASE WHEN iv.iv IS NULL THEN NULL WHEN iv.iv < 0.02 THEN 'useless' WHEN iv.iv < 0.10 THEN 'weak'
            WHEN iv.iv < 0.30 THEN 'good' WHEN iv.iv <= 0.50 THEN 'very strong' ELSE 'suspected leakage' END AS band
FROM (SELECT DISTINCT model_id, feature FROM scorecard_levels) k LEFT JOIN iv USING (model_id, feature)
"""
