"""Jobs that apply the published scorecards: scoring, request encodings and score exports.

Scorecards are loaded from the published model and level tables, checked, and compiled into
column expressions; every job below is then a narrow projection over the input table, plus at most
one shuffle to remove repeated messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.operators import scoring as sc
from scorecraft.operators.metrics import rounded_score
from scorecraft.operators.prepare import development_sample, reduce_repeats
from scorecraft.plans.sql_fragments import CHAMPION, scored_sql
from scorecraft.session import scratch_path, stored
from scorecraft.sources.tables import read_table

MODELS = "scorecard_models"
LEVELS = "scorecard_levels"


def published_tables(spark: SparkSession, base: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, base, MODELS), read_table(spark, base, LEVELS)


def published_cards(spark: SparkSession, base: str, require_valid: bool = True) -> dict[int, sc.Scorecard]:
    """Every published scorecard, compiled; refuses to go on when any bundle fails its checks."""
    models, levels = published_tables(spark, base)
    cards = sc.load_scorecards(models, levels)
    if require_valid:
        bad = {mid: p for mid, card in cards.items() if (p := sc.card_problems(card))}
        if bad:
            raise ValueError(f"scorecard bundles fail their checks and cannot score: {bad}")
    return cards


def sound_cards(spark: SparkSession, base: str) -> dict[int, sc.Scorecard]:
    """The published scorecards that pass their checks. A request that names another one gets no pd,
    so one damaged scorecard does not hold up the requests of the rest."""
    cards = published_cards(spark, base, require_valid=False)
    return {mid: card for mid, card in cards.items() if not sc.card_problems(card)}


def champion_card(spark: SparkSession, base: str, status: str = "champion") -> sc.Scorecard:
    """The scorecard with the given status, compiled; refuses to go on when its bundle fails a check."""
    card = sc.champion(published_cards(spark, base, require_valid=False), status)
    problems = sc.card_problems(card)
    if problems:
        raise ValueError(f"scorecard bundle {card.model_id} fails its checks and cannot score: {problems}")
    return card


def applications(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_applications")


def dev_scores(spark: SparkSession, base: str, card: sc.Scorecard) -> DataFrame:
    """Development sample with the card's pd rounded to 9 decimals as ``score``."""
    d = development_sample(applications(spark, base))
    return d.select("application_id", "loan_status", rounded_score(sc.pd_expr(card)).alias("score")).transform(stored)


def unique_requests(spark: SparkSession, base: str) -> DataFrame:
    """score_requests without exact repeats; equal (request_id, received_ts) rows are copies."""
    return read_table(spark, base, "score_requests").dropDuplicates(["request_id", "received_ts"])


def first_requests(requests: DataFrame) -> DataFrame:
    """One row per request_id: its earliest received copy (retries repeat the payload)."""
    rest = [c for c in requests.columns if c not in ("request_id", "received_ts")]
    packed = F.min(F.struct("received_ts", *rest)).alias("_r")
    out = requests.groupBy("request_id").agg(packed)
    return out.select("request_id", *[F.col(f"_r.{c}").alias(c) for c in ["received_ts", *rest]]).select(
        *requests.columns)


def distinct_requests(spark: SparkSession, base: str) -> DataFrame:
    return reduce_repeats(read_table(spark, base, "score_requests"), "request_id", first_requests)


def score_applications(spark: SparkSession, base: str) -> DataFrame:
    """Every application row and column plus the champion's pd, written as a table and read back."""
    card = champion_card(spark, base)
    scored = sc.score(applications(spark, base), card)
    path = scratch_path(spark, "scored_applications")
    scored.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def scored_preview(spark: SparkSession, base: str) -> DataFrame:
    """First five scored applications by application_id then application_ts (a top-k, not a sort)."""
    card = champion_card(spark, base)
    scored = sc.score(applications(spark, base), card)
    return scored.orderBy("application_id", "application_ts").limit(5).select(
        "application_id", "application_ts", "loan_status", "pd")


def write_scored_csv(scored: DataFrame, path: str) -> None:
    """CSV with one header line per file and no index column; quotes only where a field needs them,
    null as an empty field, timestamps in ISO 8601 UTC."""
    (
        scored.write.mode("overwrite")
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("quoteAll", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .option("lineSep", "\n")
        .csv(path)
    )


def read_scored_csv(spark: SparkSession, path: str, schema) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("multiLine", True)
        .option("nullValue", "")
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX")
        .option("timeZone", "UTC")
        .option("enforceSchema", False)
        .csv(path)
    )


def export_scored_csv(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    scored = sc.score(applications(spark, base), card)
    path = scratch_path(spark, "scored_csv")
    write_scored_csv(scored, path)
    return read_scored_csv(spark, path, scored.schema)


def apply_bins(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    feats = [f for _, f, k, _ in card.ordered if k == "numeric"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), sc.clean_numeric(f).alias("value"), sc.numeric_bin(card, f).alias("bin"))
        for f in feats
    ]))
    return unique_requests(spark, base).select("request_id", "received_ts", pairs.alias("p")).select(
        "request_id", "received_ts", "p.feature", "p.value", "p.bin")


def woe_encode_numeric(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    feats = [f for _, f, k, _ in card.ordered if k == "numeric"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), sc.numeric_woe(card, f).alias("woe")) for f in feats
    ]))
    return unique_requests(spark, base).select("request_id", "received_ts", pairs.alias("p")).select(
        "request_id", "received_ts", "p.feature", "p.woe")


def woe_encode_categorical(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    feats = [f for _, f, k, _ in card.ordered if k == "categorical"]
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), F.col(f).cast("string").alias("category"),
                 sc.categorical_woe(card, f).alias("woe"))
        for f in feats
    ]))
    return unique_requests(spark, base).select("request_id", "received_ts", pairs.alias("p")).select(
        "request_id", "received_ts", "p.feature", "p.category", "p.woe")


def neutral_fill(spark: SparkSession, base: str) -> DataFrame:
    """Rows per (champion feature, reason) that scoring sets to WOE 0."""
    card = champion_card(spark, base)
    pairs = F.explode(F.array(*[
        F.struct(F.lit(f).alias("feature"), sc.neutral_reason(card, f).alias("reason")) for _, f, _, _ in card.ordered
    ]))
    return (
        unique_requests(spark, base).select(pairs.alias("p"))
        .filter(F.col("p.reason").isNotNull())
        .groupBy(F.col("p.feature").alias("feature"), F.col("p.reason").alias("reason"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )


def align_features(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base, status="challenger")
    reqs = unique_requests(spark, base)
    woe = F.array(*[sc.scoring_woe(card, f, reqs.columns) for _, f, _, _ in card.ordered])
    return reqs.select("request_id", "received_ts", woe.alias("woe"))


def predict_pd(spark: SparkSession, base: str) -> DataFrame:
    """Log-odds and pd of each request under the model it names (null for an unknown or damaged one)."""
    cards = sound_cards(spark, base)
    reqs = unique_requests(spark, base)
    z = sc.by_model(F.col("model_id"), cards, lambda c: sc.z_expr(c, reqs.columns))
    return reqs.select("request_id", "received_ts", "model_id", z.alias("z")).select(
        "request_id", "received_ts", "model_id", "z", (F.lit(1.0) / (F.lit(1.0) + F.exp(-F.col("z")))).alias("pd"))


def encode_scoring_sample(spark: SparkSession, base: str) -> DataFrame:
    card = champion_card(spark, base)
    return unique_requests(spark, base).select("request_id", "received_ts", *sc.encoded_columns(card))


def encoding_consistency_check(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric champion feature: rows, rows whose training and scoring encodings differ, null
    rows and rows whose exact and published bins differ."""
    card = champion_card(spark, base)
    d = development_sample(applications(spark, base))
    feats = [f for _, f, k, _ in card.ordered if k == "numeric"]
    recs = []
    for f in feats:
        v = sc.clean_numeric(f)
        exact_bin = _exact_bin(card, f, v)
        recs.append(F.struct(
            F.lit(f).alias("feature"),
            (sc.training_path_woe(card, f) != sc.scoring_woe(card, f)).alias("differ"),
            v.isNull().alias("is_null"),
            (v.isNotNull() & ~F.equal_null(exact_bin, sc.numeric_bin(card, f))).alias("edge"),
        ))
    return (
        d.select(F.explode(F.array(*recs)).alias("r"))
        .groupBy(F.col("r.feature").alias("feature"))
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if("r.differ").alias("differ"),
            F.count_if("r.is_null").alias("null_rows"),
            F.count_if("r.edge").alias("edge_rows"),
        )
    )


def _exact_bin(card: sc.Scorecard, feature: str, v):
    """Bin of a non-null value on the exact training edges, bin 0 also holding its lower edge."""
    expr = None
    for i, lv in enumerate(card.numeric.get(feature, [])):
        cond = (v > F.lit(lv.exact_lower)) & (v <= F.lit(lv.exact_upper))
        if i == 0:
            cond = cond | (v == F.lit(lv.exact_lower))
        expr = F.when(cond, F.lit(lv.bin)) if expr is None else expr.when(cond, F.lit(lv.bin))
    return F.lit(None).cast("int") if expr is None else expr


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

SCORE_APPLICATIONS_SQL = f"""
WITH a AS (SELECT row_number() OVER () AS rid, * FROM loan_applications)
SELECT a.* EXCLUDE (rid), s.pd FROM a JOIN ({scored_sql("a", "rid", CHAMPION)}) s ON s.rid = a.rid
"""
