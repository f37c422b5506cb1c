"""Jobs that store, check and reload scorecard bundles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft.operators import lookup
from scorecraft.operators import scoring as sc
from scorecraft.operators.bundle import BUNDLE_TABLES, bundle_checks, bundle_tables, published_form, read_bundle, write_bundle
from scorecraft.operators.prepare import reduce_repeats
from scorecraft.plans.scoring import published_tables, unique_requests
from scorecraft.session import scratch_path, stored
from scorecraft.sources.tables import read_table
from scorecraft.streaming.requests import earliest_copies


def save_bundles(models: DataFrame, levels: DataFrame, root: str) -> DataFrame:
    """Write every model's six bundle tables under ``root`` and count the rows written per table.

    Rewriting a model replaces its partitions, so a rerun never duplicates a bundle.
    """
    tables = bundle_tables(models, levels)
    write_bundle(tables, root)
    spark = models.sparkSession
    written = read_bundle(spark, root)
    counts = None
    for name in BUNDLE_TABLES:
        c = written[name].groupBy("model_id").agg(F.count(F.lit(1)).alias("rows_written")).select(
            "model_id", F.lit(name).alias("bundle_table"), "rows_written")
        counts = c if counts is None else counts.unionByName(c)
    grid = models.select(
        F.col("model_id").cast("long"), F.explode(F.array(*[F.lit(t) for t in BUNDLE_TABLES])).alias("bundle_table"))
    return grid.join(counts, ["model_id", "bundle_table"], "left").select(
        "model_id", "bundle_table", F.coalesce("rows_written", F.lit(0)).cast("long").alias("rows_written"))


def next_model_id(spark: SparkSession, base: str) -> int:
    """An id for a newly trained model: one above the published ids."""
    r = read_table(spark, base, "scorecard_models").agg(F.max("model_id")).first()[0]
    return int(r or 0) + 1


def load_bundle(spark: SparkSession, root: str) -> tuple[sc.Scorecard, DataFrame]:
    """The one scorecard saved under ``root`` and its category levels, checked to be fit to score with."""
    models, levels = (df.transform(stored) for df in published_form(read_bundle(spark, root)))
    checks = bundle_checks(models, levels).select("model_id", "valid", "problems").take(2)
    if len(checks) != 1 or not checks[0]["valid"]:
        raise ValueError(f"{root} holds no single valid scorecard: {[tuple(c) for c in checks]}")
    (card,) = sc.load_scorecards(models, levels.filter(F.col("kind") == "numeric")).values()
    return card, levels.filter(F.col("kind") == "categorical").select("feature", "category", "woe")


def score_requests_with(root: str, requests: DataFrame) -> DataFrame:
    """(request_id, pd) of each request by the scorecard saved under ``root``.

    A request received several times counts by its earliest copy. The scores are written as a table.
    """
    spark = requests.sparkSession
    card, categories = load_bundle(spark, root)
    scored = lookup.score(reduce_repeats(requests, "request_id", earliest_copies), card, categories)
    return scored.select("request_id", "pd").transform(stored)


def save_model_bundle(spark: SparkSession, base: str) -> DataFrame:
    models, levels = published_tables(spark, base)
    return save_bundles(models, levels, scratch_path(spark, "bundles"))


def load_model_bundle(spark: SparkSession, base: str) -> DataFrame:
    models, levels = published_tables(spark, base)
    return bundle_checks(models, levels)


def bundle_roundtrip_check(spark: SparkSession, base: str) -> DataFrame:
    """Save, reload and check every bundle, then score the requests from both forms and compare."""
    models, levels = published_tables(spark, base)
    root = scratch_path(spark, "bundles")
    save_bundles(models, levels, root)
    r_models, r_levels = published_form(read_bundle(spark, root), models)
    checks = bundle_checks(r_models, r_levels).select("model_id", "valid")
    original = sc.load_scorecards(models, levels)
    reloaded = sc.load_scorecards(r_models, r_levels)
    reqs = unique_requests(spark, base)
    per_model = F.explode(F.array(*[
        F.struct(F.lit(mid).cast("long").alias("model_id"), sc.pd_expr(card, reqs.columns).alias("a"),
                 sc.pd_expr(reloaded[mid], reqs.columns).alias("b") if mid in reloaded
                 else F.lit(None).cast("double").alias("b"))
        for mid, card in sorted(original.items())
    ]))
    compared = reqs.select(per_model.alias("p")).groupBy(F.col("p.model_id").alias("model_id")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~F.equal_null(F.col("p.a"), F.col("p.b"))).alias("differ"))
    return checks.join(compared, "model_id", "left").select(
        "model_id", "valid", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("differ", F.lit(0)).cast("long").alias("differ"))
