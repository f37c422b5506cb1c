"""Scorecard bundles as tables, and the checks a bundle must pass before it scores anything.

A bundle is six small tables keyed by ``model_id``: model (one row), features (one row per final
feature in order), bins (one row per numeric level), woe (one row per level with a WOE), metrics and
iv. Checks run as Spark aggregations over the model and level tables, so they cost the same on a
laptop and a cluster and need no rows on the driver.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FORMAT_VERSION = 2
EDITION = "edition"
BUNDLE_TABLES = ("model", "features", "bins", "woe", "metrics", "iv")

MODEL_SCHEMA = "model_id long, format_version int, target string, intercept double, n_train long"
FEATURES_SCHEMA = "model_id long, position int, feature string, kind string, coefficient double"
BINS_SCHEMA = (
    "model_id long, feature string, bin int, lower double, upper double, exact_lower double, "
    "exact_upper double, method string, median double"
)
WOE_SCHEMA = (
    "model_id long, feature string, kind string, bin int, category string, good long, bad long, woe double"
)
METRICS_SCHEMA = "model_id long, metric string, value double"
IV_SCHEMA = "model_id long, feature string, iv double"


def bundle_tables(models: DataFrame, levels: DataFrame) -> dict[str, DataFrame]:
    """The six bundle tables of every model in the published model and level tables."""
    spark = models.sparkSession
    model = models.select(
        F.col("model_id").cast("long"), F.col("format_version").cast("int"), "target",
        F.col("intercept").cast("double"), F.col("n_train").cast("long"),
    )
    features = models.select("model_id", F.explode("features").alias("f")).select(
        F.col("model_id").cast("long"), F.col("f.position").cast("int").alias("position"),
        F.col("f.feature").alias("feature"), F.col("f.kind").alias("kind"),
        F.col("f.coefficient").cast("double").alias("coefficient"),
    )
    bins = levels.filter(F.col("kind") == "numeric").select(
        F.col("model_id").cast("long"), "feature", F.col("bin").cast("int"), "lower", "upper",
        "exact_lower", "exact_upper", "method", "median",
    )
    woe = levels.filter(F.col("woe").isNotNull()).select(
        F.col("model_id").cast("long"), "feature", "kind", F.col("bin").cast("int"), "category",
        F.col("good").cast("long"), F.col("bad").cast("long"), F.col("woe").cast("double"),
    )
    return {
        "model": model,
        "features": features,
        "bins": bins,
        "woe": woe,
        "metrics": spark.createDataFrame([], METRICS_SCHEMA),
        "iv": spark.createDataFrame([], IV_SCHEMA),
    }


def write_bundle(tables: dict[str, DataFrame], root: str) -> None:
    """Add each table under ``root/<table>`` as a new edition of the models written.

    Readers take a model's latest edition in all tables, so one with fewer rows leaves none behind. The
    model table comes last and makes the edition visible, so a save that breaks off changes nothing.
    """
    edition = time.time_ns()
    for name in sorted(BUNDLE_TABLES, key=lambda n: n == "model"):
        tables[name].withColumn(EDITION, F.lit(edition)).write.mode("append").parquet(f"{root.rstrip('/')}/{name}")


def read_bundle(spark, root: str) -> dict[str, DataFrame]:
    schemas = {
        "model": MODEL_SCHEMA, "features": FEATURES_SCHEMA, "bins": BINS_SCHEMA, "woe": WOE_SCHEMA,
        "metrics": METRICS_SCHEMA, "iv": IV_SCHEMA,
    }
    out = {}
    read = lambda name: spark.read.schema(f"{schemas[name]}, {EDITION} long").parquet(f"{root.rstrip('/')}/{name}")
    latest = read("model").groupBy("model_id").agg(F.max(EDITION).alias(EDITION))
    for name in BUNDLE_TABLES:
        df = read(name).join(latest, ["model_id", EDITION], "left_semi")
        out[name] = df.select(*[f.split()[0] for f in schemas[name].split(", ")])
    return out


def published_form(tables: dict[str, DataFrame], models: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Rebuild the published model and level tables from bundle tables.

    Numeric levels come from ``bins`` with their WOE and counts from ``woe`` (null for an empty
    bin); categorical levels come from ``woe``. Status and names come from ``models`` when given.
    """
    feats = tables["features"].groupBy("model_id").agg(
        F.array_sort(F.collect_list(F.struct("position", "feature", "kind", "coefficient"))).alias("features")
    )
    model = tables["model"].join(feats, "model_id", "left")
    if models is not None:
        model = model.join(
            models.select(F.col("model_id").cast("long"), "model_name", "version", "status", "trained_ts"),
            "model_id", "left",
        )
    else:
        model = model.select(
            "*", F.lit(None).cast("string").alias("model_name"), F.lit(None).cast("string").alias("version"),
            F.lit(None).cast("string").alias("status"), F.lit(None).cast("timestamp").alias("trained_ts"),
        )
    model = model.select(
        "model_id", "model_name", "version", "status", "format_version", "target", "intercept", "n_train",
        "trained_ts", F.coalesce("features", F.array().cast(
            "array<struct<position:int,feature:string,kind:string,coefficient:double>>")).alias("features"),
    )
    woe = tables["woe"]
    numeric = tables["bins"].join(
        woe.filter(F.col("kind") == "numeric").select("model_id", "feature", "bin", "good", "bad", "woe"),
        ["model_id", "feature", "bin"], "left",
    ).select(
        "model_id", "feature", F.lit("numeric").alias("kind"), "method", "bin", "lower", "upper",
        "exact_lower", "exact_upper", "median", F.lit(None).cast("string").alias("category"), "good", "bad", "woe",
    )
    categorical = woe.filter(F.col("kind") == "categorical").select(
        "model_id", "feature", "kind", F.lit(None).cast("string").alias("method"), F.lit(None).cast("int").alias("bin"),
        *[F.lit(None).cast("double").alias(c) for c in ("lower", "upper", "exact_lower", "exact_upper", "median")],
        "category", "good", "bad", "woe",
    )
    return model, numeric.unionByName(categorical)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf")))


def bundle_checks(models: DataFrame, levels: DataFrame, target: str = "loan_status") -> DataFrame:
    """One row per model: status, valid, problems (failed checks of seven), n_features, n_levels.

    Checks: format version; target; feature positions 0..k-1 without gaps or repeats and no feature
    listed twice; every listed feature has levels, all of its kind; numeric bins numbered 0..m-1 with
    lower < upper and each upper equal to the next lower; categories distinct and not null; intercept
    and coefficients finite.
    """
    feats = models.select("model_id", F.posexplode_outer("features").alias("_i", "f")).select(
        "model_id", F.col("f.position").alias("position"), F.col("f.feature").alias("feature"),
        F.col("f.kind").alias("kind"), F.col("f.coefficient").alias("coefficient"),
    )
    per_model_feats = feats.groupBy("model_id").agg(
        F.count("feature").alias("n_features"),
        F.count_distinct("position").alias("_dpos"),
        F.count_distinct("feature").alias("_dfeat"),
        F.coalesce(F.min("position"), F.lit(0)).alias("_minpos"),
        F.coalesce(F.max("position"), F.lit(-1)).alias("_maxpos"),
        F.coalesce(F.bool_and(_finite(F.col("coefficient"))), F.lit(True)).alias("_coef_ok"),
    )
    lv = levels.select("model_id", "feature", F.col("kind").alias("lkind"), "bin", "lower", "upper", "category")
    # Level checks per listed feature.
    # Null edges or bin numbers fail a check rather than being skipped by bool_and.
    by_bin = Window.partitionBy("model_id", "feature").orderBy("bin")
    numeric_lv = lv.filter(F.col("lkind") == "numeric").select(
        "model_id", "feature", "bin", "lower", "upper",
        F.lead("lower").over(by_bin).alias("_next_lower"),
        F.lead(F.lit(True)).over(by_bin).isNull().alias("_last"),
        (F.row_number().over(by_bin) - 1).alias("_rn"),
    )
    bins_ok = numeric_lv.groupBy("model_id", "feature").agg(
        F.bool_and(
            F.coalesce(F.col("bin") == F.col("_rn"), F.lit(False))
            & F.coalesce(F.col("lower") < F.col("upper"), F.lit(False))
            & (F.col("_last") | F.coalesce(F.col("_next_lower") == F.col("upper"), F.lit(False)))
        ).alias("_bins_ok")
    )
    cats_ok = lv.filter(F.col("lkind") == "categorical").groupBy("model_id", "feature").agg(
        (F.count(F.lit(1)) == F.count_distinct("category")).alias("_distinct"),
        (F.count("category") == F.count(F.lit(1))).alias("_notnull"),
    ).select("model_id", "feature", (F.col("_distinct") & F.col("_notnull")).alias("_cats_ok"))
    kinds = lv.groupBy("model_id", "feature").agg(
        F.count(F.lit(1)).alias("_nlv"), F.collect_set("lkind").alias("_kinds")
    )
    per_feat = feats.join(kinds, ["model_id", "feature"], "left").join(bins_ok, ["model_id", "feature"], "left").join(
        cats_ok, ["model_id", "feature"], "left"
    ).select(
        "model_id",
        ((F.coalesce(F.col("_nlv"), F.lit(0)) > 0)
         & F.coalesce((F.size("_kinds") == 1) & F.array_contains("_kinds", F.col("kind")), F.lit(False))).alias("_cover"),
        F.when(F.col("kind") == "numeric", F.coalesce("_bins_ok", F.lit(False))).otherwise(True).alias("_bins"),
        F.when(F.col("kind") == "categorical", F.coalesce("_cats_ok", F.lit(False))).otherwise(True).alias("_cats"),
    ).groupBy("model_id").agg(
        F.bool_and("_cover").alias("_cover_ok"), F.bool_and("_bins").alias("_bins_ok"),
        F.bool_and("_cats").alias("_cats_ok"),
    )
    n_levels = levels.groupBy("model_id").agg(F.count(F.lit(1)).alias("n_levels"))
    checks = [
        F.col("format_version") == FORMAT_VERSION,
        F.col("target") == target,
        (F.col("_dpos") == F.col("n_features")) & (F.col("_dfeat") == F.col("n_features"))
        & (F.col("_minpos") == 0) & (F.col("_maxpos") == F.col("n_features") - 1),
        F.coalesce("_cover_ok", F.lit(True)),
        F.coalesce("_bins_ok", F.lit(True)),
        F.coalesce("_cats_ok", F.lit(True)),
        _finite(F.col("intercept")) & F.col("_coef_ok"),
    ]
    problems = sum((F.when(F.coalesce(c, F.lit(False)), 0).otherwise(1) for c in checks), F.lit(0))
    out = models.select("model_id", "status", "format_version", "target", "intercept").join(
        per_model_feats, "model_id", "left"
    ).join(per_feat, "model_id", "left").join(n_levels, "model_id", "left")
    return out.select(
        F.col("model_id").cast("long"), "status", (problems == 0).alias("valid"), problems.cast("int").alias("problems"),
        F.coalesce("n_features", F.lit(0)).cast("int").alias("n_features"),
        F.coalesce("n_levels", F.lit(0)).cast("long").alias("n_levels"),
    )
