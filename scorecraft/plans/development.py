"""Jobs over the labelled application history: sample, profiles, bins, WOE, IV and the fit.

Each job takes the Spark session and the folder holding the input tables and returns a DataFrame.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import CATEGORICAL_FEATURES, FEATURES, NUMERIC_FEATURES, TARGET
from scorecraft.functions.bands import iv_band
from scorecraft.operators import evidence as ev
from scorecraft.operators import prepare
from scorecraft.operators.binning import (
    approx_quantile_edges, bin_rows, filled_counts, fit_bins, medians, profile_filled, quantile_edges,
    value_counts,
)
from scorecraft.operators.model import correlations, fit_logistic
from scorecraft.operators.sampling import hash_start, stratified_split as split_rows
from scorecraft.plans.sql_fragments import DEVELOPMENT_SAMPLE_SQL, clean_double, numeric_long
from scorecraft.plans.bundles import next_model_id, score_requests_with
from scorecraft.plans.training import TrainedScorecard, coefficient_rows, fit_woe, train_split_and_save
from scorecraft.session import scratch_path, stored
from scorecraft.sources.tables import read_table

KEY = "application_id"
APPLICATION_COLUMNS = (
    "application_id", "branch_code", "application_ts", "person_age", "person_income", "person_home_ownership",
    "person_emp_length", "loan_intent", "loan_grade", "loan_amnt", "loan_int_rate", "loan_percent_income",
    "cb_person_default_on_file", "cb_person_cred_hist_length", "loan_status",
)
DOUBLE_COLUMNS = ("person_emp_length", "loan_int_rate", "loan_percent_income")


def applications(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "loan_applications")


def dev_sample(spark: SparkSession, base: str) -> DataFrame:
    """The development sample, stored for the several passes a job makes."""
    return prepare.development_sample(applications(spark, base)).transform(stored)


def _feature_order(spark: SparkSession, features) -> DataFrame:
    return spark.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")


def sample_and_quarantine(spark: SparkSession, base: str, *more: Column) -> DataFrame:
    """The development sample and the columns ``more``, from one reduction of the history. Records whose label
    is not valid are written to a quarantine table beside it."""
    records = prepare.latest_records(applications(spark, base))
    latest = records.select("*", *more).transform(stored)
    prepare.quarantined(latest.select(*records.columns)).write.parquet(scratch_path(spark, "label_quarantine"))
    return latest.filter(prepare.label_is_valid())


def development_sample(spark: SparkSession, base: str) -> DataFrame:
    """Latest record per application with a valid 0/1 label, NaN as null; the others are quarantined."""
    return sample_and_quarantine(spark, base)


def label_quality_check(spark: SparkSession, base: str) -> DataFrame:
    """Rows per raw label value (null included) and whether it is a valid label."""
    return prepare.label_counts(applications(spark, base))


def feature_target_select(spark: SparkSession, base: str) -> DataFrame:
    """The eleven model inputs in table order, then the target, for every application row."""
    apps = applications(spark, base)
    return prepare.feature_target_select(apps, [c for c in apps.columns if c in FEATURES])


def column_roles(spark: SparkSession, base: str) -> DataFrame:
    return prepare.column_roles(applications(spark, base), TARGET, KEY)


def distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return prepare.distinct_counts(applications(spark, base))


def approx_distinct_counts(spark: SparkSession, base: str) -> DataFrame:
    return prepare.approx_distinct_counts(applications(spark, base))


def numeric_profile(spark: SparkSession, base: str) -> DataFrame:
    return prepare.numeric_profile(dev_sample(spark, base), NUMERIC_FEATURES)


def _medians(spark: SparkSession, base: str) -> DataFrame:
    return medians(value_counts(dev_sample(spark, base), NUMERIC_FEATURES))


def median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Exact training median per numeric feature and the number of nulls it fills."""
    med = _medians(spark, base)
    return _feature_order(spark, NUMERIC_FEATURES).join(med, "feature", "left").orderBy("_pos").select(
        "feature", "median", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))


def approx_median_impute(spark: SparkSession, base: str) -> DataFrame:
    """Median from a bounded quantile sketch (rank error well under 0.1%) and the exact null count."""
    lf = prepare.long_form(dev_sample(spark, base), NUMERIC_FEATURES)
    agg = lf.groupBy("feature").agg(
        F.percentile_approx("value", 0.5, 10000).alias("median"),
        F.count_if(F.col("value").isNull()).cast("long").alias("filled"),
    )
    return _feature_order(spark, NUMERIC_FEATURES).join(agg, "feature", "left").orderBy("_pos").select(
        "feature", "median", F.coalesce("filled", F.lit(0)).cast("long").alias("filled"))


def _filled(spark: SparkSession, base: str) -> DataFrame:
    counts = value_counts(dev_sample(spark, base), NUMERIC_FEATURES).transform(stored)
    return filled_counts(counts, medians(counts))


def drop_constant_raw(spark: SparkSession, base: str) -> DataFrame:
    prof = profile_filled(_filled(spark, base))
    return _feature_order(spark, NUMERIC_FEATURES).join(prof, "feature", "left").orderBy("_pos").select(
        "feature", F.coalesce("distinct", F.lit(0)).cast("long").alias("distinct_values"),
        (F.coalesce("distinct", F.lit(0)) > 1).alias("kept"))


def quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    qe = quantile_edges(_filled(spark, base), 10)
    edges = F.coalesce("edges", F.array().cast("array<double>"))
    return _feature_order(spark, NUMERIC_FEATURES).join(qe, "feature", "left").orderBy("_pos").select(
        "feature", edges.alias("edges"), F.greatest(F.size(edges) - 1, F.lit(0)).alias("n_bins"))


def approx_quantile_bins(spark: SparkSession, base: str) -> DataFrame:
    """Ten-quantile edges from a mergeable sketch over the median-filled rows."""
    d = dev_sample(spark, base)
    med = {r["feature"]: r["median"] for r in medians(value_counts(d, NUMERIC_FEATURES)).collect()}
    filled = d.select(*[F.coalesce(F.col(f).cast("double"), F.lit(med.get(f))).alias(f) for f in NUMERIC_FEATURES])
    qe = approx_quantile_edges(prepare.long_form(filled, NUMERIC_FEATURES).filter(F.col("value").isNotNull()), 10)
    edges = F.coalesce("edges", F.array().cast("array<double>"))
    return _feature_order(spark, NUMERIC_FEATURES).join(qe, "feature", "left").orderBy("_pos").select(
        "feature", edges.alias("edges"), F.greatest(F.size(edges) - 1, F.lit(0)).alias("n_bins"))


def equal_width_edges_col(lo, hi, k: int):
    """Edges lo + i * (hi - lo) / k, the first lowered by 0.1% of the range, the last exactly hi."""
    span = hi - lo
    return F.when(lo.isNull() | (lo == hi), F.array().cast("array<double>")).otherwise(
        F.transform(F.sequence(F.lit(0), F.lit(k)), lambda i: F.when(i == 0, lo - F.lit(0.001) * span)
                    .when(i == k, hi).otherwise(lo + i * span / k))
    )


def equal_width_bins(spark: SparkSession, base: str) -> DataFrame:
    prof = profile_filled(_filled(spark, base))
    return _feature_order(spark, NUMERIC_FEATURES).join(prof, "feature", "left").orderBy("_pos").select(
        "feature", equal_width_edges_col(F.col("lo"), F.col("hi"), 10).alias("edges"))


def auto_bins(spark: SparkSession, base: str) -> DataFrame:
    specs = fit_bins(dev_sample(spark, base), NUMERIC_FEATURES, 10)
    rows = [(f, s.method, s.n_bins, [float(e) for e in s.edges], s.median) for f, s in specs.items()]
    return spark.createDataFrame(rows, "feature string, method string, n_bins int, edges array<double>, median double")


def bin_table(spark: SparkSession, base: str) -> DataFrame:
    specs = fit_bins(dev_sample(spark, base), NUMERIC_FEATURES, 10)
    rows = [r[:8] for r in bin_rows(specs)]
    return spark.createDataFrame(rows, "feature string, bin int, lower double, upper double, exact_lower double, "
                                       "exact_upper double, method string, precision int")


def _fit(spark: SparkSession, base: str):
    return fit_woe(dev_sample(spark, base))


def good_bad_counts(spark: SparkSession, base: str) -> DataFrame:
    return _fit(spark, base).counts.select("feature", "level", "total", "bad", "good")


def woe_table(spark: SparkSession, base: str) -> DataFrame:
    return _fit(spark, base).woe


def encode_training_sample(spark: SparkSession, base: str) -> DataFrame:
    d = dev_sample(spark, base)
    fit = fit_woe(d)
    return fit.encoded(d, [KEY], list(NUMERIC_FEATURES) + list(CATEGORICAL_FEATURES))


def drop_constant_woe(spark: SparkSession, base: str) -> DataFrame:
    return _fit(spark, base).constant


def information_value(spark: SparkSession, base: str) -> DataFrame:
    return _fit(spark, base).iv()


def iv_ranking(spark: SparkSession, base: str) -> DataFrame:
    iv = _fit(spark, base).iv()
    rank = F.row_number().over(_rank_window())
    return iv.select("feature", "iv", rank.alias("rank"))


def _rank_window():
    from pyspark.sql import Window
    # The IV table holds one row per feature.
    return Window.orderBy(F.desc("iv"), F.asc("feature"))


def feature_strength_report(spark: SparkSession, base: str) -> DataFrame:
    """Which attributes best separate defaulters from good payers: IV, its band, strongest first."""
    iv = _fit(spark, base).iv()
    return iv.select("feature", "iv", iv_band(F.col("iv")).alias("band"),
                     F.row_number().over(_rank_window()).alias("rank")).orderBy("rank")


def bad_rate_by_bin(spark: SparkSession, base: str) -> DataFrame:
    return _fit(spark, base).bad_rates().select("feature", "bin", "rows", "bad_rate")


def monotonicity(spark: SparkSession, base: str) -> DataFrame:
    return ev.monotonicity(_fit(spark, base).bad_rates())


def monotonic_rebin(spark: SparkSession, base: str) -> DataFrame:
    return ev.monotonic_rebin(_fit(spark, base).bad_rates())


def feature_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of every two encoded features that vary, from one pass over the sample.

    Strongly correlated features carry the same information, and the fit splits its weight between them."""
    sample = dev_sample(spark, base)
    fit = fit_woe(sample)
    names = sorted(fit.kept)
    found = []
    if len(names) > 1:
        means = {r["feature"]: r["mean"] for r in fit.enc_levels.groupBy("feature").agg(
            (F.sum(F.col("enc") * F.col("total")) / F.sum("total")).alias("mean")).collect()}
        table = correlations(fit.encoded(sample, (), names), names, [means[f] for f in names])
        found = [(names[i], names[j], float(table[i, j])) for i, j in combinations(range(len(names)), 2)]
    return spark.createDataFrame(found, "feature_a string, feature_b string, correlation double")


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    sample = prepare.development_sample(applications(spark, base)).select(KEY, TARGET, hash_start(KEY, 42))
    return split_rows(sample.transform(stored), KEY, TARGET, 0.3, 42)


def logistic_fit(spark: SparkSession, base: str) -> DataFrame:
    d = dev_sample(spark, base)
    fit = fit_woe(d)
    enc = fit.encoded(d, [TARGET], fit.kept).transform(stored)
    intercept, coefs, _ = fit_logistic(enc, fit.kept)
    rows = [("intercept", intercept)] + list(zip(fit.kept, coefs))
    return spark.createDataFrame(rows, "term string, coefficient double")


def train_and_save(spark: SparkSession, base: str, root: str, rebin: bool = False) -> TrainedScorecard:
    """Train on the training side of the labelled history and save the bundle under ``root``."""
    sample = sample_and_quarantine(spark, base, hash_start(KEY, 42))
    prepare.require_two_classes(sample)
    return train_split_and_save(split_rows(sample, KEY, TARGET, 0.3, 42), next_model_id(spark, base), root, rebin=rebin)


def train_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Train on the training side of the split and publish the bundle with metrics and IV."""
    return coefficient_rows(train_and_save(spark, base, scratch_path(spark, "trained_bundle")))


def train_save_score(spark: SparkSession, base: str) -> DataFrame:
    """Train and save a scorecard, then score all requests with nothing but the path it was saved under."""
    root = scratch_path(spark, "trained_bundle")
    train_and_save(spark, base, root)
    return score_requests_with(root, read_table(spark, base, "score_requests"))


def rebinned_scorecard(spark: SparkSession, base: str) -> DataFrame:
    """Scorecard trained with non-monotonic numeric bins merged to monotonic bad rates before WOE;
    its bundle and the old and new bins per feature are written as tables."""
    root = scratch_path(spark, "rebinned_bundle")
    t = train_and_save(spark, base, root, rebin=True)
    if t.fit.rebinned is not None:
        t.fit.rebinned.write.mode("overwrite").parquet(f"{root}/merged_bins")
    out = [
        (p, f, k, len(t.card.numeric[f]) if k == "numeric" else None, c, t.card.intercept)
        for p, f, k, c in t.card.ordered
    ]
    return spark.createDataFrame(
        out, "position int, feature string, kind string, n_bins int, coefficient double, intercept double")


# Reference SQL (DuckDB, tables as views under their names) for the jobs above.

LABEL_COUNTS_SQL = """
SELECT loan_status, count(*) AS rows, coalesce(loan_status IN (0, 1), false) AS valid
FROM loan_applications GROUP BY loan_status
"""

FEATURE_TARGET_SQL = """
SELECT person_age, person_income, person_home_ownership, person_emp_length, loan_intent, loan_grade, loan_amnt,
       loan_int_rate, loan_percent_income, cb_person_default_on_file, cb_person_cred_hist_length, loan_status
FROM loan_applications
"""

DISTINCT_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(DISTINCT {clean_double(c) if c in DOUBLE_COLUMNS else c}) AS distinct_values "
    f"FROM loan_applications"
    for c in APPLICATION_COLUMNS
)

NUMERIC_PROFILE_SQL = f"""
SELECT feature, count(*) AS rows, count(*) - count(x) AS nulls, min(x) AS min, max(x) AS max, avg(x) AS mean,
       count(DISTINCT x) AS distinct_values
FROM ({numeric_long(f"({DEVELOPMENT_SAMPLE_SQL})", "application_id")}) GROUP BY feature
"""

MEDIAN_IMPUTE_SQL = f"""
SELECT feature, quantile_cont(x, 0.5) AS median, count(*) - count(x) AS filled
FROM ({numeric_long(f"({DEVELOPMENT_SAMPLE_SQL})", "application_id")}) GROUP BY feature
"""

FILLED_VALUES_SQL = f"""
SELECT v.feature, coalesce(v.x, m.median) AS x
FROM ({numeric_long(f"({DEVELOPMENT_SAMPLE_SQL})", "application_id")}) v JOIN ({MEDIAN_IMPUTE_SQL}) m USING (feature)
"""

DROP_CONSTANT_RAW_SQL = f"""
SELECT feature, count(DISTINCT x) AS distinct_values, count(DISTINCT x) > 1 AS kept
FROM ({FILLED_VALUES_SQL}) GROUP BY feature
"""

QUANTILE_BINS_SQL = f"""
SELECT feature, edges, len(edges) - 1 AS n_bins FROM (
    SELECT feature,
           list_sort(list_distinct(quantile_cont(x, [{", ".join(str(i / 10) for i in range(11))}]))) AS edges
    FROM ({FILLED_VALUES_SQL}) GROUP BY feature
)
"""

EQUAL_WIDTH_BINS_SQL = f"""
SELECT feature,
       CASE WHEN min(x) = max(x) OR min(x) IS NULL THEN []::DOUBLE[]
            ELSE list_transform(range(11), lambda i: CASE WHEN i = 0 THEN min(x) - 0.001 * (max(x) - min(x))
                                                     WHEN i = 10 THEN max(x)
                                                     ELSE min(x) + i * (max(x) - min(x)) / 10 END) END AS edges
FROM ({FILLED_VALUES_SQL}) GROUP BY feature
"""

STRATIFIED_SPLIT_SQL = f"""
WITH d AS ({DEVELOPMENT_SAMPLE_SQL}),
c AS (SELECT loan_status, count(*) AS n FROM d GROUP BY loan_status),
tot AS (SELECT sum(n) AS n, (3 * sum(n) + 9) // 10 AS t FROM c),
q AS (SELECT c.loan_status, (tot.t * c.n) // tot.n AS base, (tot.t * c.n) % tot.n AS rem FROM c, tot),
r AS (SELECT *, row_number() OVER (ORDER BY rem DESC, loan_status) AS rr FROM q),
quota AS (SELECT loan_status, base + CASE WHEN rr <= (SELECT t FROM tot) - (SELECT sum(base) FROM q) THEN 1 ELSE 0 END
          AS quota FROM r),
o AS (SELECT application_id, loan_status,
             row_number() OVER (PARTITION BY loan_status
                                ORDER BY md5('42:' || CAST(application_id AS VARCHAR)), application_id) AS k
      FROM d)
SELECT o.application_id, o.loan_status, CASE WHEN o.k <= quota.quota THEN 'test' ELSE 'train' END AS sample
FROM o JOIN quota USING (loan_status)
"""
