"""Fitting a WOE scorecard: bins, WOE levels, constant-feature pruning, regression and reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft import CATEGORICAL_FEATURES, NUMERIC_FEATURES, TARGET
from scorecraft.functions import sqltext as sq
from scorecraft.operators import evidence as ev
from scorecraft.operators import lookup
from scorecraft.operators.binning import BinSpec, fit_bins, published_edges, value_counts
from scorecraft.operators.bundle import METRICS_SCHEMA, bundle_tables, write_bundle
from scorecraft.operators.metrics import rounded_score, score_counts, split_metrics
from scorecraft.operators.model import fit_logistic
from scorecraft.operators.scoring import NumericLevel, Scorecard
from scorecraft.session import stored


@dataclass
class WoeFit:
    """Everything learned from the training rows before the regression."""

    specs: dict[str, BinSpec]
    categorical: list[str]
    counts: DataFrame  # (feature, level, total, bad, good)
    woe: DataFrame  # (feature, level, good, bad, woe)
    enc_levels: DataFrame  # (feature, level, total, bad, good, enc)
    constant: DataFrame  # (feature, min_woe, max_woe, kept)
    bins: ev.BinWoe
    kept: list[str]
    rebinned: DataFrame | None = None
    original_specs: dict[str, BinSpec] | None = None

    @property
    def features(self) -> list[str]:
        return list(self.specs) + list(self.categorical)

    def encoded(self, rows: DataFrame, keep: Sequence[str] = (), features: Sequence[str] | None = None) -> DataFrame:
        """The training WOE matrix: ``keep`` columns and one non-null double per feature."""
        feats = self.features if features is None else features
        texts = [f for f in feats if f not in self.specs]
        encoding = {f: lookup.category_woe_sql(f) if f in texts else ev.training_bin_woe_sql(f, self.specs[f], self.bins) for f in feats}
        return lookup.with_category_woe(rows, self.categories(), texts).select(
            *keep, *[F.expr(sql).alias(f) for f, sql in encoding.items()])

    def categories(self) -> DataFrame:
        """(feature, category, good, bad, woe) of every exact text seen in training."""
        return self.woe.filter(F.col("feature").isin(*self.categorical)).withColumnRenamed("level", "category")

    def iv(self) -> DataFrame:
        return ev.information_value(self.enc_levels.filter(F.col("feature").isin(*self.kept)))

    def bad_rates(self) -> DataFrame:
        return ev.bad_rates(self.counts, list(self.specs))


def level_counts(rows: DataFrame, numeric: Sequence[str], categorical: Sequence[str], label: str = TARGET,
                 by: Sequence[str] = ()) -> tuple[DataFrame | None, DataFrame | None]:
    """What a fit counts, per value of ``by``: rows and their labels for every exact text and every distinct number."""
    apart = {"by": by} if by else {}
    texts = values = None
    if categorical:
        texts = ev.good_bad_counts(rows, [(f, F.col(f).cast("string")) for f in categorical], label, **apart).transform(stored)
    if numeric:
        values = value_counts(rows, numeric, label, **apart).transform(stored)
    return texts, values


def fit_woe(rows: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
            categorical: Sequence[str] = CATEGORICAL_FEATURES, label: str = TARGET,
            q: int = 10, rebin: bool = False, counted: tuple[DataFrame, DataFrame] | None = None) -> WoeFit:
    """Bin, count and encode in two passes over the rows (one for distinct numbers, one for texts).

    The passes are spared where ``counted`` holds their stored results, as ``level_counts`` returns them."""
    specs: dict[str, BinSpec] = {}
    parts = []
    texts, values = counted or level_counts(rows, numeric, categorical, label)
    if categorical:
        parts.append(texts)
    if numeric:
        specs = fit_bins(rows, numeric, q, counts=values.drop("bad"))
        parts.append(ev.bin_counts(values, specs))
    counts = reduce(DataFrame.unionByName, parts).transform(stored)
    rebinned, original = None, None
    if rebin:
        rebinned = ev.monotonic_rebin(ev.bad_rates(counts, list(specs))).transform(stored)
        original = specs
        specs = ev.merged_specs(specs, rebinned.collect())
        counts = reduce(DataFrame.unionByName, [*parts[:-1], ev.bin_counts(values, specs)]).transform(stored)
    woe = ev.woe_table(counts).transform(stored)
    bins = ev.BinWoe.from_table(woe, specs)
    enc_levels = ev.encoded_levels(counts, woe).transform(stored)
    features = list(specs) + list(categorical)
    constant = ev.constant_check(enc_levels, features).transform(stored)
    kept = [r["feature"] for r in constant.collect() if r["kept"]]
    return WoeFit(specs, list(categorical), counts, woe, enc_levels, constant, bins, kept, rebinned, original)


@dataclass
class TrainedScorecard:
    fit: WoeFit
    card: Scorecard
    n_train: int
    encoded: DataFrame  # the label and one WOE column per final feature of every training row


def build_scorecard(fit: WoeFit, intercept: float, coefs: Sequence[float], n_train: int,
                    label: str = TARGET) -> Scorecard:
    """The published form: final features in order, rounded bin edges, WOE and counts per bin.

    Category levels stay in the fit's table."""
    features, numeric, medians, methods = [], {}, {}, {}
    for pos, (f, c) in enumerate(zip(fit.kept, coefs)):
        if f in fit.specs:
            s = fit.specs[f]
            features.append((pos, f, "numeric", float(c)))
            pub, _ = published_edges(s)
            woe = fit.bins.woe.get(f, {})
            levels = []
            for i in range(s.n_bins):
                gb = fit.bins.counts.get((f, i))
                levels.append(NumericLevel(i, pub[i], pub[i + 1], s.edges[i], s.edges[i + 1], woe.get(i),
                                           gb[0] if gb else None, gb[1] if gb else None))
            numeric[f] = levels
            medians[f] = s.median
            methods[f] = s.method
        else:
            features.append((pos, f, "categorical", float(c)))
    return Scorecard(None, float(intercept), features, numeric, medians=medians, methods=methods,
                     status="challenger", target=label, n_train=n_train)


def train_scorecard(rows: DataFrame, numeric: Sequence[str] = NUMERIC_FEATURES,
                    categorical: Sequence[str] = CATEGORICAL_FEATURES, label: str = TARGET,
                    q: int = 10, rebin: bool = False, counted: tuple[DataFrame, DataFrame] | None = None,
                    start: Scorecard | None = None) -> TrainedScorecard:
    """Fit bins and WOE on ``rows``, drop constant encodings, fit the penalised regression.

    ``rows`` are read several times, so they should come from a stored table. The regression begins at the
    coefficients of ``start``, if given, and ends at the same optimum from anywhere."""
    fit = fit_woe(rows, numeric, categorical, label, q, rebin, counted)
    encoded = fit.encoded(rows, [label], fit.kept).transform(stored)
    intercept, coefs, n = fit_logistic(
        encoded, fit.kept, label, start=start and (start.intercept, {f: c for _, f, _, c in start.features}))
    return TrainedScorecard(fit, build_scorecard(fit, intercept, coefs, n, label), n, encoded)


def coefficient_rows(t: TrainedScorecard) -> DataFrame:
    """One row per final feature: position, feature, kind, coefficient, intercept, n_train."""
    spark = t.fit.counts.sparkSession
    rows = [(p, f, k, c, t.card.intercept, t.n_train) for p, f, k, c in t.card.ordered]
    return spark.createDataFrame(
        rows, "position int, feature string, kind string, coefficient double, intercept double, n_train long"
    )


def card_tables(t: TrainedScorecard, model_id: int, status: str = "challenger",
                name: str = "application_scorecard", version: str = "new") -> tuple[DataFrame, DataFrame]:
    """A fitted scorecard in the published model and level table form."""
    card, spark = t.card, t.fit.woe.sparkSession
    feats = [(p, f, k, float(c)) for p, f, k, c in card.ordered]
    models = spark.createDataFrame(
        [(model_id, name, version, status, card.format_version, card.target, float(card.intercept),
          card.n_train, None, feats)],
        "model_id long, model_name string, version string, status string, format_version int, target string, "
        "intercept double, n_train long, trained_ts timestamp, "
        "features array<struct<position:int,feature:string,kind:string,coefficient:double>>",
    )
    rows = []
    for f, levels in card.numeric.items():
        for lv in levels:
            rows.append((model_id, f, "numeric", card.methods.get(f), lv.bin, lv.lower, lv.upper, lv.exact_lower,
                         lv.exact_upper, card.medians.get(f), None, lv.good, lv.bad, lv.woe))
    levels_df = spark.createDataFrame(
        rows,
        "model_id long, feature string, kind string, method string, bin int, lower double, upper double, "
        "exact_lower double, exact_upper double, median double, category string, good long, bad long, woe double",
    )
    texts = t.fit.categories().filter(F.col("feature").isin(*t.fit.kept)).select(
        F.lit(model_id).cast("long").alias("model_id"), "feature", F.lit("categorical").alias("kind"), "category", "good", "bad", "woe")
    return models, levels_df.unionByName(texts, allowMissingColumns=True)


def training_pd(t: TrainedScorecard, label: str = TARGET) -> DataFrame:
    """Label and pd of every training row from its training encoding (median fill, exact edges)."""
    z = sq.weighted_sum(t.card.intercept, [(c, sq.ident(f)) for _, f, _, c in t.card.ordered])
    return t.encoded.select(label, F.expr(sq.logistic(z)).alias("pd"))


def publish(t: TrainedScorecard, test_rows: DataFrame, model_id: int, root: str,
            label: str = TARGET) -> dict[str, DataFrame]:
    """Write the bundle of a trained scorecard under ``root``: model, features, bins, woe, metrics
    (train and test AUC and KS, score PSI) and IV, plus the monotonicity report of its bins.

    Training rows are scored with their training encoding and test rows with the published
    bins, as the fit and later scoring see them.
    """
    spark = test_rows.sparkSession
    models, levels = card_tables(t, model_id)
    tables = bundle_tables(models, levels)
    side = lambda name, rows: rows.select(F.lit(name).alias("sample"), label, rounded_score(F.col("pd")).alias("score"))
    scored = side("train", training_pd(t, label)).unionByName(
        side("test", lookup.score(test_rows, t.card, t.fit.categories())))
    found = split_metrics(score_counts(scored, ["sample"], "score", label).transform(stored)).first()
    values = [(model_id, k, found[k]) for k in ("auc_train", "auc_test", "ks_train", "ks_test", "psi")]
    tables["metrics"] = spark.createDataFrame(values, METRICS_SCHEMA)
    tables["iv"] = t.fit.iv().select(F.lit(model_id).cast("long").alias("model_id"), "feature", "iv")
    write_bundle(tables, root)
    ev.monotonicity(t.fit.bad_rates()).write.mode("overwrite").parquet(f"{root}/monotonicity")
    return tables


def train_split_and_save(split: DataFrame, model_id: int, root: str, label: str = TARGET, rebin: bool = False) -> TrainedScorecard:
    """Train on the rows whose ``sample`` is train, measure on the others and save the bundle under ``root``.

    ``split`` is read several times, so it should come from a stored table."""
    t = train_scorecard(split.filter(F.col("sample") == "train"), label=label, rebin=rebin)
    publish(t, split.filter(F.col("sample") == "test"), model_id, root, label)
    return t
