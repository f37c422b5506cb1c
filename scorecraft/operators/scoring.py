"""Applying a scorecard: compiled into one projection of built-in expressions.

A scorecard is a small object (an intercept, a coefficient per feature and a few levels per
feature). It is turned into ``CASE WHEN`` chains and map literals, so scoring a table is a single
narrow projection with no shuffle and no Python evaluation, and it works unchanged on a stream.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from scorecraft.functions import sqltext as sq
from scorecraft.functions.columns import nan_to_null

MAX_LEVELS_PER_MODEL = 100_000
MAX_MODELS = 1_000


@dataclass
class NumericLevel:
    bin: int
    lower: float
    upper: float
    exact_lower: float | None
    exact_upper: float | None
    woe: float | None
    good: int | None = None
    bad: int | None = None


@dataclass
class Scorecard:
    """One model: intercept, ordered features and their levels."""

    model_id: int | None
    intercept: float
    features: list[tuple[int, str, str, float]]  # (position, feature, kind, coefficient)
    numeric: dict[str, list[NumericLevel]] = field(default_factory=dict)
    categorical: dict[str, dict[str, tuple[float | None, int | None, int | None]]] = field(default_factory=dict)
    medians: dict[str, float | None] = field(default_factory=dict)
    methods: dict[str, str] = field(default_factory=dict)
    status: str | None = None
    target: str = "loan_status"
    format_version: int = 2
    n_train: int | None = None
    name: str | None = None
    version: str | None = None
    category_rows: dict[str, int] = field(default_factory=dict)

    @property
    def ordered(self) -> list[tuple[int, str, str, float]]:
        return sorted(self.features, key=lambda t: t[0])

    def kind(self, feature: str) -> str:
        for _, f, k, _ in self.features:
            if f == feature:
                return k
        raise KeyError(feature)


def load_scorecards(models: DataFrame, levels: DataFrame) -> dict[int, Scorecard]:
    """Scorecards from the published model and level tables.

    The tables are small by nature (a few models, tens of levels each); their sizes are checked
    before they are collected to build expressions.
    """
    n_models = models.count()
    if n_models > MAX_MODELS:
        raise ValueError(f"{n_models} models are too many to compile into one projection")
    n_levels = levels.count()
    if n_levels > MAX_LEVELS_PER_MODEL * max(n_models, 1):
        raise ValueError(f"{n_levels} levels are too many to compile into expressions")
    cards: dict[int, Scorecard] = {}
    for m in models.collect():
        feats = [(int(x["position"]), x["feature"], x["kind"], float(x["coefficient"])) for x in (m["features"] or [])]
        cards[int(m["model_id"])] = Scorecard(
            model_id=int(m["model_id"]), intercept=float(m["intercept"]), features=feats,
            status=m["status"], target=m["target"], format_version=int(m["format_version"]),
            n_train=int(m["n_train"]), name=m["model_name"], version=m["version"],
        )
    for r in levels.collect():
        card = cards.get(int(r["model_id"]))
        if card is None:
            continue
        f = r["feature"]
        woe = None if r["woe"] is None else float(r["woe"])
        if r["kind"] == "numeric":
            card.numeric.setdefault(f, []).append(NumericLevel(
                int(r["bin"]) if r["bin"] is not None else -1, r["lower"], r["upper"],
                r["exact_lower"], r["exact_upper"], woe, r["good"], r["bad"]))
            card.medians[f] = r["median"]
            card.methods[f] = r["method"]
        else:
            card.categorical.setdefault(f, {})[r["category"]] = (woe, r["good"], r["bad"])
            card.category_rows[f] = card.category_rows.get(f, 0) + 1
    for card in cards.values():
        for f in card.numeric:
            card.numeric[f].sort(key=lambda lv: lv.bin)
    return cards


def card_problems(card: Scorecard) -> list[str]:
    """Checks a compiled scorecard must pass before it scores anything (the same rules as the
    bundle checks, applied to the already collected model)."""
    out = []
    if card.format_version != 2:
        out.append("format_version")
    if card.target != "loan_status":
        out.append("target")
    positions = sorted(p for p, _, _, _ in card.features)
    names = [f for _, f, _, _ in card.features]
    if positions != list(range(len(positions))) or len(set(names)) != len(names):
        out.append("feature positions")
    for _, f, kind, coef in card.features:
        if kind == "numeric":
            levels = card.numeric.get(f, [])
            if not levels or f in card.categorical:
                out.append(f"levels of {f}")
                continue
            bins_ok = [lv.bin for lv in levels] == list(range(len(levels))) and all(
                lv.lower is not None and lv.upper is not None and lv.lower < lv.upper for lv in levels
            ) and all(a.upper == b.lower for a, b in zip(levels, levels[1:]))
            if not bins_ok:
                out.append(f"bins of {f}")
        else:
            if not card.categorical.get(f) or f in card.numeric or card.category_rows.get(f, 0) != len(card.categorical[f]) \
                    or None in card.categorical[f]:
                out.append(f"categories of {f}")
        if not math.isfinite(coef):
            out.append(f"coefficient of {f}")
    if not math.isfinite(card.intercept):
        out.append("intercept")
    return out


def champion(cards: dict[int, Scorecard], status: str = "champion") -> Scorecard:
    found = [c for c in cards.values() if c.status == status]
    if len(found) != 1:
        raise ValueError(f"expected one {status} scorecard, found {len(found)}")
    return found[0]


def clean_numeric(col: str) -> Column:
    return nan_to_null(F.col(col).cast("double"))


def _numeric_chain(card: Scorecard, feature: str, value) -> str:
    """WOE of the published bin ``lower < v <= upper`` as SQL; null when no bin matches."""
    return sq.step(feature, [(lv.lower, lv.upper, value(lv)) for lv in card.numeric.get(feature, [])])


def _numeric_woe_sql(card: Scorecard, feature: str) -> str:
    return f"CAST({_numeric_chain(card, feature, lambda lv: sq.double(lv.woe))} AS DOUBLE)"


def _numeric_bin_sql(card: Scorecard, feature: str) -> str:
    return f"CAST({_numeric_chain(card, feature, lambda lv: str(int(lv.bin)))} AS INT)"


def numeric_woe(card: Scorecard, feature: str) -> Column:
    """WOE of the published bin ``lower < value <= upper``; null when no bin matches or its WOE is null."""
    return F.expr(_numeric_woe_sql(card, feature))


def numeric_bin(card: Scorecard, feature: str) -> Column:
    """Published bin number of the value, null when no bin matches."""
    return F.expr(_numeric_bin_sql(card, feature))


def _category_map_sql(card: Scorecard, feature: str, with_null_woe: bool = False) -> str | None:
    items = [(k, w) for k, (w, _, _) in card.categorical.get(feature, {}).items() if k is not None]
    if not with_null_woe:
        items = [(k, w) for k, w in items if w is not None]
    if not items:
        return None
    return "map(" + ", ".join(f"{sq.text(k)}, {sq.double(w)}" for k, w in items) + ")"


def _categorical_woe_sql(card: Scorecard, feature: str) -> str:
    lookup = _category_map_sql(card, feature)
    if lookup is None:
        return "CAST(NULL AS DOUBLE)"
    return f"try_element_at({lookup}, CAST({sq.ident(feature)} AS STRING))"


def categorical_woe(card: Scorecard, feature: str) -> Column:
    """WOE of the level whose category equals the text exactly; null for null or unseen text."""
    return F.expr(_categorical_woe_sql(card, feature))


def _raw_woe_sql(card: Scorecard, feature: str) -> str:
    if card.kind(feature) == "numeric":
        return _numeric_woe_sql(card, feature)
    return _categorical_woe_sql(card, feature)


def raw_woe(card: Scorecard, feature: str) -> Column:
    return F.expr(_raw_woe_sql(card, feature))


def scoring_woe_sql(card: Scorecard, feature: str, present: Sequence[str] | None = None) -> str:
    if present is not None and feature not in present:
        return "0.0D"
    return f"coalesce({_raw_woe_sql(card, feature)}, 0.0D)"


def scoring_woe(card: Scorecard, feature: str, present: Sequence[str] | None = None) -> Column:
    """The value scoring uses: the level's WOE, or 0 for null, NaN, unmatched or null-WOE values.
    A model feature absent from the input columns is 0."""
    return F.expr(scoring_woe_sql(card, feature, present))


def _training_chain(card: Scorecard, feature: str, value, outside: str = "NULL") -> str:
    return sq.step(feature, [(lv.exact_lower, lv.exact_upper, value(lv)) for lv in card.numeric.get(feature, [])],
                   outside, True, card.medians.get(feature))


def training_path_woe(card: Scorecard, feature: str) -> Column:
    """How training rows were encoded: null or NaN take the stored median, exact edges, the first
    bin also holding its exact lower edge; no bin or a null WOE gives 0."""
    return F.expr(_training_chain(card, feature, lambda lv: sq.double(lv.woe if lv.woe is not None else 0.0), "0.0D"))


def training_path_bin(card: Scorecard, feature: str) -> Column:
    return F.expr(f"CAST({_training_chain(card, feature, lambda lv: str(int(lv.bin)))} AS INT)")


def _z_sql(card: Scorecard, present: Sequence[str] | None = None) -> str:
    return sq.weighted_sum(card.intercept, [(c, scoring_woe_sql(card, f, present)) for _, f, _, c in card.ordered])


def z_expr(card: Scorecard, present: Sequence[str] | None = None) -> Column:
    return F.expr(_z_sql(card, present))


def pd_expr(card: Scorecard, present: Sequence[str] | None = None) -> Column:
    return F.expr(sq.logistic(_z_sql(card, present)))


def score(df: DataFrame, card: Scorecard, out: str = "pd") -> DataFrame:
    """Every input row and column, plus the probability of default (an existing ``pd`` is replaced)."""
    missing = [f for _, f, _, _ in card.features if f not in df.columns]
    if missing:
        raise ValueError(f"input lacks model features {missing}")
    cols = [F.col(c) for c in df.columns if c != out]
    return df.select(*cols, pd_expr(card).alias(out))


def by_model(model_col: Column, cards: dict[int, Scorecard], build, kind: str = "double") -> Column:
    """Pick, per row, the expression of the model the row names (null for an unknown model)."""
    expr = None
    for mid, card in sorted(cards.items()):
        cond = model_col == F.lit(mid)
        expr = F.when(cond, build(card)) if expr is None else expr.when(cond, build(card))
    return F.lit(None).cast(kind) if expr is None else expr


def encoded_columns(card: Scorecard) -> list[Column]:
    """One non-null double column per model feature, in position order, named as the feature."""
    return [scoring_woe(card, f).alias(f) for _, f, _, _ in card.ordered]


def neutral_reason(card: Scorecard, feature: str) -> Column:
    """Why scoring sets a value to 0: null (null or NaN), no_level, empty_level; null when it has a WOE."""
    if card.kind(feature) == "numeric":
        v = clean_numeric(feature)
        matched = numeric_bin(card, feature).isNotNull()
    else:
        v = F.col(feature)
        lookup = _category_map_sql(card, feature, with_null_woe=True)
        matched = F.lit(False) if lookup is None else F.expr(
            f"map_contains_key({lookup}, CAST({sq.ident(feature)} AS STRING))")
        matched = F.coalesce(matched, F.lit(False))
    return (
        F.when(v.isNull(), F.lit("null"))
        .when(~matched, F.lit("no_level"))
        .when(raw_woe(card, feature).isNull(), F.lit("empty_level"))
    )
