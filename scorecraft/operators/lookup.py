"""Encoding and scoring with category levels kept as a table.

A categorical attribute can have any number of exact texts, so their WOE is joined to the rows. Spark
broadcasts the table while it is small and shuffles otherwise. Bins are few by construction and stay
expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scorecraft.functions import sqltext as sq
from scorecraft.operators.scoring import Scorecard, scoring_woe_sql

WOE_OF = "_woe_of_"


def with_category_woe(rows: DataFrame, categories: DataFrame, features: Sequence[str]) -> DataFrame:
    """``rows`` with column ``_woe_of_<feature>`` for each feature: the WOE of the row's exact text.

    ``categories`` holds (feature, category, woe), each text once per feature. A null or unknown text
    has a null WOE.
    """
    for f in features:
        own = categories.filter(F.col("feature") == f).select(
            F.col("category").alias("_category"), F.col("woe").alias(WOE_OF + f))
        rows = rows.join(own, F.col(f).cast("string") == F.col("_category"), "left").drop("_category")
    return rows


def category_woe_sql(feature: str) -> str:
    """The joined WOE of a row's text, 0 where it has none."""
    return f"coalesce({sq.ident(WOE_OF + feature)}, 0.0D)"


def score(rows: DataFrame, card: Scorecard, categories: DataFrame, out: str = "pd") -> DataFrame:
    """Every row and column of ``rows`` and its probability of default from published levels.

    Numeric values take the published bin of ``card``, texts the WOE of their row in ``categories``;
    whatever has no level counts as 0.
    """
    texts = [f for _, f, kind, _ in card.ordered if kind == "categorical"]
    z = sq.weighted_sum(card.intercept, [
        (c, category_woe_sql(f) if kind == "categorical" else scoring_woe_sql(card, f)) for _, f, kind, c in card.ordered])
    kept = [F.col(c) for c in rows.columns if c != out]
    return with_category_woe(rows, categories, texts).select(*kept, F.expr(sq.logistic(z)).alias(out))
