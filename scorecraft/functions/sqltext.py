"""Spark SQL text for expressions compiled from a fitted model.

A scorecard is applied as long CASE WHEN chains, map literals and a weighted sum. Built through the
Column API, every literal, comparison and branch is a separate call into the JVM; stated as SQL text,
the whole expression crosses once and is parsed there. Plans come out the same, but a wide card or
a row that picks one of many models is planned in a fraction of the time.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def double(v: float | None) -> str:
    """A double literal that reads back as exactly ``v`` (null, infinities and NaN included)."""
    if v is None:
        return "CAST(NULL AS DOUBLE)"
    v = float(v)
    if not math.isfinite(v):
        return f"CAST('{v!r}' AS DOUBLE)"
    return f"{v!r}D"


def text(s: str | None) -> str:
    """A string literal holding exactly ``s``, written as UTF-8 bytes so that no quoting or escape
    setting of the parser can change it."""
    if s is None:
        return "CAST(NULL AS STRING)"
    return f"CAST(X'{s.encode('utf-8').hex().upper()}' AS STRING)"


def ident(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def case(branches: Iterable[tuple[str, str]], otherwise: str = "NULL") -> str:
    """``CASE WHEN c1 THEN v1 ... ELSE otherwise END``; just ``otherwise`` when there are no branches."""
    body = " ".join(f"WHEN {c} THEN {v}" for c, v in branches)
    return f"CASE {body} ELSE {otherwise} END" if body else otherwise


def clean_double(name: str) -> str:
    """The column as double with NaN as null."""
    v = f"CAST({ident(name)} AS DOUBLE)"
    return f"CASE WHEN NOT isnan({v}) THEN {v} END"


def step(name: str, levels: Sequence[tuple[float | None, float | None, str]], outside: str = "NULL",
         first_closed: bool = False, median: float | None = None) -> str:
    """The value of the level ``lower < x <= upper`` that holds the column; ``outside`` where there is none.

    ``levels`` are (lower, upper, value); ``first_closed`` puts the first lower bound into its level. Null and
    NaN count as ``median``. Levels in ascending order take one comparison each, as NaN sorts above every
    number, which keeps the code generated for a scorecard short enough for the JVM to compile.
    """
    x = f"CAST({ident(name)} AS DOUBLE)"
    branches = []
    if median is not None:
        held = (value for i, (lo, hi, value) in enumerate(levels) if lo is not None and hi is not None
                and (lo < median <= hi or (first_closed and i == 0 and median == lo)))
        branches.append((f"{x} IS NULL OR isnan({x})", next(held, outside)))
    bounds = [b for lo, hi, _ in levels for b in (lo, hi)]
    if None in bounds or any(math.isnan(b) for b in bounds) or bounds != sorted(bounds):
        v = clean_double(name)
        return case(branches + [
            (f"({v} > {double(lo)} AND {v} <= {double(hi)})" + (f" OR {v} = {double(lo)}" if first_closed and i == 0 else ""), value)
            for i, (lo, hi, value) in enumerate(levels)], outside)
    end = None
    for lo, hi, value in levels:
        if lo != end:
            branches.append((f"{x} {'<' if first_closed and end is None else '<='} {double(lo)}", outside))
        branches.append((f"{x} <= {double(hi)}", value))
        end = hi
    return case(branches, outside)


def weighted_sum(intercept: float, terms: Iterable[tuple[float, str]]) -> str:
    """``intercept + c1 * x1 + c2 * x2 ...``, added left to right in the given order."""
    return " + ".join([double(intercept)] + [f"{double(c)} * ({x})" for c, x in terms])


def logistic(z: str) -> str:
    return f"1.0D / (1.0D + exp(-({z})))"


def column(sql: str) -> Column:
    return F.expr(sql)
