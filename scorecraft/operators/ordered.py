"""Order statistics without sending a whole group to one task.

Running sums, exact ranks and exact quantiles need rows in order. A window ordered over a whole
group (a feature, or all scores of a model) would put that group into one task. Instead the rows
are range-partitioned on ``(group, order)`` the way a distributed sort does it, each partition is
totalled, and the small table of partition totals (partitions x groups rows, checked before it is
collected) gives every partition its starting offset. The ordered window then runs inside one range
partition only, whose size Spark's sampled range bounds keep near the table size over the partition
count, however large a group is. Equal order values always share a partition.

Inputs are usually already reduced to one row per distinct ``(group, value)`` with a count, so the
ordered work grows with the number of distinct values rather than rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from scorecraft.session import stored

GROUP = "_grp"
BUCKET = "_bucket"
MAX_SUMMARY_ROWS = 1_000_000


def _with_group(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, list[str]]:
    """Give an ungrouped input a constant key so that every step stays an equi-join."""
    if keys:
        return df, list(keys)
    return df.withColumn(GROUP, F.lit(0)), [GROUP]


def _partitions(df: DataFrame, n_parts: int | None) -> int:
    if n_parts:
        return n_parts
    return max(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)


def _collect_bounded(df: DataFrame, what: str) -> list:
    rows = df.limit(MAX_SUMMARY_ROWS + 1).collect()
    if len(rows) > MAX_SUMMARY_ROWS:
        raise ValueError(f"more than {MAX_SUMMARY_ROWS} rows of {what} are too many to keep on the driver")
    return rows


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str] | str,
    measures: Sequence[str],
    n_parts: int | None = None,
) -> tuple[DataFrame, dict[tuple, dict[str, int]]]:
    """Inclusive running sums ``cum_<m>`` of ``measures`` along ``order_cols`` within ``keys``.

    Rows tied on ``keys`` plus ``order_cols`` are summed in an arbitrary order among themselves, so
    callers either make the order unique or reduce ties to one row first. Returns the rows (with
    ``_bucket`` and the running sums) and the group totals ``{key tuple: {measure: total}}``.
    """
    order_cols = [order_cols] if isinstance(order_cols, str) else list(order_cols)
    df, gk = _with_group(df, keys)
    parts = _partitions(df, n_parts)
    ranged = (
        df.repartitionByRange(parts, *[F.col(c) for c in gk + order_cols])
        .withColumn(BUCKET, F.spark_partition_id())
        .transform(stored)
    )
    totals = ranged.groupBy(*gk, BUCKET).agg(*[F.sum(m).cast("long").alias(m) for m in measures])
    rows = sorted(
        _collect_bounded(totals, "partition totals"),
        key=lambda r: (tuple((r[k] is None, r[k]) for k in gk), r[BUCKET]),
    )
    offsets, group_totals = [], {}
    for r in rows:
        g = tuple(r[k] for k in gk)
        acc = group_totals.setdefault(g, {m: 0 for m in measures})
        offsets.append((*g, r[BUCKET], *[acc[m] for m in measures]))
        for m in measures:
            acc[m] += int(r[m] or 0)
    schema = StructType(
        [totals.schema[k] for k in gk]
        + [totals.schema[BUCKET]]
        + [StructField(f"_off_{m}", LongType()) for m in measures]
    )
    spark = df.sparkSession
    off_df = spark.createDataFrame(offsets, schema)
    inside = (
        Window.partitionBy(*gk, BUCKET).orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    # The offsets table holds one row per (group, partition), a bounded size checked above.
    out = ranged.join(F.broadcast(off_df), [*gk, BUCKET]).select(
        *ranged.columns,
        *[(F.col(f"_off_{m}") + F.sum(m).over(inside)).alias(f"cum_{m}") for m in measures],
    )
    if not keys:
        out = out.drop(GROUP)
        group_totals = {(): v for v in group_totals.values()}
    return out, group_totals


def _lerp(lo: float, hi: float, t: float) -> float:
    """Linear interpolation, evaluated from the nearer end for accuracy."""
    diff = hi - lo
    return hi - diff * (1 - t) if t >= 0.5 else lo + diff * t


def quantile_positions(n: int, fractions: Sequence[tuple[int, int]]) -> list[tuple[int, int, Fraction]]:
    """0-based ranks (lo, hi) and interpolation weight of each quantile num / den at (n - 1) * num / den."""
    out = []
    for num, den in fractions:
        pos = Fraction((n - 1) * num, den)
        lo = pos.numerator // pos.denominator
        frac = pos - lo
        out.append((lo, lo + 1 if frac else lo, frac))
    return out


def exact_quantiles_dict(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Sequence[tuple[int, int]],
    midpoint_mean: bool = False,
    n_parts: int | None = None,
) -> dict[tuple, list[float]]:
    """Exact interpolated quantiles per group from a table of distinct values and their counts.

    For each fraction ``num / den`` the quantile sits at 0-based position ``(n - 1) * num / den`` of
    the ascending values, repeats counted, and is interpolated between its two neighbours. With
    ``midpoint_mean`` a position halfway between two values gives their mean ``(lo + hi) / 2``.
    Only the rows holding a wanted rank (two per fraction and group at most) reach the driver.
    """
    rows, totals = running_totals(counts, keys, [value_col], [count_col], n_parts)
    gk = list(keys)
    wanted = {}
    for g, t in totals.items():
        n = t[count_col]
        if n <= 0:
            continue
        ranks = sorted({r for lo, hi, _ in quantile_positions(n, fractions) for r in (lo, hi)})
        wanted[g] = ranks
    if not wanted:
        return {}
    cum = F.col(f"cum_{count_col}")
    start = cum - F.col(count_col)
    if gk:
        rank_schema = StructType([rows.schema[k] for k in gk] + [StructField("_ranks", ArrayType(LongType()))])
        rank_df = rows.sparkSession.createDataFrame([(*g, r) for g, r in wanted.items()], rank_schema)
        hits = rows.join(F.broadcast(rank_df), gk).filter(F.exists("_ranks", lambda r: (start <= r) & (r < cum)))
    else:
        ranks = wanted[()]
        arr = F.array(*[F.lit(int(r)) for r in ranks])
        hits = rows.filter(F.exists(arr, lambda r: (start <= r) & (r < cum)))
    found: dict[tuple, list[tuple[int, int, float]]] = {}
    for r in _collect_bounded(hits.select(*gk, value_col, count_col, f"cum_{count_col}"), "quantile hits"):
        g = tuple(r[k] for k in gk)
        c = int(r[f"cum_{count_col}"])
        found.setdefault(g, []).append((c - int(r[count_col]), c, float(r[value_col])))
    out = {}
    for g, ranges in found.items():
        n = totals[g][count_col]

        def at(rank: int) -> float:
            for s, e, v in ranges:
                if s <= rank < e:
                    return v
            raise RuntimeError("rank not found")

        vals = []
        for lo, hi, frac in quantile_positions(n, fractions):
            a, b = at(lo), at(hi)
            if hi == lo or a == b:
                vals.append(a)
            elif midpoint_mean and frac == Fraction(1, 2):
                vals.append((a + b) / 2)
            else:
                vals.append(_lerp(a, b, float(frac)))
        out[g] = vals
    return out


def exact_quantiles(
    counts: DataFrame,
    keys: Sequence[str],
    value_col: str,
    count_col: str,
    fractions: Sequence[tuple[int, int]],
    out_col: str = "quantiles",
    midpoint_mean: bool = False,
    n_parts: int | None = None,
) -> DataFrame:
    """As ``exact_quantiles_dict``, returned as a small DataFrame ``(keys, out_col)``."""
    res = exact_quantiles_dict(counts, keys, value_col, count_col, fractions, midpoint_mean, n_parts)
    schema = StructType([counts.schema[k] for k in keys] + [StructField(out_col, ArrayType(DoubleType()))])
    return counts.sparkSession.createDataFrame([(*g, v) for g, v in res.items()], schema)


def quantile_table(counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str, parts: int) -> DataFrame:
    """Exact interpolated quantiles at k / parts for any number of groups: ``keys`` and the array ``edges``.

    ``counts`` has one row per group and distinct value; keys are not null. The result stays a table, and
    a group of any size spreads over tasks: only its totals per range of values come together.
    """
    keys = list(keys)
    ranged = (counts.repartitionByRange(_partitions(counts, None), *keys, value_col)
              .withColumn(BUCKET, F.spark_partition_id()).transform(stored))
    group = Window.partitionBy(*keys)
    so_far = group.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = ranged.groupBy(*keys, BUCKET).agg(F.sum(count_col).alias("_in")).select(
        *keys, BUCKET, (F.sum("_in").over(so_far) - F.col("_in")).alias("_before"), F.sum("_in").over(group).alias("_n"))
    inside = Window.partitionBy(*keys, BUCKET).orderBy(value_col).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = ranged.join(offsets, [*keys, BUCKET]).withColumn("_end", F.col("_before") + F.sum(count_col).over(inside))
    # Quantile k lies _part / parts of the way from rank _low to the next.
    held = lambda rank: (rank >= F.col("_end") - F.col(count_col)) & (rank < F.col("_end"))
    low = lambda k: F.floor(k * (F.col("_n") - 1) / parts)
    part = lambda k: F.pmod(k * (F.col("_n") - 1), F.lit(parts))
    steps = F.sequence(F.lit(0).cast("long"), F.lit(parts).cast("long"))
    near = F.filter(steps, lambda k: held(low(k)) | held(low(k) + F.signum(part(k)).cast("long")))
    found = rows.select(*keys, value_col, "_n", "_end", count_col, F.explode(near).alias("_k"))
    k = F.col("_k")
    a = F.min(F.when(held(low(k)), F.col(value_col)))
    b = F.min(F.when(held(low(k) + F.signum(part(k)).cast("long")), F.col(value_col)))
    ends = found.groupBy(*keys, "_k").agg(a.alias("_a"), b.alias("_b"), (F.min(part(k)) / parts).alias("_t"))
    gap, t = F.col("_b") - F.col("_a"), F.col("_t")
    edge = F.when(gap == 0, F.col("_a")).when(t >= 0.5, F.col("_b") - gap * (1 - t)).otherwise(F.col("_a") + gap * t)
    pairs = F.array_sort(F.collect_list(F.struct("_k", edge.alias("edge"))))
    return ends.groupBy(*keys).agg(pairs.getField("edge").alias("edges"))
