"""Preparing the labelled application history for modelling."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DateType, NumericType, StringType, TimestampNTZType, TimestampType

from scorecraft import TARGET
from scorecraft.functions.columns import nan_free, nan_to_null
from scorecraft.session import stored

VALID_LABELS = (0, 1)
MAX_REPEATED_KEYS = 4_000_000
"""Repeated keys that are broadcast at most, some 150 MB."""


def reduce_repeats(df: DataFrame, key: str, reduce: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``df`` with ``reduce`` applied to the rows whose ``key`` occurs more than once or is null.

    Reducing rows with texts sorts them, and most keys occur once, so their rows pass as they are. Where too
    many keys are repeated to be broadcast, ``reduce`` gets all rows.
    """
    repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(
        key, F.lit(True).alias("_repeated")).transform(stored)
    if repeated.count() > MAX_REPEATED_KEYS:
        return reduce(df)
    marked = df.join(F.broadcast(repeated), key, "left")
    several = F.col(key).isNull() | F.col("_repeated").isNotNull()
    return marked.filter(~several).select(*df.columns).unionByName(reduce(marked.filter(several).select(*df.columns)))


def latest_per_key(df: DataFrame, key: str, order_cols: Sequence[str]) -> DataFrame:
    """Keep, for each ``key``, the row with the largest ``order_cols`` (a lexicographic max).

    It is one hash aggregation with a map-side partial step, so a key that holds a large share of
    the rows is reduced on every mapper before the shuffle.
    """
    rest = [c for c in df.columns if c != key and c not in order_cols]
    packed = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])).alias("_row")
    out = df.groupBy(key).agg(packed)
    return out.select(key, *[F.col(f"_row.{c}").alias(c) for c in order_cols + list(rest)]).select(*df.columns)


def label_is_valid(label: str = TARGET):
    return F.col(label).isin(*VALID_LABELS) & F.col(label).isNotNull()


def latest_records(applications: DataFrame, key: str = "application_id", ts: str = "application_ts") -> DataFrame:
    """One row per application, its latest record, with NaN in double columns as null and text as stored.

    Exact repeats collapse because they share key and timestamp; of a resubmitted application only the
    record with the latest timestamp is kept.
    """
    return reduce_repeats(nan_free(applications), key, lambda rows: latest_per_key(rows, key, [ts]))


def development_sample(applications: DataFrame, key: str = "application_id", ts: str = "application_ts",
                       label: str = TARGET) -> DataFrame:
    """The modelling sample: latest records with a valid label."""
    return latest_records(applications, key, ts).filter(label_is_valid(label))


def quarantined(latest: DataFrame, label: str = TARGET) -> DataFrame:
    """Latest records left out of the sample because their label is null or not 0/1."""
    return latest.filter(~F.coalesce(label_is_valid(label), F.lit(False)))


def label_counts(applications: DataFrame, label: str = TARGET) -> DataFrame:
    """Rows per label value over the raw table, null included, with whether the value is a valid label."""
    return applications.groupBy(label).agg(F.count(F.lit(1)).alias("rows")).select(
        F.col(label), "rows", F.coalesce(F.col(label).isin(*VALID_LABELS), F.lit(False)).alias("valid")
    )


def require_two_classes(sample: DataFrame, label: str = TARGET) -> tuple[int, int]:
    """Refuse to train on a one-class target. Returns (good, bad) row counts."""
    row = sample.agg(
        F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).alias("good"),
        F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("bad"),
    ).first()
    good, bad = int(row["good"] or 0), int(row["bad"] or 0)
    if good == 0 or bad == 0:
        raise ValueError(f"the target needs both classes to train, got {good} good and {bad} bad rows")
    return good, bad


def feature_target_select(df: DataFrame, features: Sequence[str], label: str = TARGET) -> DataFrame:
    """Model inputs in the given order, then the target."""
    return df.select(*features, label)


def column_roles(df: DataFrame, target: str = TARGET, key: str = "application_id") -> DataFrame:
    """Class each column by schema alone: target, key, passthrough (dates), numeric or categorical."""
    rows = []
    for pos, f in enumerate(df.schema.fields):
        t = f.dataType
        if f.name == target:
            role = "target"
        elif f.name == key:
            role = "key"
        elif isinstance(t, (DateType, TimestampType, TimestampNTZType)):
            role = "passthrough"
        elif isinstance(t, (NumericType, BooleanType)):
            role = "numeric"
        elif isinstance(t, StringType):
            role = "categorical"
        else:
            role = "passthrough"
        rows.append((f.name, pos, t.simpleString(), role))
    spark = df.sparkSession
    return spark.createDataFrame(rows, "column_name string, position int, spark_type string, role string")


def split_roles(df: DataFrame, target: str = TARGET, exclude: Sequence[str] = ()) -> tuple[list[str], list[str]]:
    """Numeric and categorical feature names, from the schema."""
    numeric, categorical = [], []
    for f in df.schema.fields:
        if f.name == target or f.name in exclude:
            continue
        if isinstance(f.dataType, (NumericType, BooleanType)):
            numeric.append(f.name)
        elif isinstance(f.dataType, StringType):
            categorical.append(f.name)
    return numeric, categorical


def long_form(df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = (), as_text: bool = False,
              name: str = "feature", value: str = "value") -> DataFrame:
    """Unpivot ``columns`` into ``(id_cols, feature, value)``.

    Values become doubles (NaN as null), or text when ``as_text`` is set, so that one aggregation
    can serve every feature at once.
    """
    if as_text:
        vals = [F.struct(F.lit(c).alias(name), F.col(c).cast("string").alias(value)) for c in columns]
    else:
        vals = [F.struct(F.lit(c).alias(name), nan_to_null(F.col(c).cast("double")).alias(value)) for c in columns]
    return df.select(*id_cols, F.explode(F.array(*vals)).alias("_kv")).select(
        *id_cols, F.col(f"_kv.{name}").alias(name), F.col(f"_kv.{value}").alias(value)
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-null values of every column (NaN as null, text compared exactly).

    Values are unpivoted as text (doubles through their exact decimal form) and reduced to distinct
    ``(column, value)`` pairs with a map-side partial aggregation before the shuffle.
    """
    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = nan_to_null(c)
        cols.append(F.struct(F.lit(f.name).alias("column_name"), c.cast("string").alias("v")))
    pairs = df.select(F.explode(F.array(*cols)).alias("kv")).select("kv.column_name", "kv.v")
    counted = pairs.filter(F.col("v").isNotNull()).distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_values")
    )
    names = df.sparkSession.createDataFrame([(f.name,) for f in df.schema.fields], "column_name string")
    return names.join(counted, "column_name", "left").select(
        "column_name", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct non-null values per column, in one pass without a shuffle of values."""
    aggs = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if f.dataType.typeName() in ("double", "float"):
            c = nan_to_null(c)
        aggs.append(F.approx_count_distinct(c, rsd).alias(f.name))
    row = df.agg(*aggs)
    stack = F.explode(F.array(*[F.struct(F.lit(f.name).alias("column_name"), F.col(f.name).cast("double").alias("approx_distinct")) for f in df.schema.fields]))
    return row.select(stack.alias("r")).select("r.column_name", "r.approx_distinct")


def numeric_profile(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Rows, nulls (null or NaN), min, max, mean and distinct non-null values per numeric feature."""
    lf = long_form(df, features)
    per_value = lf.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("n"))
    prof = per_value.groupBy("feature").agg(
        F.sum("n").alias("rows"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        (F.sum(F.col("value") * F.col("n")) / F.sum(F.when(F.col("value").isNotNull(), F.col("n")))).alias("mean"),
        F.count("value").alias("distinct_values"),
    )
    order = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, _pos int")
    return order.join(prof, "feature", "left").orderBy("_pos").select(
        "feature",
        F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        "min", "max", "mean",
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
    )
