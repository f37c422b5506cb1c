"""Parsing raw CSV uploads stored one physical line per row.

Every file names its columns in its first line, in either of two orders, so fields are matched to
columns by header name. Splitting, unquoting, null tokens, type checks and casts are all built-in
column expressions; the only shuffle is the join of each line with its file's header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Columns of an application upload and the types they are read as.
UPLOAD_COLUMNS = (
    ("application_id", "bigint"),
    ("branch_code", "string"),
    ("application_date", "date"),
    ("person_age", "int"),
    ("person_income", "bigint"),
    ("person_home_ownership", "string"),
    ("person_emp_length", "double"),
    ("loan_intent", "string"),
    ("loan_grade", "string"),
    ("loan_amnt", "bigint"),
    ("loan_int_rate", "double"),
    ("loan_percent_income", "double"),
    ("cb_person_default_on_file", "string"),
    ("cb_person_cred_hist_length", "int"),
    ("loan_status", "int"),
)
# Field texts that stand for a missing value in an upload.
NULL_TOKENS = ("", "NA", "null", "NaN")
# Field texts that stand for a missing value when scanning without a schema; NaN is a number there.
SCAN_NULL_TOKENS = ("", "NA", "null")

# One field with the comma before it. A comma counts when an even number of double quotes follows, so with an
# odd number in all the first field runs past the first quote. Possessive repeats keep long lines linear.
FIELD = '(?:^,[^"]*+"(?=(?:[^"]*+"[^"]*+")*+[^"]*+$)|,)(?:[^",]++|"[^"]*+")*+'
INTEGER_RE = r"^[+-]?[0-9]+$"
DECIMAL_RE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Files whose headers (one short row each, a few hundred bytes) are broadcast to every line.
MAX_BROADCAST_FILES = 100_000


def clean_text(line: Column) -> Column:
    """Drop a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\uFEFF", ""), "\r$", "")


def unquote(field: Column) -> Column:
    """A quoted field loses its outer quotes, and doubled quotes inside become one."""
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, F.length(field) - 2), '""', '"')
    return F.when(quoted, inner).otherwise(field)


def split_fields(text: Column) -> Column:
    found = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(FIELD), F.lit(0))
    return F.transform(found, lambda f: unquote(F.substring(f, 2, F.length(f))))


def with_headers(lines: DataFrame, max_broadcast_files: int = MAX_BROADCAST_FILES) -> DataFrame:
    """Data lines (blank ones skipped) with their file's header and fields split:
    ``file_name, line_no, header, fields``.

    The header table has one row per file. When the files are few enough (counted first, a scan
    of first lines only) it is broadcast, so the data lines are not shuffled at all and one very
    large file is no hotter than any other. Beyond that bound it is a shuffle join on file_name,
    where adaptive execution splits the partition of an oversized file.
    """
    cleaned = lines.select("file_name", "line_no", clean_text(F.col("line")).alias("text"))
    headers = cleaned.filter(F.col("line_no") == 1).select(
        "file_name", F.transform(split_fields(F.col("text")), lambda h: F.trim(h)).alias("header"))
    data = cleaned.filter((F.col("line_no") > 1) & (F.length(F.trim("text")) > 0))
    n_files = lines.filter(F.col("line_no") == 1).limit(max_broadcast_files + 1).count()
    if n_files <= max_broadcast_files:
        headers = F.broadcast(headers)
    return data.join(headers, "file_name").select(
        "file_name", "line_no", "header", split_fields(F.col("text")).alias("fields"))


def field(name: str) -> Column:
    """The field under header ``name``; null when the header lacks it or the line is short."""
    pos = F.array_position(F.col("header"), F.lit(name))
    return F.when(pos > 0, F.try_element_at(F.col("fields"), pos.cast("int")))


def _null_token(v: Column, tokens=NULL_TOKENS) -> Column:
    return v.isNull() | v.isin(*tokens)


def _fits(v: Column, spark_type: str) -> Column:
    """Whether a non-null field text is a value of the type."""
    if spark_type in ("int", "bigint"):
        return v.rlike(INTEGER_RE) & v.try_cast(spark_type).isNotNull()
    if spark_type == "double":
        return v.rlike(DECIMAL_RE) | (v == "NaN")
    if spark_type == "date":
        return v.rlike(DATE_RE) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def parse_uploads(lines: DataFrame) -> DataFrame:
    """Every data line with its typed columns, a validity flag and the reason it was refused.

    A line is valid when it has as many fields as its header, application_date is yyyy-mm-dd and
    every numeric field is a null token or a number of its column's type.
    """
    rows = with_headers(lines)
    reasons = [F.when(F.size("fields") != F.size("header"), F.lit("field_count"))]
    typed = []
    for name, t in UPLOAD_COLUMNS:
        raw = field(name)
        if name == "application_date":
            reasons.append(F.when(raw.isNull() | ~_fits(raw, "date"), F.lit("bad_date")))
        elif t != "string":
            reasons.append(F.when(~_null_token(raw) & ~_fits(raw, t), F.lit(f"bad_number:{name}")))
        value = F.when(~_null_token(raw), raw)
        if t == "date":
            value = F.try_to_date(value, "yyyy-MM-dd")
        elif t != "string":
            value = value.try_cast(t)
        typed.append(value.alias(name))
    reason = F.coalesce(*reasons)
    return rows.select("file_name", "line_no", *typed, reason.alias("reason"))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNull()).drop("reason")


def quarantine(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("reason").isNotNull()).select("file_name", "line_no", "reason")


def line_counts(lines: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per file: lines read, data lines parsed and lines quarantined."""
    read = lines.groupBy("file_name").agg(F.count(F.lit(1)).alias("lines_read"))
    outcome = parsed.groupBy("file_name").agg(
        F.count_if(F.col("reason").isNull()).alias("parsed"), F.count_if(F.col("reason").isNotNull()).alias("quarantined"))
    return read.join(outcome, "file_name", "left").select(
        "file_name", "lines_read", F.coalesce("parsed", F.lit(0)).alias("parsed"),
        F.coalesce("quarantined", F.lit(0)).alias("quarantined"))


def scan_types(lines: DataFrame) -> DataFrame:
    """Type of every header column over all files, as inference without a schema would give it:
    the first of int, bigint, double, date and string that fits every non-null field."""
    rows = with_headers(lines).filter(F.size("fields") == F.size("header"))
    pairs = rows.select(F.explode(F.arrays_zip("header", "fields")).alias("p")).select(
        F.col("p.header").alias("column_name"), F.col("p.fields").alias("v"))
    is_null = _null_token(F.col("v"), SCAN_NULL_TOKENS)
    v = F.col("v")
    agg = pairs.groupBy("column_name").agg(
        F.count_if(~is_null).alias("non_null"),
        F.count_if(is_null).alias("nulls"),
        F.bool_and(is_null | _fits(v, "int")).alias("_int"),
        F.bool_and(is_null | _fits(v, "bigint")).alias("_bigint"),
        F.bool_and(is_null | _fits(v, "double")).alias("_double"),
        F.bool_and(is_null | _fits(v, "date")).alias("_date"),
    )
    inferred = (
        F.when(F.col("_int").isNull(), None).when(F.col("_int"), "int").when(F.col("_bigint"), "bigint").when(F.col("_double"), "double")
        .when(F.col("_date"), "date").otherwise("string")
    )
    names = lines.filter(F.col("line_no") == 1).select(
        F.explode(F.transform(split_fields(clean_text(F.col("line"))), lambda h: F.trim(h))).alias("column_name")
    ).distinct()
    return names.join(agg, "column_name", "left").select(
        "column_name", F.coalesce(inferred, F.lit("int")).alias("inferred_type"),
        F.coalesce("non_null", F.lit(0)).cast("long").alias("non_null"),
        F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"))
