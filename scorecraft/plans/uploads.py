"""Jobs over raw CSV uploads: ingest, type scan, scoring and training straight from uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scorecraft import TARGET
from scorecraft.operators import scoring as sc
from scorecraft.operators.prepare import label_is_valid
from scorecraft.operators.sampling import stratified_split
from scorecraft.plans.scoring import champion_card, read_scored_csv, write_scored_csv
from scorecraft.plans.bundles import next_model_id
from scorecraft.plans.training import coefficient_rows, train_split_and_save
from scorecraft.session import scratch_path, stored
from scorecraft.sources import csv_upload as cu
from scorecraft.sources.tables import read_table


def upload_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "application_csv_lines")


def ingest(lines: DataFrame, out_root: str) -> DataFrame:
    """Parse uploads by header; write parsed rows, quarantined lines and per-file counts as tables
    under ``out_root``; return the parsed rows."""
    parsed = cu.parse_uploads(lines).transform(stored)
    cu.valid_rows(parsed).write.mode("overwrite").parquet(f"{out_root}/parsed")
    cu.quarantine(parsed).write.mode("overwrite").parquet(f"{out_root}/quarantine")
    cu.line_counts(lines, parsed).write.mode("overwrite").parquet(f"{out_root}/line_counts")
    return lines.sparkSession.read.parquet(f"{out_root}/parsed")


def ingest_application_csv(spark: SparkSession, base: str) -> DataFrame:
    return ingest(upload_lines(spark, base), scratch_path(spark, "uploads"))


def csv_scan(spark: SparkSession, base: str) -> DataFrame:
    return cu.scan_types(upload_lines(spark, base))


def score_csv_uploads(spark: SparkSession, base: str) -> DataFrame:
    """Parse, score with the champion and write scored CSV with pd appended."""
    card = champion_card(spark, base)
    root = scratch_path(spark, "scored_uploads")
    parsed = ingest(upload_lines(spark, base), root)
    scored = sc.score(parsed, card)
    write_scored_csv(scored, f"{root}/scored_csv")
    return read_scored_csv(spark, f"{root}/scored_csv", scored.schema)


def latest_upload_rows(parsed: DataFrame) -> DataFrame:
    """Exact repeats removed (file position aside), then one row per application_id: the latest
    application_date, ties to the largest (file_name, line_no); only valid labels."""
    data_cols = [c for c, _ in cu.UPLOAD_COLUMNS]
    first_pos = parsed.groupBy(*data_cols).agg(F.max(F.struct("file_name", "line_no")).alias("_pos"))
    rest = [c for c in data_cols if c not in ("application_id", "application_date")]
    latest = first_pos.groupBy("application_id").agg(
        F.max(F.struct("application_date", "_pos", *rest)).alias("_r"))
    out = latest.select("application_id", *[F.col(f"_r.{c}").alias(c) for c in ["application_date", *rest]])
    return out.filter(label_is_valid(TARGET))


def train_from_csv_upload(spark: SparkSession, base: str) -> DataFrame:
    """Train the scorecard from raw upload lines and save its bundle with metrics, IV and monotonicity."""
    root = scratch_path(spark, "upload_training")
    rows = latest_upload_rows(ingest(upload_lines(spark, base), root))
    split = stratified_split(rows, "application_id", TARGET, 0.3, 42).transform(stored)
    return coefficient_rows(train_split_and_save(split, next_model_id(spark, base), f"{root}/bundle"))
