"""Inputs that arrive in several files, change between runs, or are read in another time zone."""

import shutil
import tempfile
from datetime import date
from pathlib import Path

from pyspark.sql import functions as F
from conftest import data_dir
from scorecraft.functions.columns import utc_date
from scorecraft.operators import metrics
from scorecraft.operators.bundle import bundle_tables, read_bundle, write_bundle
from scorecraft.plans import development, scoring
from scorecraft.plans.scoring import published_tables
from scorecraft.sources.tables import read_table


def in_folders(spark, *split):
    """A copy of the smallest tables in which those of ``split`` are folders of several files."""
    base = tempfile.mkdtemp(prefix="tables-")
    for file in Path(data_dir()).glob("*.parquet"):
        if file.stem not in split:
            shutil.copyfile(file, f"{base}/{file.name}")
    for name in split:
        read_table(spark, data_dir(), name).repartition(3).write.parquet(f"{base}/{name}.parquet")
    return base


def batches_of(root, log):
    return len(list(Path(root, log).glob("batch=*")))


def test_rows_added_to_a_table_show_in_the_next_run(spark):
    base = in_folders(spark, "loan_applications")
    before = development.stratified_split(spark, base).count()
    more = read_table(spark, data_dir(), "loan_applications").withColumn("application_id", F.col("application_id") + 10**9)
    more.write.mode("append").parquet(f"{base}/loan_applications.parquet")
    assert development.stratified_split(spark, base).count() == 2 * before
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_csv_keeps_outer_blanks_quotes_commas_and_breaks(spark):
    texts = [" RENT", "RENT ", 'a "b", c', "two\nlines", "\t", None]  # made-up values
    rows = spark.createDataFrame(list(enumerate(texts)), "n int, t string")
    path = tempfile.mkdtemp(prefix="csv-") + "/out"
    scoring.write_scored_csv(rows, path)
    assert sorted(map(tuple, scoring.read_scored_csv(spark, path, rows.schema).collect())) == list(enumerate(texts))


def test_saving_a_model_with_fewer_levels_leaves_none_of_the_old(spark):
    models, levels = published_tables(spark, data_dir())
    root = tempfile.mkdtemp(prefix="bundle-")
    write_bundle(bundle_tables(models, levels), root)
    assert read_bundle(spark, root)["bins"].count() > 0
    write_bundle(bundle_tables(models, levels.where("kind = 'categorical'")), root)
    saved = read_bundle(spark, root)
    assert saved["bins"].count() == 0 and saved["model"].count() == models.count()


def test_auc_of_an_empty_sample_is_null(spark):
    empty = spark.createDataFrame([], "score double, loan_status int")
    assert [r["auc"] for r in metrics.approx_roc_auc(empty).collect()] == [None]


def test_days_are_utc_in_any_time_zone(spark):
    rows = spark.sql("select timestamp'2025-03-01 01:00:00Z' as t union all select timestamp'2025-02-28 23:59:59.999999Z'")
    rows.write.parquet(path := tempfile.mkdtemp(prefix="times-") + "/t")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        days = {r[0] for r in spark.read.parquet(path).select(utc_date("t")).collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert days == {date(2025, 3, 1), date(2025, 2, 28)}
