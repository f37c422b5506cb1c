"""CSV uploads, streams across a restart, and bundle round trips."""

import os
import tempfile
from datetime import timedelta

from pyspark.sql import functions as F

from conftest import data_dir
from scorecraft.operators import scoring as sc
from scorecraft.operators.bundle import bundle_checks, published_form, read_bundle
from scorecraft.plans import bundles
from scorecraft.plans.scoring import published_tables
from scorecraft.sources import csv_upload as cu
from scorecraft.sources.tables import read_table

HEADER_A = ("application_id,application_date,branch_code,loan_grade,loan_amnt,loan_int_rate,loan_percent_income,"
            "loan_intent,person_age,person_income,person_home_ownership,person_emp_length,cb_person_default_on_file,"
            "cb_person_cred_hist_length,loan_status")
HEADER_B = ("application_id,branch_code,application_date,person_age,person_income,person_home_ownership,"
            "person_emp_length,loan_intent,loan_grade,loan_amnt,loan_int_rate,loan_percent_income,"
            "cb_person_default_on_file,cb_person_cred_hist_length,loan_status")


def test_csv_lines_parse_by_header(spark):
    # Made-up upload files: a byte-order mark, carriage returns, a quoted note with commas and
    # quotes, null tokens, a short line, a blank line and non-numeric numbers.
    lines = [
        ("a.csv", 1, "﻿" + HEADER_A + "\r"),
        ("a.csv", 2, '1,2024-05-02,BR-1,C,10000,11.57,0.18,MEDICAL,30,54104,RENT,0.0,Y,6,0\r'),
        ("a.csv", 3, '2,2024-05-03,BR-2,D,5000,NA,NaN,"note, with ""quotes"", here",21,null,OWN,,N,2,1\r'),
        ("a.csv", 4, "3,2024-05-04,BR-3,D,5000\r"),
        ("a.csv", 5, "\r"),
        ("a.csv", 6, "4,2024-05-04,BR-3,D,52000 USD,1,0.1,EDUCATION,22,100,RENT,1,N,2,0"),
        ("b.csv", 1, HEADER_B),
        ("b.csv", 2, "5,BR-9,2023-01-31,40,90000, Rent,3.5,VENTURE,A,2500,7.5,0.03,N,12,1"),
        ("b.csv", 3, "6,BR-9,2023-02-30,40,90000,RENT,3.5,VENTURE,A,2500,7.5,0.03,N,12,1"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    parsed = cu.parse_uploads(df)
    valid = {r["application_id"]: r for r in cu.valid_rows(parsed).collect()}
    assert sorted(valid) == [1, 2, 5]
    assert valid[2]["loan_intent"] == 'note, with "quotes", here'
    assert valid[2]["loan_int_rate"] is None and valid[2]["loan_percent_income"] is None
    assert valid[2]["person_income"] is None and valid[2]["person_emp_length"] is None
    assert valid[5]["person_home_ownership"] == " Rent" and valid[5]["loan_amnt"] == 2500
    assert str(valid[1]["application_date"]) == "2024-05-02" and valid[1]["loan_int_rate"] == 11.57
    reasons = {(r["file_name"], r["line_no"]): r["reason"] for r in cu.quarantine(parsed).collect()}
    assert reasons == {("a.csv", 4): "field_count", ("a.csv", 6): "bad_number:loan_amnt",
                       ("b.csv", 3): "bad_date"}
    counts = {r["file_name"]: (r["lines_read"], r["parsed"], r["quarantined"])
              for r in cu.line_counts(df, parsed).collect()}
    assert counts == {"a.csv": (6, 2, 2), "b.csv": (3, 1, 1)}
    types = {r["column_name"]: r["inferred_type"] for r in cu.scan_types(df).collect()}
    assert types["application_id"] == "int" and types["loan_int_rate"] == "double"
    assert types["loan_amnt"] == "string" and types["application_date"] == "string"
    assert types["loan_intent"] == "string"



def test_header_join_is_the_same_broadcast_or_shuffled(spark):
    lines = read_table(spark, data_dir("sf0.001"), "application_csv_lines")
    cols = ["file_name", "line_no", "header", "fields"]
    broadcast = cu.with_headers(lines)
    shuffled = cu.with_headers(lines, max_broadcast_files=0)
    assert "BroadcastHashJoin" in broadcast._jdf.queryExecution().executedPlan().toString()
    got = sorted((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in broadcast.select(cols).collect())
    want = sorted((r[0], r[1], tuple(r[2]), tuple(r[3])) for r in shuffled.select(cols).collect())
    assert got == want and len(got) > 0


def _request_rows(start, ids, received_delay):
    out = []
    for k, rid in enumerate(ids):
        t = start + timedelta(minutes=k)
        out.append((rid, 1001, "BR-0001", t, t + received_delay, 30, 50000, "RENT", 2.0, "EDUCATION", "B",
                    5000, 10.0, 0.1, "N", 4))
    return out


def test_bundle_round_trip_scores_identically(spark):
    base = data_dir()
    out = {r["model_id"]: r for r in bundles.bundle_roundtrip_check(spark, base).collect()}
    assert len(out) == 3
    assert all(r["valid"] and r["differ"] == 0 and r["rows"] > 0 for r in out.values())


def test_rerun_of_save_replaces_the_bundle(spark):
    base = data_dir()
    models, levels = published_tables(spark, base)
    root = tempfile.mkdtemp(prefix="bundle-")
    first = {(r["model_id"], r["bundle_table"]): r["rows_written"] for r in bundles.save_bundles(models, levels, root).collect()}
    second = {(r["model_id"], r["bundle_table"]): r["rows_written"] for r in bundles.save_bundles(models, levels, root).collect()}
    assert first == second
    r_models, r_levels = published_form(read_bundle(spark, root), models)
    assert all(r["valid"] for r in bundle_checks(r_models, r_levels).collect())


def test_card_checks_agree_with_bundle_checks(spark):
    base = data_dir()
    models, levels = published_tables(spark, base)
    broken = levels.filter(~((F.col("feature") == "loan_amnt") & (F.col("bin") == 3)))
    spark_view = {r["model_id"]: r["valid"] for r in bundle_checks(models, broken).collect()}
    cards = sc.load_scorecards(models, broken)
    local_view = {mid: not sc.card_problems(card) for mid, card in cards.items()}
    assert spark_view == local_view
    assert not all(spark_view.values())
