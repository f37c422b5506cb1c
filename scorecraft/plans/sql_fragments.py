"""Shared fragments of the reference SQL that states, for DuckDB over the input tables, what
several jobs return; tests run both and compare."""

from __future__ import annotations

NUMERIC_COLUMNS = (
    "person_age", "person_income", "person_emp_length", "loan_amnt", "loan_int_rate",
    "loan_percent_income", "cb_person_cred_hist_length",
)
CATEGORICAL_COLUMNS = ("person_home_ownership", "loan_intent", "loan_grade", "cb_person_default_on_file")


def clean_double(c: str) -> str:
    return f"CASE WHEN isnan(CAST({c} AS DOUBLE)) THEN NULL ELSE CAST({c} AS DOUBLE) END"


DEVELOPMENT_SAMPLE_SQL = f"""
SELECT application_id, branch_code, application_ts, person_age, person_income, person_home_ownership,
       {clean_double('person_emp_length')} AS person_emp_length, loan_intent, loan_grade, loan_amnt,
       {clean_double('loan_int_rate')} AS loan_int_rate,
       {clean_double('loan_percent_income')} AS loan_percent_income,
       cb_person_default_on_file, cb_person_cred_hist_length, loan_status
FROM (
    SELECT *, row_number() OVER (PARTITION BY application_id ORDER BY application_ts DESC) AS rn
    FROM (SELECT DISTINCT * FROM loan_applications)
)
WHERE rn = 1 AND loan_status IN (0, 1)
"""


def numeric_long(source: str, id_col: str) -> str:
    """``(id, feature, x)`` with one row per numeric column of ``source``."""
    return " UNION ALL ".join(
        f"SELECT {id_col} AS rid, '{c}' AS feature, {clean_double(c)} AS x FROM {source}" for c in NUMERIC_COLUMNS
    )


def scored_sql(source: str, id_col: str, model_filter: str) -> str:
    """``(rid, pd)`` for every row of ``source`` under the one model picked by ``model_filter``:
    numeric levels by lower < value <= upper, categories by exact text, anything unmatched or with
    a null WOE counting 0."""
    cat_long = " UNION ALL ".join(
        f"SELECT {id_col} AS rid, '{c}' AS feature, NULL::DOUBLE AS x, CAST({c} AS VARCHAR) AS cat FROM {source}"
        for c in CATEGORICAL_COLUMNS
    )
    num_long = " UNION ALL ".join(
        f"SELECT {id_col} AS rid, '{c}' AS feature, {clean_double(c)} AS x, NULL::VARCHAR AS cat FROM {source}"
        for c in NUMERIC_COLUMNS
    )
    return f"""
    SELECT r.rid, 1.0 / (1.0 + exp(-(m.intercept + coalesce(z.z, 0.0)))) AS pd
    FROM (SELECT DISTINCT {id_col} AS rid FROM {source}) r
    CROSS JOIN (SELECT * FROM scorecard_models WHERE {model_filter}) m
    LEFT JOIN (
        SELECT v.rid, sum(f.coefficient * coalesce(l.woe, 0.0)) AS z
        FROM ({num_long} UNION ALL {cat_long}) v
        JOIN (SELECT f.feature, f.kind, f.coefficient
              FROM (SELECT unnest(features) AS f FROM scorecard_models WHERE {model_filter})) f
          ON f.feature = v.feature
        LEFT JOIN (SELECT l.* FROM scorecard_levels l
                   WHERE l.model_id = (SELECT model_id FROM scorecard_models WHERE {model_filter})) l
          ON l.feature = v.feature
         AND ((f.kind = 'numeric' AND v.x > l.lower AND v.x <= l.upper)
              OR (f.kind = 'categorical' AND v.cat = l.category))
        GROUP BY v.rid
    ) z ON z.rid = r.rid
    """


CHAMPION = "status = 'champion'"

DEV_CHAMPION_SCORES_SQL = f"""
SELECT d.application_id, d.loan_status, round(s.pd, 9) AS score
FROM ({DEVELOPMENT_SAMPLE_SQL}) d
JOIN ({scored_sql(f"({DEVELOPMENT_SAMPLE_SQL})", "application_id", CHAMPION)}) s ON s.rid = d.application_id
"""

FIRST_REQUESTS_SQL = """
SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY received_ts) AS rn FROM score_requests
) WHERE rn = 1
"""

REQUEST_CHAMPION_SCORES_SQL = f"""
SELECT r.request_id, r.request_ts, round(s.pd, 9) AS score
FROM ({FIRST_REQUESTS_SQL}) r
JOIN ({scored_sql(f"({FIRST_REQUESTS_SQL})", "request_id", CHAMPION)}) s ON s.rid = r.request_id
"""


def psi_sql(expected: str, actual: str) -> str:
    """Bucket shares of ``actual`` against the percentile edges of ``expected`` (both ``(score)``)."""
    probs = ", ".join(str(k / 10) for k in range(11))
    return f"""
    WITH e AS (SELECT quantile_cont(score, [{probs}]) AS edges FROM ({expected})),
    b AS (SELECT k AS bucket FROM range(10) t(k)),
    ex AS (SELECT CASE WHEN score < edges[1] OR score > edges[11] THEN NULL
                       ELSE least(len(list_filter(edges[2:11], lambda x: x <= score)), 9) END AS bucket
           FROM ({expected}), e),
    ac AS (SELECT CASE WHEN score < edges[1] OR score > edges[11] THEN NULL
                       ELSE least(len(list_filter(edges[2:11], lambda x: x <= score)), 9) END AS bucket
           FROM ({actual}), e),
    ne AS (SELECT count(*) AS n FROM ex), na AS (SELECT count(*) AS n FROM ac)
    SELECT b.bucket, e.edges[b.bucket + 1] AS lower, e.edges[b.bucket + 2] AS upper,
           (SELECT count(*) FROM ex WHERE ex.bucket = b.bucket) / (SELECT n FROM ne) AS expected_share,
           (SELECT count(*) FROM ac WHERE ac.bucket = b.bucket) / (SELECT n FROM na) AS actual_share,
           (SELECT n FROM ne) AS n_expected, (SELECT n FROM na) AS n_actual
    FROM b, e
    """
