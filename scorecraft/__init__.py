"""scorecraft: Weight-of-Evidence credit scorecards built, validated and applied on Spark.

The library splits a labelled application table, bins numeric attributes, encodes every attribute
with its Weight of Evidence, fits a penalised logistic regression, validates it with AUC, decile KS,
PSI, Information Value and monotonicity checks, stores the model as plain tables and applies it as a
single projection of built-in Spark expressions.
"""

NUMERIC_FEATURES = (
    "person_age",
    "person_income",
    "person_emp_length",
    "loan_amnt",
    "loan_int_rate",
    "loan_percent_income",
    "cb_person_cred_hist_length",
)
CATEGORICAL_FEATURES = (
    "person_home_ownership",
    "loan_intent",
    "loan_grade",
    "cb_person_default_on_file",
)
FEATURES = NUMERIC_FEATURES + CATEGORICAL_FEATURES
TARGET = "loan_status"
