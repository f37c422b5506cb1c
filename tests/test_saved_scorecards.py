"""Scorecards from training to scoring by path, and the jobs that follow loans after they were scored."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from conftest import data_dir
from scorecraft.plans import bundles, development, training


def score_by_hand(row, tables):
    """pd of one request from the rows of a saved bundle."""
    woe, bins = defaultdict(dict), defaultdict(list)
    for w in tables["woe"]:
        woe[w["feature"]][w["category"] if w["kind"] == "categorical" else w["bin"]] = w["woe"]
    for b in tables["bins"]:
        bins[b["feature"]].append(b)
    z = tables["model"][0]["intercept"]
    for f in sorted(tables["features"], key=lambda f: f["position"]):
        level = value = row[f["feature"]]
        if f["kind"] == "numeric":
            level = next((b["bin"] for b in bins[f["feature"]] if value is not None and b["lower"] < value <= b["upper"]), None)
        z += f["coefficient"] * woe[f["feature"]].get(level, 0.0)
    return 1 / (1 + math.exp(-z))


def test_a_damaged_bundle_is_refused(spark, tmp_path):
    models, levels = bundles.published_tables(spark, data_dir())
    bundles.save_bundles(models.where("status = 'champion'"), levels.where("bin is null or bin != 1"), str(tmp_path))
    with pytest.raises(ValueError, match="no single valid scorecard"):
        bundles.load_bundle(spark, str(tmp_path))


def test_invalid_labels_are_quarantined_as_rows(spark):
    latest = development.prepare.latest_records(development.applications(spark, data_dir()))
    left_out = {r["loan_status"] for r in development.prepare.quarantined(latest).collect()}
    sample = development.prepare.development_sample(development.applications(spark, data_dir()))
    assert left_out and not left_out & {0, 1}
    assert development.prepare.quarantined(latest).count() + sample.count() == latest.count()


def test_correlations_equal_numpy(spark):
    encoded = development.encode_training_sample(spark, data_dir()).toPandas()
    rows = development.feature_correlation(spark, data_dir()).collect()
    names = sorted({r["feature_a"] for r in rows} | {r["feature_b"] for r in rows})
    want = dict(zip(names, np.corrcoef(encoded[names].to_numpy().T)))
    assert len(rows) == len(names) * (len(names) - 1) // 2 > 0
    assert all(r["correlation"] == pytest.approx(want[r["feature_a"]][names.index(r["feature_b"])], abs=1e-9) for r in rows)
