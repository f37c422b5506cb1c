"""Following published scorecards: differences, drift by branch, corrections and later years."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from scorecraft.operators import metrics as m
from scorecraft.plans.scoring import published_tables
from scorecraft.sources import csv_upload


def test_drift_of_20000_groups_uses_their_own_percentiles(spark):
    rng = random.Random(5)
    expected = [(f"g{g}", round(rng.random(), 3)) for g in range(20_000) for _ in range(3)] + [("big", round(rng.random(), 2)) for _ in range(3_000)]
    actual = [(g, 1 + i % 2, s / 2 + 0.2) for i, (g, s) in enumerate(expected)] + [("new", 1, 0.5)]
    frame = lambda rows, schema: spark.createDataFrame(rows, schema)
    out = {(r["g"], r["month"]): r for r in m.psi_of_groups(
        frame(expected, "g string, score double"), frame(actual, "g string, month int, score double"), ["g"], "month").collect()}
    assert len({g for g, _ in out}) == 20_002
    assert (out["new", 1]["n_expected"], out["new", 1]["psi"]) == (0, None)
    for g in ("g0", "g77", "g19999", "big"):
        own = [s for k, s in expected if k == g]
        edges = np.percentile(own, np.linspace(0, 100, 11))
        for month in (1, 2):
            now = [s for k, t, s in actual if k == g and t == month]
            if now:
                e, a = np.histogram(own, edges)[0] / len(own), np.histogram(now, edges)[0] / len(now)
                assert out[g, month]["psi"] == pytest.approx(float(np.sum((a - e) * np.log((a + 1e-6) / (e + 1e-6)))), abs=1e-9)
                assert out[g, month]["n"] == len(now)


def test_lines_are_split_at_commas_outside_quotes(spark):
    lines = ["", ",", "a,b", 'a,"b,c",d', '"a ""x"", b",', 'a,b"c,d', '"', '",",",', 'x"y,z"w,v', ',,"",']
    rng = random.Random(1)
    lines += ["".join(rng.choice('a",') for _ in range(rng.randrange(12))) for _ in range(300)]

    def fields(line):
        parts, start = [], 0
        for i, c in enumerate(line):
            if c == "," and line.count('"', i) % 2 == 0:
                parts.append(line[start:i])
                start = i + 1
        parts.append(line[start:])
        return [p[1:-1].replace('""', '"') if len(p) > 1 and p[0] == p[-1] == '"' else p for p in parts]

    rows = spark.createDataFrame([(x,) for x in lines], "line string").select("line", csv_upload.split_fields(F.col("line")).alias("fields"))
    assert all(r["fields"] == fields(r["line"]) for r in rows.collect())
    # A made-up line of 200,000 quotes and as many commas.
    long = spark.createDataFrame([('"a",' * 100_000,)], "line string").select(F.size(csv_upload.split_fields(F.col("line")))).first()[0]
    assert long == 100_001
