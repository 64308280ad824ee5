"""Exact per-group quantiles against a brute-force sort per group."""

from __future__ import annotations

import math

import numpy as np
import pytest

from farelens.operators.group_quantiles import grouped_exact_quantiles
from tests.test_quantiles import _brute, _same

PROBS = [0.25, 0.5, 0.75, 1.0]


def _groups():
    rng = np.random.default_rng(5)
    rows = []
    for g in ("a", "b", None):
        rows += [(g, 1, float(v)) for v in rng.lognormal(5, 1, 300)]
    rows += [("c", 2, float(v)) for v in [2.0 ** -i for i in range(0, 600, 7)]]
    rows += [("d", 1, v) for v in [float("nan"), float("inf"), 1.0, 1.0, None, float("-inf")]]
    rows += [("e", 1, None)]
    rows += [("hot", 1, round(float(v), 2)) for v in rng.uniform(0, 100, 2000)]
    return rows


@pytest.mark.parametrize("buckets,geometric", [(16, False), (256, True)])
def test_grouped_matches_sort(spark, buckets, geometric):
    rows = [r for r in _groups() if geometric or r[0] != "c"]
    df = spark.createDataFrame(rows, "g string, h int, x double").repartition(4)
    got = {(r["g"], r["h"]): [r[f"q{i}"] for i in range(len(PROBS))] for r in grouped_exact_quantiles(df, ["g", "h"], "x", PROBS, buckets=buckets).collect()}
    groups = {}
    for g, h, x in rows:
        groups.setdefault((g, h), []).append(x)
    for key, values in groups.items():
        want = _brute(values, PROBS)
        if all(v is None for v in values):
            assert key not in got
            continue
        assert all(_same(a, b) for a, b in zip(got[key], want)), (key, got[key], want)
    assert not math.isnan(got[("hot", 1)][1])
