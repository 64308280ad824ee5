"""Exact quantiles against a brute-force sort, approximate ones against
their rank-error bound."""

from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from farelens.operators.quantiles import approx_quantiles, exact_quantiles

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def _brute(values, probs):
    present = [v for v in values if v is not None]
    # Spark's order: NaN above every number.
    ordered = sorted(present, key=lambda v: (math.isnan(v), v if not math.isnan(v) else 0.0))
    n = len(ordered)
    if n == 0:
        return [None for _ in probs]
    return [ordered[min(max(math.ceil(p * n - 1e-12), 1), n) - 1] for p in probs]


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if math.isnan(a) or math.isnan(b):
        return math.isnan(a) and math.isnan(b)
    return a == b


def _frame(spark, values):
    return spark.createDataFrame([(v,) for v in values], "x double").repartition(3)


CASES = {
    "uniform": [float(v) for v in np.random.default_rng(1).uniform(-50, 50, 3000)],
    "cents_with_copies": [round(float(v), 2) for v in np.random.default_rng(2).lognormal(5, 1, 4000)] * 2,
    "geometric": [2.0 ** -i for i in range(0, 1000, 3)] + [1e300, -1e300],
    "specials": [float("nan"), float("inf"), float("-inf"), None, 1.0, 1.0, 2.0, None, float("nan")],
    "constant": [7.5] * 500,
    "all_null": [None, None],
    "one": [3.25],
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("buckets", [4, 1 << 14])
def test_exact_matches_sort(spark, name, buckets):
    values = CASES[name]
    got = exact_quantiles(_frame(spark, values), "x", PROBS, buckets=buckets)
    want = _brute(values, PROBS)
    assert all(_same(a, b) for a, b in zip(got, want)), (got, want)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.one_of(st.none(), st.integers(-20, 20).map(float), st.floats(-1e6, 1e6)), max_size=60))
def test_exact_matches_sort_on_generated_values(spark, values):
    got = exact_quantiles(_frame(spark, values), "x", [0.25, 0.75], buckets=4)
    assert all(_same(a, b) for a, b in zip(got, _brute(values, [0.25, 0.75])))


def test_approx_within_rank_error(spark):
    values = [float(v) for v in np.random.default_rng(3).exponential(100, 20000)]
    n = len(values)
    ordered = np.sort(values)
    for p, v in zip([0.25, 0.75], approx_quantiles(_frame(spark, values), "x", [0.25, 0.75], 0.1)):
        below = int(np.searchsorted(ordered, v, side="left"))
        at_or_below = int(np.searchsorted(ordered, v, side="right"))
        assert below <= (p + 0.1) * n
        assert at_or_below >= (p - 0.1) * n
        assert v in set(values)
