"""Property checks on generated inputs: exact quantiles and histogram bins."""

import math

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from assay.operators.profile import histogram
from assay.operators.ranks import exact_quantiles, value_ranks

values = st.lists(
    st.one_of(st.none(), st.integers(-5, 5).map(float), st.floats(-1e6, 1e6, allow_nan=False, allow_infinity=False)),
    min_size=1,
    max_size=60,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(values)
def test_quantiles_equal_numpy(spark, many_partitions, xs):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    present = np.array([x for x in xs if x is not None])
    probs = [0.0, 0.05, 0.25, 0.5, 0.95, 1.0]
    got = {r.q: r.value for r in exact_quantiles(df, "x", probs).collect()}
    if len(present) == 0:
        assert all(v is None for v in got.values())
        return
    for q in probs:
        h = (len(present) - 1) * q
        s = np.sort(present)
        want = s[math.floor(h)] + (h - math.floor(h)) * (s[math.ceil(h)] - s[math.floor(h)])
        assert math.isclose(got[q], want, rel_tol=1e-12, abs_tol=1e-9)
    ranks = {r.value: (r.before, r.cnt, r.n) for r in value_ranks(df, "x").collect()}
    for v, (before, cnt, n) in ranks.items():
        assert before == int((present < v).sum()) and cnt == int((present == v).sum()) and n == len(present)


@SETTINGS
@given(values, st.integers(1, 12))
def test_histogram_bins_hold_their_values(spark, xs, bins):
    df = spark.createDataFrame([(x,) for x in xs], "x double")
    present = [x for x in xs if x is not None]
    out = histogram(df, "x", bins).collect()
    assert [r.bin for r in out] == list(range(1, bins + 1))
    assert sum(r.n for r in out) == len(present)
    if present:
        lo, hi = min(present), max(present)
        for x in present:
            matched = [r for r in out if r.bin_low <= x < r.bin_high or (r.bin == bins and x == r.bin_high)]
            if hi > lo:
                assert len(matched) >= 1
        if hi == lo:
            assert out[0].n == len(present)
