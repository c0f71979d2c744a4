"""Generated cases for bin filling: observed bins survive, interpolated values stay between neighbours."""

import math

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from panelcast.operators.resample import ORD, Fill, fill_bins

series = st.dictionaries(
    st.integers(min_value=0, max_value=40),
    st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)),
    min_size=1, max_size=12)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(obs=st.lists(series, min_size=1, max_size=3), chunk=st.sampled_from([1, 3, 8, 4096]))
def test_linear_fill_keeps_observations_and_bounds(spark, obs, chunk):
    rows = [(k, b, v) for k, s in enumerate(obs) for b, v in s.items()]
    binned = spark.createDataFrame(rows, f"k bigint, {ORD} long, v double")
    got = {(r["k"], r[ORD]): r["v"] for r in fill_bins(binned, ["k"], ["v"], Fill.LINEAR, chunk_bins=chunk).collect()}
    zero = {(r["k"], r[ORD]): r["v"] for r in fill_bins(binned, ["k"], ["v"], Fill.ZERO, chunk_bins=chunk).collect()}
    for k, s in enumerate(obs):
        lo, hi = min(s), max(s)
        assert {b for kk, b in got if kk == k} == set(range(lo, hi + 1))
        known = sorted(b for b, v in s.items() if v is not None)
        for b in range(lo, hi + 1):
            v = got[(k, b)]
            if s.get(b) is not None:
                assert v == s[b]
            elif not known or b < known[0]:
                assert v is None
            else:
                prev = max(x for x in known if x < b)
                nxt = [x for x in known if x > b]
                ends = [s[prev]] + ([s[nxt[0]]] if nxt else [])
                assert min(ends) - 1e-9 <= v <= max(ends) + 1e-9
        total = sum(v for v in s.values() if v is not None)
        assert math.isclose(sum(zero[(k, b)] for b in range(lo, hi + 1)), total, abs_tol=1e-6)
