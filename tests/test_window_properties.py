"""Day-bucketed window operators against a plain-Python brute force on
random rows with ties, nulls and gaps that cross midnight."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

BASE = dt.datetime(2023, 3, 10, 22, 0, 0)

rows_strategy = st.lists(
    st.tuples(
        st.sampled_from([1, 2, None]),
        st.one_of(st.none(), st.integers(0, 6 * 60).map(lambda m: BASE + dt.timedelta(minutes=m))),
        st.one_of(st.none(), st.integers(-500, 5000).map(lambda c: c / 100)),
    ),
    min_size=1,
    max_size=40,
)

SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _df(spark, rows):
    return spark.createDataFrame(rows, "k bigint, t timestamp_ntz, v double")


@SLOW
@given(
    rows=st.lists(
        st.tuples(st.sampled_from([1, 2, None]), st.one_of(st.none(), st.integers(-20, 20).map(float))),
        min_size=1,
        max_size=60,
    )
)
def test_exact_percentiles_match_numpy(spark, rows):
    import numpy as np

    from meterline.operators.aggregates import exact_percentiles

    df = spark.createDataFrame(rows, "k bigint, v double")
    ps = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    got = {r.k: r for r in exact_percentiles(df, ["k"], "v", ps, mean_name="m", max_name="hi", min_name="lo").collect()}
    groups = {}
    for k, v in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        r = got[k]
        assert r.n == len(values)
        for name, p in ps.items():
            assert abs(getattr(r, name) - float(np.percentile(values, p * 100))) < 1e-9
        assert abs(r.m - float(np.mean(values))) < 1e-9
        assert (r.lo, r.hi) == (min(values), max(values))
