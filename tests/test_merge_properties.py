"""Upserts and latest-version picks against plain-Python versions of the rules."""

from collections import Counter

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from strata.operators.merge import AmbiguousMergeError, replace_key_groups, upsert
from strata.operators.refine import dedupe_latest

keys = st.one_of(st.none(), st.integers(0, 6))
vals = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))
rows = st.lists(st.tuples(keys, vals), max_size=12)
SETTINGS = settings(max_examples=25, deadline=None, suppress_health_check=list(HealthCheck))


def brute_upsert(target, source):
    source_keys = Counter(k for k, _ in source if k is not None)
    for k, _ in target:
        if k is not None and source_keys[k] > 1:
            raise AmbiguousMergeError(k)
    kept = [r for r in target if r[0] is None or r[0] not in source_keys]
    return Counter(kept + list(source))


@SETTINGS
@given(rows, rows)
def test_upsert_matches_brute_force(spark, target, source):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    try:
        want = brute_upsert(target, source)
    except AmbiguousMergeError:
        want = None
    try:
        got = Counter(tuple(r) for r in upsert(t, s, keys=["k"]).collect())
    except AmbiguousMergeError:
        got = None
    assert got == want


@SETTINGS
@given(rows, rows)
def test_replace_key_groups_matches_brute_force(spark, target, source):
    t = spark.createDataFrame(target, "k int, v string")
    s = spark.createDataFrame(source, "k int, v string")
    new_keys = {k for k, _ in source if k is not None}
    want = Counter([r for r in target if r[0] is None or r[0] not in new_keys] + list(source))
    assert Counter(tuple(r) for r in replace_key_groups(t, s, "k").collect()) == want


@SETTINGS
@given(st.lists(st.tuples(keys, st.one_of(st.none(), st.integers(0, 3)), vals), max_size=15))
def test_dedupe_keeps_a_greatest_row_per_key(spark, data):
    df = spark.createDataFrame(data, "k int, o int, v string")
    got = dedupe_latest(df, ["k"], ["o"]).collect()
    groups = {}
    for k, o, v in data:
        groups.setdefault(k, []).append((o, v))
    assert sorted((r.k is None, r.k) for r in got) == sorted((k is None, k) for k in groups)
    for r in got:
        best = max((o for o, _ in groups[r.k] if o is not None), default=None)
        assert r.o == best and (r.o, r.v) in groups[r.k]


@SETTINGS
@given(st.lists(st.tuples(keys, st.integers(0, 3), vals), max_size=15))
def test_latest_load_rows_matches_brute_force(spark, data):
    import datetime as dt

    from strata.operators.refine import latest_load_rows
    base = dt.datetime(2025, 1, 1)
    rows = [(k, base + dt.timedelta(days=d), v) for k, d, v in data]
    df = spark.createDataFrame(rows, "k int, _ingested_at timestamp, v string")
    latest = {}
    for k, t, _ in rows:
        if k is not None:
            latest[k] = max(latest.get(k, t), t)
    want = Counter(r for r in rows if r[0] is not None and r[1] == latest[r[0]])
    got = Counter(tuple(r) for r in latest_load_rows(df, "k").collect())
    assert got == want
