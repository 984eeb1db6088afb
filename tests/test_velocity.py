"""Tumbling-window velocity counts and the velocity rule."""

from __future__ import annotations

import datetime as dt

import pytest

from cardwatch.operators import velocity as V

SCHEMA = "transaction_id string, user_id string, amount double, country string, timestamp timestamp"


def _rows(user, times, prefix="T"):
    return [(f"{prefix}{i}", user, 100.0, "IN", t) for i, t in enumerate(times)]


def _t(h, m, s=0):
    return dt.datetime(2024, 1, 1, h, m, s)


def test_only_windows_above_the_threshold_are_kept(spark):
    # Nine payments across a window's edge, split 4 to 5, and a burst within one second.
    split = [_t(8, 59, s) for s in (10, 20, 30, 40)] + [_t(9, 0, s) for s in range(5)]
    burst = [_t(13, 7, 7)] * 8
    df = spark.createDataFrame(_rows("edge", split) + _rows("burst", burst) + _rows("edge", burst[:2]), SCHEMA)

    def found(threshold):
        return sorted((r.user_id, r.window_start, r.transaction_count) for r in V.velocity_rule(df, threshold).collect())

    assert found(5) == [("burst", _t(13, 5), 8)]
    assert found(4) == [("burst", _t(13, 5), 8), ("edge", _t(9, 0), 5)]
    assert found(8) == []


def test_velocity_window_bounds_and_columns(spark):
    df = V.velocity_rule(spark.createDataFrame(_rows("U", [_t(7, 31)] * 6), SCHEMA))
    assert df.columns == ["user_id", "transaction_count", "window_start", "window_end"]
    row = df.collect()[0]
    assert (row.window_end - row.window_start) == dt.timedelta(minutes=5)


def test_velocity_edge_cases(spark):
    split = [_t(10, 4, 59)] * 3 + [_t(10, 5, 0)] * 3
    rows = (
        [("DUP", "A", 1.0, "IN", _t(11, 0))] * 6  # six copies of one id
        + [(f"N{i}", None, 1.0, "IN", _t(12, 0)) for i in range(6)]  # null user forms one group
        + _rows("FIVE", [_t(13, 0)] * 5)
        + _rows("SPLIT", split)
        + [(f"Z{i}", "NOTIME", 1.0, "IN", None) for i in range(6)]
    )
    out = {(r.user_id, r.transaction_count) for r in V.velocity_rule(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {("A", 6), (None, 6)}


def test_windowed_count_empty_user_is_its_own_group(spark):
    rows = _rows("", [_t(10, 0)] * 2) + [("X", None, 1.0, "IN", _t(10, 0))]
    out = {(r.user_id, r.transaction_count) for r in V.windowed_count(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert out == {("", 2), (None, 1)}


def test_month_windows_are_refused(spark):
    df = spark.createDataFrame(_rows("U", [_t(7, 31)] * 6), SCHEMA)
    with pytest.raises(ValueError):
        V.windowed_count(df, duration="1 month")


def test_threshold_and_duration_parameters(spark):
    df = spark.createDataFrame(_rows("U", [_t(7, m) for m in (30, 31, 32, 33, 36, 36)]), SCHEMA)
    assert V.velocity_rule(df, threshold=6).count() == 0
    assert V.velocity_rule(df, threshold=1, duration="2 minutes").count() == 3


def test_late_arrivals(spark):
    rows = [
        ("a", "u", _t(10, 0), _t(10, 10)),
        ("b", "u", _t(10, 0), _t(10, 10, 1)),
        ("c", "u", None, _t(12, 0)),
        (None, "u", _t(9, 0), _t(12, 0)),
        ("d", None, _t(8, 0), _t(9, 0)),
    ]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp timestamp, arrived_at timestamp")
    got = {(r.transaction_id, r.lag_seconds) for r in V.late_arrivals(df).collect()}
    assert got == {("b", 601.0), ("d", 3600.0)}


from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

_EPOCH = dt.datetime(1970, 1, 1)


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["u1", "u2", "", None]),
            st.one_of(st.none(), st.integers(min_value=0, max_value=3_600).map(lambda s: _t(10, 0) + dt.timedelta(seconds=s))),
        ),
        max_size=80,
    ),
    threshold=st.integers(min_value=0, max_value=4),
)
def test_velocity_matches_brute_force(spark, rows, threshold):
    df = spark.createDataFrame(
        [(f"T{i}", u, 1.0, "IN", t) for i, (u, t) in enumerate(rows)],
        "transaction_id string, user_id string, amount double, country string, timestamp timestamp",
    )
    counts = {}
    for user, t in rows:
        if t is None:
            continue
        start = int((t - _EPOCH).total_seconds()) // 300 * 300
        counts[(user, start)] = counts.get((user, start), 0) + 1
    want = {(u, s, n) for (u, s), n in counts.items() if n > threshold}
    got = {
        (r.user_id, int((r.window_start - _EPOCH).total_seconds()), r.transaction_count)
        for r in V.velocity_rule(df, threshold=threshold).collect()
    }
    assert got == want


def test_late_arrivals_with_a_custom_delay(spark):
    rows = [("a", "u", _t(10, 0), _t(10, 2)), ("b", "u", _t(10, 0), _t(10, 0, 59))]
    df = spark.createDataFrame(rows, "transaction_id string, user_id string, timestamp timestamp, arrived_at timestamp")
    assert [r.transaction_id for r in V.late_arrivals(df, delay="1 minute").collect()] == ["a"]
    assert V.late_arrivals(df, delay="5 minutes").count() == 0
