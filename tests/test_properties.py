"""Properties on generated inputs, checked against plain-Python recomputation."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quoteloom.operators.bars import padded_history, trailing_averages
from quoteloom.operators.landings import bars_on_grid

DAY0 = dt.date(2024, 1, 1)
closes = st.one_of(st.none(), st.integers(min_value=1, max_value=500).map(float))
series = st.dictionaries(st.integers(min_value=0, max_value=60), closes, min_size=1, max_size=25)
quick = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and abs(a - b) <= 1e-9 * abs(b))


@quick
@given(data=st.dictionaries(st.sampled_from(["A", "B"]), series, min_size=1))
def test_trailing_averages_by_rows_and_by_calendar_days(spark, data):
    rows = [(s, DAY0 + dt.timedelta(days=d), c) for s, days in data.items() for d, c in days.items()]
    df = spark.createDataFrame(rows, "symbol string, date date, close double")
    by_rows = {(r["symbol"], r["date"]): r for r in trailing_averages(df).collect()}
    by_days = {(r["symbol"], r["date"]): r for r in trailing_averages(df, calendar_days=True).collect()}
    for s, days in data.items():
        ordered = sorted(days)
        for i, d in enumerate(ordered):
            key = (s, DAY0 + dt.timedelta(days=d))
            for n in (3, 5, 15, 30):
                want_rows = _mean([days[x] for x in ordered[max(0, i - n): i + 1]])
                want_days = _mean([days[x] for x in ordered if d - n <= x <= d])
                assert _close(by_rows[key][f"ma{n}"], want_rows)
                assert _close(by_days[key][f"ma{n}"], want_days)


@quick
@given(days=series, fetch_order=st.permutations(list(range(4))))
def test_grid_gets_newest_bar_or_nulls(spark, days, fetch_order):
    # Four landings of one symbol carry versions of the same days; the newest fetch must win.
    t0 = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
    bars = []
    for version, rank in enumerate(fetch_order):
        for d, c in days.items():
            if (d + version) % 3:
                value = None if c is None else c + version
                bars.append((version, "A", t0 + dt.timedelta(hours=rank), DAY0 + dt.timedelta(days=d),
                             value, value, value, value, 1.0))
    schema = ("landing_id long, symbol string, fetched_at timestamp, date date, open double, high double, "
              "low double, close double, volume double")
    offered = spark.createDataFrame(bars, schema)
    grid = spark.createDataFrame([("A", DAY0 + dt.timedelta(days=d)) for d in range(0, 61, 2)],
                                 "symbol string, date date")
    got = {r["date"]: r["close"] for r in bars_on_grid(offered, grid).collect()}
    assert set(got) == {DAY0 + dt.timedelta(days=d) for d in range(0, 61, 2)}
    for d in range(0, 61, 2):
        day = DAY0 + dt.timedelta(days=d)
        carriers = [(rank, v) for v, rank in enumerate(fetch_order) if d in days and (d + v) % 3]
        if not carriers:
            assert got[day] is None
        else:
            _, version = max(carriers)
            c = days[d]
            assert got[day] == (None if c is None else c + version)


@quick
@given(days=series)
def test_padding_covers_each_day_of_the_span_once(spark, days):
    df = spark.createDataFrame([("A", DAY0 + dt.timedelta(days=d), c) for d, c in days.items()],
                               "symbol string, date date, close double")
    out = padded_history(df).collect()
    lo, hi = min(days), max(days)
    assert sorted(r["date"] for r in out) == [DAY0 + dt.timedelta(days=d) for d in range(lo, hi + 1)]
    for r in out:
        d = (r["date"] - DAY0).days
        assert r["has_bar"] == (d in days)
        assert r["close"] == (days[d] if d in days else None)
