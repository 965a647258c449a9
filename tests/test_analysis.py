"""Performance, sectors, trend signals, peers, period bars and repairs against plain-Python versions on made-up bars."""

from __future__ import annotations

import datetime as dt
import math
import random
import statistics
from collections import defaultdict

import pytest

from quoteloom.operators import peers, returns
from quoteloom.operators.served import period_bars
from quoteloom.schemas import SERVED_SCHEMA
from tests.frames import rows_of, same

FIRST = dt.date(2023, 11, 20)
BARS = "symbol string, date date, open double, high double, low double, close double, volume double, avg_price double"


@pytest.fixture(scope="module")
def bars():
    """Bars of 40 symbols with days, closes and ranges missing, zero closes and constant series."""
    rng = random.Random(11)
    rows = []
    for number in range(40):
        close = 50.0
        for day in range(0, 500, rng.choice([1, 1, 2])):
            close *= 1 if number in (5, 6) else rng.choice([0.97, 0.99, 1, 1.01, 1.04])
            if rng.random() < 0.2:
                continue
            shown = rng.choice([close] * 30 + [None, 0.0])
            high, low = rng.choice([close * 1.1, None]), close * 0.9
            rows.append((f"S{number}", FIRST + dt.timedelta(days=day), close, high, low, shown, 10.0, None if high is None else (high + low) / 2))
    rows.append(("ONE", FIRST, 1.0, None, None, 1.0, None, None))
    return rows


@pytest.fixture(scope="module")
def latest(spark, bars):
    return spark.createDataFrame(bars, BARS).repartition(4)


def closes(bars):
    found = defaultdict(dict)
    for symbol, date, *_, close, _, _ in sorted(bars, key=lambda row: row[:2]):
        if close:
            found[symbol][date] = close
    return found


def daily(bars):
    return {symbol: {day: b / a - 1 for (_, a), (day, b) in zip(days.items(), [*days.items()][1:])} for symbol, days in closes(bars).items()}


def check(frame, expected, columns):
    message = same(rows_of([row.asDict() for row in frame.collect()], columns), rows_of([dict(zip(columns, row)) for row in expected], columns))
    assert expected and message is None, message


def test_performance_compares_all_pairs_of_days(latest, bars):
    d = dt.date(2025, 2, 1)
    ranges = {(row[0], row[1]): row[3:5] for row in bars}
    expected = []
    for symbol, days in closes(bars).items():
        days = [(day, close) for day, close in days.items() if day <= d]
        last, close = days[-1]
        base = lambda age: next((c for day, c in reversed(days) if (last - day).days >= age), None)
        gain = lambda age: None if base(age) is None else close / base(age) - 1
        year = [(day, c) for day, c in days if (last - day).days < 365]
        highs, lows = ([x for day, _ in year if (x := ranges[symbol, day][i]) is not None] for i in (0, 1))
        fall = max([1 - b / a for i, (_, a) in enumerate(year) for _, b in year[i:]])
        expected.append((symbol, last, close, gain(30), gain(365), max(highs, default=None), min(lows, default=None), fall))
    check(returns.symbol_performance(latest, d), expected,
          ["symbol", "last_date", "last_close", "gain_30d", "gain_365d", "high_365d", "low_365d", "max_drawdown"])


def test_a_symbol_counts_once_in_each_sector_of_the_day(spark, latest, bars):
    day = lambda n: FIRST + dt.timedelta(days=n)
    tickers = [("S1", " Tech", day(0), day(100)), ("S1", "tech ", day(50), day(200)), ("S1", "Energy", day(200), None), ("S2", None, day(10), None),
               ("S2", "  ", day(300), None), ("S3", "tech", day(0), None), ("S3", "tech", day(0), day(5)), ("S4", "tech", day(90), day(90)), ("X", "tech", day(0), None)]
    frame = spark.createDataFrame([(s, "", c, "", a, r) for s, c, a, r in tickers], "symbol string, name string, category string, exchange string, added_on date, removed_on date")
    found = defaultdict(list)
    for symbol, changes in daily(bars).items():
        for date, change in changes.items():
            for sector in {(c or "").strip(" ").lower() or "unknown" for s, c, a, r in tickers if s == symbol and a <= date and (r is None or r > date)}:
                found[sector, date].append(change)
    expected, levels = [], defaultdict(lambda: 100.0)
    for (sector, date), changes in sorted(found.items()):
        mean = sum(changes) / len(changes)
        levels[sector] *= 1 + mean
        expected.append((sector, date, len(changes), mean, sum(c > 0 for c in changes), sum(c < 0 for c in changes), levels[sector]))
    check(returns.sector_daily_returns(latest, frame), expected, ["sector", "date", "symbols", "mean_return", "advancers", "decliners", "index_level"])


def test_holdings_follow_the_trend(spark):
    rng = random.Random(4)
    rows, expected = [], []
    for symbol in "ABCDEFG":
        state, held = None, None
        for n in range(60):
            close, short, long = rng.choice([None, 0.0, 5.0, 6.0, 7.0]), *(rng.choice([1.0, 1.0 + 1e-12, 2.0]) for _ in range(2))
            day = FIRST + dt.timedelta(days=n)
            rows.append((symbol, day, close, short, long))
            if not close or abs(short - long) <= 1e-9 * max(short, long):
                continue
            if short > long and state == "down":
                held = (symbol, day, close)
            elif short < long and held:
                expected.append((*held, day, close, close / held[2] - 1))
                held = None
            state = "up" if short > long else "down"
        if held:
            expected.append((*held, None, None, None))
    frame = spark.createDataFrame(rows, "symbol string, date date, close double, ma5 double, ma30 double")
    assert any(row[3] is None for row in expected)
    check(returns.average_crossovers(frame), expected, ["symbol", "entry_date", "entry_close", "exit_date", "exit_close", "gain"])


@pytest.mark.parametrize("block_symbols", [7, 1000])
def test_peers_are_those_of_all_pairs(latest, bars, block_symbols):
    changes = daily(bars)
    expected = defaultdict(dict)
    for a in changes:
        for b in changes:
            common = sorted(changes[a].keys() & changes[b].keys())
            if a != b and len(common) >= 60:
                x, y = [changes[a][day] for day in common], [changes[b][day] for day in common]
                if min(x) < max(x) and min(y) < max(y):
                    expected[a][b] = statistics.correlation(x, y), len(common)
    found = defaultdict(dict)
    for row in peers.correlated_peers(latest, block_symbols=block_symbols).collect():
        found[row.symbol][row.peer] = row.correlation, row.common_days
    assert found.keys() == expected.keys() and "S5" not in found
    for symbol, best in found.items():
        assert len(best) == min(10, len(expected[symbol]))
        for peer, (correlation, days) in best.items():
            assert math.isclose(correlation, expected[symbol][peer][0], abs_tol=1e-9) and days == expected[symbol][peer][1]
        others = [c for peer, (c, _) in expected[symbol].items() if peer not in best]
        assert max(others, default=-1) <= min(c for c, _ in best.values()) + 1e-9


def stored(spark, bars):
    rows = [(dt.datetime.combine(date, dt.time()), symbol, "kept" if symbol == "S1" else None, o, h, lo, c, v, mid, None, None, None, 1.0)
            for symbol, date, o, h, lo, c, v, mid in bars]
    return spark.createDataFrame(rows, SERVED_SCHEMA)


def test_every_priced_day_is_in_one_week_and_one_month(spark, bars):
    groups = defaultdict(list)
    for symbol, date, *values in sorted(bars, key=lambda row: row[:2]):
        groups[symbol, "week", date - dt.timedelta(days=date.weekday())].append(values)
        groups[symbol, "month", date.replace(day=1)].append(values)
    expected = []
    for key, days in groups.items():
        opens, highs, lows, ends, volumes = ([day[i] for day in days if day[i] is not None] for i in range(5))
        if ends:
            expected.append((*key, opens[0] if opens else None, max(highs, default=None), min(lows, default=None), ends[-1], sum(volumes) if volumes else None, len(ends)))
    check(period_bars(stored(spark, bars)), expected, ["symbol", "period", "start_date", "open", "high", "low", "close", "volume", "priced_days"])
