"""Reports whose rules clean tables never break, on rows made up to break each of them."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from quoteloom.operators.bars import bar_sanity_violations
from quoteloom.operators.landings import landing_outcomes, parse_payloads, symbol_mismatch
from quoteloom.operators.served import duplicate_keys, stale_symbols
from quoteloom.operators.universe import duplicate_universe_symbols
from quoteloom.plans import etl
from quoteloom.schemas import LANDING_SCHEMA, SERVED_SCHEMA, TICKER_SCHEMA

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 5)
SERIES = {"2024-01-04": {"1. open": "1", "2. high": "3", "3. low": "1", "4. close": "2", "5. volume": "7"}}


def tickers(spark, *rows):
    return spark.createDataFrame(
        [(symbol, name, category, "X", dt.date(2020, 1, 1), removed) for symbol, name, category, removed in rows], TICKER_SCHEMA)


def served(spark, *keys):
    return spark.createDataFrame(
        [(dt.datetime(2024, 1, day, tzinfo=UTC), symbol, None, *[1.0] * 10) for symbol, day in keys], SERVED_SCHEMA)


def landings(spark, *bodies):
    at = dt.datetime(2024, 1, 5, 23, tzinfo=UTC)
    return spark.createDataFrame([(i, "AAA", at, at, 200, "full", body) for i, body in enumerate(bodies)], LANDING_SCHEMA)


def rows(frame):
    return sorted(tuple(row) for row in frame.collect())


def test_each_serving_rule_is_reported(spark):
    batch = spark.createDataFrame(
        [("AAA", DAY), ("ELEVENCHARS", DAY), ("LONG", DAY)], "symbol string, date date")
    nulls = spark.createDataFrame([("AAA", None), (None, DAY)], "symbol string, date date")
    universe = tickers(spark, ("AAA", "a", "Tech", None), ("LONG", "l", "c" * 65, None), ("AAA", "old", "c" * 65, dt.date(2021, 1, 1)))
    found = etl.constraint_violations(batch.union(nulls), universe).collect()
    assert {tuple(row) for row in found} == {
        ("ELEVENCHARS", DAY, "symbol_too_long"), ("LONG", DAY, "category_too_long"), ("AAA", None, "null_date"), (None, DAY, "null_symbol")}
    assert len(found) == 4


def test_repeated_keys_are_counted(spark):
    stored = served(spark, ("AAA", 4), ("AAA", 5), ("BBB", 5))
    found = duplicate_keys(etl.stored_and_batch_keys(stored, served(spark, ("AAA", 5), ("AAA", 6), ("AAA", 5))))
    assert [(row.symbol, row.date.day, row.n) for row in found.collect()] == [("AAA", 5, 3)]


def test_each_price_rule_is_reported(spark):
    bars = spark.createDataFrame([
        ("RANGE", DAY, 5.0, 4.0, 2.0, 1.0, 1.0), ("FLIPPED", DAY, 3.0, 2.0, 4.0, 3.0, 1.0), ("ZERO", DAY, 0.0, 1.0, 0.0, 1.0, -1.0),
        ("FINE", DAY, 2.0, 3.0, 1.0, 2.0, 0.0), ("NULLS", DAY, None, 1.0, None, None, None)],
        "symbol string, date date, open double, high double, low double, close double, volume double")
    assert [(symbol, rule) for symbol, _, rule in rows(bar_sanity_violations(bars))] == [
        ("FLIPPED", "close_outside_range"), ("FLIPPED", "low_above_high"), ("FLIPPED", "open_outside_range"),
        ("RANGE", "close_outside_range"), ("RANGE", "open_outside_range"), ("ZERO", "negative_volume"), ("ZERO", "non_positive_price")]


def test_symbols_that_lag_or_never_started(spark):
    universe = tickers(spark, *[(s, s, "c", None) for s in ("NEW", "LATE", "CURRENT")], ("GONE", "g", "c", dt.date(2023, 1, 1)))
    found = stale_symbols(served(spark, ("CURRENT", 9), ("LATE", 5), ("LATE", 4), ("GONE", 2)), universe, DAY)
    assert {tuple(row) for row in found.collect()} == {("LATE", DAY, 4), ("NEW", None, None)}


def test_symbols_listed_twice(spark):
    universe = tickers(spark, ("AAA", "One", "c", None), (" aaa", "One", "c", None), ("AAA", "Two", "c", None), ("BBB", "b", "c", None))
    assert rows(duplicate_universe_symbols(universe)) == [("AAA", 3, 2, 2)]


def test_bodies_that_name_another_symbol(spark):
    body = lambda symbol: json.dumps({"Meta Data": {"2. Symbol": symbol}, "Time Series (Daily)": SERIES})
    found = symbol_mismatch(landings(spark, body("AAA"), body(" aaa"), body("BBB"), body(None), body(7)))
    assert rows(found) == [(1, "AAA", " aaa", True), (2, "AAA", "BBB", False)]


GOOD = json.dumps({"Time Series (Daily)": SERIES})


@pytest.mark.parametrize("body, reason", [
    (GOOD, None),
    (f" {GOOD}\n", None),
    (GOOD + " trailing", "malformed_json"),
    (GOOD + GOOD, "malformed_json"),
    (f"{GOOD},{GOOD}", "malformed_json"),
    (GOOD.replace('"', "'"), "malformed_json"),
    (f"[{GOOD}]", "malformed_json"),
    ('"{}"', "malformed_json"),
    (GOOD.replace('"7"', '"7\\n"'), "bad_number"),
    (json.dumps({"Meta Data": "none", "Time Series (Daily)": SERIES}), None),
    ("{}", "missing_series"),
])
def test_only_one_whole_json_object_is_usable(spark, body, reason):
    assert parse_payloads(landings(spark, body)).first()["reason"] == reason


def test_a_note_counts_even_if_it_is_null(spark):
    found = landing_outcomes(landings(spark, '{"Note": null}', '{"Note": "slow down"}', '{"Other": "\\"Note\\""}', GOOD))
    assert [row.rate_limited for row in found.orderBy("landing_id").collect()] == [True, True, False, False]
