"""Body verdicts on generated responses against a plain-Python classifier.

The generated bodies are made up for the test: vendor-shaped JSON with damaged
values, truncated text, HTML pages and notices.
"""

from __future__ import annotations

import datetime as dt
import json
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quoteloom.functions.payloads import plain_pieces
from quoteloom.operators.landings import parse_payloads, payload_bars
from quoteloom.schemas import LANDING_SCHEMA

DECIMAL = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")
ISO = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")


def expected_reason(status, body):
    if status != 200:
        return "http_error"
    if body is None or body == "":
        return "empty_body"
    try:
        obj = json.loads(body)
    except ValueError:
        return "malformed_json"
    if not isinstance(obj, dict):
        return "malformed_json"
    series = obj.get("Time Series (Daily)")
    if not isinstance(series, dict):
        return "missing_series"
    for entry in series.values():
        if not isinstance(entry, dict):
            return "bad_number"
        for v in entry.values():
            if v is None:
                continue
            if isinstance(v, bool) or not isinstance(v, (str, int, float)):
                return "bad_number"
            if isinstance(v, str) and not (DECIMAL.fullmatch(v) or v == "NaN"):
                return "bad_number"
    return None


def expected_bars(body):
    series = json.loads(body)["Time Series (Daily)"]
    out = {}
    for key, fields in series.items():
        if not ISO.fullmatch(key):
            continue
        try:
            day = dt.date.fromisoformat(key)
        except ValueError:
            continue

        def num(name):
            v = fields.get(name)
            return None if v is None or v == "NaN" else float(v)

        out[day] = tuple(num(n) for n in ("1. open", "2. high", "3. low", "4. close", "5. volume"))
    return out


values = st.one_of(
    st.decimals(min_value=-1000, max_value=100000, places=4, allow_nan=False).map(str),
    st.integers(min_value=0, max_value=10**9).map(str),
    st.sampled_from(["NaN", "n/a", "", "1d", " 5", "1e3", "-2.5E-2", ".5"]),
    st.floats(min_value=0, max_value=1e6, allow_nan=False).map(lambda x: round(x, 3)),
    st.none(),
)
keys = st.one_of(
    st.dates(min_value=dt.date(2023, 1, 1), max_value=dt.date(2024, 12, 31)).map(str),
    st.sampled_from(["2024-3-7", "2024-02-30", "latest"]),
)
fields = st.dictionaries(st.sampled_from(["1. open", "2. high", "3. low", "4. close", "5. volume", "6. x"]),
                         values, max_size=6)
good = st.builds(lambda s, sym: json.dumps({"Meta Data": {"2. Symbol": sym}, "Time Series (Daily)": s}),
                 st.dictionaries(keys, fields, max_size=5), st.sampled_from(["AAA", " aaa", "BBB"]))
bodies = st.one_of(
    good,
    good.flatmap(lambda b: st.integers(min_value=1, max_value=max(1, len(b) - 1)).map(lambda i: b[:i])),
    st.sampled_from([
        json.dumps({"Note": "Request rate above the limit."}),
        json.dumps({"Error Message": "Invalid call."}),
        json.dumps({"Time Series (Daily)": "none"}),
        json.dumps({"Time Series (Daily)": {"2024-01-02": "x"}}),
        "<html><body>502</body></html>", "[1, 2]", "", None,
    ]),
)
quick = settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@quick
@given(rows=st.lists(st.tuples(st.sampled_from([200, 200, 200, 503]), bodies), min_size=1, max_size=40))
def test_verdicts_and_bars_match_plain_python(spark, rows):
    t0 = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    data = [(i, "AAA", t0, t0, status, "compact", body) for i, (status, body) in enumerate(rows)]
    landings = spark.createDataFrame(data, LANDING_SCHEMA)
    got = {r["landing_id"]: r["reason"] for r in parse_payloads(landings).collect()}
    assert got == {i: expected_reason(s, b) for i, (s, b) in enumerate(rows)}
    bars = {}
    for r in payload_bars(landings).collect():
        bars.setdefault(r["landing_id"], {})[r["date"]] = (r["open"], r["high"], r["low"], r["close"], r["volume"])
    for i, (s, b) in enumerate(rows):
        if expected_reason(s, b) is None:
            assert bars.get(i, {}) == expected_bars(b)
        else:
            assert i not in bars


def test_plain_bodies_and_others_give_the_same_bars(spark):
    """Bodies made up for the test: one series as the vendor writes it, with its fields in another order, and damaged."""
    names = ["1. open", "2. high", "3. low", "4. close", "5. volume"]
    series = {f"{2000 + i // 300}-{i // 30 % 10 + 1:02}-{i % 30 + 1:02}": {name: f"{i}.{k}" for k, name in enumerate(names)}
              for i in range(3000)}  # with days that no calendar has
    series["2001-01-02"] |= {"1. open": "NaN", "5. volume": "-1e3"}
    turned = {day: dict(reversed(fields.items())) for day, fields in series.items()}
    plain, other = (json.dumps({"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": x}) for x in (series, turned))
    empty = json.dumps({"Meta Data": {"2. Symbol": "AAA"}, "Time Series (Daily)": {}}, indent=2)
    bodies = [plain, other, json.dumps(json.loads(plain), indent=4), empty,
              plain[:-3] + ",}}", plain + "}", plain.replace("},", "}", 2), plain.replace('"7.0"', '"7.0x"')]
    at = dt.datetime(2024, 1, 1)
    landings = spark.createDataFrame([(i, "AAA", at, at, 200, "full", body) for i, body in enumerate(bodies)], LANDING_SCHEMA)
    assert [row[0] for row in landings.select(plain_pieces(F.col("body")).isNotNull()).collect()] == [True, False, True, True] + [False] * 4

    found = {row["landing_id"]: tuple(row)[1:] for row in parse_payloads(landings).collect()}
    assert [found[i][2:4] for i in range(8)] == [(None, 3000)] * 3 + [(None, 0)] + [("malformed_json", None)] * 3 + [("bad_number", 3000)]
    assert all(found[i][4] == "AAA" for i in range(4))
    bars = {i: [] for i in range(8)}
    for row in payload_bars(landings).orderBy("date").collect():
        bars[row["landing_id"]].append(tuple(row)[3:])
    assert bars[0] == bars[1] == bars[2] and 2900 < len(bars[0]) < 3000
    assert not any(bars[i] for i in range(3, 8))
