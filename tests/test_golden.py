"""Hand-checkable cases on small rows built here.

The quote bodies below are made up for the tests; they only imitate the
vendor's response format.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from quoteloom.operators import landings as landing_ops
from quoteloom.operators.bars import trailing_averages
from quoteloom.plans import history, refresh
from quoteloom.schemas import LANDING_SCHEMA, SERVED_SCHEMA, TICKER_SCHEMA

UTC = dt.timezone.utc


def _bar(o, h, lo, c, v):
    return {"1. open": str(o), "2. high": str(h), "3. low": str(lo), "4. close": str(c), "5. volume": str(v)}


AAA = {
    "2024-01-10": _bar(17, 19, 16, 18, 500),
    "2024-01-09": _bar(15, 17, 14, 16, 400),
    "2024-01-08": _bar(13, 15, 12, 14, 300),
    "2024-01-05": _bar(11, 13, 10, 12, 200),
    "2024-01-04": _bar(9, 11, 8, 10, 100),
    "2024-01-03": _bar(7, 9, 6, 8, 50),
}
BBB = {"2024-01-09": _bar(108, 112, 106, 110, 20), "2024-01-04": _bar(98, 102, 96, 100, 10)}

# symbol, date, close, avg_price, ma3, ma5, ma15, ma30 of a one-shot load.
ONE_SHOT = [
    ("AAA", "2024-01-04", 10, 9.5, 10, 10, 10, 10),
    ("AAA", "2024-01-05", 12, 11.5, 11, 11, 11, 11),
    ("AAA", "2024-01-06", None, None, 11, 11, 11, 11),
    ("AAA", "2024-01-07", None, None, 11, 11, 11, 11),
    ("AAA", "2024-01-08", 14, 13.5, 13, 12, 12, 12),
    ("AAA", "2024-01-09", 16, 15.5, 15, 13, 13, 13),
    ("AAA", "2024-01-10", 18, 17.5, 16, 15, 14, 14),
    ("BBB", "2024-01-04", 100, 99, 100, 100, 100, 100),
    ("BBB", "2024-01-05", None, None, 100, 100, 100, 100),
    ("BBB", "2024-01-06", None, None, 100, 100, 100, 100),
    ("BBB", "2024-01-07", None, None, 100, 100, 100, 100),
    ("BBB", "2024-01-08", None, None, None, 100, 100, 100),
    ("BBB", "2024-01-09", 110, 109, 110, 105, 105, 105),
    ("BBB", "2024-01-10", None, None, 110, 110, 105, 105),
]
# The same days loaded in a second batch without lookback: averages see the batch only.
SECOND_BATCH = [
    ("AAA", "2024-01-09", 16, 15.5, 16, 16, 16, 16),
    ("AAA", "2024-01-10", 18, 17.5, 17, 17, 17, 17),
    ("BBB", "2024-01-09", 110, 109, 110, 110, 110, 110),
    ("BBB", "2024-01-10", None, None, 110, 110, 110, 110),
]


def _landings(spark, bodies: dict[str, object], fetched=dt.datetime(2024, 1, 10, 23, 0, tzinfo=UTC)):
    rows = []
    for i, (symbol, body) in enumerate(bodies.items(), start=1):
        text = body if isinstance(body, str) or body is None else json.dumps({"Time Series (Daily)": body})
        rows.append((i, symbol, fetched, fetched + dt.timedelta(seconds=3), 200, "full", text))
    return spark.createDataFrame(rows, LANDING_SCHEMA)


def _tickers(spark, symbols):
    return spark.createDataFrame([(s, s, "Tech", "X", dt.date(2020, 1, 1), None) for s in symbols], TICKER_SCHEMA)


def _as_rows(df):
    out = []
    for r in df.orderBy("symbol", "date").collect():
        day = r["date"].date() if isinstance(r["date"], dt.datetime) else r["date"]
        out.append((r["symbol"], day.isoformat(), r["close"], r["avg_price"], r["ma3"], r["ma5"], r["ma15"],
                    r["ma30"]))
    return out


def _expected(rows):
    return [tuple(None if v is None else (float(v) if isinstance(v, (int, float)) else v) for v in r) for r in rows]


def test_one_shot_window(spark):
    landings = _landings(spark, {"AAA": AAA, "BBB": BBB})
    df = history.window_bars_with_averages(landings, _tickers(spark, ["AAA", "BBB"]),
                                           dt.date(2024, 1, 4), dt.date(2024, 1, 10))
    assert _as_rows(df) == _expected(ONE_SHOT)


def test_ramp_frames_are_one_row_longer_than_their_names(spark):
    days = [(dt.date(2024, 1, 1) + dt.timedelta(days=i), float(i + 1)) for i in range(40)]
    df = spark.createDataFrame([("R", d, c) for d, c in days], "symbol string, date date, close double")
    last = trailing_averages(df).orderBy(F.col("date").desc()).first()
    assert (last["ma3"], last["ma5"], last["ma15"], last["ma30"]) == (38.5, 37.5, 32.5, 25.0)


@pytest.mark.parametrize(
    "mark, as_of, gap, status",
    [
        (dt.date(2024, 1, 10), dt.datetime(2024, 1, 10, 15, 0), 0, "up_to_date"),
        (dt.date(2024, 1, 9), dt.datetime(2024, 1, 10, 2, 59, 59), 0, "up_to_date"),
        (dt.date(2024, 1, 9), dt.datetime(2024, 1, 10, 3, 0, 0), 1, "pending"),
        (dt.date(2024, 2, 28), dt.datetime(2024, 3, 1, 15, 0), 2, "pending"),
        (dt.date(2024, 1, 12), dt.datetime(2024, 1, 10, 15, 0), -2, "up_to_date"),
        (dt.date(2018, 11, 1), dt.datetime(2023, 10, 31, 15, 0), 1825, "pending"),
        (dt.date(2018, 11, 1), dt.datetime(2023, 11, 1, 15, 0), 1826, "gap_too_large"),
    ],
)
def test_refresh_status_calendar_cases(spark, mark, as_of, gap, status):
    served = spark.createDataFrame(
        [(dt.datetime.combine(mark, dt.time(), tzinfo=UTC), "AAA") + (None,) * 11], SERVED_SCHEMA
    )
    row = refresh.refresh_status(served, as_of.replace(tzinfo=UTC)).first()
    assert (row["mark"], row["gap_days"], row["status"]) == (mark, gap, status)


def test_empty_table_uses_default_mark(spark):
    served = spark.createDataFrame([], SERVED_SCHEMA)
    row = refresh.refresh_status(served, dt.datetime(2024, 1, 10, 15, 0, tzinfo=UTC)).first()
    assert row["mark"] == dt.date(2018, 11, 1) and row["status"] == "gap_too_large"


def test_payload_verdicts_and_typed_values(spark):
    series = {"2024-01-05": _bar(1, 2, 0.5, 1.5, 10)}
    bodies = {
        "BROKEN": '{"Time Series (Daily)": {"2024-01-05": {"1. open": "1"',
        "HTML": "<html><body>bad gateway</body></html>",
        "NOSERIES": json.dumps({"Note": "rate limit"}),
        "BADNUM": {"2024-01-05": {**_bar(1, 2, 0.5, 1.5, 10), "3. low": "n/a"}},
        "EMPTYSER": {},
        "NOHIGH": {"2024-01-05": {k: v for k, v in _bar(1, 2, 0.5, 1.5, 10).items() if k != "2. high"}},
        "NANCLOSE": {"2024-01-05": {**_bar(1, 2, 0.5, 1.5, 10), "4. close": "NaN"}},
        "UNPADDED": {"2024-1-5": _bar(1, 2, 0.5, 1.5, 10), **series},
        "NULLBODY": None,
    }
    landings = _landings(spark, bodies)
    verdicts = {r["symbol"]: r["reason"] for r in landing_ops.parse_payloads(landings).collect()}
    assert verdicts == {
        "BROKEN": "malformed_json", "HTML": "malformed_json", "NOSERIES": "missing_series",
        "BADNUM": "bad_number", "EMPTYSER": None, "NOHIGH": None, "NANCLOSE": None, "UNPADDED": None,
        "NULLBODY": "empty_body",
    }
    bars = {r["symbol"]: r for r in landing_ops.latest_vendor_bars(landings).collect()}
    assert bars["NOHIGH"]["high"] is None and bars["NOHIGH"]["avg_price"] is None
    assert bars["NANCLOSE"]["close"] is None and bars["NANCLOSE"]["open"] == 1.0
    assert "EMPTYSER" not in bars
    unpadded = landing_ops.payload_bars(landings).where("symbol = 'UNPADDED'").collect()
    assert [r["date"] for r in unpadded] == [dt.date(2024, 1, 5)]


def test_latest_bar_prefers_newest_fetch_then_greater_landing_id(spark):
    old = dt.datetime(2024, 1, 5, 15, 0, tzinfo=UTC)
    new = dt.datetime(2024, 1, 6, 1, 0, tzinfo=UTC)

    def body(close):
        return json.dumps({"Time Series (Daily)": {"2024-01-05": _bar(1, 2, 0.5, close, 10)}})

    rows = [
        (1, "AAA", new, new, 200, "compact", body(3.0)),
        (2, "AAA", old, new + dt.timedelta(days=2), 200, "compact", body(1.0)),
        (3, "AAA", new, new, 200, "compact", body(4.0)),
        (3, "AAA", new, new, 200, "compact", body(4.0)),
    ]
    latest = landing_ops.latest_vendor_bars(spark.createDataFrame(rows, LANDING_SCHEMA)).collect()
    assert [(r["landing_id"], r["close"]) for r in latest] == [(3, 4.0)]
    revisions = landing_ops.bar_revisions(spark.createDataFrame(rows, LANDING_SCHEMA)).first()
    assert (revisions["versions"], revisions["landings"], revisions["first_close"], revisions["last_close"]) == (
        3, 3, 1.0, 4.0)


def test_request_plans_flag_unknown_zones(spark):
    requests = spark.createDataFrame(
        [(1, dt.datetime(2024, 1, 10, 3, 0, tzinfo=UTC), "america/argentina/buenos_aires", None, None, None),
         (2, dt.datetime(2024, 1, 10, 3, 0, tzinfo=UTC), None, None, None, None),
         (2, dt.datetime(2024, 1, 10, 3, 0, tzinfo=UTC), None, None, None, None),
         (3, dt.datetime(2024, 1, 10, 3, 0, tzinfo=UTC), "Mars/Olympus_Mons", 0, dt.date(2024, 1, 1), [])],
        "request_id bigint, requested_at timestamp, zone string, max_days int, default_mark date, "
        "symbols array<string>",
    )
    served = spark.createDataFrame(
        [(dt.datetime(2024, 1, 9, tzinfo=UTC), "AAA") + (None,) * 11], SERVED_SCHEMA
    )
    plans = {r["request_id"]: r for r in refresh.request_refresh_plans(requests, served).collect()}
    assert plans[1]["status"] == "invalid_zone" and plans[1]["local_now"] is None and plans[1]["pending_days"] == 0
    assert plans[2]["status"] == "pending" and plans[2]["today"] == dt.date(2024, 1, 10)
    assert plans[2]["local_now"] == dt.datetime(2024, 1, 10, 0, 0)
    assert plans[3]["status"] == "invalid_zone"
    calendar = refresh.pending_calendar(refresh.request_refresh_plans(requests, served)).collect()
    assert [(r["request_id"], r["date"]) for r in calendar] == [(2, dt.date(2024, 1, 10))]


def test_small_operators(spark, tmp_path):
    from quoteloom.functions.calendar import iso_text
    from quoteloom.operators.bars import union_batches
    from quoteloom.operators.served import latest_stored_date, preview
    from quoteloom.sources.tables import read_landed_files

    empty = spark.createDataFrame([], SERVED_SCHEMA)
    assert latest_stored_date(empty).count() == 0
    rows = [(dt.datetime(2024, 1, d, tzinfo=UTC), s) + (None,) * 11 for d in (3, 5) for s in ("B", "A")]
    served = spark.createDataFrame(rows, SERVED_SCHEMA)
    assert latest_stored_date(served).first()["date"] == dt.date(2024, 1, 5)
    assert [(r["symbol"], r["date"].day) for r in preview(served, 3).collect()] == [("A", 3), ("A", 5), ("B", 3)]
    assert union_batches(served, served.select(*reversed(served.columns))).count() == 8
    assert spark.range(1).select(iso_text(F.lit(dt.date(2024, 3, 7))).alias("d")).first()["d"] == "2024-03-07"
    (tmp_path / "AAA.json").write_text(json.dumps({"Time Series (Daily)": AAA}))
    (tmp_path / "BBB.json").write_text(json.dumps({"Time Series (Daily)": BBB}))
    landed = {r["symbol"]: r["body"] for r in read_landed_files(spark, str(tmp_path)).collect()}
    assert sorted(landed) == ["AAA", "BBB"] and json.loads(landed["BBB"])["Time Series (Daily)"] == BBB
