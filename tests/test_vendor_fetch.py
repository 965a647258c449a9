"""The vendor fetch step with a stand-in transport (no network in tests)."""

from __future__ import annotations

import datetime as dt
import json

from quoteloom.operators import landings as landing_ops
from quoteloom.operators.universe import request_plan
from quoteloom.schemas import TICKER_SCHEMA
from quoteloom.sources.vendor import fetch_quote_payloads


def fake_vendor(url: str):
    """Made up for the test: answers like the vendor would, without a network."""
    symbol = url.split("symbol=")[1].split("&")[0]
    if symbol == "DOWN":
        return 503, "<html><body>unavailable</body></html>"
    body = {"Meta Data": {"2. Symbol": symbol},
            "Time Series (Daily)": {"2024-01-05": {"1. open": "1.0", "2. high": "2.0", "3. low": "0.5",
                                                   "4. close": "1.5", "5. volume": "10"}}}
    return 200, json.dumps(body)


def test_fetch_lands_one_response_per_tracked_symbol(spark):
    tickers = spark.createDataFrame(
        [("AAA", "A", "Tech", "X", dt.date(2020, 1, 1), None),
         ("DOWN", "D", "Tech", "X", dt.date(2020, 1, 1), None),
         ("GONE", "G", "Tech", "X", dt.date(2020, 1, 1), dt.date(2023, 1, 1))],
        TICKER_SCHEMA,
    )
    plan = request_plan(tickers, "https://quotes.example/query", dt.date(2024, 1, 10))
    landed = fetch_quote_payloads(plan, fake_vendor, callers=2, pause_seconds=0).cache()
    assert sorted(r["symbol"] for r in landed.collect()) == ["AAA", "DOWN"]
    assert landed.select("landing_id").distinct().count() == 2
    assert all("apikey" not in (r["body"] or "") for r in landed.collect())
    verdicts = {r["symbol"]: r["reason"] for r in landing_ops.parse_payloads(landed).collect()}
    assert verdicts == {"AAA": None, "DOWN": "http_error"}
    bars = landing_ops.latest_vendor_bars(landed).collect()
    assert [(r["symbol"], r["date"], r["close"]) for r in bars] == [("AAA", dt.date(2024, 1, 5), 1.5)]
