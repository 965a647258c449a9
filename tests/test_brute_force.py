"""Jobs without reference SQL against plain-Python recomputations on small tables."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict

import pyarrow.parquet as pq

from quoteloom.operators import served as served_ops
from quoteloom.plans import jobs
from quoteloom.sources.tables import read_served


def _table(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def test_approximate_counts_within_tolerance(spark, sf001):
    exact = {r["fetch_date"]: r["symbols"] for r in jobs.daily_fetch_health(spark, sf001).collect()}
    approx = {r["fetch_date"]: r["symbols_called"] for r in jobs.approx_distinct_symbols_daily(spark, sf001).collect()}
    assert exact.keys() == approx.keys()
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_latency_quantiles_are_close_in_rank(spark, odd):
    delays = defaultdict(list)
    for r in {r["landing_id"]: r for r in _table(odd, "quote_payloads")}.values():
        delays[r["fetched_at"].date()].append((r["landed_at"] - r["fetched_at"]).total_seconds())
    for r in jobs.approx_latency_quantiles(spark, odd).collect():
        values = sorted(delays[r["fetch_date"]])
        n = len(values)
        assert r["calls"] == n
        for q, got in ((0.5, r["p50"]), (0.95, r["p95"]), (0.99, r["p99"])):
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(0.01 * n, 1)


def test_stale_served_averages_match_calendar_recomputation(spark, odd):
    rows = _table(odd, "served_bars")
    closes = {(r["symbol"], r["date"].date()): r["close"] for r in rows}
    want = set()
    for r in rows:
        day = r["date"].date()
        for n, name in ((3, "ma3"), (5, "ma5"), (15, "ma15"), (30, "ma30")):
            vals = [closes.get((r["symbol"], day - dt.timedelta(days=k))) for k in range(n + 1)]
            vals = [v for v in vals if v is not None and v == v]
            again = sum(vals) / len(vals) if vals else None
            stored = r[name]
            stored = None if stored is None or stored != stored else stored
            if (stored is None) != (again is None) or (
                    stored is not None and abs(stored - again) > 1e-9 * abs(again)):
                want.add((r["symbol"], day, name))
    got = {(r["symbol"], r["date"], r["average"])
           for r in served_ops.stale_served_averages(read_served(spark, odd)).collect()}
    assert got == want


def test_missing_symbol_days(spark, sf001):
    latest = jobs.latest_vendor_bars(spark, sf001).select("symbol", "date").collect()
    by_symbol = defaultdict(set)
    by_day = defaultdict(set)
    for r in latest:
        by_symbol[r["symbol"]].add(r["date"])
        by_day[r["date"]].add(r["symbol"])
    want = set()
    for s, days in by_symbol.items():
        for d, symbols in by_day.items():
            if min(days) < d < max(days) and d not in days:
                want.add((s, d, len(symbols)))
    got = {(r["symbol"], r["date"], r["others"]) for r in jobs.missing_symbol_days(spark, sf001).collect()}
    assert got == want
