"""Jobs against their reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import pytest

from quoteloom.plans import jobs
from quoteloom.plans import sql as reference
from tests.frames import duck_rows, duckdb_over, same, spark_rows

CASES = {
    "window_bars_with_averages": reference.WINDOW_BARS_WITH_AVERAGES,
    "high_water_mark": reference.HIGH_WATER_MARK,
    "universe_changes": reference.UNIVERSE_CHANGES,
    "duplicate_universe_symbols": reference.DUPLICATE_UNIVERSE_SYMBOLS,
    "served_holes": reference.SERVED_HOLES,
    "symbol_coverage": reference.SYMBOL_COVERAGE,
    "latest_quotes": reference.LATEST_QUOTES,
    "parse_payloads": reference.PARSE_PAYLOADS,
    "quarantine_payloads": reference.QUARANTINE_PAYLOADS,
    "payload_bars": reference.PAYLOAD_BARS,
    "latest_vendor_bars": reference.LATEST_VENDOR_BARS,
    "dense_daily_bars": reference.DENSE_DAILY_BARS,
    "moving_averages": reference.MOVING_AVERAGES,
    "market_holidays": reference.MARKET_HOLIDAYS,
    "fetch_outcomes": reference.FETCH_OUTCOMES,
    "daily_fetch_health": reference.DAILY_FETCH_HEALTH,
    "refresh_status": reference.REFRESH_STATUS,
    "extract_pending_bars": reference.EXTRACT_PENDING_BARS,
    "compute_batch_averages": reference.COMPUTE_BATCH_AVERAGES,
    "daily_refresh": reference.DAILY_REFRESH,
    "load_new_batch": reference.LOAD_NEW_BATCH,
    "duplicate_keys": reference.DUPLICATE_KEYS,
    "constraint_violations": reference.CONSTRAINT_VIOLATIONS,
    "first_full_load": reference.FIRST_FULL_LOAD,
    "per_symbol_marks": reference.PER_SYMBOL_MARKS,
    "stale_symbols": reference.STALE_SYMBOLS,
    "served_vs_vendor_diffs": reference.SERVED_VS_VENDOR_DIFFS,
    "unpublished_bars": reference.UNPUBLISHED_BARS,
    "key_conflicts": reference.KEY_CONFLICTS,
    "stale_served_averages": reference.STALE_SERVED_AVERAGES,
    "chart_series": reference.CHART_SERIES,
    "bar_revisions": reference.BAR_REVISIONS,
    "symbol_mismatch": reference.SYMBOL_MISMATCH,
    "landing_series_span": reference.LANDING_SERIES_SPAN,
    "bar_sanity_violations": reference.BAR_SANITY_VIOLATIONS,
    "missing_symbol_days": reference.MISSING_SYMBOL_DAYS,
    "late_landings": reference.LATE_LANDINGS,
    "request_plan": reference.REQUEST_PLAN,
    "symbol_universe": reference.SYMBOL_UNIVERSE,
    "request_refresh_plans": reference.REQUEST_REFRESH_PLANS,
    "pending_calendar": reference.PENDING_CALENDAR,
    "ingest_landings": reference.INGEST_LANDINGS,
    "served_monthly_export": reference.SERVED_MONTHLY_EXPORT,
    "sql_over_served": reference.SQL_OVER_SERVED,
    "daily_refresh_with_lookback": reference.DAILY_REFRESH_WITH_LOOKBACK,
    "backfill_new_symbols": reference.BACKFILL_NEW_SYMBOLS,
}


@pytest.mark.parametrize("tables", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, request, tables, name):
    tables_dir = request.getfixturevalue(tables)
    df = getattr(jobs, name)(spark, tables_dir)
    expected = duck_rows(duckdb_over(tables_dir), CASES[name], df.columns)
    problem = same(spark_rows(df), expected)
    assert problem is None, f"{name}: {problem}"
