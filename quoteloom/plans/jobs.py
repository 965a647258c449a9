"""Ready-to-run jobs: each takes (spark, tables_dir) and returns a DataFrame.

``tables_dir`` holds the input tables (``quote_payloads``, ``tickers``,
``served_bars``, ``refresh_requests``), one Parquet dataset each.  Jobs that
write (serving tables, staged batches, rejects, streams) do so in a fresh run
folder under the session's shared checkpoint folder and return what they
wrote, read back.  The parameters below are the defaults these jobs run with;
every underlying function takes them as arguments.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from quoteloom.config import DEFAULT_ZONE
from quoteloom.operators import bars as bar_ops
from quoteloom.operators import health
from quoteloom.operators import landings as landing_ops
from quoteloom.operators import peers as peer_ops
from quoteloom.operators import returns as return_ops
from quoteloom.operators import served as served_ops
from quoteloom.operators import universe as universe_ops
from quoteloom.plans import etl, history, refresh
from quoteloom.plans.bar_store import BarStore, scheduled_refreshes
from quoteloom.plans.bar_store import vendor_bar_history as fill_and_read_history
from quoteloom.plans.run_log import refresh_run_log as run_and_log
from quoteloom.session import child, new_run_dir
from quoteloom.sources.serving import ServingTable, export_by_month
from quoteloom.sources.tables import read_landings, read_requests, read_served, read_tickers

UTC = dt.timezone.utc
# Window of the flagship report.
WINDOW_START = dt.date(2024, 7, 1)
WINDOW_END = dt.date(2024, 12, 31)
# Instant of a refresh run: noon in the default zone on 2024-11-30.
RUN_AS_OF = dt.datetime(2024, 11, 30, 15, 0, tzinfo=UTC)
# Date the universe is taken on for universe reports.
UNIVERSE_DAY = dt.date(2024, 11, 30)
# Mark for a first load; the built-in default 2018-11-01 is over five years back.
FIRST_LOAD_MARK = dt.date(2022, 12, 31)
# Candidate batch dates for key conflicts and charts.
CONFLICT_FROM = dt.date(2024, 10, 1)
CONFLICT_TO = dt.date(2024, 11, 30)
CHART_START = dt.date(2024, 1, 1)
CHART_END = dt.date(2024, 10, 31)
# Date up to which the screening table looks.
PERFORMANCE_DAY = dt.date(2024, 12, 31)
# Runs of the corrected job fed by a kept bar store, a week apart.
SCHEDULED_RUNS = [RUN_AS_OF + dt.timedelta(days=7 * week) for week in range(3)]
# Days re-read when restating recent history.
RESTATE_DAYS = 10
# A landing is late when it lands more than this after it was fetched.
LATE_THRESHOLD = dt.timedelta(hours=1)
# Daily runs replayed by the catch-up job.
CATCH_UP_FIRST = dt.date(2024, 11, 1)
CATCH_UP_LAST = dt.date(2024, 11, 7)
# Month-by-month backfill: from the first-load mark through this instant, the end of the vendor's history.
BACKFILL_AS_OF = dt.datetime(2024, 12, 31, 23, 0, tzinfo=UTC)
# Vendor endpoint of request plans.
VENDOR_BASE_URL = "https://quotes.example/query"
# Query run over the serving table as a view.
SERVED_SQL = (
    "SELECT symbol, count(*) AS days, count(close) AS priced_days, min(date) AS first_date, "
    "max(date) AS last_date, avg(close) AS mean_close FROM served_bars GROUP BY symbol"
)


def _settings(**overrides) -> etl.RefreshSettings:
    return etl.RefreshSettings(as_of=overrides.pop("as_of", RUN_AS_OF), **overrides)


def _serving_copy(spark: SparkSession, tables_dir: str, run_dir: str) -> ServingTable:
    """A writable serving table holding the rows of ``served_bars``."""
    return ServingTable.create(spark, child(run_dir, "serving"), read_served(spark, tables_dir))


# ------------------------------------------------------------- landings


def parse_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.parse_payloads(read_landings(spark, tables_dir))


def quarantine_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unusable landings, also written to a rejects table."""
    path = child(new_run_dir(spark, "quarantine_payloads"), "rejected_landings")
    landing_ops.quarantine_payloads(read_landings(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def payload_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.payload_bars(read_landings(spark, tables_dir))


def latest_vendor_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.latest_vendor_bars(read_landings(spark, tables_dir))


def bar_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.bar_revisions(read_landings(spark, tables_dir))


def symbol_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.symbol_mismatch(read_landings(spark, tables_dir))


def landing_series_span(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_ops.landing_series_span(read_landings(spark, tables_dir))


def ingest_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = child(new_run_dir(spark, "ingest_landings"), "landings")
    return health.ingest_landings(spark, read_landings(spark, tables_dir), path)


def fetch_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.fetch_outcomes(read_landings(spark, tables_dir))


def daily_fetch_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.daily_fetch_health(read_landings(spark, tables_dir))


def late_landings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.late_landings(read_landings(spark, tables_dir), LATE_THRESHOLD)


def approx_distinct_symbols_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.approx_distinct_symbols_daily(read_landings(spark, tables_dir))


def approx_latency_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return health.approx_latency_quantiles(read_landings(spark, tables_dir))


# -------------------------------------------------------- vendor history


def window_bars_with_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.window_bars_with_averages(
        read_landings(spark, tables_dir), read_tickers(spark, tables_dir), WINDOW_START, WINDOW_END
    )


def dense_daily_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.dense_daily_bars(read_landings(spark, tables_dir))


def moving_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return history.moving_averages(read_landings(spark, tables_dir))


def market_holidays(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.market_holidays(landing_ops.bar_rows(read_landings(spark, tables_dir)))


def missing_symbol_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.missing_symbol_days(landing_ops.latest_vendor_bars(read_landings(spark, tables_dir)))


def bar_sanity_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bar_ops.bar_sanity_violations(landing_ops.latest_vendor_bars(read_landings(spark, tables_dir)))


# --------------------------------------------------------------- universe


def symbol_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_ops.symbol_universe(read_tickers(spark, tables_dir), UNIVERSE_DAY)


def universe_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_ops.universe_changes(read_tickers(spark, tables_dir))


def duplicate_universe_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_ops.duplicate_universe_symbols(read_tickers(spark, tables_dir))


def request_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    return universe_ops.request_plan(read_tickers(spark, tables_dir), VENDOR_BASE_URL, UNIVERSE_DAY)


# ---------------------------------------------------------- serving table


def high_water_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.high_water_mark(read_served(spark, tables_dir))


def per_symbol_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.per_symbol_marks(read_served(spark, tables_dir), read_tickers(spark, tables_dir),
                                       UNIVERSE_DAY)


def stale_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.stale_symbols(read_served(spark, tables_dir), read_tickers(spark, tables_dir), UNIVERSE_DAY)


def served_holes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.served_holes(read_served(spark, tables_dir))


def symbol_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.symbol_coverage(read_served(spark, tables_dir))


def latest_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.latest_quotes(read_served(spark, tables_dir))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charts of every symbol tracked on the chart's last day."""
    symbols = universe_ops.universe_symbols(read_tickers(spark, tables_dir), CHART_END)
    return served_ops.chart_series(read_served(spark, tables_dir), symbols, CHART_START, CHART_END)


def sql_over_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.sql_over_served(read_served(spark, tables_dir), SERVED_SQL)


def served_monthly_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = child(new_run_dir(spark, "served_monthly_export"), "by_month")
    return export_by_month(spark, read_served(spark, tables_dir), path)


def unpublished_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = landing_ops.latest_vendor_bars(read_landings(spark, tables_dir))
    return served_ops.unpublished_bars(read_served(spark, tables_dir), latest)


def served_vs_vendor_diffs(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = landing_ops.latest_vendor_bars(read_landings(spark, tables_dir))
    return served_ops.served_vs_vendor_diffs(read_served(spark, tables_dir), latest)


def stale_served_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.stale_served_averages(read_served(spark, tables_dir))


def key_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = landing_ops.latest_vendor_bars(read_landings(spark, tables_dir))
    return served_ops.key_conflicts(read_served(spark, tables_dir), latest, CONFLICT_FROM, CONFLICT_TO)


# ------------------------------------------------------------ refresh plans


def refresh_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run status, also written where later stages read it."""
    path = child(new_run_dir(spark, "refresh_status"), "status")
    refresh.refresh_status(read_served(spark, tables_dir), RUN_AS_OF).write.parquet(path)
    return spark.read.parquet(path)


def request_refresh_plans(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh.request_refresh_plans(read_requests(spark, tables_dir), read_served(spark, tables_dir))


def pending_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    plans = refresh.request_refresh_plans(read_requests(spark, tables_dir), read_served(spark, tables_dir))
    return refresh.pending_calendar(plans)


# ----------------------------------------------------------------- loads


def _staged_batch(spark: SparkSession, tables_dir: str, run_dir: str) -> DataFrame | None:
    """Run status and extract; the staged batch as written, or None when not pending."""
    run = etl.RunFolders(run_dir)
    settings = _settings()
    row = etl.write_status(spark, read_served(spark, tables_dir), settings, run)
    if row["status"] != "pending":
        return None
    etl.extract_pending_bars(read_landings(spark, tables_dir), read_tickers(spark, tables_dir), row["mark"],
                             row["today"], settings.as_of).write.parquet(run.staged)
    return spark.read.parquet(run.staged)


def extract_pending_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = _staged_batch(spark, tables_dir, new_run_dir(spark, "extract_pending_bars"))
    return etl.empty_staged(spark) if staged is None else staged


def compute_batch_averages(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "compute_batch_averages")
    staged = _staged_batch(spark, tables_dir, run_dir)
    if staged is None:
        staged = etl.empty_staged(spark)
    path = etl.RunFolders(run_dir).enriched
    etl.compute_batch_averages(staged).write.parquet(path)
    return spark.read.parquet(path)


def constraint_violations(spark: SparkSession, tables_dir: str) -> DataFrame:
    staged = extract_pending_bars(spark, tables_dir)
    return etl.constraint_violations(staged, read_tickers(spark, tables_dir))


def load_new_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return daily_refresh(spark, tables_dir)


def daily_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "daily_refresh")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.daily_refresh(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir), table,
                             _settings(), child(run_dir, "run"))


def duplicate_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys repeated once the daily job's batch is appended to the stored rows."""
    appended = daily_refresh(spark, tables_dir)
    rows = etl.stored_and_batch_keys(read_served(spark, tables_dir), appended)
    return served_ops.duplicate_keys(rows)


def daily_refresh_with_lookback(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "daily_refresh_with_lookback")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.refresh_with_lookback(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir),
                                     table, _settings(), child(run_dir, "run"))


def first_full_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "first_full_load")
    return etl.first_full_load(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir),
                               child(run_dir, "serving"), _settings(default_mark=FIRST_LOAD_MARK),
                               child(run_dir, "run"))


def backfill_new_symbols(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "backfill_new_symbols")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.backfill_new_symbols(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir),
                                    table, _settings(default_mark=FIRST_LOAD_MARK), child(run_dir, "run"))


def restate_recent_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "restate_recent_days")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.restate_recent_days(spark, read_landings(spark, tables_dir), table, None, RESTATE_DAYS,
                                   child(run_dir, "run"))


def catch_up_daily_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "catch_up_daily_runs")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.catch_up_daily_runs(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir),
                                   table, CATCH_UP_FIRST, CATCH_UP_LAST, child(run_dir, "runs"),
                                   zone=DEFAULT_ZONE)


def monthly_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    run_dir = new_run_dir(spark, "monthly_backfill")
    table = ServingTable.create(spark, child(run_dir, "serving"))
    return etl.monthly_backfill(spark, read_landings(spark, tables_dir), read_tickers(spark, tables_dir), table,
                                FIRST_LOAD_MARK, BACKFILL_AS_OF, child(run_dir, "steps"))


def refresh_run_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One audit row per logged trigger, each run on the table that earlier ones left."""
    run_dir = new_run_dir(spark, "refresh_run_log")
    return run_and_log(spark, read_requests(spark, tables_dir), read_landings(spark, tables_dir),
                       read_tickers(spark, tables_dir), _serving_copy(spark, tables_dir, run_dir), child(run_dir, "runs"))


def vendor_bar_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each vendor bar with the time over which it was the latest."""
    store = BarStore(spark, child(new_run_dir(spark, "vendor_bar_history"), "store"))
    return fill_and_read_history(store, read_landings(spark, tables_dir))


def weekly_refreshes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that weekly runs of the corrected job append; each run parses only what landed since the last."""
    run_dir = new_run_dir(spark, "weekly_refreshes")
    return scheduled_refreshes(BarStore(spark, child(run_dir, "store")), read_landings(spark, tables_dir),
                               read_tickers(spark, tables_dir), _serving_copy(spark, tables_dir, run_dir),
                               [_settings(as_of=instant) for instant in SCHEDULED_RUNS], child(run_dir, "runs"))


def repair_served_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows that a repair of the whole serving table adds or changes."""
    run_dir = new_run_dir(spark, "repair_served_history")
    table = _serving_copy(spark, tables_dir, run_dir)
    return etl.repair_served_history(spark, read_landings(spark, tables_dir), table, None, child(run_dir, "run"))


# ---------------------------------------------------------------- analysis


def _kept_latest_bars(spark: SparkSession, tables_dir: str, job: str) -> DataFrame:
    """The latest vendor bars as a written table, for jobs that read them more than once."""
    path = child(new_run_dir(spark, job), "latest_bars")
    landing_ops.latest_vendor_bars(read_landings(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def correlated_peers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each symbol the ten others whose daily returns move most like its own."""
    return peer_ops.correlated_peers(_kept_latest_bars(spark, tables_dir, "correlated_peers"))


def symbol_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return return_ops.symbol_performance(landing_ops.latest_vendor_bars(read_landings(spark, tables_dir)), PERFORMANCE_DAY)


def sector_daily_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    latest = landing_ops.latest_vendor_bars(read_landings(spark, tables_dir))
    return return_ops.sector_daily_returns(latest, read_tickers(spark, tables_dir))


def average_crossovers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings while the 6-day average lies above the 31-day one, with their gains."""
    return return_ops.average_crossovers(history.moving_averages(read_landings(spark, tables_dir)))


def period_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    return served_ops.period_bars(read_served(spark, tables_dir))
