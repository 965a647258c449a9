"""The daily bar-loading job and its corrected and batch variants.

Stages hand over through files in a per-run folder: status, staged batch,
enriched batch, appended rows and rejects.  Each stage reads what the previous
one wrote, so a retried stage never sees a plan re-evaluated against a table
that has meanwhile changed, and a failed stage raises instead of leaving the
next one to act on stale files.  Only small scalars (the run status, a batch's
newest date) are brought back to Python to decide whether later stages run.
"""

from __future__ import annotations

import datetime as dt
import zoneinfo
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.config import (
    DEFAULT_MARK,
    DEFAULT_MAX_DAYS,
    DEFAULT_ZONE,
    MAX_CATEGORY_LENGTH,
    MAX_SYMBOL_LENGTH,
)
from quoteloom.functions.calendar import local_date
from quoteloom.functions.payloads import bar_date, bar_measures
from quoteloom.operators import landings as landing_ops
from quoteloom.operators.bars import trailing_averages
from quoteloom.operators.served import repaired_rows, restated_rows, served_days, symbol_marks
from quoteloom.operators.universe import tracked_on, universe_symbols
from quoteloom.plans.history import day_grid
from quoteloom.plans.refresh import refresh_status
from quoteloom.schemas import AVERAGE_COLUMNS, MEASURES, SERVED_SCHEMA, STAGED_COLUMNS
from quoteloom.session import child
from quoteloom.sources.serving import ServingTable, serving_form
from quoteloom.sources.tables import read_if_written


@dataclass(frozen=True)
class RefreshSettings:
    """Parameters of one refresh run."""

    as_of: dt.datetime
    zone: str = DEFAULT_ZONE
    default_mark: dt.date = DEFAULT_MARK
    max_days: int = DEFAULT_MAX_DAYS
    today_override: dt.date | None = field(default=None)

    @property
    def today(self) -> dt.date:
        return self.today_override or local_date(self.as_of, self.zone)


def empty_serving(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SERVED_SCHEMA)


def empty_staged(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], "date date, symbol string, open double, close double, high double, "
                                     "low double, volume double, avg_price double")


# --------------------------------------------------------------------- stages


def parsed_bars(landings: DataFrame, as_of: dt.datetime | None, facts: DataFrame | None) -> DataFrame:
    """Vendor bar rows fetched by ``as_of``: parsed from the bodies, or taken from
    ``facts`` (see ``landing_facts``) when the bodies were parsed once already."""
    if facts is None:
        return landing_ops.bar_rows(landings, as_of)
    return landing_ops.fetched_by(facts, as_of).where(F.col("usable") & F.col("date").isNotNull())


def extract_pending_bars(
    landings: DataFrame, tickers: DataFrame, mark: dt.date, today: dt.date, as_of: dt.datetime | None,
    facts: DataFrame | None = None,
) -> DataFrame:
    """One NULL-padded bar per symbol tracked on ``today`` and day mark+1 .. today."""
    first = mark + dt.timedelta(days=1)
    grid = day_grid(universe_symbols(tickers, today), first, today)
    offered = parsed_bars(landings, as_of, facts).where(F.col("date").between(F.lit(first), F.lit(today)))
    return landing_ops.bars_on_grid(offered, grid).select(*STAGED_COLUMNS)


def compute_batch_averages(staged: DataFrame) -> DataFrame:
    """Trailing averages over the batch's own rows (4, 6, 16, 31 rows per symbol)."""
    return trailing_averages(staged).select(*STAGED_COLUMNS, *AVERAGE_COLUMNS)


def broken_rules(rows: DataFrame, check_repeats: bool = True) -> DataFrame:
    """Add ``rules``: the serving table's rules each row breaks (empty when none)."""
    checks = [
        F.when(F.col("date").isNull(), F.lit("null_date")),
        F.when(F.col("symbol").isNull(), F.lit("null_symbol")),
        F.when(F.length("symbol") > MAX_SYMBOL_LENGTH, F.lit("symbol_too_long")),
    ]
    if check_repeats:
        repeats = F.count(F.lit(1)).over(Window.partitionBy("date", "symbol"))
        checks.append(F.when(repeats > 1, F.lit("duplicate_key")))
    return rows.withColumn("rules", F.array_compact(F.array(*checks)))


def constraint_violations(batch: DataFrame, tickers: DataFrame) -> DataFrame:
    """One row per batch row and serving rule it breaks.

    Rules: null_date, null_symbol, symbol_too_long (over 10 characters) and
    category_too_long (a row of the symbol tracked on the row's date has a
    category over 64 characters).  Lengths count characters.
    """
    own = broken_rules(batch, check_repeats=False).select(
        "symbol", "date", F.explode("rules").alias("rule")
    )
    long_category = tickers.where(F.length("category") > MAX_CATEGORY_LENGTH).select(
        F.col("symbol").alias("_t_symbol"), "added_on", "removed_on"
    )
    flagged = batch.join(
        long_category,
        (F.col("symbol") == F.col("_t_symbol")) & tracked_on(F.col("date")),
        "left_semi",
    ).select("symbol", "date", F.lit("category_too_long").alias("rule"))
    return own.unionByName(flagged)


@dataclass(frozen=True)
class RunFolders:
    """Where one run's stages hand over their results."""

    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return child(self.root, name)


def write_status(spark: SparkSession, served: DataFrame, settings: RefreshSettings, run: RunFolders):
    """Write the run status where later stages read it, and return it."""
    refresh_status(served, settings.as_of, settings.zone, settings.default_mark, settings.max_days) \
        .write.mode("overwrite").parquet(run.status)
    return spark.read.parquet(run.status).first()


def load_new_batch(spark: SparkSession, table: ServingTable, enriched: DataFrame, run: RunFolders,
                   default_mark: dt.date = DEFAULT_MARK) -> DataFrame:
    """Append the batch when its newest date is later than the table's newest date.

    Rows breaking a serving rule (NULL key, symbol over 10 characters, key
    repeated in the batch) are written to the rejects folder with their rules
    instead.  The gate compares newest dates only, so stored keys are not
    checked here; ``refresh_with_lookback`` never rewrites a stored key.
    Returns the appended rows as written.
    """
    batch_max, n = enriched.agg(F.max("date"), F.count(F.lit(1))).first()
    mark = table.read().agg(F.max(F.to_date("date"))).first()[0] or default_mark
    if not n or batch_max is None or batch_max <= mark:
        return empty_serving(spark)
    broken_rules(enriched).write.mode("overwrite").parquet(run.checked)
    checked = spark.read.parquet(run.checked)
    checked.where(F.size("rules") > 0).select("date", "symbol", F.explode("rules").alias("rule")) \
        .write.mode("overwrite").parquet(run.rejected)
    serving_form(checked.where(F.size("rules") == 0)).write.mode("overwrite").parquet(run.appended)
    appended = spark.read.schema(SERVED_SCHEMA).parquet(run.appended)
    table.append(appended)
    return appended


def daily_refresh(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                  settings: RefreshSettings, run_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """The whole daily job: status, extract, batch-only averages, gated append.

    Later stages are skipped unless the status is 'pending'.  Returns the rows
    appended to the serving table (none when nothing was pending).
    """
    run = RunFolders(run_dir)
    status = write_status(spark, table.read(), settings, run)
    if status["status"] != "pending":
        return empty_serving(spark)
    extract_pending_bars(landings, tickers, status["mark"], status["today"], settings.as_of, facts) \
        .write.mode("overwrite").parquet(run.staged)
    compute_batch_averages(spark.read.parquet(run.staged)).write.mode("overwrite").parquet(run.enriched)
    return load_new_batch(spark, table, spark.read.parquet(run.enriched), run, settings.default_mark)


# ------------------------------------------------------------ corrected job


def landing_facts(landings: DataFrame, as_of: dt.datetime | None, *more: str, after: Column | None = None) -> DataFrame:
    """One pass over the bodies: every landing's verdict and its typed bars.

    Usable landings give one row per series entry (one row with NULL date for
    an empty series); unusable ones give one row with their reason.  With
    ``after``, bars dated on or before it are dropped, except each usable
    landing's first entry, which stays as a marker that the landing exists.
    ``more`` names further columns of the landing to keep.
    """
    judged = landing_ops.judge_landings(landing_ops.spread(landing_ops.fetched_by(landings, as_of)))
    rows = judged.select(
        "landing_id", "symbol", "fetched_at", "usable", "reason", *more,
        F.posexplode_outer(F.when(F.col("usable"), F.col("series"))).alias("_pos", "_bar"),
    )
    facts = rows.select(
        "landing_id", "symbol", "fetched_at", "usable", "reason", *more, "_pos",
        bar_date(F.col("_bar")).alias("date"), *bar_measures(F.col("_bar")),
    )
    if after is not None:
        facts = facts.where(~F.col("usable") | (F.coalesce(F.col("_pos"), F.lit(0)) == 0) | (F.col("date") > after))
    return facts.drop("_pos")


def newest_facts(facts: DataFrame) -> DataFrame:
    """Landing facts without bars that a later landing replaced, for runs that see all these landings.

    Holds the latest bar per (symbol, date), and one row without a bar for
    every landing's verdict.  ``facts`` are read twice, so they should be a
    written table.
    """
    verdicts = facts.select("landing_id", "symbol", "fetched_at", "usable", "reason").distinct()
    latest = landing_ops.latest_bars(facts.where(F.col("date").isNotNull())).drop("avg_price")
    return latest.withColumn("usable", F.lit(True)).unionByName(verdicts, allowMissingColumns=True)


def _calendar_averages_with_history(new_rows: DataFrame, served: DataFrame, marks: DataFrame) -> DataFrame:
    """Averages over calendar days, reading stored closes for days before each symbol's mark."""
    longest = 30
    history = (
        served_days(served)
        .join(marks.select("symbol", "mark"), "symbol")
        .where(F.col("date").between(F.date_sub("mark", longest), F.col("mark")))
        .select("symbol", "date", "close", F.lit(False).alias("_new"))
    )
    combined = new_rows.withColumn("_new", F.lit(True)).unionByName(history, allowMissingColumns=True)
    return trailing_averages(combined, calendar_days=True).where(F.col("_new")).drop("_new")


def due_marks(tickers: DataFrame, served: DataFrame, settings: RefreshSettings) -> DataFrame:
    """Tracked symbols with days to load, each with its newest stored date or the default mark."""
    marks = universe_symbols(tickers, settings.today).join(symbol_marks(served), "symbol", "left").select(
        "symbol", F.coalesce("stored_mark", F.lit(settings.default_mark)).alias("mark")
    )
    return marks.where(F.datediff(F.lit(settings.today), F.col("mark")).between(1, settings.max_days))


def lookback_rows(spark: SparkSession, landings: DataFrame, tickers: DataFrame, served: DataFrame,
                  settings: RefreshSettings, run_dir: str, only: DataFrame | None = None,
                  facts: DataFrame | None = None) -> DataFrame:
    """Rows the corrected daily job adds on top of ``served``, in serving form.

    A symbol tracked on today is loaded when 1 <= today - its mark <= max_days
    and at least one usable landing was fetched after its mark (by as_of); a
    symbol whose vendor is failing is left for a later run instead of being
    stored as days without trading.  Days after the symbol's own mark are not
    stored by definition, so no stored key is rewritten.  Averages are over
    calendar days and read stored closes before the mark.  Unusable landings
    are written to ``rejected_landings`` and rows breaking a serving rule to
    ``rejected`` in the run folder.  With ``only`` (a DataFrame of symbols),
    just those symbols are computed: a symbol's rows depend on its own
    landings and stored rows only.
    """
    run = RunFolders(run_dir)
    today = settings.today
    if only is not None:
        only = only.select("symbol").distinct()
        landings = landings.join(only, "symbol", "left_semi")
        tickers = tickers.join(only, "symbol", "left_semi")
        facts = None if facts is None else facts.join(only, "symbol", "left_semi")
    due_marks(tickers, served, settings).write.mode("overwrite").parquet(run.due)
    due = spark.read.parquet(run.due)
    if facts is None:
        # Only bars after the oldest due mark can be loaded, so older ones are not kept.
        landing_facts(landings, settings.as_of, after=due.select(F.min("mark")).scalar()) \
            .write.mode("overwrite").parquet(run.facts)
        facts = spark.read.parquet(run.facts)
    else:
        facts = landing_ops.fetched_by(facts, settings.as_of)
    facts.where(~F.col("usable")).select("landing_id", "symbol", "fetched_at", "reason") \
        .distinct().write.mode("overwrite").parquet(run.rejected_landings)

    fresh = facts.where(F.col("usable")).groupBy("symbol").agg(F.max("fetched_at").alias("_last_usable"))
    eligible = due.join(fresh, "symbol").where(F.col("_last_usable") > F.col("mark").cast("timestamp")) \
        .select("symbol", "mark")
    eligible.write.mode("overwrite").parquet(run.eligible)
    eligible = spark.read.parquet(run.eligible)

    grid = eligible.select("symbol", F.explode(F.sequence(F.date_add("mark", 1), F.lit(today))).alias("date"))
    oldest = eligible.select(F.min("mark")).scalar()
    offered = facts.where(F.col("usable") & (F.col("date") > oldest) & (F.col("date") <= F.lit(today)))
    padded = landing_ops.bars_on_grid(offered, grid)
    averaged = _calendar_averages_with_history(padded, served, eligible)
    checked = broken_rules(averaged, check_repeats=False)
    checked.where(F.size("rules") > 0).select("date", "symbol", F.explode("rules").alias("rule")) \
        .write.mode("overwrite").parquet(run.rejected)
    return serving_form(checked.where(F.size("rules") == 0))


def refresh_with_lookback(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                          settings: RefreshSettings, run_dir: str, facts: DataFrame | None = None) -> DataFrame:
    """Corrected daily job: per-symbol marks, averages that see stored history,
    stored keys never rewritten, unusable landings quarantined.

    The rows are staged in the run folder, then appended.  Returns the appended rows.
    """
    run = RunFolders(run_dir)
    lookback_rows(spark, landings, tickers, table.read(), settings, run_dir, facts=facts) \
        .write.mode("overwrite").parquet(run.appended)
    appended = spark.read.schema(SERVED_SCHEMA).parquet(run.appended)
    table.append(appended)
    return appended


# ------------------------------------------------------- history and restates


def history_batch(landings: DataFrame, symbols: DataFrame, mark: dt.date, today: dt.date,
                  as_of: dt.datetime | None) -> DataFrame:
    """Symbols' bars for mark+1 .. today with averages over the batch rows (serving form)."""
    first = mark + dt.timedelta(days=1)
    grid = day_grid(symbols, first, today)
    offered = landing_ops.bar_rows(landings, as_of).where(F.col("date").between(F.lit(first), F.lit(today)))
    staged = landing_ops.bars_on_grid(offered, grid).select(*STAGED_COLUMNS)
    return compute_batch_averages(staged)


def first_full_load(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table_path: str,
                    settings: RefreshSettings, run_dir: str) -> DataFrame:
    """One-shot history load into a new, empty serving table.

    On an empty table the daily job's batch is the whole history, so its
    batch averages are averages over the whole history.
    """
    table = ServingTable.create(spark, table_path)
    return daily_refresh(spark, landings, tickers, table, settings, run_dir)


def backfill_new_symbols(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                         settings: RefreshSettings, run_dir: str) -> DataFrame:
    """History from the default mark for tracked symbols that have no stored rows."""
    run = RunFolders(run_dir)
    today, mark = settings.today, settings.default_mark
    gap = (today - mark).days
    if not 1 <= gap <= settings.max_days:
        return empty_serving(spark)
    stored = table.read().select("symbol").distinct()
    fresh = (
        universe_symbols(tickers, today)
        .where(F.length("symbol") <= MAX_SYMBOL_LENGTH)
        .join(stored, "symbol", "left_anti")
    )
    asked = landings.join(fresh, "symbol", "left_semi")  # before the bodies are parsed
    serving_form(history_batch(asked, fresh, mark, today, settings.as_of)) \
        .write.mode("overwrite").parquet(run.appended)
    appended = spark.read.schema(SERVED_SCHEMA).parquet(run.appended)
    table.append(appended)
    return appended


def restate_recent_days(spark: SparkSession, landings: DataFrame, table: ServingTable,
                        as_of: dt.datetime | None, restate_days: int, run_dir: str) -> DataFrame:
    """Take the vendor's newer bars for each symbol's newest stored days.

    The changed rows are staged, then the months they fall in are replaced;
    every other row stays as it was.  Returns the rows whose values changed.
    """
    run = RunFolders(run_dir)
    latest = landing_ops.latest_vendor_bars(landings, as_of)
    serving_form(restated_rows(table.read(), latest, restate_days), keep_category=True).write.mode("overwrite").parquet(run.restated)
    restated = spark.read.schema(SERVED_SCHEMA).parquet(run.restated)
    table.upsert(restated)
    return restated


def repair_served_history(spark: SparkSession, landings: DataFrame, table: ServingTable, as_of: dt.datetime | None, run_dir: str) -> DataFrame:
    """Mend the whole serving table: missing days, bars published or corrected since, and the averages they leave stale.

    Returns the rows that were added or changed; all others stay as they were,
    and a second repair finds nothing.
    """
    run = RunFolders(run_dir)
    found = repaired_rows(table.read(), landing_ops.latest_vendor_bars(landings, as_of))
    serving_form(found, "change", keep_category=True).write.mode("overwrite").parquet(run.repaired)
    repaired = spark.read.parquet(run.repaired)
    table.upsert(repaired)
    return repaired


# ------------------------------------------------------------ repeated runs


def _parsed_once(spark: SparkSession, landings: DataFrame, as_of: dt.datetime, after: dt.date, path: str) -> DataFrame:
    """Typed landing facts with bars after a day, written once under ``path``; a resumed run reuses them."""
    facts = read_if_written(spark, path)
    if facts is None:
        landing_facts(landings, as_of, after=F.lit(after)).write.mode("overwrite").parquet(path)
        facts = spark.read.parquet(path)
    return facts


def catch_up_daily_runs(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                        first: dt.date, last: dt.date, run_root: str, run_time: dt.time = dt.time(23, 0),
                        zone: str = DEFAULT_ZONE, default_mark: dt.date = DEFAULT_MARK) -> DataFrame:
    """Run the daily job once per day over [first, last], as a scheduler would.

    Each run sees only landings fetched by its own instant and starts from
    the table the previous run left.  Finished days are logged, so a stopped
    catch-up resumes at the first day not yet run.  Returns every appended
    row with the ``run_date`` of the run that appended it, as each run staged
    them before the append: a run stopped after it still counts.
    """
    log_path = child(run_root, "run_log")
    log = read_if_written(spark, log_path)
    done = {r["run_date"] for r in log.select("run_date").collect()} if log is not None else set()

    def instant(day: dt.date) -> dt.datetime:
        return dt.datetime.combine(day, run_time, tzinfo=zoneinfo.ZoneInfo(zone)).astimezone(dt.timezone.utc)

    # Bodies are parsed once for all runs; each run keeps what it could have seen.
    facts = read_if_written(spark, child(run_root, "facts"))
    if facts is None:
        mark = table.read().agg(F.max(F.to_date("date"))).first()[0] or default_mark
        facts = _parsed_once(spark, landings, instant(last), mark, child(run_root, "facts"))
    day = first
    while day <= last:
        if day not in done:
            settings = RefreshSettings(instant(day), zone, default_mark)
            daily_refresh(spark, landings, tickers, table, settings, child(run_root, "runs", day.isoformat()), facts)
            spark.createDataFrame([(day,)], "run_date date").write.mode("append").parquet(log_path)
        day += dt.timedelta(days=1)
    result = read_if_written(spark, child(run_root, "runs", "*", "appended"), SERVED_SCHEMA)
    if result is None:
        return empty_serving(spark).select(F.lit(None).cast("date").alias("run_date"), "*")
    run_date = F.regexp_extract("_metadata.file_path", r"/runs/([^/]+)/appended/", 1).cast("date")
    return result.select(run_date.alias("run_date"), *SERVED_SCHEMA.fieldNames())


def month_ends(after: dt.date, through: dt.date) -> list[dt.date]:
    """Last days of the months after ``after`` that end on or before ``through``."""
    ends, year, month = [], after.year, after.month
    while True:
        nxt = dt.date(year + month // 12, month % 12 + 1, 1)
        end = nxt - dt.timedelta(days=1)
        if end > through:
            return ends
        if end > after:
            ends.append(end)
        year, month = nxt.year, nxt.month


def monthly_backfill(spark: SparkSession, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                     mark: dt.date, as_of: dt.datetime, run_root: str, zone: str = DEFAULT_ZONE) -> DataFrame:
    """Load a long history month by month with the corrected job.

    Steps end on each month end after ``mark`` and finally on the date of
    ``as_of``; vendor bars are always the latest as of ``as_of``.  Completed
    steps are logged, so a stopped backfill resumes at the first month not
    yet loaded.  Returns the table's rows.
    """
    final_day = local_date(as_of, zone)
    steps = [e for e in month_ends(mark, final_day) if e < final_day] + [final_day]
    log_path = child(run_root, "step_log")
    log = read_if_written(spark, log_path)
    done = {r["step"] for r in log.select("step").collect()} if log is not None else set()
    base = RefreshSettings(as_of, zone, mark)
    # Every step sees the same landings, so the bodies are parsed once and only each day's latest bar is kept.
    facts = read_if_written(spark, child(run_root, "newest_facts"))
    if facts is None:
        newest_facts(_parsed_once(spark, landings, as_of, mark, child(run_root, "facts"))) \
            .write.mode("overwrite").parquet(child(run_root, "newest_facts"))
        facts = spark.read.parquet(child(run_root, "newest_facts"))
    for step in steps:
        if step in done:
            continue
        settings = replace(base, today_override=step)
        refresh_with_lookback(spark, landings, tickers, table, settings, child(run_root, "steps", step.isoformat()),
                              facts)
        spark.createDataFrame([(step,)], "step date").write.mode("append").parquet(log_path)
    return table.read()


def stored_and_batch_keys(served: DataFrame, appended: DataFrame) -> DataFrame:
    """Stored rows plus a batch's appended rows, keys only, repeats kept."""
    return served.select("date", "symbol").unionByName(appended.select("date", "symbol"))

