"""A kept store of typed vendor bars, filled as landings arrive, and the daily jobs fed by it.

Each landing is parsed once, in the run that first sees it.  Its bars go into a
table partitioned by the month of the bar's date, and its verdict into a narrow
table of landings, which also says what is known.  Bars are written first: a
run that stops in between repeats them, and repeated bars change no result.

Runs read only what landed since the last one.  Landings of the last day before
that are looked up by id, as a slow writer may still have been adding some.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quoteloom.operators.bars import union_batches
from quoteloom.operators.landings import newest_first_rank
from quoteloom.plans.etl import RefreshSettings, daily_refresh, due_marks, landing_facts, refresh_with_lookback
from quoteloom.schemas import MEASURES
from quoteloom.session import child, new_run_dir, pin_utc
from quoteloom.sources.serving import ServingTable
from quoteloom.sources.tables import read_or_empty

_PRICES = ", ".join(f"{m} double" for m in MEASURES)
_BARS = f"landing_id long, symbol string, fetched_at timestamp, date date, {_PRICES}, month date"
_LANDINGS = "landing_id long, symbol string, fetched_at timestamp, landed_at timestamp, usable boolean, reason string, landed_month date"
SETTLING = dt.timedelta(days=1)  # a landing can be read at the latest this long after it landed


class BarStore:
    """Typed bars and landing verdicts under one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = pin_utc(spark)
        self.path = path

    def unseen(self, landings: DataFrame) -> DataFrame:
        """The landings that no earlier run has parsed."""
        last = self.landings().agg(F.max("landed_at")).first()[0]
        if last is None:
            return landings
        since = last - SETTLING
        settling = landings.where((F.col("landed_at") > F.lit(since)) & (F.col("landed_at") <= F.lit(last)))
        known = self.landings().where(F.col("landed_month") >= F.trunc(F.lit(since), "month")).select("landing_id")
        return landings.where(F.col("landed_at") > F.lit(last)).unionByName(settling.join(known, "landing_id", "left_anti"))

    def ingest(self, landings: DataFrame) -> None:
        """Parse the landings that no earlier run has parsed and keep what they hold."""
        staged = child(new_run_dir(self.spark, "bar_store"), "facts")
        landing_facts(self.unseen(landings), None, "landed_at").write.parquet(staged)
        facts = self.spark.read.parquet(staged)
        (facts.where(F.col("date").isNotNull()).drop("landed_at", "usable", "reason").withColumn("month", F.trunc("date", "month"))
         .hint("rebalance", "month").write.mode("append").partitionBy("month").parquet(child(self.path, "bars")))
        (facts.select("landing_id", "symbol", "fetched_at", "landed_at", "usable", "reason").distinct()
         .withColumn("landed_month", F.trunc("landed_at", "month"))
         .hint("rebalance", "landed_month").write.mode("append").partitionBy("landed_month").parquet(child(self.path, "landings")))

    def landings(self) -> DataFrame:
        """One row per landing seen, with its verdict."""
        return read_or_empty(self.spark, child(self.path, "landings"), _LANDINGS)

    def rejects(self) -> DataFrame:
        """Unusable landings with their reason."""
        return self.landings().where(~F.col("usable")).select("landing_id", "symbol", "fetched_at", "reason")

    def bars(self, first: dt.date | None = None, last: dt.date | None = None) -> DataFrame:
        """Bars of all usable landings dated ``first`` to ``last``; other months are not read."""
        bars = read_or_empty(self.spark, child(self.path, "bars"), _BARS)
        if first:
            bars = bars.where((F.col("month") >= F.lit(first.replace(day=1))) & (F.col("date") >= F.lit(first)))
        if last:
            bars = bars.where((F.col("month") <= F.lit(last.replace(day=1))) & (F.col("date") <= F.lit(last)))
        return bars

    def facts(self, after: dt.date) -> DataFrame:
        """Bars dated after a day and all landings' verdicts, which stand in for the landings in the daily jobs."""
        bars = self.bars(first=after + dt.timedelta(days=1)).drop("month").withColumns({"usable": F.lit(True), "reason": F.lit(None).cast("string")})
        return bars.unionByName(self.landings().drop("landed_at", "landed_month"), allowMissingColumns=True)

    def _days(self) -> DataFrame:
        """Each symbol's days with their first fetch and whether any value ever changed."""
        revised = F.lit(False)
        for m in MEASURES:
            revised |= ~F.min(m).eqNullSafe(F.max(m)) | ~F.count(m).isin(0, F.count(F.lit(1)))
        return self.bars().groupBy("symbol", "date").agg(
            F.min("fetched_at").alias("valid_from"), revised.alias("revised"), *[F.min(m).alias(m) for m in MEASURES])

    def revised_bars(self) -> DataFrame:
        """All fetches of the bars whose values changed at least once."""
        keys = self._days().where("revised").select(F.col("symbol").alias("_symbol"), F.col("date").alias("_date"))
        return self.bars().join(
            keys, F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("date") == F.col("_date")), "left_semi")

    def history(self) -> DataFrame:
        """Every version of each vendor bar with the time over which it was the latest.

        A bar holds from the fetch that brought it until a later fetch brings
        other values.  Of several landings fetched at one instant the one with
        the greatest id counts.  Most bars never change; their fetches are
        combined where they are read, and only revised bars are put in order.
        """
        steady = self._days().where(~F.col("revised")).select(
            "symbol", "date", "valid_from", F.lit(None).cast("timestamp").alias("valid_to"), *MEASURES)
        fetched = self.revised_bars().withColumn("rank", newest_first_rank()).groupBy("symbol", "date", "fetched_at").agg(
            *[F.max_by(m, "rank").alias(m) for m in MEASURES])
        versions = Window.partitionBy("symbol", "date").orderBy("fetched_at")
        values = F.struct(*MEASURES)
        changed = (fetched.withColumn("before", F.lag(values).over(versions))
                   .where(F.col("before").isNull() | ~values.eqNullSafe(F.col("before"))))
        return steady.unionByName(changed.select(
            "symbol", "date", F.col("fetched_at").alias("valid_from"), F.lead("fetched_at").over(versions).alias("valid_to"), *MEASURES))


def vendor_bar_history(store: BarStore, landings: DataFrame) -> DataFrame:
    """Fill the store in runs of one year of arrival each, oldest first, and return the bars' history."""
    years = sorted(row[0] for row in landings.select(F.year("landed_at")).distinct().collect())
    for year in years:
        store.ingest(landings.where(F.year("landed_at") == year))
    return store.history()


def kept_refresh(store: BarStore, landings: DataFrame, tickers: DataFrame, table: ServingTable, settings: RefreshSettings,
                 run_dir: str, corrected: bool = True) -> DataFrame:
    """One run of the daily job, plain or corrected, that parses only landings new to the store.

    Of the bars kept, only those after the oldest day still to be loaded are
    read.  Returns the appended rows, which equal those of a run that parses
    all landings.
    """
    store.ingest(landings)
    if corrected:
        oldest = due_marks(tickers, table.read(), settings).agg(F.min("mark")).first()[0]
        job = refresh_with_lookback
    else:
        oldest = table.read().agg(F.max(F.to_date("date"))).first()[0]
        job = daily_refresh
    facts = store.facts(oldest or settings.default_mark)
    return job(store.spark, landings, tickers, table, settings, run_dir, facts)


def scheduled_refreshes(store: BarStore, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                        runs: list[RefreshSettings], run_root: str) -> DataFrame:
    """The corrected job at several instants, each run seeing what had landed by then.

    Returns every appended row with the instant ``run_at`` of the run that
    appended it.
    """
    batches = []
    for settings in sorted(runs, key=lambda run: run.as_of):
        run_dir = child(run_root, f"{settings.as_of:%Y%m%dT%H%M%S}")
        landed = landings.where(F.col("landed_at") <= F.lit(settings.as_of))
        appended = kept_refresh(store, landed, tickers, table, settings, run_dir)
        batches.append(appended.select(F.lit(settings.as_of).alias("run_at"), "*"))
    return union_batches(*batches)
