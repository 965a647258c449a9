"""The daily job run for a series of logged triggers, with one audit row a run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from quoteloom.config import DEFAULT_MARK
from quoteloom.plans.etl import RunFolders, compute_batch_averages, extract_pending_bars, landing_facts, load_new_batch
from quoteloom.plans.refresh import request_refresh_plans
from quoteloom.schemas import SERVED_SCHEMA
from quoteloom.session import child
from quoteloom.sources.serving import ServingTable
from quoteloom.sources.tables import read_if_written, read_or_empty

LOG_SCHEMA = ("request_id long, requested_at timestamp, mark date, today date, status string, "
              "rows_appended long, rows_priced long, rows_rejected long")
_PLAN = "request_id long, requested_at timestamp, mark date, today date, status string, default_mark date, symbols array<string>"
_REJECTED = "date date, symbol string, rule string"
_COUNTS = ("rows_appended", "rows_priced", "rows_rejected")


def _newest(table: ServingTable) -> dt.date | None:
    return table.read().agg(F.max(F.to_date("date"))).first()[0]


def _run_pending(spark: SparkSession, plan: Row, landings: DataFrame, tickers: DataFrame, table: ServingTable,
                 facts: DataFrame, run: RunFolders) -> tuple[int, int, int]:
    """One pending run, unless its rows are in the table already; rows appended, priced and rejected."""
    default_mark = plan["default_mark"] or DEFAULT_MARK
    if (_newest(table) or default_mark) == plan["mark"]:
        asked = tickers if plan["symbols"] is None else tickers.where(F.col("symbol").isin(plan["symbols"]))
        extract_pending_bars(landings, asked, plan["mark"], plan["today"], plan["requested_at"], facts) \
            .write.mode("overwrite").parquet(run.staged)
        load_new_batch(spark, table, compute_batch_averages(spark.read.parquet(run.staged)), run, default_mark)
    appended, priced = read_or_empty(spark, run.appended, SERVED_SCHEMA).agg(F.count("*"), F.count("close")).first()
    rejected = read_or_empty(spark, run.rejected, _REJECTED).where("rule = 'symbol_too_long'").count()
    return appended, priced, rejected


def refresh_run_log(spark: SparkSession, requests: DataFrame, landings: DataFrame, tickers: DataFrame,
                    table: ServingTable, run_root: str) -> DataFrame:
    """Run the daily job for each trigger in order of its time and log what it found, appended and rejected.

    Runs depend on the table that earlier runs left, so pending ones follow
    one another.  Idle runs leave the table as it is: all up to the next pending
    one are planned and logged together.  Each pending run writes its plan
    before it starts.  A stopped series resumes at the first run not logged; if
    that run's rows had reached the table, which then is newer than its plan,
    they are counted and not appended again.
    """
    log_path = child(run_root, "log")
    requests.dropDuplicates(["request_id"]).write.mode("overwrite").parquet(child(run_root, "requests"))
    requests = spark.read.schema(requests.schema).parquet(child(run_root, "requests"))
    facts = read_if_written(spark, child(run_root, "facts"))
    if facts is None:
        newest = _newest(table)  # runs only load later days
        landing_facts(landings, None, after=None if newest is None else F.lit(newest)) \
            .write.mode("overwrite").parquet(child(run_root, "facts"))
        facts = spark.read.parquet(child(run_root, "facts"))

    def not_logged(rows: DataFrame) -> DataFrame:
        logged = read_or_empty(spark, log_path, LOG_SCHEMA).select(F.col("request_id").alias("logged_id"))
        return rows.join(logged, F.col("request_id").eqNullSafe(F.col("logged_id")), "left_anti")

    plan = not_logged(read_or_empty(spark, child(run_root, "runs", "*", "plan"), _PLAN)).first()
    while True:
        if plan is None:
            waiting = not_logged(requests)
            asked = waiting.select(F.col("request_id").alias("asked_id"), "requested_at", "default_mark", "symbols")
            plans = request_refresh_plans(waiting, table.read()).select("request_id", "mark", "today", "status") \
                .join(asked, F.col("request_id").eqNullSafe(F.col("asked_id"))).drop("asked_id")
            plan = plans.where("status = 'pending'").orderBy("requested_at", "request_id").first()
            idle = plans
            if plan is not None:
                turn = F.struct(F.lit(plan["requested_at"]).alias("requested_at"), F.lit(plan["request_id"]).cast("long").alias("request_id"))
                idle = plans.where(F.struct("requested_at", "request_id") < turn)
            idle.select("request_id", "requested_at", "mark", "today", "status", *[F.lit(0).cast("long").alias(c) for c in _COUNTS]) \
                .write.mode("append").parquet(log_path)
            if plan is None:
                return read_or_empty(spark, log_path, LOG_SCHEMA)
            spark.createDataFrame([plan.asDict()], _PLAN).coalesce(1).write.mode("overwrite") \
                .parquet(child(run_root, "runs", str(plan["request_id"]), "plan"))
        run = RunFolders(child(run_root, "runs", str(plan["request_id"])))
        counts = _run_pending(spark, plan, landings, tickers, table, facts, run)
        row = (plan["request_id"], plan["requested_at"], plan["mark"], plan["today"], plan["status"], *counts)
        spark.createDataFrame([row], LOG_SCHEMA).coalesce(1).write.mode("append").parquet(log_path)
        plan = None
