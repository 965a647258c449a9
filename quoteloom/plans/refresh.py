"""Refresh planning: is there work, and which days must be fetched.

The stored mark is a scalar subquery over the serving table, so a plan over
many refresh triggers needs neither a join with a one-row table nor a value
collected into Python.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.config import DEFAULT_MARK, DEFAULT_MAX_DAYS, DEFAULT_ZONE
from quoteloom.functions.calendar import (
    check_zone,
    is_known_zone,
    local_clock,
    pending_days,
    refresh_verdict,
)
from quoteloom.operators.served import newest_date


def refresh_status(
    served: DataFrame,
    as_of: dt.datetime,
    zone: str = DEFAULT_ZONE,
    default_mark: dt.date = DEFAULT_MARK,
    max_days: int = DEFAULT_MAX_DAYS,
) -> DataFrame:
    """One row: stored mark, local today, days since the mark and the run status."""
    check_zone(zone)
    today = F.to_date(local_clock(F.lit(as_of).cast("timestamp"), zone))
    row = served.agg(F.coalesce(F.max(F.to_date("date")), F.lit(default_mark)).alias("mark"))
    row = row.withColumn("today", today).withColumn("gap_days", F.datediff("today", "mark"))
    return row.withColumn("status", refresh_verdict(F.col("gap_days"), max_days))


def request_refresh_plans(requests: DataFrame, served: DataFrame) -> DataFrame:
    """For every logged trigger: mark, local now and today, gap, status and pending days."""
    zone = F.coalesce(F.col("zone"), F.lit(DEFAULT_ZONE))
    valid = is_known_zone(zone)
    stored = newest_date(served)
    plans = requests.select("request_id", "requested_at", "zone", "max_days", "default_mark").distinct().select(
        "request_id",
        F.coalesce(stored, F.col("default_mark"), F.lit(DEFAULT_MARK)).alias("mark"),
        F.when(valid, local_clock(F.col("requested_at"), zone)).alias("local_now"),
        F.coalesce(F.col("max_days"), F.lit(DEFAULT_MAX_DAYS)).alias("_limit"),
        valid.alias("_valid"),
    )
    plans = plans.withColumn("today", F.to_date("local_now")).withColumn(
        "gap_days", F.datediff("today", "mark")
    )
    status = F.when(~F.col("_valid"), F.lit("invalid_zone")).otherwise(
        refresh_verdict(F.col("gap_days"), F.col("_limit"))
    )
    plans = plans.withColumn("status", status)
    return plans.select(
        "request_id", "mark", "local_now", "today", "gap_days", "status",
        F.when(F.col("status") == "pending", F.col("gap_days")).otherwise(F.lit(0)).alias("pending_days"),
    )


def pending_calendar(plans: DataFrame) -> DataFrame:
    """Each day every pending trigger has to fetch (mark+1 .. today)."""
    days = pending_days(F.col("mark"), F.col("today"), F.col("status") == "pending")
    return plans.select("request_id", F.explode(days).alias("date"))
