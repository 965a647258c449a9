"""Operators over daily bars: calendar padding, trailing averages, checks.

Windows here are partitioned by symbol.  They only ever see bars already
reduced to at most one row per symbol and calendar day, so the largest window
partition is bounded by the length of the calendar, not by how often a symbol
was polled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.config import AVERAGE_SPANS
from quoteloom.functions.bars import day_number
from quoteloom.schemas import MEASURES


def trailing_averages(
    df: DataFrame,
    spans: Sequence[int] = AVERAGE_SPANS,
    value: str = "close",
    keys: Sequence[str] = ("symbol",),
    order: str = "date",
    calendar_days: bool = False,
) -> DataFrame:
    """Add ``maN`` = mean of the non-NULL ``value`` over the current row and N before it.

    With ``calendar_days`` the frame is the N+1 calendar days ending on the
    row's date, and days without a row add nothing; otherwise it is the
    current row and the N preceding rows.  A frame without a value gives NULL
    and NaN is read as NULL.  All spans share one partitioning and ordering,
    so Spark evaluates them in a single window operator.
    """
    clean = F.nanvl(F.col(value), F.lit(None).cast("double"))
    if calendar_days:
        base = Window.partitionBy(*keys).orderBy(day_number(order))
        frames = {n: base.rangeBetween(-n, 0) for n in spans}
    else:
        base = Window.partitionBy(*keys).orderBy(order)
        frames = {n: base.rowsBetween(-n, 0) for n in spans}
    return df.withColumns({f"ma{n}": F.avg(clean).over(frames[n]) for n in spans})


def union_batches(*batches: DataFrame) -> DataFrame:
    """Concatenate whole batches by column name, keeping repeated rows."""
    first, *rest = batches
    for batch in rest:
        first = first.unionByName(batch)
    return first


def padded_history(latest: DataFrame) -> DataFrame:
    """Every calendar day of each symbol's span of bars, flagged ``has_bar``.

    Each bar is followed by the days up to the symbol's next bar (found with
    ``lead``), which then carry NULL measures; no forward fill and no join.
    Columns: symbol, date, has_bar and the measures of ``latest``.
    """
    w = Window.partitionBy("symbol").orderBy("date")
    carried = [c for c in latest.columns if c not in ("symbol", "date")]
    stepped = latest.withColumn("_next", F.lead("date").over(w))
    days = stepped.select(
        "symbol", "date", *carried,
        F.explode(F.sequence(F.col("date"), F.coalesce(F.date_sub("_next", 1), F.col("date")))).alias("_day"),
    )
    on_bar = F.col("_day") == F.col("date")
    return days.select(
        "symbol",
        F.col("_day").alias("date"),
        on_bar.alias("has_bar"),
        *[F.when(on_bar, F.col(c)).alias(c) for c in carried],
    )


def dense_daily_bars(latest: DataFrame) -> DataFrame:
    """Bars on every calendar day from each symbol's first to last bar."""
    return padded_history(latest.select("symbol", "date", *MEASURES, "avg_price")).select(
        "symbol", "date", *MEASURES, "avg_price"
    )


def market_holidays(bars: DataFrame) -> DataFrame:
    """Weekdays in the overall span of bars on which no symbol has a bar.

    The distinct dates are gathered into one row, which the calendar bounds.
    """
    trading = bars.agg(F.collect_set("date").alias("days")).where(F.size("days") > 0)
    calendar = F.sequence(F.array_min("days"), F.array_max("days"))
    closed = trading.select(F.explode(F.array_except(calendar, "days")).alias("date"))
    return closed.where(~F.dayofweek("date").isin(1, 7)).select("date", F.date_format("date", "EEEE").alias("weekday"))


def missing_symbol_days(latest: DataFrame) -> DataFrame:
    """Trading days inside a symbol's own span on which it alone lacks a bar."""
    others = latest.groupBy("date").agg(F.count(F.lit(1)).alias("others"))
    gaps = padded_history(latest.select("symbol", "date")).where(~F.col("has_bar"))
    return gaps.join(others, "date").select("symbol", "date", "others")


def bar_sanity_violations(latest: DataFrame) -> DataFrame:
    """One row per bar and broken price/volume rule; NULLs break no rule."""
    o, h, lo, c, v = (F.col(m) for m in MEASURES)
    rules = F.array_compact(
        F.array(
            F.when(lo > h, F.lit("low_above_high")),
            F.when((o < lo) | (o > h), F.lit("open_outside_range")),
            F.when((c < lo) | (c > h), F.lit("close_outside_range")),
            F.when((o <= 0) | (h <= 0) | (lo <= 0) | (c <= 0), F.lit("non_positive_price")),
            F.when(v < 0, F.lit("negative_volume")),
        )
    )
    return latest.select("symbol", "date", F.explode(rules).alias("rule"))
