"""What daily closes say about symbols and sectors: returns, performance, trend signals.

All windows are by symbol or sector over at most one row a day, so the length
of the calendar bounds their partitions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNKNOWN_SECTOR = "unknown"
INDEX_START = 100.0
TOLERANCE = 1e-9


def daily_returns(latest: DataFrame) -> DataFrame:
    """(symbol, date, change): each positive close over the symbol's positive close before it, less 1."""
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("date"))
    returns = latest.where("close > 0").select("symbol", "date", (F.col("close") / before - 1).alias("change"))
    return returns.where(F.col("change").isNotNull())


def symbol_performance(latest: DataFrame, d: dt.date) -> DataFrame:
    """Each symbol's newest close up to ``d``, its gains over 30 and 365 days, and its last year's range and deepest fall.

    The deepest fall compares each close of the year with the highest one before
    it, which the window carries along.
    """
    by_symbol = Window.partitionBy("symbol")
    age = F.datediff("last_date", "date")
    bars = latest.where((F.col("close") > 0) & (F.col("date") <= F.lit(d))).select(
        "symbol", "date", "high", "low", "close", F.max("date").over(by_symbol).alias("last_date"))
    peak = F.max(F.when(age < 365, F.col("close"))).over(by_symbol.orderBy("date"))
    newest_before = lambda days: F.max_by("close", F.when(age >= days, F.col("date")))
    found = bars.withColumn("fall", F.when(age < 365, 1 - F.col("close") / peak)).groupBy("symbol").agg(
        F.max("last_date").alias("last_date"), F.max_by("close", "date").alias("last_close"),
        newest_before(30).alias("month_ago"), newest_before(365).alias("year_ago"),
        F.max(F.when(age < 365, F.col("high"))).alias("high_365d"), F.min(F.when(age < 365, F.col("low"))).alias("low_365d"),
        F.max("fall").alias("max_drawdown"))
    return found.select("symbol", "last_date", "last_close", (F.col("last_close") / F.col("month_ago") - 1).alias("gain_30d"),
                        (F.col("last_close") / F.col("year_ago") - 1).alias("gain_365d"), "high_365d", "low_365d", "max_drawdown")


def sector_memberships(tickers: DataFrame) -> DataFrame:
    """(symbol, sector, since, until): the spans, end exclusive, over which a symbol belongs to a sector.

    Rows of one symbol and sector that overlap or touch become one span, so that
    a symbol is in a sector at most once a day.
    """
    named = F.lower(F.trim("category"))
    rows = tickers.select(
        "symbol", F.when(named != "", named).otherwise(UNKNOWN_SECTOR).alias("sector"), F.col("added_on").alias("since"),
        F.coalesce("removed_on", F.lit(dt.date(9999, 12, 31))).alias("until")).where("since < until")
    order = Window.partitionBy("symbol", "sector").orderBy("since", "until")
    reached = F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1))
    opens = (reached.isNull() | (F.col("since") > reached)).cast("int")
    return rows.withColumn("opens", opens).withColumn("span", F.sum("opens").over(order)).groupBy("symbol", "sector", "span").agg(
        F.min("since").alias("since"), F.max("until").alias("until")).drop("span")


def sector_daily_returns(latest: DataFrame, tickers: DataFrame) -> DataFrame:
    """Per sector and date: how many tracked symbols have a return, their mean, and an index built from the means."""
    members = daily_returns(latest).join(sector_memberships(tickers), "symbol").where((F.col("date") >= F.col("since")) & (F.col("date") < F.col("until")))
    daily = members.groupBy("sector", "date").agg(
        F.count("*").alias("symbols"), F.avg("change").alias("mean_return"),
        F.count_if(F.col("change") > 0).alias("advancers"), F.count_if(F.col("change") < 0).alias("decliners"))
    growth = F.product(1 + F.col("mean_return")).over(Window.partitionBy("sector").orderBy("date"))
    return daily.withColumn("index_level", INDEX_START * growth)


def average_crossovers(averages: DataFrame, short: str = "ma5", long: str = "ma30") -> DataFrame:
    """Holdings of a symbol from the day its short average rises above its long one until it falls below.

    ``averages`` has a row per symbol and day with the close and the averages.
    Days on which both are equal keep the trend of the day before.  A trend that
    a history starts with opens no holding; one still open has no exit.
    """
    by_day = Window.partitionBy("symbol").orderBy("date")
    equal = F.abs(F.col(short) - F.col(long)) <= TOLERANCE * F.greatest(F.abs(short), F.abs(long))
    days = averages.where("close > 0").select("symbol", "date", "close", F.when(~equal, F.col(short) > F.col(long)).alias("sign"))
    trend = days.withColumn("up", F.last("sign", ignorenulls=True).over(by_day))
    turns = trend.withColumn("before", F.lag("up").over(by_day)).where(F.col("up") != F.col("before"))
    held = turns.select("symbol", F.col("date").alias("entry_date"), F.col("close").alias("entry_close"), "up",
                        F.lead("date").over(by_day).alias("exit_date"), F.lead("close").over(by_day).alias("exit_close"))
    return held.where("up").drop("up").withColumn("gain", F.col("exit_close") / F.col("entry_close") - 1)
