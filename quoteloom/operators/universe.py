"""Operators over the tracked symbol universe (``tickers``).

Symbols are exact strings: ' ABC' and 'abc' are other symbols than 'ABC'.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.config import VENDOR_FUNCTION, VENDOR_OUTPUT_SIZE
from quoteloom.functions.bars import normalized_symbol


def _as_col(d: dt.date | Column) -> Column:
    return d if isinstance(d, Column) else F.lit(d)


def tracked_on(d: dt.date | Column, added: str = "added_on", removed: str = "removed_on") -> Column:
    """A tickers row is tracked on d when added_on <= d < removed_on (or never removed)."""
    day = _as_col(d)
    return (F.col(added) <= day) & (F.col(removed).isNull() | (F.col(removed) > day))


def universe_symbols(tickers: DataFrame, d: dt.date | Column) -> DataFrame:
    """Distinct exact symbols tracked on d."""
    return tickers.where(tracked_on(d)).select("symbol").distinct()


def symbol_universe(tickers: DataFrame, d: dt.date) -> DataFrame:
    """Symbols tracked on d with a name, sector and venue from one of their rows."""
    picked = tickers.where(tracked_on(d)).groupBy("symbol").agg(
        F.min(F.struct("name", "category", "exchange")).alias("_row")
    )
    return picked.select("symbol", "_row.name", "_row.category", "_row.exchange")


def universe_changes(tickers: DataFrame) -> DataFrame:
    """Per day, the symbols that joined ('added') or left ('removed') the universe."""
    events = tickers.select(
        "symbol",
        F.explode(
            F.array_compact(
                F.array(
                    F.struct(F.col("added_on").alias("date"), F.lit("added").alias("event")),
                    F.when(
                        F.col("removed_on").isNotNull(),
                        F.struct(F.col("removed_on").alias("date"), F.lit("removed").alias("event")),
                    ),
                )
            )
        ).alias("_e"),
    )
    return events.select("_e.date", "symbol", "_e.event").distinct()


def duplicate_universe_symbols(tickers: DataFrame) -> DataFrame:
    """Symbols listed more than once, exactly or after trimming and upper-casing."""
    return (
        tickers.withColumn("normalized", normalized_symbol(F.col("symbol")))
        .groupBy("normalized")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("symbol").alias("spellings"),
            F.countDistinct("name").alias("names"),
        )
        .where(F.col("rows") > 1)
    )


def request_plan(tickers: DataFrame, base_url: str, d: dt.date) -> DataFrame:
    """One vendor request URL per tracked symbol; the access key is never in a row.

    The transport that performs the call adds the key, so it never enters a
    table, a plan or a log line.
    """
    prefix = f"{base_url}?function={VENDOR_FUNCTION}&symbol="
    return universe_symbols(tickers, d).select(
        "symbol",
        F.concat(F.lit(prefix), F.url_encode("symbol"), F.lit(f"&outputsize={VENDOR_OUTPUT_SIZE}")).alias("url"),
    )
