"""Vendor history questions: padded daily bars and trailing averages.

These read landed responses directly, so they answer from everything the
vendor has published, independent of what the serving table holds.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators import bars as bar_ops
from quoteloom.operators import landings as landing_ops
from quoteloom.operators.universe import universe_symbols
from quoteloom.schemas import AVERAGE_COLUMNS, MEASURES


def day_grid(symbols: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Every symbol paired with every calendar day in [first, last].

    Each symbol row generates its own days, so no join builds the grid.
    """
    return symbols.select("symbol", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("date"))


def window_bars_with_averages(
    landings: DataFrame, tickers: DataFrame, start: dt.date, end: dt.date
) -> DataFrame:
    """Every symbol tracked on ``end`` and every day of [start, end]: bar, mid price, averages.

    Bars are the latest vendor bars; averages use rows of the window only
    (current row and 3, 5, 15, 30 before it).
    """
    grid = day_grid(universe_symbols(tickers, end), start, end)
    offered = landing_ops.bar_rows(landings).where(F.col("date").between(F.lit(start), F.lit(end)))
    dense = landing_ops.bars_on_grid(offered, grid)
    return bar_ops.trailing_averages(dense).select(
        "symbol", "date", *MEASURES, "avg_price", *AVERAGE_COLUMNS
    )


def dense_daily_bars(landings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Each symbol's whole vendor history on every calendar day, NULL-padded."""
    return bar_ops.dense_daily_bars(landing_ops.latest_vendor_bars(landings, as_of))


def moving_averages(landings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Trailing averages of close (4, 6, 16, 31 days) over each symbol's whole history."""
    dense = dense_daily_bars(landings, as_of).select("symbol", "date", "close")
    return bar_ops.trailing_averages(dense)
