"""Reports over the serving table: marks, holes, coverage, reconciliations.

Serving dates are midnight UTC instants; "date" in every output is the UTC
calendar date.  Global marks are scalar subqueries, so they are computed by
Spark and never collected into Python.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.config import CHART_ROW_LIMIT, DEFAULT_MARK
from quoteloom.functions.bars import mid_price, null_safe_differs, utc_day
from quoteloom.operators.bars import trailing_averages
from quoteloom.operators.universe import tracked_on
from quoteloom.schemas import AVERAGE_COLUMNS, MEASURES


def served_days(served: DataFrame) -> DataFrame:
    """The serving table with ``date`` as a UTC calendar date."""
    return served.withColumn("date", utc_day("date"))


def newest_date(served: DataFrame) -> Column:
    """Scalar subquery: newest stored date as a UTC calendar date (NULL when empty)."""
    return served.select(F.max(utc_day("date"))).scalar()


def high_water_mark(served: DataFrame, default_mark: dt.date = DEFAULT_MARK) -> DataFrame:
    """Exactly one row: the newest stored date (or the default) and whether rows exist."""
    return served.agg(
        F.coalesce(F.max(utc_day("date")), F.lit(default_mark)).alias("mark"),
        (F.count(F.lit(1)) > 0).alias("has_data"),
    )


def latest_stored_date(served: DataFrame) -> DataFrame:
    """The table's newest date as a top-1 query: one row, or no row when empty."""
    return served.select(utc_day("date").alias("date")).orderBy(F.col("date").desc()).limit(1)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """The first ``n`` bars by symbol and date, for a person to look at (a top-k)."""
    return df.orderBy("symbol", "date").limit(n)


def symbol_marks(served: DataFrame) -> DataFrame:
    """Per stored symbol: newest stored date and row count."""
    return served.groupBy("symbol").agg(
        F.max(utc_day("date")).alias("stored_mark"), F.count(F.lit(1)).alias("stored_rows")
    )


def per_symbol_marks(
    served: DataFrame, tickers: DataFrame, d: dt.date, default_mark: dt.date = DEFAULT_MARK
) -> DataFrame:
    """Each tracked or stored symbol's own mark, so symbols catch up independently."""
    tracked = tickers.where(tracked_on(d)).select("symbol").distinct().withColumn("in_universe", F.lit(True))
    return (
        symbol_marks(served)
        .join(tracked, "symbol", "full_outer")
        .select(
            "symbol",
            F.coalesce("stored_mark", F.lit(default_mark)).alias("mark"),
            F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
            F.coalesce("in_universe", F.lit(False)).alias("in_universe"),
        )
    )


def stale_symbols(served: DataFrame, tickers: DataFrame, d: dt.date) -> DataFrame:
    """Tracked symbols whose history stops before the table's newest date, or never started."""
    tracked = tickers.where(tracked_on(d)).select("symbol").distinct()
    global_mark = newest_date(served)
    joined = tracked.join(symbol_marks(served), "symbol", "left")
    return joined.where(F.col("stored_mark").isNull() | (F.col("stored_mark") < global_mark)).select(
        "symbol",
        F.col("stored_mark").alias("symbol_mark"),
        F.datediff(global_mark, F.col("stored_mark")).alias("lag_days"),
    )


def served_holes(served: DataFrame) -> DataFrame:
    """Maximal runs of calendar days missing inside each symbol's stored span."""
    w = Window.partitionBy("symbol").orderBy("date")
    days = served.select("symbol", utc_day("date").alias("date"))
    stepped = days.withColumn("_next", F.lead("date").over(w))
    holes = stepped.where(F.datediff("_next", "date") > 1)
    return holes.select(
        "symbol",
        F.date_add("date", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        (F.datediff("_next", "date") - 1).alias("days"),
    )


def symbol_coverage(served: DataFrame) -> DataFrame:
    """Span, rows, missing days and priced/unpriced days of each stored symbol."""
    cov = served.groupBy("symbol").agg(
        F.min(utc_day("date")).alias("first_date"),
        F.max(utc_day("date")).alias("last_date"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("close").isNull()).alias("null_closes"),
        F.count("close").alias("priced_days"),
    )
    span = F.datediff("last_date", "first_date") + 1
    return cov.select(
        "symbol", "first_date", "last_date", "rows",
        (span - F.col("rows")).cast("bigint").alias("missing_days"),
        "null_closes", "priced_days",
    )


def latest_quotes(served: DataFrame) -> DataFrame:
    """Each symbol's newest stored day with a close.

    One ``max_by`` per column, ordered by the date alone, keeps the
    aggregation on the hash path (a struct value would force a sort).
    """
    priced = served.where(F.col("close").isNotNull())
    values = ["close", "avg_price", *AVERAGE_COLUMNS]
    newest = priced.groupBy("symbol").agg(
        F.max("date").alias("date"), *[F.max_by(c, "date").alias(c) for c in values]
    )
    return newest.select("symbol", utc_day("date").alias("date"), *values)


def chart_series(
    served: DataFrame,
    symbols: Iterable[str] | DataFrame,
    start: dt.date,
    end: dt.date,
    limit: int = CHART_ROW_LIMIT,
) -> DataFrame:
    """Stored bars of chosen symbols in [start, end], by symbol then date, at most ``limit`` rows.

    The limit is the charting tool's row cap, so it is part of the answer;
    Spark plans it as a top-k (TakeOrderedAndProject).
    """
    rows = served_days(served).where(F.col("date").between(F.lit(start), F.lit(end)))
    if isinstance(symbols, DataFrame):
        rows = rows.join(symbols.select("symbol").distinct(), "symbol", "left_semi")
    else:
        rows = rows.where(F.col("symbol").isin(sorted(set(symbols))))
    return (
        rows.select("symbol", "date", *MEASURES, "avg_price", *AVERAGE_COLUMNS)
        .orderBy("symbol", "date")
        .limit(limit)
    )


def sql_over_served(served: DataFrame, sql: str, view: str = "served_bars") -> DataFrame:
    """Expose the table as a temporary view and run the user's SQL over it."""
    served.createOrReplaceTempView(view)
    return served.sparkSession.sql(sql)


def _vendor_match(served: DataFrame, latest: DataFrame) -> DataFrame:
    vendor = latest.select("symbol", "date", *[F.col(m).alias(f"v_{m}") for m in MEASURES],
                           F.col("fetched_at").alias("v_fetched_at"))
    return served_days(served).join(vendor, ["symbol", "date"])


def unpublished_bars(served: DataFrame, latest: DataFrame) -> DataFrame:
    """Stored days without a close that the vendor has since published."""
    stored = served.where(F.col("close").isNull())
    matched = _vendor_match(stored, latest.where(F.col("close").isNotNull()))
    return matched.select(
        "symbol", "date", F.col("v_close").alias("vendor_close"), F.col("v_fetched_at").alias("vendor_fetched_at")
    )


def served_vs_vendor_diffs(served: DataFrame, latest: DataFrame) -> DataFrame:
    """One row per stored bar and field whose value differs from the vendor's latest."""
    matched = _vendor_match(served, latest)
    diffs = F.array_compact(
        F.array(
            *[
                F.when(
                    null_safe_differs(F.col(m), F.col(f"v_{m}")),
                    F.struct(F.lit(m).alias("field"), F.col(m).alias("stored"), F.col(f"v_{m}").alias("vendor")),
                )
                for m in MEASURES
            ]
        )
    )
    return matched.select("symbol", "date", F.explode(diffs).alias("_d")).select(
        "symbol", "date", "_d.field", "_d.stored", "_d.vendor"
    )


def stale_served_averages(served: DataFrame, tolerance: float = 1e-9) -> DataFrame:
    """Stored averages that differ from averages over the whole stored history."""
    days = served_days(served).select("symbol", "date", "close", *AVERAGE_COLUMNS)
    recomputed = trailing_averages(
        days.select("symbol", "date", "close", *[F.col(c).alias(f"s_{c}") for c in AVERAGE_COLUMNS]),
        calendar_days=True,
    )
    checks = []
    for c in AVERAGE_COLUMNS:
        stored, again = F.col(f"s_{c}"), F.col(c)
        differs = (stored.isNull() != again.isNull()) | (
            stored.isNotNull() & again.isNotNull() & (F.abs(stored - again) > F.lit(tolerance) * F.abs(again))
        )
        checks.append(F.when(differs, F.struct(F.lit(c).alias("average"), stored.alias("stored"),
                                               again.alias("recomputed"))))
    return recomputed.select("symbol", "date", F.explode(F.array_compact(F.array(*checks))).alias("_d")).select(
        "symbol", "date", "_d.average", "_d.stored", "_d.recomputed"
    )


def key_conflicts(served: DataFrame, latest: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Keys of a candidate batch that the serving table already holds."""
    batch = latest.where(F.col("date").between(F.lit(first), F.lit(last))).select(
        "date", "symbol", F.col("close").alias("vendor_close")
    )
    stored = served_days(served).where(F.col("date").between(F.lit(first), F.lit(last))).select(
        "date", "symbol", F.col("close").alias("stored_close")
    )
    return stored.join(batch, ["date", "symbol"]).select("date", "symbol", "stored_close", "vendor_close")


def duplicate_keys(rows: DataFrame) -> DataFrame:
    """(date, symbol) keys occurring more than once, with their count."""
    return rows.groupBy("date", "symbol").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def restated_rows(served: DataFrame, latest: DataFrame, restate_days: int = 10) -> DataFrame:
    """Stored rows that change when recent days take the vendor's newer bars.

    Each symbol's newest ``restate_days`` stored dates are compared with the
    latest vendor bars; a row changes when a vendor bar exists and differs in
    any measure (NULL against a value differs).  Changed rows take the vendor's
    values, and every stored row from the symbol's earliest change to 30 days
    later gets its averages recomputed over calendar-day frames of the stored
    closes after the change.  Only rows whose values then differ from the
    table are returned, in serving columns with ``date`` as a calendar date.
    The per-symbol windows hold at most one row per stored day.
    """
    by_symbol = Window.partitionBy("symbol")
    days = served_days(served).withColumn(
        "_recent", F.row_number().over(by_symbol.orderBy(F.col("date").desc())) <= restate_days
    )
    vendor = latest.select(
        "symbol", "date", F.col("landing_id").alias("_v_landing"), *[F.col(m).alias(f"v_{m}") for m in MEASURES]
    )
    joined = days.join(vendor, ["symbol", "date"], "left")
    differs = F.lit(False)
    for m in MEASURES:
        differs = differs | null_safe_differs(F.col(m), F.col(f"v_{m}"))
    changed = F.col("_recent") & F.col("_v_landing").isNotNull() & differs
    staged = joined.withColumn("_changed", changed).select(
        "symbol", "date", "category", "_changed",
        *[F.col(m).alias(f"o_{m}") for m in [*MEASURES, "avg_price", *AVERAGE_COLUMNS]],
        *[F.when(F.col("_changed"), F.col(f"v_{m}")).otherwise(F.col(m)).alias(m) for m in MEASURES],
        F.when(F.col("_changed"), mid_price("v_high", "v_low")).otherwise(F.col("avg_price")).alias("avg_price"),
        F.min(F.when(changed, F.col("date"))).over(by_symbol).alias("_first_change"),
    )
    recomputed = trailing_averages(staged, calendar_days=True)
    affected = F.col("date").between(F.col("_first_change"), F.date_add("_first_change", 30))
    final = recomputed.select(
        "symbol", "date", "category", *MEASURES, "avg_price",
        *[F.when(affected, F.col(c)).otherwise(F.col(f"o_{c}")).alias(c) for c in AVERAGE_COLUMNS],
        *[F.col(f"o_{m}") for m in [*MEASURES, "avg_price", *AVERAGE_COLUMNS]],
    )
    any_change = F.lit(False)
    for m in [*MEASURES, "avg_price", *AVERAGE_COLUMNS]:
        any_change = any_change | null_safe_differs(F.col(m), F.col(f"o_{m}"))
    return final.where(any_change).select(
        "date", "symbol", "category", *MEASURES, "avg_price", *AVERAGE_COLUMNS
    )


def differs(stored: Column, new: Column, tolerance: float = 1e-9) -> Column:
    """True when two numbers differ by more than a relative tolerance, or only one is NULL."""
    apart = F.abs(stored - new) > tolerance * F.greatest(F.abs(stored), F.abs(new))
    return (stored.isNull() != new.isNull()) | F.coalesce(apart, F.lit(False))


def repaired_rows(served: DataFrame, latest: DataFrame) -> DataFrame:
    """Rows that a full repair of the table adds or changes, with ``change`` = 'added' or 'changed'.

    The repaired table has every calendar day of each stored symbol's span.  A
    measure is the latest vendor bar's, else the stored one, else NULL; the mid
    price and the averages (over calendar days) follow from those.  Repairing
    the repaired table gives no rows.
    """
    measures, derived = list(MEASURES), ["avg_price", *AVERAGE_COLUMNS]
    stored = served_days(served).select("symbol", "date", "category", F.lit(True).alias("_stored"),
                                        *[F.col(m).alias(f"o_{m}") for m in [*measures, *derived]])
    spans = stored.groupBy("symbol").agg(F.min("date").alias("first"), F.max("date").alias("last"))
    days = spans.select("symbol", F.explode(F.sequence("first", "last")).alias("date"))
    vendor = latest.select("symbol", "date", *[F.col(m).alias(f"v_{m}") for m in measures])
    merged = days.join(stored, ["symbol", "date"], "left").join(vendor, ["symbol", "date"], "left").withColumns(
        {m: F.coalesce(f"v_{m}", f"o_{m}") for m in measures})
    repaired = trailing_averages(merged.withColumn("avg_price", mid_price()), calendar_days=True)
    changed = F.lit(False)
    for name in [*measures, *derived]:
        changed |= differs(F.col(f"o_{name}"), F.col(name))
    change = F.when(F.col("_stored").isNull(), "added").when(changed, "changed")
    return repaired.select("date", "symbol", "category", *measures, *derived, change.alias("change")).where(F.col("change").isNotNull())


def period_bars(served: DataFrame) -> DataFrame:
    """Weekly (Monday to Sunday) and monthly bars of each symbol, for periods with at least one close.

    Each stored day goes into both of its periods in one aggregation, which
    combines a symbol's days before the shuffle.
    """
    periods = F.inline(F.array(*[F.struct(F.lit(period).alias("period"), F.trunc("date", period).alias("start_date"))
                                 for period in ("week", "month")]))
    days = served_days(served).select("symbol", "date", *MEASURES, periods)
    dated = lambda measure: F.when(F.col(measure).isNotNull(), F.col("date"))
    bars = days.groupBy("symbol", "period", "start_date").agg(
        F.min_by("open", dated("open")).alias("open"), F.max("high").alias("high"), F.min("low").alias("low"),
        F.max_by("close", dated("close")).alias("close"), F.sum("volume").alias("volume"), F.count("close").alias("priced_days"))
    return bars.where("priced_days > 0")
