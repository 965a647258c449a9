"""Operators over landed vendor responses.

Scale notes.  Bodies are the bulk of the data, so they are parsed where they
are read: repeated landings are removed after parsing, on
narrow rows.  Only jobs that write all parsed rows deal the landings over the
cluster first (``spread``).  Bars extracted from bodies are reduced to "the latest bar per
(symbol, date)" with a ``max_by`` aggregate, which Spark combines map-side
before the shuffle; a symbol that is polled far more often than others (a hot
key) therefore costs its share of the scan but not of the shuffle.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.functions.bars import mid_price, normalized_symbol
from quoteloom.functions.payloads import bar_date, bar_measures, judged, parse_body, plain_pieces
from quoteloom.schemas import MEASURES

_LANDING_KEYS = ["landing_id", "symbol", "fetched_at", "landed_at", "http_status", "output_size"]
_TASKS_PER_CORE = 2  # evens out bodies of different lengths


def fetched_by(landings: DataFrame, as_of: dt.datetime | None) -> DataFrame:
    """Landings fetched at or before ``as_of`` (all when None).

    The filter is on a plain column, so it reaches the Parquet scan.
    """
    if as_of is None:
        return landings
    return landings.where(F.col("fetched_at") <= F.lit(as_of))


def spread(landings: DataFrame) -> DataFrame:
    """Deal landings over all cores of the cluster, for jobs that parse every body.

    Bodies compress about fifty-fold, so a few small files can hold minutes of
    parsing, and a scan gives each file to one task or two.
    """
    tasks = _TASKS_PER_CORE * landings.sparkSession.sparkContext.defaultParallelism
    return landings.repartition(tasks, "landing_id")


def judge_landings(landings: DataFrame) -> DataFrame:
    """Every landing row with its verdict and, if usable, the texts of its bars.

    Repeated landings are kept; callers remove them on narrower rows.
    Columns: the landing's own columns except body, then reason, usable,
    n_entries, meta_symbol, last_refreshed, rate_limited and series.

    Each step of the parse is produced by a one-element generator so that it is
    evaluated exactly once per body: the optimizer may not push later filters on the
    verdict beneath a generator's output, which would re-parse the body inside
    each predicate.
    """
    cut = landings.select(
        *_LANDING_KEYS, "body",
        F.inline(F.array(F.struct(plain_pieces(F.col("body")).alias("_pieces")))),
    )
    other_body = F.when(F.col("_pieces").isNull(), F.col("body"))
    parsed = cut.select("*", F.inline(F.array(F.struct(parse_body(other_body).alias("_parsed")))))
    verdict = judged(F.col("body"), F.col("http_status"), F.col("_pieces"), F.col("_parsed"))
    return parsed.select(
        *_LANDING_KEYS,
        verdict["reason"].alias("reason"),
        verdict["reason"].isNull().alias("usable"),
        verdict["n_entries"].alias("n_entries"),
        verdict["meta_symbol"].alias("meta_symbol"),
        verdict["last_refreshed"].alias("last_refreshed"),
        verdict["rate_limited"].alias("rate_limited"),
        verdict["series"].alias("series"),
    )


def parse_payloads(landings: DataFrame) -> DataFrame:
    """One row per distinct landing: usable, reason, size and metadata.

    Rows sharing a landing_id are copies, so their verdicts are equal and a
    ``distinct`` over the narrow columns removes them; unlike keeping the
    first row per landing_id, it stays on Spark's hash aggregation path.
    """
    return (
        judge_landings(landings)
        .select("landing_id", "symbol", "usable", "reason", "n_entries", "meta_symbol", "last_refreshed")
        .distinct()
    )


def quarantine_payloads(landings: DataFrame) -> DataFrame:
    """One row per distinct unusable landing, with the first reason that applies."""
    return (
        judge_landings(landings)
        .where(~F.col("usable"))
        .select("landing_id", "symbol", "fetched_at", "reason")
        .distinct()
    )


def landing_outcomes(landings: DataFrame) -> DataFrame:
    """Narrow per-landing facts for health reports, one row per landing_id."""
    return (
        judge_landings(landings)
        .select("landing_id", "symbol", "fetched_at", "landed_at", "http_status", "usable", "reason",
                "rate_limited")
        .distinct()
    )


def bar_rows(landings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """Typed bars of every usable landing, one row per landing row and valid date key.

    A landing that arrived twice yields its bars twice; consumers that pick
    the latest bar do not care, and ``payload_bars`` removes the copies.
    """
    usable = judge_landings(fetched_by(landings, as_of)).where(F.col("usable"))
    entries = usable.select(
        "landing_id", "symbol", "fetched_at", "output_size",
        F.explode("series").alias("_bar"),
    )
    return entries.select(
        "landing_id", "symbol", "fetched_at", "output_size",
        bar_date(F.col("_bar")).alias("date"), *bar_measures(F.col("_bar")),
    ).where(F.col("date").isNotNull())


def payload_bars(landings: DataFrame) -> DataFrame:
    """One typed bar per usable landing and series date (the vendor bars)."""
    return bar_rows(landings).select("landing_id", "symbol", "fetched_at", "date", *MEASURES).distinct()


def newest_first_rank() -> Column:
    """One DECIMAL(38,0) ordering (fetched_at, landing_id) lexicographically.

    fetched_at in microseconds times 10^19 plus landing_id: every landing_id
    fits in 19 digits, so the order is by fetched_at, then landing_id.  A
    single fixed-size number keeps ``max_by`` on Spark's hash aggregation
    path, where a struct ordering would force a sort-based aggregate.
    """
    micros = F.unix_micros("fetched_at").cast("decimal(38,0)")
    return (micros * F.lit(Decimal(10**19)).cast("decimal(38,0)") + F.col("landing_id")).cast("decimal(38,0)")


def _pick_latest(columns: list[str], rank: str = "_rank") -> list[Column]:
    return [F.max_by(c, rank).alias(c) for c in columns]


def latest_bars(bars: DataFrame) -> DataFrame:
    """Per (symbol, date), the bar of the newest landing (ties: greater landing_id)."""
    ranked = bars.withColumn("_rank", newest_first_rank())
    picked = ranked.groupBy("symbol", "date").agg(*_pick_latest(["landing_id", "fetched_at", *MEASURES]))
    return picked.withColumn("avg_price", mid_price())


def latest_vendor_bars(landings: DataFrame, as_of: dt.datetime | None = None) -> DataFrame:
    """The latest vendor bar per (symbol, date) among landings fetched by ``as_of``."""
    return latest_bars(bar_rows(landings, as_of)).select(
        "symbol", "date", "landing_id", "fetched_at", *MEASURES, "avg_price"
    )


def bars_on_grid(bars: DataFrame, grid: DataFrame) -> DataFrame:
    """Give every (symbol, date) of ``grid`` its latest bar, or NULL measures.

    Grid slots and bars meet in a single aggregation on (symbol, date) instead
    of a join: the bars are combined map-side first, so a hot symbol never
    lands whole in one task, and only one shuffle is needed.  No forward fill.
    Columns: symbol, date, open, high, low, close, volume, avg_price.
    """
    slots = grid.select(
        "symbol", "date", F.lit(True).alias("_slot"), F.lit(None).cast("decimal(38,0)").alias("_rank"),
        *[F.lit(None).cast("double").alias(m) for m in MEASURES],
    )
    offered = bars.select(
        "symbol", "date", F.lit(False).alias("_slot"), newest_first_rank().alias("_rank"), *MEASURES
    )
    return (
        slots.unionByName(offered)
        .groupBy("symbol", "date")
        .agg(F.max("_slot").alias("_slot"), *_pick_latest(MEASURES))
        .where(F.col("_slot"))
        .select("symbol", "date", *MEASURES)
        .withColumn("avg_price", mid_price())
    )


def bar_revisions(landings: DataFrame) -> DataFrame:
    """(symbol, date) keys whose bar changed between landings.

    Repeated landings change no set and no oldest or newest bar, so the bars go
    straight into one aggregation.
    """
    version = F.struct(*MEASURES)
    rank = newest_first_rank()
    stats = bar_rows(landings).groupBy("symbol", "date").agg(
        F.size(F.collect_set(version)).cast("bigint").alias("versions"),
        F.size(F.collect_set("landing_id")).cast("bigint").alias("landings"),
        F.min_by("close", rank).alias("first_close"),
        F.max_by("close", rank).alias("last_close"),
        F.min("fetched_at").alias("first_fetched_at"),
        F.max("fetched_at").alias("last_fetched_at"),
    )
    return stats.where(F.col("versions") >= 2)


def symbol_mismatch(landings: DataFrame) -> DataFrame:
    """Landings whose body names another symbol than the one requested."""
    return (
        parse_payloads(landings)
        .where(F.col("meta_symbol").isNotNull() & (F.col("meta_symbol") != F.col("symbol")))
        .select(
            "landing_id", "symbol", "meta_symbol",
            (normalized_symbol(F.col("symbol")) == normalized_symbol(F.col("meta_symbol"))).alias("same_after_cleanup"),
        )
    )


def landing_series_span(landings: DataFrame) -> DataFrame:
    """What each usable landing covers: bar count, oldest/newest date, fetch-day bar.

    The dates are taken from the series within the row; only one narrow
    row a landing is shuffled, to drop repeated landings.
    """
    days = F.array_compact(F.transform("series", bar_date))
    dated = judge_landings(landings).where(F.col("usable")).select(
        "landing_id", "symbol", "output_size", "fetched_at", F.inline(F.array(F.struct(days.alias("days")))))
    return dated.where(F.size("days") > 0).select(
        "landing_id", "symbol", "output_size",
        F.size("days").cast("bigint").alias("bars"),
        F.array_min("days").alias("first_date"),
        F.array_max("days").alias("last_date"),
        F.array_contains("days", F.to_date("fetched_at")).alias("fetch_day_bar"),
    ).distinct()
