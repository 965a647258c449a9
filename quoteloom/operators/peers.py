"""Symbols whose daily returns move most alike.

Every pair of symbols has to be compared, but no pair is ever a row.  Symbols
are dealt into blocks; a task takes two blocks, correlates all their pairs as
products of matrices, and passes on only each symbol's best peers.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.operators.returns import daily_returns

PEERS = 10
COMMON_DAYS = 60
BLOCK_SYMBOLS = 256
_RESULT = "symbol string, peer string, correlation double, common_days long"


def _matrix(rows: list[dict], days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Returns by symbol and day, 0 where there is none, and where there is one."""
    values, present = np.zeros((len(rows), len(days))), np.zeros((len(rows), len(days)))
    for i, row in enumerate(rows):
        at = np.searchsorted(days, row["days"])
        values[i, at], present[i, at] = row["changes"], 1
    return values, present


def correlations(x: np.ndarray, in_x: np.ndarray, y: np.ndarray, in_y: np.ndarray, common_days: int) -> tuple[np.ndarray, np.ndarray]:
    """Pearson coefficients of all rows of ``x`` with all of ``y`` over the days both have, NaN where not comparable; and those days' number."""
    days = in_x @ in_y.T
    sum_x, sum_y = x @ in_y.T, in_x @ y.T
    squares_x, squares_y = (x * x) @ in_y.T, in_x @ (y * y).T
    with np.errstate(invalid="ignore", divide="ignore"):
        spread_x, spread_y = squares_x - sum_x ** 2 / days, squares_y - sum_y ** 2 / days
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    found[days < common_days] = np.nan
    # Where the returns hardly vary, rounding would show: those pairs are taken one by one.
    flat = (days >= common_days) & ((spread_x <= 1e-4 * squares_x) | (spread_y <= 1e-4 * squares_y))
    for i, j in zip(*np.nonzero(flat)):
        both = (in_x[i] * in_y[j]) > 0
        a, b = x[i, both], y[j, both]
        constant = a.min() == a.max() or b.min() == b.max()
        a, b = a - a.mean(), b - b.mean()
        found[i, j] = np.nan if constant else a @ b / np.sqrt((a @ a) * (b @ b))
    return found, days


def correlated_peers(latest: DataFrame, peers: int = PEERS, common_days: int = COMMON_DAYS, block_symbols: int = BLOCK_SYMBOLS) -> DataFrame:
    """For each symbol the ``peers`` others whose returns correlate most with its own.

    Two symbols are comparable if both have returns on ``common_days`` dates at
    least and neither's are all equal there.  Equal correlations go by name.
    """
    returns = daily_returns(latest).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct(F.unix_date("date").alias("day"), "change"))).alias("r"))
    series = returns.select("symbol", F.col("r.day").alias("days"), F.col("r.change").alias("changes")).where(F.size("days") >= common_days)
    blocks = latest.select(F.count_distinct("symbol")).first()[0] // block_symbols + 1
    # Each pair of blocks is one group; a block is in as many groups as there are blocks.
    block = F.pmod(F.xxhash64("symbol"), F.lit(blocks)).cast("int")
    others = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1).cast("int"))).alias("other")
    dealt = series.withColumn("block", block).select("*", others).select(
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"), "block", "symbol", "days", "changes")

    def best_peers(group: pa.Table) -> pa.Table:
        rows = sorted(group.to_pylist(), key=lambda row: row["symbol"])
        days = np.unique(np.concatenate([row["days"] for row in rows]))
        left = [row for row in rows if row["block"] == row["low"]]
        right = [row for row in rows if row["block"] == row["high"]]
        out = []
        for own, other in [(left, right)] if rows[0]["low"] == rows[0]["high"] else [(left, right), (right, left)]:
            found, common = correlations(*_matrix(own, days), *_matrix(other, days), common_days)
            names = [row["symbol"] for row in other]
            for i, row in enumerate(own):
                order = np.argsort(-found[i], kind="stable")[:peers + 1]  # NaN comes last; the symbol itself may be among them
                best = [j for j in order if not np.isnan(found[i, j]) and names[j] != row["symbol"]][:peers]
                out += [(row["symbol"], names[j], float(found[i, j]), int(common[i, j])) for j in best]
        columns = list(zip(*out)) or [()] * 4
        return pa.table({"symbol": pa.array(columns[0], pa.string()), "peer": pa.array(columns[1], pa.string()),
                         "correlation": pa.array(columns[2], pa.float64()), "common_days": pa.array(columns[3], pa.int64())})

    best = Window.partitionBy("symbol").orderBy(F.desc("correlation"), "peer")
    return (dealt.groupBy("low", "high").applyInArrow(best_peers, _RESULT)
            .withColumn("place", F.row_number().over(best)).where(F.col("place") <= peers).drop("place"))
