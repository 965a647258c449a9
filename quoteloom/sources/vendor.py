"""Fetching daily series from the vendor, inside Spark tasks.

The request plan (one row per tracked symbol, see
``operators.universe.request_plan``) is spread over ``callers`` tasks; each
task calls the transport for its requests one after another, pausing between
calls, so at most ``callers`` requests are in flight and the vendor's rate
limit holds however large the universe is.  Every response is returned as a
landing row (fetch and landing instants, status, raw body) to be written to
the landing area once; nothing is parsed here.

The transport is any picklable callable ``url -> (http_status, body)``.  It
adds the access key itself, so the key never enters a row, a plan or a log.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.config import VENDOR_OUTPUT_SIZE

Transport = Callable[[str], tuple[int, str | None]]

_FETCHED_SCHEMA = (
    "symbol string, fetched_at timestamp, landed_at timestamp, http_status int, output_size string, body string"
)


def fetch_quote_payloads(
    plan: DataFrame,
    transport: Transport,
    callers: int = 1,
    pause_seconds: float = 20.0,
    output_size: str = VENDOR_OUTPUT_SIZE,
) -> DataFrame:
    """Call the vendor once per request of ``plan`` (symbol, url) and return landing rows.

    ``landing_id`` is a 64-bit hash of the symbol and fetch instant.  A task
    that is retried calls again, which is what a retry after a lost
    response should do; the landing table drops repeated landing_ids.
    """

    def call(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        first = True
        for batch in batches:
            rows = []
            for symbol, url in zip(batch["symbol"], batch["url"]):
                if not first and pause_seconds > 0:
                    time.sleep(pause_seconds)
                first = False
                fetched = pd.Timestamp.now(tz="UTC")
                try:
                    status, body = transport(url)
                except OSError:
                    status, body = 599, None
                rows.append((symbol, fetched, pd.Timestamp.now(tz="UTC"), int(status), output_size, body))
            yield pd.DataFrame(
                rows, columns=["symbol", "fetched_at", "landed_at", "http_status", "output_size", "body"]
            )

    fetched = plan.select("symbol", "url").repartition(callers).mapInPandas(call, _FETCHED_SCHEMA)
    return fetched.select(
        F.xxhash64("symbol", "fetched_at").alias("landing_id"),
        "symbol", "fetched_at", "landed_at", "http_status", "output_size", "body",
    )
