"""Jobs stopped at a write and started again give the result of an uninterrupted run."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quoteloom import session
from quoteloom.plans.bar_store import _BARS, BarStore, vendor_bar_history
from quoteloom.operators.landings import latest_vendor_bars, quarantine_payloads
from quoteloom.session import child, new_run_dir
from quoteloom.sources.tables import read_landings, read_requests, read_served, read_tickers

FIRST, LAST = dt.date(2024, 11, 1), dt.date(2024, 11, 3)


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.001")
    return read_landings(spark, folder), read_tickers(spark, folder), read_served(spark, folder), read_requests(spark, folder)


def same(left, right):
    return left.exceptAll(right).count() == 0 and right.exceptAll(left).count() == 0


def stop_after(monkeypatch, owner, name, calls=1, before=False):
    """Make a function raise at its n-th call, before or after it has done its work."""
    real, seen = getattr(owner, name), []

    def stopping(*args, **kwargs):
        seen.append(name)
        if before and len(seen) == calls:
            raise Stopped
        result = real(*args, **kwargs)
        if len(seen) == calls:
            raise Stopped
        return result

    monkeypatch.setattr(owner, name, stopping)


def test_bar_history_gives_every_past_state(spark, tables):
    landings = tables[0]
    store = BarStore(spark, child(new_run_dir(spark, "store"), "store"))
    history = vendor_bar_history(store, landings)
    columns = ["symbol", "date", "open", "high", "low", "close", "volume"]
    for at in (dt.datetime(2024, 3, 1, 15), dt.datetime(2024, 11, 20, 16), dt.datetime(2025, 6, 1)):
        at = at.replace(tzinfo=dt.timezone.utc)
        held = history.where((F.col("valid_from") <= F.lit(at)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(at))))
        assert same(held.select(*columns), latest_vendor_bars(landings, at).select(*columns))
    before = store.bars().count()
    store.ingest(landings)
    assert store.bars().count() == before
    assert same(store.rejects(), quarantine_payloads(landings))


def test_bar_history_orders_only_bars_with_several_versions(spark):
    """Closes made up for the test, fetched an hour apart: one that never changes, one that is revised back, one unknown at first."""
    store = BarStore(spark, child(new_run_dir(spark, "store"), "store"))
    closes = {"STEADY": [1.0, 1.0, 1.0, 1.0], "BACK": [1.0, 2.0, 2.0, 1.0], "LATER": [None, None, 3.0, 3.0], "NEVER": [None] * 4}
    hours = [dt.datetime(2024, 3, 1, hour, tzinfo=dt.timezone.utc) for hour in range(4)]
    rows = [(4 * k + i, symbol, hours[i], dt.date(2024, 2, 29), 5.0, 5.0, 5.0, close, 9.0, dt.date(2024, 2, 1))
            for k, (symbol, values) in enumerate(closes.items()) for i, close in enumerate(values)]
    spark.createDataFrame(rows, _BARS).write.partitionBy("month").parquet(child(store.path, "bars"))
    assert {row[0] for row in store.revised_bars().select("symbol").distinct().collect()} == {"BACK", "LATER"}
    found = store.history().select("symbol", F.hour("valid_from"), F.hour("valid_to"), "close").collect()
    assert sorted(map(tuple, found), key=lambda row: row[:2]) == [
        ("BACK", 0, 1, 1.0), ("BACK", 1, 3, 2.0), ("BACK", 3, None, 1.0), ("LATER", 0, 2, None), ("LATER", 2, None, 3.0),
        ("NEVER", 0, None, None), ("STEADY", 0, None, 1.0)]


def test_stored_bars_are_read_by_month(spark, tables):
    store = BarStore(spark, child(new_run_dir(spark, "store"), "store"))
    store.ingest(tables[0])
    plan = store.facts(dt.date(2024, 10, 31))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2024-11-01" in plan


def test_a_landing_seen_late_is_not_lost(spark, tables):
    landings = tables[0]
    store = BarStore(spark, child(new_run_dir(spark, "store"), "store"))
    newest = landings.agg(F.max("landed_at")).first()[0]
    slow = (F.col("landed_at") > F.lit(newest - dt.timedelta(hours=20))) & (F.col("landing_id") % 2 == 0)
    store.ingest(landings.where(~slow))
    store.ingest(landings)
    assert store.landings().count() == landings.select("landing_id").distinct().count() > landings.where(~slow).select("landing_id").distinct().count()


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_dir(Session())
