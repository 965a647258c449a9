"""Readers for the project's input tables, always with an explicit schema.

Each table is one Parquet dataset named ``<name>.parquet`` inside a tables
folder.  Explicit schemas keep types fixed and let filters and column pruning
reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from quoteloom.schemas import LANDING_SCHEMA, REQUEST_SCHEMA, SERVED_SCHEMA, TICKER_SCHEMA
from quoteloom.session import child, pin_utc

PARSE_TASKS = "quoteloom.parseTasks"


def table_path(tables_dir: str, name: str) -> str:
    return child(tables_dir, f"{name}.parquet")


def read_landings(spark: SparkSession, tables_dir: str, parse_tasks: int | None = None) -> DataFrame:
    """Landed vendor responses (``quote_payloads``).

    Bodies compress about fifty-fold, so a split of the file can hold much
    parsing work.  ``parse_tasks``, or else the session setting
    ``quoteloom.parseTasks``, deals the rows over that many tasks; without
    either the table is read as it is split on disk.
    """
    pin_utc(spark)
    landings = spark.read.schema(LANDING_SCHEMA).parquet(table_path(tables_dir, "quote_payloads"))
    tasks = parse_tasks or int(spark.conf.get(PARSE_TASKS, "0"))
    return landings.repartition(tasks) if tasks else landings


def read_if_written(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame | None:
    """A Parquet folder that an earlier run may have written, or None if it holds no table yet."""
    try:
        return (spark.read.schema(schema) if schema else spark.read).parquet(path)
    except AnalysisException as error:
        if error.getCondition() in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            return None
        raise


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder with a fixed schema; no rows if nothing was written."""
    found = read_if_written(spark, path, schema)
    return spark.createDataFrame([], schema) if found is None else found


def read_tickers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tracked symbol universe (``tickers``)."""
    pin_utc(spark)
    return spark.read.schema(TICKER_SCHEMA).parquet(table_path(tables_dir, "tickers"))


def read_served(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The serving table as earlier loads left it (``served_bars``)."""
    pin_utc(spark)
    return spark.read.schema(SERVED_SCHEMA).parquet(table_path(tables_dir, "served_bars"))


def read_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Refresh triggers (``refresh_requests``)."""
    pin_utc(spark)
    return spark.read.schema(REQUEST_SCHEMA).parquet(table_path(tables_dir, "refresh_requests"))


def read_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Raw responses landed as one JSON file per call, named ``<symbol>.json``.

    Each file is one row (``wholetext``), so a body is never split across
    rows; the symbol comes from the file name.  Returns (symbol, body).
    """
    files = spark.read.text(folder, wholetext=True, pathGlobFilter="*.json")
    name = F.element_at(F.split(F.input_file_name(), "/"), -1)
    return files.select(F.regexp_extract(name, r"^(.*)\.json$", 1).alias("symbol"), F.col("value").alias("body"))
