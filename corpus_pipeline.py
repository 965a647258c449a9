"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, as a Parquet table,
and returns them without what it rejects; the last returns the sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quoteloom.llm.decontamination import without_benchmark_items
from quoteloom.llm.line_dedup import without_shared_lines
from quoteloom.llm.near_duplicates import without_near_duplicates
from quoteloom.llm.packing import pack_documents
from quoteloom.llm.queries import TOKENIZER, benchmark, documents
from quoteloom.llm.repetition import good_documents
from quoteloom.llm.rows import written
from quoteloom.llm.tokenizers import tokenizer_path


def quality_rules(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that are long enough and do not repeat themselves."""
    return good_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop lines that many documents share; every document stays."""
    return without_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each class of near-duplicates."""
    return without_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep documents that hold no benchmark item."""
    return without_benchmark_items(docs, benchmark(spark, tables_dir))


def packing(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pack what is left into sequences of 1024 tokens."""
    return pack_documents(docs, tokenizer_path(TOKENIZER))


STAGES = [
    ("quality rules", quality_rules),
    ("line dedup", line_dedup),
    ("near dedup", near_dedup),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table, each written to the shared folder and read again by the next."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, tables_dir), f"corpus_pipeline/{name.replace(' ', '_')}")
    return docs
