"""Ready-made jobs over a folder of tables with ``documents`` and ``benchmark``, each taking (spark, tables_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quoteloom.llm import (decontamination, fill_in_middle, language_model, line_dedup, near_duplicates, packing,
                           repeated_passages, repetition, secret_scan, sharding, token_counts, whole_packing)
from quoteloom.llm.tokenizers import tokenizer_path

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/benchmark.parquet")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document an earlier one already holds in runs of 50, and a digest of the rest."""
    cut = repeated_passages.drop_repeated_passages(documents(spark, tables_dir))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))


def training_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents with their places in sequences of 1024 tokens."""
    return packing.pack_documents(documents(spark, tables_dir), tokenizer_path(TOKENIZER))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return near_duplicates.find_near_duplicates(documents(spark, tables_dir))


def text_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log10 probabilities of all texts by a model learned from most of them."""
    return language_model.score_texts(documents(spark, tables_dir))


def secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places in each text that look like credentials."""
    return secret_scan.find_secrets(documents(spark, tables_dir))


def shared_lines_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many lines of each document go because many others share them, and a digest of the rest."""
    dropped = line_dedup.drop_shared_lines(documents(spark, tables_dir))
    kept = F.coalesce(F.col("kept"), F.lit("")).cast("binary")
    return dropped.select("row.doc_id", "n_lines", "n_dropped", F.sha2(kept, 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items that documents hold, with where and how alike."""
    return decontamination.benchmark_matches(documents(spark, tables_dir), benchmark(spark, tables_dir))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document's place in one of 40 contiguous shards of nearly equal bytes."""
    return sharding.shard_by_size(documents(spark, tables_dir)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def quality_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document repeats itself, and whether it passes the quality rules."""
    return repetition.judge_quality(documents(spark, tables_dir))


def token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it has more than 512 tokens."""
    return token_counts.count_tokens(documents(spark, tables_dir), tokenizer_path(TOKENIZER))


def fill_in_middle_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of each document with its middle moved to the end, and of the text restored from that."""
    moved = fill_in_middle.middle_last(documents(spark, tables_dir))
    sha = lambda text: F.sha2(text.cast("binary"), 256)
    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", sha(F.col("output")).alias("output_sha256"),
                        sha(fill_in_middle.restored(F.col("output"), F.col("form"))).alias("restored_sha256"))


def whole_document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The pieces of all documents, whole where they fit, with their places in sequences of 4096 tokens."""
    return whole_packing.pack_whole(documents(spark, tables_dir), tokenizer_path(WORD_TOKENIZER))
