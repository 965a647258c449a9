"""Contiguous shards of nearly equal size in bytes.

Documents are put in order of their ids by range partitions.  Each partition
gives only its totals; their running sums place every document on one global
line of bytes, which is cut at equal distances.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quoteloom.llm.rows import rank_of, written

OVERHEAD_BYTES = 16


def shard_by_size(documents: DataFrame, shards: int = 40, overhead: int = OVERHEAD_BYTES) -> DataFrame:
    """One row per document: doc_id, size, text_crc32, shard and slot (its place in the shard).

    A document's size is the bytes of its text (null: none) plus ``overhead``.
    Documents without an id come last; rows that share an id are placed each.
    With fewer documents than shards some shards stay empty.
    """
    sized = documents.select(
        rank_of(F.col("doc_id")).alias("rank"), "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + overhead).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"))
    # Written once, so that every later step sees the same partitions.
    order = ["rank", "size", "text_crc32"]
    placed = written(sized.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "shard_by_size")

    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("bytes").over(before), F.lit(0)).alias("bytes_before"),
                            F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("rows_before"),
                            F.sum("bytes").over(Window.partitionBy()).alias("total_bytes"))
    within = Window.partitionBy("part").orderBy(*order)
    line = (placed.join(F.broadcast(offsets), "part")  # a row a partition
            .withColumn("start", F.col("bytes_before") + F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
            .withColumn("place", F.col("rows_before") + F.row_number().over(within) - 1)
            # A document belongs where its middle lies.
            .withColumn("shard", F.least(F.lit(shards - 1), F.expr(f"(2 * start + size) * {shards} div (2 * total_bytes)")).cast("int")))
    firsts = line.groupBy("shard").agg(F.min("place").alias("first_place"))
    return (line.join(F.broadcast(firsts), "shard")  # a row a shard
            .select("doc_id", "size", "text_crc32", "shard", (F.col("place") - F.col("first_place")).alias("slot")))
