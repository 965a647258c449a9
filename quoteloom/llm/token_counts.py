"""Token counts of whole texts, by batch encoding that returns lengths only."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.tokenizers import batch_counter

BATCH_CHARS = 1 << 20
PIECE_CHARS = 1 << 16

# In byte-level BPE a space between two visible characters always opens a new token.
_SAFE = re.compile(r"(?<=\S) (?=\S)")


def safe_pieces(text: str, size: int = PIECE_CHARS) -> list[str]:
    """Cut a long text where no token can span the cut; pieces have at least ``size`` characters."""
    pieces, start = [], 0
    while len(text) - start > size:
        cut = _SAFE.search(text, start + size)
        if not cut:
            break
        pieces.append(text[start:cut.start()])
        start = cut.start()
    return [*pieces, text[start:]]


def _batches(texts: list[str], split: bool) -> Iterator[list[tuple[int, str]]]:
    batch, size = [], 0
    for i, text in enumerate(texts):
        for piece in safe_pieces(text) if split else [text]:
            batch.append((i, piece))
            size += len(piece)
            if size >= BATCH_CHARS:
                yield batch
                batch, size = [], 0
    if batch:
        yield batch


def token_count(text: Column, tokenizer: str) -> Column:
    """Number of tokens of a text column; null counts as empty.

    ``tokenizer`` is a ``.json`` or ``.model`` file that every executor can open.
    """
    @F.arrow_udf("long")
    def count(texts: pa.Array) -> pa.Array:
        encode, split = batch_counter(tokenizer)
        values = [value or "" for value in texts.to_pylist()]
        totals = [0] * len(values)
        for batch in _batches(values, split):
            for (i, _), n in zip(batch, encode([piece for _, piece in batch])):
                totals[i] += n
        return pa.array(totals, pa.int64())

    return count(text)


def count_tokens(documents: DataFrame, tokenizer: str, limit: int = 512) -> DataFrame:
    """One row per document: doc_id, n_bytes, n_tokens and whether it has more than ``limit`` tokens.

    Null texts count as empty, repeated rows are counted each, an empty table
    gives no rows, and further columns are not read.
    """
    counted = documents.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_count(F.col("text"), tokenizer).alias("n_tokens"))
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
