"""Removal of lines that many documents share, such as licences, menus and footers.

Lines are compared without surrounding white space and in lower case (ASCII
only).  Every document sends its distinct long lines as digests; lines found in
enough documents are dropped from all but the last document that holds them,
and the lines that stay are put together again in their order.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import rank_of, whole_rows, with_text

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """Digest of a line's normal form, or None if it is shorter than ``min_chars``."""
    line = line.strip().lower()
    if len(line) < min_chars or not line.isascii() and len(line.decode()) < min_chars:
        return None
    return blake2b(line, digest_size=16).digest()


def shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Per document that loses lines: ``rank`` (its id) and ``keys``, the digests of these lines."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ranks, digests = [], []
            for rank, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
                found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")} - {None}
                ranks.extend([rank] * len(found))
                digests.extend(found)
            yield pa.RecordBatch.from_arrays([pa.array(ranks, pa.int64()), pa.array(digests, pa.binary())], ["rank", "key"])

    held = documents.select(rank_of(F.col("doc_id")).alias("rank"), "text").mapInArrow(keys, "rank long, key binary").distinct()
    frequent = (held.groupBy("key").agg(F.count("*").alias("documents"), F.max("rank").alias("last"))
                .where(F.col("documents") >= min_documents).select("key", "last"))
    return (held.join(frequent, "key").where(F.col("rank") < F.col("last"))
            .groupBy("rank").agg(F.collect_list("key").alias("keys")))


def drop_shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """Documents as ``row`` with ``n_lines``, ``n_dropped`` and ``kept``, the text that stays.

    A null text counts as one empty line and stays null.  Rows that share an id
    count as one document, a document without an id as one after all others.
    An empty table gives no rows.
    """
    @F.arrow_udf("n_lines long, n_dropped long, kept string")
    def rebuild(texts: pa.Array, keys: pa.Array) -> pa.Array:
        totals, dropped, kept = [], [], []
        for text, gone in zip(texts.cast(pa.binary()).to_pylist(), keys.to_pylist()):
            lines = (text or b"").split(b"\n")
            gone = set(gone or ())
            stay = [line for line in lines if line_key(line, min_chars) not in gone] if gone else lines
            totals.append(len(lines))
            dropped.append(len(lines) - len(stay))
            kept.append(b"\n".join(stay) if gone else text)
        return pa.StructArray.from_arrays(
            [pa.array(totals, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_lines", "n_dropped", "kept"])

    rows = whole_rows(documents).join(shared_lines(documents, min_documents, min_chars), "rank", "left")
    return rows.select("row", rebuild("text", "keys").alias("lines")).select("row", "lines.*")


def without_shared_lines(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, min_chars: int = MIN_CHARS) -> DataFrame:
    """The documents with their shared lines dropped; all rows and columns stay."""
    return drop_shared_lines(documents, min_documents, min_chars).select(
        with_text("row", F.col("kept"), documents.columns))
