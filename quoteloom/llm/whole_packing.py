"""Packing of whole documents into as few padded sequences as possible.

Unlike a packing that cuts documents freely, this one keeps every document
that fits into a sequence in one piece.  Documents are dealt at random into
groups of some thousands, each packed by linear grouping
(``linear_grouping.py``); a group wastes at most about one sequence more than
the whole table packed at once would.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.linear_grouping import pack
from quoteloom.llm.word_end_encoder import encode_texts

SEQUENCE_TOKENS = 4096
GROUP_DOCUMENTS = 16384
END_ID = 1
_BATCH_CHARS = 16 << 20

_PIECE = [("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64())]
_CUT = pa.schema([*_PIECE, ("bucket", pa.int64())])
_PLACED = pa.schema([*_PIECE, ("sequence_id", pa.int64()), ("offset", pa.int64())])


def _ddl(schema: pa.Schema) -> str:
    return ", ".join(f"{field.name} {'int' if field.type == pa.int32() else 'long'}" for field in schema)


def _text_runs(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str], list]]:
    """Rows of (doc_id, text, bucket) in runs of about _BATCH_CHARS characters, one row at least."""
    ids, texts, buckets = (column.to_pylist() for column in batch.columns)
    first, size = 0, 0
    for i, text in enumerate(texts):
        texts[i] = text or ""
        size += len(texts[i])
        if size >= _BATCH_CHARS or i == len(texts) - 1:
            yield ids[first:i + 1], texts[first:i + 1], buckets[first:i + 1]
            first, size = i + 1, 0


def pack_whole(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS, group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece of a document, with its sequence and place there.

    ``tokenizer`` is a lower-case vocabulary with word ends (a ``.json`` file).
    Columns: doc_id, piece, start (its document's tokens before it), length,
    ids_crc32, sequence_id, offset.  Every document ends with END_ID; only one
    longer than ``capacity`` is cut, into full sequences and a rest.  Null texts
    count as empty and still have an end mark, repeated rows are packed each, an
    empty table gives no rows, and further columns are not read.
    """
    groups = documents.count() // group_documents + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_ids, texts, buckets in _text_runs(batch):
                found, offsets = encode_texts(texts, tokenizer)
                rows = []
                for i, (doc_id, bucket) in enumerate(zip(doc_ids, buckets)):
                    ids = np.append(found[offsets[i]:offsets[i + 1]], END_ID).astype("<u4")
                    for number, start in enumerate(range(0, len(ids), capacity)):
                        part = ids[start:start + capacity]
                        rows.append((doc_id, number, start, len(part), zlib.crc32(part.tobytes()), bucket))
                yield pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), _CUT)], schema=_CUT)

    def place(group: pa.Table) -> pa.Table:
        # A fixed order, so that a repeated task gives the same sequences.
        group = group.sort_by([(name, "ascending") for name in ("doc_id", "piece", "length", "ids_crc32")])
        sizes = group["length"].to_numpy()
        bins = pack(sizes, capacity)
        order = np.argsort(bins, kind="stable")
        before = np.cumsum(sizes[order]) - sizes[order]
        opens = np.diff(bins[order], prepend=-1) > 0
        offset = np.empty_like(sizes)
        offset[order] = before - np.maximum.accumulate(np.where(opens, before, 0))
        sequence = (group["bucket"].to_numpy() << 32) + bins
        columns = [*(group[name] for name, _ in _PIECE), pa.array(sequence), pa.array(offset)]
        return pa.Table.from_arrays(columns, schema=_PLACED)

    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("bucket")
    pieces = documents.select(F.col("doc_id").cast("long"), "text", bucket).mapInArrow(cut, _ddl(_CUT))
    return pieces.groupBy("bucket").applyInArrow(place, _ddl(_PLACED))
