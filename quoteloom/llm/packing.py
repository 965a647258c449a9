"""Packing of documents into training sequences of a fixed length.

Each document becomes its token ids and an end mark.  Whole sequences are cut
from its front; what is left is packed first-fit decreasing, separately in
random groups of documents, so that a group is small whatever the corpus.  The
emptiest sequences of a group are then cut up to fill the gaps of the others,
and what remains ends in sequences of a power of two, so nothing is padded.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.tokenizers import byte_encoder

SEQUENCE_TOKENS = 1024
GROUP_DOCUMENTS = 2048
END_ID = 0

Piece = tuple[int, int, int]  # item, start within the item, length

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, bucket long, ids binary"
_PACKED = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


class Bins:
    """Open bins in a tournament tree: each node holds the larger room of its two children."""

    def __init__(self, count: int, capacity: int):
        self.width = 1 << max(0, count - 1).bit_length()
        self.room = [capacity] * (2 * self.width)

    def first_fit(self, size: int) -> int:
        """Put an item into the first bin with room for it and return that bin."""
        room, node = self.room, 1
        while node < self.width:
            node *= 2
            node += room[node] < size
        found = node - self.width
        room[node] -= size
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
        return found


def pack(sizes: list[int], capacity: int) -> list[list[Piece]]:
    """Pack items of 1 to ``capacity`` tokens; every bin is full or has a power of two of tokens."""
    bins: list[list[Piece]] = []
    open_bins = Bins(len(sizes), capacity)
    for item in sorted(range(len(sizes)), key=lambda i: -sizes[i]):
        found = open_bins.first_fit(sizes[item])
        if found == len(bins):
            bins.append([])
        bins[found].append((item, 0, sizes[item]))

    full, partial = [], []
    for pieces in bins:
        fill = sum(length for _, _, length in pieces)
        (partial if fill < capacity else full).append((fill, pieces))
    partial.sort(key=lambda x: -x[0])
    spare: list[Piece] = []

    def take(size: int) -> list[Piece]:
        taken = []
        while size:
            item, start, length = spare.pop()
            taken.append((item, start, min(length, size)))
            if length > size:
                spare.append((item, start + size, length - size))
            size -= taken[-1][2]
        return taken

    rest, first = 0, 0
    while first < len(partial) or rest:
        if first == len(partial):
            size = 1 << (rest.bit_length() - 1)
            full.append((size, take(size)))
            rest -= size
            continue
        fill, pieces = partial[first]
        while rest < capacity - fill and len(partial) > first + 1:
            more, emptied = partial.pop()
            spare.extend(emptied)
            rest += more
        if rest < capacity - fill:  # the last one: what is spare joins it
            spare.extend(pieces)
            rest += fill
        else:
            full.append((capacity, pieces + take(capacity - fill)))
            rest -= capacity - fill
        first += 1
    return [pieces for _, pieces in full]


def _crc(ids: np.ndarray) -> int:
    return zlib.crc32(ids.astype("<u4").tobytes())


def pack_documents(documents: DataFrame, tokenizer: str, capacity: int = SEQUENCE_TOKENS,
                   group_documents: int = GROUP_DOCUMENTS) -> DataFrame:
    """One row per piece of a document, with its sequence and place there.

    ``tokenizer`` is a byte-level BPE ``.json`` file.  Columns: doc_id, start
    (its document's tokens before it), length, ids_crc32, doc_tokens,
    sequence_id, offset.  Null texts count as empty and still have an end
    mark; repeated rows are packed each; an empty table gives no rows.
    """
    groups = documents.count() // group_documents + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_encoder(tokenizer)
        for batch in batches:
            rows: list[tuple] = []
            held = 0
            for doc_id, text, bucket in zip(*(column.to_pylist() for column in batch.columns)):
                ids = np.append(encode(text or ""), np.uint32(END_ID)).astype("<u4")
                for start in range(0, len(ids), capacity):
                    piece = ids[start:start + capacity]
                    whole = len(piece) == capacity
                    rows.append((doc_id, start, len(piece), _crc(piece), len(ids), bucket, None if whole else piece.tobytes()))
                    held += 0 if whole else piece.nbytes
                if held > 8 << 20:
                    yield _batch(rows, _PIECES)
                    rows, held = [], 0
            yield _batch(rows, _PIECES)

    def fill(group: pa.Table) -> pa.Table:
        rows = [row for row in zip(*(column.to_pylist() for column in group.columns))]
        rows.sort(key=lambda row: (row[0] is None, row[0] or 0, row[1], row[3]))
        packed = [[(row, 0, row[2])] for row in rows if row[6] is None]
        loose = [row for row in rows if row[6] is not None]
        packed += [[(loose[item], start, length) for item, start, length in pieces]
                   for pieces in pack([row[2] for row in loose], capacity)]
        out = []
        for number, pieces in enumerate(packed):
            offset = 0
            for (doc_id, before, whole, crc, doc_tokens, bucket, ids), start, length in pieces:
                if length < whole:
                    crc = _crc(np.frombuffer(ids, "<u4")[start:start + length])
                out.append((doc_id, before + start, length, crc, doc_tokens, (bucket << 32) + number, offset))
                offset += length
        return pa.Table.from_batches([_batch(out, _PACKED)])

    bucket = F.pmod(F.xxhash64("doc_id", "text"), F.lit(groups)).alias("bucket")
    pieces = documents.select(F.col("doc_id").cast("long"), "text", bucket).mapInArrow(cut, _PIECES)
    return pieces.groupBy("bucket").applyInArrow(fill, _PACKED)


def _batch(rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.RecordBatch.from_arrays(
        [pa.array(column, pa.binary() if kind == "binary" else pa.int64()) for column, (_, kind) in zip(columns, fields)],
        [name for name, _ in fields])
