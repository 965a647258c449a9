"""Removal of long passages that an earlier document already holds.

Every document is cut into fixed blocks of half the shortest passage, so each
passage of that length holds a whole block of its document.  The blocks are
looked up among all rolling windows of the other documents.  Around the blocks
found, every window of the full length is compared across documents; adjoining
matches add up to the maximal repeats, and these words go from all documents
but the first.

Blocks and rolling windows travel as sorted binary runs, one per hash bucket,
which takes a few bytes a word.  Where the corpus is so large that a bucket would
outgrow a task, runs are split once more on their way, so buckets grow in number
and not in size.  Copies of a whole text are settled beforehand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quoteloom.llm.rows import NO_ID, rank_of, text_digest
from quoteloom.llm.words import hash_texts, hash_words, slices, window_hashes, window_starts

PASSAGE_WORDS = 50
BUCKET_BITS = 12
BUCKET_BYTES = 1 << 26  # of text, whose windows one task looks up

_RUNS = "bucket int, once binary, often binary, blocks binary, ranks binary, places binary"
_BLOCKS = "rank long, block long"
_WINDOWS = "window long, rank long, settled boolean"


def _with_ranks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], pa.RecordBatch]]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text")):
            part = batch.slice(at, len(texts))
            yield part.column("rank").to_numpy(), texts, part
            at += len(texts)


def _bucket_runs(block: int, kind: type):
    """Per bucket of hashes: the rolling windows seen in one text, those seen in several, and the blocks with their places.

    Hashes are kept as integers of ``kind``.
    """
    shift, buckets = np.uint64(64 - BUCKET_BITS), np.arange(1 << BUCKET_BITS)

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, texts, _ in _with_ranks(batches):
            hashes, offsets = hash_texts(texts)
            starts = np.flatnonzero(window_starts(offsets, block))
            if not len(starts):
                continue
            windows = window_hashes(hashes, block)[starts]
            text_of = np.searchsorted(offsets, starts, "right") - 1
            place = starts - offsets[text_of]
            fixed = np.flatnonzero(place % block == 0)
            fixed = fixed[np.argsort(windows[fixed])]

            order = np.argsort(windows, kind="stable")
            ordered, owners = windows[order], text_of[order]
            first = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
            last = np.append(first[1:], len(ordered)) - 1
            several = owners[first] != owners[last]
            columns = []
            for values, others in ((ordered[first[~several]], ()), (ordered[first[several]], ()),
                                   (windows[fixed], (ranks[text_of[fixed]], place[fixed] // block))):
                cuts = np.append(np.searchsorted(values >> shift, buckets), len(values))
                for column in (values.astype(kind), *others):
                    columns.append(pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array(buckets, pa.int32()), *columns], ["bucket", "once", "often", "blocks", "ranks", "places"])

    return runs


def _joined(runs: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(runs.column(name).to_pylist()), kind)


def _finer_runs(bits: int):
    """Split runs of one bucket by the next bits of their hashes."""
    def split(runs: pa.Table) -> pa.Table:
        columns = [pa.array(runs.column("bucket")[0].as_py() * (1 << bits) + np.arange(1 << bits), pa.int32())]
        for name, others in (("once", ()), ("often", ()), ("blocks", ("ranks", "places"))):
            values = _joined(runs, name, np.uint64)
            part = (values << np.uint64(BUCKET_BITS)) >> np.uint64(64 - bits)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange((1 << bits) + 1))
            for column in (values, *[_joined(runs, other, np.int64) for other in others]):
                column = column[order]
                columns.append(pa.array([column[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary()))
        return pa.Table.from_arrays(columns, ["bucket", "once", "often", "blocks", "ranks", "places"])

    return split


def _found_blocks(kind: type):
    """Blocks that some other document holds at any place."""
    def found(bucket: pa.Table) -> pa.Table:
        once = np.sort(_joined(bucket, "once", kind))
        wanted = np.concatenate((once[1:][once[1:] == once[:-1]], _joined(bucket, "often", kind)))
        held = np.isin(_joined(bucket, "blocks", kind), wanted)
        return pa.table({"rank": _joined(bucket, "ranks", np.int64)[held], "block": _joined(bucket, "places", np.int64)[held]})

    return found


def _candidate_windows(size: int, block: int):
    """Windows of the full length around found blocks; those that a smaller id in the same run holds are settled."""
    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ranks, texts, part in _with_ranks(batches):
            found, owner = [np.empty(0, np.uint64)], [np.empty(0, np.int64)]
            for rank, text, blocks in zip(ranks, texts, part.column("found")):
                hashes = window_hashes(hash_words(text), size)
                near = np.zeros(len(hashes) + size + block, bool)
                for at in np.unique(blocks.values.to_numpy()) * block:
                    near[max(0, at + block - size):at + 1] = True
                hashes = np.unique(hashes[near[:len(hashes)]])
                found.append(hashes)
                owner.append(np.full(len(hashes), rank))
            found, owner = np.concatenate(found), np.concatenate(owner)
            order = np.lexsort((owner, found))
            found, owner = found[order], owner[order]
            new = np.concatenate(([True], found[1:] != found[:-1]))[:len(found)]
            least = owner[new][np.cumsum(new) - 1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found.view(np.int64)), pa.array(owner), pa.array(owner > least)], ["window", "rank", "settled"])

    return windows


def drop_repeated_passages(documents: DataFrame, size: int = PASSAGE_WORDS, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """One row per document: doc_id, n_words, n_removed and ``kept``, the words that stay joined by spaces.

    A word goes if a run of ``size`` words around it also starts in a document
    with a smaller id.  A null text has no words.  Documents without an id come
    after all others and do not remove words from each other; the same holds for
    rows that share an id.  ``bucket_bytes`` is how much text a bucket of the
    lookup may stand for; it takes up to twice as much memory.
    """
    block = size // 2
    rows = documents.select(rank_of(F.col("doc_id")).alias("rank"), "text")
    digests = rows.where("text is not null").select("rank", text_digest(F.col("text")).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("rank").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    copies = (digests.join(firsts, "digest").where("rank > first")
              .groupBy("rank").agg(F.collect_set("digest").alias("copied")))
    texts = rows.join(copies, "rank", "left").select(
        "rank", "text", F.coalesce(F.array_contains("copied", text_digest(F.col("text"))), F.lit(False)).alias("is_copy"))

    originals = texts.where("not is_copy")
    total = documents.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    finer = max(0, math.ceil(math.log2(max(1, total) / bucket_bytes)) - BUCKET_BITS)
    kind = np.uint64 if finer else np.uint32
    runs = originals.select("rank", "text").mapInArrow(_bucket_runs(block, kind), _RUNS)
    if finer:
        runs = runs.groupBy("bucket", F.pmod(F.hash("once", "often"), F.lit(1 << finer))).applyInArrow(_finer_runs(finer), _RUNS)
    found = (runs.groupBy("bucket").applyInArrow(_found_blocks(kind), _BLOCKS)
             .groupBy("rank").agg(F.collect_list("block").alias("found")))
    candidates = originals.join(found, "rank").select("rank", "text", "found").mapInArrow(_candidate_windows(size, block), _WINDOWS)
    # Unsettled windows of one hash are at most one a run of texts, so no partition holds a row per document.
    same = Window.partitionBy("window", F.when(F.col("settled"), F.col("rank")))
    repeats = (candidates.withColumn("least", F.min("rank").over(same)).where("settled or least < rank")
               .groupBy("rank").agg(F.collect_list("window").alias("windows")))

    @F.arrow_udf("n_words long, n_removed long, kept string")
    def cut(texts: pa.Array, copies: pa.Array, windows: pa.Array) -> pa.Array:
        counts, removed, kept = [], [], []
        for text, copy, gone in zip(texts.cast(pa.binary()), copies, windows):
            words = (text.as_py() or b"").split()
            counts.append(len(words))
            if copy.as_py() and len(words) >= size:
                stay = []
            elif gone.is_valid:
                hashes = window_hashes(hash_words(text.as_py()), size)
                hits = np.isin(hashes, gone.values.to_numpy().view(np.uint64))
                edges = np.zeros(len(words) + 1, int)
                edges[:len(hits)] += hits
                edges[size:size + len(hits)] -= hits
                stay = [word for word, covered in zip(words, np.cumsum(edges)) if not covered]
            else:
                stay = words
            removed.append(len(words) - len(stay))
            kept.append(b" ".join(stay))
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())],
            ["n_words", "n_removed", "kept"])

    return (texts.join(repeats, "rank", "left")
            .select(F.when(F.col("rank") != NO_ID, F.col("rank")).alias("doc_id"), cut("text", "is_copy", "windows").alias("cut"))
            .select("doc_id", "cut.*"))
