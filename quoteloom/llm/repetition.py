"""Quality rules that reject documents which repeat themselves.

The repeated passages of a document are found from the suffix array of its
words: neighbouring suffixes with a long common prefix are occurrences of one
maximal repeated passage.  The union of all occurrences gives the share of the
document that is repeated, and the longest common prefix its longest repeat.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import with_text
from quoteloom.llm.words import WHITE, hash_texts, scramble, slices, window_hashes, window_starts

SHORTEST_REPEAT = 8
SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
MAX_LONGEST_REPEAT = 200
BASE = np.uint64(0x9E3779B97F4A7C15)  # odd, so that powers never vanish
BLOCK = 1 << 18

_REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "longest_repeat long, base_failed boolean, kept boolean")


def repeat_lengths(hashes: np.ndarray, offsets: np.ndarray, shortest: int = SHORTEST_REPEAT) -> tuple[np.ndarray, np.ndarray]:
    """Word positions where a repeated passage starts, and the length of the longest one there.

    Texts lie end to end between ``offsets``; passages repeat within a text.
    Only passages of ``shortest`` words or more count, so the suffix array is
    built over the positions whose first ``shortest`` words occur again.
    """
    count = len(hashes)
    starts = np.flatnonzero(window_starts(offsets, shortest)).astype(np.uint32)
    keys = window_hashes(hashes, shortest)[starts]
    keys = scramble(keys ^ scramble(_text_of(starts, offsets).astype(np.uint64) + np.uint64(1)))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    same = keys[1:] == keys[:-1]
    twice = np.concatenate((same, [False])) | np.concatenate(([False], same)) if len(keys) else np.zeros(0, bool)
    suffixes, keys = starts[order[twice]], keys[twice]
    del starts, order, same, twice
    if not len(suffixes):
        return suffixes.astype(np.int64), suffixes.astype(np.int64)

    # Ranks by the first 8, 16, 32, ... words.  A position that occurs once has a rank of its own.
    new, span = np.concatenate(([True], keys[1:] != keys[:-1])), shortest
    del keys
    while not new.all():
        rank = np.arange(count, 2 * count + 1, dtype=np.uint32)
        rank[suffixes] = np.cumsum(new, dtype=np.uint32) - np.uint32(1)
        pairs = rank[suffixes].astype(np.uint64) << np.uint64(32)
        pairs |= rank[np.minimum(suffixes + np.uint32(span), np.uint32(count))]
        del rank
        order = np.argsort(pairs, kind="stable")
        suffixes, pairs = suffixes[order], pairs[order]
        new = np.concatenate(([True], pairs[1:] != pairs[:-1]))
        del order, pairs
        span *= 2

    common = _common_prefixes(hashes, offsets, suffixes, span)
    return suffixes.astype(np.int64), np.maximum(np.append(common, 0), np.insert(common, 0, 0))


def _text_of(places: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return np.searchsorted(offsets, places, "right") - 1


def _common_prefixes(hashes: np.ndarray, offsets: np.ndarray, suffixes: np.ndarray, span: int) -> np.ndarray:
    """Words that each suffix shares with the next one of its text, fewer than ``2 * span``.

    Runs of words are compared by hashes of all words before their ends, from
    the longest run down to single words, so memory does not grow with ``span``.
    """
    powers = np.full(len(hashes) + 1, BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * powers[:-1], out=sums[1:])
    common = np.zeros(len(suffixes) - 1, np.int64)
    for at in range(0, len(common), BLOCK):
        pair = suffixes[at:at + BLOCK + 1].astype(np.int64)
        early, late = np.minimum(pair[:-1], pair[1:]), np.maximum(pair[:-1], pair[1:])
        text = _text_of(late, offsets)
        room = np.where(text == _text_of(early, offsets), offsets[text + 1] - late, 0)
        shift, length = powers[late - early], np.zeros(len(early), np.int64)
        step = 1 << (span.bit_length() - 1)
        while step:
            going = np.flatnonzero(length + step <= room)
            a, b = early[going] + length[going], late[going] + length[going]
            going = going[(sums[a + step] - sums[a]) * shift[going] == sums[b + step] - sums[b]]
            length[going] += step
            step //= 2
        common[at:at + BLOCK] = length
    return common


def repeated_words(texts: list[bytes], shortest: int = SHORTEST_REPEAT) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text: its words, how many of them lie in repeated passages, and the words of the longest one."""
    hashes, offsets = hash_texts(texts)
    starts, lengths = repeat_lengths(hashes, offsets, shortest)
    edges = np.zeros(len(hashes) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + lengths, -1)
    covered = np.concatenate(([0], np.cumsum(np.cumsum(edges)[:-1] > 0)))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, np.searchsorted(offsets, starts, "right") - 1, lengths)
    return np.diff(offsets), covered[offsets[1:]] - covered[offsets[:-1]], longest


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def quality_report(text: Column, min_words: int = MIN_WORDS, max_repeated_percent: int = MAX_REPEATED_PERCENT,
                   max_longest_repeat: int = MAX_LONGEST_REPEAT) -> Column:
    """A struct of measures of a text and the verdict ``kept``; null counts as a text without words.

    ``base_failed``: too few words, or too many of them in repeated passages.
    ``kept`` also asks that no repeated passage is longer than the limit.
    """
    @F.arrow_udf(_REPORT)
    def report(texts: pa.Array) -> pa.Array:
        rows: list[np.ndarray] = []
        for part in slices(texts):
            words, repeated, longest = repeated_words(part)
            failed = (words < min_words) | (100 * repeated > max_repeated_percent * words)
            rows.append(np.array([
                words,
                [len(t.translate(None, WHITE).decode()) for t in part],
                [len(t) - len(t.translate(None, SYMBOLS)) for t in part],
                [repeated_lines(t) for t in part],
                repeated, longest, failed, ~failed & (longest <= max_longest_repeat)], np.int64))
        table = np.concatenate(rows, axis=1) if rows else np.zeros((8, 0), np.int64)
        names = [field.split()[0] for field in _REPORT.split(", ")]
        return pa.StructArray.from_arrays([pa.array(column) if i < 6 else pa.array(column.astype(bool))
                                           for i, column in enumerate(table)], names)

    return report(text)


def judge_quality(documents: DataFrame) -> DataFrame:
    """One row per document: doc_id and the fields of ``quality_report``.

    Repeated rows are judged each and an empty table gives no rows.
    """
    return documents.select("doc_id", quality_report(F.col("text")).alias("report")).select("doc_id", "report.*")


def good_documents(documents: DataFrame) -> DataFrame:
    """The rows of the table whose texts pass the quality rules, unchanged."""
    rows = documents.select(F.struct(*[documents[c] for c in documents.columns]).alias("row"),
                            quality_report(documents["text"]).alias("report"))
    return rows.where("report.kept").select(with_text("row", F.col("row.text"), documents.columns))
