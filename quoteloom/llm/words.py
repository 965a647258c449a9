"""Vectorised word and word-window hashing for Arrow functions.

A word is a run of bytes other than ASCII white space (space, tab to carriage
return), taken from the UTF-8 text as it stands.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WHITE = b" \t\n\x0b\x0c\r"
_WHITE_BYTE = re.compile(rb"[ \t-\r]")
_PART_BYTES = 1 << 20

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.uint64(0xD6E8FEB86659FD93)


def scramble(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of their bits can be used."""
    values = values ^ (values >> np.uint64(32))
    values = values * _FOLD
    values ^= values >> np.uint64(29)
    values *= _MULTIPLIER
    values ^= values >> np.uint64(32)
    return values


_BYTE_VALUE = scramble(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
_BYTE_VALUE[list(WHITE)] = 0
_IS_WHITE = np.zeros(256, bool)
_IS_WHITE[list(WHITE)] = True


def _part_hashes(part: bytes) -> np.ndarray:
    codes = np.frombuffer(part, np.uint8)
    white = _IS_WHITE[codes]
    starts = np.flatnonzero(~white & np.concatenate(([True], white[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    lengths = np.diff(np.append(starts, len(codes)))
    place = np.arange(starts[0], len(codes)) - np.repeat(starts, lengths)
    powers = np.full(int(lengths.max()), _MULTIPLIER)
    powers[0] = 1
    powers = np.multiply.accumulate(powers)
    return scramble(np.add.reduceat(_BYTE_VALUE[codes[starts[0]:]] * powers[place], starts - starts[0]))


def hash_words(text: bytes) -> np.ndarray:
    """64-bit hashes of a text's words, in order."""
    if len(text) <= _PART_BYTES:
        return _part_hashes(text)
    parts, at = [], 0
    while at < len(text):
        cut = _WHITE_BYTE.search(text, at + _PART_BYTES)
        end = cut.start() if cut else len(text)
        parts.append(_part_hashes(text[at:end]))
        at = end
    return np.concatenate(parts)


def hash_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes of several texts end to end, and the len(texts) + 1 offsets between them."""
    counts = [0]
    hashes = []
    group, size = [], 0

    def flush():
        # A lone NUL byte between texts is a word of its own that marks the boundary.
        found = hash_words(b" \x00\x00\x00 ".join(group))
        edges = np.flatnonzero(found == _BOUNDARY)
        if len(edges) != len(group) - 1:  # a text holds the marker itself
            each = [hash_words(text) for text in group]
            hashes.extend(each)
            counts.extend(len(x) for x in each)
            return
        hashes.append(np.delete(found, edges))
        counts.extend(np.diff(np.concatenate(([-1], edges, [len(found)]))) - 1)

    for text in texts:
        group.append(text)
        size += len(text)
        if size >= _PART_BYTES:
            flush()
            group, size = [], 0
    if group:
        flush()
    return (np.concatenate(hashes) if hashes else np.empty(0, np.uint64)), np.cumsum(counts)


_BOUNDARY = _part_hashes(b"\x00\x00\x00")[0]


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """64-bit hashes of all windows of ``size`` consecutive words (none if there are fewer words)."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    # Windows of 1, 2, 4, ... words are joined to the size asked for.
    total, done, span, current, step = np.zeros(n, np.uint64), 0, 1, hashes, _MULTIPLIER
    power = np.uint64(1)
    with np.errstate(over="ignore"):
        while True:
            if size & span:
                total = total + current[done:done + n] * power
                done += span
                power = power * step
            if done == size:
                return scramble(total)
            current = current[:-span] + current[span:] * step
            step = step * step
            span *= 2


def window_starts(offsets: np.ndarray, size: int) -> np.ndarray:
    """Whether each window over texts laid end to end lies within one text."""
    total = int(offsets[-1])
    ends = np.repeat(offsets[1:], np.diff(offsets))
    return np.arange(max(0, total - size + 1)) + size <= ends[:max(0, total - size + 1)]


def slices(texts: pa.Array, limit: int = 4 << 20) -> Iterator[list[bytes]]:
    """UTF-8 texts of a string column in runs of about ``limit`` bytes (one text at least); nulls are empty."""
    run, size = [], 0
    for text in texts.cast(pa.binary()):
        run.append(text.as_py() or b"")
        size += len(run[-1])
        if size >= limit:
            yield run
            run, size = [], 0
    if run:
        yield run
