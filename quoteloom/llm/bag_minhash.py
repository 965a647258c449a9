"""Weighted MinHash signatures of bags of word shingles.

Each shingle owns a Poisson process in time over the plane of its weight.  The
weight axis is split at 1, 2, 4, 8, ..., and each part has a process of its own,
so a shingle that occurs w times needs about log2(w) of them.  A point counts
for a bag if it lies below the shingle's weight there, and it falls into one
register at random.  A register keeps its earliest point: two bags agree in a
register with a probability equal to their weighted Jaccard similarity.
Processes stop as soon as they pass the latest register of their bag.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

from quoteloom.llm.words import hash_texts, scramble, window_hashes, window_starts

SHINGLE_WORDS = 5

_UNIT = 2.0 ** -53


def _uniform(keys: np.ndarray, draw: int) -> np.ndarray:
    return ((scramble(keys + np.uint64(draw * 0x9E3779B97F4A7C15 % 2 ** 64)) >> np.uint64(11)) + 0.5) * _UNIT


def shingles(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case word shingles of several texts, and the text each belongs to.

    A text with fewer words than ``size`` is one shingle; one without words has none.
    """
    hashes, offsets = hash_texts([text.lower() for text in texts])
    text_of = np.repeat(np.arange(len(texts)), np.diff(offsets))
    inside = window_starts(offsets, size)
    found, owner = window_hashes(hashes, size)[inside], text_of[:len(inside)][inside]
    short = [i for i in np.flatnonzero(np.diff(offsets) < size) if offsets[i] < offsets[i + 1]]
    whole = [window_hashes(hashes[offsets[i]:offsets[i + 1]], offsets[i + 1] - offsets[i])[0] for i in short]
    return np.concatenate((found, np.array(whole, np.uint64))), np.concatenate((owner, np.array(short, int)))


def bags(texts: list[bytes], size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each text: hash, text and number of occurrences, by text and hash."""
    found, owner = shingles(texts, size)
    order = np.lexsort((found, owner))
    found, owner = found[order], owner[order]
    first = np.flatnonzero(np.concatenate(([True], (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])))[:len(found)])
    return found[first], owner[first], np.diff(np.append(first, len(found)))


def signatures(texts: list[bytes], registers: int, size: int = SHINGLE_WORDS) -> np.ndarray:
    """One row of ``registers`` times per text; a text without words has only infinite ones."""
    keys, owner, weight = bags(texts, size)
    found_keys, found_owner, found_weight, found_low, found_width = [], [], [], [], []
    level, left = 0, np.arange(len(keys))
    while len(left):  # parts [0, 1), [1, 2), [2, 4), [4, 8), ... of the weight axis
        start = 0 if level == 0 else 1 << (level - 1)
        found_keys.append(scramble(keys[left] + np.uint64(level)))
        found_owner.append(owner[left])
        found_weight.append(weight[left])
        found_low.append(np.full(len(left), start))
        found_width.append(np.full(len(left), max(1, start)))
        level += 1
        left = left[weight[left] > (1 << (level - 1))]
    out = np.full((len(texts), registers), np.inf)
    if not found_keys:
        return out
    keys, owner, weight = np.concatenate(found_keys), np.concatenate(found_owner), np.concatenate(found_weight)
    low, width = np.concatenate(found_low), np.concatenate(found_width)
    time, flat, draw = np.zeros(len(keys)), out.reshape(-1), 0
    latest = np.full(len(texts), np.inf)
    while len(keys):
        time = time - np.log(_uniform(keys, draw)) / width
        place = _uniform(keys, draw + 1) * registers
        register = place.astype(int)
        # Above weight 1 the rest of the number says how high within its part the point lies.
        counts = (time < latest[owner]) & (low + (place - register) * width < weight)
        np.minimum.at(flat, owner[counts] * registers + register[counts], time[counts])
        active = np.unique(owner)
        latest[active] = out[active].max(axis=1)
        going = time < latest[owner]
        keys, owner, weight, low, width, time = (x[going] for x in (keys, owner, weight, low, width, time))
        draw += 2
    return out


Bag = tuple[np.ndarray, np.ndarray, int]  # distinct shingles in order, how often each occurs, and how many there are in all


def bag_of(text: bytes, size: int = SHINGLE_WORDS) -> Bag:
    keys, _, weight = bags([text], size)
    return keys, weight, int(weight.sum())


def overlap(left: Bag, right: Bag) -> float:
    """Exact weighted Jaccard similarity of two bags, 0 if one is empty."""
    (keys, weight, total), (other_keys, other_weight, other_total) = left, right
    if not total or not other_total:
        return 0.0
    place = np.minimum(np.searchsorted(other_keys, keys), len(other_keys) - 1)
    common = int(np.minimum(weight, other_weight[place])[other_keys[place] == keys].sum())
    return common / (total + other_total - common)


def similarities(pairs: Iterable[tuple[bytes, bytes]], size: int = SHINGLE_WORDS) -> Iterator[float]:
    """Exact similarity of the shingle bags of each pair of texts; a text that is in several pairs is cut into shingles once."""
    known: dict[bytes, Bag] = {}
    for pair in pairs:
        for text in pair:
            if text not in known:
                known[text] = bag_of(text, size)
        yield overlap(*(known[text] for text in pair))


def similarity(left: bytes, right: bytes, size: int = SHINGLE_WORDS) -> float:
    """Exact weighted Jaccard similarity of two texts' shingle bags, 0 if one has no words."""
    return next(similarities([(left, right)], size))
