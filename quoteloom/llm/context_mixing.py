"""Forecasts each word of a text from the words before it, bit by bit.

Every word of a vocabulary has a binary code, short for frequent words.  Three
predictors forecast each bit of the next word's code from how often zero and
one followed the bits so far: anywhere, after the last word, and after the last
two words.  Logistic mixing joins their forecasts with weights chosen by how
much the contexts have seen, refined while the words are worked through.

A use of a word is a 61-bit key: the last word, the one before it, the word
itself and whether it is only tested, not learned from.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quoteloom.llm.words import scramble

ID_BITS = 20
CODE_BITS = 32
PART_USES = 250_000  # a context of one word used more often is divided by the word before it
FIRST_STEP, LAST_STEP = 1 << 10, 1 << 15  # words after which the weights are refined, more with every step
RATE = 0.3

_ID = (1 << ID_BITS) - 1
_PRIORS = np.array([0.4, 0.4, 0.1], np.float32)
_FIRST_WEIGHTS = np.array([0.9, 0.1, 0.2], np.float32)
_SEEN = np.array([1, 2, 4, 16, 128])  # steps of how often a context occurred
_LEVELS = len(_SEEN) + 1
_LEVEL_OF = np.searchsorted(_SEEN, np.arange(_SEEN[-1] + 1), side="right")


@dataclass(frozen=True)
class Vocabulary:
    """Uses of words by number, from the most frequent; one more number stands for the start of a text."""

    trained: np.ndarray
    seen: np.ndarray

    @property
    def start(self) -> int:
        return len(self.seen)

    def codes(self) -> tuple[np.ndarray, np.ndarray]:
        """Codes, aligned to the left of 32 bits, and their lengths; no code begins with another."""
        shares = np.maximum(self.seen / self.seen.sum(), 2.0 ** -ID_BITS)
        lengths = np.maximum(1, np.ceil(np.log2(shares.sum() / shares))).astype(np.int64)
        widths = np.int64(1) << (CODE_BITS - lengths)
        return np.cumsum(widths) - widths, lengths

    def contexts(self, keys: np.ndarray) -> np.ndarray:
        """The last word of each key, divided by the word before it if it is very frequent."""
        last, earlier = keys >> (2 * ID_BITS + 1), keys >> (ID_BITS + 1) & _ID
        parts = np.append(self.seen, self.seen.max()) // PART_USES + 1
        contexts, parts = last << ID_BITS, parts[last]
        divided = np.flatnonzero(parts > 1)
        contexts[divided] |= (scramble(earlier[divided].astype(np.uint64)) % parts[divided].astype(np.uint64)).astype(np.int64)
        return contexts


def keys_of(words: np.ndarray, starts: np.ndarray, start: int, tested: bool) -> np.ndarray:
    """The keys of joined texts' words, given by number; ``starts`` are the places where texts begin."""
    last, earlier = np.roll(words, 1), np.roll(words, 2)
    last[starts] = earlier[starts] = start
    earlier[starts[starts + 1 < len(words)] + 1] = start
    return ((last << ID_BITS | earlier) << ID_BITS | words) << 1 | int(tested)


def followed(nodes: np.ndarray, bits: np.ndarray, uses: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How often zero and one followed each node; equal nodes stand together."""
    first = np.flatnonzero(np.concatenate(([True], nodes[1:] != nodes[:-1])))
    sizes = np.diff(np.append(first, len(nodes)))
    ones = np.add.reduceat(uses * bits, first)
    return np.repeat(np.add.reduceat(uses, first) - ones, sizes), np.repeat(ones, sizes)


def log10_probabilities(keys: np.ndarray, uses: np.ndarray, vocabulary: Vocabulary) -> np.ndarray:
    """Of each word after the two before it.

    ``keys`` are distinct and sorted, and hold all uses of their contexts;
    ``uses`` counts them in training.  A use in training is forecast from all
    others, so that texts learned from and texts tested compare.
    """
    if not len(keys):
        return np.empty(0)
    codes, lengths = vocabulary.codes()
    words, own = keys >> 1 & _ID, 1 - (keys & 1)
    pairs, pair = np.unique(vocabulary.contexts(keys) << ID_BITS | words, return_inverse=True)
    pair_uses = np.bincount(pair, uses).astype(np.int64)
    pair_codes = codes[pairs & _ID]
    pair_nodes = np.cumsum(np.diff(pairs >> ID_BITS, prepend=-1) != 0) << CODE_BITS | pair_codes
    nodes = np.cumsum(np.diff(keys >> (ID_BITS + 1), prepend=-1) != 0) << CODE_BITS | codes[words]
    total, live = np.zeros(len(keys)), np.arange(len(keys))
    weights = np.tile(_FIRST_WEIGHTS[:, None], _LEVELS * _LEVELS)
    for level in range(int(lengths[words].max())):
        rest = np.flatnonzero(lengths[words] > level)
        if len(rest) < len(words):
            live, words, own, pair, nodes, uses = (x[rest] for x in (live, words, own, pair, nodes, uses))
        bit_of = lambda code: code >> (CODE_BITS - 1 - level) & 1
        shift = CODE_BITS - level
        bits = bit_of(nodes)
        counts = [[x[words] for x in followed(codes >> shift, bit_of(codes), vocabulary.trained)],
                  [x[pair] for x in followed(pair_nodes >> shift, bit_of(pair_codes), pair_uses)],
                  followed(nodes >> shift, bits, uses)]
        total[live] += _mixed(counts, bits, own, uses, weights)
    return total


def _mixed(counts: list, bits: np.ndarray, own: np.ndarray, uses: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Log10 probabilities of bits at one place of the code; the weights are refined after every step."""
    found, at = np.empty(len(bits)), 0
    while at < len(bits):
        part = slice(at, at + min(max(FIRST_STEP, at), LAST_STEP))
        at = part.stop
        bit, mine = bits[part], own[part]
        own_one = mine * bit
        own_zero = mine - own_one
        inputs, gate = [], 0
        for k, (zeros, ones) in enumerate(counts):
            zeros, ones = np.maximum(zeros[part] - own_zero, 0), np.maximum(ones[part] - own_one, 0)
            if k:
                gate = gate * _LEVELS + _LEVEL_OF[np.minimum(zeros + ones, _SEEN[-1])]
            inputs.append(np.log((ones.astype(np.float32) + _PRIORS[k]) / (zeros.astype(np.float32) + _PRIORS[k])))
        one = 1 / (1 + np.exp(-np.clip(sum(x * w[gate] for x, w in zip(inputs, weights)), -12, 12)))
        found[part] = np.log10(np.where(bit, one, 1 - one))
        learned = uses[part] * mine
        error, spread = learned * (bit - one), learned * one * (1 - one)
        for x, weight in zip(inputs, weights):
            weight += RATE * np.bincount(gate, error * x, weight.size) / (np.bincount(gate, spread * x * x, weight.size) + 20)
        np.clip(weights, -0.5, 2, out=weights)
    return found
