"""Token ids by vocabularies that lower their text and mark the ends of words.

Texts are cut at white space, which such a vocabulary drops, so every distinct
word of a batch is encoded once.  Words of plain Latin letters and signs go
through tiktoken, which runs the same merges several times faster; all others
go to the tokenizer's own library.
"""

from __future__ import annotations

import json
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

END = "</w>"
_LONG_WORD = 200  # tiktoken's time grows with the square of a word's length

# Characters that normalisation leaves alone but for their simple lower case.
_PLAIN = rf"^[!-~¡-¬®-įı-ɏ]{{1,{_LONG_WORD}}}$"


def _byte_of(letter: str, letters: dict[str, int]) -> bytes:
    return bytes(letters[c] for c in letter)


@lru_cache(maxsize=2)
def word_encoder(path: str):
    """A function from an array of distinct words to the lengths of their runs of ids, and the ids end to end."""
    import tiktoken
    from tokenizers import Tokenizer

    from quoteloom.llm.tokenizers import _byte_letters

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model = spec["model"]
    split = spec["pre_tokenizer"]["pretokenizers"][0]
    kinds = [step["type"] for step in spec["normalizer"]["normalizers"]]
    if model["end_of_word_suffix"] != END or kinds != ["NFC", "Replace", "Lowercase"] or split["behavior"] != "Removed":
        raise ValueError(f"{path} is not a lower-case vocabulary with word ends")

    # A space stands for the end of a word: first it joins the last byte, then the merges follow in order.
    letters = _byte_letters()
    spelled = lambda token: _byte_of(token.removesuffix(END), letters) + b" " * token.endswith(END)
    tokens = [*letters, *(letter + END for letter in letters)]
    tokens += ["".join(pair.split(" ") if isinstance(pair, str) else pair) for pair in model["merges"]]
    single = {token: letters[token] for token in letters}
    ranks = {spelled(token): single.get(token, rank) for rank, token in enumerate(tokens)}
    ids = np.zeros(len(tokens), np.uint32)
    for token in tokens:
        ids[ranks[spelled(token)]] = model["vocab"][token]
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=r"[^ \n]+ |\n", mergeable_ranks=ranks, special_tokens={})
    pieces = f"({split['pattern']['Regex']})"
    special = [token["content"] for token in spec["added_tokens"]]

    def plain(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        lower = pc.utf8_lower(words)
        mixed = pc.invert(pc.match_substring_regex(lower, r"^\pL+$"))
        marked = pc.binary_join_element_wise(lower, pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string()))
        marked = pc.replace_with_mask(marked, mixed, pc.replace_substring_regex(lower.filter(mixed), pieces, r"\1 "))
        whole = pa.ListArray.from_arrays(pa.array([0, len(marked)], pa.int32()), marked)
        found = encoding.encode_to_numpy(pc.binary_join(whole, pa.scalar("\n", pa.large_string()))[0].as_py() + "\n" * bool(len(marked)))
        ends = np.flatnonzero(found == ord("\n"))
        return np.diff(ends, prepend=-1) - 1, ids[np.delete(found, ends)]

    def other(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        found = [x.ids for x in tokenizer.encode_batch_fast(words.to_pylist(), add_special_tokens=False)]
        return np.array([len(x) for x in found], np.int64), np.array([i for x in found for i in x], np.uint32)

    def encode(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        easy = pc.match_substring_regex(words, _PLAIN)
        for token in special:
            easy = pc.and_not(easy, pc.match_substring(words, token))
        parts = plain(words.filter(easy)), other(words.filter(pc.invert(easy)))
        lengths, flat = (np.concatenate(both) for both in zip(*parts))
        easy = easy.to_numpy(zero_copy_only=False)
        place = np.empty(len(words), np.int64)  # of each word among the easy ones and then the others
        place[np.concatenate([np.flatnonzero(easy), np.flatnonzero(~easy)])] = np.arange(len(words))
        starts = np.cumsum(lengths) - lengths
        return lengths[place], flat[runs(starts[place], lengths[place])]

    return encode


def runs(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The places of runs that begin at ``starts``, one run after another."""
    before = np.cumsum(lengths) - lengths
    return np.arange(lengths.sum()) + np.repeat(starts - before, lengths)


def encode_texts(texts: list[str], path: str) -> tuple[np.ndarray, np.ndarray]:
    """Ids of several texts end to end, and the len(texts) + 1 offsets between them."""
    words = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.large_string()), "\n", " "), " ")
    coded = words.flatten().dictionary_encode()
    lengths, flat = word_encoder(path)(coded.dictionary)
    codes = coded.indices.to_numpy()
    ends = np.concatenate([[0], np.cumsum(lengths[codes])])
    return flat[runs((np.cumsum(lengths) - lengths)[codes], lengths[codes])], ends[words.offsets.to_numpy()]
