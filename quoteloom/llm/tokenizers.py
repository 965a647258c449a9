"""Loading public tokenizer files in Python workers, once per process."""

from __future__ import annotations

import json
import os
import re
from functools import lru_cache

import numpy as np

GPT2_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# tiktoken's pattern gives up on runs of white space of about a million characters.
_LONG_SPACE = 100_000
_SPACES = re.compile(rf"\s{{{_LONG_SPACE}}}")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=4)
def batch_counter(path: str):
    """A function from texts to their token counts, and whether texts may be split at spaces."""
    if path.endswith(".model"):
        from sentencepiece import SentencePieceProcessor

        pieces = SentencePieceProcessor(model_file=path)
        return lambda texts: [len(ids) for ids in pieces.encode(texts, num_threads=1)], False

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    with open(path, encoding="utf-8") as file:
        splits = (json.load(file).get("pre_tokenizer") or {}).get("type") == "ByteLevel"
    return lambda texts: [len(x) for x in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], splits


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [byte for byte in range(256) if byte not in set(printable)]
    return {chr(byte): byte for byte in printable} | {chr(256 + i): byte for i, byte in enumerate(others)}


@lru_cache(maxsize=4)
def byte_encoder(path: str):
    """A function from a text to its ids (uint32 array) for a byte-level BPE ``.json`` file.

    The file's vocabulary is run by tiktoken, which gives the same ids several
    times faster.  That holds only where ids follow the order of the merges,
    so any other file is refused.
    """
    import tiktoken

    with open(path, encoding="utf-8") as file:
        spec = json.load(file)
    model, special = spec["model"], {x["content"]: x["id"] for x in spec["added_tokens"]}
    merges = [pair if isinstance(pair, str) else " ".join(pair) for pair in model["merges"]]
    if (spec["pre_tokenizer"] or {}).get("type") != "ByteLevel" or spec["normalizer"] or any(
            model["vocab"][pair.replace(" ", "")] != 256 + i for i, pair in enumerate(merges)):
        raise ValueError(f"{path} is not a byte-level BPE whose ids follow its merges")
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if token not in special}
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=GPT2_SPLIT, mergeable_ranks=ranks, special_tokens=special)

    @lru_cache(maxsize=1)
    def library():
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(text: str) -> np.ndarray:
        if len(text) > _LONG_SPACE and _SPACES.search(text):
            return np.array(library().encode(text, add_special_tokens=False).ids, np.uint32)
        return encoding.encode_to_numpy(text, allowed_special="all")

    return encode
