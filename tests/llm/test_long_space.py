"""Texts with very long white space get the ids of the tokenizer's own library."""

from __future__ import annotations

import pytest

from quoteloom.llm.tokenizers import byte_encoder, tokenizer_path

PATH = tokenizer_path("byte_bpe_50k.json")


@pytest.mark.parametrize("space", [" ", "\n"])
def test_a_million_spaces_are_encoded(space):
    from tokenizers import Tokenizer

    for text in (f"a word{space * 1_100_000}and <|endoftext|> more", f"a word{space * 300} and <|endoftext|> more"):
        assert byte_encoder(PATH)(text).tolist() == Tokenizer.from_file(PATH).encode(text, add_special_tokens=False).ids
