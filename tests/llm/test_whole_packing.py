"""Packing of whole documents: ids against the tokenizer's library, places against the rules.  All texts are made up."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from quoteloom.llm.linear_grouping import pack
from quoteloom.llm.tokenizers import tokenizer_path
from quoteloom.llm.whole_packing import pack_whole
from quoteloom.llm.word_end_encoder import encode_texts

PATH = tokenizer_path("word_bpe_49k.json")
BITS = [*"abcdefgtheingstABCXYZ0123456789 '.,<|>\n\t\r", "'s", "'LL", " the", "ing", "<|endoftext|>", "é", "É", "İ", "Σ", "ς", "é",
        "ª", "²", "½", "\x1c", "\x85", "\xa0", "\xad", "🙂", "中", "ǅ", "\x00", "ſ"]


def library_ids(texts):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    return [x.ids for x in Tokenizer.from_file(PATH).encode_batch_fast(texts, add_special_tokens=False)]


def test_ids_are_those_of_the_tokenizers_library():
    rng = random.Random(5)
    texts = ["".join(rng.choice(BITS) for _ in range(rng.randint(0, 80))) for _ in range(5000)]
    texts += ["", " " * 3000, "a" * 5000, "x\n" * 3000, "the cat's " * 500]
    ids, offsets = encode_texts(texts, PATH)
    assert [ids[a:b].tolist() for a, b in zip(offsets, offsets[1:])] == library_ids(texts)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(1, 64), max_size=60))
def test_bins_hold_their_items_and_are_few(sizes):
    sizes = np.array(sizes, np.int64)
    bins = pack(sizes, 64)
    assert (np.bincount(bins, weights=sizes) <= 64).all() and (bins >= 0).all()
    count = len(set(bins.tolist()))
    assert count == bins.max(initial=-1) + 1 <= 1.5 * -(-sizes.sum() // 64) + 1 or count <= (sizes > 16).sum()


def test_large_items_share_bins_as_well_as_they_can():
    sizes = np.array([40, 24] * 50 + [33, 31] * 50 + [22, 21, 21] * 30)
    assert pack(sizes, 64).max() + 1 <= 133  # 130 is perfect


def test_documents_lie_whole_in_gapless_sequences(spark):
    rng = random.Random(6)
    texts = {i: " ".join(rng.choice(["night", "Rain", "x1", "ünder", "tea."]) for _ in range(rng.choice([3, 40, 90, 700]))) for i in range(300)}
    texts |= {300: None, 301: "", 302: " \n "}
    table = [*texts.items(), (None, "no id"), (7, texts[7]), (7, "other text of 7")]
    frame = spark.createDataFrame([(*row, "clash", 1) for row in table], "doc_id long, text string, piece string, length int")
    found = pack_whole(frame.repartition(5), PATH, capacity=128, group_documents=100).collect()

    expected = []
    for (doc_id, text), ids in zip(table, library_ids([text or "" for _, text in table])):
        ids = np.array([*ids, 1], "<u4")
        for piece, start in enumerate(range(0, len(ids), 128)):
            part = ids[start:start + 128]
            expected.append((doc_id, piece, start, len(part), zlib.crc32(part.tobytes())))
    key = lambda row: tuple(-1 if value is None else value for value in row)
    assert sorted((tuple(row)[:5] for row in found), key=key) == sorted(expected, key=key)

    sequences = defaultdict(list)
    for row in found:
        sequences[row.sequence_id].append((row.offset, row.length))
    for pieces in sequences.values():
        ends = 0
        for offset, length in sorted(pieces):
            assert offset == ends
            ends += length
        assert ends <= 128
    assert len(sequences) <= 1.03 * sum(row.length for row in found) / 128 + 4
    assert pack_whole(frame.limit(0), PATH).collect() == []
