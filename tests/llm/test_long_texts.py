"""Very long texts take time and memory in proportion to their length."""

from __future__ import annotations

import random
import time
import tracemalloc

from quoteloom.llm import decontamination, language_model, repetition


def test_a_word_repeated_millions_of_times_takes_little_memory():
    count = 2_000_000
    tracemalloc.start()
    words, repeated, longest = repetition.repeated_words([b"word " * count, b"a b"])
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert (words.tolist(), repeated.tolist(), longest.tolist()) == ([count, 2], [count, 0], [count - 1, 0])
    assert peak < 100 * count


def test_a_benchmark_item_is_found_at_the_end_of_a_million_words(spark, tmp_path):
    rng = random.Random(4)
    prose = lambda n: " ".join(f"w{rng.randrange(5000)}" for _ in range(n))
    item = prose(40)
    spark.createDataFrame([(1, f"{prose(1_000_000)} {item}")], "doc_id long, text string").write.parquet(str(tmp_path / "documents"))
    benchmark = spark.createDataFrame([(7, item)], "item_id long, text string")
    started = time.monotonic()
    found = decontamination.benchmark_matches(spark.read.parquet(str(tmp_path / "documents")), benchmark).collect()
    assert [tuple(row) for row in found] == [(1, 7, 1_000_000, 1.0)]
    assert time.monotonic() - started < 100  # hours if each word's cost grew with the text


def test_texts_longer_than_a_block_are_scored_whole(spark):
    words = language_model.BLOCK_WORDS + 10
    frame = spark.createDataFrame([(4, "a b " * (words // 2)), (2, "a b"), (3, None)], "doc_id long, text string")
    found = {row["doc_id"]: row for row in language_model.score_texts(frame).collect()}
    assert {i: row["n_tokens"] for i, row in found.items()} == {4: words + 1, 2: 3, 3: 1}
    assert all(row["score"] < 0 for row in found.values()) and found[4]["score"] > found[4]["base_score"]
