"""The whole pipeline and the digests of ready-made jobs, over small tables made up for the tests."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from hashlib import sha256

import pytest

import corpus_pipeline
from quoteloom.llm import queries


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["an", "the", "or", "ing", "st", "é", "un"]) for _ in range(rng.randint(2, 5))) for _ in range(words))


FOOTER = "This invented line stands at the foot of many pages."
ITEM = prose(900, 40)


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    near = prose(1, 200).split()
    near[100] = "changed"
    found = {1: prose(1, 200), 2: " ".join(near), 3: prose(3, 90), 4: prose(3, 90), 5: f"{prose(5, 60)} {ITEM} {prose(6, 60)}",
             6: "too short", 7: "again and again " * 50, 8: None, 9: "", 10: f"{prose(10, 40)} {' '.join(prose(1, 200).split()[20:90])} {prose(11, 40)}"}
    return found | {i: f"{prose(i, 80)}\n{FOOTER}" for i in range(20, 27)}


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, text, "en", "web", len(text or "")) for i, text in texts.items()],
                          "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(1, ITEM), (2, None)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def test_the_pipeline_packs_what_its_stages_keep(spark, tables):
    packed = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in packed} == {1, 3, 10, *range(20, 27)}
    assert all(sum(row.length for row in packed if row.doc_id == i) == next(r.doc_tokens for r in packed if r.doc_id == i) for i in (1, 3, 26))


def test_digests_of_texts_without_repeated_passages(spark, tables, texts):
    holders = defaultdict(list)
    split = {i: (text or "").split() for i, text in texts.items()}
    for i, words in split.items():
        for k in range(len(words) - 49):
            holders[tuple(words[k:k + 50])].append((i, k))
    gone = {(i, k + j) for held in holders.values() for i, k in held if i > min(held)[0] for j in range(50)}
    kept = {i: [word for k, word in enumerate(words) if (i, k) not in gone] for i, words in split.items()}
    expected = Counter((i, len(words), len(words) - len(kept[i]), digest(" ".join(kept[i]))) for i, words in split.items())
    assert sum(removed > 0 for _, _, removed, _ in expected) == 3
    assert Counter(map(tuple, queries.repeated_passages_removed(spark, tables).collect())) == expected


def test_digests_of_texts_without_shared_lines(spark, tables, texts):
    expected = Counter()
    for i, text in texts.items():
        lines = (text or "").split("\n")
        kept = [line for line in lines if line != FOOTER or i == 26]
        expected[i, len(lines), len(lines) - len(kept), digest("\n".join(kept))] += 1
    assert Counter(map(tuple, queries.shared_lines_removed(spark, tables).collect())) == expected
