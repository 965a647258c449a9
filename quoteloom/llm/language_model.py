"""Scores texts by a language model learned from the corpus itself.

Words used often enough form a vocabulary of bounded size, which the executors
get whole.  Context mixing forecasts each of them from the words before it (see
``context_mixing``); all other words share one sign there and are then told
apart by their uses, unknown words counting as one.

The counts of contexts grow with the corpus and never meet in one place: texts
are cut into blocks, each block asks for its distinct contexts in buckets, and
the task for a bucket joins the counts of all blocks and answers with forecasts.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.context_mixing import Vocabulary, keys_of, log10_probabilities
from quoteloom.llm.rows import written
from quoteloom.llm.words import scramble

FOLDS, HELD_OUT_FOLD = 7, 2
COMMON_SHARE = 1 / 1_000_000  # the vocabulary has at most 1 / COMMON_SHARE words
MIN_USES = 5
BLOCK_WORDS = 1 << 19
BUCKET_WORDS = 1 << 20  # there is a bucket of contexts for so many words of the corpus

_CODED = pa.schema([
    ("texts", pa.list_(pa.struct([("row", pa.int64()), ("doc_id", pa.int64()), ("held_out", pa.bool_()), ("n_tokens", pa.int64()),
                                  ("n_known", pa.int64()), ("base_score", pa.float64())]))),
    ("rare", pa.list_(pa.struct([("row", pa.int64()), ("learned", pa.int32()), ("word", pa.string()), ("times", pa.int64())]))),
    ("tested", pa.bool_()), ("rows", pa.list_(pa.int64())), ("starts", pa.list_(pa.int32())), ("words", pa.binary())])
_CODED_DDL = """texts array<struct<row: long, doc_id: long, held_out: boolean, n_tokens: long, n_known: long, base_score: double>>,
    rare array<struct<row: long, learned: int, word: string, times: long>>,
    tested boolean, rows array<long>, starts array<int>, words binary"""


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training; one without an id never is."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(FOLDS)) == HELD_OUT_FOLD, F.lit(False))


def _words(text: bytes | None) -> list[bytes]:
    return [*(text or b"").lower().split(), b"\n"]


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers, compressed byte place by byte place."""
    import zstandard

    return zstandard.compress(numbers.view(np.uint8).reshape(-1, numbers.itemsize).T.tobytes(), 1)


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    import zstandard

    size = np.dtype(kind).itemsize
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(data), np.uint8).reshape(size, -1).T).view(kind).ravel()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Words with their uses in training and in all documents."""
    counters = {False: Counter(), True: Counter()}

    def flush():
        for held, counter in counters.items():
            uses = np.fromiter(counter.values(), np.int64, len(counter))
            yield pa.RecordBatch.from_arrays(
                [pa.array(counter.keys(), pa.binary()).cast(pa.string()), pa.array(uses * (not held)), pa.array(uses)], ["word", "trained", "seen"])
            counter.clear()

    for batch in batches:
        for text, held in zip(batch.column("text").cast(pa.binary()), batch.column("held_out").to_pylist()):
            counters[held].update(_words(text.as_py()))
        if sum(map(len, counters.values())) > 400_000:
            yield from flush()
    yield from flush()


class _Coder:
    """Turns texts into blocks of word numbers, and blocks into the contexts they ask for."""

    def __init__(self, numbers: dict[bytes, int], vocabulary: Vocabulary, base: np.ndarray, buckets: int):
        self.numbers, self.vocabulary, self.base, self.buckets = numbers, vocabulary, base, buckets

    def blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Texts as word numbers, with what the vocabulary alone tells of them and their other words.

        A text of more than BLOCK_WORDS words is cut after every so many, and starts anew there.
        """
        rare_word = self.numbers[b""]
        known = self.vocabulary.trained > 0
        known[rare_word] = False
        for batch in batches:
            for tested in (False, True):
                texts, rare, rows, pieces, size = [], [], [], [], 0
                for row, doc_id, text, held in zip(*(batch.column(name) for name in ("row", "doc_id", "text", "held_out"))):
                    if held.as_py() != tested:
                        continue
                    words = _words((text.as_py() or "").encode())
                    numbers = np.fromiter(map(self.numbers.get, words, repeat(rare_word)), np.int32, len(words))
                    row = row.as_py()
                    texts.append((row, doc_id.as_py(), tested, len(words), int(known[numbers].sum()), float(self.base[numbers].sum())))
                    rare += [(row, int(not tested), word.decode(), times)
                             for word, times in Counter([words[i] for i in np.flatnonzero(numbers == rare_word)]).items()]
                    for at in range(0, len(numbers), BLOCK_WORDS):
                        rows.append(row)
                        pieces.append(numbers[at:at + BLOCK_WORDS])
                        size += len(pieces[-1])
                        if size >= BLOCK_WORDS:
                            yield _block(texts, rare, tested, rows, pieces)
                            texts, rare, rows, pieces, size = [], [], [], [], 0
                if pieces:
                    yield _block(texts, rare, tested, rows, pieces)

    def keys(self, words: bytes, starts: np.ndarray, tested: bool) -> np.ndarray:
        """The keys of all words of a block."""
        return keys_of(_unpacked(words, np.int32).astype(np.int64), starts, self.vocabulary.start, tested)

    def dealt(self, distinct: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The order in which distinct keys lie in buckets, and the bucket of each in that order."""
        bucket = scramble(self.vocabulary.contexts(distinct).astype(np.uint64)) % np.uint64(self.buckets)
        bucket = bucket.astype(np.min_scalar_type(self.buckets))  # small numbers are sorted in linear time
        order = np.argsort(bucket, kind="stable")
        return order, bucket[order].astype(np.int64)

    def ask(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """For each block and bucket, the keys and how often the block has them."""
        for batch in batches:
            for block, words, starts, tested in zip(*(batch.column(name) for name in ("block", "words", "starts", "tested"))):
                distinct, times = np.unique(self.keys(words.as_py(), starts.values.to_numpy(), tested.as_py()), return_counts=True)
                order, bucket = self.dealt(distinct)
                distinct, times = distinct[order], times[order].astype(np.int32)
                edges = [*np.flatnonzero(np.diff(bucket, prepend=-1)), len(bucket)]
                parts = list(zip(edges, edges[1:]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([block.as_py()] * len(parts), pa.int64()), pa.array(bucket[edges[:-1]]),
                     pa.array([_packed(np.diff(distinct[a:b], prepend=0)) for a, b in parts], pa.binary()),
                     pa.array([_packed(times[a:b]) for a, b in parts], pa.binary())], ["block", "bucket", "keys", "uses"])


def _block(texts: list, rare: list, tested: bool, rows: list[int], pieces: list[np.ndarray]) -> pa.RecordBatch:
    sizes = np.array([len(piece) for piece in pieces])
    values = (texts, rare, tested, rows, np.cumsum(sizes) - sizes, _packed(np.concatenate(pieces)))
    return pa.RecordBatch.from_arrays([pa.array([value], field.type) for field, value in zip(_CODED, values)], schema=_CODED)


def score_texts(documents: DataFrame) -> DataFrame:
    """One row per document with the log10 probabilities of its text.

    Columns: doc_id, held_out, n_tokens (its words and one end), n_known (those
    found in training texts), train_tokens (of the whole corpus), base_score
    (by add-one word counts alone) and score (by the model).
    Documents whose id falls into the held-out fold are not learned from.  Each
    word of the others is forecast from all its other uses.  A null text counts
    as empty; repeated rows count and are scored each.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text", held_out(F.col("doc_id")).alias("held_out"))
    lexicon = written(texts.select("text", "held_out").mapInArrow(_count_words, "word string, trained long, seen long")
                      .groupBy("word").agg(F.sum("trained").alias("trained"), F.sum("seen").alias("seen")), "language_model")
    everything = lexicon.agg(*[F.coalesce(F.sum(x), F.lit(0)) for x in (F.col("trained"), (F.col("trained") > 0).cast("long"), F.col("seen"))]).first()
    total, distinct, seen = map(int, everything)
    common = lexicon.where(F.col("seen") >= max(MIN_USES, math.ceil(COMMON_SHARE * seen))).toArrow()
    uses = {name: common.column(name).to_numpy() for name in ("trained", "seen")}
    rare_uses = total - int(uses["trained"].sum())
    rare_kinds = distinct - int((uses["trained"] > 0).sum())
    # The empty word stands for all that are not in the vocabulary.
    words = [*common.column("word").cast(pa.binary()).to_pylist(), b""]
    trained = np.append(uses["trained"], rare_uses)
    often = np.append(uses["seen"], max(1, seen - int(uses["seen"].sum())))
    order = np.lexsort((np.array(words, object), -often))
    vocabulary = Vocabulary(trained[order], often[order])
    base = np.log10((vocabulary.trained + 1) / (total + distinct + 1))
    numbers = {words[i]: place for place, i in enumerate(order)}
    base[numbers[b""]] = 0
    coder = lexicon.sparkSession.sparkContext.broadcast(_Coder(numbers, vocabulary, base, seen // BUCKET_WORDS + 1))

    coded = written(texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(lambda batches: coder.value.blocks(batches), _CODED_DDL)
                    .withColumn("block", F.monotonically_increasing_id()), "language_model")

    def answer(asked: pa.Table) -> pa.Table:
        keys = [np.cumsum(_unpacked(x.as_py(), np.int64)) for x in asked.column("keys")]
        times = np.concatenate([_unpacked(x.as_py(), np.int32) for x in asked.column("uses")])
        edges = np.cumsum([len(x) for x in keys])[:-1]
        distinct_keys, places = np.unique(np.concatenate(keys), return_inverse=True)
        learned = np.bincount(places, times).astype(np.int64) * (1 - (distinct_keys & 1))
        scores = log10_probabilities(distinct_keys, learned, coder.value.vocabulary).astype(np.float16)[places]
        return pa.table({"block": asked.column("block"), "bucket": asked.column("bucket"),
                         "scores": pa.array([_packed(part) for part in np.split(scores, edges)], pa.binary())})

    def add_up(block: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.sort_by("bucket")
        scores = np.concatenate([_unpacked(x.as_py(), np.float16) for x in answers.column("scores")]).astype(np.float64)
        starts = block.column("starts").combine_chunks().flatten().to_numpy()
        keys = coder.value.keys(block.column("words")[0].as_py(), starts, block.column("tested")[0].as_py())
        distinct, places = np.unique(keys, return_inverse=True)
        found = np.empty(len(distinct))
        found[coder.value.dealt(distinct)[0]] = scores
        return pa.table({"row": block.column("rows").combine_chunks().flatten(), "score": np.add.reduceat(found[places], starts)})

    blocks = coded.select("block", "tested", "rows", "starts", "words")
    answers = (blocks.mapInArrow(lambda batches: coder.value.ask(batches), "block long, bucket long, keys binary, uses binary")
               .groupBy("bucket").applyInArrow(answer, "block long, bucket long, scores binary"))
    forecast = blocks.groupBy("block").cogroup(answers.groupBy("block")).applyInArrow(add_up, "row long, score double")
    known = F.coalesce(F.col("trained"), F.lit(0))
    rare = (coded.select(F.inline("rare")).join(lexicon.select("word", "trained"), "word", "left").select(
        "row", F.when(known > 0, F.col("times")).otherwise(0).alias("n_known"),
        (F.col("times") * F.log10((known + 1) / F.lit(float(total + distinct + 1)))).alias("base_score"),
        (F.col("times") * F.log10((known + 1 - F.col("learned")) / F.lit(float(rare_uses + rare_kinds + 1)))).alias("score")))
    parts = (coded.select(F.inline("texts")).unionByName(rare, allowMissingColumns=True).unionByName(forecast, allowMissingColumns=True)
             .groupBy("row").agg(*[F.max(x).alias(x) for x in ("doc_id", "held_out")],
                                 *[F.sum(x).alias(x) for x in ("n_tokens", "n_known", "base_score", "score")]))
    return parts.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
