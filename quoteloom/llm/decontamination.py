"""Finds benchmark items inside documents, with DataFrame functions alone.

A window as long as an item is laid wherever a document shares a five-word
shingle with it; without one, it could not be similar.  Windows and items get
64-bit SimHash fingerprints of their shingles.  A fingerprint is cut into eight
bytes, and each item is filed under all bytes that differ from its own in at
most two bits: fingerprints within 23 bits must then meet in some byte.  Pairs
within the radius are confirmed by the exact similarity of their shingle bags.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.rows import NO_ID, rank_of, text_digest, written

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
RADIUS = 23  # what the blocks guarantee; shingle bags of similarity 0.8 differ in 10 of 64 bits on average
NEAR_BYTES = [mask for mask in range(256) if mask.bit_count() <= 2]
BLOCK_SHINGLES = 500_000


def _word_hashes(text: Column) -> Column:
    words = F.array_remove(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), "")
    return F.transform(words, lambda word: F.xxhash64(word))


def _shingles(words: Column) -> Column:
    """Hashes of the five-word shingles of an array of word hashes; none if there are fewer words."""
    last = F.size(words) - SHINGLE_WORDS
    each = F.transform(F.sequence(F.lit(0), F.greatest(last, F.lit(0))),
                       lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(SHINGLE_WORDS)]))
    return F.when(last >= 0, each).otherwise(F.array().cast("array<long>"))


def _fingerprint(shingles: Column) -> Column:
    """SimHash: a bit is set if most shingles, each as often as it occurs, have it set."""
    def bit(i: int) -> Column:
        votes = F.aggregate(shingles, F.lit(0), lambda total, x: total + F.shiftright(x, i).bitwiseAND(F.lit(1)).cast("int"))
        return F.when(2 * votes > F.size(shingles), F.lit(1 << i if i < 63 else -(1 << 63))).otherwise(F.lit(0))
    return reduce(lambda a, b: a.bitwiseOR(b), [bit(i) for i in range(64)])


def _bytes(fingerprint: Column) -> Column:
    return F.array(*[F.shiftright(fingerprint, 8 * i).bitwiseAND(F.lit(255)).cast("int") for i in range(8)])


def _similarity(left: Column, right: Column) -> Column:
    """Weighted Jaccard similarity of two bags of shingles."""
    def times(bag: Column, value: Column) -> Column:
        return F.size(F.filter(bag, lambda x: x == value))
    common = F.aggregate(F.array_intersect(left, right), F.lit(0), lambda total, x: total + F.least(times(left, x), times(right, x)))
    return common / (F.size(left) + F.size(right) - common)


def find_benchmark_items(documents: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """Per document and item found in it: rank (the document's id), digest of its text, item_id, first_word, similarity.

    ``first_word`` is where the most similar window starts.  Null texts and
    items under five words match nothing; an item without an id is reported
    with a null one.  The benchmark is compared in blocks of at most
    ``BLOCK_SHINGLES`` shingles or one item, so what is broadcast stays small.
    """
    items = written(
        benchmark.where("text is not null").select("item_id", _word_hashes(F.col("text")).alias("words"))
        .select("item_id", F.size("words").alias("length"), _shingles(F.col("words")).alias("item_shingles"))
        .where(F.size("item_shingles") > 0).withColumn("item_print", _fingerprint(F.col("item_shingles")))
        .withColumn("item", F.monotonically_increasing_id()), "decontamination")
    places = items.select("length", F.posexplode("item_shingles").alias("offset", "shingle")).distinct()
    blocks = places.count() // BLOCK_SHINGLES + 1

    texts = documents.where("text is not null").select(
        rank_of(F.col("doc_id")).alias("rank"), text_digest(F.col("text")).alias("digest"), "text")
    # Only ids, digests and places go with each shingle: a long text must not be copied for every word of it.
    # Outer generators keep Spark from testing beforehand whether an array is empty, which hashes all words for each of them.
    shingles = (texts.withColumn("words", _word_hashes(F.col("text")))
                .select("rank", "digest", F.size("words").alias("n_words"), _shingles(F.col("words")).alias("shingles"))
                .select("rank", "digest", "n_words", F.posexplode_outer("shingles").alias("place", "shingle")))
    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("offset"), F.col("n_words") - F.col("length")))
    found = [
        shingles.join(F.broadcast(places.where(F.pmod(F.xxhash64("shingle"), F.lit(blocks)) == block)), "shingle")
        .select("rank", "digest", start.alias("first_word"), "length")
        for block in range(blocks)]
    laid = written(reduce(DataFrame.unionByName, found).distinct().groupBy("rank", "digest").agg(
        F.collect_list(F.struct("first_word", "length")).alias("laid")), "decontamination")
    cut = F.transform("laid", lambda at: F.struct(
        at["first_word"].alias("first_word"), at["length"].alias("length"), F.slice("words", at["first_word"] + 1, at["length"]).alias("window")))
    windows = written(
        texts.join(laid, ["rank", "digest"]).dropDuplicates(["rank", "digest"])
        .select("rank", "digest", "laid", _word_hashes(F.col("text")).alias("words"))
        .select("rank", "digest", F.inline_outer(cut)).withColumn("shingles", _shingles(F.col("window"))).drop("window")
        .withColumn("print", _fingerprint(F.col("shingles"))), "decontamination")

    filed = items.select("item", "length", F.posexplode(_bytes(F.col("item_print"))).alias("byte", "value")).select(
        "item", "length", "byte", F.explode(F.transform(F.array(*map(F.lit, NEAR_BYTES)), lambda mask: mask.bitwiseXOR(F.col("value")))).alias("value"))
    key = ["rank", "digest", "first_word", "length"]
    near = (windows.select(*key, F.posexplode(_bytes(F.col("print"))).alias("byte", "value"))
            .join(filed, ["length", "byte", "value"]).select(*key, "item").distinct())
    compared = (near.join(windows, key).join(items.drop("length"), "item")
                .where(F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                .withColumn("similarity", _similarity(F.col("shingles"), F.col("item_shingles")))
                .where(F.col("similarity") >= min_similarity))
    best = F.max(F.struct("similarity", (-F.col("first_word")).alias("place"))).alias("best")
    return compared.groupBy("rank", "digest", "item", "item_id").agg(best).select(
        "rank", "digest", "item_id", (-F.col("best.place")).alias("first_word"), "best.similarity")


def benchmark_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row per document and benchmark item in it: doc_id, item_id, first_word, similarity."""
    return find_benchmark_items(documents, benchmark).select(
        F.when(F.col("rank") != NO_ID, F.col("rank")).alias("doc_id"), "item_id", "first_word", "similarity")


def without_benchmark_items(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows whose texts hold no benchmark item, unchanged."""
    found = find_benchmark_items(documents, benchmark).select("rank", "digest").distinct()
    rows = documents.select(rank_of(documents["doc_id"]).alias("rank"), text_digest(documents["text"]).alias("digest"),
                            F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    return rows.join(found, ["rank", "digest"], "left_anti").select("row.*")
