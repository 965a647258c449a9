"""Classes of near-duplicate documents.

Exact copies are folded into one text first.  The others get weighted MinHash
signatures of their bags of five-word shingles, cut into bands.  Texts that
agree in a band are compared with the first text of that bucket and with their
neighbours in it when it is sorted by the registers that follow the band, so
the number of comparisons grows with the rows of a bucket, not with their
pairs.  A comparison takes the exact similarity of the two whole texts, and
linked texts form a class.

Buckets are then searched once more for links between classes: each text is
compared with the one of another class that its signature likes best among the
nearest rows of the sorted bucket.

That leaves few classes, but may still miss links.  So in the end all texts of a
bucket that are in different classes are compared by their signatures, and every
pair that may be similar gets the exact check.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.bag_minhash import bags, signatures, similarities
from quoteloom.llm.components import connected_components
from quoteloom.llm.rows import NO_ID, rank_of, text_digest, written
from quoteloom.llm.words import scramble, slices

MIN_SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 32, 4  # at the least similarity, one pair in twenty million shares no band

NEAREST_ROWS = 256
MARGIN = 0.08  # a signature's estimate is off by 0.035 on average
TILE_TEXTS, TILE_BYTES = 1024, 8 << 20  # of each side of a cell, on average
MISSED_SHARE = 1e-6  # of the pairs at the least similarity, by the last comparison of signatures

_SIGNED = "rank long, digest binary, codes binary, bands array<struct<band: long, place: long>>"


def band_keys(registers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per signature and band: a key of its registers, and a place by the eight registers that follow."""
    codes = scramble(registers.view(np.uint64))
    bands = codes.reshape(len(codes), BANDS, BAND_REGISTERS) * np.arange(1, 2 * BAND_REGISTERS, 2, dtype=np.uint64)
    keys = scramble(scramble(bands.sum(axis=2)) + np.arange(BANDS, dtype=np.uint64))
    follow = (np.arange(BANDS)[:, None] * BAND_REGISTERS + BAND_REGISTERS + np.arange(8)) % codes.shape[1]
    places = np.ascontiguousarray((codes >> np.uint64(56)).astype(np.uint8)[:, follow]).view(">u8")[:, :, 0]
    return keys.view(np.int64), places.astype(np.uint64).view(np.int64)


def least_agreement(similarity: float, registers: int = BANDS * BAND_REGISTERS) -> int:
    """In how many registers two texts of this similarity agree at least, but for ``MISSED_SHARE`` of such pairs."""
    below, count = 0.0, 0
    while True:
        below += math.comb(registers, count) * similarity ** count * (1 - similarity) ** (registers - count)
        if below > MISSED_SHARE or count == registers:
            return count
        count += 1


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        at = 0
        for texts in slices(batch.column("text")):
            registers = signatures(texts, BANDS * BAND_REGISTERS)
            keys, places = band_keys(registers)
            has_words = np.isfinite(registers[:, 0])
            pairs = pa.StructArray.from_arrays([pa.array(keys[has_words].ravel()), pa.array(places[has_words].ravel())], ["band", "place"])
            offsets = np.concatenate(([0], np.cumsum(has_words * BANDS)))
            yield pa.RecordBatch.from_arrays(
                [batch.column("rank")[at:at + len(texts)], batch.column("digest")[at:at + len(texts)],
                 pa.array([row.tobytes() for row in (scramble(registers.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs)], ["rank", "digest", "codes", "bands"])
            at += len(texts)


def _neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pairs of adjacent rows with the same band."""
    band, node = np.empty(0, np.int64), np.empty(0, np.int64)
    for batch in batches:
        band = np.append(band, batch.column("band").to_numpy())
        node = np.append(node, batch.column("node").to_numpy())
        same = band[1:] == band[:-1]
        yield pa.RecordBatch.from_arrays([pa.array(node[:-1][same]), pa.array(node[1:][same])], ["left", "right"])
        band, node = band[-1:], node[-1:]


def _best_of_other_classes(least: float):
    """Pairs of each row with the most similar row of another class among the nearest ones of its bucket."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            codes = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(batch.num_rows, -1)
            new = [*(batch.column(name).to_numpy() for name in ("band", "node", "class")), codes]
            band, node, group, codes = new if held is None else [np.concatenate(both) for both in zip(held, new)]
            best, partner = np.full(len(node), least), np.full(len(node), -1)
            for step in range(1, min(NEAREST_ROWS, len(node) - 1) + 1):
                near = np.flatnonzero(band[step:] == band[:-step])
                if not len(near):
                    break
                near = near[group[near] != group[near + step]]
                alike = (codes[near] == codes[near + step]).mean(axis=1)
                for one, other in ((near, near + step), (near + step, near)):
                    better = alike > best[one]
                    best[one[better]], partner[one[better]] = alike[better], other[better]
            found = np.flatnonzero(partner >= 0)
            yield pa.RecordBatch.from_arrays([pa.array(node[found]), pa.array(node[partner[found]])], ["left", "right"])
            held = [column[-NEAREST_ROWS:] for column in (band, node, group, codes)]

    return pairs


def _cells(classed: DataFrame) -> DataFrame:
    """The rows of buckets with several classes, dealt into cells of limited size, of which most buckets need only one.

    Any two rows of a bucket meet in a cell, unless both are of its largest class.
    """
    sizes = classed.groupBy("band", "class").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"))
    parts = lambda size, length: F.ceil(F.greatest(size / TILE_TEXTS, length / TILE_BYTES))
    buckets = written(sizes.groupBy("band").agg(F.sum("size").alias("size"), F.sum("bytes").alias("bytes"),
                                                F.max(F.struct("size", "class", "bytes")).alias("largest"))
                      .where("size > largest.size")
                      .select("band", F.col("largest.class").alias("largest"), parts(F.col("size"), F.col("bytes")).alias("columns"),
                              parts(F.col("size") - F.col("largest.size"), F.col("bytes") - F.col("largest.bytes")).alias("lines")), "near_duplicates")
    place = F.xxhash64("node")
    line, column = F.pmod(place, "lines"), F.pmod(place, "columns")
    in_column = F.transform(F.sequence(F.lit(0).cast("long"), F.col("lines") - 1), lambda i: i * F.col("columns") + column)
    in_line = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: line * F.col("columns") + j)
    cells = F.when(F.col("class") == F.col("largest"), in_column).otherwise(F.array_union(in_column, in_line))
    return (classed.join(buckets, "band").select("band", "node", "class", F.explode(cells).alias("cell"))
            .select(F.xxhash64("band", "cell").alias("cell"), "band", "node", "class"))


def _alike(cell: np.ndarray, group: np.ndarray, codes: np.ndarray, least: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places of all pairs of rows of a cell that are in different classes and whose signatures agree in enough registers."""
    near, step = np.arange(len(cell)), 0
    while len(near):
        step += 1
        near = near[near + step < len(cell)]
        near = near[cell[near] == cell[near + step]]
        apart = near[group[near] != group[near + step]]
        found = apart[np.count_nonzero(codes[apart] == codes[apart + step], axis=1) >= least]
        if len(found):
            yield found, found + step


def _code_rows(column: pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.uint8).reshape(len(column), -1)


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[list[np.ndarray]]:
    """Columns cell, band, node, class, codes and keys of sorted rows, cut between cells only."""
    held = None
    for batch in batches:
        new = [*(batch.column(name).to_numpy() for name in ("cell", "band", "node", "class")), _code_rows(batch.column("codes")),
               batch.column("keys").flatten().to_numpy().reshape(-1, BANDS)]
        rows = new if held is None else [np.concatenate(both) for both in zip(held, new)]
        whole = np.searchsorted(rows[0], rows[0][-1]) if len(rows[0]) else 0
        yield [column[:whole] for column in rows]
        held = [column[whole:] for column in rows]
    if held is not None:
        yield held


def _paired(least: int):
    """The rows with a similar signature of another class in their cell, each once.

    A pair that shares several buckets counts in the one with the smallest key.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell, band, node, group, codes, keys in _whole_cells(batches):
            paired = np.zeros(len(node), bool)
            for one, other in _alike(cell, group, codes, least):
                new = ~(paired[one] & paired[other])
                one, other = one[new], other[new]
                elsewhere = ((keys[one] == keys[other]) & (keys[one] < band[one, None])).any(axis=1)
                paired[one[~elsewhere]] = paired[other[~elsewhere]] = True
            yield pa.RecordBatch.from_arrays([pa.array(cell[paired]), pa.array(node[paired])], ["cell", "node"])

    return found


def _similar(pairs: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """The pairs whose whole texts are similar, written."""
    @F.arrow_udf("double")
    def alike(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array(similarities(zip(left.cast(pa.binary()).to_pylist(), right.cast(pa.binary()).to_pylist())), pa.float64())

    pairs = (pairs.select(F.least("left", "right").alias("left"), F.greatest("left", "right").alias("right"))
             .where("left < right").distinct())
    compared = (pairs.join(texts.select(F.col("node").alias("left"), F.col("text").alias("left_text")), "left")
                .join(texts.select(F.col("node").alias("right"), F.col("text").alias("right_text")), "right")
                .select("left", "right", alike("left_text", "right_text").alias("similarity")))
    return written(compared.where(F.col("similarity") >= min_similarity).select("left", "right"), "near_duplicates")


def _links_of_cell(min_similarity: float):
    """Links between the classes of a cell, by the exact similarity of each text to all texts of other classes at once."""
    def links(cell: pa.Table) -> pa.Table:
        classes, sizes = np.unique(cell["class"].to_numpy(), return_counts=True)
        size = sizes[np.searchsorted(classes, cell["class"].to_numpy())]
        cell = cell.take(np.lexsort((cell["class"].to_numpy(), size)))  # the largest class last: its texts are not compared with each other
        node, group = cell["node"].to_numpy(), cell["class"].to_numpy().copy()
        found_bags, at = [], 0
        for texts in slices(cell["text"].combine_chunks()):
            keys, owner, weight = bags(texts)
            found_bags.append((keys, owner + at, weight))
            at += len(texts)
        keys, owner, weight = (np.concatenate(column) for column in zip(*found_bags))
        total = np.bincount(owner, weight, len(node)).astype(int)
        _, number, uses = np.unique(keys, return_inverse=True, return_counts=True)
        shared = uses[number] > 1
        number, owner, weight = number[shared], owner[shared], weight[shared]
        starts = np.searchsorted(owner, np.arange(len(node) + 1))
        held, found = np.zeros(len(uses), int), []
        for i in range(len(node) - 1):
            if (group[i + 1:] == group[i]).all():
                continue
            own, later = slice(starts[i], starts[i + 1]), slice(starts[i + 1], None)
            held[number[own]] = weight[own]
            sums = np.concatenate(([0], np.cumsum(np.minimum(held[number[later]], weight[later]))))
            held[number[own]] = 0
            common = np.diff(sums[starts[i + 1:] - starts[i + 1]])
            for j in i + 1 + np.flatnonzero(common / (total[i] + total[i + 1:] - common) >= min_similarity):
                if group[j] != group[i]:
                    found.append((node[i], node[j]))
                    group[group == group[j]] = group[i]
        lefts, rights = zip(*found) if found else ((), ())
        return pa.table({"left": pa.array(lefts, pa.int64()), "right": pa.array(rights, pa.int64())})

    return links


def _missed_links(classed: DataFrame, signed: DataFrame, texts: DataFrame, min_similarity: float) -> DataFrame:
    """Links between different classes of a bucket, from all pairs whose signatures may be of similar texts.

    In a dense group of texts that are alike but not similar enough such pairs
    grow with the square of its size, so they never become rows: signatures only
    say which texts of a cell have a partner there, and those are sent once to be compared.
    """
    cells = written(_cells(classed), "near_duplicates")
    dealt = cells.join(signed, "node").select("cell", "band", "node", "class", "codes", "keys").repartition("cell").sortWithinPartitions("cell")
    paired = written(dealt.mapInArrow(_paired(least_agreement(min_similarity)), "cell long, node long"), "near_duplicates")
    rows = paired.join(classed.select("node", "class").distinct(), "node").join(texts, "node")
    return written(rows.groupBy("cell").applyInArrow(_links_of_cell(min_similarity), "left long, right long"), "near_duplicates")


def _joined(components: DataFrame, links: DataFrame) -> DataFrame:
    return components.select(F.col("node").alias("left"), F.col("component").alias("right")).unionByName(links)


def similar_components(texts: DataFrame, signed: DataFrame, min_similarity: float) -> DataFrame:
    """Per linked text (``node``) its component under similarity; copies of a text take part once."""
    first = signed.groupBy("digest").agg(F.min(F.struct("rank", "node", "bands", "codes")).alias("first"))
    rows = first.select("first.node", F.inline("first.bands"))
    buckets = rows.groupBy("band").agg(F.min("node").alias("center"), F.count("*").alias("size")).where("size > 1")
    shared = written(rows.join(buckets.drop("size"), "band"), "near_duplicates")
    order = ["band", "place", "node"]
    neighbours = (shared.repartitionByRange(*order).sortWithinPartitions(*order)
                  .select("band", "node").mapInArrow(_neighbours, "left long, right long"))
    involved = written(shared.select("node").distinct().join(signed.select("node", "rank", "digest", "codes", F.col("bands.band").alias("keys")), "node"), "near_duplicates")
    # These ids grow with the corpus, so they are never broadcast.  Only rows without an id, or with a repeated one, can match twice.
    texts = written(texts.where("text is not null").select("rank", "digest", "text")
                    .join(involved.select("rank", "digest", "node").hint("merge"), ["rank", "digest"])
                    .groupBy("rank", "digest").agg(F.first("node").alias("node"), F.first("text").alias("text")).select("node", "text"), "near_duplicates")
    links = _similar(shared.select(F.col("center").alias("left"), F.col("node").alias("right")).unionByName(neighbours), texts, min_similarity)
    for last in (False, True):
        components = connected_components(links)
        classes = involved.join(components, "node", "left").select("node", F.coalesce("component", "node").alias("class"), "codes")
        if last:
            break
        # Range partitions read their input twice, so the join is written first.
        classed = written(shared.select(*order).join(classes, "node"), "near_duplicates")
        pairs = (classed.repartitionByRange(*order).sortWithinPartitions(*order).select("band", "node", "class", "codes")
                 .mapInArrow(_best_of_other_classes(min_similarity - MARGIN), "left long, right long"))
        links = _joined(components, _similar(pairs, texts, min_similarity))
    lengths = texts.select("node", F.octet_length("text").alias("bytes"))
    classed = written(shared.select("band", "node").join(classes.select("node", "class"), "node").join(lengths, "node"), "near_duplicates")
    more = _missed_links(classed, involved.select("node", "codes", "keys"), texts, min_similarity)
    return components if more.isEmpty() else connected_components(_joined(components, more))


def duplicate_classes(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: ``rank`` (its id), ``digest`` of its text and ``class``, the smallest id in its class.

    Texts with fewer than five words are compared as one shingle.  Empty texts
    are copies of each other; a null text is a class of its own.
    """
    texts = documents.select(rank_of(F.col("doc_id")).alias("rank"), "text", text_digest(F.col("text")).alias("digest"))
    # Texts are linked by numbers of their own, since documents without an id, or with a repeated one, can differ.
    signed = written(texts.where("text is not null").mapInArrow(_signed, _SIGNED).withColumn("node", F.monotonically_increasing_id()), "near_duplicates")
    components = similar_components(texts, signed, min_similarity)
    firsts = signed.groupBy("digest").agg(F.min(F.struct("rank", "node")).alias("first")).select("digest", "first.*")
    members = written(firsts.join(components, "node", "left").select("digest", "rank", F.coalesce("component", "node").alias("component")), "near_duplicates")
    smallest = written(members.groupBy("component").agg(F.min("rank").alias("class")), "near_duplicates")
    classes = members.join(smallest, "component").select("digest", "class")
    return (signed.select("rank", "digest").join(classes, "digest")
            .unionByName(texts.where("text is null").select("rank", "digest", F.col("rank").alias("class"))))


def find_near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One row per document: doc_id and class_id, the smallest doc_id among its near-duplicates."""
    def shown(name):
        return F.when(F.col(name) != NO_ID, F.col(name))
    return duplicate_classes(documents, min_similarity).select(shown("rank").alias("doc_id"), shown("class").alias("class_id"))


def without_near_duplicates(documents: DataFrame, min_similarity: float = MIN_SIMILARITY) -> DataFrame:
    """One document of each class, the one with the smallest id, with all its columns.

    Documents without an id stay unless they copy one that has an id; repeated rows stay once.
    """
    kept = duplicate_classes(documents, min_similarity).where("rank = class").select("rank", "digest").distinct()
    rows = documents.select(rank_of(documents["doc_id"]).alias("rank"), text_digest(documents["text"]).alias("digest"),
                            F.struct(*[documents[c] for c in documents.columns]).alias("row"))
    matches = rows["rank"].eqNullSafe(kept["rank"]) & rows["digest"].eqNullSafe(kept["digest"])
    return rows.join(kept, matches, "left_semi").dropDuplicates(["rank", "digest"]).select("row.*")
