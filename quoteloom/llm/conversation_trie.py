"""Which beginnings conversations share, as the nodes of their prefix trie.

Conversations that start with the same turns can share the work of those turns,
such as a cache of a model's states.  Every distinct beginning is a node, with
the conversations that start with it and the text that sharing it saves.

Only digests of turns are sorted and grouped, never texts.  Equal conversations
are joined first.  Beginnings that very many conversations share form the top
of the trie: they are counted across the whole table.  Everything below them is
dealt by its first turn into shards of bounded size, each a double-array trie.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.llm.double_array import DoubleArray
from quoteloom.llm.rows import written

KEY = 16  # bytes that tell a turn, or a run of first turns, from others
SHARD_TURNS = 4096
SHARED_BY = 256  # more different conversations than this share a beginning at the top of the trie
TOP_NODES = 100_000  # the top has at most so many nodes, whatever the size of the table
_RUN_BYTES = 16 << 10
NO_ENDS = hashlib.sha256(b"").hexdigest()

_PATH = "path binary, chars array<int>, conv_id long, n long"
_RUNS = f"key binary, {_PATH}, ids string"
_PATHS = f"{_PATH}, ends string"
_TOP = "key binary, parent binary, depth long, chars int, conv_id long, n long, ends string"
_TAIL = f"bucket long, {_PATHS}, depth long, parent binary"
_NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
_SHARD_NODE = f"{_NODE}, parent binary"
_TOP_NODE = f"{_NODE}, key binary"

_TYPES = {"binary": pa.binary(), "array<int>": pa.list_(pa.int32()), "long": pa.int64(), "int": pa.int32(), "string": pa.string()}


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def _batches(rows: Iterable[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    fields = [field.split(" ") for field in schema.split(", ")]
    for some in batched(rows, 4096):
        yield pa.RecordBatch.from_arrays([pa.array(column, _TYPES[kind]) for column, (_, kind) in zip(zip(*some), fields)],
                                         [name for name, _ in fields])


def _table(rows: list[tuple], schema: str) -> pa.Table:
    empty = pa.schema([(name, _TYPES[kind]) for name, kind in (field.split(" ") for field in schema.split(", "))])
    return pa.Table.from_batches(_batches(rows, schema), schema=empty)


def _beginnings(path: bytes) -> Iterator[bytes]:
    """Keys of the first 1, 2, ... turns of a path."""
    digest = hashlib.md5(usedforsecurity=False)
    for at in range(0, len(path), KEY):
        digest.update(path[at:at + KEY])
        yield digest.copy().digest()


def _join_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each run of equal conversations, with their ids as text; long runs are cut."""
    def runs():
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            ids, size, first = [], 0, None
            for row in rows:
                first = first or row
                ids.append(str(row[3]))
                size += len(ids[-1])
                if size > _RUN_BYTES:
                    yield (*first, len(ids), ",".join(ids))
                    ids, size, first = [], 0, None
            if ids:
                yield (*first, len(ids), ",".join(ids))

    return _batches(runs(), _RUNS)


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each distinct conversation, with its copies' number and a digest of their ids."""
    def paths():
        for _, rows in groupby(_rows(batches), itemgetter(0)):
            digest, total, first = hashlib.sha256(), 0, None
            for row in rows:
                digest.update(("," * (first is not None) + row[5]).encode())
                first = first or row
                total += row[4]
            yield (*first[1:4], total, digest.hexdigest())

    return _batches(paths(), _PATHS)


def _distinct_paths(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Distinct conversations as digests of their turns, in a written table."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(" "), role, text).cast("binary")))
    entry = F.struct("turn", digest.alias("digest"), F.length(text).alias("chars"))
    entries = turns.select("conv_id", entry.alias("entry"))
    if conversations is not None:
        entries = entries.unionByName(conversations.select("conv_id", F.lit(None).alias("entry")))
    ordered = entries.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("entry")).alias("entries"))
    path = F.aggregate("entries.digest", F.lit(b""), lambda path, digest: F.concat(path, digest))
    paths = written(ordered.select(path.alias("path"), F.col("entries.chars").alias("chars"), "conv_id")
                    .select(F.unhex(F.md5("path")).alias("key"), "path", "chars", "conv_id"), "conversation_trie/paths")
    # Dealt by key and id, so that many equal conversations are shared out among tasks.
    runs = paths.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(_join_copies, _RUNS)
    return written(runs.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(_join_runs, _PATHS), "conversation_trie/distinct")


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """Nodes of one shard.  The first symbol of a path stands for its whole beginning, which other shards' tops hold."""
    rows = list(_rows(shard.to_batches()))
    paths = [[path[at:at + KEY] for at in range(0, len(path), KEY)] for _, path, *_ in rows]
    trie = DoubleArray(paths)
    size = len(trie.check)
    smallest, count, saved, leaves, children = [None] * size, [0] * size, [0] * size, [0] * size, [0] * size
    depths, chars, ends, above = [0] * size, [0] * size, [NO_ENDS] * size, [None] * size
    for path, (_, _, lengths, conv_id, n, end, depth, parent) in zip(paths, rows):
        node = 0
        for node, length in zip(trie.walk(path), lengths):
            depth += 1
            depths[node], chars[node] = depth, length
            above[node], parent = parent, None
            count[node] += n
            smallest[node] = conv_id if smallest[node] is None else min(smallest[node], conv_id)
        ends[node] = end
    for node in reversed(trie.nodes[1:]):
        leaves[node] = leaves[node] or 1
        saved[node] += (count[node] - 1) * chars[node]
        parent = trie.check[node]
        leaves[parent] += leaves[node]
        saved[parent] += saved[node]
        children[parent] += 1
    return _table([(smallest[node], depths[node], smallest[trie.check[node]], count[node], children[node], leaves[node], saved[node],
                    ends[node], above[node]) for node in trie.nodes[1:]], _SHARD_NODE)


def _top_nodes(top: pa.Table) -> pa.Table:
    """Adds up what lies below each node of the top, from the deepest to the root."""
    rows = sorted(top.to_pylist(), key=itemgetter("depth"), reverse=True)
    nodes = {row["key"]: row for row in rows}
    for row in rows:
        row["n_leaves"] = row["n_leaves"] or 1
        row["saved_tokens"] += (row["n"] - 1) * row["chars"]
        if row["depth"]:
            parent = nodes[row["parent"]]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    return _table([(row["conv_id"], row["depth"], nodes[row["parent"]]["conv_id"] if row["depth"] else None, row["n"], row["n_children"],
                    row["n_leaves"], row["saved_tokens"], row["ends"] or NO_ENDS, row["key"]) for row in rows], _TOP_NODE)


def shared_beginnings(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS, shared_by: int = SHARED_BY) -> DataFrame:
    """One row per distinct beginning (node) of the conversations in ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (the smallest id that starts so), depth (its number of
    turns), parent_conv_id, n_convs, n_children, n_leaves (childless nodes at or
    below it), saved_tokens (characters of last turns that sharing saves, summed
    at or below it) and ends_sha256 (SHA-256 of the ascending ids, joined by
    commas, of the conversations that end here).

    Turns are ordered by ``turn``, null first; equal ones by their content.
    Null roles and texts count as empty.  ``conversations`` may add ids without
    turns, which belong to the root alone.  Rows without a conv_id belong to no
    conversation, an empty table gives no rows, further columns are not read.
    One conversation's turns, some 24 bytes each, must fit into a task.
    """
    paths = _distinct_paths(turns, conversations)
    total = paths.agg(F.sum(F.size("chars"))).first()[0] or 0
    limit = max(shared_by, total // TOP_NODES)
    shards = total // shard_turns + 1

    def all_beginnings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(((key,) for path, in _rows(batches) for key in _beginnings(path)), "key binary")

    # No more than TOP_NODES keys of 16 bytes: each stands for over ``limit`` turns of its own depth.
    shared = paths.select("path").mapInArrow(all_beginnings, "key binary").groupBy("key").count().where(F.col("count") > limit)
    top_keys = frozenset(bytes(row.key) for row in shared.select("key").collect())

    def passed_top(path: bytes) -> Iterator[bytes]:
        """Keys of a path's beginnings as far as they lie in the top, the root's first, then the next one if any."""
        yield b""
        for key in _beginnings(path):
            yield key
            if key not in top_keys:
                return

    def to_top(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for path, chars, conv_id, n, ends in _rows(batches):
                parent = None
                for depth, key in enumerate(passed_top(path)):
                    if depth and key not in top_keys:
                        break
                    yield key, parent, depth, chars[depth - 1] if depth else 0, conv_id, n, ends if depth == len(chars) else None
                    parent = key
        return _batches(rows(), _TOP)

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows():
            for path, chars, conv_id, n, ends in _rows(batches):
                *above, first = passed_top(path)
                if above and first not in top_keys:
                    depth = len(above) - 1
                    bucket = int.from_bytes(first[:7]) % shards
                    yield bucket, first + path[(depth + 1) * KEY:], chars[depth:], conv_id, n, ends, depth, above[-1]
        return _batches(rows(), _TAIL)

    lower = written(paths.mapInArrow(to_shards, _TAIL).groupBy("bucket").applyInArrow(_shard_nodes, _SHARD_NODE), "conversation_trie/shards")
    below = lower.where("parent IS NOT NULL").groupBy(F.col("parent").alias("key")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    counted = paths.mapInArrow(to_top, _TOP).groupBy("key", "parent", "depth", "chars").agg(
        F.min("conv_id").alias("conv_id"), F.sum("n").alias("n"), F.max("ends").alias("ends"))
    top = written(counted.join(below, "key", "left").na.fill(0, ["n_children", "n_leaves", "saved_tokens"])
                  .groupBy().applyInArrow(_top_nodes, _TOP_NODE), "conversation_trie/top")

    columns = [field.split(" ")[0] for field in _NODE.split(", ")]
    parents = F.broadcast(top.select(F.col("key").alias("parent"), F.col("conv_id").alias("top_conv_id")))  # at most TOP_NODES rows
    return top.select(columns).unionByName(
        lower.join(parents, "parent", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id")).select(columns))
