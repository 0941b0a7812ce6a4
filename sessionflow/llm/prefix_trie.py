"""Prefix trie of conversations: which openings they share, and what sharing them saves.

A node stands for a sequence of first turns; its members are the conversations
that start with it. Training or serving code can then encode a shared opening
once instead of once per conversation.

Conversations are range-partitioned in the order of their turns, so the members
of a node lie side by side. A node can only reach into a second shard if it lies
on the path of a splitter between two shards. The trie of the splitter paths is
small and is sent to all tasks. Each task walks through its sorted shard once,
with only the current path in memory, and finishes all other nodes; for nodes of
the splitter trie it reports sums, which are combined afterwards. Equal
conversations are ordered by id, so even these spread over many shards.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, text_function
from sessionflow.llm.near_texts import stored

#: Bytes that stand for a turn, and turns of a splitter; conversations that agree in more turns share a shard.
KEY, SPLITTER_TURNS = 16, 64
#: Conversations of a shard at least, shards at most, and sampled conversations for each shard.
SHARD, SHARDS, SAMPLED = 1000, 4096, 8
WORD = r"[^\x20\x09-\x0D]+"

WALKED = ("conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
          "saved_tokens long, words long, splitter_node int, splitter_parent int, ends array<long>")
NODES = "conv_id long, depth int, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"


def nested_turns(turns: DataFrame, id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One row (conv_id, turns) per conversation of a table with one row per turn.

    Turns are ordered by number, null first, then by role and text; repeated rows
    are repeated turns. A null role or text becomes empty. Rows without an id are
    left out.
    """
    filled = lambda name: F.coalesce(F.col(quoted(name)), F.lit(""))
    row = F.struct(F.col(quoted(turn)).alias("turn"), filled(role).alias("role"), filled(text).alias("text"))
    grouped = turns.where(F.col(quoted(id)).isNotNull()).groupBy(F.col(quoted(id)).cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list(row)).alias("turns"))
    return grouped.select("conv_id", F.transform("turns", lambda t: F.struct(
        t["role"].alias("role"), t["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a path of turn keys and the number of words of each turn."""
    filled = lambda value: F.coalesce(value, F.lit(""))
    key = lambda t: F.md5(F.concat(F.octet_length(filled(t["role"])).cast("string"), F.lit(":"),
                                   filled(t["role"]), filled(t["text"])))
    turns = F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>"))
    return conversations.where("conv_id is not null").select(
        "conv_id", F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"),
        F.transform(turns, lambda t: F.regexp_count(filled(t["text"]), F.lit(WORD))).alias("words"))


def _splitters(paths: DataFrame, total: int) -> list[tuple[bytes, int]]:
    """Paths and ids that part the ordered conversations into shards of about equal size."""
    shards = min(SHARDS, total // SHARD)
    if shards < 2:
        return []
    longest, share = SPLITTER_TURNS * KEY, int(min(1.0, SAMPLED * shards / total) * (1 << 30))
    sample = paths.where(F.pmod(F.xxhash64("conv_id", "path"), F.lit(1 << 30)) < share)
    rows = sample.select(F.substring("path", 1, longest).alias("path"),
                         F.when(F.octet_length("path") <= longest, F.col("conv_id")).alias("conv_id")).collect()
    # A path that is cut short stands before all conversations that go on from there.
    found = sorted((bytes(r.path), -(1 << 63) if r.conv_id is None else r.conv_id) for r in rows)
    return sorted({found[len(found) * i // shards] for i in range(1, shards)}) if found else []


def _splitter_trie(splitters: list[tuple[bytes, int]]) -> tuple[dict[tuple[int, bytes], int], list[int]]:
    """Numbers of the nodes on splitter paths by parent and turn key, and each node's parent; the root is 0."""
    numbers, parents = {}, [-1]
    for path, _ in splitters:
        node = 0
        for at in range(0, len(path), KEY):
            step = node, path[at:at + KEY]
            if step not in numbers:
                numbers[step] = len(parents)
                parents.append(node)
            node = numbers[step]
    return numbers, parents


class _Node:
    """A node of the current path while its members pass by."""

    __slots__ = ("key", "number", "words", "conv_id", "n_convs", "n_children", "n_leaves", "saved", "ends", "waiting")

    def __init__(self, key: bytes, number: int | None, words: int):
        self.key, self.number, self.words = key, number, words
        self.conv_id, self.n_convs, self.n_children, self.n_leaves, self.saved = 1 << 63, 0, 0, 0, 0
        self.ends, self.waiting = [], []


def _walk(numbers: dict[tuple[int, bytes], int]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Walk through sorted conversations and report each node as soon as its last member has passed.

    A node's row waits for its parent, whose smallest member it names.
    """
    names = [field.split()[0] for field in WALKED.split(", ")]
    types = [pa.int64(), pa.int32(), *[pa.int64()] * 6, pa.int32(), pa.int32(), pa.list_(pa.int64())]

    def close(path: list[_Node], out: list[tuple]) -> None:
        node, depth = path.pop(), len(path)
        above = path[-1] if path else None
        if node.number is None:
            node.n_leaves += not node.n_children
            node.saved += (node.n_convs - 1) * node.words
            above.n_children += 1
            above.n_leaves += node.n_leaves
            above.saved += node.saved
        if above:
            above.n_convs += node.n_convs
            above.conv_id = min(above.conv_id, node.conv_id)
        out += [(*row[:2], node.conv_id, *row[3:]) for row in node.waiting]
        row = (node.conv_id, depth, None, node.n_convs, node.n_children, node.n_leaves, node.saved, node.words,
               node.number, above.number if above else None, node.ends)
        (out if node.number is not None or above.number is not None else above.waiting).append(row)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out = [], []
        batch_of = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)
        for batch in batches:
            for conv_id, turns, words in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "path", "words"))):
                path = path or [_Node(b"", 0, 0)]
                keys = [turns[at:at + KEY] for at in range(0, len(turns), KEY)]
                same = 0
                while same < min(len(keys), len(path) - 1) and path[same + 1].key == keys[same]:
                    same += 1
                while len(path) > same + 1:
                    close(path, out)
                for key, count in zip(keys[same:], words[same:]):
                    number = path[-1].number
                    path.append(_Node(key, None if number is None else numbers.get((number, key)), count))
                path[-1].ends.append(conv_id)
                path[-1].n_convs += 1
                path[-1].conv_id = min(path[-1].conv_id, conv_id)
            if out:
                yield batch_of(out)
                out = []
        while path:
            close(path, out)
        if out:
            yield batch_of(out)

    return walk


def _combined(walked: DataFrame, parents: list[int]) -> list[tuple]:
    """The nodes of the splitter trie, as rows (number, conv_id, depth, ...), from the sums of all shards."""
    sums = {r.splitter_node: r for r in walked.where("splitter_node is not null").groupBy("splitter_node").agg(
        F.min("conv_id").alias("conv_id"), F.min("depth").alias("depth"), F.max("words").alias("words"),
        *(F.sum(name).alias(name) for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).collect()}
    children, leaves, saved = ([0] * len(parents) for _ in range(3))
    rows = []
    for number in sorted(sums, reverse=True):  # children have larger numbers than their parents
        node, parent = sums[number], parents[number]
        children[number] += node.n_children
        leaves[number] += node.n_leaves + (not children[number])
        saved[number] += node.saved_tokens + (node.n_convs - 1) * node.words
        if number:
            children[parent] += 1
            leaves[parent] += leaves[number]
            saved[parent] += saved[number]
        rows.append((number, node.conv_id, node.depth, sums[parent].conv_id if number else None,
                     node.n_convs, children[number], leaves[number], saved[number]))
    return rows


def prefix_trie(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of ``conversations`` (conv_id, turns), and the conversations that end at them.

    ``turns`` is a list of (role, text); null roles and texts count as empty, a
    null list as one without turns. Rows without an id are left out; rows that
    repeat an id count as further conversations. An empty table has no nodes.

    Nodes: conv_id (the smallest member) and depth (number of turns), which
    together name the node; parent_conv_id (null for the root); n_convs;
    n_children; n_leaves, the childless nodes from here on; saved_tokens, the
    words that members repeat from here on.
    Ends: conv_id and depth of a node and ``ends``, ids of conversations that end
    there, ascending. A node that reaches over several shards has several such
    rows, with the smaller ids in one of them all below those in the next.
    """
    spark = conversations.sparkSession
    paths = stored(_paths(conversations), "paths")
    splitters = _splitters(paths, paths.count())
    numbers, parents = _splitter_trie(splitters)
    shard = text_function(lambda path, ids: pa.array([bisect_right(splitters, x) for x in zip(path, ids)], pa.int32()), "int")
    walked = stored(paths.repartitionById(len(splitters) + 1, shard("path", "conv_id"))
                    .sortWithinPartitions("path", "conv_id").mapInArrow(_walk(numbers), WALKED), "trie")
    shared = spark.createDataFrame(_combined(walked, parents), f"number int, {NODES}").coalesce(1)
    shared = F.broadcast(shared)  # at most SHARDS * SPLITTER_TURNS rows
    names = [field.split()[0] for field in NODES.split(", ")]
    above = shared.select(F.col("number").alias("splitter_parent"), F.col("conv_id").alias("above"))
    own = walked.where("splitter_node is null")
    nodes = (own.join(above, "splitter_parent", "left")
             .withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above")).select(*names)
             .union(shared.select(*names)))
    over = walked.where("splitter_node is not null").select(F.col("splitter_node").alias("number"), "ends").join(
        shared, "number").select("conv_id", "depth", "ends")
    return nodes, own.select("conv_id", "depth", "ends").union(over).where(F.size("ends") > 0)


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[]] * 3
    return pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(columns, (pa.int64(), pa.int32(), pa.string()))],
                                      ["conv_id", "depth", "ends_sha256"])


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the comma-joined ids of each node, whose rows follow each other."""
    node, digest = None, sha256()
    for batch in batches:
        out = []
        for *key, ends in zip(*(batch.column(name).to_pylist() for name in ("conv_id", "depth", "ends"))):
            if key != node and node:
                out.append((*node, digest.hexdigest()))
            node, digest, comma = (node, digest, ",") if key == node else (key, sha256(), "")
            digest.update((comma + ",".join(map(str, ends))).encode())
        yield _digest_rows(out)
    if node:
        yield _digest_rows([(*node, digest.hexdigest())])


def trie_report(conversations: DataFrame) -> DataFrame:
    """The nodes of ``prefix_trie`` with a digest of the ids of the conversations that end at each node."""
    nodes, ends = prefix_trie(conversations)
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    digests = ends.repartition("conv_id", "depth").sortWithinPartitions("conv_id", "depth", F.element_at("ends", 1))
    found = digests.mapInArrow(_digests, "conv_id long, depth int, ends_sha256 string")
    return nodes.join(found, ["conv_id", "depth"], "left").select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", nothing).alias("ends_sha256"))
