"""Near-duplicate removal with one-permutation hashing.

A text is the set of its runs of three words. One hash function deals the set
into 120 bins, and the least hash of each bin makes the signature, so a set is
read once instead of once for each value. An empty bin takes the value of a
filled one that a second hash function picks by the bin's number and the attempt
("optimal densification"), so two sets still agree in a bin with a probability
equal to their Jaccard similarity.

Signatures that agree in one of 24 bands of 5 values share a bucket; at a
similarity of 0.85 that misses less than one pair in a million. Each bucket is
first searched as a star: its members are compared with the smallest one, which
takes as many comparisons as it has members. Members that are in no group with
the centre after that meet the others of their bucket in blocks of bounded size,
which only links between groups leave. Every link is confirmed on the full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, struct_array, text_function
from sessionflow.llm.jaccard_join import connected
from sessionflow.llm.near_texts import (
    BANDS, ROWS, STORED, band_members, bands, bucket_heads, head_pairs, sent_if_small, stored, text_classes, text_key,
)
from sessionflow.llm.words import byte_table, shingles

WORDS, PERCENT = 3, 85
#: Words stand between ASCII white space; A-Z count as a-z.
SPACED = byte_table(b" \t\n\x0b\x0c\r", fold_case=True)
BINS = BANDS * ROWS
#: Signatures with fewer equal values are not compared in full. At the least similarity, 102 of 120 are expected.
LIKELY = 72
BLOCK = 512
ATTEMPTS, PRIME = 4096, (1 << 31) - 1

_random = np.random.default_rng(20_270_110)
#: For each attempt and bin, the bin to borrow from: a universal hash function for each attempt.
DONORS = ((_random.integers(1, PRIME, (ATTEMPTS, 1)) * np.arange(1, BINS + 1) + _random.integers(0, PRIME, (ATTEMPTS, 1)))
          % PRIME % BINS).astype(np.uint8)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The densified one-permutation signature of a non-empty set of ascending 64-bit hashes."""
    bins = ((hashes >> np.uint64(32)) * np.uint64(BINS) >> np.uint64(32)).astype(np.int64)
    filled, starts = np.unique(bins, return_index=True)
    least = np.zeros(BINS, np.uint64)
    least[filled] = np.minimum.reduceat(hashes & np.uint64(0xFFFFFFFF), starts)
    known = np.zeros(BINS, bool)
    known[filled] = True
    source, empty, begin = np.arange(BINS), np.flatnonzero(~known), 0
    for end in (8, 64, ATTEMPTS):
        tried = DONORS[begin:end, empty]
        hit = known[tried]
        source[empty] = np.where(hit.any(axis=0), tried[hit.argmax(axis=0), np.arange(len(empty))], filled[0])
        empty, begin = empty[~hit.any(axis=0)], end
        if not len(empty):
            break
    return least[source]


def _sketches(texts: list[str]) -> pa.Array:
    sets = [shingles(text, WORDS, SPACED) for text in texts]
    return struct_array(
        n_shingles=pa.array([len(s) for s in sets], pa.int64()),
        signature=pa.array([signature(s).astype(STORED).tobytes() if len(s) else None for s in sets], pa.binary()))


def _sets(texts: list[str]) -> pa.Array:
    return pa.array([shingles(text, WORDS, SPACED).tobytes() for text in texts], pa.binary())


def similar(one: bytes, other: bytes) -> bool:
    """Whether two sets of packed hashes share at least 85 % of their union."""
    a, b = np.frombuffer(one, np.uint64), np.frombuffer(other, np.uint64)
    if 100 * min(len(a), len(b)) < PERCENT * max(len(a), len(b)):
        return False
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= PERCENT * (len(a) + len(b) - common)


def _matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), STORED).reshape(-1, BINS)


def _likely(left: list[bytes], right: list[bytes]) -> pa.Array:
    return pa.array((_matrix(left) == _matrix(right)).sum(axis=1) >= LIKELY)


def _near_rows(rows: list[dict]) -> Iterator[tuple[dict, dict]]:
    """Pairs of an open member of a block and another one whose groups differ and whose signatures are close.

    Texts that share several buckets meet in the first of their common bands only.
    """
    opened, others = [r for r in rows if r["open"]], [r for r in rows if not r["open"]]
    if not opened or not others:
        return
    left, right = _matrix([r["signature"] for r in opened]), _matrix([r["signature"] for r in others])
    banded = lambda same: same.reshape(-1, BANDS, ROWS).all(axis=2)
    here = (banded(left == left[0]).all(axis=0) & banded(right == left[0]).all(axis=0)).argmax()
    groups = np.array([r["group_id"] for r in others])
    for row, own in zip(opened, left):
        same = right == own
        near = (same.sum(axis=1) >= LIKELY) & (groups != row["group_id"])
        near[near] = banded(same[near]).argmax(axis=1) == here
        for j in np.flatnonzero(near):
            yield row, others[j]


def _needed(blocks: list[list[dict]]) -> pa.Array:
    """The members of each block whose full sets have to be compared there."""
    out = []
    for rows in blocks:
        needed = {(r["node"], r["open"]): r["group_id"] for pair in _near_rows(rows) for r in pair}
        out.append([{"node": node, "open": opened, "group_id": group} for (node, opened), group in needed.items()])
    return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("open", pa.bool_()), ("group_id", pa.int64())])))


def _bridges(blocks: list[list[dict]]) -> pa.Array:
    """Confirmed links of each block that join two groups: fewer than it has groups."""
    out = []
    for rows in blocks:
        joined, links = {}, []

        def group(row: dict) -> int:
            found = row["group_id"]
            while found in joined:
                found = joined[found]
            return found

        for row, other in _near_rows(rows):
            if group(row) != group(other) and similar(row["set"], other["set"]):
                joined[group(row)] = group(other)
                links.append({"a": row["node"], "b": other["node"]})
        out.append(links)
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


sketch_of = text_function(_sketches, "struct<n_shingles bigint, signature binary>")
set_of = text_function(_sets, "binary")
likely_of = text_function(_likely, "boolean")
similar_of = text_function(lambda a, b: pa.array(map(similar, a, b), pa.bool_()), "boolean")
needed_of = text_function(_needed, "array<struct<node bigint, open boolean, group_id bigint>>", rows=1)
bridges_of = text_function(_bridges, "array<struct<a bigint, b bigint>>", rows=1)


def _full_sets(nodes: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Stored rows (node, set) for distinct ``nodes``, each read from one document that has the text."""
    wanted = sent_if_small(stored(nodes.join(classes.select("node", "key", "first_id"), "node"), "wanted"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("key"))
    return stored(documents.withColumn("text_key", text_key(F.col("text"))).join(wanted, same)
                  .dropDuplicates(["node"]).select("node", set_of("text").alias("set")), "sets")


def _star_links(members: DataFrame, heads: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Confirmed links between the members of each bucket and its smallest member."""
    side = lambda table, column, name: table.select(F.col("node").alias(name), F.col(column).alias(f"{column}_{name}"))
    likely = stored(head_pairs(members, heads).join(side(classes, "signature", "a"), "a")
                    .join(side(classes, "signature", "b"), "b")
                    .where(likely_of("signature_a", "signature_b")).select("a", "b"), "pairs")
    sets = _full_sets(likely.select(F.explode(F.array("a", "b")).alias("node")).distinct(), documents, classes)
    return stored(likely.join(side(sets, "set", "b"), "b").join(side(sets, "set", "a"), "a")
                  .where(similar_of("set_a", "set_b")).select("a", "b"), "links")


def _links_across(members: DataFrame, heads: DataFrame, documents: DataFrame, classes: DataFrame,
                  groups: DataFrame) -> DataFrame:
    """Confirmed links between members of a bucket that the stars have left in different groups.

    Members outside their centre's group are open. They are dealt into rows and
    all members into columns of blocks, so no task holds a whole bucket. A first
    pass over signatures finds the members whose sets the second one needs.
    """
    centre = groups.select(F.col("node").alias("head"), F.col("group_id").alias("centre"))
    placed = stored(members.join(heads.where("size > 2"), "bucket").join(groups, "node", "left")
                    .join(centre, "head", "left").select(
                        "bucket", "node", "size", F.coalesce("group_id", "node").alias("group_id"),
                        F.coalesce("centre", "head").alias("centre")), "buckets")
    opened = placed.where("group_id != centre").groupBy("bucket").agg(F.count("*").alias("n_open"))
    rows = placed.join(opened, "bucket")
    dealt = lambda size: F.pmod(F.xxhash64("node"), F.ceil(F.col(size) / BLOCK))
    each = lambda size: F.explode(F.sequence(F.lit(0).cast("long"), F.ceil(F.col(size) / BLOCK) - 1))
    down = rows.where("group_id != centre").withColumn("open", F.lit(True)).withColumn("i", dealt("n_open")).withColumn("j", each("size"))
    across = rows.withColumn("open", F.lit(False)).withColumn("j", dealt("size")).withColumn("i", each("n_open"))
    signatures = classes.select("node", "signature")
    block = lambda table, *more: table.groupBy("bucket", "i", "j").agg(
        F.collect_list(F.struct("node", "open", "group_id", *more)).alias("rows"))
    needed = stored(block(down.unionByName(across).join(signatures, "node"), "signature")
                    .select("bucket", "i", "j", F.explode(needed_of("rows")).alias("row"))
                    .select("bucket", "i", "j", "row.*"), "needed")
    sets = _full_sets(needed.select("node").distinct(), documents, classes)
    return stored(block(needed.join(signatures, "node").join(sets, "node"), "signature", "set")
                  .select(F.explode(bridges_of("rows")).alias("link")).select("link.a", "link.b"), "links")


def near_duplicates(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    ``n_shingles`` is the size of the text's set. ``component_id`` is the smallest
    id that links connect the document with, its own included; the document with
    this id is ``kept``.

    A text of one or two words has one run of all its words. Null, empty and blank
    texts have no set and no links, so all of them are kept. Repeated rows give
    repeated rows. Where an id repeats with another text, or is null, a negative
    number stands for that text in ``component_id``.
    """
    documents = documents.select(F.col(quoted(id)).cast("long").alias("id"),
                                 F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    classes = text_classes(documents, sketch_of("text")).select("node", "key", "first_id", "sketch.*")
    members = band_members(classes.where("n_shingles > 0"), bands(F.col("signature")))
    heads = bucket_heads(members)
    links = _star_links(members, heads, documents, classes)
    more = _links_across(members, heads, documents, classes, connected(links))
    found = classes.join(connected(links.union(more)), "node", "left").select(
        "key", "first_id", "node", "n_shingles", F.coalesce("group_id", "node").alias("component_id"))
    alone = F.col("n_shingles") == 0
    stays = (F.col("component_id") == F.col("node")) & F.col("id").eqNullSafe(F.col("first_id"))
    return (documents.select("id", text_key(F.col("text")).alias("key")).join(found, "key").select(
        F.col("id").alias(id), "n_shingles", F.when(alone & F.col("id").isNotNull(), F.col("id"))
        .otherwise(F.col("component_id")).alias("component_id"), (alone | stays).alias("kept")))
