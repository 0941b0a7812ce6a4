"""N-gram Jaccard join: link similar texts and group what the links connect.

Candidates share a band of their MinHash signatures. Their values are compared
step by step; a pair is dropped as soon as the posterior probability that its
similarity reaches the threshold falls below a tolerance, and the rest are
verified exactly on their word sets.

A bucket of n candidates costs n comparisons with its smallest member, not n
squared. What that leaves open is settled in a second step: members of a bucket
that are still in different groups are compared with each other, in blocks of
bounded size. Similar texts are then all in one group, whose members are
compared with each other in such blocks to count each text's links.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, text_function
from sessionflow.llm.near_texts import (
    BANDS, SIMILAR, STORED, VALUES, band_members, bands, bucket_heads, head_pairs, sent_if_small, signature_of, stored,
    text_classes, text_key, verified, word_sets,
)

STEP = 20
TOLERANCE = 1e-4
BLOCK = 1024
#: Word sets on one side of a block, in bytes, and distinct hashes that are compared at a time.
BLOCK_BYTES, COLUMNS = 8_000_000, 4096


def least_matches(similar: float = SIMILAR, tolerance: float = TOLERANCE) -> list[tuple[int, int]]:
    """After n values, the fewest matches that keep a pair: [(n, matches), ...].

    With a uniform prior, the posterior after m matches in n values is
    Beta(m + 1, n - m + 1), whose upper tail at ``similar`` is the chance of at
    most m successes in n + 1 trials.
    """
    table = []
    for n in range(STEP, VALUES + 1, STEP):
        tail, m = 0.0, -1
        while tail < tolerance:
            m += 1
            tail += comb(n + 1, m) * similar**m * (1 - similar) ** (n + 1 - m)
        table.append((n, m))
    return table


def surviving(left: np.ndarray, right: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Positions of the pairs (left[a], right[b]) of signatures that no step drops."""
    kept, matches, begin = np.arange(len(a)), np.zeros(len(a), np.int64), 0
    for n, least in least_matches():
        matches = matches[:] + (left[a[kept], begin:n] == right[b[kept], begin:n]).sum(axis=1)
        likely = matches >= least
        kept, matches, begin = kept[likely], matches[likely], n
    return kept


def _matrix(signatures: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(signatures), STORED).reshape(-1, VALUES)


def _likely(left: list[bytes], right: list[bytes]) -> pa.Array:
    keep, all_rows = np.zeros(len(left), bool), np.arange(len(left))
    keep[surviving(_matrix(left), _matrix(right), all_rows, all_rows)] = True
    return pa.array(keep)


def _open_pairs(rows: list[dict]) -> Iterator[tuple[dict, list[dict]]]:
    """Each open member of a block with the members of other groups that are likely similar to it.

    Two texts can share several buckets; only the one of their first common
    band yields the pair. All rows of a block agree in their bucket's band.
    """
    opened, others = [r for r in rows if r["open"]], [r for r in rows if not r["open"]]
    if not opened or not others:
        return
    left, right = _matrix([r["signature"] for r in opened]), _matrix([r["signature"] for r in others])
    agree = lambda same: same.reshape(-1, BANDS, VALUES // BANDS).all(axis=2)
    band = (agree(left == left[0]).all(axis=0) & agree(right == left[0]).all(axis=0)).argmax()
    groups = np.array([r["group_id"] for r in others])
    for i, row in enumerate(opened):
        b = np.flatnonzero(groups != row["group_id"])
        b = b[surviving(left, right, np.full(len(b), i), b)]
        b = b[agree(right[b] == left[i]).argmax(axis=1) == band]
        if len(b):
            yield row, [others[j] for j in b]


def _compared(blocks: list[list[dict]]) -> pa.Array:
    """The members of each block that a likely pair needs."""
    out = []
    for rows in blocks:
        needed = {}
        for row, others in _open_pairs(rows):
            needed |= {(r["node"], r["open"]): r["group_id"] for r in (row, *others)}
        out.append([{"node": node, "open": opened, "group_id": group} for (node, opened), group in needed.items()])
    return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("open", pa.bool_()), ("group_id", pa.int64())])))


def _linked(blocks: list[list[dict]]) -> pa.Array:
    """Verified links that join groups within each block: fewer than it has groups."""
    out = []
    for rows in blocks:
        links, joined = [], {}

        def group(row: dict) -> int:
            found = row["group_id"]
            while found in joined:
                found = joined[found]
            return found

        for row, others in _open_pairs(rows):
            own = np.frombuffer(row["set"], np.int32)
            for other in others:
                if group(row) == group(other):
                    continue
                its = np.frombuffer(other["set"], np.int32)
                common = len(np.intersect1d(own, its, assume_unique=True))
                if common >= SIMILAR * (len(own) + len(its) - common):
                    joined[group(row)] = group(other)
                    links.append({"a": min(row["node"], other["node"]), "b": max(row["node"], other["node"])})
        out.append(links)
    return pa.array(out, pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))


def common_counts(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """How many values each set on the left shares with each one on the right; a set and itself may count as 0."""
    values, times = np.unique(np.concatenate(left if left is right else [*left, *right]), return_counts=True)
    values, counts = values[times > 1], np.zeros((len(left), len(right)), np.float32)

    def places(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        flat, row = np.concatenate(sets), np.repeat(np.arange(len(sets)), [len(s) for s in sets])
        at = np.minimum(np.searchsorted(values, flat), len(values) - 1)
        known = values[at] == flat
        return row[known], at[known]

    def held(rows: int, row: np.ndarray, at: np.ndarray, begin: int) -> np.ndarray:
        table, here = np.zeros((rows, min(COLUMNS, len(values) - begin)), np.float32), at // COLUMNS == begin // COLUMNS
        table[row[here], at[here] - begin] = 1
        return table

    if len(values):
        one = places(left)
        other = one if left is right else places(right)
        for begin in range(0, len(values), COLUMNS):
            table = held(len(left), *one, begin)
            counts += table @ (table if left is right else held(len(right), *other, begin)).T
    return counts


def _partners(blocks: list[list[dict]]) -> pa.Array:
    """Per member of each block, how many members of the other side are similar, and the least of them.

    A block with one side compares its members with each other.
    """
    out = []
    for rows in blocks:
        first = min(r["side"] for r in rows)
        left, right = [r for r in rows if r["side"] == first], [r for r in rows if r["side"] != first]
        sets = [np.frombuffer(r["set"], np.int32) for r in left]
        others = [np.frombuffer(r["set"], np.int32) for r in right] if right else sets
        common = common_counts(sets, others)
        sizes = np.array([len(s) for s in sets])[:, None] + np.array([len(s) for s in others])
        similar = common >= SIMILAR * (sizes - common)
        if not right:
            np.fill_diagonal(similar, False)
        for members, partners, found in ((left, right or left, similar), (right, left, similar.T)):
            nodes = np.array([r["node"] for r in partners], np.int64)
            out_rows = [{"node": r["node"], "n_links": int(its.sum()), "least": int(nodes[its].min())}
                        for r, its in zip(members, found) if its.any()]
            out.append(out_rows) if members is left else out[-1].extend(out_rows)
    return pa.array(out, pa.list_(pa.struct([("node", pa.int64()), ("n_links", pa.int64()), ("least", pa.int64())])))


likely_of = text_function(_likely, "boolean")
compared_of = text_function(_compared, "array<struct<node bigint, open boolean, group_id bigint>>", rows=1)
linked_of = text_function(_linked, "array<struct<a bigint, b bigint>>", rows=1)
partners_of = text_function(_partners, "array<struct<node bigint, n_links bigint, least bigint>>", rows=1)


def likely_pairs(pairs: DataFrame, classes: DataFrame) -> DataFrame:
    """Pairs (a, b) whose signatures leave a chance of being similar."""
    of = lambda name: classes.select(F.col("node").alias(name), F.col("signature").alias(f"signature_{name}"))
    return (pairs.join(of("a"), "a").join(of("b"), "b")
            .where(likely_of("signature_a", "signature_b")).select("a", "b"))


def connected(links: DataFrame) -> DataFrame:
    """Rows (node, group_id) for all nodes of ``links``; a group's id is its smallest node.

    Each round hangs every node's larger neighbours, then its smaller ones,
    onto the smallest node it knows. That keeps components whole, shortens
    paths fast, and ends in one star per component.
    """

    def hung(edges: DataFrame, larger: bool) -> DataFrame:
        both = edges.select("a", "b").union(edges.select("b", "a")) if larger else edges.select("b", "a").toDF("a", "b")
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        near = both.join(least, "a").withColumn("least", F.least("a", "least"))
        moved = near.where("b > a").select("least", "b") if larger else (
            near.select("least", "b").union(near.select("least", "a")))
        return moved.toDF("a", "b").where("a < b").distinct()

    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct()
    edges, before = stored(edges, "links"), None
    state = lambda df: df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    while (now := state(edges)) != before:
        edges, before = stored(hung(hung(edges, True), False), "links"), now
    return edges.select(F.col("b").alias("node"), F.col("a").alias("group_id")).union(
        edges.select("a", "a").distinct())


def across_groups(members: DataFrame, heads: DataFrame, documents: DataFrame, classes: DataFrame,
                  groups: DataFrame, sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Verified links (a, b) between texts of a bucket that are in different groups so far, and more word sets.

    Members outside their bucket's main group are open; they meet all members
    in blocks of about 1,024 by 1,024, so no task holds a whole bucket. A first
    pass over signatures finds the members whose word sets the second one needs;
    those that ``sets`` lacks are added to it.
    Pairs stay within their block: only links that join two groups leave it.
    """
    label = F.coalesce("group_id", "node")
    placed = (members.join(heads.where("size > 2"), "bucket").join(groups, "node", "left")
              .select("bucket", "node", "head", "size", label.alias("group_id")))
    main = groups.select(F.col("node").alias("head"), F.col("group_id").alias("main"))
    placed = stored(placed.join(main, "head", "left").withColumn("main", F.coalesce("main", "head")), "buckets")
    opened = (placed.where("group_id != main").groupBy("bucket").agg(F.count("*").alias("n_open")))
    rows = placed.join(opened, "bucket").withColumns({
        "down": F.ceil(F.col("n_open") / BLOCK), "across": F.ceil(F.col("size") / BLOCK)})
    blocks = lambda count: F.sequence(F.lit(0).cast("long"), F.col(count) - 1)
    own = lambda count: F.pmod(F.xxhash64("node"), F.col(count))
    as_open = rows.where("group_id != main").withColumn("open", F.lit(True)).withColumn(
        "i", own("down")).withColumn("j", F.explode(blocks("across")))
    as_other = rows.withColumn("open", F.lit(False)).withColumn(
        "j", own("across")).withColumn("i", F.explode(blocks("down")))
    signatures = classes.select("node", "signature")
    block = lambda rows, *columns: rows.groupBy("bucket", "i", "j").agg(
        F.collect_list(F.struct("node", "group_id", "open", *columns)).alias("rows"))
    likely = stored(block(as_open.unionByName(as_other).join(signatures, "node"), "signature")
                    .select("bucket", "i", "j", F.explode(compared_of("rows")).alias("row"))
                    .select("bucket", "i", "j", "row.*"), "compared")
    sets = sets.union(word_sets(likely.select("node").distinct().join(sets, "node", "left_anti"), documents, classes))
    links = (block(likely.join(signatures, "node").join(sets, "node"), "signature", "set")
            .select(F.explode(linked_of("rows")).alias("link")).select("link.a", "link.b").distinct())
    return links, sets


def partners(groups: DataFrame, sets: DataFrame) -> DataFrame:
    """Rows (node, n_links, least): how many texts of its group each text is similar to, and the smallest of them.

    A group is dealt into sides of about 1,024 texts, and each two sides meet in
    a block, so no task holds a whole group. Only sums per text leave a block.
    """
    members = groups.join(sets, "node")
    sides = members.groupBy("group_id").agg(F.greatest(
        F.ceil(F.count("*") / BLOCK), F.ceil(F.sum(F.octet_length("set")) / BLOCK_BYTES)).alias("sides"))
    dealt = (members.join(sent_if_small(stored(sides, "sides")), "group_id")
             .withColumn("side", F.pmod(F.xxhash64("node"), "sides"))
             .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("sides") - 1))))
    return (dealt.groupBy("group_id", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
            .agg(F.collect_list(F.struct("node", "side", "set")).alias("rows"))
            .select(F.explode(partners_of("rows")).alias("row")).groupBy("row.node")
            .agg(F.sum("row.n_links").alias("n_links"), F.min("row.least").alias("least")))


def joined(documents: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Text classes, the groups that links connect, and the word sets of all texts in groups, for (id, text)."""
    classes = text_classes(documents, signature_of("text")).withColumnRenamed("sketch", "signature")
    members = band_members(classes, bands(F.col("signature")))
    heads = bucket_heads(members)
    pairs = stored(likely_pairs(head_pairs(members, heads), classes), "pairs")
    links, sets = verified(pairs, documents, classes)
    links = stored(links, "links")
    more, sets = across_groups(members, heads, documents, classes, connected(links), sets)
    return classes, connected(links.union(stored(more, "links"))), sets


def similar_texts(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its id, ``class_id``, ``group_id`` and ``n_links``.

    ``class_id`` is the smallest id with exactly the same text. ``group_id`` is
    the smallest id that links connect it with; documents without a similar one
    are their own group. ``n_links`` counts the other distinct texts of the group
    that the text itself is similar to.
    Null texts count as empty and are copies of each other; texts of fewer than
    five words are compared as a whole. Repeated rows give repeated rows. Where
    an id repeats with another text, or is null, a negative number stands for
    that text in the group columns.
    """
    documents = documents.select(F.col(quoted(id)).cast("long").alias("id"),
                                 F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    classes, groups, sets = joined(documents)
    found = (classes.select("key", "node").join(groups, "node", "left").join(partners(groups, sets), "node", "left")
             .select("key", F.col("node").alias("class_id"), F.coalesce("group_id", "node").alias("group_id"),
                     F.coalesce("n_links", F.lit(0)).alias("n_links")))
    return (documents.select(F.col("id").alias(id), text_key(F.col("text")).alias("key"))
            .join(found, "key").drop("key"))


def without_near_copies(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of each group of similar texts, with all its columns.

    The one with the smallest id stays. Rows that repeat an id with the same
    text count as one document.
    """
    names = documents.columns
    plain = documents.select(F.col(quoted(id)).cast("long").alias("id"),
                             F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    classes, groups, _ = joined(plain)
    repeats = (plain.groupBy("id", text_key(F.col("text")).alias("key")).agg(F.count("*").alias("times"))
               .where("times > 1"))
    stays = (classes.join(groups, "node", "left").where("group_id is null or group_id = node")
             .select("key", "first_id"))
    same = (stays["key"] == repeats["key"]) & stays["first_id"].eqNullSafe(repeats["id"])
    stays = sent_if_small(stored(stays.join(repeats, same, "left").select(
        stays["key"].alias("kept_key"), stays["first_id"].alias("kept_id"), "times"), "stays"))
    value = F.coalesce(documents[quoted(text)], F.lit(""))
    kept = documents.join(stays, (text_key(value) == F.col("kept_key"))
                          & documents[quoted(id)].cast("long").eqNullSafe(F.col("kept_id")))
    once = kept.where("times is null").select(*(documents[quoted(name)] for name in names))
    return once.union(kept.where("times > 1").dropDuplicates(["kept_key"])
                      .select(*(documents[quoted(name)] for name in names)))
