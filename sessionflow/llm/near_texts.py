"""MinHash signatures, their bands, and verified Jaccard similarities of texts.

Texts are compared by their sets of runs of five words. A signature holds, for
120 universal hash functions, the least hash of the set; two sets agree in a
value with a probability equal to their Jaccard similarity. Signatures that
agree in any of 24 bands of 5 values become candidates: at similarity 0.8, all
but one pair in 14,000.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import text_function
from sessionflow.llm.words import shingles
from sessionflow.runtime import fresh_path

BANDS, ROWS = 24, 5
VALUES = BANDS * ROWS
#: Stored signatures keep the low half of each value; unequal values agree in it once in 65,536.
STORED = np.uint16
WORDS = 5
SIMILAR = 0.8
#: Key lists up to this many bytes are sent to all tasks; larger ones are joined by a shuffle.
SENT_BYTES = 32_000_000

_random = np.random.default_rng(20_240_229)
_FACTORS = _random.integers(0, 1 << 63, VALUES, np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, VALUES, np.uint64)


def signature(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set; all ones for an empty set."""
    least = np.full(VALUES, 0xFFFFFFFF, np.uint64)
    for at in range(0, len(hashes), 2048):
        values = (hashes[at:at + 2048, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(least, values.min(axis=0), out=least)
    return least.astype(np.uint32)


def _signatures(texts: list[str]) -> pa.Array:
    return pa.array([signature(shingles(text, WORDS)).astype(STORED).tobytes() for text in texts], pa.binary())


def _set(text: str) -> np.ndarray:
    return np.unique(shingles(text, WORDS).astype(np.uint32)).view(np.int32)


def _sets(texts: list[str]) -> pa.Array:
    return pa.array([_set(text).tobytes() for text in texts], pa.binary())


def _similar(left: list[bytes], right: list[bytes]) -> pa.Array:
    found = []
    for a, b in zip(left, right):
        common = len(np.intersect1d(np.frombuffer(a, np.int32), np.frombuffer(b, np.int32), assume_unique=True))
        found.append(common >= SIMILAR * ((len(a) + len(b)) // 4 - common))
    return pa.array(found, pa.bool_())


signature_of = text_function(_signatures, "binary")
set_of = text_function(_sets, "binary")
similar_sets = text_function(_similar, "boolean")


def text_key(text: Column) -> Column:
    return F.unhex(F.md5(text))


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back, so that a lost executor costs no earlier step."""
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def sent_if_small(keys: DataFrame, row_bytes: int = 64) -> DataFrame:
    """A stored table marked for broadcast if its measured size is within the bound."""
    return F.broadcast(keys) if keys.count() * row_bytes <= SENT_BYTES else keys


def bands(signature: Column) -> Column:
    """The numbers of the 24 buckets that a stored signature falls into."""
    size = ROWS * np.dtype(STORED).itemsize
    return F.transform(F.sequence(F.lit(0), F.lit(BANDS - 1)), lambda b: F.xxhash64(
        b, F.substring(signature, b * size + 1, F.lit(size))))


def text_classes(documents: DataFrame, sketch: Column) -> DataFrame:
    """One stored row per distinct text of (id, text): node, key, first_id and ``sketch``, made from the text.

    ``node`` is the smallest id that has the text. Where ids repeat with other
    texts or are null, a number made from the text stands in for it.
    """
    classes = stored(documents.select("id", text_key(F.col("text")).alias("key"), sketch.alias("sketch"))
                     .groupBy("key").agg(F.min("id").alias("first_id"), F.first("sketch").alias("sketch")), "texts")
    made = -F.abs(F.xxhash64("key") % (1 << 62)) - 1
    shared = (classes.groupBy("first_id").agg(F.min("key").alias("owner"), F.count("*").alias("texts"))
              .where("texts > 1 and first_id is not null").select("first_id", "owner"))
    return (classes.join(sent_if_small(stored(shared, "shared-ids")), "first_id", "left")
            .select(F.when(F.col("key") == F.coalesce("owner", "key"), F.col("first_id")).alias("own"),
                    "key", "first_id", "sketch").select(F.coalesce("own", made).alias("node"),
                                                        "key", "first_id", "sketch"))


def band_members(classes: DataFrame, buckets: Column) -> DataFrame:
    """One row (bucket, node) per text and band."""
    return classes.select("node", F.explode(buckets).alias("bucket"))


def bucket_heads(members: DataFrame) -> DataFrame:
    """Buckets of two texts or more, with their smallest node and their size."""
    return sent_if_small(stored(members.groupBy("bucket").agg(
        F.min("node").alias("head"), F.count("*").alias("size")).where("size > 1"), "heads"))


def head_pairs(members: DataFrame, heads: DataFrame) -> DataFrame:
    """Each member of a bucket paired with the bucket's head: as many pairs as members, not their square."""
    return (members.join(heads, "bucket").where("node != head")
            .select(F.col("head").alias("a"), F.col("node").alias("b")).distinct())


def word_sets(nodes: DataFrame, documents: DataFrame, classes: DataFrame) -> DataFrame:
    """Stored rows (node, set) for distinct ``nodes``: the hashes of each text's word runs as packed 32-bit numbers."""
    wanted = sent_if_small(stored(nodes.join(classes.select("node", "key", "first_id"), "node"), "compared"))
    same = F.col("id").eqNullSafe(F.col("first_id")) & (F.col("text_key") == F.col("key"))
    return stored(documents.withColumn("text_key", text_key(F.col("text"))).join(wanted, same)
                  .select("node", set_of("text").alias("set")).groupBy("node").agg(F.first("set").alias("set")),
                  "word-sets")


def verified(pairs: DataFrame, documents: DataFrame, classes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The pairs (a, b) of nodes whose word sets are similar, and the word sets of all nodes in ``pairs``."""
    sets = word_sets(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct(), documents, classes)
    left = sets.select(F.col("node").alias("a"), F.col("set").alias("set_a"))
    right = sets.select(F.col("node").alias("b"), F.col("set").alias("set_b"))
    return pairs.join(right, "b").join(left, "a").where(similar_sets("set_a", "set_b")).select("a", "b"), sets
