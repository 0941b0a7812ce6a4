"""Document fingerprints by MinHash, for whole texts and for edited versions of them.

A fingerprint sorts the hashes of a text's character runs into 120 ranges and
keeps one byte of the least hash in each.
Two fingerprints agree in a byte if the least hashes agree, or else by chance
once in 256; the likeness corrects for that and estimates the Jaccard similarity
of the texts. The n-gram Jaccard join groups similar documents and compares the
members of each group, which tells for each document the earliest one that it
nearly copies.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted, struct_array, text_function
from sessionflow.llm.jaccard_join import joined, partners
from sessionflow.llm.near_texts import VALUES, sent_if_small, stored, text_key
from sessionflow.llm.words import mixed, run_hashes

#: Texts of every length are compared by runs of so many characters, so that an edit never changes the kind of run.
CHARACTERS = 9
#: For each byte, the order in which it looks for another one's hash if no hash falls to it.
_DETOURS = np.random.default_rng(7).permuted(np.tile(np.arange(VALUES), (VALUES, 1)), axis=1)
_EDGES = np.array([(k << 64) // VALUES for k in range(VALUES + 1)][:-1], np.uint64)


def character_runs(text: str) -> np.ndarray:
    """Hashes of all runs of nine characters, in ascending order; a shorter text is one run."""
    codes = mixed(np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64) + np.uint64(1))
    sums = codes
    for _, sums in run_hashes(codes, CHARACTERS):
        pass
    return np.sort(mixed(sums[:1] if len(codes) < CHARACTERS else sums))


def fingerprint(text: str) -> bytes:
    """One byte of the least hash in each of 120 equal ranges; an empty range takes over another one's."""
    hashes = character_runs(text)
    if not len(hashes):
        return b"\xff" * VALUES
    first = np.searchsorted(hashes, _EDGES)
    filled = np.diff(first, append=len(hashes)) > 0
    if not filled.all():
        source = _DETOURS[np.arange(VALUES), filled[_DETOURS].argmax(axis=1)]
        first = np.where(filled, first, first[source])
    return mixed(hashes[first]).astype(np.uint8).tobytes()


def likeness(left: bytes, right: bytes) -> float:
    """Estimated similarity, from 0 to 1, of two texts by their fingerprints."""
    share = float((np.frombuffer(left, np.uint8) == np.frombuffer(right, np.uint8)).mean())
    return max(0.0, (share - 1 / 256) / (1 - 1 / 256))


def edited(text: str, following: str) -> str:
    """The text with its last quarter replaced by as much of the beginning of the following one."""
    size = len(text) // 4
    return text[:len(text) - size] + following[:size]


fingerprint_of = text_function(lambda texts: pa.array([fingerprint(text) for text in texts], pa.binary()), "binary")


def _compare(texts: list[str], starts: list[str], own: list[bytes], following: list[bytes]) -> pa.Array:
    columns: dict[str, list] = {name: [] for name in (
        "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next")}
    for text, start, left, right in zip(texts, starts, own, following):
        changed = edited(text, start)
        after = left if changed == text else fingerprint(changed)
        for name, value in zip(columns, (sha256(changed.encode("utf-8", "surrogatepass")).hexdigest(),
                                         left.hex(), after.hex(), likeness(left, after), likeness(left, right))):
            columns[name].append(value)
    return struct_array(**{name: pa.array(values, pa.float64() if name[:4] == "near" else pa.string())
                           for name, values in columns.items()})


compared = text_function(_compare, "struct<edited_sha256 string, fingerprint string, edited_fingerprint string, "
                                   "near_edited double, near_next double>")


def with_next(documents: DataFrame) -> DataFrame:
    """Add next_text and next_fingerprint of the following row by (id, text); the first row follows the last.

    Rows are dealt into ranges of ids, of which each also gets the first row of
    the range after it, so that ranges are worked off side by side.
    """
    spark = documents.sparkSession
    ranges = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    edges = documents.agg(F.percentile_approx("id", [k / ranges for k in range(1, ranges)], 20 * ranges)).first()[0]
    edges = sorted(set(edges or []))
    cell = F.size(F.filter(F.array(*(F.lit(edge) for edge in edges)).cast("array<bigint>"),
                           lambda edge: edge < F.col("id"))) if edges else F.lit(0)
    dealt = documents.withColumn("cell", F.coalesce(cell, F.lit(0)))
    row = F.struct("id", "text")
    heads = dealt.groupBy("cell").agg(F.min(row).alias("head"))
    numbers = sorted(r["cell"] for r in heads.select("cell").collect())
    before = dict(zip(numbers, numbers[-1:] + numbers[:-1]))
    if not before:
        return dealt.select("id", "text", "fingerprint", F.col("text").alias("next_text"),
                            F.col("fingerprint").alias("next_fingerprint"))
    heads = heads.select(F.element_at(F.create_map(*(F.lit(x) for pair in before.items() for x in pair)),
                                      F.col("cell")).alias("cell"), "head.id", "head.text")
    both = dealt.withColumn("guest", F.lit(False)).unionByName(
        heads.withColumn("fingerprint", fingerprint_of("text")).withColumn("guest", F.lit(True)))
    order = W.partitionBy("cell").orderBy("guest", "id", "text")
    return (both.withColumn("next_text", F.lead("text").over(order))
            .withColumn("next_fingerprint", F.lead("fingerprint").over(order)).where("not guest"))


def near_copies(documents: DataFrame) -> DataFrame:
    """Rows (key, near_copy_of) for texts of (id, text) with an earlier, similar one in their group."""
    classes, groups, sets = joined(documents)
    found = partners(groups, sets).where("least < node").select("node", F.col("least").alias("near_copy_of"))
    return sent_if_small(stored(found.join(classes.select("node", "key"), "node").select("key", "near_copy_of"),
                                "copies"))


def fingerprint_report(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: fingerprints of its text and of its edited text, and how alike they are.

    The edited text ends in the beginning of the next document's, by ascending
    id; ``near_next`` compares with that document. ``near_copy_of`` is the
    smallest earlier id with a similar but different text, or null. Null
    texts count as empty. Rows with the same id follow each other by text.
    """
    plain = documents.select(F.col(quoted(id)).cast("long").alias("id"),
                             F.coalesce(F.col(quoted(text)), F.lit("")).alias("text"))
    rows = with_next(plain.withColumn("fingerprint", fingerprint_of("text")))
    found = rows.select("id", "text", compared("text", "next_text", "fingerprint", "next_fingerprint").alias("found"))
    found = found.select(F.col("id").alias(id), F.length("text").cast("long").alias("n_chars"), "found.*",
                         text_key(F.col("text")).alias("key"))
    return found.join(near_copies(plain), "key", "left").drop("key")
