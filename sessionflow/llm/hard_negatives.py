"""Hard-negative mining for training embedding models.

An anchor's positives are the rows of its own label with the highest scores; its
hard negatives are rows of other labels that score nearly as high as a positive,
but not so high that they may be unlabelled positives.

A score is the exact inner product of two vectors of whole numbers. Several
candidates are packed into one wide whole number per component, each in a field
of its own that is wide enough for any score of the block, so that one
multiplication per component of the anchor serves them all. The packed numbers
stay within the 53 bits that a double holds exactly, where matrix products are
fastest; larger components are packed into Python's integers of any length.

Anchors and candidates meet in blocks of bounded size. Only the best few of each
block leave it, so no task holds all rows and no pairs are written out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionflow.llm.columns import quoted
from sessionflow.llm.near_texts import stored
from sessionflow.runtime import ship_package

#: Anchors and candidates of a block, and anchors whose scores are held at a time.
ANCHORS, CANDIDATES, AT_ONCE = 2048, 8192, 256
DOUBLE_BITS, LONG = 53, 2**63 - 1
#: Fields of a packed number that is too long for a double.
LONG_FIELDS = 8


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of each row of ``anchors`` with each row of ``candidates``, all whole numbers."""
    low, count = candidates.min(), len(candidates)
    with np.errstate(all="ignore"):
        bound = float(np.abs(anchors).sum(axis=1).max() * (candidates.max() - low))
    if bound < 2.0 ** (DOUBLE_BITS - 2):
        width = int(bound).bit_length() + 1
        fields, number = DOUBLE_BITS // width, np.float64
    else:
        whole = np.frompyfunc(int, 1, 1)
        anchors, candidates, low = whole(anchors), whole(candidates), int(low)
        width = (int(np.abs(anchors).sum(axis=1).max()) * (int(candidates.max()) - low)).bit_length() + 1
        fields, number = LONG_FIELDS, object
    biased = np.zeros((-(-count // fields) * fields, candidates.shape[1]), number)
    biased[:count] = candidates - low
    packed = sum(biased[f::fields] * (1 << width * f) for f in range(fields))
    totals = anchors @ packed.T
    if number is np.float64:
        totals = totals.astype(np.int64)
    scores = np.empty((len(anchors), len(biased)), totals.dtype)
    half, mask = 1 << width - 1, (1 << width) - 1
    for f in range(fields):
        scores[:, f::fields] = field = ((totals + half) & mask) - half
        totals = (totals - field) >> width
    return scores[:, :count] + (anchors.sum(axis=1) * low).astype(totals.dtype)[:, None]


def _block(table: pa.Table, scale: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list]:
    """Ids in ascending order, each once, with labels, whole-number vectors and the rows' other column, if any."""
    ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
    vectors = table["vector"].combine_chunks()
    sizes = np.diff(vectors.offsets.to_numpy())
    values = np.zeros((len(ids), max(1, sizes.max())))
    with np.errstate(over="ignore"):
        values[np.arange(values.shape[1]) < sizes[:, None]] = np.nan_to_num(
            np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * scale))
    order = np.lexsort((*values.T[::-1], labels, ids))
    order = order[np.r_[True, ids[order][1:] != ids[order][:-1]]]
    more = [table["found"][int(i)].as_py() for i in order] if "found" in table.column_names else []
    return ids[order], labels[order], values[order], more


def _ranked(left: pa.Table, right: pa.Table, scale: int, same_label: bool) -> Iterator[tuple]:
    """Per anchor: its id, its other column, the ids it is compared with, and its sorted ranking keys.

    A key is the score times the number of candidates plus a place that is higher for smaller ids.
    """
    if not left.num_rows or not right.num_rows:
        return
    anchor_ids, anchor_labels, anchors, more = _block(left, scale)
    ids, labels, candidates, _ = _block(right, scale)
    width = max(anchors.shape[1], candidates.shape[1])
    anchors, candidates = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (anchors, candidates))
    for label in np.unique(anchor_labels):
        rows, chosen = np.flatnonzero(anchor_labels == label), (labels == label) == same_label
        count = int(chosen.sum())
        for at in range(0, len(rows) if count else 0, AT_ONCE):
            some = rows[at:at + AT_ONCE]
            scores = packed_products(anchors[some], candidates[chosen])
            if scores.dtype != object and np.abs(scores).max() >= LONG // count:
                scores = scores.astype(object)
            keys = np.sort(scores * count + np.arange(count)[::-1], axis=1)
            for i, row in zip(some, keys):
                yield int(anchor_ids[i]), more[i] if more else None, ids[chosen][::-1], row


def _as_long(value: int) -> int:
    return max(-LONG - 1, min(LONG, int(value)))


def _best_positives(count: int, scale: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for anchor, _, ids, keys in _ranked(left, right, scale, True):
            best = [divmod(int(key), len(ids)) for key in keys[:-count - 2:-1]]
            out += [(anchor, int(ids[place]), _as_long(score)) for score, place in best if ids[place] != anchor][:count]
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 3)],
                        ["anchor_id", "positive_id", "positive_score"])

    return compare


def _best_negatives(count: int, scale: int, least: int, most: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def compare(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        for anchor, positives, ids, keys in _ranked(left, right, scale, False):
            n = len(ids)
            for positive in positives:
                score = positive["positive_score"]
                lowest, highest = -(-least * score // 100) * n, most * score // 100 * n + n - 1
                end = int(np.searchsorted(keys, highest if keys.dtype == object else _as_long(highest), "right"))
                for key in keys[max(0, end - count):end][::-1]:
                    if key >= lowest:
                        found, place = divmod(int(key), n)
                        out.append((anchor, positive["positive_id"], score, int(ids[place]), _as_long(found)))
        return pa.table([pa.array(c, pa.int64()) for c in (zip(*out) if out else [[]] * 5)],
                        ["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"])

    return compare


def _met(anchors: DataFrame, candidates: DataFrame, blocks: tuple[int, int], compare: Callable, schema: str) -> DataFrame:
    """``compare`` applied to each block of anchors with each block of candidates."""
    dealt = lambda count: F.pmod(F.xxhash64("id"), F.lit(count).cast("long"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))
    down, across = blocks
    own = anchors.select(*(F.col(name).alias(name) for name in anchors.columns))  # both sides come from one table
    left = own.withColumn("i", dealt(down)).withColumn("j", each(across))
    right = candidates.withColumn("j", dealt(across)).withColumn("i", each(down))
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInArrow(compare, schema)


def _first(df: DataFrame, count: int, keys: list[str], score: str, id: str) -> DataFrame:
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                   least: int = 50, most: int = 95, scale: int = 256,
                   id: str = "vec_id", label: str = "label", vector: str = "embedding") -> DataFrame:
    """Hard negatives for each anchor and each of its positives, best first.

    ``is_anchor`` selects the anchors among the rows of ``vectors``. Components
    count as ``floor(scale * x)``. A negative's score is ``least`` to ``most``
    percent of the positive's; equal scores rank by the smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and
    negative_score. Rows with a null id, label or vector, or with a component
    that is null or not finite, take no part. Of rows that repeat an id, the one
    with the smallest label and vector counts. Vectors of unequal length are
    compared as if the shorter one ended in zeros. Scores beyond 64 bits are
    given as the nearest 64-bit number. Without anchors, the result is empty.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    rows = vectors.select(F.col(quoted(id)).cast("long").alias("id"), F.col(quoted(label)).cast("long").alias("label"),
                          F.col(quoted(vector)).alias("vector"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    rows = rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull() & finite)
    total = rows.agg(F.count_if("is_anchor").alias("anchors"), F.count("*").alias("rows")).first()
    blocks = max(1, ceil(total.anchors / ANCHORS)), max(1, ceil(total.rows / CANDIDATES))
    anchors, candidates = rows.where("is_anchor").drop("is_anchor"), rows.drop("is_anchor")
    best = _first(_met(anchors, candidates, blocks, _best_positives(positives, scale),
                       "anchor_id long, positive_id long, positive_score long"),
                  positives, ["anchor_id"], "positive_score", "positive_id")
    found = stored(best.groupBy(F.col("anchor_id").alias("id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("found")), "positives")
    close = _met(anchors.join(found, "id"), candidates, blocks, _best_negatives(negatives, scale, least, most),
                 "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long")
    return _first(close, negatives, ["anchor_id", "positive_id"], "negative_score", "negative_id").select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
