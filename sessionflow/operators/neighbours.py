"""Co-visitation scores of histories, summed from the neighbours of their items.

The matrices keep few neighbours per item, so each history event is joined once
with one row of packed neighbours. Events then meet in their history's task,
which sums and ranks a bounded number of neighbours at a time with NumPy. Live
histories of one session extend one another: only the longest one is joined,
and the shorter ones are scored from its beginning.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.runtime import ship_package

# Exact sums are carried as two 64-bit numbers, ``high * BASE + low``.
BASE = 10**12
MOST_EDGES = 1 << 20
LISTS = "clicks array<bigint>, click_scores array<double>, buys array<bigint>, buy_scores array<double>"


def exact_parts(exact: str) -> list[Column]:
    """The two 64-bit numbers ``high`` and ``low`` of an exact sum."""
    return [F.expr(f"{exact} div {BASE}").alias("high"), (F.col(exact) % BASE).cast("bigint").alias("low")]


def packed_neighbours(edges: DataFrame) -> DataFrame:
    """One row per item from ``aid1, aid2, buys, exact, scale``; ``code`` is twice the neighbour, plus 1 for buys."""
    edge = F.struct((F.col("aid2") * 2 + F.col("buys").cast("int")).alias("code"), *exact_parts("exact"))
    return edges.groupBy("aid1").agg(F.collect_list(edge).alias("e"), F.max("scale").alias("scale")).select(
        F.col("aid1").alias("aid"), "e.code", "e.high", "e.low", "scale")


def neighbour_lists(histories: DataFrame, edges: DataFrame, keys: Sequence[str], k: int,
                    growing: Sequence[str] = (), most_edges: int = MOST_EDGES) -> DataFrame:
    """The ``k`` best unseen neighbours of every non-empty history, for clicks and for buys.

    Gives ``keys..., items`` and the lists with their scores, best first, ties
    by smaller item. Of histories that agree in the columns ``growing``, each
    is a beginning of the next longer one. Without such columns, rows with the
    same keys are one history. About ``most_edges`` neighbours are summed at a time.
    """
    keys = list(keys)
    ship_package(histories.sparkSession)
    length = F.size("items").alias("n")
    full = histories.filter(F.size("items") > 0)
    if growing:
        group = [F.col(c).alias(f"_g{i}") for i, c in enumerate(growing)]
        served = F.collect_list(F.struct(*keys, length))
        whole = full.groupBy(*group).agg(F.max_by("items", F.size("items")).alias("items"), served.alias("served"))
    else:
        group = [F.col(c).alias(f"_g{i}") for i, c in enumerate(keys)]
        whole = (full.groupBy(*keys).agg(F.flatten(F.collect_list("items")).alias("items"))
                 .select(*group, "items", F.array(F.struct(*keys, length)).alias("served")))
    names = [f"_g{i}" for i in range(len(group))]
    events = whole.select(*names, "served", F.posexplode("items").alias("pos", "aid")).withColumn(
        "served", F.when(F.col("pos") == 0, F.col("served")))
    met = (events.join(packed_neighbours(edges), "aid", "left").repartition(*names)
           .sortWithinPartitions(*names, "pos").select("pos", "aid", "served", "code", "high", "low", "scale"))
    kinds = ", ".join(f"`{c}` {histories.schema[c].dataType.simpleString()}" for c in keys)
    return met.mapInArrow(lambda batches: _score(batches, keys, k, most_edges), f"{kinds}, items array<bigint>, {LISTS}")


def _score(batches: Iterator[pa.RecordBatch], keys: list[str], k: int, most_edges: int) -> Iterator[pa.RecordBatch]:
    """Score whole histories; the last one of a batch may go on in the next."""
    waiting = []
    for batch in batches:
        starts = np.flatnonzero(batch.column("pos").to_numpy() == 0)
        if len(starts) and (waiting or starts[-1]):
            yield from _score_histories(waiting + [batch.slice(0, starts[-1])], keys, k, most_edges)
            waiting = []
        waiting.append(batch.slice(starts[-1]) if len(starts) else batch)
    if waiting:
        yield from _score_histories(waiting, keys, k, most_edges)


def _ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of every range, one range after another."""
    return np.arange(lengths.sum()) + np.repeat(starts - np.cumsum(lengths) + lengths, lengths)


def _score_histories(batches: list[pa.RecordBatch], keys: list[str], k: int, most_edges: int) -> Iterator[pa.RecordBatch]:
    events = pa.Table.from_batches(batches).combine_chunks()
    if not events.num_rows:
        return
    column = {c: events.column(c).chunk(0) for c in events.column_names}
    aids = column["aid"].to_numpy()
    first = np.flatnonzero(column["pos"].to_numpy() == 0)
    served = column["served"].take(pa.array(first))
    fields = served.flatten()
    begin = np.repeat(first, served.value_lengths().to_numpy())
    length = fields.field("n").to_numpy().astype(np.int64)
    sizes = column["code"].value_lengths().fill_null(0).to_numpy().astype(np.int64)
    edge_at = np.concatenate([[0], np.cumsum(sizes)])
    code, high, low = (column[c].flatten().to_numpy() for c in ("code", "high", "low"))
    scale = column["scale"].drop_null().to_numpy().max(initial=1.0)
    work = np.cumsum(edge_at[begin + length] - edge_at[begin] + 2 * length)
    cuts = np.searchsorted(work, np.arange(most_edges, work[-1], most_edges))
    for a, b in zip([0, *cuts], [*cuts, len(work)]):
        if a == b:
            continue
        event = _ranges(begin[a:b], length[a:b])
        row = np.repeat(np.arange(b - a), length[a:b])
        edge = _ranges(edge_at[event], sizes[event])
        nothing = np.zeros(2 * len(event), dtype=np.int64)
        lists = _best(b - a, np.concatenate([np.repeat(row, sizes[event]), row, row]),
                      np.concatenate([code[edge], aids[event] * 2, aids[event] * 2 + 1]),
                      np.concatenate([high[edge], nothing]), np.concatenate([low[edge], nothing]),
                      len(edge), scale, k)
        items = pa.ListArray.from_arrays(_offsets(length[a:b]), pa.array(aids[event]))
        names = keys + ["items", "clicks", "click_scores", "buys", "buy_scores"]
        yield pa.RecordBatch.from_arrays([fields.field(c).slice(a, b - a) for c in keys] + [items, *lists], names=names)


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), type=pa.int32())


def _best(n: int, row: np.ndarray, code: np.ndarray, high: np.ndarray, low: np.ndarray, n_edges: int,
          scale: float, k: int) -> list[pa.Array]:
    """Sum the edges of each row and code and rank them; entries from ``n_edges`` on are seen items."""
    least, most = int(code.min()), int(code.max())
    if n * (most - least + 1) < 2**63:
        order = np.argsort(row * (most - least + 1) + (code - least))
    else:
        order = np.lexsort((code, row))
    row, code = row[order], code[order]
    start = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (code[1:] != code[:-1])]))
    new = ~np.logical_or.reduceat(order >= n_edges, start)
    high, low = np.add.reduceat(high[order], start)[new], np.add.reduceat(low[order], start)[new]
    row, code = row[start[new]], code[start[new]]
    high, low = high + low // BASE, low % BASE
    if not len(high) or np.abs(high).max() < 2**62 // BASE:
        total = high * BASE + low
        scores, order = total.astype(np.float64), np.lexsort((-total, row * 2 + code % 2))
    else:
        scores = np.array([float(x * BASE + y) for x, y in zip(high.tolist(), low.tolist())])
        order = np.lexsort((-low, -high, row * 2 + code % 2))
    group = (row * 2 + code % 2)[order]
    place = np.arange(len(group)) - np.searchsorted(group, group)
    order = order[place < k]
    lists = []
    for buys, unit in ((0, scale), (1, 1.0)):
        some = order[code[order] % 2 == buys]
        offsets = _offsets(np.bincount(row[some], minlength=n))
        lists += [pa.ListArray.from_arrays(offsets, pa.array(code[some] // 2)),
                  pa.ListArray.from_arrays(offsets, pa.array(scores[some] / unit))]
    return lists
