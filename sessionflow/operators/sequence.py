"""Sequence-model recommendation: a two-layer self-attention encoder (SASRec-style)
over the last 50 items of each history, scored against the whole catalogue.

Spark prepares the padded index arrays with built-in array functions; the
numeric work runs in Arrow batches (``mapInArrow``) with NumPy:

* the encoder weights are a fixed set of small tensors (27 rows, a few
  hundred kilobytes), shipped to tasks with the function;
* the item embeddings are read by each task straight from the catalogue's
  Parquet files (never through the driver). When the catalogue fits under
  ``cache_bytes`` it is held once per Python worker; otherwise every batch of
  histories streams the catalogue in blocks and keeps a running top-k, so
  memory stays bounded whatever the catalogue size.

Scores are exact brute-force dot products: each history sees every item.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionflow.functions.events import CARTS, CLICKS, ORDERS
from sessionflow.runtime import ship_package

MAX_LEN = 50
HIDDEN = 32
LAYER_NORM_EPS = 1e-5
DEFAULT_CACHE_BYTES = 1 << 28
QUERY_BLOCK = 256
ITEM_BLOCK = 65536
ITEM_TILE = 2048

# Offsets of the three objectives in one ranked list of k + 10 items.
OBJECTIVE_OFFSETS = {CLICKS: 0, CARTS: 2, ORDERS: 5}


def load_weights(model_weights: DataFrame) -> dict[str, np.ndarray]:
    """Encoder tensors by name, reshaped. The table is fixed-size (27 small tensors)."""
    rows = model_weights.select("tensor", "shape", "vals").collect()
    return {r["tensor"]: np.asarray(r["vals"], dtype=np.float64).reshape(r["shape"]) for r in rows}


def prepare_sequences(histories: DataFrame, keys: Sequence[str] = ("session",), max_len: int = MAX_LEN) -> DataFrame:
    """Last ``max_len`` items, each plus 1, left-padded with 0, with a 0/1 mask."""
    items = F.coalesce(F.col("items"), F.array().cast("array<bigint>"))
    n = F.size(items)
    tail = F.slice(items, F.greatest(n - max_len + 1, F.lit(1)), max_len)
    pad = F.lit(max_len) - F.size(tail)
    idx = F.concat(F.array_repeat(F.lit(0).cast("bigint"), pad), F.transform(tail, lambda x: x + 1))
    mask = F.concat(F.array_repeat(F.lit(0.0).cast("float"), pad),
                    F.array_repeat(F.lit(1.0).cast("float"), F.size(tail)))
    return histories.select(*keys, idx.alias("item_indices"), mask.alias("mask"))


# ---------------------------------------------------------------- numpy core

def _layer_norm(x, w, b):
    mean = x.mean(axis=-1, keepdims=True)
    var = ((x - mean) ** 2).mean(axis=-1, keepdims=True)
    return (x - mean) / np.sqrt(var + LAYER_NORM_EPS) * w + b


def encode_numpy(emb: np.ndarray, mask: np.ndarray, w: dict[str, np.ndarray], layers: int = 2) -> np.ndarray:
    """Last-position vectors of the encoder for a batch.

    ``emb`` is ``[B, L, D]`` item embeddings (zeros at padding), ``mask`` is
    ``[B, L]``. Position j attends to i when ``i <= j`` and i is a real item
    or ``i == j``.
    """
    b, length, d = emb.shape
    x = emb * math.sqrt(d) + w["position_embedding"][None, :length, :]
    causal = np.tril(np.ones((length, length), dtype=bool))
    allowed = causal[None, :, :] & ((mask[:, None, :] > 0) | np.eye(length, dtype=bool)[None, :, :])
    for layer in range(layers):
        p = f"encoder.layer{layer}."
        a = _layer_norm(x, w[p + "attn_norm.weight"], w[p + "attn_norm.bias"])
        qkv = a @ w[p + "attn.in_proj.weight"].T + w[p + "attn.in_proj.bias"]
        q, k, v = qkv[..., :d], qkv[..., d:2 * d], qkv[..., 2 * d:]
        scores = (q @ np.swapaxes(k, 1, 2)) / math.sqrt(d)
        scores = np.where(allowed, scores, -np.inf)
        scores = scores - scores.max(axis=-1, keepdims=True)
        weights = np.exp(scores)
        weights = weights / weights.sum(axis=-1, keepdims=True)
        x = x + (weights @ v) @ w[p + "attn.out_proj.weight"].T + w[p + "attn.out_proj.bias"]
        f = _layer_norm(x, w[p + "ffn_norm.weight"], w[p + "ffn_norm.bias"])
        h = np.maximum(f @ w[p + "ffn.linear1.weight"].T + w[p + "ffn.linear1.bias"], 0.0)
        x = x + h @ w[p + "ffn.linear2.weight"].T + w[p + "ffn.linear2.bias"]
    x = _layer_norm(x, w["final_norm.weight"], w["final_norm.bias"])
    return x[:, -1, :]


class Catalogue:
    """Item embeddings read by a task from the catalogue's Parquet files.

    A worker keeps the last version it read of a catalogue within
    ``cache_bytes``, and reads it anew once its files have changed.
    """

    _cache: dict[str, tuple[tuple, tuple[np.ndarray, np.ndarray]]] = {}

    def __init__(self, path: str, cache_bytes: int = DEFAULT_CACHE_BYTES, dim: int = HIDDEN):
        import pyarrow.dataset as ds

        self.dim = dim
        self.dataset = ds.dataset(path, format="parquet")
        self.held = None
        kind = self.dataset.schema.field("embedding").type.value_type.to_pandas_dtype()
        rows = self.dataset.count_rows()
        if rows * dim * np.dtype(kind).itemsize <= cache_bytes:
            files = self.dataset.filesystem.get_file_info(self.dataset.files)
            version = tuple((f.path, f.size, f.mtime_ns) for f in files)
            known, self.held = Catalogue._cache.get(path, (None, None))
            if known != version:
                self.held = self._sorted(rows, kind)
                Catalogue._cache[path] = version, self.held

    def _sorted(self, rows: int, kind: type) -> tuple[np.ndarray, np.ndarray]:
        """Distinct indices in order, with their embeddings; of a repeated index, the last row."""
        idx, vecs, n = np.empty(rows, dtype=np.int64), np.empty((rows, self.dim), dtype=kind), 0
        for some, their in self._read():
            idx[n:n + len(some)], vecs[n:n + len(some)] = some, their
            n += len(some)
        if (idx[1:] > idx[:-1]).all():
            return idx, vecs
        items, last = np.unique(idx[::-1], return_index=True)
        return items, vecs[::-1][last]

    def _read(self):
        """``(indices, embeddings)`` of every row, a block at a time; nothing is read far ahead."""
        for name in self.dataset.files:
            with self.dataset.filesystem.open_input_file(name) as file:
                for batch in pq.ParquetFile(file).iter_batches(ITEM_BLOCK, columns=["item_index", "embedding"],
                                                               use_threads=False):
                    vals = batch.column("embedding").flatten().to_numpy(zero_copy_only=False)
                    yield (batch.column("item_index").to_numpy().astype(np.int64),
                           vals.reshape(batch.num_rows, self.dim))

    def lookup(self, idx: np.ndarray) -> np.ndarray:
        """Embeddings of an array of indices, zeros where absent."""
        wanted = np.unique(idx)
        found = np.zeros((len(wanted), self.dim), dtype=np.float64)
        if self.held is not None:
            items, vecs = self.held
            if len(items):
                at = np.minimum(np.searchsorted(items, wanted), len(items) - 1)
                hit = items[at] == wanted
                found[hit] = vecs[at[hit]]
        else:
            for items, vecs in self._read():
                at = np.minimum(np.searchsorted(wanted, items), len(wanted) - 1)
                hit = wanted[at] == items
                found[at[hit]] = vecs[hit]
        return found[np.searchsorted(wanted, idx)]

    def blocks(self):
        """``(indices, embeddings)`` blocks of every item with index >= 1."""
        if self.held is not None:
            items, vecs = self.held
            for s in range(int(np.searchsorted(items, 1)), len(items), ITEM_BLOCK):
                yield items[s:s + ITEM_BLOCK], vecs[s:s + ITEM_BLOCK]
            return
        for idx, vecs in self._read():
            keep = idx >= 1
            yield idx[keep], vecs[keep]


def top_k_numpy(vectors: np.ndarray, seen: list[np.ndarray], catalogue: Catalogue, k: int):
    """Exact top-k items by dot product, excluding each row's seen indices.

    Returns ``(indices, scores)`` of shape ``[B, k]``; missing slots hold -1 /
    -inf when fewer than k items remain. Ties go to the smaller index. The
    catalogue is read once for all rows.
    """
    parts = [_Leaders(vectors[s:s + QUERY_BLOCK], seen[s:s + QUERY_BLOCK], k)
             for s in range(0, len(vectors), QUERY_BLOCK)]
    room = np.empty(QUERY_BLOCK * ITEM_TILE, dtype=np.float32), np.empty(QUERY_BLOCK * ITEM_TILE, dtype=bool)
    for idx, emb in catalogue.blocks():
        single = emb.astype(np.float32, copy=False)
        sizes = np.sqrt(np.einsum("ij,ij->i", emb, emb, dtype=np.float64))
        largest = sizes[np.isfinite(sizes)].max(initial=0.0)
        for part in parts:
            part.add(idx, emb, single, largest, room)
    for part in parts:
        part.settle()
    if not parts:
        return np.zeros((0, k), dtype=np.int64), np.zeros((0, k))
    return np.concatenate([p.items for p in parts]), np.concatenate([p.scores for p in parts])


class _Leaders:
    """The best ``k`` unseen items so far for a few vectors.

    Single-precision scores, which are fast, only tell which items cannot be
    among the best: those below the k-th best score by more than the rounding
    error. The others are scored in double precision.
    """

    ROUNDING = 4e-6  # of a single-precision dot product of 32 terms, relative to both lengths

    def __init__(self, vectors: np.ndarray, seen: list[np.ndarray], k: int):
        self.vectors, self.k, self.seen = vectors, k, seen
        self.single = vectors.astype(np.float32)
        self.sizes = np.sqrt((vectors ** 2).sum(axis=1))
        self.items = np.full((len(vectors), k), -1, dtype=np.int64)
        self.scores = np.full((len(vectors), k), -np.inf)
        self.waiting, self.n_waiting = [], 0
        self.seen_items = np.unique(np.concatenate(seen))
        rows = np.repeat(np.arange(len(seen)), [len(x) for x in seen])
        self.seen_keys = np.sort(rows * len(self.seen_items) + np.searchsorted(self.seen_items, np.concatenate(seen)))

    def add(self, idx: np.ndarray, emb: np.ndarray, single: np.ndarray, largest: float,
            room: tuple[np.ndarray, np.ndarray]) -> None:
        """Take in a block of items; ``largest`` is the length of its longest embedding.

        Scores and their comparisons are written to ``room``: new memory for each tile takes longer than the products.
        """
        slack = self.ROUNDING * largest * self.sizes
        for s in range(0, len(idx), ITEM_TILE):
            tile = single[s:s + ITEM_TILE]
            scores, high = (x[:len(self.single) * len(tile)].reshape(len(self.single), len(tile)) for x in room)
            np.matmul(self.single, tile.T, out=scores)
            least = self.scores[:, -1] - slack
            if self.n_waiting == 0 and scores.shape[1] > self.k and np.isneginf(least).any():
                _exclude(scores, idx[s:s + ITEM_TILE], self.seen)
                least = np.maximum(least, np.partition(scores, -self.k, axis=1)[:, -self.k] - 2 * slack)
            np.greater_equal(scores, np.nextafter(least.astype(np.float32), np.float32(-np.inf))[:, None], out=high)
            hits = few_true(high.reshape(-1))
            if len(hits):
                rows, at = np.divmod(hits, scores.shape[1])
                self._wait(rows, idx[s + at], emb[s + at])
            if self.n_waiting > 2 * self.k * len(self.vectors) or np.isneginf(self.scores[:, -1]).any():
                self.settle()

    def _wait(self, rows: np.ndarray, items: np.ndarray, emb: np.ndarray) -> None:
        if len(self.seen_items):
            p = np.minimum(np.searchsorted(self.seen_items, items), len(self.seen_items) - 1)
            keys = rows * len(self.seen_items) + p
            q = np.minimum(np.searchsorted(self.seen_keys, keys), len(self.seen_keys) - 1)
            new = (self.seen_items[p] != items) | (self.seen_keys[q] != keys)
            rows, items, emb = rows[new], items[new], emb[new]
        scores = np.einsum("ij,ij->i", self.vectors[rows], emb, dtype=np.float64)
        self.waiting.append((rows, items, scores))
        self.n_waiting += len(rows)

    def settle(self) -> None:
        """Merge the waiting items into the best ones."""
        if not self.n_waiting:
            return
        held = np.nonzero(self.items >= 0)
        rows, items, scores = (np.concatenate(x) for x in zip(
            (held[0], self.items[held], self.scores[held]), *self.waiting))
        order = np.lexsort((items, -scores, rows))
        rows, items, scores = rows[order], items[order], scores[order]
        place = np.arange(len(rows)) - np.searchsorted(rows, rows)
        best = place < self.k
        self.items[rows[best], place[best]] = items[best]
        self.scores[rows[best], place[best]] = scores[best]
        self.waiting, self.n_waiting = [], 0


def few_true(flags: np.ndarray) -> np.ndarray:
    """``np.flatnonzero`` of contiguous flags that are mostly false, looking at eight of them at once."""
    whole = len(flags) // 8 * 8
    eights = np.flatnonzero(flags[:whole].view(np.uint64) != 0)
    places = np.concatenate([(eights[:, None] * 8 + np.arange(8)).reshape(-1), np.arange(whole, len(flags))])
    return places[flags[places]]


def _exclude(scores: np.ndarray, idx: np.ndarray, seen: list[np.ndarray]) -> None:
    """Set the score of every (row, seen item) found in this block to -inf."""
    lengths = np.array([len(x) for x in seen])
    if not lengths.sum():
        return
    rows = np.repeat(np.arange(len(seen)), lengths)
    wanted = np.concatenate(seen)
    order = np.argsort(idx, kind="stable")
    sorted_idx = idx[order]
    p = np.searchsorted(sorted_idx, wanted)
    p_clip = np.minimum(p, len(sorted_idx) - 1)
    hit = (p < len(sorted_idx)) & (sorted_idx[p_clip] == wanted)
    scores[rows[hit], order[p_clip[hit]]] = -np.inf


def encode_rows(idx: np.ndarray, mask: np.ndarray, catalogue: Catalogue, weights: dict[str, np.ndarray]) -> np.ndarray:
    """Encoder vectors of many rows of item indices, a few rows at a time; the catalogue is searched once."""
    items, at = np.unique(idx, return_inverse=True)
    emb, at = catalogue.lookup(items), at.reshape(idx.shape)
    return np.concatenate([encode_numpy(emb[at[s:s + QUERY_BLOCK]], mask[s:s + QUERY_BLOCK], weights)
                           for s in range(0, len(idx), QUERY_BLOCK)])


def _split_rows(values: np.ndarray, parents: np.ndarray, n: int) -> list[np.ndarray]:
    """Per-row distinct indices (value + 1) of a flattened list column."""
    if not len(values):
        return [np.zeros(0, dtype=np.int64)] * n
    lengths = np.bincount(parents, minlength=n)
    return [np.unique(x.astype(np.int64) + 1) for x in np.split(values, np.cumsum(lengths)[:-1])]


# ---------------------------------------------------------------- arrow glue

def _list_values(arr: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row id and value of every element of a list column (nulls as empty)."""
    arr = arr.combine_chunks() if isinstance(arr, pa.ChunkedArray) else arr
    parents = pc.list_parent_indices(arr).to_numpy()
    values = pc.list_flatten(arr).to_numpy(zero_copy_only=False)
    return parents, values


def _histories_to_inputs(batch: pa.RecordBatch, catalogue: Catalogue, max_len: int):
    n = batch.num_rows
    parents, values = _list_values(batch.column("items"))
    lengths = np.bincount(parents, minlength=n) if len(parents) else np.zeros(n, dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(lengths)[:-1]]) if n else np.zeros(0, dtype=np.int64)
    pos_in_row = np.arange(len(values)) - np.repeat(starts, lengths)
    from_end = np.repeat(lengths, lengths) - pos_in_row
    keep = from_end <= max_len
    slot = max_len - from_end[keep]
    idx = np.zeros((n, max_len), dtype=np.int64)
    mask = np.zeros((n, max_len), dtype=np.float64)
    idx[parents[keep], slot] = values[keep].astype(np.int64) + 1
    mask[parents[keep], slot] = 1.0
    seen = _split_rows(values, parents, n)
    return idx, mask, seen, lengths


def _fixed_vectors(vectors: np.ndarray) -> pa.Array:
    flat = pa.array(vectors.astype(np.float32).reshape(-1), type=pa.float32())
    offsets = pa.array(np.arange(0, vectors.size + 1, vectors.shape[1] if vectors.ndim == 2 else 1, dtype=np.int32))
    return pa.ListArray.from_arrays(offsets, flat)


def encode_sequences(histories: DataFrame, item_vectors_path: str, weights: dict[str, np.ndarray],
                     keys: Sequence[str] = ("session",), max_len: int = MAX_LEN,
                     cache_bytes: int = DEFAULT_CACHE_BYTES) -> DataFrame:
    """Last-position encoder vector for every non-empty history: ``keys..., vector``."""
    keys = list(keys)
    key_fields = [histories.schema[c] for c in keys]
    out_schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in key_fields) + ", vector array<float>"

    ship_package(histories.sparkSession)

    def run(batches):
        catalogue = Catalogue(item_vectors_path, cache_bytes)
        for batch in batches:
            idx, mask, _, lengths = _histories_to_inputs(batch, catalogue, max_len)
            keep = lengths > 0
            if not keep.any():
                continue
            vec = encode_rows(idx[keep], mask[keep], catalogue, weights)
            cols = [batch.column(c).filter(pa.array(keep)) for c in keys]
            yield pa.RecordBatch.from_arrays(cols + [_fixed_vectors(vec)], names=keys + ["vector"])

    return spread(histories.select(*keys, "items")).mapInArrow(run, out_schema)


def sequence_lists(histories: DataFrame, item_vectors_path: str, weights: dict[str, np.ndarray],
                   keys: Sequence[str] = ("session",), k: int = 20, max_len: int = MAX_LEN,
                   cache_bytes: int = DEFAULT_CACHE_BYTES) -> DataFrame:
    """Encode each non-empty history and rank the whole catalogue against it: ``keys..., aids, scores``.

    Padding and every item of the history are excluded; ``aid = index - 1``.
    Histories with no items give nothing.
    """
    keys = list(keys)
    ship_package(histories.sparkSession)

    def run(batches):
        catalogue = Catalogue(item_vectors_path, cache_bytes)
        for batch in batches:
            idx, mask, seen, lengths = _histories_to_inputs(batch, catalogue, max_len)
            rows = np.nonzero(lengths > 0)[0]
            if len(rows):
                vec = encode_rows(idx[rows], mask[rows], catalogue, weights)
                yield _ranked_batch(batch, keys, rows, *top_k_numpy(vec, [seen[r] for r in rows], catalogue, k))

    return spread(histories.select(*keys, "items")).mapInArrow(run, _lists_schema(histories, keys))


def sequence_top_k(histories: DataFrame, item_vectors_path: str, weights: dict[str, np.ndarray],
                   keys: Sequence[str] = ("session",), k: int = 20, max_len: int = MAX_LEN,
                   cache_bytes: int = DEFAULT_CACHE_BYTES) -> DataFrame:
    """``sequence_lists`` with one row per item: ``keys..., rank, aid, score``, ranks from 1."""
    return _by_rank(sequence_lists(histories, item_vectors_path, weights, keys, k, max_len, cache_bytes), keys)


def _lists_schema(rows: DataFrame, keys: Sequence[str]) -> str:
    return ", ".join(f"{c} {rows.schema[c].dataType.simpleString()}" for c in keys) + \
        ", aids array<bigint>, scores array<double>"


def _by_rank(lists: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lists.select(*keys, F.posexplode(F.arrays_zip("aids", "scores")).alias("_pos", "_item")).select(
        *keys, (F.col("_pos") + 1).alias("rank"), F.col("_item.aids").alias("aid"), F.col("_item.scores").alias("score"))


def spread(df: DataFrame) -> DataFrame:
    """Round-robin the rows over the shuffle partitions, at least twice the cores, before Python work.

    The inputs of the numeric steps are small in bytes but heavy in compute, so
    adaptive coalescing would otherwise pack them into a handful of tasks.
    """
    spark = df.sparkSession
    return df.repartition(max(2 * spark.sparkContext.defaultParallelism,
                              int(spark.conf.get("spark.sql.shuffle.partitions"))))


def _ranked_batch(batch, keys, sel, best_i, best_s):
    valid = (best_i >= 0) & np.isfinite(best_s)
    offsets = pa.array(np.concatenate([[0], np.cumsum(valid.sum(axis=1))]), type=pa.int32())
    take = pa.array(sel, type=pa.int64())
    return pa.RecordBatch.from_arrays(
        [batch.column(c).take(take) for c in keys]
        + [pa.ListArray.from_arrays(offsets, pa.array(best_i[valid] - 1, type=pa.int64())),
           pa.ListArray.from_arrays(offsets, pa.array(best_s[valid], type=pa.float64()))],
        names=keys + ["aids", "scores"])


def score_top_k(vectors: DataFrame, histories: DataFrame, item_vectors_path: str,
                keys: Sequence[str] = ("session",), k: int = 20,
                cache_bytes: int = DEFAULT_CACHE_BYTES) -> DataFrame:
    """Rank the catalogue against given session vectors, excluding each history's items.

    ``vectors`` holds ``keys..., vector``; ``histories`` holds ``keys..., items``.
    """
    keys = list(keys)
    joined = vectors.join(histories.select(*keys, "items"), keys, "inner")
    ship_package(vectors.sparkSession)

    def run(batches):
        catalogue = Catalogue(item_vectors_path, cache_bytes)
        for batch in batches:
            n = batch.num_rows
            vparents, vvals = _list_values(batch.column("vector"))
            vec = np.zeros((n, HIDDEN), dtype=np.float64)
            if len(vvals):
                vec = vvals.astype(np.float64).reshape(n, -1)
            iparents, ivals = _list_values(batch.column("items"))
            seen = _split_rows(ivals, iparents, n)
            rows = np.nonzero(np.bincount(iparents, minlength=n) > 0)[0] if len(iparents) else np.zeros(0, int)
            if len(rows):
                yield _ranked_batch(batch, keys, rows, *top_k_numpy(vec[rows], [seen[r] for r in rows], catalogue, k))

    return _by_rank(spread(joined.select(*keys, "vector", "items")).mapInArrow(run, _lists_schema(joined, keys)), keys)


def sequence_multi_objective(ranked: DataFrame, keys: Sequence[str] = ("session",), k: int = 20) -> DataFrame:
    """Click, cart and order lists from one ranked list of ``k + 10`` items.

    Clicks take ranks 1 to k, carts 3 to k + 2, orders 6 to k + 5; the rank
    restarts at 1 in each objective. A shorter list gives shorter slices.
    """
    places = F.array(*[F.struct(F.lit(objective).alias("objective"), (F.col("rank") - offset).cast("int").alias("rank"))
                       for objective, offset in OBJECTIVE_OFFSETS.items()])
    placed = ranked.select(*keys, "aid", F.explode(places).alias("_place"))
    return placed.filter(F.col("_place.rank").between(1, k)).select(*keys, "_place.objective", "_place.rank", "aid")


class SequenceRecommender:
    """The sequence model as a function of ``(histories, keys, k)`` for routing."""

    def __init__(self, item_vectors_path: str, weights: dict[str, np.ndarray],
                 max_len: int = MAX_LEN, cache_bytes: int = DEFAULT_CACHE_BYTES, extra: int = 10):
        self.path = item_vectors_path
        self.weights = weights
        self.max_len = max_len
        self.cache_bytes = cache_bytes
        self.extra = extra

    def __call__(self, histories: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
        ranked = sequence_top_k(histories, self.path, self.weights, keys, k + self.extra,
                                self.max_len, self.cache_bytes)
        return sequence_multi_objective(ranked, keys, k)

    def lists(self, histories: DataFrame, keys: Sequence[str], k: int) -> DataFrame:
        """The same recommendations with one row per history: ``keys..., clicks, carts, orders``."""
        ranked = sequence_lists(histories, self.path, self.weights, keys, k + self.extra,
                                self.max_len, self.cache_bytes)
        return ranked.select(*keys, *[F.slice("aids", offset + 1, k).alias(objective)
                                      for objective, offset in OBJECTIVE_OFFSETS.items()])
