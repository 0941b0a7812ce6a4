"""The sequence model: padding, an independent per-row encoder, brute-force top-k, slicing."""

from __future__ import annotations

import math
import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from sessionflow.operators import sequence
from sessionflow.tables import read_table, table_path


def test_prepare_sequences(spark):
    h = spark.createDataFrame([(1, [5, 0, 9]), (2, [])], "session bigint, items array<bigint>")
    rows = {r.session: r for r in sequence.prepare_sequences(h, max_len=5).collect()}
    assert rows[1].item_indices == [0, 0, 6, 1, 10] and rows[1].mask == [0.0, 0.0, 1.0, 1.0, 1.0]
    assert rows[2].item_indices == [0] * 5 and rows[2].mask == [0.0] * 5


def test_multi_objective_offsets(spark):
    ranked = spark.createDataFrame([(1, r, r) for r in range(1, 14)], "session bigint, rank int, aid bigint")
    out = sequence.sequence_multi_objective(ranked, k=3).collect()
    lists = {}
    for r in sorted(out, key=lambda r: (r.objective, r["rank"])):
        lists.setdefault(r.objective, []).append(r.aid)
    assert lists == {"clicks": [1, 2, 3], "carts": [3, 4, 5], "orders": [6, 7, 8]}


def _per_position_encoder(items, emb, w, max_len=50, d=32):
    """A plain per-position implementation written independently of the batched one."""
    tail = items[-max_len:]
    idx = [0] * (max_len - len(tail)) + [a + 1 for a in tail]
    mask = [0] * (max_len - len(tail)) + [1] * len(tail)

    def ln(v, g, b):
        m = sum(v) / d
        var = sum((x - m) ** 2 for x in v) / d
        return [(x - m) / math.sqrt(var + 1e-5) * gi + bi for x, gi, bi in zip(v, g, b)]

    def lin(v, W, b):
        return [sum(W[o][i] * v[i] for i in range(len(v))) + b[o] for o in range(len(b))]

    x = []
    for j in range(max_len):
        e = emb.get(idx[j], [0.0] * d)
        x.append([e[c] * math.sqrt(d) + w["position_embedding"][j][c] for c in range(d)])
    for layer in range(2):
        p = f"encoder.layer{layer}."
        a = [ln(v, w[p + "attn_norm.weight"], w[p + "attn_norm.bias"]) for v in x]
        qkv = [lin(v, w[p + "attn.in_proj.weight"], w[p + "attn.in_proj.bias"]) for v in a]
        new = []
        for j in range(max_len):
            allowed = [i for i in range(j + 1) if mask[i] == 1 or i == j]
            s = [sum(qkv[j][c] * qkv[i][d + c] for c in range(d)) / math.sqrt(d) for i in allowed]
            top = max(s)
            ws = [math.exp(v - top) for v in s]
            tot = sum(ws)
            att = [sum(ws[n] / tot * qkv[i][2 * d + c] for n, i in enumerate(allowed)) for c in range(d)]
            o = lin(att, w[p + "attn.out_proj.weight"], w[p + "attn.out_proj.bias"])
            new.append([x[j][c] + o[c] for c in range(d)])
        x = new
        out = []
        for v in x:
            f = ln(v, w[p + "ffn_norm.weight"], w[p + "ffn_norm.bias"])
            h = [max(0.0, t) for t in lin(f, w[p + "ffn.linear1.weight"], w[p + "ffn.linear1.bias"])]
            g = lin(h, w[p + "ffn.linear2.weight"], w[p + "ffn.linear2.bias"])
            out.append([v[c] + g[c] for c in range(d)])
        x = out
    return ln(x[-1], w["final_norm.weight"], w["final_norm.bias"])


@pytest.fixture(scope="module")
def model(spark, sf001):
    weights = sequence.load_weights(read_table(spark, sf001, "model_weights"))
    table = pq.read_table(table_path(sf001, "item_vectors"))
    emb = {int(i): list(map(float, e)) for i, e in zip(table["item_index"].to_pylist(), table["embedding"].to_pylist())}
    return weights, emb


def test_encoder_matches_per_row_version(spark, sf001, model):
    weights, emb = model
    rows = [(1, [3, 17, 3, 250]), (2, list(range(60))), (3, [0])]
    h = spark.createDataFrame(rows, "session bigint, items array<bigint>")
    got = {r.session: r.vector for r in
           sequence.encode_sequences(h, table_path(sf001, "item_vectors"), weights).collect()}
    wl = {k: v.tolist() for k, v in weights.items()}
    for session, items in rows:
        want = _per_position_encoder(items, emb, wl)
        assert np.allclose(got[session], want, atol=1e-4), session


def test_top_k_matches_brute_force(spark, sf001, model):
    weights, emb = model
    rows = [(1, [3, 17, 3, 250]), (2, list(range(40)))]
    h = spark.createDataFrame(rows, "session bigint, items array<bigint>")
    path = table_path(sf001, "item_vectors")
    vecs = {r.session: np.array(r.vector, dtype=np.float64)
            for r in sequence.encode_sequences(h, path, weights).collect()}
    ranked = sequence.sequence_top_k(h, path, weights, k=20).collect()
    for session, items in rows:
        seen = {a + 1 for a in items}
        scores = sorted(((float(np.dot(vecs[session], emb[i])), i) for i in emb if i >= 1 and i not in seen),
                        key=lambda t: (-t[0], t[1]))[:20]
        got = sorted((r for r in ranked if r.session == session), key=lambda r: r["rank"])
        assert [r.aid + 1 for r in got] == [i for _, i in scores]
        assert all(a not in items for a in (r.aid for r in got))


def test_streamed_catalogue_equals_cached(spark, sf001, model):
    weights, _ = model
    h = spark.createDataFrame([(1, [3, 17, 250])], "session bigint, items array<bigint>")
    path = table_path(sf001, "item_vectors")
    cached = [(r["rank"], r.aid) for r in sequence.sequence_top_k(h, path, weights, k=10).collect()]
    streamed = [(r["rank"], r.aid) for r in sequence.sequence_top_k(h, path, weights, k=10, cache_bytes=0).collect()]
    assert sorted(cached) == sorted(streamed)
    assert os.path.exists(path)


def test_catalogue_follows_its_files_and_takes_sparse_indices(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path = str(tmp_path / "items.parquet")
    for value, cache_bytes in ((1.0, 1 << 20), (2.0, 1 << 20), (3.0, 0)):
        pq.write_table(pa.table({"item_index": [10**12, 0, 5], "embedding": [[value] * 32, [0.0] * 32, [-value] * 32]}), path)
        catalogue = sequence.Catalogue(path, cache_bytes)
        found = catalogue.lookup(np.array([[0, 5, 7, 10**12]]))
        assert found[0, :, 0].tolist() == [0.0, -value, 0.0, value]
        assert sorted(i for items, _ in catalogue.blocks() for i in items) == [5, 10**12]


def test_search_is_exact_among_near_and_equal_scores_and_reads_the_catalogue_once():
    random = np.random.default_rng(3)
    emb = np.repeat(random.normal(size=(1500, sequence.HIDDEN)), 4, axis=0)
    emb[::2] *= 1 + 1e-9  # apart in double precision only
    items, reads = np.arange(1, len(emb) + 1), []

    class Blocks:
        def blocks(self):
            reads.append(1)
            for s in range(0, len(items), 2500):
                yield items[s:s + 2500], emb[s:s + 2500]

    vectors = random.normal(size=(sequence.QUERY_BLOCK + 5, sequence.HIDDEN))
    seen = [np.unique(random.integers(1, len(emb), n % 7 * 40)) for n in range(len(vectors))]
    found, scores = sequence.top_k_numpy(vectors, seen, Blocks(), 7)
    for vector, barred, best, their in zip(vectors, seen, found, scores):
        exact = np.einsum("j,ij->i", vector, emb)
        exact[barred - 1] = -np.inf
        want = np.lexsort((items, -exact.round(12)))[:7]
        assert best.tolist() == items[want].tolist()
        assert np.allclose(their, exact[want], rtol=0, atol=1e-12)
    assert len(reads) == 1


@pytest.mark.parametrize("size", [0, 5, 8, 1003])
def test_few_true_flags_are_all_found(size):
    for share in (0, 0.01, 1):
        flags = np.random.default_rng(size).random(size) < share
        assert sequence.few_true(flags).tolist() == np.flatnonzero(flags).tolist()


def test_a_large_catalogue_is_not_held_in_memory(tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq

    path, n = str(tmp_path / "items.parquet"), 1_600_000
    emb = pa.FixedSizeListArray.from_arrays(pa.array(np.random.default_rng(1).random(n * 32, dtype=np.float32)), 32)
    table = pa.table({"item_index": np.arange(n), "embedding": emb.cast(pa.list_(pa.float32()))})
    pq.write_table(table, path, row_group_size=20_000, use_dictionary=False)
    del table, emb
    before = pa.total_allocated_bytes()
    most = max(pa.total_allocated_bytes() for _ in sequence.Catalogue(path, cache_bytes=0).blocks()) - before
    assert most < os.path.getsize(path) / 2


def test_objectives_share_one_ranking(spark):
    ranked = spark.range(3).mapInArrow(lambda batches: batches, "id long").selectExpr(
        "id session", "explode(sequence(1, 30)) rank").selectExpr("session", "rank", "cast(rank as bigint) aid")
    out = sequence.sequence_multi_objective(ranked)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    assert {(r.objective, r["rank"], r.aid) for r in out.collect()} == {
        (name, n, n + offset) for name, offset in (("clicks", 0), ("carts", 2), ("orders", 5)) for n in range(1, 21)}
