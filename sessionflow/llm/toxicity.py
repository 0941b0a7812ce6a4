"""Toxicity scores from subword embeddings.

A text is a bag of character runs of 3 to 6 bytes, so that unseen spellings
share most runs with known ones. Each run has an embedding; the average over a
window of text goes into a linear softmax, and both are trained together. Toxic
texts are toxic somewhere, not everywhere: a text counts as its most toxic
window, in training as in scoring.

Since the softmax is linear, a trained model comes down to one number per run,
and whole texts are scored in a few array operations.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sessionflow.llm.columns import free_name, quoted, text_function

RUNS = (3, 4, 5, 6)
BUCKETS = 1 << 17
WINDOW = 96
#: Labelled texts of each class that a model learns from, at most.
SAMPLE = 1500
#: Longer texts are not learned from, so that a sample's size is bounded; they are scored like all others.
SAMPLE_BYTES = 20_000
_LETTERS = np.array([32 if b < 128 and not chr(b).isalpha() else b for b in range(256)], np.uint8)


def run_buckets(text: str) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and run length, the bucket of the run that begins there, and whether it stays in one word.

    A run may include the space before and the one after its word.
    """
    data = _LETTERS[np.frombuffer(f" {text.lower()} ".encode("utf-8", "surrogatepass"), np.uint8)]
    padded = np.concatenate([data, np.full(RUNS[-1], 32, np.uint8)])
    hashes, crossed = np.zeros(len(data), np.uint32), np.zeros(len(data), bool)
    buckets, valid = np.zeros((len(RUNS), len(data)), np.int32), np.zeros((len(RUNS), len(data)), bool)
    for n in range(1, RUNS[-1] + 1):
        hashes = (hashes ^ padded[n - 1:n - 1 + len(data)]) * np.uint32(0x01000193)
        if n in RUNS:
            i = RUNS.index(n)
            buckets[i], valid[i] = (hashes ^ (hashes >> np.uint32(15))) & np.uint32(BUCKETS - 1), ~crossed
        if n > 1:
            crossed |= padded[n - 1:n - 1 + len(data)] == 32
    return buckets, valid


def best_window(weights: np.ndarray, buckets: np.ndarray, valid: np.ndarray) -> tuple[float, int]:
    """The highest average weight of the runs in any window, and where that window begins."""
    sums = np.zeros((2, buckets.shape[1] + 1))
    np.cumsum(np.where(valid, weights[buckets], 0).sum(axis=0), out=sums[0, 1:])
    np.cumsum(valid.sum(axis=0), out=sums[1, 1:])
    size = min(WINDOW, buckets.shape[1])
    total, count = sums[:, size:] - sums[:, :sums.shape[1] - size]
    means = total / np.maximum(count, size)
    return float(means.max()), int(means.argmax())


@dataclass
class ToxicityModel:
    """A weight per bucket, and slope and offset that turn a window's average into log odds."""

    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str) -> float:
        best = best_window(self.weights, *run_buckets(text))[0]
        return float(1 / (1 + np.exp(-np.clip(self.slope * best + self.offset, -30, 30))))


def _fit_embeddings(bags: list[np.ndarray], labels: np.ndarray, first: np.ndarray, size: int = 4,
                    steps: int = 60, rate: float = 20.0) -> np.ndarray:
    """Train embeddings and softmax together on bags of buckets; return the log odds that each bucket adds.

    Training starts from the log odds ``first``. Plain gradient steps move a
    bucket by how often it occurs, so that rare runs of single texts stay put.
    """
    random = np.random.default_rng(7)
    used, flat = np.unique(np.concatenate(bags), return_inverse=True)
    lengths = np.array([len(bag) for bag in bags])
    rows = np.repeat(np.arange(len(bags)), lengths)
    starts = np.cumsum(lengths) - lengths
    vectors, softmax = random.normal(0, 0.01, (len(used), size)), random.normal(0, 0.1, (size, 2))
    vectors[:, 0], softmax[0] = first[used], (-0.5, 0.5)
    scale, offset = 10.0, np.array([1.0, -1.0])
    target = np.eye(2)[labels]
    balance = (len(labels) / (2 * np.maximum(target.sum(axis=0), 1)))[labels][:, None]
    for _ in range(steps):
        means = np.add.reduceat(vectors[flat], starts) / lengths[:, None]
        logits = scale * means @ softmax + offset
        odds = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = balance * (odds / odds.sum(axis=1, keepdims=True) - target) / len(bags)
        back = scale * error @ softmax.T / lengths[:, None]
        vectors -= rate * np.stack([np.bincount(flat, back[rows, k], len(used)) for k in range(size)], axis=1)
        softmax -= scale * means.T @ error
        offset -= error.sum(axis=0)
    weights = np.zeros(BUCKETS)
    weights[used] = vectors @ (softmax[:, 1] - softmax[:, 0])
    return weights


def _fit_line(values: np.ndarray, labels: np.ndarray, importance: np.ndarray) -> tuple[float, float]:
    """Slope and offset of a logistic regression on one value, by Newton's method with a small penalty."""
    spread = values.std() or 1.0
    x = np.stack([(values - values.mean()) / spread, np.ones(len(values))], axis=1)
    line = np.zeros(2)
    for _ in range(30):
        odds = 1 / (1 + np.exp(-np.clip(x @ line, -30, 30)))
        curve = (x * (importance * odds * (1 - odds))[:, None]).T @ x + 0.05 * np.eye(2)
        line -= np.linalg.solve(curve, x.T @ (importance * (odds - labels)) + 0.05 * line)
    return line[0] / spread, line[1] - line[0] * values.mean() / spread


def _telling_buckets(runs: Iterable[tuple[np.ndarray, np.ndarray]], toxic: np.ndarray, errors: float = 4.0) -> np.ndarray:
    """First weights: the log odds of buckets that clearly more toxic texts than others contain.

    ``errors`` is the least difference of the two shares in standard errors.
    """
    counts, texts = np.zeros((2, BUCKETS)), np.bincount(toxic, minlength=2)[:, None]
    for (buckets, valid), mark in zip(runs, toxic):
        counts[mark, np.unique(buckets[valid])] += 1
    clean, marked = (counts + 0.5) / (texts + 1)
    both = (counts.sum(axis=0) + 0.5) / (texts.sum() + 1)
    clear = marked - clean > errors * np.sqrt(both * (1 - both) * (1 / texts).sum())
    return np.where(clear, np.log(marked / clean), 0)


def fit(texts: list[str], labels: list[int], share: float, rounds: int = 2) -> ToxicityModel:
    """Train on texts with labels 0 and 1, of which all rows have ``share`` ones.

    A fifth of the texts only sets slope and offset. Without texts of both
    classes every score is ``share``. The runs of a text take 20 times its size,
    so they are made anew whenever they are needed, for one text at a time.
    """
    toxic = np.array(labels, int)
    if len(set(labels)) < 2:
        odds = np.clip(share, 1e-6, 1 - 1e-6)
        return ToxicityModel(np.zeros(BUCKETS), 0.0, float(np.log(odds / (1 - odds))))
    held = np.arange(len(texts)) % 5 == 0
    weights = _telling_buckets((run_buckets(texts[k]) for k in np.flatnonzero(~held)), toxic[~held])
    for _ in range(rounds):
        bags = []
        for k in np.flatnonzero(~held):
            buckets, valid = run_buckets(texts[k])
            at = best_window(weights, buckets, valid)[1]
            bag = buckets[:, at:at + WINDOW][valid[:, at:at + WINDOW]]
            bags.append(bag if len(bag) else np.zeros(1, np.int32))
        weights = _fit_embeddings(bags, toxic[~held], weights)
    best = np.array([best_window(weights, *run_buckets(texts[k]))[0] for k in np.flatnonzero(held)])
    weight = np.where(toxic[held] == 1, share / toxic.mean(), (1 - share) / (1 - toxic.mean()))
    return ToxicityModel(weights, *_fit_line(best, toxic[held], weight))


def is_held_out(id: Column) -> Column:
    """One row in five, by id, that no model learns from."""
    return F.coalesce(F.crc32(id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train_toxicity(documents: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> ToxicityModel:
    """Fit a model on documents (doc_id, text) that ``labels`` (doc_id, toxic) covers.

    At most ``sample`` texts of each class are used, those with the smallest
    hash of their text. Held-out rows are never read for training.
    """
    marks = labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic").distinct()
    marks = marks.where(~is_held_out(F.col("doc_id")))
    counts = {row["toxic"]: row["count"] for row in marks.groupBy("toxic").count().collect()}
    texts = documents.select("doc_id", "text").where(F.octet_length("text").between(1, SAMPLE_BYTES))
    texts = texts.withColumn("order", F.xxhash64("text"))
    ranked = texts.select("doc_id", "order").join(marks, "doc_id")
    chosen = [ranked.where(F.col("toxic") == mark).orderBy("order", "doc_id").limit(sample) for mark in (0, 1)]
    rows = texts.join(F.broadcast(chosen[0].union(chosen[1]).distinct()), ["doc_id", "order"]).select(
        "toxic", "text").distinct().collect()
    rows.sort(key=lambda row: (hash_order(row["text"]), row["text"], row["toxic"]))
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    return fit([row["text"] for row in rows], [row["toxic"] for row in rows], share)


def hash_order(text: str) -> int:
    """A fixed order that has nothing to do with a text's class."""
    from zlib import crc32

    return crc32(text.encode("utf-8", "surrogatepass"))


def toxicity(df: DataFrame, model: ToxicityModel, text: str = "text") -> Column:
    """The score, from 0 to 1, of each whole text; null texts count as empty."""
    shared = df.sparkSession.sparkContext.broadcast(model)
    score = text_function(lambda texts: pa.array([shared.value.score(t or "") for t in texts], pa.float64()), "double")
    return score(F.col(quoted(text)))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, its score, and the predicted label."""
    model = train_toxicity(documents, labels)
    return documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                            toxicity(documents, model).alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Drop the documents that score 0.5 or more; rows and columns of all others stay as they are."""
    score = free_name(documents, "score")
    model = train_toxicity(documents, labels)
    return documents.withColumn(score, toxicity(documents, model)).where(F.col(score) < 0.5).drop(score)
