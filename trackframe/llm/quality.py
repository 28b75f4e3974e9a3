"""Quality scores by positive-unlabelled learning.

Trusted good documents are the positives and unlabelled web text is a mixture
of good and bad. A small network minimises the non-negative unbiased risk,
which needs no trusted bad documents, only the share of good ones (the class
prior).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.tables import documents

#: At most so many rows of each kind (positive, unlabelled) fit the network.
MAX_SAMPLE = 8000
FOLDS = 5
CUT = 0.3

_KIND = np.zeros(256, np.uint8)  # classes of bytes: other, space, line end, lower, upper, digit, stop, mark, multi-byte
for _chars, _k in ((b" \t\r\x0b\x0c", 1), (b"\n", 2), (bytes(range(97, 123)), 3), (bytes(range(65, 91)), 4), (b"0123456789", 5), (b".,;:?'\"()-", 6), (b"!#$%&*+/<=>@\\^_`{|}~[]", 7), (bytes(range(128, 256)), 8)):
    _KIND[list(_chars)] = _k
N_KINDS = 9
N_FEATURES = 2 * N_KINDS + N_KINDS * N_KINDS + 10


def features(text: bytes) -> np.ndarray:
    """Shape of a whole text: kinds of characters and their neighbours, in all and at worst, and repetition.

    An empty text has zeros alone.
    """
    out = np.zeros(N_FEATURES, np.float32)
    if not text:
        return out
    kinds = _KIND[np.frombuffer(text, np.uint8)]
    n = len(kinds)
    share = np.bincount(kinds, minlength=N_KINDS) / n
    out[:N_KINDS] = np.sqrt(share)
    # The worst of up to 16 stretches shows junk in a part of a long text.
    cuts = np.linspace(0, n, min(16, 1 + n // 400) + 1).astype(int)
    out[N_KINDS : 2 * N_KINDS] = np.sqrt(np.max([np.bincount(kinds[a:b], minlength=N_KINDS) / (b - a) for a, b in zip(cuts, cuts[1:], strict=False)], axis=0))
    pairs = np.bincount(kinds[:-1] * np.uint8(N_KINDS) + kinds[1:], minlength=N_KINDS * N_KINDS)
    at = 2 * N_KINDS
    out[at : at + N_KINDS * N_KINDS] = np.sqrt(pairs / n)
    at += N_KINDS * N_KINDS
    words = text.split()
    lines = text.split(b"\n")
    w, distinct = max(len(words), 1), set(words)
    again = sum(a == b for a, b in zip(words, words[1:], strict=False))
    third = max(w // 3, 1)
    out[at:] = (
        np.log1p(n) / 10, np.log1p(w) / 10, np.sqrt(again / w), len(distinct) / w, np.log1p(len(distinct)) / 10, len(text) / w / 20,
        np.log1p(len(lines)) / 10, len(set(lines)) / len(lines), sum(map(len, set(lines))) / n, min(len(set(words[i : i + third])) / third for i in (0, third, 2 * third) if words[i : i + third]) if words else 0,
    )
    return out


@dataclass
class Model:
    """One hidden layer over standardised features."""

    mean: np.ndarray
    scale: np.ndarray
    weights: list[np.ndarray]

    def logits(self, x: np.ndarray) -> np.ndarray:
        a, b, c, d = self.weights
        return np.tanh(((x - self.mean) / self.scale) @ a + b) @ c + d

    def scores(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(x), -40, 40)))


def fit(positive: np.ndarray, unlabelled: np.ndarray, prior: float, hidden: int = 24, steps: int = 3000, batch: int = 512, seed: int = 5) -> Model:
    """Minimise the non-negative PU risk with the logistic loss.

    The risk of bad documents is the unlabelled risk less the share that good ones
    have in it. Where that falls below zero the network has begun to overfit,
    and the step goes the other way.
    """
    rng = np.random.default_rng(seed)
    both = np.concatenate([positive, unlabelled])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    p, u = (positive - mean) / scale, (unlabelled - mean) / scale
    w = [rng.normal(0, p.shape[1] ** -0.5, (p.shape[1], hidden)), np.zeros(hidden), rng.normal(0, hidden**-0.5, hidden), np.zeros(())]
    first, second = [np.zeros_like(x) for x in w], [np.zeros_like(x) for x in w]
    average = [np.zeros_like(x) for x in w]
    for step in range(1, steps + 1):
        xp, xu = p[rng.integers(0, len(p), batch)], u[rng.integers(0, len(u), batch)]
        x = np.concatenate([xp, xu])
        h = np.tanh(x @ w[0] + w[1])
        z = h @ w[2] + w[3]
        s = 1 / (1 + np.exp(-np.clip(z, -40, 40)))
        loss_bad = np.logaddexp(0, z)  # of calling a document bad
        bad_risk = loss_bad[batch:].mean() - prior * loss_bad[:batch].mean()
        bad = np.concatenate([-prior * s[:batch], s[batch:]]) / batch
        good = np.concatenate([prior * (s[:batch] - 1), np.zeros(batch)]) / batch
        g = good + bad if bad_risk >= 0 else -bad
        back = np.outer(g, w[2]) * (1 - h * h)
        grads = [x.T @ back + 1e-4 * w[0], back.sum(0), h.T @ g + 1e-4 * w[2], g.sum()]
        rate = 0.01 * (1 - step / (steps + 1))
        for i, grad in enumerate(grads):
            first[i] = 0.9 * first[i] + 0.1 * grad
            second[i] = 0.999 * second[i] + 0.001 * grad * grad
            w[i] = w[i] - rate * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
        if step > steps // 2:
            average = [a + x / (steps - steps // 2) for a, x in zip(average, w, strict=True)]
    return Model(mean, scale, average)


def _featured(rows: DataFrame) -> np.ndarray:
    """Features of a bounded sample, computed on the executors."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([features(t or b"").tobytes() for t in batch.column(0).to_pylist()], pa.binary())], ["f"])

    found = rows.select(F.col("text").cast("binary")).mapInArrow(compute, "f binary").toArrow().column("f").to_pylist()
    return np.array([np.frombuffer(f, np.float32) for f in found], np.float64).reshape(len(found), N_FEATURES)


def held_out(doc_id: str) -> Column:
    """The fold that no training sees: ids whose digits have a CRC32 divisible by 5. A null id is not in it."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, max_sample: int = MAX_SAMPLE) -> Model | None:
    """Fit a model on at most ``max_sample`` positives and as many unlabelled documents.

    Both samples are the rows with the lowest hash of their id. The prior is
    estimated from all labels outside the held-out fold, as the smoothed share
    of good ones. Null labels are ignored. Without a positive or an unlabelled
    document there is no model.
    """
    known = labels.where(F.col("quality").isNotNull() & ~held_out("doc_id")).select("doc_id", "quality")
    good, n = known.agg(F.sum(F.col("quality").cast("long")), F.count("*")).first()
    if not good:
        return None
    first = F.xxhash64(F.lit("sample"), "doc_id")
    chosen = known.where("quality = 1").select("doc_id").distinct().orderBy(first).limit(max_sample)
    positive = _featured(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    keys = docs.where(~held_out("doc_id")).select("doc_id").distinct().orderBy(first).limit(max_sample)
    unlabelled = _featured(docs.join(F.broadcast(keys), "doc_id", "left_semi"))
    if not len(positive) or not len(unlabelled):
        return None
    return fit(positive, unlabelled, (good + 1) / (n + 2))


def score(docs: DataFrame, model: Model | None) -> DataFrame:
    """All rows and columns of ``docs`` with a ``quality_score`` from 0 to 1 for the whole text.

    Null texts count as empty. Without a model every score is 0.5.
    """
    if model is None:
        return docs.withColumn("quality_score", F.lit(0.5))

    @F.pandas_udf("double")
    def quality(texts):
        import pandas as pd

        found = np.array([features(t or b"") for t in texts], np.float64).reshape(len(texts), N_FEATURES)
        return pd.Series(model.scores(found))

    return docs.withColumn("quality_score", quality(F.col("text").cast("binary")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels outside the held-out fold."""
    docs = documents(spark, data_dir)
    model = train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    return score(docs, model).select(
        "doc_id", held_out("doc_id").alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= CUT).cast("int").alias("predicted"))
