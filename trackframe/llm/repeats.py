"""Removal of passages that occur more than once in a corpus.

A passage counts as repeated if a run of ``window`` words also starts anywhere
else. Comparing every such run of every document would shuffle several times
the corpus, so each run is filed under an anchor: its phrase of eight words
with the lowest hash. Equal runs have equal anchors. Neighbouring runs with one
anchor form a stretch, and most copies agree in whole stretches, which are
confirmed by one hash. Only where stretches of one anchor differ are single
runs compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.neardup import mixed
from trackframe.llm.tables import documents, written

WINDOW = 35
PHRASE = 8

_A = np.uint64(0x9E3779B97F4A7C15)


def _joined(h: np.ndarray, size: int, shift: int) -> np.ndarray:
    """Hashes of runs that begin at each place and join the run there with the one ``shift`` further on."""
    return mixed(h[: len(h) - shift] * _A + h[shift:] + np.uint64(size))


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of ``size`` words from the hashes of the words."""
    done = 1
    while done < size:
        step = min(done, size - done)
        words = _joined(words, done + step, step)
        done += step
    return words


class Passages:
    """The runs of one text: their hashes, anchors and stretches."""

    def __init__(self, text: bytes | None, window: int):
        self.words = (text or b"").split()
        self.runs = np.zeros(0, np.uint64)
        self.starts = self.ends = np.zeros(0, np.int64)
        if len(self.words) < window:
            return
        h = np.fromiter(map(xxhash.xxh3_64_intdigest, self.words), np.uint64, len(self.words))
        self.runs = run_hashes(h, window)
        phrase = min(PHRASE, window)
        low, covered, span = run_hashes(h, phrase), 1, window - phrase + 1
        while covered < span:
            step = min(covered, span - covered)
            low = np.minimum(low[: len(low) - step], low[step:])
            covered += step
        cuts = np.flatnonzero(low[1:] != low[:-1]) + 1
        self.starts, self.ends = np.append(0, cuts), np.append(cuts, len(low))
        self.anchors = low[self.starts].view(np.int64)
        total = np.append(np.uint64(0), np.cumsum(mixed(self.runs), dtype=np.uint64))
        length = (self.ends - self.starts).astype(np.uint64)
        self.stretches = mixed(total[self.ends] - total[self.starts] + length * _A).view(np.int64)

    def repeated(self, stretches: np.ndarray, runs: np.ndarray) -> np.ndarray:
        """Which words lie in a run that repeats: within the text, in one of the stretches, or among ``runs``."""
        hit = np.zeros(len(self.words), bool)
        if not len(self.runs):
            return hit
        _, inverse, counts = np.unique(self.runs, return_inverse=True, return_counts=True)
        bad = (counts[inverse] > 1) | np.isin(self.runs.view(np.int64), runs)
        bad |= np.repeat(np.isin(self.stretches, stretches), self.ends - self.starts)
        edges = np.zeros(len(self.words) + 1, np.int64)
        edges[: len(bad)] += bad
        edges[len(self.words) - len(bad) + 1 :] -= bad
        return np.cumsum(edges)[:-1] > 0


def mark_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Rows of ``docs`` (``doc_id``, ``text``) with what repeats in them.

    Adds ``row_key``, and the lists ``stretches`` and ``runs`` for
    :meth:`Passages.repeated`; both are null for texts without repeats elsewhere.
    """
    texts = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.col("text").cast("binary").alias("text"))

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [Passages(t, window) for t in batch.column(1).to_pylist()]
            sizes = [len(p.starts) for p in found]
            held = [p for p in found if len(p.starts)]
            keys = np.repeat(batch.column(0).to_numpy(), sizes)
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys), pa.array(np.concatenate([p.anchors for p in held] or none)), pa.array(np.concatenate([p.stretches for p in held] or none))],
                ["row_key", "anchor", "stretch"])

    filed = written(texts.select("row_key", "text").mapInArrow(stretches, "row_key long, anchor long, stretch long"), "stretches")
    kinds = filed.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.min("row_key").alias("sample"))
    anchors = kinds.groupBy("anchor").agg(F.sum("n").alias("total"), F.count("*").alias("kinds")).where("total > 1").select("anchor", "kinds")
    kinds = kinds.join(anchors, "anchor").select("anchor", "stretch", (F.col("n") > 1).alias("whole"), F.when(F.col("kinds") > 1, F.col("sample")).alias("sample"))
    # Of the stretches that differ under one anchor, one of each kind shows its runs.
    hits = filed.join(kinds, ["anchor", "stretch"]).where(F.col("whole") | (F.col("row_key") == F.col("sample")))
    hits = written(hits.groupBy("row_key").agg(
        F.collect_set(F.when(F.col("whole"), F.col("stretch"))).alias("stretches"),
        F.collect_set(F.when(F.col("row_key") == F.col("sample"), F.col("stretch"))).alias("shown")), "stretch-hits")

    def shown_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, runs = [], []
            for key, text, shown in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                p = Passages(text, window)
                own = np.unique(p.runs[np.repeat(np.isin(p.stretches, np.array(shown, np.int64)), p.ends - p.starts)].view(np.int64))
                runs.append(own)
                keys.append(np.full(len(own), key, np.int64))
            none = [np.zeros(0, np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(keys or none)), pa.array(np.concatenate(runs or none))], ["row_key", "run"])

    asked = texts.select("row_key", "text").join(hits.where(F.size("shown") > 0).select("row_key", "shown"), "row_key")
    runs = written(asked.mapInArrow(shown_runs, "row_key long, run long"), "runs")
    again = runs.groupBy("run").agg(F.count("*").alias("n")).where("n > 1").select("run")
    lists = runs.join(again, "run").groupBy("row_key").agg(F.collect_list("run").alias("runs"))
    found = hits.select("row_key", "stretches").join(lists, "row_key", "full")
    return texts.join(found, "row_key", "left")


def remove_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Documents without the words of any run of ``window`` words that occurs more than once.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words
    joined by single spaces. Words are runs of characters other than ASCII white
    space, compared unchanged. Every occurrence goes, the first included. A null text
    has no words. Equal rows repeat each other. Other columns are ignored.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, removed, kept = [], [], []
            for text, stretches, runs in zip(*(batch.column(c).to_pylist() for c in ("text", "stretches", "runs")), strict=True):
                p = Passages(text, window)
                bad = p.repeated(np.array(stretches or [], np.int64), np.array(runs or [], np.int64))
                n.append(len(bad))
                removed.append(int(bad.sum()))
                kept.append(b" ".join(w for w, b in zip(p.words, bad.tolist(), strict=True) if not b).decode() if removed[-1] else b" ".join(p.words).decode())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())], ["doc_id", "n_words", "n_removed", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return mark_repeats(docs, window).select("doc_id", "text", "stretches", "runs").mapInArrow(cut, f"doc_id {kind}, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words removed from every document as parts of repeated runs of 35 words, and a digest of the rest."""
    return remove_repeats(documents(spark, data_dir)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
