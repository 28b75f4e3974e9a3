"""Stretches of text that repeat one sequence of words over and over.

The suffixes of a text are joined into classes by falling length of their
common prefix, and each class keeps its positions in order. Two positions that
become neighbours in a class, no further apart than the prefix they share, are
the first two periods of a run. Every run turns up this way exactly once: a
position between them would give the run a shorter period.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 6
MIN_PERIODS = 4
RUNS = "array<struct<start:long,length:long,period:long>>"
RUN_TYPE = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))


def least_shared(min_words: int, min_periods: int) -> int:
    """Words that the first two periods of any run share at least."""
    short = min_words // min_periods
    return min([(min_periods - 1) * (short + 1)] + [min_words - short] * (short > 0))


def repeated_parts(words: list[bytes], gram: int) -> np.ndarray:
    """Numbers of the words in any sequence of ``gram`` words that occurs more than once."""
    n = len(words) - gram + 1
    if n < 2:
        return np.empty(0, np.int64)
    codes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    mixed = np.zeros(n, np.uint64)
    for k in range(gram):
        mixed = mixed * np.uint64(0x9E3779B97F4A7C15) + codes[k : k + n]
    order = np.argsort(mixed)
    same = np.flatnonzero(mixed[order[1:]] == mixed[order[:-1]])
    if not len(same):
        return same
    edge = np.zeros(len(words) + 1, np.int64)
    begins = np.union1d(order[same], order[same + 1])
    edge[begins] += 1
    edge[begins + gram] -= 1
    return np.flatnonzero(np.cumsum(edge[:-1]))


def sorted_suffixes(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The suffixes in order, and how many words each shares with the next, by doubling the compared length."""
    n = len(codes)
    ranks, levels, span = np.unique(codes, return_inverse=True)[1].astype(np.int64), [], 1
    while True:
        levels.append(ranks.astype(np.int32))
        if ranks.max() == n - 1:
            break
        after = np.zeros(n, np.int64)
        after[: n - span] = ranks[span:] + 1
        ranks = np.unique(ranks * (n + 1) + after, return_inverse=True)[1]
        span *= 2
    order = np.empty(n, np.int64)
    order[ranks] = np.arange(n)
    a, b, shared = order[:-1], order[1:], np.zeros(n - 1, np.int64)
    for k, level in reversed(list(enumerate(levels))):
        i, j = a + shared, b + shared
        inside = np.maximum(i, j) < n
        equal = np.zeros(n - 1, bool)
        equal[inside] = level[i[inside]] == level[j[inside]]
        shared[equal] += 1 << k
    return order, shared


def new_neighbours(links: Iterator[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Unite the classes of linked positions; gives each pair of positions that become neighbours in a class.

    ``links`` come as (position, position, shared words), most shared first. The
    smaller class moves into the larger one, so a position moves a logarithmic
    number of times at most.
    """
    home: dict[int, list[int]] = {}
    for a, b, shared in links:
        small, large = home.get(a) or [a], home.get(b) or [b]
        if len(small) > len(large):
            small, large = large, small
        places = [bisect(large, p) for p in small]
        last = len(small) - 1
        for k, (p, at) in enumerate(zip(small, places, strict=True)):
            if at and (not k or places[k - 1] != at):
                yield large[at - 1], p, shared
            if at < len(large) and (k == last or places[k + 1] != at):
                yield p, large[at], shared
        for k, (p, at) in enumerate(zip(small, places, strict=True)):
            large.insert(at + k, p)
            home[p] = large
        home[large[0]] = home[a] = home[b] = large


def find_runs(words: list[bytes], min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> list[tuple[int, int, int]]:
    """All maximal runs as (start, length, period), sorted.

    A run is at least ``min_words`` long, holds at least ``min_periods`` (two or
    more) of its smallest period, and no word beside it continues the period.
    """
    gram = least_shared(min_words, min_periods)
    at = repeated_parts(words, gram)
    if not len(at):
        return []
    # Only repeated parts can hold a run. Between them stands a code of its own.
    ids: dict[bytes, int] = {}
    codes = np.fromiter((ids.setdefault(words[i], len(ids)) for i in at), np.int64, len(at))
    gaps = np.flatnonzero(np.diff(at) > 1) + 1
    codes = np.insert(codes, gaps, len(ids) + np.arange(len(gaps)))
    at = np.insert(at, gaps, -1)
    order, shared = sorted_suffixes(codes)
    links = np.argsort(-shared, kind="stable")[: np.count_nonzero(shared >= gram)]
    text, runs = codes.tolist(), []
    for i, j, common in new_neighbours(zip(order[links].tolist(), order[links + 1].tolist(), shared[links].tolist(), strict=True)):
        period = j - i
        if common >= (min_periods - 1) * period and common + period >= min_words and (i == 0 or text[i - 1] != text[j - 1]):
            runs.append((int(at[i]), common + period, period))
    return sorted(runs)


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that stay when each run keeps its first period only."""
    gone = np.zeros(len(words), bool)
    for start, length, period in runs:
        gone[start + period : start + length] = True
    return [words[i] for i in np.flatnonzero(~gone)] if runs else words


def collapse_runs(docs: DataFrame, min_words: int = MIN_WORDS, min_periods: int = MIN_PERIODS) -> DataFrame:
    """Periodic runs of words in every whole text, and the text with each run cut to its first period.

    Words are what ASCII white space parts. Returns ``doc_id``, ``runs`` (an
    array of ``start``, ``length`` and ``period`` in words, sorted) and ``kept``
    (the remaining words, joined by one space). A null or blank text has no runs
    and an empty ``kept``. Each row is handled alone, so repeated rows and null
    ids stay. Other columns are ignored.
    """
    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, kept = [], []
            for text in batch["text"].cast(pa.large_binary()).to_pylist():
                words = (text or b"").split()
                runs.append(find_runs(words, min_words, min_periods))
                kept.append(b" ".join(without_repeats(words, runs[-1])))
            found = pa.array([[dict(zip(("start", "length", "period"), r, strict=True)) for r in own] for own in runs], RUN_TYPE)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], found, pa.array(kept, pa.binary()).cast(pa.string())], ["doc_id", "runs", "kept"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(collapse, f"doc_id {kind}, runs {RUNS}, kept string")


def longest_run(runs: str) -> F.Column:
    """The longest of an array of runs; of equally long ones the first, then the one of smallest period."""
    ranked = F.transform(runs, lambda r: F.struct(r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period")))
    best = F.array_max(ranked)
    return F.struct((-best.start).alias("start"), best.length.alias("length"), (-best.period).alias("period"))
