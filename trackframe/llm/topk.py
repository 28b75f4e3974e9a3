"""Exact top-k search by inner product with MaxScore pruning.

Each dimension of a vector is a term, and its values over a block of
candidates are that term's postings. Bounds of what each term can add split a
query's terms: the essential ones are scored for all candidates of a block, the others
only for candidates that can still reach the query's k-th best score.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

K = 10
CANDIDATE_BLOCK = 4096
QUERY_BLOCK = 1024
PROBED_TERMS = 8  # terms added between two looks at the bounds
EXACT = 2.0**53  # sums of whole numbers below this are exact in doubles
LONG_MAX = 2**63 - 1


def top_of_block(postings: np.ndarray, ids: np.ndarray, query: np.ndarray, own: int | None, k: int) -> list[tuple[int, int]]:
    """The k best (score, id) of one block for one query; ties go to the smaller id.

    ``postings`` has a row per term and a column per candidate, ids ascending.
    """
    low, high = query * postings.min(1), query * postings.max(1)
    best, worst = np.maximum(low, high), np.minimum(low, high)
    order = np.argsort(worst - best, kind="stable")  # widest range first
    reach = np.append(np.cumsum(best[order][::-1])[::-1], 0)  # what terms from here on can add

    # A sample scored in full gives a first k-th best score.
    sample = np.flatnonzero(ids[: 16 * k] != own) if own is not None else np.arange(min(len(ids), 16 * k))
    full = query @ postings[:, sample]
    floor = np.partition(full, -k)[-k] if len(full) >= k else -np.inf

    # The terms from `split` on can't reach that score by themselves.
    split = int(np.argmax(reach < floor)) if (reach < floor).any() else len(query)
    left = np.arange(len(ids)) if own is None else np.flatnonzero(ids != own)
    scores = query[order[:split]] @ postings[order[:split]][:, left]
    while split < len(query):
        keep = scores + reach[split] >= floor
        left, scores = left[keep], scores[keep]
        terms = order[split : split + PROBED_TERMS]
        scores = scores + query[terms] @ postings[np.ix_(terms, left)]
        split += PROBED_TERMS
    top = np.lexsort((ids[left], -scores))[:k]
    return [(int(scores[i]), int(ids[left[i]])) for i in top]


def search_block(group: pd.DataFrame, k: int) -> pd.DataFrame:
    """Best candidates of one block for each query of one block."""
    parts = {asked: rows for asked, rows in group.groupby("asked")}
    out: list[tuple[int, int, int]] = []
    if len(parts) == 2:
        held = parts[False].sort_values("vec_id", kind="stable")
        ids = held["vec_id"].to_numpy()
        postings = np.floor(np.stack(held["vector"].to_numpy()).astype(np.float64) * 1024).T.copy()
        queries = np.floor(np.stack(parts[True]["vector"].to_numpy()).astype(np.float64) * 1024)
        exact = np.abs(postings).max(initial=0) * np.abs(queries).max(initial=0) * len(postings) < EXACT
        for own, query in zip(parts[True]["vec_id"].tolist(), queries, strict=True):
            if exact:
                found = top_of_block(postings, ids, query, own, k)
            else:  # whole numbers of any size
                sums = np.array([int(x) for x in query], object) @ np.array([[int(x) for x in row] for row in postings], object)
                found = sorted((-min(max(s, -LONG_MAX - 1), LONG_MAX), int(i)) for s, i in zip(sums, ids, strict=True) if i != own)[:k]
                found = [(-s, i) for s, i in found]
            out += [(own, i, s) for s, i in found]
    return pd.DataFrame(out, columns=["query_id", "vec_id", "score"]).astype("int64")


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = K) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both tables have ``vec_id`` and ``vector``. Components count as
    floor(1024 x). Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller id, and a query never finds its own id.
    Vectors that are null or hold a null, NaN or infinite component take no part, and
    vectors meet only those of their own length. Other columns are ignored.

    Candidates and queries are dealt into blocks of bounded size. Every block of
    queries meets every block of candidates in a task of its own, which
    returns k rows per query.
    """

    def usable(df: DataFrame) -> DataFrame:
        finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
        return df.select("vec_id", "vector").where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0)).where(finite)

    held, asked = usable(vectors), usable(queries)
    n_held = max(1, math.ceil(held.count() / CANDIDATE_BLOCK))
    n_asked = max(1, math.ceil(asked.count() / QUERY_BLOCK))

    def deal(df: DataFrame, own: str, n: int, other: str, n_other: int, role: bool) -> DataFrame:
        block = F.pmod(F.xxhash64("vec_id", "vector"), F.lit(n)).cast("int")
        return df.select("vec_id", "vector", F.size("vector").alias("length"), F.lit(role).alias("asked"), block.alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(n_other - 1))).alias(other))

    dealt = deal(held, "held_block", n_held, "asked_block", n_asked, False).unionByName(deal(asked, "asked_block", n_asked, "held_block", n_held, True))
    found = dealt.groupBy("length", "held_block", "asked_block").applyInPandas(lambda group: search_block(group, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth embedding among all others."""
    vectors = spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet").withColumnRenamed("embedding", "vector")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0))
