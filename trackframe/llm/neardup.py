"""Near-duplicate documents by MinHash with tensored banding.

Two small collections of MinHash tuples are computed per document. Every pair
of a tuple from the first and one from the second forms a table key, so m + m
tuples serve m * m tables. Documents that share a key are candidates. Cheap
upper bounds discard most of those, and the rest are confirmed on their
full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.components import connected_components
from trackframe.llm.tables import documents, written

TUPLES = 6  # per collection: 36 tables from 12 tuples
TUPLE_SIZE = 2
SLOTS = 128  # of the count sketch that bounds an overlap
CELL = 1024  # members of one table key that meet in one block

_MIX_A, _MIX_B, _MIX_C = (np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB))
_SEEDS = np.random.default_rng(71).integers(1, 2**63, 2 * TUPLES * TUPLE_SIZE, dtype=np.uint64) | np.uint64(1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_B
    x = (x ^ (x >> np.uint64(27))) * _MIX_C
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` words, A-Z in lower case; of all words if they are fewer."""
    words = (text or b"").lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    h = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    size = min(size, len(words))
    total = np.full(len(h) - size + 1, size, np.uint64)
    for i in range(size):
        total = mixed(total * _MIX_A + h[i : len(h) - size + 1 + i])
    return np.unique(total)


def _sketches(size: int):
    """Per text: key and size of its shingle set, its MinHash tuples and its counts by slot."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, tuples, slots = [], [], [], []
            for text in batch.column(1).to_pylist():
                s = shingle_set(text, size)
                sizes.append(len(s))
                if not len(s):
                    keys.append(None), tuples.append(None), slots.append(None)
                    continue
                keys.append(xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63)
                low = np.array([mixed(s * seed).min() for seed in _SEEDS]).reshape(2 * TUPLES, TUPLE_SIZE)
                joined = low[:, 0]
                for i in range(1, TUPLE_SIZE):
                    joined = mixed(joined * _MIX_A + low[:, i])
                tuples.append(joined.view(np.int64).tolist())
                slots.append(np.minimum(np.bincount((s % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS), 65535).astype(np.uint16).tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(keys, pa.int64()), pa.array(sizes, pa.int64()), pa.array(tuples, pa.list_(pa.int64())), pa.array(slots, pa.binary())],
                ["doc_id", "set_key", "n_shingles", "tuples", "slots"])

    return run


def _grouped(batches: Iterator[pa.RecordBatch], keys: int) -> Iterator[pa.Table]:
    """Runs of rows that agree in their first ``keys`` columns, from sorted batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not len(batch):
            continue
        ids = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in range(keys)])
        cuts = [0, *(np.flatnonzero((ids[:, 1:] != ids[:, :-1]).any(0)) + 1).tolist(), len(batch)]
        for a, b in zip(cuts, cuts[1:], strict=False):
            key = tuple(ids[:, a])
            if key != last and held:
                yield pa.Table.from_batches(held)
                held = []
            last = key
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held)


def _likely_pairs(percent: int, forest: bool):
    """For each block of members of a table key, pairs of different components that may be similar enough.

    With ``forest`` only the likeliest pairs that join all of them, at most one less
    than there are members; otherwise all such pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a_out, b_out = [], []
        for group in _grouped(batches, 3):
            if len(group) < 2:
                continue
            nodes, comps, sizes = (group.column(c).to_numpy() for c in ("node", "component", "n_shingles"))
            slots = np.stack([np.frombuffer(x, np.uint16) for x in group.column("slots").to_pylist()]).astype(np.int32)
            found = []
            for i in range(len(nodes) - 1):
                # What two sets share is at most the lower count of each slot.
                rest = np.flatnonzero((comps[i + 1 :] != comps[i]) & (100 * np.minimum(sizes[i + 1 :], sizes[i]) >= percent * np.maximum(sizes[i + 1 :], sizes[i]))) + i + 1
                if not len(rest):
                    continue
                most = np.minimum(slots[rest], slots[i]).sum(1)
                union = sizes[rest] + sizes[i] - most
                for k in np.flatnonzero(100 * most >= percent * union):
                    found.append((-most[k] / union[k], i, int(rest[k])))
            if forest:
                root = {c: c for c in comps.tolist()}

                def top(c: int) -> int:
                    while root[c] != c:
                        root[c] = c = root[root[c]]
                    return c

                found.sort()
            for _, i, k in found:
                if forest:
                    x, y = top(int(comps[i])), top(int(comps[k]))
                    if x == y:
                        continue
                    root[x] = y
                a_out.append(min(nodes[i], nodes[k]))
                b_out.append(max(nodes[i], nodes[k]))
            if len(a_out) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.int64()), pa.array(b_out, pa.int64())], ["a", "b"])
                a_out, b_out = [], []
        yield pa.RecordBatch.from_arrays([pa.array(a_out, pa.int64()), pa.array(b_out, pa.int64())], ["a", "b"])

    return run


def _confirmed(percent: int):
    """The pairs whose full sets are similar enough."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(batch.column("set_a"), batch.column("set_b"), strict=True):
                a, b = (np.frombuffer(s.as_buffer(), np.uint64) for s in (x, y))
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Link documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest id that a
    document reaches over links, itself included. Shingles are runs of
    ``shingle`` words; a shorter text is one shingle. Texts that are null or
    without words link with nothing. Other columns are ignored.

    Documents with equal sets are one node from the start, so copies cost nothing.
    Two passes look for links: the first tests, in each table key, the likeliest
    pairs that would join its members; the second all remaining pairs of
    different components whose bound allows a link. Members of a frequent key
    are dealt into blocks. A pair shares no key with a chance of 0.43% at 80% similarity
    and 0.09% at 85%; it is missed then, unless further links join it.
    """
    def tabled(df: DataFrame) -> DataFrame:
        return df.select("doc_id", F.col("text").cast("binary").alias("text"))

    sketches = written(
        tabled(docs).mapInArrow(_sketches(shingle), f"{docs.select('doc_id').schema.simpleString()[7:-1].replace(':', ' ')}, set_key long, n_shingles long, tuples array<long>, slots binary"),
        "shingle-sketches",
    )
    with_set = sketches.where(F.col("set_key").isNotNull())
    nodes = with_set.groupBy(F.col("set_key").alias("node")).agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("tuples").alias("tuples"), F.first("slots").alias("slots"))
    nodes = written(nodes, "shingle-nodes")

    tables = [F.xxhash64(F.lit(i * TUPLES + j), F.col("tuples")[i], F.col("tuples")[TUPLES + j]) for i in range(TUPLES) for j in range(TUPLES)]
    keyed = nodes.select("node", F.explode(F.array(*tables)).alias("key"))
    shared = keyed.groupBy("key").agg(F.count("*").alias("members")).where("members > 1")
    members = written(keyed.join(shared, "key"), "table-keys")

    # Full sets are made only for documents that share a key with another text.
    wanted = members.select("node").distinct().join(nodes, "node").select("doc_id").distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(t, shingle).tobytes() for t in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array([xxhash.xxh3_64_intdigest(s) - 2**63 for s in sets], pa.int64()), pa.array(sets, pa.binary())], ["node", "full"])

    sets = written(tabled(docs).join(wanted, "doc_id", "left_semi").mapInArrow(full_sets, "node long, full binary").dropDuplicates(["node"]), "shingle-sets")

    def links(components: DataFrame | None, forest: bool) -> DataFrame:
        held = members.join(nodes.select("node", "n_shingles", "slots"), "node")
        if components is None:
            held = held.withColumn("component", F.col("node"))
        else:
            held = held.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
            open_keys = held.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low <> high").select("key")
            held = held.join(open_keys, "key", "left_semi")
        cells = F.ceil(F.col("members") / CELL).cast("int")
        own = F.pmod(F.xxhash64("node"), cells).cast("int")
        blocks = F.transform(F.sequence(F.lit(0), cells - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
        dealt = held.select("key", F.explode(blocks).alias("block"), "node", "component", "n_shingles", "slots")
        dealt = dealt.select("key", "block.x", "block.y", "node", "component", "n_shingles", "slots")
        pairs = dealt.repartition("key", "x", "y").sortWithinPartitions("key", "x", "y").mapInArrow(_likely_pairs(percent, forest), "a long, b long").distinct()
        both = pairs.join(sets.select(F.col("node").alias("a"), F.col("full").alias("set_a")), "a").join(sets.select(F.col("node").alias("b"), F.col("full").alias("set_b")), "b")
        return written(both.select("a", "b", "set_a", "set_b").mapInArrow(_confirmed(percent), "a long, b long"), "near-links")

    first = links(None, forest=True)
    every = first.union(links(connected_components(first), forest=False))
    found = with_set.select("doc_id", "set_key").join(connected_components(every).withColumnRenamed("node", "set_key"), "set_key", "left")
    # Name each component after its smallest document.
    groups = written(found.select("set_key", F.coalesce("component", "set_key").alias("component"), "doc_id"), "near-groups")
    named = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    keys = groups.select("set_key", "component").distinct().join(named, "component").select("set_key", "component_id")
    return sketches.join(keys, "set_key", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their three-word shingles, and the one of each to keep."""
    found = near_duplicates(documents(spark, data_dir), percent=85, shingle=3)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
