"""Groups of words that differ by one letter, each led by its commonest spelling.

Words stand in a trie whose levels are counts of one group of letters after another. One
inserted, deleted or replaced letter adds at most one to one count and takes
at most one from another, so a depth-first search with a surplus and a deficit of
one each reaches every near word. The letters of the words in its leaves are then
compared.

The trie is cut into shards by its first level: one edit leaves three of a word's four
parts as they are, so near words share these parts. That also keeps shards
small, since their words differ in a few neighbouring letters only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.copies import lower_ascii
from trackframe.llm.tables import written

LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_COUNT = 2
RATIO = 10  # a form is at least so many times as frequent as its variant
PARTS = 4
GROUPS = ("e", "ai", "nt", "hr", "ou", "sl", "cd")  # all other letters are one more group
CHUNK = 200_000
SHARDED = "key long, short int, part int, word string, n long"
PAIRS = "word string, n long, near string, near_n long"


def count_words(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT) -> DataFrame:
    """``word`` and its number of uses ``n``: unbroken runs of letters of all whole texts, with A-Z in lower case."""
    run = F.lit(f"[{LETTERS}]{{{min_letters},}}")
    words = docs.select(F.explode(F.regexp_extract_all(lower_ascii(F.col("text")), run, F.lit(0))).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count)


def shard_keys(word: Column) -> Column:
    """The shards in which a word may meet near ones: each with one of its parts left out.

    A pair meets in the shards of its shorter length, so a word has those of
    its own length and of one letter less. For either length the parts' bounds are the same.
    """
    keys = []
    for less in (0, 1):
        short = F.char_length(word) - less
        for part in range(PARTS):
            begin, end = F.floor(short * part / PARTS).cast("int"), F.floor(short * (part + 1) / PARTS).cast("int")
            rest = (F.substring(word, F.lit(1), begin), F.substring(word, end + 1 + less, short))
            keys.append(F.struct(F.xxhash64(short, F.lit(part), *rest).alias("key"), short.alias("short"), F.lit(part).alias("part")))
    return F.array(*keys)


def letter_counts(words: list[str]) -> np.ndarray:
    """One row of counts for each word, in the order of the trie's levels. The last group makes up the length."""
    group = np.full(0x110000, len(GROUPS), np.uint8)
    for k, letters in enumerate(GROUPS):
        group[[ord(c) for c in letters]] = k
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), np.uint32)
    width = len(GROUPS) + 1
    cells = np.repeat(np.arange(len(words)) * width, lengths) + group[codes]
    return np.bincount(cells, minlength=len(words) * width).reshape(-1, width)


class Trie:
    """A trie over rows of numbers, level by level. A node is known by its place among its level's sorted codes."""

    def __init__(self, first: np.ndarray, counts: np.ndarray):
        self.base = int(counts.max(initial=0)) + 3  # a count of one more or less stays within a node's codes
        self.levels: list[np.ndarray] = []
        node = first
        for column in counts.T:
            codes, node = np.unique(node * self.base + column + 1, return_inverse=True)
            self.levels.append(codes)
        self.members = np.argsort(node, kind="stable")
        self.bounds = np.searchsorted(node[self.members], np.arange(len(self.levels[-1]) + 1))

    def search(self, rows: np.ndarray, nodes: np.ndarray, counts: np.ndarray, level: int = 0, surplus: int = 1, deficit: int = 1) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Depth-first from ``nodes``, for many rows at a time: gives rows with the leaves they reach."""
        if level == len(self.levels) or not len(rows):
            yield rows, nodes
            return
        codes = self.levels[level]
        for step in (0, *[1] * surplus, *[-1] * deficit):
            wanted = nodes * self.base + counts[rows, level] + 1 + step
            child = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
            there = codes[child] == wanted
            yield from self.search(rows[there], child[there], counts, level + 1, surplus - (step > 0), deficit - (step < 0))


def edited_letter(a: str, b: str) -> int | None:
    """Where one edit turns ``a`` into ``b``, which is as long or one letter longer; None if it takes more or none."""
    at = next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), len(a))
    return at if a != b and a[at + (len(a) == len(b)) :] == b[at + 1 :] else None


def near_pairs(rows: pa.Table) -> pa.RecordBatch:
    """Near words among the rows of some whole shards. Each pair is given in both directions, from one of its shards only."""
    words, n = rows["word"].to_pylist(), rows["n"].to_pylist()
    short, part = rows["short"].to_pylist(), rows["part"].to_pylist()
    first = np.unique(rows["key"].to_numpy(), return_inverse=True)[1]
    counts = letter_counts(words)
    trie = Trie(first, counts)
    seekers = np.flatnonzero(counts.sum(axis=1) == np.array(short))
    found: list[tuple[str, int, str, int]] = []
    for own, leaves in trie.search(seekers, first[seekers], counts):
        for i, leaf in zip(own.tolist(), leaves.tolist(), strict=True):
            for j in trie.members[trie.bounds[leaf] : trie.bounds[leaf + 1]].tolist():
                a, b = words[i], words[j]
                if len(a) == len(b) and a >= b or (at := edited_letter(a, b)) is None:
                    continue
                if short[i] * part[i] // PARTS <= min(at, short[i] - 1) < short[i] * (part[i] + 1) // PARTS:
                    found += [(a, n[i], b, n[j]), (b, n[j], a, n[i])]
    columns = list(zip(*found, strict=True)) or [[]] * 4
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64()) * 2, strict=True)], ["word", "n", "near", "near_n"])


def _search_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Search sorted rows in chunks that end where a shard ends."""
    held = None
    for batch in batches:
        more = pa.Table.from_batches([batch])
        held = more if held is None else pa.concat_tables([held, more])
        if len(held) >= CHUNK:
            keys = held["key"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if cut:
                yield near_pairs(held.slice(0, cut))
                held = held.slice(cut)
    if held is not None and len(held):
        yield near_pairs(held)


def near_words(words: DataFrame) -> DataFrame:
    """Every two words that differ by exactly one inserted, deleted or replaced letter, in both directions."""
    sharded = words.select(F.explode(shard_keys(F.col("word"))).alias("at"), "word", "n").select("at.*", "word", "n")
    return sharded.repartition("key").sortWithinPartitions("key").mapInArrow(_search_shards, PAIRS)


def follow_forms(forms: DataFrame) -> DataFrame:
    """The last form that each word's forms lead to, as ``word`` and ``root``.

    Each pass doubles the steps taken. A form is far more frequent than its
    variant, so chains are short and never lead back.
    """
    roots = written(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        after = roots.select(F.col("word").alias("root"), F.col("root").alias("after"))
        moved = written(roots.join(after, "root", "left").select("word", F.coalesce("after", "root").alias("root"), F.isnotnull("after").alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            return roots


def spelling_groups(docs: DataFrame, min_letters: int = MIN_LETTERS, min_count: int = MIN_COUNT, ratio: int = RATIO) -> DataFrame:
    """Words of all texts, each with its likely proper form.

    Words are runs of at least ``min_letters`` letters, with A-Z in lower case,
    used ``min_count`` times or more. A word's ``form`` is the most frequent
    word one edit away (of equally frequent ones the first in code-point
    order), if it is at least ``ratio`` times as frequent, else null. Returns ``word``,
    ``form``, ``root`` (the last form that forms lead to), ``n``, ``n_near`` (number of words
    one edit away) and ``form_n``. Null and empty texts hold no words, repeated
    rows count again, and other columns are ignored.
    """
    words = written(count_words(docs, min_letters, min_count), "words")
    best = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), F.col("near").alias("form"))).alias("best"))
    led = -F.col("best.less") >= ratio * F.col("n")
    grouped = written(words.join(best, "word", "left").select(
        "word", F.when(led, F.col("best.form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(led, -F.col("best.less")).alias("form_n")), "forms")
    roots = follow_forms(grouped.where("form is not null"))
    return grouped.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
