"""Packing documents into training sequences by lexical retrieval.

Documents that share rare words are placed side by side. The corpus is first
sorted by the words that mark each document most, which brings related documents
into one shard. Each shard has its own BM25 inverted index. A window begins with a seed document;
the index returns the seed's nearest unused documents, which fill the window
in order of their score. A document that doesn't fit is cut, and its rest seeds
the next window, so only the last window of a shard is padded.
"""

from __future__ import annotations

import functools
import gc
import itertools
import json
import math
import os
import re
from array import array
from collections import Counter, defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.tables import documents, written
from trackframe.llm.token_counts import byte_values, tokenizer_path

LENGTH = 2048
END_OF_DOCUMENT = 1
#: Set in the last token of each word, where ids are passed on to be packed.
LAST = np.uint32(1 << 31)
#: A shard is closed once it holds so many tokens, which bounds a task's memory.
SHARD_TOKENS = 4_000_000
#: So many words, those that most documents hold, can mark a document.
MARKING_WORDS = 50_000
#: So many words of a document, those that mark it most, say where it is sorted.
KEY_WORDS = 3
#: Most words are rare, so a task that knows more of them needs more memory and is hardly faster.
CACHED_WORDS = 400_000
#: Words in at least this share of a shard's documents have a score for each document.
COMMON = 0.125
K1, B = 1.2, 0.75


#: How the lower-casing word tokenizer splits a word, and words that it changes in no other way.
WORD_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")
NOT_PLAIN = re.compile(r"[^\x20-\x7e\xa1-\u024f]|<\|")


def plain_word_encoder(spec: dict) -> Callable[[list[str]], tuple[np.ndarray, np.ndarray]] | None:
    """A fast encoder of lists of plain words, for tokenizer files that mark the last byte of a word.

    It returns the ids of all words in a row, and how many each word has. It gives the tokenizers library's ids from tiktoken: a zero byte stands for
    the mark, and its pairs with other bytes have the lowest ranks, so they merge
    first. None for files of another kind.
    """
    model, split = spec["model"], spec.get("pre_tokenizer") or {}
    steps = [n["type"] for n in (spec.get("normalizer") or {}).get("normalizers", [])]
    patterns = [p["pattern"].get("Regex") for p in split.get("pretokenizers", []) if p["type"] == "Split"]
    mark = model.get("end_of_word_suffix")
    if steps != ["NFC", "Replace", "Lowercase"] or patterns != [WORD_PARTS.pattern] or not mark or model.get("dropout"):
        return None
    import tiktoken

    special = {t["content"] for t in spec["added_tokens"]}
    ranks = {}
    for piece, i in model["vocab"].items():
        if piece not in special:
            ends = piece.endswith(mark)
            ranks[byte_values(piece[: -len(mark)] if ends else piece) + b"\0" * ends] = i
    ranks[b"\0"] = max(model["vocab"].values()) + 1  # replaces the byte itself, which plain words lack
    encode = tiktoken.Encoding("words", pat_str=r"[^\x00 ]+\x00| ", mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def encode_all(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        # Words hold no space, so its id shows where each one ends.
        lowered = " ".join(words).lower().split(" ")
        split = iter(WORD_PARTS.sub("\\g<0>\0", " ".join([w for w in lowered if not w.isalpha()])).split(" "))
        ids = np.array(encode(" ".join([w + "\0" if w.isalpha() else next(split) for w in lowered]) + " "), np.uint32)
        ends = ids == ranks[b" "]
        return ids[~ends], np.diff(np.flatnonzero(ends), prepend=-1) - 1

    return encode_all


class WordEncoder:
    """Token ids of texts, with a cache of encoded words.

    No token spans white space, so a text's ids are those of its words in a row.
    Each word is looked up once and becomes a number; the rest is array work.
    """

    def __init__(self, file: bytes):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task for each core already
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(file.decode())
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.plain = plain_word_encoder(json.loads(file))
        self.ranked: dict[bytes, int] = {}
        self.clear()

    def forget(self) -> None:
        """Forget all words but those with a rank, which most texts hold."""
        kept = [(w, i) for w, i in self.known.items() if self.ranks[i] >= 0] if self.ranked else []
        ids = [self.ids[self.starts[i] : self.starts[i] + self.sizes[i]] for _, i in kept]
        ranks = array("i", [self.ranks[i] for _, i in kept])
        self.clear()
        self.ranks = ranks
        for (word, _), own in zip(kept, ids, strict=True):
            self.known[word]  # gives it the next number
            self.starts.append(len(self.ids))
            self.sizes.append(len(own))
            self.ids.extend(own)

    def clear(self) -> None:
        self.known: defaultdict[bytes, int] = defaultdict(itertools.count().__next__)  # numbers words as they come
        # The ids of all known words, where each word's begin, how many it has, and its rank among marking words.
        self.ids, self.starts, self.sizes, self.ranks = array("I"), array("q"), array("q"), array("i")

    def rank_by(self, ranked: dict[bytes, int]) -> None:
        """Give the words of a list their ranks, and all others -1."""
        if ranked is not self.ranked:
            self.ranked = ranked
            self.ranks = array("i", [ranked.get(w, -1) for w in self.known])

    def ranks_of(self, numbers: np.ndarray) -> np.ndarray:
        return np.frombuffer(self.ranks, np.int32)[numbers].astype(np.int64) if len(numbers) else numbers

    def learn(self, words: list[bytes]) -> None:
        texts = list(map(bytes.decode, words))
        if self.plain and not NOT_PLAIN.search(" ".join(texts)):
            plain = np.ones(len(texts), bool)
        else:
            plain = np.array([self.plain is not None and not NOT_PLAIN.search(t) for t in texts])
        starts, sizes = np.empty(len(words), np.int64), np.empty(len(words), np.int64)
        some, rest = list(itertools.compress(texts, plain)), list(itertools.compress(texts, ~plain))
        found = [(plain, *self.plain(some))] if some else []
        if rest:
            ids = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
            found.append((~plain, np.array(list(itertools.chain.from_iterable(ids)), np.uint32), np.array([len(i) for i in ids])))
        for which, ids, counts in found:
            starts[which], sizes[which] = len(self.ids) + np.cumsum(counts) - counts, counts
            self.ids.frombytes(ids.tobytes())
        self.starts.frombytes(starts.tobytes())
        self.sizes.frombytes(sizes.tobytes())
        self.ranks.extend(map(self.ranked.get, words, itertools.repeat(-1)))

    def numbers(self, texts: list[list[bytes]]) -> np.ndarray:
        """The numbers of all words of the texts in a row, valid until the next call."""
        if len(self.known) > CACHED_WORDS:
            self.forget()
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, itertools.chain.from_iterable(texts)), np.int64, sum(map(len, texts)))
        if new := len(self.known) - before:
            self.learn(list(itertools.islice(reversed(self.known), new))[::-1])
        return numbers

    def encode(self, texts: list[list[bytes]], numbers: np.ndarray | None = None) -> list[np.ndarray]:
        """The ids of texts that are given as lists of words, with each word's last token marked by ``LAST``."""
        numbers = self.numbers(texts) if numbers is None else numbers
        known = np.frombuffer(self.ids or array("I", [0]), np.uint32)
        begins, sizes = (np.frombuffer(a or array("q", [0]), np.int64)[numbers] for a in (self.starts, self.sizes))
        ends = np.cumsum(sizes)
        ids = known[np.repeat(begins - ends + sizes, sizes) + np.arange(sizes.sum())]
        ids[ends[sizes > 0] - 1] |= LAST
        bounds = np.concatenate([[0], ends])[np.cumsum([0, *map(len, texts)])]
        return [ids[a:b] for a, b in itertools.pairwise(bounds.tolist())]


@functools.cache
def word_encoder(file: bytes) -> WordEncoder:
    """The encoder of a tokenizer file; a worker's later tasks find the words of earlier ones encoded."""
    return WordEncoder(file)


#: Weights of a token's place in its word. Longer words use them again.
PLACES = np.cumprod(np.full(64, 0x9E3779B97F4A7C15, np.uint64))


def word_codes(texts: list[np.ndarray]) -> list[np.ndarray]:
    """A hash for each word of texts that are given as token ids with marked ends."""
    sizes = np.array([len(t) for t in texts])
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    if not bounds[-1]:
        return [np.empty(0, np.uint64) for _ in texts]
    ids = np.concatenate(texts)
    starts = np.concatenate([[0], np.flatnonzero(ids & LAST)[:-1] + 1])
    place = np.arange(len(ids)) - np.repeat(starts, np.diff(np.append(starts, len(ids))))
    codes = np.add.reduceat((ids.astype(np.uint64) + np.uint64(1)) * PLACES[place % len(PLACES)], starts)
    return [codes[a:b] for a, b in itertools.pairwise(np.searchsorted(starts, bounds).tolist())]


def packed_ids(ids: np.ndarray) -> bytes:
    """Token ids with marked ends in little room: two bytes for each id if all fit, and a bit for each mark."""
    plain = ids & ~LAST
    wide = bool(len(ids)) and int(plain.max()) > 0xFFFF
    return bytes([wide]) + len(ids).to_bytes(8, "little") + plain.astype("<u4" if wide else "<u2").tobytes() + np.packbits(ids >= LAST).tobytes()


def unpacked_ids(data: bytes) -> np.ndarray:
    """The ids that :func:`packed_ids` was given."""
    n, kind = int.from_bytes(data[1:9], "little"), np.dtype("<u4" if data[0] else "<u2")
    ids = np.frombuffer(data, kind, n, 9).astype(np.uint32)
    ids[np.unpackbits(np.frombuffer(data, np.uint8, offset=9 + n * kind.itemsize), count=n).view(bool)] |= LAST
    return ids


class Shard:
    """Documents with a BM25 index over their words."""

    def __init__(self) -> None:
        self.keys: list = []
        self.ids: list[np.ndarray] = []
        self.codes: list[np.ndarray] = []
        self.tokens = 0

    def add(self, key, ids: np.ndarray, codes: np.ndarray) -> None:
        """Add a document by its token ids and a code for each word."""
        self.keys.append(key)
        self.ids.append(ids)
        self.codes.append(codes)
        self.tokens += len(ids)

    def index(self) -> None:
        n = len(self.keys)
        self.used = np.zeros(n, bool)
        lengths = np.array([len(c) for c in self.codes])
        distinct, words = np.unique(np.concatenate(self.codes), return_inverse=True)
        self.codes.clear()
        size = max(1, len(distinct))
        pairs, counts = np.unique(np.repeat(np.arange(n) * size, lengths) + words, return_counts=True)
        docs, self.words = np.divmod(pairs, size)
        self.ends = np.searchsorted(docs, np.arange(n + 1))
        self.frequency = f = np.bincount(self.words, minlength=len(distinct))
        norm = K1 * (1 - B + B * lengths / (lengths.mean() or 1))
        scores = (np.log(1 + (n - f + 0.5) / (f + 0.5)) * (K1 + 1))[self.words] * counts / (counts + norm[docs])
        order = np.argsort(self.words, kind="stable")
        self.postings, self.scores = docs[order], scores[order]
        self.starts = np.concatenate([[0], np.cumsum(f)])
        common = np.flatnonzero(f > max(1, COMMON * n))
        self.row = np.full(len(distinct), -1)
        self.row[common] = np.arange(len(common))
        self.rows = np.zeros((len(common), n))
        of = self.row[self.words]
        self.rows[of[of >= 0], docs[of >= 0]] = scores[of >= 0]

    def neighbours(self, seed: int) -> Iterator[int]:
        """Unused documents that share words with the seed, nearest first; all its words count."""
        words = self.words[self.ends[seed] : self.ends[seed + 1]]
        words = words[self.frequency[words] > 1]
        if not len(words):
            return
        rows = self.row[words]
        scores, rare = np.zeros(len(self.keys)), words[rows < 0]
        if len(rare):
            begins, sizes = self.starts[rare], self.frequency[rare]
            at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            scores = np.bincount(self.postings[at], self.scores[at], len(self.keys))
        for row in rows[rows >= 0].tolist():
            scores += self.rows[row]
        scores[self.used] = 0
        while scores[nearest := int(scores.argmax())] > 0:
            scores[nearest] = 0
            yield nearest

    def pack(self, length: int) -> Iterator[tuple[int, int, int, int, int]]:
        """Pieces (document, start, size, window, offset) that hold every token once."""
        self.index()
        window = offset = 0
        for first in range(len(self.keys)):
            waiting = iter([first])
            while (doc := next((d for d in waiting if not self.used[d]), None)) is not None:
                self.used[doc] = True
                begun, start, total = window, 0, len(self.ids[doc])
                while start < total:
                    size = min(total - start, length - offset)
                    yield doc, start, size, window, offset
                    start, offset = start + size, offset + size
                    if offset == length:
                        window, offset = window + 1, 0
                if not offset:
                    break  # the next window takes a new seed
                if doc == first or window != begun:
                    waiting = self.neighbours(doc)


def marking_words(texts: list[list[bytes]], ranks: np.ndarray, weights: np.ndarray) -> list[bytes]:
    """For each text, the ranks of the words that mark it most, as a key to sort by. ``ranks`` has one for each word, or -1."""
    doc = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    pairs, counts = np.unique((doc[ranks >= 0] << 32) + ranks[ranks >= 0], return_counts=True)
    doc, rank = pairs >> 32, pairs & 0xFFFFFFFF
    # Weights are below 64, and pairs already stand in the order that settles ties.
    order = np.argsort(doc * 64.0 - weights[rank] * counts / (counts + K1), kind="stable")
    doc, rank = doc[order], rank[order]
    nth = np.arange(len(doc)) - np.searchsorted(doc, doc)
    keys = np.full((len(texts), KEY_WORDS), 0xFFFFFFFF, ">u4")
    first = nth < KEY_WORDS
    keys[doc[first], nth[first]] = rank[first]
    return [k.tobytes() for k in keys]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many documents each word stands, in parts to be summed."""
    counts: Counter[bytes] = Counter()

    def part() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())], ["word", "count"])

    for batch in batches:
        for at in range(0, len(batch), 500):
            for text in batch["text"].slice(at, 500).to_pylist():
                counts.update(set((text or b"").split()))
            if len(counts) > CACHED_WORDS:
                yield part()
                counts.clear()
    yield part()


def encoded_together(docs: DataFrame, file: Broadcast) -> DataFrame:
    """``doc_id`` and the token ids of every text (see :func:`packed_ids`), sorted so that documents on one subject are neighbours.

    The sort key is a document's words with the highest BM25 weight, among those that
    several documents hold. Equal keys are told apart by their place in the
    input, so many copies of a text spread over partitions.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInArrow(_count_words, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count"))
    common = counts.where("count > 1").orderBy(F.desc("count"), "word").limit(MARKING_WORDS).collect()
    total = docs.count()
    weights = np.array([math.log(1 + total / r["count"]) for r in common])
    marks = docs.sparkSession.sparkContext.broadcast(({bytes(r.word): i for i, r in enumerate(common)}, weights))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(file.value)
        ranked, weights = marks.value
        encoder.rank_by(ranked)
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = [(t or b"").split() for t in part["text"].to_pylist()]
                numbers = encoder.numbers(texts)
                keys = marking_words(texts, encoder.ranks_of(numbers), weights)
                ids = list(map(packed_ids, encoder.encode(texts, numbers)))
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array(ids, pa.binary()), pa.array(keys, pa.binary())], ["doc_id", "ids", "key"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    # Written, since range partitioning reads its input twice.
    sortable = written(texts.mapInArrow(encode, f"doc_id {kind}, ids binary, key binary").withColumn("place", F.monotonically_increasing_id()), "packing-order")
    return sortable.repartitionByRange("key", "place").sortWithinPartitions("key", "place").select("doc_id", "ids")


def pack_documents(docs: DataFrame, tokenizer: str, length: int = LENGTH, shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """Cut all documents into sequences of ``length`` tokens.

    Each document is its text's ids and an end mark. Returns a row per piece:
    ``doc_id``, ``start`` (in the document), ``length``, ``ids`` (little-endian
    32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``. Null and
    empty texts are an end mark alone. Rows with equal ids are packed one by
    one. Other columns are ignored.

    Related documents are brought together first (see :func:`encoded_together`),
    wherever they stand in the input. A sequence never spans two shards. The ids of
    sequences name their partition, so a task that is run again gives the same ones.
    """
    with open(tokenizer, "rb") as f:
        file = docs.sparkSession.sparkContext.broadcast(f.read())  # a few MB, whatever the corpus
    kind = docs.schema["doc_id"].dataType.simpleString()
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    end = np.array([END_OF_DOCUMENT], np.uint32)

    def packed(shard: Shard, key_type: pa.DataType, first: int) -> Iterator[pa.RecordBatch]:
        rows: list[tuple] = []

        def batch() -> pa.RecordBatch:
            types = [key_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)], names)

        for doc, start, size, window, offset in shard.pack(length):
            ids = shard.ids[doc]
            rows.append((shard.keys[doc], start, size, ids[start : start + size].astype("<u4").tobytes(), len(ids), first + window, offset))
            if len(rows) == 5000:
                yield batch()
                rows.clear()
        if rows:
            yield batch()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word_encoder.cache_clear()  # its words are not needed here, and a shard needs the memory
        shard = Shard()
        first = TaskContext.get().partitionId() << 36
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                texts = list(map(unpacked_ids, part["ids"].to_pylist()))
                for key, ids, codes in zip(part["doc_id"].to_pylist(), texts, word_codes(texts), strict=True):
                    shard.add(key, np.concatenate([ids & ~LAST, end]), codes)
                if shard.tokens >= shard_tokens:
                    yield from packed(shard, batch.column(0).type, first)
                    first, shard = first + shard.tokens // length + 1, Shard()
        if shard.keys:
            yield from packed(shard, batch.column(0).type, first)

    def uncollected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A shard is millions of small objects without cycles, which the collector would walk again and again.
        gc.disable()
        try:
            yield from pack(batches)
        finally:
            gc.enable()

    return encoded_together(docs, file).mapInArrow(
        uncollected, f"doc_id {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack_documents(documents(spark, data_dir), tokenizer_path("word_bpe_49k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")
