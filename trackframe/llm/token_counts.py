"""Token counts through a digest cache.

A count is stored under the digest of the text and the digest of the tokenizer
file. Only texts without a stored count are encoded, each distinct text once,
and their counts are appended to the cache.
"""

from __future__ import annotations

import functools
import hashlib
import json
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.tables import documents, written
from trackframe.session import work_dir

CACHE_SCHEMA = "content_digest binary, tokenizer_digest string, n_tokens long"
# How a byte-level tokenizer splits a text before it merges bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file; the folder defaults to the TOKENIZER_DIR variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


# Byte-level vocabularies show printable bytes as themselves and the others as characters from 256 on.
_PRINTABLE = [*range(33, 127), *range(161, 173), *range(174, 256)]
_BYTES = {chr(b): b for b in _PRINTABLE} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(_PRINTABLE)))}


def byte_values(piece: str) -> bytes:
    """The bytes that a byte-level vocabulary's entry stands for."""
    return bytes(_BYTES[c] for c in piece)


def _byte_level(spec: dict) -> bool:
    """Whether a tokenizer file is plain byte-level BPE, whose merges apply in the order of their ids."""
    split, model = spec.get("pre_tokenizer") or {}, spec["model"]
    if spec.get("normalizer") or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex"):
        return False
    if model["type"] != "BPE" or model.get("dropout") or model.get("end_of_word_suffix") or model.get("ignore_merges"):
        return False
    if any(t["lstrip"] or t["rstrip"] or t["single_word"] for t in spec["added_tokens"]):
        return False
    ids = [model["vocab"]["".join(m if isinstance(m, list) else m.split(" "))] for m in model["merges"]]
    return all(a < b for a, b in zip(ids, ids[1:], strict=False))


@functools.cache
def load_counter(file: bytes) -> Callable[[list[str]], list[int]]:
    """A function from texts to their numbers of tokens, for the content of a tokenizer file.

    Byte-level files run in tiktoken, which gives the same ids several times
    faster; all others run in the tokenizers library. Special strings within a
    text count as their special token.
    """
    from tokenizers import Tokenizer

    spec = json.loads(file)
    exact = Tokenizer.from_str(file.decode())
    exact.no_truncation()
    exact.no_padding()

    def by_library(text: str) -> int:
        return len(exact.encode(text, add_special_tokens=False).ids)

    if _byte_level(spec):
        import tiktoken

        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {byte_values(piece): i for piece, i in spec["model"]["vocab"].items() if piece not in special}
        fast = tiktoken.Encoding("from-file", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)

        def quickly(text: str) -> int:
            try:
                return len(fast.encode(text, allowed_special="all"))
            except ValueError:  # its pattern can't match a run of about a million spaces
                return by_library(text)

        return lambda texts: [quickly(t) for t in texts]
    return lambda texts: [by_library(t) for t in texts]


def _exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()).exists(where)


def count_tokens(docs: DataFrame, tokenizer: str, cache_dir: str) -> DataFrame:
    """Tokens of every document: ``doc_id``, ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the path of a tokenizer file on the driver; its content
    goes to the executors. ``cache_dir`` is a shared folder that later calls may
    pass again, with any tokenizer. A null text counts as empty. Rows with a null or
    repeated id are counted one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer, "rb") as f:
        file = f.read()
    version = hashlib.sha256(file).hexdigest()
    shared = spark.sparkContext.broadcast(file)  # a few MB, whatever the corpus

    text = F.coalesce(F.col("text"), F.lit(""))
    texts = docs.select("doc_id", F.xxhash64("doc_id").alias("row_key"), text.alias("text"), F.unhex(F.sha2(text, 256)).alias("content_digest"))
    digests = written(texts.select("doc_id", "row_key", F.octet_length("text").cast("long").alias("n_bytes"), "content_digest"), "token-digests")

    def stored() -> DataFrame:
        if not _exists(spark, cache_dir):
            return spark.createDataFrame([], "content_digest binary, n_tokens long")
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache_dir).where(F.col("tokenizer_digest") == version)
        # Two runs at once may have stored one text twice.
        return rows.groupBy("content_digest").agg(F.max("n_tokens").alias("n_tokens"))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = load_counter(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([version] * len(batch), pa.string()), pa.array(count(batch.column(1).to_pylist()), pa.int64())],
                ["content_digest", "tokenizer_digest", "n_tokens"])

    # One row stands for each distinct text, so a large group of copies is encoded once.
    misses = digests.groupBy("content_digest").agg(F.min("row_key").alias("row_key")).join(stored(), "content_digest", "left_anti")
    new = texts.join(misses, ["row_key", "content_digest"], "left_semi").select("content_digest", "text")
    new.mapInArrow(encode, CACHE_SCHEMA).write.mode("append").parquet(cache_dir)
    return digests.join(stored(), "content_digest").select("doc_id", "n_bytes", "n_tokens")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of every document under the byte-level vocabulary, and whether they exceed a window of 1,024."""
    counts = count_tokens(documents(spark, data_dir), tokenizer_path("byte_bpe_50k.json"), work_dir(spark, "llm", "token-cache", fresh=True))
    return counts.withColumn("over_limit", F.col("n_tokens") > 1024)
