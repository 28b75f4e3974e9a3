"""Exact duplicates by progressive refinement.

Texts are grouped by length, then by a hash of their first characters, and a
text is hashed as a whole only if both agree with another one's. Texts never
leave the scan that hashes them: what is shuffled are lengths and hashes.
"""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm.tables import documents, written

START = 64  # characters that the second step hashes
SIEVE_BITS = 1 << 24  # bounds what is broadcast: at most 262,144 rows of 64 bits


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z in lower case and all else as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def _sieve(keys: DataFrame) -> DataFrame:
    """The keys' places in a fixed number of bits, as one row for each 64 bits that are not all zero."""
    bit = F.call_function("shiftleft", F.lit(1).cast("long"), F.pmod("place", F.lit(64)).cast("int"))
    return keys.groupBy(F.floor(F.col("place") / 64).alias("sieve_row")).agg(F.bit_or(bit).alias("sieve_bits"))


def exact_duplicates(docs: DataFrame, digest_all: bool = False) -> DataFrame:
    """For every document, which of the equal texts stays.

    Texts are equal if they are identical once A-Z are in lower case; a null
    text counts as empty. The row with the largest id stays. Returns ``doc_id``,
    ``keep_id`` (id of the row that stays), ``group_size``, ``kept`` and
    ``text_sha256``, the digest of the lower-cased text, which is null for texts
    told apart without it unless ``digest_all`` is set. Of equal rows with one
    id, one is kept. Null ids rank below all others. Other columns are ignored,
    and an empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    n_bytes = F.octet_length(text)
    place = F.pmod(F.xxhash64(n_bytes, lower_ascii(F.substring(text, 1, START))), F.lit(SIEVE_BITS))
    shared = docs.groupBy(n_bytes.alias("n_bytes"), place.alias("place")).count().where("count > 1").select("place")
    scanned = docs.select("doc_id", text.alias("text"), n_bytes.alias("n_bytes"), place.alias("place"), F.floor(place / 64).alias("sieve_row"))
    sifted = scanned.join(F.broadcast(_sieve(shared)), "sieve_row", "left")
    suspect = F.coalesce(F.getbit("sieve_bits", F.pmod("place", F.lit(64)).cast("int")) == 1, F.lit(False))
    digest = F.sha2(lower_ascii(F.col("text")), 256)
    hashed = written(
        sifted.select("doc_id", "n_bytes", suspect.alias("suspect"), F.monotonically_increasing_id().alias("row_no"),
                      (digest if digest_all else F.when(suspect, digest)).alias("text_sha256")),
        "text-digests",
    )
    suspects = hashed.where("suspect")
    groups = suspects.groupBy("n_bytes", "text_sha256").agg(F.count("*").alias("group_size"), F.max(F.struct("doc_id", "row_no")).alias("stays"))
    # Written, so that the join below is free to split a large group of copies over tasks.
    groups = written(groups, "text-groups")
    grouped = suspects.join(groups, ["n_bytes", "text_sha256"]).select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), "group_size", (F.col("row_no") == F.col("stays.row_no")).alias("kept"), "text_sha256")
    alone = hashed.where("not suspect").select("doc_id", F.col("doc_id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), "text_sha256")
    return grouped.unionByName(alone)


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all documents, with the digest of every text."""
    return exact_duplicates(documents(spark, data_dir), digest_all=True)
