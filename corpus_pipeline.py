"""From raw documents to packed training sequences.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All stages but the last
return the columns they were given.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm import mixing, neardup, packing, quality, secrets
from trackframe.llm.tables import documents, written
from trackframe.llm.token_counts import tokenizer_path


def spare_name(docs: DataFrame, name: str) -> str:
    """``name``, with underscores added until ``docs`` has no such column."""
    taken = {c.lower() for c in docs.columns}
    while name.lower() in taken:
        name += "_"
    return name


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose quality score is below the cut; labels come from the data folder."""
    model = quality.train(docs, spark.read.parquet(f"{data_dir.rstrip('/')}/labels.parquet"))
    own = spare_name(docs, "quality_score")
    scored = quality.score(docs.withColumnRenamed("quality_score", own), model)
    return scored.where(F.col("quality_score") >= quality.CUT).drop("quality_score").withColumnRenamed(own, "quality_score").select(*docs.columns)


def keep_distinct(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the lowest id of each group of near copies, and one of rows equal in id and text.

    Rows are told apart by id and text, so another text under a copy's id stays.
    """
    row = spare_name(docs, "row")
    keyed = docs.withColumn(row, F.xxhash64("doc_id", "text"))
    ids = keyed.select(F.col(row).alias("row"), "doc_id", "text")
    groups = neardup.near_duplicates(ids.select(F.col("row").alias("doc_id"), "text")).select(F.col("doc_id").alias("row"), "component_id").distinct()
    first = ids.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(F.min(F.struct("doc_id", "row"))["row"].alias(row))
    kept = keyed.join(first.select(row), row, "left_semi")
    if not ids.groupBy("row").count().where("count > 1").isEmpty():
        kept = kept.dropDuplicates([row])
    return kept.select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace secrets within the texts, encoded ones included."""
    hidden = docs.withColumn("text", secrets.redacted("text"))
    return hidden.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else hidden


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources asks, from not at all to twice."""
    row, times, copy = (spare_name(docs, name) for name in ("row", "times", "copy"))
    copies = mixing.mix(docs).groupBy(F.col("row_key").alias(row)).agg(F.max("copies").alias(times)).where(F.col(times) > 0)
    taken = docs.withColumn(row, mixing.row_key()).join(copies, row)
    return taken.withColumn(copy, F.explode(F.sequence(F.lit(1), times))).select(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the documents into sequences of 2,048 tokens, with related ones side by side."""
    return packing.pack_documents(docs, tokenizer_path("word_bpe_49k.json"))


STAGES = [
    ("quality", keep_good),
    ("near copies", keep_distinct),
    ("secrets", hide_secrets),
    ("mix", mix_sources),
    ("pack", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder; returns the packed pieces."""
    docs = documents(spark, data_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
