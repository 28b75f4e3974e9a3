"""Written intermediate tables shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from trackframe.session import work_dir


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under a new path in the shared working folder and read it back.

    This cuts the lineage: later steps reread files that every executor can
    reach, so a lost executor costs a reread and not a recomputation.
    """
    path = work_dir(df.sparkSession, "llm", name, fresh=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
