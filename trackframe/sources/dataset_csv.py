"""The denormalised track dataset as CSV: export with a header, read back typed.

Text with commas, quotes, newlines or outer spaces is quoted (quotes doubled)
and white space is never trimmed, so every title reads back unchanged.  The
row count of an export comes from an ``Observation`` on the write itself, not
from a second pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackframe.schemas import DATASET

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_dataset_csv(df: DataFrame, path: str) -> int:
    """Write ``df`` as a CSV folder with a header; return the number of data rows."""
    obs = Observation("dataset_export")
    observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
    observed.write.mode("overwrite").options(**CSV_OPTIONS).csv(path)
    return int(obs.get["rows"])


def read_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported dataset folder with its header and the declared 20 column types."""
    return (
        spark.read.schema(DATASET)
        .options(**CSV_OPTIONS)
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .csv(path)
    )


def check_dataset_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a dataset CSV as text, with its ``status``, however broken the file is.

    ``status`` is ``wrong_length`` if a record hasn't one value for each column,
    ``bad_value`` if a value doesn't fit its column's type, else ``ok``. ``record``
    holds the text of the record. Empty text becomes null. Write the result before
    selecting from it: the parser only counts values if it reads all columns.
    """
    names = DATASET.names
    raw = spark.read.schema(", ".join([f"`{name}` string" for name in names] + ["record string"])).options(**CSV_OPTIONS).options(
        multiLine="true", mode="PERMISSIVE", columnNameOfCorruptRecord="record").csv(path)
    texts = raw.select(*[F.when(F.col(name) != "", F.col(name)).alias(name) for name in names], "record")
    misfit = [F.col(field.name).isNotNull() & F.col(field.name).try_cast(field.dataType).isNull() for field in DATASET]
    status = F.when(F.col("record").isNotNull(), "wrong_length").when(reduce(lambda a, b: a | b, misfit), "bad_value").otherwise("ok")
    return texts.withColumn("status", status).withColumn("record", F.coalesce("record", F.to_csv(F.struct(*names), {"escape": '"'})))
