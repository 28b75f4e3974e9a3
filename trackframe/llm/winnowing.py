"""Document fingerprints by winnowing, in DataFrame functions alone.

Runs of a few words are hashed at every place, and the lowest hash of each
window of neighbouring runs is kept with its position, the rightmost one if several
are equal. Any passage of ``gram + window - 1`` words that two texts share
therefore leaves a common hash in both fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackframe.llm.tables import documents

GRAM = 3
WINDOW = 6
N_RANGES = 1024
WORD_BREAK = r"[\x20\x09-\x0D]+"
POSITION_BITS = 24  # positions repeat after 16 million words


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def winnowed(text: Column, gram: int = GRAM, window: int = WINDOW) -> Column:
    """The fingerprint of a text: an array of longs, each a 39-bit hash above a position.

    Null texts and texts without words have an empty one. A text of fewer words
    than a run is one run, and one of fewer runs than a window is one window.
    """
    last = (1 << POSITION_BITS) - 1
    words = F.filter(F.split(F.coalesce(text, F.lit("")), WORD_BREAK), lambda w: w != "")

    def placed(h: Column) -> Column:
        # Lower bits fall with the position, so that the least value is the rightmost of equal hashes.
        def run(i: Column) -> Column:
            value = F.xxhash64(*[F.get(h, i + j) for j in range(gram)])
            return F.shiftleft(F.shiftrightunsigned(value, 25), POSITION_BITS) + (last - i.bitwiseAND(last))

        return F.transform(F.sequence(F.lit(0), F.greatest(F.size(h) - gram, F.lit(0))), run)

    def least(runs: Column, covered: int = 1) -> Column:
        if covered == window:
            return runs
        step = min(covered, window - covered)
        # Past the end the shifted array gives nulls, which least() skips.
        return _let(F.zip_with(runs, F.slice(runs, step + 1, F.size(runs)), lambda a, b: F.least(a, b)), lambda m: least(m, covered + step))

    def chosen(runs: Column) -> Column:
        return F.array_distinct(F.slice(least(runs), 1, F.greatest(F.size(runs) - window + 1, F.lit(1))))

    empty = F.array().cast("array<long>")
    return _let(F.transform(words, lambda w: F.xxhash64(w)), lambda h: F.when(F.size(h) > 0, _let(placed(h), chosen)).otherwise(empty))


def hashes(fingerprint: Column) -> Column:
    """The distinct hashes of a fingerprint."""
    return F.array_distinct(F.transform(fingerprint, lambda x: F.shiftright(x, POSITION_BITS)))


def positions(fingerprint: Column) -> Column:
    """The word at which each chosen run begins."""
    last = (1 << POSITION_BITS) - 1
    return F.transform(fingerprint, lambda x: last - x.bitwiseAND(last))


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two fingerprints' hashes, 1 if both are empty."""
    return _let(hashes(a), lambda x: _let(hashes(b), lambda y: _let(
        F.size(F.array_intersect(x, y)),
        lambda common: F.when(F.size(x) + F.size(y) == 0, 1.0).otherwise(common / F.greatest(F.size(x) + F.size(y) - common, F.lit(1))))))


def shown(fingerprint: Column) -> Column:
    """A fingerprint as text: its hashes with positions, joined by spaces."""
    return F.array_join(fingerprint, " ")


def with_next(docs: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``next_<column>`` from the document with the next higher id; the last one gets the first's.

    Ids are cut into ranges that are sorted on their own. Only the first
    document of each range, at most 1,024 in all, is passed to the range before it.
    """
    low, high = docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    if low is None:
        return docs.select("*", *[F.col(c).alias(f"next_{c}") for c in columns])
    part = F.floor((F.col("doc_id") - low) / F.lit(float(high - low + 1)) * N_RANGES).cast("int")
    ranged = docs.withColumn("part", F.coalesce(part, F.lit(0)))
    values = F.struct(*columns)
    firsts = ranged.groupBy("part").agg(F.min_by(values, "doc_id").alias("first"))
    follow = Window.orderBy("part")
    firsts = firsts.select("part", F.coalesce(F.lead("first").over(follow), F.first("first").over(follow)).alias("after"))
    ordered = ranged.repartition("part").withColumn("within", F.lead(values).over(Window.partitionBy("part").orderBy("doc_id")))
    joined = ordered.join(firsts, "part").withColumn("following", F.coalesce("within", "after"))
    return joined.select(*docs.columns, *[F.col(f"following.{c}").alias(f"next_{c}") for c in columns])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every whole text and of its edited form, with their likeness.

    The edited text swaps the last half of a text's characters for the first as
    many of the next document, by id. Returns ``doc_id``, ``n_chars``, ``edited``,
    ``fingerprint``, ``edited_fingerprint`` (arrays), ``near_edited`` and
    ``near_next``. A null text counts as empty. Rows with equal ids follow each
    other in no fixed order. Other columns are ignored.
    """
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    paired = with_next(texts, ["text"])
    n = F.char_length("text")
    half = F.floor(n / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), n - half), F.substring("next_text", F.lit(1), half))
    made = paired.select("doc_id", n.cast("long").alias("n_chars"), edited.alias("edited"), F.array("text", edited, "next_text").alias("all"))
    # One array keeps each of the three fingerprints from being computed for every use.
    made = made.withColumn("prints", F.transform("all", lambda text: winnowed(text)))
    return made.select("doc_id", "n_chars", "edited", F.transform(F.array("prints"), lambda p: F.struct(
        p[0].alias("fingerprint"), p[1].alias("edited_fingerprint"), likeness(p[0], p[1]).alias("near_edited"), likeness(p[0], p[2]).alias("near_next")))[0].alias("f")).select("doc_id", "n_chars", "edited", "f.*")


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Winnowed fingerprints of all documents, and how near they are to an edited text and to the next document."""
    found = fingerprints(documents(spark, data_dir))
    return found.select("doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), shown(F.col("fingerprint")).alias("fingerprint"),
                        shown(F.col("edited_fingerprint")).alias("edited_fingerprint"), "near_edited", "near_next")
