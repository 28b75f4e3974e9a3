"""Mixing sources to target weights with Pareto order sampling.

Each source gets a target in words, and each document an expected number of
copies that grows with its importance. Every document is first taken as often as
whole copies are certain. The rest is drawn: documents are ranked by their
random odds divided by their inclusion odds, and the lowest ranks are taken
until the source has its words.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackframe.llm.tables import documents, written

WORD_BREAK = r"[\x20\x09-\x0D]+"
WEIGHTS = (5, 2, 1)
N_BANDS = 4096
CLOSE = 0.0005  # share of its target that a source may lack when the draw ends


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), WORD_BREAK)
    # A split leaves an empty part where the text begins or ends with white space.
    return (F.size(parts) - F.when(F.element_at(parts, 1) == "", 1).otherwise(0)
            - F.when((F.size(parts) > 1) & (F.element_at(parts, -1) == ""), 1).otherwise(0)).cast("long")


def row_key(seed: int = 17) -> Column:
    """What the draw depends on: a hash of the seed, a document's id and its text."""
    return F.xxhash64(F.lit(seed), "doc_id", "text")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_copies: float) -> DataFrame:
    """Targets per source: ``share`` of all words by weight, at most ``max_copies`` times a source's own.

    ``sizes`` has one row per source (``source``, ``source_size``). What a full
    source can't take goes to the others by weight. The sources that stop at
    their cap are those with the lowest caps per weight, so running sums in that
    order give the same shares as resharing again and again. The table is one
    row per source, small enough for the single sorted partition this needs.
    """
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").isNull(), F.col("source").cast("binary"))
    nth = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights)))
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (nth + 1).cast("int"))
    capped = sizes.withColumn("weight", weight).withColumn("cap", F.col("source_size") * max_copies)
    by_cap = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").isNull(), "source")
    earlier = F.coalesce(F.sum("cap").over(by_cap.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    onward = F.sum("weight").over(by_cap.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) * share - earlier) / onward
    levels = capped.withColumn("level", level).withColumn("full", F.col("cap") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.struct(-F.col("cap") / F.col("weight"), "level"))).over(everything)["level"]
    return levels.select("source", "source_size", F.when(F.col("full"), F.col("cap")).otherwise(shared * F.col("weight")).alias("target"))


def length_level(size: Column) -> Column:
    """Importance by length: it falls slowly, by one with each binary digit of the word count.

    A text of 30 words is worth a quarter more than one of 8,000, so that a
    few long texts don't make up a source, and its words come from more documents.
    """
    return (40 - F.least(F.length(F.bin(size)), F.lit(39))).cast("int")


def expected_copies(levels: DataFrame, max_copies: int) -> DataFrame:
    """Copies to expect of a document of each source and level, in proportion to the level, ``max_copies`` at most.

    ``levels`` has one row per source and level, with its ``words`` and the
    source's ``target``. What the levels at the limit can't take goes to the
    others. Adds ``expected``, ``whole`` (certain copies) and ``chance`` (of one more).
    """
    by_level = Window.partitionBy("source").orderBy(F.desc("level"))
    higher = F.coalesce(F.sum("words").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    onward = F.sum(F.col("words") * F.col("level")).over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    # Copies per level if just the higher levels stand at the limit.
    rate = F.try_divide(F.col("target") - max_copies * higher, onward)
    rated = levels.withColumn("rate", rate)
    fits = F.col("rate") * F.col("level") <= max_copies * (1 + 1e-9)
    chosen = F.max(F.when(fits, F.struct("level", "rate"))).over(Window.partitionBy("source"))["rate"]
    expected = F.least(F.coalesce(chosen, F.lit(0.0)) * F.col("level"), F.lit(float(max_copies)))
    # Within a hair of a whole number counts as that number.
    whole = F.floor(F.col("expected") + 1e-9).cast("int")
    chance = F.col("expected") - F.col("whole")
    rated = rated.withColumn("expected", expected).drop("rate").withColumn("whole", whole)
    return rated.withColumn("chance", F.when(chance > 1e-9, chance).otherwise(0.0))


def _drawn() -> Column:
    """Whether a document was drawn: in some round it fitted the gap and stood before the cut."""
    own = F.struct("rank", "row_key", "row")
    drawn = F.exists("cuts", lambda c: (F.col("size") <= c["gap"]) & (own <= c["last"]))
    # Texts without words fill no gap: each is drawn by its own chance.
    return (F.col("chance") > 0) & F.when(F.col("size") > 0, drawn).otherwise(F.col("rank") <= 0.5)


def _draw(ranked: DataFrame, state: DataFrame) -> DataFrame | None:
    """One round: take the next documents of each source's ranking, of those that fit its gap, while they fit together.

    ``state`` has a row per source: the words it still lacks (``gap``) and the
    ``cuts`` of all rounds. Only the band in which the words run out is sorted.
    Returns the new state, or None once no source can take more.
    """
    wanting = state.where(F.col("gap") > CLOSE * F.col("goal"))
    asking = ranked.join(wanting, F.col("source").eqNullSafe(F.col("s"))).where((F.col("chance") > 0) & (F.col("size") > 0) & (F.col("size") <= F.col("gap")) & ~_drawn())
    bands = asking.groupBy("s", "band").agg(F.sum("size").alias("words"), F.first("gap").alias("gap"))
    upto = F.sum("words").over(Window.partitionBy("s").orderBy("band"))
    full = F.when(F.col("upto") > F.col("gap"), F.struct("band", (F.col("upto") - F.col("words")).alias("before")))
    edges = bands.withColumn("upto", upto).groupBy(F.col("s").alias("e")).agg(F.min(full).alias("edge"), F.sum("words").alias("all"))
    edges = written(edges, "mix-edges")
    if edges.isEmpty():
        return None
    order = Window.partitionBy("s").orderBy("rank", "row_key", "row").rowsBetween(Window.unboundedPreceding, 0)
    at_edge = asking.join(edges, F.col("s").eqNullSafe(F.col("e")) & (F.col("band") == F.col("edge.band")))
    at_edge = at_edge.withColumn("took", F.col("edge.before") + F.sum("size").over(order)).where(F.col("took") <= F.col("gap"))
    lasts = at_edge.groupBy(F.col("s").alias("l")).agg(F.max("took").alias("took"), F.max(F.struct("rank", "row_key", "row")).alias("last"))

    def place(rank: Column) -> Column:
        return F.struct(rank.alias("rank"), F.lit(-(1 << 63)).alias("row_key"), F.lit(-1).cast("long").alias("row"))

    # Without an edge all that asked were taken; with none taken at the edge, all before it.
    last = F.coalesce("last", F.when(F.col("edge").isNull(), place(F.lit(2.0))).otherwise(place(F.col("edge.band") / F.lit(float(N_BANDS)))))
    took = F.coalesce("took", "edge.before", "all", F.lit(0))
    joined = state.join(edges, F.col("s").eqNullSafe(F.col("e")), "left").join(lasts, F.col("s").eqNullSafe(F.col("l")), "left")
    asked = F.col("all").isNotNull()
    cuts = F.when(asked, F.array_append("cuts", F.struct("gap", last.alias("last")))).otherwise(F.col("cuts"))
    return written(joined.select("s", "goal", (F.col("gap") - took).alias("gap"), cuts.alias("cuts")), "mix-state")


def mix(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, max_copies: int = 2, seed: int = 17,
        importance: Callable[[Column], Column] = length_level) -> DataFrame:
    """How often a mix takes each document.

    Returns ``doc_id``, ``row_key``, ``source``, ``size`` (words),
    ``source_size``, ``target``, ``expected`` and ``copies``. Sources are ordered by code
    point with null last, and ``weights`` repeat over them. Within a source
    the expected copies of a document are proportional to its ``importance``, a
    whole number from 1 with few values that is computed from ``size``, up to ``max_copies``. The draw depends on the seed,
    the id and the text alone, so reruns agree. It goes on until a source is within 0.05% of
    its words or no document fits; then one more document per source may be taken to close the gap.
    Of rows that are equal in id, source and text some may be taken more often than others.
    Texts that are null or without words are worth no words. An empty table gives an empty result.
    """
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), row_key(seed).alias("row_key"))
    sized = written(sized.withColumn("level", importance(F.col("size"))).withColumn("row", F.monotonically_increasing_id()), "mix-sizes")
    levels = written(sized.groupBy("source", "level").agg(F.sum("size").alias("words")), "mix-levels")
    targets = source_targets(levels.groupBy("source").agg(F.sum("words").alias("source_size")), weights, share, max_copies)
    levels = levels.join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    levels = written(expected_copies(levels, max_copies), "mix-chances")

    u = (F.pmod(F.xxhash64("row_key"), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    odds = (u / (1 - u)) / (F.col("chance") / (1 - F.col("chance")))
    chances = levels.drop("words").withColumnsRenamed({"source": "s", "level": "l"})
    ranked = sized.join(chances, F.col("source").eqNullSafe(F.col("s")) & (F.col("level") == F.col("l"))).drop("s", "l", "level")
    # odds / (1 + odds) keeps the ranking and lies between 0 and 1.
    ranked = ranked.withColumn("rank", F.when(F.col("chance") > 0, odds / (1 + odds)))
    ranked = written(ranked.withColumn("band", F.floor(F.col("rank") * N_BANDS).cast("int")), "mix-ranked")

    lacks = F.sum(F.col("words") * F.col("chance"))
    no_cuts = F.array().cast("array<struct<gap:double,last:struct<rank:double,row_key:bigint,row:bigint>>>")
    state = levels.groupBy(F.col("source").alias("s")).agg(F.first("target").alias("goal"), lacks.alias("gap")).withColumn("cuts", no_cuts)
    state = written(state, "mix-state")
    # A long document may miss by far what is left of a gap. It is passed over, and the draw goes on.
    while (further := _draw(ranked, state)) is not None:
        state = further

    marked = ranked.join(state, F.col("source").eqNullSafe(F.col("s"))).withColumn("drawn", _drawn())
    # The document that best closes the gap the draw leaves.
    miss = F.abs(F.col("gap") - F.col("size"))
    closing = marked.where(~F.col("drawn") & (F.col("chance") > 0) & (miss < F.col("gap"))).groupBy(F.col("source").alias("c")).agg(
        F.min(F.struct(miss, "rank", "row_key", "row"))["row"].alias("closing"))
    picked = marked.join(closing, F.col("source").eqNullSafe(F.col("c")), "left")
    copies = F.col("whole") + F.when(F.col("drawn") | F.coalesce(F.col("row") == F.col("closing"), F.lit(False)), 1).otherwise(0)
    return picked.select("doc_id", "row_key", "source", "size", "source_size", "target", "expected", copies.cast("int").alias("copies"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a mix of all sources, at 150% of the corpus, takes from each document."""
    return mix(documents(spark, data_dir)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
