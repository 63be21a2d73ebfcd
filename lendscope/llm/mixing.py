"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a row of slots of equal length. The golden-ratio sequence gives
each slot a point between 0 and 1; the sources' cumulative targets say whose
slot it is, so every stretch of the mix has close to the target shares. Each
source's documents, shuffled, form one stream of words that is repeated as
often as its target asks for and cut into as many equal blocks as the source
has slots. Slot and block meet by source and rank.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.ranking import asc, rank_within
from lendscope.session import materialise

BLOCK_WORDS = 1024
MAX_REPEATS = 3
WEIGHT_CYCLE = (5, 2, 1)
SEED = 11
GOLDEN = 0.6180339887498949
SLOTS_AT_ONCE = 1 << 20
SALTS = 64


def word_count(text: str = "text") -> Column:
    """Words between ASCII white space; none for a null text."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(docs: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE) -> DataFrame:
    """``(source, weight)``: the weights of ``cycle`` in turn over the sources by code point, null last."""
    ranked = rank_within(docs.select("source").distinct(), [], [asc("source", nulls_last=True)], "__r")
    turn = (F.col("__r") - 1) % len(cycle) + 1
    return ranked.select("source", F.element_at(F.array(*[F.lit(float(w)) for w in cycle]), turn.cast("int")).alias("weight"))


def source_targets(docs: DataFrame, weights: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``(source, weight, source_size, target)``: all words shared by weight, none above ``max_repeats`` times its size.

    What a full source can't take is shared among the others by weight. That
    is one water level: a source takes its weight times the level, or is full.
    Each step of the search is a sum over the sources.
    """
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    matched = sizes.join(weights.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")))
    sized = materialise(matched.drop("__s"), purpose="sources")
    full = F.lit(max_repeats) * F.col("source_size")
    total, open_weight = sized.agg(F.sum("source_size"), F.sum("weight")).first()
    level, before = (total / open_weight if total else 0.0), None
    while level != before:
        is_full = full <= F.col("weight") * level
        taken, open_weight = sized.agg(F.sum(F.when(is_full, full)), F.sum(F.when(~is_full, F.col("weight")))).first()
        before, level = level, ((total - (taken or 0)) / open_weight if open_weight else level)
    return sized.withColumn("target", F.least(full.cast("double"), F.col("weight") * level))


def _slots(spark: SparkSession, sources: DataFrame, count: int) -> DataFrame:
    """``(slot, source_no, turn)``: whose slot each one is, and how many that source had before it."""
    cells = max(1, 4 * sources.count())
    spread = sources.select(
        "source_no", "low", "high",
        F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells))).alias("cell"),
    )
    # slot * golden ratio modulo 1, in two parts that keep their decimals for very long mixes
    coarse, fine = F.floor(F.col("slot") / SLOTS_AT_ONCE), F.col("slot") % SLOTS_AT_ONCE
    point = F.pmod(coarse * F.lit(SLOTS_AT_ONCE * GOLDEN % 1) + fine * F.lit(GOLDEN), F.lit(1.0))
    points = spark.range(count).select(F.col("id").alias("slot"), point.alias("point"))
    points = points.withColumn("cell", F.floor(F.col("point") * cells))
    drawn = points.join(spread, "cell").where("low <= point and point < high").select("slot", "source_no")
    # a source too small to be hit still gets a slot, after the others
    missed = sources.where("words > 0").join(drawn.select("source_no").distinct(), "source_no", "left_anti")
    drawn = drawn.unionByName(missed.select((F.lit(count) + F.col("source_no")).alias("slot"), "source_no"))
    return rank_within(drawn, ["source_no"], [asc("slot")], "turn", size_col="turns")


def mixing_plan(
    docs: DataFrame, weights: DataFrame, block_words: int = BLOCK_WORDS, max_repeats: int = MAX_REPEATS, seed: int = SEED
) -> tuple[DataFrame, DataFrame]:
    """The mix of ``docs`` (``doc_id, source, size`` and any others) by ``weights(source, weight)``.

    Returns the documents and the pieces of the mix. Documents keep their
    columns and gain ``source_size``, ``target``, ``source_no`` and ``place``;
    the last two name a row. A piece is a run of words of one document in one
    slot: ``slot, source_no, place, repeat, first_word, words``. A source's
    pieces add up to its rounded target. Reruns give the same mix: the shuffle
    is a keyed hash. A null source is a source like any other; documents
    without words are in no piece; a source without a weight is left out.
    """
    spark = docs.sparkSession
    targets = source_targets(docs, weights, max_repeats)
    sources = rank_within(
        targets, [], [asc("source", nulls_last=True)], "source_no", sums={"upto": F.col("target")}
    ).withColumn("words", F.round("target").cast("long"))
    total = sources.agg(F.sum("target")).first()[0] or 0.0
    sources = materialise(
        sources.select(
            "source", "source_size", "target", "source_no", "words",
            ((F.col("upto") - F.col("target")) / F.lit(total or 1.0)).alias("low"),
            F.when(F.col("upto") >= F.lit(total), 1.0).otherwise(F.col("upto") / F.lit(total or 1.0)).alias("high"),
        ),
        purpose="sources",
    )
    named = sources.select(F.col("source").alias("__s"), "source_no", "source_size", "target")
    own = docs.join(named, F.col("source").eqNullSafe(F.col("__s"))).drop("__s")
    shuffled = rank_within(
        own, ["source_no"], [asc(F.xxhash64(F.lit(seed), "doc_id")), asc("doc_id")], "place", sums={"upto": F.col("size")}
    )

    slots = _slots(spark, sources, -(-int(total) // block_words))
    sliced = slots.groupBy("source_no").agg(F.max("turns").alias("turns")).join(sources.select("source_no", "words"), "source_no")
    blocks = sliced.select("source_no", "words", F.ceil(F.col("words") / F.col("turns")).alias("block"))
    # a large source meets its one row in many tasks
    blocks = blocks.where("words > 0").withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    streams = shuffled.where("size > 0").withColumn("salt", (F.col("place") % SALTS).cast("int")).join(blocks, ["source_no", "salt"])
    repeats = streams.select(
        "source_no", "place", "words", "block", F.col("size"), (F.col("upto") - F.col("size")).alias("start"), "source_size",
        F.explode(F.sequence(F.lit(0), F.expr("cast((words - 1) div source_size as int)"))).alias("repeat"),
    )
    spans = repeats.selectExpr(
        "source_no", "place", "repeat", "block",
        "repeat * source_size + start as begin", "least(repeat * source_size + start + size, words) as end",
    ).where("begin < end")
    pieces = spans.select("*", F.explode(F.expr("sequence(begin div block, (end - 1) div block)")).alias("at")).selectExpr(
        "source_no", "place", "repeat", "at + 1 as turn",
        "greatest(begin, at * block) - begin as first_word",
        "least(end, (at + 1) * block) - greatest(begin, at * block) as words",
    )
    mixed = slots.select("slot", "source_no", "turn").join(pieces, ["source_no", "turn"])
    return shuffled.drop("upto"), mixed.select("slot", "source_no", "place", "repeat", "first_word", "words")


def mixed_documents(df: DataFrame, weights: DataFrame | None = None) -> DataFrame:
    """``df`` (``doc_id, source, text`` and any others) as the mix has it: a row each time a document is taken.

    Documents are taken whole, so a source may exceed its target by part of
    one document. Rows come in the order of the mix within each partition.
    Documents without words are not in the mix. Columns stay as they are.
    """
    key = F.xxhash64("text")
    docs = df.select("doc_id", "source", key.alias("__text"), word_count().alias("size"))
    docs = materialise(docs, purpose="sizes")
    placed, pieces = mixing_plan(docs, cycled_weights(docs) if weights is None else weights)
    starts = pieces.where("first_word = 0").join(placed, ["source_no", "place"])
    taken = starts.select(F.col("doc_id").alias("__id"), F.col("source").alias("__source"), F.col("__text").alias("__hash"), "slot")
    taken = taken.withColumnRenamed("slot", "__slot")
    keyed = df.withColumn("__text", key)
    if docs.groupBy("doc_id", "source", "__text").count().where("count > 1").limit(1).count():
        keyed = keyed.dropDuplicates(["doc_id", "source", "__text"])  # each repeat has its own rows in ``taken``
    same = F.col("doc_id").eqNullSafe(F.col("__id")) & F.col("source").eqNullSafe(F.col("__source")) & (F.col("__text") == F.col("__hash"))
    joined = keyed.join(taken, same)
    return joined.repartition(F.floor(F.col("__slot") / 64)).sortWithinPartitions("__slot").select(*df.columns)


def documents_mixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", word_count().alias("size"))
    docs = materialise(docs, purpose="sizes")
    placed, pieces = mixing_plan(docs, cycled_weights(docs))
    taken = pieces.groupBy("source_no", "place").agg(F.sum("words").alias("taken"))
    return placed.join(taken, ["source_no", "place"], "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken")
    )
