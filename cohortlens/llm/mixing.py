"""Mixing sources to target weights by a low-discrepancy schedule.

The mix is a sequence of slots. The van der Corput point of a slot, looked up in
the sources' cumulative targets, names the source it draws from, so every stretch
of the mix is close to the targets. The slots of a source, ranked in order, take
that source's shuffled documents in blocks of equally many words, and start over
when the source is used up. Each source has a block size of its own, so that small
sources come as near to their targets as large ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.columns import column, row_key, without
from cohortlens.session import checkpoint_root

#: White space between words, as in regular expressions.
SPACE = r"\x20\x09-\x0D"

#: Slots are numbered with this many bits at least.
SLOT_BITS = 16

#: A source is drawn from this many times at most.
MOST_REPEATS = 3

#: Rows of one source that are summed up in one window, about.
WINDOW_ROWS = 10_000


def count_words(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[int, ...] = (1, 2, 3)) -> DataFrame:
    """``sources(source, source_size)`` with source_no and target, the words to take from each.

    Weights repeat over the sources in code point order, null last. The targets share
    the sum of all sizes by weight; none exceeds ``MOST_REPEATS`` times its source's
    size, and what that cuts off is shared by weight among the others. A source is at
    its limit exactly if sharing at the rate where it gets there takes no more than
    there is.
    """
    by_name, everything = Window.orderBy(F.asc_nulls_last("source")), Window.partitionBy()
    up_to_rate = Window.orderBy("rate").rangeBetween(Window.unboundedPreceding, 0)
    limit, weight = F.col("limit"), F.col("weight")
    at_limit = F.col("limits") + F.col("rate") * (F.col("all_weights") - F.col("weights")) <= F.col("total")
    return (
        sources.withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
        .withColumn("limit", F.col("source_size") * float(MOST_REPEATS))
        .withColumn("rate", limit / weight)
        .withColumns({"total": F.sum("source_size").over(everything), "all_weights": F.sum("weight").over(everything)})
        .withColumns({"limits": F.sum("limit").over(up_to_rate), "weights": F.sum("weight").over(up_to_rate)})
        .withColumn("at_limit", at_limit)
        .withColumn("left", F.col("total") - F.sum(F.when(F.col("at_limit"), limit).otherwise(0.0)).over(everything))
        .withColumn("left_weights", F.sum(F.when(F.col("at_limit"), 0).otherwise(weight)).over(everything))
        .withColumn("target", F.when(F.col("at_limit"), limit).otherwise(F.col("left") * weight / F.greatest("left_weights", F.lit(1))))
        .select("source", "source_no", "source_size", "target", "total")
    )


def schedule(targets: DataFrame) -> DataFrame:
    """(slot, source_no, start, stop): the words of its source that each slot of the mix draws.

    There are 2**SLOT_BITS slots, or more with very many sources. Every source gets
    slots by its target, one at least, and shares its target out evenly among them, so
    that small sources draw smaller blocks. The points of all slots are the multiples
    of one over their number, each once, in the order of their reversed bits; a source
    gets the slots whose points lie in its own stretch. Words are numbered through all
    passes over the source.
    """
    sources = targets.where("total > 0 and source_size > 0")
    count = sources.count()
    bits = max(SLOT_BITS, (2 * count).bit_length())
    own = 1 + F.floor(F.col("target") / F.col("total") * ((1 << bits) - count)).cast("long")
    mine = Window.partitionBy("source_no").orderBy("slot")
    reversed_bits = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    # The same as words * rank / slots, without its large product.
    edge = lambda rank: F.expr(f"{rank} * (words div slots) + {rank} * (words % slots) div slots")
    return (
        sources.withColumn("slots", own)
        .withColumn("words", F.least(F.round("target").cast("long"), F.col("source_size") * MOST_REPEATS))
        .withColumn("first", F.sum("slots").over(Window.orderBy("source_no")) - F.col("slots"))
        .select("source_no", "slots", "words", F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("point"))
        .withColumn("slot", reversed_bits)
        .withColumn("rank", F.row_number().over(mine).cast("long") - 1)
        .select("slot", "source_no", edge("rank").alias("start"), edge("(rank + 1)").alias("stop"))
    )


def mix_sources(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """(doc_id, source, size, source_size, target, taken, slot) of every row of ``df``.

    ``size`` counts the words of the text, ``taken`` the words that the mix takes of it,
    repeats counted: from 0 up to ``MOST_REPEATS`` times the size. ``slot`` is the slot of the
    mix that draws the text's first word, null if none does: read in this order, any stretch
    of the documents is near the targets. Null sources form a source of their own, null and
    empty texts have size 0 and are never taken, and repeated rows are separate rows. The
    result depends on the rows and the seed only.
    """
    rows, slots = _taken_words(df, doc_id, text, source, seed)
    # The number, among its source's slots, of the one whose block holds the text's first word.
    of_source = slots.groupBy("source_no").agg(F.count("*").alias("slots"), F.max("stop").alias("words"))
    rank = F.expr("cast((cast(start + 1 as decimal(20, 0)) * slots - 1) div words as int)")
    drawn = rows.where("taken > 0 and start < drawn").join(of_source, "source_no").withColumn("rank", rank).drop("slots", "words")
    ranked = slots.select("source_no", "slot", (F.row_number().over(Window.partitionBy("source_no").orderBy("slot")) - 1).alias("rank"))
    others = rows.where("not (taken > 0 and coalesce(start < drawn, false))").withColumn("slot", F.lit(None).cast("long"))
    placed = drawn.join(ranked, ["source_no", "rank"]).drop("rank").unionByName(others)
    return placed.select("doc_id", "source", "size", "source_size", "target", "taken", "slot")


def _taken_words(df: DataFrame, doc_id: str, text: str, source: str, seed: int) -> tuple[DataFrame, DataFrame]:
    """Every row with its words' place in its source and how many the mix takes, and the schedule."""
    checkpoint_root(df.sparkSession)
    shuffled = F.shiftrightunsigned(F.xxhash64(F.lit(seed), column(doc_id)), 1)
    sized = df.select(column(doc_id).alias("doc_id"), column(source).alias("source"), count_words(column(text)).alias("size"), shuffled.alias("order")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sources).checkpoint()

    # Running sums over a source: within chunks of its shuffled order, and over the chunks.
    chunks = 1 + sized.count() // WINDOW_ROWS
    chunk = F.floor(F.col("order") / float(1 << 63) * chunks).cast("int")
    named = targets.withColumnRenamed("source", "name")
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("name"))).withColumn("chunk", chunk).drop("name")
    in_chunk = Window.partitionBy("source_no", "chunk").orderBy("order", "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    chunks_before = Window.partitionBy("source_no").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy("source_no", "chunk").agg(F.sum("size").alias("words"))
    offsets = offsets.select("source_no", "chunk", F.coalesce(F.sum("words").over(chunks_before), F.lit(0)).alias("before"))
    lined_up = (
        rows.withColumns({"end": F.sum("size").over(in_chunk), "row": F.row_number().over(in_chunk)})
        .join(offsets, ["source_no", "chunk"])
        .withColumn("end", F.col("end") + F.col("before"))
        .withColumn("start", F.col("end") - F.col("size"))
    )

    # The slots of a source together draw its words from the first on, in whole passes and the start of another.
    slots = schedule(targets).checkpoint()
    drawn = slots.groupBy("source_no").agg(F.sum(F.col("stop") - F.col("start")).alias("drawn"))
    passes, rest = F.expr("drawn div source_size"), F.col("drawn") % F.nullif("source_size", F.lit(0))
    taken = passes * F.col("size") + F.greatest(F.lit(0), F.least("end", rest) - F.col("start"))
    counted = lined_up.join(drawn, "source_no", "left").withColumn(
        "taken", F.when((F.col("size") > 0) & F.col("drawn").isNotNull(), taken).otherwise(0).cast("long")
    )
    return counted.select("doc_id", "source", "size", "source_size", "target", "taken", "source_no", "start", "drawn").checkpoint(), slots


def draw_mix(df: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = 17) -> DataFrame:
    """The rows of ``df`` as the mix takes them, in whole documents.

    A document appears once for each time that the mix takes it, a part counting as a
    whole from one half on. Rows without words do not appear. Rows with a null or a
    repeated id are documents of their own.
    """
    keyed = df.withColumn("__key", row_key(doc_id, text, source))
    plan = _taken_words(keyed, "__key", text, source, seed)[0].where("size > 0")
    # Rows with the same key are copies, so that each can take any of their numbers.
    copies = plan.groupBy(F.col("doc_id").alias("__planned")).agg(F.collect_list(F.round(F.col("taken") / F.col("size")).cast("int")).alias("__copies"))
    copies = copies.where(F.exists("__copies", lambda n: n > 0))
    row = F.row_number().over(Window.partitionBy("__key").orderBy("__key"))
    drawn = keyed.join(copies, F.col("__key") == F.col("__planned")).withColumn("__times", F.get("__copies", row - 1))
    drawn = drawn.where("__times > 0").withColumn("__copy", F.explode(F.sequence(F.lit(1), "__times")))
    return drawn.select(*map(column, without(df, [])))
