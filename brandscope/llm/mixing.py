"""Mixing the sources of a corpus to target weights by weighted fair queueing.

Every source is a queue of its documents in a shuffled but repeatable order. A document's
virtual finish time is the number of words its source has sent by then, divided by the
source's target, so all sources reach their targets at time 1. The queues are merged in the
order of these times and cut off where the total budget is used up. A source that has to
send more than it holds starts again from its first document, up to ``max_repeats`` times.

Only sizes and hashes are sorted. What a source sends is always a run from its start, so the
cut is one position per source, and each document's share follows from that without moving
its text. Running sums are taken in buckets of bounded size, also within one large source.

Null texts have size 0. A null source is a source of its own, numbered last. Rows that agree
in id and text share a place in the queue and are taken together. Documents without words
are kept or left out like the others but count nothing. All is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from brandscope.functions.ids import number_rows
from brandscope.operators.joins import bounded_broadcast
from brandscope.session import cut_lineage

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Rows in one bucket of a running sum, about.
BUCKET_ROWS = 50_000


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS,
                   max_repeats: int = MAX_REPEATS) -> tuple[DataFrame, int, int, int]:
    """Per source its size and target, from rows ``source, rows, size``.

    Sources in code point order (null last) take the weights in turn and share the total size
    by weight. A target stops at ``max_repeats`` times its source's size; what is left over
    is shared again among the others by weight until no target is above. Also returns the
    number of sources, the bytes of their names and the total size.
    """
    numbered = number_rows(sizes.withColumn("unnamed", F.col("source").isNull()),
                           ["unnamed", "source"], "place", start=0, size_col="source")
    weight = F.element_at(F.array(*map(F.lit, weights)), F.col("place") % len(weights) + 1)
    sources = numbered.df.withColumn("weight", weight) \
        .withColumn("most", F.col("size") * F.lit(float(max_repeats)))
    total = sources.agg(F.sum("size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:
        full = F.col("most") <= F.lit(level) * F.col("weight")
        used, open_weight = sources.agg(F.sum(F.when(full, F.col("most"))),
                                        F.sum(F.when(~full, F.col("weight")))).first()
        before = level
        if open_weight:
            level = max(level, (total - (used or 0.0)) / open_weight)
    target = F.least("most", F.lit(level) * F.col("weight"))
    return (sources.select("source", F.col("size").alias("source_size"), target.alias("target")),
            numbered.count, numbered.key_bytes, total)


def _buckets(rows: int) -> int:
    """Bits of the number of buckets, so that each has about BUCKET_ROWS rows."""
    return min(40, max(1, (rows // BUCKET_ROWS).bit_length()))


def _queue_ends(places: DataFrame, sources: DataFrame, rows: int, total: int,
                max_repeats: int) -> DataFrame:
    """Per source the last pass and hash that the budget lets through.

    ``places`` has ``source, turn, size``: the hash that shuffles documents, and words.
    """
    bits = _buckets(rows)
    places = places.withColumn("bucket", F.shiftright("turn", 64 - bits))
    earlier = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = places.groupBy("source", "bucket").agg(F.sum("size").alias("words")) \
        .select(F.col("source").alias("of"), F.col("bucket").alias("at"),
                F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("source", "bucket").orderBy("turn") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    queued = places.withColumn("sent", F.sum("size").over(within)) \
        .join(before, F.col("source").eqNullSafe(F.col("of")) & (F.col("bucket") == F.col("at"))) \
        .join(sources.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    passes = F.explode(F.sequence(F.lit(0), F.lit(max_repeats - 1)))
    finish = (F.col("pass") * F.col("source_size") + F.col("before") + F.col("sent")) / F.col("target")
    queued = queued.where("target > 0") \
        .select("source", "turn", "size", "source_size", "target", "before", "sent", passes.alias("pass")) \
        .select("source", "pass", "turn", "size", finish.alias("finish")) \
        .withColumn("slot", F.floor(F.col("finish") * F.lit(float(2 ** bits))).cast("long"))
    queued = cut_lineage(queued)

    slots = queued.groupBy("slot").agg(F.sum("size").alias("words"))
    used = Window.orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(F.col("slot").alias("time"), F.coalesce(F.sum("words").over(used), F.lit(0)).alias("used"))
    slots = slots.where(F.col("used") < total)
    last, used_before = slots.agg(F.max("time"), F.max("used")).first()
    if last is None:
        return queued.select("source", F.struct("pass", "turn").alias("end")).limit(0)
    running = Window.partitionBy("slot").orderBy("finish") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    at_the_cut = queued.where(F.col("slot") == last).withColumn("running", F.sum("size").over(running)) \
        .where(F.col("running") <= total - used_before).drop("running")
    return queued.where(F.col("slot") < last).unionByName(at_the_cut) \
        .groupBy("source").agg(F.max(F.struct("pass", "turn")).alias("end"))


def mix(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS,
        max_repeats: int = MAX_REPEATS) -> DataFrame:
    """The documents with a struct column ``mix``: ``size`` (words), ``source_size``,
    ``target`` (words that the mix wants of the source) and ``repeats`` (how often the mix
    takes the document, 0 to ``max_repeats``)."""
    turn = F.xxhash64("doc_id", "text")
    places = cut_lineage(docs.select("source", turn.alias("turn"), word_count(F.col("text")).alias("size")))
    sizes = places.groupBy("source").agg(F.count(F.lit(1)).alias("rows"), F.sum("size").alias("size"))
    sources, n_sources, name_bytes, total = source_targets(sizes, weights, max_repeats)
    ends = _queue_ends(places, bounded_broadcast(sources, n_sources, name_bytes), places.count(), total, max_repeats)
    plan = sources.join(ends.withColumnRenamed("source", "ended"),
                        F.col("source").eqNullSafe(F.col("ended")), "left") \
        .select(F.struct("source", "source_size", "target", "end").alias("mix_plan"))
    plan = cut_lineage(plan)
    taken = F.coalesce(F.col("mix_plan.end.pass")
                       + F.when(turn <= F.col("mix_plan.end.turn"), 1).otherwise(0), F.lit(0))
    return docs.join(bounded_broadcast(plan, n_sources, name_bytes),
                     docs["source"].eqNullSafe(F.col("mix_plan.source")), "left") \
        .select(*(docs[c] for c in docs.columns if c != "mix"),
                F.struct(word_count(docs["text"]).alias("size"), F.col("mix_plan.source_size"),
                         F.col("mix_plan.target"), taken.alias("repeats")).alias("mix"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns."""
    return mix(docs).where("mix.repeats > 0") \
        .withColumn("mix", F.explode(F.sequence(F.lit(1), F.col("mix.repeats")))).drop("mix")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document the default mix of all documents takes."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text", "source")
    return mix(docs).select("doc_id", "mix.size", "mix.source_size", "mix.target",
                            (F.col("mix.size") * F.col("mix.repeats")).alias("taken"))
