"""Mixing sources to target weights by weighted fair queueing.

Every document, in a shuffled order, gets a virtual finish time: the words its
source has given so far, divided by the source's target.  Sorted by that time
over all sources and cut at the total budget, the queue serves each source in
proportion to its weight at any point.  A source whose target exceeds its size
queues its documents again, up to ``MAX_REPEATS`` times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.stored import store
from vitrina.operators.sequences import with_running_sum

MAX_REPEATS = 3
#: Ranges of time summed at once when looking for the cut.
RANGES = 10_000


def word_count(text: Column) -> Column:
    """Words, runs of other than space and 0x09 to 0x0D; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Share out all words among sources by weight, none above its limit.

    ``sizes`` has ``source`` and ``source_size``.  Sources take ``weights`` in
    turn, by code point with null last.  Targets rise together, by weight,
    until the words are shared out; one that reaches ``MAX_REPEATS`` times its
    source's size stops there.  Sorted by the level at which each would stop,
    the level that the rest reach follows from running sums.  ``turn`` numbers
    the sources.  One task sorts them, a short row each.
    """
    everything = Window.partitionBy()
    turn = F.row_number().over(everything.orderBy(F.col("source").isNull(), "source")) - 1
    ranked = (sizes.withColumn("turn", turn)
              .withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), (F.col("turn") % len(weights) + 1).cast("int")))
              .withColumn("limit", (F.col("source_size") * MAX_REPEATS).cast("double"))
              .withColumn("stop", F.col("limit") / F.col("weight")))
    order = everything.orderBy("stop", F.col("source").isNull(), "source")
    full = F.coalesce(F.sum("limit").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - full) / open_weight
    return ranked.withColumn("level", level).select(
        "source", "turn", "source_size", F.least("limit", F.col("weight") * F.max("level").over(everything)).alias("target"))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1)) -> DataFrame:
    """Decide how many words the mix takes from each document.

    Per row of ``docs``: ``doc_id``, ``size`` in words, its source's
    ``source_size`` and ``target``, and ``taken``, the words taken with repeats.
    Documents are taken whole, zero to ``MAX_REPEATS`` times, in an order that
    Documents are taken whole, zero to ``MAX_REPEATS`` times, in an order that
    depends on ids alone, so reruns agree.  The mix ends with the last document
    that fits all words of the corpus, so a source's share is off by a document
    or so.  A null text has no words; nothing is taken of documents and sources
    without words.  Null sources form one source, the last; rows that repeat an
    id queue one by one.  Columns other than ``doc_id``, ``text`` and ``source`` are
    not read.
    """
    sized = store(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.xxhash64("doc_id").alias("shuffle")), "sizes")
    targets = store(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights), "targets")
    budget = targets.agg(F.sum("source_size")).first()[0] or 0
    placed = sized.withColumn("row", F.monotonically_increasing_id()).join(
        targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of"))).drop("source", "of")
    queue = store(with_running_sum(placed, "turn", ["shuffle", "doc_id", "size", "row"], "size", "served")
                  .select("doc_id", "size", "source_size", "target", "served"), "queue")

    finish = [F.try_divide(F.col("served") + turn * F.col("source_size"), F.col("target")) for turn in range(MAX_REPEATS)]
    cut = _cut(queue.where("size > 0").select("size", F.explode(F.array(*finish)).alias("finish")), budget)
    times = sum((F.when((F.col("size") > 0) & (time <= cut), 1).otherwise(0) for time in finish), F.lit(0))
    return queue.select("doc_id", "size", "source_size", "target", (F.col("size") * times).cast("bigint").alias("taken"))


def _cut(queue: DataFrame, budget: int) -> float:
    """The finish time of the last document that fits the budget.

    The queue's words are summed by ranges of time, then within the range in
    which the budget runs out, until that is a single time.
    """
    cut, (low, high) = 0.0, queue.agg(F.min("finish"), F.max("finish")).first()
    while low is not None:
        place = F.floor((F.col("finish") - low) / (high - low) * RANGES) if high > low else F.lit(0)
        sums = (queue.where(F.col("finish").between(low, high)).groupBy(place.alias("range"))
                .agg(F.sum("size").alias("words"), F.min("finish").alias("low"), F.max("finish").alias("high")).collect())
        low = None
        for part in sorted(sums):
            if part.words > budget:
                low, high = (part.low, part.high) if part.low < part.high else (None, None)
                break
            budget, cut = budget - part.words, part.high
    return cut


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A mix of all sources, as many words as there are, by weights 5, 2, 1."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
