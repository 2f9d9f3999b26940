"""Bounded samples of labelled texts for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def in_fold(folds: int, fold: int) -> Column:
    """Whether a document's crc32 remainder puts it in ``fold``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == fold, F.lit(False))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int = 50_000) -> list[tuple[str, str]]:
    """At most ``per_label`` (label, text) pairs of each label, on the driver.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` ``doc_id`` and ``label``.  Only texts of up to ``max_chars``
    characters are considered, which bounds the sample's size.  A doc_id counts
    once, with its first label and text in order, however often it is repeated.
    Documents are picked by a hash of their id, so a sample does not depend on
    partitioning; only ids are shuffled.  Hashes are counted by range first, so that only ids of the
    ranges that a label needs are ranked, however common it is.  Broadcast are
    one row a label and the list of picked ids, at most ``per_label`` a label.
    """
    short = docs.where((F.length("text") <= max_chars) & F.col("doc_id").isNotNull()).select("doc_id", "text")
    ids = (labels.where("label is not null").join(short.select("doc_id"), "doc_id", "left_semi").groupBy("doc_id").agg(F.min("label").alias("label"))
           .withColumn("hash", F.xxhash64("doc_id")).withColumn("range", F.shiftright("hash", 48)))
    before = Window.partitionBy("label").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    needed = (ids.groupBy("label", "range").agg(F.count(F.lit(1)).alias("ids"))
              .withColumn("before", F.coalesce(F.sum("ids").over(before), F.lit(0))).where(F.col("before") < per_label)
              .groupBy("label").agg(F.max("range").alias("last")))
    order = Window.partitionBy("label").orderBy("hash", "doc_id")
    picked = (ids.join(F.broadcast(needed), "label").where("range <= last")
              .withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).select("doc_id", "label", "place"))
    rows = short.join(F.broadcast(picked), "doc_id").groupBy("label", "place").agg(F.min("text").alias("text")).collect()
    return [(label, text) for label, _, text in sorted(rows)]
