"""Importance resampling towards the distribution of a target corpus.

Words fall into hash buckets.  A bucket gains the more, the more of the target
and the less of the corpus lies in it; a document's weight is the sum of the
gains of its words.  With random noise of the extreme-value distribution on
top, the documents with the highest scores are a sample drawn by weight,
without replacement.

The last key still drawn is found by weighted medians of medians: each batch
of a task gives the median of the keys it has left and their number, and
whatever lies beyond the weighted median of these is discarded, a quarter of
all keys at least, until that median is the wanted key.  Only the winners are
sorted.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.stored import store
from vitrina.session import shuffle_partitions

BUCKETS = 10_000
#: A word of lower-cased text: ASCII letters and digits, and everything beyond ASCII.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def word_buckets(text: str | None) -> np.ndarray:
    """The bucket of every word of a text."""
    words = (match.group() for match in WORD.finditer((text or "").encode().lower()))
    return np.fromiter(map(crc32, words), np.int64) % BUCKETS


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many words of all ``text`` lie in each bucket, summed up by the tasks."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                sums += np.bincount(word_buckets(text.as_py()), minlength=BUCKETS)
        found = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(sums[found])], ["bucket", "words"])

    counts = np.zeros(BUCKETS, np.int64)
    rows = texts.select("text").mapInArrow(count, "bucket bigint, words bigint").groupBy("bucket").agg(F.sum("words")).collect()
    for bucket, words in rows:
        counts[bucket] = words
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """The log ratio of each bucket's smoothed shares, in whole thousandths."""
    own, wanted = float(corpus.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array([math.floor(1000 * math.log((t + 1) * own / ((s + 1) * wanted))) for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def noise(doc_id: object, seed: int) -> int:
    """Extreme-value noise in whole thousandths, the same for an id on every run."""
    share = (int(sha256(f"{seed}:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
    return math.floor(-1000 * math.log(-math.log(share)))


def _key() -> Column:
    """What a draw sorts by: high scores first, then small ids."""
    return F.struct("low", "doc_id")


def _medians(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            order = pa.table(batch.columns, batch.schema.names).sort_by([("low", "ascending"), ("doc_id", "ascending")])
            yield pa.RecordBatch.from_arrays([*(order[name].chunk(0).slice(len(order) // 2, 1) for name in ("low", "doc_id")), pa.array([len(order)])],
                                             ["low", "doc_id", "size"])


def last_drawn(keys: DataFrame, wanted: int) -> Column:
    """The key at place ``wanted``, from 1, of the columns ``low`` and ``doc_id``.

    Every round reads the keys that are left; they are written anew once a
    sixteenth remains, so all rounds together read little more than the first
    few.  The medians are one row a batch and are halved with the keys.
    """
    kind = dict(keys.dtypes)["doc_id"]
    stored = None
    while True:
        medians = sorted((row.low, row.doc_id, row.size) for row in
                         keys.select("low", "doc_id").mapInArrow(_medians, f"low bigint, doc_id {kind}, size bigint").collect())
        sizes = np.cumsum([size for _, _, size in medians])
        left = int(sizes[-1])
        low, doc_id, _ = medians[int(np.searchsorted(sizes, left / 2))]
        pivot = F.struct(F.lit(low).cast("bigint").alias("low"), F.lit(doc_id).cast(kind).alias("doc_id"))
        before, upto = keys.agg(F.count_if(_key() < pivot), F.count_if(_key() <= pivot)).first()
        if before < wanted <= upto:
            return pivot
        if wanted <= before:
            keys, kept = keys.where(_key() < pivot), before
        else:
            keys, kept, wanted = keys.where(_key() > pivot), left - upto, wanted - upto
        stored = stored or left
        if kept * 16 < stored:
            keys, stored = store(keys.select("low", "doc_id"), "keys"), kept


def _ranked(winners: DataFrame) -> DataFrame:
    """Add ``rank``, the place in the draw, without sorting in one task."""
    ranges = store(winners.repartitionByRange(shuffle_partitions(winners.sparkSession), "low", "doc_id")
                   .withColumn("part", F.spark_partition_id()), "winners")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.groupBy("part").agg(F.count("*").alias("rows")).select("part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("part").orderBy("low", "doc_id"))
    return ranges.join(F.broadcast(starts), "part").withColumn("rank", F.col("start") + inside)


def resample(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of ``docs`` so that their words resemble ``target``'s.

    Both need ``text``, ``docs`` also ``doc_id``; other columns are not read.  Per
    row of ``docs``: ``doc_id``, ``n_features`` (words), ``weight``, ``score`` (weight and
    noise) and ``rank``, 1 for the highest score, null if not drawn.  Ties go to
    the smaller doc_id.  The share is that of documents with ``least_words``; the
    others are never drawn.  Null texts have no words.  Rows that repeat a
    doc_id have the same noise and are drawn one by one; rows without a doc_id
    have no score.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_buckets(text.as_py()) for text in batch["text"]]
            weights = [int(gains[buckets].sum()) for buckets in found]
            scores = [None if doc_id is None else weight + noise(doc_id, seed) for doc_id, weight in zip(batch["doc_id"].to_pylist(), weights)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(map(len, found), pa.int64()), pa.array(weights, pa.int64()), pa.array(scores, pa.int64())],
                                             ["doc_id", "n_features", "weight", "score"])

    kind = dict(docs.dtypes)["doc_id"]
    scored = store(docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, n_features bigint, weight bigint, score bigint")
                   .withColumn("low", F.when(F.col("n_features") >= least_words, -F.col("score"))), "scores")
    able = scored.where("low is not null")
    wanted = able.count() * percent // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    if not wanted:
        return scored.select(*columns, F.lit(None).cast("bigint").alias("rank"))
    won = F.coalesce(_key() <= last_drawn(able.select("low", "doc_id"), wanted), F.lit(False)) & F.col("low").isNotNull()
    # Rows that repeat the last id drawn may exceed the share.
    rank = F.when(F.col("rank") <= wanted, F.col("rank")).cast("bigint").alias("rank")
    return scored.where(~won).select(*columns, F.lit(None).cast("bigint").alias("rank")).union(_ranked(scored.where(won)).select(*columns, rank))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn to resemble the benchmark's questions."""
    docs, target = (spark.read.parquet(f"{folder}/{name}.parquet") for name in ("documents", "benchmark"))
    return resample(docs, target)
