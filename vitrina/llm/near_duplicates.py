"""Near-duplicate documents by MinHash bands and odd sketches.

Texts become sets of word shingles.  MinHash values, taken in bands, bring
similar sets together; the same values folded into a parity bitmap (an odd
sketch) tell from the population count of an XOR how similar two sets are,
and what passes is confirmed on the full sets.

Exact copies of a set collapse to one node first.  A band's bucket is then
compared with its hub, the member that shares most bands with others, instead
of pair by pair.  Only members that a hub did not reach are compared with the
rest of their bucket, outside their own component, so no link is lost and a
group of near copies costs one comparison a member.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import worker_cache
from vitrina.llm.components import components
from vitrina.llm.stored import store
from vitrina.llm.words import Words, mix, pieces, windows

BANDS, ROWS = 24, 5
#: Bits of a parity bitmap, in 64-bit words.
PARITY_WORDS = 8


@worker_cache(1)
def _permutations() -> tuple[np.ndarray, np.ndarray]:
    rng = np.random.default_rng(85)
    return (rng.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32) | np.uint32(1),
            rng.integers(0, 2**32, (BANDS * ROWS, 1), np.uint32))


def minhash(items: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each permutation."""
    factor, shift = _permutations()
    high = (items >> np.uint64(32)).astype(np.uint32)
    least = np.full(BANDS * ROWS, 2**32 - 1, np.uint32)
    for i in range(0, len(high), 512):
        least = np.minimum(least, (factor * high[i:i + 512] + shift).min(1))
    return least


def parity(items: np.ndarray) -> np.ndarray:
    """Odd sketch: a bit is set if an odd number of items falls on it."""
    counts = np.bincount((items % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((counts & 1).astype(np.uint8)).view(np.int64)


def _node(items: np.ndarray) -> bytes:
    """A 128-bit name of a set, equal for equal sets."""
    return np.array([mix(items).sum(dtype=np.uint64), np.bitwise_xor.reduce(mix(items + np.uint64(1)))], np.uint64).tobytes()


def shingle_sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    words = Words(texts)
    hashes = words.hashes()
    for i in range(len(texts)):
        yield np.unique(windows(hashes[words.first[i]:words.first[i + 1]], shingle))


def _sketcher(shingle: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.arange(BANDS * ROWS, dtype=np.uint64) << np.uint64(32)
        for batch in pieces(batches, "text"):
            nodes, sizes, sets, samples, bands = [], [], [], [], []
            for items in shingle_sets(batch["text"], shingle):
                sizes.append(len(items))
                if not len(items):
                    for column in (nodes, sets, samples, bands):
                        column.append(None)
                    continue
                values = mix(minhash(items) + order)
                nodes.append(_node(items))
                sets.append(parity(items))
                samples.append(parity(values))
                bands.append(windows(values.reshape(BANDS, ROWS).T, ROWS)[0].view(np.int64))
            longs = pa.list_(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(nodes, pa.binary()), pa.array(sizes, pa.int64()),
                 pa.array(sets, longs), pa.array(samples, longs), pa.array(bands, longs)],
                ["doc_id", "node", "n_shingles", "set_parity", "sample_parity", "bands"])
    return sketch


def _verifier(shingle: int, percent: int):
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hub, hub_items = None, None
        for batch in pieces(batches, "b_text"):
            keep = []
            others = shingle_sets(batch["b_text"], shingle)
            for i, (a, b, items) in enumerate(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), others)):
                if a != hub:
                    hub, hub_items = a, next(shingle_sets(batch["a_text"].slice(i, 1), shingle))
                    if _node(hub_items) != a:
                        hub = None
                        continue
                common = len(np.intersect1d(hub_items, items, assume_unique=True))
                if _node(items) == b and 100 * common >= percent * (len(hub_items) + len(items) - common):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))
    return verify


def sample_limit(percent: int, deviations: float = 5.0) -> int:
    """Most bits in which the sampled sketches of a linked pair may differ.

    The samples that differ follow a binomial law around 1 - similarity; each
    toggles two bits.  The limit lies ``deviations`` standard deviations out.
    """
    samples, bits = BANDS * ROWS, 64 * PARITY_WORDS
    apart = 1 - percent / 100
    differ = samples * apart + deviations * math.sqrt(samples * apart * (1 - apart))
    return math.ceil(bits / 2 * (1 - math.exp(-4 * differ / bits)))


def _differing_bits(column: str) -> Column:
    return sum((F.bit_count(F.col(f"x.{column}")[i].bitwiseXOR(F.col(f"y.{column}")[i]))
                for i in range(PARITY_WORDS)), F.lit(0))


def _may_link(percent: int) -> Column:
    """False only for pairs that cannot reach the similarity.

    Bits in which the sets' own parities differ never outnumber the items that
    only one of them has, which bounds the similarity from above.
    """
    total, apart = F.col("x.n_shingles") + F.col("y.n_shingles"), _differing_bits("set_parity")
    return ((100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles"))
            & (100 * (total - apart) >= percent * (total + apart))
            & (_differing_bits("sample_parity") <= sample_limit(percent)))


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets reach ``percent`` similarity.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Per
    row: ``doc_id``, ``n_shingles``, ``component_id`` (the smallest doc_id
    that links reach) and ``kept`` (doc_id is that smallest one).  A text with
    fewer words than a shingle is one shingle; one without words, or null, has
    none and stays alone.  Rows that repeat a doc_id each get a row.  A null
    doc_id never names a group and is never kept out: ``kept`` is true.
    """
    texts = docs.select("doc_id", "text")
    kind = dict(texts.dtypes)["doc_id"]
    sketched = store(texts.mapInArrow(
        _sketcher(shingle), f"doc_id {kind}, node binary, n_shingles bigint, set_parity array<bigint>, "
                            "sample_parity array<bigint>, bands array<bigint>"), "sketches")
    nodes = store(sketched.where("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.first("n_shingles").alias("n_shingles"), F.first("set_parity").alias("set_parity"),
        F.first("sample_parity").alias("sample_parity"), F.first("bands").alias("bands")), "nodes")
    facts = nodes.select("node", "first_id", "n_shingles", "set_parity", "sample_parity")

    buckets = nodes.select("node", F.explode("bands").alias("bucket"))
    sizes = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    shared = store(buckets.join(sizes, "bucket"), "buckets")
    reach = shared.groupBy("node").agg(F.sum("size").alias("reach"))
    hubs = store(shared.join(reach, "node").groupBy("bucket").agg(F.max(F.struct("reach", "node"))["node"].alias("hub")), "hubs")

    def confirmed(pairs: DataFrame) -> DataFrame:
        """Links among pairs of nodes ``a`` and ``b``, from their full texts."""
        ends = facts.select("node", "first_id")
        sides = [pairs.select(F.col(side).alias("node")).distinct().join(ends, "node")
                 .join(texts.withColumnRenamed("doc_id", "first_id"), "first_id")
                 .select(F.col("node").alias(side), F.col("text").alias(f"{side}_text")) for side in "ab"]
        return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "a_text", "b_text").mapInArrow(
            _verifier(shingle, percent), "a binary, b binary")

    spokes = shared.join(hubs, "bucket").where("node != hub").select(F.col("hub").alias("a"), F.col("node").alias("b")).distinct()
    near = store(spokes.join(facts.alias("x"), F.col("a") == F.col("x.node")).join(facts.alias("y"), F.col("b") == F.col("y.node"))
                 .where(_may_link(percent)).select("a", "b"), "candidates")
    links = store(confirmed(near), "links")
    roots = components(links)

    placed = shared.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
    centres = hubs.join(mixed, "bucket").select("bucket", F.col("hub").alias("node")).join(roots, "node", "left").select(
        "bucket", F.coalesce("root", "node").alias("centre"))
    members = store(placed.join(centres, "bucket").join(facts, "node"), "members")
    x, y = members.where("root != centre").alias("x"), members.alias("y")
    rest = store(x.join(y, (F.col("x.bucket") == F.col("y.bucket")) & (F.col("x.root") != F.col("y.root"))
                        & ((F.col("y.root") == F.col("y.centre")) | (F.col("x.node") < F.col("y.node"))) & _may_link(percent))
                 .select(F.col("x.node").alias("a"), F.col("y.node").alias("b")).distinct(), "candidates")
    late = store(confirmed(rest), "links")
    if not late.isEmpty():
        roots = components(links.union(late))

    named = nodes.join(roots, "node", "left").select("node", "first_id", F.coalesce("root", "node").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    groups = named.join(smallest, "root").select("node", "component_id")
    return sketched.select("doc_id", "node", "n_shingles").join(groups, "node", "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents, so that training sees each text once.

    Three-word shingles at 85 % similarity.
    """
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=3, percent=85)
