"""Packing documents into training sequences along a space-filling curve.

A document's set of words, hashed and projected at random to a few dimensions,
is a point; alike documents lie close together.  Sorted by the points' place
on a Hilbert curve, neighbours in the order are neighbours in space, so a
sequence that holds several documents holds related ones.

Documents are laid end to end and cut wherever a sequence is full.  What is
left at the end of a task fills sequences of ever smaller powers of two, which
need no padding.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.stored import store
from vitrina.llm.subwords import byte_level_ids, byte_level_tokenizer
from vitrina.llm.words import Words, mix, pieces
from vitrina.session import shuffle_partitions

#: Dimensions of a document's point and bits of each coordinate.
DIMENSIONS, BITS = 5, 12


def hilbert_keys(points: np.ndarray, bits: int) -> np.ndarray:
    """Places on the Hilbert curve of points with ``bits`` bits a coordinate.

    One row a point.  Follows J. Skilling, "Programming the Hilbert curve"
    (2004): turn the axes into the curve's transposed index, then interleave.
    """
    axes = list(points.astype(np.int64).T)
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for i, axis in enumerate(axes):
            high = (axis >> bit & 1).astype(bool)
            swap = np.where(high, 0, (axes[0] ^ axis) & below)
            axes[0] = axes[0] ^ np.where(high, below, swap)
            if i:
                axes[i] = axis ^ swap
    for i in range(1, len(axes)):
        axes[i] = axes[i] ^ axes[i - 1]
    turn = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    keys = np.zeros(len(points), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            keys = keys << 1 | (axis ^ turn) >> bit & 1
    return keys


def document_points(texts: pa.Array) -> np.ndarray:
    """Each text's point: its distinct words' random signs, summed and scaled.

    The squared distance of two points follows the angle between the texts'
    word sets.  Coordinates are rounded to BITS bits; a text without words lies in
    the middle.
    """
    words = Words(texts)
    hashes = words.hashes()
    sums = np.zeros((len(texts), DIMENSIONS))
    for i in range(len(texts)):
        distinct = mix(np.unique(hashes[words.first[i]:words.first[i + 1]]))
        if len(distinct):
            ones = [np.count_nonzero(distinct >> np.uint64(axis) & np.uint64(1)) for axis in range(DIMENSIONS)]
            sums[i] = (2 * np.array(ones) - len(distinct)) / np.sqrt(len(distinct))
    # Coordinates spread like a normal distribution; four deviations hold them.
    return np.clip((sums + 4) / 8 * (1 << BITS), 0, (1 << BITS) - 1).astype(np.int64)


def _encoder(end: int, kind: str, folder: str | None):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_level_tokenizer(folder)
        for batch in pieces(batches, "text"):
            keys = hilbert_keys(document_points(batch["text"]), BITS)
            ids = [np.append(byte_level_ids(tokenizer, text or ""), end).astype(kind).tobytes() for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(keys), pa.array(ids, pa.binary())], ["doc_id", "place", "ids"])
    return encode


def _packer(size: int, stored: str):
    names = ["doc_id", "start", "ids", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = number = TaskContext.get().partitionId() << 32
        kind, done, waiting, filled = None, [], [], 0

        def cut(parts: list[tuple], number: int, offset: int, room: int) -> tuple[int, int]:
            """Deal ``parts`` to sequences of ``room`` ids, from ``offset`` on."""
            for doc_id, start, ids, tokens in parts:
                while ids:
                    taken = ids[:4 * (room - offset)]
                    done.append((doc_id, start, taken, tokens, number, offset))
                    ids, start, offset = ids[len(taken):], start + len(taken) // 4, offset + len(taken) // 4
                    if offset == room:
                        number, offset = number + 1, 0
            return number, offset

        def out() -> pa.RecordBatch:
            columns = list(zip(*done)) or [()] * len(names)
            done.clear()
            types = [kind, pa.int64(), pa.binary(), *[pa.int64()] * 3]
            return pa.RecordBatch.from_arrays([pa.array(column, type_) for column, type_ in zip(columns, types)], names)

        for batch in batches:
            kind = batch["doc_id"].type
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist()):
                ids = np.frombuffer(ids, stored).astype("<u4").tobytes()
                waiting.append((doc_id, 0, ids, len(ids) // 4))
                filled += len(ids) // 4
                if filled < size:
                    continue
                # All but the last part end in full sequences; of that, the rest waits.
                filled %= size
                doc_id, start, ids, tokens = waiting.pop()
                whole = len(ids) - 4 * filled
                number, _ = cut([*waiting, (doc_id, start, ids[:whole], tokens)], number, 0, size)
                waiting = [(doc_id, start + whole // 4, ids[whole:], tokens)] if filled else []
            yield out()
        for bit in reversed(range(size.bit_length())):
            if filled >> bit & 1:
                here, room = [], 1 << bit
                while room:
                    doc_id, start, ids, tokens = waiting.pop(0)
                    taken = ids[:4 * room]
                    here.append((doc_id, start, taken, tokens))
                    room -= len(taken) // 4
                    if len(taken) < len(ids):
                        waiting.insert(0, (doc_id, start + len(taken) // 4, ids[len(taken):], tokens))
                number, _ = cut(here, number, 0, 1 << bit)
        if number > first:
            yield out()
    return pack


def pack_documents(docs: DataFrame, size: int = 1024, end: int = 0, tokenizers: str | None = None) -> DataFrame:
    """Lay documents out in sequences of ``size`` ids, alike ones together.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  A document
    is its text's ids and one ``end``.  Per piece: ``doc_id``, ``start`` (ids of the
    document before it), ``ids`` (little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and its ``offset`` there.  Every id lies in one
    piece, and sequences are full: those at the end of a task are shorter powers
    of two.  Null and empty texts are their ``end`` alone; rows that repeat a
    doc_id are packed one by one.  ``size`` is a power of two.

    Rows are range-partitioned by their place on the curve, then by row, so
    many copies of one text spread over tasks.
    """
    if size & (size - 1) or size < 1:
        raise ValueError("a sequence's size must be a power of two")
    kind = dict(docs.dtypes)["doc_id"]
    # Ids travel as 16-bit numbers where these hold the vocabulary.
    stored = "<u2" if max(byte_level_tokenizer(tokenizers).n_vocab, end) < 1 << 16 else "<u4"
    placed = store(docs.select("doc_id", "text").mapInArrow(_encoder(end, stored, tokenizers), f"doc_id {kind}, place bigint, ids binary"), "token-ids")
    ranged = (placed.withColumn("row", F.monotonically_increasing_id())
              .repartitionByRange(shuffle_partitions(docs.sparkSession), "place", "row").sortWithinPartitions("place", "row"))
    return ranged.select("doc_id", "ids").mapInArrow(
        _packer(size, stored), f"doc_id {kind}, start bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's ids lie in sequences of 1024, with a checksum."""
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet")).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("bigint").alias("length"), F.crc32("ids").alias("ids_crc32"),
        "doc_tokens", "sequence_id", "offset")
