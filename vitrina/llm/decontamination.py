"""Benchmark questions inside training documents, also with other values.

Numbers, names and units become typed placeholders, so a question asked again
with other values keeps its template.  Windows of words are joined by hash, both
as they are and as templates.  Equal words always count; equal templates count if
every name of the question stands for one name of the document throughout, and
the other way round.  Numbers may coincide by chance, so they are free.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.stored import store
from vitrina.llm.words import Words, hash_spans, pieces, windows

#: Words in a window, and how many of them a template must keep.
WINDOW, LITERAL = 8, 4
#: Bits of the filter that document windows pass before the join (2 MB).
FILTER_BITS = 2**24

#: Units that may follow a number.
UNITS = """
mm cm m km in ft yd mi miles metres meters inches feet
mg g kg t oz lb lbs grams kilograms pounds tons tonnes
ml cl l liters litres gallons
s sec min h hr hrs seconds minutes hours days weeks months years
percent cents dollars euros usd eur gbp
""".split()

_NUMBER, _NAME, _UNIT = (np.uint64(code) for code in (11, 12, 13))
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_CAPITAL = np.zeros(256, bool)
_CAPITAL[ord("A"):ord("Z") + 1] = True
_PUNCTUATION = np.zeros(256, bool)
_PUNCTUATION[:128] = [not chr(code).isalnum() for code in range(128)]
_STOP = np.zeros(256, bool)
_STOP[[ord(mark) for mark in ".!?:\n"]] = True


def _unit_hashes() -> np.ndarray:
    names = Words(pa.array(UNITS))
    return np.sort(names.hashes())


_UNITS = _unit_hashes()


class Templates:
    """Canonical words of several texts: ``word`` hashes without punctuation,
    ``template`` with placeholders, ``slot``, true at placeholders, and ``name``,
    true at those for names."""

    def __init__(self, texts: pa.Array):
        words = Words(texts)
        data = words.data
        kept = ~_PUNCTUATION[data]
        place = np.concatenate([[0], np.cumsum(kept)])
        start, end = place[words.start], place[words.end]
        real = end > start
        before = np.maximum(words.start - 1, 0)
        opens = np.zeros(len(start), bool)
        opens[1:] = _STOP[data[words.end[:-1] - 1]]
        opens |= data[before] == ord("\n") if len(data) else False
        opens[words.first[:-1][words.first[:-1] < len(opens)]] = True
        opens = opens[real]
        start, end = start[real], end[real]
        # In UTF-8, 0xC3 followed by 0x80 to 0x9E is an accented Latin capital,
        # whose small letter is 0x20 further on.
        letters = np.append(data[kept], np.zeros(3, np.uint8))
        accented = np.append((letters[:-1] == 0xC3) & (letters[1:] >= 0x80) & (letters[1:] <= 0x9E), False)
        capital = accented | _CAPITAL[letters]
        self.first = np.concatenate([[0], np.cumsum(real)])[words.first]
        self.word = hash_spans(letters + np.uint8(0x20) * np.append(False, accented[:-1]), start, end)
        second = start + 1 + accented[start]
        number = _DIGIT[letters[start]]
        name = ~opens & capital[start] & (second < end) & ~capital[second]
        unit = np.isin(self.word, _UNITS) & np.append(False, number[:-1])[:len(number)]
        self.template = np.where(number, _NUMBER, np.where(unit, _UNIT, np.where(name, _NAME, self.word)))
        self.slot = number | name | unit
        self.name = name & ~number & ~unit

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, hash and kind of each window of ``size`` words inside a text.

        Every window has its words hashed; one with placeholders and LITERAL other
        words also has its template hashed, and ``kind`` is true there.
        """
        last = np.repeat(self.first[1:], np.diff(self.first)) - size
        start = np.flatnonzero(np.arange(len(last)) <= last)
        if not len(start):
            return start, np.empty(0, np.uint64), np.empty(0, bool)
        slots = np.concatenate([[0], np.cumsum(self.slot)])
        slots = slots[start + size] - slots[start]
        changing = start[(slots > 0) & (slots <= size - LITERAL)]
        hashes = np.concatenate([windows(self.word, size)[start], windows(self.template, size)[changing]])
        return np.concatenate([start, changing]), hashes, np.arange(len(hashes)) >= len(start)


def _filter_place(hashes: np.ndarray) -> np.ndarray:
    return (hashes % np.uint64(FILTER_BITS)).astype(np.int64)


def text_windows(texts: DataFrame, key: str, sizes: list[int] | None = None, passing: np.ndarray | None = None) -> DataFrame:
    """Windows of ``text`` per row of ``texts``: ``window`` hash, ``place`` and
    ``length`` in words, and ``names``, the hashed names behind a template's
    placeholders, null where the words themselves are hashed.

    Windows have each of ``sizes``; without these WINDOW words, or all words of a
    shorter text.  With ``passing``, a bitmap, only windows whose bit is set.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            found = Templates(batch["text"])
            lengths = np.diff(found.first)
            for size in range(1, WINDOW + 1) if sizes is None else sizes:
                start, window, changing = found.windows(size)
                rows = np.searchsorted(found.first, start, "right") - 1
                if passing is not None:
                    bit = _filter_place(window)
                    hit = passing[bit >> 3] >> (bit & 7) & 1 == 1
                else:
                    hit = np.minimum(lengths[rows], WINDOW) == size
                start, window, changing, rows = start[hit], window[hit], changing[hit], rows[hit]
                names = [found.word[low:low + size][found.name[low:low + size]].view(np.int64) if template else None
                         for low, template in zip(start.tolist(), changing.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch[key].take(pa.array(rows)), pa.array(start - found.first[rows]), pa.array(np.full(len(rows), size)),
                     pa.array(window.view(np.int64)), pa.array(names, pa.list_(pa.int64()))], [key, "place", "length", "window", "names"])

    kind = dict(texts.dtypes)[key]
    return texts.select(key, "text").mapInArrow(cut, f"{key} {kind}, place bigint, length bigint, window bigint, names array<bigint>")


def _bitmap(windows_: DataFrame) -> np.ndarray:
    """The filter's bits, combined on the executors; its size is fixed."""
    bit = F.pmod(F.col("window"), F.lit(FILTER_BITS))
    words = windows_.groupBy(F.floor(bit / 8).alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, int(pmod(window, {FILTER_BITS}) % 8))")).alias("bits"))
    bitmap = np.zeros(FILTER_BITS // 8, np.uint8)
    for byte, bits in words.collect():
        bitmap[byte] = bits
    return bitmap


def find_leaks(docs: DataFrame, benchmark: DataFrame, min_words: int = 13) -> DataFrame:
    """Pairs of a document and a benchmark item that it contains.

    Per pair: ``doc_id``, ``item_id``, ``n_words`` (of the item, found in the
    document) and ``coverage`` (their share of the item).  A pair counts from
    ``min_words`` matching words on, or half of a shorter item.  Items of fewer
    than 8 words must occur whole, however short; ``n_words`` tells them apart.
    Null texts and rows without an id match nothing.  Repeated rows of either
    table change nothing; other columns are not read.
    """
    items = benchmark.where("item_id is not null").select("item_id", "text").distinct()
    asked = store(text_windows(items, "item_id"), "benchmark")
    sizes = asked.groupBy("item_id").agg(F.max(F.col("place") + F.col("length")).alias("size"))
    lengths = sorted(row.length for row in asked.select("length").distinct().collect())
    said = text_windows(docs.where("doc_id is not null"), "doc_id", lengths, _bitmap(asked)).drop("length")
    pairs = F.arrays_zip(F.col("asked_names").alias("asked"), F.col("names").alias("said"))
    met = said.join(asked.select("item_id", "window", "length", F.col("place").alias("item_place"), F.col("names").alias("asked_names")), "window")
    runs = (met.groupBy("doc_id", "item_id", "length", (F.col("place") - F.col("item_place")).alias("offset"))
            .agg(F.collect_set(F.when(F.col("names").isNull(), F.col("item_place"))).alias("equal"),
                 F.collect_set(F.when(F.col("names").isNotNull(), F.col("item_place"))).alias("changed"),
                 F.array_distinct(F.flatten(F.collect_set(pairs))).alias("values")))
    steady = F.expr("size(values) = size(array_distinct(values.asked)) and size(values) = size(array_distinct(values.said))")
    placed = runs.withColumn("places", F.when(steady, F.concat("equal", "changed")).otherwise(F.col("equal")))
    covered = F.array_distinct(F.flatten(F.collect_set(F.flatten(F.transform("places", lambda p: F.sequence(p, p + F.col("length") - 1))))))
    return (placed.groupBy("doc_id", "item_id").agg(F.size(covered).cast("bigint").alias("n_words")).join(sizes, "item_id")
            .where(F.col("n_words") >= F.least(F.lit(min_words), F.ceil(F.col("size") / 2)))
            .select("doc_id", "item_id", "n_words", (F.col("n_words") / F.col("size")).alias("coverage")))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, which would spoil evaluations."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
