"""Aligning the tokens that two tokenizers make of the same text.

Wherever tokens of both end at the same byte, a group ends; tokens of a group
stand for each other.  How many documents link a pair of ids then tells which
id of one vocabulary stands for an id of the other.

A text is read in byte ranges.  A range gives the tokens that end in it: an
open prefix up to the first common end, closed groups, and an open suffix
after the last one.  Joining neighbouring ranges closes the suffix of one with
the prefix of the next, in any grouping, so the ranges of a very long text are
read by many tasks and joined in a tree.

Other texts are read by their words.  No token reaches from one word into the
next, so groups lie in words, and a task aligns a word again only after it
had to forget it.  Tokens take several times the room of their text.  Counts and
descriptions are therefore made in the tasks that align the words, and only
``align`` hands on tokens.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from hashlib import sha256
from itertools import chain, count, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.array_files import Shards, find, local_path, take, write_arrays
from vitrina.llm.stored import store
from vitrina.llm.subwords import (LONGEST_WORD, byte_level_ids, byte_level_tokenizer, last_word_start, piece_ids, piece_tokenizer, piece_tokens,
                                  word_start)
from vitrina.llm.words import pieces
from vitrina.session import scratch_dir, shuffle_partitions

#: Characters of a range; texts up to this length are read in one go.
RANGE = 200_000
#: Ranges joined at once in the tree.
FAN_IN = 8
#: Tokens whose links are worked out at once.
TOKENS = 50_000
#: Bytes of texts whose words are aligned at once.
TEXT_BYTES = 1_000_000
#: Characters of aligned words that a task remembers.
WORD_CHARS = 2_000_000
#: Links held in a worker before it hands on its counts.
FLUSH_LINKS = 250_000
#: Ids of a vocabulary lie below this.
IDS = 1 << 21


class Fragment(NamedTuple):
    """Tokens of a byte range and the sizes of the groups that end in it.

    The first group is the open prefix: it may have begun before the range.
    Tokens beyond the last group are the open suffix.  ``whole`` is false if the
    tokens' bytes differ from the text.
    """

    a: np.ndarray
    b: np.ndarray
    a_sizes: np.ndarray
    b_sizes: np.ndarray
    whole: bool

    def joined(self, after: Fragment) -> Fragment:
        """This range and the next one; joining is associative."""
        def sizes(tokens: np.ndarray, own: np.ndarray, following: np.ndarray) -> np.ndarray:
            following = following.copy()
            following[:1] += len(tokens) - own.sum()
            return np.concatenate([own, following])
        return Fragment(np.concatenate([self.a, after.a]), np.concatenate([self.b, after.b]), sizes(self.a, self.a_sizes, after.a_sizes),
                        sizes(self.b, self.b_sizes, after.b_sizes), self.whole and after.whole)


class Spelled(NamedTuple):
    """Documents as sequences of aligned parts, which may occur many times.

    Parts are numbered.  ``parts`` has a row of tokens and group sizes for each new
    one, from number ``known`` on; those before it came with earlier documents.
    Document ``i`` consists of the parts ``order[first[i]:first[i + 1]]``.
    """

    doc_id: pa.Array
    parts: pa.RecordBatch
    known: int
    order: np.ndarray
    first: np.ndarray


_TOKENS = ["a", "b", "a_sizes", "b_sizes"]
_FIELDS = "a array<int>, b array<int>, a_sizes array<int>, b_sizes array<int>, whole boolean"


def _lists(parts: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(part) for part in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([*parts, []]).astype(np.int32)))


def _columns(fragments: list[Fragment]) -> list[pa.Array]:
    return [*(_lists([fragment[i] for fragment in fragments]) for i in range(4)), pa.array([fragment.whole for fragment in fragments], pa.bool_())]


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int]]:
    """Cut a text into ranges of ``size`` characters, wherever these end.

    Each comes with the words that its borders run through, and with the bytes
    of these before the range and the bytes of the range.  A border in a very
    long run without spaces moves to its end.
    """
    low, begin = 0, 0
    while low + size < len(text):
        high = low + size
        before, after = last_word_start(text, high), word_start(text, high)
        if before is None or after - high > LONGEST_WORD:
            high = before = after
        yield text[begin:after], len(text[begin:low].encode()), len(text[low:high].encode())
        low, begin = high, before
    if low < len(text):
        yield text[begin:], len(text[begin:low].encode()), len(text[low:].encode())


def _reader(folder: str | None):
    """Fragments of ``part`` columns, which start with a space."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = byte_level_tokenizer(folder), piece_tokenizer(folder)
        first_bytes, second_bytes = first.decode_tokens_bytes(range(first.n_vocab)), piece_tokens(second)
        first_sizes, second_sizes = (np.array([len(token) for token in tokens]) for tokens in (first_bytes, second_bytes))

        def fragment(part: str | None, skipped: int, size: int) -> Fragment:
            none = np.empty(0, np.int64)
            if not part or len(part) == 1:
                return Fragment(none, none, none, none, False)
            a, b, text = byte_level_ids(first, part), piece_ids(second, part), part.encode()
            # Byte-level ids always give the text back.
            if b"".join(map(second_bytes.__getitem__, b.tolist())) != text:
                return Fragment(none, none, none, none, False)
            a_ends, b_ends = first_sizes[a].cumsum(), second_sizes[b].cumsum()
            a_in, b_in = ((ends > skipped) & (ends <= skipped + size) for ends in (a_ends, b_ends))
            a, b, a_ends, b_ends = a[a_in], b[b_in], a_ends[a_in], b_ends[b_in]
            common = np.intersect1d(a_ends, b_ends, assume_unique=True)
            return Fragment(a, b, *(np.diff(np.searchsorted(ends, common, "right"), prepend=0) for ends in (a_ends, b_ends)), True)

        for batch in pieces(batches, "part", 500_000):
            fragments = [fragment(*row) for row in zip(*(batch[name].to_pylist() for name in ("part", "skipped", "size")))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["row"], batch["place"], *_columns(fragments)],
                                             ["doc_id", "row", "place", "a", "b", "a_sizes", "b_sizes", "whole"])
    return read


def _cutter(range_chars: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch["text"]):
                for place, found in enumerate(byte_ranges(" " + text.as_py(), range_chars)):
                    yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(i, 1), batch["row"].slice(i, 1), *(pa.array([value]) for value in (place, *found))],
                                                     ["doc_id", "row", "place", "part", "skipped", "size"])
    return cut


def _join_group(rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("place")
    joined, *others = (Fragment(*(row[name].values.to_numpy() for name in Fragment._fields[:4]), row["whole"].as_py())
                       for i in range(len(rows)) for row in [{name: rows[name][i] for name in Fragment._fields}])
    for fragment in others:
        joined = joined.joined(fragment)
    head = rows.slice(0, 1)
    return pa.table([head["doc_id"], head["row"], pa.array([head["place"][0].as_py() // FAN_IN]), *_columns([joined])], rows.schema.names)


def _long_texts(rows: DataFrame, tokenizers: str | None, range_chars: int) -> DataFrame:
    """Tokens of texts that are read in ranges."""
    kind = dict(rows.dtypes)["doc_id"]
    fields = f"doc_id {kind}, row bigint, place bigint, {_FIELDS}"
    ranges = (rows.withColumn("row", F.monotonically_increasing_id())
              .mapInArrow(_cutter(range_chars), f"doc_id {kind}, row bigint, place bigint, part string, skipped bigint, size bigint"))
    long = store(ranges.repartition(shuffle_partitions(rows.sparkSession), "row", "place").mapInArrow(_reader(tokenizers), fields), "fragments")
    last = long.agg(F.max("place")).first()[0] or 0
    while last:
        long = store(long.groupBy("row", F.floor(F.col("place") / FAN_IN).alias("branch")).applyInArrow(_join_group, fields), "fragments")
        last //= FAN_IN
    none = F.array().cast("array<int>")
    return long.select("doc_id", *(F.when(F.col("whole"), F.col(name)).otherwise(none).alias(name) for name in _TOKENS))


# Bytes that may end or start a white-space character; some also belong to others.
_SPACE_END, _SPACE_START = np.zeros((2, 256), bool)
for _char in filter(str.isspace, map(chr, range(0x3001))):
    _SPACE_END[_char.encode()[-1]] = _SPACE_START[_char.encode()[0]] = True


def words_of(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words of texts that start with a space, and each text's number of them.

    A word starts with the one space before it and reaches to the next; where
    that may be one of several white-space characters, words stay together.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, buffer = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    low, size = int(bounds[0]), int(bounds[-1] - bounds[0])
    if not size:
        return pa.array([], pa.large_string()), np.zeros(len(texts), np.int64)
    data, bounds = np.frombuffer(buffer, np.uint8, size, low), bounds - low
    starts = data == 0x20
    starts[1:] &= ~_SPACE_END[data[:-1]]
    starts[:-1] &= ~_SPACE_START[data[1:]]
    starts[-1] = False
    starts[bounds[:-1][np.diff(bounds) > 0]] = True
    places = np.flatnonzero(starts)
    words = pa.LargeStringArray.from_buffers(len(places), pa.py_buffer(np.append(places, size)), pa.py_buffer(data))
    return words, np.diff(np.searchsorted(places, bounds))


def _word_aligner(folder: str | None) -> Callable[[list[str]], tuple[pa.RecordBatch, np.ndarray]]:
    """A function that aligns words, each with the space before it.

    It gives a row of tokens per word, and which words both tokenizers give back.
    """
    first, second = byte_level_tokenizer(folder), piece_tokenizer(folder)
    first_sizes = np.array([len(token) for token in first.decode_tokens_bytes(range(first.n_vocab))])
    second_bytes = piece_tokens(second)
    second_sizes = np.array([len(token) for token in second_bytes])

    def side_by_side(words: list[str]) -> list[tuple[np.ndarray, ...]]:
        """Tokens and group sizes of the words and how many of each a word has."""
        text = "".join(words)
        b, data = piece_ids(second, text), text.encode()
        # Byte-level ids always give the text back.
        if b"".join(map(second_bytes.__getitem__, b.tolist())) != data:
            if len(words) == 1:
                return [(np.empty(0, np.int64),) * 4 + (np.zeros(1, np.int64),) * 3]
            half = len(words) // 2
            return side_by_side(words[:half]) + side_by_side(words[half:])
        a = byte_level_ids(first, text)
        a_ends, b_ends = first_sizes[a].cumsum(), second_sizes[b].cumsum()
        common = np.intersect1d(a_ends, b_ends, assume_unique=True)
        word_ends = np.cumsum([len(word.encode()) for word in words])
        sizes = (np.diff(np.searchsorted(ends, common, "right"), prepend=0) for ends in (a_ends, b_ends))
        return [(a, b, *sizes, *(np.diff(np.searchsorted(ends, word_ends, "right"), prepend=0) for ends in (a_ends, b_ends, common)))]

    def align_words(words: list[str]) -> tuple[pa.RecordBatch, np.ndarray]:
        # White space at a word's end would join the space before the next word.
        # Piece tokens write spaces as U+2581, so they never give that one back.
        alone = np.array([word[-1:].isspace() or "\u2581" in word for word in words], bool)
        places = np.concatenate([np.flatnonzero(~alone), np.flatnonzero(alone)])
        together = [word for word, apart in zip(words, alone) if not apart]
        found = side_by_side(together) if together else []
        for place in np.flatnonzero(alone):
            found += side_by_side([words[place]])
        a, b, a_sizes, b_sizes, a_counts, b_counts, groups = map(np.concatenate, zip(*found)) if found else [np.empty(0, np.int64)] * 7
        back = np.argsort(places)
        lists = [pa.ListArray.from_arrays(pa.array(np.r_[0, counts.cumsum()].astype(np.int32)), pa.array(values.astype(np.int32)))
                 for values, counts in ((a, a_counts), (b, b_counts), (a_sizes, groups), (b_sizes, groups))]
        return pa.RecordBatch.from_arrays([column.take(pa.array(back)) for column in lists], _TOKENS), groups[back] > 0
    return align_words


def _spelled_texts(batches: Iterator[pa.RecordBatch], folder: str | None) -> Iterator[Spelled]:
    """Documents by the words of their texts."""
    align_words = _word_aligner(folder)
    numbers, whole, chars = defaultdict(count().__next__), np.empty(0, bool), 0
    for batch in pieces(batches, "part", TEXT_BYTES):
        if chars > WORD_CHARS:
            numbers, whole, chars = defaultdict(count().__next__), whole[:0], 0
        known = len(numbers)
        words, counts = words_of(batch["part"])
        words = words.dictionary_encode()
        order = np.array([numbers[word] for word in words.dictionary.to_numpy(zero_copy_only=False)], np.int64)[words.indices.to_numpy()]
        new = list(islice(numbers, known, None))
        chars += sum(map(len, new))
        parts, given_back = align_words(new)
        whole = np.concatenate([whole, given_back])
        if not whole.all():
            doc = np.repeat(np.arange(len(counts)), counts)
            broken = np.bincount(doc[~whole[order]], minlength=len(counts)) > 0
            order, counts = order[~broken[doc]], np.where(broken, 0, counts)
        yield Spelled(batch["doc_id"], parts, known, order, np.r_[0, counts.cumsum()])


def _spelled_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[Spelled]:
    """Documents that are rows of tokens: each is one part."""
    for batch in pieces(batches, "a", TOKENS):
        yield Spelled(batch["doc_id"], batch.select(_TOKENS), 0, np.arange(batch.num_rows), np.arange(batch.num_rows + 1))


def _token_rows(documents: Iterator[Spelled]) -> Iterator[pa.RecordBatch]:
    held = None
    for doc_id, parts, known, order, first in documents:
        held = [pa.concat_arrays([column.slice(0, known), parts[name]]) for name, column in zip(_TOKENS, held or parts.columns)]
        columns = [column.take(pa.array(order)) for column in held]
        yield pa.RecordBatch.from_arrays([doc_id, *(pa.ListArray.from_arrays(column.offsets.take(pa.array(first)), column.values) for column in columns)],
                                         ["doc_id", *_TOKENS])


class Alignment:
    """Documents with their tokens by two tokenizers, aligned where they are used.

    Arguments are those of ``align``.
    """

    def __init__(self, docs: DataFrame, tokenizers: str | None = None, range_chars: int = RANGE):
        rows = docs.select("doc_id", "text")
        self.tokenizers = tokenizers
        self.short = (rows.where(F.coalesce(F.length("text") < range_chars, F.lit(True)))
                      .select("doc_id", F.concat(F.lit(" "), F.nullif("text", F.lit(""))).alias("part")))
        self.long = _long_texts(rows.where(F.length("text") >= range_chars), tokenizers, range_chars)

    def map(self, function: Callable[[Iterator[Spelled]], Iterator[pa.RecordBatch]], fields: str) -> DataFrame:
        """What ``function`` makes of the documents of each task."""
        tokenizers = self.tokenizers
        return (self.short.mapInArrow(lambda batches: function(_spelled_texts(batches, tokenizers)), fields)
                .union(_map_rows(self.long, function, fields)))


def _map_rows(aligned: DataFrame, function: Callable[[Iterator[Spelled]], Iterator[pa.RecordBatch]], fields: str) -> DataFrame:
    return aligned.mapInArrow(lambda batches: function(_spelled_rows(batches)), fields)


def align(docs: DataFrame, tokenizers: str | None = None, range_chars: int = RANGE) -> DataFrame:
    """Tokens of every text by two tokenizers, in groups.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Per row:
    ``doc_id``, the ids ``a`` of the byte-level and ``b`` of the piece tokenizer, and how
    many of each the groups hold, ``a_sizes`` and ``b_sizes``.  Both read the text with a
    space before it.  Special tokens' strings are plain text.  Null and empty
    texts, and those that a tokenizer does not give back byte for byte, have no
    tokens.  Rows that repeat a doc_id each get a row.  Texts of ``range_chars``
    characters or more are read in ranges of that length.
    """
    fields = ", ".join(f"{name} array<int>" for name in _TOKENS)
    return Alignment(docs, tokenizers, range_chars).map(_token_rows, f"doc_id {dict(docs.dtypes)['doc_id']}, {fields}")


def _flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The values of a list column, end to end, and each row's number of them."""
    return column.flatten().to_numpy().astype(np.int64), np.diff(column.offsets.to_numpy())


def _distinct(tokens: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per group its different tokens, how often each occurs, and their number."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * IDS + tokens, return_counts=True)
    return keys % IDS, times, np.bincount(keys // IDS, minlength=len(sizes))


def links(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The pairs of ids that each row links, as row, pair and times, in order."""
    (a, _), (b, _) = _flat(batch["a"]), _flat(batch["b"])
    (a_sizes, groups), (b_sizes, _) = _flat(batch["a_sizes"]), _flat(batch["b_sizes"])
    rows = np.repeat(np.arange(batch.num_rows), groups)
    a, a_times, a_sizes = _distinct(a, a_sizes)
    b, b_times, b_sizes = _distinct(b, b_sizes)
    # Every a of a group meets each b: count through the b's of a's group.
    width = np.repeat(b_sizes, a_sizes)
    left = np.repeat(np.arange(len(a)), width)
    right = np.arange(len(left)) - np.repeat(width.cumsum() - width, width) + np.repeat(np.repeat(b_sizes.cumsum() - b_sizes, a_sizes), width)
    row = np.repeat(np.repeat(rows, a_sizes), width)
    pair, times = a[left] * IDS + b[right], a_times[left] * b_times[right]
    order = np.lexsort((pair, row))
    row, pair, times = row[order], pair[order], times[order]
    first = np.flatnonzero(np.r_[True, (np.diff(row) != 0) | (np.diff(pair) != 0)][:len(row)])
    return row[first], pair[first], np.add.reduceat(times, first) if len(first) else times


def _slices(first: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of the slices ``first[i]`` to ``first[i + 1]`` for each wanted i, end to
    end, and the length of each."""
    sizes = np.diff(first)[wanted]
    return np.arange(sizes.sum()) + np.repeat(first[wanted] - (sizes.cumsum() - sizes), sizes), sizes


def _linked(documents: Iterator[Spelled]) -> Iterator[pa.RecordBatch]:
    """Pairs of ids and the number of documents that link them."""
    def summed() -> pa.RecordBatch:
        pairs, counts = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_pydict({"a": pairs // IDS, "pair": pairs, "documents": counts})

    held, size = [], 0
    linked, starts = np.empty(0, np.int64), np.zeros(1, np.int64)
    for _, parts, known, order, first in documents:
        row, pair, _ = links(parts)
        linked = np.concatenate([linked[:starts[known]], pair])
        starts = np.concatenate([starts[:known + 1], starts[known] + np.searchsorted(row, np.arange(1, len(parts) + 1))])
        # A document counts once for a pair, however many of its parts link it.
        sizes = np.diff(starts)[order]
        places = np.arange(sizes.sum()) + np.repeat(starts[order] - (sizes.cumsum() - sizes), sizes)
        doc = np.repeat(np.repeat(np.arange(len(first) - 1), np.diff(first)), sizes)
        keys = np.sort(doc * IDS ** 2 + linked[places])
        held.append(keys[np.diff(keys, prepend=-1) > 0] % IDS ** 2)
        size += len(held[-1])
        if size > FLUSH_LINKS:
            yield summed()
            held, size = [], 0
    if held:
        yield summed()


def link_counts(linked: DataFrame, folder: str) -> tuple[Shards, int]:
    """How many documents link each pair of ids, in sorted arrays under
    ``folder``, and whether that is the most of any pair with its first id.

    ``linked`` has such numbers of parts of the documents.
    """
    shards = shuffle_partitions(linked.sparkSession)
    most = F.max("documents").over(Window.partitionBy("shard", "a"))
    rows = (linked.groupBy("a", "pair").agg(F.sum("documents").alias("documents"))
            .withColumn("shard", (F.col("a") % shards).cast("int")).repartition(shards, "shard")
            .withColumn("best", F.col("documents") == most).sortWithinPartitions("shard", "pair"))
    return write_arrays(rows, {"pair": "i8", "documents": "i8", "best": "i1"}, local_path(folder))[0], shards


def group_texts(parts: pa.RecordBatch) -> list[str]:
    """Each part's groups as text: ids by commas, both sides by a bar, groups by
    semicolons."""
    (a, _), (b, _), (a_sizes, groups), (b_sizes, _) = (_flat(parts[name]) for name in _TOKENS)
    group, a_ends, b_ends = np.arange(len(a_sizes)), a_sizes.cumsum(), b_sizes.cumsum()
    order = np.argsort(np.concatenate([2 * np.repeat(group, a_sizes), 2 * np.repeat(group, b_sizes) + 1]), kind="stable")
    marks = np.full(len(order), ",")
    marks[a_ends - 1], marks[len(a) + b_ends - 1] = "|", ";"
    marks[len(a) + b_ends[groups.cumsum()[groups > 0] - 1] - 1] = "\n"
    ids = map(str, np.concatenate([a, b])[order].tolist())
    texts = iter("".join(chain.from_iterable(zip(ids, marks[order].tolist()))).split("\n"))
    return [next(texts) if count else "" for count in groups]


def describe_alignment(aligned: Alignment | DataFrame, folder: str) -> DataFrame:
    """How each document's links compare with those of all documents.

    Takes an ``Alignment`` or rows of ``align`` and keeps the corpus's counts under
    ``folder``.  Per row: ``doc_id``, ``n_a`` and ``n_b`` tokens, ``n_groups``, ``n_links`` (pairs
    of tokens that share a group), ``n_best`` (links that no other link of the same
    first id exceeds in documents), ``count_sum`` (documents, summed over links) and
    ``groups_sha256``, a digest of all groups, empty without tokens.
    """
    def mapped(function: Callable[[Iterator[Spelled]], Iterator[pa.RecordBatch]], fields: str) -> DataFrame:
        return aligned.map(function, fields) if isinstance(aligned, Alignment) else _map_rows(aligned, function, fields)

    stems, shards = link_counts(mapped(_linked, "a bigint, pair bigint, documents bigint"), folder)

    def describe(documents: Iterator[Spelled]) -> Iterator[pa.RecordBatch]:
        figures, texts = np.empty((6, 0), np.int64), []
        for doc_id, parts, known, order, first in documents:
            row, pair, times = links(parts)
            wanted, at = np.unique(pair, return_inverse=True)
            shard = wanted // IDS % shards
            place = find(stems, shard, wanted, "pair")
            counts, best = (take(stems, shard, place, name, kind)[at] for name, kind in (("documents", "i8"), ("best", "i1")))
            new = np.zeros((6, len(parts)), np.int64)
            new[:3] = [_flat(parts[name])[1] for name in _TOKENS[:3]]
            for total, value in zip(new[3:], (times, times * best, times * counts)):
                np.add.at(total, row, value)
            figures = np.concatenate([figures[:, :known], new], axis=1)
            texts[known:] = group_texts(parts)
            totals = [np.r_[0, figure[order].cumsum()] for figure in figures]
            spelled = list(map(texts.__getitem__, order.tolist()))
            whole = (";".join(spelled[low:high]) for low, high in zip(first.tolist(), first[1:].tolist()))
            yield pa.RecordBatch.from_arrays(
                [doc_id, *(pa.array(total[first[1:]] - total[first[:-1]]) for total in totals),
                 pa.array([sha256(text.encode()).hexdigest() if text else "" for text in whole], pa.string())],
                ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"])

    kind = dict((aligned.short if isinstance(aligned, Alignment) else aligned).dtypes)["doc_id"]
    return mapped(describe, f"doc_id {kind}, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, "
                            "count_sum bigint, groups_sha256 string")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match, per document."""
    return describe_alignment(Alignment(spark.read.parquet(f"{folder}/documents.parquet")), scratch_dir(spark, "token-links"))
