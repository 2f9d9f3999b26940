"""Log-probabilities of texts under an interpolated modified Kneser-Ney model.

Every word is sent, with the two words before it, to the group of the word just
before it.  Such a group sees all that the model needs to know of its triples, so
it counts them and later works out their probabilities by itself, however large
the corpus is.  Only what concerns single words lies in arrays that all workers
map into memory.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrina.llm.array_files import Shards, find, local_path, take, write_arrays
from vitrina.llm.samples import in_fold
from vitrina.llm.stored import store
from vitrina.llm.words import Words, mix, pieces
from vitrina.session import scratch_dir, shuffle_partitions

#: The token that ends a text; as context it also stands for the start.
END = 1
#: Tokens counted in a worker before it hands its counts on.
FLUSH_TOKENS = 1_000_000
#: Tokens whose triples a worker holds before it hands them on.
CHUNK_TOKENS = 400_000
#: Tokens of a group, on average; words found more often are divided among groups.
GROUP_TOKENS = 2_000_000
#: Texts whose sums a worker holds.
FLUSH_TEXTS = 1_000_000
LOW = 2**32 - 1


class Vocabulary(NamedTuple):
    """Known words: sorted hashes in ``shards`` files, with counts and ranks.

    A word's id is its rank by frequency in its shard, from 1 on, times ``shards``
    plus its shard; 0 stands for unknown words.  Frequent words thus have small
    ids, which compress well.  ``frequent`` lists words with more than
    GROUP_TOKENS occurrences.
    """

    stems: Shards
    shards: int
    tokens: int
    size: int
    frequent: np.ndarray

    def look_up(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids and counts of word hashes."""
        shard = words % self.shards
        place = find(self.stems, shard, words, "word")
        rank = take(self.stems, shard, place, "rank", "i4").astype(np.int64)
        return np.where(place < 0, 0, rank * self.shards + shard), take(self.stems, shard, place, "count", "i8")

    def read(self, stems: Shards, ids: np.ndarray, name: str, kind: str) -> np.ndarray:
        """Values at ids; 0 for unknown words."""
        return take(stems, ids % self.shards, ids // self.shards - 1, name, kind)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of several texts, each closed by END, and each text's start."""
    words = Words(texts)
    hashes = (words.hashes() >> np.uint64(1)).view(np.int64)
    starts = words.first + np.arange(len(words.first))
    tokens = np.full(starts[-1], END, np.int64)
    own = np.ones(len(tokens), bool)
    own[starts[1:] - 1] = False
    tokens[own] = hashes
    return tokens, starts


def _contexts(ids: np.ndarray, starts: np.ndarray, end: int) -> np.ndarray:
    before = np.concatenate([[end], ids[:-1]])
    before[starts[:-1]] = end
    return before


def _summed(kept: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, place = np.unique(np.concatenate([keys for keys, _ in kept]), return_inverse=True)
    return keys, np.bincount(place, np.concatenate([counts for _, counts in kept])).astype(np.int64)


def _counted(texts: DataFrame, keys_of, columns_of, schema: str) -> DataFrame:
    """Count keys per FLUSH_TOKENS tokens in the workers, before any shuffle."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept, size = [], 0
        for batch in pieces(batches, "text"):
            keys = keys_of(batch["text"])
            kept.append(np.unique(keys, return_counts=True))
            size += len(keys)
            if size > FLUSH_TOKENS:
                yield columns_of(*_summed(kept))
                kept, size = [], 0
        if kept:
            yield columns_of(*_summed(kept))
    return texts.mapInArrow(count, schema)


def learn_vocabulary(texts: DataFrame, folder: str) -> Vocabulary:
    shards = shuffle_partitions(texts.sparkSession)
    counts = _counted(texts, lambda column: _tokens(column)[0],
                      lambda words, counts: pa.RecordBatch.from_pydict({"word": words, "count": counts}), "word bigint, count bigint")
    rank = F.row_number().over(Window.partitionBy("shard").orderBy(F.desc("count"), "word"))
    rows = (counts.withColumn("shard", (F.col("word") % shards).cast("int")).repartition(shards, "shard")
            .groupBy("shard", "word").agg(F.sum("count").alias("count")).withColumn("rank", rank).sortWithinPartitions("shard", "word"))

    def totals(part: dict[str, np.ndarray]) -> pa.RecordBatch:
        often = part["count"] > GROUP_TOKENS
        ids = part["rank"][often] * shards + part["word"][often] % shards
        zero = [0] * len(ids)
        return pa.RecordBatch.from_pydict({"tokens": [int(part["count"].sum()), *zero], "size": [len(part["word"]), *zero], "frequent": [0, *ids.tolist()]})
    stems, sums = write_arrays(rows, {"word": "i8", "count": "i8", "rank": "i4"}, f"{folder}/words", totals, "tokens bigint, size bigint, frequent bigint")
    tokens, size = sums.agg(F.sum("tokens"), F.sum("size")).first()
    frequent = [row.frequent for row in sums.where("frequent > 0").select("frequent").collect()]
    return Vocabulary(stems, shards, tokens or 0, size or 0, np.array(frequent, np.int64))


def discounts(counts: list[int]) -> tuple[float, ...]:
    """What to take off counts of 0, 1, 2 and more, given how many n-grams were
    seen once, twice, three and four times.  Where these are too few for the
    estimate, the usual 0.5, 1 and 1.5 stand in."""
    one, two, three, four = counts
    if not min(counts):
        return 0.0, 0.5, 1.0, 1.5
    y = one / (one + 2 * two)
    found = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return 0.0, *(min(max(value, 0.05), usual) for value, usual in zip(found, (0.95, 1.95, 2.95)))


def _pair_statistics(part: dict[str, np.ndarray]) -> pa.RecordBatch:
    """Per word id: as context its pairs found after one, two and more words and
    their total; as second word its number of contexts.  Id -1 carries how many
    pairs were found after one to four words."""
    real = part["count"] > 0
    pair, count = part["pair"][real], part["count"][real]
    context, word = pair >> 32, pair & (2**32 - 1)
    ids, place = np.unique(context, return_inverse=True)
    tally = [np.bincount(place, test).astype(np.int64) for test in (count == 1, count == 2, count > 2, count)]
    seconds, contexts = np.unique(word, return_counts=True)
    zero = np.zeros(len(seconds), np.int64)
    seen = [int((count == times).sum()) for times in (1, 2, 3, 4)]
    columns = [np.concatenate([ids, seconds, [-1]]), *(np.concatenate([column, zero, [times]]) for column, times in zip(tally, seen)),
               np.concatenate([np.zeros(len(ids), np.int64), contexts, [0]])]
    return pa.RecordBatch.from_arrays([pa.array(column) for column in columns], ["id", "once", "twice", "more", "total", "contexts"])


def _packed(columns: list[np.ndarray]) -> bytes:
    """Whole numbers, compressed with their high bytes apart from the low ones."""
    values = np.stack(columns).astype("<i4")
    return pa.compress(values.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(row: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Of a row that ``_sender`` made: contexts, words, texts and what is trained on."""
    raw = np.frombuffer(pa.decompress(row["data"], row["entries"] * 16, "zstd"), np.uint8)
    before, earlier, word, text = np.ascontiguousarray(raw.reshape(4, -1).T).view("<i4").reshape(4, -1).astype(np.int64)
    return before.cumsum() << 32 | earlier.cumsum(), word, text >> 1, text & 1


def _sender(words: Vocabulary, groups: int):
    """Triples of words by group, and what is known of each text without them.

    A ``chunk`` is a run of texts that one worker reads.  Its triples lie in ``data``, a
    row per group; one of these rows also has its ``texts``.
    """
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        end = int(words.look_up(np.array([END]))[0][0])
        chunk = TaskContext.get().partitionId() << 32

        def sent() -> pa.RecordBatch:
            before, last, text = (np.concatenate(column) for column in zip(*triples))
            triples.clear()
            # ``before`` is the word just before, ``last`` the one before that and the word itself.
            spread = mix(before.astype(np.uint64)) + np.where(np.isin(before, words.frequent), mix((last >> 32).astype(np.uint64)), np.uint64(0))
            group = (spread % np.uint64(groups)).astype(np.int64)
            order = np.lexsort((last, group << 32 | before))
            before, last, text, group = before[order], last[order], text[order], group[order]
            cuts = [0, *(np.flatnonzero(np.diff(group)) + 1), len(group)]
            data = [_packed([np.diff(before[low:high], prepend=0), np.diff(last[low:high] >> 32, prepend=0), last[low:high] & LOW, text[low:high]])
                    for low, high in zip(cuts, cuts[1:])]
            texts = pa.StructArray.from_arrays([pa.concat_arrays(column) for column in zip(*facts)], ["doc_id", "held_out", "n_tokens", "n_known", "base_score"])
            holder = (chunk + (chunk >> 32)) % len(data)
            offsets = np.where(np.arange(len(data) + 1) > holder, len(texts), 0).astype(np.int32)
            return pa.RecordBatch.from_arrays(
                [pa.array(group[cuts[:-1]]), pa.array([chunk] * len(data)), pa.ListArray.from_arrays(pa.array(offsets), texts), pa.array([len(texts)] * len(data)),
                 pa.array(np.diff(cuts)), pa.array(data, pa.binary())], ["part", "chunk", "texts", "size", "entries", "data"])

        triples, facts, held, size = [], [], 0, 0
        for batch in pieces(batches, "text"):
            tokens, starts = _tokens(batch["text"])
            distinct, place = np.unique(tokens, return_inverse=True)
            ids, counts = (values[place] for values in words.look_up(distinct))
            base = np.log10((counts + 0.1) / (words.tokens + 0.1 * (words.size + 1)))
            before = _contexts(ids, starts, end)
            trained = ~batch["held_out"].to_numpy(zero_copy_only=False).astype(bool)
            text = np.repeat((held + np.arange(batch.num_rows)) * 2 + trained, np.diff(starts))
            triples.append((before, _contexts(before, starts, end) << 32 | ids, text))
            facts.append([batch["doc_id"], batch["held_out"], pa.array(np.diff(starts)), pa.array(np.add.reduceat((counts > 0).astype(np.int64), starts[:-1])),
                          pa.array(np.add.reduceat(base, starts[:-1]))])
            held, size = held + batch.num_rows, size + len(ids)
            if size > CHUNK_TOKENS:
                yield sent()
                triples, facts, held, size, chunk = [], [], 0, 0, chunk + 1
        if triples:
            yield sent()
    return send


class Triples:
    """The different triples of a group: the places of their ``contexts``, their
    words and their counts in training texts.  ``places`` has the triples of each row."""

    def __init__(self, rows: list[dict]):
        found = []
        for row in rows:
            context, word, _, trained = _unpacked(row)
            first = np.flatnonzero(_changes(context, word))
            found.append((context[first], word[first], np.add.reduceat(trained, first)))
        contexts, words, counts = (np.concatenate(column) for column in zip(*found))
        self.contexts, at = np.unique(contexts, return_inverse=True)
        keys, place = np.unique(at << 32 | words, return_inverse=True)
        self.at, self.words = keys >> 32, keys & LOW
        self.counts = np.bincount(place, counts, len(keys)).astype(np.int64)
        self.pairs = self.contexts[self.at] >> 32 << 32 | self.words
        self.places = np.split(place, np.cumsum([len(row[0]) for row in found])[:-1])


def _changes(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    return np.r_[True, (np.diff(context) != 0) | (np.diff(word) != 0)]


class Model(NamedTuple):
    """``groups``: files of triples.  ``pairs``: for pairs that begin with a frequent
    word the number of words before them as ``count``.  ``weights``: per word id its
    ``low`` probability without context, and as context the ``total`` of its pairs'
    counts and the ``mass`` taken off them by ``discounts``.  From triples,
    ``triple_discounts`` are taken."""

    words: Vocabulary
    groups: dict[int, str]
    pairs: Shards
    weights: Shards
    triple_discounts: tuple[float, ...]
    discounts: tuple[float, ...]
    unseen: float


_STATISTICS = ["id", "once", "twice", "more", "total", "contexts"]


def _counter(words: Vocabulary, folder: str):
    """Keeps a group's rows in a file and gives its share of the statistics.

    These are those of ``_pair_statistics``, with triples found one to four times
    under id -2.  Pairs that begin with a frequent word are in several groups, so
    they come as they are: a ``pair`` and the words before it as ``contexts``.
    """
    def count(rows: pa.Table) -> pa.Table:
        stem = f"{folder}/{uuid.uuid4().hex}.arrow"
        with pa.OSFile(stem, "wb") as file, pa.ipc.new_stream(file, rows.schema) as out:
            out.write_table(rows)
        triples = Triples(rows.select(["entries", "data"]).to_pylist())
        pairs, before = np.unique(triples.pairs[triples.counts > 0], return_counts=True)
        shared = np.isin(pairs >> 32, words.frequent)
        own = _pair_statistics({"pair": pairs[~shared], "count": before[~shared]})
        seen = [int((triples.counts == times).sum()) for times in (1, 2, 3, 4)]
        parts = [{"part": rows["part"][:1], "stem": pa.array([stem])}, dict(zip(_STATISTICS, own.columns)),
                 {name: pa.array([value]) for name, value in zip(_STATISTICS, [-2, *seen, 0])}, {"pair": pa.array(pairs[shared]), "contexts": pa.array(before[shared])}]
        kinds = {"part": pa.int64(), "stem": pa.string(), "pair": pa.int64()} | dict.fromkeys(_STATISTICS, pa.int64())
        return pa.concat_tables([pa.table({name: part.get(name, pa.nulls(len(next(iter(part.values()))), kind)) for name, kind in kinds.items()}) for part in parts])
    return count


def learn_model(docs: DataFrame, folder: str) -> Model:
    """Count ``text`` of ``docs`` that are not ``held_out``; keep the model and the
    triples of all ``docs`` under ``folder``."""
    words = learn_vocabulary(docs.where("not held_out").select("text"), folder)
    kind = dict(docs.dtypes)["doc_id"]
    sent = docs.select("doc_id", "held_out", "text").mapInArrow(
        _sender(words, words.tokens // GROUP_TOKENS + 1), f"part bigint, chunk bigint, texts {_texts(kind)}, size bigint, entries bigint, data binary")
    found = store(sent.groupBy("part").applyInArrow(
        _counter(words, folder), "part bigint, stem string, pair bigint, " + ", ".join(f"{name} bigint" for name in _STATISTICS)), "triple-counts")
    groups = {row.part: row.stem for row in found.where("stem is not null").select("part", "stem").collect()}

    first, second = F.shiftright("pair", 32), F.col("pair").bitwiseAND(F.lit(LOW))
    shared = (found.where("pair is not null").groupBy("pair").agg(F.sum("contexts").alias("count"))
              .withColumn("shard", ((first + second) % words.shards).cast("int")).repartition(words.shards, "shard").sortWithinPartitions("shard", "pair"))
    pairs, parts = write_arrays(shared, {"pair": "i8", "count": "i4"}, f"{folder}/pairs", _pair_statistics, ", ".join(f"{name} bigint" for name in _STATISTICS))
    parts = found.where("id is not null").select(*_STATISTICS).union(parts)
    fields = _STATISTICS[1:]
    seen = {row.id: list(row)[1:5] for row in parts.where("id < 0").groupBy("id").agg(*(F.sum(name).alias(name) for name in fields)).collect()}
    highest, high = (discounts(seen.get(i, [0] * 4)) for i in (-2, -1))
    known = store(parts.where("id > 0").withColumn("shard", (F.col("id") % words.shards).cast("int")).repartition(words.shards, "shard").groupBy(
        "shard", "id").agg(*(F.sum(name).alias(name) for name in fields)), "word-contexts")
    spread = known.agg(F.sum("contexts"), *(F.coalesce(F.count_if(F.col("contexts") == times), F.lit(0)) for times in (1, 2, 3, 4)),
                       F.count_if(F.col("contexts") > 2)).first()
    low = discounts(list(spread[1:5]))
    kinds = spread[0] or 1
    unseen = (low[1] * spread[1] + low[2] * spread[2] + low[3] * spread[5]) / kinds / (words.size + 1) if words.size else 1.0
    taken = F.when(F.col("contexts") == 1, low[1]).when(F.col("contexts") == 2, low[2]).otherwise(low[3])
    weights = known.select("shard", "id", ((F.col("contexts") - taken) / kinds + unseen).alias("low"), "total",
                           (high[1] * F.col("once") + high[2] * F.col("twice") + high[3] * F.col("more")).alias("mass"))
    weight_stems, _ = write_arrays(weights.repartition(words.shards, "shard").sortWithinPartitions("shard", "id"), {"low": "f4", "total": "i8", "mass": "f4"}, f"{folder}/weights")
    return Model(words, groups, pairs, weight_stems, highest, high, unseen)


def _texts(kind: str) -> str:
    return f"array<struct<doc_id: {kind}, held_out: boolean, n_tokens: bigint, n_known: bigint, base_score: double>>"


def _probabilities(model: Model, triples: Triples) -> np.ndarray:
    """P(word | two words before), interpolated with those of less context."""
    words = model.words

    def interpolated(seen: np.ndarray, taken: tuple[float, ...], total: np.ndarray, mass: np.ndarray, low: np.ndarray) -> np.ndarray:
        kept = seen - np.array(taken)[np.minimum(seen, 3)]
        return np.where(total > 0, (kept + mass * low) / np.maximum(total, 1), low)

    pairs, at = np.unique(triples.pairs, return_inverse=True)
    before, word = pairs >> 32, pairs & LOW
    seen = np.bincount(at, triples.counts > 0, len(pairs)).astype(np.int64)
    shared = np.isin(before, words.frequent)
    shard = (before[shared] + word[shared]) % words.shards
    seen[shared] = take(model.pairs, shard, find(model.pairs, shard, pairs[shared], "pair"), "count", "i4")
    low = np.where(word == 0, model.unseen, words.read(model.weights, word, "low", "f4"))
    middle = interpolated(seen, model.discounts, words.read(model.weights, before, "total", "i8"), words.read(model.weights, before, "mass", "f4"), low)
    total, mass = (np.bincount(triples.at, values, len(triples.contexts))[triples.at]
                   for values in (triples.counts, np.array(model.triple_discounts)[np.minimum(triples.counts, 3)]))
    # Like all masses, these have single precision.
    return interpolated(triples.counts, model.triple_discounts, total, mass.astype("f4"), middle[at])


def _joined(tokens: int):
    """Texts of a chunk with the sums of their scores over all groups."""
    def join(rows: pa.Table) -> pa.Table:
        texts = pa.concat_arrays([part.flatten() for part in rows["texts"].chunks])
        sums = np.concatenate([part.flatten().to_numpy() for part in rows["sums"].chunks])
        facts = dict(zip([field.name for field in texts.type], texts.flatten()))
        return pa.table({name: facts[name] for name in ("doc_id", "held_out", "n_tokens", "n_known")} | {
            "train_tokens": np.full(len(texts), tokens), "base_score": facts["base_score"], "score": sums.reshape(-1, len(texts)).sum(0)})
    return join


def score_texts(spark: SparkSession, model: Model, kind: str) -> DataFrame:
    """Scores of the texts that ``model`` keeps; see ``score_documents``."""
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def summed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(list(sums)), pa.nulls(len(sums), texts), pa.array(list(sums.values()))],
                                              ["chunk", "texts", "sums"])

        sums, held = {}, 0
        for part in (part for batch in batches for part in batch["id"].to_pylist() if part in model.groups):
            with pa.memory_map(model.groups[part]) as file:
                table = pa.ipc.open_stream(file).read_all()
            texts = table["texts"].type
            rows = table.select(["chunk", "size", "entries", "data"]).to_pylist()
            triples = Triples(rows)
            found = np.log10(_probabilities(model, triples))
            for row, place in zip(rows, triples.places):
                context, word, text, _ = _unpacked(row)
                values = found[place[_changes(context, word).cumsum() - 1]]
                if row["chunk"] not in sums:
                    sums[row["chunk"]] = np.zeros(row["size"])
                    held += row["size"]
                sums[row["chunk"]] += np.bincount(text, values, row["size"])
            whole = table.filter(pc.greater(pc.list_value_length(table["texts"]), 0)).select(["chunk", "texts"])
            yield from whole.append_column("sums", pa.nulls(len(whole), pa.list_(pa.float64()))).to_batches()
            if held > FLUSH_TEXTS:
                yield summed()
                sums, held = {}, 0
        if sums:
            yield summed()

    parts = max(model.groups, default=0) + 1
    return (spark.range(0, parts, 1, min(parts, shuffle_partitions(spark))).mapInArrow(score, f"chunk bigint, texts {_texts(kind)}, sums array<double>")
            .groupBy("chunk").applyInArrow(_joined(model.words.tokens), f"doc_id {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
                                                                        "base_score double, score double"))


def score_documents(docs: DataFrame, folder: str) -> DataFrame:
    """Learn from nine tenths of ``docs`` and score all of them.

    Held out are documents whose crc32 of doc_id modulo 10 is 0.  Per row:
    ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known``
    (tokens seen in training), ``train_tokens``, ``base_score`` (smoothed word
    frequencies alone) and ``score``, both log10 probabilities of the text;
    perplexity is ``10 ** (-score / n_tokens)``.  A null text is an empty one,
    its end alone.  Repeated rows count and are scored as often as they occur.
    Without training text every token has probability 1.
    """
    marked = docs.select("doc_id", "text", in_fold(10, 0).alias("held_out"))
    return score_texts(docs.sparkSession, learn_model(marked, local_path(folder)), dict(docs.dtypes)["doc_id"])


def document_perplexity(spark: SparkSession, folder: str) -> DataFrame:
    """How probable every document is, to find text unlike the corpus."""
    return score_documents(spark.read.parquet(f"{folder}/documents.parquet"), scratch_dir(spark, "language-model"))
