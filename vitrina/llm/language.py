"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams by rank.  A document gets
the language whose profile has its own most frequent n-grams least out of
place; an n-gram that a profile lacks counts as out of place by a full profile.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import worker_cache
from vitrina.llm.samples import in_fold, labelled_texts

PROFILE = 400
#: Characters counted at once, which bounds memory for long texts.
CHUNK = 1_000_000
UNKNOWN = "und"
#: Texts a language, and their first characters, that show how close its texts come.
SHOWN, HEADS = 100, (4, 8, 16, 32, 64, 128, 512, 50_000)

SPACE = 32


@worker_cache(1)
def _folded() -> np.ndarray:
    """Per code point its lower-case letter, or a space if it is no letter."""
    return np.array([ord(c.lower()[0]) if c.isalpha() else SPACE for c in map(chr, range(0x110000))], np.int64)


def _words(text: str) -> np.ndarray:
    """Lower-case code points with one space around and between words."""
    code = _folded()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]
    code = np.concatenate([[SPACE], code, [SPACE]])
    return code[np.append(True, (code[1:] != SPACE) | (code[:-1] != SPACE))]


def _ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The 1- to 3-grams of a text's words, as packed code points, with counts.

    Nothing for a text without letters.
    """
    keys, counts = [], []
    for start in range(0, len(text), CHUNK):
        code = _words(text[start:start + CHUNK])
        pairs = code[:-1] << 21 | code[1:]
        triples = pairs[:-1] << 21 | code[2:]
        if len(code) > 1:
            found = np.unique(np.concatenate([code[code != SPACE], pairs, triples[code[1:-1] != SPACE]]), return_counts=True)
            keys.append(found[0])
            counts.append(found[1])
    if not keys:
        return np.empty(0, np.int64), np.empty(0, np.int64)
    if len(keys) == 1:
        return keys[0], counts[0]
    merged, place = np.unique(np.concatenate(keys), return_inverse=True)
    return merged, np.bincount(place, np.concatenate(counts)).astype(np.int64)


def profile(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The most frequent n-grams, most frequent first; ties by n-gram."""
    if len(keys) > 2 * PROFILE:
        least = np.partition(counts, len(counts) - PROFILE)[len(counts) - PROFILE]
        keys, counts = keys[counts >= least], counts[counts >= least]
    return keys[np.argsort(-counts, kind="stable")[:PROFILE]]


def fit_language(sample: list[tuple[str, str]]) -> Callable[[Column], Column]:
    """Learn profiles from (language, text) pairs and return a column function
    giving ``lang_pred``, ``score``, ``closeness`` and ``least`` of a text as a
    struct.

    ``closeness`` is 1 if the best profile has the text's n-grams in the same
    places and 0 if it has none.  Short texts come closer than long ones, so
    ``least`` is half of what is usual for texts of that language with as many
    distinct n-grams; a text below it is hardly in any of the languages.
    Without a language to learn, ``least`` is null.
    """
    texts = defaultdict(list)
    for language, text in sample:
        texts[language].append(text)
    profiles = {name: profile(*_ngrams("\n".join(texts[name]))) for name in sorted(texts)}
    names = [name for name, grams in profiles.items() if len(grams)]
    if not names:
        return lambda text: F.struct(F.lit(UNKNOWN).alias("lang_pred"), *(F.lit(0.0).alias(name) for name in ("score", "closeness")),
                                     F.lit(None).cast("double").alias("least"))
    vocabulary = np.unique(np.concatenate([profiles[name] for name in names]))
    places = np.full((len(vocabulary) + 1, len(names)), -1, np.int64)
    for i, name in enumerate(names):
        grams = profiles[name]
        places[np.searchsorted(vocabulary, grams), i] = np.arange(len(grams))

    def near_profiles(grams: np.ndarray) -> np.ndarray:
        at = np.searchsorted(vocabulary, grams)
        at[vocabulary[np.minimum(at, len(vocabulary) - 1)] != grams] = len(vocabulary)
        found = places[at]
        apart = np.where(found < 0, PROFILE, np.abs(found - np.arange(len(grams))[:, None])).sum(0)
        return 1 - apart / (PROFILE * len(grams))

    sizes = np.arange(PROFILE.bit_length() + 1)
    least = np.zeros((len(names), len(sizes)))
    for i, name in enumerate(names):
        shown = defaultdict(list)
        for text in texts[name][:SHOWN]:
            for head in {text[:size] for size in HEADS}:
                if len(grams := profile(*_ngrams(head))):
                    shown[len(grams).bit_length()].append(near_profiles(grams)[i])
        known = sorted(shown)
        least[i] = np.interp(sizes, known, [np.median(shown[size]) / 2 for size in known])

    def judge(text: str | None) -> tuple[str, float, float, float]:
        grams = profile(*_ngrams(text or ""))
        if not len(grams):
            return UNKNOWN, 0.0, 0.0, 0.0
        near = near_profiles(grams)
        best = int(np.argmax(near))
        score = float(near[best] / near.sum()) if near[best] > 0 else 0.0
        return names[best], score, float(near[best]), float(least[best, len(grams).bit_length()])

    @F.pandas_udf("lang_pred string, score double, closeness double, least double")
    def identify(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([judge(text) for text in batch], columns=["lang_pred", "score", "closeness", "least"])
    return identify


def language_model(docs: DataFrame, per_language: int = 1_000) -> Callable[[Column], Column]:
    """Fit on a sample of at most ``per_language`` documents a language, outside
    the held-out quarter (crc32 of doc_id modulo 4 is 2)."""
    return fit_language(labelled_texts(docs, docs.where(~in_fold(4, 2)).select("doc_id", F.col("lang").alias("label")), per_language))


def identify_languages(docs: DataFrame, per_language: int = 1_000) -> DataFrame:
    """Predict the language of every text from what ``lang`` marks in others.

    Per row: ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, the share of
    the best profile in the closeness to all.  A text that is null or has no
    letter gets ``und`` and 0; one that shares no n-gram with any profile gets
    the first language and 0; equal distances go to the first language by name.
    If no language can be learned, every text gets ``und``.
    """
    judged = docs.select("doc_id", in_fold(4, 2).alias("held_out"), language_model(docs, per_language)(F.col("text")).alias("judged"))
    return judged.select("doc_id", "held_out", "judged.lang_pred", "judged.score")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, to split or filter a corpus by language."""
    return identify_languages(spark.read.parquet(f"{folder}/documents.parquet"))
