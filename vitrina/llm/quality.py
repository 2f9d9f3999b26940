"""Text quality from compression: which labelled text does a document resemble?

Two zstandard dictionaries are trained, one on good and one on bad text.  A
document compresses better with the dictionary of the kind it resembles; the
normalised difference of the two sizes is calibrated into a probability.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina import worker_cache
from vitrina.llm.samples import in_fold, labelled_texts

DICTIONARY_BYTES = 112_640
LEVEL = 3


@worker_cache(4)
def _compressors(dictionaries: tuple[bytes, bytes]) -> list[zstandard.ZstdCompressor]:
    return [zstandard.ZstdCompressor(level=LEVEL, dict_data=zstandard.ZstdCompressionDict(data), write_checksum=False,
                                     write_content_size=False, write_dict_id=False) for data in dictionaries]


def _measures(texts: list[str | None], dictionaries: tuple[bytes, bytes]) -> np.ndarray:
    """Per text: size difference over size sum, log ratio and log length."""
    good, bad = _compressors(dictionaries)
    sizes = np.array([(len(good.compress(data)), len(bad.compress(data)), len(data) + 1)
                      for data in ((text or "").encode() for text in texts)], float).reshape(-1, 3)
    both = sizes[:, 0] + sizes[:, 1]
    return np.stack([(sizes[:, 1] - sizes[:, 0]) / both, np.log(both / sizes[:, 2] / 2), np.log(sizes[:, 2])], 1)


def _products(x: np.ndarray, least: np.ndarray, most: np.ndarray) -> np.ndarray:
    """Measures with their products, which let the calibration weigh short and
    repetitive text.  Measures beyond those calibrated on count as the nearest:
    a text that a dictionary holds whole would else be judged by extrapolation."""
    x = np.clip(x, least, most)
    return np.concatenate([x, x**2, x[:, [0]] * x[:, 1:], x[:, [1]] * x[:, 2:]], 1)


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _calibrate(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a ridge logistic regression, intercept first, by Newton steps."""
    x = np.c_[np.ones(len(x)), x]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = _logistic(x @ weights)
        curve = (x * (p * (1 - p) + 1e-6)[:, None]).T @ x + ridge * np.eye(len(weights))
        weights += np.linalg.solve(curve, x.T @ (y - p) - ridge * weights)
    return weights


def fit_quality(sample: list[tuple[int, str]]) -> Callable[[Column], Column]:
    """Learn from (label, text) pairs, 1 for good, and return a column function
    that scores texts from 0 to 1.

    Even entries of each label train its dictionary, odd ones the calibration.
    With under 20 texts of either label nothing can be learned: all score 0.5.
    """
    good, bad = ([text for label, text in sample if label == kind] for kind in (1, 0))
    if min(len(good), len(bad)) < 20:
        return lambda text: F.lit(0.5)
    dictionaries = tuple(_dictionary(texts[::2]) for texts in (good, bad))
    x = _measures(good[1::2] + bad[1::2], dictionaries)
    y = np.repeat([1.0, 0.0], [len(good[1::2]), len(bad[1::2])])
    bounds = x.min(0), x.max(0)
    x = _products(x, *bounds)
    centre, spread = x.mean(0), x.std(0) + 1e-9
    weights = _calibrate((x - centre) / spread, y)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            z = (_products(_measures(texts.tolist(), dictionaries), *bounds) - centre) / spread
            yield pd.Series(_logistic(weights[0] + z @ weights[1:]))
    return score


def _dictionary(texts: list[str]) -> bytes:
    """A trained dictionary, or the texts themselves where they are too few or
    too alike to train one."""
    data = [text.encode() for text in texts]
    size = min(DICTIONARY_BYTES, max(1_024, sum(map(len, data)) // 10))
    try:
        return zstandard.train_dictionary(size, data).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(data)[:DICTIONARY_BYTES].ljust(8)


def quality_model(docs: DataFrame, labels: DataFrame, per_label: int = 3_000) -> Callable[[Column], Column]:
    """Fit on a sample of at most ``per_label`` documents a label, outside the
    held-out third (crc32 of doc_id modulo 3 is 1)."""
    marks = labels.where(~in_fold(3, 1)).groupBy("doc_id").agg(F.min("quality").alias("label"))
    return fit_quality(labelled_texts(docs, marks, per_label))


def score_quality(docs: DataFrame, labels: DataFrame, per_label: int = 3_000) -> DataFrame:
    """Score every text of ``docs`` by the quality marks in ``labels``.

    Per row: ``doc_id``, ``held_out``, ``score`` (0 to 1, higher is better) and
    ``predicted`` (1 from 0.5 on).  A null text counts as empty, and empty
    texts are scored like others.  Repeated rows are scored alike; columns
    other than ``doc_id`` and ``text`` are not read.
    """
    score = quality_model(docs, labels, per_label)
    return docs.select("doc_id", in_fold(3, 1).alias("held_out"), score(F.col("text")).alias("score")).withColumn(
        "predicted", F.when(F.col("score") >= 0.5, 1).otherwise(0))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document, to leave junk out of training."""
    return score_quality(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet"))
