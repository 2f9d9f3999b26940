"""Small tables for tests of the corpus operators."""

from pyspark.sql import DataFrame, SparkSession

DOCS = "doc_id bigint, text string, lang string, source string"


def prose(seed: int, words: int, letters: str = "etaoinsh") -> str:
    """Made-up text that repeats for a seed."""
    out, state = [], seed * 7919 + 17
    for _ in range(words):
        word = ""
        state = (state * 1103515245 + 12345) % 2**31
        value = state // 64
        for _ in range(2 + value % 5):
            word += letters[value % len(letters)]
            value //= len(letters)
        out.append(word)
    return " ".join(out)


def docs(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Documents from (doc_id, text[, lang[, source]]) rows, with columns whose
    names operators use for themselves."""
    full = [(*row, None, None)[:4] for row in rows]
    return spark.createDataFrame([(*row, 1.5, "x") for row in full], DOCS + ", score double, node string")


def by_id(df: DataFrame) -> dict:
    return {row.doc_id: row for row in df.collect()}
