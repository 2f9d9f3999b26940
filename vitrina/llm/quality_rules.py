"""Quality rules: a table of thresholds compiled into Spark column expressions.

Every measure is a built-in expression over the text's words and lines, so the
rules run inside the scan's own stage, without user functions or a shuffle.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WINDOW = 8
SPACE = r"[\x20\x09-\x0D]"

#: Frequent function words of English, French, German and Spanish.
STOP_WORDS = """
the of and to in that is with for it as was
le la les de des et en un une du que pour
der die das und den von zu mit ist im nicht ein
el los las y del se por con para es no lo
""".split()


class Rule(NamedTuple):
    """A measure's name, its SQL over the measured columns, and its bounds."""

    name: str
    measure: str
    least: float
    most: float


RULES = (
    Rule("word_length", "word_chars / n_words", 2, 14),
    Rule("symbols_per_word", "n_symbols / n_words", 0, 0.3),
    Rule("stop_word_share", "n_stop_words / n_words", 0.02, 1),
    Rule("repeated_line_share", "n_dup_lines / n_lines", 0, 0.5),
    Rule("capital_share", "n_capitals / word_chars", 0, 0.4),
    Rule("exclamations_per_word", "n_exclamations / n_words", 0, 0.3),
)


def _count(text: Column, pattern: str) -> Column:
    return F.regexp_count(text, F.lit(pattern)).cast("bigint")


def _repeated_words(places: Column) -> Column:
    """Words that windows starting at the ascending ``places`` cover together."""
    reach = F.transform(places, lambda place, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - place, F.lit(WINDOW))))
    return F.aggregate(reach, F.lit(0), lambda total, words: total + words)


def measure(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the counts that rules build on, per row of ``docs``."""
    text = F.coalesce("text", F.lit(""))
    split = docs.select(
        "doc_id", text.alias("text"), F.filter(F.split(text, SPACE + "+"), lambda word: word != "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"))
    counted = split.select(
        "doc_id", F.size("words").cast("bigint").alias("n_words"), (F.length("text") - _count(F.col("text"), SPACE)).alias("word_chars"),
        _count(F.col("text"), r"[#*$%&|<>]").alias("n_symbols"),
        F.size("lines").alias("n_lines"), (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size(F.filter("words", lambda word: F.lower(word).isin(STOP_WORDS))).alias("n_stop_words"),
        _count(F.col("text"), "[A-Z]").alias("n_capitals"),
        _count(F.col("text"), "!").alias("n_exclamations"),
        F.transform("words", lambda word: F.xxhash64(word)).alias("hashes"))
    windows = counted
    for step in (1, 2, 4):  # hashes of 2, 4 and 8 words, each from two of half the length
        windows = windows.withColumn("hashes", F.transform("hashes", lambda word, i: F.xxhash64(word, F.get("hashes", i + step))))
    windowed = windows.withColumn("windows", F.slice("hashes", 1, F.greatest(F.size("hashes") - WINDOW + 1, F.lit(0)))).drop("hashes")
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    ordered = windowed.withColumn("windows", F.when(repeats, F.sort_array(F.transform("windows", lambda window, i: F.struct(window.alias("window"), i.alias("place"))))))
    same = F.filter("windows", lambda at, i: F.coalesce(at["window"] == F.get("windows", i - 1)["window"], F.lit(False))
                    | F.coalesce(at["window"] == F.get("windows", i + 1)["window"], F.lit(False)))
    placed = ordered.withColumn("places", F.sort_array(F.transform(same, lambda at: at["place"]))).drop("windows")
    return placed.withColumn("n_repeat_words", F.coalesce(_repeated_words(F.col("places")), F.lit(0)).cast("bigint")).drop("places")


def apply_rules(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Judge every text by length, repetition and the table of ``rules``.

    Per row: ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``base_failed`` (under 20 words, or
    over 30 % of the words in repeated 8-word windows), ``kept``, and
    ``failed_rules``, the names of rules out of bounds.  A null text has no
    words; without words, no rule applies and ``base_failed`` decides.
    Repeated rows are judged alike; columns other than ``doc_id`` and ``text``
    are not read.
    """
    failed = F.array_compact(F.array(*(
        F.when(~F.coalesce(F.expr(f"try_divide({rule.measure.replace(' / ', ', ')})").between(rule.least, rule.most), F.lit(True)), rule.name)
        for rule in rules)))
    base_failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return measure(docs).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", base_failed.alias("base_failed"),
        (~base_failed & (F.size(failed) == 0)).alias("kept"), failed.alias("failed_rules"))


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule-based quality of every document, to leave out obvious junk."""
    return apply_rules(spark.read.parquet(f"{folder}/documents.parquet"))
