"""From raw documents to a training mix, one stored stage after another.

Quality filter, language filter, near-duplicate removal, benchmark
decontamination and source mixing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.llm.decontamination import find_leaks
from vitrina.llm.language import UNKNOWN, language_model
from vitrina.llm.mixing import mix_sources
from vitrina.llm.near_duplicates import near_duplicates
from vitrina.llm.quality import quality_model
from vitrina.llm.stored import store


#: Words that a document must share with a benchmark item to count as a leak;
#: anyone may write fewer by chance.
LEAST_LEAK = 5


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that resemble good labelled text rather than bad."""
    score = quality_model(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.where(score(F.col("text")) >= 0.5)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents about as close to one of the corpus's languages as its own texts.

    If no document names its language, none can be learned and all stay.
    """
    judged = language_model(docs)(F.col("text"))
    return docs.where(judged["least"].isNull() | (judged["lang_pred"] != UNKNOWN) & (judged["closeness"] >= judged["least"]))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates, of those with the smallest doc_id.

    A doc_id may stand for several texts, so each text of it is judged by itself.
    Rows without a doc_id all stay.
    """
    key = F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", F.xxhash64("text").alias("hash")))
    judged = near_duplicates(docs.select(key.alias("doc_id"), "text")).where("doc_id is not null")
    marked = store(judged.groupBy(F.col("doc_id").alias("key")).agg(F.min("kept").alias("kept"), F.count("*").alias("copies"))
                   .where("not kept or copies > 1"), "copies")
    rows = docs.select(key.alias("key"), F.struct("*").alias("row"))
    repeated = rows.join(marked.where("kept"), "key", "left_semi").dropDuplicates(["key"])
    return rows.join(marked, "key", "left_anti").union(repeated).select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share fewer than LEAST_LEAK words with any benchmark item."""
    leaks = find_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet")).where(F.col("n_words") >= LEAST_LEAK)
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the training mix, each with the ``repeats`` it is read.

    Documents without words add nothing and are left out, as are rows without
    a doc_id.  If ``docs`` has a column ``repeats``, it stays and the new one is
    called ``mix_repeats``.
    """
    name = "mix_repeats" if "repeats" in docs.columns else "repeats"
    chosen = (mix_sources(docs).where("taken > 0").groupBy("doc_id")
              .agg(F.max(F.col("taken") / F.col("size")).cast("int").alias(name)))
    return docs.join(chosen, "doc_id").select(*docs.columns, name)


STAGES = [
    ("quality classifier", keep_good_text),
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_copy),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("source mixing", mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Take all documents through every stage, each written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
