import os

from corpus_pipeline import drop_benchmark_leaks, keep_known_languages, keep_one_copy, mix_to_weights
from tests.conftest import data_dir
from tests.llm.helpers import docs as documents
from tests.llm.helpers import prose

FOREIGN = [
    "Wszyscy ludzie rodzą się wolni i równi pod względem swojej godności i swoich praw.",
    "Kaikki ihmiset syntyvät vapaina ja tasavertaisina arvoltaan ja oikeuksiltaan.",
    "人人生而自由,在尊严和权利上一律平等。他们赋有理性和良心,并应以兄弟关系的精神相对待。a",
]
KNOWN = ["All human beings are born free and equal in dignity and rights.", "The end.", "Avec."]


def test_only_unlearned_languages_are_left_out(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.1"), "documents.parquet")).select("doc_id", "text", "lang")
    more = spark.createDataFrame([(-1 - i, text, None) for i, text in enumerate(KNOWN + FOREIGN)], docs.schema)
    kept = {row.doc_id for row in keep_known_languages(spark, docs.union(more), "").select("doc_id").collect()}
    assert kept == {row.doc_id for row in docs.select("doc_id").collect()} | {-1, -2, -3}


def test_one_row_of_repeated_documents_and_every_text_of_an_id(spark):
    first, second, third = (prose(i, 60) for i in (1, 2, 3))
    rows = [(1, first), (1, first), (2, first), (2, second), (3, third), (None, third), (None, third), (4, None), (4, None), (5, "")]
    docs = documents(spark, rows)
    kept = keep_one_copy(spark, docs, "")
    assert kept.columns == docs.columns
    found = sorted(((row.doc_id or 0, row.text) for row in kept.collect()), key=str)
    assert found == sorted([(1, first), (2, second), (3, third), (0, third), (0, third), (4, None), (5, "")], key=str)


def test_all_documents_stay_without_labelled_languages(spark):
    rows = [(1, "Any text"), (2, "123"), (3, None)]
    assert {row.doc_id for row in keep_known_languages(spark, documents(spark, rows), "").collect()} == {1, 2, 3}


def test_short_benchmark_items_remove_nothing(spark, tmp_path):
    spark.createDataFrame([(1, "Yes"), (2, "What is the capital of France?")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(i, f"Yes {prose(i, 30)}") for i in range(20)] + [(50, "So what is the capital of France? Paris.")]
    assert {row.doc_id for row in drop_benchmark_leaks(spark, documents(spark, rows), str(tmp_path)).collect()} == set(range(20))


def test_mix_keeps_a_column_named_repeats(spark):
    docs = documents(spark, [(1, "one two", None, "a"), (2, "three", None, "b")]).withColumnRenamed("node", "repeats")
    mixed = mix_to_weights(spark, docs, "")
    assert mixed.columns == [*docs.columns, "mix_repeats"] and {row.repeats for row in mixed.collect()} == {"x"}
