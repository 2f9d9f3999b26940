from vitrina.llm.samples import labelled_texts
from tests.llm.helpers import prose


def sample(spark, rows, per_label, **limits):
    table = spark.createDataFrame(rows, "doc_id bigint, label string, text string")
    return labelled_texts(table, table.select("doc_id", "label"), per_label, **limits)


def test_repeated_ids_count_once(spark):
    rows = [(1, "a", "one")] * 300 + [(2, "a", "two"), (2, "b", "other"), (3, None, "x"), (None, "a", "x"), (4, "b", None)]
    assert sorted(sample(spark, rows, 100)) == [("a", "one"), ("a", "other")]


def test_long_texts_are_left_out_before_picking(spark):
    rows = [(i, "a", prose(i, 5 if i % 10 == 0 else 200)) for i in range(300)]
    found = sample(spark, rows, 20, max_chars=60)
    assert len(found) == 20 and all(len(text) <= 60 for _, text in found)
