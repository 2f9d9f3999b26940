"""Block discovery, prices at capture, versioned loads and daily summaries.

Pages and records written out here are made up for the tests."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from vitrina.operators.conventions import prices_by_site
from vitrina.operators.known_prices import prices_at_capture
from vitrina.sources.documents import as_mixed_documents, field_types
from vitrina.sources.tables import BOOK_DOCS, LOAD_RECORDS, LOAD_RUNS, PENDING_RECORDS
from vitrina.sources.versions import append_loads, read_as_of, versions

START = datetime(2026, 1, 5, 8)


def test_known_price_of_a_title_with_very_many_captures(spark):
    rng = random.Random(4)
    taken = [START + timedelta(seconds=rng.randrange(10**6)) for _ in range(100_000)]
    books = [(f"{i:024}", " Atlas ", float(i), "c", 1, "g", f"{at:%Y-%m-%d %H:%M:%S}") for i, at in enumerate(taken)]
    books += [("x", "Atlas", float("nan"), "c", 1, "g", "2027-01-01 00:00:00"), ("y", "", 1.0, "c", 1, "g", "2026-01-01 00:00:00"), ("z", "Atlas", 1.0, "c", 1, "g", "2026-02-30 00:00:00")]
    records = [(i, "Atlas", "£1,000", "c", "g", None, START + timedelta(seconds=rng.randrange(-1000, 10**6), microseconds=5)) for i in range(300)]
    records += [(900, "", "1", "c", "g", None, START), (901, None, None, "c", "g", None, START), (0, *records[0][1:])]
    found = prices_at_capture(spark.createDataFrame(records, PENDING_RECORDS), spark.createDataFrame(books, BOOK_DOCS)).collect()
    ordered = sorted(zip(taken, range(len(taken))))
    from bisect import bisect_right
    want = {}
    for rec_id, title, *_, at in records:
        place = bisect_right(ordered, (at, 10**9)) if title else 0
        want[rec_id] = float(ordered[place - 1][1]) if place else None
    assert {row.rec_id: row.known_valor for row in found} == want and len(found) == len(want)


def test_interrupted_load_leaves_nothing_visible(spark, tmp_path):
    root = str(tmp_path)
    runs = spark.createDataFrame([(1, "book", START), (2, "scrape", START), (3, "book", START)], LOAD_RUNS)
    more = spark.createDataFrame([(4, "book", START - timedelta(1)), (5, "book", START)], LOAD_RUNS)
    record = [(i, load, f"t{i}", price, "c", 1, "g", "2026-01-05 08:00:00") for i, load, price in
              [(1, 1, "1"), (2, 1, "N/A"), (3, 3, "3"), (4, 2, "4"), (5, 4, "5"), (6, 5, "x"), (7, 99, "7")]]
    records = spark.createDataFrame(record, LOAD_RECORDS)
    assert read_as_of(spark, root, "book").count() == 0
    append_loads(runs, records, root)
    # The job dies at its last record, after other tasks have written theirs.
    broken = records.repartition(7).withColumn("grupo", F.when(F.col("record_id") == 5, F.raise_error(F.lit("stopped"))).otherwise(F.col("grupo")))
    with pytest.raises(Exception, match="stopped"):
        append_loads(runs.union(more), broken, root)
    assert versions(spark, root).count() == 3 and read_as_of(spark, root).count() == 3
    for _ in range(2):
        append_loads(runs.union(more), records, root)
    assert sorted((row.coleccion, row.version, row.load_id, row.records) for row in versions(spark, root).collect()) == [
        ("book", 1, 1, 1), ("book", 2, 3, 1), ("book", 3, 4, 1), ("book", 4, 5, 0), ("scrape", 1, 2, 1)]
    for version, ids in ((0, []), (1, [1]), (2, [1, 3]), (3, [1, 3, 5]), (None, [1, 3, 5])):
        assert sorted(row.record_id for row in read_as_of(spark, root, "book", version).collect()) == ids


def test_prices_by_the_marks_of_their_site(spark):
    rows = [("es", "12,50"), ("es", "1.250,00"), ("es", "£1.250"), ("es", "0,999"), ("en", "12.50"), ("en", "£1,250"), ("en", "1,250,000"), ("other", "1.2.3"),
            ("tie", "1,5"), ("tie", "1.5"), ("tie", "1.500"), ("none", "2,000"), ("none", "7"), (None, "1,250"), (None, "1,25"), ("en", None), ("en", " 1,2e3 "), ("en", "free")]
    found, sites = prices_by_site(spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "rec_id int, host string, precio string"))
    values = {row.rec_id: row.valor for row in found.collect()}
    assert [values[i] for i in range(len(rows))] == [12.5, 1250.0, 1250.0, 0.999, 12.5, 1250.0, 1_250_000.0, 123.0, 1.5, 1.5, None, None, 7.0, None, 1.25, None, 1200.0, None]
    assert {row.host: (row.site_mark, row.confidence) for row in sites.collect()} == {"es": (",", 1.0), "en": (".", 2 / 3), "tie": (None, None), "other": (",", 1.0)}


def test_every_value_keeps_its_type(spark, tmp_path):
    one = spark.createDataFrame([("a", 1.5, 1), ("", float("nan"), None), (None, None, 3)], "item string, valor double, pagina int")
    two = spark.createDataFrame([("b", "1.5", START)], "item string, valor string, seen timestamp")
    for shape in (one, two):
        as_mixed_documents(shape, shape.columns).write.mode("append").parquet(str(tmp_path / "mixed"))
    found = {(row.field, row.type): (row.documents, row.share) for row in field_types(spark.read.parquet(str(tmp_path / "mixed"))).collect()}
    assert found == {("item", "string"): (3, 1.0), ("valor", "double"): (2, 2 / 3), ("valor", "string"): (1, 1 / 3), ("pagina", "integer"): (2, 1.0), ("seen", "timestamp"): (1, 1.0)}
