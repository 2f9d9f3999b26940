"""Fetch-log jobs against reference SQL, and the collection sinks' round trips."""

import csv
import glob
import io
import json
import math

import pytest

from vitrina.plans import collection_jobs as cj
from vitrina.plans import page_jobs as pj
from vitrina.sources.collections import Store, append_collection, read_collection

from .conftest import data_dir
from .oracle import assert_same, duck, rows_of_duck, rows_of_spark

CASES = [
    (pj.latest_page_versions, pj.LATEST_PAGE_VERSIONS_SQL),
    (pj.fetch_status_by_host, pj.FETCH_STATUS_BY_HOST_SQL),
    (pj.unfetched_jobs, pj.UNFETCHED_JOBS_SQL),
    (pj.shared_start_urls, pj.SHARED_START_URLS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_page_job_matches_reference_sql(spark, sf, job, sql):
    d = data_dir(sf)
    assert_same(rows_of_spark(job(spark, d)), rows_of_duck(duck(d), sql))


def test_find_all_documents_hold_only_present_fields(spark):
    d = data_dir("odd")
    got = {r.doc_id: json.loads(r.document) for r in cj.collection_find_all(spark, d).collect()}
    fields = ["item", "valor", "categoria", "pagina", "grupo", "fecha_captura"]
    rows = duck(d).execute(f"SELECT doc_id, {', '.join(fields)} FROM book_docs").fetchall()
    assert len(got) == len(rows)
    for doc_id, *values in rows:
        want = {}
        for f, v in zip(fields, values):
            if v is None:
                continue
            want[f] = "NaN" if isinstance(v, float) and math.isnan(v) else v
        doc = got[doc_id]
        assert set(doc) == set(want), (doc, want)
        for f, v in want.items():
            if isinstance(v, float):
                assert math.isclose(doc[f], v) or (math.isinf(v) and doc[f] in ("Infinity", "-Infinity"))
            else:
                assert doc[f] == v


def test_schema_and_preview(spark):
    d = data_dir("odd")
    rows = [tuple(r) for r in cj.schema_describe(spark, d).collect()]
    assert rows == [(1, "doc_id", "string", True), (2, "item", "string", True), (3, "valor", "double", True),
                    (4, "categoria", "string", True), (5, "pagina", "int", True), (6, "grupo", "string", True),
                    (7, "fecha_captura", "string", True)]
    preview = cj.preview_books(spark, d).collect()
    assert len(preview) == 5 and len({r.doc_id for r in preview}) == 5


def test_csv_export_books_counts_every_row(spark):
    got = cj.csv_export_books(spark, data_dir("odd")).first()
    n = duck(data_dir("odd")).execute("SELECT count(*) FROM book_docs").fetchone()[0]
    assert (got.written, got.rows) == (True, n)


def test_collection_append_twice_doubles_and_unions_shapes(spark, tmp_path):
    store = Store("parquet", str(tmp_path))
    with_page = spark.createDataFrame([("x", 1.0, 2)], "item STRING, valor DOUBLE, pagina INT")
    without = spark.createDataFrame([("y", 2.0)], "item STRING, valor DOUBLE")
    append_collection(with_page, store, "books")
    append_collection(with_page, store, "books")
    append_collection(without, store, "books")
    rows = sorted(tuple(r) for r in read_collection(spark, store, "books").select("item", "valor", "pagina").collect())
    assert rows == [("x", 1.0, 2), ("x", 1.0, 2), ("y", 2.0, None)]
