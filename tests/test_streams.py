"""Streaming jobs reach the batch results, and restarts neither lose nor repeat rows."""

import os

import pytest

from vitrina.functions.html import digest_page
from vitrina.plans import collection_jobs as cj
from vitrina.plans import stream_jobs as sj
from vitrina.streaming import streams as st

from .conftest import data_dir
from .oracle import assert_same, duck, rows_of_duck, rows_of_spark


@pytest.fixture
def work(tmp_path):
    return str(tmp_path)


def test_page_extract_stream_parses_every_fetch(spark, work):
    d = data_dir("sf0.01")
    got = sj.stream_page_extract(spark, d, work)
    con = duck(d)
    want = []
    for page_id, url, html in con.execute("SELECT page_id, url, html FROM catalog_pages WHERE html IS NOT NULL").fetchall():
        for c in digest_page(url, html)["cards"]:
            bad = c["title"] is None or c["price_text"] is None
            want.append((page_id, url, c["card_pos"], c["title"], c["price_text"], bad))
    assert_same(rows_of_spark(got.select("page_id", "url", "card_pos", "item", "precio", "bad")), want)


def test_category_stats_stream_equals_batch_report(spark, work):
    d = data_dir("odd")
    got = sj.stream_category_stats(spark, d, work)
    assert_same(rows_of_spark(got), rows_of_duck(duck(d), cj.CATEGORY_PRICE_STATS_SQL))


def test_hourly_captures_stream_counts_late_rows(spark, work):
    d = data_dir("sf0.01")
    got = sj.stream_hourly_captures(spark, d, work)
    assert_same(rows_of_spark(got), rows_of_duck(duck(d), sj.STREAM_HOURLY_CAPTURES_SQL))


def _split_pages(spark, src_dir, folder, parts):
    """Write a table as several files, to feed a stream in pieces."""
    df = st.read_batches(spark, os.path.join(src_dir, "catalog_pages.parquet")).orderBy("page_id")
    rows = df.collect()
    size = (len(rows) + parts - 1) // parts
    paths = []
    for i in range(parts):
        chunk = spark.createDataFrame(rows[i * size:(i + 1) * size], df.schema)
        path = os.path.join(folder, f"part-{i}")
        chunk.write.parquet(path)
        paths.append(path)
    return paths


def test_page_extract_stream_resumes_as_the_log_grows(spark, work):
    d = data_dir("odd")
    staged = _split_pages(spark, d, os.path.join(work, "staged"), 3)
    live = os.path.join(work, "live", "catalog_pages.parquet")
    os.makedirs(live)
    out, ck = f"{work}/out", f"{work}/ck"
    for i, path in enumerate(staged):
        for f in os.listdir(path):
            if f.endswith(".parquet"):
                os.link(os.path.join(path, f), os.path.join(live, f"{i}-{f}"))
        stream = st.page_records_stream(st.table_stream(spark, os.path.dirname(live), "catalog_pages"))
        st.append_files(stream, out, ck).awaitTermination()
    got = st.read_batches(spark, out).select("page_id", "card_pos").collect()
    assert len(got) == len(set(got))
    want = 0
    for page_id, url, html in duck(d).execute(
            "SELECT page_id, url, html FROM catalog_pages WHERE html IS NOT NULL").fetchall():
        want += len(digest_page(url, html)["cards"])
    assert len(got) == want
