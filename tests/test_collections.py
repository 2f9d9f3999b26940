"""Loads and streams that share lasting collections."""

import statistics
import urllib.error
from datetime import datetime, timezone

from pyspark.sql import functions as F

from tests.conftest import data_dir
from vitrina.operators.quantiles import exact_percentiles
from vitrina.operators.reports import price_histogram
from vitrina.plans import stream_jobs
from vitrina.session import collection_dir
from vitrina.sources import fetch
from vitrina.sources.collections import Store, append_collection, read_collection


def test_a_stream_resumes_and_shares_its_collection(spark):
    folder = data_dir("sf0.001")
    first = stream_jobs.stream_records_load(spark, folder).count()
    assert stream_jobs.stream_records_load(spark, folder).count() == first
    store = Store("parquet", collection_dir(spark, folder, "category"))
    books = read_collection(spark, store, "book_docs")
    before = books.count()
    append_collection(books.limit(5), store, "book_docs")
    assert read_collection(spark, store, "book_docs").count() == before + 5


def test_medians_do_not_depend_on_exchange_reuse(spark):
    rows = [(i % 7, float(i * 7919 % 10_007)) for i in range(6_000)]
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        found = exact_percentiles(spark.createDataFrame(rows, "k int, v double"), ["k"], "v", {"median": 0.5}).collect()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert {row.k: row.median for row in found} == {k: statistics.median(v for i, v in rows if i == k) for k in range(7)}


def test_very_large_prices_have_a_band(spark):
    bands = price_histogram(spark.createDataFrame([("a", 1e20), ("a", 25.0), ("a", -3.0)], "categoria string, valor double"))
    assert sorted(row.band_low for row in bands.collect())[:2] == [-10, 20] and bands.count() == 3


def test_a_broken_error_page_is_a_row(monkeypatch):
    class Broken:
        def read(self, *args):
            raise ConnectionResetError("cut")

        def close(self):
            pass

    def fail(request, timeout):
        raise urllib.error.HTTPError(request.full_url, 503, "down", None, Broken())
    monkeypatch.setattr(fetch.urllib.request, "urlopen", fail)
    row = fetch.fetch_one("http://a.example/", "agent", 1.0)
    assert row["status"] == 503 and row["html"] is None and "cut" in row["error"]


def test_fetch_times_are_utc_in_any_session_zone(spark, tmp_path):
    (tmp_path / "page.html").write_text("<p>£5</p>", encoding="utf-8")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        row = fetch.fetch_pages(spark.createDataFrame([(f"file://{tmp_path}/page.html",)], "url string"), lanes=3).select(
            "html", F.unix_timestamp("fetched_at").alias("at")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert row.html == "<p>£5</p>" and abs(row["at"] - datetime.now(timezone.utc).timestamp()) < 120
