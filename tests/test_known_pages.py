"""Page jobs against the titles, prices and links that the pages were rendered
from; no expected value comes from parsing.  All of it is made up for the tests."""

from datetime import datetime, timedelta
from html import escape

import pytest

from vitrina.plans import crawl_jobs, page_jobs, stream_jobs
from vitrina.sources.tables import CATALOG_PAGES, CRAWL_JOBS, PENDING_RECORDS

START = datetime(2026, 3, 29, 0, 59, 58)
SITE = "https://books.example/c/"
#: Per page its cards as (title, price text, price), and the page it leads to.
#: A title of None is a heading without link, a price text of None no price.
PAGES = {
    "a1": ([("Año & \"Luz\"", "£1,234.50", 1234.5), ("Second <b>", "£2.00", 2.0)], "a2"),
    "a2": ([("Third", "N/A", None), (None, "£4", 4.0), ("Fifth", "£5", 5.0)], "a3"),
    "a3": ([("Sixth", None, None), ("", "£0", 0.0)], "a4"),
    "a4": ([("Beyond the third page", "£8", 8.0)], None),
    "b1": ([("Seventh", "12,50", 1250.0), ("Eighth", "-£3.00", -3.0)], "b1"),
}
JOBS = [(1, "a1", "Luz", "G1"), (2, "b1", "Mar ", None), (3, "a3", None, "G2"), (4, "none", "Luz", "G1")]


def rendered(cards, following):
    def card(title, price):
        name = f'<h3><a href="x" title="{escape(title)}">{escape(title[:3])}...</a></h3>' if title is not None else "<h3>no link</h3>"
        return f'<li><article class="product_pod">{name}<div>' + (f'<p class="price_color">\n {price} </p>' if price is not None else "") + "</div></article>"
    pager = f'<ul class="pager"><li class="next"><a href="{following}">next</a></ul>' if following else ""
    return f"<html><head><title>c</title><body><ol>{''.join(card(title, price) for title, price, _ in cards)}</ol>{pager}"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("known"))
    fetched = [(i, SITE + name, 200, "text/html", START + timedelta(seconds=i), rendered(*page), None) for i, (name, page) in enumerate(PAGES.items())]
    spark.createDataFrame(fetched, CATALOG_PAGES).write.parquet(f"{folder}/catalog_pages.parquet")
    spark.createDataFrame([(job, SITE + name, *tags, START) for job, name, *tags in JOBS], CRAWL_JOBS).write.parquet(f"{folder}/crawl_jobs.parquet")
    return folder


def crawled(stop_at_bad):
    """(job, page number, position, title, price text, price, category, team, time)
    of the good cards on the first three pages of each job."""
    for job, name, category, team in JOBS:
        stopped = False
        for number in (1, 2, 3):
            cards, following = PAGES.get(name, ([], None))
            time = f"{START + timedelta(seconds=list(PAGES).index(name)):%Y-%m-%d %H:%M:%S}" if cards else None
            for place, (title, text, price) in enumerate(cards):
                good = title is not None and text is not None
                stopped |= stop_at_bad and not good
                if good and not stopped:
                    yield job, number, place, title, text, price, category, team, time
            name = following


def rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_card_titles_and_prices(spark, folder):
    cards = [(SITE + name, place, title, text) for name, (cards, _) in PAGES.items() for place, (title, text, _) in enumerate(cards)]
    assert rows(page_jobs.card_title_attribute(spark, folder), "url", "card_pos", "title") == sorted(((url, place, title) for url, place, title, _ in cards), key=str)
    assert rows(page_jobs.card_price_text(spark, folder), "url", "card_pos", "price_text") == sorted(((url, place, text) for url, place, _, text in cards), key=str)


def test_catalog_load(spark, folder):
    want = [(job, number, place, title, text, price, time, team, price is not None) for job, number, place, title, text, price, _, team, time in crawled(True)]
    columns = ["job_id", "pagina", "card_pos", "identificador", "precio", "valor", "fecha_captura", "grupo", "loaded"]
    assert rows(crawl_jobs.catalog_load(spark, folder), *columns) == sorted(want, key=str) and len(want) == 9


def test_category_load_and_its_report(spark, folder):
    records = list(crawled(False))
    want = [(*record[:6], *record[6:], record[5] is not None) for record in records]
    columns = ["job_id", "pagina", "card_pos", "item", "precio", "valor", "categoria", "grupo", "fecha_captura", "loaded"]
    assert rows(crawl_jobs.category_load(spark, folder), *columns) == sorted(want, key=str)

    prices = {}
    for record in records:
        if record[5] is not None:
            prices.setdefault(record[6], []).append(record[5])
    report = [(category, len(found), sum(found) / len(found), min(found), max(found)) for category, found in prices.items()]
    found = [tuple(row) for row in crawl_jobs.pages_to_market_report(spark, folder).collect()]
    assert found == sorted(report, key=lambda row: -row[2])


def test_streamed_records_come_once(spark, tmp_path):
    records = [(i % 40, f"t{i % 40}", "£1", "c", "g", None, START + timedelta(seconds=i % 40)) for i in range(100)]
    for part in (0, 1):
        spark.createDataFrame(records[part::2], PENDING_RECORDS).coalesce(1).write.mode("append").parquet(f"{tmp_path}/pending_records.parquet")
    found = stream_jobs.stream_dedup_records(spark, str(tmp_path), f"{tmp_path}/work")
    assert rows(found, "rec_id", "titulo") == sorted(((i, f"t{i}") for i in range(40)), key=str)
