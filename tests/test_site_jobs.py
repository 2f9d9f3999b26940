"""Jobs that compare sites, and crawls by request and by selector, on pages
built from known titles, prices and links (all made up for the tests)."""

import os
from datetime import date, datetime, timedelta

from vitrina.operators import pages as ops
from vitrina.plans import crawl_jobs as kj
from vitrina.sources.fetch import fetch_pages
from vitrina.sources.tables import CATALOG_PAGES

from .conftest import data_dir

MONDAY = datetime(2026, 1, 5, 8)


def card(title=None, price=None, shown="x"):
    name = f'<a title="{title}">{shown}</a>' if title is not None else "<a>x</a>"
    return f'<div class="product_pod"><h3>{name}</h3>' + (f'<p class="price_color">{price}</p>' if price else "") + "</div>"


def fetches(spark, *rows):
    """Rows of (url, hours after the first Monday, html)."""
    return spark.createDataFrame([(i, url, 200, "text/html", MONDAY + timedelta(hours=hours), html, None)
                                  for i, (url, hours, html) in enumerate(rows)], CATALOG_PAGES)


def test_price_drift_counts_matches_changes_and_lost_cards(spark):
    log = fetches(
        spark,
        ("http://A.example:80/1", 0, card("one", "£1") + card("two", "£2") + card("twin", "£3") + card("twin", "£3") + card("bare")),
        ("http://A.example:80/1", 1, None),
        ("http://A.example:80/1", 2, card("one", "£9") + card("two", "£2") + card("twin", "£3") + card("bare")),
        ("http://A.example:80/1", 24 * 7, card("one") + card("bare", "£1") + card(None, "£1")),
        ("http://b.example/1", 0, card("one", "£1")))
    assert sorted(ops.price_drift(log).collect()) == [
        ("a.example", date(2026, 1, 5), 3, 1, 1 / 3, 2), ("a.example", date(2026, 1, 12), 2, 2, 1.0, 2)]
    changes = ops.refetch_price_changes(log).select("page_id", "title", "old_price", "new_price").collect()
    assert changes == [(2, "one", "£1", "£9")]


def test_site_prices_name_the_first_site_of_ties(spark):
    log = fetches(spark, ("http://b.example/1", 0, card(" one ", "£2") + card("one", "£1,000") + card("only", "£1")),
                  ("http://a.example/1", 0, card("one", "£2") + card("", "£1")), ("http://c.example/1", 0, card("one", "3")),
                  ("http://d.example/1", 0, card("one", "£0") + card("one", "N/A")))
    assert ops.site_prices(ops.current_digests(log)).collect() == [("one", 3, 2.0, 3.0, "a.example", "c.example")]


def test_truncated_titles_are_told_from_other_titles(spark):
    page = (card("A  long title", shown="A long ...") + card("A long title", shown="A long…") + card("Same", shown=" Same ")
            + card("Same", shown="Same...") + card("Same", shown="...") + card("Same", shown="same") + card())
    found = ops.title_truncation(ops.current_digests(fetches(spark, ("http://a.example/1", 0, page)))).collect()
    assert found == [("a.example", 6, 1, 2, 3, 2 / 6)]


def test_requested_crawl_reaches_the_pages_of_the_stored_crawl(spark):
    requested = kj.crawl_by_fetching(spark, data_dir("odd"))
    reached = requested.where("cards > 0").select("job_id", "pagina", "url").collect()
    assert sorted(reached) == sorted(kj.crawl_paginated(spark, data_dir("odd")).select("job_id", "pagina", "url").collect())
    assert requested.where("html is null and (cards <> 0 or error is null and status is null)").count() == 0


REPORT_AFTER_LOADS_SQL = """
SELECT categoria, count(item), avg(valor), min(valor), max(valor) FROM loaded
GROUP BY categoria ORDER BY avg(valor) DESC NULLS LAST, categoria NULLS LAST"""
