"""Crawl jobs against the plain-Python walker, on built pages and on the tables."""

import os
from collections import Counter
from datetime import datetime, timedelta

import duckdb
import pytest

from vitrina.plans import crawl_jobs as kj
from vitrina.plans import page_jobs as pj

from . import brute
from .conftest import data_dir

T0 = datetime(2026, 1, 5, 8, 0, 0)


def render(cards, nxt=None):
    """A catalogue page in the shape the shop serves (markup made up for tests)."""
    body = []
    for title, price in cards:
        h3 = f'<h3><a href="b.html" title="{title}">{title[:5]}...</a></h3>' if title is not None else "<h3>x</h3>"
        p = f'<p class="price_color">{price}</p>' if price is not None else ""
        body.append(f'<li><article class="product_pod">{h3}{p}</article></li>')
    pager = f'<ul class="pager"><li class="next"><a href="{nxt}">next</a></li></ul>' if nxt else ""
    return f"<html><head><title>c</title></head><body><ol>{''.join(body)}</ol>{pager}</body></html>"


def fixture_tables(spark, folder):
    S = "https://s.example/c/"
    pages = [
        # url, html, minutes after T0, page_id
        (S + "a1.html", render([("A one", "£1.00"), ("A two", "£2.00")], "a2.html"), 1, 1),
        (S + "a2.html", render([("A three", "£3"), (None, "£4"), ("A five", "N/A")], "a3.html"), 2, 2),
        (S + "a3.html", render([("A six", "£1,006.50")], "a4.html"), 3, 3),
        (S + "a4.html", render([("A seven", "£7")]), 4, 4),
        (S + "b1.html", render([("B one", "£5")], "b2.html"), 5, 5),
        (S + "b2.html", render([], "b3.html"), 6, 6),
        (S + "b3.html", render([("B three", "£6")]), 7, 7),
        (S + "c1.html", render([("C one", "12,50")], "c1.html"), 8, 8),
        (S + "d1.html", render([("D one", "$5.00")], "d2.html"), 9, 9),
        (S + "d2.html", render([("D two", "Â£5.00")], "../c/d1.html"), 10, 10),
        (S + "e1.html", render([("E one", "£1")], "gone.html"), 11, 11),
        (S + "f1.html", render([("F one", "£1")], "f2.html"), 12, 12),
        (S + "f2.html", None, 13, 13),
        # refetched: the later fetch arrives with a smaller page_id and wins
        (S + "g1.html", render([("G old", "£1")], "a1.html"), 14, 20),
        (S + "g1.html", render([("G new", "£2"), ("G two", None)]), 30, 15),
    ]
    rows = [(pid, url, 200 if html else None, "text/html" if html else None,
             T0 + timedelta(minutes=m), html, None if html else "timeout") for url, html, m, pid in pages]
    spark.createDataFrame(rows, "page_id BIGINT, url STRING, status INT, content_type STRING, "
                          "fetched_at TIMESTAMP, html STRING, error STRING") \
        .write.mode("overwrite").parquet(os.path.join(folder, "catalog_pages.parquet"))
    jobs = [(1, S + "a1.html", "Cat", "G1"), (2, S + "a1.html", "Other ", "G2"), (3, S + "b1.html", None, "G1"),
            (4, S + "c1.html", "Cat", None), (5, S + "d1.html", "Cat", "G3"), (6, S + "e1.html", "X", "G3"),
            (7, S + "f1.html", "X", "G3"), (8, S + "g1.html", "Y", "G4"), (9, S + "never.html", "Z", "G4")]
    spark.createDataFrame([(j, u, c, g, T0) for j, u, c, g in jobs],
                          "job_id BIGINT, url STRING, categoria STRING, grupo STRING, added_at TIMESTAMP") \
        .write.mode("overwrite").parquet(os.path.join(folder, "crawl_jobs.parquet"))


def load_python(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    fetches = [dict(zip(["page_id", "url", "fetched_at", "html"], r)) for r in con.execute(
        f"SELECT page_id, url, fetched_at, html FROM read_parquet('{_glob(folder, 'catalog_pages')}')").fetchall()]
    jobs = [dict(zip(["job_id", "url", "categoria", "grupo"], r)) for r in con.execute(
        f"SELECT job_id, url, categoria, grupo FROM read_parquet('{_glob(folder, 'crawl_jobs')}')").fetchall()]
    return jobs, brute.current_pages(fetches)


def _glob(folder, name):
    path = os.path.join(folder, f"{name}.parquet")
    return path + "/*.parquet" if os.path.isdir(path) else path


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("pages"))
    fixture_tables(spark, folder)
    return folder


FOLDERS = ["built", "sf0.01", "odd"]


@pytest.fixture(params=FOLDERS)
def folder(request, built):
    return built if request.param == "built" else data_dir(request.param)


def test_crawl_paginated(spark, folder):
    jobs, cur = load_python(folder)
    want = Counter(brute.crawl(jobs, cur))
    got = Counter(tuple(r) for r in kj.crawl_paginated(spark, folder)
                  .select("job_id", "pagina", "url", "page_id").collect())
    assert got == want


def test_category_load_skips_bad_cards(spark, folder):
    jobs, cur = load_python(folder)
    want = Counter((c["job_id"], c["pagina"], c["card_pos"], c["title"], c["price_text"],
                    brute.lenient(c["price_text"])) for c in brute.crawl_cards(jobs, cur) if brute.good(c))
    got = Counter(tuple(r) for r in kj.category_load(spark, folder)
                  .select("job_id", "pagina", "card_pos", "item", "precio", "valor").collect())
    assert got == want


def test_stop_at_first_bad_card(spark, folder):
    jobs, cur = load_python(folder)
    want = Counter((c["job_id"], c["pagina"], c["card_pos"], c["title"], c["price_text"])
                   for c in brute.stop_at_first_bad(brute.crawl_cards(jobs, cur)))
    got = Counter(tuple(r) for r in kj.stop_at_first_bad_card(spark, folder).collect())
    assert got == want


def test_chains(spark, folder):
    jobs, cur = load_python(folder)
    walks = {j["job_id"]: brute.chain(cur, j["url"]) for j in jobs}
    got = {r.job_id: (r.chain_pages, r.ends) for r in kj.chain_lengths(spark, folder).collect()}
    assert got == {k: (w[0], w[1]) for k, w in walks.items()}
    got = {r.job_id: (r.cycle_url, r.cycle_length) for r in kj.chain_cycles(spark, folder).collect()}
    assert got == {k: (w[2], w[3]) for k, w in walks.items() if w[1] == "cycle"}
    depth, reach = {}, {}
    for k, w in walks.items():
        for url, step in w[4]:
            depth[url] = min(depth.get(url, step), step)
            reach.setdefault(url, set()).add(k)
    got = {r.url: (r.depth, r.jobs) for r in kj.reachable_pages(spark, folder).collect()}
    assert got == {u: (depth[u], len(reach[u])) for u in depth}


def test_job_summary_and_load_tallies(spark, folder):
    jobs, cur = load_python(folder)
    cards = brute.crawl_cards(jobs, cur)
    pages = Counter(j for j, *_ in brute.crawl(jobs, cur))
    summary = {r.job_id: tuple(r)[1:] for r in kj.job_crawl_summary(spark, folder).collect()}
    for j in jobs:
        mine = [c for c in cards if c["job_id"] == j["job_id"]]
        recs = [c for c in mine if brute.good(c)]
        loaded = sum(1 for c in recs if brute.lenient(c["price_text"]) is not None)
        assert summary[j["job_id"]] == (pages[j["job_id"]], len(mine), len(recs), loaded, len(recs) - loaded)
    tally = kj.load_summary(spark, folder).first()
    recs = [c for c in cards if brute.good(c)]
    ok = sum(1 for c in recs if brute.lenient(c["price_text"]) is not None)
    assert (tally.succeeded, tally.failed) == (ok, len(recs) - ok)


def test_built_fixture_expectations(spark, built):
    rows = {r.job_id: (r.chain_pages, r.ends) for r in kj.chain_lengths(spark, built).collect()}
    assert rows == {1: (4, "last"), 2: (4, "last"), 3: (1, "empty"), 4: (1, "cycle"), 5: (2, "cycle"),
                    6: (1, "missing"), 7: (1, "failed"), 8: (1, "last"), 9: (0, "missing")}
    pages = sorted((r.job_id, r.pagina) for r in kj.crawl_paginated(spark, built).collect())
    assert [p for p in pages if p[0] == 4] == [(4, 1), (4, 2), (4, 3)]
    assert [p for p in pages if p[0] == 1] == [(1, 1), (1, 2), (1, 3)]
    kept = sorted((r.job_id, r.pagina, r.card_pos) for r in kj.stop_at_first_bad_card(spark, built).collect()
                  if r.job_id == 1)
    assert kept == [(1, 1, 0), (1, 1, 1), (1, 2, 0)]
    dead = {(r.url, r.next_url) for r in pj.dead_next_links(spark, built).collect()}
    assert dead == {("https://s.example/c/e1.html", "https://s.example/c/gone.html")}


def test_strict_prices_fail_the_job(spark, built):
    with pytest.raises(Exception, match="price does not convert"):
        kj.catalog_prices_strict(spark, built).collect()
    with pytest.raises(Exception, match="price does not convert"):
        kj.catalog_prices_strict(spark, built).count()


def test_strict_prices_on_clean_pages(spark, tmp_path):
    folder = str(tmp_path)
    S = "https://s.example/c/"
    rows = [(1, S + "p1.html", 200, "text/html", T0, render([("One", "£1.50"), ("Two", " £007 ")], "p2.html"), None),
            (2, S + "p2.html", 200, "text/html", T0, render([("Three", "-£3.00"), ("Four", "1e3")]), None)]
    spark.createDataFrame(rows, "page_id BIGINT, url STRING, status INT, content_type STRING, "
                          "fetched_at TIMESTAMP, html STRING, error STRING") \
        .write.parquet(os.path.join(folder, "catalog_pages.parquet"))
    spark.createDataFrame([(7, S + "p1.html", "c", "g", T0)],
                          "job_id BIGINT, url STRING, categoria STRING, grupo STRING, added_at TIMESTAMP") \
        .write.parquet(os.path.join(folder, "crawl_jobs.parquet"))
    got = sorted(tuple(r) for r in kj.catalog_prices_strict(spark, folder).collect())
    assert got == [(7, 1, 0, "One", 1.5, "Capturado via Selenium"), (7, 1, 1, "Two", 7.0, "Capturado via Selenium"),
                   (7, 2, 0, "Three", -3.0, "Capturado via Selenium"), (7, 2, 1, "Four", 1000.0, "Capturado via Selenium")]


def test_loads_write_collection_rejects_and_skipped(spark, built, tmp_path):
    from vitrina.sources.collections import Store, read_collection
    jobs, cur = load_python(built)
    cards = brute.crawl_cards(jobs, cur)
    good = [c for c in cards if brute.good(c)]
    ok = [c for c in good if brute.lenient(c["price_text"]) is not None]
    store = Store("parquet", str(tmp_path / "store"))
    run = kj.Crawl(spark, built)
    _, result = kj.load_category(run, store)
    assert (result.succeeded, result.failed) == (len(ok), len(good) - len(ok))
    books = read_collection(spark, store, "book_docs")
    assert books.columns == ["item", "valor", "categoria", "pagina", "grupo", "fecha_captura"]
    assert books.count() == len(ok)
    rejects = read_collection(spark, store, "book_docs_rejects").collect()
    assert sorted(r.precio for r in rejects) == sorted(c["price_text"] for c in good
                                                        if brute.lenient(c["price_text"]) is None)
    skipped = spark.read.parquet(str(tmp_path / "store" / "skipped_cards")).count()
    assert skipped == len(cards) - len(good)
    kj.load_category(kj.Crawl(spark, built), store)
    assert read_collection(spark, store, "book_docs").count() == 2 * len(ok)
    _, scraped = kj.load_catalog(kj.Crawl(spark, built), store)
    kept = brute.stop_at_first_bad(cards)
    assert scraped.succeeded + scraped.failed == len(kept)
    assert read_collection(spark, store, "scrape_docs").columns == ["identificador", "valor", "fecha_captura", "grupo"]
