"""Fetch-log jobs against plain-Python versions over the same pages."""

from collections import Counter, defaultdict
from urllib.parse import urlsplit

import pytest

from vitrina.functions.html import digest_page
from vitrina.plans import page_jobs as pj

from .conftest import data_dir
from .oracle import duck


def fetch_log(sf):
    return [dict(zip(["page_id", "url", "status", "content_type", "fetched_at", "html"], r)) for r in duck(
        data_dir(sf)).execute("SELECT page_id, url, status, content_type, fetched_at, html FROM catalog_pages").fetchall()]


def current(rows):
    best = {}
    for r in rows:
        k = (r["fetched_at"], r["page_id"])
        if r["url"] not in best or k > (best[r["url"]]["fetched_at"], best[r["url"]]["page_id"]):
            best[r["url"]] = r
    return {u: dict(r, d=digest_page(u, r["html"])) for u, r in best.items()}


def host(url):
    return urlsplit(url).hostname


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request):
    rows = fetch_log(request.param)
    return request.param, rows, current(rows)


def test_card_jobs(spark, case):
    sf, _, cur = case
    cards = [(u, p["page_id"], c) for u, p in cur.items() if p["d"] for c in p["d"]["cards"]]
    got = Counter(map(tuple, pj.extract_records(spark, data_dir(sf)).collect()))
    want = Counter((u, pid, c["card_pos"], c["title"], c["price_text"],
                    c["title"] is None or c["price_text"] is None) for u, pid, c in cards)
    assert got == want
    got = Counter(map(tuple, pj.explode_cards(spark, data_dir(sf)).collect()))
    assert got == Counter((u, pid, c["card_pos"], c["card_class"]) for u, pid, c in cards)
    got = Counter(map(tuple, pj.skipped_cards(spark, data_dir(sf)).collect()))
    assert got == Counter((u, c["card_pos"]) for u, _, c in cards
                          if not (c["has_link"] and c["price_text"] is not None))
    reasons = Counter()
    for u, _, c in cards:
        if not c["has_link"]:
            reasons[(host(u), "no_title_link")] += 1
        elif c["price_text"] is None:
            reasons[(host(u), "no_price")] += 1
    got = {(r.host, r.reason): r.cards for r in pj.bad_card_reasons(spark, data_dir(sf)).collect()}
    assert got == dict(reasons)


def test_page_level_jobs(spark, case):
    sf, rows, cur = case
    d = data_dir(sf)
    with_body = {u: p for u, p in cur.items() if p["d"] is not None}
    got = {r.url: (r.candidates, r.captured) for r in pj.extraction_counts(spark, d).collect()}
    assert got == {u: (len(p["d"]["cards"]), sum(1 for c in p["d"]["cards"] if c["has_link"] and c["price_text"] is not None))
                   for u, p in with_body.items()}
    got = {r.url: (r.status, r.has_next) for r in pj.require_cards(spark, d).collect()}
    assert got == {u: (p["status"], p["d"]["has_next_link"]) for u, p in with_body.items() if not p["d"]["cards"]}
    got = {r.url: r.next_url for r in pj.next_link(spark, d).collect()}
    assert got == {u: p["d"]["next_url"] for u, p in with_body.items()}
    got = {r.url: r.title for r in pj.page_titles_static(spark, d).collect()}
    assert got == {u: (p["d"]["title_static"] if p["d"] else None) for u, p in cur.items()}
    got = {r.url: r.title for r in pj.page_title_normalized(spark, d).collect()}
    assert got == {u: (p["d"]["title_text"] if p["d"] else None) for u, p in cur.items()}
    got = {r.url: (r.prices, r.bad_prices) for r in pj.mojibake_pages(spark, d).collect()}
    want = {}
    for u, p in with_body.items():
        bad = sum(1 for t in p["d"]["price_texts"] if "Â£" in t)
        if bad:
            want[u] = (len(p["d"]["price_texts"]), bad)
    assert got == want
    fetched = {r["url"] for r in rows}
    got = {(r.url, r.next_url) for r in pj.dead_next_links(spark, d).collect()}
    assert got == {(u, p["d"]["next_url"]) for u, p in with_body.items()
                   if p["d"]["next_url"] is not None and p["d"]["next_url"] not in fetched}


def test_refetch_price_changes(spark, case):
    sf, rows, _ = case
    by_url = defaultdict(list)
    for r in rows:
        if r["html"] is not None:
            by_url[r["url"]].append(r)
    want = set()
    for url, fetches in by_url.items():
        fetches.sort(key=lambda r: (r["fetched_at"], r["page_id"]))
        prev = None
        for f in fetches:
            cards = [c for c in digest_page(url, f["html"])["cards"]
                     if c["title_attr"] is not None and c["price_text"] is not None]
            counts = Counter(c["title_attr"] for c in cards)
            unique = {c["title_attr"]: c["price_text"] for c in cards if counts[c["title_attr"]] == 1}
            if prev is not None:
                for title, price in unique.items():
                    if title in prev and prev[title] != price:
                        want.add((url, f["page_id"], title, prev[title], price))
            prev = unique
    got = set(map(tuple, pj.refetch_price_changes(spark, data_dir(sf)).collect()))
    assert got == want


def test_skip_bad_cards_keeps_good_cards(spark, case):
    sf, _, cur = case
    want = Counter((u, c["card_pos"], c["title"], c["price_text"]) for u, p in cur.items() if p["d"]
                   for c in p["d"]["cards"] if c["has_link"] and c["price_text"] is not None)
    assert Counter(map(tuple, pj.skip_bad_cards(spark, data_dir(sf)).collect())) == want
