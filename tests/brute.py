"""Plain-Python reference versions of the crawl jobs, for comparison.

They walk pages one by one with dictionaries, the way a single-machine
scraper would, using the same page parser as the Spark jobs.
"""

from __future__ import annotations

import math
import re

from vitrina.functions.html import digest_page

PATTERN = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")
EDGE = re.compile(r"^[\s\x85\xa0  -     　]+|"
                  r"[\s\x85\xa0  -     　]+$")


def lenient(text):
    if text is None:
        return None
    t = EDGE.sub("", text.replace("£", "").replace(",", ""))
    if not PATTERN.fullmatch(t):
        return None
    v = float(t)
    return v if math.isfinite(v) else None


def current_pages(fetches):
    """fetches: iterable of dicts with page_id, url, fetched_at, html."""
    best = {}
    for f in fetches:
        k = (f["fetched_at"], f["page_id"])
        if f["url"] not in best or k > (best[f["url"]]["fetched_at"], best[f["url"]]["page_id"]):
            best[f["url"]] = f
    out = {}
    for url, f in best.items():
        d = digest_page(url, f["html"])
        out[url] = dict(f, d=d)
    return out


def usable(cur, url):
    p = cur.get(url)
    return p is not None and p["d"] is not None and len(p["d"]["cards"]) > 0


def crawl(jobs, cur, max_pages=3):
    rows = []
    for j in jobs:
        url = j["url"]
        for k in range(1, max_pages + 1):
            if url is None or not usable(cur, url):
                break
            rows.append((j["job_id"], k, url, cur[url]["page_id"]))
            url = cur[url]["d"]["next_url"]
    return rows


def crawl_cards(jobs, cur, max_pages=3):
    out = []
    by_id = {j["job_id"]: j for j in jobs}
    for job_id, k, url, page_id in crawl(jobs, cur, max_pages):
        for c in cur[url]["d"]["cards"]:
            out.append(dict(c, job_id=job_id, pagina=k, url=url, page_id=page_id,
                            fetched_at=cur[url]["fetched_at"], **{
                                "categoria": by_id[job_id]["categoria"], "grupo": by_id[job_id]["grupo"]}))
    return out


def good(c):
    return c["has_link"] and c["price_text"] is not None


def stop_at_first_bad(cards):
    out, stopped = [], set()
    for c in sorted(cards, key=lambda c: (c["job_id"], c["pagina"], c["card_pos"])):
        if c["job_id"] in stopped:
            continue
        if not good(c):
            stopped.add(c["job_id"])
            continue
        out.append(c)
    return out


def chain(cur, start):
    """Unlimited walk: (chain_pages, ends, cycle_url, cycle_length, visits)."""
    visited, visits, url = [], [], start
    while True:
        p = cur.get(url)
        if p is None:
            return len(visited), "missing", None, None, visits
        visits.append((url, len(visited) + 1))
        if p["d"] is None:
            return len(visited), "failed", None, None, visits
        if not p["d"]["cards"]:
            return len(visited), "empty", None, None, visits
        visited.append(url)
        nxt = p["d"]["next_url"]
        if nxt is None:
            return len(visited), "last", None, None, visits
        if nxt in visited:
            return len(visited), "cycle", nxt, len(visited) - visited.index(nxt), visits
        url = nxt
