"""Fetching pages over HTTP as a distributed job.

URLs are hash-partitioned by host, so that few tasks own each host and can
keep to a polite delay between their requests; tasks fetch in parallel across
hosts.  Every URL yields one row: status (also for error pages, whose body
is kept), decoded body and transport error.  Bodies are decoded by the
declared charset, else UTF-8, so a pound sign never turns into ``Â£``.
"""

from __future__ import annotations

import time
import urllib.error
import urllib.request
from datetime import datetime, timezone
from email.message import Message

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina import ship_with_udfs
from vitrina.functions.values import url_host
from vitrina.session import shuffle_partitions

ship_with_udfs()

FETCH_SCHEMA = "url STRING, status INT, content_type STRING, fetched_at TIMESTAMP, html STRING, error STRING"
DEFAULT_AGENT = "Mozilla/5.0 (X11; Linux x86_64) vitrina/0.1"


def decode_body(body: bytes, content_type: str | None) -> str:
    charset = None
    if content_type:
        msg = Message()
        msg["content-type"] = content_type
        charset = msg.get_param("charset")
    for enc in (charset, "utf-8"):
        if enc:
            try:
                return body.decode(enc)
            except (LookupError, UnicodeDecodeError):
                continue
    return body.decode("utf-8", errors="replace")


def fetch_one(url: str, user_agent: str, timeout: float) -> dict:
    req = urllib.request.Request(url, headers={"User-Agent": user_agent})
    status, ctype, body, error = None, None, None, None
    try:
        with urllib.request.urlopen(req, timeout=timeout) as resp:
            status = getattr(resp, "status", None) or 200
            ctype = resp.headers.get("Content-Type")
            body = resp.read()
    except urllib.error.HTTPError as e:
        status, ctype = e.code, e.headers.get("Content-Type") if e.headers else None
        try:
            body = e.read()
        except Exception as broken:  # the error page's body broke off
            error = f"{type(broken).__name__}: {broken}"
    except Exception as e:  # transport failures become data, never a failed task
        error = f"{type(e).__name__}: {e}"
    html = decode_body(body, ctype) if body is not None else None
    return {"url": url, "status": status, "content_type": ctype,
            "fetched_at": datetime.now(timezone.utc), "html": html, "error": error}


def fetch_pages(urls: DataFrame, url_col: str = "url", user_agent: str = DEFAULT_AGENT,
                timeout: float = 10.0, delay: float = 0.0, partitions: int | None = None, lanes: int = 1) -> DataFrame:
    """Fetch every distinct url; one row per url with status, body and error.

    A host's urls are dealt over ``lanes`` tasks; each waits ``lanes`` times
    ``delay`` between requests, so the host sees the same rate.
    """
    distinct = urls.select(F.col(url_col).alias("url")).filter(F.col("url").isNotNull()).distinct()
    n = partitions or shuffle_partitions(urls.sparkSession)
    lane = F.pmod(F.xxhash64("url"), F.lit(lanes))
    by_host = distinct.repartition(n, url_host("url"), lane).sortWithinPartitions(url_host("url"))
    columns = ["url", "status", "content_type", "fetched_at", "html", "error"]

    def run(batches):
        for pdf in batches:
            for url in pdf["url"]:  # one body in memory at a time
                yield pd.DataFrame([fetch_one(url, user_agent, timeout)], columns=columns)
                if delay:
                    time.sleep(delay * lanes)

    return by_host.mapInPandas(run, FETCH_SCHEMA)
