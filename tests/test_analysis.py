"""Sketch bounds, near-duplicate join and title model against exact versions."""

import itertools
import math
import random
import re
from vitrina.sources.fetch import decode_body, fetch_pages

from .conftest import data_dir
from .oracle import duck

EDGE = re.compile(r"^[\s\x85\xa0  -     　]+|"
                  r"[\s\x85\xa0  -     　]+$")


def books(sf):
    return duck(data_dir(sf)).execute(
        "SELECT doc_id, item, valor, categoria FROM book_docs").fetchall()


def test_fetch_pages_keeps_status_body_and_error(spark, tmp_path):
    ok = tmp_path / "p.html"
    ok.write_bytes("<title>£5</title>".encode("utf-8"))
    urls = spark.createDataFrame([(ok.as_uri(),), ((tmp_path / "missing.html").as_uri(),), (None,)], "url STRING")
    got = {r.url: r for r in fetch_pages(urls, timeout=2).collect()}
    assert got[ok.as_uri()].html == "<title>£5</title>" and got[ok.as_uri()].error is None
    assert got[(tmp_path / "missing.html").as_uri()].html is None
    assert got[(tmp_path / "missing.html").as_uri()].error
    assert decode_body("£".encode("latin-1"), "text/html; charset=ISO-8859-1") == "£"
    assert decode_body("£".encode("utf-8"), "text/html") == "£"
