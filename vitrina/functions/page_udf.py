"""The Arrow-batched page parser as a Spark column function.

``page_digest(url, html)`` parses each page once in a Python worker and
returns a compact struct (titles, next link, price texts, product cards).
Jobs select what they need from it with native expressions; the HTML column
can be dropped right after, before any shuffle.  The UDF works on Arrow
arrays directly, so the nested card structs are built by Arrow, a few pages
at a time, rather than through a pandas frame.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vitrina import ship_with_udfs
from vitrina.functions.html import digest_page

ship_with_udfs()

CARD = T.StructType([
    T.StructField("card_pos", T.IntegerType()),
    T.StructField("card_class", T.StringType()),
    T.StructField("has_h3", T.BooleanType()),
    T.StructField("has_link", T.BooleanType()),
    T.StructField("title", T.StringType()),
    T.StructField("title_attr", T.StringType()),
    T.StructField("name_text", T.StringType()),
    T.StructField("price_text", T.StringType()),
])

DIGEST = T.StructType([
    T.StructField("title_static", T.StringType()),
    T.StructField("title_text", T.StringType()),
    T.StructField("next_href", T.StringType()),
    T.StructField("next_url", T.StringType()),
    T.StructField("has_next_link", T.BooleanType()),
    T.StructField("price_texts", T.ArrayType(T.StringType())),
    T.StructField("cards", T.ArrayType(CARD)),
])

_ARROW_DIGEST = pa.struct([
    pa.field("title_static", pa.string()),
    pa.field("title_text", pa.string()),
    pa.field("next_href", pa.string()),
    pa.field("next_url", pa.string()),
    pa.field("has_next_link", pa.bool_()),
    pa.field("price_texts", pa.list_(pa.string())),
    pa.field("cards", pa.list_(pa.struct([
        pa.field("card_pos", pa.int32()),
        pa.field("card_class", pa.string()),
        pa.field("has_h3", pa.bool_()),
        pa.field("has_link", pa.bool_()),
        pa.field("title", pa.string()),
        pa.field("title_attr", pa.string()),
        pa.field("name_text", pa.string()),
        pa.field("price_text", pa.string()),
    ]))),
])


#: Pages held as Python objects at once.
PAGES = 64


def _digest_batch(urls: pa.Array, htmls: pa.Array) -> pa.Array:
    parts = [pa.array([digest_page(url, html) for url, html in zip(urls.slice(i, PAGES).to_pylist(), htmls.slice(i, PAGES).to_pylist())], type=_ARROW_DIGEST)
             for i in range(0, len(urls), PAGES)]
    return pa.concat_arrays(parts) if parts else pa.array([], type=_ARROW_DIGEST)


# Marked non-deterministic so that filters Spark infers downstream (for
# example from an explode of the cards) never make it parse a page twice.
_page_digest_udf = F.arrow_udf(_digest_batch, DIGEST).asNondeterministic()


def page_digest(url: Column | str = "url", html: Column | str = "html") -> Column:
    """Struct column ``DIGEST`` for each page; fields are null for a null body."""
    url = F.col(url) if isinstance(url, str) else url
    html = F.col(html) if isinstance(html, str) else html
    return _page_digest_udf(url, html)
