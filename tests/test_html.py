"""The page parser on small hand-written pages, including broken markup."""

import tracemalloc

import pyarrow as pa
import pytest

from vitrina.functions.html import digest_page, parse_html, resolve
from vitrina.functions.page_udf import _digest_batch

BASE = "https://shop.example/cat/a/page-2.html"


def card(inner: str, cls: str = "product_pod") -> str:
    return f'<li><article class="{cls}">{inner}</article></li>'


def page(*cards: str, nxt: str | None = None, title: str = "Cat | page") -> str:
    pager = f'<ul class="pager"><li class="next"><a href="{nxt}">next</a></li></ul>' if nxt else ""
    return (f"<!DOCTYPE html><html><head><title>{title}</title></head><body><ol>"
            + "".join(cards) + f"</ol>{pager}<script>var s = '</p>';</script></body></html>")


GOOD = '<h3><a href="x.html" title="Full &amp; title">Full ...</a></h3><p class="price_color">£1,234.50</p>'


def test_class_tokens_match_whole_words():
    d = digest_page(BASE, page(card(GOOD), card(GOOD, "product_pod destacado"),
                               card(GOOD, "product_pod_x"), card(GOOD, "x  product_pod\n")))
    assert [c["card_class"] for c in d["cards"]] == ["product_pod", "product_pod destacado",
                                                      "x  product_pod\n"]
    assert [c["card_pos"] for c in d["cards"]] == [0, 1, 2]


def test_title_comes_from_first_link_of_first_h3():
    second_h3 = '<h3>no link</h3><h3><a title="late">t</a></h3><p class="price_color">£2</p>'
    no_title = '<h3><a href="y">shown</a></h3><p class="price_color">£3</p>'
    d = digest_page(BASE, page(card(GOOD), card(second_h3), card(no_title)))
    titles = [(c["title"], c["has_link"], c["title_attr"]) for c in d["cards"]]
    assert titles == [("Full & title", True, "Full & title"), (None, False, None), ("", True, None)]


def test_price_text_is_rendered_first_price():
    two = '<h3><a title="a">a</a></h3><p class="price_color">  £<b>5</b>.00 \n</p><p class="price_color">£9</p>'
    empty = '<h3><a title="b">b</a></h3><p class="price_color"></p>'
    none = '<h3><a title="c">c</a></h3>'
    d = digest_page(BASE, page(card(two), card(empty), card(none)))
    assert [c["price_text"] for c in d["cards"]] == ["£5.00", "", None]
    assert d["price_texts"] == ["£5.00", "£9", ""]


def test_titles_static_and_normalized():
    d = digest_page(BASE, page(title="\n  Fantas&iacute;a |  Página 2 \n"))
    assert d["title_static"] == "\n  Fantasía |  Página 2 \n"
    assert d["title_text"] == "Fantasía | Página 2"
    hidden = "<html><head><!-- <title>no</title> --><script>'<title>no</title>'</script></head><body></body></html>"
    d = digest_page(BASE, hidden)
    assert d["title_static"] is None and d["title_text"] == ""
    d = digest_page(BASE, "<html><head><title></title></head></html>")
    assert d["title_static"] is None and d["title_text"] == ""
    d = digest_page(BASE, "<title>a <b>b</b> &lt;c&gt;</title>")
    assert d["title_static"] == "a <b>b</b> <c>"


def test_next_link_resolution():
    assert digest_page(BASE, page(nxt="page-3.html"))["next_url"] == "https://shop.example/cat/a/page-3.html"
    assert digest_page(BASE, page(nxt="../b/page-1.html"))["next_url"] == "https://shop.example/cat/b/page-1.html"
    assert digest_page(BASE, page(nxt="https://other.example/p.html"))["next_url"] == "https://other.example/p.html"
    assert digest_page(BASE, page(nxt="?p=3&amp;q=1"))["next_url"] == "https://shop.example/cat/a/page-2.html?p=3&q=1"
    none = digest_page(BASE, page())
    assert none["next_url"] is None and none["has_next_link"] is False
    first_without_link = ('<ul><li class="next">no link</li><li class="next"><a href="p9.html">n</a></li></ul>')
    d = digest_page(BASE, f"<html><body>{first_without_link}</body></html>")
    assert d["next_url"] is None and d["has_next_link"] is True
    assert resolve(BASE, "") == BASE


def test_truncated_and_unclosed_markup():
    cut = ("<html><head><title>t</title></head><body><ol>" + card(GOOD)
           + '<li><article class="product_pod"><h3><a title="t2">t</a></h3><p class="price_co')
    d = digest_page(BASE, cut)
    assert len(d["cards"]) == 2
    assert d["cards"][0]["price_text"] == "£1,234.50"
    assert d["cards"][1]["price_text"] is None
    not_found = "<html><head><title>404</title></head><body><h1>No</h1><p>gone<p>later</body></html>"
    d = digest_page(BASE, not_found)
    assert d["cards"] == [] and d["title_static"] == "404"


def test_implied_paragraph_end_does_not_swallow_cards():
    html = ('<div><p class="price_color">£1<div class="product_pod"><h3><a title="t">t</a></h3>'
            '<p class="price_color">£2</p></div></div>')
    d = digest_page(BASE, html)
    assert d["price_texts"] == ["£1", "£2"]
    assert d["cards"][0]["price_text"] == "£2"


def test_null_body_has_no_digest():
    assert digest_page(BASE, None) is None
    root = parse_html("")
    assert root.children == []


@pytest.mark.parametrize("markup, href", [
    ('<a href="p2.html?p=2&region=3">', "p2.html?p=2&region=3"),
    ('<a href="a?x=1&amp;copy=2&copyx&lt">', "a?x=1&copy=2&copyx<"),
    ("<a title=Bob's href=q.html>", "q.html"),
])
def test_links_survive_bare_references_and_apostrophes(markup, href):
    assert parse_html(f"{markup}next</a>").find("a").attrs["href"] == href


def test_a_cut_tag_of_any_length_is_dropped():
    doc = parse_html('<p class="price_color">£5.00<a title="' + "x" * 5000)
    assert doc.find(cls="price_color").rendered_text() == "£5.00"


def test_deep_nesting_takes_time_in_line_with_size():
    import time
    start = time.monotonic()
    doc = parse_html("<div>" * 200_000 + "end")
    assert len(doc.nodes) == 200_000 and doc.find(cls="missing") is None
    assert digest_page(BASE, "<p>" * 100_000 + "<b>" * 100_000)["cards"] == []
    # Searching all open elements for each tag would take many minutes.
    assert time.monotonic() - start < 60


def test_parsing_many_pages_holds_few_at_once():
    # Made-up pages with cards.
    card = "<article class='product_pod'><h3><a title='{0}' href='x'>{0}</a></h3><p class='price_color'>£{0}</p></article>"
    htmls = pa.array(["".join(card.format(i * 10 + j) for j in range(10)) for i in range(1500)] + [None])
    urls = pa.array([f"http://a/{i}" for i in range(1501)])
    _digest_batch(urls[:1], htmls[:1])
    tracemalloc.start()
    found = _digest_batch(urls, htmls)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found[1499]["cards"][9]["title"].as_py() == "14999" and len(found) == 1501 and len(_digest_batch(urls[:0], htmls[:0])) == 0
    assert peak < 4_000_000
