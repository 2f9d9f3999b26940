"""Reading catalogue pages: a small HTML tree builder and the page digest.

This is the per-row helper behind the page-parsing UDF.  It tokenizes with
one compiled regular expression and builds an element tree with the browser
rules that matter for catalogue markup: void elements, implied ends of
``p``, ``li``, ``dd``/``dt`` and headings, raw-text ``script``/``style``,
escapable raw-text ``title``/``textarea``, comments and declarations that are
not elements, and documents cut off mid-tag.  Class selectors match whole
class tokens.

``digest_page`` reduces one page to the few values every job needs (titles,
the next link, price texts and one small struct per product card), so the
HTML itself never travels past the parse.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html import unescape
from html.entities import html5
from urllib.parse import urljoin

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Start tags that close an open <p>.
CLOSES_P = frozenset((
    "address article aside blockquote center details dialog dir div dl fieldset figcaption "
    "figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li listing main menu nav ol p pre "
    "section summary table ul dd dt").split())
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
# Elements that bound the search for an open element to close.
SCOPE = frozenset(("applet", "caption", "html", "table", "td", "th", "marquee", "object",
                   "template", "button"))
LISTS = frozenset(("ol", "ul"))
# Elements whose text is not rendered.
HIDDEN = frozenset(("script", "style", "template", "noscript", "head"))
# Elements rendered on a line of their own.
BLOCK = CLOSES_P | {"br", "tr", "td", "th", "option"}
# Elements whose content is text up to their own end tag; entities are
# decoded in title and textarea but not in script and style.
RAW_TEXT = frozenset(("script", "style"))
ESCAPABLE_RAW_TEXT = frozenset(("title", "textarea"))

_ASCII_WS = re.compile(r"[ \t\n\f\r]+")
_CLASS = re.compile("class", re.I)
# One markup token: a comment (an unterminated one runs to the end), a
# declaration or processing instruction, an end tag, a start tag whose
# attribute values may hold a quoted ">" (a quote opens only after "="), or a
# tag that the end of the document cuts off, however long.
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)"
    r"|<[!?][^>]*>?"
    r"|</([A-Za-z][^\t\n\f\r />]*)[^>]*>"
    r"|<([A-Za-z][^\t\n\f\r />]*)((?:[^>=]|=[\t\n\f\r ]*(?:\"[^\"]*\"|'[^']*')?)*+)>"
    r"|</?[A-Za-z][^>]*\Z",
    re.S)
_ATTR = re.compile(r"([^\t\n\f\r /=>][^\t\n\f\r /=>]*)(?:[\t\n\f\r ]*=[\t\n\f\r ]*"
                   r"(\"[^\"]*\"|'[^']*'|[^\t\n\f\r >]+))?")
_RAW_END = {tag: re.compile(r"</%s(?=[\t\n\f\r />]|\Z)" % tag, re.I)
            for tag in RAW_TEXT | ESCAPABLE_RAW_TEXT}


class Node:
    """An element.  ``nodes`` holds all elements of the page in document order;
    this one's descendants follow it there, up to place ``last``."""

    __slots__ = ("tag", "raw", "children", "parent", "nodes", "place", "last", "_attrs")

    def __init__(self, tag: str, raw: str, parent: "Node | None", nodes: "list[Node]"):
        self.tag = tag
        self.raw = raw
        self.children: list = []
        self.parent = parent
        self.nodes = nodes
        self.place = self.last = len(nodes) if parent else -1
        self._attrs = None

    @property
    def attrs(self) -> dict:
        if self._attrs is None:
            self._attrs = _attributes(self.raw)
        return self._attrs

    def classes(self) -> list[str]:
        value = self.attrs.get("class") if _CLASS.search(self.raw) else None
        return _ASCII_WS.split(value.strip(" \t\n\f\r")) if value else []

    def has_class(self, token: str) -> bool:
        return token in self.classes()

    def iter(self) -> "list[Node]":
        """Descendant elements in document order (pre-order), not self."""
        return self.nodes[self.place + 1:self.last + 1]

    def find(self, tag: str | None = None, cls: str | None = None) -> "Node | None":
        for place in range(self.place + 1, self.last + 1):
            node = self.nodes[place]
            if (tag is None or node.tag == tag) and (cls is None or node.has_class(cls)):
                return node
        return None

    def first_of(self, places: list[int]) -> "Node | None":
        """The first descendant whose place is among the ascending ``places``."""
        i = bisect_right(places, self.place)
        return self.nodes[places[i]] if i < len(places) and places[i] <= self.last else None

    def raw_text(self) -> str:
        parts: list[str] = []
        stack: list = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            else:
                stack.extend(reversed(item.children))
        return "".join(parts)

    def rendered_text(self) -> str:
        """Visible text: hidden elements skipped, white space collapsed, trimmed."""
        parts: list[str] = []
        stack: list = list(reversed(self.children))
        while stack:
            item = stack.pop()
            if isinstance(item, str):
                parts.append(item)
            elif item.tag not in HIDDEN:
                if item.tag in BLOCK:
                    parts.append(" ")
                    stack.append(" ")
                stack.extend(reversed(item.children))
        return " ".join("".join(parts).split())


class _TreeBuilder:
    """Builds the element tree from start tags, end tags and text.

    ``open`` has the depths of the open elements of each tag, so finding one
    takes the same time at any depth.  Under "/scope" and "/list" are those that
    bound a search.
    """

    def __init__(self):
        self.nodes: list[Node] = []
        self.root = Node("#document", "", None, self.nodes)
        self.stack = [self.root]
        self.open: defaultdict[str, list[int]] = defaultdict(lambda: [0])

    def _close_in_scope(self, tag: str, *bounds: str) -> None:
        depth = self.open[tag][-1]
        if depth and all(depth > self.open[bound][-1] for bound in bounds):
            self.close(depth)

    def close(self, depth: int) -> None:
        """End all open elements from ``depth`` on."""
        last = len(self.nodes) - 1
        for node in self.stack[depth:]:
            node.last = last
            self.open[node.tag].pop()
            if node.tag in SCOPE:
                self.open["/scope"].pop()
            elif node.tag in LISTS:
                self.open["/list"].pop()
        del self.stack[depth:]

    def start(self, tag: str, raw: str) -> None:
        if tag in CLOSES_P:
            self._close_in_scope("p", "/scope")
        if tag == "li":
            self._close_in_scope("li", "/scope", "/list")
        elif tag in ("dd", "dt"):
            self._close_in_scope("dd", "/scope")
            self._close_in_scope("dt", "/scope")
        elif tag in HEADINGS and self.stack[-1].tag in HEADINGS:
            self.close(len(self.stack) - 1)
        elif tag == "a":
            self._close_in_scope("a", "/scope")
        node = Node(tag, raw, self.stack[-1], self.nodes)
        self.nodes.append(node)
        self.stack[-1].children.append(node)
        if tag not in VOID:
            self.open[tag].append(len(self.stack))
            if tag in SCOPE:
                self.open["/scope"].append(len(self.stack))
            elif tag in LISTS:
                self.open["/list"].append(len(self.stack))
            self.stack.append(node)

    def end(self, tag: str) -> None:
        if depth := self.open[tag][-1]:
            self.close(depth)

    def text(self, data: str) -> None:
        if data:
            self.stack[-1].children.append(data)


def _decode(text: str) -> str:
    return unescape(text) if "&" in text else text


# In attribute values a named reference without ";" stays as written if "=", a
# letter or a digit follows: "?p=2&region=3" holds no registered sign.
_BARE_REFERENCE = re.compile(r"&(?P<name>[A-Za-z][A-Za-z0-9]*)(?![A-Za-z0-9;])")


def _decode_attribute(value: str) -> str:
    if "&" not in value:
        return value

    def kept(found: re.Match) -> str:
        followed = value[found.end():found.end() + 1] == "="
        return f"&amp;{found['name']}" if followed or found["name"] not in html5 else found[0]
    return unescape(_BARE_REFERENCE.sub(kept, value))


def _attributes(raw: str) -> dict:
    attrs: dict = {}
    if not raw or raw.isspace():
        return attrs
    for name, value in _ATTR.findall(raw):
        name = name.lower()
        if name in attrs:
            continue
        if value[:1] in ("\"", "'"):
            value = value[1:-1]
        attrs[name] = _decode_attribute(value)
    return attrs


def parse_html(html: str) -> Node:
    """Parse a document as far as it goes and return the document node."""
    builder = _TreeBuilder()
    pos, size = 0, len(html)
    while pos < size:
        m = _TOKEN.search(html, pos)
        if m is None:
            builder.text(_decode(html[pos:]))
            break
        if m.start() > pos:
            builder.text(_decode(html[pos:m.start()]))
        pos = m.end()
        end_tag, start_tag, attributes = m.groups()
        if end_tag:
            builder.end(end_tag.lower())
        elif start_tag:
            tag = start_tag.lower()
            builder.start(tag, attributes)
            if tag in _RAW_END:
                close = _RAW_END[tag].search(html, pos)
                stop = close.start() if close else size
                body = html[pos:stop]
                builder.text(body if tag in RAW_TEXT else _decode(body))
                pos = stop
    builder.close(0)
    return builder.root


def resolve(base: str | None, href: str | None) -> str | None:
    """Resolve a link against its page URL by standard reference resolution."""
    if href is None:
        return None
    href = href.strip(" \t\n\f\r")
    if base is None:
        return href
    try:
        return urljoin(base, href)
    except ValueError:
        return None


def read_card(card: Node, pos: int, headings: list[int], links: list[int], prices: list[int]) -> dict:
    """One product card: title link, price and name texts, and what is missing.

    The lists have the places of all h3, links and price elements of the page.
    """
    h3 = card.first_of(headings)
    link = h3.first_of(links) if h3 is not None else None
    price = card.first_of(prices)
    return {
        "card_pos": pos,
        "card_class": card.attrs.get("class", ""),
        "has_h3": h3 is not None,
        "has_link": link is not None,
        "title": link.attrs.get("title", "") if link is not None else None,
        "title_attr": link.attrs.get("title") if link is not None else None,
        "name_text": h3.rendered_text() if h3 is not None else None,
        "price_text": price.rendered_text() if price is not None else None,
    }


def digest_page(url: str | None, html: str | None, container: str = "product_pod",
                price: str = "price_color", pager: str = "next") -> dict | None:
    """Everything the jobs read from one page, or None for a missing body."""
    if html is None:
        return None
    doc = parse_html(html)
    title = doc.find("title")
    title_raw = title.raw_text() if title is not None else None
    first_next = None
    has_next_link = False
    prices: list[int] = []
    cards: list[Node] = []
    for node in doc.nodes:
        if not node.raw:
            continue
        classes = node.classes()
        if container in classes:
            cards.append(node)
        if price in classes:
            prices.append(node.place)
        if node.tag == "li" and pager in classes:
            link = node.find("a")
            if first_next is None:
                first_next = (link.attrs.get("href") if link is not None else None, )
            if link is not None:
                has_next_link = True
    headings, links = ([node.place for node in doc.nodes if node.tag == tag] for tag in ("h3", "a"))
    next_href = first_next[0] if first_next else None
    return {
        "title_static": title_raw if title_raw else None,
        "title_text": " ".join(title_raw.split()) if title_raw else "",
        "next_href": next_href,
        "next_url": resolve(url, next_href),
        "has_next_link": has_next_link,
        "price_texts": [doc.nodes[place].rendered_text() for place in prices],
        "cards": [read_card(card, pos, headings, links, prices) for pos, card in enumerate(cards)],
    }
