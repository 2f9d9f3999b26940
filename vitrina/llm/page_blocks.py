"""Text blocks of web pages with what surrounds them, and labelled pages."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from random import Random
from typing import NamedTuple

from vitrina import worker_cache

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(?P<close>/?)(?P<name>[a-zA-Z][^\s/>]*)(?P<attributes>(?:[^>=]|=\s*(?:"[^"]*"|'[^']*')?)*+)>
    | <[!?][^>]*(?:>|\Z) | </?[a-zA-Z][^>]*\Z""", re.S | re.X)
_LABELS = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
_WORDS = re.compile(r"[a-z]+")
_SPACE = re.compile(r"\s+")

#: Elements whose content is not page text.
HIDDEN = frozenset("script style noscript template title textarea iframe svg object select".split())
EMPTY = frozenset("area base br col embed hr img input link meta source track wbr".split())
#: Elements that begin and end a block of text.
BLOCKS = frozenset("""
html head body address article aside blockquote button caption dd details dialog div dl dt fieldset figcaption figure
footer form h1 h2 h3 h4 h5 h6 header hr label legend li main menu nav ol option p pre section summary table tbody td
tfoot th thead tr ul
""".split())
#: An opening tag closes open ones of the same group, up to their container.
_CLOSES = {name: group for group in (frozenset({"li"}), frozenset({"dt", "dd"}), frozenset({"tr"}), frozenset({"td", "th"}),
                                     frozenset({"option"})) for name in group}
_CONTAINERS = frozenset("ul ol menu dl table".split())


class Block(NamedTuple):
    """A block's text and features."""

    text: str
    features: tuple[str, ...]


#: Elements that say what they hold, as others do by class, id or role.
_TELLING = frozenset("article main nav aside header footer form dialog".split())


@worker_cache(50_000)
def _inside(outer: tuple[str, ...], name: str, attributes: str) -> tuple[str, ...]:
    """Features of everything in an element: the tags and labels around it, its
    tag with its parent's, and what the innermost telling element says.

    Labels are the words of class, id and role.
    """
    parent = next((feature[4:] for feature in reversed(outer) if feature.startswith("tag:")), "")
    labels = [word for found in _LABELS.findall(attributes)
              for word in _WORDS.findall(re.sub(r"([a-z])([A-Z])", r"\1 \2", "".join(found)).lower())]
    telling = [f"in:{word}" for word in [name] * (name in _TELLING) + labels]
    kept = [feature for feature in outer if feature != f"tag:{name}" and not (telling and feature.startswith("in:"))]
    return tuple(dict.fromkeys([*kept, *telling, *(f"label:{word}" for word in labels), f"{parent}>{name}", f"tag:{name}"]))


def _text_features(text: str, linked: int) -> tuple[str, ...]:
    words = text.count(" ") + 1
    return (f"words:{0 if words < 4 else 1 if words < 12 else 2 if words < 40 else 3}", f"links:{2 * linked > len(text)}",
            f"stop:{text[-1] in '.!?'}", f"rights:{'©' in text}")


def page_blocks(html: str) -> list[Block]:
    """The blocks of a page in order, references decoded, white space single.

    Comments, hidden elements and an unfinished tag at the end are left out.
    """
    blocks: list[Block] = []
    stack: list[tuple[str, tuple[str, ...]]] = [("", ())]
    #: Depths of the open elements of each name.
    opened: defaultdict[str, list[int]] = defaultdict(lambda: [0])
    parts: list[str] = []
    linked = at = 0

    def innermost(names: frozenset[str]) -> int:
        return max(opened[name][-1] for name in names)

    def close_block() -> None:
        nonlocal linked
        if parts and (text := _SPACE.sub(" ", unescape("".join(parts))).strip()):
            blocks.append(Block(text, stack[-1][1] + _text_features(text, linked)))
        parts.clear()
        linked = 0

    def pop_to(depth: int) -> None:
        for name, _ in stack[depth:]:
            opened[name].pop()
        del stack[depth:]

    while found := _TAG.search(html, at):
        if found.start() > at:
            parts.append(html[at:found.start()])
            linked += (found.start() - at) * (opened["a"][-1] > 0)
        at = found.end()
        if not (name := found["name"]):
            continue
        name = name.lower()
        if name in EMPTY:
            parts.append(" ")
        if name in BLOCKS:
            close_block()
        if found["close"]:
            if opened[name][-1]:
                pop_to(opened[name][-1])
        elif name in HIDDEN:
            end = re.compile(rf"</{re.escape(name)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        elif name not in EMPTY:
            if name in BLOCKS:
                if opened["p"][-1]:
                    pop_to(opened["p"][-1])
                if name in _CLOSES and innermost(_CLOSES[name]) > innermost(_CONTAINERS):
                    pop_to(innermost(_CLOSES[name]))
            opened[name].append(len(stack))
            stack.append((name, _inside(stack[-1][1], name, found["attributes"]) if name in BLOCKS else stack[-1][1]))
    parts.append(html[at:])
    close_block()
    return blocks


#: Elements that hold an article, and what surrounds or interrupts one.
ARTICLES = """
article; article class="post"; main; div class="content"; div id="content"; div class="post-content"; div class="entry-content";
div class="article-body"; div class="story text"; section class="article"; div role="main"; div; section
""".replace("\n", " ").strip().split("; ")
SURROUNDINGS = """
nav; nav class="menu"; ul class="menu"; div class="navbar"; div id="navigation"; ol class="breadcrumbs"; div class="pagination";
header; header class="site-header"; div id="header"; div class="masthead top"; footer; div id="footer"; div class="site-footer copyright";
aside; aside class="sidebar"; div class="sidebar"; div id="sidebar"; div class="widget"; div class="related"; section class="recommended more";
div class="ad"; div class="ads"; div class="advert"; div class="advertisement"; div class="banner"; div class="promo"; div class="sponsored";
div class="notice"; div class="cookie-notice"; div id="cookies consent"; div class="alert message"; div role="alert"; div class="newsletter subscribe";
div class="popup modal"; dialog; form; form class="search"; form class="login signup"; div class="share social"; div class="tags meta";
section class="comments"; div id="comments"; div class="comment"; ol class="comment-list"; div class="replies discussion"; div id="disqus thread"
""".replace("\n", " ").strip().split("; ")


def labelled_pages(count: int, seed: int = 7) -> list[tuple[str, list[int]]]:
    """Pages built from the elements above, with 1 for each article block.

    Words and lengths are random for articles and surroundings alike, so that
    a model learns from structure first.
    """
    random = Random(seed)

    def text(longest: int) -> str:
        return " ".join("".join(random.choices("etaoinshrdlu", k=random.randint(2, 9))) for _ in range(random.randint(1, longest))) + random.choice(["", ".", ".", "!"])

    def element(opening: str, inner: str) -> str:
        return f"<{opening}>{inner}</{opening.split()[0]}>"

    def surrounding(labels: list[int]) -> str:
        opening = random.choice(SURROUNDINGS)
        kind, size = opening.split()[0], random.randint(1, 5)
        labels += [0] * size
        if kind in ("ul", "ol") or kind == "nav" and random.random() < 0.7:
            items = "".join(f"<li>{element('a href="/"', text(4)) if random.random() < 0.7 else text(30)}</li>" for _ in range(size))
            return element(opening, items if kind in ("ul", "ol") else f"<ul>{items}</ul>")
        if kind == "form":
            return element(opening, "".join(f"<label>{text(4)}</label><input>" for _ in range(size)))
        if size == 1 and random.random() < 0.6:
            return element(opening, text(30))
        inner = ["p", "p", "div", "h1", "h2", "h3"]
        if "comment" in opening or "replies" in opening:
            inner += ["article", "article", 'article class="comment"', 'div class="comment"']
        return element(opening, "".join(element(random.choice(inner), text(40)) for _ in range(size)))

    def article(labels: list[int]) -> str:
        parts = []
        if random.random() < 0.8:
            labels.append(1)
            title = f"<h1>{text(10)}</h1>"
            parts.append(f"<header>{title}</header>" if random.random() < 0.05 else title)
        for _ in range(random.randint(1, 9)):
            if random.random() < 0.25:
                parts.append(surrounding(labels))
                continue
            labels.append(1)
            kind = random.choice(["p"] * 8 + ["h2", "h3", "blockquote", "pre", "ul", "figcaption", "div", "table"])
            inner = text(random.choice([3, 20, 80]))
            parts.append(f"<ul><li>{inner}</li></ul>" if kind == "ul" else f"<table><tr><td>{inner}</td></tr></table>" if kind == "table" else element(kind, inner))
        inner = "".join(parts)
        return inner if random.random() < 0.05 else element(random.choice(ARTICLES), inner)

    pages = []
    for _ in range(count):
        labels: list[int] = []
        parts = [surrounding(labels) for _ in range(random.randint(0, 4))]
        parts.append(article(labels))
        parts += [surrounding(labels) for _ in range(random.randint(0, 4))]
        body = "".join(parts)
        for _ in range(random.randint(0, 2)):
            label = "".join(random.choices("abcdefgh", k=3))
            body = element(random.choice(["div", 'div class="page"', 'div id="wrapper"', f'div class="{label}"']), body)
        pages.append((f"<html><body>{body}</body></html>", labels))
    return pages
