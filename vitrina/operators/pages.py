"""Fetch-log operators: current page versions, page digests and card records.

A fetch log holds one row per fetch: ``page_id, url, status, content_type,
fetched_at, html, error``.  A url may be fetched many times and rows may
arrive late, so the *current* version of a url is its fetch with the greatest
``fetched_at``, then the greatest ``page_id``.

Pages are parsed once, right after the scan, into the compact ``DIGEST``
struct; the HTML column is dropped before any shuffle, so choosing current
versions, crawling and reporting move only titles, links and card fields.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.page_udf import page_digest
from vitrina.functions.prices import digits_only, parse_price
from vitrina.functions.values import collapse_spaces, strip_unicode, url_host, week_start
from vitrina.operators.sequences import with_previous
from vitrina.session import materialize


def latest_first() -> list[Column]:
    """Order of fetches of one url, current first."""
    return [F.col("fetched_at").desc(), F.col("page_id").desc()]


def digest(pages: DataFrame) -> DataFrame:
    """Replace ``html`` by its digest ``d`` plus ``has_html``.

    The parse runs once per fetch row in an Arrow-batched Python UDF.
    """
    parsed = pages.withColumn("d", page_digest("url", "html"))
    return parsed.withColumn("has_html", F.col("html").isNotNull()).drop("html")


def pick_current(fetches: DataFrame) -> DataFrame:
    """Keep the current row of every url (latest fetched_at, then page_id).

    ``row_number() = 1`` over the url window lets Spark add a partial
    group limit before the shuffle, so refetches are dropped map-side and a
    url fetched very often still ships one row per input partition.
    """
    w = Window.partitionBy("url").orderBy(*latest_first())
    return fetches.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def current_digests(pages: DataFrame) -> DataFrame:
    """Current version of every url, parsed: ``url, page_id, status, ..., d``."""
    return pick_current(digest(pages.select("page_id", "url", "status", "content_type",
                                            "fetched_at", "html")))


def current_versions(pages: DataFrame) -> DataFrame:
    """Current row of every url, with the html, and how often it was fetched.

    The count is a partially aggregated ``groupBy``, joined to the current
    rows, rather than a window count that would gather every fetch of a url.
    """
    counts = pages.groupBy("url").agg(F.count(F.lit(1)).alias("fetches"))
    return pick_current(pages).join(counts, "url")


def cards_of(parsed: DataFrame, *keep: str) -> DataFrame:
    """One row per product card of each parsed page, with ``keep`` columns."""
    return (parsed.filter(F.col("has_html"))
            .select(*keep, F.explode("d.cards").alias("c"))
            .select(*keep, "c.*"))


def extracted(cards: DataFrame) -> DataFrame:
    """Card fields as records: item, precio and the ``bad`` flag."""
    return (cards.withColumn("item", F.col("title"))
            .withColumn("precio", F.col("price_text"))
            .withColumn("bad", F.col("item").isNull() | F.col("precio").isNull()))


def is_good_card(card: Column | None = None) -> Column:
    """A card whose first h3 holds a link and that has a price element."""
    if card is None:
        return F.col("has_link") & F.col("price_text").isNotNull()
    return card["has_link"] & card["price_text"].isNotNull()


def extraction_counts(parsed: DataFrame) -> DataFrame:
    cards = F.col("d.cards")
    return (parsed.filter(F.col("has_html"))
            .select("url", "page_id",
                    F.size(cards).cast("long").alias("candidates"),
                    F.size(F.filter(cards, lambda c: is_good_card(c))).cast("long").alias("captured")))


def pages_without_cards(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("has_html") & (F.size("d.cards") == 0))
            .select("url", "page_id", "status", F.col("d.has_next_link").alias("has_next")))


def next_links(parsed: DataFrame) -> DataFrame:
    return parsed.filter(F.col("has_html")).select("url", "page_id", F.col("d.next_url").alias("next_url"))


def page_titles(parsed: DataFrame, normalize: bool) -> DataFrame:
    field = "d.title_text" if normalize else "d.title_static"
    return parsed.select("url", "page_id", F.col(field).alias("title"))


def mojibake_pages(parsed: DataFrame, marker: str = "Â£") -> DataFrame:
    """Pages whose price texts show the pound sign decoded as Latin-1."""
    texts = F.col("d.price_texts")
    return (parsed.filter(F.col("has_html"))
            .select("url", "page_id", "content_type",
                    F.size(texts).cast("long").alias("prices"),
                    F.size(F.filter(texts, lambda t: t.contains(marker))).cast("long").alias("bad_prices"))
            .filter(F.col("bad_prices") > 0))


def bad_card_reasons(parsed: DataFrame) -> DataFrame:
    reason = (F.when(~F.col("has_link"), F.lit("no_title_link"))
              .when(F.col("price_text").isNull(), F.lit("no_price")))
    return (cards_of(parsed, "url")
            .select(url_host("url").alias("host"), reason.alias("reason"))
            .filter(F.col("reason").isNotNull())
            .groupBy("host", "reason").agg(F.count(F.lit(1)).alias("cards")))


def named_values(parsed: DataFrame) -> DataFrame:
    """Generic extraction: first h3 text as the name, digits of the price as the value."""
    return (cards_of(parsed, "url", "page_id")
            .filter(F.col("has_h3") & F.col("price_text").isNotNull())
            .select(F.col("name_text").alias("variable_nombre"),
                    digits_only("price_text").alias("variable_valor"),
                    F.lit(1.0).alias("status")))


def dead_next_links(parsed: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Next links of current pages whose target url was never fetched."""
    fetched = fetch_log.select(F.col("url").alias("next_url")).distinct()
    return (next_links(parsed).filter(F.col("next_url").isNotNull())
            .join(fetched, "next_url", "left_anti")
            .select("url", "next_url"))


def fetch_status_by_host(fetch_log: DataFrame) -> DataFrame:
    return (fetch_log.select(url_host("url").alias("host"), "status", "url", "fetched_at")
            .groupBy("host", "status")
            .agg(F.count(F.lit(1)).alias("fetches"), F.countDistinct("url").alias("urls"),
                 F.min("fetched_at").alias("first_fetch"), F.max("fetched_at").alias("last_fetch")))


def unfetched_jobs(jobs: DataFrame, fetch_log: DataFrame) -> DataFrame:
    """Crawl jobs whose start page is missing, failed or not a 200."""
    current = pick_current(fetch_log.select("url", "page_id", "fetched_at", "status",
                                            F.col("html").isNull().alias("failed")))
    joined = jobs.select("job_id", "url").join(current, "url", "left")
    state = (F.when(F.col("page_id").isNull(), F.lit("missing"))
             .when(F.col("failed"), F.lit("failed"))
             .when(F.col("status").isNull() | (F.col("status") != 200), F.lit("error")))
    return (joined.withColumn("state", state).filter(F.col("state").isNotNull())
            .select("job_id", "url", "state", "status"))


def refetch_price_changes(fetch_log: DataFrame) -> DataFrame:
    """Cards whose price text changed between consecutive fetches of a page.

    Cards without a title or a price are ignored.
    """
    fetches, matches = compared_fetches(fetch_log, lambda card: card["price"].isNotNull())
    return (matches.filter(F.col("price") != F.col("old_price")).join(fetches, "page_id")
            .select("url", "page_id", "title", "old_price", F.col("price").alias("new_price")))


def compared_fetches(fetch_log: DataFrame, counts: Callable[[Column], Column] | None = None) -> tuple[DataFrame, DataFrame]:
    """Fetches that have an earlier one of the same url, and the cards they share.

    The first frame has ``page_id, url, fetched_at, prev_page_id, prev_fetched_at,
    prev_cards``, the last being the number of titled cards on the earlier fetch; the second
    ``page_id, title, price, old_price``.  Cards match by a title that occurs once on
    each of the two pages; ``counts`` picks the cards that take part.

    Pages are parsed in one scan and their titles and prices stored.  The order
    of fetches comes from that copy.
    """
    titled = F.filter(F.transform("d.cards", lambda c: F.struct(c["title_attr"].alias("title"), c["price_text"].alias("price"))),
                      lambda c: c["title"].isNotNull() & (counts(c) if counts else F.lit(True)))
    stored = materialize(digest(fetch_log.select("page_id", "url", "fetched_at", "html")).filter("has_html")
                         .select("page_id", "url", "fetched_at", titled.alias("cards")))
    fetches = with_previous(stored.select("page_id", "url", "fetched_at", F.size("cards").alias("cards")), ["url"],
                            ["fetched_at", "page_id"], ["page_id", "fetched_at", "cards"])
    fetches = fetches.filter("prev_page_id is not null").drop("cards")
    once = (stored.select("page_id", F.inline("cards")).groupBy("page_id", "title")
            .agg(F.count(F.lit(1)).alias("times"), F.first("price").alias("price")).filter("times = 1").drop("times"))
    before = once.select(F.col("page_id").alias("prev_page_id"), "title", F.col("price").alias("old_price"))
    matches = (fetches.select("page_id", "prev_page_id").join(once, "page_id").join(before, ["prev_page_id", "title"])
               .select("page_id", "title", "price", "old_price"))
    return fetches, matches


def price_drift(fetch_log: DataFrame) -> DataFrame:
    """Per host and week, how many cards changed price since the fetch before.

    A price that appears or vanishes counts as a change; cards of the earlier
    fetch without a match are ``lost``.
    """
    fetches, matches = compared_fetches(fetch_log)
    per_page = matches.groupBy("page_id").agg(F.count(F.lit(1)).alias("matched"),
                                              F.count_if(~F.col("price").eqNullSafe(F.col("old_price"))).alias("changed"))
    day = F.date_from_unix_date(F.floor(F.unix_seconds("fetched_at") / 86_400).cast("int"))
    return (fetches.join(per_page, "page_id", "left").na.fill(0, ["matched", "changed"])
            .groupBy(url_host("url").alias("host"), week_start(day).alias("week_start"))
            .agg(F.sum("matched").alias("matched"), F.sum("changed").alias("changed"),
                 F.sum(F.col("prev_cards") - F.col("matched")).alias("lost"))
            .select("host", "week_start", "matched", "changed",
                    F.when(F.col("matched") > 0, F.col("changed") / F.col("matched")).alias("changed_share"), "lost"))


def site_prices(parsed: DataFrame) -> DataFrame:
    """Titles sold at two or more hosts, with the cheapest and the dearest.

    A host's price is its least for the title; ties go to the first host in
    code point order.
    """
    offers = (cards_of(parsed, "url")
              .select(strip_unicode("title").alias("title"), url_host("url").alias("host"), parse_price("price_text").alias("valor"))
              .filter((F.col("title") != "") & (F.col("valor") > 0))
              .groupBy("title", "host").agg(F.min("valor").alias("valor")))
    return (offers.groupBy("title")
            .agg(F.count(F.lit(1)).alias("sites"), F.min("valor").alias("lowest"), F.max("valor").alias("highest"),
                 F.min(F.struct("valor", "host"))["host"].alias("cheapest_site"),
                 F.min(F.struct(-F.col("valor"), "host"))["host"].alias("dearest_site"))
            .filter("sites >= 2"))


def title_truncation(parsed: DataFrame) -> DataFrame:
    """Per host, whether visible card titles are the title attribute, cut or whole.

    A cut title is a proper beginning of the attribute, less a final ellipsis.
    """
    title, shown = F.col("full_title"), F.col("name_text")
    cut = F.regexp_replace(shown, r" ?(\.\.\.|…)\z", "")
    kind = (F.when(shown == title, "complete")
            .when((cut != "") & (cut != title) & title.startswith(cut), "truncated").otherwise("different"))
    return (cards_of(parsed, "url").filter("title_attr is not null")
            .withColumn("full_title", collapse_spaces("title_attr"))
            .select(url_host("url").alias("host"), kind.alias("kind"))
            .groupBy("host").agg(F.count(F.lit(1)).alias("cards"),
                                 *[F.count_if(F.col("kind") == k).alias(k) for k in ("complete", "truncated", "different")])
            .withColumn("truncated_share", F.col("truncated") / F.col("cards")))
