"""Finding the fetch at which a site's layout broke the extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrina.functions.values import url_host
from vitrina.operators.pages import is_good_card
from vitrina.operators.sequences import with_running_sums


def fetch_captures(parsed: DataFrame) -> DataFrame:
    """Per parsed fetch with cards: host, cards and how many can be captured."""
    cards = F.col("d.cards")
    return (parsed.where(F.col("has_html") & (F.size(cards) > 0)).select(
        url_host("url").alias("host"), "page_id", "fetched_at", F.size(cards).cast("bigint").alias("cards"),
        F.size(F.filter(cards, lambda card: is_good_card(card))).cast("bigint").alias("captured")).where("host is not null"))


def _fit(hits: Column, trials: Column) -> Column:
    """Log-likelihood of ``hits`` of ``trials`` at their own share."""
    def part(n: Column) -> Column:
        return F.when(n > 0, n * F.log(n / trials)).otherwise(0.0)
    return part(hits) + part(trials - hits)


def layout_breaks(fetches: DataFrame, least_fetches: int = 20, least_drop: float = 0.2, lasting: int = 5, evidence: float = 12.0) -> DataFrame:
    """Hosts whose share of captured cards fell and stayed low, and since when.

    ``fetches`` is that of ``fetch_captures``.  Every fetch of a host may be the
    first after a break; the one that best explains the counts by two shares
    instead of one is taken.  It is a break if the share fell by
    ``least_drop``, at least ``lasting`` fetches lie on each side and two shares
    are e^``evidence`` times as likely as one.  Hosts with fewer than
    ``least_fetches`` fetches are left out.

    Running sums give both sides of every split, so a host of any size is read
    by many tasks.
    """
    sums = with_running_sums(fetches.withColumn("one", F.lit(1)), "host", ["fetched_at", "page_id"], {"n": "one", "all_cards": "cards", "all_captured": "captured"})
    totals = sums.groupBy("host").agg(*[F.max(name).alias(f"host_{name}") for name in ("n", "all_cards", "all_captured")]).where(F.col("host_n") >= least_fetches)
    cards, hits = F.col("all_cards") - F.col("cards"), F.col("all_captured") - F.col("captured")
    later_cards, later_hits = F.col("host_all_cards") - cards, F.col("host_all_captured") - hits
    gain = _fit(hits, cards) + _fit(later_hits, later_cards) - _fit(F.col("host_all_captured"), F.col("host_all_cards"))
    splits = (sums.join(totals, "host").where((F.col("n") > lasting) & (F.col("host_n") - F.col("n") + 1 >= lasting))
              .select("host", gain.alias("gain"), "page_id", "fetched_at", (hits / cards).alias("share_before"), (later_hits / later_cards).alias("share_after"))
              .where(F.col("share_before") > F.col("share_after")))
    best = splits.groupBy("host").agg(F.max(F.struct("gain", "fetched_at", "page_id", "share_before", "share_after")).alias("best")).select("host", "best.*")
    return (best.where((F.col("gain") >= evidence) & (F.col("share_before") - F.col("share_after") >= least_drop))
            .select("host", "page_id", "fetched_at", "share_before", "share_after"))
