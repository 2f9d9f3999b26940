"""Next-link chains of any length, by doubling over the page graph.

Every page has at most one next page.  Joining the table of jumps with itself
doubles the length of each jump, so the end of a chain of L pages is found in
log2(L) joins, and no step holds the pages of a chain together.  Once longer
jumps neither arrive nor land on fewer pages, they all land on cycles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.session import materialize


def page_states(links: DataFrame) -> DataFrame:
    """Per stored page why a chain ends there (``state``), or its next page."""
    state = (F.when(~F.col("has_html"), "failed").when(F.col("n_cards") == 0, "empty").when(F.col("next_url").isNull(), "last"))
    return links.select("url", state.alias("state"), F.when(state.isNull(), F.col("next_url")).alias("next_url"))


def _follow(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Where each ``url`` ends up along ``next_url``, and what never ends.

    Returns ``(url, end, steps)`` for pages that reach one without an edge, and
    the jumps ``(url, end, steps)`` of the rest, which all land on cycles.
    """
    heads = edges.select(F.col("url").alias("head"))
    jumps = edges.join(heads, F.col("next_url") == F.col("head"), "left").select(
        "url", F.col("next_url").alias("end"), F.lit(1).cast("long").alias("steps"), F.col("head").isNull().alias("done"))
    jumps, before = materialize(jumps), None

    def state() -> tuple:
        """Pages that still jump, and how many pages they land on."""
        return tuple(jumps.where("not done").agg(F.count("*"), F.countDistinct("end")).first())

    # While pages lead up to a cycle, longer jumps land on fewer pages.  Where
    # that stops, jumping maps the pages landed on onto each other: cycles.
    while (now := state())[0] and now != before:
        before = now
        on = jumps.select(F.col("url").alias("via"), F.col("end").alias("further"), F.col("steps").alias("more"), F.col("done").alias("over"))
        longer = jumps.where("not done").join(on, F.col("end") == F.col("via")).select(
            "url", F.col("further").alias("end"), (F.col("steps") + F.col("more")).alias("steps"), F.col("over").alias("done"))
        jumps = materialize(jumps.where("done").unionByName(longer))
    return jumps.where("done").drop("done"), jumps.where("not done").drop("done")


def cycles(edges: DataFrame, looping: DataFrame) -> DataFrame:
    """Pages on cycles with their ``cycle`` (its smallest url) and its length."""
    on_cycle = looping.select(F.col("end").alias("url")).distinct()
    jumps = materialize(edges.join(on_cycle, "url").select("url", F.col("next_url").alias("end"), F.least("url", "next_url").alias("cycle")))
    # The smallest url of ever longer stretches is that of the whole cycle once
    # a stretch twice as long has no smaller one, wherever it starts.
    smaller = True
    while smaller:
        on = jumps.select(F.col("url").alias("via"), F.col("end").alias("further"), F.col("cycle").alias("other"))
        jumps = materialize(jumps.join(on, F.col("end") == F.col("via")).select(
            "url", F.col("further").alias("end"), F.least("cycle", "other").alias("cycle"), (F.col("other") < F.col("cycle")).alias("smaller")))
        smaller = not jumps.where("smaller").isEmpty()
    lengths = jumps.groupBy("cycle").agg(F.count("*").alias("cycle_length"))
    return materialize(jumps.select("url", "cycle").join(lengths, "cycle"))


class PageGraph:
    """The stored pages with their next links, and the cycles among them."""

    def __init__(self, links: DataFrame):
        self.pages = materialize(page_states(links))
        self.edges = self.pages.where("next_url is not null").select("url", "next_url")
        self.ended, self.looping = _follow(self.edges)
        self.cycles = cycles(self.edges, self.looping)
        #: Links outside cycles; every chain along them ends.
        self.tails = self.edges.join(self.cycles.select("url"), "url", "left_anti")

    def chain_ends(self, starts: DataFrame) -> DataFrame:
        """How the chain from each url in column ``start`` ends.

        Per start: ``chain_pages`` with cards, ``ends`` ('last', 'cycle',
        'missing', 'failed' or 'empty') and, for cycles, ``cycle_url``, where
        the chain enters it, and ``cycle_length``.
        """
        ended = starts.join(self.ended, F.col("start") == F.col("url"), "left").select(
            "start", F.coalesce("end", "start").alias("url"), F.coalesce("steps", F.lit(0)).alias("steps"))
        looping = self.looping.select("url").union(self.cycles.select("url")).distinct()
        plain = ended.join(looping.withColumnRenamed("url", "start"), "start", "left_anti").join(self.pages, "url", "left").select(
            "start", (F.col("steps") + (F.coalesce("state", F.lit("missing")) == "last").cast("long")).alias("chain_pages"),
            F.coalesce("state", F.lit("missing")).alias("ends"), F.lit(None).cast("string").alias("cycle_url"), F.lit(None).cast("long").alias("cycle_length"))
        entries, _ = _follow(self.tails.join(looping, "url"))
        round_ = starts.join(looping.withColumnRenamed("url", "start"), "start").join(entries, F.col("start") == F.col("url"), "left").select(
            "start", F.coalesce("end", "start").alias("url"), F.coalesce("steps", F.lit(0)).alias("steps")).join(self.cycles, "url").select(
            "start", (F.col("steps") + F.col("cycle_length")).alias("chain_pages"), F.lit("cycle").alias("ends"),
            F.col("url").alias("cycle_url"), "cycle_length")
        return plain.unionByName(round_)

    def reached(self, jobs: DataFrame) -> DataFrame:
        """Stored pages that the chains of ``jobs`` reach.

        ``jobs`` has ``start`` and ``jobs``, the number of jobs that start
        there.  Per page: ``depth``, 1 for a start, and ``jobs``.  Job counts
        are passed on along ever longer jumps outside cycles, where each start
        lies at one distance; a cycle's pages share what reaches any of them.
        Least depths may be passed on around cycles too.
        """
        seen = jobs.join(self.pages.select("url"), F.col("start") == F.col("url")).select("url", "jobs", F.lit(1).cast("long").alias("depth"))
        counts = self._passed_on(self.tails, seen.select("url", F.col("jobs").alias("value")), F.sum, 0)
        depths = self._passed_on(self.edges, seen.select("url", F.col("depth").alias("value")), F.min, 1)
        shared = counts.join(self.cycles, "url").groupBy("cycle").agg(F.sum("value").alias("shared"))
        around = self.cycles.join(shared, "cycle").select("url", "shared")
        return (depths.withColumnRenamed("value", "depth").join(counts, "url", "left").join(around, "url", "left")
                .join(self.pages.select("url"), "url", "left_semi")
                .select("url", "depth", F.coalesce("shared", "value").alias("jobs")))

    def _passed_on(self, edges: DataFrame, values: DataFrame, combine, per_step: int) -> DataFrame:
        """Combine each page's value with those of all pages that lead to it,
        each raised by ``per_step`` a link."""
        jumps, reach, before = edges.select("url", F.col("next_url").alias("end")), 1, None
        while not jumps.isEmpty():
            moved = values.join(jumps, "url").select(F.col("end").alias("url"), (F.col("value") + per_step * reach).alias("value"))
            values = materialize(values.union(moved).groupBy("url").agg(combine("value").alias("value")))
            # Distances settle even on cycles; sums end with the jumps.
            now = tuple(values.agg(F.count("*"), F.sum("value")).first()) if per_step else None
            if now and now == before:
                break
            on = jumps.select(F.col("url").alias("via"), F.col("end").alias("further"))
            jumps, reach, before = materialize(jumps.join(on, F.col("end") == F.col("via")).select("url", F.col("further").alias("end"))), 2 * reach, now
        return values
