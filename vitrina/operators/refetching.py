"""Planning refetches: how fast prices change at each site, and how to divide a
fixed number of fetches by that."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina import ship_with_udfs
from vitrina.functions.values import url_host
from vitrina.operators.pages import compared_fetches
from vitrina.session import materialize

ship_with_udfs()

#: Marginal gains tried at once when dividing the fetches.
STEPS = 64


def compared_cards(fetch_log: DataFrame) -> DataFrame:
    """Per host and days between two fetches: cards compared, and those changed."""
    fetches, matches = compared_fetches(fetch_log)
    days = (F.unix_micros("fetched_at") - F.unix_micros("prev_fetched_at")) / 86_400e6
    return (fetches.select("page_id", url_host("url").alias("host"), days.alias("days")).where("days > 0").join(matches, "page_id")
            .groupBy("host", "days").agg(F.count(F.lit(1)).alias("compared"), F.count_if(~F.col("price").eqNullSafe(F.col("old_price"))).alias("changed")))


def change_rates(compared: DataFrame) -> DataFrame:
    """Per host: ``compared``, ``changed`` and ``rate``, the changes a day that
    make what ``compared_cards`` saw most likely.

    A card compared after t days has changed with probability 1 - exp(-rate t).
    The rate is 0 if nothing changed and null if everything did.  Otherwise it
    balances two sums over the comparisons; Newton steps on its logarithm run for
    all hosts together, a small job each, until no rate moves.
    """
    seen = materialize(compared)
    totals = seen.groupBy("host").agg(F.sum("compared").alias("compared"), F.sum("changed").alias("changed"), F.sum(F.col("days") * F.col("compared")).alias("exposure"),
                                      F.sum(F.col("days") * (F.col("compared") - F.col("changed"))).alias("unchanged_days"))
    totals = materialize(totals)
    rates = totals.where("changed > 0 and changed < compared").select("host", "unchanged_days", F.log(F.col("changed") / F.col("exposure")).alias("log_rate"), F.lit(1.0).alias("step"))
    times, moving = seen.where("changed > 0").select("host", "days", F.col("changed").alias("cards")), True
    while moving:
        x = F.exp("log_rate") * F.col("days")
        pull = F.col("cards") * F.col("days") / F.expm1(x)
        sums = (times.join(rates, "host").groupBy("host", "unchanged_days", "log_rate")
                .agg(F.sum(pull).alias("pull"), F.sum(pull * x / -F.expm1(-x)).alias("slope")))
        step = F.log(F.col("pull") / F.col("unchanged_days")) * F.col("pull") / F.col("slope")
        rates = materialize(sums.select("host", "unchanged_days", (F.col("log_rate") + step).alias("log_rate"), step.alias("step")))
        moving = not rates.where("abs(step) > 1e-10").isEmpty()
    rate = F.when(F.col("changed") == 0, F.lit(0.0)).otherwise(F.exp("log_rate"))
    return totals.join(rates.select("host", "log_rate"), "host", "left").select("host", "compared", "changed", rate.alias("rate"))


def changes_between(gain: np.ndarray) -> np.ndarray:
    """Expected changes x between two fetches at which 1 - (1 + x) exp(-x) is
    ``gain``; infinite from 1 on."""
    low, high = np.full(gain.shape, -45.0), np.full(gain.shape, 7.0)
    for _ in range(60):
        middle = (low + high) / 2
        x = np.exp(middle)
        small = x * x / 2 - x**3 / 3 + x**4 / 8 - x**5 / 30 + x**6 / 144 - x**7 / 840
        below = np.where(x < 0.01, small, -np.expm1(-x) - x * np.exp(-x)) < gain
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return np.where(gain < 1, np.exp(low), np.inf)


def divide_fetches(sites: DataFrame, per_url: float = 1.0) -> DataFrame:
    """Add ``weekly_fetches`` per url to ``sites`` (``urls`` and ``rate`` per host).

    The plan spends ``per_url`` fetches a week on an average url.  Sites without
    a known rate get just that, those that never change none.  The rest is
    divided so that as many pages as possible are up to date on average: one more
    fetch then gains equally much at every site that gets any.  That gain is
    searched for among ``STEPS`` values at a time; tasks sum up the fetches for each.
    """
    sites = materialize(sites)
    known = sites.where("rate > 0").select("urls", "rate")
    rest, slowest = sites.agg(F.sum(F.when(F.col("rate").isNotNull(), F.col("urls"))) * F.lit(per_url),
                              F.min(F.when(F.col("rate") > 0, F.col("rate")))).first()
    gain = None
    if slowest:
        high = -np.log(slowest)
        low = high - 70.0
        while high - low > 1e-13 * max(1.0, abs(high)):
            tried = np.linspace(low, high, STEPS)

            def fetches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
                for batch in batches:
                    rate = batch["rate"].to_numpy()[:, None]
                    each = 7 * rate / changes_between(np.exp(tried) * rate)
                    yield pd.DataFrame({"place": range(STEPS), "fetches": (each * batch["urls"].to_numpy()[:, None]).sum(0)})
            spent = dict(known.mapInPandas(fetches, "place int, fetches double").groupBy("place").agg(F.sum("fetches")).collect())
            place = max((i for i in range(STEPS - 1) if spent[i] >= rest), default=0)
            if (tried[place], tried[place + 1]) == (low, high):
                break
            low, high = tried[place], tried[place + 1]
        gain = float(np.exp((low + high) / 2))

    @F.pandas_udf("double")
    def planned(rate: pd.Series) -> pd.Series:
        return pd.Series(7 * rate.to_numpy() / changes_between(gain * rate.to_numpy()))
    if gain is None:
        return sites.withColumn("weekly_fetches", F.when(F.col("rate").isNull(), F.lit(per_url)).otherwise(0.0))
    return sites.withColumn("weekly_fetches", F.when(F.col("rate").isNull(), F.lit(per_url)).when(F.col("rate") == 0, 0.0).otherwise(
        planned(F.coalesce("rate", F.lit(1.0)))))


def refetch_plan(fetch_log: DataFrame) -> DataFrame:
    """Per host: its urls, how fast its prices change and the fetches planned."""
    urls = fetch_log.where("html is not null").groupBy(url_host("url").alias("host")).agg(F.count_distinct("url").alias("urls"))
    found = urls.join(change_rates(compared_cards(fetch_log)), "host", "left").na.fill(0, ["compared", "changed"])
    return divide_fetches(found)
