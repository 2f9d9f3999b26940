"""Bounded-memory summaries of the book collection.

Quantiles use Spark's Greenwald-Khanna sketch (``percentile_approx``) and
distinct counts HyperLogLog++ (``approx_count_distinct``): both merge
fixed-size partial states map-side, so a hot category never gathers its
rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.values import is_finite, strip_unicode

QUANTILE_ACCURACY = 10_000  # rank error at most n / 10_000
DISTINCT_RSD = 0.01         # relative standard deviation of the HLL estimate


def approx_quantiles(df: DataFrame, key: str = "categoria", accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    q = F.percentile_approx("valor", F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (df.filter(is_finite("valor")).groupBy(key)
            .agg(F.count(F.lit(1)).alias("priced"), q.alias("q"))
            .select(key, "priced", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90")))


def approx_distinct_titles(df: DataFrame, key: str = "categoria", rsd: float = DISTINCT_RSD) -> DataFrame:
    estimate = F.approx_count_distinct("item", rsd)
    return (df.filter(F.col("item").isNotNull()).groupBy(key)
            .agg(F.count(F.lit(1)).alias("records"), estimate.alias("estimate"))
            .select(key, "records", F.least("estimate", "records").cast("long").alias("distinct_items")))


def top_titles(df: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most captured trimmed titles with their counts.

    Counts come from a partially aggregated ``groupBy`` and the top ``n`` from
    a top-k (each partition keeps ``n`` rows), so the driver only merges
    ``n`` rows per partition.  Counts are exact, well inside any
    heavy-hitter error bound.
    """
    title = strip_unicode("item")
    return (df.select(title.alias("title")).filter(F.col("title").isNotNull() & (F.col("title") != ""))
            .groupBy("title").agg(F.count(F.lit(1)).alias("approx_count"))
            .orderBy(F.col("approx_count").desc(), F.col("title").asc())
            .limit(n))
