"""Telling 12,50 from 1,250 by the decimal mark that each site uses."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.prices import parse_price
from vitrina.functions.values import strip_unicode


def site_marks(prices: DataFrame) -> DataFrame:
    """Per ``host`` the decimal mark of most of its clear prices, and its share.

    ``prices`` has ``host``, ``mark`` (null where unclear) and ``valor``.  ``site_mark`` and
    ``confidence`` are null on a tie.
    """
    commas, points = F.count_if(F.col("mark") == ","), F.count_if(F.col("mark") == ".")
    counts = (prices.where("host is not null and mark is not null and valor is not null")
              .groupBy("host").agg(commas.alias("commas"), points.alias("points")))
    mark = F.when(F.col("commas") > F.col("points"), ",").when(F.col("points") > F.col("commas"), ".")
    share = F.when(mark.isNotNull(), F.greatest("commas", "points") / (F.col("commas") + F.col("points")))
    return counts.select("host", "commas", "points", mark.alias("site_mark"), share.alias("confidence"))


def prices_by_site(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Prices of ``records`` read by their site's convention, and the sites' marks.

    ``records`` has ``host`` and ``precio``.  Two different marks, or one that repeats,
    show which is the decimal mark; so does a single mark unless three digits
    follow it to the end.  In that case the site's other prices decide, and
    without a clear majority among them the price stays null.  Added are
    ``valor``, ``site_mark`` and ``confidence``.
    """
    marks, text = F.col("_marks"), F.col("_text")
    both = marks.contains(",") & marks.contains(".")
    other = F.when(marks.startswith(","), ".").otherwise(",")
    mark = (F.when(both, F.right(marks, F.lit(1))).when(F.length(marks) > 1, other)
            .when((F.length(marks) == 1) & ~text.rlike(r"[,.][0-9]{3}\z"), marks))

    def read(df: DataFrame, mark: str, name: str) -> DataFrame:
        """Add the text as a number with this decimal mark.  Steps are columns of
        their own, as Spark would compile one long expression many times over."""
        plain = F.when(F.col(mark) == ",", F.translate(text, ",.", ".")).otherwise(F.translate(text, ",", ""))
        return df.withColumn("_plain", plain).withColumn(name, parse_price("_plain", drop="")).drop("_plain")

    marked = read(records.withColumn("_text", strip_unicode(F.translate("precio", "£", ""))).withColumn("_marks", F.regexp_replace("_text", "[^,.]", ""))
                  .withColumn("mark", mark), "mark", "valor")
    unclear = (F.length(marks) == 1) & F.col("mark").isNull()
    sites = site_marks(marked)
    known = sites.select(F.col("host").alias("of"), "site_mark", "confidence")
    by_site = read(marked.join(known, F.col("host") == F.col("of"), "left"), "site_mark", "_by_site")
    valor = F.when(~F.coalesce(unclear, F.lit(False)), F.col("valor")).when(F.col("site_mark").isNotNull(), F.col("_by_site"))
    return by_site.withColumn("valor", valor).drop("of", "mark", "_text", "_marks", "_by_site"), sites
