"""A chained monthly price index of each category, over the same books only."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.values import capture_day, is_finite, strip_unicode


def category_price_index(books: DataFrame) -> DataFrame:
    """Per category and month: books priced, those also priced in the category's
    month before, and the index, 100 in its first month.

    A book's price in a month is its last one.  From month to month the index
    moves by the geometric mean of the price changes of the books in both, so
    books that come or go don't move it.  Records without a title, a positive
    price or a valid time are left out; no category is a category of its own.

    Each book is compared with its own month before in a window of at most one row
    a month.  Sums by category and month are all that is ordered by category.
    """
    day = capture_day("fecha_captura")
    last = (books.where(is_finite("valor") & (F.col("valor") > 0) & (strip_unicode("item") != "") & day.isNotNull())
            .groupBy(F.lower(strip_unicode("categoria")).alias("categoria"), strip_unicode("item").alias("item"), F.trunc(day, "month").alias("month"))
            .agg(F.max(F.struct("fecha_captura", "doc_id", "valor"))["valor"].alias("price")))
    own = Window.partitionBy("categoria", "item").orderBy("month")
    moves = (last.select("categoria", "month", F.lag("month").over(own).alias("before"), F.log(F.col("price") / F.lag("price").over(own)).alias("move"))
             .groupBy("categoria", "month", "before").agg(F.count(F.lit(1)).alias("books"), F.sum("move").alias("moved")))
    number = F.year("month") * 12 + F.month("month")
    earlier = Window.partitionBy("categoria").orderBy(number).rangeBetween(Window.unboundedPreceding, -1)
    both = F.col("before") == F.col("previous")
    monthly = (moves.withColumn("previous", F.max("month").over(earlier)).groupBy("categoria", "month")
               .agg(F.sum("books").alias("books"), F.coalesce(F.sum(F.when(both, F.col("books"))), F.lit(0)).alias("matched"),
                    F.sum(F.when(both, F.col("moved"))).alias("moved")))
    so_far = Window.partitionBy("categoria").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    level = F.coalesce(F.sum(F.col("moved") / F.col("matched")).over(so_far), F.lit(0.0))
    return monthly.withColumn("price_index", 100 * F.exp(level)).drop("moved")
