"""Filters, counts and price reports over a document collection.

All operators take column names as arguments with the collection's field
names as defaults.  Group keys are compared exactly and a null key is a
group of its own, as ``groupBy`` does.  Aggregations run as partial
(map-side) plus final hash aggregates, so a hot category costs one combined
row per input partition, never a whole group in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.functions.prices import parse_price
from vitrina.functions.values import (capture_day, finite_or_null, is_finite,
                                      strip_unicode, week_start)
from vitrina.operators.quantiles import exact_percentiles
from vitrina.operators.sequences import with_previous, with_running_sum


def project(df: DataFrame, *cols: str) -> DataFrame:
    return df.select(*cols)


def valid_records(df: DataFrame, item: str = "item", value: str = "valor") -> DataFrame:
    """Titled records priced above zero (NaN counts as above every number)."""
    return df.filter(F.col(item).isNotNull() & F.col(value).isNotNull() & (F.col(value) > 0))


def above(df: DataFrame, value: str = "valor", threshold: float = 50) -> DataFrame:
    """Records priced strictly above ``threshold``."""
    return df.filter(F.col(value).isNotNull() & (F.col(value) > F.lit(threshold)))


def validity_counts(df: DataFrame, item: str = "item", value: str = "valor") -> DataFrame:
    """Rows before and after the validity filter, in one pass."""
    valid = F.col(item).isNotNull() & F.col(value).isNotNull() & (F.col(value) > 0)
    return df.agg(F.count(F.lit(1)).alias("total"), F.count_if(valid).alias("valid"))


def count_by(df: DataFrame, key: str = "grupo", name: str = "records") -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias(name))


def price_stats(df: DataFrame, key: str = "categoria", item: str = "item",
                value: str = "valor") -> DataFrame:
    """Per key: titled records and mean, least and greatest non-null price."""
    return df.groupBy(key).agg(
        F.count(item).alias("cantidad_libros"),
        F.avg(value).alias("precio_promedio"),
        F.min(value).alias("precio_minimo"),
        F.max(value).alias("precio_maximo"),
    )


def sort_report(report: DataFrame, key: str = "categoria") -> DataFrame:
    """Dearest mean first (NaN before numbers, null last), ties by key."""
    return report.orderBy(F.col("precio_promedio").desc_nulls_last(),
                          F.col(key).asc_nulls_last())


def market_report(df: DataFrame, key: str = "categoria") -> DataFrame:
    """Categories ranked by mean price over all records, unfiltered."""
    return sort_report(price_stats(df, key), key)


def valid_market_report(df: DataFrame, key: str = "categoria") -> DataFrame:
    """The market report over titled records with a finite price above zero."""
    kept = df.filter(F.col("item").isNotNull() & is_finite("valor") & (F.col("valor") > 0))
    report = kept.groupBy(key).agg(
        F.count(F.lit(1)).alias("cantidad_libros"),
        F.avg("valor").alias("precio_promedio"),
        F.min("valor").alias("precio_minimo"),
        F.max("valor").alias("precio_maximo"),
    )
    return sort_report(report, key)


def most_expensive(df: DataFrame, n: int = 1) -> DataFrame:
    """The ``n`` dearest records; ties by title, category, capture time.

    ``orderBy(...).limit(n)`` plans as a top-k (TakeOrderedAndProject), so
    each partition keeps only ``n`` rows; there is no global sort.
    """
    return (df.orderBy(F.col("valor").desc_nulls_last(), F.col("item").asc_nulls_last(),
                       F.col("categoria").asc_nulls_last(),
                       F.col("fecha_captura").asc_nulls_last())
            .select("item", "categoria", "fecha_captura", "valor")
            .limit(n))


def preview(df: DataFrame, n: int = 5, order: list[str] | None = None) -> DataFrame:
    if order:
        df = df.orderBy(*order)
    return df.limit(n)


def top_per_group(df: DataFrame, key: str = "categoria", n: int = 3) -> DataFrame:
    """The ``n`` dearest finite-priced records of every group.

    A ``row_number() <= n`` filter lets Spark insert a partial window group
    limit before the shuffle, so even a hot category ships only ``n`` rows
    per input partition.
    """
    w = Window.partitionBy(key).orderBy(F.col("valor").desc(), F.col("item").asc_nulls_last(),
                                        F.col("doc_id").asc())
    return (df.filter(is_finite("valor"))
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= n)
            .select(key, F.col("rank").cast("int").alias("rank"), "doc_id", "item", "valor"))


def group_category_counts(df: DataFrame) -> DataFrame:
    return df.groupBy("grupo", "categoria").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(is_finite("valor")).alias("priced"))


def daily_counts(df: DataFrame) -> DataFrame:
    """Records per valid capture day and team; invalid texts give a null day."""
    return (df.select(capture_day("fecha_captura").alias("day"), "grupo")
            .groupBy("day", "grupo").agg(F.count(F.lit(1)).alias("records")))


def price_median(df: DataFrame, key: str = "categoria") -> DataFrame:
    """Exact median of finite prices per group.

    ``exact_percentiles`` ranks prices across range-partitioned tasks, so a
    hot category is never gathered in one task.
    """
    med = exact_percentiles(df.filter(is_finite("valor")).select(key, "valor"), [key], "valor",
                            {"median": 0.5})
    return med.select(key, F.col("n").alias("priced"), "median")


def price_histogram(df: DataFrame, key: str = "categoria", width: int = 10) -> DataFrame:
    """Records per price band.  Prices whose band no BIGINT holds count in the
    lowest or highest band that one does."""
    limit = float(2**62)
    band = F.floor(F.greatest(F.lit(-limit), F.least(F.lit(limit), "valor")) / F.lit(width)).cast("long") * F.lit(width)
    return (df.filter(is_finite("valor"))
            .groupBy(key, band.alias("band_low"))
            .agg(F.count(F.lit(1)).alias("records")))


def _counted_titles(df: DataFrame) -> DataFrame:
    return (df.filter(F.col("item").isNotNull() & F.col("categoria").isNotNull()
                      & F.col("fecha_captura").isNotNull() & is_finite("valor"))
            .withColumn("item", strip_unicode("item")))


def latest_price(df: DataFrame) -> DataFrame:
    """Most recent finite price of every (trimmed title, category).

    ``max(struct(fecha_captura, doc_id, valor))`` picks the latest capture
    with a plain partial aggregate, no sort of the group.
    """
    latest = F.max(F.struct("fecha_captura", "doc_id", "valor"))
    return (_counted_titles(df).groupBy("item", "categoria")
            .agg(latest.alias("l"), F.count(F.lit(1)).alias("captures"))
            .select("item", "categoria", F.col("l.valor").alias("valor"),
                    F.col("l.fecha_captura").alias("fecha_captura"), "captures"))


def price_changes(df: DataFrame) -> DataFrame:
    """Every change of price between consecutive captures of a title.

    Captures are ordered by capture time, then document id.  A much-captured
    title may span several tasks.
    """
    counted = _counted_titles(df).select("item", "categoria", "doc_id", "fecha_captura", "valor")
    ordered = with_previous(counted, ["item", "categoria"], ["fecha_captura", "doc_id"], ["valor"])
    return (ordered.filter(F.col("prev_valor").isNotNull() & (F.col("prev_valor") != F.col("valor")))
            .select("item", "categoria", "doc_id", "fecha_captura", F.col("prev_valor").alias("old_valor"),
                    F.col("valor").alias("new_valor")))


RECORD_FIELDS = ["item", "valor", "categoria", "pagina", "grupo", "fecha_captura"]


def invalid_reason(item: str = "item", value: str = "valor") -> Column:
    """Why a record is unfit for analysis; null for a titled record with a
    finite price above zero."""
    return (F.when(F.col(item).isNull(), "no_item").when(F.col(value).isNull(), "no_price")
            .when(~is_finite(value), "price_not_finite").when(F.col(value) <= 0, "price_not_positive"))


def one_per_capture(valid: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Valid records with titles and categories spelled alike, one row for each
    set of copies: the least ``doc_id`` and the number of ``copies``."""
    spelled = (valid.withColumn("item", strip_unicode("item"))
               .withColumn("categoria", F.lower(strip_unicode("categoria"))))
    return (spelled.groupBy(*fields).agg(F.min("doc_id").alias("doc_id"), F.count(F.lit(1)).alias("copies"))
            .select("doc_id", *fields, "copies"))


def load_history(runs: DataFrame, tried: DataFrame) -> DataFrame:
    """Per load: records appended and rejected, how many of the appended repeat
    earlier loads of the collection, and the collection's size after it.

    A record is new in the first load that appended it, so the repeats of a load
    are what it appended less what was new.  That takes two aggregations over the
    records and no window, however often one load is repeated.
    """
    priced = (tried.withColumn("valor", parse_price("precio"))
              .join(runs.select("load_id", "coleccion", "started_at"), "load_id"))
    per_load = priced.groupBy("load_id").agg(F.count("valor").alias("appended"),
                                             F.count_if(F.col("valor").isNull()).alias("rejected"))
    copies = (priced.where("valor is not null").groupBy("coleccion", *RECORD_FIELDS, "started_at", "load_id")
              .agg(F.count(F.lit(1)).alias("copies")))
    first = copies.groupBy("coleccion", *RECORD_FIELDS).agg(F.min(F.struct("started_at", "load_id", "copies")).alias("first"))
    new = first.groupBy(F.col("first.load_id").alias("load_id")).agg(F.sum("first.copies").alias("new"))
    counted = (runs.select("load_id", "coleccion", "started_at").join(per_load, "load_id", "left")
               .join(new, "load_id", "left").na.fill(0, ["appended", "rejected", "new"])
               .withColumn("repeats", F.col("appended") - F.col("new")))
    return (with_running_sum(counted, "coleccion", ["started_at", "load_id"], "appended", "collection_size")
            .select("load_id", "coleccion", "started_at", "appended", "rejected", "repeats",
                    F.when(F.col("appended") > 0, F.col("repeats") / F.col("appended")).alias("repeat_share"),
                    "collection_size"))


def duplicate_loads(df: DataFrame, fields: list[str] = RECORD_FIELDS) -> DataFrame:
    """Sets of records equal in every field but the id (nulls and NaN equal)."""
    return (df.groupBy(*fields)
            .agg(F.count(F.lit(1)).alias("copies"), F.min("doc_id").alias("first_doc"))
            .filter(F.col("copies") >= 2))


def price_outliers(df: DataFrame, key: str = "categoria") -> DataFrame:
    """Records above q3 + 1.5 * (q3 - q1) of their group's finite prices.

    Quartiles come from ``exact_percentiles`` (linear interpolation) and are
    joined back null-safely; the quartile table has one row per group, so
    adaptive execution broadcasts it once its size is known.
    """
    priced = df.filter(is_finite("valor"))
    quartiles = (exact_percentiles(priced.select(key, "valor"), [key], "valor", {"q1": 0.25, "q3": 0.75})
                 .select(F.col(key).alias("_key"),
                         (F.col("q3") + F.lit(1.5) * (F.col("q3") - F.col("q1"))).alias("limit")))
    return (priced.join(quartiles, priced[key].eqNullSafe(quartiles["_key"]))
            .filter(F.col("valor") > F.col("limit"))
            .select("doc_id", key, "valor", "limit"))


def stats_rollup(df: DataFrame) -> DataFrame:
    """Counts and mean price per (category, team) and per category."""
    rolled = (df.filter(is_finite("valor")).rollup("categoria", "grupo")
              .agg(F.count(F.lit(1)).alias("records"), F.avg("valor").alias("mean_valor"),
                   F.grouping_id().alias("gid")))
    return (rolled.filter(F.col("gid") < 3)
            .select("categoria", "grupo",
                    F.when(F.col("gid") == 0, F.lit("detail")).otherwise(F.lit("category")).alias("level"),
                    "records", "mean_valor"))


def weekly_prices(df: DataFrame) -> DataFrame:
    """Mean and exact median price per category and ISO week of capture."""
    day = capture_day("fecha_captura")
    counted = (df.filter(is_finite("valor") & day.isNotNull())
               .select("categoria", week_start(day).alias("week_start"), "valor"))
    means = counted.groupBy("categoria", "week_start").agg(
        F.count(F.lit(1)).alias("records"), F.avg("valor").alias("mean_valor"))
    medians = exact_percentiles(counted, ["categoria", "week_start"], "valor", {"median_valor": 0.5})
    joined = means.join(medians.withColumnRenamed("categoria", "_c").withColumnRenamed("week_start", "_w"),
                        means["categoria"].eqNullSafe(F.col("_c")) & (means["week_start"] == F.col("_w")))
    return joined.select("categoria", "week_start", "records", "mean_valor", "median_valor")


def title_key(c: str) -> F.Column:
    """Trimmed title for matching across collections; '' becomes null."""
    t = strip_unicode(c)
    return F.when(t != "", t)


def cross_collection_items(books: DataFrame, scrapes: DataFrame) -> DataFrame:
    """Titles present in both collections, each side aggregated before the join."""
    def side(df: DataFrame, title: str, prefix: str) -> DataFrame:
        v = finite_or_null("valor")
        return (df.select(title_key(title).alias("title"), v.alias("v"))
                .filter(F.col("title").isNotNull())
                .groupBy("title")
                .agg(F.count(F.lit(1)).alias(f"{prefix}_records"),
                     F.min("v").alias(f"{prefix}_min"), F.max("v").alias(f"{prefix}_max")))
    joined = side(books, "item", "book").join(side(scrapes, "identificador", "scrape"), "title")
    return joined.select("title", "book_records", "scrape_records", "book_min", "book_max",
                         "scrape_min", "scrape_max")
