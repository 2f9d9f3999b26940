"""Jobs over the loaded document collections (book_docs, scrape_docs).

Reference SQL constants beside a job state what it returns, in DuckDB's
dialect, over views named after the tables; the tests compare them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.operators import reports
from vitrina.session import export_dir, scratch_dir
from vitrina.sources.collections import as_documents, describe_schema, union_loads
from vitrina.sources.csv_export import export_csv
from vitrina.sources.tables import read_table

BOOK_FIELDS = ["item", "valor", "categoria", "pagina", "grupo", "fecha_captura"]


def _books(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "book_docs")


def collection_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole book collection, every field, values unchanged."""
    return _books(spark, data_dir)


def schema_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The book collection's fields as read, with types; all nullable."""
    return describe_schema(spark.read.option("mergeSchema", "true").parquet(f"{data_dir.rstrip('/')}/book_docs.parquet"))


def collection_find_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every book document as JSON holding only its non-null fields."""
    return as_documents(_books(spark, data_dir), BOOK_FIELDS)


def clean_book_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid records, one for each capture, with categories spelled alike.

    The clean table is written and returned; records unfit for analysis go to
    a table of their own with the reason.
    """
    books = _books(spark, data_dir).withColumn("reason", reports.invalid_reason())
    books.where("reason is not null").write.parquet(scratch_dir(spark, "invalid-books"))
    clean = reports.one_per_capture(books.where("reason is null"))
    path = scratch_dir(spark, "clean-books")
    clean.write.parquet(path)
    return spark.read.schema(clean.schema).parquet(path)


def load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each load added to its collection and how much it repeated."""
    return reports.load_history(read_table(spark, data_dir, "load_runs"), read_table(spark, data_dir, "load_records"))


def select_item_price(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.project(_books(spark, data_dir), "doc_id", "item", "valor")


def filter_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_records(_books(spark, data_dir))


def filter_price_above(spark: SparkSession, data_dir: str, threshold: float = 50) -> DataFrame:
    return reports.above(_books(spark, data_dir), threshold=threshold)


def count_total_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.validity_counts(_books(spark, data_dir))


def count_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.count_by(_books(spark, data_dir), "grupo")


def category_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_stats(_books(spark, data_dir))


def market_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by mean price, over all records unfiltered."""
    return reports.market_report(_books(spark, data_dir))


def valid_category_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.valid_market_report(_books(spark, data_dir))


def most_expensive(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.most_expensive(_books(spark, data_dir), 1)


def preview_books(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.preview(_books(spark, data_dir), 5)


def most_expensive_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_per_group(_books(spark, data_dir), "categoria", 3)


def group_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.group_category_counts(_books(spark, data_dir))


def daily_capture_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.daily_counts(_books(spark, data_dir))


def category_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_median(_books(spark, data_dir))


def price_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_histogram(_books(spark, data_dir))


def latest_price_per_item(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.latest_price(_books(spark, data_dir))


def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_changes(_books(spark, data_dir))


def duplicate_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.duplicate_loads(_books(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.price_outliers(_books(spark, data_dir))


def category_stats_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.stats_rollup(_books(spark, data_dir))


def weekly_category_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.weekly_prices(_books(spark, data_dir))


def union_collections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Book and scrape collections as one record set, by field name."""
    books = _books(spark, data_dir).withColumn("source", F.lit("book"))
    scrapes = (read_table(spark, data_dir, "scrape_docs")
               .withColumnRenamed("identificador", "item")
               .withColumn("source", F.lit("scrape")))
    return union_loads(books, scrapes).select(
        "doc_id", "source", "item", "valor", "categoria",
        F.col("pagina").cast("int").alias("pagina"), "grupo", "fecha_captura")


def cross_collection_items(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.cross_collection_items(_books(spark, data_dir),
                                          read_table(spark, data_dir, "scrape_docs"))


def csv_export_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the book collection as CSV; a rerun overwrites the previous export."""
    path = export_dir(spark, "book_docs_csv")
    written, rows = export_csv(_books(spark, data_dir), path)
    return spark.createDataFrame([(written, rows)], "written BOOLEAN, rows BIGINT")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) for the jobs above.

FINITE = "(valor IS NOT NULL AND isfinite(valor))"

COLLECTION_SCAN_SQL = "SELECT * FROM book_docs"
SELECT_ITEM_PRICE_SQL = "SELECT doc_id, item, valor FROM book_docs"
FILTER_VALID_SQL = "SELECT * FROM book_docs WHERE item IS NOT NULL AND valor IS NOT NULL AND valor > 0"
FILTER_PRICE_ABOVE_SQL = "SELECT * FROM book_docs WHERE valor IS NOT NULL AND valor > 50"
COUNT_TOTAL_VALID_SQL = """
SELECT count(*) AS total,
       count(*) FILTER (WHERE item IS NOT NULL AND valor IS NOT NULL AND valor > 0) AS valid
FROM book_docs"""
COUNT_BY_GROUP_SQL = "SELECT grupo, count(*) AS records FROM book_docs GROUP BY grupo"
CATEGORY_PRICE_STATS_SQL = """
SELECT categoria, count(item) AS cantidad_libros, avg(valor) AS precio_promedio,
       min(valor) AS precio_minimo, max(valor) AS precio_maximo
FROM book_docs GROUP BY categoria"""
MARKET_REPORT_SQL = CATEGORY_PRICE_STATS_SQL + """
ORDER BY precio_promedio DESC NULLS LAST, categoria ASC NULLS LAST"""
VALID_CATEGORY_REPORT_SQL = f"""
SELECT categoria, count(*) AS cantidad_libros, avg(valor) AS precio_promedio,
       min(valor) AS precio_minimo, max(valor) AS precio_maximo
FROM book_docs WHERE item IS NOT NULL AND {FINITE} AND valor > 0
GROUP BY categoria ORDER BY precio_promedio DESC NULLS LAST, categoria ASC NULLS LAST"""
MOST_EXPENSIVE_SQL = """
SELECT item, categoria, fecha_captura, valor FROM book_docs
ORDER BY valor DESC NULLS LAST, item ASC NULLS LAST, categoria ASC NULLS LAST,
         fecha_captura ASC NULLS LAST
LIMIT 1"""
MOST_EXPENSIVE_PER_CATEGORY_SQL = f"""
SELECT categoria, CAST(rank AS INTEGER) AS rank, doc_id, item, valor FROM (
  SELECT *, row_number() OVER (PARTITION BY categoria
                               ORDER BY valor DESC, item ASC NULLS LAST, doc_id ASC) AS rank
  FROM book_docs WHERE {FINITE})
WHERE rank <= 3"""
GROUP_CATEGORY_COUNTS_SQL = f"""
SELECT grupo, categoria, count(*) AS records, count(*) FILTER (WHERE {FINITE}) AS priced
FROM book_docs GROUP BY grupo, categoria"""
_VALID_TIME = ("regexp_full_match(fecha_captura, "
               "'[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')")
DAILY_CAPTURE_COUNTS_SQL = f"""
SELECT CASE WHEN {_VALID_TIME} THEN try_strptime(substr(fecha_captura, 1, 10), '%Y-%m-%d')::DATE END AS day,
       grupo, count(*) AS records
FROM book_docs GROUP BY 1, 2"""
CATEGORY_PRICE_MEDIAN_SQL = f"""
SELECT categoria, count(*) AS priced, quantile_cont(valor, 0.5) AS median
FROM book_docs WHERE {FINITE} GROUP BY categoria"""
PRICE_HISTOGRAM_SQL = f"""
SELECT categoria, CAST(floor(valor / 10) * 10 AS BIGINT) AS band_low, count(*) AS records
FROM book_docs WHERE {FINITE} GROUP BY 1, 2"""
_TRIM = r"regexp_replace({0}, '^[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+|[\t\n\x0B\f\r \x{{85}}\p{{Z}}]+$', '', 'g')"
_COUNTED = f"""
SELECT doc_id, {_TRIM.format('item')} AS item, categoria, fecha_captura, valor FROM book_docs
WHERE item IS NOT NULL AND categoria IS NOT NULL AND fecha_captura IS NOT NULL AND {FINITE}"""
LATEST_PRICE_PER_ITEM_SQL = f"""
SELECT item, categoria, arg_max(valor, (fecha_captura, doc_id)) AS valor,
       max(fecha_captura) AS fecha_captura, count(*) AS captures
FROM ({_COUNTED}) GROUP BY item, categoria"""
PRICE_CHANGES_SQL = f"""
SELECT item, categoria, doc_id, fecha_captura, old_valor, valor AS new_valor FROM (
  SELECT *, lag(valor) OVER (PARTITION BY item, categoria ORDER BY fecha_captura, doc_id) AS old_valor
  FROM ({_COUNTED}))
WHERE old_valor IS NOT NULL AND old_valor <> valor"""
DUPLICATE_LOADS_SQL = """
SELECT item, valor, categoria, pagina, grupo, fecha_captura, count(*) AS copies, min(doc_id) AS first_doc
FROM book_docs GROUP BY ALL HAVING count(*) >= 2"""
PRICE_OUTLIERS_SQL = f"""
WITH q AS (SELECT categoria, quantile_cont(valor, 0.25) AS q1, quantile_cont(valor, 0.75) AS q3
           FROM book_docs WHERE {FINITE} GROUP BY categoria)
SELECT b.doc_id, b.categoria, b.valor, q.q3 + 1.5 * (q.q3 - q.q1) AS "limit"
FROM book_docs b JOIN q ON b.categoria IS NOT DISTINCT FROM q.categoria
WHERE b.valor IS NOT NULL AND isfinite(b.valor) AND b.valor > q.q3 + 1.5 * (q.q3 - q.q1)"""
CATEGORY_STATS_BY_GROUP_SQL = f"""
SELECT categoria, grupo, 'detail' AS level, count(*) AS records, avg(valor) AS mean_valor
FROM book_docs WHERE {FINITE} GROUP BY categoria, grupo
UNION ALL
SELECT categoria, NULL, 'category', count(*), avg(valor)
FROM book_docs WHERE {FINITE} GROUP BY categoria"""
WEEKLY_CATEGORY_PRICES_SQL = f"""
SELECT categoria, CAST(date_trunc('week', d) AS DATE) AS week_start, count(*) AS records,
       avg(valor) AS mean_valor, quantile_cont(valor, 0.5) AS median_valor
FROM (SELECT *, CASE WHEN {_VALID_TIME} THEN try_strptime(substr(fecha_captura, 1, 10), '%Y-%m-%d')::DATE END AS d
      FROM book_docs)
WHERE {FINITE} AND d IS NOT NULL GROUP BY 1, 2"""
UNION_COLLECTIONS_SQL = """
SELECT doc_id, 'book' AS source, item, valor, categoria, pagina, grupo, fecha_captura FROM book_docs
UNION ALL
SELECT doc_id, 'scrape', identificador, valor, NULL, NULL, grupo, fecha_captura FROM scrape_docs"""
_SIDE = """
SELECT t AS title, count(*) AS n, min(v) AS lo, max(v) AS hi FROM (
  SELECT {trim} AS t, CASE WHEN valor IS NOT NULL AND isfinite(valor) THEN valor END AS v FROM {table})
WHERE t IS NOT NULL AND t <> '' GROUP BY t"""
CROSS_COLLECTION_ITEMS_SQL = f"""
SELECT b.title, b.n AS book_records, s.n AS scrape_records, b.lo AS book_min, b.hi AS book_max,
       s.lo AS scrape_min, s.hi AS scrape_max
FROM ({_SIDE.format(trim=_TRIM.format('item'), table='book_docs')}) b
JOIN ({_SIDE.format(trim=_TRIM.format('identificador'), table='scrape_docs')}) s USING (title)"""

_SPACE = r"[\t\n\x0B\f\r \x{85}\p{Z}]"


def _trimmed(field: str) -> str:
    return f"regexp_replace({field}, '^{_SPACE}+|{_SPACE}+$', '', 'g')"


CLEAN_BOOK_TABLE_SQL = f"""
SELECT min(doc_id) AS doc_id, item, valor, categoria, pagina, grupo, fecha_captura, count(*) AS copies
FROM (SELECT * REPLACE ({_trimmed('item')} AS item, lower({_trimmed('categoria')}) AS categoria)
      FROM book_docs WHERE item IS NOT NULL AND isfinite(valor) AND valor > 0)
GROUP BY item, valor, categoria, pagina, grupo, fecha_captura"""
_AMOUNT = f"regexp_replace(replace(replace(precio, '£', ''), ',', ''), '^{_SPACE}+|{_SPACE}+$', '', 'g')"
LOAD_HISTORY_SQL = f"""
WITH tried AS (
    SELECT l.*, r.* EXCLUDE (load_id, precio),
           CASE WHEN regexp_full_match({_AMOUNT}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')
                     AND isfinite(try_cast({_AMOUNT} AS DOUBLE)) THEN try_cast({_AMOUNT} AS DOUBLE) END AS valor
    FROM load_runs l LEFT JOIN load_records r ON l.load_id = r.load_id),
ranked AS (
    SELECT *, rank() OVER (PARTITION BY coleccion, item, valor, categoria, pagina, grupo, fecha_captura
                           ORDER BY started_at, load_id) > 1 AS repeated
    FROM tried),
loads AS (
    SELECT load_id, coleccion, started_at, count(valor) AS appended, count(record_id) - count(valor) AS rejected,
           count(*) FILTER (valor IS NOT NULL AND repeated) AS repeats
    FROM ranked GROUP BY ALL)
SELECT *, CASE WHEN appended > 0 THEN repeats / appended END AS repeat_share,
       sum(appended) OVER (PARTITION BY coleccion ORDER BY started_at, load_id)::BIGINT AS collection_size
FROM loads"""
