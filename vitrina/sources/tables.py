"""Declared schemas of the catalogue tables and a reader for them.

Tables live as ``<data_dir>/<name>.parquet``.  Reading with a declared
schema keeps every job's output types stable and lets Parquet prune columns
and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CRAWL_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("added_at", T.TimestampType()),
])

CATALOG_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("content_type", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
    T.StructField("error", T.StringType()),
])

BOOK_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("item", T.StringType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("pagina", T.IntegerType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("fecha_captura", T.StringType()),
])

SCRAPE_DOCS = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("identificador", T.StringType()),
    T.StructField("valor", T.DoubleType()),
    T.StructField("fecha_captura", T.StringType()),
    T.StructField("grupo", T.StringType()),
])

PENDING_RECORDS = T.StructType([
    T.StructField("rec_id", T.LongType()),
    T.StructField("titulo", T.StringType()),
    T.StructField("precio", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("source_url", T.StringType()),
    T.StructField("captured_at", T.TimestampType()),
])

LOAD_RUNS = T.StructType([
    T.StructField("load_id", T.LongType()),
    T.StructField("coleccion", T.StringType()),
    T.StructField("started_at", T.TimestampType()),
])

LOAD_RECORDS = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("load_id", T.LongType()),
    T.StructField("item", T.StringType()),
    T.StructField("precio", T.StringType()),
    T.StructField("categoria", T.StringType()),
    T.StructField("pagina", T.IntegerType()),
    T.StructField("grupo", T.StringType()),
    T.StructField("fecha_captura", T.StringType()),
])

SHOP_JOBS = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("selector_contenedor", T.StringType()),
    T.StructField("selector_dato_a", T.StringType()),
    T.StructField("selector_dato_b", T.StringType()),
    T.StructField("selector_siguiente", T.StringType()),
])

SHOP_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

SCHEMAS = {
    "crawl_jobs": CRAWL_JOBS,
    "catalog_pages": CATALOG_PAGES,
    "book_docs": BOOK_DOCS,
    "scrape_docs": SCRAPE_DOCS,
    "pending_records": PENDING_RECORDS,
    "load_runs": LOAD_RUNS,
    "load_records": LOAD_RECORDS,
    "shop_jobs": SHOP_JOBS,
    "shop_pages": SHOP_PAGES,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))
