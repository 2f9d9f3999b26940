"""Streaming jobs run to the end of their input, returning their sink tables.

Each job streams a table's files with an ``availableNow`` trigger, so it
processes everything present and stops; run again it resumes
from its checkpoint beside the output and only picks up new files.  Files of a
streamed table must never change: one replaced under its old name is not read
again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.session import collection_dir
from vitrina.streaming import streams as st
from vitrina.streaming.price_jumps import standing_warnings, warn_of_jumps


def stream_records_load(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Append waiting records to the book collection that batch loads share."""
    books = f"{work}/collection" if work else collection_dir(spark, data_dir, "category")
    work = work or collection_dir(spark, data_dir, "stream-records-load")
    queries = st.load_records_stream(
        st.table_stream(spark, data_dir, "pending_records"),
        f"{work}/records", f"{books}/book_docs", f"{work}/tallies", f"{work}/checkpoints")
    st.await_all(queries)
    return st.read_batches(spark, f"{work}/records")


def stream_dedup_records(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or collection_dir(spark, data_dir, "stream-dedup")
    stream = st.dedup_stream(st.table_stream(spark, data_dir, "pending_records"))
    st.append_files(stream, f"{work}/records", f"{work}/checkpoint").awaitTermination()
    return st.read_batches(spark, f"{work}/records")


def stream_page_extract(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or collection_dir(spark, data_dir, "stream-pages")
    stream = st.page_records_stream(st.table_stream(spark, data_dir, "catalog_pages"))
    st.append_files(stream, f"{work}/records", f"{work}/checkpoint").awaitTermination()
    return st.read_batches(spark, f"{work}/records")


def stream_category_stats(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or collection_dir(spark, data_dir, "stream-stats")
    stream = st.category_stats_stream(st.table_stream(spark, data_dir, "book_docs"))
    st.snapshot_batches(stream, f"{work}/snapshots", f"{work}/checkpoint").awaitTermination()
    return st.latest_snapshot(spark, f"{work}/snapshots")


def stream_hourly_captures(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    work = work or collection_dir(spark, data_dir, "stream-hourly")
    stream = st.hourly_captures_stream(st.table_stream(spark, data_dir, "pending_records"))
    st.snapshot_batches(stream, f"{work}/snapshots", f"{work}/checkpoint").awaitTermination()
    return st.latest_snapshot(spark, f"{work}/snapshots")


def stream_price_jumps(spark: SparkSession, data_dir: str, work: str | None = None) -> DataFrame:
    """Captures whose price at least doubled or halved since the one before, as
    misread prices do."""
    work = work or collection_dir(spark, data_dir, "stream-price-jumps")
    warn_of_jumps(st.table_stream(spark, data_dir, "book_docs"), work)
    return standing_warnings(spark, work)


_WS = r"[\t\n\x0B\f\r \x{85}\p{Z}]"
STREAM_PRICE_JUMPS_SQL = f"""
WITH captures AS (SELECT regexp_replace(item, '^{_WS}+|{_WS}+$', '', 'g') AS item, categoria, doc_id, fecha_captura, valor FROM book_docs
                  WHERE item IS NOT NULL AND categoria IS NOT NULL AND fecha_captura IS NOT NULL AND isfinite(valor) AND valor > 0)
SELECT item, categoria, doc_id, fecha_captura, lag(valor) OVER book AS old_valor, valor AS new_valor FROM captures
WINDOW book AS (PARTITION BY item, categoria ORDER BY fecha_captura, doc_id)
QUALIFY new_valor >= 2 * old_valor OR 2 * new_valor <= old_valor"""

STREAM_HOURLY_CAPTURES_SQL = """
SELECT time_bucket(INTERVAL 1 HOUR, captured_at AT TIME ZONE 'UTC') AS window_start, grupo,
       count(DISTINCT rec_id) AS records
FROM pending_records GROUP BY 1, 2"""
