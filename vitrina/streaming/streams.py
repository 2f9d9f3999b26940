"""Streaming jobs: continuous loads, deduplication, extraction and reports.

Sources are folders of Parquet files that grow over time (one table per
folder or glob).  Sinks are exactly-once: outputs are written per micro-batch
id, so a replayed batch overwrites itself instead of appending twice.  Every query
keeps its progress in a checkpoint folder and resumes where it stopped.

Deduplication keeps every seen id in state, because copies may arrive
arbitrarily late; use the RocksDB state store provider
(``spark.sql.streaming.stateStore.providerClass``) so that state lives on
local disk with checkpointed changelogs instead of executor memory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.operators.pages import cards_of, digest, extracted
from vitrina.operators.records import enrich_records
from vitrina.operators.reports import price_stats
from vitrina.sources.tables import SCHEMAS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` (one file or a folder of parts)."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(f"{data_dir.rstrip('/')}/{name}.parquet*")


def _start(writer, checkpoint: str, once: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")
    return writer.start()


def append_files(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Exactly-once append of a stream to a collection's Parquet folder.

    Each micro-batch has a folder of its own, which a replay rewrites.  Other
    loads may append to the same collection; readers see both.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/stream/{batch_id}")
    return _start(stream.writeStream.outputMode("append").foreachBatch(write), checkpoint, once)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """All records of a folder that streams and loads append to."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def snapshot_batches(stream: DataFrame, path: str, checkpoint: str, once: bool = True) -> StreamingQuery:
    """Write the complete result of an aggregation per micro-batch.

    Each batch goes to ``<path>/batch=<id>`` with overwrite, so a replay after
    a failure rewrites the same folder; readers take the greatest batch.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch={batch_id}")
    return _start(stream.writeStream.outputMode("complete").foreachBatch(write), checkpoint, once)


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    snaps = spark.read.parquet(path)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.filter(F.col("batch") == F.lit(last)).drop("batch")


def load_records_stream(pending: DataFrame, records_path: str, collection_path: str,
                        tallies_path: str, checkpoints: str, once: bool = True) -> list[StreamingQuery]:
    """Continuously clean extracted records and append accepted ones.

    Three exactly-once outputs share the source: the enriched records, the
    book collection (accepted rows in the collection's shape) and running
    succeeded / failed counts.
    """
    enriched = enrich_records(pending)
    loaded = enriched.filter(F.col("loaded")).select("item", "valor", "categoria", "grupo", "fecha_captura")
    tallies = enriched.agg(F.count_if(F.col("loaded")).alias("succeeded"),
                           F.count_if(~F.col("loaded")).alias("failed"))
    return [
        append_files(enriched, records_path, f"{checkpoints}/records", once),
        append_files(loaded, collection_path, f"{checkpoints}/collection", once),
        snapshot_batches(tallies, tallies_path, f"{checkpoints}/tallies", once),
    ]


def dedup_stream(records: DataFrame, key: str = "rec_id") -> DataFrame:
    """Pass each key once, however late its copies arrive (state keeps all keys)."""
    return records.dropDuplicates([key])


def page_records_stream(fetches: DataFrame) -> DataFrame:
    """One record per product card of every fetched page as pages arrive."""
    parsed = digest(fetches.filter(F.col("html").isNotNull())
                    .select("page_id", "url", "fetched_at", "html"))
    cards = extracted(cards_of(parsed, "page_id", "url"))
    return cards.select("page_id", "url", "card_pos", "item", "precio", "bad")


def category_stats_stream(books: DataFrame) -> DataFrame:
    return price_stats(books)


def hourly_captures_stream(records: DataFrame) -> DataFrame:
    """Distinct records per team and UTC hour of capture; late rows still count."""
    unique = dedup_stream(records.select("rec_id", "grupo", "captured_at"))
    return (unique.groupBy(F.window("captured_at", "1 hour").alias("w"), "grupo")
            .agg(F.count(F.lit(1)).alias("records"))
            .select(F.col("w.start").alias("window_start"), "grupo", "records"))


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
