"""Warnings about book prices that at least double or halve, while records arrive.

A book's captures are compared in order of their time, however late they
arrive.  A late capture may disprove an earlier warning, which is then withdrawn.

Each micro-batch adds its captures to those kept, compares all captures of the books
it brings anything of, and logs what it warns of and withdraws; the last entry
for a document counts.  Captures and log are Parquet folders with one folder a
batch, which a replay rewrites, so a restarted stream neither loses nor repeats an entry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vitrina.functions.values import is_finite, strip_unicode
from vitrina.operators.sequences import with_previous
from vitrina.session import materialize

BOOK = ["item", "categoria"]
#: Columns of the kept captures and of the log; ``version`` is the batch.
CAPTURES = "item string, categoria string, fecha_captura string, doc_id string, valor double, version bigint"
WARNINGS = "item string, categoria string, doc_id string, fecha_captura string, old_valor double, new_valor double, version bigint"


def counted(books: DataFrame) -> DataFrame:
    """Captures with a title, category and time and a finite price above zero."""
    usable: Column = F.col("item").isNotNull() & F.col("categoria").isNotNull() & F.col("fecha_captura").isNotNull() & is_finite("valor") & (F.col("valor") > 0)
    return books.where(usable).select(strip_unicode("item").alias("item"), "categoria", "fecha_captura", "doc_id", "valor")


def jumps(captures: DataFrame) -> DataFrame:
    """Captures whose price is at least twice or at most half that of the book's one before."""
    compared = with_previous(captures, BOOK, ["fecha_captura", "doc_id", "valor"], ["valor"])
    return (compared.where((F.col("valor") >= 2 * F.col("prev_valor")) | (2 * F.col("valor") <= F.col("prev_valor")))
            .select(*BOOK, "doc_id", "fecha_captura", F.col("prev_valor").alias("old_valor"), F.col("valor").alias("new_valor")))


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).option("recursiveFileLookup", "true").parquet(path)


def _standing(log: DataFrame) -> DataFrame:
    return (log.groupBy(*BOOK, "doc_id").agg(F.max(F.struct("version", "fecha_captura", "old_valor", "new_valor")).alias("last"))
            .where("last.new_valor is not null").select(*BOOK, "doc_id", "last.fecha_captura", "last.old_valor", "last.new_valor"))


def warn_of_jumps(books: DataFrame, path: str, once: bool = True) -> list[StreamingQuery]:
    """Start warning over a stream of book documents; captures, log and progress
    go to ``path``.

    With ``once`` the stream takes what is there and ends.  A document delivered
    again counts once.
    """
    def compare(batch: DataFrame, version: int) -> None:
        spark = batch.sparkSession
        batch.withColumn("version", F.lit(version).cast("bigint")).write.mode("overwrite").parquet(f"{path}/captures/{version}")
        touched = _read(spark, f"{path}/captures/{version}", CAPTURES).select(*BOOK).distinct()
        kept = _read(spark, f"{path}/captures", CAPTURES).where(F.col("version") <= version).drop("version")
        now = materialize(jumps(kept.join(touched, BOOK, "left_semi").distinct()))
        before = _standing(_read(spark, f"{path}/warnings", WARNINGS).where(F.col("version") < version).join(touched, BOOK, "left_semi"))
        gone = before.join(now, [*BOOK, "doc_id"], "left_anti").select(*BOOK, "doc_id", *(F.lit(None).alias(name) for name in ("fecha_captura", "old_valor", "new_valor")))
        # Stored first: a replay replaces files that the log is read from.
        entries = materialize(now.subtract(before).union(gone).withColumn("version", F.lit(version).cast("bigint")))
        entries.write.mode("overwrite").parquet(f"{path}/warnings/{version}")

    spark = books.sparkSession
    # Readers may look before anything is logged.
    for name in ("captures", "warnings"):
        folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).mkdirs(folder)
    writer = counted(books).writeStream.foreachBatch(compare).option("checkpointLocation", f"{path}/progress/jumps")
    query = (writer.trigger(availableNow=True) if once else writer.trigger(processingTime="30 seconds")).start()
    if once:
        query.awaitTermination()
    return [query]


def standing_warnings(spark: SparkSession, path: str) -> DataFrame:
    """Warnings that no later capture has disproved."""
    return _standing(_read(spark, f"{path}/warnings", WARNINGS))
