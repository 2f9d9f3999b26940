"""Setting waiting records beside the prices a collection already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrina.functions.prices import parse_price
from vitrina.functions.values import capture_micros, is_finite
from vitrina.operators.reports import title_key
from vitrina.operators.sequences import latest_before


def prices_at_capture(records: DataFrame, books: DataFrame) -> DataFrame:
    """Per record the latest price of its title captured no later than itself.

    An as-of join: records and priced captures form one sequence per title and
    time, and each record takes the last capture before it.  Titles with very
    many captures span several tasks.  Of captures at one time the greatest
    ``doc_id`` counts.  Records without a title match nothing; repeats of a
    ``rec_id`` are copies and give one row.
    """
    records = (records.dropDuplicates(["rec_id"])
               .select("rec_id", "titulo", "captured_at", parse_price("precio").alias("valor"), title_key("titulo").alias("title"),
                       F.unix_micros("captured_at").alias("at")))
    known = (books.select(title_key("item").alias("title"), capture_micros("fecha_captura").alias("at"), "valor", "fecha_captura", "doc_id")
             .where(F.col("title").isNotNull() & F.col("at").isNotNull() & is_finite("valor"))
             .select("title", "at", F.col("doc_id").alias("tie"),
                     F.struct(F.col("valor").alias("known_valor"), F.col("fecha_captura").alias("known_at"), "doc_id").alias("known")))
    titled = records.where("title is not null")
    # At equal times captures come before records.
    sequence = (known.withColumn("late", F.lit(False))
                .unionByName(titled.withColumn("late", F.lit(True)).withColumn("tie", F.lpad(F.col("rec_id").cast("string"), 20, "0")), allowMissingColumns=True))
    found = latest_before(sequence, ["title"], ["at", "late", "tie"], F.col("known"), "latest").where("late")
    columns = ["rec_id", "titulo", "captured_at", "valor"]
    untitled = records.where("title is null").select(*columns, F.lit(None).cast(found.schema["latest"].dataType).alias("latest"))
    return found.select(*columns, "latest").union(untitled).select(*columns, "latest.*")
