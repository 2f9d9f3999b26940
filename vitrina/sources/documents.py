"""Schemaless documents whose fields keep the types they were written with."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Names of the types that stored values have.
TYPES = {"BIGINT": "integer", "DOUBLE": "double", "STRING": "string", "TIMESTAMP": "timestamp"}


def as_mixed_documents(df: DataFrame, fields: list[str]) -> DataFrame:
    """Each row as one ``document``, a VARIANT of its ``fields``.

    Tables of different shapes can then be appended to one collection: no value
    is widened to a type that all of them share.
    """
    return df.select(F.to_variant_object(F.struct(*fields)).alias("document"))


def field_types(documents: DataFrame) -> DataFrame:
    """Per field and type of ``document``: how many documents hold it, and their
    share of all that have the field.  A null value means that the document
    lacks the field."""
    values = documents.sparkSession.sql("SELECT key AS field, schema_of_variant(value) AS type FROM {documents}, LATERAL variant_explode(document)",
                                        documents=documents).where("type <> 'VOID'")
    named = F.coalesce(F.create_map(*(F.lit(part) for pair in TYPES.items() for part in pair))[F.col("type")], F.lower("type"))
    counts = values.groupBy("field", named.alias("type")).agg(F.count("*").alias("documents"))
    totals = counts.groupBy(F.col("field").alias("of")).agg(F.sum("documents").alias("total"))
    return counts.join(totals, F.col("field") == F.col("of")).select("field", "type", "documents", (F.col("documents") / F.col("total")).alias("share"))
