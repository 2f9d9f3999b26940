"""Document collections as Spark sources and sinks.

A collection store is only a Spark format name, a location and options:
``Store("parquet", "/shared/books")`` for files, or
``Store("mongodb", options={"connection.uri": ..., "database": ...})``
for a document database reached through its Spark connector.  Loads only
append (a rerun appends again; nothing is deduplicated), and reads take the
union of every field any document holds, absent fields reading as null.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

FILE_FORMATS = {"parquet", "json", "orc"}


@dataclass(frozen=True)
class Store:
    format: str = "parquet"
    root: str | None = None
    options: dict[str, str] = field(default_factory=dict)

    def location(self, name: str) -> str | None:
        if self.format in FILE_FORMATS:
            if not self.root:
                raise ValueError(f"a {self.format} store needs a root folder")
            return f"{self.root.rstrip('/')}/{name}"
        return None

    def _options(self, name: str) -> dict[str, str]:
        opts = dict(self.options)
        if self.format not in FILE_FORMATS:
            opts.setdefault("collection", name)
        return opts


def from_records(spark: SparkSession, rows: list, schema: T.StructType | str) -> DataFrame:
    """Records already in memory (a short list typed by hand) as a DataFrame."""
    return spark.createDataFrame(rows, schema)


def read_collection(spark: SparkSession, store: Store, name: str,
                    schema: T.StructType | None = None) -> DataFrame:
    """Load a whole collection; without ``schema`` every field is inferred.

    File stores merge the schemas of all appended parts, so documents
    written without a field read it as null.
    """
    reader = spark.read.format(store.format).options(**store._options(name))
    if schema is not None:
        reader = reader.schema(schema)
    elif store.format in {"parquet", "orc"}:
        reader = reader.option("mergeSchema", "true")
    location = store.location(name)
    if location:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.load(location) if location else reader.load()


def append_collection(df: DataFrame, store: Store, name: str) -> None:
    """Append records to a collection; no key, no upsert, no deduplication."""
    writer = df.write.format(store.format).mode("append").options(**store._options(name))
    location = store.location(name)
    if location:
        writer.save(location)
    else:
        writer.save()


def as_documents(df: DataFrame, fields: list[str], key: str = "doc_id") -> DataFrame:
    """Each row as a JSON object holding only its non-null fields.

    ``to_json`` drops null fields and writes NaN as the string "NaN".
    """
    return df.select(key, F.to_json(F.struct(*fields)).alias("document"))


def describe_schema(df: DataFrame, nullable_all: bool = True) -> DataFrame:
    """One row per field of a collection as read: position, name, type, nullable.

    The rows come from the schema the scan resolved (for a collection, the
    union of its documents' fields).
    """
    rows = [(i + 1, f.name, f.dataType.simpleString().lower(), True if nullable_all else f.nullable)
            for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(
        rows, "position INT, column STRING, type STRING, nullable BOOLEAN")


def union_loads(*dfs: DataFrame) -> DataFrame:
    """Union of differently shaped loads by field name; missing fields null."""
    out = dfs[0]
    for df in dfs[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out
