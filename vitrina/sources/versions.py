"""Collections with a version per load, which appears whole or not at all.

A store is a folder with ``parts``, the Parquet tables that appends have written,
and ``manifest``, one row per load: its collection, version, load id, number of
records and part.  An append writes its part first and then adds its rows to
the manifest as a single file, whose renaming publishes them at once.  Readers
take only what the manifest names, so a load that stops half-way leaves
nothing visible, and running it again is safe.  One job at a time may append.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrina.functions.prices import parse_price
from vitrina.operators.sequences import with_running_sum

MANIFEST = "coleccion string, version bigint, load_id bigint, records bigint, part string"
RECORD = "coleccion string, version bigint, load_id bigint, record_id bigint, item string, valor double, categoria string, pagina int, grupo string, fecha_captura string"


def versions(spark: SparkSession, root: str) -> DataFrame:
    """The manifest: every version of every collection that readers can see."""
    try:
        return spark.read.schema(MANIFEST).parquet(f"{root}/manifest")
    except AnalysisException as error:
        if "PATH_NOT_FOUND" not in str(error):
            raise
        return spark.createDataFrame([], MANIFEST)


def append_loads(runs: DataFrame, tried: DataFrame, root: str) -> None:
    """Append the records of every load that the store doesn't have yet.

    ``runs`` has ``load_id``, ``coleccion`` and ``started_at``; ``tried`` the records that loads
    tried to insert, of which those whose price can be read are appended.  Loads
    take the versions after the collection's last one, by start and id, also
    those that append nothing.
    """
    spark = runs.sparkSession
    known = versions(spark, root)
    last = known.groupBy("coleccion").agg(F.max("version").alias("last"))
    fresh = runs.select("load_id", "coleccion", "started_at").join(known.select("load_id"), "load_id", "left_anti").withColumn("one", F.lit(1))
    numbered = (with_running_sum(fresh, "coleccion", ["started_at", "load_id"], "one", "number").join(last, "coleccion", "left")
                .select("load_id", "coleccion", (F.col("number") + F.coalesce("last", F.lit(0))).alias("version")))
    part = f"{root}/parts/{uuid.uuid4().hex}"
    names = [field.split()[0] for field in RECORD.split(", ")]
    tried.withColumn("valor", parse_price("precio")).where("valor is not null").join(numbered, "load_id").select(*names).write.parquet(part)
    counts = spark.read.schema(RECORD).parquet(part).groupBy("load_id").agg(F.count("*").alias("records"))
    (numbered.join(counts, "load_id", "left").na.fill(0, ["records"])
     .select("coleccion", "version", "load_id", "records", F.lit(part).alias("part")).coalesce(1).write.mode("append").parquet(f"{root}/manifest"))


def read_as_of(spark: SparkSession, root: str, collection: str | None = None, version: int | None = None) -> DataFrame:
    """Records of a collection as of a version; by default all, as of the last.

    The driver lists the parts, one for each append, not the loads in them.
    """
    named = versions(spark, root)
    if collection is not None:
        named = named.where(F.col("coleccion") == collection)
    if version is not None:
        named = named.where(F.col("version") <= version)
    parts = [row.part for row in named.where("records > 0").select("part").distinct().collect()]
    records = spark.read.schema(RECORD).parquet(*parts) if parts else spark.createDataFrame([], RECORD)
    if collection is not None:
        records = records.where(F.col("coleccion") == collection)
    return records if version is None else records.where(F.col("version") <= version)
