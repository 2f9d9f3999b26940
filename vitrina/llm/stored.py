"""Intermediate tables in the shared folder, so a lost executor costs no rerun."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vitrina.session import scratch_dir


def store(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once to the cluster's shared folder and read it back.

    Later steps start from the files: they neither repeat the work before nor
    depend on shuffle files of executors that may be gone.
    """
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
