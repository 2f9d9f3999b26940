"""Ordered work within groups, for groups of any size.

A plain window over ``partitionBy(keys)`` sorts each group in one task, which
stalls when one key holds a large share of the rows.  Here rows are
range-partitioned by key and order, so a large group spans several tasks, and
what a task needs from the rows before its own is carried over from the task
before: one row a task, or one a task and group for sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, shuffle_partitions


def in_ranges(df: DataFrame, order: list[str]) -> DataFrame:
    """``df`` range-partitioned by ``order`` and stored, with each row's ``_part``."""
    return materialize(df.repartitionByRange(shuffle_partitions(df.sparkSession), *order).withColumn("_part", F.spark_partition_id()))


def latest_before(df: DataFrame, keys: list[str], order: list[str], value: Column, name: str) -> DataFrame:
    """Add ``name``: the latest ``value`` that is not null among the rows before.

    Rows are ordered by ``order`` within ``keys``; the first row of a group gets null.
    ``order`` must tell a group's rows apart.

    A group reaches into a range only as its first, and then is the last group
    of the range before.  So each range hands on the last value of its last
    group alone.
    """
    ranged = in_ranges(df.withColumn(name, value).withColumn("_group", F.struct(*keys)), [*keys, *order])
    valued = F.when(F.col(name).isNotNull(), F.struct("_group", F.struct(*order).alias("at"), F.col(name).alias("value")))
    ends = ranged.groupBy("_part").agg(F.max("_group").alias("group"), F.max(valued).alias("last"))
    so_far = Window.partitionBy("group").orderBy("_part")
    own = F.when(F.col("last._group") == F.col("group"), F.struct("last.at", "last.value"))
    carried = ends.select(F.lead("_part").over(Window.orderBy("_part")).alias("_part"), "group", F.max(own).over(so_far)["value"].alias("_carried"))
    inside = Window.partitionBy("_part", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    carried = F.broadcast(carried.where("_part is not null").withColumnRenamed("_part", "_to"))
    return (ranged.withColumn(name, F.last(name, ignorenulls=True).over(inside))
            .join(carried, (F.col("_part") == F.col("_to")) & (F.col("_group") == F.col("group")), "left")
            .withColumn(name, F.coalesce(name, "_carried")).drop("_part", "_to", "_group", "group", "_carried"))


def with_previous(df: DataFrame, keys: list[str], order: list[str], cols: list[str], prefix: str = "prev_") -> DataFrame:
    """Add ``<prefix><col>`` for each of ``cols``: the value of the row before, in
    ``order`` within ``keys``; null for the first row of a group."""
    found = latest_before(df, keys, order, F.struct(*cols), "_previous")
    return found.select(*df.columns, *(F.col("_previous")[c].alias(prefix + c) for c in cols))


def with_running_sum(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over a group's rows up to this one.

    ``order`` must tell a group's rows apart; ``key`` may not be null.
    """
    return with_running_sums(df, key, order, {name: value})


def with_running_sums(df: DataFrame, key: str, order: list[str], values: dict[str, str]) -> DataFrame:
    """``with_running_sum`` for several values at once, given by new name."""
    ranged = in_ranges(df, [key, *order])
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ranged.groupBy(key, "_part").agg(*[F.sum(value).alias(f"_sum_{name}") for name, value in values.items()])
    earlier = parts.select(key, "_part", *[F.coalesce(F.sum(f"_sum_{name}").over(before), F.lit(0)).alias(f"_before_{name}") for name in values])
    inside = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    return (ranged.withColumns({name: F.sum(value).over(inside) for name, value in values.items()}).join(earlier, [key, "_part"])
            .withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in values})
            .drop("_part", *[f"_before_{name}" for name in values]))
