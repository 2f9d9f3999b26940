"""Exact percentiles per group without gathering a group in one task.

``exact_percentiles`` gives, per group, the value at position ``p * (n - 1)``
of the ascending list (0-based, linear interpolation between the two
closest ranks), so ``p = 0.5`` is the median: the middle value, or the mean
of the two middle values.

Spark's ``percentile`` merges a group's whole value -> count map in one task.
Here the work stays distributed even when one group holds a large share of
the rows:

1. count rows per (group, value) - a partial aggregate;
2. range-partition those counts by (group, value), so a hot group spans
   many tasks, and sum the counts per (task, group) - a small table;
3. running sums over that small table give each task the rank offset of its
   first value per group (and the group size), and a running sum inside the
   task gives every value the ranks it covers;
4. the few values covering the target ranks are kept and interpolated.

Group keys may be null; a null key is a group of its own.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitrina.session import materialize, shuffle_partitions


def _null_safe_join(left: DataFrame, right: DataFrame, cols: list[str]) -> DataFrame:
    renamed = right.select(*[F.col(c).alias(f"_r_{c}") if c in cols else F.col(c) for c in right.columns])
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(renamed[f"_r_{c}"]) for c in cols])
    return left.join(renamed, cond).drop(*[f"_r_{c}" for c in cols])


def exact_percentiles(df: DataFrame, keys: list[str], value: str, probs: dict[str, float]) -> DataFrame:
    """One row per group: ``keys``, ``n`` and one column per name in ``probs``.

    ``df`` must already hold only the rows to count (non-null ``value``).
    """
    counts = df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    # Stored, so that both uses below see the same partition ids.
    ranged = materialize(counts.repartitionByRange(shuffle_partitions(df.sparkSession), *keys, value)
                         .withColumn("_pid", F.spark_partition_id()))
    per_task = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_pc"))
    group = Window.partitionBy(*keys)
    earlier = group.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_task.select("_pid", *keys,
                              F.coalesce(F.sum("_pc").over(earlier), F.lit(0)).alias("_off"),
                              F.sum("_pc").over(group).alias("n"))

    inside = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    covered = (_null_safe_join(ranged, offsets, ["_pid", *keys])
               .withColumn("_hi", F.col("_off") + F.sum("_c").over(inside))
               .withColumn("_lo", F.col("_hi") - F.col("_c")))

    targets = []
    for name, p in probs.items():
        position = F.lit(p) * (F.col("n") - 1)
        first = F.floor(position) + 1                      # 1-based rank below the position
        second = F.least(first + 1, F.col("n"))            # and the one above it
        frac = position - F.floor(position)
        for part, rank in (("a", first), ("b", second)):
            targets.append(F.struct(F.lit(name).alias("name"), F.lit(part).alias("part"),
                                    frac.alias("frac"), rank.alias("rank")))
    hits = F.filter(F.array(*targets), lambda t: (F.col("_lo") < t["rank"]) & (t["rank"] <= F.col("_hi")))
    picked = (covered.select(*keys, "n", F.col(value).alias("_v"), F.explode(hits).alias("t"))
              .select(*keys, "n", "_v", F.col("t.name").alias("_name"), F.col("t.part").alias("_part"),
                      F.col("t.frac").alias("_frac")))
    values = (picked.groupBy(*keys, "n", "_name", "_frac")
              .agg(F.max(F.when(F.col("_part") == "a", F.col("_v"))).alias("_a"),
                   F.max(F.when(F.col("_part") == "b", F.col("_v"))).alias("_b"))
              .withColumn("_q", F.when(F.col("_frac") == 0, F.col("_a"))
                          .otherwise((1 - F.col("_frac")) * F.col("_a") + F.col("_frac") * F.col("_b"))))
    return values.groupBy(*keys, "n").agg(*[
        F.max(F.when(F.col("_name") == name, F.col("_q"))).alias(name) for name in probs])
