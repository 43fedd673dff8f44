"""Row numbers within groups that stay spread when one group is huge."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import staged
from .joins import bounded_broadcast


def row_number_spread(df: DataFrame, group_cols: list[str], order: list[Column],
                      name: str = "rank", tasks: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row in its group under ``order``.

    ``order`` must make the order total inside a group (end it with a unique
    column). The result equals ``row_number()`` over a window partitioned by
    ``group_cols``, but no group is ever held by one task: the rows are
    range-partitioned on (group, order), so a group holding a third of all rows
    spans many partitions. Each row gets its index inside its partition; a
    small table of per-(group, partition) counts, bounded by groups plus
    partitions, gives each partition's offset within the group.

    ``tasks`` sets how many tasks sort the rows, if not the session's default.

    The tagged rows are checkpointed (reliably, under the session's checkpoint
    folder) so partition indexes and positions cannot change if a lost executor
    forces part of the plan to run again.
    """
    keys = [F.col(c).asc() for c in group_cols] + list(order)
    tagged = staged(df.repartitionByRange(*[tasks] * (tasks is not None), *keys).sortWithinPartitions(*keys)
                    .withColumn("_pid", F.spark_partition_id())
                    .withColumn("_mid", F.monotonically_increasing_id()))
    runs = tagged.groupBy(*group_cols, "_pid").agg(F.count(F.lit(1)).alias("_c"),
                                                   F.min("_mid").alias("_m0"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = runs.select(*group_cols, "_pid", "_m0",
                          F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_off"))
    return (tagged.join(bounded_broadcast(offsets), [*group_cols, "_pid"])
            .withColumn(name, F.col("_off") + F.col("_mid") - F.col("_m0") + F.lit(1))
            .drop("_pid", "_mid", "_m0", "_off"))
