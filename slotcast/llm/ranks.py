"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import staged


def numbered(rows: DataFrame, group: str, order: list[str]) -> DataFrame:
    """The rows with `number`, their place in their group from 0 (nulls first).

    Rows are sorted over all partitions, so a group is spread over as many
    tasks as it needs; each partition's rows follow those that earlier ones
    have of the group.  The row id keeps equal rows from meeting in one
    partition.  Groups are equal when null in both; `row`, `id`, `part` and
    `number` are names that the rows must not use.
    """
    keys = [group, *order, "row"]
    spread = rows.withColumn("row", F.monotonically_increasing_id())
    ids = spread.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("row").withColumn("id", F.monotonically_increasing_id())
    ids = staged(ids.withColumn("part", F.shiftright("id", 33)), "sorted-rows")
    parts = ids.groupBy(group, "part").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    earlier = F.sum("n").over(Window.partitionBy(group).orderBy("part")) - F.col("n")
    shifts = parts.select(F.col(group).alias("of_group"), F.col("part").alias("of_part"), (earlier - F.col("first")).alias("shift"))
    joined = ids.join(shifts, F.col(group).eqNullSafe(F.col("of_group")) & (F.col("part") == F.col("of_part")))
    return joined.withColumn("number", F.col("id") + F.col("shift")).drop("id", "part", "of_group", "of_part", "shift")
