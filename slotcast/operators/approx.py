"""Approximate aggregates: distinct counts, quantiles and heavy rooms.

Partial sketches and counts of every partition are merged, so each group is
summarised in bounded memory however many rows it holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.operators.feed import WeeklySlots

# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01
PERCENTILES = (50, 90, 99)
# Share of a year's events that makes a room frequent.
FREQUENT_SHARE = 0.01


def approx_distinct_lecturers_by_dept(timetable: DataFrame) -> DataFrame:
    """Estimated distinct lecturers (trailing spaces removed) per year and department."""
    return timetable.groupBy("set_id", "dept_id").agg(
        F.approx_count_distinct(F.rtrim("lecturer_id"), rsd=DISTINCT_RSD).cast("double")
        .alias("n_lecturers_approx"))


def approx_duration_quantiles(weekly: WeeklySlots) -> DataFrame:
    """Median, 90th and 99th percentile of event length per year and class type.

    Events are counted per length first; a group has few different lengths,
    so the ranks follow from running totals and lie within the allowed error.
    """
    group = ["set_id", "classification_name"]
    lengths = weekly.counted().where(F.col("duration").isNotNull()) \
        .groupBy(*group, "duration").agg(F.sum("n_events").alias("n"))
    all_rows = Window.partitionBy(*group)
    ranked = lengths.withColumns({
        "up_to": F.sum("n").over(all_rows.orderBy("duration")), "total": F.sum("n").over(all_rows)})
    return ranked.groupBy(*group).agg(
        F.sum("n").alias("n_events"),
        *[F.min(F.when(F.col("up_to") * 100 >= F.col("total") * percent, F.col("duration"))).alias(f"p{percent}")
          for percent in PERCENTILES])


def approx_frequent_rooms(weekly: WeeklySlots) -> DataFrame:
    """Rooms holding at least one percent of their year's events.

    Room counts are combined map-side, so the shuffle carries one partial
    count per room and partition; the shares are then exact, well inside the
    allowed error.
    """
    per_room = weekly.counted().where(F.col("room_id").isNotNull()) \
        .groupBy("set_id", "room_id").agg(F.sum("n_events").alias("n"))
    totals = per_room.groupBy("set_id").agg(F.sum("n").alias("total"))
    return per_room.join(totals, "set_id").withColumn("share_approx", F.col("n") / F.col("total")) \
        .where(F.col("share_approx") >= FREQUENT_SHARE).select("set_id", "room_id", "share_approx")
