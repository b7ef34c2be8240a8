"""Data-quality checks over the timetable and the service snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions import times
from slotcast.session import broadcast_bounded

# Rules of the timetable quality report, in report order.
TIMETABLE_RULES = [
    "duplicate_row", "missing_lead_entry", "total_mismatch", "null_start_time", "bad_start_time",
    "bad_duration", "no_room", "unknown_class", "unknown_pattern", "bad_week_day",
]


def timetable_quality_report(timetable: DataFrame, classifications: DataFrame,
                             week_map: DataFrame) -> DataFrame:
    """Rows and slots breaking each rule the feed and the plan rely on."""
    tt = timetable
    slot = tt.groupBy("set_id", "slot_id").agg(
        F.bool_or(F.col("slot_entry") == 1).alias("_has_lead"),
        F.count_distinct("slot_entry").alias("_n_entries"),
        F.min(F.coalesce("slot_total", F.lit(1))).alias("_tot_lo"),
        F.max(F.coalesce("slot_total", F.lit(1))).alias("_tot_hi"),
    )
    classes = broadcast_bounded(
        classifications.select("set_id", F.col("class_id").alias("classif")).distinct()
        .withColumn("_known_class", F.lit(True)))
    patterns = broadcast_bounded(
        week_map.select("set_id", "week_id").distinct().withColumn("_known_pattern", F.lit(True)))
    rows = (
        tt.join(slot, ["set_id", "slot_id"], "left")
        .join(classes, ["set_id", "classif"], "left")
        .join(patterns, ["set_id", "week_id"], "left")
    )
    checks = {
        "missing_lead_entry": ~F.coalesce(F.col("_has_lead"), F.lit(False)),
        "total_mismatch": (F.col("_tot_lo") != F.col("_n_entries")) | (F.col("_tot_hi") != F.col("_n_entries")),
        "null_start_time": F.col("start_time").isNull(),
        "bad_start_time": F.col("start_time").isNotNull() & ~times.is_valid_time_text("start_time"),
        "bad_duration": F.col("duration").isNull() | (F.col("duration") <= 0),
        "no_room": F.col("room_id").isNull() | (F.trim("room_id") == ""),
        "unknown_class": F.col("_known_class").isNull(),
        "unknown_pattern": F.col("_known_pattern").isNull(),
        "bad_week_day": F.col("week_day").isNull() | ~F.col("week_day").between(1, 7),
    }
    broken = rows.select(
        "set_id", "slot_id",
        F.explode(F.filter(
            F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(name)) for name, cond in checks.items()]),
            lambda r: r.isNotNull())).alias("rule"),
    )
    per_rule = broken.groupBy("rule").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("set_id", "slot_id").alias("n_slots"))
    copies = tt.groupBy(*tt.columns).agg(F.count(F.lit(1)).alias("_copies")).where(F.col("_copies") > 1)
    dup = copies.agg(
        F.coalesce(F.sum(F.col("_copies") - 1), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_distinct("set_id", "slot_id").alias("n_slots"),
    ).select(F.lit("duplicate_row").alias("rule"), "n_rows", "n_slots")
    found = per_rule.unionByName(dup)
    spark: SparkSession = timetable.sparkSession
    rules = spark.createDataFrame([(r,) for r in TIMETABLE_RULES], "rule string")
    return rules.join(found, "rule", "left").select(
        "rule",
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"),
        F.coalesce("n_slots", F.lit(0)).cast("bigint").alias("n_slots"),
    )


def table_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: row count and number of distinct rows.

    Rows are dealt before they are grouped, as nearly all of them differ: a
    task that reads a large file part would hold all its rows to no avail.
    """
    out = None
    for name, df in tables.items():
        copies = df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
        row = copies.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct_rows")) \
            .select(F.lit(name).alias("table_name"), "n_rows", "n_distinct_rows")
        out = row if out is None else out.unionByName(row)
    return out


def orphan_grants(grants: DataFrame, folders: DataFrame, users: DataFrame) -> DataFrame:
    """Grant rows pointing at a folder or user that the snapshots lack."""
    g = grants.groupBy("folder_id", "user_id", "role").agg(F.count(F.lit(1)).alias("n_copies"))
    f = folders.select("folder_id").distinct().withColumn("_f", F.lit(True))
    u = users.select("user_id").distinct().withColumn("_u", F.lit(True))
    j = g.join(f, "folder_id", "left").join(u, "user_id", "left")
    return j.select(
        "folder_id", "user_id", "role",
        F.col("_f").isNull().alias("missing_folder"), F.col("_u").isNull().alias("missing_user"),
        "n_copies",
    ).where(F.col("missing_folder") | F.col("missing_user"))


def orphan_sessions(sessions: DataFrame, recorders: DataFrame, folders: DataFrame) -> DataFrame:
    """Sessions with a missing recorder, an unknown folder or unusable times."""
    r = recorders.select("recorder_id").distinct().withColumn("_r", F.lit(True))
    f = folders.select("folder_id").distinct().withColumn("_f", F.lit(True))
    j = sessions.join(r, "recorder_id", "left").join(f, "folder_id", "left")
    out = j.select(
        "session_id",
        (F.col("recorder_id").isNull() | F.col("_r").isNull()).alias("no_recorder"),
        (F.col("folder_id").isNotNull() & F.col("_f").isNull()).alias("unknown_folder"),
        (F.col("start_utc").isNull() | F.col("end_utc").isNull()
         | F.coalesce(F.col("end_utc") <= F.col("start_utc"), F.lit(True))).alias("bad_times"),
    )
    return out.where(F.col("no_recorder") | F.col("unknown_folder") | F.col("bad_times"))
