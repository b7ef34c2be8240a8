"""Merging top-level folders that share a name.

A name held by several folders makes every event of those lecturers
ambiguous, so nothing is recorded for them.  Merging keeps one folder per name
key and points everything else at it.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import name_key
from slotcast.sources.tables import ServiceSnapshot


def folder_merges(folders: DataFrame) -> DataFrame:
    """Top-level folders that another one of the same name key replaces: folder_id, name, kept_folder_id.

    The smallest folder_id of a key stays.
    """
    top = folders.where(F.col("parent_folder_id").isNull()).select("folder_id", "name", name_key("name").alias("_key"))
    kept = top.groupBy("_key").agg(F.min("folder_id").alias("kept_folder_id"), F.max("folder_id").alias("_last")) \
        .where(F.col("_last") > F.col("kept_folder_id"))
    return top.join(kept, "_key").where(F.col("folder_id") != F.col("kept_folder_id")) \
        .select("folder_id", "name", "kept_folder_id")


def repoint(rows: DataFrame, merges: DataFrame, column: str = "folder_id") -> DataFrame:
    """The rows with ids of replaced folders in `column` exchanged for those of the kept ones."""
    moved = merges.select(F.col("folder_id").alias("_removed"), F.col("kept_folder_id").alias("_kept"))
    return rows.join(moved, F.col(column) == F.col("_removed"), "left") \
        .withColumn(column, F.coalesce("_kept", column)).drop("_removed", "_kept")


def merge_folders(snapshot: ServiceSnapshot, merges: DataFrame) -> ServiceSnapshot:
    """The snapshot without the replaced folders; what pointed at them points at the kept ones."""
    left = snapshot.folders.join(merges.select("folder_id"), "folder_id", "left_anti")
    return replace(snapshot, folders=repoint(left, merges, "parent_folder_id"),
                   grants=repoint(snapshot.grants, merges), sessions=repoint(snapshot.sessions, merges))


def merge_summary(snapshot: ServiceSnapshot, merges: DataFrame) -> DataFrame:
    """Each replaced folder with the sessions, grants and subfolders that pointed at it."""
    out = merges
    for rows, column, name in ((snapshot.sessions, "folder_id", "n_sessions"), (snapshot.grants, "folder_id", "n_grants"),
                               (snapshot.folders, "parent_folder_id", "n_subfolders")):
        pointing = rows.select(F.col(column).alias("folder_id")).join(merges.select("folder_id"), "folder_id", "left_semi")
        out = out.join(pointing.groupBy("folder_id").agg(F.count(F.lit(1)).alias(name)), "folder_id", "left") \
            .withColumn(name, F.coalesce(name, F.lit(0)).cast("bigint"))
    return out
