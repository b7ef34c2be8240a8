"""Readers and writers for the stored tables.

A table named NAME lives at `<base>/<NAME>.parquet`.  Reads match columns by
name against the declared schema: a missing declared column fails the read,
extra columns are ignored, and every column is cast to its declared type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sources import schemas


class MissingColumnError(ValueError):
    """A stored table lacks a column its declared schema requires."""


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, ddl: str, name: str = "table") -> DataFrame:
    """Select the declared columns of df by name, cast to their declared types."""
    declared = schemas.struct(ddl)
    present = {c.lower(): c for c in df.columns}
    missing = [f.name for f in declared.fields if f.name.lower() not in present]
    if missing:
        raise MissingColumnError(f"{name}: missing declared column(s) {missing}")
    return df.select(
        *[F.col(present[f.name.lower()]).cast(f.dataType).alias(f.name) for f in declared.fields]
    )


def read_table(spark: SparkSession, base: str, name: str, ddl: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return conform(spark.read.parquet(table_path(base, name)), ddl, name)


@dataclass(frozen=True)
class TimetableTables:
    """The five timetable tables the event feed is built from."""

    timetable: DataFrame
    calendar: DataFrame
    week_map: DataFrame
    classifications: DataFrame
    changes: DataFrame

    def with_changes(self, changes: DataFrame) -> "TimetableTables":
        return TimetableTables(self.timetable, self.calendar, self.week_map,
                               self.classifications, changes)


@dataclass(frozen=True)
class ServiceSnapshot:
    """A snapshot of the capture service: what exists before a run."""

    recorders: DataFrame
    folders: DataFrame
    users: DataFrame
    grants: DataFrame
    sessions: DataFrame


def read_timetable_tables(spark: SparkSession, base: str) -> TimetableTables:
    return TimetableTables(
        **{name: read_table(spark, base, name, ddl) for name, ddl in schemas.TIMETABLE_TABLES.items()}
    )


def read_service_snapshot(spark: SparkSession, base: str) -> ServiceSnapshot:
    return ServiceSnapshot(
        **{name: read_table(spark, base, name, ddl) for name, ddl in schemas.SERVICE_TABLES.items()}
    )


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None, compression: str | None = None) -> None:
    """Write df as a new Parquet table; refuses to replace an existing one."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_reload(spark: SparkSession, df: DataFrame, path: str,
                     partition_by: list[str] | None = None, compression: str | None = None) -> DataFrame:
    """Persist df and continue from the stored copy, cutting the lineage."""
    write_table(df, path, partition_by, compression)
    stored = spark.read.parquet(path)
    return stored.select(*df.columns)
