"""Jobs over the feed's text export: parse, quarantine, write and plan from it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import EXPORT_PARAMS, PlanParams
from slotcast.functions import times
from slotcast.jobs.common import service_snapshot, table, timetable_tables
from slotcast.jobs.plan import run_plan
from slotcast.operators.feed import event_feed
from slotcast.plans import recording_plan as rp
from slotcast.session import run_dir
from slotcast.sources import feed_text
from slotcast.sources.schemas import EVENT_COLUMNS_UTC, FEED_COLUMNS, FEED_TEXT
from slotcast.sources.tables import write_table


def feed_export_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The landed export table with its declared all-text schema."""
    return table(spark, tables_dir, "feed_export", FEED_TEXT)


def ingest_export(spark: SparkSession, text_rows: DataFrame, job: str) -> tuple[DataFrame, DataFrame]:
    """Write typed rows and quarantined rows as two tables; return both as stored."""
    classified = feed_text.classify_export(text_rows)
    out = run_dir(spark, job)
    write_table(classified, f"{out}/classified")
    stored = spark.read.parquet(f"{out}/classified")
    typed, rejected = feed_text.typed_rows(stored), feed_text.quarantined_rows(stored)
    write_table(typed, f"{out}/typed")
    write_table(rejected, f"{out}/quarantine")
    return spark.read.parquet(f"{out}/typed"), spark.read.parquet(f"{out}/quarantine")


def scan_feed_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed rows of the landed export; failures go to the quarantine table."""
    typed, _ = ingest_export(spark, feed_export_rows(spark, tables_dir), "scan_feed_export")
    return typed.select(*FEED_COLUMNS)


def feed_export_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export rows that fail parsing, with the first reason."""
    return feed_text.parse_export(feed_export_rows(spark, tables_dir))[1]


def scan_feed_csv_files(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Read landed CSV exports: (typed rows, quarantined rows)."""
    return feed_text.parse_export(feed_text.read_feed_csv(spark, path))


def export_feed_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the event feed as day-first CSV text; return the written text rows.

    The files are compressed: a feed as plain text is many times as large as the timetable.
    """
    text = feed_text.feed_as_text(event_feed(timetable_tables(spark, tables_dir)))
    path = run_dir(spark, "export_feed_csv")
    feed_text.write_feed_csv(text, path, compression="gzip")
    return feed_text.read_feed_csv(spark, path)


def export_events(typed: DataFrame, params: PlanParams) -> DataFrame:
    """Valid export rows as upcoming events: repeats removed, UTC times, window applied.

    The export's own finish time is used as given.
    """
    lo, hi = times.ts_lit(params.as_of), times.ts_lit(params.window_end)
    return (
        typed.select(*FEED_COLUMNS).distinct()
        .withColumn("start_utc", times.local_to_utc("start_time", params.zone))
        .withColumn("finish_utc", times.local_to_utc("finish_time", params.zone))
        .where(F.col("start_utc").between(lo, hi))
        .select(*EVENT_COLUMNS_UTC)
    )


def plan_recordings_from_export(spark: SparkSession, tables_dir: str,
                                params: PlanParams = EXPORT_PARAMS) -> DataFrame:
    """The import run on the landed export instead of the timetable view."""
    typed, _ = ingest_export(spark, feed_export_rows(spark, tables_dir), "plan_from_export")
    events, snapshot = export_events(typed, params), service_snapshot(spark, tables_dir)
    return run_plan(spark, lambda: rp.plan_recordings(events, snapshot, params), "plan_recordings_from_export")
