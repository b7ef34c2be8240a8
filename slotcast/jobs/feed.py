"""Jobs that build, inspect and export the event feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.config import PlanParams
from slotcast.jobs.common import persist, timetable_tables
from slotcast.operators import feed as feed_ops
from slotcast.operators.slots import slot_lists as slot_lists_op

DEFAULT = PlanParams()


def timetable_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dated event feed of all slots, written as a table."""
    tables = timetable_tables(spark, tables_dir)
    return persist(spark, feed_ops.event_feed(tables), "timetable_events")


def slot_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lecturer and module list texts of every slot."""
    return slot_lists_op(timetable_tables(spark, tables_dir).timetable)


def upcoming_events(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Classes starting in the next 24 hours, with UTC times."""
    return feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)


def slot_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated occurrence of every slot entry."""
    return feed_ops.slot_occurrences(timetable_tables(spark, tables_dir))


def feed_duplicate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed events that appear more than once."""
    tables = timetable_tables(spark, tables_dir)
    weekly = feed_ops.weekly_slots(tables, *feed_ops.FEED_SLOT_COLUMNS)
    return feed_ops.feed_duplicate_events(weekly, tables.changes)
