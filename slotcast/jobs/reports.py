"""Report, quality and approximate-aggregate jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.jobs.common import service_snapshot, timetable_tables
from slotcast.operators import approx, folders, quality, reports
from slotcast.operators.feed import WeeklySlots, weekly_slots
from slotcast.sources.schemas import TIMETABLE_TABLES


def _weekly(spark: SparkSession, tables_dir: str, *columns: str) -> WeeklySlots:
    return weekly_slots(timetable_tables(spark, tables_dir), *columns)


def lecturer_weekly_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Teaching minutes and events per lecturer and week."""
    return reports.lecturer_weekly_minutes(_weekly(spark, tables_dir, "duration", "lecturer_ids"))


def module_event_minutes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and minutes per module, class type and year."""
    return reports.module_event_minutes(_weekly(spark, tables_dir, "duration", "classification_name", "module_ids"))


def room_weekly_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scheduled minutes and events per room and week."""
    return reports.room_weekly_utilisation(_weekly(spark, tables_dir, "duration", "room_id"))


def department_recording_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each department's events in rooms with exactly one recorder."""
    t = timetable_tables(spark, tables_dir)
    return reports.department_recording_coverage(
        weekly_slots(t, "room_id", "dept_id"), t.timetable, service_snapshot(spark, tables_dir).recorders)


def room_clash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping classes per room and day."""
    return reports.room_clash_summary(_weekly(spark, tables_dir, "duration", "room_id"))


def lecturer_clash_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping classes per lecturer and day."""
    return reports.lecturer_clash_summary(_weekly(spark, tables_dir, "duration", "lecturer_ids"))


def recorder_daily_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Booked recording time per recorder and UTC day."""
    return reports.recorder_daily_load(service_snapshot(spark, tables_dir).sessions)


def session_double_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlapping existing sessions on one recorder."""
    return reports.session_double_bookings(service_snapshot(spark, tables_dir).sessions)


def timetable_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows breaking each rule the feed and the plan rely on."""
    t = timetable_tables(spark, tables_dir)
    return quality.timetable_quality_report(t.timetable, t.classifications, t.week_map)


def scan_timetable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the five timetable tables with declared schemas; count rows and distinct rows."""
    t = timetable_tables(spark, tables_dir)
    return quality.table_profile({name: getattr(t, name) for name in TIMETABLE_TABLES})


def orphan_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Grants pointing at missing folders or users."""
    s = service_snapshot(spark, tables_dir)
    return quality.orphan_grants(s.grants, s.folders, s.users)


def orphan_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with a missing recorder or folder, or unusable times."""
    s = service_snapshot(spark, tables_dir)
    return quality.orphan_sessions(s.sessions, s.recorders, s.folders)


def folder_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full path of every folder."""
    return folders.folder_paths(service_snapshot(spark, tables_dir).folders)


def approx_distinct_lecturers_by_dept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct lecturers per department and year."""
    return approx.approx_distinct_lecturers_by_dept(timetable_tables(spark, tables_dir).timetable)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate event-length percentiles per class type and year."""
    return approx.approx_duration_quantiles(_weekly(spark, tables_dir, "duration", "classification_name"))


def approx_frequent_rooms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rooms holding at least one percent of a year's events."""
    return approx.approx_frequent_rooms(_weekly(spark, tables_dir, "room_id"))
