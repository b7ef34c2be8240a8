"""Jobs of the recording plan: matching, booking, provisioning and the run itself."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.config import TERM_HORIZON_HOURS, PlanParams
from slotcast.functions.text import LECTURER_PLACEHOLDER, strip_ws
from slotcast.jobs.common import persist, service_snapshot, timetable_tables
from slotcast.operators import booking
from slotcast.operators import feed as feed_ops
from slotcast.operators import matching
from slotcast.plans import recording_plan as rp
from slotcast.session import run_dir, temporary_tables
from slotcast.sources.sinks import read_plan_table, read_snapshot, write_plan, write_snapshot

DEFAULT = PlanParams()


def _plan(spark: SparkSession, tables_dir: str, params: PlanParams) -> rp.RecordingPlan:
    events = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    return rp.plan_recordings(events, service_snapshot(spark, tables_dir), params)


def run_plan(spark: SparkSession, make: Callable[[], rp.RecordingPlan], job: str) -> DataFrame:
    """Make a plan and write its action tables and outcomes; return the stored outcomes.

    The tables staged on the way are removed.
    """
    out = run_dir(spark, job)
    with temporary_tables(spark):
        paths = write_plan(make(), out)
    return read_plan_table(spark, paths, "outcomes", rp.OUTCOME_COLUMNS)


def plan_recordings(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The import run: an outcome per upcoming event; action tables written beside it."""
    return run_plan(spark, lambda: _plan(spark, tables_dir, params), "plan_recordings")


def plan_term_recordings(spark: SparkSession, tables_dir: str,
                         params: PlanParams = DEFAULT.with_(horizon_hours=TERM_HORIZON_HOURS)) -> DataFrame:
    """The import run over twelve weeks ahead."""
    return run_plan(spark, lambda: _plan(spark, tables_dir, params), "plan_term_recordings")


def plan_outcome_summary(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """How many upcoming events reached each outcome."""
    return rp.outcome_summary(_plan(spark, tables_dir, params).outcomes)


def _requests(spark: SparkSession, tables_dir: str, params: PlanParams) -> tuple[DataFrame, DataFrame]:
    """Booking requests, and the existing sessions each overlaps; no later step is computed."""
    snapshot = service_snapshot(spark, tables_dir)
    events = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    requests = persist(spark, rp.booking_requests(rp.gated_events(events, snapshot, params), params), "requests")
    return requests, booking.existing_conflicts(requests, snapshot.sessions)


def _with_slots(rows: DataFrame, requests: DataFrame) -> DataFrame:
    keys = ["recorder_id", "request_order"]
    return rows.join(requests.select(*keys, "set_id", "slot_id"), keys)


def booking_requests(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Requests of the events that reach the booking step."""
    events = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    gated = rp.gated_events(events, service_snapshot(spark, tables_dir), params)
    return rp.booking_requests(gated, params).select(
        "recorder_id", "request_order", "set_id", "slot_id", "start_utc", "end_utc", "name",
        "is_broadcast")


def existing_conflicts(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Per booking request, the existing sessions it overlaps."""
    requests, conflicts = _requests(spark, tables_dir, params)
    return _with_slots(conflicts, requests).select(
        "recorder_id", "request_order", "set_id", "slot_id", "start_utc", "end_utc",
        "conflicts_exist", "conflicting_session_ids")


def admit_bookings(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Which booking requests first-come, first-served admission accepts."""
    requests, conflicts = _requests(spark, tables_dir, params)
    admitted = booking.admit_bookings(persist(spark, conflicts, "conflicts"))
    return _with_slots(admitted, requests).select(
        "recorder_id", "request_order", "set_id", "slot_id", "start_utc", "end_utc",
        "accepted", "reason")


def new_sessions(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Sessions the plan books."""
    return _plan(spark, tables_dir, params).sessions.select(*rp.SESSION_COLUMNS)


def missing_folders(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Folders the plan creates."""
    return _plan(spark, tables_dir, params).folders.select(*rp.FOLDER_COLUMNS)


def missing_users(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Accounts the plan creates."""
    return _plan(spark, tables_dir, params).users.select(*rp.USER_COLUMNS)


def missing_grants(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Creator grants the plan adds."""
    return _plan(spark, tables_dir, params).grants.select(*rp.GRANT_COLUMNS)


def request_overlap_islands(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Chains of overlapping booking requests per recorder."""
    _, conflicts = _requests(spark, tables_dir, params)
    admitted = booking.admit_bookings(persist(spark, conflicts, "conflicts"))
    return booking.overlap_islands(persist(spark, admitted, "admitted"))


def apply_plan(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Append a plan's action tables to the snapshots, writing new snapshot versions."""
    snap = service_snapshot(spark, tables_dir)
    plan = _plan(spark, tables_dir, params)
    out = run_dir(spark, "apply_plan")
    paths = write_plan(plan, f"{out}/plan")
    stored = rp.RecordingPlan(
        decided=plan.decided, requests=plan.requests, conflicts=plan.conflicts, admitted=plan.admitted,
        folders=read_plan_table(spark, paths, "folders", rp.FOLDER_COLUMNS),
        users=read_plan_table(spark, paths, "users", rp.USER_COLUMNS),
        grants=read_plan_table(spark, paths, "grants", rp.GRANT_COLUMNS),
        sessions=read_plan_table(spark, paths, "sessions", rp.SESSION_COLUMNS),
    )
    write_snapshot(rp.apply_plan(snap, stored), f"{out}/snapshot")
    after = read_snapshot(spark, f"{out}/snapshot", snap.recorders)
    def count(df: DataFrame, name: str, column: str) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)

    result = None
    for name in ("folders", "users", "grants", "sessions"):
        row = (
            count(getattr(snap, name), name, "n_before")
            .join(count(getattr(stored, name), name, "n_added"), "table_name")
            .join(count(getattr(after, name), name, "n_after"), "table_name")
        )
        result = row if result is None else result.unionByName(row)
    return result


def event_lecturers(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """One row per lecturer position of each upcoming event's list."""
    ev = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params) \
        .select("set_id", "slot_id", "start_utc", "lecturer_ids").distinct()
    parts = ev.select("*", F.posexplode(F.split("lecturer_ids", ",", -1)).alias("position", "raw_id"))
    return parts.withColumn("lecturer_id", strip_ws("raw_id")).where(
        (F.col("lecturer_id") != "") & (F.col("lecturer_id") != LECTURER_PLACEHOLDER)
    ).select("set_id", "slot_id", "start_utc", "lecturer_ids", F.col("position").cast("int"),
             "raw_id", "lecturer_id")


def room_recorder_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each timetable room, its recorder or why none serves it."""
    tables = timetable_tables(spark, tables_dir)
    return matching.room_recorder_status(tables.timetable, service_snapshot(spark, tables_dir).recorders)


def ambiguous_recorder_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorder name keys shared by several recorders."""
    return matching.ambiguous_recorder_names(service_snapshot(spark, tables_dir).recorders)


def upcoming_unrecordable_rooms(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Rooms with classes in the window that have no recorder or several."""
    ev = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    per_room = ev.where(F.col("room_id").isNotNull()).groupBy("room_id").agg(
        F.count(F.lit(1)).alias("n_events"))
    status = matching.room_recorder_status(per_room, service_snapshot(spark, tables_dir).recorders)
    return per_room.join(status, "room_id").where(
        F.col("status").isin("no_recorder", "ambiguous_recorder")
    ).select("room_id", "status", "n_events")


def folder_matches(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Each upcoming lecturer list's top-level folder, or why none."""
    ev = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    return matching.folder_matches(ev, service_snapshot(spark, tables_dir).folders)


def search_folder_top1(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """The most relevant folder of any level for each upcoming lecturer list."""
    ev = feed_ops.upcoming_events(timetable_tables(spark, tables_dir), params)
    return matching.search_folder_top1(ev, service_snapshot(spark, tables_dir).folders)


def lecturer_user_identities(spark: SparkSession, tables_dir: str, params: PlanParams = DEFAULT) -> DataFrame:
    """Each timetable lecturer's capture-service identity and existing account."""
    tables = timetable_tables(spark, tables_dir)
    return matching.lecturer_user_identities(
        tables.timetable, service_snapshot(spark, tables_dir).users, params.domain)


def duplicate_user_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """User keys that resolve to several accounts up to case and outer spaces."""
    return matching.duplicate_user_keys(service_snapshot(spark, tables_dir).users)

