"""The recording plan: one outcome per upcoming event and four action tables.

For every event in the look-ahead window the plan decides, in this order:

  invalid_event       NULL room or finish, or a trimmed end not after the start
  no_recorder         no recorder is named after the room
  ambiguous_recorder  several recorders are
  ambiguous_folder    several top-level folders are named after the lecturer list
  conflict_existing   the recording would overlap an existing session
  conflict_batch      it would overlap a request accepted earlier in this run
  scheduled           a new session is booked

and plans what the capture service lacks: a folder per lecturer list,
accounts for the lecturers and Creator grants on the folder (for every event
that passes the folder step, clashing or not), and the booked sessions.

New ids derive from natural keys (see functions.ids), so a repeated run
plans the same rows, and once a plan is applied a new run plans nothing:
folders, users and grants then exist and each formerly scheduled event meets
its own session.

Events are wide and a term has very many, so what follows from an event's own
columns (name keys, new ids, session names) is derived where it is needed and
not carried from table to table.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.config import PlanParams
from slotcast.functions import times
from slotcast.functions.ids import stable_id
from slotcast.functions.text import LECTURER_PLACEHOLDER, list_ids, name_key, session_name
from slotcast.operators.booking import admit_bookings, existing_conflicts, number_requests
from slotcast.operators.matching import folder_catalogue, recorder_catalogue, user_key, with_room_key
from slotcast.sources.schemas import EVENT_COLUMNS_UTC
from slotcast.sources.tables import ServiceSnapshot

OUTCOMES = [
    "invalid_event", "no_recorder", "ambiguous_recorder", "ambiguous_folder",
    "conflict_existing", "conflict_batch", "scheduled",
]
# Outcomes of events that reach the folder step, and of those that reach the user step.
PAST_RECORDER = ["ambiguous_folder", "conflict_existing", "conflict_batch", "scheduled"]
PAST_FOLDER = ["conflict_existing", "conflict_batch", "scheduled"]

OUTCOME_COLUMNS = EVENT_COLUMNS_UTC + [
    "end_utc", "outcome", "recorder_id", "folder_id", "session_id", "conflicting_session_ids",
]
FOLDER_COLUMNS = ["folder_id", "name", "parent_folder_id", "is_public"]
USER_COLUMNS = [
    "user_id", "user_key", "first_name", "last_name", "email", "email_session_notifications",
    "system_role", "user_bio",
]
GRANT_COLUMNS = ["folder_id", "user_id", "role"]
SESSION_COLUMNS = [
    "session_id", "name", "folder_id", "recorder_id", "is_broadcast", "start_utc", "end_utc",
]

# Defaults of accounts the plan creates for lecturers.
NEW_USER_FIRST_NAME = "Foo"
NEW_USER_LAST_NAME = "Bar"
NEW_USER_ROLE = "None"


@dataclass(frozen=True)
class RecordingPlan:
    """Per-event decisions plus the four action tables of one run."""

    decided: DataFrame      # events with every decision column (internal)
    requests: DataFrame     # booking requests with request_order
    conflicts: DataFrame    # per request: clashing existing sessions
    admitted: DataFrame     # per request: accepted and reason
    folders: DataFrame
    users: DataFrame
    grants: DataFrame
    sessions: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        return self.decided.select(*OUTCOME_COLUMNS)


def _stage(df: DataFrame) -> DataFrame:
    """Materialise a result reused by several later steps as a table in the shared
    checkpoint folder, cutting its lineage; one job computes and writes it."""
    from slotcast.session import run_dir
    from slotcast.sources.tables import write_and_reload

    return write_and_reload(df.sparkSession, df, run_dir(df.sparkSession, "plan-stage"), compression="zstd")


def gated_events(events: DataFrame, snapshot: ServiceSnapshot, params: PlanParams,
                 room_names: DataFrame | None = None, known_by: str = "name") -> DataFrame:
    """`events` with their recorder and folder; `gate` says why one cannot be booked."""
    ev = with_room_key(events.select(*EVENT_COLUMNS_UTC), room_names).withColumns({
        "end_utc": times.add_minutes("finish_utc", -params.trim_minutes),
        "folder_key": name_key("lecturer_ids"),
    })
    rec = recorder_catalogue(snapshot.recorders, known_by).select(
        F.col("name_key").alias("room_key"), "n_recorders", F.col("recorder_id").alias("_rec_id"))
    fol = folder_catalogue(snapshot.folders).select(
        F.col("name_key").alias("folder_key"), "n_folders", F.col("folder_id").alias("_found_folder"))
    ev = ev.join(rec, "room_key", "left").join(fol, "folder_key", "left")

    n_rec = F.coalesce(F.col("n_recorders"), F.lit(0))
    n_fol = F.coalesce(F.col("n_folders"), F.lit(0))
    invalid = (F.col("room_id").isNull() | F.col("finish_utc").isNull()
               | F.coalesce(F.col("end_utc") <= F.col("start_utc"), F.lit(True)))
    gate = (
        F.when(invalid, "invalid_event")
        .when(n_rec == 0, "no_recorder")
        .when(n_rec > 1, "ambiguous_recorder")
        .when(n_fol > 1, "ambiguous_folder")
    )
    return ev.select(
        *EVENT_COLUMNS_UTC, "end_utc", gate.alias("gate"), F.when(n_rec == 1, F.col("_rec_id")).alias("recorder_id"),
        F.when(n_fol == 1, F.col("_found_folder")).alias("found_folder"), (n_fol == 0).alias("folder_missing"))


def _planned_folder() -> Column:
    """The id of the folder that the plan creates for an event's lecturer list."""
    key = name_key("lecturer_ids")
    return F.when(key.isNotNull(), stable_id("folder", key.alias("folder_key")))


def booking_requests(gated: DataFrame, params: PlanParams) -> DataFrame:
    """The numbered booking requests of the events that pass the gate."""
    return number_requests(gated.where(F.col("gate").isNull()), params.zone)


def plan_recordings(events: DataFrame, snapshot: ServiceSnapshot, params: PlanParams, stage=_stage,
                    room_names: DataFrame | None = None, known_by: str = "name") -> RecordingPlan:
    """Plan the recordings of `events` (rows shaped like upcoming events).

    room_names is an optional lookup table (room_id, recorder_name) for rooms
    whose recorder is not named after the room.  With known_by="external_id"
    rooms, or that table's recorder_name, refer to recorders by external id.
    """
    ev = stage(gated_events(events, snapshot, params, room_names, known_by))
    requests = stage(booking_requests(ev, params).drop("name", "is_broadcast"))
    conflicts = stage(existing_conflicts(requests, snapshot.sessions))
    admitted = stage(admit_bookings(conflicts))

    # Requests that nothing stands against are scheduled, so only the others are looked up.
    key = ["recorder_id", "request_order"]
    booked = (
        requests.join(conflicts.where("conflicts_exist").select(*key, "conflicting_session_ids"), key, "left")
        .join(admitted.where(F.col("reason").isNotNull()).select(*key, "reason"), key, "left")
        .withColumn("outcome", F.coalesce(F.col("reason"), F.lit("scheduled")))
    )
    empty_ids = F.lit([]).cast("array<string>")
    decided_cols = [c for c in ev.columns if c != "gate"]
    folder = F.when(F.col("folder_missing"), _planned_folder()).otherwise(F.col("found_folder"))
    decided = stage(
        booked.select(*decided_cols, "outcome", F.coalesce("conflicting_session_ids", empty_ids).alias("conflicting_session_ids"))
        .unionByName(
            ev.where(F.col("gate").isNotNull()).select(
                *decided_cols, F.col("gate").alias("outcome"), empty_ids.alias("conflicting_session_ids"))
        )
        .withColumns({
            "folder_id": F.when(F.col("outcome").isin(PAST_FOLDER), folder),
            "session_id": F.when(F.col("outcome") == "scheduled", stable_id("session", *[F.col(c) for c in EVENT_COLUMNS_UTC])),
        }).drop("found_folder")
    )

    return RecordingPlan(
        decided=decided,
        requests=requests,
        conflicts=conflicts,
        admitted=admitted,
        folders=_new_folders(decided),
        users=_new_users(decided, snapshot.users, params.domain),
        grants=_new_grants(decided, snapshot.users, snapshot.grants, params.domain),
        sessions=booked_events(decided, params.zone).select(*SESSION_COLUMNS),
    )


def _new_folders(decided: DataFrame) -> DataFrame:
    return (
        decided.withColumn("folder_key", name_key("lecturer_ids"))
        .where(F.col("outcome").isin(PAST_RECORDER) & F.col("folder_missing") & F.col("folder_key").isNotNull())
        .groupBy("folder_key")
        .agg(F.min("lecturer_ids").alias("name"))
        .select(
            stable_id("folder", F.col("folder_key")).alias("folder_id"), "name",
            F.lit(None).cast("string").alias("parent_folder_id"), F.lit(True).alias("is_public"),
        )
    )


def _event_lecturers(decided: DataFrame, domain: str) -> DataFrame:
    """(folder_id, lecturer_id, user_key) of every event that reaches the user step."""
    return (
        decided.where(F.col("outcome").isin(PAST_FOLDER))
        .select("folder_id", F.explode(list_ids("lecturer_ids", LECTURER_PLACEHOLDER)).alias("lecturer_id"))
        .withColumn("user_key", user_key(domain, F.col("lecturer_id")))
    )


def _new_users(decided: DataFrame, users: DataFrame, domain: str) -> DataFrame:
    keys = _event_lecturers(decided, domain).select("lecturer_id", "user_key").distinct()
    missing = keys.join(users.select("user_key"), "user_key", "left_anti")
    return missing.select(
        stable_id("user", F.col("user_key")).alias("user_id"),
        "user_key",
        F.lit(NEW_USER_FIRST_NAME).alias("first_name"),
        F.lit(NEW_USER_LAST_NAME).alias("last_name"),
        F.concat(F.col("lecturer_id"), F.lit("@" + domain)).alias("email"),
        F.lit(False).alias("email_session_notifications"),
        F.lit(NEW_USER_ROLE).alias("system_role"),
        F.lit("").alias("user_bio"),
    )


def _new_grants(decided: DataFrame, users: DataFrame, grants: DataFrame, domain: str) -> DataFrame:
    accounts = users.groupBy("user_key").agg(F.min("user_id").alias("_existing"))
    pairs = (
        _event_lecturers(decided, domain)
        .join(accounts, "user_key", "left")
        .select("folder_id",
                F.coalesce(F.col("_existing"), stable_id("user", F.col("user_key"))).alias("user_id"))
        .where(F.col("folder_id").isNotNull())
        .distinct()
    )
    creators = grants.where(F.col("role") == "Creator").select("folder_id", "user_id")
    return pairs.join(creators, ["folder_id", "user_id"], "left_anti") \
        .withColumn("role", F.lit("Creator")).select(*GRANT_COLUMNS)


def booked_events(decided: DataFrame, zone: str) -> DataFrame:
    """The events that the plan books, with the columns of their sessions."""
    return decided.where(F.col("outcome") == "scheduled").withColumns({
        "name": session_name("module_ids", "room_id", times.utc_to_local("start_utc", zone)),
        "is_broadcast": F.lit(False),
    })


def outcome_summary(outcomes: DataFrame) -> DataFrame:
    """Events per outcome, every outcome listed, zero when none."""
    spark = outcomes.sparkSession
    all_outcomes = spark.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    counts = outcomes.groupBy("outcome").agg(F.count(F.lit(1)).alias("n_events"))
    return all_outcomes.join(counts, "outcome", "left").select(
        "outcome", F.coalesce(F.col("n_events"), F.lit(0)).cast("bigint").alias("n_events"))


def apply_plan(snapshot: ServiceSnapshot, plan: RecordingPlan) -> ServiceSnapshot:
    """Append the plan's action tables to the snapshot; nothing is removed."""
    def add(existing: DataFrame, new: DataFrame) -> DataFrame:
        return existing.unionByName(new, allowMissingColumns=True)

    return ServiceSnapshot(
        recorders=snapshot.recorders,
        folders=add(snapshot.folders, plan.folders),
        users=add(snapshot.users, plan.users),
        grants=add(snapshot.grants, plan.grants),
        sessions=add(snapshot.sessions, plan.sessions.withColumn("state", F.lit("Scheduled"))),
    )
