"""Bringing booked recordings back in line after timetable edits.

A booking belongs to its slot's event on one local date, whatever its time,
room or name, so a class that moved keeps its booking, changed, instead of
losing it and getting another one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.config import PlanParams
from slotcast.functions import times
from slotcast.plans.recording_plan import SESSION_COLUMNS, RecordingPlan, booked_events

EVENT_KEY = ["set_id", "slot_id", "event_date"]
# What a booking must agree in with the new plan's to be kept as it is.
COMPARED = ["recorder_id", "folder_id", "name", "start_utc", "end_utc"]


def event_bookings(plan: RecordingPlan, params: PlanParams) -> DataFrame:
    """The sessions that a plan books, each with its event's set_id, slot_id and local date."""
    date = F.to_date(times.utc_to_local("start_utc", params.zone))
    return booked_events(plan.decided, params.zone).select("set_id", "slot_id", date.alias("event_date"), *SESSION_COLUMNS)


def _sides(bookings: DataFrame, name: str) -> DataFrame:
    """Each booking as one struct; several of one event are told apart by their order."""
    turn = F.row_number().over(Window.partitionBy(*EVENT_KEY).orderBy("start_utc", "session_id"))
    return bookings.select(*EVENT_KEY, turn.alias("_turn"), F.struct(*SESSION_COLUMNS).alias(name))


def reconcile(booked: DataFrame, wanted: DataFrame) -> DataFrame:
    """What to do with every booking: the event, action, and the booking as it is `after` the action.

      keep    the wanted booking agrees with the one there is
      change  it differs in recorder, folder, name or times; the session id stays
      cancel  no booking is wanted; `after` is the one that goes
      book    there is none yet

    Both tables have the columns of event_bookings.
    """
    both = _sides(booked, "old").join(_sides(wanted, "new"), [*EVENT_KEY, "_turn"], "full")
    same = F.lit(True)
    for column in COMPARED:
        same = same & F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))
    action = (
        F.when(F.col("new").isNull(), "cancel").when(F.col("old").isNull(), "book")
        .when(same, "keep").otherwise("change")
    )
    after = F.when(F.col("new").isNull() | F.col("old").isNull(), F.coalesce("new", "old")).otherwise(
        F.col("new").withField("session_id", F.col("old.session_id")))
    return both.select(*EVENT_KEY, action.alias("action"), after.alias("after"))


def bookings_after(actions: DataFrame) -> DataFrame:
    """The bookings as they stand once all actions are done."""
    return actions.where(F.col("action") != "cancel").select(*EVENT_KEY, "after.*")
