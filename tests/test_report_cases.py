"""Reports over weekly slots: small cases by hand, and what they shuffle."""

from __future__ import annotations

import datetime as dt

import builders as b
import pytest
from slotcast.jobs import exports, reports
from slotcast.operators import quality
from slotcast.operators.approx import approx_duration_quantiles
from slotcast.operators.feed import FEED_SLOT_COLUMNS, feed_duplicate_events, weekly_slots


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _shuffles(df) -> list[str]:
    return [line for line in _plan(df).splitlines() if "Exchange hashpartitioning(" in line]


@pytest.mark.parametrize("name", ["room_weekly_utilisation", "lecturer_weekly_minutes"])
def test_weeks_are_not_shuffled(spark, sf0001, name):
    """A shuffle by week would carry a row per date."""
    assert not [line for line in _shuffles(getattr(reports, name)(spark, sf0001)) if "date_trunc" in line or "groupingexpression" in line]


@pytest.mark.parametrize("name", ["lecturer_clash_summary", "room_clash_summary"])
def test_days_are_not_shuffled(spark, sf0001, name):
    assert not [line for line in _shuffles(getattr(reports, name)(spark, sf0001)) if " day#" in line]


@pytest.mark.parametrize("name", [
    "approx_frequent_rooms", "module_event_minutes", "department_recording_coverage", "approx_duration_quantiles",
    "lecturer_clash_summary", "room_clash_summary"])
def test_counts_need_no_dated_rows(spark, sf0001, name):
    assert "timestampadd" not in _plan(getattr(reports, name)(spark, sf0001)).lower()


def test_percentiles_count_every_date(spark):
    """Slot 1 runs in nine weeks, slot 2 in one."""
    t = b.tables(spark, [dict(slot_id=1), dict(slot_id=2, week_id=2, duration=120)], weeks=9, patterns={1: list(range(1, 10)), 2: [1]})
    rows = approx_duration_quantiles(weekly_slots(t, "duration", "classification_name")).collect()
    assert [tuple(r) for r in rows] == [("S", "Lecture", 10, 60, 60, 120)]


def test_repeated_events_are_counted_per_slot(spark):
    """Slot 1 has two types of change; slot 2 has no valid time, so that its two dates are one event."""
    changes = b.changes(spark, []).columns
    row = dict(set_id="S", num_data1=1, changed_on=None)
    logged = [tuple({**row, "change_key": key, "change_data_type": kind}.get(c) for c in changes) for key, kind in ((1, "A"), (2, "B"))]
    t = b.tables(spark, [dict(slot_id=1), dict(slot_id=2, start_time="9.00"), dict(slot_id=3)], weeks=2, change_rows=logged)
    rows = feed_duplicate_events(weekly_slots(t, *FEED_SLOT_COLUMNS), t.changes)
    assert {(r.slot_id, r.start_time, r.n_rows, r.n_distinct) for r in rows.collect()} == {
        (1, dt.datetime(2024, 3, 4, 9), 2, 1), (1, dt.datetime(2024, 3, 11, 9), 2, 1), (2, None, 2, 1)}
    assert "array_repeat" not in _plan(rows)


def test_rows_are_dealt_before_they_are_compared(spark):
    """No task groups the rows of a file before they are dealt."""
    profile = quality.table_profile({"timetable": b.timetable(spark, [dict(), dict(), dict(slot_id=2)])})
    assert [tuple(r) for r in profile.collect()] == [("timetable", 3, 2)]
    plan = _plan(profile)
    assert "HashAggregate(keys=[set_id" not in plan[plan.rindex("Exchange hashpartitioning("):]


def test_export_is_compressed(spark, sf0001):
    files = exports.export_feed_csv(spark, sf0001).inputFiles()
    assert files and all(name.endswith(".csv.gz") for name in files)
