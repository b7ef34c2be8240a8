"""Hand-worked cases of the slot lists, the feed and its time arithmetic."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

import builders as B
from slotcast.config import PlanParams
from slotcast.functions import text, times
from slotcast.operators.feed import event_feed, slot_occurrences, upcoming_events
from slotcast.operators.slots import slot_lists


def _lecturers(spark, rows):
    tt = B.timetable(spark, [dict(slot_entry=i + 1, lecturer_id=lid, slot_total=tot)
                             for i, (lid, tot) in enumerate(rows)])
    return slot_lists(tt).select("lecturer_ids").first()[0]


@pytest.mark.parametrize("rows, expected", [
    ([("B", 2), ("A ", 2)], "A, B"),
    ([("A", 2), ("A", 2)], "A, A"),
    ([(None, 2), ("A", 2)], "A"),
    ([("", 2), ("A", 2)], ", A"),
    ([("", 2), (None, 2)], ""),
    ([(None, 2), (None, 2)], "Lecturer TBC"),
    ([("A", 1), ("B", 2)], "B"),
    ([("A ", 1)], "A "),
    ([("B", 1), ("A", 1)], "A"),
    ([("A", 1), (None, 1)], "Lecturer TBC"),
    ([("A", None), ("B", None)], "A"),
])
def test_slot_list_cases(spark, rows, expected):
    assert _lecturers(spark, rows) == expected


def test_slot_list_is_cut_at_200_characters(spark):
    ids = [f"{i:02d}xxxxxxxx" for i in range(20)]
    full = ", ".join(sorted(ids))
    assert len(full) == 238
    assert _lecturers(spark, [(i, 20) for i in ids]) == full[:200]


def test_long_slot_list_uses_only_items_that_fit(spark):
    # 150 one-character items: the cut text holds the 101 smallest.
    ids = [chr(0x4E00 + i) for i in range(150)]
    got = _lecturers(spark, [(i, 150) for i in reversed(ids)])
    assert got == ", ".join(ids)[:200]


def test_modules_sort_independently(spark):
    tt = B.timetable(spark, [dict(slot_entry=1, slot_total=2, lecturer_id="Z", module_id="A"),
                             dict(slot_entry=2, slot_total=2, lecturer_id="Y", module_id="B")])
    row = slot_lists(tt).first()
    assert (row.lecturer_ids, row.module_ids) == ("Y, Z", "A, B")


def test_one_row_per_change_type(spark):
    # Slot 1 has no change, slot 2 three changes of one type, slot 3 two types.
    t = B.tables(spark, [dict(slot_id=1), dict(slot_id=2), dict(slot_id=3)], change_rows=[
        ("S", 2, 10, B.ts("2024-01-01 10:00"), "SLOT_TIME"),
        ("S", 2, 11, B.ts("2024-01-02 10:00"), "SLOT_TIME"),
        ("S", 2, 12, None, "SLOT_TIME"),
        ("S", 3, 13, B.ts("2024-01-01 10:00"), "SLOT_TIME"),
        ("S", 3, 14, B.ts("2024-01-01 10:00"), "SLOT_ROOM"),
    ])
    counts = {r.slot_id: r["count"] for r in event_feed(t).groupBy("slot_id").count().collect()}
    assert counts == {1: 1, 2: 1, 3: 2}


def test_week_pattern_and_entries(spark):
    t = B.tables(spark, [dict(week_id=2), dict(slot_entry=2, slot_total=2)], weeks=4, patterns={2: [1, 3]})
    rows = event_feed(t).collect()
    assert sorted(r.start_time for r in rows) == [B.ts("2024-03-04 09:00"), B.ts("2024-03-18 09:00")]


def test_null_start_and_missing_date(spark):
    t = B.tables(spark, [dict(start_time=None, duration=90)])
    row = event_feed(t).first()
    assert (row.start_time, row.finish_time) == (B.ts("2024-03-04 00:00"), B.ts("2024-03-04 01:30"))
    cal = spark.createDataFrame([("S", 53, 1, None)], t.calendar.schema)
    t2 = t.__class__(B.timetable(spark, [dict(start_time="23:30", duration=60)]), cal,
                     B.week_map(spark, {1: [53]}), t.classifications, t.changes)
    row = event_feed(t2).first()
    assert (row.start_time, row.finish_time) == (B.ts("1900-01-01 23:30"), B.ts("1900-01-02 00:30"))


@pytest.mark.parametrize("textval, minutes", [
    ("09:00", 540), ("9:05", 545), (" 10:00 ", 600), (None, 0), ("0900", None), ("TBC", None),
    ("24:30", None), ("12:60", None), ("09.00", None), ("1pm", None),
])
def test_time_of_day(spark, textval, minutes):
    df = spark.createDataFrame([(textval,)], "t string")
    assert df.select(times.time_of_day_minutes("t")).first()[0] == minutes


def test_wall_clock_to_utc(spark):
    df = spark.createDataFrame(
        [(B.ts("2013-10-07 09:00"),), (B.ts("2013-10-27 01:30"),), (B.ts("2024-03-31 01:30"),)], "t timestamp_ntz")
    got = [r[0] for r in df.select(times.local_to_utc("t", "Europe/London")).collect()]
    # Summer time in the repeated autumn hour; the spring gap moves forward an hour.
    assert got == [B.ts("2013-10-07 08:00"), B.ts("2013-10-27 00:30"), B.ts("2024-03-31 01:30")]


def test_window_keeps_both_ends(spark):
    t = B.tables(spark, [dict(slot_id=1, start_time="08:00"), dict(slot_id=2, start_time="07:59"),
                         dict(slot_id=3, start_time="08:00", week_day=2),
                         dict(slot_id=4, start_time="08:01", week_day=2)])
    params = PlanParams(as_of="2024-03-04 08:00:00", zone="UTC")
    got = sorted(r.slot_id for r in upcoming_events(t, params).collect())
    assert got == [1, 3]


def test_session_name_and_lists(spark):
    df = spark.createDataFrame([("M1, M2", "R1", B.ts("2024-04-01 09:00"), ", A", "A, B")],
                               "m string, r string, s timestamp_ntz, a string, b string")
    row = df.select(
        text.session_name("m", "r", "s").alias("name"),
        text.list_ids("a", text.LECTURER_PLACEHOLDER).alias("a_ids"),
        text.list_ids("b", text.LECTURER_PLACEHOLDER).alias("b_ids"),
        F.split("a", ",", -1).alias("a_raw"), F.split("b", ",", -1).alias("b_raw"),
    ).first()
    assert row.name == "M1, M2 - R1 - 01/04/2024 09:00:00"
    assert (row.a_ids, row.b_ids) == (["A"], ["A", "B"])
    assert (row.a_raw, row.b_raw) == (["", " A"], ["A", " B"])


def test_session_name_with_nulls(spark):
    df = spark.createDataFrame([(None, "R1", dt.datetime(2024, 4, 1, 9))], "m string, r string, s timestamp_ntz")
    assert df.select(text.session_name("m", "r", "s")).first()[0] == " - R1 - 01/04/2024 09:00:00"


def test_name_key(spark):
    df = spark.createDataFrame([("  Lab X1\t\n",), ("LAB x1",), ("lab  x1",)], "n string")
    keys = [r[0] for r in df.select(text.name_key("n")).collect()]
    assert keys == ["lab x1", "lab x1", "lab  x1"]


def test_occurrences_count_every_entry_once(spark):
    t = B.tables(spark, [dict(), dict(), dict(slot_entry=2, classif="NOPE")], weeks=2,
                 patterns={1: [1, 2]})
    wm = t.week_map.unionByName(t.week_map)
    t = t.__class__(t.timetable, t.calendar, wm, t.classifications, t.changes)
    rows = slot_occurrences(t).collect()
    assert sorted((r.slot_entry, r.week_num) for r in rows) == [(1, 1), (1, 2), (2, 1), (2, 2)]


def test_slots_stay_spread_over_tasks_while_dated(spark):
    """Slots take little room, but one task must not date all of them."""
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    usual = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        tables = B.tables(spark, [dict(slot_id=n) for n in range(300)], weeks=2)
        tasks = event_feed(tables).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.set(threshold, usual)
    assert sum(n for _, n in tasks) == 600 and len(tasks) > 8
