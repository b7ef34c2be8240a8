"""Export parsing, the CSV round trip, folder paths and the quality report."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

import builders as B
from slotcast.operators import folders, quality
from slotcast.sources import feed_jdbc, feed_text
from slotcast.sources.schemas import FEED_COLUMNS, FEED_TEXT, struct
from slotcast.sources.tables import MissingColumnError, conform

GOOD = dict(set_id="AY2223", slot_id="7", slot_entry="1", start_time="10/02/2023 13:00:00", duration="60",
            finish_time="10/02/2023 14:00:00", room_id="R 1", class_id="LEC", classification_name="Lecture",
            mod_grp_code="", module_ids="M1, M2", dept_id="D", lecturer_ids="a, b")


def _text_rows(spark, rows):
    return spark.createDataFrame([tuple({**GOOD, **r}[c] for c in FEED_COLUMNS) for r in rows], struct(FEED_TEXT))


@pytest.mark.parametrize("change, reason", [
    ({}, None),
    ({"slot_id": " +7 "}, None),
    ({"finish_time": "NULL"}, None),
    ({"slot_id": "7a"}, "bad_slot_id"),
    ({"slot_id": "99999999999999999999"}, "bad_slot_id"),
    ({"slot_entry": ""}, "bad_slot_entry"),
    ({"duration": "NULL"}, "bad_duration"),
    ({"start_time": "2023-02-10 13:00:00"}, "bad_start_time"),
    ({"start_time": "31/02/2023 13:00:00"}, "bad_start_time"),
    ({"start_time": "NULL"}, "bad_start_time"),
    ({"finish_time": ""}, "bad_finish_time"),
    ({"slot_id": "x", "duration": "y"}, "bad_slot_id"),
])
def test_export_reasons(spark, change, reason):
    got = feed_text.classify_export(_text_rows(spark, [change])).first()["_reason"]
    assert got == reason


def test_text_columns_keep_text(spark):
    typed, rejected = feed_text.parse_export(_text_rows(spark, [{"mod_grp_code": "NULL", "dept_id": " d "}]))
    row = typed.first()
    assert (row.mod_grp_code, row.dept_id, row.slot_id, rejected.count()) == (None, " d ", 7, 0)


def test_csv_round_trip_keeps_quotes_commas_breaks_and_empties(spark):
    rows = [
        {},
        {"lecturer_ids": 'x, "y"', "room_id": "a\\b"},
        {"module_ids": "line\nbreak", "mod_grp_code": "NULL"},
        {"dept_id": "", "class_id": ""},
    ]
    text = _text_rows(spark, rows)
    path = os.path.join(tempfile.mkdtemp(prefix="slotcast-csv-"), "landed")
    feed_text.write_feed_csv(text, path)
    back = feed_text.read_feed_csv(spark, path)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, text.collect()))


def test_feed_text_renders_nulls_and_times(spark):
    t = B.tables(spark, [dict(module_id=None, room_id=None)])
    from slotcast.operators.feed import event_feed

    row = feed_text.feed_as_text(event_feed(t)).first()
    assert (row.start_time, row.room_id, row.module_ids, row.slot_id) == ("04/03/2024 09:00:00", "NULL", "Module TBC", "1")


def test_missing_declared_column_fails(spark):
    df = spark.createDataFrame([("S", 1)], "set_id string, week_id int")
    with pytest.raises(MissingColumnError):
        conform(df, "set_id STRING, week_id INT, week_number INT", "week_map")
    extra = spark.createDataFrame([("S", 1, 2, "x")], "set_id string, week_id int, week_number int, junk string")
    assert conform(extra, "set_id STRING, week_id INT, week_number INT").columns == ["set_id", "week_id", "week_number"]


def test_folder_paths(spark):
    rows = [("a", "A", None), ("b", "B", "a"), ("c", "C", "b"), ("d", "D", "zz"), ("e", "E", "d"),
            ("x", "X", "y"), ("y", "Y", "x"), ("z", "Z", "x")]
    df = spark.createDataFrame([(i, n, p, True) for i, n, p in rows],
                               "folder_id string, name string, parent_folder_id string, is_public boolean")
    got = {r.folder_id: (r.status, r.depth, r.root_folder_id, r.path) for r in folders.folder_paths(df).collect()}
    assert got["a"] == ("ok", 0, "a", "A")
    assert got["c"] == ("ok", 2, "a", "A / B / C")
    for broken in "dexyz":
        assert got[broken] == ("broken", None, None, None)


def test_quality_rules(spark):
    tt = B.timetable(spark, [
        dict(slot_id=1), dict(slot_id=1),
        dict(slot_id=2, slot_entry=2, slot_total=2, start_time="9.00", duration=0, room_id=" ",
             classif="lec", week_id=99, week_day=0),
        dict(slot_id=3, start_time=None, slot_total=3),
    ])
    cl = B.classes(spark)
    wm = B.week_map(spark, {1: [1]})
    got = {r.rule: (r.n_rows, r.n_slots) for r in quality.timetable_quality_report(tt, cl, wm).collect()}
    assert got == {
        "duplicate_row": (1, 1), "missing_lead_entry": (1, 1), "total_mismatch": (2, 2),
        "null_start_time": (1, 1), "bad_start_time": (1, 1), "bad_duration": (1, 1), "no_room": (1, 1),
        "unknown_class": (1, 1), "unknown_pattern": (1, 1), "bad_week_day": (1, 1),
    }


def test_csv_keeps_outer_spaces(spark, tmp_path):
    from slotcast.operators.feed import event_feed

    t = B.tables(spark, [dict(lecturer_id="  L1   ", room_id=" R 1 ")])
    text = feed_text.feed_as_text(event_feed(t))
    feed_text.write_feed_csv(text, str(tmp_path / "feed"))
    back = feed_text.read_feed_csv(spark, str(tmp_path / "feed"))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, text.collect()))
    assert back.first().room_id == " R 1 "


def test_time_with_a_line_break_is_not_a_time(spark):
    rows = spark.createDataFrame([("01/02/2023 09:00:00",), ("01/02/2023 09:00:00\n",)], "t string")
    assert [r[0] is None for r in rows.select(feed_text.parse_timestamp(F.col("t"))).collect()] == [False, True]


def test_view_columns_are_found_whatever_their_spelling(spark):
    row = spark.createDataFrame([("s", 7, "x")], "SetId string, SLOTID long, Remark string")
    assert feed_jdbc.named_as_declared(row).columns == ["set_id", "slot_id", "Remark"]
