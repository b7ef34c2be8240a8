"""Admission, interval operators and the plan against hand-worked and brute-force answers."""

from __future__ import annotations

import dataclasses
import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

import builders as B
from slotcast.config import PlanParams
from slotcast.operators import booking, intervals, matching
from slotcast.operators.feed import upcoming_events
from slotcast.plans import recording_plan as rp

T0 = dt.datetime(2024, 4, 1, 0, 0)


def _at(minutes: int) -> dt.datetime:
    return T0 + dt.timedelta(minutes=minutes)


def _conflicts(spark, rows):
    """rows: (recorder, order, start_min, end_min, clashes_existing)."""
    return spark.createDataFrame(
        [(r, o, _at(s), _at(e), c) for r, o, s, e, c in rows],
        "recorder_id string, request_order int, start_utc timestamp_ntz, end_utc timestamp_ntz, "
        "conflicts_exist boolean")


def _admit_brute(rows):
    accepted = {}
    by_rec = {}
    for r, o, s, e, c in sorted(rows, key=lambda x: (x[0], x[1])):
        ok = not c and all(not (s < e2 and s2 < e) for s2, e2 in by_rec.get(r, []))
        accepted[(r, o)] = ok
        if ok:
            by_rec.setdefault(r, []).append((s, e))
    return accepted


def test_chain_books_first_and_third(spark):
    rows = [("R", 1, 540, 630, False), ("R", 2, 600, 690, False), ("R", 3, 660, 720, False)]
    got = {(r.request_order): (r.accepted, r.reason) for r in booking.admit_bookings(_conflicts(spark, rows)).collect()}
    assert got == {1: (True, None), 2: (False, "conflict_batch"), 3: (True, None)}


def test_back_to_back_both_booked(spark):
    rows = [("R", 1, 540, 600, False), ("R", 2, 600, 660, False)]
    assert all(r.accepted for r in booking.admit_bookings(_conflicts(spark, rows)).collect())


def test_existing_conflict_blocks_nothing(spark):
    rows = [("R", 1, 540, 660, True), ("R", 2, 600, 660, False)]
    got = {r.request_order: r.reason for r in booking.admit_bookings(_conflicts(spark, rows)).collect()}
    assert got == {1: "conflict_existing", 2: None}


def test_admission_matches_sequential_fold(spark):
    rng = random.Random(7)
    rows = []
    for rec in ["A", "B", "C"]:
        starts = sorted(rng.randrange(0, 2000) for _ in range(60))
        for i, s in enumerate(starts):
            rows.append((rec, i + 1, s, s + rng.randrange(1, 180), rng.random() < 0.1))
    got = {(r.recorder_id, r.request_order): r.accepted
           for r in booking.admit_bookings(_conflicts(spark, rows).repartition(5)).collect()}
    assert got == _admit_brute(rows)
    accepted = [x for x in rows if got[(x[0], x[1])]]
    for a in accepted:
        for b in accepted:
            if a is not b and a[0] == b[0]:
                assert not (a[2] < b[3] and b[2] < a[3])


def _intervals(spark, rows, prefix):
    return spark.createDataFrame(
        [(k, f"{prefix}{i}", _at(s), _at(e)) for i, (k, s, e) in enumerate(rows)],
        f"k string, {prefix}_id string, {prefix}_s timestamp_ntz, {prefix}_e timestamp_ntz")


def test_overlap_join_finds_each_pair_once(spark):
    rng = random.Random(3)
    left = [(rng.choice("xy"), s, s + rng.randrange(1, 300)) for s in (rng.randrange(0, 3000) for _ in range(80))]
    right = [(rng.choice("xy"), s, s + rng.randrange(1, 900)) for s in (rng.randrange(0, 3000) for _ in range(80))]
    pairs = intervals.overlap_join(_intervals(spark, left, "a"), _intervals(spark, right, "b"), "k",
                                   ("a_s", "a_e"), ("b_s", "b_e"))
    got = sorted((r.a_id, r.b_id) for r in pairs.collect())
    want = sorted((f"a{i}", f"b{j}") for i, (k1, s1, e1) in enumerate(left)
                  for j, (k2, s2, e2) in enumerate(right) if k1 == k2 and s1 < e2 and s2 < e1)
    assert got == want


def test_sweep_stats_match_pairs(spark):
    rng = random.Random(11)
    rows = [(rng.choice("gh"), s, s + rng.randrange(1, 120)) for s in (rng.randrange(0, 600) for _ in range(70))]
    rows += [("g", 100, 160), ("g", 100, 160), ("h", 160, 200)]
    df = _intervals(spark, rows, "a")
    got = {r.k: (r.n_events, r.n_pairs, r.max_concurrent)
           for r in intervals.sweep_stats(df, ["k"], "a_s", "a_e").collect()}
    for key in "gh":
        evs = [(s, e) for k, s, e in rows if k == key]
        pairs = sum(1 for i in range(len(evs)) for j in range(i + 1, len(evs))
                    if evs[i][0] < evs[j][1] and evs[j][0] < evs[i][1])
        peak = max(sum(1 for s, e in evs if s <= t < e) for t, _ in evs)
        assert got[key] == (len(evs), pairs, peak)


def test_union_length_by_day(spark):
    rows = [("r", 23 * 60, 25 * 60), ("r", 24 * 60 + 30, 24 * 60 + 90), ("r", 10, 20), ("r", 15, 30)]
    df = spark.createDataFrame([(k, _at(s), _at(e)) for k, s, e in rows],
                               "k string, s timestamp_ntz, e timestamp_ntz")
    got = {str(r.day): (r.n_sessions, r.booked_minutes, r.overlap_minutes)
           for r in intervals.union_length_by_day(df, "k", "s", "e").collect()}
    assert got == {"2024-04-01": (3, 80.0, 5.0), "2024-04-02": (2, 90.0, 30.0)}


def test_admission_on_a_hot_recorder_across_days(spark):
    rng = random.Random(11)
    rows = []
    # One recorder holds most requests over ten days; some run past midnight
    # and one spans two whole days, so islands cross the daily scan chunks.
    for rec, n in [("HOT", 500), ("B", 40), ("C", 20)]:
        starts = sorted(rng.randrange(0, 10 * 1440) for _ in range(n))
        for i, s in enumerate(starts):
            rows.append((rec, i + 1, s, s + rng.randrange(1, 240), rng.random() < 0.1))
    rows.append(("HOT", 501, 10 * 1440 + 5, 12 * 1440 + 5, False))
    rows.append(("HOT", 502, 11 * 1440, 11 * 1440 + 60, False))
    got = {(r.recorder_id, r.request_order): r.accepted
           for r in booking.admit_bookings(_conflicts(spark, rows).repartition(7)).collect()}
    assert got == _admit_brute(rows)


def test_island_numbers_match_a_sequential_scan(spark):
    rng = random.Random(5)
    rows = []
    for rec in ["A", "B"]:
        starts = sorted(rng.randrange(0, 6 * 1440) for _ in range(200))
        rows += [(rec, i + 1, s, s + rng.randrange(1, 1500)) for i, s in enumerate(starts)]
    df = spark.createDataFrame([(r, o, _at(s), _at(e)) for r, o, s, e in rows],
                               "k string, o int, s timestamp_ntz, e timestamp_ntz")
    got = {(r.k, r.o): r.island_no for r in intervals.island_numbers(df, "k", "o", "s", "e").collect()}
    want = {}
    for rec in ["A", "B"]:
        latest, n = None, 0
        for r, o, s, e in sorted(x for x in rows if x[0] == rec):
            if latest is None or s >= latest:
                n += 1
            latest = e if latest is None else max(latest, e)
            want[(r, o)] = n
    assert got == want


def test_islands_follow_chains(spark):
    rows = [("R", 1, 0, 60, False), ("R", 2, 30, 90, False), ("R", 3, 90, 100, False), ("R", 4, 95, 99, False)]
    conf = _conflicts(spark, rows)
    got = sorted((r.n_requests, r.n_accepted) for r in booking.overlap_islands(booking.admit_bookings(conf)).collect())
    assert got == [(2, 1), (2, 1)]


def test_recorder_matching_cases(spark):
    recs = [("a", " r1 ", None, "Stopped"), ("b", "R2", None, "Stopped"), ("c", "r2", None, "Stopped"),
            ("d", None, None, "Stopped")]
    snap = B.snapshot(spark, recorders=recs)
    rooms = spark.createDataFrame([("R1",), ("R2",), ("R3",), (None,)], "room_id string")
    got = {r.room_id: (r.status, r.recorder_id) for r in matching.room_recorder_status(rooms, snap.recorders).collect()}
    assert got == {"R1": ("matched", "a"), "R2": ("ambiguous_recorder", None), "R3": ("no_recorder", None)}


def test_search_prefers_exact_name(spark):
    folders = spark.createDataFrame([("f1", "foo", None, True), ("f2", "foobar", None, True)],
                                    "folder_id string, name string, parent_folder_id string, is_public boolean")
    s = spark.createDataFrame([("foo",), ("FOOB",)], "lecturer_ids string")
    got = {r.search_text: r.folder_id for r in matching.search_folder_top1(s, folders).collect()}
    assert got == {"foo": "f1", "FOOB": "f2"}


def _plan_inputs(spark):
    t = B.tables(spark, [
        dict(slot_id=1, room_id="R1", lecturer_id="new1", start_time="09:00", duration=60),
        dict(slot_id=2, room_id="R1", lecturer_id="L2", start_time="09:30", duration=60),
        dict(slot_id=3, room_id="R2", lecturer_id="L3", start_time="09:00", duration=60),
        dict(slot_id=4, room_id="NOPE", start_time="09:00"),
        dict(slot_id=5, room_id=None, start_time="09:00"),
    ], first_monday="2024-04-01")
    snap = B.snapshot(
        spark,
        recorders=[("rec1", "R1", None, "Stopped"), ("rec2", "r2 ", None, "Stopped")],
        folders=[("fold2", "L2", None, True)],
        users=[("u2", "uni.example//L2", "A", "B", "a@b", False, "None", None)],
        grants=[("fold2", "u2", "Viewer")],
        sessions=[("s1", "x", None, "rec2", False, B.ts("2024-04-01 09:30"), B.ts("2024-04-01 10:00"), "Scheduled")],
    )
    params = PlanParams(as_of="2024-04-01 08:00:00", zone="UTC")
    return upcoming_events(t, params), snap, params


def test_plan_outcomes_and_actions(spark):
    events, snap, params = _plan_inputs(spark)
    plan = rp.plan_recordings(events, snap, params)
    got = {r.slot_id: (r.outcome, r.conflicting_session_ids) for r in plan.outcomes.collect()}
    assert got == {1: ("scheduled", []), 2: ("conflict_batch", []), 3: ("conflict_existing", ["s1"]),
                   4: ("no_recorder", []), 5: ("invalid_event", [])}
    assert sorted(r.name for r in plan.folders.collect()) == ["L3", "new1"]
    assert sorted(r.user_key for r in plan.users.collect()) == ["uni.example//L3", "uni.example//new1"]
    grants = plan.grants.collect()
    assert len(grants) == 3 and all(g.role == "Creator" for g in grants)
    sessions = plan.sessions.collect()
    assert len(sessions) == 1 and sessions[0].end_utc == B.ts("2024-04-01 09:59")


def test_plan_carries_only_what_it_cannot_derive(spark):
    """Ids, keys and names that follow from an event's own columns are in no table between two steps."""
    events, snap, params = _plan_inputs(spark)
    plan = rp.plan_recordings(events, snap, params)
    found = {"end_utc", "recorder_id", "found_folder", "folder_missing", "gate"}
    assert set(plan.requests.columns) == set(rp.EVENT_COLUMNS_UTC) | found | {"request_order"}
    assert set(plan.decided.columns) == set(rp.OUTCOME_COLUMNS) | {"folder_missing"}


def test_plan_applied_plans_nothing(spark):
    events, snap, params = _plan_inputs(spark)
    first = rp.plan_recordings(events, snap, params)
    second = rp.plan_recordings(events, rp.apply_plan(snap, first), params)
    for name in ("folders", "users", "grants", "sessions"):
        assert getattr(second, name).count() == 0, name
    assert second.outcomes.where(F.col("outcome") == "scheduled").count() == 0
    again = rp.plan_recordings(events, snap, params)
    assert sorted(again.sessions.collect()) == sorted(first.sessions.collect())


@pytest.mark.parametrize("n, pages", [(0, 0), (25, 1), (26, 2)])
def test_recorder_page_count(spark, n, pages):
    from slotcast.sources import recorder_pages as rpg

    recs = [(f"id{i:03d}", f"room{i:03d}") for i in range(n)]
    page_rows = [(p, n, recs[p * 25:(p + 1) * 25]) for p in range(pages)]
    df = spark.createDataFrame(page_rows, rpg.struct(rpg.RECORDER_PAGES))
    out = rpg.catalogue_from_pages(df)
    assert out.count() == n
    if pages:
        with pytest.raises(rpg.IncompletePagesError):
            rpg.catalogue_from_pages(df.where(F.col("page_number") != pages - 1) if pages > 1
                                     else df.unionByName(df))


def test_room_lookup_table_names_other_recorders(spark):
    recs = [("a", "Hall A Recorder", None, "Stopped"), ("b", "R2", None, "Stopped")]
    snap = B.snapshot(spark, recorders=recs)
    rooms = spark.createDataFrame([("R1",), ("R2",), ("R3",)], "room_id string")
    lookup = spark.createDataFrame([(" r1", "hall a recorder "), ("R3", "gone"), ("R1", "Hall A Recorder")],
                                   "room_id string, recorder_name string")
    got = {r.room_id: (r.status, r.recorder_id)
           for r in matching.room_recorder_status(rooms, snap.recorders, lookup).collect()}
    assert got == {"R1": ("matched", "a"), "R2": ("matched", "b"), "R3": ("no_recorder", None)}
    clashing = lookup.unionByName(spark.createDataFrame([("R1", "other")], lookup.schema))
    with pytest.raises(matching.AmbiguousRoomLookupError):
        matching.room_recorder_status(rooms, snap.recorders, clashing)


def test_plan_uses_the_room_lookup_table(spark):
    events, snap, params = _plan_inputs(spark)
    lookup = spark.createDataFrame([("NOPE", "R2")], "room_id string, recorder_name string")
    plan = rp.plan_recordings(events, snap, params, room_names=lookup)
    got = {r.slot_id: (r.outcome, r.recorder_id, r.conflicting_session_ids) for r in plan.outcomes.collect()}
    assert got[4] == ("conflict_existing", "rec2", ["s1"])
    assert got[1][0] == "scheduled" and got[3][0] == "conflict_existing"


def test_external_ids_name_recorders(spark):
    """Rooms, or the lookup table, may refer to recorders by external id."""
    events, snap, params = _plan_inputs(spark)
    recorders = spark.createDataFrame(
        [("x", "Unit 7", "R1", "Stopped"), ("y", "R1", "cart-2", "Stopped")], snap.recorders.schema)
    lookup = spark.createDataFrame([("NOPE", "Cart-2")], "room_id string, recorder_name string")
    plan = rp.plan_recordings(events, dataclasses.replace(snap, recorders=recorders), params,
                              room_names=lookup, known_by="external_id")
    got = {r.slot_id: r.recorder_id for r in plan.outcomes.collect()}
    assert got[1] == "x" and got[4] == "y" and got[3] is None


def test_requests_that_start_together_on_one_recorder(spark):
    """Hundreds of requests at one time: numbered in order, at most one accepted."""
    rng = random.Random(11)
    rows = [("ONLINE", n + 1, 540 + 60 * (n // 300), 560 + 60 * (n // 300) + rng.randrange(90), rng.random() < 0.3)
            for n in range(900)]
    got = {(r.recorder_id, r.request_order): r.accepted
           for r in booking.admit_bookings(_conflicts(spark, rows).repartition(6)).collect()}
    assert got == _admit_brute(rows) and 1 <= sum(got.values()) <= 3

    columns = {c: F.lit("x") for c in booking.REQUEST_ORDER}
    slots = spark.range(20_000).select(F.lit("ONLINE").alias("recorder_id"), F.col("id").alias("slot")).withColumns(
        columns | {"start_utc": F.lit(_at(540)).cast("timestamp_ntz"), "slot_id": F.col("slot"),
                   "set_id": F.when(F.col("slot") % 3 > 0, (F.col("slot") % 3).cast("string"))})
    numbered = booking.number_requests(slots.repartition(5), "UTC").select("request_order", "set_id", "slot_id").collect()
    assert [(r.set_id, r.slot_id) for r in sorted(numbered)] == sorted(
        ((r.set_id, r.slot_id) for r in numbered), key=lambda x: (x[0] or "", x[1]))
    assert sorted(r.request_order for r in numbered) == list(range(1, 20_001))
