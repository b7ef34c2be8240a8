"""Recorded coverage, bookings after edits, merged folders, the stored feed and room lookups on small rows."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

import builders as b
from oracle import spark_bag
from slotcast.operators.feed import event_feed
from slotcast.operators.intervals import coverage
from slotcast.operators.matching import lookup_recorders
from slotcast.sources.feed_jdbc import typed_view, view_name
from slotcast.sources.schemas import FEED_COLUMNS, SERVICE_TABLES
from slotcast.sources.tables import MissingColumnError

DAY = dt.datetime(2024, 3, 4)


@pytest.mark.parametrize("chunk_minutes", [7, 24 * 60])
def test_coverage_counts_every_minute(spark, chunk_minutes):
    rng = random.Random(1)
    span = lambda: sorted(rng.sample(range(120), 2))
    spans = sorted({(rng.choice("ab"), *span()) for _ in range(60)} | {("c", 3, 9)})
    intervals = [(rng.choice("ab"), *span()) for _ in range(12)]
    at = lambda minute: DAY + dt.timedelta(minutes=minute)
    frame = lambda rows, names: spark.createDataFrame([(k, at(s), at(e)) for k, s, e in rows], f"k string, {names[0]} timestamp_ntz, {names[1]} timestamp_ntz")
    got = coverage(frame(spans, ("s", "e")), frame(intervals, ("f", "t")), "k", ("s", "e"), ("f", "t"), chunk_minutes)
    want = []
    for key, start, end in spans:
        mine = [(s, e) for k, s, e in intervals if k == key and s < end and e > start]
        minutes = sum(any(s <= m < e for s, e in mine) for m in range(start, end))
        want.append((key, at(start), at(end), len(mine), minutes * 60_000_000))
    assert sorted(tuple(r[c] for c in ("k", "s", "e", "n_overlapping", "covered_us")) for r in got.collect()) == sorted(want)


def _files(path: str) -> dict[str, float]:
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f)) for d, _, names in os.walk(path) for f in names}


def test_event_view_by_its_own_names(spark):
    feed = event_feed(b.tables(spark, [dict(slot_id=1, room_id=" R 1 ")]))
    view = feed.select(F.lit(1).alias("Extra"), *[F.col(c).alias(view_name(c).upper()) for c in reversed(FEED_COLUMNS)])
    assert typed_view(view).schema.names == FEED_COLUMNS and spark_bag(typed_view(view)) == spark_bag(feed)
    with pytest.raises(MissingColumnError, match="SlotId"):
        typed_view(view.drop("SLOTID"))


def test_recorders_by_lookup_table(spark):
    rooms = spark.createDataFrame([("A",), ("A",), ("a",), ("B",), ("C",), (None,)], "room_id string")
    recorders = b.snapshot(spark, recorders=[("r1", "x", "e1", "Stopped"), ("r2", "x", "E1", "Stopped"), ("r3", "x", "e3", "Stopped"), ("r4", "A", None, "Stopped"), ("r5", "x", "e3", "Stopped")]).recorders
    lookup = spark.createDataFrame([("A", "e1"), ("A", "e1"), ("B", "e3"), ("C", None), ("D", "e1")], "room_id string, external_id string")
    got = {r.room_id: tuple(r)[1:] for r in lookup_recorders(rooms, recorders, lookup).collect()}
    assert got == {"A": (1, "matched", "r1"), "a": (0, "no_recorder", None), "B": (2, "ambiguous_recorder", None), "C": (0, "no_recorder", None)}


def test_a_plan_leaves_only_its_results(spark, sf0001):
    from slotcast.jobs.plan import plan_recordings
    from slotcast.session import checkpoint_root

    folder = checkpoint_root(spark).removeprefix("file:") + "/slotcast"
    before = set(os.listdir(folder)) if os.path.exists(folder) else set()
    outcomes = plan_recordings(spark, sf0001)
    assert len(set(os.listdir(folder)) - before) == 1 and outcomes.count() > 0
