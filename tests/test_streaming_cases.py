"""Streams stopped and restarted from their checkpoints end where the batch jobs end."""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from builders import ts
from slotcast.sources.schemas import CHANGES, SESSIONS, struct
from slotcast.streaming import changes, sessions


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def _land(spark, rows, schema, path):
    spark.createDataFrame(rows, struct(schema)).coalesce(1).write.mode("append").parquet(path)


# Audit rows: (set_id, slot, change_key, changed_on, type).  Key 3 is
# re-delivered in the second delivery, key 5 arrives late with a greater key,
# key 6 has no edit time.
FIRST = [("S", 1, 1, ts("2024-03-01 09:00"), "U"), ("S", 1, 3, ts("2024-03-02 10:00"), "U"),
         ("S", 2, 2, ts("2024-03-02 11:00"), "I"), ("T", 9, 4, ts("2024-03-03 08:00"), None)]
SECOND = [("S", 1, 3, ts("2024-03-02 10:00"), "U"), ("S", 1, 5, ts("2024-02-20 07:00"), "U"),
          ("S", 2, 6, None, "I"), ("S", 2, 7, ts("2024-03-04 12:00"), "I")]


def _session(sid, rec, start, end):
    return (sid, "n", "f", rec, False, start, end, "Scheduled")


def test_a_merged_batch_leaves_earlier_files_alone(spark, tmp_path):
    path = str(tmp_path / "history")
    batch = lambda *keys: spark.createDataFrame([("s", 1, k, None, "T") for k in keys],
        "set_id string, num_data1 long, change_key long, changed_on timestamp_ntz, change_data_type string")
    files = lambda: {f: f.stat().st_mtime_ns for f in (tmp_path / "history").rglob("*.parquet")}
    changes.append_change_batch(batch(1, 2, 2), path, 0)
    before = files()
    for _ in range(2):  # the second time repeats the batch
        got = changes.append_change_batch(batch(2, 3), path, 1)
        assert sorted(r.change_key for r in got.collect()) == [1, 2, 3]
    assert before.items() <= files().items()
