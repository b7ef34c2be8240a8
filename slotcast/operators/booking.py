"""Booking requests, clashes with existing sessions and first-come admission."""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions import times
from slotcast.functions.text import session_name
from slotcast.operators.intervals import island_numbers, overlap_join, span_of
from slotcast.operators.scans import running_number
from slotcast.session import ship_by_value

# Admission order on a recorder after the start time: the event's other columns.
REQUEST_ORDER = [
    "start_utc", "set_id", "slot_id", "slot_entry", "duration", "finish_utc", "room_id",
    "class_id", "classification_name", "mod_grp_code", "module_ids", "dept_id", "lecturer_ids",
]

# Requests of one start time and set are numbered in ranges of so many slots.
SLOTS_PER_CHUNK = 4096


def number_requests(requests: DataFrame, zone: str) -> DataFrame:
    """Number each recorder's requests from 1 in admission order; add name and is_broadcast.

    The numbering is a chunked running count (one chunk per start time, set
    and range of slots), so a recorder with a very large share of the
    requests is numbered by many tasks, also when they start together.
    recorder_id must not be NULL.
    """
    order = [F.col(c).asc_nulls_first() for c in REQUEST_ORDER]
    chunk = F.struct("start_utc", "set_id", F.floor(F.col("slot_id") / F.lit(SLOTS_PER_CHUNK)).alias("slots"))
    return running_number(requests, ["recorder_id"], chunk, order, "request_order").withColumns({
        "name": session_name("module_ids", "room_id", times.utc_to_local("start_utc", zone)),
        "is_broadcast": F.lit(False),
    })


def existing_conflicts(requests: DataFrame, sessions: DataFrame) -> DataFrame:
    """Per request (recorder_id, request_order): the existing sessions it overlaps.

    Sessions with a NULL recorder, start or end never conflict.  The session
    snapshot is first cut to the span of the requests, which the filter on
    start_utc / end_utc lets the Parquet scan skip.
    """
    keys = requests.select("recorder_id", "request_order", "start_utc", "end_utc")
    span = span_of(keys, "start_utc", "end_utc")
    if span is None:
        hits = None
    else:
        live = sessions.where(
            F.col("recorder_id").isNotNull() & (F.col("end_utc") > F.col("start_utc"))
            & (F.col("start_utc") < times.ts_lit(span[1])) & (F.col("end_utc") > times.ts_lit(span[0]))
        ).select("recorder_id", "session_id", F.col("start_utc").alias("s_start"),
                 F.col("end_utc").alias("s_end"))
        pairs = overlap_join(keys, live, "recorder_id", ("start_utc", "end_utc"), ("s_start", "s_end"),
                             clip=span)
        hits = pairs.groupBy("recorder_id", "request_order").agg(
            F.array_sort(F.collect_set("session_id")).alias("conflicting_session_ids"))
    out = keys if hits is None else keys.join(hits, ["recorder_id", "request_order"], "left")
    ids = F.lit([]).cast("array<string>") if hits is None else F.coalesce(
        F.col("conflicting_session_ids"), F.lit([]).cast("array<string>"))
    return out.select(
        "recorder_id", "request_order", "start_utc", "end_utc",
        (F.size(ids) > 0).alias("conflicts_exist"), ids.alias("conflicting_session_ids"),
    )


def _accepted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The accepted ones of candidates sorted by (recorder_id, island_no, start_utc).

    The only state is the latest end among the accepted candidates of the
    current island: they come in start order, so one overlaps an earlier
    accepted one exactly when it starts before that end.
    """
    island, last_end = None, None
    for pdf in batches:
        islands = list(zip(pdf["recorder_id"].to_numpy(), pdf["island_no"].to_numpy()))
        start = pdf["start_utc"].to_numpy().astype("datetime64[us]").astype(np.int64)
        end = pdf["end_utc"].to_numpy().astype("datetime64[us]").astype(np.int64)
        accepted = np.zeros(len(pdf), dtype=bool)
        for i in range(len(pdf)):
            if islands[i] != island or start[i] >= last_end:
                island, last_end, accepted[i] = islands[i], end[i], True
        yield pdf.loc[accepted, ["recorder_id", "request_order"]]


ship_by_value(__name__)


def admit_bookings(conflicts: DataFrame) -> DataFrame:
    """First come, first served admission on each recorder: accepted and reason.

    A request is accepted when it clashes with no existing session and with
    no earlier accepted request on its recorder; rejected requests block
    nothing.  Of the requests without an existing clash that start together
    on a recorder only the first can be accepted: either it is and overlaps
    the others, or what rejects it rejects them too.  So the decision needs
    one candidate per recorder and start time, however many requests there
    are.

    It is a fold in start order that never looks past an overlap island (an
    island's first candidate starts at or after the end of every earlier
    one), so candidates are partitioned by (recorder, island) and streamed
    through a fold with constant state.
    """
    keys = ["recorder_id", "request_order"]
    first = (
        conflicts.where(~F.col("conflicts_exist")).groupBy("recorder_id", "start_utc")
        .agg(F.min(F.struct("request_order", "end_utc")).alias("first"))
        .select("recorder_id", "first.request_order", "start_utc", "first.end_utc")
    )
    islands = (
        island_numbers(first, "recorder_id", "request_order", "start_utc", "end_utc")
        .repartition("recorder_id", "island_no")
        .sortWithinPartitions("recorder_id", "island_no", "start_utc")
    )
    accepted = islands.mapInPandas(_accepted, "recorder_id string, request_order int").withColumn("_won", F.lit(True))
    won = F.col("_won").isNotNull()
    return conflicts.select(*keys, "start_utc", "end_utc", "conflicts_exist").join(accepted, keys, "left").select(
        *keys, "start_utc", "end_utc", won.alias("accepted"),
        F.when(F.col("conflicts_exist"), "conflict_existing").when(~won, "conflict_batch").alias("reason"),
    )


def overlap_islands(admitted: DataFrame) -> DataFrame:
    """Islands of requests linked by chains of overlaps, with admissions per island."""
    islands = island_numbers(admitted, "recorder_id", "request_order", "start_utc", "end_utc")
    return islands.groupBy("recorder_id", "island_no").agg(
        F.min("start_utc").alias("island_start"),
        F.max("end_utc").alias("island_end"),
        F.count(F.lit(1)).cast("bigint").alias("n_requests"),
        F.sum(F.when(F.col("accepted"), 1).otherwise(0)).cast("bigint").alias("n_accepted"),
    ).drop("island_no")
