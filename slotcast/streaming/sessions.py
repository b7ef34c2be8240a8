"""Recorder daily load kept current while sessions arrive as a stream.

The stream keeps each valid session once (by session_id, so a repeated id
counts once, also across batches).  Each micro-batch appends its new
sessions to a session store partitioned by month, with a row for each UTC day
they touch, then recomputes the load of the (recorder, day) pairs those sessions
touch from the stored rows of those days (partition pruning), and appends the
recomputed rows to the load table.  The union length of a day is not
additive, which is why touched days are rebuilt from their sessions; no
batch reads or rewrites days it did not touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.intervals import union_length_by_day
from slotcast.operators.reports import valid_sessions
from slotcast.sources.schemas import SESSIONS, struct
from slotcast.streaming import tables

_STORE = "recorder_id STRING, session_id STRING, start_utc TIMESTAMP_NTZ, end_utc TIMESTAMP_NTZ, day DATE, month STRING"
_LOAD = ("recorder_id STRING, day DATE, n_sessions BIGINT, booked_minutes DOUBLE, "
         "overlap_minutes DOUBLE")


def read_session_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return spark.readStream.schema(struct(SESSIONS)).options(**tables.batch_limit(files_per_batch)).parquet(path)


def _with_days(df: DataFrame) -> DataFrame:
    """One row per session and UTC day it touches (intervals are half-open)."""
    last = F.to_date(F.col("end_utc") - F.expr("INTERVAL 1 MICROSECOND"))
    days = df.withColumn("day", F.explode(F.sequence(F.to_date("start_utc"), last)))
    return days.withColumn("month", F.date_format("day", "yyyy-MM"))


def update_load(spark: SparkSession, batch: DataFrame, batch_id: int, store: str, load: str) -> None:
    """Fold one batch of new sessions into the session store and the load table."""
    fresh = _with_days(batch.select("recorder_id", "session_id", "start_utc", "end_utc")).persist()
    tables.append_batches(fresh, store, batch_id, partition_by=["month"])
    # The months one batch touches are bounded by the calendar span of its
    # sessions, not by their number; they prune the store's partitions.
    months = [r["month"] for r in fresh.select("month").distinct().collect()]
    if months:
        touched = fresh.select("recorder_id", "day").distinct()
        stored = (tables.read_batches(spark, store, struct(_STORE)).where(F.col("month").isin(months))
                  .join(touched, ["recorder_id", "day"], "left_semi")
                  .dropDuplicates(["session_id"]))
        recomputed = union_length_by_day(stored, "recorder_id", "start_utc", "end_utc") \
            .join(touched, ["recorder_id", "day"], "left_semi")
        tables.append_batches(recomputed.select(*struct(_LOAD).fieldNames()), load, batch_id)
    fresh.unpersist()


def run_recorder_daily_load(spark: SparkSession, source: str, out: str, checkpoint: str,
                            files_per_batch: int | None = None) -> DataFrame:
    store, load = f"{out}/sessions", f"{out}/load"
    sessions = valid_sessions(read_session_stream(spark, source, files_per_batch))
    q = (sessions.writeStream
         .foreachBatch(lambda df, bid: update_load(spark, df, bid, store, load))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    return tables.newest_per_key(spark, load, struct(_LOAD), ["recorder_id", "day"])
