"""The audit log as a stream: latest change per slot and daily activity.

Both jobs read landed change files as an append-only stream; state lives in
the streaming checkpoint, so a restart resumes without counting any row
twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.functions import times
from slotcast.operators.changes import new_keys
from slotcast.sources.schemas import CHANGES, struct
from slotcast.streaming import tables

# Rows whose changed_on is this far behind the newest earlier row may be dropped.
LATENESS = "31 days"

_LATEST = ("set_id STRING, num_data1 BIGINT, change_data_type STRING, change_key BIGINT, "
           "top STRUCT<dated: BOOLEAN, changed_on: TIMESTAMP_NTZ>")
_ACTIVITY = ("day DATE, change_data_type STRING, set_id STRING, num_data1 BIGINT, change_key BIGINT")


def event_instant(ts: str) -> F.Column:
    """A wall-clock time as the instant with the same UTC rendering.

    Watermarks need an instant type; building it from the microseconds since
    1970 keeps day windows on wall-clock midnights whatever the session zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", times.ts_lit(times.EPOCH), F.col(ts)))


def read_change_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    return spark.readStream.schema(struct(CHANGES)).options(**tables.batch_limit(files_per_batch)).parquet(path)


def latest_changes_state(stream: DataFrame) -> DataFrame:
    """Per (set_id, slot, type, change_key): the latest changed_on, NULL lowest.

    Keying the state by change_key absorbs re-delivered rows, also when their
    copies arrive in different batches; the per-slot result is then a plain
    aggregate of this state.
    """
    return stream.groupBy("set_id", "num_data1", "change_data_type", "change_key").agg(
        F.max(F.struct(F.col("changed_on").isNotNull().alias("dated"), "changed_on")).alias("top"))


def run_latest_changes(spark: SparkSession, source: str, out: str, checkpoint: str,
                       files_per_batch: int | None = None) -> DataFrame:
    """Run the stream over all landed files; return the current result.

    Each micro-batch appends the state rows it updated; the current state of
    a key is the row of its newest batch.
    """
    keys = ["set_id", "num_data1", "change_data_type", "change_key"]

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batches(batch, out, batch_id)

    q = (latest_changes_state(read_change_stream(spark, source, files_per_batch)).writeStream
         .outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    state = tables.newest_per_key(spark, out, struct(_LATEST), keys)
    return state.groupBy("set_id", "num_data1", "change_data_type").agg(
        F.max(F.struct("change_key", "top.dated", "top.changed_on")).alias("best"),
        F.count(F.lit(1)).alias("n_changes"),
    ).select("set_id", F.col("num_data1").alias("slot_id"), "change_data_type",
             "best.change_key", "best.changed_on", "n_changes")


def activity_state(stream: DataFrame) -> DataFrame:
    """Distinct change keys per day window, type and slot, bounded by the lateness allowance.

    The watermark lets Spark drop rows more than LATENESS behind the newest
    earlier row and forget windows that can no longer change.
    """
    return (
        stream.where(F.col("changed_on").isNotNull())
        .withColumn("event_time", event_instant("changed_on"))
        .withWatermark("event_time", LATENESS)
        .groupBy(F.window("event_time", "1 day").alias("w"), F.to_date("changed_on").alias("day"),
                 "change_data_type", "set_id", "num_data1", "change_key")
        .agg(F.count(F.lit(1)).alias("copies"))
        .select("day", "change_data_type", "set_id", "num_data1", "change_key")
    )


def run_change_activity(spark: SparkSession, source: str, out: str, checkpoint: str,
                        files_per_batch: int | None = None) -> DataFrame:
    """Run the activity stream; return edits per day and type counted so far.

    Each micro-batch appends the (day, type, slot, change_key) rows it saw;
    counting distinct change keys absorbs copies seen in several batches.
    """
    schema = struct(_ACTIVITY)

    def sink(batch: DataFrame, batch_id: int) -> None:
        tables.append_batches(batch.dropDuplicates(["change_key"]), out, batch_id)

    q = (activity_state(read_change_stream(spark, source, files_per_batch)).writeStream
         .outputMode("update").foreachBatch(sink)
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    seen = tables.read_batches(spark, out, schema)
    return seen.groupBy("day", "change_data_type").agg(
        F.count_distinct("change_key").alias("n_changes"),
        F.count_distinct("set_id", "num_data1").alias("n_slots"),
    )


def append_change_batch(batch: DataFrame, path: str, batch_id: int) -> DataFrame:
    """Add a batch's new change keys to the stored history; return the whole history.

    Only the new rows are written, as the batch's own partition: the files of
    other batches stay as they are, and a repeated batch_id replaces its own.
    """
    spark, schema = batch.sparkSession, struct(CHANGES)
    others = tables.read_batches_numbered(spark, path, schema).where(F.col("batch") != batch_id).drop("batch")
    tables.append_batches(new_keys(others, batch), path, batch_id)
    return tables.read_batches(spark, path, schema)
