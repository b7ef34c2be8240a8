"""Landed feed export files ingested as a stream.

Each micro-batch classifies its rows once and writes the typed rows and the
quarantined rows as that batch's partition of two append-only tables.  A
replayed batch rewrites only its own partitions, so every input row lands
exactly once in one of the two tables across stops and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources import feed_text
from slotcast.sources.schemas import EVENT_FEED, FEED_COLUMNS, FEED_TEXT, struct
from slotcast.streaming import tables

_QUARANTINE = FEED_TEXT + ", reason STRING"


def read_export_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    reader = (spark.readStream.schema(struct(FEED_TEXT))
              .option("header", True).option("quote", '"').option("escape", '"')
              .option("multiLine", True).option("nullValue", "\u0001")
              .options(**tables.batch_limit(files_per_batch)))
    return feed_text.empty_fields_as_text(reader.csv(path))


def ingest_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    classified = feed_text.classify_export(batch).persist()
    tables.append_batches(feed_text.typed_rows(classified), f"{out}/typed", batch_id)
    tables.append_batches(feed_text.quarantined_rows(classified), f"{out}/quarantine", batch_id)
    classified.unpersist()


def run_export_ingest(spark: SparkSession, source: str, out: str, checkpoint: str,
                      files_per_batch: int | None = None) -> tuple[DataFrame, DataFrame]:
    q = (read_export_stream(spark, source, files_per_batch).writeStream
         .foreachBatch(lambda df, bid: ingest_batch(df, bid, out))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()
    typed = tables.read_batches(spark, f"{out}/typed", struct(EVENT_FEED)).select(*FEED_COLUMNS)
    rejected = tables.read_batches(spark, f"{out}/quarantine", struct(_QUARANTINE)) \
        .select(*FEED_COLUMNS, "reason")
    return typed, rejected
