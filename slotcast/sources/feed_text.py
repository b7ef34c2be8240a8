"""The event feed's text export format: day-first timestamps, literal NULL.

Landed exports arrive as all-text rows.  Parsing types them like the feed
and sets aside rows that fail, with the first failing check as the reason:

  bad_slot_id, bad_slot_entry, bad_duration  not an optionally signed integer
                                             (outer spaces allowed) in range
  bad_start_time                             not a real dd/MM/yyyy HH:mm:ss time
  bad_finish_time                            neither 'NULL' nor such a time

Text columns keep their text exactly, except that the text 'NULL' is NULL.

The CSV flavour: a header row; values quoted only when they hold a comma,
quote or line break, inner quotes doubled; backslashes are plain characters.
An unquoted empty field is empty text, never NULL.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sources.schemas import FEED_COLUMNS, FEED_TEXT, struct

NULL_TEXT = "NULL"
TIMESTAMP_FORMAT = "dd/MM/yyyy HH:mm:ss"
TEXT_COLUMNS = [
    "set_id", "room_id", "class_id", "classification_name", "mod_grp_code", "module_ids", "dept_id",
    "lecturer_ids",
]
REASONS = ["bad_slot_id", "bad_slot_entry", "bad_duration", "bad_start_time", "bad_finish_time"]

_INT = r"^[+-]?[0-9]+\z"
_TS = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"
# Marks a missing field while reading CSV; no export value can contain it.
_CSV_NULL_MARK = "\u0001"


def parse_int(text: Column, type_name: str) -> Column:
    t = F.trim(text)
    return F.when(t.rlike(_INT), t.try_cast(type_name))


def parse_timestamp(text: Column) -> Column:
    """A dd/MM/yyyy HH:mm:ss wall-clock time of a real date, else NULL."""
    part = [F.regexp_extract(text, _TS, i).cast("int") for i in range(1, 7)]
    day, month, year, hour, minute, second = part
    return F.when(
        text.rlike(_TS) & (hour <= 23) & (minute <= 59) & (second <= 59),
        F.try_make_timestamp_ntz(year, month, day, hour, minute, second),
    )


def _typed(df: DataFrame) -> dict[str, Column]:
    return {
        "slot_id": parse_int(F.col("slot_id"), "bigint"),
        "slot_entry": parse_int(F.col("slot_entry"), "int"),
        "duration": parse_int(F.col("duration"), "int"),
        "start_time": parse_timestamp(F.col("start_time")),
        "finish_time": parse_timestamp(F.col("finish_time")),
    }


def _reason(typed: dict[str, Column]) -> Column:
    finish_ok = (F.col("finish_time") == NULL_TEXT) | typed["finish_time"].isNotNull()
    return (
        F.when(typed["slot_id"].isNull(), "bad_slot_id")
        .when(typed["slot_entry"].isNull(), "bad_slot_entry")
        .when(typed["duration"].isNull(), "bad_duration")
        .when(typed["start_time"].isNull(), "bad_start_time")
        .when(~F.coalesce(finish_ok, F.lit(False)), "bad_finish_time")
    )


def classify_export(text_rows: DataFrame) -> DataFrame:
    """The text rows with a `_reason` column (NULL for valid rows)."""
    return text_rows.select(*FEED_COLUMNS).withColumn("_reason", _reason(_typed(text_rows)))


def typed_rows(classified: DataFrame) -> DataFrame:
    """Valid rows typed like the event feed."""
    typed = _typed(classified)
    cols = []
    for c in FEED_COLUMNS:
        if c in typed:
            cols.append(typed[c].alias(c))
        else:
            cols.append(F.when(F.col(c) != NULL_TEXT, F.col(c)).alias(c))
    return classified.where(F.col("_reason").isNull()).select(*cols)


def quarantined_rows(classified: DataFrame) -> DataFrame:
    """Rejected rows exactly as read, with the first failing check as `reason`."""
    return classified.where(F.col("_reason").isNotNull()).select(
        *FEED_COLUMNS, F.col("_reason").alias("reason"))


def parse_export(text_rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed valid rows, quarantined rows) of an all-text export."""
    classified = classify_export(text_rows)
    return typed_rows(classified), quarantined_rows(classified)


def feed_as_text(feed: DataFrame) -> DataFrame:
    """Feed rows rendered as export text: NULL as 'NULL', day-first timestamps."""
    cols = []
    for field in struct(FEED_TEXT).fields:
        c = F.col(field.name)
        if field.name in ("start_time", "finish_time"):
            txt = F.date_format(c, TIMESTAMP_FORMAT)
        else:
            txt = c.cast("string")
        cols.append(F.coalesce(txt, F.lit(NULL_TEXT)).alias(field.name))
    return feed.select(*cols)


def write_feed_csv(text_rows: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> None:
    """Write all-text feed rows as CSV files with a header row."""
    (
        text_rows.select(*FEED_COLUMNS).write.mode(mode)
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("quoteAll", False).option("emptyValue", "").option("nullValue", "")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .option("compression", compression)
        .csv(path)
    )


def csv_reader(spark: SparkSession):
    """A CSV reader for the export flavour with the declared all-text schema."""
    return (
        spark.read.schema(struct(FEED_TEXT))
        .option("header", True).option("quote", '"').option("escape", '"')
        .option("multiLine", True).option("mode", "PERMISSIVE")
        .option("nullValue", _CSV_NULL_MARK)
    )


def empty_fields_as_text(df: DataFrame) -> DataFrame:
    """Turn the reader's NULL for an unquoted empty field back into empty text."""
    return df.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in FEED_COLUMNS])


def read_feed_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed CSV exports as all-text rows, empty fields kept as ''."""
    return empty_fields_as_text(csv_reader(spark).csv(path))
