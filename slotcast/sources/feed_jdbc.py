"""The event feed read straight from the timetable database over JDBC.

Where the timetable still lives in a relational database, its event view
can be read without an export.  A single JDBC query would pull the whole
view through one connection and one task; instead the view is read as
`num_partitions` range queries on slot_id, whose bounds come from one
MIN/MAX query that the database answers itself.  The rows are conformed to
the declared feed schema, so everything downstream of the feed runs on
them unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources.schemas import EVENT_FEED, FEED_COLUMNS, struct
from slotcast.sources.tables import MissingColumnError, conform

# Column the range queries split on: an integer, indexed in the view's base table.
PARTITION_COLUMN = "slot_id"


def named_as_declared(rows: DataFrame) -> DataFrame:
    """Rename columns that differ from the feed's only in case and underscores (SlotId: slot_id)."""
    declared = {name.replace("_", ""): name for name in FEED_COLUMNS}
    return rows.withColumnsRenamed({c: declared.get(c.replace("_", "").lower(), c) for c in rows.columns})


def view_name(column: str) -> str:
    """The event view's name of a feed column (slot_id: SlotId)."""
    return "".join(part.capitalize() for part in column.split("_"))


def typed_view(view: DataFrame) -> DataFrame:
    """The rows of a table with the event view's columns, in any order and case, as the typed feed.

    Other columns are ignored; a missing one raises MissingColumnError with its name.
    """
    rows = named_as_declared(view)
    missing = [view_name(c) for c in FEED_COLUMNS if c not in rows.columns]
    if missing:
        raise MissingColumnError(f"event view: missing column(s) {', '.join(missing)}")
    return conform(rows, EVENT_FEED, "event view")


def slot_bounds(spark: SparkSession, url: str, view: str, properties: dict[str, str],
                column: str = PARTITION_COLUMN) -> tuple[int, int] | None:
    """(min, max) of the partition column in the view, or None when it is empty."""
    query = f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {view}) bounds"
    row = spark.read.jdbc(url, query, properties=properties).first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def read_feed_jdbc(spark: SparkSession, url: str, view: str, properties: dict[str, str] | None = None,
                   num_partitions: int | None = None, column: str = PARTITION_COLUMN) -> DataFrame:
    """Read the event view `view` at `url` in parallel slot_id ranges.

    properties carries the driver class and credentials (taken from the
    caller's own secret store, never from this package).  num_partitions
    defaults to the session's default parallelism; each partition is one
    connection, so it should not exceed what the database serves at once.
    `column` is the range column as the view names it, such as SlotId.
    """
    props = dict(properties or {})
    # The view's times are wall-clock values without a zone: read them as such.
    props.setdefault("preferTimestampNTZ", "true")
    bounds = slot_bounds(spark, url, view, props, column)
    if bounds is None:
        return spark.createDataFrame([], struct(EVENT_FEED))
    lo, hi = bounds
    parts = num_partitions or spark.sparkContext.defaultParallelism
    parts = max(1, min(parts, hi - lo + 1))
    rows = spark.read.jdbc(url, view, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=parts, properties=props)
    return typed_view(rows)
