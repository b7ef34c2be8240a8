"""Declared schemas of the timetable, the capture-service snapshots and the feed.

Every column is nullable.  Times without a zone are local wall clock
(TIMESTAMP_NTZ); `*_utc` columns are UTC, also TIMESTAMP_NTZ, so the session
time zone never changes them.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TIMETABLE = (
    "set_id STRING, slot_id BIGINT, slot_entry INT, slot_total INT, inst_id STRING, "
    "week_day INT, week_id INT, start_time STRING, finish_time STRING, duration INT, "
    "room_id STRING, classif STRING, module_id STRING, lecturer_id STRING, "
    "mod_grp_code STRING, cls_grp_code STRING, dept_id STRING"
)
CALENDAR = "set_id STRING, week_num INT, day_posn INT, map_date TIMESTAMP_NTZ"
WEEK_MAP = "set_id STRING, week_id INT, week_number INT"
CLASSIFICATIONS = "set_id STRING, class_id STRING, name STRING, type STRING"
CHANGES = (
    "set_id STRING, num_data1 BIGINT, change_key BIGINT, changed_on TIMESTAMP_NTZ, "
    "change_data_type STRING"
)

RECORDERS = "recorder_id STRING, name STRING, external_id STRING, state STRING"
FOLDERS = "folder_id STRING, name STRING, parent_folder_id STRING, is_public BOOLEAN"
USERS = (
    "user_id STRING, user_key STRING, first_name STRING, last_name STRING, email STRING, "
    "email_session_notifications BOOLEAN, system_role STRING, user_bio STRING"
)
GRANTS = "folder_id STRING, user_id STRING, role STRING"
SESSIONS = (
    "session_id STRING, name STRING, folder_id STRING, recorder_id STRING, "
    "is_broadcast BOOLEAN, start_utc TIMESTAMP_NTZ, end_utc TIMESTAMP_NTZ, state STRING"
)

# The event feed: thirteen public columns in feed order.
EVENT_FEED = (
    "set_id STRING, slot_id BIGINT, slot_entry INT, start_time TIMESTAMP_NTZ, duration INT, "
    "finish_time TIMESTAMP_NTZ, room_id STRING, class_id STRING, classification_name STRING, "
    "mod_grp_code STRING, module_ids STRING, dept_id STRING, lecturer_ids STRING"
)
FEED_COLUMNS = [
    "set_id", "slot_id", "slot_entry", "start_time", "duration", "finish_time", "room_id",
    "class_id", "classification_name", "mod_grp_code", "module_ids", "dept_id", "lecturer_ids",
]
# The same columns as landed text.
FEED_TEXT = ", ".join(f"{c} STRING" for c in FEED_COLUMNS)

# Upcoming events: the feed with both times moved to UTC.
EVENT_COLUMNS_UTC = [
    "set_id", "slot_id", "slot_entry", "start_utc", "duration", "finish_utc", "room_id",
    "class_id", "classification_name", "mod_grp_code", "module_ids", "dept_id", "lecturer_ids",
]

# Recorder catalogue pages as a paging API returns them.
RECORDER_PAGES = (
    "page_number INT, total_result_count INT, "
    "paged_results ARRAY<STRUCT<recorder_id: STRING, name: STRING>>"
)

TIMETABLE_TABLES = {
    "timetable": TIMETABLE,
    "calendar": CALENDAR,
    "week_map": WEEK_MAP,
    "classifications": CLASSIFICATIONS,
    "changes": CHANGES,
}
SERVICE_TABLES = {
    "recorders": RECORDERS,
    "folders": FOLDERS,
    "users": USERS,
    "grants": GRANTS,
    "sessions": SESSIONS,
}


def struct(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)
