"""Small hand-built tables for tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from slotcast.sources import schemas
from slotcast.sources.tables import ServiceSnapshot, TimetableTables

TT_FIELDS = [part.strip().split(" ")[0] for part in schemas.TIMETABLE.split(",")]


def ts(text: str) -> dt.datetime:
    return dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def timetable(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Timetable rows; unspecified columns take plain defaults."""
    base = dict(set_id="S", slot_id=1, slot_entry=1, slot_total=1, inst_id="I", week_day=1, week_id=1,
                start_time="09:00", finish_time=None, duration=60, room_id="R1", classif="LEC",
                module_id="M1", lecturer_id="L1", mod_grp_code=None, cls_grp_code=None, dept_id="D1")
    data = [tuple({**base, **r}[f] for f in TT_FIELDS) for r in rows]
    return spark.createDataFrame(data, schemas.struct(schemas.TIMETABLE))


def calendar(spark: SparkSession, weeks: int, first_monday: str = "2024-03-04", set_id: str = "S") -> DataFrame:
    start = dt.datetime.strptime(first_monday, "%Y-%m-%d")
    data = [(set_id, w, d, start + dt.timedelta(days=7 * (w - 1) + d - 1))
            for w in range(1, weeks + 1) for d in range(1, 8)]
    return spark.createDataFrame(data, schemas.struct(schemas.CALENDAR))


def week_map(spark: SparkSession, patterns: dict[int, list[int]], set_id: str = "S") -> DataFrame:
    data = [(set_id, p, w) for p, weeks in patterns.items() for w in weeks]
    return spark.createDataFrame(data, schemas.struct(schemas.WEEK_MAP))


def classes(spark: SparkSession, set_id: str = "S") -> DataFrame:
    return spark.createDataFrame([(set_id, "LEC", "Lecture", "TT_SLOT"), (set_id, "MTG", "Meeting", "OTHER")],
                                 schemas.struct(schemas.CLASSIFICATIONS))


def changes(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, schemas.struct(schemas.CHANGES))


def tables(spark: SparkSession, tt_rows: list[dict], weeks: int = 1, patterns=None,
           change_rows: list[tuple] | None = None, first_monday: str = "2024-03-04") -> TimetableTables:
    return TimetableTables(
        timetable=timetable(spark, tt_rows),
        calendar=calendar(spark, weeks, first_monday),
        week_map=week_map(spark, patterns or {1: list(range(1, weeks + 1))}),
        classifications=classes(spark),
        changes=changes(spark, change_rows or []),
    )


def snapshot(spark: SparkSession, recorders=(), folders=(), users=(), grants=(), sessions=()) -> ServiceSnapshot:
    return ServiceSnapshot(
        recorders=spark.createDataFrame(list(recorders), schemas.struct(schemas.RECORDERS)),
        folders=spark.createDataFrame(list(folders), schemas.struct(schemas.FOLDERS)),
        users=spark.createDataFrame(list(users), schemas.struct(schemas.USERS)),
        grants=spark.createDataFrame(list(grants), schemas.struct(schemas.GRANTS)),
        sessions=spark.createDataFrame(list(sessions), schemas.struct(schemas.SESSIONS)),
    )
