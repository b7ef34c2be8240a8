"""The dated event feed and the occurrence expansion behind it.

The feed expands each slot's lead entry (slot_entry = 1) over the calendar
dates on which its week pattern runs, adds the classification and the slot's
lists, and repeats each row once per change type logged for the slot.

Why a row repeats: the feed keeps, per occurrence and change type, the
change with the greatest (change_key, changed_on), ties included, and then
drops the change columns.  Rows that are equal in every joined column collapse
first, and change keys are unique up to re-delivered copies, so each
(occurrence, classification) appears exactly once per distinct change type
of its slot (a NULL type counts as a type), or once when the slot has no
change.  The feed therefore needs only the number of change types per slot,
an aggregate of the change log, instead of joining every change and ranking.

Plan shape: the two small calendar dimensions are broadcast behind a row
bound; the timetable and the change log meet on (set_id, slot_id) before the
weekly expansion, so the expansion is a map-side broadcast join and the
feed's only shuffles are keyed by slot.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.config import PlanParams
from slotcast.functions import times
from slotcast.operators.slots import slot_lists
from slotcast.session import broadcast_bounded, dealt
from slotcast.sources.schemas import EVENT_COLUMNS_UTC, FEED_COLUMNS
from slotcast.sources.tables import TimetableTables


# What decides the dates of a slot.
PATTERN = ["set_id", "week_id", "week_day"]
# What else tells the feed rows of one slot and date apart.
FEED_SLOT_COLUMNS = ["slot_entry", "duration", "room_id", "classif", "classification_name", "mod_grp_code", "dept_id"]


def teaching_classes(classifications: DataFrame) -> DataFrame:
    """Classifications of type TT_SLOT: (set_id, class_id, name)."""
    return (
        classifications.where(F.col("type") == "TT_SLOT")
        .select("set_id", "class_id", "name").distinct()
    )


def week_dates(calendar: DataFrame, week_map: DataFrame,
               date_bounds: tuple[str, str] | None = None,
               keep_week: bool = False) -> DataFrame:
    """Calendar days on which each week pattern runs.

    Columns: set_id, week_id, day_posn, map_date (and week_num if keep_week).
    Repeated week_map rows collapse.  date_bounds (inclusive ISO dates) keeps
    only days inside them; a NULL date then stays only if 1900-01-01 is inside.
    """
    cal = calendar.select("set_id", "week_num", "day_posn", "map_date")
    if date_bounds is not None:
        lo, hi = date_bounds
        inside = F.col("map_date").between(times.ts_lit(f"{lo} 00:00:00"), times.ts_lit(f"{hi} 23:59:59"))
        if lo <= "1900-01-01" <= hi:
            inside = inside | F.col("map_date").isNull()
        cal = cal.where(inside)
    wm = week_map.select(
        "set_id", "week_id", F.col("week_number").alias("week_num")).distinct()
    keys = ["set_id", "week_id", "day_posn", "map_date"] + (["week_num"] if keep_week else [])
    return cal.join(wm, ["set_id", "week_num"], "inner").select(*keys).distinct()


def change_type_counts(changes: DataFrame) -> DataFrame:
    """Per slot: number of distinct change types, a NULL type counting as one."""
    return changes.groupBy("set_id", F.col("num_data1").alias("slot_id")).agg(
        (F.count_distinct("change_data_type")
         + F.max(F.when(F.col("change_data_type").isNull(), 1).otherwise(0))).alias("n_change_types")
    )


def entries_on_dates(entries: DataFrame, dates: DataFrame) -> DataFrame:
    """The timetable rows that run on one of `dates`."""
    d = dates.select("set_id", "week_id", F.col("day_posn").alias("week_day")).distinct()
    return entries.join(broadcast_bounded(d), ["set_id", "week_id", "week_day"], "left_semi")


def dated_slots(tables: TimetableTables, date_bounds: tuple[str, str] | None = None,
                per_slot: DataFrame | None = None, only_those: bool = False, lists: bool = True) -> DataFrame:
    """Every slot's lead entry on each date it runs: the feed columns, without repeats.

    date_bounds restricts the calendar to the given dates (inclusive); the
    lists are then built only for slots that run on those dates.  per_slot is a
    table by (set_id, slot_id) whose other columns are added to the rows, NULL
    where it lacks the slot; only_those leaves such slots out.  lists=False
    leaves the two id lists NULL for consumers that don't read them.
    """
    tt = tables.timetable
    dates = broadcast_bounded(week_dates(tables.calendar, tables.week_map, date_bounds))
    classes = broadcast_bounded(teaching_classes(tables.classifications))

    # A short window leaves few lead rows, so the dates are applied before
    # anything is shuffled.
    lead, list_rows = tt.where(F.col("slot_entry") == 1), tt
    if date_bounds is not None:
        lead = entries_on_dates(lead, dates)
        list_rows = tt.join(lead.select("set_id", "slot_id"), ["set_id", "slot_id"], "left_semi")

    # The time-of-day text is parsed once per lead row, before the expansion
    # multiplies rows by weeks.
    lead = dealt(lead, "set_id", "slot_id") if date_bounds is None else lead.repartition("set_id", "slot_id")
    slot_rows = lead.distinct().withColumn("_start_min", times.time_of_day_minutes("start_time"))
    if lists:
        slot_rows = slot_rows.join(slot_lists(list_rows).drop("is_multi"), ["set_id", "slot_id"], "inner")
    else:
        slot_rows = slot_rows.withColumns({c: F.lit(None).cast("string") for c in ("module_ids", "lecturer_ids")})
    added = []
    if per_slot is not None:
        slot_rows = slot_rows.join(per_slot, ["set_id", "slot_id"], "inner" if only_those else "left")
        added = [c for c in per_slot.columns if c not in ("set_id", "slot_id")]
    slot_rows = slot_rows.join(classes.withColumn("classif", F.col("class_id")), ["set_id", "classif"], "inner")
    occ = slot_rows.join(
        dates.withColumnRenamed("day_posn", "week_day"), ["set_id", "week_id", "week_day"], "inner")

    start = times.start_from_minutes("map_date", "_start_min")
    return occ.select(
        "set_id", "slot_id", "slot_entry",
        start.alias("start_time"),
        "duration",
        times.add_minutes(start, "duration").alias("finish_time"),
        "room_id", "class_id",
        F.col("name").alias("classification_name"),
        "mod_grp_code", "module_ids", "dept_id", "lecturer_ids", *added,
    )


@dataclass(frozen=True)
class WeeklySlots:
    """The feed before it is spread over dates: what each slot is, and when its week pattern runs.

    A slot has one lead entry, so its events differ only in their dates.
    Reports group and count the slots first and then weigh them by their
    dates, or spread the few groups over them.
    """

    slots: DataFrame
    dates: DataFrame

    def with_slots(self, slots: DataFrame) -> "WeeklySlots":
        return WeeklySlots(slots, self.dates)

    def counted(self) -> DataFrame:
        """The slots with n_dates and n_events, the number of distinct start times of each."""
        n_dates = self.dates.groupBy(*PATTERN).agg(F.count(F.lit(1)).alias("n_dates"))
        # Without a valid time of day, all events of a slot have the same start: none.
        n_events = F.when(F.col("start_min").isNull(), 1).otherwise(F.col("n_dates"))
        return self.slots.join(broadcast_bounded(n_dates), PATTERN).withColumn("n_events", n_events)

    def with_dates(self) -> DataFrame:
        """The slots with `dates`, the days of each as microseconds since 1970."""
        day = F.timestamp_diff("MICROSECOND", times.ts_lit(times.EPOCH), F.col("map_date"))
        return self.slots.join(broadcast_bounded(self.dates.groupBy(*PATTERN).agg(F.collect_list(day).alias("dates"))), PATTERN)

    def spread(self) -> DataFrame:
        """A row with start_time per slot and date."""
        rows = self.slots.join(broadcast_bounded(self.dates), PATTERN)
        return rows.withColumn("start_time", times.start_from_minutes("map_date", "start_min")).drop("map_date")


def weekly_slots(tables: TimetableTables, *columns: str) -> WeeklySlots:
    """The slots of the feed, each with set_id, slot_id, PATTERN, start_min and the given feed columns."""
    classes = teaching_classes(tables.classifications).select(
        "set_id", F.col("class_id").alias("classif"), F.col("name").alias("classification_name"))
    if "classification_name" not in columns:
        classes = classes.drop("classification_name").distinct()
    lists = [c for c in columns if c in ("module_ids", "lecturer_ids")]
    slots = (
        tables.timetable.where(F.col("slot_entry") == 1).join(broadcast_bounded(classes), ["set_id", "classif"])
        .select("slot_id", *PATTERN, "start_time", *[c for c in columns if c not in lists])
        .repartition("set_id", "slot_id").distinct()
        .withColumn("start_min", times.time_of_day_minutes("start_time")).drop("start_time")
    )
    if lists:
        slots = slots.join(slot_lists(tables.timetable, lists).drop("is_multi"), ["set_id", "slot_id"])
    dates = week_dates(tables.calendar, tables.week_map).select(
        "set_id", "week_id", F.col("day_posn").alias("week_day"),
        F.coalesce("map_date", times.ts_lit(times.NULL_DATE)).alias("map_date")).distinct()
    return WeeklySlots(slots, dates)


def event_feed(tables: TimetableTables, date_bounds: tuple[str, str] | None = None,
               repeats: bool = True) -> DataFrame:
    """The event feed, a bag of rows with the thirteen feed columns.

    date_bounds is that of dated_slots.  repeats=False leaves out the copies
    per change type: they are exact copies of a row, so consumers that take
    distinct events get the same answer without expanding them and without
    reading the change log.
    """
    if not repeats:
        return dated_slots(tables, date_bounds)
    copies = F.coalesce(F.col("n_change_types"), F.lit(1)).cast("int")
    return dated_slots(tables, date_bounds, change_type_counts(tables.changes)) \
        .select("*", F.explode(F.array_repeat(F.lit(0), copies)).alias("_copy")) \
        .select(*FEED_COLUMNS)


def upcoming_events(tables: TimetableTables, params: PlanParams,
                    feed: DataFrame | None = None) -> DataFrame:
    """Feed events starting within [as_of, as_of + horizon] UTC, both ends included.

    Start and finish are read as wall-clock times of params.zone.  Feed repeats
    collapse: one row per distinct combination of the output columns.
    """
    if feed is None:
        feed = event_feed(tables, params.local_date_bounds(), repeats=False)
    lo, hi = times.ts_lit(params.as_of), times.ts_lit(params.window_end)
    start_utc = times.local_to_utc("start_time", params.zone)
    return (
        feed.select(
            "set_id", "slot_id", "slot_entry", start_utc.alias("start_utc"), "duration",
            times.local_to_utc("finish_time", params.zone).alias("finish_utc"),
            "room_id", "class_id", "classification_name", "mod_grp_code", "module_ids",
            "dept_id", "lecturer_ids",
        )
        .where(F.col("start_utc").between(lo, hi))
        .distinct()
        .select(*EVENT_COLUMNS_UTC)
    )


def slot_occurrences(tables: TimetableTables) -> DataFrame:
    """Every dated occurrence of every slot entry, before class and change filters."""
    rows = tables.timetable.dropDuplicates(["set_id", "slot_id", "slot_entry"]) \
        .withColumn("_start_min", times.time_of_day_minutes("start_time"))
    dates = broadcast_bounded(week_dates(tables.calendar, tables.week_map, keep_week=True))
    occ = rows.join(
        dates.withColumnRenamed("day_posn", "week_day"), ["set_id", "week_id", "week_day"], "inner")
    start = times.start_from_minutes("map_date", "_start_min")
    return occ.select(
        "set_id", "slot_id", "slot_entry", "week_num",
        F.col("map_date").alias("occurrence_date"),
        start.alias("start_local"),
        times.add_minutes(start, "duration").alias("finish_local"),
        "room_id", "module_id", "lecturer_id",
    )


def feed_duplicate_events(weekly: WeeklySlots, changes: DataFrame) -> DataFrame:
    """Feed events (set, slot, entry, start) present more than once.

    weekly has FEED_SLOT_COLUMNS.  A slot's rows repeat alike on each of its
    dates, so they are counted per slot, and only repeated ones are dated.
    """
    per_slot = weekly.counted().groupBy("slot_id", "slot_entry", *PATTERN, "start_min", "n_dates") \
        .agg(F.count(F.lit(1)).alias("n_distinct")).join(change_type_counts(changes), ["set_id", "slot_id"], "left")
    # Without a valid time of day, the rows of all dates are one event.
    alike = F.when(F.col("start_min").isNull(), F.col("n_dates")).otherwise(1)
    n_rows = F.col("n_distinct") * F.coalesce("n_change_types", F.lit(1)) * alike
    repeated = per_slot.withColumn("n_rows", n_rows).where(F.col("n_rows") > 1)
    return weekly.with_slots(repeated).spread().select(
        "set_id", "slot_id", "slot_entry", "start_time", "n_rows", "n_distinct").distinct()
