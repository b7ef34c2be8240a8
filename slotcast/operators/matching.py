"""Matching timetable names to capture-service entities.

Rooms match recorders, and lecturer lists match top-level folders, by name
key (lower case, outer white space removed).  Each catalogue is reduced to
one row per key with its match count *before* it meets the events, so a key
held by several entities never multiplies events; the count decides between
a match, no match and an ambiguous match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.text import name_key, strip_ws


def recorder_catalogue(recorders: DataFrame, known_by: str = "name") -> DataFrame:
    """One row per recorder name key: n_recorders and the smallest recorder_id.

    known_by is the column that rooms or a room lookup table refer to: the
    recorder's name, or its external_id.
    """
    return (
        recorders.where(F.col(known_by).isNotNull())
        .select(name_key(known_by).alias("name_key"), "recorder_id")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_recorders"), F.min("recorder_id").alias("recorder_id"))
    )


def folder_catalogue(folders: DataFrame) -> DataFrame:
    """One row per top-level folder name key: n_folders and the smallest folder_id."""
    return (
        folders.where(F.col("parent_folder_id").isNull())
        .select(name_key("name").alias("name_key"), "folder_id")
        .groupBy("name_key")
        .agg(F.count(F.lit(1)).alias("n_folders"), F.min("folder_id").alias("folder_id"))
    )


class AmbiguousRoomLookupError(ValueError):
    """A room lookup table names more than one recorder for one room."""


def with_room_key(df: DataFrame, room_names: DataFrame | None = None) -> DataFrame:
    """Add room_key: the name key a room's recorder must carry.

    By default a recorder is named after its room.  room_names, an optional
    lookup table (room_id, recorder_name), gives rooms whose recorder has a
    different name; rooms missing from it keep their own name.  The table
    grows with the number of rooms, not with the timetable, and must name at
    most one recorder per room key.
    """
    own = name_key("room_id")
    if room_names is None:
        return df.withColumn("room_key", own)
    lookup = (
        room_names.select(name_key("room_id").alias("_room"), name_key("recorder_name").alias("_named"))
        .where(F.col("_room").isNotNull() & F.col("_named").isNotNull())
        .distinct()
    )
    clash = lookup.groupBy("_room").count().where(F.col("count") > 1).limit(5).collect()
    if clash:
        raise AmbiguousRoomLookupError(f"rooms with several recorder names: {[r['_room'] for r in clash]}")
    return (
        df.withColumn("_room", own)
        .join(lookup, "_room", "left")
        .withColumn("room_key", F.coalesce(F.col("_named"), F.col("_room")))
        .drop("_room", "_named")
    )


def match_status(n: F.Column, one: str, none: str, several: str) -> F.Column:
    return F.when(n == 1, F.lit(one)).when(n == 0, F.lit(none)).otherwise(F.lit(several))


def room_recorder_status(rooms: DataFrame, recorders: DataFrame,
                         room_names: DataFrame | None = None) -> DataFrame:
    """For each distinct non-NULL room_id: n_recorders, status and recorder_id.

    room_names is the optional room lookup table of with_room_key.
    """
    r = rooms.select("room_id").where(F.col("room_id").isNotNull()).distinct()
    cat = recorder_catalogue(recorders)
    j = with_room_key(r, room_names).withColumnRenamed("room_key", "name_key").join(cat, "name_key", "left")
    n = F.coalesce(F.col("n_recorders"), F.lit(0)).cast("bigint")
    return j.select(
        "room_id",
        n.alias("n_recorders"),
        match_status(n, "matched", "no_recorder", "ambiguous_recorder").alias("status"),
        F.when(n == 1, F.col("recorder_id")).alias("recorder_id"),
    )


def lookup_recorders(rooms: DataFrame, recorders: DataFrame, lookup: DataFrame) -> DataFrame:
    """For each distinct non-NULL room_id: n_recorders, status and recorder_id, by a table of external ids.

    lookup (room_id, external_id) says which recorders serve a room; names
    play no part.  Both ids must agree exactly.  Repeated rows don't matter.
    """
    r = rooms.select("room_id").where(F.col("room_id").isNotNull()).distinct()
    served = (
        lookup.select("room_id", "external_id").distinct().join(recorders.select("external_id", "recorder_id"), "external_id")
        .groupBy("room_id").agg(F.count_distinct("recorder_id").alias("n_recorders"), F.min("recorder_id").alias("recorder_id"))
    )
    n = F.coalesce(F.col("n_recorders"), F.lit(0)).cast("bigint")
    return r.join(served, "room_id", "left").select(
        "room_id",
        n.alias("n_recorders"),
        match_status(n, "matched", "no_recorder", "ambiguous_recorder").alias("status"),
        F.when(n == 1, F.col("recorder_id")).alias("recorder_id"),
    )


def ambiguous_recorder_names(recorders: DataFrame) -> DataFrame:
    """Name keys held by two or more named recorders, with their ids and names."""
    return (
        recorders.where(F.col("name").isNotNull())
        .select(name_key("name").alias("name_key"), "recorder_id", "name")
        .groupBy("name_key")
        .agg(
            F.count(F.lit(1)).alias("n_recorders"),
            F.sort_array(F.collect_list("recorder_id")).alias("recorder_ids"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
        .where(F.col("n_recorders") >= 2)
    )


def folder_matches(lists: DataFrame, folders: DataFrame) -> DataFrame:
    """For each distinct lecturer_ids text: n_folders, status and folder_id."""
    texts = lists.select("lecturer_ids").distinct()
    cat = folder_catalogue(folders)
    j = texts.withColumn("name_key", name_key("lecturer_ids")).join(cat, "name_key", "left")
    n = F.coalesce(F.col("n_folders"), F.lit(0)).cast("bigint")
    return j.select(
        "lecturer_ids",
        n.alias("n_folders"),
        match_status(n, "found", "missing", "ambiguous_folder").alias("status"),
        F.when(n == 1, F.col("folder_id")).alias("folder_id"),
    )


def search_folder_top1(searches: DataFrame, folders: DataFrame) -> DataFrame:
    """The most relevant folder (any level) for each search text.

    A folder is a candidate when its name key starts with the search's key;
    the shortest key wins, then the smallest key, then the smallest id.

    The prefix test becomes an equi-join: each folder key is cut at every
    distinct search-key length it can hold, and the cut joins the search key.
    The set of distinct lengths is bounded by the longest search text, so the
    folder side grows by at most that factor and no pair is compared blindly.
    Only the best folder of each cut is joined, so a short search that every
    folder matches meets one row.
    """
    s = searches.select(F.col("lecturer_ids").alias("search_text")).distinct() \
        .withColumn("search_key", name_key("search_text")).where(F.col("search_key").isNotNull())
    lengths = sorted(r[0] for r in s.select(F.length("search_key").alias("n")).distinct().collect())
    f = folders.select("folder_id", F.col("name").alias("folder_name"), name_key("name").alias("folder_key"))
    cut = f.select(
        "*", F.explode(F.filter(F.array(*[F.lit(n) for n in lengths] or [F.lit(-1)]),
                                lambda n: n <= F.length("folder_key"))).alias("n")
    ).withColumn("search_key", F.expr("substring(folder_key, 1, n)"))
    best = cut.groupBy("search_key").agg(
        F.min(F.struct(F.length("folder_key").alias("n"), "folder_key", "folder_id", "folder_name"))
        .alias("best"))
    return s.join(best, "search_key").select("search_text", "best.folder_id", "best.folder_name")


def user_key(domain: str, lecturer_id: F.Column) -> F.Column:
    return F.concat(F.lit(domain + "//"), lecturer_id)


def lecturer_user_identities(timetable: DataFrame, users: DataFrame, domain: str) -> DataFrame:
    """Each trimmed lecturer id, its capture-service key and email, and existing account."""
    ids = (
        timetable.select(strip_ws("lecturer_id").alias("lecturer_id"))
        .where(F.col("lecturer_id").isNotNull() & (F.col("lecturer_id") != ""))
        .distinct()
        .withColumn("user_key", user_key(domain, F.col("lecturer_id")))
    )
    accounts = users.groupBy("user_key").agg(
        F.count(F.lit(1)).alias("n_matches"), F.min("user_id").alias("existing_user_id"))
    return ids.join(accounts, "user_key", "left").select(
        "lecturer_id", "user_key",
        F.concat(F.col("lecturer_id"), F.lit("@" + domain)).alias("email"),
        F.coalesce(F.col("n_matches"), F.lit(0)).cast("bigint").alias("n_matches"),
        "existing_user_id",
    )


def duplicate_user_keys(users: DataFrame) -> DataFrame:
    """User key name keys held by two or more accounts."""
    return (
        users.select(name_key("user_key").alias("key_norm"), "user_key", "user_id")
        .groupBy("key_norm")
        .agg(
            F.count(F.lit(1)).alias("n_users"),
            F.count_distinct("user_key").alias("n_exact_keys"),
            F.sort_array(F.collect_list("user_id")).alias("user_ids"),
        )
        .where(F.col("n_users") >= 2)
    )
