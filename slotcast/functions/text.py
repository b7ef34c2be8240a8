"""Text expressions: matching keys, id lists and session names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders the timetable uses when a slot has no lecturer or no module.
LECTURER_PLACEHOLDER = "Lecturer TBC"
MODULE_PLACEHOLDER = "Module TBC"

# Separator of joined id lists.
LIST_SEPARATOR = ", "

# Lists in the feed are cut to this many characters.
LIST_MAX_CHARS = 200

# Leading and trailing Unicode white space ((?U) makes \s Unicode-aware).
_OUTER_WS = r"(?U)^\s+|\s+$"


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner spaces stay."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def name_key(c: Column | str) -> Column:
    """Matching key of a name: Unicode lower case, outer white space removed.

    Rooms, recorder names, folder names and user keys are compared by this
    key, so case and stray spaces, tabs or newlines never matter.
    """
    return F.lower(strip_ws(c))


def list_ids(c: Column | str, placeholder: str) -> Column:
    """Split an id list on ',' into ids: trimmed, without blanks or the placeholder.

    The result keeps the list's order and repeats.
    """
    parts = F.transform(F.split(_col(c), ",", -1), strip_ws)
    return F.filter(parts, lambda p: (p != "") & (p != F.lit(placeholder)))


def distinct_list_ids(c: Column | str, placeholder: str) -> Column:
    """Like list_ids, each id once."""
    return F.array_distinct(list_ids(c, placeholder))


def session_name(modules: Column | str, room: Column | str, local_start: Column | str) -> Column:
    """`<modules> - <room> - dd/MM/yyyy HH:mm:ss`, NULL parts as empty text."""
    return F.concat(
        F.coalesce(_col(modules), F.lit("")), F.lit(" - "),
        F.coalesce(_col(room), F.lit("")), F.lit(" - "),
        F.coalesce(F.date_format(_col(local_start), "dd/MM/yyyy HH:mm:ss"), F.lit("")),
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
