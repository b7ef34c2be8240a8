"""Per-slot lecturer and module lists.

A slot is one (set_id, slot_id); the timetable stores it as one row per entry.
Every occurrence of a slot in the feed carries two list texts built from all
of the slot's rows:

* a multi-entry slot (some row has slot_total > 1) lists the ids of its
  slot_total > 1 rows: NULLs dropped, trailing spaces removed, sorted by code
  point, joined with ", " and cut to 200 characters; blanks and repeats stay,
  and a slot without any id gets the placeholder;
* any other slot gets the placeholder when some row's id is NULL, else its
  smallest id as stored.

The sorted list is cut to 200 characters and every item after the first
adds at least the two separator characters, so only the 101 smallest items
of a slot can ever reach the output.  The items are therefore ranked per slot
with a row_number limit that Spark applies before the shuffle as well as
after it, so even a slot holding a large share of all rows sends at most 101
items per map task, and the per-slot list that is collected stays bounded.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions.text import (
    LECTURER_PLACEHOLDER, LIST_MAX_CHARS, LIST_SEPARATOR, MODULE_PLACEHOLDER,
)

# Items per list that can reach the 200-character cut (see module docstring).
LIST_ITEMS_NEEDED = LIST_MAX_CHARS // len(LIST_SEPARATOR) + 1

_KINDS = {"lecturer_ids": ("lecturer_id", LECTURER_PLACEHOLDER),
          "module_ids": ("module_id", MODULE_PLACEHOLDER)}


def slot_lists(timetable: DataFrame, lists: Collection[str] = tuple(_KINDS)) -> DataFrame:
    """One row per (set_id, slot_id): is_multi, and of lecturer_ids and module_ids those in `lists`."""
    kinds = {out: kind for out, kind in _KINDS.items() if out in lists}
    rows = timetable.select("set_id", "slot_id", "slot_total", *[src for src, _ in kinds.values()])

    # Whole-slot facts; plain aggregates with a map-side partial step.
    aggs = [F.bool_or(F.coalesce(F.col("slot_total") > 1, F.lit(False))).alias("is_multi")]
    for out, (src, _) in kinds.items():
        aggs += [
            F.min(src).alias(f"{out}__min"),
            (F.count(F.lit(1)) > F.count(src)).alias(f"{out}__has_null"),
        ]
    facts = rows.groupBy("set_id", "slot_id").agg(*aggs)

    # The smallest items of the multi-entry rows, per slot and list.
    items = (
        rows.where(F.col("slot_total") > 1)
        .select(
            "set_id", "slot_id",
            F.explode(F.array(*[
                F.struct(F.lit(out).alias("kind"), F.rtrim(src).alias("item"))
                for out, (src, _) in kinds.items()
            ])).alias("x"),
        )
        .select("set_id", "slot_id", "x.kind", "x.item")
        .where(F.col("item").isNotNull())
    )
    w = Window.partitionBy("set_id", "slot_id", "kind").orderBy("item")
    ranked = items.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= LIST_ITEMS_NEEDED)
    listed = ranked.groupBy("set_id", "slot_id").agg(*[
        F.collect_list(F.when(F.col("kind") == out, F.struct("pos", "item"))).alias(f"{out}__items")
        for out in kinds
    ])

    joined = facts.join(listed, ["set_id", "slot_id"], "left")
    cols = [F.col("set_id"), F.col("slot_id"), F.col("is_multi")]
    for out, (_, placeholder) in kinds.items():
        ordered = F.transform(F.array_sort(F.col(f"{out}__items")), lambda s: s["item"])
        multi_text = F.when(
            F.coalesce(F.size(F.col(f"{out}__items")), F.lit(0)) > 0,
            F.substring(F.array_join(ordered, LIST_SEPARATOR), 1, LIST_MAX_CHARS),
        ).otherwise(F.lit(placeholder))
        single_text = F.when(F.col(f"{out}__has_null"), F.lit(placeholder)).otherwise(
            F.col(f"{out}__min"))
        cols.append(F.when(F.col("is_multi"), multi_text).otherwise(single_text).alias(out))
    return joined.select(*cols)
