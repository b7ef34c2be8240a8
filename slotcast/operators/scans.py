"""Running numbers, sums and maxima per key that never put a whole key in one task.

A running aggregate in a key's order is naturally a window partitioned by
the key, and such a window sends every row of the key to one task: a hot
key (a recorder holding a third of all bookings, a slot edited on every
run) then serialises the job and must fit one task's spill.

Here each key's rows are cut into chunks that follow the key's order (a day
of start times, a range of change keys).  Every chunk is scanned on its own,
partitioned by (key, chunk), so a hot key spreads over as many tasks as it
has chunks.  A small table with one total per (key, chunk) is scanned per
key to give each chunk what all earlier chunks contribute, and is joined
back on (key, chunk).  The result equals the window over the whole key as
long as the chunk number never decreases along the order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_CHUNK = "_chunk"


def _running(df: DataFrame, keys: list[str], chunk: Column | None, order: list[Column], value: Column,
             how: str, name: str, include_current: bool, keep_chunk: bool = False) -> DataFrame:
    """chunk None reuses the chunk column that an earlier scan kept (keep_chunk),
    so consecutive scans share one partitioning by (keys, chunk).

    The chunk is wrapped in a struct: a NULL inside it equals itself and sorts
    first, so rows with a NULL chunk form the first one.
    """
    agg = {"sum": F.sum, "max": F.max}[how]
    if chunk is None:
        chunked = df
    else:
        chunked = df.withColumn(_CHUNK, F.struct(chunk.alias("of")))
    upper = 0 if include_current else -1
    within = Window.partitionBy(*keys, _CHUNK).orderBy(*order).rowsBetween(Window.unboundedPreceding, upper)
    local = chunked.withColumn("_local", agg(value).over(within))

    totals = chunked.groupBy(*keys, _CHUNK).agg(agg(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy(_CHUNK).rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select(*keys, _CHUNK, agg("_total").over(earlier).alias("_carry"))

    if how == "sum":
        combined = F.coalesce(F.col("_local"), F.lit(0)) + F.coalesce(F.col("_carry"), F.lit(0))
    else:
        combined = F.greatest(F.col("_local"), F.col("_carry"))
    out = local.join(carry, [*keys, _CHUNK]).withColumn(name, combined).drop("_local", "_carry")
    return out if keep_chunk else out.drop(_CHUNK)


def running_number(df: DataFrame, keys: list[str], chunk: Column, order: list[Column], name: str) -> DataFrame:
    """Number each key's rows from 1 in `order` (like row_number over the key).

    `keys` must not be NULL; `chunk`, of any sortable type, must not decrease
    along `order`.
    """
    return _running(df, keys, chunk, order, F.lit(1), "sum", name, True).withColumn(
        name, F.col(name).cast("int"))


def running_sum(df: DataFrame, keys: list[str], chunk: Column | None, order: list[Column], value: Column,
                name: str, keep_chunk: bool = False) -> DataFrame:
    """Sum of `value` over each key's rows up to and including the current one."""
    return _running(df, keys, chunk, order, value, "sum", name, True, keep_chunk)


def max_before(df: DataFrame, keys: list[str], chunk: Column | None, order: list[Column], value: Column,
               name: str, keep_chunk: bool = False) -> DataFrame:
    """Greatest `value` among each key's rows strictly before the current one (NULL if none).

    With keep_chunk the chunk column stays, and a following scan over the
    same keys and chunks may pass chunk=None to reuse it without a shuffle.
    """
    return _running(df, keys, chunk, order, value, "max", name, False, keep_chunk)
