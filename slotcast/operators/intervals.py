"""Interval operators: overlap joins, sweep-line statistics and overlap islands.

All intervals are half-open [start, end): back-to-back intervals do not
overlap.  Callers pass only intervals with start < end.

Overlap join.  Comparing every pair of intervals that share a key would be
quadratic in the busiest key (a shared online room or recorder).  Instead
each interval is spread over the fixed-width time buckets it touches and the
join is an equi-join on (key, bucket); a pair is kept only in the bucket that
holds the later of the two starts, which lies in both intervals, so every
overlapping pair appears exactly once and no pair is emitted blindly.

Clashes and unions.  The number of overlapping pairs, the peak concurrency and
the union length of a group follow from one ordered pass over its start and
end times: a start meets as many open intervals as the running count shows.
Equal slots or times are counted first, so a group holds its distinct times
and not its intervals.

Coverage.  How many intervals overlap a span, and how much of it they cover,
are differences of running totals at the span's two ends, so no span is ever
paired with an interval.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.functions import times
from slotcast.operators.scans import max_before, running_sum
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Width of the buckets of the overlap join.
BUCKET_MINUTES = 60
# Width of the start-time chunks of the island scan: one day.
ISLAND_CHUNK_MINUTES = 24 * 60
MINUTE_MICROS = 60_000_000
DAY_MICROS = 24 * 60 * MINUTE_MICROS


def _bucket(ts: Column, minutes: int) -> Column:
    return F.floor(times.epoch_minutes(ts) / F.lit(minutes)).cast("bigint")


def with_buckets(df: DataFrame, start: str, end: str, minutes: int = BUCKET_MINUTES,
                 clip: tuple[str, str] | None = None) -> DataFrame:
    """One row per (interval, bucket it touches); clip bounds the buckets to a span."""
    lo, hi = _bucket(F.col(start), minutes), _bucket(F.col(end), minutes)
    if clip is not None:
        lo = F.greatest(lo, _bucket(times.ts_lit(clip[0]), minutes))
        hi = F.least(hi, _bucket(times.ts_lit(clip[1]), minutes))
    return df.withColumn("_bucket", F.explode(F.sequence(lo, hi)))


def overlap_join(left: DataFrame, right: DataFrame, key: str,
                 left_span: tuple[str, str], right_span: tuple[str, str],
                 minutes: int = BUCKET_MINUTES, clip: tuple[str, str] | None = None) -> DataFrame:
    """All (left, right) pairs with equal key whose intervals overlap, each once.

    left_span / right_span name the (start, end) columns of each side; the
    two sides must not share any other column name.  clip, a span that
    contains every left interval, stops long right intervals from spreading
    over buckets that no left interval touches.
    """
    ls, le = left_span
    rs, re = right_span
    lb = with_buckets(left, ls, le, minutes, clip)
    rb = with_buckets(right, rs, re, minutes, clip)
    pairs = lb.join(rb, [key, "_bucket"], "inner").where(
        (F.col(ls) < F.col(re)) & (F.col(rs) < F.col(le))
        & (F.col("_bucket") == _bucket(F.greatest(F.col(ls), F.col(rs)), minutes))
    )
    return pairs.drop("_bucket")


def span_of(df: DataFrame, start: str, end: str) -> tuple[str, str] | None:
    """The [min start, max end] of df as literal text, or None when empty."""
    row = df.agg(F.min(start).alias("lo"), F.max(end).alias("hi")).first()
    if row is None or row["lo"] is None:
        return None
    return (row["lo"].strftime("%Y-%m-%d %H:%M:%S.%f"), row["hi"].strftime("%Y-%m-%d %H:%M:%S.%f"))


def _times(df: DataFrame, group: list[str], start: str, end: str, copies: str | None = None) -> DataFrame:
    """Per group and time t: the starts, and delta, the starts less the ends."""
    n = F.lit(1) if copies is None else F.col(copies)
    points = df.select(*group, F.explode(F.array(
        F.struct(F.col(start).alias("t"), n.alias("starts"), n.alias("delta")),
        F.struct(F.col(end).alias("t"), (n - n).alias("starts"), (-n).alias("delta")),
    )).alias("p"))
    return points.groupBy(*group, F.col("p.t").alias("t")).agg(
        F.sum("p.starts").alias("starts"), F.sum("p.delta").alias("delta"))


def sweep_stats(df: DataFrame, group: list[str], start: str, end: str, copies: str | None = None) -> DataFrame:
    """Per group: n_events, n_pairs (overlapping unordered pairs), max_concurrent.

    `copies` names a column that says for how many equal intervals a row stands.
    """
    w = Window.partitionBy(*group).orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    running = _times(df, group, start, end, copies).withColumn("open", F.sum("delta").over(w))
    # Those that start together meet all that stay open, and each other.
    among = F.expr("starts * (starts - 1) div 2")
    return running.groupBy(*group).agg(
        F.sum("starts").cast("bigint").alias("n_events"),
        F.sum(F.col("starts") * (F.col("open") - F.col("starts")) + among).cast("bigint").alias("n_pairs"),
        F.max("open").cast("bigint").alias("max_concurrent"),
    )


def _clash_days(key: tuple, rows: pa.Table) -> pa.Table:
    """The clashes of one owner's slots by day, from one pass over all starts and ends in order of time."""
    dates = rows.column("dates").combine_chunks()
    at, length, n = (rows.column(c).to_numpy().astype("int64") for c in ("start_min", "duration", "n"))
    row = np.repeat(np.arange(len(n)), dates.value_lengths().to_numpy())
    start = dates.flatten().to_numpy() + (at * MINUTE_MICROS)[row]
    # What starts on a day meets the day's other slots before midnight, so it may end then and no day reaches into the next.
    end = np.minimum(start + (length * MINUTE_MICROS)[row], (start // DAY_MICROS + 1) * DAY_MICROS)
    # An odd number is a start, and comes after the ends of the same time.
    points = np.concatenate([2 * start + 1, 2 * end])
    order = np.argsort(points)
    points, delta = points[order], np.concatenate([n[row], -n[row]])[order]
    running, starts = np.cumsum(delta), np.maximum(delta, 0)
    # An end at midnight belongs to the day before.
    day = (points - 1) // (2 * DAY_MICROS)
    # Those that start together meet all that stay open, and each other.
    pairs = starts * (running - starts) + starts * (starts - 1) // 2
    first = np.flatnonzero(np.diff(day, prepend=day[0] - 1))
    n_pairs = np.add.reduceat(pairs, first)
    clash = n_pairs > 0
    return pa.table({
        "owner": pa.repeat(key[0], int(clash.sum())),
        "day": pa.array(day[first][clash].astype("int32")).cast(pa.date32()),
        "n_events": np.add.reduceat(starts, first)[clash],
        "n_pairs": n_pairs[clash],
        "max_concurrent": np.maximum.reduceat(running, first)[clash],
    })


def clash_days(slots: DataFrame, owner: str) -> DataFrame:
    """Per owner and day with a clash: n_events, n_pairs (overlapping unordered pairs), max_concurrent.

    A row stands for n equal slots of its owner: each starts start_min minutes
    into every one of `dates` (microseconds since 1970) and lasts `duration`
    minutes.  It counts on the day on which it starts.  Rows alike in owner and
    time should be counted beforehand, as an owner's rows are swept together.
    """
    rows = slots.select(F.col(owner).alias("owner"), "dates", "start_min", "duration", "n")
    found = rows.groupBy("owner").applyInArrow(
        _clash_days, "owner string, day date, n_events bigint, n_pairs bigint, max_concurrent bigint")
    return found.withColumnRenamed("owner", owner)


def island_numbers(df: DataFrame, key: str, order: str, start: str, end: str,
                   chunk_minutes: int = ISLAND_CHUNK_MINUTES) -> DataFrame:
    """Number the overlap islands of each key, taking intervals in `order`.

    `order` must sort by start.  An interval opens a new island when it starts
    at or after the latest end seen so far on its key.  Adds column island_no.
    The latest end so far and the island count are chunked running scans
    (chunks of chunk_minutes of start time), so a key with a very large
    share of the intervals is still spread over many tasks.
    """
    chunk = _bucket(F.col(start), chunk_minutes)
    prev = max_before(df, [key], chunk, [F.col(order)], F.col(end), "_prev_end", keep_chunk=True)
    opens = F.when(F.col("_prev_end").isNull() | (F.col(start) >= F.col("_prev_end")), 1).otherwise(0)
    return running_sum(prev, [key], None, [F.col(order)], opens, "island_no").drop("_prev_end")


def union_length_by_day(df: DataFrame, key: str, start: str, end: str) -> DataFrame:
    """Per (key, UTC day): sessions touching the day, union and overlap minutes.

    Each interval is cut at midnights into one piece per day it covers; the
    union length of a day follows from the ordered sweep of its pieces.
    """
    day0 = F.to_date(F.col(start))
    day1 = F.to_date(F.col(end) - F.expr("INTERVAL 1 MICROSECOND"))
    pieces = df.select(key, start, end, F.explode(F.sequence(day0, day1)).alias("day"))
    day_start = F.col("day").cast("timestamp_ntz")
    day_end = F.date_add(F.col("day"), 1).cast("timestamp_ntz")
    pieces = pieces.select(
        key, "day",
        F.greatest(F.col(start), day_start).alias("ps"),
        F.least(F.col(end), day_end).alias("pe"),
    )
    w = Window.partitionBy(key, "day").orderBy("t")
    swept = (
        _times(pieces, [key, "day"], "ps", "pe").withColumn("open", F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("next_t", F.lead("t").over(w))
    )
    covered = F.when((F.col("open") > 0) & F.col("next_t").isNotNull(),
                     times.minutes_between("t", "next_t")).otherwise(F.lit(0.0))
    union = swept.groupBy(key, "day").agg(F.sum(covered).alias("booked_minutes"))
    totals = pieces.groupBy(key, "day").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_sessions"),
        F.sum(times.minutes_between("ps", "pe")).alias("_total"),
    )
    return totals.join(union, [key, "day"]).select(
        key, "day", "n_sessions", "booked_minutes",
        (F.col("_total") - F.col("booked_minutes")).alias("overlap_minutes"),
    )


def coverage(spans: DataFrame, intervals: DataFrame, key: str, span: tuple[str, str], interval: tuple[str, str],
             chunk_minutes: int = ISLAND_CHUNK_MINUTES) -> DataFrame:
    """The spans with n_overlapping, the intervals of equal key that overlap each, and covered_us,
    the microseconds of it that they cover together.

    An interval overlaps a span when it starts before the span's end and has
    not ended by its start.  The totals are chunked running scans over the
    distinct times of a key, so a busy key is spread over many tasks.  Spans
    within a day on which their key has no interval need no totals.
    """
    busy = intervals.select(key, F.explode(F.sequence(F.to_date(interval[0]), F.to_date(interval[1]))).alias("_day")) \
        .distinct().withColumn("_busy", F.lit(True))
    # Spans over midnight have no one day and always go through the totals.
    day = F.when(F.to_date(span[0]) == F.to_date(span[1]), F.to_date(span[0]))
    marked = spans.withColumn("_day", day).join(busy, [key, "_day"], "left")
    apart = F.col("_day").isNotNull() & F.col("_busy").isNull()
    free = marked.where(apart).select(*spans.columns, *[F.lit(0).cast("bigint").alias(c) for c in ("n_overlapping", "covered_us")])
    return free.unionByName(_coverage(marked.where(~apart).select(*spans.columns), intervals, key, span, interval, chunk_minutes))


def _coverage(spans: DataFrame, intervals: DataFrame, key: str, span: tuple[str, str], interval: tuple[str, str],
              chunk_minutes: int) -> DataFrame:
    at = intervals.select(key, F.explode(F.array(
        F.struct(F.col(interval[0]).alias("t"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(F.col(interval[1]).alias("t"), F.lit(0).alias("starts"), F.lit(1).alias("ends")),
    )).alias("p")).select(key, "p.*")
    asked = spans.select(key, F.explode(F.array(*span)).alias("t")).distinct().select(
        key, "t", F.lit(0).alias("starts"), F.lit(0).alias("ends"))
    points = at.unionByName(asked).groupBy(key, "t").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))

    order = [F.col("t")]
    totals = max_before(points, [key], _bucket(F.col("t"), chunk_minutes), order, F.col("t"), "before", keep_chunk=True)
    for name in ("starts", "ends"):
        totals = running_sum(totals, [key], None, order, F.col(name), f"all_{name}", keep_chunk=True)
    open_before = F.col("all_starts") - F.col("starts") > F.col("all_ends") - F.col("ends")
    step = F.when(open_before, F.timestamp_diff("MICROSECOND", F.col("before"), F.col("t"))).otherwise(F.lit(0))
    totals = running_sum(totals, [key], None, order, step, "covered")

    ends = {
        side: totals.select(key, F.col("t").alias(column), F.struct("starts", "all_starts", "all_ends", "covered").alias(side))
        for side, column in zip(("_from", "_to"), span)
    }
    return (
        spans.join(ends["_from"], [key, span[0]], "left").join(ends["_to"], [key, span[1]], "left")
        .withColumns({
            "n_overlapping": (F.col("_to.all_starts") - F.col("_to.starts") - F.col("_from.all_ends")).cast("bigint"),
            "covered_us": (F.col("_to.covered") - F.col("_from.covered")).cast("bigint"),
        }).drop("_from", "_to")
    )
