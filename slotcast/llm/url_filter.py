"""URL block lists as they stood when each page was fetched.

List entries are dated: a domain is blocked or allowed from a date on, or its
entry is removed.  They become validity intervals.  For every host that was
captured, the intervals of its own and all its parent domains are cut into
periods with one decision each, that of the most specific domain.  A capture
then takes the one period that was running when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import staged

BLOCK, ALLOW, REMOVE = "block", "allow", "remove"


def host_of(url: Column) -> Column:
    """Lower-case host without user, port and trailing dot; null where there is none."""
    authority = F.regexp_extract(url, r"^\s*[A-Za-z][A-Za-z0-9+.\-]*://([^/?#\\\s]*)", 1)
    host = F.regexp_replace(F.lower(authority), r"^.*@|:\d*$|\.(?::\d*)?$", "")
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """domain, action, since, until: when each entry of the list held.

    entries has domain, action (block, allow or remove) and listed_at.  An
    entry holds until the domain's next one; of several at the same time the
    first of block, allow, remove counts.  Rows with a null are left out.
    """
    rank = F.array_position(F.array(F.lit(BLOCK), F.lit(ALLOW), F.lit(REMOVE)), F.col("action"))
    known = entries.select(F.lower("domain").alias("domain"), "action", "listed_at", rank.alias("rank")).filter("domain is not null and listed_at is not null and rank > 0")
    first = known.groupBy("domain", F.col("listed_at").alias("since")).agg(F.min_by("action", "rank").alias("action"))
    until = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return first.withColumn("until", until).filter(F.col("action") != REMOVE).select("domain", "action", "since", "until")


def host_periods(hosts: DataFrame, intervals: DataFrame) -> DataFrame:
    """host, since, until, action, domain: periods of each host, which never overlap.

    Periods without a listed domain are left out.
    """
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda at: F.array_join(F.slice(labels, at, F.size(labels)), "."))
    matched = hosts.select("host", F.explode(parents).alias("domain")).join(intervals, "domain")
    changes = matched.select("host", F.explode(F.array("since", "until")).alias("since")).filter("since is not null").distinct()
    periods = changes.withColumn("until", F.lead("since").over(Window.partitionBy("host").orderBy("since")))
    listed = matched.select(F.col("host").alias("of_host"), "domain", "action", F.col("since").alias("from"), F.col("until").alias("to"))
    running = (F.col("host") == F.col("of_host")) & (F.col("from") <= F.col("since")) & (F.col("to").isNull() | (F.col("to") > F.col("since")))
    specific = F.max_by(F.struct("action", "domain"), F.length("domain")).alias("rule")
    return periods.join(listed, running).groupBy("host", "since", "until").agg(specific).select("host", "since", "until", "rule.action", "rule.domain")


def filter_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Every capture with the decision that held at its fetch: page_id, host, fetched_at, blocked, domain.

    captures has page_id, url and fetched_at.  blocked is true where the most
    specific listed domain was blocked; domain names it, and is null where no
    entry was active.  A capture without a host or a time is not blocked.
    Repeated rows are judged one by one; other columns are ignored.
    """
    pages = captures.select("page_id", host_of(F.col("url")).alias("host"), "fetched_at")
    hosts = pages.select("host").filter("host is not null").distinct()
    periods = staged(host_periods(hosts, validity_intervals(entries)), "host-periods").withColumnRenamed("host", "of_host")
    active = (F.col("host") == F.col("of_host")) & (F.col("since") <= F.col("fetched_at")) & (F.col("until").isNull() | (F.col("until") > F.col("fetched_at")))
    return pages.join(periods, active, "left").select("page_id", "host", "fetched_at", F.coalesce(F.col("action") == BLOCK, F.lit(False)).alias("blocked"), "domain")
