"""Exact duplicates up to white space, with frequent texts split off first.

A Misra-Gries sketch names the digests that may hold a large share of all
rows.  Their groups are counted exactly and their winners, one row per sketch
entry at most, are broadcast: every loser is settled where it is read.  All
other digests, and the few rows that can still be a frequent text's winner,
are grouped by an ordinary shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, staged

WHITE_SPACE = " \t\n\x0b\f\r"

# Counters of the sketch: a digest held by more than about 4 / TRACKED of all
# rows is certain to be found.  It also bounds the broadcast winners.
TRACKED = 4096
SKETCH_GROUPS = 64


def _frequent(digests: DataFrame) -> DataFrame:
    """At most TRACKED digest keys, among them every very frequent one."""
    sketches = digests.groupBy(F.pmod("doc_id", F.lit(SKETCH_GROUPS))).agg(F.expr(f"approx_top_k_accumulate(key, {TRACKED})").alias("sketch"))
    top = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {TRACKED})").alias("sketch"))
    entries = top.select(F.explode(F.expr(f"approx_top_k_estimate(sketch, {TRACKED})")).alias("entry"))
    return entries.filter("entry.count > 1").select(F.col("entry.item").alias("key"))


def _best_first() -> list[Column]:
    return [F.col("length").desc(), F.col("doc_id").asc_nulls_last()]


def _judged(docs: DataFrame, row: Column) -> DataFrame:
    """digest, length, doc_id and `row` of every document, with keep_id, group_size and kept."""
    text = F.coalesce(F.col("text"), F.lit(""))
    digest = F.sha2(F.translate(text, WHITE_SPACE, ""), 256)
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.length(text).alias("length"), digest.alias("digest"), row.alias("row"))

    digests = staged(rows.select("doc_id", "length", F.unhex("digest").alias("digest"), F.xxhash64("digest").alias("key")), "text-digests")
    frequent = digests.join(F.broadcast(_frequent(digests)), "key", "left_semi")
    best = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    winners = frequent.groupBy("digest").agg(F.min(best).alias("best"), F.count("*").alias("group_size"))
    winners = staged(winners.select(F.lower(F.hex("digest")).alias("digest"), F.col("best.doc_id").alias("keep_id"), "group_size"), "frequent-texts")

    marked = rows.join(F.broadcast(winners), "digest", "left")
    lost = F.col("group_size").isNotNull() & ~F.col("doc_id").eqNullSafe(F.col("keep_id"))
    group = Window.partitionBy("digest")
    rest = marked.filter(~lost).select(
        "digest",
        "doc_id",
        "row",
        F.coalesce("keep_id", F.first("doc_id").over(group.orderBy(*_best_first()))).alias("keep_id"),
        F.coalesce("group_size", F.count("*").over(group)).alias("group_size"),
        (F.row_number().over(group.orderBy(*_best_first())) == 1).alias("kept"),
    )
    return rest.unionByName(marked.filter(lost).select("digest", "doc_id", "row", "keep_id", "group_size", F.lit(False).alias("kept")))


def mark_exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when they agree after deleting white space (space, tab,
    line and page breaks); null counts as empty.  Of equal texts the longest
    original stays, then the smallest doc_id (null last).  Of rows that repeat
    the winning doc_id exactly one is kept.  Other columns are ignored.
    """
    judged = _judged(docs, F.lit(0))
    return judged.select("doc_id", "keep_id", "group_size", "kept", F.col("digest").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    return _judged(docs, F.struct(*(docs[c] for c in docs.columns))).filter("kept").select("row.*")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents have the same text, and which of them stays."""
    return mark_exact_duplicates(read_table(spark, tables_dir, "documents"))
