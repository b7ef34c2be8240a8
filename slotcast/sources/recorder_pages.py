"""The recorder catalogue as landed pages of a paging API.

A paging API returns the catalogue sorted by name in pages of 25, numbered
from 0, each carrying the total result count.  A landed page set is complete
when it holds exactly ceil(total / 25) distinct pages numbered 0..n-1 and
their records add up to the total; anything else fails the read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.sources.schemas import RECORDER_PAGES, struct

PAGE_SIZE = 25


class IncompletePagesError(ValueError):
    """A landed page set misses, repeats or contradicts pages."""


def read_recorder_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read landed JSON pages with the declared page schema."""
    return spark.read.schema(struct(RECORDER_PAGES)).json(path)


def check_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> None:
    """Raise IncompletePagesError unless the page set is complete."""
    stats = pages.agg(
        F.count(F.lit(1)).alias("n_pages"),
        F.count_distinct("page_number").alias("n_numbers"),
        F.min("page_number").alias("first"),
        F.max("page_number").alias("last"),
        F.min("total_result_count").alias("total_lo"),
        F.max("total_result_count").alias("total_hi"),
        F.sum(F.size("paged_results")).alias("n_records"),
    ).first()
    if stats["n_pages"] == 0:
        return
    total = stats["total_lo"]
    expected = math.ceil(total / page_size) if total is not None else -1
    problems = []
    if stats["total_lo"] != stats["total_hi"]:
        problems.append("pages disagree on the total")
    if stats["n_pages"] != stats["n_numbers"]:
        problems.append("a page is repeated")
    if stats["n_numbers"] != expected or stats["first"] != 0 or stats["last"] != expected - 1:
        problems.append(f"expected pages 0..{expected - 1}, got {stats['n_numbers']} "
                        f"from {stats['first']} to {stats['last']}")
    if stats["n_records"] != total:
        problems.append(f"{stats['n_records']} records for a total of {total}")
    if problems:
        raise IncompletePagesError("; ".join(problems))


def catalogue_from_pages(pages: DataFrame, page_size: int = PAGE_SIZE) -> DataFrame:
    """Validate the pages, then list one row per recorder with its page and position."""
    check_pages(pages, page_size)
    return pages.select("page_number", F.posexplode("paged_results").alias("position", "r")).select(
        "r.recorder_id", "r.name", F.col("page_number").cast("int"), F.col("position").cast("int"))
