"""Reading corpus tables, fixed samples and folds, and intermediate tables."""

from __future__ import annotations

from types import SimpleNamespace

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import run_dir

SAMPLE_STEPS = 1_000_000


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write df under the shared checkpoint folder and read it back.

    Later steps then neither recompute it nor depend on executors that held
    it, and the planner knows its size when it chooses a join.
    """
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def held_out(doc_id: str) -> Column:
    """Whether a document belongs to the fifth that no model is fitted on."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(False))


def sampled(df: DataFrame, rows: int) -> DataFrame:
    """All rows, or about `rows` of them chosen by the hash of doc_id."""
    total = df.count()
    if total <= rows:
        return df
    return df.filter(F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(SAMPLE_STEPS)) < SAMPLE_STEPS * rows // total)


def shared(spark: SparkSession, record: object) -> Broadcast:
    """A broadcast of a record's fields, which workers can read without this package."""
    return spark.sparkContext.broadcast(SimpleNamespace(**vars(record)))
