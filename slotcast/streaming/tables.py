"""Append-only Parquet tables written by micro-batches.

Micro-batch b writes only its own rows, as partition `batch=b` of the table;
it never reads or rewrites what earlier batches wrote, so the cost of a
batch follows the batch, not the table.  A batch replayed after a failure
overwrites its own partition from the same inputs, so a restart from the
checkpoint neither loses nor doubles rows.  Tables of keyed rows keep every
version a batch wrote; readers take each key's row from its newest batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType


def batch_limit(files_per_batch: int | None) -> dict[str, int]:
    """Reader options: at most so many files in a micro-batch, or all that are there."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}


def append_batches(df: DataFrame, path: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Write one batch's rows as its own partition (rewritten on replay)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{path}/batch={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of all batches, without the batch column (empty before the first batch)."""
    return read_batches_numbered(spark, path, schema).drop("batch")


def read_batches_numbered(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of all batches, with the batch number as column `batch`."""
    numbered = StructType([*schema.fields, StructField("batch", LongType())])
    try:
        return spark.read.schema(numbered).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], numbered)


def newest_per_key(spark: SparkSession, path: str, schema: StructType, keys: list[str]) -> DataFrame:
    """Per key, the row that the newest batch wrote for it."""
    rows = read_batches_numbered(spark, path, schema)
    values = [c for c in schema.fieldNames() if c not in keys and c != "batch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch").alias("_row"))
    return newest.select(*keys, *[F.col("_row")[c].alias(c) for c in values])
