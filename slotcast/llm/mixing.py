"""Mixing sources to target weights.

Tokens are summed per source, every source gets a target size by weight, and
each document is repeated floor(rate) times plus one more with a probability
equal to the fraction of its source's rate (target / size).

A source's documents are drawn together: in order of size, every one adds the
fraction to a running sum that starts at a hash of the seed, and is taken where
the sum passes a whole number.  Each has the same chance as on its own, but a
source misses its target by no more than its longest document.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm.ranks import numbered
from slotcast.llm.tables import read_table, staged

WEIGHTS = (3.0, 1.0, 2.0)
TOTAL_SHARE = 1.5
MOST_REPEATS = 2.0
SEED = 20_240_229


def text_size(text: Column) -> Column:
    """Number of words: runs of characters that are not white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, total_share: float = TOTAL_SHARE, most_repeats: float = MOST_REPEATS) -> DataFrame:
    """Target size of each source: source, source_size, target.

    sizes holds `source` and `size` per document.  Sources in code point order
    (null last) take the weights in turn.  A target stops at most_repeats times
    its source's size; what it leaves is shared out again by weight.  The
    result of that sharing is least(cap, level * weight) for one common level,
    found here from running sums over the sources ordered by cap / weight.
    """
    listed = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    capped = listed.select("source", "source_size", weight.alias("weight"), (F.col("source_size") * most_repeats).alias("cap"))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    wanted = F.sum("source_size").over(everything) * total_share - F.coalesce(F.sum("cap").over(before), F.lit(0.0))
    sharing = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = capped.withColumn("level", wanted / sharing)
    level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.col("level"))).over(everything)
    return levels.select("source", "source_size", F.least("cap", F.coalesce(level, F.lit(float("inf"))) * F.col("weight")).alias("target"))


def _uniform(*values: Column) -> Column:
    """A number from 0 to 1 that depends on the values alone."""
    return F.shiftrightunsigned(F.xxhash64(*values), 11) / F.lit(float(1 << 53))


def _copies(seed: int) -> Column:
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    share, start = rate - F.floor(rate), _uniform(F.lit(seed), F.col("source"))
    return F.floor(rate) + F.floor(start + (F.col("number") + 1) * share) - F.floor(start + F.col("number") * share)


def _mixed(docs: DataFrame, kept: Column, seed: int) -> DataFrame:
    sized = docs.select("doc_id", "source", text_size(F.col("text")).alias("size"), kept.alias("kept"))
    sized = numbered(sized.withColumn("turn", _uniform(F.lit(seed), F.col("doc_id"))), "source", ["size", "turn"])
    targets = staged(source_targets(sized), "source-targets").withColumnRenamed("source", "of_source")
    joined = sized.join(targets, F.col("source").eqNullSafe(F.col("of_source")))
    return joined.withColumn("copies", _copies(seed))


def mix_sizes(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """What the mix takes of each document: doc_id, size, source_size, target, taken, copies.

    Rows that repeat a doc_id are drawn one by one.  A source without words has
    target 0 and gives nothing.  Other columns are ignored.
    """
    mixed = _mixed(docs, F.lit(0), seed)
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame, seed: int = SEED) -> DataFrame:
    """The mixed corpus: each document's row as often as the mix takes it."""
    mixed = _mixed(docs, F.struct(*(docs[c] for c in docs.columns)), seed).filter("copies > 0")
    return mixed.select("kept", F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies"))).alias("copy")).select("kept.*")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a corpus mixed to the target weights holds."""
    return mix_sizes(read_table(spark, tables_dir, "documents"))
