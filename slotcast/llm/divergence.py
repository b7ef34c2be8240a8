"""How far each source's vocabulary is from those of the other sources and from its language.

Terms are counted where the texts are read, by Arrow's own kernels: lower-case,
split by a pattern, encode as a dictionary, group by hash.  The partial counts
are merged by a shuffle.  The merged terms of a language are dealt into shards
of bounded size, and each shard adds up its share of every pair's divergence
over a table of terms by sources.

All arithmetic is in whole numbers, so results don't depend on how the work is
split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import read_table, staged
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Documents of a language that a term must occur in.
LEAST_DOCS = 10
# Terms listed per source.
TOP_TERMS = 10
# Probabilities are whole numbers of this unit; counts are smoothed by SMOOTHING.
UNIT = 1_000_000_000
SMOOTHING = 2
# Cells (terms by sources) of one shard, and partial counts that a task holds before it merges them.
SHARD_CELLS = 1 << 18
HELD_COUNTS = 1 << 19
# Everything but ASCII letters and characters beyond ASCII.
NOT_LETTERS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

COUNTS = ["lang", "source", "term", "n", "docs"]


def _partial(part: pa.RecordBatch) -> pa.Table:
    """Occurrences and documents of each term per language and source of a batch."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(part.column("text"), "")), NOT_LETTERS)
    terms, rows = lists.flatten(), pc.list_parent_indices(lists)
    filled = pc.not_equal(terms, "")
    coded, rows = terms.filter(filled).dictionary_encode(), rows.filter(filled)
    if not len(coded):
        return pa.table({name: pa.array([], pa.int64() if name in ("n", "docs") else pa.string()) for name in COUNTS})
    per_text = pa.table({"row": rows, "code": coded.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
    groups = pa.table({"lang": part.column("lang").take(per_text["row"]), "source": part.column("source").take(per_text["row"]), "code": per_text["code"], "n": per_text["count_all"]})
    merged = groups.group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ([], "count_all")])
    return pa.table({"lang": merged["lang"], "source": merged["source"], "term": coded.dictionary.take(merged["code"]), "n": merged["n_sum"], "docs": merged["count_all"]})


def _merged(tables: list[pa.Table]) -> pa.Table:
    both = pa.concat_tables(tables).group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("docs", "sum")])
    return both.rename_columns(COUNTS)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: list[pa.Table] = []
    for part in W.slices(batches, "text"):
        held.append(_partial(part))
        if sum(table.num_rows for table in held) > HELD_COUNTS:
            held = [_merged(held)]
            if held[0].num_rows > HELD_COUNTS // 2:
                yield from held.pop().to_batches()
    if held:
        yield from _merged(held).to_batches()


def term_counts(docs: DataFrame) -> DataFrame:
    """lang, source, term, n (occurrences) and docs (documents with the term); nulls count as ''."""
    rows = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source")), "text")
    partial = rows.mapInArrow(_count, "lang string, source string, term string, n bigint, docs bigint")
    return partial.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(count: Column, total: Column, terms: Column) -> Column:
    """Smoothed share of a term in units of a billionth, and at least one; exact for any count."""
    above = (count + SMOOTHING).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", above, (total + SMOOTHING * terms).cast("decimal(20,0)")) + 1


def _distance(p, q):
    return (p - q) * (p - q) // (p + q)


def _shard_pairs(shard: pa.Table) -> pa.Table:
    """Each pair's divergence over the terms of one shard.

    Rows without a term name the sources and the share of a term they lack.
    """
    terms = shard.column("term")
    heads = shard.filter(pc.is_null(terms)).sort_by("number")
    rest = shard.filter(pc.is_valid(terms))
    numbers, lacking = heads.column("number").to_numpy(), heads.column("share").to_numpy()
    code = rest.column("term").combine_chunks().dictionary_encode().indices.to_numpy()
    table = np.repeat(lacking[:, None], code.max(initial=-1) + 1, axis=1)
    table[np.searchsorted(numbers, rest.column("number").to_numpy()), code] = rest.column("share").to_numpy()
    low, high, values = [], [], []
    for at in range(len(numbers) - 1):
        low.append(np.full(len(numbers) - at - 1, numbers[at]))
        high.append(numbers[at + 1 :])
        values.append(_distance(table[at + 1 :], table[at]).sum(axis=1))
    columns = [np.concatenate([np.zeros(0, np.int64), *parts]) for parts in (low, high, values)]
    return pa.table(columns, names=["low", "high", "value"])


def audit_sources(docs: DataFrame, least_docs: int = LEAST_DOCS, top_terms: int = TOP_TERMS, shard_cells: int = SHARD_CELLS) -> DataFrame:
    """lang, source, part, item, value and rank: what sets each source of a language apart.

    Part `pair` lists the language's other sources by the divergence of their
    vocabularies, part `term` the terms that the source uses more than its
    language does, `top_terms` at most.  Values are triangular divergences in
    billionths; equal ones are ranked by item.  Terms are runs of letters and
    characters beyond ASCII, ignoring the case of A-Z; those in fewer than
    least_docs documents of the language are left out.  Null text, lang and
    source count as empty.  Sources without terms are compared like others; a
    language without terms has pairs of value 0.  Other columns are ignored.

    The result has a row for every two sources of a language, so its size, as
    that of the work, grows with the square of their number.
    """
    counts = staged(term_counts(docs), "term-counts")
    kept = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).filter(F.col("docs") >= least_docs).drop("docs")
    kept = staged(kept, "kept-terms")
    used = counts.join(kept, ["lang", "term"]).select("lang", "source", "term", "n", "lang_n")

    languages = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = docs.select(*(F.coalesce(docs[c].cast("string"), F.lit("")).alias(c) for c in ("lang", "source"))).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")).cast("bigint").alias("number")
    groups = groups.join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
    groups = staged(groups.select("lang", "source", number, *(F.coalesce(c, F.lit(0)).alias(c) for c in ("total", "terms", "lang_total"))), "sources")

    shared = staged(used.join(groups, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms"))), "term-shares")
    own, general = F.col("share"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    telling = shared.withColumn("general", general).filter(own > F.col("general"))
    telling = telling.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr("(share - general) * (share - general) div (share + general)").alias("value"))

    shards = groups.groupBy("lang").agg(F.ceil(F.max("terms") * F.count("*") / shard_cells).alias("shards"))
    heads = groups.filter("terms > 0").join(shards, "lang").select("lang", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("shards") - 1)).alias("shard"), "number", F.lit(None).cast("string").alias("term"), _share(F.lit(0), F.col("total"), F.col("terms")).alias("share"))
    cells = shared.join(shards, "lang").select("lang", F.pmod(F.xxhash64("term"), F.col("shards")).alias("shard"), "number", "term", "share")
    names = groups.select("lang", "number", "source")
    pairs = _sharded_pairs(heads.unionByName(cells))
    low, high = (names.select("lang", F.col("number").alias(side), F.col("source").alias(f"{side}_source")) for side in ("low", "high"))
    every = low.join(high, "lang").filter("low < high").join(pairs, ["lang", "low", "high"], "left").withColumn("value", F.coalesce("value", F.lit(0)))
    ways = F.explode(F.array(*(F.struct(F.col(f"{a}_source").alias("source"), F.col(f"{b}_source").alias("item")) for a, b in (("low", "high"), ("high", "low")))))
    pairs = every.select("lang", ways.alias("way"), "value").select("lang", "way.source", F.lit("pair").alias("part"), "way.item", "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return pairs.withColumn("rank", rank).unionByName(telling.withColumn("rank", rank).filter(F.col("rank") <= top_terms))


def _sharded_pairs(cells: DataFrame) -> DataFrame:
    """lang, low, high and value of every two numbered sources, summed over all shards."""

    def run(key: tuple, shard: pa.Table) -> pa.Table:
        found = _shard_pairs(shard)
        return found.add_column(0, "lang", pa.array([key[0].as_py()] * found.num_rows, pa.string()))

    partial = cells.groupBy("lang", "shard").applyInArrow(run, "lang string, low bigint, high bigint, value bigint")
    return partial.groupBy("lang", "low", "high").agg(F.sum("value").alias("value"))


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which sources of each language differ most, and by which words."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
