"""Near-repeated lines across documents, by an exact set-similarity join.

A line is the set of its words.  Two sets with a Jaccard similarity of at
least t share words within their first few words, whatever order all words
are put in.  Words are ordered from rare to frequent, so the shared words are
rare ones and few lines meet on them.  Lengths and the places of a shared word
rule out many meetings.  Each set also has marks: every word flips one of their
bits, so the marks of two sets differ in no more bits than the sets do in words.
That rules out nearly all other meetings where they happen, before any pair is
kept; what is left is verified on the whole sets.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm.tables import read_table, staged
from slotcast.session import broadcast_bounded

SIMILARITY = 0.8
# Word counts are kept per hash cell; rarity is the logarithm of the cell's count.
CELL_BITS = 19
HASH_BITS = 56
# Sets of more words than this have a second half of marks; for others one half tells enough.
LONG = 64
# Documents whose lines are verified are sent to all executors up to this number, so that no other text travels.
LISTED_DOCS = 1 << 19
# The same for the words and links of those lines, so that neither they nor all others travel to meet.
LISTED_LINES = 1 << 18


def _words(line: Column) -> Column:
    """Runs without white space; a single space to split on takes half the time of a pattern."""
    for space in "\t\n\v\f\r":
        line = F.replace(line, F.lit(space), F.lit(" "))
    return F.array_remove(F.split(line, " "), "")


def _lines(docs: DataFrame) -> DataFrame:
    """doc_id, line number and words of every line that has words."""
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"))
    return lines.select("doc_id", "line", _words(F.col("content")).alias("words")).filter(F.size("words") > 0)


def _cell(word: Column) -> Column:
    return F.pmod(F.xxhash64(word), F.lit(1 << CELL_BITS)).cast("int")


def _rarity(docs: DataFrame) -> Column:
    """One byte per cell: the logarithm of its word count over all documents."""
    words = docs.select(F.explode(_words(F.col("text"))).alias("word"))
    found = words.groupBy(_cell(F.col("word")).alias("cell")).count().toArrow()
    counts = np.zeros(1 << CELL_BITS)
    counts[found.column("cell").to_numpy()] = found.column("count").to_numpy()
    return F.lit(bytearray(np.minimum(127, 4 * np.log2(counts + 1)).astype(np.uint8).tobytes()))


def _tokens(words: Column, rarity: Column) -> Column:
    """The distinct words as numbers that sort from rare to frequent."""

    def token(value: Column) -> Column:
        level = F.ascii(F.substring(rarity, F.pmod(value, F.lit(1 << CELL_BITS)).cast("int") + 1, F.lit(1)).cast("string"))
        return F.shiftleft(level.cast("bigint"), HASH_BITS).bitwiseOR(F.shiftrightunsigned(value, 64 - HASH_BITS))

    return F.sort_array(F.transform(F.array_distinct(F.transform(words, lambda word: F.xxhash64(word))), token))


def _mark(tokens: Column, half: int) -> Column:
    """64 bits, of which each token of this half of all tokens flips one."""

    def bit(token: Column) -> Column:
        own = F.shiftright(token, 6).bitwiseAND(F.lit(1)).bitwiseXOR(F.lit(half))
        return F.call_function("shiftleft", own.cast("bigint"), token.bitwiseAND(F.lit(63)).cast("int"))

    return F.aggregate(tokens, F.lit(0).cast("bigint"), lambda bits, token: bits.bitwiseXOR(bit(token)))


def _needed(share: Column | float, size: Column) -> Column:
    return F.ceil(share * size - 1e-9).cast("int")


def repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Lines that a much similar earlier line makes superfluous: doc_id, line, n_links.

    Lines are parted by line feeds, words by white space; lines are ordered
    by doc_id and line number.  A line goes when an earlier one has the same
    words or a Jaccard similarity of at least `similarity`, whether or not
    that one stays.  n_links counts the different sets of words it is similar
    to.  Lines without words stay.  Rows without doc_id or text have no lines
    to compare.  Other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").filter("doc_id is not null and text is not null")
    rarity = _rarity(rows)
    tokens = _lines(rows).select("doc_id", "line", _tokens(F.col("words"), rarity).alias("tokens"))
    digest = F.struct(F.xxhash64("tokens").alias("one"), F.xxhash64(F.lit(1), "tokens").alias("two"))
    # Half a token's bits tell nearly all tokens apart, and a mistaken meeting does no harm.
    prefix = F.slice("tokens", 1, F.size("tokens") - _needed(similarity, F.size("tokens")) + 1)
    prefix = F.transform(prefix, lambda token: F.shiftright(F.shiftleft(token, 32), 32).cast("int"))
    odd = F.when(F.size("tokens") > LONG, _mark(F.col("tokens"), 1)).otherwise(0)
    marks = F.struct(_mark(F.col("tokens"), 0).alias("even"), odd.alias("odd"))
    lines = staged(tokens.select("doc_id", "line", F.size("tokens").alias("size"), digest.alias("digest"), marks.alias("marks"), prefix.alias("prefix")), "lines")

    place = F.struct("doc_id", "line")
    sets = lines.groupBy("digest").agg(F.min(place).alias("first"), *(F.first(name).alias(name) for name in ("size", "marks", "prefix")))
    probes = sets.select("first.doc_id", "first.line", "size", "marks.even", "marks.odd", F.posexplode("prefix").alias("at", "token"))
    left, right = probes.alias("a"), probes.alias("b")
    least = F.ceil((F.col("a.size") + F.col("b.size")) * (similarity / (1 + similarity)) - 1e-9)
    room = F.least(F.col("a.size") - F.col("a.at"), F.col("b.size") - F.col("b.at")) + F.least("a.at", "b.at")
    apart = F.bit_count(F.col("a.even").bitwiseXOR(F.col("b.even")))
    apart += F.when(F.least("a.size", "b.size") > LONG, F.bit_count(F.col("a.odd").bitwiseXOR(F.col("b.odd")))).otherwise(0)
    meets = (
        (F.col("a.token") == F.col("b.token"))
        & ((F.col("a.doc_id") < F.col("b.doc_id")) | ((F.col("a.doc_id") == F.col("b.doc_id")) & (F.col("a.line") < F.col("b.line"))))
        & (F.col("a.size") >= F.col("b.size") * similarity - 1e-9)
        & (F.col("b.size") >= F.col("a.size") * similarity - 1e-9)
        & (apart <= (F.col("a.size") + F.col("b.size")) * ((1 - similarity) / (1 + similarity)) + 1e-9)
        & (room >= least)
    )
    pairs = left.join(right, meets).select("a.doc_id", "a.line", F.col("b.doc_id").alias("other_id"), F.col("b.line").alias("other_line")).distinct()
    other = F.struct(F.col("other_id").alias("doc_id"), F.col("other_line").alias("line"))
    pairs = staged(pairs.select(place.alias("one"), other.alias("two")), "line-pairs")

    wanted = pairs.select(F.explode(F.array("one", "two")).alias("place")).distinct().groupBy("place.doc_id").agg(F.collect_set("place.line").alias("wanted"))
    texts = rows.join(broadcast_bounded(wanted, LISTED_DOCS), "doc_id").select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "content"), "wanted").filter(F.array_contains("wanted", F.col("line")))
    hashed = F.array_distinct(F.transform(_words(F.col("content")), lambda word: F.xxhash64(word)))
    words = broadcast_bounded(staged(texts.select(place.alias("place"), hashed.alias("words")), "line-words"), LISTED_LINES)
    both = pairs.join(words.select(F.col("place").alias("one"), F.col("words").alias("a")), "one").join(words.select(F.col("place").alias("two"), F.col("words").alias("b")), "two")
    shared = F.size(F.array_intersect("a", "b"))
    alike = both.filter(shared >= (F.size("a") + F.size("b") - shared) * similarity - 1e-9).select("one", "two")

    links = alike.union(alike.select("two", "one")).groupBy(F.col("one").alias("first")).agg(F.min("two").alias("other"), F.count("*").alias("n_links"))
    links = broadcast_bounded(staged(links, "line-links"), LISTED_LINES)
    firsts = lines.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
    earliest = firsts.join(links, "first", "left").select("digest", F.least("first", "other").alias("earliest"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "last")
    worth = earliest.filter("last > earliest").select("digest", "earliest", "n_links")
    return lines.select("doc_id", "line", "digest").join(worth, "digest").filter(place > F.col("earliest")).select("doc_id", "line", "n_links")


def mark_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: doc_id, n_lines, the numbers of its repeated lines, and their links."""
    gone = repeated_lines(docs, similarity).groupBy("doc_id").agg(F.array_sort(F.collect_set("line")).alias("lines"), F.sum("n_links").alias("n_links"))
    counted = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(F.regexp_count("text", F.lit("\n")) + 1, F.lit(0)).alias("n_lines"))
    none = F.expr("cast(array() as array<int>)")
    return counted.join(gone, "doc_id", "left").select("doc_id", "n_lines", F.coalesce("lines", none).alias("repeated_lines"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def drop_repeated_lines(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The documents with their repeated lines taken out of the text."""
    gone = mark_repeated_lines(docs, similarity).filter(F.size("repeated_lines") > 0).select(F.col("doc_id").alias("marked_id"), "repeated_lines").dropDuplicates(["marked_id"])
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row")).join(gone, F.col("row.doc_id") == F.col("marked_id"), "left")
    kept = F.filter(F.split("row.text", "\n"), lambda _, at: ~F.array_contains("repeated_lines", at))
    text = F.when(F.col("repeated_lines").isNull(), F.col("row.text")).otherwise(F.array_join(kept, "\n"))
    return rows.select(F.col("row").withField("text", text).alias("row")).select("row.*")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which lines of each document repeat an earlier line, nearly or exactly."""
    return mark_repeated_lines(read_table(spark, tables_dir, "documents"))
