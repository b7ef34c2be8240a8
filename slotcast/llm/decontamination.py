"""Benchmark passages inside documents.

Each benchmark item is cut into windows of `window` consecutive words (a
shorter item is one window).  A window can only occur where its rarest word
does, so that one word is its necessary prefix: documents are probed for these
words alone, the word's place in the window gives the only possible start,
windows that would leave the document are discarded, and the rest are verified
word by word.  Rarity is counted over all documents.

Items are taken in blocks of bounded size, one pass over the documents each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import read_table, shared, staged
from slotcast.session import ship_by_value

ship_by_value(__name__)

WINDOW = 10
BLOCK_BYTES = 16 << 20
FILTER_BITS = 20


@dataclass
class Index:
    """Distinct windows of a block of items, sorted by their rarest word.

    anchors: that word's hash; offsets: its place in the window; lengths and
    words: the window (rows padded with 0); items: ids of the items with it.
    """

    anchors: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray
    words: np.ndarray
    items: list[list[str]]


_NO_INDEX = Index(np.zeros(1, np.uint64), np.zeros(1, np.int64), np.full(1, np.iinfo(np.int32).max), np.zeros((1, 1), np.uint64), [[]])


def _hashes(texts: pa.Array) -> tuple[W.Words, np.ndarray]:
    words = W.split(texts, W.ALPHANUMERIC, lower=True)
    return words, W.hashes(words)


def _windows(items: pa.Table, window: int) -> dict[bytes, list[str]]:
    """Packed word hashes of each distinct window with the ids of its items."""
    words, values = _hashes(items.column("text").combine_chunks())
    found: dict[bytes, dict[str, None]] = {}
    for name, low, high in zip(items.column("item_id").to_pylist(), words.first[:-1], words.first[1:], strict=True):
        for start in range(low, max(high - window, low) + 1 if high > low else low):
            names = found.setdefault(values[start : min(start + window, high)].tobytes(), {})
            if name is not None:
                names[name] = None
    return {key: list(names) for key, names in found.items()}


def _matches(sorted_values: np.ndarray, wanted: np.ndarray, probe: np.ndarray) -> np.ndarray:
    """Places in `wanted` whose value is in sorted_values; probe is a small filter over low bits."""
    maybe = np.flatnonzero(probe[wanted & np.uint64(len(probe) - 1)])
    at = np.minimum(np.searchsorted(sorted_values, wanted[maybe]), len(sorted_values) - 1)
    return maybe[sorted_values[at] == wanted[maybe]]


def _probe(values: np.ndarray) -> np.ndarray:
    probe = np.zeros(1 << FILTER_BITS, bool)
    probe[values & np.uint64(len(probe) - 1)] = True
    return probe


def _word_counts(docs: DataFrame, vocabulary: np.ndarray) -> np.ndarray:
    """How often each word of the block occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        probe, total = _probe(vocabulary), np.zeros(len(vocabulary), np.int64)
        for part in W.slices(batches, "text"):
            values = _hashes(part.column("text"))[1]
            hits = values[_matches(vocabulary, values, probe)]
            total += np.bincount(np.searchsorted(vocabulary, hits), minlength=len(vocabulary))
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["word", "n"])

    totals = np.zeros(len(vocabulary), np.int64)
    for row in docs.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.word] = row.n
    return totals


def _index(docs: DataFrame, items: pa.Table, window: int) -> Index | None:
    found = _windows(items, window)
    if not found:
        return None
    lengths = np.array([len(key) // 8 for key in found])
    words = np.zeros((len(found), window), np.uint64)
    words[np.arange(window) < lengths[:, None]] = np.frombuffer(b"".join(found), np.uint64)
    vocabulary = np.unique(np.frombuffer(b"".join(found), np.uint64))
    counts = _word_counts(docs, vocabulary)[np.searchsorted(vocabulary, words).clip(max=len(vocabulary) - 1)]
    counts[np.arange(window) >= lengths[:, None]] = np.iinfo(np.int64).max
    offsets = counts.argmin(axis=1)
    anchors = words[np.arange(len(words)), offsets]
    order = np.argsort(anchors, kind="stable")
    names = list(found.values())
    return Index(anchors[order], offsets[order], lengths[order], words[order], [names[i] for i in order])


def _occurrences(index: Index, probe: np.ndarray, words: W.Words, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First word and window number of each occurrence."""
    at = _matches(index.anchors, values, probe)
    low, high = (np.searchsorted(index.anchors, values[at], side=side) for side in ("left", "right"))
    numbers = np.repeat(low - np.concatenate(([0], np.cumsum(high - low)[:-1])), high - low) + np.arange((high - low).sum())
    places = np.repeat(at, high - low)
    text = np.searchsorted(words.first, places, side="right") - 1
    starts = places - index.offsets[numbers]
    fits = (starts >= words.first[text]) & (starts + index.lengths[numbers] <= words.first[text + 1])
    starts, numbers = starts[fits], numbers[fits]
    for offset in range(index.words.shape[1]):
        inside = offset < index.lengths[numbers]
        same = ~inside | (values[np.minimum(starts + offset, len(values) - 1)] == index.words[numbers, offset])
        starts, numbers = starts[same], numbers[same]
    return starts, numbers


def _hits(block):
    """Adds what the items of one block hit to the spans and items found before."""
    span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = block.value
        probe = _probe(index.anchors)
        for part in W.slices(batches, "text"):
            words, values = _hashes(part.column("text"))
            starts, numbers = _occurrences(index, probe, words, values)
            before = part.column("spans")
            base = words.first[pc.list_parent_indices(before).to_numpy()]
            flat = before.flatten()
            cover = np.zeros(len(values) + 1, np.int64)
            np.add.at(cover, np.concatenate((starts, flat.field("start").to_numpy() + base)), 1)
            np.add.at(cover, np.concatenate((starts + index.lengths[numbers], flat.field("stop").to_numpy() + base)), -1)
            hit = np.concatenate(([False], np.cumsum(cover)[:-1] > 0, [False]))
            text_start = np.zeros(len(values) + 1, bool)
            text_start[words.first] = True
            low = np.flatnonzero(hit[1:-1] & (~hit[:-2] | text_start[:-1]))
            high = np.flatnonzero(hit[1:-1] & (~hit[2:] | text_start[1:])) + 1
            rows = np.searchsorted(words.first, low, side="right") - 1
            offsets = np.searchsorted(low, words.first).astype(np.int32)
            fields = [pa.array(low - words.first[rows]), pa.array(high - words.first[rows])]
            spans = pa.ListArray.from_arrays(pa.array(offsets), pa.StructArray.from_arrays(fields, fields=list(span)))

            items = [set(names) for names in part.column("items").to_pylist()]
            pairs = np.unique((np.searchsorted(words.first, starts, side="right") - 1) * len(index.items) + numbers)
            for row, number in zip(*(x.tolist() for x in np.divmod(pairs, len(index.items))), strict=True):
                items[row].update(index.items[number])
            columns = [part.column("row"), part.column("text"), pa.array(np.diff(words.first)), spans, pa.array([sorted(i) for i in items], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, names=["row", "text", "n_words", "spans", "items"])

    return run


def _blocks(items: DataFrame, block_bytes: int) -> Iterator[pa.Table]:
    items = items.select(F.col("item_id").cast("string").alias("item_id"), "text").filter("text is not null")
    count = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // block_bytes + 1
    for block in range(count):
        yield items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(count)) == block).toArrow()


def _found(docs: DataFrame, items: DataFrame, row: Column, window: int, block_bytes: int) -> DataFrame:
    spark = docs.sparkSession
    nothing = [F.lit(0).cast("bigint").alias("n_words"), F.expr("cast(array() as array<struct<start:bigint,stop:bigint>>)").alias("spans"), F.expr("cast(array() as array<string>)").alias("items")]
    found = docs.select(row.alias("row"), "text", *nothing)
    passes = 0
    blocks = _blocks(items, block_bytes)
    for block in blocks:
        index = _index(docs, block, window)
        if index is None and passes:
            continue
        found = staged(found, "benchmark-hits") if passes else found
        found = found.mapInArrow(_hits(shared(spark, index or _NO_INDEX)), found.schema)
        passes += 1
    return found


def find_benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Where benchmark items occur in each document: doc_id, n_words, n_hit, spans, items.

    Words are runs of digits, letters a-z and characters beyond ASCII, after
    lower-casing A-Z; null has none.  spans holds the hit word ranges, items
    the ids (as sorted text) of the items with an occurring window.  An item
    without words never occurs; one without an id is hit but not listed.  One
    row per input row, repeated or not; other columns are ignored.
    """
    found = _found(docs, items, F.struct(F.col("doc_id")), window, block_bytes)
    n_hit = F.aggregate("spans", F.lit(0).cast("bigint"), lambda total, span: total + span["stop"] - span["start"])
    return found.select("row.doc_id", "n_words", n_hit.alias("n_hit"), "spans", "items")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The documents in which no benchmark item occurs, with all their columns."""
    found = _found(docs, items, F.struct(*(docs[c] for c in docs.columns)), window, block_bytes)
    return found.filter(F.size("spans") == 0).select("row.*")


def benchmark_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    found = find_benchmark_passages(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    names = F.sha2(F.array_join("items", ","), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"), names.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))
