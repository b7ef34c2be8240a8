"""Removal of long passages that an earlier document already has.

A window is `window` consecutive words.  A word goes when a window that covers
it also starts in a document with a smaller doc_id.

Consecutive windows that share their minimiser (the smallest hash among their
short word runs) form a super-k-mer.  Equal windows have equal minimisers, so
only super-k-mers whose minimiser occurs in several documents can matter.
Each of those travels as one packed string to the bucket of its minimiser,
where sorting ranks all its windows exactly.  A minimiser with very many
super-k-mers is not brought together: its windows are keyed by their own
digest and compared with the smallest doc_id of that digest.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import read_table
from slotcast.session import ship_by_value

ship_by_value(__name__)

WINDOW = 50
MINIMISER_WORDS = 8
BUCKET_ROWS = 20_000
CHUNK_BYTES = 8 << 20

RUN = "doc_id bigint, text_key bigint, minimiser bigint, start int, windows int"
PACKED = "doc_id bigint, text_key bigint, minimiser bigint, start int, packed binary"
SPAN = "doc_id bigint, text_key bigint, start int, stop int"


def _batch(schema: dict, columns: list) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema.values(), strict=True)], names=list(schema))


def _runs(window: int, span: int):
    """Rows of RUN: the super-k-mers of each text."""
    kinds = {"doc_id": pa.int64(), "text_key": pa.int64(), "minimiser": pa.int64(), "start": pa.int32(), "windows": pa.int32()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            words = W.split(part.column("text"), W.NON_SPACE)
            lowest = W.sliding_min(W.shingles(W.hashes(words), span), window - span + 1)
            if not len(lowest):
                continue
            text = words.text
            valid = text[: len(lowest)] == text[window - 1 :]
            new = valid.copy()
            new[1:] &= ~valid[:-1] | (lowest[1:] != lowest[:-1]) | (text[1 : len(lowest)] != text[: len(lowest) - 1])
            at = np.flatnonzero(new)
            counts = np.add.reduceat(valid, at, dtype=np.int32) if len(at) else at
            rows = text[at]
            yield _batch(kinds, [part.column("doc_id").take(pa.array(rows)), part.column("text_key").take(pa.array(rows)), lowest[at].view(np.int64), at - words.first[rows], counts])

    return run


def _pack(window: int, single: bool):
    """Strings of the listed super-k-mers, or a digest for each of their windows."""
    kinds = {"doc_id": pa.int64(), "text_key": pa.int64(), "minimiser": pa.int64(), "start": pa.int32(), "packed": pa.binary()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            rows: list[tuple] = []
            for doc_id, key, text, runs in zip(*(part.column(c).to_pylist() for c in ("doc_id", "text_key", "text", "runs")), strict=True):
                words = text.encode().split() if runs else []
                for item in runs or ():
                    start, count = item["start"], item["windows"]
                    if single:
                        rows += [(doc_id, key, item["minimiser"], at, hashlib.md5(b" ".join(words[at : at + window])).digest()) for at in range(start, start + count)]
                    else:
                        rows.append((doc_id, key, item["minimiser"], start, b" ".join(words[start : start + count + window - 1])))
            if rows:
                yield _batch(kinds, list(zip(*rows, strict=True)))

    return run


def _ranks(ids: np.ndarray, window: int) -> np.ndarray:
    """A number for each window of ids, equal exactly where the windows are equal."""

    def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return np.unique((left.astype(np.uint64) << np.uint64(32)) | right.astype(np.uint64), return_inverse=True)[1]

    reach = 1
    while 2 * reach <= window:
        ids, reach = joined(ids[:-reach], ids[reach:]), 2 * reach
    rest = window - reach
    return joined(ids[: len(ids) - rest], ids[rest:]) if rest else ids


def _spans(table: pa.Table, window: int) -> pa.RecordBatch:
    """Word ranges of whole buckets that a smaller doc_id has too."""
    kinds = {"doc_id": pa.int64(), "text_key": pa.int64(), "start": pa.int32(), "stop": pa.int32()}
    table = table.combine_chunks()
    words = W.split(table.column("packed").combine_chunks(), W.NON_SPACE)
    ranks = _ranks(words.column().dictionary_encode().indices.to_numpy(), window)
    text = words.text
    at = np.flatnonzero(text[: len(ranks)] == text[window - 1 :])
    docs = table.column("doc_id").to_numpy()[text[at]]
    latest_first = np.argsort(-docs, kind="stable")
    smallest = np.zeros(ranks.max() + 1, np.int64)
    smallest[ranks[at[latest_first]]] = docs[latest_first]
    at = at[docs > smallest[ranks[at]]]
    new = np.ones(len(at), bool)
    new[1:] = (np.diff(at) > 1) | (np.diff(text[at]) > 0)
    first = at[new]
    last = at[np.concatenate((np.flatnonzero(new)[1:], [len(at)])) - 1] if len(at) else at
    rows = text[first]
    base = table.column("start").to_numpy()[rows] - words.first[rows]
    return _batch(kinds, [table.column("doc_id").to_numpy()[rows], table.column("text_key").to_numpy()[rows], first + base, last + base + window])


def _count(window: int):
    """Deal with sorted buckets in chunks that never part a bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        size = 0
        for part in W.slices(batches, "packed", CHUNK_BYTES):
            keys = part.column("minimiser").to_numpy()
            cut = int(np.searchsorted(keys, keys[-1]))
            if held and size >= CHUNK_BYTES and (cut or keys[0] != held[-1].column("minimiser")[-1].as_py()):
                yield _spans(pa.Table.from_batches([*held, part.slice(0, cut)]), window)
                held, part, size = [], part.slice(cut), 0
            held.append(part)
            size += part.column("packed").nbytes
        if held:
            yield _spans(pa.Table.from_batches(held), window)

    return run


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in W.slices(batches, "text"):
        kept, counts, removed = [], [], []
        for text, spans in zip(part.column("text").to_pylist(), part.column("spans").to_pylist(), strict=True):
            words = (text or "").encode().split()
            keep = np.ones(len(words), bool)
            for span in spans or ():
                keep[span["start"] : span["stop"]] = False
            kept.append(b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode())
            counts.append(len(words))
            removed.append(len(words) - int(keep.sum()))
        yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(kept, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())], names=["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, minimiser_words: int = MINIMISER_WORDS, bucket_rows: int = BUCKET_ROWS) -> DataFrame:
    """Each document without the passages that a smaller doc_id has: doc_id, text, n_words, n_removed.

    Words are runs of non-white-space characters and are joined by one space.
    Windows are judged on the input, so a passage also counts where it is
    itself removed.  A null text has no words; a row without doc_id keeps all
    its words and takes none from others.  Rows that repeat a doc_id are
    separate texts of one document, which never removes its own windows.
    Other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text", F.xxhash64("text").alias("text_key"))
    key = ["doc_id", "text_key"]
    runs = texts.filter("doc_id is not null").mapInArrow(_runs(window, minimiser_words), RUN)
    shared = runs.groupBy("minimiser").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count("*").alias("n_runs")).filter("low < high")
    wanted = (
        runs.join(shared.select("minimiser", "n_runs"), "minimiser")
        .groupBy(*key)
        .agg(
            F.collect_list(F.when(F.col("n_runs") <= bucket_rows, F.struct("minimiser", "start", "windows"))).alias("runs"),
            F.collect_list(F.when(F.col("n_runs") > bucket_rows, F.struct("minimiser", "start", "windows"))).alias("hot_runs"),
        )
    )
    found = texts.join(wanted, key, "left")
    buckets = found.select(*key, "text", "runs").mapInArrow(_pack(window, single=False), PACKED)
    spans = buckets.repartition("minimiser").sortWithinPartitions("minimiser").mapInArrow(_count(window), SPAN)

    singles = found.select(*key, "text", F.col("hot_runs").alias("runs")).mapInArrow(_pack(window, single=True), PACKED)
    earliest = singles.groupBy("packed").agg(F.min("doc_id").alias("low"))
    hot = singles.join(earliest, "packed").filter("doc_id > low").select(*key, "start", (F.col("start") + window).alias("stop"))

    marks = spans.unionByName(hot).groupBy(*key).agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(marks, key, "left").select("doc_id", "text", "spans").mapInArrow(_remove, "doc_id bigint, text string, n_words bigint, n_removed bigint")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document repeat an earlier document, and a digest of the rest."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
