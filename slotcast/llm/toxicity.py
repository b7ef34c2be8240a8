"""Toxic passages and a calibrated score per document.

Every word gets the log-odds of toxic against clean text, from how many
labelled documents of each kind have it.  Dirichlet priors temper the counts:
a word's prior is the mean rate of all words with its first letters, whose
prior is the rate of all documents, so new endings of a toxic stem are
recognised.  Words without evidence cost a little, and one linear scan finds
every maximal-scoring segment.  The segments' summed score is compared with
what clean and toxic texts of that length reach, each described by an
extreme-value distribution.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import held_out, read_table, sampled, shared
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Labelled documents that a model is fitted on, about; more are sampled by hash.
FIT_ROWS = 40_000
# A passage counts when fewer than this share of clean texts of its text's length score as much.
SIGNIFICANCE = 0.1
STEM_BYTES = 4
PRIOR_DOCS = 5.0
# Copies are told by the smallest hashes among their runs of this many words.
ANCHOR_WORDS = 5
# A word scores its log-odds less this margin, and minus the margin if that isn't positive.
MARGIN = 1.5
EULER = 0.5772156649015329


@dataclass
class Model:
    """keys, scores: word and stem hashes in order with their scores; rate: toxic
    share of documents; slope: what a unit of log-length adds; clean, toxic:
    location and scale of the document scores of either kind."""

    keys: np.ndarray
    scores: np.ndarray
    rate: float
    slope: float = 1.0
    clean: tuple[float, float] = (0.0, 1.0)
    toxic: tuple[float, float] = (0.0, 1.0)


def _keys(texts: pa.Array) -> tuple[W.Words, np.ndarray, np.ndarray]:
    """The words of some texts, their hashes and the hashes of their stems."""
    words = W.split(texts, W.ALPHANUMERIC, lower=True)
    stems = W.Words(words.data, words.starts, np.minimum(words.ends, words.starts + STEM_BYTES), words.first)
    return words, W.hashes(words), W.mix(W.hashes(stems) + np.uint64(1))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents with each word, and how many of them are toxic."""
    for part in W.slices(batches, "text"):
        words, values, stems = _keys(part.column("text"))
        _, at = np.unique(values + W.mix(words.text.astype(np.uint64)), return_index=True)
        toxic = part.column("toxic").to_numpy()[words.text[at]].astype(np.int64)
        found, first, inverse = np.unique(values[at], return_index=True, return_inverse=True)
        columns = [found.view(np.int64), stems[at][first].view(np.int64), np.bincount(inverse), np.bincount(inverse, toxic).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "stem", "docs", "toxic"])


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two values that near copies of a text mostly have in common."""
    for part in W.slices(batches, "text"):
        words = W.split(part.column("text"), W.ALPHANUMERIC, lower=True)
        long = np.flatnonzero(np.diff(words.first) >= ANCHOR_WORDS)
        if not len(long):
            continue
        runs = W.shingles(W.hashes(words), ANCHOR_WORDS)
        runs[words.text[: len(runs)] != words.text[ANCHOR_WORDS - 1 :]] = np.iinfo(np.uint64).max
        sides = [np.minimum.reduceat(np.where(runs == np.iinfo(np.uint64).max, runs, W.mix(runs ^ np.uint64(seed))), words.first[long]) for seed in (1, 2)]
        yield pa.RecordBatch.from_arrays([part.column("doc_id").take(pa.array(long)), *(pa.array(side.view(np.int64)) for side in sides)], names=["doc_id", "one", "two"])


def _without_copies(rows: DataFrame) -> DataFrame:
    """The rows but for later near copies, whose words would count as often as they are copied."""
    anchors = rows.select("doc_id", "text").mapInArrow(_anchors, "doc_id bigint, one bigint, two bigint")
    later = [F.min("doc_id").over(Window.partitionBy(side)) < F.col("doc_id") for side in ("one", "two")]
    copies = anchors.select("doc_id", later[0].alias("a"), later[1].alias("b")).filter("a or b").select("doc_id")
    return rows.join(copies, "doc_id", "left_anti")


def segments(scores: list[float]) -> list[tuple[int, int, float]]:
    """All maximal-scoring segments as (start, stop, score), in linear time.

    Each candidate remembers the sums before it and up to its end, and the
    nearest earlier candidate that began at a lower sum.
    """
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for at, score in enumerate(scores):
        before, total = total, total + score
        if score <= 0:
            continue
        start, back = at, len(found) - 1
        while True:
            while back >= 0 and found[back][2] >= before:
                back = found[back][4]
            if back < 0 or found[back][3] >= total:
                found.append((start, at + 1, before, total, back))
                break
            start, _, before, _, earlier = found[back]
            del found[back:]
            back = earlier
    return [(start, stop, high - low) for start, stop, low, high, _ in found]


def _passages(model: Model, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, int, float]]], np.ndarray]:
    """Number of words, toxic passages (first word, end, score) and summed score of each text.

    Passages count every use of a word, the sum only the first one in a text.
    """
    words, values, stems = _keys(texts)
    scores = np.zeros(len(values))
    for keys in (stems, values):
        at = np.minimum(np.searchsorted(model.keys, keys), len(model.keys) - 1)
        scores = np.where(model.keys[at] == keys, model.scores[at], scores)
    places = np.flatnonzero(scores > 0)
    _, first_uses = np.unique(values[places] + W.mix(words.text[places].astype(np.uint64)), return_index=True)
    repeats = scores[places]
    repeats[first_uses] = 0
    repeats = np.concatenate(([0.0], np.cumsum(repeats)))
    found, totals = [], []
    for low, high in zip(*(np.searchsorted(places, words.first[i : len(words.first) - 1 + i]) for i in (0, 1)), strict=True):
        if low == high:
            found.append([])
            totals.append(0.0)
            continue
        own = places[low:high]
        gaps = np.diff(own) - 1
        steps = np.zeros(2 * len(own) - 1)
        steps[::2], steps[1::2] = scores[own], -MARGIN * gaps
        base = words.first[np.searchsorted(words.first, own[0], side="right") - 1]
        ranges = [(start // 2, (stop - 1) // 2, score) for start, stop, score in segments(steps.tolist())]
        found.append([(int(own[first] - base), int(own[last] - base) + 1, score) for first, last, score in ranges])
        totals.append(sum(max(score - float(repeats[low + last + 1] - repeats[low + first]), 0.0) for first, last, score in ranges))
    return np.diff(words.first), found, np.array(totals)


def _survival(x: np.ndarray, location: float, scale: float) -> np.ndarray:
    """Chance that an extreme value lies above x."""
    return -np.expm1(-np.exp(np.clip((location - x) / scale, -700, 50)))


def _significant(model: Model, n_words: np.ndarray) -> np.ndarray:
    """Score that a clean text of this length seldom reaches."""
    location, scale = model.clean
    return location - scale * np.log(-np.log1p(-SIGNIFICANCE)) + model.slope * np.log1p(n_words)


def _chance(model: Model, n_words: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """Chance that a text with this summed score is toxic; never falls as the score grows."""
    x = totals - model.slope * np.log1p(n_words)
    toxic = model.rate * (1 - _survival(x, *model.toxic))
    clean = (1 - model.rate) * _survival(x, *model.clean)
    return np.where(totals > 0, toxic / np.maximum(toxic + clean, 1e-300), 0.5 * model.rate / np.log(np.e + n_words))


def _extremes(x: np.ndarray) -> tuple[float, float]:
    """Location and scale of the extreme-value distribution with the values' mean and spread."""
    scale = max(float(x.std()) * math.sqrt(6) / math.pi, 0.25)
    return float(x.mean()) - EULER * scale, scale


def _totals(model: Model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in W.slices(batches, "text"):
            n_words, _, totals = _passages(model, part.column("text"))
            yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.int64()), pa.array(n_words), pa.array(totals, pa.float64())], names=["toxic", "n_words", "total"])

    return run


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model from about fit_rows rows with doc_id, text and toxic (0 or 1).

    Three quarters of them give the word scores, the rest the calibration.
    Without rows of both kinds the model finds no passages, and its scores
    are below one half.
    """
    rows = sampled(labelled.filter("toxic is not null"), fit_rows).select("doc_id", "text", F.col("toxic").cast("int").alias("toxic"))
    calibrating = F.pmod(F.xxhash64("doc_id", F.lit("calibrate")), F.lit(4)) == 0
    total, toxic = rows.filter(~calibrating).agg(F.count("*"), F.sum("toxic")).first()
    model = Model(np.zeros(1, np.uint64), np.zeros(1), 0.0)
    if not total or toxic in (0, total):
        return model
    model.rate = toxic / total

    words = _without_copies(rows.filter(~calibrating)).select("text", "toxic").mapInArrow(_count, "word bigint, stem bigint, docs bigint, toxic bigint")
    words = words.groupBy("word", "stem").agg(F.sum("docs").alias("docs"), F.sum("toxic").alias("toxic"))
    stem_rate = (F.sum(F.col("toxic") / F.col("docs")) + PRIOR_DOCS * model.rate) / (F.count("*") + PRIOR_DOCS)
    stems = words.groupBy("stem").agg(stem_rate.alias("stem_rate"))
    word_rate = (F.col("toxic") + PRIOR_DOCS * F.col("stem_rate")) / (F.col("docs") + PRIOR_DOCS)
    base = math.log(model.rate / (1 - model.rate)) + MARGIN

    def score(rate: Column) -> Column:
        return F.log(rate / (1 - rate)) - base

    scored = words.join(stems, "stem").select(F.col("word").alias("key"), score(word_rate).alias("score"), score(F.col("stem_rate")).alias("stem_score"))
    listed = scored.filter("score > 0 or stem_score > 0").select("key", "score")
    listed = listed.unionByName(stems.select(F.col("stem").alias("key"), score(F.col("stem_rate")).alias("score")).filter("score > 0"))
    # As many as the sampled rows have, which fit_rows bounds.
    kept = listed.toArrow()
    if not kept.num_rows:
        return model
    keys = kept.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    model.keys, model.scores = keys[order], kept.column("score").to_numpy()[order]

    seen = rows.filter(calibrating).select("text", "toxic").mapInArrow(_totals(model), "toxic bigint, n_words bigint, total double").toArrow()
    toxic, n_words, totals = (seen.column(c).to_numpy() for c in ("toxic", "n_words", "total"))
    if 0 < toxic.sum() < len(toxic):
        model.slope = _extremes(totals[toxic == 0])[1]
        x = totals - model.slope * np.log1p(n_words)
        model.clean, model.toxic = _extremes(x[toxic == 0]), _extremes(x[toxic == 1])
    return model


def _score(fields):
    passage = pa.struct([("start", pa.int64()), ("stop", pa.int64()), ("score", pa.float64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fields.value
        for part in W.slices(batches, "text"):
            n_words, found, totals = _passages(model, part.column("text"))
            least = _significant(model, n_words)
            lists = pa.array([[dict(zip(("start", "stop", "score"), p, strict=True)) for p in passages if p[2] >= low] for passages, low in zip(found, least, strict=True)], pa.list_(passage))
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(_chance(model, n_words, totals)), lists], names=["doc_id", "score", "passages"])

    return run


def score_toxicity(docs: DataFrame, model: Model) -> DataFrame:
    """doc_id, score (0 to 1) and significant toxic passages (word range and score) of every row.

    Words are runs of digits, letters and characters beyond ASCII, ignoring
    the case of A-Z.  A null or empty text has no passages and a low score.
    Other columns are ignored.
    """
    fields = shared(docs.sparkSession, model)
    schema = "doc_id bigint, score double, passages array<struct<start:bigint,stop:bigint,score:double>>"
    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(_score(fields), schema)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each document by a model that never saw the held-out fifth's labels."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").filter(~held_out("doc_id"))
    scored = score_toxicity(docs, fit(docs.join(labels, "doc_id")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "passages")
