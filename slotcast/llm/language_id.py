"""Language of each document and of the spans of mixed-language text.

A word (a run of letters) is scored per language by the letter trigrams seen
in labelled text; languages that do not use the word's script are out of
question.  Neighbouring words that agree on their best language are taken
together, and the Viterbi algorithm labels the sequence with a fixed penalty
for every change of language.  The language with most letters is the
document's.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.llm import words as W
from slotcast.llm.tables import held_out, read_table, sampled, shared
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Labelled documents that a model is fitted on, about; more are sampled by hash.
FIT_ROWS = 20_000
GRAM_BITS = 15
SWITCH_PENALTY = 20.0
# Texts are scored in slices of this size and their letters hashed in blocks, which bounds a worker's memory.
SLICE_BYTES = 2 << 20
LETTER_BLOCK = 1 << 18
UNKNOWN = "und"

# First code point of each script's range; a range ends where the next begins.
SCRIPT_STARTS = {
    0x0000: "Latin", 0x0370: "Greek", 0x0400: "Cyrillic", 0x0530: "Armenian", 0x0590: "Hebrew", 0x0600: "Arabic",
    0x0780: "other", 0x0900: "Devanagari", 0x0980: "Bengali", 0x0A00: "Gurmukhi", 0x0A80: "Gujarati", 0x0B00: "Oriya",
    0x0B80: "Tamil", 0x0C00: "Telugu", 0x0C80: "Kannada", 0x0D00: "Malayalam", 0x0D80: "Sinhala", 0x0E00: "Thai",
    0x0E80: "Lao", 0x0F00: "Tibetan", 0x1000: "Myanmar", 0x10A0: "Georgian", 0x1100: "Hangul", 0x1200: "Ethiopic",
    0x1380: "other", 0x1780: "Khmer", 0x1800: "Mongolian", 0x18B0: "other", 0x1E00: "Latin", 0x1F00: "Greek",
    0x2000: "other", 0x3040: "Kana", 0x3100: "other", 0x3400: "Han", 0xA000: "other", 0xAC00: "Hangul",
    0xD7B0: "other", 0xF900: "Han", 0xFB00: "other", 0x20000: "Han",
}
SCRIPTS = sorted(set(SCRIPT_STARTS.values()))
LEAST_SCRIPT_SHARE = 0.001


@dataclass
class Model:
    """languages; grams: log-probability of a trigram cell per language; scripts: what each language uses."""

    languages: list[str]
    grams: np.ndarray
    scripts: np.ndarray


def _are_letters(codes: np.ndarray) -> np.ndarray:
    """Whether each code point is a letter; each one that occurs is looked up once."""
    table = np.zeros(0x110000, bool)
    table[codes] = True
    used = np.flatnonzero(table)
    table[used] = [chr(code).isalpha() for code in used.tolist()]
    return table[codes]


@dataclass
class Letters:
    """The letters of some texts: trigram cell, script and text of each; words: first letter of each word."""

    grams: np.ndarray
    scripts: np.ndarray
    texts: np.ndarray
    words: np.ndarray


def _letters(texts: list[str | None]) -> Letters:
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer(("\0" + "\0".join(lowered) + "\0").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _are_letters(codes)
    at = np.flatnonzero(letter)
    starts = np.array(list(SCRIPT_STARTS), np.uint32)
    numbers = np.array([SCRIPTS.index(name) for name in SCRIPT_STARTS.values()], np.uint8)
    grams, scripts = np.empty(len(at), np.uint16), np.empty(len(at), np.uint8)
    for low in range(0, len(at), LETTER_BLOCK):
        block = slice(low, low + LETTER_BLOCK)
        before, own, after = (np.where(letter[at[block] + step], codes[at[block] + step], 0).astype(np.uint64) for step in (-1, 0, 1))
        grams[block] = W.mix((before << np.uint64(42)) | (own << np.uint64(21)) | after) & np.uint64((1 << GRAM_BITS) - 1)
        scripts[block] = numbers[np.searchsorted(starts, codes[at[block]], side="right") - 1]
    bounds = np.cumsum([len(text) + 1 for text in lowered])
    new_word = np.ones(len(at), bool)
    new_word[1:] = np.diff(at) > 1
    return Letters(grams, scripts, np.searchsorted(bounds, at, side="left").astype(np.int32), np.flatnonzero(new_word))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Letters per language and cell; cells beyond the trigrams count scripts."""
    totals: dict[str, np.ndarray] = {}
    for part in W.slices(batches, "text", SLICE_BYTES):
        letters = _letters(part.column("text").to_pylist())
        languages = np.array(part.column("lang").to_pylist(), object)
        for language in set(languages):
            mine = (languages == language)[letters.texts]
            counts = np.bincount(letters.grams[mine], minlength=1 << GRAM_BITS), np.bincount(letters.scripts[mine], minlength=len(SCRIPTS))
            totals[language] = totals.get(language, 0) + np.concatenate(counts)
    for language, counts in totals.items():
        cells = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array([language] * len(cells)), pa.array(cells), pa.array(counts[cells])], names=["lang", "cell", "n"])


def fit(labelled: DataFrame, fit_rows: int = FIT_ROWS) -> Model:
    """A model of every non-null `lang` of the rows, from about fit_rows of them."""
    rows = sampled(labelled.filter("lang is not null and text is not null"), fit_rows).select("lang", "text")
    counts = rows.mapInArrow(_count, "lang string, cell bigint, n bigint").groupBy("lang", "cell").agg(F.sum("n").alias("n")).toArrow()
    names, cells, n = (counts.column(c).to_numpy() for c in ("lang", "cell", "n"))
    languages = sorted(set(names))
    table = np.zeros(((1 << GRAM_BITS) + len(SCRIPTS), len(languages)))
    table[cells, np.searchsorted(languages, names.astype(str)) if languages else cells] = n
    grams, scripts = table[: 1 << GRAM_BITS] + 0.5, table[1 << GRAM_BITS :]
    return Model(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), scripts >= LEAST_SCRIPT_SHARE * scripts.sum(axis=0))


def viterbi(scores: np.ndarray, first: np.ndarray, penalty: float) -> np.ndarray:
    """Best state of every row of scores; sequence i is rows first[i] to first[i + 1].

    All sequences advance together, longest first.
    """
    lengths = np.diff(first)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = first[:-1][order], lengths[order]
    states = np.arange(scores.shape[1])
    came_from = np.zeros(scores.shape, np.int16)
    active = np.searchsorted(-lengths, -np.arange(1, (lengths[0] if len(lengths) else 0) + 1), side="right")
    best = scores[starts[: active[0]]] if len(active) else scores[:0]
    for step, count in enumerate(active[1:], 1):
        held = best[:count]
        top = held.argmax(axis=1)
        switched = held[np.arange(count), top][:, None] - penalty
        stay = held >= switched
        rows = starts[:count] + step
        came_from[rows] = np.where(stay, states, top[:, None])
        best[:count] = np.where(stay, held, switched) + scores[rows]
    path = np.zeros(len(scores), np.int64)
    state = best.argmax(axis=1)
    for step in range(len(active) - 1, -1, -1):
        rows = starts[: active[step]] + step
        path[rows] = state[: active[step]]
        state[: active[step]] = came_from[rows, state[: active[step]]]
    return path


def _label(fields, penalty: float):
    span = pa.struct([("lang", pa.string()), ("letters", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = fields.value
        columns = np.ascontiguousarray(model.grams.T)
        for part in W.slices(batches, "text", SLICE_BYTES):
            letters = _letters(part.column("text").to_pylist())
            count, rows = len(model.languages), part.num_rows
            share = np.zeros((rows, max(count, 1)))
            starts = states = sizes = texts = np.zeros(0, np.int64)
            if count and len(letters.words):
                scores = np.stack([np.add.reduceat(column[letters.grams], letters.words) for column in columns], axis=1)
                possible = model.scripts[letters.scripts[letters.words]]
                scores = np.where(possible | ~possible.any(axis=1)[:, None], scores, scores.min() - 10 * penalty)
                text, favourite = letters.texts[letters.words], scores.argmax(axis=1)
                new = np.ones(len(text), bool)
                new[1:] = (np.diff(text) != 0) | (np.diff(favourite) != 0)
                units = np.flatnonzero(new)
                scores, text = np.add.reduceat(scores, units), text[units]
                path = viterbi(scores, np.searchsorted(text, np.arange(rows + 1)), penalty)
                size = np.diff(np.append(letters.words[units], len(letters.texts)))
                np.add.at(share, (text, path), size)
                new = np.ones(len(text), bool)
                new[1:] = (np.diff(text) != 0) | (np.diff(path) != 0)
                starts = np.flatnonzero(new)
                states, sizes, texts = path[starts], np.add.reduceat(size, starts), text[starts]
            total = share.sum(axis=1)
            names = np.array([*model.languages, UNKNOWN], object)
            chosen = np.where(total > 0, share.argmax(axis=1), count)
            spans = pa.StructArray.from_arrays([pa.array(names[states], pa.string()), pa.array(sizes, pa.int64())], fields=list(span))
            offsets = np.searchsorted(texts, np.arange(rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part.column("row"), pa.array(names[chosen], pa.string()), pa.array(share.max(axis=1) / np.maximum(total, 1)), pa.ListArray.from_arrays(pa.array(offsets), spans)],
                names=["row", "lang_pred", "score", "spans"],
            )

    return run


def _language(fields, penalty: float):
    """The language of each text alone, for queries that keep the other columns out of Python."""

    def run(texts: pa.Array) -> pa.Array:
        batch = pa.RecordBatch.from_arrays([pa.nulls(len(texts)), texts], names=["row", "text"])
        return pa.concat_arrays([pa.array([], pa.string()), *(part.column("lang_pred") for part in _label(fields, penalty)(iter([batch])))])

    return F.arrow_udf(run, "string")


def identify_languages(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """doc_id, lang_pred, score and spans of every row.

    score is the share of letters in the predicted language; spans lists the
    text's stretches of one language with their numbers of letters.  A null
    text, a text without a letter, and any text under a model without
    languages get `und` with score 0.  Other columns are ignored.
    """
    rows = docs.select(F.struct("doc_id").alias("row"), "text")
    schema = f"row {rows.schema['row'].dataType.simpleString()}, lang_pred string, score double, spans array<struct<lang:string,letters:bigint>>"
    found = rows.mapInArrow(_label(shared(docs.sparkSession, model), penalty), schema)
    return found.select("row.doc_id", "lang_pred", "score", "spans")


def keep_identified(docs: DataFrame, model: Model, penalty: float = SWITCH_PENALTY) -> DataFrame:
    """The documents that have a language, with all their columns.

    A model without languages can tell none apart, so every text with a letter stays.
    """
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    return docs.filter(_language(shared(docs.sparkSession, model), penalty)("text") != UNKNOWN)


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of each document by a model that never saw the held-out fifth."""
    docs = read_table(spark, tables_dir, "documents")
    found = identify_languages(docs, fit(docs.filter(~held_out("doc_id"))))
    return found.select("doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "spans")
