"""Benchmark passages, languages, toxicity, mixing, URL lists and chat repair."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain
from slotcast.llm import chat_format, decontamination, language_id, mixing, toxicity, url_filter


@pytest.mark.parametrize("block_bytes", [1 << 24, 60])
def test_benchmark_passages(spark, block_bytes):
    rng = random.Random(5)
    text = lambda size: " ".join(rng.choice(["a", "B", "é", "d1", "ß", "x-y"]) for _ in range(size))
    docs = [(n, text(rng.randrange(40)) if n % 9 else None) for n in range(90)]
    items = [(n, text(rng.randrange(9))) for n in range(12)] + [(3, None)]
    frames = [spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")]
    got = decontamination.find_benchmark_passages(*frames, 4, block_bytes).select("doc_id", "n_words", "n_hit", "items")
    want = plain.benchmark_hits(docs, items, 4)
    assert sorted(map(tuple, got.collect())) == want
    assert decontamination.drop_contaminated(*frames, 4).count() == sum(not w[2] for w in want)
    assert decontamination.find_benchmark_passages(frames[0], frames[1].limit(0)).filter("n_hit > 0").count() == 0


def test_viterbi_finds_the_best_path():
    rng = np.random.default_rng(1)
    for _ in range(60):
        first = np.concatenate(([0], np.cumsum(rng.integers(0, 6, 4))))
        scores = rng.normal(size=(first[-1], 3)) * 2
        path = language_id.viterbi(scores, first, 1.5)
        for low, high in itertools.pairwise(first):
            value = lambda p, low=low: sum(scores[low + i, s] for i, s in enumerate(p)) - 1.5 * sum(a != b for a, b in itertools.pairwise(p))
            assert value(path[low:high]) == pytest.approx(max(map(value, itertools.product(range(3), repeat=high - low))))


def test_held_out_accuracy(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    truth = {r.doc_id: r.lang for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
    found = [r for r in language_id.document_languages(spark, tables).collect() if r.held_out]
    assert np.mean([truth[r.doc_id] == r.lang_pred for r in found]) > 0.98
    labels = {r.doc_id: r.toxic for r in spark.read.parquet(f"{tables}/labels.parquet").collect()}
    scored = [r for r in toxicity.document_toxicity(spark, tables).collect() if r.held_out and r.doc_id in labels]
    toxic, clean = ([r.predicted for r in scored if labels[r.doc_id] == kind] for kind in (1, 0))
    assert np.mean(toxic) >= 0.8 and np.mean(clean) <= 0.05


def test_texts_without_letters(spark):
    docs = spark.createDataFrame([(1, None, "en"), (2, "12 !", "en"), (3, "the word", "en"), (4, "слово", "ru")], "doc_id bigint, text string, lang string")
    found = language_id.identify_languages(docs, language_id.fit(docs))
    assert {r.doc_id: r.lang_pred for r in found.collect()} == {1: "und", 2: "und", 3: "en", 4: "ru"}
    model = toxicity.fit(docs.selectExpr("doc_id", "text", "cast(null as int) toxic"))
    assert all(0 <= r.score < 0.5 for r in toxicity.score_toxicity(docs, model).collect())


def test_texts_stay_without_learned_languages(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "12 !", None), (3, "the word", None), (4, "слово", None)], "doc_id bigint, text string, lang string")
    kept = language_id.keep_identified(docs, language_id.fit(docs))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {3, 4}


def test_identified_documents_keep_columns_out_of_python(spark):
    """An interval can't be sent to Python; only the text has to be."""
    docs = spark.createDataFrame([(1, "the words of a text", "en"), (2, "слова одного текста", "ru"), (3, "12 !", "en"), (4, None, "en")], "doc_id bigint, text string, lang string")
    model = language_id.fit(docs)
    kept = language_id.keep_identified(docs.withColumn("age", F.expr("make_interval(1, 2)")), model)
    assert kept.columns == [*docs.columns, "age"]
    assert sorted(kept.select("doc_id", F.col("age").cast("string")).collect()) == [(1, "1 years 2 months"), (2, "1 years 2 months")]


def test_segments():
    assert toxicity.segments([4, -5, 3, -3, 1, 2, -2, 2, -2, 1, 5]) == [(0, 1, 4), (2, 3, 3), (4, 11, 7)]
    assert toxicity.segments([]) == toxicity.segments([-1.0]) == []


def test_passages_of_repeated_words():
    """A later passage of the same words is found, but doesn't add to the sum."""
    keys = toxicity._keys(pa.array(["vile"]))[1]
    model = toxicity.Model(keys, np.array([4.0]), 0.1)
    _, found, totals = toxicity._passages(model, pa.array(["vile " + "calm " * 9 + "vile vile", "calm"]))
    assert found == [[(0, 1, 4.0), (10, 12, 8.0)], []] and totals.tolist() == [4.0, 0.0]


def test_source_targets(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 10), (None, 80), ("b", 0)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 300 words in all: a stops at 20 and c at 20; the rest goes 1 to 3, and the fourth source stops at 160
    assert got == pytest.approx({"a": 20, "c": 20, "b": 100, None: 160})


def test_mix_repeats_whole_documents(spark):
    docs = spark.createDataFrame([(n, "w " * (n % 7), f"s{n % 3}", n) for n in range(300)] + [(None, None, None, 0)], "doc_id bigint, text string, source string, size int")
    taken = mixing.mix_sizes(docs).collect()
    assert all(r.taken <= 2 * r["size"] for r in taken) and len(taken) == 301
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r.copies for r in taken)


def test_mix_comes_within_a_document_of_its_target(spark):
    rng = random.Random(2)
    docs = spark.createDataFrame([(n, "w " * int(rng.paretovariate(1) * 5 % 400), rng.choice(["a", "b", "c", "d", None])) for n in range(200)], "doc_id bigint, text string, source string")
    sources = {r.doc_id: r.source for r in docs.collect()}
    taken: dict = {}
    for r in mixing.mix_sizes(docs).collect():
        total, longest, _ = taken.get(sources[r.doc_id], (0, 0, 0))
        taken[sources[r.doc_id]] = total + r.taken, max(longest, r["size"]), r.target
    assert len(taken) == 5 and all(abs(total - target) <= longest + 1e-6 for total, longest, target in taken.values())


def test_joined_chats_end_with_the_marker(spark):
    """Made-up turns; two of them share a turn number and a text."""
    rows = [(1, 1, "user", "hi"), (1, 2, "assistant", "same"), (1, 2, "user", "same"), (2, 1, "assistant", None)]
    found = chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), 2).collect()
    joined = {c: "".join(r.rendered for r in sorted(found, key=lambda r: r.position) if r.conv_id == c) for c in (1, 2)}
    assert joined[1].count("<|") == 2 * joined[1].count(chat_format.CLOSE) == 4
    assert all(text.endswith(chat_format.CLOSE) for text in joined.values())


def test_url_lists(spark):
    entries = [("b.com", "block", "2024-01-01"), ("a.b.com", "allow", "2024-02-01"), ("a.b.com", "remove", "2024-03-01"), ("B.com", "remove", "2024-04-01"), (None, "block", "2024-01-01")]
    captures = [
        (1, "http://u@A.b.com:80/x", "2024-01-15", True), (2, "http://a.b.com", "2024-02-15", False), (3, "http://x.a.b.com./", "2024-03-01", True),
        (4, "http://a.b.com?", "2024-04-01", False), (5, None, "2024-01-15", False), (6, "http://b.com", None, False), (7, "http://notb.com/", "2024-01-02", False),
    ]
    listed = spark.createDataFrame(entries, "domain string, action string, at string").selectExpr("domain", "action", "cast(at as timestamp_ntz) listed_at")
    pages = spark.createDataFrame(captures, "page_id bigint, url string, at string, want boolean").selectExpr("*", "cast(at as timestamp_ntz) fetched_at")
    got = url_filter.filter_captures(pages, listed).collect()
    assert {r.page_id: r.blocked for r in got} == {c[0]: c[3] for c in captures}


@pytest.mark.parametrize("block_turns", [512, 3])
def test_chat_repair_is_cheapest(spark, block_turns):
    """Made-up turn orders, also in blocks of three turns."""
    rng = random.Random(1)
    chats = [[rng.choice(["user", "assistant", "system", " User", "bot", None]) for _ in range(rng.randrange(1, 7))] for _ in range(40)]
    turns = spark.createDataFrame([(n, at, role, None, "z") for n, chat in enumerate(chats) for at, role in enumerate(chat)], "conv_id bigint, turn bigint, role string, text string, block string")
    found: dict = {}
    for row in chat_format.format_chats(turns, block_turns).orderBy("conv_id", "turn").collect():
        found.setdefault(row.conv_id, []).append(chat_format.ROLES[row.role])

    def cost(path, given):
        steps = list(zip((0, *path), path, given, strict=False))
        return sum(chat_format._price(*s) for s in steps) if all(s[:2] in chat_format.MOVES for s in steps) else 10**6

    for n, chat in enumerate(chats):
        given = [chat_format.ROLES.get((role or "").strip().lower()) for role in chat]
        assert cost(found[n], given) == min(cost(p, given) for p in itertools.product((1, 2, 3), repeat=len(chat))) < 10**6


def test_chat_blocks_are_bounded(spark, monkeypatch):
    """Made-up turns without conv_id or number, and with numbers that restart."""
    made = {}
    keep = chat_format.staged
    monkeypatch.setattr(chat_format, "staged", lambda df, name: made.setdefault(name, keep(df, name)))
    rows = [(None, n % 4, "user", "a") for n in range(40)] + [(1, None, "user", "b")] * 30
    found = chat_format.format_chats(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string"), 8).collect()
    assert len(found) == 70 and sum(not r.merged for r in found) == 2
    assert max(len(r.turns) for r in made["turn-blocks"].collect()) == 8
