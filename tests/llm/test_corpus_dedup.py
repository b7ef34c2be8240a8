"""Exact, near, passage and line duplicates against plain Python on small random rows."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import plain
from slotcast.llm import exact_dedup, line_dedup, substring_dedup

CLASHING = "doc_id bigint, text string, digest string, row int, line string, spans int"


def frame(spark, rows):
    """Documents with further columns named like the operators' own."""
    return spark.createDataFrame([(doc_id, text, "x", 1, "y", 2) for doc_id, text in rows], CLASHING)


def random_texts(seed: int, count: int = 80) -> list[tuple]:
    rng, rows = random.Random(seed), [(0, None), (1, ""), (2, " \n")]
    for doc_id in range(3, count):
        text = " ".join(rng.choice(["a", "b", "é", "dd", "ß", "x\0"]) for _ in range(rng.randrange(60)))
        earlier = rng.choice(rows)[1] or ""
        rows.append((doc_id, text + "\n" + earlier[: rng.randrange(1, 90)] if doc_id % 3 else earlier))
    return rows


def test_exact_duplicates(spark):
    rows = random_texts(1)
    groups: dict = {}
    for doc_id, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id))
    want = [(doc_id, min(g)[1], len(g), doc_id == min(g)[1], hashlib.sha256(key.encode()).hexdigest()) for key, g in groups.items() for _, doc_id in g]
    docs = frame(spark, rows)
    assert sorted(map(tuple, exact_dedup.mark_exact_duplicates(docs).collect())) == sorted(want)
    kept = exact_dedup.drop_exact_duplicates(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {w[1] for w in want}


def test_exact_duplicates_keep_one_of_repeated_rows(spark):
    docs = frame(spark, [(1, "a b")] * 3 + [(None, "ab"), (None, None)])
    assert sorted(r.kept for r in exact_dedup.mark_exact_duplicates(docs).collect()) == [False] * 3 + [True] * 2


@pytest.mark.parametrize("bucket_rows", [20_000, 3])
def test_repeated_passages(spark, bucket_rows):
    """Also with buckets so small that frequent minimisers are split."""
    rows = random_texts(2)
    got = substring_dedup.remove_repeated_passages(frame(spark, rows), 7, 3, bucket_rows).select("doc_id", "n_words", "n_removed", "text")
    assert sorted(map(tuple, got.collect())) == plain.kept_words(rows, 7)


def test_repeated_lines(spark):
    rng = random.Random(4)
    rows = []
    for doc_id in range(60):
        lines: list[str] = []
        for _ in range(rng.randrange(6)):
            words = rng.sample([f"w{i}" for i in range(14)], rng.randrange(12))
            lines.append(" ".join([*lines[-1].split()[:-1], "z"] if lines and rng.random() < 0.3 else words))
        rows.append((doc_id, "\n".join(lines) if doc_id % 11 else None))
    sets = [(doc_id, at, set(line.split())) for doc_id, text in rows for at, line in enumerate((text or "").split("\n")) if line.split()]
    want = {(doc_id, at) for n, (doc_id, at, own) in enumerate(sets) if any(len(own & s) >= 0.8 * len(own | s) - 1e-9 for _, _, s in sets[:n])}
    docs = frame(spark, rows)
    assert want and {(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs).collect()} == want
    texts = {r.doc_id: r.text for r in line_dedup.drop_repeated_lines(docs).collect()}
    assert texts == {d: t if t is None else "\n".join(x for at, x in enumerate(t.split("\n")) if (d, at) not in want) for d, t in rows}


def test_repeated_lines_with_one_common_word(spark):
    docs = frame(spark, [(1, "a"), (2, "a b"), (3, "b c d")])
    assert [(r.doc_id, r.line) for r in line_dedup.repeated_lines(docs, 0.5).collect()] == [(2, 0)]


def test_unlike_lines_with_common_rare_words_make_no_pairs(spark, monkeypatch):
    """Lines of frequent words meet on the same rarer ones, yet only similar lines are paired."""
    rng, pairs = random.Random(9), {}
    common, rare = [f"c{n}" for n in range(400)], [f"r{n}" for n in range(8)]
    lines = [rng.sample(common, size) + rare for size in (30, 90) for _ in range(60)]
    lines += [lines[0][1:], lines[70][5:]]
    docs = spark.createDataFrame([(n, " ".join(words)) for n, words in enumerate(lines)], "doc_id bigint, text string")
    staged = line_dedup.staged
    monkeypatch.setattr(line_dedup, "staged", lambda df, name: pairs.setdefault(name, staged(df, name)))
    assert sorted(r.doc_id for r in line_dedup.repeated_lines(docs).collect()) == [120, 121]
    assert pairs["line-pairs"].count() < 10
