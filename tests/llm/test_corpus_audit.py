"""Page texts, source divergence and dataset manifests against plain Python."""

from __future__ import annotations

import random
import subprocess
import sys

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import plain
from slotcast.llm import divergence, html_text, manifest, words

DOCS = "doc_id bigint, source string, lang string, n_chars int, text string, tree string, number int, row int"


def documents(spark, count: int = 90):
    """Small random rows with nulls, and with columns named like the operators' own."""
    rng = random.Random(3)
    pick = lambda *values: rng.choice(values)
    rows = [(n, pick("a", "b", "é", None, ""), pick("x", "x", "y", None), pick(1, 22, None), pick(None, "", "A b é-é", "b7b B ß", "é a\0a zz")) for n in range(count)]
    rows += [(7, "a", "one", 1, "alone"), (None, None, None, None, None), (3, "a", "x", 1, "again"), (3, "a", "x", 1, "again")]
    return rows, spark.createDataFrame([(*row, "t", 1, 2) for row in rows], DOCS)


@pytest.mark.parametrize("run_bits", [1, 3, 10])
def test_manifest(spark, run_bits):
    """Also with trees of many rounds; the changed rows are made up for the test."""
    rows, docs = documents(spark)
    changed = manifest.leaf_digest(docs, n_chars=docs["n_chars"] + 1)
    claim = F.when(docs["doc_id"] % 3 == 0, changed).otherwise(manifest.leaf_digest(docs))
    got = sorted(map(tuple, manifest.prove_documents(docs, claim, run_bits).collect()), key=str)
    want = plain.merkle_proofs(rows, lambda row: (*row[:3], row[3] + 1, row[4]) if row[0] is not None and row[0] % 3 == 0 and row[3] is not None else row)
    assert got == sorted(want, key=str)
    assert {r.verified for r in manifest.prove_documents(docs, run_bits=run_bits).collect()} == {True}


@pytest.mark.parametrize("shard_cells", [1 << 21, 5])
def test_source_divergence(spark, shard_cells):
    rows, docs = documents(spark)
    got = divergence.audit_sources(docs, least_docs=6, top_terms=2, shard_cells=shard_cells)
    assert sorted(map(tuple, got.collect())) == plain.source_divergence([(r[2], r[1], r[4]) for r in rows], 6, 2)


def test_shares_of_very_large_counts(spark):
    """Counts beyond what a long holds once multiplied."""
    count, total = 10**13 + 7, 3 * 10**13 + 1
    row = spark.range(1).select(divergence._share(F.lit(count), F.lit(total), F.lit(5)).alias("share")).first()
    assert row.share == 1 + 10**9 * (count + 2) // (total + 10)


# Made-up pages: the text that should be left is marked by the letters "ok".
PROSE = "It is ok that this is the text of the page and that it is as long as it has to be for the rules."
PAGES = {
    "marked article": (f"<nav><a>home</a></nav><div class=ad>{PROSE}</div><article><h1>ok</h1><p>{PROSE}<p>ok &amp; <b>o</b>k<div id=comments>{PROSE}</div></article><footer>x</footer>", ["ok", PROSE, "ok & ok"]),
    "no markup of the article": (f"<body class=has-sidebar><div><a href=x>one</a> <a href=y>two</a></div><div><h2>ok</h2>{PROSE}<p>ok</p></div><div>(c) 2020</div>", ["ok", PROSE, "ok"]),
    "scripts and comments": (f"<title>x</title><script>if (a<b) '<p>x</p>'</script><!-- <p>x</p> --><style>p</style><p>{PROSE}", [PROSE]),
    "forms and notices": (f"<form>{PROSE}</form><aside>{PROSE}</aside><div class='cookie-notice'>{PROSE}</div><main>ok</main>", ["ok"]),
    "line breaks": ("<article>ok\n ok<br>ok<br> <br>ok</article>", ["ok ok ok", "ok"]),
    "a single word": ("ok", ["ok"]),
    "unclosed markup": (f"<div><p>{PROSE}<b><a href='x", [f"{PROSE}<a href='x"]),
    "only links": ("<ul><li><a>x</a><li><a>y</a></ul>", []),
    "empty": ("", []),
}


def test_page_texts(spark):
    pages = spark.createDataFrame([(name, "u", html, 1) for name, (html, _) in PAGES.items()] + [("null", None, None, 1)], "page_id string, url string, html string, text int")
    got = {r.page_id: r.text for r in html_text.extract_main_text(pages).collect()}
    assert got == {name: "\n".join(lines) for name, (_, lines) in PAGES.items()} | {"null": ""}


def test_long_pages_take_linear_time():
    for piece in ("<a ", '<a "', "</p>", "<!--", "<script>", "<div>"):
        assert html_text.main_text(piece * 200_000) is not None


def test_empty_tables(spark):
    docs = documents(spark)[1].limit(0)
    assert manifest.prove_documents(docs).collect() == [] == divergence.audit_sources(docs).collect()
    assert html_text.extract_main_text(spark.createDataFrame([], "page_id int, url string, html string")).collect() == []
