"""Plain answers that the corpus operators are compared with, and odd rows."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def lower_words(text: str | None) -> list[str]:
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def kept_words(rows: list[tuple], window: int) -> list[tuple]:
    """doc_id, words, removed words and kept text when earlier documents' windows go."""
    first: dict = {}
    split = [(doc_id, (text or "").encode().split()) for doc_id, text in rows]
    for doc_id, words in split:
        for at in range(len(words) - window + 1):
            key = tuple(words[at : at + window])
            first[key] = min(first.get(key, doc_id), doc_id)
    out = []
    for doc_id, words in split:
        keep = [True] * len(words)
        for at in range(len(words) - window + 1):
            if first[tuple(words[at : at + window])] < doc_id:
                keep[at : at + window] = [False] * window
        out.append((doc_id, len(words), keep.count(False), b" ".join(w for w, k in zip(words, keep, strict=True) if k).decode()))
    return sorted(out)


def benchmark_hits(docs: list[tuple], items: list[tuple], window: int) -> list[tuple]:
    windows = defaultdict(set)
    for item_id, text in items:
        words = lower_words(text)
        for at in range(max(len(words) - window, 0) + 1):
            if words:
                windows[tuple(words[at : at + window])].add(str(item_id))
    out = []
    for doc_id, text in docs:
        words, found = lower_words(text), set()
        hit = [False] * len(words)
        for size in {len(key) for key in windows}:
            for at in range(len(words) - size + 1):
                if names := windows.get(tuple(words[at : at + size])):
                    hit[at : at + size] = [True] * size
                    found |= names
        out.append((doc_id, len(words), sum(hit), sorted(found)))
    return sorted(out)


def longest_common(left: list, right: list) -> int:
    row = [0] * (len(right) + 1)
    for a in left:
        new = [0]
        for at, b in enumerate(right):
            new.append(row[at] + 1 if a == b else max(row[at + 1], new[at]))
        row = new
    return row[-1]


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(row: tuple) -> str:
    doc_id, source, lang, n_chars, text = row
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)))


def _tree(nodes: list[str]) -> tuple[str, list[list[tuple[int, list[str]]]]]:
    """The root, and per leaf its place among the siblings and those siblings, level by level."""
    proofs: list[list] = [[] for _ in nodes]
    below = [[at] for at in range(len(nodes))]
    while len(nodes) > 1:
        runs = [(nodes[at : at + 2], below[at : at + 2]) for at in range(0, len(nodes), 2)]
        for run, leaves in runs:
            for place, members in enumerate(leaves):
                for leaf in members:
                    proofs[leaf].append((place, run[:place] + run[place + 1 :]))
        nodes, below = [_hash(*run) for run, _ in runs], [sum(leaves, []) for _, leaves in runs]
    return nodes[0], proofs


def merkle_proofs(rows: list[tuple], claimed) -> list[tuple]:
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append(row)
    order = sorted(trees, key=lambda lang: (lang is not None, (lang or "").encode()))
    for lang in order:
        trees[lang].sort(key=lambda row: (row[0] is not None, row[0] or 0, _leaf(row)))
    grown = [_tree([_leaf(row) for row in trees[lang]]) for lang in order]
    root, upper = _tree([subroot for subroot, _ in grown])
    out = []
    for lang, (subroot, proofs), above in zip(order, grown, upper, strict=True):
        for row, proof in zip(trees[lang], proofs, strict=True):
            folded = _leaf(claimed(row))
            for place, others in proof + above:
                folded = _hash(*others, folded) if place else _hash(folded, *others)
            out.append((row[0], _leaf(row), subroot, root, _hash(*(o for _, others in proof + above for o in others)), folded, folded == root))
    return out


def source_divergence(rows: list[tuple], least_docs: int, top_terms: int) -> list[tuple]:
    used, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        used[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, found in docs.items():
        kept = [term for term, n in found.items() if n >= least_docs]

        def shares(count: Counter, kept=kept) -> dict:
            return {t: 1 + 10**9 * (count[t] + 2) // (sum(count[k] for k in kept) + 2 * len(kept)) for t in kept}

        sources = {source: shares(count) for (of, source), count in used.items() if of == lang}
        general = shares(sum((count for (of, _), count in used.items() if of == lang), Counter()))
        for source, own in sources.items():
            apart = lambda other, terms, own=own: sum((own[t] - other[t]) ** 2 // (own[t] + other[t]) for t in terms)
            pairs = [(-apart(other, kept), name) for name, other in sources.items() if name != source]
            telling = [(-apart(general, [t]), t) for t in kept if used[lang, source][t] and own[t] > general[t]]
            for part, ranked in (("pair", sorted(pairs)), ("term", sorted(telling)[:top_terms])):
                out += [(lang, source, part, item, -value, at) for at, (value, item) in enumerate(ranked, 1)]
    return sorted(out)
