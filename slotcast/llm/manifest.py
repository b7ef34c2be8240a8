"""A Merkle manifest: one root hash for a dataset, and a proof for each row.

Rows are the leaves of a hash tree per language, and the trees' roots are the
leaves of a last tree.  A tree is kept as a log to which every node is appended
as soon as it is complete, so children come before their parent.  Builders
work on aligned runs of leaves, each writing its own piece of the log; the
runs' roots are the leaves of the next round.

A node's place in the log follows from the sizes of the subtrees before it.
The siblings that prove a row are therefore read at computed places, without
a search or a link from node to node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.llm.ranks import numbered
from slotcast.llm.tables import staged
from slotcast.session import ship_by_value

ship_by_value(__name__)

# Leaves of one builder, as a power of two.
RUN_BITS = 10
DIGEST_BYTES = 32
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
# Piece of a log: its tree, its run, the leaves of the run, the levels above them, and the nodes in order of completion.
PIECE = "tree struct<name:string>, run bigint, leaves int, levels int, whole boolean, log binary"


def leaf_digest(docs: DataFrame, **changed: Column) -> Column:
    """Hash of a row's fields in hex; `changed` gives columns to use instead.

    Each field counts as its length in UTF-8 bytes, a colon and its value, or
    as a dash when null, so that no two rows have the same bytes.
    """
    values = [changed.get(name, docs[name]).cast("string") for name in FIELDS]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values)), 256)


def _join(*parts: bytes) -> bytes:
    return hashlib.sha256("".join(part.hex() for part in parts).encode()).digest()


def grow(leaves: list[bytes], levels: int) -> list[bytes]:
    """All nodes over some leaves in order of completion, up to `levels` above the leaves.

    Two neighbours make a node; the last one of a level makes one by itself
    when it has no neighbour.
    """
    log, waiting, last = [], [b""] * levels, len(leaves) - 1
    for at, node in enumerate(leaves):
        log.append(node)
        for level in range(levels):
            if at >> level & 1:
                node = _join(waiting[level], node)
            elif at == last:
                node = _join(node)
            else:
                waiting[level] = node
                break
            log.append(node)
    return log


def place(level: int, node: int, leaves: int) -> int:
    """Place in the log of a level's node: the nodes complete before its last leaf, and those below it."""
    last = min((node + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def siblings(log: bytes, leaves: int, levels: int, leaf: int) -> list[bytes]:
    """From a leaf upwards, the other child of each node: L or R for its side, then its hash; empty without one."""
    found = []
    for level in range(levels):
        node = leaf >> level
        other = node ^ 1
        if other > (leaves - 1) >> level:
            found.append(b"")
        else:
            start = DIGEST_BYTES * place(level, other, leaves)
            found.append((b"L" if other < node else b"R") + log[start : start + DIGEST_BYTES])
    return found


def fold(digest: bytes, proof: list[bytes]) -> bytes:
    """The root that a leaf leads to."""
    for step in proof:
        digest = _join(step[1:], digest) if step[:1] == b"L" else _join(digest, step[1:]) if step else _join(digest)
    return digest


def _build(run_bits: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, leaves, levels, logs = batch.column("size").to_pylist(), [], [], []
            for size, nodes in zip(sizes, batch.column("nodes"), strict=True):
                digests = nodes.values.field("digest").to_pylist()
                leaves.append(len(digests))
                levels.append(min(run_bits, (size - 1).bit_length()))
                logs.append(b"".join(grow(digests, levels[-1])))
            columns = [batch.column("tree"), batch.column("run"), pa.array(leaves, pa.int32()), pa.array(levels, pa.int32()), pa.array([size <= 1 << run_bits for size in sizes]), pa.array(logs, pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=["tree", "run", "leaves", "levels", "whole", "log"])

    return run


def _last_node() -> Column:
    return F.expr(f"substring(log, -{DIGEST_BYTES}, {DIGEST_BYTES})")


def _logs(nodes: DataFrame, run_bits: int) -> list[DataFrame]:
    """The pieces of all trees' logs, round by round; nodes has tree, number and digest."""
    rounds = []
    while True:
        sizes = nodes.groupBy("tree").agg(F.count("*").alias("size"))
        listed = F.array_sort(F.collect_list(F.struct("number", "digest"))).alias("nodes")
        runs = nodes.groupBy("tree", F.shiftright("number", run_bits).alias("run")).agg(listed).join(sizes, "tree")
        pieces = staged(runs.mapInArrow(_build(run_bits), PIECE), "manifest-log")
        rounds.append(pieces)
        nodes = pieces.filter("not whole").select("tree", F.col("run").alias("number"), _last_node().alias("digest"))
        if nodes.isEmpty():
            return rounds


def _paths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each leaf of each piece, the siblings up to the last root."""
    for batch in batches:
        for row in batch.to_pylist():
            proofs = [siblings(row["log"], row["leaves"], row["levels"], leaf) + row["above"] for leaf in range(row["leaves"])]
            numbers = pa.array(range(row["first"], row["first"] + row["leaves"]), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([row["tree"]] * len(proofs), pa.struct([("name", pa.string())])), numbers, pa.array(proofs, pa.list_(pa.binary()))], names=["tree", "number", "above"])


def _located(pieces: DataFrame, run_bits: int) -> DataFrame:
    """tree, number and the siblings `above` of every leaf of the pieces."""
    return pieces.select("tree", F.shiftleft("run", run_bits).alias("first"), "leaves", "levels", "log", "above").mapInArrow(_paths, "tree struct<name:string>, number bigint, above array<binary>")


def _placed(rounds: list[DataFrame], above: DataFrame, run_bits: int) -> DataFrame:
    """The first round's pieces with the siblings above their roots; `above` has those of each whole tree."""
    columns, outer = ["tree", "run", "leaves", "levels", "log", "above"], None
    for pieces in reversed(rounds):
        found = pieces.filter("whole").join(above, "tree").select(*columns)
        if outer is not None:
            nodes = _located(outer, run_bits).withColumnRenamed("number", "run")
            found = found.unionByName(pieces.filter("not whole").join(nodes, ["tree", "run"]).select(*columns))
        outer = found
    return outer


def _prove(root: bytes):
    """Per document: its hash, the hash of its proof, and the root that the claimed hash leads to."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.to_pylist():
                found = []
                for leaf, row in enumerate(piece["rows"]):
                    proof = siblings(piece["log"], piece["leaves"], piece["levels"], leaf) + piece["above"]
                    folded = fold(row["claim"], proof)
                    found.append((row["doc_id"], row["leaf"].hex(), piece["subroot"].hex(), root.hex(), _join(*(step[1:] for step in proof)).hex(), folded.hex(), folded == root))
                yield pa.RecordBatch.from_arrays([pa.array(column) for column in zip(*found, strict=True)], names=["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"])

    return run


def prove_documents(docs: DataFrame, claim: Column | None = None, run_bits: int = RUN_BITS) -> DataFrame:
    """One row per document with its hash, its language's root, the dataset's root and a checked proof.

    claim is the hash in hex that someone holds for the row (by default its
    own): verified tells whether the proof leads from it to the root, and
    folded_root where it leads.  proof_sha256 is the hash of the proof's
    siblings from the leaf upwards.  Leaves are ordered by doc_id, null first,
    and rows that repeat one by their hash; a null language comes first.
    docs has doc_id, source, lang, n_chars and text; other columns are ignored.
    """
    own = leaf_digest(docs)
    leaves = docs.select(F.struct(docs["lang"].cast("string").alias("name")).alias("tree"), docs["doc_id"].cast("bigint").alias("doc_id"), F.unhex(own).alias("leaf"), F.unhex(own if claim is None else claim).alias("claim"))
    leaves = numbered(staged(leaves, "leaves"), "tree", ["doc_id", "leaf"])
    rounds = _logs(leaves.select("tree", "number", F.col("leaf").alias("digest")), run_bits)

    roots = rounds[0].filter("whole").select("tree", _last_node().alias("subroot"))
    for pieces in rounds[1:]:
        roots = roots.unionByName(pieces.filter("whole").select("tree", _last_node().alias("subroot")))
    top = F.struct(F.lit("").alias("name"))
    members = numbered(roots.select(top.alias("tree"), F.col("tree").alias("member"), "subroot"), "tree", ["member"])
    last = _logs(members.select("tree", "number", F.col("subroot").alias("digest")), run_bits)
    root = last[-1].filter("whole").select(_last_node()).first()

    nothing = F.expr("cast(array() as array<binary>)")
    upper = _placed(last, last[-1].filter("whole").select("tree", nothing.alias("above")), run_bits)
    upper = _located(upper, run_bits).join(members.drop("tree"), "number").select(F.col("member").alias("tree"), "subroot", "above")
    pieces = _placed(rounds, upper.select("tree", "above"), run_bits).join(upper.select("tree", "subroot"), "tree")
    rows = leaves.groupBy("tree", F.shiftright("number", run_bits).alias("run")).agg(F.array_sort(F.collect_list(F.struct("number", "doc_id", "leaf", "claim"))).alias("rows"))
    schema = "doc_id bigint, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"
    return rows.join(pieces, ["tree", "run"]).select("rows", "leaves", "levels", "log", "above", "subroot").mapInArrow(_prove(bytes(root[0]) if root else b""), schema)
