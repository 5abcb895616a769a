"""The manifest against a tree built level by level in one process, over small made-up tables."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from earlysignal.llm import merkle

SCHEMA = "doc_id long, source string, text string, tree string, n int, path string"


def joined(nodes) -> str:
    return hashlib.sha256("".join(nodes).encode()).hexdigest()


def climb(leaves: list[str]) -> tuple[str, list[list[str]]]:
    """Root of a tree and for each leaf its siblings on the way there."""
    nodes, at, siblings = leaves, list(range(len(leaves))), [[] for _ in leaves]
    while len(nodes) > 1:
        for leaf, i in enumerate(at):
            run = range(i - i % 3, min(len(nodes), i - i % 3 + 3))
            siblings[leaf] += [nodes[k] for k in run if k != i]
        nodes, at = [joined(nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], siblings


def expected(rows) -> dict:
    """(leaf, subroot, root, siblings) for each (id, source, text), repeated rows in a list."""
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    groups: dict = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0], joined(map(field, row[:3]))))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: climb([leaf for *_, leaf in sorted(groups[s], key=lambda r: (r[0], r[1] or 0, r[2]))]) for s in order}
    root, above = climb([trees[s][0] for s in order])
    out: dict = {}
    for s, upper in zip(order, above):
        for (_, doc, leaf), siblings in zip(sorted(groups[s], key=lambda r: (r[0], r[1] or 0, r[2])), trees[s][1]):
            out.setdefault((doc, leaf), []).append((trees[s][0], root, joined(siblings + upper)))
    return out


def rows_of(sizes: dict) -> list[tuple]:
    return [(k * 7 % 1009 + 10_000 * i, source, f"text {k}\n" * (k % 3)) for i, (source, n) in enumerate(sizes.items()) for k in range(n)]


@pytest.mark.parametrize("block", (9, 3**6))
def test_manifest_equals_a_tree_built_in_one_process(spark, block):
    rows = rows_of({"a": 1, "B": 2, "é": 3, None: 4, "": 10, "hot": 91, "-": 27})
    rows += [(None, "a", None), (5, None, "é"), (5, None, "é"), (5, "a", "")]  # null ids, and a row that occurs twice
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA).repartition(5)
    got: dict = {}
    manifest = merkle.build_manifest(docs, ["doc_id", "source", "text"], block=block)
    for r in manifest.select("doc_id", "leaf", "subroot", "root", merkle.proof_digest(F.col("proof")).alias("proof")).collect():
        got.setdefault((r.doc_id, r.leaf), []).append((r.subroot, r.root, r.proof))
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in expected(rows).items()}


def test_only_changed_rows_fail_their_proof(spark):
    rows = rows_of({"a": 40, "b": 5})
    docs = spark.createDataFrame([(*r, "x", 1, "y") for r in rows], SCHEMA)
    shown = merkle.row_digest([F.col("doc_id"), F.col("source"), F.replace("text", F.lit("\n"), F.lit(""))])
    manifest = merkle.build_manifest(docs.withColumn("shown", shown), ["doc_id", "source", "text"], keep=["shown"])
    got = merkle.fold_proofs(manifest, "shown").collect()
    assert {r.doc_id for r in got if not r.verified} == {d for d, _, text in rows if "\n" in text}
    assert all(r.folded_root == r.root for r in merkle.fold_proofs(manifest, "leaf").collect())


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert merkle.build_manifest(docs, ["text"]).collect() == []
