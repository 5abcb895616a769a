"""Merkle manifest of a dataset: a digest of every row, one root, and each row's proof that it belongs to it.

Rows are the leaves of one tree per group, in the order of their ids; the
groups' roots are the leaves of a last tree. In every tree FANOUT neighbours
are hashed into their parent, level by level, until one node is left.

A group is cut into blocks of BLOCK consecutive leaves, so a large group is
spread over many tasks. Each block hashes its own subtree. Then blocks exchange
roots as in a butterfly network: in round r, blocks whose numbers differ only in
digit r (to the base FANOUT) swap the roots of the subtrees that they stand in,
and each hashes the common parent for itself. After the last round every block
knows the group's root and all siblings on its way there; nothing has to be
passed down the tree again. The groups' roots go through the same exchange.

Defined cases: nulls are hashed as ``-``; a null group is a group of its own and
comes first. Rows with equal ids are ordered by their digests. An empty table
gives no rows. Columns that the tree doesn't use may have any name.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from earlysignal.functions.joins import broadcast_if_small
from earlysignal.llm.components import stored

#: Neighbours hashed into one parent, and leaves of a block, a power of it.
FANOUT, BLOCK = 3, 3**6

#: Own place among the neighbours of each level, and the digests of all of them.
_PATH = "array<struct<place:int,run:array<string>>>"


def row_digest(columns: Sequence[Column]) -> Column:
    """Hex SHA-256 of a row: for each value its length in bytes, a colon and its text, or ``-`` for a null."""
    parts = [F.coalesce(F.concat(F.octet_length(c.cast("string")).cast("string"), F.lit(":"), c.cast("string")), F.lit("-")) for c in columns]
    return F.sha2(F.concat(*parts), 256)


def _numbered(leaves: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add ``at``, the exact place of each row in its ``tree``, and ``n``, the tree's size, without sorting a tree in one task."""
    ranged = leaves.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    placed = stored(ranged.withColumn("_id", F.monotonically_increasing_id()), "ordered")
    placed = placed.withColumn("_part", F.shiftright("_id", 33))
    pieces = stored(placed.groupBy("tree", "_part").agg(F.min("_id").alias("_first"), F.count("*").alias("_rows")), "pieces")
    # a tree has a few pieces per task that holds leaves of it, so running totals over pieces are small work
    earlier = Window.partitionBy("tree").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = pieces.select("tree", "_part", (F.coalesce(F.sum("_rows").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"), F.sum("_rows").over(Window.partitionBy("tree")).alias("n"))
    out = placed.join(broadcast_if_small(stored(starts, "starts")), ["tree", "_part"])
    return out.withColumn("at", F.col("_id") + F.col("_shift")).drop("_id", "_part", "_shift")


def _parents(nodes: list[str]) -> list[str]:
    return [hashlib.sha256("".join(nodes[i : i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _subtree(leaves: list[str], size: int, block: int) -> list[list[str]]:
    """All levels of a block's tree; in a tree of more than one block (``size`` leaves), up to the level of full blocks."""
    levels, width = [leaves], 1
    while len(levels[-1]) > 1 or (size > block and width < block):
        levels.append(_parents(levels[-1]))
        width *= FANOUT
    return levels


def _exchange(nodes: DataFrame) -> DataFrame:
    """(tree, at, root, path) for ``nodes`` (tree, at, n, digest), which are numbered from 0 to n - 1 in each tree."""
    nodes = nodes.withColumn("path", F.array().cast(_PATH))
    most, width = nodes.agg(F.max("n")).first()[0] or 0, 1
    while width < most:
        node = F.floor(F.col("at") / width)
        low, last = F.col("at") % width, F.floor((F.col("n") - 1) / width)
        # the last subtree may lack partners of the others: its last node answers for them
        answers = F.when((F.col("at") == F.col("n") - 1) & (last % FANOUT > 0), F.sequence(low, F.lit(width - 1).cast("bigint"))).otherwise(F.array(low))
        sent = nodes.select("tree", "at", "n", "digest", "path", node.alias("node"), low.alias("own"), F.explode(answers).alias("low"))
        entry = F.struct("node", "digest", F.when(F.col("low") == F.col("own"), F.struct("at", "n", "path")).alias("to"))
        met = sent.groupBy("tree", F.floor(F.col("node") / FANOUT).alias("parent"), "low").agg(F.array_sort(F.collect_list(entry)).alias("run"))
        run = F.transform("run", lambda e: e["digest"])
        got = met.select("tree", run.alias("digests"), F.explode(F.filter("run", lambda e: e["to"].isNotNull())).alias("e")).select("tree", "digests", "e.node", "e.digest", "e.to.*")
        grows = F.col("n") > width
        step = F.array(F.struct((F.col("node") % FANOUT).cast("int").alias("place"), F.col("digests").alias("run")))
        nodes = stored(got.select(
            "tree", "at", "n", F.when(grows, F.sha2(F.array_join("digests", ""), 256)).otherwise(F.col("digest")).alias("digest"),
            F.when(grows, F.concat("path", step)).otherwise(F.col("path")).alias("path"),
        ), "exchange")
        width *= FANOUT
    return nodes.select("tree", "at", F.col("digest").alias("root"), "path")


def build_manifest(docs: DataFrame, columns: Sequence[str], id_col: str = "doc_id", group_col: str = "source", keep: Sequence[str] = (), block: int = BLOCK) -> DataFrame:
    """One row per document: its id, ``leaf``, ``subroot`` (of its group), ``root`` and ``proof``, after the columns ``keep``.

    ``proof`` has for each level, from the leaf up, the document's own ``place``
    among the neighbours and the digests ``others`` of the rest, in order.
    ``block`` (a power of FANOUT) is the number of leaves that a task hashes at
    a time; it doesn't change the result.
    """
    kept = [f"keep{i}" for i in range(len(keep))]
    # the first letter puts the null group first; UTF-8 text sorts by its bytes
    tree = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))
    leaves = docs.select(tree.alias("tree"), F.col(id_col).alias("id"), row_digest([F.col(c) for c in columns]).alias("leaf"), *[F.col(c).alias(k) for c, k in zip(keep, kept)])
    leaves = _numbered(leaves, ["id", "leaf"]).withColumn("block", F.floor(F.col("at") / block))

    def block_root(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        top = _subtree(rows["digest"].to_pylist(), rows["n"][0].as_py(), block)[-1]
        return pa.table({"tree": rows["tree"][:1], "at": rows["block"][:1], "n": [-(-rows["n"][0].as_py() // block)], "digest": top})

    blocks = leaves.select("tree", "block", "at", "n", F.col("leaf").alias("digest")).groupBy("tree", "block").applyInArrow(block_root, "tree string, at bigint, n bigint, digest string")
    above = stored(_exchange(stored(blocks, "blocks")), "blocks_above")
    subroots = above.filter("at = 0").select(F.lit(0).alias("tree"), F.col("tree").alias("part"), F.col("root").alias("digest"))
    subroots = stored(_numbered(subroots, ["part"]), "subroots")
    top = _exchange(subroots.select("tree", "at", "n", "digest")).join(subroots.select("at", "part", F.col("digest").alias("subroot")), "at")
    top = stored(top.select(F.col("part").alias("tree"), "subroot", "root", F.col("path").alias("last")), "top")
    above = above.select("tree", F.col("at").alias("block"), "path").join(broadcast_if_small(top), "tree").select("tree", "block", "subroot", "root", F.concat("path", "last").alias("path"))

    out = f"id {leaves.schema['id'].dataType.simpleString()}, leaf string, subroot string, root string, proof array<struct<place:int,others:array<string>>>"
    out = ", ".join([f"{k} {leaves.schema[k].dataType.simpleString()}" for k in kept] + [out])

    def prove(rows: pa.Table, tops: pa.Table) -> pa.Table:
        rows = rows.sort_by("at")
        levels = _subtree(rows["leaf"].to_pylist(), rows["n"][0].as_py(), block)[:-1]
        upper = [{"place": s["place"], "others": s["run"][: s["place"]] + s["run"][s["place"] + 1 :]} for s in tops["path"][0].as_py()]
        proofs = []
        for i in range(len(rows)):
            proof = []
            for nodes in levels:
                first, place = i - i % FANOUT, i % FANOUT
                proof.append({"place": place, "others": nodes[first:i] + nodes[i + 1 : first + FANOUT]})
                i //= FANOUT
            proofs.append(proof + upper)
        same = {c: pa.chunked_array([pa.repeat(tops[c][0], len(rows))]) for c in ("subroot", "root")}
        kind = pa.list_(pa.struct([("place", pa.int32()), ("others", pa.list_(pa.string()))]))
        return pa.table({**{k: rows[k] for k in kept}, "id": rows["id"], "leaf": rows["leaf"], **same, "proof": pa.array(proofs, kind)})

    proven = leaves.groupBy("tree", "block").cogroup(above.groupBy("tree", "block")).applyInArrow(prove, out)
    return proven.toDF(*keep, id_col, "leaf", "subroot", "root", "proof")


def fold_proofs(manifest: DataFrame, leaf_col: str) -> DataFrame:
    """Add ``folded_root``, the root that the digests in ``leaf_col`` lead to by each row's proof, and ``verified``: whether it is the manifest's."""
    names = manifest.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            roots = []
            for node, proof in zip(batch.column(names.index(leaf_col)).to_pylist(), batch.column(names.index("proof")).to_pylist()):
                for step in proof:
                    node = hashlib.sha256("".join([*step["others"][: step["place"]], node, *step["others"][step["place"] :]]).encode()).hexdigest()
                roots.append(node)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(roots, pa.string())], names=[*names, "folded_root"])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in manifest.schema) + ", folded_root string"
    return manifest.mapInArrow(run, schema).withColumn("verified", F.col("folded_root") == F.col("root"))


def proof_digest(proof: Column) -> Column:
    """Hex SHA-256 of all siblings of a proof, level by level from the leaf up."""
    return F.sha2(F.array_join(F.flatten(F.transform(proof, lambda step: step["others"])), ""), 256)
