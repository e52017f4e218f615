"""A tamper-proof manifest of a dataset: one root digest, and a proof for every document.

Documents are the leaves of one hash tree per source, and the sources' roots are the leaves
of a last tree whose root stands for the dataset. Every node is the SHA-256 of up to
``FAN_OUT`` nodes below it, written in hexadecimal one after another. A document's proof
holds the other members of each run on its way up; hashing it with them again must give the
root.

Leaves get their places from one range sort, however large a source is. A superblock holds
the leaves below one node of a fixed height. The nodes above superblocks are few and are
reduced level by level. Each superblock then meets the runs it needs from there in one
cogrouped task, which reduces its leaves, joins the proofs and folds them.
"""

from __future__ import annotations

from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docnest.operators import sized_broadcast
from docnest.operators.materialize import materialize

FAN_OUT = 16
DIGEST = 64
DOCUMENT_COLUMNS = ("doc_id", "source", "lang", "n_chars", "text")
PROVEN = ("id string, leaf string, subroot string, root string, proof_sha256 string, folded_root string, "
          "verified boolean, proof string")


def leaf_digest(*columns: str) -> Column:
    """SHA-256 of a row: every value with its length in bytes before it, or a dash for NULL."""
    values = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-"))
                             for v in values]), 256)


def placed(rows: DataFrame, tree: str, *order: str) -> DataFrame:
    """``rows`` with their zero-based place in their tree and the tree's width (its rows).

    One range sort over all trees spreads a large tree over many tasks. Places follow from
    the number of rows that a tree has in earlier partitions.
    """
    ordered = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    stored = materialize(ordered.withColumn("at", F.monotonically_increasing_id()), "placed-rows")
    part = F.shiftright("at", 33).alias("part")
    spans = stored.groupBy(tree, part).agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    own = Window.partitionBy(tree)
    before = F.sum("rows").over(own.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    spans = materialize(spans.select(tree, "part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"),
                                     F.sum("rows").over(own).alias("width")), "placed-spans")
    return (stored.withColumn("part", part).join(sized_broadcast(spans), [tree, "part"])
            .withColumn("place", F.col("at") + F.col("shift")).drop("at", "part", "shift"))


def parents(nodes: DataFrame) -> DataFrame:
    """The next level up: tree, place, width, digest and the run of nodes it was made from.

    A tree that has come down to one node keeps it, and its run is NULL.
    """
    run = F.sort_array(F.collect_list(F.struct("place", "digest")))["digest"]
    return (nodes.groupBy("tree", "width", F.floor(F.col("place") / FAN_OUT).alias("place"))
            .agg(F.array_join(run, "").alias("joined"))
            .select("tree", "place", F.ceil(F.col("width") / FAN_OUT).alias("width"),
                    F.when(F.col("width") == 1, F.col("joined")).otherwise(F.sha2("joined", 256)).alias("digest"),
                    F.when(F.col("width") > 1, F.col("joined")).alias("run")))


def levels_above(nodes: DataFrame) -> list[DataFrame]:
    """``nodes`` and every level above them, until each tree has one node."""
    levels, widest = [nodes], nodes.agg(F.max("width")).first()[0] or 0
    while widest > 1:
        levels.append(materialize(parents(levels[-1]), "manifest-level"))
        widest = -(-widest // FAN_OUT)
    return levels


def with_paths(levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The lowest of ``levels`` with the runs and slots on each node's way up.

    ``tops`` holds, for every tree, what lies beyond its last node: runs, slots and further
    columns, which are handed down. A parent meets at most ``FAN_OUT`` children.
    """
    extra = [name for name in tops.columns if name not in ("tree", "runs", "slots")]
    above = levels[-1].select("tree", "place", "run").join(tops, "tree")
    for level in reversed(levels[:-1]):
        slot = F.pmod("place", F.lit(FAN_OUT)).cast("int")
        child = level.select("tree", F.col("place").alias("own_place"), F.col("run").alias("own_run"), slot.alias("slot"),
                             F.floor(F.col("place") / FAN_OUT).alias("place"))
        step = F.col("run").isNotNull()
        above = child.join(above, ["tree", "place"]).select(
            "tree", F.col("own_place").alias("place"), F.col("own_run").alias("run"),
            F.when(step, F.concat(F.array("run"), "runs")).otherwise(F.col("runs")).alias("runs"),
            F.when(step, F.concat(F.array("slot"), "slots")).otherwise(F.col("slots")).alias("slots"), *extra)
    return above.drop("run")


def _hashed(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def _siblings(run: str, slot: int) -> str:
    return run[:DIGEST * slot] + run[DIGEST * (slot + 1):]


def _prover(height: int, with_proof: bool):
    """The function that proves the leaves of one superblock, given what lies above it."""
    def prove(leaves: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        leaves, top = leaves.sort_values("place"), above.iloc[0]
        nodes, remaining, levels = list(leaves["digest"]), top["width"], []
        while remaining > 1 and len(levels) < height:
            levels.append(["".join(nodes[at:at + FAN_OUT]) for at in range(0, len(nodes), FAN_OUT)])
            nodes, remaining = [_hashed(run) for run in levels[-1]], -(-remaining // FAN_OUT)
        outer = list(zip(top["runs"], top["slots"]))
        rows = []
        for at, (doc_id, leaf, found) in enumerate(zip(leaves["id"], leaves["digest"], leaves["found"])):
            way, place = [], at
            for runs in levels:
                place, slot = divmod(place, FAN_OUT)
                way.append((runs[place], slot))
            way += outer
            folded = found
            for run, slot in way:
                folded = _hashed(run[:DIGEST * slot] + folded + run[DIGEST * (slot + 1):])
            proof = "".join(_siblings(run, slot) for run, slot in way)
            rows.append((doc_id, leaf, top["subroot"], top["root"], _hashed(proof), folded, folded == top["root"],
                         proof if with_proof else None))
        return pd.DataFrame(rows, columns=[field.split()[0] for field in PROVEN.split(", ")])

    return prove


def prove_documents(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source",
                    columns: tuple[str, ...] = DOCUMENT_COLUMNS, found: dict[str, str] | None = None, height: int = 3,
                    with_proof: bool = True) -> DataFrame:
    """For every row its leaf, its source's root, the dataset's root and a checked proof.

    Returns ``id_col``, leaf, subroot, root, proof (the siblings' digests, from the leaf up and
    left to right; NULL without ``with_proof``), proof_sha256, folded_root and verified.
    ``found`` names, for some of ``columns``, other columns that hold the value met today:
    the proof is then folded from these values, and fails where one differs.

    A source's leaves ascend by id, NULL first, then by digest, so repeated rows are leaves of
    their own. Sources ascend by their UTF-8 bytes, NULL first. A level with one node left is
    the root of its tree. An empty table gives no rows, and columns outside ``columns`` do not
    matter. A task holds at most ``FAN_OUT ** height`` leaves at a time.
    """
    source = F.col(source_col).cast("string")
    presented = leaf_digest(*[(found or {}).get(name, name) for name in columns])
    leaves = materialize(docs.select(F.coalesce(F.concat(F.lit("="), source), F.lit("")).alias("tree"),
                                     F.col(id_col).alias("id"), leaf_digest(*columns).alias("digest"),
                                     presented.alias("found")), "manifest-leaves")
    leaves = materialize(placed(leaves, "tree", "id", "digest"), "manifest-leaves")

    blocks = leaves.select("tree", "place", "width", "digest")
    for _ in range(height):
        blocks = parents(blocks)
    levels = levels_above(materialize(blocks, "manifest-level"))
    subroots = levels[-1].select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest")
    sources = levels_above(placed(subroots, "tree", "source").withColumn("run", F.lit(None).cast("string")))
    nothing = [F.array().cast("array<string>").alias("runs"), F.array().cast("array<int>").alias("slots")]
    roots = with_paths(sources, sources[-1].select("tree", *nothing, F.col("digest").alias("root")))
    tops = (sources[0].select("place", F.col("source").alias("tree"), F.col("digest").alias("subroot"))
            .join(roots.drop("tree"), "place").drop("place"))

    width = leaves.select("tree", "width").distinct()
    above = with_paths(levels, tops).withColumnRenamed("place", "block").join(width, "tree")
    below = leaves.select("tree", F.floor(F.col("place") / FAN_OUT ** height).alias("block"), "place",
                          F.col("id").cast("string").alias("id"), "digest", "found")
    proven = (below.groupBy("tree", "block").cogroup(above.groupBy("tree", "block"))
              .applyInPandas(_prover(height, with_proof), PROVEN))
    return proven.withColumn("id", F.col("id").cast(docs.schema[id_col].dataType)).withColumnRenamed("id", id_col)
