"""The prefixes that conversations share, as a tree of turns.

A node is a distinct sequence of first turns, and its members are the conversations that
start with it. Turns are laid out in columns, one per position, and one ROLLUP over these
columns counts the prefixes of every length together. A conversation longer than the
columns continues in further rows of them, keyed by the node that its previous row ended in.

Sums over a whole subtree need no walk up the tree. Every node is assigned to its member
with the smallest id, so a conversation answers for the end of its path only. A second
ROLLUP adds up what the members of each prefix answer for.

Turns enter as 128-bit digests. Only these, ids and text lengths are shuffled, once per
conversation and row of columns.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docnest.operators.materialize import materialize

# Positions in one row of turn columns.
COLUMNS = 8
# Conversation ids that agree above this many low bits are joined into one text before hashing.
ID_BITS = 12
# A parent of at least this share of all nodes is looked up by broadcast: there are at most as many as its inverse.
CROWDED = 1000


def _digest(*parts: Column) -> Column:
    return F.unhex(F.md5(F.concat(*parts)))


def _node_after(node: Column, turn_ids: Column) -> Column:
    """The node that turns lead to from ``node``."""
    return F.aggregate(turn_ids, node, lambda at, turn: _digest(at, turn))


def _paths(turns: DataFrame, conversations: DataFrame | None, columns: int) -> DataFrame:
    """Per conversation: id, length, the node it ends in and its rows of turns, each with the node before it."""
    role, text = (F.coalesce(F.col(name), F.lit("")) for name in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), _digest(F.octet_length(role).cast("string"), F.lit(":"), role, text).alias("id"),
                    F.octet_length(text).cast("long").alias("size"))
    listed = turns.where(F.col("conv_id").isNotNull()).select("conv_id", turn.alias("turn"))
    if conversations is not None:
        listed = listed.unionByName(conversations.select("conv_id").where(F.col("conv_id").isNotNull()), allowMissingColumns=True)
    whole = listed.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))  # drops the NULL turns
    root = _digest(F.lit(""))
    start = F.struct(root.alias("node"), F.array().cast(
        "array<struct<block:int,node:binary,ids:array<binary>,sizes:array<bigint>>>").alias("rows"))

    def advance(path: Column, block: Column) -> Column:
        own = F.slice("turns", block * columns + 1, F.lit(columns))
        row = F.struct(block.alias("block"), path["node"].alias("node"), own["id"].alias("ids"), own["size"].alias("sizes"))
        return F.struct(_node_after(path["node"], own["id"]).alias("node"), F.concat(path["rows"], F.array(row)).alias("rows"))

    blocks = F.sequence(F.lit(0), F.floor(F.greatest(F.size("turns") - 1, F.lit(0)) / columns).cast("int"))
    return whole.select("conv_id", F.size("turns").alias("length"), F.aggregate(blocks, start, advance).alias("path"))


def _rolled_up(rows: DataFrame, columns: int, sums: str = "") -> DataFrame:
    """Every prefix in ``rows`` with its depth, smallest member and number of members."""
    positions = ", ".join(f"t{i}" for i in range(1, columns + 1))
    grouped = rows.sparkSession.sql(
        f"""SELECT block, node AS start, array({positions}) AS ids, {columns} - bit_count(grouping_id()) AS level,
                   count(*) AS n_convs, max(length) AS longest, min(struct(conv_id, sizes)) AS first {sums}
            FROM {{rows}} GROUP BY block, node, ROLLUP({positions})""", rows=rows)
    # Below a conversation's end its columns are NULL; a further row starts below the node it continues.
    real = grouped.where(F.when(F.col("level") == 0, F.col("block") == 0).otherwise(F.get("ids", F.col("level") - 1).isNotNull()))
    before = _node_after(F.col("start"), F.slice("ids", F.lit(1), F.greatest(F.col("level") - 1, F.lit(0))))
    return (real.withColumn("parent", F.when(F.col("level") > 0, before))
            .withColumn("node", F.when(F.col("level") > 0, _digest(F.col("parent"), F.get("ids", F.col("level") - 1)))
                        .otherwise(F.col("start")))
            .withColumn("depth", (F.col("block") * columns + F.col("level")).cast("long"))
            .withColumn("conv_id", F.col("first.conv_id"))
            .withColumn("saved", (F.col("n_convs") - 1) * F.coalesce(F.get("first.sizes", F.col("level") - 1), F.lit(0)))
            .drop("block", "start", "ids", "level", "first"))


def _parent_ids(branches: DataFrame, nodes: DataFrame) -> DataFrame:
    """(node, parent_conv_id) for nodes whose smallest member is not their parent's.

    Parents with a large share of all nodes below them are few and are broadcast, so no
    task gathers their children.
    """
    total = nodes.count()
    known = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    crowded = F.broadcast(known.where(F.col("n_children") * CROWDED >= total))
    near = branches.join(crowded, "parent")
    far = branches.join(crowded, "parent", "left_anti").join(known, "parent")
    return near.unionByName(far).select("node", "parent_conv_id")


def ids_digests(ends: DataFrame) -> DataFrame:
    """(node, ends_sha256): SHA-256 of the ids of each node's conversations, ascending and comma-joined.

    Ids are first joined in stretches of at most 2**``ID_BITS``. One task then passes over the
    stretches of a node in order and keeps the state of the hash only.
    """
    ids = F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda i: i.cast("string")), ",")
    parts = ends.groupBy("node", F.shiftright("conv_id", ID_BITS).alias("part")).agg(ids.alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, state = None, None
        for batch in batches:
            done = []
            for current, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current == node:
                    state.update(b",")
                else:
                    if node is not None:
                        done.append((node, state.hexdigest()))
                    node, state = current, hashlib.sha256()
                state.update(ids.encode())
            if done:
                yield pa.record_batch([pa.array(column) for column in zip(*done)], ["node", "ends_sha256"])
        if node is not None:
            yield pa.record_batch([pa.array([node]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    return (parts.repartition("node").sortWithinPartitions("node", "part").select("node", "ids")
            .mapInArrow(run, "node binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, columns: int = COLUMNS) -> DataFrame:
    """One row for every distinct sequence of first turns, down from the empty one.

    ``turns`` has conv_id (an integer), turn, role and text. ``conversations`` may list further
    conv_ids, for conversations without turns. Returns conv_id (the smallest member), depth,
    parent_conv_id (that of the sequence one turn shorter), n_convs, n_children, n_leaves
    (sequences in the subtree that nothing continues), saved_tokens (bytes of text that the
    subtree holds once instead of once per member) and ends_sha256 (of the members that end
    here, see :func:`ids_digests`).

    Turns are ordered by number, NULL first, then role, then digest of the text; NULL roles and
    texts count as empty, and repeated rows are repeated turns. Rows without a conv_id are left
    out. Other columns are ignored, and no conversations give no rows. The digests of one
    conversation's turns are held by one task at a time, never its texts.
    """
    paths = materialize(_paths(turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text"),
                               conversations, columns), "conversation-paths")
    rows = paths.select("conv_id", "length", F.explode("path.rows").alias("row")).select(
        "conv_id", "length", "row.block", "row.node", "row.sizes",
        *[F.get("row.ids", F.lit(i)).alias(f"t{i + 1}") for i in range(columns)])

    shared = _rolled_up(rows, columns)
    answered = shared.groupBy("conv_id").agg(F.sum("saved").alias("own_saved"),
                                             F.max((F.col("longest") == F.col("depth")).cast("int")).alias("own_leaf"))
    weighed = rows.join(answered, "conv_id", "left").fillna(0, ["own_saved", "own_leaf"])
    nodes = materialize(_rolled_up(weighed, columns, ", sum(own_saved) AS answered, sum(own_leaf) AS n_leaves"), "trie-nodes")

    children = nodes.groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    path = Window.partitionBy("conv_id").orderBy("depth")
    above = F.coalesce(F.sum("saved").over(path.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    nodes = materialize(
        nodes.withColumn("saved_tokens", F.col("answered") - above).withColumn("same_parent", F.lag("depth").over(path).isNotNull())
        .join(children, "node", "left").fillna(0, ["n_children"]), "trie-nodes")
    branches = nodes.where(~F.col("same_parent") & F.col("parent").isNotNull()).select("node", "parent")
    return (nodes.join(_parent_ids(branches, nodes), "node", "left")
            .join(ids_digests(paths.select("path.node", "conv_id")), "node", "left")
            .select("conv_id", "depth", F.when(F.col("same_parent"), F.col("conv_id")).otherwise(F.col("parent_conv_id"))
                    .alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
