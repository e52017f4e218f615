"""Near-duplicate documents by SimHash, compared exactly.

A document's 64-bit fingerprint is a majority vote over the hashes of its word shingles.
Two fingerprints link when few of their bits differ. Fingerprints are compared in tiles
with numpy: exclusive-or, then a count of the bits set.

To keep the work far from quadratic, a tile holds only fingerprints that agree on some of
the blocks the 64 bits are cut into: with ``radius`` differing bits, at least
``blocks - radius`` blocks are untouched, so every link shows up in some tile. Inside a
tile rows are ordered by their number of set bits, and pieces whose counts differ by more
than the radius are skipped. Equal fingerprints are merged before any comparison, and a
tile reports the clusters it finds rather than its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.text import read_table, text_version
from docnest.operators.components import bipartite_components
from docnest.operators.lookup import bounded_broadcast
from docnest.operators.materialize import materialize

SEED = 42
# Hashes whose bits are counted at once, and rows of a tile compared at once.
VOTES = 1 << 15
PIECE = 1 << 10
# Stands for a NULL id where ids are compared.
LARGEST = np.iinfo(np.int64).max


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """Unsigned 64-bit fingerprint of a text; 0 for a text without words.

    A-Z are lower-cased, words are runs of anything but ASCII white space, and every
    shingle counts as often as it occurs. A text shorter than a shingle is one shingle.
    A bit is set if it is set in over half of the hashes.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    spaces = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    span = min(shingle_words, len(words))
    starts = np.concatenate(([0], spaces + 1))[:len(words) - span + 1].tolist()
    ends = np.concatenate((spaces, [len(joined)]))[span - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(64, np.int64)
    for at in range(0, len(starts), VOTES):
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[at:at + VOTES], ends[at:at + VOTES])], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(starts), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3) -> DataFrame:
    """(id, version, fingerprint) of every row; the fingerprint's bits are held in a signed long.

    ``version`` is a hash of the text and tells rows apart that repeat an id or have none.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.array([fingerprint(text.as_py(), shingle_words) for text in batch.column(1)], np.uint64)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(prints.view(np.int64))], ["id", "version", "fingerprint"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"),
                       text_version(text_col).alias("version"))
    return rows.mapInArrow(run, "id long, version long, fingerprint long")


def _tile_keys(fingerprint: Column, radius: int, shared_blocks: int) -> Column:
    """One key for each choice of ``shared_blocks`` blocks out of the 64 bits' blocks."""
    blocks = radius + shared_blocks
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    keys = []
    for i, chosen in enumerate(combinations(masks, shared_blocks)):
        mask = int(np.array(sum(chosen), np.uint64).view(np.int64))
        keys.append(F.struct(F.lit(i).alias("choice"), fingerprint.bitwiseAND(F.lit(mask)).alias("bits")))
    return F.array(*keys)


def cluster_tile(prints: np.ndarray, radius: int) -> np.ndarray:
    """For each fingerprint of a tile, the index of its cluster's first member.

    Clusters are the connected groups under "at most ``radius`` bits differ". Rows must be
    ordered by their number of set bits.
    """
    label = np.arange(len(prints))
    ones = np.bitwise_count(prints)
    for a in range(0, len(prints), PIECE):
        left = prints[a:a + PIECE]
        reach = np.searchsorted(ones, ones[a + len(left) - 1] + radius, side="right")
        for b in range(a, reach, PIECE):
            near = np.bitwise_count(left[:, None] ^ prints[None, b:min(b + PIECE, reach)]) <= radius
            if a == b:
                np.fill_diagonal(near, False)
            for i in np.flatnonzero(near.any(axis=1)):
                joined = np.unique(np.append(label[b + np.flatnonzero(near[i])], label[a + i]))
                if len(joined) > 1:
                    label[np.isin(label, joined)] = joined[0]
    return label


def _compare(radius: int):
    """Clusters of the tiles in rows sorted by (choice, bits, ones); a tile may span batches."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            if batch.num_rows == 0:
                continue
            held.append(batch)
            ends = _tile_ends(batch)
            if len(ends):  # everything before the last tile of this batch is complete
                table = pa.Table.from_batches(held)
                cut = table.num_rows - batch.num_rows + int(ends[-1])
                yield from _clusters(table.slice(0, cut), radius)
                held = table.slice(cut).to_batches()
            elif len(held) > 1 and _key(held[-2], -1) != _key(batch, 0):
                yield from _clusters(pa.Table.from_batches(held[:-1]), radius)
                held = held[-1:]
        if held:
            yield from _clusters(pa.Table.from_batches(held), radius)
    return run


def _key(batch: pa.RecordBatch, row: int) -> tuple:
    return batch.column("choice")[row].as_py(), batch.column("bits")[row].as_py()


def _tile_ends(rows) -> np.ndarray:
    """Positions at which a new tile begins, the first row left out."""
    choice, bits = rows.column("choice").to_numpy(), rows.column("bits").to_numpy()
    return np.flatnonzero((choice[1:] != choice[:-1]) | (bits[1:] != bits[:-1])) + 1


def _clusters(rows: pa.Table, radius: int) -> Iterator[pa.RecordBatch]:
    rows = rows.combine_chunks()
    signed = rows.column("fingerprint").to_numpy()
    prints, hub = signed.view(np.uint64), signed.copy()
    linked = np.zeros(len(signed), bool)
    edges = np.concatenate(([0], _tile_ends(rows), [len(signed)]))
    shared = np.flatnonzero(np.diff(edges) > 1)
    for a, b in zip(edges[shared], edges[shared + 1]):
        label = cluster_tile(prints[a:b], radius)
        smallest = np.full(b - a, LARGEST)
        np.minimum.at(smallest, label, signed[a:b])
        hub[a:b] = smallest[label]
        linked[a:b] = np.bincount(label, minlength=b - a)[label] > 1
    if linked.any():
        yield pa.record_batch([pa.array(signed[linked]), pa.array(hub[linked])], ["fingerprint", "hub"])


def _first_rows(prints: DataFrame, radius: int = 3, shared_blocks: int = 2) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The first row, by id and then version, of every fingerprint and of every group of linked ones.

    Returns (fingerprint, id, version) of all fingerprints, (fingerprint, group) of those that
    link to others, and (group, id, version). Groups are named by a fingerprint, since ids may
    repeat or be missing.
    """
    first = F.min(F.struct("id", "version")).alias("first")
    distinct = materialize(prints.withColumn("id", F.coalesce("id", F.lit(LARGEST))).groupBy("fingerprint").agg(first)
                           .select("fingerprint", "first.*"), "distinct-fingerprints")
    tiles = (distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"),
                             F.explode(_tile_keys(F.col("fingerprint"), radius, shared_blocks)).alias("tile"))
             .select("tile.*", "ones", "fingerprint")
             .repartition("choice", "bits").sortWithinPartitions("choice", "bits", "ones"))
    links = tiles.mapInArrow(_compare(radius), "fingerprint long, hub long")
    linked = bipartite_components(links, "fingerprint", "hub", "group")
    groups = materialize(distinct.join(linked, "fingerprint").groupBy("group").agg(first).select("group", "first.*"), "linked-groups")
    return distinct, linked, groups


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                          radius: int = 3, shared_blocks: int = 2) -> DataFrame:
    """(id, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id that can be reached over links, the document's own
    included; two documents link when at most ``radius`` bits of their fingerprints differ.
    NULL, empty and blank texts have fingerprint 0 and link like any other. Rows repeating
    an id are documents of their own. Ids are whole numbers; a NULL id counts as the
    largest, and a group without any other has component_id NULL. More ``shared_blocks``
    make more but much smaller tiles; results are the same.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct, linked, groups = _first_rows(prints, radius, shared_blocks)
    reached = groups.select("group", F.col("id").alias("linked_id"))
    components = (distinct.join(linked.join(bounded_broadcast(reached, reached.count()), "group"), "fingerprint", "left")
                  .select("fingerprint", F.nullif(F.coalesce("linked_id", "id"), F.lit(LARGEST)).alias("component_id")))
    return prints.join(components, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                         **options) -> DataFrame:
    """``docs`` with one row, the one with the smallest id, of each near-duplicate group.

    Rows are told apart by id and text, so groups may share an id or have none.
    """
    prints = materialize(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    distinct, linked, groups = _first_rows(prints, **options)
    keepers = (distinct.join(linked, "fingerprint", "left_anti").select("id", "version")
               .unionByName(groups.select("id", "version")).withColumnsRenamed({"id": "__keep_id", "version": "__keep_version"}))
    rows = docs.withColumns({"__id": F.coalesce(F.col(id_col).cast("long"), F.lit(LARGEST)), "__version": text_version(text_col)})
    match = (rows["__id"] == keepers["__keep_id"]) & (rows["__version"] == keepers["__keep_version"])
    return rows.join(keepers, match, "left_semi").dropDuplicates(["__id", "__version"]).drop("__id", "__version")


def near_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``, fingerprints in hexadecimal."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))
