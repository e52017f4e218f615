"""Exact de-duplication: one row of every group of equal texts stays.

Texts are grouped by a 128-bit content hash and then compared byte for byte: the grouping
key is the hash together with the text, so two different texts with one hash stay apart.
Copies collapse inside each task before anything is shuffled, which keeps a text that
makes up a large share of the corpus from meeting in one place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from docnest.llm.text import lower_ascii, read_table, sha256_hex
from docnest.operators.materialize import materialize


def content_hash(text: Column) -> Column:
    """128-bit hash of a text, as 16 bytes."""
    return F.unhex(F.md5(text))


def _keyed(docs: DataFrame, id_col: str, text_col: str, normalise, hasher) -> DataFrame:
    text = F.coalesce(normalise(F.col(text_col)), F.lit(""))
    return docs.select(F.col(id_col).alias("id"), text.alias("text")).withColumn("hash", hasher(F.col("text")))


def _classes(keyed: DataFrame, keep: str) -> DataFrame:
    """One row per distinct text: its hash, the id that stays and how many rows hold it."""
    chosen = {"smallest": F.min, "largest": F.max}[keep]("id")
    return keyed.groupBy("hash", "text").agg(chosen.alias("keep_id"), F.count("*").alias("group_size"))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                     normalise: Callable[[Column], Column] = lower_ascii,
                     hasher: Callable[[Column], Column] = content_hash) -> DataFrame:
    """For every row: the id that stays for its text, the size of its group, whether it stays.

    Returns ``id_col``, keep_id, group_size, kept and text_sha256 (of the normalised text).
    A NULL text counts as empty. Exactly one row of each group is kept; where rows repeat
    both id and text, one of them. NULL ids lose to all others. Other columns are ignored
    and an empty table gives no rows.
    """
    keyed = _keyed(docs, id_col, text_col, normalise, hasher)
    classes = _classes(keyed, keep)
    groups = materialize(
        classes.groupBy("hash").agg(F.count("*").alias("texts"), F.first("keep_id").alias("keep_id"),
                                    F.first("group_size").alias("group_size")), "duplicate-groups")
    copy = F.row_number().over(Window.partitionBy("id", "hash", "sha").orderBy("id"))
    rows = keyed.select("id", "hash", sha256_hex(F.col("text")).alias("sha")).withColumn("copy", copy)
    found = rows.join(groups.where("texts = 1"), "hash")
    if not groups.where("texts > 1").isEmpty():
        found = found.unionByName(_collided(keyed, groups, keep), allowMissingColumns=True)
    return found.select(
        F.col("id").alias(id_col), "keep_id", "group_size",
        (F.col("id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
        F.col("sha").alias("text_sha256"))


def _collided(keyed: DataFrame, groups: DataFrame, keep: str) -> DataFrame:
    """Rows whose hash belongs to several texts, matched to their group by the text itself."""
    rows = keyed.join(groups.where("texts > 1").select("hash"), "hash", "left_semi")
    copy = F.row_number().over(Window.partitionBy("hash", "text", "id").orderBy("id"))
    return (rows.withColumn("copy", copy).join(_classes(rows, keep), ["hash", "text"])
            .select("hash", "id", sha256_hex(F.col("text")).alias("sha"), "copy", "keep_id", "group_size"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                          normalise: Callable[[Column], Column] = lower_ascii,
                          hasher: Callable[[Column], Column] = content_hash) -> DataFrame:
    """``docs`` with one whole row per distinct text, chosen as in :func:`duplicate_groups`."""
    keepers = (_classes(_keyed(docs, id_col, text_col, normalise, hasher), keep)
               .select(F.col("hash").alias("__hash"), F.col("keep_id").alias("__keep")))
    hashed = docs.withColumn("__hash", hasher(F.coalesce(normalise(F.col(text_col)), F.lit(""))))
    match = (hashed["__hash"] == keepers["__hash"]) & hashed[id_col].eqNullSafe(keepers["__keep"])
    return hashed.join(keepers, match, "left_semi").dropDuplicates(["__hash", id_col]).drop("__hash")


def exact_duplicates_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of equal texts in ``documents``; the largest doc_id of each stays."""
    return duplicate_groups(read_table(spark, tables_dir, "documents"), keep="largest")


EXACT_DUPLICATES_SQL = """
WITH rows AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS body
    FROM documents)
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM rows WINDOW same AS (PARTITION BY body)
"""
