"""Removing lines that many documents share, such as menus, banners and licence notes.

Each document is split into lines, every line is normalised and hashed, and the documents
holding a hash are counted. Only hashes, ids and line positions are shuffled for that; a
line found everywhere is counted inside each task first. The texts themselves move once,
when each document meets the positions of its dropped lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.text import WHITESPACE, lower_ascii, read_table, sha256_hex


def _trimmed(line: Column) -> Column:
    return F.btrim(line, F.lit(WHITESPACE))


def _hashed(rows: DataFrame, min_chars: int, *columns: str) -> DataFrame:
    """Lines long enough to count, with a 128-bit hash of their key in two halves."""
    return rows.where(F.char_length("key") >= min_chars).select(
        *columns, F.xxhash64("key").alias("high"), F.xxhash64(F.lit("line"), "key").alias("low"))


def _kept_lines(lines: Column, dropped: Column, n_lines: Column) -> Column:
    """``lines`` without the sorted zero-based positions in ``dropped``, in linear time.

    Each gap between dropped positions becomes a run of true flags closed by one false.
    """
    gaps = F.arrays_zip(F.concat(F.array(F.lit(-1)), dropped).alias("before"),
                        F.concat(dropped, F.array(n_lines)).alias("at"))
    flags = F.flatten(F.transform(gaps, lambda gap: F.concat(
        F.array_repeat(F.lit(True), gap["at"] - gap["before"] - 1), F.array(F.lit(False)))))
    marked = F.filter(F.arrays_zip(lines.alias("line"), flags.alias("stays")), lambda x: x["stays"])
    return F.transform(marked, lambda x: x["line"])


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 40,
                        min_documents: int = 5) -> DataFrame:
    """``docs`` with its repeated lines removed, plus n_lines and n_dropped.

    A line's key is the line without white space at its ends and with A-Z lower-cased. A key
    of at least ``min_chars`` characters found in at least ``min_documents`` documents loses
    all its lines except those of the document with the largest id. The other lines stay as
    they are, joined by newlines. A NULL or empty text is one empty line and becomes empty.
    Every row is a document of its own when counting; other columns are passed on, and
    columns already called n_lines or n_dropped are replaced.
    """
    body = F.coalesce(F.col(text_col), F.lit(""))
    source = docs.select(F.col(id_col).alias("id"), F.xxhash64(body).alias("version"),
                         F.split(lower_ascii(body), "\n", -1).alias("lines"))
    keys = F.explode(F.array_distinct(F.transform("lines", _trimmed))).alias("key")
    frequent = (_hashed(source.select("id", keys), min_chars, "id").groupBy("high", "low")
                .agg(F.count("*").alias("documents"), F.max("id").alias("keeper"))
                .where(F.col("documents") >= min_documents))
    places = source.select("id", "version", F.posexplode("lines").alias("position", "line"))
    dropped = (_hashed(places.withColumn("key", _trimmed(F.col("line"))), min_chars, "id", "version", "position")
               .join(frequent, ["high", "low"]).where(~F.col("id").eqNullSafe(F.col("keeper")))
               .groupBy("id", "version").agg(F.array_sort(F.collect_set("position")).alias("__dropped"))
               .select(F.col("id").alias("__id"), F.col("version").alias("__version"), "__dropped"))
    whole = docs.withColumn(text_col, body).withColumn("__text_version", F.xxhash64(text_col))
    joined = whole.join(dropped, whole[id_col].eqNullSafe(dropped["__id"])
                        & (whole["__text_version"] == dropped["__version"]), "left")
    lines = F.split(text_col, "\n", -1)
    return (joined.withColumn("n_lines", F.size(lines).cast("long"))
            .withColumn("n_dropped", F.coalesce(F.size("__dropped"), F.lit(0)).cast("long"))
            .withColumn(text_col, F.when(F.col("__dropped").isNull(), F.col(text_col)).otherwise(
                F.array_join(_kept_lines(lines, F.col("__dropped"), F.size(lines)), "\n")))
            .drop("__text_version", "__id", "__version", "__dropped"))


def repeated_lines_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated lines leaves of every document."""
    cleaned = drop_repeated_lines(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    return cleaned.select("doc_id", "n_lines", "n_dropped", sha256_hex(F.col("text")).alias("kept_sha256"))


REPEATED_LINES_SQL = r"""
WITH lines AS (
    SELECT doc_id, unnest(string_split(coalesce(text, ''), chr(10))) AS line,
           generate_subscripts(string_split(coalesce(text, ''), chr(10)), 1) AS position
    FROM documents),
keyed AS (
    SELECT *, translate(trim(line, chr(32) || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines),
frequent AS (
    SELECT key, max(doc_id) AS keeper FROM keyed WHERE length(key) >= 40
    GROUP BY key HAVING count(DISTINCT doc_id) >= 5)
SELECT doc_id, count(*) AS n_lines,
       count(*) FILTER (keeper IS NOT NULL AND keeper <> doc_id) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position)
                       FILTER (keeper IS NULL OR keeper = doc_id), '')) AS kept_sha256
FROM keyed LEFT JOIN frequent USING (key) GROUP BY doc_id
"""
