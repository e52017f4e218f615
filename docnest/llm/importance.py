"""Quality selection by importance resampling.

Two generative models over hashed character n-grams are fitted: one to documents labelled
as good, one to the whole corpus. A document's log importance weight is the log ratio of
its probabilities under both. It grows with the length of the text, so documents are compared
by the weight that a text of common length would have at their weight per n-gram. Adding
Gumbel noise and keeping the largest keys draws documents without replacement with chances
proportional to those weights.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.llm.grams import byte_grams, lots
from docnest.llm.text import read_table, text_version
from docnest.operators.lookup import sized_broadcast
from docnest.operators.materialize import materialize

GRAM_BYTES = 3
BUCKETS = 1 << 14
# Share of the labelled good documents that are not outliers.
ACCEPTED_SHARE = 0.999


def _gram_buckets(data: np.ndarray, bounds: np.ndarray, length: int, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Bucket of every n-gram that lies inside one text, and the row of that text."""
    grams = byte_grams(data, length)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    inside = row[:len(grams)] == row[length - 1:]
    return (grams[inside] & np.uint64(buckets - 1)).astype(np.int64), row[:len(grams)][inside]


def _count_grams(length: int, buckets: int):
    """For rows (text, target): n-gram counts by bucket, in all rows and in target rows."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        corpus, target = np.zeros(buckets, np.int64), np.zeros(buckets, np.int64)
        for batch in batches:
            chosen = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, data, bounds in lots(batch.column(0)):
                found, row = _gram_buckets(data, bounds, length, buckets)
                corpus += np.bincount(found, minlength=buckets)
                target += np.bincount(found[chosen[first + row]], minlength=buckets)
        yield pa.record_batch([pa.array(np.arange(buckets)), pa.array(corpus), pa.array(target)], ["bucket", "corpus", "target"])
    return run


def _log_ratio(counts: np.ndarray, corpus: np.ndarray) -> np.ndarray:
    """Per bucket, log of the smoothed target probability over the corpus probability."""
    smoothed = [(c + 1) / (c.sum() + len(c)) for c in (counts, corpus)]
    return np.log(smoothed[0]) - np.log(smoothed[1])


def importance_weights(docs: DataFrame, labelled: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       length: int = GRAM_BYTES, buckets: int = BUCKETS) -> DataFrame:
    """(id, version, n_grams, log_weight) for every row of ``docs``.

    ``version`` is a hash of the text and tells rows apart that repeat an id or have none.
    ``labelled`` has the ids of good documents, all of which the target model is fitted to.
    NULL texts and texts shorter than an n-gram have weight 0. Corpus counts cover every text.
    """
    good = (labelled.select(F.col(id_col).alias("__good")).where("__good IS NOT NULL").distinct()
            .withColumn("__target", F.lit(True)))
    rows = (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
            .join(sized_broadcast(good), F.col("id") == F.col("__good"), "left")
            .select("text", F.coalesce("__target", F.lit(False)).alias("target")))
    counts = (rows.mapInArrow(_count_grams(length, buckets), "bucket long, corpus long, target long")
              .groupBy("bucket").agg(F.sum("corpus"), F.sum("target")).orderBy("bucket").collect())
    corpus, target = (np.array([row[i] for row in counts], np.int64) for i in (1, 2))
    ratio = _log_ratio(target, corpus) if counts else np.zeros(buckets)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n, weight = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for first, data, bounds in lots(batch.column(1)):
                found, row = _gram_buckets(data, bounds, length, buckets)
                n[first:first + len(bounds) - 1] = np.bincount(row, minlength=len(bounds) - 1)
                weight[first:first + len(bounds) - 1] = np.bincount(row, ratio[found], minlength=len(bounds) - 1)
            yield pa.record_batch([batch.column(0), batch.column(2), pa.array(n), pa.array(weight)],
                                  ["id", "version", "n_grams", "log_weight"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"), text_version(text_col).alias("version"))
            .mapInArrow(score, f"id {id_type}, version long, n_grams long, log_weight double").withColumnRenamed("id", id_col))


def kth_largest(rows: DataFrame, column: str, k: int, bins: int = 4096) -> float:
    """The ``k``-th largest value of a column of finite doubles, found by narrowing a histogram.

    Each step counts the values in equal bins of the range that holds the answer, so the
    driver only ever sees ``bins`` counts.
    """
    low, high = rows.agg(F.min(column), F.max(column)).first()
    above = 0
    while low < high:
        width = (high - low) / bins
        if width == 0 or low + width == low:
            break
        place = F.least(F.floor((F.col(column) - low) / width), F.lit(bins - 1))
        counted = (rows.where(F.col(column).between(low, high)).groupBy(place.alias("bin"))
                   .agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
                   .orderBy(F.desc("bin")).collect())
        for row in counted:
            if above + row["n"] >= k:
                break
            above += row["n"]
        low, high = row["low"], row["high"]
    return high


def select_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   seed: int = 1, length: int = GRAM_BYTES, buckets: int = BUCKETS) -> DataFrame:
    """(id, n_grams, log_weight, key, selected) for every row of ``docs``.

    ``labels`` has columns ``id_col`` and quality (1 for good). The number of documents drawn
    is the number whose weight per n-gram lies near those of the good ones, outliers (beyond
    ACCEPTED_SHARE) and a margin included; which ones are drawn is decided by Gumbel top-k over
    the weight per n-gram times the median number of n-grams, so a text's length does not
    count. Noise comes from a hash of id, text and ``seed``, so reruns agree. Texts without
    n-grams have weight 0. Without labelled good documents nothing can be told apart and every
    document is selected.
    """
    return _draw(docs, labels, id_col, text_col, seed, length, buckets).drop("version")


def _draw(docs: DataFrame, labels: DataFrame, id_col: str, text_col: str, seed: int = 1, length: int = GRAM_BYTES,
          buckets: int = BUCKETS) -> DataFrame:
    """The rows of :func:`select_quality` with the version of their text."""
    good = labels.where(F.col("quality") == 1).select(id_col)
    noise = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), id_col, "version"), 11) + 0.5) / float(1 << 53)
    weights = materialize(importance_weights(docs, good, id_col, text_col, length, buckets), "importance")
    rate = F.col("log_weight") / F.greatest("n_grams", F.lit(1))
    common = weights.where("n_grams > 0").agg(F.percentile_approx("n_grams", 0.5, 10_000)).first()[0] or 1
    scored = weights.withColumn("key", rate * common - F.log(-F.log(noise)))
    spread = (scored.join(good.distinct(), id_col, "left_semi")
              .agg(F.percentile_approx(rate, [0.5, 1 - ACCEPTED_SHARE], 10_000)).first()[0])
    if not spread:
        return scored.withColumn("selected", F.lit(True))
    limit = 2 * spread[1] - spread[0]  # as far again below the outliers as these are below the middle
    drawn = scored.where(rate >= limit).count()
    return scored.withColumn("selected", F.col("key") >= kth_largest(scored, "key", drawn))


def keep_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The rows of ``docs`` that were drawn, told apart by id and text."""
    rejected = (_draw(docs, labels, id_col, text_col, **options).where("NOT selected")
                .select(F.col(id_col).alias("__id"), F.col("version").alias("__rejected")))
    rows = docs.withColumn("__version", text_version(text_col))
    match = rows[id_col].eqNullSafe(rejected["__id"]) & (rows["__version"] == rejected["__rejected"])
    return rows.join(rejected, match, "left_anti").drop("__version")


def quality_selection_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance weight, sampling key and outcome for all ``documents``."""
    return select_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
