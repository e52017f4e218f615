"""A layout of the course collection in which lookups by any of several keys skip files.

Sorting by one key after the other serves the first key only. Here each key is cut into
ranges that hold equally many documents, and documents are sorted by the bits of their range
numbers taken in turn (a Z-order curve). Documents that lie close in all keys share a file,
so the smallest and largest value that Parquet keeps for each file are tight for every key.
With n files a lookup by one of k keys reads about n ** (1 - 1/k) of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.plans.collections import scan_collection
from docnest.session import scratch_path
from docnest.sources import read_collection

LOOKUP_KEYS = ("CourseID", "InstructorID", "DepartmentID")
# Every key is cut into 2**BITS ranges.
BITS = 8


def interleaved(ranges: list[Column], bits: int = BITS) -> Column:
    """One number from the lowest ``bits`` bits of several, highest first and one of each in turn."""
    place = F.lit(0).cast("long")
    for bit in range(bits):
        for at, number in enumerate(ranges):
            own = F.shiftright(number.cast("long"), bit).bitwiseAND(F.lit(1))
            place = place.bitwiseOR(F.shiftleft(own, bit * len(ranges) + at))
    return place


def curve_position(docs: DataFrame, keys: tuple[str, ...] = LOOKUP_KEYS, bits: int = BITS) -> Column:
    """Where a document lies on the curve through ``keys``. NULL keys lie before all others.

    One pass over the keys estimates the limits of the ranges.
    """
    parts = [i / 2 ** bits for i in range(1, 2 ** bits)]
    limits = docs.agg(*[F.approx_percentile(key, parts, 10_000).alias(key) for key in keys]).first()

    def range_of(key: str) -> Column:
        known = F.lit(sorted(set(limits[key] or []))).cast("array<bigint>")
        weights = F.lit([(limits[key] or []).count(value) for value in sorted(set(limits[key] or []))]).cast("array<int>")
        passed = F.zip_with(known, weights, lambda value, n: F.when(value < F.col(key), n).otherwise(0))
        return F.aggregate(passed, F.lit(0), lambda total, n: total + n)

    return interleaved([range_of(key) for key in keys], bits)


def multi_key_collection(docs: DataFrame, target: str, keys: tuple[str, ...] = LOOKUP_KEYS,
                         files: int | None = None, mode: str = "errorifexists") -> DataFrame:
    """Rewrite the collection so that lookups by each of ``keys`` alone skip most files.

    Contents stay as they are. ``files`` sets how many are written at most; they then hold
    whole cells of the curve, which keeps their spans narrow. By default adaptive execution
    sizes them. Returns the collection read back from ``target``.
    """
    placed = docs.withColumn("__place", curve_position(docs, keys))
    if files:
        finer = max(0, BITS * len(keys) - (files - 1).bit_length())
        ranged = placed.repartitionByRange(files, F.shiftright("__place", finer))
    else:
        ranged = placed.repartitionByRange("__place")
    ranged.sortWithinPartitions("__place", *keys).drop("__place").write.mode(mode).parquet(target)
    return read_collection(docs.sparkSession, target, collection="courses")


# ---------------------------------------------------------------- jobs

def multi_key_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return multi_key_collection(scan_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet"),
                                scratch_path(spark, "multi_key_collection"))


MULTI_KEY_COLLECTION_SQL = "SELECT * FROM course_docs"
