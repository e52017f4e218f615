"""Stored summaries of each course's students, to count the distinct students of any group of courses.

A summary holds the ``SIZE`` smallest of the students' 64-bit hashes. The smallest hashes of
several courses together are the smallest among their summaries, so summaries combine, and
take up later enrollments, exactly as if all rows had been summarised at once. A group with
fewer hashes than a summary holds is counted exactly. For larger ones, the rank of the last
hash tells how densely hashes lie: the relative standard error is 1 / sqrt(SIZE), 0.8 %.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.operators import sized_broadcast, top_k_per_group
from docnest.session import scratch_path
from docnest.sources import read_table

SIZE = 1 << 14
SUMMARY = "CourseID bigint, hashes array<bigint>"


def _smallest(hashes: DataFrame, group: str, size: int) -> DataFrame:
    """The ``size`` smallest distinct hashes of each group, ranked from 1. Tasks cut their own rows first."""
    return top_k_per_group(hashes.distinct(), size, [group], [F.col("hash").asc()])


def summarise_audiences(enrollments: DataFrame, earlier: DataFrame | None = None, size: int = SIZE) -> DataFrame:
    """(CourseID, hashes): one summary per course, of ``enrollments`` and the summaries in ``earlier``.

    Repeated rows do not matter; rows without a student or course are left out.
    """
    hashes = enrollments.dropna(subset=["StudentID", "CourseID"]).select("CourseID", F.xxhash64("StudentID").alias("hash"))
    if earlier is not None:
        hashes = hashes.unionByName(earlier.select("CourseID", F.explode("hashes").alias("hash")))
    return _smallest(hashes, "CourseID", size).groupBy("CourseID").agg(F.sort_array(F.collect_list("hash")).alias("hashes"))


def estimated_students(summaries: DataFrame, groups: DataFrame, group: str, size: int = SIZE) -> DataFrame:
    """(group, approx_students): distinct students over the courses that ``groups`` (group, CourseID) gives each group."""
    members = sized_broadcast(groups.select(group, "CourseID").dropna().distinct())
    hashes = summaries.join(members, "CourseID").select(group, F.explode("hashes").alias("hash"))
    last = F.max("hash").cast("double") + 2.0 ** 63 + 1  # position among all 2**64 hashes
    estimate = F.when(F.max("rank") < size, F.max("rank").cast("double")).otherwise((size - 1) * (2.0 ** 64 / last))
    return _smallest(hashes, group, size).groupBy(group).agg(estimate.alias("approx_students"))


def store_audiences(enrollments: DataFrame, target: str) -> DataFrame:
    """Write the summaries to ``target`` and return them read back."""
    summarise_audiences(enrollments).write.parquet(target)
    return enrollments.sparkSession.read.schema(SUMMARY).parquet(target)


# ---------------------------------------------------------------- jobs

def stored_course_audiences_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct students of each instructor's courses, from stored summaries alone."""
    summaries = store_audiences(read_table(spark, tables_dir, "enrollments"), scratch_path(spark, "course_audiences"))
    return estimated_students(summaries, read_table(spark, tables_dir, "courses"), "InstructorID")
