"""Approximate statistics with bounded error, from mergeable sketches.

Distinct students per department use HyperLogLog++ (``approx_count_distinct``) and
course-size quantiles use Spark's quantile summary (``percentile_approx``); both are
aggregated partially within each task and merged after the shuffle, so no group's rows
ever meet in one place. Heavy-hitter shares are exact: per-course counts collapse to
one row per course within each task, which is already smaller than any sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.operators import sized_broadcast
from docnest.sources import read_university

# Relative standard deviation asked of HyperLogLog++; 5% is five of these.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most 1/QUANTILE_ACCURACY of the row count.
QUANTILE_ACCURACY = 10_000


def approx_students_per_department(enrollments: DataFrame, courses: DataFrame,
                                   rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct StudentIDs per course department (NULL department a group)."""
    dims = sized_broadcast(courses.select("CourseID", "DepartmentID"))
    return (enrollments.join(dims, "CourseID", "inner").groupBy("DepartmentID")
            .agg(F.approx_count_distinct("StudentID", rsd).cast("double").alias("approx_students")))


def approx_course_size_quantiles(enrollments: DataFrame,
                                 quantiles: tuple[float, ...] = (0.5, 0.9, 0.99),
                                 accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of per-course enrollment row counts: rows (q, value).

    Each reported value is an actual course's count within the summary's rank error.
    """
    sizes = enrollments.groupBy("CourseID").agg(F.count(F.lit(1)).alias("n"))
    qs = F.array(*[F.lit(float(q)) for q in quantiles])
    summary = sizes.agg(F.percentile_approx("n", qs, accuracy).alias("values"))
    return summary.select(F.posexplode("values").alias("i", "value")).select(
        F.element_at(qs, F.col("i") + 1).alias("q"), F.col("value").cast("bigint").alias("value"))


def approx_top_courses(enrollments: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Courses holding at least ``min_share`` of all enrollment rows, with their share.

    The total is a scalar subquery in the same plan; the per-course counts are exact.
    """
    total = enrollments.select(F.count(F.lit(1))).scalar()
    counts = enrollments.groupBy("CourseID").agg(F.count(F.lit(1)).alias("n"))
    return (counts.select("CourseID", (F.col("n") / total).cast("double").alias("approx_share"))
            .where(F.col("approx_share") >= F.lit(min_share)))


def approx_students_per_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return approx_students_per_department(t.enrollments, t.courses)


def approx_course_size_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_course_size_quantiles(read_university(spark, tables_dir).enrollments)


def approx_top_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_courses(read_university(spark, tables_dir).enrollments)


# The exact answer, which the heavy-hitter query returns (its shares are exact).
APPROX_TOP_COURSES_SQL = """
SELECT CourseID, COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM enrollments) AS approx_share
FROM enrollments GROUP BY CourseID
HAVING COUNT(*)::DOUBLE / (SELECT COUNT(*) FROM enrollments) >= 0.01
"""
