"""Communities of students linked through shared courses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docnest.operators.components import bipartite_components
from docnest.sources import read_table


def enrollment_components(enrollments: DataFrame) -> DataFrame:
    """Per distinct StudentID, the smallest CourseID in its connected component of the
    student-course enrollment graph (unknown ids are nodes too; repeats do not matter)."""
    return bipartite_components(enrollments, "StudentID", "CourseID").select("StudentID", "component")


def enrollment_components_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return enrollment_components(read_table(spark, tables_dir, "enrollments"))
