"""Analytical queries over the course document collection and the student collection.

These are the collection queries: a course's roster as two parallel arrays, an
instructor's course sizes and their mean, a department's course names, distinct
students per department, the instructors who teach every core course of a department
(relational division) and the top-k courses by enrollment.

Course sizes are the nested list's length (``array_size``), not the stored
``TotalEnrollments``, which may be stale. Filters on CourseID, InstructorID and
DepartmentID are pushed into the collection scan, and only the array's length (or the
two projected fields) is read from the nested column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.functions import list_length
from docnest.operators import divide, top_k
from docnest.sources import read_collection, read_table


def course_roster(docs: DataFrame, course_id: int = 7) -> DataFrame:
    """Names and ages of a course's students as one row holding two parallel arrays.

    One row per document with that CourseID (a repeated document repeats the row);
    position i of both arrays is the same element, in stored order; NULL fields stay
    in place; an empty list gives two empty arrays; an unknown course gives no row.
    """
    return (docs.where(F.col("CourseID") == F.lit(course_id))
            .select(F.col("EnrolledStudents.Name").alias("Name"),
                    F.col("EnrolledStudents.Age").alias("Age")))


def instructor_course_sizes(docs: DataFrame, instructor_id: int = 1) -> DataFrame:
    """(CourseID, num_students) for each document taught by the instructor."""
    return (docs.where(F.col("InstructorID") == F.lit(instructor_id))
            .select("CourseID", list_length().alias("num_students")))


def instructor_avg_enrollment(docs: DataFrame, instructor_id: int = 1) -> DataFrame:
    """Mean course size over the instructor's documents: one row, NULL when there are none."""
    return (instructor_course_sizes(docs, instructor_id)
            .agg(F.avg("num_students").cast("double").alias("avg_students")))


def department_courses(docs: DataFrame, department_id: int = 1) -> DataFrame:
    """Names of the department's course documents, duplicates kept."""
    return docs.where(F.col("DepartmentID") == F.lit(department_id)).select("Name")


def students_per_department(students: DataFrame) -> DataFrame:
    """Distinct students per home department; NULL and unknown departments are groups too."""
    return students.groupBy("DepartmentID").agg(
        F.count_distinct("StudentID").alias("total_students"))


def core_courses(docs: DataFrame, department_name: str, course_type: str = "Core") -> DataFrame:
    """Documents whose CourseType and DepartmentName equal the parameters exactly."""
    return (docs.where((F.col("CourseType") == F.lit(course_type))
                       & (F.col("DepartmentName") == F.lit(department_name)))
            .select("CourseID", "Name", "InstructorID", "CourseType", "DepartmentName"))


def instructor_core_counts(docs: DataFrame, instructors: DataFrame, department_name: str,
                           course_type: str = "Core") -> DataFrame:
    """Per instructor teaching any selected course: distinct selected courses taught.

    The selected courses are reduced to distinct counts per instructor before the join,
    so the join only sees one row per instructor. Instructors missing from
    ``instructors`` are dropped; the name comes from ``instructors``.
    """
    core = core_courses(docs, department_name, course_type)
    counts = core.groupBy("InstructorID").agg(
        F.count_distinct("CourseID").alias("num_core_courses"))
    return (instructors.select("InstructorID", "Name")
            .join(counts, "InstructorID", "inner")
            .select("InstructorID", "Name", "num_core_courses"))


def instructors_covering_core(docs: DataFrame, instructors: DataFrame, department_name: str,
                              course_type: str = "Core") -> DataFrame:
    """Relational division: instructors who teach every selected course.

    Both sides count distinct CourseIDs, so repeated documents change nothing; with no
    selected course there is no row.
    """
    core = core_courses(docs, department_name, course_type)
    covering = divide(core, core, by=["InstructorID"], over="CourseID",
                      count_name="num_core_courses")
    return (instructors.select("InstructorID", "Name")
            .join(covering, "InstructorID", "inner")
            .select("InstructorID", "Name", "num_core_courses"))


def top_courses(docs: DataFrame, k: int = 10) -> DataFrame:
    """The k documents with the longest enrollment lists, ranked 1..k.

    Ordered by length descending, then CourseID, then Name. Only CourseID, Name and the
    array length are read; each task keeps its own k best before a single merge.
    """
    sized = docs.select("CourseID", "Name", list_length().alias("num_students"))
    best = top_k(sized, k, [F.col("num_students").desc(), F.col("CourseID").asc(),
                            F.col("Name").asc_nulls_last()])
    return best.select("rank", "CourseID", "Name", "num_students")


# ---------------------------------------------------------------- jobs

def _docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet")


def course_roster_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_roster(_docs(spark, tables_dir))


def instructor_course_sizes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instructor_course_sizes(_docs(spark, tables_dir))


def instructor_avg_enrollment_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instructor_avg_enrollment(_docs(spark, tables_dir))


def department_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_courses(_docs(spark, tables_dir))


def students_per_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_per_department(read_table(spark, tables_dir, "students"))


# The department whose core courses the division queries are run for by default.
DEFAULT_DEPARTMENT_NAME = "Molecular Systems"


def core_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return core_courses(_docs(spark, tables_dir), DEFAULT_DEPARTMENT_NAME)


def instructor_core_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instructor_core_counts(_docs(spark, tables_dir),
                                  read_table(spark, tables_dir, "instructors"),
                                  DEFAULT_DEPARTMENT_NAME)


def instructors_covering_core_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instructors_covering_core(_docs(spark, tables_dir),
                                     read_table(spark, tables_dir, "instructors"),
                                     DEFAULT_DEPARTMENT_NAME)


def top_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_courses(_docs(spark, tables_dir))


# SQL stating each query's answer with default parameters, over views named like the
# tables (course_docs being the course collection).
COURSE_ROSTER_SQL = """
SELECT list_transform(EnrolledStudents, lambda x: x.Name) AS Name,
       list_transform(EnrolledStudents, lambda x: x.Age) AS Age
FROM course_docs WHERE CourseID = 7
"""

INSTRUCTOR_COURSE_SIZES_SQL = """
SELECT CourseID, CAST(len(EnrolledStudents) AS INTEGER) AS num_students
FROM course_docs WHERE InstructorID = 1
"""

INSTRUCTOR_AVG_ENROLLMENT_SQL = """
SELECT AVG(len(EnrolledStudents))::DOUBLE AS avg_students FROM course_docs WHERE InstructorID = 1
"""

DEPARTMENT_COURSES_SQL = "SELECT Name FROM course_docs WHERE DepartmentID = 1"

STUDENTS_PER_DEPARTMENT_SQL = """
SELECT DepartmentID, COUNT(DISTINCT StudentID) AS total_students FROM students GROUP BY DepartmentID
"""

CORE_COURSES_SQL = """
SELECT CourseID, Name, InstructorID, CourseType, DepartmentName FROM course_docs
WHERE CourseType = 'Core' AND DepartmentName = 'Molecular Systems'
"""

INSTRUCTOR_CORE_COUNTS_SQL = """
SELECT i.InstructorID, i.Name, COUNT(DISTINCT c.CourseID) AS num_core_courses
FROM instructors i
JOIN course_docs c ON c.InstructorID = i.InstructorID
WHERE c.CourseType = 'Core' AND c.DepartmentName = 'Molecular Systems'
GROUP BY i.InstructorID, i.Name
"""

INSTRUCTORS_COVERING_CORE_SQL = """
WITH core AS (
  SELECT * FROM course_docs WHERE CourseType = 'Core' AND DepartmentName = 'Molecular Systems'
)
SELECT i.InstructorID, i.Name, COUNT(DISTINCT c.CourseID) AS num_core_courses
FROM instructors i JOIN core c ON c.InstructorID = i.InstructorID
GROUP BY i.InstructorID, i.Name
HAVING COUNT(DISTINCT c.CourseID) = (SELECT COUNT(DISTINCT CourseID) FROM core)
"""

TOP_COURSES_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY len(EnrolledStudents) DESC, CourseID, Name NULLS LAST)
            AS INTEGER) AS rank,
       CourseID, Name, CAST(len(EnrolledStudents) AS INTEGER) AS num_students
FROM course_docs
ORDER BY len(EnrolledStudents) DESC, CourseID, Name NULLS LAST
LIMIT 10
"""
