"""Data-quality checks on the relational tables and the course collection.

The enrollments table enforces no key: rows repeat, pairs are re-sent with other dates,
and some rows name students or courses that do not exist. These jobs measure and
repair that: repeated pairs, a per-defect count, a cleaned enrollment table with the
dangling rows set aside, orphaned parents, instructor/course department mismatches and
stale stored counts in the course collection.

Aggregations by course are written so Spark's partial (map-side) aggregation runs before
the shuffle: a key holding a large share of the rows (course 1 holds about a tenth) is
collapsed within each task before it moves. Those by student and course, whose keys seldom
repeat, deal the rows by student first.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.functions import list_length
from docnest.operators import deal, sized_broadcast
from docnest.sources import read_collection, read_table, read_university


def _keys(df: DataFrame, key: str, marker: str) -> DataFrame:
    """Distinct non-NULL keys of a parent table with a match marker column."""
    return (df.select(key).where(F.col(key).isNotNull()).distinct()
            .withColumn(marker, F.lit(True)))


def stale_enrollment_totals(docs: DataFrame) -> DataFrame:
    """Documents whose stored TotalEnrollments differs from their list's length."""
    sized = docs.select("CourseID", "TotalEnrollments",
                        list_length().alias("num_students"))
    return (sized.where(~F.col("TotalEnrollments").eqNullSafe(F.col("num_students")))
            .withColumn("drift", (F.col("TotalEnrollments") - F.col("num_students")).cast("int")))


def duplicate_enrollments(enrollments: DataFrame) -> DataFrame:
    """Student-course pairs recorded more than once, with row count and date spread.

    Two grouping levels -- (pair, date) then pair -- replace a distinct-count plan. Both run
    where the rows have been dealt by student.
    """
    per_date = deal(enrollments, "StudentID").groupBy("StudentID", "CourseID", "EnrollmentDate").agg(
        F.count(F.lit(1)).alias("n"))
    per_pair = per_date.groupBy("StudentID", "CourseID").agg(
        F.sum("n").alias("row_count"),
        F.count("EnrollmentDate").alias("distinct_dates"),
        F.min("EnrollmentDate").alias("first_date"),
        F.max("EnrollmentDate").alias("last_date"))
    return per_pair.where(F.col("row_count") >= 2).select(
        "StudentID", "CourseID", F.col("row_count").cast("bigint").alias("row_count"),
        F.col("distinct_dates").cast("bigint").alias("distinct_dates"), "first_date", "last_date")


DEFAULT_TERM_START = _dt.date(2020, 1, 1)
DEFAULT_TERM_END = _dt.date(2024, 12, 31)


def enrollment_quality_report(enrollments: DataFrame, students: DataFrame, courses: DataFrame,
                              term_start: _dt.date = DEFAULT_TERM_START,
                              term_end: _dt.date = DEFAULT_TERM_END) -> DataFrame:
    """Rows per defect: unknown_student, unknown_course, null_date, out_of_term,
    repeated_row and repeated_pair. Exactly six rows.

    Rows are first reduced to distinct (student, course, date) with their multiplicity,
    then to pairs; the key checks join those reduced rows, so each enrollment is read
    once and the large joins see fewer rows.
    """
    date = F.col("EnrollmentDate")
    per_row = deal(enrollments, "StudentID").groupBy("StudentID", "CourseID", "EnrollmentDate").agg(
        F.count(F.lit(1)).alias("n"))
    per_pair = per_row.groupBy("StudentID", "CourseID").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.sum(F.when(date.isNull(), F.col("n")).otherwise(0)).alias("null_date"),
        F.sum(F.when((date < F.lit(term_start)) | (date > F.lit(term_end)), F.col("n"))
              .otherwise(0)).alias("out_of_term"))
    course_keys = sized_broadcast(_keys(courses, "CourseID", "__course_ok"))
    marked = (per_pair.join(_keys(students, "StudentID", "__student_ok"), "StudentID", "left")
              .join(course_keys, "CourseID", "left"))
    totals = marked.agg(
        F.sum(F.when(F.col("__student_ok").isNull(), F.col("rows")).otherwise(0)).alias("unknown_student"),
        F.sum(F.when(F.col("__course_ok").isNull(), F.col("rows")).otherwise(0)).alias("unknown_course"),
        F.sum("null_date").alias("null_date"),
        F.sum("out_of_term").alias("out_of_term"),
        (F.sum("rows") - F.sum("distinct_rows")).alias("repeated_row"),
        (F.sum("rows") - F.count(F.lit(1))).alias("repeated_pair"))
    issues = ["unknown_student", "unknown_course", "null_date", "out_of_term",
              "repeated_row", "repeated_pair"]
    stacked = ", ".join(f"'{i}', `{i}`" for i in issues)
    return totals.selectExpr(f"stack({len(issues)}, {stacked}) AS (issue, row_count)").select(
        "issue", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


def split_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame):
    """Split enrollments into (clean, quarantine).

    clean: one row per (StudentID, CourseID) whose student and course exist, with the
    earliest non-NULL date (NULL when all are NULL). quarantine: every row with an
    unknown student or course and its reason ('unknown_student', 'unknown_course' or
    both, comma separated).
    """
    student_keys = _keys(students, "StudentID", "__student_ok")
    course_keys = sized_broadcast(_keys(courses, "CourseID", "__course_ok"))
    pairs = deal(enrollments, "StudentID").groupBy("StudentID", "CourseID").agg(
        F.min("EnrollmentDate").alias("EnrollmentDate"))
    clean = (pairs.join(student_keys.drop("__student_ok"), "StudentID", "left_semi")
             .join(course_keys.drop("__course_ok"), "CourseID", "left_semi")
             .select("StudentID", "CourseID", "EnrollmentDate"))
    marked = (enrollments.join(student_keys, "StudentID", "left")
              .join(course_keys, "CourseID", "left"))
    reason = F.concat_ws(",",
                         F.when(F.col("__student_ok").isNull(), F.lit("unknown_student")),
                         F.when(F.col("__course_ok").isNull(), F.lit("unknown_course")))
    quarantine = (marked.where(F.col("__student_ok").isNull() | F.col("__course_ok").isNull())
                  .select("StudentID", "CourseID", "EnrollmentDate", reason.alias("reason")))
    return clean, quarantine


def quarantine_enrollments(enrollments: DataFrame, students: DataFrame, courses: DataFrame,
                           target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the clean enrollment table and the quarantine under ``target``; return the
    clean table read back."""
    clean, quarantine = split_enrollments(enrollments, students, courses)
    base = target.rstrip("/")
    quarantine.write.mode(mode).parquet(f"{base}/enrollments_quarantine")
    clean.write.mode(mode).parquet(f"{base}/enrollments_clean")
    spark = enrollments.sparkSession
    return spark.read.schema(clean.schema).parquet(f"{base}/enrollments_clean")


def courses_without_enrollments(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Courses no enrollment row refers to. Enrollment course ids are reduced to distinct
    values (map-side) before the anti join."""
    used = enrollments.select("CourseID").distinct()
    return courses.join(used, "CourseID", "left_anti").select("CourseID", "Name")


def students_without_enrollments(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Students with no enrollment row at all (an unknown course still counts)."""
    used = enrollments.select("StudentID").distinct()
    return students.join(used, "StudentID", "left_anti").select("StudentID", "Name", "DepartmentID")


def instructors_without_courses(instructors: DataFrame, courses: DataFrame) -> DataFrame:
    """Instructors whose id is the InstructorID of no course."""
    used = courses.select("InstructorID").where(F.col("InstructorID").isNotNull()).distinct()
    return instructors.join(used, "InstructorID", "left_anti").select(
        "InstructorID", "Name", "DepartmentID")


def instructor_department_mismatch(courses: DataFrame, instructors: DataFrame) -> DataFrame:
    """Courses whose known instructor's home department differs from the course's.

    NULL on exactly one side is a mismatch; NULL on both is not.
    """
    inst = instructors.select("InstructorID", F.col("DepartmentID").alias("instructor_department"))
    return (courses.select("CourseID", F.col("DepartmentID").alias("course_department"),
                           "InstructorID")
            .join(inst, "InstructorID", "inner")
            .where(~F.col("course_department").eqNullSafe(F.col("instructor_department")))
            .select("CourseID", "course_department", "InstructorID", "instructor_department"))


# Name checks: (issue, Spark predicate on the Name column). Patterns use explicit
# character classes so their meaning does not depend on locale or Unicode tables.
NAME_LONG = 100
NAME_ISSUES = (
    ("null_name", lambda n: n.isNull()),
    ("padded", lambda n: n.rlike("^[ \t]|[ \t]$")),
    ("double_space", lambda n: n.contains("  ")),
    ("shouting", lambda n: n.rlike("[A-Z]{2}") & ~n.rlike("[a-z]")),
    ("non_ascii", lambda n: n.rlike("[^\\x00-\\x7F]")),
    ("too_long", lambda n: F.length(n) > NAME_LONG),
)
NAMED_TABLES = ("departments", "instructors", "students", "courses")


def name_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """Names needing cleanup before they are copied into documents, per table and issue.

    One row per (table_name, issue) with the number of rows having it (0 included):
    NULL, leading or trailing blanks, a double space, all-capital ASCII text, non-ASCII
    characters, or more than NAME_LONG characters. The four tables are scanned once,
    as one union, for their Name column only.
    """
    named = None
    for name in NAMED_TABLES:
        part = tables[name].select(F.lit(name).alias("table_name"), F.col("Name"))
        named = part if named is None else named.unionByName(part)
    n = F.col("Name")
    counts = named.groupBy("table_name").agg(
        *[F.count_if(F.coalesce(test(n), F.lit(False))).alias(issue) for issue, test in NAME_ISSUES])
    stacked = ", ".join(f"'{issue}', `{issue}`" for issue, _ in NAME_ISSUES)
    per_issue = counts.selectExpr("table_name", f"stack({len(NAME_ISSUES)}, {stacked}) AS (issue, row_count)")
    every = named.sparkSession.createDataFrame(
        [(t, i) for t in NAMED_TABLES for i, _ in NAME_ISSUES], "table_name string, issue string")
    return (every.join(per_issue, ["table_name", "issue"], "left")
            .select("table_name", "issue", F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count")))


def collection_quality_report(docs: DataFrame) -> DataFrame:
    """Defects of the course collection, one row per issue with its count.

    documents and elements (totals); repeated_documents (documents beyond one per
    course); stale_totals (stored count differs from the list's length); empty_lists;
    unknown_student_elements (elements without a StudentID); null_date_elements; and
    repeated_student_elements (elements whose known student appears earlier in the same
    list). Element counts use array functions on each document, so nothing is exploded.
    """
    ids = F.col("EnrolledStudents.StudentID")
    known = F.filter(ids, lambda x: x.isNotNull())
    per_doc = docs.select(
        "CourseID",
        F.array_size("EnrolledStudents").alias("n"),
        F.col("TotalEnrollments"),
        F.size(F.filter(ids, lambda x: x.isNull())).alias("unknown"),
        F.size(F.filter(F.col("EnrolledStudents.EnrollmentDate"), lambda x: x.isNull())).alias("null_date"),
        (F.size(known) - F.size(F.array_distinct(known))).alias("repeated"))
    totals = per_doc.agg(
        F.count(F.lit(1)).alias("documents"),
        F.sum("n").alias("elements"),
        (F.count(F.lit(1)) - F.count_distinct("CourseID")).alias("repeated_documents"),
        F.count_if(~F.col("TotalEnrollments").eqNullSafe(F.col("n"))).alias("stale_totals"),
        F.count_if(F.col("n") == 0).alias("empty_lists"),
        F.sum("unknown").alias("unknown_student_elements"),
        F.sum("null_date").alias("null_date_elements"),
        F.sum("repeated").alias("repeated_student_elements"))
    issues = ["documents", "elements", "repeated_documents", "stale_totals", "empty_lists",
              "unknown_student_elements", "null_date_elements", "repeated_student_elements"]
    stacked = ", ".join(f"'{i}', `{i}`" for i in issues)
    return totals.selectExpr(f"stack({len(issues)}, {stacked}) AS (issue, row_count)").select(
        "issue", F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint").alias("row_count"))


# ---------------------------------------------------------------- jobs

def stale_enrollment_totals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stale_enrollment_totals(
        read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet"))


def name_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_quality_report(read_university(spark, tables_dir).as_dict())


def collection_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return collection_quality_report(
        read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet"))


def duplicate_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return duplicate_enrollments(read_table(spark, tables_dir, "enrollments"))


def enrollment_quality_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return enrollment_quality_report(t.enrollments, t.students, t.courses)


def quarantine_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from docnest.session import scratch_path

    t = read_university(spark, tables_dir)
    return quarantine_enrollments(t.enrollments, t.students, t.courses,
                                  scratch_path(spark, "quarantine_enrollments"))


def courses_without_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return courses_without_enrollments(t.courses, t.enrollments)


def students_without_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return students_without_enrollments(t.students, t.enrollments)


def instructors_without_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return instructors_without_courses(t.instructors, t.courses)


def instructor_department_mismatch_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return instructor_department_mismatch(t.courses, t.instructors)


STALE_ENROLLMENT_TOTALS_SQL = """
SELECT CourseID, TotalEnrollments, CAST(len(EnrolledStudents) AS INTEGER) AS num_students,
       CAST(TotalEnrollments - len(EnrolledStudents) AS INTEGER) AS drift
FROM course_docs WHERE TotalEnrollments IS DISTINCT FROM len(EnrolledStudents)
"""

DUPLICATE_ENROLLMENTS_SQL = """
SELECT StudentID, CourseID, COUNT(*) AS row_count, COUNT(DISTINCT EnrollmentDate) AS distinct_dates,
       MIN(EnrollmentDate) AS first_date, MAX(EnrollmentDate) AS last_date
FROM enrollments GROUP BY StudentID, CourseID HAVING COUNT(*) >= 2
"""

ENROLLMENT_QUALITY_REPORT_SQL = """
WITH e AS (SELECT * FROM enrollments)
SELECT 'unknown_student' AS issue,
       (SELECT COUNT(*) FROM e WHERE StudentID NOT IN (SELECT StudentID FROM students WHERE StudentID IS NOT NULL)) AS row_count
UNION ALL SELECT 'unknown_course',
       (SELECT COUNT(*) FROM e WHERE CourseID NOT IN (SELECT CourseID FROM courses WHERE CourseID IS NOT NULL))
UNION ALL SELECT 'null_date', (SELECT COUNT(*) FROM e WHERE EnrollmentDate IS NULL)
UNION ALL SELECT 'out_of_term',
       (SELECT COUNT(*) FROM e WHERE EnrollmentDate < DATE '2020-01-01' OR EnrollmentDate > DATE '2024-12-31')
UNION ALL SELECT 'repeated_row',
       (SELECT COUNT(*) FROM e) - (SELECT COUNT(*) FROM (SELECT DISTINCT StudentID, CourseID, EnrollmentDate FROM e))
UNION ALL SELECT 'repeated_pair',
       (SELECT COUNT(*) FROM e) - (SELECT COUNT(*) FROM (SELECT DISTINCT StudentID, CourseID FROM e))
"""

QUARANTINE_ENROLLMENTS_SQL = """
SELECT e.StudentID, e.CourseID, MIN(e.EnrollmentDate) AS EnrollmentDate
FROM enrollments e
WHERE EXISTS (SELECT 1 FROM students s WHERE s.StudentID = e.StudentID)
  AND EXISTS (SELECT 1 FROM courses c WHERE c.CourseID = e.CourseID)
GROUP BY e.StudentID, e.CourseID
"""

COURSES_WITHOUT_ENROLLMENTS_SQL = """
SELECT CourseID, Name FROM courses c
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.CourseID = c.CourseID)
"""

STUDENTS_WITHOUT_ENROLLMENTS_SQL = """
SELECT StudentID, Name, DepartmentID FROM students s
WHERE NOT EXISTS (SELECT 1 FROM enrollments e WHERE e.StudentID = s.StudentID)
"""

INSTRUCTORS_WITHOUT_COURSES_SQL = """
SELECT InstructorID, Name, DepartmentID FROM instructors i
WHERE NOT EXISTS (SELECT 1 FROM courses c WHERE c.InstructorID = i.InstructorID)
"""

INSTRUCTOR_DEPARTMENT_MISMATCH_SQL = """
SELECT c.CourseID, c.DepartmentID AS course_department, c.InstructorID,
       i.DepartmentID AS instructor_department
FROM courses c JOIN instructors i ON i.InstructorID = c.InstructorID
WHERE c.DepartmentID IS DISTINCT FROM i.DepartmentID
"""

NAME_QUALITY_REPORT_SQL = """
WITH named AS (
  SELECT 'departments' AS table_name, Name FROM departments
  UNION ALL SELECT 'instructors', Name FROM instructors
  UNION ALL SELECT 'students', Name FROM students
  UNION ALL SELECT 'courses', Name FROM courses
), flags AS (
  SELECT table_name,
         Name IS NULL AS null_name,
         COALESCE(regexp_matches(Name, '^[ \t]|[ \t]$'), false) AS padded,
         COALESCE(contains(Name, '  '), false) AS double_space,
         COALESCE(regexp_matches(Name, '[A-Z]{2}') AND NOT regexp_matches(Name, '[a-z]'), false) AS shouting,
         COALESCE(regexp_matches(Name, '[^\x00-\x7F]'), false) AS non_ascii,
         COALESCE(length(Name) > 100, false) AS too_long
  FROM named
)
SELECT table_name, issue, COUNT(*) FILTER (WHERE flag) AS row_count
FROM flags UNPIVOT (flag FOR issue IN (null_name, padded, double_space, shouting, non_ascii, too_long))
GROUP BY table_name, issue
"""

COLLECTION_QUALITY_REPORT_SQL = """
WITH d AS (
  SELECT CourseID, TotalEnrollments, len(EnrolledStudents) AS n,
         len(list_filter(EnrolledStudents, lambda x: x.StudentID IS NULL)) AS unknown,
         len(list_filter(EnrolledStudents, lambda x: x.EnrollmentDate IS NULL)) AS null_date,
         len(list_filter(EnrolledStudents, lambda x: x.StudentID IS NOT NULL))
           - len(list_distinct(list_transform(EnrolledStudents, lambda x: x.StudentID))) AS repeated
  FROM course_docs
)
SELECT 'documents' AS issue, COUNT(*) AS row_count FROM d
UNION ALL SELECT 'elements', SUM(n) FROM d
UNION ALL SELECT 'repeated_documents', COUNT(*) - COUNT(DISTINCT CourseID) FROM d
UNION ALL SELECT 'stale_totals', COUNT(*) FILTER (WHERE TotalEnrollments IS DISTINCT FROM n) FROM d
UNION ALL SELECT 'empty_lists', COUNT(*) FILTER (WHERE n = 0) FROM d
UNION ALL SELECT 'unknown_student_elements', SUM(unknown) FROM d
UNION ALL SELECT 'null_date_elements', SUM(null_date) FROM d
UNION ALL SELECT 'repeated_student_elements', SUM(repeated) FROM d
"""
