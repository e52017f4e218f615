"""The values copied into course documents: bringing them up to date, and turning them back into tables.

A migration copies course, department, instructor and student values into the course
collection, where they grow stale. ``refresh_embedded_copies`` updates them in place of a
whole new migration, and ``restore_university_tables`` rebuilds the relational tables from
the copies where the source database is gone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from docnest.operators import sized_broadcast
from docnest.operators.materialize import materialize
from docnest.plans.collections import DOC_COLUMNS, deduplicated_documents
from docnest.plans.migrate import named_courses, with_department_name
from docnest.schemas import COURSE_DOCUMENT, LOAD_ORDER
from docnest.session import scratch_path
from docnest.sources import read_collection, read_table, write_collection, write_tables

STUDENT_VALUES = ["Name", "Age", "DepartmentID", "DepartmentName"]
COURSE_VALUES = ["Name", "DepartmentID", "InstructorID", "CourseType"]


def _fingerprint(*columns: str) -> Column:
    """64-bit hash of values; the flags tell NULLs in different columns apart."""
    return F.xxhash64(*columns, *[F.col(c).isNull() for c in columns])


def _replaced(elements: str, changes: str) -> Column:
    """``elements`` with the student values of ``changes``, an array of (pos, student) ascending by pos.

    The changes are first spread out to one entry per position, so the work is linear in the
    length of the list however many elements change.
    """
    def spread(change: Column, i: Column) -> Column:
        last = F.coalesce(F.get(changes, i - 1)["pos"], F.lit(-1))
        return F.concat(F.array_repeat(F.lit(None), change["pos"] - last - 1), F.array(change["student"]))

    return F.zip_with(elements, F.flatten(F.transform(changes, spread)), lambda old, new: F.when(new.isNull(), old).otherwise(
        F.struct(old["StudentID"].alias("StudentID"), *[new[c].alias(c) for c in STUDENT_VALUES],
                 old["EnrollmentDate"].alias("EnrollmentDate"))))


def refreshed_documents(docs: DataFrame, courses: DataFrame, departments: DataFrame, instructors: DataFrame,
                        students: DataFrame) -> DataFrame:
    """``docs`` with every copied value as the tables have it now; repeated documents stay repeated.

    Course values come from the document's course, if that still exists, and the names from
    the resulting ids (NULL where none matches). Elements of known students take their current
    values; all others stay. Ids, dates, the order of elements and stored counts never change.

    Only ids and hashes of the copied values are shuffled for the comparison. Full values move
    for elements that changed, so refreshing an up-to-date collection moves next to nothing.
    """
    stored = materialize(docs.select(*DOC_COLUMNS, F.monotonically_increasing_id().alias("__doc")), "collection-to-refresh")
    elements = stored.select("__doc", F.posexplode("EnrolledStudents").alias("pos", "e")).select("__doc", "pos", "e.*")
    copied = elements.where(F.col("StudentID").isNotNull()).select(
        "__doc", "pos", "StudentID", _fingerprint(*STUDENT_VALUES).alias("copied"))
    current = with_department_name(students, departments).select(
        "StudentID", F.struct(*STUDENT_VALUES).alias("student"), _fingerprint(*STUDENT_VALUES).alias("current"))
    changes = (copied.join(current, "StudentID").where("copied <> current").groupBy("__doc")
               .agg(F.sort_array(F.collect_list(F.struct("pos", "student"))).alias("__changes")))
    lists = stored.join(changes, "__doc", "left").withColumn("EnrolledStudents", F.when(
        F.col("__changes").isNull(), F.col("EnrolledStudents")).otherwise(_replaced("EnrolledStudents", "__changes")))

    now = sized_broadcast(courses.select("CourseID", F.struct(*COURSE_VALUES).alias("__course")))
    updated = lists.join(now, "CourseID", "left").withColumns({
        c: F.when(F.col("__course").isNull(), F.col(c)).otherwise(F.col("__course")[c]) for c in COURSE_VALUES})
    return named_courses(updated.drop("DepartmentName", "InstructorName"), departments, instructors).select(*DOC_COLUMNS)


def refresh_embedded_copies(docs: DataFrame, courses: DataFrame, departments: DataFrame, instructors: DataFrame,
                            students: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the collection with all copied values brought up to date, and return it read back.

    With mode ``overwrite``, ``target`` may be the folder that ``docs`` was read from: the new
    documents are complete in the checkpoint folder before the old ones are replaced. See
    :func:`refreshed_documents` for what changes.
    """
    fresh = refreshed_documents(docs, courses, departments, instructors, students)
    if mode != "errorifexists":
        fresh = materialize(fresh, "refreshed-collection")
    write_collection(fresh, target, mode=mode)
    return read_collection(docs.sparkSession, target)


# ---------------------------------------------------------------- back to tables

def _one_copy(copies: DataFrame, key: str, *values: str) -> DataFrame:
    """One row per non-NULL ``key`` with one whole copy of ``values``, and whether copies differ."""
    copy = F.struct(*values)
    return (copies.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(copy).alias("copy"), F.max(copy).alias("other"))
            .select(key, "copy.*", (~F.col("copy").eqNullSafe(F.col("other"))).cast("bigint").alias("differs")))


def restored_tables(docs: DataFrame) -> dict[str, DataFrame]:
    """The five tables as the copies in ``docs`` tell them, one document per course.

    Departments, instructors and students carry a column ``differs``: 1 where an id has
    copies that are not alike. Instructors have no department in the collection.
    """
    elements = docs.select("CourseID", F.explode("EnrolledStudents").alias("e")).select("CourseID", "e.*")
    names = docs.select("DepartmentID", "DepartmentName").unionByName(elements.select("DepartmentID", "DepartmentName"))
    return {
        "departments": _one_copy(names.withColumnRenamed("DepartmentName", "Name"), "DepartmentID", "Name"),
        "instructors": _one_copy(docs.select("InstructorID", F.col("InstructorName").alias("Name")), "InstructorID", "Name")
        .withColumn("DepartmentID", F.lit(None).cast("bigint")),
        "students": _one_copy(elements, "StudentID", "Name", "Age", "DepartmentID"),
        "courses": docs.select("CourseID", *COURSE_VALUES),
        "enrollments": elements.where(F.col("StudentID").isNotNull()).select(
            "StudentID", "CourseID", F.col("EnrollmentDate").cast("date").alias("EnrollmentDate")),
    }


# Elements that name no student, kept beside the restored tables.
SKIPPED = "skipped_enrollments"


def restore_university_tables(docs: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Rebuild the five tables from the course collection under ``target``, parents before children.

    Of repeated documents the one that deduplication keeps is used. Where copies of a row
    differ, one whole copy is written. Elements without a StudentID cannot be enrollments;
    they go to ``skipped_enrollments`` with their course. Every foreign key that is not NULL
    has its row. Returns (table_name, row_count, conflicts, skipped), where conflicts counts
    the ids whose copies differ; all numbers are taken during the writes.
    """
    kept = materialize(deduplicated_documents(docs).select(*DOC_COLUMNS), "collection-to-restore")
    tables = restored_tables(kept)
    conflicts = {name: Observation() for name in ("departments", "instructors", "students")}
    for name, seen in conflicts.items():
        tables[name] = tables[name].observe(seen, F.sum("differs").alias("conflicts"))
    written = dict(write_tables(tables, target, mode=mode))
    skipped = Observation()
    (kept.select("CourseID", F.explode("EnrolledStudents").alias("e")).where("e.StudentID IS NULL").select("CourseID", "e.*")
     .observe(skipped, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(f"{target.rstrip('/')}/{SKIPPED}"))
    rows = [(name, written[name], (conflicts[name].get["conflicts"] or 0) if name in conflicts else 0,
             skipped.get["rows"] if name == "enrollments" else 0) for name in LOAD_ORDER]
    return docs.sparkSession.createDataFrame(rows, "table_name string, row_count bigint, conflicts bigint, skipped bigint")


# ---------------------------------------------------------------- jobs

def _course_docs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet", schema=COURSE_DOCUMENT)


def refresh_embedded_copies_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    tables = [read_table(spark, tables_dir, name) for name in ("courses", "departments", "instructors", "students")]
    return refresh_embedded_copies(_course_docs(spark, tables_dir), *tables, scratch_path(spark, "refreshed_collection"))


def restore_university_tables_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return restore_university_tables(_course_docs(spark, tables_dir), scratch_path(spark, "restored_tables"))


REFRESH_EMBEDDED_COPIES_SQL = """
WITH numbered AS (SELECT *, ROW_NUMBER() OVER () AS doc FROM course_docs),
elements AS (
  SELECT doc, UNNEST(EnrolledStudents) AS e, GENERATE_SUBSCRIPTS(EnrolledStudents, 1) AS pos FROM numbered
), refreshed AS (
  SELECT doc, list({'StudentID': e.StudentID, 'Name': CASE WHEN s.StudentID IS NULL THEN e.Name ELSE s.Name END,
                    'Age': CASE WHEN s.StudentID IS NULL THEN e.Age ELSE s.Age END,
                    'DepartmentID': CASE WHEN s.StudentID IS NULL THEN e.DepartmentID ELSE s.DepartmentID END,
                    'DepartmentName': CASE WHEN s.StudentID IS NULL THEN e.DepartmentName ELSE d.Name END,
                    'EnrollmentDate': e.EnrollmentDate} ORDER BY pos) AS elements
  FROM elements LEFT JOIN students s ON s.StudentID = e.StudentID LEFT JOIN departments d ON d.DepartmentID = s.DepartmentID
  GROUP BY doc
), current AS (
  SELECT n.doc, n.CourseID, CASE WHEN c.CourseID IS NULL THEN n.Name ELSE c.Name END AS Name,
         CASE WHEN c.CourseID IS NULL THEN n.DepartmentID ELSE c.DepartmentID END AS DepartmentID,
         CASE WHEN c.CourseID IS NULL THEN n.InstructorID ELSE c.InstructorID END AS InstructorID,
         CASE WHEN c.CourseID IS NULL THEN n.CourseType ELSE c.CourseType END AS CourseType, n.TotalEnrollments
  FROM numbered n LEFT JOIN courses c ON c.CourseID = n.CourseID
)
SELECT c.CourseID, c.Name, c.DepartmentID, d.Name AS DepartmentName, c.InstructorID, i.Name AS InstructorName, c.CourseType,
       COALESCE(r.elements, []) AS EnrolledStudents, c.TotalEnrollments
FROM current c LEFT JOIN refreshed r ON r.doc = c.doc LEFT JOIN departments d ON d.DepartmentID = c.DepartmentID
LEFT JOIN instructors i ON i.InstructorID = c.InstructorID
"""

RESTORE_UNIVERSITY_TABLES_SQL = """
WITH kept AS (
  SELECT * FROM course_docs QUALIFY ROW_NUMBER() OVER (
    PARTITION BY CourseID ORDER BY len(EnrolledStudents) DESC, TotalEnrollments DESC NULLS LAST, Name NULLS LAST,
    InstructorID NULLS LAST) = 1
), elements AS (SELECT UNNEST(EnrolledStudents) AS e FROM kept),
named AS (
  SELECT DepartmentID, DepartmentName FROM kept UNION ALL SELECT e.DepartmentID, e.DepartmentName FROM elements
), copies AS (
  SELECT 'departments' AS table_name, DepartmentID AS id, COUNT(DISTINCT {'n': DepartmentName}) AS n
  FROM named WHERE DepartmentID IS NOT NULL GROUP BY DepartmentID
  UNION ALL SELECT 'instructors', InstructorID, COUNT(DISTINCT {'n': InstructorName}) FROM kept
  WHERE InstructorID IS NOT NULL GROUP BY InstructorID
  UNION ALL SELECT 'students', e.StudentID, COUNT(DISTINCT {'n': e.Name, 'a': e.Age, 'd': e.DepartmentID}) FROM elements
  WHERE e.StudentID IS NOT NULL GROUP BY e.StudentID
)
SELECT table_name, COUNT(*) AS row_count, COUNT(*) FILTER (n > 1) AS conflicts, 0 AS skipped FROM copies GROUP BY table_name
UNION ALL SELECT 'courses', COUNT(*), 0, 0 FROM kept
UNION ALL SELECT 'enrollments', COUNT(*) FILTER (e.StudentID IS NOT NULL), 0, COUNT(*) FILTER (e.StudentID IS NULL) FROM elements
"""
