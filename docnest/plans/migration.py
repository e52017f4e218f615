"""Whole-migration jobs: validate, write the four collections, report.

``migrate_university`` is all-or-nothing: it validates keys first and writes nothing
if any primary key repeats or any checked reference is broken. ``migrate_with_quarantine``
writes the valid part and sets broken rows aside with their reasons, and
``migrate_to_document_store`` does so in a store that limits the size of a document.

Every run writes to a folder of its own and records each finished output
in a small append-only commit log; one last row publishes the run as a whole. Readers go
through ``read_published``, which resolves the run published last, so they see all of
a migration or nothing of it. A run that was interrupted is resumed by passing its id
again: finished outputs are kept and the others rewritten. A new id starts afresh from
the tables as they are now. A document store other than a folder has one state only: there,
collections are replaced one after another.

``course_analytics_report`` runs the six collection queries, writes each result to its
own folder and reports their row counts, observed during the writes.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docnest.operators import dangling, raise_if_any
from docnest.plans import analytics
from docnest.plans.migrate import (
    broken_course_references,
    course_documents_unchecked,
    course_parts,
    department_documents,
    instructor_documents,
    oversized_lists,
    student_documents_unchecked,
    validation_problems,
)
from docnest.schemas import BUCKETED_COURSE_DOCUMENT, COLLECTIONS, COURSE_DOCUMENT, COURSE_PART, LOAD_ORDER
from docnest.session import scratch_path
from docnest.sources import University, read_collection, read_table, read_university, write_collection

COLLECTION_ORDER = ("departments", "instructors", "students", "courses")
QUARANTINE = "quarantine"
COMMIT_LOG = "_commits"
QUARANTINE_SCHEMA = "collection string, row_id bigint, reason string, record string"
# The log's entry for a run whose outputs are all complete.
PUBLISHED = "_published"
COMMIT_SCHEMA = "run string, output string, documents bigint, committed_at timestamp"


def _write_counted(df: DataFrame, location: str, mode: str, fmt: str, collection: str,
                   options: dict | None = None) -> int:
    obs = Observation()
    write_collection(df.observe(obs, F.count(F.lit(1)).alias("documents")), location,
                     mode=mode, fmt=fmt, collection=collection, options=options)
    return int(obs.get.get("documents", 0))


def migrate_university(tables: University, target: str, mode: str = "errorifexists",
                       fmt: str = "parquet", max_list_length: int | None = None,
                       options: dict | None = None, bucket_size: int | None = None) -> DataFrame:
    """Validate, then write departments, instructors, students and courses collections.

    Fails, writing nothing, if a migration is published under ``target`` already (unless
    ``mode`` is ``overwrite``), or with the offending keys if a primary key repeats or a
    student's department or a course's department or instructor is NULL or unknown.
    With ``max_list_length``, a course with more enrollments than a document may hold
    also aborts the migration before writing. With ``bucket_size``, such a course is instead
    spread over several documents of about that many enrollments. The collections appear
    together once all are written (see the module notes); read them with
    :func:`read_published`. With a document-store ``fmt``, each is written under its own name
    and ``options`` go to the connector. Returns (collection, documents written).
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError(f"mode must be errorifexists or overwrite, not {mode!r}")
    t = tables.as_dict()
    raise_if_any(validation_problems(t), "migration aborted before writing")
    if max_list_length is not None:
        raise_if_any(oversized_lists(tables.courses, tables.enrollments, max_list_length),
                     f"migration aborted: courses with more than {max_list_length} enrollments")
    spark = tables.departments.sparkSession
    if mode == "errorifexists" and latest_run(spark, target) is not None:
        raise FileExistsError(f"a migration is published under {target}; nothing was written")
    outputs = {
        "departments": lambda: department_documents(tables.departments),
        "instructors": lambda: instructor_documents(tables.instructors),
        "students": lambda: student_documents_unchecked(tables.students, tables.departments),
        "courses": lambda: course_documents_unchecked(tables.courses, tables.departments, tables.instructors,
                                                      tables.enrollments, tables.students, bucket_size),
    }
    run = uuid.uuid4().hex
    publish(spark, outputs, target, run, fmt, options)
    return (_log(spark, target).where((F.col("run") == run) & (F.col("output") != PUBLISHED))
            .select(F.col("output").alias("collection"), "documents"))


def quarantined_rows(tables: University) -> DataFrame:
    """Students and courses with broken keys: one row each with every reason and the
    original record as JSON."""
    students = (dangling(tables.students, tables.departments, "DepartmentID")
                .select(F.lit("students").alias("collection"), F.col("StudentID").alias("row_id"),
                        F.when(F.col("DepartmentID").isNull(), "DepartmentID is NULL")
                        .otherwise("DepartmentID unknown").alias("reason"),
                        F.to_json(F.struct(*tables.students.columns)).alias("record")))
    refs = broken_course_references(tables.courses, tables.departments, tables.instructors)
    reasons = (refs.groupBy("row_id").agg(F.array_join(F.sort_array(F.collect_list(
        F.concat(F.col("column_name"),
                 F.when(F.col("missing_key").isNull(), F.lit(" is NULL"))
                 .otherwise(F.lit(" unknown"))))), "; ").alias("reason")))
    courses = (tables.courses.join(reasons, tables.courses["CourseID"] == reasons["row_id"])
               .select(F.lit("courses").alias("collection"), "row_id", "reason",
                       F.to_json(F.struct(*tables.courses.columns)).alias("record")))
    return students.unionByName(courses)


def _valid_parts(tables: University):
    bad_students = dangling(tables.students, tables.departments, "DepartmentID").select("StudentID")
    students = tables.students.join(bad_students, "StudentID", "left_anti")
    bad_courses = broken_course_references(tables.courses, tables.departments,
                                           tables.instructors).select(F.col("row_id").alias("CourseID"))
    courses = tables.courses.join(bad_courses, "CourseID", "left_anti")
    return students, courses


def migrate_valid_subset(tables: University, target: str, fmt: str = "parquet",
                         options: dict | None = None, bucket_size: int | None = None) -> DataFrame:
    """Run the all-or-nothing migration over the students and courses whose keys are valid,
    and return the course documents read back from ``target``.

    Enrollments stay whole: one of a student left out keeps only its date. ``bucket_size``
    bounds the documents as in :func:`migrate_university`.
    """
    students, courses = _valid_parts(tables)
    migrate_university(replace(tables, students=students, courses=courses), target, fmt=fmt, options=options,
                       bucket_size=bucket_size)
    return read_published(tables.departments.sparkSession, target, "courses", fmt, options=options,
                          schema=COURSE_DOCUMENT if bucket_size is None else BUCKETED_COURSE_DOCUMENT)


def _log(spark: SparkSession, target: str) -> DataFrame:
    path = f"{target.rstrip('/')}/{COMMIT_LOG}"
    # Creates an empty log on first use; save mode "ignore" leaves an existing one alone.
    spark.createDataFrame([], COMMIT_SCHEMA).write.mode("ignore").parquet(path)
    return spark.read.schema(COMMIT_SCHEMA).parquet(path)


def run_folder(target: str, run: str) -> str:
    """Where the outputs of one run lie."""
    return f"{target.rstrip('/')}/runs/{run}"


def commit_output(spark: SparkSession, target: str, run: str, output: str, documents: int) -> None:
    """Append one row recording ``output`` of a run as completely written."""
    row = spark.range(1).select(F.lit(run).alias("run"), F.lit(output).alias("output"),
                                F.lit(documents).cast("bigint").alias("documents"),
                                F.current_timestamp().alias("committed_at"))
    row.write.mode("append").parquet(f"{target.rstrip('/')}/{COMMIT_LOG}")


def latest_run(spark: SparkSession, target: str) -> str | None:
    """Id of the run published last under ``target``, or None."""
    return _log(spark, target).where(F.col("output") == PUBLISHED).agg(F.max_by("run", "committed_at")).first()[0]


def published_run(spark: SparkSession, target: str) -> str:
    """Id of the run published last under ``target``; fails if there is none."""
    latest = latest_run(spark, target)
    if latest is None:
        raise FileNotFoundError(f"no complete migration under {target}")
    return latest


def read_published(spark: SparkSession, target: str, collection: str, fmt: str = "parquet",
                   run: str | None = None, options: dict | None = None, name: str | None = None,
                   schema: StructType | None = None) -> DataFrame:
    """A collection as the last published migration left it.

    ``run`` may pass the id of the run if it is known, ``name`` the name that the collection
    was stored under, and ``schema`` its schema where that is not the usual one. In a document
    store a collection has one state only, the one written last; ``options`` go to the connector.
    """
    folder = run_folder(target, run or published_run(spark, target))
    if schema is None:
        schema = StructType.fromDDL(QUARANTINE_SCHEMA) if collection == QUARANTINE else COLLECTIONS[collection]
    name = name or collection
    return read_collection(spark, f"{folder}/{name}", collection=name, fmt=fmt, schema=schema, options=options)


def publish(spark: SparkSession, outputs: dict[str, Callable[[], DataFrame]], target: str, run: str,
            fmt: str = "parquet", options: dict | None = None, names: dict[str, str] | None = None) -> None:
    """Write the outputs of a run, skipping those it has finished before, then publish it as a whole.

    ``names`` gives the names that outputs are stored under where they differ from their own.
    """
    done = {row.output for row in _log(spark, target).where(F.col("run") == run).select("output").distinct().collect()}
    commit_lock = threading.Lock()

    def write(output: str) -> None:
        name = (names or {}).get(output, output)
        documents = _write_counted(outputs[output](), f"{run_folder(target, run)}/{name}", "overwrite", fmt, name, options)
        with commit_lock:
            commit_output(spark, target, run, output, documents)

    # The outputs are independent, so their jobs run side by side; commits to the shared
    # log are serialised, because concurrent appends to one folder can collide.
    pending = [output for output in outputs if output not in done]
    with ThreadPoolExecutor(max_workers=max(1, len(pending))) as pool:
        for future in [pool.submit(write, output) for output in pending]:
            future.result()
    if PUBLISHED not in done:
        commit_output(spark, target, run, PUBLISHED, 0)


def _valid_outputs(tables: University, course_builder: Callable[..., DataFrame], *limits) -> dict[str, Callable[[], DataFrame]]:
    """What a migration with quarantine writes; ``course_builder`` makes the course documents."""
    students, courses = _valid_parts(tables)
    return {
        "departments": lambda: department_documents(tables.departments),
        "instructors": lambda: instructor_documents(tables.instructors),
        "students": lambda: student_documents_unchecked(students, tables.departments),
        "courses": lambda: course_builder(courses, tables.departments, tables.instructors, tables.enrollments,
                                          tables.students, *limits),
        QUARANTINE: lambda: quarantined_rows(tables),
    }


def migrate_with_quarantine(tables: University, target: str, fmt: str = "parquet", run: str | None = None,
                            options: dict | None = None) -> DataFrame:
    """Write valid documents, quarantine broken students and courses, report counts.

    Departments and instructors are written whole; students and courses only when their
    keys resolve. Enrollments of quarantined students are still embedded in their
    courses (with DepartmentName NULL when the department is unknown); enrollments of
    quarantined or unknown courses are not. ``run`` names the run: an id used before resumes
    that run, no id starts a new one (see the module notes). With a document-store ``fmt``,
    each collection is written under its own name, ``options`` go to the connector, and
    ``target`` holds the commit log. Returns (collection, documents, quarantined), counted
    from the published outputs.
    """
    spark, run = tables.departments.sparkSession, run or uuid.uuid4().hex
    publish(spark, _valid_outputs(tables, course_documents_unchecked), target, run, fmt, options)
    return migration_report(spark, target.rstrip("/"), fmt, run, options)


# Enrollments that one document of a size-limited store may embed.
MAX_ELEMENTS = 1000


def migrate_to_document_store(tables: University, target: str, fmt: str = "parquet", options: dict | None = None,
                              names: dict[str, str] | None = None, max_elements: int = MAX_ELEMENTS,
                              run: str | None = None) -> DataFrame:
    """Migrate into a store that limits the size of a document, and return the course documents read back.

    Writes and quarantines the same rows as :func:`migrate_with_quarantine`, but a course with
    more than ``max_elements`` enrollments becomes several documents (see
    :func:`~docnest.plans.migrate.course_parts`). ``fmt`` and ``options`` name the store's
    connector and its settings; by default the store is a folder under ``target``, which also
    holds the commit log. ``names`` gives the stored names of departments, instructors,
    students, courses and quarantine where they differ from these.
    """
    names = names or {}
    if unknown := set(names) - {*COLLECTION_ORDER, QUARANTINE}:
        raise ValueError(f"names for unknown collections: {', '.join(sorted(unknown))}")
    stored = [names.get(output, output) for output in (*COLLECTION_ORDER, QUARANTINE)]
    if len(set(stored)) < len(stored):
        raise ValueError(f"two collections would be stored under one name: {', '.join(stored)}")
    if max_elements < 1:
        raise ValueError("max_elements must be at least 1")
    spark, run = tables.departments.sparkSession, run or uuid.uuid4().hex
    publish(spark, _valid_outputs(tables, course_parts, max_elements), target, run, fmt, options, names)
    return read_published(spark, target, "courses", fmt, run, options, names.get("courses"), COURSE_PART)


def migration_report(spark: SparkSession, target: str, fmt: str = "parquet", run: str | None = None,
                     options: dict | None = None) -> DataFrame:
    """(collection, documents, quarantined) counted from the outputs of a published run."""
    run = run or published_run(spark, target)
    parts = [read_published(spark, target, name, fmt, run, options).select(
        F.lit(name).alias("collection"), F.lit(1).alias("d"), F.lit(0).alias("q"))
        for name in COLLECTION_ORDER]
    parts.append(read_published(spark, target, QUARANTINE, fmt, run, options).select(
        "collection", F.lit(0).alias("d"), F.lit(1).alias("q")))
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    counts = union.groupBy("collection").agg(F.sum("d").cast("bigint").alias("documents"),
                                             F.sum("q").cast("bigint").alias("quarantined"))
    names = spark.createDataFrame([(n,) for n in COLLECTION_ORDER], "collection string")
    return (names.join(counts, "collection", "left")
            .select("collection", F.coalesce("documents", F.lit(0)).cast("bigint").alias("documents"),
                    F.coalesce("quarantined", F.lit(0)).cast("bigint").alias("quarantined")))


# The six collection queries with their customary parameters.
REPORT_DEPARTMENT_NAME = analytics.DEFAULT_DEPARTMENT_NAME


def course_analytics_report(docs: DataFrame, students: DataFrame, instructors: DataFrame,
                            target: str, mode: str = "errorifexists") -> DataFrame:
    """Run the six collection queries, write each result under ``target/<query>``, and
    return (query, result_rows) with counts observed during the writes."""
    results = {
        "course_roster": analytics.course_roster(docs, 7),
        "instructor_avg_enrollment": analytics.instructor_avg_enrollment(docs, 1),
        "department_courses": analytics.department_courses(docs, 1),
        "students_per_department": analytics.students_per_department(students),
        "instructors_covering_core": analytics.instructors_covering_core(
            docs, instructors, REPORT_DEPARTMENT_NAME, "Core"),
        "top_courses": analytics.top_courses(docs, 10),
    }
    base = target.rstrip("/")

    def run(name: str) -> tuple[str, int]:
        obs = Observation()
        results[name].observe(obs, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(
            f"{base}/{name}")
        return name, int(obs.get.get("rows", 0))

    # Six independent queries: their jobs run side by side.
    with ThreadPoolExecutor(max_workers=len(results)) as pool:
        rows = list(pool.map(run, results))
    return docs.sparkSession.createDataFrame(rows, "query string, result_rows bigint")


# ---------------------------------------------------------------- jobs

def migrate_university_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_university(read_university(spark, tables_dir),
                              scratch_path(spark, "migrate_university"))


def migrate_valid_subset_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_valid_subset(read_university(spark, tables_dir), scratch_path(spark, "migrate_valid_subset"))


def migrate_to_document_store_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_to_document_store(read_university(spark, tables_dir), scratch_path(spark, "document_store"))


def migrate_with_quarantine_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return migrate_with_quarantine(read_university(spark, tables_dir),
                                   scratch_path(spark, "migrate_with_quarantine"))


def course_analytics_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet")
    return course_analytics_report(docs, read_table(spark, tables_dir, "students"),
                                   read_table(spark, tables_dir, "instructors"),
                                   scratch_path(spark, "course_analytics_report"))


def write_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the five tables into a fresh folder store and count them back from it."""
    from docnest.sources import read_table as read_back
    from docnest.sources import write_tables

    target = scratch_path(spark, "write_table")
    write_tables(read_university(spark, tables_dir).as_dict(), target)
    parts = [read_back(spark, target, name).select(F.lit(name).alias("table_name"))
             for name in LOAD_ORDER]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    return union.groupBy("table_name").agg(F.count(F.lit(1)).alias("row_count"))


# SQL stating the reports, over views named like the tables (course_docs the collection).
MIGRATE_WITH_QUARANTINE_SQL = """
SELECT 'departments' AS collection, COUNT(*) AS documents, CAST(0 AS BIGINT) AS quarantined
FROM departments
UNION ALL SELECT 'instructors', COUNT(*), 0 FROM instructors
UNION ALL SELECT 'students',
       COUNT(*) FILTER (WHERE DepartmentID IN (SELECT DepartmentID FROM departments)),
       COUNT(*) FILTER (WHERE DepartmentID IS NULL
                        OR DepartmentID NOT IN (SELECT DepartmentID FROM departments))
FROM students
UNION ALL SELECT 'courses',
       COUNT(*) FILTER (WHERE DepartmentID IN (SELECT DepartmentID FROM departments)
                        AND InstructorID IN (SELECT InstructorID FROM instructors)),
       COUNT(*) FILTER (WHERE DepartmentID IS NULL OR InstructorID IS NULL
                        OR DepartmentID NOT IN (SELECT DepartmentID FROM departments)
                        OR InstructorID NOT IN (SELECT InstructorID FROM instructors))
FROM courses
"""

# The course documents in parts of at most 1000 enrollments.
MIGRATE_TO_DOCUMENT_STORE_SQL = """
WITH placed AS (
  SELECT e.CourseID, {'StudentID': s.StudentID, 'Name': s.Name, 'Age': s.Age, 'DepartmentID': s.DepartmentID,
                      'DepartmentName': d.Name, 'EnrollmentDate': CAST(e.EnrollmentDate AS TIMESTAMP)} AS element,
         ROW_NUMBER() OVER (PARTITION BY e.CourseID ORDER BY s.StudentID NULLS FIRST, e.EnrollmentDate NULLS FIRST) - 1 AS place,
         COUNT(*) OVER (PARTITION BY e.CourseID) AS total
  FROM enrollments e LEFT JOIN students s ON s.StudentID = e.StudentID LEFT JOIN departments d ON d.DepartmentID = s.DepartmentID
), parts AS (
  SELECT CourseID, CAST(place // 1000 AS INTEGER) AS Part, list(element ORDER BY place) AS elements, total
  FROM placed GROUP BY CourseID, place // 1000, total
)
SELECT c.CourseID, COALESCE(p.Part, 0) AS Part, c.Name, c.DepartmentID, d.Name AS DepartmentName, c.InstructorID,
       i.Name AS InstructorName, c.CourseType, COALESCE(p.elements, []) AS EnrolledStudents,
       CAST(COALESCE(p.total, 0) AS INTEGER) AS TotalEnrollments
FROM courses c JOIN departments d ON d.DepartmentID = c.DepartmentID JOIN instructors i ON i.InstructorID = c.InstructorID
LEFT JOIN parts p ON p.CourseID = c.CourseID
"""

WRITE_TABLE_SQL = """
SELECT 'departments' AS table_name, COUNT(*) AS row_count FROM departments
UNION ALL SELECT 'instructors', COUNT(*) FROM instructors
UNION ALL SELECT 'students', COUNT(*) FROM students
UNION ALL SELECT 'courses', COUNT(*) FROM courses
UNION ALL SELECT 'enrollments', COUNT(*) FROM enrollments
"""

COURSE_ANALYTICS_REPORT_SQL = """
WITH core AS (
  SELECT * FROM course_docs WHERE CourseType = 'Core' AND DepartmentName = 'Molecular Systems'
), covering AS (
  SELECT i.InstructorID FROM instructors i JOIN core c ON c.InstructorID = i.InstructorID
  GROUP BY i.InstructorID, i.Name
  HAVING COUNT(DISTINCT c.CourseID) = (SELECT COUNT(DISTINCT CourseID) FROM core)
)
SELECT 'course_roster' AS query, (SELECT COUNT(*) FROM course_docs WHERE CourseID = 7) AS result_rows
UNION ALL SELECT 'instructor_avg_enrollment', 1
UNION ALL SELECT 'department_courses', (SELECT COUNT(*) FROM course_docs WHERE DepartmentID = 1)
UNION ALL SELECT 'students_per_department',
       (SELECT COUNT(*) FROM (SELECT DISTINCT DepartmentID FROM students))
UNION ALL SELECT 'instructors_covering_core', (SELECT COUNT(*) FROM covering)
UNION ALL SELECT 'top_courses', (SELECT LEAST(10, COUNT(*)) FROM course_docs)
"""
