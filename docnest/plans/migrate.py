"""Relational-to-document migration.

Turns the five tables into four collections: departments and instructors as they are,
students with their department's name copied in, and courses with department and
instructor names copied in and every enrollment nested inside the course together with
the enrolled student's full record.

The nested list is built by aggregating enrollments per course and left-joining the
result to the courses, so the whole migration is a handful of joins and one grouping,
planned by Catalyst, instead of one query per course.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnest.functions import date_to_timestamp, enrolled_student
from docnest.operators import (
    dangling,
    nest_children,
    nest_children_bucketed,
    place_in_group,
    raise_if_any,
    sized_broadcast,
)
from docnest.operators.materialize import materialize
from docnest.operators.partitions import TASK_ROWS
from docnest.schemas import BUCKETED_COURSE_DOCUMENT, COURSE_DOCUMENT, COURSE_PART, ENROLLED_FIELDS, PRIMARY_KEYS
from docnest.sources import read_table, read_university


# ---------------------------------------------------------------- flat collections

def department_documents(departments: DataFrame) -> DataFrame:
    """One document per department: id and name exactly as stored."""
    return departments.select("DepartmentID", "Name")


def instructor_documents(instructors: DataFrame) -> DataFrame:
    """One document per instructor; the department id is copied unchecked, no name added."""
    return instructors.select("InstructorID", "Name", "DepartmentID")


def department_names(departments: DataFrame) -> DataFrame:
    """(DepartmentID, DepartmentName, __dept_found) for lookups; the marker tells a
    matched department with a NULL name from no match."""
    return departments.select(
        "DepartmentID", F.col("Name").alias("DepartmentName"), F.lit(True).alias("__dept_found"))


def with_department_name(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Students with DepartmentName from their department (NULL if none matches)."""
    names = sized_broadcast(department_names(departments))
    return (students.join(names, "DepartmentID", "left")
            .select("StudentID", "Name", "Age", "DepartmentID", "DepartmentName"))


def student_documents_unchecked(students: DataFrame, departments: DataFrame) -> DataFrame:
    return with_department_name(students, departments)


def broken_student_departments(students: DataFrame, departments: DataFrame) -> DataFrame:
    return (dangling(students, departments, "DepartmentID")
            .select(F.lit("students").alias("table_name"), F.col("StudentID").alias("row_id"),
                    F.lit("DepartmentID").alias("column_name"),
                    F.col("DepartmentID").alias("missing_key")))


def broken_course_references(courses: DataFrame, departments: DataFrame,
                             instructors: DataFrame) -> DataFrame:
    dept = (dangling(courses, departments, "DepartmentID")
            .select(F.lit("courses").alias("table_name"), F.col("CourseID").alias("row_id"),
                    F.lit("DepartmentID").alias("column_name"),
                    F.col("DepartmentID").alias("missing_key")))
    inst = (dangling(courses, instructors, "InstructorID")
            .select(F.lit("courses").alias("table_name"), F.col("CourseID").alias("row_id"),
                    F.lit("InstructorID").alias("column_name"),
                    F.col("InstructorID").alias("missing_key")))
    return dept.unionByName(inst)


def broken_references(students: DataFrame, courses: DataFrame, departments: DataFrame,
                      instructors: DataFrame) -> DataFrame:
    """Every reference that would abort the migration.

    Checked: a student's department, a course's department, a course's instructor.
    A reference is broken when it is NULL or names no parent row. Returns
    (table_name, row_id, column_name, missing_key); a course with both keys broken
    gives two rows.
    """
    return broken_student_departments(students, departments).unionByName(
        broken_course_references(courses, departments, instructors))


def student_documents(students: DataFrame, departments: DataFrame) -> DataFrame:
    """Students with their department's name; fails if any department is NULL or unknown.

    The check runs eagerly, before the DataFrame is returned, so nothing downstream
    sees a partial collection.
    """
    raise_if_any(broken_student_departments(students, departments),
                 "students refer to missing departments")
    return student_documents_unchecked(students, departments)


# ---------------------------------------------------------------- nested enrollments

def enrich_enrollments(enrollments: DataFrame, students: DataFrame,
                       departments: DataFrame) -> DataFrame:
    """Each enrollment merged with the enrolled student's full record.

    Returns CourseID and the element fields (StudentID, Name, Age, DepartmentID,
    DepartmentName, EnrollmentDate). StudentID comes from the student side, so an
    unknown student leaves every field NULL except the date, which becomes a zone-less
    midnight timestamp. Repeated enrollments stay repeated.

    Students are joined by a shuffle join (both sides grow with the data; adaptive
    execution splits a skewed student key); the department names are broadcast after a
    size check.
    """
    docs = with_department_name(students, departments).select(
        F.col("StudentID").alias("s_StudentID"), F.col("Name").alias("s_Name"),
        F.col("Age").alias("s_Age"), F.col("DepartmentID").alias("s_DepartmentID"),
        F.col("DepartmentName").alias("s_DepartmentName"))
    joined = enrollments.join(docs, enrollments["StudentID"] == docs["s_StudentID"], "left")
    return joined.select(
        "CourseID",
        F.col("s_StudentID").alias("StudentID"), F.col("s_Name").alias("Name"),
        F.col("s_Age").alias("Age"), F.col("s_DepartmentID").alias("DepartmentID"),
        F.col("s_DepartmentName").alias("DepartmentName"),
        date_to_timestamp("EnrollmentDate").alias("EnrollmentDate"))


def date_to_timestamp_rows(enrollments: DataFrame) -> DataFrame:
    """Every enrollment with its date as a zone-less midnight timestamp."""
    return enrollments.select("StudentID", "CourseID",
                              date_to_timestamp("EnrollmentDate").alias("EnrollmentDate"))


def nest_enrollments(courses: DataFrame, enrollments: DataFrame, students: DataFrame,
                     departments: DataFrame) -> DataFrame:
    """Per course, the ordered list of enriched enrollments and its length.

    Elements are ordered by their fields (StudentID, Name, Age, DepartmentID,
    DepartmentName, EnrollmentDate), NULLs first. A course without enrollments gets an
    empty array and 0; enrollments of unknown courses are left out.

    A course's list is one value, so the largest course's enrollments meet in one task.
    """
    enriched = enrich_enrollments(enrollments, students, departments)
    return nest_children(courses.select("CourseID"), enriched, "CourseID", enrolled_student(),
                         "EnrolledStudents", "TotalEnrollments", child_rows=enrollments.count())


# Elements per bucket document in the bucketed layout.
DEFAULT_BUCKET_SIZE = 10_000


def bucketed_enrollments(courses: DataFrame, enrollments: DataFrame, students: DataFrame,
                         departments: DataFrame, bucket_size: int = DEFAULT_BUCKET_SIZE) -> DataFrame:
    """Nested enrollments in bounded buckets: (CourseID, bucket, buckets,
    EnrolledStudents, TotalEnrollments), one document per bucket.

    The one-list-per-course layout puts a course's whole list in one value, assembled by
    one task. This layout keeps each document near ``bucket_size`` elements and builds a
    large course's buckets in parallel; concatenating a course's buckets gives the same
    multiset of elements as ``nest_enrollments``. TotalEnrollments is the bucket's length.
    """
    enriched = enrich_enrollments(enrollments, students, departments)
    out = nest_children_bucketed(courses.select("CourseID"), enriched, "CourseID",
                                 enrolled_student(), "EnrolledStudents", bucket_size)
    return out.select("CourseID", "bucket", "buckets", "EnrolledStudents",
                      F.col("EnrolledStudentsCount").alias("TotalEnrollments"))


def named_courses(courses: DataFrame, departments: DataFrame, instructors: DataFrame) -> DataFrame:
    """Courses with DepartmentName and InstructorName, NULL where no row matches."""
    names = sized_broadcast(department_names(departments).drop("__dept_found"))
    inst = sized_broadcast(instructors.select("InstructorID", F.col("Name").alias("InstructorName")))
    return courses.join(names, "DepartmentID", "left").join(inst, "InstructorID", "left")


# Enrollments up to which one task orders a course's whole list.
LIST_ROWS = 1 << 18


def course_parts(courses: DataFrame, departments: DataFrame, instructors: DataFrame, enrollments: DataFrame,
                 students: DataFrame, max_elements: int, list_rows: int = LIST_ROWS) -> DataFrame:
    """Course documents that embed at most ``max_elements`` enrollments each, keys unchecked.

    A course's list, ordered as in :func:`nest_enrollments`, is cut into consecutive runs.
    Each run is one document, numbered by Part from 0; a course without enrollments has one
    document with an empty list. TotalEnrollments is the length of the whole list.

    Enriched enrollments are many times wider than the table's rows, so those of most courses
    move once: dealt by course, they are placed and cut where they are. Courses with more than
    ``list_rows`` enrollments take their places from a range sort over many tasks instead.
    """
    sizes = materialize(enrollments.join(sized_broadcast(courses.select("CourseID").distinct()), "CourseID", "left_semi")
                        .groupBy("CourseID").agg(F.count(F.lit(1)).alias("rows")), "course-sizes")
    large = F.col("rows") > list_rows

    def enriched(chosen: Column) -> DataFrame:
        ids = sized_broadcast(sizes.where(chosen).select("CourseID"))
        return enrich_enrollments(enrollments.join(ids, "CourseID", "left_semi"), students, departments)

    def cut(placed: DataFrame) -> DataFrame:
        part = F.floor(F.col("place") / max_elements).cast("int").alias("Part")
        return placed.groupBy("CourseID", part, F.col("width").cast("int").alias("TotalEnrollments")).agg(
            F.sort_array(F.collect_list(enrolled_student())).alias("EnrolledStudents"))

    course = Window.partitionBy("CourseID")
    tasks = ceil((sizes.where(~large).agg(F.sum("rows")).first()[0] or 1) / TASK_ROWS)
    dealt = enriched(~large).repartition(max(tasks, courses.sparkSession.sparkContext.defaultParallelism), "CourseID")
    parts = cut(dealt.withColumn("place", F.row_number().over(course.orderBy(*ENROLLED_FIELDS)) - 1)
                .withColumn("width", F.count(F.lit(1)).over(course)))
    if not sizes.where(large).isEmpty():
        parts = parts.unionByName(cut(place_in_group(enriched(large), "CourseID", *ENROLLED_FIELDS)))
    named = named_courses(courses, departments, instructors)
    empty = F.array().cast(COURSE_DOCUMENT["EnrolledStudents"].dataType)
    bare = named.join(sizes, "CourseID", "left_anti").select(
        "*", F.lit(0).alias("Part"), F.lit(0).alias("TotalEnrollments"), empty.alias("EnrolledStudents"))
    columns = [f.name for f in COURSE_PART.fields]
    return parts.join(sized_broadcast(named), "CourseID").select(*columns).unionByName(bare.select(*columns))


def course_documents_unchecked(courses: DataFrame, departments: DataFrame, instructors: DataFrame,
                               enrollments: DataFrame, students: DataFrame,
                               bucket_size: int | None = None) -> DataFrame:
    """Course documents with names and enrollments, keys unchecked.

    With ``bucket_size`` a course with more enrollments gets several documents, each with
    about that many and the columns bucket and buckets (see ``bucketed_enrollments``).
    """
    named = named_courses(courses, departments, instructors)
    columns = [f.name for f in (COURSE_DOCUMENT if bucket_size is None else BUCKETED_COURSE_DOCUMENT).fields]
    if bucket_size is None:
        # In the documents' order, so that the finished rows are not copied.
        parents = named.select(*[c for c in columns if c in named.columns])
        docs = nest_children(parents, enrich_enrollments(enrollments, students, departments), "CourseID", enrolled_student(),
                             "EnrolledStudents", "TotalEnrollments", child_rows=enrollments.count())
    else:
        docs = named.join(bucketed_enrollments(courses, enrollments, students, departments, bucket_size),
                          "CourseID", "left")
    return docs.select(*columns)


def oversized_lists(courses: DataFrame, enrollments: DataFrame, max_list_length: int) -> DataFrame:
    """(CourseID, list_length) of courses whose nested list would exceed the limit.

    Counted from the enrollments (pre-aggregated per course), without building a list.
    """
    counts = (enrollments.groupBy("CourseID").agg(F.count(F.lit(1)).alias("list_length"))
              .where(F.col("list_length") > max_list_length))
    return counts.join(sized_broadcast(courses.select("CourseID").distinct()), "CourseID", "left_semi")


def course_documents(courses: DataFrame, departments: DataFrame, instructors: DataFrame,
                     enrollments: DataFrame, students: DataFrame,
                     max_list_length: int | None = None) -> DataFrame:
    """Full course documents; fails if a course's department or instructor is NULL or unknown.

    With ``max_list_length`` (for a store that limits document size) it also fails,
    before anything is built, if a course has more enrollments than that.
    """
    raise_if_any(broken_course_references(courses, departments, instructors),
                 "courses refer to missing departments or instructors")
    if max_list_length is not None:
        raise_if_any(oversized_lists(courses, enrollments, max_list_length),
                     f"courses with more than {max_list_length} enrollments")
    return course_documents_unchecked(courses, departments, instructors, enrollments, students)


# ---------------------------------------------------------------- validation

def repeated_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, row_id, column_name, missing_key=NULL) for every primary key that repeats."""
    parts = []
    for name, key in PRIMARY_KEYS.items():
        if name not in tables:
            continue
        parts.append(tables[name].groupBy(key).count().where("count > 1").select(
            F.lit(name).alias("table_name"), F.col(key).alias("row_id"),
            F.lit(key).alias("column_name"), F.lit(None).cast("bigint").alias("missing_key")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validation_problems(tables: dict[str, DataFrame]) -> DataFrame:
    """Repeated primary keys and broken references, as one DataFrame."""
    return repeated_keys(tables).unionByName(broken_references(
        tables["students"], tables["courses"], tables["departments"], tables["instructors"]))


# ---------------------------------------------------------------- jobs

def _tables(spark: SparkSession, tables_dir: str):
    return read_university(spark, tables_dir)


def department_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return department_documents(read_table(spark, tables_dir, "departments"))


def instructor_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return instructor_documents(read_table(spark, tables_dir, "instructors"))


def student_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return student_documents(t.students, t.departments)


def date_to_timestamp_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_to_timestamp_rows(read_table(spark, tables_dir, "enrollments"))


def enrich_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return enrich_enrollments(t.enrollments, t.students, t.departments)


def nest_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return nest_enrollments(t.courses, t.enrollments, t.students, t.departments)


def bucketed_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return bucketed_enrollments(t.courses, t.enrollments, t.students, t.departments)


def course_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return course_documents(t.courses, t.departments, t.instructors, t.enrollments, t.students)


def broken_references_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _tables(spark, tables_dir)
    return broken_references(t.students, t.courses, t.departments, t.instructors)


# SQL stating what the flat migration steps return, over views named like the tables.
BROKEN_REFERENCES_SQL = """
SELECT 'students' AS table_name, s.StudentID AS row_id, 'DepartmentID' AS column_name,
       s.DepartmentID AS missing_key
FROM students s
WHERE s.DepartmentID IS NULL
   OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.DepartmentID = s.DepartmentID)
UNION ALL
SELECT 'courses', c.CourseID, 'DepartmentID', c.DepartmentID
FROM courses c
WHERE c.DepartmentID IS NULL
   OR NOT EXISTS (SELECT 1 FROM departments d WHERE d.DepartmentID = c.DepartmentID)
UNION ALL
SELECT 'courses', c.CourseID, 'InstructorID', c.InstructorID
FROM courses c
WHERE c.InstructorID IS NULL
   OR NOT EXISTS (SELECT 1 FROM instructors i WHERE i.InstructorID = c.InstructorID)
"""

DEPARTMENT_DOCUMENTS_SQL = "SELECT DepartmentID, Name FROM departments"

INSTRUCTOR_DOCUMENTS_SQL = "SELECT InstructorID, Name, DepartmentID FROM instructors"

DATE_TO_TIMESTAMP_SQL = """
SELECT StudentID, CourseID, CAST(EnrollmentDate AS TIMESTAMP) AS EnrollmentDate FROM enrollments
"""

ENRICH_ENROLLMENTS_SQL = """
SELECT e.CourseID, s.StudentID, s.Name, s.Age, s.DepartmentID, d.Name AS DepartmentName,
       CAST(e.EnrollmentDate AS TIMESTAMP) AS EnrollmentDate
FROM enrollments e
LEFT JOIN students s ON s.StudentID = e.StudentID
LEFT JOIN departments d ON d.DepartmentID = s.DepartmentID
"""

NEST_ENROLLMENTS_SQL = """
WITH enriched AS (
  SELECT e.CourseID, s.StudentID, s.Name, s.Age, s.DepartmentID, d.Name AS DepartmentName,
         CAST(e.EnrollmentDate AS TIMESTAMP) AS EnrollmentDate
  FROM enrollments e
  LEFT JOIN students s ON s.StudentID = e.StudentID
  LEFT JOIN departments d ON d.DepartmentID = s.DepartmentID
), grouped AS (
  SELECT CourseID,
         list({'StudentID': StudentID, 'Name': Name, 'Age': Age, 'DepartmentID': DepartmentID,
               'DepartmentName': DepartmentName, 'EnrollmentDate': EnrollmentDate}
              ORDER BY StudentID NULLS FIRST, Name NULLS FIRST, Age NULLS FIRST,
                       DepartmentID NULLS FIRST, DepartmentName NULLS FIRST,
                       EnrollmentDate NULLS FIRST) AS EnrolledStudents
  FROM enriched GROUP BY CourseID
)
SELECT c.CourseID, COALESCE(g.EnrolledStudents, []) AS EnrolledStudents,
       CAST(COALESCE(len(g.EnrolledStudents), 0) AS INTEGER) AS TotalEnrollments
FROM courses c LEFT JOIN grouped g ON g.CourseID = c.CourseID
"""
