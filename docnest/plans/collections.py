"""Upkeep of the course document collection.

Reading and writing it with its declared nested schema, flattening it back to rows,
removing copies left by an appending rerun, merging new enrollments into it,
reconciling it with the source table, rewriting it in a layout that lets lookups skip
data, and answering several queries from one cached read.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnest.functions import array_length, enrolled_student, list_length
from docnest.operators import sized_broadcast, top_k, unnest_children
from docnest.operators.materialize import materialize
from docnest.plans.migrate import enrich_enrollments
from docnest.schemas import COURSE_DOCUMENT
from docnest.session import scratch_path
from docnest.sources import read_collection, read_university, write_collection

DOC_COLUMNS = [f.name for f in COURSE_DOCUMENT.fields]


def _docs_path(tables_dir: str) -> str:
    return f"{tables_dir.rstrip('/')}/course_docs.parquet"


def scan_collection(spark: SparkSession, location: str, fmt: str = "parquet",
                    options: dict | None = None) -> DataFrame:
    """The course collection read with its declared nested schema."""
    return read_collection(spark, location, fmt=fmt, options=options)


def write_and_read_back(docs: DataFrame, location: str, mode: str = "errorifexists",
                        fmt: str = "parquet") -> DataFrame:
    """Write a course collection with a save mode and return it read back."""
    write_collection(docs, location, mode=mode, fmt=fmt)
    return read_collection(docs.sparkSession, location, collection="courses", fmt=fmt)


def unnest_course_documents(docs: DataFrame) -> DataFrame:
    """One row per nested enrollment with its zero-based position; a document with an
    empty list gives one row with NULL position and fields."""
    return unnest_children(docs, "EnrolledStudents", ["CourseID"])


def _keep_order():
    """Preference among copies of one course: longest list, largest stored count,
    smallest name, smallest instructor (NULLs last)."""
    return [array_length("EnrolledStudents").desc(), F.col("TotalEnrollments").desc_nulls_last(),
            F.col("Name").asc_nulls_last(), F.col("InstructorID").asc_nulls_last()]


def deduplicated_documents(docs: DataFrame) -> DataFrame:
    """One whole document per CourseID.

    The keep-one filter is a ``row_number() == 1`` window, which Spark plans with a
    partial group limit before the shuffle.
    """
    w = Window.partitionBy("CourseID").orderBy(*_keep_order())
    return docs.withColumn("__rn", F.row_number().over(w)).where("__rn = 1").drop("__rn")


def _write_with_counts(docs: DataFrame, counts: DataFrame, target: str, mode: str) -> DataFrame:
    """Write a course collection and return it read back, each document with its course's ``counts``.

    ``target`` may be the folder the documents came from: where it may exist already, both
    parts are first written to the checkpoint folder, so nothing reads the old files once
    they are replaced, and a write that fails leaves a whole copy there.
    """
    if mode != "errorifexists":
        docs, counts = materialize(docs, "new-collection"), materialize(counts, "new-collection-counts")
    write_collection(docs, target, mode=mode)
    back = read_collection(docs.sparkSession, target, collection="courses")
    counts = counts.withColumnRenamed("CourseID", "__course")
    return back.join(counts, back["CourseID"].eqNullSafe(counts["__course"]), "left")


def dedupe_course_documents(docs: DataFrame, target: str, mode: str = "errorifexists") -> DataFrame:
    """Write the deduplicated collection to ``target`` and summarise what was kept:
    CourseID, Name, InstructorID, TotalEnrollments, num_students and copies. With mode
    ``overwrite``, ``target`` may be the collection's own folder."""
    copies = docs.groupBy("CourseID").agg(F.count(F.lit(1)).alias("copies"))
    back = _write_with_counts(deduplicated_documents(docs).select(*DOC_COLUMNS), copies, target, mode)
    return back.select("CourseID", "Name", "InstructorID", "TotalEnrollments",
                       list_length().alias("num_students"), F.col("copies").cast("bigint").alias("copies"))


def upsert_course_documents(docs: DataFrame, enrollments: DataFrame, students: DataFrame,
                            departments: DataFrame, target: str,
                            mode: str = "errorifexists") -> DataFrame:
    """Merge the enrollments table into the course collection, keyed by course.

    The collection is first reduced to one document per course; each course's enriched
    enrollments are appended to its list and TotalEnrollments becomes the new length.
    Enrollments of courses without a document are ignored. Documents are grouped together
    with their new elements, so each merged list is built once. The merged collection is
    written to ``target``, which may be the old one's folder with mode ``overwrite``;
    returns (CourseID, TotalEnrollments, added) read back from it.
    """
    base = deduplicated_documents(docs)
    # Deduplication keeps every course id, so the key-only side is read from the input.
    doc_ids = sized_broadcast(docs.select("CourseID").distinct())
    enriched = (enrich_enrollments(enrollments, students, departments)
                .join(doc_ids, "CourseID", "left_semi"))
    new = enriched.select("CourseID", enrolled_student().alias("__new"))
    unchanged = [c for c in DOC_COLUMNS if c not in ("CourseID", "EnrolledStudents", "TotalEnrollments")]
    merged = base.unionByName(new, allowMissingColumns=True).groupBy("CourseID").agg(
        *[F.any_value(c, True).alias(c) for c in unchanged],
        F.concat(F.any_value("EnrolledStudents", True), F.collect_list("__new")).alias("EnrolledStudents"),
        (F.any_value(array_length("EnrolledStudents"), True) + F.count("__new")).cast("int").alias("TotalEnrollments"))
    added = (enrollments.join(doc_ids, "CourseID", "left_semi")
             .groupBy("CourseID").agg(F.count(F.lit(1)).alias("added")))
    return (_write_with_counts(merged.select(*DOC_COLUMNS), added, target, mode)
            .select("CourseID", "TotalEnrollments",
                    F.coalesce("added", F.lit(0)).cast("bigint").alias("added")))


def reconcile_migration(courses: DataFrame, enrollments: DataFrame, docs: DataFrame) -> DataFrame:
    """Per CourseID in courses or the collection: source rows, documents, nested length
    and stored count of the first document (by length, then stored count), and a status:
    missing, duplicate, stale, mismatch or ok."""
    source = enrollments.groupBy("CourseID").agg(F.count(F.lit(1)).alias("source_rows"))
    doc_stats = docs.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("docs"),
        F.min(F.struct(list_length().alias("nested"),
                       F.col("TotalEnrollments").alias("stored"))).alias("__first"))
    ids = courses.select("CourseID").unionByName(docs.select("CourseID")).distinct()
    joined = (ids.join(source, "CourseID", "left").join(doc_stats, "CourseID", "left")
              .select("CourseID",
                      F.coalesce("source_rows", F.lit(0)).cast("bigint").alias("source_rows"),
                      F.coalesce("docs", F.lit(0)).cast("bigint").alias("docs"),
                      F.col("__first.nested").alias("nested"),
                      F.col("__first.stored").alias("stored")))
    status = (F.when(F.col("docs") == 0, "missing").when(F.col("docs") > 1, "duplicate")
              .when(~F.col("stored").eqNullSafe(F.col("nested")), "stale")
              .when(F.col("nested") != F.col("source_rows"), "mismatch").otherwise("ok"))
    return joined.withColumn("status", status)


def course_document_diff(docs: DataFrame, courses: DataFrame, enrollments: DataFrame,
                         students: DataFrame, departments: DataFrame) -> DataFrame:
    """Per course, how the stored nested list differs from a fresh nesting of the tables.

    The collection is first reduced to one document per course (as deduplication
    keeps it); each of its elements and each freshly enriched enrollment is counted per
    (course, element), and the two counts are compared as multisets: ``added`` elements
    the tables have beyond the stored list, ``removed`` stored elements the tables no
    longer give. Grouping by the whole element spreads a large course over all tasks.
    Returns CourseID, stored, fresh, added, removed for every course in the collection or
    in the courses table.
    """
    kept = deduplicated_documents(docs).select("CourseID", "EnrolledStudents")
    stored = (kept.select("CourseID", F.explode("EnrolledStudents").alias("e"))
              .groupBy("CourseID", "e").agg(F.count(F.lit(1)).alias("s")))
    fresh = (enrich_enrollments(enrollments, students, departments)
             .join(sized_broadcast(courses.select("CourseID")), "CourseID", "left_semi")
             .select("CourseID", enrolled_student().alias("e"))
             .groupBy("CourseID", "e").agg(F.count(F.lit(1)).alias("f")))
    both = stored.join(fresh, ["CourseID", "e"], "full").select(
        "CourseID", F.coalesce("s", F.lit(0)).alias("s"), F.coalesce("f", F.lit(0)).alias("f"))
    per_course = both.groupBy("CourseID").agg(
        F.sum("s").alias("stored"), F.sum("f").alias("fresh"),
        F.sum(F.greatest(F.col("f") - F.col("s"), F.lit(0))).alias("added"),
        F.sum(F.greatest(F.col("s") - F.col("f"), F.lit(0))).alias("removed"))
    ids = courses.select("CourseID").unionByName(kept.select("CourseID")).distinct()
    return (ids.join(per_course, "CourseID", "left")
            .select("CourseID", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                  for c in ("stored", "fresh", "added", "removed")]))


def clustered_collection(docs: DataFrame, target: str, partition_by: str = "DepartmentID",
                         sort_by: tuple[str, ...] = ("InstructorID", "CourseID"),
                         bloom_columns: tuple[str, ...] = ("CourseID", "InstructorID"),
                         mode: str = "errorifexists", num_partitions: int | None = None) -> DataFrame:
    """Rewrite the collection partitioned by ``partition_by`` and sorted by ``sort_by``.

    Range partitioning on (partition column, sort columns) spreads even the largest
    department over several tasks and files; sorting within those files gives tight
    min/max statistics per row group, and Parquet bloom filters on the lookup columns
    let equality lookups skip row groups. A NULL partition value gets its own folder.
    Returns the collection read back with the declared schema (partition column BIGINT).
    ``num_partitions`` fixes the number of ranges; by default adaptive execution sizes
    them from the data.
    """
    spark = docs.sparkSession
    keys = [partition_by, *sort_by]
    ranged = (docs.repartitionByRange(num_partitions, *keys) if num_partitions
              else docs.repartitionByRange(*keys))
    laid_out = ranged.sortWithinPartitions(*keys)
    writer = laid_out.write.mode(mode).partitionBy(partition_by)
    for col in bloom_columns:
        writer = writer.option(f"parquet.bloom.filter.enabled#{col}", "true")
    writer.parquet(target)
    return read_collection(spark, target, collection="courses")


def cached_workload(docs: DataFrame, instructor_id: int = 1, department_id: int = 1,
                    k: int = 10) -> DataFrame:
    """Instructor course sizes, department course names and top-k courses from one cached
    read of the collection.

    Only the columns the three queries need are cached -- ids, name and the list's
    length, not the lists themselves. The combined answer is written as a table in the
    checkpoint folder before the cache is released, so the returned DataFrame no longer
    depends on the cached data.
    """
    slim = docs.select("CourseID", "Name", "InstructorID", "DepartmentID",
                       list_length().alias("num_students"))
    slim = slim.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        sizes = (slim.where(F.col("InstructorID") == instructor_id)
                 .select(F.lit("instructor_course_sizes").alias("query"), "CourseID",
                         F.lit(None).cast("string").alias("Name"), "num_students"))
        names = (slim.where(F.col("DepartmentID") == department_id)
                 .select(F.lit("department_courses").alias("query"),
                         F.lit(None).cast("bigint").alias("CourseID"), "Name",
                         F.lit(None).cast("int").alias("num_students")))
        top = (top_k(slim, k, [F.col("num_students").desc(), F.col("CourseID").asc(),
                                         F.col("Name").asc_nulls_last()])
               .select(F.lit("top_courses").alias("query"), "CourseID", "Name", "num_students"))
        answer = materialize(sizes.unionByName(names).unionByName(top), "cached-workload")
    finally:
        slim.unpersist()
    return answer


# ---------------------------------------------------------------- jobs

def scan_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scan_collection(spark, _docs_path(tables_dir))


def write_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return write_and_read_back(scan_collection(spark, _docs_path(tables_dir)),
                               scratch_path(spark, "write_collection"))


def unnest_course_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unnest_course_documents(scan_collection(spark, _docs_path(tables_dir)))


def dedupe_course_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dedupe_course_documents(scan_collection(spark, _docs_path(tables_dir)),
                                   scratch_path(spark, "dedupe_course_documents"))


def upsert_course_documents_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return upsert_course_documents(scan_collection(spark, _docs_path(tables_dir)), t.enrollments,
                                   t.students, t.departments,
                                   scratch_path(spark, "upsert_course_documents"))


def reconcile_migration_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return reconcile_migration(t.courses, t.enrollments, scan_collection(spark, _docs_path(tables_dir)))


def course_document_diff_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return course_document_diff(scan_collection(spark, _docs_path(tables_dir)), t.courses,
                                t.enrollments, t.students, t.departments)


def clustered_collection_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clustered_collection(scan_collection(spark, _docs_path(tables_dir)),
                                scratch_path(spark, "clustered_collection"))


def cached_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cached_workload(scan_collection(spark, _docs_path(tables_dir)))


def scan_table_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The students table's four columns read with declared types, in parallel."""
    from docnest.sources import scan_table

    return scan_table(spark, tables_dir, "students", ["StudentID", "Name", "Age", "DepartmentID"])


def scan_table_filtered_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Course 7's enrollments, with the course filter applied in the source scan."""
    from docnest.sources import scan_table_filtered

    return scan_table_filtered(spark, tables_dir, 7)


SCAN_COLLECTION_SQL = "SELECT * FROM course_docs"

SCAN_TABLE_SQL = "SELECT StudentID, Name, Age, DepartmentID FROM students"

SCAN_TABLE_FILTERED_SQL = "SELECT StudentID, EnrollmentDate FROM enrollments WHERE CourseID = 7"

UNNEST_COURSE_DOCUMENTS_SQL = """
SELECT CourseID, CAST(NULL AS INTEGER) AS pos, CAST(NULL AS BIGINT) AS StudentID,
       CAST(NULL AS VARCHAR) AS Name, CAST(NULL AS INTEGER) AS Age, CAST(NULL AS BIGINT) AS DepartmentID,
       CAST(NULL AS VARCHAR) AS DepartmentName, CAST(NULL AS TIMESTAMP) AS EnrollmentDate
FROM course_docs WHERE len(EnrolledStudents) = 0
UNION ALL
SELECT CourseID, CAST(pos - 1 AS INTEGER), e.StudentID, e.Name, e.Age, e.DepartmentID,
       e.DepartmentName, e.EnrollmentDate
FROM (SELECT CourseID, UNNEST(EnrolledStudents) AS e,
             UNNEST(generate_series(1, len(EnrolledStudents))) AS pos
      FROM course_docs WHERE len(EnrolledStudents) > 0)
"""

DEDUPE_COURSE_DOCUMENTS_SQL = """
SELECT CourseID, Name, InstructorID, TotalEnrollments, num_students, copies FROM (
  SELECT CourseID, Name, InstructorID, TotalEnrollments,
         CAST(len(EnrolledStudents) AS INTEGER) AS num_students,
         COUNT(*) OVER (PARTITION BY CourseID) AS copies,
         ROW_NUMBER() OVER (PARTITION BY CourseID ORDER BY len(EnrolledStudents) DESC,
                            TotalEnrollments DESC NULLS LAST, Name ASC NULLS LAST,
                            InstructorID ASC NULLS LAST) AS rn
  FROM course_docs) WHERE rn = 1
"""

RECONCILE_MIGRATION_SQL = """
WITH ids AS (SELECT CourseID FROM courses UNION SELECT CourseID FROM course_docs),
src AS (SELECT CourseID, COUNT(*) AS n FROM enrollments GROUP BY CourseID),
d AS (SELECT CourseID, COUNT(*) AS docs,
             MIN({'nested': len(EnrolledStudents), 'stored': TotalEnrollments}) AS f
      FROM course_docs GROUP BY CourseID)
SELECT ids.CourseID, COALESCE(src.n, 0) AS source_rows, COALESCE(d.docs, 0) AS docs,
       CAST(d.f.nested AS INTEGER) AS nested, d.f.stored AS stored,
       CASE WHEN d.docs IS NULL THEN 'missing' WHEN d.docs > 1 THEN 'duplicate'
            WHEN d.f.stored IS DISTINCT FROM d.f.nested THEN 'stale'
            WHEN d.f.nested <> COALESCE(src.n, 0) THEN 'mismatch' ELSE 'ok' END AS status
FROM ids LEFT JOIN src ON src.CourseID = ids.CourseID LEFT JOIN d ON d.CourseID = ids.CourseID
"""

CACHED_WORKLOAD_SQL = """
SELECT 'instructor_course_sizes' AS query, CourseID, CAST(NULL AS VARCHAR) AS Name,
       CAST(len(EnrolledStudents) AS INTEGER) AS num_students
FROM course_docs WHERE InstructorID = 1
UNION ALL
SELECT 'department_courses', NULL, Name, NULL FROM course_docs WHERE DepartmentID = 1
UNION ALL
SELECT * FROM (SELECT 'top_courses', CourseID, Name, CAST(len(EnrolledStudents) AS INTEGER)
               FROM course_docs ORDER BY len(EnrolledStudents) DESC, CourseID, Name NULLS LAST LIMIT 10)
"""

_KEPT_DOCUMENTS_CTE = """
WITH kept AS (
  SELECT * FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY CourseID ORDER BY len(EnrolledStudents) DESC,
                                 TotalEnrollments DESC NULLS LAST, Name ASC NULLS LAST,
                                 InstructorID ASC NULLS LAST) AS rn
    FROM course_docs) WHERE rn = 1
)
"""

UPSERT_COURSE_DOCUMENTS_SQL = _KEPT_DOCUMENTS_CTE + """
, added AS (SELECT CourseID, COUNT(*) AS n FROM enrollments GROUP BY CourseID)
SELECT k.CourseID, CAST(len(k.EnrolledStudents) + COALESCE(a.n, 0) AS INTEGER) AS TotalEnrollments,
       COALESCE(a.n, 0) AS added
FROM kept k LEFT JOIN added a ON a.CourseID = k.CourseID
"""

CLUSTERED_COLLECTION_SQL = "SELECT * FROM course_docs"

COURSE_DOCUMENT_DIFF_SQL = _KEPT_DOCUMENTS_CTE + """
, stored AS (
  SELECT CourseID, e, COUNT(*) AS s FROM (SELECT CourseID, UNNEST(EnrolledStudents) AS e FROM kept)
  GROUP BY CourseID, e
), fresh AS (
  SELECT e.CourseID,
         {'StudentID': s.StudentID, 'Name': s.Name, 'Age': s.Age, 'DepartmentID': s.DepartmentID,
          'DepartmentName': d.Name, 'EnrollmentDate': CAST(e.EnrollmentDate AS TIMESTAMP)} AS e,
         COUNT(*) AS f
  FROM enrollments e
  LEFT JOIN students s ON s.StudentID = e.StudentID
  LEFT JOIN departments d ON d.DepartmentID = s.DepartmentID
  WHERE e.CourseID IN (SELECT CourseID FROM courses)
  GROUP BY ALL
), diff AS (
  SELECT COALESCE(st.CourseID, fr.CourseID) AS CourseID, COALESCE(st.s, 0) AS s, COALESCE(fr.f, 0) AS f
  FROM stored st FULL JOIN fresh fr ON fr.CourseID = st.CourseID AND fr.e IS NOT DISTINCT FROM st.e
), ids AS (SELECT CourseID FROM courses UNION SELECT CourseID FROM kept)
SELECT ids.CourseID,
       CAST(COALESCE(SUM(s), 0) AS BIGINT) AS stored, CAST(COALESCE(SUM(f), 0) AS BIGINT) AS fresh,
       CAST(COALESCE(SUM(GREATEST(f - s, 0)), 0) AS BIGINT) AS added,
       CAST(COALESCE(SUM(GREATEST(s - f, 0)), 0) AS BIGINT) AS removed
FROM ids LEFT JOIN diff ON diff.CourseID = ids.CourseID
GROUP BY ids.CourseID
"""
