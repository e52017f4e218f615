"""Reports over the relational tables: rosters, schedules, workloads, rollups and ranks.

Common shape: enrollments are first reduced by a grouping that Spark pre-aggregates
within each task (per course, per student-course pair, ...), and only then joined to
the dimension tables. The course table is broadcast after a size check; the student
table is joined with a shuffle join, where adaptive execution splits a skewed key.
Distinct counts per course are planned as a (course, student) grouping followed by a
per-course count, so the hot course's students spread over all tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.operators import count_pairs, deal, dense_rank_within, divide, sized_broadcast, top_k_per_group
from docnest.operators.materialize import materialize
from docnest.sources import read_collection, read_university


def course_roster_rows(enrollments: DataFrame, students: DataFrame, course_id: int = 7) -> DataFrame:
    """One row per enrollment of the course, with the matching student's name and age."""
    rows = enrollments.where(F.col("CourseID") == F.lit(course_id))
    people = students.select(F.col("StudentID").alias("s_id"), "Name", "Age")
    return (rows.join(people, rows["StudentID"] == people["s_id"], "left")
            .select(rows["StudentID"], "Name", "Age", "EnrollmentDate"))


def _distinct_pairs(enrollments: DataFrame) -> DataFrame:
    """Distinct pairs, all those of a student in one task."""
    return deal(enrollments.select("StudentID", "CourseID"), "StudentID").distinct()


def student_schedules(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per student, the ascending distinct CourseIDs they are enrolled in and how many."""
    lists = _distinct_pairs(enrollments).groupBy("StudentID").agg(
        F.sort_array(F.collect_list("CourseID")).alias("courses"))
    return (students.select("StudentID").join(lists, "StudentID", "left")
            .select("StudentID",
                    F.coalesce(F.col("courses"), F.array().cast("array<bigint>")).alias("courses"))
            .withColumn("num_courses", F.array_size("courses").cast("int")))


def _courses_per_student(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    counts = _distinct_pairs(enrollments).groupBy("StudentID").agg(F.count(F.lit(1)).alias("n"))
    return (students.select("StudentID").join(counts, "StudentID", "left")
            .select("StudentID", F.coalesce("n", F.lit(0)).cast("int").alias("num_courses")))


def courses_per_student_histogram(students: DataFrame, enrollments: DataFrame) -> DataFrame:
    """How many students take each number of distinct courses, zero included."""
    return (_courses_per_student(students, enrollments).groupBy("num_courses")
            .agg(F.count(F.lit(1)).alias("students")))


def _course_dims(courses: DataFrame, *cols: str) -> DataFrame:
    return sized_broadcast(courses.select("CourseID", *cols))


def instructor_workload(instructors: DataFrame, courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per instructor: courses taught, enrollment rows in them, distinct students reached."""
    taught = courses.groupBy("InstructorID").agg(F.count(F.lit(1)).alias("courses_taught"))
    per_pair = (enrollments.join(_course_dims(courses, "InstructorID"), "CourseID", "inner")
                .groupBy("InstructorID", "StudentID").agg(F.count(F.lit(1)).alias("n")))
    reach = per_pair.groupBy("InstructorID").agg(
        F.sum("n").alias("enrollments"), F.count(F.lit(1)).alias("distinct_students"))
    return (instructors.select("InstructorID")
            .join(taught, "InstructorID", "left").join(reach, "InstructorID", "left")
            .select("InstructorID",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("courses_taught", "enrollments", "distinct_students")]))


def department_enrollment_rollup(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Enrollment rows by (course department, course type) with subtotals and a total.

    Rows are counted per course first (a tiny result), then joined to the courses and
    rolled up, so the rollup never touches enrollment rows.
    """
    per_course = enrollments.groupBy("CourseID").agg(F.count(F.lit(1)).alias("n"))
    joined = per_course.join(courses.select("CourseID", "DepartmentID", "CourseType"), "CourseID")
    rolled = joined.rollup("DepartmentID", "CourseType").agg(
        F.sum("n").alias("enrollments"), F.grouping_id().alias("gid"))
    level = (F.when(F.col("gid") == 0, "detail").when(F.col("gid") == 1, "department")
             .otherwise("total"))
    return rolled.select(level.alias("level"), "DepartmentID", "CourseType",
                         F.col("enrollments").cast("bigint").alias("enrollments"))


def course_type_pivot(courses: DataFrame) -> DataFrame:
    """Per course department: Core, Elective and other-or-missing course counts (exact match)."""
    t = F.col("CourseType")
    return courses.groupBy("DepartmentID").agg(
        F.count_if(t == "Core").cast("bigint").alias("core"),
        F.count_if(t == "Elective").cast("bigint").alias("elective"),
        F.count_if(t.isNull() | ~t.isin("Core", "Elective")).cast("bigint").alias("other"))


def cross_department_share(enrollments: DataFrame, students: DataFrame, courses: DataFrame) -> DataFrame:
    """Per course department: rows of known students in known courses, and the share
    taken by students of another (known, different) department.

    Enrollments get the course's department first and are reduced to (student,
    course department) counts before the student join.
    """
    per_student = (enrollments.join(_course_dims(courses, "DepartmentID"), "CourseID", "inner")
                   .groupBy("StudentID", "DepartmentID").agg(F.count(F.lit(1)).alias("n")))
    homes = students.select("StudentID", F.col("DepartmentID").alias("home"))
    joined = per_student.join(homes, "StudentID", "inner")
    cross = (F.col("home").isNotNull() & F.col("DepartmentID").isNotNull()
             & (F.col("home") != F.col("DepartmentID")))
    agg = joined.groupBy("DepartmentID").agg(
        F.sum("n").cast("bigint").alias("total"),
        F.sum(F.when(cross, F.col("n")).otherwise(0)).cast("bigint").alias("cross_rows"))
    return agg.withColumn("share", (F.col("cross_rows") / F.col("total")).cast("double"))


def course_age_profile(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Per course: number, mean, min and max age of its distinct known students with an age."""
    ages = students.select("StudentID", "Age").where(F.col("Age").isNotNull())
    joined = _distinct_pairs(enrollments).join(ages, "StudentID", "inner")
    return joined.groupBy("CourseID").agg(
        F.count(F.lit(1)).alias("students"), F.avg("Age").cast("double").alias("avg_age"),
        F.min("Age").alias("min_age"), F.max("Age").alias("max_age"))


def monthly_enrollments(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Per calendar month and course department: rows and distinct students."""
    dated = (enrollments.where(F.col("EnrollmentDate").isNotNull())
             .join(_course_dims(courses, "DepartmentID"), "CourseID", "inner")
             .select(F.trunc("EnrollmentDate", "month").alias("month"), "DepartmentID", "StudentID"))
    per_student = dated.groupBy("month", "DepartmentID", "StudentID").agg(F.count(F.lit(1)).alias("n"))
    return per_student.groupBy("month", "DepartmentID").agg(
        F.sum("n").cast("bigint").alias("enrollments"), F.count(F.lit(1)).alias("students"))


def enrollment_cohorts(enrollments: DataFrame, students: DataFrame) -> DataFrame:
    """Students grouped by the year of their first dated enrollment (NULL if none dated):
    cohort size and mean number of distinct courses."""
    per_pair = deal(enrollments, "StudentID").groupBy("StudentID", "CourseID").agg(F.min("EnrollmentDate").alias("d"))
    per_student = per_pair.groupBy("StudentID").agg(
        F.min("d").alias("first"), F.count(F.lit(1)).alias("courses"))
    known = per_student.join(students.select("StudentID"), "StudentID", "left_semi")
    return (known.groupBy(F.year("first").alias("cohort_year"))
            .agg(F.count(F.lit(1)).alias("students"),
                 F.avg("courses").cast("double").alias("avg_courses")))


def _course_sizes(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Every course with its number of distinct enrolled StudentIDs (0 if none)."""
    sizes = _distinct_pairs(enrollments).groupBy("CourseID").agg(F.count(F.lit(1)).alias("n"))
    return (courses.join(sizes, "CourseID", "left")
            .withColumn("num_students", F.coalesce("n", F.lit(0)).cast("bigint")).drop("n"))


def top_courses_per_department(courses: DataFrame, enrollments: DataFrame, k: int = 3) -> DataFrame:
    """The k courses with most distinct students in each course department."""
    sized = _course_sizes(courses, enrollments)
    ranked = top_k_per_group(sized, k, ["DepartmentID"],
                             [F.col("num_students").desc(), F.col("CourseID").asc()])
    return ranked.select("DepartmentID", "rank", "CourseID", "Name", "num_students")


def course_size_rank(courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Each course's distinct students, dense rank within its department (largest first)
    and share of the department's total; the share is NULL when that total is 0."""
    sized = _course_sizes(courses, enrollments).select("CourseID", "DepartmentID", "num_students")
    ranked = dense_rank_within(sized, ["DepartmentID"], "num_students", "dept_rank")
    totals = sized.groupBy("DepartmentID").agg(F.sum("num_students").alias("__dept_total"))
    joined = ranked.join(totals, ranked["DepartmentID"].eqNullSafe(totals["DepartmentID"]))
    share = F.when(F.col("__dept_total") == 0, F.lit(None)).otherwise(
        F.col("num_students") / F.col("__dept_total"))
    return joined.select("CourseID", ranked["DepartmentID"], "num_students", "dept_rank",
                         share.cast("double").alias("share"))


def department_summary(departments: DataFrame, students: DataFrame, instructors: DataFrame,
                       courses: DataFrame, enrollments: DataFrame) -> DataFrame:
    """Per department: students, instructors, courses, enrollment rows in its courses and
    distinct students among them; zeros where nothing matches."""
    s = students.groupBy("DepartmentID").agg(F.count(F.lit(1)).alias("students"))
    i = instructors.groupBy("DepartmentID").agg(F.count(F.lit(1)).alias("instructors"))
    c = courses.groupBy("DepartmentID").agg(F.count(F.lit(1)).alias("courses"))
    per_pair = (enrollments.join(_course_dims(courses, "DepartmentID"), "CourseID", "inner")
                .groupBy("DepartmentID", "StudentID").agg(F.count(F.lit(1)).alias("n")))
    e = per_pair.groupBy("DepartmentID").agg(
        F.sum("n").alias("enrollments"), F.count(F.lit(1)).alias("enrolled_students"))
    out = departments.select("DepartmentID", "Name")
    for part in (s, i, c, e):
        out = out.join(part, "DepartmentID", "left")
    counts = ("students", "instructors", "courses", "enrollments", "enrolled_students")
    return out.select("DepartmentID", "Name",
                      *[F.coalesce(F.col(x), F.lit(0)).cast("bigint").alias(x) for x in counts])


def core_coverage_by_department(docs: DataFrame, instructors: DataFrame,
                                course_type: str = "Core") -> DataFrame:
    """Relational division per department: instructors teaching every course document of
    that department with the given type (exact match)."""
    core = docs.where((F.col("CourseType") == F.lit(course_type))
                      & F.col("DepartmentName").isNotNull()).select(
        "DepartmentName", "InstructorID", "CourseID")
    covering = divide(core, core, by=["InstructorID"], over="CourseID",
                      partition=["DepartmentName"], count_name="num_core_courses")
    return (covering.join(instructors.select("InstructorID", "Name"), "InstructorID", "inner")
            .select("DepartmentName", "InstructorID", "Name",
                    F.col("num_core_courses").cast("bigint").alias("num_core_courses")))


# Distinct courses per block when a student's course list is split for the pair join.
PAIR_BLOCK = 2048


def shared_students(pairs: DataFrame, block: int = PAIR_BLOCK) -> DataFrame:
    """(course_a, course_b, shared) for all courses a < b that share a student.

    ``pairs`` holds distinct (StudentID, CourseID) and is read several times, so it should be
    a stored table. Each student's courses are gathered in a list, and pairs are counted over
    many lists at a time (see :func:`~docnest.operators.pairs.count_pairs`).

    A student with d courses yields d*(d-1)/2 pairs, all from one join key. To keep a
    heavy student from landing in one task, each student's courses are dealt into
    ceil(d / block) blocks and every pair of blocks (i <= j) becomes its own join key
    (student, i, j): the left side repeats a row for every j >= i, the right side for
    every i <= j. Only students above ``block`` courses take this path; there are at
    most rows/block of them, so their list is broadcast after a size check.
    """
    # Students needing more than one block: at most (rows / block) of them.
    heavy = sized_broadcast(
        pairs.groupBy("StudentID").agg(F.count(F.lit(1)).alias("d"))
        .where(F.col("d") > block)
        .select("StudentID", F.ceil(F.col("d") / F.lit(block)).cast("int").alias("blocks")))
    light = pairs.join(heavy, "StudentID", "left_anti")
    taken = deal(light.where(F.col("StudentID").isNotNull()), "StudentID").groupBy("StudentID").agg(
        F.collect_list("CourseID").alias("taken"))
    light_pairs = count_pairs(taken.select("taken"))
    dealt = (pairs.join(heavy, "StudentID")
             .withColumn("blk", F.pmod(F.xxhash64("CourseID"), F.col("blocks")).cast("int")))
    others = F.sequence(F.lit(0), F.col("blocks") - 1)
    left = dealt.select("StudentID", F.col("CourseID").alias("a"), F.col("blk").alias("i"),
                        F.explode(F.filter(others, lambda j: j >= F.col("blk"))).alias("j"))
    right = dealt.select("StudentID", F.col("CourseID").alias("b"), F.col("blk").alias("j"),
                         F.explode(F.filter(others, lambda i: i <= F.col("blk"))).alias("i"))
    heavy_pairs = (left.join(right, ["StudentID", "i", "j"])
                   .where((F.col("i") < F.col("j")) | (F.col("a") < F.col("b")))
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"), F.lit(1).cast("bigint").alias("n")))
    return (light_pairs.unionByName(heavy_pairs)
            .groupBy(F.col("a").alias("course_a"), F.col("b").alias("course_b"))
            .agg(F.sum("n").alias("shared")))


def co_enrollment_pairs(enrollments: DataFrame, min_shared: int = 25,
                        block: int = PAIR_BLOCK) -> DataFrame:
    """Course pairs (a < b) sharing at least ``min_shared`` distinct students.

    A course with fewer than ``min_shared`` distinct students cannot be in such a pair,
    so those courses are removed before pairs are counted (see :func:`shared_students`).
    """
    pairs = materialize(_distinct_pairs(enrollments), "co-enrollment-pairs")
    big = (pairs.groupBy("CourseID").agg(F.count(F.lit(1)).alias("n"))
           .where(F.col("n") >= min_shared).select("CourseID"))
    return shared_students(pairs.join(sized_broadcast(big), "CourseID", "left_semi"), block).where(F.col("shared") >= min_shared)


# ---------------------------------------------------------------- jobs

def course_roster_rows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return course_roster_rows(t.enrollments, t.students)


def student_schedules_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return student_schedules(t.students, t.enrollments)


def courses_per_student_histogram_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return courses_per_student_histogram(t.students, t.enrollments)


def instructor_workload_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return instructor_workload(t.instructors, t.courses, t.enrollments)


def department_enrollment_rollup_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return department_enrollment_rollup(t.enrollments, t.courses)


def course_type_pivot_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_type_pivot(read_university(spark, tables_dir).courses)


def cross_department_share_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return cross_department_share(t.enrollments, t.students, t.courses)


def course_age_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return course_age_profile(t.enrollments, t.students)


def monthly_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return monthly_enrollments(t.enrollments, t.courses)


def enrollment_cohorts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return enrollment_cohorts(t.enrollments, t.students)


def top_courses_per_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return top_courses_per_department(t.courses, t.enrollments)


def course_size_rank_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return course_size_rank(t.courses, t.enrollments)


def department_summary_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    return department_summary(t.departments, t.students, t.instructors, t.courses, t.enrollments)


def core_coverage_by_department_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = read_university(spark, tables_dir)
    docs = read_collection(spark, f"{tables_dir.rstrip('/')}/course_docs.parquet")
    return core_coverage_by_department(docs, t.instructors)


def co_enrollment_pairs_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return co_enrollment_pairs(read_university(spark, tables_dir).enrollments)


COURSE_ROSTER_ROWS_SQL = """
SELECT e.StudentID, s.Name, s.Age, e.EnrollmentDate
FROM enrollments e LEFT JOIN students s ON s.StudentID = e.StudentID
WHERE e.CourseID = 7
"""

STUDENT_SCHEDULES_SQL = """
SELECT s.StudentID,
       COALESCE(list_sort(list_distinct(list(e.CourseID) FILTER (WHERE e.CourseID IS NOT NULL))), []::BIGINT[]) AS courses,
       CAST(COUNT(DISTINCT e.CourseID) AS INTEGER) AS num_courses
FROM students s LEFT JOIN enrollments e ON e.StudentID = s.StudentID
GROUP BY s.StudentID
"""

COURSES_PER_STUDENT_HISTOGRAM_SQL = """
SELECT CAST(n AS INTEGER) AS num_courses, COUNT(*) AS students FROM (
  SELECT s.StudentID, COUNT(DISTINCT e.CourseID) AS n
  FROM students s LEFT JOIN enrollments e ON e.StudentID = s.StudentID
  GROUP BY s.StudentID) GROUP BY n
"""

INSTRUCTOR_WORKLOAD_SQL = """
SELECT i.InstructorID,
       (SELECT COUNT(*) FROM courses c WHERE c.InstructorID = i.InstructorID) AS courses_taught,
       (SELECT COUNT(*) FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
         WHERE c.InstructorID = i.InstructorID) AS enrollments,
       (SELECT COUNT(DISTINCT e.StudentID) FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
         WHERE c.InstructorID = i.InstructorID) AS distinct_students
FROM instructors i
"""

DEPARTMENT_ENROLLMENT_ROLLUP_SQL = """
SELECT CASE GROUPING(c.DepartmentID, c.CourseType) WHEN 0 THEN 'detail' WHEN 1 THEN 'department'
            ELSE 'total' END AS level,
       c.DepartmentID, c.CourseType, COUNT(*) AS enrollments
FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
GROUP BY ROLLUP (c.DepartmentID, c.CourseType)
"""

COURSE_TYPE_PIVOT_SQL = """
SELECT DepartmentID,
       COUNT(*) FILTER (WHERE CourseType = 'Core') AS core,
       COUNT(*) FILTER (WHERE CourseType = 'Elective') AS elective,
       COUNT(*) FILTER (WHERE CourseType IS NULL OR CourseType NOT IN ('Core', 'Elective')) AS other
FROM courses GROUP BY DepartmentID
"""

CROSS_DEPARTMENT_SHARE_SQL = """
SELECT c.DepartmentID, COUNT(*) AS total,
       COUNT(*) FILTER (WHERE s.DepartmentID <> c.DepartmentID) AS cross_rows,
       (COUNT(*) FILTER (WHERE s.DepartmentID <> c.DepartmentID))::DOUBLE / COUNT(*) AS share
FROM enrollments e JOIN students s ON s.StudentID = e.StudentID
JOIN courses c ON c.CourseID = e.CourseID
GROUP BY c.DepartmentID
"""

COURSE_AGE_PROFILE_SQL = """
SELECT p.CourseID, COUNT(*) AS students, AVG(s.Age)::DOUBLE AS avg_age, MIN(s.Age) AS min_age,
       MAX(s.Age) AS max_age
FROM (SELECT DISTINCT StudentID, CourseID FROM enrollments) p
JOIN students s ON s.StudentID = p.StudentID
WHERE s.Age IS NOT NULL
GROUP BY p.CourseID
"""

MONTHLY_ENROLLMENTS_SQL = """
SELECT CAST(date_trunc('month', e.EnrollmentDate) AS DATE) AS month, c.DepartmentID,
       COUNT(*) AS enrollments, COUNT(DISTINCT e.StudentID) AS students
FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
WHERE e.EnrollmentDate IS NOT NULL
GROUP BY 1, 2
"""

ENROLLMENT_COHORTS_SQL = """
SELECT CAST(year(first) AS INTEGER) AS cohort_year, COUNT(*) AS students, AVG(n)::DOUBLE AS avg_courses
FROM (SELECT e.StudentID, MIN(e.EnrollmentDate) AS first, COUNT(DISTINCT e.CourseID) AS n
      FROM enrollments e WHERE e.StudentID IN (SELECT StudentID FROM students)
      GROUP BY e.StudentID)
GROUP BY 1
"""

_COURSE_SIZES_CTE = """
WITH sized AS (
  SELECT c.CourseID, c.Name, c.DepartmentID,
         (SELECT COUNT(DISTINCT e.StudentID) FROM enrollments e WHERE e.CourseID = c.CourseID) AS num_students
  FROM courses c
)
"""

TOP_COURSES_PER_DEPARTMENT_SQL = _COURSE_SIZES_CTE + """
SELECT DepartmentID, CAST(rank AS INTEGER) AS rank, CourseID, Name, num_students FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY DepartmentID ORDER BY num_students DESC, CourseID) AS rank
  FROM sized) WHERE rank <= 3
"""

COURSE_SIZE_RANK_SQL = _COURSE_SIZES_CTE + """
SELECT CourseID, DepartmentID, num_students,
       CAST(DENSE_RANK() OVER (PARTITION BY DepartmentID ORDER BY num_students DESC) AS INTEGER) AS dept_rank,
       num_students::DOUBLE / NULLIF(SUM(num_students) OVER (PARTITION BY DepartmentID), 0) AS share
FROM sized
"""

DEPARTMENT_SUMMARY_SQL = """
SELECT d.DepartmentID, d.Name,
  (SELECT COUNT(*) FROM students s WHERE s.DepartmentID = d.DepartmentID) AS students,
  (SELECT COUNT(*) FROM instructors i WHERE i.DepartmentID = d.DepartmentID) AS instructors,
  (SELECT COUNT(*) FROM courses c WHERE c.DepartmentID = d.DepartmentID) AS courses,
  (SELECT COUNT(*) FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
    WHERE c.DepartmentID = d.DepartmentID) AS enrollments,
  (SELECT COUNT(DISTINCT e.StudentID) FROM enrollments e JOIN courses c ON c.CourseID = e.CourseID
    WHERE c.DepartmentID = d.DepartmentID) AS enrolled_students
FROM departments d
"""

CORE_COVERAGE_BY_DEPARTMENT_SQL = """
WITH core AS (
  SELECT DISTINCT DepartmentName, CourseID, InstructorID FROM course_docs
  WHERE CourseType = 'Core' AND DepartmentName IS NOT NULL
), totals AS (
  SELECT DepartmentName, COUNT(DISTINCT CourseID) AS n FROM core GROUP BY DepartmentName
)
SELECT c.DepartmentName, i.InstructorID, i.Name, COUNT(DISTINCT c.CourseID) AS num_core_courses
FROM core c JOIN instructors i ON i.InstructorID = c.InstructorID
JOIN totals t ON t.DepartmentName = c.DepartmentName
GROUP BY c.DepartmentName, i.InstructorID, i.Name, t.n
HAVING COUNT(DISTINCT c.CourseID) = t.n
"""

CO_ENROLLMENT_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT StudentID, CourseID FROM enrollments)
SELECT a.CourseID AS course_a, b.CourseID AS course_b, COUNT(*) AS shared
FROM p a JOIN p b ON a.StudentID = b.StudentID AND a.CourseID < b.CourseID
GROUP BY 1, 2 HAVING COUNT(*) >= 25
"""
