"""Repeatable synthetic university tables, generated by Spark at any size.

Every random choice is a seeded hash of the row's keys (``docnest.functions.draw``),
so the same sizes and seed give the same rows however the job is partitioned.

Enrollments come in two phases. First each course, in id order, takes 3-10 students
nobody has taken yet, from a seeded permutation of all students, until they run out.
The running quota total is computed within blocks of courses plus block offsets, so no
window spans all courses, and the permutation is computed row by row (``shuffled``), so it
needs no global shuffle and can be inverted to tell which students the first phase used
without a join. Then every other student draws 2-5
distinct courses by Floyd's sampling, written as a single ``aggregate`` expression.
"""

from __future__ import annotations

import datetime as _dt
import hashlib

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from docnest.functions import draw, draw_between
from docnest.operators import bounded_broadcast, row_number_in_blocks
from docnest.sources import read_university, write_tables

DEFAULT_SEED = 2024
# Quota of first-phase students per course, and of courses per second-phase student.
BASE_QUOTA = (3, 10)
EXTRA_COURSES = (2, 5)
# Enrollment dates are drawn uniformly from this inclusive range.
FIRST_DATE = _dt.date(2020, 1, 1)
LAST_DATE = _dt.date(2024, 1, 1)
# Courses per block when accumulating first-phase quotas.
QUOTA_BLOCK = 4096


def generate_departments(departments: DataFrame) -> DataFrame:
    """Source department names numbered 1.. in ascending source DepartmentID.

    Positions are computed in blocks of ids (``row_number_in_blocks``), so no single
    task sorts the whole table.
    """
    ranked = row_number_in_blocks(departments.select("DepartmentID", "Name"), [], "DepartmentID",
                                  QUOTA_BLOCK, "__position")
    return ranked.select(F.col("__position").cast("bigint").alias("DepartmentID"), "Name")


def generate_instructors(spark: SparkSession, n: int, n_departments: int,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Instructors 1..n named ``Instructor_<id>``, each in a uniformly drawn department."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "InstructorID")
    return ids.select(
        "InstructorID", F.concat(F.lit("Instructor_"), F.col("InstructorID").cast("string")).alias("Name"),
        draw_between(seed, "instructor_department", 1, n_departments, "InstructorID").alias("DepartmentID"))


def generate_students(spark: SparkSession, n: int, n_departments: int,
                      seed: int = DEFAULT_SEED) -> DataFrame:
    """Students 1..n named ``Student_<id>``, aged 18-25, in uniformly drawn departments."""
    ids = spark.range(1, n + 1).withColumnRenamed("id", "StudentID")
    return ids.select(
        "StudentID", F.concat(F.lit("Student_"), F.col("StudentID").cast("string")).alias("Name"),
        draw_between(seed, "student_age", 18, 25, "StudentID").cast("int").alias("Age"),
        draw_between(seed, "student_department", 1, n_departments, "StudentID").alias("DepartmentID"))


def generate_courses(spark: SparkSession, n: int, instructors: DataFrame,
                     seed: int = DEFAULT_SEED, n_instructors: int | None = None) -> DataFrame:
    """Core courses 1..n named ``Course_<id>``; each draws a department among those with
    instructors, then one of that department's instructors.

    ``n_instructors``, when the caller knows it, bounds the instructor table's size.
    """
    staffed = instructors.groupBy("DepartmentID").agg(F.count(F.lit(1)).alias("dept_size"))
    staffed = staffed.withColumn("dept_rank", F.row_number().over(Window.orderBy("DepartmentID")))
    n_staffed = staffed.count()
    if n_staffed == 0:
        raise ValueError("no department has an instructor")
    n_instructors = n_instructors if n_instructors is not None else instructors.count()
    ranked = row_number_in_blocks(instructors.select("InstructorID", "DepartmentID"),
                                  ["DepartmentID"], "InstructorID", QUOTA_BLOCK, "inst_rank")
    ids = spark.range(1, n + 1).withColumnRenamed("id", "CourseID")
    placed = (ids.withColumn("dept_rank", draw_between(seed, "course_department", 1, n_staffed, "CourseID"))
              .join(bounded_broadcast(staffed, n_staffed), "dept_rank")
              .withColumn("inst_rank", (F.pmod(draw(seed, "course_instructor", "CourseID"),
                                               F.col("dept_size")) + 1).cast("int")))
    taught = placed.join(bounded_broadcast(ranked, n_instructors), ["DepartmentID", "inst_rank"])
    return taught.select(
        "CourseID", F.concat(F.lit("Course_"), F.col("CourseID").cast("string")).alias("Name"),
        "DepartmentID", "InstructorID", F.lit("Core").alias("CourseType"))


def _seeded_int(seed: int, tag: str) -> int:
    return int(hashlib.md5(f"{seed}:{tag}".encode()).hexdigest()[:15], 16)


def shuffled(position: Column, n: int, seed: int, inverse: bool = False) -> Column:
    """The place of each position 0..n-1 in a seeded random order, or with ``inverse`` the way back.

    A swap-or-not shuffle: every round pairs the positions whose sum is the round's key
    (modulo ``n``) and swaps a pair or not by a hash. Each round undoes itself, so running
    them backwards inverts the whole.
    """
    n = max(n, 1)
    rounds = [F.struct(F.lit(i).alias("number"), F.lit(_seeded_int(seed, f"deal_{i}") % n).cast("long").alias("key"))
              for i in range(n.bit_length() + 8)]

    def swap_or_not(place, step):
        partner = F.pmod(step["key"] - place, F.lit(n).cast("long"))
        swap = F.xxhash64(F.lit(seed), step["number"], F.greatest(place, partner)).bitwiseAND(F.lit(1)) == 1
        return F.when(swap, partner).otherwise(place)

    return F.aggregate(F.array(*(reversed(rounds) if inverse else rounds)), position.cast("long"), swap_or_not)


def _course_quotas(spark: SparkSession, n_courses: int, seed: int) -> DataFrame:
    """Per course: its quota and the zero-based position where its students start."""
    courses = spark.range(1, n_courses + 1).select(
        F.col("id").alias("CourseID"),
        draw_between(seed, "base_quota", BASE_QUOTA[0], BASE_QUOTA[1], "id").alias("quota"),
        F.floor((F.col("id") - 1) / QUOTA_BLOCK).alias("block"))
    within = Window.partitionBy("block").orderBy("CourseID").rowsBetween(Window.unboundedPreceding, -1)
    courses = courses.withColumn("offset", F.coalesce(F.sum("quota").over(within), F.lit(0)))
    blocks = courses.groupBy("block").agg(F.sum("quota").alias("block_quota"))
    # One row per block of QUOTA_BLOCK courses: a small table.
    before = Window.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("block_start", F.coalesce(F.sum("block_quota").over(before), F.lit(0)))
    n_blocks = -(-n_courses // QUOTA_BLOCK)
    return (courses.join(bounded_broadcast(blocks.select("block", "block_start"), n_blocks), "block")
            .select("CourseID", "quota", (F.col("block_start") + F.col("offset")).alias("start")))


def generate_base_enrollments(spark: SparkSession, n_students: int, n_courses: int,
                              seed: int = DEFAULT_SEED) -> DataFrame:
    """First phase: (StudentID, CourseID), each course dealt 3-10 unused students in turn."""
    quotas = _course_quotas(spark, n_courses, seed)
    end = F.least(F.col("start") + F.col("quota"), F.lit(n_students))
    dealt = (quotas.where(F.col("start") < F.lit(n_students))
             .select("CourseID", F.explode(F.sequence(F.col("start"), end - 1)).alias("pos")))
    return dealt.select((shuffled(F.col("pos"), n_students, seed) + 1).alias("StudentID"), "CourseID")


def _students_used(spark: SparkSession, n_students: int, n_courses: int, seed: int) -> int:
    total = _course_quotas(spark, n_courses, seed).agg(F.sum("quota")).first()[0] or 0
    return min(n_students, int(total))


def generate_extra_enrollments(spark: SparkSession, n_students: int, n_courses: int,
                               seed: int = DEFAULT_SEED) -> DataFrame:
    """Second phase: every student the first phase did not use takes 2-5 distinct courses."""
    used = _students_used(spark, n_students, n_courses, seed)
    ids = spark.range(1, n_students + 1).withColumnRenamed("id", "StudentID")
    rest = ids.where(shuffled(F.col("StudentID") - 1, n_students, seed, inverse=True) >= F.lit(used))
    k = F.least(draw_between(seed, "extra_count", EXTRA_COURSES[0], EXTRA_COURSES[1], "StudentID"),
                F.lit(n_courses))

    def floyd_step(chosen, j):
        t = F.pmod(draw(seed, "extra_course", F.col("StudentID"), j), j) + 1
        return F.when(F.array_contains(chosen, t), F.array_append(chosen, j)).otherwise(
            F.array_append(chosen, t))

    empty = F.array().cast("array<bigint>")
    picks = F.when(k > 0, F.aggregate(F.sequence(F.lit(n_courses) - k + 1, F.lit(n_courses)).cast(
        "array<bigint>"), empty, floyd_step)).otherwise(empty)
    return rest.select("StudentID", F.explode(picks).alias("CourseID"))


def generate_enrollments(spark: SparkSession, n_students: int, n_courses: int,
                         seed: int = DEFAULT_SEED) -> DataFrame:
    """Both phases, each pair dated uniformly within FIRST_DATE..LAST_DATE inclusive."""
    pairs = generate_base_enrollments(spark, n_students, n_courses, seed).unionByName(
        generate_extra_enrollments(spark, n_students, n_courses, seed))
    days = (LAST_DATE - FIRST_DATE).days
    offset = draw_between(seed, "enrollment_date", 0, days, "StudentID", "CourseID").cast("int")
    return pairs.select("StudentID", "CourseID",
                        F.date_add(F.lit(FIRST_DATE), offset).alias("EnrollmentDate"))


def generate_university(spark: SparkSession, departments: DataFrame, n_instructors: int,
                        n_students: int, n_courses: int, seed: int = DEFAULT_SEED) -> dict[str, DataFrame]:
    """All five synthetic tables, keys consistent across them."""
    depts = generate_departments(departments)
    n_departments = depts.count()
    instructors = generate_instructors(spark, n_instructors, n_departments, seed)
    return {
        "departments": depts,
        "instructors": instructors,
        "students": generate_students(spark, n_students, n_departments, seed),
        "courses": generate_courses(spark, n_courses, instructors, seed, n_instructors),
        "enrollments": generate_enrollments(spark, n_students, n_courses, seed),
    }


def write_university(tables: dict[str, DataFrame], target: str,
                     mode: str = "errorifexists") -> DataFrame:
    """Write generated tables parents first; returns (table_name, row_count)."""
    spark = next(iter(tables.values())).sparkSession
    counts = write_tables(tables, target, mode=mode)
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- jobs
# The generators take their sizes from the source tables.

def _sizes(spark: SparkSession, tables_dir: str) -> dict[str, int]:
    t = read_university(spark, tables_dir)
    return {name: getattr(t, name).count()
            for name in ("departments", "instructors", "students", "courses")}


def generate_departments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return generate_departments(read_university(spark, tables_dir).departments)


def generate_instructors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return generate_instructors(spark, s["instructors"], s["departments"])


def generate_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return generate_students(spark, s["students"], s["departments"])


def generate_courses_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    instructors = generate_instructors(spark, s["instructors"], s["departments"])
    return generate_courses(spark, s["courses"], instructors, n_instructors=s["instructors"])


def generate_base_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return generate_base_enrollments(spark, s["students"], s["courses"])


def generate_extra_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    s = _sizes(spark, tables_dir)
    return generate_extra_enrollments(spark, s["students"], s["courses"])


def generate_enrollments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from docnest.session import scratch_path

    s = _sizes(spark, tables_dir)
    target = scratch_path(spark, "generated_enrollments")
    generate_enrollments(spark, s["students"], s["courses"]).write.parquet(target)
    return spark.read.schema("StudentID bigint, CourseID bigint, EnrollmentDate date").parquet(target)


def generate_university_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    from docnest.session import scratch_path

    s = _sizes(spark, tables_dir)
    tables = generate_university(spark, read_university(spark, tables_dir).departments,
                                 s["instructors"], s["students"], s["courses"])
    return write_university(tables, scratch_path(spark, "generated_university"))


GENERATE_DEPARTMENTS_SQL = """
SELECT CAST(ROW_NUMBER() OVER (ORDER BY DepartmentID) AS BIGINT) AS DepartmentID, Name FROM departments
"""
