"""Laws of the synthetic generators and their repeatability."""

import datetime as dt
from collections import Counter

import pytest
from pyspark.sql import functions as F

from docnest.plans import generate


@pytest.fixture(scope="module")
def sized(spark):
    n_students, n_courses = 1700, 100
    base = generate.generate_base_enrollments(spark, n_students, n_courses, seed=7).collect()
    extra = generate.generate_extra_enrollments(spark, n_students, n_courses, seed=7).collect()
    return n_students, n_courses, base, extra


def test_base_phase_laws(sized):
    n_students, n_courses, base, _ = sized
    students = [r.StudentID for r in base]
    assert len(students) == len(set(students))
    assert all(1 <= s <= n_students for s in students)
    per_course = Counter(r.CourseID for r in base)
    sizes = [per_course.get(c, 0) for c in range(1, n_courses + 1)]
    assert max(sizes) <= 10
    for i, size in enumerate(sizes):
        if size < 3:
            assert all(s == 0 for s in sizes[i + 1:])


def test_extra_phase_laws(sized):
    n_students, n_courses, base, extra = sized
    base_students = {r.StudentID for r in base}
    per_student = Counter(r.StudentID for r in extra)
    assert not base_students & set(per_student)
    assert base_students | set(per_student) == set(range(1, n_students + 1))
    assert all(2 <= n <= 5 for n in per_student.values())
    pairs = [(r.StudentID, r.CourseID) for r in extra]
    assert len(pairs) == len(set(pairs))
    assert all(1 <= c <= n_courses for _, c in pairs)


def test_students_are_dealt_in_random_order(sized):
    n_students, _, base, _ = sized
    dealt = [r.StudentID for r in sorted(base, key=lambda r: r.CourseID)]
    steps = Counter((b - a) % n_students for a, b in zip(dealt, dealt[1:]))
    assert max(steps.values()) < 10
    quarters = Counter(4 * (s - 1) // n_students for s in dealt)
    assert all(abs(quarters[q] - len(dealt) / 4) < 60 for q in range(4))


@pytest.mark.parametrize("n", [1, 2, 3, 64, 997])
def test_shuffled_positions_can_be_undone(spark, n):
    there = spark.range(n).select("id", generate.shuffled(F.col("id"), n, 5).alias("place"))
    rows = there.select("id", "place", generate.shuffled(F.col("place"), n, 5, inverse=True).alias("back")).collect()
    assert sorted(r.place for r in rows) == list(range(n)) and all(r.back == r.id for r in rows)


def test_draws_are_uniform(spark):
    rows = generate.generate_students(spark, 8000, 8, seed=3).groupBy("DepartmentID").count().collect()
    assert len(rows) == 8 and sum((r["count"] - 1000) ** 2 / 1000 for r in rows) < 30


def test_students_run_out(spark):
    base = generate.generate_base_enrollments(spark, 20, 50, seed=3).collect()
    assert sorted(r.StudentID for r in base) == list(range(1, 21))
    extra = generate.generate_extra_enrollments(spark, 20, 50, seed=3).collect()
    assert extra == []


def test_extra_courses_capped_by_course_count(spark):
    extra = generate.generate_extra_enrollments(spark, 500, 2, seed=5).collect()
    per_student = Counter(r.StudentID for r in extra)
    assert per_student and all(n == 2 for n in per_student.values())


def test_enrollments_dates_and_uniqueness(spark):
    rows = generate.generate_enrollments(spark, 1700, 100, seed=11).collect()
    pairs = [(r.StudentID, r.CourseID) for r in rows]
    assert len(pairs) == len(set(pairs))
    assert 2400 <= len(rows) <= 7300
    assert all(dt.date(2020, 1, 1) <= r.EnrollmentDate <= dt.date(2024, 1, 1) for r in rows)
    assert {r.StudentID for r in rows} == set(range(1, 1701))


def test_repeatable_whatever_the_partitioning(spark):
    a = generate.generate_enrollments(spark, 900, 60, seed=21).collect()
    b = generate.generate_enrollments(spark, 900, 60, seed=21).repartition(7).collect()
    assert sorted(a) == sorted(b)
    c = generate.generate_enrollments(spark, 900, 60, seed=22).collect()
    assert sorted(a) != sorted(c)


def test_courses_taught_in_their_department(spark):
    instructors = generate.generate_instructors(spark, 50, 5, seed=2)
    courses = generate.generate_courses(spark, 100, instructors, seed=2)
    home = {r.InstructorID: r.DepartmentID for r in instructors.collect()}
    rows = courses.collect()
    assert sorted(r.CourseID for r in rows) == list(range(1, 101))
    assert all(home[r.InstructorID] == r.DepartmentID for r in rows)
    assert all(r.CourseType == "Core" and r.Name == f"Course_{r.CourseID}" for r in rows)


def test_students_and_instructors(spark):
    students = generate.generate_students(spark, 300, 12, seed=1).collect()
    assert all(18 <= r.Age <= 25 and 1 <= r.DepartmentID <= 12 for r in students)
    assert [r.Name for r in students[:2]] == ["Student_1", "Student_2"]
    instructors = generate.generate_instructors(spark, 40, 12, seed=1).collect()
    assert all(1 <= r.DepartmentID <= 12 for r in instructors)
    assert len({r.DepartmentID for r in students}) > 1


def test_generate_university_writes_parents_first(spark, small_dir, tmp_dir):
    from docnest.sources import read_university

    source = read_university(spark, small_dir)
    tables = generate.generate_university(spark, source.departments, 10, 400, 30, seed=9)
    report = {r.table_name: r.row_count for r in generate.write_university(tables, tmp_dir).collect()}
    assert report["departments"] == source.departments.count()
    assert report["instructors"] == 10 and report["students"] == 400 and report["courses"] == 30
    written = read_university(spark, tmp_dir)
    assert written.enrollments.join(written.students, "StudentID", "left_anti").count() == 0
    assert written.enrollments.join(written.courses, "CourseID", "left_anti").count() == 0
