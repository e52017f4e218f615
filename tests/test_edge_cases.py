"""Expected answers on the hand-sized university of ``tests.fixtures``."""

import datetime as dt

import pytest

from docnest.operators import BrokenReferenceError
from docnest.plans import analytics, migrate
from docnest.plans.collections import unnest_course_documents

from tests.fixtures import tiny_university


@pytest.fixture(scope="module")
def uni(spark):
    return tiny_university(spark)


@pytest.fixture(scope="module")
def docs(uni):
    return migrate.course_documents(uni.courses, uni.departments, uni.instructors,
                                    uni.enrollments, uni.students).cache()


def test_instructor_in_unknown_department_is_kept(uni):
    rows = migrate.instructor_documents(uni.instructors).where("InstructorID = 5").collect()
    assert [tuple(r) for r in rows] == [(5, "I5", 9)]


def test_nested_totals_count_unknown_students_and_repeats(docs):
    totals = {r.CourseID: r.TotalEnrollments for r in docs.collect()}
    assert totals == {1: 3, 2: 0, 3: 2, 4: 2, 5: 1}


def test_nested_elements_are_ordered_with_nulls_first(docs):
    course3 = docs.where("CourseID = 3").first().EnrolledStudents
    assert [e.StudentID for e in course3] == [None, 1]
    assert course3[0].EnrollmentDate == dt.datetime(2022, 3, 1)
    course4 = docs.where("CourseID = 4").first().EnrolledStudents
    assert [e.EnrollmentDate for e in course4] == [None, dt.datetime(2023, 5, 5)]


def test_no_broken_references(uni):
    assert migrate.broken_references(uni.students, uni.courses, uni.departments,
                                     uni.instructors).count() == 0


def test_roster_as_parallel_arrays(docs):
    row = analytics.course_roster(docs, 1).collect()
    assert [(list(r.Name), list(r.Age)) for r in row] == [(["S1", "S2", "S3"], [18, 21, None])]
    empty = analytics.course_roster(docs, 2).collect()
    assert [(list(r.Name), list(r.Age)) for r in empty] == [([], [])]
    unknown = analytics.course_roster(docs, 3).collect()
    assert [(list(r.Name), list(r.Age)) for r in unknown] == [([None, "S1"], [None, 18])]
    assert analytics.course_roster(docs, 77).count() == 0


def test_instructor_average(docs):
    assert analytics.instructor_avg_enrollment(docs, 1).first().avg_students == 1.5
    rows = analytics.instructor_avg_enrollment(docs, 5).collect()
    assert len(rows) == 1 and rows[0].avg_students is None


def test_department_courses_keep_twins(docs):
    names = [r.Name for r in analytics.department_courses(docs, 2).collect()]
    assert names == ["Twin", "Twin"]


def test_students_per_department(uni):
    got = {tuple(r) for r in analytics.students_per_department(uni.students).collect()}
    assert got == {(1, 2), (2, 2)}


def test_division(docs, uni):
    cse = analytics.instructors_covering_core(docs, uni.instructors, "CSE").collect()
    assert [tuple(r) for r in cse] == [(1, "I1", 2)]
    assert analytics.instructors_covering_core(docs, uni.instructors, "MTH").count() == 0
    assert analytics.instructors_covering_core(docs, uni.instructors, "SSH").count() == 0


def test_division_ignores_repeated_documents(docs, uni):
    twice = docs.unionByName(docs)
    cse = analytics.instructors_covering_core(twice, uni.instructors, "CSE").collect()
    assert [tuple(r) for r in cse] == [(1, "I1", 2)]


def test_top_courses_tie_break(docs):
    rows = [tuple(r) for r in analytics.top_courses(docs, 2).collect()]
    assert rows == [(1, 1, "C1", 3), (2, 3, "C3", 2)]


def test_unnest_keeps_empty_lists_and_positions(docs):
    rows = unnest_course_documents(docs).collect()
    assert sum(1 for r in rows if r.CourseID == 2) == 1
    empty = [r for r in rows if r.CourseID == 2][0]
    assert empty.pos is None and empty.StudentID is None
    assert sorted(r.pos for r in rows if r.CourseID == 1) == [0, 1, 2]


@pytest.mark.parametrize("change", ["student_department_9", "student_department_null"])
def test_student_documents_fail_on_broken_department(spark, change):
    extra = (5, "S5", 20, 9) if change.endswith("9") else (5, "S5", 20, None)
    from tests.fixtures import STUDENT_ROWS

    uni = tiny_university(spark, students=STUDENT_ROWS + [extra])
    with pytest.raises(BrokenReferenceError):
        migrate.student_documents(uni.students, uni.departments)
    broken = migrate.broken_references(uni.students, uni.courses, uni.departments, uni.instructors)
    assert [(r.table_name, r.row_id) for r in broken.collect()] == [("students", 5)]


def test_course_with_two_broken_keys_gives_two_rows(spark):
    from tests.fixtures import COURSE_ROWS

    uni = tiny_university(spark, courses=COURSE_ROWS + [(6, "C6", 9, 99, "Core")])
    broken = migrate.broken_references(uni.students, uni.courses, uni.departments, uni.instructors)
    assert sorted((r.column_name, r.missing_key) for r in broken.collect()) == [
        ("DepartmentID", 9), ("InstructorID", 99)]
    with pytest.raises(BrokenReferenceError):
        migrate.course_documents(uni.courses, uni.departments, uni.instructors,
                                 uni.enrollments, uni.students)
