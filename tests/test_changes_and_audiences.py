"""Change feeds in any order, and summaries that combine, against plain Python."""

import random

import pytest

from docnest.plans import audiences
from docnest.schemas import ENROLLMENTS
from docnest.sources import read_university

from tests.compare import assert_same, spark_rows

FEED = "StudentID bigint, CourseID bigint, ChangeDate date, Change string"


def test_summaries_combine_as_if_taken_at_once(spark):
    rows = [(student, course, None) for course in range(1, 7) for student in range(course * 700)] + [(None, 1, None), (5, 1, None)]
    enrollments = spark.createDataFrame(rows, ENROLLMENTS)
    groups = spark.createDataFrame([("odd", 1), ("odd", 3), ("odd", 5), ("all", 6), ("all", 1), ("few", 1), ("none", 99), (None, 1)],
                                   "team string, CourseID long")
    whole = audiences.summarise_audiences(enrollments, size=1024)
    early, late = enrollments.where("StudentID % 3 = 0"), enrollments.where("StudentID % 3 <> 0 OR CourseID = 2")
    grown = audiences.summarise_audiences(late, audiences.summarise_audiences(early, size=1024), size=1024)
    assert_same(spark_rows(grown), spark_rows(whole))
    assert all(len(r.hashes) <= 1024 for r in whole.collect())
    found = {r.team: r.approx_students for r in audiences.estimated_students(whole, groups, "team", size=1024).collect()}
    assert found.keys() == {"odd", "all", "few"} and found["few"] == 700
    assert found["odd"] == pytest.approx(3500, rel=0.1) and found["all"] == pytest.approx(4200, rel=0.1)


@pytest.mark.parametrize("size", [audiences.SIZE, 4096])
def test_estimates_stay_within_their_error(spark, medium_dir, size):
    uni = read_university(spark, medium_dir)
    exact = {r[0]: r[1] for r in uni.enrollments.join(uni.courses.dropna(subset=["InstructorID"]), "CourseID").groupBy(
        "InstructorID").agg(audiences.F.count_distinct("StudentID")).collect()}
    summaries = audiences.summarise_audiences(uni.enrollments, size=size)
    found = {r[0]: r[1] for r in audiences.estimated_students(summaries, uni.courses, "InstructorID", size=size).collect()}
    assert found.keys() == exact.keys()
    assert all(abs(found[i] - n) <= 5 / size ** 0.5 * n for i, n in exact.items())
