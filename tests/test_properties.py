"""Properties over small tables the tests build, with NULLs, repeats and dangling keys."""

import datetime as dt
from collections import Counter

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from docnest.operators.components import bipartite_components
from docnest.plans import migrate, reports
from docnest.plans.collections import unnest_course_documents
from docnest.schemas import COURSES, DEPARTMENTS, ENROLLMENTS, STUDENTS

SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))

edges = st.lists(st.tuples(st.integers(1, 12), st.integers(1, 8)), min_size=1, max_size=30)


def _union_find(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for s, c in pairs:
        a, b = find(("s", s)), find(("c", c))
        if a != b:
            parent[a] = b
    low = {}
    for _, c in pairs:
        root = find(("c", c))
        low[root] = min(low.get(root, c), c)
    return {s: low[find(("s", s))] for s, _ in pairs}


@SETTINGS
@given(edges)
def test_components_agree_with_union_find(spark, pairs):
    df = spark.createDataFrame(pairs, "StudentID bigint, CourseID bigint")
    got = {r.StudentID: r.component for r in bipartite_components(df, "StudentID", "CourseID").collect()}
    assert got == _union_find(pairs)


@SETTINGS
@given(edges, st.integers(1, 3))
def test_co_enrollment_pairs_agree_with_counting(spark, pairs, min_shared):
    df = spark.createDataFrame([(s, c, None) for s, c in pairs], ENROLLMENTS)
    courses_of = {}
    for s, c in set(pairs):
        courses_of.setdefault(s, set()).add(c)
    expected = Counter()
    for cs in courses_of.values():
        for a in cs:
            for b in cs:
                if a < b:
                    expected[(a, b)] += 1
    expected = {k: v for k, v in expected.items() if v >= min_shared}
    for block in (1, 2):
        got = {(r.course_a, r.course_b): r.shared
               for r in reports.co_enrollment_pairs(df, min_shared, block=block).collect()}
        assert got == expected


dates = st.one_of(st.none(), st.dates(dt.date(2019, 1, 1), dt.date(2025, 12, 31)))
enrollment_rows = st.lists(st.tuples(st.integers(1, 6), st.integers(1, 5), dates), max_size=25)


@SETTINGS
@given(enrollment_rows)
def test_nesting_round_trips_to_enriched_rows(spark, rows):
    departments = spark.createDataFrame([(1, "A"), (2, None)], DEPARTMENTS)
    students = spark.createDataFrame(
        [(1, "S1", 20, 1), (2, None, None, 2), (3, "S3", 19, 7), (4, "S4", 22, None)], STUDENTS)
    courses = spark.createDataFrame([(c, f"C{c}", 1, 1, "Core") for c in (1, 2, 3, 4)], COURSES)
    enrollments = spark.createDataFrame(rows, ENROLLMENTS)
    nested = migrate.nest_enrollments(courses, enrollments, students, departments).cache()
    got = nested.collect()
    assert sorted(r.CourseID for r in got) == [1, 2, 3, 4]
    assert all(r.TotalEnrollments == len(r.EnrolledStudents) for r in got)
    for r in got:
        elems = [tuple(e) for e in r.EnrolledStudents]
        keys = [tuple((v is not None, v) for v in e) for e in elems]
        assert keys == sorted(keys)
    flat = Counter(
        (r.CourseID,) + tuple(r)[2:]
        for r in unnest_course_documents(nested).collect()
        if r.pos is not None)
    enriched = Counter(tuple(r) for r in migrate.enrich_enrollments(enrollments, students, departments)
                       .where("CourseID <= 4").collect())
    assert flat == enriched
    nested.unpersist()


@pytest.mark.parametrize("partitions", ["3", "17"])
def test_results_do_not_depend_on_partition_count(spark, odd_dir, partitions):
    from tests.compare import spark_rows

    before = spark_rows(migrate.nest_enrollments_job(spark, odd_dir))
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        after = spark_rows(migrate.nest_enrollments_job(spark, odd_dir))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    assert before == after
