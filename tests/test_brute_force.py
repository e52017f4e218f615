"""Queries without a SQL statement, checked against plain-Python computations over the
same rows (small scale and the odd-rows copy)."""

import datetime as dt
import math
from collections import Counter, defaultdict

import duckdb
import pytest

from docnest.plans import approximate, graph, migrate


def _rows(path: str, sql: str):
    return duckdb.connect().execute(sql.replace("$T", f"read_parquet('{path}')")).fetchall()


def _table(tables_dir, name, cols):
    return _rows(f"{tables_dir}/{name}.parquet", f"SELECT {cols} FROM $T")


def _nest_expected(tables_dir):
    depts = {k: n for k, n in _table(tables_dir, "departments", "DepartmentID, Name")}
    students = {}
    for sid, name, age, dep in _table(tables_dir, "students", "StudentID, Name, Age, DepartmentID"):
        students[sid] = (sid, name, age, dep, depts.get(dep))
    courses = [r[0] for r in _table(tables_dir, "courses", "CourseID")]
    lists = defaultdict(list)
    for sid, cid, date in _table(tables_dir, "enrollments", "StudentID, CourseID, EnrollmentDate"):
        ts = dt.datetime(date.year, date.month, date.day) if date is not None else None
        lists[cid].append(students.get(sid, (None,) * 5) + (ts,))

    def key(elem):
        return tuple((0, None) if v is None else (1, v) for v in elem)

    return {c: sorted(lists.get(c, []), key=key) for c in courses}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_nest_enrollments_matches_python(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    got = {r.CourseID: ([tuple(e) for e in r.EnrolledStudents], r.TotalEnrollments)
           for r in migrate.nest_enrollments_job(spark, tables_dir).collect()}
    expected = _nest_expected(tables_dir)
    assert set(got) == set(expected)
    for course, elems in expected.items():
        assert got[course][0] == elems, course
        assert got[course][1] == len(elems)


def _components_expected(tables_dir):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    pairs = _table(tables_dir, "enrollments", "DISTINCT StudentID, CourseID")
    for sid, cid in pairs:
        a, b = find(("s", sid)), find(("c", cid))
        if a != b:
            parent[a] = b
    smallest = {}
    for _, cid in pairs:
        root = find(("c", cid))
        smallest[root] = min(smallest.get(root, cid), cid)
    return {sid: smallest[find(("s", sid))] for sid, _ in pairs}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_components_match_union_find(spark, small_dir, odd_dir, which):
    tables_dir = small_dir if which == "small" else odd_dir
    got = {r.StudentID: r.component for r in graph.enrollment_components_job(spark, tables_dir).collect()}
    assert got == _components_expected(tables_dir)


def test_components_on_a_chain(spark):
    # A path student1-course1-student2-course2-...: the smallest course must reach the far end.
    n = 40
    rows = []
    for i in range(1, n + 1):
        rows.append((i, i))
        rows.append((i + 1, i))
    edges = spark.createDataFrame(rows, "StudentID bigint, CourseID bigint")
    got = {r.StudentID: r.component for r in graph.enrollment_components(edges).collect()}
    assert got == {s: 1 for s in range(1, n + 2)}


def test_approx_students_within_five_percent(spark, medium_dir):
    exact = dict(_rows(f"{medium_dir}/enrollments.parquet", f"""
        SELECT c.DepartmentID, COUNT(DISTINCT e.StudentID)
        FROM $T e JOIN read_parquet('{medium_dir}/courses.parquet') c ON c.CourseID = e.CourseID
        GROUP BY 1"""))
    got = {r.DepartmentID: r.approx_students
           for r in approximate.approx_students_per_department_job(spark, medium_dir).collect()}
    assert set(got) == set(exact)
    for dep, n in exact.items():
        assert abs(got[dep] - n) <= 0.05 * n, dep


def test_quantiles_within_rank_error(spark, medium_dir):
    sizes = sorted(n for (n,) in _rows(f"{medium_dir}/enrollments.parquet",
                                       "SELECT COUNT(*) FROM $T GROUP BY CourseID"))
    total = len(sizes)
    got = {r.q: r.value for r in approximate.approx_course_size_quantiles_job(spark, medium_dir).collect()}
    assert set(got) == {0.5, 0.9, 0.99}
    for q, value in got.items():
        ranks = [i + 1 for i, n in enumerate(sizes) if n == value]
        assert ranks, q
        assert any(abs(r - q * total) <= 0.01 * total + 1 for r in ranks), q


def test_heavy_hitters(spark, medium_dir):
    counts = dict(_rows(f"{medium_dir}/enrollments.parquet",
                        "SELECT CourseID, COUNT(*) FROM $T GROUP BY CourseID"))
    total = sum(counts.values())
    got = {r.CourseID: r.approx_share for r in approximate.approx_top_courses_job(spark, medium_dir).collect()}
    for course, n in counts.items():
        share = n / total
        if share >= 0.01:
            assert course in got and math.isclose(got[course], share, abs_tol=0.001)
        if share < 0.009:
            assert course not in got
    assert 1 in got


def test_date_to_timestamp_ignores_session_zone(spark, small_dir):
    before = Counter(tuple(r) for r in migrate.date_to_timestamp_job(spark, small_dir).collect())
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Pacific/Kiritimati")
        after = Counter(tuple(r) for r in migrate.date_to_timestamp_job(spark, small_dir).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_co_enrollment_blocks_give_the_same_pairs(spark, small_dir):
    from docnest.plans import reports
    from docnest.sources import read_table
    from tests.compare import spark_rows

    enrollments = read_table(spark, small_dir, "enrollments")
    plain = reports.co_enrollment_pairs(enrollments, min_shared=3)
    split = reports.co_enrollment_pairs(enrollments, min_shared=3, block=2)
    assert spark_rows(plain) == spark_rows(split)
    assert plain.count() > 0


@pytest.mark.parametrize("which", ["small", "odd"])
def test_course_document_diff_matches_python(spark, small_dir, odd_dir, which):
    from docnest.plans import collections

    tables_dir = small_dir if which == "small" else odd_dir
    fresh = {c: Counter(elems) for c, elems in _nest_expected(tables_dir).items()}
    docs = _rows(f"{tables_dir}/course_docs.parquet",
                 "SELECT CourseID, EnrolledStudents, TotalEnrollments, Name, InstructorID FROM $T")
    best = {}
    for cid, elems, total, name, inst in docs:
        key = (-len(elems), -(total if total is not None else -1 << 62),
               (name is None, name or ""), (inst is None, inst or 0))
        if cid not in best or key < best[cid][0]:
            best[cid] = (key, Counter(tuple(e.values()) for e in elems))
    stored = {c: v[1] for c, v in best.items()}
    got = {r.CourseID: (r.stored, r.fresh, r.added, r.removed)
           for r in collections.course_document_diff_job(spark, tables_dir).collect()}
    assert set(got) == set(fresh) | set(stored)
    for course in got:
        s, f = stored.get(course, Counter()), fresh.get(course, Counter())
        expected = (sum(s.values()), sum(f.values()), sum((f - s).values()), sum((s - f).values()))
        assert got[course] == expected, course


@pytest.mark.parametrize("bucket_size", [7, 1000, 100000])
def test_buckets_reassemble_to_one_list_per_course(spark, odd_dir, bucket_size):
    from docnest.sources import read_university

    uni = read_university(spark, odd_dir)
    whole = {r.CourseID: Counter(tuple(e) for e in r.EnrolledStudents)
             for r in migrate.nest_enrollments(uni.courses, uni.enrollments, uni.students,
                                               uni.departments).collect()}
    rows = migrate.bucketed_enrollments(uni.courses, uni.enrollments, uni.students,
                                        uni.departments, bucket_size).collect()
    joined = {}
    buckets = defaultdict(set)
    for r in rows:
        joined.setdefault(r.CourseID, Counter()).update(tuple(e) for e in r.EnrolledStudents)
        buckets[r.CourseID].add((r.bucket, r.buckets))
        assert r.TotalEnrollments == len(r.EnrolledStudents)
        assert [tuple(e) for e in r.EnrolledStudents] == sorted(
            (tuple(e) for e in r.EnrolledStudents), key=lambda t: tuple((v is not None, v) for v in t))
    assert joined == whole
    for course, seen in buckets.items():
        n = sum(whole[course].values())
        expected = max(1, -(-n // bucket_size))
        assert {b for b, _ in seen} <= set(range(expected)) and {m for _, m in seen} == {expected}
