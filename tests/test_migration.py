"""Whole migrations: validation before writing, quarantine, restart and the report."""

import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from docnest.operators import BrokenReferenceError
from docnest.plans import collections, migrate, migration
from docnest.sources import read_collection, read_university

from tests.fixtures import COURSE_ROWS, STUDENT_ROWS, tiny_university


def test_migrate_university_writes_four_collections(spark, tmp_dir):
    uni = tiny_university(spark)
    report = {r.collection: r.documents for r in migration.migrate_university(uni, tmp_dir).collect()}
    assert report == {"departments": 3, "instructors": 5, "students": 4, "courses": 5}
    courses = migration.read_published(spark, tmp_dir, "courses")
    expected = migrate.course_documents(uni.courses, uni.departments, uni.instructors,
                                        uni.enrollments, uni.students)
    assert sorted(map(tuple, courses.collect())) == sorted(map(tuple, expected.collect()))


@pytest.mark.parametrize("variant", ["student", "course", "repeated_department"])
def test_migrate_university_fails_before_writing(spark, tmp_dir, variant):
    if variant == "student":
        uni = tiny_university(spark, students=STUDENT_ROWS + [(5, "S5", 20, None)])
    elif variant == "course":
        uni = tiny_university(spark, courses=COURSE_ROWS + [(6, "C6", 9, 99, "Core")])
    else:
        from tests.fixtures import DEPARTMENT_ROWS

        uni = tiny_university(spark, departments=DEPARTMENT_ROWS + [(1, "CSE again")])
    target = os.path.join(tmp_dir, "out")
    with pytest.raises(BrokenReferenceError):
        migration.migrate_university(uni, target)
    assert not os.path.exists(target)


def _bad_university(spark):
    return tiny_university(
        spark, students=STUDENT_ROWS + [(5, "S5", 20, 9), (6, "S6", 22, None)],
        courses=COURSE_ROWS + [(6, "C6", 9, 99, "Core"), (7, "C7", 2, 99, "Elective")])


def test_quarantine_counts_add_up(spark, tmp_dir):
    uni = _bad_university(spark)
    report = {r.collection: (r.documents, r.quarantined)
              for r in migration.migrate_with_quarantine(uni, tmp_dir).collect()}
    assert report == {"departments": (3, 0), "instructors": (5, 0), "students": (4, 2),
                      "courses": (5, 2)}
    quarantine = migration.read_published(spark, tmp_dir, "quarantine")
    reasons = {(r.collection, r.row_id): r.reason for r in quarantine.collect()}
    assert reasons[("courses", 6)] == "DepartmentID unknown; InstructorID unknown"
    assert reasons[("students", 6)] == "DepartmentID is NULL"


def test_quarantined_student_is_still_embedded(spark, tmp_dir):
    uni = tiny_university(spark, students=STUDENT_ROWS[:3] + [(4, "S4", 25, 9)])
    migration.migrate_with_quarantine(uni, tmp_dir)
    courses = migration.read_published(spark, tmp_dir, "courses")
    course4 = courses.where("CourseID = 4").first().EnrolledStudents
    assert [(e.StudentID, e.DepartmentID, e.DepartmentName) for e in course4] == [
        (4, 9, None), (4, 9, None)]


def test_restart_replaces_partial_outputs(spark, tmp_dir):
    uni = _bad_university(spark)
    clean_dir = os.path.join(tmp_dir, "clean")
    clean = migration.migrate_with_quarantine(uni, clean_dir).collect()
    # Leave behind what an interrupted attempt could: a committed departments output, a
    # students folder holding stale rows and a courses folder of the wrong shape.
    target = os.path.join(tmp_dir, "restarted")
    folder = migration.run_folder(target, "first")
    uni.departments.write.parquet(f"{folder}/departments")
    migration.commit_output(spark, target, "first", "departments", 3)
    uni.students.withColumn("DepartmentName", F.lit("stale")).write.parquet(f"{folder}/students")
    uni.courses.write.parquet(f"{folder}/courses")
    with pytest.raises(FileNotFoundError):
        migration.read_published(spark, target, "students")
    first = migration.migrate_with_quarantine(uni, target, run="first").collect()
    second = migration.migrate_with_quarantine(uni, target, run="first").collect()
    assert sorted(first) == sorted(clean) == sorted(second)
    for name in migration.COLLECTION_ORDER + (migration.QUARANTINE,):
        a = migration.read_published(spark, clean_dir, name)
        b = migration.read_published(spark, target, name)
        assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect())), name


def test_new_run_replaces_the_published_one(spark, tmp_dir):
    migration.migrate_with_quarantine(tiny_university(spark), tmp_dir)
    report = migration.migrate_with_quarantine(tiny_university(spark, students=STUDENT_ROWS[:2]), tmp_dir)
    assert {r.collection: r.documents for r in report.collect()}["students"] == 2
    assert migration.read_published(spark, tmp_dir, "students").count() == 2
    # A later run that has not finished changes nothing for readers.
    migration.commit_output(spark, tmp_dir, "unfinished", "students", 4)
    assert migration.read_published(spark, tmp_dir, "students").count() == 2


def test_document_store_gets_names_and_options(spark, tmp_dir, monkeypatch):
    stored = {}

    def write(df, location, *, mode, fmt, collection, options):
        stored[collection] = (fmt, options)
        df.write.mode(mode).parquet(location)

    monkeypatch.setattr(migration, "write_collection", write)
    monkeypatch.setattr(migration, "read_collection", lambda spark, location, *, fmt, options, **_: (
        spark.read.parquet(location) if (fmt, options) == ("mongodb", {"database": "uni"}) else None))
    migration.migrate_with_quarantine(tiny_university(spark), tmp_dir, fmt="mongodb", options={"database": "uni"})
    assert stored == {name: ("mongodb", {"database": "uni"})
                      for name in (*migration.COLLECTION_ORDER, migration.QUARANTINE)}


def test_published_migration_stops_the_next_one_before_writing(spark, tmp_dir):
    migration.migrate_university(tiny_university(spark), tmp_dir)
    before = sorted(os.listdir(f"{tmp_dir}/runs"))
    with pytest.raises(FileExistsError):
        migration.migrate_university(tiny_university(spark), tmp_dir)
    assert sorted(os.listdir(f"{tmp_dir}/runs")) == before
    migration.migrate_university(tiny_university(spark, students=STUDENT_ROWS[:2]), tmp_dir, mode="overwrite")
    assert migration.read_published(spark, tmp_dir, "students").count() == 2


def test_migration_that_fails_half_way_publishes_nothing(spark, tmp_dir, monkeypatch):
    migration.migrate_university(tiny_university(spark), tmp_dir)
    write = migration.write_collection

    def fail_on_courses(df, location, **settings):
        if settings["collection"] == "courses":
            raise OSError("disk full")
        write(df, location, **settings)

    monkeypatch.setattr(migration, "write_collection", fail_on_courses)
    with pytest.raises(OSError):
        migration.migrate_university(tiny_university(spark, students=STUDENT_ROWS[:2]), tmp_dir, mode="overwrite")
    assert migration.read_published(spark, tmp_dir, "students").count() == len(STUDENT_ROWS)


def test_large_course_is_cut_into_ordered_parts(spark, tmp_dir):
    """One course has many times the elements a document may hold; its parts give back the whole list."""
    uni = tiny_university(spark, students=[(i, f"S{i % 7}", 20, 1) for i in range(1, 301)])
    many = spark.range(2000).selectExpr("id % 350 AS StudentID", "2L AS CourseID", "date_add(DATE'2020-01-01', int(id % 11)) AS EnrollmentDate")
    uni = replace(uni, enrollments=uni.enrollments.unionByName(many))
    names = {"courses": "kurse", "students": "personen"}
    docs = migration.migrate_to_document_store(uni, tmp_dir, fmt="json", names=names, max_elements=64).collect()
    whole = {r.CourseID: r for r in migrate.course_documents_unchecked(
        uni.courses, uni.departments, uni.instructors, uni.enrollments, uni.students).collect()}
    for course, expected in whole.items():
        parts = sorted((r for r in docs if r.CourseID == course), key=lambda r: r.Part)
        assert [r.Part for r in parts] == list(range(max(1, -(-len(expected.EnrolledStudents) // 64))))
        assert all(len(r.EnrolledStudents) == 64 for r in parts[:-1]) and len(parts[-1].EnrolledStudents) <= 64
        assert [e for r in parts for e in r.EnrolledStudents] == expected.EnrolledStudents
        assert {(r.Name, r.InstructorName, r.TotalEnrollments) for r in parts} == {
            (expected.Name, expected.InstructorName, expected.TotalEnrollments)}
    assert len(whole[2].EnrolledStudents) == 2000
    run = migration.published_run(spark, tmp_dir)
    assert {"kurse", "personen", "departments", "instructors", "quarantine"} == set(os.listdir(migration.run_folder(tmp_dir, run)))


def test_two_collections_cannot_share_a_stored_name(spark, tmp_dir):
    with pytest.raises(ValueError):
        migration.migrate_to_document_store(tiny_university(spark), tmp_dir, names={"courses": "students"})


def test_course_analytics_report(spark, tmp_dir):
    uni = tiny_university(spark)
    docs = migrate.course_documents(uni.courses, uni.departments, uni.instructors,
                                    uni.enrollments, uni.students)
    report = migration.course_analytics_report(docs, uni.students, uni.instructors, tmp_dir)
    counts = {r.query: r.result_rows for r in report.collect()}
    assert counts == {"course_roster": 0, "instructor_avg_enrollment": 1, "department_courses": 3,
                      "students_per_department": 2, "instructors_covering_core": 0,
                      "top_courses": 5}
    for name in counts:
        assert os.path.isdir(os.path.join(tmp_dir, name))


def test_migrate_with_quarantine_on_given_tables(spark, small_dir, tmp_dir):
    uni = read_university(spark, small_dir)
    report = {r.collection: (r.documents, r.quarantined)
              for r in migration.migrate_with_quarantine(uni, tmp_dir).collect()}
    for name, df in uni.as_dict().items():
        if name in report:
            documents, quarantined = report[name]
            assert documents + quarantined == df.count(), name


def test_list_length_limit_fails_before_writing(spark, tmp_dir):
    uni = tiny_university(spark)
    target = os.path.join(tmp_dir, "out")
    with pytest.raises(BrokenReferenceError) as err:
        migration.migrate_university(uni, target, max_list_length=2)
    assert [r.CourseID for r in err.value.rows] == [1]
    assert not os.path.exists(target)
    report = migration.migrate_university(uni, target, max_list_length=3).collect()
    assert {r.collection for r in report} == {"departments", "instructors", "students", "courses"}


def test_every_broken_reference_is_reported(spark, tmp_dir):
    extra = [(100 + i, "S", 20, 50 + i) for i in range(30)]
    target = os.path.join(tmp_dir, "out")
    with pytest.raises(BrokenReferenceError) as err:
        migration.migrate_university(tiny_university(spark, students=STUDENT_ROWS + extra), target)
    assert err.value.total == 30 == err.value.problems.count()
    assert not os.path.exists(target)


def test_migrate_valid_subset(spark, tmp_dir):
    docs = {r.CourseID: r for r in migration.migrate_valid_subset(_bad_university(spark), tmp_dir).collect()}
    assert sorted(docs) == [1, 2, 3, 4, 5]
    assert (docs[1].DepartmentName, docs[1].InstructorName, docs[1].TotalEnrollments) == ("CSE", "I1", 3)
    assert [e.StudentID for e in docs[3].EnrolledStudents] == [None, 1] and docs[2].EnrolledStudents == []


def test_bounded_documents_reassemble_to_whole_lists(spark, tmp_dir):
    uni = tiny_university(spark)
    bounded = migration.migrate_valid_subset(uni, f"{tmp_dir}/bounded", bucket_size=1).collect()
    whole = migration.migrate_valid_subset(uni, f"{tmp_dir}/whole").collect()
    lists = {}
    for doc in bounded:
        assert doc.TotalEnrollments == len(doc.EnrolledStudents) and doc.bucket < doc.buckets
        lists.setdefault((doc.CourseID, doc.DepartmentName, doc.InstructorName), []).extend(map(str, doc.EnrolledStudents))
    assert {key: sorted(found) for key, found in lists.items()} == {
        (d.CourseID, d.DepartmentName, d.InstructorName): sorted(map(str, d.EnrolledStudents)) for d in whole}
    assert {d.buckets for d in bounded if d.CourseID == 1} == {3}


def test_collection_can_be_replaced_from_itself(spark, small_dir, tmp_dir):
    uni = read_university(spark, small_dir)
    source = f"{small_dir}/course_docs.parquet"
    own = f"{tmp_dir}/courses"
    read_collection(spark, source).write.parquet(own)
    for name, run in {
            "dedupe": collections.dedupe_course_documents,
            "upsert": lambda docs, target, mode="errorifexists": collections.upsert_course_documents(
                docs, uni.enrollments, uni.students, uni.departments, target, mode)}.items():
        expected = sorted(map(tuple, run(read_collection(spark, own), f"{tmp_dir}/{name}").collect()), key=str)
        replaced = run(read_collection(spark, own), own, mode="overwrite")
        assert sorted(map(tuple, replaced.collect()), key=str) == expected
        assert read_collection(spark, own).count() == len(expected)
