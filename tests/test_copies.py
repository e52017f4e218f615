"""Values copied into course documents: refreshed in place, and turned back into tables."""

import os

import pytest
from pyspark.sql import functions as F

from docnest.plans import copies, migrate, migration
from docnest.schemas import COURSE_DOCUMENT, TABLES
from docnest.sources import read_collection, read_university

from tests.compare import assert_same, spark_rows
from tests.fixtures import COURSE_ROWS, tiny_university


@pytest.fixture()
def university(spark):
    return tiny_university(spark)


def _documents(uni):
    return migrate.course_documents_unchecked(uni.courses, uni.departments, uni.instructors, uni.enrollments, uni.students)


def test_refreshing_twice_in_place_changes_nothing_more(spark, small_dir, tmp_dir):
    tables = read_university(spark, small_dir)
    current = (tables.courses, tables.departments, tables.instructors, tables.students)
    own = os.path.join(tmp_dir, "collection")
    read_collection(spark, f"{small_dir}/course_docs.parquet").write.parquet(own)
    before = read_collection(spark, own).count()
    once = spark_rows(copies.refresh_embedded_copies(read_collection(spark, own), *current, own, mode="overwrite"))
    twice = spark_rows(copies.refresh_embedded_copies(read_collection(spark, own), *current, own, mode="overwrite"))
    assert sum(once.values()) == before
    assert_same(twice, once)


def test_refresh_takes_over_renamed_rows_and_keeps_order(spark, university, tmp_dir):
    docs = _documents(university).withColumn("EnrolledStudents", F.reverse("EnrolledStudents"))
    docs = docs.unionByName(docs.where("CourseID = 1"))  # a repeated document
    students = university.students.withColumn("Name", F.when(F.col("StudentID") == 1, None).otherwise(F.col("Name")))
    departments = university.departments.withColumn("Name", F.concat("Name", F.lit("!")))
    fresh = copies.refreshed_documents(docs, university.courses.where("CourseID <> 3"), departments, university.instructors, students)
    found = {}
    for row in fresh.collect():
        found.setdefault(row.CourseID, []).append(row)
    assert len(found[1]) == 2 and found[1][0] == found[1][1]
    assert [(e.StudentID, e.Name, e.DepartmentName) for e in found[1][0].EnrolledStudents] == [
        (3, "S3", "MTH!"), (2, "S2", "CSE!"), (1, None, "CSE!")]
    # Course 3 is gone from the table: its own values stay, names are still looked up.
    assert (found[3][0].Name, found[3][0].DepartmentName) == ("C3", "CSE!")
    assert [e.StudentID for e in found[3][0].EnrolledStudents] == [1, None]


def test_restored_tables_migrate_again(spark, university, tmp_dir):
    docs = _documents(university)
    report = {r.table_name: tuple(r)[1:] for r in copies.restore_university_tables(docs, tmp_dir).collect()}
    assert report == {"departments": (2, 0, 0), "instructors": (4, 0, 0), "students": (4, 0, 0), "courses": (5, 0, 0),
                      "enrollments": (7, 0, 1)}
    back = read_university(spark, tmp_dir)
    assert sorted(map(tuple, back.courses.collect())) == sorted(COURSE_ROWS)
    assert spark.read.parquet(f"{tmp_dir}/{copies.SKIPPED}").count() == 1
    migration.migrate_university(back, f"{tmp_dir}/again")
    again = migration.read_published(spark, f"{tmp_dir}/again", "courses")
    known = F.filter("EnrolledStudents", lambda e: e["StudentID"].isNotNull())
    expected = docs.withColumn("EnrolledStudents", known).withColumn("TotalEnrollments", F.size("EnrolledStudents"))
    assert_same(spark_rows(again), spark_rows(expected))


def test_restore_counts_differing_copies_and_keeps_them_whole(spark, tmp_dir):
    rows = [  # made-up copies that disagree
        (1, "A", 1, "CSE", 1, "I1", "Core", [(7, "Ann", 20, 1, "CSE", None), (7, "Anna", None, 2, "MTH", None)], 2),
        (2, "B", 1, None, 1, "I1", "Core", [(7, "Ann", 20, 1, "CSE", None), (None, None, None, 5, "ART", None)], 2)]
    docs = spark.createDataFrame(rows, COURSE_DOCUMENT)
    report = {r.table_name: tuple(r)[1:] for r in copies.restore_university_tables(docs, tmp_dir).collect()}
    assert report == {"departments": (3, 1, 0), "instructors": (1, 0, 0), "students": (1, 1, 0), "courses": (2, 0, 0),
                      "enrollments": (3, 0, 1)}
    assert tuple(read_university(spark, tmp_dir).students.first()) in {(7, "Ann", 20, 1), (7, "Anna", None, 2)}


def test_nothing_to_refresh_or_restore(spark, tmp_dir):
    none = {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
    docs = spark.createDataFrame([], COURSE_DOCUMENT)
    assert copies.refreshed_documents(docs, none["courses"], none["departments"], none["instructors"], none["students"]).count() == 0
    assert {tuple(r)[1:] for r in copies.restore_university_tables(docs, tmp_dir).collect()} == {(0, 0, 0)}
