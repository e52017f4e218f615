"""Round trips through files and JDBC, save modes, layout and pushed filters."""

import os

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from docnest.plans import analytics, collections
from docnest.schemas import COURSE_DOCUMENT
from docnest.sources import (
    read_collection,
    read_jdbc_table,
    read_table,
    read_university,
    tables,
    scan_table,
    scan_table_filtered,
    write_collection,
    write_tables,
)

from tests.compare import spark_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_jdbc_round_trip_parents_first(spark, small_dir):
    url = "jdbc:derby:memory:docnest_roundtrip;create=true"
    uni = read_university(spark, small_dir)
    written = write_tables(uni.as_dict(), url, mode="overwrite", batch_size=500)
    assert [name for name, _ in written] == ["departments", "instructors", "students", "courses",
                                             "enrollments"]
    for name, rows in written:
        assert rows == uni.as_dict()[name].count()
    back = read_jdbc_table(spark, url, "enrollments", partition_column="CourseID", num_partitions=4)
    assert back.rdd.getNumPartitions() == 4
    assert spark_rows(back) == spark_rows(uni.enrollments)
    students = scan_table(spark, url, "students", ["StudentID", "Name", "Age", "DepartmentID"])
    assert students.rdd.getNumPartitions() == 8
    assert dict(students.dtypes) == {"StudentID": "bigint", "Name": "string", "Age": "int",
                                     "DepartmentID": "bigint"}
    assert spark_rows(students) == spark_rows(uni.students)
    filtered = scan_table_filtered(spark, url, 1, num_partitions=5)
    assert filtered.rdd.getNumPartitions() == 5
    assert "CourseID" in _plan(filtered) and "PushedFilters: [*IsNotNull(CourseID), *EqualTo(CourseID,1)]" in _plan(filtered)
    expected = uni.enrollments.where("CourseID = 1").select("StudentID", "EnrollmentDate")
    assert spark_rows(filtered) == spark_rows(expected)


def test_parquet_filter_is_pushed(spark, small_dir):
    plan = _plan(scan_table_filtered(spark, small_dir, 7))
    assert "PushedFilters: [IsNotNull(CourseID), EqualTo(CourseID,7)]" in plan
    assert "ReadSchema: struct<StudentID:bigint,CourseID:bigint,EnrollmentDate:date>" in plan


@pytest.mark.parametrize("fmt", ["json", "parquet"])
def test_collection_round_trip(spark, small_dir, tmp_dir, fmt):
    docs = collections.scan_collection(spark, f"{small_dir}/course_docs.parquet")
    target = os.path.join(tmp_dir, "courses")
    zone = spark.conf.get("spark.sql.session.timeZone")
    collections.write_and_read_back(docs, target, fmt=fmt)
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        back = read_collection(spark, target, fmt=fmt)
        assert back.schema == COURSE_DOCUMENT
        assert spark_rows(back) == spark_rows(docs)
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_save_modes(spark, small_dir, tmp_dir):
    docs = collections.scan_collection(spark, f"{small_dir}/course_docs.parquet")
    target = os.path.join(tmp_dir, "courses")
    collections.write_and_read_back(docs, target)
    with pytest.raises(AnalysisException):
        collections.write_and_read_back(docs, target)
    assert read_collection(spark, target).count() == docs.count()
    doubled = collections.write_and_read_back(docs, target, mode="append")
    assert doubled.count() == 2 * docs.count()
    once = collections.write_and_read_back(docs, target, mode="overwrite")
    assert spark_rows(once) == spark_rows(docs)


def test_clustered_collection_prunes_partitions(spark, small_dir, odd_dir, tmp_dir):
    docs = collections.scan_collection(spark, f"{odd_dir}/course_docs.parquet")
    laid_out = collections.clustered_collection(docs, os.path.join(tmp_dir, "clustered"))
    assert laid_out.schema == COURSE_DOCUMENT
    assert spark_rows(laid_out) == spark_rows(docs)
    assert os.path.isdir(os.path.join(tmp_dir, "clustered", "DepartmentID=__HIVE_DEFAULT_PARTITION__")) \
        or docs.where("DepartmentID IS NULL").count() == 0
    lookup = analytics.department_courses(laid_out, 1)
    assert "PartitionFilters: [isnotnull(DepartmentID" in _plan(lookup)
    assert spark_rows(lookup) == spark_rows(analytics.department_courses(docs, 1))
    for col, value in (("CourseID", 7), ("InstructorID", 1)):
        assert spark_rows(laid_out.where(F.col(col) == value)) == spark_rows(docs.where(F.col(col) == value))


def test_collection_reads_only_what_sizes_need(spark, small_dir):
    docs = collections.scan_collection(spark, f"{small_dir}/course_docs.parquet")
    plan = _plan(collections.cached_workload(docs).select("query"))
    assert "EnrolledStudents" not in plan
    sizes = _plan(analytics.instructor_course_sizes(docs, 1))
    assert "ReadSchema: struct<CourseID:bigint,InstructorID:bigint,EnrolledStudents:array<struct<StudentID:bigint>>>" in sizes


def test_cached_workload_releases_cache(spark, small_dir):
    docs = collections.scan_collection(spark, f"{small_dir}/course_docs.parquet")
    before = set(spark.sparkContext._jsc.getPersistentRDDs().keySet())
    collections.cached_workload(docs).count()
    assert set(spark.sparkContext._jsc.getPersistentRDDs().keySet()) == before


def test_migration_reads_tables_over_jdbc(spark, odd_dir, tmp_dir):
    from docnest.plans import migration
    from docnest.sources import read_university_jdbc

    url = "jdbc:derby:memory:docnest_migration;create=true"
    files = read_university(spark, odd_dir)
    write_tables(files.as_dict(), url, mode="overwrite")
    over_jdbc = read_university_jdbc(spark, url, num_partitions=3)
    assert over_jdbc.enrollments.rdd.getNumPartitions() == 3
    for name, df in over_jdbc.as_dict().items():
        assert df.schema == files.as_dict()[name].schema, name
    from_jdbc = migration.migrate_with_quarantine(over_jdbc, os.path.join(tmp_dir, "a"))
    from_files = migration.migrate_with_quarantine(files, os.path.join(tmp_dir, "b"))
    assert sorted(from_jdbc.collect()) == sorted(from_files.collect())


def test_cached_workload_reads_the_cache_not_the_files(spark, small_dir, monkeypatch):
    plans = []

    def capture(df, name):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return spark.createDataFrame(df.collect(), df.schema)

    monkeypatch.setattr(collections, "materialize", capture)
    docs = collections.scan_collection(spark, f"{small_dir}/course_docs.parquet")
    collections.cached_workload(docs).collect()
    # Each of the three queries scans the cached projection.
    assert plans[0].count("InMemoryTableScan") == 3


def test_clustered_files_are_sorted_and_keep_statistics(spark, odd_dir, tmp_dir):
    import glob

    import pyarrow.parquet as pq

    docs = collections.scan_collection(spark, f"{odd_dir}/course_docs.parquet")
    target = os.path.join(tmp_dir, "clustered")
    collections.clustered_collection(docs, target)
    files = glob.glob(os.path.join(target, "DepartmentID=*", "*.parquet"))
    assert files
    for path in files:
        pf = pq.ParquetFile(path)
        table = pf.read(columns=["InstructorID", "CourseID"]).to_pylist()
        keys = [((r["InstructorID"] is not None, r["InstructorID"]), r["CourseID"]) for r in table]
        assert keys == sorted(keys), path
        names = [pf.metadata.row_group(0).column(i).path_in_schema
                 for i in range(pf.metadata.num_columns)]
        for column in ("CourseID", "InstructorID"):
            stats = pf.metadata.row_group(0).column(names.index(column)).statistics
            assert stats is not None and stats.has_null_count, (path, column)


@pytest.mark.parametrize("name", ["students", "Students", "STUDENTS"])
def test_jdbc_scan_takes_any_spelling_of_a_table(spark, small_dir, name):
    """The split column is found for the names that databases and users write."""
    url = f"jdbc:derby:memory:docnest_spelling_{name.lower()};create=true"
    students = read_table(spark, small_dir, "students")
    write_tables({"students": students}, url, mode="overwrite")
    back = scan_table(spark, url, name, ["StudentID", "Name"], num_partitions=3)
    assert back.count() == students.count() and back.rdd.getNumPartitions() == 3


def test_split_column_of_a_qualified_name():
    assert tables.JDBC_SPLIT_COLUMNS[tables.plain_name("public.Students")] == "StudentID"


def test_store_name_given_by_the_caller_wins(spark):
    """An option meant for one collection must not send others to the same place."""
    class Writer:
        def __init__(self):
            self.sent = {}

        def mode(self, _):
            return self

        format = mode

        def options(self, **options):
            self.sent |= options
            return self

        def option(self, key, value):
            return self.options(**{key: value})

        def save(self):
            pass

    class Frame:
        write = Writer()

    write_collection(Frame, "", fmt="mongodb", collection="students", options={"collection": "courses"})
    assert Frame.write.sent["collection"] == "students"
