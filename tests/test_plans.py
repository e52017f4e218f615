"""Plan shape of every read-only job: no Python evaluation, no cartesian or nested-loop
joins, and partial aggregation before the shuffles of the heavy groupings."""

import inspect

from pyspark.sql import functions as F

import pytest

from docnest.plans import analytics, approximate, collections, generate, migrate, quality, reports

# Jobs that write output or iterate are left out: their plans are not one DataFrame.
WRITES = {"write_collection_job", "dedupe_course_documents_job", "upsert_course_documents_job",
          "clustered_collection_job", "cached_workload_job", "quarantine_enrollments_job",
          "generate_enrollments_job", "generate_university_job", "student_documents_job",
          "course_documents_job"}


def _jobs():
    for module in (analytics, approximate, collections, generate, migrate, quality, reports):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.endswith("_job") and fn.__module__ == module.__name__ and name not in WRITES:
                yield name, fn


JOBS = sorted(_jobs())
FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name,job", JOBS, ids=[n for n, _ in JOBS])
def test_plan_has_no_python_or_cross_join(spark, small_dir, name, job):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    for op in FORBIDDEN:
        assert op not in plan, f"{name} plans {op}"


def test_hot_course_grouping_is_partial_before_shuffle(spark, small_dir):
    plan = reports.course_age_profile_job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan or "HashAggregate(keys=[StudentID" in plan


def test_per_group_top_k_limits_before_shuffle(spark, small_dir):
    df = reports.top_courses_per_department_job(spark, small_dir)
    df.collect()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_broadcast_only_below_the_bound(spark):
    from docnest.operators.lookup import measured_size, sized_broadcast

    small = spark.range(10).withColumnRenamed("id", "k")
    joined = spark.range(100).join(sized_broadcast(small), F.col("id") == F.col("k"))
    assert "BroadcastHashJoin" in joined._jdf.queryExecution().executedPlan().toString()
    named = spark.createDataFrame([(1, "x" * 1000), (2, None)], "k bigint, name string")
    assert measured_size(named) == (2, 2 * (16 + 8) + 1000 + 2 * 8)
    assert sized_broadcast(named, max_bytes=500) is named
    over = sized_broadcast(spark.range(50).withColumnRenamed("id", "k"), max_rows=10)
    plan = (spark.range(100).join(over, F.col("id") == F.col("k"))
            ._jdf.queryExecution().optimizedPlan().toString())
    assert "broadcast" not in plan.lower()


def test_nested_lists_are_built_last(spark, small_dir):
    """Nothing joins or sorts the finished lists, which would copy the largest one again."""
    plan = migrate.nest_enrollments_job(spark, small_dir)._jdf.queryExecution().optimizedPlan()
    assert plan.getClass().getSimpleName() == "MapInArrow"
