"""Groupings by student and course: how their rows are dealt over tasks, and counts of pairs in lists."""
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from docnest.operators import deal
from docnest.plans import reports


def test_more_rows_are_dealt_over_more_tasks(spark):
    dealt = deal(spark.range(1000).withColumn("k", F.col("id") % 300), "k", rows=50)
    assert dealt.rdd.getNumPartitions() == 20
    assert dealt.select("k", F.spark_partition_id()).distinct().count() == 300 and dealt.count() == 1000


def test_courses_of_a_student_are_not_joined_with_themselves(spark):
    rows = spark.createDataFrame([(s, c) for s in range(30) for c in range(s % 6)], "StudentID bigint, CourseID bigint")
    plan = reports.shared_students(rows)._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan
