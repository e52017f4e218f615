"""Lists of children inside their parents."""

from pyspark.sql import functions as F
from docnest.plans import migrate
from docnest.sources import read_university


def _plan(df) -> str:
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_finished_lists_are_neither_aggregated_on_the_heap_nor_copied(spark, small_dir):
    t = read_university(spark, small_dir)
    for docs in (migrate.nest_enrollments(t.courses, t.enrollments, t.students, t.departments),
                 migrate.course_documents_unchecked(t.courses, t.departments, t.instructors, t.enrollments, t.students)):
        assert "collect_list" not in _plan(docs)
        assert _plan(docs).startswith("MapInArrow")
