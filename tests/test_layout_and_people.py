"""Collection layout for several keys, likely duplicate students and greedy choice of instructors, each against plain Python."""

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from docnest.plans import layout, people
from docnest.schemas import COURSE_DOCUMENT, STUDENTS
from docnest.sources import read_table


def test_lookups_by_every_key_skip_files(spark, tmp_dir):
    """Keys are drawn independently. A layout sorted by one key would open every file for the other two."""
    docs = spark.range(8192).select(*[
        F.pmod(F.xxhash64("id", F.lit(name)), F.lit(n)).alias(name) if n else F.lit(None).cast(COURSE_DOCUMENT[name].dataType).alias(name)
        for name, n in ((f.name, {"CourseID": 5000, "InstructorID": 700, "DepartmentID": 40}.get(f.name)) for f in COURSE_DOCUMENT)])
    docs = docs.withColumn("DepartmentID", F.when(F.col("CourseID") > 20, F.col("DepartmentID")))
    target = os.path.join(tmp_dir, "laid-out")
    stored = layout.multi_key_collection(docs, target, files=64)
    assert not docs.exceptAll(stored).count() and stored.count() == 8192
    footers = [pq.read_metadata(os.path.join(target, name)) for name in os.listdir(target) if name.endswith(".parquet")]
    assert 32 <= len(footers) <= 64
    for key in layout.LOOKUP_KEYS:
        at = [f.name for f in COURSE_DOCUMENT].index(key)
        values = [row[0] for row in docs.select(key).dropna().distinct().limit(40).collect()]
        spans = [(s.min, s.max) for s in (footer.row_group(0).column(at).statistics for footer in footers) if s.has_min_max]
        opened = sum(low <= value <= high for value in values for low, high in spans) / len(values)
        assert opened <= 0.4 * len(footers), (key, opened, len(footers))


def one_edit(a, b):
    """Whether a character inserted, removed or replaced turns one name into the other."""
    a, b = sorted((a, b), key=len)
    start = next((i for i in range(len(a)) if a[i] != b[i]), len(a))
    return a[start + (len(a) == len(b)):] == b[start + 1:]


def expected_pairs(rows):
    alike = defaultdict(list)
    for student, name, age, department in rows:
        if name is not None and age is not None and department is not None and people.clean_name(name):
            alike[age, department].append((student, people.clean_name(name)))
    return Counter((min(i, j), max(i, j), int(a != b)) for group in alike.values() for (i, a), (j, b) in combinations(group, 2)
                   if i != j and (a == b or one_edit(a, b)))


@pytest.mark.parametrize("name, cleaned", [
    ("  Zoë  \tÅNGSTRÖM ", "zoe angstrom"), ("Zoë", "zoe"), ("", ""), ("　\xa0", ""), ("İpek", "ipek"), (None, None), ("A\x1cB", "a\x1cb")])
def test_clean_name(name, cleaned):
    assert people.clean_name(name) == cleaned


def test_possible_duplicates_among_made_up_students(spark):
    rng = random.Random(3)
    names = ["Ana", "ana ", "Anna", "Ann", "ANNÁ", "Nana", "Aa", "A", "B", "", " ", None, "an na", "x" * 300, "x" * 301, "漢字", "漢", "aab", "aba"]
    rows = [(i, rng.choice(names), rng.choice([20, 20, 21, None]), rng.choice([1, 1, 2, None])) for i in range(400)]
    found = people.possible_duplicate_students(spark.createDataFrame(rows, STUDENTS))
    assert Counter(map(tuple, found.collect())) == expected_pairs(rows)
    assert people.possible_duplicate_students(spark.createDataFrame([], STUDENTS)).count() == 0


def test_possible_duplicates_in_the_student_table(spark, small_dir):
    students = read_table(spark, small_dir, "students").select("StudentID", "Name", "Age", "DepartmentID")
    found = people.possible_duplicate_students(students)
    assert Counter(map(tuple, found.collect())) == expected_pairs(map(tuple, students.collect()))


def expected_choice(reached, share):
    everyone, met, rows = set().union(*reached.values()), set(), []
    while len(met) < share * len(everyone):
        best = min(reached, key=lambda i: (-len(reached[i] - met), i))
        rows.append((best, len(reached[best] - met)))
        met |= reached[best]
    return rows
