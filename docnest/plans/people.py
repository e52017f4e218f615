"""Student records that may be one person under two ids.

Two names differ by at most one character only if they share a shorter form: the name
itself or the name without one of its characters. Every distinct name is listed under
its forms, names that meet there are compared, and the pairs that hold are spread to the
students who carry the names. No two students are compared unless their names share a form.
"""

from __future__ import annotations

import re
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from docnest.operators.materialize import materialize
from docnest.sources import read_table

# The characters that Unicode calls white space.
SPACES = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]+")
PERSON = ["Age", "DepartmentID", "name"]


def clean_name(name: str | None) -> str | None:
    """``name`` without accents, capitals and surplus white space."""
    if name is None:
        return None
    if not name.isascii():
        name = "".join(c for c in unicodedata.normalize("NFD", name) if unicodedata.category(c) != "Mn")
    return SPACES.sub(" ", name.lower()).strip(" ")


@F.pandas_udf(StringType())
def _cleaned(names: pd.Series) -> pd.Series:
    return names.map(clean_name)


def similar_names(people: DataFrame) -> DataFrame:
    """Distinct names of one Age and DepartmentID that are one edit apart: Age, DepartmentID, name, other."""
    letters = F.sequence(F.lit(1), F.char_length("name"))
    shorter = F.transform(letters, lambda at: F.xxhash64(F.concat(
        F.substr("name", F.lit(1), at - 1), F.substr("name", at + 1))))
    forms = people.select(*PERSON).distinct().select(
        *PERSON, F.explode(F.array_distinct(F.concat(F.array(F.xxhash64("name")), shorter))).alias("form"))
    # Estimates of the size of the listed forms are far too low to broadcast them by.
    met = forms.join(forms.withColumnRenamed("name", "other").hint("merge"), ["Age", "DepartmentID", "form"])
    return (met.where((F.col("name") < F.col("other")) & (F.levenshtein("name", "other", 1) == 1))
            .select(*PERSON, "other").distinct())


def possible_duplicate_students(students: DataFrame) -> DataFrame:
    """Pairs of students of one age and department whose names are equal or differ by one character.

    Names are compared as :func:`clean_name` leaves them; students without a name, age or
    department are in no pair. Returns student_a (the smaller id), student_b and edits, 0 or
    1. Work and memory grow with the square of the longest name, not of a group of students;
    only the result holds as many pairs as there are.
    """
    people = materialize(students.dropna(subset=["Name", "Age", "DepartmentID"]).select(
        "StudentID", "Age", "DepartmentID", _cleaned("Name").alias("name")).where("name <> ''"), "cleaned-names")
    first = people.withColumnRenamed("StudentID", "one")
    second = people.withColumnRenamed("StudentID", "two")
    equal = first.join(second, PERSON).where("one < two").select("one", "two", F.lit(0).alias("edits"))
    near = (similar_names(people).join(first, PERSON).drop("name").withColumnRenamed("other", "name")
            .join(second, PERSON).where("one <> two").select("one", "two", F.lit(1).alias("edits")))
    return equal.unionByName(near).select(F.least("one", "two").alias("student_a"), F.greatest("one", "two").alias("student_b"),
                                          "edits")


# ---------------------------------------------------------------- jobs

def possible_duplicate_students_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return possible_duplicate_students(read_table(spark, tables_dir, "students"))
