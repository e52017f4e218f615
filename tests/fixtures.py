"""A hand-sized university, made up for the tests, with the awkward cases: NULL ages and dates, a repeated
enrollment, an unknown student, an enrollment in an unknown course, an instructor in a
department that does not exist, twin course names and a course without enrollments."""

from __future__ import annotations

import datetime as dt

from docnest.schemas import COURSES, DEPARTMENTS, ENROLLMENTS, INSTRUCTORS, STUDENTS
from docnest.sources import University


def d(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


DEPARTMENT_ROWS = [(1, "CSE"), (2, "MTH"), (3, "SSH")]
INSTRUCTOR_ROWS = [(1, "I1", 1), (2, "I2", 1), (3, "I3", 2), (4, "I4", 2), (5, "I5", 9)]
STUDENT_ROWS = [(1, "S1", 18, 1), (2, "S2", 21, 1), (3, "S3", None, 2), (4, "S4", 25, 2)]
COURSE_ROWS = [(1, "C1", 1, 1, "Core"), (2, "C2", 1, 1, "Core"), (3, "C3", 1, 2, "Elective"),
               (4, "Twin", 2, 3, "Core"), (5, "Twin", 2, 4, "Core")]
ENROLLMENT_ROWS = [(3, 1, d("2024-01-01")), (1, 1, d("2020-01-01")), (2, 1, d("2021-06-15")),
                   (1, 3, d("2020-02-29")), (99, 3, d("2022-03-01")),
                   (4, 4, None), (4, 4, d("2023-05-05")),
                   (2, 5, d("2022-09-09")), (1, 77, d("2021-01-01"))]


def tiny_university(spark, students=None, courses=None, departments=None) -> University:
    return University(
        departments=spark.createDataFrame(departments or DEPARTMENT_ROWS, DEPARTMENTS),
        instructors=spark.createDataFrame(INSTRUCTOR_ROWS, INSTRUCTORS),
        students=spark.createDataFrame(students or STUDENT_ROWS, STUDENTS),
        courses=spark.createDataFrame(courses or COURSE_ROWS, COURSES),
        enrollments=spark.createDataFrame(ENROLLMENT_ROWS, ENROLLMENTS),
    )
