"""Declared schemas of the relational tables and the document collections.

Tables and collections are always read with these schemas, never inferred, so ids stay
64-bit, ages stay 32-bit and nested enrollments keep their field types whatever the
storage format.
"""

from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

DEPARTMENTS = StructType([
    StructField("DepartmentID", LongType()),
    StructField("Name", StringType()),
])

INSTRUCTORS = StructType([
    StructField("InstructorID", LongType()),
    StructField("Name", StringType()),
    StructField("DepartmentID", LongType()),
])

STUDENTS = StructType([
    StructField("StudentID", LongType()),
    StructField("Name", StringType()),
    StructField("Age", IntegerType()),
    StructField("DepartmentID", LongType()),
])

COURSES = StructType([
    StructField("CourseID", LongType()),
    StructField("Name", StringType()),
    StructField("DepartmentID", LongType()),
    StructField("InstructorID", LongType()),
    StructField("CourseType", StringType()),
])

ENROLLMENTS = StructType([
    StructField("StudentID", LongType()),
    StructField("CourseID", LongType()),
    StructField("EnrollmentDate", DateType()),
])

TABLES = {
    "departments": DEPARTMENTS,
    "instructors": INSTRUCTORS,
    "students": STUDENTS,
    "courses": COURSES,
    "enrollments": ENROLLMENTS,
}

# Parents before children: the order in which tables are loaded into a store.
LOAD_ORDER = ("departments", "instructors", "students", "courses", "enrollments")

PRIMARY_KEYS = {
    "departments": "DepartmentID",
    "instructors": "InstructorID",
    "students": "StudentID",
    "courses": "CourseID",
}

STUDENT_DOCUMENT = StructType([
    StructField("StudentID", LongType()),
    StructField("Name", StringType()),
    StructField("Age", IntegerType()),
    StructField("DepartmentID", LongType()),
    StructField("DepartmentName", StringType()),
])

# One element of a course's EnrolledStudents list: the student document plus the date.
ENROLLED_STUDENT = StructType(
    STUDENT_DOCUMENT.fields + [StructField("EnrollmentDate", TimestampNTZType())]
)

COURSE_DOCUMENT = StructType([
    StructField("CourseID", LongType()),
    StructField("Name", StringType()),
    StructField("DepartmentID", LongType()),
    StructField("DepartmentName", StringType()),
    StructField("InstructorID", LongType()),
    StructField("InstructorName", StringType()),
    StructField("CourseType", StringType()),
    StructField("EnrolledStudents", ArrayType(ENROLLED_STUDENT)),
    StructField("TotalEnrollments", IntegerType()),
])

# The same in the bounded layout: a course may have several documents, its buckets.
BUCKETED_COURSE_DOCUMENT = StructType([
    *COURSE_DOCUMENT.fields, StructField("bucket", IntegerType()), StructField("buckets", IntegerType())])

# The same where a course's list is cut into consecutive parts, each a document of its own.
COURSE_PART = StructType([COURSE_DOCUMENT.fields[0], StructField("Part", IntegerType()), *COURSE_DOCUMENT.fields[1:]])

COLLECTIONS = {
    "departments": DEPARTMENTS,
    "instructors": INSTRUCTORS,
    "students": STUDENT_DOCUMENT,
    "courses": COURSE_DOCUMENT,
}

ENROLLED_FIELDS = [f.name for f in ENROLLED_STUDENT.fields]
