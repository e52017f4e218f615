"""Relational tables: declared-schema reads from files or JDBC, and bulk loads.

A table source is either a folder holding ``<table>.parquet`` (file or folder) per table,
or a JDBC URL. Reads always use the declared schema from ``docnest.schemas``, so
nothing is inferred and ids stay BIGINT.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from docnest.schemas import LOAD_ORDER, TABLES

# Declared column types for JDBC targets. Text columns are left to the database's own
# text type (TEXT, CLOB, ...), which stores names of any length and NULLs everywhere.
JDBC_COLUMN_TYPES = {
    "departments": "DepartmentID BIGINT",
    "instructors": "InstructorID BIGINT, DepartmentID BIGINT",
    "students": "StudentID BIGINT, Age INTEGER, DepartmentID BIGINT",
    "courses": "CourseID BIGINT, DepartmentID BIGINT, InstructorID BIGINT",
    "enrollments": "StudentID BIGINT, CourseID BIGINT, EnrollmentDate DATE",
}


def table_path(tables_dir: str, name: str, fmt: str = "parquet") -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{fmt}"


def read_table(spark: SparkSession, tables_dir: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one relational table from a folder with its declared schema."""
    schema = TABLES[name]
    return spark.read.schema(schema).format(fmt).load(table_path(tables_dir, name, fmt))


@dataclass(frozen=True)
class University:
    """The five relational tables, each a lazily read DataFrame."""

    departments: DataFrame
    instructors: DataFrame
    students: DataFrame
    courses: DataFrame
    enrollments: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in LOAD_ORDER}


def read_university(spark: SparkSession, tables_dir: str, fmt: str = "parquet") -> University:
    """Read all five tables from a folder with their declared schemas."""
    return University(**{name: read_table(spark, tables_dir, name, fmt) for name in LOAD_ORDER})


# Columns to split each table's JDBC read by. Enrollments split by StudentID, which is
# spread evenly, rather than CourseID, where one course can hold a large share of rows.
JDBC_SPLIT_COLUMNS = {
    "departments": None,
    "instructors": "InstructorID",
    "students": "StudentID",
    "courses": "CourseID",
    "enrollments": "StudentID",
}


def read_university_jdbc(spark: SparkSession, url: str, *, num_partitions: int = 8,
                         properties: dict | None = None) -> University:
    """Read all five tables from a database over JDBC, each split into key ranges."""
    return University(**{
        name: read_jdbc_table(spark, url, name, partition_column=JDBC_SPLIT_COLUMNS[name],
                              num_partitions=num_partitions, properties=properties)
        for name in LOAD_ORDER})


def read_jdbc_table(spark: SparkSession, url: str, table: str, *,
                    partition_column: str | None = None, num_partitions: int = 8,
                    properties: dict | None = None, condition: Column | None = None) -> DataFrame:
    """Read a table over JDBC, split into ranges of ``partition_column``.

    With ``condition``, only the rows it holds for, which the database selects.

    The bounds come from ``min``/``max`` pushed down to the database, so the split
    covers every row whatever the key range; without a partition column the read is a
    single query. Column types are cast to the declared schema.
    """
    props = dict(properties or {})
    reader = spark.read.options(**props)
    condition = F.lit(True) if condition is None else condition
    if partition_column:
        bounds = (reader.option("pushDownAggregate", "true").jdbc(url, table).where(condition)
                  .agg(F.min(partition_column), F.max(partition_column)).first())
        if bounds is not None and bounds[0] is not None:
            df = reader.jdbc(url, table, column=partition_column, lowerBound=int(bounds[0]),
                             upperBound=int(bounds[1]) + 1, numPartitions=num_partitions)
        else:
            df = reader.jdbc(url, table)
    else:
        df = reader.jdbc(url, table)
    return conform(df.where(condition), table)


def plain_name(table: str) -> str:
    """The name a table is declared under: without its database schema, in lower case."""
    return table.split(".")[-1].lower()


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast a table's columns to its declared schema, matching names case-insensitively."""
    schema = TABLES[plain_name(name)]
    by_lower = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(by_lower[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def scan_table(spark: SparkSession, source: str, table: str, columns: list[str] | None = None,
               *, fmt: str = "parquet", partition_column: str | None = None,
               num_partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read named columns of a whole table with declared types, in parallel.

    ``source`` is a folder of table files or a ``jdbc:`` URL. File reads are split by
    Spark's file splitting; JDBC reads by ``num_partitions`` ranges of ``partition_column``,
    by default the table's entry in ``JDBC_SPLIT_COLUMNS``.
    """
    if source.startswith("jdbc:"):
        df = read_jdbc_table(spark, source, table, num_partitions=num_partitions, properties=properties,
                             partition_column=partition_column or JDBC_SPLIT_COLUMNS[plain_name(table)])
    else:
        df = read_table(spark, source, plain_name(table), fmt)
    return df.select(*(columns or df.columns))


def scan_table_filtered(spark: SparkSession, source: str, course_id: int = 7, *,
                        fmt: str = "parquet", num_partitions: int = 8,
                        properties: dict | None = None) -> DataFrame:
    """One course's enrollments (StudentID, EnrollmentDate), filtered in the source.

    For files the equality reaches the Parquet reader as a pushed filter (row groups
    are skipped by their statistics); for JDBC it becomes the WHERE clause of
    ``num_partitions`` queries over ranges of the course's students.
    """
    if source.startswith("jdbc:"):
        df = read_jdbc_table(spark, source, "enrollments", partition_column=JDBC_SPLIT_COLUMNS["enrollments"],
                             num_partitions=num_partitions, properties=properties,
                             condition=F.col("CourseID") == F.lit(course_id))
    else:
        df = read_table(spark, source, "enrollments", fmt)
    return df.where(F.col("CourseID") == F.lit(course_id)).select("StudentID", "EnrollmentDate")


def write_tables(tables: dict[str, DataFrame], target: str, *, mode: str = "errorifexists",
                 fmt: str = "parquet", batch_size: int = 10000, max_connections: int = 16,
                 properties: dict | None = None) -> list[tuple[str, int]]:
    """Bulk-load tables into a folder or a JDBC database, parents before children.

    JDBC writes are batched (``batchsize``), open at most ``max_connections`` connections
    at once (one per write partition), and create columns with the declared types.
    Returns ``(table_name, rows written)`` per table, counted by an observation on the
    write itself rather than a second scan.
    """
    from pyspark.sql import Observation

    written = []
    for name in LOAD_ORDER:
        if name not in tables:
            continue
        df = conform(tables[name], name)
        if target.startswith("jdbc:"):
            df = df.coalesce(max_connections)
        obs = Observation(f"write_{name}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        if target.startswith("jdbc:"):
            (observed.write.mode(mode).option("batchsize", batch_size)
             .option("createTableColumnTypes", JDBC_COLUMN_TYPES[name])
             .options(**(properties or {})).jdbc(target, name))
        else:
            observed.write.mode(mode).format(fmt).save(table_path(target, name, fmt))
        written.append((name, int(obs.get.get("rows", 0))))
    return written
