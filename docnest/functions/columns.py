"""Column expressions: date conversion, array length, nested elements, seeded draws."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from docnest.schemas import ENROLLED_FIELDS


def date_to_timestamp(col: Column | str) -> Column:
    """A date (or the date part of a timestamp) as a zone-less timestamp at midnight.

    Casting a DATE to TIMESTAMP_NTZ involves no time zone, so the result is the same
    whatever the session zone; NULL stays NULL.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("date").cast("timestamp_ntz")


def array_length(col: Column | str) -> Column:
    """Number of elements of an array column as INT (0 for an empty array).

    ``array_size`` is used rather than ``size`` because ``size(NULL)`` is -1 when ANSI
    mode is off.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.array_size(c).cast("int")


def list_length(array_name: str = "EnrolledStudents", field: str = "StudentID") -> Column:
    """Length of an array of structs, read through one of its fields.

    ``array_size(arr.field)`` equals ``array_size(arr)`` -- the projection keeps one
    entry per element, NULL or not -- but lets Parquet read a single nested column
    instead of every field of every element.
    """
    return array_length(F.col(f"{array_name}.{field}"))


def enrolled_student(prefix: str = "") -> Column:
    """The nested enrollment element built from flat enriched columns."""
    return F.struct(*[F.col(f"{prefix}{name}").alias(name) for name in ENROLLED_FIELDS])


def draw(seed: int | Column, tag: str, *keys: Column | str) -> Column:
    """A repeatable pseudo-random non-negative BIGINT for the given seed, tag and keys.

    The first 15 hex digits of ``md5(seed:tag:key...)`` read as a number. It depends
    only on its inputs, never on partitioning or execution order, so generated data is
    identical however the job is split.
    """
    parts = [F.lit(str(seed)) if not isinstance(seed, Column) else seed.cast("string"),
             F.lit(tag)]
    parts += [(F.col(k) if isinstance(k, str) else k).cast("string") for k in keys]
    digest = F.md5(F.concat_ws(":", *parts))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def draw_between(seed: int | Column, tag: str, low: int | Column, high: int | Column,
                 *keys: Column | str) -> Column:
    """A repeatable draw uniform over the inclusive integer range ``low..high``."""
    lo = F.lit(low) if not isinstance(low, Column) else low
    hi = F.lit(high) if not isinstance(high, Column) else high
    return (lo + F.pmod(draw(seed, tag, *keys), hi - lo + 1)).cast("bigint")
