"""Key lookups: size-checked broadcasts, dangling references and eager validation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast only when it is proven small: at most this many bytes of
# values and row overhead, and never more than DEFAULT_BROADCAST_ROWS rows. Callers project
# it to the few columns the join needs first.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_BROADCAST_ROWS = 2_000_000
ROW_OVERHEAD = 16

# Width of a fixed-size value, by type name.
_WIDTHS = {"bigint": 8, "int": 4, "smallint": 2, "tinyint": 1, "double": 8, "float": 4,
           "boolean": 1, "date": 4, "timestamp": 8, "timestamp_ntz": 8, "void": 1}


def fixed_width(df: DataFrame) -> int | None:
    """Bytes per row of ``df``, overhead included, or None if any column varies in size."""
    widths = [_WIDTHS.get(f.dataType.simpleString()) for f in df.schema.fields]
    return None if None in widths else ROW_OVERHEAD + sum(widths)


def measured_size(df: DataFrame) -> tuple[int, int]:
    """(rows, bytes) of ``df``, from one aggregation in which every task sends one row."""
    width = ROW_OVERHEAD
    varying = []
    for field in df.schema.fields:
        kind = field.dataType.simpleString()
        if kind in _WIDTHS:
            width += _WIDTHS[kind]
        else:
            value = F.col(f"`{field.name}`")
            text = value if kind in ("string", "binary") else F.to_json(F.struct(value))
            varying.append(F.coalesce(F.octet_length(text), F.lit(0)) + 8)
    extra = F.sum(sum(varying, F.lit(0)).cast("bigint")) if varying else F.lit(0)
    rows, values = df.agg(F.count(F.lit(1)), extra).first()
    return rows, rows * width + (values or 0)


class BrokenReferenceError(ValueError):
    """Raised when rows refer to missing or NULL parent keys (or keys repeat).

    ``total`` counts the offending rows, ``problems`` is the DataFrame of all of them and
    ``rows`` holds the few shown in the message.
    """

    def __init__(self, message: str, rows: list | None = None, total: int | None = None,
                 problems: DataFrame | None = None):
        super().__init__(message)
        self.rows = rows or []
        self.total = total if total is not None else len(self.rows)
        self.problems = problems


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                    max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only if its measured rows and bytes are within bounds.

    Otherwise it joins by shuffle, where adaptive execution can still split a skewed key or
    convert to a broadcast at run time.
    """
    rows, size = measured_size(df)
    return F.broadcast(df) if rows <= max_rows and size <= max_bytes else df


def bounded_broadcast(df: DataFrame, row_bound: int, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its row count is known to be at most ``row_bound``
    (for example a table built from a driver-side size) and that bound is small enough.

    No job runs when all columns have a fixed width; otherwise the size is measured.
    """
    width = fixed_width(df)
    if width is None:
        return sized_broadcast(df, max_rows) if row_bound <= max_rows else df
    return F.broadcast(df) if row_bound <= max_rows and row_bound * width <= DEFAULT_BROADCAST_BYTES else df


def dangling(child: DataFrame, parent: DataFrame, key: str, parent_key: str | None = None) -> DataFrame:
    """Rows of ``child`` whose ``key`` is NULL or matches no ``parent`` key.

    A left anti join keeps a row with a NULL key, since NULL equals nothing; only the
    parent's distinct keys are read, and broadcast after a size check.
    """
    pk = parent_key or key
    keys = (parent.select(F.col(pk).alias("__parent_key")).where(F.col("__parent_key").isNotNull())
            .distinct())
    return child.join(sized_broadcast(keys), child[key] == keys["__parent_key"], "left_anti")


def raise_if_any(problems: DataFrame, what: str, shown: int = 20) -> None:
    """Fail if ``problems`` has any row; otherwise return.

    The error counts every row, by table and column where those are given, shows the first
    ``shown`` of them and carries the DataFrame of all. Checks run before any write, because
    a lazily planned ``raise_error`` disappears when its column is pruned.
    """
    groups = [c for c in ("table_name", "column_name") if c in problems.columns]
    counted = problems.groupBy(*groups).agg(F.count(F.lit(1)).alias("n"))
    counts = (counted.orderBy(*groups) if groups else counted).collect()
    total = sum(row["n"] for row in counts)
    if not total:
        return
    rows = problems.orderBy(*problems.columns).limit(shown).collect()
    by_group = ", ".join(f"{'.'.join(str(row[g]) for g in groups)}: {row['n']}" for row in counts) if groups else ""
    examples = "; ".join(str(r.asDict()) for r in rows)
    raise BrokenReferenceError(f"{what}: {total} rows{f' ({by_group})' if by_group else ''}; "
                               f"{len(rows)} of {total}: {examples}", rows, total, problems)
