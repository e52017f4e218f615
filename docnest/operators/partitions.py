"""Dealing rows over tasks before they are grouped."""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame

# Rows that one task groups. Several hash tables of so many keys take a few hundred MB.
TASK_ROWS = 1 << 20


def deal(df: DataFrame, *keys: str | Column, rows: int = TASK_ROWS, count: int | None = None) -> DataFrame:
    """``df`` dealt by ``keys`` over so many tasks that each gets about ``rows`` rows.

    For groupings whose keys seldom repeat, such as student and course. Grouping while reading
    saves nothing there, and a task would hold a key for every row of its files, which may be
    tens of millions in a well compressed table. Groupings by ``keys``, with or without further
    columns, need no other shuffle afterwards. The rows are counted first, unless ``count`` gives
    their number.
    """
    tasks = max(ceil((df.count() if count is None else count) / rows), df.sparkSession.sparkContext.defaultParallelism)
    return df.repartition(tasks, *keys)
