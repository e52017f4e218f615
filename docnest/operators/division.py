"""Relational division: the groups related to every member of a divisor set."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def divide(dividend: DataFrame, divisor: DataFrame, by: list[str], over: str,
           partition: list[str] | None = None, count_name: str = "matched") -> DataFrame:
    """Values of ``by`` that are paired in ``dividend`` with every ``over`` value of
    ``divisor`` (within each ``partition``, when given).

    Counting form of division: distinct (by, over) pairs that hit the divisor are
    counted per ``by`` group and compared with the distinct size of the divisor. Both
    sides count distinct values, so repeated rows change nothing. An empty divisor
    gives no rows (the counting form never returns every group). Returns ``partition +
    by + [count_name]``.
    """
    part = list(partition or [])
    div = divisor.select(*part, over).where(F.col(over).isNotNull()).distinct()
    pairs = (dividend.select(*part, *by, over).distinct()
             .join(div, part + [over], "left_semi"))
    counts = pairs.groupBy(*part, *by).agg(F.count(F.lit(1)).alias(count_name))
    if part:
        totals = div.groupBy(*part).agg(F.count(F.lit(1)).alias("__total"))
        return (counts.join(totals, part)
                .where(F.col(count_name) == F.col("__total")).drop("__total"))
    total = div.select(F.count(F.lit(1))).scalar()
    return counts.where(F.col(count_name) == total)
