"""Reusable relational steps the jobs are built from."""

from docnest.operators.lookup import (
    BrokenReferenceError,
    bounded_broadcast,
    dangling,
    raise_if_any,
    sized_broadcast,
)
from docnest.operators.division import divide
from docnest.operators.partitions import deal

__all__ = [
    "BrokenReferenceError",
    "bounded_broadcast",
    "dangling",
    "deal",
    "divide",
    "raise_if_any",
    "sized_broadcast",
]
