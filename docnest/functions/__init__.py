"""Column expressions shared by the jobs."""

from docnest.functions.columns import (
    array_length,
    date_to_timestamp,
    draw,
    draw_between,
    enrolled_student,
    list_length,
)

__all__ = ["array_length", "date_to_timestamp", "draw", "draw_between", "enrolled_student",
           "list_length"]
