"""Reading and writing relational tables and document collections."""

from docnest.sources.collections import read_collection, write_collection
from docnest.sources.tables import (
    University,
    read_jdbc_table,
    read_table,
    read_university,
    read_university_jdbc,
    scan_table,
    scan_table_filtered,
    write_tables,
)
from docnest.sources.undeclared import read_undeclared

__all__ = [
    "University",
    "read_collection",
    "read_jdbc_table",
    "read_table",
    "read_undeclared",
    "read_university",
    "read_university_jdbc",
    "scan_table",
    "scan_table_filtered",
    "write_collection",
    "write_tables",
]
