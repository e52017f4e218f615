"""docnest: relational university records to nested document collections, on Spark.

The package reads the five relational tables (departments, instructors, students,
courses, enrollments), checks their keys, denormalises and nests them into document
collections, writes those collections, and answers analytical questions over both
the tables and the collections. Everything is expressed with DataFrame operations so
Catalyst plans the joins, shuffles and aggregations.

Sub-packages:

* ``sources``   -- reading and writing tables and collections (Parquet, JSON, JDBC, MongoDB).
* ``functions`` -- column expressions shared by the jobs (date conversion, seeded draws).
* ``operators`` -- reusable relational steps (checked lookups, nesting, division, top-k,
  deduplication, connected components, size-checked broadcast).
* ``plans``     -- the jobs themselves: migration, analytics, data quality, reports,
  collection maintenance and synthetic data generation.
* ``streaming`` -- Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
