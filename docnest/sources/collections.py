"""Document collections: declared-schema reads and save-mode writes.

A collection lives in a folder (Parquet or JSON) or in a document store reached
through a Spark connector (``fmt="mongodb"`` with the connector's options). Reads
pass the declared nested schema where there is one, so an always-empty array is not typed as
``array<string>``, timestamps are not read back as text and integers are not widened.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docnest.schemas import COLLECTIONS
from docnest.sources.undeclared import read_undeclared

FILE_FORMATS = {"parquet", "json", "orc"}


def read_collection(spark: SparkSession, location: str, *, collection: str | None = None,
                    fmt: str = "parquet", schema=None, options: dict | None = None) -> DataFrame:
    """Read a collection, the course collection by default; columns come back in declared order.

    The schema is the one given or the one declared for ``collection``. For a collection that
    nobody declared, JSON documents are read as :func:`~docnest.sources.undeclared.read_undeclared`
    finds them, and other formats with the schema they carry. In a document store
    ``collection`` is also the name it is stored under; it comes before an option
    ``collection``, which applies to calls that name none.
    """
    schema = schema or COLLECTIONS.get(collection or "courses")
    if schema is None and fmt == "json":
        return read_undeclared(spark, location)[0]
    reader = spark.read.format(fmt).options(**(options or {}))
    if schema is not None:
        reader = reader.schema(schema)
    if fmt in FILE_FORMATS:
        df = reader.load(location)
    else:
        df = reader.option("collection", collection or (options or {}).get("collection", "courses")).load()
    return df if schema is None else df.select(*[f.name for f in schema.fields])


def write_collection(df: DataFrame, location: str, *, mode: str = "errorifexists",
                     fmt: str = "parquet", collection: str | None = None,
                     partition_by: list[str] | None = None,
                     options: dict | None = None) -> None:
    """Write a collection with a save mode.

    ``errorifexists`` (the default) fails without writing when the target exists,
    ``overwrite`` replaces it and ``append`` adds a copy.
    """
    writer = df.write.mode(mode).format(fmt).options(**(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if fmt in FILE_FORMATS:
        writer.save(location)
    else:
        if collection:
            writer = writer.option("collection", collection)
        writer.save()
