"""Cutting lineage by writing an intermediate result as a table in the checkpoint folder.

A Parquet table written under ``spark.checkpoint.dir`` survives lost executors like a
reliable checkpoint, but is written column-wise and read back with pruning and
statistics, which is much cheaper than serialising rows for an RDD checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from docnest.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the checkpoint root and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
