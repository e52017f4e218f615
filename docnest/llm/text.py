"""Text expressions shared by the operators of this subpackage.

White space here always means the six ASCII characters in ``WHITESPACE``, and lower-casing
touches A-Z only, so results do not depend on locale or Unicode version.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WHITESPACE = " \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character unchanged.

    Texts of single-byte characters take the much faster ``lower``, which agrees there.
    """
    return (F.when(F.octet_length(text) == F.char_length(text), F.lower(text))
            .otherwise(F.translate(text, string.ascii_uppercase, string.ascii_lowercase)))


def sha256_hex(text: Column) -> Column:
    """Lower-case hexadecimal SHA-256 of the text's UTF-8 bytes."""
    return F.sha2(text, 256)


def text_version(text_col: str) -> Column:
    """64-bit hash of a text that tells rows apart where ids repeat or are missing."""
    return F.xxhash64(F.col(text_col).cast("string"))
