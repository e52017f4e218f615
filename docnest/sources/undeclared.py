"""Reading a document collection whose fields nobody declared, without losing a value.

Schema inference usually looks at a sample, or keeps one type where documents disagree and
turns the other values into NULL. Here every document counts: the fields and the types of
their values are counted first, and a type is chosen that holds all of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructField, StructType

REPORT = "path string, numbers bigint, texts bigint, lists bigint, others bigint, read_as string"

# One level down: the fields of objects, and the elements of lists under the list's own path.
# Lists within lists are not entered; they are read as text.
CHILDREN = """
SELECT CASE WHEN child.key IS NULL THEN path ELSE concat(path, array(child.key)) END AS path, child.key IS NULL AS element,
       child.value, schema_of_variant(child.value) AS type
FROM {values}, LATERAL variant_explode(value) AS child
WHERE type LIKE 'OBJECT%' OR (type LIKE 'ARRAY%' AND NOT element)
"""


def _kinds(values: DataFrame) -> list:
    """How many values of each kind every path has. JSON's null is no value."""
    kind = (F.when(F.col("type") == "BIGINT", "whole").when(F.col("type").rlike("^(DECIMAL|DOUBLE|FLOAT)"), "fraction")
            .when(F.col("type") == "STRING", "text").when(F.col("type").startswith("ARRAY"), "list")
            .when(F.col("type").startswith("OBJECT"), "object").otherwise("other"))
    return (values.where("type <> 'VOID'").groupBy("path", "element", kind.alias("kind"))
            .agg(F.count(F.lit(1)).alias("n")).collect())


def count_types(texts: DataFrame) -> dict[tuple[tuple[str, ...], bool], dict[str, int]]:
    """{(path, element): {kind: count}} over all documents, given as JSON texts in ``value``.

    ``element`` tells the elements of the list at a path from the values of the field itself.
    One pass over the collection is made for each level of nesting. What comes to the driver
    is one row per field. A text that is no JSON fails the job.
    """
    found: dict = {}
    values = texts.select(F.array().cast("array<string>").alias("path"), F.lit(False).alias("element"),
                          F.parse_json("value").alias("value"), F.lit("OBJECT").alias("type"))
    deeper = True
    while deeper:
        values = texts.sparkSession.sql(CHILDREN, values=values)
        level = _kinds(values)
        for row in level:
            found.setdefault((tuple(row["path"]), row["element"]), {})[row["kind"]] = row["n"]
        deeper = any(row["kind"] == "object" or (row["kind"] == "list" and not row["element"]) for row in level)
    return found


def _type_of(found: dict, path: tuple[str, ...], element: bool = False) -> DataType:
    """The type that holds every value at ``path``: text, unless all are whole numbers, lists or objects."""
    kinds = set(found.get((path, element), {}))
    if kinds == {"whole"}:
        return LongType()
    if kinds == {"list"} and not element:
        return ArrayType(_type_of(found, path, True))
    if kinds == {"object"}:
        names = sorted(p[-1] for p, inner in found if p[:-1] == path and len(p) == len(path) + 1 and not inner)
        if names:
            return StructType([StructField(name, _type_of(found, (*path, name))) for name in names])
    return StringType()


def inferred_schema(found: dict) -> StructType:
    """A schema under which every counted value can be read."""
    return StructType([StructField(path[0], _type_of(found, path)) for path, element in sorted(found) if len(path) == 1 and not element])


def _report(spark: SparkSession, found: dict) -> DataFrame:
    rows = []
    for (path, element), kinds in sorted(found.items()):
        if not element:
            numbers = kinds.get("whole", 0) + kinds.get("fraction", 0)
            told = {"bigint": "BIGINT", "string": "STRING"}.get(kind := _type_of(found, path).typeName(), kind.upper())
            rows.append((".".join(path), numbers, kinds.get("text", 0), kinds.get("list", 0),
                         kinds.get("object", 0) + kinds.get("other", 0), "BIGINT" if told == "LONG" else told))
    return spark.createDataFrame(rows, REPORT)


def read_undeclared(spark: SparkSession, location: str) -> tuple[DataFrame, DataFrame]:
    """(documents, fields) of a folder of JSON documents, one per line.

    Fields whose values are all whole numbers become BIGINT, all lists ARRAY and all objects
    STRUCT, at any depth. Every other field becomes STRING, where numbers keep their digits and
    other values their JSON text. Missing fields are NULL. ``fields`` lists every field with how
    often it holds numbers, texts, lists and others, and the type it is read as.
    """
    found = count_types(spark.read.text(location).where("trim(value) <> ''"))
    schema = inferred_schema(found)
    return spark.read.schema(schema).option("mode", "FAILFAST").json(location), _report(spark, found)
