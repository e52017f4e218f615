"""Collections without a declared schema: every value must come back, whatever its type."""

import json
import os

import pytest

from docnest.sources import read_collection
from docnest.sources.undeclared import read_undeclared

# Made up: fields that are missing, clash in type, nest, or are empty.
DOCUMENTS = [
    '{"id": 1, "big": 9223372036854775807, "price": 1.50, "tags": ["a", "b"], "who": {"name": "Ann", "age": 20}, "list": []}',
    '{"id": 2, "big": 1, "price": 2, "tags": [], "who": {"name": "O\\"Neil, é"}, "mixed": 7, "items": [{"n": 1}, {}, {"n": "two"}]}',
    '{"id": 3, "huge": 92233720368547758070, "mixed": "7", "items": [], "flag": true, "deep": {"a": {"b": [{"c": 1}]}}, "grid": [[1, 2], [3]]}',
    '{"id": 4, "mixed": {"k": [1, null]}, "items": [{"n": null, "m": 5}], "nothing": null, "some": [1, "x", {"y": 2}], "tags": null}',
    '{}',
]


@pytest.fixture(scope="module")
def location(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("undeclared"))
    for i, part in enumerate((DOCUMENTS[:2], DOCUMENTS[2:])):
        with open(os.path.join(path, f"part-{i}.json"), "w") as file:
            file.write("\n".join(part) + "\n\n")
    return path


def as_read(value):
    """What a document says, with clashing values as text, in the shape that Python's reader gives."""
    if hasattr(value, "asDict"):
        return {k: as_read(v) for k, v in value.asDict().items() if v is not None}
    return [as_read(v) for v in value] if isinstance(value, list) else value


def same(told, read):
    """Whether ``read`` holds the value ``told``: itself, or its digits or JSON text."""
    if isinstance(told, dict) and isinstance(read, dict):
        told = {k: v for k, v in told.items() if v is not None}
        return told.keys() == read.keys() and all(same(v, read[k]) for k, v in told.items())
    if isinstance(told, list) and isinstance(read, list):
        return len(told) == len(read) and all(same(a, b) for a, b in zip(told, read))
    if isinstance(read, str) and not isinstance(told, str):
        return json.loads(read, parse_float=str) == told
    return told == read


def test_no_value_is_lost(location, spark):
    documents, _ = read_undeclared(spark, location)
    found = [as_read(row) for row in documents.collect()]
    told = [json.loads(text, parse_float=str) for text in DOCUMENTS]
    assert len(found) == len(told)
    for document in told:
        assert any(same(document, read) for read in found), document
    assert next(r["price"] for r in found if r.get("id") == 1) == "1.50"


def test_fields_and_types_are_reported(location, spark):
    _, fields = read_undeclared(spark, location)
    found = {r.path: tuple(r)[1:] for r in fields.collect()}
    assert found["id"] == (4, 0, 0, 0, "BIGINT")
    assert found["mixed"] == (1, 1, 0, 1, "STRING")
    assert found["price"] == (2, 0, 0, 0, "STRING")
    assert found["huge"] == (1, 0, 0, 0, "STRING")
    assert found["items"] == (0, 0, 3, 0, "ARRAY")
    assert found["items.n"] == (1, 1, 0, 0, "STRING")
    assert found["items.m"] == (1, 0, 0, 0, "BIGINT")
    assert found["deep.a.b.c"] == (1, 0, 0, 0, "BIGINT")
    assert "nothing" not in found


def test_undeclared_collection_keeps_its_own_fields(location, spark, tmp_dir):
    assert "items" in read_collection(spark, location, collection="orders", fmt="json").columns
    spark.range(3).write.parquet(f"{tmp_dir}/orders")
    assert read_collection(spark, f"{tmp_dir}/orders", collection="orders").columns == ["id"]


def test_empty_collection_and_broken_text(spark, tmp_dir):
    spark.createDataFrame([], "value string").write.text(f"{tmp_dir}/empty")
    documents, fields = read_undeclared(spark, f"{tmp_dir}/empty")
    assert documents.count() == fields.count() == 0
    spark.createDataFrame([('{"a": 1}',), ('{"a": ',)], "value string").write.text(f"{tmp_dir}/broken")
    with pytest.raises(Exception, match="MALFORMED"):
        read_undeclared(spark, f"{tmp_dir}/broken")
