"""JSON field rules, checked directly and through Spark."""

import json

import pytest

from cohortscope.functions.json_fields import flatten_document, number_text
from cohortscope.operators import documents
from cohortscope.schemas import DOCUMENTS


@pytest.mark.parametrize(
    "raw, text",
    [("70.50", "70.5"), ("7.055e+01", "70.55"), ("85", "85"), ("0.0", "0"), ("-0.0", "0"), ("1e2", "100"),
     ("1E-4", "0.0001"), ("-12.300", "-12.3"), ("100", "100")],
)
def test_number_text(raw, text):
    assert number_text(raw) == text


def test_flat_object():
    kind, fields = flatten_document('{"a": " x\\t", "b": 1.50, "c": true, "d": null, "e": "it\\u00e9"}')
    assert kind == "object"
    assert dict(fields) == {"a": "x", "b": "1.5", "c": "true", "d": None, "e": "ité"}


def test_repeated_name_last_wins():
    assert dict(flatten_document('{"w": 1, "x": 2, "w": 3}')[1]) == {"w": "3", "x": "2"}


def test_nesting_levels():
    doc = '{"a": {"b": 1, "c": {"d": [1, 2]}, "e": [ 1 , "x y" ]}, "f": [ {"g": 1} ], "b": 2}'
    kind, fields = flatten_document(doc)
    assert kind == "object"
    # level-2 objects open in place; a level-3 object and arrays stay compact JSON
    assert dict(fields) == {"b": "2", "c": '{"d":[1,2]}', "e": '[1,"x y"]', "f": '[{"g":1}]'}


@pytest.mark.parametrize(
    "data, kind",
    [("[1, 2]", "array"), ("  [ ]  ", "array"), ("3", "scalar"), ('"x"', "scalar"), ("null", "scalar"),
     ('{"a": 1', "invalid"), ("<html>error</html>", "invalid"), ("", "invalid"), ('{"a": NaN}', "invalid"),
     (" {} ", "object")],
)
def test_kinds(data, kind):
    assert flatten_document(data)[0] == kind


def test_empty_object_has_no_fields():
    assert flatten_document("{}") == ("object", [])


def _brute_force(rows):
    """Expected flatten_documents rows from the Python rules alone."""
    out = []
    for doc_id, data in rows:
        kind, fields = flatten_document(data)
        if kind != "object":
            out.append((doc_id, None, None, True))
        else:
            out += [(doc_id, k, v, False) for k, v in fields]
    return sorted(out, key=repr)


def test_flatten_documents_in_spark(spark):
    # made-up documents covering normal, repeated, nested, null, malformed and empty data
    raw = [
        (1, '{"weight": 70.50, "bmi": 2.2e1}'),
        (2, '{"w": 1, "w": 2}'),
        (3, '{"outer": {"inner": {"deep": 1}, "x": " padded "}}'),
        (4, '{"memo": null}'),
        (5, '{"truncated": 1'),
        (6, "[1,2,3]"),
        (7, "{}"),
        (8, json.dumps({"long": "é" * 40, "emoji": "😀"}, ensure_ascii=False)),
    ]
    df = spark.createDataFrame([(i, 100 + i, None, "app", d) for i, d in raw], DOCUMENTS)
    got = sorted(
        ((r.document_id, r.key, r.value, r.bad_json) for r in documents.flatten_documents(df).collect()), key=repr
    )
    assert got == _brute_force(raw)


def test_parse_failures_in_spark(spark):
    raw = [(1, "[1]"), (2, "7"), (3, "<html>"), (4, "{}"), (5, '{"a":1}')]
    df = spark.createDataFrame([(i, 1, None, "app", d) for i, d in raw], DOCUMENTS)
    got = sorted((r.document_id, r.kind, r.data_length) for r in documents.document_parse_failures(df).collect())
    assert got == [(1, "array", 3), (2, "scalar", 1), (3, "invalid", 6)]


def test_real_documents_match_brute_force(spark, data_dir):
    from cohortscope.sources import read_sources

    src = read_sources(spark, str(data_dir / "sf0.001"))
    raw = [(r.id, r.data) for r in src.documents.select("id", "data").collect()]
    got = sorted(
        ((r.document_id, r.key, r.value, r.bad_json) for r in documents.flatten_documents(src.documents).collect()),
        key=repr,
    )
    assert got == _brute_force(raw)


def test_extreme_numbers_and_deep_nesting():
    assert number_text("1e1200") == "1" + "0" * 1200
    assert number_text("1e-1200") == "0." + "0" * 1199 + "1"
    assert number_text("1e999999999") == "1e999999999"
    deep = "[" * 700 + '{"a":[1,null,true,"x"],"b":{}}' + "]" * 700
    assert flatten_document('{"v": ' + deep + "}") == ("object", [("v", deep)])
