"""Strict reading of feed responses. All bodies are made up for these tests."""

from __future__ import annotations

import json
import tracemalloc

import pyarrow as pa
import pytest

from immunolake.functions.json_bodies import Number, as_text, read_body
from immunolake.schemas import FEED_FIELDS
from immunolake.sources import landed

BODIES = "fetch_id long, indicator_code string, http_status int, body string"
FAULTS = [
    ('{"value": []}', None), ('{"value": [{"Id": 1}]}', None), ('{"value": []} xyz', "malformed"),
    ("{'value': []}", "malformed"), ('{"value": ["a\tb"]}', "malformed"), ('{"value": [', "malformed"),
    ('{"value": [NaN]}', "malformed"), ('{"value": [01]}', "malformed"), ('{"value": [1,]}', "malformed"),
    ('{"value": []}, {"value": []}', "malformed"), ("[1]", "not_object"), ('{"value": null}', "value_null"),
    ('{"value": {"a": 1}}', "value_not_array"), (" \n", "blank"), (None, "blank"), ("[" * 100_000, "malformed")]


@pytest.mark.parametrize("body, reason", FAULTS)
def test_a_body_is_one_strict_json_text(body, reason):
    assert read_body(200, body)[0] == reason
    assert read_body(503, body) == ("status", [])


def test_the_same_faults_are_found_in_bodies_of_any_size(spark):
    filler = ' "note": "' + "x" * 20_000_000 + '",'
    rows = [(i, "A", 200, "{" + filler + body[1:]) for i, (body, _) in enumerate(FAULTS) if body and body.startswith("{")]
    want = {i: reason for i, (body, reason) in enumerate(FAULTS) if body and body.startswith("{")}
    for row in rows[:4]:  # one at a time: each is 20 MB
        found = landed.checked_bodies(spark.createDataFrame([row], BODIES)).first()
        assert found.reason == want[row[0]]


def test_numbers_stay_as_written(spark):
    body = ('{"value": [{"Id": 7, "NumericValue": 12.50, "Low": 1e3, "High": "4.0", "TimeDim": 12345678901234567890123, '
            '"Value": "caf\\u00e9 \\ud800", "more": {"a": [1.0, "x", null, true]}, "flag": false, "none": null}, 5, {}]}')
    rows = landed.body_records(spark.createDataFrame([(1, "A", 200, body), (2, "B", 200, "{}"), (3, "C", 500, body)], BODIES)).collect()
    first, second, third = sorted(rows, key=lambda r: r.ordinal)
    assert (first.Id, first.NumericValue, first.Low, first.High, first.TimeDim) == ("7", "12.50", "1e3", "4.0", "12345678901234567890123")
    assert first.Value == "café ?" and first.text_fields == ["High"]
    assert first.extra == {"more": '{"a":[1.0,"x",null,true]}', "flag": "false", "none": None}
    assert second.Id is None and second.extra == {} and third.text_fields == []


def test_bodies_are_read_once_for_verdicts_and_records(spark, tmp_path):
    bodies = [json.dumps({"value": [{"Id": i} for i in range(n)]}) for n in (0, 1, 25_000)] + ['{"value": [1]}', "x"]
    frame = spark.createDataFrame([(i, "A", 200, b) for i, b in enumerate(bodies)], BODIES)
    checked, records = landed.read_once(frame, str(tmp_path / "read"))
    assert sorted(map(tuple, checked.select("fetch_id", "verdict", "n_records", "only_objects").collect())) == [
        (0, "empty", 0, True), (1, "ok", 1, True), (2, "ok", 25_000, True), (3, "ok", 1, False), (4, "invalid", None, True)]
    assert sorted(map(tuple, checked.collect())) == sorted(map(tuple, landed.checked_bodies(frame).collect()))
    assert {(r.fetch_id, r.ordinal, r.Id) for r in records.collect()} == {
        (1, 0, "0"), (3, 0, None), *((2, i, str(i)) for i in range(25_000))}


def test_text_of_values():
    assert [as_text(v) for v in ("a", Number("1.0"), True, None, [], {"é": Number("1e5")})] == ["a", "1.0", "true", None, "[]", '{"é":1e5}']


def test_records_are_read_one_by_one():
    body = json.dumps({"value": [{"Id": i, "NumericValue": i / 7, "Value": f"value {i}"} for i in range(50_000)]})
    tracemalloc.start()
    try:
        assert read_body(200, body, lambda records: sum(1 for _ in records)) == (None, 50_000)
        assert tracemalloc.get_traced_memory()[1] < len(body) / 10
    finally:
        tracemalloc.stop()


def test_the_last_of_several_values_counts():
    assert read_body(200, '{"value": [1, 2], "value": [3]}') == (None, ["3"])
    assert read_body(200, '{"value": [1], "value": null}') == ("value_null", [])
    assert read_body(200, ' {"a" : {} , "value" : [ 1 , [ ] ] } \n') == (None, ["1", []])


def test_fields_that_are_not_asked_for_take_no_memory():
    body = json.dumps({"value": [{"Id": i, "NumericValue": i / 7, **{f: f"{f} {i}" for f in FEED_FIELDS[5:15]}} for i in range(50_000)]})
    responses = pa.RecordBatch.from_pydict({"fetch_id": [1], "http_status": [200], "body": [body]})
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in landed._read(1, ["Id", "NumericValue"], False)(iter([responses]))) == 50_000
        assert tracemalloc.get_traced_memory()[1] < 2 * len(body)
    finally:
        tracemalloc.stop()


def test_a_body_is_decoded_in_pieces(spark):
    """Pieces may end anywhere, also inside a number, a word or a character."""
    body = json.dumps({"value": [{"Id": i, "NumericValue": -i / 7e9, "Value": "é€😀" * (i % 3), "flag": True} for i in range(300)]}, ensure_ascii=False)
    want = read_body(200, body)
    for size in (1, 7, 1000):
        pieces = [body[i:i + size] for i in range(0, len(body), size)]
        assert read_body(200, pieces) == want and read_body(200, pieces[:-1])[0] == "malformed"

    record = '{"Id": 1, "NumericValue": 0.5, "Value": "' + "é" * 500 + '"}'
    body = '{"value": [' + ",".join([record] * 40_000) + "]}"
    responses = pa.RecordBatch.from_pydict({"fetch_id": [1], "http_status": [200], "body": [body]})
    tracemalloc.start()
    try:
        assert sum(rows.num_rows for rows in landed._read(1, ["Id"], False)(iter([responses]))) == 40_000
        assert tracemalloc.get_traced_memory()[1] < len(body) / 2
    finally:
        tracemalloc.stop()
    rows = spark.createDataFrame([(1, "A", 200, body), (2, "B", 200, None), (3, "C", 200, "")], BODIES)
    assert {(r.fetch_id, r.reason, r.n_records) for r in landed.checked_bodies(rows).collect()} == {(1, None, 40_000), (2, "blank", None), (3, "blank", None)}
