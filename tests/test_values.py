"""Typed reading of untidy documents.  The documents below are made up for the test."""

import json

from pyspark.sql import functions as F

from tablesync.functions.values import conform_frame
from tablesync.plans.documents import read_documents

SCHEMA = "id string, n bigint, x double, ok boolean, tags array<string>, sub struct<a:bigint>, items array<struct<b:bigint,c:string>>"


def run(spark, docs):
    df = spark.createDataFrame([(d,) for d in docs], "doc string")
    return conform_frame(df, "doc", SCHEMA, keep=["doc"]).collect()


def test_extended_json_and_number_spellings(spark):
    doc = json.dumps({"id": {"$oid": "a1"}, "n": {"$numberLong": "9"}, "x": "2.5", "ok": True,
                      "tags": ["t", 1], "sub": {"a": 7.0}, "items": [{"b": "3", "c": {"$oid": "z"}}], "extra": 1})
    row = run(spark, [doc])[0]
    assert row["id"] == "a1" and row["n"] == 9 and row["x"] == 2.5 and row["ok"] is True
    assert row["tags"] == ["t", "1"] and row["sub"]["a"] == 7
    assert row["items"][0]["b"] == 3 and row["items"][0]["c"] == "z"
    assert row["_errors"] == []


def test_values_that_do_not_convert_are_reported(spark):
    docs = [json.dumps({"n": 7.5}), json.dumps({"n": "n/a"}), json.dumps({"ok": "yes"}),
            json.dumps({"sub": {"a": "31st"}}), json.dumps({"items": [{"b": "x"}]}), json.dumps({"id": {"k": 1}})]
    errors = [r["_errors"] for r in run(spark, docs)]
    assert errors == [["n"], ["n"], ["ok"], ["sub.a"], ["items"], ["id"]]


def test_documents_that_are_not_objects(spark):
    rows = run(spark, ["[1, 2]", "not json", '"text"', "{}"])
    assert [r["_errors"] for r in rows] == [["$"], ["$"], ["$"], []]


def test_quarantine_reasons_in_order(spark):
    docs = spark.createDataFrame([
        (1, "not json"),
        (1, json.dumps({"name": "no id"})),
        (1, json.dumps({"customerId": None})),
        (1, json.dumps({"customerId": "CU1", "createdAt": "n/a"})),
        (1, json.dumps({"customerId": "CU2", "createdAt": 5.0})),
    ], "extracted_at long, doc string")
    out = read_documents(docs, "customerId string, createdAt bigint", required="customerId")
    reasons = [r["_reason"] for r in out.orderBy(F.monotonically_increasing_id()).collect()]
    assert reasons == ["not_json", "missing_required", "missing_required", "bad_value", None]


def test_json_types_decide(spark):
    """Each value is right for a field of another type only."""
    bad = [{"ok": "true"}, {"n": "7.0"}, {"sub": "1990"}, {"tags": "x"}, {"items": {"b": 1}}, {"items": ["x"]}, {"id": ["a"]}]
    rows = run(spark, [json.dumps(d) for d in bad])
    assert [r["_errors"] for r in rows] == [["ok"], ["n"], ["sub"], ["tags"], ["items"], ["items"], ["id"]]
    good = run(spark, [json.dumps(d) for d in ({"id": "[1]"}, {"id": {"$numberLong": "5"}}, {"id": '{"$oid": "z"}'}, {"id": True}, {"sub": None, "items": None})])
    assert [r["id"] for r in good] == ["[1]", "5", '{"$oid": "z"}', "true", None]
    assert all(r["_errors"] == [] for r in good)


def test_whole_numbers_up_to_the_greatest_bigint(spark):
    rows = run(spark, ['{"n": 9.1e18}', '{"n": 9.3e18}', '{"n": 1.5e0}', '{"n": -2E3}'])
    assert [(r["n"], r["_errors"]) for r in rows] == [(9_100_000_000_000_000_000, []), (None, ["n"]), (None, ["n"]), (-2000, [])]


def test_a_repeated_key_harms_no_other_field(spark):
    row, known = run(spark, ['{"id":"a","x0":1,"x0":2,"ok":true}', '{"id":"a","id":"b","n":"7"}'])
    assert (row["id"], row["ok"], row["_errors"]) == ("a", True, [])
    assert (known["id"], known["n"], known["_errors"]) == ("b", 7, [])


def test_documents_say_why_they_are_refused(spark):
    docs = ['{"id":"a"}', '{"id":null,"n":"x"}', '{"n":1}', '{"id":"a","n":"x"}', '["id"]', '{"id":', '"id"', None, ' {"id":{"$oid":"q"}} ']
    df = spark.createDataFrame([(1, d) for d in docs], "extracted_at long, doc string")
    got = [r["_reason"] for r in read_documents(df, SCHEMA, required="id").collect()]
    assert got == [None, "missing_required", "missing_required", "bad_value", "not_json", "not_json", "not_json", "not_json", None]
