"""Message payload parsing, key validation and reject reasons on hand-built rows."""

import datetime as dt

from pyspark.sql import functions as F

from tidewater.operators.messages import classify_messages, decode_messages
from tidewater.schemas import MESSAGE_SCHEMA

T0 = dt.datetime(2024, 1, 1)
GOOD = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"


def _messages(spark, values):
    rows = [(None, v, "users_created", 0, i, T0 + dt.timedelta(seconds=i)) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_SCHEMA)


def _parse(spark, texts):
    values = [t.encode("utf-8") if isinstance(t, str) else t for t in texts]
    out = classify_messages(decode_messages(_messages(spark, values), keep_payload=True))
    return {r["offset"]: r for r in out.collect()}


def test_permissive_object_rules(spark):
    got = _parse(
        spark,
        [
            '{"id": "%s", "first_name": "Ann", "extra": 1}' % GOOD,  # unknown field ignored
            '{"id": "a", "id": "%s"}' % GOOD,  # repeated key: last wins
            "{'id': '%s'}" % GOOD,  # single quotes
            '{"id": "%s"} trailing text' % GOOD,  # text after the object
            '  {"id": "%s"}  ' % GOOD,  # surrounding white space
            '{"id": "%s", "first_name": 12, "address": {"a": 1}}' % GOOD,  # number/object as JSON text
            '{"ID": "%s"}' % GOOD,  # other spelling: no id
        ],
    )
    assert got[0]["first_name"] == "Ann" and got[0]["reason"] is None
    assert got[1]["raw_id"] == GOOD
    assert got[2]["raw_id"] == GOOD and not got[2]["corrupt"]
    assert got[3]["raw_id"] == GOOD and not got[3]["corrupt"]
    assert got[4]["raw_id"] == GOOD
    assert got[5]["first_name"] == "12" and got[5]["address"] == '{"a":1}'
    assert got[6]["raw_id"] is None and got[6]["reason"] == "null_id"


def test_corrupt_blank_and_reasons(spark):
    got = _parse(
        spark,
        [None, "", '{"id": "cut', "junk", "null", '[{"id": "x"}]', "   ", '{"id": null}', '{"id": ""}', '{"id": "not-a-uuid"}'],
    )
    assert [got[i]["reason"] for i in range(10)] == [
        "null_value",
        "null_value",
        "corrupt",
        "corrupt",
        "corrupt",
        "corrupt",
        "corrupt",
        "null_id",
        "bad_id",
        "bad_id",
    ]
    assert not got[0]["corrupt"] and not got[1]["corrupt"]
    assert got[2]["corrupt"] and got[2]["id"] is None and got[2]["first_name"] is None


def test_uuid_forms(spark):
    forms = [
        GOOD,
        GOOD.upper(),
        " " + GOOD,
        GOOD + "\n",
        GOOD.replace("-", ""),
        GOOD[:-1] + "g",
        GOOD + "0",
    ]
    got = _parse(spark, ['{"id": %s}' % __import__("json").dumps(f) for f in forms])
    assert [got[i]["valid"] for i in range(len(forms))] == [True, True, False, False, False, False, False]
    assert got[0]["id"] == got[1]["id"] == GOOD


def test_invalid_utf8_does_not_fail(spark):
    bad = b'{"id": "' + GOOD.encode() + b'", "first_name": "\xff\xfeAnn"}'
    got = _parse(spark, [bad, b"\xff\xfe"])
    assert got[0]["valid"] and got[0]["first_name"].endswith("Ann")
    assert got[1]["reason"] == "corrupt"


def test_every_message_accepted_or_rejected(spark):
    texts = [None, "", "junk", '{"id": "%s"}' % GOOD, '{"id": "x"}', '{"x": 1}']
    out = classify_messages(decode_messages(_messages(spark, [t.encode() if t is not None else None for t in texts])))
    counts = out.agg(F.count_if(F.col("valid")), F.count_if(F.col("reason").isNotNull()), F.count("*")).first()
    assert counts[0] + counts[1] == counts[2] == len(texts)
