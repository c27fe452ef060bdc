"""Restarts and clean input.  All rows are made up for these tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tidewater.functions.payload import parse_whole_json
from tidewater.plans.messages import message_rejects_with_reason

NOW = dt.datetime(2024, 1, 1)
IDS = [f"00000000-0000-4000-8000-00000000000{i}" for i in range(4)]


def topic(spark, ids=IDS):
    rows = [(None, bytearray(f'{{"id": "{u}"}}', "utf-8"), "users_created", 0, i, NOW) for i, u in enumerate(ids)]
    return spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_topic_without_rejects_gives_no_rows(spark, tmp_path):
    topic(spark).write.parquet(str(tmp_path / "topic_messages.parquet"))
    assert message_rejects_with_reason(spark, str(tmp_path), str(tmp_path / "rejects")).count() == 0


@pytest.mark.parametrize(
    "text, whole",
    [('{"a": [1]}', True), (' {"a": 1} \n', True), ('{"a": 1}<html>', False), ('{"a": 1}]', False), ('{"a": 1}, {}', False), ("", False), (None, False)],
)
def test_whole_json_only(spark, text, whole):
    row = spark.createDataFrame([(text,)], "t string").select(parse_whole_json(F.col("t")).isNotNull().alias("ok")).first()
    assert row.ok is whole
