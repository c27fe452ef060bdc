"""Erasure and pseudonymised export.  All ids and payloads are made up for these tests."""

import datetime as dt
import os
import re
import uuid

from pyspark.sql import functions as F

from tidewater.plans.privacy import erase_users, pseudonymised_user_export
from tidewater.schemas import MESSAGE_SCHEMA, TABLE_SCHEMA
from tidewater.sources.tables import read_table

NOW = dt.datetime(2024, 1, 1)
ASKED = ["0a1b2c3d-1111-4222-8333-444455556660", "ffffffff-aaaa-4bbb-8ccc-dddddddddd00"]
OTHER = "12345678-1111-4222-8333-444455556661"


def mentions(content, user):
    """Whether bytes hold the id, not as a part of a longer run of hexadecimal digits."""
    text = (content or b"").decode("latin-1").lower()
    return any(
        not re.search("[0-9a-f]$", text[: m.start()]) and not re.match("[0-9a-f]", text[m.end() :])
        for form in (user, user.replace("-", ""))
        for m in re.finditer(f"(?={form})", text)
        for m in [re.compile(form).match(text, m.start())]
    )


def test_every_mention_is_erased(spark, tmp_path):
    a, b = (i.encode() for i in ASKED)
    values = [
        b'{"id": "%s"}' % a,
        b'{"id": "%s"}' % a.upper(),
        b"\xff\xfe\x80" + b.replace(b"-", b"") + b"\x00",  # not UTF-8
        b'{"id": "broken %s' % b,
        b"f" + a,  # part of longer runs
        a + b"0",
        a[:-1],
        a.replace(b"-", b"", 1),  # some hyphens only
        b"-" + a + b"-",
        OTHER.encode(),
        a + b" " + b,
        b"",
        None,
    ]
    rows = [(None, bytearray(v) if v is not None else None, "t", 0, i, NOW) for i, v in enumerate(values)]
    rows += [(bytearray(b), None, "t", 1, 0, NOW), (bytearray(OTHER.encode()), bytearray(b"x"), "t", 1, 1, NOW), rows[0], rows[9]]
    messages = spark.createDataFrame(rows, MESSAGE_SCHEMA)
    users = [tuple({"id": i, "ingested_at": NOW}.get(f.name) for f in TABLE_SCHEMA) for i in [ASKED[0], OTHER]]
    store = spark.createDataFrame(users, TABLE_SCHEMA)
    ids = spark.createDataFrame([(i,) for i in ASKED], "id string")
    left = erase_users(spark, ids, store, messages, str(tmp_path / "out"))
    plain = lambda r: tuple(bytes(x) if isinstance(x, (bytes, bytearray)) else x for x in r)
    expected = {plain(r) for r in rows if not any(mentions(c, i) for c in r[:2] for i in ASKED)}
    found = [plain(r) for r in left.collect()]
    assert len(found) == len(set(found)) == 8 and set(found) == expected
    assert [r.id for r in spark.read.parquet(str(tmp_path / "out/user_store")).collect()] == [OTHER]
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "out/erased")).collect()} == {(ASKED[0], 4), (ASKED[1], 4)}
    again = erase_users(spark, ids, store, left, str(tmp_path / "again"))
    assert {plain(r) for r in again.collect()} == expected


def test_export_has_keyed_tokens_and_no_secret(spark, sf0001, tmp_path):
    secret = uuid.uuid4().hex
    export = lambda name, s: pseudonymised_user_export(spark, sf0001, s, str(tmp_path / name))
    first, again, other = export("a", secret), export("b", secret), export("c", secret + "x")
    store = read_table(spark, sf0001, "user_store")
    tokens = lambda df: {r[0] for r in df.select("user_token").collect()}
    assert len(tokens(first)) == store.count() and tokens(first) == tokens(again) and not tokens(first) & tokens(other)
    emails = store.select(F.lower(F.trim("email")).alias("e")).where("e != ''")
    assert first.where("email_token is not null").select("email_token").distinct().count() == emails.distinct().count()
    for folder, _, names in os.walk(tmp_path):
        for name in names:
            with open(os.path.join(folder, name), "rb") as file:
                assert secret.encode() not in file.read()


def test_plan_does_not_show_the_secret(spark, sf0001, capsys):
    from tidewater.plans.privacy import pseudonymised_users

    secret = uuid.uuid4().hex
    pseudonymised_users(read_table(spark, sf0001, "user_store"), secret).explain("extended")
    plan = capsys.readouterr().out
    assert "token" in plan and secret not in plan
