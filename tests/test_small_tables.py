"""Jobs over small hand-built landed tables: upsert rules, compaction time
rules, reconciliation, producer counts and the batch ledger.  All profiles,
ids and payloads here are made up for the test."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tidewater.plans import messages, pages, topic_health
from tidewater.schemas import MESSAGE_SCHEMA, TABLE_SCHEMA, VALUE_FIELDS

T = dt.datetime(2024, 1, 1)
A = "aaaaaaaa-0000-4000-8000-000000000001"
B = "bbbbbbbb-0000-4000-8000-000000000002"
C = "cccccccc-0000-4000-8000-000000000003"


def user(uid, **kw):
    row = {f: f"{f}-{uid[:4]}" for f in VALUE_FIELDS}
    row.update(kw)
    return row


def payload(uid, **kw):
    return json.dumps({"id": uid, **user(uid.lower(), **kw)}).encode()


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    msgs = [
        # (partition, offset, seconds, value)
        (0, 0, 10, payload(A, email="a1@x.org")),
        (0, 1, 20, payload(A.upper(), email=None)),  # same key in upper case, null email
        (0, 2, 30, b"not json"),
        (0, 2, 30, b"not json"),  # landed twice
        (1, 0, 20, payload(B, phone="1")),
        (1, 1, 5, payload(B, phone="2")),  # late: earlier time, later offset
        (1, 5, 40, None),
        (1, 6, 50, payload("bad-id")),
        (0, 3, 60, payload(C)),
    ]
    rows = [(None, v, "users_created", p, o, T + dt.timedelta(seconds=s)) for p, o, s, v in msgs]
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(root / "topic_messages.parquet"))
    store_rows = [
        {"id": A, **user(A, email="old@x.org"), "ingested_at": T + dt.timedelta(seconds=15)},
        {"id": "dddddddd-0000-4000-8000-000000000004", **user("dddd"), "ingested_at": None},
        {"id": C, **user(C, phone="stored"), "ingested_at": T + dt.timedelta(seconds=60)},
    ]
    spark.createDataFrame(store_rows, TABLE_SCHEMA).write.parquet(str(root / "user_store.parquet"))
    commits = [
        (1, "users_created", 0, 0, 2, T + dt.timedelta(hours=1)),
        (1, "users_created", 1, 0, 1, T + dt.timedelta(hours=1)),
        (2, "users_created", 0, 2, 4, None),
        (3, "users_created", 1, 100, 200, T + dt.timedelta(hours=2)),
    ]
    spark.createDataFrame(
        commits,
        "batch_id long, topic string, partition int, start_offset long, end_offset long, committed_at timestamp",
    ).write.parquet(str(root / "stream_commits.parquet"))
    rec = {
        "name": {"first": "A", "last": "B"},
        "login": {"username": "u"},
        "dob": {"date": "d"},
        "registered": {"date": "r"},
        "picture": {"medium": "p"},
    }
    page_rows = [
        (1, 10, T, json.dumps({"results": [rec, {"name": None}, rec]})),
        (2, 10, T, '{"results": null}'),
        (3, 99, T + dt.timedelta(days=1), json.dumps({"results": [rec]})),  # run not in fetch_runs
        (4, None, T, json.dumps({"results": [rec]})),
        (1, 10, T, json.dumps({"results": [rec, {"name": None}, rec]})),  # landed twice
    ]
    spark.createDataFrame(page_rows, "page_id long, run_id long, fetched_at timestamp, body string").write.parquet(
        str(root / "api_pages.parquet")
    )
    run_rows = [
        (10, "fetch", T, 1, "success", T, T + dt.timedelta(seconds=2), 50),
        (11, "fetch", T + dt.timedelta(days=1), 2, "failed", T, None, 50),
    ]
    spark.createDataFrame(
        run_rows,
        "run_id long, dag_id string, logical_date timestamp, try_number int, state string, "
        "started_at timestamp, ended_at timestamp, requested int",
    ).write.parquet(str(root / "fetch_runs.parquet"))
    return str(root)


def by_id(df):
    return {r["id"]: r for r in df.collect()}


def test_latest_per_key_and_versions(spark, tables):
    got = by_id(messages.latest_user_per_id(spark, tables))
    assert set(got) == {A, B, C}
    assert got[A]["versions"] == 2 and got[A]["email"] is None  # a null never falls back
    assert got[B]["phone"] == "1"  # latest by time, not by offset


def test_rejects_cover_everything(spark, tables):
    rejects = {(r["partition"], r["offset"]): r["reason"] for r in messages.message_rejects(spark, tables).collect()}
    assert rejects == {(0, 2): "corrupt", (1, 5): "null_value", (1, 6): "bad_id"}
    valid = messages.validate_uuid_keys(spark, tables).where("valid").count()
    assert valid + len(rejects) == 8


def test_ledger_from_commits(spark, tables):
    got = {r["batch_id"]: tuple(r)[1:] for r in topic_health.batch_ledger_from_commits(spark, tables).collect()}
    assert got[1] == (3, 3, 0, True, T + dt.timedelta(hours=1))
    assert got[2] == (2, 1, 1, False, None)
    assert got[3] == (0, 0, 0, True, T + dt.timedelta(hours=2))


def test_producer_counts(spark, tables):
    stats = {r["run_id"]: tuple(r)[1:] for r in pages.publish_run_stats(spark, tables).collect()}
    assert stats == {10: (2, 1, 3), 11: (0, 0, 0)}
    kinds = {(r["kind"], r["run_id"], r["page_id"]) for r in pages.runs_without_pages(spark, tables).collect()}
    assert kinds == {("run_without_page", 11, None), ("orphan_page", 99, 3), ("orphan_page", None, 4)}
    health = {r["day"]: tuple(r)[1:] for r in pages.daily_fetch_health(spark, tables).collect()}
    assert health == {dt.date(2024, 1, 1): (1, 0, 2, 1, 2, 1), dt.date(2024, 1, 2): (1, 1, 0, 0, 0, 0)}


def test_stream_windows_sum_to_batch_counts(spark, sf0001, tmp_path):
    from tidewater.streaming.monitors import stream_messages_per_window, stream_reject_monitor

    w = stream_messages_per_window(spark, sf0001, str(tmp_path / "w")).agg(F.sum("messages"), F.sum("valid")).first()
    assert w[0] == messages.parse_topic_messages(spark, sf0001).count()
    assert w[1] == messages.validate_uuid_keys(spark, sf0001).where("valid").count()
    r = stream_reject_monitor(spark, sf0001, str(tmp_path / "r")).agg(F.sum("rejected")).first()[0]
    assert r == messages.message_rejects(spark, sf0001).count()


def test_bad_id_forms_cover_bad_ids(spark, sf001):
    forms = topic_health.bad_id_forms(spark, sf001)
    bad = messages.message_rejects(spark, sf001).where(F.col("reason") == "bad_id").count()
    assert forms.agg(F.sum("messages")).first()[0] == bad
    assert {r["form"] for r in forms.collect()} <= {"empty", "padded", "no_dashes", "other"}


def test_commit_throughput(spark, tables):
    rows = {r["batch_id"]: r for r in topic_health.commit_throughput(spark, tables).collect()}
    assert set(rows) == {1, 3}
    assert rows[1]["seconds_since_previous"] is None
    assert rows[3]["seconds_since_previous"] == 3600.0 and rows[3]["messages_per_second"] == 0.0


def test_forecast_and_anomalies(spark, tmp_path):
    from tidewater.plans import traffic

    rows, off = [], 0
    # Made-up traffic on one partition: 10 messages on day 1, none on day 2,
    # 20 on day 3; on day 3 twelve of them arrive in one minute (a burst).
    for day, n in ((1, 10), (3, 8)):
        for i in range(n):
            rows.append((None, payload(A), "users_created", 0, off, dt.datetime(2024, 1, day, 1 + i, 0)))
            off += 1
    for i in range(12):
        rows.append((None, payload(A), "users_created", 0, off, dt.datetime(2024, 1, 3, 12, 30, i)))
        off += 1
    spark.createDataFrame(rows, MESSAGE_SCHEMA).write.parquet(str(tmp_path / "topic_messages.parquet"))
    f = traffic.message_volume_forecast(spark, str(tmp_path)).first()
    w = [0.7**2, 0.7, 1.0]
    want = (w[0] * 10 + w[1] * 0 + w[2] * 20) / sum(w)
    assert abs(f["forecast_messages"] - want) < 1e-9 and f["history_days"] == 3
    assert f["forecast_day"] == dt.date(2024, 1, 4) and f["low"] <= want <= f["high"]
    flagged = traffic.message_rate_anomalies(spark, str(tmp_path)).collect()
    assert [(r["window_start"], r["anomaly"]) for r in flagged] == [(dt.datetime(2024, 1, 3, 12, 30), "high_volume")]
