"""Topic reports against plain Python.  All messages, ids and pages are made up for these tests."""

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest

from tidewater.plans import messages, pipeline, topic_health
from tidewater.schemas import MESSAGE_SCHEMA

START = dt.datetime(2024, 3, 1, 23, 50)
IDS = [f"{i:08x}-0000-4000-8000-00000000abcd" for i in range(30)]
DOMAINS = ["a.example"] * 8 + ["B.example", "c.example"]


def made_up_messages():
    """(partition, offset, time, value); every seventh value is damaged in one of four ways."""
    rows = []
    for n in range(240):
        uid = IDS[n % 30 if n % 3 else 0]
        user = {"id": uid.upper() if n % 11 == 0 else uid, "email": f"u{n}@{DOMAINS[n % 10]}", "phone": "1" * (n % 50)}
        if n % 13 == 0:
            user["Extra"] = n
        value = json.dumps(user)
        if n % 7 == 0:
            value = [None, "{broken", json.dumps({"ID": uid}), json.dumps({"id": "no-uuid", "source": 1})][n // 7 % 4]
        rows.append((n % 2, n // 2, START + dt.timedelta(seconds=7 * n), value))
    return rows


ROWS = made_up_messages()


def reason(value):
    if value is None:
        return "null_value"
    if value == "{broken":
        return "corrupt"
    found = json.loads(value).get("id")
    return "null_id" if found is None else None if found.lower() in IDS else "bad_id"


VALID = [(p, o, t, json.loads(v)) for p, o, t, v in ROWS if reason(v) is None]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("reports")
    landed = [(None, v and v.encode(), "users_created", p, o, t) for p, o, t, v in [*ROWS, *ROWS[:40]]]
    spark.createDataFrame(landed, MESSAGE_SCHEMA).write.parquet(f"{root}/topic_messages.parquet")
    pages = [(1, 1, START, "<html>"), (2, 1, START, json.dumps({"results": [None, {"name": None}]}))]
    spark.createDataFrame(pages, "page_id long, run_id long, fetched_at timestamp, body string").write.parquet(
        f"{root}/api_pages.parquet"
    )
    return str(root)


def test_schema_drift(spark, tables):
    seen = defaultdict(list)
    for _, _, t, v in ROWS:
        if v and v != "{broken":
            for key in set(json.loads(v)) - {"id", "email", "phone"}:
                seen[key].append(t)
    found = {r.key_name: (r.messages, r.first_seen) for r in messages.message_schema_drift(spark, tables).collect()}
    assert found == {k: (len(t), min(t)) for k, t in seen.items()} and set(found) == {"Extra", "ID", "source"}


def test_reject_examples_and_summary(spark, tables):
    rejects = sorted((reason(v), t, p, o) for p, o, t, v in ROWS if reason(v))
    first = {r: [x[2:] for x in rejects if x[0] == r][:5] for r in {x[0] for x in rejects}}
    found = defaultdict(list)
    for r in messages.reject_examples_per_reason(spark, tables).orderBy("reason", "rank").collect():
        found[r.reason].append((r.partition, r.offset))
    assert found == first
    summary = {(r.source, r.day, r.reason): r.rejected for r in pipeline.reject_reason_summary(spark, tables).collect()}
    assert {k[1:]: n for k, n in summary.items() if k[0] == "message"} == Counter((t.date(), r) for r, t, _, _ in rejects)
    assert summary["page", START.date(), "not_json"] == 1
    assert sum(n for k, n in summary.items() if k[0] == "record") == 2


def test_traffic_and_spellings(spark, tables):
    minutes = defaultdict(lambda: [0, 0, set()])
    for _, _, t, v in ROWS:
        own = minutes[t.replace(second=0)]
        own[0] += 1
        if reason(v) is None:
            own[1] += 1
            own[2].add(json.loads(v)["id"].lower())
    found = {r.window_start: (r.messages, r.valid, r.distinct_ids) for r in topic_health.messages_per_minute(spark, tables).collect()}
    assert found == {m: (n, valid, len(ids)) for m, (n, valid, ids) in minutes.items()}
    spellings = defaultdict(list)
    for *_, user in VALID:
        spellings[user["id"].lower()].append(user["id"])
    found = {r.id: (r.spellings, r.messages) for r in topic_health.id_case_conflicts(spark, tables).collect()}
    assert found == {i: (len(set(s)), len(s)) for i, s in spellings.items() if len(set(s)) > 1} and found


def test_hot_ids_and_domains(spark, tables):
    versions = Counter(user["id"].lower() for *_, user in VALID)
    top = sorted(versions.items(), key=lambda x: (-x[1], x[0]))[:5]
    found = topic_health.hot_id_versions_topk(spark, tables, 5).orderBy("rank").collect()
    assert [(r.id, r.versions) for r in found] == top
    assert all(abs(r.share - r.versions / len(VALID)) < 1e-12 for r in found)
    domains = Counter(user["email"].split("@")[1].lower() for *_, user in VALID)
    found = {r.domain: r.messages_est for r in topic_health.top_email_domains_approx(spark, tables, 0.12).collect()}
    assert found == {d: n for d, n in domains.items() if n >= 0.12 * len(VALID)}


def test_estimates(spark, tables):
    days = defaultdict(set)
    for _, _, t, user in VALID:
        days[t.date()].add(user["id"].lower())
    found = {r.day: r.distinct_ids_est for r in topic_health.approx_distinct_ids_per_day(spark, tables).collect()}
    assert found == {d: len(ids) for d, ids in days.items()} and len(found) == 2
    sizes = defaultdict(list)
    for p, _, _, v in ROWS:
        if v is not None:
            sizes[p].append(len(v))
    for r in topic_health.payload_size_quantiles(spark, tables).collect():
        own = sorted(sizes[r.partition])
        assert r.bytes_at_q in own
        assert sum(s < r.bytes_at_q for s in own) <= r.q * len(own) <= sum(s <= r.bytes_at_q for s in own) + 1
