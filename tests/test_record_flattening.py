"""Record validation and flattening, cell by cell, against a plain-Python
statement of the flattening rules."""

import json

import pytest
from pyspark.sql import functions as F

from tidewater.operators.records import classify_records, explode_records, flatten_records, parse_pages
from tidewater.session import configure


def _base():
    # An invented profile record, made up for the test.
    return {
        "gender": "female",
        "name": {"title": "Ms", "first": "Ana", "last": "Lee"},
        "location": {"street": {"number": 12, "name": "Main St"}, "city": "Oslo", "country": "Norway", "postcode": "0150"},
        "email": "ana@example.com",
        "login": {"username": "ana1"},
        "dob": {"date": "1990-01-02T03:04:05.006Z"},
        "registered": {"date": "2015-01-02T03:04:05.006Z"},
        "phone": "555-1",
        "picture": {"medium": "https://example.com/a.jpg"},
    }


def _drop(path):
    def f(r):
        node = r
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        del node[keys[-1]]
        return r

    return f


def _set(path, value):
    def f(r):
        node = r
        keys = path.split(".")
        for k in keys[:-1]:
            node = node[k]
        node[keys[-1]] = value
        return r

    return f


def expected(raw):
    """Plain-Python statement of the rules: (reason, flat fields)."""
    if not isinstance(raw, dict):
        return "record", None
    loc = raw.get("location", {})
    if not isinstance(loc, dict):
        return "location", None
    for path in ("name.first", "name.last"):
        a, b = path.split(".")
        if not isinstance(raw.get(a), dict) or b not in raw[a]:
            return path, None
    street = loc.get("street", {})
    if not isinstance(street, dict):
        return "street", None
    for path in ("login.username", "dob.date", "registered.date", "picture.medium"):
        a, b = path.split(".")
        if not isinstance(raw.get(a), dict) or b not in raw[a]:
            return path, None

    def text(v):
        return None if v is None else v if isinstance(v, str) else json.dumps(v)

    def part(o, k):
        if k not in o:
            return ""
        return "None" if o[k] is None else text(o[k])

    address = f"{part(street, 'number')} {part(street, 'name')}, {part(loc, 'city')}, {part(loc, 'country')}".strip(", ")
    return None, (
        text(raw["name"]["first"]),
        text(raw["name"]["last"]),
        text(raw.get("gender", "unknown")),
        address,
        part(loc, "postcode"),
        text(raw.get("email", "")),
        text(raw["login"]["username"]),
        text(raw["dob"]["date"]),
        text(raw["registered"]["date"]),
        text(raw.get("phone", "")),
        text(raw["picture"]["medium"]),
    )


CASES = {
    "plain": lambda r: r,
    "name absent": _drop("name"),
    "username absent": _drop("login.username"),
    "location null": _set("location", None),
    "location list": _set("location", [1]),
    "gender absent": _drop("gender"),
    "gender null": _set("gender", None),
    "location absent": _drop("location"),
    "street absent": _drop("location.street"),
    "street text": _set("location.street", "Main St 12"),
    "street null": _set("location.street", None),
    "city absent": _drop("location.city"),
    "city null": _set("location.city", None),
    "number null": _set("location.street.number", None),
    "postcode null": _set("location.postcode", None),
    "postcode number": _set("location.postcode", 10115),
    "postcode absent": _drop("location.postcode"),
    "email and phone absent": lambda r: _drop("phone")(_drop("email")(r)),
    "email null": _set("email", None),
    "first name null": _set("name.first", None),
    "name text": _set("name", "Ana Lee"),
    "dob absent": _drop("dob.date"),
    "registered absent": _drop("registered"),
    "picture null": _set("picture", None),
    "picture medium null": _set("picture.medium", None),
    "two faults, first wins": lambda r: _drop("picture")(_drop("name.last")(r)),
    "non-ASCII and padding": _set("name.first", "  Zoë́ "),
    "only commas": lambda r: _set("location", {"street": {"number": "", "name": ""}, "city": "", "country": ""})(r),
}


@pytest.fixture(scope="module")
def flattened(spark):
    configure(spark)
    records = [CASES[name](_base()) for name in CASES] + [None, 7, "text"]
    body = json.dumps({"results": records})
    pages = spark.createDataFrame([(1, 1, None, body)], "page_id long, run_id long, fetched_at timestamp, body string")
    classified = classify_records(explode_records(parse_pages(pages), "page_id"))
    reasons = {r["position"]: r["reason"] for r in classified.select("position", "reason").collect()}
    flat = {r["position"]: tuple(r)[3:] for r in flatten_records(classified).collect()}
    return records, reasons, flat


@pytest.mark.parametrize("i", range(len(CASES) + 3))
def test_record_rules(flattened, i):
    records, reasons, flat = flattened
    reason, values = expected(records[i])
    assert reasons[i] == reason
    assert flat.get(i) == values


def test_page_verdicts(spark):
    configure(spark)
    bodies = ["{}", '{"results": []}', '{"results": null}', "<html>oops</html>", '{"results": 5}', "[1, 2]", '{"results": [1]']
    pages = spark.createDataFrame(
        [(i, 1, None, b) for i, b in enumerate(bodies)], "page_id long, run_id long, fetched_at timestamp, body string"
    )
    got = {r["page_id"]: r["page_reason"] for r in parse_pages(pages).collect()}
    assert got == {0: None, 1: None, 2: "bad_results", 3: "not_json", 4: "bad_results", 5: "not_object", 6: "not_json"}
    assert explode_records(parse_pages(pages), "page_id").count() == 0


def test_duplicate_keys_keep_last(spark):
    configure(spark)
    rec = _base()
    body = json.dumps({"results": [rec]})
    body = body.replace('"gender": "female"', '"gender": "x", "gender": "female"')
    pages = spark.createDataFrame([(1, 1, None, body)], "page_id long, run_id long, fetched_at timestamp, body string")
    flat = flatten_records(classify_records(explode_records(parse_pages(pages), "page_id")))
    assert flat.select("gender").first()[0] == "female"


def test_ids_stable_distinct_and_shaped(spark):
    configure(spark)
    body = json.dumps({"results": [_base(), _base()]})
    pages = spark.createDataFrame([(7, 1, None, body)], "page_id long, run_id long, fetched_at timestamp, body string")

    def ids():
        flat = flatten_records(classify_records(explode_records(parse_pages(pages), "page_id")))
        return [r["id"] for r in flat.orderBy("position").collect()]

    first, again = ids(), ids()
    assert first == again and len(set(first)) == 2
    for i in first:
        assert len(i) == 36 and i == i.lower() and i[14] == "4" and i[19] in "89ab"
    assert flatten_records(classify_records(explode_records(parse_pages(pages), "page_id"))).where(
        ~F.col("id").rlike("^[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}$")
    ).count() == 0


def test_random_ids_are_uuids_and_differ_per_run(spark):
    configure(spark)
    body = json.dumps({"results": [_base(), _base()]})
    pages = spark.createDataFrame([(7, 1, None, body)], "page_id long, run_id long, fetched_at timestamp, body string")
    flat = flatten_records(classify_records(explode_records(parse_pages(pages), "page_id")), random_ids=True)
    ids = [r["id"] for r in flat.collect()]
    assert len(set(ids)) == 2 and all(len(i) == 36 and i[14] == "4" for i in ids)
