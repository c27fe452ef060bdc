"""Property tests: encoding then parsing a flat user is the identity, and
flattening agrees with a plain-Python statement of the rules on generated
records.  Each example is a whole batch of rows, so Spark runs once per example."""

import json

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.test_record_flattening import expected
from tidewater.functions.payload import encode_payload, parse_payload
from tidewater.operators.records import classify_records, explode_records, flatten_records, parse_pages
from tidewater.schemas import FLAT_FIELDS, USER_SCHEMA
from tidewater.session import configure

text = st.one_of(st.none(), st.text(max_size=12))
SETTINGS = settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(st.lists(st.tuples(*[text for _ in FLAT_FIELDS]), min_size=1, max_size=40))
def test_encode_then_parse_is_identity(spark, rows):
    df = spark.createDataFrame(rows, USER_SCHEMA)
    back = df.select(parse_payload(encode_payload(*FLAT_FIELDS).cast("string")).alias("p")).select(
        *[F.col(f"p.{f}") for f in FLAT_FIELDS]
    )
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


scalar = st.one_of(st.none(), st.text(max_size=6), st.integers(-5, 100000))


def maybe(d: dict) -> st.SearchStrategy:
    """A dict strategy where each key may be absent."""
    return st.fixed_dictionaries({}, optional=d)


record = st.one_of(
    st.none(),
    st.integers(0, 3),
    maybe(
        {
            "gender": scalar,
            "name": st.one_of(st.none(), st.text(max_size=3), maybe({"first": scalar, "last": scalar})),
            "location": st.one_of(
                st.none(),
                st.text(max_size=3),
                maybe(
                    {
                        "street": st.one_of(st.none(), st.text(max_size=3), maybe({"number": scalar, "name": scalar})),
                        "city": scalar,
                        "country": scalar,
                        "postcode": scalar,
                    }
                ),
            ),
            "email": scalar,
            "login": st.one_of(st.none(), maybe({"username": scalar})),
            "dob": maybe({"date": scalar}),
            "registered": maybe({"date": scalar}),
            "phone": scalar,
            "picture": maybe({"medium": scalar}),
        }
    ),
)


@SETTINGS
@given(st.lists(record, min_size=1, max_size=60))
def test_flattening_matches_rules(spark, records):
    configure(spark)
    body = json.dumps({"results": records})
    pages = spark.createDataFrame([(1, 1, None, body)], "page_id long, run_id long, fetched_at timestamp, body string")
    classified = classify_records(explode_records(parse_pages(pages), "page_id"))
    reasons = {r["position"]: r["reason"] for r in classified.select("position", "reason").collect()}
    flat = {r["position"]: tuple(r)[3:] for r in flatten_records(classified).collect()}
    for i, raw in enumerate(records):
        reason, values = expected(raw)
        assert reasons[i] == reason, (raw, reasons[i])
        assert flat.get(i) == values, (raw, flat.get(i), values)
