"""Scalar column functions on odd values, against plain-Python definitions."""

import datetime as dt
import re
import unicodedata

from pyspark.sql import functions as F

from tidewater.functions.dates import date_problem, parse_instant, whole_years
from tidewater.functions.email import email_domain, email_key, email_problem
from tidewater.functions.text import has_edge_ws, nfc, strip_ws

DATES = [
    "2023-02-28T10:00:00.123Z",
    "2024-02-29T23:59:59.999Z",
    "2023-02-29T10:00:00.000Z",  # no such day
    "2023-04-31T10:00:00.000Z",
    "2023-01-01T24:00:00.000Z",
    "2023-01-01T10:00:00Z",  # no milliseconds
    "2023-01-01 10:00:00.000Z",
    " 2023-01-01T10:00:00.000Z",
    "２０２３-01-01T10:00:00.000Z",  # fullwidth digits
    "",
    None,
]


def py_instant(v):
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}Z", v):
        return None
    try:
        return dt.datetime.strptime(v, "%Y-%m-%dT%H:%M:%S.%fZ")
    except ValueError:
        return None


def test_dates(spark):
    df = spark.createDataFrame([(d,) for d in DATES], "v string")
    got = df.select("v", parse_instant(F.col("v")).alias("t"), date_problem(F.col("v")).alias("p")).collect()
    for r in got:
        want = py_instant(r["v"])
        assert r["t"] == want, r["v"]
        assert r["p"] == (None if want else "null" if r["v"] is None else "empty" if r["v"] == "" else "malformed")


def test_whole_years(spark):
    pairs = [
        ("2000-05-10T10:00:00.000Z", "2018-05-10T10:00:00.000Z", 18),
        ("2000-05-10T10:00:00.001Z", "2018-05-10T10:00:00.000Z", 17),
        ("2000-02-29T00:00:00.000Z", "2001-02-28T23:59:59.999Z", 0),
        ("2000-02-29T00:00:00.000Z", "2001-03-01T00:00:00.000Z", 1),
    ]
    df = spark.createDataFrame(pairs, "a string, b string, y int")
    assert all(r[0] == r[1] for r in df.select(whole_years(F.col("a"), F.col("b")), "y").collect())


EMAILS = ["a@b.co", "A.B+c@Example.ORG", "a@b", "a@b.", "a@.b", "a b@c.d", "a@@b.c", "@b.c", " a@b.c", "a@b.c ", "", None, "a@b..c", "ä@ü.de"]


def py_email_problem(e):
    if e is None:
        return "null"
    if e == "":
        return "empty"
    if e.count("@") != 1:
        return "malformed"
    local, domain = e.split("@")
    labels = domain.split(".")
    ok = local and not any(c.isspace() for c in e) and len(labels) >= 2 and all(labels)
    return None if ok else "malformed"


def test_emails(spark):
    df = spark.createDataFrame([(e,) for e in EMAILS], "e string")
    rows = df.select("e", email_problem(F.col("e")).alias("p"), email_domain(F.col("e")).alias("d"), email_key(F.col("e")).alias("k")).collect()
    for r in rows:
        e = r["e"]
        assert r["p"] == py_email_problem(e), e
        want_domain = None
        if e is not None and "@" in e:
            d = e.rsplit("@", 1)[1].strip().lower()
            want_domain = d or None
        assert r["d"] == want_domain, e
        want_key = None if e is None or not e.strip() else e.strip().lower()
        assert r["k"] == want_key, e


TEXTS = ["plain", "  both  ", "\ttab", "nl\n", " nbsp", "　ideo", "é", "é", "x\x1f", None, ""]


def test_strip_and_nfc(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    rows = df.select("t", strip_ws(F.col("t")).alias("s"), has_edge_ws(F.col("t")).alias("w"), nfc(F.col("t")).alias("n")).collect()
    for r in rows:
        t = r["t"]
        assert r["s"] == (None if t is None else t.strip()), repr(t)
        assert r["n"] == (None if t is None else unicodedata.normalize("NFC", t))
        if t:
            assert r["w"] == (t != t.strip()), repr(t)
