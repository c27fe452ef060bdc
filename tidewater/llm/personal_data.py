"""Personal data in texts: email and network addresses, card and phone numbers, accounts and secrets.

An Aho-Corasick automaton finds anchors in one pass: at-signs, joined digits,
URL schemes and cue words such as ``token`` or ``iban``.  A small parser for
each kind then expands the anchor to its boundaries and validates what it found,
so text without anchors costs nothing more.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import free_name, map_texts
from tidewater.session import table_path

# Kinds in the order in which spans with one start are listed.
KINDS = ("email", "ip", "card", "phone", "iban", "login", "secret")
BASE_KINDS = KINDS[:4]

# What anchors look like once digits are 0 and letters are lower-case.
ANCHORS = {
    "email": ["@"],
    "ip": ["0.0"],
    "card": ["00", "0 0", "0-0"],
    "phone": ["+0"],
    "iban": ["iban"],
    "login": ["://"],
    "secret": ["token", "secret", "passwor", "passwd", "api_key", "apikey", "api-key", "api key"],
}
_FOLD = bytes(48 if 48 <= b <= 57 else b + 32 if 65 <= b <= 90 else b for b in range(256))

_LOCAL = frozenset(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(rb"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_ADDRESS = re.compile(rb"[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(rb"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(rb"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(rb"(?i:iban)[ :#.]{0,3}([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})")
_LOGIN = re.compile(rb"://([^\s/@:?#]+:[^\s/@?#]+)@")
_SECRET = re.compile(rb"[A-Za-z _-]{1,20}[\"']?\s?[:=]\s?[\"']?([A-Za-z0-9_+/=.~-]{8,})")


def _digits(found: bytes) -> list[int]:
    return [b - 48 for b in found if 48 <= b <= 57]


def luhn(digits: list[int]) -> bool:
    """Whether the last digit is the check digit of the others."""
    doubled = [sum(divmod(2 * d, 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(digits[::-2])) % 10 == 0


def valid_iban(account: bytes) -> bool:
    """Whether an account number has a right checksum (remainder 1 modulo 97)."""
    plain = account.replace(b" ", b"").decode()
    return int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1


# Each parser gets the text, where the anchor starts, and where the last match
# of its kind ended.  It returns the match's start and end and whether it is
# valid, or None without a match; an invalid match still uses up its characters.


def _email(text: bytes, at: int, done: int):
    start = at
    while start > done and text[start - 1] in _LOCAL:
        start -= 1
    domain = _DOMAIN.match(text, at + 1)
    return (start, domain.end(), True) if domain and start < at else None


def _ip(text: bytes, at: int, done: int):
    while at > done and 48 <= text[at - 1] <= 57:
        at -= 1
    m = _ADDRESS.match(text, at)
    return m and (*m.span(), all(len(p.lstrip(b"0")) <= 3 and int(p) <= 255 for p in m[0].split(b".")))


def _card(text: bytes, at: int, done: int):
    m = _CARD.match(text, at)
    return m and (*m.span(), 12 <= len(d := _digits(m[0])) <= 19 and luhn(d))


def _phone(text: bytes, at: int, done: int):
    m = _PHONE.match(text, at)
    return m and (*m.span(), 9 <= len(_digits(m[0])) <= 15)


def _iban(text: bytes, at: int, done: int):
    m = _IBAN.match(text, at)
    if not m:
        return None
    # The account may run into following capitals: the longest valid one counts.
    for end in range(m.end(1), m.start(1) + 14, -1):
        if text[end - 1] != 32 and valid_iban(text[m.start(1) : end]):
            return m.start(1), end, True
    return None


def _login(text: bytes, at: int, done: int):
    m = _LOGIN.match(text, at)
    return m and (*m.span(1), True)


def _secret(text: bytes, at: int, done: int):
    m = _SECRET.match(text, at)
    return m and (*m.span(1), bool(_digits(m[1])))


PARSERS = {"email": _email, "ip": _ip, "card": _card, "phone": _phone, "iban": _iban, "login": _login, "secret": _secret}


class PersonalDataFinder:
    """Spans (start, kind, end) of personal data in a text, in characters."""

    def __init__(self) -> None:
        self.anchors = ahocorasick.Automaton()
        for kind, forms in ANCHORS.items():
            for form in forms:
                self.anchors.add_word(form, (KINDS.index(kind), len(form), PARSERS[kind]))
        self.anchors.make_automaton()

    def __call__(self, text: bytes) -> list[tuple[int, int, int]]:
        done, spans = [0] * len(KINDS), []
        for end, (kind, length, parse) in self.anchors.iter(text.translate(_FOLD).decode("latin-1")):
            at = end + 1 - length
            if at >= done[kind] and (found := parse(text, at, done[kind])):
                done[kind] = found[1]
                if found[2]:
                    spans.append((found[0], kind, found[1]))
        if spans and not text.isascii():
            reached = np.cumsum((np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80)
            place = lambda at: int(reached[at - 1]) if at else 0
            spans = [(place(a), kind, place(b)) for a, kind, b in spans]
        return sorted(spans)


def masked(text: str, spans: list[tuple[int, int, int]]) -> str:
    """``text`` with every span replaced by its kind in angle brackets; overlapping spans become one."""
    parts, done = [], 0
    for start, kind, end in spans:
        if start >= done:
            parts += [text[done:start], f"<{KINDS[kind].upper()}>"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def find_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id and ``spans``, an array of (kind, start, end)
    in characters, end exclusive, ordered by start and kind.

    Spans of one kind never overlap; those of different kinds may.  Null and
    empty texts have none; repeated rows are searched each; null ids are kept;
    other columns are not read."""

    def make():
        find = PersonalDataFinder()

        def search(_, texts):
            return {"spans": [[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in find(t)] for t in texts]}

        return search

    return map_texts(docs, make, "spans array<struct<kind:string,start:int,end:int>>", text=text)


def mask_personal_data(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with personal data in ``text`` replaced by placeholders such as
    ``<EMAIL>``; null texts and all other columns stay as they are."""
    name = free_name(docs, "masked")

    def make():
        find = PersonalDataFinder()
        return lambda _, texts: {name: [masked(t.decode(), s) if (s := find(t)) else None for t in texts]}

    found = map_texts(docs, make, f"`{name}` string", keep=tuple(docs.columns), text=text)
    return found.withColumn(text, F.coalesce(name, text)).select(*docs.columns)


def span_list(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined with commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data_in_documents(spark, tables_dir: str) -> DataFrame:
    """Where each document holds personal data, with counts of the four plain kinds."""
    found = find_personal_data(spark.read.parquet(table_path(tables_dir, "documents")))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")
    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select(
        "doc_id",
        *map(count, BASE_KINDS),
        F.sha2(span_list(base), 256).alias("base_sha256"),
        span_list(F.col("spans")).alias("spans"),
    )
