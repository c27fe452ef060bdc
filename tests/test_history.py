"""Type-2 history and field change counts against brute force, with one-second
buckets so that versions span buckets."""

import datetime as dt
import random

from tidewater.operators.history import field_changes, mark_changes, versions_from_changes

T0 = dt.datetime(2024, 1, 1)
FIELDS = ["a", "b"]


def _rows():
    rnd = random.Random(3)
    rows = []
    for k in ["k1", "k2", "k3"]:
        n = {"k1": 40, "k2": 5, "k3": 1}[k]
        for i in range(n):
            a = rnd.choice(["x", "y", None])
            b = rnd.choice(["p", None])
            rows.append((k, a, b, T0 + dt.timedelta(milliseconds=700 * i), i % 2, i))
    return rows


def _brute(rows):
    versions, changes = [], {f: [0, set()] for f in FIELDS}
    for k in sorted({r[0] for r in rows}):
        mine = sorted((r for r in rows if r[0] == k), key=lambda r: (r[3], r[4], r[5]))
        cur = []
        for r in mine:
            if not cur or (r[1], r[2]) != (cur[-1][1], cur[-1][2]):
                if cur:
                    for f, i in (("a", 1), ("b", 2)):
                        if r[i] != cur[-1][i]:
                            changes[f][0] += 1
                            changes[f][1].add(k)
                cur.append(r)
        for v, r in enumerate(cur):
            nxt = cur[v + 1][3] if v + 1 < len(cur) else None
            versions.append((k, v + 1, r[1], r[2], r[3], nxt, nxt is None))
    return set(versions), {(f, c[0], len(c[1])) for f, c in changes.items()}


def test_history_and_changes(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "id string, a string, b string, ts timestamp, partition int, offset long")
    marked = mark_changes(df, "id", "ts", ["partition", "offset"], FIELDS, bucket_micros=1_000_000)
    got = {tuple(r) for r in versions_from_changes(marked, "id", "ts", ["partition", "offset"], FIELDS).collect()}
    want_versions, want_changes = _brute(rows)
    assert got == want_versions
    assert {tuple(r) for r in field_changes(marked, "id", FIELDS, spark).collect()} == want_changes
