"""Block-wise offset logic against brute force, with tiny blocks so that
every cross-block path runs."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators.offsets import assign_batches, mark_done, match_ranges, offset_gaps, prior_max

T0 = dt.datetime(2024, 1, 1)


@pytest.fixture(scope="module")
def positions(spark):
    rnd = random.Random(7)
    rows = []
    for p in range(3):
        offs = sorted(rnd.sample(range(0, 60), 35 - 5 * p))
        for o in offs:
            rows.append(("t", p, o, T0 + dt.timedelta(seconds=o * 10 + rnd.randint(-40, 40))))
    return rows, spark.createDataFrame(rows, "topic string, partition int, offset long, timestamp timestamp")


def test_gaps(positions):
    rows, df = positions
    want = set()
    for p in {r[1] for r in rows}:
        offs = sorted(r[2] for r in rows if r[1] == p)
        for a, b in zip(offs, offs[1:]):
            if b - a > 1:
                want.add(("t", p, a + 1, b - 1, b - a - 1))
    got = {tuple(r) for r in offset_gaps(df, block=4).collect()}
    assert got == want


def test_prior_max(positions):
    rows, df = positions
    want = {}
    for p in {r[1] for r in rows}:
        mine = sorted((r for r in rows if r[1] == p), key=lambda r: r[2])
        best = None
        for r in mine:
            want[(p, r[2])] = best
            best = r[3] if best is None else max(best, r[3])
    got = {(r["partition"], r["offset"]): r["_prior"] for r in prior_max(df, "timestamp", "_prior", block=4).collect()}
    assert got == want


@pytest.mark.parametrize("cap", [1, 3, 7, 1000])
def test_batches_obey_laws(positions, cap):
    rows, df = positions
    out = [tuple(r) for r in assign_batches(df.select("topic", "partition", "offset"), cap, block=4).collect()]
    assert sorted((r[1], r[2]) for r in out) == sorted((r[1], r[2]) for r in rows)
    ids = sorted({r[3] for r in out})
    assert ids == list(range(len(ids)))
    sizes = {}
    for r in out:
        sizes[r[3]] = sizes.get(r[3], 0) + 1
    assert all(1 <= n <= cap for n in sizes.values())
    assert all(n == cap for b, n in sizes.items() if b != max(sizes))  # full except the last
    for b in sizes:  # a batch's range in a partition holds only its own messages
        for p in {r[1] for r in out if r[3] == b}:
            mine = [r[2] for r in out if r[3] == b and r[1] == p]
            lo, hi = min(mine), max(mine)
            assert all(r[3] == b for r in out if r[1] == p and lo <= r[2] <= hi)
    for p in {r[1] for r in out}:
        seq = [r[3] for r in sorted((r for r in out if r[1] == p), key=lambda r: r[2])]
        assert seq == sorted(seq)


def test_range_matching_and_done(spark, positions):
    rows, df = positions
    ranges = [
        ("t", 0, 0, 10, dt.datetime(2024, 2, 1), 1),
        ("t", 0, 10, 25, None, 2),
        ("t", 1, 3, 40, dt.datetime(2024, 2, 2), 3),
        ("t", 2, 50, 50, dt.datetime(2024, 2, 3), 4),
    ]
    commits = spark.createDataFrame(
        ranges, "topic string, partition int, start_offset long, end_offset long, committed_at timestamp, batch_id long"
    )
    matched = {(r["partition"], r["offset"]): r["batch_id"] for r in match_ranges(df, commits, ["batch_id"], bin_size=2).collect()}
    want = {}
    for r in rows:
        for t, p, s, e, c, b in ranges:
            if r[1] == p and s <= r[2] < e:
                want[(r[1], r[2])] = b
    assert matched == want
    done = {(r["partition"], r["offset"]): r["done"] for r in mark_done(df, commits, bin_size=2).collect()}
    for r in rows:
        covered = any(r[1] == p and s <= r[2] < e and c is not None for t, p, s, e, c, b in ranges)
        assert done[(r[1], r[2])] == covered
    assert mark_done(df, commits).where(F.col("done")).count() == sum(done.values())
