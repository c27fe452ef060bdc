"""The topic keyed by user and recovered rejects, against plain Python over the landed messages."""

from collections import Counter, defaultdict

import pytest

from tidewater.operators.messages import classify_messages, decode_messages
from tidewater.plans.topic_rewrites import recover_rejected_messages, rekey_topic_by_user_id
from tidewater.sources.tables import distinct_positions, read_table


@pytest.fixture(scope="module")
def checked(spark, sf001):
    """Distinct messages of the topic with their verdict."""
    decoded = decode_messages(read_table(spark, sf001, "topic_messages"), keep_payload=True, also=("value",))
    return distinct_positions(classify_messages(decoded)).collect()


def test_versions_of_a_user_lie_in_one_partition_in_order(spark, sf001, checked):
    found = rekey_topic_by_user_id(spark, sf001).collect()
    valid = {(r.partition, r.offset): r for r in checked if r.valid}
    assert {(r.source_partition, r.source_offset) for r in found} == set(valid) and len(found) == len(valid)
    users, offsets = defaultdict(list), defaultdict(list)
    for r in found:
        old = valid[r.source_partition, r.source_offset]
        assert (bytes(r.key).decode(), r.value, r.timestamp) == (old.id, old.value, old.kafka_ts)
        users[bytes(r.key)].append((r.offset, (r.timestamp, r.source_partition, r.source_offset), r.partition))
        offsets[r.partition].append(r.offset)
    for versions in users.values():
        order = [v[1] for v in sorted(versions)]
        assert order == sorted(order) and len({v[2] for v in versions}) == 1
    assert all(sorted(o) == list(range(len(o))) for o in offsets.values())
    partitions = len({r.partition for r in checked})
    assert set(offsets) <= set(range(partitions))
    held = Counter(versions[0][2] for versions in users.values())
    assert max(held.values()) <= 2 * len(users) / partitions


def repaired(raw):
    text = (raw or "").strip(" \t\r\n")
    if len(text) == 32 and all(c in "0123456789abcdefABCDEF" for c in text):
        text = "-".join([text[:8], text[8:12], text[12:16], text[16:20], text[20:]])
    parts = text.split("-")
    fits = [len(p) for p in parts] == [8, 4, 4, 4, 12] and all(c in "0123456789abcdefABCDEF" for c in "".join(parts))
    return text.lower() if fits else None
