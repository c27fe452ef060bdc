"""Benchmark passages against a search for every window.  All texts are made up for these tests."""

import random
import re

import pyarrow as pa
import pytest

from tidewater.llm.decontamination import PassageFinder

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = {c: c + 32 for c in range(65, 91)}


def every_window(text, items, size):
    """Word count, spans of hit words and items, by comparing all windows."""
    spans = [(m.start(), m.end()) for m in WORD.finditer(text)]
    own, hit, found = [text[a:b].translate(LOWER) for a, b in spans], set(), set()
    for item, other in items:
        theirs = [w.translate(LOWER) for w in WORD.findall(other)]
        n = min(size, len(theirs))
        windows = {tuple(theirs[i : i + n]) for i in range(len(theirs) - n + 1)} if n else set()
        for at in range(len(own) - n + 1):
            if tuple(own[at : at + n]) in windows:
                hit |= set(range(at, at + n))
                found.add(item)
    return len(own), [(i, *spans[i]) for i in sorted(hit)], found - {None}


@pytest.mark.parametrize("size", [1, 2, 5, 10])
def test_equals_a_search_for_every_window(size):
    pick = random.Random(size)
    words = ["a", "B", "é", "ß9", "Word", "中文", "x"]

    def text(most):
        return "".join(pick.choice(words) + pick.choice([" ", ", ", "\n", "-"]) for _ in range(pick.randrange(most)))

    for _ in range(60):
        items = [(pick.choice([None, 1, 2, 3, 4, 5]), text(25)) for _ in range(8)]
        texts = [text(60) for _ in range(12)] + ["", items[0][1], items[1][1] + items[2][1]]
        table = pa.table({"item_id": pa.array([i for i, _ in items], pa.int64()), "text": [t for _, t in items]})
        assert PassageFinder(table, size)([t.encode() for t in texts]) == [every_window(t, items, size) for t in texts]


def test_automaton_grows_with_the_benchmark_not_with_its_windows():
    pick = random.Random(1)
    items = [" ".join(f"w{pick.randrange(5000)}" for _ in range(200)) for _ in range(50)]
    finder = PassageFinder(pa.table({"item_id": list(range(50)), "text": items}))
    assert finder.automaton.get_stats()["nodes_count"] <= 50 * 200 + 1
