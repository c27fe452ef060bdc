"""Phrase mining against plain Python counts, on texts made up for these tests."""

import random
import re
from collections import Counter

from tidewater.llm.phrases import _score, top_phrases


def expected_phrases(rows, top, least):
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = lang or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts.update((lang, *words[i : i + size]) for i in range(len(words) - size + 1))
    found = {}
    for (lang, *phrase), a in counts.items():
        if len(phrase) < 2 or a < least:
            continue
        around = [n for (o, *longer), n in counts.items() if o == lang and len(longer) == 3 > len(phrase) and phrase in (longer[:2], longer[1:])]
        if any(n >= least and 100 * n >= 50 * a for n in around):
            continue
        cuts = []
        for k in range(1, len(phrase)):
            left, right = counts[(lang, *phrase[:k])], counts[(lang, *phrase[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(phrase).encode(), left, right))
    return sorted(
        (lang, rank, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, own in found.items()
        for rank, (score, a, phrase, left, right) in enumerate(sorted(own)[:top], 1)
    )


def test_phrases_equal_plain_counts(spark):
    rng = random.Random(11)
    words = ["New", "york", "city", "é", "of", "the", "x\x01", "ÀB", "d\x0be", "a", "b\tc"]
    ends = [" "] * 8 + [". ", ", ", "\n", "  ", "!"]
    text = lambda: "".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randint(0, 60)))
    rows = [(rng.choice(["en", "fr", None, "und"]), text()) for _ in range(150)]
    rows += [("en", None), ("en", ""), (None, " . "), ("de", "one"), rows[0], rows[0], ("en", "of the new york " * 30)]
    table = spark.createDataFrame([(a, b, 1, "x") for a, b in rows], "lang string, text string, n int, head string").repartition(5)
    found = [tuple(r) for r in top_phrases(table, top=40, least=3).collect()]
    assert sorted(found) == expected_phrases(rows, 40, 3)
    assert {len(p[2].split(" ")) for p in found} == {2, 3}


def test_no_words(spark):
    schema = "lang string, text string"
    assert top_phrases(spark.createDataFrame([], schema)).count() == 0
    assert top_phrases(spark.createDataFrame([("en", None), (None, "?!")], schema)).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    a, left, right = 123_456_789_012, 999_999_999_989, 200_000_000_041
    table = spark.createDataFrame([(a, left, right)], "a long, l long, r long")
    assert table.select(_score("a", "l", "r")).first()[0] == 1_000_000 * a * a // (left * right)
