"""Similarity join against all pairs, and on a phrase that many texts share.  All texts are made up for these tests."""

import random

from tidewater.llm.similarity_join import bucket_members, shingle_table, similar_documents


def shingles(text):
    words = text.split()
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def test_components_equal_those_of_all_pairs(spark):
    """Sets of 10 to 600 shingles, with partners on both sides of the threshold."""
    pick, texts = random.Random(5), []
    for size in (10, 20, 40, 55, 63, 64, 70, 120, 128, 250, 600):
        for share in (0.1, 0.17, 0.19, 0.2, 0.21, 0.24):
            words = [f"w{pick.randrange(10**6)}" for _ in range(size + 4)]
            # Cutting k words off the end leaves a similarity of (size - k) / size.
            texts += [" ".join(words), " ".join(words[: len(words) - round(size * share)])]
    sets, group = [shingles(t) for t in texts], list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = similar_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert [r.component_id for r in sorted(found)] == group
    assert len(texts) / 2 < len(set(group)) < len(texts)


def test_common_phrase_brings_no_texts_together(spark):
    def dealt(n):
        pick = random.Random(n)
        phrase = "this phrase stands in every single text of the table"
        own = lambda: " ".join(f"w{pick.randrange(10**9)}" for _ in range(12))
        rows = [(i, f"{own()} {phrase} {own()}") for i in range(n)]
        return bucket_members(shingle_table(spark.createDataFrame(rows, "doc_id long, text string"))).count()

    assert dealt(500) == dealt(2000) == 0
