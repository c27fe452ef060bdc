"""Operators on texts against plain Python.  All texts, accounts and labels are made up for these tests."""

import hashlib
import os
import re
import zlib

import pytest
from tokenizers import Tokenizer

from tidewater.llm import decontamination, packing, personal_data, quality, quality_rules, repeated_passages
from tidewater.llm import similarity_join, token_counts, toxicity, url_filters
from tidewater.llm.texts import tokenizer_file

LONG = " ".join(f"word{i}" for i in range(5000))
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = [
    None,
    "",
    " \n\t ",
    "one two",
    "One TWO",
    LONG,
    LONG + " end",
    f"first {PASSAGE} tail",
    f"second {PASSAGE}",
    f"{PASSAGE} again {PASSAGE}",
    "Mail a.b@mail.example.com or 10.0.0.1, é +1 (555) 555-0100, 4111 1111 1111 1111, token = \"abc123def456\"",
    "ends <|endoftext|> here  \n\n  don't ²³ ½",
]
SCHEMA = "doc_id long, text string, source string, n_tokens string, score string"


@pytest.fixture(scope="module")
def docs(spark):
    """Texts with clashing extra columns and one repeated row."""
    rows = [(i, t, None if i % 3 else "host", "x", "y") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[3]], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def by_id(df):
    rows = df.collect()
    assert len(rows) == len(TEXTS) + 1
    return {r.doc_id: r for r in rows}


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_token_counts_equal_the_tokenizer(docs, empty, vocabulary):
    expected = Tokenizer.from_file(vocabulary).encode_batch([t or "" for t in TEXTS], add_special_tokens=False)
    found = by_id(token_counts.count_tokens(docs, vocabulary))
    assert [found[i].n_tokens for i in range(len(TEXTS))] == [len(e.ids) for e in expected]
    assert found[5].over_limit and found[0].n_bytes == 0
    assert token_counts.count_tokens(empty, vocabulary).count() == 0


def test_packing_round_trip(docs, empty, vocabulary):
    rows = packing.pack_documents(docs, vocabulary, with_ids=True).collect()
    ids = Tokenizer.from_file(vocabulary).encode(LONG, add_special_tokens=False).ids + [0]
    pieces = sorted((r for r in rows if r.doc_id == 5), key=lambda r: r.piece)
    assert b"".join(bytes(r.ids) for r in pieces) == b"".join(i.to_bytes(4, "little") for i in ids)
    assert all(r.length == 2048 for r in pieces[1:]) and all(zlib.crc32(r.ids) == r.ids_crc32 for r in rows)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert sequences.get(r.sequence_id, 0) == r.offset
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 2048
    assert packing.pack_documents(empty, vocabulary).count() == 0


def test_similar_documents(docs, empty):
    found = by_id(similarity_join.similar_documents(docs))
    sets = []
    for text in TEXTS:
        own = words((text or "").lower())
        sets.append({tuple(own[i : i + 5]) for i in range(max(1, len(own) - 4)) if own})
    group = list(range(len(TEXTS)))
    for b in group.copy():
        for a in range(b):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group = [min(group[a], group[b]) if g in (group[a], group[b]) else g for g in group]
    assert [found[i].component_id for i in range(len(TEXTS))] == group and len(set(group)) < len(group)
    assert [found[i].n_shingles for i in (0, 2, 3, 5)] == [0, 0, 1, 4996]
    assert similarity_join.similar_documents(empty).count() == 0
    assert similarity_join.one_of_each_group(docs).columns == docs.columns


def test_repeated_passages(docs, empty):
    found, seen = by_id(repeated_passages.remove_repeated_passages(docs)), set()
    for i, text in enumerate(TEXTS):
        own, gone = words(text), set()
        for at in range(len(own) - 19):
            window = tuple(own[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        assert found[i].kept == " ".join(w for at, w in enumerate(own) if at not in gone)
        assert (found[i].n_words, found[i].n_removed) == (len(own), len(gone))
    assert repeated_passages.remove_repeated_passages(empty).count() == 0


def test_benchmark_passages(spark, docs, empty):
    items = [(1, " ".join(PASSAGE.split()[5:17]).upper()), (2, "TWO"), (3, None), (None, "one"), (4, "...")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = by_id(decontamination.find_passages(docs, benchmark))
    assert (len(found[7].hits), found[7].items, found[4].items, found[0].items) == (12, [1], [2], [])
    start, end = found[7].hits[0].start, found[7].hits[-1].end
    assert TEXTS[7][start:end] == " ".join(PASSAGE.split()[5:17])
    clean = decontamination.without_benchmark_passages(docs, benchmark)
    assert clean.columns == docs.columns and {r.doc_id for r in clean.collect()} == {0, 1, 2, 5, 6, 10, 11}
    assert decontamination.find_passages(empty, benchmark).count() == 0


def test_large_benchmark_keeps_every_row(spark, monkeypatch):
    texts = [(None, "alpha"), (None, "beta alpha"), (None, "beta alpha"), (None, None), (1, "gamma"), (1, "alpha"), (2, "none")]
    table = spark.createDataFrame(texts, "doc_id long, text string")
    benchmark = spark.createDataFrame(enumerate(["alpha", "beta", "gamma"]), "item_id long, text string")
    found = lambda: sorted(map(str, decontamination.find_passages(table, benchmark).collect()))
    in_one_pass = found()
    monkeypatch.setattr(decontamination, "AUTOMATON_TEXT_BYTES", 4)
    assert found() == in_one_pass and len(in_one_pass) == len(texts)


def test_benchmark_texts_without_id(spark):
    table = spark.createDataFrame([(1, "alpha"), (2, "none")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(None, "alpha")], "item_id long, text string")
    found = decontamination.find_passages(table, benchmark).orderBy("doc_id").collect()
    assert [(len(r.hits), r["items"]) for r in found] == [(1, []), (0, [])]
    assert [r.doc_id for r in decontamination.without_benchmark_passages(table, benchmark).collect()] == [2]


def test_personal_data(docs, empty):
    spans = by_id(personal_data.find_personal_data(docs))[10].spans
    assert [(s.kind, TEXTS[10][s.start : s.end]) for s in spans] == [
        ("email", "a.b@mail.example.com"),
        ("ip", "10.0.0.1"),
        ("phone", "+1 (555) 555-0100"),
        ("card", "4111 1111 1111 1111"),
        ("secret", "abc123def456"),
    ]
    masked = by_id(personal_data.mask_personal_data(docs))
    assert masked[10].text == 'Mail <EMAIL> or <IP>, é <PHONE>, <CARD>, token = "<SECRET>"' and masked[0].text is None
    assert personal_data.find_personal_data(empty).count() == 0


def test_quality_rules(spark, docs, empty):
    found = by_id(quality_rules.apply_quality_rules(docs))
    assert [found[i].kept for i in (0, 3, 5)] == [False, False, True]
    assert found[9].n_repeat_words == 60 and found[9].base_failed
    footer = " ".join(f"footer{i}" for i in range(80))
    pages = [(i, f"{' '.join(f'own{i}x{j}' for j in range(20))}\n{footer}", "host") for i in range(60)]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(pages, "doc_id long, text string, source string"))
    assert {(r.base_failed, r.kept) for r in judged.collect()} == {(False, False)}
    assert quality_rules.apply_quality_rules(empty).count() == 0


def test_boilerplate_lines_are_taken_out(spark):
    own = [" ".join(f"own{'abcdefgh'[i % 8]}{'abcdefgh'[i // 8]}{'xyz'[j % 3] * j}" for j in range(20)) for i in range(60)]
    pages = [(i if i % 2 else None, f"{o}\n\n Page {i} of  THIS site\nend {o}", "host") for i, o in enumerate(own)]
    other = (1, "Page 1 of this site\n" + own[0], "other host")
    table = spark.createDataFrame([*pages, other, (2, None, None)], "doc_id long, text string, source string")
    judged = quality_rules.apply_quality_rules(table).collect()
    assert sorted(r.clean_text or "" for r in judged) == sorted([*(f"{o}\n\nend {o}" for o in own), other[1], ""])
    assert {round(r.boilerplate_percent, 6) for r in judged} == {round(500 / 46, 6), 0}


def test_classifiers_on_held_out_texts(spark, docs, empty):
    def text(i, kind):
        own = " ".join(hashlib.md5(f"{i} {j}".encode()).hexdigest()[:5] for j in range(60))
        return {"good": own, "poor": own.replace(" ", "### "), "toxic": own + " you idiot"}[kind]

    def table(kinds, ids):
        return spark.createDataFrame([(i, text(i, k), int(k == kinds[1])) for i in ids for k in kinds], "doc_id long, text string, label int")

    network = quality.fit_quality(table(("poor", "good"), range(80)))
    machine = toxicity.fit_toxicity(table(("good", "toxic"), range(80)))
    held_out = range(100, 120)
    for kinds, score, model in (("poor good", quality.score_quality, network), ("good toxic", toxicity.score_toxicity, machine)):
        no, yes = kinds.split()
        tests = [spark.createDataFrame([(i, text(i, k)) for i in held_out], "doc_id long, text string") for k in (no, yes)]
        wrong = score(tests[0], model).where("score >= 0.5").count() + score(tests[1], model).where("score < 0.5").count()
        assert wrong <= 2
        assert all(0 <= r.score <= 1 for r in by_id(score(docs, model)).values()) and score(empty, model).count() == 0


def test_url_verdicts(spark):
    urls = [
        ("https://WWW.Example.com/en/1?x=/de/#y", "www.example.com", "/en/1", "www.example.com/en/", "allow"),
        ("http://m.example.com/en/", "m.example.com", "/en/", "example.com/en/", "block"),
        ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
        ("http://a.net/es/x", "a.net", "/es/x", "net/es/", "block"),
        ("http://a.net?q", "a.net", "", None, None),
        ("http://free-casino-bets.example.org/en/1", "free-casino-bets.example.org", "/en/1", None, "block"),
        ("no scheme", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages = spark.createDataFrame([(i, u[0]) for i, u in enumerate(urls)], "page_id long, url string")
    judged = url_filters.judge_urls(pages, url_filters.fit_url_model(url_filters.example_urls(spark)))
    for r in judged.collect():
        _, host, path, rule, verdict = urls[r.page_id]
        assert (r.host, r.path, r.rule) == (host, path, rule) and r.verdict in ((verdict,) if verdict else ("allow", "block"))


def test_quality_rules_keep_every_row(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    assert quality_rules.document_quality_rules(spark, folder).count() == spark.read.parquet(f"{folder}/documents.parquet").count()
