"""Connected components against union-find, near duplicates against brute-force Jaccard."""

import random
import unicodedata

from pyspark.sql import functions as F

from tidewater.operators.identity import char_trigrams, connected_components, jaccard


def test_components_match_union_find(spark):
    rnd = random.Random(5)
    ids = [f"id{i:03d}" for i in range(60)]
    edges = [(i, f"a{rnd.randint(0, 45)}") for i in ids for _ in range(rnd.randint(0, 2))]
    # A long chain, so that labels need several rounds to settle.
    edges += [(ids[i], f"chain{i}") for i in range(10)] + [(ids[i + 1], f"chain{i}") for i in range(10)]
    parent = {i: i for i in ids}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_attr = {}
    for i, a in edges:
        by_attr.setdefault(a, []).append(i)
    for members in by_attr.values():
        for m in members[1:]:
            ra, rb = find(members[0]), find(m)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for i in ids:
        comp.setdefault(find(i), []).append(i)
    want = {i: min(members) for members in comp.values() for i in members}
    e = spark.createDataFrame(edges, "id string, attr string")
    n = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["label"] for r in connected_components(e, n).collect()}
    assert got == want


def test_trigrams_and_jaccard(spark):
    sigs = ["ana lee|1990", "ana lea|1990", "ab", "", "bob smith|1980"]
    df = spark.createDataFrame([(s,) for s in sigs], "sig string").withColumn("g", char_trigrams(F.col("sig")))
    grams = {r["sig"]: set(r["g"]) for r in df.collect()}
    for s in sigs:
        assert grams[s] == {s[i : i + 3] for i in range(len(s) - 2)}
    pair_rows = [(a, b) for a in sigs for b in sigs]
    pairs = (
        spark.createDataFrame(pair_rows, "sig string, sig2 string")
        .withColumn("ga", char_trigrams(F.col("sig")))
        .withColumn("gb", char_trigrams(F.col("sig2")))
        .select("sig", "sig2", jaccard(F.col("ga"), F.col("gb")).alias("j"))
    )
    for r in pairs.collect():
        a, b = grams[r["sig"]], grams[r["sig2"]]
        want = len(a & b) / len(a | b) if a | b else 0.0
        assert abs(r["j"] - want) < 1e-12


def test_near_duplicates_recall_and_precision(spark, tmp_path):
    from tidewater.plans.identity import near_duplicate_users

    rnd = random.Random(11)
    rows = []
    names = ["Marta", "Jonas", "Eleni", "Kofi", "Sora", "Ivan", "Amaru", "Noor"]
    for i in range(80):
        first, last = rnd.choice(names), rnd.choice(names) + "son"
        dob = f"19{rnd.randint(50, 99)}-0{rnd.randint(1, 9)}-1{rnd.randint(0, 9)}T00:00:00.000Z"
        rows.append((f"u{i:03d}", first, last, dob))
        if i % 4 == 0:  # a near copy: one letter changed, padding or decomposed accent
            rows.append((f"v{i:03d}", " " + first, last[:-1] + "x", dob))
        if i % 7 == 0:
            rows.append((f"w{i:03d}", unicodedata.normalize("NFD", first + "é"), last, dob))
    cols = "id string, first_name string, last_name string, dob string"
    df = spark.createDataFrame(rows, cols)
    for c in ["gender", "address", "post_code", "email", "username", "registered_date", "phone", "picture"]:
        df = df.withColumn(c, F.lit(None).cast("string"))
    df.withColumn("ingested_at", F.lit(None).cast("timestamp")).write.parquet(str(tmp_path / "user_store.parquet"))

    def sig(r):
        s = f"{r[1] or ''} {r[2] or ''}|{r[3] or ''}".strip().lower()
        return unicodedata.normalize("NFC", s)

    grams = {r[0]: {sig(r)[i : i + 3] for i in range(len(sig(r)) - 2)} for r in rows}
    want = {}
    ids = sorted(grams)
    for x in range(len(ids)):
        for y in range(x + 1, len(ids)):
            a, b = grams[ids[x]], grams[ids[y]]
            j = len(a & b) / len(a | b) if a | b else 0.0
            want[(ids[x], ids[y])] = j
    got = {(r["id_a"], r["id_b"]): r["similarity"] for r in near_duplicate_users(spark, str(tmp_path)).collect()}
    strong = [p for p, j in want.items() if j >= 0.8]
    assert sum(p in got for p in strong) >= 0.95 * len(strong)
    assert all(abs(got[p] - want[p]) < 1e-9 and want[p] >= 0.7 for p in got)


def test_long_chain_settles(spark):
    n = 300
    ids = [f"n{i:04d}" for i in range(n)]
    # A chain of 300 linked ids: plain label propagation would need about 300 rounds.
    edges = [(ids[i], f"link{i}") for i in range(n - 1)] + [(ids[i + 1], f"link{i}") for i in range(n - 1)]
    e = spark.createDataFrame(edges, "id string, attr string")
    nodes = spark.createDataFrame([(i,) for i in ids], "id string")
    got = {r["id"]: r["label"] for r in connected_components(e, nodes, max_rounds=40).collect()}
    assert set(got.values()) == {ids[0]}


def test_merged_profiles_keep_the_newest_known_values(spark, sf001, tmp_path):
    from collections import defaultdict

    from tidewater.plans.identity import golden_person_records, person_link_components
    from tidewater.schemas import VALUE_FIELDS
    from tidewater.sources.tables import read_table

    persons = {r.id: r.person_id for r in person_link_components(spark, sf001).collect()}
    groups = defaultdict(list)
    for r in read_table(spark, sf001, "user_store").collect():
        groups[persons[r.id]].append(r)
    missing = lambda f, v: v in (None, "") or (f, v) in (("gender", "unknown"), ("post_code", "None"))
    expected = set()
    for person, rows in groups.items():
        rows.sort(key=lambda r: (r.ingested_at is None, -(r.ingested_at.timestamp() if r.ingested_at else 0), r.id))
        values = {f: next((r[f] for r in rows if not missing(f, r[f])), None) for f in VALUE_FIELDS}
        home = next((r for r in rows if not missing("address", r.address)), None)
        values["post_code"] = home.post_code if home and not missing("post_code", home.post_code) else None
        expected.add((person, len(rows), *values.values(), rows[0].ingested_at))
    found = golden_person_records(spark, sf001, str(tmp_path / "persons"))
    assert {tuple(r) for r in found.collect()} == expected and max(len(g) for g in groups.values()) > 1
    assert {tuple(r) for r in spark.read.parquet(str(tmp_path / "persons/members")).collect()} == set(persons.items())


def test_percentile_of_groups(spark):
    """Values and groups made up for this test."""
    import math
    import random

    from tidewater.operators.ordering import exact_percentile

    rng = random.Random(8)
    rows = [(g, None if rng.random() < 0.1 else rng.choice([-5, 0, rng.randrange(-3000, 3000)])) for g in "aabbbbc" for _ in range(60)]
    rows.append(("d", None))
    for percent in (50, 95, 100):
        found = dict(exact_percentile(spark.createDataFrame(rows, "g string, v long"), "g", "v", percent, "p", coarse=100).collect())
        values = {g: sorted(v for k, v in rows if k == g and v is not None) for g in "abc"}
        assert found == {g: v[math.ceil(percent * len(v) / 100) - 1] for g, v in values.items()}


def test_band_keys_tell_unlike_texts_apart(spark):
    """Texts made up for this test: equal ones share every key, unlike ones with a common date part share none."""
    from tidewater.operators.identity import minhash_bands
    from tidewater.plans.identity import BANDS, ROWS

    rnd = random.Random(4)
    letters = "abcdefghijklmnopqrstuvwxyzéλ華"
    texts = ["".join(rnd.choices(letters, k=20)) + "|1987-04-12t08:21:33" for _ in range(600)]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, texts[0]])], "n int, text string").coalesce(1)
    keys = {r.n: r.bands for r in rows.select("n", minhash_bands(F.col("text"), BANDS, ROWS).alias("bands")).collect()}
    assert keys[0] == keys[600] and len(keys[0]) == BANDS
    shared = sum(len(set(keys[i]) & set(keys[i + 1])) > 0 for i in range(599))
    assert shared <= 20  # bands of 5 hashes would share about 34
