"""Dataset manifests against a plain Python Merkle tree, on rows made up for these tests."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from tidewater.llm import manifest


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The last digest, and for each node the (before, after) pairs up to it."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for path, i in zip(paths, at):
            begin = i // 3 * 3
            path.append(("".join(nodes[begin:i]), "".join(nodes[i + 1 : begin + 3])))
        nodes, at = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)], [i // 3 for i in at]
    return nodes[0], paths


@pytest.fixture(scope="module")
def documents(spark, tmp_path_factory):
    sizes = {None: 2, "": 1, "a": 100, "b": 28, "é": 9, "z": 4}
    rows = [
        (1000 * k + i, source, None if i % 5 else "en", i, None if i % 7 == 3 else f"text {i}\n\nmore é" if i % 3 else "one line")
        for k, (source, n) in enumerate(sizes.items())
        for i in range(n)
    ]
    folder = str(tmp_path_factory.mktemp("manifest"))
    table = spark.createDataFrame(rows, "doc_id long, source string, lang string, n_chars int, text string")
    table.orderBy(F.rand(3)).write.parquet(f"{folder}/documents.parquet")
    return folder, rows


def test_manifest_equals_plain_python(spark, documents):
    folder, rows = documents
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    leaves = {r[0]: digest(*map(part, (r[0], r[1], r[2], r[3], r[4]))) for r in rows}
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaves[r[0]] for r in sorted(rows, key=lambda r: r[0]) if r[1] == s]) for s in sources}
    root, upper = tree([trees[s][0] for s in sources])
    found = {r.doc_id: r for r in manifest.document_manifest(spark, folder).collect()}
    assert len(found) == len(rows)
    for s, above in zip(sources, upper):
        own = sorted(r[0] for r in rows if r[1] == s)
        for doc_id, path in zip(own, trees[s][1]):
            r = found[doc_id]
            assert (r.leaf, r.subroot, r.root) == (leaves[doc_id], trees[s][0], root)
            assert r.proof_sha256 == digest(*[x for pair in path + above for x in pair])
            assert r.verified == (r.folded_root == root)
    assert {r.verified for r in found.values()} == {True, False}
    texts = {r[0]: r[4] for r in rows}
    assert all(r.verified for i, r in found.items() if "\n" not in (texts[i] or ""))


def test_ties_missing_keys_and_no_rows(spark):
    rows = [(None, "x", "s"), (1, "x", "s"), (1, "x", "s"), (1, "a", "s"), (None, "q", None)]
    table = spark.createDataFrame(rows, "id long, leaf string, source string")
    found = manifest.dataset_manifest(table, "source", "id").collect()
    subroot = tree(["x", "a", "x", "x"])[0]
    assert {(r.row.source, r.subroot) for r in found} == {("s", subroot), (None, "q")} and len(found) == 5
    assert {r.root for r in found} == {digest("q", subroot)}
    assert manifest.dataset_manifest(table.limit(0), "source", "id").count() == 0
