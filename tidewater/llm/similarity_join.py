"""Joining documents whose sets of word 5-grams are at least 80 % alike.

Two sets with Jaccard similarity of 0.8 or more differ in at most a ninth of
their summed sizes.  Parity sketches use that: shingles are dealt by hash to
lanes and XORed there, so a lane changes only if a differing shingle falls into
it, and two similar sets keep many lanes equal (pigeonhole).  The number of
lanes follows from the size band.  Sets that share a lane are compared by
one-bit parity sketches, whose Hamming distance is never more than the sets'
difference, and what passes is verified on the texts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import window as W

from tidewater.llm.texts import SMALL_SLICE_BYTES, map_texts
from tidewater.llm.words import NOT_SPACE, TextWords, WordHasher, join_windows, mix
from tidewater.operators.identity import connected_components
from tidewater.session import materialize, table_path, work_dir

SHINGLE_WORDS = 5
# Sets below this size use single shingles as keys: the rarest ones, as many as two
# similar sets can differ in, and one more.
SMALL_SET = 64
# Counters for the frequency of shingles.  Shingles that share one count as equally
# common, which changes the order of keys, not what is found.
COUNTERS = 1 << 18
# Larger bands send this many lanes at least, if they have them, so that a pair
# at the threshold misses all lanes with a chance below one in a billion.
MISS_CHANCE = 1e-9
# Members of a bucket compared in one go; larger buckets are compared block by block.
BLOCK_MEMBERS = 1024
# The first round, which only has to join up most of each large group, looks at
# one key in this many; the second looks at all.
FIRST_ROUND_KEYS = 4


def shingle_sets(words: TextWords) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    windows, first, counts = words.windows(SHINGLE_WORDS), words.first, words.counts
    sets = []
    for begin, n in zip(first[:-1].tolist(), counts.tolist()):
        if n >= SHINGLE_WORDS:
            sets.append(np.unique(windows[begin : begin + n - SHINGLE_WORDS + 1]))
        else:
            sets.append(join_windows(words.hashes[begin : begin + n], SHINGLE_WORDS)[:1])
    return sets


def lanes_of_band(band: int) -> int:
    """Lanes for sets of 2**band to 2**(band + 1) shingles."""
    size = 1 << band
    return max(size // 4, min(size * 3 // 5 + 1, 86))


def size_bands(n: int) -> list[int]:
    """The band of a set's size, and the next one if similar sets can lie in it."""
    band = max(n.bit_length() - 1, SMALL_SET.bit_length() - 2)
    return [band, band + 1] if 5 * n >= 4 * (2 << band) else [band]


def parity_sketch(shingles: np.ndarray, band: int) -> bytes:
    """One parity bit for each of four times the band's smallest size."""
    bits = max(4 << band, 256)
    return np.packbits((np.bincount((shingles % np.uint64(bits)).astype(np.int64), minlength=bits) & 1).astype(bool)).tobytes()


def counter(shingles: np.ndarray) -> np.ndarray:
    return (shingles % np.uint64(COUNTERS)).astype(np.int64)


def lane_keys(shingles: np.ndarray, band: int, common: np.ndarray) -> np.ndarray:
    """Keys of which sets of similarity 0.8 or more share one within a band.

    ``common`` has the frequency of each counter's shingles."""
    n = len(shingles)
    if 1 << band < SMALL_SET:
        rarest = np.lexsort((shingles, common[counter(shingles)]))
        return mix(shingles[rarest[: n - -(-4 * n // 5) + 1]])
    lanes = lanes_of_band(band)
    kept = math.exp(-n / 4 / lanes)  # chance that no difference falls into a lane
    sent = lanes if lanes <= 86 else min(lanes, math.ceil(math.log(MISS_CHANCE) / math.log(1 - kept)))
    spread = mix(shingles + np.uint64(band))
    lane = (spread >> np.uint64(32)) % np.uint64(lanes)
    own = lane < sent
    lane, spread = lane[own], mix(spread[own])
    order = np.argsort(lane, kind="stable")
    lane = lane[order]
    begins = np.flatnonzero(np.concatenate([[True], lane[1:] != lane[:-1]])) if len(lane) else np.zeros(0, dtype=np.int64)
    parity = np.bitwise_xor.reduceat(spread[order], begins) if len(begins) else np.zeros(0, dtype=np.uint64)
    return mix(parity ^ mix(lane[begins] + np.uint64(band << 32)))


def shingle_frequencies(docs: DataFrame) -> np.ndarray:
    """How many small sets hold the shingles of each counter."""

    def make():
        hasher = WordHasher(NOT_SPACE, fold=True)

        def count(_, texts):
            small = [s for s in shingle_sets(hasher.words(texts)) if len(s) < SMALL_SET]
            found, times = np.unique(counter(np.concatenate([np.zeros(0, dtype=np.uint64), *small])), return_counts=True)
            return {"counter": found, "times": times}

        return count

    counted = map_texts(docs, make, "counter int, times bigint", keep=(), slice_bytes=SMALL_SLICE_BYTES)
    rows = counted.groupBy("counter").agg(F.sum("times").alias("times")).toArrow()
    common = np.zeros(COUNTERS, dtype=np.int64)
    common[rows.column("counter").to_numpy()] = rows.column("times").to_numpy()
    return common


def shingle_table(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, size and fingerprint of its shingle set, and
    for each size band it can have partners in, its parity sketch and lane keys."""
    frequencies = docs.sparkSession.sparkContext.broadcast(shingle_frequencies(docs))

    def make():
        common = frequencies.value
        hasher = WordHasher(NOT_SPACE, fold=True)

        def describe(_, texts):
            sets = shingle_sets(hasher.words(texts))
            prints = [np.array([s.sum(), np.bitwise_xor.reduce(mix(s))], dtype=np.uint64).tobytes() if len(s) else None for s in sets]
            bands = [
                [{"band": b, "sketch": parity_sketch(s, b), "keys": lane_keys(s, b, common).view(np.int64)} for b in size_bands(len(s))]
                if len(s)
                else []
                for s in sets
            ]
            return {"n_shingles": list(map(len, sets)), "fingerprint": prints, "bands": bands}

        return describe

    fields = "n_shingles bigint, fingerprint binary, bands array<struct<band:int,sketch:binary,keys:array<bigint>>>"
    return map_texts(docs, make, fields, slice_bytes=SMALL_SLICE_BYTES)


def bucket_members(sets: DataFrame) -> DataFrame:
    """Members (id, n, band, sketch) of every lane key that two or more sets share."""
    banded = sets.select("doc_id", "n_shingles", F.inline("bands"))
    keyed = banded.select("doc_id", "band", F.explode("keys").alias("key"))
    shared = keyed.withColumn("members", F.count("*").over(W.Window.partitionBy("key"))).where("members > 1")
    return shared.join(banded.drop("keys"), ["doc_id", "band"])


def _ones(sketches: np.ndarray) -> np.ndarray:
    return np.bitwise_count(sketches).sum(axis=-1, dtype=np.int64)


def close_pairs(ids: list, sizes: np.ndarray, labels: list, blocks: np.ndarray, sketches: np.ndarray, all_pairs: bool):
    """Pairs of one bucket whose sketches allow similarity 0.8 and whose labels differ.

    With members of two blocks, only pairs across them.  Unless ``all_pairs``,
    each member is paired with the smallest id that passes only."""
    _, labels = np.unique(np.array(labels), return_inverse=True)
    across = blocks.min() != blocks.max()
    for i in range(1, len(ids)):
        passes = 9 * _ones(sketches[:i] ^ sketches[i]) <= sizes[:i] + sizes[i]
        passes &= labels[:i] != labels[i]
        if across:
            passes &= blocks[:i] != blocks[i]
        found = np.flatnonzero(passes)
        for j in (found if all_pairs else found[:1]).tolist():
            yield ids[j], ids[i]


def candidate_pairs(members: DataFrame, all_pairs: bool) -> DataFrame:
    """Distinct pairs (a, b) of ids, a < b, that share a bucket and pass the sketches.

    A bucket of many members is dealt to pairs of blocks, so that no task gets
    it whole and no pair is built that the sketches rule out."""
    blocks = F.ceil(F.col("members") / BLOCK_MEMBERS).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    other = F.explode(F.sequence(F.lit(0), blocks - 1))
    dealt = members.withColumn("block", own).withColumn("other", other)
    member = F.struct("doc_id", "n_shingles", "label", "block", "sketch")
    grouped = dealt.groupBy("key", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")).agg(
        F.array_sort(F.collect_list(member)).alias("members")
    )
    id_type = members.schema["doc_id"].dataType
    schema = T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)])

    def compare(batches):
        for batch in batches:
            pairs = set()
            for group in batch.column("members"):
                rows = group.values
                if len(rows) < 2:
                    continue
                ids, sizes, labels, blocks, sketches = (rows.field(i) for i in range(5))
                bits = np.frombuffer(b"".join(sketches.to_pylist()), dtype=np.uint64).reshape(len(rows), -1)
                pairs.update(
                    close_pairs(ids.to_pylist(), sizes.to_numpy(), labels.to_pylist(), blocks.to_numpy(), bits, all_pairs)
                )
            a, b = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(a, ids_type(batch)), pa.array(b, ids_type(batch))], names=["a", "b"])

    ids_type = lambda batch: batch.schema.field("members").type.value_type.field(0).type
    return grouped.select("members").mapInArrow(compare, schema).distinct()


def verified_links(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The pairs whose shingle sets have 80 % or more of their union in common."""
    # Written as a table, the ids have a known size: if that is small, Spark
    # sends them to the texts instead of shuffling all texts.
    folder = work_dir(docs.sparkSession, "similar_ids")
    pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().write.parquet(folder)
    ids = docs.sparkSession.read.parquet(folder)

    def make():
        hasher = WordHasher(NOT_SPACE, fold=True)
        return lambda _, texts: {"shingles": [s.view(np.int64) for s in shingle_sets(hasher.words(texts))]}

    texts = docs.select("doc_id", "text").join(ids, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    sets = materialize(map_texts(texts, make, "shingles array<bigint>", slice_bytes=SMALL_SLICE_BYTES))
    sides = [sets.select(F.col("doc_id").alias(side), F.col("shingles").alias(f"of_{side}")) for side in ("a", "b")]
    joined = pairs.join(sides[0], "a").join(sides[1], "b")
    common = F.size(F.array_intersect("of_a", "of_b"))
    return joined.where(100 * common >= 80 * (F.size("of_a") + F.size("of_b") - common)).select("a", "b")


def _components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from every linked id."""
    edges = links.select(F.explode(F.array("a", "b")).alias("id"), F.col("a").alias("attr"))
    return connected_components(edges, edges.select("id").distinct())


def similar_documents(docs: DataFrame) -> DataFrame:
    """Per row of ``docs``: doc_id, n_shingles and component_id.

    Documents link when the Jaccard similarity of their sets of distinct word
    5-grams (A-Z as a-z) is 0.8 or more; component_id is the smallest doc_id
    reachable by links.  A text of one to four words is one shingle; null and
    empty texts have none and link with nothing.  Rows without an id have no
    component; repeated rows of one id are the same document; other columns are
    not read.

    Equal sets are one representative from the start.  Candidates are verified
    in two rounds: first, over some of the keys, each set with the smallest id
    it may be similar to, which joins up large groups with few links per member;
    then, over all keys, every candidate pair still in different components."""
    sets = materialize(shingle_table(docs))
    filled = sets.where("doc_id is not null and n_shingles > 0")
    classes = materialize(filled.groupBy("fingerprint", "n_shingles").agg(F.min("doc_id").alias("first_id")))
    firsts = filled.join(classes.select(F.col("first_id").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    members = materialize(bucket_members(firsts))
    some = members.where(F.pmod("key", F.lit(FIRST_ROUND_KEYS)) == 0).withColumn("label", F.col("doc_id"))
    links = materialize(verified_links(materialize(candidate_pairs(some, False)), docs))
    labels = _components(links).withColumnRenamed("id", "doc_id")
    labelled = members.join(labels, "doc_id", "left").withColumn("label", F.coalesce("label", "doc_id"))
    links = links.union(verified_links(materialize(candidate_pairs(labelled, True)), docs))
    labels = _components(materialize(links)).withColumnRenamed("id", "first_id")
    found = classes.join(labels, "first_id", "left").select(
        "fingerprint", "n_shingles", F.coalesce("label", "first_id").alias("component_id")
    )
    joined = sets.select("doc_id", "n_shingles", "fingerprint").join(found, ["fingerprint", "n_shingles"], "left")
    own = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return joined.select("doc_id", "n_shingles", own.alias("component_id"))


def one_of_each_group(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each component: that of the smallest id.

    Rows without an id stay, and so do repeated rows of a kept id."""
    others = similar_documents(docs).where("doc_id != component_id").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def near_duplicate_components(spark, tables_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other, directly or through others."""
    return similar_documents(spark.read.parquet(table_path(tables_dir, "documents")))
