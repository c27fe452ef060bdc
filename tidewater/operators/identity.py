"""Linking stored ids that belong to one person.

Connected components: ids and the attribute values they hold (email key,
username, phone digits) form a bipartite graph, so a value shared by many ids
adds one edge per id, never one per pair.  Labels are propagated as minimum
ids: each value takes the smallest label of its ids, each id the smallest label
of its values, and then the label of its label (pointer jumping, which halves
chains), until nothing changes.  Every round is two grouped aggregations
(combined map-side) that end in a checkpoint.

Near duplicates: MinHash signatures of character 3-gram sets, banded (LSH);
ids sharing a band bucket become candidates and are verified with the exact
Jaccard index.  Identical signatures collapse first, so a group of equal rows
is one candidate, expanded to its id pairs only in the output.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidewater.session import materialize


def connected_components(edges: DataFrame, nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """Component label (smallest member id) of every node.

    ``edges`` holds (id, attr) pairs, ``nodes`` the ids (each once).  Returns
    (id, label).  Each round takes the smallest label over shared attributes,
    then jumps each label to its own label (label of the label), which halves
    chains of links, so long chains settle in few rounds.  Edges are computed
    once, and every round ends in a checkpoint, so nothing stays cached and a
    lost executor costs one round at most.  Runs until no label changes;
    ``max_rounds`` only guards against a bug."""
    edges = materialize(edges.select("id", "attr").distinct())
    labels = nodes.select("id", F.col("id").alias("label"))
    rounds = 0
    while True:
        rounds += 1
        attr_label = edges.join(labels, "id").groupBy("attr").agg(F.min("label").alias("alabel"))
        proposed = edges.join(attr_label, "attr").groupBy("id").agg(F.min("alabel").alias("plabel"))
        stepped = labels.join(proposed, "id", "left").select(
            "id", F.least("label", "plabel").alias("label"), F.col("label").alias("_old")
        )
        # Few labels remain after the first rounds; one row for each keeps the
        # jump a lookup, however many nodes carry a label.
        used = stepped.select("label").distinct()
        hop = used.join(stepped.select(F.col("id").alias("label"), F.col("label").alias("_hop")), "label")
        new = stepped.join(hop, "label", "left").select("id", F.least("label", "_hop").alias("label"), "_old")
        new = materialize(new)
        labels = new.select("id", "label")
        if new.where(F.col("label") < F.col("_old")).isEmpty() or rounds == max_rounds:
            return labels


def phone_digits(phone: Column, min_digits: int = 7) -> Column:
    d = F.regexp_replace(phone, r"[^0-9]", "")
    return F.when(F.length(d) >= min_digits, d)


def char_trigrams(sig: Column) -> Column:
    """Distinct character 3-grams of ``sig`` (empty for fewer than 3 characters)."""
    n = F.length(sig)
    grams = F.transform(F.sequence(F.lit(1), n - 2), lambda i: F.substring(sig, i, 3))
    return F.when(n >= 3, F.array_distinct(grams)).otherwise(F.array().cast("array<string>"))


def trigrams(text: str) -> set[str]:
    """Distinct character 3-grams of ``text`` (none for fewer than 3 characters)."""
    return {text[i : i + 3] for i in range(len(text) - 2)}


def _mixed(values: np.ndarray) -> np.ndarray:
    """A well-spread 64-bit hash of each value."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def minhash_bands(text: Column, bands: int, rows: int) -> Column:
    """``bands`` band keys of a text of at least 3 characters, each a hash of ``rows``
    MinHash values of its 3-grams: the smallest hashes under as many hash functions."""
    seeds = _mixed(np.arange(1, bands * rows + 1, dtype=np.uint64))

    @F.pandas_udf(T.ArrayType(T.LongType()))
    def keys(texts: pd.Series) -> pd.Series:
        found = []
        for at in range(0, len(texts), 256):  # bounds the memory for the hashes of one part
            part = texts.iloc[at : at + 256]
            chars = np.frombuffer("".join(part).encode("utf-32-le"), dtype=np.uint32).astype(np.uint64)
            sizes = part.str.len().to_numpy()
            ends = np.cumsum(sizes)
            whole = np.ones(len(chars), dtype=bool)  # 3-grams that lie in one text
            whole[ends - 1] = whole[ends - 2] = False
            grams = chars[:-2] << np.uint64(42) | chars[1:-1] << np.uint64(21) | chars[2:]
            grams, which = np.unique(grams[whole[:-2]], return_inverse=True)
            starts = ends - sizes - 2 * np.arange(len(sizes))
            smallest = np.minimum.reduceat(_mixed(grams[:, None] ^ seeds)[which], starts, axis=0)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (len(part), bands))
            for row in range(rows):
                key = _mixed(key + smallest[:, row::rows])
            found.extend(key.view(np.int64))
        return pd.Series(found, dtype=object)

    return keys(text)


@F.pandas_udf(T.DoubleType())
def trigram_jaccard(a: pd.Series, b: pd.Series) -> pd.Series:
    """Jaccard index of the 3-gram sets of two texts (0 if both are empty)."""
    sets = ((trigrams(x), trigrams(y)) for x, y in zip(a, b))
    return pd.Series([len(x & y) / len(x | y) if x or y else 0.0 for x, y in sets], dtype=float)


def jaccard(a: Column, b: Column) -> Column:
    inter = F.size(F.array_intersect(a, b))
    union = F.size(F.array_union(a, b))
    return F.when(union > 0, inter / union).otherwise(F.lit(0.0))
