"""Removing passages that already occur in an earlier document.

Windows of 20 words are found in two levels of doubling length.  A 20-word
window can only repeat if the 10-word windows in it do, so one of those, the
one of smallest hash, is counted first.  It is the same for every occurrence of
the 20 words, and neighbouring windows mostly share it, so few rows are
shuffled.  Only windows around repeated ones are extended to 20 words and
compared; text that repeats nothing is out after the first level.

A passage may stand in a large share of all documents.  Each slice of texts
therefore settles the repeats among its own windows, and sends only one
occurrence of a window to where all its occurrences meet.
"""

from __future__ import annotations

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tidewater.llm.texts import map_texts
from tidewater.llm.words import NOT_SPACE, WordHasher
from tidewater.session import table_path

WINDOW_WORDS = 20


def anchor_runs(hashes: np.ndarray, fits: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows of ``size`` words that share an anchor: the half-size
    window of smallest hash inside them.

    ``hashes`` are those of the half-size windows and ``fits`` flags the words
    where a window of ``size`` words starts.  Returns each run's anchor hash and
    its first and last start."""
    starts = np.flatnonzero(fits)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), starts, starts
    inside = np.lib.stride_tricks.sliding_window_view(hashes, size - size // 2 + 1)
    anchors = starts + inside[starts].argmin(axis=1)
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    return hashes[anchors[new]], starts[new], starts[np.append(new[1:], len(starts)) - 1]


def spread(hashes: np.ndarray, settled: np.ndarray) -> np.ndarray:
    """The keys to deal rows by: hashes, but for settled rows their number, so that they don't meet in one task."""
    return np.where(settled, np.arange(len(hashes), dtype=np.uint64), hashes).view(np.int64)


def repeats_inside(hashes: np.ndarray, order: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Flags windows of which an equal one comes earlier by (order of the document, start)."""
    by = np.lexsort((starts, order, hashes))
    if not len(by):
        return np.zeros(0, dtype=bool)
    new = np.concatenate([[True], hashes[by[1:]] != hashes[by[:-1]]])
    leader = by[np.flatnonzero(new)][np.cumsum(new) - 1]
    found = np.empty(len(by), dtype=bool)
    found[by] = (order[by] != order[leader]) | (starts[by] != starts[leader])
    return found


def _repeated_runs(docs: DataFrame, size: int) -> DataFrame:
    """Per doc_id, the runs of window starts whose anchor occurs more than once."""

    def make():
        hasher = WordHasher(NOT_SPACE, fold=False)

        def find(part, texts):
            words = hasher.words(texts)
            keys, first, last = anchor_runs(words.windows(size // 2), words.inside(size), size)
            owner = np.searchsorted(words.first, first, side="right") - 1
            base = words.first[owner]
            _, one, which, times = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
            return {
                "doc_id": part.column("doc_id").take(owner),
                "anchor": spread(keys, one[which] != np.arange(len(keys))),
                # A negative start marks a repeated anchor.
                "first": np.where(times[which] > 1, ~(first - base), first - base),
                "last": last - base,
            }

        return find

    runs = map_texts(docs, make, "anchor bigint, first int, last int")
    again = runs.withColumn("times", F.count("*").over(Window.partitionBy("anchor"))).where("first < 0 or times > 1")
    again = again.withColumn("first", F.expr("if(first < 0, ~first, first)"))
    return again.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def _repeated_starts(docs: DataFrame, runs: DataFrame, size: int) -> DataFrame:
    """Per doc_id, where windows start that also start earlier."""

    def make():
        hasher = WordHasher(NOT_SPACE, fold=False)

        def extend(part, texts):
            words = hasher.words(texts)
            lists = part.column("runs")
            owner = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
            first, last = (lists.flatten().field(i).to_numpy() for i in range(2))
            n = last - first + 1
            starts = np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())
            owner = np.repeat(owner, n)
            hashes = words.windows(size)[words.first[owner] + starts]
            order = pc.rank(part.column("doc_id"), tiebreaker="dense").to_numpy()[owner]
            again = repeats_inside(hashes, order, starts)
            # A negative start marks a window that is known to start earlier too.
            return {"doc_id": part.column("doc_id").take(owner), "hash": spread(hashes, again), "start": np.where(again, ~starts, starts)}

        return extend

    texts = docs.join(runs, "doc_id")
    windows = map_texts(texts, make, "hash bigint, start int", read=("runs",))
    earlier = F.rank().over(Window.partitionBy("hash").orderBy("doc_id", "start"))
    repeated = windows.withColumn("rank", earlier).where("start < 0 or rank > 1")
    return repeated.groupBy("doc_id").agg(F.collect_list(F.expr("if(start < 0, ~start, start)")).alias("starts"))


def remove_repeated_passages(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, n_removed and ``kept``, the words left, joined by single spaces.

    A word goes if it lies in a window of ``size`` words (an even number) whose
    words also start earlier: in a document of smaller id, or earlier in the
    same one.  Windows are judged on the input, not on what is left.  Texts of
    fewer words, null and empty ones lose nothing, and neither do rows without
    an id; repeated rows of one id are the same document; other columns are not
    read.  Windows compare by 64-bit hashes."""
    # Both joins read the same texts dealt by the same key, so Spark shuffles them once.
    named = docs.select("doc_id", "text").where("doc_id is not null")
    starts = _repeated_starts(named, _repeated_runs(named, size), size)

    def make():
        def cut(part, texts):
            counts, removed, kept = [], [], []
            for text, own in zip(texts, part.column("starts")):
                words = text.split()  # bytes split at the six ASCII spaces only
                counts.append(len(words))
                if own.is_valid:
                    edge = np.zeros(len(words) + 1, dtype=np.int64)
                    begins = np.unique(own.values.to_numpy())
                    edge[begins] += 1
                    edge[begins + size] -= 1
                    words = [w for w, gone in zip(words, np.cumsum(edge).tolist()) if not gone]
                removed.append(counts[-1] - len(words))
                kept.append(b" ".join(words).decode())
            return {"n_words": counts, "n_removed": removed, "kept": kept}

        return cut

    unnamed = docs.select("doc_id", "text", F.lit(None).cast("array<int>").alias("starts")).where("doc_id is null")
    joined = named.join(starts, "doc_id", "left").select("doc_id", "text", "starts").union(unnamed)
    return map_texts(joined, make, "n_words bigint, n_removed bigint, kept string", read=("starts",))


def documents_without_repeated_passages(spark, tables_dir: str) -> DataFrame:
    """How many words of each document repeat earlier passages, and a digest of what is left."""
    kept = remove_repeated_passages(spark.read.parquet(table_path(tables_dir, "documents")))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
