"""Removing long byte strings that occur more than once, by sorted suffixes.

A string of 400 bytes can only repeat where its *anchor* does: the string of 300
bytes inside it with the smallest hash, which is the same for every occurrence.
Neighbouring strings mostly share an anchor, so one row per run of them is
shuffled.  Runs whose anchor is unique are out, and runs with the same text all
through repeat as a whole.  What is left are anchors with different
surroundings, the edges of repeated passages.

One copy of each surrounding is read, and those of one anchor are sorted twice:
by the text after the anchor and by the text before it, read backwards
(:mod:`tidewater.llm.suffix_order`).  Neighbours in the two orders tell how far
each repeats to either side.  An anchor with very many different surroundings is
not sorted in one task; its strings of full length are counted one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.suffix_order import sort_suffixes
from tidewater.llm.texts import SMALL_SLICE_BYTES, map_texts
from tidewater.llm.words import RollingHash
from tidewater.session import materialize, table_path

STRING_BYTES = 400
# Surroundings of one anchor that one task sorts; anchors with more are split.
SORTED_TOGETHER = 256
# Long texts are searched in pieces of this size, which bounds the memory of a task.
PIECE_BYTES = SMALL_SLICE_BYTES
_PLACE_BITS = np.uint64(22)  # enough for a place in a piece


def anchor_bytes(size: int) -> int:
    return size - size // 4


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each ``width`` consecutive values, from running minima of blocks."""
    n = len(values) - width + 1
    blocks = np.full(-(-len(values) // width) * width, np.iinfo(values.dtype).max, dtype=values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    behind = np.minimum.accumulate(blocks, axis=1).ravel()
    return np.minimum(ahead[:n], behind[width - 1 : width - 1 + n])


def anchor_runs(hasher: RollingHash, data: np.ndarray, fits: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Runs of starts (those flagged in ``fits``) of ``size``-byte strings that share an anchor.

    Returns the hash of each run's anchor and of its whole text, its first start,
    its number of starts, and how far the anchor lies behind the first start."""
    inner = anchor_bytes(size)
    places = np.arange(len(data) - inner + 1)
    hashes = hasher.ranges(data, places, places + inner)
    # Ties go to the first place, so that periodic text has one anchor per string too.
    smallest = sliding_minimum((hashes >> _PLACE_BITS << _PLACE_BITS) | places.astype(np.uint64), size - inner + 1)
    starts = np.flatnonzero(fits)
    anchors = (smallest[starts] & np.uint64((1 << int(_PLACE_BITS)) - 1)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchors[1:] != anchors[:-1]) | (starts[1:] != starts[:-1] + 1)]))
    first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1]
    return hashes[anchors[new]], hasher.ranges(data, first, last + size), first, last - first + 1, anchors[new] - first


def _runs(texts: DataFrame, size: int) -> DataFrame:
    """Per row of ``texts`` (key, text), its runs of string starts with the same anchor."""

    def make():
        hasher = RollingHash(256)

        def find(part, texts):
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
            ends = np.cumsum(lengths)
            found = [[np.zeros(0, dtype=np.uint64)] * 2 + [np.zeros(0, dtype=np.int64)] * 3]
            for begin in range(0, len(data) - size + 1, PIECE_BYTES):
                piece = data[begin : begin + PIECE_BYTES + size - 1]
                # No string may cross the end of its text.
                n = len(piece) - size + 1
                crossing = np.zeros(n + 1, dtype=np.int64)
                np.add.at(crossing, np.clip(ends - size + 1 - begin, 0, n), 1)
                np.add.at(crossing, np.clip(ends - begin, 0, n), -1)
                fits = np.cumsum(crossing[:-1]) == 0
                if fits.any():
                    anchor, whole, first, count, at = anchor_runs(hasher, piece, fits, size)
                    found.append([anchor, whole, first + begin, count, at])
            anchor, whole, first, count, at = map(np.concatenate, zip(*found))
            owner = np.searchsorted(ends, first, side="right")
            return {
                "key": part.column("key").take(pa.array(owner)),
                "anchor": anchor.view(np.int64),
                "whole": whole.view(np.int64),
                "first": first - (ends - lengths)[owner],
                "count": count,
                "at": at,
            }

        return find

    return map_texts(texts, make, "anchor bigint, whole bigint, first int, count int, at int", keep=("key",), slice_bytes=PIECE_BYTES)


def _surroundings(texts: DataFrame, places: DataFrame, size: int) -> DataFrame:
    """The text of each of ``places`` (key, anchor, first, count, at)."""
    lists = places.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "count", "at")).alias("places"))

    def make():
        def read(part, texts):
            column = part.column("places")
            owner = np.repeat(np.arange(len(texts)), np.diff(column.offsets.to_numpy()))
            anchor, first, count, at = (column.flatten().field(i) for i in range(4))
            ends = first.to_numpy() + count.to_numpy() + size - 1
            around = [texts[o][a:b] for o, a, b in zip(owner.tolist(), first.to_pylist(), ends.tolist())]
            return {"key": part.column("key").take(pa.array(owner)), "anchor": anchor, "first": first, "at": at, "around": around}

        return read

    # doc_id is read only to let Spark shuffle the texts once for all joins.
    joined = texts.join(lists.hint("shuffle_hash"), "key")
    return map_texts(joined, make, "anchor bigint, first int, at int, around binary", keep=("key",), read=("places", "doc_id"), slice_bytes=PIECE_BYTES)


def repeated_in_group(around: list[bytes], at: list[int], size: int) -> list[tuple[int, int, int]]:
    """Where strings of ``size`` bytes repeat among texts with a common anchor.

    ``at`` is the anchor's place in each text.  Returns (text, first start, last
    start) triples, which may overlap."""
    inner = anchor_bytes(size)
    after, shared_after = sort_suffixes([t[a + inner :] for t, a in zip(around, at)])
    before, shared_before = sort_suffixes([t[:a][::-1] for t, a in zip(around, at)])
    rank = {i: r for r, i in enumerate(before)}
    found = []
    # Texts that share ``right`` bytes after the anchor stand together in the first
    # order.  Joined from the longest share down, each such set is put in the
    # second order, where the neighbours of a text share most before the anchor.
    sets = {k: (k, [rank[i]]) for k, i in enumerate(after)}  # by last place: first place and ranks
    last = list(range(len(after)))  # last place of the set that begins here
    for k in sorted(range(1, len(after)), key=shared_after.__getitem__, reverse=True):
        begin, left = sets.pop(k - 1)
        end = last[k]
        ranks = sorted(left + sets.pop(end)[1])
        sets[end], last[begin] = (begin, ranks), end
        right = shared_after[k]
        for a, b in zip(ranks, ranks[1:]):
            share = min(shared_before[a + 1 : b + 1])
            if share + inner + right >= size:
                # A string that starts x bytes before the anchor needs x shared bytes before and the rest after it.
                least = max(0, size - inner - right)
                found += [(i, at[i] - share, at[i] - least) for i in (before[a], before[b])]
    return found


def _sorted_repeats(surroundings: DataFrame, size: int) -> DataFrame:
    """Starts of repeated strings, from the surroundings of each anchor sorted in one task."""
    groups = surroundings.groupBy("anchor").agg(F.collect_list(F.struct("key", "first", "at", "around")).alias("members"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for members in batch.column(0).to_pylist():
                for i, a, b in repeated_in_group([m["around"] for m in members], [m["at"] for m in members], size):
                    rows.append((members[i]["key"], members[i]["first"] + a, members[i]["first"] + b))
            keys, first, last = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), pa.array(first, pa.int32()), pa.array(last, pa.int32())], ["key", "first", "last"]
            )

    return groups.select("members").mapInArrow(run, "key bigint, first int, last int")


def _counted_repeats(surroundings: DataFrame, size: int) -> DataFrame:
    """Starts of repeated strings, each string counted on its own."""

    def make():
        hasher = RollingHash(256)

        def cut(part, texts):
            counts = np.fromiter((len(t) - size + 1 for t in texts), dtype=np.int64, count=len(texts))
            owner = np.repeat(np.arange(len(texts)), counts)
            inside = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
            data = np.frombuffer(b"".join(texts), dtype=np.uint8)
            starts = inside + owner * (size - 1) + np.repeat(np.cumsum(counts) - counts, counts)
            return {
                "key": part.column("key").take(pa.array(owner)),
                "string": hasher.ranges(data, starts, starts + size).view(np.int64),
                "start": part.column("first").to_numpy()[owner] + inside,
            }

        return cut

    strings = map_texts(
        surroundings, make, "string bigint, start int", keep=("key",), text="around", read=("first",), slice_bytes=PIECE_BYTES
    )
    again = strings.groupBy("string").agg(F.count("*").alias("times")).where("times > 1").select("string")
    return strings.join(again, "string").select("key", F.col("start").alias("first"), F.col("start").alias("last"))


def _repeats(texts: DataFrame, size: int, together: int) -> DataFrame:
    """Per key, the ranges of starts (first to last) of strings that also start elsewhere."""
    runs = _runs(texts, size)
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("times"), (F.min("whole") != F.max("whole")).alias("mixed")
    )
    again = materialize(runs.join(materialize(anchors.where("times > 1").drop("times")), "anchor"))
    mixed = again.where("mixed")
    wholes = materialize(
        mixed.groupBy("anchor", "whole").agg(
            F.count("*").alias("times"), F.min(F.struct("key", "first", "count", "at")).alias("place")
        )
    )
    kinds = wholes.groupBy("anchor").agg(F.count("*").alias("kinds"))
    places = wholes.join(kinds, "anchor").select("anchor", "place.*", "kinds")
    alike = mixed.join(wholes.where("times > 1").select("anchor", "whole"), ["anchor", "whole"])
    last = (F.col("first") + F.col("count") - 1).alias("last")
    return (
        again.where("not mixed").select("key", "first", last)
        .union(alike.select("key", "first", last))
        .union(_sorted_repeats(_surroundings(texts, places.where(F.col("kinds") <= together), size), size))
        .union(_counted_repeats(_surroundings(texts, places.where(F.col("kinds") > together), size), size))
    )


def remove_repeated_bytes(docs: DataFrame, size: int = STRING_BYTES, together: int = SORTED_TOGETHER) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes, ``spans`` (start and end of each removed run) and ``kept``, the bytes left.

    A byte goes if it lies in a string of ``size`` bytes that also starts
    anywhere else, in the same text or another; strings are judged on the input,
    not on what is left, and never cross texts.  Texts are UTF-8 bytes and may be
    cut inside a character.  Every row counts as a text of its own, also rows
    that repeat another one or have no id; null texts are empty; other columns
    are not read.  Strings compare by 64-bit hashes or byte by byte."""
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("key"))
    ranges = _repeats(texts, size, together).groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges"))

    def make():
        def cut(part, texts):
            spans, kept = [], []
            for text, own in zip(texts, part.column("ranges")):
                gone, left, at = [], [], 0
                if own.is_valid:
                    first, last = (own.values.field(i).to_numpy() for i in range(2))
                    order = np.argsort(first, kind="stable")
                    first, end = first[order], np.maximum.accumulate(last[order] + size)
                    new = np.flatnonzero(np.append(True, first[1:] > end[:-1]))
                    gone = list(zip(first[new].tolist(), end[np.append(new[1:], len(end)) - 1].tolist()))
                for a, b in gone:
                    left.append(text[at:a])
                    at = b
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b"".join([*left, text[at:]]))
            return {"n_bytes": [len(t) for t in texts], "spans": spans, "kept": kept}

        return cut

    joined = texts.join(ranges.hint("shuffle_hash"), "key", "left")
    fields = "n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
    return map_texts(joined, make, fields, read=("ranges", "key"), slice_bytes=PIECE_BYTES)


def documents_without_repeated_bytes(spark, tables_dir: str) -> DataFrame:
    """How many bytes of each document lie in strings that occur elsewhere too, and a digest of what is left."""
    cut = remove_repeated_bytes(spark.read.parquet(table_path(tables_dir, "documents")))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select(
        "doc_id",
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )
