"""Phrases whose words occur together far more often than their parts suggest.

Counting works on sorted streams.  Tasks turn texts into counted triples of
words, each filed under its first two words.  One shuffle brings equal pairs
together in order, and a single pass over the sorted stream sums up triples and
pairs as it goes, with two counts in memory.  What is frequent is a small
stream; joined in prefix order and in suffix order it gives each phrase the
counts of its parts and of the longer phrases around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts
from tidewater.llm.words import byte_class, fold_case
from tidewater.session import materialize, table_path

LEAST_COUNT = 10
# A phrase goes if a longer one around it has at least this share of its count, in percent.
COVERED_PERCENT = 50
TOP_PHRASES = 2000
SCALE = 1_000_000

PIECE_ENDS = ".,;:!?\n\v\f\r"
# Larger slices of text count more copies of a triple before the shuffle.
COUNTED_BYTES = 8 << 20
# Phrases are ranked in so many parts first, then only the best of each part.
RANKED_PARTS = 256


def _counted_triples(texts: list[bytes]) -> tuple[pa.Array, np.ndarray]:
    """All triples of words in ``texts``, joined by spaces, and their counts.

    The last two words of a piece are a triple with an empty third word.  Single
    words follow, each with a space and its own count, then a lone space with
    the number of all words.  So what comes before the last space is always the
    head whose count is wanted."""
    data = fold_case()[np.frombuffer(b"\n".join(texts), dtype=np.uint8)]
    in_word = byte_class(PIECE_ENDS + " \t")[data]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], in_word, [False]]).view(np.int8)))
    starts, ends = edges[::2], edges[1::2]
    n = len(starts)
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    words = pa.StringArray.from_buffers(n, pa.py_buffer(offsets), pa.py_buffer(data[in_word]))
    words = words.dictionary_encode()
    # Words by rank, so that sorted codes are sorted texts.
    names = words.dictionary.take(pc.sort_indices(words.dictionary))
    ranks = np.empty(len(names), dtype=np.int64)
    ranks[pc.sort_indices(words.dictionary).to_numpy()] = np.arange(len(names))
    word = ranks[words.indices.to_numpy()]
    piece = np.cumsum(~byte_class(PIECE_ENDS)[data])[starts]
    second = np.flatnonzero(piece[:-1] == piece[1:])
    pairs, pair = np.unique(word[second] * len(names) + word[second + 1], return_inverse=True)
    third = np.minimum(second + 2, n - 1)
    tail = np.where((second + 2 < n) & (piece[third] == piece[second]), word[third] + 1, 0)
    triples, times = np.unique(pair * (len(names) + 1) + tail, return_counts=True)
    heads = pc.binary_join_element_wise(names.take(pairs // max(len(names), 1)), names.take(pairs % max(len(names), 1)), " ")
    tails = pa.concat_arrays([pa.array([""], pa.string()), names])
    joined = pc.binary_join_element_wise(heads.take(triples // (len(names) + 1)), tails.take(triples % (len(names) + 1)), " ")
    single = pc.binary_join_element_wise(pa.concat_arrays([names, tails[:1]]), "", " ")
    return pa.concat_arrays([joined, single]), np.concatenate([times, np.bincount(word, minlength=len(names)), [n]])


class RunSums:
    """Sums of counts over runs of equal keys in a sorted stream that arrives in batches."""

    def __init__(self) -> None:
        self.key, self.total = None, 0

    def add(self, keys: list[pa.Array], counts: np.ndarray) -> tuple[list[pa.Array], np.ndarray]:
        """Keys and sums of all runs that have ended."""
        changes = np.zeros(len(counts) - 1, dtype=bool)
        for k in keys:
            changes |= pc.not_equal(k[1:], k[:-1]).to_numpy(zero_copy_only=False)
        begins = np.flatnonzero(np.append(True, changes))
        totals = np.add.reduceat(counts, begins)
        keys = [k.take(pa.array(begins)) for k in keys]
        if self.key is not None:
            if self.key == [k[0] for k in keys]:
                totals[0] += self.total
            else:
                keys = [pa.concat_arrays([pa.array([old.as_py()], k.type), k]) for old, k in zip(self.key, keys)]
                totals = np.append(self.total, totals)
        self.key, self.total = [k[-1] for k in keys], totals[-1]
        return [k[:-1] for k in keys], totals[:-1]

    def end(self) -> tuple[list[pa.Array], np.ndarray]:
        return [pa.array([k.as_py()], k.type) for k in self.key or []], np.array([self.total][: self.key is not None])


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """Counts of at least ``least`` per lang: columns lang, head, tail, n.

    ``head`` is one or two words; ``tail`` is a third word, or empty for the
    head's own count.  An empty head counts all words of the lang."""

    def count():
        def triples(part, texts):
            langs = part.column("language")
            found = []
            for lang in pc.unique(langs).to_pylist():
                own = np.flatnonzero(pc.equal(langs, lang).to_numpy(zero_copy_only=False))
                phrase, n = _counted_triples([texts[i] for i in own])
                found.append((pa.array([lang], pa.string()).take(pa.array(np.zeros(len(n), dtype=np.int64))), phrase, pa.array(n)))
            return dict(zip(("language", "phrase", "n"), map(pa.concat_arrays, zip(*found))))

        return triples

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heads, triples = RunSums(), RunSums()

        def frequent(lang, head, tail, sums, wanted):
            batch = pa.RecordBatch.from_arrays([lang, head, tail, pa.array(sums, pa.int64())], ["lang", "head", "tail", "n"])
            return batch.filter(pa.array(wanted))

        def sums_of(done):
            """Frequent triples among those that ended, and heads that ended with them."""
            (lang, phrase), sums = done
            words = pc.split_pattern(phrase, " ", max_splits=1, reverse=True).flatten()
            head, tail = words.take(pa.array(np.arange(0, len(words), 2))), words.take(pa.array(np.arange(1, len(words), 2)))
            yield frequent(lang, head, tail, sums, (sums >= least) & pc.not_equal(tail, "").to_numpy(zero_copy_only=False))
            for (lang, head), sums in [heads.add([lang, head], sums)] if len(sums) else []:
                none = pa.array([""] * len(sums), pa.string())
                yield frequent(lang, head, none, sums, (sums >= least) | pc.equal(head, "").to_numpy(zero_copy_only=False))

        for batch in batches:
            if batch.num_rows:
                yield from sums_of(triples.add(batch.columns[:2], batch.column(2).to_numpy()))
        if triples.key:
            yield from sums_of(triples.end())
            (lang, head), sums = heads.end()
            yield frequent(lang, head, pa.array([""]), sums, (sums >= least) | (head[0].as_py() == ""))

    texts = docs.select(F.coalesce("lang", F.lit("und")).alias("language"), "text")
    counted = map_texts(texts, count, "phrase string, n bigint", keep=("language",), slice_bytes=COUNTED_BYTES)
    stream = counted.repartition("language", F.substring_index("phrase", " ", 2)).sortWithinPartitions("language", "phrase")
    return stream.mapInArrow(add_up, "lang string, head string, tail string, n bigint")


def _score(a: str, left: str, right: str):
    """How much more often a phrase occurs than its parts suggest, exact beyond 64 bits."""
    whole = lambda c: f"cast({c} as decimal(18, 0))"
    return F.expr(f"({whole(a)} * {whole(a)} * {SCALE}) div ({whole(left)} * {whole(right)})")


def score_phrases(counts: DataFrame) -> DataFrame:
    """Phrases of two and three words with the counts and score of their weakest cut: lang, phrase, a, l, r, score.

    Phrases that mostly occur inside a longer one are left out."""
    single = F.instr("head", " ") == 0
    ones = counts.where((F.col("tail") == "") & single & (F.col("head") != "")).select("lang", F.col("head").alias("word"), "n")
    twos = counts.where((F.col("tail") == "") & ~single).select("lang", F.col("head").alias("pair"), F.col("n").alias("a"))
    first, last = F.substring_index("head", " ", 1), F.substring_index("head", " ", -1)
    threes = counts.where("tail != ''").select(
        "lang", F.col("head").alias("prefix"), first.alias("first"), F.concat_ws(" ", last, "tail").alias("suffix"), "tail", F.col("n").alias("a")
    )

    def with_count(phrases: DataFrame, part: str, parts: DataFrame, name: str) -> DataFrame:
        """Merge-join two streams in the order of ``part``."""
        stream = parts.toDF("lang", part, name)
        return phrases.join(stream.hint("merge"), ["lang", part])

    words = F.substring_index("pair", " ", 1).alias("first"), F.substring_index("pair", " ", -1).alias("tail")
    pairs = with_count(with_count(twos.select("*", *words), "first", ones, "l"), "tail", ones, "r")
    for side in ("prefix", "suffix"):
        longer = threes.groupBy("lang", F.col(side).alias("pair")).agg(F.max("a").alias(side))
        pairs = pairs.join(longer.hint("merge"), ["lang", "pair"], "left")
    inside = F.coalesce(F.greatest("prefix", "suffix"), F.lit(0))
    pairs = pairs.where(100 * inside < COVERED_PERCENT * F.col("a"))

    triples = with_count(with_count(threes, "prefix", twos, "l2"), "tail", ones, "r2")
    triples = with_count(with_count(triples, "suffix", twos, "r1"), "first", ones, "l1")
    triples = triples.select("*", _score("a", "l1", "r1").alias("s1"), _score("a", "l2", "r2").alias("s2"))
    cut = lambda name: F.when(F.col("s1") <= F.col("s2"), F.col(f"{name}1")).otherwise(F.col(f"{name}2")).alias(name)
    return pairs.select("lang", F.col("pair").alias("phrase"), "a", "l", "r", _score("a", "l", "r").alias("score")).union(
        triples.select("lang", F.concat_ws(" ", "prefix", "tail"), "a", cut("l"), cut("r"), F.least("s1", "s2"))
    )


def top_phrases(docs: DataFrame, top: int = TOP_PHRASES, least: int = LEAST_COUNT) -> DataFrame:
    """The ``top`` phrases of each lang by score: lang, rank, phrase, a, l, r, n, score.

    Texts are split into pieces at ``.,;:!?`` and line ends, and pieces into words
    at spaces and tabs; A-Z count as a-z.  ``a`` is the phrase's count (at least
    ``least``), ``l`` and ``r`` those of its two parts, ``n`` all words of the
    lang.  A null lang is ``und``; null texts have no words; repeated rows count
    again; other columns are not read.  Equal scores stand by count, then text."""
    counts = materialize(phrase_counts(docs, least))
    best = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    part = F.pmod(F.xxhash64("phrase"), F.lit(RANKED_PARTS))
    scored = score_phrases(counts).withColumn("rank", F.row_number().over(Window.partitionBy("lang", part).orderBy(*best)))
    ranked = scored.where(F.col("rank") <= top).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)))
    words = counts.where("head = ''").groupBy("lang").agg(F.sum("n").alias("n"))
    found = ranked.where(F.col("rank") <= top).join(words, "lang")
    return found.select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark, tables_dir: str) -> DataFrame:
    """Phrases that characterise the documents of each language."""
    return top_phrases(spark.read.parquet(table_path(tables_dir, "documents")))
