"""Finding benchmark passages in documents, so that models are not trained on their tests.

Test questions and answers become sequences of numbered lower-case words.  One
Aho-Corasick automaton over those numbers scans every document once.  It holds
each benchmark text in blocks of half a window, so it grows with the benchmark
and not with the number of its windows: any window contains a whole block.
Where a block is found, the windows around it are looked up among those of the
benchmark.  Hits are mapped back to words and characters of the original text.
"""

from __future__ import annotations

from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import free_name, map_texts, text_slices
from tidewater.llm.words import LETTERS_DIGITS, WordHasher, join_windows
from tidewater.session import table_path

WINDOW_WORDS = 10
# Benchmark text sent to every worker at once (about 30 bytes of memory each).  Beyond it, documents are scanned
# again for each further part, with the same results.
AUTOMATON_TEXT_BYTES = 16 << 20


class PassageFinder:
    """Finds the windows of benchmark texts (columns item_id and text) in documents.

    A text of fewer words than a window is one window.  Words and windows
    compare by 64-bit hashes."""

    def __init__(self, items: pa.Table, size: int = WINDOW_WORDS) -> None:
        self.size, self.block = size, (size + 1) // 2
        self.hasher = WordHasher(LETTERS_DIGITS, fold=True)
        self.ids = items.column("item_id").to_pylist()
        own = [self.hasher.words(texts) for _, texts in text_slices(iter(items.to_batches()))]
        hashes = np.concatenate([np.zeros(0, dtype=np.uint64), *(w.hashes for w in own)])
        counts = np.concatenate([np.zeros(0, dtype=np.int64), *(w.counts for w in own)])
        self.vocabulary = np.unique(hashes)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE)
        # Short texts are found whole: their length and the numbers of their items.
        self.short: list[tuple[int, list[int]]] = []
        numbers, end = self._numbers(hashes), 0
        for item, n in enumerate(counts.tolist()):
            begin, end = end, end + n
            if n >= size:
                for at in range(begin, end - self.block + 1, self.block):
                    block = tuple(numbers[at : at + self.block].tolist())
                    if block not in self.automaton:
                        self.automaton.add_word(block, 0)
            elif n:
                whole = tuple(numbers[begin:end].tolist())
                number = self.automaton.get(whole, 0)
                if not number:
                    self.short.append((n, []))
                    number = len(self.short)
                    self.automaton.add_word(whole, number)
                self.short[number - 1][1].append(item)
        if len(self.automaton):
            self.automaton.make_automaton()
        left = np.repeat(np.cumsum(counts), counts) - np.arange(len(hashes))
        windows, owners = join_windows(hashes, size)[left >= size], np.repeat(np.arange(len(counts)), counts)[left >= size]
        order = np.argsort(windows)
        self.windows, self.owners = windows[order], owners[order]

    def _numbers(self, hashes: np.ndarray) -> np.ndarray:
        """Each word's number in the benchmark's vocabulary, from 1; 0 for other words."""
        at = np.searchsorted(self.vocabulary, hashes)
        known = np.append(self.vocabulary, np.uint64(0))[at] == hashes
        return np.where(known & (at < len(self.vocabulary)), at + 1, 0)

    def _search(self, numbers: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, set]:
        """Numbers of the hit words of one document, and the items found."""
        n, items, blocks = len(numbers), set(), []
        edge = np.zeros(n + 1, dtype=np.int64)
        for last, number in self.automaton.iter(tuple(numbers.tolist())) if n and len(self.automaton) else ():
            length, owners = self.short[number - 1] if number else (self.block, ())
            if number:
                edge[last + 1 - length] += 1
                edge[last + 1] -= 1
                items.update(owners)
            if length == self.block:
                blocks.append(last + 1 - length)
        if blocks:
            around = np.unique(np.subtract.outer(np.array(blocks), np.arange(self.size - self.block + 1)))
            around = around[(around >= 0) & (around <= n - self.size)]
            windows = join_windows(hashes, self.size)[around]
            low, high = (np.searchsorted(self.windows, windows, side=side) for side in ("left", "right"))
            found = around[low < high]
            edge[found] += 1
            edge[found + self.size] -= 1
            for a, b in set(zip(low.tolist(), high.tolist())):
                items.update(self.owners[a:b].tolist())
        return np.flatnonzero(np.cumsum(edge)[:n] > 0), items

    def __call__(self, texts: list[bytes]) -> list[tuple[int, list[tuple[int, int, int]], set]]:
        """Per text: word count, (word number, start, end) of every hit word, and the item_ids found."""
        words = self.hasher.words(texts)
        numbers, results, begin = self._numbers(words.hashes), [], 0
        for text, a, b in zip(texts, words.first[:-1].tolist(), words.first[1:].tolist()):
            hit, items = self._search(numbers[a:b], words.hashes[a:b])
            spans = []
            if len(hit):
                # Characters before each byte: UTF-8 bytes 0x80 to 0xBF continue one.
                leads = (np.frombuffer(text, dtype=np.uint8) & 0xC0) != 0x80
                before = np.concatenate([[0], np.cumsum(leads)])
                starts, ends = (before[edges[a:b][hit] - begin] for edges in (words.starts, words.ends))
                spans = list(zip(hit.tolist(), starts.tolist(), ends.tolist()))
            results.append((b - a, spans, {self.ids[i] for i in items} - {None}))
            begin += len(text) + 1
        return results


@lru_cache(maxsize=1)
def _worker_finder(items: Broadcast, size: int) -> PassageFinder:
    """The finder of a Python worker, which its later tasks use again."""
    return PassageFinder(items.value, size)


def _finder(docs: DataFrame, benchmark: DataFrame, part: int, parts: int, size: int):
    """Task-side maker of a finder for one part of the benchmark's texts."""
    own = benchmark.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == part)
    items = docs.sparkSession.sparkContext.broadcast(own.where("text is not null").select("item_id", "text").toArrow())
    return lambda: _worker_finder(items, size)


def _parts(benchmark: DataFrame) -> int:
    """Number of automata that hold the benchmark within the size bound."""
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return 1 + total // AUTOMATON_TEXT_BYTES


def find_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS, text: str = "text") -> DataFrame:
    """Per row of ``docs``: doc_id, n_words, hits and items.

    ``hits`` lists the words inside any occurrence of a window of ``size``
    consecutive words of a benchmark text (a shorter text is one window), with
    their number and character range; ``items`` lists the item_ids found.  Null
    texts have no words; benchmark rows without a text are skipped, those without
    an id give hits but no item, and rows of one item_id count together.  Ids of
    documents may repeat or be missing.  Other columns are not read."""
    item = benchmark.schema["item_id"].dataType.simpleString()
    fields = f"n_words bigint, hits array<struct<word:int,start:int,end:int>>, items array<{item}>"
    parts, scans = _parts(benchmark), []
    # What is found depends on the text alone, so its digest and the id tell which results belong to a row.
    keep = ("doc_id",)
    if parts > 1:
        docs, keep = docs.select("doc_id", text, F.sha2(text, 256).alias("_digest")), ("doc_id", "_digest")
    for part in range(parts):
        finder = _finder(docs, benchmark, part, parts, size)

        def make(finder=finder):
            find = finder()

            def scan(_, texts):
                counts, hits, items = zip(*find(texts))
                hits = [[dict(zip(("word", "start", "end"), h)) for h in own] for own in hits]
                return {"n_words": counts, "hits": hits, "items": [sorted(i) for i in items]}

            return scan

        scans.append(map_texts(docs, make, fields, keep, text))
    if parts == 1:
        return scans[0]
    together = scans[0].withColumn("_part", F.lit(0))
    for part, scan in enumerate(scans[1:], 1):
        together = together.unionByName(scan.withColumn("_part", F.lit(part)))
    together = together.where(F.size("hits") > 0).dropDuplicates(["doc_id", "_digest", "_part"])
    merged = [F.array_sort(F.array_distinct(F.flatten(F.collect_list(c)))).alias(c) for c in ("hits", "items")]
    found = together.groupBy(F.col("doc_id").alias("_id"), F.col("_digest").alias("_found")).agg(*merged)
    rows = scans[0].select("doc_id", "_digest", "n_words")
    joined = rows.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_digest") == F.col("_found")), "left")
    return joined.select("doc_id", "n_words", *(F.coalesce(c, F.array().cast(found.schema[c].dataType)).alias(c) for c in ("hits", "items")))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark passage, unchanged."""
    parts = _parts(benchmark)
    for part in range(parts):
        finder, flag = _finder(docs, benchmark, part, parts, size), free_name(docs, "contaminated")

        def make(finder=finder, flag=flag):
            find = finder()
            return lambda _, texts: {flag: [bool(hits) for _, hits, _ in find(texts)]}

        docs = map_texts(docs, make, f"`{flag}` boolean", keep=tuple(docs.columns)).where(f"not `{flag}`").drop(flag)
    return docs


def documents_with_benchmark_passages(spark, tables_dir: str) -> DataFrame:
    """How many words of each document repeat benchmark passages, and a digest of the items found."""
    docs, benchmark = (spark.read.parquet(table_path(tables_dir, t)) for t in ("documents", "benchmark"))
    names = F.concat_ws(",", F.array_sort(F.transform("items", lambda i: i.cast("string"))))
    return find_passages(docs, benchmark).select(
        "doc_id",
        "n_words",
        F.size("hits").cast("bigint").alias("n_hit"),
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(names, 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"),
    )
