"""Token counts of whole texts under a byte-level BPE vocabulary.

A text is cut into pieces by the tokenizer's split pattern, and each piece is
merged as byte-pair encoding prescribes: its byte symbols form a linked list,
a heap holds the adjacent pairs that have a merge rule, and the pair of lowest
rank is merged until none is left.  The count is the number of symbols less the
number of merges, so no token identifiers are made.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Callable

import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.texts import map_texts, tokenizer_file
from tidewater.session import table_path

# The split pattern of byte-level BPE vocabularies.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# The same for ASCII texts, where the standard library's faster engine will do.
ASCII_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?[A-Za-z]+| ?[0-9]+| ?[^\t-\r A-Za-z0-9]+|[\t-\r ]+(?![^\t-\r ])|[\t-\r ]+"
)
# Pieces remembered by one task with their counts; only pieces up to this length are.
CACHE_PIECES = 500_000
CACHE_PIECE_LENGTH = 40


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte in vocabulary files:
    itself for visible Latin-1 characters, else the next free one from U+0100."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(0x100, 0x200))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def piece_splitter() -> Callable[[str], list[str]]:
    """Function that cuts a text into the pieces that are merged on their own."""
    any_text, ascii_text = regex.compile(SPLIT_PATTERN).findall, re.compile(ASCII_SPLIT_PATTERN).findall
    return lambda text: ascii_text(text) if text.isascii() else any_text(text)


def merge_ranks(tokenizer: dict) -> dict[tuple[str, str], int]:
    """Rank of each merge rule of a tokenizer file's BPE model."""
    rules = tokenizer["model"]["merges"]
    return {tuple(r.split(" ") if isinstance(r, str) else r): rank for rank, r in enumerate(rules)}


def count_merged(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Number of symbols left after all merges (see the module's text)."""
    n = len(symbols)
    after, before = list(range(1, n + 1)), list(range(-1, n - 1))
    heap = [(ranks[pair], i, pair) for i, pair in enumerate(zip(symbols, symbols[1:])) if pair in ranks]
    heapq.heapify(heap)
    symbols, left = symbols.copy(), n
    while heap:
        _, i, pair = heapq.heappop(heap)
        j = after[i]
        if j >= n or symbols[i] != pair[0] or symbols[j] != pair[1]:
            continue  # one of the two has been merged since
        symbols[i], symbols[j] = pair[0] + pair[1], ""
        left -= 1
        after[i] = k = after[j]
        if k < n:
            before[k] = i
            if (pair := (symbols[i], symbols[k])) in ranks:
                heapq.heappush(heap, (ranks[pair], i, pair))
        if (h := before[i]) >= 0 and (pair := (symbols[h], symbols[i])) in ranks:
            heapq.heappush(heap, (ranks[pair], h, pair))
    return left


class PieceCounts(dict):
    """Token count of each piece, computed when first asked for."""

    def __init__(self, ranks: dict[tuple[str, str], int]) -> None:
        self.ranks, self.symbols = ranks, byte_symbols()

    def __missing__(self, piece: str) -> int:
        count = count_merged([self.symbols[b] for b in piece.encode()], self.ranks)
        if len(piece) <= CACHE_PIECE_LENGTH:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = count
        return count


class TokenCounter:
    """Counts the tokens of a text; special strings inside it count as one token each."""

    def __init__(self, tokenizer: dict) -> None:
        self.counts = PieceCounts(merge_ranks(tokenizer))
        self.pieces = piece_splitter()
        special = [regex.escape(t["content"]) for t in tokenizer.get("added_tokens", [])]
        self.special = regex.compile("|".join(special)) if special else None

    def __call__(self, text: str) -> int:
        parts = self.special.split(text) if self.special else [text]
        return len(parts) - 1 + sum(sum(map(self.counts.__getitem__, self.pieces(p))) for p in parts)


def count_tokens(docs: DataFrame, tokenizer_path: str, text: str = "text", limit: int = 512) -> DataFrame:
    """Per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, over_limit.

    Whole texts are counted, without begin, end or padding tokens.  A null text
    counts as empty: 0 bytes, 0 tokens.  Repeated rows are counted each; null
    ids are kept; other columns are not read.  The tokenizer file is read on
    the driver and broadcast (its size is fixed by the vocabulary)."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(json.load(file))

    def make():
        count = TokenCounter(tokenizer.value)

        def counts(_, texts):
            return {"n_bytes": list(map(len, texts)), "n_tokens": [count(t.decode()) for t in texts]}

        return counts

    counted = map_texts(docs, make, "n_bytes bigint, n_tokens bigint", text=text)
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)


def document_token_counts(spark, tables_dir: str) -> DataFrame:
    """Token count of every document, to budget training data and find texts over the context length."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return count_tokens(docs, tokenizer_file("byte_bpe_50k.json"))
