"""Packing tokenised documents into training sequences of fixed length.

Online best fit in bounded space: a fixed number of sequences is open at a
time, and a bitset marks which amounts of free space they have.  A piece goes
to the open sequence with the least free space that holds it, found with two
bit operations; when too many are open, the fullest is closed.  Every task
packs its own documents, so there is no shuffle.
"""

from __future__ import annotations

import zlib

import numpy as np
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewater.llm.texts import map_texts, tokenizer_file
from tidewater.llm.token_counts import CACHE_PIECE_LENGTH, CACHE_PIECES, byte_symbols, piece_splitter
from tidewater.session import table_path

# Sequence numbers of one task; the task's partition number stands above them.
SEQUENCES_PER_TASK = 1 << 36


class OpenBins:
    """At most ``limit`` open bins of ``capacity``, found by their free space."""

    def __init__(self, capacity: int, limit: int) -> None:
        self.capacity, self.limit = capacity, limit
        self.by_space: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.spaces = 0  # bit s is set while an open bin has s free
        self.open = self.made = 0

    def _take(self, space: int) -> int:
        bins = self.by_space[space]
        number = bins.pop()
        if not bins:
            self.spaces ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """Bin number and offset for a piece of ``length``."""
        fitting = self.spaces >> length
        if fitting:
            space = length + (fitting & -fitting).bit_length() - 1
            number = self._take(space)
        else:
            space, number = self.capacity, self.made
            self.made += 1
        if rest := space - length:
            if self.open == self.limit:
                self._take((self.spaces & -self.spaces).bit_length() - 1)  # the fullest closes
            self.by_space[rest].append(number)
            self.spaces |= 1 << rest
            self.open += 1
        return number, self.capacity - space


class PieceIds(dict):
    """Token ids of each piece as little-endian 32-bit integers, looked up when first asked for."""

    def __init__(self, tokenizer) -> None:
        self.tokenize, self.symbols = tokenizer.model.tokenize, byte_symbols()

    def __missing__(self, piece: str) -> bytes:
        tokens = self.tokenize("".join([self.symbols[b] for b in piece.encode()]))
        ids = b"".join([t.id.to_bytes(4, "little") for t in tokens])
        if len(piece) <= CACHE_PIECE_LENGTH:
            if len(self) >= CACHE_PIECES:
                self.clear()
            self[piece] = ids
        return ids


class TokenIds:
    """Token ids of a text, as :class:`PieceIds` gives them; special strings inside it are their own token."""

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_str(tokenizer_json)
        self.ids, self.pieces = PieceIds(tokenizer), piece_splitter()
        self.special = {t.content: i.to_bytes(4, "little") for i, t in tokenizer.get_added_tokens_decoder().items()}
        self.split = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")").split if self.special else None

    def __call__(self, text: str) -> bytes:
        parts = self.split(text) if self.split else [text]
        return b"".join(
            self.special[part] if i % 2 else b"".join(map(self.ids.__getitem__, self.pieces(part))) for i, part in enumerate(parts)
        )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = 2048,
    end_id: int = 0,
    open_bins: int = 4096,
    with_ids: bool = False,
    text: str = "text",
) -> DataFrame:
    """Pieces of the tokenised documents and their places in sequences.

    A document is its text's token ids followed by ``end_id``; a null or empty
    text is that one id.  A document longer than ``capacity`` is cut into full
    sequences, and what is left over is its first piece; others stay whole.
    Returns doc_id, piece (from 0), start (ids of the document before it),
    length, ids_crc32, sequence_id, offset, and with ``with_ids`` the ids as
    little-endian unsigned 32-bit integers.  Repeated rows are packed each; null ids are kept;
    other columns are not read.  Sequence numbers are unique, not consecutive."""
    with open(tokenizer_path, encoding="utf-8") as file:
        tokenizer = docs.sparkSession.sparkContext.broadcast(file.read())
    end = int(end_id).to_bytes(4, "little")

    def make():
        encode, bins = TokenIds(tokenizer.value), OpenBins(capacity, open_bins)
        base = TaskContext.get().partitionId() * SEQUENCES_PER_TASK

        def pack(part, texts):
            cut = []
            for row, ids in enumerate(encode(t.decode()) + end for t in texts):
                n = len(ids) // 4
                edges = [0, *range(n % capacity or capacity, n + 1, capacity)]
                cut += [(row, i, a, b - a, ids[4 * a : 4 * b]) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
            places = {}
            for at in sorted(range(len(cut)), key=lambda at: -cut[at][3]):  # long pieces of a slice first: fewer gaps
                places[at] = bins.place(cut[at][3])
            rows, numbers, starts, lengths, ids = zip(*cut)
            out = {
                "doc_id": part.column("doc_id").take(np.array(rows)),
                "piece": numbers,
                "start": starts,
                "length": lengths,
                "ids_crc32": list(map(zlib.crc32, ids)),
                "sequence_id": [base + places[at][0] for at in range(len(cut))],
                "offset": [places[at][1] for at in range(len(cut))],
            }
            return {**out, "ids": ids} if with_ids else out

        return pack

    fields = "piece int, start bigint, length bigint, ids_crc32 bigint, sequence_id bigint, offset bigint"
    return map_texts(docs, make, fields + ", ids binary" * with_ids, text=text)


def packed_training_sequences(spark, tables_dir: str) -> DataFrame:
    """Every document placed in training sequences of 2048 tokens, with little padding."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))
