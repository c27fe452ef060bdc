"""Words of whole texts as arrays: positions and 64-bit hashes of every word and word window.

A batch of texts is joined into one byte string and handled with numpy, so the
cost per byte is a few array operations whatever the texts look like.  The word
classes used here split only at ASCII bytes, and every byte of a longer UTF-8
character is at least 0x80, so working on bytes gives the same words as working
on characters.
"""

from __future__ import annotations

import numpy as np

from tidewater.llm.texts import SLICE_BYTES

_SEED = 0x5EED0F
_BASE = 0x9E3779B97F4A7C15


def byte_class(separators: str) -> np.ndarray:
    """Table of 256 flags: False for the given ASCII separators, else True."""
    flags = np.ones(256, dtype=bool)
    flags[list(separators.encode("ascii"))] = False
    return flags


# A run of anything but space, tab, line feed, vertical tab, form feed, carriage return.
NOT_SPACE = byte_class(" \t\n\v\f\r")
# ASCII letters and digits, and every character beyond ASCII.
LETTERS_DIGITS = byte_class("".join(chr(i) for i in range(128) if not chr(i).isalnum()))


def fold_case() -> np.ndarray:
    """Byte table that lower-cases A-Z only."""
    table = np.arange(256, dtype=np.uint8)
    table[65:91] += 32
    return table


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class RollingHash:
    """Position-independent 64-bit hashes of ranges of an array of symbols.

    Each symbol gets a random value; a range's hash is the polynomial of its
    values in an odd base modulo 2**64, read off one running sum."""

    def __init__(self, symbols: int, values: np.ndarray | None = None) -> None:
        rng = np.random.default_rng(_SEED)
        self.values = rng.integers(1, 1 << 63, size=symbols, dtype=np.uint64) if values is None else values
        self.powers = np.ones(1, dtype=np.uint64)
        self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, n: int) -> None:
        size = max(n, min(2 * len(self.powers), SLICE_BYTES + (SLICE_BYTES >> 2)))
        for name, base in (("powers", _BASE), ("inverses", pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            setattr(self, name, np.cumprod(steps, dtype=np.uint64))

    def ranges(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if len(data) + 1 > len(self.powers):
            self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return mix((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


class WordHasher:
    """Splits texts into words and hashes them; A-Z count as a-z if ``fold``."""

    def __init__(self, is_word: np.ndarray, fold: bool) -> None:
        rng = np.random.default_rng(_SEED)
        values = rng.integers(1, 1 << 63, size=256, dtype=np.uint64)
        self.is_word = is_word
        self.hash = RollingHash(256, values[fold_case()] if fold else values)

    def words(self, texts: list[bytes]) -> TextWords:
        data = np.frombuffer(b"\n".join([*texts, b""]), dtype=np.uint8)
        lengths = np.fromiter(map(len, texts), dtype=np.int64, count=len(texts))
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        edges = np.flatnonzero(np.diff(np.concatenate([[False], self.is_word[data], [False]]).view(np.int8)))
        starts, ends = edges[::2], edges[1::2]
        first = np.searchsorted(starts, begins)
        return TextWords(starts, ends, first, self._hashes(data, starts, ends), lambda a, b: self._hashes(data, a, b))

    def _hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hashes of ascending ranges, in parts of bounded length, as a single text may be very long."""
        found, at = [np.zeros(0, dtype=np.uint64)], 0
        while at < len(starts):
            begin = starts[at]
            end = max(at + 1, int(np.searchsorted(ends, begin + SLICE_BYTES, side="right")))
            found.append(self.hash.ranges(data[begin : ends[end - 1]], starts[at:end] - begin, ends[at:end] - begin))
            at = end
        return np.concatenate(found)


class TextWords:
    """Words of several texts: byte ranges, hashes, and each text's first word."""

    def __init__(self, starts, ends, first, hashes, ranges) -> None:
        self.starts, self.ends, self.first, self.hashes, self.ranges = starts, ends, first, hashes, ranges

    @property
    def counts(self) -> np.ndarray:
        """Number of words of each text."""
        return np.diff(self.first)

    def stems(self, length: int) -> np.ndarray:
        """Hash of each word's first ``length`` bytes."""
        return self.ranges(self.starts, np.minimum(self.ends, self.starts + length))

    def windows(self, length: int) -> np.ndarray:
        """Hash of the ``length`` words from each word on; only those that
        :meth:`inside` accepts lie within one text."""
        return join_windows(self.hashes, length)

    def inside(self, length: int) -> np.ndarray:
        """Flags the words at which a window of ``length`` words fits its text."""
        last = np.repeat(self.first[1:], self.counts)
        return np.arange(len(self.hashes)) + length <= last


def join_windows(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of ``length`` consecutive hashes from each position on (short ones at the end are padded with 0)."""
    total = np.zeros(len(hashes), dtype=np.uint64)
    for i in range(length):
        total *= np.uint64(_BASE)
        total[: max(len(hashes) - i, 0)] += hashes[i:]
    return mix(total)
