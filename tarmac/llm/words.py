"""Words of a text, as column expressions and as hashed numpy arrays.

A word is a longest run of characters other than space and the control
characters tab to carriage return.  Inside tasks whole Arrow batches are
hashed at once: a prefix sum over bytes gives every word's polynomial hash,
and one over words gives the hash of every window of any length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

SPACES = "\t\n\x0b\x0c\r"
# Texts hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 18
# Bytes of words where these are letters and digits, or letters alone; all characters beyond ASCII count as letters.
LETTERS = bytes([*range(65, 91), *range(97, 123), *range(128, 256)])
LETTERS_AND_DIGITS = bytes(range(48, 58)) + LETTERS
LOWER_CASE = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def word_array(text: Column) -> Column:
    """Array of the words of ``text``; null gives an empty array."""
    flat = F.translate(F.coalesce(text, F.lit("")), SPACES, " " * len(SPACES))
    return F.array_remove(F.split(flat, " "), "")


def computed_once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, even where ``use`` reads it for every element of an array."""
    return F.transform(F.array(value), use)[0]


def text_key(text: Column) -> Column:
    """Tells apart rows that share an id but not a text."""
    return F.xxhash64(text)


def scramble(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


class WordHasher:
    """Hashes of words and word windows for lists of UTF-8 texts."""

    BASE = 0x9E3779B97F4A7C15 | 1

    def __init__(self, lower: bool = False, word_bytes: bytes | None = None):
        """``word_bytes`` are the bytes that words consist of, by default all but white space."""
        self.byte_values = scramble(np.arange(1, 257, dtype=np.uint64) * np.uint64(0x2545F4914F6CDD1D))
        if lower:
            self.byte_values[65:91] = self.byte_values[97:123]
        self.in_word = np.ones(256, bool)
        self.in_word[[9, 10, 11, 12, 13, 32]] = False
        if word_bytes is not None:
            self.in_word[:] = np.isin(np.arange(256), list(word_bytes))
        self._grow(BLOCK_BYTES + 1)

    def _grow(self, n: int) -> None:
        base = self.BASE % 2**64
        steps = np.full(n, base, np.uint64), np.full(n, pow(base, -1, 2**64), np.uint64)
        for s in steps:
            s[0] = 1
            np.cumprod(s, out=s)
        self.powers, self.inverses = steps

    def _ranges(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of ``values[start:end]`` for every pair, independent of its place."""
        if len(values) >= len(self.powers):
            self._grow(2 * len(values))
        sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * self.powers[: len(values)], out=sums[1:])
        return scramble((sums[ends] - sums[starts]) * self.inverses[starts])

    def spans(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """(bytes of all texts, start and end of each word in them, first word of each text and the total)."""
        data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
        edges = np.flatnonzero(np.diff(self.in_word[data], prepend=False))
        starts, ends = edges[::2], edges[1::2]
        sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
        firsts = np.searchsorted(starts, np.concatenate(([0], np.cumsum(sizes))))
        return data, starts, ends, firsts

    def words(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hash of each word, byte start of each word, first word of each text and the total)."""
        data, starts, ends, firsts = self.spans(texts)
        return self.hashes(data, starts, ends), starts, firsts

    def hashes(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of each word that ``spans`` found."""
        return self._ranges(self.byte_values[data], starts, ends)

    def windows(self, words: np.ndarray, length: int) -> np.ndarray:
        """Hash of every ``length`` consecutive words."""
        starts = np.arange(max(0, len(words) - length + 1))
        return self._ranges(words, starts, starts + length)


class Texts:
    """UTF-8 bytes of an Arrow text column, null as empty, copied only where they are read."""

    def __init__(self, column):
        import pyarrow as pa
        import pyarrow.compute as pc

        self._column = column.cast(pa.binary())
        self.sizes = pc.fill_null(pc.binary_length(self._column), 0).to_numpy(zero_copy_only=False)

    def __len__(self) -> int:
        return len(self._column)

    def __getitem__(self, at: slice) -> list[bytes]:
        return [x or b"" for x in self._column[at].to_pylist()]

    def __iter__(self) -> Iterator[bytes]:
        return (x.as_py() or b"" for x in self._column)


def frees_memory(run: Callable) -> Callable:
    """Make the Arrow function ``run`` hand free memory back to the system after each task.

    Python workers are reused, and without this each would hold on to the most
    that any earlier task needed.
    """

    def wrapped(batches: Iterator) -> Iterator:
        import ctypes

        import pyarrow as pa

        yield from run(batches)
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim:
            trim(0)

    return wrapped


def blocks(texts: Texts | list[bytes]) -> Iterator[tuple[int, int]]:
    """Ranges of ``texts`` of about ``BLOCK_BYTES`` each, so that memory follows the longest text only."""
    begin = size = 0
    for i, own in enumerate(texts.sizes.tolist() if isinstance(texts, Texts) else map(len, texts)):
        if size and size + own > BLOCK_BYTES:
            yield begin, i
            begin, size = i, 0
        size += own
    if begin < len(texts):
        yield begin, len(texts)
