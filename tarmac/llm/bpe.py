"""Byte-level BPE encoding by tree reduction, and decoding.

A text is halved until the parts are short, the parts are encoded on their
own, and neighbours are joined on the way up.  A join is exact because a piece
of the split pattern holds white space only at its start: between a character
that is no white space and a following space the text always splits, whatever
stands around.  So the window that is encoded again grows from the cut to the
nearest such place on either side, and all tokens outside it are final.

A long run of white space offers no such place and costs the split pattern
more than it can take, but it is one piece: all of it at the end of a text, or
else all but its last character.  So it is encoded without the pattern.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tarmac.llm.words import frees_memory

# Splits a text before byte pairs are merged: contractions, words, numbers, other marks, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LEAF_CHARS = 2048
LEAF_TOKENS = 4096
# Characters that the pattern takes for white space, in runs that are encoded apart.
WHITE_SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
LONG_RUN = re.compile(f"[{WHITE_SPACE}]{{4096,}}")


def read_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from a rank file: a base64 token and a number on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines()) if token}


class TreeEncoder:
    """Encodes texts as arrays of token ids."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN, leaf_chars: int = LEAF_CHARS):
        import tiktoken

        self.leaf_chars = leaf_chars
        self._short = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self._sizes = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
        for token, rank in ranks.items():
            self._sizes[rank] = len(token)

    def _leaf(self, text: str) -> np.ndarray:
        return np.array(self._short.encode_ordinary(text), np.uint32)

    def _tokens_of(self, ids: np.ndarray, n_bytes: int) -> int:
        """How many of the first ``ids`` make up ``n_bytes`` bytes."""
        reach = 64
        while reach < len(ids) and self._sizes[ids[:reach]].sum() < n_bytes:
            reach *= 2
        return int(np.searchsorted(np.cumsum(self._sizes[ids[:reach]]), n_bytes)) + 1 if n_bytes else 0

    def _encode(self, text: str, lo: int, hi: int) -> np.ndarray:
        if hi - lo <= self.leaf_chars:
            return self._leaf(text[lo:hi])
        cut = (lo + hi) // 2
        left, right = self._encode(text, lo, cut), self._encode(text, cut, hi)
        begin = text.rfind(" ", lo, cut)
        while begin > lo and text[begin - 1].isspace():
            begin = text.rfind(" ", lo, begin)
        begin = max(begin, lo)
        end = text.find(" ", cut + 1, hi)
        while end >= 0 and text[end - 1].isspace():
            end = text.find(" ", end + 1, hi)
        end = hi if end < 0 else end
        before = self._tokens_of(left[::-1], len(text[begin:cut].encode()))
        after = self._tokens_of(right, len(text[cut:end].encode()))
        return np.concatenate((left[: len(left) - before], self._leaf(text[begin:end]), right[after:]))

    def encode(self, text: str) -> np.ndarray:
        parts, begin = [], 0
        for run in LONG_RUN.finditer(text):
            end = run.end() - (run.end() < len(text))
            piece = self._short._encode_single_piece(text[run.start() : end])
            parts += [self._encode(text, begin, run.start()), np.array(piece, np.uint32)]
            begin = end
        return np.concatenate([*parts, self._encode(text, begin, len(text))])


def decode(ids: np.ndarray, tokens: list[bytes]) -> bytes:
    """Bytes of a token sequence, concatenated up a tree of its halves."""
    if len(ids) <= LEAF_TOKENS:
        return b"".join(map(tokens.__getitem__, ids.tolist()))
    return decode(ids[: len(ids) // 2], tokens) + decode(ids[len(ids) // 2 :], tokens)


def _with_binary(batch: pa.RecordBatch, name: str, values: list[bytes]) -> pa.RecordBatch:
    columns = [c for c in batch.schema.names if c != name]
    return pa.RecordBatch.from_arrays([*(batch[c] for c in columns), pa.array(values, pa.binary())], names=[*columns, name])


def _mapped(df: DataFrame, name: str, run) -> DataFrame:
    from pyspark.sql import types as T

    kept = [f for f in df.schema.fields if f.name != name]
    return df.mapInArrow(run, T.StructType([*kept, T.StructField(name, T.BinaryType())]))


def encode_texts(docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """``docs`` with ``token_ids``: the ids of the whole ``text`` as little-endian unsigned 32-bit integers.

    Null and empty texts give no ids.  Strings that look like special tokens
    are ordinary text.  All other columns stay; a column named ``token_ids``
    is replaced, and an empty table stays empty.  A text of any length is
    encoded whole.  ``pattern`` must split white space as the usual one does.
    ``rank_file`` is read where the job starts.
    """
    with open(rank_file, "rb") as f:
        content = docs.sparkSession.sparkContext.broadcast(f.read())

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TreeEncoder(read_ranks(content.value), pattern)
        for batch in batches:
            texts = (x.as_py() or "" for x in batch["text"])
            yield _with_binary(batch, "token_ids", [encoder.encode(t).astype("<u4").tobytes() for t in texts])

    return _mapped(docs, "token_ids", run)


def decode_ids(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``encoded`` with ``decoded``: the bytes that its ``token_ids`` stand for; null ids give none."""
    with open(rank_file, "rb") as f:
        content = encoded.sparkSession.sparkContext.broadcast(f.read())

    @frees_memory
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = read_ranks(content.value)
        tokens = [b""] * (max(ranks.values(), default=-1) + 1)
        for token, rank in ranks.items():
            tokens[rank] = token
        for batch in batches:
            ids = (np.frombuffer(x.as_py() or b"", "<u4") for x in batch["token_ids"])
            yield _with_binary(batch, "decoded", [decode(x, tokens) for x in ids])

    return _mapped(encoded, "decoded", run)
