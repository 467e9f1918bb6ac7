r"""Formatting conversations for training, checked by reading them back.

    [INST] user
    the question [/INST]the answer</s>

A turn of the assistant is its text and an end mark; every other turn stands
between instruction marks, its role on a line of its own.  Each rendered turn
is parsed again with the grammar's own parser.  If role and text do not come
back as they were, because the text holds marks itself, the marks in it get a
backslash after their first character (one more, if they have some already)
until the turn reads back identically.  Turns parse on their own, so this
holds for any sequence of them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

ASSISTANT = "assistant"
OPEN, CLOSE, END = "[INST] ", " [/INST]", "</s>"
# A long conversation is given in parts of about so many characters.
PART_CHARS = 1 << 20

_MARK = re.compile(r"([\[<])(\\*)(/?INST\]|/s>)")
_ESCAPED = re.compile(r"([\[<])\\(\\*)(/?INST\]|/s>)")


def escape(text: str) -> str:
    return _MARK.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def parse(formatted: str) -> Iterator[tuple[str, str, int, int]]:
    """(role, text, start and end of the text in ``formatted``) of each turn; ValueError if it has another form."""
    at = 0
    while at < len(formatted):
        if formatted.startswith(OPEN, at):
            line = formatted.index("\n", at)
            role = formatted[at + len(OPEN) : line].replace(r"\n", "\n").replace(r"\-", "\\")
            start, mark = line + 1, CLOSE
        else:
            role, start, mark = ASSISTANT, at, END
        end = formatted.index(mark, start)
        yield role, unescape(formatted[start:end]), start, end
        at = end + len(mark)


def framed(role: str, safe: str) -> str:
    """One turn from its role and its escaped text."""
    if role == ASSISTANT:
        return safe + END
    return OPEN + role.replace("\\", r"\-").replace("\n", r"\n") + "\n" + safe + CLOSE


def escaped(role: str, text: str) -> str:
    """``text``, escaped as far as needed for its turn to read back as ``role`` and ``text``."""
    safe = text
    while True:
        try:
            if [turn[:2] for turn in parse(framed(role, safe))] == [(role, text)]:
                return safe
        except ValueError:
            pass
        safe = escape(safe)


def render(role: str, text: str) -> str:
    return framed(role, escaped(role, text))


def _escape_turns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add ``safe``, the escaped text of each turn where it differs from ``text``."""
    for batch in batches:
        turns = [(role or "", text or "") for role, text in zip(batch["role"].to_pylist(), batch["text"].to_pylist())]
        safe = [None if (s := escaped(role, text)) == text else s for role, text in turns]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(safe, pa.string())], names=[*batch.schema.names, "safe"])


def _format(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by conversation and turn in, parts of formatted conversations out."""
    schema = pa.schema([("conv_id", pa.int64()), ("part", pa.int32()), ("formatted", pa.string()), ("loss_spans", pa.list_(pa.list_(pa.int64())))])
    current, part, pieces, spans, size, rows = None, 0, [], [], 0, []

    def finish():
        if pieces:
            rows.append({"conv_id": current, "part": part, "formatted": "".join(pieces), "loss_spans": spans})

    for batch in batches:
        for conv, role, text, safe in zip(*(batch[c].to_pylist() for c in ("conv_id", "role", "text", "safe"))):
            if conv != current or size >= PART_CHARS:
                finish()
                part = part + 1 if conv == current and pieces else 0
                current, pieces, spans, size = conv, [], [], 0
            piece = framed(role or "", (text or "") if safe is None else safe)
            if role == ASSISTANT:
                spans.append([size, size + len(piece) - len(END)])
            pieces.append(piece)
            size += len(piece)
        yield pa.RecordBatch.from_pylist(rows, schema)
        rows.clear()
    finish()
    yield pa.RecordBatch.from_pylist(rows, schema)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``part``, ``formatted`` and ``loss_spans`` (start and end of each assistant text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns follow
    each other by ``turn``, null first, then by role and text; repeated rows
    are repeated turns.  Null roles and texts count as empty, and null is a
    conversation like any other.  Turns are escaped and checked wherever they
    are stored, so that a long conversation only has to be joined in one task.
    Conversations stream through it in order, with one part in memory at a
    time; parts of a conversation follow each other in the same partition.
    """
    order = ["conv_id", "turn", "role", "text"]
    turns = turns.select(*order)
    return (
        turns.mapInArrow(_escape_turns, T.StructType([*turns.schema.fields, T.StructField("safe", T.StringType())]))
        .repartition("conv_id")
        .sortWithinPartitions(*order)
        .mapInArrow(_format, "conv_id long, part int, formatted string, loss_spans array<array<long>>")
    )


def _read_back(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    import hashlib

    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    current, state, rows = None, None, []

    def finish():
        if state:
            turns, turns_hash, loss, loss_hash, chars = state
            rows.append((current, turns, turns_hash.hexdigest(), loss, loss_hash.hexdigest(), chars))

    def batch_of_rows():
        columns = list(zip(*rows)) or [()] * len(names)
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        out = pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)
        rows.clear()
        return out

    for batch in batches:
        for conv, part, formatted, spans in zip(*(batch[c].to_pylist() for c in ("conv_id", "part", "formatted", "loss_spans"))):
            if part == 0:
                finish()
                current, state = conv, [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text, _, _ in parse(formatted):
                state[0] += 1
                state[1].update(f"{role}\n{text}\n".encode())
            for start, end in spans:
                learned = unescape(formatted[start:end])
                state[2] += len(learned)
                state[3].update(learned.encode())
            state[4] += len(formatted)
        yield batch_of_rows()
    finish()
    yield batch_of_rows()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What reading ``format_conversations`` output back gives, one row per conversation.

    ``n_turns``, ``turns_sha256`` (role, newline, text, newline for each
    turn), ``loss_chars`` and ``loss_sha256`` of the texts under the loss
    mask, and ``formatted_chars``.  Takes the output as it comes, since the
    parts of a conversation have to follow each other.
    """
    return formatted.mapInArrow(
        _read_back,
        "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long",
    )
