"""Chats rebuilt from an event log and rendered for training.

A log row is an event of one message of a conversation:

* ``message`` begins a message with a role and a text;
* ``delta`` appends to it, ``edit`` replaces its text;
* ``regenerate`` replaces its text too, and drops the later messages that had
  begun before, since they answered the old text.

The log is partitioned by conversation and sorted by message and sequence
number, so that one pass folds it and holds a single message at a time,
however long a conversation is.

A rendered message is ``<|im_start|>role``, a line break, the text,
``<|im_end|>`` and a line break. Control strings inside a text get a
backslash before their bar, and one more where there were some already, so
that the text can be read back.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROWS = 5_000

_MESSAGE = re.compile(r"<\|im_start\|>([^\n]*)\n(.*)<\|im_end\|>\n", re.DOTALL)


def escape(text: str) -> str:
    """``text`` without control strings; undone by ``unescape``."""
    return re.sub(r"<(\\*)\|", r"<\1\\|", text)


def unescape(text: str) -> str:
    return re.sub(r"<(\\*)\\\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role on one line."""
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


def fold(events: Iterator[tuple]) -> Iterator[tuple]:
    """(conversation, role, text) of the final messages, from sorted events.

    An event is (conversation, message, sequence number, kind, role, text).
    """
    place, role, text = None, None, None  # text is None until an event of the message counts
    cut = regenerated = -1
    for conversation, message, number, kind, who, said in events:
        if place != (conversation, message) or kind == "message":
            if text is not None:
                yield place[0], role, "".join(text)
            same = place is not None and place[0] == conversation
            cut, regenerated = max(cut, regenerated) if same else -1, -1
            place, role, text = (conversation, message), None, None
        if number < cut:  # it answered what an earlier message said before
            continue
        if text is None or kind != "delta":
            text = []
        role = who if role is None else role
        text.append(said or "")
        if kind == "regenerate":
            regenerated = number
    if text is not None:
        yield place[0], role, "".join(text)


def render(role: str | None, text: str) -> tuple[str, int, int]:
    """A formatted message and the part of it that training may learn from."""
    head, body = f"<|im_start|>{escape_role(role or '')}\n", escape(text)
    learn = len(body) if role == "assistant" else 0
    return f"{head}{body}<|im_end|>\n", len(head), len(head) + learn


def format_chats(events: DataFrame) -> DataFrame:
    """One row per final message: conv_id, position, formatted, loss_start, loss_end.

    ``events`` has conv_id, message, sequence (from 0), kind, role and text; other
    columns are ignored. A conversation's output is its rows in order of
    position; they lie in one partition in that order. The loss span counts
    characters within the row and is empty unless the role is ``assistant``.

    Null texts are empty and null roles render as an empty role. A null
    conversation id is a conversation of its own; null numbers sort first.
    Messages with the same number, repeated rows included, all stay, ordered
    by sequence, role and text. An empty log gives an empty result.
    """
    kind = events.schema["conv_id"].dataType.simpleString()
    log = events.select(
        "conv_id", F.coalesce("message", F.lit(-1)).cast("bigint").alias("message"),
        F.coalesce("sequence", F.lit(-1)).cast("bigint").alias("sequence"), "kind", "role", "text",
    )

    def rebuild(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, position, where = [], -1, None
        for conversation, role, text in fold(e for b in batches for e in zip(*(c.to_pylist() for c in b.columns))):
            position = position + 1 if conversation == where else 0
            where = conversation
            rows.append((conversation, position, *render(role, text)))
            if len(rows) == ROWS:
                yield _batch(rows, names)
                rows = []
        if rows:
            yield _batch(rows, names)

    columns = f"conv_id {kind}, position bigint, formatted string, loss_start bigint, loss_end bigint"
    names = [x.split()[0] for x in columns.split(", ")]
    return log.repartition("conv_id").sortWithinPartitions(*log.columns).mapInArrow(rebuild, columns)


def _batch(rows: list[tuple], names) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], list(names))


def read_back(messages: DataFrame) -> DataFrame:
    """What the formatted output of ``format_chats`` says, one row per conversation.

    conv_id, n_turns, turns_sha256 (of role, line break, text, line break for
    each turn), loss_chars and loss_sha256 (of all text under the loss spans),
    and formatted_chars.
    """
    kind = messages.schema["conv_id"].dataType.simpleString()
    columns = (
        f"conv_id {kind}, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"
    )
    names = [x.split()[0] for x in columns.split(", ")]

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for row in _digests(m for b in batches for m in zip(*(c.to_pylist() for c in b.columns))):
            rows.append(row)
            if len(rows) == ROWS:
                yield _batch(rows, names)
                rows = []
        if rows:
            yield _batch(rows, names)

    return messages.mapInArrow(digest, columns)


def _digests(messages: Iterator[tuple]) -> Iterator[tuple]:
    where, turns = None, 0
    for conversation, position, formatted, start, end in messages:
        if position == 0:
            if turns:
                yield where, turns, said.hexdigest(), learned, loss.hexdigest(), size
            where, turns, learned, size, said, loss = conversation, 0, 0, 0, hashlib.sha256(), hashlib.sha256()
        role, text = _MESSAGE.fullmatch(formatted).groups()
        under = unescape(formatted[start:end])
        turns, learned, size = turns + 1, learned + len(under), size + len(formatted)
        said.update(f"{unescape_role(role)}\n{unescape(text)}\n".encode())
        loss.update(under.encode())
    if turns:
        yield where, turns, said.hexdigest(), learned, loss.hexdigest(), size
