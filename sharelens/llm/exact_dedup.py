"""Exact deduplication by Grace hashing.

Texts are equal when identical after every run of ASCII white space is
replaced by one space. Rows are dealt by the SHA-256 digest of that form. A
task compares complete contents in an open-addressing table; when its
contents outgrow the table's budget, they and all later rows are partitioned
to spill files by the next bits of the digest, and each file is handled the
same way.

Before the shuffle every task drops copies that it sees itself, so a text
that makes up a third of all rows travels once per task, not once per row.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import keep, materialize, numbered

TABLE_BYTES = 64 << 20
FANOUT = 16

_TO_SPACE = bytes.maketrans(b"\t\n\v\f\r", b"     ")


def collapse_spaces(text: bytes) -> bytes:
    """``text`` with each run of ASCII white space replaced by one space."""
    text = text.translate(_TO_SPACE)
    while b"  " in text:
        text = text.replace(b"  ", b" ")
    return text


class ContentTable:
    """Open addressing from complete contents to the row that brought them first."""

    def __init__(self) -> None:
        self.entries: list[tuple[bytes, bytes, int]] = []
        self.slots = [-1] * 1024
        self.bytes = 0

    def owner(self, digest: bytes, content: bytes, row: int) -> int:
        """The first row with this content, which is ``row`` when it is new."""
        slot = self._slot(digest, content)
        if self.slots[slot] >= 0:
            return self.entries[self.slots[slot]][2]
        self.slots[slot] = len(self.entries)
        self.entries.append((digest, content, row))
        self.bytes += len(content) + 200
        if 2 * len(self.entries) > len(self.slots):
            self.slots = [-1] * (2 * len(self.slots))
            for i, (known, text, _) in enumerate(self.entries):
                self.slots[self._slot(known, text)] = i
        return row

    def _slot(self, digest: bytes, content: bytes) -> int:
        slot = int.from_bytes(digest[-8:], "little") % len(self.slots)
        while (i := self.slots[slot]) >= 0 and self.entries[i][1] != content:
            slot = (slot + 1) % len(self.slots)
        return slot


def match_contents(
    records: Iterable[tuple[bytes, bytes, int, bool]], budget: int = TABLE_BYTES, level: int = 0
) -> Iterator[tuple[int, int]]:
    """(row, first row with the same content) for each new record.

    A record is (digest, content, row, whether its pair is already out).
    """
    table, records = ContentTable(), iter(records)
    for digest, content, row, done in records:
        owner = table.owner(digest, content, row)
        if not done:
            yield row, owner
        if table.bytes > budget and len(table.entries) > 1 and level < 48:
            break
    else:
        return
    with tempfile.TemporaryDirectory() as folder:
        files = [open(f"{folder}/{i}", "wb") for i in range(FANOUT)]
        bucket = lambda digest: digest[level // 2] >> 4 * (level % 2) & 15
        for digest, content, row in table.entries:
            pickle.dump((digest, content, row, True), files[bucket(digest)])
        del table
        for record in records:
            pickle.dump(record, files[bucket(record[0])])
        for file in files:
            file.close()
        for file in files:
            yield from match_contents(_read_records(file.name), budget, level + 1)


def _read_records(path: str) -> Iterator[tuple[bytes, bytes, int, bool]]:
    with open(path, "rb") as file:
        while file.peek(1):
            yield pickle.load(file)


def _combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest every row; send the content along only where this task has not just seen it."""
    table = ContentTable()
    for batch in batches:
        digests, owners, contents = [], [], []
        for row, text in zip(batch["row"].to_pylist(), batch["text"].cast(pa.binary()).to_pylist()):
            content = collapse_spaces(text or b"")
            digest = hashlib.sha256(content).digest()
            owner = table.owner(digest, content, row)
            digests.append(digest)
            owners.append(owner)
            contents.append(content if owner == row else None)
            if table.bytes > TABLE_BYTES:
                table = ContentTable()
        yield pa.RecordBatch.from_arrays(
            [batch["row"], batch["id"], pa.array(digests, pa.binary()), pa.array(owners, pa.int64()), pa.array(contents, pa.binary())],
            ["row", "id", "digest", "owner", "content"],
        )


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    records = (
        (digest, content, row, False)
        for batch in batches
        for digest, content, row in zip(*(batch[c].to_pylist() for c in ("digest", "content", "row")))
    )
    pairs: list[tuple[int, int]] = []

    def out() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*pairs)], ["owner", "first"])

    for pair in match_contents(records):
        pairs.append(pair)
        if len(pairs) == 50_000:
            yield out()
            pairs = []
    if pairs:
        yield out()


def find_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, keep_id, group_size, kept, text_sha256.

    ``keep_id`` is the smallest id among equal texts and ``kept`` marks the one
    row that stays. A null text counts as empty. Null ids sort last; of rows
    that repeat an id and a text exactly one is kept. An empty table gives an
    empty result, and other columns are ignored.
    """
    ids = docs.select(
        F.monotonically_increasing_id().alias("row"), F.col(id).alias("id"), F.col(text).alias("text")
    )
    kind = ids.schema["id"].dataType.simpleString()
    combined = materialize(
        ids.mapInArrow(_combine, f"row bigint, id {kind}, digest binary, owner bigint, content binary"), "contents"
    )
    first = combined.where("content IS NOT NULL").select("digest", "content", "row").repartition("digest").mapInArrow(
        _compare, "owner bigint, first bigint"
    )
    first = materialize(first, "first-copies")
    best = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    per_owner = combined.groupBy("owner").agg(best.alias("best"), F.count("*").alias("n"))
    groups = per_owner.join(first, "owner").groupBy("first").agg(F.min("best").alias("best"), F.sum("n").alias("n"))
    answer = first.join(groups, "first").select("owner", "best", "n")
    return combined.drop("content").join(answer, "owner").select(
        "id", F.col("best.id").alias("keep_id"), F.col("n").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each group of equal texts: that with the smallest id."""
    rows = numbered(docs, text, id)
    found = find_copies(rows.select("key", "text"), id="key")
    return keep(rows, found.where("kept").select("id.row"))
