"""Near-duplicates by SimHash, found with a Golay code.

A fingerprint has 64 bits; two link when at most three differ. Then one of
its two halves differs in at most one bit. Each half is cut into 23 bits and
nine bits. The binary Golay code puts every 23-bit value within three bits of
exactly one codeword, so two values one bit apart decode to the same codeword
or each lies next to values that decode to the other's. The keys of a half
are therefore

* its nine bits with the codeword of its 23 bits, and with each smaller
  codeword that a neighbour one bit away decodes to (the odd bit is in the 23);
* its 23 bits alone (the odd bit is in the nine).

Fingerprints that share a key are compared in full. Equal fingerprints are
one node throughout, and a group of near copies is walked from member to
member, each step removing what it links, so that neither makes all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import keep, materialize, numbered
from sharelens.llm.components import connected_components

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
# Fingerprints of one key that are compared together; a key with more is cut
# into tiles, each pair of which is compared by a task of its own.
TILE = 1 << 16

GENERATOR = 0b101011100011  # x^11 + x^9 + x^7 + x^6 + x^5 + x + 1


def fingerprint(text: bytes, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles, lower-cased in ASCII; zero without words."""
    found = text.lower().split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)) + 1) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    last = max(1, len(found) - words + 1)
    spans = zip(starts[:last].tolist(), ends[-last:].tolist())
    hashes = np.fromiter((xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans), np.uint64, last)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, last // 65536 + 1):
        bits = np.unpackbits(part.astype(">u8").view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > last).tobytes(), "big")


def fingerprints(text: Column, words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed 64-bit numbers; a null text counts as empty."""

    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        values = [fingerprint(x or b"", words) for x in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(values, np.uint64).view(np.int64))

    return hashed(text)


def _remainder(values: np.ndarray) -> np.ndarray:
    """Remainders of 23-bit polynomials divided by the generator."""
    left = values.copy()
    for bit in range(22, 10, -1):
        left ^= np.where(left >> bit & 1, GENERATOR << bit - 11, 0)
    return left


def _error_patterns() -> np.ndarray:
    """For each remainder, the one pattern of at most three bits that leaves it."""
    one = np.concatenate([[0], 1 << np.arange(23)])
    patterns = np.unique((one[:, None, None] ^ one[:, None] ^ one).ravel())
    table = np.zeros(2048, np.int64)
    table[_remainder(patterns)] = patterns
    return table


_ERRORS = _error_patterns()


def codeword(values: np.ndarray) -> np.ndarray:
    """The 12-bit index of the Golay codeword nearest to each 23-bit value."""
    return (values ^ _ERRORS[_remainder(values)]) >> 11


def fuzzy_keys(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Keys and the position of the fingerprint each belongs to."""
    keys, owners, place = [], [], np.arange(len(prints))
    for half in (0, 1):
        bits = (prints >> np.uint64(32 * half)).astype(np.int64) & 0xFFFFFFFF
        code, rest = bits & 0x7FFFFF, bits >> 23
        own = codeword(code)
        near = np.sort(np.stack([codeword(code ^ 1 << i) for i in range(23)]), axis=0)
        fresh = near < own
        fresh[1:] &= near[1:] != near[:-1]
        which, owner = np.nonzero(fresh)
        tag = half << 40
        keys += [tag | own << 9 | rest, tag | near[which, owner] << 9 | rest[owner], tag | 1 << 39 | code]
        owners += [place, owner, place]
    return np.concatenate(keys), np.concatenate(owners)


def spanning_links(prints: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that join the distinct ``prints`` exactly as all close pairs would."""
    left, found = prints.copy(), []
    while len(left):
        front, left = [left[0]], left[1:]
        while front and len(left):
            member = front.pop()
            near = np.bitwise_count(left ^ member) <= distance
            if near.any():
                found += [(member, other) for other in left[near]]
                front += list(left[near])
                left = left[~near]
    pairs = np.array(found, np.uint64).reshape(-1, 2)
    return pairs[:, 0], pairs[:, 1]


def _links_in(keys: np.ndarray, prints: np.ndarray, distance: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links within each run of equal keys."""
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    sizes = np.diff(np.append(starts, len(keys)))
    long = sizes > 8
    for start, size in zip(starts[long], sizes[long]):
        yield spanning_links(np.unique(prints[start : start + size]), distance)
    short = ~np.repeat(long, sizes)
    keys, prints = keys[short], prints[short]
    for step in range(1, 8):
        a, b = prints[:-step], prints[step:]
        close = (keys[:-step] == keys[step:]) & (np.bitwise_count(a ^ b) <= distance)
        yield a[close], b[close]


def near_links(prints: DataFrame, distance: int = MAX_DISTANCE, tile: int = TILE) -> DataFrame:
    """Links (a, b) that connect the distinct fingerprints of column ``fingerprint``."""
    if not 0 <= distance <= 3:
        raise ValueError("the keys find fingerprints that differ in at most three bits")

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch["fingerprint"].to_numpy(zero_copy_only=False)
            keys, owner = fuzzy_keys(own.view(np.uint64))
            yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(own[owner])], ["key", "fingerprint"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []

        def links() -> Iterator[pa.RecordBatch]:
            keys, own = (np.concatenate(x) for x in zip(*held))
            for a, b in _links_in(keys, own.view(np.uint64), distance):
                yield pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            keys, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("group", "fingerprint"))
            if not len(keys):
                continue
            if held and keys[-1] != held[-1][0][-1] or not held and keys[0] != keys[-1]:
                last = int(np.searchsorted(keys, keys[-1]))
                held.append((keys[:last], own[:last]))
                yield from links()
                held = [(keys[last:], own[last:])]
            else:
                held.append((keys, own))
        if held:
            yield from links()

    keys = prints.select("fingerprint").mapInArrow(spread, "key bigint, fingerprint bigint")
    crowded = keys.groupBy("key").count().where(F.col("count") > tile).select(
        "key", F.ceil(2 * F.col("count") / tile).alias("tiles")
    )
    own = F.pmod(F.xxhash64("fingerprint"), "tiles")
    other = F.explode(F.when(F.col("tiles").isNull(), F.array(F.lit(0))).otherwise(F.sequence(F.lit(0), F.col("tiles") - 1)))
    grouped = keys.join(crowded, "key", "left").select("*", own.alias("own"), other.alias("other")).select(
        F.when(F.col("tiles").isNull(), F.col("key"))
        .otherwise(F.xxhash64("key", F.least("own", "other"), F.greatest("own", "other"))).alias("group"),
        "fingerprint",
    )
    return grouped.repartition("group").sortWithinPartitions("group").mapInArrow(compare, "a bigint, b bigint")


def near_groups(
    docs: DataFrame, text: str = "text", id: str = "doc_id", words: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE
) -> DataFrame:
    """One row per row of ``docs``: id, fingerprint (16 hex digits), component_id.

    ``component_id`` is the smallest id that can be reached over links, null
    only where no row of the group has an id. Texts without words have the
    fingerprint zero and link like any other. Repeated rows share a group, an
    empty table gives an empty result, and other columns are ignored.
    """
    marked = materialize(docs.select(F.col(id).alias("id"), fingerprints(F.col(text), words).alias("fingerprint")), "fingerprints")
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("id").alias("first")), "distinct-fingerprints")
    parts = connected_components(near_links(nodes, distance))
    placed = nodes.join(parts, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component")
    )
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    answer = placed.join(least, "component").select("fingerprint", "component_id")
    return marked.join(answer, "fingerprint").select(
        "id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id"
    )


def drop_near_copies(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """``docs`` with one row of each near-duplicate group: that with the smallest id."""
    rows = numbered(docs, text, id)
    found = near_groups(rows.select("key", "text"), id="key")
    return keep(rows, found.where("id = component_id").select("id.row"))
