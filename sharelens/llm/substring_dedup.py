"""Removal of passages that an earlier document has too.

A passage is any ``WINDOW`` consecutive words. Comparing every document with
the index of every shard would grow with the square of the corpus, so text is
routed by its content first:

1. Each window names the smallest of its five-word hashes as its anchor.
   Equal windows name equal anchors, and neighbouring windows mostly share
   one. Only anchors that occur in two documents can lie in a repeated window.
2. The stretches of text around those anchors go to the shard of their
   anchor, equal stretches as one. Each shard builds a compressed FM-index of
   its stretches and searches it backwards for every window, which gives the
   first document that holds it.
3. Words under a window that an earlier document holds are removed.

An anchor that many documents share is recognised, and its windows travel one
by one under their own hashes, so that no shard receives them all.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from sharelens.llm.common import materialize, numbered, text_slices, unique_words
from sharelens.llm.fm_index import first_seen

WINDOW = 13
GRAM = 5
# Documents that may share an anchor before its windows are routed one by one.
CROWDED = 5_000
# Words of one index; an index always holds all stretches of its anchors.
INDEX_WORDS = 1 << 20
CUT_ROWS = 1_000
# Anchors that are sent to every executor; more are joined by a shuffle.
BROADCAST_ROWS = 100_000

_MIX = np.uint64(0x9E3779B97F4A7C15)
_LETTERS = np.arange(1, 257, dtype=np.uint64) * _MIX
_LETTERS = (_LETTERS ^ _LETTERS >> np.uint64(31)) * _MIX


def word_keys(words: pa.Array) -> np.ndarray:
    """A 64-bit number for each word that only routes text: different words may share one."""
    if not len(words):
        return np.zeros(0, np.uint64)
    _, offsets, data = words.buffers()
    bounds = np.frombuffer(offsets, np.int64)[words.offset : words.offset + len(words) + 1]
    letters = np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]]
    starts, sizes = bounds[:-1] - bounds[0], np.diff(bounds)
    powers = np.multiply.accumulate(np.full(sizes.max(), _MIX))
    found = np.add.reduceat(_LETTERS[letters] * powers[np.arange(len(letters)) - np.repeat(starts, sizes)], starts)
    return (found ^ found >> np.uint64(32)) * _MIX


def run_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """The hash of the ``size`` words from each position on."""
    found = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for step in range(size):
        found = (found ^ words[step : step + len(found)]) * _MIX
        found ^= found >> np.uint64(29)
    return found


def anchors(words: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows that lie within a document: where each begins, its anchor's place and hash."""
    grams = run_hashes(words, GRAM)
    count = max(len(words) - WINDOW + 1, 0)
    least, place = grams[:count].copy(), np.arange(count)
    for step in range(1, WINDOW - GRAM + 1):
        other = grams[step : step + count]
        less = other < least
        least[less] = other[less]
        place[less] = np.flatnonzero(less) + step
    ends = np.repeat(starts[1:], np.diff(starts))[:count]
    inside = np.flatnonzero(np.arange(count) + WINDOW <= ends)
    return inside, place[inside], least[inside].view(np.int64)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The distinct anchors of each document; ``known`` where this slice has two documents with it.

    Of those only one also goes to the common check, so that an anchor which
    all documents share sends one row per slice there.
    """
    for batch in batches:
        ids, done = batch["id"].to_numpy(zero_copy_only=False), 0
        for part in text_slices(batch["text"]):
            words, places, starts = unique_words(part)
            window, place, found = anchors(word_keys(words)[places], starts)
            fresh = np.concatenate([[True], place[1:] != place[:-1]])[: len(place)]
            owner = np.searchsorted(starts, window[fresh], side="right") - 1
            # Owners rise with the position, so a stable sort by anchor orders pairs.
            order = np.argsort(found[fresh], kind="stable")
            hashes, owner = found[fresh][order], owner[order]
            distinct = np.concatenate([[True], (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])[: len(order)]
            hashes, own = hashes[distinct], ids[done : done + len(part)][owner[distinct]]
            done += len(part)
            first = np.concatenate([[True], hashes[1:] != hashes[:-1]])[: len(hashes)]
            shared = np.repeat(np.diff(np.append(np.flatnonzero(first), len(hashes))) > 1, np.diff(np.append(np.flatnonzero(first), len(hashes))))
            for rows, known in ((first, False), (shared, True)):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(hashes[rows]), pa.array(own[rows]), pa.array(np.full(rows.sum(), known))], ["anchor", "id", "known"]
                )


def _shared_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows that are known to be shared, and those whose neighbour in order has the same anchor."""
    last = None  # a row whose next neighbour is still to come, and whether the one before it matched
    for batch in batches:
        known, anchor, own = (batch[c].to_numpy(zero_copy_only=False) for c in ("known", "anchor", "id"))
        out = [(anchor[known], own[known])]
        anchor, own = anchor[~known], own[~known]
        if last is not None:
            anchor, own = np.append(last[0], anchor), np.append(last[1], own)
        if len(anchor):
            same = anchor[1:] == anchor[:-1]
            before = np.append(last is not None and last[2], same)
            shared = before[:-1] | same
            out.append((anchor[:-1][shared], own[:-1][shared]))
            last = anchor[-1:], own[-1:], bool(before[-1])
        yield _pairs(np.concatenate([x for x, _ in out]), np.concatenate([x for _, x in out]))
    if last is not None and last[2]:
        yield _pairs(*last[:2])


def _pairs(anchor: np.ndarray, own: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(anchor), pa.array(own)], ["anchor", "id"])


def shared_anchors(docs: DataFrame) -> DataFrame:
    """For each document (id, text) with any: its anchors that another one has, and the crowded ones."""
    rows = docs.mapInArrow(_anchor_rows, "anchor bigint, id bigint, known boolean")
    # Rows that need no check are dealt by document.
    dealt = rows.repartition(F.when(F.col("known"), F.col("id")).otherwise(F.col("anchor")))
    shared = materialize(dealt.sortWithinPartitions("known", "anchor").mapInArrow(_shared_rows, "anchor bigint, id bigint"), "anchors")
    crowded = shared.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("crowded"))
    crowded = materialize(crowded, "crowded-anchors")
    if crowded.count() <= BROADCAST_ROWS:
        crowded = F.broadcast(crowded)
    return shared.join(crowded, "anchor", "left").groupBy("id").agg(
        F.collect_set("anchor").alias("anchors"), F.collect_set(F.when(F.col("crowded"), F.col("anchor"))).alias("crowded")
    )


@F.arrow_udf(BinaryType())
def _packed(texts: pa.Array) -> pa.Array:
    """Words joined by single spaces and compressed, as texts cross the network twice."""
    pack = zstandard.ZstdCompressor(6).compress
    return pa.array([pack(b" ".join((t or b"").split())) for t in texts.cast(pa.binary()).to_pylist()], pa.binary())


def _digest(words: list[bytes]) -> str:
    return hashlib.sha256(b" ".join(words)).hexdigest()


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document's size, digest and stretches around shared anchors."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for begin in range(0, len(batch), CUT_ROWS):
            rows = batch.slice(begin, CUT_ROWS)
            texts = [unpack(t) for t in rows["text"].to_pylist()]
            open_ = np.flatnonzero(rows["anchors"].is_valid().to_numpy(zero_copy_only=False))
            stretches: list[list[dict]] = [[] for _ in texts]
            leads: dict[tuple[int, int], tuple[int, dict]] = {}
            done = 0
            for part in text_slices(pa.array([texts[i] for i in open_], pa.binary()).cast(pa.string())):
                own = open_[done : done + len(part)]
                done += len(part)
                for i, found in zip(own, _stretches(part, rows["anchors"].take(pa.array(own)), rows["crowded"].take(pa.array(own)))):
                    id = rows["id"][int(i)].as_py()
                    for route, start, first, size in found:
                        words = texts[i][first : first + size]
                        # A window that goes its own way is told apart by all 128 bits, the route being half of them.
                        own_way, name = struct.unpack("<qq", hashlib.blake2b(words, digest_size=16).digest())
                        stretch = {"route": own_way if route is None else route, "start": start, "stretch": name, "words": None}
                        stretches[i].append(stretch)
                        # Of equal stretches here only that of the first document goes to the index.
                        key = stretch["route"], name
                        if key not in leads or id < leads[key][0]:
                            leads[key] = id, stretch, words
            for _, stretch, words in leads.values():
                stretch["words"] = words.decode()
            yield pa.RecordBatch.from_arrays(
                [
                    rows["row"], rows["file"], rows["line"], rows["id"],
                    pa.array([t.count(b" ") + 1 if t else 0 for t in texts], pa.int64()),
                    pa.array([hashlib.sha256(t).digest() for t in texts], pa.binary()),
                    pa.array(stretches, _STRETCHES),
                ],
                ["row", "file", "line", "id", "n_words", "sha256", "stretches"],
            )


def _stretches(texts: pa.Array, shared: pa.Array, crowded: pa.Array) -> Iterator[list[tuple]]:
    """For each text: the route, first word, first byte and bytes of every stretch to look up.

    The route is that of the anchor, or None where the stretch is one window
    that goes its own way.
    """
    words, places, starts = unique_words(texts)
    window, place, found = anchors(word_keys(words)[places], starts)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False)[places] + 1
    bounds = np.searchsorted(window, starts)
    for i in range(len(texts)):
        here = slice(bounds[i], bounds[i + 1])
        wanted = np.isin(found[here], shared[i].values.to_numpy())
        begins, anchor, at = window[here][wanted] - starts[i], found[here][wanted], place[here][wanted]
        alone = np.isin(anchor, crowded[i].values.to_numpy(zero_copy_only=False))
        new = np.concatenate([[True], (at[1:] != at[:-1]) | alone[1:] | (begins[1:] != begins[:-1] + 1)])[: len(at)]
        heads = np.flatnonzero(new)
        tails = np.append(heads[1:], len(at))[: len(heads)] - 1
        bytes_ = np.concatenate([[0], np.cumsum(sizes[starts[i] : starts[i + 1]])])
        first, end = bytes_[begins[heads]], bytes_[begins[tails] + WINDOW] - 1
        routes = [None if own else int(a) for own, a in zip(alone[heads], anchor[heads])]
        yield list(zip(routes, begins[heads].tolist(), first.tolist(), (end - first).tolist()))


_STRETCHES = pa.list_(pa.struct([("route", pa.int64()), ("start", pa.int64()), ("stretch", pa.int64()), ("words", pa.string())]))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Index the stretches of whole routes together and look every window up."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        while len(batch):
            route = batch["route"].to_numpy()
            if held and size >= INDEX_WORDS and route[0] != held[-1]["route"][-1].as_py():
                yield _look_up(held)
                held, size = [], 0
            # Take up to the end of a route once the index is full.
            stop = len(batch) if size < INDEX_WORDS else int(np.searchsorted(route, route[0], side="right"))
            held.append(batch.slice(0, stop))
            size += int(held[-1]["words"].nbytes) // 6
            batch = batch.slice(stop)
    if held:
        yield _look_up(held)


def _look_up(held: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(held).sort_by([("route", "ascending"), ("stretch", "ascending"), ("id", "ascending")]).combine_chunks()
    route, stretch = table["route"].to_numpy(), table["stretch"].to_numpy()
    fresh = np.concatenate([[True], (route[1:] != route[:-1]) | (stretch[1:] != stretch[:-1])])
    table = table.filter(pa.array(fresh)).combine_chunks()
    words, places, starts = unique_words(table["words"].chunk(0).cast(pa.large_string()))
    sizes = np.diff(starts)
    text = np.insert(places + 1, starts[1:], 0)
    own = np.repeat(table["id"].to_numpy(), sizes + 1)
    found = first_seen(text, own, WINDOW)
    begins = starts[:-1] + np.arange(len(sizes))
    counts = sizes - WINDOW + 1
    ends = np.cumsum(counts)
    flat = found[np.repeat(begins - ends + counts, counts) + np.arange(ends[-1])]
    lists = pa.ListArray.from_arrays(np.concatenate([[0], ends]).astype(np.int32), flat)
    return pa.RecordBatch.from_arrays([table["route"].chunk(0), table["stretch"].chunk(0), lists], ["route", "stretch", "firsts"])


def remove_repeats(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_removed, kept_sha256 and removed, the starts of removed windows.

    Ids are whole numbers. A window goes when its words also start in a
    document with a smaller id; rows that repeat an id do not affect each
    other, and a null id comes last. A null or empty text has no words. The
    digest is of the words that stay, joined by single spaces. An empty table
    gives an empty result, and other columns are ignored.
    """
    last = F.lit((1 << 63) - 1)
    # Anchors come back by a row's place, as many rows may share an id or have none. Should
    # two places be equal, both rows get the anchors of both, which changes no result.
    place = F.shiftleft("key.row.file", 36).bitwiseXOR(F.col("key.row.line"))
    own = numbered(docs, text, id).select("key.row.*", place.alias("place"), F.coalesce("key.id", last).cast("bigint").alias("id"), "text")
    shared = shared_anchors(own.select(F.col("place").alias("id"), "text")).withColumnRenamed("id", "place")
    joined = own.withColumn("text", _packed("text")).join(shared, "place", "left").select(
        F.monotonically_increasing_id().alias("row"), "file", "line", "id", "text", "anchors", "crowded"
    )
    cut = materialize(
        joined.mapInArrow(
            _cut, "row bigint, file bigint, line bigint, id bigint, n_words bigint, sha256 binary, "
            "stretches array<struct<route:bigint,start:bigint,stretch:bigint,words:string>>"
        ),
        "stretches",
    )
    stretches = cut.select("row", "id", F.inline("stretches"))
    firsts = (
        stretches.where("words IS NOT NULL").select("route", "stretch", "id", "words")
        .repartition("route").sortWithinPartitions("route").mapInArrow(_search, "route bigint, stretch bigint, firsts array<bigint>")
    )
    earlier = F.expr("filter(transform(firsts, (f, i) -> if(f < id, start + i, null)), x -> x is not null)")
    removed = (
        stretches.drop("words").join(firsts, ["route", "stretch"]).select("row", earlier.alias("removed")).where(F.size("removed") > 0)
        .groupBy("row").agg(F.flatten(F.collect_list("removed")).alias("removed"))
    )

    @F.arrow_udf("struct<n_removed:bigint,kept_sha256:string>")
    def finish(texts: pa.Array, removed: pa.Array) -> pa.Array:
        out = []
        for text, windows in zip(texts, removed):
            if not windows.is_valid:
                out.append((0, None))
                continue
            words = zstandard.ZstdDecompressor().decompress(text.as_py()).split()
            gone = np.zeros(len(words) + 1, np.int64)
            begins = np.unique(windows.values.to_numpy())
            gone[begins] += 1
            np.subtract.at(gone, begins + WINDOW, 1)
            stay = np.cumsum(gone)[:-1] == 0
            out.append((int((~stay).sum()), _digest([w for w, s in zip(words, stay) if s])))
        counts, digests = zip(*out) if out else ((), ())
        return pa.StructArray.from_arrays([pa.array(counts, pa.int64()), pa.array(digests, pa.string())], ["n_removed", "kept_sha256"])

    # Texts are read again by their place rather than written with the stretches.
    texts = own.select("file", "line", _packed("text").alias("text"))
    judged = cut.select("row", "file", "line", "id", "n_words", "sha256").join(removed, "row", "left").join(texts, ["file", "line"])
    ended = judged.select("id", "n_words", "sha256", finish(F.when(F.col("removed").isNotNull(), F.col("text")), "removed").alias("end"), "removed")
    return ended.select(
        F.when(F.col("id") != last, F.col("id")).alias("id"), "n_words", "end.n_removed",
        F.coalesce("end.kept_sha256", F.lower(F.hex("sha256"))).alias("kept_sha256"), "removed",
    )
