"""Packing documents into fixed-length token sequences by best-two-fit.

A sequence is filled greedily with the longest piece that still fits. If a
gap remains, its smallest piece is taken out again when two unpacked pieces
fill the widened gap more tightly. Only lengths take part, so a task packs
hundreds of thousands of pieces at once and leaves at most one loosely filled
sequence behind.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain
from string import ascii_letters, digits
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import materialize, text_slices, unique_words

CAPACITY = 2048
END_OF_DOCUMENT = 0
PIECES_PER_TASK = 200_000
KNOWN_WORDS = 700_000
# Larger slices repeat more of their words, which are then looked up once.
SLICE_BYTES = 4 << 20

# After one of these letters or digits, closing marks always begin a token of their own.
CLOSING = ".,!?;:%&*$#)"
BEFORE_CLOSING = pa.array([*ascii_letters, *digits, *"ßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"], pa.large_string())


class ByteLetters(dict):
    """Characters as a byte-level vocabulary spells them, found out as they come up."""

    def __missing__(self, character: int) -> str:
        from tokenizers.pre_tokenizers import ByteLevel

        spelled = ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(character))
        self[character] = "".join(part for part, _ in spelled)
        return self[character]


class WordTokens:
    """Token ids of texts, looked up word by word.

    For byte-level tokenizers that lower-case, split at white space and drop
    it, so that a text's tokens are its words' tokens in order. A distinct word is tokenized once
    as long as at most ``KNOWN_WORDS`` are remembered.
    """

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        from tokenizers import Tokenizer

        self.tokenizer, self.letters = Tokenizer.from_file(path), ByteLetters()
        added = self.tokenizer.get_added_tokens_decoder().values()
        self.added = "|".join(re.escape(token.content) for token in added) or "$^"
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {"": 0}
        self.ids, self.sizes = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text."""
        words, places, starts = unique_words(texts)
        # In lower case, a word may come to hold an added token, which counts only as it is written.
        lowered = pc.ascii_lower(words)
        words = pc.if_else(pc.match_substring_regex(lowered, self.added), words, lowered)
        stems = pc.ascii_rtrim(words, characters=CLOSING)
        stems = pc.if_else(pc.is_in(pc.utf8_slice_codeunits(stems, -1), BEFORE_CLOSING), stems, words)
        closed = pc.not_equal(pc.binary_length(stems), pc.binary_length(words))
        tails = cut_fronts(words, stems)
        ids, sizes = self.lookup(pa.concat_arrays([stems, tails]))
        # A word's ids are those of its stem and then those of its closing marks.
        order = np.arange(2 * len(words)).reshape(2, -1).T.ravel()
        ids, sizes = pick(ids, sizes, order), sizes.reshape(2, -1).sum(axis=0)
        ids, sizes = pick(ids, sizes, places), sizes[places]
        bounds = np.concatenate([[0], np.cumsum(sizes)])[starts]
        for start, end in zip(bounds[:-1], bounds[1:]):
            yield ids[start:end]

    def tokenize(self, words: list[str]) -> list[list[int]]:
        """The ids of each word.

        Words of lower-case letters pass the tokenizer's own clean-up and
        splitting unchanged, so they go straight to its vocabulary.
        """
        plain = [w.isalpha() and w == w.lower() and (w.isascii() or is_normalized("NFC", w)) for w in words]
        others = iter(self.tokenizer.encode_batch([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        tokenize, letters = self.tokenizer.model.tokenize, self.letters
        return [
            [t.id for t in tokenize(w if w.isascii() else w.translate(letters))] if p else next(others).ids
            for w, p in zip(words, plain)
        ]

    def lookup(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The words' ids, one word after the other, and how many each has."""
        coded = words.dictionary_encode()
        if len(self.places) > KNOWN_WORDS:
            self.forget()
        names = coded.dictionary.to_pylist()
        # A word seen for the first time takes the next place.
        first, places = len(self.places), self.places
        known = np.fromiter([places.setdefault(w, len(places)) for w in names], np.int64, len(names))
        new = [names[i] for i in np.flatnonzero(known >= first)]
        for i in range(0, len(new), 10_000):
            found = self.tokenize(new[i : i + 10_000])
            self.ids = np.concatenate([self.ids, np.fromiter(chain.from_iterable(found), np.uint32)])
            self.sizes = np.concatenate([self.sizes, np.fromiter(map(len, found), np.int64, len(found))])
        known = known[coded.indices.to_numpy()]
        return pick(self.ids, self.sizes, known), self.sizes[known]


def cut_fronts(words: pa.Array, fronts: pa.Array) -> pa.Array:
    """What is left of each word after the front that it begins with."""
    sizes = [pc.binary_length(x).to_numpy(zero_copy_only=False).astype(np.int64) for x in (words, fronts)]
    left = sizes[0] - sizes[1]
    _, offsets, data = words.buffers()
    ends = np.frombuffer(offsets, np.int64)[words.offset + 1 : words.offset + 1 + len(words)]
    bounds = np.concatenate([[0], np.cumsum(left)])
    places = np.repeat(ends - bounds[1:], left) + np.arange(bounds[-1])
    rest = np.frombuffer(data or b"", np.uint8)[places]
    return pa.LargeStringArray.from_buffers(len(words), pa.py_buffer(bounds), pa.py_buffer(rest))


def pick(values: np.ndarray, sizes: np.ndarray, order: np.ndarray) -> np.ndarray:
    """The runs of ``values``, which have the given sizes, in another order."""
    firsts, wanted = (np.cumsum(sizes) - sizes)[order], sizes[order]
    ends = np.cumsum(wanted)
    return values[np.repeat(firsts - ends + wanted, wanted) + np.arange(wanted.sum())]


@lru_cache(maxsize=1)
def _word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def tokenized_pieces(
    docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id",
    capacity: int = CAPACITY, with_ids: bool = True,
) -> DataFrame:
    """Pieces of at most ``capacity`` tokens: id, piece, start, length, ids_crc32 and, if asked for, ids.

    Every document ends with ``END_OF_DOCUMENT``; one that is longer than a
    sequence is cut, and only its last piece may be shorter.
    """
    kind = "array<struct<start:bigint,length:bigint,ids_crc32:bigint" + (",ids:array<int>" if with_ids else "") + ">>"

    @F.arrow_udf(kind)
    def cut(texts: pa.Array) -> pa.Array:
        counts, starts, lengths, sums, tokens = [], [], [], [], []
        for part in text_slices(texts, SLICE_BYTES):
            for ids in _word_tokens(tokenizer).encode(part):
                ids = np.append(ids, END_OF_DOCUMENT).astype("<u4")
                begin = range(0, len(ids), capacity)
                counts.append(len(begin))
                for start in begin:
                    piece = ids[start : start + capacity]
                    starts.append(start)
                    lengths.append(len(piece))
                    sums.append(zlib.crc32(piece.tobytes()))
                    if with_ids:
                        tokens.append(piece.view(np.int32))
        fields = {"start": pa.array(starts, pa.int64()), "length": pa.array(lengths, pa.int64()), "ids_crc32": pa.array(sums, pa.int64())}
        if with_ids:
            flat = np.concatenate([*tokens, np.zeros(0, np.int32)])
            fields["ids"] = pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32), flat)
        rows = pa.StructArray.from_arrays(list(fields.values()), list(fields))
        return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(counts)]).astype(np.int32), rows)

    # Were it deterministic, Spark would run it a second time, in a filter on texts without pieces.
    once = cut.asNondeterministic()
    cuts = docs.select(F.col(id).alias("id"), once(F.col(text)).alias("pieces"))
    return cuts.select("id", F.posexplode("pieces").alias("piece", "of")).select("id", "piece", "of.*")


def best_two_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """For each piece its sequence's number and its offset there."""
    order = np.argsort(lengths, kind="stable")
    bounds = np.searchsorted(lengths[order], np.arange(capacity + 2)).tolist()
    bottom, top = bounds[:-1], bounds[1:]  # the unpacked pieces of each length
    left = sum(1 << size for size in range(1, capacity + 1) if top[size] > bottom[size])
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)

    def longest(limit: int) -> int:
        """The longest unpacked length up to ``limit``; below 1 if there is none."""
        return (left & (2 << limit) - 1).bit_length() - 1 if limit > 0 else 0

    def take(size: int) -> int:
        nonlocal left
        top[size] -= 1
        if top[size] == bottom[size]:
            left ^= 1 << size
        return order[top[size]]

    number = 0
    while left:
        chosen, gap = [], capacity
        while (size := longest(gap)) > 0:
            chosen.append(take(size))
            gap -= size
        if gap and left:
            back = int(lengths[chosen[-1]])
            pair = tightest_pair(longest, lambda size: top[size] - bottom[size] > 1, back, gap + back)
            if pair:
                chosen.pop()
                top[back] += 1
                left |= 1 << back
                chosen += [take(size) for size in pair]
        ends = np.cumsum(lengths[chosen])
        sequence[chosen], offset[chosen] = number, ends - lengths[chosen]
        number += 1
    return sequence, offset


def place_rows(rows: np.ndarray, lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each row with its sequence's name and its offset there, whatever order the rows arrive in.

    A task that is repeated after a loss therefore finds the same places.
    """
    order = np.argsort(rows)
    rows = rows[order]
    sequence, offset = best_two_fit(lengths[order], capacity)
    # A sequence is named for one of its own rows, which no other task has.
    last = np.full(sequence.max() + 1, -1, np.int64)
    np.maximum.at(last, sequence, rows)
    return rows, last[sequence], offset


def tightest_pair(longest, several, least: int, room: int) -> tuple[int, int] | None:
    """The two unpacked lengths with the largest sum over ``least`` and up to ``room``."""
    best, pair, size = least, None, longest(room - 1)
    while size > 0 and 2 * size > best and best < room:
        other = longest(min(size, room - size))
        if other == size and not several(size):
            other = longest(size - 1)
        if other > 0 and size + other > best:
            best, pair = size + other, (size, other)
        size = longest(size - 1)
    return pair


def pack(
    docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id",
    capacity: int = CAPACITY, with_ids: bool = True,
) -> DataFrame:
    """The pieces of ``tokenized_pieces`` with sequence_id and offset.

    Every sequence is filled without gaps from offset 0. A null or empty text
    gives one piece that holds only the end of the document. Rows that repeat
    an id, or have none, are packed like any other; an empty table gives an
    empty result, and other columns are ignored.
    """
    pieces = materialize(
        tokenized_pieces(docs, tokenizer, text, id, capacity, with_ids).select(
            F.monotonically_increasing_id().alias("row"), "*"
        ),
        "pieces",
    )

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b["row"].to_numpy(), b["length"].to_numpy()) for b in batches if len(b)]
        if not parts:
            return
        placed = place_rows(*(np.concatenate(x) for x in zip(*parts)), capacity)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in placed], ["row", "sequence_id", "offset"])

    tasks = -(-pieces.count() // PIECES_PER_TASK) or 1
    placed = pieces.select("row", "length").repartition(tasks).mapInArrow(place, "row bigint, sequence_id bigint, offset bigint")
    return pieces.join(placed, "row").drop("row")
