"""Documents that contain a benchmark item, allowing for edits.

Items and texts are compared in lower case with everything but letters and
digits reduced to single spaces. An item of n characters may differ in n /
``CHARACTERS_PER_EDIT`` edits. Cut into one piece more than that, at least one
piece survives unchanged, so the exact hits of all pieces, found in one pass
over the text, are the only places to look. There Myers' bit-parallel
algorithm computes the edit distance to the best stretch of text. An item
that is too short for an edit matches as whole words only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CHARACTERS_PER_EDIT = 20
# Items searched for at once; more are taken in blocks of this size.
BLOCK_ITEMS = 10_000

_PLAIN = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def plain(text: str) -> str:
    """The compared form, one character per UTF-8 byte, between spaces."""
    words = text.lower().encode().translate(_PLAIN).split()
    return f" {b' '.join(words).decode('latin-1')} "


def edit_distance(item: str, text: str, most: int) -> tuple[int, int] | None:
    """The fewest edits from ``item`` to any stretch of ``text`` and where it ends; None above ``most``."""
    size = len(item)
    full, top = (1 << size) - 1, 1 << size - 1
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    plus, minus, score = full, 0, size
    best, end = min(size, most + 1), 0
    for i, c in enumerate(text):
        equal = places.get(c, 0)
        vertical = equal | minus
        carried = ((equal & plus) + plus ^ plus) | equal
        up = minus | ~(carried | plus) & full
        down = plus & carried
        score += bool(up & top) - bool(down & top)
        up, down = up << 1 & full, down << 1 & full
        plus, minus = down | ~(vertical | up) & full, up & vertical
        if score < best:
            best, end = score, i + 1
    return (best, end) if best <= most else None


class Searcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[object, str]]) -> None:
        import ahocorasick

        self.items = [(id, form) for id, text in items if (form := plain(text or "")).strip()]
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (_, form) in enumerate(self.items):
            count = len(form) // CHARACTERS_PER_EDIT + 1
            cuts = [len(form) * i // count for i in range(count + 1)]
            for start, end in zip(cuts, cuts[1:]):
                pieces.setdefault(form[start:end], []).append((number, end))
        self.pieces = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.pieces.add_word(piece, places)
        if pieces:
            self.pieces.make_automaton()

    def search(self, text: str) -> list[tuple[object, int]]:
        """(item id, edits) for every item in the text, with its fewest edits."""
        found: dict[int, int] = {}
        if not self.items:
            return []
        form, tried = plain(text), set()
        for last, places in self.pieces.iter(form):
            for number, end in places:
                begin = last + 1 - end
                item = self.items[number][1]
                most = len(item) // CHARACTERS_PER_EDIT
                # Pieces of one copy begin within the allowed edits of each other.
                if found.get(number) == 0 or (number, begin) in tried:
                    continue
                tried.add((number, begin))
                if form.startswith(item, max(begin, 0)):
                    found[number] = 0
                    continue
                match = edit_distance(item, form[max(begin - most, 0) : begin + len(item) + most], most)
                if match:
                    found[number] = min(match[0], found.get(number, most))
        return [(self.items[number][0], edits) for number, edits in sorted(found.items())]


def leaks(items: list[tuple[object, str]], kind: str, docs: DataFrame, text: Column) -> Column:
    """An array of (item_id, edits) for every text; empty for null texts."""
    shared = docs.sparkSession.sparkContext.broadcast(items)

    @F.arrow_udf(f"array<struct<item_id:{kind},edits:int>>")
    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        searcher = Searcher(shared.value)
        for texts in batches:
            found = [[{"item_id": id, "edits": edits} for id, edits in searcher.search(t or "")] for t in texts.to_pylist()]
            yield pa.array(found, pa.list_(pa.struct([("item_id", pa.int64() if kind == "bigint" else pa.string()), ("edits", pa.int32())])))

    # Were it deterministic, Spark would search twice: once more in a filter on texts without hits.
    return search.asNondeterministic()(text)


def blocks(benchmark: DataFrame, text: str = "text", id: str = "item_id") -> Iterator[tuple[list[tuple[object, str]], str]]:
    """The benchmark in blocks that fit any task, and the type of their ids."""
    kind = "bigint" if benchmark.schema[id].dataType.simpleString() in ("bigint", "int") else "string"
    rows = benchmark.select(F.col(id).cast(kind), F.col(text)).toLocalIterator()
    while block := [tuple(row) for row in islice(rows, BLOCK_ITEMS)]:
        yield block, kind


def find_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per document and benchmark item in it: id, item_id, edits.

    Items without a letter or digit match nothing, and neither do null texts.
    Repeated documents and repeated items each give their own rows; an empty
    table on either side gives an empty result. Other columns are ignored.
    """
    found = None
    for items, kind in blocks(benchmark):
        hits = docs.select(F.col(id).alias("id"), leaks(items, kind, docs, F.col(text)).alias("hits")).select("id", F.inline("hits"))
        found = hits if found is None else found.union(hits)
    if found is None:
        return docs.select(F.col(id).alias("id"), F.lit(0).cast("bigint").alias("item_id"), F.lit(0).alias("edits")).limit(0)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any benchmark item."""
    for items, kind in blocks(benchmark):
        docs = docs.where(F.size(leaks(items, kind, docs, F.col(text))) == 0)
    return docs
