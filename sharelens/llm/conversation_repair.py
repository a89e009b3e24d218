"""Repairs conversations whose turns are damaged, by the cheapest edits.

A repaired conversation is empty, or an optional system turn followed by
user and assistant turns in pairs. Its turns are edited in order:

* ``K`` keeps a turn for nothing,
* ``R`` gives it the role that is due, user or assistant, for 3,
* ``D`` deletes it for 4; blank and duplicate turns must go,
* ``I`` inserts an empty turn of the role that is due, for 3.

A truncated turn that stays costs 3 more. Of equally cheap repairs the one
whose letters come first in ASCII order is taken.

One whole number stands for a repair: its high digits are the cost, and each
letter has a digit of its own below them, from left to right, with zeros where
the repair has ended. The smallest number is therefore the wanted repair, and
the search is a shortest path over (turn, role reached) with integer weights.

Numbers would grow with the conversation, so it is searched in blocks of
turns. At the end of a block at most four repairs are left, one for each role
reached; from there on, their rank takes the place of their letters.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BLOCK_TURNS = 100
ROWS = 5_000

# The role reached so far, by its initial ("" before the first turn), and the role due next.
DUE = {"": "u", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
COSTS = {"K": 0, "R": 3, "D": 4, "I": 3}
TRUNCATED = 3
DIGIT = 3  # bits of a letter
CODES = {"D": 1, "I": 2, "K": 3, "R": 4}
LETTERS = {code: letter for letter, code in CODES.items()}
SPACE = " \t\n\v\f\r"


class Repairs:
    """The cheapest repairs of the turns seen so far, one for each role reached."""

    def __init__(self) -> None:
        # Role reached, cost, letters block by block (a linked list) and digest, in order of the letters.
        self.finished = [("", 0, None, hashlib.sha256())]
        self.block: list[tuple[str, str, str | None]] = []

    def add(self, role: str, text: str, fault: str | None) -> None:
        self.block.append((role, text, fault))
        if len(self.block) == BLOCK_TURNS:
            found, width = self.search()
            letters_only = (1 << DIGIT * width) - 1
            self.finished = [self.apply(number, width) for number, _ in sorted(found.values(), key=lambda path: path[0] & letters_only)]
            self.block = []

    def result(self) -> tuple[int, str, str]:
        """Cost, letters and digest of the whole conversation's repair."""
        found, width = self.search()
        found = insert_turns(found, width)
        _, cost, letters, digest = self.apply(min(found[state] for state in ("", "a") if state in found)[0], width)
        blocks = []
        while letters:
            letters, block = letters
            blocks.append(block)
        return cost, "".join(reversed(blocks)), digest.hexdigest()

    def search(self) -> tuple[dict[str, tuple[int, int]], int]:
        """For each role reached by the end of the block its smallest number and how many digits that uses.

        Numbers have ``width`` digits below the cost, the second result: one for the rank
        of the earlier letters, one for each turn, and two for those inserted before each turn and at the end.
        """
        width = 3 * len(self.block) + 3
        found = {
            state: ((cost << DIGIT * width) + (rank << DIGIT * (width - 1)), 1)
            for rank, (state, cost, _, _) in enumerate(self.finished)
        }
        for role, _, fault in self.block:
            before, found = insert_turns(found, width), {}
            more = TRUNCATED if fault == "truncated" else 0
            for state, path in before.items():
                edits = [("D", state, 0)]
                if fault not in ("blank", "duplicate"):
                    edits.append(("R", DUE[state], more))
                    if role[:1] == DUE[state] or (state, role[:1]) == ("", "s"):
                        edits.append(("K", role[:1], more))
                for letter, reached, extra in edits:
                    longer = extend(path, letter, width, extra)
                    found[reached] = min(found.get(reached, longer), longer)
        return found, width

    def apply(self, number: int, width: int) -> tuple:
        """The entry of ``finished`` for the repair that ``number`` stands for."""
        digits = [number >> DIGIT * place & 7 for place in range(width - 1, -1, -1)]
        state, _, earlier, digest = self.finished[digits[0]]
        letters, digest, turns = "".join(LETTERS[d] for d in digits[1:] if d), digest.copy(), iter(self.block)
        for letter in letters:
            role, text = ("", "") if letter == "I" else next(turns)[:2]
            if letter == "D":
                continue
            if letter != "K":
                role = ROLES[DUE[state]]
            digest.update(f"{chr(10) if state else ''}{role}:{text}".encode())
            state = role[:1]
        return state, number >> DIGIT * width, (earlier, letters), digest


def extend(path: tuple[int, int], letter: str, width: int, extra: int = 0) -> tuple[int, int]:
    """A repair with one more letter."""
    number, used = path
    return number + (COSTS[letter] + extra << DIGIT * width) + (CODES[letter] << DIGIT * (width - used - 1)), used + 1


def insert_turns(found: dict[str, tuple[int, int]], width: int) -> dict[str, tuple[int, int]]:
    """The smallest numbers when turns may be inserted; a third in a row would only come back to the same role."""
    found = dict(found)
    for reached, befores in (("u", ("", "s", "a")), ("a", ("u",))):
        paths = [extend(found[state], "I", width) for state in befores if state in found]
        if reached in found:
            paths.append(found[reached])
        if paths:
            found[reached] = min(paths)
    return found


def find_fault(text: str, repeated: bool) -> str | None:
    """The first fault of a turn."""
    said = text.rstrip(SPACE)
    if not said:
        return "blank"
    return "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None


def repair(conversation, turns: Iterator[tuple]) -> tuple:
    """The output row of one conversation, from its (turn, role, text, repeated) in order."""
    repairs, faults, illegal = Repairs(), {"blank": 0, "duplicate": 0, "truncated": 0, None: 0}, 0
    first, last, numbers, before = None, None, 0, None
    for turn, role, text, repeated in turns:
        if role is None:  # no turn
            continue
        if turn is not None:
            first, numbers, last = turn if first is None else first, numbers + (turn != last), turn
        fault = find_fault(text, repeated)
        faults[fault] += 1
        if before is not None:
            illegal += before + role[:1] not in ("su", "ua", "au")
        before = role[:1]
        repairs.add(role, text, fault)
    gaps = last - first + 1 - numbers if numbers else 0
    return conversation, gaps, faults["blank"], faults["duplicate"], faults["truncated"], illegal, *repairs.result()


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation: what is wrong with its turns and how they are repaired.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.

    * ``gaps``: turn numbers missing between the smallest and the largest;
    * ``blank``, ``duplicate``, ``truncated``: turns by their first fault: only white
      space, the role and text of an earlier turn, no closing ``.``, ``!`` or ``?``;
    * ``illegal``: neighbours whose roles don't follow each other;
    * ``cost``, ``audit``: the cheapest repair and its letters;
    * ``repaired_sha256``: digest of its ``role:text`` lines.

    Turns are taken by number, null first, then by role and text. A null role
    or text is empty, but a row with neither is no turn: it only names a
    conversation, which may have no turns at all. A null id is a conversation
    of its own. An empty table gives an empty result.

    A conversation is read once, as a stream, by the task that holds it: its
    digest needs all turns in order. Only a block of turns is held at a time.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    columns = (
        f"conv_id {kind}, gaps bigint, blank bigint, duplicate bigint, truncated bigint, illegal bigint, "
        "cost bigint, audit string, repaired_sha256 string"
    )
    names = [column.split()[0] for column in columns.split(", ")]

    def repair_all(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
        repaired = (repair(id, (row[1:] for row in own)) for id, own in groupby(rows, key=lambda row: row[0]))
        while some := list(islice(repaired, ROWS)):
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*some)], names)

    # One shuffle serves both: equal turns lie in the same task as their conversation.
    is_turn = F.col("role").isNotNull() | F.col("text").isNotNull()
    filled = [F.when(is_turn, F.coalesce(name, F.lit(""))).alias(name) for name in ("role", "text")]
    together = turns.select("conv_id", F.col("turn").cast("bigint").alias("turn"), *filled).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    marked = together.withColumn("repeated", F.row_number().over(same) > 1)
    return marked.sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(repair_all, columns)
