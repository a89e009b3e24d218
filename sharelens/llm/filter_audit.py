"""What each of five document filters removes, in every order of applying them.

A document fails

* A with fewer than 100 words,
* B when fewer than 80% of its words are distinct,
* C when more than 10% of its characters are capital letters A-Z,
* D when it holds one of ``#$%&*|``,
* E when its text repeats that of a document with a smaller id.

How filters interact depends only on which of them each document fails, so
documents are counted by that first: at most 32 cells for each part of the
table. Every cell is then folded over all 120 orders, a constant array that
goes to the tasks with the plan. This gives 600 weighted steps, and the steps
of a part's cells are added up element by element.
"""

from __future__ import annotations

from itertools import permutations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FILTERS = "ABCDE"
ORDERS = ["".join(order) for order in permutations(FILTERS)]
COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost")


def failed_filters(text: Column, words: Column) -> Column:
    """The letters of the filters A to D that a text fails."""
    capitals = F.length(F.regexp_replace(text, "[^A-Z]+", ""))
    fails = {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * capitals.cast("bigint") > 10 * F.length(text),
        "D": text.rlike("[#$%&*|]"),
    }
    return F.concat(*[F.when(failed, letter).otherwise("") for letter, failed in fails.items()])


def count_cells(docs: DataFrame, labels: DataFrame, text: str, id: str, part: str) -> DataFrame:
    """Columns part, failed, documents, good, toxic: the documents of a part that fail exactly those filters."""
    texts = docs.select(
        F.col(id).alias("id"), F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )
    texts = texts.withColumn("words", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    checked = texts.select("id", "part", F.sha2("text", 256).alias("digest"), failed_filters(F.col("text"), F.col("words")).alias("failed"))
    marks = labels.groupBy(F.col(id).alias("id")).agg(
        *[F.max(F.when(F.col(source) == 1, 1).otherwise(0)).alias(name) for source, name in (("quality", "good"), ("toxic", "toxic"))]
    )
    marked = checked.join(marks, "id", "left").fillna(0, ["good", "toxic"])

    # Copies collapse before they are shuffled. Each text's first document then leaves its copies.
    group = ["part", "failed", "good", "toxic"]
    copies = marked.groupBy("digest", *group).agg(F.count("*").alias("copies"), F.min("id").alias("first"))
    rank = F.row_number().over(Window.partitionBy("digest").orderBy(F.col("first").asc_nulls_last(), *group))
    firsts = copies.withColumn("firsts", F.when(rank == 1, 1).otherwise(0))
    totals = firsts.groupBy(*group).agg(F.sum("firsts").alias("firsts"), F.sum(F.col("copies") - F.col("firsts")).alias("copies"))
    cells = totals.select(
        "part", "good", "toxic",
        F.inline(F.array(
            F.struct(F.col("failed"), F.col("firsts").alias("documents")),
            F.struct(F.concat("failed", F.lit("E")).alias("failed"), F.col("copies").alias("documents")),
        )),
    )
    return cells.where("documents > 0").groupBy("part", "failed").agg(
        F.sum("documents").alias("documents"),
        *[F.sum(F.col("documents") * F.col(name)).alias(name) for name in ("good", "toxic")],
    )


def weigh_steps(cell: Column) -> Column:
    """What every step of every order does to the documents of a cell: an array of 600 structs."""

    def weigh(order: Column, step: int) -> Column:
        letter = F.substring(order, step, 1)
        fails = cell["failed"].contains(letter)
        earlier = F.slice(F.split(order, ""), 1, step - 1)
        gone = F.aggregate(earlier, F.lit(False), lambda gone, other: gone | cell["failed"].contains(other))
        counts = (
            (~fails & ~gone, "documents"), (fails & ~gone, "documents"), (fails & gone, "documents"),
            (cell["failed"] == letter, "documents"), (fails & ~gone, "good"), (fails & ~gone, "toxic"),
        )
        return F.struct(
            order.alias("filter_order"), F.lit(step).alias("step"),
            *[F.when(chosen, cell[of]).otherwise(F.lit(0).cast("bigint")).alias(name) for name, (chosen, of) in zip(COUNTS, counts)],
        )

    steps = range(1, len(FILTERS) + 1)
    return F.flatten(F.transform(F.lit(ORDERS), lambda order: F.array(*[weigh(order, step) for step in steps])))


def add_steps(total: Column, more: Column) -> Column:
    """Two steps of the same place, added."""
    return F.struct(total["filter_order"].alias("filter_order"), total["step"].alias("step"), *[(total[c] + more[c]).alias(c) for c in COUNTS])


def audit_filters(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", part: str = "lang") -> DataFrame:
    """One row per part, order and step, whose filter is the order's letter at that step.

    * ``kept``: documents left after the step; ``removed``: taken out by it;
    * ``redundant``: failing its filter, but removed earlier;
    * ``unique_fails``: failing its filter only;
    * ``good_lost``, ``toxic_lost``: removed documents labelled quality 1, toxic 1;
    * ``shapley``: removed by its filter, at any step, over all orders.

    Null texts are empty and a null part is an empty string. Of equal texts
    exactly one passes E: that with the smallest id, a null id coming last.
    Labels of unknown ids are ignored, and of several labels of an id any 1
    counts. Other columns are ignored; no documents give no rows.
    """
    cells = count_cells(docs, labels, text, id, part)
    parts = cells.groupBy("part").agg(F.collect_list(F.struct("failed", "documents", "good", "toxic")).alias("cells"))
    nothing = F.struct(F.lit("").alias("failed"), *[F.lit(0).cast("bigint").alias(c) for c in ("documents", "good", "toxic")])
    merged = F.aggregate("cells", weigh_steps(nothing), lambda total, cell: F.zip_with(total, weigh_steps(cell), add_steps))
    steps = parts.select("part", merged.alias("steps")).select("part", F.inline("steps"))

    letter = F.expr("substring(filter_order, step, 1)")
    over_orders = F.sum("removed").over(Window.partitionBy("part", letter))
    return steps.select("part", "filter_order", "step", *COUNTS, over_orders.alias("shapley"))
