"""Neighbours and row numbers over long ordered groups split into buckets."""

import random

import pytest
from pyspark.sql import functions as F

from sharelens.operators.sequence import bucketed_row_number, with_neighbour


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    # One hot key holds a third of the rows; some order values and buckets are null.
    out = []
    for i in range(900):
        key = "hot" if i % 3 == 0 else f"k{rng.randrange(20)}"
        t = None if i % 97 == 0 else rng.randrange(500)
        out.append((key, t, i, f"v{i}"))
    return out


def brute(rows):
    groups = {}
    for r in rows:
        groups.setdefault(r[0], []).append(r)
    prev, nxt, number = {}, {}, {}
    for key, items in groups.items():
        items.sort(key=lambda r: (r[1] is not None, r[1] if r[1] is not None else 0, r[2]))
        for i, r in enumerate(items):
            prev[r[2]] = items[i - 1][3] if i else None
            nxt[r[2]] = items[i + 1][3] if i + 1 < len(items) else None
            number[r[2]] = i + 1
    return prev, nxt, number


def test_matches_plain_windows(spark, rows):
    df = spark.createDataFrame(rows, "k string, t int, id int, v string").withColumn("b", F.floor(F.col("t") / 50))
    prev, nxt, number = brute(rows)
    a = with_neighbour(df, ["k"], ["t", "id"], "b", ["v"], "prev_")
    assert {r.id: r.prev_v for r in a.collect()} == prev
    b = with_neighbour(df, ["k"], ["t", "id"], "b", ["v"], "next_", "next")
    assert {r.id: r.next_v for r in b.collect()} == nxt
    c = bucketed_row_number(df, ["k"], ["t", "id"], "b", "n")
    assert {r.id: r.n for r in c.collect()} == number
