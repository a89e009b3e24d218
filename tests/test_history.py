"""Product history from a change feed, checked against a plain sequential replay."""

import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from sharelens.operators.checkpoints import reliable_checkpoint
from sharelens.plans.history import merge_product_updates, product_as_of_sales, product_current_snapshot, product_history

UPDATE_SCHEMA = "update_id bigint, product_id string, category string, product_name string, change_kind string, changed_at timestamp"
T0 = datetime(2023, 1, 1, tzinfo=timezone.utc)


def replay(catalogue, updates):
    """Sequential type-2 replay, one event at a time."""
    versions = {}
    for pid in sorted({p.strip() for p, _, _ in catalogue if p is not None and p.strip()}):
        rows = sorted(((c, n) for p, c, n in catalogue if p is not None and p.strip() == pid), key=lambda v: ((v[0] is not None, v[0] or ""), (v[1] is not None, v[1] or "")))
        versions[pid] = [[rows[0][0], rows[0][1], None, None]]
    for uid, pid, cat, name, kind, at in sorted(updates, key=lambda u: (u[5], u[0])):
        kind = kind.strip().lower()
        hist = versions.setdefault(pid, [])
        current = hist[-1] if hist and hist[-1][3] is None else None
        if kind == "upsert":
            if current and current[0] == cat and current[1] == name:
                continue
            if current:
                current[3] = at
            hist.append([cat, name, at, None])
        elif kind == "delete" and current:
            current[3] = at
    out = set()
    for pid, hist in versions.items():
        kept = [v for v in hist if not (v[2] is not None and v[2] == v[3])]
        for i, (cat, name, start, end) in enumerate(kept, 1):
            out.add((pid, i, cat, name, start, end, end is None))
    return out


def naive(ts):
    return None if ts is None else ts.astimezone(timezone.utc).replace(tzinfo=None)


def as_set(df):
    return {(r.product_id, r.version, r.category, r.product_name, r.valid_from, r.valid_to, r.is_current) for r in df.collect()}


def test_hand_written_feed(spark):
    # Made-up catalogue and change feed covering each rule.
    catalogue = [("P1", "A", "one"), ("P1 ", "B", "one"), ("P2", None, "two"), ("P3", "C", "three")]
    t = [T0 + timedelta(days=d) for d in range(6)]
    updates = [
        (1, "P1", "A", "one", "upsert", t[1]),  # equal content: nothing
        (2, "P1", "A", "uno", "UPSERT ", t[2]),  # new version
        (3, "P2", None, "two", "delete", t[1]),  # close
        (4, "P2", "D", "two", "upsert", t[3]),  # reopen
        (5, "P3", "C", "x", "upsert", t[4]),  # same instant as the next: zero-length, dropped
        (6, "P3", "C", "y", "upsert", t[4]),
        (7, "N1", "E", "new", "upsert", t[2]),  # new product
        (8, "N2", "E", "gone", "delete", t[2]),  # delete of nothing
    ]
    products = spark.createDataFrame(catalogue, "product_id string, category string, product_name string")
    feed = spark.createDataFrame(updates, UPDATE_SCHEMA)
    got = as_set(product_history(products, feed))
    want = {(p, v, c, n, naive(s), naive(e), cur) for p, v, c, n, s, e, cur in replay(catalogue, updates)}
    assert got == want
    assert ("P1", 1, "A", "one", None, naive(t[2]), False) in got
    assert not any(r[0] == "N2" for r in got)
    snap = {r.product_id: r.versions for r in product_current_snapshot(product_history(products, feed)).collect()}
    assert snap == {"P1": 2, "P2": 2, "P3": 2, "N1": 1}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_feeds_match_replay(spark, seed):
    rng = random.Random(seed)
    catalogue = [(f"P{i}", rng.choice(["A", "B", None]), rng.choice(["x", "y"])) for i in range(8)]
    updates = []
    for uid in rng.sample(range(1, 1000), 60):
        pid = f"P{rng.randrange(10)}"
        kind = rng.choice(["upsert", "upsert", "upsert", "delete", " Upsert"])
        at = T0 + timedelta(hours=rng.randrange(20))
        updates.append((uid, pid, rng.choice(["A", "B", None]), rng.choice(["x", "y"]), kind, at))
    products = spark.createDataFrame(catalogue, "product_id string, category string, product_name string")
    feed = spark.createDataFrame(updates, UPDATE_SCHEMA)
    history = reliable_checkpoint(product_history(products, feed))
    want = {(p, v, c, n, naive(s), naive(e), cur) for p, v, c, n, s, e, cur in replay(catalogue, updates)}
    assert as_set(history) == want
    assert as_set(merge_product_updates(history, feed)) == want
    # The feed in two deliveries, the second repeating part of the first.
    first = reliable_checkpoint(product_history(products, feed.where(F.col("changed_at") < F.lit(T0 + timedelta(hours=10)))))
    assert as_set(merge_product_updates(first, feed.where(F.col("changed_at") >= F.lit(T0 + timedelta(hours=8))))) == want


def test_as_of_category_uses_version_valid_at_day_start(spark):
    products = spark.createDataFrame([("P1", "A", "one")], "product_id string, category string, product_name string")
    midnight = datetime(2024, 2, 1, tzinfo=timezone.utc)
    feed = spark.createDataFrame([(1, "P1", "B", "one", "upsert", midnight)], UPDATE_SCHEMA)
    lines = spark.createDataFrame(
        [("P1", datetime(2024, 1, 31).date(), 1), ("P1", datetime(2024, 2, 1).date(), 2), ("P9", datetime(2024, 2, 1).date(), 4)],
        "product_id string, sale_date date, revenue int",
    ).selectExpr("product_id", "sale_date", "cast(revenue as decimal(23,9)) as revenue")
    got = {(r.month.month, r.category_as_of): int(r.revenue) for r in product_as_of_sales(lines, product_history(products, feed)).collect()}
    assert got == {(1, "A"): 1, (2, "B"): 2, (2, None): 4}


def test_as_of_category_skips_versions_within_a_day_and_gaps(spark):
    products = spark.createDataFrame([("P1", "A", "one")], "product_id string, category string, product_name string")
    day = datetime(2024, 2, 1, tzinfo=timezone.utc)
    hours = [timedelta(hours=h) for h in (0, 1, 2, 30, 60)]
    feed = spark.createDataFrame(
        [
            (1, "P1", "B", "one", "upsert", day + hours[1]),  # replaced before any midnight
            (2, "P1", "C", "one", "upsert", day + hours[2]),
            (3, "P1", "C", "one", "delete", day + hours[3]),  # gone on the second day
            (4, "P1", "D", "one", "upsert", day + hours[4]),  # back on the third
        ],
        UPDATE_SCHEMA,
    )
    lines = spark.createDataFrame(
        [("P1", (day + timedelta(days=d)).date(), 1 << d) for d in range(4)] + [(None, day.date(), 16)],
        "product_id string, sale_date date, revenue int",
    ).selectExpr("product_id", "sale_date", "cast(revenue as decimal(23,9)) as revenue")
    got = {r.category_as_of: (r.lines, int(r.revenue)) for r in product_as_of_sales(lines, product_history(products, feed)).collect()}
    assert got == {"A": (1, 1), "C": (1, 2), None: (2, 4 + 16), "D": (1, 8)}
