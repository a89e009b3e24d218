"""Deduplication operators against brute force on small tables, odd rows included."""

import hashlib
import random
import re

import numpy as np
import pytest

from sharelens.llm import exact_dedup, simhash_dedup, substring_dedup
from sharelens.llm.components import connected_components

ODD = [(1, "a  b\n"), (2, "a b "), (3, None), (4, ""), (5, "a b "), (5, "a b "), (None, "a b "), (6, "x " * 30_000), (7, "x " * 30_000)]


def test_exact_copies_keep_the_smallest_id(documents):
    rows = exact_dedup.find_copies(documents(*ODD)).collect()
    groups = {}
    for id, text in ODD:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(id)
    for text, ids in groups.items():
        own = [r for r in rows if r.text_sha256 == hashlib.sha256(text.encode()).hexdigest()]
        assert len(own) == len(ids) and {r.group_size for r in own} == {len(ids)}
        assert {r.keep_id for r in own} == {min(i for i in ids if i is not None)}
        assert sum(r.kept for r in own) == 1


def test_exact_dedup_keeps_columns_and_takes_empty_tables(documents):
    docs = documents(*ODD)
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [1, 3, 6]
    assert exact_dedup.drop_copies(documents()).count() == 0


def test_spilled_contents_match_like_those_in_memory():
    rng = random.Random(1)
    texts = [str(rng.randrange(300)).encode() * 50 for _ in range(3_000)]
    records = [(hashlib.sha256(t).digest(), t, i, False) for i, t in enumerate(texts)]
    pairs = dict(exact_dedup.match_contents(records, budget=2_000))
    first = {}
    assert len(pairs) == len(texts)
    for i, t in enumerate(texts):
        assert texts[pairs[i]] == t and first.setdefault(t, pairs[i]) == pairs[i]


@pytest.mark.parametrize("tile", [1 << 16, 16])
def test_near_links_connect_what_all_pairs_connect(spark, tile):
    rng = np.random.default_rng(5)
    prints = rng.integers(0, 1 << 62, 300, dtype=np.uint64)
    for _ in range(3):  # chains of fingerprints a few bits apart, and one dense ball
        flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (3, len(prints))).astype(np.uint64), axis=0)
        prints = np.concatenate([prints, prints[:150] ^ flips[:150], prints[0] ^ flips[:60]])
    prints = np.unique(prints)
    table = spark.createDataFrame([(int(x),) for x in prints.view(np.int64)], "fingerprint bigint")
    found = {r.node: r.component for r in connected_components(simhash_dedup.near_links(table, tile=tile)).collect()}
    label = prints.view(np.int64).copy()
    near = np.bitwise_count(prints[:, None] ^ prints) <= 3
    while True:
        least = np.where(near, label, np.iinfo(np.int64).max).min(axis=1)
        if (least == label).all():
            break
        label = least
    assert [found.get(x, x) for x in prints.view(np.int64).tolist()] == label.tolist()


def test_near_copies_take_odd_rows(documents):
    rows = simhash_dedup.near_groups(documents(*ODD)).collect()
    empty = [r for r in rows if r.id in (3, 4)]
    assert len(rows) == len(ODD) and {(r.fingerprint, r.component_id) for r in empty} == {("0" * 16, 3)}
    assert sorted(r.doc_id for r in simhash_dedup.drop_near_copies(documents(*ODD)).collect()) == [1, 3, 6]
    assert simhash_dedup.near_groups(documents()).count() == 0


@pytest.mark.parametrize("crowded", [5_000, 1])
def test_repeated_passages_match_brute_force(documents, monkeypatch, crowded):
    monkeypatch.setattr(substring_dedup, "CROWDED", crowded)
    rng = random.Random(2)
    passages = [[rng.choice("abcdefgh") + str(rng.randrange(9)) for _ in range(rng.randrange(10, 40))] for _ in range(6)]
    rows = [(3, None), (4, " "), (5, "same " * 40)]
    for id in range(10, 60):
        words = [str(rng.randrange(50)) for _ in range(30)] + rng.choice(passages) + [str(rng.randrange(50)) for _ in range(9)]
        rows.append((id, " ".join(words)))
    first, want = {}, {}
    for id, text in sorted(rows):
        words = (text or "").split()
        gone = set()
        for i in range(len(words) - 12):
            if first.setdefault(tuple(words[i : i + 13]), id) < id:
                gone.update(range(i, i + 13))
        kept = " ".join(w for i, w in enumerate(words) if i not in gone)
        want[id] = (len(words), len(gone), hashlib.sha256(kept.encode()).hexdigest())
    found = substring_dedup.remove_repeats(documents(*rows)).collect()
    assert {r.id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == want
    assert substring_dedup.remove_repeats(documents()).count() == 0


def test_rows_without_an_id_keep_their_own_anchors(documents, monkeypatch):
    groups, shared_anchors = [], substring_dedup.shared_anchors
    monkeypatch.setattr(substring_dedup, "shared_anchors", lambda docs: groups.append(shared_anchors(docs)) or groups[0])
    texts = [" ".join(f"{i}-{j}" for j in range(20)) for i in range(5)]
    found = substring_dedup.remove_repeats(documents(*((None, t) for t in texts * 2), (1, texts[0]))).collect()
    assert sorted((r.id is None, r.n_removed) for r in found) == [(False, 0), *[(True, 0)] * 8, *[(True, 20)] * 2]
    sizes = [len(r.anchors) for r in groups[0].collect()]
    assert len(sizes) == 11 and max(sizes) <= 8
