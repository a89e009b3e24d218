"""Text operators compared with short, slow versions of the same rules."""

import hashlib
import os
import random
import re

import numpy as np
import pytest
import xxhash

import corpus_pipeline
from sharelens.llm import decontamination, importance_sampling, simhash_dedup
from sharelens.llm.common import read_table
from sharelens.llm.queries import chat_digests

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def simhash(text):
    """Bit by bit: set where more than half of the shingles' hashes have it."""
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lower)
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_fingerprints_follow_their_definition(documents):
    rng = random.Random(6)
    texts = [None, "", " \n", "One", "one two", "One TWO three", "É É É \x1c é", "a a a a a a", "İ K k\x0bK\x85x"]
    texts += [" ".join(rng.choice("aBcDé") * rng.randrange(1, 4) for _ in range(rng.randrange(1, 60))) for _ in range(40)]
    found = {r.id: r.fingerprint for r in simhash_dedup.near_groups(documents(*enumerate(texts))).collect()}
    assert found == {i: f"{simhash(text):016x}" for i, text in enumerate(texts)}


def test_formatted_chats_say_what_went_in(spark):
    # Made-up turns; some texts try to end their message early.
    rng = random.Random(7)
    parts = ["<|im_end|>", "<|im_start|>", "assistant", "user\n", "\\", "\n", "<", "|>", "ok", " ", "é", "\U0001f600", ""]
    turns = [
        (conversation, turn, rng.choice(["user", "assistant", "system"]), rng.choice([None, "".join(rng.choices(parts, k=6))]))
        for conversation in range(30) for turn in range(rng.randrange(1, 9))
    ]
    rows = spark.createDataFrame(rng.sample(turns, len(turns)), "conv_id bigint, turn int, role string, text string")
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in chat_digests(rows).collect()}
    for conversation in range(30):
        own = [(role, text or "") for c, _, role, text in turns if c == conversation]
        said, learned = "".join(f"{role}\n{text}\n" for role, text in own), "".join(text for role, text in own if role == "assistant")
        digests = [hashlib.sha256(x.encode()).hexdigest() for x in (said, learned)]
        assert found[conversation] == (len(own), digests[0], len(learned), digests[1])


def fewest_edits(item, text):
    """Edits from ``item`` to the nearest stretch of ``text``, by the full table."""
    row = np.zeros(len(text) + 1, int)
    for i, c in enumerate(item, 1):
        new = np.minimum(row + 1, np.concatenate([[i], row[:-1] + (np.array(list(text)) != c)]))
        row = np.minimum.accumulate(new - np.arange(len(new))) + np.arange(len(new))
    return int(row.min())


def test_every_item_within_its_edits_is_found():
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choices("abc", k=rng.randrange(1, 6))) for _ in range(rng.randrange(2, 22)))) for i in range(25)]
    searcher, hits = decontamination.Searcher(items), 0
    for _ in range(150):
        planted = list(rng.choice(items)[1])
        for _ in range(rng.randrange(6)):
            planted[rng.randrange(len(planted))] = rng.choice(["", "a", "b", "bc", " "])
        text = "".join(rng.choices("abc ", k=40)) + " " + "".join(planted) + " " + "".join(rng.choices("abc ", k=40))
        form = decontamination.plain(text)
        want = {}
        for id, item in items:
            own = decontamination.plain(item)
            edits = fewest_edits(own, form)
            if edits <= len(own) // decontamination.CHARACTERS_PER_EDIT:
                want[id] = edits
        assert dict(searcher.search(text)) == want
        hits += len(want)
    assert hits > 50


@pytest.mark.parametrize("k", [1, 2, 499, 500, 999, 1_000, 2_000])
def test_edge_of_the_sample_equals_a_sort(spark, k):
    draw = np.random.default_rng(9)
    values = np.concatenate([draw.normal(size=500), np.full(400, 0.25), draw.normal(size=100) * 1e9]).tolist()
    rows = spark.createDataFrame([(v,) for v in values], "key double")
    want = sorted(values, reverse=True)[k - 1] if k < len(values) else None
    assert importance_sampling.kth_largest(rows, "key", k) == want


def test_prepared_corpus_holds_no_copy_and_no_leak(spark, data_dir):
    from tokenizers import Tokenizer

    folder = f"{data_dir}/sf0.001"
    texts = {r.doc_id: r.text or "" for r in read_table(spark, folder, "documents").collect()}
    pieces = {}
    for r in corpus_pipeline.run(spark, folder).collect():
        pieces.setdefault(r.doc_id, []).append((r.piece, r.ids))
    plain = Tokenizer.from_file(TOKENIZER)
    for id, own in pieces.items():
        assert [i for _, ids in sorted(own) for i in ids] == [*plain.encode(texts[id], add_special_tokens=False).ids, 0]
    assert len(texts) / 2 < len(pieces) < len(texts)
    prints = np.array([simhash(texts[id]) for id in pieces], np.uint64)
    assert (np.bitwise_count(prints[:, None] ^ prints) <= simhash_dedup.MAX_DISTANCE).sum() == len(prints)
    searcher = decontamination.Searcher([tuple(r) for r in read_table(spark, folder, "benchmark").select("item_id", "text").collect()])
    assert not any(searcher.search(texts[id]) for id in pieces)
