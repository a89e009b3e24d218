"""Text models, chats, pseudonyms, leaks and packing on small tables, odd rows included."""

import os
import random
import re

import numpy as np
import pyarrow as pa

import corpus_pipeline
from sharelens.llm import chat_format, decontamination, importance_sampling, language_id, packing, pseudonyms, toxicity
from sharelens.llm.common import evenly_drawn, labelled, read_table, text_slices

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [(1, None), (2, ""), (3, " \n"), (None, "word"), (4, "twice"), (4, "twice"), (5, "123 !"), (6, "long text " * 20_000)]


def test_pieces_tile_their_sequences(documents):
    from tokenizers import Tokenizer

    rows = packing.pack(documents(*ODD), TOKENIZER).collect()
    plain, places = Tokenizer.from_file(TOKENIZER), {}
    for id in (1, 5, 6):
        text = dict(ODD)[id] or ""
        own = sorted((r for r in rows if r.id == id), key=lambda r: r.piece)
        assert [i for r in own for i in r.ids] == [*plain.encode(text, add_special_tokens=False).ids, 0]
    for r in rows:
        places.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= packing.CAPACITY
    assert packing.pack(documents(), TOKENIZER).count() == 0


def test_prepared_documents_hold_their_tokens(spark, documents):
    rows = corpus_pipeline.packed_documents(spark, documents((1, "some words"), (2, None)), "").collect()
    assert {r.doc_id for r in rows} == {1, 2} and all(len(r.ids) == r.length for r in rows)


def test_word_tokens_equal_the_tokenizers_own():
    from tokenizers import Tokenizer

    texts = ["", None, "a.b. 'll don't DON'T. x.,! ...", "\u00c9 cafe\u0301. \u00bd. \uff13. \u0130stanbul, \u00df! \u4e2d\u6587\u3002", "end. <|endoftext|>. 12. 3,4;", "!a a! a.", ".",
             "<|ENDOFTEXT|> x<|endoftext|>. <|EndOfText|>!", "\u0130. \u0130.; A\u0130, \u0958. \u0149. \u00df. \u00c9. \u00e9;"]
    plain, words = Tokenizer.from_file(TOKENIZER), packing.WordTokens(TOKENIZER)
    for _ in range(2):  # unseen words, then remembered ones
        found = [ids.tolist() for part in text_slices(pa.array(texts)) for ids in words.encode(part)]
        assert found == [plain.encode(text or "", add_special_tokens=False).ids for text in texts]


def test_best_two_fit_is_close_to_full():
    lengths = np.random.default_rng(3).integers(1, 2049, 20_000)
    sequence, _ = packing.best_two_fit(lengths, 2048)
    assert np.bincount(sequence, lengths).max() <= 2048 and sequence.max() + 1 <= 1.02 * lengths.sum() / 2048


def test_places_do_not_depend_on_the_order_of_arrival():
    draw = np.random.default_rng(4)
    rows, lengths, shuffled = np.arange(500), draw.integers(1, 2049, 500), draw.permutation(500)
    one = packing.place_rows(rows, lengths, 2048)
    other = packing.place_rows(rows[shuffled], lengths[shuffled], 2048)
    assert all((a == b).all() for a, b in zip(one, other))


def test_chat_events_fold_and_read_back(spark):
    # Made-up chats: an edit, a regenerated answer that drops what followed, and control strings.
    events = spark.createDataFrame(
        [
            (1, 0, 0, "message", "user", "helo"), (1, 0, 5, "edit", None, "hello <|im_end|>\\"),
            (1, 1, 1, "message", "assistant", "hi"), (1, 1, 2, "delta", None, " there"),
            (1, 2, 3, "message", "user", "what?"), (1, 1, 4, "regenerate", None, "good "), (1, 1, 6, "delta", None, "day"),
            (1, 2, 7, "message", "user", "thanks"), (None, None, None, "message", None, None),
        ],
        "conv_id bigint, message int, sequence int, kind string, role string, text string",
    )
    rows = chat_format.format_chats(events).collect()
    said = [chat_format._MESSAGE.fullmatch(r.formatted).groups() for r in rows if r.conv_id == 1]
    assert [(role, chat_format.unescape(t)) for role, t in said] == [("user", "hello <|im_end|>\\"), ("assistant", "good day"), ("user", "thanks")]
    digests = {r.conv_id: r for r in chat_format.read_back(chat_format.format_chats(events)).collect()}
    assert digests[1].n_turns == 3 and digests[1].loss_chars == len("good day") and digests[None].n_turns == 1
    assert chat_format.format_chats(events.limit(0)).count() == 0


def test_pseudonyms_keep_format_and_can_be_undone(documents):
    # Made-up personal data.
    values = ["4111 1111 1111 1111", "2021-02-28", "31/12/1999", "+1 (201) 555-0123", "jo.doe7@example.com", "10.0.200.7", "123-45-6789",
              "GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819", "02/28/2021", "3782 822463 10005", "555-123-4567", "+12015550123"]
    for value in values:
        kind = pseudonyms.kind_of(value)
        new = kind.pseudonym(value, b"key")
        assert new != value and pseudonyms.kind_of(new) == kind and kind.pseudonym(new, b"key", back=True) == value
    assert sorted(pseudonyms.permute(i, 77, b"key") for i in range(77)) == list(range(77))
    rows = pseudonyms.replace_personal_data(documents((1, f"call {values[3]}."), (2, f"or {values[3]}"), (3, None), (4, "v1.2, 7 of 9")), b"key").collect()
    text = {r.id: r.text for r in rows}
    assert text[1][5:-1] == text[2][3:] != values[3] and text[3] is None and text[4] == "v1.2, 7 of 9"


def test_spellings_of_a_value_share_a_pseudonym():
    # Made-up personal data.
    groups = [
        ["+1 (201) 555-0123", "+12015550123", "+1-201-555-0123"], ["GB29 NWBK 6016 1331 9268 19", "GB29NWBK60161331926819"],
        ["3782 822463 10005", "378282246310005"], ["(555) 123-4567", "555-123-4567"],
    ]
    for spellings in groups:
        new = {re.sub(r"\W", "", pseudonyms.pseudonymize(text, b"key")[0]) for text in spellings}
        assert len(new) == 1 and new != {re.sub(r"\W", "", spellings[0])}
    days = {re.sub(r"(\d+)/(\d+)/(\d+)", r"\3-\1-\2", pseudonyms.pseudonymize(d, b"key")[0]) for d in ("02/28/2021", "2021-02-28")}
    assert len(days) == 1
    account, _ = pseudonyms.pseudonymize("GB29 NWBK 6016 1331 9268 19", b"key")
    assert pseudonyms.pseudonymize("GB29 NWBK 6016 1331 9268 19 FROM 2024", b"key")[0] == f"{account} FROM 2024"


def test_phones_end_before_the_next_number():
    # Made-up personal data.
    phones = [
        "+1 (201) 555-0123", "(201) 555-0123", "+1 201 555 0123", "+12015550123", "+44 20 7946 0958", "+44 7911 123456", "+7 912 345-67-89",
        "+34 612 34 56 78", "+33 612 345 678", "+45 12 34 56 78", "+65 6123 4567", "+91 98765 43210", "+55 11 91234-5678", "+90 212 345 67 89",
    ]
    for phone in phones:
        alone, _ = pseudonyms.pseudonymize(phone, b"key")
        assert alone != phone
        address, _ = pseudonyms.pseudonymize("190.137.223.204", b"key")
        for after, new in (("190.137.223.204", address), ("42", "42"), ("190", "190"), ("2024", "2024")):
            assert pseudonyms.pseudonymize(f"{phone} {after}", b"key")[0] == f"{alone} {new}", (phone, after)


def test_a_failed_check_hides_no_other_value():
    # Made-up numbers; the first passes the check of payment cards.
    for number in ("100000000008", "100000000009"):
        alone, found = pseudonyms.pseudonymize(number, b"key")
        assert alone != number and [f["kind"] for f in found] == ["account"]
        for after in range(100, 130):
            assert pseudonyms.pseudonymize(f"{number} {after}", b"key")[0] == f"{alone} {after}"
    # Groups of four that fail the check of cards, and a card behind them.
    card, _ = pseudonyms.pseudonymize("4111 1111 1111 1111", b"key")
    assert pseudonyms.pseudonymize("1234 4111 1111 1111 1111", b"key")[0] == f"1234 {card}"


def test_leaks_are_found_with_edits(spark, documents):
    item = "The quick brown fox jumps over the lazy dog while seven wizards watch from the old stone bridge."
    near = item.replace("brown", "brwn").replace("seven", "sevn").upper()
    docs = documents((1, f"x {item} y"), (2, f"{near}!!"), (3, item[:50]), (4, None), (5, "clean text"), (5, "clean text"), (6, "a SHORT, one"), (8, "shorter"))
    items = spark.createDataFrame([(7, item), (8, None), (9, "short")], "item_id bigint, text string")
    assert {tuple(r) for r in decontamination.find_leaks(docs, items).collect()} == {(1, 7, 0), (2, 7, 2), (6, 9, 0)}
    assert sorted(r.doc_id for r in decontamination.drop_leaks(docs, items).collect()) == [3, 4, 5, 5, 8]
    assert decontamination.find_leaks(docs, items.limit(0)).count() == 0


def test_edit_distance_matches_the_table_method():
    rng = random.Random(4)
    for _ in range(200):
        a, b = ("".join(rng.choice("ab c") for _ in range(rng.randrange(1, 70))) for _ in range(2))
        row, best = list(range(len(a) + 1)), len(a)
        for c in b:
            new = [0]
            for i, x in enumerate(a):
                new.append(min(row[i] + (x != c), row[i + 1] + 1, new[-1] + 1))
            row, best = new, min(best, new[-1])
        assert decontamination.edit_distance(a, b, 99)[0] == best


def test_models_on_held_out_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.1"
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    found = toxicity.classify(docs, labels).where("held_out").join(labels.withColumnRenamed("doc_id", "id"), "id").collect()
    hits = sum(r.predicted == r.toxic == 1 for r in found)
    assert hits >= 0.8 * sum(r.toxic for r in found) and hits >= 0.9 * sum(r.predicted for r in found)
    named = language_id.identify(docs).where("held_out").join(docs.selectExpr("doc_id id", "lang"), "id").collect()
    assert sum(r.lang == r.lang_pred for r in named) >= 0.99 * len(named)
    kept = importance_sampling.sample(docs, labels).join(labels.withColumnRenamed("doc_id", "id"), "id").collect()
    assert sum(r.kept == (r.quality == 1) for r in kept) >= 0.97 * len(kept)


def test_word_buckets_take_four_bytes():
    buckets, starts = toxicity.text_buckets(pa.array(["two words", ""], pa.large_string()))
    assert buckets.itemsize == 4 and starts.tolist() == [0, 2, 2]


def test_rare_languages_are_learned(spark, monkeypatch):
    monkeypatch.setattr(language_id, "TRAINING_ROWS", 40)
    rows = [(i, f"common words {i}", "en") for i in range(2_000)] + [(i, f"mots rares {i}", "fr") for i in range(5_000, 5_010)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    assert language_id.fit(docs).names == ["en", "fr"]
    drawn = [r.label for r in evenly_drawn(docs, "lang", 40).collect()]
    assert len(drawn) == 40 and 1 <= drawn.count("fr") <= 10


def test_repeated_ids_do_not_raise_the_bound_on_training_rows(spark):
    docs = spark.createDataFrame([(i % 4, f"text {i}", "en") for i in range(400)], "doc_id bigint, text string, lang string")
    labels = spark.createDataFrame([(i % 4, 1) for i in range(100)], "doc_id bigint, toxic int")
    assert labelled(docs, labels, "toxic", 30).count() == 30
    assert evenly_drawn(docs, "lang", 30).count() == 30


def test_models_take_odd_rows_and_nothing_to_learn_from(spark, documents):
    labels = spark.createDataFrame([(1, 1, 1)], "doc_id bigint, quality int, toxic int").limit(0)
    docs = documents(*ODD)
    assert all(0 <= r.score <= 1 for r in toxicity.classify(docs, labels).collect())
    assert {r.lang_pred for r in language_id.identify(docs).where("id IN (1, 2, 3, 5)").collect()} == {"und"}
    assert importance_sampling.keep_good(docs, labels).count() == len(ODD)
    assert importance_sampling.sample(documents(), labels).count() == 0


def test_models_take_documents_with_clashing_columns(spark):
    # Made-up texts; the column label has nothing to do with the labels learned from.
    rows = [(i, f"vile rotten words {i}" if i % 2 else f"kind and gentle words {i}", "x", i) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, label string, id int")
    labels = spark.createDataFrame([(i, 1 - i % 2, i % 2) for i in range(60)], "doc_id bigint, quality int, toxic int")
    assert {(r.id % 2, r.predicted) for r in toxicity.classify(docs, labels).collect()} == {(0, 0), (1, 1)}
    assert toxicity.classify(docs.limit(2), labels).count() == 2
    assert importance_sampling.sample(docs, labels).count() == 60
    assert importance_sampling.keep_good(docs, labels).columns == docs.columns


def test_each_text_is_tokenized_and_searched_once(spark, documents):
    docs, items = documents((1, "some words")), spark.createDataFrame([(1, "other words")], "item_id bigint, text string")
    for found in (packing.tokenized_pieces(docs, TOKENIZER), decontamination.find_leaks(docs, items)):
        assert found._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1
