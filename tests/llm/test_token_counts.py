"""Token counts compared with the tokenizer's own count of each whole text."""

import os
import random

import pyarrow as pa

from sharelens.llm.token_counts import count_tokens, text_lengths

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
TEXTS = [
    None, "", " \n", "Some words.", "end<|endoftext|> of <|ENDOFTEXT|> text", "İ. café", "it's 2024 !!!",
    "unbroken" * 30_000, "many words, it's said Été. " * 10_000, "a\n\nb  c\t" * 40_000,
]


def test_counts_equal_the_tokenizers_own(documents):
    from tokenizers import Tokenizer

    plain = Tokenizer.from_file(TOKENIZER)
    rows = count_tokens(documents(*enumerate(TEXTS), (None, "twice"), (None, "twice")), TOKENIZER).collect()
    found = {r.id: (r.n_bytes, r.n_tokens, r.over_limit) for r in rows}
    for id, text in enumerate(TEXTS):
        n = len(plain.encode(text or "", add_special_tokens=False).ids)
        assert found[id] == (len((text or "").encode()), n, n > 2048)
    assert len(rows) == len(TEXTS) + 2 and count_tokens(documents(), TOKENIZER).count() == 0


def test_splitting_at_white_space_changes_no_count():
    from tokenizers import Tokenizer

    plain, draw = Tokenizer.from_file(TOKENIZER), random.Random(5)
    letters = ["a", "B", " ", " ", "́", ".", "'s", "İ", "\n", "\x1d", " ", "ͅ", "7", "<|endoftext|>"]
    texts = ["".join(draw.choices(letters, k=60)) for _ in range(500)]
    assert text_lengths(pa.array(texts, pa.large_string()), plain).tolist() == [
        len(plain.encode(text, add_special_tokens=False).ids) for text in texts
    ]
