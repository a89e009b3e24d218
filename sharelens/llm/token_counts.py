"""How many tokens each document has.

Only the counts leave the tokenizer's batches. Texts are taken in slices of
about equal bytes and split at white space, where no token of the tokenizer can
span the cut. The distinct words of a slice are then encoded in batches, again
of about equal bytes, so that neither long texts nor repeated words weigh.
"""

from __future__ import annotations

import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import text_slices, unique_words

SLICE_BYTES = 8 << 20
BATCH_BYTES = 1 << 18


@lru_cache(maxsize=1)
def _tokenizer(path: str):
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def text_lengths(texts: pa.Array, tokenizer) -> np.ndarray:
    """The number of tokens of each text of a slice."""
    words, places, starts = unique_words(texts)
    sizes = [
        len(encoded)
        for batch in text_slices(words, BATCH_BYTES)
        for encoded in tokenizer.encode_batch_fast(batch.to_pylist(), add_special_tokens=False)
    ]
    ends = np.append(0, np.cumsum(np.array(sizes, np.int64)[places]))
    return np.diff(ends[starts])


def count_tokens(
    docs: DataFrame, tokenizer: str, text: str = "text", id: str = "doc_id", limit: int = 2048
) -> DataFrame:
    """One row per document: id, n_bytes (of its UTF-8), n_tokens and over_limit (more than ``limit`` tokens).

    ``tokenizer`` is the path of a file of the tokenizers library, for a
    tokenizer that splits at white space and drops it. Its special strings
    count as one token each, and nothing is added. A null or empty text has no
    tokens. Rows that repeat an id, or have none, are counted like any other;
    other columns are ignored, and an empty table gives an empty result.
    """

    @F.arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        lengths = [text_lengths(part, _tokenizer(tokenizer)) for part in text_slices(texts, SLICE_BYTES)]
        return pa.array(np.concatenate([*lengths, np.zeros(0, np.int64)]))

    counted = docs.select(
        F.col(id).alias("id"), F.octet_length(F.coalesce(F.col(text), F.lit(""))).cast("bigint").alias("n_bytes"),
        tokens(F.col(text)).alias("n_tokens"),
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
