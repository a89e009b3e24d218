"""Quality selection by importance resampling.

Two generative models count hashed n-grams: one over documents labelled good,
one over all documents. A document's weight is the ratio of its likelihoods
under the two. Adding Gumbel noise to the logarithm of the weight and keeping
the k largest draws k documents without replacement in proportion to their
weights. k is the number of documents that rejection sampling with the same
weights would be expected to accept, so the data decide how many go.

The n-grams are runs of one and two tokens. A token is a word's shape (its
case, digits and punctuation, or that it repeats the word before), and single
words count with their letters too.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import keep, labelled, materialize, numbered, text_slices, unique_words
from sharelens.llm.hashing import bare_words, segment_sums, word_hashes

BUCKETS = 1 << 14
# The model of good text is fitted on at most this many labelled documents.
TRAINING_ROWS = 20_000
# Tokens that the model of all text lends to the model of good text.
PRIOR_TOKENS = 2_000_000
SEED = 11
SLICE_BYTES = 1 << 20
RADIX_BITS = 12

_REPEAT = np.uint64(0x9E3779B97F4A7C15)


def shapes(words: pa.Array) -> pa.Array:
    """Words with their letters and digits reduced to their kind."""
    for pattern, kind in ((r"\p{L}*\p{Ll}[\p{L}\p{M}]*", "\x01"), (r"\p{L}[\p{L}\p{M}]*", "\x02"), (r"\p{N}+", "\x03")):
        words = pc.replace_substring_regex(words, pattern, kind)
    return words


def ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all n-grams, and where each text's begin."""
    words, places, starts = unique_words(texts)
    shape = word_hashes(shapes(words))[places]
    repeated = np.concatenate([[False], places[1:] == places[:-1]])
    shape[repeated[: len(shape)]] = _REPEAT
    before = np.concatenate([[0], shape[:-1]]).astype(np.uint64)[: len(shape)]
    before[starts[:-1][np.diff(starts) > 0]] = 0
    pair = (before * np.uint64(31) ^ shape) * _REPEAT
    word = word_hashes(bare_words(words))[places]
    mixed = np.stack([shape * _REPEAT, pair, word], axis=1)
    return (mixed >> np.uint64(64 - 14)).astype(np.int64).ravel(), 3 * starts


def count_ngrams(docs: DataFrame, text: str = "text") -> np.ndarray:
    """Counts of all n-grams over every row; what is gathered has one number per bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in text_slices(batch.column(0), SLICE_BYTES):
                totals += np.bincount(ngrams(part)[0], minlength=BUCKETS)
        used = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])

    found = docs.select(text).mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(BUCKETS)
    totals[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return totals


def log_ratio(good: np.ndarray, everything: np.ndarray) -> np.ndarray:
    """The logarithm of each n-gram's probability in good text over that in all text."""
    raw = (everything + 0.5) / (everything + 0.5).sum()
    target = (good + PRIOR_TOKENS * raw) / (good.sum() + PRIOR_TOKENS)
    return np.log(target / raw)


def log_weights(docs: DataFrame, ratio: np.ndarray, text: str = "text") -> Column:
    """Each text's log-likelihood ratio; 0 without words."""
    shared = docs.sparkSession.sparkContext.broadcast(ratio)

    @F.arrow_udf("double")
    def weigh(texts: pa.Array) -> pa.Array:
        out = [np.zeros(0)]
        for part in text_slices(texts, SLICE_BYTES):
            grams, starts = ngrams(part)
            out.append(segment_sums(shared.value[grams], starts))
        return pa.array(np.concatenate(out))

    return weigh(F.col(text))


def sample(
    docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id", label: str = "quality", also: tuple[str, ...] = ()
) -> DataFrame:
    """One row per row of ``docs``: id, the columns in ``also``, log_weight, key and whether it is kept.

    Null and empty texts weigh 1 (log 0). Rows that repeat an id and a text
    get the same noise and stay or go together; of equal keys at the edge all
    stay. Without documents labelled good nothing can be told apart and all
    rows stay. An empty table gives an empty result.
    """
    good = count_ngrams(labelled(docs, labels.where(F.col(label) == 1), label, TRAINING_ROWS, text, id))
    ratio = log_ratio(good, count_ngrams(docs, text)) if good.any() else np.zeros(BUCKETS)
    weighed = docs.select(F.col(id).alias("id"), *also, log_weights(docs, ratio, text).alias("log_weight"))
    uniform = (F.pmod(F.xxhash64("id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    keyed = materialize(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "weights")
    wanted = keyed.agg(F.sum(F.least(F.lit(1.0), F.exp("log_weight")))).first()[0]
    edge = kth_largest(keyed, "key", round(wanted or 0))
    return keyed.withColumn("kept", F.lit(True) if edge is None or not good.any() else F.col("key") >= edge)


def kth_largest(rows: DataFrame, column: str, k: int) -> float | None:
    """The k-th largest value of a column of doubles; None if there are no more than k.

    Narrows the range that holds it by counting equal parts of the range, so
    only a fixed number of counts reaches the driver however many rows there are.
    """
    low, high, total = rows.agg(F.min(column), F.max(column), F.count(column)).first()
    if k >= total:
        return None
    k, parts = max(k, 1), 1 << RADIX_BITS
    while low < high:
        width = (high - low) / parts
        within = rows.where(F.col(column).between(low, high))
        part = F.least(F.floor((F.col(column) - low) / width), F.lit(parts - 1)) if width > 0 else F.lit(0)
        counts = within.groupBy(part.alias("part")).agg(F.count("*").alias("n"), F.min(column).alias("low"), F.max(column).alias("high"))
        found = sorted(counts.collect(), reverse=True)
        for row in found:
            if row.n >= k:
                break
            k -= row.n
        if (row.low, row.high) == (low, high):
            return low
        low, high = row.low, row.high
    return low


def keep_good(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` that ``sample`` keeps."""
    rows = numbered(docs, text, id)
    named = rows.select("text", F.col("key.id").alias("doc_id"), F.col("key.row").alias("row"))
    found = sample(named, labels.withColumnRenamed(id, "doc_id"), also=("row",))
    return keep(rows, found.where("kept"))
