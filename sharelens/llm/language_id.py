"""Languages of a text as a mixture, by expectation-maximisation.

A word's likelihood in a language comes from its letter trigrams. Each
document mixes languages in unknown proportions, which expectation-
maximisation estimates from its words. The most likely one, two, three ...
languages are then fitted alone, and the set with the best likelihood less a
penalty for every language in it is the answer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import evenly_drawn, held_out, text_slices, unique_words
from sharelens.llm.hashing import bare_words, segment_sums

# The trigram tables are fitted on at most this many documents.
TRAINING_ROWS = 10_000
BUCKETS = 1 << 16
ROUNDS = 12
# Log-likelihood that a further language must win for each e-fold of words.
PENALTY = 4.0
UNKNOWN = "und"
SLICE_BYTES = 1 << 20


@dataclass
class Model:
    """Language names and the log-probability of every trigram bucket in each."""

    names: list[str]
    table: np.ndarray


def trigrams(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hashed byte trigrams of words set between spaces, and where each word's begin."""
    words = bare_words(words)
    text = np.frombuffer(f" {' '.join(words.to_pylist())}  ".encode(), np.uint8).astype(np.uint32)
    grams = (text[:-2] << 16 | text[1:-1] << 8 | text[2:]) * np.uint32(2654435761) >> np.uint32(16)
    sizes = pc.binary_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    # A word of n bytes begins n trigrams; the one over the next space belongs to none.
    inside = np.ones(len(grams), bool)
    inside[np.cumsum(sizes + 1) - 1] = False
    return grams[inside][: sizes.sum()], np.concatenate([[0], np.cumsum(sizes)])


def fit(docs: DataFrame, text: str = "text", id: str = "doc_id") -> Model:
    """Trigram tables from the column lang of documents that are not held out."""
    rows = evenly_drawn(docs, "lang", TRAINING_ROWS, text, id).toArrow()
    return train(rows["text"], rows["label"].to_pylist())


def train(texts: pa.ChunkedArray, langs: list[str]) -> Model:
    names = sorted(set(langs))
    counts = np.zeros((BUCKETS, len(names)))
    place = np.array([names.index(x) for x in langs], np.int64)
    done = 0
    for chunk in texts.chunks:
        for part in text_slices(chunk, SLICE_BYTES):
            words, places, starts = unique_words(part)
            owner = np.repeat(place[done : done + len(part)], np.diff(starts))
            uses = np.bincount(places * len(names) + owner, minlength=len(words) * len(names)).reshape(-1, len(names))
            grams, first = trigrams(words)
            for i in range(len(names)):
                counts[:, i] += np.bincount(grams, np.repeat(uses[:, i], np.diff(first)), BUCKETS)
            done += len(part)
    counts += 0.5
    return Model(names, np.log(counts / counts.sum(axis=0)))


def shares(likelihood: np.ndarray, starts: np.ndarray, allowed: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each document's language proportions and its log-likelihood under them.

    ``likelihood`` has a row for each word; ``allowed`` says which languages a
    document may use.
    """
    sizes = np.diff(starts)
    mix = allowed / allowed.sum(axis=1, keepdims=True)
    for _ in range(ROUNDS):
        parts = np.repeat(mix, sizes, axis=0) * likelihood
        total = parts.sum(axis=1)
        mix = segment_sums(parts / total[:, None], starts) / np.maximum(sizes, 1)[:, None]
    return mix, segment_sums(np.log(total), starts)


def mixtures(model: Model, texts: pa.Array) -> np.ndarray:
    """The proportions of the chosen languages; zero for those left out."""
    words, places, starts = unique_words(texts)
    grams, first = trigrams(words)
    logs = segment_sums(model.table[grams], first)
    logs = np.maximum(logs - logs.max(axis=1, keepdims=True), -50)
    likelihood, languages = np.exp(logs)[places], len(model.names)
    best, _ = shares(likelihood, starts, np.ones((len(texts), languages)))
    order, sizes = np.argsort(-best, axis=1, kind="stable"), np.diff(starts)
    value = np.full(len(texts), -np.inf)
    chosen = np.zeros_like(best)
    for count in range(1, languages + 1):
        # A language that no word needs cannot win its penalty.
        open_ = np.take_along_axis(best, order[:, count - 1 : count], axis=1)[:, 0] * sizes > 0.5 if count > 1 else sizes > 0
        if not open_.any():
            break
        allowed = np.zeros((open_.sum(), languages))
        np.put_along_axis(allowed, order[open_, :count], 1, axis=1)
        own = np.concatenate([[0], np.cumsum(sizes[open_])])
        mix, fit_ = shares(likelihood[np.repeat(open_, sizes)], own, allowed)
        fit_ = fit_ - PENALTY * count * np.log(sizes[open_] + 1)
        better = np.flatnonzero(open_)[fit_ > value[open_]]
        chosen[better] = mix[fit_ > value[open_]]
        value[better] = fit_[fit_ > value[open_]]
    return chosen


def languages(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """A struct of lang, score (its share of the words) and mix, the share of each chosen language."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("struct<lang:string,score:double,mix:array<struct<lang:string,share:double>>>")
    def identify(texts: pa.Array) -> pa.Array:
        names, found = [*shared.value.names, UNKNOWN], []
        for part in text_slices(texts, SLICE_BYTES):
            lettered = pc.match_substring_regex(part, r"\p{L}").to_numpy(zero_copy_only=False)
            mix = np.zeros((len(part), len(names)))
            if len(names) > 1:
                mix[:, :-1] = mixtures(shared.value, part)
            mix[~lettered | (mix.sum(axis=1) == 0)] = [0.0] * (len(names) - 1) + [1.0]
            found.append(mix)
        mix = np.concatenate([np.zeros((0, len(names))), *found])
        most, labels = mix.argmax(axis=1), pa.array(names)
        where, which = np.nonzero(mix)
        score = np.where(most == len(names) - 1, 0.0, mix.max(axis=1, initial=0))
        parts = pa.StructArray.from_arrays([labels.take(pa.array(which)), pa.array(mix[where, which])], ["lang", "share"])
        ends = np.concatenate([[0], np.cumsum((mix > 0).sum(axis=1))]).astype(np.int32)
        return pa.StructArray.from_arrays(
            [labels.take(pa.array(most)), pa.array(np.minimum(score, 1.0)), pa.ListArray.from_arrays(ends, parts)], ["lang", "score", "mix"]
        )

    return identify(F.col(text))


def identify(docs: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, held_out, lang_pred, score, mix.

    Learned from the column lang of ``docs`` where it is not null; predictions
    see the text alone. A text that is null or has no letter is ``und`` with
    score 0, as is every text when there is nothing to learn from. Repeated
    rows are predicted alike, null ids are kept and not held out, and an empty
    table gives an empty result.
    """
    found = languages(docs, fit(docs, text, id), text)
    marked = docs.select(F.col(id).alias("id"), F.coalesce(held_out(F.col(id)), F.lit(False)).alias("held_out"), found.alias("found"))
    return marked.select("id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.mix")
