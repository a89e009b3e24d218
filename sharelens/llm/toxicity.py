"""Toxicity scores from a small convolutional text classifier.

Words are hashed to 2^32 buckets; a bucket that enough training documents use
has an embedding of its own, all others share the zero vector. Filters that
span one, two and three words run over the whole text, each keeps its largest
response, and a logistic unit weighs them. The thresholds are calibrated by
language: a table of word frequencies by language tells from the text alone
which threshold a document is held against, and the score is shifted so that
0.5 is that threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharelens.llm.common import held_out, labelled, text_slices, unique_words
from sharelens.llm.hashing import bare_words, segment_sums, word_hashes

# The classifier is fitted on at most this many labelled documents.
TRAINING_ROWS = 12_000
WIDTHS = (1, 2, 3)
FILTERS = 8
DIMENSIONS = 8
MIN_DOCUMENTS = 3
EPOCHS = 3
INITIAL = 0.02
DECAY = 1e-3
PRIOR_DOCUMENTS = 8
BATCH = 32
# Languages with fewer toxic documents to calibrate on use the common threshold.
LEAST_TO_CALIBRATE = 15
SLICE_BYTES = 1 << 20


@dataclass
class Model:
    """A fitted classifier. ``buckets`` is sorted; row 0 of the tables stands for all others."""

    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: float
    languages: np.ndarray
    thresholds: np.ndarray

    def rows(self, buckets: np.ndarray) -> np.ndarray:
        if not len(self.buckets):
            return np.zeros(len(buckets), np.int64)
        at = np.minimum(np.searchsorted(self.buckets, buckets), len(self.buckets) - 1)
        return np.where(self.buckets[at] == buckets, at + 1, 0)

    def responses(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Each filter's response to the window that begins at each word.

        Minus infinity where the window would leave its document.
        """
        steps = self.embeddings[words] @ self.filters
        out = np.empty((len(words), len(WIDTHS) * FILTERS), np.float32)
        left = np.repeat(starts[1:], np.diff(starts)) - np.arange(len(words))
        for (width, step), block in _blocks():
            here = out[:, WIDTHS.index(width) * FILTERS :][:, :FILTERS]
            if step == 0:
                here[:] = steps[:, block]
            else:
                here[:-step] += steps[step:, block]
                here[left <= step] = -np.inf
        return out

    def logits(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Before calibration; the bias alone for a document without words."""
        pooled = np.full((len(starts) - 1, len(self.weights)), -np.inf, np.float32)
        full = np.diff(starts) > 0
        if full.any():
            pooled[full] = np.maximum.reduceat(self.responses(words, starts), starts[:-1][full], axis=0)
        return np.maximum(pooled + self.filter_bias, 0) @ self.weights + self.bias

    def scores(self, words: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Between 0 and 1, with 0.5 at the threshold of the document's language."""
        language = segment_sums(self.languages[words], starts).argmax(axis=1)
        return 1 / (1 + np.exp(self.thresholds[language] - self.logits(words, starts)))


def _blocks() -> list[tuple[tuple[int, int], slice]]:
    """(filter width, word within the window) and its columns in the filter table."""
    steps = [(width, step) for width in WIDTHS for step in range(width)]
    return [(key, slice(i * FILTERS, (i + 1) * FILTERS)) for i, key in enumerate(steps)]


def text_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash bucket of every word, and where each text's words begin."""
    words, places, starts = unique_words(texts)
    return (word_hashes(bare_words(words)) >> np.uint64(32)).astype(np.uint32)[places], starts


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id") -> Model:
    """A classifier of texts, learned from those labelled toxic 0 or 1 that are not held out.

    Thresholds are calibrated by the column ``lang``, or for all texts alike where there is none.
    Without examples of both classes every score is the share of toxic rows.
    """

    @F.arrow_udf("array<int>")
    def buckets(texts: pa.Array) -> pa.Array:
        parts = [text_buckets(part) for part in text_slices(texts, SLICE_BYTES)]
        sizes = np.concatenate([[0], *(np.diff(starts) for _, starts in parts)])
        # Sent as signed numbers of the same four bytes.
        flat = np.concatenate([np.zeros(0, np.uint32), *(b for b, _ in parts)]).view(np.int32)
        return pa.ListArray.from_arrays(np.cumsum(sizes).astype(np.int32), flat)

    lang = F.col("lang") if "lang" in docs.columns else F.lit(None).cast("string")
    rows = labelled(docs, labels, "toxic", TRAINING_ROWS, text, id, lang=lang).select(buckets("text").alias("words"), "label", "lang").toArrow()
    return train(_lists(rows["words"]), rows["label"].to_numpy().astype(np.float32), rows["lang"].to_pylist())


def _lists(column: pa.ChunkedArray) -> list[np.ndarray]:
    return [chunk[i].values.to_numpy().view(np.uint32) for chunk in column.chunks for i in range(len(chunk))]


def train(texts: list[np.ndarray], toxic: np.ndarray, lang: list[str | None], seed: int = 7) -> Model:
    """Fit on lists of word buckets; a fifth of them calibrates the thresholds."""
    first: dict[bytes, int] = {}
    for i, words in enumerate(texts):
        first.setdefault(words.tobytes(), i)
    rng = np.random.default_rng(seed)
    chosen = rng.permutation(sorted(first.values())) if first else np.zeros(0, np.int64)
    texts, toxic, lang = [texts[i] for i in chosen], toxic[chosen], [lang[i] for i in chosen]

    seen, counts = np.unique(np.concatenate([np.zeros(0, np.uint32), *(np.unique(x) for x in texts)]), return_counts=True)
    known = seen[counts >= MIN_DOCUMENTS]
    columns = sum(WIDTHS) * FILTERS
    model = Model(
        buckets=known,
        embeddings=rng.normal(0, INITIAL, (len(known) + 1, DIMENSIONS)).astype(np.float32),
        filters=rng.normal(0, 0.3, (DIMENSIONS, columns)).astype(np.float32),
        filter_bias=np.zeros(len(WIDTHS) * FILTERS, np.float32),
        weights=rng.normal(0, 0.3, len(WIDTHS) * FILTERS).astype(np.float32),
        bias=0.0,
        languages=np.zeros((len(known) + 1, 1), np.float32),
        thresholds=np.zeros(1),
    )
    model.embeddings[0] = 0
    rows = [model.rows(x) for x in texts]
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        model.weights[:] = 0
        model.bias = float(np.clip(np.log(share + 1e-9) - np.log(1 - share + 1e-9), -9, 9))
        return model
    fitted = len(rows) - len(rows) // 5
    _start_from_odds(model, rows[:fitted], toxic[:fitted])
    _descend(model, rows[:fitted], toxic[:fitted], rng)
    if fitted < len(rows):  # too few texts leave the thresholds as they are
        _calibrate(model, rows, toxic, lang, fitted)
    return model


def _start_from_odds(model: Model, rows: list[np.ndarray], toxic: np.ndarray) -> None:
    """Put how much likelier a word makes toxicity into its first dimension, drawn to zero for rare words."""
    uses = np.zeros((2, len(model.buckets) + 1))
    for words, label in zip(rows, toxic):
        uses[int(label), np.unique(words)] += 1
    share = toxic.mean()
    chance = (uses[1] + PRIOR_DOCUMENTS * share) / (uses.sum(axis=0) + PRIOR_DOCUMENTS)
    model.embeddings[:, 0] = np.log(chance / (1 - chance)) - np.log(share / (1 - share))
    model.embeddings[0] = 0


def _join(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.concatenate(rows), np.concatenate([[0], np.cumsum([len(x) for x in rows])])


def _descend(model: Model, rows: list[np.ndarray], toxic: np.ndarray, rng: np.random.Generator) -> None:
    """Adam on the log loss, both classes weighing the same."""
    names = ("embeddings", "filters", "filter_bias", "weights")
    mean = {n: np.zeros_like(getattr(model, n)) for n in names}
    square = {n: np.zeros_like(getattr(model, n)) for n in names}
    weight = np.where(toxic > 0, 0.5 / toxic.mean(), 0.5 / (1 - toxic.mean()))
    step = 0
    for epoch in range(EPOCHS):
        order = rng.permutation(len(rows))
        for batch in np.array_split(order, -(-len(order) // BATCH)):
            step += 1
            grads, bias = _gradients(model, [rows[i] for i in batch], toxic[batch], weight[batch])
            rate = 0.02 * (1 - epoch / EPOCHS)
            model.bias -= rate * bias
            for name, grad in grads.items():
                value = getattr(model, name)
                part = np.flatnonzero(grad.any(axis=1)) if name == "embeddings" else slice(None)
                mean[name][part] = 0.9 * mean[name][part] + 0.1 * grad[part]
                square[name][part] = 0.99 * square[name][part] + 0.01 * grad[part] ** 2
                scale = np.sqrt(square[name][part] / (1 - 0.99**step)) + 1e-6
                value[part] -= rate * (mean[name][part] / (1 - 0.9**step) / scale + DECAY * value[part])
            model.embeddings[0] = 0


def _gradients(model: Model, rows: list[np.ndarray], toxic: np.ndarray, weight: np.ndarray) -> tuple[dict, float]:
    words, starts = _join(rows)
    responses = model.responses(words, starts)
    places = np.zeros((len(rows), responses.shape[1]), np.int64)
    most = np.full(places.shape, -np.inf, np.float32)
    for i, (start, end) in enumerate(zip(starts[:-1], starts[1:])):
        if end > start:
            places[i] = start + responses[start:end].argmax(axis=0)
            most[i] = responses[places[i], np.arange(responses.shape[1])]
    hidden = np.maximum(most + model.filter_bias, 0)
    chance = 1 / (1 + np.exp(-(hidden @ model.weights + model.bias)))
    error = ((chance - toxic) * weight / len(rows)).astype(np.float32)
    back = error[:, None] * model.weights * (hidden > 0)
    grads = {
        "embeddings": np.zeros_like(model.embeddings), "filters": np.zeros_like(model.filters),
        "filter_bias": back.sum(axis=0), "weights": hidden.T @ error,
    }
    for (width, step), block in _blocks():
        here = slice(WIDTHS.index(width) * FILTERS, (WIDTHS.index(width) + 1) * FILTERS)
        live = back[:, here]
        at = words[np.minimum(places[:, here] + step, len(words) - 1)] if len(words) else np.zeros(live.shape, np.int64)
        grads["filters"][:, block] = np.einsum("bfd,bf->df", model.embeddings[at], live)
        np.add.at(grads["embeddings"], at, live[..., None] * model.filters[:, block].T)
    return grads, float(error.sum())


def _calibrate(model: Model, rows: list[np.ndarray], toxic: np.ndarray, lang: list[str | None], fitted: int) -> None:
    """Word frequencies by language, and each language's best threshold on the rows not fitted on."""
    names = sorted({x for x in lang if x is not None})
    if names:
        counts = np.full((len(model.buckets) + 1, len(names)), 0.5)
        for words, name in zip(rows, lang):
            if name is not None:
                counts[:, names.index(name)] += np.bincount(words, minlength=len(counts))
        counts[0] = 1
        model.languages = np.log(counts / counts.sum(axis=0)).astype(np.float32)
        model.languages[0] = 0
    words, starts = _join(rows[fitted:])
    logits = model.logits(words, starts)
    guess = segment_sums(model.languages[words], starts).argmax(axis=1)
    common = _threshold(logits, toxic[fitted:])
    model.thresholds = np.full(model.languages.shape[1], common)
    for i in range(len(model.thresholds)):
        own = guess == i
        if toxic[fitted:][own].sum() >= LEAST_TO_CALIBRATE:
            model.thresholds[i] = _threshold(logits[own], toxic[fitted:][own])


def _threshold(logits: np.ndarray, toxic: np.ndarray) -> float:
    """The middle of the widest gap among the cuts with the best F1; 0 if it cannot be told."""
    if not 0 < toxic.sum() < len(toxic):
        return 0.0
    order = np.argsort(-logits, kind="stable")
    logits, hits = logits[order], np.cumsum(toxic[order])
    f1 = 2 * hits / (np.arange(1, len(hits) + 1) + hits[-1])
    gaps = logits - np.append(logits[1:], logits[-1] - 1)
    best = np.flatnonzero((f1 >= f1.max() - 1e-9) & (gaps > 0))
    cut = best[gaps[best].argmax()] if len(best) else int(f1.argmax())
    return float(logits[cut] - gaps[cut] / 2)


def scores(docs: DataFrame, model: Model, text: str = "text") -> Column:
    """The score of each text, from 0 to 1; a null text scores like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        own, out = shared.value, [np.zeros(0)]
        for part in text_slices(texts, SLICE_BYTES):
            buckets, starts = text_buckets(part)
            out.append(own.scores(own.rows(buckets), starts))
        return pa.array(np.concatenate(out).astype(np.float64))

    return score(F.col(text))


def classify(docs: DataFrame, labels: DataFrame, text: str = "text", id: str = "doc_id") -> DataFrame:
    """One row per row of ``docs``: id, held_out, score, predicted (1 from a score of 0.5).

    Scores depend on the text alone. Repeated rows score alike, null ids are
    kept and not held out, an empty table gives an empty result, and other
    columns are ignored.
    """
    model = fit(docs, labels, text, id)
    return docs.select(
        F.col(id).alias("id"), F.coalesce(held_out(F.col(id)), F.lit(False)).alias("held_out"), scores(docs, model, text).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
