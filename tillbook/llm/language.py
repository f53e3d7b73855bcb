"""Language identification: multinomial logistic regression on TF-IDF character n-grams.

The weights are learned by FTRL-Proximal with elastic-net regularisation (McMahan et al., 2013).
Shards are trained in parallel and their states are averaged after each epoch (McDonald, Hall and
Mann, 2010). The probabilities are then calibrated with temperature scaling (Guo et al., 2017).
"""

from __future__ import annotations

from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.llm.batches import (
    SPARSE_SCHEMA,
    as_matrix,
    chunk_batches,
    count_slots,
    map_texts,
    matrix_rows,
    sparse_batch,
    sum_sparse,
    valid_utf8_text,
)
from tillbook.llm.words import value_counts
from tillbook.sources.scratch import materialize

UNDETERMINED = "und"
LONGEST_NGRAM = 3
_BUCKET_BITS = 18
_N_BUCKETS = 2**_BUCKET_BITS
_SNIPPET_CHARACTERS = (8, 120)
_CALIBRATION_ONE_IN = 8
_TEMPERATURES = np.geomspace(0.05, 20, 241)


class FtrlParams(NamedTuple):
    """FTRL hyperparameters. The learning rate is ``alpha / (beta + sqrt(sum(gradient**2)))``."""

    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -self.l1, self.l1) - z
        return soft_thresholded / ((self.beta + np.sqrt(n)) / self.alpha + self.l2)


class LanguageModel(NamedTuple):
    """A trained language classifier.

    ``weights[rows[b]]`` holds the weights of n-gram bucket b. Buckets without weights map to row 0.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    rows: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0


def train_language_model(
    docs: DataFrame,
    *,
    sample_per_language: int = 2_000,
    shard_rows: int = 1_000,
    epochs: int = 3,
    ftrl: FtrlParams = FtrlParams(),
) -> LanguageModel:
    """Train a language classifier on the ``text`` and ``lang`` columns.

    Rows with a null language or no letters are dropped, and document frequencies are computed over
    all remaining rows. The weights are fitted on a hash-based sample of the distinct texts, capped
    at roughly ``sample_per_language`` per language. One eighth of that sample is held out to fit
    the temperature. If there is no training data, the model has no languages. Other columns are
    ignored.
    """
    labelled = docs.select(F.col("lang").cast("string"), valid_utf8_text())
    labelled = labelled.filter(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    counts_df = materialize(labelled.groupBy("lang").count(), "languages")
    counts = dict(counts_df.collect())
    doc_freqs = count_slots(labelled, _buckets_present, _N_BUCKETS)
    idf = 1 + np.log((1 + sum(counts.values())) / (1 + doc_freqs), dtype=np.float32)
    zero_weights = np.zeros((np.count_nonzero(doc_freqs) + 1, len(counts)), np.float32)
    model = LanguageModel(
        tuple(sorted(counts)), idf, _number_used_entries(doc_freqs > 0), zero_weights
    )
    if not counts:
        return model

    hashed = skew_aware_join(labelled, counts_df, "lang", "inner").withColumn(
        "draw", F.xxhash64("text")
    )
    is_sampled = (
        F.pmod("draw", F.lit(2**32)) / 2**32 * F.col("count") < sample_per_language
    )
    sample = materialize(hashed.filter(is_sampled).distinct(), "language-sample")
    is_holdout = F.expr(
        f"count >= {_CALIBRATION_ONE_IN} AND pmod(xxhash64(draw), {_CALIBRATION_ONE_IN}) = 0"
    )
    n_shards = ceil(
        sum(min(n, sample_per_language) for n in counts.values()) / shard_rows
    )
    model = _fit_weights(sample.filter(~is_holdout), model, ftrl, n_shards, epochs)
    return model._replace(
        temperature=_fit_temperature(sample.filter(is_holdout), model)
    )


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of each document from its full text.

    Returns ``doc_id``, the most likely language ``lang_pred`` and its calibrated probability
    ``score``. A text that is null or has no letters gets ``und`` and 0, as does every text if the
    model has no languages. Ties are broken by language name. Produces one output row per input
    row, without a shuffle.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> list[np.ndarray]:
        best = np.full(len(texts), -1)
        score = np.zeros(len(texts))
        has_letter = np.asarray(
            pc.match_substring_regex(texts, r"\pL").fill_null(False)
        )
        if model.languages:
            probs = softmax(logits(texts.filter(has_letter), model) / model.temperature)
            best[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return [labels[best], score]

    return map_texts(docs, ["doc_id"], predict, "lang_pred string, score double")


def count_ngrams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hash the lower-cased text's character n-grams and return distinct buckets with counts."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
    multiplier = np.uint32(0x9E3779B1)
    hashes = [code_points * multiplier]
    for n in range(1, LONGEST_NGRAM):
        prefix_hashes = hashes[-1][:-1]
        hashes.append(
            (prefix_hashes ^ (prefix_hashes >> 15) ^ code_points[n:]) * multiplier
        )
    return value_counts(np.concatenate(hashes) >> (32 - _BUCKET_BITS))


def tf_idf(text: str, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sparse, L2-normalised TF-IDF vector with log-scaled term frequencies."""
    buckets, counts = count_ngrams(text)
    values = (1 + np.log(counts, dtype=np.float32)) * idf[buckets]
    return buckets, values / np.sqrt(values @ values)


def logits(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    scores = np.zeros((len(texts), len(model.languages)))
    for row, text in zip(scores, texts.to_pylist()):
        buckets, values = tf_idf(text, model.idf)
        row += values @ model.weights.take(model.rows[buckets], axis=0)
    return scores


def softmax(scores: np.ndarray) -> np.ndarray:
    exp_scores = np.exp(scores - scores.max(axis=-1, keepdims=True))
    return exp_scores / exp_scores.sum(axis=-1, keepdims=True)


def _buckets_present(texts: pa.Array) -> np.ndarray:
    return np.concatenate([count_ngrams(text)[0] for text in texts.to_pylist()])


def _number_used_entries(is_used: np.ndarray) -> np.ndarray:
    """Assign consecutive 1-based indices to the used entries, and 0 to the rest."""
    return (np.cumsum(is_used) * is_used).astype(np.int32)


def _fit_weights(
    sample: DataFrame,
    model: LanguageModel,
    ftrl: FtrlParams,
    n_shards: int,
    epochs: int,
) -> LanguageModel:
    state = np.zeros((2, *model.weights.shape), np.float32)
    for epoch in range(epochs):
        shuffled = sample.select(
            "lang", "text", F.xxhash64("draw", F.lit(epoch)).alias("order")
        )
        shards = shuffled.withColumn("shard", F.pmod("order", F.lit(n_shards))).groupBy(
            "shard"
        )
        deltas = shards.applyInArrow(
            lambda shard: _train_shard(shard, model, ftrl, state), SPARSE_SCHEMA
        )
        state += sum_sparse(deltas, state.size).reshape(state.shape) / n_shards

    weights = ftrl.weights(*state)
    is_used = weights.any(axis=1)
    is_used[0] = False
    pruned_weights = np.vstack([np.zeros_like(weights[:1]), weights[is_used]])
    return model._replace(
        rows=_number_used_entries(is_used)[model.rows], weights=pruned_weights
    )


def _train_shard(
    shard: pa.Table, model: LanguageModel, ftrl: FtrlParams, initial_state: np.ndarray
) -> pa.Table:
    """Run one FTRL pass over a shard and return the sparse state delta.

    Each text is augmented with a random snippet so that the model also learns from short inputs.
    """
    z, n = state = initial_state.copy()
    class_indices = {language: index for index, language in enumerate(model.languages)}
    sorted_shard = shard.sort_by([("order", "ascending"), ("lang", "ascending")])
    for chunk in chunk_batches(sorted_shard.to_batches()):
        for row in chunk.to_pylist():
            text = row["text"]
            rng = np.random.default_rng(abs(row["order"]))
            start = rng.integers(len(text))
            for example in (
                text,
                text[start : start + rng.integers(*_SNIPPET_CHARACTERS)],
            ):
                buckets, values = tf_idf(example, model.idf)
                active = model.rows[buckets]
                old_z = z.take(active, axis=0)
                old_n = n.take(active, axis=0)
                weights = ftrl.weights(old_z, old_n)
                errors = softmax(values @ weights)
                errors[class_indices[row["lang"]]] -= 1
                gradient = np.outer(values, errors)
                n[active] = new_n = old_n + gradient**2
                sigma = (np.sqrt(new_n) - np.sqrt(old_n)) / ftrl.alpha
                z[active] = old_z + gradient - sigma * weights
    return pa.table(sparse_batch((state - initial_state).ravel()))


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Return the temperature that minimises cross-entropy on the holdout set.

    Platt's smoothed targets prevent probabilities of 1 when every prediction is correct.
    """
    scored = map_texts(
        holdout,
        ["lang"],
        lambda texts: [matrix_rows(logits(texts, model))],
        "z array<double>",
    ).toArrow()
    if not len(scored):
        return 1.0
    scores = as_matrix(scored["z"])
    one_hot = np.asarray(scored["lang"])[:, None] == np.array(model.languages, object)
    targets = (one_hot * len(scored) + 1) / (len(scored) + len(model.languages))
    losses = [
        -(targets * np.log(softmax(scores / t) + 1e-300)).sum() for t in _TEMPERATURES
    ]
    return float(_TEMPERATURES[np.argmin(losses)])
