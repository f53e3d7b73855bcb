"""Importance resampling to select documents similar to a target corpus (Xie et al., 2023).

A bag-of-n-grams model over hashed unigrams and bigrams is fitted to each of the target and raw
corpora. A document's weight is its likelihood ratio under the two models. Adding Gumbel noise to
the log weights and taking the top k samples k documents without replacement, in proportion to
their weights.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.distributed.ordering import number_rows
from tillbook.llm.batches import count_slots, map_texts
from tillbook.llm.documents import ROW_KEY, row_key_columns
from tillbook.llm.words import BY_SPACE, split_words, encode_utf8, word_ngrams
from tillbook.sources.scratch import materialize


def importance_weights(
    raw: DataFrame,
    target: DataFrame,
    *,
    n_buckets: int = 10_000,
    smoothing: float = 0.01,
) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and ``log_weight`` (log likelihood ratio) for each raw row.

    Each model is fitted on its full table and mixed with a uniform distribution with weight
    ``smoothing``. Case and punctuation are preserved because they are strong quality signals.

    The log weight is 0 for text that is null or has no words, and for all rows if the target has
    no words. Duplicate rows are counted each time, and other columns are ignored.
    """

    def hash_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        text_ids, hashes = word_ngrams(
            split_words(encode_utf8(texts), BY_SPACE), longest=2
        )
        return text_ids, ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)

    def compute_log_probs(counts: np.ndarray) -> np.ndarray:
        return np.log((1 - smoothing) * counts / counts.sum() + smoothing / n_buckets)

    target_counts, raw_counts = (
        count_slots(df, lambda x: hash_features(x)[1], n_buckets)
        for df in (target, raw)
    )
    has_counts = target_counts.any() and raw_counts.any()
    log_ratios = (
        compute_log_probs(target_counts) - compute_log_probs(raw_counts)
        if has_counts
        else np.zeros(n_buckets)
    )

    def compute_log_weights(texts: pa.Array) -> list[np.ndarray]:
        text_ids, buckets = hash_features(texts)
        return [
            np.bincount(text_ids, log_ratios[buckets], len(texts)).astype(np.float64)
        ]

    return map_texts(raw, row_key_columns(), compute_log_weights, "log_weight double")


def gumbel_top_k(weights_df: DataFrame, k: int, *, seed: int = 0) -> DataFrame:
    """Add a ``rank`` by ``log_weight`` plus Gumbel noise, and flag the top k as ``selected``.

    Exactly ``k`` rows are selected, or all if there are fewer. The noise is derived from a hash of
    the row's ID and text, so sampling is deterministic under any partitioning. Rows with the same
    ID and text tie and are ranked in arbitrary order. Ranking uses a range-partitioned sort, so it
    scales to any ``k`` and corpus size.
    """
    random_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 12)
    score = F.col("log_weight") - F.log(-F.log((random_bits + 0.5) / 2**52))
    ranked = number_rows(
        materialize(weights_df, "weights"), [score.desc(), *ROW_KEY], "rank"
    )
    return ranked.withColumn("selected", F.col("rank") <= k)
