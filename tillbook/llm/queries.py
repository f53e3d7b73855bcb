"""Queries that run the corpus operators with default settings on the tables in a data directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.llm.decontamination import find_contamination
from tillbook.llm.documents import NarrowTable, read_corpus_table
from tillbook.llm.importance import gumbel_top_k, importance_weights
from tillbook.llm.language import identify_language, train_language_model
from tillbook.llm.near_duplicates import find_near_duplicates
from tillbook.llm.pieces import encode
from tillbook.llm.quality_rules import evaluate_quality
from tillbook.llm.secret_scan import BASE_RULES, find_secrets
from tillbook.llm.token_counts import count_tokens
from tillbook.llm.toxicity import score_severity, train_severity_model
from tillbook.llm.vocabulary import load_vocabulary


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding a third out of training by CRC-32 of the ID."""
    docs = _read_documents(spark, data_dir)
    held_out = F.expr("crc32(string(doc_id)) % 3 <=> 1")
    predictions = identify_language(docs, train_language_model(docs.filter(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and whether it passes the base rules and the outlier test."""
    return evaluate_quality(_read_documents(spark, data_dir)).drop("text_hash")


BASE_QUALITY_SQL = r"""
WITH split AS (
    SELECT doc_id, coalesce(text, '') AS whole,
        regexp_extract_all(whole, '[^\x20\x09-\x0D]+') AS words,
        list_filter(string_split(whole, chr(10)), lambda l: regexp_matches(l, '[^\x20\x09-\x0D]'))
            AS lines
    FROM documents),
windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 6)) AS place,
        unnest(list_transform(range(1, len(words) - 6), lambda i: words[i:i + 7])) AS run
    FROM split),
repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS n_repeated
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, run) > 1), range(8) steps(step)
    GROUP BY doc_id)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n_repeated, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM split LEFT JOIN repeats USING (doc_id)"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, identified by its canonical document."""
    return find_near_duplicates(_read_documents(spark, data_dir)).drop("text_hash")


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using the default SentencePiece model."""
    return count_tokens(_read_documents(spark, data_dir), load_vocabulary())


def quality_resample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight and sample rank, targeting high-quality documents.

    The sampling fraction is the fraction of labels with ``quality = 1``, or 1 if there are no labels.
    """
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    target_ids = labels.filter("quality = 1").select(
        F.col("doc_id").cast(dict(docs.dtypes)["doc_id"])
    )
    target_docs = NarrowTable(target_ids, "good-ids").matching(
        docs.select("doc_id", "text")
    )
    weights = importance_weights(docs, target_docs)
    (sample_fraction,) = labels.select(
        F.expr("coalesce(avg(int(quality = 1)), 1)")
    ).first()
    ranked = gumbel_top_k(weights, round(sample_fraction * docs.count()))
    return ranked.select(
        "doc_id", F.col("selected").alias("kept"), "log_weight", "rank"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of base kinds."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *[
            F.array_size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


BASE_SECRETS_SQL = r"""
SELECT doc_id,
    len(list_filter(regexp_extract_all(whole,
        '(?i)(password|passwd|secret|token|api_?key)["'']? *[:=] *["'']?([A-Za-z0-9+/_.=-]+)', 2),
        lambda found: length(found) >= 12)) AS n_assign,
    len(list_filter(regexp_extract_all(whole, 'AKIA[A-Z0-9]+'), lambda found: length(found) >= 18))
        AS n_access,
    len(list_filter(regexp_extract_all(whole, '[0-9a-f]+'), lambda found: length(found) >= 16))
        AS n_hex
FROM (SELECT doc_id, coalesce(text, '') AS whole FROM documents)"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity on the scale of the ``toxic`` label column."""
    docs = _read_documents(spark, data_dir)
    labels = read_corpus_table(spark, data_dir, "labels")
    grades = labels.select("doc_id", F.col("toxic").alias("grade"))
    return score_severity(docs, train_severity_model(docs, grades))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with the default model and report whether it round-trips."""
    return encode(_read_documents(spark, data_dir), load_vocabulary())


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, with a count and digest of items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.array_size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


BENCHMARK_OVERLAP_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM (SELECT true AS is_item, item_id AS id, text FROM benchmark
          UNION ALL SELECT false, doc_id, text FROM documents)),
widths AS (SELECT DISTINCT least(len(words), 10) AS width FROM texts WHERE is_item AND width > 0),
windows AS (
    SELECT is_item, id, width, unnest(range(1, len(words) - width + 2)) AS place,
        unnest(list_transform(range(1, len(words) - width + 2),
            lambda i: array_to_string(words[i:i + width - 1], ' '))) AS run
    FROM texts, widths WHERE NOT is_item OR width = least(len(words), 10)),
hits AS (
    SELECT d.id, len(list_distinct(flatten(list(range(d.place, d.place + d.width))))) AS n_covered,
        list_sort(list(DISTINCT i.id::VARCHAR)) AS items
    FROM windows d JOIN windows i USING (run) WHERE i.is_item AND NOT d.is_item GROUP BY d.id)
SELECT id AS doc_id, len(words) AS n_words, coalesce(n_covered, 0) AS n_hit,
    coalesce(len(items), 0) AS n_items,
    sha256(coalesce(array_to_string(items, ','), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM texts LEFT JOIN hits USING (id) WHERE NOT is_item"""
