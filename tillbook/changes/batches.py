"""Evaluate request batches that commit or roll back atomically.

Requests with the same ``batch_id`` form a batch; a request with a null ``batch_id`` is its own
batch. Batches apply as a unit, ordered by ``first_seq``, their lowest ``seq``. A rolled-back batch
does not block later batches, so a corrected retry can still commit.
"""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.changes.calls import collect_parent_ids, prepare_calls
from tillbook.changes.findings import as_findings, stored_keys
from tillbook.changes.journal import as_journal, build_journal, build_sale_journal
from tillbook.changes.trials import find_first_failures
from tillbook.distributed.claims import find_losing_contenders
from tillbook.distributed.groups import with_group_totals
from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.ordering import number_rows
from tillbook.functions.measures import amount_sum, money_or_zero
from tillbook.schema import DIMENSIONS, Requests, Star
from tillbook.sources.scratch import materialize


class BatchDecision(NamedTuple):
    """The commit status of each batch and the resulting journal.

    The leading columns of ``batches`` are ``first_seq``, ``batch_id``, ``n_requests`` and
    ``committed``.

    ``journal`` contains the requests of committed batches and the failed requests of rolled-back
    batches, each with its ``first_seq``. Valid requests in rolled-back batches are omitted.
    """

    batches: DataFrame
    journal: DataFrame


def with_first_seq(requests: DataFrame) -> DataFrame:
    keyed = requests.withColumn("lone_seq", F.expr("if(batch_id IS NULL, seq, NULL)"))
    batched = with_group_totals(
        keyed, ["batch_id", "lone_seq"], {"first_seq": F.min("seq")}
    )
    return batched.drop("lone_seq")


def decide_mixed_batches(star: Star, requests: DataFrame) -> BatchDecision:
    """Determine which batches commit, for requests of any ``kind``.

    Each request sees the effects of earlier requests in its batch. ``requests`` must include
    ``first_seq``. The returned ``batches`` also has ``failed_seq`` and ``error_message`` for each
    batch's first failure (the only one journaled), and the batch's net ``rows_change`` and
    ``amount_change``.
    """
    requests = materialize(requests, "batched")
    failures = materialize(find_first_failures(star, requests), "failures")
    committed = skew_aware_join(
        requests, failures.select("first_seq"), "first_seq", "left_anti"
    )
    changes = _journal_committed_requests(star, committed)

    row_images = changes.selectExpr(
        "first_seq", "stack(2, before, -1, after, 1) AS (row, sign)"
    )
    net_changes = (
        row_images.filter("row IS NOT NULL")
        .select("first_seq", "row.*", "sign")
        .groupBy("first_seq")
        .agg(F.sum("sign").alias("rows"), amount_sum("sign").alias("amount"))
    )
    batches = (
        requests.groupBy("first_seq", "batch_id")
        .agg(F.count("*").alias("n_requests"))
        .join(failures, "first_seq", "left")
        .join(net_changes, "first_seq", "left")
        .select(
            "first_seq",
            "batch_id",
            "n_requests",
            F.col("seq").isNull().alias("committed"),
            F.col("seq").alias("failed_seq"),
            "error_message",
            F.coalesce("rows", F.lit(0)).alias("rows_change"),
            money_or_zero(F.col("amount")).alias("amount_change"),
        )
    )
    return BatchDecision(
        batches, changes.unionByName(_journal_failed_requests(requests, failures))
    )


def _journal_committed_requests(star: Star, requests: DataFrame) -> DataFrame:
    """Build the journal for committed requests, temporarily renumbering them in batch order."""
    numbered = number_rows(requests, ["first_seq", "seq"], "turn")
    feed = numbered.withColumn("seq", F.col("turn"))
    # Dimension requests take several passes, so materialize them to avoid rescanning sale requests.
    kinds = [dimension.kind for dimension in DIMENSIONS]
    dim_requests = materialize(
        feed.filter(F.col("kind").isin(kinds)), "member-requests"
    )
    by_kind = replace(
        Requests.from_feed(feed), **Requests.from_feed(dim_requests, kinds).tables()
    )
    journal = build_journal(star, by_kind)
    seq_mapping = numbered.select("turn", "seq", "first_seq")
    renumbered = (
        journal.withColumnRenamed("seq", "turn").join(seq_mapping, "turn").drop("turn")
    )
    return materialize(renumbered, "journal")


def _journal_failed_requests(requests: DataFrame, failures: DataFrame) -> DataFrame:
    sent_id = F.col("invoice_id")
    sent_name = F.lit(None)
    for dimension in DIMENSIONS:
        targets_dimension = F.col("kind") == dimension.kind
        sent_id = F.when(targets_dimension, F.col(dimension.id_column)).otherwise(
            sent_id
        )
        sent_name = F.when(targets_dimension, F.col(dimension.name_column)).otherwise(
            sent_name
        )
    rejected = requests.join(failures.drop("first_seq"), "seq")
    entries = rejected.withColumns({"sent_id": sent_id, "sent_name": sent_name})
    return materialize(as_journal(entries, keep=["first_seq"]), "journal")


def decide_insert_batches(star: Star, inserts: DataFrame) -> BatchDecision:
    """Determine which insert batches commit and journal all failures. Requires ``first_seq``."""
    calls = _prepare_batch_calls(star, inserts)
    is_valid = F.expr("every(sound AND stored IS NULL AND uses = 1)")
    batches = calls.groupBy("first_seq", "batch_id").agg(
        F.count("*").alias("n_requests"), is_valid.alias("viable")
    )
    key_claims = skew_aware_join(
        calls, batches.filter("viable").select("first_seq"), "first_seq", "left_semi"
    )
    key_claims = key_claims.selectExpr("first_seq AS turn", "key")
    conflicts = find_losing_contenders(key_claims).selectExpr(
        "turn AS first_seq", "true AS lost"
    )
    batches = materialize(
        batches.join(conflicts, "first_seq", "left").selectExpr(
            "first_seq",
            "batch_id",
            "n_requests",
            "viable AND lost IS NULL AS committed",
        ),
        "batches",
    )

    calls = skew_aware_join(
        calls, batches.select("first_seq", "committed"), "first_seq"
    )
    committed_keys = calls.filter("committed").selectExpr(
        "key", "first_seq AS held_since"
    )
    key_exists = F.expr(
        "key IS NOT NULL AND (stored OR uses > 1 OR held_since < first_seq)"
    )
    findings = as_findings(skew_aware_join(calls, committed_keys, "key"), key_exists)
    journal = build_sale_journal(findings, keep=["first_seq", "committed"])
    journal = journal.filter("committed OR error_message IS NOT NULL").drop("committed")
    return BatchDecision(batches, materialize(journal, "journal"))


def _prepare_batch_calls(star: Star, inserts: DataFrame) -> DataFrame:
    """Prepare calls with a per-batch key count (``uses``) and an existing-key flag (``stored``)."""
    calls = prepare_calls(
        {"insert": inserts}, collect_parent_ids(star), keep=["batch_id", "first_seq"]
    )
    calls = materialize(calls, "calls")
    with_counts = with_group_totals(calls, ["first_seq", "key"], {"uses": F.count("*")})
    return materialize(
        skew_aware_join(with_counts, stored_keys(calls, star.sales), "key"), "calls"
    )
