"""Streaming jobs that process change requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillbook.changes.calls import SALE_KINDS, conform_to_schema
from tillbook.changes.effects import forward_patch
from tillbook.changes.journal import filter_accepted, build_journal, filter_rejected
from tillbook.distributed.joins import skew_aware_join, union_all
from tillbook.distributed.ordering import with_running_columns
from tillbook.functions import rules
from tillbook.functions.parsing import coerce, sale_column
from tillbook.plans.loading import LAST_CALL, current_star
from tillbook.plans.maintenance import OutOfOrderError, stage_journal
from tillbook.schema import REQUEST_KINDS, SALE_FIELDS, Requests, Star, request_columns
from tillbook.session import run_concurrently
from tillbook.sources.scratch import materialize
from tillbook.sources.snapshots import Draft, Snapshot
from tillbook.streaming import mirror, stored_ids
from tillbook.streaming.runtime import Sink, publish_batches


def union_requests(requests: Requests) -> DataFrame:
    """Union all request tables, adding a ``kind`` column and filling missing columns with null."""
    return union_all(
        df.select(F.lit(kind).alias("kind"), *request_columns(kind))
        for kind, df in requests.tables().items()
    )


def start_applying(star: Star | None, feed: DataFrame, sink: Sink) -> StreamingQuery:
    """Apply a feed in ``union_requests`` format to the star, writing ``change_log`` and ``rejects``.

    ``star`` is the initial state, used until the sink has one. The feed must arrive in call order,
    but batch boundaries are arbitrary. The job fails with ``OutOfOrderError`` rather than publish
    an incorrect star.

    Batches that are large relative to the fact table scan it for their invoices. The first small
    batch also initializes the ``mirror``, which later batches use for lookups.
    """
    lookups_enabled = mirror.can_serve_lookups(feed.sparkSession, sink)

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        batch = materialize(batch, "arrivals")
        incoming_df = batch.filter("entry IS NULL")
        lookup_df = batch.filter("entry IS NOT NULL")
        kinds = _advance_high_water_mark(draft, incoming_df)
        pruned_star = mirror.resolve_star_from_lookup(
            draft, lookup_df if lookups_enabled else None
        )
        if not kinds and "change_log" in draft:
            return
        requests = Requests.from_feed(incoming_df, kinds or REQUEST_KINDS)
        base_star = pruned_star or current_star(draft, star)
        journal = build_journal(base_star, requests)
        steps = [lambda: stage_journal(draft, base_star, requests, journal)]
        if set(kinds) & set(SALE_KINDS) and mirror.should_use_mirror(
            draft, base_star, incoming_df
        ):
            steps.append(
                lambda: mirror.append_changelog_entry(
                    draft, base_star, forward_patch(filter_accepted(journal))
                )
            )
        run_concurrently(draft.spark, steps)

    lookup_stream = mirror.look_up_sales(
        _get_referenced_invoice_ids(feed).filter(F.lit(lookups_enabled)), sink.root
    )
    return publish_batches(
        union_all([feed.drop(*lookup_stream.columns), lookup_stream]), sink, stage_batch
    )


def _get_referenced_invoice_ids(feed: DataFrame) -> DataFrame:
    """Return each request's invoice ID, plus the new ID if the request updates ``invoice_id``."""
    conformed_df = conform_to_schema(
        feed, dict.fromkeys(["invoice_id", "column_name", "new_value"], "string")
    )
    new_id = F.when(
        sale_column(F.col("column_name")) == "invoice_id", F.col("new_value")
    )
    return conformed_df.select(F.array("invoice_id", new_id).alias("invoice_ids"))


def _advance_high_water_mark(draft: Draft, batch: DataFrame) -> list[str]:
    """Validate batch order, advance the high-water mark, and return the batch's request kinds."""
    kind = F.when(F.col("kind").isin(*REQUEST_KINDS), F.col("kind"))
    seq_ranges = dict(
        batch.groupBy(kind).agg(F.array(F.min("seq"), F.max("seq"))).collect()
    )
    if None in seq_ranges:
        raise ValueError(
            f"the request with seq {seq_ranges[None][0]} is of no known kind"
        )
    positions = sorted(
        [seq, REQUEST_KINDS.index(name)]
        for name, bounds in seq_ranges.items()
        for seq in bounds
    )
    if positions:
        last_applied = draft.marks.get(LAST_CALL)
        if last_applied and positions[0] <= last_applied:
            raise OutOfOrderError(
                f"seq {positions[0][0]} arrived after seq {last_applied[0]}"
            )
        draft.marks[LAST_CALL] = positions[-1]
    return list(seq_ranges)


def start_inserting(star: Star, inserts: DataFrame, sink: Sink) -> StreamingQuery:
    """Upsert the valid request with the lowest ``seq`` for each new invoice into ``added_sales``.

    A batch never reads earlier batches. It upserts its own best candidate per invoice, records it
    in ``offers``, and writes the other requests to ``rejects``. ``read_insert_rejects`` returns
    those along with the candidates superseded by another batch.

    Batches do not read the fact table either. Its invoice IDs are copied to a bucketed index on the
    first run, and each batch reads only the buckets for its own IDs. The fact table must therefore
    not change for the lifetime of the job.
    """
    id_index = stored_ids.get_or_create_id_index(star.sales, sink.root)

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        calls = materialize(batch, "arrivals")
        pruned_star = Star(
            stored_ids.prune_to_request_buckets(id_index, calls),
            star.category,
            star.payment,
        )
        journal = build_journal(pruned_star, Requests(insert=calls))
        # Deduplicate: both copies of a redelivered call share a seq, so both are accepted.
        candidates_df = filter_accepted(journal).select("after.*", "seq").distinct()
        rejected_df = filter_rejected(journal).selectExpr(
            "seq", "sent_id AS invoice_id", "error_code", "error_message"
        )
        run_concurrently(
            draft.spark,
            [
                lambda: draft.upsert(
                    "added_sales", candidates_df, ["invoice_id"], keep_highest=["~seq"]
                ),
                lambda: draft.append(
                    "offers", candidates_df.select("seq", "invoice_id")
                ),
                lambda: draft.append("rejects", rejected_df),
            ],
        )

    return publish_batches(inserts, sink, stage_batch)


def read_insert_rejects(snapshot: Snapshot) -> DataFrame:
    """Return every request processed by ``start_inserting`` that is not in ``added_sales``."""
    candidates_df = snapshot.read("offers").distinct()
    superseded_df = candidates_df.join(snapshot.read("added_sales"), "seq", "left_anti")
    error_columns = {
        "error_code": F.lit(rules.REJECTED_CODE),
        "error_message": F.lit(rules.INVOICE_EXISTS),
    }
    return snapshot.read("rejects").unionByName(
        superseded_df.withColumns(error_columns)
    )


def start_input_quality(inserts: DataFrame, sink: Sink) -> StreamingQuery:
    """Maintain ``input_quality``: hourly counts of requests that fail parsing or validation."""
    # Build the hour from its parts, because truncating would depend on the session time zone.
    parts = [part("requested_at") for part in (F.year, F.month, F.day, F.hour)]
    hour = F.make_timestamp_ntz(*parts, F.lit(0), F.lit(0))
    is_parseable = F.col("bad_columns").isNull()
    hourly_df = (
        coerce(inserts.filter("requested_at IS NOT NULL"), SALE_FIELDS)
        .groupBy(hour.alias("hour_start"))
        .agg(
            F.count("*").alias("n_requests"),
            F.count("bad_columns").alias("n_unfit"),
            F.count(F.when(is_parseable, rules.first_violation_message())).alias(
                "n_rule_breaking"
            ),
        )
    )
    return publish_batches(
        hourly_df,
        sink,
        lambda draft, batch: draft.upsert("input_quality", batch, ["hour_start"]),
    )


def start_quick_reversals(
    inserts: DataFrame, deletes: DataFrame, sink: Sink
) -> StreamingQuery:
    """Maintain ``reversals``: each delete matched to the latest insert in the preceding 24 hours.

    A stream-stream join would pair every insert of an invoice with every delete. Instead, calls are
    stored in ``calls``, partitioned by day, and each batch runs an as-of match over its own and the
    adjacent days. A late-arriving call can only improve a match, so the best match so far is kept.
    """
    columns = [
        "invoice_id",
        "requested_at",
        "seq",
        "unix_date(date(requested_at)) AS day",
    ]
    calls = inserts.selectExpr(*columns, "false AS is_delete").union(
        deletes.selectExpr(*columns, "true AS is_delete")
    )

    def stage_batch(draft: Draft, batch: DataFrame) -> None:
        incoming_df = materialize(batch, "calls")
        draft.append("calls", incoming_df, partition_by="day")
        keys_df = incoming_df.selectExpr(
            "invoice_id", "explode(array(day - 1, day, day + 1)) AS day"
        )
        days = [row.day for row in keys_df.select("day").distinct().collect()]
        pruned_df = draft.read("calls").filter(F.col("day").isin(days))
        candidates_df = skew_aware_join(
            pruned_df, keys_df.distinct(), ["invoice_id", "day"], "left_semi"
        )
        order_by = ["inserted_at", "insert_seq"]
        draft.upsert(
            "reversals",
            _match_latest_inserts(candidates_df),
            ["delete_seq"],
            keep_highest=order_by,
        )

    valid_calls = calls.filter("invoice_id != '' AND requested_at IS NOT NULL")
    return publish_batches(valid_calls, sink, stage_batch)


def _match_latest_inserts(calls: DataFrame) -> DataFrame:
    insert_struct = F.expr("if(is_delete, NULL, struct(requested_at, seq))")
    order_by = ["requested_at", "is_delete", "seq"]
    return (
        with_running_columns(
            calls, ["invoice_id"], order_by, previous={"latest": insert_struct}
        )
        .withColumn("gap", F.expr("requested_at - latest.requested_at"))
        .filter("is_delete AND gap <= INTERVAL 24 HOURS")
        .selectExpr(
            "seq AS delete_seq",
            "invoice_id",
            "latest.seq AS insert_seq",
            "bigint(CAST(gap AS INTERVAL SECOND)) AS gap_seconds",
            "latest.requested_at AS inserted_at",
        )
    )
