"""Ordered, stateful event processing with a bounded number of events per task.

Events that share state form a group, identified by the ``family`` column. Groups that fit in a task
are not split and may share one. Larger groups are split into slices that run sequentially, with
each key's state propagated to the next slice that needs it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillbook.distributed.joins import skew_aware_join
from tillbook.distributed.ordering import SLICE, slice_count, assign_range_slices
from tillbook.session import get_max_task_rows
from tillbook.sources.scratch import materialize


class SlicedEvents(NamedTuple):
    """Events with a ``SLICE`` number below ``n_slices``."""

    events: DataFrame
    n_slices: int


def slice_event_groups(
    events: DataFrame, order_by: Sequence[str], n_events: int
) -> tuple[SlicedEvents, SlicedEvents | None]:
    """Assign small groups to slices by hash, and range partition large groups by ``order_by``.

    Returns ``(small, large)``, where ``large`` is None if every group fits in a task.
    """
    spark = events.sparkSession
    n_slices = slice_count(spark, n_events)
    hash_slice = F.pmod(F.hash("family"), F.lit(n_slices))
    if n_events <= get_max_task_rows(spark):
        return SlicedEvents(events.withColumn(SLICE, hash_slice), n_slices), None

    large_groups = (
        events.groupBy("family")
        .count()
        .filter(F.col("count") > get_max_task_rows(spark))
    )
    large_groups = materialize(large_groups, "large-families")
    small_df = skew_aware_join(events, large_groups, "family", "left_anti").withColumn(
        SLICE, hash_slice
    )
    (n_large_rows,) = large_groups.agg(F.sum("count")).first()
    if not n_large_rows:
        return SlicedEvents(small_df, n_slices), None
    n_large_slices = slice_count(spark, n_large_rows)
    large_df = assign_range_slices(
        skew_aware_join(events, large_groups, "family", "left_semi"),
        ["family", *order_by],
        n_large_slices,
    )
    return SlicedEvents(small_df, n_slices), SlicedEvents(large_df, n_large_slices)


def relay(
    events: DataFrame,
    initial_states: DataFrame,
    process_slices: Callable[[DataFrame, DataFrame], tuple[DataFrame, DataFrame]],
) -> list[DataFrame]:
    """Process each group's slices in order, exactly once, and return one result per iteration.

    ``initial_states`` has a ``(family, SLICE, key, state)`` row for every key a slice needs; its
    state is only used in the key's first slice. ``process_slices(events, states)`` receives one
    slice per group and returns its results and the final states, with the same schema as
    ``initial_states``.
    """
    first_slices = materialize(
        events.groupBy("family").agg(F.min(SLICE).alias("first_slice")), "starts"
    )

    def partition_by_iteration(df: DataFrame) -> DataFrame:
        """Add the iteration number ``leg`` and materialize sorted by it to enable data skipping."""
        indexed_df = skew_aware_join(df, first_slices, "family").withColumn(
            "leg", F.expr(f"{SLICE} - first_slice")
        )
        sorted_df = indexed_df.repartitionByRange("leg", SLICE).sortWithinPartitions(
            "leg"
        )
        return materialize(sorted_df.drop("first_slice"), "legs")

    window = Window.partitionBy("family", "key").orderBy(SLICE)
    routing_cols = {
        "is_first": F.lag(SLICE).over(window).isNull(),
        "next": F.lead(SLICE).over(window),
    }
    events = partition_by_iteration(events)
    routing_df = partition_by_iteration(initial_states.withColumns(routing_cols))
    pending_states = routing_df.select(*initial_states.columns, "leg").filter(
        F.lit(False)
    )
    results = []
    (last_iteration,) = events.agg(F.max("leg")).first()
    for iteration in range(last_iteration + 1):
        is_current = F.col("leg") == iteration
        states = (
            routing_df.filter("is_first")
            .select(*pending_states.columns)
            .union(pending_states)
        )
        result, final_states = process_slices(
            events.filter(is_current).drop("leg"), states.filter(is_current).drop("leg")
        )
        results.append(result)
        if iteration < last_iteration:
            next_slices = routing_df.filter(
                is_current & F.col("next").isNotNull()
            ).drop("state")
            next_states = final_states.join(
                next_slices, ["family", SLICE, "key"]
            ).withColumns(
                {"leg": F.expr(f"leg + next - {SLICE}"), SLICE: F.col("next")}
            )
            pending_states = materialize(
                pending_states.filter(~is_current).union(
                    next_states.select(*pending_states.columns)
                ),
                "batons",
            )
    return results
