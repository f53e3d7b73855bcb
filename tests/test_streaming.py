"""Test streaming jobs across failures, restarts and different micro-batch boundaries."""

from __future__ import annotations

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support.shop import make_insert_args, create_requests_df
from tests.support.tables import assert_same_rows, load, run_sql, collect_tuples
from tillbook.plans.maintenance import roll_back
from tillbook.queries import streams
from tillbook.schema import Requests, Star
from tillbook.session import TASK_ROWS_SETTING, settings
from tillbook.sources.scratch import materialize
from tillbook.sources.snapshots import Snapshot
from tillbook.sources.tables import SCHEMAS, read_requests, read_star, read_table
from tillbook.streaming import request_feed, sales_feed
from tillbook.streaming.backfill import backfill
from tillbook.streaming.runtime import Sink, read_inbox


def make_restarting_job(start, failures):
    """Wrap a job to restart after an injected failure, recording each error in ``failures``."""

    def run(*args):
        query = start(*args)
        try:
            query.awaitTermination()
        except StreamingQueryException as error:
            assert "stopped by the test" in str(error)
            failures.append(error)
            return start(*args)
        return query

    return run


def with_replicated_sales(star, count):
    """Return the star schema with a fact table of copies of one sale, with IDs I0, I1, etc."""
    ids = star.sales.sparkSession.range(count).selectExpr(
        "concat('I', id) AS invoice_id"
    )
    sales = ids.crossJoin(
        star.sales.filter("invoice_id = 'I000001'").drop("invoice_id")
    )
    return Star(materialize(sales, "sales"), star.category, star.payment)


def state_rows_written(query):
    operators = [
        operator for batch in query.recentProgress for operator in batch.stateOperators
    ]
    return sum(operator.numRowsUpdated for operator in operators)


@pytest.mark.parametrize(
    "after", [False, True], ids=["before publishing", "after publishing"]
)
@pytest.mark.parametrize(
    ("start", "source", "table", "statement"),
    [
        (
            sales_feed.start_daily_revenue,
            "staged_invoices",
            "daily_revenue",
            streams.STREAM_DAILY_MALL_REVENUE_SQL,
        ),
        (
            sales_feed.start_import,
            "import_lines",
            "staging",
            streams.STREAM_IMPORT_UPSERT_SQL,
        ),
    ],
    ids=["with state", "without state"],
)
def test_mid_batch_recovery(
    spark, odd_dir, store, stop_once, start, source, table, statement, after
):
    failures = []
    stop_once(2, after=after)
    inputs = [read_table(spark, odd_dir, source)]
    snapshot = backfill(
        make_restarting_job(start, failures), inputs, store, deliveries=4
    )
    assert (len(failures), snapshot.version) == (1, 4)
    assert_same_rows(snapshot.read(table), run_sql(odd_dir, statement))


def test_backfill_resumes_after_failure(spark, odd_dir, store, stop_once):
    inputs = [read_table(spark, odd_dir, "staged_invoices")]
    stop_once(2)
    with pytest.raises(StreamingQueryException):
        backfill(sales_feed.start_customer_purchases, inputs, store)
    for _ in range(2):
        snapshot = backfill(sales_feed.start_customer_purchases, inputs, store)
        assert snapshot.version == 3
    expected = run_sql(odd_dir, streams.STREAM_REPEAT_CUSTOMERS_SQL)
    assert_same_rows(sales_feed.read_repeat_customers(snapshot), expected)


def test_insert_requests_are_deduplicated(spark, odd_dir, store):
    inserts = read_table(spark, odd_dir, "insert_requests")
    duplicated = inserts.selectExpr("*", "explode(array(1, 2, 3)) AS copy").drop("copy")
    start = partial(request_feed.start_inserting, read_star(spark, odd_dir))
    added = backfill(start, [duplicated], store, deliveries=2).read("added_sales")
    assert_same_rows(added, run_sql(odd_dir, streams.STREAM_INSERT_SALES_SQL))


def test_inserts_read_fact_table_only_on_first_run(spark, odd_dir, store):
    star = read_star(spark, odd_dir)
    unreadable = star.sales.filter(
        "raise_error(concat('read again: ', invoice_id)) IS NULL"
    )
    stars = iter([star, *[Star(unreadable, star.category, star.payment)] * 2])

    def start(inserts, sink):
        return request_feed.start_inserting(next(stars), inserts, sink)

    snapshot = backfill(start, [read_table(spark, odd_dir, "insert_requests")], store)
    expected = run_sql(odd_dir, streams.STREAM_INSERT_SALES_SQL)
    assert_same_rows(snapshot.read("added_sales"), expected)


@pytest.mark.parametrize("n_sales", [300, 3000])
def test_inserts_store_existing_ids_in_bounded_buckets(
    spark, shop_star, store, n_sales
):
    star = with_replicated_sales(shop_star, n_sales)
    queries = []
    ids = [f"I{number}" for number in range(n_sales - 5, n_sales + 2)]
    inserts = create_requests_df(
        spark, "insert", *[make_insert_args(invoice_id=key) for key in ids]
    )

    def start(stream, sink):
        queries.append(request_feed.start_inserting(star, stream, sink))
        return queries[-1]

    with settings(spark, {TASK_ROWS_SETTING: "40"}):
        snapshot = backfill(start, [inserts], store, deliveries=1)
    assert_same_rows(
        snapshot.read("added_sales").select("invoice_id"), [(ids[5],), (ids[6],)]
    )
    assert sum(map(state_rows_written, queries)) == 0
    buckets = spark.read.parquet(f"{store}/stored-ids").groupBy("bucket").count()
    sizes = [size for _, size in collect_tuples(buckets)]
    assert sum(sizes) == n_sales
    assert max(sizes) < 250


def test_category_ids_are_stable_across_batches(spark, data_dir, store):
    staged = read_table(spark, data_dir, "staged_invoices")
    staged = staged.selectExpr("*", "hash(category) AS turn")
    snapshot = backfill(
        sales_feed.start_category_totals, [staged], store, in_order_of="turn"
    )
    category_versions = [
        set(collect_tuples(Snapshot(spark, store, v).read("category")))
        for v in (1, snapshot.version)
    ]
    assert category_versions[0] < category_versions[1]
    ids = sorted(int(category_id) for category_id, _ in category_versions[1])
    assert ids == list(range(1, len(ids) + 1))


def test_category_totals_match_sql(spark, data_dir):
    agg_filter = "FILTER (category IS NOT NULL AND payment_method IS NOT NULL)"
    statement = f"""SELECT category, count(*) {agg_filter}, sum(quantity * price) {agg_filter}
        FROM staged_invoices GROUP BY category"""
    totals = streams.stream_category_totals(spark, data_dir)
    assert_same_rows(totals.drop("category_id"), run_sql(data_dir, statement))


def test_each_insert_request_is_added_or_rejected_once(spark, odd_dir, store):
    start = partial(request_feed.start_inserting, read_star(spark, odd_dir))
    snapshot = backfill(
        start, [read_table(spark, odd_dir, "insert_requests")], store, deliveries=4
    )
    added = snapshot.read("added_sales")
    rejected = request_feed.read_insert_rejects(snapshot)
    processed = added.select("seq").union(rejected.select("seq"))
    assert_same_rows(
        processed, [(request["seq"],) for request in load(odd_dir, "insert_requests")]
    )


def test_feed_processes_requests_exactly_once_across_restart(
    spark, odd_dir, store, stop_once
):
    feed = request_feed.union_requests(
        read_requests(spark, odd_dir, "insert", "delete")
    )
    failures = []
    stop_once(after=True)
    start = make_restarting_job(
        partial(request_feed.start_applying, read_star(spark, odd_dir)), failures
    )
    snapshot = backfill(start, [feed], store, deliveries=2, in_order_of="seq")
    logs = [
        snapshot.read(table).select("kind", "seq")
        for table in ("change_log", "rejects")
    ]
    assert len(failures) == 1
    assert_same_rows(logs[0].union(logs[1]), feed.select("kind", "seq"))


def test_feed_reads_fact_table_only_on_first_run_and_after_rollback(
    spark, shop_star, tmp_path, store, stop_once, monkeypatch
):
    reads = []
    original_read = request_feed.current_star
    failures = []
    monkeypatch.setattr(
        request_feed,
        "current_star",
        lambda *args: reads.append(1) or original_read(*args),
    )
    requests = [
        ("insert", make_insert_args(invoice_id="I000020")),
        ("delete", ("I000002",)),
        ("update", ("I000001", "INVOICE_ID", "I000003")),
        ("update", ("I000001", "invoice_id", "I000002")),
        ("update", ("I000002", "age", "26")),
        ("delete", ("I000001",)),
        ("delete", ("I000001",)),
        ("delete", ("I000020",)),
        ("update", ("I000002", "age", "27")),
    ]
    tables = {}
    for seq, (kind, request_args) in enumerate(requests, 1):
        table = create_requests_df(spark, kind, request_args, first_seq=seq)
        table = table.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS requested_at")
        tables[kind] = tables[kind].union(table) if kind in tables else table
    feed = materialize(request_feed.union_requests(Requests(**tables)), "feed")
    inbox = str(tmp_path / "inbox")
    sink = Sink(store, partitions=1)
    start = make_restarting_job(
        partial(request_feed.start_applying, shop_star), failures
    )

    def run_batch(*seqs):
        feed.filter(feed.seq.isin(*seqs)).coalesce(1).write.parquet(
            f"{inbox}/{seqs[0]}"
        )
        start(read_inbox(spark, inbox, feed.schema.toDDL()), sink).awaitTermination()

    def collect_results():
        snapshot = Snapshot(spark, store)
        sales = snapshot.read("sales").filter(
            "invoice_id IN ('I000001', 'I000002', 'I000020')"
        )
        rejected = sorted(row.seq for row in snapshot.read("rejects").collect())
        return (
            sorted(collect_tuples(sales.select("invoice_id", "age", "quantity"))),
            rejected,
            len(reads),
        )

    run_batch(1, 2)
    stop_once()
    run_batch(3, 4)
    run_batch(5, 6)
    assert len(failures) == 1
    assert collect_results() == ([("I000002", 26, 2), ("I000020", 30, 1)], [3, 6], 1)

    roll_back(spark, store, None)
    run_batch(7)
    run_batch(8, 9)
    assert collect_results() == ([("I000002", 27, 3)], [8], 2)


def test_large_fact_table_is_mirrored_only_once_batches_are_small(
    spark, shop_star, tmp_path, store
):
    star = with_replicated_sales(shop_star, 300)
    inbox = str(tmp_path / "inbox")
    numbers = [*range(10), *range(9, 19), 19, 19, 20]
    deletes = create_requests_df(
        spark, "delete", *[(f"I{number}",) for number in numbers]
    )
    deletes = deletes.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS requested_at")
    feed = materialize(request_feed.union_requests(Requests(delete=deletes)), "feed")

    def run_batch(first, last):
        feed.filter(feed.seq.between(first, last)).coalesce(1).write.parquet(
            f"{inbox}/{first}"
        )
        stream = read_inbox(spark, inbox, feed.schema.toDDL())
        query = request_feed.start_applying(star, stream, Sink(store, partitions=1))
        query.awaitTermination()
        return state_rows_written(query)

    with settings(spark, {TASK_ROWS_SETTING: "100"}):
        assert [run_batch(1, 10), run_batch(11, 20)] == [0, 0]
        assert not list(Path(store, "mirror").iterdir())
        run_batch(21, 21)
        assert run_batch(22, 23) > 280
    snapshot = Snapshot(spark, store)
    assert_same_rows(snapshot.read("rejects").select("seq"), [(11,), (22,)])
    remaining_ids = [(f"I{number}",) for number in range(21, 300)]
    assert_same_rows(snapshot.read("sales").select("invoice_id"), remaining_ids)


def test_feed_fails_on_out_of_order_requests(spark, shop_star, store):
    deletes = create_requests_df(spark, "delete", ("I000001",), ("I000002",))
    deletes = deletes.selectExpr("*", "CAST(NULL AS timestamp_ntz) AS requested_at")
    feed = request_feed.union_requests(Requests(delete=deletes)).selectExpr(
        "*", "-seq AS turn"
    )
    with pytest.raises(StreamingQueryException, match="seq 1 arrived after seq 2"):
        backfill(
            partial(request_feed.start_applying, shop_star),
            [feed],
            store,
            in_order_of="turn",
        )
    assert Snapshot(spark, store).read("sales").count() == 9


def test_feed_fails_on_unknown_request_kind(spark, odd_dir, shop_star, store):
    feed = request_feed.union_requests(read_requests(spark, odd_dir, "delete")).replace(
        "delete", "drop"
    )
    with pytest.raises(StreamingQueryException, match="of no known kind"):
        backfill(partial(request_feed.start_applying, shop_star), [feed], store)
    assert Snapshot(spark, store).version == 0


def test_running_job_picks_up_new_files(spark, odd_dir, tmp_path, store):
    inbox = str(tmp_path / "inbox")
    inserts = read_table(spark, odd_dir, "insert_requests")
    inserts.filter("seq > 0").write.parquet(f"{inbox}/first")
    stream = read_inbox(spark, inbox, SCHEMAS["insert_requests"], max_files_per_batch=1)
    query = request_feed.start_input_quality(
        stream, Sink(store, interval="100 milliseconds")
    )
    try:
        query.processAllAvailable()
        inserts.filter("seq <= 0").write.parquet(f"{inbox}/second")
        query.processAllAvailable()
    finally:
        query.stop()
    expected = run_sql(odd_dir, streams.STREAM_HOURLY_INPUT_QUALITY_SQL)
    assert_same_rows(Snapshot(spark, store).read("input_quality"), expected)
