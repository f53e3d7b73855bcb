"""Tests for importing, loading and merging, including interruptions and reruns."""

from __future__ import annotations

from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from tests.support import shop
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import (
    assert_same_rows,
    with_read_counter,
    physical_plan,
    make_filler_sales,
    run_sql,
    scan_metric,
    collect_tuples,
    write_tables,
)
from tillbook.operators.integrity import count_bad_keys
from tillbook.plans import end_to_end, loading
from tillbook.plans.exports import export_invoice_files, read_invoice_files
from tillbook.plans.importing import import_archive, import_folder
from tillbook.queries.loading import MERGE_STAGED_INTO_STAR_SQL, merge_staged_into_star
from tillbook.session import settings
from tillbook.sources.flat_files import (
    HEADER,
    FileFormat,
    list_files,
    read_lines,
    restore_files,
)
from tillbook.sources.snapshots import Snapshot
from tillbook.sources.tables import read_star, read_table


@pytest.fixture
def files(tmp_path):
    input_dir = tmp_path / "files"
    (input_dir / "day=2 %").mkdir(parents=True)
    (input_dir / "a.csv").write_text(shop.INVOICES_CSV)
    (input_dir / "day=2 %" / "a.csv").write_bytes(
        shop.INVOICES_CSV.replace("\n", "\r\n").encode("utf-8-sig")
    )
    # Intentionally malformed lines.
    (input_dir / "b.csv").write_text('I1,"unclosed,,,,,,,,\n\nI2,,,old,,,,,,\n')
    return input_dir


@pytest.mark.parametrize("after", [False, True])
def test_import_resumes_without_data_loss_or_duplicates(
    spark, files, store, stop_once, after
):
    stop_once(2, after=after)
    with pytest.raises(InterruptedError):
        import_folder(spark, str(files), store, max_files=1)
    assert Snapshot(spark, store).read("files").count() == 1 + after

    imported = import_folder(spark, str(files), store, max_files=1)
    valid_stats = (13, 1, 12, 0, Decimal("7197.79"))
    assert_same_rows(
        imported.read("files").drop("file_name"),
        [valid_stats, valid_stats, (3, 1, 0, 2, 0)],
    )
    assert imported.read("staging").count() == 24
    reasons = imported.read("quarantine").select("reason", "column_name")
    assert_same_rows(reasons, [("MALFORMED", None), ("INVALID_VALUE", "age")])
    assert import_folder(spark, str(files), store).version == imported.version == 3


def test_malformed_lines_are_quarantined_verbatim_and_hidden_files_reported(
    spark, tmp_path, store
):
    input_dir = tmp_path / "files"
    (input_dir / "sub").mkdir(parents=True)
    # Intentionally malformed lines.
    texts = ["I1,,,,,,,,,North\rMall", "I2,,,,,,,,,Kadıköy", "I3,,,,,,,,,East\r\r"]
    lines = [text.encode("cp1254") for text in texts]
    (input_dir / "a.csv").write_bytes(
        b"\n".join([*lines, "I4,,,,,,,,,Kadıköy\r\n".encode()])
    )
    for name in ("_b.csv", "sub/.c.csv", "_SUCCESS", "sub/.d.csv.crc"):
        (input_dir / name).write_text(shop.INVOICES_CSV)

    imported = import_folder(spark, str(input_dir), store)
    assert collect_tuples(
        imported.read("staging").select("invoice_id", "shopping_mall")
    ) == [("I4", "Kadıköy")]
    assert_same_rows(
        imported.read("quarantine").select("line_text", "raw_bytes", "reason"),
        [
            ("I1,,,,,,,,,North\rMall", None, "MALFORMED"),
            (lines[1].decode(errors="replace"), lines[1], "INVALID_ENCODING"),
            ("I3,,,,,,,,,East\r", None, "MALFORMED"),
        ],
    )
    skipped = [
        row.file_name.partition("/files/")[2]
        for row in imported.read("unread_files").collect()
    ]
    assert sorted(skipped) == ["_b.csv", "sub/.c.csv"]
    assert import_folder(spark, str(input_dir), store).version == imported.version


def test_restored_files_preserve_carriage_returns(spark, tmp_path):
    rows = [("a\rb",), ("c\r",), ("\r",), ("",)]
    archive = spark.createDataFrame(rows, "line_text string").selectExpr(
        "'x' AS file_name", "*"
    )
    restore_files(archive, str(tmp_path / "files"))
    assert_same_rows(
        read_lines(spark, str(tmp_path / "files")).select("line_text"), rows
    )


def test_archive_is_scanned_twice_regardless_of_batch_count(spark, store):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        yield from batches

    lines = spark.range(0, 4, 1, 1).selectExpr(
        "string(id) AS file_name", "'I1,,,,,,,,,' line_text"
    )
    imported = import_archive(
        lines.mapInArrow(count_scans, lines.schema), store, max_files=1
    )
    assert (imported.version, imported.read("staging").count(), scans.value) == (
        4,
        4,
        2,
    )


def test_export_overwrites_previous_and_reimports_without_rejects(
    spark, odd_dir, shop_star, store
):
    export_invoice_files(shop_star, store)
    star = read_star(spark, odd_dir)
    exported = export_invoice_files(
        replace(star, sales=star.sales.repartition(3)), store
    )
    (export_dir,) = exported.folders("invoice_files")
    assert [
        file.read_text().split("\n")[0] for file in Path(export_dir).glob("part-*")
    ] == [HEADER] * 3
    imported = import_folder(spark, export_dir, store)
    assert imported.read("quarantine").isEmpty()
    id_dfs = [
        imported.read(name).select("invoice_id") for name in ("staging", "unexported")
    ]
    assert_same_rows(id_dfs[0].union(id_dfs[1]), star.sales.select("invoice_id"))


def test_export_round_trips_special_characters(spark, shop_star, store):
    malls = ['"', '""', 'a"b', "a,b", "\\", '\\"', " a ", " ", "#a", "\t", "\0", '"\0"']
    malls += ["\N{ZERO WIDTH NO-BREAK SPACE}a", "null"]
    sales = shop_star.sales.limit(1).withColumn(
        "shopping_mall", F.explode(F.lit(malls))
    )
    sales = sales.withColumn("invoice_id", F.col("shopping_mall"))
    reloaded = read_invoice_files(
        export_invoice_files(replace(shop_star, sales=sales), store)
    )
    assert_same_rows(reloaded.select("invoice_id", "shopping_mall"), zip(malls, malls))


def test_cleansing_is_idempotent(spark, odd_dir, store):
    cleansed = loading.cleanse_star(read_star(spark, odd_dir), store).star()
    rerun = loading.cleanse_star(cleansed, store)
    assert rerun.read("quarantined_sales").isEmpty()
    assert_same_rows(rerun.star().sales, cleansed.sales)


def test_file_name_filter_prunes_other_files(spark, files):
    name = max(row.file_name for row in list_files(spark, str(files)).collect())
    lines = read_lines(spark, str(files))
    assert scan_metric(lines.filter(lines.file_name.isin([name])), "numFiles") == 1


def test_import_with_custom_header_and_date_format(spark, tmp_path, store):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "a.csv").write_text(
        "title\nI1,,,,,,,,5/8/2022,\nI2,,,,,,,,31/4/2022,\n"
    )
    imported = import_folder(
        spark, str(tmp_path / "files"), store, form=FileFormat("title", "d/M/yyyy")
    )
    assert collect_tuples(imported.read("staging").select("invoice_date")) == [
        (date(2022, 8, 5),)
    ]
    assert collect_tuples(imported.read("quarantine").select("column_name")) == [
        ("invoice_date",)
    ]


def test_load_assigns_surrogate_keys_and_excludes_unmatched_rows(shop_delivery, store):
    loading.load_star(shop_delivery, store)
    loaded = loading.load_star(shop_delivery, store)
    categories = {"1": "Books", "2": "Shoes", "3": "Toys", "4": None}
    assert dict(collect_tuples(loaded.read("category"))) == categories
    assert loaded.read("sales").count() == 10
    excluded = loaded.read("set_aside").select("invoice_id", "fate")
    assert dict(collect_tuples(excluded)) == {
        "I000011": "no_category",
        "I000012": "no_payment",
    }


def test_candidates_with_key_violations_are_not_published(shop_star, store):
    assert loading.validate_and_publish_star(shop_star, store).published
    orphaned = replace(
        shop_star, category=shop_star.category.filter("category_id != '3'")
    )
    duplicated = replace(shop_star, payment=shop_star.payment.union(shop_star.payment))
    for candidate, bad_keys in (
        (orphaned, {"category_id": 3}),
        (duplicated, {"payment": 8}),
    ):
        result = loading.validate_and_publish_star(candidate, store)
        assert (result.bad_keys, result.live.version) == (bad_keys, 1)
        assert count_bad_keys(result.live.star()) == {}


def test_merge_preserves_ids_and_is_idempotent(spark, odd_dir, store, stop_once):
    original = read_star(spark, odd_dir)
    staged = read_table(spark, odd_dir, "staged_invoices")
    stop_once()
    with pytest.raises(InterruptedError):
        loading.merge_delivery(original, staged, store)
    merged = loading.merge_delivery(original, staged, store).star()
    # IDs 1 to 4 already exist and orphaned sales reference 5, so new IDs start at 6.
    assert_same_rows(
        merged.payment,
        [*collect_tuples(original.payment), ("6", ""), ("7", "Card"), ("8", "cash")],
    )
    rerun = loading.merge_delivery(None, staged, store).star()
    for name, table in merged.tables().items():
        assert_same_rows(rerun.tables()[name], table)
    assert_same_rows(loading.compact(spark, store).star().sales, merged.sales)


@pytest.mark.parametrize(
    ("names", "scans"), [(("Books", "Cash"), 1), (("Toys", "Card"), 2)]
)
def test_merge_rescans_fact_only_for_new_dimension_values(
    spark, tmp_path, store, names, scans
):
    invoices = make_filler_sales()
    input_dir = write_tables(
        tmp_path / "data",
        invoices=invoices,
        categories=[("1", "Books")],
        payment_methods=[("1", "Cash")],
        staged_invoices=[
            ("Q1", None, None, None, names[0], None, None, names[1], None, None)
        ],
    )
    star = read_star(spark, input_dir)
    staged = read_table(spark, input_dir, "staged_invoices")
    sales, rows_read = with_read_counter(star.sales)
    merged = loading.merge_delivery(replace(star, sales=sales), staged, store)
    assert_same_rows(merged.read("merged"), [("Q1", "replaced")])
    assert rows_read.value == scans * len(invoices)
    rerun = loading.merge_delivery(None, staged, store)
    assert_same_rows(rerun.read("sales"), merged.read("sales"))


def test_merged_fact_is_read_without_bitmap_prefilter(spark, tmp_path):
    tables = generate_edge_case_tables(seed=1)
    input_dir = write_tables(
        tmp_path, **tables | {"invoices": [*tables["invoices"], *make_filler_sales()]}
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "300"}):
        merged = merge_staged_into_star(spark, input_dir)
        assert_same_rows(merged, run_sql(input_dir, MERGE_STAGED_INTO_STAR_SQL))
        assert "bit_or" not in physical_plan(merged)


@pytest.mark.parametrize(
    ("delivered", "outcomes"),
    [
        ([], [("R", "kept"), ("R", "kept"), ("", "kept")]),
        (
            ["R", "", None, "N", "N"],
            [("R", "replaced"), ("R", "replaced"), ("", "replaced"), ("N", "inserted")],
        ),
    ],
)
def test_merge_handles_null_and_duplicate_ids(spark, tmp_path, delivered, outcomes):
    filler = make_filler_sales()
    edge_cases = [
        (invoice_id, *filler[0][1:]) for invoice_id in (None, "T", "T", "R", "R", "")
    ]
    values = (None, None, None, "Toys", None, None, "Card", None, None)
    staged = [(invoice_id, *values) for invoice_id in delivered]
    input_dir = write_tables(
        tmp_path, invoices=filler + edge_cases, staged_invoices=staged
    )
    unchanged = [(sale[0], "kept") for sale in filler + edge_cases[:3]]
    merged = merge_staged_into_star(spark, input_dir)
    assert_same_rows(merged.select("invoice_id", "action"), unchanged + outcomes)
    assert merged.filter("action = 'kept' AND category IS NOT NULL").isEmpty()


def test_pipeline_resumes_after_failed_stage(spark, files, store, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(loading, "count_bad_keys", lambda star: {"sales": 1})
        with pytest.raises(end_to_end.StageFailed) as exc_info:
            end_to_end.run_pipeline_from_files(spark, str(files), store)
    assert exc_info.value.stage == "star"
    assert isinstance(exc_info.value.__cause__, loading.BadKeys)
    interrupted = Snapshot(spark, store)
    assert "staging" in interrupted and "sales" not in interrupted

    resumed = end_to_end.run_pipeline_from_files(spark, str(files), store)
    assert (
        resumed.read("staging").inputFiles() == interrupted.read("staging").inputFiles()
    )
    popularity = {"Cash": 5, "Credit Card": 3, "Debit Card": 2}
    assert dict(collect_tuples(resumed.read("payment_popularity"))) == popularity
    assert (
        end_to_end.run_pipeline_from_files(spark, str(files), store).version
        == resumed.version
        == 3
    )

    (files / "c.csv").write_text("I000013,,,,Toys,1,1,Cash,,\n")
    refreshed = end_to_end.run_pipeline_from_files(spark, str(files), store)
    assert dict(collect_tuples(refreshed.read("payment_popularity")))["Cash"] == 6
