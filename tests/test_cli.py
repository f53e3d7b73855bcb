"""End-to-end tests for the command-line interface."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tests.support import shop
from tests.support.tables import write_tables
from tillbook.cli import main


def lines(output_dir):
    part_files = sorted(output_dir.glob("lines/part-*"))
    return [
        line for part_file in part_files for line in part_file.read_text().splitlines()
    ]


def run(*args):
    main([str(arg) for arg in args])


def test_import_load_apply_search_and_export(spark, tmp_path, store):
    (tmp_path / "files").mkdir()
    (tmp_path / "files" / "sales.csv").write_text(shop.INVOICES_CSV)
    requests_dir = write_tables(
        tmp_path / "requests", delete_requests=[(7, "I000006", None)]
    )

    run("import", tmp_path / "files", store)
    run("load", store, store)
    run("apply", requests_dir, store, "--batch", "monday", "--kinds", "delete")
    run("search", store, "age", ">=", "52", tmp_path / "found")
    assert sorted(line[:7] for line in lines(tmp_path / "found")) == [
        "I000007",
        "I000010",
    ]

    with pytest.raises(SystemExit, match="1"):
        run("search", store, "colour", "=", "red", tmp_path / "refused")

    run("rollback", store, 6)
    run("compact", store)
    run("export", store, tmp_path / "reports")
    assert lines(tmp_path / "reports" / "sales_count_by_mall")[0].split() == [
        "East",
        "Mall",
        "2",
    ]


def test_predefined_query(spark, small_dir, tmp_path):
    run("query", "staging_profile", small_dir, tmp_path / "profile")
    assert pq.read_table(tmp_path / "profile").num_rows == 10
    with pytest.raises(SystemExit):
        run("query", "no_such_query", small_dir, tmp_path / "nothing")
