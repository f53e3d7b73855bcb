from __future__ import annotations

import os
from collections.abc import Callable, Iterator, Mapping
from itertools import count
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tests.support import shop
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import write_tables
from tillbook.plans.importing import import_folder
from tillbook.plans.loading import load_star
from tillbook.schema import Star
from tillbook.session import TASK_ROWS_SETTING, build_session, settings
from tillbook.sources.snapshots import Draft, Snapshot


@pytest.fixture(scope="session")
def spark() -> Iterator[SparkSession]:
    # Use a time zone with daylight saving to catch unintended dependence on the session time zone.
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            "spark.sql.ui.explainMode": "simple",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def tiny_tasks(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling auto-broadcast joins and using 40 rows per task."""
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", TASK_ROWS_SETTING: "40"}
    ):
        yield


def _sample_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def small_dir() -> str:
    return _sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir() -> str:
    return _sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(
        tmp_path_factory.mktemp("odd"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(
    scope="session", params=[pytest.param("small", marks=pytest.mark.thorough), "odd"]
)
def data_dir(request: pytest.FixtureRequest) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


@pytest.fixture(scope="session")
def shop_delivery(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> DataFrame:
    input_dir = tmp_path_factory.mktemp("shop-files")
    (input_dir / "sales.csv").write_text(shop.INVOICES_CSV)
    return import_folder(
        spark, str(input_dir), str(tmp_path_factory.mktemp("shop"))
    ).read("staging")


@pytest.fixture(scope="session")
def shop_star(
    shop_delivery: DataFrame, tmp_path_factory: pytest.TempPathFactory
) -> Star:
    return load_star(shop_delivery, str(tmp_path_factory.mktemp("shop-star"))).star()


@pytest.fixture
def store(tmp_path: Path) -> str:
    return str(tmp_path / "store")


@pytest.fixture
def stop_once(monkeypatch: pytest.MonkeyPatch) -> Callable[..., None]:
    """Return a helper that injects a failure just before or after the nth subsequent publish."""

    def inject_failure(nth: int = 1, *, after: bool = False) -> None:
        original_publish = Draft.publish
        call_counter = count(1)

        def failing_publish(draft: Draft, *metadata: Mapping[str, object]) -> Snapshot:
            if next(call_counter) != nth:
                return original_publish(draft, *metadata)
            if after:
                original_publish(draft, *metadata)
            raise InterruptedError("stopped by the test")

        monkeypatch.setattr(Draft, "publish", failing_publish)

    return inject_failure
