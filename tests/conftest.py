"""Shared fixtures for the Spark session and the archives used in query tests."""

import os
from functools import cache
from pathlib import Path

import pytest

from tests import made_up
from tests.brute_force.tables import ArchiveTables
from tilewright.session import build_session

SYNTHETIC = "made-up"


def pytest_addoption(parser):
    parser.addoption(
        "--archives",
        help=f"comma-separated: '{SYNTHETIC}' or folders under TEST_DATA_DIR to check queries on",
    )


def pytest_generate_tests(metafunc):
    if "archive" in metafunc.fixturenames:
        selected = metafunc.config.getoption("archives", None)
        defaults = getattr(metafunc.module, "ARCHIVES", [SYNTHETIC])
        metafunc.parametrize(
            "archive", selected.split(",") if selected else defaults, indirect=True
        )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.default.parallelism": "4",
        "spark.driver.memory": "6g",
        # The tests run many small plans once each, so the optimising JIT compiler never pays off.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Use a non-UTC zone to catch results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def made_up_archive(spark, tmp_path_factory):
    archive_dir = tmp_path_factory.mktemp("archive")
    return ArchiveTables(
        made_up.write_archive(archive_dir, **made_up.make_full_archive())
    )


@cache
def _load_archive(name):
    return ArchiveTables(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture
def archive(request, made_up_archive):
    return (
        made_up_archive if request.param == SYNTHETIC else _load_archive(request.param)
    )


@pytest.fixture
def as_if_huge(spark):
    """Treat every table as too large to broadcast and every repeated key as skewed."""
    settings = {
        "spark.tilewright.broadcastBytes": "0",
        "spark.tilewright.bulkyBytes": "0",
        "spark.tilewright.rowsPerSlice": "2",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
