"""Fixtures for a stored corpus and config overrides that run large-scale code paths on few rows."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tilewright.llm.corpus import load_tokenizer


class StoredCorpus:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    def rows(self, table_name, *columns):
        table = pq.read_table(f"{self.folder}/{table_name}.parquet")
        return list(zip(*[table[name].to_pylist() for name in columns]))


@pytest.fixture(scope="session")
def corpus():
    return StoredCorpus(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def tokenizer(spark):
    return load_tokenizer(spark)


@pytest.fixture
def limits(spark):
    """Yield a function that overrides ``spark.tilewright`` settings for one test."""
    overridden_keys = []

    def set_limits(**settings):
        for name, value in settings.items():
            overridden_keys.append(f"spark.tilewright.{name}")
            spark.conf.set(overridden_keys[-1], str(value))

    yield set_limits
    for name in overridden_keys:
        spark.conf.unset(name)
