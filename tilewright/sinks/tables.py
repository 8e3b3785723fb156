"""Versioned tables with atomic commits, on any file system.

Spark writes every change to a new folder of plain Parquet or CSV. A small commit file in
``_versions`` then lists the folders that make up the table. A job that stops before committing
leaves the table unchanged, and no file is ever deleted or overwritten. A table supports only one
writer at a time.
"""

import json
import logging
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tilewright.formats.files import list_folder, write_file_atomically, read_file
from tilewright.functions.columns import ColumnOrName
from tilewright.operators.joins import first_by
from tilewright.runtime import (
    PARQUET_OPTIONS,
    get_parallelism,
    qualify_path,
    materialize,
    get_setting,
    create_small_table,
)

_log = logging.getLogger(__name__)

_BUCKETS_PER_CORE = 3
_FOLDERS_PER_TIER = 8
_OPTIONS = {
    "parquet": PARQUET_OPTIONS,
    "csv": {
        "header": True,
        "escape": '"',
        "multiLine": True,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
        "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    },
}


class StoredTable:
    """A versioned table at ``path``. With a ``schema``, it reads as empty before its first write.

    ``options`` are passed to Spark's writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        file_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.path = qualify_path(spark, path)
        self._schema, self._format = schema, file_format
        self._options = _OPTIONS[file_format] | dict(options or {})

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._latest()["number"] > 0

    def read(self) -> DataFrame:
        """Return a snapshot of the latest version. Later commits do not affect the result."""
        version = self._latest()
        return self._read(version, version["folders"].values())

    def last_batch_id(self) -> int:
        """Return the ID of the last committed batch, or -1 if there is none."""
        return self._latest()["batch_id"]

    def read_last_batch(self) -> DataFrame:
        """Return the rows of the most recently appended batch."""
        version = self._latest()
        return self._read(version, [version["folders"][f"batch={version['batch_id']}"]])

    def replace(self, df: DataFrame) -> DataFrame:
        """Replace the table's contents with ``df`` and return the stored rows."""
        self._commit(self._latest(), df, folders={"all": self._write(df)})
        return self.read()

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Append a micro-batch unless it is already committed, and return the last stored batch."""
        self._add(self._latest(), df, batch_id)
        return self.read_last_batch()

    def upsert(
        self, df: DataFrame, key: Sequence[str], order_by: Sequence[str], batch_id: int
    ) -> None:
        """Upsert a batch with one row per ``key``, using merge-on-read.

        Reads return each key's first row according to the SQL expressions in ``order_by``. The
        batch is only appended, so its cost does not depend on the size of the table; superseded
        rows are dropped on read and during compaction.
        """
        self._add(
            self._latest() | {"first_by": [list(key), list(order_by)]}, df, batch_id
        )

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        bucket_by: Sequence[ColumnOrName],
        batch_id: int | None = None,
    ) -> None:
        """Upsert ``df``, which has one row per key, using copy-on-write.

        ``combine`` reduces the union of new and existing rows to one row per key. Rows are bucketed
        by ``bucket_by``, which must be determined by the key, and only buckets that receive a row
        are rewritten. Pass a stream's ``batch_id`` if the merge is not idempotent.
        """
        version = self._latest()
        if _is_replay(version, df, batch_id):
            return
        default_buckets = _BUCKETS_PER_CORE * get_parallelism(self.spark)
        n_buckets = version["n_buckets"] or get_setting(
            self.spark, "buckets", default_buckets
        )
        bucket = pmod(xxhash64(*bucket_by), lit(n_buckets))
        folders = dict(version["folders"])
        if folders:
            df = materialize(df)
            affected = [
                f"bucket={number}"
                for (number,) in df.select(bucket).distinct().collect()
            ]
            existing_df = self._read(
                version, [folders.pop(name) for name in affected if name in folders]
            )
            df = combine(existing_df.unionByName(df))
        rebalanced_df = df.withColumn("bucket", bucket).hint("rebalance", "bucket")
        folder = self._write(rebalanced_df, "bucket")
        for name in list_folder(f"{self.path}/{folder}"):
            if name.startswith("bucket="):
                folders[name] = f"{folder}/{name}"
        last_batch_id = version["batch_id"] if batch_id is None else batch_id
        self._commit(
            version, df, folders=folders, n_buckets=n_buckets, batch_id=last_batch_id
        )

    def _add(self, version: dict, df: DataFrame, batch_id: int) -> None:
        if not _is_replay(version, df, batch_id):
            folders = self._compacted(version) | {f"batch={batch_id}": self._write(df)}
            self._commit(version, df, folders=folders, batch_id=batch_id)

    def _compacted(self, version: dict) -> dict[str, str]:
        """Compact each full tier into one folder of the next tier and return the resulting folders.

        A table of n batches therefore has O(log n) folders, and a row is rewritten O(log n) times.
        """
        folders, prefix = dict(version["folders"]), "batch="
        for tier in count(1):
            tier_folders = [name for name in folders if name.startswith(prefix)]
            if len(tier_folders) < _FOLDERS_PER_TIER:
                return folders
            merged_df = self._read(
                version, [folders.pop(name) for name in tier_folders]
            )
            prefix = f"tier{tier}="
            folders[f"{prefix}{version['number']}"] = self._write(merged_df)

    def _latest(self) -> dict:
        names = [
            name
            for name in list_folder(f"{self.path}/_versions")
            if name.endswith(".json")
        ]
        if not names:
            return {"number": 0, "folders": {}, "batch_id": -1, "n_buckets": None}
        return json.loads(read_file(f"{self.path}/_versions/{max(names)}"))

    def _commit(self, previous: dict, df: DataFrame, **changes) -> dict:
        number = previous["number"] + 1
        metadata = {
            "number": number,
            "format": self._format,
            "schema": df.schema.jsonValue(),
        }
        version = previous | metadata | changes
        write_file_atomically(
            f"{self.path}/_versions/{number:010d}.json", json.dumps(version).encode()
        )
        _log.info("wrote version %d of the table %s", number, self.path)
        return version

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data-{uuid.uuid4().hex[:12]}"
        writer = df.write.format(self._format).options(**self._options)
        writer.partitionBy(*partition_by).save(f"{self.path}/{folder}")
        return folder

    def _read(self, version: dict, folders: Iterable[str]) -> DataFrame:
        schema = (
            StructType.fromJson(version["schema"])
            if version["number"]
            else self._schema
        )
        if schema is None:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        paths = [f"{self.path}/{folder}" for folder in folders]
        if not paths:
            return create_small_table(self.spark, [], schema)
        file_format = version["format"]
        df = self.spark.read.load(paths, file_format, schema, **_OPTIONS[file_format])
        if len(paths) == 1 or "first_by" not in version:
            return df
        key, order_by = version["first_by"]
        return first_by(df, key, [expr(sort_expr) for sort_expr in order_by]).select(
            *df.columns
        )


def _is_replay(version: dict, df: DataFrame, batch_id: int | None) -> bool:
    """Return whether the batch is already committed.

    A replayed batch is still written to the noop sink so that the stream's state is updated.
    """
    if batch_id is None or batch_id > version["batch_id"]:
        return False
    df.write.format("noop").mode("append").save()
    return True


def write_table(df: DataFrame, path: str, file_format: str = "parquet") -> DataFrame:
    """Replace the table at ``path`` and return the stored rows."""
    return StoredTable(df.sparkSession, path, file_format=file_format).replace(df)


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest version of the table at ``path``."""
    return StoredTable(spark, path).read()
