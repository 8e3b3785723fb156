"""A content-addressed archive of WARC records with deduplicated payloads and verbatim headers."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    sha2,
    unhex,
    when,
)

from tilewright.operators.joins import join_skewed, split_duplicate_candidates
from tilewright.sinks.tables import StoredTable

# Archives are write-once, long-term storage; this compresses web pages to 60% of their Snappy size.
_COMPRESSION = {"compression": "zstd", "parquet.compression.codec.zstd.level": "6"}


def _address_of(payload: Column) -> Column:
    return unhex(sha2(payload, 256))


class ContentStore:
    """The ``payloads`` and ``headers`` tables under ``path``, linked by payload SHA-256 digest.

    Payloads are committed before the headers that reference them, so a job that fails between the
    two commits leaves no dangling references. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.headers, self.payloads = (
            StoredTable(
                spark,
                f"{path}/{name}s",
                f"digest binary, {name} binary",
                options=_COMPRESSION,
            )
            for name in ("header", "payload")
        )

    def add(self, records: DataFrame, batch_id: int = 0) -> None:
        """Append ``header`` and ``payload`` rows, unless this or a later batch is already committed.

        Null payloads are treated as empty, duplicate records are kept, and other columns are
        ignored. Payloads are deduplicated only if their bytes are equal: a digest collision within
        a batch raises an error, and nothing is written.
        """
        if batch_id <= self.headers.last_batch_id():
            return
        payload = coalesce("payload", lit(b""))
        digest = _address_of(payload).alias("digest")
        if batch_id > self.payloads.last_batch_id():
            new_payloads = _deduplicate_payloads(
                records.select(digest, payload.alias("payload"))
            )
            if self.payloads.exists():
                new_payloads = new_payloads.join(
                    self.payloads.read().select("digest"), "digest", "left_anti"
                )
            self.payloads.append(new_payloads, batch_id)
        self.headers.append(records.select(digest, "header"), batch_id)

    def records(self) -> DataFrame:
        """Return all records as they were added. A missing or corrupt payload raises an error."""
        payloads = self.payloads.read()
        valid_payloads = payloads.filter(_address_of(col("payload")) == col("digest"))
        joined = join_skewed(self.headers.read(), valid_payloads, ["digest"], "left")
        missing_error = raise_error(
            concat(lit("missing or damaged payload "), F.hex("digest"))
        )
        return joined.select(
            "header", coalesce("payload", missing_error).alias("payload")
        )


def _deduplicate_payloads(payloads: DataFrame) -> DataFrame:
    """Deduplicate by digest, shuffling and byte-comparing only payloads with a repeated digest."""
    unique, candidates = split_duplicate_candidates(payloads, ["digest"])
    aggregated = candidates.groupBy("digest").agg(
        F.min("payload").alias("payload"), F.max("payload").alias("other")
    )
    collision_error = raise_error(
        concat(lit("different payloads have the digest "), F.hex("digest"))
    )
    verified = when(col("payload") == col("other"), col("payload")).otherwise(
        collision_error
    )
    return unique.unionByName(aggregated.select("digest", verified.alias("payload")))
