"""Incrementally maintained token totals by source, language and tokenizer version."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, octet_length, struct

from tilewright.functions.columns import any_of
from tilewright.llm.batches import text_or_empty
from tilewright.llm.bpe import BytePairTokenizer
from tilewright.operators.joins import join_lookup
from tilewright.sinks.tables import StoredTable

GROUP = ("source", "lang", "tokenizer")
MEASURES = ("n_documents", "n_bytes", "n_tokens")
_TOTALS_SCHEMA = ", ".join(
    [*(f"{name} string" for name in GROUP), *(f"{name} bigint" for name in MEASURES)]
)


class TokenRollup:
    """Maintains two tables under ``path``: a ``ledger`` of per-document deltas and their ``totals``.

    Each batch is appended to the ledger and then merged into the totals. Both tables record their
    last committed batch id, so replaying a batch is idempotent, and a batch interrupted between
    the two writes is completed by the next call. Only changed texts are tokenized. Concurrent
    writers are not supported.
    """

    def __init__(
        self, spark: SparkSession, path: str, tokenizers: Sequence[BytePairTokenizer]
    ):
        if not tokenizers:
            raise ValueError("a rollup needs at least one tokenizer")
        self._tokenizers = {tokenizer.version: tokenizer for tokenizer in tokenizers}
        self._ledger = StoredTable(
            spark, f"{path}/ledger", f"doc_id bigint, {_TOTALS_SCHEMA}"
        )
        self._totals = StoredTable(spark, f"{path}/totals", _TOTALS_SCHEMA)

    def apply(self, changes: DataFrame, batch_id: int) -> None:
        """Apply change rows (``op``, ``doc_id``, ``text``, ``source``, ``lang``) once per batch id.

        Batch ids must increase, as they do in ``foreachBatch``. Existing counts for each changed
        id are retracted for all tokenizer versions. Then every row whose ``op`` is not ``delete``
        is counted, so inserts and updates are both upserts, deleting an unknown id is a no-op, and
        rows that share an id within a batch are all counted. Rows with a null id are counted but
        can never be retracted. Null text is treated as empty, a null source or language forms its
        own group, and other columns are ignored.
        """
        self._catch_up()
        if batch_id <= self._ledger.last_batch_id():
            return
        changes = changes.withColumn("doc_id", col("doc_id").cast("bigint"))
        entries = self._count(changes.filter(~col("op").eqNullSafe("delete")))
        if self._ledger.exists():
            entries = entries.unionByName(
                self._take_back(changes.select("doc_id").distinct())
            )
        self._ledger.append(_aggregate_net_counts(entries, "doc_id"), batch_id)
        self._catch_up()

    def totals(self) -> DataFrame:
        """Return the :data:`MEASURES` for each :data:`GROUP` that has documents."""
        return self._totals.read()

    def _count(self, documents: DataFrame) -> DataFrame:
        token_counts = [
            struct(
                lit(version).alias("tokenizer"),
                tokenizer.count("text").alias("n_tokens"),
            )
            for version, tokenizer in self._tokenizers.items()
        ]
        document_counts = documents.select(
            "doc_id",
            col("source").cast("string"),
            col("lang").cast("string"),
            lit(1).alias("n_documents"),
            octet_length(text_or_empty("text")).alias("n_bytes"),
            array(*token_counts).alias("counts"),
        )
        return document_counts.select("*", inline("counts")).drop("counts")

    def _take_back(self, doc_ids: DataFrame) -> DataFrame:
        existing_entries = join_lookup(self._ledger.read(), doc_ids, ["doc_id"])
        return existing_entries.withColumns({name: -col(name) for name in MEASURES})

    def _catch_up(self) -> None:
        """Merge the latest ledger batch into the totals if it has not been applied yet."""
        batch_id = self._ledger.last_batch_id()
        if batch_id > self._totals.last_batch_id():
            self._totals.merge(
                _aggregate_net_counts(self._ledger.read_last_batch()),
                _aggregate_net_counts,
                GROUP,
                batch_id,
            )


def _aggregate_net_counts(entries: DataFrame, *finer_keys: str) -> DataFrame:
    """Sum signed entries by ``finer_keys`` and :data:`GROUP`, dropping groups that net to zero."""
    net_counts = entries.groupBy(*finer_keys, *GROUP).agg(
        *[F.sum(name).alias(name) for name in MEASURES]
    )
    return net_counts.filter(any_of(col(name) != 0 for name in MEASURES))
