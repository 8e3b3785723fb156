"""Skew-tolerant equi-joins and per-key row selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    BinaryType,
    DataType,
    StringType,
    StructType,
)

from tilewright.functions.columns import ColumnOrName, quoted
from tilewright.operators.key_filter import KeyBloomFilter
from tilewright.runtime import (
    run_concurrently,
    materialize,
    materialize_with_metrics,
    get_setting,
)

_BROADCAST_BYTES = 64 << 20
_ROWS_PER_SALT = 2000
# Keys outside the top N by row count hold too small a fraction of the rows to need salting.
_MAX_HOT_KEYS = 10_000
_WORD_BYTES = 8


def _estimate_value_bytes(expr: str, dtype: DataType) -> str | int:
    """Return a SQL expression estimating a value's in-memory size, or an int if it is fixed."""
    if isinstance(dtype, (StringType, BinaryType)):
        return f"{_WORD_BYTES} + coalesce(octet_length({expr}), 0L)"
    if isinstance(dtype, StructType):
        field_sizes = [
            _estimate_value_bytes(f"{expr}.{quoted(field.name)}", field.dataType)
            for field in dtype
        ]
        return _sum_sizes([2 * _WORD_BYTES, *field_sizes])
    if not isinstance(dtype, ArrayType):
        return _WORD_BYTES
    if isinstance(dtype.elementType, ArrayType):
        return _estimate_value_bytes(f"flatten({expr})", dtype.elementType)
    element_size = _estimate_value_bytes("element", dtype.elementType)
    if isinstance(element_size, int):
        return f"{3 * _WORD_BYTES} + coalesce(array_size({expr}), 0L) * {element_size}"
    return f"{3 * _WORD_BYTES} + coalesce(aggregate({expr}, 0L, (n, element) -> n + {element_size}), 0L)"


def _sum_sizes(sizes: list[str | int]) -> str | int:
    fixed_bytes = sum(size for size in sizes if isinstance(size, int))
    size_exprs = [size for size in sizes if isinstance(size, str)]
    return " + ".join([str(fixed_bytes), *size_exprs]) if size_exprs else fixed_bytes


def estimate_total_bytes(df: DataFrame) -> Column:
    """Return an aggregate expression estimating the in-memory size of ``df`` in bytes."""
    row_size = _sum_sizes(
        [
            _WORD_BYTES,
            *[
                _estimate_value_bytes(quoted(field.name), field.dataType)
                for field in df.schema
            ],
        ]
    )
    return F.expr(f"coalesce(sum({row_size}), 0)")


def get_broadcast_threshold(df: DataFrame) -> int:
    """Return the maximum size in bytes of a table that may be broadcast."""
    return get_setting(df.sparkSession, "broadcastBytes", _BROADCAST_BYTES)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    many_per_key: bool = False,
    once_per_key: bool = False,
) -> DataFrame:
    """Inner- or left-join a large ``df`` to a smaller lookup table with minimal shuffling.

    The lookup is materialized and its size estimated. If it is small, it is broadcast and ``df`` is
    not shuffled. Otherwise rows that may match are shuffled, with hot keys salted. A lookup with
    ``many_per_key`` is not broadcast if it has a hot key, as one task would produce all its matches.
    Detecting hot keys rescans the keys of ``df``, which reruns any kernel that produced them;
    set ``once_per_key`` to skip that scan when the join key is unique in ``df``.
    """
    lookup, n_rows, n_bytes = materialize_with_metrics(
        lookup, count("*"), estimate_total_bytes(lookup)
    )
    key_hash = _key_hash(df, on)
    may_be_skewed = many_per_key and n_rows > _get_rows_per_salt(df)
    if n_bytes <= get_broadcast_threshold(df) and not (
        may_be_skewed and _find_hot_keys(lookup, key_hash) is not None
    ):
        return df.join(broadcast(lookup), list(on), how)
    if how == "inner":
        df = _filter_by_key_hashes(
            df, lookup.select(key_hash.alias("_key")), n_rows, on
        )
    if once_per_key and not many_per_key:
        return df.join(lookup.hint("merge"), list(on), how)
    return join_skewed(df, lookup, on, how)


def prefilter_by_keys(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Keep rows whose key is in ``keys`` without shuffling ``df``. False positives may remain."""
    hashes = keys.select(_key_hash(df, on).alias("_key"))
    return _filter_by_key_hashes(df, *materialize_with_metrics(hashes, count("*")), on)


def _filter_by_key_hashes(
    df: DataFrame, hashes: DataFrame, n_hashes: int, on: Sequence[str]
) -> DataFrame:
    key_hash = _key_hash(df, on)
    max_bytes = get_broadcast_threshold(df)
    if n_hashes * 2 * _WORD_BYTES > max_bytes:
        return KeyBloomFilter(hashes, n_hashes, max_bytes).passing(df, key_hash)
    return df.join(broadcast(hashes), key_hash == col("_key"), "left_semi")


def split_by_keys(
    df: DataFrame, keys: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows definitely not in ``keys`` and possible matches, without shuffling it."""
    key_hash = _key_hash(df, on)
    hashes, n_hashes = materialize_with_metrics(
        keys.select(key_hash.alias("_key")), count("*")
    )
    if not n_hashes:
        return df, df.limit(0)
    bloom_filter = KeyBloomFilter(hashes, n_hashes, get_broadcast_threshold(df))
    return bloom_filter.failing(df, key_hash), bloom_filter.passing(df, key_hash)


def drop_matched(df: DataFrame, exclusions: DataFrame, on: Sequence[str]) -> DataFrame:
    """Anti-join ``df`` against ``exclusions`` using null-safe equality, with minimal shuffling."""
    keys = exclusions.select(*[col(quoted(name)).alias(name) for name in on]).distinct()
    keys, n_bytes = materialize_with_metrics(keys, estimate_total_bytes(keys))
    join_condition = [df[quoted(name)].eqNullSafe(keys[quoted(name)]) for name in on]
    if n_bytes <= get_broadcast_threshold(df):
        return df.join(broadcast(keys), join_condition, "left_anti")
    unmatched, candidates = split_by_keys(df, keys, on)
    return unmatched.union(
        candidates.join(keys.hint("merge"), join_condition, "left_anti")
    )


def split_duplicate_candidates(
    df: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with a definitely unique key and possible duplicates.

    Only the keys are shuffled, so wide rows with few duplicates bypass the deduplication shuffle.
    """
    return split_by_keys(df, df.groupBy(*on).count().filter("count > 1"), on)


def _key_hash(reference_df: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key. Columns are cast first, as equal values of different widths hash differently."""
    schema = reference_df.schema.toNullable()
    cast_exprs = [
        f"cast({quoted(name)} AS {schema[name].dataType.simpleString()})" for name in on
    ]
    return F.expr(f"xxhash64({', '.join(cast_exprs)})")


def _get_rows_per_salt(df: DataFrame) -> int:
    return get_setting(df.sparkSession, "rowsPerSlice", _ROWS_PER_SALT)


def _compute_salt_counts(df: DataFrame, key_hash: Column) -> DataFrame:
    """Return the keys with too many rows for one task and the number of salts each needs."""
    n_salts = ceil(count("*") / _get_rows_per_salt(df)).alias("_slices")
    return df.groupBy(key_hash.alias("_hot")).agg(n_salts).filter(col("_slices") > 1)


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame | None:
    hot_keys = (
        _compute_salt_counts(df, key_hash)
        .orderBy(desc("_slices"))
        .limit(_MAX_HOT_KEYS)
        .toArrow()
    )
    return df.sparkSession.createDataFrame(hot_keys) if hot_keys.num_rows else None


def _with_salt(
    df: DataFrame, hot_keys: DataFrame, key_hash: Column, salt_col: str, every: bool
) -> DataFrame:
    """Assign each row one salt, or replicate it across all salts of its key if ``every`` is set."""
    n_salts = coalesce("_slices", lit(1))
    row_salt = _deterministic_salt(df, salt_col, n_salts)
    salt = explode(sequence(lit(0), n_salts - 1)) if every else row_salt
    with_counts = df.join(broadcast(hot_keys), key_hash == col("_hot"), "left")
    return with_counts.withColumn(salt_col, salt).drop("_hot", "_slices")


def _deterministic_salt(df: DataFrame, salt_col: str, n_salts: Column) -> Column:
    """Derive a salt from the row's values so that it is stable across task retries."""
    hash_cols = [
        quoted(field.name)
        for field in df.schema
        if _is_non_binary_atomic(field.dataType)
    ]
    return pmod(xxhash64(lit(salt_col), *hash_cols), n_salts)


def _is_non_binary_atomic(dtype: DataType) -> bool:
    if isinstance(dtype, StructType):
        return all(_is_non_binary_atomic(field.dataType) for field in dtype)
    return isinstance(dtype, AtomicType) and not isinstance(dtype, BinaryType)


def salt_hot_keys(df: DataFrame, on: Sequence[str], salt_col: str) -> DataFrame:
    """Add a salt column that, together with ``on``, splits the rows into groups of bounded size."""
    key_hash = _key_hash(df, on)
    salt_counts = _compute_salt_counts(df, key_hash).toDF("_group", salt_col)
    with_counts = join_lookup(
        df.withColumn("_group", key_hash), salt_counts, ["_group"], "left"
    )
    salt = _deterministic_salt(df, salt_col, coalesce(salt_col, lit(1)))
    return with_counts.withColumn(salt_col, salt).drop("_group")


def join_skewed(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner or left sort-merge join, salting hot keys to spread them across tasks.

    Matching rows on the other side are replicated for each salt, so no pair is lost or duplicated.
    """
    key_hash = _key_hash(left, on)
    left_hot_keys, right_hot_keys = run_concurrently(
        left.sparkSession,
        lambda: _find_hot_keys(left, key_hash),
        lambda: _find_hot_keys(right, key_hash) if how == "inner" else None,
    )
    salt_cols = []
    for salt_col, hot_keys in (
        ("_left_slice", left_hot_keys),
        ("_right_slice", right_hot_keys),
    ):
        if hot_keys is not None:
            left = _with_salt(
                left, hot_keys, key_hash, salt_col, every=hot_keys is right_hot_keys
            )
            right = _with_salt(
                right, hot_keys, key_hash, salt_col, every=hot_keys is left_hot_keys
            )
            salt_cols.append(salt_col)
    # Prevent an automatic broadcast: Spark's size estimates ignore generator and kernel output.
    return left.join(right.hint("merge"), [*on, *salt_cols], how).drop(*salt_cols)


def first_by(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    *extra_aggs: Column,
) -> DataFrame:
    """Return the first row for each key according to ``order_by``, plus any extra aggregates.

    Uses an aggregate rather than a window, so each task partially aggregates before the shuffle.
    No sort is needed with one ordering column, which must not be null, and numeric value columns.
    """
    value_cols = [name for name in df.columns if name not in keys]
    if len(order_by) == 1:
        return df.groupBy(*keys).agg(
            *[min_by(name, order_by[0]).alias(name) for name in value_cols], *extra_aggs
        )
    first_row = min_by(struct(*value_cols), struct(*order_by)).alias("_first")
    aggregated = df.groupBy(*keys).agg(first_row, *extra_aggs)
    return aggregated.select(*keys, "_first.*", *aggregated.columns[len(keys) + 1 :])


def with_rank(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Add a ``rank`` column that increases with ``order_by``. Ranks are not consecutive.

    Unlike a global window, this uses a distributed sort. Checkpointing keeps the ranks stable.
    """
    return materialize(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )
