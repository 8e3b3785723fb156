"""Helpers for building column expressions."""

from collections.abc import Callable, Iterable
from functools import reduce, wraps
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import array, col, floor, lit, sequence, transform, when
from pyspark.sql.utils import get_active_spark_context

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return col(value) if isinstance(value, str) else value


def evaluate_once(value: ColumnOrName, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it.

    Spark otherwise re-evaluates an expression at every reference, and per element inside a lambda.
    """
    if isinstance(value, str):
        return func(col(value))
    return transform(array(value), lambda x: func(x))[0]


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def with_codegen_barrier(expression: str) -> str:
    """Wrap a SQL expression to exclude it from whole-stage codegen without changing its value.

    Spark fuses a scan, its joins and a loop over cells into one Java method, which for a dozen
    layers is too long for the JIT compiler and runs several times slower. It does not fuse across
    a higher-order function.
    """
    return f"transform(array({expression}), it -> it)[0]"


def reusable(build: Callable[..., Column]) -> Callable[..., Column]:
    """Cache a large expression by its input column names, since each node costs a JVM call."""
    cache = {}

    @wraps(build)
    def cached_build(*args, **kwargs):
        if kwargs or not all(isinstance(arg, (str, bool)) for arg in args):
            return build(*args, **kwargs)
        key = get_active_spark_context(), args
        if key not in cache:
            cache[key] = build(*args)
        return cache[key]

    return cached_build


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical AND."""
    return reduce(and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with logical OR."""
    return reduce(or_, conditions, lit(False))


def floor_div(value: ColumnOrName, divisor: Column | int) -> Column:
    """Divide and round toward negative infinity, returning an int column."""
    return floor(as_column(value) / divisor).cast("int")


def indices(first: Column, last: Column) -> Column:
    """Return the integers from ``first`` to ``last`` inclusive; empty if ``last < first``."""
    return when(first <= last, sequence(first, last)).otherwise(array())


def blocks_spanned(
    start: Column, length: Column | int, block_size: Column | int
) -> Column:
    """Return the indices of the blocks that cover ``length`` cells starting at ``start``."""
    return sequence(
        floor_div(start, block_size), floor_div(start + length - 1, block_size)
    )
