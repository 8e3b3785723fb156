"""Select conversations from reply trees.

Paths are found by pointer doubling. Join ``k`` finds each message's ancestor ``2 ** k`` levels up,
along with the length and score of the path to it, so a depth of ``d`` takes ``log d`` self-joins.
The joins exclude the text column and cost ``n log d`` regardless of how much the paths overlap.
The same jump tables are then used to expand only the selected paths.
"""

from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    inline,
    lit,
    monotonically_increasing_id,
    nanvl,
    row_number,
    spark_partition_id,
    struct,
    substring,
)

from tilewright.operators.joins import first_by, join_skewed
from tilewright.runtime import (
    materialize,
    materialize_with_metrics,
    create_small_table,
    materialize_as_parquet,
)

_MESSAGE_KEY = ["tree_id", "message_id"]
_PATH_COLUMNS = ["tree_id", "branch", "path_score", "n_turns"]
# Text prefix length for range partition bounds. Sorting within a partition uses the full text.
_BOUND_CHARS = 64


def turns_as_replies(turns: DataFrame) -> DataFrame:
    """Convert conversations to reply trees in which each turn's parent is the previous turn.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. All rows are kept, including
    duplicates. Ties on ``turn`` are broken by role and then text, with nulls last. Ids are assigned
    in one range-partitioned sort, so a very large conversation is spread over many tasks. The first
    turn references a parent that is not in its tree, which makes it the root.
    """
    sort_keys = [asc_nulls_last(name) for name in ("conv_id", "turn", "role")]
    partitioned = turns.repartitionByRange(
        *sort_keys, substring("text", 1, _BOUND_CHARS).asc_nulls_last()
    )
    messages = partitioned.sortWithinPartitions(
        *sort_keys, asc_nulls_last("text")
    ).select(
        col("conv_id").alias("tree_id"),
        monotonically_increasing_id().alias("message_id"),
        spark_partition_id().alias("part"),
        "role",
        "text",
    )
    messages = materialize_as_parquet(messages, "turns")
    parent_id = coalesce("parent_id", col("message_id") - 1)
    joined = messages.join(
        broadcast(_find_boundary_parents(messages)), "message_id", "left"
    )
    return joined.withColumns({"parent_id": parent_id, "score": lit(0.0)}).drop("part")


def _find_boundary_parents(messages: DataFrame) -> DataFrame:
    """Return the parent of each partition's first message, as ids have gaps between partitions."""
    id_ranges = (
        messages.groupBy("part").agg(F.min("message_id"), F.max("message_id")).collect()
    )
    edges = [
        (first_id, last_id)
        for (_, _, last_id), (_, first_id, _) in pairwise(sorted(id_ranges))
    ]
    return create_small_table(
        messages.sparkSession, edges, "message_id bigint, parent_id bigint"
    )


def select_best_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each tree's top ``branches`` root-to-leaf paths (all if ``None``).

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``score``, ``role`` and ``text``;
    other columns are ignored. Paths are ranked by mean score, treating null and NaN as 0, and
    then by leaf id. The result has one row per path and message: ``tree_id``, ``branch``
    (the 1-based rank), ``path_score``, ``n_turns`` (the path length), ``turn`` (0 at the root),
    ``role`` and ``text``. ``messages`` is scanned twice, the first time without the text column.

    A message with a null or missing parent is a root. Duplicate ids keep the highest-scoring row.
    Messages with a null tree or message id, and those in or descended from a cycle, are dropped.
    """
    score = coalesce(nanvl(col("score").cast("double"), lit(0.0)), lit(0.0))
    rows = messages.select(
        *_MESSAGE_KEY, "parent_id", score.alias("score"), "role", "text"
    )
    rows = rows.dropna(subset=_MESSAGE_KEY)
    dedup_order = [-col("score"), "parent_id"]
    nodes = materialize(first_by(rows.drop("role", "text"), _MESSAGE_KEY, dedup_order))
    paths, jump_tables = _accumulate_root_paths(nodes)

    parents = nodes.select("tree_id", col("parent_id").alias("message_id")).distinct()
    leaves = paths.join(parents, _MESSAGE_KEY, "left_anti")
    rank_window = Window.partitionBy("tree_id").orderBy(
        desc("path_score"), "message_id"
    )
    ranked = leaves.select(
        *_MESSAGE_KEY,
        (col("total") / col("length")).alias("path_score"),
        col("length").alias("n_turns"),
        (col("length") - 1).alias("turn"),
    ).withColumn("branch", row_number().over(rank_window))
    path_nodes = (
        ranked if branches is None else ranked.filter(col("branch") <= branches)
    )
    for level in reversed(range(len(jump_tables))):
        path_nodes = _add_ancestors(path_nodes, jump_tables[level], 2**level)
    deduplicated = first_by(rows, _MESSAGE_KEY, [*dedup_order, "role", "text"])
    return path_nodes.join(deduplicated, _MESSAGE_KEY).select(
        *_PATH_COLUMNS, "turn", "role", "text"
    )


def _accumulate_root_paths(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return each root-to-message path's ``length`` and ``total`` score, plus the jump tables."""
    parent_lookup = nodes.select(
        "tree_id",
        col("message_id").alias("parent_id"),
        col("message_id").alias("ancestor"),
    )
    with_parents = join_skewed(nodes, parent_lookup, ["tree_id", "parent_id"], "left")
    frontier = with_parents.selectExpr(
        *_MESSAGE_KEY, "ancestor", "1L AS length", "score AS total"
    )
    resolved, jump_tables = [], []
    while True:
        frontier, n_frontier, n_unresolved = materialize_with_metrics(
            frontier, count("*"), count("ancestor")
        )
        resolved.append(frontier.filter("ancestor IS NULL"))
        paths = reduce(DataFrame.union, resolved)
        # In a tree, every join resolves some path. If none resolves, the rest lead into a cycle.
        if n_unresolved in (0, n_frontier):
            return paths, jump_tables
        unresolved = frontier.filter("ancestor IS NOT NULL")
        jump_tables.append(unresolved.select(*_MESSAGE_KEY, "ancestor"))
        ancestor_paths = unresolved.union(paths).toDF(
            "tree_id", "ancestor", "next", "further", "gained"
        )
        frontier = join_skewed(
            unresolved, ancestor_paths, ["tree_id", "ancestor"], "left"
        ).selectExpr(
            *_MESSAGE_KEY,
            "next AS ancestor",
            "length + further AS length",
            "total + gained AS total",
        )


def _add_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """For each message on a path, add a row for its ancestor ``distance`` levels up, if any."""
    node_and_ancestor = array(
        struct("message_id", "turn"),
        struct(
            col("ancestor").alias("message_id"), (col("turn") - distance).alias("turn")
        ),
    )
    joined = path_nodes.join(jump_table, _MESSAGE_KEY, "left")
    return joined.select(*_PATH_COLUMNS, inline(node_and_ancestor)).filter("turn >= 0")
