"""Convert reply trees into training conversations using only DataFrame operations.

Pointer jumping computes the length and score of every root-to-leaf path. Each self-join doubles the
ancestor distance, so a tree of depth ``d`` takes about ``log2 d`` iterations. The same jump tables
then expand the selected leaves into their full paths. All of this runs on ids only. Text is
shuffled twice, for the join to its paths and for formatting, and no group is ever larger than one
conversation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    desc,
    inline,
    lag,
    lit,
    nanvl,
    octet_length,
    row_number,
    sort_array,
    struct,
    when,
)

from neuraltable.llm.chat_template import END, escape, turn_header
from neuraltable.operators.skew import find_hot_keys, join_group_table, salted_join
from neuraltable.sources.scratch import (
    Stage,
    checkpointed,
    limit_stage_partitions,
    row_count,
    staging,
)

_BYTES_PER_JUMP = 160


def format_reply_trees(
    messages: DataFrame,
    branches: int = 1,
    trained_roles: Sequence[str] = ("assistant",),
) -> DataFrame:
    """Format the top ``branches`` root-to-leaf paths of each tree, one conversation per row.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``;
    other columns are ignored. Paths are ranked by mean message score, then longest first, then by
    leaf id. The result has ``tree_id``, ``leaf_id``, ``rank`` (1-based), ``score``, ``formatted``
    and ``loss_spans``. The spans locate the texts of ``trained_roles`` in ``formatted``, as
    ``start`` (0-based) and ``length`` in UTF-8 bytes.

    A message whose parent is null or missing is a root. Messages in or below a cycle, and those
    with a null id, are dropped. Null is a valid tree id, null roles and texts are treated as empty,
    and null and NaN scores as 0. Rows with the same ids are deduplicated, keeping the highest
    score. Texts are never truncated, and empty input returns no rows.
    """
    id_type = messages.select("message_id").schema[0].dataType
    node, parent = (
        struct("tree_id", col(name).cast(id_type).alias("id"))
        for name in ("message_id", "parent_id")
    )
    score = nanvl(coalesce(col("score").cast("double"), lit(0.0)), lit(0.0))

    def deduplicate(*extra_cols: str) -> DataFrame:
        best_row = F.max(
            struct(score.alias("score"), parent.alias("parent"), *extra_cols)
        ).alias("best")
        by_node = messages.where("message_id IS NOT NULL").groupBy(node.alias("node"))
        return by_node.agg(best_row).select("node", "best.*")

    texts = deduplicate("role", "text").select("node", "role", "text")
    return _format_paths(
        _select_best_paths(deduplicate(), branches), texts, trained_roles
    )


def format_conversations(
    turns: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format linear ``(conv_id, turn, role, text)`` conversations like ``format_reply_trees``.

    Each turn replies to the previous one. Rows are ordered by turn, role and text, with nulls last.
    Gaps in turn numbers are ignored and duplicate rows are kept.
    """
    node = struct(col("conv_id").alias("tree_id"), col("turn").alias("id")).alias(
        "node"
    )
    turn_window = Window.partitionBy("node.tree_id").orderBy(asc_nulls_last("node.id"))
    previous_node = lag("node").over(turn_window)
    nodes = (
        turns.select(node)
        .distinct()
        .withColumns({"parent": previous_node, "score": lit(0.0)})
    )
    return _format_paths(
        _select_best_paths(nodes, 1), turns.select(node, "role", "text"), trained_roles
    )


def _select_best_paths(nodes: DataFrame, branches: int) -> DataFrame:
    """Return each ``node`` (tree id, message id) and its ``depth`` on each top-ranked ``path``."""
    with staging(nodes.sparkSession, "reply-trees") as stage:
        nodes = stage(nodes)
        stage = limit_stage_partitions(stage, row_count(nodes) * _BYTES_PER_JUMP)
        paths, jump_tables = _compute_root_paths(nodes, stage)
        parents = nodes.select(col("parent").alias("node")).distinct()
        rank_window = Window.partitionBy("tree_id").orderBy(
            desc("score"), desc("depth"), "node"
        )
        path = struct("tree_id", col("node.id").alias("leaf_id"), "rank", "score")
        path_nodes = (
            paths.join(parents, "node", "anti")
            .selectExpr("node", "node.tree_id", "total / depth AS score", "depth")
            .withColumn("rank", row_number().over(rank_window))
            .where(col("rank") <= branches)
            .select(path.alias("path"), "node", "depth")
        )
        for level, jump_table in reversed(list(enumerate(jump_tables))):
            path_nodes = _with_ancestors(stage(path_nodes), jump_table, 2**level)
        return checkpointed(path_nodes)


def _compute_root_paths(
    nodes: DataFrame, stage: Stage
) -> tuple[DataFrame, list[DataFrame]]:
    """Return the ``depth`` and ``total`` score of each message with a root, and the jump tables.

    Table ``k`` maps each ``node`` to its ancestor ``2 ** k`` levels up (``above``), if it has one.
    """
    initial_paths = nodes.selectExpr("node", "parent", "score AS total", "1L AS depth")
    parent_lookup = nodes.selectExpr("node AS parent", "node AS above")
    with_parents = join_group_table(
        initial_paths, parent_lookup, "parent", "node", _BYTES_PER_JUMP, "left"
    )
    paths = stage(with_parents.drop("parent"))
    jump_tables = []
    prev_n_unresolved = None
    # Each iteration resolves at least one message to its root, unless only cycles remain.
    while (n_unresolved := paths.where("above IS NOT NULL").count()) not in (
        0,
        prev_n_unresolved,
    ):
        unresolved = paths.where("above IS NOT NULL")
        prev_n_unresolved = n_unresolved
        jump_tables.append(unresolved.select("node", "above"))
        ancestors = paths.selectExpr(
            "node AS above", "struct(above, total, depth) AS upper"
        )
        extended_paths = join_group_table(
            unresolved, ancestors, "above", "node", _BYTES_PER_JUMP
        ).selectExpr(
            "node",
            "total + upper.total AS total",
            "depth + upper.depth AS depth",
            "upper.above",
        )
        paths = stage(paths.where("above IS NULL").unionByName(extended_paths))
    return paths.where("above IS NULL"), jump_tables


def _with_ancestors(
    path_nodes: DataFrame, jump_table: DataFrame, distance: int
) -> DataFrame:
    """Return each path's current nodes plus their ancestors ``distance`` levels up."""
    current = struct("node", "depth")
    ancestor = struct(
        col("above").alias("node"), (col("depth") - distance).alias("depth")
    )
    return (
        join_group_table(
            path_nodes, jump_table, "node", "path", _BYTES_PER_JUMP, "left"
        )
        .select("path", inline(array(current, ancestor)))
        .where("node IS NOT NULL")
    )


def _format_paths(
    path_nodes: DataFrame, texts: DataFrame, trained_roles: Sequence[str]
) -> DataFrame:
    # Force a sort-merge join: the texts compress well, so they may look small enough to broadcast.
    turns = salted_join(
        path_nodes,
        texts.hint("merge"),
        ["node"],
        find_hot_keys(path_nodes, "node"),
        "path",
    )
    path_cols = path_nodes.select("path.*").columns
    sort_cols = map(asc_nulls_last, ("depth", "role", "text"))
    path_window = Window.partitionBy("tree_id", "rank").orderBy(*sort_cols)
    path_window = path_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    header, body = turn_header("role"), escape("text")
    body_end = F.sum(octet_length(header) + col("length") + len(END)).over(
        path_window
    ) - len(END)
    span = struct((body_end - col("length")).cast("int").alias("start"), "length")
    turn = struct(
        row_number().over(path_window), concat(header, body, lit(END)).alias("text")
    )
    return (
        turns.select(
            "path.*", "depth", "role", "text", octet_length(body).alias("length")
        )
        .select(*path_cols, turn, when(col("role").isin(*trained_roles), span))
        .toDF(*path_cols, "turn", "span")
        .groupBy(*path_cols)
        .agg(
            array_join(sort_array(collect_list("turn"))["text"], "").alias("formatted"),
            sort_array(collect_list("span")).alias("loss_spans"),
        )
    )
