"""Convert reply trees into training conversations, using only built-in Spark functions.

Paths are built and ranked using only ids and scores. Each self-join doubles the distance covered toward the root
(pointer jumping), so depth d takes log2(d) joins. Texts are read afterwards and shuffled once, by tree. Skewed trees
are partitioned by message first, so a task never needs more of such a tree than one path, which is one output row.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plantcast.llm.chat_template import ChatTemplate
from plantcast.llm.corpus import null_to_empty
from plantcast.storage.scratch import materialize_lookup_table, materialize

# Trees with more rows than this are treated as skewed. This only affects the query plan, never the result.
MAX_TREE_ROWS = 10_000

_NODE_KEY = ["tree", "node"]
_LAST_TURN = (1 << 63) - 1


def format_conversations(
    messages: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    branches: int | None = 1,
    max_tree_rows: int = MAX_TREE_ROWS,
) -> DataFrame:
    """Format the top `branches` root-to-leaf paths of each conversation (all paths if None), one row per path.

    `messages` has `conv_id`, `message_id`, `parent_id`, `role`, `text` and `score`. Paths are ranked by highest mean
    score, then longest length, then smallest `leaf_id`. The output has `conv_id`, `leaf_id`, `score`, `n_turns`, the
    formatted `text`, and `loss_spans`: the UTF-8 byte ranges (end exclusive) of the trained role's texts within it.

    Null roles and texts default to empty strings, null or NaN scores default to 0, and rows with a null `conv_id` form
    one conversation. A message with a null or missing parent is a root. Messages are deduplicated by id, keeping the
    highest score. Messages with a null id or a cycle among their ancestors are dropped. Empty input produces no rows.
    """
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    edge = F.struct(
        (0.0 - score).alias("cost"), F.col("parent_id").alias("above")
    ).alias("link")
    key = F.struct("conv_id").alias("tree"), F.col("message_id").alias("node")
    valid = messages.filter(F.col("message_id").isNotNull())
    nodes = (
        valid.select(*key, edge)
        .groupBy(_NODE_KEY)
        .agg(F.min("link").alias("best"), F.count("*").alias("rows"))
    )
    nodes = nodes.select(
        *_NODE_KEY, "rows", "best.above", (0.0 - F.col("best.cost")).alias("score")
    )
    texts = valid.select(
        *key, F.struct(edge, _turn_struct().alias("turn")).alias("said")
    )
    return _format_trees(
        nodes, texts, F.array(F.min("said")["turn"]), template, branches, max_tree_rows
    )


def format_turns(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    max_tree_rows: int = MAX_TREE_ROWS,
) -> DataFrame:
    """Format linear conversations from (`conv_id`, `turn`, `role`, `text`) rows, as in `format_conversations`.

    Each turn replies to the previous one. All rows are included, even duplicates. Null turns sort last, and ties are
    broken by role and text.
    """
    node = F.coalesce("turn", F.lit(_LAST_TURN)).alias("node")
    texts = turns.select(
        F.struct("conv_id").alias("tree"), node, _turn_struct().alias("said")
    )
    nodes = (
        texts.select(_NODE_KEY)
        .repartition("tree")
        .groupBy(_NODE_KEY)
        .agg(F.count("*").alias("rows"))
    )
    parent = F.lag("node").over(Window.partitionBy("tree").orderBy("node"))
    nodes = nodes.withColumns({"above": parent, "score": F.lit(0.0)})
    return _format_trees(
        nodes, texts, F.sort_array(F.collect_list("said")), template, 1, max_tree_rows
    )


def _turn_struct() -> Column:
    return F.struct(
        null_to_empty("role").alias("role"), null_to_empty("text").alias("text")
    )


def _format_trees(
    nodes: DataFrame,
    texts: DataFrame,
    turns_agg: Column,
    template: ChatTemplate,
    branches: int | None,
    max_tree_rows: int,
) -> DataFrame:
    """Select and format paths through `nodes`. `turns_agg` aggregates a node's `said` values in `texts` to an array."""
    nodes = materialize(nodes)
    turns_agg = turns_agg.alias("turns")
    path_nodes = _select_best_path_nodes(nodes, branches)
    tree_sizes = nodes.groupBy("tree").agg(F.sum("rows").alias("rows"))
    skewed_trees = materialize_lookup_table(
        tree_sizes.filter(F.col("rows") > max_tree_rows).select("tree")
    )
    if skewed_trees.isEmpty():
        return _format_paths(
            _attach_turns_by_tree(path_nodes, texts, turns_agg), template
        )

    inputs = materialize(path_nodes), texts
    regular_turns = _attach_turns_by_tree(
        *(df.join(skewed_trees, "tree", "left_anti") for df in inputs), turns_agg
    )
    path_nodes, texts = (df.join(skewed_trees, "tree", "left_semi") for df in inputs)
    skewed_turns = path_nodes.join(texts.groupBy(_NODE_KEY).agg(turns_agg), _NODE_KEY)
    return _format_paths(regular_turns, template).unionByName(
        _format_paths(skewed_turns, template)
    )


def _select_best_path_nodes(nodes: DataFrame, branches: int | None) -> DataFrame:
    ancestor_tables, root_paths = _build_ancestor_tables(nodes)
    paths = root_paths.join(
        nodes.select("tree", F.col("above").alias("node")).distinct(),
        _NODE_KEY,
        "left_anti",
    )
    paths = paths.select(
        *_NODE_KEY, "length", (F.col("total") / F.col("length")).alias("score")
    )
    if branches is not None:
        # Spark also applies this limit per task before the shuffle, so no task has to collect all of a tree's leaves.
        window = Window.partitionBy("tree").orderBy(
            F.desc("score"), F.desc("length"), "node"
        )
        paths = (
            paths.withColumn("rank", F.row_number().over(window))
            .filter(F.col("rank") <= branches)
            .drop("rank")
        )
    return _expand_path_nodes(materialize(paths), ancestor_tables)


def _build_ancestor_tables(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """Return ancestor tables for distances 1, 2, 4... and the `total` score and `length` of each node's root path."""
    parents = nodes.select(
        "tree", F.col("node").alias("above"), F.col("node").alias("found")
    )
    state = nodes.join(parents, ["tree", "above"], "left").select(
        *_NODE_KEY,
        F.col("found").alias("above"),
        F.col("score").alias("total"),
        F.lit(1).cast("long").alias("length"),
    )
    state = materialize(state)
    ancestor_tables = []
    resolved_batches = []
    prev_count = None
    while True:
        resolved_batches.append(state.filter(F.col("above").isNull()))
        resolved = reduce(DataFrame.unionByName, resolved_batches)
        pending = state.filter(F.col("above").isNotNull())
        # Each iteration resolves a node while any can still reach a root. If none resolves, the rest lead into cycles.
        if (pending_count := pending.count()) in (0, prev_count):
            return ancestor_tables, resolved
        ancestor_tables.append(pending.select(*_NODE_KEY, "above"))
        ancestor_state = resolved.unionByName(pending).select(
            "tree",
            F.col("node").alias("above"),
            F.struct("above", "total", "length").alias("rest"),
        )
        next_state = pending.join(ancestor_state, ["tree", "above"]).select(
            *_NODE_KEY,
            "rest.above",
            *(
                (F.col(name) + F.col("rest")[name]).alias(name)
                for name in ("total", "length")
            ),
        )
        state = materialize(next_state)
        prev_count = pending_count


def _expand_path_nodes(paths: DataFrame, ancestor_tables: list[DataFrame]) -> DataFrame:
    """Expand the materialized paths into one row per node, with the node's `height` above the leaf.

    Uses binary lifting: each height is a unique sum of powers of two. A path is only added at the largest ancestor
    distance that fits within it, so a few deep trees add no work for the shallow ones.
    """

    def select_leaves(longer_than: int, max_length: int) -> DataFrame:
        leaves = paths.filter(F.col("length").between(longer_than + 1, max_length))
        return leaves.select(
            *_NODE_KEY,
            F.col("node").alias("leaf_id"),
            "score",
            F.lit(0).cast("long").alias("height"),
        )

    path_nodes = select_leaves(
        (1 << len(ancestor_tables)) // 2, 1 << len(ancestor_tables)
    )
    for level, ancestors in reversed(list(enumerate(ancestor_tables))):
        ancestor = F.struct(
            F.col("above").alias("node"),
            (F.col("height") + (1 << level)).alias("height"),
        )
        expanded = F.filter(
            F.array(F.struct("node", "height"), ancestor),
            lambda entry: entry["node"].isNotNull(),
        )
        path_nodes = path_nodes.join(ancestors, _NODE_KEY, "left").select(
            "tree", "leaf_id", "score", F.inline(expanded)
        )
        path_nodes = path_nodes.unionByName(
            select_leaves((1 << level) // 2, 1 << level)
        )
    return path_nodes


def _attach_turns_by_tree(
    path_nodes: DataFrame, texts: DataFrame, turns_agg: Column
) -> DataFrame:
    """Add `turns` to each path node. Unlike a join by node, this keeps rows partitioned by tree for `_format_paths`."""
    positions = path_nodes.select(
        *_NODE_KEY, F.struct("leaf_id", "score", "height").alias("place")
    )
    combined = texts.unionByName(positions, allowMissingColumns=True).repartition(
        "tree"
    )
    grouped = combined.groupBy(_NODE_KEY).agg(
        turns_agg, F.collect_list("place").alias("places")
    )
    return grouped.select("tree", "turns", F.inline("places"))


def _format_paths(path_nodes: DataFrame, template: ChatTemplate) -> DataFrame:
    path_key = ["tree", "leaf_id", "score"]
    window = (
        Window.partitionBy(path_key[:2])
        .orderBy(F.desc("height"), "nth")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    turns = path_nodes.select(
        *path_key, "height", F.posexplode("turns").alias("nth", "turn")
    )
    turns = turns.select(
        *path_key,
        "height",
        "nth",
        "turn.role",
        template.escape(F.col("turn.text")).alias("text"),
    )
    formatted_turn = F.concat(
        template.header(F.col("role")), "text", F.lit(template.end)
    )
    turns = turns.withColumns(
        {"written": formatted_turn, "size": F.octet_length("text")}
    )
    turns = turns.withColumn(
        "end",
        (
            F.sum(F.octet_length("written")).over(window) - len(template.end.encode())
        ).cast("int"),
    )

    span = F.struct((F.col("end") - F.col("size")).alias("start"), "end")
    turn = F.struct(
        "end",
        "written",
        F.when(F.col("role") == template.trained_role, span).alias("span"),
    )
    return (
        turns.groupBy(path_key)
        .agg(F.sort_array(F.collect_list(turn)).alias("turns"))
        .select(
            "tree.conv_id",
            "leaf_id",
            "score",
            F.size("turns").cast("long").alias("n_turns"),
            F.concat_ws("", "turns.written").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )
