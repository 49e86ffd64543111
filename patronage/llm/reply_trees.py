"""Convert reply trees to chat transcripts for training, using only built-in Spark operators.

A turn is formatted as ``<|im_start|>role\\ntext<|im_end|>\\n``. In roles and texts, ``&`` and
``<|`` are escaped as entities, as are newlines in roles, so content cannot be mistaken for a
delimiter and every transcript round-trips exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronage.sources.scratch import materialize

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"

# (control string, escape entity) pairs, in replacement order.
_TEXT_ENTITIES = (("&", "&amp;"), ("<|", "&lt;|"))
_ROLE_ENTITIES = (*_TEXT_ENTITIES, ("\n", "&#10;"))


def to_reply_trees(turns: DataFrame) -> DataFrame:
    """Convert conversations ``(conv_id, turn, role, text)`` to linear reply trees.

    Each row becomes a reply to the previous one, and duplicates are kept. Rows are ordered by turn
    (nulls last), then by role and text.
    """
    turns = turns.select(
        "conv_id", "turn", _clean_string("role"), _clean_string("text")
    )
    turn_window = Window.partitionBy("conv_id").orderBy(
        F.asc_nulls_last("turn"), "role", "text"
    )
    return turns.withColumn("message_id", F.row_number().over(turn_window)).select(
        F.col("conv_id").alias("tree_id"),
        "message_id",
        F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"),
        "role",
        "text",
        F.lit(0.0).alias("score"),
    )


def select_best_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """Select the top root-to-leaf paths of each tree, returning one row per path and message.

    ``messages`` has ``tree_id, message_id, parent_id, role, text, score``; a root has no parent.
    Paths within a tree are ranked as ``branch`` 1, 2, ... by mean ``score`` descending, then by
    length descending and ``leaf_id`` ascending, and the top ``branches`` are kept. ``position`` is
    the distance from the root.

    Null roles and texts become empty strings, and null or NaN scores become 0. Null tree ids form
    one tree. Messages are deduplicated by id, keeping the first by parent, score, role and text.
    Messages that cannot reach a root because of a missing parent or a cycle are dropped. Other
    columns are ignored.

    Each self-join doubles the distance covered (pointer jumping), so a depth of ``d`` takes
    ``log2(d)`` joins to rank the leaves and as many to expand the selected paths. Unselected paths
    are never expanded.
    """
    score = F.nanvl(F.coalesce(F.col("score").cast("double"), F.lit(0.0)), F.lit(0.0))
    parent = F.col("parent_id").cast(messages.schema["message_id"].dataType)
    content = F.struct(
        parent.alias("parent"),
        score.alias("score"),
        _clean_string("role"),
        _clean_string("text"),
    )
    nodes = messages.groupBy("tree_id", "message_id").agg(
        F.min(content).alias("content")
    )
    parent_key = F.when(
        F.col("content.parent").isNotNull(), _message_key("content.parent")
    ).alias("above")
    nodes = nodes.select(
        _message_key("message_id").alias("node"), parent_key, "content.*"
    ).drop("parent")
    nodes = materialize(nodes, "messages")

    rooted, jump_tables = _build_jump_tables(nodes)
    parents = nodes.select(F.col("above").alias("node")).distinct()
    mean_score = (F.col("total") / F.col("length")).alias("score")
    rank_window = Window.partitionBy("node.tree").orderBy(
        F.desc("score"), F.desc("position"), "leaf_id"
    )
    path_nodes = (
        rooted.join(parents, "node", "left_anti")
        .select(
            "node",
            F.col("node.id").alias("leaf_id"),
            mean_score,
            F.expr("length - 1 AS position"),
        )
        .withColumn("branch", F.row_number().over(rank_window))
        .filter(F.col("branch") <= branches)
    )
    for level in reversed(range(len(jump_tables))):
        current = F.struct("node", "position")
        ancestor = F.struct(
            F.col("above").alias("node"),
            (current.position - 2**level).alias("position"),
        )
        path_nodes = path_nodes.join(jump_tables[level], "node", "left")
        path_nodes = path_nodes.select(
            "leaf_id", "score", "branch", F.inline(F.array(current, ancestor))
        )
        path_nodes = path_nodes.filter(F.col("node").isNotNull())
    return path_nodes.join(nodes.select("node", "role", "text"), "node").selectExpr(
        "node.tree AS tree_id", "branch", "leaf_id", "score", "position", "role", "text"
    )


def format_paths(
    paths: DataFrame, trained_roles: Sequence[str] = ("assistant",)
) -> DataFrame:
    """Format each path from :func:`select_best_paths` as a transcript.

    The result has ``tree_id, branch, leaf_id, score``, the ``formatted`` text and its
    ``loss_mask``: the zero-based ``start`` and the ``length``, in code points, of each text whose
    role is in ``trained_roles``. Trees can be any size, but each path becomes a single row and must
    fit in one task.
    """
    path_keys = ("tree_id", "branch", "leaf_id", "score")
    header = F.concat(
        F.lit(TURN_START), _escape(F.col("role"), _ROLE_ENTITIES), F.lit("\n")
    )
    turns = paths.withColumn("text", _escape(F.col("text"), _TEXT_ENTITIES)).select(
        *path_keys,
        "position",
        F.concat(header, "text", F.lit(TURN_END)).alias("turn"),
        F.when(F.col("role").isin(*trained_roles), F.length("text")).alias("length"),
    )
    end_offset = F.sum(F.length("turn")).over(
        Window.partitionBy("tree_id", "branch").orderBy("position")
    )
    turns = turns.withColumn(
        "start", (end_offset - len(TURN_END) - F.col("length")).cast("int")
    )
    sorted_turns = F.sort_array(F.collect_list(F.struct("position", "turn"))).turn
    span = F.when(F.col("length").isNotNull(), F.struct("start", "length"))
    return turns.groupBy(*path_keys).agg(
        F.array_join(sorted_turns, "").alias("formatted"),
        F.sort_array(F.collect_list(span)).alias("loss_mask"),
    )


def parse_turns(formatted: Column) -> Column:
    """Parse a transcript into the original ``role`` and ``text`` of each turn."""

    def parse_turn(turn: Column) -> Column:
        header = F.substring_index(turn, "\n", 1)
        role = _unescape(F.substr(header, F.lit(len(TURN_START) + 1)), _ROLE_ENTITIES)
        text = _unescape(F.substr(turn, F.length(header) + 2), _TEXT_ENTITIES)
        return F.struct(role.alias("role"), text.alias("text"))

    return F.transform(
        F.array_remove(F.split(formatted, rf"\Q{TURN_END}\E"), ""), parse_turn
    )


def extract_masked_text(formatted: Column, loss_mask: Column) -> Column:
    """Return the text of all loss mask spans, unescaped and concatenated without a separator."""

    # UTF-32 uses four bytes per code point, so a span can be sliced without scanning from the start.
    # Each slice includes the preceding newline so a leading U+FEFF is not read as a byte order mark.
    def concat_spans(utf32_bytes: Column) -> Column:
        def extract_span(span: Column) -> Column:
            span_bytes = F.substring(
                utf32_bytes, 4 * span.start - 3, 4 * span["length"] + 4
            )
            return _unescape(
                F.substr(F.decode(span_bytes, "UTF-32"), F.lit(2)), _TEXT_ENTITIES
            )

        return F.array_join(F.transform(loss_mask, extract_span), "")

    return F.transform(F.array(F.encode(formatted, "UTF-32")), concat_spans)[0]


def _clean_string(name: str) -> Column:
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def _message_key(id_col: str) -> Column:
    return F.struct(F.col("tree_id").alias("tree"), F.col(id_col).alias("id"))


def _build_jump_tables(nodes: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
    """Return the rooted nodes with their path ``length`` and ``total`` score, and the jump tables.

    Table ``k`` maps each ``node`` to its ancestor ``2 ** k`` levels up, in column ``above``.
    """
    ancestors = nodes.selectExpr("node", "above", "1L AS length", "score AS total")
    jump_tables, previous_count = [], None
    while True:
        rooted = ancestors.filter(F.col("above").isNull())
        pending = ancestors.filter(F.col("above").isNotNull())
        # Each join resolves at least one node while any can still reach a root, so an unchanged
        # count means that the remaining nodes never will.
        if (pending_count := pending.count()) in (0, previous_count):
            return rooted, jump_tables
        jump_tables.append(pending.select("node", "above"))
        extended = pending.join(
            ancestors.toDF("above", "beyond", "more", "added"), "above"
        )
        extended = extended.selectExpr(
            "node", "beyond", "length + more", "total + added"
        )
        ancestors = materialize(rooted.union(extended), "ancestors")
        previous_count = pending_count


def _escape(text: Column, entities: Sequence[tuple[str, str]]) -> Column:
    for control, entity in entities:
        text = F.replace(text, F.lit(control), F.lit(entity))
    return text


def _unescape(text: Column, entities: Sequence[tuple[str, str]]) -> Column:
    return _escape(text, [(entity, control) for control, entity in reversed(entities)])
