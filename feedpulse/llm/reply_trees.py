"""Chat transcripts from reply trees.

Messages form trees: each answers its parent. Every path from a root to a leaf is one conversation.
Paths are found by self-joins that double the distance to the ancestor each time, so a tree of depth d
needs log2(d) of them. The branches of a tree are ranked by their mean score.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedpulse.session import materialize

START, END, NEWLINE = "<|im_start|>", "<|im_end|>", "<|nl|>"


def escape(text: Column) -> Column:
    r"""``text`` without control strings: every ``<|``, ``<\|``, ``<\\|`` ... gets one more backslash."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """What :func:`escape` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(nodes: DataFrame) -> DataFrame:
    """``(tree_id, leaf_id, node_id, above)`` for each leaf and each message above it, itself included (0).

    ``nodes`` has tree_id, node_id and parent_id, once per message. A message whose parent is null or
    missing is a root. Messages without a tree_id or node_id, and those whose ancestors form a loop, are
    on no path.
    """
    ids = nodes.where("tree_id IS NOT NULL AND node_id IS NOT NULL").select("tree_id", "node_id", "parent_id")
    up = materialize(ids.join(ids.select("tree_id", F.col("node_id").alias("parent_id")), ["tree_id", "parent_id"], "left_semi").select("tree_id", "node_id", F.col("parent_id").alias("upper")))
    roots = ids.join(up, ["tree_id", "node_id"], "left_anti").select("tree_id", "node_id")
    leaves = ids.join(up.select("tree_id", F.col("upper").alias("node_id")), ["tree_id", "node_id"], "left_anti")
    paths = materialize(leaves.select("tree_id", F.col("node_id").alias("leaf_id"), "node_id", F.lit(0).alias("above")))
    largest = ids.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    distance = 1
    while distance < largest and not up.isEmpty():
        further = paths.join(up, ["tree_id", "node_id"]).select("tree_id", "leaf_id", F.col("upper").alias("node_id"), (F.col("above") + distance).alias("above"))
        paths = materialize(paths.unionByName(further))
        up = materialize(up.join(up.select("tree_id", F.col("node_id").alias("upper"), F.col("upper").alias("top")), ["tree_id", "upper"]).select("tree_id", "node_id", F.col("top").alias("upper")))
        distance *= 2
    rooted = paths.join(roots, ["tree_id", "node_id"], "left_semi").select("tree_id", "leaf_id")
    return paths.join(rooted, ["tree_id", "leaf_id"], "left_semi")


def format_conversations(nodes: DataFrame) -> DataFrame:
    """One row per branch: tree_id, leaf_id, score, branch (1 is the best), conversation and loss_spans.

    ``nodes`` has tree_id, node_id, parent_id, role, text and score; null roles and texts are empty, a
    null score is 0. Spans are the start (from 0) and length of each assistant text in code points, as
    it stands in the conversation, control strings escaped.
    """
    role = F.regexp_replace(escape(F.coalesce("role", F.lit(""))), "\n", NEWLINE)
    head, text = F.concat(F.lit(START), role, F.lit("\n")), escape(F.coalesce("text", F.lit("")))
    turns = nodes.select("tree_id", "node_id", head.alias("head"), text.alias("body"), (F.col("role") == "assistant").alias("learn"), F.coalesce("score", F.lit(0.0)).alias("score"))
    turns = reply_paths(nodes).join(turns, ["tree_id", "node_id"])
    branch = Window.partitionBy("tree_id", "leaf_id")
    size = F.length("head") + F.length("body") + len(END) + 1
    turns = turns.withColumn("start", F.coalesce(F.sum(size).over(branch.orderBy(F.desc("above")).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + F.length("head"))
    turn = F.struct("start", F.concat("head", "body", F.lit(END + "\n")).alias("text"), F.length("body").alias("length"), "learn")
    paths = turns.groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"), F.sort_array(F.collect_list(turn)).alias("turns"))
    rank = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("score"), "leaf_id"))
    return paths.select(
        "tree_id", "leaf_id", "score", rank.alias("branch"),
        F.expr("array_join(turns.text, '')").alias("conversation"),
        F.expr("transform(filter(turns, t -> t.learn), t -> struct(t.start AS start, t.length AS length))").alias("loss_spans"))


def read_turns(conversation: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation, as they were before formatting."""
    turn = lambda t: F.struct(
        unescape(F.replace(F.substring_index(t, "\n", 1), F.lit(NEWLINE), F.lit("\n"))).alias("role"),
        unescape(F.substr(t, F.instr(t, "\n") + 1, F.length(t) - F.instr(t, "\n") - len(END) - 1)).alias("text"))
    return F.transform(F.slice(parts := F.split(conversation, r"<\|im_start\|>"), 2, F.size(parts)), turn)


def read_loss_text(conversation: str, spans: str) -> Column:
    """All text under the loss mask in order, control strings restored; takes the names of the two columns."""
    return F.array_join(F.transform(spans, lambda s: unescape(F.substr(F.col(conversation), (s["start"] + 1).cast("int"), s["length"].cast("int")))), "")


def turns_as_trees(turns: DataFrame) -> DataFrame:
    """Conversations of plain turns (conv_id, turn, role, text) as trees in which each turn answers the one before.

    Turns with the same number, or none (these come last), follow each other by role and text. Turns without a
    conv_id are one conversation; the tree_id is a struct of the conv_id, so that it is never null itself.
    """
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_last("turn"), "role", "text")
    place = F.row_number().over(order)
    return turns.withColumn("node_id", place).select(F.struct("conv_id").alias("tree_id"), "node_id", F.when(F.col("node_id") > 1, F.col("node_id") - 1).alias("parent_id"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format plain turns and describe each conversation as it is read back from the formatted text."""
    texts = format_conversations(turns_as_trees(turns)).withColumn("read", read_turns(F.col("conversation"))).withColumn("learned", read_loss_text("conversation", "loss_spans"))
    spoken = F.array_join(F.transform("read", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return texts.select(
        F.col("tree_id.conv_id").alias("conv_id"), F.size("read").cast("long").alias("n_turns"), F.sha2(spoken, 256).alias("turns_sha256"), F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"), F.length("conversation").cast("long").alias("formatted_chars"), "branch")
