"""Chat training texts from trees of replies.

A tree may branch wherever a message has several replies.  Every way from the
root to a leaf is one possible conversation.  The best-scored ways of each tree
are written out with turn markers, along with the places a model is trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelrank.sources.sinks import materialize

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def escape(text: Column) -> Column:
    """Puts a backslash into every ``<|``, and one more into those that have some, so that no marker remains."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame) -> DataFrame:
    """All ways from a root to a leaf: ``tree_id``, ``leaf_id``, ``message_id`` and ``above``, the steps up from the leaf.

    ``messages`` has ``tree_id``, ``message_id`` and ``parent_id``; ids grow from parent to reply.  A message
    whose parent is missing, or isn't older, is a root.  The table of steps is joined to itself, so that steps
    double in length each time, and a path of n messages takes about log n joins.
    """
    nodes = messages.select("tree_id", "message_id", "parent_id").distinct()
    known = nodes.select("tree_id", F.col("message_id").alias("parent_id"))
    replies = nodes.where("parent_id < message_id").join(known, ["tree_id", "parent_id"], "left_semi")
    answered = replies.select("tree_id", F.col("parent_id").alias("message_id"))
    leaves = nodes.join(answered, ["tree_id", "message_id"], "left_anti")
    paths = materialize(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "message_id", F.lit(0).alias("above")).distinct())
    jumps = materialize(replies.select("tree_id", "message_id", F.col("parent_id").alias("target")).distinct())
    steps = 1
    while not jumps.isEmpty():
        further = paths.join(jumps, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", F.col("target").alias("message_id"), (F.col("above") + steps).alias("above")
        )
        paths = materialize(paths.unionByName(further))
        onward = jumps.select("tree_id", F.col("message_id").alias("target"), F.col("target").alias("next"))
        jumps = materialize(jumps.join(onward, ["tree_id", "target"]).select("tree_id", "message_id", F.col("next").alias("target")))
        steps *= 2
    return paths


def best_conversations(messages: DataFrame, branches: int = 1) -> DataFrame:
    """The ``branches`` best ways through each tree: ``tree_id``, ``leaf_id``, ``score`` and ``turns``.

    ``messages`` also has ``role``, ``text`` and ``score``.  A way's score is the mean of its
    messages' scores, nulls left out; ties go to the smaller leaf.  ``turns`` runs from the root on.
    Null roles and texts become empty.
    """
    paths = reply_paths(messages)
    ids = ["tree_id", "message_id"]
    scored = paths.join(messages.select(*ids, "score"), ids).groupBy("tree_id", "leaf_id").agg(F.avg("score").alias("score"))
    best = Window.partitionBy("tree_id").orderBy(F.desc_nulls_last("score"), "leaf_id")
    chosen = scored.withColumn("place", F.row_number().over(best)).where(F.col("place") <= branches).drop("place")
    blank = lambda c: F.coalesce(F.col(c), F.lit("")).alias(c)
    turns = paths.join(chosen, ["tree_id", "leaf_id"]).join(messages.select(*ids, blank("role"), blank("text")), ids)
    together = F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text")))
    return turns.groupBy("tree_id", "leaf_id").agg(F.first("score").alias("score"), together.alias("turns")).withColumn(
        "turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text")))
    )


def format_turns(conversations: DataFrame) -> DataFrame:
    """Adds ``formatted`` and ``loss_spans``, the ``start`` and ``length`` of every assistant text in it.

    Places count code points from zero.  Markers inside texts are escaped and roles are
    percent-encoded, so ``read_turns`` gives back exactly what went in.
    """
    opening = lambda t: F.concat(F.lit(TURN_START), F.url_encode(t["role"]), F.lit("\n"))
    parts = conversations.withColumn("_parts", F.transform("turns", lambda t: F.struct(
        opening(t).alias("opening"), escape(t["text"]).alias("body"), (t["role"] == "assistant").alias("trained")
    )))
    closing = f"{TURN_END}\n"
    written = F.array_join(F.transform("_parts", lambda p: F.concat(p["opening"], p["body"], F.lit(closing))), "")
    span = "struct<start:long,length:long>"
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(so_far: Column, p: Column) -> Column:
        start = so_far["at"] + F.length(p["opening"])
        here = F.array(F.struct(start.alias("start"), F.length(p["body"]).cast("long").alias("length")))
        return F.struct(
            (start + F.length(p["body"]) + len(closing)).alias("at"),
            F.when(p["trained"], F.concat(so_far["spans"], here)).otherwise(so_far["spans"]).alias("spans"),
        )

    spans = F.aggregate("_parts", empty, add, lambda so_far: so_far["spans"])
    return parts.withColumns({"formatted": written, "loss_spans": spans}).drop("_parts")


def read_turns(formatted: Column) -> Column:
    """The turns, ``role`` and ``text``, that a formatted conversation holds."""
    pieces = F.split(formatted, TURN_START.replace("|", r"\|"))
    end = len(TURN_END) + 1

    role = lambda p: F.substring_index(p, "\n", 1)
    return F.transform(F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0))), lambda p: F.struct(
        F.url_decode(role(p)).alias("role"),
        unescape(F.substr(p, F.length(role(p)) + 2, F.length(p) - F.length(role(p)) - 1 - end)).alias("text"),
    ))


def trained_text(formatted: Column, spans: Column) -> Column:
    """All text that lies in ``spans``, in order and with nothing between, as it was before escaping."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, (s["start"] + 1).cast("int"), s["length"].cast("int")))), ""
    )


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and digests of conversations, read back from their formatted text.

    Equal digests show that two formatting runs, or a run and its source, hold the same turns and train on the same text.
    """
    read = formatted.select(
        F.col("tree_id").alias("conv_id"), read_turns(F.col("formatted")).alias("turns"),
        trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained"), F.length("formatted").cast("long").alias("formatted_chars"),
    )
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
        F.length("trained").cast("long").alias("loss_chars"), F.sha2(F.col("trained").cast("binary"), 256).alias("loss_sha256"),
        "formatted_chars",
    )
