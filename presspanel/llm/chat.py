"""Chat training texts from reply trees.

A tree holds messages with the message each replies to. Self-joins that double
their reach at each step list the ancestors of every leaf; each path from root to
leaf is a branch. The best branches of each tree are written as conversations
in which control strings mark the turns, with the spans to learn from.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from presspanel.session import shared_dir

START, END = "<|im_start|>", "<|im_end|>"


def escaped(text: Column) -> Column:
    """``text`` without control strings: one more backslash between every ``<`` and ``|``."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def branches(messages: DataFrame) -> DataFrame:
    """Every message of every path from a root to a leaf: ``tree``, ``leaf``, ``node``, ``above`` (replies from it to the leaf).

    ``messages`` has ``tree``, ``node`` (unique in its tree) and ``parent``; a message
    whose parent is null or missing is a root. Messages in a circle raise an error.
    """
    shared_dir(messages.sparkSession)
    nodes = messages.select("tree", "node", "parent")
    parents = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"), F.col("parent").alias("next"))
    in_tree = F.col("tree").eqNullSafe(F.col("t"))
    known = nodes.select(F.col("tree").alias("t"), F.col("node").alias("n"))
    jumps = (parents.join(known.toDF("tree", "found"), in_tree & (F.col("next") == F.col("found")))
             .select("t", "n", "next").checkpoint())
    paths = (nodes.join(parents, in_tree & (F.col("node") == F.col("next")), "left_anti")
             .select("tree", F.col("node").alias("leaf"), "node", F.lit(0).cast("long").alias("above"))).checkpoint()
    reach, most = 1, nodes.count()
    while not jumps.isEmpty():
        if reach > most:
            raise ValueError("messages reply to each other in a circle")
        further = (paths.join(jumps, in_tree & (F.col("node") == F.col("n")))
                   .select("tree", "leaf", F.col("next").alias("node"), (F.col("above") + reach).alias("above")))
        paths = paths.union(further).checkpoint()
        again = jumps.toDF("tree", "node", "to")
        jumps = again.join(jumps, in_tree & (F.col("to") == F.col("n"))).select(
            F.col("tree").alias("t"), F.col("node").alias("n"), "next").checkpoint()
        reach *= 2
    return paths


def format_trees(messages: DataFrame, best: int = 1, learn_from: str = "assistant") -> DataFrame:
    """The ``best`` branches of each tree by mean score, as ``tree``, ``leaf``, ``rank``, ``formatted`` and ``loss``.

    ``messages`` has ``tree``, ``node``, ``parent``, ``role``, ``text`` and ``score``.
    ``loss`` lists start (from 0) and length, in characters, of the texts of role
    ``learn_from``. Null texts and roles count as empty, null scores as 0; ties go to
    the smaller leaf. Other columns are ignored.
    """
    m = messages.select("tree", "node", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")],
                        F.coalesce("score", F.lit(0.0)).alias("score")).alias("m")
    placed = branches(messages).alias("p").join(
        m, F.col("p.tree").eqNullSafe(F.col("m.tree")) & (F.col("p.node") == F.col("m.node")))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("mean"), "leaf"))
    chosen = (placed.groupBy("p.tree", "leaf").agg(F.avg("score").alias("mean")).withColumn("rank", rank)
              .where(F.col("rank") <= best).toDF("t", "l", "mean", "rank"))
    turns = (placed.join(chosen, F.col("p.tree").eqNullSafe(F.col("t")) & (F.col("leaf") == F.col("l")))
             .groupBy("p.tree", "leaf", "rank")
             .agg(F.sort_array(F.collect_list(F.struct((-F.col("above")).alias("at"), "role", "text"))).alias("turns")))
    head = lambda t: F.concat(F.lit(START), F.replace(escaped(t.role), F.lit("\n"), F.lit("<|nl|>")), F.lit("\n"))
    written = turns.withColumn("parts", F.transform("turns", lambda t: F.struct(
        (t.role == learn_from).alias("learn"), head(t).alias("head"), escaped(t.text).alias("text"))))
    tail = END + "\n"
    step = lambda p: F.char_length(p.head) + F.char_length(p.text) + len(tail)
    spans = F.aggregate(
        "parts", F.struct(F.lit(0).alias("end"), F.array().cast("array<struct<start:int,length:int>>").alias("spans")),
        lambda done, p: F.struct((done.end + step(p)).alias("end"), F.when(p.learn, F.array_append(
            done.spans, F.struct((done.end + F.char_length(p.head)).alias("start"), F.char_length(p.text).alias("length"))
        )).otherwise(done.spans).alias("spans")), lambda done: done.spans)
    formatted = F.array_join(F.transform("parts", lambda p: F.concat(p.head, p.text, F.lit(tail))), "")
    return written.select("tree", "leaf", "rank", formatted.alias("formatted"), spans.alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of role and text."""
    pieces = F.slice(F.split(formatted, r"<\|im_start\|>"), 2, 1_000_000_000)
    role = lambda p: F.substring_index(p, "\n", 1)
    body = lambda p: F.substr(p, F.char_length(role(p)) + 2,
                              F.char_length(p) - F.char_length(role(p)) - F.lit(len(END) + 2))
    return F.transform(pieces, lambda p: F.struct(
        unescaped(F.replace(role(p), F.lit("<|nl|>"), F.lit("\n"))).alias("role"), unescaped(body(p)).alias("text")))


def read_loss(formatted: Column, loss: Column) -> Column:
    """The texts under the loss mask, as they were before formatting."""
    return F.transform(loss, lambda s: unescaped(F.substr(formatted, s.start + 1, s.length)))


def trees_of_conversations(conversations: DataFrame) -> DataFrame:
    """Each conversation as a tree with one branch: every turn replies to the one before it.

    Turns that share a number follow each other by role and text.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    node = F.row_number().over(order)
    return conversations.select(F.col("conv_id").alias("tree"), node.alias("node"),
                                F.when(node > 1, node - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format all conversations and digest what reading them back gives."""
    done = format_trees(trees_of_conversations(conversations))
    turns = done.withColumn("turns", read_turns(F.col("formatted"))).withColumn(
        "learned", F.array_join(read_loss(F.col("formatted"), F.col("loss")), ""))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return turns.select(
        F.col("tree").alias("conv_id"), F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said.cast("binary"), 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"))
