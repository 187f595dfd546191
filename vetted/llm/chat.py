r"""Format reply trees as conversations with a loss mask.

Messages point to the message they answer.  Self-joins of doubling reach enumerate
the path from the root to every leaf; a tree's paths are ranked by the sum of their
messages' scores, and each chosen path becomes one text:

    <|turn|>role<|text|>text<|end|>

Inside roles and texts, a backslash is written twice and ``<|`` as ``<\|``, so no
text can imitate a control string and every text can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def linear_replies(conversations: DataFrame) -> DataFrame:
    """Conversations by turn as reply trees of one branch: every row answers the one before.

    Rows with equal or null turns follow each other by role and text, nulls last.
    """
    order = Window.partitionBy("conv_id").orderBy(
        *[F.asc_nulls_last(c) for c in ("turn", "role", "text")])
    node = F.row_number().over(order)
    return conversations.select("conv_id", "role", "text", node.alias("node"),
                                F.when(node > 1, node - 1).alias("parent"), F.lit(0.0).alias("score"))


def format_conversations(messages: DataFrame, branches: int = 1, learn: str = "assistant") -> DataFrame:
    """``conv_id, branch, formatted, loss``: the best ``branches`` paths of every tree.

    ``messages`` needs ``conv_id, node, parent, role, text, score``; null roles and
    texts count as empty, and rows with a null ``conv_id`` form one conversation.  ``loss`` lists the stretches (start, length, in code
    points) of ``formatted`` to learn from: the texts of role ``learn``.  Equal
    scores go to the smaller leaf.  A conversation becomes one row, so it must fit
    one task's memory.
    """
    messages = messages.select(
        # A struct equals another one with the same null inside, so joins keep null ids.
        F.struct("conv_id").alias("conv_id"), F.col("node").cast("bigint").alias("node"), F.col("parent").cast("bigint").alias("parent"),
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"),
        F.coalesce("score", F.lit(0.0)).alias("score")).checkpoint()
    reach = messages.select("conv_id", "node", F.col("parent").alias("up"), F.array("node").alias("path"),
                            "score")
    while not reach.where("up IS NOT NULL").isEmpty():
        above = reach.select("conv_id", F.col("node").alias("up"), F.col("up").alias("next"),
                             F.col("path").alias("before"), F.col("score").alias("earlier"))
        # Paths that have reached the root stay as they are.
        longer = reach.where("up IS NOT NULL").join(above, ["conv_id", "up"], "left").select(
            "conv_id", "node", F.col("next").alias("up"),
            F.when(F.col("before").isNull(), F.col("path")).otherwise(F.concat("before", "path")).alias("path"),
            (F.col("score") + F.coalesce("earlier", F.lit(0.0))).alias("score"))
        reach = reach.where("up IS NULL").select(longer.columns).union(longer).checkpoint()
    answered = messages.where("parent IS NOT NULL").select("conv_id", F.col("parent").alias("node")).distinct()
    ranked = Window.partitionBy("conv_id").orderBy(F.desc("score"), "node")
    leaves = reach.join(answered, ["conv_id", "node"], "left_anti") \
        .withColumn("branch", F.row_number().over(ranked)).where(F.col("branch") <= branches)
    steps = leaves.select("conv_id", "branch", F.posexplode("path").alias("place", "node")) \
        .join(messages, ["conv_id", "node"])
    turns = steps.groupBy("conv_id", "branch").agg(F.sort_array(F.collect_list(
        F.struct("place", escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"),
                 (F.col("role") == learn).alias("learn")))).alias("turns"))
    written = F.transform("turns", lambda t: F.concat(F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END)))
    kind = "struct<at:int,spans:array<struct<start:int,length:int>>>"

    def add(state: Column, t: Column) -> Column:
        start = state["at"] + len(TURN + TEXT) + F.length(t["role"])
        span = F.array(F.struct(start.alias("start"), F.length(t["text"]).alias("length")))
        return F.struct((start + F.length(t["text"]) + len(END)).alias("at"),
                        F.when(t["learn"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    empty = F.from_json(F.lit('{"at": 0, "spans": []}'), kind)
    return turns.select("conv_id.conv_id", "branch", F.array_join(written, "").alias("formatted"),
                        F.aggregate("turns", empty, lambda s, t: add(s, t).cast(kind))["spans"].alias("loss"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text)."""
    turns = F.split(formatted, r"<\|end\|>")
    return F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: F.struct(
        unescape(F.substring_index(F.substring(t, len(TURN) + 1, 2**31 - 1), TEXT, 1)).alias("role"),
        unescape(F.substring_index(t, TEXT, -1)).alias("text")))


def read_learned(formatted: Column, loss: Column) -> Column:
    """All text under the loss mask, unescaped."""
    return F.array_join(F.transform(loss, lambda s: unescape(
        F.substring(formatted, s["start"] + 1, s["length"]))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Counts and hashes of every conversation, read back from its formatted text."""
    done = format_conversations(linear_replies(conversations))
    turns = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    read = done.select("conv_id", F.length("formatted").cast("bigint").alias("formatted_chars"),
                       read_turns(F.col("formatted")).alias("turns"),
                       read_learned(F.col("formatted"), F.col("loss")).alias("learned"))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
                       F.length("learned").cast("bigint").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")
