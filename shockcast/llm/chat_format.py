"""Chat conversations, logged after every turn, rendered as training text.

A chat service that logs the whole conversation after each turn leaves many
snapshots of one conversation, each a prefix of the next. Only the longest is
worth training on. Hashes of every turn prefix find the snapshots: a conversation
whose full hash is a proper prefix hash of another one is dropped, and of equal
conversations the one with the smallest id stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def turn_prefixes(turns: DataFrame) -> DataFrame:
    """Rolling hash after each turn: conv_id, length, n_turns, h1, h2.

    Two independent 64-bit hashes of (position, role, text) are combined by XOR, so the
    running value of the first k turns identifies them and their order.
    """
    hashed = turns.select(
        "conv_id", "turn",
        F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("a"),
        F.xxhash64("text", F.lit("turn"), "role", F.length("text")).alias("b")).distinct()
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "a", "b")
    placed = hashed.withColumn("length", F.row_number().over(order))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return placed.select(
        "conv_id", "length",
        F.expr("bit_xor(xxhash64(length, a, b))").over(upto).alias("h1"),
        F.expr("bit_xor(xxhash64(b, length, a))").over(upto).alias("h2"),
        F.count(F.lit(1)).over(Window.partitionBy("conv_id")).alias("n_turns"))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """conv_id, n_turns and n_copies of the conversations that prefix no other one.

    ``n_copies`` counts the conversations with exactly the same turns, itself included.
    """
    prefixes = turn_prefixes(turns)
    whole = (prefixes.where(F.col("length") == F.col("n_turns"))
             .groupBy("n_turns", "h1", "h2")
             .agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_copies")))
    longer = (prefixes.where(F.col("length") < F.col("n_turns"))
              .select(F.col("length").cast("long").alias("n_turns"), "h1", "h2").distinct())
    return whole.join(longer, ["n_turns", "h1", "h2"], "left_anti").select("conv_id", "n_turns", "n_copies")


def escaped(text: Column) -> Column:
    """Text in which ``<|`` can't begin a mark: it becomes ``<\\|``, and ``<\\|`` gets one more backslash, so
    that taking one away gives the text back."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def render_conversations(turns: DataFrame) -> DataFrame:
    """One training text per maximal conversation: conv_id, n_turns, n_copies, text.

    A turn becomes ``<|role|>``, a newline, its text and ``<|end|>``; turns follow in order of
    ``turn``, split by newlines. Repeated rows count once. Turns with the same number are both
    kept, in a fixed order. A null role renders as ``unknown``, a null text as empty, and a null
    turn number goes last. Rows without a conv_id belong to no conversation and are left out.
    Marks inside a text are escaped, so no text can pass for a turn of its own. An empty table gives
    an empty result; columns other than the four are ignored.
    """
    turns = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull())
    kept = maximal_conversations(turns)
    turn = F.struct(F.col("turn").isNull().alias("late"), "turn",
                    F.xxhash64(F.col("role").isNull(), "role", F.col("text").isNull(), "text").alias("a"),
                    F.concat(F.lit("<|"), escaped(F.coalesce("role", F.lit("unknown"))), F.lit("|>\n"),
                             escaped(F.coalesce("text", F.lit(""))), F.lit("<|end|>")).alias("shown"))
    texts = (turns.join(kept.select("conv_id"), "conv_id", "left_semi")
             .groupBy("conv_id")
             .agg(F.array_sort(F.collect_set(turn)).alias("turns"))
             .select("conv_id", F.array_join("turns.shown", "\n").alias("text")))
    return kept.join(texts, "conv_id").select("conv_id", "n_turns", "n_copies", "text")
