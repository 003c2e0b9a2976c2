"""Logged chats without the snapshots that longer logs already hold, rendered for training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK = 256
TARGET_ROLE = "assistant"


def _hashes(*columns: str) -> list[Column]:
    """Two independent 64-bit hashes; a missing value differs from an empty one."""
    parts = [p for c in columns for p in (F.col(c).isNull(), F.col(c))]
    return [F.xxhash64(F.lit(seed), *parts) for seed in (1, 2)]


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids (conv_id) of conversations that are no snapshot of a longer one.

    The hashes of a conversation's turns are combined by XOR, so the hash of each
    prefix is a running value. A conversation whose hash equals that of another's
    proper prefix goes; of equal conversations, the smallest id stays. Running
    values are taken within blocks of turn numbers and over the blocks' totals,
    so one huge conversation spreads over many tasks.
    """
    h1, h2 = _hashes("turn", "role", "text")
    rows = turns.select("conv_id", "turn", F.coalesce(F.floor(F.col("turn") / BLOCK), F.lit(-1)).alias("block"),
                        h1.alias("a"), h2.alias("b"))
    state = [F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"), F.sum("n").alias("n")]
    each = rows.withColumn("n", F.lit(1)).groupBy("conv_id", "block", "turn").agg(*state)
    blocks = each.groupBy("conv_id", "block").agg(*state, F.max(F.coalesce("turn", F.lit(-1))).alias("last"))
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    before = blocks.select(
        "conv_id", "block", F.max("last").over(Window.partitionBy("conv_id")).alias("last"),
        *[F.coalesce(f(c).over(earlier), F.lit(0)).alias(f"{c}0") for f, c in ((F.bit_xor, "a"), (F.bit_xor, "b"), (F.sum, "n"))])
    so_far = Window.partitionBy("conv_id", "block").orderBy("turn").rowsBetween(Window.unboundedPreceding, 0)
    prefixes = each.join(before, ["conv_id", "block"]).select(
        "turn", "last", F.bit_xor("a").over(so_far).bitwiseXOR(F.col("a0")).alias("a"),
        F.bit_xor("b").over(so_far).bitwiseXOR(F.col("b0")).alias("b"), (F.sum("n").over(so_far) + F.col("n0")).alias("n"))
    whole = blocks.groupBy("conv_id").agg(*state).groupBy("a", "b", "n").agg(F.min("conv_id").alias("conv_id"))
    proper = prefixes.where(F.coalesce("turn", F.lit(-1)) < F.col("last")).select("a", "b", "n").distinct()
    return whole.join(proper, ["a", "b", "n"], "left_anti").select("conv_id")


def format_chats(conversations: DataFrame, target_role: str = TARGET_ROLE) -> DataFrame:
    """Training text of the maximal conversations in ``conversations`` (conv_id, turn, role, text).

    Returns one row per turn: conv_id, turn, role, rendered (``<|role|>``, the
    text and ``<|end|>`` on lines of their own) and is_target, true for the turns
    a model learns to write. The rendered turns of a conversation, in order of
    turn, are its text; they stay separate rows because a conversation can be
    longer than one task can hold.

    Rows repeated in full count once. Turns are compared with their numbers. A
    null turn number comes first, a null role is rendered as ``unknown``, a null
    text as empty. ``<|`` inside texts and roles gets a space, so that no text
    can pose as a marker. Rows without conv_id are left out.
    """
    turns = conversations.where("conv_id is not null").select("conv_id", "turn", "role", "text").distinct()
    plain = [F.replace(F.coalesce(c, F.lit(missing)), F.lit("<|"), F.lit("< |"))
             for c, missing in (("role", "unknown"), ("text", ""))]
    return turns.join(maximal_conversations(turns), "conv_id", "left_semi").select(
        "conv_id", "turn", "role",
        F.concat(F.lit("<|"), plain[0], F.lit("|>\n"), plain[1], F.lit("\n<|end|>\n")).alias("rendered"),
        F.coalesce(F.col("role") == target_role, F.lit(False)).alias("is_target"))
