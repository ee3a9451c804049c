"""Turning logged conversations into training text.

Chat services log a conversation anew after every turn, so the log holds many
snapshots that begin a longer one. Only maximal conversations are worth keeping:

1. Each turn gets a rolling hash of the conversation up to it: the hashes of all
   turns so far, each with its place, combined by exclusive or.
2. A conversation whose last hash is an inner hash of another one is a prefix of
   that one. An anti-join takes these away; of identical conversations the smallest
   id stays.
3. What remains is rendered as text with role markers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from advertlake.llm.words import stored

#: Markers around a turn; the same strings inside a text are taken apart by a space.
TURN_START, TURN_END = "<|im_start|>", "<|im_end|>"


def _turn_hash(turn: Column, place: Column, seed: int) -> Column:
    values = [part for name in ("role", "text") for part in (turn[name].isNull(), F.coalesce(turn[name], F.lit("")))]
    return F.xxhash64(F.lit(seed), place, *values)


def conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns): each conversation's distinct turns in order of their
    number. Turns with equal numbers follow by role and text. Each different turn
    without a conv_id is a conversation of its own, with its smallest number."""
    turn = F.struct(F.col("turn").alias("number"), "role", "text")
    known = turns.where(F.col("conv_id").isNotNull()).groupBy("conv_id").agg(F.array_sort(F.collect_set(turn)).alias("turns"))
    single = turns.where(F.col("conv_id").isNull()).groupBy("role", "text").agg(F.min("turn").alias("turn"))
    return known.unionByName(single.select(F.lit(None).cast(turns.schema["conv_id"].dataType).alias("conv_id"), F.array(turn).alias("turns")))


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, turns) of the conversations in ``turns`` (conv_id, turn, role, text)
    that neither begin another one nor equal one with a smaller id.

    A repeated turn counts once. Null roles and texts are values of their own, and
    turns without a number come first. A turn without a conv_id is a conversation of
    its own with a null id, and goes if one with an id begins with it or equals it.
    Other columns are ignored; an empty table gives an empty table."""
    steps = F.transform("turns", lambda turn, place: F.struct(_turn_hash(turn, place, 1).alias("a"), _turn_hash(turn, place, 2).alias("b")))
    whole = conversations(turns).withColumn("steps", steps)
    ends = [F.aggregate(F.col("steps")[k], F.lit(0).cast("long"), lambda so_far, step: so_far.bitwiseXOR(step)).alias(k) for k in ("a", "b")]
    whole = stored(whole.select("*", *ends), "conversations")
    unique = whole.groupBy("a", "b").agg(F.min("conv_id").alias("conv_id"))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    inner = whole.where(F.size("steps") > 1).select("conv_id", F.posexplode(F.slice("steps", 1, F.size("steps") - 1)).alias("place", "step"))
    inner = inner.select(*(F.bit_xor(F.col("step")[k]).over(so_far).alias(k) for k in ("a", "b"))).distinct()
    kept = unique.join(inner, ["a", "b"], "left_anti").select(*(F.col(c).alias(f"kept_{c}") for c in ("a", "b", "conv_id")))
    same = (F.col("a") == F.col("kept_a")) & (F.col("b") == F.col("kept_b")) & F.col("conv_id").eqNullSafe(F.col("kept_conv_id"))
    return whole.join(kept, same, "left_semi").select("conv_id", "turns")


def render(turns: Column) -> Column:
    """The conversation as one text: each turn between markers, headed by its role."""
    def safe(text: Column) -> Column:
        return F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit(TURN_START), F.lit("<| im_start |>")), F.lit(TURN_END), F.lit("<| im_end |>"))
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(TURN_START), safe(F.coalesce(t["role"], F.lit("unknown"))), F.lit("\n"), safe(t["text"]), F.lit(TURN_END + "\n"))), "")


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, n_turns, text) of every maximal conversation."""
    return maximal_conversations(turns).select("conv_id", F.size("turns").alias("n_turns"), render(F.col("turns")).alias("text"))
