"""Chat logs as training texts, one per conversation however often it was logged."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def chat_texts(conversations: DataFrame) -> DataFrame:
    """Render every maximal conversation: ``conv_id, n_turns, n_logged, text``.

    A system that logs a conversation after every turn leaves snapshots, each a
    beginning of a longer one. A running hash over the turns names every
    beginning; conversations whose whole is a beginning of a longer one are
    dropped, and of equal ones the smallest ``conv_id`` stays (``n_logged``
    tells how many there were).

    Each turn becomes ``<|im_start|>role``, a line break, its text and
    ``<|im_end|>``; such marks inside a role or text lose their bars. Turns stand in
    order of ``turn``, then role and text, so ties and repeated rows have a
    fixed place. A null role reads as ``user``, a null text as empty. Rows
    without a ``conv_id`` belong to no known conversation and are left out. An
    empty table gives an empty result.
    """
    turns = conversations.select(
        F.col("conv_id").cast("long"),
        F.col("turn").cast("long"),
        F.coalesce(F.col("role").cast("string"), F.lit("user")).alias("role"),
        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
    ).where("conv_id IS NOT NULL")
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    # Each turn's hash includes its place, so the exclusive or of all so far names the beginning in that order.
    placed = turns.withColumn("place", F.row_number().over(order))
    so_far = Window.partitionBy("conv_id").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("conv_id")
    rolling = placed.select(
        "conv_id",
        "place",
        F.bit_xor(F.xxhash64("place", "role", "text")).over(so_far).alias("low"),
        F.bit_xor(F.xxhash64(F.lit("second"), "place", "role", "text")).over(so_far).alias("high"),
        F.count("*").over(whole).alias("n_turns"),
    )
    beginnings = rolling.where("place < n_turns").select("place", "low", "high").distinct()
    logged = rolling.where("place = n_turns").groupBy("place", "low", "high")
    logged = logged.agg(F.min("conv_id").alias("kept"), F.count("*").alias("n_logged"))
    maximal = logged.join(beginnings, ["place", "low", "high"], "left_anti").select("kept", "n_logged")

    role, said = (F.regexp_replace(part, r"<\|(im_start|im_end)\|>", "<$1>") for part in ("role", "text"))
    line = F.concat(F.lit("<|im_start|>"), role, F.lit("\n"), said, F.lit("<|im_end|>"))
    rendered = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("place", line.alias("line")))).alias("lines"))
    return rendered.join(maximal, F.col("conv_id") == F.col("kept")).select(
        "conv_id", F.size("lines").alias("n_turns"), "n_logged", F.array_join("lines.line", "\n").alias("text")
    )
