"""Chat formatting: every participant's view of a dialogue.

From one dialogue come as many training texts as it has participants. In each
of them one participant is the assistant, whose words are learned, and the
others are users with names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milepost.tables import load

CONTEXT_ROLES = ("system",)  # seen by everyone and spoken by no participant
TURNS_PER_PART = 128


def _safe(text: Column) -> Column:
    """Text that cannot be taken for the markers between turns."""
    return F.replace(F.coalesce(text, F.lit("")), F.lit("<|"), F.lit("< |"))


def rotate_perspectives(turns: DataFrame, turns_per_part: int = TURNS_PER_PART) -> DataFrame:
    """One row for each dialogue, participant and part: ``text`` and the ``learned`` spans in it.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored. A
    turn reads ``<|im_start|>HEADER\\nTEXT<|im_end|>\\n``, where the header is
    ``assistant`` for the participant whose view it is, ``user name=NAME`` for
    the others and the role itself for context. ``learned`` holds the start and
    end, in characters, of what the assistant says, its end marker included.

    Turns come in order of ``turn`` (null first), then role and text; repeated
    rows stay repeated. A null role is the participant ``unknown``, a null text
    is empty, rows with null ``conv_id`` form one dialogue. A dialogue of
    context turns alone has no view. Turns numbered past ``turns_per_part``
    continue in the next ``part``, so a long dialogue becomes several rows, each
    of which has every participant's view. A part begins with the context turns
    of all earlier parts, so that what was laid down there still stands before
    the words to learn; ``n_turns`` counts them too.
    """
    role = F.coalesce(F.col("role"), F.lit("unknown"))
    rows = turns.select("conv_id", F.floor(F.coalesce("turn", F.lit(0)) / turns_per_part).alias("part"),
                        F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text")).alias("said"))
    context = rows.where(F.col("said.role").isin(*CONTEXT_ROLES)).select(F.col("conv_id").alias("of"), F.col("part").alias("spoken"), "said")
    repeated = (rows.select("conv_id", "part").distinct().join(context, F.col("conv_id").eqNullSafe(F.col("of")) & (F.col("part") > F.col("spoken")))
                .select("conv_id", "part", "said"))
    parts = rows.union(repeated).groupBy("conv_id", "part").agg(F.array_sort(F.collect_list("said")).alias("said"))
    who = rows.where(~F.col("said.role").isin(*CONTEXT_ROLES)).select(F.col("conv_id").alias("of"), F.col("said.role").alias("speaker")).distinct()
    views = parts.join(who, F.col("conv_id").eqNullSafe(F.col("of")))

    def opening(t: Column) -> Column:
        name = F.regexp_replace(_safe(t["role"]), r"\s+", "_")
        return F.concat(F.lit("<|im_start|>"), F.when(t["role"] == F.col("speaker"), "assistant").when(t["role"].isin(*CONTEXT_ROLES), name)
                        .otherwise(F.concat(F.lit("user name="), name)), F.lit("\n"))

    shown = F.transform("said", lambda t: F.struct(opening(t).alias("opening"), F.concat(_safe(t["text"]), F.lit("<|im_end|>")).alias("words"),
                                                   (t["role"] == F.col("speaker")).alias("own")))
    views = views.withColumn("shown", shown)
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(so_far: Column, t: Column) -> Column:
        start = so_far["at"] + F.length(t["opening"])
        end = start + F.length(t["words"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct((end + 1).alias("at"), F.when(t["own"], F.concat(so_far["spans"], span)).otherwise(so_far["spans"]).alias("spans"))

    return views.select(
        "conv_id", "speaker", F.col("part").cast("int").alias("part"), F.size("said").alias("n_turns"),
        F.array_join(F.transform("shown", lambda t: F.concat(t["opening"], t["words"], F.lit("\n"))), "").alias("text"),
        F.aggregate("shown", nothing, add, lambda x: x["spans"]).alias("learned"))


def participant_views(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every participant's view of every conversation, with the spans to learn."""
    return rotate_perspectives(load(spark, tables_dir, "conversations"))
