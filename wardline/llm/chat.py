"""Training dialogues from every participant's point of view.

A conversation is rendered once per participant: their turns are the assistant's and are
trained on, everybody else is a user with a name and is masked. The result has a row per
participant and turn, so a dialogue may have any number of either.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.text import text_or_empty

NARRATOR = "system"


def rotate_perspectives(conversations: DataFrame) -> DataFrame:
    """Render every turn of a dialogue once for each participant.

    Returns ``conv_id``, ``speaker`` (whose view it is), ``turn``, ``said_by``, ``text`` and
    ``mask``, a list of (``chars``, ``trained``) runs that cover the text from its start. The rows
    of one speaker, sorted by turn (null last), said_by and text, are the whole dialogue. Turns of
    ``system`` belong to nobody and stay system turns. A repeated row counts once; a null role
    speaks as ``unknown``, a null text is empty. A row without conv_id is a dialogue of its own.
    Dialogues with only system turns have no participant and give no row, and so do empty tables.
    ``<|`` inside a text or name is written ``< |``, so that it can't pass for a mark. Other
    input columns are ignored.
    """

    def plain(text: Column) -> Column:
        return F.replace(text_or_empty(text), F.lit("<|"), F.lit("< |"))

    alone = F.col("conv_id").isNull()
    dialogue = F.struct(alone, F.when(alone, F.xxhash64("turn", "role", "text")).otherwise(F.col("conv_id")))
    turns = conversations.select(
        dialogue.alias("dialogue"), "conv_id", "turn",
        plain(F.coalesce("role", F.lit("unknown"))).alias("said_by"), plain(F.col("text")).alias("body"),
    ).distinct()
    speakers = turns.filter(F.col("said_by") != NARRATOR).select("dialogue", F.col("said_by").alias("speaker")).distinct()
    own = F.col("said_by") == F.col("speaker")
    role = F.when(own, "assistant").when(F.col("said_by") == NARRATOR, NARRATOR).otherwise(F.concat(F.lit("user "), "said_by"))
    rendered = turns.join(speakers, "dialogue").select(
        "conv_id", "speaker", "turn", "said_by", own.alias("own"),
        F.concat(F.lit("<|"), role, F.lit("|>\n")).alias("head"), F.concat("body", F.lit("<|end|>\n")).alias("said"),
    )
    runs = F.array(
        F.struct(F.length("head").alias("chars"), F.lit(False).alias("trained")),
        F.struct(F.length("said").alias("chars"), F.col("own").alias("trained")),
    )
    return rendered.select("conv_id", "speaker", "turn", "said_by", F.concat("head", "said").alias("text"), runs.alias("mask"))


def dialogue_perspectives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every conversation as a training dialogue for each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{data_dir}/conversations.parquet"))
