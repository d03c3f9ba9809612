"""Conversations as training texts, formatted with Spark expressions only.

A message is ``### role: `` and its texts, each closed by ``</turn>``; turns of
the same role in a row share one header.  A backslash breaks these marks where
a role or text contains them, so the format can be read back exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HEADER, NAME_END, TURN_END = "### ", ": ", "</turn>"
TRAINED_ROLE = "assistant"


def _escaped(text: Column) -> Column:
    """A text in which no header and no turn end can be found."""
    text = F.replace(text, F.lit("\\"), F.lit("\\\\"))
    text = F.replace(text, F.lit("##"), F.lit("#\\#"))
    return F.replace(text, F.lit(TURN_END), F.lit("<\\/turn>"))


def unescaped(text: Column) -> Column:
    """The text as it was before escaping."""
    return F.regexp_replace(text, r"(?s)\\(.)", "$1")


def _header(role: Column) -> Column:
    name = F.replace(_escaped(role), F.lit(NAME_END), F.lit(":\\ "))
    return F.concat(F.lit(HEADER), name, F.lit(NAME_END))


def format_conversations(turns: DataFrame) -> DataFrame:
    """(conv_id, segments): each conversation as text segments in order.

    ``turns`` has conv_id, turn, role and text.  Turns are sorted by turn, then
    role and text, nulls first; null roles and texts count as empty, repeated
    rows stay.  A segment is a struct of ``text`` and ``trained``, which is true
    for the texts of the assistant and for nothing else; the formatted
    conversation is all segment texts in a row (``formatted``).  A conversation
    is one row, whatever its length; all steps are linear in its turns.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    sorted_turns = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    # Positions where the role changes, each with the position of the next change.
    roles = F.col("turns.role")
    pairs = F.arrays_zip(roles.alias("now"), F.concat(
        F.array(F.lit(None).cast("string")), roles).alias("before"))
    starts = F.filter(F.transform(pairs, lambda p, i: F.when(
        p["now"].isNotNull() & ~p["now"].eqNullSafe(p["before"]), i + 1)), lambda i: i.isNotNull())
    merged = (sorted_turns.withColumn("starts", starts)
              .withColumn("ends", F.concat(F.slice("starts", F.lit(2), F.size("starts")),
                                           F.array(F.size("turns") + 1)))
              .withColumn("spans", F.arrays_zip("starts", "ends")))
    messages = F.transform("spans", lambda s: F.slice("turns", s["starts"], s["ends"] - s["starts"]))

    def segment(text: Column, trained: Column) -> Column:
        return F.struct(text.alias("text"), trained.alias("trained"))

    def laid_out(message: Column) -> Column:
        role = message[0]["role"]
        texts = F.transform(message, lambda t: F.array(
            segment(_escaped(t["text"]), role == TRAINED_ROLE),
            segment(F.lit(TURN_END), F.lit(False))))
        return F.concat(F.array(segment(_header(role), F.lit(False))), F.flatten(texts))

    return merged.select("conv_id", F.flatten(F.transform(messages, laid_out)).alias("segments"))


def formatted(segments: Column) -> Column:
    """The text of a formatted conversation."""
    return F.array_join(segments["text"], "")


def trained_text(segments: Column) -> Column:
    """All text that the loss covers, as it was before formatting."""
    return unescaped(F.array_join(F.filter(segments, lambda s: s["trained"])["text"], ""))


def read_turns(text: Column) -> Column:
    """The (role, text) turns of a formatted conversation."""
    def turns(message: Column) -> Column:
        name = F.substring_index(message, NAME_END, 1)
        texts = F.split(F.substr(message, F.length(name) + len(NAME_END) + 1), TURN_END)
        return F.transform(F.slice(texts, 1, F.size(texts) - 1),
                           lambda t: F.struct(unescaped(name).alias("role"), unescaped(t).alias("text")))

    messages = F.split(text, HEADER)
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Turns and trained text of every formatted conversation, read back and hashed."""
    texts = format_conversations(turns).select(
        "conv_id", formatted(F.col("segments")).alias("text"),
        trained_text(F.col("segments")).alias("trained"))
    read = texts.withColumn("turns", read_turns(F.col("text")))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"),
        F.sha2("trained", 256).alias("loss_sha256"),
        F.length("text").cast("bigint").alias("formatted_chars"))
