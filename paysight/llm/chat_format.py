"""Conversations as training text with a loss mask, from DataFrame functions only.

A conversation becomes one string. Adjacent turns of one role share a block; a separator
between their texts keeps them apart, so the turns can be read back. Strings that could pass
for control marks, of this template or of other common ones, are escaped inside texts by a
backslash after their first character. An escaped mark gets one more, so this is reversible.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, BETWEEN, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>\n"
#: What follows the first character of a control mark: <|...|>, <s>, </s>, [INST], [/INST], <<SYS>>, <</SYS>>.
MARK = r"(\||/?s>|/?INST\]|</?SYS>>)"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])(\\*)" + MARK, r"$1\\$2$3")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\(\\*)" + MARK, r"$1$2$3")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """(conv_id, pieces, formatted) for every conversation of turns (conv_id, turn, role, text).

    pieces is an array of (text, loss); joined, its texts are formatted. loss marks the texts
    of trained_role, and nothing else. Turns are ordered by turn, then role and text; repeated
    rows stay. A null role or text counts as empty, a null turn comes first, and all turns with
    a null conv_id form one conversation. Line breaks in a role become spaces. Other columns
    are ignored. A conversation is one string, so it has to fit in memory, as its text would.
    """
    role = F.translate(F.coalesce("role", F.lit("")), "\n", " ")
    turn = F.struct("turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    roles = F.transform("turns", lambda t: t["role"])
    ordered = ordered.withColumn("roles", roles).withColumn("n", F.size("turns"))
    # A block starts where the role changes.
    starts = F.filter(F.sequence(F.lit(0), F.col("n") - 1), lambda i: (i == 0) | (F.get("roles", i) != F.get("roles", i - 1)))
    blocks = ordered.withColumn("starts", starts)

    def piece(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    def block(start: Column, i: Column) -> Column:
        after = F.coalesce(F.get("starts", i + 1), F.col("n"))
        role, no = F.get("roles", start), F.lit(False)
        texts = F.flatten(
            F.transform(
                F.slice("turns", start + 1, after - start),
                lambda t: F.array(piece(F.lit(BETWEEN), no), piece(escape(t["text"]), role == trained_role)),
            )
        )
        head = F.array(piece(F.concat(F.lit(START), escape(role), F.lit("\n")), no))
        return F.concat(head, F.slice(texts, F.lit(2), F.size(texts) - 1), F.array(piece(F.lit(END), no)))

    pieces = blocks.select("conv_id", F.flatten(F.transform("starts", block)).alias("pieces"))
    return pieces.withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation again: an array of (role, text)."""

    def turns(block: Column) -> Column:
        role = unescape(F.substring_index(F.substring(block, len(START) + 1, 2**31 - 1), "\n", 1))
        body = F.substring(block, F.instr(block, "\n") + 1, F.char_length(block))
        return F.transform(F.split(body, r"<\|im_sep\|>"), lambda t: F.struct(role.alias("role"), unescape(t).alias("text")))

    # The last part, after the last end mark, is empty.
    blocks = F.split(formatted, r"<\|im_end\|>\n")
    return F.flatten(F.transform(F.slice(blocks, F.lit(1), F.size(blocks) - 1), turns))


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What a formatted conversation says, read back from it, as counts and digests.

    One row per conversation: conv_id, n_turns, turns_sha256 (of role, line break, text, line
    break for each turn), loss_chars and loss_sha256 (of all unescaped text under the loss
    mask, joined), formatted_chars.
    """
    read = formatted.withColumn("turns", read_turns(F.col("formatted")))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("pieces", lambda p: p["loss"]), lambda p: unescape(p["text"])), "")
    read = read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), said.alias("said"), learned.alias("learned"), "formatted")
    return read.select(
        "conv_id",
        "n_turns",
        F.sha2("said", 256).alias("turns_sha256"),
        F.char_length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.char_length("formatted").cast("long").alias("formatted_chars"),
    )
