"""Chat formatting that is proven to read back as the turns it was made from.

A turn is written as ``<|turn|>role<|text|>text<|end|>``.  The parser cuts the
result at every control string, so a turn whose own words contain one reads
back wrong.  Each turn is therefore rendered plainly, parsed again and compared
with its source; where they differ, the control strings inside it are escaped
(a backslash after the first character, one more if some are there already)
and the comparison is made again.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .common import let


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings of the format, and further ones that texts may not hold bare.

    Each starts with ``<`` or ``[`` and has none of these, nor a backslash, later on.
    """

    turn: str = "<|turn|>"
    text: str = "<|text|>"
    end: str = "<|end|>"
    reserved: tuple[str, ...] = ("<s>", "</s>", "[INST]", "[/INST]", "<|endoftext|>")
    learned_roles: tuple[str, ...] = ("assistant",)

    def __post_init__(self):
        for control in self.controls:
            if not re.fullmatch(r"[<\[][^<\[\\]+", control):
                raise ValueError(f"control string {control!r} can't be escaped")

    @property
    def controls(self) -> tuple[str, ...]:
        return (self.turn, self.text, self.end, *self.reserved)

    @property
    def pattern(self) -> str:
        return "|".join(re.escape(c) for c in self.controls)

    @property
    def _tails(self) -> str:
        return "|".join(re.escape(c[1:]) for c in self.controls)

    def escape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([<\[])(\\*)({self._tails})", r"$1\\$2$3")

    def unescape(self, text: Column) -> Column:
        return F.regexp_replace(text, rf"([<\[])\\(\\*)({self._tails})", r"$1$2$3")


def parse_chat(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """The turns in a formatted text, as an array of structs (role, text)."""
    def turns(pieces: Column) -> Column:
        # Cut at each control string, a turn leaves three pieces: nothing, its role and its text.
        count = F.floor((F.size(pieces) - 1) / 3).cast("int")
        return F.when(count < 1, F.array().cast("array<struct<role:string,text:string>>")).otherwise(
            F.transform(F.sequence(F.lit(0), F.greatest(count, F.lit(1)) - 1), lambda i: F.struct(
                template.unescape(F.get(pieces, 3 * i + 1)).alias("role"),
                template.unescape(F.get(pieces, 3 * i + 2)).alias("text"))))
    return let(F.split(formatted, template.pattern, -1), turns)


def format_chats(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """One row per ``conv_id``: ``formatted`` and its ``segments``.

    ``turns`` has conv_id, turn, role and text.  ``segments`` is an array of
    structs (text, loss) that add up to ``formatted``; ``loss`` marks what a
    model learns from, the texts of the template's learned roles.

    Null roles and texts count as empty.  Turns follow their number, null ones
    first; turns of one number follow their role, then their text, and repeated
    rows stay.  Rows with a null conv_id form one conversation.  Other columns
    are ignored.  An empty table gives an empty result.  A conversation becomes
    one value, so it has to fit Spark's limit of 2 GB for a string.
    """
    source = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                          F.coalesce("text", F.lit("")).alias("text"))

    def reads_back(role: Column, text: Column) -> Column:
        whole = F.concat(F.lit(template.turn), role, F.lit(template.text), text, F.lit(template.end))
        return parse_chat(whole, template) == F.array(F.struct("role", "text"))

    escaped = template.escape(F.col("role")), template.escape(F.col("text"))
    written = source.withColumn(
        "written",
        F.when(reads_back(F.col("role"), F.col("text")), F.struct("role", "text"))
        .when(reads_back(*escaped), F.struct(escaped[0].alias("role"), escaped[1].alias("text")))
        .otherwise(F.raise_error(F.lit("a turn doesn't read back as it was written"))
                   .cast("struct<role:string,text:string>")))
    ordered = written.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn", "role", "text", "written"))).alias("turns"))
    segments = F.flatten(F.transform("turns", lambda t: F.array(
        F.struct(F.concat(F.lit(template.turn), t["written"]["role"], F.lit(template.text)).alias("text"),
                 F.lit(False).alias("loss")),
        F.struct(t["written"]["text"].alias("text"), t["role"].isin(*template.learned_roles).alias("loss")),
        F.struct(F.lit(template.end).alias("text"), F.lit(False).alias("loss")))))
    return ordered.select("conv_id", segments.alias("segments")).select(
        "conv_id", F.array_join(F.transform("segments", lambda s: s["text"]), "").alias("formatted"), "segments")


def chat_digests(turns: DataFrame, template: ChatTemplate = ChatTemplate()) -> DataFrame:
    """What each formatted conversation holds, read back from the formatted text.

    Gives conv_id, n_turns, turns_sha256 (of role, line end, text, line end for
    each turn), loss_chars and loss_sha256 (of the unescaped texts under the
    loss mask, in order) and formatted_chars.
    """
    loss = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]),
                                    lambda s: template.unescape(s["text"])), "")
    read = format_chats(turns, template).select(
        "conv_id", parse_chat(F.col("formatted"), template).alias("turns"), loss.alias("loss"),
        F.length("formatted").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines.cast("binary"), 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
        F.sha2(F.col("loss").cast("binary"), 256).alias("loss_sha256"), "formatted_chars")
