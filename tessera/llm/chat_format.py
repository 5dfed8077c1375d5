"""Chat formatting: conversations with typed content parts become training text.

Each message is a list of parts.  A text part is written out with control strings
escaped; an image, audio or document part becomes a placeholder, and its reference and
the number of tokens it expands to are recorded in order.  The text can be read back.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
ATTACHMENTS = ("image", "audio", "document")
PART_TYPE = "array<struct<kind:string,text:string,ref:string,tokens:int>>"


def escape(text: Column) -> Column:
    """``text`` with no control string left in it; ``unescape`` restores it exactly."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    """The original of an escaped text."""
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def _escape_role(role: Column) -> Column:
    return F.replace(escape(role), F.lit("\n"), F.lit("<\\n"))


def _unescape_role(role: Column) -> Column:
    return unescape(F.replace(role, F.lit("<\\n"), F.lit("\n")))


def text_part(text: Column) -> Column:
    """A message's plain text as its only content part."""
    return F.array(F.struct(
        F.lit("text").alias("kind"), text.alias("text"),
        F.lit(None).cast("string").alias("ref"), F.lit(None).cast("int").alias("tokens"),
    )).cast(PART_TYPE)


def _is_text(part: Column) -> Column:
    return F.coalesce(part["kind"], F.lit("text")) == "text"


def _flatten(part: Column) -> Column:
    """What one content part contributes to the message's text."""
    kind = F.when(part["kind"].isin(*ATTACHMENTS), part["kind"]).otherwise(ATTACHMENTS[-1])
    return F.when(_is_text(part), escape(F.coalesce(part["text"], F.lit("")))).otherwise(
        F.concat(F.lit("<|"), kind, F.lit("|>")))


def _body(parts: Column) -> Column:
    """A message's text: its parts one after another.

    A control string can also arise where two texts meet, so it is escaped there too, as if
    they had been one text.
    """
    told = F.filter(parts, lambda part: ~_is_text(part) | (F.length(part["text"]) > 0))

    def meets(part: Column, i: Column) -> Column:
        before = F.get(told, i - 1)
        across = _is_text(before) & _is_text(part) & before["text"].endswith("<") & part["text"].startswith("|")
        return F.concat(F.when((i > 0) & across, "\\").otherwise(""), _flatten(part))

    return F.array_join(F.transform(told, meets), "")


def format_conversations(messages: DataFrame, loss_roles: Sequence[str] = ("assistant",)) -> DataFrame:
    """One row per conversation: its formatted text, loss spans and attachments.

    ``messages`` holds conv_id, turn, role and ``parts``, an array of (kind, text, ref,
    tokens); other columns are ignored.  Returns conv_id, n_turns, formatted, loss_spans
    (array of start and length in code points, from 0: the contents written by a role of
    ``loss_roles``), attachments (array of turn_no, part_no, kind, ref, tokens in order)
    and attachment_tokens (their sum).

    Messages go by turn; null turns come first and ties are ordered by role and content,
    so the result does not depend on row order.  Repeated rows are repeated messages.
    Null texts, roles and part lists count as empty; a null kind is text, and an unknown
    kind is treated as a document.  An empty table gives an empty result.
    """
    parts = F.coalesce(F.col("parts").cast(PART_TYPE), F.array().cast(PART_TYPE))
    rows = messages.select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), parts.alias("parts"),
        _body(parts).alias("body"),
    )
    head = F.concat(F.lit(START), _escape_role(F.col("role")), F.lit("\n"))
    by_turn = Window.partitionBy("conv_id").orderBy("turn", "role", "body", F.to_json("parts"))
    size = F.length(head) + F.length("body") + F.lit(len(END))
    rows = rows.select(
        "conv_id", "role", "parts", "body", head.alias("head"),
        F.row_number().over(by_turn).alias("turn_no"),
        (F.sum(size).over(by_turn.rowsBetween(Window.unboundedPreceding, 0)) - size).alias("start"),
    )
    attached = F.filter(
        F.transform("parts", lambda part, i: F.struct(
            F.col("turn_no"), (i + 1).alias("part_no"), part["kind"].alias("kind"), part["ref"].alias("ref"),
            F.coalesce(part["tokens"], F.lit(0)).alias("tokens"), _is_text(part).alias("is_text"))),
        lambda a: ~a["is_text"])
    attached = F.transform(attached, lambda a: a.dropFields("is_text"))
    loss = F.when(F.col("role").isin(*loss_roles),
                  F.struct((F.col("start") + F.length("head")).alias("start"),
                           F.length("body").cast("long").alias("length")))
    whole = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct(
        "turn_no", F.concat("head", "body", F.lit(END)).alias("segment"), loss.alias("loss"),
        attached.alias("attached")))).alias("turns"))
    attachments = F.flatten(F.col("turns.attached"))
    return whole.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.array_join(F.col("turns.segment"), "").alias("formatted"),
        F.filter(F.col("turns.loss"), lambda s: s.isNotNull()).alias("loss_spans"),
        attachments.alias("attachments"),
        F.aggregate(attachments, F.lit(0).cast("long"), lambda n, a: n + a["tokens"]).alias("attachment_tokens"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text), unescaped."""
    def turn(segment: Column) -> Column:
        role = F.substring_index(segment, "\n", 1)
        text = F.substr(segment, F.length(role) + 2, F.length(segment) - F.length(role) - 1 - len(END))
        return F.struct(_unescape_role(role).alias("role"), unescape(text).alias("text"))

    segments = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.filter(segments, lambda s, i: i > 0), turn)


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substr(formatted, s["start"].cast("int") + 1, s["length"].cast("int")))), "")


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what reading the formatted conversations returns, to verify a format run.

    ``conversations`` holds conv_id, turn, role and text.  Returns conv_id, n_turns,
    turns_sha256, loss_chars, loss_sha256 and formatted_chars.
    """
    messages = conversations.select("conv_id", "turn", "role", text_part(F.col("text")).alias("parts"))
    read = format_conversations(messages).select(
        "conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"))
    told = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(told, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
