"""Format conversations as training text, with typed content parts, a loss mask and reversible escapes.

A turn is written as ``<|im_start|>role``, a line end, its content and ``<|im_end|>`` with a line end. Its content
is a list of parts. A visitor writes text as it is and every attachment as a placeholder, and records the attachment's
reference and the number of tokens that will take the placeholder's place. Control strings begin with ``<|``; where a text
has one itself, a backslash goes between the two characters, and reading takes it out again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END, LINE_END = "<|im_start|>", "<|im_end|>", "<|line_end|>"
#: Tokens that stand for one unit of an attachment: an image tile, a second of audio, a document page.
TOKENS_PER_UNIT = {"image": 256, "audio": 25, "document": 512}
PART_TYPE = "struct<kind:string,text:string,reference:string,units:int>"


def text_parts(text: Column) -> Column:
    """The parts of a turn that is plain text."""
    none = F.lit(None)
    return F.array(F.struct(F.lit("text").alias("kind"), text.alias("text"), none.alias("reference"), none.alias("units")).cast(PART_TYPE))


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


def _write_part(part: Column) -> Column:
    """Visit one part: attachments become placeholders, anything else is text."""
    written = F.when(part["kind"].isin(*TOKENS_PER_UNIT), F.concat(F.lit("<|"), part["kind"], F.lit("|>")))
    return written.otherwise(escape(F.coalesce(part["text"], F.lit(""))))


def _attachment(part: Column) -> Column:
    per_unit = F.coalesce(*[F.when(part["kind"] == kind, F.lit(n)) for kind, n in TOKENS_PER_UNIT.items()])
    tokens = per_unit * F.greatest(F.coalesce(part["units"], F.lit(1)), F.lit(1))
    return F.struct(part["kind"].alias("kind"), part["reference"].alias("reference"), tokens.alias("tokens"))


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``conv_id, formatted, segments, attachments, attachment_tokens``, one row per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (:data:`PART_TYPE`, see
    :func:`text_parts`). Turns are put in order of ``turn``, equal ones by role and content, so repeated rows stay. Parts are joined by line
    ends. Null roles, texts and lists of parts count as empty. ``segments`` cuts ``formatted`` into stretches with
    ``loss`` true for the contents of ``trained_role``; ``attachments`` lists them in order of their placeholders.
    """
    parts = F.coalesce("parts", F.array().cast(f"array<{PART_TYPE}>"))
    attached = F.transform(F.filter(parts, lambda p: p["kind"].isin(*TOKENS_PER_UNIT)), _attachment)
    role = F.coalesce("role", F.lit(""))
    turn = F.struct(
        "turn", F.replace(escape(role), F.lit("\n"), F.lit(LINE_END)).alias("role"), F.array_join(F.transform(parts, _write_part), "\n").alias("content"),
        (role == trained_role).alias("loss"), attached.alias("attachments"),
    )
    whole = turns.select("conv_id", turn.alias("turn")).groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))

    def segments(t: Column) -> Column:
        fixed = lambda text: F.struct(text.alias("text"), F.lit(False).alias("loss"))  # a stretch that is never trained on
        return F.array(fixed(F.concat(F.lit(START), t["role"], F.lit("\n"))), F.struct(t["content"].alias("text"), t["loss"].alias("loss")), fixed(F.lit(f"{END}\n")))

    cut = whole.select("conv_id", F.flatten(F.transform("turns", segments)).alias("segments"), F.flatten(F.col("turns.attachments")).alias("attachments"))
    total = F.aggregate("attachments", F.lit(0).cast("bigint"), lambda n, a: n + a["tokens"])
    return cut.select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments", "attachments", total.alias("attachment_tokens"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of ``role`` and ``text``, unescaped."""

    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - len(END) - 2)
        return F.struct(unescape(F.replace(role, F.lit(LINE_END), F.lit("\n"))).alias("role"), unescape(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|im_start\|>"), lambda t: t != ""), read)


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format text-only turns (``conv_id, turn, role, text``) and describe what is read back.

    Returns ``conv_id``, the number of turns and a digest of them, the length and digest of the text
    under the loss mask, and the length of the formatted conversation.
    """
    chats = format_conversations(turns.select("conv_id", "turn", "role", text_parts(F.col("text")).alias("parts")))
    trained = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    chats = chats.select("conv_id", read_turns(F.col("formatted")).alias("turns"), trained.alias("trained"), F.length("formatted").cast("bigint").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return chats.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(lines, 256).alias("turns_sha256"),
        F.length("trained").cast("bigint").alias("loss_chars"), F.sha2("trained", 256).alias("loss_sha256"), "formatted_chars",
    )
