"""Conversations as one training text each, with the parts that a model is trained on.

Built from Spark expressions only.  A turn opens with its role; neighbouring
turns of the same role share one opening and are set apart by a mark, so the
original turns can be read back:

    <|turn|>user<|text|>first message<|part|>second message<|end|>

Every control string starts with ``<|``.  Inside roles and texts backslashes are
doubled and ``<|`` becomes ``<\\|``, so no text can open a turn of its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>\n"
#: The role whose texts are trained on.
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Text without control strings; NULL becomes empty."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.replace(doubled, F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"\\([\\|])", "$1")


def format_conversations(turns: DataFrame, conv_id: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``pieces``.

    ``formatted`` is the concatenation of the pieces' texts; a piece with
    ``trained`` true is one assistant text, all others are context and marks.
    Rows are ordered by turn, those of equal turn by role and text.  NULL roles
    and texts count as empty; rows of a NULL id form one conversation.
    """
    said = F.struct(F.col(turn).alias("turn"), F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))
    ordered = turns.groupBy(F.col(conv_id).alias("conv_id")).agg(F.sort_array(F.collect_list(said)).alias("turns"))

    def pieces(t: Column, i: Column) -> Column:
        follows = (i > 0) & (F.get("turns.role", i - 1) == t["role"])
        opening = F.when(follows, F.lit(PART)).otherwise(F.concat(F.lit(TURN), escape(t["role"]), F.lit(TEXT)))
        closes = F.coalesce(F.get("turns.role", i + 1) != t["role"], F.lit(True))
        piece = lambda body, trained: F.struct(body.alias("text"), trained.alias("trained"))
        return F.array(
            piece(opening, F.lit(False)),
            piece(escape(t["text"]), t["role"] == TRAINED_ROLE),
            piece(F.when(closes, F.lit(END)).otherwise(F.lit("")), F.lit(False)),
        )

    built = ordered.select("conv_id", F.flatten(F.transform("turns", pieces)).alias("pieces"))
    return built.select(F.col("conv_id").alias(conv_id), F.array_join("pieces.text", "").alias("formatted"), "pieces")


def read_turns(formatted: str | Column) -> Column:
    """The original turns of a formatted conversation, an array of ``role`` and ``text``."""
    column = F.col(formatted) if isinstance(formatted, str) else formatted
    blocks = F.split(column, r"<\|turn\|>")

    def turns(block: Column) -> Column:
        halves = F.split(block, r"<\|text\|>")
        texts = F.split(F.substring(halves[1], F.lit(1), F.length(halves[1]) - len(END)), r"<\|part\|>")
        return F.transform(texts, lambda t: F.struct(unescape(halves[0]).alias("role"), unescape(t).alias("text")))

    return F.flatten(F.transform(F.slice(blocks, F.lit(2), F.size(blocks)), turns))


def trained_text(pieces: str = "pieces") -> Column:
    """All text that the loss covers, as it was written."""
    return F.array_join(F.transform(F.filter(pieces, lambda p: p["trained"]), lambda p: unescape(p["text"])), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations (``conv_id``, ``turn``, ``role``, ``text``) and digest what can be read back from them."""
    read = format_conversations(turns, "conv_id", "turn", "role", "text").select(
        "conv_id", read_turns("formatted").alias("turns"), trained_text().alias("loss"), F.length("formatted").cast("long").alias("formatted_chars")
    )
    written = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(written, 256).alias("turns_sha256"),
        F.length("loss").cast("long").alias("loss_chars"),
        F.sha2("loss", 256).alias("loss_sha256"),
        "formatted_chars",
    )
