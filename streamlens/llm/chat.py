"""Chat formatting with Spark expressions alone.

A conversation becomes one string: ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and
a line break. Adjacent turns of one role share a block, with ``<|im_next|>`` between their texts. A
control string inside a text gets a backslash (``<|`` becomes ``<\\|``), which reading removes, so
any text survives. ``loss`` lists the spans of the assistant's texts, for training on those alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, BREAK = "<|im_start|>", "<|im_next|>", "<|im_end|>\n", "<|im_break|>"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def _unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _split(text: Column, mark: str) -> Column:
    return F.split(text, mark.replace("|", r"\|"))


def format_chats(
    rows: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn",
    role_col: str = "role", text_col: str = "text", trained_role: str = "assistant",
) -> DataFrame:
    """One row per conversation: its id, ``formatted`` and ``loss``.

    ``loss`` is an array of (start, length) in code points of ``formatted``, one for each turn of
    ``trained_role``. Turns follow their numbers; rows without one come first, and equal numbers are
    ordered by role and text. A missing text or role counts as empty, and repeated rows as turns
    of their own. A missing conversation id is a conversation. A conversation has to fit in a row.
    """
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.coalesce(role_col, F.lit("")).alias("role"),
        _escape(F.coalesce(text_col, F.lit(""))).alias("text"),
    )
    chats = rows.groupBy(F.col(conv_col).alias("conv")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def new_role(k: Column) -> Column:
        return (k == 1) | (F.get("turns", k - 1)["role"] != F.get("turns", k - 2)["role"])

    chats = chats.withColumn("starts", F.filter(F.sequence(F.lit(1), F.size("turns")), new_role)).withColumn(
        "blocks",
        F.transform(
            "starts",
            lambda at, k: F.slice(
                "turns", at, F.coalesce(F.get("starts", k + 1), F.size("turns") + 1) - at
            ),
        ),
    )

    def head(block: Column) -> Column:
        role = F.replace(_escape(F.get(block, F.lit(0))["role"]), F.lit("\n"), F.lit(BREAK))
        return F.concat(F.lit(START), role, F.lit("\n"))

    def written(block: Column) -> Column:
        texts = F.array_join(F.transform(block, lambda t: t["text"]), NEXT)
        return F.concat(head(block), texts, F.lit(END))

    spans = "array<struct<start:int,length:int>>"
    none = F.struct(F.lit(0).alias("at"), F.array().cast(spans).alias("spans"))

    def text_span(done: Column, turn: Column) -> Column:
        length = F.length(turn["text"])
        own = F.array(F.struct(done["at"].alias("start"), length.alias("length")))
        trained = turn["role"] == trained_role
        return F.struct(
            (done["at"] + length + len(NEXT)).alias("at"),
            F.when(trained, F.concat(done["spans"], own)).otherwise(done["spans"]).alias("spans"),
        )

    def block_spans(done: Column, block: Column) -> Column:
        begun = F.struct((done["at"] + F.length(head(block))).alias("at"), done["spans"].alias("spans"))
        after = F.aggregate(block, begun, text_span)
        return F.struct((after["at"] - len(NEXT) + len(END)).alias("at"), after["spans"].alias("spans"))

    return chats.select(
        F.col("conv").alias(conv_col),
        F.array_join(F.transform("blocks", written), "").alias("formatted"),
        F.aggregate("blocks", none, block_spans)["spans"].alias("loss"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, as an array of (role, text)."""
    blocks = F.filter(_split(formatted, END), lambda b: b != "")

    def turns(block: Column) -> Column:
        parts = F.split(F.substring(block, len(START) + 1, 2**31 - 1), "\n", 2)
        role = _unescape(F.replace(F.get(parts, F.lit(0)), F.lit(BREAK), F.lit("\n")))
        return F.transform(
            _split(F.get(parts, F.lit(1)), NEXT),
            lambda text: F.struct(role.alias("role"), _unescape(text).alias("text")),
        )

    return F.flatten(F.transform(blocks, turns))


def read_loss_text(formatted: Column, loss: Column) -> Column:
    """The text under the loss mask, without escapes and with nothing between its spans."""
    return F.array_join(
        F.transform(loss, lambda s: _unescape(F.substring(formatted, s["start"] + 1, s["length"]))), ""
    )


def chat_digests(chats: DataFrame, conv_col: str = "conv_id") -> DataFrame:
    """Digests of formatted conversations, read back from their strings and masks.

    ``turns_sha256`` covers role, line break, text and line break of each turn; ``loss_sha256``
    covers the text under the mask.
    """
    return (
        chats.withColumns(
            {"turns": read_turns(F.col("formatted")), "loss_text": read_loss_text(F.col("formatted"), F.col("loss"))}
        )
        .select(
            conv_col,
            F.size("turns").cast("long").alias("n_turns"),
            F.sha2(
                F.array_join(
                    F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), ""
                ),
                256,
            ).alias("turns_sha256"),
            F.length("loss_text").cast("long").alias("loss_chars"),
            F.sha2("loss_text", 256).alias("loss_sha256"),
            F.length("formatted").cast("long").alias("formatted_chars"),
        )
    )
