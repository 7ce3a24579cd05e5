"""Training text of conversations, rebuilt from the log of a chat service.

The log holds what happened: pieces of streamed answers, edits, answers begun
anew. A message is the fold of its own events, so the log is dealt by
conversation and message, and each message is folded and rendered by itself. A
conversation's text is its messages' texts in order.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

OPEN, CLOSE = "<|turn|>", "<|end|>"
#: What common chat templates take for a control token, beside the two above.
CONTROLS = (OPEN, CLOSE, "<s>", "</s>", "[INST]", "[/INST]", "<|im_start|>", "<|im_end|>", "<|endoftext|>", "<|eot_id|>",
            "<|start_header_id|>", "<|end_header_id|>")
#: Events that void what a message said before.
FRESH = ("start", "edit", "regenerate")


def _marks(controls: tuple[str, ...]) -> str:
    """A pattern for the first character of a control string, which may hold
    backslashes after it. No control string has such a character later on."""
    rests: dict[str, list[str]] = {}
    for control in controls:
        rests.setdefault(control[0], []).append(re.escape(control[1:]))
    heads = "".join(map(re.escape, rests))
    if any(re.search(f"[{heads}]", control[1:]) for control in controls):
        raise ValueError("a control string may not hold the first character of one further on")
    return "|".join(rf"(?:{re.escape(head)}(?=\\*(?:{'|'.join(rest)})))" for head, rest in rests.items())


def escape_controls(text: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """``text`` with a backslash inside every control string, or one more where some are."""
    return F.regexp_replace(text, f"({_marks(controls)})", r"$1\\")


def unescape_controls(text: Column, controls: tuple[str, ...] = CONTROLS) -> Column:
    """The inverse of ``escape_controls``."""
    return F.regexp_replace(text, rf"({_marks(controls)})\\", "$1")


def fold_events(events: DataFrame) -> DataFrame:
    """Final messages: ``conv_id``, ``turn``, ``role`` and ``text``.

    ``events`` has ``conv_id``, ``turn`` (the message), ``seq``, ``kind``, ``role``
    and ``text``. ``start`` and ``edit`` set a message's text, ``regenerate`` voids
    it, and ``delta`` adds to it; other kinds are ignored. The role is the last one
    named, or empty. Null texts are empty, a null ``seq`` comes first, and an event
    delivered twice counts once. A message that only has voided text is empty.
    """
    known = events.where(F.col("kind").isin("delta", *FRESH)).select(
        "conv_id", "turn", F.coalesce("seq", F.lit(-(1 << 63))).alias("seq"), "kind", "role", F.coalesce("text", F.lit("")).alias("text"))
    message = Window.partitionBy("conv_id", "turn")
    begun = F.max(F.when(F.col("kind").isin(*FRESH), F.col("seq"))).over(message)
    role = F.max(F.when(F.col("role").isNotNull(), F.struct("seq", "role"))).over(message)["role"]
    valid = known.select("*", begun.alias("begun"), role.alias("final_role")).where("begun is null or seq >= begun")
    pieces = F.array_sort(F.collect_set(F.struct("seq", "kind", "text")))
    return valid.groupBy("conv_id", "turn").agg(
        F.coalesce(F.first("final_role"), F.lit("")).alias("role"), F.array_join(F.transform(pieces, lambda p: p["text"]), "").alias("text"))


def render(messages: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """Each message's training text, and the characters in it that bear loss.

    Returns ``conv_id``, ``turn``, ``formatted``, ``loss_start`` and ``loss_end``
    (code points, end exclusive; both 0 unless the assistant speaks). Control
    strings inside texts are escaped, and roles are percent-encoded.
    """
    header = F.concat(F.lit(OPEN), F.url_encode(F.coalesce("role", F.lit(""))), F.lit("\n"))
    body = escape_controls(F.coalesce("text", F.lit("")), controls)
    parts = messages.select("conv_id", "turn", (F.col("role") == "assistant").alias("loss"), header.alias("header"), body.alias("body"))
    start = F.when(F.col("loss"), F.length("header")).otherwise(0)
    return parts.select("conv_id", "turn", F.concat("header", "body", F.lit(f"{CLOSE}\n")).alias("formatted"),
                        start.alias("loss_start"), F.when(F.col("loss"), F.length("header") + F.length("body")).otherwise(0).alias("loss_end"))


def read_back(rendered: DataFrame, controls: tuple[str, ...] = CONTROLS) -> DataFrame:
    """``rendered`` with the message in each text: ``role``, ``text``, and
    ``loss_text``, what the loss mask covers (null if nothing)."""
    line = F.instr("formatted", "\n")
    inner = F.expr(f"substring(formatted, instr(formatted, '\n') + 1, length(formatted) - instr(formatted, '\n') - {len(CLOSE) + 1})")
    masked = F.substring("formatted", F.col("loss_start") + 1, F.col("loss_end") - F.col("loss_start"))
    return rendered.withColumns({
        "role": F.url_decode(F.substring("formatted", F.lit(len(OPEN) + 1), line - len(OPEN) - 1)),
        "text": unescape_controls(inner, controls),
        "loss_text": F.when(F.col("loss_start") > 0, unescape_controls(masked, controls))})
