"""Chat formatting: conversations as training text with a loss mask.

A declarative template names the marks around a turn, the order in which roles
may follow each other and the roles that are learned. A finite-state machine
over the roles checks the turn order; the text is emitted in segments, each
with a flag that says whether it counts towards the loss. Marks inside texts are
escaped reversibly, so no text can end its own turn, and ``read_back`` restores
the turns from the formatted text alone.

Defined results: turns follow by number, then role and text; null text is empty, a
null role reads back as an empty one and fails the order check; repeated rows are turns of their own. A
conversation is one row of the result, so it must fit in memory. Other columns
are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``transitions``: for each role, and for the ``start``, the roles that may follow. ``final``: roles that may end a conversation."""

    open: str = "<turn "
    named: str = ">\n"
    close: str = "</turn>\n"
    learned: tuple[str, ...] = ("assistant",)
    final: tuple[str, ...] = ("assistant",)
    transitions: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})


TEMPLATE = ChatTemplate()
# Every backslash in escaped text begins one of these codes, so they can be undone one after another, last first.
_CODES = (("\\", "\\0"), ("<turn", "\\1turn"), ("</turn", "\\1/turn"), (">", "\\2"))


def escape(text: Column, name: bool = False) -> Column:
    """``text`` without any mark of a turn; role names also lose the sign that ends them."""
    for plain, code in _CODES if name else _CODES[:3]:
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for code, plain in (("\\2", ">"), ("\\1", "<"), ("\\0", "\\")):
        text = F.replace(text, F.lit(code), F.lit(plain))
    return text


def follows_order(roles: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """Run the template's state machine over the roles: whether it never stops and ends in a final state."""
    steps = F.create_map(*(F.lit(x) for state, after in template.transitions.items() for role in after for x in (f"{state}>{role}", role)))
    end = F.aggregate(roles, F.lit("start"), lambda state, role: F.coalesce(F.try_element_at(steps, F.concat(state, F.lit(">"), role)), F.lit("stopped")))
    return end.isin(*template.final)


def format_chats(turns: DataFrame, template: ChatTemplate = TEMPLATE, id_col: str = "conv_id", turn_col: str = "turn",
                 role_col: str = "role", text_col: str = "text") -> DataFrame:
    """Per conversation: ``conv_id``, ``valid_order``, ``segments`` (text, loss) and ``formatted``, the segments' texts in a row."""
    turn = F.struct(F.col(turn_col).alias("turn"), F.coalesce(role_col, F.lit("")).alias("role"), F.coalesce(text_col, F.lit("")).alias("text"))
    chats = turns.groupBy(F.col(id_col).alias("conv_id")).agg(F.array_sort(F.collect_list(turn)).alias("turns"))

    def segment(text: Column, loss: Column) -> Column:
        return F.struct(text.alias("text"), loss.alias("loss"))

    segments = F.flatten(F.transform("turns", lambda t: F.array(
        segment(F.concat(F.lit(template.open), escape(t["role"], name=True), F.lit(template.named)), F.lit(False)),
        segment(escape(t["text"]), t["role"].isin(*template.learned)),
        segment(F.lit(template.close), F.lit(False)))))
    made = chats.select("conv_id", follows_order(F.col("turns.role"), template).alias("valid_order"), segments.alias("segments"))
    return made.withColumn("formatted", F.array_join("segments.text", ""))


def read_back(formatted: Column, template: ChatTemplate = TEMPLATE) -> Column:
    """The turns (role, text) of formatted text."""
    parts = F.split(formatted, F.lit(f"\\Q{template.close}\\E"), F.lit(-1))
    begin = len(template.open) + 1

    def turn(part: Column) -> Column:
        at = F.instr(part, template.named)
        return F.struct(unescape(F.substring(part, F.lit(begin), at - begin)).alias("role"),
                        unescape(F.substring(part, at + len(template.named), F.length(part))).alias("text"))

    return F.transform(F.slice(parts, F.lit(1), F.size(parts) - 1), turn)


def chat_digests(chats: DataFrame) -> DataFrame:
    """Per conversation, from the formatted output alone: its turns, the text under the loss mask and its length."""
    read = chats.select("conv_id", "valid_order", F.length("formatted").cast("long").alias("formatted_chars"), read_back(F.col("formatted")).alias("turns"),
                        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(lines.cast("binary"), 256).alias("turns_sha256"),
                       F.length("learned").cast("long").alias("loss_chars"), F.sha2(F.col("learned").cast("binary"), 256).alias("loss_sha256"), "formatted_chars", "valid_order")
