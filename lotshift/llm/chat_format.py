"""Format conversations for training, with a loss mask, and read them back.

A declarative template names the markers of each turn and the roles whose text
is learned.  A finite-state machine over roles tells whether turns come in a
valid order.  Characters that could form a marker are escaped inside texts.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChatTemplate:
    """``before`` and ``after`` enclose each turn; ``{role}`` is the turn's role.

    Markers begin with ``<`` and hold no other ``<``.  ``orders`` has, for each
    state of the machine (``start`` or the last role), the roles that may follow.
    """

    before: str = "<turn {role}>"
    after: str = "<end>"
    learned: tuple[str, ...] = ("assistant",)
    orders: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "start": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    #: Replaced inside texts and roles, in this order; undone in the opposite order.
    escapes: tuple[tuple[str, str], ...] = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"), ("[", "&lsqb;"))

    def escape(self, text: Column) -> Column:
        for plain, safe in self.escapes:
            text = F.replace(text, F.lit(plain), F.lit(safe))
        return text

    def unescape(self, text: Column) -> Column:
        for plain, safe in reversed(self.escapes):
            text = F.replace(text, F.lit(safe), F.lit(plain))
        return text


def format_conversations(
    turns: DataFrame, template: ChatTemplate = ChatTemplate(),
    conversation_column: str = "conv_id", turn_column: str = "turn", role_column: str = "role", text_column: str = "text",
) -> DataFrame:
    """One row per conversation: its id, ``segments``, ``formatted`` and ``valid``.

    ``segments`` are pieces of text with a flag ``loss``; joined, they are
    ``formatted``.  Under the flag is each text of a learned role and nothing
    else.  ``valid`` tells whether the template allows the order of roles.

    Rows come in order of their turn; rows of one turn in order of role and text.
    NULL roles and texts count as empty, NULL turns come first, and rows without
    a conversation id form one conversation.  Repeated rows are repeated turns.
    """
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    rows = turns.select(
        F.col(conversation_column).alias("id"),
        F.struct(F.col(turn_column).alias("turn"), empty(role_column).alias("role"), empty(text_column).alias("text")).alias("row"))
    whole = rows.groupBy("id").agg(F.sort_array(F.collect_list("row")).alias("rows"))

    before, after = template.before.split("{role}")
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    segments = F.flatten(F.transform("rows", lambda r: F.array(
        segment(F.concat(F.lit(before), template.escape(r.role), F.lit(after)), F.lit(False)),
        segment(template.escape(r.text), r.role.isin(*template.learned)),
        segment(F.lit(template.after), F.lit(False)))))
    follows = F.create_map(*(F.lit(x) for state, roles in template.orders.items() for x in (state, ",".join(roles))))
    allowed = lambda state, role: F.array_contains(F.split(F.coalesce(F.element_at(follows, state), F.lit("")), ","), role) & (role != "")
    last = F.aggregate("rows", F.lit("start"), lambda state, r: F.when(allowed(state, r.role), r.role).otherwise(F.lit("invalid")))
    return (
        whole.select("id", segments.alias("segments"), (last != "invalid").alias("valid"))
        .select(F.col("id").alias(conversation_column), "segments", F.array_join("segments.text", "").alias("formatted"), "valid")
    )


def read_turns(formatted: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """Role and text of each turn of a formatted conversation, as they were before."""
    before, after = template.before.split("{role}")
    turns = F.filter(F.split(formatted, rf"\Q{template.after}\E"), lambda t: t != "")
    role = lambda t: F.substring_index(F.substring(t, len(before) + 1, 2**31 - 1), after, 1)
    return F.transform(turns, lambda t: F.struct(
        template.unescape(role(t)).alias("role"),
        template.unescape(F.substr(t, F.length(role(t)) + len(before) + len(after) + 1)).alias("text")))


def learned_text(segments: Column, template: ChatTemplate = ChatTemplate()) -> Column:
    """All text under the loss mask, joined, as it was before formatting."""
    return F.array_join(F.transform(F.filter(segments, lambda s: s.loss), lambda s: template.unescape(s.text)), "")
