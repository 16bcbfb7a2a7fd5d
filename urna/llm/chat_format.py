"""Conversations as training text: marked turns, with the texts to learn from flagged.

A template says how each role's turns are marked and whether their text counts
for the loss.  A finite-state machine over the roles tells whether the turns
come in an order that training expects.  Marks that occur inside a text are
escaped, so the turns can be read back from the output without loss.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: role: (mark before the text, mark after it, whether the text counts for the loss)
TEMPLATE = {
    "system": ("<<SYS>>\n", "\n<</SYS>>\n\n", False),
    "user": ("[INST] ", " [/INST]", False),
    "assistant": (" ", " </s>", True),
}
_OTHER_OPEN, _OTHER_END, _OTHER_CLOSE = "<<ROLE:", ">>\n", "\n<</ROLE>>\n"

#: What follows the first character of each control string.
_CONTROL = r"(?:/?s>|/?INST\]|</?SYS>>|<ROLE:|</ROLE>>)"
_ESCAPE = (rf"([<\[])(\\*{_CONTROL})", r"$1\\$2")
_UNESCAPE = (rf"([<\[])\\(\\*{_CONTROL})", "$1$2")

#: A role's name ends at the first end mark, so one inside a name is escaped as well.
_ESCAPE_NAME, _UNESCAPE_NAME = (r"(>)(\\*>\n)", r"$1\\$2"), (r"(>)\\(\\*>\n)", "$1$2")


def _literal(mark: str) -> str:
    return rf"\Q{mark}\E"


#: One formatted turn, whatever its role.
_TURN = "(?s)" + "|".join(
    [_literal(opening) + ".*?" + _literal(closing) for opening, closing, _ in TEMPLATE.values()]
    + [_literal(_OTHER_OPEN) + ".*?" + _literal(_OTHER_END) + ".*?" + _literal(_OTHER_CLOSE)]
)

#: (state, role) -> next state; anything else is out of order.
TURN_ORDER = {
    ("start", "system"): "briefed",
    ("start", "user"): "asked",
    ("briefed", "user"): "asked",
    ("asked", "assistant"): "answered",
    ("answered", "user"): "asked",
}
COMPLETE = ("answered",)


def escape(text: Column) -> Column:
    """Put a backslash after the first character of each control string, escaped ones included."""
    return _replaced(text, _ESCAPE)


def unescape(text: Column) -> Column:
    return _replaced(text, _UNESCAPE)


def _replaced(text: Column, rule: tuple[str, str]) -> Column:
    return F.regexp_replace(text, *map(F.lit, rule))


def _by_role(role: Column, values: dict[str, Column], other: Column) -> Column:
    return reduce(lambda rest, item: F.when(role == item[0], item[1]).otherwise(rest), values.items(), other)


def _segments(turn: Column) -> Column:
    role = turn["role"]
    opening = _by_role(role, {r: F.lit(t[0]) for r, t in TEMPLATE.items()}, F.concat(F.lit(_OTHER_OPEN), _replaced(role, _ESCAPE_NAME), F.lit(_OTHER_END)))
    closing = _by_role(role, {r: F.lit(t[1]) for r, t in TEMPLATE.items()}, F.lit(_OTHER_CLOSE))
    learned = _by_role(role, {r: F.lit(t[2]) for r, t in TEMPLATE.items()}, F.lit(False))
    segment = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    return F.array(segment(opening, F.lit(False)), segment(escape(turn["text"]), learned), segment(closing, F.lit(False)))


def format_conversations(rows: DataFrame) -> DataFrame:
    """One row per conv_id: ``segments`` (text, loss), three a turn, and whether the turns are ``in_order``.

    ``rows`` has conv_id, turn, role and text; other columns are not read.
    Turns go by turn number, null first, then by role and text, so repeated
    rows and ties have one order.  Null roles and texts count as empty.  Rows
    with a null conv_id form one conversation.  A turn with a role that the template
    lacks is kept under a mark that names the role, and is never in order.
    """
    turn = F.struct("turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    steps = F.create_map(*[F.lit(x) for (state, role), to in TURN_ORDER.items() for x in (f"{state} {role}", to)])
    state = F.aggregate(
        "turns", F.lit("start"), lambda s, t: F.coalesce(F.try_element_at(steps, F.concat(s, F.lit(" "), t["role"])), F.lit("out of order"))
    )
    return turns.select(
        "conv_id", F.flatten(F.transform("turns", _segments)).alias("segments"), state.isin(*COMPLETE).alias("in_order")
    )


def formatted_text(segments: Column) -> Column:
    """The text of a formatted conversation."""
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text holds."""

    def turn(t: Column) -> Column:
        inside = lambda opening, closing: t.substr(F.lit(len(opening) + 1), F.length(t) - len(opening + closing))
        named = inside(_OTHER_OPEN, _OTHER_CLOSE)
        name = F.substring_index(named, _OTHER_END, 1)
        role, said = _replaced(name, _UNESCAPE_NAME), named.substr(F.length(name) + len(_OTHER_END) + 1, F.length(named))
        for known, (opening, closing, _) in TEMPLATE.items():
            role = F.when(t.startswith(opening), known).otherwise(role)
            said = F.when(t.startswith(opening), inside(opening, closing)).otherwise(said)
        return F.struct(role.alias("role"), unescape(said).alias("text"))

    return F.transform(F.regexp_extract_all(text, F.lit(_TURN), F.lit(0)), turn)


def formatted_digest(rows: DataFrame) -> DataFrame:
    """Format conversations and sum up what can be read back from the output.

    Returns conv_id, n_turns, turns_sha256 (role and text of each turn, each
    ended by a line feed), loss_chars, loss_sha256 (the texts under the loss
    mask), formatted_chars and in_order.
    """
    done = format_conversations(rows).select("*", formatted_text(F.col("segments")).alias("formatted"))
    done = done.select(
        "*",
        read_turns(F.col("formatted")).alias("turns"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "").alias("learned"),
    )
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return done.select(
        "conv_id",
        F.size("turns").cast("bigint").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("bigint").alias("loss_chars"),
        F.sha2(F.col("learned"), 256).alias("loss_sha256"),
        F.length("formatted").cast("bigint").alias("formatted_chars"),
        "in_order",
    )
