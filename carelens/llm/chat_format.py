"""Turn chats of differing layouts into training text with marked turns.

A table's layout is recognised by its schema: the paths of its nested fields
are hashed and compared with those that each known layout needs. The layout
then says, in SQL, where the turns are. Everything is built-in functions.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

# Marks of the template. A text can't hold them: see escaped().
TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Layout:
    """Field paths that a table must have, and SQL for its turns (an array of role and text)."""

    paths: tuple[str, ...]
    turns: str

    @property
    def fingerprints(self) -> set[int]:
        return {crc32(path.encode()) for path in self.paths}


ROWS = Layout(("conv_id", "turn", "role", "text"), "transform(turns, t -> struct(t.role as role, t.text as text))")
LAYOUTS = (
    Layout(("conv_id", "messages[].role", "messages[].content"), "transform(messages, m -> struct(m.role as role, m.content as text))"),
    Layout(
        ("conv_id", "conversations[].from", "conversations[].value"),
        "transform(conversations, m -> struct(case m.from when 'human' then 'user' when 'gpt' then 'assistant' else m.from end as role, m.value as text))",
    ),
    Layout(
        ("conv_id", "instruction", "input", "output"),
        "array(struct('user' as role, concat_ws('\\n', instruction, nullif(input, '')) as text), struct('assistant' as role, output as text))",
    ),
    Layout(("conv_id", "prompt", "response"), "array(struct('user' as role, prompt as text), struct('assistant' as role, response as text))"),
    ROWS,
)


def field_paths(kind: DataType, at: str = "") -> set[str]:
    """Paths of all nested fields, with [] for the items of an array."""
    if isinstance(kind, ArrayType):
        return field_paths(kind.elementType, f"{at}[]")
    if isinstance(kind, StructType):
        return {path for f in kind.fields for path in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)}
    return {at}


def canonical_turns(chats: DataFrame) -> DataFrame:
    """``conv_id`` and ``turns`` (an array of role and text) from any known layout.

    The first layout whose fields the table has decides; further columns are
    ignored. In a table of one row per turn, rows are ordered by turn (null
    first), then role and text. Null roles and texts are empty.
    """
    found = {crc32(path.encode()) for path in field_paths(chats.schema)}
    layout = next((known for known in LAYOUTS if known.fingerprints <= found), None)
    if layout is None:
        raise ValueError(f"unknown chat layout: {sorted(field_paths(chats.schema))}")
    if layout is ROWS:
        chats = chats.groupBy("conv_id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    turns = F.transform(F.coalesce(F.expr(layout.turns), F.expr("array()").cast("array<struct<role:string,text:string>>")), _without_null)
    return chats.select("conv_id", turns.alias("turns"))


def _without_null(turn: Column) -> Column:
    return F.struct(*(F.coalesce(turn[c].cast("string"), F.lit("")).alias(c) for c in ("role", "text")))


def escaped(text: Column) -> Column:
    """A text that holds no mark: every ``<``, run of backslashes, ``|`` gets one backslash more."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescaped(text: Column) -> Column:
    """The text that ``escaped`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def format_chats(chats: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id``, ``formatted`` and ``trained``.

    ``formatted`` is the whole conversation as one text. ``trained`` is the
    loss mask, with one flag per turn: whether its text is to be learned, which
    is so for the assistant's. A conversation is one row of the result, so
    all its turns meet there; they are gathered per task first.
    """
    turn = lambda t: F.concat(F.lit(TURN), escaped(t["role"]), F.lit(TEXT), escaped(t["text"]), F.lit(END))
    return canonical_turns(chats).select(
        "conv_id",
        F.array_join(F.transform("turns", turn), "").alias("formatted"),
        F.transform("turns", lambda t: t["role"] == TRAINED_ROLE).alias("trained"),
    )


def read_turns(formatted: Column) -> Column:
    """The turns (role and text) of a formatted conversation."""

    def turn(part: Column) -> Column:
        text = F.substring_index(F.substring_index(part, TEXT, -1), END, 1)
        return F.struct(unescaped(F.substring_index(part, TEXT, 1)).alias("role"), unescaped(text).alias("text"))

    return F.transform(F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != ""), turn)


def chat_digests(formatted: DataFrame) -> DataFrame:
    """Sizes and checksums of formatted conversations, all read back from their text and loss mask."""
    read = formatted.select("conv_id", "formatted", "trained", read_turns(F.col("formatted")).alias("turns"))
    learned = F.zip_with("turns", "trained", lambda t, own: F.when(own, t["text"]).otherwise(""))
    read = read.select("conv_id", "formatted", "turns", F.array_join(learned, "").alias("learned"))
    whole = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(whole, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
