"""Chat records of many layouts brought into one, and written out for training.

A record is a JSON object. Its layout is told by its field paths, such as
``messages[].role``: their hash selects one of ``LAYOUTS``, which says where the turns
are. Turns are then written with markers that no text can contain.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import chain, combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quotewise.llm.common import bind


@dataclass(frozen=True)
class MessageList:
    """Turns kept as a list of objects, each with a role and a text."""

    field: str
    role: str
    text: str

    def layouts(self) -> list[tuple[list[str], Column]]:
        paths = [self.field, f"{self.field}[].{self.role}", f"{self.field}[].{self.text}"]
        role = F.transform(F.col(f"_r.{self.field}"), lambda m: _turn(_plain_role(m[self.role]), m[self.text]))
        return [(paths, role)]


@dataclass(frozen=True)
class Fields:
    """Turns kept in fields of their own: role, and the fields that make up its text.

    Fields in ``optional`` may be missing. A turn whose fields are all missing is none.
    """

    turns: tuple[tuple[str, tuple[str, ...]], ...]
    optional: tuple[str, ...] = ()

    def layouts(self) -> list[tuple[list[str], Column]]:
        found = []
        for extra in chain.from_iterable(combinations(self.optional, n) for n in range(len(self.optional) + 1)):
            there = [(role, [f for f in names if f not in self.optional or f in extra]) for role, names in self.turns]
            there = [(role, names) for role, names in there if names]
            turns = [_turn(F.lit(role), F.concat_ws("\n\n", *[f"_r.{f}" for f in names])) for role, names in there]
            found.append(([f for _, names in there for f in names], F.array(*turns)))
        return found


LAYOUTS = (
    MessageList("messages", "role", "content"),
    MessageList("messages", "from", "value"),
    MessageList("conversations", "from", "value"),
    MessageList("conversations", "role", "content"),
    MessageList("conversation", "role", "content"),
    MessageList("dialog", "speaker", "text"),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("response",))), ("system",)),
    Fields((("system", ("system",)), ("user", ("prompt",)), ("assistant", ("completion",))), ("system",)),
    Fields((("system", ("system",)), ("user", ("question",)), ("assistant", ("answer",))), ("system",)),
    Fields(
        (("system", ("system",)), ("user", ("instruction", "input")), ("assistant", ("output",))),
        ("system", "input"),
    ),
    Fields((("user", ("instruction", "context")), ("assistant", ("response",))), ("context",)),
)
#: Names that some layouts have for the usual roles.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

_LISTS = sorted({layout.field for layout in LAYOUTS if isinstance(layout, MessageList)})
_TEXTS = sorted({f for layout in LAYOUTS if isinstance(layout, Fields) for _, names in layout.turns for f in names})
_MEMBERS = sorted({f for layout in LAYOUTS if isinstance(layout, MessageList) for f in (layout.role, layout.text)})
_RECORD = ", ".join([f"{f} array<map<string, string>>" for f in _LISTS] + [f"{f} string" for f in _TEXTS])

#: Markers before a role, between role and text, and after a text.
START, MIDDLE, END = "<|start|>", "<|message|>", "<|end|>"


def _turn(role: Column, text: Column) -> Column:
    return F.struct(F.coalesce(role, F.lit("")).alias("role"), F.coalesce(text, F.lit("")).alias("text"))


def _plain_role(role: Column) -> Column:
    known = F.create_map(*[F.lit(x) for pair in ROLES.items() for x in pair])
    return F.coalesce(F.try_element_at(known, role), role)


def _paths(names: Column, record: Column) -> Column:
    """The field paths of ``record`` that layouts know, in order, as one text."""

    def members(field: str) -> Column:
        keys = F.flatten(F.transform(record[field], lambda m: F.coalesce(F.map_keys(m), F.array())))
        known = F.array_intersect(keys, F.array(*[F.lit(f) for f in _MEMBERS]))
        return F.coalesce(F.transform(known, lambda m: F.concat(F.lit(f"{field}[]."), m)), F.array())

    top = F.array_intersect(names, F.array(*[F.lit(f) for f in _LISTS + _TEXTS]))
    return F.array_join(F.array_sort(F.concat(top, *[members(field) for field in _LISTS])), " ")


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``turns``, an array of ``role`` and ``text``, in place of ``record``.

    ``turns`` is null if the record is null, no JSON object or of no known layout.
    Fields that no layout knows are ignored. A null role or text is empty, and so
    is a list of turns that is null or has none.
    """
    others = [F.col(f"`{c}`") for c in records.columns if c not in (record, "turns")]
    text = F.col(record)
    # A generator has the record parsed once, whatever is read from it.
    parsed = F.struct(F.from_json(text, _RECORD).alias("_r"), F.json_object_keys(text).alias("_names"))
    rows = records.select(*[F.struct(*others).alias("_row")] if others else [], F.inline(F.array(parsed)))
    rows = rows.withColumn("_layout", F.xxhash64(_paths(F.col("_names"), F.col("_r"))))
    turns = F.lit(None)
    for layout in LAYOUTS:
        for paths, found in layout.layouts():
            turns = F.when(F.col("_layout") == F.xxhash64(F.lit(" ".join(sorted(paths)))), found).otherwise(turns)
    for field in _LISTS:
        empty = (F.col("_layout") == F.xxhash64(F.lit(field))) & (F.coalesce(F.size(f"_r.{field}"), F.lit(0)) <= 0)
        turns = F.when(empty, F.array().cast("array<struct<role: string, text: string>>")).otherwise(turns)
    return rows.select(*["_row.*"] if others else [], F.when(F.col("_names").isNotNull(), turns).alias("turns"))


def escape(text: Column) -> Column:
    """``text`` without markers: each gets a backslash after its first character, one more if it has some."""
    return F.regexp_replace(text, r"<(\\*)\|(start|message|end)\|>", r"<\\$1|$2|>")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|(start|message|end)\|>", r"<$1|$2|>")


def format_chat(turns: Column, trained_role: str = "assistant") -> Column:
    """The turns as ``segments`` of ``text`` and ``loss``, which together are the training text.

    ``loss`` marks the segments to learn from, the texts of ``trained_role``. Tokenizing
    segment by segment keeps a token from reaching across that border.
    """

    def segments(turn: Column) -> Column:
        head = F.concat(F.lit(START), escape(turn["role"]), F.lit(MIDDLE))
        parts = [(head, F.lit(False)), (escape(turn["text"]), turn["role"] == trained_role), (F.lit(END), F.lit(False))]
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return F.flatten(F.transform(turns, segments))


def formatted_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda s: s["text"]), "")


def read_chat(formatted: Column) -> Column:
    """The turns that a formatted text was made from."""

    def turn(piece: Column) -> Column:
        role, text = piece[0], F.regexp_replace(piece[1], r"<\|end\|>\z", "")
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))

    pieces = F.split(formatted, r"<\|start\|>")
    written = F.slice(pieces, F.lit(2), F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.transform(written, lambda p: bind(F.split(p, r"<\|message\|>", 2), turn))


def format_records(records: DataFrame, record: str = "record") -> DataFrame:
    """``records`` with ``segments`` (see :func:`format_chat`) in place of ``record``; null where the layout is unknown."""
    found = canonical_turns(records, record)
    others = [F.col(f"`{c}`") for c in found.columns if c not in ("turns", "segments")]
    return found.select(*others, format_chat(F.col("turns")).alias("segments"))


def chat_digests(records: DataFrame) -> DataFrame:
    """Number and digest of the turns read back from each formatted record, and of what is learnt from it."""
    formatted = format_records(records)
    rows = formatted.select(
        "conv_id",
        F.inline(F.array(F.struct(formatted_text(F.col("segments")).alias("text"), _learnt().alias("learnt")))),
    )
    # Read back once, for the count and for the digest.
    rows = rows.select("conv_id", "text", "learnt", F.inline(F.array(F.struct(read_chat(F.col("text")).alias("turns")))))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return rows.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.length("text").cast("long").alias("formatted_chars"),
    )


def _learnt() -> Column:
    texts = F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"]))
    return F.array_join(texts, "")
