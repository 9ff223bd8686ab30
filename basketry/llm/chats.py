"""Chat records of many layouts turned into one training text with marked turns.

The nested fields that a record fills in tell its layout: their paths are hashed,
and the hash selects a mapping from LAYOUTS that says where the turns are. Turns
are then written between markers. Text that looks like a marker is escaped, so
the turns can be read back exactly. Everything is SQL expressions.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass, field
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.llm.tables import numbered, pick, place

TURNS = "array<struct<role: string, text: string>>"
TRAINED_ROLE = "assistant"


@dataclass(frozen=True)
class Said:
    """One turn by ``role``; the fields at ``paths`` are its paragraphs."""

    role: str
    paths: tuple[str, ...]
    optional: tuple[str, ...] = ()


@dataclass(frozen=True)
class Listed:
    """A turn for every element of the array ``path``; ``roles`` renames speakers."""

    path: str
    role: str
    text: str
    roles: dict[str, str] = field(default_factory=dict)


SPEAKERS = {"human": "user", "gpt": "assistant"}
SYSTEM = Said("system", (), ("system",))
LAYOUTS: dict[str, list[Said | Listed]] = {
    "prompt and completion": [SYSTEM, Said("user", ("prompt",)), Said("assistant", ("completion",))],
    "prompt and response": [SYSTEM, Said("user", ("prompt",)), Said("assistant", ("response",))],
    "question and answer": [SYSTEM, Said("user", ("question",), ("context",)), Said("assistant", ("answer",))],
    "instruction": [SYSTEM, Said("user", ("instruction",), ("input",)), Said("assistant", ("output",))],
    "nested prompt": [Said("user", ("data.prompt",)), Said("assistant", ("data.response",))],
    "messages with content": [SYSTEM, Listed("messages", "role", "content")],
    "messages with text": [SYSTEM, Listed("messages", "role", "text")],
    "conversations": [SYSTEM, Listed("conversations", "from", "value", SPEAKERS)],
}


def fingerprint(paths: list[str]) -> str:
    return hashlib.md5("\n".join(sorted(paths)).encode()).hexdigest()


def layout_fingerprints(parts: list[Said | Listed]) -> list[str]:
    """The fingerprints of a layout: one for every choice of its optional fields."""
    needed, optional = [], []
    for part in parts:
        if isinstance(part, Listed):
            needed += [f"{part.path}[].{part.role}", f"{part.path}[].{part.text}"]
        else:
            needed += part.paths
            optional += part.optional
    return [fingerprint([*needed, *chosen]) for n in range(len(optional) + 1)
            for chosen in combinations(optional, n)]


def filled(name: str) -> Callable[[Column], Column]:
    return lambda element: element.getField(name).isNotNull()


def filled_paths(value: Column, kind: T.DataType, path: str) -> list[Column]:
    """For every field below ``path`` its path, or null where the record leaves it null."""
    if isinstance(kind, T.StructType):
        return [found for f in kind.fields
                for found in filled_paths(value.getField(f.name), f.dataType, f"{path}.{f.name}")]
    if isinstance(kind, T.ArrayType) and isinstance(kind.elementType, T.StructType):
        return [F.when(F.exists(value, filled(name)), f"{path}[].{name}") for name in kind.elementType.names]
    return [F.when(value.isNotNull(), path)]


def known_names() -> set[str]:
    """The top-level fields that any layout reads."""
    return {path.split(".")[0] for parts in LAYOUTS.values() for part in parts for path in
            ([part.path] if isinstance(part, Listed) else [*part.paths, *part.optional])}


def has_path(schema: T.StructType, path: str) -> bool:
    name, _, rest = path.partition(".")
    kind = next((f.dataType for f in schema.fields if f.name == name), None)
    return kind is not None and (not rest or isinstance(kind, T.StructType) and has_path(kind, rest))


def turns_of(part: Said | Listed, schema: T.StructType, columns: dict[str, Column]) -> Column | None:
    """The turns that one part of a layout finds in a record, or None if the table lacks its fields."""

    def read(path: str) -> Column:
        name, *inner = path.split(".")
        value = columns[name]
        for key in inner:
            value = value.getField(key)
        return value

    if isinstance(part, Listed):
        kind = next((f.dataType for f in schema.fields if f.name == part.path), None)
        if not isinstance(kind, T.ArrayType) or not isinstance(kind.elementType, T.StructType) \
                or not {part.role, part.text} <= set(kind.elementType.names):
            return None

        def turn(element: Column) -> Column:
            speaker = F.coalesce(element.getField(part.role).cast("string"), F.lit(""))
            for old, new in part.roles.items():
                speaker = F.when(element.getField(part.role) == old, new).otherwise(speaker)
            text = F.coalesce(element.getField(part.text).cast("string"), F.lit(""))
            return F.struct(speaker.alias("role"), text.alias("text"))

        return F.transform(columns[part.path], turn)
    if not all(has_path(schema, path) for path in part.paths):
        return None
    paragraphs = [read(p).cast("string") for p in [*part.paths, *part.optional] if has_path(schema, p)]
    if not paragraphs:
        return F.array().cast(TURNS)
    text = F.array_compact(F.array(*paragraphs))
    said = F.array(F.struct(F.lit(part.role).alias("role"), F.array_join(text, "\n\n").alias("text")))
    return F.when(F.size(text) > 0, said).otherwise(F.array().cast(TURNS))


def canonical_turns(records: DataFrame, *keys: str) -> DataFrame:
    """``keys``, layout and turns (role, text): one row per record.

    A null field counts as absent. A record whose filled fields match no layout
    has a null layout and null turns; it is kept. Fields that no layout reads
    play no part, whatever they are called, and repeated rows stay.
    """
    known = [n for n in dict.fromkeys(records.columns) if n in known_names()]
    schema = T.StructType([records.schema.fields[records.columns.index(n)] for n in known])
    columns = {n: F.col(place(records, n)) for n in known}
    paths = [p for f in schema.fields for p in filled_paths(columns[f.name], f.dataType, f.name)]
    filled = F.array_sort(F.array_compact(F.array(*paths, F.lit(None).cast("string"))))
    marked = numbered(records).withColumn("fingerprint", F.md5(F.array_join(filled, "\n").cast("binary")))
    layout, turns = F.lit(None).cast("string"), F.lit(None).cast(TURNS)
    for name, parts in LAYOUTS.items():
        found = [turns_of(part, schema, columns) for part in parts]
        if any(f is None for f in found):
            continue
        matches = F.col("fingerprint").isin(layout_fingerprints(parts))
        layout = F.when(matches, name).otherwise(layout)
        turns = F.when(matches, F.concat(*found)).otherwise(turns)
    return marked.select(*[F.col(place(records, k)).alias(k) for k in keys],
                         layout.alias("layout"), turns.alias("turns"))


def gathered(rows: DataFrame) -> DataFrame:
    """conv_id and messages: the rows of each conversation as one record, in the order of turn.

    A null role or text is empty. Rows of one conversation that share a turn
    number follow each other by role and text. A conversation is one text in the
    end, so it must fit in a task; there is no other limit.
    """
    source = pick(rows, "conv_id", "turn", "role", "text")
    message = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"),
                       F.coalesce("text", F.lit("")).alias("text"))
    return (source.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
            .select("conv_id", F.transform("messages", lambda m: F.struct(
                m.getField("role").alias("role"), m.getField("text").alias("text"))).alias("messages")))


def escaped(text: Column) -> Column:
    """A backslash goes into everything that reads like the start of a marker."""
    return F.regexp_replace(text, r"<(\\*/?turn)", r"<\\$1")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*/?turn)", "<$1")


def marked_pieces(turns: Column) -> Column:
    """The training text in pieces (text, trained); only what the assistant says is trained on."""

    def pieces(turn: Column) -> Column:
        role = F.replace(F.replace(turn.getField("role"), F.lit("%"), F.lit("%25")), F.lit(">"), F.lit("%3E"))

        def piece(text: Column, trained: Column) -> Column:
            return F.struct(text.alias("text"), trained.alias("trained"))

        return F.array(piece(F.concat(F.lit("<turn "), role, F.lit(">")), F.lit(False)),
                       piece(escaped(turn.getField("text")), turn.getField("role") == TRAINED_ROLE),
                       piece(F.lit("</turn>\n"), F.lit(False)))

    return F.flatten(F.transform(turns, pieces))


def whole_text(pieces: Column) -> Column:
    return F.array_join(F.transform(pieces, lambda p: p.getField("text")), "")


def read_turns(text: Column) -> Column:
    """The turns (role, text) that a formatted text was made of."""
    stretches = F.split(text, "</turn>\n")

    def turn(stretch: Column) -> Column:
        role = F.substr(F.substring_index(stretch, ">", 1), F.lit(len("<turn ") + 1))
        said = F.substr(stretch, F.length(role) + F.lit(len("<turn >") + 1))
        return F.struct(F.replace(F.replace(role, F.lit("%3E"), F.lit(">")), F.lit("%25"), F.lit("%")).alias("role"),
                        unescaped(said).alias("text"))

    return F.transform(F.slice(stretches, F.lit(1), F.size(stretches) - 1), turn)


def formatted_chats(records: DataFrame, *keys: str) -> DataFrame:
    """``keys``, layout and pieces (text, trained) of every record; pieces are null without a layout."""
    return canonical_turns(records, *keys).select(*keys, "layout", marked_pieces(F.col("turns")).alias("pieces"))


def chat_digest(rows: DataFrame) -> DataFrame:
    """What can be read back from each formatted conversation, as lengths and hashes.

    conv_id, n_turns, turns_sha256 (role and text of every turn, each ended by a
    line break), loss_chars and loss_sha256 (the text trained on), formatted_chars.
    """
    formatted = formatted_chats(gathered(rows), "conv_id").withColumn("text", whole_text(F.col("pieces")))
    trained = F.transform(F.filter("pieces", lambda p: p.getField("trained")), lambda p: unescaped(p.getField("text")))
    read = formatted.select("conv_id", read_turns(F.col("text")).alias("turns"),
                            F.array_join(trained, "").alias("loss"), F.length("text").alias("chars"))
    lines = F.transform("turns", lambda t: F.concat(t.getField("role"), F.lit("\n"), t.getField("text"), F.lit("\n")))
    return read.select("conv_id", F.size("turns").cast("bigint").alias("n_turns"),
                       F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
                       F.length("loss").cast("bigint").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), F.col("chars").cast("bigint").alias("formatted_chars"))
