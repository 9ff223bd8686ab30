"""Finding and masking personal data with column expressions only.

Patterns propose spans, validators confirm them (part values of an address,
digit counts, Luhn for cards, mod 97 for bank accounts), and words close to a
span raise or lower its score. The four base kinds are reported whenever their
validator agrees; the further kinds also need the score.

Positions come from the text between matches: splitting at a pattern gives the
gaps, extracting it gives the matches, and running totals of their lengths give
every start. Repetitions in the patterns are possessive wherever giving back
characters could not help, which keeps the search linear and off the call stack
on very long runs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.llm.tables import numbered, place, texts

_LOCAL = "[A-Za-z0-9._%+-]"
# Characters looked at on each side of a span for context words.
CONTEXT_CHARS = 40
KEEP_SCORE = 0.5
# Text is cut into blocks of this size so that a span's surroundings are found without
# reading the text from its start; running totals use blocks of the same length.
BLOCK = 512


@dataclass(frozen=True)
class Kind:
    """One kind of personal data: how to find it, confirm it and judge its surroundings."""

    name: str
    pattern: str
    valid: Callable[[Column], Column]
    hint: str          # words that make it likelier
    base_score: float
    always: bool       # reported whatever the score
    trigger: str       # characters without which the pattern cannot match


def _always_valid(match: Column) -> Column:
    return F.lit(True)


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _valid_ip(match: Column) -> Column:
    # At most 255, however many leading zeros.
    return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[0-9]{1,2})(?:\.|$)){4}$")


def _valid_card(match: Column) -> Column:
    digits = _digits(match)
    return F.length(digits).between(14, 19) & F.call_function("luhn_check", digits)


def _valid_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(10, 15)


def _valid_iban(match: Column) -> Column:
    """Letters count 10 to 35; the number with its first four signs moved last is 1 modulo 97."""
    packed = F.regexp_replace(match, " ", "")
    turned = F.concat(F.substring(packed, 5, 30), F.substring(packed, 1, 4))
    value = lambda sign: F.instr(F.lit("0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), sign) - 1
    rest = F.aggregate(F.split(turned, ""), F.lit(0), lambda total, sign: F.when(
        sign == "", total).otherwise(
            (total * F.when(value(sign) > 9, 100).otherwise(10) + value(sign)) % 97))
    return F.length(packed).between(15, 34) & (rest == 1)


KINDS = (
    # A start inside a run of address characters can only repeat the failure of the run's
    # first character, except right after a match.
    Kind("email", rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _always_valid, "mail|contact|write|correo|courriel", 0.9, True, "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         _valid_ip, "ip|address|host|server|login", 0.6, True, "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++",
         _valid_card, "card|visa|credit|karte|tarjeta|carte", 0.7, True, ""),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]",
         _valid_phone, "phone|call|tel|mobile|fax|anruf", 0.7, True, "+"),
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}+(?![A-Za-z0-9])",
         _valid_iban, "iban|account|bank|konto|cuenta|compte", 0.8, False, ""),
    Kind("national_id", r"(?<![0-9-])(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])",
         _always_valid, "ssn|social|security|tax|identity", 0.4, False, "-"),
)
CONTEXT_GAIN = 0.2
SPANS_TYPE = "array<struct<start:int,rank:int,end:int,kind:string,score:double>>"
# Words that mark a number as something else.
COUNTER_HINT = "order|invoice|version|serial|isbn|part"


def personal_data(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """doc_id and ``found``: the spans of every whole text, by start, then kind as listed.

    A span has kind, start (code points before it), end (exclusive) and score
    (0 to 1). Spans of one kind never overlap; spans of different kinds may.
    Null and empty texts have an empty list. Repeated rows are searched each
    time; other columns are ignored.
    """
    return texts(documents).select("doc_id", found_spans(F.col("text"), kinds).alias("found"))


def found_spans(text: Column, kinds: tuple[Kind, ...] = KINDS) -> Column:
    """array<struct<start, rank, end, kind, score>> of one text, sorted."""
    listed = F.concat(*[_spans(text, kind, rank) for rank, kind in enumerate(kinds)])
    return _let(listed, lambda spans: F.when(F.size(spans) == 0, spans).otherwise(
        F.array_sort(_scored(text, spans, kinds))))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _spans(text: Column, kind: Kind, rank: int) -> Column:
    """The confirmed matches of one kind; score is still the kind's own."""
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    lengths = lambda found: F.zip_with(
        F.slice(F.split(text, kind.pattern, -1), F.lit(1), F.size(found)), found,
        lambda gap, match: F.length(gap) + F.length(match))
    placed = lambda found: F.zip_with(found, _running_total(lengths(found)), lambda match, end: F.struct(
        (end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end"),
        F.lit(kind.name).alias("kind"), F.lit(kind.base_score).alias("score"),
        kind.valid(match).alias("valid")))
    spans = _let(matches, lambda found: F.when(F.size(found) > 0, F.transform(
        F.filter(placed(found), lambda s: s["valid"]), lambda s: s.dropFields("valid"))))
    possible = F.contains(text, F.lit(kind.trigger)) if kind.trigger else text.rlike("[0-9]{2}|[0-9][ -]")
    return F.coalesce(F.when(possible, spans), F.array().cast(SPANS_TYPE))


def _running_total(values: Column) -> Column:
    """Sums of the first 1, 2, ... values, in blocks so that long lists stay near linear."""
    zero = F.struct(F.lit(0).alias("sum"), F.array().cast("array<int>").alias("ends"))
    add = lambda seen, value: F.struct(
        (seen["sum"] + value).alias("sum"),
        F.concat(seen["ends"], F.array(seen["sum"] + value)).alias("ends"))
    blocks = lambda all_values: F.transform(
        F.sequence(F.lit(1), F.size(all_values), F.lit(BLOCK)),
        lambda first: F.aggregate(F.slice(all_values, first, F.lit(BLOCK)), zero, add))
    shifted = lambda parts: F.flatten(F.zip_with(
        parts, F.aggregate(parts, zero, lambda seen, part: add(seen, part["sum"]))["ends"],
        lambda part, end: F.transform(part["ends"], lambda e: e + end - part["sum"])))
    return _let(values, lambda v: _let(blocks(v), shifted))


def _blocks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}"), F.lit(0))


def _between(blocks: Column, start: Column, end: Column) -> Column:
    """Code points start..end of the text that was cut into ``blocks``."""
    first = F.floor(start / BLOCK).cast("int")
    last = F.floor(end / BLOCK).cast("int")
    joined = F.array_join(F.slice(blocks, first + 1, last - first + 1), "")
    return joined.substr(start - first * BLOCK + 1, end - start)


def _scored(text: Column, spans: Column, kinds: tuple[Kind, ...]) -> Column:
    """Scores moved by the words around each span; weak spans of the further kinds go."""
    hints = F.array(*[F.lit(rf"(?i)\b(?:{k.hint})") for k in kinds])
    always = F.array(*[F.lit(k.always) for k in kinds])

    def judge(blocks: Column, span: Column) -> Column:
        before = _between(blocks, F.greatest(span["start"] - CONTEXT_CHARS, F.lit(0)), span["start"])
        after = _between(blocks, span["end"], span["end"] + CONTEXT_CHARS)
        around = F.concat_ws(" ", before, after)
        gain = (F.regexp_like(around, F.element_at(hints, span["rank"] + 1)).cast("double")
                - around.rlike(rf"(?i)\b(?:{COUNTER_HINT})\b").cast("double")) * CONTEXT_GAIN
        return span.withField("score", F.round(
            F.least(F.lit(1.0), F.greatest(F.lit(0.0), span["score"] + gain)), 2))

    return _let(_blocks(text), lambda blocks: F.filter(
        F.transform(spans, lambda s: judge(blocks, s)),
        lambda s: F.element_at(always, s["rank"] + 1) | (s["score"] >= KEEP_SCORE)))


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", s["kind"], s["start"], s["end"])), ",")


def masked_documents(documents: DataFrame, kinds: tuple[Kind, ...] = KINDS) -> DataFrame:
    """The documents with every found span replaced by its kind in angle brackets.

    Overlapping spans become one mask named after the first. ``n_chars``, where
    present, follows the new text; all other columns and the rows stay. Null
    texts stay null.
    """
    text = F.col(place(documents, "text"))
    found = numbered(documents).withColumn("found", F.coalesce(
        F.when(text.isNotNull(), found_spans(text, kinds)), F.array().cast(SPANS_TYPE)))
    touched = F.size("found") > 0
    masked = found.withColumn("masked", F.when(touched, _masked(text, F.col("found"))))
    changes = {place(documents, "text"): F.coalesce("masked", text)}
    if "n_chars" in documents.columns:
        old = place(documents, "n_chars")
        length = F.length("masked").cast(documents.schema.fields[int(old[1:])].dataType)
        changes[old] = F.coalesce(length, F.col(old))
    return masked.withColumns(changes).drop("found", "masked").toDF(*documents.columns)


def _masked(text: Column, spans: Column) -> Column:
    """Text between the spans, and a mask for each span that starts beyond the ones before."""
    reached = F.array().cast("array<struct<start:int,end:int,kind:string>>")

    def merge(seen: Column, span: Column) -> Column:
        last = F.element_at(seen, -1)
        apart = (F.size(seen) == 0) | (span["start"] >= last["end"])
        new = F.struct(span["start"], span["end"], span["kind"])
        grown = F.struct(last["start"].alias("start"),
                         F.greatest(last["end"], span["end"]).alias("end"),
                         last["kind"].alias("kind"))
        return F.when(apart, F.concat(seen, F.array(new))).otherwise(F.concat(
            F.slice(seen, F.lit(1), F.size(seen) - 1), F.array(grown)))

    def write(blocks: Column, merged: Column) -> Column:
        starts = F.concat(F.array(F.lit(0)), F.transform(merged, lambda s: s["end"]))
        pieces = F.zip_with(F.slice(starts, F.lit(1), F.size(merged)), merged, lambda start, s: F.concat(
            _between(blocks, start, s["start"]), F.lit("<"), F.upper(s["kind"]), F.lit(">")))
        rest = _between(blocks, F.element_at(starts, -1), F.length(text))
        return F.concat(F.array_join(pieces, ""), rest)

    return _let(_blocks(text), lambda blocks: _let(
        F.aggregate(spans, reached, merge), lambda merged: write(blocks, merged)))


def span_digest(documents: DataFrame) -> DataFrame:
    """Counts per base kind, a digest of the base spans and all spans as text, per document."""
    base = [k.name for k in KINDS if k.always]
    found = F.col("found")
    count = lambda kind: F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("bigint")
    return personal_data(documents).select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in base],
        F.sha2(listed(F.filter(found, lambda s: s["rank"] < len(base))), 256).alias("base_sha256"),
        listed(found).alias("spans"),
        F.transform(found, lambda s: s["score"]).alias("scores"))
