"""Chat records of different layouts turned into one training format, in built-in functions only.

The fingerprint of a record is a hash of its nested field paths. It selects a
declarative mapping from the record to a list of turns. Turns are then written
with control strings around them, and the same strings inside a text are
escaped so that reading the output back gives every text unchanged.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>"
LONGEST_SURE = 1 << 24  # bytes of a JSON text that always fit a variant value
ANY_LENGTH = {"maxStringLen": str((1 << 31) - 1)}
TURNS = "array<struct<role: string, text: string>>"


class Layout(NamedTuple):
    """Field paths of a kind of record, and where each turn's role and text come from.

    ``turns`` pairs a fixed role with the path of its text, or is one path to a
    list together with the names of its role and text fields.
    """

    paths: str
    turns: tuple[tuple[str, str], ...] | tuple[str, str, str]


LAYOUTS = (
    Layout("OBJECT<messages: ARRAY<OBJECT<content, role>>>", ("$.messages", "role", "content")),
    Layout("OBJECT<messages: ARRAY<OBJECT<role>>>", ("$.messages", "role", "content")),
    Layout("OBJECT<conversations: ARRAY<OBJECT<from, value>>>", ("$.conversations", "from", "value")),
    Layout("OBJECT<prompt, response>", (("user", "$.prompt"), ("assistant", "$.response"))),
    Layout("OBJECT<instruction, output, system>",
           (("system", "$.system"), ("user", "$.instruction"), ("assistant", "$.output"))),
)


def field_paths(record: Column) -> Column:
    """A JSON record's nested field names in order, without the types of its values."""
    return F.regexp_replace(F.schema_of_variant(record), r": (?!ARRAY<|OBJECT<)\w+(\(\d+,\d+\))?", "")


def fingerprint(paths: Column) -> Column:
    return F.xxhash64(paths)


def _turns(record: Column, layout: Layout) -> Column:
    if isinstance(layout.turns[0], str):
        path, role, text = layout.turns
        held = F.try_variant_get(record, path, f"array<struct<`{role}`: string, `{text}`: string>>")
        return F.transform(held, lambda turn: F.struct(turn[role].alias("role"), turn[text].alias("text"))).cast(TURNS)
    return F.array(*[F.struct(F.lit(role).alias("role"), F.try_variant_get(record, path, "string").alias("text"))
                     for role, path in layout.turns]).cast(TURNS)


def _long_turns(record: Column, layout: Layout) -> tuple[Column, Column]:
    """The field paths that ``layout`` sees in a JSON text, and the turns there, without a variant value."""
    keys = F.array_sort(F.json_object_keys(record))
    if not isinstance(layout.turns[0], str):
        held = F.from_json(record, "map<string, string>", ANY_LENGTH)
        turns = F.array(*[F.struct(F.lit(role).alias("role"), F.try_element_at(held, F.lit(path.removeprefix("$."))).alias("text"))
                          for role, path in layout.turns])
        return F.concat(F.lit("OBJECT<"), F.array_join(keys, ", "), F.lit(">")), turns.cast(TURNS)
    path, role, text = layout.turns
    name = path.removeprefix("$.")
    held = F.from_json(record, f"`{name}` array<map<string, string>>", ANY_LENGTH)[name]
    fields = F.array_join(F.array_sort(F.array_distinct(F.flatten(F.transform(held, F.map_keys)))), ", ")
    turns = F.transform(held, lambda turn: F.struct(F.try_element_at(turn, F.lit(role)).alias("role"),
                                                    F.try_element_at(turn, F.lit(text)).alias("text")))
    return F.concat(F.lit("OBJECT<"), F.array_join(keys, ", "), F.lit(": ARRAY<OBJECT<"), fields, F.lit(">>>")), turns.cast(TURNS)


def with_long_turns(records: DataFrame, record: str, long: Column) -> DataFrame:
    """Fill ``turns`` and ``fingerprint`` of the records that are ``long`` from their text."""
    turns, found = F.col("turns"), F.col("fingerprint")
    for layout in LAYOUTS:
        paths, held = _long_turns(F.col(record), layout)
        fits = long & (paths == layout.paths)
        turns, found = F.when(fits, held).otherwise(turns), F.when(fits, fingerprint(F.lit(layout.paths))).otherwise(found)
    return records.withColumns({"turns": turns, "fingerprint": found})


def canonical_turns(records: DataFrame, record: str = "record") -> DataFrame:
    """Replace the JSON text column ``record`` by ``fingerprint`` and ``turns`` (role, text).

    A layout without a mapping, or text that is not JSON, gives null turns; its
    fingerprint shows which records still need one (null if it is not JSON).
    Null roles and texts become empty. Records too long for a variant value
    (over 100 million characters) are read from their text; of these, unknown
    layouts have no fingerprint.
    """
    parsed = records.withColumn("_parsed", F.try_parse_json(record)).withColumn(
        "fingerprint", fingerprint(field_paths(F.col("_parsed"))))
    turns = F.lit(None).cast(TURNS)
    for layout in LAYOUTS:
        turns = F.when(F.col("fingerprint") == fingerprint(F.lit(layout.paths)), _turns(F.col("_parsed"), layout)).otherwise(turns)
    too_long = F.col("_parsed").isNull() & (F.octet_length(record) > LONGEST_SURE)
    parsed = with_long_turns(parsed.withColumn("turns", turns), record, too_long)
    filled = F.transform("turns", lambda turn: F.struct(F.coalesce(turn["role"], F.lit("")).alias("role"),
                                                      F.coalesce(turn["text"], F.lit("")).alias("text")))
    return parsed.withColumn("turns", filled).drop("_parsed", record)


def escaped(text: Column) -> Column:
    """Text without ``<|``: backslashes are doubled and a single one parts the two characters."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescaped(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("\\\\"), F.lit("\\"))


def formatted(records: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """Replace ``turns`` by ``segments``: pieces of the training text, each in the loss or not.

    The training text is all pieces in order. Each turn is its control strings
    and role, its text, and its end; only texts of ``learned_role`` are in the
    loss. Line breaks in a role are written as ``<\\n``.
    """
    def pieces(turn: Column) -> Column:
        role = F.replace(escaped(turn["role"]), F.lit("\n"), F.lit("<\\n"))
        parts = ((F.concat(F.lit(START), role, F.lit("\n")), F.lit(False)),
                 (escaped(turn["text"]), turn["role"] == learned_role), (F.lit(f"{END}\n"), F.lit(False)))
        return F.array(*[F.struct(text.alias("text"), loss.alias("loss")) for text, loss in parts])

    return records.withColumn("segments", F.flatten(F.transform("turns", pieces))).drop("turns")


def training_text(segments: Column) -> Column:
    return F.array_join(F.transform(segments, lambda piece: piece["text"]), "")


def loss_texts(segments: Column) -> Column:
    """The original texts under the loss mask, in order."""
    return F.transform(F.filter(segments, lambda piece: piece["loss"]), lambda piece: unescaped(piece["text"]))


def read_turns(text: Column) -> Column:
    """The turns that a training text was made of, read from its control strings."""
    parts = F.filter(F.split(text, r"<\|im_end\|>\n"), lambda part: part != "")

    def turn(part: Column) -> Column:
        role = F.substring_index(F.substring(part, len(START) + 1, 1 << 30), "\n", 1)
        return F.struct(unescaped(F.replace(role, F.lit("<\\n"), F.lit("\n"))).alias("role"),
                        unescaped(F.substring(part, F.instr(part, "\n") + 1, F.lit(1 << 30))).alias("text"))

    return F.transform(parts, turn)


def format_digest(records: DataFrame) -> DataFrame:
    """Digests of what the formatted records say, read back from their training texts.

    Returns the columns besides ``record``, and ``n_turns``, ``turns_sha256``
    (role, line break, text and line break of each turn), ``loss_chars`` and
    ``loss_sha256`` (all text in the loss, without its escapes) and
    ``formatted_chars``. They are null for records of an unknown layout.
    """
    columns = [c for c in records.columns if c != "record"]
    text = formatted(canonical_turns(records)).select(
        *columns, "segments", training_text(F.col("segments")).alias("training_text"))
    read = text.select(*columns, read_turns(F.col("training_text")).alias("turns"),
                       F.array_join(loss_texts(F.col("segments")), "").alias("loss"),
                       F.length("training_text").cast("long").alias("formatted_chars"))
    lines = F.array_join(F.transform("turns", lambda turn: F.concat(turn["role"], F.lit("\n"), turn["text"], F.lit("\n"))), "")
    return read.select(*columns, F.when(F.col("turns").isNotNull(), F.size("turns").cast("long")).alias("n_turns"),
                       F.sha2(lines, 256).alias("turns_sha256"), F.length("loss").cast("long").alias("loss_chars"),
                       F.sha2("loss", 256).alias("loss_sha256"), "formatted_chars")
