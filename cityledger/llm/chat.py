"""Bring chat records of different layouts into turns, and format turns for training.

The nested field paths that a record fills are its fingerprint.  Each known
layout states its paths and where its turns lie; the paths of every record are
hashed and looked up, so one table may hold records of several layouts, and a new
layout is one more entry, not more code.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import combinations
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURN, CLOSE = "<|turn|>", "<|end|>\n"
TRAINED_ROLE = "assistant"


class Layout(NamedTuple):
    """Where a kind of record keeps its turns.

    ``turns`` is one (role, text) pair of paths for each turn of a record, the
    role in quotes if it is fixed; or, with ``each``, a single pair inside the
    elements of that list.  ``position`` orders records that hold one turn each.
    """

    turns: tuple[tuple[str, str], ...]
    each: str = ""
    position: str = ""

    def paths(self) -> set[str]:
        prefix = f"{self.each}[]." if self.each else ""
        return {prefix + path for pair in self.turns for path in pair if path[0] != "'"} | {self.position} - {""}


LAYOUTS = (
    Layout((("role", "text"),), position="turn"),
    Layout((("role", "content"),), each="messages"),
    Layout((("from", "value"),), each="conversations"),
    Layout((("'system'", "system"), ("'user'", "instruction"), ("'user'", "input"), ("'assistant'", "output"))),
    Layout((("'user'", "instruction"), ("'user'", "input"), ("'assistant'", "output"))),
    Layout((("'user'", "instruction"), ("'assistant'", "output"))),
    Layout((("'user'", "prompt"), ("'assistant'", "response"))),
    Layout((("'user'", "prompt"), ("'assistant'", "completion"))),
)
# Names of the same speaker in different layouts.
ROLES = {"human": "user", "prompter": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}


def field_paths(kind: DataType, prefix: str = "") -> Iterator[str]:
    """Paths of all leaf fields of a schema, `[]` standing for the elements of a list."""
    if isinstance(kind, StructType):
        for field in kind.fields:
            yield from field_paths(field.dataType, f"{prefix}.{field.name}" if prefix else field.name)
    elif isinstance(kind, ArrayType):
        yield from field_paths(kind.elementType, f"{prefix}[]")
    else:
        yield prefix


def fingerprint(paths: set[str]) -> str:
    """A hash of field paths that does not depend on their order."""
    return hashlib.sha256("\n".join(sorted(paths)).encode()).hexdigest()


def layouts_of(schema: StructType) -> list[Layout]:
    """The layouts that the schema has in full, those with the most fields first; other fields are ignored."""
    present = set(field_paths(schema))
    known = [layout for layout in LAYOUTS if layout.paths() <= present]
    if not known:
        raise ValueError(f"no known chat layout has only fields among: {', '.join(sorted(present))}")
    return sorted(known, key=lambda layout: -len(layout.paths()))


def by_fingerprint(layouts: list[Layout]) -> dict[str, int]:
    """The number of the layout for each fingerprint that a record can have, as any field may be null.

    Fields that several layouts share stand for the first of them that has all that are filled.
    """
    found: dict[str, int] = {}
    for number, layout in enumerate(layouts):
        for size in range(len(layout.paths()) + 1):
            for paths in combinations(layout.paths(), size):
                found.setdefault(fingerprint(set(paths)), number)
    return found


def _path(path: str, element: Column | None = None) -> Column:
    if path[0] == "'":
        return F.lit(path.strip("'"))
    return F.col(f"`{path}`") if element is None else element[path]


def _is_filled(path: str) -> Column:
    each, inside, field = path.partition("[].")
    return F.exists(_path(each), lambda one: one[field].isNotNull()) if inside else _path(path).isNotNull()


def _turns(layout: Layout) -> Column:
    """The turns of a record of this layout as a list of (turn, role, text)."""
    def turn(number: Column, pair: tuple[str, str], element: Column | None = None) -> Column:
        role, text = (_path(path, element).cast("string") for path in pair)
        return F.struct(number.cast("long").alias("turn"), role.alias("role"), text.alias("text"))

    if layout.position:
        return F.array(turn(_path(layout.position), layout.turns[0]))
    if layout.each:
        return F.transform(_path(layout.each), lambda one, k: turn(k, layout.turns[0], one))
    return F.filter(F.array(*(turn(F.lit(k), pair) for k, pair in enumerate(layout.turns))),
                    lambda one: one["text"].isNotNull() | (one["role"] == "assistant"))


def canonical_turns(records: DataFrame, conversation: str) -> DataFrame:
    """One row (conv_id, turn, role, text) for each turn of the records, each read by its own layout.

    ``conversation`` names the id column.  Null texts become empty, except that
    an optional prompt part that is null gives no turn; null roles become empty.
    A record that fills fields of no single layout stops the job with an error
    that names it and its fields, so none is lost unnoticed.
    """
    layouts = layouts_of(records.schema)
    paths = sorted(set().union(*(layout.paths() for layout in layouts)))
    filled = F.concat_ws("\n", *(F.when(_is_filled(path), path) for path in paths))
    numbers = by_fingerprint(layouts)
    unknown = F.raise_error(F.concat(F.lit("no known chat layout for record "), F.coalesce(_path(conversation).cast("string"), F.lit("null")),
                                     F.lit(" with the fields: "), F.replace(filled, F.lit("\n"), F.lit(", "))))
    one = F.col("fingerprint")
    found = reduce(lambda rest, k: F.when(one.isin([h for h, number in numbers.items() if number == k]), _turns(layouts[k])).otherwise(rest),
                   reversed(range(len(layouts))), unknown)
    turns = records.withColumn("fingerprint", F.sha2(filled, 256)).select(_path(conversation).alias("conv_id"), F.inline(found))
    role = F.coalesce("role", F.lit(""))
    for name, meaning in ROLES.items():
        role = F.when(F.col("role") == name, meaning).otherwise(role)
    return turns.select("conv_id", "turn", role.alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def escape(text: Column) -> Column:
    """The text with every control string broken up, so that none of the template's can occur in it."""
    return F.replace(F.replace(text, F.lit("\\"), F.lit("\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return "\\".join(part.replace("<\\|", "<|") for part in text.split("\\\\"))


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn as a piece of its conversation's training text, with the part that is trained on.

    Returns conv_id, turn, piece, loss_start and loss_end (code points within
    the piece; null where nothing is trained on).  A conversation's text is its
    pieces in order of turn, so a long one never has to fit into one row.
    """
    role = F.replace(escape(F.col("role")), F.lit("\n"), F.lit("\\n"))
    head = F.concat(F.lit(TURN), role, F.lit("\n"))
    text = escape(F.col("text"))
    trained = F.col("role") == TRAINED_ROLE
    return turns.select(
        "conv_id", "turn", F.concat(head, text, F.lit(CLOSE)).alias("piece"),
        F.when(trained, F.length(head)).alias("loss_start"), F.when(trained, F.length(head) + F.length(text)).alias("loss_end"))


def read_piece(piece: str) -> tuple[str, str]:
    """Role and text of a formatted turn."""
    role, _, text = piece[len(TURN): -len(CLOSE)].partition("\n")
    return "\\".join(part.replace("\\n", "\n").replace("<\\|", "<|") for part in role.split("\\\\")), unescape(text)


def digest_conversations(pieces: DataFrame) -> DataFrame:
    """Read formatted conversations back and return one row of counts and digests for each.

    turns_sha256 covers role and text of all turns, loss_sha256 what the loss
    mask selects.  The rows of a conversation pass through one task in order and
    are never held together.  Turns with equal numbers follow by their piece.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, begun = None, False
        n = loss_chars = chars = 0
        turns, loss = hashlib.sha256(), hashlib.sha256()
        for batch in batches:
            done = []
            for conv, piece, start, end in zip(*(batch.column(c).to_pylist() for c in (
                    "conv_id", "piece", "loss_start", "loss_end"))):
                if begun and conv != last:
                    done.append((last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))
                    n = loss_chars = chars = 0
                    turns, loss = hashlib.sha256(), hashlib.sha256()
                last, begun = conv, True
                role, text = read_piece(piece)
                turns.update(f"{role}\n{text}\n".encode())
                if start is not None:
                    trained = unescape(piece[start:end])
                    loss.update(trained.encode())
                    loss_chars += len(trained)
                n, chars = n + 1, chars + len(piece)
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*done), kinds)], names)
        if begun:
            row = (last, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars)
            yield pa.RecordBatch.from_arrays([pa.array([c], k) for c, k in zip(row, kinds)], names)

    ordered = pieces.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "piece")
    return ordered.mapInArrow(read, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                    "loss_sha256 string, formatted_chars long")
