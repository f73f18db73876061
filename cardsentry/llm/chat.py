"""Turning conversations of any known layout into formatted training text.

A table's layout is recognised by a fingerprint: the hash of those nested field
paths of its schema that some layout uses.  The fingerprint selects a mapping,
which is data, not code: where the turns lie, and which fields hold their role
and text.  New layouts are added to ``LAYOUTS``.

``format_turns`` writes one piece of text per turn; a conversation's text is its
pieces in order.  Control strings inside roles and texts get a backslash after
their first character (one more, if some are there), so they never act as marks,
and reading takes it away again.  The loss mask covers assistants' texts.

Defined results: null roles and texts are empty; turns with equal positions are
ordered by role and text, null positions come first; repeated rows are repeated
turns; rows without a conversation id form one conversation; fields that no
layout uses are ignored.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cardsentry.llm.shared import map_batches

#: Names that speakers have in some layouts.
ROLES = {"human": "user", "gpt": "assistant", "bot": "assistant", "model": "assistant"}

#: By field paths: the id, the array of turns if turns are nested, the position
#: if they are not, and the (role, text) of each turn; a role after "=" is fixed.
LAYOUTS = {
    ("conv_id", "role", "text", "turn"): {"id": "conv_id", "position": "turn", "turns": [("role", "text")]},
    ("id", "messages[].content", "messages[].role"): {"id": "id", "each": "messages", "turns": [("role", "content")]},
    ("conversations[].from", "conversations[].value", "id"):
        {"id": "id", "each": "conversations", "turns": [("from", "value")]},
    ("id", "prompt", "response"): {"id": "id", "turns": [("=user", "prompt"), ("=assistant", "response")]},
    ("id", "instruction", "output"): {"id": "id", "turns": [("=user", "instruction"), ("=assistant", "output")]},
    ("id", "input", "instruction", "output"):
        {"id": "id", "turns": [("=system", "instruction"), ("=user", "input"), ("=assistant", "output")]},
}

_CONTROL = r"(\||/?s>|/?INST\]|</?SYS>>)"
_PLAIN_CONTROL = r"([<\[])(\\*)" + _CONTROL
_ESCAPED_CONTROL = re.compile(r"([<\[])\\(\\*)" + _CONTROL)
_PIECE = re.compile(r"<\|turn\|>(.*?)<\|text\|>(.*?)<\|end\|>\n", re.DOTALL)


def field_paths(schema: T.DataType, at: str = "") -> list[str]:
    """All leaves of a schema; ``[]`` marks an array's elements."""
    if isinstance(schema, T.StructType):
        return [p for f in schema.fields for p in field_paths(f.dataType, f"{at}.{f.name}" if at else f.name)]
    if isinstance(schema, T.ArrayType):
        return field_paths(schema.elementType, f"{at}[]")
    return [at]


def fingerprint(paths: list[str] | tuple[str, ...]) -> str:
    used = {p for layout in LAYOUTS for p in layout}
    return hashlib.sha256("\n".join(sorted(used & set(paths))).encode()).hexdigest()


def canonical_turns(records: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of every turn of a table of any layout."""
    layouts = {fingerprint(paths): mapping for paths, mapping in LAYOUTS.items()}
    paths = field_paths(records.schema)
    mapping = layouts.get(fingerprint(paths))
    if mapping is None:
        raise ValueError(f"no layout has the fields {', '.join(sorted(paths))}")

    def turn(role: str, text: str, at: str = "") -> Column:
        who = F.lit(role[1:]) if role[0] == "=" else F.col(at + role).cast("string")
        for name, common in ROLES.items():
            who = F.when(who == name, common).otherwise(who)
        return F.struct(F.coalesce(who, F.lit("")).alias("role"),
                        F.coalesce(F.col(at + text).cast("string"), F.lit("")).alias("text"))

    key = F.col(mapping["id"]).alias("conv_id")
    if "each" in mapping:
        each = records.select(key, F.posexplode(mapping["each"]).alias("position", "_each"))
        out = each.select("conv_id", "position", turn(*mapping["turns"][0], "_each.").alias("t"))
    elif "position" in mapping:
        out = records.select(key, F.col(mapping["position"]).alias("position"), turn(*mapping["turns"][0]).alias("t"))
    else:
        turns = F.array(*(turn(*t) for t in mapping["turns"]))
        out = records.select(key, F.posexplode(turns).alias("position", "t"))
    return out.select("conv_id", F.col("position").cast("long").alias("position"), "t.role", "t.text")


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, _PLAIN_CONTROL, r"$1\\$2$3")


def unescaped(text: str) -> str:
    return _ESCAPED_CONTROL.sub(r"\1\2\3", text)


def format_turns(turns: DataFrame) -> DataFrame:
    """Each turn's piece of formatted text, and which of its characters (from,
    up to) count in the loss."""
    role, text = escaped(F.col("role")), escaped(F.col("text"))
    head = F.concat(F.lit("<|turn|>"), role, F.lit("<|text|>"))
    learned = F.col("role") == "assistant"
    return turns.select(
        "conv_id", "position",
        F.concat(head, text, F.lit("<|end|>\n")).alias("formatted"),
        F.when(learned, F.char_length(head)).alias("loss_from"),
        F.when(learned, F.char_length(head) + F.char_length(text)).alias("loss_to"))


def read_turns(piece: str) -> list[tuple[str, str]]:
    """The roles and texts in formatted text."""
    return [(unescaped(role), unescaped(text)) for role, text in _PIECE.findall(piece)]


def conversation_digests(pieces: DataFrame) -> DataFrame:
    """What formatted conversations hold, read back from their text: turns and
    their digest, and characters and digest of all text under the loss mask.

    A conversation's pieces stream through one task in order, one at a time, so
    its length is not bounded by memory."""
    ordered = (pieces.repartition("conv_id").sortWithinPartitions("conv_id", "position", "formatted")
               .select(F.col("conv_id").cast("long").alias("conv_id"), "formatted", "loss_from", "loss_to"))
    return map_batches(ordered, _digests, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    current, done = None, []

    def finish() -> None:
        if current is not None:
            key, n, turns, loss_chars, loss, chars = current
            done.append((key, n, turns.hexdigest(), loss_chars, loss.hexdigest(), chars))

    def given() -> pa.RecordBatch:
        cols = list(zip(*done, strict=True)) or [()] * len(names)
        done.clear()
        return pa.record_batch([pa.array(c, k) for c, k in zip(cols, kinds, strict=True)], names)

    for batch in batches:
        for key, piece, start, stop in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if current is None or current[0] != key:
                finish()
                current = [key, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
            for role, text in read_turns(piece):
                current[1] += 1
                current[2].update(f"{role}\n{text}\n".encode())
            if start is not None:
                learned = unescaped(piece[start:stop])
                current[3] += len(learned)
                current[4].update(learned.encode())
            current[5] += len(piece)
        yield given()
    finish()
    yield given()
