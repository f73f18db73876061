"""Repairing the structure of conversations with the fewest edits.

A sound conversation alternates between user and assistant, begins with the user
(after one system turn, perhaps) and ends with the assistant; or it is empty.
Each turn is kept, gets the other role, or is deleted, and empty turns can be
inserted anywhere.  ``PRICES`` says what each edit costs.  Blank and repeated
turns must be deleted; a turn that is cut short costs ``CUT_SHORT`` if it stays.

Conversations are brought together and sorted by turn by Spark's shuffle, and
then stream through a task.  For each role that the last turn so far may have,
the cheapest edits are known; what was chosen for each turn is one number.
These numbers and the turns spill to the executor's disk when a conversation is
long, so memory does not depend on its length.

Defined results: null roles and texts are one blank; turns without a position
come first; rows of one position are ordered by role and text; rows without a
conversation id form one conversation; of equally cheap repairs, the one whose
edits come first in the alphabet is taken; other columns are ignored.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import map_batches

#: Delete, insert, keep, and give the role of user or assistant.
PRICES = {"D": 2, "I": 5, "K": 0, "R": 1}
CUT_SHORT = 5
WHITE = " \t\n\x0b\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

#: By the initial of the last role, those that may follow.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
#: Inserts that complete a conversation.
ENDINGS = {"": "", "s": "II", "u": "I", "a": ""}
ROLES = {"u": "user", "a": "assistant"}
#: Edits that cost so much more than others can't win: two inserts and a deletion
#: put any other ones in their place.
HOPELESS = 12

#: What a conversation may take in memory before it spills.
SPILL_BYTES = 16 << 20
CHUNK = 1 << 16

EDITS = ("position long, edit string, fault string, turn long, given_role string, role string, text string")


class Repair:
    """The cheapest edits of one conversation, whose turns are added in order."""

    #: Steps by what they start from; the same few come again and again.
    steps: dict[tuple, tuple] = {}
    choices: list[dict[str, tuple[str, str]]] = []

    def __init__(self) -> None:
        # For each last role: cost, and rank of the edits in the alphabet.
        self.paths = (("", 0, 0),)
        self.recent, self.size = [], 0
        self.turns = self.chosen = None

    def add(self, turn: int | None, role: str, text: str, fault: str | None) -> None:
        step = (self.paths, role[:1], fault in (BLANK, DUPLICATE), fault == TRUNCATED)
        if step not in self.steps:
            self.steps[step] = self._step(*step)
        self.paths, number = self.steps[step]
        self.recent.append((number, turn, role, text, fault))
        self.size += len(text) + 100
        if self.size > SPILL_BYTES:
            self._spill()

    def _spill(self) -> None:
        if self.turns is None:
            self.turns, self.chosen = tempfile.TemporaryFile(dir="."), tempfile.TemporaryFile(dir=".")
        self.chosen.write(np.array([row[0] for row in self.recent], "<u4").tobytes())
        pickle.dump(self.recent, self.turns)
        self.recent, self.size = [], 0

    def _numbers_backwards(self) -> Iterator[int]:
        yield from (row[0] for row in reversed(self.recent))
        left = self.chosen.tell() if self.chosen else 0
        while left:
            start = max(0, left - 4 * CHUNK)
            self.chosen.seek(start)
            yield from np.frombuffer(self.chosen.read(left - start), "<u4")[::-1].tolist()
            left = start

    def _turns(self) -> Iterator[tuple]:
        if self.turns:
            end = self.turns.tell()
            self.turns.seek(0)
            while self.turns.tell() < end:
                yield from pickle.load(self.turns)
        yield from self.recent

    def _step(self, paths: tuple, initial: str, must_go: bool, cut_short: bool) -> tuple[tuple, int]:
        """The paths after a turn, and the number of the choices that lead there."""
        best: dict[str, tuple] = {}
        for last, cost, rank in paths:
            ways = [(last, "D")]
            for before, inserted in [(last, ""), *((r, "I") for r in FOLLOWS[last] if r in ROLES)]:
                for role in "" if must_go else FOLLOWS[before]:
                    ways += [(role, inserted + "K")] * (role == initial) + [(role, inserted + "R")] * (role in ROLES)
            for role, edits in ways:
                price = sum(map(PRICES.get, edits)) + CUT_SHORT * (cut_short and edits != "D")
                way = (cost + price, rank, edits, last)
                best[role] = min(best.get(role, way), way)
        # All edits so far end with one of this turn's, so none begins another,
        # and their order stays the same whatever follows.
        least = min(way[0] for way in best.values())
        order = sorted((role for role in best if best[role][0] <= least + HOPELESS), key=lambda role: best[role][1:3])
        self.choices.append({role: (last, edits) for role, (_, _, edits, last) in best.items()})
        return tuple((role, best[role][0] - least, k) for k, role in enumerate(order)), len(self.choices) - 1

    def edits(self) -> str:
        """The chosen edits, one letter each."""
        _, _, last = min((cost + PRICES["I"] * len(ENDINGS[role]), rank, role) for role, cost, rank in self.paths)
        backwards = bytearray(ENDINGS[last].encode())
        for number in self._numbers_backwards():
            last, edits = self.choices[number][last]
            backwards += edits[::-1].encode()
        return backwards[::-1].decode()

    def rows(self) -> Iterator[tuple]:
        """One row for each edit: (edit, fault, turn, given role, role, text)."""
        edits, turns, last = self.edits(), self._turns(), ""
        for edit in edits:
            _, turn, given, text, fault = (None, None, None, "", None) if edit == "I" else next(turns)
            if edit == "D":
                yield edit, fault, turn, given, None, None
                continue
            role = given if edit == "K" else ROLES["a" if last == "u" else "u"]
            last = role[:1]
            yield edit, fault, turn, given, role, text


def faults(turns: DataFrame) -> DataFrame:
    """(conv_id, turn, role, text, fault) with the first fault of each turn, if any;
    a conversation's turns are together and in order."""
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"),
                        *(F.coalesce(F.col(c), F.lit(" ")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    # Needs no shuffle of its own, and sorts on disk where it must.
    before = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn")))
    end = F.right(F.rtrim("text", F.lit(WHITE)), F.lit(1))
    fault = (F.when(end == "", BLANK).when(F.col("before") > 1, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED))
    return (rows.withColumn("before", before).select("conv_id", "turn", "role", "text", fault.alias("fault"))
            .sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text"))


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, Iterator[tuple]]]:
    """Runs of rows with one id in the first column, across batches."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    row = next(rows, None)

    def run(key: int | None) -> Iterator[tuple]:
        nonlocal row
        while row is not None and row[0] == key:
            yield row
            row = next(rows, None)

    while row is not None:
        yield row[0], run(row[0])


def repair(turns: DataFrame) -> DataFrame:
    """Every edit of every conversation (conv_id, turn, role, text), in order.

    ``edit`` is a letter of ``PRICES``; role and text are those after the repair,
    null for deleted turns; ``turn``, ``given_role`` and ``fault`` tell what was there."""
    names = ["conv_id", *(field.split()[0] for field in EDITS.split(", "))]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string()]

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready, size = [], 0
        for key, rows in _by_conversation(batches):
            conversation = Repair()
            for _, turn, role, text, fault in rows:
                conversation.add(turn, role, text, fault)
            for position, row in enumerate(conversation.rows()):
                ready.append((key, position, *row))
                size += 100 + len(row[-1] or "")
                if size > SPILL_BYTES:
                    yield _batch(ready, kinds, names)
                    ready, size = [], 0
        yield _batch(ready, kinds, names)

    return map_batches(faults(turns.withColumn("conv_id", F.col("conv_id").cast("long"))), edited, f"conv_id long, {EDITS}")


def _batch(rows: list[tuple], kinds: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows, strict=True)) or [()] * len(names)
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def repair_report(edits: DataFrame) -> DataFrame:
    """One row for each conversation in the result of ``repair``: missing turns,
    turns with each fault, pairs of roles that may not follow each other, cost and
    letters of the edits, and a digest of the repaired conversation.  Reads the
    edits as ``repair`` gives them, in order."""
    names = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    kinds = [pa.int64()] * 7 + [pa.string()] * 2

    def reported(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ready = []
        for key, rows in _by_conversation(batches):
            count, cost, illegal, audit, digest = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, bytearray(), hashlib.sha256()
            first = newest = before = None
            different, separator = 0, ""
            for _, _, edit, fault, turn, given, role, text in rows:
                audit += edit.encode()
                cost += PRICES[edit] + CUT_SHORT * (fault == TRUNCATED and edit != "D")
                if edit != "I":
                    count[fault] = count.get(fault, 0) + 1
                    illegal += before is not None and before + given[:1] not in ("su", "ua", "au")
                    before = given[:1]
                    if turn is not None:
                        first = turn if first is None else first
                        different += turn != newest
                        newest = turn
                if edit != "D":
                    digest.update(f"{separator}{role}:{text}".encode())
                    separator = "\n"
            gaps = 0 if first is None else newest - first + 1 - different
            ready.append((key, gaps, count[BLANK], count[DUPLICATE], count[TRUNCATED], illegal, cost, audit.decode(),
                          digest.hexdigest()))
            if len(ready) == CHUNK:
                yield _batch(ready, kinds, names)
                ready = []
        yield _batch(ready, kinds, names)

    return map_batches(edits, reported, "conv_id long, gaps long, blank long, duplicate long, truncated long, "
                                        "illegal long, cost long, audit string, repaired_sha256 string")
