"""Finding and removing passages of benchmark items in documents.

The words of all items form one generalised suffix automaton.  A document's
words stream through it; after each word, the automaton knows the longest run
of words ending there that occurs in some item.  Runs of ``WINDOW`` words or
more, and whole items that are shorter, are hits.

The items are held in every task: at most ``MAX_ITEM_WORDS`` words of them,
which is checked.

Defined results: null texts have no words and no hits; items without words
match nothing; items with equal text are all reported; items with a null id
count as hits but are not listed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.shared import text_column
from cardsentry.llm.words import plain_text, plain_words, utf8, word_hashes, word_places

WINDOW = 13
#: A document is contaminated if at least one word in so many is hit.
ONE_IN = 20
MAX_ITEM_WORDS = 20_000_000

FOUND = "struct<n_words:bigint,n_hit:bigint,items:array<string>,spans:array<struct<first:bigint,last:bigint>>>"


class ItemAutomaton:
    """A suffix automaton of several word sequences, with the windows they hold."""

    def __init__(self, items: list[tuple[str | None, list[bytes]]], window: int = WINDOW):
        self.window = window
        words = sorted({w for _, item in items for w in item})
        hashes = np.array([int(word_hashes(w)[0]) for w in words], np.uint64)
        self.hashes = np.sort(hashes)
        number = {w: int(np.searchsorted(self.hashes, h)) + 1 for w, h in zip(words, hashes, strict=True)}
        self.next: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.items: dict[tuple[int, ...], set[str]] = defaultdict(set)
        self.shortest, short = window, set()
        for name, item in items:
            if not item:
                continue
            item = [number[w] for w in item]
            self._add(item)
            size = min(window, len(item))
            self.shortest = min(self.shortest, size)
            if size < window:
                short.add(size)
            for i in range(len(item) - size + 1):
                self.items[tuple(item[i:i + size])] |= set() if name is None else {name}
        self.short = sorted(short, reverse=True)

    def _add(self, item: list[int]) -> None:
        last = 0
        for word in item:
            known = self.next[last].get(word)
            if known is not None and self.length[known] == self.length[last] + 1:
                last = known
                continue
            if known is not None:
                last = self._split(last, word, known)
                continue
            new, at = self._state({}, self.length[last] + 1, 0), last
            while at >= 0 and word not in self.next[at]:
                self.next[at][word] = new
                at = self.link[at]
            if at >= 0:
                known = self.next[at][word]
                self.link[new] = known if self.length[known] == self.length[at] + 1 else self._split(at, word, known)
            last = new

    def _state(self, after: dict[int, int], length: int, link: int) -> int:
        self.next.append(after)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, at: int, word: int, known: int) -> int:
        """A state for the shorter runs of ``known`` that end after ``at``."""
        copy = self._state(dict(self.next[known]), self.length[at] + 1, self.link[known])
        self.link[known] = copy
        while at >= 0 and self.next[at].get(word) == known:
            self.next[at][word] = copy
            at = self.link[at]
        return copy

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The numbers of a document's words; 0 for those no item has."""
        if not len(self.hashes):
            return np.zeros(len(hashes), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, at + 1, 0)

    def hits(self, hashes: np.ndarray) -> tuple[np.ndarray, set[str]]:
        """Which words lie in an occurring window, and the items having one."""
        words, hit, found = self.numbers(hashes), np.zeros(len(hashes), bool), set()
        ends = np.flatnonzero(np.diff(np.concatenate(([0], words > 0, [0])).astype(np.int8)))
        for start, stop in zip(ends[::2], ends[1::2], strict=True):
            if stop - start >= self.shortest:
                self._stream(words[start:stop].tolist(), int(start), hit, found)
        return hit, found

    def _stream(self, words: list[int], start: int, hit: np.ndarray, found: set[str]) -> None:
        state = matched = 0
        for i, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            state = self.next[state].get(word, 0)
            matched = matched + 1 if state else 0
            if matched < self.shortest:
                continue
            for size in (self.window, *self.short):
                if size <= matched and (window := tuple(words[i - size:i])) in self.items:
                    hit[start + i - size:start + i] = True
                    found |= self.items[window]


def read_items(items: DataFrame, text: str = "text", key: str = "item_id", window: int = WINDOW) -> ItemAutomaton:
    """The automaton of a table of items, whose size is checked first."""
    rows = items.select(F.col(key).cast("string").alias("key"), F.col(text).alias("text")).dropna(subset=["text"])
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    if size > 2 * MAX_ITEM_WORDS:
        raise ValueError(f"the items have {size} bytes; at most {2 * MAX_ITEM_WORDS} can be held in each task")
    return ItemAutomaton([(r["key"], plain_words(r["text"].encode())) for r in rows.collect()], window)


def overlap_column(spark: SparkSession, automaton: ItemAutomaton) -> Callable[[Column], Column]:
    """A column function giving each text's words, hits, items and hit spans."""

    def find(texts: pa.Array) -> pa.Array:
        sizes, hits, items, spans = [], [], [], []
        for text in utf8(texts):
            hit, found = automaton.hits(word_hashes(plain_text(text)))
            ends = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])).astype(np.int8))).tolist()
            sizes.append(len(hit))
            hits.append(int(hit.sum()))
            items.append(sorted(found))
            spans.append([{"first": a, "last": b - 1} for a, b in zip(ends[::2], ends[1::2], strict=True)])
        span = pa.struct([("first", pa.int64()), ("last", pa.int64())])
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(items, pa.list_(pa.string())),
             pa.array(spans, pa.list_(span))], names=["n_words", "n_hit", "items", "spans"])

    return text_column(spark, find, FOUND)


def is_contaminated(found: Column, one_in: int = ONE_IN) -> Column:
    return (found["n_hit"] > 0) & (one_in * found["n_hit"] >= found["n_words"])


def benchmark_overlap(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every document's hits: spans of words (from 0), items and verdict."""
    overlap = overlap_column(docs.sparkSession, read_items(items))
    found = F.col("found")
    return (docs.select("doc_id", overlap(F.col("text")).alias("found"))
            .select("doc_id", "found.*", is_contaminated(found).alias("contaminated")))


def overlap_digests(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``benchmark_overlap`` with the list of items as its count and SHA-256."""
    return benchmark_overlap(docs, items).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated", "spans")


def without_hits(automaton: ItemAutomaton, text: bytes) -> tuple[int, int, bytes | None]:
    """How many words a text has and how many are hit, and the text without the
    hit spans (null if there are none).  A cut can bring together the halves of
    another passage, so the rest is searched until it holds none."""
    counts, rest = None, None
    while True:
        plain = plain_text(text)
        hit, _ = automaton.hits(word_hashes(plain))
        counts = counts or (len(hit), int(hit.sum()))
        if not hit.any():
            return *counts, rest
        starts, stops = word_places(plain)
        ends = np.flatnonzero(np.diff(np.concatenate(([0], hit, [0])).astype(np.int8)))
        kept_from = [0, *stops[ends[1::2] - 1].tolist()]
        kept_to = [*starts[ends[::2]].tolist(), len(text)]
        text = rest = b"".join(text[a:b] for a, b in zip(kept_from, kept_to, strict=True))


def _searched(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents with ``_found``: their counts of words, and the text that
    stays if passages are cut."""
    automaton = read_items(items)

    def cut(texts: pa.Array) -> pa.Array:
        sizes, hits, rests = zip(*(without_hits(automaton, text or b"") for text in utf8(texts))) if len(texts) else ((),) * 3
        return pa.StructArray.from_arrays(
            [pa.array(sizes, pa.int64()), pa.array(hits, pa.int64()), pa.array(rests, pa.binary()).cast(pa.string())],
            names=["n_words", "n_hit", "rest"])

    found = text_column(docs.sparkSession, cut, "struct<n_words:bigint,n_hit:bigint,rest:string>")
    return docs.withColumn("_found", found(F.col("text")))


def _cut(searched: DataFrame) -> DataFrame:
    rest = F.col("_found.rest")
    changed = {"text": F.coalesce(rest, "text")}
    if "n_chars" in searched.columns:
        changed["n_chars"] = F.coalesce(F.length(rest).cast(searched.schema["n_chars"].dataType), "n_chars")
    return searched.withColumns(changed).drop("_found")


def cut_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """All documents, with the hit spans cut out of their texts.  What stands
    between other words stays; ``n_chars`` follows the text."""
    return _cut(_searched(docs, items))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """The documents without so much benchmark text, and with what they have of
    it cut out."""
    return _cut(_searched(docs, items).filter(~is_contaminated(F.col("_found"))))
