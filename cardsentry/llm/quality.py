"""Text quality rules: size and repetition counts, and how far a text's make-up
lies from that of its language.

For each language, all labelled documents together give two reference
histograms: classes of characters, and the language's most common words (with
one bin for all other words).  A text is compared with every language by the
Jensen-Shannon distance of both histograms and judged by the nearest one, so
the language need not be known.  Texts below a minimum length have histograms
too rough to judge and are decided by the plain rules alone.

Defined results: a null or empty text has no words and is rejected; without
any labelled text there is no reference, the distance is null and the plain
rules decide; repeated rows are judged alike, each on its own row.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import map_batches, text_column
from cardsentry.llm.words import utf8, window_hashes, word_hashes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Distances are judged from this many words on.
JUDGED_WORDS = 50
#: The largest accepted mean of the two distances (each from 0 to 1).
MAX_DISTANCE = 0.32
COMMON_WORDS = 60
#: Different words at which a task gives out its counts, which bounds its memory.
#: Spark adds them up again before it shuffles them.
HELD_WORDS = 100_000
SYMBOLS = b"#*$%&|<>"

#: Classes of characters: lower-case vowels, other lower-case letters,
#: capitals, digits, spaces, marks of ordinary prose, other ASCII characters,
#: and non-ASCII characters (counted at their first byte).
CHAR_CLASSES = (b"aeiou", b"bcdfghjklmnpqrstvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789",
                b" \t\n\r\x0b\x0c", b".,;:!?'\"()-")
_SPACES = 4
_OTHER, _WIDE, _INSIDE = len(CHAR_CLASSES), len(CHAR_CLASSES) + 1, len(CHAR_CLASSES) + 2
_CLASS_OF = np.array([next((i for i, c in enumerate(CHAR_CLASSES) if b in c),
                           _OTHER if b < 0x80 else _INSIDE if b < 0xC0 else _WIDE) for b in range(256)], np.uint8)

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "distance", "base_failed", "kept"]
VERDICT = ("struct<n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
           "distance:double,base_failed:boolean,kept:boolean>")


def char_classes(text: bytes) -> np.ndarray:
    """How many characters of each class the text has."""
    counts = np.bincount(_CLASS_OF[np.frombuffer(text, np.uint8)], minlength=_INSIDE + 1)
    return counts[:_INSIDE]


def repeated_words(hashes: np.ndarray, size: int = 3) -> int:
    """Words inside any run of ``size`` words that the text holds twice or more."""
    runs = window_hashes(hashes, size)
    order = np.argsort(runs, kind="stable")
    same = runs[order][1:] == runs[order][:-1]
    again = np.zeros(len(runs), bool)
    again[order[1:][same]] = True
    again[order[:-1][same]] = True
    inside = np.zeros(len(hashes), bool)
    for i in range(size):
        inside[i:i + len(runs)] |= again
    return int(inside.sum())


def duplicate_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [x for x in text.split(b"\n") if x and not x.isspace()]
    return len(lines) - len(set(lines))


def js_distances(rows: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Jensen-Shannon distance (base 2) of each row's histogram (one result row
    each) from each reference histogram (one result column each)."""
    p = rows / np.maximum(rows.sum(axis=1, keepdims=True), 1)
    out = np.empty((len(rows), len(references)))
    for k, reference in enumerate(references):
        q = reference / max(reference.sum(), 1)
        m = (p + q) / 2
        with np.errstate(divide="ignore", invalid="ignore"):
            apart = np.where(p > 0, p * np.log2(p / m), 0) + np.where(q > 0, q * np.log2(q / m), 0)
        out[:, k] = np.sqrt(np.clip(apart.sum(axis=1) / 2, 0, 1))
    return out


class CommonWords:
    """Counts a few common words in arrays of word hashes."""

    def __init__(self, place: dict[bytes, int]):
        by_hash = sorted((int(word_hashes(w)[0]), i) for w, i in place.items())
        self.hashes = np.array([h for h, _ in by_hash], np.uint64)
        self.places = np.array([i for _, i in by_hash], np.int64)
        self.maybe = np.zeros(1 << 16, bool)
        self.maybe[self.hashes & np.uint64(0xFFFF)] = True

    def histogram(self, words: np.ndarray) -> np.ndarray:
        """Bin 0 holds all words that are none of the common ones."""
        out = np.zeros(len(self.hashes) + 1, np.int64)
        if len(self.hashes):
            some = words[self.maybe[words & np.uint64(0xFFFF)]]
            at = np.minimum(np.searchsorted(self.hashes, some), len(self.hashes) - 1)
            out += np.bincount(self.places[at[self.hashes[at] == some]], minlength=len(out))
        out[0] = len(words) - out.sum()
        return out


def language_references(docs: DataFrame, text: str = "text", lang: str = "lang",
                        common_words: int = COMMON_WORDS) -> dict:
    """Histograms of every language over all documents labelled with one.

    Words are counted within each task first; only each language's
    ``common_words`` most frequent ones reach the driver."""
    labelled = docs.select(F.col(lang).alias("lang"), F.col(text).alias("text")).dropna()
    counts = (map_batches(labelled, _histograms, "lang string, class int, word binary, n bigint")
              .groupBy("lang", "class", "word").agg(F.sum("n").alias("n")))
    rank = F.row_number().over(Window.partitionBy("lang", F.col("class").isNull()).orderBy(F.desc("n"), "word"))
    rows = counts.withColumn("rank", rank).filter(F.col("rank") <= max(common_words, _INSIDE + 1)).collect()
    langs = sorted({r["lang"] for r in rows})
    top = sorted({bytes(r["word"]) for r in rows if r["class"] is None and r["rank"] <= common_words})
    words, chars = np.zeros((len(langs), len(top) + 1)), np.zeros((len(langs), _INSIDE))
    place = {w: i + 1 for i, w in enumerate(top)}
    for r in rows:
        if r["class"] is None and r["rank"] <= common_words:
            words[langs.index(r["lang"]), place[bytes(r["word"])]] = r["n"]
        elif r["class"] is not None and r["class"] < _INSIDE:
            chars[langs.index(r["lang"]), r["class"]] = r["n"]
        elif r["class"] == _INSIDE:
            words[langs.index(r["lang"]), 0] = r["n"]
    words[:, 0] -= words[:, 1:].sum(axis=1)
    return {"langs": langs, "place": place, "words": words, "chars": chars}


def _histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of character classes, of all words (class ``_INSIDE``) and of each
    word (class null), by language, given out whenever many words have gathered."""
    words: dict[str, Counter] = {}
    chars: dict[str, np.ndarray] = {}

    def given() -> pa.RecordBatch:
        rows = [(k, i, None, int(n)) for k, c in chars.items() for i, n in enumerate(c)]
        rows += [(k, None, w, n) for k, c in words.items() for w, n in c.items()]
        words.clear()
        chars.clear()
        cols = list(zip(*rows, strict=True)) or [()] * 4
        kinds = (pa.string(), pa.int32(), pa.binary(), pa.int64())
        return pa.record_batch([pa.array(c, t) for c, t in zip(cols, kinds, strict=True)],
                               ["lang", "class", "word", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
            found = text.split()
            words.setdefault(lang, Counter()).update(found)
            total = chars.setdefault(lang, np.zeros(_INSIDE + 1, np.int64))
            total[:_INSIDE] += char_classes(text)
            total[_INSIDE] += len(found)
        if sum(map(len, words.values())) > HELD_WORDS:
            yield given()
    yield given()


def quality_column(spark: SparkSession, references: dict, max_distance: float = MAX_DISTANCE,
                   judged_words: int = JUDGED_WORDS) -> Callable[[Column], Column]:
    """A column function giving each text's counts and verdict as one struct."""
    word_refs, char_refs = references["words"], references["chars"]

    def judge(texts: pa.Array) -> pa.Array:
        common = CommonWords(references["place"])
        counts, words_of, chars_of = [], [], []
        for text in utf8(texts):
            text = text or b""
            words = word_hashes(text)
            classes = char_classes(text)
            symbols = len(text) - len(text.translate(None, SYMBOLS))
            counts.append((len(words), classes.sum() - classes[_SPACES], symbols, duplicate_lines(text),
                           repeated_words(words)))
            words_of.append(common.histogram(words))
            chars_of.append(classes)
        table = np.array(counts, np.int64).reshape(-1, 5)
        n, repeats = table[:, 0], table[:, 4]
        failed = (n < MIN_WORDS) | (100 * repeats > MAX_REPEAT_PERCENT * n)
        unknown = n == 0
        if len(word_refs) and len(n):
            distance = ((js_distances(np.array(words_of), word_refs)
                         + js_distances(np.array(chars_of), char_refs)) / 2).min(axis=1)
        else:
            distance, unknown = np.zeros(len(n)), np.ones(len(n), bool)
        far = ~unknown & (n >= judged_words) & (distance > max_distance)
        fields = [*(pa.array(c) for c in table.T), pa.array(distance, mask=unknown), pa.array(failed),
                  pa.array(~failed & ~far)]
        return pa.StructArray.from_arrays(fields, names=FIELDS)

    return text_column(spark, judge, VERDICT)


def quality_report(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """Every document's id with its counts, distance and verdict."""
    judged = quality_column(docs.sparkSession, language_references(docs, text, lang))
    return docs.select("doc_id", judged(F.col(text)).alias("q")).select("doc_id", "q.*")


def keep_good(docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
    """The documents that pass all rules, with the columns they came with."""
    judged = quality_column(docs.sparkSession, language_references(docs, text, lang))
    return docs.filter(judged(F.col(text))["kept"])
