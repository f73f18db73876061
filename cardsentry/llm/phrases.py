"""Phrases whose words belong together, mined from all documents of a language.

A phrase is a run of two to four words with no punctuation or line break inside.
Counting every run would shuffle more than the text itself, and only phrases seen
``MIN_COUNT`` times matter.  All parts of such a phrase are at least as frequent
(Toivonen's method):

1. A sample of the documents proposes phrases.
2. A pass over all documents counts them, and also their negative border: the
   phrases that were not proposed though both their parts were.  These counts are
   exact.
3. If a phrase of the border turns out frequent, longer ones may have been missed.
   Each of those has such a phrase in it.  So one more pass, which counts all that
   have one in them, closes the border.

Which phrases are proposed is kept in a filter of fixed size.  Phrases that it lets
through by chance are counted in vain, which changes no result.  Phrases are told
apart by 64-bit hashes.

Defined results: null texts have no words, documents without a language count as
``und``, repeated rows count each time; long words and texts are taken whole.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import map_batches, store
from cardsentry.llm.words import mixed, utf8, window_hashes, word_hashes, word_places

LONGEST = 4
MIN_COUNT = 30
TOP = 2000
UNKNOWN = "und"
#: A phrase goes if a longer one with it has so many percent of its places.
COVERED_PERCENT = 80
#: One document in so many is sampled, and how often a phrase must occur there.
SAMPLE_ONE_IN = 4
SAMPLE_COUNT = 4
#: One document in so many is asked first for the words of frequent phrases.
WORDS_ONE_IN = 8
#: Bits of the filter of proposed phrases (8 MB).
FILTER_BITS = 26
SHIFTS = (38, 19, 0)
#: Bytes of text that are split into words at a time.
TOGETHER = 1 << 20
#: Phrases that a task gathers before it adds up equal ones.
GATHERED = 2_000_000
#: Frequent phrases whose words a task remembers to have given.
REMEMBERED = 1_000_000

_ENDS = b".,;:!?\n\x0b\x0c\r"
_TABLE = bytes(10 if b in _ENDS else b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


@lru_cache(maxsize=4096)
def _seed(lang: str) -> np.uint64:
    return np.frombuffer(hashlib.sha256(lang.encode()).digest()[:8], np.uint64)[0]


class Runs:
    """The runs of words of some texts: ``grams[k]`` has the hash of the k words from
    each place on, and ``whole[k]`` tells whether they stand in one piece."""

    def __init__(self, langs: list[str], texts: list[bytes]):
        self.langs, self.text = langs, b"\n".join(texts)
        words = word_hashes(self.text)
        self.starts, self.ends = word_places(self.text)
        begins = np.cumsum([0, *(len(t) + 1 for t in texts[:-1])])
        self.owner = np.searchsorted(begins, self.starts, "right") - 1
        seed = np.array([_seed(lang) for lang in langs], np.uint64)[self.owner]
        piece = np.searchsorted(np.flatnonzero(np.frombuffer(self.text, np.uint8) == 10), self.starts)
        self.grams, self.whole = {}, {}
        for k in range(1, LONGEST + 1):
            runs = window_hashes(words, k)
            self.grams[k] = mixed(runs + seed[:len(runs)] + np.uint64(k))
            self.whole[k] = piece[:len(runs)] == piece[k - 1:]

    @classmethod
    def of(cls, batches: Iterator[pa.RecordBatch]) -> Iterator[Runs]:
        """The runs of all rows (lang, text), for a few texts at a time."""
        langs, texts, size = [], [], 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), utf8(batch.column(1)), strict=True):
                langs.append(UNKNOWN if lang is None else lang)
                texts.append((text or b"").translate(_TABLE))
                size += len(texts[-1]) + 1
                if size > TOGETHER:
                    yield cls(langs, texts)
                    langs, texts, size = [], [], 0
        if texts:
            yield cls(langs, texts)

    def phrase(self, at: int, k: int) -> str:
        return b" ".join(self.text[self.starts[i]:self.ends[i]] for i in range(at, at + k)).decode()


@lru_cache(maxsize=4096)
def language_hash(lang: str) -> int:
    """The name under which all words of a language are counted."""
    return int(mixed(np.array([_seed(lang)])).view(np.int64)[0])


class Filter:
    """A set of hashes that may seem to hold a few more.  Each sets one bit for each
    of ``SHIFTS``."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @classmethod
    def of(cls, grams: DataFrame) -> Filter:
        places = F.array(*(F.shiftrightunsigned("gram", by).bitwiseAND(F.lit((1 << FILTER_BITS) - 1)) for by in SHIFTS))
        rows = (grams.select(F.explode(places).alias("place")).groupBy(F.shiftright("place", 6).alias("at"))
                .agg(F.bit_or(F.expr("shiftleft(1L, int(place % 64))")).alias("bits")).toArrow())
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[rows["at"].to_numpy()] = rows["bits"].to_numpy().view(np.uint64)
        return cls(bits)

    def holds(self, grams: np.ndarray) -> np.ndarray:
        held = np.arange(len(grams))
        for by in SHIFTS:
            place = grams[held] >> np.uint64(by) & np.uint64((1 << FILTER_BITS) - 1)
            held = held[(self.bits[place >> np.uint64(6)] >> (place & np.uint64(63)) & np.uint64(1)).astype(bool)]
        out = np.zeros(len(grams), bool)
        out[held] = True
        return out

    def empty(self) -> bool:
        return not self.bits.any()


def phrase_counts(docs: DataFrame, proposed: Filter | None, failed: Filter | None = None) -> DataFrame:
    """(gram, n): how often phrases occur in ``docs`` (lang, text).

    Without ``failed``, these are all single words, each language's words together,
    and the phrases whose two parts, without the first and without the last word,
    were ``proposed`` (all phrases, if that is None).  With ``failed``, they are the
    other phrases, as far as one that failed stands in them."""
    shared = docs.sparkSession.sparkContext.broadcast((proposed, failed))

    def added(parts: list[np.ndarray]) -> pa.RecordBatch:
        grams, n = np.unique(np.concatenate(parts), return_counts=True)
        return pa.record_batch([grams.view(np.int64), n.astype(np.int64)], ["gram", "n"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, broken = shared.value
        parts, size, words = [np.empty(0, np.uint64)], 0, {}
        for runs in Runs.of(batches):
            if broken is None:
                for k, n in enumerate(np.bincount(runs.owner, minlength=len(runs.langs)).tolist()):
                    words[runs.langs[k]] = words.get(runs.langs[k], 0) + n
                parts.append(runs.grams[1])
            touched = np.zeros(len(runs.grams[1]), bool)
            for k in range(2, LONGEST + 1):
                held = None if wanted is None else wanted.holds(runs.grams[k - 1])
                known = runs.whole[k] if held is None else held[:-1] & held[1:] & runs.whole[k]
                if broken is not None:
                    touched |= broken.holds(runs.grams[k - 1])
                    touched = touched[:-1] | touched[1:]
                    known = touched & runs.whole[k] & ~known
                parts.append(runs.grams[k][known])
            size += sum(map(len, parts[-LONGEST:]))
            if size > GATHERED:
                yield added(parts)
                parts, size = parts[:1], 0
        yield added(parts)
        yield pa.record_batch([pa.array(map(language_hash, words), pa.int64()), pa.array(words.values(), pa.int64())],
                              ["gram", "n"])

    return map_batches(docs, count, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))


def frequent_phrases(docs: DataFrame, sample: DataFrame, min_count: int = MIN_COUNT) -> DataFrame:
    """(gram, n) of all phrases and words that occur ``min_count`` times in ``docs``,
    and of each language's words together.  ``sample`` only decides how much is
    counted in vain."""
    guess = store(phrase_counts(sample, None).filter(F.col("n") >= SAMPLE_COUNT), "proposed-phrases")
    proposed = Filter.of(guess)
    frequent = store(phrase_counts(docs, proposed).filter(F.col("n") >= min_count), "frequent-phrases")
    failed = Filter.of(frequent.join(guess, "gram", "left_anti"))
    if failed.empty():
        return frequent
    missed = phrase_counts(docs, proposed, failed).filter(F.col("n") >= min_count)
    return frequent.unionByName(store(missed, "missed-phrases"))


def phrase_texts(docs: DataFrame, few: DataFrame, frequent: DataFrame) -> DataFrame:
    """The words of all frequent phrases, as ``texts_in`` gives them.  Nearly all are
    in ``few`` of the documents; only for the others are all documents read, so that
    not every task gives every phrase."""
    found = store(texts_in(few, frequent), "phrase-texts")
    rest = store(frequent.join(found, "gram", "left_anti"), "phrases-without-text")
    return found.unionByName(texts_in(docs, rest).join(rest, "gram", "left_semi"))


def texts_in(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The words of the frequent phrases in ``docs``, and of some others: (gram, lang, phrase), the hashes of what stands
    before and after each cut, those of shorter phrases inside, and the language's."""
    shared = docs.sparkSession.sparkContext.broadcast(Filter.of(frequent))
    names = ["gram", "lang", "phrase", "heads", "tails", "inner", "words"]

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, given = shared.value, np.empty(0, np.int64)
        for runs in Runs.of(batches):
            signed = {k: grams.view(np.int64) for k, grams in runs.grams.items()}
            for k in range(2, LONGEST + 1):
                at = np.flatnonzero(runs.whole[k] & wanted.holds(runs.grams[k]))
                grams, first = np.unique(signed[k][at], return_index=True)
                new = np.flatnonzero(np.searchsorted(given, grams, "left") == np.searchsorted(given, grams, "right"))
                given = np.sort(np.concatenate((given, grams[new])))
                at = at[first[new]]
                part = lambda pieces: pa.FixedSizeListArray.from_arrays(
                    pa.array(np.stack([signed[n][at + start] for start, n in pieces], axis=1).ravel()),
                    len(pieces)).cast(pa.list_(pa.int64())) if pieces else pa.array([[]] * len(at), pa.list_(pa.int64()))
                langs = [runs.langs[i] for i in runs.owner[at]]
                yield pa.record_batch([
                    pa.array(grams[new]), pa.array(langs, pa.string()),
                    pa.array([runs.phrase(i, k) for i in at.tolist()], pa.string()),
                    part([(0, n) for n in range(1, k)]), part([(n, k - n) for n in range(1, k)]),
                    part([(start, n) for n in range(2, k) for start in range(k - n + 1)]),
                    pa.array(map(language_hash, langs), pa.int64())], names)
            if len(given) > REMEMBERED:
                given = given[:0].copy()

    texts = map_batches(docs, named, "gram long, lang string, phrase string, heads array<long>, tails array<long>, "
                                     "inner array<long>, words long")
    return texts.groupBy("gram").agg(F.first(F.struct(*names[1:])).alias("t")).select("gram", "t.*")


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, key: str = "doc_id") -> DataFrame:
    """The phrases of each language (columns lang and text) that hold together best.

    Of the ways to cut a phrase in two, the worst counts: the share of the parts'
    places (l and r) at which the whole stands (a), in millionths.  Phrases that
    mostly occur inside a longer one are left out."""
    texts = docs.select("lang", "text")
    one_in = lambda n: docs.filter(F.pmod(F.xxhash64(key, "text"), F.lit(n)) == 0).select("lang", "text")
    frequent = frequent_phrases(texts, one_in(SAMPLE_ONE_IN), min_count)
    found = store(phrase_texts(texts, one_in(WORDS_ONE_IN), frequent).join(frequent.withColumnRenamed("n", "a"), "gram"), "phrases")
    part = lambda gram, n: frequent.select(F.col("gram").alias(gram), F.col("n").alias(n))
    cuts = (found.select("gram", "a", F.posexplode(F.arrays_zip("heads", "tails")).alias("cut", "part"))
            .select("gram", "a", "cut", F.col("part.heads").alias("head"), F.col("part.tails").alias("tail"))
            .join(part("head", "l"), "head").join(part("tail", "r"), "tail"))
    # As decimals, since the product may not fit 64 bits.
    score = F.expr("(2000000BD * cast(a AS decimal(20, 0))) div (cast(l AS decimal(20, 0)) + r)")
    worst = cuts.groupBy("gram").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("w"))
    longer = found.select(F.explode("inner").alias("gram"), "a").groupBy("gram").agg(F.max("a").alias("longer"))
    covered = F.expr(f"100BD * longer >= {COVERED_PERCENT}BD * a")
    kept = (found.join(longer, "gram", "left").filter(F.col("longer").isNull() | ~covered).join(worst, "gram")
            .select("lang", "phrase", "a", "words", "w.l", "w.r", "w.score"))
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = kept.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= top)
    return (ranked.join(part("words", "n"), "words")
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
