"""Language identification with a string kernel.

The kernel of two texts counts the character n-grams (2 and 3 bytes of UTF-8,
letters in lower case, everything else a blank) present in both, divided by the
geometric mean of their own counts.  A few landmark texts of each language span
a Nystroem approximation of that kernel; kernel ridge regression, one language
against the rest, is solved in its space.  Scoring a batch of texts is then two
matrix products: n-gram presence by landmarks, and landmarks by languages.

Training uses at most ``PER_LANGUAGE`` labelled texts of each of the
``MAX_LANGUAGES`` most frequent languages, chosen by a hash of their ids.

Defined results: null texts and texts without a letter are ``und`` with score
0; so is every text when nothing is labelled.  Ties go to the language that
sorts first.  Repeated rows are each scored on their own.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import text_column
from cardsentry.llm.words import utf8

PER_LANGUAGE = 250
MAX_LANGUAGES = 100
LANDMARKS = 40
RIDGE = 1e-3
UNKNOWN = "und"
#: Texts are kept from this score on: short ones in a known language stay above.
MIN_SCORE = 0.3
#: N-grams seen in fewer training texts than this are left out of the products.
MIN_TEXTS = 2
#: Texts scored in one matrix product.
BLOCK = 64

_LETTERS = bytes(b if 0x61 <= b <= 0x7A or b >= 0x80 else b + 32 if 0x41 <= b <= 0x5A else 0x20 for b in range(256))
_ASCII_LETTER = re.compile(rb"[A-Za-z]")


def has_letter(text: bytes | None) -> bool:
    if not text:
        return False
    return bool(_ASCII_LETTER.search(text)) or any(map(str.isalpha, text.decode("utf-8", "ignore")))


def ngrams(text: bytes) -> np.ndarray:
    """The distinct 2- and 3-grams of the text as sorted codes."""
    text = b" " + b" ".join(text.translate(_LETTERS).split()) + b" "
    a = np.frombuffer(text, np.uint8).astype(np.uint32)
    codes = np.concatenate((a[:-1] << 8 | a[1:], (a[:-2] + 1) << 16 | a[1:-1] << 8 | a[2:]))
    codes.sort()
    return codes[np.concatenate(([True], codes[1:] != codes[:-1]))]


def training_texts(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
                   per_language: int = PER_LANGUAGE) -> DataFrame:
    """A bounded choice of labelled texts: (lang, text)."""
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text"), F.col(key).alias("key")).dropna(
        subset=["lang", "text"])
    most = [r["lang"] for r in rows.groupBy("lang").count().orderBy(F.desc("count"), "lang")
            .limit(MAX_LANGUAGES).collect()]
    order = Window.partitionBy("lang").orderBy(F.xxhash64("key"), F.xxhash64("text"))
    return (rows.filter(F.col("lang").isin(most)).withColumn("n", F.row_number().over(order))
            .filter(F.col("n") <= per_language).select("lang", "text"))


def fit(labelled: DataFrame, text: str = "text", lang: str = "lang", key: str = "doc_id",
        per_language: int = PER_LANGUAGE, landmarks: int = LANDMARKS) -> dict:
    """The classifier: n-gram codes, landmark matrix and language weights."""
    chosen = training_texts(labelled, text, lang, key, per_language)
    grams = text_column(labelled.sparkSession, _packed_ngrams, "struct<grams:binary>")
    rows = chosen.select("lang", grams(F.col("text"))["grams"].alias("grams")).filter("grams is not null").collect()
    rows = sorted((r["lang"], bytes(r["grams"])) for r in rows)
    if not rows:
        return {"langs": []}
    langs = sorted({k for k, _ in rows})
    texts = [np.frombuffer(g, np.uint32) for _, g in rows]
    codes, seen = np.unique(np.concatenate(texts), return_counts=True)
    codes = codes[seen >= min(MIN_TEXTS, seen.max())]
    presence = np.zeros((len(texts), len(codes)), np.float32)
    for i, t in enumerate(texts):
        presence[i, np.searchsorted(codes, t[np.isin(t, codes)])] = 1
    norm = np.sqrt([len(t) for t in texts], dtype=np.float32)
    label = np.array([langs.index(k) for k, _ in rows])
    marks = np.concatenate([np.flatnonzero(label == k)[:landmarks] for k in range(len(langs))])
    to_marks = presence[marks].T / norm[marks]
    kernel = (presence @ to_marks / norm[:, None]).astype(np.float64)
    values, vectors = np.linalg.eigh(kernel[marks])
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = np.hstack([kernel @ whiten, np.ones((len(texts), 1))])
    target = np.where(label[:, None] == np.arange(len(langs)), 1.0, -1.0)
    # Languages with few texts weigh as much as those with many.
    weight = (1 / np.bincount(label))[label][:, None]
    solved = np.linalg.solve(features.T @ (features * weight) + RIDGE * np.eye(features.shape[1]),
                             features.T @ (target * weight))
    return {"langs": langs, "codes": codes, "to_marks": np.ascontiguousarray(to_marks, np.float32),
            "weights": (whiten @ solved[:-1]).astype(np.float32), "bias": solved[-1].astype(np.float32)}


def _packed_ngrams(texts: pa.Array) -> pa.Array:
    rows = [ngrams(t).tobytes() if has_letter(t) else None for t in utf8(texts)]
    return pa.StructArray.from_arrays([pa.array(rows, pa.binary())], names=["grams"])


def language_column(spark: SparkSession, model: dict) -> Callable[[Column], Column]:
    """A column function giving each text's language and score (0 to 1; above a
    half, the language's own classifier accepts the text)."""
    langs = model["langs"]

    def predict(texts: pa.Array) -> pa.Array:
        found, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
        rows = utf8(texts)
        known = [i for i, t in enumerate(rows) if langs and has_letter(t)]
        codes = model.get("codes")
        for start in range(0, len(known), BLOCK):
            block = known[start:start + BLOCK]
            presence = np.zeros((len(block), len(codes)), np.float32)
            norm = np.ones((len(block), 1), np.float32)
            for j, i in enumerate(block):
                own = ngrams(rows[i])
                place = np.minimum(np.searchsorted(codes, own), len(codes) - 1)
                presence[j, place[codes[place] == own]] = 1
                norm[j] = np.sqrt(len(own))
            margin = (presence @ model["to_marks"] / norm) @ model["weights"] + model["bias"]
            best = margin.argmax(axis=1)
            scores[block] = np.clip((margin.max(axis=1) + 1) / 2, 0, 1)
            for i, k in zip(block, best, strict=True):
                found[i] = langs[k]
        return pa.StructArray.from_arrays([pa.array(found, pa.string()), pa.array(scores)],
                                          names=["lang_pred", "score"])

    return text_column(spark, predict, "struct<lang_pred:string,score:double>")


def held_out(key: Column, parts: int = 4, part: int = 2) -> Column:
    """Whether a row belongs to the part that training never sees."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % parts == part, F.lit(False))


def document_languages(docs: DataFrame) -> DataFrame:
    """The language of every document, learned from the labelled ones outside
    the held-out quarter."""
    fold = held_out(F.col("doc_id"))
    language = language_column(docs.sparkSession, fit(docs.filter(~fold)))
    return (docs.select("doc_id", fold.alias("held_out"), language(F.col("text")).alias("l"))
            .select("doc_id", "held_out", "l.*"))


def keep_identified(docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """The documents in a language that the classifier knows, as they came; those
    without a ``lang`` get the one that was found.  Null and empty texts go."""
    language = language_column(docs.sparkSession, fit(docs.filter(~held_out(F.col("doc_id")))))
    row = F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")
    known = docs.select(row, language(F.col("text")).alias("found")).filter(
        (F.col("found.lang_pred") != UNKNOWN) & (F.col("found.score") >= min_score))
    return known.withColumn("row", F.col("row").withField("lang", F.coalesce("row.lang", "found.lang_pred"))).select("row.*")
