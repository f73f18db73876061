"""Toxicity scores from a factorization machine over hashed terms.

A text is the set of its terms: words, and word beginnings, which stand for all
inflected forms of a stem.  Each is hashed to one of ``2**SLOT_BITS`` slots.  Beside
a weight, every slot has a short vector; the products of two terms' vectors let
the model learn that a pair of terms means more than both apart, as an insult
beside the name of a group does.  The model is fitted by gradient descent on at
most ``TRAINING_ROWS`` labelled texts, chosen by a hash of their ids.

Fitting has two steps.  The first takes the terms that tell something alone.  The
second takes all terms in ``PAIR_TEXTS`` texts or more and explains by their pairs
what the first has left; it goes on while that helps on texts set aside.

Defined results: every text gets a score, null and empty ones that of a text
without terms; without labels of both kinds the score is the share of toxic
labels (0 without any).  Documents with several labels count with each; texts with
equal terms and label count once in training.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.language import held_out
from cardsentry.llm.shared import text_column
from cardsentry.llm.words import plain_text, utf8, word_and_stem_hashes

SLOT_BITS = 20
STEM_BYTES = (4, 6)
FACTORS = 8
TRAINING_ROWS = 12_000
#: Slots seen in fewer training texts carry no weight: a passage that some texts
#: copy from each other would make all its rare terms look telling.
MIN_TEXTS = 3
MIN_SHARE = 0.002
MIN_SIGNAL = 4.0
#: Texts that a term must be in to take part in pairs.
PAIR_TEXTS = 20
#: Passes over the training texts to learn pairs, and how many may bring nothing.
PASSES, PATIENCE = 40, 6
#: Training texts from which pairs are learned.
PAIR_ROWS = 4000
THRESHOLD = 0.3


def slots(text: bytes | None) -> np.ndarray:
    """The distinct slots of the text's terms: its words and their stems."""
    terms = np.concatenate(word_and_stem_hashes(plain_text(text), STEM_BYTES))
    return np.unique((terms >> np.uint64(64 - SLOT_BITS)).astype(np.int32))


def _packed_slots(texts: pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays([pa.array([slots(t).tobytes() for t in utf8(texts)], pa.binary())],
                                      names=["slots"])


def fit(docs: DataFrame, labels: DataFrame, text: str = "text", label: str = "toxic", key: str = "doc_id",
        rows: int = TRAINING_ROWS) -> dict:
    """The weights of a model trained on the labelled documents."""
    chosen = (labels.select(key, F.col(label).cast("int").alias("label")).dropna()
              .orderBy(F.xxhash64(key), key, "label").limit(rows))
    packed = text_column(docs.sparkSession, _packed_slots, "struct<slots:binary>")
    found = (docs.select(key, F.col(text).alias("text")).join(F.broadcast(chosen), key)
             .select("label", packed(F.col("text"))["slots"].alias("slots")).collect())
    found = sorted({(bytes(r["slots"]), int(r["label"] > 0)) for r in found})
    return train([np.frombuffer(s, np.int32) for s, _ in found], np.array([y for _, y in found], np.float32))


def telling_slots(texts: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    """The slots whose share of toxic texts lies ``MIN_SIGNAL`` standard errors
    or more from that of all texts; chance alone explains the rest."""
    used, inverse = np.unique(np.concatenate(texts), return_inverse=True)
    seen = np.bincount(inverse)
    toxic = np.bincount(inverse, np.repeat(y, [len(t) for t in texts]))
    share = y.mean()
    signal = np.abs(toxic - seen * share) / np.sqrt(seen * share * (1 - share))
    return used[(seen >= max(MIN_TEXTS, MIN_SHARE * len(texts))) & (signal >= MIN_SIGNAL)]


def train(texts: list[np.ndarray], y: np.ndarray) -> dict:
    """The model of a few thousand texts' slots and labels (0 or 1)."""
    share = float(y.mean()) if len(y) else 0.0
    if share in (0.0, 1.0):
        return {"bias": None, "share": share, "slots": np.empty(0, np.int32)}
    alone = train_alone(texts, y, share)
    some = np.random.default_rng(5).permutation(len(texts))[:PAIR_ROWS]
    chosen = [texts[i] for i in some]
    return joined(alone, train_pairs(chosen, y[some], np.array([raw_score(alone, t) for t in chosen], np.float32)))


def joined(a: dict, b: dict | None) -> dict:
    """One model whose raw score is the sum of both."""
    if b is None:
        return a
    used = np.union1d(a["slots"], b["slots"])
    w, v = np.zeros(len(used), np.float32), np.zeros((len(used), a["v"].shape[1] + b["v"].shape[1]), np.float32)
    for model, columns in ((a, slice(0, a["v"].shape[1])), (b, slice(a["v"].shape[1], None))):
        at = np.searchsorted(used, model["slots"])
        w[at] += model["w"]
        v[at, columns] = model["v"]
    return {"bias": a["bias"] + b["bias"], "share": a["share"], "slots": used, "w": w, "v": v}


def train_pairs(texts: list[np.ndarray], y: np.ndarray, given: np.ndarray, factors: int = FACTORS,
                batch: int = 100) -> dict | None:
    """What pairs of frequent terms add to the ``given`` raw scores; None if that is
    nothing on the texts set aside, which are every fifth."""
    used, seen = np.unique(np.concatenate(texts), return_counts=True)
    used = used[(seen >= PAIR_TEXTS) & (seen <= len(texts) - PAIR_TEXTS)]
    if not len(used):
        return None
    places = [np.searchsorted(used, t[np.isin(t, used)]) for t in texts]
    rng = np.random.default_rng(11)
    aside = np.arange(len(texts)) % 5 == 4
    w, v, bias = np.zeros(len(used), np.float32), rng.normal(0, 0.05, (len(used), factors)).astype(np.float32), 0.0
    sum_w, sum_v = np.full_like(w, 1e-4), np.full_like(v, 1e-4)

    def raw(some: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each entry's term and text, the texts' summed vectors and raw scores."""
        term = np.concatenate([places[i] for i in some])
        text = np.repeat(np.arange(len(some)), [len(places[i]) for i in some])
        of = v[term]
        total = np.stack([np.bincount(text, of[:, f], len(some)) for f in range(factors)], axis=1).astype(np.float32)
        own = np.bincount(text, (of ** 2).sum(axis=1), len(some))
        return term, text, total, given[some] + bias + np.bincount(text, w[term], len(some)) + ((total ** 2).sum(axis=1) - own) / 2

    def loss() -> float:
        some = np.flatnonzero(aside)
        return float(np.logaddexp(0, np.where(y[some] > 0, -1, 1) * raw(some)[3]).mean())

    best, kept, idle = float(np.logaddexp(0, np.where(y > 0, -1, 1) * given)[aside].mean()) * 0.99, None, 0
    for _ in range(PASSES):
        order = rng.permutation(np.flatnonzero(~aside))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            term, text, total, now = raw(some)
            off = (1 / (1 + np.exp(-np.clip(now, -30, 30))) - y[some]) / len(some)
            terms, at = np.unique(term, return_inverse=True)
            to_w = np.bincount(at, off[text], len(terms)) + 1e-5 * w[terms]
            each = off[text][:, None] * (total[text] - v[term])
            to_v = np.stack([np.bincount(at, each[:, f], len(terms)) for f in range(factors)], axis=1) + 1e-4 * v[terms]
            sum_w[terms] += to_w ** 2
            sum_v[terms] += to_v ** 2
            w[terms] -= 0.05 * to_w / np.sqrt(sum_w[terms])
            v[terms] -= 0.05 * to_v / np.sqrt(sum_v[terms])
            bias -= 0.05 * float(off.sum())
        now, idle = loss(), idle + 1
        if now < best:
            best, kept, idle = now, {"bias": bias, "slots": used, "w": w.copy(), "v": v.copy()}, 0
        if idle >= PATIENCE:
            break
    return kept


def train_alone(texts: list[np.ndarray], y: np.ndarray, share: float, steps: int = 2500, factors: int = FACTORS,
                batch: int = 200) -> dict:
    """The model of the terms that tell something alone."""
    used = telling_slots(texts, y)
    if not len(used):
        return {"bias": float(np.log(share / (1 - share))), "share": share, "slots": used,
                "w": np.empty(0, np.float32), "v": np.empty((0, factors), np.float32)}
    places = []
    for t in texts:
        at = np.minimum(np.searchsorted(used, t), len(used) - 1)
        places.append(at[used[at] == t])
    rng = np.random.default_rng(7)
    w, v = np.zeros(len(used), np.float32), rng.normal(0, 0.01, (len(used), factors)).astype(np.float32)
    bias, sums = np.float32(np.log(share / (1 - share))), [np.full_like(w, 1e-6), np.full_like(v, 1e-6)]
    bias_sum = 1e-6
    for _ in range(-(-steps * batch // len(texts))):
        order = rng.permutation(len(texts))
        for start in range(0, len(order), batch):
            some = order[start:start + batch]
            x = np.zeros((len(some), len(used)), np.float32)
            for j, i in enumerate(some):
                x[j, places[i]] = 1
            xv = x @ v
            raw = bias + x @ w + 0.5 * ((xv ** 2).sum(axis=1) - x @ (v ** 2).sum(axis=1))
            off = ((1 / (1 + np.exp(-np.clip(raw, -30, 30)))) - y[some]) / len(some)
            to_w = x.T @ off + 1e-5 * w
            to_v = x.T @ (off[:, None] * xv) - v * (x.T @ off)[:, None] + 1e-4 * v
            for value, slope, total in ((w, to_w, sums[0]), (v, to_v, sums[1])):
                total += slope ** 2
                value -= 0.1 * slope / np.sqrt(total)
            # Terms that carry no signal are drawn to a weight of nothing.
            w[:] = np.sign(w) * np.maximum(np.abs(w) - 1e-4, 0)
            bias_sum += float(off.sum()) ** 2
            bias -= np.float32(0.1 * off.sum() / np.sqrt(bias_sum))
    return {"bias": float(bias), "share": share, "slots": used, "w": w, "v": v}


def score(model: dict, text_slots: np.ndarray) -> float:
    if model["bias"] is None:
        return model["share"]
    return float(1 / (1 + np.exp(-np.clip(raw_score(model, text_slots), -30, 30))))


def raw_score(model: dict, text_slots: np.ndarray) -> float:
    used = model["slots"]
    if not len(used):
        return model["bias"]
    at = np.minimum(np.searchsorted(used, text_slots), len(used) - 1)
    at = at[used[at] == text_slots]
    v = model["v"][at]
    return model["bias"] + float(model["w"][at].sum()) + 0.5 * float((v.sum(axis=0) ** 2 - (v ** 2).sum(axis=0)).sum())


def toxicity_column(spark: SparkSession, model: dict) -> Callable[[Column], Column]:
    """A column function giving each text's score from 0 to 1."""

    def scores(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays([pa.array([score(model, slots(t)) for t in utf8(texts)], pa.float64())],
                                          names=["score"])

    return text_column(spark, scores, "struct<score:double>")


def document_toxicity(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """A score for every document, learned from the labels outside the held-out
    quarter."""
    model = fit(docs, labels.filter(~held_out(F.col("doc_id"))))
    toxicity = toxicity_column(docs.sparkSession, model)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text")).alias("t"))
            .select("doc_id", "held_out", "t.score", (F.col("t.score") >= threshold).cast("int").alias("predicted")))
