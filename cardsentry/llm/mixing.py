"""Mixing documents so that the tokens of each domain meet target weights.

A document need not belong to one domain.  A classifier, learned from a bounded
number of labelled rows of every domain, gives each document a posterior over the
domains; its tokens count for every domain by that share.  Projected-gradient
least squares then finds a rate of at least 0 for every document, such that the
expected tokens of each domain match the targets.  A rate of 2 means twice in
the mix, 0.5 every other time.

Of the rates that fit best, those nearest to 1 are wanted.  They are 1 plus a
push for each domain, weighted by the document's posterior, and projected onto 0
and more.  So documents keep no state: a step changes only the pushes, by the
gradient scaled with the domains' matrix of summed posterior products.  All work
on documents is DataFrame functions.

Defined results: documents without known words have the domains' overall shares;
null texts have no tokens; without labels all rates are 1.  Rows that share an
id (or have none) are one document with one rate.  A target for a domain without
labelled words is an error; targets that no rates meet are met as nearly as
possible, with a warning.
"""

from __future__ import annotations

import warnings

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.shared import store

#: Labelled rows of each domain to learn from, at most.
DOMAIN_ROWS = 1_000
#: Words that tell a domain from the others, at most; each is in so many of its
#: rows, or in half of them if there are few.
DOMAIN_TERMS = 500
MIN_ROWS = 5
#: How much nearness to 1 counts beside the targets.
NEARNESS = 1e-6
#: Shares of all tokens: what the gradient may be at the end, and what is reported.
FLAT, TOLERANCE = 1e-6, 0.001


def _words(text: Column) -> Column:
    """What stands between the six ASCII white-space characters."""
    return F.filter(F.split(F.translate(text, "\t\n\r\x0b\x0c", " " * 5), " "), lambda w: w != "")


def _sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda a, b: a + b)


def _numbers(values: list[float]) -> Column:
    return F.array(*(F.lit(float(v)) for v in values))


def domain_terms(docs: DataFrame, domain: str) -> tuple[list[str], list[float], DataFrame | None]:
    """The domains, their shares, and (word, weights): how much more often than
    elsewhere each domain has the word, as logarithms."""
    labelled = (docs.select("doc_id", "text", F.col(domain).cast("string").alias("domain"))
                .filter(F.col("domain").isNotNull() & F.col("text").rlike(r"[^ \t\n\r\x0B\f]")))
    counts = store(labelled.groupBy("domain").agg(F.count("*").alias("all")), "domains")
    sizes = {r["domain"]: r["all"] for r in counts.orderBy(F.desc("all"), "domain").collect()}
    if not sizes:
        return [], [], None
    # A hash leaves about twice the wanted rows before they are put in order.
    picked = F.pmod(F.xxhash64("text", "doc_id"), F.lit(1 << 40)) * F.col("all") < 2.0 * DOMAIN_ROWS * (1 << 40)
    order = Window.partitionBy("domain").orderBy(F.xxhash64("doc_id", "text"))
    chosen = (labelled.join(F.broadcast(counts), "domain").filter(picked).withColumn("n", F.row_number().over(order))
              .filter(F.col("n") <= DOMAIN_ROWS))
    rows = store(chosen.select("domain", F.array_distinct(_words(F.col("text"))).alias("words")), "labelled-words")
    read = {r["domain"]: r["count"] for r in rows.groupBy("domain").count().collect()}
    names = list(sizes)
    seen = (rows.select("domain", F.explode("words").alias("word")).groupBy("word", "domain").count().groupBy("word")
            .agg(F.map_from_entries(F.collect_list(F.struct("domain", "count"))).alias("seen")))
    held = F.transform(F.array(*map(F.lit, names)), lambda name: F.coalesce(F.col("seen")[name], F.lit(0)).cast("double"))
    total = _numbers([read[n] for n in names])
    mean = _sum(F.zip_with("held", total, lambda n, size: n / size)) / len(names)
    # A domain with few rows is drawn to the mean, as it says little of a word.
    weights = F.zip_with("held", total, lambda n, size: F.log((n / F.col("mean") + 1) / (size + 1)))
    words = (seen.select("word", held.alias("held")).select("word", "held", mean.alias("mean"))
             .select("word", "held", weights.alias("weights")))
    least = _numbers([min(MIN_ROWS, -(-read[n] // 2)) for n in names])
    gain = F.transform("held", lambda n, k: F.struct(
        k.alias("k"), F.when(n >= least[k], n / total[k] * F.col("weights")[k]).alias("gain")))
    best = Window.partitionBy("own.k").orderBy(F.desc("own.gain"), "word")
    terms = (words.select("word", "weights", F.explode(F.filter(gain, lambda g: g["gain"] > 0)).alias("own"))
             .withColumn("n", F.row_number().over(best)).filter(F.col("n") <= DOMAIN_TERMS)
             .groupBy("word").agg(F.first("weights").alias("weights")))
    return names, [n / sum(sizes.values()) for n in sizes.values()], store(terms, "domain-terms")


def posteriors(docs: DataFrame, domain: str) -> tuple[list[str], DataFrame]:
    """The domains, and (doc_id, tokens, p) of every document; ``p`` has its share
    of each domain."""
    names, shares, terms = domain_terms(docs, domain)
    words = docs.select("doc_id", _words(F.coalesce("text", F.lit(""))).alias("words"))
    if terms is None:
        return [], words.groupBy("doc_id").agg(F.sum(F.size("words")).alias("tokens"))
    # The list of terms has at most DOMAIN_TERMS rows for each domain.
    each = words.select("doc_id", F.explode_outer("words").alias("word")).join(F.broadcast(terms), "word", "left")
    sums = each.groupBy("doc_id").agg(
        F.count("word").alias("tokens"), F.count("weights").alias("known"),
        F.array(*(F.coalesce(F.sum(F.col("weights")[k]), F.lit(0.0)) for k in range(len(names)))).alias("sums"))
    # Words of a text depend on each other: their evidence grows with the root
    # of their number.
    raw = F.zip_with("sums", _numbers(np.log(shares)), lambda s, share: share + s / F.sqrt(F.greatest("known", F.lit(1))))
    scaled = (sums.select("doc_id", "tokens", raw.alias("raw")).withColumn("top", F.array_max("raw"))
              .select("doc_id", "tokens", F.transform("raw", lambda r: F.exp(r - F.col("top"))).alias("e"))
              .withColumn("total", _sum(F.col("e"))))
    return names, scaled.select("doc_id", "tokens", F.transform("e", lambda e: e / F.col("total")).alias("p"))


def _rate(push: np.ndarray) -> Column:
    return F.greatest(F.lit(0.0), 1 + _sum(F.zip_with("p", _numbers(push), lambda p, x: p * x)))


def fit_pushes(table: DataFrame, names: list[str], weights: list[float]) -> np.ndarray:
    """The push of each domain with which the rates meet the weights."""
    size = len(names)

    def sums(push: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, float]:
        """Each domain's tokens before and after, the matrix of posterior
        products of documents in the mix, and the squared rates."""
        each = (table.select("tokens", "p", _rate(push).alias("rate"))
                .select("p", "rate", F.posexplode("p").alias("k", "own"), "tokens").withColumn("part", F.col("tokens") * F.col("own")))
        rows = each.groupBy("k").agg(
            F.sum("part"), F.sum(F.col("part") * F.col("rate")), F.sum(F.col("part") * F.col("rate") ** 2),
            *(F.sum(F.when(F.col("rate") > 0, F.col("part") * F.col("p")[j]).otherwise(0.0)) for j in range(size))).collect()
        found = np.zeros((size, 3 + size))
        for row in rows:
            found[row["k"]] = row[1:]
        return found[:, 0], found[:, 1], found[:, 3:], float(found[:, 2].sum())

    push = np.zeros(size)
    before, after, products, squares = sums(push)
    tokens = before.sum()
    if not tokens:
        return push
    wanted = tokens * np.array(weights) / (sum(weights) or 1)
    near = NEARNESS * np.maximum(before, 1e-9 * tokens)
    height = lambda squares, push: squares / 2 - wanted @ push + near @ push ** 2 / 2
    step = 1.0
    while np.abs(slope := after - wanted + near * push).max() > FLAT * tokens and step > 1e-9:
        way = -np.linalg.solve(products + np.diag(near), slope)
        step = 1.0
        # Where documents leave or enter the mix, a full step can go too far.
        while step > 1e-9:
            there = push + step * way
            _, after_there, products_there, squares_there = sums(there)
            if height(squares_there, there) <= height(squares, push) + 1e-4 * step * (slope @ way):
                push, after, products, squares = there, after_there, products_there, squares_there
                break
            step /= 4
    missed = {n: f"{a / tokens:.4f} for {w / tokens:.4f}" for n, a, w in zip(names, after, wanted, strict=True)
              if abs(a - w) > TOLERANCE * tokens}
    if missed:
        warnings.warn(f"no rates meet these targets (shares of all tokens): {missed}", stacklevel=2)
    return push


def mixing_rates(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """(doc_id, tokens, domain, membership, rate) of every document.  ``targets``
    are weights of domains, equal ones if not given; the mix has as many tokens
    as the documents."""
    names, table = posteriors(docs, domain)
    if unknown := sorted(n for n, w in (targets or {}).items() if w and n not in names):
        raise ValueError(f"no labelled text to learn these domains from: {unknown}")
    if not names:
        return table.select("doc_id", "tokens", F.lit(None).cast("string").alias("domain"),
                            F.lit(None).cast("double").alias("membership"), F.lit(1.0).alias("rate"))
    table = store(table, "domain-posteriors")
    push = fit_pushes(table, names, [float((targets or dict.fromkeys(names, 1.0)).get(n, 0.0)) for n in names])
    best = F.array_max("p")
    name = F.array(*map(F.lit, names))[(F.array_position("p", best) - 1).cast("int")]
    return table.select("doc_id", "tokens", name.alias("domain"), best.alias("membership"), _rate(push).alias("rate"))


def mix(docs: DataFrame, domain: str = "lang", targets: dict[str, float] | None = None) -> DataFrame:
    """The documents of the mix, with ``copies``: how often each is in it.  The
    fraction of a rate is decided by a hash of the id."""
    rates = mixing_rates(docs, domain, targets)
    chance = F.pmod(F.xxhash64("doc_id", F.lit("mix")), F.lit(1 << 30)) / float(1 << 30)
    drawn = rates.select(F.col("doc_id").alias("_id"), F.floor(F.col("rate") + chance).cast("int").alias("copies"))
    return (docs.drop("copies").join(drawn.filter("copies > 0"), docs["doc_id"].eqNullSafe(F.col("_id"))).drop("_id"))
