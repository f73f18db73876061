"""Joining documents whose sets of word n-grams are similar (Jaccard), exactly.

A document is the set of its distinct runs of five words.  Sorted by how rare
they are in all documents, two sets of the wanted similarity share one of their
first n-grams, the prefix.  Steps:

1. Documents with equal sets are one from here on.
2. Prefix n-grams meet by a shuffle.  Sets go that share too few of them with
   sets of about their size.  (Prefixes are a little longer than they must be, so
   that similar long sets share several.)
3. N-grams that the same sets share go to one lane, named after the n-gram that
   most of these sets have as their most frequent one.  Two sets that share a
   prefix n-gram thus share a lane.
4. Large lanes are cut into blocks, and each pair of blocks is one task.  There,
   sets with a common prefix n-gram pass the length, positional and suffix
   filters and are then compared, once for each pair, unless known to belong
   together already.  No pair is a row of its own before it is a link.

Rarity comes from counts of all n-grams in ``2**COUNT_BITS`` bins.  Any order is
right; the bins make it nearly rare-first.  N-grams of overfull bins are spread
over many tasks in step 2, which bounds every other n-gram's group.

Defined results: texts without words have an empty set and no links; fewer
than five words are one n-gram; rows without an id are not compared and have no
component; rows that repeat an id are compared each with its own text.  Sets are
told apart by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardsentry.llm.components import components
from cardsentry.llm.shared import map_batches, store, text_column
from cardsentry.llm.words import lowered, mixed, utf8, window_hashes, word_hashes

WORDS = 5
PERCENT = 75
COUNT_BITS = 20
SLICES = 16
#: A bin is overfull at so many times the mean count.
OVERFULL = 8
SALTS = 1024
SHARED_ONE_IN = 20
#: Bits of the filter of documents with a possible partner (2 MB).
FILTER_BITS = 24
#: N-grams in a block, and those that each set counts for beside its own.
BLOCK_GRAMS = 1_000_000
SET_COST = 400


def ngram_set(text: bytes | None, words: int = WORDS) -> np.ndarray:
    """The distinct n-grams of a text as sorted hashes."""
    hashes = word_hashes(lowered(text))
    return np.unique(window_hashes(hashes, min(words, max(1, len(hashes)))))


def set_hash(grams: np.ndarray) -> int:
    return int(mixed(np.array([mixed(grams).sum() + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def least_shared(n: int) -> int:
    """Prefix n-grams that a set has in common with each similar one of at least
    its size: long sets must agree in more than one, which chance seldom gives."""
    return 1 + n // SHARED_ONE_IN


def prefix_length(n: int, percent: int = PERCENT) -> int:
    return n - -(-percent * n // 100) + least_shared(n) if n else 0


class RareFirst:
    """Sorts n-grams by their bins' counts, then by hash."""

    def __init__(self, counts: np.ndarray):
        self.counts = counts
        self.limit = OVERFULL * counts.mean() + 1000

    def sort(self, grams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The n-grams in order, and whether each is in an overfull bin."""
        counts = self.counts[grams >> np.uint64(64 - COUNT_BITS)]
        order = np.lexsort((grams, counts))
        return grams[order], counts[order] > self.limit


def document_sets(docs: DataFrame, words: int = WORDS) -> tuple[DataFrame, RareFirst]:
    """(doc_id, n, set) of every document, and the order of n-grams."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNT_BITS, np.int64)
        for batch in batches:
            found = [ngram_set(t, words) for t in utf8(batch.column(1))]
            for grams in found:
                np.add.at(counts, grams >> np.uint64(64 - COUNT_BITS), 1)
            n = len(found)
            yield pa.record_batch([batch.column(0), pa.array([len(g) for g in found], pa.int64()),
                                   pa.array([set_hash(g) for g in found], pa.int64()), pa.nulls(n, pa.int32()),
                                   pa.nulls(n, pa.binary())], ["doc_id", "n", "set", "slice", "counts"])
        slices = [s.astype(np.int64).tobytes() for s in np.split(counts, SLICES)] if counts.any() else []
        n = len(slices)
        yield pa.record_batch([pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
                               pa.array(range(n), pa.int32()), pa.array(slices, pa.binary())],
                              ["doc_id", "n", "set", "slice", "counts"])

    def added(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for part in parts:
            for k, counts in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                total[k] = total.get(k, 0) + np.frombuffer(counts, np.int64)
        yield pa.record_batch([pa.array(total.keys(), pa.int32()), pa.array([t.tobytes() for t in total.values()],
                                                                            pa.binary())], ["slice", "counts"])

    both = store(map_batches(docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text"), sets,
                             "doc_id long, n long, set long, slice int, counts binary"), "ngram-sets")
    parts = both.filter("slice is not null").select("slice", "counts").repartition(SLICES, "slice")
    counts = np.zeros((SLICES, (1 << COUNT_BITS) // SLICES), np.int64)
    for row in map_batches(parts, added, "slice int, counts binary").collect():
        counts[row["slice"]] += np.frombuffer(row["counts"], np.int64)
    return both.filter("slice is null").select("doc_id", "n", "set"), RareFirst(counts.ravel())


def prefix_rows(docs: DataFrame, order: RareFirst, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(gram, salt, set, n) for each n-gram of each set's prefix."""
    spark = docs.sparkSession
    shared_order = spark.sparkContext.broadcast(order)

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rank, seen = shared_order.value, set()
        for batch in batches:
            grams, salts, sets, sizes = [], [], [], []
            for text in utf8(batch.column(0)):
                own = ngram_set(text, words)
                name = set_hash(own)
                if not len(own) or name in seen:
                    continue
                if len(seen) < 1_000_000:
                    seen.add(name)
                p = min(len(own), prefix_length(len(own), percent))
                sizes.append(np.full(p, len(own), np.int32))
                own, overfull = rank.sort(own)
                grams.append(own[:p])
                salts.append(np.where(overfull[:p], 1 + name % SALTS, 0))
                sets.append(np.full(p, name, np.int64))
            if grams:
                yield pa.record_batch([pa.array(np.concatenate(grams).view(np.int64)),
                                       pa.array(np.concatenate(salts).astype(np.int32)),
                                       pa.array(np.concatenate(sets)), pa.array(np.concatenate(sizes))],
                                      ["gram", "salt", "set", "n"])

    return map_batches(docs.filter("doc_id is not null").select("text"), prefixes,
                       "gram long, salt int, set long, n int")


def shared_prefixes(prefixes: DataFrame, percent: int = PERCENT) -> DataFrame:
    """(gram, set, sets) for sets that may have a similar one: enough of their
    prefix n-grams occur in other sets of about their size.  ``sets`` is how many
    sets have the n-gram."""
    several = lambda *keys: (F.min("set").over(Window.partitionBy(*keys))
                             != F.max("set").over(Window.partitionBy(*keys))) | (F.col("salt") > 0)
    held = F.count("*").over(Window.partitionBy("gram", "salt")) * F.when(F.col("salt") > 0, SALTS).otherwise(1)
    shared = prefixes.select("*", held.alias("sets"), several("gram", "salt").alias("several")).filter("several")
    # Similar sets differ by less than one size class, so they meet in a class
    # or between two.
    size_class = F.floor(F.log("n") / math.log(100 / percent + 0.01))
    alike = (shared.withColumn("class", F.explode(F.array(size_class, size_class + 1)))
             .select("gram", "set", "n", "sets", several("gram", "salt", "class").alias("several")).filter("several")
             .groupBy("set", "gram", "n").agg(F.max("sets").alias("sets")))
    enough = F.count("*").over(Window.partitionBy("set")) >= 1 + F.floor(F.ceil(F.col("n") * percent / 100) / SHARED_ONE_IN)
    return alike.select("gram", "set", "sets", enough.alias("enough")).filter("enough").drop("enough")


def lanes(shared: DataFrame) -> DataFrame:
    """(set, lane): two sets that share a prefix n-gram share a lane."""
    own = Window.partitionBy("set")
    marked = shared.withColumn("top", F.max(F.struct("sets", "gram")).over(own)["gram"])
    lane = (marked.groupBy("gram", "top").count().groupBy("gram")
            .agg(F.max(F.struct("count", "top"))["top"].alias("lane")))
    return shared.join(lane, "gram").select("set", "lane").distinct()


def possible_ids(rows: DataFrame) -> Callable[[Column], Column]:
    """A column function that is true for all ids in ``rows`` and few others, so
    that a join need not shuffle the texts of documents without a partner.  Its
    bits have a fixed size; the more ids there are, the less it leaves out."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(1 << FILTER_BITS))
    words = (rows.groupBy(F.floor(bit / 32).cast("int").alias("word"))
             .agg(F.bit_or(F.expr(f"shiftleft(1L, int(pmod(xxhash64(doc_id), {1 << FILTER_BITS}) % 32))")).alias("bits"))
             .toArrow())
    bits = np.zeros(1 << (FILTER_BITS - 5), np.uint32)
    bits[words["word"].to_numpy()] = words["bits"].to_numpy()
    shared_bits = rows.sparkSession.sparkContext.broadcast(bits)

    def maybe(places: pa.Array) -> pa.Array:
        at = places.to_numpy(zero_copy_only=False)
        found = shared_bits.value[at >> 5] >> (at & 31).astype(np.uint32) & np.uint32(1)
        return pa.StructArray.from_arrays([pa.array(found.astype(bool))], names=["maybe"])

    column = text_column(rows.sparkSession, maybe, "struct<maybe:boolean>")
    return lambda key: column(F.pmod(F.xxhash64(key), F.lit(1 << FILTER_BITS)))


def similar_sets(docs: DataFrame, sets: DataFrame, order: RareFirst, words: int = WORDS,
                 percent: int = PERCENT) -> DataFrame:
    """Links (a, b) between different sets that tie together all similar ones."""
    first = sets.filter("doc_id is not null").groupBy("set").agg(F.min("doc_id").alias("doc_id"), F.max("n").alias("n"))
    shared = store(shared_prefixes(prefix_rows(docs, order, words, percent), percent), "shared-ngrams")
    members = store(lanes(shared).join(first, "set"), "lanes")
    blocks = (members.groupBy("lane").agg(F.count("*").alias("sets"), F.sum(F.col("n") + SET_COST).alias("cost"))
              .filter("sets > 1").select("lane", F.ceil(F.col("cost") / BLOCK_GRAMS).cast("int").alias("blocks")))
    places = (members.join(blocks, "lane").groupBy("doc_id", "set")
              .agg(F.sort_array(F.collect_list(F.struct("lane", "blocks"))).alias("lanes")))
    places = store(places, "lanes-of-sets")
    wanted = possible_ids(places)
    # The shuffle ends the filter's stage; else each task holds two Python workers.
    texts = (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").filter(wanted(F.col("doc_id"))["maybe"])
             .join(places.hint("merge"), "doc_id").select("text", "set", "lanes"))
    shared_order = docs.sparkSession.sparkContext.broadcast(order)

    def contents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [ngram_set(t, words) for t in utf8(batch.column(0))]
            same = pa.array([set_hash(g) == s for g, s in zip(own, batch.column(1).to_pylist(), strict=True)], pa.bool_())
            ranked = pa.array([shared_order.value.sort(g)[0].tobytes() for g in own], pa.binary())
            yield pa.record_batch([batch.column(1), batch.column(2), ranked], ["set", "lanes", "grams"]).filter(same)

    kept = map_batches(texts, contents, "set long, lanes array<struct<lane:long,blocks:int>>, grams binary")
    at = kept.select("set", "grams", F.col("lanes.lane").alias("lanes"), F.explode("lanes").alias("l"))
    block = F.pmod(F.xxhash64("set"), F.col("l.blocks")).cast("int")
    spread = (at.withColumn("block", block)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("l.blocks") - 1)))
              .select(F.col("l.lane").alias("lane"), F.least("block", "other").alias("i"),
                      F.greatest("block", "other").alias("j"), "block", "set", "lanes", "grams"))

    def link(group: pa.Table) -> pa.Table:
        rows = group.drop_columns(["i", "j"]).to_pydict() if group.num_rows > 1 else None
        apart = group.num_rows > 1 and group["i"][0] != group["j"][0]
        found = links_within(rows["set"], [np.frombuffer(g, np.uint64) for g in rows["grams"]], rows["lanes"],
                             rows["lane"][0], rows["block"] if apart else None, percent) if rows else []
        return pa.table({"a": pa.array([a for a, _ in found], pa.int64()),
                         "b": pa.array([b for _, b in found], pa.int64())})

    return spread.groupBy("lane", "i", "j").applyInArrow(link, "a long, b long")


def links_within(names: list[int], grams: list[np.ndarray], lane_lists: list[list[int]], lane: int,
                 sides: list[int] | None, percent: int = PERCENT) -> list[tuple[int, int]]:
    """Links that tie together all similar sets of one block (or, with sides, of
    different sides).  ``grams`` are in rare-first order."""
    order = sorted(range(len(names)), key=lambda i: (len(grams[i]), names[i]))
    names, grams = [names[i] for i in order], [grams[i] for i in order]
    lane_sets = [frozenset(lane_lists[i]) for i in order]
    side = np.array([sides[i] for i in order]) if sides else None
    size = np.array([len(g) for g in grams])
    prefix = np.array([min(n, prefix_length(n, percent)) for n in size.tolist()])
    # Where each prefix n-gram occurs: sorted by n-gram, then by set.
    entry = np.concatenate([g[:p] for g, p in zip(grams, prefix, strict=True)])
    owner = np.repeat(np.arange(len(names)), prefix)
    place = np.arange(len(entry)) - np.repeat(np.cumsum(prefix) - prefix, prefix)
    by_gram = np.lexsort((owner, entry))
    entry, owner, place = entry[by_gram], owner[by_gram], place[by_gram]
    by_hash = [np.sort(g) for g in grams]
    # For the suffix filter: how each set spreads over ranges of hash values.
    spread = np.array([np.bincount(g >> np.uint64(60), minlength=16) for g in grams])
    group, found = np.arange(len(names)), []
    for x in range(1, len(names)):
        own = grams[x][:prefix[x]]
        start, stop = np.searchsorted(entry, own, "left"), np.searchsorted(entry, own, "right")
        counts = stop - start
        at = np.repeat(start - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        y, own_place = owner[at], np.repeat(np.arange(len(own)), counts)
        good = (y < x) & (100 * size[y] >= percent * size[x]) & (group[y] != group[x])
        if side is not None:
            good &= side[y] != side[x]
        y, y_place, own_place = y[good], place[at[good]], own_place[good]
        if not len(y):
            continue
        # The overlap that the similarity takes, and what each place allows.
        needed = -(-percent * (size[y] + size[x]) // (100 + percent))
        allowed = np.minimum(own_place, y_place) + 1 + np.minimum(size[x] - own_place, size[y] - y_place) - 1
        y = np.setdiff1d(y, y[allowed < needed])
        apart = np.abs(spread[y] - spread[x]).sum(axis=1)
        needed = -(-percent * (size[y] + size[x]) // (100 + percent))
        y = y[apart <= size[y] + size[x] - 2 * needed]
        while len(y):
            some, y = y[-64:], y[:-64]
            some = [int(k) for k in some if min(lane_sets[k] & lane_sets[x]) == lane]
            if some:
                members = np.concatenate([by_hash[k] for k in some])
                nearest = by_hash[x][np.minimum(np.searchsorted(by_hash[x], members), size[x] - 1)]
                common = np.add.reduceat((nearest == members).astype(np.int64), np.cumsum(size[some]) - size[some])
                for k in np.array(some)[100 * common >= percent * (size[some] + size[x] - common)]:
                    if group[k] != group[x]:
                        found.append((names[k], names[x]))
                        group[group == group[x]] = group[k]
            y = y[group[y] != group[x]]
    return found


def rooted_sets(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n, set, root) of every row; similar sets lead to one root, and
    rows without words have none."""
    sets, order = document_sets(docs, words)
    roots = components(similar_sets(docs, sets, order, words, percent))
    return (sets.join(roots, sets["set"] == roots["node"], "left")
            .select("doc_id", "n", "set", F.when(F.col("n") > 0, F.coalesce("root", "set")).alias("root")))


def near_copy_groups(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document; the component is the
    smallest id that links lead to."""
    rooted = rooted_sets(docs, words, percent)
    least = (rooted.filter("root is not null").groupBy("root").agg(F.min("doc_id").alias("least")))
    return (rooted.join(least, "root", "left")
            .select("doc_id", F.col("n").alias("n_shingles"),
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("least", "doc_id")).alias("component_id")))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of near copies, with the smallest id in it, as it
    came.  Rows without an id or without words are no copies."""
    rows = store(rooted_sets(docs).filter("doc_id is not null"), "rooted-sets")
    first = (rows.filter("root is not null").groupBy("root").agg(F.min(F.struct("doc_id", "set")).alias("first"))
             .select(F.col("first.doc_id").alias("_id"), F.col("first.set").alias("_first")))
    several = store(rows.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated-ids")
    # An id of one row tells which row goes; where ids repeat, the text does.
    copies = (rows.filter("root is not null")
              .join(first, (F.col("doc_id") == F.col("_id")) & (F.col("set") == F.col("_first")), "left_anti").select("doc_id"))
    gone = copies.union(several).distinct().withColumnRenamed("doc_id", "_copy")
    single = docs.join(gone, docs["doc_id"] == F.col("_copy"), "left_anti")

    def named(texts: pa.Array) -> pa.Array:
        sets = [ngram_set(t) for t in utf8(texts)]
        return pa.StructArray.from_arrays([pa.array([len(g) for g in sets], pa.int64()),
                                           pa.array([set_hash(g) for g in sets], pa.int64())], names=["n", "set"])

    content = text_column(docs.sparkSession, named, "struct<n:bigint,set:bigint>")
    repeated = (docs.filter(possible_ids(several)(F.col("doc_id").cast("long"))["maybe"])
                .join(several.withColumnRenamed("doc_id", "_copy"), docs["doc_id"] == F.col("_copy"), "left_semi")
                .withColumn("_own", content(F.col("text"))).withColumns({"_n": F.col("_own.n"), "_set": F.col("_own.set")}))
    chosen = repeated.join(first, (F.col("doc_id") == F.col("_id")) & (F.col("_set") == F.col("_first")), "left_semi")
    one = Window.partitionBy("doc_id", "_set").orderBy(F.xxhash64("text"))
    chosen = chosen.filter("_n > 0").withColumn("_row", F.row_number().over(one)).filter("_row = 1")
    return single.unionByName(chosen.select(docs.columns)).unionByName(repeated.filter("_n = 0").select(docs.columns))
