"""Documents whose SimHash fingerprints are nearly equal, found with
vantage-point trees.

A fingerprint has 64 bits.  Each is 1 if it is set in over half of the 64-bit
hashes of the document's runs of four words.  Documents link when their
fingerprints differ in at most ``REACH`` bits, however many documents share a
fingerprint.

A vantage-point tree splits points at each node by their distance from one of
them: those within the node's radius go one way, the others the other way.
Points so near the radius that a neighbour may lie beyond it go both ways.  So
two neighbours always meet in some leaf, and leaves are separate tasks.

Distances between whole fingerprints are nearly all alike, which leaves little to
prune.  But two fingerprints that differ in 4 bits differ in at most 1 of the 16
bits of some quarter.  There is therefore a tree for each quarter, in which few
points go both ways.  Leaves compare whole fingerprints.

Defined results: null texts and texts without words have fingerprint zero and
link like any other; fewer than four words are one run; rows without an id have
no component; repeated rows each get their result.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from cardsentry.llm.components import components
from cardsentry.llm.shared import map_batches, store, text_column
from cardsentry.llm.words import lowered, utf8

WORDS = 4
SEED = 42
#: Bits in which linked fingerprints may differ.
REACH = 4
QUARTERS = [np.uint64(0xFFFF << 16 * k) for k in range(4)]
#: Points of a leaf, in a task of its own and within one.
TASK_POINTS = 50_000
LEAF_POINTS = 1_000
#: Fingerprints from which the vantage points of the shared trees are chosen, and
#: levels of these trees, which bound their size; tasks split larger leaves further.
SAMPLE = 20_000
MAX_LEVELS = 14
#: Vantage points tried for a node.
TRIED = 8
BLOCK = 64
#: Fingerprints shared by more than one in so many documents are joined apart.
HOT_ONE_IN = 1000


def fingerprint(text: bytes | None, words: int = WORDS) -> int:
    """The fingerprint of a text, unsigned."""
    found = lowered(text).split()
    if not found:
        return 0
    joined = b" ".join(found)
    ends = np.cumsum([len(w) + 1 for w in found]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    runs = map(slice, starts, ends[min(words, len(found)) - 1:].tolist())
    n, ones = max(1, len(found) - words + 1), np.zeros(64, np.int64)
    hashes = np.fromiter(map(xxh64_intdigest, map(joined.__getitem__, runs), repeat(SEED)), np.uint64, n)
    for at in range(0, n, 1 << 16):
        some = hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(some, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


class VantageTree:
    """A tree of the given number of levels over the bits of ``mask``.  Node 1 is
    the root, and 2k and 2k + 1 are within and beyond the radius of node k."""

    def __init__(self, points: np.ndarray, mask: np.uint64, levels: int, reach: int = REACH // len(QUARTERS)):
        self.mask, self.levels, self.reach = mask, levels, reach
        rng = np.random.default_rng(levels)
        self.vantage = rng.integers(0, 2**64, 1 << levels, np.uint64)
        self.radius = np.full(1 << levels, int(mask).bit_count() // 2, np.int16)
        at, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for level in range(levels):
            order = np.argsort(node, kind="stable")
            at, node = at[order], node[order]
            edges = np.searchsorted(node, np.arange(1 << level, (2 << level) + 1))
            for k, (start, stop) in enumerate(zip(edges[:-1], edges[1:], strict=True), 1 << level):
                if stop - start > TRIED:
                    self._choose(k, points[at[start:stop]])
            at, node = self._descend(points, at, node)

    def _choose(self, node: int, points: np.ndarray) -> None:
        """The vantage point and radius that leave the fewest pairs to compare."""
        tried = points[np.linspace(0, len(points) - 1, TRIED).astype(int)]
        best = None
        for vantage in tried:
            upto = np.bincount(self._distance(points, vantage), minlength=65).cumsum()
            within, near = upto, np.concatenate((np.zeros(self.reach, int), upto))[:len(upto)]
            cost = within**2 + (len(points) - near)**2
            radius = int(cost.argmin())
            if best is None or cost[radius] < best:
                best, self.vantage[node], self.radius[node] = cost[radius], vantage, radius

    def _distance(self, points: np.ndarray, vantage: np.ndarray) -> np.ndarray:
        return np.bitwise_count((points ^ vantage) & self.mask).astype(np.int16)

    def _descend(self, points: np.ndarray, at: np.ndarray, node: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distance, radius = self._distance(points[at], self.vantage[node]), self.radius[node]
        beyond = distance > radius
        both = ~beyond & (distance > radius - self.reach)
        return np.concatenate((at, at[both])), np.concatenate((2 * node + beyond, 2 * node[both] + 1))

    def leaves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Which point lies in which leaf; some lie in several."""
        at, node = np.arange(len(points)), np.ones(len(points), np.int64)
        for _ in range(self.levels):
            at, node = self._descend(points, at, node)
        return at, node - (1 << self.levels)


def levels_for(points: int, leaf: int) -> int:
    return max(0, int(np.ceil(np.log2(max(1, points) / leaf))))


def links_within(points: np.ndarray, reach: int = REACH) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different points that tie together all within reach of each other.

    A point with neighbours takes them out along with itself: what they link to
    lies within twice the reach, and is tied to it here.  So a dense group costs
    a few passes, not its square."""
    a, b = [], []
    while len(points) > 1:
        some = points[:BLOCK]
        linked = (np.bitwise_count(some[:, None] ^ points) <= reach).sum(axis=1) > 1
        left = np.ones(len(points), bool)
        for i in np.flatnonzero(linked).tolist():
            if left[i]:
                distance = np.bitwise_count(points ^ some[i])
                ball = left & (distance <= reach)
                ring = points[left & (distance > reach) & (distance <= 2 * reach)]
                tied = np.concatenate((points[ball], ring[_touching(points[ball], ring, reach)]))
                tied = tied[tied != some[i]]
                a.append(np.full(len(tied), some[i]))
                b.append(tied)
                left[ball] = False
        left[:BLOCK] = False
        points = points[left]
    return (np.concatenate(a), np.concatenate(b)) if a else (points[:0], points[:0])


def _touching(ball: np.ndarray, ring: np.ndarray, reach: int) -> np.ndarray:
    """Which points of the ring are within reach of any in the ball."""
    apart = np.arange(len(ring))
    for at in range(0, len(ball), BLOCK):
        if not len(apart):
            break
        near = np.bitwise_count(ball[at:at + BLOCK, None] ^ ring[apart]) <= reach
        apart = apart[~near.any(axis=0)]
    return np.setdiff1d(np.arange(len(ring)), apart, assume_unique=True)


def links_in_leaf(points: np.ndarray, mask: np.uint64) -> tuple[np.ndarray, np.ndarray]:
    """``links_within`` for the points of a task, split further by a tree of their own."""
    levels = levels_for(len(points), LEAF_POINTS)
    at, leaf = VantageTree(points[::1 + len(points) // SAMPLE], mask, levels).leaves(points)
    order = np.argsort(leaf, kind="stable")
    parts = np.split(at[order], np.flatnonzero(np.diff(leaf[order])) + 1)
    a, b = zip(*(links_within(points[part]) for part in parts), strict=True)
    return np.concatenate(a), np.concatenate(b)


def near_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """Links (a, b) that tie together all fingerprints within reach, from a table
    of distinct ones (column fingerprint, signed)."""
    levels = min(MAX_LEVELS, levels_for(fingerprints.count(), TASK_POINTS))
    sample = fingerprints.orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).toArrow()["fingerprint"].to_numpy()
    trees = fingerprints.sparkSession.sparkContext.broadcast(
        [VantageTree(sample.view(np.uint64), mask, levels) for mask in QUARTERS])

    def placed(batches):
        for batch in batches:
            points = batch.column(0).to_numpy()
            for k, tree in enumerate(trees.value):
                at, leaf = tree.leaves(points.view(np.uint64))
                yield pa.record_batch([pa.array(np.full(len(at), k, np.int32)), pa.array(leaf.astype(np.int32)),
                                       pa.array(points[at])], ["tree", "leaf", "fingerprint"])

    def link(group: pa.Table) -> pa.Table:
        points = group["fingerprint"].to_numpy().view(np.uint64)
        a, b = links_in_leaf(points, QUARTERS[group["tree"][0].as_py()])
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    places = map_batches(fingerprints, placed, "tree int, leaf int, fingerprint long")
    return places.groupBy("tree", "leaf").applyInArrow(link, "a long, b long")


def fingerprint_groups(docs: DataFrame) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every document: 16 hexadecimal digits,
    and the smallest id that links lead to."""

    def digests(texts: pa.Array) -> pa.Array:
        found = np.array([fingerprint(t) for t in utf8(texts)], np.uint64)
        return pa.StructArray.from_arrays([pa.array(found.view(np.int64))], names=["fingerprint"])

    digest = text_column(docs.sparkSession, digests, "struct<fingerprint:bigint>")
    rows = store(docs.select("doc_id", digest(F.col("text"))["fingerprint"].alias("fingerprint")), "fingerprints")
    distinct = store(rows.groupBy("fingerprint").agg(F.min("doc_id").alias("least"), F.count("*").alias("docs")),
                     "distinct-fingerprints")
    roots = components(near_fingerprints(distinct.select("fingerprint")))
    rooted = (distinct.join(roots, distinct["fingerprint"] == roots["node"], "left")
              .select("fingerprint", "least", "docs", F.coalesce("root", "fingerprint").alias("root")))
    first = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    named = store(rooted.join(first, "root").select("fingerprint", "docs", "component_id"), "fingerprint-groups")
    # Few fingerprints can each hold a large share of all documents.
    total = named.agg(F.sum("docs")).first()[0] or 0
    hot = F.broadcast(named.filter(F.col("docs") * HOT_ONE_IN > total).drop("docs"))
    rare = rows.join(hot.select("fingerprint"), "fingerprint", "left_anti").join(named.drop("docs"), "fingerprint")
    return (rows.join(hot, "fingerprint").unionByName(rare)
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
                    F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))
