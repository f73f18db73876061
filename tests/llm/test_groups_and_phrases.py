"""Fingerprint groups, conversation repair and phrase mining against brute-force
versions.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from cardsentry.llm import fingerprints, phrases, repair
from cardsentry.llm.components import components

DOCS = "doc_id long, text string, lang string, fingerprint int, n double"


def groups_of(nodes: list, links: list[tuple]) -> dict:
    """The smallest node that links lead to, for each node."""
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def plain_fingerprint(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    hashes = [xxh64_intdigest(" ".join(words[i:i + 4]).encode(), 42) for i in range(max(1, len(words) - 3))]
    return sum(1 << k for k in range(64) if 2 * sum(h >> k & 1 for h in hashes) > len(hashes))


@pytest.fixture(scope="module")
def documents(spark):
    """Copies, near copies, and odd rows; columns named like results."""
    rng = random.Random(4)
    vocabulary = [a + b for a, b in itertools.product(["ta", "re", "Éo", "ni", "lo", "su"], repeat=2)]
    rows = []
    for i in range(0, 240, 4):
        words = rng.choices(vocabulary, k=rng.randint(3, 300))
        for j in range(4):
            if j > 1:
                words[rng.randrange(len(words))] = "changed"
            rows.append((i + j, " ".join(words), rng.choice(["xx", "yy", None]), 1, 0.5))
    rows += [(300, None, "xx", None, None), (301, "", None, 1, 1.0), (302, " \t\n", "xx", 1, 1.0), (None, "ta re", "xx", 1, 1.0),
             (303, "Tata rere. " * 20_000, "yy", 1, 1.0), (304, "ta, ta; ta\nta ta", "", 1, 1.0), rows[0], rows[0]]
    return spark.createDataFrame(rows, DOCS).repartition(3)


def test_fingerprint_groups_equal_all_pairs(spark, documents):
    given = [(r["doc_id"], plain_fingerprint(r["text"])) for r in documents.collect()]
    near = [(a, b) for (a, x), (b, y) in itertools.combinations(given, 2)
            if (x ^ y).bit_count() <= 4 and a is not None and b is not None]
    groups = groups_of([a for a, _ in given if a is not None], near)
    want = Counter((a, f"{x:016x}", groups.get(a)) for a, x in given)
    got = Counter(map(tuple, fingerprints.fingerprint_groups(documents).collect()))
    assert got == want and max(Counter(groups.values()).values()) > 2
    assert fingerprints.fingerprint_groups(documents.limit(0)).count() == 0


def test_trees_lose_no_link(spark, monkeypatch):
    """Small leaves, so that points lie in several; one dense group of near points."""
    monkeypatch.setattr(fingerprints, "TASK_POINTS", 100)
    rng = np.random.default_rng(2)
    points = rng.integers(0, 2**64, 700, np.uint64)
    for bits in (2, 4, 5):
        flips = np.array([np.bitwise_or.reduce(np.uint64(1) << rng.choice(64, bits, replace=False).astype(np.uint64))
                          for _ in range(400)])
        points = np.concatenate((points, points[:400] ^ flips, points[0] ^ flips))
    signed = np.unique(points).view(np.int64)
    near = np.bitwise_count(signed.view(np.uint64)[:, None] ^ signed.view(np.uint64)) <= fingerprints.REACH
    want = groups_of(signed.tolist(), [(int(signed[a]), int(signed[b])) for a, b in zip(*np.nonzero(near), strict=True)])
    links = fingerprints.near_fingerprints(spark.createDataFrame([(p,) for p in signed.tolist()], "fingerprint long"))
    got = {r["node"]: r["root"] for r in components(links).collect()}
    assert all(got.get(p, p) == root for p, root in want.items())
    a, b = fingerprints.links_in_leaf(points[:0], fingerprints.QUARTERS[0])
    assert len(a) == len(b) == 0


# --- conversation repair -------------------------------------------------------------

ROLE_NAMES = {"s": "system", "u": "user", "a": "assistant", "t": "tool", "": ""}


def cheapest_repair(turns: list[tuple[str, str | None]]) -> tuple[int, str, str]:
    """(cost, edits, roles) by trying all edits with up to four inserts."""
    found = []

    def go(i: int, roles: str, edits: str, cost: int) -> None:
        if i == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            found.append((cost, edits, roles))
        if edits.count("I") < 4 and cost < 3 * len(turns) + 2:
            for role in "ua":
                go(i, roles + role, edits + "I", cost + 5)
        if i < len(turns):
            initial, fault = turns[i]
            go(i + 1, roles, edits + "D", cost + 2)
            if fault not in ("blank", "duplicate"):
                stays = cost + 5 * (fault == "truncated")
                if initial:
                    go(i + 1, roles + initial, edits + "K", stays)
                for role in "ua":
                    go(i + 1, roles + role, edits + "R", stays + 1)

    go(0, "", "", 0)
    return min(found)


@pytest.mark.parametrize("spill", [1 << 24, 250])
def test_repairs_are_cheapest(monkeypatch, spill):
    monkeypatch.setattr(repair, "SPILL_BYTES", spill)
    rng = random.Random(spill)
    for n in (0, 1, 2, 3, 4, 5) * 12:
        turns = [(rng.choice(["s", "u", "u", "a", "a", "t", ""]), rng.choice([None, None, None, "blank", "duplicate", "truncated"]))
                 for _ in range(n)]
        one = repair.Repair()
        for k, (initial, fault) in enumerate(turns):
            one.add(k, ROLE_NAMES[initial], f"text {k}", fault)
        rows = list(one.rows())
        cost = sum(repair.PRICES[r[0]] + 5 * (r[1] == "truncated" and r[0] != "D") for r in rows)
        assert (cost, "".join(r[0] for r in rows), "".join(r[4][:1] for r in rows if r[0] != "D")) == cheapest_repair(turns)


def test_repair_of_odd_conversations(spark):
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Yes!"),
            (2, 5, "user", "Hi."), (2, 5, "user", "Hi."), (2, 8, "user", "Well "), (2, None, "system", "Be kind."),
            (3, 0, None, None), (None, 0, "assistant", "Alone. "), (4, 1, "user", "x. " * 100_000), (4, 2, "assistant", "\n\x0b")]
    turns = spark.createDataFrame([(*r, "kept apart") for r in rows], "conv_id long, turn int, role string, text string, fault string")
    report = {r["conv_id"]: r.asDict() for r in repair.repair_report(repair.repair(turns.repartition(4))).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    counts = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")
    assert [report[1][c] for c in counts] == [0, 0, 0, 0, 0, 0, "KK"]
    assert report[1]["repaired_sha256"] == digest("user:Hi.\nassistant:Yes!")
    cost, edits, _ = cheapest_repair([("s", None), ("u", None), ("u", "duplicate"), ("u", "truncated")])
    assert [report[2][c] for c in counts] == [2, 0, 1, 1, 2, cost, edits]
    assert [report[3][c] for c in counts] == [0, 1, 0, 0, 0, 2, "D"] and report[3]["repaired_sha256"] == digest("")
    assert report[None]["audit"] == "D" and report[4]["audit"] == "DD"
    assert repair.repair_report(repair.repair(turns.limit(0))).count() == 0


# --- phrases -------------------------------------------------------------------------


def plain_phrases(rows, min_count: int, top: int) -> set[tuple]:
    counts, totals = Counter(), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            counts.update((lang, *words[i:i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    candidates = {p: a for p, a in counts.items() if len(p) > 2 and a >= min_count}
    inside = lambda p, q: len(q) > len(p) and p[0] == q[0] and any(q[i:i + len(p) - 1] == p[1:] for i in range(1, len(q)))
    out = []
    for p, a in candidates.items():
        if not any(100 * n >= 80 * a and inside(p, q) for q, n in candidates.items()):
            cuts = [(2_000_000 * a // (counts[p[:k + 1]] + counts[(p[0], *p[k + 1:])]), k, counts[p[:k + 1]],
                     counts[(p[0], *p[k + 1:])]) for k in range(1, len(p) - 1)]
            score, _, l, r = min(cuts)
            out.append((p[0], -score, -a, " ".join(p[1:]).encode(), l, r))
    ranked = [(k, row) for _, g in itertools.groupby(sorted(out), lambda row: row[0]) for k, row in enumerate(g, 1) if k <= top]
    return {(lang, k, phrase.decode(), -a, l, r, totals[lang], -score) for k, (lang, score, a, phrase, l, r) in ranked}


@pytest.mark.parametrize("one_in", [1, 4, 1_000_000])
def test_phrases_equal_plain_counts(documents, monkeypatch, one_in):
    """Also when the sample proposes nothing, so that every phrase comes from a
    border that failed."""
    monkeypatch.setattr(phrases, "SAMPLE_ONE_IN", one_in)
    want = plain_phrases([(r["lang"], r["text"]) for r in documents.collect()], 12, 50)
    got = [tuple(r) for r in phrases.collocations(documents, min_count=12, top=50).collect()]
    assert len(got) == len(set(got)) and set(got) == want and len({p[0] for p in want}) >= 3


def test_phrases_of_no_documents(documents):
    assert phrases.collocations(documents.limit(0)).count() == 0
