"""The corpus operators against brute-force versions, on small tables with odd
rows.  All texts here are made up for the tests."""

from __future__ import annotations

import hashlib
import io
import math
import random
import re
import time
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from pyspark.sql import functions as F

from cardsentry.llm import (chat, decontaminate, language, licenses, mixing, near_copies, ngram_model, quality, shared,
                            toxicity, warc)

DOCS = "doc_id long, text string, lang string, score double"


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Nulls, empty and very long texts, repeated rows, and a column named like
    a result."""
    rng = random.Random(5)
    words = {"en": "the of and to in is that for it as".split(), "fr": "le la les des une dans pour qui sur est".split()}
    rows = [(i, " ".join(rng.choices(words[k], k=rng.randint(60, 90))), k, 0.5) for i in range(60)
            for k in [rng.choice(["en", "fr"])]]
    rows += [(100, None, "en", None), (101, "", None, 1.0), (102, "... 42", "fr", 0.0), (None, "the of and", "en", 0.1),
             (103, "the end " * 30_000, "en", 0.2), rows[0], rows[0], (104, "a b", None, 0.0), (105, "a b", None, 0.0)]
    return spark.createDataFrame(rows, DOCS).repartition(3)


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)


def test_language_of_odd_rows(odd_docs, no_docs):
    rows = language.document_languages(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {r["doc_id"]: r for r in rows}
    assert found[100]["lang_pred"] == found[101]["lang_pred"] == found[102]["lang_pred"] == "und"
    truth = {r["doc_id"]: r["lang"] for r in odd_docs.collect()}
    assert all(found[i]["lang_pred"] == truth[i] for i in range(60))
    assert all(0 <= r["score"] <= 1 for r in rows)
    assert language.document_languages(no_docs).count() == 0
    kept = language.keep_identified(odd_docs.withColumn("found", F.lit(1)).withColumn("lang", F.when(F.col("doc_id") != 3, F.col("lang"))))
    assert kept.columns == [*odd_docs.columns, "found"]
    filled = {r["doc_id"]: r["lang"] for r in kept.collect()}
    assert filled[3] == truth[3] and not filled.keys() & {100, 101, 102}


def test_filters_on_texts_compute_them_once(spark, odd_docs):
    """A second computation takes as much time again, and Python workers of its own."""
    sizes = shared.text_column(spark, lambda texts: pa.StructArray.from_arrays([pc.binary_length(texts)], names=["n"]),
                               "struct<n:int>")
    long = odd_docs.select("doc_id", sizes(F.col("text")).alias("size")).filter("size.n > 9").select("doc_id", "size.n")
    for kept in (long, language.keep_identified(odd_docs)):
        assert kept._jdf.queryExecution().optimizedPlan().toString().count("ArrowEvalPython") == 1


def test_toxicity_learns_pairs(spark, odd_docs, no_docs):
    rng = random.Random(3)
    rows = []
    for _ in range(1200):
        a, b = rng.random() < 0.5, rng.random() < 0.5
        text = " ".join(["red"] * a + ["blue"] * b + rng.choices(["one", "two", "three", "four"], k=3))
        rows.append((toxicity.slots(text.encode()), float(a and b)))
    model = toxicity.train([s for s, _ in rows], np.array([y for _, y in rows], np.float32))
    scores = [toxicity.score(model, toxicity.slots(t)) for t in (b"red blue", b"red one", b"blue two", b"")]
    assert scores[0] > 0.9 and max(scores[1:]) < 0.3
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    rows = toxicity.document_toxicity(odd_docs, labels).collect()
    assert len(rows) == odd_docs.count() and all(0 <= r["score"] <= 1 for r in rows)
    assert {r["score"] for r in toxicity.document_toxicity(odd_docs, labels.limit(0)).collect()} == {0.0}
    assert toxicity.document_toxicity(no_docs, labels).count() == 0


def test_toxicity_learns_pairs_of_words_that_tell_nothing_alone():
    """A text is toxic if it has just one of two words, each of which is in as many
    toxic texts as others."""
    rng = random.Random(8)
    others = [f"w{i}" for i in range(400)]

    def rows(n):
        both = [(rng.random() < 0.5, rng.random() < 0.5) for _ in range(n)]
        return [toxicity.slots(" ".join(rng.sample(others, 25) + ["red"] * a + ["blue"] * b).encode()) for a, b in both], \
            np.array([a != b for a, b in both], np.float32)

    model = toxicity.train(*rows(4000))
    texts, truth = rows(400)
    assert np.mean([(toxicity.score(model, t) >= 0.5) == y for t, y in zip(texts, truth, strict=True)]) > 0.85


def test_quality_counts(odd_docs, no_docs):
    def expected(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(zip(words, words[1:], words[2:]))
        again = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
                len(again))

    texts = {r["doc_id"]: r["text"] for r in odd_docs.collect()}
    rows = quality.quality_report(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    for r in rows:
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected(
            texts[r["doc_id"]])
        assert r["base_failed"] == (r["n_words"] < 50 or 2 * r["n_repeat_words"] > r["n_words"])
        assert not (r["base_failed"] and r["kept"])
    assert quality.quality_report(no_docs).count() == 0


def test_word_counts_are_given_out_in_small_parts():
    texts = [" ".join(f"w{i}" for i in range(k * 1000, k * 1000 + 2000)) for k in range(500)]
    rows = pa.record_batch([pa.array(["en"] * len(texts)), pa.array(texts)], ["lang", "text"])
    parts = list(quality._histograms(rows.slice(at, 10) for at in range(0, len(texts), 10)))
    assert max(p.num_rows for p in parts) < 150_000
    counts = Counter()
    for part in parts:
        for word, n in zip(part["word"].to_pylist(), part["n"].to_pylist(), strict=True):
            counts[word] += n * (word is not None)
    del counts[None]
    assert counts == Counter(w.encode() for t in texts for w in t.split())


def test_ngram_scores(odd_docs, no_docs):
    rows = odd_docs.collect()
    split = lambda t: [*(t or "").encode().lower().split(), None]
    folds = {r["doc_id"]: r["out"] for r in odd_docs.select("doc_id", language.held_out(F.col("doc_id"), 5, 1).alias("out"))
             .collect()}
    train = [split(r["text"]) for r in rows if not folds[r["doc_id"]]]
    words = Counter(w for t in train for w in t)
    pairs = Counter(p for t in train for p in zip([None, *t], t))
    runs = Counter(p for t in train for p in zip([None, *t], t, t[1:]))
    total, after_word, after_pair = sum(words.values()), Counter(a for a, _ in pairs), Counter(r[:2] for r in runs)
    alone = lambda w: (words[w] + 0.5) / (total + 0.5 * (len(words) + 1))

    def after_one(a, w):
        return (max(pairs[a, w] - 0.75, 0) + 0.75 * after_word[a] * alone(w)) / words[a] if words[a] else alone(w)

    def after_two(a, b, w):
        if not pairs[a, b]:
            return after_one(b, w)
        return (max(runs[a, b, w] - 0.75, 0) + 0.75 * after_pair[a, b] * after_one(b, w)) / pairs[a, b]

    texts = {r["doc_id"]: split(r["text"]) for r in rows}
    for r in ngram_model.document_scores(odd_docs).collect():
        text = texts[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(text), sum(words[w] > 0 for w in text), total)
        assert math.isclose(r["base_score"], sum(math.log10(alone(w)) for w in text), rel_tol=1e-9)
        score = math.log10(after_one(None, text[0])) + sum(
            math.log10(after_two(a, b, w)) for a, b, w in zip([None, *text], text, text[1:]))
        assert abs(r["score"] - score) < 0.001 * len(text)
    assert ngram_model.document_scores(no_docs).count() == 0


def test_ngram_scores_over_many_shards(spark, monkeypatch):
    """The cut into shards changes no score, and text made of the usual pairs of words
    in an unusual order scores lower than real text."""
    rng = random.Random(8)
    # "a x" is followed by "b" and "c x" by "d", so pairs alone cannot tell "a x d".
    phrase = lambda mixed_up: rng.choice(["a x d", "c x b"] if mixed_up else ["a x b", "c x d"])
    real = [(i, " ".join(phrase(False) for _ in range(40))) for i in range(100)]
    mixed_up = [(i, " ".join(phrase(True) for _ in range(40))) for i in range(100, 120)]
    train, asked = (spark.createDataFrame(rows, "doc_id long, text string") for rows in (real, real[:20] + mixed_up))
    scores = []
    for limits in ({}, {"SHARD_BYTES": 1000, "WORD_BYTES": 5000, "COUNTED": 300, "SCORED": 500}):
        for name, value in limits.items():
            monkeypatch.setattr(ngram_model, name, value)
        model = ngram_model.fit(train.select("text"))
        scores.append({r["doc_id"]: r["score"] for r in ngram_model.score_texts(asked, model).collect()})
    assert len(model["pairs"]) > 3 and len(model["words"]) > 1
    assert all(math.isclose(scores[0][i], scores[1][i], rel_tol=1e-9) for i in scores[0])
    assert min(scores[0][i] for i in range(20)) > max(scores[0][i] for i in range(100, 120)) + 20


def test_frequent_probabilities_take_a_byte():
    rng = np.random.default_rng(6)
    for values in (rng.integers(0, 100, 5000), np.append(rng.integers(0, 250, 5000), rng.integers(0, 65536, 100)), np.zeros(0)):
        values = rng.permutation(values).astype(np.uint16)
        arrays = ngram_model.flat({"p": ngram_model.coded(values)})
        at = rng.permutation(len(values))
        assert (ngram_model.decoded(arrays, "p", at) == values[at]).all()
        assert sum(a.nbytes for a in arrays.values()) < 1.2 * len(values) + 600


def test_elias_fano_finds_exactly_its_numbers():
    rng = np.random.default_rng(2)
    for n, top in ((0, 1), (1, 5), (500, 700), (5000, 2**63)):
        values = np.unique(rng.integers(0, top, n, np.uint64))
        arrays = ngram_model.EliasFano.pack(values)
        coded = ngram_model.EliasFano(**arrays)
        assert coded.get(np.arange(len(values))).tolist() == values.tolist()
        asked = np.concatenate((values, rng.integers(0, 2 * top, 1000, np.uint64)))
        place = {int(v): i for i, v in enumerate(values)}
        assert coded.find(asked).tolist() == [place.get(int(v), -1) for v in asked]


def test_benchmark_passages(spark, odd_docs, no_docs):
    rng = random.Random(11)
    draw = lambda n: [rng.choice("abcdef") for _ in range(n)]
    items = [(str(i), draw(n)) for i, n in enumerate([20, 30, 13, 5, 4, 40, 0])] + [(None, draw(15)), ("7", draw(14))]
    automaton = decontaminate.ItemAutomaton([(k, [w.encode() for w in t]) for k, t in items])
    for _ in range(150):
        text = draw(60)
        name, item = rng.choice(items)
        text[rng.randint(0, 40):10] = item[rng.randint(0, 5):]
        hit, found = set(), set()
        for name, item in items:
            size = min(13, len(item))
            for i in range(len(item) - size + 1 if size else 0):
                for j in range(len(text) - size + 1):
                    if text[j:j + size] == item[i:i + size]:
                        hit |= set(range(j, j + size))
                        found |= {name} - {None}
        marked, names = automaton.hits(decontaminate.word_hashes(" ".join(text).encode()))
        assert set(np.flatnonzero(marked).tolist()) == hit and names == found
    table = spark.createDataFrame([(1, "The of and"), (2, None), (2, "the end the end")], "item_id long, text string")
    assert decontaminate.overlap_digests(odd_docs, table).count() == odd_docs.count()
    assert decontaminate.drop_contaminated(odd_docs, table.limit(0)).count() == odd_docs.count()
    assert decontaminate.overlap_digests(no_docs, table).count() == 0


def test_benchmark_passages_are_cut_out(spark, no_docs):
    item = [f"q{i}" for i in range(26)]
    rest = [f"é{i}" for i in range(600)]
    once = " ".join(["Start:", *rest, "\n(" + ", ".join(item[:20]).upper() + ")", "end."])
    # Cutting the inner passage brings the halves of an outer one together.
    nested = " ".join([*rest, *item[:8], *item[10:25], *item[8:16], *rest])
    rows = [(1, once, len(once)), (2, nested, len(nested)), (3, " ".join(item), 0), (4, None, None), (5, "a  b\n", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long")
    items = spark.createDataFrame([("i", " ".join(item))], "item_id string, text string")
    kept = {r["doc_id"]: r for r in decontaminate.drop_contaminated(docs, items).collect()}
    assert kept[1]["text"] == " ".join(["Start:", *rest, "\n()", "end."])
    assert kept[2]["text"].split() == rest + rest
    assert all(kept[i]["n_chars"] == len(kept[i]["text"]) for i in (1, 2, 5))
    assert set(kept) == {1, 2, 4, 5} and kept[4]["text"] is None and kept[5]["text"] == "a  b\n"
    whole = decontaminate.cut_passages(docs, items)
    assert whole.count() == 5 and decontaminate.benchmark_overlap(whole, items).filter("n_hit > 0").count() == 0
    assert decontaminate.cut_passages(no_docs, items).count() == 0


def test_stored_tables_leave_no_shuffle_files(spark):
    files = lambda: {name for name in spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
                     .getAllFiles().mkString("\n").split("\n") if "shuffle_" in name}
    before = files()
    table = shared.store(spark.range(10_000).groupBy((F.col("id") % 100).alias("k")).count(), "test-counts")
    deadline = time.monotonic() + 20
    while files() - before and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not files() - before
    assert table.count() == 100
    assert spark.conf.get(shared.SHUFFLE_CLEANUP, "false") == "false"


def test_near_copies(spark, no_docs):
    rng = random.Random(8)
    texts = [None, "", "one", "one", "one two three", "ONE two\tthree"]
    for _ in range(12):
        base = [str(rng.randint(0, 500)) for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(12):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = str(rng.randint(0, 500))
            texts.append(" ".join(copy))
    words = [(t or "").lower().split() for t in texts]
    sets = [{tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set() for w in words]
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) > 0 and group[i] != group[j]:
                a, b = sorted((group[i], group[j]))
                group = [a if g == b else g for g in group]
    docs = spark.createDataFrame([*enumerate(texts), (None, "one")], "doc_id long, text string").repartition(4)
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in near_copies.near_copy_groups(docs).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))} | {None: (1, None)}
    assert near_copies.near_copy_groups(no_docs).count() == 0
    assert near_copies.keep_one_of_each(docs).count() == len(set(group)) + 1


def test_near_copies_compare_texts_in_a_stage_after_their_filter(spark):
    text = " ".join(f"w{i}" for i in range(60))
    docs = spark.createDataFrame([(1, text), (2, text + " end"), (3, "another text")], "doc_id long, text string")
    links = near_copies.similar_sets(docs, *near_copies.document_sets(docs))
    assert links.count() == 1
    plan = links._jdf.queryExecution().executedPlan().toString()
    between = plan[plan.index("MapInArrow"):plan.index("ArrowEvalPython")]
    assert "Exchange" in between and "BroadcastHashJoin" not in between


def test_one_row_of_each_copy_stays(spark):
    a, b, c = (" ".join(f"{k}{i}" for i in range(30)) for k in "abc")
    rows = [(1, a), (1, a), (2, a), (2, b), (3, c), (4, c), (5, ""), (5, ""), (None, a)]
    kept = near_copies.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(1, a), (2, b), (3, c), (5, ""), (5, ""), (None, a)], key=str)


def test_chat_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|end|>\n<|turn|>", "<\\|text|>", "<<SYS>> [\\\\INST]", "", None, "plain <b>"]
    rows = [(1, i, ("user", "assistant", None)[i % 3], t) for i, t in enumerate(texts)] + [(1, None, "x", "y"), (None, 0, "a", "b")]
    turns = chat.canonical_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    pieces = chat.format_turns(turns)
    order = sorted(pieces.filter("conv_id = 1").collect(), key=lambda r: -1 if r["position"] is None else r["position"])
    expected = [("x", "y")] + [(r or "", t or "") for _, _, r, t in rows[:-2]]
    assert chat.read_turns("".join(r["formatted"] for r in order)) == expected
    digest = {r["conv_id"]: r for r in chat.conversation_digests(pieces).collect()}
    assert digest[1]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in expected).encode()).hexdigest()
    learned = "".join(t for r, t in expected if r == "assistant")
    assert (digest[1]["loss_chars"], digest[1]["loss_sha256"]) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())
    assert digest[None]["n_turns"] == 1 and chat.conversation_digests(pieces.limit(0)).count() == 0


def test_chat_layouts(spark):
    same = [("user", "hi"), ("assistant", "yes")]
    tables = [
        spark.createDataFrame([(1, [("user", "hi"), ("assistant", "yes")], 0.1)],
                              "id long, messages array<struct<role:string,content:string>>, extra double"),
        spark.createDataFrame([(1, [("human", "hi"), ("gpt", "yes")])],
                              'id long, conversations array<struct<`from`:string,value:string>>'),
        spark.createDataFrame([(1, "hi", "yes")], "id long, prompt string, response string"),
        spark.createDataFrame([(1, "hi", "yes")], "id long, instruction string, output string"),
    ]
    for table in tables:
        turns = chat.canonical_turns(table).orderBy("position").collect()
        assert [(r["role"], r["text"]) for r in turns] == same
    with pytest.raises(ValueError, match="no layout"):
        chat.canonical_turns(spark.range(1))


def test_archives(spark):
    rows = [(1, "http://a/ b\n", "<p>same</p>"), (2, None, "<p>same</p>"), (3, "u", None), (4, "u", ""), (5, "é", "x" * 500_000),
            (1, "http://a/ b\n", "<p>same</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    found = sorted((r["page_id"], r["payload_bytes"], r["record_type"], r["refers_to"])
                   for r in warc.read_archives(warc.write_archives(pages, "2020-01-01T00:00:00Z")).collect())
    assert found == [(1, 11, "response", None), (1, 11, "response", None), (2, 11, "revisit", 1), (3, 0, "response", None),
                     (4, 0, "revisit", 3), (5, 500_000, "response", None)]
    assert warc.read_archives(warc.write_archives(pages.limit(0), "2020-01-01T00:00:00Z")).count() == 0
    good = warc.record(1, "u", b"abc", None, "d")
    for damaged in (good[:-9], good + b"junk"):
        with pytest.raises((ValueError, warc.zlib.error)):
            list(warc.read_records(io.BytesIO(damaged)))


def test_licenses(spark, no_docs):
    texts = ["Licensed under the Apache License, Version 2.0.", "GNU general public. License", "mit license MIT LICENSE",
             "permission is hereby granted, free of charge, to any kind person obtaining a copy of this software and "
             "associated documentation files, to deal in the software without restriction", None, "", "of the license is",
             "cc by cc by"]
    rows = {r["doc_id"]: r for r in licenses.license_scan(spark.createDataFrame(
        [*enumerate(texts), *enumerate(texts)], "doc_id long, text string")).collect()}
    base = lambda i: (rows[i]["n_base"], rows[i]["first_word"], rows[i]["last_word"], rows[i]["base_labels"])
    assert base(0) == (1, 3, 3, "apache") and rows[0]["labels"] == "apache,apache-2.0"
    assert base(1) == (1, 0, 0, "gpl") and base(2) == (2, 0, 2, "mit") and base(7) == (2, 0, 2, "cc-by")
    assert base(3) == (0, None, None, "") and rows[3]["labels"] == "mit"
    assert base(4) == base(5) == base(6) == (0, None, None, "") and rows[6]["labels"] == "" and rows[4]["n_words"] == 0
    assert licenses.license_scan(no_docs).count() == 0


def test_mixing_meets_targets(odd_docs, no_docs):
    rates = mixing.mixing_rates(odd_docs.filter("doc_id <> 103"), targets={"en": 1, "fr": 3}).collect()
    assert min(r["rate"] for r in rates) >= 0 and len(rates) == odd_docs.select("doc_id").distinct().count() - 2
    total = sum(r["tokens"] for r in rates)
    french = sum(r["tokens"] * r["rate"] for r in rates if r["domain"] == "fr")
    assert abs(french - 0.75 * total) < 0.05 * total
    assert mixing.mixing_rates(no_docs).count() == 0
    assert {r["rate"] for r in mixing.mixing_rates(odd_docs.withColumn("lang", F.lit(None).cast("string"))).collect()} == {1.0}


def test_mixing_learns_rare_domains(spark):
    rare = F.col("id") % 3001 == 7
    word = lambda k: F.concat(F.when(rare, "r").otherwise("c"), F.pmod(F.xxhash64("id", F.lit(k)), F.lit(9)).cast("string"))
    docs = spark.range(15_000).select(F.col("id").alias("doc_id"), F.concat_ws(" ", *map(word, range(12))).alias("text"),
                                      F.when(rare, "rare").otherwise("common").alias("lang"))
    rates = mixing.mixing_rates(docs, targets={"common": 1, "rare": 1})
    tokens = {r["domain"]: r["t"] for r in rates.groupBy("domain").agg(F.sum(F.col("tokens") * F.col("rate")).alias("t")).collect()}
    assert abs(tokens["rare"] - tokens["common"]) < 0.02 * 180_000
    assert rates.filter("domain = 'rare'").count() == docs.filter("lang = 'rare'").count()
    with pytest.raises(ValueError, match="'none'"):
        mixing.mixing_rates(docs.limit(10), targets={"common": 1, "none": 1})


def test_mixing_counts_words_on_all_lines(spark):
    docs = spark.createDataFrame([(1, "one\ntwo\tthree\r\n four\x0bfive\x0csix ", "en")], "doc_id long, text string, lang string")
    assert mixing.mixing_rates(docs).first()["tokens"] == 6


def test_mixing_separates_overlapping_domains(spark):
    shape = "tokens long, p array<double>"
    table = spark.createDataFrame([(90, [0.6, 0.4]), (10, [0.4, 0.6])], shape)
    push = mixing.fit_pushes(table, ["a", "b"], [1.0, 1.0])
    rates = [r[0] for r in table.orderBy(F.desc("tokens")).select(mixing._rate(push)).collect()]
    assert np.allclose(rates, [5 / 9, 5], atol=1e-3)
    with pytest.warns(UserWarning, match="no rates meet"):
        push = mixing.fit_pushes(table, ["a", "b"], [1.0, 9.0])
    assert [r[0] for r in table.orderBy(F.desc("tokens")).select(mixing._rate(push)).collect()][0] == 0
    rng = np.random.default_rng(4)
    rows = [(int(n), p.tolist()) for n, p in zip(rng.integers(1, 500, 200), rng.dirichlet([0.5] * 5, 200), strict=True)]
    table = spark.createDataFrame(rows, shape)
    push = mixing.fit_pushes(table, list("abcde"), [1.0, 2.0, 3.0, 4.0, 10.0])
    rates = np.array([r["tokens"] * r["r"] * np.array(r["p"]) for r in table.withColumn("r", mixing._rate(push)).collect()])
    assert np.allclose(rates.sum(axis=0) / rates.sum(), np.array([1, 2, 3, 4, 10]) / 20, atol=1e-3)


def test_pipeline_runs(spark, sf001):
    import corpus_pipeline
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    before = docs
    for name, stage in corpus_pipeline.STAGES:
        after = shared.store(stage(spark, before, sf001), name)
        assert 0 < after.count() <= before.count()
        if name != "mixing":
            assert after.columns == docs.columns
        before = after
