"""Repeated passages, source divergences and hard negatives against plain computations."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import vetted.llm.repeated_passages as passages
import vetted.llm.source_divergence as divergence
from vetted.llm.common import read_table
from vetted.llm.hard_negatives import hard_negatives
from vetted.llm.near_duplicates import near_duplicate_classes
from vetted.llm.vector_search import nearest_vectors


def removed_by_hand(docs, length):
    """doc_id, bytes removed, spans and kept bytes, from a count of every string."""
    strings = Counter(t[k: k + length] for _, t in docs for k in range(len(t) - length + 1))
    out = Counter()
    for doc_id, text in docs:
        hit = [strings[text[k: k + length]] > 1 for k in range(len(text) - length + 1)]
        gone = [any(hit[max(0, k - length + 1): k + 1]) for k in range(len(text))]
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[doc_id, sum(gone), spans, bytes(b for b, g in zip(text, gone, strict=True) if not g)] += 1
    return out


@pytest.mark.parametrize("crowd", [20_000, 3])
def test_repeated_passages(spark, monkeypatch, crowd):
    monkeypatch.setattr(passages, "_CROWD", crowd)
    rng = random.Random(1)
    source = "".join(rng.choice("ab ") for _ in range(2000))
    docs = []
    for i in range(120):
        starts = [rng.randrange(1900) for _ in range(rng.randrange(5))]
        docs.append((i, "é".join(source[a: a + rng.randrange(20, 300)] + str(rng.random()) for a in starts)))
    docs += [(200, "a" * 400), (201, "ab" * 49), (202, None), (203, ""), (None, source[:500]), docs[7], (8, source[:90])]
    df = spark.createDataFrame([(*d, "x") for d in docs], "doc_id bigint, text string, anchor string")
    found = Counter((r.doc_id, r.n_removed, r.n_spans, bytes(r.kept))
                    for r in passages.without_repeated_passages(df, 100).collect())
    assert found == removed_by_hand([(i, (t or "").encode()) for i, t in docs], 100)
    assert passages.without_repeated_passages(df.limit(0)).count() == 0


def divergences_by_hand(docs, least):
    held, counts = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in docs:
        terms = [re.sub("[A-Z]", lambda c: c[0].lower(), t)
                 for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        held[lang or ""].update(set(terms))
    out = set()
    for lang, found in held.items():
        kept = [t for t in found if found[t] >= least]
        of = {s: c for (own, s), c in counts.items() if own == lang}

        def shares(c, kept=kept):
            return [1 + 10 ** 9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept]

        share, every = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        for s, c in of.items():
            pairs = [(-sum((p - q) ** 2 // (p + q) for p, q in zip(share[s], share[o], strict=True)), o) for o in of if o != s]
            terms = [(-((p - q) ** 2 // (p + q)), t) for t, p, q in zip(kept, share[s], every, strict=True) if c[t] and p > q]
            for part, items in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out |= {(lang, s, part, item, -value, rank) for rank, (value, item) in enumerate(items, 1)}
    return out


def test_source_divergences(spark, monkeypatch):
    monkeypatch.setattr(divergence, "_BLOCK", 50)
    monkeypatch.setattr(divergence, "_PIECE", 20)
    rng = random.Random(2)
    words = [f"{c}ord{d}" for c in "wWéß" for d in "abcdefgh"]
    docs = [(" ".join(rng.choices(words, range(1, 33), k=rng.randrange(60))), rng.choice(["en", None]), rng.choice("abc"))
            for _ in range(90)]
    docs += [(None, "en", None), ("12 !", "xx", "a"), ("", "xx", "b"), docs[0]]
    df = spark.createDataFrame([(*d, 1) for d in docs], "text string, lang string, source string, n int")
    assert {tuple(r) for r in divergence.source_divergences(df, 8).collect()} == divergences_by_hand(docs, 8)
    assert divergence.source_divergences(df.limit(0)).count() == 0


def test_hard_negatives(spark):
    rng = np.random.default_rng(4)
    centres = rng.integers(-60, 60, (3, 12))
    labels = rng.integers(0, 3, 400)
    vectors = centres[labels] + rng.integers(-45, 45, (400, 12))
    vectors[50:90] = vectors[0]  # equal vectors of several labels
    rows = [(i, int(label), v.tolist(), 0) for i, (label, v) in enumerate(zip(labels, vectors, strict=True))]
    odd = [(500, None, [1] * 12, 0), (510, 1, None, 0), (520, 1, [None] * 12, 0), (None, 1, [9] * 12, 0)]
    df = spark.createDataFrame([*rows, *odd], "vec_id bigint, label int, embedding array<int>, rank int")
    expected = set()
    for a in range(0, 400, 10):
        score = vectors @ vectors[a]
        order = np.lexsort((np.arange(400), -score)).tolist()
        for p in [i for i in order if labels[i] == labels[a] and i != a][:5]:
            near = [i for i in order if labels[i] != labels[a] and 80 * score[p] <= 100 * score[i] <= 100 * score[p]]
            expected |= {(a, p, rank, i, int(score[p]), int(score[i])) for rank, i in enumerate(near[:5], 1)}
    found = hard_negatives(df, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 100
    assert hard_negatives(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_near_duplicates_of_odd_documents(spark, odd):
    docs = read_table(spark, odd, "documents").select("doc_id", "text")
    bags = {}
    for r in docs.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        bags[r.doc_id] = Counter(tuple(words[k: k + 5]) for k in range(max(len(words) - 4, 1)))
    holders = defaultdict(set)
    for i, bag in bags.items():
        for shingle in bag:
            holders[shingle].add(i)
    home = {i: i for i in bags}

    def root(i):
        while home[i] != i:
            i = home[i]
        return i

    for i, bag in bags.items():
        for j in set().union(*(holders[s] for s in bag)) - {i}:
            common = (bag & bags[j]).total()
            if common >= 0.8 * (bag.total() + bags[j].total() - common):
                home[max(root(i), root(j))] = min(root(i), root(j))
    assert {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()} == {i: root(i) for i in bags}


def test_vector_search_without_vectors(spark):
    rows = spark.createDataFrame([(0, None), (100, [0.0, 0.0])], "vec_id bigint, embedding array<double>")
    assert nearest_vectors(rows).count() == nearest_vectors(rows.limit(0)).count() == 0
