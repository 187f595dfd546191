"""The corpus operators on small built rows: nulls, empty texts, ties, repeats, clashing columns."""

import os
import tracemalloc
import zlib
from collections import Counter, defaultdict
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from vetted.llm import near_duplicates, packing
from vetted.llm.chat import conversation_digests, format_conversations, read_learned, read_turns
from vetted.llm.licenses import scan_licences
from vetted.llm.near_duplicates import near_duplicate_classes
from vetted.llm.packing import byte_bpe, pack_documents, token_bytes
from vetted.llm.quality_model import fit_additive_model, quality_score, text_features
from vetted.llm.quality_rules import quality_ledger, rule_ablation
from vetted.llm.shards import balanced_shards
from vetted.llm.source_mix import mix_sources, source_targets
from vetted.llm.vector_search import nearest_vectors

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, shard int, slot string"


@pytest.fixture(scope="module")
def words():
    return [f"w{i}x" for i in np.random.default_rng(3).integers(0, 500, 4000)]


@pytest.fixture(scope="module")
def docs(spark, words):
    base = " ".join(words[:300])
    texts = [base, base.replace(words[150], "other", 1), " ".join(words[300:500]), " ".join(words[300:500]),
             "", None, "  \n ", "one two", " ".join(words[600:3900]), "a b\n" * 40]
    rows = [(i, t, None, "ab"[i % 2] if i < 8 else None, None, 1, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + [rows[2]], DOCS)  # a repeated row


def test_near_duplicates(spark, docs):
    found = {r.doc_id: r.class_id for r in near_duplicate_classes(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 2, 3: 2, 4: 4, 5: 4, 6: 4, 7: 7, 8: 8, 9: 9}
    assert near_duplicate_classes(docs.limit(0)).count() == 0


def test_near_duplicates_on_one_template(spark):
    # All texts share 350 shingles of 400, a similarity of 0.78; the two of a pair share 8 more: 0.81.
    same = [f"t{k}" for k in range(354)]
    rows = [(i, " ".join([*same, *(f"p{i // 2}w{k}" for k in range(8)), *(f"d{i}w{k}" for k in range(42))]))
            for i in range(300)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: r.class_id for r in found} == {i: i // 2 * 2 for i in range(300)}


def test_a_large_group_is_joined_by_few_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_BLOCK", 5000)  # the group takes several blocks
    # Texts of equal parity share 92 shingles of 96; there are 9900 pairs of them.
    rows = [(i, [*(1000 * (i % 2) + k for k in range(96)), *(10_000 + 4 * i + k for k in range(4))]) for i in range(200)]
    texts = spark.createDataFrame(rows, "doc_id bigint, codes array<bigint>")
    members = texts.select(F.lit(1).alias("key"), F.col("doc_id").alias("node"), F.col("doc_id").alias("node_class"))
    links = near_duplicates.links_across_classes(members, texts, 0.8)
    found = near_duplicates.connected_components(links)
    assert {tuple(r) for r in found.collect()} == {(i, i % 2) for i in range(200)} and links.count() < 2000


def test_short_texts_are_compared_in_small_blocks(spark, monkeypatch):
    compare = near_duplicates.classes_that_meet

    def bounded(block, similarity):
        assert len(block) <= 250
        return compare(block, similarity)

    monkeypatch.setattr(near_duplicates, "_BLOCK", 5000)
    monkeypatch.setattr(near_duplicates, "classes_that_meet", bounded)
    # Texts of ten words; those of equal parity are the same.
    rows = [(i, [100 * (i % 2) + k for k in range(10)]) for i in range(600)]
    texts = spark.createDataFrame(rows, "doc_id bigint, codes array<bigint>")
    members = texts.select(F.lit(1).alias("key"), F.col("doc_id").alias("node"), F.col("doc_id").alias("node_class"))
    found = near_duplicates.connected_components(near_duplicates.links_across_classes(members, texts, 0.8))
    assert {tuple(r) for r in found.collect()} == {(i, i % 2) for i in range(600)}


def test_packing_holds_little_of_a_large_batch(monkeypatch, words):
    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = " ".join(words)
    batch = pa.record_batch({"doc_id": range(1000), "text": [text] * 1000})
    tracemalloc.start()
    pieces = sum(len(rows) for rows in packing._packed([batch], path, 1024, 0, 4096))
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert pieces >= 1000 and most < 7 * len(text) * 1000


def test_control_strings_get_their_own_id():
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    control = "<|endoftext|>"
    texts = [control, f"a{control}b c", f"a {control} b", f"a  {control}\n b", f"{control * 2} ", "<|endof text|>", ""]
    found = token_bytes(byte_bpe(path), pa.array(texts))
    tokenizer = Tokenizer.from_file(path)
    assert [np.frombuffer(f, "<u4").tolist() for f in found] == [
        tokenizer.encode(t, add_special_tokens=False).ids for t in texts]


def test_packing_is_a_round_trip(docs):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    rows = pack_documents(docs.dropDuplicates(["doc_id"]), path, size=64).orderBy("doc_id", "start").collect()
    ids, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(ids[r.doc_id]) == r.start
        ids[r.doc_id] += np.frombuffer(r.ids, "<u4").tolist()
        windows[r.sequence_id].append((r.offset, r.length))
    for r in docs.collect():
        assert ids[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 0]
    for pieces in windows.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [at for at, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64


def test_quality_rules(docs):
    found = {r.doc_id: r for r in quality_ledger(docs).collect()}
    assert (found[9].n_words, found[9].n_dup_lines, found[9].n_repeat_words) == (80, 39, 80)
    assert found[5].n_words == found[4].word_chars == 0 and found[5].failed == 1
    assert found[8].failed == 0
    assert {r.rule: r.failing for r in rule_ablation(quality_ledger(docs), "base").collect()}["few_words"] == 4


def test_quality_model_separates_held_out_texts(spark):
    rng = np.random.default_rng(1)
    texts = [" ".join(rng.choice(["alpha", "beta", "of", "gamma,"], 60)) if i % 2 else "BUY!! " * 30
             for i in range(200)]
    model = fit_additive_model(text_features(texts[:100]), np.arange(100) % 2)
    df = spark.createDataFrame([(t,) for t in [*texts[100:], None, ""]], "text string")
    scores = [r[0] for r in df.select(quality_score(model, F.col("text"))).collect()]
    assert min(scores[1:100:2]) > 0.5 > max(scores[0:100:2]) and scores[100] == scores[101]
    assert fit_additive_model(text_features([]), np.array([])).score(text_features([""])) == 0.5


def test_source_mix(docs):
    assert source_targets({"a": 10, "b": 90}, (3, 1), 1.5, 2.0) == {"a": 20, "b": 130}
    schedule, documents = mix_sources(docs, block=16)
    taken = defaultdict(int)
    for r in documents.collect():
        assert r.taken <= 2 * r.size
        taken[r.source, round(r.target)] += r.taken
    assert all(abs(n - target) <= 1 for (_, target), n in taken.items())
    assert schedule.agg(F.sum("length")).head()[0] == sum(taken.values())


def test_shards_are_even_and_keep_copies_together(spark):
    rows = [(i, f"text {i // 2}" if i < 60 else f"single {i}") for i in range(101)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string"), shards=5).collect()
    assert sorted(Counter(r.shard for r in found).values()) == [20, 20, 20, 20, 21]
    assert len({(r.shard, r.slot) for r in found}) == 101
    home = {r.doc_id: r.shard for r in found}
    assert sum(home[i] != home[i + 1] for i in range(0, 60, 2)) <= 3
    assert all(r.text_crc32 == zlib.crc32(dict(rows)[r.doc_id].encode()) for r in found)


def test_a_very_common_text_fills_few_shards(spark):
    rows = [(i, "same" if i < 800 else f"single {i}") for i in range(2400)]
    found = balanced_shards(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert set(Counter(r.shard for r in found).values()) == {100}
    assert len({r.shard for r in found if r.doc_id < 800}) <= 16  # parts of half a shard


def test_chat_round_trip_and_branches(spark):
    # Made-up turns that imitate the template's control strings.
    odd = "\\<|end|> <\\| <|turn|>é\\"
    rows = [(1, 1, None, "user", odd, 0.0), (1, 2, 1, "assistant", "no", 0.1), (1, 3, 1, "assistant", odd, 0.9)]
    df = spark.createDataFrame(rows, "conv_id int, node int, parent int, role string, text string, score double")
    r = format_conversations(df).select("branch", read_turns(F.col("formatted")).alias("t"),
                                        read_learned(F.col("formatted"), F.col("loss")).alias("l")).collect()
    assert [tuple(t) for t in r[0].t] == [("user", odd), ("assistant", odd)] and r[0].l == odd and len(r) == 1
    assert format_conversations(df, branches=5).count() == 2
    plain = spark.createDataFrame([(7, None, None, None), (7, 0, "user", "a"),
                                   (None, 1, "user", "b"), (None, 2, "assistant", "c"), (None, 3, "user", "d")],
                                  "conv_id bigint, turn bigint, role string, text string")
    assert {r.conv_id: r.n_turns for r in conversation_digests(plain).collect()} == {7: 2, None: 3}


def test_vector_search_against_brute_force(spark):
    v = np.random.default_rng(5).normal(size=(600, 16))
    v[300:400] = v[0]  # many equal vectors
    rows = [(i, x.tolist()) for i, x in enumerate(v)] + [(1000, None), (1100, [0.0] * 16), (1200, [1.0, None])]
    found = nearest_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")).collect()
    hit = 0
    for q in range(0, 600, 100):
        far = np.sqrt(((v - v[q]) ** 2).sum(1))
        far[q] = np.inf
        hit += len({r.vec_id for r in found if r.query_id == q} & set(np.lexsort((np.arange(600), far))[:10].tolist()))
    assert hit >= 0.9 * 60 and {r.query_id for r in found} == set(range(0, 600, 100))


def test_licences_come_from_notices_or_directories(spark):
    rows = [(1, "a/LICENSE", "Released under the MIT License."), (2, "a/b/c/x", "plain text"), (3, "d/y", None),
            (4, "a/z", "long\nLicensed under the Apache License, Version 2.0.\nmore")]
    found = {r.doc_id: (r.licence, r.origin) for r in scan_licences(
        spark.createDataFrame(rows, "doc_id int, path string, text string")).collect()}
    assert found == {1: ("MIT", "notice"), 2: ("MIT", "directory"), 3: (None, None), 4: ("Apache-2.0", "notice")}
