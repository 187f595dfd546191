"""Classes of near-duplicate documents: weighted minwise signatures, bands, exact overlap.

A document is the multiset of its five-word shingles.  Its signature comes from
Poisson processes over the unit levels below each shingle's count: levels are
grouped into blocks of doubling width, each block has one process, and a component
keeps the earliest point that falls on it.  Two signatures agree in a component
with the probability of the documents' weighted Jaccard similarity.  Documents
that agree in all rows of a band are candidates.  One comparison a band joins most of
them; where several classes are left side by side, all texts are compared in blocks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.llm.common import words_of
from vetted.session import new_workspace

SHINGLE = 5
_BLOCK = 250_000  # words of one side of a comparison in blocks
_LEAST = 100  # words that a shorter text counts as there, since memory grows with the number of texts too
_SLICE = 250_000  # words of the texts that are hashed at once
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(codes: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Document number and shingle code of every shingle.

    ``codes`` are the words' codes of all documents in a row and ``ends`` the bounds
    between documents.  A document of fewer words than a shingle is one shingle.
    """
    size = np.diff(ends)
    padded = np.append(codes.view(np.uint64), np.zeros(SHINGLE - 1, np.uint64))
    doc = np.repeat(np.arange(len(size)), size)
    place = np.arange(len(codes)) - ends[doc]
    keep = (place == 0) | (place <= size[doc] - SHINGLE)
    doc, at = doc[keep], np.flatnonzero(keep)
    out = np.zeros(len(at), np.uint64)
    for k in range(SHINGLE):
        word = padded[at + k]
        if k:
            word[size[doc] <= place[at] + k] = 0
        out = _mix(out * _STEP + word + np.uint64(k))
    return doc, out


def bag_signatures(doc: np.ndarray, element: np.ndarray, docs: int, length: int) -> np.ndarray:
    """Weighted minwise signatures of multisets given as (document, element) pairs.

    Rows of documents without elements hold infinity.
    """
    order = np.lexsort((element, doc))
    doc, element = doc[order], element[order]
    first = np.flatnonzero(np.append(True, (doc[1:] != doc[:-1]) | (element[1:] != element[:-1]))
                           [: len(doc)])
    count = np.diff(np.append(first, len(doc)))
    weight = np.bincount(doc, minlength=docs)
    doc, element = doc[first], element[first]
    blocks = 1 + np.ceil(np.log2(count)).astype(np.int64)
    row = np.repeat(np.arange(len(doc)), blocks)
    block = np.arange(len(row)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    width = np.where(block == 0, 1, 1 << np.maximum(block - 1, 0)).astype(np.uint64)
    within = (count[row] - np.where(block == 0, 0, width.astype(np.int64))).astype(np.uint64)
    doc = doc[row]
    state = _mix(element[row] + block.astype(np.uint64) * _STEP)

    def wait(state: np.ndarray, width: np.ndarray) -> np.ndarray:
        uniform = (_mix(state) >> np.uint64(11)) * 2.0 ** -53
        return -np.log1p(-uniform) / width

    # Long enough for points on all components, but for a few documents, which go on.
    horizon = length * (np.log(length) + 5) / np.maximum(weight, 1)
    time = wait(state, width)
    out = np.full(docs * length, np.inf)
    due = np.flatnonzero(time <= horizon[doc])
    while True:
        while len(due):
            draw = _mix(state[due] ^ _STEP)
            level = ((draw & np.uint64(0xFFFFFFFF)) * width[due]) >> np.uint64(32)
            hit = level < within[due]
            on = due[hit]
            component = ((draw[hit] >> np.uint64(32)) % np.uint64(length)).astype(np.int64)
            np.minimum.at(out, doc[on] * length + component, time[on])
            state[due] = _mix(state[due] + _STEP)
            time[due] += wait(state[due], width[due])
            due = due[time[due] <= horizon[doc[due]]]
        open_ = np.isinf(out.reshape(docs, length)).any(axis=1) & (weight > 0)
        if not open_.any():
            return out.reshape(docs, length)
        horizon[open_] *= 2
        due = np.flatnonzero(open_[doc] & (time <= horizon[doc]))


def band_keys(bands: int, rows: int):
    """Column function from the words' codes to one key per band; none for texts without words."""

    @F.arrow_udf("array<bigint>")
    def keys(codes: pa.Array) -> pa.Array:
        ends = codes.offsets.to_numpy().astype(np.int64)
        words, ends = codes.flatten().to_numpy(), ends - ends[0]
        size = np.diff(ends)
        found = np.empty((len(size), bands), np.uint64)
        at = 0
        while at < len(size):
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE, side="right")) - 1)
            doc, element = shingles(words[ends[at]: ends[to]], ends[at: to + 1] - ends[at])
            # Single precision hides differences between machines in the last bits of logarithms.
            sign = bag_signatures(doc, element, to - at, bands * rows).astype(np.float32) \
                .view(np.uint32).astype(np.uint64).reshape(to - at, bands, rows)
            key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (to - at, bands))
            for r in range(rows):
                key = _mix(key * _STEP + sign[:, :, r])
            found[at: to] = key
            at = to
        some = size > 0
        return pa.ListArray.from_arrays(
            pa.array(np.append(0, np.cumsum(some * bands)), pa.int32()),
            pa.array(found[some].ravel().view(np.int64)))

    return keys


def _slices(*sides: pa.ListArray) -> Iterator[slice]:
    """Rows in a row whose lists hold about ``_SLICE`` elements together; a longer row is alone."""
    ends = sum(side.offsets.to_numpy().astype(np.int64) for side in sides)
    at = 0
    while at < len(ends) - 1:
        to = max(at + 1, int(np.searchsorted(ends, ends[at] + _SLICE, side="right")) - 1)
        yield slice(at, to)
        at = to


def bag_similarity(a: pa.Array, b: pa.Array) -> pa.Array:
    """Weighted Jaccard similarity of two texts' shingle multisets, from their words' codes."""
    return pa.array(np.concatenate([np.zeros(0), *(
        _similarity(a[cut.start: cut.stop], b[cut.start: cut.stop]) for cut in _slices(a, b))]))


def _similarity(a: pa.Array, b: pa.Array) -> np.ndarray:
    pairs, parts = [], []
    for side in (a, b):
        ends = side.offsets.to_numpy().astype(np.int64)
        pair, part = shingles(side.flatten().to_numpy(), ends - ends[0])
        pairs.append(pair)
        parts.append(part)
    second = np.repeat([0, 1], [len(pairs[0]), len(pairs[1])])
    pair, part = np.concatenate(pairs), np.concatenate(parts)
    if not len(pair):
        return np.zeros(len(a))
    order = np.lexsort((part, pair))
    pair, part, second = pair[order], part[order], second[order]
    first = np.flatnonzero(np.append(True, (pair[1:] != pair[:-1]) | (part[1:] != part[:-1])))
    count = np.diff(np.append(first, len(pair)))
    of_b = np.add.reduceat(second, first)
    both = np.bincount(pair[first], np.minimum(of_b, count - of_b), len(a))
    every = np.bincount(pair, minlength=len(a))
    return both / np.maximum(every - both, 1)


def shingle_units(codes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Text number and code of every shingle; a text's repeats get codes of their own.

    So multisets become sets with the same similarity.
    """
    ends = codes.offsets.to_numpy().astype(np.int64)
    text, part = shingles(codes.flatten().to_numpy(), ends - ends[0])
    order = np.lexsort((part, text))
    text, part = text[order], part[order]
    at = np.arange(len(text))
    new = np.append(True, (text[1:] != text[:-1]) | (part[1:] != part[:-1]))[: len(text)]
    repeat = at - np.maximum.accumulate(np.where(new, at, 0))
    return text, _mix(part + repeat.astype(np.uint64) * _STEP)


def classes_that_meet(block: pa.Table, similarity: float) -> pa.Table:
    """``a, b``: the links that join the classes of ``block`` with texts of ``similarity`` or more.

    The texts marked ``outside`` are compared with all others.  There are fewer links
    than classes: each leads to the smallest class that is reached.
    """
    codes = pa.concat_arrays(block["codes"].chunks)
    outside = block["outside"].to_numpy()
    text, unit = shingle_units(codes)
    size = np.bincount(text, minlength=len(codes))
    _, unit, holders = np.unique(unit, return_inverse=True, return_counts=True)
    column = np.cumsum(holders > 1) - 1
    text, unit = text[holders[unit] > 1], column[unit[holders[unit] > 1]]
    order = np.argsort(unit, kind="stable")
    text, unit = text[order], unit[order]
    common = np.zeros((outside.sum(), (~outside).sum()), np.float32)
    for low in range(0, int(unit[-1]) + 1 if len(unit) else 0, 2048):
        some = slice(*np.searchsorted(unit, [low, low + 2048]))
        holds = np.zeros((len(codes), 2048), np.float32)
        holds[text[some], unit[some] - low] = 1
        common += holds[outside] @ holds[~outside].T
    common = common.astype(np.float64)
    one, two = np.nonzero(common / (size[outside][:, None] + size[~outside] - common) >= similarity)
    names, number = np.unique(block["node_class"].to_numpy(), return_inverse=True)
    one, two = number[outside][one], number[~outside][two]
    label = np.arange(len(names))
    while True:
        near = label.copy()
        np.minimum.at(near, one, label[two])
        np.minimum.at(near, two, label[one])
        near = near[near]
        if (near == label).all():
            break
        label = near
    joined = label != np.arange(len(names))
    return pa.table({"a": names[label[joined]], "b": names[joined]})


def links_across_classes(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """``a, b``: links that join all classes with a pair of ``similarity`` or more in a family.

    ``members`` has the groups' ``key, node, node_class`` and ``texts`` the ``codes`` of each
    ``doc_id``.  Groups that hold several classes and have a class in common are a family.
    Its texts are dealt in blocks, and every block of texts outside its largest class
    meets every block of the family in a task of bounded size.
    """
    mixed = members.groupBy("key").agg(F.min("node_class").alias("low"), F.max("node_class").alias("high")) \
        .where("low < high").select("key", "low")
    apart = members.join(mixed, "key").select("node", "node_class", "low").distinct().checkpoint()
    families = connected_components(apart.where("low <> node_class").select(
        F.col("low").alias("a"), F.col("node_class").alias("b")).distinct().checkpoint())
    apart = apart.select("node", "node_class").distinct() \
        .join(families.select(F.col("node").alias("node_class"), F.col("component").alias("family")), "node_class") \
        .join(texts, F.col("node") == F.col("doc_id")).drop("doc_id").checkpoint()
    sizes = apart.groupBy("family", "node_class").agg(
        F.sum(F.greatest(F.size("codes"), F.lit(_LEAST))).alias("words")).groupBy("family").agg(
        F.max_by("node_class", F.struct("words", "node_class")).alias("most"),
        F.expr(f"int(sum(words) div {_BLOCK}) + 1").alias("blocks"),
        F.expr(f"int((sum(words) - max(words)) div {_BLOCK}) + 1").alias("outer_blocks")) \
        .checkpoint()
    dealt = apart.join(sizes, "family")

    def side(rows: DataFrame, outside: bool) -> DataFrame:
        own, other = ("outer_blocks", "blocks") if outside else ("blocks", "outer_blocks")
        turns = {own: F.pmod(F.xxhash64("node"), F.col(own)).cast("int"),
                 other: F.explode(F.sequence(F.lit(0), F.col(other) - 1))}
        return rows.select("family", turns["outer_blocks"].alias("outer"), turns["blocks"].alias("inner"),
                           F.lit(outside).alias("outside"), "node_class", "codes")

    return side(dealt.where("node_class <> most"), True).union(side(dealt, False)) \
        .groupBy("family", "outer", "inner").applyInArrow(
            lambda block: classes_that_meet(block, similarity), texts.select(
                F.col("doc_id").alias("a"), F.col("doc_id").alias("b")).schema).distinct().checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for links ``a, b``; a component is named by its smallest node.

    Labels spread along links and through each other's labels until none changes;
    every round is written to the shared checkpoint folder.
    """
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b"))) \
        .distinct().checkpoint()
    label = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("component")) \
        .withColumnRenamed("a", "node").checkpoint()
    while True:
        near = both.join(label, both["b"] == label["node"]).groupBy("a") \
            .agg(F.min("component").alias("near"))
        step = label.join(near, label["node"] == near["a"]).select(
            "node", F.col("component").alias("was"), F.least("component", "near").alias("next"))
        jump = label.select(F.col("node").alias("next"), F.col("component").alias("beyond"))
        step = step.join(jump, "next", "left").select(
            "node", "was", F.least("next", "beyond").alias("component")).checkpoint()
        if step.where("component <> was").isEmpty():
            return step.select("node", "component")
        label = step.select("node", "component")


def _codes(text: Column) -> Column:
    return F.transform(words_of(text), lambda w: F.xxhash64(w))


def near_duplicate_classes(docs: DataFrame, similarity: float = 0.8, bands: int = 24,
                           rows: int = 5) -> DataFrame:
    """``doc_id, class_id`` for every row of ``docs`` (``doc_id`` and ``text`` are read).

    A class is a connected group of documents in which links are pairs of
    ``similarity`` or more, named by its smallest ``doc_id``.  Texts of equal
    words always share a class, texts without words (null too) among them.  Rows
    without a ``doc_id`` get the class of their text, if another row names one.

    Texts of equal words are one node.  In each band's groups, every member is
    compared with one of them, the leader.  That joins most groups to one class.
    Documents of groups that still hold several classes, such as texts on one template,
    are then all compared across their classes, in blocks.
    """
    spark = docs.sparkSession
    keep, overlap = band_keys(bands, rows), F.arrow_udf(bag_similarity, "double")
    words = docs.select("doc_id", words_of(F.col("text")).alias("words"))
    signed = words.select("doc_id", F.md5(F.array_join("words", " ")).alias("print"),
                          keep(F.transform("words", lambda w: F.xxhash64(w))).alias("keys"))
    path = new_workspace(spark, "signatures")
    signed.write.parquet(path)
    signed = spark.read.parquet(path)
    nodes = signed.groupBy("print").agg(F.min("doc_id").alias("node"))
    unique = signed.join(nodes, (signed["doc_id"] == nodes["node"]) & (signed["print"] == nodes["print"]))
    posts = unique.select("node", F.explode("keys").alias("key"))
    shared = posts.groupBy("key").agg(F.min("node").alias("low"), F.max("node").alias("high")) \
        .where("low < high").select("key")
    members = posts.join(shared, "key").distinct().checkpoint()
    folder = new_workspace(spark, "candidates")
    docs.select("doc_id", "text").join(members.select(F.col("node").alias("doc_id")).distinct(),
                                       "doc_id", "left_semi") \
        .dropDuplicates(["doc_id"]).write.parquet(folder)
    texts = spark.read.parquet(folder).select("doc_id", _codes(F.col("text")).alias("codes"))

    # A leader per group, drawn anew in each, so that a document meets many of its near copies.
    leaders = members.groupBy("key").agg(F.min_by("node", F.xxhash64("key", "node")).alias("leader"))
    pairs = members.join(leaders, "key").where("node <> leader").select(
        F.least("node", "leader").alias("a"), F.greatest("node", "leader").alias("b")).distinct()
    links = pairs.join(texts.withColumnRenamed("codes", "b_codes"), pairs["b"] == texts["doc_id"]) \
        .drop("doc_id").join(texts, F.col("a") == F.col("doc_id")) \
        .where(overlap("codes", "b_codes") >= similarity).select("a", "b").checkpoint()
    classes = connected_components(links)
    known = _with_class(members, "node", classes).checkpoint()
    joined = connected_components(links_across_classes(known, texts, similarity))
    named = _with_class(_with_class(nodes.where("node IS NOT NULL"), "node", classes), "node_class", joined)
    return signed.select("doc_id", "print").join(
        named.select("print", F.col("node_class_class").alias("class_id")), "print", "left") \
        .select("doc_id", "class_id")


def _with_class(df: DataFrame, node: str, classes: DataFrame) -> DataFrame:
    """Add ``<node>_class``: the node's component, or itself if it has no link."""
    c = classes.select(F.col("node").alias("_node"), F.col("component").alias("_component"))
    return df.join(c, F.col(node) == F.col("_node"), "left") \
        .withColumn(f"{node}_class", F.coalesce("_component", node)).drop("_node", "_component")
