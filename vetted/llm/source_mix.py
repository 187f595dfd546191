"""Mix sources to target weights with a low-discrepancy schedule.

Slots of the training order are dealt to sources by golden-ratio points mapped
through the cumulative weights, so every stretch of the schedule holds each
source close to its weight.  The k-th slot of a source takes the k-th block of
equal token count from that source's shuffled documents; when a source's target
exceeds its size, its documents are read again from the start.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vetted.llm.common import running_total, spread, word_count

#: 2**32 divided by the square of the golden ratio, made odd: its multiples modulo 2**32
#: are golden-ratio points, and products with 32-bit numbers fit in a bigint.
_GOLDEN = 1640531527
_PIECES = 256  # stretches into which a source's documents and the schedule are cut


def source_targets(sizes: dict, weights: tuple[float, ...], share: float,
                   most: float) -> dict:
    """Token target per source: ``share`` of all sizes by weight, at most ``most`` times its size.

    Sources are taken in the order of ``sizes`` and ``weights`` repeat along it.
    What a full source cannot take is shared again among the others.
    """
    weight = {s: weights[i % len(weights)] for i, s in enumerate(sizes)}
    left = share * sum(sizes.values())
    open_, out = {s for s in sizes if sizes[s] > 0}, dict.fromkeys(sizes, 0.0)
    while open_:
        unit = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if unit * weight[s] > most * sizes[s]}
        for s in full or open_:
            out[s] = most * sizes[s] if full else unit * weight[s]
            left -= out[s]
        open_ -= full or open_
    return out


def _by_code_point(source: str | None) -> tuple:
    return source is None, source or ""


def mix_sources(docs: DataFrame, size: Column | None = None,
                weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0,
                block: int = 1024) -> tuple[DataFrame, DataFrame]:
    """The schedule, and every document with what the mix takes of it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; ``size`` is a document's
    token count, by default its words.  The first result has one row per piece of
    a document in a slot: ``slot, source, doc_id, content, place (of the document in
    its source), pass (0 for the first reading), start, length``.  The second has ``doc_id, content, source, size, source_size,
    target, taken`` (``content`` is a hash of doc_id and text) for every row of ``docs``; ``taken`` is the
    length of its pieces in the schedule, so documents without words are never taken.
    A null source is a source of its own, ordered last.  The number of sources is
    taken to be small: one row for each reaches the driver.  Documents are
    shuffled by a hash of their content, so reruns agree; equal rows with a
    repeated ``doc_id`` are taken as often as they occur.
    """
    sized = docs.select(
        "doc_id", "source", (word_count(F.col("text")) if size is None else size.cast("bigint"))
        .alias("size"), F.xxhash64("doc_id", "text").alias("content")).checkpoint()
    total = {r.source: r.n or 0 for r in sized.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    total = {s: total[s] for s in sorted(total, key=_by_code_point)}
    target = source_targets(total, weights, share, most)
    spark = docs.sparkSession
    sources = spark.createDataFrame(
        [(i, s, int(total[s]), float(target[s]), round(target[s]))
         for i, s in enumerate(total)],
        "source_no int, source string, source_size bigint, target double, quota bigint")
    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])) \
        .drop(sources["source"])
    placed = running_total(known.withColumn("bucket", spread(F.col("content"), _PIECES, 1)),
                           ["source_no"], "bucket", ["content", "doc_id"], "size", "before")
    # A reading of the source starts anew after source_size tokens; the quota cuts the last one.
    readings = F.sequence(F.lit(0), F.lit(math.ceil(most) - 1))
    copies = placed.select("*", F.explode(readings).alias("pass")) \
        .withColumn("from", F.col("pass") * F.col("source_size") + F.col("before")) \
        .withColumn("length", F.least(F.col("size"), F.col("quota") - F.col("from"))) \
        .where("length > 0")
    blocks = copies.select(
        "source_no", "source", "doc_id", "content", F.col("before").alias("place"), "pass", "from", "length",
        F.explode(F.sequence(F.expr(f"`from` div {block}"),
                   F.expr(f"(`from` + length - 1) div {block}"))).alias("turn"))
    start = F.greatest(F.col("from"), F.col("turn") * block)
    pieces = blocks.select(
        "source_no", "turn", "source", "doc_id", "content", "place", "pass", (start - F.col("from")).alias("start"),
        (F.least(F.col("from") + F.col("length"), (F.col("turn") + 1) * block) - start).alias("length"))
    slots = _slots(spark, [math.ceil(round(target[s]) / block) for s in total])
    schedule = pieces.join(slots, ["source_no", "turn"])
    # Documents with words stand at different places of their source.
    taken = schedule.groupBy("source_no", F.col("place").alias("before")).agg(F.sum("length").alias("taken")) \
        .withColumn("worded", F.lit(True))
    documents = placed.withColumn("worded", F.col("size") > 0) \
        .join(taken, ["source_no", "before", "worded"], "left").select(
            "doc_id", "content", "source", "size", "source_size", "target",
            F.coalesce("taken", F.lit(0)).cast("bigint").alias("taken"))
    return schedule.select("slot", "source", "doc_id", "content", "place", "pass", "start", "length"), documents


def _slots(spark, turns: list[int]) -> DataFrame:
    """``slot`` for each source's turn 0, 1, ...: golden-ratio points dealt by cumulative turns."""
    n = sum(turns)
    cumulative = [sum(turns[: i + 1]) / n for i in range(len(turns))] if n else []
    point = F.expr(f"((id % 4294967296) * {_GOLDEN}) % 4294967296") / F.lit(float(2 ** 32))
    source = sum(((point >= c).cast("int") for c in cumulative[:-1]), F.lit(0))
    stretch = max(1, math.ceil(n / (_PIECES * 16)))
    slots = spark.range(n).select(F.col("id").alias("slot"), source.alias("source_no"),
                                  F.expr(f"id div {stretch}").alias("stretch"),
                                  F.lit(1).alias("one"))
    dealt = running_total(slots, ["source_no"], "stretch", ["slot"], "one", "turn") \
        .select("source_no", "turn", "slot")
    # The points miss a source's share by a few slots at most: turns that are left over follow at the end.
    last = F.element_at(F.array(*[F.lit(t) for t in turns] or [F.lit(0)]), F.col("source_no") + 1)
    had = dealt.groupBy("source_no").agg(F.count(F.lit(1)).alias("had"))
    every = spark.createDataFrame([(i, t) for i, t in enumerate(turns)], "source_no int, turns bigint")
    rest = every.join(had, "source_no", "left").where("turns > coalesce(had, 0)").select(
        "source_no", F.explode(F.sequence(F.coalesce("had", F.lit(0)), F.col("turns") - 1)).alias("turn")) \
        .select("source_no", "turn", (F.lit(n) + F.col("turn") * len(turns) + F.col("source_no")).alias("slot"))
    return dealt.where(F.col("turn") < last).unionByName(rest)
