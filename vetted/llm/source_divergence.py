"""How far the sources of a language differ in their words, from an exact index of terms.

Every task reads its documents once and counts terms in memory.  When a block is full it
is given out as a run in the order of terms, and the next one starts; the shuffle deals
the runs to shards, which merge them into frequencies.  Divergences start from two
sources that hold no term.  Each source's own terms correct that by their counts, and
the terms that two sources share correct it pair by pair.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetted.session import new_workspace

#: Latin letters, lower-cased, and all bytes of characters beyond ASCII belong to terms.
_TERM_BYTES = bytes(i + 32 if 65 <= i <= 90 else i if 97 <= i <= 122 or i >= 128 else 32 for i in range(256))
_BLOCK = 400_000  # terms of all sources that a task counts before it gives out a run
_PIECE = 1 << 20  # bytes of a text that are cut into terms at once
_RUN = "lang string, source string, term string, n bigint, docs bigint"


def _terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in pieces; a piece ends between terms."""
    text, at = text.translate(_TERM_BYTES), 0
    while at < len(text):
        end = text.find(b" ", at + _PIECE)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def _run(counts: dict, docs: dict) -> pa.RecordBatch:
    rows = sorted((*group, term, n, docs[group][term]) for group, found in counts.items() for term, n in found.items())
    lang, source, term, n, held = zip(*rows, strict=True)
    return pa.record_batch([pa.array(lang), pa.array(source), pa.array(term, pa.binary()).cast(pa.string()),
                            pa.array(n, pa.int64()), pa.array(held, pa.int64())],
                           ["lang", "source", "term", "n", "docs"])


def index_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of ``lang, source, term, n, docs`` from ``lang, source, text``.

    Each source also has an empty term, whose ``n`` is 0, so that one without terms shows.
    """
    counts, docs, held = {}, {}, 0
    for batch in batches:
        lang, source = batch.column(0).to_pylist(), batch.column(1).to_pylist()
        for group, text in zip(zip(lang, source, strict=True), batch.column(2), strict=True):
            if group not in counts:
                counts[group], docs[group] = Counter({b"": 0}), Counter()
            count, before, own = counts[group], len(counts[group]), set()
            for piece in _terms(text.as_buffer().to_pybytes()):
                count.update(piece)
                own.update(piece)
            docs[group].update(own)
            held += len(count) - before
            if held > _BLOCK:
                yield _run(counts, docs)
                counts, docs, held = {}, {}, 0
    if counts:
        yield _run(counts, docs)


def term_frequencies(docs: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents that hold it."""
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    return texts.mapInArrow(index_blocks, _RUN).groupBy("lang", "source", "term") \
        .agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: Column | str, total: str, terms: str) -> Column:
    """Smoothed share of a term in billionths; never 0."""
    def whole(c: Column) -> Column:
        return c.cast("decimal(27,0)")

    n = F.col(n) if isinstance(n, str) else n
    return F.lit(1).cast("bigint") + F.call_function(
        "div", whole(n + 2) * F.lit(1_000_000_000), whole(F.col(total) + 2 * F.col(terms)))


def _gap(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def source_divergences(docs: DataFrame, least_docs: int = 10, top: int = 10) -> DataFrame:
    """``lang, source, part, item, value, rank`` for every source of every language.

    ``docs`` needs ``text``, ``lang`` and ``source``; nulls count as empty text, repeated
    rows as further documents.  A language keeps the terms of at least ``least_docs`` of
    its documents.  Part ``pair`` holds the divergence from each other source of the
    language, largest first.  Part ``term`` holds the ``top`` terms that the source uses
    more than its language does.  A source without terms differs from others too; where a
    language keeps no term, divergences are 0.  No documents give no rows.
    """
    spark, path = docs.sparkSession, new_workspace(docs.sparkSession, "terms")
    term_frequencies(docs).write.parquet(path)
    found = spark.read.schema(_RUN).parquet(path)
    lexicon = found.where("term <> ''").groupBy("lang", "term").agg(
        F.sum("n").alias("all_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs).drop("docs")
    kept_path = new_workspace(spark, "kept-terms")
    found.drop("docs").join(lexicon, ["lang", "term"]).write.parquet(kept_path)
    kept = spark.read.schema("lang string, term string, source string, n bigint, all_n bigint").parquet(kept_path)
    langs = kept.groupBy("lang").agg(F.count_distinct("term").alias("terms"), F.sum("n").alias("lang_total"))
    sources = found.where("term = ''").select("lang", "source").join(
        kept.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left") \
        .join(langs, "lang", "left").fillna(0, ["total", "terms", "lang_total"])
    # The share of a term that the source lacks.
    sources = sources.withColumn("none", F.when(F.col("terms") > 0, _share(F.lit(0), "total", "terms"))).checkpoint()
    shares = kept.join(sources, ["lang", "source"]).withColumn("p", _share("n", "total", "terms"))

    marking = shares.withColumn("q", _share("all_n", "lang_total", "terms")).where("p > q").select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"),
        _gap(F.col("p"), F.col("q")).alias("value"))
    ranked = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    marking = marking.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= top)

    other = sources.select("lang", F.col("source").alias("item"), F.col("none").alias("item_none"))
    pairs = sources.join(other, "lang").where("source <> item")
    p, none, item_p, item_none = (F.col(c) for c in ("p", "none", "item_p", "item_none"))
    # Terms of a source against a source without them: equal counts have equal shares.
    own = shares.groupBy("lang", "source", "none", "p").agg(F.count(F.lit(1)).alias("n")).join(other, "lang") \
        .where("source <> item").groupBy("lang", "source", "item") \
        .agg(F.sum((_gap(p, item_none) - _gap(none, item_none)) * F.col("n")).alias("more"))
    shared = shares.select("lang", "term", "source", "p", "none")
    beside = shared.withColumnsRenamed({"source": "item", "p": "item_p", "none": "item_none"})
    shared = shared.join(beside, ["lang", "term"]).where("source < item").groupBy("lang", "source", "item").agg(
        F.sum(_gap(p, item_p) - _gap(p, item_none) - _gap(none, item_p) + _gap(none, item_none)).alias("more"))
    turned = [F.col("lang"), F.col("item").alias("source"), F.col("source").alias("item"), F.col("more")]
    more = own.union(own.select(*turned)).union(shared).union(shared.select(*turned)) \
        .groupBy("lang", "source", "item").agg(F.sum("more").alias("more"))
    value = F.coalesce(F.col("terms") * _gap(none, item_none), F.lit(0)) + F.coalesce(F.col("more"), F.lit(0))
    pairs = pairs.join(more, ["lang", "source", "item"], "left").select(
        "lang", "source", F.lit("pair").alias("part"), "item", value.cast("bigint").alias("value"))
    return pairs.withColumn("rank", F.row_number().over(ranked)).union(marking)
