"""Exact removal of long byte strings that occur more than once in a corpus.

A sampling rule that looks only at a string's own bytes names an anchor inside every string
of full length, so equal strings have equal anchors.  Consecutive strings of one anchor make
a stretch.  Stretches whose anchor occurs once hold nothing repeated, and equal stretches
are repeated whole.  What is left are stretches that share an anchor and differ elsewhere:
they are lined up on it and compared column by column.  Each round adds one byte of every
stretch, brings them into the order of the bytes read so far, last byte first, and updates
where the common part of neighbours starts; equal strings are neighbours with a common part
of full length.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetted.session import new_workspace

_ANCHOR = 32  # bytes of an anchor
_SLICE = 1 << 19  # bytes handled at once
_TOGETHER = 20_000  # stretches compared at once
_CROWD = 20_000  # different stretches of one anchor, from which on their strings are counted instead
_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: np.uint64) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(2 * _SLICE, base, np.uint64)), dtype=np.uint64)


class StretchFinder:
    """Anchors and stretches of texts that lie behind each other in one buffer."""

    def __init__(self, length: int):
        self.length, self.up, self.down = length, _powers(_STEP), _powers(_BACK)

    def find(self, data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
        """Text, place, size, place of the anchor, anchor and digest of every stretch."""
        n, length = len(data), self.length
        word = data.astype(np.uint64)
        for step in (1, 2, 4):  # each byte with the seven behind it
            word[:-step] |= word[step:] << np.uint64(8 * step)
        total = np.append(np.uint64(0), np.cumsum(_mix(word) * self.up[:n], dtype=np.uint64))

        def digest(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            return _mix((total[end - 7] - total[start]) * self.down[start] + (end - start).astype(np.uint64))

        place = np.arange(n - _ANCHOR + 1)
        rank = (digest(place, place + _ANCHOR) & ~np.uint64(0xFFFFF)) | place.astype(np.uint64)
        width, reach = length - _ANCHOR + 1, 1
        while reach < width:  # the least of ever longer rows of places, the first of equal ones
            step = min(reach, width - reach)
            rank = np.minimum(rank[:-step], rank[step:])
            reach += step
        at = (rank & np.uint64(0xFFFFF)).astype(np.int64)
        size = np.diff(ends)
        text = np.repeat(np.arange(len(size)), size)[: len(at)]
        start = np.flatnonzero(np.arange(len(at)) + length <= ends[text + 1])
        at, text = at[start], text[start]
        first = np.flatnonzero(np.append(True, (at[1:] != at[:-1]) | (text[1:] != text[:-1]))[: len(at)])
        last = np.append(first[1:], len(at)) - 1
        begin, end, at, text = start[first], start[last] + length, at[first], text[first]
        return (text, begin - ends[text], end - begin, at - begin,
                digest(at, at + _ANCHOR).view(np.int64), digest(begin, end).view(np.int64))


def _stretches(length: int) -> Callable:
    """Function from ``doc, content, text`` to the texts' stretches."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder = StretchFinder(length)
        for batch in batches:
            doc, content = (batch.column(i).to_numpy() for i in (0, 1))
            held, size = [], 0
            for row, text in enumerate(batch.column(2)):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                # Pieces of a long text overlap, so that each string lies in one of them.
                for at in range(0, max(len(data) - length + 1, 0), _SLICE - length + 1):
                    piece = data[at: at + _SLICE]
                    if size + len(piece) > _SLICE:
                        yield _found(finder, doc, content, held)
                        held, size = [], 0
                    held.append((row, at, piece))
                    size += len(piece)
            if held:
                yield _found(finder, doc, content, held)

    return run


def _found(finder: StretchFinder, doc: np.ndarray, content: np.ndarray, held: list) -> pa.RecordBatch:
    row, at, pieces = zip(*held, strict=True)
    ends = np.cumsum([0, *map(len, pieces)])
    text, start, size, lead, anchor, digest = finder.find(np.concatenate(pieces), ends)
    row = np.array(row)[text]
    return pa.record_batch([pa.array(x) for x in (
        doc[row], content[row], start + np.array(at)[text], size.astype(np.int32), lead.astype(np.int32), anchor,
        digest)], ["doc", "content", "start", "size", "lead", "anchor", "digest"])


def repeated_strings(group: np.ndarray, lead: np.ndarray, texts: list[bytes], length: int
                     ) -> tuple[np.ndarray, np.ndarray]:
    """Text and place of every string of ``length`` that another text of its group has at its anchor.

    ``group`` is in order; ``lead`` says how many bytes of a text are before its anchor.
    """
    n, size, offset = len(texts), np.array([len(t) for t in texts]), int(lead.max())
    start = offset - lead
    columns = np.full((int((start + size).max()), n), -1, np.int16)
    text = np.repeat(np.arange(n), size)
    columns[np.arange(len(text)) - np.repeat(np.cumsum(size) - size, size) + start[text], text] = np.frombuffer(
        b"".join(texts), np.uint8)
    order, common = np.arange(n), np.zeros(n, np.int64)  # common: where the part shared with the one before starts
    head = np.append(True, group[1:] != group[:-1])
    key, found = group * 512, []
    for column, byte in enumerate(columns):
        byte = byte[order]
        if (byte[1:] != byte[:-1])[~head[1:]].any():
            move = np.argsort(key + byte, kind="stable")
            byte, order = byte[move], order[move]
            # The neighbour before is now the last one of the group with the same byte.
            last = np.append(0, move[:-1])
            differs = head | np.append(True, byte[1:] != byte[:-1])
            cut = np.flatnonzero(~differs)
            spans = np.column_stack([last[cut] + 1, move[cut] + 1]).ravel()
            fresh = np.full(n, column + 1)
            if len(cut):
                fresh[cut] = np.maximum.reduceat(np.append(common, 0), spans)[::2]
            common = fresh
        common[byte < 0] = column + 1
        if column + 1 >= length:
            long = (common <= column + 1 - length) & ~head
            long |= np.append(long[1:], False)
            hit = order[long]
            found.append((hit, column + 1 - length - start[hit]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _comparing(length: int) -> Callable:
    """Function from stretches in the order of their anchors to the repeated strings in them."""

    def compare(rows: pa.Table) -> pa.RecordBatch:
        anchor = rows["anchor"].to_numpy()
        group = np.cumsum(np.append(0, anchor[1:] != anchor[:-1]))
        text, place = repeated_strings(group, rows["lead"].to_numpy().astype(np.int64), rows["bytes"].to_pylist(), length)
        order = np.lexsort((place, text))
        text, place = text[order], place[order]
        first = np.flatnonzero(np.append(True, (text[1:] != text[:-1]) | (place[1:] != place[:-1] + 1))[: len(text)])
        last = np.append(first[1:], len(text)) - 1
        of, start = text[first], rows["start"].to_numpy()[text[first]]
        return pa.record_batch([pa.array(x) for x in (
            rows["doc"].to_numpy()[of], rows["content"].to_numpy()[of], start + place[first],
            start + place[last[: len(first)]] + length)], ["doc", "content", "start", "stop"])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            held = pa.Table.from_batches([batch]) if held is None else pa.concat_tables([held, pa.Table.from_batches([batch])])
            while len(held) > _TOGETHER:
                anchor = held["anchor"].to_numpy()
                change = np.flatnonzero(anchor[1:] != anchor[:-1]) + 1
                if not len(change):
                    break
                cut = int(change[max(np.searchsorted(change, _TOGETHER, side="right") - 1, 0)])
                yield compare(held.slice(0, cut))
                held = held.slice(cut)
        if held is not None and len(held):
            yield compare(held)

    return run


def _packed(text: pa.Array) -> pa.Array:
    """Texts compressed for the shuffle."""
    pack = zstandard.ZstdCompressor(level=1)
    return pa.array([pack.compress(t.as_buffer()) for t in text], pa.binary())


def _cut_out(packed: pa.Array, places: pa.Array) -> pa.Array:
    """The bytes of each ``(start, size)`` of a text."""
    unpack, out = zstandard.ZstdDecompressor(), []
    for text, cuts in zip(packed, places, strict=True):
        text = unpack.decompress(text.as_buffer())
        out.append([text[c["start"]: c["start"] + c["size"]] for c in cuts.as_py()])
    return pa.array(out, pa.list_(pa.binary()))


def _without(packed: pa.Array, runs: pa.Array) -> pa.Array:
    """A text without its runs, which may overlap; runs that touch are one span."""
    unpack, out = zstandard.ZstdDecompressor(), []
    for text, spans in zip(packed, runs, strict=True):
        text, kept, at, n = unpack.decompress(text.as_buffer()), [], 0, 0
        for span in sorted((s["start"], s["stop"]) for s in spans.as_py() or []):
            if span[0] > at or not n:
                kept.append(text[at: span[0]])
                n += 1
            at = max(at, span[1])
        kept.append(text[at:])
        kept = b"".join(kept)
        out.append((len(text), len(text) - len(kept), n, kept))
    names = ["n_bytes", "n_removed", "n_spans", "kept"]
    return pa.StructArray.from_arrays([pa.array(x, t) for x, t in zip(
        zip(*out, strict=True) if out else [[]] * 4, [pa.int64()] * 3 + [pa.binary()], strict=True)], names)


def _crowded(stretches: DataFrame, length: int) -> DataFrame:
    """Repeated strings of anchors with very many different stretches, by counting every string."""
    strings = stretches.select("doc", "content", "start", F.col("bytes"), F.explode(
        F.sequence(F.lit(1), F.length("bytes") - length + 1)).alias("at")).select(
        "doc", "content", (F.col("start") + F.col("at") - 1).alias("start"),
        F.md5(F.substring("bytes", F.col("at"), F.lit(length))).alias("string"))
    often = strings.groupBy("string").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("string")
    return strings.join(often, "string").select("doc", "content", "start", (F.col("start") + length).alias("stop"))


def without_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``.  ``kept`` holds the text's UTF-8 bytes without
    every byte that lies in a string of ``length`` bytes which also starts elsewhere, in the
    same text or another; it may start or end inside a character.  Strings are judged on the
    input, so no occurrence stays.  Null texts count as empty.  Repeated rows count as documents
    of their own, so all of their strings are repeated; rows may share a ``doc_id``.
    """
    spark = docs.sparkSession
    if length < 2 * _ANCHOR:
        raise ValueError(f"length must be at least {2 * _ANCHOR}")
    texts = docs.select("doc_id", F.xxhash64("doc_id").alias("doc"), F.xxhash64("text").alias("content"),
                        F.coalesce("text", F.lit("")).alias("text"))
    path = new_workspace(spark, "stretches")
    schema = "doc bigint, content bigint, start bigint, size int, lead int, anchor bigint, digest bigint"
    texts.select("doc", "content", "text").mapInArrow(_stretches(length), schema).write.parquet(path)
    every = spark.read.schema(schema).parquet(path)
    shared = every.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.min("digest").alias("low"),
                                         F.max("digest").alias("high")).where("n > 1") \
        .select("anchor", (F.col("low") < F.col("high")).alias("mixed"))
    path = new_workspace(spark, "shared-stretches")
    every.join(shared, "anchor").write.parquet(path)
    shared = spark.read.schema(f"{schema}, mixed boolean").parquet(path)
    stop = (F.col("start") + F.col("size")).alias("stop")
    whole = shared.where("NOT mixed").select("doc", "content", "start", stop)

    mixed = shared.where("mixed")
    one_each = mixed.groupBy("anchor", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "content", "start", "size", "lead")).alias("one")) \
        .select("anchor", "digest", "n", "one.*").checkpoint()
    whole = whole.union(mixed.join(one_each.where("n > 1").select("anchor", "digest"), ["anchor", "digest"])
                        .select("doc", "content", "start", stop))
    packed = texts.select("doc_id", "doc", "content", F.arrow_udf(_packed, "binary")("text").alias("packed"))
    places = one_each.groupBy("doc", "content").agg(F.collect_list(F.struct("start", "size", "lead", "anchor")).alias("places"))
    cut_out = F.arrow_udf(_cut_out, "array<binary>")
    cut = places.join(packed.drop("doc_id"), ["doc", "content"]).select(
        "doc", "content", F.explode(F.arrays_zip("places", cut_out("packed", "places").alias("bytes"))).alias("c")) \
        .select("doc", "content", "c.places.*", "c.bytes")
    path = new_workspace(spark, "open-stretches")
    cut.write.parquet(path)
    cut = spark.read.parquet(path)
    crowds = cut.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > _CROWD).select("anchor")
    found = cut.join(crowds, "anchor", "left_anti").select("doc", "content", "start", "lead", "anchor", "bytes") \
        .repartition("anchor").sortWithinPartitions("anchor") \
        .mapInArrow(_comparing(length), "doc bigint, content bigint, start bigint, stop bigint")
    runs = whole.union(found).union(_crowded(cut.join(crowds, "anchor", "left_semi"), length)) \
        .groupBy("doc", "content").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))
    without = F.arrow_udf(_without, "struct<n_bytes: bigint, n_removed: bigint, n_spans: bigint, kept: binary>")
    return packed.join(runs, ["doc", "content"], "left").select(
        "doc_id", without("packed", "runs").alias("r")).select("doc_id", "r.*")
