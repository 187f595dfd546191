"""Pack tokenised documents into fixed windows with the sum-of-squares rule.

Each task packs the documents of its own partition while it tokenises them, so
no text or token is shuffled.  A document longer than a window fills whole
windows first; its rest goes to the open window whose new fill level keeps the
sum of squared level counts smallest (an array holds how many open windows
stand at each level).  Windows still open at the end are closed by pouring the
emptiest into the gaps of the fullest, cutting where needed, so that at most
one window per partition is padded.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PIECES = ("doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
_ARROW = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
                    ("ids", pa.binary()), ("doc_tokens", pa.int64()),
                    ("sequence_id", pa.int64()), ("offset", pa.int64())])
_SLICE = 8 << 20  # bytes of text encoded at once: a slice takes about ten times its size in memory
#: How byte-level BPE files of this family cut a text before merging bytes.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")


def byte_bpe(path: str):
    """A tokenizer file's byte-level BPE as a ``tiktoken`` encoding, which is several times faster.

    Its tokens are numbered in the order of their merges, so a token's number is
    its rank.  A control string of the file becomes its own id wherever a text holds it.
    """
    import tiktoken

    with open(path, encoding="utf-8") as f:
        tokenizer = json.load(f)
    control = {t["content"]: t["id"] for t in tokenizer["added_tokens"]}
    # Such files write a byte as a printable character: itself, or one counted from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte = {chr(b): b for b in plain}
    byte |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in set(plain))}
    ranks = {bytes(map(byte.__getitem__, token)): i
             for token, i in tokenizer["model"]["vocab"].items() if token not in control}
    return tiktoken.Encoding("byte_bpe", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=control)


def token_bytes(encoding, texts: pa.Array) -> list[bytes]:
    """Each text's token ids as little-endian unsigned 32-bit numbers.

    A token never reaches over a space between two other characters, so each
    distinct stretch between spaces is encoded once per call.  Texts with white
    space elsewhere beside a space are encoded as a whole.
    """
    parts = pc.split_pattern(texts, " ")
    ends = parts.offsets.to_numpy()
    coded = parts.flatten().dictionary_encode()
    words, code = coded.dictionary.to_pylist(), coded.indices.to_numpy()
    first = code[ends[:-1]]  # stands at the start of its text, without a space
    heads, code = np.unique(first, return_inverse=True)[0], code.copy()
    code[ends[:-1]] = len(words) + np.searchsorted(heads, first)
    encode = encoding.encode_ordinary
    if any(pc.any(pc.match_substring(texts, control)).as_py() for control in encoding.special_tokens_set):
        encode = partial(encoding.encode, allowed_special="all", disallowed_special=())
    ids = [encode(" " + w) for w in words] + [encode(words[h]) for h in heads.tolist()]
    lengths = np.fromiter(map(len, ids), np.int64, len(ids))
    flat = np.fromiter(chain.from_iterable(ids), "<u4", int(lengths.sum()))
    starts = np.cumsum(lengths) - lengths
    each = lengths[code]
    stop = np.cumsum(each)
    shift = np.repeat((starts[code] - stop + each).astype(np.int32), each)
    tokens = flat[shift + np.arange(len(shift), dtype=np.int32)]
    edge = np.append(0, stop)[ends]
    loose = np.fromiter((not w or w[0].isspace() or w[-1].isspace() for w in words), bool, len(words))
    loose = np.append(loose, loose[heads])
    whole = np.logical_or.reduceat(loose[code], ends[:-1]) if loose.any() else np.zeros(len(texts), bool)
    return [np.asarray(encode(texts[i].as_py()), "<u4").tobytes() if whole[i]
            else tokens[edge[i]: edge[i + 1]].tobytes() for i in range(len(texts))]


def by_bytes(batch: pa.RecordBatch, column: int, most: int) -> Iterator[pa.RecordBatch]:
    """The batch in slices whose texts hold about ``most`` bytes; a longer text stands alone."""
    size = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy())
    at = 0
    while at < batch.num_rows:
        before = size[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(size, before + most, side="right")))
        yield batch.slice(at, to - at)
        at = to


class OpenWindows:
    """Windows being filled, by fill level.  A piece is (document, start, bytes of its ids)."""

    def __init__(self, size: int, most_open: int):
        self.size, self.most_open = size, most_open
        self.at: list[list[list]] = [[] for _ in range(size)]
        self.counts = np.zeros(size + 1, dtype=np.int64)
        self.open = 0

    def place(self, piece: tuple, length: int) -> Iterator[list]:
        """Put a piece shorter than a window into its best level; yields windows that are full."""
        levels = self.counts[: self.size - length + 1]
        after = self.counts[length:]
        change = 2 * (after - levels) + 2
        change[levels == 0] = np.iinfo(np.int64).max
        if levels[-1]:
            change[-1] = 1 - 2 * levels[-1]  # a full window leaves the count
        change[0] = 2 * after[0] + 1  # a new window
        level = len(change) - 1 - int(np.argmin(change[::-1]))
        window = self._take(level) if level else []
        window.append(piece)
        if level + length == self.size:
            yield window
        else:
            self._put(window, level + length)
            if self.open > self.most_open:
                yield from self.settle(last=False)

    def _take(self, level: int) -> list:
        self.counts[level] -= 1
        self.open -= 1
        return self.at[level].pop()

    def _put(self, window: list, level: int) -> None:
        self.at[level].append(window)
        self.counts[level] += 1
        self.open += 1

    def settle(self, last: bool) -> Iterator[list]:
        """Close the open windows: the emptiest are poured into the gaps of the fullest."""
        waiting = [(n, w) for n in range(self.size) for w in self.at[n]]
        self.at = [[] for _ in range(self.size)]
        self.counts[:] = 0
        self.open = 0
        low = 0
        while low < len(waiting):
            level, window = waiting.pop()
            while level < self.size and low < len(waiting):
                n, source = waiting[low]
                document, start, ids = source.pop()
                fits = min(self.size - level, len(ids) // 4)
                if fits * 4 < len(ids):
                    source.append((document, start + fits, ids[4 * fits:]))
                window.append((document, start, ids[: 4 * fits]))
                level += fits
                waiting[low] = (n - fits, source)
                low += not source
            if level == self.size or last:
                yield window
            else:
                self._put(window, level)


def _packed(batches: Iterable[pa.RecordBatch], path: str, size: int, end_id: int,
            most_open: int) -> Iterator[pa.RecordBatch]:
    encoding = byte_bpe(path)
    windows = OpenWindows(size, most_open)
    base = TaskContext.get().partitionId() << 33
    end = np.asarray([end_id], dtype="<u4").tobytes()
    step = 4 * size
    done: list[tuple] = []
    sequence = 0

    def close(window: list) -> None:
        nonlocal sequence
        offset = 0
        for (doc_id, total), start, ids in window:
            done.append((doc_id, start, len(ids) // 4, ids, total, base + sequence, offset))
            offset += len(ids) // 4
        sequence += 1

    def rows() -> pa.RecordBatch:
        out = pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(zip(*done, strict=True), _ARROW.types, strict=True)],
            schema=_ARROW)
        done.clear()
        return out

    for batch in batches:
        for part in by_bytes(batch, 1, _SLICE):
            texts = pc.fill_null(part.column(1), "")
            for doc_id, ids in zip(part.column(0).to_pylist(), token_bytes(encoding, texts), strict=True):
                ids += end
                document = (doc_id, len(ids) // 4)
                whole = len(ids) // step * step
                for i in range(0, whole, step):
                    close([(document, i // 4, ids[i: i + step])])
                if whole < len(ids):
                    for full in windows.place((document, whole // 4, ids[whole:]),
                                              (len(ids) - whole) // 4):
                        close(full)
                if len(done) >= 4096:
                    yield rows()
    for window in windows.settle(last=True):
        close(window)
    if done:
        yield rows()


def pack_documents(docs: DataFrame, tokenizer: str, size: int = 1024, end_id: int = 0,
                   most_open: int = 4096) -> DataFrame:
    """One row per piece of a document: where it starts, its token ids and its place.

    ``docs`` needs ``doc_id`` and ``text``; other columns are not read.  Every
    document is its token ids followed by ``end_id``, so an empty or null text
    is that one id.  Repeated rows are packed as often as they occur, and a
    null ``doc_id`` stays null.  Pieces of a window follow each other without
    a gap from ``offset`` 0; the rest of the window is padding.  ``tokenizer``
    is the path of a byte-level BPE file that every executor can read.  At most
    ``most_open`` windows are held open at a time.
    """
    if size < 2:
        raise ValueError("a window holds at least two tokens")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(batches, tokenizer, size, end_id, most_open)

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")) \
        .mapInArrow(run, PIECES)
