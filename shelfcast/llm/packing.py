"""Token sequences of one length, packed from whole corpora with hardly any padding."""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import types as T

#: Tokens in a full sequence, and the id that ends a document.
WINDOW = 1024
END_ID = 0

#: So many rests of documents are packed together.
BLOCK_DOCS = 1_000

_ID_BYTES = 4

#: How byte-level vocabularies cut a text into words before they merge bytes.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder named by ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@cache
def load_encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a vocabulary file, which lists tokens in Base64 with their ids.

    The id after the last one stands for the end-of-text mark where a text holds it.
    """
    with open(path, encoding="ascii") as lines:
        ids = {base64.b64decode(token): int(number) for token, number in map(str.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=WORDS, mergeable_ranks=ids,
                             special_tokens={"<|endoftext|>": len(ids)})


def difference(sizes: np.ndarray, n_windows: int) -> np.ndarray:
    """The window of each item after multiway differencing, which makes windows nearly equal.

    Every item starts as a partition of its own, with one window filled and the others empty.
    The two partitions with the widest spread are merged, the fullest windows of one with the
    emptiest of the other, until one is left.  Only differences matter, so the smallest sum is
    taken off, and empty windows are not stored.
    """
    joined = np.arange(len(sizes))
    heap = [(-int(size), item, np.array([size]), np.array([item])) for item, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(heap)
    while len(heap) > 1:
        (_, _, a, a_items), (_, _, b, b_items) = heapq.heappop(heap), heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - n_windows)
        if shared:  # the last windows of ``a`` meet the last of ``b``, the fullest the emptiest
            joined[b_items[-shared:][::-1]] = a_items[-shared:]
            a = np.concatenate([a[:-shared], a[-shared:] + b[-shared:][::-1]])
        sums = np.concatenate([a, b[: len(b) - shared]])
        items = np.concatenate([a_items, b_items[: len(b) - shared]])
        order = np.argsort(-sums, kind="stable")
        sums, items = sums[order], items[order]
        if len(sums) == n_windows:
            sums = sums - sums[-1]
        heapq.heappush(heap, (-int(sums[0]), serial, sums, items))
        serial += 1
    while not np.array_equal(joined, joined[joined]):
        joined = joined[joined]
    return np.unique(joined, return_inverse=True)[1]


def near_equal_windows(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """The window of each item; their number rises until the fullest holds at most ``capacity``."""
    n_windows = -(-int(sizes.sum()) // capacity)
    while True:
        windows = difference(sizes, n_windows)
        if np.bincount(windows, sizes).max() <= capacity:
            return windows
        n_windows += 1 + n_windows // 50


def _short_lengths(total: int) -> list[int]:
    """``total`` as a sum of different powers of two, which need no padding."""
    return [1 << b for b in reversed(range(total.bit_length())) if total >> b & 1]


def fill_windows(sizes: np.ndarray, capacity: int = WINDOW) -> Iterator[tuple[int, int, int, int, int]]:
    """Pieces ``item, start, length, window, offset`` that fill windows without a gap.

    After differencing, nearly equal windows have a little room each.  The emptiest of them,
    as many as the room adds up to, are taken apart again and their tokens fill the others.
    The tokens left over, fewer than ``capacity``, make windows whose length is a power of two.
    """
    windows = near_equal_windows(sizes, capacity)
    sums = np.bincount(windows, sizes).astype(int)
    full = np.argsort(-sums, kind="stable")[: int(sizes.sum()) // capacity]
    number = {int(w): i for i, w in enumerate(full)}
    used = [0] * len(full)
    spare = []
    for item, (size, window) in enumerate(zip(sizes.tolist(), windows.tolist())):
        if window in number:
            at = number[window]
            yield item, 0, size, at, used[at]
            used[at] += size
        else:
            spare.append((item, size))
    left = int(sizes.sum()) % capacity
    used += [0] * left.bit_count()
    room = [capacity - u for u in used[: len(full)]] + _short_lengths(left)
    at = 0
    for item, size in spare:
        start = 0
        while start < size:
            while not room[at]:
                at += 1
            length = min(size - start, room[at])
            yield item, start, length, at, used[at]
            used[at] += length
            room[at] -= length
            start += length


def _packed(docs: Iterable[tuple[object, bytes]], capacity: int) -> Iterator[tuple]:
    """Pieces ``doc_id, start, ids, doc_tokens, sequence, offset`` of encoded documents."""
    sequence, rests = 0, []

    def pack() -> Iterator[tuple]:
        nonlocal sequence, rests
        if rests:
            last = 0
            for item, start, length, window, offset in fill_windows(np.array([r[3] for r in rests]), capacity):
                doc_id, ids, total, size = rests[item]
                last = max(last, window)
                yield (doc_id, total - size + start, ids[start * _ID_BYTES: (start + length) * _ID_BYTES], total,
                       sequence + window, offset)
            sequence, rests = sequence + last + 1, []

    for doc_id, ids in docs:
        total = len(ids) // _ID_BYTES
        whole = total - total % capacity
        for start in range(0, whole, capacity):
            yield doc_id, start, ids[start * _ID_BYTES: (start + capacity) * _ID_BYTES], total, sequence, 0
            sequence += 1
        if whole < total:
            rests.append((doc_id, ids[whole * _ID_BYTES:], total, total - whole))
        if len(rests) == BLOCK_DOCS:
            yield from pack()
    yield from pack()


def pack(docs: DataFrame, vocabulary_path: str | None = None, window: int = WINDOW, end_id: int = END_ID) -> DataFrame:
    """All documents as pieces of token sequences.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  A document's tokens are
    those of its text and ``end_id``; a null text is empty.  It fills as many sequences alone as
    it can.  Its rest, shorter than ``window``, shares sequences with others of the same input
    partition, so no token is shuffled and a lost task repeats only its own part.  Sequences
    hold ``window`` tokens or, at the end of a block, a power of two.

    Returns ``doc_id, start`` (the document's tokens before the piece), ``ids`` (little-endian
    unsigned 32-bit numbers), ``doc_tokens, sequence_id, offset`` (where in the sequence the piece
    starts).  Rows that repeat an id are packed like any others.  No rows give no pieces.
    """
    path = vocabulary_path or default_vocabulary()
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(
        "start long, ids binary, doc_tokens long, sequence_id long, offset long")])
    id_type = docs.select("doc_id").limit(0).toArrow().schema.field(0).type
    types = [id_type, pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, first = load_encoding(path), TaskContext.get().partitionId() << 40

        def encode(text: str) -> bytes:
            return encoding.encode_to_numpy(text, allowed_special="all").astype("<u4").tobytes() + end

        encoded = ((i.as_py(), encode(text.as_py() or ""))
                   for batch in batches for i, text in zip(batch.column(0), batch.column(1)))
        rows, size = [], 0
        for doc_id, start, ids, total, sequence, offset in _packed(encoded, window):
            rows.append((doc_id, start, ids, total, first + sequence, offset))
            size += len(ids)
            if size >= 1 << 24:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema.names)

    return docs.select("doc_id", "text").mapInArrow(packed, schema)
