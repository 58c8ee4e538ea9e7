"""Product quantisation of vectors in exact integer arithmetic.

A vector is cut into parts, and each part is replaced by the index of its nearest entry in a
small codebook of that part position.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import lookup
from shelfcast.session import cut_lineage, scratch_path

PARTS = 16
ENTRIES = 64
ROUNDS = 2

#: Components are stored as whole numbers of this fraction, rounded down.
SCALE = 256

#: Scaled components stay below this size, so that squared distances fit 64 bits.
LARGEST = 1 << 20

#: Vectors whose blocks are stored in one row, and parts in a block.
GROUP_VECTORS, BLOCK_PARTS = 16_384, 128

_GROUP_SCHEMA = ("vec_ids array<long>, labels array<string>, places array<int>, parts array<int>, low array<int>, "
                 "high array<int>, sums array<long>")


def hilbert_ranks(points: np.ndarray) -> np.ndarray:
    """Position of each point along a Hilbert curve through the points' bounding box.

    Points with close positions are close to each other.  The box is cut into a grid of up to
    1024 cells a side, fewer if the position would not fit 62 bits; from 63 dimensions on, the
    curve follows the first 62.
    """
    axes = (points - points.min(axis=0))[:, :62].T.astype(np.int64)
    n, bits = len(axes), min(10, 62 // len(axes))
    axes >>= max(0, int(axes.max()).bit_length() - bits)
    for level in reversed(range(1, bits)):  # undo the turns and mirrorings of the coarser cells
        low = (1 << level) - 1
        for i in range(n):
            upper = axes[i] >> level & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[i]) & low)
            axes[0] ^= np.where(upper, low, swapped)
            axes[i] ^= swapped
    for i in range(1, n):
        axes[i] ^= axes[i - 1]
    flips = np.zeros_like(axes[0])
    for level in range(1, bits):
        flips ^= np.where(axes[-1] >> level & 1 == 1, (1 << level) - 1, 0)
    axes ^= flips
    ranks = np.zeros_like(axes[0])
    for level in reversed(range(bits)):
        for axis in axes:
            ranks = ranks << 1 | axis >> level & 1
    return ranks


@dataclass
class PartBlocks:
    """One part position of a group of vectors: parts sorted along the curve, in flat blocks.

    ``places`` says which vector a part belongs to.  Each block has its box, from ``low`` to
    ``high``, and the sum of its parts.
    """
    places: np.ndarray
    parts: np.ndarray
    low: np.ndarray
    high: np.ndarray
    sums: np.ndarray

    @staticmethod
    def build(parts: np.ndarray) -> PartBlocks:
        places = np.argsort(hilbert_ranks(parts), kind="stable")
        parts = parts[places]
        starts = np.arange(0, len(parts), BLOCK_PARTS)
        return PartBlocks(places, parts, np.minimum.reduceat(parts, starts), np.maximum.reduceat(parts, starts),
                          np.add.reduceat(parts, starts))

    def shortlists(self, codebook: np.ndarray) -> np.ndarray:
        """Whether an entry (column) can be the nearest of any part in a block (row): an entry is
        out if even the nearest corner of the box is further from it than the furthest is from another."""
        from_low, from_high = codebook - self.low[:, None], codebook - self.high[:, None]
        least = np.maximum(np.maximum(-from_low, from_high), 0) ** 2
        most = np.maximum(np.abs(from_low), np.abs(from_high)) ** 2
        return least.sum(axis=2) <= most.sum(axis=2).min(axis=1)[:, None]

    def totals(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sum and number of the parts nearest to each entry."""
        sums, counts = np.zeros_like(codebook), np.zeros(len(codebook), np.int64)
        for block, possible in enumerate(self.shortlists(codebook)):
            entries = np.flatnonzero(possible)
            parts = self.parts[block * BLOCK_PARTS: (block + 1) * BLOCK_PARTS]
            if len(entries) == 1:
                sums[entries[0]] += self.sums[block]
                counts[entries[0]] += len(parts)
            else:
                nearest = entries[_distances(parts, codebook[entries]).argmin(axis=1)]
                np.add.at(sums, nearest, parts)
                counts += np.bincount(nearest, minlength=len(codebook))
        return sums, counts

    def assign(self, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Nearest entry and squared distance of each vector's part, in the vectors' order."""
        codes, errors = np.empty(len(self.parts), np.int64), np.empty(len(self.parts), np.int64)
        for block, possible in enumerate(self.shortlists(codebook)):
            entries = np.flatnonzero(possible)
            rows = slice(block * BLOCK_PARTS, (block + 1) * BLOCK_PARTS)
            found = _distances(self.parts[rows], codebook[entries])
            codes[self.places[rows]] = entries[found.argmin(axis=1)]
            errors[self.places[rows]] = found.min(axis=1)
        return codes, errors


def _distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return ((parts[:, None] - entries) ** 2).sum(axis=2)


def scaled(vectors: np.ndarray) -> np.ndarray:
    """Components as whole numbers of 1 / ``SCALE``, rounded down."""
    whole = np.floor(np.asarray(vectors, np.float64) * SCALE)
    if np.abs(whole).max(initial=0) >= LARGEST:
        raise ValueError(f"components must lie between -{LARGEST // SCALE} and {LARGEST // SCALE}")
    return whole.astype(np.int64)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding, label`` of the rows whose vector has components, all of them finite."""
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return vectors.select("vec_id", "embedding", "label").where(finite & (F.size("embedding") > 0))


def _grouped(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Turns vectors into rows of ``_GROUP_SCHEMA``, one for each group of vectors."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), GROUP_VECTORS):
                ids, flat, labels = batch.slice(start, GROUP_VECTORS).columns
                whole = scaled(flat.flatten().to_numpy(zero_copy_only=False)).reshape(len(ids), parts, -1)
                blocks = [PartBlocks.build(whole[:, p]) for p in range(parts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(ids)], x) for x in (ids, labels.cast("string"))]
                    + [pa.array([np.concatenate([getattr(b, name).ravel() for b in blocks])], pa.list_(kind))
                       for name, kind in (("places", pa.int32()), ("parts", pa.int32()), ("low", pa.int32()),
                                          ("high", pa.int32()), ("sums", pa.int64()))],
                    ["vec_ids", "labels", "places", "parts", "low", "high", "sums"])

    return build


def _stored_blocks(batch: pa.RecordBatch, parts: int) -> Iterator[tuple[pa.Scalar, pa.Scalar, list[PartBlocks]]]:
    """Ids, labels and blocks by part position of each stored group."""
    for row in range(len(batch)):
        ids, labels, *flat = (column[row] for column in batch.columns)
        n = len(ids)
        places, values, low, high, sums = (f.values.to_numpy().astype(np.int64).reshape(parts, -1) for f in flat)
        width = values.shape[1] // n
        yield ids, labels, [PartBlocks(places[p], *(x[p].reshape(-1, width) for x in (values, low, high, sums)))
                            for p in range(parts)]


def _next_codebooks(groups: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry replaced by the mean, rounded down, of the parts nearest to it.

    Tasks add up whole numbers; what reaches the driver has the size of the codebooks.
    """
    parts, entries, width = codebooks.shape

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((parts, entries, width + 1), np.int64)
        for batch in batches:
            for _, _, blocks in _stored_blocks(batch, parts):
                for p, block in enumerate(blocks):
                    sums, counts = block.totals(codebooks[p])
                    found[p, :, :width] += sums
                    found[p, :, width] += counts
        cells = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(cells, pa.int64()), pa.array(found.ravel()[cells])],
                                         ["cell", "total"])

    found = np.zeros(parts * entries * (width + 1), np.int64)
    for row in groups.mapInArrow(totals, "cell long, total long").groupBy("cell").agg(F.sum("total")).collect():
        found[row[0]] = row[1]
    found = found.reshape(parts, entries, width + 1)
    counts = found[:, :, width:]
    return np.where(counts > 0, found[:, :, :width] // np.maximum(counts, 1), codebooks)


def digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
             ) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    ``vectors`` needs ``vec_id``, ``embedding`` and ``label``; other columns are left out.  Codebooks
    start as the vectors with the smallest ids.  Each round assigns every part to its nearest
    entry, the first of equally near ones, and moves used entries to the mean of their parts.
    The codes returned are ``vec_id, label`` (as text), ``code`` (two hexadecimal digits for
    each part) and ``error`` (squared distance to what the code stands for).

    Rows whose vector is null or empty or has a component that is null or not finite are
    dropped.  The others must have one length, a multiple of ``parts``.  Repeated rows count
    as often as they occur.  With fewer rows than entries, codebooks are smaller.

    The blocks are written once to the shared checkpoint folder; each round reads them.
    """
    if entries > 256:
        raise ValueError("a code has two hexadecimal digits for each part, which tell 256 entries apart")
    spark = vectors.sparkSession
    kept = usable(vectors)
    first = kept.orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).select("embedding").collect()
    width = len(first[0][0]) if first else parts
    if width % parts or not kept.where(F.size("embedding") != width).isEmpty():
        raise ValueError(f"vectors must have one length, a multiple of {parts}")
    codebooks = scaled(np.array([r[0] for r in first]).reshape(-1, parts, width // parts)).transpose(1, 0, 2)

    path = scratch_path(spark, "vector-blocks")
    kept.select(F.col("vec_id").cast("long"), "embedding", "label").mapInArrow(_grouped(parts), _GROUP_SCHEMA) \
        .write.parquet(path)
    groups = spark.read.schema(_GROUP_SCHEMA).parquet(path)
    for _ in range(rounds if first else 0):
        codebooks = _next_codebooks(groups, codebooks)

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for ids, labels, blocks in _stored_blocks(batch, parts):
                codes, errors = zip(*(block.assign(codebooks[p]) for p, block in enumerate(blocks)))
                text = np.stack(codes, axis=1).astype(np.uint8).tobytes().hex()
                yield pa.RecordBatch.from_arrays(
                    [ids.values, labels.values,
                     pa.array([text[i: i + 2 * parts] for i in range(0, len(text), 2 * parts)]),
                     pa.array(np.sum(errors, axis=0))], ["vec_id", "label", "code", "error"])

    return groups.mapInArrow(coded, "vec_id long, label string, code string, error long"), codebooks


def restore(codes: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``codes`` with the column ``restored``: the vector that each code stands for."""
    table = F.array(*[F.array(*[F.array(*[F.lit((x + 0.5) / SCALE) for x in entry]) for entry in part])
                      for part in codebooks.tolist()])
    return codes.withColumn("restored", F.flatten(F.transform(
        table, lambda part, p: F.get(part, F.conv(F.substring("code", 2 * p + 1, F.lit(2)), 16, 10).cast("int")))))


def code_errors(vectors: DataFrame) -> DataFrame:
    """``vec_id, code, error, label_error, codebooks_sha256`` of all usable vectors.

    ``label_error`` is the error of all vectors with the same label; those without one belong together.
    """
    codes, codebooks = compress(vectors)
    codes = cut_lineage(codes)
    by_label = cut_lineage(codes.groupBy("label").agg(F.sum("error").alias("label_error")))
    return lookup(codes, by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(digest(codebooks)).alias("codebooks_sha256"))
