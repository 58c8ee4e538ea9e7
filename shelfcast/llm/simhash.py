"""Near-duplicate documents by SimHash fingerprints."""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.components import components
from shelfcast.session import cut_lineage

#: Words in a shingle, and bits in which the fingerprints of near-duplicates may differ.
SHINGLE_WORDS = 3
MOST_BITS = 2

#: Groups of segments that two fingerprints in one grid cell have in common.
SHARED_GROUPS = 6

_SEED = 42
_BLOCK = 1 << 15

#: The lower bit of each of the 32 segments of two bits.
_LOW_BITS = 0x5555555555555555


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a whole text as a signed 64-bit number; 0 without a word.

    A to Z are lower-cased.  A bit is set if more than half of the shingles' XXH64 hashes,
    repeated shingles included, have it.  Fewer words than a shingle's make one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), ">u8", len(words) - width + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _BLOCK):
        bits = np.unpackbits(hashes[start: start + _BLOCK].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fingerprint``, a long, of each row."""
    @F.pandas_udf("long")
    def hashed(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")

    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), hashed("text").alias("fingerprint"))


def _cells(most_bits: int) -> Column:
    """The grid cells of a fingerprint.

    A fingerprint becomes a point: the number of set bits in each of its 32 segments.  Two
    fingerprints that differ in d bits are at most d apart in Manhattan distance, so their
    points differ in at most d coordinates.  With the coordinates in d + 6 groups, at least six
    groups agree entirely: each choice of six groups is a grid, and close points share a cell
    of at least one.  A cell leaves so few bits open that even thousands of versions of one text
    spread over many cells.
    """
    one, other = F.col("fingerprint"), F.shiftrightunsigned("fingerprint", 1)
    both_set = F.shiftleft(one.bitwiseAND(other).bitwiseAND(F.lit(_LOW_BITS)), 1)
    counts = both_set.bitwiseOR(one.bitwiseXOR(other).bitwiseAND(F.lit(_LOW_BITS)))
    segments = np.array_split(np.arange(32), most_bits + SHARED_GROUPS)
    cells = []
    for grid, shared in enumerate(combinations(segments, SHARED_GROUPS)):
        mask = sum(3 << int(2 * s) for s in np.concatenate(shared))
        cells.append(F.struct(F.lit(grid).alias("grid"),
                              counts.bitwiseAND(F.lit(mask - (1 << 64) if mask >> 63 else mask)).alias("cell")))
    return F.inline(F.array(*cells))


def link_fingerprints(found: DataFrame, most_bits: int = MOST_BITS) -> DataFrame:
    """All pairs ``fingerprint, other`` of different fingerprints within ``most_bits`` bits.

    ``found`` has each ``fingerprint`` once.  Those that share a grid cell are compared; a pair
    that shares several may occur more than once.
    """
    cells = found.select("fingerprint", _cells(most_bits)).select("fingerprint", F.xxhash64("grid", "cell").alias("cell"))
    other = cells.select(F.col("fingerprint").alias("other"), "cell")
    return (cells.join(other, "cell")
            .where(F.col("fingerprint") < F.col("other"))
            .where(F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("other"))) <= most_bits)
            .select("fingerprint", "other"))


def _grouped(docs: DataFrame, shingle_words: int, most_bits: int) -> DataFrame:
    """``doc_id, text_key, fingerprint, root, component_id``; a group has one ``root``.

    Documents with one fingerprint are one node, so exact copies cost a count and not links.
    All joined tables grow with the documents, so none is broadcast through the driver.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words))
    nodes = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    roots = components(link_fingerprints(nodes.select("fingerprint"), most_bits))
    rooted = (nodes.join(roots.select(F.col("node").alias("fingerprint"), "root").hint("merge"), "fingerprint", "left")
              .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = rooted.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = rooted.join(smallest.hint("merge"), "root").select("fingerprint", "root", "component_id")
    return rows.join(named.hint("merge"), "fingerprint")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                    most_bits: int = MOST_BITS) -> DataFrame:
    """Each document's group of near-duplicates.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Returns
    ``doc_id, fingerprint, component_id``, one row per input row: the fingerprint in 16
    hexadecimal digits, and the smallest id that a chain of links reaches, its own included.
    Texts without a word have fingerprint zero and link like any others.  A null id never
    names a group that has another.
    """
    return _grouped(docs, shingle_words, most_bits).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                         most_bits: int = MOST_BITS) -> DataFrame:
    """The rows of ``docs``, with all their columns, that stay of each group: the one with the
    smallest id.  Rows that repeat both id and text stay or go together."""
    kept = (_grouped(docs, shingle_words, most_bits).groupBy("root")
            .agg(F.min(F.struct(F.isnull("doc_id"), F.col("doc_id").alias("id"), F.col("text_key").alias("key")))
                 .alias("kept")).select("kept.id", "kept.key"))
    held = docs.select(F.struct("*").alias("row"), "doc_id", F.xxhash64("text").alias("text_key"))
    return held.join(kept.hint("merge"), F.col("doc_id").eqNullSafe(F.col("id")) & (F.col("text_key") == F.col("key")),
                     "left_semi").select("row.*")
