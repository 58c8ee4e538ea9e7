"""Exact duplicate documents, found by comparing lists of content-defined chunks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.common import lookup, whole_text
from shelfcast.session import cut_lineage

#: A chunk runs over at least the first number of characters and ends with the first end of
#: a sentence or line after them, or at the second number of characters.
CHUNK_CHARS = (1_000, 8_000)

#: The rows of a larger group find its result where they are, not in one task.
GROUP_ROWS = 1_000


def chunks(text: Column, least: int = CHUNK_CHARS[0], most: int = CHUNK_CHARS[1]) -> Column:
    """The text cut where its own content says so: joined again, the chunks are the text."""
    ends = f"(?s).{{{least - 1},{most - 1}}}?[.!?\\n]|.{{{most}}}|.+"
    return F.regexp_extract_all(text, F.lit(ends), F.lit(0))


def chunk_recipes(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Each document as ``doc_id, text_sha256, recipe``: the ordered ids of its chunks.

    A chunk's id is the first ``id_bits`` bits of its hash.  The dictionary of distinct chunks verifies the ids:
    it holds each chunk once, by SHA-256, and shows whether two different chunks share an
    id.  Documents with such a chunk list the SHA-256 of their chunks instead.  Only ids
    and digests leave the task that read a text, whatever its length.
    """
    cut = docs.select("doc_id", F.sha2(whole_text(), 256).alias("text_sha256"),
                      chunks(whole_text()).alias("chunks"))
    listed = cut_lineage(cut.select(
        "doc_id", "text_sha256",
        F.transform("chunks", lambda c: F.struct(F.shiftrightunsigned(F.xxhash64(c), 64 - id_bits).alias("id"),
                                                 F.unhex(F.sha2(c, 256)).alias("digest"))).alias("chunks")))
    clashing = cut_lineage(listed.select(F.inline("chunks")).distinct()
                           .groupBy("id").count().where("count > 1").select("id"))
    recipe = F.col("chunks.id").cast("array<string>")
    if not clashing.isEmpty():
        affected = (listed.select("text_sha256", F.explode("chunks.id").alias("id"))
                    .join(clashing, "id", "left_semi").select("text_sha256").distinct()
                    .withColumn("clash", F.lit(True)))
        listed = listed.join(affected, "text_sha256", "left")
        recipe = F.when(F.col("clash"), F.transform("chunks.digest", F.hex)).otherwise(recipe)
    return listed.select("doc_id", "text_sha256", recipe.alias("recipe"))


def duplicate_groups(docs: DataFrame, id_bits: int = 64) -> DataFrame:
    """Every document with the one that stays of its equals.

    ``docs`` needs ``doc_id`` and ``text``; other columns are left out.  Returns
    ``doc_id, keep_id, group_size, kept, text_sha256``, one row per input row.  Texts are
    equal if they have the same list of chunks; a null text equals an empty one.  The
    largest id stays, a null id only if the group has no other.  If rows repeat both id
    and text, one of them stays.

    Rows with equal id and text are counted first, groups are then summed up from partial
    results, and only the small per-group row is joined back: that of a large group to its rows
    in place, that of the others by a shuffle.
    """
    same = cut_lineage(chunk_recipes(docs, id_bits).groupBy("recipe", "text_sha256", "doc_id")
                       .agg(F.count("*").alias("rows")))
    groups = cut_lineage(same.groupBy("recipe").agg(F.max("doc_id").alias("keep_id"),
                                                    F.sum("rows").alias("group_size")))
    placed = lookup(same, groups.where(F.col("group_size") > GROUP_ROWS), "recipe")
    others = placed.where("group_size is null").select(*same.columns).join(groups, "recipe")
    return (placed.where("group_size is not null").unionByName(others)
            .withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
            .select("doc_id", "keep_id", "group_size",
                    (F.col("doc_id").eqNullSafe(F.col("keep_id")) & (F.col("copy") == 1)).alias("kept"),
                    "text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, with all their columns, that ``duplicate_groups`` keeps.

    Rows are matched to the verdict by id and text digest.  Where rows repeat both, one of
    them stays.
    """
    kept = cut_lineage(duplicate_groups(docs).where("kept").select(
        F.col("doc_id").alias("kept_id"), F.col("text_sha256").alias("kept_sha256")))
    held = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"),
                       F.sha2(whole_text(), 256).alias("sha256"))
    left = held.join(kept, F.col("id").eqNullSafe(F.col("kept_id")) & (F.col("sha256") == F.col("kept_sha256")),
                     "left_semi")
    repeated = docs.groupBy("doc_id").count().where("count > 1")
    if not repeated.isEmpty():
        left = left.dropDuplicates(["id", "sha256"])
    return left.select("row.*")
