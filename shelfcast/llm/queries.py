"""Each corpus operator over the whole table that it is meant for.

Every function takes a session and the folder that holds the tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm import (exact_dedup, filter_audit, html_text, language_id, lattice_lm, licenses, mixing, packing,
                           quality_rules, sentencepiece_codec, simhash, vector_codes, warc)
from shelfcast.llm.common import id_bucket
from shelfcast.session import scratch_path


def _documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def _pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/pages.parquet")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document a mix by source weights takes."""
    return mixing.plan_mix(_documents(spark, sf_dir))


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of each document, learnt from two thirds of the labelled ones."""
    docs = _documents(spark, sf_dir)
    held_out = id_bucket("doc_id", 3) == 1
    models, limit = language_id.fit(docs.where(~held_out))
    return (language_id.identify(docs.select("doc_id", held_out.alias("held_out"), "text"), models, limit)
            .select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score",
                    "language.cross_entropy", "language.accepted"))


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SentencePiece ids of each document, and the text that they decode to."""
    return sentencepiece_codec.encode(_documents(spark, sf_dir), with_text=True)


def license_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence phrases and notices in each document."""
    return licenses.scan(_documents(spark, sf_dir))


def page_archive(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What WARC archives of all pages say about them once written and read back.

    The archives stay in a new folder of the shared checkpoint folder.
    """
    folder = scratch_path(spark, "warc")
    warc.write_warc(_pages(spark, sf_dir), folder)
    return warc.read_warc(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type",
                                                "refers_to")


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The SimHash fingerprint of each document and its group of near-duplicates."""
    return simhash.near_duplicates(_documents(spark, sf_dir))


def page_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article that each page holds."""
    return html_text.extract(_pages(spark, sf_dir))


def document_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document's language-model scores, learnt from four fifths of the documents."""
    docs = _documents(spark, sf_dir)
    held_out = id_bucket("doc_id", 5) == 1
    scores = lattice_lm.score_texts(docs, docs.where(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score",
                         "score")


def exact_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each document with the one that stays of all with the same text."""
    return exact_dedup.duplicate_groups(_documents(spark, sf_dir))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality counts of each document, and whether it and its host stay."""
    return quality_rules.apply_rules(_documents(spark, sf_dir))


def filter_effects(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each of five filters removes from each source, in every order of the five."""
    return filter_audit.audit(_documents(spark, sf_dir), spark.read.parquet(f"{sf_dir}/labels.parquet"))


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of a document lies in the token sequences for training."""
    return packing.pack(_documents(spark, sf_dir)).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def vector_codes_with_errors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each embedding as 16 codebook entries, with the error that this makes."""
    return vector_codes.code_errors(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
