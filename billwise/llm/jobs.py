"""Jobs over the ``documents`` table: each applies one operator to the whole table.

Every job is a function of the session and the folder that holds the tables, like the jobs of the other packages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import (alignment, decontamination, divergence, materialisation, mixing, packing, personal_data, quality, rules,
                          sharding, simhash, substrings, toxicity)
from billwise.llm.samples import in_held_out_fold
from billwise.session import run_folder

RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
BYTE_FILE = "byte_bpe_50k.json"
PIECE_FILE = "piece_bpe_32k.model"
QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.5


def table(spark: SparkSession, tables_root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_root.rstrip('/')}/{name}.parquet")


def near_duplicate_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, tables_root, "documents"), shingle_words=3, max_bits=2)


def repeated_passages(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words of every document that repeat a passage of an earlier one, and a digest of what is left."""
    return (substrings.repeated_spans(table(spark, tables_root, "documents"), phrase_words=13)
            .select("doc_id", "n_words", "n_removed", "kept_sha256"))


def rule_verdicts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Rule measurements and failure bits of every document, with the verdicts of the base policy and of both policies."""
    ledger = rules.rule_ledger(table(spark, tables_root, "documents"))
    return ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         rules.breaks(rules.POLICIES["base-1"]).alias("base_failed"),
                         (~rules.breaks(rules.POLICIES["base-1"] + rules.POLICIES["prose-1"])).alias("kept"), "failed")


def quality_of_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Learned quality score of every document."""
    docs = table(spark, tables_root, "documents")
    scorer = quality.train(docs, table(spark, tables_root, "labels"))
    return quality.quality_scores(docs, scorer).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score",
        (F.col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"), "deciding_passage")


def personal_data_spans(spark: SparkSession, tables_root: str) -> DataFrame:
    """Personal data in every document."""
    docs = table(spark, tables_root, "documents")
    return personal_data.personal_data(docs, personal_data.train(docs)).drop("base_spans", "redacted_text")


def source_mix(spark: SparkSession, tables_root: str) -> DataFrame:
    """Words that a mix with weighted sources takes from every document."""
    return mixing.mix_sources(table(spark, tables_root, "documents")).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def toxicity_of_documents(spark: SparkSession, tables_root: str) -> DataFrame:
    """Learned toxicity score of every document, with the sentences that offend."""
    docs = table(spark, tables_root, "documents")
    rates, leak = toxicity.train(docs, table(spark, tables_root, "labels"))
    return toxicity.toxicity_scores(docs, rates, leak).select(
        "doc_id", in_held_out_fold().alias("held_out"), "score",
        (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"), "offending")


def training_order(spark: SparkSession, tables_root: str) -> DataFrame:
    """Token shards of all documents in training order, one result row a sequence.

    The vocabulary is read from the folder that the environment variable TOKENIZER_DIR names.
    """
    return materialisation.materialise(table(spark, tables_root, "documents"),
                                       os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE),
                                       run_folder(spark, "token-shards"))


def balanced_shards(spark: SparkSession, tables_root: str) -> DataFrame:
    """Shard and slot of every document on a ring of eight shards."""
    return sharding.shard_rows(table(spark, tables_root, "documents"), shards=8).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, tables_root: str) -> DataFrame:
    """Benchmark items that documents contain, one row a document and item."""
    return (decontamination.contained_items(table(spark, tables_root, "documents"), table(spark, tables_root, "benchmark"))
            .select("doc_id", F.inline("hits")))


def vocabulary(name: str) -> bytes:
    """A vocabulary file from the folder that the environment variable TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def aligned_tokens(spark: SparkSession, tables_root: str) -> DataFrame:
    """How the tokens of a byte-level and a piece vocabulary line up in every document, and how usual its links are."""
    return alignment.align_tokens(table(spark, tables_root, "documents"), vocabulary(BYTE_FILE).decode(), vocabulary(PIECE_FILE))


def packed_sequences(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where every document's tokens lie in sequences of 2,048 tokens."""
    packed = packing.pack_documents(table(spark, tables_root, "documents"), vocabulary(BYTE_FILE).decode(), end=0, size=2048)
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def source_audit(spark: SparkSession, tables_root: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that each one uses most above its language."""
    return divergence.source_divergence(table(spark, tables_root, "documents"), min_documents=10, top_terms=10)
