"""From raw documents to sharded training texts, one stage after the other.

Every stage takes the session, the documents that the stage before it kept, and the folder of the tables.
``run`` writes each stage's result as a table and reads it back for the next.  Documents keep all their columns, whatever
these are called.  NULL and empty texts, repeated rows and missing or shared ids go through every stage; each says in its
operator's module what becomes of them.  An empty table stays empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from billwise.llm import decontamination, mixing, quality, sharding, simhash
from billwise.llm.jobs import QUALITY_THRESHOLD, table
from billwise.llm.text import carried, free_name
from billwise.session import run_folder
from billwise.sources.scratch import stored


def keep_good(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    scorer = quality.train(docs, table(spark, tables_root, "labels"))
    return quality.quality_scores(docs, scorer, carry=docs.columns).where(F.col("score") >= QUALITY_THRESHOLD).select("document.*")


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of every group of near-duplicates, the one with the smallest ``doc_id``.

    Rows are told apart by a digest of all their columns, so ids may be shared or missing.  Only digests are grouped.
    """
    marked = docs.select(*carried(docs, docs.columns)).withColumn("row_digest", F.sha2(F.to_json("document"), 256))
    groups = simhash.near_duplicates(marked.select("document.doc_id", "document.text", "row_digest"), shingle_words=3, max_bits=2,
                                     carry=["row_digest"])
    firsts = (groups.groupBy("component").agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "document.row_digest")).alias("first"))
              .select("first.row_digest"))
    return marked.join(firsts, "row_digest", "left_semi").dropDuplicates(["row_digest"]).select("document.*")


def drop_benchmarks(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    found = decontamination.contained_items(docs, table(spark, tables_root, "benchmark"), carry=docs.columns)
    return found.where(F.size("hits") == 0).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Repeat or drop documents so that the sources meet their target weights."""
    mixed = mixing.mix_sources(docs, carry=docs.columns).where("copies > 0")
    return mixed.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def shard(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Add ``shard`` and ``slot`` to every document, with an underscore behind where a column has that name."""
    placed = sharding.shard_rows(docs, carry=docs.columns)
    return placed.select("document.*", *[F.col(name).alias(free_name(name, docs.columns)) for name in ("shard", "slot")])


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality classifier", keep_good),
    ("near duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_benchmarks),
    ("source mixing", mix),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    folder = run_folder(spark, "corpus-pipeline")
    docs = table(spark, tables_root, "documents")
    for i, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_root), f"{folder}/{i}")
    return docs
