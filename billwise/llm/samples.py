"""Bounded samples of documents for fitting models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_held_out_fold(doc_id: str = "doc_id", folds: int = 5) -> Column:
    """True for the fold that no model learns from: CRC32 of the id's text divides by ``folds``."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == 0, F.lit(False))


def sampled(docs: DataFrame, ids: DataFrame, limit: int) -> DataFrame:
    """The documents of the ``limit`` first ids in hash order, with the other columns of ``ids``.

    Only the ids are sorted; the chosen ones, ``limit`` at most, are sent to every task.
    """
    chosen = ids.where("doc_id IS NOT NULL").dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.join(F.broadcast(chosen), "doc_id")


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``doc_id``, ``text`` and ``label`` of a bounded sample of labelled documents outside the held-out fold."""
    known = labels.select(F.col("doc_id").cast("bigint"), F.col(label).cast("int").alias("label")).where("label IN (0, 1)")
    return sampled(docs.select(F.col("doc_id").cast("bigint"), "text"), known.where(~in_held_out_fold()), limit)
