"""Deal documents to shards on a consistent-hash ring with bounded loads.

Every shard has many virtual nodes on a ring of cells, and a document belongs to the first node
clockwise from its cell.  A shard takes no more than its even share of the rows; what overflows goes on
clockwise to the next shard with room.  The shares add up to the number of rows, so the shards end up
equal to one row, while most documents stay where the plain ring puts them when shards or documents are
added.

Overflow is worked out on counts by cell, a table whose size is fixed by ``cells``.  The rows themselves are
ranked within their cell and take the shard of their rank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from billwise.llm.text import carried

CELLS = 4096
_NODES_PER_SHARD = 128


def clockwise_shards(spark: SparkSession, shards: int, cells: int) -> list[list[int]]:
    """For every cell, all shards in the order in which a walk clockwise from the cell first meets them."""
    points = (spark.range(shards * _NODES_PER_SHARD)
              .select((F.col("id") % shards).cast("int").alias("shard"),
                      F.pmod(F.xxhash64((F.col("id") % shards), F.floor(F.col("id") / shards), F.lit("node")), F.lit(cells))
                      .alias("cell"))
              .orderBy("cell", "shard").collect())
    orders: list[list[int]] = [[]] * cells
    order = list(dict.fromkeys(p["shard"] for p in points))
    for cell in range(cells - 1, -1, -1):
        while points and points[-1]["cell"] >= cell:
            shard = points.pop()["shard"]
            order = [shard, *(s for s in order if s != shard)]
        orders[cell] = order
    return orders


def fill_shards(counts: dict[int, int], orders: list[list[int]], shards: int) -> list[tuple[int, int, int, int, int]]:
    """Ranges of ranks (cell, first, last, shard, slot of the first) that fill every shard to its share."""
    total = sum(counts.values())
    room = [total // shards + (s < total % shards) for s in range(shards)]
    used, taken, ranges = [0] * shards, dict.fromkeys(counts, 0), []
    for step in range(shards):
        for cell in sorted(counts):
            shard = orders[cell][step]
            n = min(counts[cell] - taken[cell], room[shard] - used[shard])
            if n:
                ranges.append((cell, taken[cell] + 1, taken[cell] + n, shard, used[shard]))
                taken[cell] += n
                used[shard] += n
    return ranges


def shard_rows(docs: DataFrame, shards: int = 8, carry: Sequence[str] = (), cells: int = CELLS) -> DataFrame:
    """Give every document a ``shard`` from 0 and a ``slot``, gapless from 0 within the shard.

    Returns one row per row of ``docs``: ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; 1 for NULL),
    ``text_crc32`` (of an empty text for NULL), ``shard``, ``slot`` and, if ``carry`` names columns, a struct
    ``document`` with them.  Shards differ by one row at most.  The place on the ring comes from ``doc_id`` and
    the text's checksum, so repeated ids and rows without an id spread over the ring too.  An empty table gives
    an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("bigint"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("bigint").alias("size"),
                       F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
                       *carried(docs, carry))
    rows = (rows.withColumn("_point", F.xxhash64("doc_id", "text_crc32"))
            .withColumn("_cell", F.pmod("_point", F.lit(cells)).cast("int")))
    counts = {r["_cell"]: r["count"] for r in rows.groupBy("_cell").count().collect()}  # one row a cell at most
    ranges = spark.createDataFrame(
        fill_shards(counts, clockwise_shards(spark, shards, cells), shards),
        "_in_cell int, _first bigint, _last bigint, shard int, _slot bigint")
    rank = F.row_number().over(Window.partitionBy("_cell").orderBy("_point", "doc_id", "size"))
    ranked = rows.withColumn("_rank", rank)
    return (ranked.join(F.broadcast(ranges), (F.col("_cell") == F.col("_in_cell"))  # a few rows a cell at most
                        & F.col("_rank").between(F.col("_first"), F.col("_last")))
            .select("doc_id", "size", "text_crc32", "shard", (F.col("_slot") + F.col("_rank") - F.col("_first")).alias("slot"),
                    *(["document"] if carry else [])))
