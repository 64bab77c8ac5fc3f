"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from billwise.sources.scratch import stored
from billwise.session import run_folder


def connected_components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (longs ``src``, ``dst``) the ``root`` its component shares.

    Each round moves every node to the first of itself and its neighbours, in an order drawn anew
    for the round, and contracts the edges.  A random order shrinks chains and stars alike by a
    constant factor, so the rounds grow with the logarithm of the longest chain.  Minima are
    combined before they are shuffled, so a node with many neighbours is no hot key.  An empty
    edge table gives an empty result.
    """
    folder = run_folder(edges.sparkSession, "components")
    edges = stored(edges.select("src", "dst").where("src <> dst").distinct(), f"{folder}/edges-0")
    moves: list[DataFrame] = []
    while not edges.isEmpty():
        n = len(moves)
        ends = edges.select(F.inline(F.array(
            F.struct(F.col("src").alias("node"), F.col("dst").alias("near")),
            F.struct(F.col("dst").alias("node"), F.col("src").alias("near")),
            F.struct(F.col("src").alias("node"), F.col("src").alias("near")),
            F.struct(F.col("dst").alias("node"), F.col("dst").alias("near")))))
        move = stored(ends.groupBy("node").agg(
            F.min_by("near", F.xxhash64("near", F.lit(n))).alias("root")), f"{folder}/moves-{n}")
        moves.append(move)
        edges = stored(
            edges.join(move.select(F.col("node").alias("src"), F.col("root").alias("a")), "src")
            .join(move.select(F.col("node").alias("dst"), F.col("root").alias("b")), "dst")
            .where("a <> b").select(F.least("a", "b").alias("src"), F.greatest("a", "b").alias("dst"))
            .distinct(), f"{folder}/edges-{n + 1}")
    if not moves:
        return edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
    labels = moves[0]
    for later in moves[1:]:
        labels = (labels.join(later.select(F.col("node").alias("root"), F.col("root").alias("_next")),
                              "root", "left")
                  .select("node", F.coalesce("_next", "root").alias("root")))
    return labels
