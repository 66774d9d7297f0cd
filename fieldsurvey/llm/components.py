"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.work_tables import WorkTables


def connected_components(links: DataFrame, tables: WorkTables) -> DataFrame:
    """``node`` and ``root`` for every node of the links ``a``, ``b``.

    Each round every node joins the neighbour with the smallest hash, and the
    links between the groups so made go on.  Their number falls by a constant
    factor a round whatever the shape of the graph, long chains included, and
    the minimum over a node's links is taken before the shuffle, so a hub is
    no burden.
    """
    left = tables.keep(links.where("a <> b").select("a", "b").distinct())
    labels, turn = None, 0
    while not left.isEmpty():
        turn += 1
        ends = left.select("a", "b").union(left.select("b", "a")).toDF("node", "other")
        rank = lambda c: F.struct(F.xxhash64(F.lit(turn), c).alias("h"), F.col(c).alias("id"))
        step = tables.keep(
            ends.groupBy("node").agg(F.min(rank("other")).alias("best"))
            .select("node", F.least("best", rank("node"))["id"].alias("next"))
        )
        left = tables.keep(
            left.join(step.toDF("a", "na"), "a").join(step.toDF("b", "nb"), "b")
            .where("na <> nb").select(F.least("na", "nb").alias("a"), F.greatest("na", "nb").alias("b")).distinct()
        )
        if labels is None:
            labels = step.toDF("node", "root")
        else:
            labels = tables.keep(
                labels.join(step.toDF("root", "next"), "root", "left")
                .select("node", F.coalesce("next", "root").alias("root"))
            )
    if labels is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("root"))
    return labels
