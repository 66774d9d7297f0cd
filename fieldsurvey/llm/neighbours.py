"""Approximate nearest neighbours with learned partitions.

A neighbour graph of a sample of the vectors is cut into parts of equal size
with few links between them.  A small network learns which parts the
neighbours of a vector lie in.  It sends every vector to its likeliest part
and every query to several, where distances are computed exactly.  Parts that
hold more vectors than one task compares are cut again in the same way, by
networks of their own, so parts stay small however large the table is.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.llm.network import TwoLayerNetwork, softmax
from fieldsurvey.llm.work_tables import WorkTables
from fieldsurvey.runtime import bounded_broadcast

#: Vectors that one network is learnt from at most, and halvings that it learns at most.
SAMPLE, HALVINGS = 8_000, 6
#: Vectors per part that are aimed at, and vectors that one task compares at once.
PART, COMPARED = 1_000, 8_192


def _graph(points: np.ndarray, k: int = 10) -> np.ndarray:
    """The ``k`` nearest other points of every point."""
    out, norms = [], (points ** 2).sum(1)
    for lo in range(0, len(points), 256):
        far = norms - 2 * points[lo:lo + 256] @ points.T
        far[np.arange(len(far)), np.arange(lo, lo + len(far))] = np.inf
        out.append(np.argpartition(far, k, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_parts(points: np.ndarray, graph: np.ndarray, levels: int) -> np.ndarray:
    """Cut the graph in halves ``levels`` times, each time swapping the pairs that save most links."""
    part = np.zeros(len(points), np.int64)
    for _ in range(levels):
        side = np.zeros(len(points), bool)
        for p in range(part.max() + 1):
            own = np.flatnonzero(part == p)
            centred = points[own] - points[own].mean(0)
            axis = centred[np.argmax((centred ** 2).sum(1))] if len(own) else 0
            for _ in range(8):
                axis = centred.T @ (centred @ axis)
                axis = axis / (np.linalg.norm(axis) + 1e-12)
            side[own[np.argsort(centred @ axis, kind="stable")[len(own) // 2:]]] = True
        same = part[graph] == part[:, None]
        for _ in range(20):
            other = ((side[graph] != side[:, None]) & same).sum(1) - ((side[graph] == side[:, None]) & same).sum(1)
            moved = 0
            for p in range(part.max() + 1):
                own = np.flatnonzero(part == p)
                ones, zeros = own[side[own]], own[~side[own]]
                ones, zeros = ones[np.argsort(-other[ones])], zeros[np.argsort(-other[zeros])]
                n = min(len(ones), len(zeros))
                n = int((other[ones[:n]] + other[zeros[:n]] > 0).sum()) // 2
                side[ones[:n]], side[zeros[:n]] = False, True
                moved += n
            if not moved:
                break
        part = part * 2 + side
    return part


def _usable(vectors: DataFrame) -> DataFrame:
    """Rows with an id and a vector of finite components that aren't all 0."""
    return vectors.select(F.col("id").cast("long"), F.col("vector").cast("array<double>")).where(
        "id is not null and size(vector) > 0 and exists(vector, x -> x <> 0)"
        " and forall(vector, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy().reshape(len(column), -1)


def part_network(points: np.ndarray, total: int, aim: int, halvings: int) -> TwoLayerNetwork | None:
    """A network that tells the part of a vector, for parts of about ``aim`` of the ``total`` vectors.

    None if one part is enough or there are too few different points to learn from.
    """
    points = np.unique(points, axis=0)
    points = points[np.random.default_rng(0).permutation(len(points))]
    levels = min(halvings, int(np.log2(max(total / aim, 1))), int(np.log2(max(len(points) / 64, 1))))
    if not levels:
        return None
    graph = _graph(points)
    near = balanced_parts(points, graph, levels)[np.column_stack([np.arange(len(points)), graph])]
    return TwoLayerNetwork(points, np.stack([(near == p).mean(1) for p in range(1 << levels)], 1), hidden=64, epochs=30)


def _likeliest(network: TwoLayerNetwork | None, vectors: np.ndarray, certainty: float) -> tuple[np.ndarray, np.ndarray]:
    """Row and part of each visit: the likeliest parts of every vector until they reach ``certainty``."""
    odds = softmax(network.logits(vectors)) if network and len(vectors) else np.ones((len(vectors), 1))
    best = np.argsort(-odds, axis=1, kind="stable")
    sure = np.cumsum(np.take_along_axis(odds, best, 1), axis=1)
    visits = np.minimum((sure < certainty).sum(1) + 1, odds.shape[1])
    chosen = np.arange(odds.shape[1]) < visits[:, None]
    return np.nonzero(chosen)[0], best[chosen]


def _blocks(rows: DataFrame) -> DataFrame:
    """Per part the number of blocks of rows that tasks take one at a time."""
    return rows.groupBy("part").agg(F.ceil(F.count(F.lit(1)) / COMPARED).cast("int").alias("blocks"))


def _below(rows: DataFrame, networks: DataFrame, certainty: float, ways: int) -> DataFrame:
    """Rows of parts that have a network, sent on to the parts below; the others as they are."""
    divided = networks.select("part")
    blocks = _blocks(rows.join(divided, "part", "left_semi"))
    dealt = rows.join(bounded_broadcast(blocks), "part").withColumn("block", F.expr("cast(pmod(xxhash64(id, vector), blocks) as int)"))
    told = networks.join(blocks, "part").select("part", F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"), "network")

    def send(key: tuple, own: pa.Table, network: pa.Table) -> pa.Table:
        own = own.select(["id", "vector"]).combine_chunks()
        vectors = _matrix(own["vector"].combine_chunks()) if own.num_rows else np.empty((0, 1))
        row, part = _likeliest(pickle.loads(network["network"][0].as_py()), vectors, certainty)
        return own.take(pa.array(row)).append_column("part", pa.array(key[0].as_py() * ways + part))

    sent = dealt.select("id", "vector", "part", "block").groupBy("part", "block").cogroup(told.groupBy("part", "block"))
    return rows.join(divided, "part", "left_anti").select("id", "vector", "part").union(sent.applyInArrow(send, "id long, vector array<double>, part long"))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10, certainty: float = 0.98) -> DataFrame:
    """The ``k`` nearest vectors found for every query: ``query_id``, ``rank``, ``id``, ``score``.

    Both tables have ``id`` and ``vector``, all vectors of one length.  The
    score is the Euclidean distance in double precision; ties go to the
    smaller id, and a row is no neighbour of its own id.  Rows with a null id,
    and vectors that are null, zero, or hold null or non-finite components,
    take no part; of rows that repeat an id the nearest one counts.  Without
    any usable vector there are no rows.

    Each network is learnt from a sample of bounded size; all vectors are
    searched.  A query visits its likeliest parts until they hold ``certainty``
    of its expected neighbours.
    A part that holds many vectors, such as copies of one, is compared in
    blocks by several tasks.
    """
    spark = vectors.sparkSession
    vectors, queries = _usable(vectors), _usable(queries)
    total = vectors.count()
    if not total:
        return spark.createDataFrame([], "query_id long, rank int, id long, score double")
    tables = WorkTables(spark, "neighbours")
    drawn = vectors.dropDuplicates(["vector"]) if total <= SAMPLE else vectors
    points = _matrix(drawn.orderBy(F.xxhash64("id"), "id").limit(SAMPLE).select("vector").toArrow()["vector"].combine_chunks())
    aim, halvings = PART, HALVINGS
    top, ways = spark.sparkContext.broadcast(part_network(points, total, aim, halvings)), 1 << halvings

    def routed(rows: DataFrame, certainty: float) -> DataFrame:
        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                if batch.num_rows:
                    row, part = _likeliest(top.value, _matrix(batch.column("vector")), certainty)
                    yield batch.take(pa.array(row)).append_column("part", pa.array(ways + part))

        return rows.mapInArrow(route, "id long, vector array<double>, part long")

    def learn(key: tuple, drawn: pa.Table) -> pa.Table:
        network = part_network(_matrix(drawn["vector"].combine_chunks()), drawn["held"][0].as_py(), aim, halvings)
        kept = [pickle.dumps(network)] if network else []
        return pa.table({"part": pa.array([key[0].as_py()] * len(kept), pa.int64()), "network": pa.array(kept, pa.binary())})

    stored, asked = tables.keep(routed(vectors, 0.0)), routed(queries, certainty)
    # A part's number is its parent's times ``ways`` plus its own, so each depth has a range of numbers.
    first = ways
    while first < 1 << 56:
        large = stored.where(F.col("part") >= first).groupBy("part").agg(F.count(F.lit(1)).alias("held")).where(F.col("held") > COMPARED)
        if large.isEmpty():
            break
        draw = Window.partitionBy("part").orderBy(F.xxhash64("id"), "id")
        sample = stored.join(bounded_broadcast(large), "part").withColumn("drawn", F.row_number().over(draw)).where(F.col("drawn") <= SAMPLE)
        networks = tables.keep(sample.select("part", "vector", "held").groupBy("part").applyInArrow(learn, "part long, network binary"))
        stored, asked = tables.keep(_below(stored, networks, 0.0, ways)), tables.keep(_below(asked, networks, certainty, ways))
        first *= ways
    blocks = bounded_broadcast(_blocks(stored))
    placed = stored.join(blocks, "part").withColumn("block", F.expr("cast(pmod(xxhash64(id, vector), blocks) as int)")).drop("blocks")
    asked = asked.join(blocks, "part").withColumn("block", F.explode(F.expr("sequence(0, blocks - 1)"))).drop("blocks")

    def compare(key: tuple, theirs: pa.Table, ours: pa.Table) -> pa.Table:
        out = {"query_id": [], "id": [], "score": []}
        if theirs.num_rows and ours.num_rows:
            ours = ours.sort_by("id")
            rows = _matrix(ours["vector"].combine_chunks())
            ids, first = np.unique(ours["id"].to_numpy(), return_index=True)
            for query, vector in zip(theirs["id"].to_pylist(), _matrix(theirs["vector"].combine_chunks())):
                far = np.minimum.reduceat(np.sqrt(((rows - vector) ** 2).sum(1)), first)
                far[ids == query] = np.inf
                best = np.flatnonzero(far <= np.partition(far, min(k, len(far)) - 1)[min(k, len(far)) - 1])
                best = best[np.isfinite(far[best])]
                best = best[np.lexsort((ids[best], far[best]))][:k]
                out["query_id"] += [query] * len(best)
                out["id"] += ids[best].tolist()
                out["score"] += far[best].tolist()
        return pa.table(out, schema=pa.schema([("query_id", pa.int64()), ("id", pa.int64()), ("score", pa.float64())]))

    found = asked.groupBy("part", "block").cogroup(placed.groupBy("part", "block")).applyInArrow(compare, "query_id long, id long, score double")
    nearest = Window.partitionBy("query_id").orderBy("score", "id")
    return tables.result(
        found.groupBy("query_id", "id").agg(F.min("score").alias("score"))
        .withColumn("rank", F.row_number().over(nearest)).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")
    )
