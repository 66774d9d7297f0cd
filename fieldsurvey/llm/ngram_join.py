"""Groups of documents that share most of their word n-grams (set similarity self-join).

Two documents link when the Jaccard similarity of their n-gram sets reaches a
threshold.  The join follows prefix filtering: with every set in one common
order, rare n-grams first, linked sets share an n-gram within their first
few.  Only those prefixes are joined, and length, position, hash-range counts
and parities rule out nearly all other pairs before the sets themselves, by far
the largest data here, are shuffled and compared.

Sizes that decide the plan:

* equal sets are one node, so exact copies cost one comparison in all;
* of the sets that share a prefix n-gram each is compared with the most
  typical one only, and a second pass compares those across groups that are
  still apart, which is enough to find the groups;
* links are then counted over all pairs within each group, block by block, so
  a large group is spread over many tasks and no pair becomes a row;
* n-gram frequencies are counted over the whole corpus in a table of fixed
  size; it only orders the n-grams, so shared cells cost time, never results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.bit_table import bit_table, may_hold
from fieldsurvey.llm.components import connected_components
from fieldsurvey.llm.corpus_sum import corpus_sum
from fieldsurvey.llm.text_hash import distinct, shingle_hashes, slices, word_hashes
from fieldsurvey.llm.work_tables import WorkTables

#: Cells of the frequency table: 8 MB whatever the size of the corpus.
CELLS = 1 << 20
#: Sets of a group that one task compares with as many others, and n-grams that it compares at once.
BLOCK, COLUMNS = 512, 1 << 14


def _cell_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many n-grams of the corpus fall into each cell."""

    def count(texts: pa.Array) -> np.ndarray:
        grams, _ = shingle_hashes(*word_hashes(texts), width)
        return np.bincount((grams >> np.uint64(44)).astype(np.int64), minlength=CELLS)

    return corpus_sum(docs, count, CELLS)


def _parities(own: np.ndarray, percent: int) -> np.ndarray:
    """For each cell of a small table whether an odd number of the set's n-grams falls into it.

    Two sets differ in at least as many n-grams as their tables differ in
    cells.  The number of cells is a power of two that grows with the set, at
    least four times the difference that linked sets of this size may have.
    """
    cells = 1 << max(6, (8 * len(own) * (100 - percent) // (100 + percent)).bit_length())
    odd = np.bincount((own & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view(np.int64)


def _differing_cells(a: np.ndarray, b: np.ndarray) -> int:
    """In how many cells two tables of parities differ; the larger one is folded to the size of the other."""
    size = min(len(a), len(b))
    fold = lambda table: np.bitwise_xor.reduce(table.reshape(-1, size), axis=0)
    return int(np.bitwise_count((fold(a) ^ fold(b)).view(np.uint64)).sum())


def _near(pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose parities (``pa``, ``pb``) and set sizes (``na``, ``nb``) allow a link."""

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            both = zip(*(batch.column(c) for c in ("pa", "pb")))
            differ = np.array([_differing_cells(*(p.values.to_numpy() for p in pair)) for pair in both], np.int64)
            sizes = batch.column("na").to_numpy() + batch.column("nb").to_numpy()
            yield batch.select(["a", "b"]).filter(pa.array(differ * (100 + percent) <= (100 - percent) * sizes))

    return pairs.select("a", "b", "na", "nb", "pa", "pb").mapInArrow(near, "a long, b long")


def _sketches(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Per document: set size, digest of the set, counts by hash range, parities, and its rarest n-grams."""
    frequency = docs.sparkSession.sparkContext.broadcast(_cell_counts(docs, width))

    def lists(arrays: list[np.ndarray]) -> pa.ListArray:
        ends = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(arrays)))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cells = frequency.value
        for part in slices(batches, "text"):
            grams, at = shingle_hashes(*word_hashes(part.column("text")), width)
            sizes, keys, spreads, parities, prefixes = [], [], [], [], []
            for lo, hi in zip(at[:-1], at[1:]):
                own = distinct(grams[lo:hi])
                n = len(own)
                top = (own >> np.uint64(61)).astype(np.int64)
                spread = np.minimum(np.bincount(top, minlength=8), 255).astype(np.uint8)
                rare = np.argsort(cells[(own >> np.uint64(44)).astype(np.int64)], kind="stable")
                sizes.append(n)
                keys.append(hashlib.blake2b(own.tobytes(), digest_size=16).digest())
                spreads.append(int(spread.view(np.int64)[0]))
                parities.append(_parities(own, percent))
                prefixes.append(own[rare[:n + (-percent * n // 100) + 1 if n else 0]].view(np.int64))
            both = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n": pa.array(sizes, pa.int64()),
                "k1": pa.array(both[:, 0]), "k2": pa.array(both[:, 1]), "spread": pa.array(spreads, pa.int64()),
                "parities": lists(parities), "prefix": lists(prefixes),
            })

    return docs.mapInArrow(
        sketch, "doc_id long, n long, k1 long, k2 long, spread long, parities array<long>, prefix array<long>"
    )


def _postings(own: DataFrame) -> DataFrame:
    """The prefix n-grams that more than one set may have, a row each."""
    grams = own.select(F.explode("prefix").alias("gram"))
    shared = own.sparkSession.sparkContext.broadcast(bit_table(grams.groupBy("gram").count().where("count > 1").select("gram")))

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prefix = batch.column("prefix")
            grams, sizes = prefix.flatten(), pc.list_value_length(prefix).to_numpy()
            row, first = np.repeat(np.arange(len(sizes)), sizes), np.cumsum(sizes) - sizes
            kept = np.flatnonzero(may_hold(shared.value, grams.to_numpy()))
            row = row[kept]
            yield pa.record_batch({
                "gram": grams.take(pa.array(kept)), "node": batch.column("doc_id").take(pa.array(row)),
                "n": batch.column("n").take(pa.array(row)), "pos": pa.array((kept - first[row]).astype(np.int32)),
            })

    return own.select("doc_id", "n", "prefix").mapInArrow(explode, "gram long, node long, n long, pos int")


def _gram_sets(docs: DataFrame, candidates: DataFrame, width: int) -> DataFrame:
    """The n-gram sets of the candidates, and of few other documents."""
    wanted = docs.sparkSession.sparkContext.broadcast(bit_table(candidates))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = (b.filter(pa.array(may_hold(wanted.value, b.column("doc_id").to_numpy()))) for b in batches)
        for part in slices(chosen, "text"):
            grams, at = shingle_hashes(*word_hashes(part.column("text")), width)
            own = [distinct(grams[lo:hi]).view(np.int64) for lo, hi in zip(at[:-1], at[1:])]
            keys = [hashlib.blake2b(o.tobytes(), digest_size=16).digest() for o in own]
            both = np.frombuffer(b"".join(keys), np.int64).reshape(-1, 2)
            yield pa.record_batch({
                "node": part.column("doc_id"), "k1": pa.array(both[:, 0]), "k2": pa.array(both[:, 1]),
                "grams": pa.array(own, pa.list_(pa.int64())),
            })

    return docs.dropna(subset=["doc_id"]).mapInArrow(sets, "node long, k1 long, k2 long, grams array<long>")


def _common(grams: pa.ChunkedArray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many n-grams each set of ``left`` shares with each of ``right``."""
    sizes = pc.list_value_length(grams).to_numpy()
    row = np.repeat(np.arange(len(sizes)), sizes)
    _, column, times = np.unique(pc.list_flatten(grams).to_numpy(), return_inverse=True, return_counts=True)
    shared = times > 1
    row, column = row[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    common = np.zeros((len(left), len(right)), np.int64)
    for lo in range(0, int(shared.sum()), COLUMNS):
        part = slice(*np.searchsorted(column, [lo, lo + COLUMNS]))
        held = np.zeros((len(sizes), min(COLUMNS, int(shared.sum()) - lo)), np.float32)
        held[row[part], column[part] - lo] = 1
        common += (held[left] @ held[right].T).astype(np.int64)
    return common


def _link_counts(members: DataFrame, percent: int) -> DataFrame:
    """``k1``, ``k2`` and ``others``: the documents of other sets that a set links with.

    ``members`` has the sets of all groups: ``root``, ``k1``, ``k2``, ``copies``
    and ``grams``.  Every pair of sets within a group is compared once.
    """
    blocks = members.groupBy("root").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    dealt = members.join(blocks, "root").withColumn("block", F.expr("cast(pmod(xxhash64(k1, k2), blocks) as int)"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    dealt = dealt.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def count(group: pa.Table) -> pa.Table:
        block, sizes = group["block"].to_numpy(), pc.list_value_length(group["grams"]).to_numpy().astype(np.int64)
        copies, others = group["copies"].to_numpy(), np.zeros(group.num_rows, np.int64)
        left, right = np.flatnonzero(block == group["low"][0].as_py()), np.flatnonzero(block == group["high"][0].as_py())
        common = _common(group["grams"], left, right)
        linked = common * 100 >= percent * (sizes[left][:, None] + sizes[right] - common)
        if group["low"][0] == group["high"][0]:
            np.fill_diagonal(linked, False)
        else:
            others[right] = copies[left] @ linked
        others[left] = linked @ copies[right]
        return group.select(["k1", "k2"]).append_column("others", pa.array(others))

    counted = dealt.select("root", "low", "high", "block", "k1", "k2", "copies", "grams").groupBy("root", "low", "high")
    return counted.applyInArrow(count, "k1 long, k2 long, others long").groupBy("k1", "k2").agg(F.sum("others").alias("others"))


def similar_documents(docs: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """One row per document: ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links``.

    Documents link when ``100 * common >= percent * all`` over their distinct
    ``words``-word shingles; a shorter text is one shingle as a whole.
    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``n_links`` the number of other documents that this one links with itself.

    Null, empty and blank texts have no shingles and link with nothing; rows
    with a null ``doc_id`` are kept and take the component and links of their
    equals; if there are none with an id, the component is null and only equals
    are links.  Repeated rows stay repeated.  Other columns of
    ``docs`` are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    tables = WorkTables(docs.sparkSession, "similar")
    sketches = tables.keep(_sketches(docs, words, percent))
    nodes = tables.keep(sketches.where("n > 0").groupBy("k1", "k2").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies")))

    own = tables.keep(sketches.join(nodes.select(F.col("node").alias("doc_id")), "doc_id", "left_semi").where("n > 0"))
    sizes, parities = own.select("doc_id", "n", "spread"), own.select("doc_id", "n", "parities")
    postings = tables.keep(_postings(own))
    typical = tables.keep(
        postings.groupBy("gram").agg(F.min(F.struct("pos", "n", "node")).alias("p")).select("gram", "p.*")
        .toDF("gram", "pos2", "n2", "node2")
    )

    enough = F.expr(f"least(n - pos, n2 - pos2) * {100 + percent} >= {percent} * (n + n2)")
    in_length = F.expr(f"least(n, n2) * 100 >= {percent} * greatest(n, n2)")
    pair = [F.least("node", "node2").alias("a"), F.greatest("node", "node2").alias("b")]
    apart = " + ".join(
        f"abs((shiftrightunsigned(sa, {8 * k}) & 255) - (shiftrightunsigned(sb, {8 * k}) & 255))" for k in range(8)
    )

    def verified(pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The links among the pairs, and the n-gram sets of all sides."""
        near = (
            pairs.distinct().join(sizes.toDF("a", "na", "sa"), "a").join(sizes.toDF("b", "nb", "sb"), "b")
            .where(f"({apart}) * {100 + percent} <= {100 - percent} * (na + nb)").select("a", "b").distinct()
        )
        near = near.join(parities.toDF("a", "na", "pa"), "a").join(parities.toDF("b", "nb", "pb"), "b")
        near = tables.keep(_near(near, percent))
        sets = tables.keep(_gram_sets(docs, near.select(F.explode(F.array("a", "b")).alias("node")), words))
        grams = sets.select("node", "grams")
        return tables.keep(
            near.join(grams.toDF("a", "ga"), "a").join(grams.toDF("b", "gb"), "b")
            .withColumn("common", F.size(F.array_intersect("ga", "gb")))
            .where(f"common * 100 >= {percent} * (size(ga) + size(gb) - common)").select("a", "b")
        ), sets

    links, sets = verified(postings.join(typical, "gram").where("node <> node2").where(in_length & enough).select(*pair))
    groups = connected_components(links, tables)

    grouped = postings.join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    grouped = tables.keep(grouped)
    middle = typical.select("gram", F.col("node2").alias("node")).join(groups, "node", "left")
    middle = middle.select("gram", F.col("node").alias("middle"), F.coalesce("root", "node").alias("middle_root"))
    strays = tables.keep(grouped.join(middle, "gram").where("root <> middle_root").drop("middle_root"))
    others = grouped.toDF(*[f"{c}2" if c != "gram" else c for c in grouped.columns])
    rest, more = verified(
        strays.join(others, "gram").where("root <> root2 and node2 <> middle").where(in_length & enough).select(*pair)
    )
    tables.release(own, postings, typical, grouped, strays)
    if not rest.isEmpty():
        groups = connected_components(links.union(rest), tables)

    members = nodes.join(groups, "node").select("k1", "k2", "copies", "root")
    members = members.join(sets.union(more).drop("node").dropDuplicates(["k1", "k2"]), ["k1", "k2"])
    counts = tables.keep(_link_counts(members, percent))

    label = groups.join(groups.groupBy("root").agg(F.min("node").alias("component")), "root").select("node", "component")
    label = nodes.join(label, "node", "left").join(counts, ["k1", "k2"], "left").select(
        "k1", "k2", F.coalesce("component", "node").alias("component_id"),
        (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
    )
    return tables.result(
        sketches.select("doc_id", "n", "k1", "k2").join(label, ["k1", "k2"], "left").select(
            "doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id"),
            F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        )
    )
