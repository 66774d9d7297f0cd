"""Find benchmark items inside documents: size-partitioned MinHash containment search.

A short item covers a tiny part of a long document, so MinHash on whole
documents cannot see it.  Items are therefore partitioned by size, and for
every size class each document is cut into overlapping windows of at most four
times an item's size.  Any passage of an item's length lies whole in one
window, whose MinHash values then agree with the item's often enough.
Candidates are verified by exact shingle containment.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldsurvey.llm.text_hash import distinct, random_values, shingle_hashes, slices, word_hashes
from fieldsurvey.runtime import ship_library

#: MinHash functions; one equal value makes a candidate.  An item found to 80 percent in a window
#: shares a fifth of the union at least, so it is missed in 1 of 1,200 cases at most.
HASHES = 32
#: Shingles of the items that are searched for at once: 32 MB on every executor.
ITEM_SHINGLES = 4_000_000


class ItemIndex:
    """MinHash values of one block of items, by size class."""

    def __init__(self, items: list[np.ndarray]) -> None:
        self.items, self.factors = items, random_values(HASHES, 3) | np.uint64(1)
        classes = defaultdict(list)
        for i, grams in enumerate(items):
            classes[max(2, int(len(grams) - 1).bit_length())].append(i)
        self.classes = {}
        for size, members in sorted(classes.items()):
            bits = np.uint64(64 - max(16, len(members).bit_length() + 7))
            found, seen = [], []
            for factor in self.factors:
                values = defaultdict(list)
                for i in members:
                    values[int((items[i] * factor).min())].append(i)
                table = np.zeros(1 << int(np.uint64(64) - bits), bool)
                table[(np.array(list(values), np.uint64) >> bits).astype(np.int64)] = True
                found.append(dict(values))
                seen.append(table)
            self.classes[size] = (bits, found, seen)

    def search(self, grams: np.ndarray, at: np.ndarray) -> set[tuple[int, int]]:
        """Candidates (row, item) for the shingles of several texts."""
        found: set[tuple[int, int]] = set()
        lengths = np.diff(at)
        if not len(grams) or not self.classes:
            return found
        finest = min(self.classes)
        blocks = -(-lengths // (1 << finest))
        rows = np.repeat(np.arange(len(lengths)), blocks)
        first = np.cumsum(blocks) - blocks
        fine = at[:-1][rows] + ((np.arange(len(rows)) - first[rows]) << finest)
        layout = {}
        for size in self.classes:
            parts = -(-lengths // (1 << size))
            of = np.repeat(np.arange(len(lengths)), parts)
            begins = first[of] + ((np.arange(len(of)) - (np.cumsum(parts) - parts)[of]) << (size - finest))
            layout[size] = (of, begins, of[1:] == of[:-1])
        for k, factor in enumerate(self.factors):
            minima = np.minimum.reduceat(grams * factor, fine)
            for size, (bits, values, seen) in self.classes.items():
                of, begins, same = layout[size]
                low = np.minimum.reduceat(minima, begins)
                low[:-1][same] = np.minimum(low[:-1], low[1:])[same]
                hits = np.flatnonzero(seen[k][(low >> bits).astype(np.int64)])
                for row, value in zip(of[hits].tolist(), low[hits].tolist()):
                    for item in values[k].get(value, ()):
                        found.add((row, item))
        return found


def _item_shingles(items: DataFrame, width: int) -> DataFrame:
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            grams, at = shingle_hashes(*word_hashes(part.column("text")), width)
            own = [distinct(grams[lo:hi]).view(np.int64) for lo, hi in zip(at[:-1], at[1:])]
            yield pa.record_batch({"item_id": part.column("item_id"), "grams": pa.array(own, pa.list_(pa.int64()))})

    return items.mapInArrow(shingles, "item_id long, grams array<long>").where("size(grams) > 0")


def benchmark_passages(docs: DataFrame, items: DataFrame, percent: int = 80, words: int = 5) -> DataFrame:
    """Documents that hold a benchmark item: ``doc_id``, ``item_id``, ``n_common``, ``n_item``.

    A row means that at least ``percent`` percent of the item's distinct
    ``words``-word shingles occur in the document.  An item with fewer words is
    one shingle and matches only a text of just these words.  Null, empty and
    blank texts match nothing; null ids are carried through; a repeated row of
    either table is reported for each repetition.  Other columns are ignored.

    The items are the query set: they are searched for in blocks of bounded
    size, each in one pass over the documents without a shuffle.
    """
    spark = docs.sparkSession
    ship_library(spark)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    queries = _item_shingles(items.select(F.col("item_id").cast("long"), "text"), words)
    total = queries.agg(F.sum(F.size("grams"))).first()[0] or 0
    blocks = 1 + total // ITEM_SHINGLES
    found = None
    for block in range(blocks):
        rows = queries.where(F.pmod(F.xxhash64("item_id", "grams"), F.lit(blocks)) == block).collect()
        ids = [row["item_id"] for row in rows]
        index = spark.sparkContext.broadcast(ItemIndex([np.array(row["grams"], np.int64).view(np.uint64) for row in rows]))

        def search(batches: Iterator[pa.RecordBatch], index=index, ids=ids) -> Iterator[pa.RecordBatch]:
            items = index.value.items
            for part in slices(batches, "text"):
                grams, at = shingle_hashes(*word_hashes(part.column("text")), words)
                hits, own, last = [], None, -1
                for row, item in sorted(index.value.search(grams, at)):
                    if row != last:
                        own, last = distinct(grams[at[row]:at[row + 1]]), row
                    place = np.minimum(np.searchsorted(own, items[item]), len(own) - 1)
                    common = int((own[place] == items[item]).sum())
                    if 100 * common >= percent * len(items[item]):
                        hits.append((row, ids[item], common, len(items[item])))
                if hits:
                    row, item, common, size = zip(*hits)
                    yield pa.record_batch({
                        "doc_id": part.column("doc_id").take(pa.array(row)), "item_id": pa.array(item, pa.int64()),
                        "n_common": pa.array(common, pa.int64()), "n_item": pa.array(size, pa.int64()),
                    })

        part = docs.mapInArrow(search, "doc_id long, item_id long, n_common long, n_item long")
        found = part if found is None else found.union(part)
    return found
