"""Remove long byte strings that occur more than once in a corpus.

A byte goes if it lies in a string of ``width`` bytes that also starts
elsewhere.  Comparing all such strings would take eight bytes per byte of
text, so every string is represented by an anchor: its shorter substring with
the smallest hash.  Equal strings have equal anchors at equal distances.  Only
anchors that occur twice are looked at, with all strings around them at once:

* if all of the text that these strings span is repeated, all of them are;
* if the part that they have in common is not repeated, none of them is;
* otherwise they are split into smaller groups of neighbours, and so on.

Long repeats are settled at the first step; their ends take the others, and so
does one copy of each, to be compared with them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldsurvey.llm.bit_table import bit_table, may_hold
from fieldsurvey.llm.repeated_text import CODES, running_sums, sliding_minimum, string_hashes, window_ranks
from fieldsurvey.llm.text_hash import mix, slices, text_block
from fieldsurvey.llm.work_tables import WorkTables

#: Groups that an undecided group of strings is split into.
SPLIT = 6
#: Bytes of text that are searched at once.  Their hashes stay in a processor's own cache, which is twice as fast.
SEARCHED = 1 << 16
#: Comes after every rank.
LAST = np.uint32(0xFFFFFFFF)
GROUPS = "key long, n_bytes long, place long, first int, common long, span long, start long, end long"


def _anchors(texts: pa.Array, width: int, group: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bytes, row offsets, running sums of the byte codes, and the anchors of all strings of ``width`` bytes."""
    data, at = text_block(texts)
    sums = running_sums(data)
    if len(data) < width:
        return data, at, sums, np.zeros(0, np.int64)
    short = width - group + 1
    ranks = window_ranks(sums, short)
    for end in at[1:].tolist():
        ranks[max(end - short + 1, 0):end] = LAST
    low = sliding_minimum(ranks, group)
    for end in at[1:].tolist():
        low[max(end - width + 1, 0):end] = 0
    # A place is an anchor if it is the minimum of any string that covers it.
    around = np.full(len(low) + 2 * (group - 1), LAST)
    np.invert(low, out=around[group - 1:len(around) - group + 1])
    return data, at, sums, np.flatnonzero(~sliding_minimum(around, group) == ranks)


def _repeated(hashes: DataFrame) -> DataFrame:
    return hashes.toDF("hash").where("hash is not null").groupBy("hash").count().where("count > 1").select("hash")


def _place_ids(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    return mix(keys.view(np.uint64) + places.astype(np.uint64) * CODES[0]).view(np.int64)


def _shared_anchors(texts: DataFrame, width: int, group: int, one_of: Broadcast) -> DataFrame:
    """Anchors that may occur twice: their hash, and that of all the strings around them span."""
    short = width - group + 1

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(_chosen(batches, one_of), "text", SEARCHED):
            _, _, sums, places = _anchors(part.column("text"), width, group)
            yield pa.record_batch({"hash": pa.array(string_hashes(sums, places, places + short).view(np.int64))})

    shared = texts.sparkSession.sparkContext.broadcast(bit_table(_repeated(texts.mapInArrow(hashes, "hash long"))))

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(_chosen(batches, one_of), "text", SEARCHED):
            _, at, sums, places = _anchors(part.column("text"), width, group)
            grams = string_hashes(sums, places, places + short).view(np.int64)
            kept = may_hold(shared.value, grams)
            places, grams = places[kept], grams[kept]
            if not len(places):
                continue
            row = np.searchsorted(at, places, side="right") - 1
            inside = (places - group + 1 >= at[row]) & (places + width <= at[row + 1])
            span = np.zeros(len(places), np.int64)
            span[inside] = string_hashes(sums, places[inside] - group + 1, places[inside] + width).view(np.int64)
            place = places - at[row]
            yield pa.record_batch({
                "key": part.column("key").take(pa.array(row)), "n_bytes": part.column("n_bytes").take(pa.array(row)),
                "place": pa.array(place), "first": pa.array(np.zeros(len(row), np.int32)),
                "common": pa.array(grams), "span": pa.array(span, mask=~inside),
                "start": pa.array(place - group + 1), "end": pa.array(place + width),
            })

    return texts.mapInArrow(spans, GROUPS)


def _chosen(batches: Iterator[pa.RecordBatch], one_of: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield batch.filter(pa.array(may_hold(one_of.value, batch.column("row").to_numpy())))


def _surroundings(texts: DataFrame, wanted: DataFrame, width: int, group: int, one_of: Broadcast) -> DataFrame:
    """The wanted anchors and few others, each with the text that the strings around it span."""

    def ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch({"id": pa.array(_place_ids(*(batch.column(c).to_numpy() for c in ("key", "place"))))})

    table = texts.sparkSession.sparkContext.broadcast(bit_table(wanted.select("key", "place").mapInArrow(ids, "id long")))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(_chosen(batches, one_of), "text", SEARCHED):
            data, at, _, places = _anchors(part.column("text"), width, group)
            row = np.searchsorted(at, places, side="right") - 1
            kept = may_hold(table.value, _place_ids(part.column("key").to_numpy()[row], places - at[row]))
            places, row = places[kept], row[kept]
            if not len(places):
                continue
            begin, end = np.maximum(places - group + 1, at[row]), np.minimum(places + width, at[row + 1])
            text = data.tobytes()
            yield pa.record_batch({
                "key": part.column("key").take(pa.array(row)), "n_bytes": part.column("n_bytes").take(pa.array(row)),
                "place": pa.array(places - at[row]), "before": pa.array((places - begin).astype(np.int32)),
                "near": pa.array([text[a:b] for a, b in zip(begin.tolist(), end.tolist())], pa.binary()),
            })

    return texts.mapInArrow(cut, "key long, n_bytes long, place long, before int, near binary")


def _near_repeats(groups: DataFrame, again: DataFrame, column: str) -> DataFrame:
    """Rows whose hash in ``column`` may be repeated; the others needn't be shuffled."""
    return groups.where(_may_be_among(groups.sparkSession, again)(column))


def _may_be_among(spark: SparkSession, ids: DataFrame) -> Callable[[str], Column]:
    """A condition that is true for all ``ids`` and few others, and false for null."""
    table = spark.sparkContext.broadcast(bit_table(ids))

    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        held = may_hold(table.value, column.fill_null(0).to_numpy(zero_copy_only=False))
        return pa.array(held & column.is_valid().to_numpy(zero_copy_only=False))

    return known


def _string_groups(places: DataFrame, width: int, group: int, size: int) -> DataFrame:
    """Hashes of what ``size`` neighbouring strings span and have in common.

    ``first`` numbers the strings of an anchor by their distance before it.
    Equal hashes of different rows stand for different places in the corpus.
    """

    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "near", SEARCHED):
            data, begin = text_block(batch.column("near"))
            sums, at = running_sums(data), begin[:-1] + batch.column("before").to_numpy()
            listed = batch.column("groups")
            row = np.repeat(np.arange(batch.num_rows), listed.value_lengths().to_numpy())
            first = listed.flatten().to_numpy().astype(np.int64)

            def hashed(lo: np.ndarray, hi: np.ndarray, salt: int) -> pa.Array:
                lo, hi = at[row] + lo, at[row] + hi
                inside = (lo >= begin[row]) & (hi <= begin[row + 1])
                values = string_hashes(sums, np.where(inside, lo, 0), np.where(inside, hi, 0)) + (first * 2 + salt + 1).astype(np.uint64)
                return pa.array(mix(values).view(np.int64), mask=~inside)

            last = first + size - 1
            place = batch.column("place").to_numpy()[row]
            yield pa.record_batch({
                "key": batch.column("key").take(pa.array(row)), "n_bytes": batch.column("n_bytes").take(pa.array(row)),
                "place": pa.array(place), "first": pa.array(first.astype(np.int32)),
                "common": hashed(-first, width - last, 0), "span": hashed(-last, width - first, 1),
                "start": pa.array(place - last), "end": pa.array(place - first + width),
            })

    return places.select("key", "n_bytes", "place", "before", "near", "groups").mapInArrow(
        hashes, GROUPS
    )


def _by_key(batches: Iterator[pa.RecordBatch], listed: Broadcast, wanted: bool) -> Iterator[pa.RecordBatch]:
    """Rows whose key may be listed, or the others."""
    for batch in batches:
        yield batch.filter(pa.array(may_hold(listed.value, batch.column("key").to_numpy()) == wanted))


def _without(docs: DataFrame, others: Broadcast | None = None) -> DataFrame:
    """Cut the spans in ``gone`` out of the texts, leaving out rows with a key in ``others``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(_by_key(batches, others, False) if others else batches, "text"):
            data, at = text_block(part.column("text"))
            gone = part.column("gone")
            row = np.repeat(np.arange(len(gone)), gone.value_lengths().fill_null(0).to_numpy())
            start, end = (at[row] + gone.flatten().field(c).to_numpy() for c in ("start", "end"))
            order = np.lexsort((start, row))
            row, start, reach = row[order], start[order], np.maximum.accumulate(end[order])
            # Spans that touch or overlap are one run, but runs end with their text.
            new = np.ones(len(row), bool)
            new[1:] = (start[1:] > reach[:-1]) | (row[1:] != row[:-1])
            first = np.flatnonzero(new)
            row, start, end = row[first], start[first], reach[np.append(first[1:], len(new))[:len(first)] - 1]
            left = np.ones(len(data), bool)
            for lo, hi in zip(start.tolist(), end.tolist()):
                left[lo:hi] = False
            runs = pa.StructArray.from_arrays([pa.array(start - at[row]), pa.array(end - at[row])], ["start", "end"])
            sizes = np.concatenate([[0], np.cumsum(left)])[at].astype(np.int32)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_bytes": part.column("n_bytes"),
                "removed": pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(len(gone) + 1)).astype(np.int32)), runs),
                "kept": pa.Array.from_buffers(pa.binary(), len(gone), [None, pa.py_buffer(sizes), pa.py_buffer(data[left])]),
            })

    return docs.select("doc_id", "n_bytes", "text", "gone", "key").mapInArrow(
        cut, "doc_id long, n_bytes long, removed array<struct<start:long,end:long>>, kept binary"
    )


def remove_repeated_bytes(docs: DataFrame, width: int = 400) -> DataFrame:
    """Texts without any byte of a ``width``-byte string that also starts elsewhere.

    One row per document: ``doc_id``, ``n_bytes`` of its UTF-8 text,
    ``removed`` (the removed runs as byte positions, end exclusive) and ``kept``
    (the other bytes; a cut may split a character).  All occurrences go, the
    first one too, whether in one document or in several; they may overlap.

    Null texts count as empty, and texts shorter than ``width`` stay whole.
    Repeated rows are different places, so long ones lose all their text; null
    ids are carried through.  Other columns are ignored.
    """
    tables = WorkTables(docs.sparkSession, "bytes")
    text = F.coalesce("text", F.lit(""))
    docs = docs.select(
        F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("key"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    group = 1
    while group * SPLIT <= 0.6 * width:
        group *= SPLIT

    # Of equal texts one row is searched; the others only say that all of it is repeated.
    texts = docs.select("key", "n_bytes", "text", F.xxhash64("key", "doc_id").alias("row")).where(F.col("n_bytes") >= width)
    equal = tables.keep(texts.groupBy("key", "n_bytes").agg(F.count("*").alias("n"), F.min("row").alias("row")))
    one_of = docs.sparkSession.sparkContext.broadcast(bit_table(equal.select("row")))
    gone = [equal.where("n > 1").select("key", "n_bytes", F.lit(0).cast("long").alias("start"), F.col("n_bytes").alias("end"))]

    size, places, rest, groups = group, None, None, _shared_anchors(texts, width, group, one_of)
    while True:
        groups = tables.keep(groups)
        if rest:
            tables.release(rest)
        # Single strings span no more than they have in common.
        hashes = groups.select("span") if size == 1 else groups.select(F.explode(F.array("common", "span")))
        again = tables.keep(_repeated(hashes))
        near = _near_repeats(groups, again, "span" if size == 1 else "common")
        if size == 1:
            found = near.select("span", "key", "n_bytes", "start", "end").join(again.toDF("span"), "span", "left_semi")
            gone.append(tables.keep(found.drop("span")))
            tables.release(groups, again)
            break
        near = near.join(again.toDF("common"), "common", "left_semi")
        found = tables.keep(near.join(again.toDF("span").withColumn("whole", F.lit(True)), "span", "left"))
        tables.release(groups, again)
        gone.append(tables.keep(found.where("whole").select("key", "n_bytes", "start", "end")))
        # One of the places with a repeated span goes on too where others may share a part of it.
        rest = found.where("whole is null").select("key", "n_bytes", "place", "first", "common")
        one = found.where("whole").groupBy("span", "first", "common").agg(F.min(F.struct("key", "n_bytes", "place")).alias("p"))
        one = one.join(rest.select("common").distinct(), "common", "left_semi").select("p.*", "first")
        rest = tables.keep(
            rest.drop("common").union(one).groupBy("key", "n_bytes", "place").agg(F.collect_set("first").alias("groups"))
        )
        tables.release(found)
        if places is None:
            places = tables.keep(_surroundings(texts, rest, width, group, one_of))
        size //= SPLIT
        groups = _string_groups(places.join(rest, ["key", "n_bytes", "place"]).withColumn("groups", F.expr(
            f"flatten(transform(groups, g -> sequence(g, g + {size * (SPLIT - 1)}, {size})))"
        )), width, group, size)
    tables.release(rest, places)
    spans = gone[0]
    for more in gone[1:]:
        spans = spans.union(more)
    spans = tables.keep(spans.groupBy("key", "n_bytes").agg(F.collect_set(F.struct("start", "end")).alias("gone")))
    # Only texts with repeats are shuffled.  Each task runs one Python worker at a time, which keeps executors small.
    listed = docs.sparkSession.sparkContext.broadcast(bit_table(spans.select("key")))
    left = docs.mapInArrow(lambda batches: _by_key(batches, listed, True), docs.schema).join(spans, ["key", "n_bytes"], "left")
    return tables.result(_without(left).union(_without(docs.withColumn("gone", F.lit(None).cast(spans.schema["gone"].dataType)), listed)))
