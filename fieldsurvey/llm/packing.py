"""Pack tokenized documents into training sequences: best-fit decreasing.

Best-fit decreasing puts the longest piece first, each into the open sequence
with the least room that still takes it.  Which piece of a length goes where
makes no difference, so the plan needs only the number of pieces per length.
It is made for all documents at once from that bounded table; a segment tree
over the remaining capacities finds the tightest open sequences.  Spark tasks
then look up the place of every piece by its rank within its length.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fieldsurvey.llm.text_hash import random_values, run_hashes, slices, text_block
from fieldsurvey.llm.work_tables import WorkTables

#: Words whose ids a Python worker remembers between tasks (about 100 MB).
MEMORY = 400_000
#: Pieces of one length that are ranked together.
RANKED = 50_000


def _kinds() -> np.ndarray:
    """0 white space, 1 letter, 2 digit, 3 sign, 4 apostrophe or part of a longer character."""
    kinds = np.full(256, 3, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    kinds[ord("0"):ord("9") + 1] = 2
    for first in "aA":
        kinds[ord(first):ord(first) + 26] = 1
    kinds[128:] = 4
    kinds[ord("'")] = 4
    return kinds


KINDS = _kinds()
CODES = np.where(KINDS == 0, 0, random_values(256, 4) | np.uint64(1)).astype(np.uint64)


class WordTokenizer:
    """Token ids of whole texts, made once per distinct word.

    For a tokenizer that never joins characters across white space, nor a
    letter with a digit or sign.  Words hold no such border, or they hold control
    characters, characters beyond ASCII or an apostrophe, which are left to the
    tokenizer itself.
    """

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        self.full = Tokenizer.from_file(path)
        self.model = self.full.model
        self.special = "|".join(
            "".join("\\" + c if not c.isalnum() else c for c in t.content)
            for t in self.full.get_added_tokens_decoder().values()
        )
        self.known: dict[int, np.ndarray] = {}

    def _learn(self, keys: list[int], words: list[str]) -> None:
        rest = []
        for key, word in zip(keys, words):
            if word.isascii() and word.isprintable() and "'" not in word:
                self.known[key] = np.array([t.id for t in self.model.tokenize(word.lower())], np.uint32)
            else:
                rest.append((key, word))
        if rest:
            out = self.full.encode([w for _, w in rest], is_pretokenized=True, add_special_tokens=False)
            ids = np.array(out.ids, np.uint32)
            cuts = np.searchsorted(np.array(out.word_ids, np.int64), np.arange(len(rest) + 1))
            for k, (key, _) in enumerate(rest):
                self.known[key] = ids[cuts[k]:cuts[k + 1]].copy()

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all rows in one array, and where those of each row begin."""
        data, at = text_block(column)
        kind = KINDS[data]
        begins = kind > 0
        before, here = kind[:-1], kind[1:]
        begins[1:] &= (before == 0) | ((before < 4) & (here < 4) & ((before != here) | (here == 2)))
        inner = at[:-1][at[:-1] < len(data)]
        begins[inner] = kind[inner] > 0
        starts = np.flatnonzero(begins)
        if not len(starts):
            return np.zeros(0, np.uint32), np.zeros(len(at), np.int64)
        hashes, where, words = np.unique(run_hashes(CODES[data], starts), return_index=True, return_inverse=True)
        keys = hashes.tolist()
        new = [k for k, key in enumerate(keys) if key not in self.known]
        ends = np.append(starts[1:], len(data))
        fresh = [bytes(data[starts[where[k]]:ends[where[k]]]).rstrip().decode() for k in new]
        if len(self.known) + len(new) > MEMORY:
            self.known.clear()
            new = range(len(keys))
            fresh = [bytes(data[starts[w]:ends[w]]).rstrip().decode() for w in where]
        self._learn([keys[k] for k in new], fresh)
        ids = [self.known[key] for key in keys]
        sizes = np.fromiter(map(len, ids), np.int64, len(ids))
        flat, first = np.concatenate(ids), np.cumsum(sizes) - sizes
        counts = sizes[words]
        ends = np.cumsum(counts)
        out = flat[np.repeat(first[words] - (ends - counts), counts) + np.arange(ends[-1])]
        return out, np.append(0, ends)[np.searchsorted(starts, at)]


_LOADED: dict[str, WordTokenizer] = {}


def _pieces(docs: DataFrame, path: str, room: int) -> DataFrame:
    """Every document's ids and a closing 0, cut into pieces of at most ``room``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if path not in _LOADED:
            _LOADED[path] = WordTokenizer(path)
        words = _LOADED[path]
        for part in slices(batches, "text"):
            texts = part.column("text").fill_null("")
            ids, at = words.encode(texts)
            marked = pc.match_substring_regex(texts, words.special).to_numpy(zero_copy_only=False) if words.special else None
            rows, piece, start, length, crc = [], [], [], [], []
            for row in range(part.num_rows):
                own = ids[at[row]:at[row + 1]]
                if marked is not None and marked[row]:
                    own = np.array(words.full.encode(texts[row].as_py(), add_special_tokens=False).ids, np.uint32)
                own = np.append(own, np.uint32(0)).astype("<u4")
                for k, lo in enumerate(range(0, len(own), room)):
                    cut = own[lo:lo + room]
                    rows.append(row), piece.append(k), start.append(lo), length.append(len(cut))
                    crc.append(zlib.crc32(cut.tobytes()))
            yield pa.record_batch({
                "doc_id": part.column("doc_id").take(pa.array(rows)), "piece": pa.array(piece, pa.int32()),
                "start": pa.array(start, pa.int64()), "length": pa.array(length, pa.int64()), "ids_crc32": pa.array(crc, pa.int64()),
            })

    return docs.mapInArrow(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


class Capacities:
    """A segment tree over remaining capacities that says which ones have open sequences."""

    def __init__(self, room: int) -> None:
        self.size = 1 << room.bit_length()
        self.full = [False] * (2 * self.size)

    def set(self, capacity: int, filled: bool) -> None:
        node = capacity + self.size
        self.full[node] = filled
        while node > 1:
            node //= 2
            self.full[node] = self.full[2 * node] or self.full[2 * node + 1]

    def tightest(self, length: int) -> int | None:
        """The smallest capacity of at least ``length`` that has an open sequence."""
        node = length + self.size
        if self.full[node]:
            return length
        while node > 1:
            if node % 2 == 0 and self.full[node + 1]:
                node += 1
                while node < self.size:
                    node = 2 * node if self.full[2 * node] else 2 * node + 1
                return node - self.size
            node //= 2
        return None


def packing_plan(counts: dict[int, int], room: int) -> np.ndarray:
    """Best-fit decreasing over numbers of pieces per length.

    Rows of (length, first rank, pieces per sequence, first sequence, first
    offset): pieces of this length from this rank on fill sequences in turn.
    There are some thousand rows at most, whatever the number of pieces.
    """
    tree, open_at = Capacities(room), {room: []}
    plan, made = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            capacity = tree.tightest(length)
            if capacity is None:
                capacity, per = room, room // length
                first, sequences = made, -(-left // per)
                made += sequences
            else:
                per = capacity // length
                first, sequences = open_at[capacity].pop()
                tree.set(capacity, bool(open_at[capacity]))
            plan.append((length, rank, per, first, room - capacity))
            used = min(left, per * sequences)
            whole, part = divmod(used, per)
            for begin, number, rest in (
                (first, whole, capacity - per * length),
                (first + whole, int(part > 0), capacity - part * length),
                (first + whole + (part > 0), sequences - whole - (part > 0), capacity),
            ):
                if number and rest:
                    open_at.setdefault(rest, []).append((begin, number))
                    tree.set(rest, True)
            rank, left = rank + used, left - used
    return np.array(plan, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer: str | None = None, room: int = 2048) -> DataFrame:
    """Pack all documents into as few sequences of at most ``room`` tokens as best fit finds.

    One row per piece: ``doc_id``, ``piece``, ``start`` (ids of the document
    before it), ``length``, ``ids_crc32``, ``sequence_id`` and ``offset`` (its
    place in the sequence).  A document is its token ids and a closing 0; only
    documents longer than ``room`` are cut.  ``tokenizer`` is the path of a
    vocabulary file, by default ``word_bpe_49k.json`` in ``TOKENIZER_DIR``.

    Null and empty texts are the closing 0 alone; null ids and repeated rows
    are packed like others; other columns are ignored.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tables = WorkTables(docs.sparkSession, "packing")
    pieces = tables.keep(_pieces(docs.select(F.col("doc_id").cast("long"), "text"), path, room))
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = docs.sparkSession.sparkContext.broadcast(packing_plan(counts, room))

    buckets = 1 + max(counts.values(), default=0) // RANKED
    dealt = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(buckets)))
    before = Window.partitionBy("length").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    first = dealt.groupBy("length", "bucket").count().select("length", "bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "start", "ids_crc32")
    ranked = dealt.withColumn("place", F.row_number().over(within) - 1).join(first, ["length", "bucket"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = plan.value[np.lexsort((plan.value[:, 1], plan.value[:, 0]))]
        keys = (rows[:, 0] << 48) + rows[:, 1]
        for batch in batches:
            length, rank = (batch.column(c).to_numpy() for c in ("length", "rank"))
            _, start, per, sequence, offset = rows[np.searchsorted(keys, (length << 48) + rank, side="right") - 1].T
            turn, place = np.divmod(rank - start, per)
            kept = batch.select(["doc_id", "piece", "start", "length", "ids_crc32"])
            yield kept.append_column("sequence_id", pa.array(sequence + turn)).append_column("offset", pa.array(offset + place * length))

    placed = ranked.withColumn("rank", F.col("first") + F.col("place")).drop("bucket", "first", "place")
    return tables.result(placed.mapInArrow(
        look_up, "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long"
    ))
