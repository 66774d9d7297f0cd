"""Find and collapse periodic runs: stretches of words that repeat one after another.

Every run consists of copies of a Lyndon word, a word smaller than all its
proper suffixes, in the order of words or in the reversed order.  The first
phase of Baier's suffix sorter groups the suffixes of a text by the longest
Lyndon word that they begin with.  Two neighbouring places of one group are
thus two copies of a Lyndon root, and comparing the text with itself one
period further extends them to the whole run.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fieldsurvey.llm.text_hash import mix, random_values, slices, text_block, word_places
from fieldsurvey.runtime import ship_library

#: Cells of the table that finds repeated n-grams (a power of two).
CELLS = 1 << 20


def lyndon_groups(symbols: list[int], n_symbols: int) -> tuple[list[int], list[int]]:
    """Length of the longest Lyndon word at every place, and ids that only equal ones share.

    ``symbols`` are 0 to ``n_symbols - 1``.  Groups of suffixes are taken from
    the greatest down.  The nearest smaller suffix to the left of each member
    takes its group's word over, as often as members point to it, and moves to
    a group just above its own.  Places that are done leave the list of
    neighbours, so the next one to the right is where the Lyndon word ends.
    """
    n = len(symbols)
    group, length = list(symbols), [0] * n
    left, right = list(range(-1, n)), list(range(1, n + 2))
    members: list[list[int]] = [[] for _ in range(n_symbols)]
    for place, symbol in enumerate(symbols):
        members[symbol].append(place)
    below, above = list(range(-1, n_symbols - 1)), list(range(1, n_symbols + 1))
    at = n_symbols - 1
    while at >= 0:
        moved: list[int] = []
        copies: list[int] = []
        for place in members[at]:
            if group[place] != at:
                continue
            before, after = left[place], right[place]
            length[place] = after - place
            left[after] = before
            if before >= 0:
                right[before] = after
                if moved and moved[-1] == before:
                    copies[-1] += 1
                else:
                    moved.append(before)
                    copies.append(1)
        if moved:
            raised: dict[tuple[int, int], list[int]] = {}
            for place, number in zip(moved, copies):
                raised.setdefault((-number, group[place]), []).append(place)
            # More copies of a greater word make a greater one, so these groups come out on top.
            for key in sorted(raised):
                new, old = len(members), key[1]
                up = above[old]
                members.append(raised[key])
                below.append(old)
                above.append(up)
                above[old] = below[up] = new
                for place in raised[key]:
                    group[place] = new
        at = below[at]
    return length, group


def _extension(words: np.ndarray, first: int, second: int, step: int) -> int:
    """How many words from ``first`` on equal those from ``second`` on, going by ``step`` (1 or -1)."""
    room = len(words) - second if step > 0 else first + 1
    found, size = 0, 32
    while found < room:
        size = min(size, room - found)
        a, b = first + step * found, second + step * found
        if step > 0:
            differ = words[a:a + size] != words[b:b + size]
        else:
            differ = words[a - size + 1:a + 1][::-1] != words[b - size + 1:b + 1][::-1]
        if differ.any():
            return found + int(differ.argmax())
        found, size = found + size, size * 4
    return found


def find_runs(words: np.ndarray, shortest: int, copies: int) -> list[tuple[int, int, int]]:
    """All runs of a text as (start, length, period), by start and period."""
    distinct, symbols = np.unique(words, return_inverse=True)
    found = set()
    for order in (symbols, len(distinct) - 1 - symbols):
        length, group = (np.array(a) for a in lyndon_groups(order.tolist(), len(distinct)))
        here = np.arange(len(words))
        after = here + length
        inside = np.flatnonzero(after < len(words))
        twice = np.zeros(len(words), bool)
        twice[inside] = group[after[inside]] == group[inside]
        follows = np.zeros(len(words), bool)
        follows[after[twice]] = True
        for place in np.flatnonzero(twice & ~follows).tolist():
            period = int(length[place])
            start = place - _extension(words, place - 1, place + period - 1, -1)
            end = place + period + _extension(words, place, place + period, 1)
            if end - start >= max(shortest, copies * period):
                found.add((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def _stretches(words: np.ndarray, at: np.ndarray, shortest: int) -> Iterator[tuple[int, int, int]]:
    """Parts of texts that may hold runs, as (row, first word, end).

    In a run of three copies and ``shortest`` words, every n-gram of a third of
    that length occurs again one period before or after.  So a run lies within
    words that are covered by repeated n-grams without a gap.
    """
    gram = shortest // 3
    if len(words) < shortest:
        return
    row = np.repeat(np.arange(len(at) - 1), np.diff(at))
    factors = random_values(gram, 7) | np.uint64(1)
    n = len(words) - gram + 1
    sums = random_values(len(at), 8)[row[:n]]
    for k in range(gram):
        sums = sums + words[k:k + n] * factors[k]
    cell = (mix(sums) & np.uint64(CELLS - 1)).astype(np.int64)
    again = (np.bincount(cell, minlength=CELLS)[cell] > 1) & (row[:n] == row[gram - 1:])
    edges = np.flatnonzero(np.diff(np.concatenate([[False], again, [False]]).astype(np.int8)))
    for first, last in edges.reshape(-1, 2).tolist():
        cuts = at[(at > first) & (at < last)].tolist()
        for lo, hi in zip([first, *cuts], [*cuts, last]):
            if hi + gram - 1 - lo >= shortest:
                yield int(row[lo]), lo, hi + gram - 1


def _collapsed(data: np.ndarray, at: np.ndarray, begins: np.ndarray, ends: np.ndarray, rows: np.ndarray, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of the kept words, one space between those of a row, and where each row begins."""
    edges = np.zeros(len(data) + 1, np.int8)
    edges[begins[~dropped]] += 1
    edges[ends[~dropped]] -= 1
    kept = np.cumsum(edges[:-1]).astype(bool)
    later = ~dropped
    later[rows[:-1][rows[:-1] < len(begins)]] = False
    spaces = begins[later] - 1
    kept[spaces] = True
    out = data.copy()
    out[spaces] = 0x20
    return out[kept], np.append(0, np.cumsum(kept))[at]


def collapse_runs(docs: DataFrame, shortest: int = 24, copies: int = 3) -> DataFrame:
    """Periodic runs of words in every whole text, and the text with each run cut to one period.

    Words are separated by ASCII white space and differ if any byte does.  A run
    is a longest stretch in which words a period apart are equal; it counts
    with at least ``shortest`` words and ``copies`` periods (3 or more).

    Returns ``doc_id``; ``n_words``; ``runs``, an array of ``start`` (number of
    the first word from 0), ``length`` and ``period`` by start and period; and
    ``text``, the words that are left joined by single spaces.  A word goes if
    any run holds it behind that run's first period.

    Null, empty and blank texts have no words and an empty text.  Null ids and
    repeated rows are treated like others; other columns are ignored.
    """
    if copies < 3 or shortest < 3:
        raise ValueError("a run needs at least three periods and three words")
    ship_library(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            data, at = text_block(part.column("text"))
            words, begins, ends = word_places(data, at)
            rows = np.searchsorted(begins, at)
            runs: list[list[dict]] = [[] for _ in range(part.num_rows)]
            dropped = np.zeros(len(words), bool)
            for row, lo, hi in _stretches(words, rows, shortest):
                for start, length, period in find_runs(words[lo:hi], shortest, copies):
                    dropped[lo + start + period:lo + start + length] = True
                    runs[row].append({"start": int(lo + start - rows[row]), "length": length, "period": period})
            text, places = _collapsed(data, at, begins, ends, rows, dropped)
            yield pa.record_batch({
                "doc_id": part.column("doc_id"), "n_words": pa.array(np.diff(rows)),
                "runs": pa.array(runs, pa.list_(pa.struct({"start": pa.int64(), "length": pa.int64(), "period": pa.int64()}))),
                "text": pa.Array.from_buffers(pa.string(), part.num_rows, [None, pa.py_buffer(places.astype(np.int32).tobytes()), pa.py_buffer(text.tobytes())]),
            })

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        collapse, "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
    )
