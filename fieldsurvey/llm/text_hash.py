"""Vectorised word hashing of UTF-8 text in Arrow batches.

Spark hands Python tasks Arrow batches, whose string columns are one block of
bytes with offsets.  The functions here hash every word of such a block with a
few numpy passes, so no Python object is made per word.  Memory is bounded by
working through a batch in slices of whole documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text that are hashed at once; a longer document is cut between words.
BLOCK = 1 << 20

_MULT = np.uint64(0x9E3779B97F4A7C15)
_POWERS: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def random_values(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit values of a seed."""
    with np.errstate(over="ignore"):
        return mix((np.arange(1, n + 1, dtype=np.uint64) + np.uint64(seed * 1_000_003)) * _MULT)


def _byte_codes() -> np.ndarray:
    codes = random_values(256, 1) | np.uint64(1)
    codes[ord("A"):ord("Z") + 1] = codes[ord("a"):ord("z") + 1]
    codes[[0x20, *range(0x09, 0x0E)]] = 0
    return codes


#: One code per byte: capital and small ASCII letters share theirs, white space has 0.
WORD_CODES = _byte_codes()


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0 to ``n - 1`` of an odd multiplier and of its inverse, modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, BLOCK)
        for name, base in (("up", int(_MULT)), ("down", pow(int(_MULT), -1, 1 << 64))):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"], _POWERS["down"]


def text_block(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and the offsets of its rows; a null is an empty text."""
    if column.null_count:
        column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, kind)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0]:at[-1]], at - at[0]


def slices(batches: Iterator[pa.RecordBatch], text: str, size: int = BLOCK) -> Iterator[pa.RecordBatch]:
    """Parts of the batches with about ``size`` bytes of text each, or one longer document."""
    for batch in batches:
        _, at = text_block(batch.column(batch.schema.get_field_index(text)))
        lo = 0
        while lo < batch.num_rows:
            hi = max(lo + 1, int(np.searchsorted(at, at[lo] + size, side="right")) - 1)
            yield batch.slice(lo, hi - lo)
            lo = hi


def run_hashes(codes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash the runs that begin at ``starts``; codes of 0 between runs don't count."""
    up, down = powers(len(codes))
    with np.errstate(over="ignore"):
        return mix(np.add.reduceat(codes * up[:len(codes)], starts) * down[starts])


def _cut(spaces: np.ndarray, lo: int) -> int:
    """Where a block that begins at ``lo`` can end without cutting a word."""
    hi = lo + BLOCK
    if hi >= len(spaces):
        return len(spaces)
    back = np.flatnonzero(spaces[lo:hi])
    if len(back):
        return lo + int(back[-1]) + 1
    while hi < len(spaces):
        ahead = np.flatnonzero(spaces[hi:hi + BLOCK])
        if len(ahead):
            return hi + int(ahead[0])
        hi += BLOCK
    return len(spaces)


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash of every word, and where the words of each row begin.

    Words are separated by ASCII white space; ASCII letters count as small.
    """
    data, at = text_block(column)
    found, places, lo = [], [], 0
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    spaces = (WORD_CODES == 0)[data]
    while lo < len(data):
        hi = _cut(spaces, lo)
        inside = ~spaces[lo:hi]
        begins = inside.copy()
        begins[1:] &= spaces[lo:hi - 1] | first[lo + 1:hi]
        starts = np.flatnonzero(begins)
        if len(starts):
            found.append(run_hashes(WORD_CODES[data[lo:hi]], starts))
            places.append(starts + lo)
        lo = hi
    if not found:
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return np.concatenate(found), np.searchsorted(np.concatenate(places), at)


def word_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, first byte and end of every word of the rows that begin at ``at``; capitals differ from small letters."""
    space = CASED_CODES[data] == 0
    first = np.zeros(len(data) + 1, bool)
    first[at] = True
    hashes, begins, ends, lo = [], [], [], 0
    while lo < len(data):
        hi = _cut(space, lo)
        inside = np.concatenate([[False], ~space[lo:hi], [False]])
        edge = first[lo:hi + 1]
        starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
        if len(starts):
            hashes.append(run_hashes(CASED_CODES[data[lo:hi]], starts))
            begins.append(starts + lo)
            ends.append(np.flatnonzero(inside[:-1] & (~inside[1:] | edge)) + lo)
        lo = hi
    if not hashes:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(hashes), np.concatenate(begins), np.concatenate(ends)


def shingle_hashes(words: np.ndarray, at: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``width`` words, row by row, and where those of each row begin.

    A row with fewer words has its whole sequence as one shingle; one without
    words has none.
    """
    total = len(words)
    if not total:
        return words, np.zeros(len(at), np.int64)
    factors = random_values(width, 2) | np.uint64(1)
    with np.errstate(over="ignore"):
        sums = np.zeros(total, np.uint64)
        for k in range(min(width, total)):
            sums[:total - k] += words[k:] * factors[k]
        begin, end = at[:-1], at[1:]
        keep = np.ones(total, bool)
        for k in range(1, width):
            back = end - k
            keep[back[back >= begin]] = False
        for lo, hi in zip(begin, end):
            if 0 < hi - lo < width:
                keep[lo] = True
                sums[lo] = (words[lo:hi] * factors[:hi - lo]).sum() + np.uint64(hi - lo)
        counts = np.concatenate([[0], np.cumsum(keep)])
        return mix(sums[keep]), counts[at]


def distinct(values: np.ndarray) -> np.ndarray:
    """The sorted distinct values."""
    values = np.sort(values)
    if len(values) < 2:
        return values
    return values[np.concatenate([[True], values[1:] != values[:-1]])]


def _kinds() -> np.ndarray:
    """0 white space, 1 letter or part of a character beyond ASCII, 2 digit, 3 sign."""
    kinds = np.full(256, 3, np.uint8)
    kinds[[0x20, *range(0x09, 0x0E)]] = 0
    kinds[ord("0"):ord("9") + 1] = 2
    kinds[128:] = 1
    for first in "aA":
        kinds[ord(first):ord(first) + 26] = 1
    return kinds


KINDS = _kinds()
#: As WORD_CODES, but capital letters differ from small ones.
CASED_CODES = np.where(KINDS == 0, 0, random_values(256, 4) | np.uint64(1)).astype(np.uint64)


def token_hashes(column: pa.Array, codes: np.ndarray, letters_only: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of letters, of digits and of signs, and where those of each row begin."""
    data, at = text_block(column)
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    kind = KINDS[data]
    if letters_only:
        kind = np.where(kind == 1, kind, np.uint8(0))
        codes = np.where(KINDS == 1, codes, np.uint64(0))
    begins = kind > 0
    begins[1:] &= kind[1:] != kind[:-1]
    inner = at[:-1][at[:-1] < len(data)]
    begins[inner] = kind[inner] > 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(at), np.int64)
    return run_hashes(codes[data], starts), np.searchsorted(starts, at)
