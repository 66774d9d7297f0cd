"""Windows of text that share a content-chosen sample (numpy part of the exact repeat search)."""

from __future__ import annotations

import numpy as np

from fieldsurvey.llm.text_hash import mix, powers, random_values

CODES = random_values(256, 5) | np.uint64(1)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The minimum of every ``width`` values in a row."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def running_sums(data: np.ndarray) -> np.ndarray:
    sums = np.zeros(len(data) + 1, np.uint64)
    codes = CODES[data]
    codes *= powers(len(data))[0][:len(data)]
    np.cumsum(codes, out=sums[1:])
    return sums


def string_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the bytes between some places, from running sums of the byte codes."""
    return mix((sums[ends] - sums[starts]) * powers(len(sums))[1][starts])


def window_ranks(sums: np.ndarray, width: int) -> np.ndarray:
    """A hash of 31 bits of every string of ``width`` bytes, to put them in some order; different ones may share it."""
    n = len(sums) - width
    ranks = sums[width:] - sums[:n]
    ranks *= powers(n)[1][:n]
    ranks >>= np.uint64(33)
    return ranks.astype(np.uint32)
