"""Removal of repeated byte strings, against a direct search for every string."""

from __future__ import annotations

import random
import time
from collections import Counter

import numpy as np
import pyarrow as pa

from fieldsurvey.llm.byte_dedup import _anchors, remove_repeated_bytes


def _expected(texts: list[str | None], width: int) -> list[tuple[list[tuple[int, int]], bytes]]:
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + width] for d in data for i in range(len(d) - width + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - width + 1):
            if seen[d[i:i + width]] > 1:
                gone[i:i + width] = [True] * width
        edges = [i for i in range(len(d) + 1) if (i > 0 and gone[i - 1]) != (i < len(d) and gone[i])]
        out.append((list(zip(edges[::2], edges[1::2])), bytes(b for b, g in zip(d, gone) if not g)))
    return out


def _check(spark, texts: list[str | None], width: int) -> None:
    rows = spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, key int")
    found = {r.doc_id: r for r in remove_repeated_bytes(rows, width).collect()}
    assert len(found) == len(texts)
    for k, (runs, kept) in enumerate(_expected(texts, width)):
        assert [tuple(r) for r in found[k].removed] == runs, k
        assert bytes(found[k].kept) == kept


def test_shared_passages_of_all_lengths(spark):
    draw = random.Random(3)
    prose = lambda n: "".join(draw.choice("abcdé \n") for _ in range(n))
    shared = [prose(n) for n in (350, 399, 400, 401, 700, 2500)]
    texts = [prose(draw.randrange(900)) + draw.choice(shared)[draw.randrange(60):] + prose(draw.randrange(900)) for _ in range(40)]
    texts += [shared[5], shared[5], shared[5][:1200] + "X" + shared[5][1200:], shared[4] * 3]
    _check(spark, texts, 400)


def test_odd_texts(spark):
    _check(spark, [None, "", "short", "a" * 399, "b" * 400, "c" * 401, "ab" * 900, " " * 1000, "short"], 400)


def test_short_strings(spark):
    draw = random.Random(4)
    _check(spark, ["".join(draw.choice("ab") for _ in range(draw.randrange(60))) for _ in range(50)], 12)


def test_repeated_rows_null_ids_and_no_rows(spark):
    text = "".join(chr(97 + k * k % 23) + str(k) for k in range(300))
    rows = spark.createDataFrame([(None, text), (None, text), (1, None)], "doc_id long, text string")
    assert sorted((r.n_bytes, len(r.kept)) for r in remove_repeated_bytes(rows).collect()) == [(0, 0), (len(text), 0), (len(text), 0)]
    assert remove_repeated_bytes(rows.limit(0)).count() == 0


def test_search_costs_few_passes_over_the_text():
    draw = random.Random(5)
    texts = pa.array(["".join(draw.choices("abcdefgh \n", k=3200)) for _ in range(20)])
    values = np.arange(64_000, dtype=np.uint64)

    def seconds(work) -> float:
        """Processor time of ten calls, the least of many tries."""
        tries = []
        for _ in range(40):
            begun = time.process_time()
            for _ in range(10):
                work()
            tries.append(time.process_time() - begun)
        return min(tries)

    assert seconds(lambda: _anchors(texts, 400, 216)) < 15 * seconds(lambda: np.cumsum(values))
